"""Site annotation jobs and an annotation store for lookups by position."""

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession

from varloom.frames import (
    with_columns,
    materialize,
    materialized,
    union_by_name,
    run_concurrently,
)
from varloom.functions.text import literal
from varloom.operators import annotation, csq
from varloom.operators.joins import LookupTable, skew_join
from varloom.schemas import ANNOTATION_KEY, ANNOTATIONS_SCHEMA, VARIANT_KEY
from varloom.sinks.tables import REGION_EXPR, REGION_SIZE_BASES, Table, publish
from varloom.sinks.tsv import write_annotation_tsv
from varloom.sinks.vcf import publish_sites_vcf
from varloom.sources.vcf import VcfFiles


def publish_annotated_vcf(
    annotations: DataFrame, output: str, assembly: str | None = None
) -> DataFrame:
    """Publish an annotation table as the sites-only VCF ``annotated``, and return the packed CSQ records."""
    csq_records = materialize(csq.pack_csq(annotations))
    meta_lines = [
        csq.CSQ_HEADER_LINE,
        *([f"##reference={assembly}"] if assembly else []),
    ]
    publish_sites_vcf(
        with_columns(csq_records, chr="chrom", info="concat('CSQ=', csq)"),
        output,
        "annotated",
        meta_lines,
    )
    return csq_records


def annotate_sites(
    sites: DataFrame, sources: annotation.AnnotationSources, output: str
) -> DataFrame:
    """Annotate distinct sites and return the 31-column table.

    Publishes the ``table``, ``vcf``, ``tsv`` and ``summary`` outputs.
    """
    # The catalogues can be far larger than the call set, so pre-filter them to avoid shuffling unmatched rows.
    site_lookup = LookupTable(sites, VARIANT_KEY)
    filtered_sources = replace(
        sources,
        population_freqs=site_lookup.narrow(sources.population_freqs),
        known_variants=site_lookup.narrow(sources.known_variants),
    )
    annotations = publish(
        annotation.annotate_sites(site_lookup.table, filtered_sources),
        f"{output}/table",
    )
    run_concurrently(
        sites.sparkSession,
        lambda: publish_annotated_vcf(annotations, f"{output}/vcf", sources.assembly),
        lambda: write_annotation_tsv(annotations, f"{output}/tsv"),
        lambda: publish(
            annotation.summarize_annotations(annotations), f"{output}/summary"
        ),
    )
    return annotations


def flatten_annotated_vcfs(files: VcfFiles, output: str) -> DataFrame:
    """Publish the CSQ entries of externally annotated VCFs as a 31-column TSV, and return them."""
    annotations = materialize(csq.split_csq(files))
    write_annotation_tsv(annotations, output)
    return annotations


class AnnotationStore:
    """Annotations partitioned by contig and region, and sorted by position.

    ``origin`` is ``new`` for the rows of the last delivery and ``kept`` for all others.
    """

    def __init__(self, spark: SparkSession, root: str):
        schema = {**ANNOTATIONS_SCHEMA, "delivery": "int", "region": "bigint"}
        self._table = Table(
            spark, root, schema, ["chrom", "region"], ANNOTATION_KEY[1:]
        )

    def load(self, annotations: DataFrame) -> None:
        """Overwrite the entire store."""
        self._table.replace(
            with_columns(annotations, delivery="NULL", region=REGION_EXPR)
        )

    def merge(self, batch: DataFrame) -> None:
        """Upsert a batch, replacing all rows of each variant in it. Rewrites only affected partitions; safe to retry."""
        batch_number = len(self._table.loads()) + 1
        with materialized(
            with_columns(
                batch.select(*ANNOTATIONS_SCHEMA),
                delivery=str(batch_number),
                region=REGION_EXPR,
            )
        ) as updates:
            updated_keys = updates.select(*ANNOTATION_KEY).distinct()
            unchanged_rows = skew_join(
                self._table.read_partitions_of(updates),
                updated_keys,
                ANNOTATION_KEY,
                "left_anti",
            )
            self._table.replace_partitions(
                union_by_name(unchanged_rows, updates), f"delivery-{batch_number}"
            )

    def read(self) -> DataFrame:
        origin_expr = (
            f"IF(delivery = {len(self._table.loads())}, 'new', 'kept') AS origin"
        )
        return self._table.read().selectExpr(*ANNOTATIONS_SCHEMA, origin_expr)

    def at(self, chrom: str, pos: int) -> DataFrame:
        """Return the annotations at one position, reading only the files whose range contains it."""
        predicate = f"chrom = {literal(chrom)} AND region = {pos:d} DIV {REGION_SIZE_BASES} AND pos = {pos:d}"
        return self._table.read().where(predicate).selectExpr(*ANNOTATIONS_SCHEMA)

    def at_positions(self, positions: DataFrame) -> DataFrame:
        """Return the annotations at the given ``positions`` (``chrom``, ``pos``)."""
        return annotation.at_positions(
            self._table.read().selectExpr(*ANNOTATIONS_SCHEMA), positions
        )
