"""Build the per-carrier export of clinically annotated rare variants from the variant store."""

from pyspark.sql import DataFrame, SparkSession

from varloom.frames import materialize, union_by_name, aggregate_by
from varloom.operators import clinical, rare
from varloom.operators.summary import MIN_LAD, variant_summary
from varloom.plans.stages import build_if_stale
from varloom.schemas import (
    ANNOTATED_VARIANTS_SCHEMA,
    CARRIER_VARIANTS_SCHEMA,
    CLINICAL_VARIANTS_SCHEMA,
    RARE_VARIANTS_SCHEMA,
    VARIANT_SUMMARY_SCHEMA,
)
from varloom.sinks.tables import Table, variant_table
from varloom.sinks.vcf import publish_sites_vcf
from varloom.sources.tables import InputTables
from varloom.sources.vcf import read_sites


class RareVariantTables:
    """The pipeline's tables under one output folder. Each ``build`` method reads the previous stage's table."""

    def __init__(
        self,
        spark: SparkSession,
        output: str,
        min_lad: int = MIN_LAD,
        max_af: float = rare.MAX_AF,
    ):
        self.spark = spark
        self.min_lad = min_lad
        self.max_af = max_af
        self.summary = variant_table(
            spark, f"{output}/variant_summary_table", VARIANT_SUMMARY_SCHEMA
        )
        self.rare = variant_table(
            spark, f"{output}/rare_variant_summary_table", RARE_VARIANTS_SCHEMA
        )
        self.annotated = variant_table(
            spark, f"{output}/rare_variant_annotated_table", ANNOTATED_VARIANTS_SCHEMA
        )
        self.clinical = variant_table(
            spark, f"{output}/clinical_table", CLINICAL_VARIANTS_SCHEMA
        )
        cluster_cols = ["gene_symbol", "patient_id"]
        self.export = Table(
            spark,
            f"{output}/warehouse_table",
            CARRIER_VARIANTS_SCHEMA,
            ["call_date"],
            cluster_cols,
        )

    def build_summary(self, genotypes: DataFrame) -> DataFrame:
        return self.summary.replace(variant_summary(genotypes, self.min_lad))

    def build_rare(self, population_freqs: DataFrame) -> DataFrame:
        return self.rare.replace(
            rare.find_rare_variants(self.summary.read(), population_freqs, self.max_af)
        )

    def build_annotated(self, annotations: DataFrame) -> DataFrame:
        return self.annotated.replace(
            rare.annotate_rare_variants(self.rare.read(), annotations)
        )

    def build_clinical(
        self,
        known_variants: DataFrame,
        gene_links: DataFrame,
        annotated: DataFrame | None = None,
    ) -> DataFrame:
        """Build the clinical table. Fails without publishing if its row count differs from the annotated table's."""
        annotated = self.annotated.read() if annotated is None else annotated
        clinical_variants = clinical.clinical_annotation(
            annotated, known_variants, gene_links
        )
        return self.clinical.replace(clinical_variants, expected_rows=annotated.count())

    def build_export(
        self,
        genotypes: DataFrame,
        samples: DataFrame,
        variants: DataFrame | None = None,
    ) -> DataFrame:
        """Overwrite the export table with the carriers of ``variants``, which defaults to the clinical table."""
        variants = self.clinical.read() if variants is None else variants
        return self.export.replace(
            clinical.build_carrier_variants(variants, genotypes, samples, self.min_lad)
        )

    def refresh(self, inputs: InputTables, last_stage: str = "annotated") -> None:
        """Refresh the ``summary``, ``rare`` and ``annotated`` tables in order, stopping after ``last_stage``.

        Complete tables whose inputs and thresholds are unchanged are reused.
        """
        stages = {
            "summary": (self.summary, self.build_summary, "genotypes", self.min_lad),
            "rare": (self.rare, self.build_rare, "population_freqs", self.max_af),
            "annotated": (self.annotated, self.build_annotated, "annotations", None),
        }
        selected_stages = list(stages.values())[: list(stages).index(last_stage) + 1]
        fingerprints = inputs.fingerprints(
            *(source for _, _, source, _ in selected_stages)
        )
        upstream_version = None
        for table, build, source, threshold in selected_stages:
            dependencies = (upstream_version, fingerprints[source], threshold)
            upstream_version = build_if_stale(
                self.spark, table.root, lambda: build(inputs[source]), *dependencies
            )

    def row_counts(self) -> DataFrame:
        """Return the row counts of the published ``summary``, ``rare`` and ``annotated`` tables."""
        return rare.row_counts(
            variant_summary=self.summary.read(),
            rare_variants=self.rare.read(),
            annotated=self.annotated.read(),
        )

    def contig_report(self) -> DataFrame:
        """Return the summary, rare, annotated and high-impact row counts and the summary's allele total per contig."""
        combined = union_by_name(
            self.summary.read().selectExpr(
                "chr", "'summary' AS source", "allele_count"
            ),
            self.rare.read().selectExpr("chr", "'rare' AS source"),
            self.annotated.read().selectExpr(
                "chr", "'annotated' AS source", "consequence_impact"
            ),
        )
        return aggregate_by(
            combined,
            ["chr"],
            **{
                f"{source}_rows": f"count_if(source = '{source}')"
                for source in ("summary", "rare", "annotated")
            },
            allele_total="sum(allele_count)",
            high_impact_rows="count_if(consequence_impact = 'high_impact')",
        )


def rare_sites_vcf(
    normalized_sites: DataFrame, rare_variants: DataFrame, output: str
) -> DataFrame:
    """Publish the sites at rare variant positions as the sites-only VCF ``rare_sites``, and return the written sites."""
    sites = materialize(
        rare.find_sites_at_rare_positions(normalized_sites, rare_variants)
    )
    return read_sites(
        sites.sparkSession, publish_sites_vcf(sites, output, "rare_sites").path
    )


def publish_unannotated_sites_vcf(
    rare_variants: DataFrame, annotations: DataFrame, output: str
) -> DataFrame:
    """Publish the rare variants without an annotation as the sites-only VCF ``unannotated_sites``, and return them."""
    sites = materialize(rare.find_unannotated_sites(rare_variants, annotations))
    publish_sites_vcf(sites, output, "unannotated_sites")
    return sites
