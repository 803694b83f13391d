"""Sample ingestion: load reads and the reference genome, run QC, and build the manifests for joint genotyping."""

import logging
from typing import NamedTuple

from pyspark.sql import DataFrame, Observation, SparkSession

from varloom.errors import MissingInputError
from varloom.frames import (
    with_columns,
    materialize,
    to_named_columns,
    union_by_name,
    run_concurrently,
)
from varloom.functions.contigs import contig_rank
from varloom.operators import depth, manifests, qc, reads, variants
from varloom.plans.checks import warn_unusual_tstv
from varloom.schemas import (
    ALIGNMENTS_SCHEMA,
    GVCF_RECORDS_SCHEMA,
    SAMPLE_QC_SCHEMA,
    Schema,
)
from varloom.sinks.tables import publish
from varloom.sinks.tsv import write_qc_reports, write_tsv
from varloom.sources.fasta import TILE_SIZE, read_fasta
from varloom.sources.files import TextFiles
from varloom.sources.gvcf import GVCF_SUFFIXES, parse_gvcfs
from varloom.sources.sam import SAM_SUFFIXES, parse_sam
from varloom.sources.tsv import read_manifest

log = logging.getLogger(__name__)


class CohortQcResult(NamedTuple):
    manifest: DataFrame
    summary: DataFrame
    failures: DataFrame


def load_genome(
    spark: SparkSession, fasta: str, output: str, tile_size: int = TILE_SIZE
) -> DataFrame:
    """Publish an indexed FASTA genome as the ``tiles`` and ``contigs`` tables, and return the tiles."""
    tiles = read_fasta(spark, fasta, tile_size)
    contigs = with_columns(
        tiles.where("tile = 0").select("chr", "contig_length"),
        contig_rank=contig_rank("chr"),
    )
    return run_concurrently(
        spark,
        lambda: publish(tiles, f"{output}/tiles"),
        lambda: publish(contigs, f"{output}/contigs"),
    )[0]


def _publish_valid_and_rejected(
    files: TextFiles, parsed: DataFrame, schema: Schema, output: str
) -> DataFrame:
    """Publish and return the valid rows. Invalid lines and empty files go to ``{output}.rejected`` with a reason."""
    observation = Observation()
    observed = parsed.observe(observation, *to_named_columns(invalid="count(reason)"))
    valid_rows = publish(observed.where("reason IS NULL").select(*schema), output)
    rejected_dfs = [
        files.listing.where("size_bytes = 0").selectExpr(
            "path", "'empty' AS reason", "STRING(NULL) AS line"
        )
    ]
    if observation.get["invalid"]:
        rejected_dfs.append(
            parsed.where("reason IS NOT NULL").select("path", "reason", "line")
        )
    if n_rejected := publish(
        union_by_name(*rejected_dfs), f"{output.rstrip('/')}.rejected"
    ).count():
        log.warning(
            "set aside %d invalid line(s) and empty file(s) in %s.rejected",
            n_rejected,
            output.rstrip("/"),
        )
    return valid_rows


def load_alignments(spark: SparkSession, sam: str, output: str) -> DataFrame:
    """Load reads from SAM files into a table and return it. Invalid lines go to ``{output}.rejected``."""
    files = TextFiles.below(spark, sam, SAM_SUFFIXES)
    return _publish_valid_and_rejected(
        files, parse_sam(files), ALIGNMENTS_SCHEMA, output
    )


def load_gvcfs(spark: SparkSession, folder: str, output: str) -> DataFrame:
    """Load gVCFs from per-cohort folders into a table and return it. Invalid lines go to ``{output}.rejected``."""
    files = TextFiles.below(spark, folder, GVCF_SUFFIXES)
    return _publish_valid_and_rejected(
        files, parse_gvcfs(files), GVCF_RECORDS_SCHEMA, output
    )


def load_listed_gvcfs(spark: SparkSession, manifest: str, output: str) -> DataFrame:
    """Like ``load_gvcfs``, but load only the files listed in a manifest.

    Raises an error naming the file if one is missing or has no valid records for its sample.
    """
    entries = read_manifest(spark, manifest)
    files = TextFiles.at(entries.selectExpr("gvcf AS path"))
    records = _publish_valid_and_rejected(
        files, parse_gvcfs(files), GVCF_RECORDS_SCHEMA, output
    )
    if unmatched_entry := entries.join(
        records.select("sample_id").distinct(), "sample_id", "left_anti"
    ).first():
        raise MissingInputError(
            f"{unmatched_entry['gvcf']} has no valid record of sample {unmatched_entry['sample_id']}"
        )
    return records


def publish_sample_variant_stats(records: DataFrame, output: str) -> DataFrame:
    """Publish each sample's variant counts and Ts/Tv ratio, warning about unusual ratios."""
    stats = publish(variants.compute_variant_stats(records), output)
    warn_unusual_tstv(stats, "sample_id")
    return stats


def sample_qc(
    alignments: DataFrame,
    gvcf_records: DataFrame,
    output: str,
    thresholds: qc.QcThresholds = qc.GENOME_THRESHOLDS,
) -> DataFrame:
    """Run QC on all samples and return the pass/fail results. Failing samples are reported as rows and do not raise.

    Writes ``{sample_id}.qc_summary.tsv`` per sample, along with the ``flag_stats``, ``alignment_stats``,
    ``coverage``, ``variant_stats`` and ``verdicts`` tables.
    """
    read_stats, variant_stats = run_concurrently(
        alignments.sparkSession,
        lambda: materialize(reads.compute_read_stats(alignments)),
        lambda: publish_sample_variant_stats(gvcf_records, f"{output}/variant_stats"),
    )
    alignment_stats = read_stats.where("n_reads > 0").select(
        "sample_id", *reads.ALIGNMENT_STATS
    )
    coverage, flag_stats, _ = run_concurrently(
        alignments.sparkSession,
        lambda: publish(
            depth.mean_coverage(alignments, samples=read_stats), f"{output}/coverage"
        ),
        lambda: publish(
            read_stats.select("sample_id", *reads.FLAG_STATS), f"{output}/flag_stats"
        ),
        lambda: publish(alignment_stats, f"{output}/alignment_stats"),
    )
    qc_results = qc.apply_qc_thresholds(
        qc.compute_sample_metrics(coverage, flag_stats, variant_stats), thresholds
    )
    published_results = publish(qc_results, f"{output}/verdicts")
    write_qc_reports(published_results, output)
    return published_results


def cohort_manifest(
    files: DataFrame, prefix: str, output: str, min_samples: int = 1
) -> DataFrame:
    """Write a manifest of all gVCFs under ``prefix`` in a file listing, and return the written manifest.

    Raises ``MissingInputError`` before writing if there are fewer than ``min_samples`` files.
    """
    manifest = manifests.discover_gvcfs(files, prefix)
    n_found = manifest.limit(min_samples).count()
    if n_found < min_samples:
        raise MissingInputError(
            f"found {n_found} gVCF(s) under {prefix}, but at least {min_samples} are needed"
        )
    write_tsv(manifest, output, ["sample_id", "gvcf"])
    return read_manifest(files.sparkSession, output)


def cohort_qc(
    reports: DataFrame, gvcf_prefix: str, manifest_output: str, report_output: str
) -> CohortQcResult:
    """Write a combined cohort QC report and a manifest of passing samples, and log the cohort metrics."""
    spark = reports.sparkSession
    reports = materialize(reports.select(*SAMPLE_QC_SCHEMA))
    summary = qc.summarize_cohort_qc(reports)
    failures = qc.count_failures_by_reason(reports)
    run_concurrently(
        spark,
        lambda: write_tsv(
            manifests.passing_manifest(reports, gvcf_prefix),
            manifest_output,
            ["sample_id"],
        ),
        lambda: write_tsv(reports, report_output, ["sample_id"]),
        lambda: log.info("cohort QC: %s", summary.first().asDict()),
        lambda: log.info(
            "failures by reason: %s", dict(failures.take(len(qc.FAILURE_REASONS)))
        ),
    )
    return CohortQcResult(read_manifest(spark, manifest_output), summary, failures)
