"""Queries for manifests, read statistics and sample QC."""

from pyspark.sql import DataFrame, SparkSession

from varloom.operators import depth, manifests, qc, reads, variants
from varloom.plans import intake
from varloom.queries.laboratory import QueryContext
from varloom.schemas import SAMPLE_QC_SCHEMA
from varloom.sources.tables import GVCF_PREFIX


def cohort_manifest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the joint genotyping manifest from all per-sample gVCFs in storage."""
    ctx = QueryContext(spark, data_dir)
    return intake.cohort_manifest(
        ctx["stored_files"], GVCF_PREFIX, f"{ctx.output('cohort')}/manifest.tsv"
    )


def sample_qc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each sample's coverage, mapping rate and Ts/Tv ratio, and whether it passes QC for genotyping."""
    ctx = QueryContext(spark, data_dir)
    return intake.sample_qc(
        ctx["alignments"], ctx["gvcf_records"], ctx.output("sample_qc")
    )


def cohort_qc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the manifest of samples whose stored QC report passed."""
    ctx = QueryContext(spark, data_dir)
    output_dir = ctx.output("cohort_qc")
    return intake.cohort_qc(
        ctx.qc_reports(),
        GVCF_PREFIX,
        f"{output_dir}/manifest.tsv",
        f"{output_dir}/report.tsv",
    ).manifest


def read_qc_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read all stored QC reports into one typed DataFrame."""
    return QueryContext(spark, data_dir).qc_reports().select("path", *SAMPLE_QC_SCHEMA)


def cohort_qc_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the pass rate and metric distributions of the stored QC reports."""
    return qc.summarize_cohort_qc(QueryContext(spark, data_dir).qc_reports())


def qc_failure_breakdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count failed QC reports by failure reason."""
    return qc.count_failures_by_reason(QueryContext(spark, data_dir).qc_reports())


def exome_qc_verdict(spark: SparkSession, data_dir: str) -> DataFrame:
    """Re-evaluate exome samples' QC reports against exome thresholds instead of the original genome thresholds."""
    ctx = QueryContext(spark, data_dir)
    return (
        qc.apply_exome_thresholds(ctx.qc_reports(), ctx["samples"])
        .select("path", *SAMPLE_QC_SCHEMA)
        .drop("n_variants")
    )


def manifest_file_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check that each passing sample's gVCF and index exist in storage before a run uses them."""
    ctx = QueryContext(spark, data_dir)
    manifest = manifests.passing_manifest(ctx.qc_reports(), GVCF_PREFIX)
    return manifests.check_manifest_files(
        manifest, ctx.under("stored_files", GVCF_PREFIX)
    )


def flag_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each sample's reads by SAM flag category and compute its mapping rate."""
    return reads.compute_flag_stats(QueryContext(spark, data_dir)["alignments"])


def alignment_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute read length, mapping quality, mismatch and insert size statistics per sample."""
    return reads.alignment_stats(QueryContext(spark, data_dir)["alignments"])


def approx_insert_size_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate insert size percentiles per sample."""
    return reads.compute_insert_size_quantiles(
        QueryContext(spark, data_dir)["alignments"]
    )


def depth_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each sample's run-length encoded read depth along the genome."""
    return depth.depth_runs(QueryContext(spark, data_dir)["alignments"])


def sample_mean_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each sample's mean depth over its covered positions."""
    return depth.mean_coverage(QueryContext(spark, data_dir)["alignments"])


def exon_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each sample's coverage of canonical transcript exons."""
    ctx = QueryContext(spark, data_dir)
    return depth.exon_coverage(ctx["alignments"], ctx["transcripts"])


def sample_variant_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each sample's gVCF records by variant class and compute its Ts/Tv ratio."""
    ctx = QueryContext(spark, data_dir)
    return intake.publish_sample_variant_stats(
        ctx["gvcf_records"], ctx.output("variant_stats")
    )


def variant_distributions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute histograms of substitutions, indel lengths, site quality and depth per sample."""
    return variants.variant_distributions(QueryContext(spark, data_dir)["gvcf_records"])
