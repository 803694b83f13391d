"""Queries for joint genotyping of cohort gVCFs, both end to end and by individual stage."""

from pyspark.sql import DataFrame, SparkSession

from varloom.operators import combine, genotyping, likelihoods
from varloom.operators.site_features import (
    FEATURE_KEYS,
    aggregate_site_features,
    with_features,
)
from varloom.plans.intake import cohort_qc, sample_qc
from varloom.plans.joint_genotyping import run_joint_genotyping, publish_combined
from varloom.queries.laboratory import QueryContext
from varloom.schemas import SITE_CALLS_SCHEMA, SITE_KEY
from varloom.sources.tables import GVCF_PREFIX

_FILTERED_SITE_COLUMNS = [
    *SITE_KEY,
    "id",
    "ref",
    "alts",
    "qual",
    "ac",
    "an",
    "an DIV 2 AS n_called",
    "filter",
]


def _records(spark: SparkSession, data_dir: str) -> DataFrame:
    return QueryContext(spark, data_dir)["gvcf_records"]


def _call_sites_from_gvcfs(records: DataFrame) -> DataFrame:
    return genotyping.call_sites(
        genotyping.call_genotypes(combine.combine_gvcfs(records))
    )


def gvcf_candidate_sites(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find sites where any sample in a cohort reports a variant, merging alleles across samples."""
    return combine.find_candidate_sites(_records(spark, data_dir))


def combine_gvcfs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each sample's gVCF data at each candidate site in its cohort."""
    ctx = QueryContext(spark, data_dir)
    return publish_combined(ctx["gvcf_records"], ctx.output("combined")).drop(
        "ref", "alts"
    )


def joint_sample_calls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the genotype and genotype quality of each covered sample at each candidate site."""
    calls = genotyping.call_genotypes(combine.combine_gvcfs(_records(spark, data_dir)))
    return calls.select(*SITE_KEY, "sample_id", "gt", "gq", "ad", "dp", "alt_evidence")


def joint_site_calls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each cohort's confidently called sites with their quality and allele counts."""
    return _call_sites_from_gvcfs(_records(spark, data_dir)).select(*SITE_CALLS_SCHEMA)


def site_annotations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the six features used to filter called sites."""
    records = _records(spark, data_dir)
    return with_features(
        _call_sites_from_gvcfs(records), aggregate_site_features(records)
    ).select(*SITE_KEY, *FEATURE_KEYS)


def allele_frequency_em(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate cohort allele frequencies from genotype likelihoods, avoiding the low-depth bias of hard calls."""
    return likelihoods.estimate_allele_frequencies(
        combine.combine_gvcfs(_records(spark, data_dir))
    )


def site_quality_posterior(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the posterior confidence that at least one sample carries an ALT allele at each candidate site."""
    return likelihoods.compute_site_quality_posterior(
        combine.combine_gvcfs(_records(spark, data_dir))
    )


def joint_genotyping_hard_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run joint genotyping with hard filters and return the sites of each cohort's multi-sample VCF."""
    ctx = QueryContext(spark, data_dir)
    sites = run_joint_genotyping(
        ctx["gvcf_records"], ctx["known_variants"], ctx.output("joint"), use_vqsr=False
    )
    return sites.selectExpr(*_FILTERED_SITE_COLUMNS)


def joint_genotyping_from_manifest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run joint genotyping on only the samples that pass QC and return each cohort's hard-filtered sites."""
    ctx = QueryContext(spark, data_dir)
    records = ctx["gvcf_records"]
    output_dir = ctx.output("passing")
    manifest_path = f"{output_dir}/manifest.tsv"
    cohort_qc(
        sample_qc(ctx["alignments"], records, f"{output_dir}/qc"),
        GVCF_PREFIX,
        manifest_path,
        f"{output_dir}/report.tsv",
    )
    sites = run_joint_genotyping(
        records,
        ctx["known_variants"],
        f"{output_dir}/joint",
        use_vqsr=False,
        manifest=manifest_path,
    )
    return sites.selectExpr(*_FILTERED_SITE_COLUMNS, "n_samples")


def joint_genotyping_recalibrated(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run joint genotyping with VQSR at 99% truth sensitivity and return the sites of each cohort's VCF."""
    ctx = QueryContext(spark, data_dir)
    sites = run_joint_genotyping(
        ctx["gvcf_records"], ctx["known_variants"], ctx.output("joint")
    )
    return sites.select(
        *SITE_KEY, "ref", "alts", "qual", "mode", "truth", "vqslod", "filter"
    )
