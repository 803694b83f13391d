"""Queries for reading, validating, normalizing and importing VCF and gVCF call sets."""

from pyspark.sql import DataFrame, SparkSession

from varloom.operators import decompose, genome, normalization, variants
from varloom.plans import normalization as jobs
from varloom.plans import variant_store
from varloom.queries.laboratory import QueryContext
from varloom.schemas import LINE_KEY, VARIANT_KEY
from varloom.sinks.gvcf import write_gvcfs
from varloom.sources.gvcf import read_gvcfs
from varloom.sources.vcf import VcfFiles, extract_file_metadata, unpivot_calls

_ALLELE_KEY = [*LINE_KEY, "alt_index"]


def read_vcf_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the valid cohort VCF records into typed columns."""
    return QueryContext(spark, data_dir).joint_vcfs().records().drop("format", "cells")


def read_vcf_calls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unpivot the sample columns of the cohort VCFs into one typed row per record and sample."""
    calls = unpivot_calls(
        QueryContext(spark, data_dir).joint_vcfs().records("samples"),
        *LINE_KEY,
        "chr",
        "pos"
    )
    return calls.select(
        *LINE_KEY,
        "sample_no",
        "sample_id",
        "chr",
        "pos",
        "gt",
        "ad",
        "dp",
        "gq",
        "pl",
        "lad"
    )


def read_vcf_headers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the header metadata of each VCF file."""
    metadata = extract_file_metadata(QueryContext(spark, data_dir)["vcf_lines"])
    return metadata.select(
        "path",
        "samples",
        "contigs",
        "info_numbers",
        "csq_fields",
        "has_columns",
        "n_data_lines",
    )


def validate_vcf_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate all VCFs and report malformed lines and empty files."""
    ctx = QueryContext(spark, data_dir)
    return jobs.validate_vcfs(VcfFiles(ctx["vcf_lines"]), ctx.output("rejected"))


def gather_vcf_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge each cohort's shards into one call set, with records numbered in karyotypic order."""
    ctx = QueryContext(spark, data_dir)
    return jobs.gather_shards(ctx.joint_vcfs(), ctx.output("gathered"))


def gvcf_files_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the deduplicated gVCF records to per-sample files and read them back."""
    ctx = QueryContext(spark, data_dir)
    output_dir = ctx.output("gvcfs")
    write_gvcfs(ctx["gvcf_records"].distinct(), output_dir)
    return read_gvcfs(spark, output_dir)


def classify_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each cohort VCF record and count its transitions and transversions."""
    classified = variants.classify_variants(
        QueryContext(spark, data_dir).joint_vcfs().records()
    )
    return classified.select(
        *LINE_KEY,
        "chr",
        "pos",
        "n_alts",
        "variant_class",
        "transitions",
        "transversions"
    )


def check_reference(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find cohort VCF records whose contig or REF does not match the reference genome."""
    ctx = QueryContext(spark, data_dir)
    mismatches = genome.check_reference(ctx.joint_vcfs().records(), ctx.genome())
    return mismatches.select(*LINE_KEY, "chr", "pos", "ref", "problem", "genome_ref")


def decompose_sites(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split cohort VCF records into one row per ALT allele, subsetting INFO to that allele."""
    alleles = decompose.split_alts(
        QueryContext(spark, data_dir).joint_vcfs().records("info_numbers")
    )
    return decompose.split_info(alleles).select(*_ALLELE_KEY, *VARIANT_KEY, "info")


def decompose_calls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split each sample's genotype, depths and likelihoods into one biallelic call per ALT allele."""
    alleles = decompose.split_alts(
        QueryContext(spark, data_dir).joint_vcfs().records("samples")
    )
    calls = decompose.split_calls(alleles, *_ALLELE_KEY, *VARIANT_KEY)
    return calls.select(
        *_ALLELE_KEY,
        "sample_no",
        "sample_id",
        *VARIANT_KEY,
        "gt",
        "ad",
        "dp",
        "gq",
        "pl"
    )


def normalize_cohort(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split and left-align the cohort VCF records so that equivalent variants share a key."""
    ctx = QueryContext(spark, data_dir)
    normalized = jobs.normalize_cohort(
        ctx.joint_vcfs(), ctx.genome(), ctx.output("normalized")
    )
    return normalized.select(
        *_ALLELE_KEY,
        *VARIANT_KEY,
        "id",
        "qual",
        "filter",
        "info",
        "old_pos",
        "status",
        "gts"
    )


def normalize_sample_gvcfs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split and left-align the single-sample gVCF records, keeping reference blocks."""
    ctx = QueryContext(spark, data_dir)
    normalized = jobs.normalize_sample_gvcfs(
        ctx["gvcf_records"], ctx.genome(), ctx.output("normalized")
    )
    return normalized.select(
        "cohort",
        "sample_id",
        "chr",
        "old_pos",
        "alt_index",
        "pos",
        "end_pos",
        "ref",
        "alt",
        "gt",
        "ad",
        "pl",
    )


def normalization_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile each cohort VCF's record counts before and after normalization to detect data loss."""
    ctx = QueryContext(spark, data_dir)
    vcf_files = ctx.joint_vcfs()
    return normalization.normalization_audit(
        vcf_files, normalization.normalized_sites(vcf_files, ctx.genome())
    )


def call_set_distributions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute histograms of substitutions, indel lengths, site quality and depth per normalized cohort VCF."""
    ctx = QueryContext(spark, data_dir)
    return normalization.call_set_distributions(
        normalization.normalized_sites(ctx.joint_vcfs(), ctx.genome())
    )


def normalization_collisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate variants within each cohort after normalization."""
    ctx = QueryContext(spark, data_dir)
    return normalization.normalization_collisions(
        normalization.normalized_sites(ctx.joint_vcfs(), ctx.genome())
    )


def import_genotypes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the cohort VCFs into a variant store with one row per normalized variant and sample."""
    ctx = QueryContext(spark, data_dir)
    return variant_store.import_genotypes(
        ctx.joint_vcfs(), ctx.genome(), ctx.output("variant_store")
    )
