"""Queries for Mendelian errors and de novo variants in sequenced families."""

from pyspark.sql import DataFrame, SparkSession

from varloom.plans import families as jobs
from varloom.plans.joint_genotyping import build_joint_call_set
from varloom.queries.laboratory import QueryContext


def _checked(ctx: QueryContext) -> jobs.FamilyCheckResult:
    return jobs.check_families(
        build_joint_call_set(ctx["family_gvcf_records"]),
        ctx["pedigree"],
        ctx.output("families"),
    )


def mendelian_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the child's joint-called genotypes that are inconsistent with the parents' in each trio."""
    return _checked(QueryContext(spark, data_dir)).violations


def mendelian_error_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the Mendelian error rate per trio; a high rate suggests a sample swap or a misassigned parent."""
    return _checked(QueryContext(spark, data_dir)).report


def de_novo_rare_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find rare variants carried by a child but neither parent, annotated with gene and impact."""
    ctx = QueryContext(spark, data_dir)
    reference_data = ctx.genome(), ctx["population_freqs"], ctx["transcripts"]
    return jobs.de_novo_rare_variants(
        ctx["family_gvcf_records"],
        ctx["pedigree"],
        *reference_data,
        ctx.output("de_novo")
    )
