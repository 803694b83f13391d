"""Queries for the variant store, the variant summary and cohort-level sanity checks."""

from pyspark.sql import DataFrame, SparkSession

from varloom.frames import materialize
from varloom.operators import populations, summary
from varloom.plans.rare_variants import RareVariantTables
from varloom.plans.variant_store import LatestCallStore, IncrementalSummary
from varloom.queries.laboratory import QueryContext
from varloom.schemas import VARIANT_KEY

UPDATE_START_DATE = "2024-07-01"


def variant_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute genotype counts, mean depths and cohort allele frequency per variant."""
    ctx = QueryContext(spark, data_dir)
    return RareVariantTables(spark, ctx.output("tables")).build_summary(
        ctx["genotypes"]
    )


def incremental_variant_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally update the summary with imports since ``UPDATE_START_DATE`` and return it with the changes."""
    ctx = QueryContext(spark, data_dir)
    summary_store = IncrementalSummary(spark, ctx.output("summary"))
    summary_store.apply(
        ctx["genotypes"].where(f"imported_at < TIMESTAMP_NTZ '{UPDATE_START_DATE}'"),
        "initial",
    )
    summary_store.apply(
        ctx["genotypes"].where(f"imported_at >= TIMESTAMP_NTZ '{UPDATE_START_DATE}'"),
        "update",
    )
    return summary_store.with_last_change()


def variant_store_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert all imports in quarterly batches and return the latest call per variant and sample."""
    ctx = QueryContext(spark, data_dir)
    store = LatestCallStore(spark, ctx.output("current_calls"))
    store.backfill(ctx["genotypes"])
    calls = store.table.read_or_empty()
    return calls.select(
        *VARIANT_KEY, "sample_id", "filter", "gt", "ad", "dp", "gq", "lad", "import_id"
    )


def allele_frequency_spectrum(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute cohort allele frequency histograms for substitutions and for indels."""
    return summary.allele_frequency_spectrum(
        summary.variant_summary(QueryContext(spark, data_dir)["genotypes"])
    )


def het_hom_ratio(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each sample's ratio of heterozygous to homozygous calls; outliers suggest contamination."""
    ctx = QueryContext(spark, data_dir)
    return populations.het_hom_ratio(ctx["genotypes"], ctx["samples"])


def het_hom_by_population(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the range of het/hom ratios per population."""
    return populations.het_hom_by_population(
        materialize(het_hom_ratio(spark, data_dir))
    )


def ancestry_frequency_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare rare variant frequencies in each cohort population with catalogue frequencies for the same ancestry."""
    ctx = QueryContext(spark, data_dir)
    return populations.ancestry_frequency_comparison(
        ctx["genotypes"], ctx["population_freqs"], ctx["samples"]
    )


def approx_variant_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct variant and carrier counts per population; cheap enough to run after every import."""
    ctx = QueryContext(spark, data_dir)
    return populations.estimate_variant_counts(ctx["genotypes"], ctx["samples"])
