"""Per-variant summaries of the variant store."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from varloom.frames import with_columns, aggregate_by
from varloom.functions.alleles import VARIANT_ID, VARIANT_TYPE
from varloom.functions.genotypes import IS_CARRIER, IS_HET, IS_HOM
from varloom.schemas import VARIANT_KEY, VARIANT_SUMMARY_SCHEMA

MIN_LAD = 20

_AVERAGED_COLUMNS = ("lad", "dp", "gq")

# Counts and sums used to derive the summary. They are additive across samples and loads.
PARTIAL_AGGREGATES = {
    "no_of_homs": f"count_if({IS_HOM})",
    "no_of_hets": f"count_if({IS_HET})",
    **{f"{name}_sum": f"coalesce(sum({name}), 0)" for name in _AVERAGED_COLUMNS},
    **{f"{name}_count": f"count({name})" for name in _AVERAGED_COLUMNS},
}
MERGE_AGGREGATES = {name: f"sum({name})" for name in PARTIAL_AGGREGATES}


def is_reliable(min_lad: int = MIN_LAD) -> str:
    """Return a SQL predicate for calls that passed site filtering and have enough reads assigned to an allele."""
    return f"(filter = 'PASS' AND lad >= {min_lad})"


def aggregate_sample_calls(genotypes: DataFrame, min_lad: int = MIN_LAD) -> DataFrame:
    """Compute ``PARTIAL_AGGREGATES`` over the reliable calls for each variant and sample."""
    return aggregate_by(
        genotypes.where(is_reliable(min_lad)),
        [*VARIANT_KEY, "sample_id"],
        **PARTIAL_AGGREGATES,
    )


def finalize_summary(totals: DataFrame, *passthrough_columns: str) -> DataFrame:
    """Derive the summary columns from per-variant ``PARTIAL_AGGREGATES`` and ``total_samples``."""
    return with_columns(
        totals,
        variant_id=VARIANT_ID,
        **{
            f"avg_{name}": f"try_divide({name}_sum, {name}_count)"
            for name in _AVERAGED_COLUMNS
        },
        allele_count="2 * no_of_homs + no_of_hets",
        cohort_af="try_divide(allele_count, 2 * total_samples)",
    ).selectExpr(*VARIANT_SUMMARY_SCHEMA, *passthrough_columns)


def variant_summary(
    genotypes: DataFrame, min_lad: int = MIN_LAD, by: Sequence[str] = ()
) -> DataFrame:
    """Compute genotype counts, mean depths and the cohort allele frequency for each variant with a reliable call.

    Samples are counted once but duplicate calls are all counted, so ``cohort_af`` can exceed 1. ``by`` adds grouping keys.
    Spark counts distinct samples by first grouping on them, which reduces skew from variants genotyped in every sample.
    """
    reliable_calls = genotypes.where(is_reliable(min_lad))
    totals = aggregate_by(
        reliable_calls,
        [*VARIANT_KEY, *by],
        total_samples="count(DISTINCT sample_id)",
        **PARTIAL_AGGREGATES,
    )
    return finalize_summary(totals, *by)


def filter_carrier_calls(genotypes: DataFrame, min_lad: int = MIN_LAD) -> DataFrame:
    """Return the reliable heterozygous and homozygous carrier calls, with an ``is_hom`` flag."""
    calls = genotypes.where(f"{is_reliable(min_lad)} AND {IS_CARRIER}")
    return calls.selectExpr(*VARIANT_KEY, "sample_id", f"{IS_HOM} AS is_hom")


def allele_frequency_spectrum(summary: DataFrame) -> DataFrame:
    """Count variants by type and cohort allele frequency, in 1% bins."""
    return aggregate_by(
        with_columns(
            summary,
            variant_type=VARIANT_TYPE,
            af_percent="50 * allele_count DIV total_samples",
        ),
        ["variant_type", "af_percent"],
        n_variants="count(*)",
        n_singletons="count_if(allele_count = 1)",
        n_uncarried="count_if(allele_count = 0)",
    )


def get_latest_calls(
    calls: DataFrame, key: Sequence[str] = (*VARIANT_KEY, "sample_id")
) -> DataFrame:
    """Return the latest call per variant and sample. Ties are broken by value, independent of input order."""
    order_by = ", ".join(
        f"{name} DESC NULLS LAST"
        for name in (
            "imported_at",
            "import_id",
            "gq",
            "dp",
            "lad",
            "gt",
            "filter",
            "ad",
        )
    )
    rank_expr = f"row_number() OVER (PARTITION BY {', '.join(key)} ORDER BY {order_by})"
    return with_columns(calls, _rank=rank_expr).where("_rank = 1").drop("_rank")
