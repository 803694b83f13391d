"""Sample- and population-level sanity checks for the variant store."""

from pyspark.sql import DataFrame

from varloom.frames import with_columns, to_named_columns, aggregate_by
from varloom.functions.genotypes import IS_HET, IS_HOM
from varloom.functions.text import is_one_of, nan_to_null
from varloom.operators.ranking import compute_exact_median
from varloom.operators.rare import MAX_AF, is_rare_frequency
from varloom.operators.summary import (
    MIN_LAD,
    filter_carrier_calls,
    is_reliable,
    variant_summary,
)
from varloom.schemas import ANCESTRIES, VARIANT_KEY

# 2^14 HyperLogLog registers give a standard error of about 0.8% on distinct counts, at 16 KB per sketch.
_SKETCH_BITS = 14


def _with_population(df: DataFrame, samples: DataFrame) -> DataFrame:
    return df.join(samples.select("sample_id", "population"), "sample_id", "left")


def het_hom_ratio(
    genotypes: DataFrame, samples: DataFrame, min_lad: int = MIN_LAD
) -> DataFrame:
    """Compute each sample's het/hom ratio from its reliable calls. The ratio is null if none is homozygous ALT."""
    reliable_condition = is_reliable(min_lad)
    counts = aggregate_by(
        genotypes,
        ["sample_id"],
        n_het=f"count_if({reliable_condition} AND {IS_HET})",
        n_hom=f"count_if({reliable_condition} AND {IS_HOM})",
    )
    return _with_population(counts, samples).selectExpr(
        "sample_id",
        "population",
        "n_het",
        "n_hom",
        "try_divide(n_het, n_hom) AS het_hom_ratio",
    )


def het_hom_by_population(ratios: DataFrame) -> DataFrame:
    """Compute summary statistics of ``het_hom_ratio`` per population. ``ratios`` is scanned twice."""
    ratios = ratios.selectExpr(
        "coalesce(population, 'unknown') AS population", "het_hom_ratio AS ratio"
    )
    aggregates = {
        "n_samples": "count(*)",
        "n_rated": "count(ratio)",
        "mean_ratio": "avg(ratio)",
        "sd_ratio": "stddev_samp(ratio)",
        "min_ratio": "min(ratio)",
    }
    return (
        aggregate_by(ratios, ["population"], **aggregates, max_ratio="max(ratio)")
        .join(
            compute_exact_median(ratios, ["population"], "ratio", "median_ratio"),
            "population",
            "left",
        )
        .select("population", *aggregates, "median_ratio", "max_ratio")
    )


def ancestry_frequency_comparison(
    genotypes: DataFrame,
    population_freqs: DataFrame,
    samples: DataFrame,
    min_lad: int = MIN_LAD,
    max_af: float = MAX_AF,
) -> DataFrame:
    """Compare each rare variant's frequency per carrier population with the catalogue frequency for that ancestry."""
    catalogue = aggregate_by(
        population_freqs,
        VARIANT_KEY,
        is_rare=f"bool_or({is_rare_frequency('af_joint', max_af)})",
        **{
            ancestry: f"max({nan_to_null(f'af_{ancestry}')})" for ancestry in ANCESTRIES
        },
    )
    calls = _with_population(genotypes, samples).where(
        is_one_of("population", map(str.upper, ANCESTRIES))
    )
    observed_variants = variant_summary(calls, min_lad, by=["population"]).where(
        "allele_count > 0"
    )
    ancestry_cases = " ".join(
        f"WHEN '{ancestry.upper()}' THEN {ancestry}" for ancestry in ANCESTRIES
    )
    return with_columns(
        observed_variants.join(catalogue, VARIANT_KEY, "left").where(
            "is_rare IS NOT FALSE"
        ),
        catalogue_af=f"CASE population {ancestry_cases} END",
        fold="try_divide(cohort_af, catalogue_af)",
    ).select(
        *VARIANT_KEY,
        "population",
        "total_samples",
        "allele_count",
        "cohort_af",
        "catalogue_af",
        "fold",
    )


def estimate_variant_counts(
    genotypes: DataFrame, samples: DataFrame, min_lad: int = MIN_LAD
) -> DataFrame:
    """Estimate distinct counts of observed variants and carriers, per population and for the whole cohort.

    Only HyperLogLog sketches are aggregated; the cohort row is the union of the per-population sketches.
    """
    calls = _with_population(filter_carrier_calls(genotypes, min_lad), samples)
    sketches = aggregate_by(
        with_columns(calls, population="coalesce(population, 'unknown')"),
        ["population"],
        n="count(*)",
        variants=f"hll_sketch_agg(xxhash64({', '.join(VARIANT_KEY)}), {_SKETCH_BITS})",
        samples=f"hll_sketch_agg(xxhash64(sample_id), {_SKETCH_BITS})",
    )
    aggregates = {
        "n_calls": "coalesce(sum(n), 0)",
        "approx_variants": "hll_sketch_estimate(hll_union_agg(variants))",
        "approx_samples": "hll_sketch_estimate(hll_union_agg(samples))",
    }
    per_population = aggregate_by(sketches, ["population"], **aggregates).selectExpr(
        "'population' AS scope", "*"
    )
    return per_population.union(
        sketches.select(
            *to_named_columns(scope="'cohort'", population="'all'", **aggregates)
        )
    )
