"""Site filtering by fixed thresholds or truth-sensitivity tranches. Filters label sites and never drop rows."""

from itertools import pairwise

from pyspark.sql import DataFrame

from varloom.frames import with_columns, aggregate_by
from varloom.operators.joins import LookupTable
from varloom.operators.ranking import with_running_totals

HARD_FILTER = "HARD_FILTER"

# A site fails if any of these conditions is true. The same thresholds apply to SNPs and indels.
HARD_FILTER_CONDITIONS = {
    "qd": "< 2",
    "fs": "> 60",
    "mq": "< 40",
    "mq_rank_sum": "< -12.5",
    "read_pos_rank_sum": "< -8",
}

# Target sensitivities (percentage of truth sites retained), and the level used as the PASS cutoff.
TRANCHE_LEVELS = (90.0, 99.0, 99.9, 100.0)
PASSING_LEVEL = 99.0

_IS_UNFILTERED = "(filter IS NULL OR filter = 'PASS')"


def apply_hard_filter(sites: DataFrame, decimals: int | None = None) -> DataFrame:
    """Add ``failed`` and update ``filter``, preserving existing failure labels. Null features never fail a condition.

    Set ``decimals`` to round computed features before comparing them, so that floating-point error does not push a
    boundary value across its threshold.
    """
    predicates = (
        (
            f"{name} {condition}"
            if decimals is None
            else f"round({name}, {decimals}) {condition}"
        )
        for name, condition in HARD_FILTER_CONDITIONS.items()
    )
    filter_expr = f"""CASE
        WHEN {_IS_UNFILTERED} THEN IF(failed, '{HARD_FILTER}', 'PASS')
        WHEN failed THEN concat(filter, ';{HARD_FILTER}')
        ELSE filter
    END"""
    return with_columns(
        with_columns(sites, failed=f"coalesce({' OR '.join(predicates)}, false)"),
        filter=filter_expr,
    )


def compute_sensitivity_tranches(
    sites: DataFrame,
    score_column: str,
    by: list[str],
    levels: tuple[float, ...] = TRANCHE_LEVELS,
) -> DataFrame:
    """For each group and level, compute the highest score cutoff that retains at least that percentage of truth sites.

    Cutoffs are exact: scores are not rounded, and proportions are compared using integer arithmetic.
    """
    count_exprs = {
        "n_truth": "count_if(truth)",
        "n_known": "count_if(known)",
        "n_novel": "count_if(NOT known)",
    }
    score_counts = aggregate_by(
        sites.where(f"{score_column} IS NOT NULL"), [*by, score_column], **count_exprs
    )
    running_totals = with_running_totals(
        with_columns(score_counts, _order=f"-{score_column}"),
        by,
        ["_order"],
        list(count_exprs),
    )
    targets = ", ".join(f"'{level:.2f}', {round(level * 100)}" for level in levels)
    candidate_cutoffs = (
        running_totals.where("n_truth > 0")
        .selectExpr("*", f"stack({len(levels)}, {targets}) AS (level, basis_points)")
        .where("n_truth_so_far * 10000 >= n_truth_total * basis_points")
    )
    return aggregate_by(
        candidate_cutoffs,
        [*by, "level"],
        min_score=f"max({score_column})",
        n_truth="max(n_truth_total)",
        truth_retained="min(n_truth_so_far)",
        n_known="min(n_known_so_far)",
        n_novel="min(n_novel_so_far)",
    )


def build_tranche_names(
    passing_level: float = PASSING_LEVEL, levels: tuple[float, ...] = TRANCHE_LEVELS
) -> dict[float, str]:
    """Map each level above ``passing_level`` to the name of the range ending at it, such as ``99.00to99.90``."""
    return {
        high: f"{low:.2f}to{high:.2f}"
        for low, high in pairwise(levels)
        if low >= passing_level
    }


def apply_tranches(
    sites: DataFrame,
    tranches: DataFrame,
    score_column: str,
    by: list[str],
    passing_level: float = PASSING_LEVEL,
    levels: tuple[float, ...] = TRANCHE_LEVELS,
) -> DataFrame:
    """Set ``filter`` to ``PASS`` for sites that meet their group's passing cutoff, and to their tranche otherwise.

    Sites with no score, no cutoffs or an existing failure label are left unchanged.
    """
    if passing_level not in levels[:-1]:
        raise ValueError(f"the passing level must be one of {levels[:-1]}")

    def meets_cutoff_sql(level: float) -> str:
        return f"{score_column} >= _cutoffs['{level:.2f}']"

    tranche_names = build_tranche_names(passing_level, levels)
    cutoffs = LookupTable(
        aggregate_by(
            tranches,
            by,
            _cutoffs="map_from_entries(collect_list(struct(level, min_score)))",
        ),
        by,
    )
    tranche_clauses = " ".join(
        f"WHEN {meets_cutoff_sql(level)} THEN concat('VQSRTranche', mode, '{name}')"
        for level, name in tranche_names.items()
    )
    filter_expr = f"""CASE
        WHEN {score_column} IS NULL OR _cutoffs IS NULL OR NOT {_IS_UNFILTERED} THEN filter
        WHEN {meets_cutoff_sql(passing_level)} THEN 'PASS'
        {tranche_clauses}
        ELSE concat('VQSRTranche', mode, '{tranche_names[levels[-1]]}+')
    END"""
    return with_columns(
        cutoffs.attach(sites, "_cutoffs", how="left"), filter=filter_expr
    ).drop("_cutoffs")
