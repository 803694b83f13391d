"""Interval operations using position binning.

Spark has no range join, and contigs are too large and too skewed to partition by. Intervals are therefore exploded
into every fixed-width bin they overlap, and all joins and windows are keyed by bin. Results never depend on the bin
width. Intervals run from ``start_pos`` to ``end_pos``, inclusive.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from varloom.frames import (
    with_columns,
    materialize,
    union_by_name,
    aggregate_by,
    target_partition_count,
)
from varloom.operators.joins import LookupTable, skew_join

BIN_WIDTH = 4096
_BINS_PER_REGION = 512

# The largest position that alignment and variant formats can address. Larger positions are clamped to the last bin,
# which keeps results exact while bounding the number of rows an extremely long interval explodes into.
_MAX_BINNED_POSITION = 2**31 - 1


def bin_index_sql(position: str, width: int) -> str:
    return f"(least(greatest({position}, 0), {_MAX_BINNED_POSITION}) DIV {width})"


def explode_bins(rows: DataFrame, start: str, end: str, width: int) -> DataFrame:
    """Explode each row into one row per ``bin`` that its span overlaps. Rows with empty spans are dropped."""
    bins_sql = f"sequence({bin_index_sql(start, width)}, {bin_index_sql(end, width)})"
    return rows.where(f"{start} <= {end}").selectExpr(
        "*", f"explode({bins_sql}) AS bin"
    )


def explode_occupied_bins(
    rows: DataFrame,
    start: str,
    end: str,
    width: int,
    occupied_bins: DataFrame,
    keys: Sequence[str],
) -> DataFrame:
    """Like ``explode_bins``, but only emit the bins present in ``occupied_bins`` for the row's ``keys``.

    Occupied bins are collected per region, so a long span skips empty bins without first being exploded into them.
    """
    group_keys = [*keys, "_region"]
    region_bins = aggregate_by(
        with_columns(occupied_bins, _region=f"bin DIV {_BINS_PER_REGION}"),
        group_keys,
        _bins="collect_set(bin)",
    )
    first_bin = bin_index_sql(start, width)
    last_bin = bin_index_sql(end, width)
    region_rows = explode_bins(
        rows, start, end, width * _BINS_PER_REGION
    ).withColumnRenamed("bin", "_region")
    bins_sql = f"""CASE
        WHEN {first_bin} < {last_bin} THEN filter(_bins, _bin -> _bin >= {first_bin} AND _bin <= {last_bin})
        WHEN array_contains(_bins, {first_bin}) THEN array({first_bin})
    END"""
    return (
        LookupTable(region_bins, group_keys)
        .attach(region_rows, "_bins")
        .selectExpr(*rows.columns, f"explode({bins_sql}) AS bin")
    )


def overlap_join(
    left: DataFrame,
    right: DataFrame,
    keys: list[str],
    left_span: tuple[str, str],
    right_span: tuple[str, str],
    width: int = BIN_WIDTH,
) -> DataFrame:
    """Join rows with equal ``keys`` and overlapping spans. Each pair is emitted once, in the bin where the overlap starts."""
    overlap_start = f"greatest({left_span[0]}, {right_span[0]})"
    overlap_end = f"least({left_span[1]}, {right_span[1]})"
    return skew_join(
        explode_bins(left, *left_span, width),
        explode_bins(right, *right_span, width),
        [*keys, "bin"],
        condition=f"{overlap_start} <= {overlap_end} AND bin = {bin_index_sql(overlap_start, width)}",
    ).drop("bin")


def flag_covered(
    points: DataFrame,
    regions: DataFrame,
    name: str,
    width: int = BIN_WIDTH,
    keys: Sequence[str] = ("chr",),
) -> DataFrame:
    """Flag whether ``pos`` lies in any region with equal ``keys``. Overlapping regions do not duplicate rows."""
    group_keys = [*keys, "bin"]
    longest_per_start = aggregate_by(
        explode_bins(regions, "start_pos", "end_pos", width),
        [*group_keys, "start_pos"],
        _last="max(end_pos)",
    )
    preceding_window = f"PARTITION BY {', '.join(group_keys)} ORDER BY start_pos ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"
    disjoint_regions = longest_per_start.selectExpr(
        *group_keys,
        f"greatest(start_pos, max(_last) OVER ({preceding_window}) + 1) AS _first",
        "_last",
    ).where("_first <= _last")
    joined = skew_join(
        with_columns(points, bin=bin_index_sql("pos", width)),
        disjoint_regions,
        group_keys,
        "left",
        "pos >= _first AND pos <= _last",
    )
    return joined.selectExpr(*points.columns, f"_first IS NOT NULL AS {name}")


def restrict_to_regions(
    points: DataFrame, regions: DataFrame, width: int = BIN_WIDTH
) -> DataFrame:
    """Keep the rows whose ``chr`` and ``pos`` lie in any region."""
    return (
        flag_covered(points, regions, "_inside", width).where("_inside").drop("_inside")
    )


def compute_binned_coverage(
    intervals: DataFrame, keys: list[str], width: int, n_intervals: int | None = None
) -> DataFrame:
    """Return runs of constant, nonzero ``depth`` (the number of covering intervals), split at bin boundaries.

    Intervals become +1 and -1 deltas that are summed per position, first per source partition and then globally. This
    spreads a high-depth pileup across tasks and limits each window to ``width`` + 1 rows. The aggregation uses memory
    per position, so the partition count scales with the number of intervals. Pass an estimate as ``n_intervals`` to
    avoid counting them.
    """
    n_partitions = target_partition_count(
        intervals.sparkSession,
        intervals.count() if n_intervals is None else n_intervals,
    )
    group_keys = [*keys, "bin"]
    clipped_start = (
        f"IF(bin = {bin_index_sql('start_pos', width)}, start_pos, bin * {width})"
    )
    exclusive_end = (
        f"IF(bin = {bin_index_sql('end_pos', width)}, end_pos + 1, (bin + 1) * {width})"
    )
    binned = with_columns(
        explode_bins(intervals, "start_pos", "end_pos", width),
        _origin="spark_partition_id()",
    )
    deltas = binned.repartition(n_partitions, *group_keys, "_origin").selectExpr(
        *group_keys,
        "_origin",
        f"stack(2, {clipped_start}, 1, {exclusive_end}, -1) AS (step_pos, step)",
    )
    partial_sums = aggregate_by(
        deltas, [*group_keys, "_origin", "step_pos"], step="sum(step)"
    ).repartition(n_partitions, *group_keys)
    depth_changes = aggregate_by(
        partial_sums, [*group_keys, "step_pos"], step="sum(step)"
    ).where("step <> 0")
    bin_window = f"PARTITION BY {', '.join(keys)}, bin ORDER BY step_pos"
    return depth_changes.selectExpr(
        *keys,
        "bin",
        "step_pos AS start_pos",
        f"lead(step_pos) OVER ({bin_window}) - 1 AS end_pos",
        f"sum(step) OVER ({bin_window} ROWS UNBOUNDED PRECEDING) AS depth",
    ).where("depth > 0")


def _merge_adjacent_runs(runs: DataFrame, keys: list[str]) -> DataFrame:
    window_spec = f"PARTITION BY {', '.join(keys)} ORDER BY start_pos"
    marked = with_columns(
        runs,
        _opens=f"IF(lag(end_pos) OVER ({window_spec}) + 1 = start_pos, NULL, start_pos)",
    )
    grouped = with_columns(
        marked, start_pos=f"max(_opens) OVER ({window_spec} ROWS UNBOUNDED PRECEDING)"
    )
    return aggregate_by(grouped, [*keys, "start_pos"], end_pos="max(end_pos)")


def merge_runs_across_bins(runs: DataFrame, keys: list[str], width: int) -> DataFrame:
    """Merge disjoint runs with equal ``keys`` that were split at a bin boundary. At most two runs per bin are shuffled."""
    runs = materialize(runs.select(*keys, "start_pos", "end_pos"))
    at_boundary = f"(start_pos % {width} = 0 OR (end_pos + 1) % {width} = 0)"
    return union_by_name(
        runs.where(f"NOT {at_boundary}"),
        _merge_adjacent_runs(runs.where(at_boundary), keys),
    )


def merge_intervals(
    intervals: DataFrame, keys: list[str], width: int = 16 * BIN_WIDTH
) -> DataFrame:
    """Merge overlapping or adjacent intervals with equal ``keys``."""
    return merge_runs_across_bins(
        _merge_adjacent_runs(
            compute_binned_coverage(intervals, keys, width), [*keys, "bin"]
        ),
        keys,
        width,
    )
