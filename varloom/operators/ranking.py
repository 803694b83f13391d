"""Running totals and order statistics over groups of any size."""

from pyspark.sql import DataFrame

from varloom.frames import with_columns, materialize, aggregate_by


def with_running_totals(
    df: DataFrame, keys: list[str], order_by: list[str], value_columns: list[str]
) -> DataFrame:
    """Add a running total ``{column}_so_far``, in ascending ``order_by`` order, and a group total ``{column}_total``.

    A plain window would sort an entire group in one task. Instead, rows are range-partitioned into roughly equal
    sizes, and each partition is summed independently and offset by the preceding partitions. Keys must not be null.
    """
    partitioned = materialize(
        with_columns(
            df.repartitionByRange(*keys, *order_by), _range="spark_partition_id()"
        )
    )
    group_window = f"PARTITION BY {', '.join(keys)}"
    offset_window = f"{group_window} ORDER BY _range ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"
    local_window = f"{group_window}, _range ORDER BY {', '.join(order_by)} ROWS UNBOUNDED PRECEDING"
    offsets = aggregate_by(
        partitioned,
        [*keys, "_range"],
        **{column: f"sum({column})" for column in value_columns},
    ).selectExpr(
        *keys,
        "_range",
        *(
            f"coalesce(sum({column}) OVER ({offset_window}), 0) AS {column}_so_far"
            for column in value_columns
        ),
        *(
            f"sum({column}) OVER ({group_window}) AS {column}_total"
            for column in value_columns
        ),
    )
    totals = {
        f"{column}_so_far": f"{column}_so_far + sum({column}) OVER ({local_window})"
        for column in value_columns
    }
    return with_columns(partitioned.join(offsets, [*keys, "_range"]), **totals).drop(
        "_range"
    )


def with_row_number(
    df: DataFrame, keys: list[str], order_by: list[str], output_column: str
) -> DataFrame:
    """Add consecutive row numbers per group, starting at 1. ``order_by`` must be unique within each group."""
    numbered = with_running_totals(
        with_columns(df, _rows="1"), keys, order_by, ["_rows"]
    )
    return numbered.selectExpr(*df.columns, f"_rows_so_far AS {output_column}")


def compute_exact_median(
    df: DataFrame, keys: list[str], value_column: str, output_column: str
) -> DataFrame:
    """Compute the exact median of each group with non-null values, averaging the middle two for an even count."""
    counts = aggregate_by(
        df.where(f"{value_column} IS NOT NULL"), [*keys, value_column], n="count(*)"
    )
    lower = f"min({value_column}) FILTER (WHERE 2 * n_so_far >= n_total)"
    upper = f"min({value_column}) FILTER (WHERE 2 * n_so_far > n_total)"
    return aggregate_by(
        with_running_totals(counts, keys, [value_column], ["n"]),
        keys,
        **{output_column: f"({lower} + {upper}) / 2"},
    )
