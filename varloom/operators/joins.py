"""Equi-joins that handle skewed join keys."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, col, expr

from varloom.frames import materialize_with_metrics

BROADCAST_LIMIT_BYTES = 64 * 1024 * 1024
_MAX_IN_LIST_SIZE = 1000


def _join(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    how: str,
    condition: str | None,
) -> DataFrame:
    key_aliases = {key: f"_right_{key}" for key in keys}
    predicates = [f"{key} = {alias}" for key, alias in key_aliases.items()] + (
        [f"({condition})"] if condition else []
    )
    return left.join(
        right.withColumnsRenamed(key_aliases), expr(" AND ".join(predicates)), how
    ).drop(*key_aliases.values())


def skew_join(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    condition: str | None = None,
) -> DataFrame:
    """Join on ``keys`` and an optional SQL ``condition`` in a way that lets Spark split skewed partitions.

    Adaptive query execution splits a skewed partition only if both sides read directly from a shuffle. A side that
    was just aggregated by the same keys does not, so a single task would process the hot key. Adding a hash of the
    keys to the join keys forces a separate shuffle on each side.
    """
    key_hash = f"xxhash64({', '.join(keys)}) AS _key_hash"
    left = left.selectExpr("*", key_hash)
    right = right.selectExpr("*", key_hash)
    return _join(left, right, ["_key_hash", *keys], how, condition).drop("_key_hash")


def semi_join(left: DataFrame, right: DataFrame, column: str) -> DataFrame:
    """Semi-join on one column. A small ``right`` side becomes an IN filter, which enables data skipping in the scan."""
    values = [value for (value,) in right.select(column).take(_MAX_IN_LIST_SIZE + 1)]
    if len(values) > _MAX_IN_LIST_SIZE:
        return skew_join(left, right.select(column), [column], "left_semi")
    return left.where(col(column).isin(values))


class LookupTable:
    """A table that is usually much smaller than the data it is joined to, such as file headers joined to file contents.

    The table is materialized once and its size is measured. If it fits within ``broadcast_limit`` it is broadcast, so
    the large side is never shuffled; otherwise it is joined with ``skew_join``.
    """

    def __init__(
        self,
        table: DataFrame,
        keys: Sequence[str],
        broadcast_limit: int = BROADCAST_LIMIT_BYTES,
    ):
        self.table, metrics = materialize_with_metrics(
            table, size="coalesce(sum(octet_length(to_json(struct(*)))), 0)"
        )
        self.keys = list(keys)
        self.is_broadcast = metrics["size"] <= broadcast_limit

    def attach(
        self,
        df: DataFrame,
        *columns: str,
        how: str = "inner",
        condition: str | None = None,
    ) -> DataFrame:
        """Join the lookup table's ``columns`` (SQL expressions) onto ``df``."""
        table = self.table.selectExpr(*self.keys, *columns)
        if self.is_broadcast:
            return _join(df, broadcast(table), self.keys, how, condition)
        return skew_join(df, table, self.keys, how, condition)

    def narrow(self, df: DataFrame) -> DataFrame:
        """Drop rows whose key is not in the lookup table, if that needs no shuffle. Use it to prefilter a later join."""
        return self.attach(df, how="left_semi") if self.is_broadcast else df
