"""The six per-site features used for hard filtering and recalibration."""

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf

from varloom.frames import with_columns, aggregate_by
from varloom.functions.text import parse_double, nan_to_null
from varloom.operators.combine import filter_variant_records
from varloom.schemas import SITE_KEY
from varloom.sources.vcf import extract_info_value

# Maps each feature column to its VCF INFO key.
FEATURE_KEYS = {
    "qd": "QD",
    "mq": "MQ",
    "mq_rank_sum": "MQRankSum",
    "read_pos_rank_sum": "ReadPosRankSum",
    "fs": "FS",
    "sor": "SOR",
}

_MAX_FS = 3000.0
_MIN_FS = 0.001
_TIE_TOLERANCE = 1e-7
_MAX_TERMS_PER_BATCH = 1 << 18
_RANK_SUM_COLUMNS = ["mq_rank_sum", "read_pos_rank_sum"]
_STRAND_COUNT_COLUMNS = ("ref_forward", "ref_reverse", "alt_forward", "alt_reverse")


def parse_info_features(records: DataFrame) -> DataFrame:
    """Parse feature columns from the INFO field. Anything other than a single finite number becomes null."""
    raw_features = with_columns(
        records,
        **{name: extract_info_value("info", key) for name, key in FEATURE_KEYS.items()},
    )
    return with_columns(
        raw_features, **{name: parse_double(name) for name in FEATURE_KEYS}
    )


def aggregate_site_features(records: DataFrame) -> DataFrame:
    """Aggregate mapping quality, rank sums and strand counts over the variant records that start at each site."""
    sample_features = filter_variant_records(records).selectExpr(
        *SITE_KEY,
        "sample_id",
        *(f"{nan_to_null(name)} AS {name}" for name in ("mq", *_RANK_SUM_COLUMNS)),
        "IF(size(sb) = 4 AND forall(sb, reads -> reads >= 0), sb, NULL) AS sb",
    )
    return aggregate_by(
        sample_features.distinct(),
        SITE_KEY,
        mq="sqrt(avg(mq * mq))",
        **{name: f"median({name})" for name in _RANK_SUM_COLUMNS},
        **{
            name: f"sum(sb[{index}])"
            for index, name in enumerate(_STRAND_COUNT_COLUMNS)
        },
    )


def with_features(sites: DataFrame, site_features: DataFrame) -> DataFrame:
    """Add all six features to the rows from ``call_sites``, using the output of ``aggregate_site_features``."""
    a, b, c, d = (f"({name} + 1D)" for name in _STRAND_COUNT_COLUMNS)
    odds_ratio = f"""ln({a} * {d} / ({b} * {c}) + {b} * {c} / ({a} * {d}))
        + ln(least({a}, {b}) / greatest({a}, {b})) - ln(least({c}, {d}) / greatest({c}, {d}))"""
    enriched = with_columns(
        sites.join(site_features, SITE_KEY, "left"),
        sor=odds_ratio,
        qd="try_divide(qual, carrier_dp)",
    )
    fisher_udf = arrow_udf(_fisher_strand_batch, "double")
    return enriched.withColumn("fs", fisher_udf(*_STRAND_COUNT_COLUMNS)).drop(
        *_STRAND_COUNT_COLUMNS
    )


def _compute_log_p_values(
    tables: np.ndarray, low: np.ndarray, high: np.ndarray
) -> np.ndarray:
    """Compute each table's log p-value by summing hypergeometric terms from ``low`` to ``high``.

    Terms are computed by recurrence, with one row per table.
    """
    a, b, c, d = tables.T[:, :, None].astype(np.float64)
    x = low[:, None] + np.arange((high - low).max())
    ratios = np.where(
        x < high[:, None], (a + b - x) * (a + c - x) / ((x + 1) * (d - a + x + 1)), 0
    )
    with np.errstate(divide="ignore"):
        log_terms = np.pad(np.log(ratios).cumsum(axis=1), ((0, 0), (1, 0)))
    log_terms -= np.take_along_axis(log_terms, tables[:, :1] - low[:, None], axis=1)
    log_tails = np.where(log_terms <= math.log1p(_TIE_TOLERANCE), log_terms, -np.inf)
    log_max = log_terms.max(axis=1)
    return (
        np.log(np.exp(log_tails).sum(axis=1))
        - log_max
        - np.log(np.exp(log_terms - log_max[:, None]).sum(axis=1))
    )


def compute_fisher_strand(tables: np.ndarray) -> np.ndarray:
    """Compute Phred-scaled p-values for the two-sided Fisher exact test.

    Each row ``a, b, c, d`` represents the contingency table [[a, b], [c, d]].
    """
    a, b, c, d = tables.T
    low = np.maximum(0, a - d)
    high = a + np.minimum(b, c)
    # By Hoeffding's bound, tables further than this from the mean have a total probability below 1e-340.
    max_deviation = np.ceil(20 * np.sqrt(high - low)).astype(np.int64) + 2
    mean = ((a + b) / np.maximum(a + b + c + d, 1) * (a + c)).astype(np.int64)
    low = np.maximum(low, mean - max_deviation)
    high = np.minimum(high, mean + max_deviation)
    phred = np.full(len(tables), _MAX_FS)
    size_buckets = np.where((low <= a) & (a <= high), np.frexp(high - low + 1)[1], 0)
    for bucket in np.unique(size_buckets[size_buckets > 0]):
        indices = np.flatnonzero(size_buckets == bucket)
        for batch in np.array_split(
            indices,
            min(
                len(indices), 1 + (len(indices) << int(bucket)) // _MAX_TERMS_PER_BATCH
            ),
        ):
            phred[batch] = (
                -10
                / math.log(10)
                * _compute_log_p_values(tables[batch], low[batch], high[batch])
            )
    return np.where(phred < _MIN_FS, 0, np.minimum(phred, _MAX_FS))


def _fisher_strand_batch(
    a: pa.Array, b: pa.Array, c: pa.Array, d: pa.Array
) -> pa.Array:
    tables = np.column_stack(
        [counts.fill_null(0).to_numpy() for counts in (a, b, c, d)]
    )
    return pa.array(compute_fisher_strand(tables), mask=np.asarray(a.is_null()))
