"""Per-sample QC checks and cohort-level summaries of QC reports."""

from dataclasses import dataclass

from pyspark.sql import DataFrame

from varloom.frames import with_columns, aggregate_by
from varloom.functions.text import format_fixed_point, sql_literals

FAILURE_REASONS = ("LOW_COVERAGE", "LOW_MAPPING_RATE", "ABNORMAL_TSTV")


@dataclass(frozen=True)
class QcThresholds:
    """Inclusive thresholds that a sample must meet to pass QC. The defaults are for whole genomes."""

    min_coverage: float = 30
    min_mapping_rate: float = 95.0
    min_tstv: float = 1.8
    max_tstv: float = 2.5


GENOME_THRESHOLDS = QcThresholds()
EXOME_THRESHOLDS = QcThresholds(min_coverage=100, min_tstv=3.0, max_tstv=3.5)


def compute_sample_metrics(
    coverage: DataFrame, flag_stats: DataFrame, variant_stats: DataFrame
) -> DataFrame:
    """Join per-sample statistics into QC metrics for every sample that has reads or gVCF records."""
    joined = coverage.join(flag_stats, "sample_id").join(
        variant_stats, "sample_id", "full"
    )
    return joined.selectExpr(
        "sample_id",
        "mean_coverage",
        "mapping_rate",
        "tstv_ratio",
        "coalesce(n_blocks + n_records, 0) AS n_variants",
    )


def apply_qc_thresholds(
    metrics: DataFrame, thresholds: QcThresholds = GENOME_THRESHOLDS
) -> DataFrame:
    """Set ``qc_status`` and ``fail_reasons``. Checks use unrounded values, and a null metric fails its check."""
    min_tstv = float(thresholds.min_tstv)
    max_tstv = float(thresholds.max_tstv)
    min_coverage = thresholds.min_coverage
    min_mapping_rate = float(thresholds.min_mapping_rate)
    checks = [
        (
            "mean_coverage",
            f">= {min_coverage}D",
            f"LOW_COVERAGE(%sx < {min_coverage:g}x); ",
        ),
        (
            "mapping_rate",
            f">= {min_mapping_rate}D",
            f"LOW_MAPPING_RATE(%s%% < {min_mapping_rate}%%); ",
        ),
        (
            "tstv_ratio",
            f"BETWEEN {min_tstv}D AND {max_tstv}D",
            f"ABNORMAL_TSTV(%s, expected {min_tstv}-{max_tstv}); ",
        ),
    ]
    reason_exprs = ", ".join(
        f"IF({metric} {condition}, '', format_string('{message}', coalesce({format_fixed_point(metric, 2)}, 'NA')))"
        for metric, condition, message in checks
    )
    checked_metrics = with_columns(metrics, _reasons=f"concat({reason_exprs})")
    return with_columns(
        checked_metrics, qc_status="_reasons = ''", fail_reasons="_reasons"
    ).drop("_reasons")


def apply_exome_thresholds(
    reports: DataFrame, samples: DataFrame, thresholds: QcThresholds = EXOME_THRESHOLDS
) -> DataFrame:
    """Filter reports to exome samples and recompute their QC results using exome thresholds."""
    return apply_qc_thresholds(
        reports.join(samples.where("assay = 'WES'"), "sample_id", "left_semi"),
        thresholds,
    )


def summarize_cohort_qc(reports: DataFrame) -> DataFrame:
    """Return one row with the pass rate and summary statistics for each metric. A null status counts as failed."""
    passed_count = "count_if(qc_status)"
    failed_count = "count_if(qc_status IS NOT TRUE)"
    return aggregate_by(
        reports,
        [],
        total="count(*)",
        passed=passed_count,
        failed=failed_count,
        passed_pct=f"try_divide(100 * {passed_count}, count(*))",
        failed_pct=f"try_divide(100 * {failed_count}, count(*))",
        coverage_mean="avg(mean_coverage)",
        coverage_sd="stddev_samp(mean_coverage)",
        coverage_min="min(mean_coverage)",
        coverage_max="max(mean_coverage)",
        mapping_rate_mean="avg(mapping_rate)",
        mapping_rate_sd="stddev_samp(mapping_rate)",
        tstv_mean="avg(tstv_ratio)",
        tstv_sd="stddev_samp(tstv_ratio)",
    )


def count_failures_by_reason(reports: DataFrame) -> DataFrame:
    """Count the failed reports that list each failure reason."""
    candidate_reasons = reports.where("NOT qc_status").selectExpr(
        "fail_reasons", f"explode(array({sql_literals(FAILURE_REASONS)})) AS reason"
    )
    return aggregate_by(
        candidate_reasons.where("contains(fail_reasons, reason)"),
        ["reason"],
        n_samples="count(*)",
    )
