"""Read and parse per-sample QC reports."""

from pyspark.sql import DataFrame, SparkSession

from varloom.frames import with_columns
from varloom.functions.text import matches, parse_double
from varloom.schemas import SAMPLE_QC_SCHEMA
from varloom.sinks.tsv import QC_REPORT_SUFFIX
from varloom.sources.files import list_files


def parse_qc_reports(files_df: DataFrame) -> DataFrame:
    """Parse the QC reports in a file listing into one DataFrame, resolving columns by each file's header.

    The output has the report columns plus ``path``, ``modified_at`` and ``row_no``. Missing columns and unparseable
    values become null. No shuffle is required, so the listing can be a streaming DataFrame.
    """
    reports_df = with_columns(
        files_df.where(f"endswith(path, '{QC_REPORT_SUFFIX}')"),
        lines=r"array_remove(split(body, '\r?\n'), '')",
    )
    lines_df = with_columns(reports_df, names=r"split(get(lines, 0), '\t')").selectExpr(
        "path", "modified_at", "names", "posexplode(lines) AS (row_no, line)"
    )
    fields_df = with_columns(
        lines_df.where("row_no > 0"),
        cells=r"split(line, '\t')",
        **{
            name: f"nullif(get(cells, INT(array_position(names, '{name}')) - 1), '')"
            for name in SAMPLE_QC_SCHEMA
        },
        rate_number=r"regexp_replace(mapping_rate, r'%\z', '')",
    )
    return fields_df.selectExpr(
        "path",
        "modified_at",
        "row_no",
        "sample_id",
        f"{parse_double('mean_coverage')} AS mean_coverage",
        f"{parse_double('rate_number')} AS mapping_rate",
        f"{parse_double('tstv_ratio')} AS tstv_ratio",
        f"IF({matches('n_variants', '[+-]?[0-9]+')}, try_cast(n_variants AS BIGINT), NULL) AS n_variants",
        "CASE lower(qc_status) WHEN 'true' THEN true WHEN 'false' THEN false END AS qc_status",
        "fail_reasons",
    )


def read_qc_reports(spark: SparkSession, folder: str) -> DataFrame:
    """Read all QC reports under a directory using ``parse_qc_reports``."""
    return parse_qc_reports(list_files(spark, folder, QC_REPORT_SUFFIX))
