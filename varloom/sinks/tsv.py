"""Writers for tab-separated output."""

import posixpath
from collections.abc import Iterable

from pyspark.sql import DataFrame

from varloom.frames import with_columns, single_row_df
from varloom.functions.text import encode_file_name, literal, literal_map, null_to_dot
from varloom.schemas import ANNOTATIONS_SCHEMA, SAMPLE_QC_SCHEMA
from varloom.sinks.text_files import write_files
from varloom.sinks.versions import VersionedFolder

QC_REPORT_SUFFIX = ".qc_summary.tsv"

_CSV_OPTIONS = {
    "sep": "\t",
    "escape": '"',
    "emptyValue": "",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}


def _tsv_line_expr(columns: Iterable[str]) -> str:
    return f"to_csv(struct({', '.join(columns)}), {literal_map(_CSV_OPTIONS)})"


def _tsv_header_expr(columns: Iterable[str]) -> str:
    return literal("\t".join(columns))


def write_tsv(df: DataFrame, path: str, order_by: list[str]) -> int:
    """Write a single sorted TSV file with a header and return its row count. Nulls are written as empty fields."""
    folder, name = posixpath.split(path)
    header = single_row_df(
        df.sparkSession, file=literal(name), header=_tsv_header_expr(df.columns)
    )
    return write_files(
        with_columns(df, file=literal(name)),
        _tsv_line_expr(df.columns),
        header,
        folder or ".",
        order_by,
    )


def write_qc_reports(sample_qc: DataFrame, folder: str) -> int:
    """Write ``{sample_id}.qc_summary.tsv`` for each row of a table with one row per sample."""
    reports = with_columns(
        sample_qc,
        file=encode_file_name(f"concat(sample_id, '{QC_REPORT_SUFFIX}')"),
        header=_tsv_header_expr(SAMPLE_QC_SCHEMA),
    )
    return write_files(reports, _tsv_line_expr(SAMPLE_QC_SCHEMA), reports, folder, [])


def write_annotation_tsv(annotations: DataFrame, root: str) -> str:
    """Publish the 31 annotation columns as headerless, unquoted TSV with ``.`` for null; return the output folder."""

    def replace_delimiters(expr: str) -> str:
        return rf"replace(replace(replace({expr}, '\t', ' '), '\r', ' '), '\n', ' ')"

    fields = (
        null_to_dot(replace_delimiters(name) if dtype == "string" else name)
        for name, dtype in ANNOTATIONS_SCHEMA.items()
    )
    with VersionedFolder(annotations.sparkSession, root).publish() as version:
        annotations.selectExpr(rf"concat_ws('\t', {', '.join(fields)})").write.text(
            version.path
        )
    return version.path
