"""Read gVCF files into a single DataFrame."""

from pyspark.sql import DataFrame, SparkSession

from varloom.frames import with_columns, with_columns_no_pushdown
from varloom.functions.text import path_segment, percent_decode, dot_to_null
from varloom.operators.joins import LookupTable
from varloom.schemas import GVCF_RECORDS_SCHEMA
from varloom.sinks.gvcf import GVCF_FORMAT, GVCF_INFO
from varloom.sources.files import TextFiles, require_valid_rows
from varloom.sources.vcf import IS_DATA_LINE, extract_info_value, with_format_indices

GVCF_SUFFIXES = (".g.vcf", ".g.vcf.gz")


def _parse_string(field: str) -> str:
    return f"IF({field} = '.', NULL, {percent_decode(field)})"


def _parse_number(field: str, data_type: str) -> str:
    return f"try_cast({dot_to_null(field)} AS {data_type})"


def _parse_list(field: str) -> str:
    """Build a SQL expression that splits a comma-separated field, yielding null if all items are missing."""
    return rf"IF(startswith({field}, '.') AND {field} RLIKE r'\A\.(?:,\.)*+\z', NULL, split({field}, ','))"


def parse_gvcfs(files: TextFiles) -> DataFrame:
    """Parse gVCFs into one row per record and sample, with the ``gvcf_records`` columns and the source ``path``.

    The cohort comes from the parent directory and sample IDs from the ``#CHROM`` line. Reference blocks are kept as
    intervals, and unparseable values become null. A malformed ``line`` yields a single row with a rejection ``reason``.
    """
    metadata_df = with_columns(
        files.headers("#CHROM"),
        folder=percent_decode(path_segment("uri", -2)),
        cohort=percent_decode("folder"),
        columns=r"split(get(header, 0), '\t')",
        samples=f"transform(slice(columns, 10, size(columns)), name -> {_parse_string('name')})",
    )
    header_lookup = LookupTable(
        metadata_df.select("file_id", "path", "cohort", "samples"), ["file_id"]
    )
    lines_df = header_lookup.attach(
        files.lines().where(IS_DATA_LINE), "path", "cohort", "samples"
    )
    validated_df = with_columns_no_pushdown(
        with_columns(
            lines_df,
            fields=r"split(line, '\t')",
            pos=_parse_number("get(fields, 1)", "BIGINT"),
        ),
        reason="""CASE
            WHEN samples IS NULL THEN 'no_header'
            WHEN size(samples) = 0 THEN 'no_samples'
            WHEN size(fields) <> 9 + size(samples) THEN 'field_count'
            WHEN pos IS NULL THEN 'bad_pos'
        END""",
    )
    records_df = with_columns(
        validated_df.selectExpr(
            "*",
            "posexplode_outer(IF(reason IS NULL, samples, NULL)) AS (column_no, sample_id)",
        ),
        format="get(fields, 8)",
        cell="split(get(fields, 9 + column_no), ':')",
        **{
            f"{name}_text": extract_info_value("get(fields, 7)", key)
            for key, name in GVCF_INFO.items()
        },
    )
    return with_columns(
        with_format_indices(records_df, *GVCF_FORMAT),
        chr=_parse_string("fields[0]"),
        ref=_parse_string("get(fields, 3)"),
        end_pos=f"coalesce({_parse_number('end_pos_text', 'BIGINT')}, pos + length(ref) - 1)",
        alts=f"transform({_parse_list('get(fields, 4)')}, alt -> {_parse_string('alt')})",
        qual=_parse_number("get(fields, 5)", "DOUBLE"),
        gt=_parse_string("get(cell, gt_at)"),
        **{
            name: _parse_number(f"get(cell, {name}_at)", "INT") for name in ("dp", "gq")
        },
        **{
            name: f"try_cast({_parse_list(f'get(cell, {name}_at)')} AS ARRAY<INT>)"
            for name in ("ad", "pl", "sb")
        },
        **{
            name: _parse_number(f"{name}_text", "DOUBLE")
            for name in ("mq", "mq_rank_sum", "read_pos_rank_sum")
        },
    ).select(*GVCF_RECORDS_SCHEMA, "path", "reason", "line")


def read_gvcfs(spark: SparkSession, folder: str) -> DataFrame:
    """Read plain or gzipped gVCFs laid out as ``{cohort}/{name}.g.vcf.gz``, failing on any invalid record."""
    return require_valid_rows(
        parse_gvcfs(TextFiles.below(spark, folder, GVCF_SUFFIXES)), *GVCF_RECORDS_SCHEMA
    )
