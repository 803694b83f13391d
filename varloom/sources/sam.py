"""Read alignment records from SAM files."""

from pyspark.sql import DataFrame, SparkSession

from varloom.frames import with_columns, with_columns_no_pushdown
from varloom.functions.text import path_segment
from varloom.operators.joins import LookupTable
from varloom.schemas import ALIGNMENTS_SCHEMA
from varloom.sources.files import TextFiles, require_valid_rows

SAM_SUFFIXES = (".sam", ".sam.gz")
_MANDATORY_FIELD_COUNT = 11


def _extract_tag(fields: str, tag: str) -> str:
    return rf"get(regexp_extract_all({fields}, '(?:^|\t){tag}:([^\t]*)'), 0)"


def parse_sam(files: TextFiles) -> DataFrame:
    """Parse SAM files into one ``alignments`` row per read, plus ``path``, ``line`` and a ``reason`` if invalid.

    If a file's read groups declare a single sample, all its reads are assigned to that sample. With several samples,
    each read is resolved by its read group. With none, the sample ID defaults to the file name without its extension.
    """
    metadata_df = with_columns(
        files.headers("@RG"),
        group_ids=f"transform(header, line -> {_extract_tag('line', 'ID')})",
        group_samples=f"transform(header, line -> {_extract_tag('line', 'SM')})",
        samples="array_distinct(array_compact(group_samples))",
        only_sample=f"""CASE size(samples)
            WHEN 0 THEN regexp_replace({path_segment("path", -1)}, '[.]sam([.]gz)?$', '') WHEN 1 THEN samples[0] END""",
    )
    metadata_columns = ["path", "only_sample", "group_ids", "group_samples"]
    lines_df = files.lines().where("line <> '' AND NOT startswith(line, '@')")
    fields_df = with_columns(
        LookupTable(
            metadata_df.select("file_id", *metadata_columns), ["file_id"]
        ).attach(lines_df, *metadata_columns),
        fields=rf"split(line, '\t', {_MANDATORY_FIELD_COUNT + 1})",
        tags=f"get(fields, {_MANDATORY_FIELD_COUNT})",
    )
    read_group_sample_expr = f"get(group_samples, INT(array_position(group_ids, {_extract_tag('tags', 'RG:Z')})) - 1)"
    required_fields_df = with_columns_no_pushdown(
        fields_df,
        sample_id=f"coalesce(only_sample, {read_group_sample_expr})",
        flag="try_cast(get(fields, 1) AS INT)",
        start="try_cast(get(fields, 3) AS BIGINT)",
        mapq="try_cast(get(fields, 4) AS INT)",
        tlen="try_cast(get(fields, 8) AS BIGINT)",
    )
    return with_columns(
        required_fields_df,
        qname="fields[0]",
        chr="nullif(get(fields, 2), '*')",
        pos="nullif(start, 0)",
        cigar="nullif(get(fields, 5), '*')",
        read_length="octet_length(nullif(get(fields, 9), '*'))",
        nm=f"try_cast({_extract_tag('tags', 'NM:i')} AS INT)",
        reason=f"""CASE
            WHEN size(fields) < {_MANDATORY_FIELD_COUNT} THEN 'field_count'
            WHEN flag IS NULL OR start IS NULL OR mapq IS NULL OR tlen IS NULL THEN 'bad_number'
            WHEN sample_id IS NULL THEN 'unknown_read_group'
        END""",
    ).select(*ALIGNMENTS_SCHEMA, "path", "reason", "line")


def read_sam(spark: SparkSession, path: str) -> DataFrame:
    """Read a plain or gzipped SAM file, or all SAM files under a directory, failing on any invalid record."""
    return require_valid_rows(
        parse_sam(TextFiles.below(spark, path, SAM_SUFFIXES)), *ALIGNMENTS_SCHEMA
    )
