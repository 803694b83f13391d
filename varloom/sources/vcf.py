"""Parse VCF files into DataFrames of headers, records, rejected lines and calls."""

from collections.abc import Mapping, Sequence
from functools import cached_property, partial

from pyspark.sql import DataFrame, SparkSession

from varloom.errors import InvalidInputError, MissingInputError
from varloom.frames import (
    with_columns,
    with_columns_no_pushdown,
    ensure_parallelism,
    union_by_name,
    aggregate_by,
    run_concurrently,
)
from varloom.functions.text import (
    literal,
    matches,
    parse_double,
    parse_int,
    parse_int_list,
    parse_long,
    dot_to_null,
)
from varloom.operators.joins import LookupTable
from varloom.schemas import LINE_KEY
from varloom.sources.files import TextFiles

VCF_SUFFIXES = (".vcf", ".vcf.gz")
# Extracts the input name that ``VcfFiles.read_named`` prepends to each path.
NAME_FROM_PATH_EXPR = "substring_index(path, '=', 1)"
IS_DATA_LINE = "line <> '' AND NOT startswith(line, '#')"

# Maps each typed call column to its parser. The FORMAT key is the uppercased column name.
_FORMAT_FIELD_PARSERS = {
    "ad": parse_int_list,
    "dp": parse_int,
    "gq": parse_int,
    "pl": parse_int_list,
    "lad": parse_int_list,
}


def extract_file_metadata(lines: DataFrame) -> DataFrame:
    """Return one row per file with its header metadata and data line count.

    ``meta_lines`` holds the ``##`` lines. ``columns`` holds the fields of the first ``#CHROM`` line, or null if absent.
    """

    def find_header_line(prefix: str) -> str:
        return f"get(filter(header, line -> startswith(line, '{prefix}')), 0)"

    def extract_header_values(pattern: str, replacement: str) -> str:
        matching_lines = f"filter(header, line -> line RLIKE '^{pattern}')"
        return f"transform({matching_lines}, line -> regexp_replace(line, '(?s)^{pattern}.*', '{replacement}'))"

    files_df = aggregate_by(
        lines,
        ["path"],
        header="sort_array(collect_list(struct(line_no, line)) FILTER (WHERE startswith(line, '#'))).line",
        n_data_lines=f"count_if({IS_DATA_LINE})",
    )
    return with_columns(
        files_df,
        meta_lines="filter(header, line -> startswith(line, '##'))",
        columns=rf"split({find_header_line('#CHROM')}, '\t')",
        has_columns="columns IS NOT NULL",
        samples="IF(has_columns, slice(columns, 10, size(columns)), array())",
        contigs=extract_header_values("##contig=<ID=([^,>]*)", "$1"),
        info_numbers=extract_header_values(
            "##INFO=<ID=([^,>]*),Number=([^,>]*)", "$1=$2"
        ),
        format_numbers=extract_header_values(
            "##FORMAT=<ID=([^,>]*),Number=([^,>]*)", "$1=$2"
        ),
        csq_layout=f"""get(regexp_extract_all({find_header_line("##INFO=<ID=CSQ,")}, 'Format: ([^"]*)"'), 0)""",
        csq_fields="coalesce(split(csq_layout, '[|]'), array())",
    ).drop("header", "csq_layout")


class VcfFiles:
    """A set of VCF files backed by a DataFrame of lines (``path``, ``line_no``, ``line``).

    Each line is parsed against its own file's header. Invalid lines never fail a load; ``problems`` reports them.
    Pass a ``listing`` with ``path`` and ``uri`` columns to also track empty files.
    """

    def __init__(self, lines: DataFrame, listing: DataFrame | None = None):
        self.spark = lines.sparkSession
        self.lines = lines
        self.listing = listing

    @classmethod
    def read(cls, spark: SparkSession, path: str) -> "VcfFiles":
        """Read a plain or gzipped VCF file, or all VCF files under a directory."""
        files = TextFiles.below(spark, path, VCF_SUFFIXES)
        return cls(files.numbered_lines(), files.listing)

    @classmethod
    def read_named(
        cls, spark: SparkSession, paths: Mapping[str, Sequence[str]]
    ) -> "VcfFiles":
        """Read named groups of files and directories, failing if any path is missing or empty.

        Use ``NAME_FROM_PATH_EXPR`` to recover the name from the ``path`` column.
        """

        def list_named_files(name: str, path: str) -> DataFrame:
            listing_df = TextFiles.below(spark, path, VCF_SUFFIXES).listing
            if listing_df.isEmpty():
                raise MissingInputError(f"no VCF file in {path}")
            parent_dir = "".join(path.rstrip("/").rpartition("/")[:2])
            return with_columns(
                listing_df, path=f"concat({literal(f'{name}={parent_dir}')}, path)"
            )

        if not any(paths.values()) or any("=" in name for name in paths):
            raise InvalidInputError(
                "need at least one VCF, under a name that has no '=' in it"
            )
        listings = run_concurrently(
            spark,
            *(
                partial(list_named_files, name, path)
                for name in paths
                for path in paths[name]
            ),
        )
        text_files = TextFiles(union_by_name(*listings).distinct())
        vcf_files = cls(text_files.numbered_lines(), text_files.listing)
        if empty_file := vcf_files.inventory().where("n_lines = 0").first():
            raise MissingInputError(
                f"empty file: {empty_file['path'].partition('=')[2]}"
            )
        return vcf_files

    @classmethod
    def read_parts(cls, spark: SparkSession, folder: str) -> "VcfFiles":
        """Read VCFs published by this package. Their gzipped part files are small enough to read in place."""
        files = TextFiles.below(spark, folder, [".vcf.gz"])
        lines_df = LookupTable(files.listing.drop("uri"), ["file_id"]).attach(
            files.lines(), "path"
        )
        vcf_files = cls(lines_df.select(*LINE_KEY, "line"), files.listing)
        vcf_files.header_lines = files.headers("#").selectExpr(
            "path", "posexplode(header) AS (line_no, line)"
        )
        return vcf_files

    @cached_property
    def header_lines(self) -> DataFrame:
        """Header lines of all files. Parquet statistics let this scan skip the data lines."""
        return self.lines.where("startswith(line, '#')")

    @cached_property
    def headers(self) -> LookupTable:
        """Lookup table of ``extract_file_metadata`` results, keyed by path, for files with header lines."""
        return LookupTable(
            extract_file_metadata(self.header_lines).drop("n_data_lines"), ["path"]
        )

    def inventory(self) -> DataFrame:
        """Return each file's ``path``, ``uri``, ``n_lines``, ``n_data_lines`` and content ``digest``."""
        count_exprs = {
            "n_lines": "count(*)",
            "n_data_lines": f"count_if({IS_DATA_LINE})",
        }
        file_stats_df = aggregate_by(
            self.lines,
            ["path"],
            **count_exprs,
            digest="bit_xor(xxhash64(line_no, line))",
        )
        if self.listing is None:
            return with_columns(file_stats_df, uri="path")
        return (
            self.listing.select("path", "uri")
            .join(file_stats_df, "path", "left")
            .fillna(0)
        )

    @cached_property
    def _data_lines(self) -> DataFrame:
        return ensure_parallelism(self.lines, *LINE_KEY).where(IS_DATA_LINE)

    def _checked(self, *header_columns: str) -> DataFrame:
        """Validate data lines, adding a rejection ``reason`` that is null for valid lines.

        The sample columns remain unsplit in the tenth element of ``fields``.
        """
        lines_df = self.headers.attach(
            self._data_lines,
            "array_size(columns) AS n_columns",
            *header_columns,
            how="left",
        )
        fields_df = with_columns(
            lines_df,
            fields=r"split(line, '\t', 10)",
            n_fields=r"octet_length(line) - octet_length(replace(line, '\t', '')) + 1",
        )
        return with_columns_no_pushdown(
            fields_df,
            reason=f"""CASE
                WHEN n_columns IS NULL THEN 'no_header'
                WHEN n_fields < 8 OR n_fields <> n_columns THEN 'field_count'
                WHEN coalesce({parse_long("get(fields, 1)")}, 0) = 0 THEN 'bad_pos'
                WHEN NOT {matches("get(fields, 3)", "[ACGTNacgtn]+")} THEN 'bad_ref'
                WHEN array_contains(split(get(fields, 4), ','), '') THEN 'bad_alt'
            END""",
        )

    def problems(self) -> DataFrame:
        """Return invalid data lines with their first matching ``reason``, plus a line 0 row per file with no data."""
        invalid_df = (
            self._checked()
            .where("reason IS NOT NULL")
            .select(*LINE_KEY, "reason", "line")
        )
        no_records_df = self.inventory().where("n_data_lines = 0")
        return union_by_name(
            invalid_df,
            no_records_df.selectExpr("path", "0L AS line_no", "'no_records' AS reason"),
        )

    def records(self, *header_columns: str, **header_expressions: str) -> DataFrame:
        """Return valid records with typed site columns and the raw ``format`` and ``cells``.

        ``header_columns`` adds columns from ``headers``; ``header_expressions`` adds named SQL expressions over them.
        """
        return (
            self._checked(
                *header_columns,
                *(f"{expr} AS {name}" for name, expr in header_expressions.items()),
            )
            .where("reason IS NULL")
            .selectExpr(
                *LINE_KEY,
                "get(fields, 0) AS chr",
                "try_cast(get(fields, 1) AS BIGINT) AS pos",
                f"{dot_to_null('get(fields, 2)')} AS id",
                "upper(get(fields, 3)) AS ref",
                "IF(get(fields, 4) = '.', array(), split(upper(get(fields, 4)), ',')) AS alts",
                f"{parse_double('get(fields, 5)')} AS qual",
                f"{dot_to_null('get(fields, 6)')} AS filter",
                f"{dot_to_null('get(fields, 7)')} AS info",
                "greatest(n_fields - 9, 0) AS n_samples",
                "get(fields, 8) AS format",
                "get(fields, 9) AS cells",
                *header_columns,
                *header_expressions,
            )
        )


def read_sites(spark: SparkSession, path: str) -> DataFrame:
    """Read ``chr``, ``pos``, ``id``, ``ref`` and ``alt`` in a single pass. Assumes the VCFs are valid."""
    lines_df = TextFiles.below(spark, path, VCF_SUFFIXES).lines().where(IS_DATA_LINE)
    return with_columns(
        lines_df, fields=r"split(substring_index(line, '\t', 5), '\t')"
    ).selectExpr(
        "fields[0] AS chr",
        "BIGINT(fields[1]) AS pos",
        f"{dot_to_null('fields[2]')} AS id",
        "fields[3] AS ref",
        "fields[4] AS alt",
    )


def extract_info_value(info: str, key: str) -> str:
    """Build a SQL expression for the first INFO value with ``key``: an empty string for a flag, null if absent."""
    return rf"get(regexp_extract_all({info}, r'(?:\A|;){key}(?:=([^;]*)|(?=;|\z))'), 0)"


def with_format_indices(records_df: DataFrame, *field_names: str) -> DataFrame:
    """Add a ``{name}_at`` column per field: the 0-based index of its uppercased name in FORMAT, or -1 if absent."""
    index_exprs = {
        f"{name}_at": f"INT(array_position(format_keys, '{name.upper()}')) - 1"
        for name in field_names
    }
    return with_columns(records_df, format_keys="split(format, ':')", **index_exprs)


def unpivot_calls(records_df: DataFrame, *passthrough_columns: str) -> DataFrame:
    """Unpivot sample columns into one typed row per record and sample. Requires the ``samples`` header column."""
    fields = ["gt", *_FORMAT_FIELD_PARSERS]
    indexed_df = with_columns(
        with_format_indices(records_df.where("n_samples > 0"), *fields),
        cells=r"split(cells, '\t')",
    )
    exploded_df = indexed_df.selectExpr(
        *passthrough_columns,
        *(f"{name}_at" for name in fields),
        "posexplode(arrays_zip(samples, cells)) AS (sample_index, call)",
    )
    return with_columns(exploded_df, cell="split(call.cells, ':')").selectExpr(
        *passthrough_columns,
        "sample_index + 1 AS sample_no",
        "call.samples AS sample_id",
        "IF(get(cell, gt_at) <> '', get(cell, gt_at), '.') AS gt",
        *(
            f"{parse(f'get(cell, {name}_at)')} AS {name}"
            for name, parse in _FORMAT_FIELD_PARSERS.items()
        ),
    )
