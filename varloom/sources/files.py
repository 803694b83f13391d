"""Read directory trees as DataFrames: file listings, the contents of small files and numbered lines of large ones."""

import codecs
import io
import math
from collections import deque
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from functools import partial
from itertools import batched, takewhile

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyarrow import fs as arrow_fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, col

from varloom.errors import InvalidInputError, MissingInputError
from varloom.frames import (
    with_columns,
    materialize,
    materialize_with_metrics,
    single_row_df,
    union_by_name,
    aggregate_by,
)
from varloom.functions.text import literal
from varloom.operators.joins import LookupTable
from varloom.schemas import STORED_FILES_SCHEMA, to_ddl
from varloom.storage import UNPUBLISHED_DIR, Location, task_filesystem

SPLIT_BYTES = 128 << 20

_ENTRY_SCHEMA = pa.schema(
    {
        "path": pa.string(),
        "size_bytes": pa.int64(),
        "modified_at": pa.timestamp("us"),
        "body": pa.string(),
        "is_folder": pa.bool_(),
    }
)
_ENTRIES_PER_BATCH = 10_000
_EXTRA_FOLDERS_PER_TASK = 200
_READ_BYTES = 4 << 20


def list_files(
    spark: SparkSession, folder: str, read_suffix: str | None = None
) -> DataFrame:
    """Recursively list the files under ``folder`` using ``STORED_FILES_SCHEMA``, with paths prefixed by ``folder``.

    Unlike Spark's built-in listing, this includes empty files and names that start with an underscore or a dot; only
    drafts and retired versions of this package's outputs are excluded. Listing runs on the executors. If
    ``read_suffix`` is set, only files with that suffix are returned, with their contents in ``body``.
    """
    uri = Location(spark, folder).require("folder").uri
    parallelism = spark.sparkContext.defaultParallelism
    listings = []
    folders = single_row_df(spark, path="''")
    n_folders = 1
    while n_folders:
        repartitioned = (
            folders.repartition(min(n_folders, parallelism), "path")
            if listings
            else folders
        )
        listing = repartitioned.mapInArrow(
            partial(_list_folders, uri),
            to_ddl({**STORED_FILES_SCHEMA, "is_folder": "boolean"}),
        )
        entries, metrics = materialize_with_metrics(
            listing, folders="count_if(is_folder)"
        )
        listings.append(entries.where("NOT is_folder").drop("is_folder"))
        folders = entries.where("is_folder").select("path")
        n_folders = metrics["folders"]
    files = union_by_name(*listings)
    if read_suffix is not None:
        matching_files = files.where(
            f"endswith(path, {literal(read_suffix)})"
        ).repartition(parallelism, "path")
        files = matching_files.mapInArrow(
            partial(_read_file_contents, uri), to_ddl(STORED_FILES_SCHEMA)
        )
    return with_columns(files, path=f"concat({literal(folder.rstrip('/'))}, path)")


def _list_folders(
    root_uri: str, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """List folders breadth-first up to a per-task subfolder limit, yielding the remaining ones for redistribution."""
    filesystem, root = task_filesystem(root_uri)

    def iter_entries() -> Iterator[dict]:
        queue = deque(
            folder for batch in batches for folder in batch["path"].to_pylist()
        )
        n_subfolders = 0
        while queue:
            folder = queue.popleft()
            for info in filesystem.get_file_info(arrow_fs.FileSelector(root + folder)):
                path = f"{folder}/{info.base_name}"
                is_folder = info.type == arrow_fs.FileType.Directory
                if is_folder and info.base_name == UNPUBLISHED_DIR:
                    continue
                if is_folder and n_subfolders < _EXTRA_FOLDERS_PER_TASK:
                    queue.append(path)
                    n_subfolders += 1
                else:
                    yield {
                        "path": path,
                        "size_bytes": info.size,
                        "modified_at": info.mtime,
                        "is_folder": is_folder,
                    }

    for entry_batch in batched(iter_entries(), _ENTRIES_PER_BATCH):
        yield pa.RecordBatch.from_pylist(list(entry_batch), _ENTRY_SCHEMA)


def _read_file_contents(
    root_uri: str, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    filesystem, root = task_filesystem(root_uri)

    def read_text(path: str) -> str:
        with filesystem.open_input_stream(root + path) as stream:
            return stream.read().decode(errors="replace")

    for batch in batches:
        contents = pa.array(map(read_text, batch["path"].to_pylist()), pa.string())
        yield batch.drop_columns("body").append_column("body", contents)


def explode_file_lines(files: DataFrame) -> DataFrame:
    """Explode each file's ``body`` into (``path``, ``line_no``, ``line``) rows, splitting on LF or CRLF."""
    lines = files.selectExpr(
        "path", r"posexplode(split(body, '\r?\n')) AS (line_index, line)"
    )
    return lines.selectExpr("path", "line_index + 1L AS line_no", "line")


def _url_encode_path(path: str) -> str:
    return f"replace(replace(url_encode({path}), '+', '%20'), '%2F', '/')"


class TextFiles:
    """Plain or gzipped text files. ``listing`` has each file's ``file_id``, ``uri``, ``path`` and ``size_bytes``.

    Tasks read exactly the listed files. Spark's built-in readers would silently skip names like ``_b.vcf``.
    """

    def __init__(self, listing: DataFrame):
        self.listing = listing.selectExpr(
            "xxhash64(uri, path) AS file_id", "uri", "path", "size_bytes"
        )

    @classmethod
    def below(
        cls, spark: SparkSession, path: str, suffixes: Sequence[str]
    ) -> "TextFiles":
        """List one file, or those under a folder that match ``suffixes``. Paths start with the basename of ``path``."""
        location = Location(spark, path).require("input")
        if location.is_file():
            files = single_row_df(spark, rest="''", size_bytes=f"{location.size()}L")
        else:
            has_suffix = " OR ".join(
                f"endswith(path, {literal(suffix)})" for suffix in suffixes
            )
            files = with_columns(
                list_files(spark, path).where(has_suffix),
                rest=f"substr(path, {len(path.rstrip('/')) + 1})",
            )
        uri_expr = f"concat({literal(location.uri)}, {_url_encode_path('rest')})"
        return cls(
            with_columns(
                files,
                uri=uri_expr,
                path=f"concat({literal(location.hadoop_path.getName())}, rest)",
            )
        )

    @classmethod
    def at(cls, paths: DataFrame) -> "TextFiles":
        """List the distinct files in a ``path`` column, such as a manifest's. Fails if any is missing or empty."""
        spark = paths.sparkSession
        uri_prefix_pattern = "^[a-z][a-z0-9+.-]*:(?://[^/]*)?(?=/)"
        root_uri, cwd_uri = (
            literal(Location(spark, folder).uri.removesuffix("/"))
            for folder in ("/", ".")
        )
        resolved_paths = with_columns(
            paths.select("path").distinct(),
            store=f"regexp_extract(path, '{uri_prefix_pattern}', 0)",
            base=f"IF(store <> '', store, IF(startswith(path, '/'), {root_uri}, concat({cwd_uri}, '/')))",
            uri=f"concat(base, {_url_encode_path('substr(path, length(store) + 1)')})",
        )
        listing, metrics = materialize_with_metrics(
            resolved_paths.withColumn(
                "size_bytes", arrow_udf(_get_file_sizes, "long")("uri")
            ),
            n_lost="count_if(coalesce(size_bytes, 0) = 0)",
            lost="min(IF(size_bytes > 0, NULL, path))",
        )
        if metrics["n_lost"]:
            raise MissingInputError(
                f"{metrics['n_lost']} listed file(s) missing or empty, such as {metrics['lost']}"
            )
        return cls(listing)

    def lines(self, split_bytes: int = SPLIT_BYTES) -> DataFrame:
        """Read each ``line`` with its ``file_id``, its ``split_start`` offset and its ``line_no`` within that split.

        Plain files are read in splits of ``split_bytes``; a gzipped file is a single split.
        """
        is_splittable = "NOT endswith(path, '.gz')"
        splits = self.listing.where("size_bytes > 0").selectExpr(
            "*",
            f"explode(sequence(0L, IF({is_splittable}, size_bytes - 1, 0L), {split_bytes}L)) AS split_start",
        )
        n_splits, n_bytes = splits.selectExpr(
            "count(*)", f"sum(least(size_bytes, {split_bytes}))"
        ).first()
        parallelism = self.listing.sparkSession.sparkContext.defaultParallelism
        n_tasks = max(
            1, min(n_splits, parallelism), math.ceil((n_bytes or 0) / split_bytes)
        )
        return (
            with_columns(
                splits,
                split_end=f"IF({is_splittable}, split_start + {split_bytes}, NULL)",
            )
            .repartition(n_tasks)
            .mapInArrow(
                _read_splits,
                "file_id long, split_start long, line_no long, line binary",
            )
            .withColumn("line", col("line").cast("string"))
        )

    def numbered_lines(self, split_bytes: int = SPLIT_BYTES) -> DataFrame:
        """Read the lines as ``path``, ``line_no`` and ``line``, numbered within each file.

        The text is materialized as Parquet, so gzip is decompressed only once and later scans are splittable.
        """
        lines = materialize(self.lines(split_bytes))
        splits = aggregate_by(lines, ["file_id", "split_start"], n="count(*)").join(
            self.listing, "file_id"
        )
        line_offsets = with_columns(
            splits, shift="sum(n) OVER (PARTITION BY file_id ORDER BY split_start) - n"
        )
        joined = LookupTable(
            line_offsets.drop("uri"), ["file_id", "split_start"]
        ).attach(lines, "path", "shift")
        return joined.selectExpr("path", "line_no + shift AS line_no", "line")

    def headers(self, prefix: str) -> DataFrame:
        """Return the listing with a ``header`` column of each file's header lines that start with ``prefix``.

        Reading stops at the first non-empty line that does not start with the first character of ``prefix``.
        """
        read_headers_udf = arrow_udf(
            lambda uris: _read_headers(prefix, uris), "array<string>"
        )
        return self.listing.withColumn("header", read_headers_udf("uri"))


def _get_file_sizes(uris: pa.Array) -> pa.Array:
    files = map(task_filesystem, uris.to_pylist())
    return pa.array(
        (filesystem.get_file_info(path).size for filesystem, path in files), pa.int64()
    )


@contextmanager
def _open_file(uri: str) -> Iterator[io.BufferedReader]:
    filesystem, path = task_filesystem(uri)
    try:
        stream = (
            filesystem.open_input_stream(path)
            if path.endswith(".gz")
            else filesystem.open_input_file(path)
        )
        with io.BufferedReader(stream) as file:
            yield file
    except OSError as error:
        raise InvalidInputError(f"cannot read {uri}: {error}") from error


def _read_line_chunks(uri: str, start: int, end: float) -> Iterator[bytes]:
    """Yield the complete lines that begin in the byte range ``[start, end)``, in chunks of about ``_READ_BYTES``."""
    with _open_file(uri) as file:
        offset = file.seek(start - 1) + len(file.readline()) if start else 0
        while offset < end and (chunk := file.read(min(_READ_BYTES, end - offset))):
            chunk += b"" if chunk.endswith(b"\n") else file.readline()
            yield chunk if offset else chunk.removeprefix(codecs.BOM_UTF8)
            offset += len(chunk)


def _read_splits(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for split in (split for batch in batches for split in batch.to_pylist()):
        n_lines = 0
        for chunk in _read_line_chunks(
            split["uri"], split["split_start"], split["split_end"] or math.inf
        ):
            lines = pc.split_pattern(
                pa.array([chunk.replace(b"\r\n", b"\n").removesuffix(b"\n")]), "\n"
            ).flatten()
            key_columns = {
                name: np.full(len(lines), split[name])
                for name in ("file_id", "split_start")
            }
            yield pa.record_batch(
                {
                    **key_columns,
                    "line_no": n_lines + 1 + np.arange(len(lines)),
                    "line": lines,
                }
            )
            n_lines += len(lines)


def _read_headers(prefix: str, uris: pa.Array) -> pa.Array:
    def read_header(uri: str) -> list[str]:
        with _open_file(uri) as file, io.TextIOWrapper(
            file, "utf-8-sig", "replace"
        ) as reader:
            header_lines = takewhile(lambda line: line[0] in (prefix[0], "\n"), reader)
            return [
                line.rstrip("\n") for line in header_lines if line.startswith(prefix)
            ]

    return pa.array(map(read_header, uris.to_pylist()), pa.list_(pa.string()))


def require_valid_rows(parsed_lines: DataFrame, *columns: str) -> DataFrame:
    """Select ``columns`` from parsed lines. On evaluation, a non-null ``reason`` raises an error naming the file."""
    error_expr = "raise_error(concat(path, ' has an invalid line (', reason, '): ', left(line, 200)))"
    return parsed_lines.where(f"IF(reason IS NULL, true, {error_expr})").select(
        *columns
    )
