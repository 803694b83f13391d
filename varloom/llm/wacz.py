"""Read and write WACZ web archives: ZIP packages of WARC files, stored without ZIP compression, plus a record index.

Packages are never extracted. The ZIP directory gives each member's offset, the index gives each record's offset within
a member, and Spark distributes the resulting byte ranges across tasks. A single large package is therefore read in
parallel, and filtering the index reads only the matching records.
"""

import gzip
import hashlib
import io
import json
import zipfile
import zlib
from collections.abc import Iterable, Iterator
from contextlib import contextmanager
from itertools import batched, chain, groupby

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession

from varloom.errors import InvalidInputError
from varloom.frames import with_columns, aggregate_by
from varloom.llm.blocks import partition_count_for_size
from varloom.llm.scratch import checkpoint_with_metrics
from varloom.llm.zip_directory import DEFLATED, STORED, read_members
from varloom.operators.joins import skew_join
from varloom.sources.files import list_files
from varloom.storage import Location, task_filesystem

_WARC_NAME = "data.warc.gz"
_READ_BYTES = 4 << 20
_INDEX_READ_BYTES = 1 << 18
_BYTES_PER_TASK = 32 << 20
_LINES_PER_BATCH = 10_000
_IS_INDEX_MEMBER = r"name RLIKE r'^indexes/.*\.cdxj?(\.gz)?$'"
_IS_WARC_MEMBER = r"name RLIKE r'^archive/.*\.warc(\.gz)?$'"
_RECORD_SCHEMA = pa.schema(
    {
        "package": pa.string(),
        "headers": pa.map_(pa.string(), pa.string()),
        "payload": pa.binary(),
    }
)


def _add_member(
    package: zipfile.ZipFile, name: str, chunks: Iterable[bytes]
) -> dict[str, str | int]:
    """Write a ZIP member of any size and return its manifest entry."""
    digest = hashlib.sha256()
    with package.open(zipfile.ZipInfo(name), "w", force_zip64=True) as member:
        for chunk in chunks:
            member.write(chunk)
            digest.update(chunk)
    size = package.getinfo(name).file_size
    return {
        "name": name.rpartition("/")[2],
        "path": name,
        "hash": f"sha256:{digest.hexdigest()}",
        "bytes": size,
    }


def _write_package(
    stream: pa.NativeFile, batches: Iterable[pa.RecordBatch], compression_level: int
) -> int:
    """Write each record as a separate gzip member and return the record count. Input must be sorted by ``url_key``."""
    index = []
    pages = [b'{"format": "json-pages-1.0", "id": "pages", "title": "All Pages"}\n']

    def compress_records() -> Iterator[bytes]:
        offset = 0
        for row in chain.from_iterable(batch.to_pylist() for batch in batches):
            compressed = gzip.compress(row["record"], compression_level, mtime=0)
            entry = {name: row[name] for name in ("url", "mime", "digest")}
            entry |= {
                "status": 200,
                "offset": offset,
                "length": len(compressed),
                "filename": _WARC_NAME,
            }
            timestamp = "".join(filter(str.isdigit, row["date"]))
            index.append(f"{row['url_key']} {timestamp} {json.dumps(entry)}\n".encode())
            pages.append(
                f"{json.dumps({'url': row['url'], 'ts': row['date']})}\n".encode()
            )
            offset += len(compressed)
            yield compressed

    with zipfile.ZipFile(stream, "w") as package:
        resources = [
            _add_member(package, f"archive/{_WARC_NAME}", compress_records()),
            _add_member(package, "indexes/index.cdxj", index),
            _add_member(package, "pages/pages.jsonl", pages),
        ]
        manifest = {
            "profile": "data-package",
            "wacz_version": "1.1.1",
            "resources": resources,
        }
        _add_member(package, "datapackage.json", [json.dumps(manifest).encode()])
    return len(index)


def write_packages(records: DataFrame, folder: str, compression_level: int = 1) -> int:
    """Write the output of ``warc.build_warc_records`` to a new or empty folder, one package per partition.

    Each package is written to a temporary path and renamed when complete, so a retried task overwrites its earlier
    attempt. Returns the number of records written; empty input leaves the folder empty.
    """
    location = Location(records.sparkSession, folder)
    if location.children():
        raise FileExistsError(f"the folder is not empty: {folder}")
    uri = location.make_folder().uri

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if (first_batch := next(batches, None)) is None:
            return
        (filesystem, root), task = task_filesystem(uri), TaskContext.get()
        path = f"{root}/part-{task.partitionId():06d}.wacz"
        temp_path = f"{path}.{task.taskAttemptId()}.pending"
        with filesystem.open_output_stream(
            temp_path, buffer_size=_READ_BYTES
        ) as stream:
            n_records = _write_package(
                stream, chain([first_batch], batches), compression_level
            )
        filesystem.move(temp_path, path)
        yield pa.record_batch({"n": [n_records]})

    record_counts = records.sortWithinPartitions("url_key", "date").mapInArrow(
        write_partition, "n long"
    )
    return record_counts.selectExpr("coalesce(sum(n), 0)").first()[0]


@contextmanager
def _open_package(folder_uri: str, package: str) -> Iterator[pa.NativeFile]:
    """Open a package for range reads, re-raising content errors as ``InvalidInputError`` with the package path."""
    filesystem, root = task_filesystem(folder_uri)
    with filesystem.open_input_file(root + package) as file:
        try:
            yield file
        except (InvalidInputError, zlib.error, EOFError, gzip.BadGzipFile) as error:
            raise InvalidInputError(f"{folder_uri}{package}: {error}") from error


class _InflatingReader(io.RawIOBase):
    """A stream that lazily decompresses a deflated ZIP member."""

    def __init__(self, compressed_stream: pa.NativeFile):
        self._packed = compressed_stream
        self._inflater = zlib.decompressobj(-zlib.MAX_WBITS)

    def readable(self) -> bool:
        return True

    def readinto(self, buffer: memoryview) -> int:
        while not self._inflater.eof:
            compressed = self._inflater.unconsumed_tail or self._packed.read(
                _INDEX_READ_BYTES
            )
            if content := self._inflater.decompress(compressed, len(buffer)):
                buffer[: len(content)] = content
                return len(content)
            if not (compressed or self._inflater.eof):
                raise EOFError("an index is cut short")
        return 0


def _iter_index_lines(file: pa.NativeFile, split: dict) -> Iterator[bytes]:
    """Yield the index lines that start within a split. A compressed index is read as a single split."""
    if not split["is_plain"]:
        member = file.get_stream(split["offset"], split["size"])
        content = io.BufferedReader(
            _InflatingReader(member) if split["method"] == DEFLATED else member,
            _INDEX_READ_BYTES,
        )
        yield from (
            gzip.GzipFile(fileobj=content) if split["name"].endswith(".gz") else content
        )
        return
    pos = max(split["split_start"] - 1, 0)
    reader = io.BufferedReader(
        file.get_stream(split["offset"] + pos, split["size"] - pos), _INDEX_READ_BYTES
    )
    if split["split_start"]:
        pos += len(reader.readline())
    while pos < split["split_end"] and (line := reader.readline()):
        pos += len(line)
        yield line


def _parse_record(data: bytes) -> tuple[dict[str, str], bytes]:
    """Return a record's WARC headers, keyed by lower-case name, and its payload (the block minus any HTTP headers)."""
    head, _, rest = (
        gzip.decompress(data) if data.startswith(b"\x1f\x8b") else data
    ).partition(b"\r\n\r\n")
    version, *lines = (
        head.decode(errors="replace")
        .replace("\r\n ", " ")
        .replace("\r\n\t", " ")
        .split("\r\n")
    )
    headers = {
        name.lower(): value.strip(" \t")
        for name, _, value in (line.partition(":") for line in lines)
    }
    content_length = headers.get("content-length", "")
    if not (
        version.startswith("WARC/")
        and content_length.isdecimal()
        and int(content_length) <= len(rest)
    ):
        raise InvalidInputError("the index points at no whole WARC record")
    block = rest[: int(content_length)]
    is_http = headers.get("content-type", "").startswith("application/http")
    return headers, block.partition(b"\r\n\r\n")[2] if is_http else block


def _group_adjacent_entries(entries: Iterable[dict]) -> Iterator[list[dict]]:
    """Coalesce index entries, sorted by offset, into contiguous groups that each need only one range read."""
    group = []
    for entry in entries:
        if group and (
            entry["start"] != group[-1]["stop"]
            or entry["stop"] - group[0]["start"] > _READ_BYTES
        ):
            yield group
            group = []
        group.append(entry)
    yield group


class WaczPackages:
    """A reader for the ``.wacz`` and ``.zip`` files under a folder. Construction reads only their ZIP directories.

    Invalid input is never skipped: a corrupt package, deflated or unindexed WARC files, or a dangling index entry fails
    the job with an error naming the package. A folder without packages yields no records.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.uri = uri = Location(spark, folder).uri

        def list_members(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for package in chain.from_iterable(
                batch["package"].to_pylist() for batch in batches
            ):
                with _open_package(uri, package) as file:
                    if members := [
                        {"package": package, **member._asdict()}
                        for member in read_members(file)
                    ]:
                        yield pa.RecordBatch.from_pylist(members)

        files = list_files(spark, folder).where(r"path RLIKE r'\.(wacz|zip)$'")
        package_names = files.selectExpr(
            f"substr(path, {len(folder.rstrip('/')) + 1}) AS package"
        )
        members = package_names.repartition(
            spark.sparkContext.defaultParallelism, "package"
        ).mapInArrow(
            list_members,
            "package string, name string, method long, offset long, size long",
        )
        self.members, metrics = checkpoint_with_metrics(
            members, None, size="coalesce(sum(size), 0)"
        )
        self.n_tasks = partition_count_for_size(spark, metrics["size"], _BYTES_PER_TASK)
        validation_sql = f"""CASE
            WHEN bool_or({_IS_WARC_MEMBER} AND method <> {STORED}) THEN 'a WARC file is not stored as it is'
            WHEN bool_or({_IS_INDEX_MEMBER} AND method NOT IN ({STORED}, {DEFLATED})) THEN 'an index cannot be unpacked'
            WHEN bool_or({_IS_WARC_MEMBER}) AND NOT bool_or({_IS_INDEX_MEMBER}) THEN 'it has no index' END"""
        if (
            invalid := aggregate_by(self.members, ["package"], problem=validation_sql)
            .where("problem IS NOT NULL")
            .first()
        ):
            raise InvalidInputError(f"{uri}{invalid.package}: {invalid.problem}")

    def index(self, split_bytes: int = _BYTES_PER_TASK) -> DataFrame:
        """Return one row per record: ``package, url_key, url, mime, digest`` and the byte range ``start, stop``."""
        uri = self.uri

        def read_splits(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for split in chain.from_iterable(batch.to_pylist() for batch in batches):
                with _open_package(uri, split["package"]) as file:
                    for lines in batched(
                        _iter_index_lines(file, split), _LINES_PER_BATCH
                    ):
                        yield pa.record_batch(
                            {"package": [split["package"]] * len(lines), "line": lines}
                        )

        indexes = with_columns(
            self.members.where(_IS_INDEX_MEMBER),
            is_plain=f"method = {STORED} AND NOT endswith(name, '.gz')",
        )
        split_start_sql = f"explode(sequence(0L, IF(is_plain, size, 0L), {split_bytes}L)) AS split_start"
        splits = indexes.selectExpr("*", split_start_sql).repartition(
            self.n_tasks, "package", "split_start"
        )
        splits = with_columns(splits, split_end=f"split_start + {split_bytes}")
        lines = with_columns(
            splits.mapInArrow(read_splits, "package string, line binary"),
            line="STRING(line)",
        )
        entry_schema = ", ".join(
            f"{name} string"
            for name in ("url", "mime", "digest", "offset", "length", "filename")
        )
        entries = lines.where(r"line RLIKE r'^[^!\s]'").selectExpr(
            "package",
            "substring_index(line, ' ', 1) AS url_key",
            f"from_json(get(split(line, ' ', 3), 2), '{entry_schema}') AS entry",
            "concat('archive/', entry.filename) AS name",
        )
        warcs = self.members.where(_IS_WARC_MEMBER).drop("method")
        with_ranges = with_columns(
            skew_join(entries, warcs, ["package", "name"], "left"),
            start="offset + try_cast(entry.offset AS BIGINT)",
            stop="start + try_cast(entry.length AS BIGINT)",
        )
        error_sql = "raise_error(concat(package, ': an index entry points outside the WARC files: ', url_key))"
        stop_sql = f"IF(offset <= start AND start < stop AND stop <= offset + size, stop, {error_sql}) AS stop"
        return with_ranges.selectExpr(
            "package",
            "url_key",
            "entry.url",
            "entry.mime",
            "entry.digest",
            "start",
            stop_sql,
        )

    def records(self, entries: DataFrame | None = None) -> DataFrame:
        """Read the records for the given rows of ``index``, or all records by default.

        Columns are ``package, record_type, record_id, refers_to, page_id, url``, all WARC ``headers`` keyed by
        lower-case name, and the ``payload``, which is empty for a revisit; see ``warc.resolve_revisits``.
        """
        uri = self.uri

        def read_ranges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            rows = chain.from_iterable(batch.to_pylist() for batch in batches)
            for package, package_entries in groupby(rows, lambda row: row["package"]):
                with _open_package(uri, package) as file:
                    for group in _group_adjacent_entries(package_entries):
                        base = group[0]["start"]
                        data = file.read_at(group[-1]["stop"] - base, base)
                        parsed = [
                            _parse_record(
                                data[row["start"] - base : row["stop"] - base]
                            )
                            for row in group
                        ]
                        yield pa.record_batch(
                            [[package] * len(group), *map(list, zip(*parsed))],
                            schema=_RECORD_SCHEMA,
                        )

        byte_ranges = (self.index() if entries is None else entries).select(
            "package", "start", "stop"
        )
        partitioned = with_columns(
            byte_ranges, stretch=f"start DIV {_READ_BYTES}"
        ).repartition(self.n_tasks, "package", "stretch")
        records = partitioned.sortWithinPartitions("package", "start").mapInArrow(
            read_ranges, "package string, headers map<string, string>, payload binary"
        )
        return records.selectExpr(
            "package",
            "headers['warc-type'] AS record_type",
            "headers['warc-record-id'] AS record_id",
            "headers['warc-refers-to'] AS refers_to",
            "try_cast(headers['warc-page-id'] AS BIGINT) AS page_id",
            "headers['warc-target-uri'] AS url",
            "headers",
            "payload",
        )
