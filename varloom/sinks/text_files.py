"""Sorted text files with custom names and headers, written by the executors.

Spark's built-in writer can neither name files nor prepend a header. Here lines are range-partitioned, and every task
compresses its portion of each file, so a file that holds most of the data is still produced in parallel. Each portion
is written either directly as a part file with its own header, or as a segment in a staging folder; a second stage then
concatenates each header and its segments byte for byte, which is also valid for gzip. A file is renamed to its final
path only once complete, so writes are safe under executor loss and speculative execution.
"""

import hashlib
import posixpath
import shutil
import uuid
import zlib
from collections.abc import Iterable, Iterator
from contextlib import contextmanager
from functools import partial
from itertools import chain, groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyarrow.fs import FileSystem
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import from_arrow_schema

from varloom.frames import (
    with_columns,
    repartition_by_salted_range,
    union_by_name,
    aggregate_by,
)
from varloom.storage import Location, task_filesystem, temporary_folder

_GZIP_LEVEL = 3
_GZIP_WBITS = 16 + zlib.MAX_WBITS
_COPY_BUFFER_BYTES = 8 << 20

# A segment is a byte range within one task's staging file.
_SEGMENT_SCHEMA = pa.schema(
    {
        "file": pa.string(),
        "piece_no": pa.int32(),
        "staged_in": pa.string(),
        "first_byte": pa.int64(),
        "n_bytes": pa.int64(),
        "n_lines": pa.int64(),
    }
)


def write_files(
    df: DataFrame,
    line_expr: str,
    headers: DataFrame,
    folder: str,
    order: list[str],
    compress: bool = False,
    part_suffix: str | None = None,
) -> int:
    """Write one file per row of ``headers`` (``file``, ``header``) and return the number of data rows written.

    ``df`` must have ``file`` and the ``order`` columns, and ``line_expr`` is the SQL expression that formats a row.
    ``file`` is relative to ``folder``. If ``part_suffix`` is set, it names a folder of part files instead; each part
    starts with the header, and their names follow the sort order.
    """
    spark = df.sparkSession
    lines = with_columns(df, _is_line="true")
    if part_suffix:
        # Add a placeholder row per file so that files with no data still get a part.
        lines = union_by_name(lines, headers.select("file"))
    sorted_df = repartition_by_salted_range(lines, "file", *order).sortWithinPartitions(
        "file", *order
    )
    lines = sorted_df.selectExpr(
        "file", rf"IF(_is_line, concat({line_expr}, '\n'), '') AS line"
    )
    with temporary_folder(spark, "pieces") as staging:
        uris = staging.uri, Location(spark, folder).make_folder().uri
        if part_suffix:
            headers.select("file", "header").mapInArrow(
                partial(_stage_headers, staging.uri), "file string"
            ).count()
            line_counts = lines.mapInArrow(
                partial(_write_parts, *uris, compress, part_suffix), "n_lines bigint"
            )
        else:
            segments = lines.mapInArrow(
                partial(_stage_segments, staging.uri, compress),
                from_arrow_schema(_SEGMENT_SCHEMA),
            )
            line_counts = _plan_files(headers, segments).mapInArrow(
                partial(_assemble_files, *uris, compress), "n_lines bigint"
            )
        return aggregate_by(line_counts, [], total="coalesce(sum(n_lines), 0)").first()[
            "total"
        ]


def _plan_files(headers: DataFrame, segments: DataFrame) -> DataFrame:
    """Return one row per output file, with its ``header`` and its ordered segments in ``pieces``."""
    files = aggregate_by(
        union_by_name(headers.select("file", "header"), segments),
        ["file"],
        header="max(header)",
        pieces=f"sort_array(collect_list(struct({', '.join(_SEGMENT_SCHEMA.names[1:])})) FILTER (WHERE header IS NULL))",
    )
    # Each row is tiny but represents a whole file to write, so AQE must not coalesce these partitions.
    return files.repartition(
        headers.sparkSession.sparkContext.defaultParallelism, "file"
    )


@contextmanager
def _open_atomic_writer(filesystem: FileSystem, target: str) -> Iterator[pa.NativeFile]:
    temp_path = f"{posixpath.dirname(target)}/.{uuid.uuid4().hex}.pending"
    filesystem.create_dir(posixpath.dirname(target))
    with filesystem.open_output_stream(temp_path) as stream:
        yield stream
    filesystem.move(temp_path, target)


def _write_chunks(
    stream: pa.NativeFile, chunks: Iterable[bytes | pa.Buffer], compress: bool
) -> None:
    compressor = zlib.compressobj(_GZIP_LEVEL, wbits=_GZIP_WBITS) if compress else None
    for chunk in chunks:
        stream.write(compressor.compress(chunk) if compressor else chunk)
    if compressor:
        stream.write(compressor.flush())


def _group_lines_by_file(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[str, int, pa.Buffer]]:
    """Group each batch's consecutive lines by file, yielding (file, line count, concatenated text)."""
    for batch in batches:
        runs = pc.run_end_encode(batch["file"])
        offsets = [0, *runs.run_ends.to_pylist()]
        lines = pa.ListArray.from_arrays(offsets, batch["line"])
        buffers = (
            text.as_buffer()
            for text in pc.binary_join(lines, pa.scalar("", batch["line"].type))
        )
        line_counts = np.add.reduceat(
            pc.binary_length(batch["line"]).to_numpy() > 0, offsets[:-1], dtype=np.int64
        )
        yield from zip(runs.values.to_pylist(), line_counts.tolist(), buffers)


def _iter_text_with_line_count(
    runs: Iterator[tuple[str, int, pa.Buffer]], metrics: dict
) -> Iterator[pa.Buffer]:
    for _, n_lines, text in runs:
        metrics["n_lines"] += n_lines
        yield text


def _header_path(staging: str, file: str) -> str:
    return f"{staging}/{hashlib.sha256(file.encode()).hexdigest()}"


def _stage_headers(
    staging_uri: str, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    filesystem, staging = task_filesystem(staging_uri)
    for batch in batches:
        for row in batch.to_pylist():
            with _open_atomic_writer(
                filesystem, _header_path(staging, row["file"])
            ) as stream:
                stream.write(f"{row['header']}\n".encode())
        yield batch.select(["file"])


def _write_parts(
    staging_uri: str,
    folder_uri: str,
    compress: bool,
    suffix: str,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    staging_filesystem, staging = task_filesystem(staging_uri)
    filesystem, folder = task_filesystem(folder_uri)
    metrics = {"n_lines": 0}
    for file, runs in groupby(_group_lines_by_file(batches), itemgetter(0)):
        with (
            staging_filesystem.open_input_stream(_header_path(staging, file)) as header,
            _open_atomic_writer(
                filesystem,
                f"{folder}/{file}/part-{TaskContext.get().partitionId():06d}{suffix}",
            ) as stream,
        ):
            _write_chunks(
                stream,
                chain([header.read()], _iter_text_with_line_count(runs, metrics)),
                compress,
            )
    yield pa.RecordBatch.from_pylist([metrics])


def _stage_segments(
    staging_uri: str, compress: bool, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    filesystem, staging = task_filesystem(staging_uri)
    task_info = {
        "piece_no": TaskContext.get().partitionId(),
        "staged_in": uuid.uuid4().hex,
    }
    segments = []
    with filesystem.open_output_stream(
        f"{staging}/{task_info['staged_in']}", buffer_size=_COPY_BUFFER_BYTES
    ) as stream:
        for file, runs in groupby(_group_lines_by_file(batches), itemgetter(0)):
            segment = {
                **task_info,
                "file": file,
                "first_byte": stream.tell(),
                "n_lines": 0,
            }
            _write_chunks(stream, _iter_text_with_line_count(runs, segment), compress)
            segments.append(
                {**segment, "n_bytes": stream.tell() - segment["first_byte"]}
            )
    yield pa.RecordBatch.from_pylist(segments, _SEGMENT_SCHEMA)


def _assemble_files(
    staging_uri: str, folder_uri: str, compress: bool, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    staging_filesystem, staging = task_filesystem(staging_uri)
    filesystem, folder = task_filesystem(folder_uri)
    for batch in batches:
        for file_plan in batch.to_pylist():
            with _open_atomic_writer(
                filesystem, f"{folder}/{file_plan['file']}"
            ) as stream:
                _write_chunks(stream, [f"{file_plan['header']}\n".encode()], compress)
                for segment in file_plan["pieces"]:
                    with staging_filesystem.open_input_file(
                        f"{staging}/{segment['staged_in']}"
                    ) as staged_file:
                        source = staged_file.get_stream(
                            segment["first_byte"], segment["n_bytes"]
                        )
                        shutil.copyfileobj(
                            source, stream, min(segment["n_bytes"], _COPY_BUFFER_BYTES)
                        )
        yield pa.record_batch({"n_lines": batch["pieces"].flatten().field("n_lines")})
