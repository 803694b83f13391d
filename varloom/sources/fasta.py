"""Read an indexed FASTA genome as fixed-size tiles.

FASTA lines have no coordinates, but the index gives the byte offset of every base. Tiles are planned from the index,
and each task reads only the byte ranges of its own tiles, so even a single contig is read in parallel.
"""

import posixpath
from collections.abc import Iterator
from functools import partial
from itertools import groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from varloom.errors import InvalidInputError, MissingInputError
from varloom.frames import with_columns, materialize_with_metrics
from varloom.functions.text import parse_long
from varloom.sources.files import TextFiles
from varloom.storage import Location, task_filesystem

TILE_SIZE = 10_000

_FASTA_SUFFIXES = (".fa", ".fasta", ".fna")
_FAI_NUMERIC_COLUMNS = ("contig_length", "first_byte", "line_bases", "line_bytes")
_BASES_PER_TASK = 32_000_000
# Enough to read the line terminator and the start of the next header after a contig's last base.
_TRAILING_BYTES = 3


def _read_index(spark: SparkSession, location: Location) -> tuple[DataFrame, int]:
    """Return the validated index entries, each with its FASTA file's ``path``, and the total number of bases."""
    index_path = f"{location.path}.fai" if location.is_file() else location.path
    fasta_files = TextFiles.below(
        spark, location.path, _FASTA_SUFFIXES
    ).listing.selectExpr("path", "true AS has_fasta")
    index_files = TextFiles.below(spark, index_path, [".fai"])
    lines = with_columns(
        index_files.lines().where("line <> ''").join(index_files.listing, "file_id"),
        fields=r"split(line, '\t')",
    )
    entries = lines.selectExpr(
        "left(path, length(path) - length('.fai')) AS path",
        "fields[0] AS chr",
        *(
            f"{parse_long(f'get(fields, {i})')} AS {name}"
            for i, name in enumerate(_FAI_NUMERIC_COLUMNS, start=1)
        ),
    )
    is_valid = "first_byte > 0 AND (contig_length = 0 OR contig_length > 0 AND line_bases BETWEEN 1 AND line_bytes)"
    index, metrics = materialize_with_metrics(
        with_columns(
            entries.join(fasta_files, "path", "full"),
            listings="count(*) OVER (PARTITION BY chr)",
        ),
        bases="sum(contig_length)",
        unindexed="min(IF(chr IS NULL, path, NULL))",
        absent="min(IF(has_fasta, NULL, path))",
        malformed=f"min(IF({is_valid} AND listings = 1, NULL, chr))",
    )
    if metrics["unindexed"] or metrics["absent"]:
        raise MissingInputError(
            f"{metrics['unindexed'] or metrics['absent']} needs both a FASTA file and an index"
        )
    if metrics["malformed"] is not None:
        raise InvalidInputError(
            f"the index entry of {metrics['malformed']} is malformed or repeated"
        )
    if not metrics["bases"]:
        raise MissingInputError(f"no indexed FASTA sequence in {location.path}")
    return index, metrics["bases"]


def read_fasta(spark: SparkSession, path: str, tile_size: int = TILE_SIZE) -> DataFrame:
    """Read a FASTA file, or all FASTA files under a folder, as uppercase sequence tiles with ``contig_length``.

    Each file requires a sidecar ``.fai`` index. Fails if either is missing or if the index does not match the file.
    """
    location = Location(spark, path).require("genome")
    index, n_bases = _read_index(spark, location)

    def byte_offset_expr(pos: str) -> str:
        return f"first_byte + ({pos} - 1) DIV line_bases * line_bytes + ({pos} - 1) % line_bases"

    tile_plan = with_columns(
        index.where("contig_length > 0").selectExpr(
            "*", f"explode(sequence(0, (contig_length - 1) DIV {tile_size})) AS tile"
        ),
        start_pos=f"tile * {tile_size} + 1",
        end_pos=f"least(start_pos + {tile_size} - 1, contig_length)",
        offset=byte_offset_expr("start_pos"),
        n_bytes=f"INT({byte_offset_expr('end_pos')} - offset + 1)",
    ).select(
        "path",
        "chr",
        "tile",
        "start_pos",
        "end_pos",
        "contig_length",
        "offset",
        "n_bytes",
    )
    n_tasks = max(spark.sparkContext.defaultParallelism, n_bases // _BASES_PER_TASK)
    byte_ranges = tile_plan.repartitionByRange(
        n_tasks, "path", "offset"
    ).sortWithinPartitions("path", "offset")
    raw_tiles = byte_ranges.mapInArrow(
        partial(_read_ranges, posixpath.dirname(location.uri)),
        with_columns(tile_plan, raw="X''", title_line="X''").schema,
    )
    parsed_tiles = with_columns(
        raw_tiles,
        seq=r"upper(replace(replace(STRING(substring(raw, 1, n_bytes)), '\n', ''), '\r', ''))",
        title=r"regexp_extract(STRING(title_line), r'\A>(\S*)[^\n]*\n\z')",
        trailing="STRING(substring(raw, n_bytes + 1))",
        agrees=r"""length(seq) = end_pos - start_pos + 1 AND NOT contains(seq, '>')
            AND (tile > 0 OR title = chr)
            AND (end_pos < contig_length OR trailing RLIKE r'\A(?:[\r\n]*\z|[\r\n]+>)')""",
    )
    tiles, metrics = materialize_with_metrics(
        parsed_tiles.select(
            "chr", "tile", "start_pos", "seq", "contig_length", "agrees"
        ),
        wrong="min(IF(agrees, NULL, chr))",
    )
    if metrics["wrong"] is not None:
        raise InvalidInputError(
            f"the FASTA file and its index disagree on {metrics['wrong']}"
        )
    return tiles.drop("agrees")


def _read_line_before(file: pa.NativeFile, offset: int) -> bytes:
    """Read the line that ends at ``offset``, growing the read size until it covers the whole line."""
    n_bytes = 256
    while True:
        chunk = file.read_at(min(n_bytes, offset), max(offset - n_bytes, 0))
        if (start := chunk.rfind(b"\n", 0, -1) + 1) or n_bytes >= offset:
            return chunk[start:]
        n_bytes *= 4


def _read_ranges(
    parent_uri: str, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    filesystem, parent = task_filesystem(parent_uri)
    for batch in batches:
        raw_chunks, header_lines = [], []
        for path, tiles in groupby(batch.to_pylist(), itemgetter("path")):
            with filesystem.open_input_file(f"{parent}/{path}") as file:
                for tile in tiles:
                    start = min(tile["offset"], file.size())
                    raw_chunks.append(
                        file.read_at(tile["n_bytes"] + _TRAILING_BYTES, start)
                    )
                    header_lines.append(
                        b"" if tile["tile"] else _read_line_before(file, start)
                    )
        yield batch.append_column("raw", pa.array(raw_chunks)).append_column(
            "title_line", pa.array(header_lines)
        )
