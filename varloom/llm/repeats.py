"""Exact substring deduplication with suffix arrays: remove passages seen in an earlier document (Lee et al. 2022).

A *window* is ``length`` consecutive UTF-8 bytes of one text. A byte is a repeat if it lies in a window that also occurs
in a document with a smaller id.

The corpus is sharded so that equal windows always land in the same shard. A window's *minimizer* is the minimum hash of
its shorter substrings (Roberts et al. 2004), so equal windows have equal minimizers. Each minimizer is assigned a
*home*, the hash of one location where it occurs, which serves as the shard key. The minimizers of a copied passage
mostly get the same home, so the passage is shuffled in long pieces. A window whose minimizer occurs in no other
document cannot be a repeat and is not shuffled. Sorting each shard's suffixes then groups equal windows and identifies
the first document that contains each one.
"""

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, col, expr, octet_length

from varloom.frames import with_columns, with_columns_no_pushdown, aggregate_by
from varloom.llm.arrays import (
    run_start_mask,
    from_blobs,
    mix64,
    lengths_to_offsets,
    concat_ranges,
    run_offsets,
    to_blobs,
)
from varloom.llm.blocks import Blocks, partition_count_for_size, requests
from varloom.llm.induced_sorting import iter_sorted_suffixes
from varloom.llm.scratch import checkpoint_table, checkpoint_with_metrics
from varloom.llm.spill import DiskArrayWriter, disk_zeros, index_type
from varloom.llm.texts import Texts
from varloom.operators.joins import skew_join
from varloom.storage import temporary_folder

_BLOCK_BYTES = 4 << 20
_TEXT_BYTES_PER_BUCKET = 16 << 20
_HASH_BATCH_SIZE = 15_000
# Longer substrings produce fewer chance matches, but the minimizer changes more often between adjacent windows.
_MINIMIZER_WIDTH_RATIO = 0.64
_WINDOWS_PER_LOCATION = 4096
_RUNS_PER_PIECE = 32
_MAX_WINDOWS_PER_PIECE = 1024
_DIGEST_BYTES = 16
_BYTE_HASHES = mix64(np.arange(256))
_SHARED_FLAG = np.uint32(1)


def _doubling_steps(width: int) -> Iterator[int]:
    """Yield the shifts that combine per-position values into values covering ``width`` positions, by doubling."""
    covered = 1
    while step := min(covered, width - covered):
        yield step
        covered += step


def _compute_minimizers(data: np.ndarray, length: int) -> np.ndarray:
    """Return the minimizer of each window."""
    hashes = _BYTE_HASHES.take(data)
    width = math.ceil(_MINIMIZER_WIDTH_RATIO * length)
    for step, multiplier in zip(_doubling_steps(width), _BYTE_HASHES):
        hashes = hashes[:-step] * (multiplier | 3) + hashes[step:]
    for step in _doubling_steps(length - width + 1):
        hashes = np.minimum(hashes[:-step], hashes[step:])
    return hashes


@dataclass(frozen=True)
class _Runs:
    """Runs of consecutive windows that share a minimizer in a block of texts. Positions are relative to the block."""

    rows: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    minimizers: np.ndarray

    @classmethod
    def of(cls, texts: Texts, length: int) -> "_Runs":
        n_windows = max(len(texts.data) - length + 1, 0)
        start_limits = np.maximum(texts.offsets[1:] - length + 1, texts.offsets[:-1])
        is_boundary = np.zeros(len(texts.data) + 1, bool)
        is_boundary[texts.offsets] = is_boundary[start_limits] = True
        run_batches = [(np.zeros(0, np.int64), np.zeros(0, np.uint64))]
        for offset in range(0, n_windows, _HASH_BATCH_SIZE):
            min_hashes = _compute_minimizers(
                texts.data[offset : offset + _HASH_BATCH_SIZE + length - 1], length
            )
            run_starts = np.flatnonzero(
                run_start_mask(min_hashes)
                | is_boundary[offset : offset + len(min_hashes)]
            )
            run_batches.append((offset + run_starts, mix64(min_hashes[run_starts])))
        starts, minimizers = map(np.concatenate, zip(*run_batches))
        rows = np.searchsorted(texts.offsets, starts, "right") - 1
        in_text = starts < start_limits[rows]
        return cls(
            rows[in_text],
            starts[in_text],
            np.append(starts, n_windows)[1:][in_text],
            minimizers[in_text],
        )

    def by_minimizer(self) -> tuple[np.ndarray, np.ndarray]:
        """Return the indices that sort the runs by minimizer, and each distinct minimizer's offset in that order."""
        order = np.argsort(self.minimizers)
        return order, run_offsets(self.minimizers[order])


def _propose_minimizer_locations(
    block: pa.Table, length: int, n_buckets: int
) -> pa.Table:
    """Propose the minimum location hash of each distinct minimizer in a block as its home.

    The lowest bit is set if the minimizer occurs in more than one text.
    """
    texts = Texts.of(block["text"])
    runs = _Runs.of(texts, length)
    order, offsets = runs.by_minimizer()
    segments = (
        (runs.starts - texts.offsets[runs.rows]) // _WINDOWS_PER_LOCATION
    ).astype(np.uint64)
    locations = (
        mix64(mix64(block["doc_id"].to_numpy())[runs.rows] + segments).astype(np.uint32)
        & ~_SHARED_FLAG
    )
    group_starts = offsets[:-1]
    rows = runs.rows[order]
    is_shared = np.minimum.reduceat(rows, group_starts) != np.maximum.reduceat(
        rows, group_starts
    )
    minimizers = runs.minimizers[order[group_starts]]
    # The high 32 bits select the bucket and the low 32 are the key. Collisions are safe: they only share a home.
    buckets = (minimizers >> 32) * np.uint64(n_buckets) >> 32
    homes = np.minimum.reduceat(locations[order], group_starts) | is_shared
    return requests(block, buckets, keys=minimizers.astype(np.uint32), homes=homes)


def _resolve_minimizer_locations(proposed: pa.Table) -> pa.Table:
    """Resolve each proposal to the minimum home proposed for its minimizer, or to 0 if only one text contains it."""
    (keys, offsets), (homes, _) = from_blobs(proposed["keys"], np.uint32), from_blobs(
        proposed["homes"], np.uint32
    )
    order = np.argsort(keys)
    group_offsets = run_offsets(keys[order])
    min_homes = np.minimum.reduceat(homes[order], group_offsets[:-1]) | (
        np.diff(group_offsets) > 1
    )
    resolved = np.empty_like(homes)
    resolved[order] = np.repeat(
        min_homes * (min_homes & _SHARED_FLAG), np.diff(group_offsets)
    )
    return pa.table(
        {
            "block": proposed["block"],
            "bucket": proposed["bucket"],
            "homes": to_blobs(resolved, offsets),
        }
    )


def _split_into_pieces(block: pa.Table, responses: pa.Table, length: int) -> pa.Table:
    """Split a block into pieces of consecutive windows that share a home.

    Content-defined chunking adds further boundaries, so copies of a passage are split the same way.
    """
    texts = Texts.of(block["text"])
    runs = _Runs.of(texts, length)
    order, offsets = runs.by_minimizer()
    homes = np.empty(len(order), np.uint32)
    homes[order] = np.repeat(
        from_blobs(responses.sort_by("bucket")["homes"], np.uint32)[0], np.diff(offsets)
    )

    is_boundary = run_start_mask(runs.rows, homes) | (
        run_start_mask(runs.minimizers) & (runs.minimizers % _RUNS_PER_PIECE == 0)
    )
    bounds = np.append(np.flatnonzero(is_boundary), len(is_boundary))
    is_shared = homes[bounds[:-1]] != 0
    first_runs = bounds[:-1][is_shared]
    last_runs = bounds[1:][is_shared] - 1
    n_pieces = -(
        (runs.starts[first_runs] - runs.ends[last_runs]) // _MAX_WINDOWS_PER_PIECE
    )
    first_runs = np.repeat(first_runs, n_pieces)
    last_runs = np.repeat(last_runs, n_pieces)
    starts = runs.starts[first_runs] + _MAX_WINDOWS_PER_PIECE * concat_ranges(
        0, n_pieces
    )
    ends = (
        np.minimum(runs.ends[last_runs], starts + _MAX_WINDOWS_PER_PIECE) + length - 1
    )
    rows = runs.rows[first_runs]
    data = texts.data.tobytes()
    columns = {
        "doc_id": block["doc_id"].take(rows),
        "text_key": block["text_key"].take(rows),
        "start": starts - texts.offsets[rows],
        "home": (homes[first_runs] >> 1).astype(np.int64),
        "piece": pa.array(
            [data[start:end] for start, end in zip(starts.tolist(), ends.tolist())],
            pa.binary(),
        ),
    }
    return pa.table(columns)


def _find_candidate_pieces(docs: DataFrame, length: int) -> DataFrame:
    """Return text pieces that together cover every window that may also occur in another document."""
    blocks = Blocks.of(docs.where("doc_id IS NOT NULL"), _BLOCK_BYTES)
    blocks = Blocks(
        with_columns(blocks.rows, text_key="xxhash64(text)"), blocks.n_bytes
    )
    n_buckets = partition_count_for_size(
        docs.sparkSession, blocks.n_bytes, _TEXT_BYTES_PER_BUCKET
    )
    # Sort for determinism: a retried task must propose the same homes regardless of input row order.
    sort_keys = [("doc_id", "ascending"), ("text_key", "ascending")]

    def propose_homes(block: pa.Table) -> pa.Table:
        return _propose_minimizer_locations(block.sort_by(sort_keys), length, n_buckets)

    def split_block(block: pa.Table, responses: pa.Table) -> pa.Table:
        return _split_into_pieces(block.sort_by(sort_keys), responses, length)

    proposed = blocks.grouped().applyInArrow(
        propose_homes, "block long, bucket long, keys binary, homes binary"
    )
    resolved = proposed.groupBy("bucket").applyInArrow(
        _resolve_minimizer_locations, "block long, bucket long, homes binary"
    )
    piece_schema = "doc_id long, text_key long, start long, home long, piece binary"
    return (
        blocks.grouped()
        .cogroup(resolved.groupBy("block"))
        .applyInArrow(split_block, piece_schema)
    )


def _spill_shard(batches: Iterator[pa.RecordBatch]) -> tuple[np.ndarray, np.ndarray]:
    """Spill a shard to disk. Return its concatenated pieces and each piece's digest, first document id and size."""
    record_dtype = np.dtype(
        [("digest", np.uint8, _DIGEST_BYTES), ("doc_id", np.int64), ("size", np.int64)]
    )
    with DiskArrayWriter(np.uint8) as text_writer, DiskArrayWriter(
        record_dtype
    ) as record_writer:
        for batch in batches:
            pieces = Texts.of(batch["piece"])
            digests = from_blobs(batch["digest"], np.uint8)[0].reshape(
                -1, _DIGEST_BYTES
            )
            text_writer.append(pieces.data)
            record_writer.append(
                np.rec.fromarrays(
                    [digests, batch["doc_id"].to_numpy(), np.diff(pieces.offsets)],
                    record_dtype,
                )
            )
        return text_writer.array(), record_writer.array()


def _find_first_occurrences(
    batches: Iterator[pa.RecordBatch], length: int, memory: int
) -> Iterator[pa.RecordBatch]:
    """For each piece in a shard, yield the byte ranges whose windows first occur in the same document, with its id."""
    text, records = _spill_shard(batches)
    class_by_position = disk_zeros(len(text), index_type(len(text)))
    n_classes = 0
    for positions, lcp in iter_sorted_suffixes(text, length, memory):
        classes = n_classes + np.cumsum(lcp < length)
        class_by_position[positions], n_classes = classes, classes[-1]

    def iter_windows() -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Yield the piece index, offset in the piece and equivalence class of the windows that fit within a piece."""
        start = 0
        batch_size = max(1, memory // _MAX_WINDOWS_PER_PIECE)
        for first_piece in range(0, len(records), batch_size):
            sizes = records["size"][first_piece : first_piece + batch_size]
            starts = start + lengths_to_offsets(sizes)
            counts = sizes - length + 1
            piece_ids = np.repeat(
                np.arange(first_piece, first_piece + len(sizes)), counts
            )
            yield piece_ids, concat_ranges(0, counts), class_by_position[
                concat_ranges(starts[:-1], counts)
            ]
            start = starts[-1]

    first_doc_by_class = disk_zeros(n_classes + 1, np.int64)
    first_doc_by_class.fill(np.iinfo(np.int64).max)
    for piece_ids, _, classes in iter_windows():
        np.minimum.at(first_doc_by_class, classes, records["doc_id"][piece_ids])
    for piece_ids, offsets, classes in iter_windows():
        first_doc_ids = first_doc_by_class[classes]
        bounds = run_offsets(piece_ids, first_doc_ids)
        digests = records["digest"][piece_ids[bounds[:-1]]]
        columns = {
            "digest": to_blobs(
                digests.ravel(), np.arange(len(digests) + 1) * _DIGEST_BYTES
            ),
            "from_byte": offsets[bounds[:-1]],
            "to_byte": offsets[bounds[1:] - 1] + length,
            "first_doc_id": first_doc_ids[bounds[:-1]],
        }
        yield pa.record_batch(columns)


def find_repeated_spans(
    docs: DataFrame, length: int = 50, shard_bytes: int = 3 << 20, memory: int = 1 << 16
) -> DataFrame:
    """Return ``doc_id, text_key, spans`` for each text that contains repeats.

    ``spans`` lists the maximal repeated byte ranges, from ``start`` to ``end``. ``text_key`` is ``xxhash64(text)`` and
    distinguishes texts that share an id. Each shard gets about ``shard_bytes`` of pieces, which are deduplicated before
    sorting. Whatever the shard size, the sort uses queues that keep at most ``memory`` tuples in memory.
    """
    if length < 1:
        raise ValueError("length must be at least 1")

    def process_shard(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return _find_first_occurrences(batches, length, memory)

    with temporary_folder(docs.sparkSession, "repeats") as folder:
        hashed_pieces = with_columns(
            _find_candidate_pieces(docs, length),
            digest=f"unhex(left(sha2(piece, 256), {2 * _DIGEST_BYTES}))",
        )
        pieces, metrics = checkpoint_with_metrics(
            hashed_pieces, folder, n_bytes="coalesce(sum(length(piece)), 0)"
        )
        n_shards = partition_count_for_size(
            docs.sparkSession, metrics["n_bytes"], shard_bytes
        )
        distinct_pieces = aggregate_by(
            pieces, ["home", "digest", "piece"], doc_id="min(doc_id)"
        )
        shards = with_columns(distinct_pieces, shard=f"home % {n_shards}").groupBy(
            "shard"
        )
        first_occurrences = shards.applyInArrow(
            process_shard,
            "digest binary, from_byte long, to_byte long, first_doc_id long",
        )
        repeats = skew_join(
            pieces.drop("home", "piece"),
            first_occurrences,
            ["digest"],
            condition="first_doc_id < doc_id",
        )
        ranges_sql = "collect_set(named_struct('start', start + from_byte, 'stop', start + to_byte))"
        ranges_by_text = aggregate_by(repeats, ["doc_id", "text_key"], found=ranges_sql)
        bounds = with_columns_no_pushdown(
            ranges_by_text,
            starts="sort_array(found.start)",
            ends="sort_array(found.stop)",
        )
        # Merge overlapping ranges: with starts and ends sorted separately, a gap is an end before the next start.
        spans_sql = """zip_with(
            filter(starts, (start, i) -> i = 0 OR start > get(ends, i - 1)),
            filter(ends, (stop, i) -> i = size(ends) - 1 OR stop < get(starts, i + 1)),
            (start, stop) -> named_struct('start', start, 'end', stop))"""
        return checkpoint_table(
            bounds.selectExpr("doc_id", "text_key", f"{spans_sql} AS spans")
        )


def _with_spans(docs: DataFrame, spans: DataFrame) -> DataFrame:
    """Return ``document, text, spans``: each input row as a struct, with its text and its repeated spans."""
    keyed_docs = docs.selectExpr(
        "doc_id", "xxhash64(text) AS text_key", "struct(*) AS document"
    )
    joined = keyed_docs.join(spans, ["doc_id", "text_key"], "left")
    return joined.selectExpr(
        "document",
        "coalesce(document.text, '') AS text",
        "coalesce(spans, array()) AS spans",
    )


def _text_outside_spans(join_parts: Callable[[list[bytes]], bytes]) -> Column:
    """Return a column with the parts of ``text`` outside ``spans``, concatenated by ``join_parts``."""

    def remove_spans(texts: pa.Array, starts: pa.Array, ends: pa.Array) -> pa.Array:
        rows = zip(Texts.of(texts), starts.to_pylist(), ends.to_pylist())
        parts = (
            [text[a:b] for a, b in zip([0, *span_ends], [*span_starts, len(text)])]
            for text, span_starts, span_ends in rows
        )
        return pa.array(list(map(join_parts, parts)), pa.binary())

    return arrow_udf(remove_spans, "binary")(
        "text", col("spans.start"), col("spans.end")
    )


def cut_repeats(docs: DataFrame, length: int = 50, **options: int) -> DataFrame:
    """Return ``doc_id, n_bytes``, the repeated ``spans`` and the remaining bytes (``kept``) for each input row.

    Windows are matched against the original input and never cross document boundaries. A null text is treated as
    empty, and a text shorter than ``length`` is unchanged. Rows with the same id are not deduplicated against each
    other, and rows with a null id are excluded from matching. Empty input gives empty output. ``options`` are passed to
    ``find_repeated_spans``.
    """
    docs_with_spans = _with_spans(
        docs.select("doc_id", "text"), find_repeated_spans(docs, length, **options)
    )
    n_bytes = octet_length("text").cast("long").alias("n_bytes")
    return docs_with_spans.select(
        "document.doc_id", n_bytes, "spans", _text_outside_spans(b"".join).alias("kept")
    )


def remove_repeats(docs: DataFrame, length: int = 50, **options: int) -> DataFrame:
    """Remove the repeats that ``cut_repeats`` reports from ``text``, leaving all other columns unchanged.

    A character split by a span boundary is removed entirely, so texts remain valid UTF-8. A document whose text is
    completely removed is dropped; one whose text was already null or empty is unchanged.
    """
    docs_with_spans = _with_spans(docs, find_repeated_spans(docs, length, **options))
    remaining_text = _text_outside_spans(
        lambda parts: b"".join(part.decode(errors="ignore").encode() for part in parts)
    )
    deduplicated = docs_with_spans.select(
        "document",
        expr("size(spans) > 0 AS is_cut"),
        remaining_text.cast("string").alias("kept"),
    )
    # Drop emptied rows with explode, because filtering on the remaining text would evaluate the UDF twice.
    text_sql = "explode(if(is_cut, array_remove(array(kept), ''), array(document.text))) AS text"
    updated_document = col("document").withField("text", col("text")).alias("document")
    return (
        deduplicated.selectExpr("document", text_sql)
        .select(updated_document)
        .select("document.*")
    )
