"""Fuzzy matching of benchmark items in documents, tolerating a few word substitutions, insertions or deletions.

Texts are compared as lowercase words, with ASCII punctuation treated as whitespace. The benchmark is indexed by
``cgk.Hashers`` keys and shipped to the tasks, so the search needs no shuffle. Sliding windows of each item length are
hashed the same way, and any window that shares a key with an item is verified by exact edit distance.

The embedding needs more repetitions as the number of edits grows, so long items are indexed as consecutive segments.
At least one segment has an edit rate no higher than the item's, and the full item is verified around that segment.
"""

import math
from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, explode, sha2, struct

from varloom.frames import union_by_name, aggregate_by
from varloom.llm.arrays import run_start_mask, distinct, find_sorted, concat_ranges
from varloom.llm.cgk import Hashers, extract_windows
from varloom.llm.scratch import checkpoint_table
from varloom.llm.texts import Texts, make_text_udf
from varloom.operators.joins import LookupTable
from varloom.storage import temporary_folder

_PORTION_BYTES = 4 << 20
_CELLS_PER_BATCH = 1 << 20
_SEGMENT_WORDS = 54
_MATCH_FIELDS = ("item_id", "distance", "end_word")
_MATCHES_TYPE = f"array<struct<{', '.join(f'{name}: long' for name in _MATCH_FIELDS)}>>"


@dataclass(frozen=True)
class MatchTolerance:
    """Fuzzy match thresholds. A passage matches if at most an ``edit_share`` fraction of the item's words are edited.

    Exact copies are always found. A copy with the maximum allowed edits is found with probability of about ``recall``.
    """

    edit_share: float = 0.2
    recall: float = 0.98

    def __post_init__(self):
        if not (0 <= self.edit_share <= 0.3 and 0 < self.recall < 1):
            raise ValueError("need 0 <= edit_share <= 0.3 and 0 < recall < 1")

    def edits(self, n_words: int) -> int:
        return math.floor(self.edit_share * n_words)


def _bigram_keys(ids: np.ndarray) -> np.ndarray:
    return ids[..., :-1].astype(np.int64) << 32 | ids[..., 1:]


def _banded_alignments(
    items: np.ndarray, regions: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return each row's minimum edit distance from the item to a substring of the region, and that substring's end.

    Only diagonals that fit the entire item are computed (Ukkonen 1985), so the cost is linear in the item length.
    """
    diagonals = np.arange(regions.shape[1] - items.shape[1] + 1, dtype=np.int32)
    costs = np.zeros((len(items), len(diagonals)), np.int32)
    for i, word in enumerate(items.T):
        deletion_costs = costs[:, 1:] + 1
        costs += regions[:, i : i + len(diagonals)] != word[:, None]
        np.minimum(costs[:, :-1], deletion_costs, out=costs[:, :-1])
        costs = np.minimum.accumulate(costs - diagonals, axis=1) + diagonals
    return costs.min(axis=1), items.shape[1] + costs.argmin(axis=1)


def _bit_parallel_alignment(item: list[int], region: list[int]) -> tuple[int, int]:
    """Return the minimum edit distance from the item to any substring of the region, and the first such match's end.

    Each column of deltas is stored as two bit vectors (Myers 1999), so the cost is independent of the number of edits.
    """
    word_masks = defaultdict(int)
    for i, word in enumerate(item):
        word_masks[word] |= 1 << i
    mask = (1 << len(item)) - 1
    last_bit = len(item) - 1
    vert_pos = mask
    vert_neg = 0
    distance = len(item)
    best = (len(item), 0)
    for end, word in enumerate(region, 1):
        equal = word_masks.get(word, 0) | vert_neg
        diag_zero = (((equal & vert_pos) + vert_pos) ^ vert_pos) | equal
        horiz_pos = (vert_neg | ~(diag_zero | vert_pos)) & mask
        horiz_neg = vert_pos & diag_zero
        distance += (horiz_pos >> last_bit) - (horiz_neg >> last_bit)
        vert_pos = (horiz_neg << 1 | ~(diag_zero | horiz_pos << 1)) & mask
        vert_neg = horiz_pos << 1 & diag_zero & mask
        best = min(best, (distance, end))
    return best


class _SegmentGroup:
    """Segments of equal length, with their index rows, word ids and sorted hash keys."""

    def __init__(
        self,
        rows: np.ndarray,
        items: np.ndarray,
        all_bigrams: np.ndarray,
        tolerance: MatchTolerance,
    ):
        self.rows = rows
        self.items = items
        self.size = items.shape[1]
        self.n_edits = tolerance.edits(self.size)
        self.pair_numbers = find_sorted(all_bigrams, distinct(_bigram_keys(items)))
        self.hashers = Hashers.calibrated(items, self.n_edits, tolerance.recall)
        keys = self.hashers.keys(items)
        order = np.argsort(keys, axis=None)
        self.keys = keys.ravel()[order]
        self.item_of_key = (order // keys.shape[1]).astype(np.int32)

    def window_starts(
        self, n_words: int, bigram_positions: np.ndarray, bigram_ids: np.ndarray
    ) -> np.ndarray:
        """Return candidate match starts. An edit breaks at most two bigrams, so windows sharing too few are pruned."""
        min_bigrams = self.size - 1 - 2 * self.n_edits
        if min_bigrams < 1:
            return np.arange(n_words)
        positions = bigram_positions[
            np.isin(bigram_ids, self.pair_numbers, kind="table")
        ]
        earliest = np.maximum(positions[min_bigrams - 1 :] - (self.size - 2), 0)
        latest = positions[: len(earliest)]
        earliest, latest = earliest[earliest <= latest], latest[earliest <= latest]
        earliest[1:] = np.maximum(earliest[1:], latest[:-1] + 1)
        return concat_ranges(earliest, latest - earliest + 1)

    def _collisions(self, windows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the window index and item index of every hash key collision."""
        keys = self.hashers.keys(windows)
        hits = np.flatnonzero(np.asarray(pc.is_in(keys.ravel(), pa.array(self.keys))))
        starts, stops = (
            np.searchsorted(self.keys, keys.ravel()[hits], side)
            for side in ("left", "right")
        )
        return (
            np.repeat(hits // keys.shape[1], stops - starts),
            self.item_of_key[concat_ranges(starts, stops - starts)],
        )

    def matches(
        self, ids: np.ndarray, offsets: np.ndarray, starts: np.ndarray
    ) -> Iterator[np.ndarray]:
        """Yield matches for the windows at ``starts``, one per column: ``text index, segment row, distance, end word``.

        A single occurrence makes many adjacent windows collide, so starts are binned and each bin is verified once.
        """
        text_ids = np.searchsorted(offsets, starts, "right") - 1
        windows, items = self._collisions(
            extract_windows(
                ids, starts, self.size, offsets[text_ids], offsets[text_ids + 1]
            )
        )
        bin_size = 2 * self.n_edits + 1
        margin = 3 * self.n_edits
        candidates = distinct(
            (starts - (starts - offsets[text_ids]) % bin_size)[windows] << 32 | items
        )
        width = self.size + bin_size - 1 + 2 * margin
        for batch in (
            np.array_split(candidates, 1 + len(candidates) * width // _CELLS_PER_BATCH)
            if len(items)
            else []
        ):
            bin_starts, items = np.divmod(batch, 1 << 32)
            bin_text_ids = np.searchsorted(offsets, bin_starts, "right") - 1
            region_starts = bin_starts - margin
            regions = extract_windows(
                ids,
                region_starts,
                width,
                offsets[bin_text_ids],
                offsets[bin_text_ids + 1],
            )
            distances, ends = _banded_alignments(self.items[items], regions)
            ends = (
                np.minimum(region_starts + ends, offsets[bin_text_ids + 1])
                - offsets[bin_text_ids]
            )
            yield np.stack([bin_text_ids, self.rows[items], distances, ends])[
                :, distances <= self.n_edits
            ]


class _BenchmarkIndex:
    """Item segments grouped by word count. A short item is a single segment. Out-of-vocabulary words share one id."""

    def __init__(self, items: pa.Table, tolerance: MatchTolerance):
        words = Texts.of(items["text"]).folded().words()
        encoded = words.spelling.dictionary_encode()
        self.item_ids = items["item_id"].combine_chunks()
        self.vocabulary = encoded.dictionary
        self.ids = encoded.indices.to_numpy()
        self.offsets = words.offsets
        self.tolerance = tolerance
        self.pairs = distinct(_bigram_keys(self.ids))
        n_segments = -(-np.diff(self.offsets) // _SEGMENT_WORDS)
        self.item_rows = np.repeat(np.arange(len(n_segments)), n_segments)
        n_words = np.diff(self.offsets)[self.item_rows]
        n_parts = n_segments[self.item_rows]
        part = concat_ranges(0, n_segments)
        segment_starts = part * n_words // n_parts
        self.segment_ends = (part + 1) * n_words // n_parts
        self.is_whole = n_parts == 1
        starts = self.offsets[self.item_rows] + segment_starts
        sizes = self.segment_ends - segment_starts
        self.shelves = []
        for size in distinct(sizes):
            rows = np.flatnonzero(sizes == size)
            self.shelves.append(
                _SegmentGroup(
                    rows,
                    self.ids[starts[rows, None] + np.arange(size)],
                    self.pairs,
                    tolerance,
                )
            )

    def _whole_items(
        self, ids: np.ndarray, offsets: np.ndarray, segment_matches: np.ndarray
    ) -> np.ndarray:
        """Convert segment matches to verified item matches: ``text index, item row, distance, end word``."""
        whole_matches = segment_matches[:, self.is_whole[segment_matches[1]]]
        candidate_starts = defaultdict(set)
        whole_matches[1] = self.item_rows[whole_matches[1]]
        for text_id, segment, _, end in segment_matches[
            :, ~self.is_whole[segment_matches[1]]
        ].T:
            candidate_starts[text_id, self.item_rows[segment]].add(
                end - self.segment_ends[segment]
            )
        verified = []
        for (text_id, row), starts in candidate_starts.items():
            item = self.ids[self.offsets[row] : self.offsets[row + 1]]
            words = ids[offsets[text_id] : offsets[text_id + 1]]
            starts = np.sort(list(starts))
            margin = 2 * len(item)
            for cluster in np.split(
                starts, np.flatnonzero(np.diff(starts) > len(item) + 2 * margin) + 1
            ):
                start = max(cluster[0] - margin, 0)
                stop = cluster[-1] + len(item) + margin
                distance, end = _bit_parallel_alignment(
                    item.tolist(), words[start:stop].tolist()
                )
                if distance <= self.tolerance.edits(len(item)):
                    verified.append((text_id, row, distance, start + end))
        return np.hstack([whole_matches, np.array(verified, np.int64).reshape(-1, 4).T])

    def matches(self, texts: Texts) -> pa.Array:
        words = texts.folded().words()
        ids = pc.fill_null(
            pc.index_in(words.spelling, self.vocabulary), len(self.vocabulary)
        ).to_numpy()
        bigram_hits = pc.index_in(_bigram_keys(ids), pa.array(self.pairs))
        positions = np.flatnonzero(np.asarray(bigram_hits.is_valid()))
        bigram_ids = bigram_hits.drop_null().to_numpy()
        matches = [np.zeros((4, 0), np.int64)]
        for group in self.shelves:
            starts = group.window_starts(len(ids), positions, bigram_ids)
            batch_size = group.hashers.strings_at_once
            for i in range(0, len(starts), batch_size):
                matches += group.matches(ids, words.offsets, starts[i : i + batch_size])
        matches = self._whole_items(ids, words.offsets, np.hstack(matches))
        matches = matches[:, np.lexsort(matches[::-1])]
        text_ids, rows, distances, ends = matches[
            :, run_start_mask(matches[0], matches[1])
        ]
        best_matches = pa.StructArray.from_arrays(
            [self.item_ids.take(rows), distances, ends], _MATCH_FIELDS
        )
        return pa.ListArray.from_arrays(
            np.searchsorted(text_ids, np.arange(len(texts) + 1)), best_matches
        )


def with_benchmark_matches(
    docs: DataFrame,
    benchmark: DataFrame,
    tolerance: MatchTolerance = MatchTolerance(),
    index_bytes: int = 2 << 20,
) -> DataFrame:
    """Return each row of ``docs`` as a ``document`` struct, with its ``matches`` in the ``item_id, text`` benchmark.

    Each match has the ``item_id``, the minimum edit ``distance`` found, and ``end_word``, the word count up to the end
    of the matching passage. Ties go to the earliest passage. Null text is treated as empty, items without words never
    match, and duplicate items count once. Duplicate documents and null ids get no special handling.

    A benchmark larger than ``index_bytes`` is hash-partitioned into shards of about that size, which bounds the data
    collected and sent to the tasks. Texts are then scanned once per shard; only the matches are stored and joined back.
    """
    items = benchmark.selectExpr("CAST(item_id AS BIGINT) AS item_id", "text").where(
        "text IS NOT NULL"
    )
    n_shards = math.ceil(
        items.selectExpr("coalesce(sum(octet_length(text) + 8L), 1)").first()[0]
        / index_bytes
    )

    def match_shard(shard: int) -> Column:
        shard_items = (
            items.where(f"pmod(xxhash64(item_id, text), {n_shards}) = {shard}")
            .distinct()
            .toArrow()
        )
        index = _BenchmarkIndex(
            shard_items.sort_by([("item_id", "ascending"), ("text", "ascending")]),
            tolerance,
        )
        return make_text_udf(index.matches, _MATCHES_TYPE, _PORTION_BYTES)(col("text"))

    if n_shards == 1:
        return docs.select(
            struct("*").alias("document"), match_shard(0).alias("matches")
        )
    text_key = sha2("text", 256).alias("text_key")
    with temporary_folder(docs.sparkSession, "matches") as checkpoint_dir:
        scans = (
            docs.select(text_key, explode(match_shard(shard)).alias("found"))
            for shard in range(n_shards)
        )
        matches = union_by_name(
            *(checkpoint_table(scan.distinct(), checkpoint_dir) for scan in scans)
        )
        lookup = LookupTable(
            aggregate_by(
                matches, ["text_key"], matches="sort_array(collect_list(found))"
            ),
            ["text_key"],
        )
    joined = lookup.attach(
        docs.select(struct("*").alias("document"), text_key), "matches", how="left"
    )
    return joined.selectExpr("document", "coalesce(matches, array()) AS matches")


def expand_with_excerpts(benchmark: DataFrame, n_words: int = 13) -> DataFrame:
    """Return the ``item_id, text`` rows, plus a row with the same id for each ``n_words``-gram of every longer item.

    Matching against these n-grams also detects partial quotations.
    """
    if n_words < 1:
        raise ValueError("need n_words >= 1")

    def extract_ngrams(texts: Texts) -> pa.Array:
        ngrams = []
        for words in (text.split() for text in texts.folded()):
            starts = range(len(words) - n_words + 1) if len(words) > n_words else []
            ngrams.append(
                [b" ".join(words[start : start + n_words]).decode() for start in starts]
            )
        return pa.array(ngrams, pa.list_(pa.string()))

    items = benchmark.select("item_id", "text")
    ngrams_udf = make_text_udf(extract_ngrams, "array<string>", _PORTION_BYTES)
    return union_by_name(
        items, items.select("item_id", explode(ngrams_udf(col("text"))).alias("text"))
    )


def decontaminate(
    docs: DataFrame, benchmark: DataFrame, tolerance: MatchTolerance = MatchTolerance()
) -> DataFrame:
    """Return the rows of ``docs`` for which ``with_benchmark_matches`` finds no match, keeping all columns."""
    return (
        with_benchmark_matches(docs, benchmark, tolerance)
        .where("size(matches) = 0")
        .select("document.*")
    )
