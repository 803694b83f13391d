"""A variable-order language model over words: the probabilistic suffix tree of Ron, Singer and Tishby (1996).

A text's tokens are its words, with A-Z lower-cased, followed by one end token, which also serves as the context of the
text's first word. Words and n-grams are identified by a 64-bit hash key.

An n-gram's count gives both how often its last word follows its prefix and how many tokens it precedes as a context.
The counts and the tree grow with the corpus, so neither is collected to the driver: both are hash-partitioned into
buckets that blocks of documents query. An n-gram is extended by a word only once it is known to be frequent enough.

Texts are tokenized once, and every later pass reads the checkpointed tokens. Exactly one of the blocks that contain an
n-gram is its owner, and accounts for all of its occurrences in the divergence test.
"""

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass, replace
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import lit
from xxhash import xxh3_64_intdigest

from varloom.frames import with_columns, union_by_name
from varloom.llm.arrays import (
    compress_ints,
    find_sorted,
    from_blobs,
    from_varints,
    decompress_ints,
    mix64,
    factorize,
    run_offsets,
    segment_sums,
    to_blobs,
    to_varints,
)
from varloom.llm.blocks import (
    Blocks,
    pack_by_bucket,
    partition_count_for_size,
    requests,
)
from varloom.llm.scratch import checkpoint_table
from varloom.llm.texts import Texts
from varloom.storage import temporary_folder

_END_TOKEN_HASH = xxh3_64_intdigest(b"")
# Larger blocks and buckets would deduplicate more keys, but their arrays outgrow CPU caches and allocator pools.
_BLOCK_BYTES = 3 << 20
_TRAINING_BYTES_PER_BUCKET = 6 << 20
_SCORED_BYTES_PER_BUCKET = 8 << 20
_RESPONSE_SCHEMA = "block long, bucket long, size long, sums binary"
_TOKENS_SCHEMA = "block long, doc_id array<long>, is_training array<boolean>, vocabulary binary, ids binary, lengths binary"


@dataclass(frozen=True)
class _Tokens:
    """The tokens of a batch of texts, dictionary-encoded as indices into a sorted ``vocabulary`` of word hashes."""

    vocabulary: np.ndarray
    ids: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, texts: Texts) -> "_Tokens":
        words = texts.ascii_lower().words()
        encoded = words.spelling.dictionary_encode()
        hashes = np.fromiter(
            map(xxh3_64_intdigest, encoded.dictionary.to_numpy(zero_copy_only=False)),
            np.uint64,
        )
        vocabulary, vocab_ids = np.unique(
            np.append(hashes, np.uint64(_END_TOKEN_HASH)), return_inverse=True
        )
        ids = np.insert(
            vocab_ids.astype(np.int32).take(encoded.indices),
            words.offsets[1:],
            vocab_ids[-1],
        )
        return cls(vocabulary, ids, words.offsets + np.arange(len(words.offsets)))

    def packed(self) -> dict[str, list[bytes]]:
        deltas = np.diff(self.vocabulary, prepend=np.uint64(0))
        arrays = {
            "vocabulary": deltas,
            "ids": self.ids,
            "lengths": np.diff(self.offsets, prepend=0),
        }
        return {name: [compress_ints(values)] for name, values in arrays.items()}

    @classmethod
    def unpacked(cls, row: pa.Table) -> "_Tokens":
        dtypes = {"vocabulary": np.uint64, "ids": np.int32, "lengths": np.int64}
        deltas, ids, lengths = (
            decompress_ints(row[name][0].as_py(), dtype)
            for name, dtype in dtypes.items()
        )
        return cls(deltas.cumsum(), ids, lengths.cumsum())


@dataclass(frozen=True)
class SuffixTreeConfig:
    """Context selection and smoothing parameters for a suffix tree.

    A context of up to ``max_depth`` words is a candidate if it precedes at least ``min_count`` tokens. It is retained
    if its next-word distribution diverges from its suffix's by at least ``min_divergence`` nats, or if it is the suffix
    of a retained context. The Kullback-Leibler divergence uses a leave-one-out estimate; with a vocabulary this large,
    every context would pass under the plug-in estimate.

    Smoothing is interpolated absolute discounting, backing off to additively smoothed unigram frequencies with a single
    unknown word.
    """

    max_depth: int = 3
    min_count: int = 8
    min_divergence: float = 0.01
    discount: float = 0.9
    pseudocount: float = 0.1

    def __post_init__(self):
        if self.max_depth < 1 or self.min_count < 2 or not 0 < self.discount <= 1:
            raise ValueError(
                "need max_depth >= 1, min_count >= 2 and 0 < discount <= 1"
            )


class _Grams:
    """A block's distinct n-grams of one size, with the statistics received from the buckets so far.

    N-gram ``ids[i]`` ends at token position ``at[i]``. ``contexts`` and ``suffixes`` index the (n-1)-grams obtained by
    dropping the last and the first word respectively. ``counts`` cover all training texts. ``types`` is the number of
    distinct next words, or 0 for an n-gram that is not used as a context. ``is_own`` is true only in the owner block.
    """

    def __init__(
        self,
        size: int,
        keys: np.ndarray,
        at: np.ndarray,
        ids: np.ndarray,
        n_buckets: int,
    ):
        self.size = size
        self.keys = keys
        self.at = at
        self.ids = ids
        self.buckets = (keys % n_buckets).astype(np.min_scalar_type(n_buckets))
        self.order = np.argsort(self.buckets, kind="stable")
        self.contexts, self.suffixes, self.counts, self.types = (
            np.zeros(len(keys), np.int64) for _ in range(4)
        )
        self.is_own, self.is_candidate = np.zeros((2, len(keys)), bool)

    def where(self, condition: np.ndarray) -> np.ndarray:
        """Return the indices of the n-grams that satisfy ``condition``, sorted by bucket."""
        return self.order.compress(condition.take(self.order))

    def frequent(self, min_count: int) -> np.ndarray:
        return self.where(self.counts >= min_count)

    def own_repeated(self) -> np.ndarray:
        return np.flatnonzero(self.is_own & (self.counts > 1))

    def answered(self, answers: pa.Table, kind: str) -> np.ndarray:
        matching = answers.filter(
            pc.and_(
                pc.equal(answers["size"], self.size), pc.equal(answers["kind"], kind)
            )
        )
        return from_varints(matching.sort_by("bucket")["sums"])[0]

    def receive(self, answers: pa.Table, min_count: int) -> "_Grams":
        if len(counts := self.answered(answers, "counts")):
            self.counts[self.order] = counts
            self.is_own = (self.counts.astype(np.uint8) & 1).view(bool)
            self.counts >>= 1
            self.is_candidate = self.counts >= min_count
        if len(types := self.answered(answers, "types")):
            self.types[self.frequent(min_count)] = types >> 1
        return self


class _NgramBlock:
    """A block's n-grams, in ``levels`` by size: unigrams, bigrams, and longer n-grams whose context is a candidate."""

    def __init__(
        self,
        row: pa.Table,
        answers: pa.Table,
        settings: SuffixTreeConfig,
        n_buckets: int,
    ):
        tokens = _Tokens.unpacked(row)
        self.row = row
        self.answers = answers
        self.offsets = tokens.offsets
        all_positions = np.arange(len(tokens.ids))
        unigrams = _Grams(1, tokens.vocabulary, all_positions, tokens.ids, n_buckets)
        self.levels = [unigrams.receive(answers, settings.min_count)]
        word_bits = len(unigrams.keys).bit_length()
        end_id = tokens.ids[-1]
        positions = all_positions
        context_ids = np.roll(tokens.ids, 1)
        longest_ngram_ids = tokens.ids.copy()
        for size in range(2, settings.max_depth + 2):
            pairs, ids = factorize(
                context_ids.astype(np.int64) << word_bits | tokens.ids.take(positions)
            )
            ngram_contexts = pairs >> word_bits
            last_words = pairs & (1 << word_bits) - 1
            keys = mix64(self.levels[-1].keys).take(
                ngram_contexts
            ) + unigrams.keys.take(last_words)
            ngrams = _Grams(size, keys, positions, ids, n_buckets).receive(
                answers, settings.min_count
            )
            ngrams.contexts = ngram_contexts
            ngrams.suffixes[ids] = longest_ngram_ids.take(positions)
            ngrams.is_candidate &= last_words != end_id
            longest_ngram_ids[positions] = ids
            self.levels.append(ngrams)
            extendable = np.flatnonzero(ngrams.is_candidate.take(ids))
            positions = positions.take(extendable) + 1
            context_ids = ids.take(extendable)

    def per_text(self, name: str) -> pa.Array:
        return self.row[name][0].values

    def occurrences(self, ngrams: _Grams) -> np.ndarray:
        """Count the occurrences of each n-gram in the block's training texts."""
        is_training = np.repeat(
            np.asarray(self.per_text("is_training")), np.diff(self.offsets)
        )
        return np.bincount(
            ngrams.ids[is_training.take(ngrams.at)], minlength=len(ngrams.keys)
        )

    def under_test(self) -> list[np.ndarray]:
        """Return, per level, the candidate contexts that this block needs for the divergence test.

        These are the contexts it owns, the contexts of the repeated n-grams it owns, and the suffixes of both.
        """
        by_level, suffixes = [], np.zeros(0, np.int64)
        for ngrams, contexts in pairwise(reversed(self.levels)):
            is_needed = contexts.is_own.copy()
            is_needed[ngrams.contexts[ngrams.own_repeated()]] = is_needed[suffixes] = (
                True
            )
            by_level.insert(0, contexts.where(is_needed & contexts.is_candidate))
            suffixes = contexts.suffixes[by_level[0]]
        return by_level

    def requests(
        self, ngrams: _Grams, indices: np.ndarray, **columns: np.ndarray
    ) -> pa.Table:
        """Build requests with the keys and ``columns`` of the n-grams at ``indices``, which must be in bucket order."""
        payload = {
            name: values[indices]
            for name, values in {"keys": ngrams.keys, **columns}.items()
        }
        rows = requests(self.row, ngrams.buckets[indices], **payload)
        return rows.add_column(2, "size", pa.repeat(ngrams.size, len(rows)))

    def weighted(
        self, ngrams: _Grams, indices: np.ndarray, weights: np.ndarray
    ) -> pa.Table:
        """Build ``requests`` with a varint-encoded ``weights`` column for ``_aggregate_counts``."""
        encoded_weights = to_varints(
            weights[indices], run_offsets(ngrams.buckets[indices])
        )
        return self.requests(ngrams, indices).append_column("weights", encoded_weights)


@dataclass(frozen=True)
class _Corpus:
    """The checkpointed tokens of ``n_bytes`` of text, one row per block, and the bucket responses received so far."""

    tokens: DataFrame
    n_bytes: int
    settings: SuffixTreeConfig
    n_buckets: int
    answers: tuple[DataFrame, ...] = ()

    @classmethod
    def of(
        cls,
        blocks: Blocks,
        is_training: Column,
        settings: SuffixTreeConfig,
        n_buckets: int,
    ) -> "_Corpus":
        def tokenize(rows: pa.Table) -> pa.Table:
            doc_columns = {
                name: rows[name].combine_chunks() for name in ("doc_id", "is_training")
            }
            list_columns = {
                name: pa.ListArray.from_arrays([0, len(rows)], values)
                for name, values in doc_columns.items()
            }
            return pa.table(
                {
                    "block": rows["block"][:1],
                    **list_columns,
                    **_Tokens.of(Texts.of(rows["text"])).packed(),
                }
            )

        flagged_df = blocks.rows.withColumn("is_training", is_training.eqNullSafe(True))
        return cls(
            checkpoint_table(
                flagged_df.groupBy("block").applyInArrow(tokenize, _TOKENS_SCHEMA)
            ),
            blocks.n_bytes,
            settings,
            n_buckets,
        )

    def knowing(self, kind: str, answers: DataFrame) -> "_Corpus":
        """Return a copy with the ``sums`` of ``answers`` attached as n-gram ``counts``, ``types`` or ``repeats``."""
        responses_df = answers.where("block IS NOT NULL").selectExpr(
            "block", "bucket", "size", f"'{kind}' AS kind", "sums"
        )
        return replace(self, answers=(*self.answers, responses_df))

    def apply(
        self, block_fn: Callable[[_NgramBlock], pa.Table], schema: str
    ) -> DataFrame:
        settings = self.settings
        n_buckets = self.n_buckets

        def process_block(row: pa.Table, answers: pa.Table) -> pa.Table:
            return block_fn(_NgramBlock(row, answers, settings, n_buckets))

        def process_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            empty_responses = pa.table(
                {"bucket": [0], "size": [0], "kind": [""], "sums": [b""]}
            ).slice(0, 0)
            for batch in batches:
                for i in range(len(batch)):
                    yield from process_block(
                        pa.table(batch.slice(i, 1)), empty_responses
                    ).to_batches()

        if not self.answers:
            return self.tokens.mapInArrow(process_partition, schema)
        blocks = self.tokens.toDF(*self.tokens.columns).groupBy("block")
        return blocks.cogroup(
            union_by_name(*self.answers).groupBy("block")
        ).applyInArrow(process_block, schema)

    def ask(
        self, build_requests: Callable[[_NgramBlock], list[pa.Table]], *columns: str
    ) -> DataFrame:
        schema = ", ".join(
            [
                "block long, bucket long, size long",
                *(f"{name} binary" for name in ("keys", *columns)),
            ]
        )
        return self.apply(lambda block: pa.concat_tables(build_requests(block)), schema)


def _level_slices_per_pass(settings: SuffixTreeConfig) -> list[slice]:
    """Return the levels to count in each pass. Bigrams do not depend on unigram counts, so both share the first."""
    return [
        slice(0, 2),
        *(slice(depth, depth + 1) for depth in range(2, settings.max_depth + 1)),
    ]


def _encode_responses(
    request_rows: pa.Table,
    sums: np.ndarray,
    offsets: np.ndarray,
    is_owner: np.ndarray | bool = False,
) -> pa.Table:
    """Encode each sum as a varint, shifted left by one bit. The low bit flags whether the block owns the key."""
    return request_rows.select(["block", "bucket", "size"]).append_column(
        "sums", to_varints(sums << 1 | is_owner, offsets)
    )


def _aggregate_counts(
    requests_df: DataFrame, min_count: float = math.inf, keep_table: bool = False
) -> DataFrame:
    """Return the sum of each requested key's ``weights`` over all blocks. The last requesting block owns the key.

    Each bucket also emits a summary row with a null block: its ``total``, the number ``n_seen`` of keys with nonzero
    weight, and its keys and sums (all of them if ``keep_table``, otherwise those that reach ``min_count``). A
    response's ``places`` index into these summary keys, one for each requested key that reaches ``min_count``.
    """

    def aggregate_bucket(rows: pa.Table) -> pa.Table:
        rows = rows.sort_by("block")
        requested_keys, offsets = from_blobs(rows["keys"], np.uint64)
        keys, ids = np.unique(requested_keys, return_inverse=True)
        sums, last_request = np.zeros((2, len(keys)), np.int64)
        np.add.at(sums, ids, from_varints(rows["weights"])[0])
        np.maximum.at(last_request, ids, np.arange(len(ids)))
        requested_sums = sums.take(ids)
        is_owner = np.zeros(len(ids), bool)
        is_owner[last_request] = True
        is_stored = (sums >= min_count) | keep_table
        frequent = np.flatnonzero(requested_sums >= min_count)
        key_indices = to_varints(
            is_stored.cumsum()[ids[frequent]] - 1, np.searchsorted(frequent, offsets)
        )
        stored_offsets = np.array([0, np.count_nonzero(is_stored)])
        summary = {
            "sums": to_blobs(sums[is_stored], stored_offsets),
            "keys": to_blobs(keys[is_stored], stored_offsets),
        }
        summary |= {"total": [sums.sum()], "n_seen": [np.count_nonzero(sums)]}
        summary_row = pa.table(
            {"bucket": rows["bucket"][:1], "size": rows["size"][:1], **summary}
        )
        responses = _encode_responses(
            rows, requested_sums, offsets, is_owner
        ).append_column("places", key_indices)
        return pa.concat_tables([responses, summary_row], promote_options="default")

    schema = f"{_RESPONSE_SCHEMA}, places binary, keys binary, total long, n_seen long"
    return requests_df.groupBy("bucket", "size").applyInArrow(aggregate_bucket, schema)


def _lookup_sums(lookup_rows: pa.Table, requested_keys: np.ndarray) -> np.ndarray:
    keys = from_blobs(lookup_rows["keys"], np.uint64)[0]
    sums = from_blobs(lookup_rows["sums"], np.int64)[0]
    return np.append(sums, 0)[find_sorted(keys, requested_keys)]


def _lookup_counted_keys(counts_df: DataFrame, lookup_df: DataFrame) -> DataFrame:
    """Like ``_lookup_keys``, for the keys that ``places`` in ``counts_df`` index, so blocks need not resend them."""

    def lookup_bucket(rows: pa.Table, lookup_rows: pa.Table) -> pa.Table:
        key_indices, offsets = from_varints(rows["places"])
        return _encode_responses(
            rows,
            _lookup_sums(lookup_rows, from_blobs(rows["keys"], np.uint64)[0])[
                key_indices
            ],
            offsets,
        )

    requests_df = counts_df.select("block", "bucket", "size", "places", "keys")
    return (
        requests_df.groupBy("bucket", "size")
        .cogroup(lookup_df.groupBy("bucket", "size"))
        .applyInArrow(lookup_bucket, _RESPONSE_SCHEMA)
    )


def _lookup_keys(
    corpus: _Corpus, requests_df: DataFrame, lookup_df: DataFrame
) -> DataFrame:
    """Return each requested key's sum from ``lookup_df``, or 0 if the key is missing."""

    def lookup_bucket(rows: pa.Table, lookup_rows: pa.Table) -> pa.Table:
        requested_keys, offsets = from_blobs(rows["keys"], np.uint64)
        return _encode_responses(
            rows, _lookup_sums(lookup_rows, requested_keys), offsets
        )

    # A corpus far larger than the training set would overload the buckets, so replicate them and salt the requests.
    n_replicas = max(
        1, math.ceil(corpus.n_bytes / (corpus.n_buckets * _SCORED_BYTES_PER_BUCKET))
    )
    replicated_df = lookup_df.selectExpr(
        "*", f"explode(sequence(0L, {n_replicas - 1}L)) AS copy"
    ).toDF(*lookup_df.columns, "copy")
    requests_df = with_columns(requests_df, copy=f"block % {n_replicas}")
    cogrouped = requests_df.groupBy("bucket", "size", "copy").cogroup(
        replicated_df.groupBy("bucket", "size", "copy")
    )
    return cogrouped.applyInArrow(lookup_bucket, _RESPONSE_SCHEMA)


@dataclass(frozen=True)
class Smoothing:
    """Converts counts to smoothed probabilities, given the training token count and vocabulary size."""

    settings: SuffixTreeConfig
    n_tokens: int
    n_types: int

    def probabilities(self, block: _NgramBlock, left_out: int = 0) -> list[np.ndarray]:
        """Return P(last word | context) for each level. ``left_out=1`` gives leave-one-out estimates."""
        discount = self.settings.discount
        pseudocount = self.settings.pseudocount
        word_counts = np.maximum(block.levels[0].counts - left_out, 0)
        by_level = [
            (word_counts + pseudocount)
            / (self.n_tokens + pseudocount * (self.n_types + 1))
        ]
        for lower_order, ngrams in pairwise(block.levels):
            probs = by_level[-1][ngrams.suffixes]
            indices = np.flatnonzero(lower_order.types[ngrams.contexts])
            counts = ngrams.counts[indices] - left_out
            contexts = ngrams.contexts[indices]
            totals = lower_order.counts[contexts] - left_out
            types = lower_order.types[contexts] - left_out * (counts == 0)
            probs[indices] = (
                np.maximum(counts - discount, 0) + discount * types * probs[indices]
            ) / totals
            by_level.append(probs)
        return by_level

    def single_gains(self, contexts: _Grams) -> np.ndarray:
        """Return, per context, the leave-one-out log(P(word | context) / P(word | suffix)) of a word seen there once.

        Such a word receives only backoff probability mass, so the ratio does not depend on which word it is.
        """
        gains = np.zeros(len(contexts.keys))
        indices = np.flatnonzero(contexts.types > 1)
        gains[indices] = np.log(
            self.settings.discount
            * (contexts.types[indices] - 1)
            / (contexts.counts[indices] - 1)
        )
        return gains


def _count(
    docs: DataFrame, is_training: Column, settings: SuffixTreeConfig, keep_table: bool
) -> tuple[_Corpus, DataFrame]:
    """Count n-grams and return the corpus with its counts attached, plus the full output of ``_aggregate_counts``."""

    def build_count_requests(levels: slice, block: _NgramBlock) -> list[pa.Table]:
        return [
            block.weighted(ngrams, ngrams.order, block.occurrences(ngrams))
            for ngrams in block.levels[levels]
        ]

    blocks = Blocks.of(docs, _BLOCK_BYTES)
    n_buckets = partition_count_for_size(
        docs.sparkSession, blocks.n_bytes, _TRAINING_BYTES_PER_BUCKET
    )
    corpus = _Corpus.of(blocks, is_training, settings, n_buckets)
    count_dfs = []
    for levels in _level_slices_per_pass(settings):
        requests_df = corpus.ask(partial(build_count_requests, levels), "weights")
        count_dfs.append(
            checkpoint_table(
                _aggregate_counts(requests_df, settings.min_count, keep_table)
            )
        )
        corpus = corpus.knowing("counts", count_dfs[-1])
    return corpus, union_by_name(*count_dfs)


def _build_candidate_contexts(corpus: _Corpus, smoothing: Smoothing) -> DataFrame:
    """Return one row per candidate context, flagging whether it ``passed`` the divergence test.

    A context's owner computes the divergence as if each next word occurred once, and the owners of repeated n-grams add
    corrections. The many singleton n-grams are therefore fully accounted for without being shuffled.
    """
    column_dtypes = {"suffixes": np.int64, "types": np.int64, "divergences": np.float64}

    def compute_partial_divergences(block: _NgramBlock) -> list[pa.Table]:
        tested_by_level = block.under_test()
        for contexts, indices in zip(block.levels, tested_by_level):
            contexts.types[indices] = contexts.counts[indices] - (
                contexts.answered(block.answers, "repeats") >> 1
            )
        probs = smoothing.probabilities(block, left_out=1)
        tables = []
        for depth, (contexts, ngrams) in enumerate(pairwise(block.levels)):
            indices = ngrams.own_repeated()
            singleton_gains = smoothing.single_gains(contexts)
            types = contexts.types * contexts.is_own
            gains = ngrams.counts[indices] * np.log(
                probs[depth + 1][indices] / probs[depth][ngrams.suffixes[indices]]
            )
            corrections = np.bincount(
                ngrams.contexts[indices],
                gains - singleton_gains[ngrams.contexts[indices]],
                len(contexts.keys),
            )
            partial_divergences = (types * singleton_gains + corrections) / np.maximum(
                contexts.counts, 1
            )
            suffixes = (
                block.levels[depth - 1].keys[contexts.suffixes]
                if depth
                else np.zeros_like(contexts.keys)
            )
            payload = {
                "suffixes": suffixes * contexts.is_own,
                "types": types,
                "divergences": partial_divergences,
            }
            tables.append(block.requests(contexts, tested_by_level[depth], **payload))
        return tables

    def evaluate_candidates(rows: pa.Table) -> pa.Table:
        keys, ids = np.unique(
            from_blobs(rows["keys"], np.int64)[0], return_inverse=True
        )
        suffixes, types, partial_divergences = (
            from_blobs(rows[name], dtype)[0] for name, dtype in column_dtypes.items()
        )
        owner_indices = np.flatnonzero(types)
        owners_by_key = owner_indices[np.argsort(ids[owner_indices])]
        group_columns = {
            name: pa.repeat(rows[name][0], len(keys)) for name in ("bucket", "size")
        }
        contexts = {
            "key": keys,
            "suffix": suffixes[owners_by_key],
            "types": types[owners_by_key],
        }
        return pa.table(
            {
                **group_columns,
                **contexts,
                "passed": np.bincount(ids, partial_divergences)
                >= smoothing.settings.min_divergence,
            }
        )

    schema = "bucket long, size long, key long, suffix long, types long, passed boolean"
    return (
        corpus.ask(compute_partial_divergences, *column_dtypes)
        .groupBy("bucket", "size")
        .applyInArrow(evaluate_candidates, schema)
    )


def _select_retained_contexts(candidates_df: DataFrame, max_depth: int) -> DataFrame:
    """Return the contexts that passed and all their suffixes, packed by bucket with their distinct next-word counts."""

    def pack_bucket(rows: pa.Table) -> pa.Table:
        keys = rows["key"].to_numpy().view(np.uint64)
        order = np.argsort(keys)
        packed = pack_by_bucket(
            rows["bucket"].to_numpy(),
            keys=keys[order],
            sums=rows["types"].to_numpy()[order],
        )
        return packed.add_column(1, "size", rows["size"][:1])

    level_dfs = [candidates_df.where(f"size = {max_depth} AND passed")]
    for size in range(max_depth - 1, 0, -1):
        suffixes_df = (
            level_dfs[-1].selectExpr("suffix AS key", "true AS needed").distinct()
        )
        level_df = candidates_df.where(f"size = {size}").join(
            suffixes_df, "key", "left"
        )
        level_dfs.append(
            level_df.where("passed OR needed").select(*candidates_df.columns)
        )
    schema = "bucket long, size long, keys binary, sums binary"
    return (
        union_by_name(*level_dfs)
        .groupBy("bucket", "size")
        .applyInArrow(pack_bucket, schema)
    )


def _build_tree(
    corpus: _Corpus, counts_df: DataFrame
) -> tuple[Smoothing, DataFrame, DataFrame]:
    """Return the smoothing and the checkpointed candidate and retained contexts for a corpus with counts attached."""
    settings = corpus.settings

    def build_repeat_requests(block: _NgramBlock) -> list[pa.Table]:
        # A context's number of distinct next words is its occurrence count minus these repeats.
        tables = []
        for (contexts, ngrams), tested_indices in zip(
            pairwise(block.levels), block.under_test()
        ):
            indices = ngrams.own_repeated()
            repeats = np.zeros(len(contexts.keys), np.int64)
            np.add.at(repeats, ngrams.contexts[indices], ngrams.counts[indices] - 1)
            tables.append(block.weighted(contexts, tested_indices, repeats))
        return tables

    unigrams_df = counts_df.where("block IS NULL AND size = 1")
    smoothing = Smoothing(
        settings,
        *unigrams_df.selectExpr(
            "coalesce(sum(total), 0)", "coalesce(sum(n_seen), 0)"
        ).first(),
    )
    with temporary_folder(counts_df.sparkSession, "followers") as folder:
        repeats_df = checkpoint_table(
            _aggregate_counts(corpus.ask(build_repeat_requests, "weights")), folder
        )
        candidates_df = checkpoint_table(
            _build_candidate_contexts(corpus.knowing("repeats", repeats_df), smoothing)
        )
    return (
        smoothing,
        candidates_df,
        checkpoint_table(_select_retained_contexts(candidates_df, settings.max_depth)),
    )


def _score_corpus(corpus: _Corpus, smoothing: Smoothing, types: DataFrame) -> DataFrame:
    """Score each document. ``types`` holds the tree lookup results for each block's frequent contexts."""

    def score_block(block: _NgramBlock) -> pa.Table:
        unigrams = block.levels[0]
        log_probs = [np.log10(probs) for probs in smoothing.probabilities(block)]
        token_scores = np.empty(len(unigrams.ids))
        for ngrams, level_log_probs in zip(block.levels[1:], log_probs[1:]):
            token_scores[ngrams.at] = level_log_probs[ngrams.ids]
        doc_totals = {
            "n_tokens": np.diff(block.offsets),
            "n_known": segment_sums((unigrams.counts > 0)[unigrams.ids], block.offsets),
            "base_score": segment_sums(
                log_probs[0][unigrams.ids], block.offsets, np.float64
            ),
            "score": segment_sums(token_scores, block.offsets, np.float64),
        }
        return pa.table({"doc_id": block.per_text("doc_id"), **doc_totals})

    schema = "doc_id long, n_tokens long, n_known long, base_score double, score double"
    return corpus.knowing("types", types).apply(score_block, schema)


@dataclass(frozen=True)
class SuffixTreeModel:
    """A trained model backed by checkpointed tables. ``candidates`` has one row per tested context.

    ``tree`` holds the retained contexts and ``counts`` the n-gram counts, each with one row per bucket and n-gram size.
    """

    smoothing: Smoothing
    candidates: DataFrame
    tree: DataFrame
    counts: DataFrame
    n_buckets: int

    @property
    def train_tokens(self) -> int:
        return self.smoothing.n_tokens

    def count_states(self) -> int:
        """Return the number of retained contexts, including the empty context."""
        return (
            1 + self.tree.selectExpr("coalesce(sum(length(keys)), 0) DIV 8").first()[0]
        )

    def score(self, docs: DataFrame) -> DataFrame:
        """Return ``doc_id, n_tokens, n_known, base_score, score`` for each input row.

        ``score`` is the text's log10 probability, with each token predicted from its longest retained context.
        ``base_score`` is the unigram log10 probability, and ``n_known`` counts the tokens seen in training. A null or
        empty text is a single end token. Duplicate rows and null ids are scored normally, and empty input gives empty
        output.
        """

        def build_ngram_requests(levels: slice, block: _NgramBlock) -> list[pa.Table]:
            return [
                block.requests(ngrams, ngrams.order) for ngrams in block.levels[levels]
            ]

        def build_context_requests(block: _NgramBlock) -> list[pa.Table]:
            return [
                block.requests(ngrams, ngrams.frequent(settings.min_count))
                for ngrams in block.levels[:-1]
            ]

        settings = self.smoothing.settings
        corpus = _Corpus.of(
            Blocks.of(docs, _BLOCK_BYTES), lit(False), settings, self.n_buckets
        )
        for levels in _level_slices_per_pass(settings):
            corpus = corpus.knowing(
                "counts",
                checkpoint_table(
                    _lookup_keys(
                        corpus,
                        corpus.ask(partial(build_ngram_requests, levels)),
                        self.counts,
                    )
                ),
            )
        return _score_corpus(
            corpus,
            self.smoothing,
            checkpoint_table(
                _lookup_keys(corpus, corpus.ask(build_context_requests), self.tree)
            ),
        )


def train_suffix_tree(docs: DataFrame, **settings: float) -> SuffixTreeModel:
    """Train a model on every token in the ``text`` column of ``docs``. ``settings`` are ``SuffixTreeConfig`` fields.

    Duplicate rows are all counted, and null text is treated as empty. A model trained on no rows contains only the
    unknown word and scores every text 0.
    """
    # Use ids, when available, to spread duplicate texts across blocks.
    texts_df = docs.selectExpr(
        f"{'xxhash64(doc_id)' if 'doc_id' in docs.columns else 'NULL'} AS doc_id",
        "text",
    )
    corpus, counts_df = _count(
        texts_df, lit(True), SuffixTreeConfig(**settings), keep_table=True
    )
    lookup_df = counts_df.where("block IS NULL").select(
        "bucket", "size", "keys", "sums"
    )
    return SuffixTreeModel(*_build_tree(corpus, counts_df), lookup_df, corpus.n_buckets)


def train_and_score(
    docs: DataFrame, is_training: Column, **settings: float
) -> DataFrame:
    """Compute ``train_suffix_tree(docs.where(is_training)).score(docs)``, plus a ``train_tokens`` column.

    Blocks reuse their counts from training, which avoids storing a full n-gram table and querying it again.
    ``is_training`` must be a deterministic predicate on ``doc_id`` and ``text``.
    """
    corpus, counts_df = _count(
        docs, is_training, SuffixTreeConfig(**settings), keep_table=False
    )
    smoothing, _, tree_df = _build_tree(corpus, counts_df)
    types_df = _lookup_counted_keys(
        counts_df.where(f"size <= {corpus.settings.max_depth}"), tree_df
    )
    return with_columns(
        _score_corpus(corpus, smoothing, types_df),
        train_tokens=f"{smoothing.n_tokens}L",
    )
