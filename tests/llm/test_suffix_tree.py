import math
import random
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql.functions import expr

from tests.llm.support import (
    EDGE_CASE_ROWS,
    make_documents_df,
    read_input_rows,
    sort_rows,
)
from tests.support import data_dir, values
from varloom.llm import arrays, queries, suffix_tree
from varloom.llm.suffix_tree import train_and_score, train_suffix_tree

END_TOKEN = b""


def tokens(text):
    return [*(text or "").encode().lower().split(), END_TOKEN]


class ReferenceSuffixTree:
    """Pure-Python reference implementation of the suffix tree model, using dictionaries keyed by context tuple."""

    def __init__(
        self, texts, max_depth=3, min_count=8, min_divergence=0.01, discount=0.9
    ):
        self.max_depth = max_depth
        self.discount = discount
        self.followers = defaultdict(Counter)
        for context, word in (event for text in texts for event in self.events(text)):
            for start in range(len(context) + 1):
                self.followers[context[start:]][word] += 1
        self.totals = Counter(
            {
                context: word_counts.total()
                for context, word_counts in self.followers.items()
            }
        )
        frequent_contexts = [
            context
            for context, total in self.totals.items()
            if context and total >= min_count
        ]
        retained_contexts = [
            context
            for context in frequent_contexts
            if self.divergence(context) >= min_divergence
        ]
        self.states = {()} | {
            context[start:]
            for context in retained_contexts
            for start in range(len(context))
        }

    def events(self, text):
        history = [END_TOKEN, *tokens(text)]
        return [
            (tuple(history[max(0, i - self.max_depth) : i]), history[i])
            for i in range(1, len(history))
        ]

    def probability(self, context, word, n_held_out=0):
        word_counts = self.followers[context]
        count = word_counts[word] - n_held_out
        if not context:
            return (count + 0.1) / (self.totals[()] + 0.1 * (len(word_counts) + 1))
        discounted_mass = self.discount * (
            len(word_counts) - (n_held_out and not count)
        )
        backoff_mass = discounted_mass * self.probability(context[1:], word, n_held_out)
        return (max(count - self.discount, 0) + backoff_mass) / (
            self.totals[context] - n_held_out
        )

    def divergence(self, context):
        weighted_log_ratios = (
            count
            * math.log(
                self.probability(context, word, 1)
                / self.probability(context[1:], word, 1)
            )
            for word, count in self.followers[context].items()
        )
        return sum(weighted_log_ratios) / self.totals[context]

    def state(self, context):
        return context if context in self.states else self.state(context[1:])

    def row(self, doc_id, text):
        events = self.events(text)
        return (
            doc_id,
            len(events),
            sum(word in self.followers[()] for _, word in events),
            sum(math.log10(self.probability((), word)) for _, word in events),
            sum(
                math.log10(self.probability(self.state(context), word))
                for context, word in events
            ),
        )


def assert_scores_match(scored_df, reference, rows):
    actual = values(scored_df, "doc_id", "n_tokens", "n_known", "base_score", "score")
    expected = sort_rows([reference.row(*row) for row in rows])
    assert [row[:3] for row in actual] == [row[:3] for row in expected]
    assert [row[3:] for row in actual] == [
        pytest.approx(row[3:], rel=1e-6) for row in expected
    ]


def generate_markov_text(seed):
    """Generate random text in which the token after ``x`` always repeats the token before it."""
    rng = random.Random(seed)
    return " ".join(rng.choice(["A x a", "b x b", "c", "d"]) for _ in range(60))


def test_sample_corpus_scores_match_reference_and_beat_unigram_baseline(spark):
    rows = read_input_rows("sf0.01", "documents", "doc_id", "text")
    is_held_out = {
        doc_id: zlib.crc32(str(doc_id).encode()) % 10 == 0 for doc_id, _ in rows
    }
    reference = ReferenceSuffixTree(
        [text for doc_id, text in rows if not is_held_out[doc_id]]
    )
    scored_df = spark.createDataFrame(
        queries.suffix_tree_scores(spark, data_dir("sf0.01")).toArrow()
    )
    assert_scores_match(scored_df, reference, rows)
    assert dict(values(scored_df, "doc_id", "held_out")) == is_held_out
    assert set(values(scored_df, "train_tokens")) == {reference.totals[()]}
    assert (
        scored_df.where("held_out")
        .selectExpr("sum(score - base_score) / sum(n_tokens)")
        .first()[0]
        > 0.03
    )


def test_retains_only_contexts_more_informative_than_their_suffix(spark, monkeypatch):
    rows = [(doc_id, generate_markov_text(doc_id)) for doc_id in range(60)]
    reference = ReferenceSuffixTree([text for _, text in rows], min_divergence=0.1)
    model = train_suffix_tree(make_documents_df(spark, rows), min_divergence=0.1)
    assert (b"a", b"x") in reference.states and (b"c", b"d") not in reference.states
    assert model.count_states() == len(reference.states) < 1 + model.candidates.count()

    monkeypatch.setattr(suffix_tree, "_SCORED_BYTES_PER_BUCKET", 8000)
    unseen_rows = [
        (100, generate_markov_text(100)),
        (101, "a x b x a"),
        *EDGE_CASE_ROWS,
    ]
    assert_scores_match(
        model.score(make_documents_df(spark, unseen_rows, "block", "score")),
        reference,
        unseen_rows,
    )


def test_retains_informative_context_with_low_relative_frequency(spark):
    # Each context in these synthetic phrases precedes only 8 of more than 200,000 tokens.
    rows = list(
        enumerate(
            ["north old gate opens", "south old gate shuts"] * 8
            + ["filler " * 10_000] * 20
        )
    )
    reference = ReferenceSuffixTree([text for _, text in rows])
    assert (b"north", b"old", b"gate") in reference.states
    unseen_rows = [(100, "north old gate opens"), (101, "north old gate shuts")]
    assert_scores_match(
        train_suffix_tree(make_documents_df(spark, rows)).score(
            make_documents_df(spark, unseen_rows)
        ),
        reference,
        unseen_rows,
    )


def test_training_includes_edge_case_rows(spark):
    docs_df = make_documents_df(spark, EDGE_CASE_ROWS, "word", "bucket")
    assert_scores_match(
        train_suffix_tree(docs_df).score(docs_df),
        ReferenceSuffixTree([text for _, text in EDGE_CASE_ROWS]),
        EDGE_CASE_ROWS,
    )


def test_empty_training_and_scoring_input(spark):
    model = train_suffix_tree(make_documents_df(spark, []))
    assert values(model.score(make_documents_df(spark, [(1, "two words")]))) == [
        (1, 3, 0, 0.0, 0.0)
    ]
    assert model.score(make_documents_df(spark, [])).count() == 0


@pytest.mark.parametrize("max_depth", [1, 4])
def test_input_is_scanned_only_twice_to_size_and_fill_blocks(spark, max_depth):
    rows_read = spark.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            rows_read.add(len(batch))
            yield batch

    rows = [
        (doc_id, f"{generate_markov_text(doc_id)} word{doc_id}") for doc_id in range(30)
    ]
    docs_df = make_documents_df(spark, rows)
    scored_df = train_and_score(
        docs_df.mapInArrow(count_rows, docs_df.schema),
        expr("doc_id > 4"),
        max_depth=max_depth,
    )
    assert_scores_match(
        scored_df, ReferenceSuffixTree([text for _, text in rows[5:]], max_depth), rows
    )
    assert rows_read.value == 2 * len(rows)


def test_integer_encodings_round_trip_and_small_varints_use_one_byte():
    counts = np.array([0, 1, 127, 128, 16_383, 16_384, 5, 2**40, 2**63 - 1])
    offsets = np.array([0, 3, 3, 5, 9])
    encoded = arrays.to_varints(counts, offsets)
    assert list(map(len, encoded.to_pylist())) == [3, 0, 4, 19]
    assert [array.tolist() for array in arrays.from_varints(encoded)] == [
        counts.tolist(),
        offsets.tolist(),
    ]
    assert (
        arrays.decompress_ints(arrays.compress_ints(counts), np.int64).tolist()
        == counts.tolist()
    )
