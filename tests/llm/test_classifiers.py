"""Tests for the toxicity classifier, the rule ensemble, weak supervision and their shared components."""

import random
import zlib

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from tests.llm.support import (
    EDGE_CASE_ROWS,
    run_corpus_sql,
    make_documents_df,
    read_input_rows,
    sort_rows,
    generate_text,
)
from tests.support import data_dir, diff_tables, values
from varloom.llm import queries
from varloom.llm.logistic import fit_logistic, sigmoid
from varloom.llm.rule_ensemble import STATISTICS, Rule, train_rule_ensemble
from varloom.llm.sql import TEXT_COUNTS_SQL
from varloom.llm.tables import build_labelled_examples
from varloom.llm.text_statistics import COUNT_FIELDS, with_statistics
from varloom.llm.texts import Texts
from varloom.llm.toxicity import train_toxicity
from varloom.llm.weak_supervision import (
    BAD,
    LabelingRule,
    fit_label_model,
    compute_quality_posteriors,
)


def make_labelled_df(spark, rows):
    return spark.createDataFrame(
        [(i, *row) for i, row in enumerate(rows)], "doc_id long, text string, label int"
    )


def test_logistic_weights_are_sparse_and_satisfy_optimality_conditions():
    rng = np.random.default_rng(0)
    features = rng.random((3000, 40)) < 0.3
    scales = rng.uniform(0.5, 2, 40)
    labels = (
        rng.random(3000) < sigmoid(3.0 * features[:, 0] - 2.0 * features[:, 1] - 0.5)
    ).astype(int)
    bias, weights = fit_logistic(features, labels, l1=0.02, l2=0.01, scales=scales)
    residuals = sigmoid(bias + features @ (weights * scales)) - labels
    gradient = residuals @ (features * scales) / len(labels) + 0.01 * weights
    assert np.flatnonzero(weights).tolist() == [0, 1]
    assert [residuals.mean(), *gradient[:2]] == pytest.approx(
        [0, -0.02, 0.02], abs=1e-4
    )
    assert np.abs(gradient[2:]).max() <= 0.02


def test_char_ngrams_are_extracted_per_space_padded_word():
    texts = Texts.of(pa.array(["Ñandú, ñandú!", None, "and", "an d"]))
    hashes, offsets = texts.ngrams((3, 5), 22)
    ngram_sets = [
        set(hashes[:, start:end].ravel()) - {0}
        for start, end in zip(offsets, offsets[1:])
    ]
    assert list(map(len, ngram_sets)) == [5 + 3, 0, 3 + 1, 2 + 1]
    assert (len(ngram_sets[0] & ngram_sets[2]), len(ngram_sets[2] & ngram_sets[3])) == (
        1,
        1,
    )


@pytest.mark.parametrize(
    ("query", "label", "threshold", "least_f1"),
    [
        (queries.toxicity_scores, "toxic", 0.5, 0.9),
        (queries.quality_scores, "quality", 0.3, 0.99),
    ],
)
def test_held_out_predictions_meet_minimum_f1(spark, query, label, threshold, least_f1):
    rows = query(spark, data_dir("sf0.1")).collect()
    assert len(rows) == len(read_input_rows("sf0.1", "documents", "doc_id"))
    assert all(
        row.held_out == (zlib.crc32(str(row.doc_id).encode()) % 5 == 0) for row in rows
    )
    assert all(
        0 <= row.score <= 1 and row.predicted == (row.score >= threshold)
        for row in rows
    )
    labels = dict(read_input_rows("sf0.1", "labels", "doc_id", label))
    pairs = np.array(
        [
            (labels[row.doc_id], row.predicted)
            for row in rows
            if row.held_out and row.doc_id in labels
        ]
    )
    assert 2 * pairs.all(axis=1).sum() / pairs.sum() >= least_f1


def test_labelled_examples_exclude_missing_invalid_and_conflicting_labels(spark):
    labels = spark.createDataFrame(
        [(1, 1), (1, 1), (2, 0), (2, 1), (3, None), (4, 7), (None, 1)],
        "doc_id long, x int",
    )
    docs = make_documents_df(
        spark, [(doc_id, "text") for doc_id in (1, 2, 3, 4, 5, None)], "label"
    )
    assert values(build_labelled_examples(docs, labels, "x")) == [(1, "text", 1)]


def test_toxicity_uses_log_count_ratios_and_scores_untruncated_text(spark):
    # "Qwyzz" is a placeholder for a toxic word.
    rows = [
        (generate_text(seed, 30) + " Qwyzz!" * (seed < 20), int(seed < 20))
        for seed in range(78)
    ] + [(None, 0), ("", 0)]
    model = train_toxicity(make_labelled_df(spark, rows))
    assert model.log_count_ratios.max() == pytest.approx(
        np.log(21 / 22) - np.log(1 / 62)
    )

    test_rows = [
        (1, "ten " * 100_000 + "QWYZZ"),
        (2, "ten " * 100_000),
        *EDGE_CASE_ROWS,
    ]
    scores = values(model.score(make_documents_df(spark, test_rows, "score", "label")))
    assert [row[0] for row in scores] == [row[0] for row in sort_rows(test_rows)]
    by_id = dict(scores)
    assert by_id[1] > 0.9 > 0.1 > by_id[2] and by_id[901] == by_id[
        902
    ] == pytest.approx(sigmoid(model.bias))
    assert model.score(make_documents_df(spark, [])).count() == 0


@pytest.mark.parametrize("train", [train_toxicity, train_rule_ensemble])
@pytest.mark.parametrize(
    ("rows", "share"), [([], 0.5), ([("a b", 1), (None, 1), ("c", 1)], 3.5 / 4)]
)
def test_empty_or_single_class_training_set_predicts_smoothed_prior(
    spark, train, rows, share
):
    scores = train(make_labelled_df(spark, rows)).score(
        make_documents_df(spark, [(1, "a b"), (2, None)])
    )
    assert values(scores, "score") == pytest.approx([share, share])


def test_rule_merges_path_splits_into_one_range_per_statistic():
    rule = (
        Rule()
        .narrowed("b", high=9.0)
        .narrowed("a", low=0.5)
        .narrowed("b", high=4.0)
        .narrowed("b", low=1.0)
    )
    assert rule.sql == "a > 0.5D AND b > 1.0D AND b <= 4.0D"


def test_rule_ensemble_is_sparse_and_compiled_scores_match_numpy(spark):
    good_texts = [generate_text(seed, 20 + seed) for seed in range(120)]
    rows = [(text, 1) for text in good_texts] + [
        (text.upper(), 0) for text in good_texts[:20]
    ]
    rows += [(text.replace(" ", " ## "), 0) for text in good_texts[20:40]] + [
        (None, 0)
    ] * 5
    model = train_rule_ensemble(make_labelled_df(spark, rows), max_rows=150)
    assert 0 < len(model.weights) <= 12

    test_rows = [
        (1, generate_text(500, 60)),
        (2, generate_text(501, 60).upper()),
        (3, "# a " * 30),
        *EDGE_CASE_ROWS,
    ]
    docs = make_documents_df(spark, test_rows, "n_words", "document", "score")
    table = (
        with_statistics(docs)
        .select(*STATISTICS, model.probability.alias("score"))
        .toArrow()
    )
    features = {name: table[name].to_numpy() for name in STATISTICS}
    margins = model.bias + sum(
        weight * rule.holds(features) for rule, weight in model.weights.items()
    )
    assert table["score"].to_pylist() == pytest.approx(
        sigmoid(margins).tolist()
    ) and len(table) == len(test_rows)
    filtered_df = model.keep(docs, 0.3)
    assert filtered_df.columns == docs.columns
    assert values(
        filtered_df.where("doc_id IN (1, 2, 3, 901, 902, 906)"), "doc_id", "n_words"
    ) == [(doc_id, "n_words") for doc_id in (1, 906, 906)]


def test_text_statistics_match_expected_counts(spark):
    text = "a b c d é.\n \n \nA1 <x>\na b c d é.\na b c d é. \nend"
    row = (
        with_statistics(make_documents_df(spark, [(1, text)]))
        .select(*COUNT_FIELDS)
        .first()
    )
    assert row.asDict() == {
        "n_words": 18,
        "word_chars": 26,
        "n_symbols": 2,
        "n_dup_lines": 1,
        "n_repeat_words": 15,
        "n_lines": 5,
        "n_letters": 20,
        "n_capitals": 1,
        "n_digits": 1,
        "n_distinct_words": 8,
        "n_top_word": 3,
        "n_short_words": 17,
        "n_sentence_ends": 3,
    }


def test_quality_votes_match_labels_and_counts_match_reference_sql(spark):
    result = queries.quality_votes(spark, data_dir("sf0.01")).toArrow()
    expected = run_corpus_sql(
        TEXT_COUNTS_SQL,
        documents=pq.read_table(f"{data_dir('sf0.01')}/documents.parquet"),
    )
    assert diff_tables(result.select(expected.column_names), expected) == ""
    labels = dict(read_input_rows("sf0.01", "labels", "doc_id", "quality"))
    rows = result.to_pylist()
    assert not any(row["kept"] for row in rows if row["base_failed"])
    is_correct = [
        row["kept"] == labels[row["doc_id"]]
        for row in rows
        if row["doc_id"] in labels and not row["base_failed"]
    ]
    assert np.mean(is_correct) > 0.98


def test_quality_posteriors_tolerate_one_failed_rule_and_handle_edge_cases(spark):
    rng = random.Random(0)
    short_word_rows = [
        (i, "".join(rng.choices(["a ", "b\t", "a\n", "é\r\n"], k=i % 40)))
        for i in range(2000, 2060)
    ]
    input_rows = read_input_rows("sf0.001", "documents", "doc_id", "text")
    short_doc = (1000, "The market opens at nine, and it is closed on each Sunday.")
    rows = [*input_rows, short_doc, *short_word_rows[::3], *EDGE_CASE_ROWS]
    scored_df, _ = compute_quality_posteriors(
        make_documents_df(spark, rows, "votes", "posterior")
    )
    assert values(scored_df, "doc_id") == [row[0] for row in sort_rows(rows)]
    ((votes, posterior),) = values(
        scored_df.where("doc_id = 1000"), "votes", "posterior"
    )
    assert votes.count(BAD) == 1 and posterior > 0.5
    assert max(values(scored_df.where("n_words = 0"), "posterior")) < 0.5

    unique_rows = list(dict(short_word_rows + EDGE_CASE_ROWS[:-1]).items())
    expected = run_corpus_sql(
        TEXT_COUNTS_SQL, documents=pa.table(list(zip(*unique_rows)), ["doc_id", "text"])
    ).drop("base_failed")
    counts_df = with_statistics(make_documents_df(spark, unique_rows)).select(
        "document.doc_id", *expected.column_names[1:]
    )
    assert diff_tables(counts_df.toArrow(), expected) == ""
    assert compute_quality_posteriors(make_documents_df(spark, []))[0].count() == 0


def test_label_model_recovers_rule_accuracies_without_labels(spark):
    rng = np.random.default_rng(0)
    accuracies = np.array([0.95, 0.85, 0.75, 0.65, 0.55])
    true_labels = np.where(rng.random((40_000, 1)) < 0.7, 1, -1)
    votes = (
        true_labels
        * np.where(rng.random((40_000, 5)) < accuracies, 1, -1)
        * (rng.random((40_000, 5)) < 0.7)
    )
    rules = [LabelingRule(name, "false") for name in "abcde"]
    model = fit_label_model(
        spark.createDataFrame(pa.table({"votes": votes.tolist()})), rules
    )
    assert list(model.accuracies.values()) == pytest.approx(
        accuracies.tolist(), abs=0.02
    )
    assert model.good_share == pytest.approx(0.7, abs=0.02)
