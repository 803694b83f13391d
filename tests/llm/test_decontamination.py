import random
import tracemalloc

import numpy as np

from tests.llm.support import (
    EDGE_CASE_ROWS,
    make_documents_df,
    read_input_rows,
    sort_rows,
    generate_text,
)
from tests.support import data_dir, values
from varloom.llm import queries
from varloom.llm.cgk import Hashers, edited
from varloom.llm.decontamination import (
    MatchTolerance,
    decontaminate,
    with_benchmark_matches,
)


def make_benchmark_df(spark, rows):
    return spark.createDataFrame(rows, "item_id long, text string").coalesce(2)


def min_edit_distance(item, text):
    """Return the minimum word-level edit distance between the item and any substring of the text."""
    costs = [0] * (len(text.split()) + 1)
    for item_word in item.split():
        prev_costs, costs = costs, [costs[0] + 1]
        for i, text_word in enumerate(text.split()):
            costs.append(
                min(
                    prev_costs[i] + (item_word != text_word),
                    prev_costs[i + 1] + 1,
                    costs[-1] + 1,
                )
            )
    return min(costs)


def apply_random_edits(item, n_edits, rng):
    words = item.split()
    for i in rng.sample(range(len(words)), n_edits):
        words[i] = rng.choice(["", "other", f"other {words[i]}"])
    return " ".join(words)


def test_embedding_keeps_edited_strings_close():
    rng = np.random.default_rng(0)
    strings = rng.integers(0, 1000, (200, 60))
    hashers = Hashers.draw(60, 20, rng)

    def normalized_hamming_distance(others):
        return np.mean(hashers.embed(strings) != hashers.embed(others))

    distances = [
        normalized_hamming_distance(edited(strings, n_edits, rng))
        for n_edits in (0, 1, 4, 12)
    ]
    assert distances == sorted(distances) and distances[0] == 0 and distances[1] < 0.2
    assert (
        normalized_hamming_distance(np.roll(strings, 1, axis=1)) < 0.35
        and normalized_hamming_distance(strings[::-1]) > 0.95
    )


def test_high_recall_and_no_false_positives_against_brute_force(spark):
    rng = random.Random(0)
    tolerance = MatchTolerance()
    items = [generate_text(size, size) for size in (6, 12, 20, 33, 50, 120)]
    injected = {}
    for doc_id in range(600):
        item_id = doc_id % len(items)
        n_edits = tolerance.edits(len(items[item_id].split())) + (
            2 if doc_id >= 480 else 0
        )
        padding = [generate_text(rng.random(), rng.randint(0, 15)) for _ in range(2)]
        injected[doc_id, item_id] = (
            f" {apply_random_edits(items[item_id], n_edits, rng)} ".join(padding)
        )
    docs_df = make_documents_df(
        spark, [(doc_id, text) for (doc_id, _), text in injected.items()]
    )
    matched_df = with_benchmark_matches(
        docs_df, make_benchmark_df(spark, list(enumerate(items)))
    )
    matches_df = matched_df.selectExpr("document.doc_id", "inline(matches)")
    actual = {(row.doc_id, row.item_id): row.distance for row in matches_df.collect()}

    distances = {
        pair: min_edit_distance(items[pair[1]], text) for pair, text in injected.items()
    }
    expected = {
        pair: n
        for pair, n in distances.items()
        if n <= tolerance.edits(len(items[pair[1]].split()))
    }
    assert actual.items() <= expected.items()
    assert len(actual) >= 0.97 * len(expected) and len(expected) < len(injected)


def test_flags_sample_corpus_documents_containing_benchmark_items(spark):
    items = read_input_rows("sf0.01", "benchmark", "item_id", "text")
    docs = read_input_rows("sf0.01", "documents", "doc_id", "text")
    exact_matches = {
        doc_id: [item_id for item_id, item in items if item in text]
        for doc_id, text in docs
    }
    actual = queries.benchmark_leaks(spark, data_dir("sf0.01")).collect()
    assert {
        row.doc_id: [match.item_id for match in row.matches if not match.distance]
        for row in actual
    } == exact_matches
    assert 0 < sum(row.contaminated for row in actual) < len(docs) / 20


def test_handles_text_normalization_edge_cases_and_sharded_index(spark):
    question = "Où est la gare, s'il vous plaît?"
    last_words = " ".join(EDGE_CASE_ROWS[-1][1].split()[-12:])
    items_df = make_benchmark_df(
        spark,
        [
            (1, question),
            (1, question),
            (2, None),
            (3, "?!"),
            (4, "one"),
            (None, last_words),
        ],
    )
    rows = [
        (1, "x OÙ EST\nla gare - s il vous plaît. Où est la gare, s'il vous plaît?"),
        (2, "Où est la gare"),
        (3, "s'il vous plaît"),
        *EDGE_CASE_ROWS,
    ]
    docs_df = make_documents_df(spark, rows, "matches", "document")
    for index_bytes in (100, 10_000):
        matches_df = with_benchmark_matches(
            docs_df, items_df, index_bytes=index_bytes
        ).selectExpr("document.doc_id", "inline(matches)")
        assert values(matches_df) == [
            (-(2**62), None, 0, 60_000),
            (1, 1, 0, 9),
            (904, 4, 0, 1),
        ]
    clean_rows = [
        (*row, "matches", "document")
        for row in rows
        if row[0] not in (-(2**62), 1, 904)
    ]
    assert values(decontaminate(docs_df, items_df)) == sort_rows(clean_rows)


def test_sharded_index_returns_all_matches_for_every_row(spark):
    items = [(i, generate_text(i, 20)) for i in range(6)]
    two_item_text = f"{items[4][1]} and {items[1][1]}"
    rows = [
        (1, " ".join(text for _, text in items)),
        (2, two_item_text),
        (2, two_item_text),
        (None, two_item_text),
        *EDGE_CASE_ROWS[:-1],
    ]
    matched_df = with_benchmark_matches(
        make_documents_df(spark, rows, "text_key", "found"),
        make_benchmark_df(spark, items),
        index_bytes=400,
    )
    item_ids_by_text = {rows[0][1]: [0, 1, 2, 3, 4, 5], two_item_text: [1, 4]}
    expected = [
        (*row, "text_key", "found", item_ids_by_text.get(row[1], [])) for row in rows
    ]
    assert values(matched_df.select("document.*", "matches.item_id")) == sort_rows(
        expected
    )


def test_very_long_item_matches_in_full_but_not_on_first_half(spark):
    item = generate_text(1, 20_000)
    words = item.split()
    edited_words = [
        *words[:5],
        *words[8:9000],
        "added",
        *words[9000:-3],
        "changed",
        *words[-2:],
    ]
    rows = [
        (1, f"{generate_text(2, 7)} {item} tail"),
        (2, " ".join(edited_words)),
        (3, " ".join(words[:10_000] * 2)),
    ]
    matched_df = with_benchmark_matches(
        make_documents_df(spark, rows), make_benchmark_df(spark, [(9, item)])
    )
    assert values(matched_df.selectExpr("document.doc_id", "inline(matches)")) == [
        (1, 9, 0, 20_007),
        (2, 9, 5, 19_998),
    ]


def test_long_item_matches_with_up_to_20_percent_edits(spark):
    rng, items, injected = (
        random.Random(0),
        {size: generate_text(size, size) for size in (55, 109, 200, 333)},
        [],
    )
    for size, item in items.items():
        for n_edits in (11, size // 5, size // 5 + 1):
            edit_positions = {i * size // n_edits for i in range(n_edits)}
            evenly_edited = " ".join(
                "other" if i in edit_positions else word
                for i, word in enumerate(item.split())
            )
            variants = [
                evenly_edited,
                " ".join(item.split()[:-n_edits]),
                apply_random_edits(item, n_edits, rng),
            ]
            injected += [
                (size, f"{generate_text(rng.random(), 9)} {variant}")
                for variant in variants
            ]
    docs_df = make_documents_df(
        spark, [(doc_id, text) for doc_id, (_, text) in enumerate(injected)]
    )
    matches_df = with_benchmark_matches(
        docs_df, make_benchmark_df(spark, list(items.items()))
    ).selectExpr("document.doc_id", "inline(matches)")
    distances = [
        (doc_id, size, min_edit_distance(items[size], text))
        for doc_id, (size, text) in enumerate(injected)
    ]
    expected = [
        (doc_id, size, distance)
        for doc_id, size, distance in distances
        if distance <= size // 5
    ]
    assert values(matches_df, "doc_id", "item_id", "distance") == expected and len(
        expected
    ) < len(injected)


def test_hash_keys_use_less_memory_than_full_embeddings():
    rng = np.random.default_rng(0)
    strings = rng.integers(0, 1000, (50, 20_000), np.int32)
    hashers = Hashers.draw(20_000, 16, rng)
    tracemalloc.start()
    hashers.keys(strings)
    _, peak = tracemalloc.get_traced_memory()
    tracemalloc.stop()
    assert peak < 4 * hashers.step_multipliers.size * len(strings) / 3


def test_item_matches_at_any_offset(spark):
    item = generate_text(1, 30)
    rows = [
        (
            offset,
            f"{generate_text(100 + offset, offset)} {item} {generate_text(200 + offset, offset % 3)}",
        )
        for offset in range(45)
    ]
    rows.append((99, " ".join([item] * 500)))
    matched_df = with_benchmark_matches(
        make_documents_df(spark, rows), make_benchmark_df(spark, [(9, item)])
    )
    expected = [*((offset, 9, 0, offset + 30) for offset in range(45)), (99, 9, 0, 30)]
    assert (
        values(matched_df.selectExpr("document.doc_id", "inline(matches)")) == expected
    )


def test_empty_input(spark):
    assert (
        decontaminate(
            make_documents_df(spark, EDGE_CASE_ROWS[:4]), make_benchmark_df(spark, [])
        ).count()
        == 4
    )
    assert (
        decontaminate(
            make_documents_df(spark, []), make_benchmark_df(spark, [(1, "a b")])
        ).count()
        == 0
    )
