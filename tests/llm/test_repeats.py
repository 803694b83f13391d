import hashlib
import os
import random
import re
import tracemalloc

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.support import (
    EDGE_CASE_ROWS,
    make_documents_df,
    read_input_rows,
    sort_rows,
    generate_text,
)
from tests.support import data_dir, values
from varloom.llm import queries
from varloom.llm.induced_sorting import iter_sorted_suffixes
from varloom.llm.repeats import cut_repeats, remove_repeats
from varloom.llm.spill import DiskPriorityQueue, disk_array


def reference_cut_repeats(rows, length):
    """Return the expected ``(doc_id, n_bytes, spans, kept)`` rows using a dictionary lookup of every byte window."""
    texts = [(doc_id, (text or "").encode()) for doc_id, text in rows]
    min_doc_id_by_window = {}
    for doc_id, text in sorted(
        (row for row in texts if row[0] is not None), reverse=True
    ):
        min_doc_id_by_window.update(
            (text[i : i + length], doc_id) for i in range(len(text) - length + 1)
        )
    results = []
    for doc_id, text in texts:
        removal_mask = bytearray(len(text))
        for i in range(len(text) - length + 1):
            if (
                doc_id is not None
                and min_doc_id_by_window[text[i : i + length]] < doc_id
            ):
                removal_mask[i : i + length] = b"\1" * length
        spans = [match.span() for match in re.finditer(b"\1+", removal_mask)]
        results.append(
            (
                doc_id,
                len(text),
                spans,
                bytes(
                    byte
                    for byte, is_removed in zip(text, removal_mask)
                    if not is_removed
                ),
            )
        )
    return sort_rows(results)


@settings(max_examples=80, deadline=None)
@given(
    unit=st.binary(max_size=60) | st.text("ab\0", max_size=60).map(str.encode),
    copies=st.integers(1, 4),
    limit=st.sampled_from([1, 4, 50, 300]),
    memory=st.sampled_from([2, 7, 1000]),
)
def test_induced_sorting_yields_sorted_suffixes_and_lcp_lengths(
    unit, copies, limit, memory
):
    text = unit * copies
    batches = list(iter_sorted_suffixes(np.frombuffer(text, np.uint8), limit, memory))
    expected_order = sorted(range(len(text)), key=lambda i: text[i:], reverse=True)
    prefixes = [text[i : i + limit] for i in expected_order]
    assert [i for positions, _ in batches for i in positions] == expected_order
    expected_lcps = [
        len(os.path.commonprefix(pair)) for pair in zip([b"", *prefixes], prefixes)
    ]
    assert [n for _, lcps in batches for n in lcps] == expected_lcps
    assert all(len(positions) <= memory for positions, _ in batches)


def test_sorting_a_shard_uses_less_memory_than_its_suffix_array():
    text = disk_array(
        (
            np.frombuffer(generate_text(seed % 90, 1000).encode(), np.uint8)
            for seed in range(150)
        ),
        np.uint8,
    )
    tracemalloc.start()
    n_sorted = sum(
        len(positions) for positions, _ in iter_sorted_suffixes(text, 50, memory=4096)
    )
    _, peak = tracemalloc.get_traced_memory()
    tracemalloc.stop()
    assert n_sorted == len(text) > 200 * 4096
    assert peak < 8 * len(text) / 2


def test_queue_spills_and_keeps_equal_priorities_in_order():
    queue = DiskPriorityQueue(width=1, memory=10)
    rng = np.random.default_rng(0)
    priorities = rng.integers(-3, 4, 500)
    for start in range(0, 500, 7):
        queue.push(
            priorities[start : start + 7], np.arange(500)[None, start : start + 7]
        )
        assert queue.n_held <= 10
    popped = np.concatenate([queue.drain(priority)[0] for priority in range(-3, 4)])
    assert (
        popped.tolist() == np.argsort(priorities, kind="stable").tolist()
        and queue.least is None
    )
    queue.close()


def test_sample_corpus_matches_reference_implementation(spark):
    expected = [
        (
            doc_id,
            n_bytes,
            n_bytes - len(kept_bytes),
            len(spans),
            hashlib.sha256(kept_bytes).hexdigest(),
        )
        for doc_id, n_bytes, spans, kept_bytes in reference_cut_repeats(
            read_input_rows("sf0.01", "documents", "doc_id", "text"), 50
        )
    ]
    assert values(queries.repeated_passages(spark, data_dir("sf0.01"))) == expected
    assert 0 < sum(row[2] > 0 for row in expected) < len(expected)


def test_handles_boundaries_overlaps_and_edge_case_rows(spark):
    min_length_passage = "0123456789abcdefghijklmnopqrstuvwxyzABCDEFGHIJKLMN"
    passage = generate_text(1, 400)
    rows = [
        (1, min_length_passage[:25]),
        (2, min_length_passage[25:]),
        (3, min_length_passage + "|" + min_length_passage),
        (4, f"[{min_length_passage[:49]}]"),
        (5, f"<{min_length_passage}{min_length_passage}>"),
        (6, "z" * 5000),
        (7, "y" + "z" * 9000),
        (8, passage),
        (8, "same id, other text " + min_length_passage),
        *(
            (doc_id, f"{doc_id} {passage[doc_id:]} {doc_id}")
            for doc_id in range(10, 60)
        ),
        (None, passage),
        (2**62, EDGE_CASE_ROWS[-1][1][1000:-1000]),
        *EDGE_CASE_ROWS,
    ]
    actual = values(
        cut_repeats(
            make_documents_df(spark, rows, "spans", "text_key", "kept"), memory=500
        )
    )
    assert actual == reference_cut_repeats(rows, 50)
    assert {row[0]: row[2] for row in actual if row[0] in (3, 4, 5, 7)} == {
        3: [],
        4: [],
        5: [(1, 101)],
        7: [(1, 9001)],
    }


@pytest.mark.parametrize("length", [1, 13])
def test_random_text_with_frequent_repeats_matches_reference(spark, length):
    rng = random.Random(length)
    rows = [
        (rng.randint(-40, 40), "".join(rng.choices("ab", k=rng.randint(0, 150))))
        for _ in range(50)
    ]
    assert values(
        cut_repeats(make_documents_df(spark, rows), length)
    ) == reference_cut_repeats(rows, length)


def test_remove_repeats_preserves_other_columns_and_valid_utf8(spark):
    shared_passage = "-" * 20 + generate_text(2, 20)
    rows = [
        (1, shared_passage + "é"),
        (2, "a" + shared_passage + "è!"),
        (3, shared_passage),
        (4, None),
        (5, ""),
    ]
    docs_df = make_documents_df(spark, rows, "spans", "kept", "document")
    deduped_df = remove_repeats(docs_df)
    assert deduped_df.columns == docs_df.columns
    expected = [(1, shared_passage + "é"), (2, "a!"), (4, None), (5, "")]
    assert values(deduped_df) == [
        (*row, "spans", "kept", "document") for row in expected
    ]


def test_empty_input(spark):
    assert cut_repeats(make_documents_df(spark, [])).count() == 0
