import math
import random
import zlib
from collections import Counter
from itertools import accumulate, combinations, groupby

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tests.llm.support import (
    EDGE_CASE_ROWS,
    make_documents_df,
    read_input_rows,
    sort_rows,
)
from tests.support import data_dir, values
from varloom.errors import InvalidInputError
from varloom.llm import queries, tokens
from varloom.llm.packing import minimum_slack_plan, pack_pieces, build_sequences
from varloom.llm.tokens import tokenize_into_pieces, resolve_tokenizer_path


def reference_token_pieces(rows, vocabulary, capacity):
    """Return the expected ``(doc_id, piece, start, length, ids)`` rows, tokenizing each text in a single call."""
    tokenizer = Tokenizer.from_file(resolve_tokenizer_path(vocabulary))
    tokenizer.encode_special_tokens = True
    pieces = []
    for doc_id, text in rows:
        ids = np.array(
            [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0], "<u4"
        )
        ends = range(len(ids), 0, -capacity)[::-1]
        for piece, (start, end) in enumerate(zip([0, *ends], ends)):
            pieces.append((doc_id, piece, start, end - start, ids[start:end].tobytes()))
    return sort_rows(pieces)


def count_gapless_sequences(packed_df, capacity):
    by_sequence = groupby(
        values(packed_df, "sequence_id", "offset", "length"), lambda row: row[0]
    )
    layouts = [list(zip(*rows))[1:] for _, rows in by_sequence]
    assert all(
        list(offsets) == [0, *accumulate(lengths)][:-1] for offsets, lengths in layouts
    )
    assert all(sum(lengths) <= capacity for _, lengths in layouts)
    return len(layouts)


@settings(max_examples=200, deadline=None)
@given(st.lists(st.integers(1, 20), max_size=9))
def test_each_sequence_minimizes_slack_over_remaining_pieces(lengths):
    remaining = Counter(lengths)
    for combination, n_sequences in minimum_slack_plan(Counter(lengths), 20):
        for _ in range(n_sequences):
            subset_sums = (
                sum(subset)
                for size in range(remaining.total() + 1)
                for subset in combinations(remaining.elements(), size)
            )
            assert combination <= remaining and sum(combination.elements()) == max(
                total for total in subset_sums if total <= 20
            )
            remaining -= combination
    assert not remaining


def test_plan_beats_best_fit_and_does_not_grow_with_corpus_size():
    # Best-fit packing pairs up the length-4 pieces, so it needs 7 sequences for every 6 in this plan.
    assert list(minimum_slack_plan({4: 6 * 10**12, 3: 12 * 10**12}, 10)) == [
        ({4: 1, 3: 2}, 6 * 10**12)
    ]


@pytest.mark.parametrize("vocabulary", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_token_ids_match_whole_text_tokenization(spark, monkeypatch, vocabulary):
    monkeypatch.setattr(tokens, "_PORTION_BYTES", 3000)
    monkeypatch.setattr(tokens, "_MOST_REMEMBERED_WORDS", 500)
    rng = random.Random(0)
    fragments = [
        *" \n\t\xa0 \x85\x1c'.é学🙂1a",
        "  ",
        "\n\n",
        "'s",
        "re",
        "the",
        "<|endoftext|>",
    ]
    rows = [
        (doc_id, "".join(rng.choices(fragments, k=rng.randint(0, 12))))
        for doc_id in range(1000, 4000)
    ] + EDGE_CASE_ROWS
    pieces_df = tokenize_into_pieces(
        make_documents_df(spark, rows, "ids", "length"),
        resolve_tokenizer_path(vocabulary),
        capacity=500,
    )
    assert values(pieces_df) == reference_token_pieces(rows, vocabulary, 500)


def test_sample_corpus_packing_is_lossless_and_near_optimal(spark):
    expected = reference_token_pieces(
        read_input_rows("sf0.01", "documents", "doc_id", "text"),
        queries.TOKENIZER_FILENAME,
        2048,
    )
    packed_df = spark.createDataFrame(
        queries.packed_pieces(spark, data_dir("sf0.01")).toArrow()
    )
    assert values(packed_df, *packed_df.columns[:5]) == [
        (*piece[:4], zlib.crc32(piece[4])) for piece in expected
    ]
    assert (
        count_gapless_sequences(packed_df, 2048)
        <= math.ceil(sum(piece[3] for piece in expected) / 2048) + 2
    )


def test_sequences_contain_every_piece_at_its_offset(spark):
    rows = [
        *EDGE_CASE_ROWS[:-1],
        *((doc_id, "the same") for doc_id in range(300)),
        (400, " a" * 15),
        (401, " a" * 16),
    ]
    pieces_df = tokenize_into_pieces(
        make_documents_df(spark, rows),
        resolve_tokenizer_path(queries.TOKENIZER_FILENAME),
        capacity=16,
    )
    packed_df = spark.createDataFrame(
        pack_pieces(
            pieces_df.selectExpr("*", "'x' AS number", "'x' AS offset"), 16
        ).toArrow()
    )
    assert values(packed_df, *pieces_df.columns) == reference_token_pieces(
        rows, queries.TOKENIZER_FILENAME, 16
    )
    boundary_pieces = values(
        packed_df.where("doc_id IN (400, 401)"), "doc_id", "piece", "length"
    )
    assert boundary_pieces == [(400, 0, 16), (401, 0, 1), (401, 1, 16)]
    ids_by_sequence = dict(values(build_sequences(packed_df), "sequence_id", "ids"))
    assert count_gapless_sequences(packed_df, 16) == len(ids_by_sequence)
    assert all(
        ids_by_sequence[row.sequence_id].startswith(row.ids, 4 * row.offset)
        for row in packed_df.collect()
    )


def test_accepts_empty_input_and_rejects_invalid_piece_lengths(spark):
    assert (
        pack_pieces(
            tokenize_into_pieces(
                make_documents_df(spark, []),
                resolve_tokenizer_path(queries.TOKENIZER_FILENAME),
            )
        ).count()
        == 0
    )
    with pytest.raises(InvalidInputError, match="2 pieces"):
        pack_pieces(
            spark.createDataFrame(
                [(1, 0, 9), (2, 0, None), (3, 0, 8)],
                "doc_id long, piece int, length long",
            ),
            8,
        )
