"""Document-level counts and ratios for quality rules and classifiers.

Words are delimited by ASCII whitespace and compared exactly. Null text is treated as empty, and all counts and ratios
of an empty text are 0.
"""

import string

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, struct

from varloom.frames import with_columns
from varloom.llm.arrays import (
    run_start_mask,
    mix64,
    offsets_to_segment_ids,
    run_offsets,
    segment_sums,
)
from varloom.llm.texts import Texts, make_text_udf

_WINDOW_WORDS = 5
_SHORT_WORD_BYTES = 3
_PORTION_BYTES = 1 << 19
_CONTINUATION_BYTES = bytes(range(0x80, 0xC0))
_LETTER_BYTES = string.ascii_letters.encode() + bytes(range(0xC0, 0x100))

COUNT_FIELDS = {
    "n_words": "words",
    "word_chars": "code points in words",
    "n_symbols": "characters of #*$%&|<>",
    "n_dup_lines": "lines that have a word and equal an earlier line",
    "n_repeat_words": "words in five-word windows that occur twice or more, the first occurrence included",
    "n_lines": "lines that have a word",
    "n_letters": "ASCII letters, and all characters beyond ASCII",
    "n_capitals": "characters of A-Z",
    "n_digits": "characters of 0-9",
    "n_distinct_words": "different words",
    "n_top_word": "occurrences of the most frequent word",
    "n_short_words": "words of up to three bytes that start with a letter, as function words mostly are",
    "n_sentence_ends": "words that end in a full stop, a question mark or an exclamation mark",
}


def _ratio(numerator: str, denominator: str) -> str:
    return f"{numerator} / greatest({denominator}, 1)"


RATIO_EXPRESSIONS = {
    "mean_word_length": _ratio("word_chars", "n_words"),
    "words_per_line": _ratio("n_words", "n_lines"),
    "symbols_per_word": _ratio("n_symbols", "n_words"),
    "dup_line_share": _ratio("n_dup_lines", "n_lines"),
    "repeat_word_share": _ratio("n_repeat_words", "n_words"),
    "letter_share": _ratio("n_letters", "word_chars"),
    "capital_share": _ratio("n_capitals", "n_letters"),
    "digit_share": _ratio("n_digits", "word_chars"),
    "distinct_word_share": _ratio("n_distinct_words", "n_words"),
    "top_word_share": _ratio("n_top_word", "n_words"),
    "short_word_share": _ratio("n_short_words", "n_words"),
    "sentence_end_share": _ratio("n_sentence_ends", "n_words"),
}


def _byte_membership_mask(texts: Texts, byte_set: bytes) -> np.ndarray:
    return texts.translated(bytes(byte in byte_set for byte in range(256))).data


def _repeated_window_mask(word_ids: np.ndarray, row_ids: np.ndarray) -> np.ndarray:
    """Return a mask of the words inside a window that occurs more than once in the same text.

    Candidate windows are found by hash, then compared word by word to rule out collisions.
    """
    starts = np.flatnonzero(
        row_ids[_WINDOW_WORDS - 1 :] == row_ids[: 1 - _WINDOW_WORDS]
    )
    hashes = row_ids[starts]
    for offset in range(_WINDOW_WORDS):
        hashes = mix64(hashes) + word_ids[starts + offset].astype(np.uint64)

    def is_duplicate(*sorted_columns: np.ndarray) -> np.ndarray:
        is_run_start = run_start_mask(*sorted_columns)
        return ~(is_run_start & np.roll(is_run_start, -1))

    order = np.argsort(hashes)
    candidates = (
        starts[order[is_duplicate(hashes[order])]] + np.arange(_WINDOW_WORDS)[:, None]
    )
    window_keys = np.vstack([word_ids[candidates], row_ids[candidates[:1]]])
    order = np.lexsort(window_keys)
    is_repeated = np.zeros(len(word_ids), bool)
    is_repeated[candidates[:, order[is_duplicate(*window_keys[:, order])]]] = True
    return is_repeated


def _compute_counts(texts: Texts) -> pa.StructArray:
    words = texts.words()
    word_ids = words.spelling.dictionary_encode().indices.to_numpy()
    row_ids = offsets_to_segment_ids(words.offsets)
    row_word_keys = np.sort(row_ids << 32 | word_ids)
    run_bounds = run_offsets(row_word_keys)
    run_row_ids = row_word_keys[run_bounds[:-1]] >> 32
    n_top_word = np.zeros(len(texts), np.int64)
    np.maximum.at(n_top_word, run_row_ids, np.diff(run_bounds))
    lines_per_text = [list(filter(bytes.strip, text.split(b"\n"))) for text in texts]
    word_bytes = words.ends - words.starts
    is_letter = _byte_membership_mask(texts, _LETTER_BYTES)

    def count_bytes(byte_set: bytes) -> np.ndarray:
        return segment_sums(_byte_membership_mask(texts, byte_set), texts.offsets)

    counts = {
        "n_words": np.diff(words.offsets),
        "word_chars": segment_sums(word_bytes, words.offsets)
        - count_bytes(_CONTINUATION_BYTES),
        "n_symbols": count_bytes(b"#*$%&|<>"),
        "n_dup_lines": [len(lines) - len(set(lines)) for lines in lines_per_text],
        "n_repeat_words": segment_sums(
            _repeated_window_mask(word_ids, row_ids), words.offsets
        ),
        "n_lines": list(map(len, lines_per_text)),
        "n_letters": segment_sums(is_letter, texts.offsets),
        "n_capitals": count_bytes(string.ascii_uppercase.encode()),
        "n_digits": count_bytes(string.digits.encode()),
        "n_distinct_words": np.bincount(run_row_ids, minlength=len(texts)),
        "n_top_word": n_top_word,
        "n_short_words": segment_sums(
            is_letter[words.starts] & (word_bytes <= _SHORT_WORD_BYTES), words.offsets
        ),
        "n_sentence_ends": segment_sums(
            _byte_membership_mask(texts, b".?!")[words.ends - 1], words.offsets
        ),
    }
    return pa.StructArray.from_arrays(
        [pa.array(counts[name], pa.int64()) for name in COUNT_FIELDS],
        list(COUNT_FIELDS),
    )


def text_counts(text: Column) -> Column:
    """Return a struct column with the ``COUNT_FIELDS`` of ``text``."""
    return make_text_udf(
        _compute_counts,
        f"struct<{', '.join(f'{name}: long' for name in COUNT_FIELDS)}>",
        _PORTION_BYTES,
    )(text)


def with_statistics(docs: DataFrame) -> DataFrame:
    """Nest each row in a ``document`` struct and add the ``COUNT_FIELDS`` and ``RATIO_EXPRESSIONS`` of its text."""
    counts_df = docs.select(
        struct("*").alias("document"), text_counts(col("text")).alias("counts")
    )
    return with_columns(counts_df.select("document", "counts.*"), **RATIO_EXPRESSIONS)
