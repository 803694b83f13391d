"""Batches of texts as flat arrays of bytes, words or character n-grams, and Arrow UDFs built on these batches."""

from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf

from varloom.llm.arrays import from_blobs, lengths_to_offsets, portions, to_blobs

WHITESPACE = b" \t\n\v\f\r"
_IS_WORD_BYTE = bytes(byte not in WHITESPACE for byte in range(256))
_PUNCTUATION_TO_SPACE = bytes(
    byte if byte > 127 or chr(byte).isalnum() else ord(" ") for byte in range(256)
)
_NGRAM_MULTIPLIER = np.uint32(0x9E3779B1)


@dataclass(frozen=True)
class WordBatch:
    """The words in a batch of texts: their bytes, their byte ranges, and the offsets of each text's words."""

    spelling: pa.BinaryArray
    starts: np.ndarray
    ends: np.ndarray
    offsets: np.ndarray


@dataclass(frozen=True)
class Texts:
    """A batch of texts stored as concatenated UTF-8 bytes with offsets. Null text is treated as empty."""

    data: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, column: pa.Array | pa.ChunkedArray) -> "Texts":
        return cls(*from_blobs(column, np.uint8))

    def __len__(self) -> int:
        return len(self.offsets) - 1

    def __iter__(self) -> Iterator[bytes]:
        return (
            self.data[start:end].tobytes()
            for start, end in pairwise(self.offsets.tolist())
        )

    def portions(self, chunk_bytes: int) -> Iterator[tuple[slice, "Texts"]]:
        """Yield ``(row slice, texts)`` chunks of about ``chunk_bytes`` bytes, without splitting any text."""
        for row_slice in portions(self.offsets, chunk_bytes):
            offsets = self.offsets[row_slice.start : row_slice.stop + 1]
            yield row_slice, Texts(
                self.data[offsets[0] : offsets[-1]], offsets - offsets[0]
            )

    def strings(self) -> pa.StringArray:
        """Return the texts as Arrow strings. Invalid UTF-8 bytes become replacement characters."""
        try:
            return to_blobs(self.data, self.offsets).cast(pa.string())
        except pa.ArrowInvalid:
            return pa.array(
                [text.decode(errors="replace") for text in self], pa.string()
            )

    def translated(self, table: bytes) -> "Texts":
        return Texts(
            np.frombuffer(self.data.tobytes().translate(table), np.uint8), self.offsets
        )

    def ascii_lower(self) -> "Texts":
        return self.translated(bytes(range(256)).lower())

    def folded(self) -> "Texts":
        """Lower-case the texts and replace non-alphanumeric ASCII characters with spaces."""
        return Texts.of(pc.utf8_lower(self.strings())).translated(_PUNCTUATION_TO_SPACE)

    def words(self) -> WordBatch:
        """Split the texts into words, the maximal runs of bytes not in ``WHITESPACE``."""
        in_word = self.translated(_IS_WORD_BYTE).data.view(bool)
        continues_word = np.zeros(len(in_word) + 1, bool)
        continues_word[1:-1] = in_word[1:] & in_word[:-1]
        continues_word[self.offsets] = False
        starts = np.flatnonzero(in_word > continues_word[:-1])
        ends = np.flatnonzero(in_word > continues_word[1:]) + 1
        gaps_and_words = to_blobs(
            self.data, np.append(0, np.column_stack([starts, ends]))
        )
        word_values = gaps_and_words.take(np.arange(1, len(gaps_and_words), 2))
        return WordBatch(
            word_values, starts, ends, np.searchsorted(starts, self.offsets)
        )

    def ngrams(self, orders: Sequence[int], bits: int) -> tuple[np.ndarray, np.ndarray]:
        """Hash the character n-grams of each lower-cased, space-padded word to ``bits`` bits.

        Returns a hash matrix with one row per order and one column per character, and each text's column offsets.
        Hash 0 is reserved for positions where too few characters of the word precede to form an n-gram.
        """
        padded = pc.binary_join_element_wise(" ", self.folded().strings(), " ", "")
        offsets = lengths_to_offsets(np.asarray(pc.utf8_length(padded)))
        code_points = np.frombuffer(
            Texts.of(padded).data.tobytes().decode().encode("utf-32-le"), np.uint32
        )
        in_word = code_points != ord(" ")
        hashes = np.empty((len(orders), len(code_points)), np.uint32)
        rolling_hash = np.ones(len(code_points), np.uint32)
        is_valid = in_word
        for order in range(1, max(orders) + 1):
            rolling_hash = (
                np.roll(rolling_hash ^ (rolling_hash >> 15), 1) + code_points
            ) * _NGRAM_MULTIPLIER
            if order in orders:
                np.multiply(
                    np.maximum(rolling_hash >> (32 - bits), 1),
                    is_valid,
                    out=hashes[orders.index(order)],
                )
            is_valid = np.roll(is_valid & in_word, 1) | (in_word & (order == 1))
        return hashes, offsets


def make_text_udf(
    batch_fn: Callable[[Texts], pa.Array], return_type: str, chunk_bytes: int
) -> Callable[[Column], Column]:
    """Create an Arrow UDF of SQL type ``return_type`` that applies ``batch_fn`` to texts in bounded-size chunks."""

    def process_texts(column: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [batch_fn(texts) for _, texts in Texts.of(column).portions(chunk_bytes)]
        )

    return arrow_udf(process_texts, return_type)
