"""Tokenize documents and split their token ids into pieces that fit a training sequence."""

import json
import os
import string
from collections.abc import Iterator
from itertools import batched, chain
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from tokenizers import Tokenizer

from varloom.llm.arrays import lengths_to_offsets, concat_ranges, to_blobs
from varloom.llm.texts import Texts

ID_TYPE = np.dtype("<u4")
_PORTION_BYTES = 3 << 20
_MOST_REMEMBERED_WORDS = 1_000_000
_WORDS_PER_TEXT = 128
_TEXTS_PER_CALL = 256
_IS_VISIBLE = bytes(0x20 < byte < 0x7F for byte in range(256))
_IS_LETTER = bytes(chr(byte) in string.ascii_letters for byte in range(256))


def resolve_tokenizer_path(name: str, folder: str | None = None) -> str:
    """Return the path of a tokenizer file in ``folder``, which defaults to ``$TOKENIZER_DIR``."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


class _Encoder:
    """Encodes texts without adding special tokens. Special-token strings in the input are treated as plain text."""

    def __init__(self, definition: str):
        # Spark already runs one task per core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self.tokenizer = Tokenizer.from_str(definition)
        self.tokenizer.encode_special_tokens = True
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()

    def encode(self, texts: pa.StringArray) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids and each text's offsets into them."""
        batches = batched(texts.to_numpy(zero_copy_only=False), _TEXTS_PER_CALL)
        ids = [
            encoding.ids
            for batch in batches
            for encoding in self.tokenizer.encode_batch_fast(
                batch, add_special_tokens=False
            )
        ]
        return np.fromiter(chain.from_iterable(ids), ID_TYPE), lengths_to_offsets(
            list(map(len, ids))
        )


class _WordEncoder(_Encoder):
    """A byte-level BPE encoder that caches ids per distinct word. Matches ``_Encoder`` but is several times faster."""

    @staticmethod
    def suits(definition: str) -> bool:
        config = json.loads(definition)
        pre_tokenizer = config["pre_tokenizer"] or {}
        model = config["model"]
        return (
            {"type": "ByteLevel", "add_prefix_space": False, "use_regex": True}.items()
            <= pre_tokenizer.items()
            and model.get("type") == "BPE"
            and not any(
                model.get(option)
                for option in (
                    "dropout",
                    "continuing_subword_prefix",
                    "end_of_word_suffix",
                )
            )
            and not config["normalizer"]
            and all(token["special"] for token in config["added_tokens"])
        )

    def __init__(self, definition: str):
        super().__init__(definition)
        vocab_tokens = map(
            self.tokenizer.id_to_token, range(self.tokenizer.get_vocab_size())
        )
        self.token_bytes = np.fromiter(map(len, vocab_tokens), np.int64)
        self._forget()

    def _forget(self) -> None:
        self.words, self.ids, self.offsets = (
            pa.array([], pa.binary()),
            np.zeros(0, ID_TYPE),
            np.zeros(1, np.int64),
        )

    def _remember(self, words: pa.BinaryArray) -> None:
        """Encode and cache new words, concatenating them wherever the pre-tokenizer is sure to split them again."""
        word_texts = Texts.of(words)
        boundaries = word_texts.offsets[1:-1]
        can_concat = (word_texts.data[boundaries] == ord(" ")) & word_texts.translated(
            _IS_VISIBLE
        ).data.view(bool)[boundaries - 1]
        can_concat[::_WORDS_PER_TEXT] = False
        concatenated = to_blobs(
            word_texts.data,
            np.concatenate([[0], boundaries[~can_concat], word_texts.offsets[-1:]]),
        )
        ids, _ = super().encode(concatenated.cast(pa.string()))
        ends = np.searchsorted(
            lengths_to_offsets(self.token_bytes[ids]), word_texts.offsets[1:]
        )
        self.words = pa.concat_arrays([self.words, words])
        self.ids, self.offsets = np.append(self.ids, ids), np.append(
            self.offsets, len(self.ids) + ends
        )

    @staticmethod
    def _word_offsets(texts: Texts) -> np.ndarray:
        """Return the byte offsets where the byte-level pre-tokenizer always splits, regardless of surrounding text.

        These fall between an ASCII letter and a following ASCII non-letter, and before a space that is adjacent to a
        visible ASCII character.
        """
        is_letter, is_visible = (
            texts.translated(table).data.view(bool)
            for table in (_IS_LETTER, _IS_VISIBLE)
        )
        is_boundary = np.zeros(len(texts.data) + 1, bool)
        is_boundary[texts.offsets] = True
        next_is_visible = np.append(is_visible, False)[2:] & ~is_boundary[2:]
        is_boundary[1:-1] |= (texts.data[1:] == ord(" ")) & (
            is_visible[:-1] | next_is_visible
        )
        is_boundary[1:-1] |= is_letter[:-1] & ~is_letter[1:] & (texts.data[1:] < 0x80)
        return np.flatnonzero(is_boundary)

    def encode(self, texts: pa.StringArray) -> tuple[np.ndarray, np.ndarray]:
        if len(self.words) > _MOST_REMEMBERED_WORDS:
            self._forget()
        batch = Texts.of(texts)
        boundaries = self._word_offsets(batch)
        words = to_blobs(batch.data, boundaries).dictionary_encode()
        cache_indices = np.array(
            pc.fill_null(pc.index_in(words.dictionary, self.words), -1)
        )
        cache_misses = np.flatnonzero(cache_indices < 0)
        cache_indices[cache_misses] = len(self.words) + np.arange(len(cache_misses))
        self._remember(words.dictionary.take(cache_misses))
        starts, counts = (
            column[cache_indices][words.indices.to_numpy()]
            for column in (self.offsets, np.diff(self.offsets))
        )
        return (
            self.ids[concat_ranges(starts, counts)],
            lengths_to_offsets(counts)[np.searchsorted(boundaries, batch.offsets)],
        )


def _pieces(
    doc_ids: pa.Array, ids: np.ndarray, offsets: np.ndarray, capacity: int
) -> pa.RecordBatch:
    doc_lengths = np.diff(offsets)
    piece_counts = -(-doc_lengths // capacity)
    row_ids = np.repeat(np.arange(len(doc_lengths)), piece_counts)
    piece_indices = concat_ranges(0, piece_counts)
    ends = doc_lengths[row_ids] - capacity * (piece_counts[row_ids] - 1 - piece_indices)
    starts = np.maximum(ends - capacity, 0)
    pieces = {
        "doc_id": doc_ids.take(row_ids),
        "piece": piece_indices.astype(np.int32),
        "start": starts,
        "length": ends - starts,
        "ids": to_blobs(ids, lengths_to_offsets(ends - starts)),
    }
    return pa.record_batch(pieces)


def tokenize_into_pieces(
    docs: DataFrame, tokenizer_path: str, capacity: int = 2048, end_id: int = 0
) -> DataFrame:
    """Tokenize each document, append ``end_id``, and return ``doc_id, piece, start, length, ids`` for each piece.

    ``ids`` holds little-endian 32-bit integers. Only documents with more than ``capacity`` ids are split, and all of
    their pieces are full except possibly the first. A null or empty text yields one piece containing only ``end_id``.
    Duplicate rows and null document ids are encoded normally. ``tokenizer_path`` is a ``tokenizers`` JSON file on the
    driver; executors do not need a copy.
    """
    definition = Path(tokenizer_path).read_text(encoding="utf-8")
    encoder_cls = _WordEncoder if _WordEncoder.suits(definition) else _Encoder

    def tokenize_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        encoder = None
        for batch in batches:
            encoder = encoder or encoder_cls(definition)
            for row_slice, texts in Texts.of(batch["text"]).portions(_PORTION_BYTES):
                ids, offsets = encoder.encode(texts.strings())
                terminated_ids = np.insert(ids, offsets[1:], end_id)
                yield _pieces(
                    batch["doc_id"][row_slice],
                    terminated_ids,
                    offsets + np.arange(len(offsets)),
                    capacity,
                )

    texts_df = docs.selectExpr("CAST(doc_id AS BIGINT) AS doc_id", "text")
    return texts_df.mapInArrow(
        tokenize_partition,
        "doc_id long, piece int, start long, length long, ids binary",
    )
