"""Locality-sensitive hashing for edit distance (Chakraborty, Goldenberg and Koucký 2016; Zhang and Zhang 2017).

The CGK embedding scans a string with a pointer. Each step emits the current symbol and advances only if a random bit,
determined by the step and symbol, is set. After an edit misaligns two strings, their pointers realign like a random
walk, so a small edit distance maps to a small Hamming distance. A hash key samples a few coordinates of one embedding.
"""

from dataclasses import dataclass, fields

import numpy as np

from varloom.llm.arrays import distinct, mix64, lengths_to_offsets

PADDING = -1
_SAMPLINGS_PER_WALK = 8
_COORDINATES_PER_KEY = 4
_WALKS_PER_BATCH = 8
_NUM_TRIALS = 400
_CELLS_PER_BATCH = 1 << 22


def extract_windows(
    ids: np.ndarray, starts: np.ndarray, size: int, lows: np.ndarray, highs: np.ndarray
) -> np.ndarray:
    """Return a row of ``size`` ids per start, filled with ``PADDING`` outside that row's range ``low <= i < high``."""
    indices = starts[:, None] + np.arange(size)
    return np.where(
        (lows[:, None] <= indices) & (indices < highs[:, None]),
        ids.take(indices, mode="clip"),
        PADDING,
    )


def _split_into_chunks(strings: np.ndarray, cells_per_string: int) -> list[np.ndarray]:
    chunk_size = max(1, _CELLS_PER_BATCH // cells_per_string)
    return np.split(strings, range(chunk_size, len(strings), chunk_size))


def edited(strings: np.ndarray, n_edits: int, rng: np.random.Generator) -> np.ndarray:
    """Apply ``n_edits`` random substitutions, insertions or deletions per row, then truncate or pad to its length."""
    is_edited = rng.permuted(
        np.broadcast_to(np.arange(strings.shape[1]) < n_edits, strings.shape), axis=1
    )
    repeats = np.where(is_edited, rng.integers(0, 3, strings.shape), 1)
    ids = np.repeat(strings.ravel(), repeats.ravel())
    ids[
        lengths_to_offsets(repeats.ravel())[:-1][(is_edited & (repeats > 0)).ravel()]
    ] = (strings.max() + 1)
    offsets = lengths_to_offsets(repeats.sum(axis=1))
    return extract_windows(
        ids, offsets[:-1], strings.shape[1], offsets[:-1], offsets[1:]
    )


@dataclass(frozen=True)
class Hashers:
    """Independent random walks over fixed-length strings, each sampled several times. Arrays have one row per walk."""

    step_multipliers: np.ndarray
    coordinates: np.ndarray
    key_multipliers: np.ndarray

    @classmethod
    def draw(cls, size: int, n_walks: int, rng: np.random.Generator) -> "Hashers":
        """Draw random walks of ``2 * size`` steps. A symbol averages two steps, so later ones are mostly padding."""
        sample_shape = (n_walks, _SAMPLINGS_PER_WALK, _COORDINATES_PER_KEY)
        return cls(
            rng.integers(0, 2**32, (n_walks, 2 * size), np.uint32) | 1,
            rng.integers(0, 2 * size, sample_shape),
            rng.integers(0, 2**64, sample_shape, np.uint64) | 1,
        )

    @classmethod
    def calibrated(cls, strings: np.ndarray, n_edits: int, recall: float) -> "Hashers":
        """Add walks until a ``recall`` fraction of copies with ``n_edits`` random edits collide with their original."""
        size = strings.shape[1]
        rng = np.random.default_rng(size)
        originals = strings[rng.integers(0, len(strings), _NUM_TRIALS)]
        copies = np.vstack(
            [
                edited(chunk, n_edits, rng)
                for chunk in _split_into_chunks(originals, size)
            ]
        )
        hashers = []
        while len(originals) > (1 - recall) * _NUM_TRIALS:
            hashers.append(cls.draw(size, _WALKS_PER_BATCH if n_edits else 1, rng))
            original_keys, copy_keys = np.split(
                hashers[-1].keys(np.vstack([originals, copies])), 2
            )
            is_missed = (original_keys != copy_keys).all(axis=1)
            originals, copies = originals[is_missed], copies[is_missed]
        return cls(
            *(
                np.concatenate([getattr(hasher, field.name) for hasher in hashers])
                for field in fields(cls)
            )
        )

    @property
    def _cells_per_string(self) -> int:
        return max(self.step_multipliers.shape[1] // 2, self.coordinates.size)

    @property
    def strings_at_once(self) -> int:
        """The number of strings that ``keys`` processes per batch, which bounds its memory use."""
        return max(1, _CELLS_PER_BATCH // self._cells_per_string)

    def embed(self, strings: np.ndarray, steps: np.ndarray | None = None) -> np.ndarray:
        """Return the embeddings indexed by step, walk and string, optionally only at the given ascending ``steps``.

        Padding maps to symbol 0, which never advances the pointer.
        """
        n_walks, n_steps = self.step_multipliers.shape
        steps = np.arange(n_steps) if steps is None else steps
        symbols = np.pad(
            (mix64(strings).astype(np.uint32) | 1) * (strings != PADDING),
            ((0, 0), (0, 1)),
        )
        pointers = np.tile(np.arange(len(symbols)) * symbols.shape[1], (n_walks, 1))
        embeddings = np.empty((len(steps), n_walks, len(symbols)), np.uint32)
        # A step that was not requested is written to the slot of the next requested step, which overwrites it.
        for step, slot in enumerate(
            np.searchsorted(steps, np.arange(steps[-1] + 1)).tolist()
        ):
            embeddings[slot] = emitted = symbols.take(pointers)
            pointers += emitted * self.step_multipliers[:, step, None] >> 31
        return embeddings

    def keys(self, strings: np.ndarray) -> np.ndarray:
        """Return a row of hash keys for each string, with one key per walk and sampling."""
        walks = np.arange(len(self.coordinates))[:, None, None]
        steps = distinct(self.coordinates)
        slots = np.searchsorted(steps, self.coordinates)
        keys = []
        for chunk in _split_into_chunks(strings, self._cells_per_string):
            sampled = self.embed(chunk, steps)[slots, walks] + np.uint64(1)
            sampled *= self.key_multipliers[..., None]
            keys.append(sampled.sum(axis=2).reshape(-1, len(chunk)).T)
        return np.vstack(keys)
