"""Arrays and a priority queue backed by a task's local disk.

The data lives in anonymous temporary files in Spark's spill directory. They are private to the task and are deleted
when it ends.
"""

import heapq
import os
import tempfile
from collections import deque
from collections.abc import Iterable
from contextlib import AbstractContextManager
from dataclasses import dataclass, field
from itertools import pairwise
from typing import BinaryIO

import numpy as np
from numpy.typing import ArrayLike, DTypeLike

from varloom.llm.arrays import run_offsets


def _open_spill_file() -> BinaryIO:
    return tempfile.TemporaryFile(
        dir=os.environ.get("SPARK_LOCAL_DIRS", "").split(",")[0] or None
    )


def _memory_map(file: BinaryIO, dtype: DTypeLike) -> np.ndarray:
    return (
        np.asarray(np.memmap(file, dtype))
        if file.seek(0, os.SEEK_END)
        else np.zeros(0, dtype)
    )


def index_type(size: int) -> type[np.integer]:
    """Return ``int32`` if it can index ``size`` elements, otherwise ``int64``."""
    return np.int32 if size < np.iinfo(np.int32).max else np.int64


def disk_zeros(size: int, dtype: DTypeLike) -> np.ndarray:
    """Return a zero-filled, memory-mapped array that the operating system pages in and out on demand."""
    with _open_spill_file() as file:
        file.truncate(size * np.dtype(dtype).itemsize)
        return _memory_map(file, dtype)


class DiskArrayWriter(AbstractContextManager):
    """Builds a flat array on disk incrementally. The array remains valid after the writer is closed."""

    def __init__(self, dtype: DTypeLike):
        self.dtype = dtype
        self._file = _open_spill_file()

    def __exit__(self, *exc_info: object) -> None:
        self._file.close()

    def append(self, *chunks: ArrayLike) -> None:
        for chunk in chunks:
            self._file.write(np.ascontiguousarray(chunk, self.dtype))

    def array(self) -> np.ndarray:
        return _memory_map(self._file, self.dtype)


def disk_array(chunks: Iterable[np.ndarray], dtype: DTypeLike) -> np.ndarray:
    """Concatenate ``chunks`` into one flat array on disk, holding only one chunk in memory at a time."""
    with DiskArrayWriter(dtype) as writer:
        for chunk in chunks:
            writer.append(chunk)
        return writer.array()


@dataclass
class _PriorityBucket:
    """The tuples of one priority in FIFO order: spill file extents first, then in-memory arrays."""

    spilled: deque[tuple[int, int]] = field(default_factory=deque)
    held: list[np.ndarray] = field(default_factory=list)


class DiskPriorityQueue:
    """A priority queue of tuples of ``width`` integers that buffers at most ``memory`` tuples and spills the rest.

    Tuples are pushed and popped in batches, as arrays with one column per tuple. Equal priorities pop in FIFO order.
    """

    def __init__(self, width: int, memory: int, dtype: DTypeLike = np.int64):
        self.width = width
        self.memory = memory
        self.dtype = dtype
        self.n_held = 0
        self._lanes: dict[int, _PriorityBucket] = {}
        self._priorities: list[int] = []
        self._file = _open_spill_file()

    def close(self) -> None:
        self._file.close()

    @property
    def least(self) -> int | None:
        """The lowest priority in the queue, or ``None`` if the queue is empty."""
        return self._priorities[0] if self._priorities else None

    def push(self, priorities: np.ndarray, tuples: np.ndarray) -> None:
        """Add a batch of tuples. This is fastest when equal priorities are contiguous."""
        for start, end in pairwise(run_offsets(priorities).tolist()):
            priority = int(priorities[start])
            if priority not in self._lanes:
                self._lanes[priority] = _PriorityBucket()
                heapq.heappush(self._priorities, priority)
            self._lanes[priority].held.append(tuples[:, start:end].astype(self.dtype))
        self.n_held += len(priorities)
        if self.n_held > self.memory:
            self._spill()

    def _spill(self) -> None:
        self._file.seek(0, os.SEEK_END)
        for bucket in (bucket for bucket in self._lanes.values() if bucket.held):
            tuples, bucket.held = np.concatenate(bucket.held, axis=1), []
            for start in range(0, tuples.shape[1], self.memory):
                offset = self._file.tell()
                bucket.spilled.append(
                    (
                        offset,
                        self._file.write(
                            tuples[:, start : start + self.memory].tobytes()
                        ),
                    )
                )
        self.n_held = 0

    def pop(self) -> np.ndarray:
        """Remove and return up to ``memory`` of the oldest tuples with the lowest priority."""
        bucket = self._lanes[self.least]
        if bucket.spilled:
            offset, size = bucket.spilled.popleft()
            self._file.seek(offset)
            tuples = np.frombuffer(self._file.read(size), self.dtype).reshape(
                self.width, -1
            )
        else:
            tuples, bucket.held = np.concatenate(bucket.held, axis=1), []
            self.n_held -= tuples.shape[1]
        if not (bucket.spilled or bucket.held):
            del self._lanes[heapq.heappop(self._priorities)]
        return tuples

    def drain(self, priority: int) -> np.ndarray:
        """Remove and return all tuples with ``priority``. The queue must not contain any lower priority."""
        batches = [np.zeros((self.width, 0), self.dtype)]
        while self.least == priority:
            batches.append(self.pop())
        return np.concatenate(batches, axis=1)
