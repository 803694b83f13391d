"""External-memory suffix sorting of one shard by induced sorting (eSAIS; Bingmann, Fischer and Osipov 2013).

A suffix is *S-type* if it sorts before the next suffix in the text and *L-type* otherwise. An *LMS* (leftmost S-type)
suffix is an S-type suffix preceded by an L-type one. Given the sorted LMS suffixes, an ascending pass induces the order
of all L-type suffixes and a descending pass that of all S-type suffixes: popping a suffix from a priority queue pushes
its predecessor. Running the same passes on unsorted LMS suffixes assigns names to the LMS substrings, and recursively
sorting the suffixes of the reduced string of names gives the order of the LMS suffixes.

Each queued tuple holds a position, the rank of the inducing suffix, and the longest common prefix (LCP) length with the
adjacent suffix. LCPs are computed directly for the sorted LMS suffixes and induced for all others (Fischer 2011).
Queues spill to disk and all text-sized arrays are memory-mapped, so memory use is independent of the shard size.
"""

from collections.abc import Iterable, Iterator
from contextlib import closing

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from varloom.llm.arrays import run_start_mask, distinct
from varloom.llm.spill import (
    DiskPriorityQueue,
    DiskArrayWriter,
    disk_array,
    disk_zeros,
    index_type,
)

_INDUCED, _SEED = 0, 1
_BYTE_BANDS = np.arange(257)


class _LcpInducer:
    """Computes and induces LCP lengths, capped at ``limit``, for the suffixes of a byte string."""

    def __init__(self, text: np.ndarray, limit: int):
        padded = disk_zeros(len(text) + limit, np.uint8)
        padded[: len(text)] = text
        self.size, self.limit = len(text), limit
        self.heads = sliding_window_view(padded, limit)

    def measure(self, positions: np.ndarray) -> np.ndarray:
        """Return the LCP length of each consecutive pair of suffixes in ``positions``."""
        prefixes = self.heads[positions]
        mismatches = np.ones((len(positions) - 1, self.limit + 1), bool)
        np.not_equal(prefixes[1:], prefixes[:-1], out=mismatches[:, :-1])
        return np.minimum(
            mismatches.argmax(axis=1),
            self.size - np.maximum(positions[1:], positions[:-1]),
        )

    def induce(
        self,
        lcp: np.ndarray,
        inducers: np.ndarray,
        symbols: np.ndarray,
        running_min: np.ndarray,
    ) -> np.ndarray:
        """Return one plus the minimum LCP between each inducer and the previous inducer of the same symbol.

        ``inducers`` are indices into the batch, grouped by symbol. ``running_min`` holds, per symbol, the minimum LCP
        seen in earlier batches since that symbol was last induced, and is updated in place.
        """
        padded_lcp = np.append(lcp, self.limit).astype(np.min_scalar_type(self.limit))
        range_min = np.roll(np.minimum.reduceat(padded_lcp, inducers + 1), 1).astype(
            np.int64
        )
        is_first = run_start_mask(symbols)
        range_min[is_first] = np.minimum(
            running_min[symbols[is_first]],
            np.minimum.accumulate(padded_lcp)[inducers[is_first]],
        )
        is_last = np.roll(is_first, -1)
        np.minimum(running_min, padded_lcp.min(), out=running_min)
        running_min[symbols[is_last]] = np.minimum.accumulate(padded_lcp[::-1])[::-1][
            inducers[is_last] + 1
        ]
        return np.minimum(range_min + 1, self.limit)


class _RecursionLevel:
    """Sorts the suffixes of the string at one level of the recursion.

    The alphabet is partitioned at ``edges`` into bands (symbol ranges), which determine the queue priorities. A band
    either contains a single symbol or covers few enough suffixes to fit in memory.
    """

    def __init__(self, text: np.ndarray, edges: np.ndarray, memory: int):
        self.text = text
        self.edges = edges
        self.memory = memory
        self.index_type = index_type(len(text))
        self.is_small = disk_zeros(len(text), bool)
        for chunk in reversed(self._parts(len(text) - 1)):
            symbols = text[chunk]
            next_symbols = text[chunk.start + 1 : chunk.stop + 1]
            run_ends = np.flatnonzero(symbols != next_symbols)
            run_is_s_type = np.append(
                symbols[run_ends] < next_symbols[run_ends], self.is_small[chunk.stop]
            )
            self.is_small[chunk] = np.repeat(
                run_is_s_type, np.diff(run_ends, prepend=-1, append=len(symbols) - 1)
            )
        self.bands = text
        if text.dtype != np.uint8:
            bands = (
                np.searchsorted(edges, text[chunk], "right") - 1
                for chunk in self._parts(len(text))
            )
            self.bands = disk_array(bands, np.min_scalar_type(len(edges)))

    def _parts(self, size: int) -> list[slice]:
        return [
            slice(start, min(start + self.memory, size))
            for start in range(0, size, self.memory)
        ]

    def _is_sample(self, positions: np.ndarray) -> np.ndarray:
        return (self.is_small.take(positions) > self.is_small.take(positions - 1)) & (
            positions > 0
        )

    def _inducers(
        self, positions: np.ndarray, direction: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the indices of the suffixes that induce a predecessor in this pass, and those predecessors' bands."""
        predecessors = positions - 1
        (inducers,) = (
            (self.is_small.take(predecessors) == (direction < 0)) & (predecessors >= 0)
        ).nonzero()
        return inducers, self.bands.take(predecessors.take(inducers))

    def _settle(
        self, band: int, queue: DiskPriorityQueue, direction: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Sort the suffixes of a multi-symbol band in memory, and flag those that start a new rank.

        Suffixes induced from within the band bypass the queue. They rank between the queued suffixes and the seeds of
        the same symbol. Ties among them are broken by comparing their inducer chains using prefix doubling.
        """
        queued = queue.drain(2 * direction * band + _INDUCED)
        seeds = queue.drain(2 * direction * band + _SEED)
        generations = [np.concatenate([queued[0], seeds[0]])]
        n_drained = len(generations[0])
        parent_chunks, offset = [np.arange(n_drained)], 0
        while len(generations[-1]):
            inducers, bands = self._inducers(generations[-1], direction)
            inducers = inducers.compress(bands == band)
            parent_chunks.append(offset + inducers)
            offset += len(generations[-1])
            generations.append(generations[-1].take(inducers) - 1)
        positions = np.concatenate(generations)
        ancestors = np.concatenate(parent_chunks)

        size = len(positions)
        origin_order = np.repeat(
            [0, 2, 1], [queued.shape[1], seeds.shape[1], size - n_drained]
        )
        sort_keys = (
            3 * direction * (self.text.take(positions) - self.edges[band])
            + origin_order
        )
        sort_keys, order = np.divmod(np.sort(sort_keys * size + np.arange(size)), size)
        is_new_rank = run_start_mask(
            sort_keys,
            np.concatenate([queued[1], seeds[1], np.zeros(size - n_drained, np.int64)])[
                order
            ],
        )
        rank = np.empty(size, np.int64)
        rank[order] = np.maximum.accumulate(np.arange(size) * is_new_rank)
        slots = np.flatnonzero(order >= n_drained)
        for _ in range((len(generations) - 2).bit_length()):
            unresolved = order[slots]
            rank_pairs = rank[unresolved] * size + rank[ancestors[unresolved]]
            pair_order = np.argsort(rank_pairs)
            unresolved = unresolved[pair_order]
            is_run_start = run_start_mask(rank_pairs[pair_order])
            order[slots], is_new_rank[slots], rank[unresolved] = (
                unresolved,
                is_run_start,
                np.maximum.accumulate(slots * is_run_start),
            )
            slots = slots[~(is_run_start & np.roll(is_run_start, -1))]
            ancestors = ancestors[ancestors]
        return positions[order], is_new_rank

    def _sweep(
        self,
        seeds: Iterable[np.ndarray],
        direction: int,
        lcp_inducer: _LcpInducer | None,
    ) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Yield ``position, rank, LCP`` batches of the seeds and induced suffixes, in ascending or descending order."""
        with closing(DiskPriorityQueue(3, self.memory, self.index_type)) as queue:
            for tuples in seeds:
                bands = self.bands.take(tuples[0])
                order = np.argsort(bands, kind="stable")
                queue.push(
                    2 * direction * bands.take(order).astype(np.int32) + _SEED,
                    tuples.take(order, axis=1),
                )
            if direction > 0:
                last_suffix = np.array([[len(self.text) - 1], [0], [0]])
                queue.push(
                    2 * self.bands.take(last_suffix[0]).astype(np.int32) + _INDUCED,
                    last_suffix,
                )

            rank, previous_key, previous_position = 0, None, len(self.text)
            running_min = np.zeros(256, np.int64)
            while (priority := queue.least) is not None:
                band = direction * (priority // 2)
                is_single_symbol = self.edges[band + 1] - self.edges[band] == 1
                if is_single_symbol:
                    positions, keys, lcp = queue.pop()
                    is_new_rank = run_start_mask(keys)
                    is_new_rank[0], previous_key = (
                        priority,
                        keys[0],
                    ) != previous_key, (priority, keys[-1])
                else:
                    positions, is_new_rank = self._settle(band, queue, direction)
                    lcp = np.zeros_like(positions)
                ranks = rank + np.cumsum(is_new_rank, dtype=self.index_type)

                inducers, bands = self._inducers(positions, direction)
                order = np.argsort(bands, kind="stable")
                order = order if is_single_symbol else order[bands[order] != band]
                inducers, bands = inducers.take(order), bands.take(order)
                induced = np.zeros((3, len(inducers)), self.index_type)
                induced[0], induced[1] = positions.take(inducers) - 1, ranks.take(
                    inducers
                )
                if lcp_inducer:
                    lcp = np.append(
                        lcp_inducer.measure(
                            np.array([previous_position, positions[0]])
                        ),
                        lcp[1:],
                    )
                    induced[2] = lcp_inducer.induce(lcp, inducers, bands, running_min)
                queue.push(2 * direction * bands.astype(np.int32) + _INDUCED, induced)
                rank, previous_position = ranks[-1], positions[-1]
                yield positions, ranks, lcp

    def _induce(
        self, lms_batches: Iterable[np.ndarray], lcp_inducer: _LcpInducer | None = None
    ) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Induce all suffixes in descending order from batches of LMS tuples."""

        def iter_l_type_descending() -> Iterator[np.ndarray]:
            with DiskArrayWriter(self.index_type) as stack:
                for batch in self._sweep(lms_batches, 1, lcp_inducer):
                    if len(
                        l_type_indices := np.flatnonzero(~self.is_small.take(batch[0]))
                    ):
                        stack.append(
                            *(column.take(l_type_indices) for column in batch),
                            [len(l_type_indices)],
                        )
                batches, carry_lcp = stack.array(), 0
            while len(batches):
                size = 3 * int(batches[-1]) + 1
                batches, tuples = (
                    batches[:-size],
                    batches[-size:-1].reshape(3, -1)[:, ::-1].copy(),
                )
                # Shift the LCPs by one: in descending order, each suffix is compared with its ascending successor.
                tuples[2], carry_lcp = (
                    np.append(carry_lcp, tuples[2, :-1]),
                    tuples[2, -1],
                )
                yield tuples

        return self._sweep(iter_l_type_descending(), -1, lcp_inducer)

    def _named_samples(self, lms_positions: np.ndarray) -> Iterator[np.ndarray]:
        """Yield ``position, name`` rows in descending order. Names start at 1, and equal LMS substrings share one."""
        unsorted_batches = (
            np.pad(lms_positions[None, chunk], ((0, 2), (0, 0)))
            for chunk in self._parts(len(lms_positions))
        )
        last_name, last_rank = 0, 0
        for positions, ranks, _ in self._induce(unsorted_batches):
            if len(lms_indices := np.flatnonzero(self._is_sample(positions))):
                names = last_name + np.cumsum(
                    np.diff(ranks[lms_indices], prepend=last_rank) != 0
                )
                last_name = names[-1]
                last_rank = ranks[lms_indices[-1]]
                yield np.column_stack([positions[lms_indices], names])

    def _sorted_samples(self) -> np.ndarray:
        position_batches = (
            np.arange(chunk.start, chunk.stop) for chunk in self._parts(len(self.text))
        )
        lms_positions = disk_array(
            (batch.compress(self._is_sample(batch)) for batch in position_batches),
            self.index_type,
        )
        positions, names = (
            disk_array(self._named_samples(lms_positions), self.index_type)
            .reshape(-1, 2)
            .T
        )
        if not len(lms_positions) or names[-1] == len(lms_positions):
            return positions[::-1]

        # LMS positions are never adjacent, so position // 2 is a unique index.
        symbol_lookup = disk_zeros(len(self.text) // 2 + 1, self.index_type)
        for chunk in self._parts(len(lms_positions)):
            symbol_lookup[positions[chunk] // 2] = names[-1] - names[chunk]
        symbols = (
            symbol_lookup.take(lms_positions[chunk] // 2)
            for chunk in self._parts(len(lms_positions))
        )
        reduced_text = disk_array(symbols, self.index_type)
        split_points = names[-1] - names[:: self.memory]
        next_level = _RecursionLevel(
            reduced_text,
            distinct(np.concatenate([[0], split_points, split_points + 1])),
            self.memory,
        )
        return disk_array(
            (lms_positions.take(indices) for indices, _ in next_level.suffixes()),
            self.index_type,
        )[::-1]

    def suffixes(
        self, lcp_inducer: _LcpInducer | None = None
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        def iter_sorted_lms() -> Iterator[np.ndarray]:
            sorted_lms = self._sorted_samples()
            for chunk in self._parts(len(sorted_lms)):
                tuples = np.stack(
                    [
                        sorted_lms[chunk],
                        np.arange(chunk.start, chunk.stop),
                        np.zeros_like(sorted_lms[chunk]),
                    ]
                )
                if lcp_inducer:
                    tuples[2] = lcp_inducer.measure(
                        np.append(sorted_lms[chunk.start - 1], sorted_lms[chunk])
                    )
                yield tuples

        return (
            (positions, lcp)
            for positions, _, lcp in self._induce(iter_sorted_lms(), lcp_inducer)
        )


def iter_sorted_suffixes(
    text: np.ndarray, limit: int, memory: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield ``(positions, LCP lengths)`` batches for all suffixes of a byte string, in descending lexicographic order.

    Each LCP length is relative to the previously yielded suffix and capped at ``limit``. No queue or batch holds more
    than ``memory`` tuples.
    """
    if len(text):
        yield from _RecursionLevel(text, _BYTE_BANDS, memory).suffixes(
            _LcpInducer(text, limit)
        )
