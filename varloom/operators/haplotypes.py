"""Haplotype-aware matching of calls that differ from the truth set by allele but yield the same two haplotypes.

Spark finds the short regions in which both a caller and the truth set have unmatched calls, and fetches their calls
and reference bases. A local search then picks the most calls on either side that give equal haplotypes
(Cleary et al. 2015).
"""

from collections.abc import Iterator
from os.path import commonprefix
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf

from varloom.frames import with_columns, aggregate_by
from varloom.functions.alleles import is_base_sequence
from varloom.operators.benchmark import with_f1
from varloom.operators.genome import Genome
from varloom.operators.intervals import merge_intervals, overlap_join
from varloom.operators.left_alignment import right_align
from varloom.schemas import VARIANT_KEY

# Padding in bases around every representation of an unmatched call. Calls whose padded spans touch form one cluster.
CLUSTER_MARGIN = 15

_QUERY, _TRUTH = 0, 1
_CALL_SET_KEY = ["caller", "sample_id", "chr"]
_CALL_KEY = ["caller", "sample_id", *VARIANT_KEY]

# One side's haplotype state: its current reference offset and the pending bases the other side has not yet matched.
_Strand = tuple[int, str]
_Haplotype = tuple[_Strand, _Strand]


class _Edit(NamedTuple):
    start: int
    end: int
    bases: str
    copies: int
    side: int
    call: int
    weight: int


def _generate_edits(calls: list[dict], origin: int, genome: str) -> Iterator[_Edit]:
    for index, call in enumerate(calls):
        offset = call["pos"] - origin
        ref = call["ref"]
        alt = call["alt"]
        copies = call["query_copies"], call["truth_copies"]
        # Weight existing matches above all other alleles combined, so they are never dropped in favor of new matches.
        weight = 2 * len(calls) if copies[_QUERY] == copies[_TRUTH] else 1
        prefix_len = len(commonprefix([ref, alt]))
        for side in (_QUERY, _TRUTH):
            if copies[side] in (1, 2) and genome.startswith(ref, offset):
                yield _Edit(
                    offset + prefix_len,
                    offset + len(ref),
                    alt[prefix_len:],
                    copies[side],
                    side,
                    index,
                    weight,
                )


def _extend_haplotype(
    haplotype: _Haplotype, side: int, offset: int, genome: str
) -> _Haplotype | None:
    """Extend one side with reference bases up to ``offset``. Return None if it then conflicts with the other side."""
    strands = list(haplotype)
    current_offset, pending = strands[side]
    strands[side] = (
        max(current_offset, offset),
        pending + genome[current_offset:offset],
    )
    (_, query), (_, truth) = strands
    overlap = min(len(query), len(truth))
    return (
        tuple((pos, bases[overlap:]) for pos, bases in strands)
        if query[:overlap] == truth[:overlap]
        else None
    )


def _apply(haplotype: _Haplotype, edit: _Edit) -> _Haplotype | None:
    current_offset, pending = haplotype[edit.side]
    if current_offset > edit.start:
        return None
    edited = (edit.end, pending + edit.bases)
    return (
        (edited, haplotype[_TRUTH])
        if edit.side == _QUERY
        else (haplotype[_QUERY], edited)
    )


def match_haplotypes(
    calls: list[dict], origin: int, genome: str
) -> list[tuple[int, int]]:
    """Return the (call index, side) pairs of the best-scoring subset of calls that gives both sides equal haplotypes.

    Each call is either skipped or applied to one or both haplotypes. The side with fewer pending bases advances next,
    so an invalid path is pruned at its first mismatch. Paths that leave the same pending bases are merged.
    """
    edits = [
        sorted(
            edit for edit in _generate_edits(calls, origin, genome) if edit.side == side
        )
        for side in (_QUERY, _TRUTH)
    ]
    # Append a sentinel so that haplotypes of different lengths mismatch.
    genome += "$"
    boundaries = [
        [*(edit.start for edit in side_edits), len(genome)] for side_edits in edits
    ]
    empty = ((0, ""), (0, ""))
    initial = _extend_haplotype(
        _extend_haplotype(empty, _QUERY, boundaries[_QUERY][0], genome),
        _TRUTH,
        boundaries[_TRUTH][0],
        genome,
    )

    states = {((0, 0), initial, initial): (0, ())}
    for _ in range(sum(map(len, edits))):
        next_states = {}
        for (cursors, hap1, hap2), skip_result in states.items():
            active_sides = (
                side for side in (_QUERY, _TRUTH) if cursors[side] < len(edits[side])
            )
            side = min(
                active_sides, key=lambda side: len(hap1[side][1]) + len(hap2[side][1])
            )
            edit = edits[side][cursors[side]]
            cursors = (
                cursors[_QUERY] + (side == _QUERY),
                cursors[_TRUTH] + (side == _TRUTH),
            )
            edited_hap1 = _apply(hap1, edit)
            edited_hap2 = _apply(hap2, edit)
            phasings = (
                [(edited_hap1, edited_hap2)]
                if edit.copies == 2
                else [(edited_hap1, hap2), (hap1, edited_hap2)]
            )
            apply_result = (
                skip_result[0] + edit.weight,
                (*skip_result[1], (edit.call, edit.side)),
            )
            for pair, result in [
                ((hap1, hap2), skip_result),
                *((pair, apply_result) for pair in phasings if all(pair)),
            ]:
                extended = [
                    _extend_haplotype(
                        haplotype, side, boundaries[side][cursors[side]], genome
                    )
                    for haplotype in pair
                ]
                if all(extended):
                    key = (cursors, *sorted(extended))
                    next_states[key] = max(result, next_states.get(key, result))
        states = next_states
    return list(max(states.values())[1])


def _match_batch(calls: pa.Array, origins: pa.Array, genomes: pa.Array) -> pa.Array:
    matches = map(
        match_haplotypes, calls.to_pylist(), origins.to_pylist(), genomes.to_pylist()
    )
    return pa.array(
        matches, pa.list_(pa.struct({"index": pa.int32(), "side": pa.int32()}))
    )


def match_equivalent_calls(
    comparison: DataFrame, genome: Genome, margin: int = CLUSTER_MARGIN
) -> DataFrame:
    """Add ``query_matched`` and ``truth_matched`` to ``compare_callsets`` rows, which should be materialized.

    An unmatched allele spans its left-aligned to its right-aligned representation, covering any repeat in full, padded
    by ``margin`` bases. Calls are clustered when those spans overlap or are adjacent.
    """
    sequence_calls = comparison.where(
        f"{is_base_sequence('ref')} AND {is_base_sequence('alt')}"
    )
    padded_spans = right_align(
        sequence_calls.where("verdict <> 'TP'"), genome
    ).selectExpr(
        *_CALL_SET_KEY,
        f"pos - {margin} AS start_pos",
        f"greatest(pos + length(ref), norm_pos + length(norm_ref)) - 1 + {margin} AS end_pos",
    )
    regions = merge_intervals(padded_spans, _CALL_SET_KEY)
    clusters = aggregate_by(
        overlap_join(
            sequence_calls,
            regions,
            _CALL_SET_KEY,
            ("pos", "pos"),
            ("start_pos", "end_pos"),
        ),
        [*_CALL_SET_KEY, "start_pos"],
        end_pos="max(greatest(end_pos, pos + length(ref)))",
        calls="sort_array(collect_list(struct(pos, ref, alt, query_copies, truth_copies)))",
        is_open="bool_or(query_copies > truth_copies) AND bool_or(query_copies < truth_copies)",
    ).where("is_open")
    match_udf = arrow_udf(_match_batch, "array<struct<index: int, side: int>>")
    search_results = genome.fetch(clusters, "start_pos", "end_pos").withColumn(
        "found", match_udf("calls", "start_pos", "bases")
    )
    matched_calls = search_results.selectExpr(
        *_CALL_SET_KEY,
        "inline(transform(found, one -> named_struct('matched', calls[one.index], 'side', one.side)))",
    )
    match_flags = aggregate_by(
        matched_calls.selectExpr(*_CALL_SET_KEY, "matched.*", "side"),
        _CALL_KEY,
        query_matched=f"bool_or(side = {_QUERY})",
        truth_matched=f"bool_or(side = {_TRUTH})",
    )
    return with_columns(
        comparison.join(match_flags, _CALL_KEY, "left"),
        query_matched="verdict = 'TP' OR query_matched IS TRUE",
        truth_matched="verdict = 'TP' OR truth_matched IS TRUE",
    )


def compute_haplotype_accuracy(flagged_calls: DataFrame) -> DataFrame:
    """Compute accuracy metrics per caller and variant type.

    One truth allele can match several calls, so true positives are counted separately for each side. The ``rescued``
    columns count the true positives found only by haplotype comparison.
    """
    counts = aggregate_by(
        flagged_calls,
        ["caller", "variant_type"],
        query_tp="count_if(query_matched)",
        truth_tp="count_if(truth_matched)",
        fp="count_if(query_copies > 0 AND NOT query_matched)",
        fn="count_if(truth_copies > 0 AND NOT truth_matched)",
        query_rescued="count_if(query_matched AND verdict <> 'TP')",
        truth_rescued="count_if(truth_matched AND verdict <> 'TP')",
    )
    return with_f1(
        with_columns(
            counts,
            precision="try_divide(query_tp, query_tp + fp)",
            recall="try_divide(truth_tp, truth_tp + fn)",
        )
    )
