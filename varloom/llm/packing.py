"""Pack document pieces into training sequences with the minimum bin slack heuristic (Gupta and Ho 1999).

For each sequence, subset-sum dynamic programming on a bitset selects the fullest combination of the remaining lengths.
Planning needs only a histogram of piece lengths, which has at most ``capacity`` entries regardless of corpus size, so
all pieces are packed globally. Spark computes the histogram, numbers the pieces and assigns them to the planned slots.
"""

import heapq
from collections import Counter
from collections.abc import Iterator, Mapping

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, col, expr

from varloom.errors import InvalidInputError
from varloom.frames import with_columns, aggregate_by
from varloom.llm.scratch import checkpoint_table
from varloom.operators.ranking import with_row_number

_SLOT_COLUMNS = (
    "length",
    "first",
    "last",
    "first_sequence",
    "per_sequence",
    "first_offset",
)


def _find_fullest_combination(
    max_length: int, remaining_counts: list[int], capacity: int
) -> Counter[int]:
    """Find the fullest available combination whose longest piece is ``max_length``, preferring longer pieces."""
    free_space = capacity - max_length
    capacity_mask = (2 << free_space) - 1
    reachable_sums = 1
    history = []
    for length in filter(
        remaining_counts.__getitem__, range(min(max_length, free_space), 0, -1)
    ):
        for _ in range(
            min(remaining_counts[length] - (length == max_length), free_space // length)
        ):
            history.append((length, reachable_sums))
            reachable_sums = (reachable_sums | reachable_sums << length) & capacity_mask
        if reachable_sums >> free_space:
            break
    combination = Counter([max_length])
    target_sum = reachable_sums.bit_length() - 1
    for length, previous_sums in reversed(history):
        if not previous_sums >> target_sum & 1:
            combination[length] += 1
            target_sum -= length
    return combination


def minimum_slack_plan(
    counts: Mapping[int, int], capacity: int
) -> Iterator[tuple[Counter[int], int]]:
    """Yield ``(combination of lengths, number of sequences)`` pairs in order of increasing slack.

    Ties go to the combination with the longest piece. Each combination is reused until too few pieces of one of its
    lengths remain, so the number of combinations is bounded by the capacity rather than the corpus size.
    """
    remaining_counts = [counts.get(length, 0) for length in range(capacity + 1)]
    # The slack for a given longest piece can only grow as pieces are used, so the cached value is a lower bound.
    heap = sorted((0, -length) for length in counts)
    while heap:
        cached_slack, max_length = heap[0][0], -heap[0][1]
        if not remaining_counts[max_length]:
            heapq.heappop(heap)
            continue
        combination = _find_fullest_combination(max_length, remaining_counts, capacity)
        slack = capacity - sum(length * n for length, n in combination.items())
        if slack > cached_slack:
            heapq.heapreplace(heap, (slack, -max_length))
            continue
        n_sequences = min(
            remaining_counts[length] // n for length, n in combination.items()
        )
        for length, n in combination.items():
            remaining_counts[length] -= n * n_sequences
        yield combination, n_sequences


def _build_slot_table(counts: Mapping[int, int], capacity: int) -> pa.Table:
    """Build a lookup table that maps each length's row number ranges, ``first`` to ``last``, to their sequences."""
    slots = []
    assigned_counts = Counter()
    sequence_id = 0
    for combination, n_sequences in minimum_slack_plan(counts, capacity):
        offset = 0
        for length, n in combination.items():
            slots.append(
                (
                    length,
                    assigned_counts[length] + 1,
                    assigned_counts[length] + n * n_sequences,
                    sequence_id,
                    n,
                    offset,
                )
            )
            assigned_counts[length] += n * n_sequences
            offset += n * length
        sequence_id += n_sequences
    return pa.table(
        {
            name: pa.array([slot[i] for slot in slots], pa.int64())
            for i, name in enumerate(_SLOT_COLUMNS)
        }
    )


def pack_pieces(pieces: DataFrame, capacity: int = 2048) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to rows that have ``doc_id``, ``piece`` and a ``length`` up to ``capacity``.

    Sequences are numbered from 0, fullest first, and their pieces are contiguous. Pieces of equal length are assigned
    in id order, nulls first; duplicate rows each get their own slot. Other columns are passed through, and empty input
    gives empty output.
    """
    nested_df = pieces.selectExpr("length", "doc_id", "piece", "struct(*) AS carried")
    checkpointed_df = checkpoint_table(
        with_columns(nested_df, row_id="monotonically_increasing_id()")
    )
    counts = dict(
        checkpointed_df.groupBy(
            expr(f"IF(length BETWEEN 1 AND {capacity}, length, NULL)")
        )
        .count()
        .collect()
    )
    if None in counts:
        raise InvalidInputError(
            f"{counts[None]} pieces have no length between 1 and {capacity}"
        )
    slots_df = broadcast(
        pieces.sparkSession.createDataFrame(_build_slot_table(counts, capacity))
    )
    numbered_df = with_row_number(
        checkpointed_df.drop("carried"),
        ["length"],
        ["doc_id", "piece", "row_id"],
        "number",
    )
    assigned_df = numbered_df.join(slots_df, "length").where(
        "number BETWEEN first AND last"
    )
    output_struct = (
        col("carried")
        .withField(
            "sequence_id", expr("first_sequence + (number - first) DIV per_sequence")
        )
        .withField(
            "offset", expr("first_offset + (number - first) % per_sequence * length")
        )
    )
    return (
        assigned_df.join(checkpointed_df.select("row_id", "carried"), "row_id")
        .select(output_struct.alias("placed"))
        .select("placed.*")
    )


def build_sequences(packed_df: DataFrame) -> DataFrame:
    """Concatenate packed pieces into training rows of ``sequence_id``, ``ids``, ``doc_ids`` and ``offsets``."""
    grouped_df = aggregate_by(
        packed_df,
        ["sequence_id"],
        pieces="sort_array(collect_list(struct(offset, doc_id, ids)))",
    )
    ids_sql = "aggregate(pieces, X'', (ids, piece) -> concat(ids, piece.ids)) AS ids"
    return grouped_df.selectExpr(
        "sequence_id", ids_sql, "pieces.doc_id AS doc_ids", "pieces.offset AS offsets"
    )
