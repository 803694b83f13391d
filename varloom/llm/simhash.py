"""Near-duplicate detection with SimHash fingerprints (Charikar 2002), using covering-code anchors as join keys.

Fingerprints are deduplicated first, so any number of exact copies costs a single row. Distinct fingerprints are
compared per anchor in tiles of bounded size, and each task emits only a spanning forest of the edges it finds.
"""

from collections.abc import Iterator
from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col
from xxhash import xxh64_intdigest

from varloom.frames import with_columns, aggregate_by
from varloom.llm.arrays import (
    from_lists,
    lengths_to_offsets,
    offsets_to_segment_ids,
    portions,
    concat_ranges,
    run_offsets,
    to_lists,
)
from varloom.llm.blocks import partition_count_for_size
from varloom.llm.components import connected_components, contract_to_stars
from varloom.llm.covering_codes import Anchors
from varloom.llm.scratch import (
    repartition_for_write,
    checkpoint_table,
    checkpoint_with_metrics,
)
from varloom.llm.texts import Texts, make_text_udf
from varloom.operators.joins import skew_join
from varloom.storage import temporary_folder

_SEED = 42
_PORTION_BYTES = 1 << 20
_TILE_SIDE = 1024
_REPLICATION_BATCH_SIZE = 15_000
_PAIRS_PER_BATCH = 1 << 17


def _compute_fingerprint(text: bytes, shingle_words: int) -> bytes:
    words = text.lower().split()
    shingles = map(
        b" ".join,
        zip(*(words[offset:] for offset in range(min(shingle_words, len(words))))),
    )
    hashes = np.fromiter(map(xxh64_intdigest, shingles, repeat(_SEED)), np.uint64)
    bit_counts = (
        np.unpackbits(hashes.view(np.uint8))
        .reshape(-1, 64)
        .sum(axis=0, dtype=np.uint32)
    )
    return np.packbits(bit_counts > len(hashes) // 2).tobytes()


def simhash(text: Column, shingle_words: int = 3) -> Column:
    """Compute the 64-bit SimHash of a text: a bit is set if it is set in more than half of the shingles' XXH64 hashes.

    A-Z are lowercased, and words are split on ASCII whitespace. Every occurrence of a shingle counts, and a text with
    fewer than ``shingle_words`` words is a single shingle. A null text or one with no words has fingerprint 0.
    """

    def compute_fingerprints(texts: Texts) -> pa.Array:
        return pa.array(
            np.frombuffer(
                b"".join(_compute_fingerprint(text, shingle_words) for text in texts),
                np.int64,
            )
        )

    return make_text_udf(compute_fingerprints, "long", _PORTION_BYTES)(text)


def _build_comparison_tiles(
    fingerprints: DataFrame, anchors: Anchors, max_distance: int, n_portions: int
) -> DataFrame:
    """Pair chunks of the fingerprints assigned to an anchor (``residents``) and replicated to it (``visitors``)."""

    def assign_anchors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.record_batch(
                list(anchors.near(batch["fingerprint"].to_numpy(), 0)),
                ["anchor", "fingerprint"],
            )

    def replicate(batch: pa.Table) -> pa.Table:
        anchor_ids, replicas = anchors.near(
            batch["fingerprint"].to_numpy(), max_distance
        )
        order = np.argsort(anchor_ids)
        offsets = run_offsets(anchor_ids[order], np.arange(len(order)) // _TILE_SIDE)
        return pa.table(
            {
                "anchor": anchor_ids[order[offsets[:-1]]],
                "visitors": to_lists(replicas[order], offsets),
            }
        )

    assignments = fingerprints.mapInArrow(
        assign_anchors, "anchor long, fingerprint long"
    )
    tile_counts = aggregate_by(
        assignments, ["anchor"], n_tiles=f"ceil(count(*) / {_TILE_SIDE})"
    )
    salted = with_columns(
        skew_join(assignments, tile_counts, ["anchor"]),
        tile="pmod(xxhash64(fingerprint), n_tiles)",
    )
    build_side = aggregate_by(
        salted, ["anchor", "tile"], residents="collect_list(fingerprint)"
    )
    batched = with_columns(
        fingerprints, portion=f"pmod(xxhash64(fingerprint), {n_portions})"
    )
    probe_side = batched.groupBy("portion").applyInArrow(
        replicate, "anchor long, visitors array<long>"
    )
    # Hint a sort-merge join: Spark's size estimate ignores the replication, so it could wrongly choose a broadcast.
    return skew_join(probe_side.hint("merge"), build_side, ["anchor"]).select(
        "residents", "visitors"
    )


def find_near_duplicate_edges(
    fingerprints: DataFrame, anchors: Anchors, max_distance: int, n_portions: int = 1
) -> DataFrame:
    """Return ``high, low`` edges with the same connected components as all pairs within ``max_distance`` bits.

    The distinct fingerprints are replicated in ``n_portions`` batches, each of which packs its replicas for an anchor
    into array rows. A task links each fingerprint to the minimum of its local component, regardless of row order and
    batching. This must be deterministic: a later shuffle may mix the edges of a failed attempt with those of its retry,
    and parts of two different forests may not preserve connectivity.
    """

    def compare_tiles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        forest = np.zeros((2, 0), np.int64)
        for batch in batches:
            (build_values, build_offsets), (probe_values, probe_offsets) = from_lists(
                batch["residents"]
            ), from_lists(batch["visitors"])
            tile_ids = offsets_to_segment_ids(probe_offsets)
            starts = build_offsets[tile_ids]
            counts = np.diff(build_offsets)[tile_ids]
            forests = [forest]
            for chunk in portions(lengths_to_offsets(counts), _PAIRS_PER_BATCH):
                left = np.repeat(probe_values[chunk], counts[chunk])
                right = build_values[concat_ranges(starts[chunk], counts[chunk])]
                hamming_distances = np.bitwise_count((left ^ right).view(np.uint64))
                matches = np.flatnonzero(
                    (hamming_distances <= max_distance) & (left > right)
                )
                forests.append(
                    contract_to_stars(np.stack([left[matches], right[matches]]))
                )
            forest = contract_to_stars(np.hstack(forests))
        yield pa.record_batch(list(forest), names=["high", "low"])

    return _build_comparison_tiles(
        fingerprints, anchors, max_distance, n_portions
    ).mapInArrow(compare_tiles, "high long, low long")


def assign_component_ids(
    fingerprinted: DataFrame, max_distance: int = 3, per_anchor: int = 512
) -> DataFrame:
    """Add ``component_id`` to ``doc_id, fingerprint`` rows: the minimum id in each near-duplicate connected component.

    ``per_anchor`` trades replication against comparisons, and never changes the result.
    """
    spark = fingerprinted.sparkSession
    with temporary_folder(spark, "simhash") as folder:
        deduplicated = aggregate_by(
            fingerprinted, ["fingerprint"], first_id="min(doc_id)"
        )
        nodes, metrics = checkpoint_with_metrics(
            repartition_for_write(deduplicated, fingerprinted.count()),
            folder,
            n="count(*)",
        )
        anchors = Anchors.sized_for(metrics["n"], per_anchor, max_distance)
        n_portions = partition_count_for_size(
            spark, metrics["n"], _REPLICATION_BATCH_SIZE
        )
        edges = find_near_duplicate_edges(
            nodes.select("fingerprint"), anchors, max_distance, n_portions
        )
        roots = connected_components(repartition_for_write(edges, metrics["n"]), folder)
        with_roots = skew_join(
            nodes,
            roots.withColumnRenamed("node", "fingerprint"),
            ["fingerprint"],
            "left",
        )
        with_roots = with_columns(with_roots, root="coalesce(root, fingerprint)")
        with_component_ids = skew_join(
            with_roots,
            aggregate_by(with_roots, ["root"], component_id="min(first_id)"),
            ["root"],
        )
        components = checkpoint_table(
            repartition_for_write(
                with_component_ids.select("fingerprint", "component_id"), metrics["n"]
            )
        )
    return skew_join(fingerprinted, components, ["fingerprint"])


def find_near_duplicates(
    docs: DataFrame, shingle_words: int = 3, max_distance: int = 3
) -> DataFrame:
    """Return ``doc_id, fingerprint, component_id`` for each input row.

    Null texts and texts with no words share fingerprint 0 and are matched like any others. Duplicate rows are
    preserved. A row with a null id can connect other rows but never supplies the component id, so a component with
    only such rows has a null ``component_id``. Empty input gives empty output.
    """
    fingerprinted = checkpoint_table(
        docs.select("doc_id", simhash(col("text"), shingle_words).alias("fingerprint"))
    )
    return assign_component_ids(fingerprinted, max_distance)


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 3, max_distance: int = 3
) -> DataFrame:
    """Deduplicate ``docs``, keeping the row whose id is the ``component_id`` from ``find_near_duplicates``.

    All columns are preserved. If several rows share that id, the one whose text sorts first is kept. Rows with a null
    id are dropped.
    """
    canonical_ids = (
        find_near_duplicates(docs, shingle_words, max_distance)
        .where("doc_id = component_id")
        .select("doc_id")
    )
    canonical_docs = docs.selectExpr("doc_id", "struct(*) AS document").join(
        canonical_ids, "doc_id", "left_semi"
    )
    ranked = with_columns(
        canonical_docs,
        place="row_number() OVER (PARTITION BY doc_id ORDER BY document.text)",
    )
    return ranked.where("place = 1").select("document.*")
