import random

import numpy as np
import pytest
import xxhash

from tests.llm.support import (
    EDGE_CASE_ROWS,
    make_documents_df,
    read_input_rows,
    sort_rows,
    generate_text,
)
from tests.support import data_dir, values
from varloom.llm import queries, simhash
from varloom.llm.components import connected_components
from varloom.llm.covering_codes import GOLAY, HAMMING, Anchors
from varloom.llm.simhash import (
    find_near_duplicate_edges,
    drop_near_duplicates,
    assign_component_ids,
    find_near_duplicates,
)
from varloom.session import apply_defaults
from varloom.storage import temporary_folder


def plain_fingerprint(text):
    words = (text or "").encode().lower().split()
    shingles = (
        [words[i : i + 3] for i in range(max(len(words) - 2, 1))] if words else []
    )
    hashes = [
        xxhash.xxh64_intdigest(b" ".join(shingle), seed=42) for shingle in shingles
    ]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(value >> bit & 1 for value in hashes) > len(hashes)
    )


def reference_components(ids, fingerprints):
    """Return the minimum ID in each fingerprint's connected component, using all pairwise Hamming distances."""
    bits = np.array(fingerprints, np.uint64)
    is_close = np.bitwise_count(bits[:, None] ^ bits) <= 3
    labels, null_sentinel = None, np.iinfo(np.int64).max
    next_labels = np.array(
        [null_sentinel if doc_id is None else doc_id for doc_id in ids]
    )
    while not np.array_equal(labels, next_labels):
        labels, next_labels = next_labels, np.where(
            is_close, next_labels, null_sentinel
        ).min(axis=1)
    return [None if doc_id == null_sentinel else doc_id for doc_id in labels.tolist()]


def flip_random_bits(fingerprint, n_bits, rng):
    return fingerprint ^ sum(1 << bit for bit in rng.sample(range(64), n_bits))


def to_signed_int64(fingerprints):
    return np.array(fingerprints, np.uint64).view(np.int64)


@pytest.mark.parametrize("codes", [[HAMMING], [GOLAY], [GOLAY, GOLAY, HAMMING]])
def test_fingerprint_probes_primary_anchor_of_each_neighbor(codes):
    rng, anchors = random.Random(0), Anchors(codes, 3)
    fingerprints = [rng.getrandbits(64) for _ in range(300)]
    neighbors = to_signed_int64(
        [flip_random_bits(fingerprint, 3, rng) for fingerprint in fingerprints]
    )
    primary_anchors, indexed_fingerprints = anchors.near(
        to_signed_int64(fingerprints), 0
    )
    assert indexed_fingerprints.tolist() == to_signed_int64(fingerprints).tolist()
    assert not codes[0].syndromes(primary_anchors % (1 << codes[0].length)).any()
    probe_anchors, probe_fingerprints = anchors.near(neighbors, 3)
    assert set(zip(primary_anchors.tolist(), neighbors.tolist())) <= set(
        zip(probe_anchors.tolist(), probe_fingerprints.tolist())
    )
    code_mask = (1 << sum(code.length for code in codes)) - 1
    assert (
        np.bitwise_count((probe_anchors ^ probe_fingerprints) & code_mask).max()
        == sum(code.radius for code in codes) + 3
    )


@pytest.mark.parametrize("per_anchor", [512, 0.01])
def test_chains_and_dense_clusters_match_brute_force(spark, monkeypatch, per_anchor):
    monkeypatch.setattr(simhash, "_TILE_SIDE", 16)
    rng = random.Random(1)
    fingerprints = [flip_random_bits(0, rng.randint(0, 5), rng) for _ in range(500)] + [
        2**64 - 1
    ]
    for _ in range(300):
        fingerprints.append(
            flip_random_bits(fingerprints[-1], 4 if rng.random() < 0.1 else 3, rng)
        )
    ids = rng.sample(range(-1000, 1000), len(fingerprints))
    fingerprints_df = spark.createDataFrame(
        zip(ids, to_signed_int64(fingerprints).tolist()),
        "doc_id long, fingerprint long",
    )
    actual = values(
        assign_component_ids(fingerprints_df, per_anchor=per_anchor),
        "doc_id",
        "component_id",
    )
    assert actual == sorted(zip(ids, reference_components(ids, fingerprints)))


def test_dense_cluster_yields_spanning_forest_instead_of_all_pairs(spark):
    cluster_df = spark.range(4096, numPartitions=1).selectExpr(
        "shiftleft(id, 40) AS fingerprint"
    )
    assert (
        4095
        <= find_near_duplicate_edges(cluster_df, Anchors([GOLAY], 3), 3).count()
        < 2 * 4096
    )


def test_edges_are_independent_of_arrow_batch_size(spark):
    rng = random.Random(3)
    fingerprints = to_signed_int64(
        list({flip_random_bits(0, rng.randint(1, 3), rng) for _ in range(400)})
    ).tolist()

    def collect_edges(rows_per_batch):
        session = apply_defaults(spark.newSession())
        session.conf.set("spark.sql.shuffle.partitions", "1")
        session.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", rows_per_batch)
        session.conf.set(
            "spark.sql.execution.arrow.maxBytesPerBatch", 100 * rows_per_batch
        )
        fingerprints_df = session.createDataFrame(zip(fingerprints), "fingerprint long")
        return values(
            find_near_duplicate_edges(
                fingerprints_df, Anchors([GOLAY], 3), 3, n_portions=4
            )
        )

    assert collect_edges(50) == collect_edges(1_000_000) != []


def test_path_and_star_graphs_resolve_to_minimum_node_id(spark):
    path = random.Random(2).sample(range(100), 100)
    edges = [(max(pair), min(pair)) for pair in zip(path, path[1:])] + [
        (9999, leaf) for leaf in range(1000, 4000)
    ]
    with temporary_folder(spark, "links") as temp_dir:
        roots = values(
            connected_components(
                spark.createDataFrame(edges * 2, "high long, low long"), temp_dir
            )
        )
    assert roots == [(node, 0) for node in range(1, 100)] + [
        (node, 1000) for node in [*range(1001, 4000), 9999]
    ]


def test_sample_corpus_matches_brute_force(spark):
    ids, texts = zip(*read_input_rows("sf0.001", "documents", "doc_id", "text"))
    fingerprints = list(map(plain_fingerprint, texts))
    expected = sorted(
        zip(
            ids,
            (f"{bits:016x}" for bits in fingerprints),
            reference_components(ids, fingerprints),
        )
    )
    assert values(queries.simhash_components(spark, data_dir("sf0.001"))) == expected


def test_clusters_and_deduplicates_edge_case_rows(spark):
    long_text = generate_text(1, 3000)
    rows = [
        (7, long_text),
        (3, long_text.replace("a", "A") + " more"),
        (5, "a b"),
        (4, "A\n\nb"),
        (6, "a b c d"),
        *EDGE_CASE_ROWS,
    ]
    docs_df = make_documents_df(spark, rows, "fingerprint", "component_id", "place")
    ids = [row[0] for row in rows]
    fingerprints = [plain_fingerprint(row[1]) for row in rows]
    expected = zip(
        ids,
        to_signed_int64(fingerprints).tolist(),
        reference_components(ids, fingerprints),
    )
    assert values(find_near_duplicates(docs_df)) == sort_rows(list(expected))
    deduped_df = drop_near_duplicates(docs_df)
    assert deduped_df.columns == docs_df.columns and values(deduped_df, "doc_id") == [
        -(2**62),
        3,
        4,
        6,
        901,
        904,
        905,
        906,
    ]


def test_empty_input(spark):
    assert find_near_duplicates(make_documents_df(spark, [])).count() == 0
