"""Tests for multiallelic splitting, left-alignment and the jobs that read and write VCF files."""

import gzip
import logging
import random

import pytest

from tests.support import make_df, make_genome, values
from varloom.operators.decompose import split_alts, split_call_values
from varloom.operators.genome import Genome
from varloom.operators.left_alignment import left_align, right_align
from varloom.plans.variant_store import import_genotypes
from varloom.schemas import GVCF_RECORDS_SCHEMA, VARIANT_SCHEMA, to_ddl
from varloom.sinks.tables import Table
from varloom.sources.files import TextFiles
from varloom.sources.vcf import VcfFiles

CONTIGS = {"chr1": "GATTTCACACAG", "chr2": "AAAC", "chr10": "ACGT"}
COLUMNS = "#CHROM POS ID REF ALT QUAL FILTER INFO FORMAT"


def write_vcf(path, *lines):
    content = "".join(line.replace(" ", "\t") + "\n" for line in lines).encode()
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_bytes(gzip.compress(content) if path.suffix == ".gz" else content)


@pytest.fixture(scope="module")
def genome(spark):
    return make_genome(spark, CONTIGS, tile_size=5)


@pytest.fixture
def delivery(tmp_path):
    """Write two VCF shards for one cohort and return the root directory. One line is intentionally truncated."""
    write_vcf(
        tmp_path / "joint/c/a.vcf",
        "##fileformat=VCFv4.3",
        "##INFO=<ID=AC,Number=A>",
        f"{COLUMNS} s2 s1",
        "chr10 1 . A G 9 PASS AC=1 GT 0/1 0/0",
        "chr1 9 x ACA A,ACG 50 . AC=1,2;DB GT:AD:PL:XX 1/2:2,10,12:500,300,280,200,0,190:k 0|2:.",
        "chr1 7 . A G 9 PASS . GT 0/0 1/1",
        "chr1 8 cut",
    )
    write_vcf(
        tmp_path / "joint/c/b.vcf.gz",
        "##INFO=<ID=AC,Number=1>",
        "##contig=<ID=chr2>",
        f"{COLUMNS} s3 s2",
        "chrY 1 . A G . . . GT 0/1 0/1",
        "chr2 4 . C A . . . GT 0/1 1/1",
    )
    return str(tmp_path / "joint")


def test_left_align_normalizes_known_variants(spark, genome):
    expected = [
        ("chr1", 2, "A", "G", 2, "A", "G", "unchanged"),
        ("chr1", 3, "T", "*", 3, "T", "*", "skipped"),
        ("chr1", 4, "TT", "T", 2, "AT", "A", "changed"),
        ("chr1", 5, "T", "TT", 2, "A", "AT", "changed"),
        ("chr1", 6, "CAC", "CGC", 7, "A", "G", "changed"),
        ("chr1", 9, "ACA", "A", 5, "TCA", "T", "changed"),
        ("chr1", 12, "GG", "G", 12, "GG", "G", "mismatch"),
        ("chr2", 2, "AA", "A", 1, "AA", "A", "changed"),
    ]
    assert (
        values(
            left_align(
                spark.createDataFrame(
                    [row[:4] for row in expected], to_ddl(VARIANT_SCHEMA)
                ),
                genome,
            )
        )
        == expected
    )


def equivalent_representations(ref_seq, alt_seq):
    """Return every (REF length, position, REF, ALT) tuple that turns ``ref_seq`` into ``alt_seq``."""
    return [
        (end - start, start + 1, ref_seq[start:end], alt)
        for start in range(len(ref_seq))
        for end in range(start + 1, len(ref_seq) + 1)
        if (alt := alt_seq[start : max(len(alt_seq) - len(ref_seq) + end, 0)])
        and ref_seq[:start] + alt + ref_seq[end:] == alt_seq
    ]


def test_left_and_right_align_find_minimal_representation_at_any_distance(spark):
    rng = random.Random(3)
    ref_seq = "AAAC" + "CA" * 16 + "".join(rng.choices("AAC", k=25)) + "TTT"
    alleles = {
        (
            pos,
            ref_seq[pos - 1 :][: rng.randint(1, 5)],
            "".join(rng.choices("ACT", [4, 4, 1], k=rng.randint(1, 4))),
        )
        for pos in rng.choices(range(1, len(ref_seq) + 1), k=500)
    }
    variants = spark.createDataFrame(
        [("c", *allele) for allele in alleles if allele[1] != allele[2]],
        to_ddl(VARIANT_SCHEMA),
    )
    tiled_genome = make_genome(spark, {"c": ref_seq.lower()}, tile_size=7)
    for direction, aligned in (
        (1, left_align(variants, tiled_genome, flank=1)),
        (-1, right_align(variants, tiled_genome)),
    ):
        for row in aligned.collect():
            alt_seq = (
                ref_seq[: row.pos - 1] + row.alt + ref_seq[row.pos - 1 + len(row.ref) :]
            )
            candidates = equivalent_representations(ref_seq, alt_seq)
            _, *expected = min(
                candidates,
                key=lambda candidate: (candidate[0], direction * candidate[1]),
            )
            assert [row.norm_pos, row.norm_ref, row.norm_alt] == expected


def test_fetch_handles_intervals_within_across_and_outside_tiles(spark):
    bases = "GATTacaCAGTTC"
    intervals = [
        (contig, start, end)
        for contig in ("c", "d")
        for start in range(-5, 19)
        for end in range(start, 19)
    ]
    intervals_df = spark.createDataFrame(intervals, "chr string, low long, high long")
    base_by_pos = dict(enumerate(bases.upper(), start=1))
    assert values(
        make_genome(spark, {"c": bases}, tile_size=4).fetch(intervals_df, "low", "high")
    ) == sorted(
        (
            contig,
            start,
            end,
            "".join(
                base_by_pos.get(pos, " ") if contig == "c" else " "
                for pos in range(start, end + 1)
            ),
        )
        for contig, start, end in intervals
    )


def test_tile_size_is_inferred_from_tiles(spark, genome):
    assert Genome.from_tiles(genome.tiles).tile_size == 5
    assert (
        Genome.from_tiles(make_genome(spark, CONTIGS, tile_size=100).tiles).tile_size
        >= 12
    )


def test_split_can_recode_other_alts_as_reference(spark):
    call = make_df(spark, GVCF_RECORDS_SCHEMA, [{"alts": ["T", "C"], "gt": "1/2|."}])
    assert values(split_call_values(split_alts(call)), "alt", "gt") == [
        ("C", "./1|."),
        ("T", "1/.|."),
    ]
    assert values(split_call_values(split_alts(call), other_alt="0"), "alt", "gt") == [
        ("C", "0/1|."),
        ("T", "1/0|."),
    ]


def test_lines_are_numbered_across_splits(spark, tmp_path):
    write_vcf(tmp_path / "in put/a+é.vcf", *map(str, range(1, 400)))
    lines = TextFiles.below(spark, str(tmp_path / "in put"), [".vcf"]).numbered_lines(
        split_bytes=300
    )
    assert values(lines) == [
        ("in put/a+é.vcf", line_no, str(line_no)) for line_no in range(1, 400)
    ]


def test_import_is_idempotent(spark, genome, delivery, tmp_path):
    def import_and_count():
        return import_genotypes(
            VcfFiles.read(spark, delivery), genome, str(tmp_path / "store")
        ).count()

    assert [import_and_count(), import_and_count()] == [12, 12]
    write_vcf(
        tmp_path / "joint/d/new.vcf", f"{COLUMNS} s9", "chr1 1 . G A . . . GT 0/1"
    )
    assert import_and_count() == 13


def test_import_is_independent_of_batching_and_keeps_all_rejected_lines(
    spark, tmp_path
):
    for name in ("_a.vcf", "b.vcf"):
        write_vcf(tmp_path / "in" / name, f"{COLUMNS} s9", "chr1 1 . G A . . . GT 0/1")
    write_vcf(tmp_path / "in/.broken.vcf.gz", f"{COLUMNS} s9", "chr1 made-up cut line")

    def run_imports(store_dir, *paths):
        for path in paths:
            calls = import_genotypes(
                VcfFiles.read(spark, str(tmp_path / path)),
                None,
                str(tmp_path / store_dir),
            )
        return calls.count(), values(
            spark.read.parquet(str(tmp_path / store_dir / "rejected")),
            "line_no",
            "reason",
        )

    incremental_result = run_imports("one", "in/.broken.vcf.gz", "in/_a.vcf", "in")
    assert incremental_result == run_imports("other", "in") == (2, [(2, "field_count")])
