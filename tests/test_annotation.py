"""Tests for consequence terms and HGVS notation on both strands, and for the annotation job outputs."""

import random
import re
from dataclasses import replace

import pytest

from tests.awkward_tables import reverse_complement
from tests.support import (
    current_version_dir,
    diff_tables,
    make_df,
    make_genome,
    read_vcf_parts,
    values,
)
from varloom.frames import with_columns, materialize
from varloom.functions.proteins import GENETIC_CODE, THREE_LETTER_NAMES
from varloom.operators import annotation
from varloom.operators.csq import split_csq
from varloom.plans.annotation import AnnotationStore, annotate_sites
from varloom.schemas import (
    ANNOTATIONS_SCHEMA,
    KNOWN_VARIANTS_SCHEMA,
    POPULATION_FREQS_SCHEMA,
    TRANSCRIPTS_SCHEMA,
    VARIANT_SCHEMA,
    to_ddl,
)
from varloom.sinks.tables import Table
from varloom.sources.tsv import read_annotation_tsv
from varloom.sources.vcf import VcfFiles

# Test gene encoding the protein MQGKKKLFWD. The transcript spans positions 5 to 75 and the intron 22 to 41.
CODING_1 = "ATGCAAGGTAA"
INTRON = "GTAAGTCCCCCATTTTTCAG"
CODING_2 = "AAAGAAACTGTTTTGGGACTAA"
LEADER, TRAILER = "GCCACC", "GCATGACCGTGT"
GENE = "TTTT" + LEADER + CODING_1 + INTRON + CODING_2 + TRAILER + "GTGCA"
EXONS, CDS = [(5, 21), (42, 75)], (11, 63)
ONE_LETTER = {name: letter for letter, name in THREE_LETTER_NAMES.items()}

EXPECTED = {
    (2, "T", "A"): ("upstream_gene_variant", None, None),
    (8, "A", "G"): ("5_prime_UTR_variant", "c.-3A>G", None),
    (12, "T", "C"): ("start_lost", "c.2T>C", "p.Met1?"),
    (14, "C", "T"): ("stop_gained", "c.4C>T", "p.Gln2Ter"),
    (14, "CA", "GG"): ("missense_variant", "c.4_5delinsGG", "p.Gln2Gly"),
    (15, "A", "G"): ("missense_variant", "c.5A>G", "p.Gln2Arg"),
    (16, "A", "G"): ("synonymous_variant", "c.6A>G", "p.Gln2="),
    (16, "A", "ACCC"): ("inframe_insertion", "c.6_7insCCC", "p.Gln2_Gly3insPro"),
    (16, "AG", "A"): ("frameshift_variant", "c.8del", "p.Gly3ValfsTer?"),
    (16, "AG", "TC"): ("missense_variant", "c.6_7delinsTC", "p.Gln2_Gly3delinsHisArg"),
    (20, "AAGT", "A"): (
        "splice_donor_variant&coding_sequence_variant&splice_region_variant",
        "c.11+1_11+3del",
        None,
    ),
    (22, "G", "A"): ("splice_donor_variant", "c.11+1G>A", None),
    (27, "T", "TC"): ("splice_region_variant&intron_variant", "c.12-10dup", None),
    (31, "C", "G"): ("intron_variant", "c.11+10C>G", None),
    (41, "G", "C"): ("splice_acceptor_variant", "c.12-1G>C", None),
    (45, "GAAA", "G"): ("inframe_deletion", "c.16_18del", "p.Lys6del"),
    (45, "G", "GAAA"): ("inframe_insertion", "c.16_18dup", "p.Lys6dup"),
    (60, "CT", "AC"): (
        "stop_lost",
        "c.30_31delinsAC",
        "p.Asp10_Ter11delinsGluGlnAlaTer",
    ),
    (61, "T", "C"): ("stop_lost", "c.31T>C", "p.Ter11GlnextTer?"),
    (61, "TA", "GG"): ("stop_lost", "c.31_32delinsGG", "p.Ter11GlyextTer2"),
    (71, "CGT", "C"): ("3_prime_UTR_variant", "c.*14_*15del", None),
    (79, "C", "T"): ("downstream_gene_variant", None, None),
}


def mirrored(position):
    return len(GENE) + 1 - position


@pytest.fixture(scope="module")
def sources(spark):
    """Annotation sources with the gene on the plus strand of one contig and the minus strand of its reverse complement."""

    def make_transcript(name, strand, map_position):
        exons = sorted(sorted(map(map_position, exon)) for exon in EXONS)
        cds_start, cds_end = sorted(map(map_position, CDS))
        span = {
            "start_pos": exons[0][0],
            "end_pos": exons[-1][1],
            "cds_start": cds_start,
            "cds_end": cds_end,
        }
        return span | {
            "transcript_id": name,
            "chr": name,
            "strand": strand,
            "exons": list(map(tuple, exons)),
        }

    transcripts = [
        make_transcript("plus", 1, int),
        make_transcript("minus", -1, mirrored),
    ]
    return annotation.AnnotationSources(
        make_df(
            spark,
            TRANSCRIPTS_SCHEMA,
            transcripts,
            cds_seq=CODING_1 + CODING_2,
            symbol="G",
        ),
        make_df(
            spark,
            POPULATION_FREQS_SCHEMA,
            [{"chr": "plus", "pos": 14, "ref": "C", "alt": "T", "af_eas": 0.25}],
        ),
        make_df(spark, KNOWN_VARIANTS_SCHEMA, []),
        make_genome(
            spark, {"plus": GENE, "minus": reverse_complement(GENE)}, tile_size=16
        ),
    )


def make_variants_on_both_strands(spark, variants):
    """Return a DataFrame of each variant and its left-anchored reverse complement, with the variant's index as ``id``."""
    rows = []
    for index, (pos, ref, alt) in enumerate(variants):
        rows.append(("plus", pos, ref, alt, str(index)))
        if ref[0] == alt[0]:
            next_base = GENE[pos + len(ref) - 1]
            pos = pos + 1
            ref = ref[1:] + next_base
            alt = alt[1:] + next_base
        minus_alleles = map(reverse_complement, (ref, alt))
        rows.append(("minus", mirrored(pos + len(ref) - 1), *minus_alleles, str(index)))
    return materialize(
        spark.createDataFrame(rows, to_ddl({**VARIANT_SCHEMA, "id": "string"}))
    )


def random_complex_variants():
    rng = random.Random(5)
    variants = set()
    for pos in rng.choices(range(6, 64), k=900):
        ref = GENE[pos - 1 :][: rng.choice([1, 2, 3, 4, 4, 7])]
        random_bases = "".join(rng.choices("AAGTC", k=rng.choice([1, 2, 3, 6])))
        variants.add(
            (
                pos,
                ref,
                rng.choice(
                    [ref[0], ref[0] + random_bases, ref + ref[1:], random_bases]
                ),
            )
        )
    return {
        (pos, ref, alt)
        for pos, ref, alt in variants
        if len(ref + alt) > 2 and ref != alt
    }


@pytest.fixture(scope="module")
def annotated(spark, sources):
    """Map each fixed and random variant to its two annotation rows, one per strand."""
    variants = sorted({*EXPECTED, *random_complex_variants()})
    rows_by_variant = {variant: [] for variant in variants}
    for row in annotation.annotate_sites(
        make_variants_on_both_strands(spark, variants), sources
    ).collect():
        rows_by_variant[variants[int(row.id)]].append(row)
    assert {len(pair) for pair in rows_by_variant.values()} == {2}
    return rows_by_variant


@pytest.mark.parametrize("variant", EXPECTED, ids=str)
def test_consequence_and_hgvs_match_on_both_strands(annotated, variant):
    for row in annotated[variant]:
        hgvsc = row.hgvsc and row.hgvsc.removeprefix(f"{row.chrom}:")
        assert (row.consequence, hgvsc, row.hgvsp) == EXPECTED[variant]


def genomic_position(hgvs_position):
    after_stop, base_position, offset = re.fullmatch(
        r"(\*?)(-?\d+)([+-]\d+)?", hgvs_position
    ).groups()
    exonic_positions = [*range(1, EXONS[0][1] + 1), *range(EXONS[1][0], len(GENE) + 2)]
    origin = (
        exonic_positions.index(CDS[1])
        if after_stop
        else exonic_positions.index(CDS[0]) - (int(base_position) > 0)
    )
    return exonic_positions[origin + int(base_position)] + int(offset or 0)


def apply_edit(seq, start, end, edit_type, inserted):
    if edit_type == "ins":
        return seq[:start] + inserted + seq[start:]
    return (
        seq[:end] + seq[start - 1 :]
        if edit_type == "dup"
        else seq[: start - 1] + inserted + seq[end:]
    )


def translate_to_protein(bases):
    residues = "".join(
        GENETIC_CODE.get(bases[i : i + 3], "X") for i in range(0, len(bases), 3)
    )
    return "".join(residues.partition("*")[:2])


def assert_protein_name_valid(hgvsp, ref_protein, alt_protein):
    if hgvsp == "p.Met1?":
        assert alt_protein[0] != "M"
        return
    residue, start, end, change = re.fullmatch(
        r"p\.([A-Z][a-z]{2})(\d+)(?:_[A-Z][a-z]{2}(\d+))?(.+)", hgvsp
    ).groups()
    start, end = int(start), int(end or start)
    assert ref_protein[start - 1] == ONE_LETTER[residue]
    if change == "=":
        assert ref_protein == alt_protein
    elif fs_or_ext := re.fullmatch(r"(...)(fs|ext)Ter(.+)", change):
        assert (
            (alt_protein + "X")[:start]
            == ref_protein[: start - 1] + ONE_LETTER[fs_or_ext[1]]
            != ref_protein[:start]
        )
        assert fs_or_ext[3] == (
            str(len(alt_protein) - start + (fs_or_ext[2] == "fs"))
            if "*" in alt_protein
            else "?"
        )
    else:
        edit_type, residue_codes = re.fullmatch(
            "(delins|del|dup|ins|)(.*)", change.removesuffix("extTer?")
        ).groups()
        inserted = "".join(
            ONE_LETTER[code] for code in re.findall("...", residue_codes)
        )
        assert (
            "".join(
                apply_edit(ref_protein, start, end, edit_type, inserted).partition("*")[
                    :2
                ]
            )
            == alt_protein
        )


def test_complex_variant_hgvs_reconstructs_mutated_gene_and_protein(annotated):
    hgvsc_by_sequence = {}
    for pos, ref, alt, row in (
        (*variant, row)
        for variant in random_complex_variants()
        for row in annotated[variant]
    ):
        mutated_gene = GENE[: pos - 1] + alt + GENE[pos - 1 + len(ref) :]
        hgvsc = row.hgvsc.split(":c.")[1]
        start, end, edit_type, inserted = re.fullmatch(
            r"([-+*\d]+)(?:_([-+*\d]+))?(delins|del|dup|ins|.>)(.*)", hgvsc
        ).groups()
        if row.codons:
            cds = CODING_1 + CODING_2 + TRAILER
            ref_codons, alt_codons = row.codons.replace("-", "").split("/")
            offset = 3 * int(row.protein_position.split("-")[0]) - 3
            assert_protein_name_valid(
                row.hgvsp,
                translate_to_protein(cds),
                translate_to_protein(
                    cds[:offset] + alt_codons + cds[offset + len(ref_codons) :]
                ),
            )
        if not (
            row.codons and (row.ref.startswith(row.alt) or row.alt.startswith(row.ref))
        ):
            assert (
                apply_edit(
                    GENE,
                    genomic_position(start),
                    genomic_position(end or start),
                    edit_type,
                    inserted,
                )
                == mutated_gene
            ), row
            assert hgvsc_by_sequence.setdefault(mutated_gene, hgvsc) == hgvsc


def test_coding_indels_get_hgvsp_without_reference_genome(spark, sources):
    expected = {
        (11, "ATG", "A"): "p.Met1?",
        (14, "CA", "GG"): "p.Gln2Gly",
        (14, "CA", "TG"): "p.Gln2Ter",
        (15, "AA", "AG"): "p.=",
        (16, "A", "ACCC"): "p.Gln2_Gly3insPro",
        (16, "A", "ACCCTAAC"): "p.Gly3ProfsTer2",
        (16, "A", "ACCCTAACCC"): "p.Gln2_Gly3insProTer",
        (16, "AG", "A"): "p.Gly3ValfsTer?",
        (16, "AG", "TC"): "p.Gln2_Gly3delinsHisArg",
        (42, "AAAGAAA", "A"): "p.Lys5_Lys6del",
        (45, "G", "GAAA"): "p.Lys6dup",
        (61, "TA", "GG"): "p.Ter11GlyextTer?",
        (61, "TA", "T"): "p.?",
    }
    sites_df = with_columns(
        spark.createDataFrame(
            [("plus", *variant) for variant in expected], to_ddl(VARIANT_SCHEMA)
        ),
        id="'x'",
    )
    annotated_rows = annotation.annotate_sites(
        sites_df, replace(sources, genome=None)
    ).collect()
    assert {
        (row.pos, row.ref, row.alt): row.hgvsp for row in annotated_rows
    } == expected


def test_published_vcf_tsv_and_table_have_same_annotations(spark, sources, tmp_path):
    sites_df = spark.createDataFrame(
        [("plus", 14, "C", "T"), ("plus", 8, "A", "G"), ("chr1", 5, "A", "C")],
        to_ddl(VARIANT_SCHEMA),
    )
    sources_without_genome = replace(sources, genome=None)
    annotate_sites(
        with_columns(sites_df, id="'replaced'"), sources_without_genome, str(tmp_path)
    )
    table = annotate_sites(
        with_columns(sites_df, id="'x'"), sources_without_genome, str(tmp_path)
    ).toArrow()

    vcf_dir = current_version_dir(spark, tmp_path / "vcf") / "annotated"
    header, records = read_vcf_parts(vcf_dir)
    assert "##reference=GRCh38" in header
    assert [(*record[:2], len(record)) for record in records] == [
        ("chr1", "5", 8),
        ("plus", "8", 8),
        ("plus", "14", 8),
    ]
    assert (
        diff_tables(
            split_csq(VcfFiles.read(spark, str(tmp_path / "vcf"))).toArrow(), table
        )
        == ""
    )
    assert (
        diff_tables(read_annotation_tsv(spark, str(tmp_path / "tsv")).toArrow(), table)
        == ""
    )
    summary_df = Table.open(spark, str(tmp_path / "summary")).read()
    assert values(summary_df.where("dimension = 'total'"), "n_rows", "n_variants") == [
        (3, 3)
    ]


def test_failed_merge_preserves_data_and_can_be_retried(spark, tmp_path):
    def make_annotations_df(*entries):
        records = [dict(zip(["chrom", "pos", "feature"], entry)) for entry in entries]
        return make_df(spark, ANNOTATIONS_SCHEMA, records, ref="A", alt="T")

    store = AnnotationStore(spark, str(tmp_path))
    store.load(
        make_annotations_df(
            ("chr1", 1, "a"), ("chr1", 1, "b"), ("chr1", 2, "a"), ("chr2", 1, "a")
        )
    )
    updates_df = make_annotations_df(("chr1", 1, "c"))
    with pytest.raises(Exception, match="lost"):
        store.merge(with_columns(updates_df, sift="STRING(raise_error('lost'))"))
    assert values(store.at("chr1", 1), "feature") == ["a", "b"]

    store.merge(updates_df)
    assert values(store.read(), "chrom", "pos", "feature", "origin") == [
        ("chr1", 1, "c", "new"),
        ("chr1", 2, "a", "kept"),
        ("chr2", 1, "a", "kept"),
    ]
    assert len(list(tmp_path.glob("*/chrom=chr2"))) == 1
    store.merge(updates_df)
    active_partitions = [
        str(path.parent.relative_to(tmp_path))
        for path in sorted(tmp_path.rglob("region=*"))
    ]
    assert active_partitions == [
        "version=000001/chrom=chr2",
        "version=000003/chrom=chr1",
    ]
    assert values(spark.read.parquet(str(tmp_path)), "feature") == ["a", "a", "c"]
