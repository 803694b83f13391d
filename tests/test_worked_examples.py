"""Test queries against a synthetic dataset small enough to compute every expected result by hand.

The reference genome is GATTTCACACAG. Samples a and b come from one AFR patient; c is NFE. The variant store contains:

    position  change  a    b    c    catalogue  annotations
    2         A>G     0/1  0/1  0/0  0.001      missense in t1 (canonical), stop gained in t2
    5         TCA>T   0/1       1/1  absent     frameshift in t1
    9         A>C     1/1  1/1       0.3        missense in t1
    12        G>T               0/1  absent     none
"""

from concurrent.futures import ThreadPoolExecutor
from datetime import datetime

import pytest

from tests.awkward_tables import write_table
from tests.support import values
from varloom.plans.rare_variants import RareVariantTables
from varloom.queries.catalogue import QUERIES
from varloom.sources.tables import InputTables

JANUARY = datetime(2024, 1, 1)
JULY = datetime(2024, 7, 1)
SNP = (2, "A", "G")
DELETION = (5, "TCA", "T")
COMMON = (9, "A", "C")
NOVEL = (12, "G", "T")
SNP_SITE = {"chr": "chr1", "pos": 2, "ref": "A", "alt": "G"}
QC_REPORT_TEMPLATE = (
    "sample_id\tmean_coverage\tmapping_rate\ttstv_ratio\tqc_status\n{}\t90\t99\t3.1\t{}"
)
VCF = """#CHROM POS ID REF ALT QUAL FILTER INFO FORMAT a b
chr1 2 . A G 35 PASS DP=50 GT:DP 0/1:10 0/1:20
chr1 9 . ACA A,CCA 120 PASS . GT:DP 0/1:10 0/2:.
chr1 7 . ACA A . PASS . GT 0/1 0/0
chr1 3 . C T . . . GT 0/1 0/0"""
REFERENCE = [0, 60, 900]
HET = [200, 0, 180, 230, 210, 440]
HOM = [400, 50, 0, 400, 50, 400]


def rows(names, entries, **defaults):
    return [defaults | dict(zip(names.split(), entry)) for entry in entries]


def make_family_records():
    """Build gVCF records for one family.

    The son has three de novo variants (a deletion, a common SNP and a SNP with too few supporting reads) and a
    maternally inherited allele on chrX.
    """
    ref_blocks = [
        (parent, "chr1", 1, 12, "G", ["<NON_REF>"], REFERENCE)
        for parent in ("mother", "father")
    ]
    variants = [
        ("son", "chr1", 7, 9, "ACA", ["A", "<NON_REF>"], HET),
        ("son", "chr1", 3, 3, "T", ["C", "<NON_REF>"], HET),
        ("son", "chr1", 12, 12, "G", ["T", "<NON_REF>"], HET, [10, 9, 0]),
        ("son", "chrX", 1, 1, "A", ["T", "<NON_REF>"], HOM),
        ("mother", "chrX", 1, 1, "A", ["T", "<NON_REF>"], HET),
        ("father", "chrX", 1, 1, "A", ["<NON_REF>"], REFERENCE),
        ("daughter", "chrX", 1, 1, "A", ["T", "<NON_REF>"], HET),
    ]
    return rows(
        "sample_id chr pos end_pos ref alts pl ad",
        ref_blocks + variants,
        cohort="f",
        dp=30,
        ad=[10, 10, 0],
    )


TABLES = {
    "genome_tiles": rows("chr tile start_pos seq", [("chr1", 0, 1, "GATTTCACACAG")]),
    "samples": rows(
        "sample_id patient_id population assay",
        [("a", "p", "AFR", "WES"), ("b", "p", "AFR"), ("c", "q", "NFE")],
    ),
    "genotypes": rows(
        "pos ref alt sample_id gt lad import_id imported_at",
        [
            *((*SNP, sample, gt) for sample, gt in zip("abc", ["0/1", "0/1", "0/0"])),
            (*DELETION, "a", "0/1"),
            (*DELETION, "c", "1/1"),
            *((*COMMON, sample, "1/1") for sample in "ab"),
            (*NOVEL, "c", "0/1", 30, 2, JULY),
            (*NOVEL, "c", "0/0", 5),
        ],
        **{
            "chr": "chr1",
            "filter": "PASS",
            "lad": 30,
            "import_id": 1,
            "imported_at": JANUARY,
        },
    ),
    "population_freqs": rows(
        "pos ref alt af_joint af_afr",
        [(*SNP, 0.001, 0.002), (*COMMON, 0.3), (3, "T", "C", 0.01)],
        chr="chr1",
    ),
    "annotations": rows(
        "pos ref alt consequence feature",
        [
            (*SNP, "missense"),
            (*SNP, "stop_gained", "t2"),
            (*DELETION, "frameshift"),
            (*COMMON, "missense"),
        ],
        **{"chrom": "chr1", "symbol": "G", "feature": "t1"},
    ),
    "transcripts": rows(
        "transcript_id canonical exons",
        [("t1", True, [(1, 4), (7, 12)]), ("t2", False, [(1, 12)])],
        **{"symbol": "G", "chr": "chr1", "start_pos": 1, "end_pos": 12, "strand": 1},
    ),
    "known_variants": [
        *rows(
            "resource pos ref alt",
            [("hapmap", *SNP), ("dbsnp", 9, "ACA", "A")],
            chr="chr1",
        ),
        *rows("significance", [("Pathogenic",)] * 2, **SNP_SITE, resource="clinvar"),
        *rows("cadd_phred", [(20,), (25,)], **SNP_SITE, resource="cadd"),
        *rows(
            "revel",
            [(0.7,), (0.5,)],
            **SNP_SITE,
            resource="protein_scores",
            transcript_id="t1",
        ),
    ],
    "stored_files": rows(
        "path body modified_at",
        [
            *(
                (
                    f"qc/{sample}.qc_summary.tsv",
                    QC_REPORT_TEMPLATE.format(sample, "true"),
                )
                for sample in "abc"
            ),
            (
                "qc/again/b.qc_summary.tsv",
                QC_REPORT_TEMPLATE.format("b", "false"),
                JULY,
            ),
            *(
                (f"gvcfs/{name}",)
                for name in ("a.g.vcf.gz", "a.g.vcf.gz.tbi", "b.g.vcf.gz")
            ),
            ("regions/confident/a.bed", "chr1\t0\t11"),
            ("regions/repeats/a.bed", "chr1\t4\t11"),
            ("regions/lookup/a.pos", "chr1\t5"),
            ("gene_disease/a.tsv", "G\tinvented disorder\tAR"),
        ],
        **{"size_bytes": 1, "modified_at": JANUARY},
    ),
    "alignments": rows(
        "flag read_length pos cigar mapq tlen nm",
        [
            (99, 4, 1, "4M", 60, 100, 1),
            (99, 6, 3, "6M", 0, 200, 0),
            (4, 5),
            (256, 9, 1, "9M"),
        ],
        **{"sample_id": "a", "chr": "chr1", "mapq": 0, "tlen": 0},
    ),
    "gvcf_records": rows(
        "ref alts qual",
        [("A", ["G"], 35), ("TCA", ["T"], 120), ("G", ["<NON_REF>"])],
        sample_id="a",
        dp=10,
    ),
    "vcf_lines": rows(
        "line_no line",
        enumerate(VCF.replace(" ", "\t").splitlines(), start=1),
        path="joint/k/a.vcf",
    ),
    "benchmark_calls": rows(
        "caller pos ref alt gt",
        [
            *(
                ("truth", *call)
                for call in [(*SNP, "0/1"), (*DELETION, "1/1"), (*NOVEL, "0/1")]
            ),
            *(
                ("x", *call)
                for call in [
                    (*SNP, "1|0"),
                    (9, "ACA", "A", "0/1"),
                    (3, "T", "C", "0/1"),
                ]
            ),
            *(("y", *call) for call in [(*SNP, "0/1"), (7, "ACA", "A", "1/1")]),
        ],
        **{"sample_id": "s", "chr": "chr1"},
    ),
    "pedigree": rows(
        "sample_id sex",
        [("son", "male"), ("daughter", "female")],
        mother="mother",
        father="father",
    ),
    "family_gvcf_records": make_family_records(),
}

# Query name -> (columns to compare, all expected rows).
EXPECTED = {
    "alignment_stats": (
        "n_reads avg_length avg_mapq n_mapq0 error_rate avg_insert sd_insert",
        [(3, 5, 30, 1, 0.1, 150, 70.711)],
    ),
    "exon_coverage": (
        "transcript_id exon_bases covered_bases bases_30x mean_depth",
        [("t1", 10, 6, 0, 0.8)],
    ),
    "variant_distributions": (
        "bucket n",
        [("-2", 1), ("10", 2), ("120", 1), ("30", 1), ("A>G", 1)],
    ),
    "call_set_distributions": (
        "metric bucket n",
        [
            *(("depth", *count) for count in [("10", 2), ("50", 1), ("NA", 2)]),
            ("indel_length", "-2", 2),
            *(("quality", *count) for count in [("120", 2), ("30", 1), ("NA", 2)]),
            *(("substitution", change, 1) for change in ("A>C", "A>G", "C>T")),
        ],
    ),
    "exome_qc_verdict": (
        "sample_id qc_status fail_reasons",
        [("a", False, "LOW_COVERAGE(90.00x < 100x); ")],
    ),
    "manifest_file_check": (
        "sample_id status",
        [("a", "ok"), ("b", "missing_index"), ("c", "missing_gvcf")],
    ),
    "check_reference": ("pos problem genome_ref", [(3, "ref_mismatch", "T")]),
    "classify_variants": (
        "pos variant_class transitions transversions",
        [(2, "SNP", 1, 0), (3, "SNP", 1, 0), (7, "INDEL", 0, 0), (9, "MIXED", 0, 1)],
    ),
    "normalization_audit": (
        "records_before records_after n_changed n_mismatch n_snps tstv_ratio",
        [(4, 5, 3, 1, 3, 2)],
    ),
    "normalization_collisions": (
        "pos ref alt n_spellings first_old_pos last_old_pos",
        [(*DELETION, 2, 7, 9)],
    ),
    "label_training_sites": (
        "line_no known truth prior",
        [
            (2, False, True, 15),
            (3, True, False, 2),
            (4, False, False, None),
            (5, False, False, None),
        ],
    ),
    "het_hom_ratio": (
        "sample_id n_het het_hom_ratio",
        [("a", 2, 2), ("b", 1, 1), ("c", 1, 1)],
    ),
    "het_hom_by_population": (
        "population n_rated sd_ratio median_ratio",
        [("AFR", 2, 0.707, 1.5), ("NFE", 1, None, 1)],
    ),
    "allele_frequency_spectrum": (
        "variant_type af_percent n_singletons",
        [("INDEL", 75, 0), ("SNP", 33, 0), ("SNP", 50, 1), ("SNP", 100, 0)],
    ),
    "ancestry_frequency_comparison": (
        "pos population cohort_af fold",
        [
            (2, "AFR", 0.5, 250),
            (5, "AFR", 0.5, None),
            (5, "NFE", 1, None),
            (12, "NFE", 0.5, None),
        ],
    ),
    "annotate_scores": (
        "cadd_phred revel",
        [(None, None)] * 6 + [(25, None), (25, 0.7)],
    ),
    "clinical_annotation": (
        "pos clinvar_assertions gene_inheritance",
        [(2, ["Pathogenic"], ["AR"])] * 2 + [(5, [], ["AR"]), (12, [], [])],
    ),
    "clinical_lookup": (
        "variant_id gene_phenotypes",
        [("chr1-5-TCA-T", ["invented disorder"])],
    ),
    "pick_highest_impact": (
        "transcript_id n_transcripts",
        [(None, 0), ("t1", 1), ("t2", 2)],
    ),
    "pick_canonical_transcript": (
        "transcript_id consequence",
        [(None, None), ("t1", "frameshift"), ("t1", "missense")],
    ),
    "rare_sites_vcf": ("pos ref alt", [SNP, DELETION]),
    "unannotated_rare_sites": ("pos ref alt", [NOVEL]),
    "rare_variant_yield": (
        "n_variants n_rare n_novel n_high_impact rare_share",
        [(4, 3, 2, 2, 0.75)],
    ),
    "gene_rare_burden": (
        "n_variants n_high_impact n_carriers n_hom_carriers n_patients",
        [(2, 2, 3, 1, 2)],
    ),
    "recessive_candidates": (
        "sample_id model known_recessive",
        [("a", "possible_compound_het", True), ("c", "homozygous", True)],
    ),
    "genotype_concordance": (
        "first_caller second_caller n_overlap concordance",
        [("x", "y", 2, 0.5)],
    ),
    "caller_benchmark": (
        "caller variant_type precision recall f1",
        [
            ("x", "INDEL", 0, 0, None),
            ("x", "SNP", 0.5, 1, 0.667),
            ("y", "INDEL", 1, 1, 1),
            ("y", "SNP", 1, 1, 1),
        ],
    ),
    "benchmark_by_repeat_context": (
        "caller in_repeat tp fp fn",
        [
            ("x", False, 1, 1, 0),
            ("x", True, 0, 1, 1),
            ("y", False, 1, 0, 0),
            ("y", True, 1, 0, 0),
        ],
    ),
    "variant_store_upsert": ("import_id lad", [(1, 30)] * 7 + [(2, 30)]),
    "stream_variant_summary": (
        "pos total_samples allele_count",
        [(2, 3, 2), (5, 2, 3), (9, 2, 4), (12, 1, 1)],
    ),
    "stream_carrier_alerts": (
        "pos sample_id is_novel",
        [(2, "a", False), (2, "b", False), (5, "a", True), (5, "c", True)],
    ),
    "stream_qc_manifest": (
        "sample_id gvcf",
        [("a", "gvcfs/a.g.vcf.gz"), ("c", "gvcfs/c.g.vcf.gz")],
    ),
    "stream_gvcf_arrivals": (
        "sample_id index_lag_seconds stale_index",
        [("a", 0, False)],
    ),
    "mendelian_violations": (
        "sample_id chr pos child_gt min_gq",
        [("son", "chr1", pos, "0/1", 60) for pos in (3, 7, 12)],
    ),
    "mendelian_error_rates": (
        "sample_id n_sites violation_rate",
        [("daughter", 1, 0), ("son", 4, 0.75)],
    ),
    "de_novo_rare_variants": (
        "site_pos pos ref alt zygosity is_novel transcript_id",
        [(7, *DELETION, "het", True, "t1"), (7, *DELETION, "het", True, "t2")],
    ),
}


@pytest.fixture(scope="module")
def laboratory(spark, tmp_path_factory):
    data_dir = tmp_path_factory.mktemp("laboratory")
    for name, table in TABLES.items():
        write_table(data_dir, name, table)
    return str(data_dir)


@pytest.fixture(scope="module")
def results(spark, laboratory):
    """Run the queries concurrently, because a single small query leaves most cores idle."""

    def run_query(name):
        actual_rows = values(
            QUERIES[name](spark.newSession(), laboratory), *EXPECTED[name][0].split()
        )
        return [
            tuple(
                round(value, 3) if isinstance(value, float) else value for value in row
            )
            for row in actual_rows
        ]

    with ThreadPoolExecutor(4) as pool:
        yield {name: pool.submit(run_query, name) for name in EXPECTED}
        pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", EXPECTED)
def test_query_matches_hand_computed_result(results, name):
    assert results[name].result() == EXPECTED[name][1]


def test_contig_report_counts_summary_rare_and_annotated_tables(
    spark, laboratory, tmp_path
):
    tables = RareVariantTables(spark, str(tmp_path))
    tables.refresh(InputTables(spark, laboratory))
    assert values(tables.contig_report()) == [("chr1", 4, 3, 4, 10, 2)]
