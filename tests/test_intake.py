"""Tests for sample QC, cohort manifests and their input file readers."""

import gzip

import numpy as np
import pytest
from pyspark.errors import PySparkException

from tests.support import data_dir, make_df, run_sql, read_text_lines, values
from varloom.errors import InvalidInputError, MissingInputError
from varloom.operators import depth, qc
from varloom.operators.variants import with_tstv_ratio
from varloom.plans import intake
from varloom.queries.intake import approx_insert_size_quantiles
from varloom.schemas import ALIGNMENTS_SCHEMA, GVCF_RECORDS_SCHEMA, SAMPLE_QC_SCHEMA
from varloom.sinks.tables import Table
from varloom.sources.fasta import read_fasta
from varloom.sources.files import list_files
from varloom.sources.gvcf import read_gvcfs
from varloom.sources.qc_reports import read_qc_reports
from varloom.sources.sam import read_sam


def write_file_tree(root, files):
    for name, content in files.items():
        (root / name).parent.mkdir(parents=True, exist_ok=True)
        (root / name).write_bytes(
            gzip.compress(content.encode())
            if name.endswith(".gz")
            else content.encode()
        )
    return str(root)


@pytest.fixture
def few_reads(spark):
    rows = [
        {"flag": 0, "pos": 1, "cigar": "4M"},
        {"flag": 16, "pos": 3, "cigar": "2M1D2M"},
        {"flag": 1024, "pos": 1, "cigar": "4M"},
        {"flag": 4},
    ]
    return make_df(spark, ALIGNMENTS_SCHEMA, rows, sample_id="a", chr="chr1")


@pytest.mark.parametrize("width", [1, 3, 65_536])
def test_depth_skips_deletions_and_duplicates_at_any_bin_width(few_reads, width):
    runs = depth.depth_runs(few_reads, width)
    assert values(runs, "start_pos", "end_pos", "depth") == [
        (1, 2, 1),
        (3, 4, 2),
        (6, 7, 1),
    ]


def test_sample_qc_writes_per_sample_reports_readable_by_cohort_qc(
    spark, few_reads, tmp_path
):
    snps = [
        {"pos": 1, "alts": ["G"]},
        {"pos": 2, "alts": ["G"]},
        {"pos": 3, "alts": ["C"]},
    ]
    ref_blocks = [
        {"pos": 9, "alts": ["<NON_REF>"]},
        {"pos": 9, "alts": ["<NON_REF>"], "sample_id": "../b"},
    ]
    records = make_df(
        spark, GVCF_RECORDS_SCHEMA, snps + ref_blocks, sample_id="a", ref="A"
    )
    lenient_thresholds = qc.QcThresholds(min_coverage=1.25, min_mapping_rate=75)
    intake.sample_qc(few_reads, records, str(tmp_path / "qc"), lenient_thresholds)

    assert read_text_lines(tmp_path / "qc/a.qc_summary.tsv") == [
        "\t".join(SAMPLE_QC_SCHEMA),
        f"a\t{8 / 6}\t75.0\t2.0\t4\ttrue\t",
    ]
    assert read_text_lines(tmp_path / "qc/%2E.%2Fb.qc_summary.tsv")[1] == (
        "../b\t\t\t\t1\tfalse\t"
        "LOW_COVERAGE(NAx < 1.25x); LOW_MAPPING_RATE(NA% < 75.0%); ABNORMAL_TSTV(NA, expected 1.8-2.5); "
    )
    assert values(
        Table.open(spark, str(tmp_path / "qc/flag_stats")).read(), "total", "duplicates"
    ) == [(4, 1)]

    reports = read_qc_reports(spark, str(tmp_path / "qc"))
    result = intake.cohort_qc(
        reports, "store/", str(tmp_path / "manifest.tsv"), str(tmp_path / "report.tsv")
    )
    assert values(result.manifest) == [
        ("a", "store/a.g.vcf.gz", "store/a.g.vcf.gz.tbi")
    ]
    assert values(result.summary, "total", "passed_pct") == [(2, 50.0)]
    assert values(result.failures) == sorted(
        (reason, 1) for reason in qc.FAILURE_REASONS
    )
    assert len(read_text_lines(tmp_path / "report.tsv")) == 3


def test_qc_thresholds_are_inclusive_and_failure_reasons_accumulate(spark):
    metrics = spark.createDataFrame(
        [("a", 30.0, 95.0, 1.8), ("b", 29.999, 99.0, 2.5), ("c", 20.125, 90.0, 2.6)],
        "sample_id string, mean_coverage double, mapping_rate double, tstv_ratio double",
    )
    assert values(
        qc.apply_qc_thresholds(metrics), "sample_id", "qc_status", "fail_reasons"
    ) == [
        ("a", True, ""),
        ("b", False, "LOW_COVERAGE(30.00x < 30x); "),
        (
            "c",
            False,
            "LOW_COVERAGE(20.13x < 30x); LOW_MAPPING_RATE(90.00% < 95.0%); ABNORMAL_TSTV(2.60, expected 1.8-2.5); ",
        ),
    ]


def test_unusual_tstv_bounds(spark):
    pairs = [(1, 0), (99, 100), (100, 100), (590, 100), (600, 100)]
    counts = spark.createDataFrame(pairs, ["transitions", "transversions"])
    assert values(with_tstv_ratio(counts).where("unusual_tstv"), "transitions") == [
        99,
        600,
    ]


def test_cohort_qc_without_reports_yields_header_only_manifest_and_zero_counts(
    spark, tmp_path
):
    (tmp_path / "qc").mkdir()
    reports = read_qc_reports(spark, str(tmp_path / "qc"))
    result = intake.cohort_qc(
        reports, "gvcfs", str(tmp_path / "manifest.tsv"), str(tmp_path / "report.tsv")
    )
    assert read_text_lines(tmp_path / "manifest.tsv") == ["sample_id\tgvcf\tgvcf_index"]
    assert values(result.summary, "total", "failed", "passed_pct", "coverage_mean") == [
        (0, 0, None, None)
    ]


def test_manifest_lists_gvcfs_recursively_sorted_by_sample(spark, tmp_path):
    names = [
        "x/B.g.vcf.gz",
        "x/B.g.vcf.gz.tbi",
        "_y/deep é/A.v2.g.vcf.gz",
        "_empty.g.vcf.gz",
        "C.vcf.gz",
    ]
    root = write_file_tree(tmp_path / "gvcfs", dict.fromkeys(names, ""))
    files = list_files(spark, root)
    manifest_path = tmp_path / "manifest.tsv"

    with pytest.raises(MissingInputError, match="found 3"):
        intake.cohort_manifest(files, root, str(manifest_path), min_samples=4)
    assert not manifest_path.exists()

    intake.cohort_manifest(files, root, str(manifest_path), min_samples=3)
    rows = [line.split("\t") for line in read_text_lines(manifest_path)]
    assert [row[0] for row in rows] == ["sample_id", "A.v2", "B", "_empty"]
    assert rows[2] == ["B", f"{root}/x/B.g.vcf.gz", f"{root}/x/B.g.vcf.gz.tbi"]


def test_insert_size_quantiles_are_within_rank_error(spark):
    exact = run_sql(
        "SELECT sample_id, list(tlen) AS sizes FROM alignments WHERE flag & 2310 = 2 AND tlen > 0 GROUP BY 1",
        data_dir("sf0.01"),
    ).to_pydict()
    estimates = {
        row.sample_id: row
        for row in approx_insert_size_quantiles(spark, data_dir("sf0.01")).collect()
    }
    assert set(estimates) == set(exact["sample_id"])
    for sample, sizes in zip(exact["sample_id"], map(np.array, exact["sizes"])):
        row = estimates[sample]
        assert row.n_pairs == len(sizes)
        for quantile, estimate in ((0.05, row.p05), (0.5, row.p50), (0.95, row.p95)):
            assert estimate in sizes
            assert (sizes < estimate).sum() <= (quantile + 0.01) * len(sizes) + 1
            assert (sizes <= estimate).sum() >= (quantile - 0.01) * len(sizes) - 1


def test_sam_sample_id_comes_from_read_group_or_file_name(spark, tmp_path):
    files = {
        "lane1.sam": "@HD\tVN:1.6\n@RG\tID:1\tSM:A\tPL:x\n"
        "r1\t99\tchr1\t5\t60\t3M\t=\t9\t7\tACG\tNM:i:\tXNM:i:9\tNM:i:2\tAS:i:1\n",
        "more/B.sam.gz": "r2\t4\t*\t0\t0\t*\t*\t0\t0\t*\t*\n",
    }
    assert values(read_sam(spark, write_file_tree(tmp_path, files))) == [
        ("A", "r1", 99, "chr1", 5, 60, "3M", 7, 3, 2),
        ("B", "r2", 4, None, None, 0, None, 0, None, None),
    ]


def test_load_alignments_assigns_samples_by_read_group_and_rejects_invalid_lines(
    spark, tmp_path
):
    # The last three lines are intentionally invalid.
    read = "\t0\tchr1\t5\t60\t1M\t*\t0\t0\tA\t*"
    lines = [
        "@RG\tID:1\tSM:A",
        "@RG\tSM:B\tID:2",
        f"r1{read}\tRG:Z:2",
        f"r2{read}\tRG:Z:1",
        f"r3{read}",
        "r4\t0\tchr1",
    ]
    root = write_file_tree(
        tmp_path / "sam",
        {"_pool.sam": "\n".join([*lines, "r5" + read.replace("60", "x")])},
    )
    assert values(
        intake.load_alignments(spark, root, str(tmp_path / "reads")),
        "qname",
        "sample_id",
    ) == [
        ("r1", "B"),
        ("r2", "A"),
    ]
    rejected = Table.open(spark, str(tmp_path / "reads.rejected")).read()
    assert values(rejected, "reason") == [
        "bad_number",
        "field_count",
        "unknown_read_group",
    ]


def make_gvcf(samples, *records):
    return "\n".join(
        [f"#CHROM POS ID REF ALT QUAL FILTER INFO FORMAT {samples}", *records]
    ).replace(" ", "\t")


REF_BLOCK = "chr1 1 . G <NON_REF> . . END=9 GT:DP 0/0:7"
# The files under "bad/" are intentionally malformed.
GVCFS = {
    "c/_b.g.vcf.gz": make_gvcf("_b", REF_BLOCK),
    "_c 2/.two.g.vcf": make_gvcf("x y", REF_BLOCK + " 0/0:8"),
    "bad/cut.g.vcf": make_gvcf(
        "cut", REF_BLOCK, "chr1 1", REF_BLOCK.replace(" 1 ", " one ")
    ),
    "bad/headless.g.vcf": REF_BLOCK.replace(" ", "\t"),
    "bad/empty.g.vcf": "",
}


def test_every_gvcf_and_sample_is_loaded_or_rejected(spark, tmp_path):
    root = write_file_tree(tmp_path / "gvcfs", GVCFS)
    records = intake.load_gvcfs(spark, root, str(tmp_path / "records"))
    expected = [("_c 2", "x", 7), ("_c 2", "y", 8), ("bad", "cut", 7), ("c", "_b", 7)]
    assert values(records, "cohort", "sample_id", "dp") == expected
    assert values(
        Table.open(spark, str(tmp_path / "records.rejected")).read(), "path", "reason"
    ) == [
        ("gvcfs/bad/cut.g.vcf", "bad_pos"),
        ("gvcfs/bad/cut.g.vcf", "field_count"),
        ("gvcfs/bad/empty.g.vcf", "empty"),
        ("gvcfs/bad/headless.g.vcf", "no_header"),
    ]
    with pytest.raises(PySparkException, match="gvcfs/bad/.* has an invalid line"):
        read_gvcfs(spark, root).collect()


def test_loads_exactly_the_gvcfs_listed_in_manifest(spark, tmp_path):
    root = write_file_tree(tmp_path / "gvcfs", GVCFS)

    def load_from_manifest(*entries):
        lines = [
            "sample_id\tgvcf\tgvcf_index",
            *(f"{sample}\t{path}\t{path}.tbi" for sample, path in entries),
        ]
        (tmp_path / "manifest.tsv").write_text("\n".join(lines))
        return intake.load_listed_gvcfs(
            spark, str(tmp_path / "manifest.tsv"), str(tmp_path / "records")
        )

    entry = ("_b", f"{root}/c/_b.g.vcf.gz")
    assert values(
        load_from_manifest(entry, entry, ("x", f"file://{root}/_c 2/.two.g.vcf")),
        "sample_id",
    ) == ["_b", "x", "y"]
    with pytest.raises(MissingInputError, match="c/lost.g.vcf.gz"):
        load_from_manifest(entry, ("lost", f"{root}/c/lost.g.vcf.gz"))
    with pytest.raises(MissingInputError, match="no valid record of sample other"):
        load_from_manifest(("other", entry[1]))


def test_list_files_is_complete_when_listing_spans_multiple_tasks(spark, tmp_path):
    root = write_file_tree(tmp_path, {f"{i}/deeper/file": "" for i in range(250)})
    assert list_files(spark, root).distinct().count() == 250


def test_read_fasta_accepts_long_header_lines(spark, tmp_path):
    files = {
        "_genome.fa": f">a\nAC\n>b {'x' * 5000}\nGT\n",
        "_genome.fa.fai": "a\t2\t3\t2\t3\nb\t2\t5010\t2\t3\n",
    }
    assert values(
        read_fasta(spark, write_file_tree(tmp_path, files)), "chr", "seq"
    ) == [("a", "AC"), ("b", "GT")]


FASTA = ">one first contig\nACGTa\ncgtNN\nAC\n>two\r\nGGG\r\nT"
FASTA_INDEX = "one\t12\t18\t5\t6\ntwo\t4\t39\t3\t5\n"


def test_fasta_is_split_into_tiles_regardless_of_line_width(spark, tmp_path):
    write_file_tree(tmp_path, {"genome.fa": FASTA, "genome.fa.fai": FASTA_INDEX})
    tiles = intake.load_genome(
        spark, str(tmp_path / "genome.fa"), str(tmp_path / "out"), tile_size=7
    )
    assert values(tiles) == [
        ("one", 0, 1, "ACGTACG", 12),
        ("one", 1, 8, "TNNAC", 12),
        ("two", 0, 1, "GGGT", 4),
    ]
    contigs = Table.open(spark, str(tmp_path / "out/contigs")).read()
    assert values(contigs, "chr", "contig_length") == [("one", 12), ("two", 4)]


# The indexes in the InvalidInputError cases are intentionally corrupted.
@pytest.mark.parametrize(
    ("files", "error"),
    [
        ({"genome.fa": FASTA}, MissingInputError),
        ({"genome.fa.fai": FASTA_INDEX}, MissingInputError),
        (
            {"genome.fa": FASTA, "genome.fa.fai": FASTA_INDEX.replace("12", "10")},
            InvalidInputError,
        ),
        (
            {
                "genome.fa": FASTA,
                "genome.fa.fai": FASTA_INDEX.replace("two\t4", "two\t40"),
            },
            InvalidInputError,
        ),
        (
            {"genome.fa": FASTA, "genome.fa.fai": FASTA_INDEX.replace("two", "other")},
            InvalidInputError,
        ),
        ({"genome.fa": FASTA, "genome.fa.fai": "one\ttwelve\n"}, InvalidInputError),
    ],
)
def test_fasta_and_index_must_exist_and_match(spark, tmp_path, files, error):
    with pytest.raises(error):
        read_fasta(spark, write_file_tree(tmp_path, files), tile_size=7)
