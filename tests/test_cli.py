"""Integration tests that chain CLI commands over real files, as a user would."""

import gzip
import re

import pytest

from tests.awkward_tables import write_table
from tests.support import current_version_dir, read_vcf_parts, values
from varloom.cli import COMMANDS, main
from varloom.sinks.tables import Table

HEADER = "##fileformat=VCFv4.2\n#CHROM POS ID REF ALT QUAL FILTER INFO FORMAT {}\n"
SITES_HEADER = "#CHROM POS ID REF ALT QUAL FILTER INFO\n"
GVCFS = {
    "a": "chr1 1 . G <NON_REF> . . END=12 GT:DP:PL 0/0:30:0,60,900\n",
    "b": "chr1 9 . ACA A,<NON_REF> 90 . MQ=60 GT:AD:DP:PL 0/1:15,15,0:30:200,0,180,230,210,440\n",
}


@pytest.mark.parametrize("name", COMMANDS)
def test_every_command_prints_help(name, capsys):
    with pytest.raises(SystemExit, match="0"):
        main([name, "--help"])
    assert name in capsys.readouterr().out


def write(path, text):
    content = text.replace(" ", "\t").encode()
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_bytes(gzip.compress(content) if path.suffix == ".gz" else content)


@pytest.fixture
def varloom(spark, tmp_path):
    """Load a reference genome into ``tmp_path`` and return a CLI runner that resolves paths relative to that directory."""

    def run(command, *args, status=0):
        resolved_args = [
            arg if re.match("-|chr|.*=", arg) else str(tmp_path / arg) for arg in args
        ]
        assert (
            main(
                [command, *(arg.replace("=", f"={tmp_path}/") for arg in resolved_args)]
            )
            == status
        )

    write(tmp_path / "genome.fa", ">chr1\nGATTTCACACAG\n")
    write(tmp_path / "genome.fa.fai", "chr1 12 6 12 13\n")
    run("load-genome", "genome.fa", "genome")
    return run


def test_builds_variant_store_and_annotations_from_gvcfs(
    spark, varloom, awkward_dir, tmp_path, capsys
):
    for sample, record in GVCFS.items():
        write(tmp_path / f"gvcfs/trio/{sample}.g.vcf", HEADER.format(sample) + record)
    varloom("load-gvcfs", "gvcfs", "records")
    varloom("genotype", "records", f"{awkward_dir}/known_variants.parquet", "joint")
    varloom("import-vcfs", "joint/vcf", "genome/tiles", "store")
    calls_df = Table.open(spark, str(tmp_path / "store/calls")).read()
    assert values(calls_df, "pos", "ref", "filter", "sample_id", "gt", "lad") == [
        (5, "TCA", "PASS", "a", "0/0", 30),
        (5, "TCA", "PASS", "b", "0/1", 30),
    ]

    varloom("annotate", "joint/vcf", awkward_dir, "annotated")
    varloom("store-annotations", "annotated/table", "annotation_store")
    varloom("lookup", "annotation_store", "chr1:9")
    assert "ACA" in capsys.readouterr().out


def test_callset_excludes_failed_qc_sample_and_reports_mendelian_violations(
    spark, varloom, tmp_path, capsys
):
    samples = {
        "mother": ("a", "true"),
        "father": ("a", "true"),
        "_child": ("b", "true"),
        "failed": ("b", "false"),
    }
    for sample, (gvcf_key, qc_status) in samples.items():
        write(
            tmp_path / f"trio/{sample}.g.vcf.gz",
            HEADER.format(sample) + GVCFS[gvcf_key],
        )
        write(
            tmp_path / f"qc/{sample}.qc_summary.tsv",
            f"sample_id qc_status\n{sample} {qc_status}\n",
        )
    # The last line is intentionally truncated.
    write(
        tmp_path / "ids.vcf.gz",
        SITES_HEADER + "chr1 9 rs1;rs2 ACA A,GCA . . .\nchr1 3\n",
    )
    write(tmp_path / "trusted.vcf", SITES_HEADER + "chrUn 2 . A T . . .\n")
    write(tmp_path / "blank.vcf.gz", "")

    varloom("import-known-sites", "dbsnp=ids.vcf.gz,omni=trusted.vcf", "known")
    varloom("import-known-sites", "dbsnp=ids.vcf.gz", "known")
    assert values(
        spark.read.parquet(str(tmp_path / "known")), "resource", "ref", "alt", "id"
    ) == [
        *(
            ("dbsnp", *allele, rsid)
            for allele in (("A", "G"), ("ACA", "A"))
            for rsid in ("rs1", "rs2")
        ),
        ("omni", "A", "T", None),
    ]
    assert values(
        spark.read.parquet(str(tmp_path / "known.rejected")), "line_no", "reason"
    ) == [(3, "field_count")]
    for filename in ("blank.vcf.gz", "absent.vcf"):
        varloom("import-known-sites", f"mills={filename}", "known", status=1)
        assert filename in capsys.readouterr().err

    varloom("cohort-qc", "qc", "trio", "passing.tsv", "report.tsv")
    varloom("genotype", "passing.tsv", "known", "joint", "--hard-filter")
    header, (record,) = read_vcf_parts(
        current_version_dir(spark, tmp_path / "joint/vcf") / "trio.hard_filtered"
    )
    assert header[-1].split("\t")[9:] == ["_child", "father", "mother"]
    assert (record[2], record[7][:9]) == ("rs1;rs2", "AC=1;AN=6")

    write_table(
        tmp_path,
        "pedigree",
        [{"sample_id": "_child", "mother": "mother", "father": "father"}],
    )
    varloom("check-families", "joint/vcf", "pedigree.parquet", "families")
    violations_df = spark.read.parquet(str(tmp_path / "families/violations"))
    assert values(
        violations_df, "cohort", "pos", "child_gt", "mother_gt", "min_gq"
    ) == [("trio", 9, "0/1", "0/0", 60)]


def test_import_population_splits_multiallelics_and_left_aligns(
    spark, varloom, tmp_path
):
    info = "nhomalt=1,.;XAF_joint=9,9;AN=200;AF_joint=0.01,nan;AF_eas=1e-5;AC=2,2.5"
    write(tmp_path / "release.vcf.gz", f"{SITES_HEADER}chr1 9 . ACA A,GCA . . {info}\n")
    varloom("import-population", "release.vcf.gz", "genome/tiles", "population")
    population_df = Table.open(spark, str(tmp_path / "population")).read()
    assert values(
        population_df,
        "pos",
        "ref",
        "alt",
        "af_joint",
        "af_eas",
        "af_sas",
        "ac",
        "an",
        "nhomalt",
    ) == [
        (5, "TCA", "T", 0.01, 1e-5, None, 2, 200, 1),
        (9, "A", "G", None, None, None, None, 200, None),
    ]


def test_benchmark_files_scores_callers_per_sample(spark, varloom, tmp_path):
    truth_records = "chr1 5 . TCA T . . . GT 0/1 1/1\nchr1 2 . A G . . . GT 0/0 0/1\n"
    write(tmp_path / "truth.vcf", HEADER.format("s t") + truth_records)
    write(
        tmp_path / "x/s.vcf.gz",
        HEADER.format("s")
        + "chr1 9 . ACA A . . . GT 1|0\nchr1 12 . G T . . . GT 0/1\n",
    )
    write(tmp_path / "x/t.vcf", HEADER.format("t") + "chr1 7 . ACA A . . . GT 0/1\n")
    write(tmp_path / "confident.bed", "chr1 0 11\n")
    varloom(
        "benchmark-files", "x=x", "truth.vcf", "genome/tiles", "confident.bed", "out"
    )
    assert values(
        spark.read.parquet(str(tmp_path / "out/metrics")),
        "sample_id",
        "variant_type",
        "tp",
        "fp",
        "fn",
    ) == [
        ("s", "INDEL", 1, 0, 0),
        ("t", "INDEL", 0, 1, 1),
        ("t", "SNP", 0, 0, 1),
    ]


def test_benchmark_reads_region_files_and_reports_rejected_lines(
    spark, awkward_dir, tmp_path, caplog
):
    (tmp_path / "regions").mkdir()
    (tmp_path / "regions/a.bed").write_text(
        "track name=made-up\nchr2\t0\t40\r\nchr2\t9\t3\n"
    )
    table_paths = [
        f"{awkward_dir}/{name}.parquet" for name in ("benchmark_calls", "genome_tiles")
    ]
    assert (
        main(
            [
                "benchmark",
                *table_paths,
                str(tmp_path / "regions"),
                str(tmp_path / "out"),
            ]
        )
        == 0
    )
    assert "rejected 1 of 2 region lines" in caplog.text
    labelled_df = Table.open(spark, str(tmp_path / "out/labelled_calls")).read()
    assert all(
        row.is_confident == (row.chr == "chr2" and row.pos <= 40)
        for row in labelled_df.collect()
    )


def test_missing_input_is_reported_without_traceback(spark, tmp_path, capsys):
    assert (
        main(["manifest", str(tmp_path / "absent"), str(tmp_path / "manifest.tsv")])
        == 1
    )
    assert "folder not found" in capsys.readouterr().err
