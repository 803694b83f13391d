"""End-to-end tests that compare the pipeline with the reference SQL for its stages, run in sequence."""

import pytest

from tests.support import connect_duckdb, data_dir, diff_tables, run_sql
from varloom.errors import MissingInputError
from varloom.plans.end_to_end import GvcfsToWarehouse
from varloom.queries.sql import build_sql_query
from varloom.sinks.versions import VersionedFolder
from varloom.sources.tables import InputTables
from varloom.sources.vcf import VcfFiles

# All samples that have a gVCF, excluding one sample from the smallest cohort.
MANIFEST_SUBSET_SQL = f"""
FROM ({build_sql_query("cohort_manifest")})
WHERE sample_id <> (SELECT max(sample_id) FROM gvcf_records GROUP BY cohort ORDER BY count(DISTINCT sample_id) LIMIT 1)
"""

# Render the joint calls as one minimal VCF per sample, taking each site's FILTER value from the "labels" table.
JOINT_CALLS_AS_VCF = f"""
SELECT path, row_number() OVER () AS line_no, line
FROM (
    SELECT DISTINCT concat_ws('/', 'joint', cohort, sample_id) AS path,
           unnest([
               '#CHROM' || repeat(chr(9), 9) || sample_id,
               concat_ws(chr(9), chr, pos, '.', ref, array_to_string(alts, ','), qual, filter, '.', 'GT:AD:DP:GQ',
                         concat(gt, ':', array_to_string(ad, ','), ':', calls.dp, ':', gq))
           ]) AS line
    FROM ({build_sql_query("joint_site_calls")})
    JOIN ({build_sql_query("joint_sample_calls")}) calls USING (cohort, chr, pos)
    JOIN (SELECT cohort, chr, pos, filter FROM labels) USING (cohort, chr, pos)
)
"""


def run_pipeline_in_sql(
    input_dir, labels=None, manifest_sql=build_sql_query("cohort_manifest")
):
    """Run the stages in DuckDB, each reading upstream results. Without ``labels``, sites are hard-filtered."""
    with connect_duckdb(input_dir) as connection:

        def replace_table(table_name, sql):
            connection.register(table_name, connection.sql(sql).to_arrow_table())

        replace_table(
            "gvcf_records",
            f"FROM gvcf_records SEMI JOIN ({manifest_sql}) USING (sample_id)",
        )
        if labels is None:
            replace_table("labels", build_sql_query("joint_genotyping_hard_filter"))
        else:
            connection.register("labels", labels)
        replace_table("vcf_lines", JOINT_CALLS_AS_VCF)
        replace_table("store", build_sql_query("import_genotypes"))
        replace_table("genotypes", "FROM store")
        replace_table("genotypes", build_sql_query("rare_sites_vcf"))
        replace_table("annotations", build_sql_query("annotate_sites"))
        replace_table("genotypes", "FROM store")
        return connection.sql(build_sql_query("warehouse_export")).to_arrow_table()


def test_pipeline_resumes_and_matches_reference_sql(spark, tmp_path):
    inputs = InputTables(spark, data_dir("sf0.001"))
    partial_pipeline = GvcfsToWarehouse(inputs, str(tmp_path), use_vqsr=False)
    partial_pipeline.run(through="variant_store")
    with pytest.raises(MissingInputError):
        partial_pipeline.exported()

    resumed_pipeline = GvcfsToWarehouse(inputs, str(tmp_path), use_vqsr=False)
    counts = resumed_pipeline.run()
    expected = run_pipeline_in_sql(inputs.folder)
    assert diff_tables(resumed_pipeline.exported().toArrow(), expected) == ""
    assert counts["manifest"] == len(
        run_sql(build_sql_query("cohort_manifest"), inputs.folder)
    )
    assert counts["export"] == len(expected) > 0
    assert resumed_pipeline.run() == counts
    assert not list(tmp_path.rglob("version=000002"))


def test_vqsr_pipeline_exports_passing_sites_for_manifest_samples(spark, tmp_path):
    inputs = InputTables(spark, data_dir("sf0.01"))
    manifest_path = str(tmp_path / "passing.tsv")
    run_sql(MANIFEST_SUBSET_SQL, inputs.folder).to_pandas().to_csv(
        manifest_path, sep="\t", index=False
    )
    pipeline = GvcfsToWarehouse(inputs, str(tmp_path), manifest=manifest_path)
    pipeline.run()
    sites_df = VcfFiles.read(
        spark, VersionedFolder(spark, str(tmp_path / "joint/vcf")).current().path
    ).records()
    labels_df = sites_df.selectExpr(
        "regexp_extract(path, '([^/]*)[.]vqsr/') AS cohort", "chr", "pos", "filter"
    )
    assert not labels_df.where("startswith(filter, 'VQSRTranche')").isEmpty()
    assert (
        diff_tables(
            pipeline.exported().toArrow(),
            run_pipeline_in_sql(
                inputs.folder, labels_df.toArrow(), MANIFEST_SUBSET_SQL
            ),
        )
        == ""
    )


def test_pipeline_requires_minimum_sample_count(spark, awkward_dir, tmp_path):
    with pytest.raises(MissingInputError, match="at least 99"):
        GvcfsToWarehouse(
            InputTables(spark, awkward_dir), str(tmp_path), min_samples=99
        ).run()
    assert not list(tmp_path.iterdir())
