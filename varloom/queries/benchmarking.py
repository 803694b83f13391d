"""Queries that benchmark variant callers against the truth set."""

from pyspark.sql import DataFrame, SparkSession

from varloom.frames import materialize, run_concurrently
from varloom.operators import benchmark, haplotypes
from varloom.operators.intervals import flag_covered, restrict_to_regions
from varloom.operators.left_alignment import left_align
from varloom.plans import benchmark as jobs
from varloom.queries.laboratory import QueryContext


def read_regions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read all stored BED files and position lists as 1-based inclusive intervals."""
    return QueryContext(spark, data_dir).regions()


def confident_calls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the calls within the truth set's high-confidence regions."""
    ctx = QueryContext(spark, data_dir)
    return restrict_to_regions(ctx["benchmark_calls"], ctx.regions("confident"))


def left_align_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the normalized, left-aligned form of each distinct allele in the call sets and the truth set."""
    ctx = QueryContext(spark, data_dir)
    calls = ctx["benchmark_calls"]
    alleles = calls.selectExpr(
        "chr", "pos", "upper(ref) AS ref", "explode(split(upper(alt), ',')) AS alt"
    )
    return left_align(alleles.distinct(), ctx.genome())


def compare_callsets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify alleles as true positives, false positives or false negatives for each caller."""
    ctx = QueryContext(spark, data_dir)
    calls = ctx["benchmark_calls"]
    return benchmark.compare_callsets(
        calls, benchmark.extract_carried_alleles(calls, ctx.genome())
    )


def caller_benchmark(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each caller's precision, recall and F1 for SNPs and indels within the high-confidence regions."""
    ctx = QueryContext(spark, data_dir)
    confident_regions = ctx.regions("confident")
    return jobs.caller_benchmark(
        ctx["benchmark_calls"], ctx.genome(), confident_regions, ctx.output("benchmark")
    )


def genotype_concordance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute genotype concordance for each pair of callers over their shared alleles."""
    ctx = QueryContext(spark, data_dir)
    return benchmark.genotype_concordance(
        benchmark.extract_carried_alleles(ctx["benchmark_calls"], ctx.genome())
    )


def benchmark_by_repeat_context(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute caller accuracy stratified by overlap with short tandem repeats, where calling is error-prone."""
    comparison, regions = run_concurrently(
        spark,
        lambda: compare_callsets(spark, data_dir),
        QueryContext(spark, data_dir).regions,
    )
    confident_alleles = restrict_to_regions(
        comparison, regions.where("region_set = 'confident'")
    )
    flagged_alleles = flag_covered(
        confident_alleles, regions.where("region_set = 'repeats'"), "in_repeat"
    )
    return benchmark.compute_accuracy(flagged_alleles, ["in_repeat"])


def haplotype_aware_benchmark(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute caller accuracy within the high-confidence regions, counting haplotype-equivalent calls as matches."""
    ctx = QueryContext(spark, data_dir)
    comparison = haplotypes.match_equivalent_calls(
        materialize(compare_callsets(spark, data_dir)), ctx.genome()
    )
    return haplotypes.compute_haplotype_accuracy(
        restrict_to_regions(comparison, ctx.regions("confident"))
    )
