"""Benchmarking variant callers against a truth set."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame

from varloom.frames import with_columns, run_concurrently
from varloom.functions.text import format_comma_list
from varloom.operators import benchmark
from varloom.operators.genome import Genome
from varloom.operators.intervals import flag_covered
from varloom.schemas import BENCHMARK_CALLS_SCHEMA, VARIANT_KEY
from varloom.sinks.tables import publish
from varloom.sources.vcf import NAME_FROM_PATH_EXPR, VcfFiles, unpivot_calls


def caller_benchmark(
    calls: DataFrame,
    genome: Genome,
    confident_regions: DataFrame,
    output: str,
    by: Sequence[str] = (),
) -> DataFrame:
    """Evaluate every caller in ``calls`` against the ``truth`` caller, within the confident regions.

    Publishes ``labelled_calls``, the ``concordance`` between callers, and ``metrics``. Returns the metrics.
    """
    alleles = benchmark.extract_carried_alleles(calls, genome)

    def evaluate_callers() -> DataFrame:
        comparison = flag_covered(
            benchmark.compare_callsets(calls, alleles),
            confident_regions,
            "is_confident",
        )
        labelled_calls = publish(comparison, f"{output}/labelled_calls")
        return publish(
            benchmark.compute_accuracy(labelled_calls.where("is_confident"), by),
            f"{output}/metrics",
        )

    concordance = benchmark.genotype_concordance(alleles)
    return run_concurrently(
        calls.sparkSession,
        evaluate_callers,
        lambda: publish(concordance, f"{output}/concordance"),
    )[0]


def benchmark_vcfs(
    caller_paths: Mapping[str, Sequence[str]],
    truth_paths: Sequence[str],
    genome: Genome,
    confident_regions: DataFrame,
    output: str,
) -> DataFrame:
    """Run ``caller_benchmark`` per sample on the VCF files or directories of each caller and the truth set.

    Also publishes the loaded ``calls`` and the ``rejected`` lines. Fails if a file is missing or empty.
    """
    files = VcfFiles.read_named(
        confident_regions.sparkSession,
        {**caller_paths, benchmark.TRUTH_CALLER: truth_paths},
    )
    records = with_columns(
        files.records("samples", caller=NAME_FROM_PATH_EXPR),
        alt=format_comma_list("alts"),
    )
    rejected_lines = files.problems()
    calls, _ = run_concurrently(
        files.spark,
        lambda: publish(
            unpivot_calls(records, "caller", *VARIANT_KEY).select(
                *BENCHMARK_CALLS_SCHEMA
            ),
            f"{output}/calls",
        ),
        lambda: publish(rejected_lines, f"{output}/rejected"),
    )
    return caller_benchmark(calls, genome, confident_regions, output, by=["sample_id"])
