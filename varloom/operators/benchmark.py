"""Benchmark call sets against a truth set and against each other (Krusche et al. 2019)."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from varloom.frames import with_columns, with_columns_no_pushdown, aggregate_by
from varloom.functions.alleles import VARIANT_TYPE
from varloom.functions.genotypes import allele_dosage
from varloom.operators.decompose import split_alts
from varloom.operators.genome import Genome
from varloom.operators.joins import LookupTable
from varloom.operators.left_alignment import normalize_alleles
from varloom.schemas import VARIANT_KEY

# The value of ``caller`` that identifies the truth set.
TRUTH_CALLER = "truth"


def extract_carried_alleles(calls: DataFrame, genome: Genome) -> DataFrame:
    """Return the left-aligned ALT alleles in each call's genotype, with their dosage as ``copies``. Keeps duplicates."""
    decomposed = split_alts(
        with_columns(calls, ref="upper(ref)", alts="split(upper(alt), ',')").drop("alt")
    )
    carried = with_columns_no_pushdown(
        decomposed, copies=allele_dosage("gt", "alt_index")
    ).where("copies > 0")
    return normalize_alleles(carried, genome).select(
        "caller", "sample_id", *VARIANT_KEY, "copies"
    )


def compare_callsets(calls: DataFrame, alleles: DataFrame) -> DataFrame:
    """Assign a ``verdict`` to every allele in a caller's call set or the truth set, for samples present in both.

    ``alleles`` is the output of ``extract_carried_alleles`` for ``calls``. Truth alleles are replicated for each
    caller, so a single aggregation replaces a full outer join.
    """
    sample_callers = aggregate_by(calls, ["sample_id"], callers="collect_set(caller)")
    truth_samples = LookupTable(
        sample_callers.where(f"array_contains(callers, '{TRUTH_CALLER}')"),
        ["sample_id"],
    )
    is_truth = f"caller = '{TRUTH_CALLER}'"
    query_and_truth = truth_samples.attach(alleles, "callers").selectExpr(
        f"explode(IF({is_truth}, array_remove(callers, '{TRUTH_CALLER}'), array(caller))) AS scored_caller",
        "sample_id",
        *VARIANT_KEY,
        f"{VARIANT_TYPE} AS variant_type",
        f"IF({is_truth}, 0, copies) AS query_copies",
        f"IF({is_truth}, copies, 0) AS truth_copies",
    )
    comparison = aggregate_by(
        query_and_truth.withColumnRenamed("scored_caller", "caller"),
        ["caller", "sample_id", *VARIANT_KEY, "variant_type"],
        query_copies="max(query_copies)",
        truth_copies="max(truth_copies)",
    )
    verdict_sql = """CASE
        WHEN query_copies = truth_copies THEN 'TP'
        WHEN truth_copies = 0 THEN 'FP'
        WHEN query_copies = 0 THEN 'FN'
        ELSE 'GT_MISMATCH'
    END"""
    return with_columns(comparison, verdict=verdict_sql)


def with_f1(metrics: DataFrame) -> DataFrame:
    return with_columns(
        metrics, f1="try_divide(2 * precision * recall, precision + recall)"
    )


def compute_accuracy(comparison: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Compute precision, recall and F1 per caller and variant type. A genotype mismatch counts as both FP and FN."""
    counts = aggregate_by(
        comparison,
        ["caller", "variant_type", *by],
        tp="count_if(verdict = 'TP')",
        fp="count_if(verdict IN ('FP', 'GT_MISMATCH'))",
        fn="count_if(verdict IN ('FN', 'GT_MISMATCH'))",
    )
    return with_f1(
        with_columns(
            counts,
            precision="try_divide(tp, tp + fp)",
            recall="try_divide(tp, tp + fn)",
        )
    )


def genotype_concordance(alleles: DataFrame) -> DataFrame:
    """Compute genotype concordance per caller pair and sample: the fraction of shared alleles with matching dosage.

    Alleles are pre-aggregated by their pattern of callers and dosages, so caller pairs are generated only for the few
    distinct patterns.
    """
    allele_key = ["sample_id", *VARIANT_KEY]
    per_caller = aggregate_by(
        alleles.where(f"caller <> '{TRUTH_CALLER}'"),
        [*allele_key, "caller"],
        copies="max(copies)",
    )
    per_allele = aggregate_by(
        per_caller,
        allele_key,
        pattern="sort_array(collect_list(struct(caller, copies)))",
    )
    pattern_counts = aggregate_by(per_allele, ["sample_id", "pattern"], n="count(*)")
    caller_pairs = (
        pattern_counts.selectExpr("*", "posexplode(pattern) AS (at, one)")
        .selectExpr("*", "explode(slice(pattern, at + 2, size(pattern))) AS other")
        .selectExpr("*", "one.caller AS first_caller", "other.caller AS second_caller")
    )
    counts = aggregate_by(
        caller_pairs,
        ["first_caller", "second_caller", "sample_id"],
        n_overlap="sum(n)",
        n_concordant="sum(IF(one.copies = other.copies, n, 0))",
    )
    return with_columns(counts, concordance="n_concordant / n_overlap")
