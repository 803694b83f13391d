"""Pipeline that turns raw documents into packed training sequences. Part of ``varloom.llm``.

Each stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the corpus folder with the labels and the benchmark. All
stages but the last preserve the ``documents`` schema. Usage: ``python corpus_pipeline.py CORPUS_FOLDER OUTPUT``.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession

from varloom.frames import with_columns
from varloom.llm.decontamination import decontaminate, expand_with_excerpts
from varloom.llm.packing import pack_pieces, build_sequences
from varloom.llm.queries import (
    QUALITY_THRESHOLD,
    SEQUENCE_TOKENS,
    TOKENIZER_FILENAME,
    train_quality_model,
)
from varloom.llm.repeats import remove_repeats
from varloom.llm.scratch import checkpoint_table
from varloom.llm.simhash import drop_near_duplicates
from varloom.llm.tables import read_corpus_table
from varloom.llm.tokens import tokenize_into_pieces, resolve_tokenizer_path
from varloom.session import build_session
from varloom.sinks.tables import publish
from varloom.storage import temporary_folder


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that the rule ensemble scores below the quality threshold."""
    return train_quality_model(docs, sf_dir).keep(docs, QUALITY_THRESHOLD)


def keep_one_of_near_copies(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate with SimHash, keeping the first document in each near-duplicate cluster."""
    return drop_near_duplicates(docs, shingle_words=3, max_distance=3)


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove every 50-byte substring that occurs in an earlier document, and drop documents that end up empty."""
    return with_columns(remove_repeats(docs, length=50), n_chars="BIGINT(length(text))")


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents containing a benchmark item or a 13-word excerpt, as substring deduplication can split an item."""
    return decontaminate(
        docs,
        expand_with_excerpts(read_corpus_table(spark, sf_dir, "benchmark"), n_words=13),
    )


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per piece with its token ids and position; ``packing.build_sequences`` concatenates them."""
    return pack_pieces(
        tokenize_into_pieces(
            docs, resolve_tokenizer_path(TOKENIZER_FILENAME), SEQUENCE_TOKENS
        ),
        SEQUENCE_TOKENS,
    )


PIPELINE_STAGES = [
    ("quality_classifier", keep_good_quality),
    ("simhash_near_dedup", keep_one_of_near_copies),
    ("suffix_array_dedup", cut_repeated_passages),
    ("benchmark_decontamination", drop_benchmark_leaks),
    ("best_fit_packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, checkpointing each stage's output to Parquet."""
    docs = read_corpus_table(spark, sf_dir, "documents")
    *filter_stages, (_, last_stage) = PIPELINE_STAGES
    with temporary_folder(spark, "corpus") as checkpoint_dir:
        for _, stage in filter_stages:
            docs = checkpoint_table(stage(spark, docs, sf_dir), checkpoint_dir)
        return checkpoint_table(last_stage(spark, docs, sf_dir))


def main() -> None:
    parser = argparse.ArgumentParser(
        description="Clean a corpus, and publish it as a table of training sequences."
    )
    parser.add_argument("corpus_folder")
    parser.add_argument("output")
    args = parser.parse_args()
    publish(build_sequences(run(build_session(), args.corpus_folder)), args.output)


if __name__ == "__main__":
    main()
