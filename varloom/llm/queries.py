"""Queries that apply each operator to a full table in a corpus directory. All queries take ``(spark, data_dir)``."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from varloom.frames import with_columns
from varloom.llm.decontamination import with_benchmark_matches
from varloom.llm.language import identify_languages, train_text_model
from varloom.llm.packing import pack_pieces
from varloom.llm.repeats import cut_repeats
from varloom.llm.rule_ensemble import RuleEnsemble, train_rule_ensemble
from varloom.llm.scratch import checkpoint_table
from varloom.llm.simhash import find_near_duplicates
from varloom.llm.suffix_tree import train_and_score
from varloom.llm.tables import read_corpus_table, build_labelled_examples, held_out
from varloom.llm.tokens import tokenize_into_pieces, resolve_tokenizer_path
from varloom.llm.toxicity import train_toxicity
from varloom.llm.wacz import WaczPackages, write_packages
from varloom.llm.warc import build_warc_records, payload_digest_sql, resolve_revisits
from varloom.llm.weak_supervision import compute_quality_posteriors
from varloom.storage import new_scratch_path

LABEL_FOLDS = 5
QUALITY_THRESHOLD = 0.3
SEQUENCE_TOKENS = 2048
TOKENIZER_FILENAME = "byte_bpe_50k.json"
# Placeholder, because the pages table has no fetch timestamp.
_UNKNOWN_DATE = "1970-01-01T00:00:00Z"


def _load_training_examples(docs: DataFrame, data_dir: str, label: str) -> DataFrame:
    return build_labelled_examples(
        docs,
        read_corpus_table(docs.sparkSession, data_dir, "labels").where(
            ~held_out(LABEL_FOLDS)
        ),
        label,
    )


def _to_predictions(scores_df: DataFrame, threshold: float) -> DataFrame:
    predicted = (col("score") >= threshold).cast("int").alias("predicted")
    return scores_df.select(
        "doc_id", held_out(LABEL_FOLDS).alias("held_out"), "score", predicted
    )


def train_quality_model(docs: DataFrame, data_dir: str) -> RuleEnsemble:
    """Train a rule ensemble on ``docs`` using the quality labels in ``data_dir``, holding out 20% of the labels."""
    return train_rule_ensemble(_load_training_examples(docs, data_dir, "quality"))


def suffix_tree_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's log10 probability under a suffix tree model trained on 90% of the corpus."""
    docs = read_corpus_table(spark, data_dir, "documents")
    return train_and_score(docs, ~held_out(10)).select(
        "doc_id",
        held_out(10).alias("held_out"),
        "n_tokens",
        "n_known",
        "train_tokens",
        "base_score",
        "score",
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove 50-byte substrings seen in earlier documents; return the bytes removed and a digest of the remainder."""
    return cut_repeats(
        read_corpus_table(spark, data_dir, "documents"), length=50
    ).selectExpr(
        "doc_id",
        "n_bytes",
        "n_bytes - length(kept) AS n_removed",
        "CAST(size(spans) AS BIGINT) AS n_spans",
        "sha2(kept, 256) AS kept_sha256",
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity with a model trained on 80% of the labels."""
    docs = read_corpus_table(spark, data_dir, "documents")
    return _to_predictions(
        train_toxicity(_load_training_examples(docs, data_dir, "toxic")).score(docs),
        0.5,
    )


def page_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Identify each page's language using a text model trained on all documents."""
    model = train_text_model(read_corpus_table(spark, data_dir, "documents"))
    return identify_languages(read_corpus_table(spark, data_dir, "pages"), model)


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all pages to WACZ packages, read them back and return each page's record metadata."""
    archive_dir = new_scratch_path(spark, "archives")
    write_packages(
        build_warc_records(
            read_corpus_table(spark, data_dir, "pages"),
            _UNKNOWN_DATE,
            min_revisit_bytes=0,
        ),
        archive_dir,
    )
    records_df = (
        WaczPackages(spark, archive_dir)
        .records()
        .select("page_id", "record_type", "record_id", "refers_to", "payload")
    )
    payload_stats_df = with_columns(
        records_df,
        payload_bytes="BIGINT(length(payload))",
        payload_digest=payload_digest_sql("payload"),
    )
    resolved_df = resolve_revisits(
        checkpoint_table(payload_stats_df.drop("payload")),
        "payload_bytes",
        "payload_digest",
    )
    return resolved_df.selectExpr(
        "page_id",
        "payload_bytes",
        "payload_digest",
        "record_type",
        "original AS refers_to",
    )


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's contamination flag and matching benchmark items."""
    matches_df = with_benchmark_matches(
        read_corpus_table(spark, data_dir, "documents"),
        read_corpus_table(spark, data_dir, "benchmark"),
    )
    return matches_df.selectExpr(
        "document.doc_id", "size(matches) > 0 AS contaminated", "matches"
    )


def simhash_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash fingerprint and the first document in its near-duplicate cluster."""
    clusters_df = find_near_duplicates(
        read_corpus_table(spark, data_dir, "documents"), shingle_words=3, max_distance=3
    )
    return with_columns(
        clusters_df, fingerprint="lower(lpad(hex(fingerprint), 16, '0'))"
    )


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document piece's position in the training sequences, with a checksum of its token ids."""
    pieces = tokenize_into_pieces(
        read_corpus_table(spark, data_dir, "documents"),
        resolve_tokenizer_path(TOKENIZER_FILENAME),
        SEQUENCE_TOKENS,
    )
    return pack_pieces(
        with_columns(pieces, ids_crc32="crc32(ids)").drop("ids"), SEQUENCE_TOKENS
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's quality with a model trained on 80% of the labels."""
    docs = read_corpus_table(spark, data_dir, "documents")
    return _to_predictions(
        train_quality_model(docs, data_dir).score(docs), QUALITY_THRESHOLD
    )


def quality_votes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag documents to keep by weak-supervision posterior, rejecting any that are too short or too repetitive."""
    posteriors_df, _ = compute_quality_posteriors(
        read_corpus_table(spark, data_dir, "documents")
    )
    fails_base_filter = "n_words < 10 OR 100 * n_repeat_words > 20 * n_words"
    flagged_df = with_columns(
        posteriors_df,
        base_failed=fails_base_filter,
        kept="NOT base_failed AND posterior >= 0.5",
    )
    count_cols = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    return flagged_df.select("doc_id", *count_cols, "base_failed", "kept", "posterior")
