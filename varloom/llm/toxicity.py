"""Toxicity scoring with a linear classifier on naive Bayes-weighted character n-grams (Wang and Manning 2012).

Each feature is a binary indicator that an n-gram occurs in some word of the text, scaled by its log-count ratio between
toxic and clean texts. Regularization then favours the n-grams that naive Bayes finds most informative.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, expr

from varloom.frames import aggregate_by
from varloom.llm.arrays import (
    distinct,
    from_blobs,
    offsets_to_segment_ids,
    segment_sums,
    to_blobs,
)
from varloom.llm.logistic import fit_logistic, sigmoid
from varloom.llm.tables import collect_bounded_sample
from varloom.llm.texts import Texts, make_text_udf

_HASH_BITS = 22
_PORTION_BYTES = 1 << 18


@dataclass(frozen=True)
class Vocabulary:
    """The selected n-grams. ``number_of_hash`` maps each hash to a 1-based feature id, or 0 if out of vocabulary."""

    orders: tuple[int, ...]
    number_of_hash: np.ndarray

    @classmethod
    def of(cls, orders: tuple[int, ...], hashes: np.ndarray) -> "Vocabulary":
        feature_ids = np.zeros(1 << _HASH_BITS, np.min_scalar_type(len(hashes)))
        feature_ids[hashes] = np.arange(1, len(hashes) + 1)
        return cls(orders, feature_ids)

    def present(self, texts: Texts) -> tuple[np.ndarray, np.ndarray]:
        """Return the distinct 0-based feature indices of each text, and the per-text offsets into them."""
        hashes, offsets = texts.ngrams(self.orders, _HASH_BITS)
        feature_ids = self.number_of_hash.take(hashes).ravel()
        matches = np.flatnonzero(feature_ids != 0)
        keys = distinct(
            offsets_to_segment_ids(offsets)[matches % offsets[-1]] << _HASH_BITS
            | feature_ids[matches] - 1
        )
        return keys % (1 << _HASH_BITS), np.searchsorted(
            keys >> _HASH_BITS, np.arange(len(offsets))
        )


@dataclass(frozen=True)
class ToxicityModel:
    vocabulary: Vocabulary
    log_count_ratios: np.ndarray
    weights: np.ndarray
    bias: float

    def probability(self, text: Column) -> Column:
        """Return the probability that the whole text is toxic. Null or empty text is scored by the bias alone."""
        scaled_weights = self.weights * self.log_count_ratios

        def score(texts: Texts) -> pa.Array:
            features, offsets = self.vocabulary.present(texts)
            return pa.array(
                sigmoid(
                    self.bias
                    + segment_sums(scaled_weights[features], offsets, np.float64)
                )
            )

        return make_text_udf(score, "double", _PORTION_BYTES)(text)

    def score(self, docs: DataFrame) -> DataFrame:
        """Return ``doc_id, score`` for each input row, including duplicate rows and null ids."""
        return docs.select("doc_id", self.probability(col("text")).alias("score"))


def _document_frequencies(labelled: DataFrame, orders: tuple[int, ...]) -> DataFrame:
    """Count the ``clean`` and ``toxic`` examples that contain each n-gram hash."""

    def count_ngrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros((2, 1 << _HASH_BITS), np.int32)
        for batch in batches:
            for label in (0, 1):
                class_texts = Texts.of(
                    batch["text"].filter(batch["label"].to_numpy() == label)
                )
                for _, texts in class_texts.portions(_PORTION_BYTES):
                    hashes, offsets = texts.ngrams(orders, _HASH_BITS)
                    doc_hash_keys = distinct(
                        np.extract(
                            hashes != 0,
                            offsets_to_segment_ids(offsets) << _HASH_BITS | hashes,
                        )
                    )
                    np.add.at(
                        counts[label], doc_hash_keys % (1 << _HASH_BITS), np.int32(1)
                    )
        seen = np.flatnonzero(counts.any(axis=0))
        yield pa.record_batch(
            {"hash": seen, "clean": counts[0, seen], "toxic": counts[1, seen]}
        )

    partial_counts = labelled.select("text", "label").mapInArrow(
        count_ngrams, "hash long, clean int, toxic int"
    )
    return aggregate_by(
        partial_counts, ["hash"], clean="sum(clean)", toxic="sum(toxic)"
    )


def train_toxicity(
    labelled: DataFrame,
    orders: tuple[int, ...] = (3, 4, 5, 6, 7, 8),
    n_features: int = 2048,
    max_rows: int = 20_000,
    l1: float = 2e-4,
    l2: float = 1e-3,
) -> ToxicityModel:
    """Train a toxicity model on the ``doc_id, text, label`` rows from ``tables.build_labelled_examples``.

    The log-count ratios and feature selection (the top ``n_features`` n-grams by chi-square statistic) use all
    examples. The weights are fitted on a sample of at most ``max_rows``. Rows are not deduplicated. If either class
    is missing, every text is scored with the smoothed fraction of toxic examples, which is 0.5 for empty input.
    """
    n_clean, n_toxic = labelled.selectExpr(
        "count_if(label = 0)", "count_if(label = 1)"
    ).first()
    n_rows = n_clean + n_toxic
    doc_freq = "(toxic + clean)"
    chi_square = f"try_divide(pow(toxic * {n_clean}D - clean * {n_toxic}D, 2), {doc_freq} * ({n_rows}D - {doc_freq}))"
    top_ngrams = (
        _document_frequencies(labelled, orders)
        .orderBy(expr(chi_square).desc(), "hash")
        .limit(n_features)
    )
    hashes, clean_counts, toxic_counts = (
        column.to_numpy() for column in top_ngrams.toArrow().columns
    )
    vocabulary = Vocabulary.of(orders, hashes)
    log_count_ratios = np.log((toxic_counts + 1) / (n_toxic + 2)) - np.log(
        (clean_counts + 1) / (n_clean + 2)
    )

    bytes_per_row = len(hashes) // 8 + 1

    def pack_features(texts: Texts) -> pa.Array:
        features, offsets = vocabulary.present(texts)
        bits = np.zeros(len(texts) * bytes_per_row, np.uint8)
        np.add.at(
            bits,
            offsets_to_segment_ids(offsets) * bytes_per_row + features // 8,
            (128 >> features % 8).astype(np.uint8),
        )
        return to_blobs(bits, np.arange(len(offsets)) * bytes_per_row)

    features_col = make_text_udf(pack_features, "binary", _PORTION_BYTES)(
        col("text")
    ).alias("features")
    sample = collect_bounded_sample(
        labelled,
        n_rows,
        max_rows,
        lambda df: df.select("doc_id", "label", features_col),
    )
    packed = from_blobs(sample["features"], np.uint8)[0].reshape(-1, bytes_per_row)
    feature_matrix = np.unpackbits(packed, axis=1, count=len(hashes)).view(bool)
    bias, weights = fit_logistic(
        feature_matrix, sample["label"].to_numpy(), l1, l2, scales=log_count_ratios
    )
    return ToxicityModel(vocabulary, log_count_ratios, weights, bias)
