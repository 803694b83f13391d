"""Language identification for web pages by Bayesian fusion of text, markup and URL evidence.

    P(language | page)  ~  P(text | language) * P(declared language | language) * P(language | suffix, domain, host)

Only the text model needs labels. The reliability of language declarations and the language distribution of each suffix,
domain and host are estimated from the input pages by summing the text model's per-page probabilities.
"""

from collections.abc import Iterator, Mapping
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    lit,
    lower,
    nullif,
    regexp_extract,
    regexp_replace,
    trim,
)

from varloom.errors import InvalidInputError
from varloom.frames import with_columns, aggregate_by
from varloom.functions.text import literal_map, sql_literals
from varloom.llm.arrays import offsets_to_segment_ids, segment_sums, to_lists
from varloom.llm.scratch import checkpoint_table
from varloom.llm.texts import Texts, make_text_udf
from varloom.operators.joins import LookupTable, skew_join

UNDETERMINED = "und"
MAX_LANGUAGES = 256
_NGRAM_ORDERS = (3,)
_HASH_BITS = 16
_PORTION_BYTES = 1 << 18
_PSEUDOCOUNT = 0.1

# Primary language of selected country-code TLDs. This only seeds the TLD's prior; observed pages quickly outweigh it.
TLD_LANGUAGES = {
    "ar": "es",
    "at": "de",
    "au": "en",
    "br": "pt",
    "cn": "zh",
    "de": "de",
    "es": "es",
    "fr": "fr",
    "it": "it",
    "jp": "ja",
    "kr": "ko",
    "mx": "es",
    "nl": "nl",
    "pl": "pl",
    "pt": "pt",
    "ru": "ru",
    "se": "sv",
    "uk": "en",
}

_MARKUP_PATTERN = (
    r"(?is)<(script|style)\b.*?(?:</\1\s*>|\z)|<!--.*?(?:-->|\z)|<[^<>]*>|&#?\w+;"
)
_LANG_DECLARATION_PATTERNS = (
    r"""(?i)<html(?=\s)[^<>]*?[\s:]lang\s*=\s*["']?([a-z]{2,3})(?![a-z])""",
    r"""(?i)<meta(?=\s[^<>]*content-language)[^<>]*?\scontent\s*=\s*["']?([a-z]{2,3})(?![a-z])""",
)
_HOST_PATTERN = r"^\s*(?:[a-z][a-z0-9+.-]*:)?//(?:[^/?#@]*@)?([^/?#:\s]*[^/?#:\s.])"
# Registrable domain: the TLD, or a second-level suffix such as co.uk, plus the label before it.
_DOMAIN_PATTERN = r"(?:^|\.)([^.]+\.(?:(?:ac|co|com|edu|gov|net|org)\.[a-z]{2}|[^.]+))$"


@dataclass(frozen=True)
class TextModel:
    """Naive Bayes over hashed character trigrams: a row of log probabilities for each of the sorted ``languages``."""

    languages: list[str]
    log_probabilities: np.ndarray

    def log_likelihoods(self, text: Column) -> Column:
        """Return an array of per-language log-likelihoods, scaled so overlapping n-grams count each character once."""

        def score_texts(texts: Texts) -> pa.Array:
            hashes, offsets = texts.ngrams(_NGRAM_ORDERS, _HASH_BITS)
            sums = [
                segment_sums(row.take(hashes).sum(axis=0), offsets, np.float64)
                for row in self.log_probabilities
            ]
            return to_lists(
                np.column_stack(sums).ravel() / sum(_NGRAM_ORDERS),
                np.arange(len(offsets)) * len(sums),
            )

        return make_text_udf(score_texts, "array<double>", _PORTION_BYTES)(text)


def train_text_model(docs: DataFrame) -> TextModel:
    """Train on the ``text`` of rows with a non-null ``lang``. If there are none, the only language is ``und``."""
    labelled_df = docs.where("lang IS NOT NULL")
    languages = sorted(
        lang
        for (lang,) in labelled_df.select("lang").distinct().take(MAX_LANGUAGES + 1)
    ) or [UNDETERMINED]
    if len(languages) > MAX_LANGUAGES:
        raise InvalidInputError(
            f"the documents have more than {MAX_LANGUAGES} languages"
        )
    n_cells = len(languages) << _HASH_BITS

    def count_ngrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(n_cells, np.int64)
        for batch in batches:
            for rows, texts in Texts.of(batch["text"]).portions(_PORTION_BYTES):
                hashes, offsets = texts.ngrams(_NGRAM_ORDERS, _HASH_BITS)
                language_ids = batch["language"][rows].to_numpy()[
                    offsets_to_segment_ids(offsets)
                ]
                np.add.at(counts, (language_ids << _HASH_BITS | hashes).ravel(), 1)
        yield pa.record_batch({"cell": np.flatnonzero(counts), "n": counts[counts > 0]})

    indexed_df = labelled_df.selectExpr(
        "text",
        f"array_position(array({sql_literals(languages)}), lang) - 1 AS language",
    )
    cell_counts = aggregate_by(
        indexed_df.mapInArrow(count_ngrams, "cell long, n long"), ["cell"], n="sum(n)"
    ).toArrow()
    counts = np.bincount(
        cell_counts["cell"].to_numpy(), cell_counts["n"].to_numpy(), n_cells
    ).reshape(len(languages), -1)
    counts[:, 0] = 0
    smoothed = counts + _PSEUDOCOUNT
    # Give zero weight to n-grams unseen in every language, so they do not favour any of them.
    weights = np.log(smoothed / smoothed.sum(axis=1, keepdims=True)) * counts.any(
        axis=0
    )
    return TextModel(languages, weights.astype(np.float32))


def extract_page_features(pages: DataFrame, model: TextModel) -> DataFrame:
    """Extract the ``declared`` language, ``host``, ``domain``, ``suffix`` ('' if absent) and ``text_fit`` per page."""
    html = coalesce("html", lit(""))
    declarations = [
        nullif(regexp_extract(html, pattern, 1), lit(""))
        for pattern in _LANG_DECLARATION_PATTERNS
    ]
    features_df = pages.select(
        "page_id",
        lower(coalesce(*declarations, lit(""))).alias("declared"),
        regexp_extract(lower(coalesce("url", lit(""))), _HOST_PATTERN, 1).alias("host"),
        model.log_likelihoods(trim(regexp_replace(html, _MARKUP_PATTERN, " "))).alias(
            "text_fit"
        ),
    )
    is_domain_name = r"host RLIKE r'\.[^.]*[^.0-9][^.]*$'"
    return with_columns(
        features_df,
        domain=f"IF({is_domain_name}, regexp_extract(host, r'{_DOMAIN_PATTERN}'), host)",
        suffix=f"IF({is_domain_name}, substring_index(host, '.', -1), '')",
    )


def _with_softmax(df: DataFrame, output_col: str, logits_sql: str) -> DataFrame:
    softmax_df = with_columns(df, _logs=logits_sql, _top="array_max(_logs)")
    softmax_df = with_columns(
        softmax_df,
        _odds="transform(_logs, x -> exp(x - _top))",
        _sum="aggregate(_odds, 0D, (a, b) -> a + b)",
    )
    return with_columns(
        softmax_df, **{output_col: "transform(_odds, x -> x / _sum)"}
    ).drop("_logs", "_top", "_odds", "_sum")


def _smoothed_prior(level: str, child_level: str, prior: str, strength: float) -> str:
    """Build SQL for the language distribution of ``level`` excluding ``child_level``, smoothed towards ``prior``."""
    sibling_mass = f"zip_with({level}_mass, {child_level}_mass, (whole, part) -> greatest(whole - part, 0D))"
    return f"zip_with({sibling_mass}, {prior}, (n, p) -> (n + {strength}D * p) / ({level}_n - {child_level}_n + {strength}D))"


def identify_languages(
    pages: DataFrame,
    model: TextModel,
    strength: float = 5.0,
    trust: float = 0.8,
    suffix_languages: Mapping[str, str] = TLD_LANGUAGES,
) -> DataFrame:
    """Return ``page_id, lang, confidence, text_lang, declared_lang, host`` for each row of ``page_id, url, html``.

    Priors are hierarchical and leave-one-out: a page's prior is estimated from the other pages of its host, smoothed
    towards the other hosts of its domain, then the other domains of its suffix, then the suffix's default language.
    Each parent level has a pseudocount of ``strength`` pages. ``trust`` is the prior weight of a language declaration
    or a country suffix before any pages are observed.

    Missing evidence is ignored: null or empty ``html`` gives a null ``text_lang``, and a page without a parseable
    ``url`` gets a uniform prior. Ties are broken alphabetically. Duplicate rows are each counted and returned, and
    empty input gives empty output.
    """
    languages_sql = f"array({sql_literals(model.languages)})"
    n_languages = len(model.languages)

    def build_base_prior_sql(language: str) -> str:
        uniform_share = f"IF(array_contains({languages_sql}, {language}), {1 - trust}D, 1D) / {n_languages}"
        return f"transform({languages_sql}, name -> IF(name = {language}, {trust}D, 0D) + {uniform_share})"

    # Pages with uninformative text get zero weight, so they do not pull the estimates towards uniform.
    features_df = with_columns(
        extract_page_features(pages, model),
        page_n="DOUBLE(array_max(text_fit) > array_min(text_fit))",
    )
    evidence_df = checkpoint_table(
        with_columns(
            _with_softmax(features_df, "shares", "text_fit"),
            page_mass="transform(shares, p -> p * page_n)",
        )
    )

    def roll_up(df: DataFrame, child_level: str, level: str, *keys: str) -> DataFrame:
        mass_sums = ", ".join(
            f"sum({child_level}_mass[{i}])" for i in range(n_languages)
        )
        return aggregate_by(
            df,
            [level, *keys],
            **{
                f"{level}_n": f"sum({child_level}_n)",
                f"{level}_mass": f"array({mass_sums})",
            },
        )

    hosts_df = roll_up(
        evidence_df.where("host <> ''"), "page", "host", "domain", "suffix"
    )
    domains_df = roll_up(hosts_df, "host", "domain", "suffix")
    suffix_prior = build_base_prior_sql(
        f"try_element_at({literal_map({'': '', **suffix_languages})}, suffix)"
    )
    domains_df = skew_join(
        domains_df,
        with_columns(roll_up(domains_df, "domain", "suffix"), prior=suffix_prior),
        ["suffix"],
    )
    domains_df = with_columns(
        domains_df, prior=_smoothed_prior("suffix", "domain", "prior", strength)
    )
    hosts_df = skew_join(hosts_df, domains_df, ["domain", "suffix"])
    hosts_df = with_columns(
        hosts_df, prior=_smoothed_prior("domain", "host", "prior", strength)
    )
    host_priors = LookupTable(
        hosts_df.select("host", "host_n", "host_mass", "prior"), ["host"]
    )

    # Estimate P(declared | language). Codes have at most three letters, which bounds the unpartitioned window's size.
    declarations_df = roll_up(evidence_df.where("declared <> ''"), "page", "declared")
    totals = ", ".join(f"sum(declared_mass[{i}]) OVER ()" for i in range(n_languages))
    declarations_df = with_columns(
        declarations_df,
        totals=f"array({totals})",
        expected=build_base_prior_sql("declared"),
    )
    smoothed_probability = (
        f"(n + {strength}D * expected[i]) / (totals[i] + {strength}D)"
    )
    declared_log_likelihood = (
        f"transform(declared_mass, (n, i) -> ln({smoothed_probability}))"
    )
    declared_lookup = LookupTable(
        declarations_df.selectExpr(
            "declared", f"{declared_log_likelihood} AS declared_fit"
        ),
        ["declared"],
    )

    joined_df = host_priors.attach(
        evidence_df, "host_n", "host_mass", "prior", how="left"
    )
    joined_df = declared_lookup.attach(joined_df, "declared_fit", how="left")
    joined_df = with_columns(
        joined_df, prior=_smoothed_prior("host", "page", "prior", strength)
    )
    logits_sql = "transform(text_fit, (fit, i) -> fit + coalesce(declared_fit[i], 0D) + coalesce(ln(prior[i]), 0D))"

    def build_argmax_sql(scores_col: str) -> str:
        return f"element_at({languages_sql}, INT(array_position({scores_col}, array_max({scores_col}))))"

    return _with_softmax(joined_df, "posterior", logits_sql).selectExpr(
        "page_id",
        f"{build_argmax_sql('posterior')} AS lang",
        "array_max(posterior) AS confidence",
        f"IF(page_n > 0, {build_argmax_sql('text_fit')}, NULL) AS text_lang",
        "nullif(declared, '') AS declared_lang",
        "nullif(host, '') AS host",
    )
