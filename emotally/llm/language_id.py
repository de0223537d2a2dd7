"""Language identification for web pages, by Bayesian fusion of text, markup and URL signals.

    P(language | page)  ~  P(text | language) * P(declared | language) * P(language | host)

The text model is naive Bayes over character trigrams. The other two factors are estimated from the
input pages, by summing the text model's posteriors (``beliefs``) per declared language and per host.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_contains,
    array_max,
    array_position,
    array_repeat,
    coalesce,
    col,
    create_map,
    element_at,
    exp,
    greatest,
    lit,
    log,
    lower,
    nullif,
    regexp_extract,
    regexp_replace,
    size,
    struct,
    substring_index,
    transform,
    trim,
    try_element_at,
    when,
    zip_with,
)

from emotally.llm.arrays import lists, counts_to_run_ids, records
from emotally.llm.frames import sum_over_partitions
from emotally.llm.texts import TextBatch, chunks, map_text_batches
from emotally.llm.urls import url_host
from emotally.operators.joins import Lookup
from emotally.storage.scratch import materialize_to_parquet

UNKNOWN_LANGUAGE = "und"

# Country-code TLDs whose primary language has a different code. Any other suffix maps to itself.
SUFFIX_LANGUAGES = {
    "ar": "es",
    "at": "de",
    "au": "en",
    "br": "pt",
    "ca": "en",
    "ch": "de",
    "cl": "es",
    "cn": "zh",
    "cz": "cs",
    "dk": "da",
    "gr": "el",
    "ie": "en",
    "jp": "ja",
    "kr": "ko",
    "mx": "es",
    "nz": "en",
    "se": "sv",
    "tw": "zh",
    "ua": "uk",
    "uk": "en",
    "us": "en",
    "vn": "vi",
}

_NGRAM_SIZE = 3
_BUCKET_BITS = 16
_BACKGROUND_NGRAMS = 1000
_HINT_CONFIDENCE = 0.9
_BOILERPLATE_PATTERN = (
    r"(?is)<!--.*?(?:-->|\z)|<(script|style|nav|footer|aside)\b.*?(?:</\1\s*>|\z)"
)
_MARKUP_PATTERN = r"<[^<>]*>|&#?\w+;"
_HTML_LANG_PATTERN = (
    r"""(?i)<html\b[^<>]*?[\s:]lang\s*=\s*["']?\s*([a-z]{2,3})(?![a-z])"""
)
_META_LANG_PATTERN = r"""(?i)<meta\b[^<>]*?content-language[^<>]*?content\s*=\s*["']?\s*([a-z]{2,3})(?![a-z])"""
_EVIDENCE_SCHEMA = "likelihoods array<double>, beliefs array<double>"


@dataclass(frozen=True)
class TextModel:
    """Naive Bayes model holding the per-language log probabilities of hashed character trigrams."""

    languages: list[str]
    log_probabilities: np.ndarray

    def evidence(self, texts: TextBatch) -> pa.Array:
        """Return each text's log ``likelihoods`` and posterior ``beliefs``; all 0 if it has no trigrams."""
        counts, buckets = texts.lower().character_grams(_NGRAM_SIZE, _BUCKET_BITS)
        row_ids = counts_to_run_ids(counts)
        sums = [
            np.bincount(row_ids, table.take(buckets), len(texts))
            for table in self.log_probabilities
        ]
        # Overlapping trigrams count each character three times.
        likelihoods = np.column_stack(sums) / _NGRAM_SIZE
        likelihoods -= likelihoods.max(axis=1, keepdims=True)
        beliefs = np.exp(likelihoods)
        beliefs *= ((counts > 0) / beliefs.sum(axis=1))[:, None]
        offsets = len(self.languages) * np.arange(len(texts) + 1)
        return records(
            likelihoods=lists(offsets, likelihoods.ravel()),
            beliefs=lists(offsets, beliefs.ravel()),
        )


def train_text_model(docs: DataFrame, label: str = "lang") -> TextModel:
    """Fit the trigram model on labelled documents. With no labels, its only class is ``UNKNOWN_LANGUAGE``."""
    labelled = docs.select(col(label).alias("language"), "text").dropna(
        subset="language"
    )
    languages = sorted(
        language for (language,) in labelled.select("language").distinct().collect()
    ) or [UNKNOWN_LANGUAGE]

    def accumulate(batch: pa.RecordBatch, sums: np.ndarray) -> None:
        for language in pc.unique(batch["language"]).to_pylist():
            texts = batch["text"].filter(pc.equal(batch["language"], language))
            for chunk in chunks(texts):
                _, buckets = (
                    TextBatch.of(texts[chunk])
                    .lower()
                    .character_grams(_NGRAM_SIZE, _BUCKET_BITS)
                )
                sums[languages.index(language)] += np.bincount(
                    buckets, minlength=2**_BUCKET_BITS
                )

    counts = sum_over_partitions(
        labelled, accumulate, (len(languages), 2**_BUCKET_BITS)
    ).round()
    background = counts.sum(axis=0) + 1
    smoothed = counts + _BACKGROUND_NGRAMS * background / background.sum()
    return TextModel(
        languages,
        np.log(smoothed / smoothed.sum(axis=1, keepdims=True)).astype(np.float32),
    )


def identify_languages(
    pages: DataFrame, model: TextModel, smoothing: float = 5.0
) -> DataFrame:
    """Replace each page's ``html`` with its predicted ``lang`` and posterior ``confidence``.

    Also adds the evidence columns ``text_lang``, ``declared_lang`` and ``host``. Priors are smoothed
    hierarchically: host towards domain, domain towards suffix, and suffix towards the global prior, with
    each parent weighted as ``smoothing`` pages. Each level excludes the counts of the child being
    estimated, and the host excludes the page, so a page never contributes to its own prior.

    Missing evidence is neutral: a page without text gets a null ``text_lang`` and is classified from the
    remaining signals, ultimately falling back to the global prior. Ties are broken alphabetically.
    Duplicate rows are each counted and preserved. Long pages are not truncated, and empty input returns
    no rows. Other columns pass through unless they have the same name as an output column.
    """
    languages = model.languages
    host = regexp_replace(url_host(col("url")), r"^.*@|:\d*$|\.$", "")
    evidence = materialize_to_parquet(
        pages.select(
            struct("*").dropFields("html").alias("page"),
            host.alias("host"),
            extract_declared_language(col("html")).alias("declared"),
            map_text_batches(
                model.evidence, _EVIDENCE_SCHEMA, extract_visible_text(col("html"))
            ).alias("text"),
        ).select("page", "host", "declared", "text.*")
    )
    codes = lit(languages)
    evidence = evidence.withColumn(
        "declaration", coalesce(array_position(codes, col("declared")), lit(0))
    )
    declaration_counts = np.zeros((len(languages) + 1, len(languages)))
    for declaration, beliefs in _sum_beliefs(
        evidence, ["declaration"], len(languages)
    ).collect():
        declaration_counts[declaration] = beliefs

    host_priors = _compute_host_priors(
        evidence, languages, declaration_counts.sum(axis=0), smoothing
    )
    prior = _apply_dirichlet_smoothing(
        col("host_beliefs"), col("beliefs"), col("parent"), smoothing
    )
    markup_probs = lit(_compute_declaration_likelihoods(declaration_counts).tolist())[
        col("declaration").cast("int")
    ]
    context_scores = zip_with(
        prior, markup_probs, lambda p_host, p_markup: log(p_host * p_markup)
    )
    log_odds = zip_with(
        "likelihoods",
        context_scores,
        lambda log_text, log_context: log_text + log_context,
    )
    scored = (
        host_priors.join(evidence, ["host"])
        .withColumn("odds", log_odds)
        .withColumn("best", array_max("odds"))
    )
    normaliser = aggregate("odds", lit(0.0), lambda acc, x: acc + exp(x - col("best")))

    def argmax_language(scores_col: str) -> Column:
        return element_at(
            codes, array_position(scores_col, array_max(scores_col)).cast("int")
        )

    page = (
        col("page")
        .withField("lang", argmax_language("odds"))
        .withField("confidence", F.round(1 / normaliser, 9))
        .withField(
            "text_lang", when(array_max("beliefs") > 0, argmax_language("beliefs"))
        )
        .withField("declared_lang", col("declared"))
        .withField("host", col("host"))
    )
    return scored.select(page.alias("page")).select("page.*")


def extract_visible_text(html: Column) -> Column:
    """Extract a page's text, stripping tags, scripts, styles, comments, navigation and footers."""
    stripped = regexp_replace(
        regexp_replace(html, _BOILERPLATE_PATTERN, " "), _MARKUP_PATTERN, " "
    )
    return trim(regexp_replace(stripped, r"\s{2,}", " "))


def extract_declared_language(html: Column) -> Column:
    """Return the primary language code from the ``html`` tag, falling back to a ``meta`` tag, then null."""
    matches = (
        nullif(regexp_extract(html, pattern, 1), lit(""))
        for pattern in (_HTML_LANG_PATTERN, _META_LANG_PATTERN)
    )
    return lower(coalesce(*matches))


def _compute_declaration_likelihoods(counts: np.ndarray) -> np.ndarray:
    """Estimate P(declaration | language) from pages declaring a known language. Row 0 (none) is neutral."""
    n_languages = counts.shape[1]
    smoothed = (
        counts[1:]
        + _HINT_CONFIDENCE * np.eye(n_languages)
        + (1 - _HINT_CONFIDENCE) / n_languages
    )
    return np.vstack([np.ones(n_languages), smoothed / smoothed.sum(axis=0)])


def _compute_host_priors(
    evidence: DataFrame,
    languages: list[str],
    global_counts: np.ndarray,
    smoothing: float,
) -> Lookup:
    """Build a lookup from ``host`` to its summed ``host_beliefs`` and the ``parent`` prior for smoothing."""
    n_languages = len(languages)
    parent_cols = {
        "domain": substring_index("host", ".", -2),
        "suffix": substring_index("host", ".", -1),
    }
    hosts = materialize_to_parquet(
        _sum_beliefs(evidence, ["host"], n_languages).withColumns(parent_cols)
    )
    domains = _sum_beliefs(hosts, ["suffix", "domain"], n_languages)

    suffix_map = create_map(
        *(lit(code) for pair in SUFFIX_LANGUAGES.items() for code in pair)
    )
    suffix_lang = coalesce(try_element_at(suffix_map, col("suffix")), "suffix")
    hint_weight = when(
        array_contains(lit(languages), suffix_lang), _HINT_CONFIDENCE
    ).otherwise(0.0)
    global_prior = _apply_dirichlet_smoothing(
        lit(global_counts.tolist()),
        col("beliefs"),
        lit([1 / n_languages] * n_languages),
        smoothing,
    )
    one_hot = transform(
        lit(languages), lambda language: (language == suffix_lang).cast("double")
    )
    root_prior = zip_with(
        global_prior,
        one_hot,
        lambda p, hint: (1 - hint_weight) * p + hint_weight * hint,
    )
    priors = _sum_beliefs(hosts, ["suffix"], n_languages).withColumn(
        "parent", root_prior
    )
    for level, join_key in ((domains, "suffix"), (hosts, "domain")):
        parent_lookup = Lookup.of(
            priors.select(join_key, col("beliefs").alias("above"), "parent")
        )
        parent_prior = _apply_dirichlet_smoothing(
            col("above"), col("beliefs"), col("parent"), smoothing
        )
        priors = parent_lookup.join(level, [join_key]).withColumn(
            "parent", parent_prior
        )
    return Lookup.of(
        priors.select("host", col("beliefs").alias("host_beliefs"), "parent")
    )


def _sum_beliefs(df: DataFrame, keys: list[str], n_languages: int) -> DataFrame:
    sums = (F.sum(col("beliefs")[i]) for i in range(n_languages))
    return df.groupBy(*keys).agg(array(*sums).alias("beliefs"))


def _apply_dirichlet_smoothing(
    counts: Column, held_out: Column, prior: Column, weight: float
) -> Column:
    """Return the Dirichlet posterior mean of ``counts`` minus ``held_out``, smoothed towards ``prior``."""
    remaining = zip_with(
        counts, held_out, lambda count, excluded: greatest(count - excluded, lit(0.0))
    )
    total = aggregate(remaining, lit(float(weight)), lambda acc, count: acc + count)
    smoothed = zip_with(remaining, prior, lambda count, p: count + weight * p)
    return zip_with(
        smoothed, array_repeat(total, size(prior)), lambda count, denom: count / denom
    )
