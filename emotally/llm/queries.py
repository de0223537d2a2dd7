"""Queries that run each corpus operator on a full table, read from a directory of ``<table>.parquet`` files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, inline, lit, struct

from emotally.llm.decontamination import flag_contaminated
from emotally.llm.frames import in_fold
from emotally.llm.kernel_quality import score_quality, train_kernel_model
from emotally.llm.language_id import identify_languages, train_text_model
from emotally.llm.language_model import score_texts, train_language_model
from emotally.llm.line_dedup import remove_repeated_lines
from emotally.llm.mixing import cyclic_weights, plan_mix
from emotally.llm.near_duplicates import find_near_duplicates
from emotally.llm.quality_rules import apply_quality_rules, train_ngram_model
from emotally.llm.sentence_dedup import remove_repeated_spans
from emotally.llm.texts import limit_arrow_batches
from emotally.llm.url_rules import apply_url_rules

# Each rule is a (host, path, verdict) tuple.
URL_RULES = [
    ("net", "/", "block"),
    ("example.net", "/en/", "allow"),
    ("example.com", "/de/", "block"),
    ("org", "/fr/", "allow"),
]
SOURCE_WEIGHTS = (5, 2, 1)


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Limit the Arrow batch size and read ``documents``, ``labels``, ``pages`` or ``benchmark``."""
    limit_arrow_batches(spark)
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each page's verdict and matching rule from ``URL_RULES``. Unmatched pages are allowed."""
    pages = read_table(spark, data_dir, "pages").select("page_id", "url")
    rule_rows = inline(array(*(struct(*map(lit, rule)) for rule in URL_RULES)))
    rules = (
        spark.range(1, numPartitions=1)
        .select(rule_rows)
        .toDF("host", "path", "verdict")
    )
    return apply_url_rules(pages, rules).drop("url")


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's quality probability. A fifth of the labels are ``held_out`` for evaluation."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    held_out = in_fold(5, 0)
    model = train_kernel_model(
        docs, read_table(spark, data_dir, "labels").filter(~held_out)
    )
    scored = score_quality(docs, model, threshold=0.3)
    return scored.select("doc_id", held_out.alias("held_out"), "score", "predicted")


def page_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Identify each page's language, using a text model trained on the documents."""
    model = train_text_model(read_table(spark, data_dir, "documents"))
    pages = read_table(spark, data_dir, "pages").select("page_id", "url", "html")
    return identify_languages(pages, model).drop("url")


def contaminated_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag documents that contain at least half of a benchmark item, and report the match location."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    return flag_contaminated(docs, read_table(spark, data_dir, "benchmark")).drop(
        "text"
    )


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each document's log10 probability. A seventh of them are ``held_out`` from training."""
    docs = read_table(spark, data_dir, "documents")
    held_out = in_fold(7, 2)
    model = train_language_model(docs.filter(~held_out))
    train_tokens = lit(model.n_tokens).cast("long").alias("train_tokens")
    return score_texts(docs, model).select(
        "doc_id",
        held_out.alias("held_out"),
        "n_tokens",
        "n_known",
        train_tokens,
        "base_score",
        "score",
    )


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group near-duplicate documents, using five-word shingles and a Jaccard threshold of 0.75."""
    return find_near_duplicates(read_table(spark, data_dir, "documents"))


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's sampled word count in a corpus-sized mix weighted by ``SOURCE_WEIGHTS``."""
    return plan_mix(
        read_table(spark, data_dir, "documents"), cyclic_weights(SOURCE_WEIGHTS)
    ).report()


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's text counts and whether it passes the base rules and the n-gram classifier."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    model = train_ngram_model(docs, read_table(spark, data_dir, "labels"))
    return apply_quality_rules(docs, model).drop("text")


def texts_without_repeated_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate sentence spans across the documents, keeping the first occurrence."""
    return remove_repeated_spans(
        read_table(spark, data_dir, "documents").select("doc_id", "text")
    )


def texts_without_repeated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove lines that match an earlier line exactly or differ from it by one word."""
    return remove_repeated_lines(
        read_table(spark, data_dir, "documents").select("doc_id", "text")
    )
