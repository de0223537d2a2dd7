"""Five-stage pipeline that builds a training data mix from raw documents.

Each stage takes a SparkSession, the previous stage's output and the directory of the input tables.
Every stage processes the full text, preserves extra columns of any name, and returns no rows for empty input.
"""

from __future__ import annotations

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length, lit, struct

from emotally.llm.decontamination import LeakRule, flag_contaminated
from emotally.llm.line_dedup import remove_repeated_lines
from emotally.llm.mixing import cyclic_weights, plan_mix
from emotally.llm.near_duplicates import drop_near_duplicates
from emotally.llm.quality_rules import apply_quality_rules, train_ngram_model
from emotally.llm.queries import SOURCE_WEIGHTS, read_table
from emotally.session import create_session
from emotally.storage.scratch import materialize_to_parquet

LEAK_RULE = LeakRule(min_run=8)


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail the quality rules, including null and empty texts. Rules apply per row."""
    model = train_ngram_model(docs, read_table(spark, sf_dir, "labels"))
    return _unpack_rows(apply_quality_rules(_pack_rows(docs), model).filter("kept"))


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove previously seen lines and update ``n_chars``. Drop documents that become blank as a result."""
    deduped = remove_repeated_lines(_pack_rows(docs))
    result = _unpack_rows(
        deduped.filter((col("removed_lines") == 0) | col("text").rlike(r"\S"))
    )
    return (
        result.withColumn("n_chars", length("text").cast("long"))
        if "n_chars" in result.columns
        else result
    )


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove exact and near duplicates, keeping the row with the smallest id in each group."""
    return drop_near_duplicates(docs)


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop rows contaminated by a benchmark item. Null and empty texts are never flagged.

    A long verbatim match is enough, since line deduplication may have left less than half of the item.
    """
    flagged = flag_contaminated(
        _pack_rows(docs), read_table(spark, sf_dir, "benchmark"), LEAK_RULE
    )
    return _unpack_rows(flagged.filter("NOT contaminated"))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample or upsample each source, including null, to its weight. ``epoch`` numbers the repeats."""
    return plan_mix(docs, cyclic_weights(SOURCE_WEIGHTS)).documents()


STAGES = [
    ("quality_rules", keep_good_documents),
    ("line_dedup", drop_repeated_lines),
    ("minhash_near_dedup", drop_near_copies),
    ("benchmark_decontamination", drop_contaminated),
    ("source_mixing", mix_sources),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply the stages to ``documents``. Each result is written as Parquet and read again by the next."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialize_to_parquet(stage(spark, docs, sf_dir))
    return docs


def _pack_rows(docs: DataFrame) -> DataFrame:
    """Select the operator inputs and pack the rest into a ``row`` struct to avoid column name collisions."""
    return docs.select(
        "doc_id", "text", struct("*").withField("text", lit("")).alias("row")
    )


def _unpack_rows(docs: DataFrame) -> DataFrame:
    return docs.select(col("row").withField("text", col("text")).alias("row")).select(
        "row.*"
    )


if __name__ == "__main__":
    parser = argparse.ArgumentParser(description=run.__doc__)
    parser.add_argument("data", metavar="DATA", help="the folder of the tables")
    parser.add_argument("output", metavar="OUTPUT", help="a new folder for the mix")
    arguments = parser.parse_args()
    run(create_session("corpus pipeline"), arguments.data).write.parquet(
        arguments.output
    )
