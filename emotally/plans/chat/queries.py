"""Queries on raw lines and records, and on the messages, tokens and emote hits parsed from them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from emotally.analytics import quality
from emotally.analytics.vocabulary import vocabulary
from emotally.operators import messages
from emotally.operators.counts import sum_by_key, join_totals
from emotally.operators.dictionary import InlineDictionary
from emotally.plans.inputs import Inputs
from emotally.sources.brokers import CHAT_TOPIC, FolderBroker, to_lines, to_records
from emotally.storage.scratch import checkpoint, create_scratch_dir
from emotally.storage.sinks import FileSink

# A few words that are common in prose and tables.
COMMON_WORDS = ("the", "of", "and", "de", "|")


def keepalive_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the keep-alive pings that the chat server sent to each reader."""
    lines = Inputs(spark, data_dir).read("chat_lines")
    return messages.filter_keepalives(lines).select("line_id", "ts", "feed", "line")


def chat_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the raw lines classified as chat, unchanged."""
    lines = Inputs(spark, data_dir).read("chat_lines")
    return messages.filter_chat_lines(lines).select("line_id", "ts", "line")


def classify_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Break down hourly traffic into chat, keep-alive, other and missing lines."""
    return quality.summarize_traffic_by_kind(Inputs(spark, data_dir).read("chat_lines"))


def encode_topic_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode chat lines as the keyless binary records that are forwarded to the broker."""
    return to_records(
        messages.filter_chat_lines(Inputs(spark, data_dir).read("chat_lines")),
        CHAT_TOPIC,
    )


def decode_topic_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode the chat topic's non-null records into text lines, with their position and timestamp."""
    broker = FolderBroker(Inputs(spark, data_dir).path("chat_records"))
    return to_lines(broker.read(spark, CHAT_TOPIC).filter("record_value IS NOT NULL"))


def topic_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report missing, empty, resent and late records per topic partition."""
    return quality.summarize_topic_health(Inputs(spark, data_dir).read("chat_records"))


def strip_envelope(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each chat line's body: the channel and message, separated by a space."""
    chat_lines = messages.filter_chat_lines(Inputs(spark, data_dir).read("chat_lines"))
    return messages.strip_envelope(chat_lines).select("line_id", "ts", "body")


def parse_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each chat line into channel, sender and message."""
    return Inputs(spark, data_dir).messages.select(
        "line_id", "ts", "channel", "sender", "message"
    )


def rejected_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine malformed chat lines and return them with their rejection reasons."""
    chat_lines = messages.filter_chat_lines(Inputs(spark, data_dir).read("chat_lines"))
    sink = FileSink(create_scratch_dir(spark, "quarantine"))
    sink(messages.rejected_lines(chat_lines), messages.REJECTED_TABLE, "archive")
    schema = "line_id bigint, ts timestamp, line string, reason string"
    return sink.read(spark, messages.REJECTED_TABLE, schema)


def misparsed_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count messages whose parsed channel differs from their reader's channel, by cause."""
    inputs = Inputs(spark, data_dir)
    return quality.count_misparsed_messages(inputs.messages, inputs.dictionary)


def tokenize(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per message token, with its position."""
    tokens = messages.tokenize(Inputs(spark, data_dir).messages, positions=True)
    return tokens.select("line_id", "channel", "position", "token")


def token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the occurrences of each chat token and flag the emotes."""
    inputs = Inputs(spark, data_dir)
    return vocabulary(inputs.messages, inputs.dictionary)


def near_miss_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find tokens that fail to match an emote only because of case or trailing punctuation."""
    inputs = Inputs(spark, data_dir)
    return quality.find_near_miss_tokens(inputs.messages, inputs.dictionary)


def match_emotes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every occurrence of a global emote. All counts are derived from these hits."""
    inputs = Inputs(spark, data_dir)
    hits = inputs.dictionary.hits(inputs.messages, positions=True)
    return hits.select("line_id", "ts", "channel", "sender", "position", "emote")


def text_dictionary_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count common words in documents by source, using the same whole-word matching as for emotes."""
    documents = Inputs(spark, data_dir).read("documents")
    hits = InlineDictionary(spark, COMMON_WORDS).hits(documents, text="text")
    counts = checkpoint(
        hits.withColumnRenamed("emote", "word").groupBy("source", "word").count()
    )
    return join_totals(counts, sum_by_key(["word"], "count")(counts), "word_total")
