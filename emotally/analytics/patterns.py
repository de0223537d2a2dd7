"""Emote co-occurrence within a message, and emote and text repetition across messages."""

from __future__ import annotations

import math
from fractions import Fraction

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    col,
    count,
    count_distinct,
    count_if,
    explode,
    expr,
    isnotnull,
    length,
    lit,
    ltrim,
    posexplode,
    shiftright,
    size,
    sort_array,
    when,
)

from emotally.functions import evaluate_once
from emotally.functions.text import before, digest
from emotally.functions.times import MINUTE, period_start
from emotally.operators.dictionary import Dictionary
from emotally.operators.joins import Lookup, hint_sort_merge
from emotally.operators.messages import MESSAGE_ORDER
from emotally.operators.sequences import IndexedRows, OrderedRows
from emotally.storage.scratch import checkpoint, checkpoint_with_aggregates

_RUN_BLOCK_BITS = 20


def baskets(messages: DataFrame, dictionary: Dictionary) -> DataFrame:
    """Return each message's sorted distinct emotes as ``basket``, dropping messages without emotes."""
    basket = evaluate_once(sort_array(array_distinct("emotes"))).alias("basket")
    return (
        dictionary.with_emotes(messages.select("message"))
        .select(basket)
        .filter("size(basket) > 0")
    )


def compute_pair_lift(emote_baskets: DataFrame) -> DataFrame:
    """Count the messages that contain each emote pair and compute the pair's ``lift``.

    Identical baskets are aggregated first. Pairs are generated within each basket, whose size is bounded
    by the dictionary, and pre-aggregated map-side. A self-pair counts the baskets containing that emote.
    """
    basket_suffix = F.slice("basket", col("place") + 1, size("basket"))
    cooccurrences = (
        emote_baskets.groupBy("basket")
        .count()
        .select("*", posexplode("basket").alias("place", "emote_a"))
        .withColumn("emote_b", explode(basket_suffix))
        .groupBy("emote_a", "emote_b")
        .agg(
            F.sum("count").alias("messages"),
            expr("sum(if(place = 0, count, 0)) AS leading"),
        )
    )
    counts, stats = checkpoint_with_aggregates(
        cooccurrences, baskets=expr("sum(if(emote_a = emote_b, leading, 0))")
    )
    pairs = counts.filter("emote_a != emote_b")
    for join_key in ("emote_a", "emote_b"):
        emote_counts = counts.filter("emote_a = emote_b").selectExpr(
            join_key, f"messages AS with_{join_key}"
        )
        pairs = pairs.join(hint_sort_merge(emote_counts), join_key)
    lift = expr("messages / with_emote_a / with_emote_b") * lit(stats["baskets"])
    return pairs.select("emote_a", "emote_b", "messages", lift.alias("lift"))


def find_frequent_itemsets(
    emote_baskets: DataFrame,
    min_messages: int = 3,
    min_support: Fraction = Fraction(1, 10_000),
) -> DataFrame:
    """Mine all frequent itemsets of two or more emotes using parallel FP-growth."""
    checkpointed, stats = checkpoint_with_aggregates(
        emote_baskets, baskets=count("*"), mixed=count_if(size("basket") > 1)
    )
    min_count = max(min_messages, math.ceil(stats["baskets"] * min_support))
    multi_emote_baskets = checkpointed.filter("size(basket) > 1")
    if min_count > stats["mixed"]:
        itemsets = multi_emote_baskets.limit(0).selectExpr(
            "basket AS items", "0L AS freq"
        )
    else:
        # FPGrowth takes a fraction and rounds it up to a count; subtracting 0.5 gives exactly min_count.
        fp_growth = FPGrowth(
            itemsCol="basket", minSupport=(min_count - 0.5) / stats["mixed"]
        )
        itemsets = fp_growth.fit(multi_emote_baskets).freqItemsets
    return itemsets.filter("size(items) > 1").selectExpr(
        "array_join(sort_array(items), ' ') AS emotes",
        "size(items) AS size",
        "freq AS messages",
    )


def find_emote_combos(
    messages: DataFrame, dictionary: Dictionary, min_messages: int = 3
) -> DataFrame:
    """Find and number each channel's runs of consecutive messages that contain only the same emote."""
    flagged = dictionary.flag(
        messages.withColumn("word", before(ltrim("message"), " ")), "word"
    )
    is_single_emote = expr(
        "is_emote AND size(array_remove(array_remove(split(message, ' '), word), '')) = 0"
    )
    labelled = flagged.withColumn("emote", when(is_single_emote, col("word"))).select(
        "channel",
        *MESSAGE_ORDER,
        "emote",
        when(isnotnull("emote"), col("sender")).alias("sender"),
    )
    runs = (
        IndexedRows(labelled, ["channel"], MESSAGE_ORDER)
        .label_runs("emote")
        .groupBy("channel", "run", "emote")
        .agg(
            F.min("ts").alias("first_ts"),
            F.max("ts").alias("last_ts"),
            count("*").alias("messages"),
            count_distinct("sender").alias("senders"),
        )
        .filter(col("messages") >= min_messages)
    )
    run_order = OrderedRows(["channel"], ["run"], shiftright("run", _RUN_BLOCK_BITS))
    return run_order.with_sum_before(checkpoint(runs), earlier=lit(1)).selectExpr(
        "channel",
        "earlier + 1 AS combo_no",
        "emote",
        "first_ts",
        "last_ts",
        "messages",
        "senders",
    )


def find_copy_paste_bursts(
    messages: DataFrame,
    dictionary: Dictionary,
    window_seconds: int = 5 * MINUTE,
    min_length: int = 20,
    min_senders: int = 3,
) -> DataFrame:
    """Find long messages repeated by several senders in one channel and window, and count their hits.

    Messages are grouped by hash, so only the texts that belong to a burst are fetched and shuffled.
    """
    long_messages = messages.filter(length("message") >= min_length)
    hashed = long_messages.withColumn("digest", evaluate_once(digest("message")))
    bursts = Lookup.of(
        hashed.groupBy(
            "channel",
            period_start("ts", window_seconds).alias("window_start"),
            "digest",
        )
        .agg(
            count("*").alias("messages"),
            count_distinct("sender").alias("senders"),
            F.min("ts").alias("first_ts"),
        )
        .filter(col("senders") >= min_senders)
    )
    texts = bursts.prefilter(hashed.select("digest", "message"), "digest").distinct()
    return (
        Lookup.of(dictionary.with_hit_count(texts))
        .join(bursts.rows, ["digest"])
        .withColumn("hits", expr("hits * messages"))
        .select(
            "channel",
            "window_start",
            "message",
            "messages",
            "senders",
            "first_ts",
            "hits",
        )
    )
