"""URL allowlists and blocklists, applied with a sort-merge range join using only built-in functions.

All strings with a given prefix form a contiguous interval in sort order. A reversed host has its parent
domains as prefixes, so each rule maps to an interval of hosts and, within its host, an interval of paths.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    coalesce,
    col,
    concat,
    explode_outer,
    first,
    inline,
    last,
    length,
    lit,
    monotonically_increasing_id,
    reverse,
    spark_partition_id,
    split,
    struct,
    try_element_at,
    when,
    xxhash64,
)

from emotally.llm.urls import lower_ascii, url_host, url_path
from emotally.operators.joins import get_shuffle_partitions
from emotally.storage.scratch import materialize_to_parquet

VERDICTS = ("allow", "block")

_OPEN, _POINT, _CLOSE = 1, 0, -1
# 0xFF sorts after every valid UTF-8 byte, so appending it gives the upper bound of a prefix's interval.
_MAX_KEY_SUFFIX = b"\xff"


def apply_url_rules(
    pages: DataFrame, rules: DataFrame, default: str = "allow"
) -> DataFrame:
    """Add the ``host``, ``path``, best matching ``rule`` and ``verdict`` for each ``url``.

    ``rules`` has ``host``, ``path`` and ``verdict`` columns and may be as large as ``pages``. A rule matches
    URLs on its host or any subdomain whose path starts with the rule's path. Precedence goes to the longest
    host plus path, then the longer host, then "block". If no rule matches, ``rule`` is null and the verdict
    is ``default``.

    A null URL, or one without ``://``, has an empty host and path and matches no rule. A null rule path
    matches every path; rules without a host or a known verdict are ignored. Duplicate pages are preserved.
    Other columns pass through unless an output column overwrites them; they are shuffled, so select only
    those needed. URLs may be of any length. Empty ``pages`` yields no rows, and empty ``rules`` gives every
    page the default verdict.
    """
    if default not in VERDICTS:
        raise ValueError(
            f"The default verdict must be one of {VERDICTS}, not {default!r}."
        )
    rules = materialize_to_parquet(
        rules.filter(col("verdict").isin(*VERDICTS) & (col("host") != ""))
        .groupBy(
            lower_ascii(col("host")).alias("host"),
            coalesce("path", lit("")).alias("path"),
        )
        .agg(F.max("verdict").alias("verdict"))
    )
    host = url_host(col("url"))
    path = url_path(col("url"))
    parsed_pages = pages.select(
        struct("*").alias("page"), host.alias("host"), path.alias("path")
    )

    host_matches = find_matching_prefixes(
        _build_lookup_points(parsed_pages, _host_key(), xxhash64("path")),
        rules.select(_host_key().alias("key"), col("host").alias("value")).distinct(),
    )
    candidates = host_matches.select(
        "number", "point.*", explode_outer("stack").alias("rule_host")
    )
    rule_text = concat("host", "path")
    rule_priority = struct(
        length(rule_text), length("host"), rule_text.alias("rule"), "verdict"
    )
    path_matches = find_matching_prefixes(
        _build_lookup_points(candidates, _path_key("rule_host"), col("number")),
        rules.select(_path_key("host").alias("key"), rule_priority.alias("value")),
    )
    best_matches = path_matches.groupBy("point.number").agg(
        first("point").alias("point"),
        F.max(try_element_at("stack", lit(-1))).alias("best"),
    )
    page = (
        col("point.page")
        .withField("host", col("point.host"))
        .withField("path", col("point.path"))
        .withField("rule", col("best.rule"))
        .withField("verdict", coalesce("best.verdict", lit(default)))
    )
    return best_matches.select(page.alias("page")).select("page.*")


def find_matching_prefixes(points: DataFrame, prefixes: DataFrame) -> DataFrame:
    """Return each ``point`` with a unique ID, ``number``, and the ``stack`` of prefixes of its ``key``.

    ``prefixes`` must have distinct keys, each with a ``value``; a stack lists these values, shortest prefix
    first. The points and the endpoints of each prefix's interval are range-partitioned evenly. Skewed keys
    are split by the points' ``spread`` salt, then by input partition. A sweep line over each partition
    pushes a prefix where its interval opens and pops it where it closes. An interval that spans several
    partitions is reopened in each.
    """
    key = col("key").cast("binary")
    endpoints = [(key, _OPEN), (concat(key, lit(_MAX_KEY_SUFFIX)), _CLOSE)]
    events = points.select(
        key.alias("at"), lit(_POINT).alias("step"), "spread", "point"
    ).unionByName(
        prefixes.select(
            inline(
                array(
                    *(
                        struct(pos.alias("at"), lit(step).alias("step"))
                        for pos, step in endpoints
                    )
                )
            ),
            key.alias("prefix"),
            "value",
        ),
        allowMissingColumns=True,
    )
    sort_order = [col("at"), col("step").desc()]
    num_partitions = get_shuffle_partitions(points.sparkSession)
    partitioned_events = materialize_to_parquet(
        events.withColumn("origin", spark_partition_id())
        .repartitionByRange(num_partitions, *sort_order, "spread", "origin")
        .withColumns(
            {"range": spark_partition_id(), "number": monotonically_increasing_id()}
        )
    )
    reopen_events = (
        partitioned_events.filter(col("step") != _POINT)
        .groupBy(col("prefix").alias("at"), "value")
        .agg(F.min("range").alias("first"), F.max("range").alias("last"))
        .filter("first < last")
        .selectExpr(
            "at",
            f"{_OPEN} AS step",
            "value",
            "explode(sequence(first + 1, last)) AS range",
        )
    )
    events = partitioned_events.unionByName(reopen_events, allowMissingColumns=True)

    running_window = (
        Window.partitionBy("range")
        .orderBy(*sort_order)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    depth = F.sum("step").over(running_window).cast("int").alias("depth")
    max_depth = (
        events.filter(col("step") != _POINT)
        .select(depth)
        .agg(F.max("depth"))
        .first()[0]
        or 1
    )
    is_open = col("step") == _OPEN
    stack_slots = [
        last(
            when(is_open & (col("depth") == level), col("value")), ignorenulls=True
        ).over(running_window)
        for level in range(1, max_depth + 1)
    ]
    return (
        events.repartitionById(num_partitions, "range")
        .select("*", depth)
        .withColumn("stack", F.slice(array(*stack_slots), 1, col("depth")))
        .filter(col("step") == _POINT)
        .select("number", "point", "stack")
    )


def _build_lookup_points(df: DataFrame, key: Column, salt: Column) -> DataFrame:
    return df.select(key.alias("key"), salt.alias("spread"), struct("*").alias("point"))


def _host_key() -> Column:
    """Reverse the host's labels and append a dot, so ``com.example.`` prefixes all its subdomains' keys."""
    return concat(array_join(reverse(split("host", r"\.")), "."), lit("."))


def _path_key(host_col: str) -> Column:
    """Concatenate a rule's host and a path with ``?``, which neither can contain in a URL."""
    return concat(coalesce(host_col, lit("")), lit("?"), "path")
