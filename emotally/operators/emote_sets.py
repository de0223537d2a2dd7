"""Decode saved emote set responses and load the global emote dictionary from them."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    col,
    desc,
    explode,
    flatten,
    lit,
    posexplode,
    struct,
    transform,
    try_element_at,
    zip_with,
)

from emotally.errors import MissingDictionaryError
from emotally.functions.payloads import (
    all_present,
    decode_object,
    distinct_codes,
    payload_status,
)
from emotally.operators.dictionary import (
    INLINE_CODE_BYTES,
    INLINE_CODES,
    Dictionary,
    InlineDictionary,
    TableDictionary,
)
from emotally.operators.validation import filter_valid_rows, evidence

GLOBAL_SET = "0"
SET_FIELDS = "emoticon_sets: map<string, array<struct<code: string>>>"

_RECENT_REQUESTS = (16, 256)


def decode_sets(
    responses: DataFrame, set_ids: Sequence[str] | None = None
) -> DataFrame:
    """Decode the given sets from each response, defaulting to its ``requested_sets``.

    ``lists`` holds the codes for each of ``set_ids``. ``status`` is ``ok`` if the response contains all
    of them, each as an array whose entries all have a code. Other sets are ignored.
    """
    requested_ids = col("requested_sets") if set_ids is None else lit(list(set_ids))
    sets = col("document.emoticon_sets")
    code_lists = transform(
        "set_ids", lambda set_id: try_element_at(sets, set_id)["code"]
    )
    return (
        responses.withColumn("set_ids", requested_ids.cast("array<string>"))
        .withColumn("document", decode_object("payload", SET_FIELDS))
        .withColumn("lists", code_lists)
        .withColumn(
            "status", payload_status("payload", "document", col("lists"), "code")
        )
        .select("response_id", "fetched_at", "status", "set_ids", "lists", evidence())
    )


def explode_set_entries(decoded: DataFrame, strict: bool = False) -> DataFrame:
    """Explode each valid response into one row per code, in set order, with a zero-based ``position``.

    Duplicate and empty codes are kept. If ``strict``, an invalid response fails the job.
    """

    def tag_with_set_id(set_id: Column, codes: Column) -> Column:
        return transform(
            codes, lambda code: struct(set_id.alias("set_id"), code.alias("code"))
        )

    entries = flatten(zip_with("set_ids", "lists", tag_with_set_id))
    return (
        filter_valid_rows(decoded, "response_id", strict)
        .select("response_id", posexplode(entries).alias("position", "entry"))
        .select("response_id", "position", "entry.*")
    )


def extract_set_versions(responses: DataFrame, set_id: str | None = None) -> DataFrame:
    """Return one row per response and valid set in it, with the set's distinct, non-empty ``codes``.

    Includes all sets, requested or not, unless ``set_id`` is given.
    """
    if set_id is not None:
        responses = responses.filter(_may_contain_set(set_id))
    versions = (
        responses.withColumn("document", decode_object("payload", SET_FIELDS))
        .select("*", explode("document.emoticon_sets").alias("set_id", "entries"))
        .filter(all_present("entries.code"))
        .select(
            "set_id",
            "fetched_at",
            "response_id",
            distinct_codes("entries.code").alias("codes"),
        )
    )
    return versions if set_id is None else versions.filter(col("set_id") == set_id)


def latest_versions(versions: DataFrame) -> DataFrame:
    """Deduplicate ``extract_set_versions`` rows by set and fetch time, keeping the highest ``response_id``."""
    latest = F.max(struct("response_id", "codes")).alias("latest")
    keys = ["set_id", "fetched_at"]
    return versions.groupBy(*keys).agg(latest).select(*keys, "latest.*")


def get_latest_sets(versions: DataFrame) -> DataFrame:
    """Return the latest ``extract_set_versions`` row for each set, by ``fetched_at`` then ``response_id``."""
    latest = F.max(struct("fetched_at", "response_id", "codes")).alias("newest")
    return versions.groupBy("set_id").agg(latest).select("set_id", "newest.*")


@dataclass(frozen=True)
class SetResponse:
    """The latest response that contains a set.

    ``codes`` holds the set's distinct, non-empty codes with the response's id and fetch time.
    ``short_list`` holds the same codes if they are within the inline matching limits, otherwise None.
    """

    response_id: int
    fetched_micros: int
    codes: DataFrame
    short_list: list[str] | None


def find_latest_set_response(
    responses: DataFrame, set_id: str = GLOBAL_SET
) -> SetResponse:
    """Find the latest response that contains a set, or raise ``MissingDictionaryError``.

    Older windows are searched only if newer ones have no valid match, so few responses are usually decoded.
    """
    can_inline = (
        f"size(codes) <= {INLINE_CODES} "
        f"AND forall(codes, code -> octet_length(code) <= {INLINE_CODE_BYTES})"
    )
    for window_responses in _iter_lookback_windows(responses, set_id):
        versions = extract_set_versions(window_responses, set_id)
        latest = versions.orderBy(desc("fetched_at"), desc("response_id")).selectExpr(
            "response_id", "unix_micros(fetched_at)", f"if({can_inline}, codes, NULL)"
        )
        for response_id, fetched_micros, inline_codes in latest.take(1):
            selected = versions.filter(f"response_id = {response_id}")
            codes = selected.selectExpr(
                "explode(codes) AS code", "response_id", "fetched_at"
            )
            return SetResponse(response_id, fetched_micros, codes, inline_codes)
    raise MissingDictionaryError(f"No saved answer carries emote set {set_id!r}.")


def load_dictionary(responses: DataFrame, set_id: str = GLOBAL_SET) -> Dictionary:
    """Build a ``Dictionary`` of a set's codes from the latest response that contains it."""
    response = find_latest_set_response(responses, set_id)
    if response.short_list is None:
        return TableDictionary(response.codes)
    return InlineDictionary(responses.sparkSession, response.short_list)


def _iter_lookback_windows(responses: DataFrame, set_id: str) -> Iterator[DataFrame]:
    """Yield the responses since the last few requests for a set, then an older window, then the rest."""
    requests = responses.filter(array_contains("requested_sets", set_id)).select(
        "fetched_at"
    )
    remaining = responses
    for num_requests in _RECENT_REQUESTS:
        cutoff = (
            requests.orderBy(desc("fetched_at"))
            .limit(num_requests)
            .agg(F.min("fetched_at"))
        )
        is_recent = col("fetched_at") >= cutoff.scalar()
        yield remaining.filter(is_recent)
        remaining = responses.filter(~is_recent.eqNullSafe(True))
    yield remaining


def _may_contain_set(set_id: str) -> Column:
    """Build a cheap prefilter with no false negatives: a JSON key appears verbatim unless it uses an escape."""
    escape_prefix = "\\u003" if set_id.isascii() and set_id.isdigit() else "\\"
    return col("payload").contains(f'"{set_id}"') | col("payload").contains(
        escape_prefix
    )
