"""Strict decoding of saved JSON payloads."""

from __future__ import annotations

import uuid
from functools import cache

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_distinct,
    array_remove,
    coalesce,
    expr,
    forall,
    isnull,
    lit,
    when,
)
from pyspark.sql.types import ArrayType, DataType, MapType, StringType, StructType

from emotally.functions import ColumnOrName, evaluate_once

STATUS_OK = "ok"

_STRICT_JSON_OPTIONS = (
    "map('allowSingleQuotes', 'false', 'allowNonNumericNumbers', 'false', "
    "'columnNameOfCorruptRecord', 'irregular')"
)
# The field name is random so that a payload cannot spoof the sentinel.
_SENTINEL_FIELD = f"seal_{uuid.uuid4().hex}"

# Patterns for JSON tokens, and for numbers as Spark formats them when coercing them to strings.
_STRING_BODY_PATTERN = r'(?:[^"\\]++|\\.)*+'
_NUMBER_PATTERN = r"-?\d[\d.eE+-]*+"
_COERCED_NUMBER_PATTERN = r'\A(?:0|-?\d+\.\d+(?:E-?\d+)?|"?-?Infinity"?)\z'
# Private-use characters that mark each token's original type during fallback parsing.
_WAS_STRING, _WAS_NUMBER = "\ue000", "\ue001"
_TYPE_MARKER_PATTERN = (
    rf'(?s)\A[{_WAS_STRING}{_WAS_NUMBER}](.*)|"{_WAS_NUMBER}([^"]*)"|("){_WAS_STRING}'
)


def decode_object(payload: str, fields: str) -> Column:
    """Parse the ``payload`` column into a struct of ``fields``, or null if not a single valid JSON object.

    A value of the wrong type becomes null without affecting other values. A number in a string field
    keeps its original formatting, and duplicate keys resolve to the last value. Use the result as a
    top-level column in a ``select``.
    """
    return evaluate_once(expr(_build_decode_sql(payload, fields)))


@cache
def _build_decode_sql(payload: str, fields: str) -> str:
    """Build SQL with a single ``from_json`` as the fast path and a slower fallback for rare edge cases.

    The fallback is needed because ``from_json`` discards an entire array or map if one element is
    malformed, and reformats numbers.
    """
    schema = DataType.fromDDL(f"struct<{fields}>")
    marked_sql = f"""regexp_replace({payload}, r'"({_STRING_BODY_PATTERN})"', '"{_WAS_STRING}$1"')"""
    next_number_pattern = (
        rf'\G((?:"{_STRING_BODY_PATTERN}"|[^"\d-]++)*+)({_NUMBER_PATTERN})'
    )
    marked_sql = f"""regexp_replace({marked_sql}, r'{next_number_pattern}', '$1"{_WAS_NUMBER}$2"')"""
    per_field_sql = _build_let_sql(
        "marked",
        f"substr({marked_sql}, instr({payload}, '{{'))",
        _read("marked", schema),
    )
    fallback_sql = (
        f"if({_build_strict_parse_sql(payload)} IS NULL, NULL, {per_field_sql})"
    )
    fast_path_sql = (
        f"struct({', '.join(f'fast.{name} AS {name}' for name in schema.names)})"
    )
    result_sql = f"if(fast IS NULL OR {_build_ambiguity_check_sql('fast', schema)}, {fallback_sql}, {fast_path_sql})"
    return _build_let_sql("fast", _build_strict_parse_sql(payload, fields), result_sql)


def _build_strict_parse_sql(payload: str, *fields: str) -> str:
    """Build SQL that parses ``fields``, or yields null unless the payload is one object with valid types.

    ``from_json`` alone returns partial results for truncated input and ignores trailing content. To
    detect both, the payload is wrapped in an array whose only other element must be a trailing sentinel.
    """
    envelope = f"""concat('{{"{_SENTINEL_FIELD}":[', {payload}, ',{{"{_SENTINEL_FIELD}":true}}]}}')"""
    element_ddl = ", ".join([*fields, f"{_SENTINEL_FIELD}: boolean"])
    parsed = f"from_json({envelope}, '{_SENTINEL_FIELD} array<struct<{element_ddl}>>, irregular string', {_STRICT_JSON_OPTIONS})"
    elements = f"parsed.{_SENTINEL_FIELD}"
    is_valid = f"parsed.irregular IS NULL AND size({elements}) = 2 AND get({elements}, 1).{_SENTINEL_FIELD}"
    return _build_let_sql("parsed", parsed, f"if({is_valid}, {elements}[0], NULL)")


def _build_ambiguity_check_sql(value: str, data_type: DataType) -> str:
    """Build a SQL predicate that detects duplicate map keys or strings that may be coerced numbers."""
    var = f"{value.partition('.')[0]}_"
    match data_type:
        case StructType():
            return " OR ".join(
                _build_ambiguity_check_sql(f"{value}.{field.name}", field.dataType)
                for field in data_type
            )
        case ArrayType():
            return f"exists({value}, {var} -> {_build_ambiguity_check_sql(var, data_type.elementType)})"
        case MapType():
            has_duplicate_keys = (
                f"size(array_distinct(map_keys({value}))) < size({value})"
            )
            return f"{has_duplicate_keys} OR exists(map_values({value}), {var} -> {_build_ambiguity_check_sql(var, data_type.valueType)})"
        case StringType():
            return f"{value} RLIKE r'{_COERCED_NUMBER_PATTERN}'"
    return "false"


def _read(text: str, data_type: DataType) -> str:
    """Build SQL that parses type-marked JSON recursively, reading each level as strings so it never fails."""
    var = f"{text.partition('.')[0]}_"
    match data_type:
        case StructType():
            keys = {field.name: f"`{_WAS_STRING}{field.name}`" for field in data_type}
            schema = ", ".join(f"{key} string" for key in keys.values())
            fields = (
                f"{_read(f'{var}.{keys[name]}', data_type[name].dataType)} AS {name}"
                for name in keys
            )
            struct_sql = _build_let_sql(
                var, f"from_json({text}, '{schema}')", f"struct({', '.join(fields)})"
            )
            return f"if(startswith({text}, '{{'), {struct_sql}, NULL)"
        case ArrayType():
            return f"transform(from_json({text}, 'array<string>'), {var} -> {_read(var, data_type.elementType)})"
        case MapType():
            reversed_entries = (
                f"reverse(map_entries(from_json({text}, 'map<string, string>')))"
            )
            deduplicated = f"filter({var}, (entry, place) -> array_position({var}.key, entry.key) = place + 1)"
            entry = f"struct(substr({var}_.key, 2), {_read(f'{var}_.value', data_type.valueType)})"
            return _build_let_sql(
                var,
                reversed_entries,
                f"map_from_entries(transform({deduplicated}, {var}_ -> {entry}))",
            )
        case StringType():
            return f"regexp_replace({text}, r'{_TYPE_MARKER_PATTERN}', '$1$2$3')"
    return f"try_cast(regexp_extract({text}, r'\\A{_WAS_NUMBER}(.*)') AS {data_type.simpleString()})"


def _build_let_sql(name: str, value: str, body: str) -> str:
    """Build SQL that evaluates ``value`` once and binds it to ``name`` within ``body``."""
    return f"transform(array({value}), {name} -> {body})[0]"


def all_present(values: ColumnOrName) -> Column:
    """Check whether ``values`` is a non-null array with no null elements. Never returns null."""
    return coalesce(forall(values, lambda value: value.isNotNull()), lit(False))


def distinct_codes(codes: ColumnOrName) -> Column:
    """Deduplicate an array of codes and remove empty strings."""
    return array_remove(array_distinct(codes), "")


def payload_status(
    payload: ColumnOrName,
    document: ColumnOrName,
    required_lists: Column,
    value_name: str,
) -> Column:
    """Validate a payload and return ``ok`` or the first failure reason.

    ``required_lists`` is an array containing one array of required values per expected list. The
    reasons are ``no_payload``, ``not_json``, ``list_missing`` and ``<value_name>_missing``.
    """
    return (
        when(isnull(payload), "no_payload")
        .when(isnull(document), "not_json")
        .when(~all_present(required_lists), "list_missing")
        .when(~forall(required_lists, all_present), f"{value_name}_missing")
        .otherwise(STATUS_OK)
    )
