"""Split decoded payloads into valid and rejected rows by ``status``."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, format_string, raise_error, when

from emotally.functions.payloads import STATUS_OK


def is_ok() -> Column:
    """Return a predicate that is true for valid decoded rows."""
    return col("status") == STATUS_OK


def evidence() -> Column:
    """Return the raw ``payload`` for invalid rows and null otherwise."""
    return when(~is_ok(), col("payload")).alias("payload")


def filter_valid_rows(
    decoded_df: DataFrame, id_column: str, strict: bool = False
) -> DataFrame:
    """Return the valid rows. If ``strict``, an invalid row fails the job, reporting its ID and status."""
    if not strict:
        return decoded_df.filter(is_ok())
    error_message = format_string(
        f"Unusable payload at {id_column} %s: %s", id_column, "status"
    )
    return decoded_df.filter(when(is_ok(), True).otherwise(raise_error(error_message)))


def get_rejected_rows(decoded_df: DataFrame, *columns: str) -> DataFrame:
    """Return the given columns of the invalid rows, with the rejection ``reason`` and raw ``payload``."""
    return decoded_df.filter(~is_ok()).select(
        *columns, col("status").alias("reason"), "payload"
    )
