"""Column expressions composed of Spark built-ins, for both batch and streaming queries."""

from pyspark.sql import Column
from pyspark.sql.functions import array, col, explode

ColumnOrName = Column | str


def as_column(value: ColumnOrName) -> Column:
    """Convert a column name to a ``Column``, or return an existing ``Column`` unchanged."""
    return col(value) if isinstance(value, str) else value


def evaluate_once(expression: Column) -> Column:
    """Wrap ``expression`` in an optimizer barrier so downstream steps reuse its result.

    The optimizer inlines a regular column's expression at every reference in every filter. It does
    not inline through a generator, even one that produces a single row.
    """
    return explode(array(expression))
