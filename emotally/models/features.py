"""Convert counts to MLlib feature vectors and fitted linear models to column expressions."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.linalg import VectorUDT
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, exp, expr, from_json, lit, to_json
from pyspark.sql.types import StructType

from emotally.operators.joins import Lookup
from emotally.operators.sequences import IndexedRows
from emotally.storage.scratch import checkpoint, checkpoint_with_aggregates


def count_hits_and_senders(hits: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Count ``hits`` and distinct ``senders`` per key and emote. Spam cannot inflate the sender count."""
    return (
        hits.groupBy(*keys, "emote", "sender")
        .count()
        .groupBy(*keys, "emote")
        .agg(F.sum("count").alias("hits"), count("*").alias("senders"))
    )


class EmoteIndexer:
    """Maps distinct emotes to zero-based indices in code point order, with no limit on vocabulary size."""

    def __init__(self, df: DataFrame) -> None:
        indexed_emotes = IndexedRows(df.select("emote").distinct(), [], ["emote"])
        self.numbering = Lookup.of(
            indexed_emotes.rows.select(col("index").cast("int"), "emote")
        )
        self.size = indexed_emotes.count

    def indexed(self, df: DataFrame) -> DataFrame:
        """Add the ``index`` of each row's emote."""
        return self.numbering.join(df, ["emote"])

    def named(self, df: DataFrame) -> DataFrame:
        """Add the ``emote`` for each row's index."""
        return self.numbering.join(df, ["index"])

    def vectors(self, df: DataFrame, keys: Sequence[str], value_expr: str) -> DataFrame:
        """Build one sparse ``features`` vector per key, holding ``value_expr`` at each emote's index."""
        entries = expr(
            f"sort_array(collect_list(struct(index, double({value_expr}) AS value)))"
        )
        # Spark has no expression that builds a sparse vector, but it can parse one from JSON.
        sparse_struct = expr(
            f"struct(struct(0 AS type, {self.size} AS size, entries.index AS indices, "
            "entries.value AS values) AS vector)"
        )
        vector = from_json(
            to_json(sparse_struct), StructType().add("vector", VectorUDT())
        )["vector"]
        grouped = self.indexed(df).groupBy(*keys).agg(entries.alias("entries"))
        return checkpoint(grouped.select(*keys, vector.alias("features")))


def fit_linear(
    estimator: LinearRegression | LogisticRegression,
    train_df: DataFrame,
    feature_cols: Sequence[str],
) -> Column:
    """Fit a linear model on numeric columns and return its linear predictor as a plain SQL expression."""
    assembler = VectorAssembler(inputCols=list(feature_cols), outputCol="features")
    model = estimator.fit(assembler.transform(train_df))
    weights = zip(feature_cols, model.coefficients.toArray().tolist(), strict=True)
    return sum((col(name) * weight for name, weight in weights), lit(model.intercept))


def add_logistic_scores(
    train_df: DataFrame,
    df: DataFrame,
    feature_cols: Sequence[str],
    output_col: str,
    regularisation: float,
) -> DataFrame:
    """Fit a weighted logistic regression on ``train_df`` and add its predicted probability to ``df``.

    ``train_df`` needs a boolean ``label`` and a ``weight``. If either class is missing, no model can be
    fitted and every row scores 0.5.
    """
    train_df, stats = checkpoint_with_aggregates(
        train_df.select(
            *feature_cols, col("label").cast("double"), col("weight").cast("double")
        ),
        mixed=F.min("label") < F.max("label"),
    )
    if not stats["mixed"]:
        return df.withColumn(output_col, lit(0.5))
    estimator = LogisticRegression(
        weightCol="weight", regParam=regularisation, maxIter=30, tol=1e-4
    )
    return df.withColumn(
        output_col, 1 / (1 + exp(-fit_linear(estimator, train_df, feature_cols)))
    )
