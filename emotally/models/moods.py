"""Topic modeling of recurring chat moods, each a distribution over emotes."""

from __future__ import annotations

from pyspark.ml.clustering import LDA
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array_join,
    col,
    collect_list,
    posexplode,
    sort_array,
    struct,
)

from emotally.functions.times import HOUR, period_start
from emotally.models.features import EmoteIndexer, count_hits_and_senders
from emotally.operators.joins import Lookup
from emotally.storage.scratch import checkpoint, empty_dataframe

MOODS_SCHEMA = (
    "channel string, window_start timestamp, mood int, share double, top_emotes string"
)

_DOCUMENTS_PER_TASK = 100_000


def infer_channel_moods(
    hits: DataFrame,
    moods: int = 6,
    window_seconds: int = HOUR,
    num_iterations: int = 10,
    describe_by: int = 5,
    seed: int = 0,
) -> DataFrame:
    """Return the ``share`` of each mood per channel and window, with the mood's ``top_emotes``.

    Uses latent Dirichlet allocation (LDA), treating each channel window as a document and each emote's
    distinct sender count as its term frequency. A window's shares sum to 1.
    """
    document_keys = ["channel", "window_start"]
    windowed = hits.withColumn("window_start", period_start("ts", window_seconds))
    counts = checkpoint(count_hits_and_senders(windowed, document_keys))
    indexer = EmoteIndexer(counts)
    if not indexer.size:
        return empty_dataframe(hits.sparkSession, MOODS_SCHEMA)
    documents = indexer.vectors(counts, document_keys, "senders")
    # Documents are small but expensive to process, so partition by row count rather than by size.
    num_partitions = max(
        hits.sparkSession.sparkContext.defaultParallelism,
        documents.count() // _DOCUMENTS_PER_TASK,
    )
    documents = checkpoint(documents.repartition(num_partitions, *document_keys))
    # Every iteration uses all documents, which allows a much higher learning rate than mini-batches would.
    estimator = LDA(
        k=moods,
        maxIter=num_iterations,
        subsamplingRate=1.0,
        learningOffset=0.1,
        seed=seed,
    )
    model = estimator.fit(documents)

    terms = model.describeTopics(describe_by).select(
        col("topic").alias("mood"), posexplode("termIndices").alias("place", "index")
    )
    top_emotes = array_join(
        sort_array(collect_list(struct("place", "emote")))["emote"], " "
    )
    descriptions = Lookup.of(
        indexer.named(terms).groupBy("mood").agg(top_emotes.alias("top_emotes"))
    )
    shares = posexplode(vector_to_array(col("topicDistribution"))).alias(
        "mood", "share"
    )
    return descriptions.join(
        model.transform(documents).select(*document_keys, shares), ["mood"]
    )
