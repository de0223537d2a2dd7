"""Tests that evaluate models against simple baselines on held-out data, and on synthetic chat data."""

import hashlib
import random
import subprocess
import sys
from itertools import chain

import numpy as np
import pandas as pd
import pytest
from pyspark import cloudpickle
from pyspark.sql import functions as F
from pyspark.sql.functions import sort_array

from emotally.models.categories import predict_categories
from emotally.models.embeddings import (
    count_context_words,
    embed_emotes,
    find_similar_emotes,
)
from emotally.models.features import EmoteIndexer
from emotally.models.forecast import forecast_volume
from emotally.models.moods import infer_channel_moods
from emotally.models.profiles import (
    _make_block_search,
    find_nearest_channels,
    cluster_channels,
)
from emotally.models.recommendations import suggest_emotes
from emotally.operators.joins import Lookup
from emotally.plans.inputs import Inputs
from emotally.plans.learning import queries
from tests.compare import run_expected_sql, physical_plan, rows
from tests.samples import at, make_df

HITS_SCHEMA = "channel string, sender string, ts timestamp, emote string"


@pytest.fixture(scope="module")
def hits(large_data_dir):
    return run_expected_sql("match_emotes", large_data_dir).to_pandas()


@pytest.fixture(scope="module")
def mixes(hits):
    counts = pd.crosstab(hits.channel, hits.emote)
    return counts[counts.sum(axis=1) >= 20]


def table(df):
    return df.toArrow().to_pandas()


def make_synthetic_hits(spark, emotes_by_channel):
    hit_rows = [
        (channel, "ann", at(0), emote)
        for channel, emotes in emotes_by_channel.items()
        for emote in emotes
    ]
    return make_df(spark, HITS_SCHEMA, hit_rows)


def area_under_roc(scores, is_positive):
    n_pos = is_positive.sum()
    n_neg = (~is_positive).sum()
    assert min(n_pos, n_neg) >= 100
    return (scores.rank()[is_positive].sum() - n_pos * (n_pos + 1) / 2) / (
        n_pos * n_neg
    )


@pytest.mark.parametrize(
    ("block", "quality"), [(1024, 0.999999), (64, 0.98), (16, 0.9)]
)
def test_approximate_nearest_neighbours_are_close_to_exact(
    spark, large_data_dir, mixes, block, quality
):
    unit_vectors = mixes.div(np.linalg.norm(mixes, axis=1), axis=0)
    cosines = unit_vectors @ unit_vectors.T
    result = find_nearest_channels(Inputs(spark, large_data_dir).hits, block=block)
    assert "SinglePartition" not in physical_plan(result)
    actual = table(result).sort_values(["channel", "rank"])

    ranks = actual.groupby("channel")["rank"].agg(tuple)
    assert ranks.to_dict() == dict.fromkeys(mixes.index, (1, 2, 3, 4, 5))
    assert not actual.duplicated(["channel", "neighbour"]).any()
    assert (actual.channel != actual.neighbour).all()
    assert actual.groupby("channel").cosine.is_monotonic_decreasing.all()
    assert np.allclose(
        actual.cosine,
        [cosines.at[row.channel, row.neighbour] for row in actual.itertuples()],
    )
    assert actual.cosine.sum() >= quality * np.sort(cosines, axis=1)[:, -6:-1].sum()


def test_search_task_unpickles_on_worker_without_package_installed(tmp_path):
    script = "import pickle, sys; sys.modules['emotally'] = None; pickle.load(sys.stdin.buffer)"
    pickled_task = cloudpickle.dumps(_make_block_search(size=5))
    subprocess.run(
        [sys.executable, "-c", script],
        input=pickled_task,
        cwd=tmp_path,
        check=True,
        timeout=120,
    )


def test_zero_similarity_neighbours_are_returned_when_channels_are_few(spark):
    actual = find_nearest_channels(
        make_synthetic_hits(spark, {"a": "x" * 20, "b": "y" * 20, "quiet": "x" * 19})
    )
    assert rows(actual) == [("a", "b", 0.0, 1), ("b", "a", 0.0, 1)]


def test_channels_are_assigned_to_nearest_centroid(spark, large_data_dir, mixes):
    actual = (
        table(queries.channel_style_clusters(spark, large_data_dir))
        .set_index("channel")
        .loc[mixes.index]
    )
    profiles = np.sqrt(mixes.div(mixes.sum(axis=1), axis=0))
    centroids = profiles.groupby(actual.cluster).mean()
    distances = np.linalg.norm(
        profiles.to_numpy()[:, None] - centroids.to_numpy(), axis=2
    )
    assert list(centroids.index) == list(range(8))
    assert (actual.hits == mixes.sum(axis=1)).all()
    assert np.allclose(
        actual.distance, distances[np.arange(len(actual)), actual.cluster]
    )
    assert (distances.argmin(axis=1) == actual.cluster).mean() >= 0.95


@pytest.mark.parametrize("distinct", [1, 3, 8, 9])
def test_identical_profiles_share_cluster_and_no_cluster_is_empty(spark, distinct):
    channel_emotes = {
        f"{i}-{scale}": ("x" * i + "y" * (20 - i)) * scale
        for i in range(distinct)
        for scale in (1, 3)
    }
    actual = table(cluster_channels(make_synthetic_hits(spark, channel_emotes)))
    assert actual.cluster.nunique() == min(distinct, 8)
    assert (actual.groupby(actual.channel.str[0]).cluster.nunique() == 1).all()


def test_recommendations_beat_popularity_baseline(spark, large_data_dir, hits):
    usage = hits.dropna(subset="sender")
    is_train = usage.ts < hits.ts.max() - pd.Timedelta(hours=1)
    history = usage[is_train].groupby("sender").emote.agg(set).to_dict()
    held_out = set(zip(usage[~is_train].sender, usage[~is_train].emote, strict=True))
    popular = (
        usage[is_train]
        .groupby("emote")
        .sender.nunique()
        .sort_values(ascending=False, kind="stable")
        .index
    )
    baseline = {
        (s, emote)
        for s, used in history.items()
        for emote in [e for e in popular if e not in used][:5]
    }

    actual = table(queries.emote_recommendations(spark, large_data_dir)).sort_values(
        ["sender", "rank"]
    )
    recommended = set(zip(actual.sender, actual.emote, strict=True))
    assert len(actual) == len(recommended) == len(baseline)
    assert not any(emote in history[sender] for sender, emote in recommended)
    assert actual.groupby("sender").score.is_monotonic_decreasing.all()
    assert len(recommended & held_out) > 1.2 * len(baseline & held_out)


def test_recommends_only_unused_emotes(spark):
    usage = make_df(
        spark, "sender string, emote string", [("all", "x"), ("all", "y"), ("one", "x")]
    )
    assert rows(suggest_emotes(usage).drop("score")) == [("one", 1, "y")]


def assert_suggestions_match_brute_force(spark, usage_rows):
    usage = pd.crosstab(*map(np.array, zip(*usage_rows, strict=True)))
    cooccurrence = (usage.T @ usage).mask(np.eye(usage.shape[1], dtype=bool), 50)
    affinity = cooccurrence.div(cooccurrence.sum(axis=1), axis=0)
    raw_scores = usage @ affinity + np.outer(
        usage @ np.diag(affinity), usage.sum() / len(usage_rows)
    )
    scores = raw_scores.div(usage.sum(axis=1), axis=0).round(12).mask(usage > 0)
    expected = [
        (sender, rank, emote, pytest.approx(score, abs=1e-11))
        for sender, sender_scores in scores.iterrows()
        for rank, (emote, score) in enumerate(
            sender_scores.dropna().nlargest(5).items(), 1
        )
    ]
    assert (
        rows(suggest_emotes(make_df(spark, "sender string, emote string", usage_rows)))
        == expected
    )


def test_rarest_cooccurring_emote_is_scored(spark):
    heavy_users = [(name, f"e{i:02}") for name in ("ann", "bob") for i in range(60)]
    light_users = [
        ("cat", "e00"),
        ("cat", "rare"),
        *((f"fan{i}", f"alone{i}") for i in range(8)),
    ]
    assert_suggestions_match_brute_force(spark, heavy_users + light_users)


def test_counts_all_pairs_for_sender_with_many_emotes(spark):
    bot_rows = [("bot", f"e{i:03}") for i in range(150)]
    user_rows = [(f"fan{i:03}", f"e{i % 140:03}") for i in range(600)]
    assert_suggestions_match_brute_force(spark, bot_rows + user_rows)


def test_recommendations_are_exact_across_sender_and_emote_blocks(
    spark, each_join_strategy
):
    rng = random.Random(1)
    user_rows = [
        (f"fan{i:04}", f"e{(i + e) % 600:03}")
        for i in range(4000)
        for e in rng.sample(range(40), 9)
    ]
    isolated_rows = [(f"loner{i}", f"alone{i}") for i in range(3)]
    assert_suggestions_match_brute_force(spark, user_rows + isolated_rows)


def test_recommendations_use_code_point_order_when_popular_emotes_are_exhausted(spark):
    bot_rows = [(name, f"e{i:03}") for name in ("bot1", "bot2") for i in range(254)]
    isolated_rows = [
        (f"loner{i}", code) for i, code in enumerate("\U0001f600\uff5e\xe9zaB")
    ]
    assert_suggestions_match_brute_force(spark, bot_rows + isolated_rows)


def get_output_row_counts(node):
    """Yield numOutputRows for each node in an executed plan that reports it."""
    if node.metrics().contains("numOutputRows"):
        yield node.metrics().apply("numOutputRows").value()
    if node.nodeName() == "AdaptiveSparkPlan":
        yield from get_output_row_counts(node.executedPlan())
    elif node.nodeName().endswith("QueryStage"):
        yield from get_output_row_counts(node.plan())
    for i in range(node.children().size()):
        yield from get_output_row_counts(node.children().apply(i))


def test_scoring_avoids_sender_emote_cross_product(spark):
    n_senders, n_emotes = 2000, 200
    usage = spark.range(n_senders).selectExpr(
        "string(id) AS sender", f"string(id % {n_emotes}) AS emote"
    )
    result = suggest_emotes(
        usage.union(spark.range(n_emotes).selectExpr("'bot'", "string(id)"))
    )
    assert len(result.collect()) == 5 * n_senders
    assert (
        5 * n_senders
        <= max(get_output_row_counts(result._jdf.queryExecution().executedPlan()))
        < n_senders * n_emotes / 4
    )


def test_recommendations_follow_sender_group_with_thousands_of_emotes(spark):
    senders = spark.range(9000).selectExpr(
        "string(id) AS sender", "id div 9 AS circle", "id % 3 AS lacks"
    )
    usage = senders.selectExpr("*", "explode(sequence(0, 2)) AS nth").where(
        "nth != lacks"
    )
    bot_usage = spark.range(3000).selectExpr("'bot'", "string(id)")
    actual = suggest_emotes(
        usage.selectExpr("sender", "string(3 * circle + nth) AS emote").union(
            bot_usage
        ),
        size=1,
    )
    expected = senders.selectExpr("sender", "string(3 * circle + lacks)")
    assert rows(actual.select("sender", "emote")) == rows(expected)


def test_emote_indexer_handles_large_vocabulary(spark):
    indexer = EmoteIndexer(
        spark.range(120_000).selectExpr("lpad(string(id), 6, '0') AS emote")
    )
    assert (
        indexer.size
        == indexer.numbering.rows.where("int(emote) = index").count()
        == 120_000
    )


def test_forecast_does_not_materialize_empty_windows_across_long_gaps(spark):
    hit_rows = [
        (f"room{i}", "ann", at(seconds), "x")
        for i in range(300)
        for seconds in [-(10**9)] * 20 + [0]
    ]
    result = table(forecast_volume(make_df(spark, HITS_SCHEMA, hit_rows)))
    assert (
        len(result) == 300 * 6
        and result.actual.sum() == 300
        and result.forecast.between(0, 0.01).all()
    )


def test_forecast_beats_persistence_baseline(spark, large_data_dir, hits):
    counts = pd.crosstab(hits.channel, hits.ts.dt.floor("10min"))
    counts = counts[counts.iloc[:, :-6].sum(axis=1) >= 20]
    result = table(queries.emote_volume_forecast(spark, large_data_dir))
    actual = result.pivot(index="channel", columns="window_start", values="actual")
    assert actual.to_dict() == counts.iloc[:, -6:].to_dict()
    assert (result.forecast >= 0).all()
    baseline_msle = (np.log1p(counts).diff(axis=1).iloc[:, -6:] ** 2).to_numpy().mean()
    assert (
        (np.log1p(result.forecast) - np.log1p(result.actual)) ** 2
    ).mean() <= 0.75 * baseline_msle


def test_forecast_has_no_leakage_from_target_window(spark):
    rng = random.Random(1)
    history = [
        (rng.choice("abc"), "ann", at(rng.randrange(9000)), "x") for _ in range(400)
    ]
    spike = [("a", "ann", at(8000), "x")] * 300
    baseline, with_spike = (
        table(
            forecast_volume(make_df(spark, HITS_SCHEMA, hit_rows)).orderBy(
                "channel", "window_start"
            )
        )
        for hit_rows in (history, history + spike)
    )
    unaffected = (baseline.channel != "a") | (baseline.window_start <= at(8000))
    assert (np.isclose(baseline.forecast, with_spike.forecast) == unaffected).all()


def test_classifier_beats_majority_class_baseline(spark, large_data_dir, mixes):
    sql = """
        SELECT channel, first(game_id ORDER BY listed DESC, game_id)
        FROM (SELECT channel, game_id, count(*) AS listed FROM result WHERE game_id <> '' GROUP BY ALL)
        GROUP BY channel"""
    labels = pd.Series(dict(rows(run_expected_sql("merge_pages", large_data_dir, sql))))
    labels = labels[labels.index.isin(mixes.index)]
    held_out = np.array(
        [hashlib.md5(name.encode()).hexdigest()[0] in "0123" for name in labels.index]
    )
    predictions = table(queries.category_classifier(spark, large_data_dir))
    assert (
        dict(zip(predictions.channel, predictions.game_id, strict=True))
        == labels[held_out].to_dict()
    )
    assert predictions.predicted_game_id.isin(labels[~held_out]).all()
    baseline_error = (predictions.game_id != labels[~held_out].mode()[0]).mean()
    assert (
        predictions.game_id != predictions.predicted_game_id
    ).mean() <= 0.5 * baseline_error


def test_held_out_label_is_never_predicted(spark):
    # The hash-based split puts "a" in the held-out set and "b" in the training set.
    hits_df = make_synthetic_hits(spark, {"a": "x" * 20, "b": "y" * 20})
    labels = make_df(
        spark, "channel string, game_id string", [("a", "secret"), ("b", "known")]
    )
    assert rows(predict_categories(hits_df, labels)) == [("a", "secret", "known")]
    assert rows(predict_categories(hits_df, labels.where("channel = 'a'"))) == [
        ("a", "secret", None)
    ]


def test_dropped_channels_score_above_retained_channels(spark, large_data_dir):
    sql = """
        SELECT now.collector_id, now.snapshot_ts, now.channel, NOT list_contains(channels, now.channel)
        FROM result AS now
        JOIN (
            SELECT collector_id, snapshot_ts AS next_ts, list(channel) AS channels
            FROM result WHERE rank <= 100 GROUP BY ALL
        ) USING (collector_id, next_ts)
        WHERE rank <= 100 AND snapshot_ts >= (SELECT max(next_ts) FROM result) - INTERVAL 1 HOUR"""
    result = queries.roster_drop_prediction(spark, large_data_dir).toArrow()
    expected = run_expected_sql("ranked_listings", large_data_dir, sql)
    assert rows(result.drop_columns("probability")) == rows(expected)
    predictions = result.to_pandas()
    assert predictions.probability.between(0, 1).all()
    assert area_under_roc(predictions.probability, predictions.dropped) >= 0.9


def test_unlisted_emotes_score_above_ordinary_words(spark, large_data_dir):
    sql = "SELECT token, count FROM result WHERE count >= 5 AND NOT is_emote"
    expected = run_expected_sql("token_counts", large_data_dir, sql)
    result = queries.unlisted_emote_discovery(spark, large_data_dir).toArrow()
    assert rows(result.select(["token", "count"])) == rows(expected)
    predictions = result.to_pandas()
    catalog = run_expected_sql("load_full_catalog_job", large_data_dir)[
        "code"
    ].to_pylist()
    assert (predictions.in_catalog == predictions.token.isin(catalog)).all()
    assert predictions.score.between(0, 1).all()
    assert area_under_roc(predictions.score, predictions.in_catalog) >= 0.95


def test_emotes_with_shared_context_have_similar_embeddings(spark):
    rng = random.Random(2)
    groups = {
        mood: [f"{mood}{i}" for i in range(4)] for mood in ("Glad", "Sad", "Cross")
    }
    texts = [
        f"the {mood.lower()}{rng.randrange(12)} {rng.choice(codes)} {mood.lower()}{rng.randrange(12)}"
        for mood, codes in groups.items()
        for _ in range(400)
    ]
    catalog = Lookup.of(make_df(spark, "emote string", zip(chain(*groups.values()))))
    vectors = embed_emotes(
        count_context_words(
            make_df(spark, "message string", zip([*texts, "", "Sad0"])), catalog
        )
    )
    assert np.allclose([np.linalg.norm(row[-1]) for row in rows(vectors)], [1] * 12)
    assert [
        emote for emote, _ in rows(find_similar_emotes(vectors, "Sad0", 3))
    ] == groups["Sad"][1:]


def test_embeddings_cover_all_used_emotes_and_are_null_only_without_context(
    spark, data_dir
):
    embeddings = rows(queries.emote_embeddings(spark, data_dir))
    used_emotes = run_expected_sql(
        "full_catalog_counts", data_dir, "SELECT DISTINCT emote FROM result"
    )
    assert [row[:1] for row in embeddings] == rows(used_emotes)
    assert all(
        (support > 0) == (vector is not None) for _, support, vector in embeddings
    )


def test_embedding_neighbours_are_stable_across_data_splits(spark, large_data_dir):
    inputs = Inputs(spark, large_data_dir)
    counts = (
        count_context_words(inputs.messages.where(f"line_id % 2 = {i}"), inputs.catalog)
        for i in range(2)
    )
    splits = [
        dict(rows(embed_emotes(df).where("support > 0").drop("support")))
        for df in counts
    ]
    emotes = sorted(splits[0].keys() & splits[1].keys() & set(inputs.dictionary.codes))
    matrices = (np.array([split[emote] for emote in emotes]) for split in splits)
    first, second = (
        np.argsort(-vectors @ vectors.T, axis=1)[:, 1:11] for vectors in matrices
    )
    overlap = np.mean(
        [len(set(a) & set(b)) / 10 for a, b in zip(first, second, strict=True)]
    )
    assert overlap > 8 * (10 / len(emotes))


def test_detects_channel_mood_change(spark):
    rng = random.Random(3)
    hit_rows = [
        (
            f"room{channel}",
            f"fan{sender}",
            at(3600 * hour),
            rng.choice("abc" if (channel + hour) % 2 else "xyz"),
        )
        for channel in range(20)
        for hour in range(2)
        for sender in range(40)
    ]
    moods = infer_channel_moods(
        make_df(spark, HITS_SCHEMA, hit_rows), moods=2, describe_by=3
    )
    assert np.allclose(table(moods).groupby(["channel", "window_start"]).share.sum(), 1)
    dominant_moods = moods.where("channel = 'room0' AND share > 0.9")
    top_emotes = dominant_moods.select(
        "window_start", sort_array(F.split("top_emotes", " "))
    )
    assert rows(top_emotes) == [(at(0), ["x", "y", "z"]), (at(3600), ["a", "b", "c"])]
