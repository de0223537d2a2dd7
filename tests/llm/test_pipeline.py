"""Tests that each corpus pipeline stage filters out the expected documents and retains the rest."""

import random

import pytest

import corpus_pipeline
from emotally.llm.queries import read_table
from emotally.storage.scratch import materialize_to_parquet
from tests.llm.corpus import (
    assert_conflicting_columns_preserved,
    random_junk_text,
    random_prose,
    random_words,
    table,
    with_conflicting_columns,
)

DOCS_WITH_METADATA_SCHEMA = (
    "doc_id long, text string, lang string, source string, n_chars long"
)
CLEAN_DOC_IDS = set(range(60))
JUNK_DOC_IDS = set(range(100, 140))
COPY, NEAR_COPY, LEAK, NO_TEXT, BLANK = range(200, 205)


@pytest.fixture(scope="module")
def corpus_dir(spark, tmp_path_factory):
    rng = random.Random(1)
    input_dir = tmp_path_factory.mktemp("corpus")
    item = " ".join(random_words(rng, 30))
    texts = {
        i: f"Welcome to this made-up site.\n{random_prose(rng, 9000 if i == 9 else 20)}"
        for i in CLEAN_DOC_IDS
    }
    texts |= {i: random_junk_text(rng) for i in JUNK_DOC_IDS}
    texts |= {
        COPY: texts[1],
        NEAR_COPY: texts[2] + " Two more words.",
        LEAK: f"{random_prose(rng)} {item}",
    }
    texts |= {NO_TEXT: None, BLANK: "", None: random_prose(rng)}
    records = [
        (i, text, None, rng.choice(["a", "b", None]), len(text or ""))
        for i, text in texts.items()
    ]
    tables = {
        "documents": with_conflicting_columns(
            table(spark, DOCS_WITH_METADATA_SCHEMA, records + records[:3]),
            "kept",
            "contaminated",
        ),
        "labels": table(
            spark,
            "doc_id long, quality int",
            [(i, int(i in CLEAN_DOC_IDS)) for i in CLEAN_DOC_IDS | JUNK_DOC_IDS],
        ),
        "benchmark": table(spark, "item_id long, text string", [(1, item)]),
    }
    for name, df in tables.items():
        df.write.parquet(f"{input_dir}/{name}.parquet")
    return str(input_dir)


def test_each_stage_produces_expected_rows_and_preserves_columns(spark, corpus_dir):
    docs_df = read_table(spark, corpus_dir, "documents")
    input_dtypes = docs_df.dtypes
    clean_ids = CLEAN_DOC_IDS | {None}
    ids_by_stage = [
        clean_ids | {COPY, NEAR_COPY, LEAK},
        clean_ids | {NEAR_COPY, LEAK},
        clean_ids | {LEAK},
        clean_ids,
    ]
    *filter_stages, (_, mix_stage) = corpus_pipeline.STAGES
    for (name, stage), expected_ids in zip(filter_stages, ids_by_stage, strict=True):
        docs_df = materialize_to_parquet(stage(spark, docs_df, corpus_dir))
        retained_rows = docs_df.collect()
        assert ({row.doc_id for row in retained_rows}, docs_df.dtypes) == (
            expected_ids,
            input_dtypes,
        ), name
        assert all(
            row.n_chars == len(row.text) and row.kept == row.contaminated == "mine"
            for row in retained_rows
        )
    assert len(retained_rows) == len(clean_ids)
    assert [row.doc_id for row in retained_rows if "Welcome" in row.text] == [0]

    mixed_rows = mix_stage(spark, docs_df, corpus_dir).collect()
    assert_conflicting_columns_preserved(mixed_rows)
    assert {row.epoch for row in mixed_rows} == {1, 2, 3}


def test_detects_benchmark_item_after_line_dedup_removes_its_inner_lines(
    spark, tmp_path
):
    # The benchmark item and documents are synthetic.
    rng, input_dir = random.Random(2), str(tmp_path)
    lines = [" ".join(random_words(rng, count)) for count in (3, 30, 8)]
    item = "\n".join(lines)
    table(spark, "item_id long, text string", [(1, item)]).write.parquet(
        f"{input_dir}/benchmark.parquet"
    )
    texts = [
        f"{random_prose(rng)} {snippet} {random_prose(rng)}"
        for snippet in (item, item, lines[2].partition(" ")[2])
    ]
    docs_df = table(spark, "doc_id long, text string", list(enumerate(texts)))
    deduplicated_df = materialize_to_parquet(
        corpus_pipeline.drop_repeated_lines(spark, docs_df, input_dir)
    )
    assert {row.doc_id: lines[1] in row.text for row in deduplicated_df.collect()} == {
        0: True,
        1: False,
        2: False,
    }
    assert [
        row.doc_id
        for row in corpus_pipeline.drop_contaminated(
            spark, deduplicated_df, input_dir
        ).collect()
    ] == [2]


def test_each_stage_handles_empty_input(spark, corpus_dir):
    empty_df = read_table(spark, corpus_dir, "documents").limit(0)
    assert [
        stage(spark, empty_df, corpus_dir).count()
        for _, stage in corpus_pipeline.STAGES
    ] == [0] * 5


def test_pipeline_removes_low_quality_documents_from_sample_corpus(spark, data_dir):
    mixed_df = corpus_pipeline.run(spark, data_dir).join(
        read_table(spark, data_dir, "labels"), "doc_id"
    )
    doc_count, avg_quality = mixed_df.selectExpr(
        "count(DISTINCT doc_id)", "avg(quality)"
    ).first()
    assert doc_count > 150 and avg_quality > 0.99
