"""End-to-end tests for the corpus pipeline. Inline documents and benchmark items are synthetic."""

import random

import pytest

import corpus_pipeline
from claimcast.sources.workspace import materialize
from tests.llm.support import replace_random_words, generate_text, create_dataframe

DOCUMENTS_SCHEMA = (
    "doc_id bigint, text string, lang string, source string, n_chars bigint"
)
BENCHMARK_TEXT = generate_text(random.Random(9), 25)


def write_input(spark, input_dir, rows):
    create_dataframe(spark, rows, DOCUMENTS_SCHEMA).write.parquet(
        f"{input_dir}/documents.parquet"
    )
    benchmark_df = create_dataframe(
        spark, [(0, BENCHMARK_TEXT)], "item_id bigint, text string"
    )
    benchmark_df.write.parquet(f"{input_dir}/benchmark.parquet")
    return str(input_dir)


def test_each_stage_removes_only_expected_documents(spark, tmp_path):
    rng = random.Random(0)
    texts = {n: generate_text(rng, 150) for n in range(10)} | {
        10: generate_text(rng, 60_000)
    }
    texts |= {20: None, 21: "", 22: "1234", 30: texts[0], 31: f"{texts[1]}\nbace difo"}
    texts |= {
        40: replace_random_words(rng, texts[2], 1),
        50: f"{generate_text(rng, 80)} {BENCHMARK_TEXT}",
        None: "gu ha",
    }
    rows = [
        (doc_id, text, "aa" if doc_id else None, None, 0)
        for doc_id, text in texts.items()
    ]
    input_dir = write_input(spark, tmp_path, [*rows, rows[3]])
    docs = spark.read.parquet(f"{input_dir}/documents.parquet")
    docs = docs.selectExpr(
        "*", "1 AS row", "2 AS removed_lines", "3 AS matches", "4 AS trip"
    )
    expected_dtypes = docs.dtypes
    remaining_ids = set(texts)

    *filters, (_, tokenize) = corpus_pipeline.STAGES
    for (_, stage), removed_ids in zip(
        filters, [{20, 21, 22}, {30}, {40}, {50}], strict=True
    ):
        docs, remaining_ids = (
            materialize(stage(spark, docs, input_dir)),
            remaining_ids - removed_ids,
        )
        assert docs.dtypes == expected_dtypes
        assert {row.doc_id for row in docs.collect()} == remaining_ids
    assert docs.filter("doc_id = 31").first() == (
        31,
        "bace difo",
        "aa",
        None,
        9,
        1,
        2,
        3,
        4,
    )

    tokenized = tokenize(spark, docs, input_dir).collect()
    assert len(tokenized) == len(remaining_ids)
    assert all(
        row.lossless and row.n_tokens == len(row.token_ids) > 0 for row in tokenized
    )


@pytest.mark.parametrize("rows", [[], [(1, None, None, None, None)]])
def test_corpus_without_text_returns_no_rows(spark, tmp_path, rows):
    assert (
        corpus_pipeline.run(spark, write_input(spark, tmp_path, rows)).collect() == []
    )


def test_pipeline_retains_most_sample_documents(spark, small_dir):
    retained_count = corpus_pipeline.run(spark, small_dir).filter("lossless").count()
    assert (
        0.85
        < retained_count / spark.read.parquet(f"{small_dir}/documents.parquet").count()
        < 1
    )
