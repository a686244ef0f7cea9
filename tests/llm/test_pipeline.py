"""End-to-end tests for the corpus pipeline, using synthetic documents that exercise every stage."""

import pytest

import corpus_pipeline
from tests.llm.corpora import digest, generate_text, with_extra_columns

DOCUMENTS_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
ITEM = generate_text(30, 100)
PASSAGE = generate_text(60, 101)
TEXTS = {
    1: generate_text(900, 1),
    2: generate_text(900, 1),
    3: f"{generate_text(900, 1)} edited",
    4: "spam and eggs " * 50,
    5: None,
    6: "",
    7: f"{generate_text(200, 7)}.{PASSAGE}.{generate_text(200, 17)}",
    8: f"{generate_text(200, 8)};{PASSAGE};{generate_text(200, 18)}",
    9: f"{generate_text(100, 9)} {ITEM}",
    10: generate_text(50_000, 10),
}


def write_tables(spark, data_dir, texts) -> str:
    rows = [(doc_id, text, None, "web", len(text or "")) for doc_id, text in texts]
    spark.createDataFrame(rows, DOCUMENTS_SCHEMA).write.parquet(
        f"{data_dir}/documents.parquet"
    )
    spark.createDataFrame([(0, ITEM)], "item_id long, text string").write.parquet(
        f"{data_dir}/benchmark.parquet"
    )
    return str(data_dir)


def test_each_stage_retains_expected_rows_and_preserves_schema(spark, tmp_path):
    data_dir = write_tables(
        spark, tmp_path, [*TEXTS.items(), (7, TEXTS[7]), (None, generate_text(50, 11))]
    )
    docs_df = with_extra_columns(
        spark.read.parquet(f"{data_dir}/documents.parquet"),
        "kept",
        "fingerprint",
        "repeats",
        "spans",
    )
    expected_dtypes = docs_df.dtypes
    doc_ids_by_stage = []
    for name, stage in corpus_pipeline.STAGES[:-1]:
        stage(spark, docs_df, data_dir).write.parquet(f"{data_dir}/{name}")
        docs_df = spark.read.parquet(f"{data_dir}/{name}")
        assert (
            docs_df.dtypes == expected_dtypes
            and docs_df.filter("n_chars != length(text)").isEmpty()
        )
        doc_ids_by_stage.append(
            sorted(row.doc_id or 0 for row in docs_df.select("doc_id").collect())
        )
    assert doc_ids_by_stage == [
        [0, 1, 2, 3, 7, 7, 8, 9, 10],
        *[[0, 1, 7, 7, 8, 9, 10]] * 2,
        [0, 1, 7, 7, 8, 10],
    ]


@pytest.mark.parametrize("texts", [TEXTS, {}])
def test_output_tokens_decode_to_cleaned_texts(spark, tmp_path, texts):
    rows = corpus_pipeline.run(
        spark, write_tables(spark, tmp_path, texts.items())
    ).collect()
    cleaned_texts = {
        1: TEXTS[1],
        7: TEXTS[7],
        8: TEXTS[8].replace(PASSAGE, ""),
        10: TEXTS[10],
    }
    expected = {
        doc_id: digest(text)
        for doc_id, text in cleaned_texts.items()
        if doc_id in texts
    }
    assert {row.doc_id: row.decoded_sha256 for row in rows} == expected
    assert all(row.n_tokens == len(row.token_ids) > 0 for row in rows)
