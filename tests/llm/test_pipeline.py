from random import Random

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from tests.compare import collect_by_key, collect_rows
from tests.llm.corpora import documents, random_text, with_duplicate_and_null_ids
from tillhouse.sources.scratch import materialize

QUESTION = random_text(Random(0), 14)


@pytest.fixture
def data_dir(tmp_path):
    pq.write_table(
        pa.table({"item_id": [1], "text": [QUESTION]}), tmp_path / "benchmark.parquet"
    )
    return str(tmp_path)


def test_each_stage_removes_only_the_expected_content(spark, data_dir):
    rng = Random(1)
    clean = [random_text(rng, 120) for _ in range(6)]
    passage = random_text(rng, 60)
    texts = [
        *clean[:3],
        None,
        "12 34",
        clean[0],
        f"{clean[1]} ba",
        f"{clean[3]} {QUESTION}",
    ]
    texts += [f"{clean[4]}.{passage}", f"{passage}!{clean[5]}"]
    docs = with_duplicate_and_null_ids(documents(spark, texts)).withColumn(
        "n_chars", F.length("text")
    )
    stage_outputs, input_dtypes = {}, docs.dtypes
    for name, stage in corpus_pipeline.STAGES:
        assert docs.dtypes == input_dtypes
        docs = stage_outputs[name] = materialize(stage(spark, docs, data_dir))

    assert {
        name: {doc_id for (doc_id,) in collect_rows(df[["doc_id"]])}
        for name, df in stage_outputs.items()
    } == {
        "language_id": {None, 0, 1, 2, 5, 6, 7, 8, 9},
        "near_duplicates": {0, 1, 2, 7, 8, 9},
        "suffix_array_dedup": {0, 1, 2, 7, 8, 9},
        "decontamination": {0, 1, 2, 8, 9},
        "packing": {0, 1, 2, 8, 9},
    }
    expected_texts = {
        0: clean[0],
        1: clean[1],
        2: clean[2],
        8: f"{clean[4]}.",
        9: f"!{clean[5]}",
    }
    assert collect_by_key(
        stage_outputs["decontamination"], "doc_id", "text", "n_chars", "score"
    ) == {doc_id: (text, len(text), "extra") for doc_id, text in expected_texts.items()}


def test_empty_corpus_produces_no_sequences(spark, data_dir):
    documents(spark, []).write.parquet(f"{data_dir}/documents.parquet")
    assert collect_rows(corpus_pipeline.run(spark, data_dir)) == []
