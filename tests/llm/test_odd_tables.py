"""All operators and the corpus pipeline on empty tables, and beside columns that are named like their own."""

import pytest

import corpus_pipeline
from lodgelink.llm import queries, toxicity

DOCUMENTS = "doc_id long, text string, lang string, source string, n_chars long"
TABLES = {"documents": DOCUMENTS, "labels": "doc_id long, quality int, toxic int", "embeddings": "vec_id long, embedding array<float>"}


@pytest.fixture(scope="module")
def empty(spark, tmp_path_factory):
    folder = tmp_path_factory.mktemp("empty")
    for name, schema in TABLES.items():
        spark.createDataFrame([], schema).write.parquet(f"{folder}/{name}.parquet")
    return str(folder)


def test_without_labels_nothing_is_toxic(spark):
    documents = spark.createDataFrame([(1, "some words"), (2, None)], "doc_id long, text string")
    model = toxicity.fit(documents, spark.createDataFrame([], TABLES["labels"]))
    assert [r.toxicity < 0.5 for r in toxicity.score_texts(documents, model).collect()] == [True, True]
