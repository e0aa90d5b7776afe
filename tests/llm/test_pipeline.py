"""Stages of the corpus pipeline on small made-up tables."""

import base64

import corpus_pipeline
from lodgelink.session import materialize


def test_token_ids_keep_the_order_of_the_mix(spark, tmp_path, monkeypatch):
    ranks = "".join(f"{base64.b64encode(bytes([i])).decode()} {i}\n" for i in range(256))
    (tmp_path / "byte_bpe_50k.tiktoken").write_text(ranks)
    monkeypatch.setenv("TOKENIZER_DIR", str(tmp_path))
    rows = [(i, "ab"[i % 2], "x" * 40_000) for i in range(200)]
    docs = spark.createDataFrame(rows, "doc_id long, source string, text string")
    mixed = materialize(corpus_pipeline.mix_sources(spark, docs, ""), "mixed")
    found = corpus_pipeline.encode(spark, mixed.orderBy("doc_id"), "").select("source", "mix_slot").distinct().collect()
    order = [row.source for row in sorted(found, key=lambda row: row.mix_slot)]
    assert len(order) >= 6 and all(set(order[k : k + 2]) == {"a", "b"} for k in range(0, len(order) - 1, 2))


def test_near_copies_with_repeated_and_null_ids(spark):
    first, second, third, fourth = (" ".join(f"{name}{i}" for i in range(60)) for name in "abcd")
    rows = [(1, first), (2, first + " end"), (2, second), (3, third), (3, third), (None, fourth), (None, fourth), (None, first), (4, None), (4, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    kept = [tuple(row) for row in corpus_pipeline.keep_one_of_each_group(spark, docs, "").collect()]
    expected = [(1, first), (2, second), (3, third), (None, fourth), (4, None), (4, None)]
    assert sorted(kept, key=str) == sorted(expected, key=str)
