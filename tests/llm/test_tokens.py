"""BPE ids and token counts against the public libraries."""

import random

import pytest
import tiktoken
from tokenizers import Tokenizer

from lodgelink.llm import byte_bpe, token_counts
from lodgelink.llm.queries import tokenizer_file

TEXTS = [None, "", " ", "it's  a test\n\n", "naïve 東京 12345", "<|endoftext|>a<|endoftext|> b", "z" * 30_000, "ab" * 9_000]


def reference():
    ranks = byte_bpe.read_ranks(tokenizer_file("byte_bpe_50k.tiktoken"))
    own = tiktoken.Encoding("own", pat_str=byte_bpe.SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})
    return ranks, own


def test_merges_equal_the_library():
    ranks, own = reference()
    random.seed(4)
    for _ in range(3000):
        piece = "".join(random.choices("aeinrst é漢", k=random.choice([1, 2, 5, 12, 40]))).replace(" ", "")
        if piece:
            assert byte_bpe.merge_bytes(piece.encode(), ranks) == own.encode_ordinary(piece)


@pytest.mark.parametrize("common", [0, 3, 200_000])
def test_token_counts(spark, monkeypatch, common):
    monkeypatch.setattr(token_counts, "COMMON", common)
    monkeypatch.setattr(token_counts, "HELD", 5)
    rows = [(i, text, "old", 7) for i, text in enumerate(TEXTS * 2)]
    df = spark.createDataFrame(rows, "doc_id long, text string, piece string, _row int")
    path = tokenizer_file("byte_bpe_50k.json")
    library = Tokenizer.from_file(path)
    with open(path, encoding="utf-8") as file:
        counted = token_counts.count_tokens(df, file.read()).collect()
    assert sorted(((r.doc_id, r.text, r.piece, r._row) for r in counted), key=lambda r: r[0]) == rows
    for r in counted:
        assert r.n_tokens == len(library.encode(r.text or "", add_special_tokens=False).ids)
        assert r.n_bytes == len((r.text or "").encode())


def test_round_trip(spark):
    ranks, own = reference()
    df = spark.createDataFrame([(i, text, "old") for i, text in enumerate(TEXTS * 2)], "doc_id long, text string, token_ids string")
    rows = byte_bpe.decode_ids(byte_bpe.encode_texts(df, ranks), ranks).collect()
    assert len(rows) == 2 * len(TEXTS)
    for r in rows:
        assert r.token_ids == own.encode_ordinary(r.text or "")
        assert bytes(r.decoded) == (r.text or "").encode()
    assert byte_bpe.encode_texts(df.limit(0), ranks).count() == 0
