"""Memory of hashing, over a text made up for the test."""

import tracemalloc

import pyarrow as pa

from lodgelink.llm.word_hashes import shingle_sets, text_slices


def test_shingles_of_many_texts_take_bounded_memory():
    column = pa.array([" ".join(f"w{n}" for n in range(start, start + 2000)) for start in range(0, 800_000, 1000)])
    assert column.nbytes > 8_000_000
    tracemalloc.start()
    for texts in text_slices(column):
        shingle_sets(texts, 5)
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert peak < 100_000_000
