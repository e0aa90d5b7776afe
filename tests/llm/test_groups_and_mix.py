"""Near-duplicate groups, nearest vectors and source mixes against brute force."""

import random
from collections import Counter

import numpy as np

from lodgelink.llm import ngram_join, source_mixing, vector_search


def made_up_documents():
    random.seed(2)
    words = [f"w{i}" for i in range(3000)]
    texts = [None, "", " \n ", "one two", "ONE  two", "x " * 9000]
    for size in (3, 6, 40, 40, 120):
        base = random.choices(words, k=size)
        for _ in range(25):
            own = list(base)
            for _ in range(random.randint(0, max(1, size // 25))):
                own[random.randrange(size)] = random.choice(words)
            texts.append("  ".join(own))
    random.shuffle(texts)
    return list(enumerate(texts)) + [(5, texts[5]), (7, texts[9])]


def brute_force_groups(rows):
    sets = []
    for _, text in rows:
        words = (text or "").encode().lower().split()
        sets.append({tuple(words[k : k + 5]) for k in range(max(1, len(words) - 4))} if words else set())
    group = list(range(len(rows)))
    for a in range(len(rows)):
        for b in range(a):
            both = len(sets[a] & sets[b])
            if both and 100 * both >= 80 * len(sets[a] | sets[b]) and group[a] != group[b]:
                old, new = group[a], group[b]
                group = [new if g == old else g for g in group]
    smallest = {}
    for (doc, _), g in zip(rows, group, strict=True):
        smallest[g] = min(smallest.get(g, doc), doc)
    return sorted((doc, len(s), smallest[g] if s else doc) for (doc, _), s, g in zip(rows, sets, group, strict=True))


def test_groups_whole_and_in_blocks(spark):
    rows = made_up_documents()
    df = spark.createDataFrame(rows, "doc_id long, text string")
    expected = brute_force_groups(rows)
    assert sorted(map(tuple, ngram_join.similar_groups(df).collect())) == expected
    assert sorted(map(tuple, ngram_join.similar_groups(df, block_shingles=700).collect())) == expected


def test_no_groups_without_documents(spark):
    assert ngram_join.similar_groups(spark.createDataFrame([], "doc_id long, text string")).count() == 0


def test_nearest_vectors(spark):
    random_ = np.random.default_rng(3)
    centres = random_.normal(size=(20, 16))
    vectors = [list(map(float, centres[i % 20] + random_.normal(size=16) * 0.4)) for i in range(1500)]
    for i in range(200, 260):
        vectors[i] = vectors[100]  # copies
    odd = [(2000, None), (2001, [0.0] * 16), (2002, [float("nan")] * 16), (2003, [None] * 16), (None, vectors[0])]
    df = spark.createDataFrame(list(enumerate(vectors)) + odd + [(3, vectors[3])], "vec_id long, embedding array<float>")
    found = vector_search.nearest_neighbours(df, df.where("vec_id % 50 = 0")).collect()
    unit = np.array(vectors, np.float32).astype(float)
    unit /= np.linalg.norm(unit, axis=1, keepdims=True)
    hits = 0
    for query in range(0, 1500, 50):
        own = sorted((r["rank"], r.id, r.score) for r in found if r.query_id == query)
        assert [rank for rank, _, _ in own] == [1, 2, 3, 4, 5]
        best = sorted((-round(float(unit[query] @ unit[i]), 12), i) for i in range(1500) if i != query)[:5]
        hits += len({i for _, i in best} & {i for _, i, _ in own})
        assert all(abs(unit[query] @ unit[i] - score) < 1e-9 for _, i, score in own)
    assert hits >= 0.9 * 150
    few = spark.createDataFrame([(0, [1.0, 0.0]), (1, [0.0, 1.0]), (2, [-1.0, 0.0])], "vec_id long, embedding array<float>")
    assert [r.id for r in vector_search.nearest_neighbours(few, few.where("vec_id = 0")).orderBy("rank").collect()] == [1, 2]


def test_every_prefix_of_a_frame_has_the_target_mix():
    shares = {"a": 500, "b": 300, "c": 137, "d": 63}
    for source, slots in source_mixing.frame_schedule(shares).items():
        for slot in range(1000):
            assert abs(sum(s <= slot for s in slots) - (slot + 1) * shares[source] / 1000) < 1


def test_shares_of_thousands_of_sources_are_exact():
    weights = {"large": 0.3} | {f"site{i}": 0.7 / 5000 for i in range(5000)}
    blocks = {"large": 3000} | {f"site{i}": 2 for i in range(5000)}
    slots = source_mixing.frame_schedule(blocks, weights)
    assert sorted(slot for own in slots.values() for slot in own) == list(range(13_000))
    for k, slot in enumerate(slots["large"]):
        assert abs(k + 1 - 0.3 * (slot + 1)) < 1


def test_other_sources_go_on_in_proportion():
    slots = source_mixing.frame_schedule({"a": 10, "b": 300, "c": 100, "d": 0, "e": 5}, {"a": 2, "b": 3, "c": 1, "d": 1, "e": 0})
    assert sorted(slot for own in slots.values() for slot in own) == list(range(415))
    for slot in range(30, 410):  # a ends by slot 30
        assert abs(sum(s <= slot for s in slots["b"]) - 15 - (slot + 1 - 30) * 3 / 4) < 1
    assert slots["e"] == list(range(410, 415))


def test_mix_keeps_every_row(spark):
    rows = [(i, [None, "a", "a", "a", "b"][i % 5], "text " * (i % 40)) for i in range(2000)] + [(None, "a", None)]
    df = spark.createDataFrame(rows, "doc_id long, source string, text string")
    mixed = source_mixing.mix_sources(df, {None: 1, "a": 2, "b": 1}, block_bytes=5000)
    found = mixed.collect()
    assert Counter(r.doc_id for r in found) == Counter(r[0] for r in rows)
    blocks = {(r.source, r.block): r.mix_slot for r in found}
    assert len(set(blocks.values())) == len(blocks)
    assert source_mixing.in_mixed_order(mixed).count() == len(rows)
    assert source_mixing.mix_sources(df.limit(0)).count() == 0


def test_equally_near_vectors_go_to_the_least_ids(spark):
    base = [1.0] + [0.0] * 15
    around = [base[:i] + [sign * 0.1] + base[i + 1 :] for i in range(1, 16) for sign in (1, -1)]
    ids = random.Random(3).sample(range(1, 31), 30)
    df = spark.createDataFrame([(0, base), *zip(ids, around, strict=True)], "vec_id long, embedding array<double>")
    found = vector_search.nearest_neighbours(df, df.where("vec_id = 0")).orderBy("rank").collect()
    assert [r.id for r in found] == [1, 2, 3, 4, 5] and len({r.score for r in found}) == 1


def test_each_vector_is_sent_once_for_all_tables(spark, monkeypatch):
    vectors = np.random.default_rng(4).normal(size=(900, 8)).tolist()
    df = spark.createDataFrame(list(enumerate(vectors)), "vec_id long, embedding array<double>")
    asked = df.where("vec_id % 50 = 0")
    sent, search = [], vector_search.nearest_in_cells

    def counted(cells, *args):
        sent.append(cells.where("not asks").count())
        return search(cells, *args)

    monkeypatch.setattr(vector_search, "nearest_in_cells", counted)
    whole = vector_search.nearest_neighbours(df, asked, probes=16).orderBy("query_id", "rank").collect()
    assert sent == [900] and len(whole) == 90
    monkeypatch.setattr(vector_search, "BLOCK_ROWS", 200)
    monkeypatch.setattr(vector_search, "BLOCK_QUERIES", 9)
    assert vector_search.nearest_neighbours(df, asked, probes=16).orderBy("query_id", "rank").collect() == whole


def test_a_large_input_gets_larger_blocks(spark, monkeypatch):
    monkeypatch.setattr(source_mixing, "MOST_BLOCKS", 10)
    df = spark.createDataFrame([(i, "ab"[i % 2], "x" * 99) for i in range(1000)], "doc_id long, source string, text string")
    mixed = source_mixing.mix_sources(df, block_bytes=1).collect()
    assert len(mixed) == 1000 and {r.mix_slot for r in mixed} == set(range(10))
