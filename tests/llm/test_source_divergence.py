"""Differences between sources against a comparison term by term. All texts are made up for this test."""

import random
import re
from collections import Counter, defaultdict

from lodgelink.llm import source_divergence

CAPITALS = str.maketrans({chr(c): chr(c + 32) for c in range(65, 91)})


def plain_audit(rows, least, top):
    used, documents = defaultdict(Counter), defaultdict(Counter)
    for lang, source, text in rows:
        terms = [t.translate(CAPITALS) for t in re.findall(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", text or "")]
        used[lang or "", source or ""].update(terms)
        documents[lang or ""].update(set(terms))
    found = set()
    for lang in {group[0] for group in used}:
        kept = [t for t, n in documents[lang].items() if n >= least]
        counts = {source: own for (of, source), own in used.items() if of == lang}
        counts[None] = sum(counts.values(), Counter())
        p = {
            s: {t: 1 + 10**9 * (own[t] + 2) // (sum(own[k] for k in kept) + 2 * len(kept)) for t in kept}
            for s, own in counts.items()
        }
        for s in counts.keys() - {None}:
            pairs = [(-sum((p[s][t] - p[o][t]) ** 2 // (p[s][t] + p[o][t]) for t in kept), o) for o in counts if o not in (None, s)]
            terms = [(-((p[s][t] - p[None][t]) ** 2 // (p[s][t] + p[None][t])), t) for t in kept if counts[s][t] and p[s][t] > p[None][t]]
            for part, items in (("pair", sorted(pairs)), ("term", sorted(terms)[:top])):
                found |= {(lang, s, part, item, -value, rank) for rank, (value, item) in enumerate(items, 1)}
    return found


def audit(spark, rows):
    df = spark.createDataFrame(rows, "lang string, source string, text string, term int, n int, used string")
    found = source_divergence.audit_sources(df, min_documents=3, top=4).collect()
    return [(r.lang, r.source, r.part, r["item"], r.value, r["rank"]) for r in found]


def test_equals_a_comparison_term_by_term(spark, monkeypatch):
    random.seed(8)
    words = ["River", "river", "ÉTÉ", "été", "x1y", "moss-walk", "stone", "日本", "Ünder"] + [f"w{chr(97 + i)}" for i in range(20)]
    rows = [
        (random.choice(["en", "fr", None]), random.choice(["a", "b", "c", "", None]), " ".join(random.choices(words, k=random.randrange(40))), 1, 2, "x")
        for _ in range(150)
    ]
    rows += [("de", "a", "only one document", 1, 2, "x"), ("de", "b", None, 1, 2, "x"), ("it", "z", "", 1, 2, "x")]
    rows += [("en", "a", "stone " * 5000, 1, 2, "x")] * 2
    expected = plain_audit([r[:3] for r in rows], 3, 4)
    found = audit(spark, rows)
    assert len(found) == len(expected) and set(found) == expected
    assert ("de", "a", "pair", "b", 0, 1) in expected
    monkeypatch.setattr(source_divergence, "CHUNK_COUNTS", 10)
    monkeypatch.setattr(source_divergence, "FIRST_SOURCES", 2)
    assert sorted(audit(spark, rows)) == sorted(found)
    assert audit(spark, []) == []


def test_long_texts_are_split_between_terms(monkeypatch):
    monkeypatch.setattr(source_divergence, "STRETCH_BYTES", 7)
    assert source_divergence.document_terms("One two,THREE one-é é".encode()) == Counter(
        {b"one": 2, "é".encode(): 2, b"two": 1, b"three": 1}
    )
