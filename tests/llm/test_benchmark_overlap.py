"""Benchmark passages compared with looking for every window at every word. All texts are made up for the test."""

from __future__ import annotations

import random
import re

import pytest

from quotaline.llm import benchmark_overlap

WORDS = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def normal(text):
    return [m for m in WORDS.finditer("".join(c.lower() if "A" <= c <= "Z" else c for c in text or ""))]


@pytest.fixture(scope="module")
def tables():
    draws = random.Random(6)
    names = ["Ab", "c", "É", "dé", "x1", "ÄÖ", "q", "zz", "日本", "k"]
    item = lambda n: " ".join(draws.choices(names, k=n))
    items = [(i, item(draws.randint(10, 40))) for i in range(30)]
    items += [(30, item(9) + " rare"), (31, "two rare"), (32, ""), (33, "?!"), (34, None), (35, items[0][1]), (None, items[1][1])]
    docs = []
    for i in range(80):
        parts = [item(draws.randint(0, 30))]
        for _ in range(draws.randint(0, 3)):
            words = (draws.choice(items)[1] or "").split()
            start = draws.randint(0, max(0, len(words) - 10))
            parts += [" ".join(words[start : start + draws.randint(8, 20)]), item(draws.randint(0, 9))]
        docs.append((i, draws.choice([" ", ", ", "\n", "--"]).join(parts).swapcase() if i % 2 else " ".join(parts)))
    return docs + [(100, None), (101, ""), (102, "Two, RARE!"), (103, items[2][1] * 60), docs[0]], items


@pytest.mark.parametrize("chars", [1 << 21, 1500])
def test_hits_equal_a_plain_search(spark, tables, monkeypatch, chars):
    monkeypatch.setattr(benchmark_overlap, "AUTOMATON_CHARS", chars)
    docs, items = tables
    held: dict[tuple[str, ...], set] = {}
    for name, text in items:
        words = [m.group() for m in normal(text)]
        for i in range(max(1, len(words) - 9) if words else 0):
            held.setdefault(tuple(words[i : i + 10]), set()).update({str(name)} - {"None"})
    table = spark.createDataFrame([(*d, "?") for d in docs], "doc_id long, text string, items string").repartition(3)
    got = benchmark_overlap.benchmark_passages(table, spark.createDataFrame(items, "item_id long, text string")).collect()
    assert len(got) == len(docs) - 1  # the repeated row is one document
    plain = dict(docs)
    for r in got:
        found = normal(plain[r.doc_id])
        words = [m.group() for m in found]
        hit, names = set(), set()
        for i in range(len(words)):
            for size in range(1, 11):
                window = tuple(words[i : i + size])
                if len(window) == size and window in held:
                    hit |= set(range(i, i + size))
                    names |= held[window]
        assert (r.n_words, r.n_hit, r["items"]) == (len(words), len(hit), sorted(names))
        covered = {k for k, m in enumerate(found) if any(p.start <= m.start() and m.end() <= p.start + p.length for p in r.passages)}
        assert covered == hit
        # A passage begins and ends with a word.
        ends = {m.start() for m in found}, {m.end() for m in found}
        assert all(p.start in ends[0] and p.start + p.length in ends[1] for p in r.passages)


def test_nothing_to_find(spark, tables):
    docs = spark.createDataFrame(tables[0], "doc_id long, text string")
    none = spark.createDataFrame([], "item_id long, text string")
    assert {(r.n_hit, len(r.passages)) for r in benchmark_overlap.benchmark_passages(docs, none).collect()} == {(0, 0)}
    assert benchmark_overlap.benchmark_passages(docs.limit(0), none).count() == 0
