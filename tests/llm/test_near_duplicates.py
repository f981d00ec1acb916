from __future__ import annotations

import random
import re

from plain_words import shingle_set, words_of
from quotaline.llm import near_duplicates as near_duplicates_module
from quotaline.llm.near_duplicates import near_duplicates
from quotaline.operators.components import components


def _expected(texts, percent):
    sets = {i: shingle_set(re.sub("[A-Z]", lambda m: m[0].lower(), text or "")) for i, text, _ in texts}
    root = {i: i for i in sets}

    def find(i):
        while root[i] != i:
            i = root[i]
        return i

    for i in sets:
        for j in sets:
            if j < i and sets[i] and 100 * len(sets[i] & sets[j]) >= percent * len(sets[i] | sets[j]):
                a, b = sorted((find(i), find(j)))
                root[b] = a
    return {i: (len(sets[i]), find(i), find(i) == i) for i in sets}


def test_groups_equal_those_of_all_pairs(docs, texts):
    for percent in (80, 95):
        got = {r.id: (r.n_shingles, r.component, r.kept) for r in near_duplicates(docs, percent=percent).collect()}
        assert got == _expected(texts, percent)


def test_many_blocks_find_the_same_groups(docs, texts, monkeypatch):
    monkeypatch.setattr("quotaline.llm.near_duplicates.BLOCK", 7)
    monkeypatch.setattr("quotaline.llm.near_duplicates.BUCKET_BLOCK", 25)
    got = {r.id: (r.n_shingles, r.component, r.kept) for r in near_duplicates(docs).collect()}
    assert got == _expected(texts, 80)


def _with_common_passage(groups: int) -> list[tuple[int, str, None]]:
    """Made-up texts of 200 words: all share 115 of them, and each has a near copy and one a little further away."""
    draws = random.Random(8)
    word = lambda: f"w{draws.randrange(10**6)}"
    passage = [word() for _ in range(115)]
    rows = []
    for _ in range(groups):
        own = [word() for _ in range(85)]
        for edits in (0, 1, 4):
            copy = own.copy()
            for _ in range(edits):
                copy[draws.randrange(85)] = word()
            rows.append((len(rows), " ".join(passage + copy), None))
    return rows


def test_texts_with_a_common_passage_stay_in_small_clusters(spark, monkeypatch):
    """Their sets are 40 % alike: every group must be found without comparing all texts with each other."""
    seen = []
    confirm = near_duplicates_module._confirmed_links
    monkeypatch.setattr(near_duplicates_module, "_confirmed_links", lambda t, c, *rest: (seen.append(c), confirm(t, c, *rest))[1])
    rows = _with_common_passage(150)
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    got = {r.id: (r.n_shingles, r.component, r.kept) for r in near_duplicates(docs, percent=85).collect()}
    assert got == _expected(rows, 85)
    assert seen[0].groupBy("cluster").count().agg({"count": "max"}).first()[0] <= 12


def test_no_rows(docs):
    assert near_duplicates(docs.limit(0)).count() == 0


def test_components_of_a_chain_and_a_star(spark):
    chain = [(i, i + 1) for i in range(40)]
    star = [(199, i) for i in range(100, 120)]
    links = spark.createDataFrame(chain + star + [(7, 7)], "a long, b long")
    got = {r.node: r.component for r in components(links).collect()}
    assert got == {**{i: 0 for i in range(41)}, **{i: 100 for i in [*range(100, 120), 199]}}


def test_words_split_at_ascii_white_space_only():
    assert words_of("a b \x0bc\x0c") == ["a b", "c"]
