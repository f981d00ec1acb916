"""Filter interactions compared with applying the filters one after another. All texts are made up for the test."""

from __future__ import annotations

import random
import re
from collections import Counter
from itertools import permutations

from plain_words import words_of
from quotaline.llm.filter_audit import filter_interactions


def failures(docs):
    out, first = {}, {}
    for i, text, _ in docs:
        first[text or ""] = min(i, first.get(text or "", i))
    for i, text, _ in docs:
        words, text = words_of(text), text or ""
        checks = {
            "A": len(words) < 50, "B": 100 * len(set(words)) < 65 * len(words),
            "C": 100 * len(re.findall("[A-Z]", text)) > 5 * len(text), "D": bool(re.search(r"[#$%&*|]", text)), "E": first[text] < i,
        }
        out[i] = {name for name, failed in checks.items() if failed}
    return out


def test_steps_equal_applying_the_filters(spark, texts):
    draws = random.Random(2)
    names = [f"w{i}" for i in range(90)]
    docs = list(texts)
    for i in range(200, 260):
        words = draws.choices(names[: draws.choice([9, 90])], k=draws.choice([40, 60, 70]))
        text = " ".join(w.upper() if draws.random() < draws.choice([0, 0.1]) else w for w in words) + draws.choice(["", "", " #"])
        docs.append((i, text, draws.choice(["s0", "s1", "", None])))
    docs += [(300 + i, docs[draws.randrange(len(docs))][1], draws.choice(["s0", "s2"])) for i in range(30)]
    draws.shuffle(docs)
    labels = [(i, draws.choice([0, 1, None]), draws.choice([0, 0, 1, None])) for i, *_ in docs if i % 3]
    # An extra column with the name of one that is added stays out of the way.
    table = spark.createDataFrame([(*d, 1) for d in docs], "doc_id long, text string, source string, failed int").repartition(3)
    got = filter_interactions(table, spark.createDataFrame(labels, "doc_id long, quality int, toxic int"))
    got = {(r.part, r.filter_order, r.step): r[3:] for r in got.collect()}
    failed, marks = failures(docs), {i: (q == 1, t == 1) for i, q, t in labels}
    parts = {source or "" for *_, source in docs}
    assert len(got) == 600 * len(parts)
    for part in parts:
        ids = [i for i, _, source in docs if (source or "") == part]
        rows, total = {}, Counter()
        for order in permutations("ABCDE"):
            left = set(ids)
            for step, name in enumerate(order, 1):
                gone = {i for i in left if name in failed[i]}
                left -= gone
                total[name] += len(gone)
                rows["".join(order), step] = (
                    len(left), len(gone), sum(name in failed[i] for i in ids) - len(gone), sum(failed[i] == {name} for i in ids),
                    sum(marks.get(i, (0, 0))[0] for i in gone), sum(marks.get(i, (0, 0))[1] for i in gone),
                )
        for (order, step), want in rows.items():
            assert got[part, order, step] == (*want, total[order[step - 1]])


def test_no_documents(spark, docs):
    assert filter_interactions(docs.limit(0), spark.createDataFrame([], "doc_id long, quality int, toxic int")).count() == 0
