from __future__ import annotations

import random
import re
from collections import Counter

from pyspark.sql import functions as F

from plain_words import words_of
from quotaline.llm.host_rules import host_verdicts
from quotaline.llm.sketches import SCALE, containment, fingerprints, sketch


def test_measures_equal_a_plain_count(docs, texts):
    rows = {r.doc_id: r for r in host_verdicts(docs).collect()}
    assert len(rows) == len(texts)
    for i, text, _ in texts:
        words, text = words_of(text), text or ""
        windows = Counter(tuple(words[k : k + 3]) for k in range(len(words) - 2))
        repeated = {k + j for k in range(len(words) - 2) if windows[tuple(words[k : k + 3])] > 1 for j in range(3)}
        lines = [line for line in text.split("\n") if words_of(line)]
        want = (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(repeated))
        r = rows[i]
        assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) == want
        assert r.base_failed == (len(words) < 50 or 100 * len(repeated) > 50 * len(words))
        assert not (r.kept and r.base_failed)


def test_a_mostly_bad_host_goes_as_a_whole(spark):
    good = " ".join(f"w{i}" for i in range(60))
    rows = [(i, good, "fine") for i in range(300)] + [(1000 + i, good if i % 10 == 0 else "short", "bad") for i in range(300)]
    got = host_verdicts(spark.createDataFrame(rows, "doc_id long, text string, source string"))
    assert {r.source for r in got.where("kept").join(spark.createDataFrame(rows, "doc_id long, text string, source string"), "doc_id").collect()} == {"fine"}


def test_symbols_and_repeated_lines_fail_and_count_for_the_host(spark):
    # Made-up texts: plain prose, prose strewn with symbols, and a list that repeats its lines.
    words = [f"w{i}" for i in range(60)]
    good, symbols = " ".join(words), " ".join(w + "#" * (i % 5 == 0) for i, w in enumerate(words))
    some = " ".join(w + "#" * (i % 15 == 0) for i, w in enumerate(words))
    lines = "\n".join([*words, *["same"] * 50])
    rows = [(i, good, "fine") for i in range(297)] + [(297, symbols, "fine"), (298, lines, "fine"), (299, some, "fine")]
    rows += [(1000 + i, symbols if i % 5 < 2 else good, "poor") for i in range(300)] + [(1300, some, "poor")]
    rows += [(2000 + i, symbols if i % 5 else good, "bad") for i in range(100)]
    got = {r.doc_id: r for r in host_verdicts(spark.createDataFrame(rows, "doc_id long, text string, source string")).collect()}
    assert not any(r.base_failed for r in got.values())
    assert [got[i].kept for i in (0, 297, 298, 299)] == [True, False, False, True]
    # Some symbols pass on a good host only; a clean text passes unless most of its host's fail.
    assert [got[i].kept for i in (1000, 1002, 1300, 2000)] == [False, True, False, False]
    assert got[2000].host_failing > 0.5 > got[1002].host_failing > got[0].host_failing


def test_a_short_text_is_found_in_a_long_one(spark):
    """Containment of whole short texts is 1 or unknown, and that of half texts is off by the sampling error only."""
    draws = random.Random(5)
    words = lambda n: [f"w{draws.randrange(10**6)}" for _ in range(n)]
    rows = []
    for i in range(900):
        short = words(10 + i % 31)
        half = words(400)
        rows.append((len(short) - 4, " ".join(short), " ".join(words(500) + short + words(400)), " ".join(half), " ".join(half[:202] + words(300))))
    df = spark.createDataFrame(rows, "n int, short string, long string, whole string, half string").repartition(4)
    held = lambda a, b: containment(sketch(F.col(a)), sketch(F.col(b)))
    got = df.select("n", held("short", "long").alias("in_long"), held("whole", "half").alias("in_half"), held("short", "half").alias("absent")).collect()
    assert {r.in_long for r in got} == {1.0, None}
    unknown, chance = sum(r.in_long is None for r in got), sum((1 - 1 / SCALE) ** r.n for r in got)
    assert abs(unknown - chance) < 4 * chance**0.5
    assert {r.absent for r in got} <= {0.0, None}
    errors = [r.in_half - 0.5 for r in got]
    assert abs(sum(errors) / len(errors)) < 0.01 and (sum(e * e for e in errors) / len(errors)) ** 0.5 < 0.08


def test_fingerprints_of_odd_texts(docs):
    got = {r.doc_id: r.sketch for r in fingerprints(docs).collect()}
    assert got[3] == got[110] and got[100] == got[101] == got[102] == [] and got[103] == got[104] != []
    assert fingerprints(docs.limit(0)).count() == 0


def test_no_rows(docs):
    assert host_verdicts(docs.limit(0)).count() == 0
