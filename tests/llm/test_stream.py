from __future__ import annotations

import os
import random
from zlib import crc32

import numpy as np
from pyspark.sql import functions as F

from plain_words import words_of
from quotaline.llm import curriculum, packing
from quotaline.llm.queries import tokenizer_path
from quotaline.llm.storage import with_place
from quotaline.sources.publish import kept


def test_packing_is_an_exact_round_trip(docs, texts):
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(tokenizer_path())
    assert os.path.exists(tokenizer_path())
    pieces, sequences = {}, {}
    for r in packing.pack(docs, tokenizer_path()).collect():
        pieces.setdefault(r.id, []).append(r)
        sequences.setdefault(r.sequence_id, []).append((r.offset, r.length))
    for i, text, _ in texts:
        ids = np.array([*tokenizer.encode(text or "", add_special_tokens=False).ids, 2], "<u4")
        parts = sorted(pieces[i], key=lambda r: r.start)
        assert [r.start for r in parts] == list(np.cumsum([0, *[r.length for r in parts]])[:-1])
        assert sum(r.length for r in parts) == len(ids) == parts[0].doc_tokens
        assert all(crc32(ids[r.start : r.start + r.length].tobytes()) == r.ids_crc32 for r in parts)
    for parts in sequences.values():
        end = 0
        for offset, length in sorted(parts):
            assert offset == end
            end += length
        assert end <= packing.WINDOW
    used = sum(r.length for p in pieces.values() for r in p)
    assert len(sequences) <= used / packing.WINDOW + 2


def test_special_tokens_count_only_as_spelled(spark):
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(tokenizer_path())
    texts = ["a <|endoftext|> b", "a <|ENDOFTEXT|> b", "x<|EndOfText|>. <|endoftext|><|ENDOFTEXT|>, <|startoftext|>é", "<|STARTOFTEXT|> <|endoftext|"]
    got = packing.pack(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").coalesce(1), tokenizer_path()).collect()
    want = {i: np.array([*tokenizer.encode(text, add_special_tokens=False).ids, 2], "<u4") for i, text in enumerate(texts)}
    assert {r.id: (r.length, r.ids_crc32) for r in got} == {i: (len(ids), crc32(ids.tobytes())) for i, ids in want.items()}


def test_least_squares_stays_non_negative_and_fits():
    a = np.array([[1.0, 1, 0], [0, 1, 1], [1, 0, 1], [0, 0, 1]])
    x = np.array([2.0, 0, 3])
    np.testing.assert_allclose(packing.non_negative_least_squares(a, a @ x), x, atol=1e-6)
    assert (packing.non_negative_least_squares(a, -np.ones(4)) == 0).all()


def test_sources_meet_their_targets(docs, texts):
    sized = docs.select("doc_id", "source", F.size(F.array_remove(F.split(F.coalesce("text", F.lit("")), r"[\x20\x09-\x0D]+"), "")).cast("long").alias("size"))
    rows = {r.doc_id: r for r in curriculum.mix(sized, curriculum.source_sizes(sized)).collect()}
    assert {i: rows[i].size for i, _, _ in texts} == {i: len(words_of(text)) for i, text, _ in texts}
    sources = {}
    for r in rows.values():
        assert r.taken <= 3 * r.size and list(r.positions) == sorted(r.positions)
        assert all(0 <= p <= 1 for p in r.positions)
        sources.setdefault(r.source, []).append(r)
    total = sum(r.size for r in rows.values())
    assert abs(sum(s[0].target for s in sources.values()) - total) < 1e-6
    for rows in sources.values():
        largest = max(r.size for r in rows)
        assert abs(sum(r.taken for r in rows) - rows[0].target) <= largest


def test_small_sources_stop_at_three_passes(spark):
    sizes = spark.createDataFrame([("a", 1, 10), ("b", 1, 100), ("c", 1, 1000), (None, 1, 0)], "source string, docs long, source_size long")
    got = {r.source: round(r.target, 6) for r in curriculum.source_targets(sizes).collect()}
    # 1110 words by weights 5, 2, 1, 5: a and NULL stop at 30 and 0, then b at 300.
    assert got == {"a": 30, "b": 300, "c": 780, None: 0}


def test_targets_equal_sharing_in_turns(spark):
    """Random sizes with many ties, against the rule as written: stop at three times the size, share the excess again."""
    draws = random.Random(1)
    for _ in range(12):
        names = [f"s{i}" for i in range(draws.randint(1, 7))] + [None]
        sizes = {name: draws.choice([0, 100, 100, 100, 250, 6000]) for name in names}
        weight = {name: (5, 2, 1)[i % 3] for i, name in enumerate(names)}
        target, rest, free = {}, sum(sizes.values()), set(names)
        while free:
            share = {n: rest * weight[n] / sum(weight[m] for m in free) for n in free}
            full = {n for n in free if share[n] > 3 * sizes[n]} or free
            target |= {n: min(share[n], 3 * sizes[n]) for n in full}
            rest, free = rest - sum(target[n] for n in full), free - full
        table = spark.createDataFrame([(n, 1, size) for n, size in sizes.items()], "source string, docs long, source_size long")
        got = {r.source: r.target for r in curriculum.source_targets(table).collect()}
        assert all(abs(got[n] - target[n]) < 1e-6 for n in names) and abs(sum(got.values()) - sum(sizes.values())) < 1e-6, sizes


def test_stages_keep_the_columns_of_the_input(spark):
    import corpus_pipeline

    added = {"size": 999, "target": 7, "taken": 1, "source_size": 2, "positions": 3, "identified": 4, "n_replaced": 5}
    prose = "the quick brown fox jumps over the lazy dog and runs away from it".split()
    draws = random.Random(2)
    rows = [(i, " ".join(draws.choices(prose, k=60)), "en", "s", 1, *added.values()) for i in range(40)]
    schema = "doc_id long, text string, lang string, source string, n_chars long, " + ", ".join(f"{name} int" for name in added)
    docs = spark.createDataFrame(rows, schema)
    for _, stage in corpus_pipeline.STAGES[:-1]:
        kept_docs = stage(spark, docs, "unused")
        assert kept_docs.schema.fieldNames() == docs.schema.fieldNames()
        assert {tuple(r)[5:] for r in kept_docs.collect()} == {tuple(added.values())}


def test_stream_is_in_training_order_and_whole(docs):
    stream = curriculum.curriculum(docs)
    assert stream.columns == docs.columns
    assert stream.count() > 0 and curriculum.curriculum(docs.limit(0)).count() == 0
    assert packing.pack(docs.limit(0), tokenizer_path()).count() == 0


def test_sequences_follow_the_stream(spark, monkeypatch):
    monkeypatch.setattr(packing, "GROUP", 100)
    # Three passes over 200 made-up documents of different lengths.
    rows = [(turn * 200 + i, i, " ".join([f"word{i}"] * (50 + i * 7 % 400))) for turn in range(3) for i in range(200)]
    ordered = spark.createDataFrame(rows, "at long, doc_id long, text string").repartitionByRange(4, "at").sortWithinPartitions("at")
    stream = with_place(kept(ordered, "stream"), "place")
    assert stream.where("place != at").count() == 0 and stream.count() == len(rows)
    packed = packing.pack(stream.withColumn("doc_id", F.struct("doc_id", "at")), tokenizer_path(), place_column="place").collect()
    assert {r.id["at"] for r in packed} == set(range(600))
    sequences = {}
    for r in packed:
        sequences.setdefault(r.sequence_id, []).append(r.id)
    means = [np.mean([i["at"] for i in sequences[number]]) for number in sorted(sequences)]
    assert len(means) > 20 and means == sorted(means)
    assert all(len({i["doc_id"] for i in ids}) == len(ids) for ids in sequences.values())
