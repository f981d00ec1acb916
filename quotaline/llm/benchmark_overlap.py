"""Finding passages of benchmark questions and answers in training documents.

Items and documents are normalised to lower-case words of letters and digits. Every
window of ten consecutive words of an item goes into an Aho-Corasick automaton over
word numbers, which finds all windows in a document in a single pass. Each word knows
its place in the original text, so passages are reported where they stand there.
"""

from __future__ import annotations

import uuid
from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quotaline.sources.publish import kept
from quotaline.llm.words import Texts, lowered, slices, words

WINDOW = 10
#: Characters of benchmark text in one automaton, about. The documents are read once per automaton.
AUTOMATON_CHARS = 1 << 21

_IN_WORD = np.zeros(256, bool)
_IN_WORD[[*range(ord("0"), ord("9") + 1), *range(ord("a"), ord("z") + 1), *range(0x80, 0x100)]] = True


class Automaton:
    """An automaton over the windows of ``items(id, text)``, and which items hold each window."""

    def __init__(self, items: pa.Table) -> None:
        import ahocorasick

        names = items["id"].to_pylist()
        texts = [(part.first_row, words(lowered(part), _IN_WORD)) for part in slices(items["text"])]
        self.vocabulary = np.unique(np.concatenate([found.key for _, found in texts] or [np.zeros(0, np.uint64)]))
        holders: dict[tuple[int, ...], dict[str, None]] = defaultdict(dict)
        for first_row, found in texts:
            numbers = self.numbered(found.key)
            for row in np.unique(found.row).tolist():
                a, b = np.searchsorted(found.row, (row, row + 1))
                item = numbers[a:b].tolist()
                for i in range(max(1, len(item) - WINDOW + 1)):
                    holders[tuple(item[i : i + WINDOW])][names[first_row + row]] = None
        self.holders = [[name for name in held if name is not None] for held in holders.values()]
        self.matcher = ahocorasick.Automaton(ahocorasick.STORE_ANY, ahocorasick.KEY_SEQUENCE)
        for place, window in enumerate(holders):
            self.matcher.add_word(window, (place, len(window)))
        self.matcher.make_automaton()

    def numbered(self, keys: np.ndarray) -> np.ndarray:
        """The number of each word from 1 on, 0 for words that no item has."""
        if not len(self.vocabulary):
            return np.zeros(len(keys), np.int64)
        at = np.minimum(np.searchsorted(self.vocabulary, keys), len(self.vocabulary) - 1)
        return np.where(self.vocabulary[at] == keys, at + 1, 0)

    def scan(self, texts: Texts) -> tuple[list[int], dict[int, list[dict]], dict[int, set[str]]]:
        """The words of each text, and for those with windows the passages they cover and the items they are from."""
        found = words(lowered(texts), _IN_WORD)
        counts = np.bincount(found.row, minlength=texts.rows).tolist()
        # A number that no window has stands between two texts.
        places = np.arange(len(found.row)) + found.row
        numbers = np.zeros(len(found.row) + texts.rows, np.int64)
        numbers[places] = self.numbered(found.key)
        matches = [(end, *match) for end, match in self.matcher.iter(tuple(numbers.tolist()))] if self.holders and len(numbers) else []
        passages, items = defaultdict(list), defaultdict(set)
        if not matches:
            return counts, passages, items
        last, window, length = np.array(matches, np.int64).T
        after = np.searchsorted(places, last) + 1
        for row, which in np.unique(np.c_[found.row[after - 1], window], axis=0).tolist():
            items[row].update(self.holders[which])
        change = np.zeros(len(places) + 1, np.int64)
        np.add.at(change, after - length, 1)
        np.add.at(change, after, -1)
        hit = np.cumsum(change)[:-1] > 0
        border = np.r_[True, found.row[1:] != found.row[:-1]]
        begins = np.flatnonzero(hit & (border | ~np.r_[False, hit[:-1]]))
        ends = np.flatnonzero(hit & (np.r_[border[1:], True] | ~np.r_[hit[1:], False]))
        # Characters before each byte: all but the continuation bytes of UTF-8 begin one.
        chars = np.r_[0, np.cumsum((texts.data & 0xC0) != 0x80)]
        for begin, end in zip(begins.tolist(), ends.tolist(), strict=True):
            row = int(found.row[begin])
            start, stop = (int(chars[place] - chars[texts.offsets[row]]) for place in (found.start[begin], found.end[end]))
            word = begin - int(np.searchsorted(found.row, row))
            passages[row].append({"word": word, "end_word": word + end - begin + 1, "start": start, "length": stop - start})
        return counts, passages, items


_built: dict[str, Automaton] = {}
_PASSAGES = "array<struct<word: int, end_word: int, start: int, length: int>>"
_PASSAGE_TYPE = pa.list_(pa.struct([(name, pa.int32()) for name in ("word", "end_word", "start", "length")]))


def _scan(name: str, items: pa.Table):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if name not in _built:  # once per Python worker, which runs many tasks
            _built.clear()
            _built[name] = Automaton(items)
        for batch in batches:
            for texts in slices(batch["text"]):
                counts, passages, found = _built[name].scan(texts)
                rows = range(texts.rows)
                columns = [
                    pa.array(counts, pa.int64()),
                    pa.array([passages.get(row, []) for row in rows], _PASSAGE_TYPE),
                    pa.array([sorted(found.get(row, ())) for row in rows], pa.list_(pa.string())),
                ]
                own = batch.slice(texts.first_row, texts.rows)
                yield pa.RecordBatch.from_arrays([own["id"], own["key"], *columns], names=["id", "key", "n_words", "passages", "items"])

    return run


def _joined(lists: pa.Array) -> pa.Array:
    """Sorted passages with those that overlap or touch, found by different automatons, made one."""
    out = []
    for passages in lists.to_pylist():
        done: list[dict] = []
        for p in passages:
            last = done[-1] if done else None
            if last and p["word"] <= last["end_word"]:
                last["length"] = max(last["length"], p["start"] + p["length"] - last["start"])
                last["end_word"] = max(last["end_word"], p["end_word"])
            else:
                done.append(p)
        out.append(done)
    return pa.array(out, _PASSAGE_TYPE)


def benchmark_passages(docs: DataFrame, benchmark: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Where ``docs`` repeat ``benchmark(item_id, text)``: one row per document.

    Returns the id, ``n_words``, ``n_hit`` (words that lie in a window of an item),
    ``items`` (ids of the items with such windows, as sorted strings) and ``passages``,
    ``(start, length)`` in characters of the original text, of which the windows cover every word.

    An item of fewer than ten words is one window, one without words none. A NULL text
    has no words. Items without an id are searched for but not listed. Rows that
    repeat both id and text are one document. Without items nothing is found.
    """
    text = F.col(text_column).cast("string")
    rows = docs.select(F.col(id_column).alias("id"), F.xxhash64(text).alias("key"), text.alias("text"))
    items = benchmark.select(F.col("item_id").cast("string").alias("id"), "text").where("text is not null").distinct()
    parts = (items.agg(F.sum(F.length("text"))).first()[0] or 0) // AUTOMATON_CHARS + 1
    columns = f"id {rows.schema['id'].dataType.simpleString()}, key long, n_words long, passages {_PASSAGES}, items array<string>"
    found = None
    for part in range(parts):
        some = items.where(F.pmod(F.xxhash64("text"), F.lit(parts)) == part).orderBy("id", "text").toArrow()
        scanned = kept(rows.mapInArrow(_scan(uuid.uuid4().hex, some), columns), "passages")
        found = scanned if found is None else found.unionByName(scanned)
    together = found.groupBy("id", "key").agg(
        F.max("n_words").alias("n_words"), F.array_sort(F.flatten(F.collect_set("passages"))).alias("passages"),
        F.array_sort(F.array_distinct(F.flatten(F.collect_set("items")))).alias("items"),
    )
    joined = together.withColumn("passages", F.arrow_udf(_joined, _PASSAGES)("passages"))
    hit = F.aggregate("passages", F.lit(0).cast("long"), lambda n, p: n + p["end_word"] - p["word"])
    places = F.transform("passages", lambda p: F.struct(p["start"].alias("start"), p["length"].alias("length")))
    return joined.select(F.col("id").alias(id_column), "n_words", hit.alias("n_hit"), "items", places.alias("passages"))
