"""Licence notices in documents, by a classifier of word windows and a comparison with templates.

Overlapping windows of about the length of a notice run over each paragraph, so a
notice is found alone on its line and amid prose alike. A logistic regression over
hashed words and word pairs names the licence family of each window or says that it
is none. It is trained on variations of the templates below against stretches of the
corpus. A window is compared with the templates of each family that the classifier finds
likely, and the family counts if the window holds most of a template's words, in order.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quotaline.llm.words import Texts, Words, lowered, mixed, slices, words

#: Wording by which each licence family is commonly stated.
TEMPLATES = {
    "apache": ("licensed under the apache license version", "distributed under the apache license"),
    "bsd": ("released under the bsd license", "redistribution and use in source and binary forms with or without modification are permitted"),
    "creative-commons": ("licensed under cc by", "licensed under a creative commons attribution license"),
    "gpl": ("licensed under the gnu general public license", "free software you can redistribute it under the terms of the gnu general public license"),
    "mit": ("released under the mit license", "permission is hereby granted free of charge to any person obtaining a copy of this software"),
    "mozilla": ("subject to the terms of the mozilla public license",),
    "reserved": ("all rights reserved",),
}
FAMILIES = tuple(TEMPLATES)
#: Words that tell templates of like wording apart; a notice must hold its template's one.
NAMES = frozenset("apache bsd cc creative gnu mit mozilla".split())
BITS = 16
#: Words per window. Windows begin every quarter of their width, so one of them holds a whole notice of up to three quarters.
WIDTHS = (8, 16, 24)
#: Stretches of the corpus that the classifier learns from, at most.
MOST_STRETCHES = 10_000
#: Share of a template's words that must stand in the window, in order.
LEAST_COVER = 0.8
_FILLERS = "this work is the project code see file for details copyright by and its contents are version 1.0 2.0 3 4.0".split()


@dataclass(frozen=True)
class LicenceModel:
    """Per word bucket its weight for each family; the threshold keeps windows without a notice out."""

    weights: np.ndarray
    bias: np.ndarray
    threshold: float


def _plain(texts: Texts) -> Texts:
    """Lower case, with ASCII punctuation as space except line feeds."""
    table = np.arange(256, dtype=np.uint8)
    table[[c for c in range(33, 127) if not chr(c).isalnum()]] = 32
    return lowered(texts)._replace(data=table[lowered(texts).data])


def _paragraphs(texts: Texts) -> tuple[Texts, np.ndarray]:
    """The slice cut at line feeds, and the row each paragraph belongs to."""
    begins = np.union1d(np.flatnonzero(texts.data == 10) + 1, texts.offsets[:-1])
    begins = begins[begins < len(texts.data)]
    return Texts(0, texts.data, np.append(begins, len(texts.data))), np.searchsorted(texts.offsets, begins, "right") - 1


def _pair_keys(key: np.ndarray) -> np.ndarray:
    return mixed(key[:-1] * np.uint64(3) + key[1:])


def _features(texts: Texts) -> tuple[np.ndarray, np.ndarray]:
    """Row and bucket of every word and of every pair of neighbouring words."""
    found = words(texts)
    pair = found.row[1:] == found.row[:-1]
    keys = np.concatenate([found.key, _pair_keys(found.key)[pair]])
    return np.concatenate([found.row, found.row[1:][pair]]), (keys >> np.uint64(64 - BITS)).astype(np.int64)


def _windows(found: Words, rows: int) -> tuple[np.ndarray, np.ndarray]:
    """First word and end of the windows of each width over every row's words."""
    counts = np.bincount(found.row, minlength=rows)
    first = np.cumsum(counts) - counts
    place, left = np.arange(len(found.row)) - first[found.row], counts[found.row]
    begins, ends = [], []
    for width in WIDTHS:
        step = width // 4
        # A window is needed only where the one before it has not reached the row's end.
        at = np.flatnonzero((place % step == 0) & ((place == 0) | (place - step + width < left)))
        begins.append(at)
        ends.append(at + np.minimum(width, left[at] - place[at]))
    return np.concatenate(begins), np.concatenate(ends)


def _logits(found: Words, begin: np.ndarray, end: np.ndarray, weights: np.ndarray, bias: np.ndarray) -> np.ndarray:
    """Each family's logit for the words from ``begin`` to ``end``, from running sums over all words."""
    bucket = lambda keys: (keys >> np.uint64(64 - BITS)).astype(np.int64)
    single, pairs = np.zeros((2, len(found.row) + 1, weights.shape[1]))
    np.cumsum(weights[bucket(found.key)], axis=0, out=single[1:])
    np.cumsum(weights[bucket(_pair_keys(found.key))], axis=0, out=pairs[2:])
    size = np.sqrt(np.maximum(1, (found.end[end - 1] - found.start[begin]) / 6))
    return (single[end] - single[begin] + pairs[end] - pairs[begin + 1]) / size[:, None] + bias


def _as_texts(values: list[str]) -> Texts:
    return next(slices(pa.array(values), 1 << 40))


def train(corpus: DataFrame, sample: int = 3000, steps: int = 300, seed: int = 3) -> LicenceModel:
    """A model against stretches of about ``sample`` texts of ``corpus(text)`` at most."""
    corpus = corpus.where("text is not null")
    rate = min(1.0, sample / max(1, corpus.count()))
    drawn = corpus.where(F.pmod(F.xxhash64("text", F.lit("licences")), F.lit(1 << 20)) < int(rate * (1 << 20))).dropDuplicates()
    known = sorted({t for ts in TEMPLATES.values() for t in ts})
    line = F.explode(F.split("text", "\n")).alias("line")
    lines = drawn.select(line).select(F.trim(F.regexp_replace(F.lower("line"), r"[^\p{L}\p{N}]+", " ")).alias("line"))
    lines = lines.where("line != ''").where(~F.col("line").rlike("|".join(known)))
    parts = lines.select(F.split("line", " ").alias("w")).select("w", F.explode(F.sequence(F.lit(1), F.size("w"), F.lit(WIDTHS[-1]))).alias("at"))
    parts = parts.select(F.array_join(F.slice("w", F.col("at"), F.lit(WIDTHS[-1])), " ").alias("part"))
    others = [r["part"] for r in parts.orderBy(F.xxhash64("part"), "part").limit(MOST_STRETCHES).collect()]
    draws = np.random.default_rng(seed)
    notices, label = [], []
    for k, family in enumerate(FAMILIES):
        for template in TEMPLATES[family]:
            for _ in range(60):
                around = [" ".join(draws.choice(_FILLERS, draws.integers(0, 5))) for _ in range(2)]
                notices.append(f"{around[0]} {template} {around[1]}")
                label.append(k)
    # Fillers alone are no notice.
    others += [" ".join(draws.choice(_FILLERS, 6)) for _ in range(200)]
    texts = _as_texts(notices + others)
    truth = np.zeros((texts.rows, len(FAMILIES)))
    truth[np.arange(len(notices)), label] = 1
    row, bucket = _features(texts)
    inside = np.unique(bucket[row < len(notices)])
    weights, bias = np.zeros((1 << BITS, len(FAMILIES))), np.full(len(FAMILIES), -3.0)
    weights[inside] = 1e-6
    at = np.searchsorted(inside, bucket)
    telling = (at < len(inside)) & (inside[np.minimum(at, len(inside) - 1)] == bucket)
    row, at = row[telling], at[telling]
    size = np.sqrt(np.maximum(1, np.diff(texts.offsets) / 6))
    x = np.zeros((texts.rows, len(inside)), np.float32)
    np.add.at(x, (row, at), 1)
    x /= size[:, None]
    balance = np.where(np.arange(texts.rows) < len(notices), 1 / len(notices), 1 / len(others))[:, None]
    w = np.zeros((len(inside), len(FAMILIES)))
    for _ in range(steps):
        error = (1 / (1 + np.exp(-np.clip(x @ w + bias, -30, 30))) - truth) * balance
        w -= 4.0 * (x.T @ error + 1e-5 * w)
        bias -= 4.0 * error.sum(0)
    weights[inside] = w
    # One stretch of the corpus in a thousand may pass on to the comparison, or more if notices need it.
    score = (x @ w + bias).max(1)
    free, meant = np.quantile(score[len(notices) :], 0.999), score[: len(notices)].min()
    return LicenceModel(weights, bias, float(min(max(-1.0, free), meant)))


def _in_order(window: list[str], template: list[str]) -> int:
    """How many of the template's words the window holds in the template's order."""
    best = [0] * (len(template) + 1)
    for word in window:
        for i in range(len(template), 0, -1):
            if word == template[i - 1]:
                best[i] = max(best[i], best[i - 1] + 1)
        for i in range(1, len(template) + 1):
            best[i] = max(best[i], best[i - 1])
    return best[-1]


def covers(window: list[str], template: list[str]) -> float:
    """Share of the template's words found in the window in the template's order.

    0 unless the licence's name is there and followed by the template's next word:
    what the MIT Press releases is not under the MIT License.
    """
    name = next((i for i, word in enumerate(template) if word in NAMES), None)
    if name is None:
        return _in_order(window, template) / len(template)
    around = lambda at: _in_order(window[:at], template[:name]) + 1 + _in_order(window[at + 1 :], template[name + 1 :])
    named = template[name : name + 2]
    return max((around(at) for at in range(len(window)) if window[at : at + 2] == named), default=0) / len(template)


def _scan(model: LicenceModel):
    templates = {family: [t.split() for t in ts] for family, ts in TEMPLATES.items()}

    def families(texts: Texts) -> list[dict[int, set[str]]]:
        """Per row the families stated in each paragraph that states any."""
        parts, owner = _paragraphs(texts)
        out: list[dict[int, set[str]]] = [{} for _ in range(texts.rows)]
        parts = _plain(parts)
        found = words(parts)
        if not len(found.row):
            return out
        begin, end = _windows(found, parts.rows)
        logits = _logits(found, begin, end, model.weights, model.bias)
        for i in np.flatnonzero(logits.max(1) > model.threshold).tolist():
            window = parts.data[found.start[begin[i]] : found.end[end[i] - 1]].tobytes().decode(errors="replace").split()
            part = int(found.row[begin[i]])
            likely = [family for family, logit in zip(templates, logits[i], strict=True) if logit > model.threshold]
            stated = {family for family in likely if max(covers(window, t) for t in templates[family]) >= LEAST_COVER}
            if stated:
                out[owner[part]].setdefault(part, set()).update(stated)
        return out

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for texts in slices(batch.column(1)):
                found = families(texts)
                yield pa.RecordBatch.from_arrays(
                    [
                        batch.column(0).slice(texts.first_row, texts.rows),
                        pa.array([sorted(set().union(*f.values())) for f in found], pa.list_(pa.string())),
                        pa.array([len(f) for f in found], pa.int64()),
                    ],
                    names=["id", "licences", "n_notices"],
                )

    return run


def licence_notices(docs: DataFrame, model: LicenceModel, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """``(id, licences, n_notices)`` for every row: the licence families stated in the text, and in how many paragraphs.

    A text without notices, an empty one and NULL have an empty list and 0.
    """
    texts = docs.select(F.col(id_column).alias("id"), F.col(text_column).cast("string").alias("text"))
    kind = texts.schema["id"].dataType.simpleString()
    return texts.mapInArrow(_scan(model), f"id {kind}, licences array<string>, n_notices long").withColumnRenamed("id", id_column)
