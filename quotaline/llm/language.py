"""Language identification from averaged subword embeddings.

A text is the average of the embeddings of its hashed byte n-grams, followed by
a linear softmax over the languages. The model is trained by stochastic
gradient descent in numpy on a bounded sample, and its confidence is calibrated
on texts it has not seen, so that a prediction can be rejected by the chance of
its being wrong.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quotaline.llm.words import Texts, lowered, slices

UNKNOWN = "und"
BUCKETS = 1 << 14
NGRAM_BYTES = (3, 4)
_FACTORS = (2654435761, 2246822519, 3266489917, 668265263)


@dataclass(frozen=True)
class LanguageModel:
    """Per n-gram bucket its contribution to each language's logit, with bias and temperature."""

    languages: tuple[str, ...]
    table: np.ndarray
    bias: np.ndarray
    temperature: float


def ngram_buckets(data: np.ndarray, size: int) -> np.ndarray:
    """The bucket of the ``size``-byte n-gram that begins at each byte."""
    total = np.zeros(max(0, len(data) - size + 1), np.uint32)
    for i in range(size):
        total += data[i : i + len(total)] * np.uint32(_FACTORS[i])
        total ^= total >> np.uint32(15)
    total *= np.uint32(_FACTORS[0])
    return total >> np.uint32(32 - 14)


def _examples(stretches: int):
    """Shares of n-gram buckets in each whole text and in a few random stretches of it, as short inputs occur too."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for texts in slices(batch["text"]):
                texts = lowered(texts)
                for row, key in enumerate(batch["key"][texts.first_row : texts.first_row + texts.rows].to_pylist()):
                    data = texts.data[texts.offsets[row] : texts.offsets[row + 1]]
                    draws = np.random.default_rng(abs(key))
                    parts = [data]
                    for _ in range(stretches):
                        size = int(np.exp(draws.uniform(np.log(12), np.log(400))))
                        start = int(draws.integers(0, max(1, len(data) - size)))
                        parts.append(data[start : start + size])
                    for part, piece in enumerate(parts):
                        found = np.concatenate([ngram_buckets(piece, size) for size in NGRAM_BYTES])
                        bucket, count = np.unique(found, return_counts=True)
                        shares = (count / max(1, len(found))).astype(np.float32)
                        rows.append((texts.first_row + row, part, bucket.astype(np.int16), shares))
            if rows:
                at, part, buckets, shares = zip(*rows, strict=True)
                names = ["key", "part", "label", "buckets", "shares"]
                own = [batch[name].take(pa.array(at)) for name in ("key", "label")]
                yield pa.RecordBatch.from_arrays(
                    [own[0], pa.array(part, pa.int32()), own[1], pa.array(buckets, pa.list_(pa.int16())), pa.array(shares, pa.list_(pa.float32()))], names
                )

    return run


class _Counted:
    """Examples as flat arrays: where each begins, its buckets and their shares."""

    def __init__(self, rows: pa.Table) -> None:
        rows = rows.sort_by([("key", "ascending"), ("label", "ascending"), ("part", "ascending")]).combine_chunks()
        self.labels = rows["label"].to_pylist()
        self.ends = np.concatenate([[0], np.cumsum(pc.list_value_length(rows["buckets"]).to_numpy())]).astype(np.int64)
        self.buckets, self.shares = (pc.list_flatten(rows[name]).to_numpy() for name in ("buckets", "shares"))

    def matrix(self, examples: np.ndarray) -> np.ndarray:
        out = np.zeros((len(examples), BUCKETS), np.float32)
        for i, example in enumerate(examples):
            span = slice(self.ends[example], self.ends[example + 1])
            out[i, self.buckets[span]] = self.shares[span]
        return out


def _softmax(logits: np.ndarray) -> np.ndarray:
    high = np.exp(logits - logits.max(1, keepdims=True))
    return high / high.sum(1, keepdims=True)


def train(
    labelled: DataFrame, per_language: int = 1500, dimensions: int = 16, epochs: int = 3, seed: int = 5, most_texts: int = 12_000
) -> LanguageModel:
    """A model of the values of ``labelled(text, label)``; rows with a NULL are left out.

    ``per_language`` bounds the expected number of different texts learnt from per
    language, and ``most_texts`` that of all languages together; which ones is decided by
    a hash of the text, so reruns agree. They are counted whole where they lie: only the
    counts, at most one per n-gram bucket, reach the driver. A table without labelled
    texts gives a model that knows no language.
    """
    labelled = labelled.where("text is not null and label is not null").select("text", "label")
    totals = {r["label"]: r["count"] for r in labelled.groupBy("label").count().collect()}
    names = tuple(sorted(totals))
    if not names:
        return LanguageModel((), np.zeros((BUCKETS, 0), np.float32), np.zeros(0, np.float32), 1.0)
    wanted = min(per_language, most_texts / len(names))
    rates = F.create_map(*[F.lit(x) for name in names for x in (name, min(1.0, wanted / totals[name]))])
    drawn = labelled.where(F.pmod(F.xxhash64("text"), F.lit(1 << 20)) < rates[F.col("label")] * (1 << 20)).dropDuplicates()
    counts = drawn.select("text", "label", F.xxhash64("text").alias("key")).mapInArrow(
        _examples(2), "key long, part int, label string, buckets array<smallint>, shares array<float>"
    )
    counted = _Counted(counts.toArrow())
    draws = np.random.default_rng(seed)
    truth = np.searchsorted(names, counted.labels)
    texts = draws.permutation(len(truth) // 3)
    held = max(1, len(texts) // 5)
    parts = lambda chosen: (chosen[:, None] * 3 + np.arange(3)).ravel()
    examples, unseen = parts(texts[held:] if len(texts) > held else texts), parts(texts[:held])
    embedding = draws.normal(0, 0.1, (BUCKETS, dimensions)).astype(np.float32)
    weights, bias = np.zeros((dimensions, len(names)), np.float32), np.zeros(len(names), np.float32)
    for epoch in range(epochs):
        order = draws.permutation(examples)
        for batch in np.array_split(order, max(1, len(order) // 64)):
            inputs = counted.matrix(batch)
            hidden = inputs @ embedding
            error = _softmax(hidden @ weights + bias)
            error[np.arange(len(batch)), truth[batch]] -= 1
            step = 2.0 / (1 + epoch) / len(batch)
            back = error @ weights.T
            weights -= step * hidden.T @ error * 10
            bias -= step * error.sum(0) * 0.1
            embedding -= step * BUCKETS / 64 * (inputs.T @ back)
    table = embedding @ weights
    logits = np.concatenate([counted.matrix(unseen[i : i + 64]) @ table + bias for i in range(0, len(unseen), 64)])
    loss = lambda t: -np.log(_softmax(logits / t)[np.arange(len(unseen)), truth[unseen]] + 1e-9).mean()
    return LanguageModel(names, table, bias, float(min(np.geomspace(0.05, 5, 40), key=loss)))


def _scores(model: LanguageModel, texts: Texts) -> np.ndarray:
    """Calibrated probability of each language for each text of the slice."""
    texts = lowered(texts)
    length = np.diff(texts.offsets)
    total = np.zeros((texts.rows, len(model.languages)), np.float64)
    seen = np.zeros(texts.rows)
    for size in NGRAM_BYTES:
        rows = np.flatnonzero(length >= size)
        if len(rows):
            gained = model.table[ngram_buckets(texts.data, size)]
            for back in range(1, size):  # n-grams that would run into the next text
                at = texts.offsets[1:] - back
                gained[at[(at >= 0) & (at < len(gained))]] = 0
            total[rows] += np.add.reduceat(gained, texts.offsets[rows], axis=0, dtype=np.float64)
            seen[rows] += length[rows] - size + 1
    return _softmax((total / np.maximum(seen, 1)[:, None] + model.bias) / model.temperature)


def identified(model: LanguageModel, text: Column) -> Column:
    """``struct(language, score)`` of a text column.

    NULL texts and those without a letter are ``und`` with score 0; every other
    text gets its likeliest language and the calibrated probability of that.
    """

    @F.arrow_udf("language string, score double")
    def predict(column: pa.Array) -> pa.Array:
        names, scores = [np.zeros(0, object)], [np.zeros(0)]
        for texts in slices(column):
            chance = _scores(model, texts)
            names.append(np.array(model.languages, object)[chance.argmax(1)])
            scores.append(chance.max(1))
        fields = [pa.array(np.concatenate(names), pa.string()), pa.array(np.concatenate(scores), pa.float64())]
        return pa.StructArray.from_arrays(fields, ["language", "score"])

    unknown = F.struct(F.lit(UNKNOWN).alias("language"), F.lit(0.0).alias("score"))
    if not model.languages:
        return unknown
    has_letter = F.coalesce(text.rlike(r"\p{L}"), F.lit(False))
    return F.when(has_letter, predict(text)).otherwise(unknown)


def with_language(docs: DataFrame, model: LanguageModel, text_column: str = "text", least: float = 0.5) -> DataFrame:
    """``docs`` with a column ``identified(language, score, rejected)``, which replaces one of that name.

    A prediction is rejected when the calibrated chance of its being right is below
    ``least``, and so is a text without letters. Rows and other columns stay as they are.
    """
    found = docs.withColumn("identified", identified(model, F.col(text_column)))
    rejected = F.col("identified.score") < least
    return found.withColumn("identified", F.col("identified").withField("rejected", rejected))
