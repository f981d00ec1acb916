"""Near-duplicate documents by HyperMinHash sketches, banding and exact confirmation.

Documents are linked when the Jaccard similarity of their word-shingle sets
reaches a threshold, and grouped by the links:

1. One pass over the texts sketches each shingle set: the hash space is cut in
   ``BUCKETS`` buckets and each keeps its smallest hash as a 16-bit register
   (leading-zero count and mantissa). Documents with equal sets become one class.
2. Bands of registers bring similar classes together. Every class of a band
   bucket is first compared with two members that the bucket picks, which gathers
   most near copies in clusters. Buckets that still hold several clusters compare
   the members of different ones and merge those whose sketches may reach the
   threshold. Clusters then hold every pair that can be linked, while texts that
   merely share a passage stay apart.
3. Within each cluster, sketches with collision-corrected estimates rule out
   distant pairs, and the full shingle sets decide the others. Pairs that are
   already connected through other links are not looked at again.

Buckets and clusters of many classes are dealt out as pairs of blocks.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quotaline.llm.words import lowered, mixed, shingles, slices, words
from quotaline.operators.components import components
from quotaline.sources.publish import kept

BUCKETS = 256
MANTISSA_BITS = 10
BANDS = 40
BAND_REGISTERS = 8
#: Registers whose low bytes are compared with those of a bucket's picks.
DIGEST = 128
#: Classes in a block, and in a task unit made of small clusters.
BLOCK = 400
#: The same for band buckets, of which only sketches are compared.
BUCKET_BLOCK = 4000

_EMPTY = np.uint16(0xFFFF)
_SHIFTS = np.random.default_rng(11).permutation(np.arange(1, BUCKETS))
_BAND_PICKS = np.stack([np.random.default_rng(100 + b).choice(BUCKETS, BAND_REGISTERS, replace=False) for b in range(BANDS)])


def registers(row: np.ndarray, key: np.ndarray, rows: int) -> np.ndarray:
    """HyperMinHash registers of each row's shingle hashes (sorted by row and hash).

    A hash's first 8 bits name its bucket. The bucket's smallest remainder is
    stored as the number of its leading zeros (6 bits) and the bits after the
    first one (10 bits). Empty buckets copy the next filled one in a fixed
    order of buckets, so that registers of small sets agree as often as those
    of large sets do.
    """
    out = np.full((rows, BUCKETS), _EMPTY)
    bucket = (key >> np.uint64(56)).astype(np.int64)
    first = np.ones(len(key), bool)
    first[1:] = (row[1:] != row[:-1]) | (bucket[1:] != bucket[:-1])
    rest = (key[first] << np.uint64(8)) | np.uint64(255)
    zeros = 64 - np.frexp(rest.astype(np.float64))[1]
    zeros = np.maximum(zeros, 0).astype(np.uint64)
    mantissa = (rest << zeros << np.uint64(1)) >> np.uint64(64 - MANTISSA_BITS)
    out[row[first], bucket[first]] = ((zeros << np.uint64(MANTISSA_BITS)) | mantissa).astype(np.uint16)
    open_rows = np.flatnonzero((out == _EMPTY).any(1) & (out != _EMPTY).any(1))
    filled = out[open_rows]
    source = filled.copy()
    for shift in _SHIFTS:
        if not len(open_rows):
            break
        filled = np.where(filled == _EMPTY, np.roll(source, -int(shift), 1), filled)
        done = (filled != _EMPTY).all(1)
        if done.any():
            out[open_rows[done]] = filled[done]
            open_rows, filled, source = open_rows[~done], filled[~done], source[~done]
    return out


def chance_agreement(n: np.ndarray, m: np.ndarray) -> np.ndarray:
    """Probability that registers of two disjoint sets of ``n`` and ``m`` shingles agree.

    The smallest of k values in a bucket falls below x with probability
    1 - exp(-kx); agreement needs the same leading-zero count and then the same
    mantissa, one of 2**MANTISSA_BITS nearly equal cells.
    """
    n, m = np.maximum(n / BUCKETS, 1.0), np.maximum(m / BUCKETS, 1.0)
    total = 0.0
    for zeros in range(40):
        low, high = 2.0 ** -(zeros + 1), 2.0**-zeros
        total = total + (np.exp(-n * low) - np.exp(-n * high)) * (np.exp(-m * low) - np.exp(-m * high))
    return total / 2**MANTISSA_BITS


def estimated_similarity(agreeing: np.ndarray, n: np.ndarray, m: np.ndarray) -> np.ndarray:
    """Jaccard similarity from the share of agreeing registers, less what chance makes agree."""
    chance = chance_agreement(n, m)
    return np.clip((agreeing - chance) / (1 - chance), 0, 1)


def _sketch(width: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for texts in slices(batch.column(1)):
                found = words(lowered(texts))
                row, key = shingles(found, texts.rows, width)
                count = np.bincount(row, minlength=texts.rows)
                sums = np.zeros((2, texts.rows), np.uint64)
                if len(key):
                    at = np.flatnonzero(np.r_[True, row[1:] != row[:-1]])
                    for i, salt in enumerate((1, 2)):
                        sums[i, row[at]] = np.add.reduceat(mixed(key + np.uint64(salt)), at)
                sketch = registers(row, key, texts.rows)
                yield pa.RecordBatch.from_arrays(
                    [
                        batch.column(0).slice(texts.first_row, texts.rows),
                        pa.array(count.astype(np.int64)),
                        pa.array(sums[0].view(np.int64)),
                        pa.array(sums[1].view(np.int64)),
                        _binary(_planes(sketch)),
                    ],
                    names=["id", "n_shingles", "set_a", "set_b", "registers"],
                )

    return run


def _binary(rows: np.ndarray) -> pa.Array:
    """One binary value for each row of a byte matrix."""
    size = rows.shape[1]
    ends = pa.py_buffer(np.arange(0, (len(rows) + 1) * size, size, dtype=np.int32))
    return pa.Array.from_buffers(pa.binary(), len(rows), [None, ends, pa.py_buffer(np.ascontiguousarray(rows))])


def _matrix(column: pa.Array) -> np.ndarray:
    """The inverse of :func:`_binary` for values of equal length."""
    return np.frombuffer(b"".join(column.to_pylist()), np.uint8).reshape(len(column), -1)


def _planes(sketch: np.ndarray) -> np.ndarray:
    """Each row's registers as bytes, all low bytes first: a prefix of them is a smaller sketch."""
    return np.concatenate([sketch & 255, sketch >> 8], 1).astype(np.uint8)


def _band_keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        if not batch.num_rows:
            continue
        planes = _matrix(batch.column(1)).astype(np.uint16)
        sketch = planes[:, :BUCKETS] | planes[:, BUCKETS:] << 8
        keys = np.zeros((BANDS, batch.num_rows), np.uint64)
        for band in range(BANDS):
            packed = np.ascontiguousarray(sketch[:, _BAND_PICKS[band]]).view(np.uint64)
            keys[band] = mixed(mixed(packed[:, 0] + np.uint64(band)) ^ packed[:, 1])
        ids = np.tile(batch.column(0).to_numpy(), BANDS)
        yield pa.RecordBatch.from_arrays([pa.array(keys.ravel().view(np.int64)), pa.array(ids)], names=["band", "id"])


def _alike(share: float):
    """Pairs whose estimated similarity reaches ``share``."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                agree = (_matrix(batch.column(2)) == _matrix(batch.column(3))).mean(1)
                yield batch.filter(pa.array(agree >= share)).select([0, 1])

    return run


def _slack(share: float, errors: float, size: np.ndarray) -> np.ndarray:
    """How far an estimate may lie below a similarity of ``share``, in standard errors of BUCKETS draws, which repeat in small sets."""
    return errors * np.sqrt(share * (1 - share) * (1 / BUCKETS + 1 / size))


def _bridges(share: float):
    """Links ``(a, b)`` between clusters that meet in the band buckets of one unit and may hold a pair to be linked."""

    def run(unit: pa.Table) -> pa.Table:
        unit = unit.sort_by([("band", "ascending"), ("id", "ascending")]).combine_chunks()
        cluster, band, side, size = (unit[c].to_numpy() for c in ("cluster", "band", "side", "n_shingles"))
        sketch = _matrix(unit["low_bytes"].combine_chunks())
        merged = cluster.copy()
        links = []
        for members in np.split(np.arange(len(band)), np.flatnonzero(band[1:] != band[:-1]) + 1):
            for k, i in enumerate(members[:-1]):
                others = members[k + 1 :]
                others = others[(merged[others] != merged[i]) & ((side[i] == 0) | (side[others] != side[i]))]
                small, large = np.minimum(size[i], size[others]), np.maximum(size[i], size[others])
                others = others[small >= share * large]
                if len(others):
                    agree = (sketch[others] == sketch[i]).mean(1)
                    near = others[agree >= share - _slack(share, 4, size[others])]
                    if len(near):
                        links += [(cluster[i], c) for c in np.unique(cluster[near])]
                        merged[np.isin(merged, merged[near])] = merged[i]
        a, b = np.array(links, np.int64).reshape(-1, 2).T
        return pa.table({"a": a, "b": b})

    return run


def _confirmed(numerator: int, denominator: int, width: int):
    """Links between the classes of one unit whose full sets reach the threshold."""

    def run(unit: pa.Table) -> pa.Table:
        unit = unit.sort_by([("cluster", "ascending"), ("id", "ascending")]).combine_chunks()
        ids, cluster = unit["id"].to_numpy(), unit["cluster"].to_numpy()
        side = unit["side"].to_numpy()
        sets: list[np.ndarray] = []
        sketches = []
        for texts in slices(unit["text"]):
            row, key = shingles(words(lowered(texts)), texts.rows, width)
            sets += np.split(key, np.searchsorted(row, np.arange(1, texts.rows)))
            sketches.append(registers(row, key, texts.rows))
        sketch, size = np.concatenate(sketches), np.array([len(s) for s in sets])
        links = []
        for members in np.split(np.arange(len(ids)), np.flatnonzero(cluster[1:] != cluster[:-1]) + 1):
            links += _links_within(members, side, sets, sketch, size, numerator, denominator)
        a, b = np.array(links, np.int64).reshape(-1, 2).T
        return pa.table({"a": ids[a], "b": ids[b]})

    return run


def _links_within(members, side, sets, sketch, size, numerator, denominator) -> list[tuple[int, int]]:
    """A spanning set of the confirmed links among ``members``.

    Rows of side 1 and 2 are two blocks of a cluster, compared across only;
    side 0 is a whole cluster or one block, compared within.
    """
    pairs = []
    share = numerator / denominator
    for k, i in enumerate(members[:-1]):
        others = members[k + 1 :]
        if side[i]:
            others = others[side[others] != side[i]]
        small, large = np.minimum(size[i], size[others]), np.maximum(size[i], size[others])
        others = others[denominator * small >= numerator * large]
        if len(others):
            estimate = estimated_similarity((sketch[others] == sketch[i]).mean(1), size[i], size[others])
            near = estimate >= share - _slack(share, 5, size[others])
            pairs += zip(-estimate[near], np.full(near.sum(), i), others[near], strict=True)
    root = {i: i for i in members}

    def find(i):
        while root[i] != i:
            root[i] = root[root[i]]
            i = root[i]
        return i

    links = []
    for _, i, j in sorted(pairs):
        a, b = find(i), find(j)
        if a != b:
            common = len(np.intersect1d(sets[i], sets[j], assume_unique=True))
            if denominator * common >= numerator * (size[i] + size[j] - common):
                root[max(a, b)] = min(a, b)
                links.append((i, j))
    return links


def near_duplicates(
    docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", percent: int = 80, width: int = 5
) -> DataFrame:
    """``(id, n_shingles, component, kept)`` for every row of ``docs``.

    Words are compared with A-Z in lower case. Two documents are linked when the
    intersection of their sets of ``width``-word shingles is at least ``percent``
    percent of the union. ``component`` is the smallest id reachable over links,
    and the row that bears it is ``kept``. Ids are integers. A shorter text has its
    whole word sequence as its one shingle. A NULL text or one without words has an
    empty set and is linked with nothing. Rows with a repeated id have one component
    if their texts are equal; a NULL id gives a NULL component and is kept.
    """
    texts = docs.select(F.col(id_column).cast("long").alias("id"), F.col(text_column).cast("string").alias("text"))
    sketches = kept(
        texts.mapInArrow(_sketch(width), "id long, n_shingles long, set_a long, set_b long, registers binary"), "sketches"
    )
    same = ["n_shingles", "set_a", "set_b"]
    classes = kept(
        sketches.where("n_shingles > 0 and id is not null").groupBy(*same).agg(F.min("id").alias("class")), "classes"
    )
    heads = classes.select(F.col("class").alias("id"), *same)
    heads = kept(sketches.join(heads, ["id", *same], "left_semi").select("id", "n_shingles", "registers").dropDuplicates(["id"]), "heads")
    clusters = _clusters(heads, percent / 100)
    links = _confirmed_links(texts.where("text is not null"), clusters, percent, width)
    merged = components(links).select(F.col("node").alias("class"), "component")
    labels = classes.join(merged, "class", "left").select(*same, F.coalesce("component", "class").alias("component"))
    out = sketches.drop("registers").join(labels, same, "left")
    component = F.when(F.col("n_shingles") > 0, F.coalesce("component", "id")).otherwise(F.col("id"))
    out = out.select("id", "n_shingles", component.alias("component"))
    return out.withColumn("kept", F.coalesce(F.col("id") == F.col("component"), F.lit(True)))


def _clusters(heads: DataFrame, share: float) -> DataFrame:
    """``(id, cluster)`` of the classes that may be linked with others; no link leaves its cluster."""
    bands = kept(heads.select("id", "registers").mapInArrow(_band_keys, "band long, id long"), "bands")
    # The two picks differ from band to band, so no single class stands for all its neighbours.
    order = F.struct(F.xxhash64("band", "id").alias("rank"), "id")
    picks = bands.groupBy("band").agg(F.min(order)["id"].alias("low"), F.max(order)["id"].alias("high")).where("low <> high")
    shared = kept(bands.join(picks, "band"), "shared-bands")
    met = shared.select("id", F.explode(F.array("low", "high")).alias("other")).where("id <> other")
    met = met.select(F.least("id", "other").alias("a"), F.greatest("id", "other").alias("b")).distinct()
    digest = F.col("registers").substr(1, DIGEST)
    left, right = (heads.select(F.col("id").alias(c), digest.alias(f"{c}_digest")) for c in "ab")
    pairs = met.join(left, "a").join(right, "b").select("a", "b", "a_digest", "b_digest")
    found = components(pairs.mapInArrow(_alike(share), "a long, b long"))
    found = kept(found.select(F.col("node").alias("id"), F.col("component").alias("cluster")), "gathered")

    merged = components(_links_between(shared.select("band", "id"), found, heads, share))
    merged = kept(merged.select(F.col("node").alias("cluster"), "component"), "merged")
    grown = found.join(merged, "cluster", "left").select("id", F.coalesce("component", "cluster").alias("cluster"))
    single = merged.select(F.col("cluster").alias("id"), F.col("component").alias("cluster"))
    return grown.unionByName(single.join(found, "id", "left_anti"))


def _links_between(shared: DataFrame, found: DataFrame, heads: DataFrame, share: float) -> DataFrame:
    """Links between clusters, from the band buckets that hold members of several. A class in no cluster is its own."""
    members = shared.join(found, "id", "left").withColumn("cluster", F.coalesce("cluster", "id"))
    # Near copies meet in many bands. Of buckets with the same members, one is enough.
    same = [F.count("*").alias("n"), *[F.bit_xor(F.xxhash64("id", F.lit(salt))).alias(f"set_{salt}") for salt in (1, 2)]]
    mixed_buckets = members.groupBy("band").agg(F.min("cluster").alias("low"), F.max("cluster").alias("high"), *same)
    mixed_buckets = mixed_buckets.where("low <> high").groupBy("n", "set_1", "set_2").agg(F.min("band").alias("band"))
    members = kept(members.join(mixed_buckets.select("band"), "band", "left_semi"), "mixed-bands")
    sketches = heads.select("id", "n_shingles", F.col("registers").substr(1, BUCKETS).alias("low_bytes"))
    dealt = _dealt(members, "band", BUCKET_BLOCK).join(sketches, "id")
    return dealt.groupBy("unit").applyInArrow(_bridges(share), "a long, b long")


def _dealt(members: DataFrame, group: str, block: int) -> DataFrame:
    """``members`` with the ``unit`` of work and the ``side`` in it of each row.

    Small groups share units of about ``block`` rows. A larger group is cut into
    blocks; each block is a unit (side 0), and so is each pair of blocks (sides 1 and 2).
    """
    sizes = members.groupBy(group).agg(F.ceil(F.count("*") / block).cast("int").alias("blocks"))
    units = F.greatest(F.lit(1), F.ceil(F.lit(members.count()) / block)).cast("long")
    placed = members.join(sizes, group).withColumn("own", F.pmod(F.xxhash64("id"), F.col("blocks")).cast("int"))
    placed = placed.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
    low, high = F.least("own", "other"), F.greatest("own", "other")
    side = F.when(low == high, 0).when(F.col("own") == low, 1).otherwise(2)
    unit = F.when(F.col("blocks") == 1, F.pmod(F.xxhash64(group), units)).otherwise(F.xxhash64(group, low, high))
    return placed.select(*members.columns, side.alias("side"), unit.alias("unit"))


def _confirmed_links(texts: DataFrame, clusters: DataFrame, percent: int, width: int) -> DataFrame:
    """Links ``(a, b)`` between classes of one cluster, confirmed on the full texts."""
    members = _dealt(kept(clusters, "clusters"), "cluster", BLOCK).join(texts.dropDuplicates(["id"]), "id")
    return members.groupBy("unit").applyInArrow(_confirmed(percent, 100, width), "a long, b long")
