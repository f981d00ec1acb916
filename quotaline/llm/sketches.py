"""Document fingerprints that keep every shingle hash below a fixed share of the hash space.

Which hashes are kept depends on the hash alone. Fingerprints of parts can
therefore be merged, and those of very unequal documents compared: the share of
one's hashes found in the other estimates how much of the document is contained.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quotaline.llm.text import let, word_array

WIDTH = 5
#: One in so many shingle hashes is kept.
SCALE = 4


def _threshold(scale: int) -> int:
    return (1 << 63) // scale * 2 - (1 << 63)


def sketch(text: Column, scale: int = SCALE) -> Column:
    """Sorted distinct hashes of the text's five-word shingles below the threshold.

    Words are compared in lower case. A text of fewer words is one shingle. A text
    whose hashes all lie above the threshold keeps its smallest, so that only a text
    without words (or NULL) has an empty fingerprint.
    """
    highest = _threshold(scale)

    def hashed(w: Column) -> Column:
        starts = F.slice(w, F.lit(1), F.greatest(F.size(w) - (WIDTH - 1), F.least(F.size(w), F.lit(1))))
        return F.transform(starts, lambda x, i: F.xxhash64(x, *[F.get(w, i + k) for k in range(1, WIDTH)]))

    def chosen(h: Column) -> Column:
        low = F.filter(h, lambda x: x < F.lit(highest))
        return F.when(F.size(h) == 0, h).otherwise(let(low, lambda l: F.when(F.size(l) == 0, F.array(F.array_min(h))).otherwise(l)))

    hashes = let(word_array(F.lower(text)), hashed)
    return F.sort_array(F.array_distinct(let(hashes, chosen)))


def likeness(a: Column, b: Column) -> Column:
    """Estimated share of shingles that two sketched documents have in common; 1 for equal sketches."""
    common = F.size(F.array_intersect(a, b))
    return F.when(a == b, 1.0).otherwise(common / (F.size(a) + F.size(b) - common)).cast("double")


def containment(a: Column, b: Column, scale: int = SCALE) -> Column:
    """Estimated share of the first document's shingles that the second holds; 0 for a document without words.

    NULL if the first is so short that all its hashes lie above the threshold, where
    longer documents keep none: then nothing is known. This hits a text of n shingles
    with a chance of (1 - 1/scale)^n. A text that stands whole in another gives 1.
    """
    share = F.size(F.array_intersect(a, b)) / F.size(a)
    unknown = (F.size(a) == 1) & (F.try_element_at(a, F.lit(1)) >= _threshold(scale)) & (share == 0)
    return F.when(F.size(a) == 0, 0.0).when(~unknown, share).cast("double")


def written(hashes: Column) -> Column:
    """A sketch as text: its hashes in hexadecimal, in order."""
    return F.array_join(F.transform(hashes, lambda h: F.lower(F.lpad(F.hex(h), 16, "0"))), " ")


def fingerprints(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """``(doc_id, sketch)`` for every row of ``docs``; other columns are left out."""
    return docs.select(id_column, sketch(F.col(text_column)).alias("sketch"))
