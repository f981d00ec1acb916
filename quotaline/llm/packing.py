"""Packing tokenised documents into fixed windows by non-negative least squares.

Documents are cut into full windows and a rest. Combinations of a few lengths
that fill a window exactly are enumerated, and non-negative least squares finds
how often to use each so that together they use up the histogram of rests. The
repeat counts are rounded down; what they leave over is packed greedily into
the tightest gap. The histogram and the counts are the only global state: the
pieces themselves are packed in independent groups of bounded size. In an ordered
stream a group is a stretch of it, so that training follows the stream's order.
"""

from __future__ import annotations

from bisect import bisect_left, insort
from collections.abc import Iterator
from itertools import pairwise
from struct import pack as pack_numbers
from unicodedata import is_normalized
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quotaline.sources.publish import kept
from quotaline.llm.words import Texts, Words, byte_hashes, lowered, slices, words

WINDOW = 4096
END_OF_TEXT = 2
#: Lengths are rounded up to multiples of this when combinations are enumerated.
STEP = 32
#: Pieces packed together in one task; the histogram is followed within each such group.
GROUP = 4000
#: Encoded words each Python worker remembers.
REMEMBERED = 200_000

_encoders: dict[str, tuple[object, dict[int, list[int]]]] = {}
#: Byte-level vocabularies write a byte without a visible character as one from U+0100 on, in byte order.
_UNSEEN = [*range(0x21), *range(0x7F, 0xA1), 0xAD]
_BYTE_SIGNS = {byte: 0x100 + place for place, byte in enumerate(_UNSEEN)}
_PLAIN = np.zeros(256, bool)
_PLAIN[ord("a") : ord("z") + 1] = True
_MARK = np.zeros(256, bool)
_MARK[[ord("."), ord(",")]] = True


def _without_marks(data: np.ndarray, found: Words) -> Words:
    """The words with a full stop or comma after an ASCII letter as a word of its own.

    Tokenizers part letters from punctuation, so this changes no token and leaves
    fewer different words to encode.
    """
    last = found.end - 1
    marked = np.flatnonzero(_MARK[data[last]] & (last > found.start) & _PLAIN[data[last - 1]])
    start, end = np.insert(found.start, marked + 1, last[marked]), found.end.copy()
    end[marked] -= 1
    end = np.insert(end, marked + 1, last[marked] + 1)
    row = np.insert(found.row, marked + 1, found.row[marked])
    return Words(row, start, end, byte_hashes(data, start, end))


def _encoded(path: str, texts: Texts) -> list[bytes]:
    """Each text's token ids and the end id, as little-endian 32-bit numbers.

    The tokenizer drops white space and never joins text across it, so a text's
    ids are those of its words in a row, and each different word is encoded once.
    """
    from tokenizers import Tokenizer

    if path not in _encoders:
        _encoders[path] = (Tokenizer.from_file(path), {})
    tokenizer, known = _encoders[path]
    original = texts.data
    texts = lowered(texts)
    found = _without_marks(texts.data, words(texts))
    keys, first, back = np.unique(found.key, return_index=True, return_inverse=True)
    names = keys.tolist()
    missing = [i for i, key in enumerate(names) if key not in known]
    if len(known) + len(missing) > REMEMBERED:
        known.clear()
        missing = range(len(names))
    body = texts.data.tobytes()
    start, end = found.start[first].tolist(), found.end[first].tolist()
    for i in missing:
        word = body[start[i] : end[i]].decode()
        if word.isalpha() and word.islower() and is_normalized("NFC", word):
            # Letters in normal form are one unit to the tokenizer's merges, written byte by byte.
            unit = word if word.isascii() else word.encode().decode("latin-1").translate(_BYTE_SIGNS)
            ids = [token.id for token in tokenizer.model.tokenize(unit)]
        else:
            ids = tokenizer.encode(word, add_special_tokens=False).ids
        known[names[i]] = pack_numbers(f"<{len(ids)}I", *ids)
    encoded = [known[key] for key in names]
    parts = [encoded[i] for i in back.tolist()]
    # Special tokens count only as they are spelled, so words with their text are encoded from the original.
    for token in tokenizer.get_added_tokens_decoder().values():
        name = token.content.encode().lower()
        at = body.find(name)
        while at >= 0:
            i = int(np.searchsorted(found.start, at, "right")) - 1
            ids = tokenizer.encode(original[found.start[i] : found.end[i]].tobytes().decode(), add_special_tokens=False).ids
            parts[i] = pack_numbers(f"<{len(ids)}I", *ids)
            at = body.find(name, at + 1)
    border = np.searchsorted(found.row, np.arange(texts.rows + 1)).tolist()
    final = pack_numbers("<I", END_OF_TEXT)
    return [b"".join(parts[a:b]) + final for a, b in pairwise(border)]


def _pieces(path: str, window: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for texts in slices(batch.column(1)):
                rows = []
                for row, ids in enumerate(_encoded(path, texts), texts.first_row):
                    total = len(ids) // 4
                    for start in range(0, total, window):
                        piece = ids[4 * start : 4 * (start + window)]
                        rows.append((row, start, len(piece) // 4, crc32(piece), total))
                row, *rest = (pa.array(column, pa.int64()) for column in zip(*rows, strict=True))
                names = ["id", "start", "length", "ids_crc32", "doc_tokens"]
                places = [column.take(row) for column in batch.columns[2:]]
                yield pa.RecordBatch.from_arrays([batch.column(0).take(row), *rest, *places], names=names + batch.schema.names[2:])

    return run


def combinations(cells: int) -> np.ndarray:
    """Shallow ways to fill a window of ``cells`` cells, one per column: how many pieces of each length.

    Row i counts pieces of i+1 cells. Columns hold up to three lengths of any
    kind, or one length repeated with one other that fills the rest.
    """
    found = {(a, b, cells - a - b) for a in range(1, cells // 3 + 1) for b in range(a, (cells - a) // 2 + 1)}
    found |= {(a, cells - a) for a in range(1, cells // 2 + 1)} | {(cells,)}
    for a in range(1, cells // 3 + 1):
        for times in range(3, cells // a + 1):
            rest = cells - a * times
            found.add(tuple(sorted((a,) * times + ((rest,) if rest else ()))))
    out = np.zeros((cells, len(found)))
    for column, lengths in enumerate(sorted(found)):
        np.add.at(out[:, column], np.array(lengths) - 1, 1)
    return out


def non_negative_least_squares(a: np.ndarray, b: np.ndarray, tolerance: float = 1e-6) -> np.ndarray:
    """The x >= 0 that minimises |ax - b|, by the active-set method of Lawson and Hanson."""
    x, active = np.zeros(a.shape[1]), np.zeros(a.shape[1], bool)
    for _ in range(3 * a.shape[0]):
        gain = np.where(active, -np.inf, a.T @ (b - a @ x))
        best = int(gain.argmax())
        if gain[best] <= tolerance * max(1.0, np.abs(b).max()):
            break
        active[best] = True
        while True:
            at = np.flatnonzero(active)
            trial = np.linalg.lstsq(a[:, at], b, rcond=None)[0]
            if (trial > 0).all():
                x[:] = 0
                x[at] = trial
                break
            down = trial <= 0
            move = np.min(x[at][down] / (x[at][down] - trial[down] + 1e-300))
            x[at] += move * (trial - x[at])
            active[at[down & (x[at] <= 1e-9)]] = False
            x[~active] = 0
            if not active.any():
                break
    return x


def _packed(recipes: list[tuple[float, list[tuple[int, int]]]], window: int):
    """Assigns a sequence and offset to each piece of one group."""

    def run(group: pa.Table) -> pa.Table:
        ordered = "place" in group.column_names
        if ordered:
            # Pieces of about one length go by their place, which keeps the copies of a document apart.
            cells = pa.array(-(-group["length"].to_numpy() // STEP))
            group = group.append_column("cell", cells).sort_by([("cell", "descending"), ("place", "ascending"), ("start", "ascending")])
        else:
            group = group.sort_by([("length", "descending"), ("id", "ascending"), ("start", "ascending"), ("ids_crc32", "ascending")])
        length = group["length"].to_numpy()
        share = group["share"][0].as_py()
        sequence, offset = np.full(len(length), -1, np.int64), np.zeros(len(length), np.int64)
        cell = -(-length // STEP)
        bins: dict[int, list[int]] = {}
        for piece in range(len(length) - 1, -1, -1):
            bins.setdefault(int(cell[piece]), []).append(piece)
        filled: list[int] = []

        def put(piece: int, place: int) -> None:
            sequence[piece], offset[piece] = place, filled[place]
            filled[place] += int(length[piece])

        for repeats, parts in recipes:
            times = min([int(repeats * share), *(len(bins.get(size, ())) // need for size, need in parts)])
            for _ in range(times):
                filled.append(0)
                for size, need in parts:
                    for _ in range(need):
                        put(bins[size].pop(), len(filled) - 1)
        gaps = sorted((window - used, place) for place, used in enumerate(filled) if used < window)
        for piece in np.flatnonzero(sequence < 0).tolist():
            at = bisect_left(gaps, (int(length[piece]), -1))
            if at == len(gaps):
                filled.append(0)
                place = len(filled) - 1
            else:
                place = gaps.pop(at)[1]
            put(piece, place)
            if filled[place] < window:
                insort(gaps, (window - filled[place], place))
        if ordered:
            # Sequences are numbered by the mean place of their pieces.
            mean = np.bincount(sequence, group["place"].to_numpy()) / np.bincount(sequence)
            sequence = np.argsort(np.argsort(mean, kind="stable"))[sequence]
        number = (group["shard"].to_numpy() << 32) + sequence
        return group.select(["id", "start", "length", "ids_crc32", "doc_tokens"]).append_column(
            "sequence_id", pa.array(number)
        ).append_column("offset", pa.array(offset))

    return run


def pack(
    docs: DataFrame, tokenizer: str, id_column: str = "doc_id", text_column: str = "text", window: int = WINDOW, place_column: str | None = None
) -> DataFrame:
    """Every piece of every document with its place in a sequence of at most ``window`` tokens.

    ``tokenizer`` is the path of a tokenizer file whose words never span white
    space. A document is its token ids and an end id, so a NULL or empty text has
    one token. Returns ``(id, start, length, ids_crc32, doc_tokens, sequence_id,
    offset)``: ``start`` counts the document's ids before the piece, and
    ``ids_crc32`` is the checksum of its ids as little-endian 32-bit numbers.
    Repeated rows are packed as often as they occur. An empty table gives no piece.
    ``place_column`` numbers the rows of an ordered stream from 0 on; sequences are then
    made of neighbouring rows and numbered in the stream's order.
    """
    place = [F.col(place_column).cast("long").alias("place")] if place_column else []
    texts = docs.select(F.col(id_column).alias("id"), F.col(text_column).cast("string").alias("text"), *place)
    kind = texts.schema["id"].dataType.simpleString()
    columns = f"id {kind}, start long, length long, ids_crc32 long, doc_tokens long"
    pieces = kept(texts.mapInArrow(_pieces(tokenizer, window), columns + ", place long" * len(place)), "pieces")
    cells = window // STEP
    histogram = np.zeros(cells)
    for row in pieces.groupBy(F.ceil(F.col("length") / STEP).alias("cell")).count().collect():
        histogram[int(row["cell"]) - 1] = row["count"]
    ways = combinations(cells)
    counts = non_negative_least_squares(ways, histogram)
    recipes = [
        (float(counts[i]), [(int(c) + 1, int(ways[c, i])) for c in np.flatnonzero(ways[:, i])[::-1]])
        for i in np.argsort(-counts)
        if counts[i] >= 1
    ]
    shards = max(1, round(histogram.sum() / GROUP))
    shard = F.pmod(F.xxhash64("id", "doc_tokens", "start"), F.lit(shards))
    if place:
        rows = (pieces.agg(F.max("place")).first()[0] or 0) + 1
        shard = F.floor(F.col("place") * shards / rows)
    dealt = pieces.withColumn("shard", shard).withColumn("share", F.lit(1 / shards))
    return dealt.groupBy("shard").applyInArrow(_packed(recipes, window), f"{columns}, sequence_id long, offset long")
