"""Repairing the role structure of conversations with a generalised LR parser.

A sound conversation is an optional system turn and then pairs of a user and an
assistant turn, or nothing at all. Where turns are missing, repeated, empty or under
the wrong role, the parser tries every edit of every turn: keep, rerole, delete, or
insert an empty turn before it. Its stacks form a graph: those with the same top have
the same future, so they are merged, and the cheapest stays (of equally cheap ones
the one whose edits come first in the alphabet). The grammar is right recursive,
so all reductions wait for the end and the winning stack is the repaired conversation.

Turns are numbered in conversation order over the whole table and parsed in blocks of
bounded size, so the longest conversation is spread over many tasks like all others.
A block that begins amid a conversation is parsed from every top its stack may have.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import cache
from itertools import groupby
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type

from quotaline.llm.storage import with_place
from quotaline.sources.publish import kept

#: Turns parsed together in one task.
BLOCK = 4096
SPACES = " \t\n\x0b\x0c\r"
#: Which roles, by their initials, may follow the role on top of the stack; ``^`` is the bottom.
FOLLOWERS = {"^": "su", "s": "u", "u": "a", "a": "u"}
#: What ends a conversation after each top: an insert is written ``I`` and the role's initial.
ENDINGS = {"^": "", "s": "IuIa", "u": "Ia", "a": ""}
ROLES = {"u": "user", "a": "assistant"}
REROLE, DELETE, INSERT, TRUNCATED = 2, 3, 2, 1
SOUND_PAIRS = ("su", "ua", "au")


class Repairs(NamedTuple):
    """``conversations``: one row each, with its faults and edits. ``turns``: the repaired turns, in order by ``place`` and ``step``."""

    conversations: DataFrame
    turns: DataFrame


@cache
def _edits(top: str, role: str, fault: str) -> tuple[tuple[str, str, int], ...]:
    """Every ``(edits, new top, cost)`` by which a stack takes in one turn, with up to two inserts before it."""
    out, before, cost = [], "", 0
    late = TRUNCATED if fault == "truncated" else 0
    for _ in range(3):
        out.append((f"{before}D-", top, cost + DELETE))
        if fault not in ("blank", "duplicate"):
            if role in FOLLOWERS[top]:
                out.append((f"{before}K{role}", role, cost + late))
            out += [(f"{before}R{new}", new, cost + REROLE + late) for new in FOLLOWERS[top] if new in ROLES]
        top = next(new for new in FOLLOWERS[top] if new in ROLES)
        before, cost = f"{before}I{top}", cost + INSERT
    return tuple(out)


@cache
def _advance(tops: tuple[tuple[str, int], ...], role: str, fault: str):
    """The stack tops after one more turn, merged where equal.

    ``tops`` holds ``(top, cost above the cheapest)`` in the order of their edits so far.
    Returns by how much the cheapest cost rose, the new tops in the same form, and
    for each the index of the top it stands on with the edits made.
    """
    best: dict[str, tuple[int, int, str]] = {}
    for place, (top, cost) in enumerate(tops):
        for edits, new, price in _edits(top, role, fault):
            # Neither of two different edit lists over the same turns begins with the other: each ends with a turn.
            best[new] = min(best.get(new, (1 << 60, 0, "")), (cost + price, place, edits))
    ordered = sorted(best.items(), key=lambda item: item[1][1:])
    least = min(cost for cost, _, _ in best.values())
    return least, tuple((new, cost - least) for new, (cost, _, _) in ordered), tuple(link for _, (_, *link) in ordered)


def parsed(turns: list[tuple[str, str]], top: str = "^") -> list[tuple[str, int, list[str]]]:
    """``(top, cost, edits per turn)`` of every stack left after ``turns`` of (role initial, fault)."""
    tops, cost, links = ((top, 0),), 0, []
    for role, fault in turns:
        rise, tops, link = _advance(tops, role if role in FOLLOWERS else "?", fault)
        cost += rise
        links.append(link)
    out = []
    for at, (end, above) in enumerate(tops):
        edits = []
        for link in reversed(links):
            at, edit = link[at]
            edits.append(edit)
        out.append((end, cost + above, edits[::-1]))
    return out


def _parse_block(table: pa.Table) -> pa.Table:
    """The stacks of each conversation's turns within one block."""
    table = table.sort_by("place")
    rows = zip(*(table[name].to_pylist() for name in ("place", "first", "role", "fault")), strict=True)
    conversations, out, at = table["id"], [], 0
    runs: list[list[tuple]] = []
    for row in rows:
        if row[1] or not runs:
            runs.append([])
        runs[-1].append(row)
    for run in runs:
        turns = [(role, fault) for _, _, role, fault in run]
        for entry in "^" if run[0][1] else FOLLOWERS:
            out += [(at, run[0][0], entry, *stack) for stack in parsed(turns, entry)]
        at += len(run)
    index, *columns = zip(*out, strict=True)
    names = ["place", "entry", "top", "cost", "edits"]
    types = [pa.int64(), pa.string(), pa.string(), pa.int64(), pa.list_(pa.string())]
    arrays = [pa.array(column, kind) for column, kind in zip(columns, types, strict=True)]
    return pa.table([conversations.take(pa.array(index)), *arrays], names=["id", *names])


def _join_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Per conversation the cheapest way through the stacks of its blocks, which come in order."""
    ready, schema = [], None

    def rows() -> Iterator[dict]:
        nonlocal schema
        for batch in batches:
            kinds = {"id": batch.schema.field("id").type, "place": pa.int64(), "cost": pa.int64(), "edits": pa.list_(pa.string())}
            schema = pa.schema(list(kinds.items()))
            yield from batch.to_pylist()

    for _, conversation in groupby(rows(), key=lambda row: row["id"]):
        tops, links = {"^": (0, 0)}, []
        for _, block in groupby(conversation, key=lambda row: row["place"]):
            best: dict[str, tuple] = {}
            for row in block:
                if row["entry"] in tops:
                    cost, place = tops[row["entry"]]
                    found = (cost + row["cost"], place, "".join(row["edits"]), row["entry"], row)
                    if row["top"] not in best or found[:3] < best[row["top"]][:3]:
                        best[row["top"]] = found
            ordered = sorted(best, key=lambda top: best[top][1:3])
            tops = {top: (best[top][0], place) for place, top in enumerate(ordered)}
            links.append({top: (entry, row) for top, (*_, entry, row) in best.items()})
        total, _, top = min((cost + INSERT * len(ENDINGS[top]) // 2, place, top) for top, (cost, place) in tops.items())
        chosen, ending = [], ENDINGS[top]
        for link in reversed(links):
            top, row = link[top]
            chosen.append({"id": row["id"], "place": row["place"], "cost": 0, "edits": row["edits"]})
        chosen[0]["edits"][-1] += ending
        chosen[0]["cost"] = total
        ready += chosen
        if len(ready) >= 2000:
            yield pa.RecordBatch.from_pylist(ready, schema)
            ready = []
    if ready:
        yield pa.RecordBatch.from_pylist(ready, schema)


def _marked(turns: DataFrame) -> DataFrame:
    """Each turn's place, role initial and first fault, whether its conversation begins with it, and how it follows the one before."""
    ended = F.rtrim(F.coalesce("text", F.lit("")), F.lit(SPACES))
    # NULL is told from every text, and the two hashes are independent.
    known = [F.coalesce(c, F.lit("\0")) for c in ("role", "text")]
    keys = [F.xxhash64(F.lit(seed), *known).alias(f"key{seed}") for seed in (1, 2)]
    firsts = turns.select("id", "place", *keys).groupBy("id", "key1", "key2").agg(F.min("place").alias("place"))
    faults = (
        F.when(ended == "", "blank").when(F.col("new").isNull(), "duplicate")
        .when(~F.right(ended, F.lit(1)).isin(".", "!", "?"), "truncated").otherwise("")
    )
    role = F.coalesce(F.left("role", F.lit(1)), F.lit(""))
    marked = turns.select("id", "place", "turn", role.alias("role"), "text").join(
        firsts.select("place", F.lit(True).alias("new")), "place", "left"
    )
    block = F.floor(F.col("place") / BLOCK)
    # The last turn of a block also goes to the next one, whose first turn follows it.
    both = F.when((F.col("place") + 1) % BLOCK == 0, F.array(block, block + 1)).otherwise(F.array(block))
    dealt = marked.select("id", "place", "turn", "role", faults.alias("fault"), F.explode(both).alias("block"))
    before = F.lag(F.struct("id", "turn", "role")).over(Window.partitionBy("block").orderBy("place"))
    dealt = dealt.withColumn("before", before).where(block == F.col("block"))
    first = F.col("before").isNull() | ~F.col("before.id").eqNullSafe(F.col("id"))
    return dealt.select(
        "id", "place", "turn", "role", "fault", "block", first.alias("first"),
        (~first & ~F.concat("before.role", "role").isin(*SOUND_PAIRS)).alias("illegal"),
        (F.col("turn").isNotNull() & (first | ~F.col("before.turn").eqNullSafe(F.col("turn")))).alias("new_turn"),
    )


def repaired(turns: DataFrame, id_column: str = "conv_id") -> Repairs:
    """The cheapest repair of every conversation of ``turns(conv_id, turn, role, text)``.

    Turns go by number, NULL first; of equal numbers by role and text. A turn is blank
    without a character other than white space (or NULL), else a duplicate if role and
    text occurred before in the conversation, else truncated unless it ends in ``.``,
    ``!`` or ``?``. Blank turns and duplicates are always deleted (cost 3, like any
    delete); a rerole and an insert cost 2, and a truncated turn that stays adds 1.

    ``conversations`` has the id, ``gaps`` (turn numbers missing between the first and
    the last), ``blank``, ``duplicate``, ``truncated``, ``illegal`` (neighbours whose roles
    do not follow each other), ``cost`` and ``audit``, the edits' initials in order.
    ``turns`` has the id, ``place``, ``step``, ``role``, ``text`` and ``edit`` of every turn that
    remains. Roles count by their first character. Rows with a NULL id form one
    conversation; other columns are left out; an empty table gives none.
    """
    rows = turns.select(F.col(id_column).alias("id"), F.col("turn").cast("long").alias("turn"), "role", "text")
    ranges = ["id", "turn", "role", F.left("text", F.lit(64))]
    rows = kept(rows.repartitionByRange(*ranges).sortWithinPartitions("id", "turn", "role", "text"), "turns")
    rows = with_place(rows, "place")
    marked = kept(_marked(rows), "marked")
    kind = marked.schema["id"].dataType.simpleString()
    stacks = marked.groupBy("block").applyInArrow(
        _parse_block, f"id {kind}, place long, entry string, top string, cost long, edits array<string>"
    )
    stacks = stacks.repartition("id").sortWithinPartitions("id", "place")
    edits = kept(stacks.mapInArrow(_join_blocks, f"id {kind}, place long, cost long, edits array<string>"), "edits")

    count = lambda condition: F.count_if(condition)
    fault = lambda name: count(F.col("fault") == name).alias(name)
    gaps = F.coalesce(F.max("turn") - F.min("turn") + 1 - count(F.col("new_turn")), F.lit(0))
    faults = marked.groupBy("id").agg(
        gaps.alias("gaps"), fault("blank"), fault("duplicate"), fault("truncated"), count(F.col("illegal")).alias("illegal")
    )
    letters = F.regexp_replace(F.array_join("edits", ""), "[^DIKR]", "")
    parts = F.array_sort(F.collect_list(F.struct("place", letters.alias("letters"))))
    audits = edits.groupBy(F.col("id").alias("of")).agg(F.sum("cost").alias("cost"), F.array_join(parts["letters"], "").alias("audit"))
    conversations = faults.join(audits, F.col("id").eqNullSafe(F.col("of"))).drop("of").withColumnRenamed("id", id_column)

    each = edits.select("place", F.posexplode("edits").alias("at", "edits")).select((F.col("place") + F.col("at")).alias("place"), "edits")
    steps = rows.join(each, "place").select(
        "id", "place", "role", "text", F.posexplode(F.regexp_extract_all("edits", F.lit("[DIKR]."), F.lit(0))).alias("step", "edit")
    )
    edit, made = F.left("edit", F.lit(1)), _role_name(F.right("edit", F.lit(1)))
    repaired_turns = steps.where(edit != "D").select(
        F.col("id").alias(id_column), "place", "step", F.when(edit == "K", F.col("role")).otherwise(made).alias("role"),
        F.when(edit == "I", "").otherwise(F.col("text")).alias("text"), edit.alias("edit"),
    )
    return Repairs(conversations, repaired_turns)


def _role_name(initial: Column) -> Column:
    return F.when(initial == "u", ROLES["u"]).otherwise(ROLES["a"])


def checksums(turns: DataFrame, id_column: str = "conv_id") -> DataFrame:
    """``(conv_id, sha256)`` over the lines ``role:text`` of each conversation of :func:`repaired` turns, joined by line feeds.

    A checksum is a chain, so one task reads a conversation, but as a stream that never holds it whole.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        lines = (line for batch in batches for line in zip(*(column.to_pylist() for column in batch.columns), strict=True))
        ids, sums = [], []
        for name, conversation in groupby(lines, key=lambda line: line[0]):
            total, mark = hashlib.sha256(), ""
            for _, line in conversation:
                total.update(f"{mark}{line}".encode())
                mark = "\n"
            ids.append(name)
            sums.append(total.hexdigest())
            if len(ids) == 10_000:
                yield pa.RecordBatch.from_arrays([pa.array(ids, kind), pa.array(sums)], names=[id_column, "sha256"])
                ids, sums = [], []
        yield pa.RecordBatch.from_arrays([pa.array(ids, kind), pa.array(sums, pa.string())], names=[id_column, "sha256"])

    line = F.concat(F.coalesce("role", F.lit("")), F.lit(":"), F.coalesce("text", F.lit("")))
    ordered = turns.select(id_column, "place", "step", line.alias("line")).repartition(id_column)
    ordered = ordered.sortWithinPartitions(id_column, "place", "step").select(id_column, "line")
    kind = to_arrow_type(ordered.schema[id_column].dataType)
    return ordered.mapInArrow(run, f"{id_column} {ordered.schema[id_column].dataType.simpleString()}, sha256 string")
