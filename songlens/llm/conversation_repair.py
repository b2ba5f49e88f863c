"""Repairing the turn structure of chat conversations with the fewest and lightest edits.

A conversation is in order when its roles read as an optional system message followed by
user and assistant in turn, ending with the assistant, or when it is empty.  Messages are kept (K, cost 0),
given the other role (R, 2) or deleted (D, 3), and empty messages inserted (I, 2).
Blank and repeated messages must go; a message that breaks off
costs 1 more if it stays.

The cheapest edits come from dynamic programming over the messages.  What the rest of a
conversation costs from each point of the role pattern is worked out from its end, but
stored only at every n-th of n * n messages.  The walk from the start then recomputes one block after the
other and takes, of equally cheap edits, the first in the alphabet.

Spark reduces each message to one letter before it gathers a conversation, so no texts meet in one
row.  Long conversations are gathered in parts.  The texts stream by in order when the edits are applied.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import lru_cache
from math import isqrt

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from songlens.runtime import store

# Points of the role pattern: nothing yet, after system, after user, after assistant.
START, SYSTEM, USER, ASSISTANT = range(4)
_NEXT = (USER, USER, ASSISTANT, USER)  # what must follow, if it is not a system message
_NAMES = {USER: "user", ASSISTANT: "assistant"}
_ROLES = "sua"
_KEEPS = ({"s": SYSTEM, "u": USER}, {"u": USER}, {"a": ASSISTANT}, {"u": USER})
_AT_END = (0, 4, 2, 0)
_LAST_INSERTS = ("", "II", "I", "")
RIGHT, TRUNCATED, BLANK, DUPLICATE = range(4)
_LEGAL = {"su", "ua", "au"}

_SPACES = r"\x20\x09-\x0D"
PART_TURNS = 16  # messages are gathered by ranges of 2**16 turns first


def _read(code: str) -> tuple[str, int]:
    """(role initial or '?', fault) of a message letter."""
    role, fault = divmod(ord(code) - 65, 4)
    return (_ROLES + "?")[role], fault


@lru_cache(maxsize=None)
def _costs(code: str, after: tuple[int, ...]) -> tuple[int, ...]:
    """Cost of a message and all that follows from each point, given the costs after it."""
    role, fault = _read(code)
    out = []
    for point in range(4):
        choices = [3 + after[point]]
        if fault < BLANK:
            choices.append(2 + fault + after[_NEXT[point]])
            if role in _KEEPS[point]:
                choices.append(fault + after[_KEEPS[point][role]])
        out.append(min(choices))
    for _ in range(3):  # at most three inserts in a row can pay
        out = [min(own, 2 + out[_NEXT[point]]) for point, own in enumerate(out)]
    return tuple(out)


def _lowered(costs: tuple[int, ...]) -> tuple[int, ...]:
    """Costs relative to the lowest one: only a few dozen different vectors exist."""
    return tuple(c - min(costs) for c in costs)


@lru_cache(maxsize=None)
def _edits(code: str, after: tuple[int, ...], point: int) -> tuple[str, int]:
    """The first of the cheapest edits at a message, with the inserts before it, and the point reached."""
    (role, fault), costs, letters = _read(code), _costs(code, after), ""
    while True:
        if costs[point] == 3 + after[point]:
            return letters + "D", point
        if costs[point] == 2 + costs[_NEXT[point]]:
            letters, point = letters + "I", _NEXT[point]
            continue
        kept = _KEEPS[point].get(role)
        if kept is not None and costs[point] == fault + after[kept]:
            return letters + "K", kept
        return letters + "R", _NEXT[point]


def cheapest_edits(codes: str) -> tuple[int, str]:
    """(cost, edits) of a conversation given as one letter per message."""
    n = len(codes)
    block = max(1, isqrt(n))
    costs, total, stored = _AT_END, 0, {n: _AT_END}
    for i in range(n - 1, -1, -1):
        costs = _costs(codes[i], costs)
        total, costs = total + min(costs), _lowered(costs)
        if i % block == 0:
            stored[i] = costs
    cost, point, edits = total + costs[START], START, []
    for first in range(0, n, block):
        last = min(n, first + block)
        after = [stored[last]]
        for i in range(last - 1, first, -1):
            after.append(_lowered(_costs(codes[i], after[-1])))
        for i in range(first, last):
            letters, point = _edits(codes[i], after.pop(), point)
            edits.append(letters)
    return cost, "".join(edits) + _LAST_INSERTS[point]


def _judge(codes: str) -> tuple[int, int, int, int, int, str]:
    faults = [sum(codes.count(chr(65 + 4 * role + fault)) for role in range(4)) for fault in (BLANK, DUPLICATE, TRUNCATED)]
    roles = [_read(c)[0] for c in codes]
    illegal = sum(a + b not in _LEGAL for a, b in zip(roles, roles[1:], strict=False))
    return *faults, illegal, *cheapest_edits(codes)


_judge_short = lru_cache(maxsize=100_000)(_judge)


def _judge_conversations(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    names = ["blank", "duplicate", "truncated", "illegal", "cost", "audit"]
    for batch in batches:
        found = [(_judge_short if len(c) < 64 else _judge)(c) for c in batch.column(2).to_pylist()]
        columns = [pa.array(c, pa.string() if n == "audit" else pa.int64()) for n, c in zip(names, zip(*found, strict=True), strict=True)]
        if found:
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), *columns], ["conv_id", "gaps", *names])


def _place(role: Column, text: Column) -> Column:
    """A fingerprint of role and text; messages of the same turn stand in its order, so equal ones are neighbours."""
    return F.md5(F.concat(F.char_length(role).cast("string"), F.lit(":"), role, text).cast("binary"))


def _messages(messages: DataFrame) -> DataFrame:
    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    return messages.select(
        "conv_id", F.col("turn").cast("bigint").alias("turn"), role.alias("role"), text.alias("text"), _place(role, text).alias("place")
    )


def conversation_audits(messages: DataFrame) -> DataFrame:
    """What is wrong with each conversation and how to mend it, a row per conv_id.

    ``messages`` has conv_id, turn, role and text; other columns are ignored.  Messages are read
    by turn, those without one first.  Columns:

    - gaps: turns missing between the first and the last one
    - blank (only white space), duplicate (role and text seen earlier) and truncated (not
      ending in ``.``, ``!`` or ``?``): messages by the first of these faults
    - illegal: neighbours whose roles do not follow each other
    - cost and audit: the cheapest edits as letters, the first in the alphabet among equals

    A null text is blank, and a null role one that cannot stay.  Repeated rows are duplicates.
    """
    initial = F.left("role", F.lit(1))
    role = F.when(initial == "s", 0).when(initial == "u", 1).when(initial == "a", 2).otherwise(3)
    fault = (
        F.when(~F.col("text").rlike(f"[^{_SPACES}]"), BLANK)
        .when(~F.col("text").rlike(rf"[.!?][{_SPACES}]*\z"), TRUNCATED)
        .otherwise(RIGHT)
    )
    letter = lambda fault: F.char(F.lit(65) + F.col("own_role") * 4 + fault)
    counted = (
        _messages(messages)
        .select("conv_id", "turn", "place", role.alias("own_role"), fault.alias("fault"))
        .groupBy("conv_id", "turn", "place", "own_role", "fault")
        .agg(F.count(F.lit(1)).cast("int").alias("copies"))
    )
    repeats = (
        counted.where(F.col("fault") != BLANK)
        .groupBy(F.col("conv_id").alias("of"), F.col("place").alias("repeated"))
        .agg(F.min(F.struct(F.col("turn").isNotNull(), "turn")).alias("first"), F.count(F.lit(1)).alias("n"))
        .where(F.col("n") > 1)
        .select("of", "repeated", F.col("first.turn").alias("first_turn"))
    )
    later = F.col("repeated").isNotNull() & ~F.col("turn").eqNullSafe(F.col("first_turn"))
    again = F.when(F.col("fault") == BLANK, letter(F.lit(BLANK))).otherwise(letter(F.lit(DUPLICATE)))
    codes = F.concat(F.when(later, again).otherwise(letter(F.col("fault"))), F.repeat(again, F.col("copies") - 1))
    without_turn = F.conv(F.left("place", F.lit(2)), 16, 10).cast("bigint")
    part = F.struct(F.col("turn").isNotNull(), F.coalesce(F.shiftright("turn", PART_TURNS), without_turn).alias("range"))
    joined = lambda rows: F.array_join(F.transform(F.array_sort(F.collect_list(rows)), lambda x: x["codes"]), "")
    parts = (
        counted.join(repeats, F.col("conv_id").eqNullSafe(F.col("of")) & (F.col("place") == F.col("repeated")), "left")
        .select("conv_id", "turn", part.alias("part"), "place", codes.alias("codes"))
        .groupBy("conv_id", "part")
        .agg(
            joined(F.struct("turn", "place", "codes")).alias("codes"),
            F.size(F.collect_set("turn")).alias("turns"),
            F.min("turn").alias("low"),
            F.max("turn").alias("high"),
        )
    )
    whole = parts.groupBy("conv_id").agg(
        F.coalesce(F.max("high") - F.min("low") + 1 - F.sum("turns"), F.lit(0)).alias("gaps"),
        joined(F.struct("part", "codes")).alias("codes"),
    )
    id_type = messages.schema["conv_id"].dataType.simpleString()
    counts = "blank bigint, duplicate bigint, truncated bigint, illegal bigint, cost bigint"
    return whole.mapInArrow(_judge_conversations, f"conv_id {id_type}, gaps bigint, {counts}, audit string")


class _Editor:
    """Applies edits to the messages of one conversation after the other, as they stream by."""

    def __init__(self) -> None:
        self.conv, self.edits, self.at, self.point = None, "", 0, START
        self.rows: list[tuple] = []

    def _add(self, edit: str, source: int | None, role: str) -> None:
        self.rows.append((self.conv, edit, source, role))

    def _insert(self) -> None:
        while self.edits[self.at : self.at + 1] == "I":
            self.at, self.point = self.at + 1, _NEXT[self.point]
            self._add("I", None, _NAMES[self.point])

    def open(self, conv, edits: str) -> None:
        self._insert()
        self.conv, self.edits, self.at, self.point = conv, edits, 0, START

    def message(self, source: int, role: str) -> None:
        self._insert()
        edit = self.edits[self.at]
        self.at += 1
        if edit == "D":
            return
        self.point = _KEEPS[self.point][role[0]] if edit == "K" else _NEXT[self.point]
        self._add(edit, source, role if edit == "K" else _NAMES[self.point])

    def take(self, ids: pa.DataType, texts: pa.Array) -> pa.RecordBatch:
        conv, edit, source, role = zip(*self.rows, strict=True) if self.rows else ((), (), (), ())
        self.rows = []
        text = texts.take(pa.array(source, pa.int64())).cast(pa.string()).fill_null("")
        columns = [pa.array(conv, ids), pa.array(edit, pa.string()), pa.array(role, pa.string()), text]
        return pa.RecordBatch.from_arrays(columns, ["conv_id", "edit", "role", "text"])


def _apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    editor, ids = _Editor(), None
    for batch in batches:
        ids, texts = batch.column(0).type, batch.column(3)
        for row, (conv, audit, role) in enumerate(zip(*(batch.column(i).to_pylist() for i in range(3)), strict=True)):
            if audit is None:
                editor.message(row, role)
            else:
                editor.open(conv, audit)
        yield editor.take(ids, texts)
    if ids is not None:
        editor.open(None, "")
        yield editor.take(ids, pa.array([], pa.string()))


def repaired_messages(messages: DataFrame, audits: DataFrame) -> DataFrame:
    """The messages after the edits in ``audits``: conv_id, edit, role, text.

    Each conversation's rows follow each other in order within a partition.  Its texts pass
    through one task, a batch at a time; memory holds its edits only.
    """
    message = F.lit(None).cast("string").alias("audit")
    rows = _messages(messages).select("conv_id", message, "role", "text", "turn", "place")
    nothing = [F.lit(None).cast(t).alias(n) for n, t in (("role", "string"), ("text", "string"), ("turn", "bigint"), ("place", "string"))]
    stream = rows.unionByName(audits.select("conv_id", "audit", *nothing))
    ordered = stream.repartition("conv_id").sortWithinPartitions("conv_id", F.col("audit").isNull(), "turn", "place")
    id_type = messages.schema["conv_id"].dataType.simpleString()
    return ordered.select("conv_id", "audit", "role", "text").mapInArrow(_apply, f"conv_id {id_type}, edit string, role string, text string")


def _digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    own, digest, ids = None, None, None
    close = lambda rows: pa.RecordBatch.from_arrays([pa.array([r[0] for r in rows], ids), pa.array([r[1] for r in rows], pa.string())], ["conv_id", "sha256"])
    for batch in batches:
        ids, done = batch.column(0).type, []
        for conv, role, text in zip(*(batch.column(i).to_pylist() for i in (0, 2, 3)), strict=True):
            if digest is None or conv != own:
                if digest is not None:
                    done.append((own, digest.hexdigest()))
                own, digest = conv, hashlib.sha256()
            else:
                digest.update(b"\n")
            digest.update(f"{role}:{text}".encode())
        yield close(done)
    if digest is not None:
        yield close([(own, digest.hexdigest())])


def repair_report(messages: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """:func:`conversation_audits` with ``repaired_sha256``, a digest of the repaired ``role:text`` lines.

    ``conversations`` (with conv_id) names the conversations to report, also those
    without any message: these have zeros, no edits and the digest of an empty text.
    """
    audits = store(conversation_audits(messages))
    id_type = messages.schema["conv_id"].dataType.simpleString()
    digests = repaired_messages(messages, audits).mapInArrow(_digest, f"conv_id {id_type}, sha256 string")
    digests = digests.withColumnRenamed("conv_id", "repaired")
    report = audits.join(digests, F.col("conv_id").eqNullSafe(F.col("repaired")), "left").drop("repaired")
    if conversations is not None:
        named = conversations.select(F.col("conv_id").alias("named")).distinct()
        report = named.join(report, F.col("named").eqNullSafe(F.col("conv_id")), "left").drop("conv_id").withColumnRenamed("named", "conv_id")
    digest = F.coalesce("sha256", F.lit(hashlib.sha256().hexdigest()))
    return report.select(
        "conv_id",
        *[F.coalesce(n, F.lit(0)).cast("bigint").alias(n) for n in ("gaps", "blank", "duplicate", "truncated", "illegal", "cost")],
        F.coalesce("audit", F.lit("")).alias("audit"),
        digest.alias("repaired_sha256"),
    )
