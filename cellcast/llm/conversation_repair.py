"""Cheapest repair of broken chat transcripts, as a lightest derivation.

A transcript is sound if its turns are an optional system turn and then pairs of a user and an
assistant turn. Each row is kept, given another role or deleted, and empty turns are inserted.
An item says that the first rows are repaired so that the last kept turn has a certain role;
each rule derives an item from an earlier one and one edit. Knuth's agenda pops items by
(cost, audit), where the audit is the string of edits. An edit only adds to both, and two
repairs of the same rows at the same cost never have audits that begin with one another, so
what is popped is final: the first sound repair of all rows is the cheapest.

Rows pass through once, in order, in blocks. What goes from one block to the next is, for each
role the last turn can have, one repair: its cost, its audit and the running digest of its text.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, field
from hashlib import sha256
from heapq import heappop, heappush

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

BLOCK_CHARS = 4 << 20
DELETE, INSERT, KEEP, REROLE = "DIKR"
COSTS = {DELETE: 2, INSERT: 5, KEEP: 0, REROLE: 1}
LEFT_TRUNCATED = 5
ROLES = {"u": "user", "a": "assistant"}

_WHITE = " \t\n\x0b\x0c\r"
# The last turn's initial ("" before any turn) and those that may follow it.
_FOLLOWS = {"": "su", "s": "u", "u": "a", "a": "u"}
_SOUND = ("", "a")
_LEGAL = {"su", "ua", "au"}


@dataclass
class Row:
    role: str
    text: str
    must_go: bool
    truncated: bool


@dataclass
class Repair:
    """The lightest repair of all earlier rows that ends in a certain role."""

    cost: int = 0
    rank: int = 0  # place of its audit among those of the other roles
    audit: tuple = ()  # (audit before, edits of the last block)
    digest: object = field(default_factory=sha256)


def _row_edits(row: Row, last: str) -> Iterator[tuple[str, int, str]]:
    """(edit, cost, role that the last turn then has) for a row after a turn of role ``last``."""
    yield DELETE, COSTS[DELETE], last
    if not row.must_go:
        more = LEFT_TRUNCATED if row.truncated else 0
        if row.role and row.role[0] in _FOLLOWS[last]:
            yield KEEP, COSTS[KEEP] + more, row.role[0]
        for role in _FOLLOWS[last]:
            if role in ROLES:
                yield REROLE, COSTS[REROLE] + more, role


def lightest(rows: list[Row], before: dict[str, Repair], is_last: bool) -> dict[str, tuple[int, int, str, str]]:
    """Run the agenda over ``rows``, from the repairs ``before`` them.

    Returns (cost, rank of the repair before, edits, role before) for each role that the last
    turn can have; with ``is_last``, of the one sound repair that is lightest.
    """
    agenda = [(repair.cost, repair.rank, "", 0, False, role, role) for role, repair in before.items()]
    agenda.sort()
    final, ends = set(), {}
    while agenda:
        cost, rank, edits, at, may_insert, last, origin = heappop(agenda)
        if (at, may_insert, last) in final:
            continue
        final.add((at, may_insert, last))
        if not may_insert:
            if at < len(rows) or is_last:
                heappush(agenda, (cost, rank, edits, at, True, last, origin))
            else:
                ends[last] = (cost, rank, edits, origin)
            continue
        if at == len(rows):
            if last in _SOUND:
                return {last: (cost, rank, edits, origin)}
        else:
            for edit, more, role in _row_edits(rows[at], last):
                heappush(agenda, (cost + more, rank, edits + edit, at + 1, False, role, origin))
        for role in _FOLLOWS[last]:
            if role in ROLES:
                heappush(agenda, (cost + COSTS[INSERT], rank, edits + INSERT, at, True, role, origin))
    return ends


def replay(rows: list[Row], edits: str, last: str) -> Iterator[tuple[str, str]]:
    """The turns (role, text) that the edits make of the rows, after a turn of role ``last``."""
    at = 0
    for edit in edits:
        if edit == INSERT:
            turn = (ROLES[_FOLLOWS[last][-1]], "")
        else:
            row, at = rows[at], at + 1
            if edit == DELETE:
                continue
            turn = (row.role if edit == KEEP else ROLES[_FOLLOWS[last][-1]], row.text)
        last = turn[0][0]
        yield turn


class _Transcript:
    """What is known of one conversation while its rows pass by."""

    def __init__(self, conversation, block_rows: int) -> None:
        self.conversation = conversation
        self.block_rows = block_rows
        self.repairs = {"": Repair()}
        self.rows: list[Row] = []
        self.chars = 0
        self.first_turn = self.last_turn = None
        self.turns = self.blank = self.duplicate = self.truncated = self.illegal = 0
        self.initial = None

    def add(self, turn: int | None, role: str, text: str, seen: bool) -> None:
        if turn is not None and turn != self.last_turn:
            self.first_turn = turn if self.first_turn is None else self.first_turn
            self.last_turn = turn
            self.turns += 1
        end = text.rstrip(_WHITE)[-1:]
        blank, truncated = not end, end not in ".!?"
        self.blank += blank
        self.duplicate += seen and not blank
        self.truncated += truncated and not seen and not blank
        self.illegal += self.initial is not None and self.initial + role[:1] not in _LEGAL
        self.initial = role[:1]
        self.rows.append(Row(role, text, blank or seen, truncated))
        self.chars += len(text)
        if len(self.rows) >= self.block_rows or self.chars >= BLOCK_CHARS:
            self._advance(False)

    def _advance(self, is_last: bool) -> None:
        found = lightest(self.rows, self.repairs, is_last)
        ranks = sorted((rank, edits) for _, rank, edits, _ in found.values())
        after = {}
        for last, (cost, rank, edits, origin) in found.items():
            before = self.repairs[origin]
            digest, empty = before.digest.copy(), not origin
            for role, text in replay(self.rows, edits, origin):
                digest.update(f"{'' if empty else chr(10)}{role}:{text}".encode())
                empty = False
            after[last] = Repair(cost, ranks.index((rank, edits)), (before.audit, edits), digest)
        self.repairs, self.rows, self.chars = after, [], 0

    def result(self) -> tuple:
        self._advance(True)
        (repair,) = self.repairs.values()
        pieces, audit = [], repair.audit
        while audit:
            audit, edits = audit
            pieces.append(edits)
        gaps = self.last_turn - self.first_turn + 1 - self.turns if self.turns else 0
        counts = (gaps, self.blank, self.duplicate, self.truncated, self.illegal, repair.cost)
        return (self.conversation, *counts, "".join(reversed(pieces)), repair.digest.hexdigest())


def _ordered(turns: DataFrame, ids: DataFrame | None, conv_col: str) -> DataFrame:
    """Rows (conv, turn, role, text, seen), conversation by conversation and in order.

    A row with a null ``seen`` only names a conversation. Copies of a turn are found by a window
    over the same partitions, so the texts are shuffled once.
    """
    text = [F.coalesce(F.col(c).cast("string"), F.lit("")).alias(c) for c in ("role", "text")]
    rows = turns.select(F.col(conv_col).alias("conv"), F.col("turn").cast("bigint").alias("turn"), *text, F.lit(True).alias("real"))
    if ids is not None:
        named = ids.select(F.col(conv_col).alias("conv")).distinct()
        rows = rows.unionByName(named.withColumn("real", F.lit(False)), allowMissingColumns=True)
    copies = Window.partitionBy("conv", "real", "role", "text").orderBy("turn")
    rows = rows.repartition("conv").withColumn("seen", F.when(F.col("real"), F.row_number().over(copies) > 1))
    return rows.select("conv", "turn", "role", "text", "seen").sortWithinPartitions("conv", "turn", "role", "text")


def repair_conversations(turns: DataFrame, ids: DataFrame | None = None, conv_col: str = "conv_id", block_rows: int = 256) -> DataFrame:
    """Find the cheapest edits that make every conversation of ``turns`` sound.

    ``turns`` has the conversation's id, ``turn``, ``role`` and ``text``; rows are taken by turn,
    nulls first, then by role and text. Edits: K keeps a row, R gives it the role that fits (cost
    1), D deletes it (2), I inserts an empty turn (5). Rows without text and copies of an earlier
    turn must go; a row whose text doesn't end in ``.``, ``!`` or ``?`` costs 5 more if it stays.
    Of equally cheap repairs, that with the least string of edits is taken.

    Returns one row per conversation: the id, ``gaps`` (missing turn numbers), ``blank``,
    ``duplicate`` and ``truncated`` (rows by their first fault), ``illegal`` (neighbouring roles
    that may not follow each other), ``cost``, ``audit`` (the edits) and ``repaired_sha256``, of
    the sound conversation as lines of ``role:text``. ``repaired_turns`` gives its rows.

    * Conversations in ``ids`` without any turn get zeros, no edits and the digest of an empty text.
    * Null roles and texts count as empty; rows with a null id are one conversation.
    * Other columns are ignored; an empty table gives an empty result.

    A digest can only be computed in order, so a conversation is read by one task. The task
    holds ``block_rows`` rows and up to four repairs of those before, however long it is.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        now = None
        for batch in batches:
            done = []
            for conv, turn, role, text, seen in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                if now is None or now.conversation != conv:
                    done += [now.result()] if now else []
                    now = _Transcript(conv, block_rows)
                if seen is not None:
                    now.add(turn, role, text, seen)
            id_type = batch.schema.field(0).type
            yield _batch(done, names, id_type)
        if now:
            yield _batch([now.result()], names, id_type)

    rows = _ordered(turns, ids, conv_col)
    counts = ["gaps", "blank", "duplicate", "truncated", "illegal", "cost"]
    names = ["conv", *counts, "audit", "repaired_sha256"]
    schema = f"conv {rows.schema['conv'].dataType.simpleString()}, {', '.join(f'{c} bigint' for c in counts)}, audit string, repaired_sha256 string"
    return rows.mapInArrow(run, schema).withColumnRenamed("conv", conv_col)


def _batch(rows: list[tuple], names: list[str], id_type: pa.DataType) -> pa.RecordBatch:
    texts = {"audit", "repaired_sha256", "role", "text"}
    types = [id_type, *(pa.string() if name in texts else pa.int64() for name in names[1:])]
    return pa.record_batch([pa.array([row[k] for row in rows], t) for k, t in enumerate(types)], names=names)


def repaired_turns(turns: DataFrame, repairs: DataFrame, conv_col: str = "conv_id") -> DataFrame:
    """The sound conversations: apply the audits of ``repair_conversations`` to the same turns.

    Returns one row per turn: the id, ``place`` (from 0), ``role`` and ``text``. Conversations
    without an audit are left out.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        conv, audit, at, last, place = None, "", 0, "", 0
        for batch in batches:
            out = []
            for this, role, text, edits in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                if edits is not None:  # sorts before the turns of its conversation
                    conv, audit, at, last, place = this, edits, 0, "", 0
                    last_row = len(audit.rstrip(INSERT))
                    continue
                if this != conv or not audit:
                    continue
                end = at
                while audit[end] == INSERT:
                    end += 1
                end = end + 1 if end + 1 < last_row else len(audit)
                for turn in replay([Row(role, text, False, False)], audit[at:end], last):
                    out.append((this, place, *turn))
                    last, place = turn[0][0], place + 1
                at = end
            yield _batch(out, names, batch.schema.field(0).type)

    names = ["conv", "place", "role", "text"]
    rows = _ordered(turns, None, conv_col).drop("seen")
    audits = repairs.select(F.col(conv_col).alias("conv"), "audit").where("audit is not null")
    both = rows.unionByName(audits, allowMissingColumns=True).repartition("conv")
    both = both.sortWithinPartitions("conv", F.col("audit").desc_nulls_last(), "turn", "role", "text")
    schema = f"conv {rows.schema['conv'].dataType.simpleString()}, place bigint, role string, text string"
    return both.select("conv", "role", "text", "audit").mapInArrow(run, schema).withColumnRenamed("conv", conv_col)
