"""Repair of damaged conversations: the cheapest edits after which the turns alternate as they should.

A sound conversation is empty, or an optional system turn and then pairs of a user turn and an assistant
turn.  Every turn is kept (K), given another role (R) or deleted (D), and empty turns may be inserted (I);
these letters, in order, are the conversation's audit.  Among equally cheap audits the first in ASCII order
counts.

Dynamic programming keeps the best audit for each of the four states that the turns so far can leave.
Audits are linked nodes that share their beginnings, so a turn costs a few nodes whatever came before it.
Each node knows its ancestors at distances 1, 2, 4, ... and a hash of all its letters, so the place where
two equally dear audits part is found by a search over their common beginning.  If equal hashes don't belong
to the same node, the letters themselves are compared.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, field

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

KEEP, REROLE, DELETE, INSERT = "KRDI"
COST = {KEEP: 0, REROLE: 2, DELETE: 3, INSERT: 2}
#: States: nothing yet, a system turn, a user turn last, an assistant turn last.  Turns may end in the first or the last.
EMPTY, SYSTEM, USER, ASSISTANT = range(4)
NEXT = {EMPTY: USER, SYSTEM: USER, USER: ASSISTANT, ASSISTANT: USER}
ROLES = {USER: "user", ASSISTANT: "assistant"}
#: How much dearer a state may be than one that ends in an assistant turn and still win.
LEAD = 3
#: Turns held back before those whose edits are settled are passed on.
HELD = 1024
HASH_BASE, HASH_MODULUS = 1_000_003, (1 << 61) - 1

_BLANK = re.compile(r"[\x20\x09-\x0D]*")
_REPORT = "gaps long, blank long, duplicate long, truncated long, illegal long, cost long, audit string"
REPORT = [c.split()[0] for c in _REPORT.split(", ")]


class Edit:
    """The last letter of an audit, linked to the letters before it."""

    __slots__ = ("letter", "depth", "hash", "back")

    def __init__(self, letter: str = "", before: Edit | None = None):
        self.letter, self.depth, self.hash, self.back = letter, 0, 0, []
        if before is not None:
            self.depth, self.hash = before.depth + 1, (before.hash * HASH_BASE + ord(letter)) % HASH_MODULUS
            step, k = before, 0
            while step is not None:
                self.back.append(step)
                step, k = step.back[k] if k < len(step.back) else None, k + 1

    def ancestor(self, depth: int) -> Edit:
        node = self
        while node.depth > depth:
            node = node.back[(node.depth - depth).bit_length() - 1]
        return node

    def letters(self, since: Edit | None = None) -> str:
        """The letters after ``since``, which must be an ancestor, or all of them."""
        out, node = [], self
        while node is not since and node.depth:
            out.append(node.letter)
            node = node.back[0]
        return "".join(reversed(out))


def comes_first(a: Edit, b: Edit) -> bool:
    """Whether the letters of ``a`` sort before those of ``b``."""
    depth = min(a.depth, b.depth)
    x, y = a.ancestor(depth), b.ancestor(depth)
    if x.hash == y.hash:
        return a.depth < b.depth if x is y else a.letters() < b.letters()
    for k in reversed(range(len(x.back))):
        if k < len(x.back) and x.back[k].hash != y.back[k].hash:
            x, y = x.back[k], y.back[k]
    return x.letter < y.letter if x.back[0] is y.back[0] else a.letters() < b.letters()


def shared_beginning(nodes: list[Edit]) -> Edit:
    """The last node that all audits have in common."""
    found = nodes[0]
    for node in nodes[1:]:
        depth = min(found.depth, node.depth)
        x, y = found.ancestor(depth), node.ancestor(depth)
        for k in reversed(range(len(x.back))):
            if k < len(x.back) and x.back[k] is not y.back[k]:
                x, y = x.back[k], y.back[k]
        found = x if x is y else x.back[0]
    return found


class Repair:
    """Best audits of one conversation, turn by turn."""

    def __init__(self) -> None:
        self.best: dict[int, tuple[int, Edit]] = {EMPTY: (0, Edit())}
        self._insert(self.best)

    @staticmethod
    def _offer(best: dict[int, tuple[int, Edit]], state: int, cost: int, letter: str, before: Edit) -> None:
        have = best.get(state)
        if have is None or cost <= have[0]:
            node = Edit(letter, before)
            if have is None or cost < have[0] or comes_first(node, have[1]):
                best[state] = cost, node

    def _insert(self, best: dict[int, tuple[int, Edit]]) -> None:
        """Offer every state's audit with an empty turn more, then drop states that can't win any more."""
        for states in ((EMPTY, SYSTEM, ASSISTANT), (USER,)):
            for state in states:
                if state in best:
                    self._offer(best, NEXT[state], best[state][0] + COST[INSERT], INSERT, best[state][1])
        self.best = {s: b for s, b in best.items() if b[0] <= best[ASSISTANT][0] + LEAD}

    def add(self, initial: str, deleted: bool, truncated: bool) -> None:
        """Take one more turn; ``deleted`` turns can't stay, and ``truncated`` ones cost 1 if they do."""
        best: dict[int, tuple[int, Edit]] = {}
        for state, (cost, node) in self.best.items():
            self._offer(best, state, cost + COST[DELETE], DELETE, node)
            if not deleted:
                after = NEXT[state]
                self._offer(best, after, cost + truncated + COST[REROLE], REROLE, node)
                if initial == ROLES[after][0]:
                    self._offer(best, after, cost + truncated, KEEP, node)
                elif initial == "s" and state == EMPTY:
                    self._offer(best, SYSTEM, cost + truncated, KEEP, node)
        self._insert(best)

    def settled(self) -> Edit:
        """The last edit that no later turn can change."""
        return shared_beginning([node for _, node in self.best.values()])

    def finish(self) -> tuple[int, Edit]:
        """Cost and last edit of the cheapest audit."""
        ends = [self.best[s] for s in (EMPTY, ASSISTANT) if s in self.best]
        low = min(cost for cost, _ in ends)
        ends = [end for end in ends if end[0] == low]
        return ends[0] if len(ends) == 1 or comes_first(ends[0][1], ends[1][1]) else ends[1]


@dataclass
class Conversation:
    """Turns seen so far of one conversation, and those not yet passed on."""

    repair: Repair = field(default_factory=Repair)
    held: list[tuple[str, str]] = field(default_factory=list)
    seen: set[int | tuple[str, str]] = field(default_factory=set)
    faults: dict[str, int] = field(default_factory=lambda: dict.fromkeys(("blank", "duplicate", "truncated", "illegal"), 0))
    turns: list[int] = field(default_factory=list)
    last: str | None = None
    done: Edit | None = None
    state: int = EMPTY
    position: int = 0

    def add(self, turn: int | None, role: str, text: str, key: bytes) -> None:
        fault = None
        if _BLANK.fullmatch(text):
            fault = "blank"
        elif key in self.seen:
            fault = "duplicate"
        elif text.rstrip(" \t\n\v\f\r")[-1] not in ".!?":
            fault = "truncated"
        self.seen.add(key)
        if fault:
            self.faults[fault] += 1
        if self.last is not None and self.last + role[:1] not in ("su", "ua", "au"):
            self.faults["illegal"] += 1
        self.last = role[:1]
        if turn is not None:
            self.turns = [self.turns[0], turn, self.turns[2] + (turn != self.turns[1])] if self.turns else [turn, turn, 1]
        self.repair.add(role[:1], fault in ("blank", "duplicate"), fault == "truncated")
        self.held.append((role, text))

    def pass_on(self, until: Edit) -> Iterator[tuple[int, str, str]]:
        """Repaired turns (position, role, text) up to the edit ``until``."""
        at = 0
        for letter in until.letters(self.done):
            role, text = ("", "") if letter == INSERT else self.held[at]
            at += letter != INSERT
            if letter == DELETE:
                continue
            if letter == KEEP and role[:1] == "s":
                self.state = SYSTEM
            else:
                self.state = NEXT[self.state]
                role = role if letter == KEEP else ROLES[self.state]
            yield self.position, role, text
            self.position += 1
        del self.held[:at]
        self.done = until

    def report(self, cost: int, end: Edit) -> dict[str, int | str]:
        gaps = self.turns[1] - self.turns[0] + 1 - self.turns[2] if self.turns else 0
        return {"gaps": gaps, **self.faults, "cost": cost, "audit": end.letters()}


def _repaired(turns: Iterable[tuple], most: int = HELD) -> Iterator[tuple]:
    """Repaired turns of conversations that follow each other: (id, position, role, text, None), then the report of each."""
    current, talk = None, None

    def close() -> Iterator[tuple]:
        cost, end = talk.repair.finish()
        yield from ((current, *turn, None) for turn in talk.pass_on(end))
        yield current, None, None, None, talk.report(cost, end)

    for conv_id, turn, role, text, key in turns:
        if talk is None or conv_id != current:
            if talk is not None:
                yield from close()
            current, talk = conv_id, Conversation()
        talk.add(turn, role, text, key)
        if len(talk.held) % most == 0:
            yield from ((current, *turn, None) for turn in talk.pass_on(talk.repair.settled()))
    if talk is not None:
        yield from close()


def repair_conversations(turns: DataFrame, id_col: str = "conv_id", turn_col: str = "turn", role_col: str = "role", text_col: str = "text") -> DataFrame:
    """Repaired turns of every conversation in order, each conversation followed by one row with its report.

    Columns: ``conv_id``, ``position`` (from 0), ``role``, ``text``, and ``report``, which is null but in the
    last row of a conversation, where ``position``, ``role`` and ``text`` are null.  The report holds the edits
    (``audit``) and their ``cost``; missing numbers between the first and last turn (``gaps``); turns that are
    ``blank``, ``duplicate`` (role and text seen earlier) or ``truncated`` (no closing mark at the end), by their
    first fault; and neighbours whose roles may not follow each other (``illegal``).

    Turns are taken by turn number, those without one first, equal numbers by role and text.  Null roles and
    texts count as one space.  Rows without a conversation id form one conversation.  An empty table gives no
    rows; other columns are ignored.  Each conversation is read as a stream: its turns are held only until
    their edits are settled, and of earlier ones only a digest and the edit stay.
    """
    rows = turns.select(
        F.col(id_col).alias("conv_id"),
        F.col(turn_col).cast("long").alias("turn"),
        *(F.coalesce(F.col(c).cast("string"), F.lit(" ")).alias(name) for c, name in ((role_col, "role"), (text_col, "text"))),
    )
    ordered = rows.repartition("conv_id").sortWithinPartitions("conv_id", F.col("turn").asc_nulls_first(), "role", "text")
    keyed = ordered.withColumn("key", F.unhex(F.sha2(F.concat_ws("\x00", F.octet_length("role").cast("string"), "role", "text").cast("binary"), 256)))
    kind = rows.schema["conv_id"].dataType.simpleString()
    schema = f"conv_id {kind}, position long, role string, text string, report struct<{_REPORT.replace(' ', ':').replace(',:', ',')}>"

    def repair(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        out, size, types = [], 0, None

        def each() -> Iterator[tuple]:
            nonlocal types
            for batch in batches:
                types = batch.schema.field(0).type
                yield from zip(*(c.to_pylist() for c in batch.columns), strict=True)

        def packed() -> pa.RecordBatch:
            ids, positions, roles, texts, reports = zip(*out, strict=True)
            report = pa.struct([(c, pa.string() if c == "audit" else pa.int64()) for c in REPORT])
            arrays = [pa.array(ids, types), pa.array(positions, pa.int64()), pa.array(roles, pa.string()), pa.array(texts, pa.string()), pa.array(reports, report)]
            return pa.record_batch(arrays, names=["conv_id", "position", "role", "text", "report"])

        for row in _repaired(each()):
            out.append(row)
            size += len(row[3] or "")
            if size > 1 << 22 or len(out) == 10_000:
                yield packed()
                out, size = [], 0
        if out:
            yield packed()

    return keyed.mapInArrow(repair, schema)


def _digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Reports with the SHA-256 of the ``role:text`` lines of the repaired turns before each."""
    digest, turns = hashlib.sha256(), 0
    for batch in batches:
        found = []
        for role, text, report in zip(*(batch.column(c).to_pylist() for c in ("role", "text", "report")), strict=True):
            if report is None:
                digest.update(f"{chr(10) * (turns > 0)}{role}:{text}".encode())
                turns += 1
            else:
                found.append(digest.hexdigest())
                digest, turns = hashlib.sha256(), 0
        kept = batch.filter(batch.column("report").is_valid())
        yield pa.record_batch([kept.column("conv_id"), *kept.column("report").flatten(), pa.array(found, pa.string())], names=["conv_id", *REPORT, "repaired_sha256"])


def repair_reports(turns: DataFrame, conversations: DataFrame, id_col: str = "conv_id") -> DataFrame:
    """The repair report of every id in ``conversations``, with a digest of its repaired turns.

    Ids without turns have zeros, an empty audit and the digest of nothing.
    """
    repaired = repair_conversations(turns, id_col)
    kind = repaired.schema["conv_id"].dataType.simpleString()
    reports = repaired.mapInArrow(_digests, f"conv_id {kind}, {_REPORT}, repaired_sha256 string").withColumnRenamed("conv_id", "_of")
    every = conversations.select(F.col(id_col).alias("conv_id")).distinct()
    nothing = {**dict.fromkeys(REPORT, 0), "audit": "", "repaired_sha256": hashlib.sha256().hexdigest()}
    joined = every.join(reports, F.col("conv_id").eqNullSafe(F.col("_of")), "left")
    return joined.select("conv_id", *(F.coalesce(c, F.lit(v).cast(reports.schema[c].dataType)).alias(c) for c, v in nothing.items()))
