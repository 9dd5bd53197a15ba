"""Repair of conversation structure by Knuth's lightest-derivation search.

A repaired conversation reads: an optional system turn, then user and assistant
turns in alternation, from a user turn to an assistant turn, or nothing at all.
Turns are kept, given another role, deleted or inserted, each at a price.

A deduction item says that the first ``i`` rows have been edited and the
repaired turns so far end in grammar state ``q``. Every edit leads from one item to another,
so items and edits form a hypergraph. Its values are (cost, audit), the audit being
the initials of the edits in order. An edit never lowers a value and keeps the order of
two values, which makes it a superior function: the agenda pops items by
value, and each popped item is final. Audits of equal cost never start with one another, because their
letters fix the cost, so cutting a conversation into blocks gives the same result.

Sorted rows stream through the tasks. A long conversation is searched block by block; between blocks only the best derivation per state
lives on, with a running hash of its repaired text. So memory doesn't grow with the number of texts, even if
one conversation holds most of the table.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from heapq import heappop, heappush
from os.path import commonprefix

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ferry.plans.common import bounded_broadcast
from ferry.session import ship_package

START, SYSTEM, USER, ASSISTANT = range(4)  # what the repaired turns end in
NEXT = {(START, "s"): SYSTEM, (START, "u"): USER, (SYSTEM, "u"): USER, (USER, "a"): ASSISTANT, (ASSISTANT, "u"): USER}
ENDS = (START, ASSISTANT)
WANTED = {START: "u", SYSTEM: "u", USER: "a", ASSISTANT: "u"}  # the role that an edit can add in each state
ROLES = {"u": "user", "a": "assistant"}
LEGAL = ("su", "ua", "au")
REROLE, DELETE, INSERT, TRUNCATED = 3, 4, 3, 3
BLOCK = 256

WORDS = r"[^\x20\x09-\x0D]"
TRUNCATED_END = r"[^\x20\x09-\x0D.!?][\x20\x09-\x0D]*\z"
REPAIRED_SQL = (
    "conv_id long, gaps long, blank long, duplicate long, truncated long, illegal long, cost long, audit string, "
    "repaired_sha256 string"
)
REPAIRED = pa.schema([
    ("conv_id", pa.int64()), *[(c, pa.int64()) for c in ("gaps", "blank", "duplicate", "truncated", "illegal", "cost")],
    ("audit", pa.string()), ("repaired_sha256", pa.string()),
])


def lightest(rows: list[tuple[str, bool, bool]], begin: dict[int, tuple[int, str]], goals: tuple = ()) -> dict:
    """Best (cost, audit, first state) of the states after ``rows``, from the (cost, audit) of the states before them.

    A row is (initial of its role, whether it must go, whether it is truncated).
    With ``goals``, the search ends at the first of these states, which is the lightest.
    """
    agenda = [(cost, audit, 0, state, state) for state, (cost, audit) in begin.items()]
    agenda.sort()
    final, out = set(), {}
    while agenda:
        cost, audit, i, state, first = heappop(agenda)
        if (i, state) in final:
            continue
        final.add((i, state))
        wanted = WANTED[state]
        if i < len(rows):
            initial, must_go, truncated = rows[i]
            heappush(agenda, (cost + DELETE, audit + "D", i + 1, state, first))
            if not must_go:
                extra = TRUNCATED if truncated else 0
                heappush(agenda, (cost + extra + REROLE, audit + "R", i + 1, NEXT[state, wanted], first))
                if (state, initial) in NEXT:
                    heappush(agenda, (cost + extra, audit + "K", i + 1, NEXT[state, initial], first))
        elif state in goals:
            return {state: (cost, audit, first)}
        else:
            out[state] = (cost, audit, first)
        heappush(agenda, (cost + INSERT, audit + "I", i, NEXT[state, wanted], first))
    return out


class Conversation:
    """One conversation, read row by row in order of its turns."""

    def __init__(self, conv_id: int):
        self.conv_id = conv_id
        self.rows: list[tuple[str, str, bool, bool]] = []  # role, text, must go, truncated
        self.audit: list[str] = []  # edits that all derivations share
        self.values = {START: (0, "")}  # cost and further edits per state
        self.texts = {START: (hashlib.sha256(), "")}  # hash of the repaired text, and what comes before the next turn
        self.counts = dict.fromkeys(("blank", "duplicate", "truncated", "illegal"), 0)
        self.first = self.last = self.before = None
        self.turns = 0

    def add(self, turn: int | None, role: str, text: str, fault: str | None, seen: bool) -> None:
        same = self.before is not None and self.before[:3] == (turn, role, text)
        if fault != "blank" and (seen or same):
            fault = "duplicate"
        if fault:
            self.counts[fault] += 1
        if self.before is not None and self.before[1][:1] + role[:1] not in LEGAL:
            self.counts["illegal"] += 1
        if turn is not None and turn != self.last:
            self.first = turn if self.first is None else self.first
            self.last = turn
            self.turns += 1
        self.before = (turn, role, text)
        self.rows.append((role, text, fault in ("blank", "duplicate"), fault == "truncated"))
        if len(self.rows) == BLOCK:
            self.settle()

    def settle(self, goals: tuple = ()) -> None:
        """Search the rows at hand and carry every state's best derivation, or the lightest goal's, over them."""
        found = lightest([(role[:1], gone, cut) for role, _, gone, cut in self.rows], self.values, goals)
        self.texts = {
            state: self.edited(audit[len(self.values[first][1]):], first) for state, (_, audit, first) in found.items()}
        # What all derivations share is settled; only their different ends are compared from here on.
        shared = commonprefix([audit for _, audit, _ in found.values()])
        self.audit.append(shared)
        self.values = {state: (cost, audit[len(shared):]) for state, (cost, audit, _) in found.items()}
        self.rows = []

    def edited(self, audit: str, state: int) -> tuple:
        digest, between = self.texts[state]
        digest, rows = digest.copy(), iter(self.rows)
        for edit in audit:
            role, text = ("", "") if edit == "I" else next(rows)[:2]
            if edit == "D":
                continue
            initial = role[:1] if edit == "K" else WANTED[state]
            digest.update(f"{between}{role if edit == 'K' else ROLES[initial]}:{text}".encode())
            state, between = NEXT[state, initial], "\n"
        return digest, between

    def result(self) -> tuple:
        self.settle(ENDS)
        (state, (cost, _)), = self.values.items()
        gaps = self.last - self.first + 1 - self.turns if self.turns else 0
        return self.conv_id, gaps, *self.counts.values(), cost, "".join(self.audit), self.texts[state][0].hexdigest()


def repair_sorted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Task body: rows (conv_id, turn, role, text, fault, seen) sorted by conversation and turn."""

    def packed(rows: list[tuple]) -> pa.RecordBatch:
        return pa.RecordBatch.from_pylist([dict(zip(REPAIRED.names, row)) for row in rows], schema=REPAIRED)

    talk = None
    for batch in batches:
        done = []
        for conv_id, *row in zip(*(column.to_pylist() for column in batch.columns)):
            if talk is None or conv_id != talk.conv_id:
                if talk is not None:
                    done.append(talk.result())
                talk = Conversation(conv_id)
            talk.add(*row)
        yield packed(done)
    if talk is not None:
        yield packed([talk.result()])


def repair_conversations(turns: DataFrame) -> DataFrame:
    """Faults, cheapest edits and a fingerprint of the repaired text, per conversation of ``turns(conv_id, turn, role, text)``.

    A null role or text counts as one space. Rows are taken by turn, null turns first, and
    equal turns by role and text. A row is faulty when it is blank, repeats an earlier
    row's role and text, or doesn't end in ``.``, ``!`` or ``?``; the first fault counts.
    Blank and repeated rows must go. Rows without a conv_id belong to no conversation and are
    left out; an empty table gives no rows. Other columns are ignored.

    Rows that repeat over several turns are found by an aggregation over (conversation,
    role, fingerprint of the text), so no task has to remember the texts it has seen.
    """
    ship_package(turns.sparkSession)
    role, text = (F.coalesce(c, F.lit(" ")) for c in ("role", "text"))
    rows = turns.where("conv_id IS NOT NULL").select(
        F.col("conv_id").cast("long"), F.col("turn").cast("long"), role.alias("role"), text.alias("text"))
    rows = rows.withColumn("said", F.md5("text"))
    place = F.struct(F.col("turn").isNotNull().alias("known"), "turn")
    repeated = rows.groupBy("conv_id", "role", "said").agg(F.min(place).alias("first"), F.max(place).alias("last")).where(
        "first != last").select("conv_id", "role", "said", "first")
    fault = F.when(~F.col("text").rlike(WORDS), "blank").when(F.col("text").rlike(TRUNCATED_END), "truncated")
    marked = rows.join(bounded_broadcast(repeated), ["conv_id", "role", "said"], "left").select(
        "conv_id", "turn", "role", "text", fault.alias("fault"), F.coalesce(place > F.col("first"), F.lit(False)).alias("seen"))
    return marked.repartition("conv_id").sortWithinPartitions("conv_id", F.asc_nulls_first("turn"), "role", "text").mapInArrow(
        repair_sorted, REPAIRED_SQL)
