"""Conversation structure repair by aligning turns to the alternating grammar.

A conversation may begin with a system turn; then user and assistant turns
alternate, and it ends with an answer, or it is empty. Turns are aligned to the
grammar's strings by Wagner and Fischer's edit distance. All feasible lengths end
alike, so they share one matrix of the costs from each turn to the end. Its band,
after Ukkonen, is as wide as the cost of a plain repair allows. The cheapest
lengths are traced back, and the first audit in ASCII order wins.

Long conversations are aligned in blocks, for each state of the grammar in which
a block can begin and end, and the blocks are put together from the last one on.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator
from functools import lru_cache
from itertools import chain, groupby, takewhile

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Costs of edits. A truncated turn that stays costs FLAW more.
REROLE, DELETE, INSERT, FLAW = 2, 3, 2, 1
#: Turns that are aligned together.
BLOCK = 32
_SPACE = " \t\n\x0b\f\r"
_ROLES = {"u": "user", "a": "assistant"}
_LEGAL = ("su", "ua", "au")
#: States of the grammar: nothing yet, a system turn only, and what has to follow in an alternation.
_NONE, _SYSTEM, _STATES = "", "s", ("", "s", "u", "a")
_LOST = 1 << 60

Repair = tuple[int, str]


def _incumbent(turns: str) -> int:
    """What a plain repair costs at most, in whatever states the turns begin and end."""
    cost, wanted = 2 * INSERT, "u"
    for turn in turns:
        kind = turn.lower()
        if turn == "-":
            cost += DELETE
            continue
        cost += FLAW * turn.isupper() + (0 if kind == wanted else INSERT if kind in _ROLES else REROLE)
        wanted = "ua"[(kind if kind in _ROLES else wanted) == "u"]
    return cost


class Alignment:
    """Costs of aligning turns to strings that alternate up to the end, where ``follows`` would be next.

    ``costs[i][m]`` is for the turns from ``i`` on and the last ``m`` roles, and
    ``edits[i][m]`` the edit to begin with, the first in ASCII order of equals.
    """

    def __init__(self, turns: str, follows: str, limit: int):
        self.turns, self.follows = turns, follows
        self.costs: list[dict[int, int]] = [{} for _ in range(len(turns) + 1)]
        self.edits: list[dict[int, str]] = [{} for _ in range(len(turns) + 1)]
        self.costs[-1] = {m: INSERT * m for m in range(limit // INSERT + 1)}
        self.edits[-1] = dict.fromkeys(self.costs[-1], "I")
        for i in range(len(turns) - 1, -1, -1):
            turn, left, after, row = turns[i], len(turns) - i, self.costs[i + 1], self.costs[i]
            kind, flaw = turn.lower(), FLAW * turn.isupper()
            for m in range(max(0, left - limit // DELETE), left + limit // INSERT + 1):
                cost, edit = DELETE + after.get(m, _LOST), "D"
                if m:
                    if INSERT + row.get(m - 1, _LOST) < cost:
                        cost, edit = INSERT + row[m - 1], "I"
                    if turn != "-":
                        kept = kind == self.role(m)
                        changed = after.get(m - 1, _LOST) + flaw + (0 if kept else REROLE)
                        if changed < cost:
                            cost, edit = changed, "K" if kept else "R"
                row[m], self.edits[i][m] = cost, edit

    def role(self, m: int) -> str:
        """The role that the last ``m`` ones begin with; what follows if there are none."""
        return "ua"[(m + (self.follows == "a")) % 2]

    def best(self, i: int, begins: str, least: int = 0) -> Repair:
        """The cheapest repair from turn ``i`` on that begins with a role and has ``least`` roles or more."""
        lengths = [m for m in self.costs[i] if m >= least and self.role(m) == begins]
        cost = min((self.costs[i][m] for m in lengths), default=_LOST)
        if cost >= _LOST:
            return _LOST, ""
        return cost, min(self.traced(i, m) for m in lengths if self.costs[i][m] == cost)

    def traced(self, i: int, m: int) -> str:
        audit = []
        while i < len(self.turns) or m:
            edit = self.edits[i][m]
            audit.append(edit)
            i, m = i + (edit != "I"), m - (edit != "D")
        return "".join(audit)


@lru_cache(maxsize=1000)
def _alignment(turns: str, follows: str) -> Alignment:
    return Alignment(turns, follows, _incumbent(turns))


@lru_cache(maxsize=100_000)
def aligned(turns: str, begins: str) -> dict[str, Repair]:
    """The cheapest repair of some turns from one state of the grammar to each other one.

    A turn is the first letter of its role, a capital if it is truncated, ``-`` if it has to go.
    """
    n, limit, found = len(turns), _incumbent(turns), {}
    if begins in (_NONE, _SYSTEM):
        found[begins] = DELETE * n, "D" * n
    system = [i for i, turn in enumerate(turns) if turn in "sS"] if begins == _NONE else []
    if system:
        # Nothing but the system turn stays. Later ones come first in ASCII order.
        found[_SYSTEM] = min((DELETE * (n - 1) + FLAW * turns[i].isupper(), "D" * i + "K" + "D" * (n - 1 - i)) for i in system)
    for ends in _ROLES:
        table = _alignment(turns, ends)
        options = [table.best(0, begins or "u", 0) if begins in _ROLES else table.best(0, "u", 1)]
        for i in takewhile(lambda i: DELETE * i <= limit, system):
            cost, audit = table.best(i + 1, "u", 1)
            options.append((DELETE * i + FLAW * turns[i].isupper() + cost, "D" * i + "K" + audit))
        found[ends] = min(options)
    return found


def repair(turns: str) -> Repair:
    """Cost and audit of the cheapest repair of a whole conversation."""
    best = {_NONE: (0, ""), "u": (0, "")}
    blocks = [turns[i : i + BLOCK] for i in range(0, len(turns), BLOCK)]
    for at in range(len(blocks) - 1, -1, -1):
        options = {begins: aligned(blocks[at], begins) for begins in (_STATES if at else (_NONE,))}
        best = {
            begins: min((cost + best[ends][0], audit + best[ends][1]) for ends, (cost, audit) in found.items() if ends in best)
            for begins, found in options.items()
        }
    return min(best[_NONE], best["u"]) if not turns else best[_NONE]


def _edited(audit: str, turns: Iterable[tuple]) -> Iterator[tuple[str, int | None, str, str]]:
    """Edit, turn, role and text of each turn of the repaired conversation."""
    rows, wanted = iter(turns), "u"
    for edit in audit:
        turn, role, text = (None, "", "") if edit == "I" else next(rows)
        if edit == "D":
            continue
        if edit in "IR":
            role = _ROLES[wanted]
        wanted = "a" if role[:1] == "u" else "u"
        yield edit, turn, role, text


def _ordered(rows: DataFrame) -> DataFrame:
    """Each conversation's turns in order, twice: first what the repair depends on, then the texts.

    So a task decides on a whole conversation from some bytes for each turn, and
    then passes its texts through one by one.
    """
    role, text = (F.coalesce(F.col(c).cast("string"), F.lit(" ")) for c in ("role", "text"))
    turns = rows.select(F.col("conv_id").cast("long").alias("conv_id"), F.col("turn").cast("long").alias("turn"), role.alias("role"), text.alias("text"))
    inner = F.btrim("text", F.lit(_SPACE))
    fault = F.when(inner == "", "blank").when(~F.right(inner, F.lit(1)).isin(".", "!", "?"), "truncated")
    same = F.xxhash64("role", "text")
    kinds = F.array(
        F.struct(F.lit(0).alias("part"), fault.alias("fault"), F.lit(None).cast("string").alias("text")),
        F.struct(F.lit(1).alias("part"), F.lit(None).cast("string").alias("fault"), F.col("text").alias("text")),
    )
    both = turns.select("conv_id", "turn", "role", same.alias("same"), F.inline(kinds))
    order = ["conv_id", "part", F.asc_nulls_first("turn"), "role", "same"]
    return both.repartition("conv_id").sortWithinPartitions(*order).select("conv_id", "part", "turn", "role", "same", "fault", "text")


def _conversations(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple[dict, Iterator[tuple]]]:
    """A report on each conversation, and its repaired turns, which must be taken before the next one."""
    rows = chain.from_iterable(zip(*(column.to_pylist() for column in batch.columns)) for batch in batches)
    for conv_id, parts in groupby(rows, key=lambda row: row[0]):
        halves = groupby(parts, key=lambda row: row[1])
        counts = {"blank": 0, "duplicate": 0, "truncated": 0}
        turns, seen, numbers, illegal, last = [], set(), set(), 0, None
        for _, _, turn, role, same, fault, _ in next(halves)[1]:
            if fault != "blank" and same in seen:
                fault = "duplicate"
            seen.add(same)
            if fault:
                counts[fault] += 1
            kind = role[:1] if role[:1] in ("u", "a", "s") else "x"
            turns.append("-" if fault in ("blank", "duplicate") else kind.upper() if fault else kind)
            illegal += last is not None and last + role[:1] not in _LEGAL
            last = role[:1]
            if turn is not None:
                numbers.add(turn)
        cost, audit = repair("".join(turns))
        gaps = max(numbers) - min(numbers) + 1 - len(numbers) if numbers else 0
        report = {"conv_id": conv_id, "gaps": gaps, **counts, "illegal": illegal, "cost": cost, "audit": audit}
        yield report, _edited(audit, ((row[2], row[3], row[6]) for row in next(halves)[1]))


def _batches(rows: Iterable[dict], schema: pa.Schema, size: int = 2000) -> Iterator[pa.RecordBatch]:
    waiting = []
    for row in rows:
        waiting.append(row)
        if len(waiting) == size:
            yield pa.RecordBatch.from_pylist(waiting, schema=schema)
            waiting = []
    yield pa.RecordBatch.from_pylist(waiting, schema=schema)


def audit_conversations(rows: DataFrame) -> DataFrame:
    """What is wrong with each conversation, and its cheapest repair.

    Gives ``conv_id``, ``gaps`` (missing turn numbers), the turns that are
    ``blank``, ``duplicate`` or ``truncated`` (the first that holds counts),
    ``illegal`` neighbours, ``cost``, ``audit`` (K keep, R change role, D delete, I
    insert) and ``repaired_sha256``, of the repaired ``role:text`` lines.

    Turns go by number, null first, then by role; equal rows are duplicates. Null roles and texts are
    a space. Null ids form one conversation; an empty table gives no rows. A task
    holds some bytes for each turn of a conversation, but one text at a time.
    """
    longs = ("gaps", "blank", "duplicate", "truncated", "illegal", "cost")
    schema = pa.schema([("conv_id", pa.int64()), *((c, pa.int64()) for c in longs), ("audit", pa.string()), ("repaired_sha256", pa.string())])

    def audits(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def reports() -> Iterator[dict]:
            for report, turns in _conversations(batches):
                digest = hashlib.sha256()
                for i, (_, _, role, text) in enumerate(turns):
                    digest.update(f"{chr(10) if i else ''}{role}:{text}".encode())
                yield report | {"repaired_sha256": digest.hexdigest()}

        yield from _batches(reports(), schema)

    return _ordered(rows).mapInArrow(audits, f"conv_id long, {', '.join(f'{c} long' for c in longs)}, audit string, repaired_sha256 string")


def repair_conversations(rows: DataFrame) -> DataFrame:
    """The turns of all repaired conversations: ``conv_id``, ``place`` (from 0), ``role``, ``text``, ``edit`` and the old ``turn``.

    Odd rows are treated as in ``audit_conversations``; inserted turns have an empty text and no old number.
    """
    schema = pa.schema([("conv_id", pa.int64()), ("place", pa.int64()), ("role", pa.string()), ("text", pa.string()), ("edit", pa.string()), ("turn", pa.int64())])

    def turns(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        repaired = (
            {"conv_id": report["conv_id"], "place": i, "role": role, "text": text, "edit": edit, "turn": turn}
            for report, edited in _conversations(batches)
            for i, (edit, turn, role, text) in enumerate(edited)
        )
        yield from _batches(repaired, schema)

    return _ordered(rows).mapInArrow(turns, "conv_id long, place long, role string, text string, edit string, turn long")
