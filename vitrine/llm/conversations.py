"""Repair of conversations whose turns are missing, repeated, empty, cut off or under the wrong role.

A sound conversation has an optional system turn, then user and assistant in turn, or no turn at all.
The repair is the cheapest list of edits that leads there, one letter each: D deletes a turn, I inserts an
empty one, K keeps a turn, R gives it the role that is due.  Empty and repeated turns must go; a turn that
breaks off may stay at a price.  Of equally cheap lists the first in alphabetical order wins.

It is found by iterative-deepening A*: a depth-first search in alphabetical order that gives up
beyond a cost bound, repeated with the next higher bound.  For every place that failed, a table remembers how
much more it needs at least, for the same search and all later ones.

Conversations can be of any length.  Turns are sorted over the whole cluster and cut into segments of
bounded size, wherever a conversation lies.  A segment of a longer conversation is searched for each role that
may come before and after it, and the cheapest chain of segments is chosen from these results alone.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache
from hashlib import sha256

import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema, to_arrow_type
from pyspark.sql.types import StructType

from vitrine.llm.texts import stored

SEGMENT_TURNS = 64
SEGMENT_CHARACTERS = 1_000_000
DELETE, INSERT, KEEP, REROLE, BREAK_OFF = 2, 5, 0, 1, 5
"""What the edits cost, and what a turn that breaks off costs more unless it is deleted."""

BLANK, DUPLICATE, TRUNCATED, SOUND = "bdt "
NOTHING, SYSTEM, USER, ASSISTANT = range(4)
"""What came last.  A conversation may end after NOTHING and after ASSISTANT."""
_AFTER = {(NOTHING, "s"): SYSTEM, (NOTHING, "u"): USER, (SYSTEM, "u"): USER, (USER, "a"): ASSISTANT, (ASSISTANT, "u"): USER}
_DUE = {NOTHING: "user", SYSTEM: "user", USER: "assistant", ASSISTANT: "user"}
_FINAL = (NOTHING, ASSISTANT)
_LEGAL = {"su", "ua", "au"}
_WHITE = " \t\n\x0b\x0c\r"


class EditSearch:
    """Cheapest edits of a few turns that end in one of the roles ``ends``, from any role before them."""

    def __init__(self, initials: str, faults: str, ends: tuple[int, ...]):
        self.initials, self.faults, self.ends = initials, faults, ends
        # What turns cost at least, whatever their roles are: the first estimate of what a place needs.
        rest = [0]
        for fault in reversed(faults):
            rest.append(rest[-1] + (0 if fault == SOUND else DELETE))
        self._rest = rest[::-1]
        self._needs: dict[tuple[int, int], int] = {}

    def edits(self, last: int) -> tuple[int, str]:
        """Cost and letters of the cheapest edits after the role ``last``."""
        path: list[str] = []
        while (bound := self._need(0, last)) is not None and not self._reach(0, last, bound, path):
            pass
        return bound, "".join(reversed(path))

    def _need(self, turn: int, last: int) -> int:
        return self._needs.get((turn, last), self._rest[turn])

    def _steps(self, turn: int, last: int) -> Iterator[tuple[str, int, int, int]]:
        """Edits in alphabetical order, what each costs, and the place it leads to."""
        due = _AFTER[last, _DUE[last][0]]
        at_end = turn == len(self.faults)
        if not at_end:
            yield "D", DELETE, turn + 1, last
        yield "I", INSERT, turn, due
        if not at_end and self.faults[turn] not in (BLANK, DUPLICATE):
            more = BREAK_OFF if self.faults[turn] == TRUNCATED else 0
            kept = _AFTER.get((last, self.initials[turn]))
            if kept is not None:
                yield "K", KEEP + more, turn + 1, kept
            yield "R", REROLE + more, turn + 1, due

    def _reach(self, turn: int, last: int, budget: int, path: list[str]) -> bool:
        """Whether an end can be reached within the budget; the path then holds the edits, the last one first."""
        if turn == len(self.faults) and last in self.ends:
            return True
        least = None
        for edit, cost, *place in self._steps(turn, last):
            if cost + self._need(*place) <= budget and self._reach(*place, budget - cost, path):
                path.append(edit)
                return True
            needs = cost + self._need(*place)
            least = needs if least is None else min(least, needs)
        self._needs[turn, last] = max(least, budget + 1)
        return False


@lru_cache(maxsize=100_000)
def _options(initials: str, faults: str, whole: bool) -> list[dict]:
    """The cheapest edits of a segment: of a whole conversation, or between any roles before and after it."""
    if whole:
        cost, audit = EditSearch(initials, faults, _FINAL).edits(NOTHING)
        return [{"last": NOTHING, "end": ASSISTANT, "cost": cost, "audit": audit}]
    found = []
    for end in (NOTHING, SYSTEM, USER, ASSISTANT):
        search = EditSearch(initials, faults, (end,))
        system = any(i == "s" and f in (TRUNCATED, SOUND) for i, f in zip(initials, faults))
        # Nothing is only followed by nothing if all turns go, and a system turn cannot be inserted.
        before = {NOTHING: [NOTHING], SYSTEM: [NOTHING, SYSTEM] if system else [SYSTEM]}.get(end, [NOTHING, SYSTEM, USER, ASSISTANT])
        for last in before:
            cost, audit = search.edits(last)
            found.append({"last": last, "end": end, "cost": cost, "audit": audit})
    return found


def _fault(text: str, repeated: bool) -> str:
    text = text.rstrip(_WHITE)
    return BLANK if not text else DUPLICATE if repeated else SOUND if text[-1] in ".!?" else TRUNCATED


_SEGMENT = """conv_id {}, part int, number int, whole boolean, first_turn long, last_turn long, n_turns long, initials string,
    faults string, roles array<string>, texts array<string>, options array<struct<last: int, end: int, cost: int, audit: string>>"""


def _segments(turns: DataFrame) -> DataFrame:
    """Bounded stretches of turns in order, with their faults and cheapest edits.

    Rows that repeat all columns travel as one with their number, and the first row of each role and text
    is known before sorting, so that no conversation has to be in one place.
    """
    text = [F.coalesce(F.col(c), F.lit(" ")).alias(c) for c in ("role", "text")]
    rows = stored(turns.select("conv_id", F.col("turn").cast("long").alias("turn"), *text).groupBy("conv_id", "turn", "role", "text").agg(F.count("*").alias("copies")))
    first = rows.groupBy(F.col("conv_id").alias("conv"), F.col("role").alias("said_by"), F.col("text").alias("said")).agg(F.min(F.struct("turn")).alias("first"), F.count("*").alias("n"))
    same = F.col("conv_id").eqNullSafe(F.col("conv")) & (F.col("role") == F.col("said_by")) & (F.col("text") == F.col("said"))
    later = F.coalesce(~F.col("turn").eqNullSafe(F.col("first.turn")) & F.col("first").isNotNull(), F.lit(False))
    order = ["conv_id", "turn", "role", "text"]
    dealt = rows.join(first.where("n > 1"), same, "left").select(*order, "copies", later.alias("repeated")).repartitionByRange(*order).sortWithinPartitions(*order)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[tuple] = []
        number = size = 0
        part, now, begins = None, None, False

        def cut(ends: bool) -> pa.RecordBatch:
            turn, roles, texts, repeated = zip(*held)
            initials = "".join([r[:1] or " " for r in roles])
            faults = "".join(map(_fault, texts, repeated))
            known = [t for t in turn if t is not None]
            whole = begins and ends
            made = [now[0], part, number, whole, min(known, default=None), max(known, default=None), len(set(known))]
            made += [initials, faults, roles, texts, _options(initials, faults, whole)]
            return pa.RecordBatch.from_arrays([pa.array([m], t.type) for m, t in zip(made, types)], schema=types)

        for batch in batches:
            for row in batch.to_pylist():
                part = row["part"]
                if now != (row["conv_id"],):
                    if held:
                        yield cut(ends=True)
                        number += 1
                    # The first conversation of a task may have begun in the one before.
                    held, size, begins, now = [], 0, now is not None, (row["conv_id"],)
                for copy in range(row["copies"]):
                    if len(held) == SEGMENT_TURNS or size > SEGMENT_CHARACTERS:
                        yield cut(ends=False)
                        number += 1
                        held, size, begins = [], 0, False
                    held.append((row["turn"], row["role"], row["text"], row["repeated"] or copy > 0))
                    size += len(row["text"])
        if held:
            yield cut(ends=False)

    schema = StructType.fromDDL(_SEGMENT.format(turns.schema["conv_id"].dataType.simpleString()))
    types = to_arrow_schema(schema)
    return stored(dealt.withColumn("part", F.spark_partition_id()).mapInArrow(run, schema))


def _cheapest_chain(segments: pd.DataFrame) -> pd.DataFrame:
    """One option for each segment of a conversation, so that each begins where the one before ends."""
    segments = segments.sort_values(["part", "number"])
    best, came = {NOTHING: (0, "")}, []
    for options in segments["options"]:
        now, back = {}, {}
        for o in options:
            if o["last"] in best:
                cost, audit = best[o["last"]]
                made = cost + o["cost"], audit + o["audit"]
                if o["end"] not in now or made < now[o["end"]]:
                    now[o["end"]], back[o["end"]] = made, o
        best = now
        came.append(back)
    end, chosen = min((e for e in _FINAL if e in best), key=best.get), []
    for back in reversed(came):
        chosen.append(back[end])
        end = chosen[-1]["last"]
    chosen.reverse()
    return pd.DataFrame({"part": segments["part"], "number": segments["number"], **{k: [o[k] for o in chosen] for k in ("last", "cost", "audit")}})


def repaired_segments(turns: DataFrame) -> DataFrame:
    """Stretches of conversations in order (``conv_id``, ``part``, ``number``) with their faults, edits and ``repaired`` turns."""
    segments = _segments(turns)
    chained = segments.where("not whole").select("conv_id", "part", "number", "options").groupBy("conv_id").applyInPandas(_cheapest_chain, "part int, number int, last int, cost int, audit string")
    chosen = segments.join(chained, ["part", "number"], "left").select(
        *(c for c in segments.columns if c != "options"),
        *(F.coalesce(F.col(c), F.col("options")[0][c]).alias(c) for c in ("last", "cost", "audit")),
    )

    def repaired(last: pd.Series, audit: pd.Series, roles: pd.Series, texts: pd.Series) -> pd.Series:
        return pd.Series([_edited(*row) for row in zip(last, audit, roles, texts)])

    edit = F.pandas_udf(repaired, "array<struct<role: string, text: string>>")
    return chosen.withColumn("repaired", edit("last", "audit", "roles", "texts")).drop("roles", "texts", "last")


def _edited(last: int, audit: str, roles: list[str], texts: list[str]) -> list[dict]:
    out, turn = [], 0
    for edit in audit:
        if edit != "D":
            role = roles[turn] if edit == "K" else _DUE[last]
            out.append({"role": role, "text": "" if edit == "I" else texts[turn]})
            last = _AFTER[last, role[0]]
        turn += edit != "I"
    return out


def repair_conversations(turns: DataFrame) -> DataFrame:
    """The repaired turns of all conversations: ``conv_id``, ``part``, ``number``, ``place``, ``role``, ``text``.

    ``turns`` has ``conv_id``, ``turn``, ``role`` and ``text``; turns without a number come first, and those of the same
    number in order of role and text.  The order of the result is that of the four columns after each
    other.  A null role or text counts as one space, so such a turn gets a role or goes.  Rows
    without a conv_id are one conversation.  An empty table stays empty.
    """
    return repaired_segments(turns).select("conv_id", "part", "number", F.posexplode("repaired").alias("place", "turn")).select("conv_id", "part", "number", "place", "turn.*")


def conversation_reports(turns: DataFrame) -> DataFrame:
    """One row per conversation with its faults, the cheapest repair and a digest of the repaired turns.

    ``gaps`` counts numbers missing between the first and last turn; ``blank``, ``duplicate`` and
    ``truncated`` count turns by their first fault, ``illegal`` pairs of neighbours whose roles cannot follow
    each other.  ``cost`` and ``audit`` are those of the edits.  ``repaired_sha256`` is the digest of the lines
    ``role:text``.  Each conversation streams past one task segment by segment, as a digest requires.
    """
    segments = repaired_segments(turns)
    order = ["conv_id", "part", "number"]
    counts = ["gaps", "blank", "duplicate", "truncated", "illegal", "cost"]
    id_type = turns.schema["conv_id"].dataType
    arrow_id = to_arrow_type(id_type)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        now = None

        def report() -> pa.RecordBatch:
            gaps = latest - earliest + 1 - distinct if latest is not None else 0
            total["gaps"] = gaps
            columns = [pa.array(now, arrow_id), *(pa.array([total[c]], pa.int64()) for c in counts), pa.array(["".join(audit)]), pa.array([digest.hexdigest()])]
            return pa.RecordBatch.from_arrays(columns, ["conv_id", *counts, "audit", "repaired_sha256"])

        for batch in batches:
            for s in batch.to_pylist():
                if now != [s["conv_id"]]:
                    if now is not None:
                        yield report()
                    now, total, audit, digest = [s["conv_id"]], dict.fromkeys(counts, 0), [], sha256()
                    earliest = latest = None
                    distinct, initial, lines = 0, "", 0
                for name, fault in (("blank", BLANK), ("duplicate", DUPLICATE), ("truncated", TRUNCATED)):
                    total[name] += s["faults"].count(fault)
                initials = initial + s["initials"]
                total["illegal"] += sum(initials[k : k + 2] not in _LEGAL for k in range(len(initials) - 1))
                initial = initials[-1]
                total["cost"] += s["cost"]
                audit.append(s["audit"])
                if s["first_turn"] is not None:
                    distinct += s["n_turns"] - (latest == s["first_turn"])
                    earliest, latest = s["first_turn"] if earliest is None else earliest, s["last_turn"]
                for turn in s["repaired"]:
                    digest.update(("\n" * (lines > 0) + f"{turn['role']}:{turn['text']}").encode())
                    lines += 1
        if now is not None:
            yield report()

    schema = f"conv_id {id_type.simpleString()}, {', '.join(f'{c} long' for c in counts)}, audit string, repaired_sha256 string"
    return segments.repartition("conv_id").sortWithinPartitions(*order).mapInArrow(run, schema)
