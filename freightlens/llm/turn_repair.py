"""Repair of conversations whose turns are missing, repeated, cut short or in the wrong role.

A sound conversation has an optional system turn, then user and assistant turns in pairs; it
may also be empty. Turns can be kept, given another role, deleted or inserted, and each edit
has a cost. The cheapest edits are found by iterative-deepening A*: a depth-first search
that tries edits in alphabetical order under a cost bound, which rises to the next possible
cost when the search fails. States that failed keep their proven least cost in a table and
are not searched again until the bound reaches it.

The search sees one letter for each turn, never the texts, and solves a long conversation in
blocks from its end, so its time grows with the number of turns. Texts stay in rows of their own.

Turns are ordered by number, those without one first, and ties by role and text. A null role or
text counts as one space. An empty input gives an empty result.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from freightlens.session import written

DELETE, INSERT, KEEP, REROLE = "D", "I", "K", "R"
COSTS = {DELETE: 2, INSERT: 5, KEEP: 0, REROLE: 1}
TRUNCATED_COST = 5

# First letters of the roles that may come next, by the first letter of the role before ("" at the start).
FOLLOWING = {"": "su", "s": "u", "u": "a", "a": "u"}
ENDS = ("", "a")
GIVEN_ROLES = {"u": "user", "a": "assistant"}

# A turn's letter: the first letter of its role ("o" for any other role), upper case when the text
# is cut short, or "x" when the turn has to go.
DOOMED = "x"

_VISIBLE = r"[^\x20\x09-\x0D]"
_UNFINISHED = r"[^\x20\x09-\x0D.!?][\x20\x09-\x0D]*\z"
_BLOCK = 16


class EditSearch:
    """The cheapest edits for one conversation, given as a string with one letter for each turn.

    A state is how many turns are dealt with and the last role kept. Of equally cheap series of
    edits, the first in alphabetical order is found.
    """

    def __init__(self, turns: str):
        self.turns = turns
        self.bound: dict[tuple[int, str], int] = {}
        self.step: dict[tuple[int, str], tuple | None] = {}
        # Turns that are cut short or have to go cost at least a deletion each.
        self.faults = [0] * (len(turns) + 1)
        for i in reversed(range(len(turns))):
            self.faults[i] = self.faults[i + 1] + (turns[i] == DOOMED or turns[i].isupper())
        # What the blocks solved so far cost at least, beyond the deletions of their faults.
        self.beyond = 0

    def least(self, state: tuple[int, str]) -> int:
        """The least that finishing from ``state`` can cost, as far as is known."""
        return self.bound.get(state, self.faults[state[0]] * COSTS[DELETE] + self.beyond)

    def edits(self, state: tuple[int, str]) -> Iterator[tuple[str, int, tuple[int, str]]]:
        """Each possible edit with its cost and the state after it, in alphabetical order."""
        at, last = state
        given = [role for role in FOLLOWING[last] if role in GIVEN_ROLES]
        turn = self.turns[at : at + 1]
        if turn:
            yield DELETE, COSTS[DELETE], (at + 1, last)
        for role in given:
            yield INSERT, COSTS[INSERT], (at, role)
        if turn and turn != DOOMED:
            extra = TRUNCATED_COST if turn.isupper() else 0
            if turn.lower() in FOLLOWING[last]:
                yield KEEP, COSTS[KEEP] + extra, (at + 1, turn.lower())
            for role in given:
                yield REROLE, COSTS[REROLE] + extra, (at + 1, role)

    def finishes(self, state: tuple[int, str], budget: int) -> bool:
        """Whether edits from ``state`` finish the conversation within ``budget``; notes the first that do."""
        if self.least(state) > budget:
            return False
        if state in self.step:
            return True
        if state[0] == len(self.turns) and state[1] in ENDS:
            self.step[state], self.bound[state] = None, 0
            return True
        for edit, cost, then in self.edits(state):
            if self.finishes(then, budget - cost):
                self.step[state], self.bound[state] = (edit, then), budget
                return True
        self.bound[state] = min(cost + self.least(then) for _, cost, then in self.edits(state))
        return False

    def deepen(self, state: tuple[int, str]) -> int:
        """Raises the bound until the search from ``state`` succeeds; the cost is then the lowest."""
        while not self.finishes(state, self.least(state)):
            pass
        return self.bound[state]

    def solve(self) -> tuple[int, list[tuple[str, int | None, str | None]]]:
        """The lowest cost, and for each edit its letter, the turn it deals with and the role it leaves."""
        for at in reversed(range(_BLOCK, len(self.turns), _BLOCK)):
            solved = min([self.deepen((at, last)) for last in FOLLOWING])
            self.beyond = solved - self.faults[at] * COSTS[DELETE]
        state = (0, "")
        cost, found = self.deepen(state), []
        while (step := self.step[state]) is not None:
            edit, then = step
            given = GIVEN_ROLES[then[1]] if edit in (INSERT, REROLE) else None
            found.append((edit, None if edit == INSERT else state[0], given))
            state = then
        return cost, found


def judge_turns(turns: DataFrame) -> DataFrame:
    """Each turn with its ``position`` in the conversation (from 0) and its first ``fault``.

    ``turns`` has ``conv_id``, ``turn``, ``role`` and ``text``. A turn is ``blank``, a ``duplicate``
    of an earlier one, ``truncated`` when it doesn't end in a full stop, exclamation or question mark,
    or has no fault.
    """
    in_order = Window.partitionBy("conv_id").orderBy(F.col("turn").asc_nulls_first(), "role", "text")
    alike = Window.partitionBy("conv_id", "role", "text").orderBy("position")
    role, text = (F.coalesce(F.col(c), F.lit(" ")).alias(c) for c in ("role", "text"))
    return (
        turns.select("conv_id", "turn", role, text)
        .withColumn("position", F.row_number().over(in_order) - 1)
        .withColumn(
            "fault",
            F.when(~F.col("text").rlike(_VISIBLE), "blank")
            .when(F.row_number().over(alike) > 1, "duplicate")
            .when(F.col("text").rlike(_UNFINISHED), "truncated"),
        )
    )


def plan_repairs(judged: DataFrame) -> DataFrame:
    """Per conversation: counts of its faults and gaps, and the cheapest edits with their ``cost``.

    ``gaps`` counts missing turn numbers, ``illegal`` neighbours whose roles may not follow each other.
    """
    in_order = Window.partitionBy("conv_id").orderBy("position")
    initial = F.substring("role", 1, 1)
    pairs = [before + after for before, then in FOLLOWING.items() for after in then if before]
    letter = F.when(F.coalesce(F.col("fault"), F.lit("")).isin("blank", "duplicate"), DOOMED).otherwise(
        F.when(initial.isin("s", "u", "a"), initial).otherwise("o")
    )
    marked = judged.select(
        "conv_id",
        "turn",
        "position",
        "fault",
        F.when(F.col("fault") == "truncated", F.upper(letter)).otherwise(letter).alias("letter"),
        F.concat(F.lag(initial).over(in_order), initial).alias("pair"),
        (~F.col("turn").eqNullSafe(F.lag("turn").over(in_order))).alias("next_number"),
    )
    counts = marked.groupBy("conv_id").agg(
        F.coalesce(
            F.max("turn") - F.min("turn") + 1 - F.count_if(F.col("next_number") & F.col("turn").isNotNull()), F.lit(0)
        ).alias("gaps"),
        *[F.count_if(F.col("fault") == fault).alias(fault) for fault in ("blank", "duplicate", "truncated")],
        F.count_if(~F.col("pair").isin(pairs)).alias("illegal"),
        F.array_join(F.sort_array(F.collect_list(F.struct("position", "letter"))).getField("letter"), "").alias("letters"),
    )
    cheapest = F.udf(
        lambda letters: EditSearch(letters).solve(),
        "struct<cost: bigint, edits: array<struct<edit: string, position: int, role: string>>>",
    )
    return counts.withColumn("found", cheapest("letters")).select("*", "found.*").drop("letters", "found")


def repaired_turns(judged: DataFrame, plans: DataFrame) -> DataFrame:
    """The turns of the repaired conversations: ``conv_id``, ``turn`` (from 0), ``role`` and ``text``.

    Inserted turns have an empty text.
    """
    staying = F.filter("edits", lambda change: change["edit"] != DELETE)
    edits = plans.select(F.col("conv_id").alias("of"), F.posexplode(staying).alias("place", "change")).select(
        "of", "place", F.col("change.position").alias("at"), F.col("change.role").alias("given")
    )
    return edits.join(
        judged, F.col("of").eqNullSafe(F.col("conv_id")) & (F.col("at") == F.col("position")), "left"
    ).select(
        F.col("of").alias("conv_id"),
        F.col("place").alias("turn"),
        F.coalesce("given", "role").alias("role"),
        F.coalesce("text", F.lit("")).alias("text"),
    )


def conversation_hashes(turns: DataFrame) -> DataFrame:
    """SHA-256 of each conversation as lines ``role:text``, hashed turn by turn so that none is held whole."""

    def hashed(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        current, digest = None, None
        for batch in batches:
            done = []
            for conversation, role, text in zip(batch["key"], batch["role"], batch["text"]):
                if digest is None or conversation != current:
                    if digest is not None:
                        done.append((current, digest.hexdigest()))
                    current, digest = conversation, hashlib.sha256()
                else:
                    digest.update(b"\n")
                digest.update(f"{role}:{text}".encode())
            yield pd.DataFrame(done, columns=["key", "sha256"])
        if digest is not None:
            yield pd.DataFrame([(current, digest.hexdigest())], columns=["key", "sha256"])

    keyed = turns.select(F.to_json(F.struct("conv_id")).alias("key"), "turn", "role", "text")
    in_order = keyed.repartition("key").sortWithinPartitions("key", "turn")
    return in_order.mapInPandas(hashed, "key string, sha256 string")


def repair_report(turns: DataFrame) -> DataFrame:
    """Per conversation: what was wrong, the edits that repair it, and a hash of the repaired turns.

    ``audit`` has one letter for each edit: D(elete), I(nsert), K(eep) or R(erole).
    """
    judged = written(judge_turns(turns), "judged-turns")
    plans = written(plan_repairs(judged), "repair-plans")
    hashes = conversation_hashes(repaired_turns(judged, plans))
    return plans.join(hashes, F.to_json(F.struct("conv_id")) == F.col("key"), "left").select(
        "conv_id",
        "gaps",
        "blank",
        "duplicate",
        "truncated",
        "illegal",
        "cost",
        F.array_join("edits.edit", "").alias("audit"),
        F.coalesce("sha256", F.sha2(F.lit(""), 256)).alias("repaired_sha256"),
    )


def repair_conversations(turns: DataFrame) -> DataFrame:
    """The conversations with every fault mended at the lowest cost, as rows of turns."""
    judged = written(judge_turns(turns), "judged-turns")
    return repaired_turns(judged, written(plan_repairs(judged), "repair-plans"))
