"""Repair of conversation structure at the least cost, by divide and conquer.

A sound conversation is empty, or an optional system turn followed by pairs
of a user and an assistant turn.  Reading its roles needs four states, so a
turn is a small table: from each state, to which states each edit leads, at
what cost.  The repair of a run of turns meets in its middle: one cost vector
over the four states comes forward from the start, one backward from the end,
and the best state to cross in splits the run into two smaller repairs.  Among
repairs of equal cost the one whose edits spell the least string wins, so each
vector also orders its states by the edits that reach them.

Long conversations are cut into parts.  A part as a whole is again such a
table, so the states between parts are found by the same procedure, and the
parts are then repaired apart, in as many tasks as there are.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache
from hashlib import sha256
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegerType, LongType, StringType, StructField, StructType

from lakeworks.llm.text import WORD_PATTERN, stored

#: States: nothing read yet, after the system turn, after a user turn, after an assistant turn, conversation ended.
START, SYSTEM, USER, ASSISTANT, END = range(5)
READS = {"s": {START: SYSTEM}, "u": {START: USER, SYSTEM: USER, ASSISTANT: USER}, "a": {USER: ASSISTANT}}
ROLES = {USER: "user", ASSISTANT: "assistant"}

#: Turns in a part: bits of the row number below the part's own.
PART_BITS = 12

Way = tuple[int, object]
Step = dict[int, dict[int, Way]]


class Costs(NamedTuple):
    """Cost of each edit of a turn, all above 0; keeping a turn is free."""

    rerole: int = 1
    delete: int = 2
    insert: int = 5
    truncated: int = 5


def least(options: Iterator[tuple[int, Way]]) -> dict[int, Way]:
    """The cheapest way to each state; ties go to the lesser second part."""
    best: dict[int, Way] = {}
    for state, way in options:
        if state not in best or way < best[state]:
            best[state] = way
    return best


@lru_cache(maxsize=None)
def turn_step(symbol: str, costs: Costs) -> Step:
    """Edits of one turn from each state, with turns inserted before it.

    The symbol is the role's initial in lower case for a sound turn and in
    upper case for a truncated one; "x" and "X" are other roles, "-" must go and
    "." is the end of the conversation.
    """
    step = {}
    for start in (START, SYSTEM, USER, ASSISTANT):
        options, state = [], start
        for inserted in range(3):
            price, edits = inserted * costs.insert, "I" * inserted
            if symbol == ".":
                if state in (START, ASSISTANT):
                    options.append((END, (price, edits)))
            else:
                options.append((state, (price + costs.delete, edits + "D")))
                late = price + costs.truncated * symbol.isupper()
                for role in "ua" if symbol != "-" else "":
                    if state in READS[role]:
                        options.append((READS[role][state], (late + costs.rerole, edits + "R")))
                if state in READS.get(symbol.lower(), {}):
                    options.append((READS[symbol.lower()][state], (late, edits + "K")))
            state = ASSISTANT if state == USER else USER
        step[start] = least(options)
    return step


def ranked(best: dict) -> dict:
    """The same ways with places in their order instead of the order's long keys."""
    place = {key: i for i, key in enumerate(sorted({key for _, key in best.values()}))}
    return {at: (cost, place[key]) for at, (cost, key) in best.items()}


def forward(steps: list[Step], starts: list[int]) -> dict[tuple[int, int], Way]:
    """Cost and order of the best way from each start to each state behind the last step."""
    best = {(start, start): (0, 0) for start in starts}
    for step in steps:
        best = ranked(least(((start, after), (cost + more, (order, edits)))
                            for (start, state), (cost, order) in best.items() for after, (more, edits) in step[state].items()))
    return best


def backward(steps: list[Step], end: int) -> dict[int, Way]:
    """Cost and order of the best way from each state before the first step to the end."""
    best = {end: (0, 0)}
    for step in reversed(steps):
        best = ranked(least((state, (cost + best[after][0], (edits, best[after][1])))
                            for state, ways in step.items() for after, (cost, edits) in ways.items() if after in best))
    return best


def crossings(steps: list[Step], start: int, end: int) -> list[int]:
    """States between the steps on the best way from start to end."""
    if len(steps) < 2:
        return []
    half = len(steps) // 2
    ahead, behind = forward(steps[:half], [start]), backward(steps[half:], end)
    middle = min((s for _, s in ahead if s in behind),
                 key=lambda s: (ahead[start, s][0] + behind[s][0], ahead[start, s][1], behind[s][1]))
    return [*crossings(steps[:half], start, middle), middle, *crossings(steps[half:], middle, end)]


@lru_cache(maxsize=1 << 14)
def part_table(symbols: str, costs: Costs) -> tuple[tuple[int, int, int, int], ...]:
    """A part as one step: start, end, cost and order."""
    steps = [turn_step(s, costs) for s in symbols]
    return tuple((a, b, *way) for (a, b), way in forward(steps, [START, SYSTEM, USER, ASSISTANT]).items())


def part_borders(tables: list[list], costs: Costs) -> list[int]:
    """States at the start of each part and at the end of the last one."""
    steps = []
    for table in tables:
        step: Step = {}
        for start, end, cost, order in table:
            step.setdefault(start, {})[end] = (cost, order)
        steps.append(step)
    return [START, *crossings([*steps, turn_step(".", costs)], START, END)]


@lru_cache(maxsize=1 << 14)
def part_edits(symbols: str, start: int, end: int, costs: Costs) -> tuple[int, tuple[tuple[int | None, str, str | None], ...]]:
    """Cost and edits of one part: place of the turn (none for an inserted one), edit and new role."""
    if end == END:
        symbols += "."
    steps = [turn_step(s, costs) for s in symbols]
    states = [start, *crossings(steps, start, end), end]
    total, edits = 0, []
    for place, step in enumerate(steps):
        state, after = states[place:place + 2]
        cost, letters = step[state][after]
        total += cost
        for letter in letters:
            if letter == "I":
                state = ASSISTANT if state == USER else USER
            edits.append((None if letter == "I" else place, letter,
                          ROLES[state] if letter == "I" else ROLES[after] if letter == "R" else None))
    return total, tuple(edits)


def judged_turns(turns: DataFrame) -> DataFrame:
    """Distinct turns in order (``at``), with the number of equal ones and the first fault of the first of them.

    Turns equal in ``conv_id``, ``turn``, ``role`` and ``text`` lie side by
    side, so all but the first are duplicates; they travel as a count.  The
    text itself stays behind: a digest stands for it.
    """
    blank = ~F.col("text").rlike(WORD_PATTERN)
    cut_off = ~F.col("text").rlike(r"[.!?][\x20\x09-\x0D]*\z")
    same = ["conv_id", "turn", "role", "digest"]
    marked = turns.select(*same[:3], F.md5("text").alias("digest"), F.substring("text", 1, 32).alias("opening"),
                          blank.alias("blank"), cut_off.alias("cut_off"))
    counted = marked.groupBy(*marked.columns).agg(F.count(F.lit(1)).alias("copies"))
    # The first of equal texts at different turns; a null turn comes first.
    order = F.struct(F.col("turn").isNotNull().alias("later"), "turn")
    first = counted.groupBy("conv_id", "role", "digest").agg(F.min(order).alias("first"))
    judged = counted.join(first, ["conv_id", "role", "digest"]).withColumn("again", order != F.col("first"))
    initial = F.substring("role", 1, 1)
    initial = F.when(initial.isin("s", "u", "a"), initial).otherwise("x")
    fault = F.when(F.col("blank"), "blank").when(F.col("again"), "duplicate").when(F.col("cut_off"), "truncated")
    judged = judged.select(*same, "opening", "copies", initial.alias("initial"), fault.alias("fault"))
    order = ["conv_id", F.col("turn").asc_nulls_first(), "role", "opening", "digest"]
    return stored(judged.repartitionByRange(*order).sortWithinPartitions(*order)
                  .select("*", F.monotonically_increasing_id().alias("at")).drop("opening"), "turns")


def repaired_parts(judged: DataFrame, costs: Costs = Costs()) -> DataFrame:
    """``conv_id``, ``part``, its ``turns``, their ``cost`` and ``edits`` (``place`` in the part, ``edit``, ``role``)."""
    symbol = (F.when(F.col("fault").isin("blank", "duplicate"), "-").when(F.col("fault") == "truncated", F.upper("initial"))
              .otherwise(F.col("initial")))
    turn = F.struct("at", "turn", "role", "digest", "copies", "initial", symbol.alias("symbol"))
    parts = (judged.groupBy("conv_id", F.shiftright("at", PART_BITS).alias("part"))
             .agg(F.sort_array(F.collect_list(turn)).alias("turns"))
             .withColumn("symbols", F.array_join("turns.symbol", "")))

    whole = StructType([StructField("start", IntegerType()), StructField("end", IntegerType()), StructField("cost", LongType()),
                        StructField("order", IntegerType())])
    edit = StructType([StructField("place", IntegerType()), StructField("edit", StringType()), StructField("role", StringType())])
    table = F.udf(lambda symbols: part_table(symbols, costs), ArrayType(whole))
    borders = F.udf(lambda tables: part_borders(tables, costs), ArrayType(IntegerType()))
    edits = F.udf(lambda symbols, start, end: part_edits(symbols, start, end, costs),
                  StructType([StructField("cost", LongType()), StructField("edits", ArrayType(edit))]))

    # Only conversations of several parts need the states between them: one small table for each 4,096 turns.
    split = judged.groupBy("conv_id").agg(F.min(F.shiftright("at", PART_BITS)).alias("low"),
                                          F.max(F.shiftright("at", PART_BITS)).alias("high")).filter("low < high")
    tables = parts.join(split.select("conv_id"), "conv_id").select("conv_id", "part", table("symbols").alias("table"))
    met = (tables.groupBy("conv_id").agg(F.sort_array(F.collect_list(F.struct("part", "table"))).alias("parts"))
           .select("conv_id", F.col("parts.part").alias("part"), borders("parts.table").alias("states")))
    ends = met.select("conv_id", F.posexplode("part").alias("i", "part"), "states") \
        .select("conv_id", "part", F.get("states", F.col("i")).alias("start"),
                F.when(F.col("i") + 2 < F.size("states"), F.get("states", F.col("i") + 1)).alias("end"))
    return (parts.join(ends, ["conv_id", "part"], "left")
            .withColumn("r", edits("symbols", F.coalesce("start", F.lit(START)), F.coalesce("end", F.lit(END))))
            .select("conv_id", "part", "turns", "r.cost", "r.edits"))


def repaired_lines(turns: DataFrame, parts: DataFrame) -> DataFrame:
    """The repaired conversations: ``conv_id``, ``part``, ``step`` (their order), ``role`` and ``text``; inserted turns are empty."""
    texts = turns.groupBy("conv_id", F.col("role").alias("old_role"), F.md5("text").alias("digest")).agg(F.any_value("text").alias("text"))
    steps = parts.select("conv_id", "part", "turns", F.posexplode("edits").alias("step", "e")).filter("e.edit <> 'D'")
    old = F.get("turns", F.col("e.place"))
    lines = steps.select("conv_id", "part", "step", old["role"].alias("old_role"), old["digest"].alias("digest"), F.col("e.role").alias("role"))
    return (lines.join(texts, ["conv_id", "old_role", "digest"], "left")
            .select("conv_id", "part", "step", F.coalesce("role", "old_role").alias("role"), F.coalesce("text", F.lit("")).alias("text")))


def line_digests(lines: DataFrame) -> DataFrame:
    """``conv_id`` and ``repaired_sha256`` of its lines ``role:text``, joined by line breaks.

    The digest of a conversation has to read its lines in order, so they
    stream through one task; nothing but the digest's state is held.
    """
    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        conversation, state = None, None
        for batch in batches:
            done = []
            for i, line in enumerate(batch["line"].to_pylist()):
                if batch["conv_id"][i] != conversation:
                    if state:
                        done.append((conversation.as_py(), state.hexdigest()))
                    conversation, state = batch["conv_id"][i], sha256(line)
                else:
                    state.update(b"\n" + line)
            yield named(done)
        yield named([(conversation.as_py(), state.hexdigest())] if state else [])

    def named(rows: list[tuple]) -> pa.RecordBatch:
        return pa.RecordBatch.from_pydict({"conv_id": pa.array([r[0] for r in rows], pa.int64()),
                                           "repaired_sha256": pa.array([r[1] for r in rows], pa.string())})

    line = F.concat("role", F.lit(":"), "text").cast("binary").alias("line")
    return (lines.repartition("conv_id").sortWithinPartitions("conv_id", "part", "step").select("conv_id", line)
            .mapInArrow(digest, "conv_id long, repaired_sha256 string"))


def conversation_repairs(turns: DataFrame, costs: Costs = Costs()) -> DataFrame:
    """Faults and the cheapest repair of every conversation of ``turns`` (``conv_id``, ``turn``, ``role``, ``text``).

    Turns are taken in order of ``turn`` (null first), equal ones by role and
    text.  ``gaps`` counts missing numbers between the first and last turn;
    ``blank``, ``duplicate`` and ``truncated`` count turns by their first
    fault, ``illegal`` neighbours whose roles cannot follow each other.
    ``audit`` has one letter per edit: K keep, R change role, D delete, I
    insert.  Null roles and texts count as empty; ``conv_id`` is an integer,
    and turns without one are left out.
    """
    text = [F.coalesce(F.col(c).cast("string"), F.lit("")).alias(c) for c in ("role", "text")]
    turns = turns.filter("conv_id is not null").select(F.col("conv_id").cast("long"), F.col("turn").cast("long"), *text)
    judged = judged_turns(turns)
    parts = stored(repaired_parts(judged, costs), "repairs")

    def number(rows: Column) -> Column:
        return F.coalesce(F.sum(rows), F.lit(0)).cast("long")

    more, blank = F.col("copies") - 1, F.col("fault") == "blank"
    faults = judged.groupBy("conv_id").agg(
        F.coalesce(F.max("turn") - F.min("turn") + 1 - F.count_distinct("turn"), F.lit(0)).alias("gaps"),
        number(F.when(blank, F.col("copies"))).alias("blank"),
        number(F.when(F.col("fault") == "duplicate", F.col("copies")).when(~F.coalesce(blank, F.lit(False)), more)).alias("duplicate"),
        F.count_if(F.col("fault") == "truncated").alias("truncated"), number(more * costs.delete).alias("more_deleted"))

    initials = F.array_join(F.transform("turns", lambda t: F.repeat(t["initial"], t["copies"].cast("int"))), "")
    letters = F.array_join(F.transform("edits", lambda e: F.concat(e["edit"], F.coalesce(
        F.repeat(F.lit("D"), F.get("turns", e["place"])["copies"].cast("int") - 1), F.lit("")))), "")
    whole = (parts.select("conv_id", "cost", F.struct("part", initials.alias("initials"), letters.alias("letters")).alias("p"))
             .groupBy("conv_id").agg(F.sum("cost").alias("cost"), F.sort_array(F.collect_list("p")).alias("p"))
             .select("conv_id", "cost", F.array_join("p.initials", "").alias("initials"), F.array_join("p.letters", "").alias("audit")))
    illegal = F.length("initials") - 1 - F.regexp_count("initials", F.lit("s(?=u)|u(?=a)|a(?=u)"))
    return (faults.join(whole, "conv_id").join(line_digests(repaired_lines(turns, parts)), "conv_id", "left")
            .select("conv_id", "gaps", "blank", "duplicate", "truncated", illegal.cast("long").alias("illegal"),
                    (F.col("cost") + F.col("more_deleted")).alias("cost"), "audit",
                    F.coalesce("repaired_sha256", F.lit(sha256().hexdigest())).alias("repaired_sha256")))
