"""Repair of conversations whose turns were lost, cut off, emptied, repeated or given the wrong role.

A sound conversation is an optional system turn, then pairs of a user and an assistant turn. Each turn is kept, given
another role or deleted, and empty turns can be inserted; every edit has a cost. The cheapest repair is a lightest
derivation in a hypergraph, found as Knuth generalised shortest paths: an item such as "these turns lead from a user
turn to an assistant turn" follows from smaller items, its value (cost, turns, edits) never falls below theirs, and so the
smallest value on the agenda is always final.

Turns are sorted by a range shuffle and cut into short runs. Items are derived within each run first. Then the runs of a conversation are
joined two by two, so a conversation may be as long as the table: only one letter for each of its turns meets in one task.
"""

from __future__ import annotations

import heapq
from collections.abc import Callable, Iterable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from reviewlens.session import scratch_path

KEEP, REROLE, DELETE, INSERT = "KRDI"
REROLE_COST, DELETE_COST, INSERT_COST, TRUNCATED_COST = 1, 2, 5, 5
#: What is wrong with a turn; only the first two must be deleted.
BLANK, DUPLICATE, TRUNCATED, SOUND = "bdt."

#: The state is the role initial written last, or START. MOVES has the state after each initial that may follow.
START = "-"
MOVES = {(START, "s"): "s", (START, "u"): "u", ("s", "u"): "u", ("a", "u"): "u", ("u", "a"): "a"}
GOALS = (START, "a")

#: Turns of a run: 2 ** RUN_BITS at most.
RUN_BITS = 8
_SPACES = " \t\n\x0b\f\r"

Value = tuple[int, int, str]
_ITEMS = T.ArrayType(T.StructType([T.StructField("before", T.StringType()), T.StructField("after", T.StringType()),
                                   T.StructField("cost", T.LongType()), T.StructField("audit", T.StringType())]))
_PLAN = T.StructType([
    T.StructField("cost", T.LongType()), T.StructField("audit", T.StringType()),
    *(T.StructField(n, T.LongType()) for n in ("blank", "duplicate", "truncated", "illegal")),
    T.StructField("parts", T.ArrayType(T.StructType([
        T.StructField("first_place", T.LongType()), T.StructField("audit", T.StringType()), T.StructField("states", T.StringType())])))])


def lightest(axioms: Iterable[tuple[Value, tuple]], deduce: Callable, is_goal: Callable[[tuple], bool]) -> dict[tuple, Value]:
    """The lightest value of each item up to the first goal, or of all items if none is a goal.

    ``deduce(item, value, final)`` yields what follows from an item and those that are final already.
    """
    agenda = list(axioms)
    heapq.heapify(agenda)
    final: dict[tuple, Value] = {}
    while agenda:
        value, item = heapq.heappop(agenda)
        if item in final:
            continue
        final[item] = value
        if is_goal(item):
            break
        for more in deduce(item, value, final):
            if more[1] not in final:
                heapq.heappush(agenda, more)
    return final


def _next_role(state: str) -> str:
    """The role that an edit must give after ``state``."""
    return "a" if state == "u" else "u"


def run_items(turns: str) -> list[tuple[str, str, int, str]]:
    """``(state before, state after, cost, edits)`` of the lightest way through a run, for each pair of states.

    ``turns`` has two letters for each turn: its role initial and its fault.
    """
    n = len(turns) // 2

    def deduce(item: tuple, value: Value, _: dict) -> Iterator[tuple[Value, tuple]]:
        at, before, state = item
        cost, _, audit = value
        role = _next_role(state)
        yield (cost + INSERT_COST, at, audit + INSERT), (at, before, role)
        if at == n:
            return
        initial, fault = turns[2 * at], turns[2 * at + 1]
        yield (cost + DELETE_COST, at + 1, audit + DELETE), (at + 1, before, state)
        if fault not in (BLANK, DUPLICATE):
            left_cut = cost + TRUNCATED_COST * (fault == TRUNCATED)
            yield (left_cut + REROLE_COST, at + 1, audit + REROLE), (at + 1, before, role)
            if (state, initial) in MOVES:
                yield (left_cut, at + 1, audit + KEEP), (at + 1, before, MOVES[state, initial])

    final = lightest([((0, 0, ""), (0, s, s)) for s in (START, "s", "u", "a")], deduce, lambda item: False)
    return [(before, after, cost, audit) for (at, before, after), (cost, _, audit) in final.items() if at == n]


def join_runs(runs: list[list[tuple[str, str, int, str]]], lengths: list[int]) -> tuple[int, str]:
    """Cost and edits of the lightest repair of a conversation that was cut into runs.

    Neighbouring runs are joined level by level: an item of the left one and an item of the right one that begins
    in the state where the other ends give an item of both.
    """
    top = (len(runs) - 1).bit_length()
    width = 1 << top
    axioms = [((cost, lengths[i], audit), (0, i, before, after)) for i, items in enumerate(runs)
              for before, after, cost, audit in items if i or before == START]
    axioms += [((0, 0, ""), (0, i, s, s)) for i in range(len(runs), width) for s in (START, "s", "u", "a")]

    def deduce(item: tuple, value: Value, final: dict) -> Iterator[tuple[Value, tuple]]:
        level, i, before, after = item
        if level == top:
            return
        for s in (START, "s", "u", "a"):
            other = (level, i + 1, after, s) if i % 2 == 0 else (level, i - 1, s, before)
            if other in final:
                left, right = (value, final[other]) if i % 2 == 0 else (final[other], value)
                ends = (before, s) if i % 2 == 0 else (s, after)
                yield tuple(a + b for a, b in zip(left, right, strict=True)), (level + 1, i // 2, *ends)

    final = lightest(axioms, deduce, lambda item: item[0] == top and item[2] == START and item[3] in GOALS)
    cost, _, audit = final[next(reversed(final))]
    return cost, audit


def edited_states(audit: str, before: str, initials: str) -> str:
    """The state after each edit; ``initials`` are those of the turns that the edits go through."""
    states, turn = "", 0
    for edit in audit:
        if edit in (REROLE, INSERT):
            before = _next_role(before)
        elif edit == KEEP:
            before = MOVES[before, initials[turn]]
        states += before
        turn += edit != INSERT
    return states


def _split_audit(audit: str, lengths: list[int]) -> Iterator[str]:
    """The edits of each run; those inserted behind a run's last turn belong to the next run, or to the last one."""
    at = 0
    for i, n in enumerate(lengths):
        start = at
        while n:
            n -= audit[at] != INSERT
            at += 1
        yield audit[start:] if i == len(lengths) - 1 else audit[start:at]


@F.arrow_udf(_ITEMS)
def _run_items(turns: pa.Array) -> pa.Array:
    return pa.array([[dict(zip(("before", "after", "cost", "audit"), i, strict=True)) for i in run_items(t)] for t in turns.to_pylist()],
                    pa.list_(pa.struct([("before", pa.string()), ("after", pa.string()), ("cost", pa.int64()), ("audit", pa.string())])))


def plan(runs: list[dict]) -> dict:
    """The repair of one conversation from its runs in order: ``first_place, turns, items``."""
    lengths = [len(r["turns"]) // 2 for r in runs]
    cost, audit = join_runs([[tuple(i.values()) for i in r["items"]] for r in runs], lengths)
    turns = "".join(r["turns"] for r in runs)
    initials, faults = turns[::2], turns[1::2]
    parts, state = [], START
    for run, own in zip(runs, _split_audit(audit, lengths), strict=True):
        states = edited_states(own, state, run["turns"][::2])
        parts.append({"first_place": run["first_place"], "audit": own, "states": states})
        state = states[-1:] or state
    return {"cost": cost, "audit": audit, "blank": faults.count(BLANK), "duplicate": faults.count(DUPLICATE),
            "truncated": faults.count(TRUNCATED), "parts": parts,
            "illegal": sum(MOVES.get(pair) is None for pair in zip(initials, initials[1:], strict=False))}


@F.arrow_udf(_PLAN)
def _plan(runs: pa.Array) -> pa.Array:
    part = pa.struct([("first_place", pa.int64()), ("audit", pa.string()), ("states", pa.string())])
    return pa.array([plan(r) for r in runs.to_pylist()], pa.struct([
        ("cost", pa.int64()), ("audit", pa.string()), *((n, pa.int64()) for n in ("blank", "duplicate", "truncated", "illegal")),
        ("parts", pa.list_(part))]))


def sorted_turns(conversations: DataFrame) -> DataFrame:
    """The turns with their ``place`` in the order of conversation, turn (null first), role and text.

    They are stored below the checkpoint folder, since places must not change when a task is run again. ``same`` is equal
    for equal conversation, role and text; ``ending`` is the last character that is not white space.
    """
    order = [F.col("conv_id"), F.col("turn").asc_nulls_first(), F.col("role"), F.col("text")]
    role, text = (F.coalesce(F.col(c), F.lit("")) for c in ("role", "text"))
    path = scratch_path(conversations.sparkSession, "turns")
    (conversations.select("conv_id", "turn", role.alias("role"), text.alias("text"))
     # The beginning of a text splits even a conversation whose turns are not numbered.
     .repartitionByRange(*order[:3], F.substring("text", 1, 32)).sortWithinPartitions(*order)
     .select(F.monotonically_increasing_id().alias("place"), "*",
             F.sha2(F.concat_ws(":", F.coalesce(F.col("conv_id").cast("string"), F.lit("-")), F.length("role"), "role", "text"), 256).alias("same"),
             F.right(F.rtrim("text", F.lit(_SPACES)), F.lit(1)).alias("ending"))
     .write.parquet(path))
    return conversations.sparkSession.read.parquet(path)


def _initial() -> Column:
    first = F.substring("role", 1, 1)
    return F.when(first.isin("s", "u", "a"), first).otherwise("?")


def repair_plans(turns: DataFrame) -> DataFrame:
    """One row per conversation of :func:`sorted_turns`: ``conv_id``, counts of its faults, and the cheapest repair.

    ``blank``, ``duplicate`` (role and text occur earlier in the conversation) and ``truncated`` (doesn't end in
    ``.``, ``!`` or ``?``) count turns by their first fault; ``illegal`` counts neighbours whose roles may not follow each
    other. ``audit`` has a letter for each edit in order, the least in ASCII order among the cheapest, and ``parts`` has its pieces by the
    place where each begins, with the role initial that each edit leaves. ``gaps`` counts missing turn numbers.
    """
    again = turns.groupBy("same").agg(F.min("place").alias("first"), F.count(F.lit(1)).alias("n")).where("n > 1").select("same", "first")
    fault = (F.when(F.col("ending") == "", BLANK).when(F.col("place") > F.col("first"), DUPLICATE)
             .when(~F.col("ending").isin(".", "!", "?"), TRUNCATED).otherwise(SOUND))
    coded = turns.join(again, "same", "left").select(
        "conv_id", "place", F.concat(_initial(), fault).alias("code"), F.shiftright("place", RUN_BITS).alias("run"))
    runs = coded.groupBy("conv_id", "run").agg(F.array_sort(F.collect_list(F.struct("place", "code"))).alias("t")).select(
        "conv_id", F.col("t")[0]["place"].alias("first_place"), F.array_join("t.code", "").alias("turns"))
    runs = runs.withColumn("items", _run_items("turns"))
    whole = runs.groupBy("conv_id").agg(
        F.array_sort(F.collect_list(F.struct("first_place", "turns", "items"))).alias("runs")).select("conv_id", _plan("runs").alias("p"))
    # Distinct turns first: counting them in one step would gather the numbers of a long conversation.
    numbers = turns.where("turn IS NOT NULL").groupBy("conv_id", "turn").agg(F.lit(1)).groupBy("conv_id").agg(
        (F.max("turn") - F.min("turn") + 1 - F.count(F.lit(1))).cast("long").alias("gaps"))
    return whole.join(numbers.withColumnRenamed("conv_id", "numbered"), F.col("conv_id").eqNullSafe(F.col("numbered")), "left").select(
        "conv_id", F.coalesce("gaps", F.lit(0)).alias("gaps"), "p.*")


def repaired_turns(turns: DataFrame, plans: DataFrame) -> DataFrame:
    """``conv_id, position, edit, role, text``: every turn after its edit, deleted and inserted ones too, in order of ``position``.

    Deleted turns keep their role and text; inserted ones have an empty text.
    """
    part = plans.select("conv_id", F.explode("parts").alias("part")).select("conv_id", "part.*")
    edits = part.select("conv_id", "first_place", "audit", "states", F.posexplode(F.split("audit", "")).alias("step", "edit")).where("edit <> ''")
    turns_before = F.length(F.replace(F.substring("audit", F.lit(1), F.col("step")), F.lit(INSERT), F.lit("")))
    given = F.when(F.substring("states", F.col("step") + 1, F.lit(1)) == "u", "user").otherwise("assistant")
    # A cheapest repair never inserts two turns in a row, so a run has fewer than 1024 edits.
    edits = edits.select("conv_id", (F.shiftleft("first_place", 10) + F.col("step")).alias("position"), "edit",
                         (F.col("first_place") + turns_before).alias("place"), given.alias("given"))
    inserted = edits.where(F.col("edit") == INSERT).select("conv_id", "position", "edit", F.col("given").alias("role"), F.lit("").alias("text"))
    return edits.where(F.col("edit") != INSERT).join(turns.select("place", "role", "text"), "place").select(
        "conv_id", "position", "edit", F.when(F.col("edit") == REROLE, F.col("given")).otherwise(F.col("role")).alias("role"), "text",
    ).unionByName(inserted)
