"""Conversation repairs against trying every edit. All conversations here are made up for the test."""

import random
import re
from itertools import product

from pyspark.sql import types as T

from reviewlens.llm import conversation_repair as repair

SCHEMA = T.StructType([T.StructField("conv_id", T.LongType()), T.StructField("turn", T.LongType()),
                       T.StructField("role", T.StringType()), T.StructField("text", T.StringType())])


def _every_repair(turns):
    """The cheapest edits by trying all, with up to one inserted turn in each gap."""
    best = None
    for edits in product("KRD", repeat=len(turns)):
        cost = sum({"K": 0, "R": 1, "D": 2}[e] + 5 * (e != "D" and fault == "t") for e, (_, fault) in zip(edits, turns, strict=True))
        if any(e != "D" and fault in "bd" for e, (_, fault) in zip(edits, turns, strict=True)):
            continue
        for inserted in product((0, 1), repeat=len(turns) + 1):
            audit, roles = "", [""]
            for i in range(len(turns) + 1):
                if inserted[i]:
                    audit, roles = audit + "I", [r + new for r in roles for new in "ua"]
                if i < len(turns):
                    audit += edits[i]
                    if edits[i] != "D":
                        roles = [r + new for r in roles for new in (turns[i][0] if edits[i] == "K" else "ua")]
            if any(re.fullmatch("(s?(ua)+)?", r) for r in roles):
                best = min(best or (99, ""), (cost + 5 * sum(inserted), audit))
    return best


def _solve(turns, cuts):
    runs = [turns[a:b] for a, b in zip([0, *cuts], [*cuts, len(turns)], strict=True)]
    items = [repair.run_items("".join(r + f for r, f in run)) for run in runs]
    return repair.join_runs(items, [len(r) for r in runs])


def test_cheapest_edits_equal_trying_all():
    rng = random.Random(4)
    for _ in range(150):
        turns = [(rng.choice("suuaa?"), rng.choice("bdt.....")) for _ in range(rng.randint(0, 5))]
        cuts = sorted(rng.sample(range(1, len(turns)), rng.randint(0, len(turns) - 1))) if len(turns) > 1 else []
        assert _solve(turns, cuts) == _every_repair(turns), turns


def _repaired(spark, rows):
    turns = repair.sorted_turns(spark.createDataFrame(rows, SCHEMA))
    plans = repair.repair_plans(turns).checkpoint()
    out = {}
    for r in repair.repaired_turns(turns, plans).orderBy("conv_id", "position").collect():
        out.setdefault(r.conv_id, []).append((r.edit, r.role, r.text))
    return {p.conv_id: p for p in plans.collect()}, out


def test_edits_reach_the_right_turns(spark):
    rows = [
        (1, 0, "user", "Hi."), (1, 1, "assistant", "Hello."), (1, 2, "user", "Bye."), (1, 4, "user", "Bye!"),
        (2, None, "system", "Be kind."), (2, 1, "user", "Well?"), (2, 2, "assistant", " \t"), (2, 3, "assistant", "Yes."), (2, 3, "assistant", "Yes."),
        (3, 0, None, None), (None, 0, "user", "No number."), (None, 1, "assistant", "None."), (4, 0, "user", "Cut"), (4, 1, "assistant", "Fine."),
    ]
    plans, turns = _repaired(spark, rows)
    assert turns[1] == [("K", "user", "Hi."), ("K", "assistant", "Hello."), ("K", "user", "Bye."), ("R", "assistant", "Bye!")]
    assert turns[2] == [("K", "system", "Be kind."), ("K", "user", "Well?"), ("D", "assistant", " \t"), ("K", "assistant", "Yes."),
                        ("D", "assistant", "Yes.")]
    assert turns[3] == [("D", "", "")] and turns[None][0] == ("K", "user", "No number.")
    assert (plans[1].gaps, plans[1].illegal, plans[2].blank, plans[2].duplicate, plans[4].truncated) == (1, 1, 1, 1, 1)
    assert plans[4].audit == "DD" and plans[4].cost == 4


def test_long_conversation_equals_one_run(spark):
    rng = random.Random(9)
    rows = [(7, i, rng.choice(["user", "assistant", "assistant", "user", "tool"]), rng.choice([f"Text {i}.", f"Text {i}", "Again.", ""]))
            for i in range(1500)]
    plans, turns = _repaired(spark, rows + [(8, i, "user" if i % 2 == 0 else "assistant", f"{i}.") for i in range(600)])
    codes, seen = "", set()
    for _, _, role, text in rows:
        fault = "b" if not text else "d" if (role, text) in seen else "." if text.endswith(".") else "t"
        seen.add((role, text))
        codes += (role[0] if role[0] in "sua" else "?") + fault
    cost, audit = min((c, a) for before, after, c, a in repair.run_items(codes) if before == "-" and after in "-a")
    assert (plans[7].cost, plans[7].audit) == (cost, audit) and "".join(e for e, _, _ in turns[7]) == audit
    assert re.fullmatch("(s?(ua)+)?", "".join(role[0] for e, role, _ in turns[7] if e != "D"))
    assert (plans[8].cost, plans[8].audit) == (0, "K" * 600)


def test_empty_table(spark):
    plans, turns = _repaired(spark, [])
    assert plans == {} and turns == {}
