"""Repairs are compared with a search through all edits of short made-up conversations."""

import hashlib
import random
import re
from itertools import product

from martkit.llm.conversation_repair import Repairer, fault, repair_report, repair_turns, summary

LEGAL = re.compile(r"(s?(ua)+)?")


def all_repairs(turns):
    """The cheapest (cost, letters, repaired lines), found by trying everything."""
    inserts = [[], ["I"], ["I", "I"]]
    best = None
    for gaps in product(inserts, repeat=len(turns) + 1):
        for letters in product("KRD", repeat=len(turns)):
            todo = list(gaps[0])
            for i, letter in enumerate(letters):
                todo += [(letter, turns[i]), *gaps[i + 1]]
            cost, audit, lines, roles = 0, "", [], ""
            for edit in todo:
                follows = "u" if roles[-1:] in ("", "s", "a") else "a"
                letter, turn = (edit, None) if edit == "I" else edit
                audit += letter
                if letter == "I":
                    cost += 2
                    roles += follows
                    lines.append({"u": "user", "a": "assistant"}[follows] + ":")
                    continue
                if letter == "D":
                    cost += 3
                    continue
                if turn["fault"] in ("blank", "duplicate"):
                    break
                cost += (letter == "R") * 2 + (turn["fault"] == "truncated")
                role = turn["role"] if letter == "K" else {"u": "user", "a": "assistant"}[follows]
                roles += role[:1] or "?"
                lines.append(f"{role}:{turn['text']}")
            else:
                if LEGAL.fullmatch(roles) and (best is None or (cost, audit) < best[:2]):
                    best = cost, audit, lines
    return best


def repaired(turns):
    one = Repairer()
    edits = [e for turn in turns for e in one.add(turn)] + one.finish()
    rows = [
        {"edit": e.letter, "role": e.role, "text": e.turn["text"] if e.turn else "", "turn": None}
        | {"fault": e.turn["fault"] if e.turn else None, "old_role": e.turn["role"] if e.turn else None}
        for e in edits
    ]
    return summary(iter(rows))


def test_every_short_conversation_gets_its_cheapest_repair():
    chance = random.Random(1)
    kinds = [("user", "Yes."), ("assistant", "No!"), ("system", "Be kind."), ("user", "cut"), ("assistant", "of"),
             ("user", ""), ("", "x."), ("tool", "Done."), ("system", "so")]
    for size in (0, 1, 2, 3, 4):
        for _ in range(9**size if size < 3 else 200 // size**2):
            said = [chance.choice(kinds) for _ in range(size)]
            turns = [{"role": r, "text": t, "fault": fault(t, (r, t) in said[:i])} for i, (r, t) in enumerate(said)]
            cost, audit, lines = all_repairs(turns)
            found = repaired(turns)
            assert (found["cost"], found["audit"]) == (cost, audit), said
            assert found["repaired_sha256"] == hashlib.sha256("\n".join(lines).encode()).hexdigest()


def test_memory_stays_small_on_a_long_conversation():
    one, left = Repairer(), 0
    for i in range(20_000):
        turn = {"role": ["user", "assistant"][i % 2], "text": f"{i}.", "fault": None}
        left += 1 - len(one.add(turn))
        assert left < 10
    assert left == len(one.finish())


def test_tables_with_nulls_repeats_and_clashing_names(spark):
    # Made-up turns, given in no order.
    rows = [
        (1, 2, "user", "And?", "x"), (1, 0, "user", "Hello.", "x"), (1, 0, "user", "Hello.", "x"),
        (1, None, "system", "Be brief.", "x"), (1, 5, None, "Fine.", "x"), (2, 1, "assistant", None, "x"),
        (None, 1, "user", "Who am I?", None), (None, 2, "assistant", "No idea", None),
    ]
    turns = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string, edit string")
    found = {r["conv_id"]: r.asDict() for r in repair_report(repair_turns(turns)).collect()}
    assert len(found) == 3
    assert {k: found[1][k] for k in ("gaps", "blank", "duplicate", "truncated", "illegal", "cost", "audit")} == {
        "gaps": 3, "blank": 0, "duplicate": 1, "truncated": 0, "illegal": 3, "cost": 7, "audit": "KKDIKR",
    }
    assert (found[2]["blank"], found[2]["audit"], found[2]["cost"]) == (1, "D", 3)
    assert (found[None]["truncated"], found[None]["audit"], found[None]["cost"]) == (1, "KK", 1)
    edits = repair_turns(turns).where("conv_id = 1 and edit <> 'D'")
    assert [r["role"] for r in edits.collect()] == ["system", "user", "assistant", "user", "assistant"]
    assert repair_report(repair_turns(turns.where("false"))).count() == 0
