"""Conversation repair against all edits there are; the turns are made up for these tests."""

import itertools
import random
import re

from ledgerwise.llm.conversation_repair import cheapest_repair, repair, repair_conversations

SOUND = re.compile("(s?(ua)+)?")


def every_repair(turns, inserts=3):
    """(cost, edits) of each repair with a few inserted turns."""
    for marks in itertools.product("KRD", repeat=len(turns)):
        for n in range(inserts + 1):
            for places in itertools.combinations_with_replacement(range(len(turns) + 1), n):
                edits = "".join("I" * places.count(i) + mark for i, mark in enumerate([*marks, ""]))
                for given in itertools.product("ua", repeat=n + marks.count("R")):
                    new, rows, cost, roles = iter(given), iter(turns), 0, ""
                    for edit in edits:
                        if edit == "I":
                            cost, roles = cost + 5, roles + next(new)
                            continue
                        role, fault = next(rows)
                        if edit == "D":
                            cost += 2
                            continue
                        cost += (edit == "R") + 5 * (fault == "t") + 1000 * (fault == "x")
                        roles += next(new) if edit == "R" else role
                    if SOUND.fullmatch(roles):
                        yield cost, edits


def test_cheapest_of_all_repairs():
    rng = random.Random(11)
    for _ in range(150):
        turns = tuple(rng.choice("suat") + rng.choice("---tx") for _ in range(rng.randrange(5)))
        assert cheapest_repair(turns) == min(every_repair(turns)), turns


def test_long_conversations_equal_their_parts():
    turns = ("u-", "a-", "a-", "u-", "ut", "a-", "s-", "u-", "a-") * 200
    whole = cheapest_repair(turns)
    edges = {"": (0, "")}
    from ledgerwise.llm.conversation_repair import lightest_derivations

    at_once = lightest_derivations(turns, edges)
    assert whole == min(at_once[last] for last in ("", "a") if last in at_once)


def test_faults_and_repaired_turns():
    found = repair([(0, "system", "Be brief."), (1, "user", "Hi."), (1, "user", "Hi."), (4, "assistant", " \n"), (5, "assistant", "Yes")])
    assert {k: found[k] for k in ("gaps", "blank", "duplicate", "truncated", "illegal")} == {
        "gaps": 2, "blank": 1, "duplicate": 1, "truncated": 1, "illegal": 2,
    }
    assert (found["cost"], found["audit"]) == (8, "RRDDD")
    assert [t["role"] for t in found["turns"]] == ["user", "assistant"]
    assert repair([(0, "user", "Well?")]) | {"turns": 0} == {
        "gaps": 0, "blank": 0, "duplicate": 0, "truncated": 0, "illegal": 0, "cost": 2, "audit": "D", "turns": 0,
    }


def test_conversations_with_nulls_and_clashing_columns(spark):
    rows = [(1, None, "user", "Hm?"), (1, 3, "assistant", "Ja."), (2, None, None, None), (None, 1, None, "x."), (3, 0, "user", None)]
    table = spark.createDataFrame([(*r, 9) for r in rows], "conv_id long, turn int, role string, text string, cost int")
    found = {r.conv_id: r for r in repair_conversations(table).collect()}
    assert found[1].audit == "KK" and found[1].gaps == 0
    assert [(t.role, t.text) for t in found[1].turns] == [("user", "Hm?"), ("assistant", "Ja.")]
    assert (found[2].audit, found[2].cost, found[2].turns, found[2].gaps) == ("", 0, [], 0)
    assert found[None].audit == "D" and found[3].blank == 1
    assert repair_conversations(table.limit(0)).count() == 0
