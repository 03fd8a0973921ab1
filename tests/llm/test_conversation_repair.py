import random
import re
from itertools import product

import pytest

from paysentry.llm import conversation_repair as C
from paysentry.llm import edit_prefixes

FAULTS = [None, None, C.TRUNCATED, C.BLANK, C.DUPLICATE]


def audit_by_hand(messages):
    """The best of all audits with up to two insertions between messages."""
    found = []
    for edits in product(*[("D" if fault in (C.BLANK, C.DUPLICATE) else "KRD") for _, fault in messages]):
        for inserts in product(range(3), repeat=len(messages) + 1):
            roles, cost, audit = ["ua"] * inserts[0], 3 * sum(inserts), "I" * inserts[0]
            for (initial, fault), edit, after in zip(messages, edits, inserts[1:]):
                if edit != "D":
                    roles.append(initial or "?" if edit == "K" else "ua")
                    cost += 3 * (edit == "R") + 3 * (fault == C.TRUNCATED)
                cost += 4 * (edit == "D")
                audit += edit + "I" * after
                roles += ["ua"] * after
            if any(re.fullmatch("(s?(ua)+)?", "".join(choice)) for choice in product(*roles)):
                found.append((cost, audit))
    return min(found)


def test_audits_match_all_repairs():
    rng = random.Random(3)
    for size in (0, 1, 2, 3, 3, 3, 3):
        for _ in range(12):
            messages = [(rng.choice(["s", "u", "a", "x", ""]), rng.choice(FAULTS)) for _ in range(size)]
            assert C.cheapest_audit(messages) == audit_by_hand(messages), messages


def test_long_conversations_stay_well_formed():
    rng = random.Random(4)
    messages = [(rng.choice(["system", "user", "assistant"]), f"made up {i}" + rng.choice(["", ".", "?"])) for i in range(5000)]
    cost, audit = C.cheapest_audit([(role[0], fault) for (role, _), fault in zip(messages, C.find_faults(messages))])
    repaired = C.apply_audit(audit, messages)
    assert re.fullmatch("(s?(ua)+)?", "".join(role[0] for role, _ in repaired))
    left_in = sum(text[-1:] not in ".?" for _, text in repaired)
    assert cost == 3 * audit.count("R") + 4 * audit.count("D") + 3 * audit.count("I") + 3 * left_in
    assert len(audit) - audit.count("I") == len(messages)


@pytest.mark.parametrize("modulus", [edit_prefixes._MODULUS, 5])
def test_prefixes_compare_like_strings(monkeypatch, modulus):
    # With a modulus of 5 nearly all hashes collide.
    monkeypatch.setattr(edit_prefixes, "_MODULUS", modulus)
    rng = random.Random(5)
    strings = ["".join(rng.choices("ab", k=rng.randrange(12))) for _ in range(150)]
    prefixes = edit_prefixes.Prefixes()
    nodes = {text: prefixes.append(0, text) for text in strings}
    assert len(set(nodes.values())) == len(set(strings))
    for a, b in zip(strings, reversed(strings)):
        assert prefixes.text(prefixes.least([nodes[a], nodes[b]])) == min(a, b)


def test_odd_rows(spark):
    # Made-up conversations.
    rows = [
        (1, 2, "assistant", "Fine.", 0),
        (1, 1, "user", "How are you?", 0),
        (1, 2, "assistant", "Fine.", 0),
        (2, None, None, None, 0),
        (2, None, "user", "a" * 300_000 + "!", 0),
        (3, 7, "user", "cut", 0),
        (3, 4, "system", "Be kind.", 0),
        (None, 1, "user", "lost.", 0),
        (4, 1, "user", "", 0),
    ]
    table = spark.createDataFrame(rows, "conv_id long, turn int, role string, text string, cost int")
    got = {r.conv_id: r for r in C.repair_conversations(table).collect()}
    assert {i: tuple(r)[1:8] for i, r in got.items()} == {
        1: (0, 0, 1, 0, 1, 4, "KKD"),
        2: (0, 1, 0, 0, 1, 7, "DKI"),
        3: (2, 0, 0, 1, 0, 6, "KKI"),
        4: (0, 1, 0, 0, 0, 4, "D"),
    }
    assert [tuple(m) for m in got[3].messages] == [("system", "Be kind."), ("user", "cut"), ("assistant", "")]
    assert got[4].messages == []
    assert C.repair_conversations(table.where("false")).collect() == []
