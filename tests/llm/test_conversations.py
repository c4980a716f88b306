"""All conversations here are made up for the tests."""

from __future__ import annotations

import hashlib
import itertools
import random
import re

import pytest

from tallyfeed.llm.conversations import conversation_reports, find_faults, repair_conversations

BLANK = "\t\n\x0b\x0c\r "


def faults_of(rows):
    seen, out = set(), []
    for role, text in rows:
        inner = text.strip(BLANK)
        out.append("blank" if not inner else "duplicate" if (role, text) in seen else None if inner[-1] in ".!?" else "truncated")
        seen.add((role, text))
    return out


def cheapest(rows):
    """Tries every way to edit a short conversation; returns cost, audit and the repaired lines."""
    faults, best = faults_of(rows), None
    for edits in itertools.product("DKR", repeat=len(rows)):
        if any(e != "D" and f in ("blank", "duplicate") for e, f in zip(edits, faults)):
            continue
        for inserted in itertools.product(range(3), repeat=len(rows) + 1):
            audit = "I" * inserted[0] + "".join(e + "I" * n for e, n in zip(edits, inserted[1:]))
            cost = sum({"D": 3, "K": 0, "R": 2, "I": 2}[e] for e in audit) + sum(e != "D" and f == "truncated" for e, f in zip(edits, faults))
            if best and (cost, audit) >= best[:2]:
                continue
            turns, lines = iter(rows), []
            for e in audit:
                role, text = ("", "") if e == "I" else next(turns)
                if e != "D":
                    then = "assistant" if lines and lines[-1].startswith("u") else "user"
                    lines.append(f"{role if e == 'K' else then}:{text}")
            if re.fullmatch("(s?(ua)+)?", "".join(line[0] for line in lines)):
                best = (cost, audit, lines)
    return best


def made_up(rng, most):
    texts = ["Hello.", "Why?", "so it is", "", " \n", "yes!  ", "well "]
    roles = ["user", "assistant", "user", "assistant", "system", "tool", None]
    turns = sorted(rng.choices([None, 0, 1, 2, 3, 5, 9], k=rng.randint(1, most)), key=lambda t: (t is not None, t or 0))
    return [(t, rng.choice(roles), rng.choice([*texts, None])) for t in turns]


def order(row):
    turn, role, text = row
    return (turn is not None, turn or 0, (role or " ").encode(), (" " if text is None else text).encode())


def test_repairs_equal_the_best_of_all_edits(spark):
    rng = random.Random(8)
    convs = {k: made_up(rng, 4) for k in range(150)} | {None: [(0, "user", "Hi."), (1, "assistant", "Hi.")]}
    rows = [(conv, *row, "x", 1) for conv, turns in convs.items() for row in turns]
    rng.shuffle(rows)
    frame = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string, place string, edit int")
    got = {r.conv_id: r for r in conversation_reports(frame).collect()}
    assert len(got) == len(convs)
    for conv, turns in convs.items():
        turns = sorted(turns, key=order)
        plain = [(role or " ", " " if text is None else text) for _, role, text in turns]
        cost, audit, lines = cheapest(plain)
        r, faults = got[conv], faults_of(plain)
        assert (r.cost, r.audit) == (cost, audit), turns
        assert r.repaired_sha256 == hashlib.sha256("\n".join(lines).encode()).hexdigest()
        assert (r.blank, r.duplicate, r.truncated) == tuple(map(faults.count, ("blank", "duplicate", "truncated")))
        assert r.illegal == sum(a[0][0] + b[0][0] not in ("su", "ua", "au") for a, b in zip(plain, plain[1:]))
        known = {t for t, _, _ in turns if t is not None}
        assert r.gaps == (max(known) - min(known) + 1 - len(known) if known else 0)


@pytest.mark.parametrize("block", [1, 3, 50])
def test_size_of_blocks_does_not_matter(spark, block):
    rng = random.Random(block)
    rows = [(k, t, rng.choice(["user", "assistant", "system"]), rng.choice(["a.", "b", f"{t}!", ""])) for k in range(12) for t in range(rng.randint(1, 140))]
    faults = find_faults(spark.createDataFrame(rows, "conv_id long, turn long, role string, text string"))
    small, whole = (sorted(map(tuple, repair_conversations(faults, b).collect())) for b in (block, 1000))
    assert small == whole and len({r[:3] for r in small}) == len(small)
    roles = {k: "".join(r[6][0] for r in rows if r[3] != "D") for k, rows in itertools.groupby(small, lambda r: r[0]) for rows in [list(rows)]}
    assert all(re.fullmatch("(s?(ua)+)?", r) for r in roles.values())


def test_no_turns(spark):
    none = spark.createDataFrame([], "conv_id long, turn long, role string, text string")
    assert conversation_reports(none).count() == 0
