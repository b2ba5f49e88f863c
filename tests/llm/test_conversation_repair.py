"""Conversation repair against trying every edit, and its texts against plain Python.  All messages are made up."""

from __future__ import annotations

import hashlib
import itertools
import random
import re

from songlens.llm import conversation_repair as cr

SCHEMA = "conv_id long, turn long, role string, text string, audit string"
INSERTS = ("", "u", "a", "ua", "au")


def faults(rows):
    seen, out = set(), []
    for role, text in rows:
        words = re.sub(r"[\x20\x09-\x0D]", "", text)
        out.append("blank" if not words else "duplicate" if (role, text) in seen else "" if words[-1] in ".!?" else "truncated")
        seen.add((role, text))
    return out


def by_trying_all(rows):
    """(cost, edits, repaired lines) by trying every edit of every message with up to two inserts around it."""
    kinds, best = faults(rows), None
    options = [[("D", None)] if k in ("blank", "duplicate") else [("D", None), ("K", role), ("R", "user"), ("R", "assistant")] for k, (role, _) in zip(kinds, rows, strict=True)]
    for chosen in itertools.product(*options):
        for inserts in itertools.product(INSERTS, repeat=len(rows) + 1):
            cost, edits, lines = 0, "", []
            for i, extra in enumerate(inserts):
                cost, edits = cost + 2 * len(extra), edits + "I" * len(extra)
                lines += [("user" if x == "u" else "assistant") + ":" for x in extra]
                if i < len(rows):
                    letter, role = chosen[i]
                    edits += letter
                    cost += {"D": 3, "K": 0, "R": 2}[letter] + (letter != "D" and kinds[i] == "truncated")
                    lines += [f"{role}:{rows[i][1]}"] if letter != "D" else []
            if (best is None or (cost, edits) < best[:2]) and re.fullmatch("(s?(ua)+)?", "".join(x[:1] for x in lines)):
                best = cost, edits, lines
    return best


def expected(rows):
    """The report of one conversation; ``rows`` are (turn, role, text) in order."""
    plain = [(role, text) for _, role, text in rows]
    kinds, turns = faults(plain), {t for t, *_ in rows if t is not None}
    cost, edits, lines = by_trying_all(plain)
    pairs = zip(plain, plain[1:], strict=False)
    illegal = sum(a[0][:1] + b[0][:1] not in ("su", "ua", "au") for a, b in pairs)
    gaps = max(turns) - min(turns) + 1 - len(turns) if turns else 0
    digest = hashlib.sha256("\n".join(lines).encode()).hexdigest()
    return gaps, *[kinds.count(k) for k in ("blank", "duplicate", "truncated")], illegal, cost, edits, digest


def test_reports_equal_those_from_trying_every_edit(spark):
    rng, rows, wanted = random.Random(4), [], {}
    for conv in range(70):
        turns = sorted(rng.sample(range(-70_000, 70_000, 9_999), rng.randint(1, 3)))
        own = [(t, rng.choice(["system", "user", "user", "assistant", "tool"]), rng.choice(["Yes.", "No! \n", "and then", "", " \t", "Well?"])) for t in turns]
        if conv % 7 == 0:
            own[0] = (None, *own[0][1:])
        if conv % 5 == 0:
            own = own[:2] + own[1:2]
        rows += [(conv, *r, "clash") for r in own]
        wanted[conv] = expected(own)
    rng.shuffle(rows)
    named = spark.createDataFrame([(i,) for i in (*range(70), 99)], "conv_id long")
    wanted[99] = (0, 0, 0, 0, 0, 0, "", hashlib.sha256(b"").hexdigest())
    report = cr.repair_report(spark.createDataFrame(rows, SCHEMA).repartition(5), named)
    assert {r[0]: tuple(r[1:]) for r in report.collect()} == wanted


def test_blocks_do_not_change_the_edits(monkeypatch):
    rng = random.Random(8)
    for n in (0, 1, 7, 50, 400):
        codes = "".join(rng.choice("ABCDEFGHIJKLMNOP") for _ in range(n))
        with_blocks = cr.cheapest_edits(codes)
        monkeypatch.setattr(cr, "isqrt", lambda n: n)
        assert cr.cheapest_edits(codes) == with_blocks
        monkeypatch.undo()


def test_a_long_conversation_is_gathered_in_parts(spark):
    n = 150_000
    role = "CASE WHEN id % 2 = 0 THEN 'user' ELSE 'assistant' END AS role"
    rows = spark.range(n).selectExpr("1L AS conv_id", "id AS turn", role, "concat('Message ', id, '.') AS text")
    (found,) = cr.repair_report(rows).collect()
    text = "\n".join(f"{'assistant' if i % 2 else 'user'}:Message {i}." for i in range(n))
    assert found.audit == "K" * n and found.cost == found.illegal == 0
    assert found.repaired_sha256 == hashlib.sha256(text.encode()).hexdigest()


def test_odd_rows_and_no_rows(spark):
    rows = [(1, None, None, None), (1, None, "user", "Hi."), (1, 3, "assistant", "Hello."), (None, 1, "user", "Hi."), (None, 2, "assistant", "Ho.")]
    messages = spark.createDataFrame([(*r, "clash") for r in rows], SCHEMA)
    found = {r.conv_id: (r.blank, r.cost, len(r.audit)) for r in cr.repair_report(messages).collect()}
    assert found == {1: (1, 3, 3), None: (0, 0, 2)}
    assert cr.repair_report(messages.limit(0)).count() == 0
