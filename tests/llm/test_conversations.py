"""Conversation repair against a search over all edits, on small made-up conversations."""

import hashlib
import heapq
import random
from collections import Counter, defaultdict

import pytest

from retailstar.llm import conversations
from retailstar.llm.conversations import plan_repairs, repaired_turns

SCHEMA = "conv_id long, turn long, role string, text string, audit string, copy int, source string"
FOLLOWERS = {"": "su", "s": "u", "u": "a", "a": "u"}
NAMES = {"u": "user", "a": "assistant"}


def made_up_turns():
    rng = random.Random(3)
    roles = ["user", "assistant", "system", "tool", None]
    texts = ["Hello there.", "What now?", "It broke off", "", " \n\t", None, "So be it!", "x" * 50_000 + "."]
    rows = []
    for conv_id in range(60):
        for turn in range(rng.randint(1, 8)):
            role = rng.choices(roles, [8, 8, 2, 1, 1])[0]
            rows += [(conv_id, rng.choice([turn, turn + 2, None]), role, rng.choice(texts), "x", 1, "y")] * rng.choice([1, 1, 1, 2])
    return [*rows, (None, 1, "user", "No id.", "x", 1, "y")]


def cheapest(turns):
    """The plan of one conversation by trying edits in order of cost, then of the audit."""
    turns = [(t, " " if r is None else r, " " if x is None else x) for t, r, x in turns]
    turns.sort(key=lambda t: (t[0] is not None, t[0] or 0, t[1], t[2]))
    seen, faults = set(), []
    for _, role, text in turns:
        bare = text.strip(conversations.SPACES)
        faults.append("blank" if not bare else "duplicate" if (role, text) in seen else None if bare[-1] in ".!?" else "truncated")
        seen.add((role, text))
    open_edits, done = [(0, "", 0, "", ())], set()
    while True:
        cost, audit, i, last, out = heapq.heappop(open_edits)
        if i == len(turns) and last in ("", "a"):
            break
        if (i, last) in done:
            continue
        done.add((i, last))
        due = [n for n in FOLLOWERS[last] if n in NAMES]
        options = [(5, "I", i, n, (f"{NAMES[n]}:",)) for n in due]
        if i < len(turns):
            _, role, text = turns[i]
            options.append((2, "D", i + 1, last, ()))
            if faults[i] not in ("blank", "duplicate"):
                more = 5 * (faults[i] == "truncated")
                options += [(1 + more, "R", i + 1, n, (f"{NAMES[n]}:{text}",)) for n in due]
                if role[:1] in FOLLOWERS[last]:
                    options.append((more, "K", i + 1, role[:1], (f"{role}:{text}",)))
        for extra, edit, j, n, lines in options:
            heapq.heappush(open_edits, (cost + extra, audit + edit, j, n, out + lines))
    numbers = {t for t, _, _ in turns if t is not None}
    gaps = max(numbers) - min(numbers) + 1 - len(numbers) if numbers else 0
    illegal = sum(a[1][:1] + b[1][:1] not in ("su", "ua", "au") for a, b in zip(turns, turns[1:]))
    counts = Counter(faults)
    return (gaps, counts["blank"], counts["duplicate"], counts["truncated"], illegal, cost, audit, digest(out))


def digest(lines):
    return hashlib.sha256("\n".join(lines).encode()).hexdigest()


@pytest.fixture(scope="module")
def turns(spark):
    return spark.createDataFrame(made_up_turns(), SCHEMA).repartition(3)


def test_plans_match_a_full_search(turns):
    by_conversation = defaultdict(list)
    for row in made_up_turns():
        by_conversation[row[0]].append(row[1:4])
    got = {r[0]: tuple(r)[1:] for r in plan_repairs(turns).collect()}
    assert got == {conv_id: cheapest(rows) for conv_id, rows in by_conversation.items()}


def test_repaired_turns_have_the_digest_of_their_plan(turns):
    plans = plan_repairs(turns)
    lines = defaultdict(list)
    for r in repaired_turns(turns, plans).orderBy("conv_id", "position").collect():
        lines[r.conv_id].append(f"{r.role}:{r.text}")
    assert {p.conv_id: p.repaired_sha256 for p in plans.collect()} == {p.conv_id: digest(lines[p.conv_id]) for p in plans.collect()}


def test_long_conversations_are_packed_in_blocks(monkeypatch):
    monkeypatch.setattr(conversations, "BLOCK", 7)
    rng, rows, conversation = random.Random(9), [], conversations.Conversation()
    for turn in range(100):
        role, fault = rng.choice(["user", "assistant", "system"]), rng.choice([None, None, "truncated", "blank"])
        text = {None: f"Turn {turn}.", "truncated": f"Turn {turn}", "blank": ""}[fault]
        rows.append((turn, role, text))
        conversation.add(turn, role, text, fault)
    assert len(conversation.trail.blocks) == 14
    assert conversation.plan() == cheapest(rows)


def test_no_turns_give_no_plans(spark):
    none = spark.createDataFrame([], SCHEMA)
    assert plan_repairs(none).isEmpty() and repaired_turns(none, plan_repairs(none)).isEmpty()
