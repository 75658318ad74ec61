"""Conversation repair against a search over all edits.  All turns are made up."""

import heapq
import random
from collections import defaultdict
from hashlib import sha256

import pytest

from tillroll.llm.conversations import conversation_digests, repair_conversations

SCHEMA = "conv_id long, turn int, role string, text string, chat string, position int"
NAMES = {"u": "user", "a": "assistant"}
FOLLOW = {"": "su", "s": "u", "u": "a", "a": "u"}


def search(rows):
    """(cost, edits, digest, faults) of one conversation, cheapest first."""
    seen, faults = set(), []
    for role, text in rows:
        last = text.strip(" \t\n\x0b\x0c\r")[-1:]
        faults.append("blank" if not last else "duplicate" if (role, text) in seen else
                      "truncated" if last not in ".!?" else None)
        seen.add((role, text))
    heap, done = [(0, "", 0, "", ())], set()
    while heap:
        cost, edits, at, state, out = heapq.heappop(heap)
        if (at, state) in done:
            continue
        done.add((at, state))
        if at == len(rows) and state in ("", "a"):
            return cost, edits, sha256("\n".join(out).encode()).hexdigest() if out else None, faults
        roles = [r for r in "ua" if r in FOLLOW[state]]
        for r in roles:
            heapq.heappush(heap, (cost + 5, edits + "I", at, r, (*out, NAMES[r] + ":")))
        if at < len(rows):
            role, text = rows[at]
            heapq.heappush(heap, (cost + 2, edits + "D", at + 1, state, out))
            if faults[at] not in ("blank", "duplicate"):
                more = 5 * (faults[at] == "truncated")
                if role and role[0] in FOLLOW[state]:
                    heapq.heappush(heap, (cost + more, edits + "K", at + 1, role[0], (*out, f"{role}:{text}")))
                for r in roles:
                    heapq.heappush(heap, (cost + more + 1, edits + "R", at + 1, r, (*out, f"{NAMES[r]}:{text}")))


@pytest.mark.parametrize("block", [2, 2000])
def test_random_conversations_equal_a_search(spark, block):
    pick = random.Random(block)
    rows = []
    for conv in [None, *range(60)]:
        for turn in range(pick.randint(1, 14)):
            role = pick.choice(["user", "assistant", "user", "assistant", "system", "tool", "", None])
            text = pick.choice(["Yes.", "No!", f"Words {turn}.", f"More {turn}?", f"Cut {turn}", " ", "", None])
            rows.append((conv, pick.choice([turn, turn, turn, None]), role, text, "clash", 7))
    rows += [(99, t, ["user", "assistant"][t % 2], f"Turn {t}.", None, 0) for t in range(5000 // block)]
    conversations = defaultdict(list)
    for conv, turn, role, text, *_ in rows:
        conversations[conv].append((turn is not None, turn or 0, " " if role is None else role, " " if text is None else text))
    audits, turns = repair_conversations(spark.createDataFrame(rows, SCHEMA).repartition(3), block)
    found, digests = {r.conv_id: r for r in audits.collect()}, dict(map(tuple, conversation_digests(turns).collect()))
    assert set(found) == set(conversations)
    for conv, own in conversations.items():
        own = sorted(own, key=lambda r: (*r[:2], r[2].encode(), r[3].encode()))
        cost, edits, digest, faults = search([r[2:] for r in own])
        row, numbers = found[conv], {r[1] for r in own if r[0]}
        assert (row.cost, row.audit, digests.get(conv)) == (cost, edits, digest), conv
        assert [row.blank, row.duplicate, row.truncated] == [faults.count(f) for f in ("blank", "duplicate", "truncated")]
        assert row.gaps == (max(numbers) - min(numbers) + 1 - len(numbers) if numbers else 0)
        roles = [r[2][:1] for r in own]
        assert row.illegal == sum(a + b not in ("su", "ua", "au") for a, b in zip(roles, roles[1:]))


def test_empty_table(spark):
    audits, turns = repair_conversations(spark.createDataFrame([], SCHEMA))
    assert audits.count() == turns.count() == conversation_digests(turns).count() == 0
