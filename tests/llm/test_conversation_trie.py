import hashlib
import random

import pytest

from ridgeway.llm.conversation_trie import conversation_trie

COLUMNS = ["conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens", "ends_sha256"]


def slow_trie(conversations):
    """Collect every beginning of every conversation and walk the trie from its nodes up."""
    members = {}
    for conv_id, turns in conversations.items():
        for depth in range(len(turns) + 1):
            members.setdefault(tuple(turns[:depth]), set()).add(conv_id)
    children = {node: [other for other in members if len(other) == len(node) + 1 and other[:-1] == node] for node in members}
    out = []
    for node, ids in members.items():
        below = [other for other in members if other[: len(node)] == node]
        ends = sorted(i for i in ids if len(conversations[i]) == len(node))
        out.append((
            min(ids), len(node), min(members[node[:-1]]) if node else None, len(ids), len(children[node]),
            sum(not children[other] for other in below),
            sum((len(members[other]) - 1) * len(other[-1][1]) for other in below if other),
            hashlib.sha256(",".join(map(str, ends)).encode()).hexdigest(),
        ))
    return sorted(out, key=str)


def nodes_of(frame):
    assert frame.columns == COLUMNS
    return sorted(map(tuple, frame.collect()), key=str)


@pytest.mark.parametrize("height", [2, 3, 16])
def test_random_conversations(spark, height):
    """Made-up chats that share beginnings of all lengths, one of them long."""
    rng = random.Random(height)
    conversations = {}
    for conv_id in range(60):
        turns = list(rng.choice(list(conversations.values()))) if conversations else []
        turns = turns[: rng.randint(0, len(turns))]
        turns += [(rng.choice(["user", ""]), rng.choice(["", "hé", "yes"])) for _ in range(rng.randint(0, 4))]
        conversations[conv_id] = turns
    conversations[7] = [("user", f"turn {i}") for i in range(45)]
    conversations[8] = conversations[7][:30] + [("user", "no")]
    rows = [(c, t, role or None, text or None, "x") for c, turns in conversations.items() for t, (role, text) in enumerate(turns)]
    rows.append((None, 0, "user", "without conversation", "x"))
    rng.shuffle(rows)
    turns = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string, depth string")
    ids = spark.createDataFrame([(c,) for c in conversations], "conv_id long")
    assert nodes_of(conversation_trie(turns.repartition(5), ids, height)) == slow_trie(conversations)


def test_repeated_turns_and_null_numbers(spark):
    rows = [(5, 1, "user", "b"), (5, None, "user", "a"), (5, 1, "user", "b"), (3, 0, "user", "a"), (3, 1, "user", "b")]
    turns = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")
    a, b = ("user", "a"), ("user", "b")
    assert nodes_of(conversation_trie(turns)) == slow_trie({5: [a, b, b], 3: [a, b]})
    assert nodes_of(conversation_trie(turns.limit(0))) == []
