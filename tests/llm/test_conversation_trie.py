"""The prefix trie against a plain one."""

import hashlib
import random

from ledgerspark.llm import conversation_trie


def expected(conversations):
    """Rows of the trie of {conv_id: [(role, text), ...]}."""
    members = {}
    for i, turns in conversations.items():
        for d in range(len(turns) + 1):
            members.setdefault(tuple(turns[:d]), []).append(i)
    out = []
    for node, ids in members.items():
        below = [x for x in members if x[:len(node)] == node]
        children = lambda x: [y for y in below if len(y) == len(x) + 1 and y[:len(x)] == x]
        ends = sorted(i for i in ids if len(conversations[i]) == len(node))
        out.append((min(ids), len(node), min(members[node[:-1]]) if node else None, len(ids), len(children(node)),
                    sum(not children(x) for x in below), sum((len(members[x]) - 1) * len(x[-1][1]) for x in below if x),
                    hashlib.sha256(",".join(map(str, ends)).encode()).hexdigest()))
    return sorted(out, key=str)


def test_trie_is_that_of_a_plain_version(spark):
    # invented turns
    rng = random.Random(8)
    texts = ["hi", "é 漢", "", "user", "long " * 9]
    conversations = {i: [(rng.choice(["user", "assistant"]), rng.choice(texts[:2 + i % 4])) for _ in range(rng.randrange(5))] for i in range(-3, 90)}
    conversations |= {100 + i: [("user", "again"), ("", "")] for i in range(50)}
    conversations |= {200: [("user", str(i)) for i in range(24)], 201: [("user", str(i)) for i in range(15)], 202: []}
    rows = [(i, None if k == 0 else k, role or None, text or None, 1, b"x") for i, turns in conversations.items() for k, (role, text) in enumerate(turns)]
    turns = spark.createDataFrame(rows, "conv_id long, turn int, role string, text string, depth int, node binary").repartition(3)
    ids = spark.createDataFrame([(i,) for i, t in conversations.items() if len(t) < 2], "conv_id long")
    assert sorted((tuple(r) for r in conversation_trie.prefix_trie(turns, ids).collect()), key=str) == expected(conversations)


def test_no_conversations(spark):
    turns = spark.createDataFrame([], "conv_id long, turn int, role string, text string")
    assert conversation_trie.prefix_trie(turns).collect() == []
