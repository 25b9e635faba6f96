"""The conversation trie against one built turn by turn."""

from __future__ import annotations

import hashlib
import random

import pytest

from marketlake.llm.conversation_trie import conversation_trie

SCHEMA = "conv_id long, turns array<struct<role: string, text: string>>, depth int, `a.b` string"


def _plain(conversations):
    members, ends = {}, {}
    for conv, turns in conversations:
        path = tuple((role or "", text or "") for role, text in turns or [])
        for depth in range(len(path) + 1):
            members.setdefault(path[:depth], []).append(conv)
        ends.setdefault(path, []).append(conv)

    def below(path):
        children = [p for p in members if len(p) == len(path) + 1 and p[: len(path)] == path]
        found = [below(p) for p in children]
        own = (len(members[path]) - 1) * len(path[-1][1].encode().split()) if path else 0
        leaves, saved = sum(x[0] for x in found) or 1, own + sum(x[1] for x in found)
        ids = ",".join(map(str, sorted(c for c in ends.get(path, []) if c is not None)))
        parent = min(members[path[:-1]]) if path else None
        row = (min(members[path]), len(path), parent, len(members[path]), len(children), leaves, saved)
        rows.append((*row, hashlib.sha256(ids.encode()).hexdigest()))
        return leaves, saved

    rows = []
    if members:
        below(())
    return sorted(rows, key=str)


@pytest.mark.parametrize("block", [4, 10_000])
def test_nodes_equal_a_plain_trie(spark, block):
    pick = random.Random(block)
    said = [("user", "hello there"), ("assistant", "hello  there\n"), ("user", None), (None, "x y z"), ("", "")]
    conversations = [(conv, pick.choices(said, k=pick.randint(0, 5))) for conv in range(0, 900, 3)]
    conversations += [(1000 + i, said * 2) for i in range(120)] + [(2000, None), (2001, said * 40), (2002, said * 40 + said[:1])]
    rows = [(conv, turns, 1, "x") for conv, turns in conversations]
    found = conversation_trie(spark.createDataFrame(rows, SCHEMA).repartition(3), block)
    assert sorted((tuple(row) for row in found.collect()), key=str) == _plain(conversations)


def test_no_conversations_and_none_with_turns(spark):
    assert conversation_trie(spark.createDataFrame([], SCHEMA)).count() == 0
    rows = spark.createDataFrame([(5, [], 1, "x"), (5, None, 1, "x"), (None, [], 1, "x")], SCHEMA)
    ends = hashlib.sha256(b"5,5").hexdigest()
    assert [tuple(row) for row in conversation_trie(rows).collect()] == [(5, 0, None, 3, 0, 1, 0, ends)]
