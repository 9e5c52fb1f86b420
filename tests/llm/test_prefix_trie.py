"""The trie of conversation prefixes against a plain recursive count."""

import hashlib
import random
from collections import defaultdict

import numpy as np
import pytest

from stockroom.llm import prefix_trie

SCHEMA = "conv_id bigint, turn bigint, role string, text string, n_convs string"


def made_up_conversations():
    """Invented for the test: shared beginnings, copies, empty and missing values, repeated rows, a deep one."""
    rng = random.Random(4)
    rows = []
    for conv in range(300):
        for turn in range(rng.randrange(1, 6)):
            rows.append((conv * 37 + 5, turn, rng.choice(["user", "assistant", None]), rng.choice(["hi", "é中", "", None]), "x"))
    rows += [(7000 + k, turn, "user", "the same words", None) for k in range(40) for turn in range(3)]
    rows += [(9000, turn, "user", f"step {turn}", None) for turn in range(120)]
    return rows + [(9001, None, "user", "no number", None), (9001, 0, "user", "hi", None), *[(9002, 0, "user", "hi", None)] * 2]


def plain_trie(sequences):
    members, ends = defaultdict(list), defaultdict(list)
    for conv, said in sequences.items():
        for depth in range(len(said) + 1):
            members[said[:depth]].append(conv)
        ends[said].append(conv)
    children = defaultdict(list)
    for node in members:
        if node:
            children[node[:-1]].append(node)

    def subtree(node):
        leaves = saved = 0
        for child in children[node]:
            more = subtree(child)
            leaves, saved = leaves + more[0], saved + more[1]
        own = (len(members[node]) - 1) * len(node[-1][1]) if node else 0
        return leaves or 1, saved + own

    return sorted((min(convs), len(node), min(members[node[:-1]]) if node else -1, len(convs), len(children[node]),
                   *subtree(node), hashlib.sha256(",".join(map(str, sorted(ends[node]))).encode()).hexdigest())
                  for node, convs in members.items())


def collected(trie):
    return sorted((r.conv_id, r.depth, -1 if r.parent_conv_id is None else r.parent_conv_id, *r[3:]) for r in trie.collect())


def test_trie_equals_a_plain_count(spark, folder):
    rows = made_up_conversations()
    turns = spark.createDataFrame(rows, SCHEMA).repartition(7)
    silent = spark.createDataFrame([(3,), (5,), (8,)], "conv_id bigint")  # 5 has turns, the others none
    sequences = {3: (), 8: ()}
    for conv, _, role, text, _ in sorted(rows, key=lambda r: (r[0], -1 if r[1] is None else r[1])):
        sequences[conv] = sequences.get(conv, ()) + ((role or "", text or ""),)
    assert collected(prefix_trie.build(turns, folder, silent)) == plain_trie(sequences)


def test_no_conversations_have_no_nodes(spark, folder):
    assert prefix_trie.build(spark.createDataFrame([], SCHEMA), folder).count() == 0


def test_slots_are_perfect_and_checked():
    digests = np.frombuffer(np.random.default_rng(1).bytes(16 * 5000), prefix_trie.DIGEST)
    table = prefix_trie.SlotTable(digests[:4999])
    assert sorted(table.slots(digests[:4999])) == list(range(4999))
    with pytest.raises(KeyError):
        table.slots(digests[4999:])
