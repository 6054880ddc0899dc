import hashlib
import random
from collections import defaultdict

from rivulet.llm.prefix_trie import prefix_trie


def by_hand(paths):
    members = defaultdict(list)
    for conv, path in sorted(paths.items()):
        for depth in range(len(path) + 1):
            members[path[:depth]].append(conv)
    children = defaultdict(int)
    for node in members:
        if node:
            children[node[:-1]] += 1
    leaves, saved = defaultdict(int), defaultdict(int)
    for node, convs in members.items():
        for depth in range(len(node) + 1):
            leaves[node[:depth]] += not children[node]
            saved[node[:depth]] += (len(convs) - 1) * len(node[-1][1].encode()) if node else 0
    ends = {node: ",".join(str(c) for c in convs if len(paths[c]) == len(node)) for node, convs in members.items()}
    return sorted((convs[0], len(node), members[node[:-1]][0] if node else -1, len(convs), children[node], leaves[node], saved[node],
                   hashlib.sha256(ends[node].encode()).hexdigest()) for node, convs in members.items())


def found(trie):
    return sorted(tuple(-1 if value is None else value for value in row) for row in trie.collect())


def test_trie_equals_one_built_by_hand_however_it_is_cut(spark):
    """Made-up turns from few words, so beginnings repeat; a third of the conversations are copies of one long one."""
    pick = random.Random(8)
    turns = {c: tuple((pick.choice("ua"), pick.choice(["", "hé", "no"])) for _ in range(pick.choice([1, 2, 3, 5, 40]))) for c in range(0, 240)}
    turns |= {c: (("u", "long"),) * 35 for c in range(1000, 1120)}
    rows = [(c, at if at else None, role or None, text or None, "x") for c, path in turns.items() for at, (role, text) in enumerate(path)]
    pick.shuffle(rows)
    table = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string, depth string")
    ids = spark.createDataFrame([(c,) for c in [*turns, 5000, 5001]], "conv_id long")
    expected = by_hand(turns | {5000: (), 5001: ()})
    before = {name: spark.conf.get(name) for name in ("spark.sql.adaptive.coalescePartitions.enabled", "spark.sql.shuffle.partitions")}
    try:
        for coalesced, partitions in (("true", "4"), ("false", "17")):
            spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", coalesced)
            spark.conf.set("spark.sql.shuffle.partitions", partitions)
            assert found(prefix_trie(table, ids)) == expected
    finally:
        for name, value in before.items():
            spark.conf.set(name, value)


def test_no_conversations_and_rows_without_id(spark):
    kind = "conv_id long, turn long, role string, text string"
    assert prefix_trie(spark.createDataFrame([], kind)).collect() == []
    only = prefix_trie(spark.createDataFrame([(None, 1, "u", "hello"), (3, None, None, None)], kind))
    assert [row[:7] for row in found(only)] == [(3, 0, -1, 1, 1, 1, 0), (3, 1, 3, 1, 0, 1, 0)]
