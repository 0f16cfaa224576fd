"""The trie of conversations equals the one built turn by turn."""

import random

import plain
import pytest

from vigil.llm.prefix_trie import prefix_trie

SCHEMA = "conv_id long, turn long, role string, text string, depth int, block string"


def _rows(conversations):
    """One row for each turn, with extra columns whose names the operator uses itself."""
    return [(conv, k, role, text, 7, "x") for conv, turns in conversations.items() for k, (role, text) in enumerate(turns)]


def _found(trie):
    rows = [tuple(row) for row in trie.collect()]
    assert len(set(rows)) == len(rows)
    return set(rows)


def test_random_conversations(spark):
    # The turns are made up for the test; long conversations fill several blocks of columns.
    rng = random.Random(3)
    conversations = {}
    for conv in range(-3, 120):
        copied = conversations[rng.choice(list(conversations))] if conversations else []
        turns = copied[: rng.randint(0, 30)] + [(rng.choice("ua"), rng.choice(["", "hi", "é🙂", "no"])) for _ in range(rng.randint(0, 9))]
        conversations[conv * 40_000] = turns
    ids = spark.createDataFrame([(conv,) for conv in conversations], "conv_id long")
    trie = prefix_trie(spark.createDataFrame(_rows(conversations), SCHEMA), ids)
    assert _found(trie) == plain.prefix_trie(conversations)


def test_odd_turns(spark):
    rows = [
        (1, None, "user", "first", 0, ""), (1, 0, None, None, 0, ""), (1, 5, "user", "a" * 100_000, 0, ""),
        (2, 3, "", "", 0, ""), (2, None, "user", "first", 0, ""),
        (None, 0, "user", "of no conversation", 0, ""),
    ]
    want = plain.prefix_trie({1: [("user", "first"), ("", ""), ("user", "a" * 100_000)], 2: [("user", "first"), ("", "")]})
    assert _found(prefix_trie(spark.createDataFrame(rows, SCHEMA))) == want


@pytest.mark.parametrize("ids, nodes", [([], 0), [[4, 9], 1]])
def test_no_turns(spark, ids, nodes):
    trie = prefix_trie(spark.createDataFrame([], SCHEMA), spark.createDataFrame([(i,) for i in ids], "conv_id long"))
    assert _found(trie) == plain.prefix_trie({i: [] for i in ids}) if nodes else trie.count() == 0


def test_copies_of_one_conversation(spark):
    conversations = {conv * 1000: [("user", "same"), ("assistant", "again")] for conv in range(3000)}
    assert _found(prefix_trie(spark.createDataFrame(_rows(conversations), SCHEMA))) == plain.prefix_trie(conversations)
