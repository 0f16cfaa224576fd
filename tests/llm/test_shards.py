"""Shards hold every row once, in numbered slots, and grow without moving rows between old shards."""

from collections import defaultdict

import numpy as np
import pytest

from vigil.llm.shards import jump_hash, read_shards, shard_of, write_shards
from vigil.session import work_dir


def _jump(key, shards):
    """The published loop, one key at a time."""
    chosen, following = -1, 0
    while following < shards:
        chosen = following
        key = (key * 2862933555777941757 + 1) % 2**64
        following = int((chosen + 1) * ((1 << 31) / ((key >> 33) + 1)))
    return chosen


@pytest.mark.parametrize("shards", [1, 2, 16, 1000])
def test_hash_equals_the_published_loop(shards):
    keys = np.random.default_rng(1).integers(0, 2**64, 500, dtype=np.uint64)
    assert jump_hash(keys, shards).tolist() == [_jump(int(key), shards) for key in keys]


def test_one_more_shard_takes_rows_only_into_itself():
    keys = np.random.default_rng(2).integers(0, 2**64, 50_000, dtype=np.uint64)
    before, after = jump_hash(keys, 16), jump_hash(keys, 17)
    assert set(after[before != after]) == {16}
    assert abs((before != after).mean() - 1 / 17) < 0.01
    assert np.bincount(before).min() > 0.9 * len(keys) / 16


@pytest.mark.parametrize("file_rows", [3, 100_000])
def test_written_shards_hold_all_rows(spark, odd_documents, file_rows):
    extra = spark.createDataFrame([(3, "same id"), (None, "no id"), (None, None)], "doc_id long, text string")
    documents = odd_documents.unionByName(extra, allowMissingColumns=True).selectExpr("*", "'clash' as slot")
    folder = work_dir(spark, "shards-test")
    write_shards(documents, 4, folder, file_rows)
    rows = read_shards(spark, folder, "doc_id long, text string, rank string").collect()
    key = lambda row: (str(row.doc_id), str(row.text), str(row["rank"]))
    assert sorted(map(key, rows)) == sorted(map(key, documents.collect()))
    slots, shards = defaultdict(list), defaultdict(set)
    for row in rows:
        slots[row.shard].append(row.slot)
        shards[row.doc_id].add(row.shard)
    assert all(sorted(own) == list(range(len(own))) for own in slots.values())
    assert all(len(own) == 1 for own in shards.values())


def test_no_documents_and_no_shards(spark):
    empty = spark.createDataFrame([], "doc_id long, text string")
    folder = work_dir(spark, "shards-test")
    write_shards(empty, 4, folder)
    assert read_shards(spark, folder, "doc_id long").count() == 0
    with pytest.raises(ValueError):
        shard_of("doc_id", 0)
