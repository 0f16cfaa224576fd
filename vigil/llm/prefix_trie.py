"""The trie of all prefixes of conversations, with counts for each node.

A conversation is a sequence of turns.  Turns are laid out in blocks of
``WIDTH`` columns, and one ROLLUP over these columns gives every prefix that
ends in the block.  A further block of a long conversation is keyed by the node
that its prior block ends in, so blocks of every depth are rolled up together.

Of a node's members the one with the smallest id stands for it.  A member that
stands for a node also stands for all deeper nodes of its own, so what a subtree
holds is the sum over its members of what each of them stands for: a second
ROLLUP of the same columns.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from vigil.session import work_dir

WIDTH = 8
#: Ids of members are joined in runs of this many before they meet in one task.
RUN = 65_536

_TURNS = [f"t{k}" for k in range(1, WIDTH + 1)]
_LANES = ("lane1", "lane2")


def _path(turns: list[Column | str]) -> list[Column]:
    """Two hashes of a node: those of the prior block's node mixed with the turns since then.

    Each block's hash covers its number, so the order of blocks counts.
    """
    return [
        F.when(F.col("t1").isNull(), F.col(lane)).otherwise(
            F.col(lane).bitwiseXOR(F.xxhash64(F.lit(number), "block", *turns))
        )
        for number, lane in enumerate(_LANES)
    ]


def _blocks(conversations: DataFrame, ids: DataFrame | None) -> DataFrame:
    """One row for each block of a conversation: its turns, and the node that the prior block ends in."""
    role, text = (F.coalesce(F.col(name).cast("string"), F.lit("")) for name in ("role", "text"))
    digest = F.md5(F.concat(F.char_length(role).cast("string"), F.lit(":"), role, text).cast("binary"))
    turns = conversations.select(
        "conv_id", "turn", F.concat_ws(":", F.char_length(text), digest).alias("id")
    )
    if ids is not None:
        turns = turns.unionByName(ids.select("conv_id"), allowMissingColumns=True)
    conversation = Window.partitionBy("conv_id")
    # Rows that only name a conversation come after its turns.
    order = conversation.orderBy(F.col("id").isNull(), F.asc_nulls_first("turn"), "id")
    numbered = turns.where("conv_id is not null").select(
        "conv_id", "id", (F.row_number().over(order) - 1).alias("place"), F.count("id").over(conversation).alias("n_turns")
    )
    columns = [
        F.max(F.when(F.col("place") % WIDTH == k, F.col("id"))).alias(name) for k, name in enumerate(_TURNS)
    ]
    blocks = (
        numbered.groupBy("conv_id", "n_turns", F.floor(F.col("place") / WIDTH).cast("int").alias("block"))
        .agg(*columns)
        .where("block = 0 or t1 is not null")
    )
    before = conversation.orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    lanes = [
        F.coalesce(F.bit_xor(F.xxhash64(F.lit(number), "block", *_TURNS)).over(before), F.lit(0)).alias(lane)
        for number, lane in enumerate(_LANES)
    ]
    return blocks.select("*", *lanes)


def _roll_up(blocks: DataFrame, figures: str) -> DataFrame:
    """``figures`` for each prefix that ends in a block; ``level`` is the number of its turns there."""
    names = ", ".join(_TURNS)
    rolled = blocks.sparkSession.sql(
        f"""select block, lane1, lane2, {names}, {WIDTH} - bit_count(grouping_id()) as level, {figures}
        from {{blocks}} group by block, lane1, lane2, rollup({names})""",
        blocks=blocks,
    )
    # A conversation that has ended leaves nulls in place of turns; these are no prefixes.
    last = F.array(*_TURNS)[F.greatest(F.col("level") - 1, F.lit(0))]
    return rolled.where(((F.col("level") > 0) & last.isNotNull()) | ((F.col("level") == 0) & (F.col("block") == 0)))


def _nodes(blocks: DataFrame) -> DataFrame:
    rolled = _roll_up(blocks, "min(conv_id) as conv_id, count(*) as n_convs, max(n_turns) as deepest")
    depth = F.col("block").cast("long") * WIDTH + F.col("level")
    last = F.element_at(F.array(*_TURNS), F.greatest(F.col("level"), F.lit(1)).cast("int"))
    points = F.coalesce(F.split_part(last, F.lit(":"), F.lit(1)).cast("long"), F.lit(0))
    above = [F.when(F.col("level") > k, F.col(name)) for k, name in enumerate(_TURNS, start=1)]
    node, parent = _path(_TURNS), _path(above)
    return rolled.select(
        "conv_id", depth.alias("depth"), "block", "level", "n_convs",
        (F.col("deepest") == depth).alias("leaf"),
        ((F.col("n_convs") - 1) * points).alias("saved"),
        *(value.alias(f"node{n}") for n, value in enumerate(node, start=1)),
        *(F.when(F.col("level") > 1, value).when(F.col("level") == 1, F.col(lane)).alias(f"parent{n}")
          for n, (value, lane) in enumerate(zip(parent, _LANES, strict=True), start=1)),
    )


def _subtrees(blocks: DataFrame, nodes: DataFrame) -> DataFrame:
    """For each node the leaves, children and saved code points that its members stand for at or below it."""
    own = nodes.groupBy("conv_id", "block").agg(
        F.min("depth").alias("first"), F.max("leaf").alias("leaf"),
        *(F.sum(F.when(F.col("level") == k, F.col("saved")).otherwise(0)).alias(f"w{k}") for k in range(1, WIDTH + 1)),
    )
    weights = [F.coalesce(F.col(f"w{k}"), F.lit(0)) for k in range(1, WIDTH + 1)]
    conversation = Window.partitionBy("conv_id")
    later = conversation.orderBy(F.desc("block")).rowsBetween(Window.unboundedPreceding, -1)
    rows = blocks.join(own, ["conv_id", "block"], "left").select(
        "block", *_LANES, *_TURNS, "n_turns", *(w.alias(f"w{k}") for k, w in enumerate(weights, start=1)),
        F.min("first").over(conversation).alias("first"),
        F.max("leaf").over(conversation).cast("long").alias("leaf"),
        F.coalesce(F.sum(sum(weights[1:], weights[0])).over(later), F.lit(0)).alias("below"),
    ).where("first is not null")
    saved = ", ".join(
        f"sum(below {''.join(f'+ w{k}' for k in range(max(level, 1), WIDTH + 1))})" for level in range(WIDTH + 1)
    )
    children = ", ".join(
        f"count_if(block * {WIDTH}L + {level + 1} between first and n_turns)" for level in range(WIDTH + 1)
    )
    rolled = _roll_up(rows, f"sum(leaf) as n_leaves, array({saved}) as saved, array({children}) as children")
    level = F.col("level").cast("int")
    return rolled.select(
        *(value.alias(f"node{n}") for n, value in enumerate(_path(_TURNS), start=1)), "n_leaves",
        F.get("saved", level).alias("saved_tokens"), F.get("children", level).alias("n_children"),
    )


def _join_digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """SHA-256 of the comma-joined runs of each node; rows come sorted by node and run."""
    open_node, digest = None, None
    for batch in batches:
        done: list[tuple[int, int, str]] = []
        for *node, ids in zip(*(batch.column(name).to_pylist() for name in ("node1", "node2", "ids")), strict=True):
            if node == open_node:
                digest.update(b"," + ids.encode())
            else:
                if open_node is not None:
                    done.append((*open_node, digest.hexdigest()))
                open_node, digest = node, hashlib.sha256(ids.encode())
        yield _digest_rows(done)
    if open_node is not None:
        yield _digest_rows([(*open_node, digest.hexdigest())])


def _digest_rows(rows: list[tuple[int, int, str]]) -> pa.RecordBatch:
    first, second, digests = zip(*rows, strict=True) if rows else ((), (), ())
    return pa.RecordBatch.from_arrays(
        [pa.array(first, pa.int64()), pa.array(second, pa.int64()), pa.array(digests, pa.string())],
        names=["node1", "node2", "ends_sha256"],
    )


def _ends(blocks: DataFrame) -> DataFrame:
    """For each node at which conversations end, a digest of their ids in ascending order.

    Ids meet in runs first, so the task that digests a node which very many
    conversations end at reads few rows and holds one run at a time.
    """
    last = blocks.where(f"n_turns <= (block + 1L) * {WIDTH}").select(
        *(value.alias(f"node{n}") for n, value in enumerate(_path(_TURNS), start=1)),
        "conv_id", F.floor(F.col("conv_id") / RUN).alias("run"),
    )
    ids = F.array_join(F.transform(F.array_sort(F.collect_list("conv_id")), lambda x: x.cast("string")), ",")
    runs = last.groupBy("node1", "node2", "run").agg(ids.alias("ids"))
    ordered = runs.repartition("node1", "node2").sortWithinPartitions("node1", "node2", "run")
    return ordered.select("node1", "node2", "ids").mapInArrow(
        _join_digests, "node1 bigint, node2 bigint, ends_sha256 string"
    )


def prefix_trie(conversations: DataFrame, ids: DataFrame | None = None) -> DataFrame:
    """Every distinct sequence of first turns of ``conversations``, as one row.

    ``conversations`` holds ``conv_id``, ``turn``, ``role`` and ``text``, one row
    for each turn; turns are ordered by ``turn``, null first, and those that share
    a number by a digest of what they say.  ``ids`` may name conversations in its
    column ``conv_id`` that have no turns.  Two turns are equal if role and text
    are; null counts as empty.  Rows without ``conv_id`` are left out, other
    columns are ignored, and no conversations give no rows.

    Returns ``conv_id``, the smallest member, with ``depth`` the key of the node;
    ``parent_conv_id`` (null for the root, which has depth 0); ``n_convs``, the
    conversations that start with it; ``n_children``; ``n_leaves`` and
    ``saved_tokens`` of its subtree: childless nodes, and code points that need
    not be read again if each text is read once for each node; ``ends_sha256``,
    a digest of the ids of the conversations that end here.

    Only digests of turns are shuffled.  The turns of one conversation pass through
    one task, which spills.
    """
    spark = conversations.sparkSession
    folder = work_dir(spark, "prefix-trie")
    _blocks(conversations, ids).write.parquet(f"{folder}/blocks")
    blocks = spark.read.parquet(f"{folder}/blocks")
    _nodes(blocks).write.parquet(f"{folder}/nodes")
    nodes = spark.read.parquet(f"{folder}/nodes")
    parents = nodes.select(
        F.col("node1").alias("parent1"), F.col("node2").alias("parent2"), F.col("conv_id").alias("parent_conv_id")
    )
    node = ["node1", "node2"]
    return (
        nodes.join(parents, ["parent1", "parent2"], "left")
        .join(_subtrees(blocks, nodes), node)
        .join(_ends(blocks), node, "left")
        .select(
            "conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens",
            F.coalesce("ends_sha256", F.sha2(F.lit(""), 256)).alias("ends_sha256"),
        )
    )
