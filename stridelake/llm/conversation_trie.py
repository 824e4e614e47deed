"""The trie of conversation prefixes, for conversations that fork from each other.

A fork goes on from the first turns of another conversation, its base.  Forks are never put
together.  Each turn is an invertible map x -> a * x + b over a prime field, given by its hashes,
and a prefix is the composition of its turns.  A forked prefix is the base's beginning, the
inverse of the own turns left out, and the own prefix.  Prefixes with equal maps are one node of the trie.

That they are equal is then checked on the texts of their last turns, which each prefix refers to by
place.  This is enough: maps are invertible, so prefixes with equal maps and equal last turns
have equal maps without these turns too.

Turns are composed in one pass over a table sorted by conversation and turn.  A
conversation may reach over many parts of it; each part is carried on from those before.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from itertools import count
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from stridelake.llm.common import store

PRIME = (1 << 61) - 1
BLOCK = 1000  # turns of a conversation whose sums are taken in one task


def pack(a: int, b: int) -> bytes:
    return (a << 64 | b).to_bytes(16, "little")


def unpack(prefix: bytes) -> tuple[int, int]:
    return divmod(int.from_bytes(prefix, "little"), 1 << 64)


ROOT = pack(1, 0)  # the map that changes nothing: the empty prefix


def then(first: bytes, second: bytes) -> bytes:
    """The map that applies ``first``, then ``second``."""
    (a, b), (c, d) = unpack(first), unpack(second)
    return pack(a * c % PRIME, (b * c + d) % PRIME)


def inverse(prefix: bytes) -> bytes:
    a, b = unpack(prefix)
    back = pow(a, -1, PRIME)
    return pack(back, -b * back % PRIME)


def add_columns(df: DataFrame, columns: str, work: Callable[..., tuple], *inputs: str) -> DataFrame:
    """Add ``columns`` (a DDL string) that ``work`` computes from the values of ``inputs``, row by row."""
    added = StructType.fromDDL(columns)
    schema, types = StructType([*df.schema, *added]), to_arrow_schema(added).types

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            made = list(zip(*map(work, *(batch.column(name).to_pylist() for name in inputs)))) or [()] * len(types)
            yield pa.RecordBatch.from_arrays([*batch.columns, *map(pa.array, made, types)], names=schema.names)

    return df.mapInArrow(run, schema)


def compose_turns(turns: DataFrame, seed: int) -> DataFrame:
    """Store the turns in order, each with the prefixes before and behind it as far as its shard holds them."""
    clean = turns.where("conv_id IS NOT NULL").select(
        "conv_id", "turn", *(F.coalesce(name, F.lit("")).alias(name) for name in ("role", "text")))
    ordered = (clean.repartitionByRange("conv_id", "turn", "role", F.left("text", F.lit(32)))
               .sortWithinPartitions("conv_id", "turn", "role", "text"))
    hashed = ordered.select(
        F.spark_partition_id().alias("shard"), "conv_id", "role", "text", F.length("text").cast("bigint").alias("chars"),
        (F.pmod(F.xxhash64(F.lit(seed), "role", "text"), F.lit(PRIME - 1)) + 1).alias("a"),
        F.pmod(F.xxhash64(F.lit(seed), "text", "role"), F.lit(PRIME)).alias("b"))
    schema = ("shard int, conv_id bigint, role string, text string, chars bigint, "
              "row bigint, position bigint, before binary, prefix binary")

    def compose(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, position, prefix, row = None, 0, ROOT, count()
        for batch in batches:
            made = []
            for conversation, a, b in zip(*(batch.column(name).to_pylist() for name in ("conv_id", "a", "b"))):
                if conversation != current:
                    current, position, prefix = conversation, 0, ROOT
                before, prefix, position = prefix, then(prefix, pack(a, b)), position + 1
                made.append((next(row), position, before, prefix))
            columns = list(zip(*made)) or [()] * 4
            types = (pa.int64(), pa.int64(), pa.binary(), pa.binary())
            yield pa.RecordBatch.from_arrays([*batch.columns[:5], *map(pa.array, columns, types)],
                                             names=["shard", "conv_id", "role", "text", "chars", "row", "position", "before", "prefix"])

    return store(hashed.mapInArrow(compose, schema), "turns", compression="zstd")


def carry_on(turns: DataFrame) -> DataFrame:
    """Positions and prefixes from the beginning of each conversation, over all shards."""
    # One row a shard, in the order of the shards; there are as many as the sort had partitions.
    ends = turns.groupBy("shard").agg(F.max(F.struct("row", "conv_id", "position", "prefix")).alias("end")).orderBy("shard")
    carried, current, position, prefix = {}, None, 0, ROOT
    for shard, end in ends.collect():
        carried[shard] = current, position, prefix
        if end.conv_id != current:
            current, position, prefix = end.conv_id, 0, ROOT
        position, prefix = position + end.position, then(prefix, bytes(end.prefix))

    def resume(shard: int, conversation: int, position: int, before: bytes, prefix: bytes) -> tuple:
        current, earlier, head = carried[shard]
        if conversation != current:
            return position, before, prefix
        return earlier + position, then(head, before), then(head, prefix)

    inputs = "shard", "conv_id", "position", "before", "prefix"
    rows = add_columns(turns.select(*inputs, "row", "chars"), "at bigint, parent binary, node binary", resume, *inputs)
    return rows.select("shard", "row", "conv_id", "chars", "at", "parent", "node")


def plan_forks(turns: DataFrame, forks: DataFrame) -> DataFrame:
    """Per conversation: its number of turns, base, turns left out (``head``) and taken instead (``kept``).

    ``begin`` is the base's beginning and ``seam`` what own prefixes are composed with.
    """
    longest = forks.agg(F.max("head")).first()[0] or 0
    beginning = F.collect_list(F.when(F.col("at") <= longest, F.struct("at", "node")))
    known = turns.groupBy("conv_id").agg(F.max("at").alias("turns"), F.array_sort(beginning).node.alias("beginning"))
    bases = known.select(F.col("conv_id").alias("base_id"), F.col("beginning").alias("base_beginning"))
    head = F.greatest(F.coalesce("head", F.lit(0)), F.lit(0)).cast("bigint")
    both = (known.join(forks.select("conv_id", "base_id", head.alias("head")), "conv_id", "left").fillna(0, "head")
            .join(bases, "base_id", "left"))

    def prefix_at(prefixes: str, position: str) -> Column:
        return F.coalesce(F.when(F.col(position) > 0, F.get(prefixes, F.col(position).cast("int") - 1)), F.lit(ROOT))

    kept = F.least("head", F.coalesce(F.size("base_beginning"), F.lit(0)).cast("bigint"))
    planned = both.withColumn("kept", kept).select(
        "conv_id", "base_id", "turns", "head", "kept", prefix_at("base_beginning", "kept").alias("begin"),
        prefix_at("beginning", "head").alias("left_out"))
    return add_columns(planned, "seam binary", lambda begin, left_out: (then(begin, inverse(left_out)),), "begin", "left_out")


class ConversationTrie(NamedTuple):
    nodes: DataFrame
    ends: DataFrame


def build_trie(turns: DataFrame, forks: DataFrame) -> ConversationTrie:
    """The trie of all prefixes of the conversations in ``turns`` (conv_id, turn, role, text).

    ``forks`` (conv_id, base_id, head) has at most one row a conversation: its first ``head`` turns are replaced
    by those of the base as given in ``turns`` (all if it has fewer, none if it is missing or null).

    ``nodes`` has per prefix: node and parent (its key and that of the prefix without the last turn, null at the root),
    depth (turns), conv_id (smallest member; with the depth this is a key too), parent_conv_id, n_convs (members),
    n_children, n_leaves (childless nodes in its subtree, itself included) and saved_chars (over its
    subtree, the code points of last texts that members after the first repeat).
    ``ends`` has the node at which each conversation ends.

    Turns are ordered by turn, nulls first, then role and text; repeated rows are repeated turns.  A null role or
    text is empty.  Turns without a conv_id belong to no conversation and are left out.  No turns give no nodes.
    """
    for seed in count():
        stored = compose_turns(turns, seed)
        placed = carry_on(stored)
        planned = store(plan_forks(placed, forks), "forks")
        own = (placed.join(planned.select("conv_id", "turns", "head", "kept", "seam"), "conv_id").where("at > head")
               .withColumnsRenamed({"parent": "own_parent", "node": "own_node"}))
        own = add_columns(own, "parent binary, node binary", lambda seam, *prefixes: tuple(then(seam, p) for p in prefixes),
                          "seam", "own_parent", "own_node")
        own = store(own.select("conv_id", "node", "parent", (F.col("at") - F.col("head") + F.col("kept")).alias("depth"), "chars",
                               "shard", "row", (F.col("at") == F.col("turns")).alias("ends")), "own-turns")
        shared = placed.join(planned.select(F.col("base_id").alias("conv_id"), "kept").where("kept > 0")
                             .groupBy("conv_id").agg(F.max("kept").alias("most")), "conv_id").where("at <= most")
        shared = store(shared.select(F.col("conv_id").alias("base_id"), "node", "parent", F.col("at").alias("depth"), "chars",
                                     "shard", "row"), "shared-turns")
        if not differing_texts(stored, own.select("node", "shard", "row").union(shared.select("node", "shard", "row"))).take(1):
            break

    def visits(own: DataFrame, members: DataFrame, *totals: Column) -> DataFrame:
        """Per node, in parts: totals over the members that pass it, for columns of both own turns and members."""
        behind = own.groupBy("node", "parent", "depth", "chars").agg(*totals)
        before = (members.where("kept > 0").groupBy("base_id", "kept").agg(*totals).join(shared, "base_id")
                  .where("depth <= kept").drop("base_id", "kept", "shard", "row"))
        root = members.groupBy(F.lit(ROOT).alias("node"), F.lit(None).cast("binary").alias("parent"),
                               F.lit(0).cast("bigint").alias("depth"), F.lit(0).cast("bigint").alias("chars")).agg(*totals)
        return behind.unionByName(before).unionByName(root)

    members = planned.select("conv_id", "base_id", "kept")
    passed = visits(own, members, F.count("*").alias("n"), F.min("conv_id").alias("first"))
    nodes = passed.groupBy("node", "parent", "depth", "chars").agg(F.sum("n").alias("n_convs"), F.min("first").alias("conv_id"))
    children = nodes.groupBy(F.col("parent").alias("node")).agg(F.count("*").alias("n_children"))
    nodes = store(nodes.join(children, "node", "left").fillna(0, "n_children")
                  .withColumn("saved", (F.col("n_convs") - 1) * F.col("chars")), "nodes")

    # The nodes whose smallest member is one conversation lie one below the other, down to its end.  A subtree's sum is that
    # over the nodes of all its members, less those of its own smallest member above the subtree.
    per_member = nodes.groupBy("conv_id").agg(F.sum("saved").alias("saved"), F.max((F.col("n_children") == 0).cast("bigint")).alias("leaf"))
    below = (visits(own.join(per_member, "conv_id"), members.join(per_member, "conv_id"),
                    F.sum("saved").alias("saved_below"), F.sum("leaf").alias("leaves")).groupBy("node")
            .agg(F.sum("saved_below").alias("saved_below"), F.sum("leaves").alias("n_leaves")))
    parents = nodes.select(F.col("node").alias("parent"), F.col("conv_id").alias("parent_conv_id"))
    whole = (with_sum_above(nodes).join(below, "node").join(parents, "parent", "left")
             .select("node", "parent", "depth", "conv_id", "parent_conv_id", "n_convs", "n_children", "n_leaves",
                     (F.col("saved_below") - F.col("saved_above")).alias("saved_chars")))
    ends = own.where("ends").select("node", "conv_id").union(planned.where("turns <= head").select("begin", "conv_id"))
    return ConversationTrie(whole, ends)


def differing_texts(stored: DataFrame, references: DataFrame) -> DataFrame:
    """Nodes whose references (shard, row) lead to turns that are not all equal, or to any turn at the root."""
    several = references.distinct().groupBy("node").count().where("count > 1")
    turns = references.distinct().join(several, "node", "left_semi").join(stored.select("shard", "row", "role", "text"), ["shard", "row"])
    unequal = turns.groupBy("node", "role", "text").count().groupBy("node").count().where("count > 1")
    return unequal.select("node").union(references.where(F.col("node") == F.lit(ROOT)).select("node"))


def with_sum_above(nodes: DataFrame) -> DataFrame:
    """Add saved_above: the sum of ``saved`` over the nodes of the same smallest member that lie higher."""
    block = F.floor(F.col("depth") / BLOCK)
    above = Window.rowsBetween(Window.unboundedPreceding, -1)
    blocks = nodes.groupBy("conv_id", block.alias("block")).agg(F.sum("saved").alias("saved"))
    blocks = blocks.select("conv_id", "block", F.sum("saved").over(above.partitionBy("conv_id").orderBy("block")).alias("earlier"))
    inside = F.sum("saved").over(above.partitionBy("conv_id", "block").orderBy("depth"))
    return (nodes.withColumn("block", block).withColumn("inside", inside).join(blocks, ["conv_id", "block"])
            .withColumn("saved_above", F.coalesce("inside", F.lit(0)) + F.coalesce("earlier", F.lit(0))))
