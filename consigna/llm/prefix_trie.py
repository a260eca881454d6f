"""The trie of conversation openings: which conversations share their first turns, and how many.

Conversations are first grouped by digests of their openings at the end of every block of turns. Where all
conversations that enter a block leave it alike, its turns need no further comparison. Only where they leave
it in different ways is the block looked into, turn by turn, and by one conversation of each way.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from consigna.session import checkpoint_root

#: Two 64-bit digests name a node; the root has none.
KEY, PARENT = ["a", "b"], ["pa", "pb"]


def turn_blocks(turns: DataFrame, block: int) -> DataFrame:
    """One row per conversation and ``block`` turns: conv_id, ``steps`` (depth, digests of the opening that ends
    with this turn, its parent's, bytes of the turn's text), the digests of the last step, and ``last``."""
    text = F.coalesce("text", F.lit(""))
    role = F.coalesce("role", F.lit(""))
    slim = turns.filter("conv_id IS NOT NULL").select(
        "conv_id", "turn", F.xxhash64(role, text).alias("h"), F.xxhash64(F.lit(1), text, role).alias("g"), F.octet_length(text).cast("long").alias("bytes"))
    order = Window.partitionBy("conv_id").orderBy(F.asc_nulls_first("turn"), "h", "g")
    placed = slim.withColumn("depth", F.row_number().over(order).cast("long"))
    # An opening's digest joins those of its turns, each taken with its place.
    one, two = F.xxhash64("depth", "h", "g"), F.xxhash64(F.lit(2), "depth", "g", "h")
    upto = Window.partitionBy("conv_id").orderBy("depth").rowsBetween(Window.unboundedPreceding, 0)
    opened = placed.select("conv_id", "depth", "bytes", one.alias("one"), two.alias("two")).select(
        "*", F.bit_xor("one").over(upto).alias("a"), F.bit_xor("two").over(upto).alias("b"))
    step = F.struct("depth", "a", "b", F.col("a").bitwiseXOR(F.col("one")).alias("pa"), F.col("b").bitwiseXOR(F.col("two")).alias("pb"), "bytes")
    blocks = opened.groupBy("conv_id", F.floor((F.col("depth") - 1) / block).alias("block")).agg(F.sort_array(F.collect_list(step)).alias("steps"))
    final = F.element_at("steps", -1)
    follows = F.lead("block").over(Window.partitionBy("conv_id").orderBy("block"))
    return blocks.select("conv_id", "steps", final["a"].alias("a"), final["b"].alias("b"), F.col("steps")[0]["pa"].alias("pa"),
                         F.col("steps")[0]["pb"].alias("pb"), follows.isNull().alias("last"))


def digest_ends(ends: DataFrame) -> DataFrame:
    """``ends_sha256`` for each node (a, b): the SHA-256 of the ascending conv_id values, joined by commas.

    Ids are sorted over all tasks and joined to long pieces there, so a node at which very many conversations
    end leaves few rows for the task that hashes them.
    """
    n = int(ends.sparkSession.conf.get("spark.sql.shuffle.partitions"))

    def runs(batch: pa.RecordBatch) -> np.ndarray:
        a, b = (batch[k].to_numpy() for k in KEY)
        return np.append(np.flatnonzero(np.append(True, (a[1:] != a[:-1]) | (b[1:] != b[:-1]))), len(a))

    def join(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in filter(lambda x: x.num_rows, batches):
            cuts, ids = runs(batch), batch["conv_id"].to_pylist()
            first = pa.array(cuts[:-1])
            yield pa.RecordBatch.from_arrays([*(batch[k].take(first) for k in [*KEY, "conv_id"]),
                                              pa.array([",".join(map(str, ids[i:j])) for i, j in zip(cuts, cuts[1:])])], names=[*KEY, "first", "ids"])

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        node, sha = None, None
        for batch in batches:
            done = []
            for a, b, _, ids in zip(*(c.to_pylist() for c in batch.columns)):
                if (a, b) != node:
                    if node:
                        done.append((*node, sha.hexdigest()))
                    node, sha = (a, b), hashlib.sha256(ids.encode())
                else:
                    sha.update(f",{ids}".encode())
            yield table(done)
        if node:
            yield table([(*node, sha.hexdigest())])

    def table(rows: list[tuple]) -> pa.RecordBatch:
        return pa.RecordBatch.from_pylist([dict(zip([*KEY, "ends_sha256"], r)) for r in rows],
                                          schema=pa.schema([("a", pa.int64()), ("b", pa.int64()), ("ends_sha256", pa.string())]))

    pieces = (ends.select(*KEY, "conv_id").repartitionByRange(n, *KEY, "conv_id").sortWithinPartitions(*KEY, "conv_id")
              .mapInArrow(join, "a long, b long, first long, ids string"))
    return (pieces.repartition(n, *KEY).sortWithinPartitions(*KEY, "first").mapInArrow(digest, "a long, b long, ends_sha256 string"))


def prefix_trie(turns: DataFrame, conversations: DataFrame | None = None, block: int = 4) -> DataFrame:
    """One row per distinct opening (role and text of the first ``depth`` turns) of the conversations in
    ``turns`` (conv_id, turn, role, text; others are ignored), the empty opening included.

    - conv_id: the smallest conversation that starts so; parent_conv_id: the same for one turn less
    - n_convs: how many conversations start so; n_children: in how many ways they go on
    - n_leaves: how many openings from here on go on in no way, this one included
    - saved_tokens: bytes of text that need not be kept twice from here on: for each opening, its last turn's
      bytes for every conversation but the first
    - ends_sha256: a digest of the conversations that end here

    Turns are taken by ascending ``turn``, null first, equal ones in the order of a hash. A null role or text is
    an empty one, and repeated rows are turns of their own. Rows without conv_id are left out.
    ``conversations`` (conv_id) may name conversations without turns. No conversations give no rows.
    """
    checkpoint_root(turns.sparkSession)
    blocks = turn_blocks(turns, block).checkpoint()
    ways = blocks.groupBy(*KEY).agg(F.count(F.lit(1)).alias("n"), F.min("conv_id").alias("first"), *[F.first(c).alias(c) for c in [*PARENT, "steps"]])
    ways = ways.checkpoint()
    divided = ways.groupBy(*PARENT).agg(F.count(F.lit(1)).alias("ways")).filter("ways > 1").drop("ways")
    columns = ["first", "n", F.inline("steps")]
    alike = ways.join(divided, PARENT, "left_anti").select(*columns)
    apart = (ways.join(divided, PARENT, "left_semi").select(*columns).groupBy("depth", *KEY, *PARENT, "bytes")
             .agg(F.min("first").alias("first"), F.sum("n").alias("n")))
    nodes = alike.unionByName(apart).withColumn("saved", (F.col("n") - 1) * F.col("bytes"))
    children = nodes.groupBy(*PARENT).agg(F.count(F.lit(1)).alias("n_children")).toDF(*KEY, "n_children")
    nodes = nodes.join(children, KEY, "left").fillna(0, ["n_children"]).checkpoint()

    # Each node belongs to its smallest conversation, so a conversation owns the end of its own path. What lies
    # below a node is what its conversations own, less what its first one owns above it.
    owned = nodes.groupBy(F.col("first").alias("conv_id")).agg(
        F.sum("saved").alias("owned"), F.count_if(F.col("n_children") == 0).alias("leaves")).checkpoint()
    below = (blocks.join(owned, "conv_id").groupBy(*KEY).agg(F.sum("owned").alias("owned"), F.sum("leaves").alias("n_leaves"), F.first("steps").alias("steps"))
             .select("owned", "n_leaves", F.inline("steps")).groupBy(*KEY).agg(F.sum("owned").alias("owned"), F.sum("n_leaves").alias("n_leaves")))
    above = F.coalesce(F.sum("saved").over(Window.partitionBy("first").orderBy("depth").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    inner = nodes.withColumn("above", above).join(below, KEY).select(
        *KEY, *PARENT, F.col("first").alias("conv_id"), "depth", F.col("n").alias("n_convs"), "n_children", "n_leaves",
        (F.col("owned") - F.col("above")).alias("saved_tokens"))

    everyone = turns.select("conv_id") if conversations is None else turns.select("conv_id").union(conversations.select("conv_id"))
    everyone = everyone.filter("conv_id IS NOT NULL").distinct().checkpoint()
    root = everyone.agg(F.min("conv_id").alias("conv_id"), F.count(F.lit(1)).alias("n_convs")).filter("n_convs > 0")
    total = owned.agg(F.coalesce(F.sum("owned"), F.lit(0)).alias("saved_tokens"), F.greatest(F.coalesce(F.sum("leaves"), F.lit(0)), F.lit(1)).alias("n_leaves"))
    none = F.lit(0).cast("long")
    top = (root.crossJoin(total)  # one row each
           .withColumns({"a": none, "b": none, "pa": F.lit(None).cast("long"), "pb": F.lit(None).cast("long"), "depth": none})
           .join(children, KEY, "left").fillna(0, ["n_children"]))
    every = inner.unionByName(top)
    parents = every.select(F.col("a").alias("pa"), F.col("b").alias("pb"), F.col("conv_id").alias("parent_conv_id"))
    last = blocks.filter("last").select(*KEY, "conv_id")
    turnless = everyone.join(last.select("conv_id"), "conv_id", "left_anti").select(none.alias("a"), none.alias("b"), "conv_id")
    return (every.join(parents, PARENT, "left").join(digest_ends(last.union(turnless)), KEY, "left")
            .select("conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens",
                    F.coalesce("ends_sha256", F.sha2(F.lit(""), 256)).alias("ends_sha256")))
