"""Exact top-k search by inner product, one term (dimension) at a time.

Rows are dealt into groups of candidates and blocks of queries, and each block
meets each group once.  There, every dimension has a posting list of the
candidates that have weight in it.  A query scatters its own weight times those postings into
an array with one score a candidate, and the best few are selected from it.  The
few best of all groups are then merged by rank.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from stridelake.sources.tables import read_table

CANDIDATES = 32_768  # rows of a candidate group, about
QUERIES = 1_024      # rows of a query block, about


def whole_weights(embeddings: DataFrame, scale: int = 256, id_column: str = "vec_id",
                  vector_column: str = "embedding") -> DataFrame:
    """vec_id and weights: each component x as floor(scale * x).

    Vectors that are null or hold a null, infinite or NaN component are left out.
    """
    x = F.col(vector_column)
    finite = F.forall(x, lambda v: v.isNotNull() & ~F.isnan(v) & (F.abs(v) < float("inf")))
    return (embeddings.where(F.col(id_column).isNotNull() & x.isNotNull() & F.coalesce(finite, F.lit(False)))
            .select(F.col(id_column).alias("vec_id"), F.transform(x, lambda v: F.floor(v.cast("double") * scale)).alias("weights")))


def once(rows: pa.Table) -> pa.Table:
    """One row of each vec_id: that with the smallest weights, compared as lists."""
    ids = rows["vec_id"].to_numpy()
    order = np.argsort(ids, kind="stable")
    starts = np.flatnonzero(np.diff(ids[order], prepend=ids[order[:1]] - 1))
    if len(starts) == len(ids):
        return rows
    weights = rows["weights"]
    copies = np.split(order, starts[1:])
    return rows.take(pa.array([int(c[0]) if len(c) == 1 else min(c.tolist(), key=lambda i: weights[i].as_py()) for c in copies]))


def best_of_group(queries: pa.Table, candidates: pa.Table, k: int) -> pa.Table:
    """The ``k`` best candidates of one group for each query of one block."""
    # Rows that repeat an id are dealt to the same group and block.
    queries, candidates = once(queries), once(candidates)
    ids = candidates["vec_id"].to_numpy()
    lengths = candidates["weights"].combine_chunks().value_lengths().to_numpy(zero_copy_only=False)
    row = np.repeat(np.arange(len(ids)), lengths)
    term = np.arange(len(row)) - np.repeat(np.cumsum(lengths) - lengths, lengths)
    weight = candidates["weights"].combine_chunks().flatten().to_numpy()
    postings = []
    for t in range(lengths.max(initial=0)):
        own = (term == t) & (weight != 0)
        # A list of all candidates needs no row numbers.
        postings.append((slice(None) if own.sum() == len(ids) else row[own], weight[own]))
    found = []
    for query, weights in zip(queries["vec_id"].to_pylist(), queries["weights"].to_pylist()):
        scores = np.zeros(len(ids), np.int64)
        for (rows, posted), own in zip(postings, weights):
            if own:
                scores[rows] += own * posted
        others = np.flatnonzero(ids != query)
        if len(others) > k:
            least = np.partition(scores[others], -k)[-k]
            others = others[scores[others] >= least]
        best = others[np.lexsort((ids[others], -scores[others]))[:k]]
        found.append((np.full(len(best), query), ids[best], scores[best]))
    columns = [np.concatenate(c) for c in zip(*found)] if found else [np.zeros(0, np.int64)] * 3
    return pa.table(dict(zip(("query_id", "vec_id", "score"), columns)))


def top_k(queries: DataFrame, candidates: DataFrame, k: int = 5) -> DataFrame:
    """Each query's ``k`` best candidates: query_id, rank (from 1), vec_id, score.

    Both tables hold vec_id and weights (arrays of whole numbers; a missing
    component counts as 0).  Ties go to the smaller vec_id.  A query is no
    candidate of its own; with fewer than ``k`` others, all are returned.  Rows
    that repeat a vec_id count once, by the smallest of their weights.  An empty
    table on either side gives no rows.
    """
    groups = -(-max(1, candidates.count()) // CANDIDATES)
    blocks = -(-max(1, queries.count()) // QUERIES)

    def dealt(df: DataFrame, own: str, parts: int, other: str, copies: int) -> DataFrame:
        return df.select("vec_id", "weights", F.pmod(F.xxhash64("vec_id"), F.lit(parts).cast("bigint")).alias(own),
                         F.explode(F.sequence(F.lit(0).cast("bigint"), F.lit(copies - 1).cast("bigint"))).alias(other))

    left = dealt(queries, "block", blocks, "group", groups).groupBy("group", "block")
    right = dealt(candidates, "group", groups, "block", blocks).groupBy("group", "block")
    best = left.cogroup(right).applyInArrow(lambda q, c: best_of_group(q, c, k), "query_id bigint, vec_id bigint, score bigint")
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return best.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def nearest_embeddings(spark: SparkSession, root: str, every: int = 50, k: int = 5) -> DataFrame:
    """The ``k`` nearest embeddings of each whose id ``every`` divides, among all others."""
    vectors = whole_weights(read_table(spark, root, "embeddings"))
    return top_k(vectors.where(F.col("vec_id") % every == 0), vectors, k)
