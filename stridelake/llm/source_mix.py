"""Mix sources to target weights by min-cost flow, then choose documents.

A document can belong to several sources.  Documents are counted by membership
pattern, and word capacity flows from patterns to the sources' quotas.  Taking a
pattern's documents once is free, each further copy costs more than the last, so repeats
spread as evenly as the quotas allow.  Within a pattern, whole copies go to all documents
and the rest of the flow to documents in seeded order, passing over those too long for
the words still open.
"""

from __future__ import annotations

import json
from collections import defaultdict
from itertools import cycle

import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from stridelake.llm.common import documents, map_texts, store

COPIES = 3        # most times that a document is taken
WEIGHTS = (1, 2, 3)
BUCKET_ROWS = 1000  # documents of a bucket in the seeded order, about
SLACK = 0.0001      # share of a pattern's words that may stay open though a document would fit


def code_point_order(source: str | None) -> tuple:
    return source is None, source or ""


def targets(sizes: dict[str | None, int], weights: dict[str | None, float], copies: int = COPIES) -> dict[str | None, float]:
    """Split all words by weight; no source gets over ``copies`` times its size, others share the excess."""
    target: dict[str | None, float] = {}
    left = float(sum(sizes.values()))
    while open_ := [s for s in sizes if s not in target]:
        share = left / sum(weights[s] for s in open_)
        full = [s for s in open_ if weights[s] * share > copies * sizes[s]]
        target |= {s: float(copies * sizes[s]) for s in full} or {s: weights[s] * share for s in open_}
        left -= sum(target[s] for s in full)
    return target


def linked_patterns(members: dict[str, list]) -> list[list[str]]:
    """Groups of patterns that share sources, directly or through others."""
    holders = defaultdict(list)
    for pattern, own in members.items():
        for source in own:
            holders[source].append(pattern)
    groups, seen = [], set()
    for first in members:
        if first in seen:
            continue
        seen.add(first)
        group = [first]
        for pattern in group:
            for source in members[pattern]:
                # Each source's patterns are looked at once.
                new = [p for p in holders.pop(source, []) if p not in seen]
                seen.update(new)
                group += new
        groups.append(group)
    return groups


def plan_words(capacity: dict[str, int], members: dict[str, list], quotas: dict[str | None, int], copies: int = COPIES) -> dict[str, int]:
    """Words to take of each pattern.  Sources that overlap no other need no flow, only their quota."""
    taken = {}
    for group in linked_patterns(members):
        sources = {s for p in group for s in members[p]}
        if len(group) == len(sources) == 1:
            taken[group[0]] = min(quotas[sources.pop()], copies * capacity[group[0]])
        else:
            taken |= flow({p: capacity[p] for p in group}, {p: members[p] for p in group}, {s: quotas[s] for s in quotas if s in sources}, copies)
    return taken


def flow(capacity: dict[str, int], members: dict[str, list], quotas: dict[str | None, int], copies: int = COPIES) -> dict[str, int]:
    """Words to take of each pattern, meeting the quotas at the least cost of repetition.

    Successive cheapest paths: copy ``c`` of a pattern's words costs ``c`` a word.
    """
    used = dict.fromkeys(capacity, 0)
    routed = {(p, s): 0 for p in capacity for s in members[p]}
    left = dict(quotas)
    while True:
        # Cheapest way to bring another word to each pattern and source.
        cost = {("p", p): used[p] // capacity[p] for p in capacity if capacity[p] and used[p] < copies * capacity[p]}
        came: dict = dict.fromkeys(cost)
        open_ = sorted(cost, key=cost.get)
        while open_:
            kind, node = at = open_.pop(0)
            steps = [("s", s) for s in members[node]] if kind == "p" else [("p", p) for p in capacity if routed.get((p, node))]
            for to in steps:
                if to not in cost or cost[at] < cost[to]:
                    cost[to], came[to] = cost[at], at
                    open_.append(to)
        ends = [("s", s) for s in left if left[s] and ("s", s) in cost]
        if not ends:
            return used
        path = [min(ends, key=lambda e: (cost[e], code_point_order(e[1])))]
        while came[path[-1]] is not None:
            path.append(came[path[-1]])
        first, last = path[-1][1], path[0][1]
        hops = list(zip(path[:0:-1], path[-2::-1]))
        amount = min(left[last], capacity[first] - used[first] % capacity[first],
                     *(routed[b[1], a[1]] for a, b in hops if a[0] == "s"))
        for a, b in hops:
            pair = (a[1], b[1]) if a[0] == "p" else (b[1], a[1])
            routed[pair] += amount if a[0] == "p" else -amount
        used[first] += amount
        left[last] -= amount


def take(rows: DataFrame, rest: dict[str, int]) -> DataFrame:
    """``rows`` with ``extra`` 1 also for those that the open words of their pattern, ``rest``, now reach.

    Whole buckets are taken in order; the one where the words end is filled document by document.
    """
    columns = rows.columns
    # A row per pattern, which the driver has just held.
    plan = rows.sparkSession.createDataFrame(list(rest.items()), "pattern string, rest bigint")
    fits = (F.col("extra") == 0) & (F.col("size") <= F.col("rest"))
    offered = rows.join(F.broadcast(plan), "pattern").withColumn("fits", fits)
    order = Window.partitionBy("pattern").orderBy("bucket")
    sums = offered.groupBy("pattern", "bucket").agg(F.sum(F.when(F.col("fits"), F.col("size")).otherwise(0)).alias("words"), F.first("rest").alias("rest"))
    # Words that remain when the seeded order reaches a bucket.
    remain = sums.select("pattern", "bucket", "words", (F.col("rest") - F.sum("words").over(order) + F.col("words")).alias("open"))
    placed = offered.join(store(remain, "mix-buckets"), ["pattern", "bucket"])

    def fill(bucket: pd.DataFrame) -> pd.DataFrame:
        """In the bucket where the words end, take each document that still fits."""
        bucket = bucket.sort_values(["place", "doc_id", "size"])
        left, extra = int(bucket["open"].iloc[0]), []
        for size, fits, taken in zip(bucket["size"].tolist(), bucket["fits"].tolist(), bucket["extra"].tolist()):
            new = int(fits and size <= left)
            extra.append(taken + new)
            left -= size * new
        return bucket.assign(extra=extra)[columns]

    last = (F.col("open") > 0) & (F.col("open") < F.col("words"))
    whole = (F.col("fits") & (F.col("open") > 0)).cast("bigint")
    plain = placed.where(~last).withColumn("extra", F.col("extra") + whole).select(columns)
    return plain.union(placed.where(last).groupBy("pattern", "bucket").applyInPandas(fill, rows.schema))


def mix_sources(docs: DataFrame, weights: tuple[float, ...] = WEIGHTS, seed: int = 42, copies: int = COPIES) -> DataFrame:
    """Per document: doc_id, size (words), repeats, and its pattern's source_size and target.

    ``docs`` holds doc_id, text and sources (an array).  The sources, by code
    point and null last, get ``weights`` in turn.  The driver holds one row per
    membership pattern.  A null or empty text has size 0; a missing or empty
    array counts as one null source; repeated rows are taken each on their own.
    An empty table gives no rows.  The same rows give the same mix.
    """
    members = F.when(F.size("sources") > 0, F.sort_array(F.array_distinct("sources"))).otherwise(F.array(F.lit(None).cast("string")))
    keyed = docs.select(F.struct("doc_id", F.to_json(members).alias("pattern")).alias("key"), "text")
    sized = map_texts(keyed, "size bigint", lambda texts: ([len(t.encode().split()) for t in texts],), id_column="key")
    sized = store(sized.select("key.*", "size", F.xxhash64(F.lit(seed), "key.doc_id").alias("place")), "document-sizes")
    found = sized.groupBy("pattern").agg(F.sum("size").alias("size"), F.count("*").alias("rows")).collect()

    capacity = {r.pattern: r.size for r in sorted(found)}
    sources = {p: json.loads(p) for p in capacity}
    sizes = dict.fromkeys(sorted({s for own in sources.values() for s in own}, key=code_point_order), 0)
    for pattern, own in sources.items():
        for source in own:
            sizes[source] += capacity[pattern]
    # Documents of several sources count once in what is shared out.
    target = targets(sizes, dict(zip(sizes, cycle(weights))), copies)
    scale = sum(capacity.values()) / max(1, sum(sizes.values()))
    taken = plan_words(capacity, sources, {s: round(t * scale) for s, t in target.items()}, copies)
    buckets = {r.pattern: -(-r.rows // BUCKET_ROWS) for r in found}
    plan = docs.sparkSession.createDataFrame(
        [(p, taken[p] // max(1, capacity[p]), buckets[p],
          sum(sizes[s] for s in sources[p]), sum(target[s] for s in sources[p])) for p in capacity],
        "pattern string, whole bigint, buckets bigint, source_size bigint, target double")

    # The plan has a row per pattern, which the driver has just held.
    rows = sized.join(F.broadcast(plan), "pattern").withColumn("bucket", F.pmod("place", "buckets")).withColumn("extra", F.lit(0).cast("bigint"))
    quota = {p: taken[p] % max(1, capacity[p]) for p in capacity}
    rest = quota
    # What a passed-over document leaves open goes on to later ones.  Words run
    # out quickly, as only documents that fit them are offered again.
    while any(rest.values()):
        rows = store(take(rows, rest), "mixed-documents")
        untaken = F.when((F.col("extra") == 0) & (F.col("size") > 0), F.col("size"))
        ends = rows.groupBy("pattern").agg(F.sum(F.col("size") * F.col("extra")).alias("words"), F.min(untaken).alias("least")).collect()
        left = {r.pattern: quota[r.pattern] - r.words for r in ends if r.least is not None and r.least <= quota[r.pattern] - r.words}
        rest = {p: left[p] if left.get(p, 0) > SLACK * taken[p] else 0 for p in capacity}
    return rows.select("doc_id", "size", "source_size", "target", (F.col("whole") + F.col("extra")).alias("repeats"))


def document_mix(spark: SparkSession, root: str) -> DataFrame:
    """Mix every document under ``root`` by its source."""
    docs = documents(spark, root)
    mixed = mix_sources(docs.select("doc_id", "text", F.array("source").alias("sources")))
    return mixed.select("doc_id", "size", "source_size", "target", (F.col("size") * F.col("repeats")).alias("taken"))
