"""Near-duplicate documents by SimHash fingerprints and vantage-point trees.

Documents whose fingerprints differ in few bits belong together, directly or
through others.  Equal fingerprints are one point.  A vantage-point tree deals
the points out by their Hamming distance to chosen points: near ones to one
side, far ones to the other.  By the triangle inequality two linked points
have distances that differ by no more than the allowed bits, so points just
beyond a boundary also go to the near side, and every linked pair meets in some shard.
Inside a shard the same rule leads on to small leaves, which are compared exactly.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import repeat
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stridelake.llm.common import documents, map_texts, store
from stridelake.llm.components import connected_components

SHARD = 16_384    # distinct fingerprints of a shard, about
SAMPLE = 65_536   # fingerprints, at most, from which the dealing tree is built
SHARE = 1 / 16    # and the largest share of all fingerprints
LEAF = 256        # points compared with one another


def fingerprint(text: str, shingle: int) -> int:
    """Bits set in over half of the hashes of the text's word shingles; 0 without words."""
    words = text.encode().lower().split()
    if not words:
        return 0
    runs = zip(*(words[i:] for i in range(shingle))) if len(words) >= shingle else [words]
    hashes = np.fromiter(map(xxhash.xxh64_intdigest, map(b" ".join, runs), repeat(42)), "<u8")
    ones = sum(np.unpackbits(hashes[i:i + 65_536].view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(0, np.int64)
               for i in range(0, len(hashes), 65_536))
    return int(np.packbits(2 * ones > len(hashes), bitorder="little").view("<i8")[0])


def fingerprints(docs: DataFrame, shingle: int = 3) -> DataFrame:
    """Per document: doc_id and its 64-bit fingerprint over lower-cased words."""
    return map_texts(docs, "fingerprint bigint", lambda texts: ([fingerprint(t, shingle) for t in texts],))


class Vantage(NamedTuple):
    """A node of the tree: points within ``radius`` of ``point`` are near."""

    point: int
    radius: int
    near: Vantage | int  # a whole number names a shard
    far: Vantage | int


def distance(points: np.ndarray, to: int) -> np.ndarray:
    return np.bitwise_count(points ^ np.uint64(to))


def vantage(points: np.ndarray) -> tuple[int, int]:
    """The candidate that halves the points with the fewest of them at the boundary."""
    best = None
    for point in points[:: max(1, len(points) // 8)].tolist():
        away = distance(points, point)
        radius = int(np.partition(away, len(away) // 2 - 1)[len(away) // 2 - 1])
        far = int((away > radius).sum())
        cost = int(((away > radius) & (away <= radius + 2)).sum()) + abs(len(points) - 2 * far)
        if best is None or cost < best[0]:
            best = cost, point, radius
    return best[1:]


def plant(points: np.ndarray, depth: int, shard: int = 1) -> Vantage | int:
    """A tree with up to 2**depth shards for points like these."""
    if not depth or len(points) < 4:
        return shard
    point, radius = vantage(points)
    near = distance(points, point) <= radius
    return Vantage(point, radius, plant(points[near], depth - 1, 2 * shard), plant(points[~near], depth - 1, 2 * shard + 1))


def deal(tree: Vantage | int, points: np.ndarray, rows: np.ndarray, bits: int) -> Iterator[tuple[int, np.ndarray]]:
    """The rows that go to each shard."""
    if isinstance(tree, int):
        yield tree, rows
    elif len(rows):
        away = distance(points[rows], tree.point)
        yield from deal(tree.near, points, rows[away <= tree.radius + bits], bits)
        yield from deal(tree.far, points, rows[away > tree.radius], bits)


def leaf_links(points: np.ndarray, rows: np.ndarray, bits: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Links that connect all rows within ``bits`` of each other, at most one a row and leaf."""
    if len(rows) > LEAF:
        point, radius = vantage(points[rows])
        away = distance(points[rows], point)
        near, far = rows[away <= radius + bits], rows[away > radius]
        if len(near) < len(rows):
            yield from leaf_links(points, near, bits)
            yield from leaf_links(points, far, bits)
            return
    # A leaf, or points so alike that no boundary parts them.
    low = np.arange(len(rows))
    while True:
        lower = low.copy()
        for i in range(0, len(rows), LEAF):
            close = np.bitwise_count(points[rows[i:i + LEAF], None] ^ points[rows]) <= bits
            lower[i:i + LEAF] = np.where(close, low, len(rows)).min(1)
        lower = lower[lower]
        if (lower == low).all():
            break
        low = lower
    linked = low != np.arange(len(rows))
    yield rows[linked], rows[low[linked]]


def joined(size: int, links: list[tuple[np.ndarray, np.ndarray]]) -> np.ndarray:
    """For each of ``size`` rows the first row that links lead to."""
    a, b = (np.concatenate(x) for x in zip(*links))
    low = np.arange(size)
    while (low[a] != low[b]).any():
        least = np.minimum(low[a], low[b])
        np.minimum.at(low, low[a], least)
        np.minimum.at(low, low[b], least)
        low = low[low]
    while (low[low] != low).any():
        low = low[low]
    return low


def near_links(points: DataFrame, bits: int) -> DataFrame:
    """Links u, v between ``node`` values that connect all with fingerprints within ``bits`` of each other.

    ``points`` holds distinct fingerprints, each with its node.
    """
    count = points.count()
    depth = max(0, (count // SHARD).bit_length())
    fraction = min(SHARE, SAMPLE / max(1, count))
    sample = points.where(F.pmod(F.xxhash64("fingerprint"), F.lit(1 << 20)) < int(fraction * (1 << 20)) + 1).limit(2 * SAMPLE)
    tree = plant(np.array([r.fingerprint for r in sample.select("fingerprint").collect()], np.int64).view(np.uint64), min(depth, 12)) if depth else 1

    def dealt(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = batch.column(0).to_numpy().view(np.uint64)
            for shard, rows in deal(tree, values, np.arange(len(values)), bits):
                if len(rows):
                    chosen = batch.take(pa.array(rows))
                    yield pa.RecordBatch.from_arrays([pa.array(np.full(len(rows), shard)), *chosen.columns],
                                                     names=["shard", "fingerprint", "node"])

    def linked(shard: pa.Table) -> pa.Table:
        nodes = shard["node"].to_numpy()
        order = np.argsort(nodes)
        nodes, values = nodes[order], shard["fingerprint"].to_numpy()[order].view(np.uint64)
        low = joined(len(nodes), list(leaf_links(values, np.arange(len(nodes)), bits)))
        moved = low != np.arange(len(nodes))
        return pa.table({"u": nodes[moved], "v": nodes[low[moved]]})

    return (points.select("fingerprint", "node").mapInArrow(dealt, "shard bigint, fingerprint bigint, node bigint")
            .groupBy("shard").applyInArrow(linked, "u bigint, v bigint"))


def near_duplicates(docs: DataFrame, shingle: int = 3, bits: int = 2) -> DataFrame:
    """Per document: doc_id, fingerprint (16 hex digits) and component_id.

    Documents within ``bits`` differing bits are linked; ``component_id`` is the
    smallest doc_id that links lead to, itself included.  A null or empty
    text has fingerprint 0 and is linked like any other; repeated rows are
    returned each; rows without a doc_id take part in no link; other columns are not read.
    """
    printed = store(fingerprints(docs, shingle), "fingerprints")
    points = store(printed.where("doc_id IS NOT NULL").groupBy("fingerprint").agg(F.min("doc_id").alias("node")), "points")
    components = connected_components(near_links(points, bits))
    found = points.join(components, "node", "left").select("fingerprint", F.coalesce("component", "node").alias("component_id"))
    return printed.join(found, "fingerprint", "left").select(
        "doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")


def document_near_duplicates(spark: SparkSession, root: str) -> DataFrame:
    """Fingerprints and near-duplicate groups of every document under ``root``."""
    return near_duplicates(documents(spark, root))
