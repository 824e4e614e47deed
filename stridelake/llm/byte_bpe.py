"""Byte-level BPE encoding and decoding from a file of token ranks.

Each match of the split pattern is merged on its own.  A segment tree over its
byte positions holds, at the root, the smallest rank of any live pair of
neighbours, the leftmost first.  A merge changes three leaves: the merged pair,
the token it swallowed and the pair before it.  Pieces of one tree size are
merged side by side as rows of an array; long pieces one at a time.
"""

from __future__ import annotations

import base64
import string
from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stridelake.llm.chunk_memo import ChunkMemo
from stridelake.llm.common import documents, map_texts, vocabulary, worker_state

# The published split pattern of the 50k byte-level vocabulary.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
NONE = np.iinfo(np.int32).max  # the key of a leaf without a mergeable pair
LONG = 128                     # bytes from which a piece is merged on its own
ROWS = 1 << 18                 # bytes of the pieces merged side by side, which bounds the arrays' memory
SLICE_CHARS = 1_000_000        # characters of the texts worked on at once


def read_ranks(path: str) -> dict[bytes, int]:
    with open(path, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}


class PairMerger:
    """Merges byte strings by the ranks of token pairs."""

    def __init__(self, ranks: dict[bytes, int]):
        self.ranks = ranks
        self.bytes = np.array([ranks[bytes([b])] for b in range(256)], np.int64)
        self.pairs = {(ranks[t[:i]], ranks[t[i:]]): rank for t, rank in ranks.items()
                      for i in range(1, len(t)) if t[:i] in ranks and t[i:] in ranks}
        joined = np.array([(a << 32 | b, rank) for (a, b), rank in self.pairs.items()], np.int64).reshape(-1, 2)
        self.keys, self.values = joined[np.argsort(joined[:, 0])].T.copy()

    def pair_keys(self, left: np.ndarray, right: np.ndarray, position: np.ndarray, size: int) -> np.ndarray:
        """Leaf keys of token pairs: rank first, then position; NONE where a pair never merges."""
        pair = left << 32 | right
        at = np.minimum(np.searchsorted(self.keys, pair), len(self.keys) - 1)
        return np.where(self.keys[at] == pair, self.values[at] * size + position, NONE).astype(np.int32)

    def merge(self, pieces: list[bytes]) -> list[bytes]:
        """The ids of each piece, as little-endian unsigned 32-bit integers."""
        out: list[bytes] = [b""] * len(pieces)
        groups = defaultdict(list)
        for i, piece in enumerate(pieces):
            if piece in self.ranks:
                out[i] = self.ranks[piece].to_bytes(4, "little")
            elif len(piece) >= LONG:
                out[i] = np.array(self.merge_long(piece), "<u4").tobytes()
            elif piece:
                groups[1 << (len(piece) - 1).bit_length()].append(i)
        for size, members in groups.items():
            for at in range(0, len(members), ROWS // size):
                part = members[at:at + ROWS // size]
                for i, ids in zip(part, self.merge_rows([pieces[i] for i in part], size), strict=True):
                    out[i] = ids
        return out

    def merge_rows(self, pieces: list[bytes], size: int) -> Iterator[bytes]:
        """Merge pieces of at most ``size`` (a power of two) bytes side by side."""
        n = len(pieces)
        length = np.fromiter(map(len, pieces), np.int64, n)
        place = np.arange(size)
        live = place < length[:, None]
        token = np.full((n, size + 1), -1, np.int64)
        token[:, :size][live] = self.bytes[np.frombuffer(b"".join(pieces), np.uint8)]
        after = np.tile(np.arange(1, size + 2), (n, 1))
        before = np.tile(np.arange(-1, size), (n, 1))
        tree = np.full((n, 2 * size), NONE, np.int32)
        pairs = place + 1 < length[:, None]
        tree[:, size:][pairs] = self.pair_keys(token[:, :-1][pairs], token[:, 1:][pairs], np.nonzero(pairs)[1], size)
        level = size // 2
        while level:
            tree[:, level:2 * level] = tree[:, 2 * level:4 * level].reshape(n, level, 2).min(2)
            level //= 2

        def put(row: np.ndarray, leaf: np.ndarray, key: np.ndarray | int) -> None:
            node = leaf + size
            tree[row, node] = key
            while node[0] > 1:
                node = node >> 1
                tree[row, node] = np.minimum(tree[row, 2 * node], tree[row, 2 * node + 1])

        row = np.arange(n)
        while (row := row[tree[row, 1] < NONE]).size:
            rank, at = np.divmod(tree[row, 1].astype(np.int64), size)
            gone = after[row, at]
            following = after[row, gone]
            token[row, at] = rank
            live[row, gone] = False
            after[row, at] = following
            before[row, following] = at
            put(row, gone, NONE)
            put(row, at, np.where(following < length[row],
                                  self.pair_keys(rank, token[row, np.minimum(following, size)], at, size), NONE))
            led = before[row, at] >= 0
            if led.any():
                lead = before[row, at][led]
                put(row[led], lead, self.pair_keys(token[row[led], lead], rank[led], lead, size))
        ids = token[:, :size][live].astype("<u4").tobytes()
        ends = 4 * np.cumsum(live.sum(1))
        return (ids[a:b] for a, b in zip([0, *ends[:-1].tolist()], ends.tolist()))

    def merge_long(self, piece: bytes) -> list[int]:
        """Merge one piece of any length with a tree of its own."""
        count, pairs = len(piece), self.pairs
        size = 1 << (count - 1).bit_length()
        token = self.bytes[np.frombuffer(piece, np.uint8)].tolist()
        after, before = list(range(1, count + 1)), list(range(-1, count))
        none = (1 << 62, 0)
        tree = [none] * (2 * size)

        def leaf(i: int) -> tuple[int, int]:
            rank = pairs.get((token[i], token[after[i]])) if after[i] < count else None
            return none if rank is None else (rank, i)

        tree[size:size + count] = map(leaf, range(count))
        for node in range(size - 1, 0, -1):
            tree[node] = min(tree[2 * node], tree[2 * node + 1])
        while tree[1] is not none:
            rank, at = tree[1]
            gone = after[at]
            token[at], token[gone] = rank, -1
            after[at] = after[gone]
            before[after[at]] = at
            for i in (gone, at, before[at]):
                if i < 0:
                    continue
                node = i + size
                tree[node] = none if i == gone else leaf(i)
                while node > 1:
                    node >>= 1
                    tree[node] = min(tree[2 * node], tree[2 * node + 1])
        return [t for t in token if t >= 0]


MATCHES = regex.compile(PATTERN).findall
MARKS = "".join(set(string.punctuation) - {"'"})


def split(chunk: str) -> list[str]:
    """The pattern's matches; words, with or without marks behind, and lines of them need no search."""
    word = chunk[1:] if chunk[:1] == " " else chunk
    if word.isalpha():
        return [chunk]
    letters = word.rstrip(MARKS)
    if letters.isalpha():
        end = len(letters) - len(word)
        return [chunk[:end], chunk[end:]]
    lines = chunk.split("\n")
    if len(lines) == 2 and all(lines) and not lines[0][-1].isspace() and not lines[1][0].isspace():
        return [*split(lines[0]), "\n", *split(lines[1])]
    return MATCHES(chunk)


class PieceEncoder:
    """Encodes chunks of text: split by the pattern, then merge each distinct piece once."""

    def __init__(self, ranks: dict[bytes, int]):
        self.merger = PairMerger(ranks)

    def __call__(self, chunks: list[str]) -> list[bytes]:
        pieces = list(map(split, chunks))
        distinct = list(set().union(*pieces))
        ids = dict(zip(distinct, self.merger.merge([p.encode() for p in distinct]), strict=True))
        return [b"".join(map(ids.__getitem__, p)) for p in pieces]


def encode_texts(texts: list[str], rank_path: str) -> list[bytes]:
    memo = worker_state(("byte_bpe", rank_path), lambda: ChunkMemo(PieceEncoder(read_ranks(rank_path))))
    return memo.encode(texts)


def decode_ids(encoded: list[bytes], rank_path: str) -> list[bytes]:
    tokens = worker_state(("byte_bpe_tokens", rank_path),
                          lambda: {rank: token for token, rank in read_ranks(rank_path).items()})
    return [b"".join(map(tokens.__getitem__, np.frombuffer(ids, "<u4").tolist())) for ids in encoded]


def encode(docs: DataFrame, rank_path: str) -> DataFrame:
    """Per document: doc_id and ids, the token ids as little-endian unsigned 32-bit integers.

    Strings of special tokens are ordinary text.  A null or empty text has no
    ids.  Repeated rows are encoded each; other columns are not read.
    """
    return map_texts(docs, "ids binary", lambda texts: (encode_texts(texts, rank_path),), slice_chars=SLICE_CHARS)


def decode(encoded: DataFrame, rank_path: str) -> DataFrame:
    """Add ``bytes``, the decoded text, to a table of doc_id and ids."""
    schema = "doc_id bigint, ids binary, bytes binary"

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = decode_ids(batch.column(1).to_pylist(), rank_path)
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(texts, pa.binary())], names=["doc_id", "ids", "bytes"])

    return encoded.select("doc_id", "ids").mapInArrow(run, schema)


def round_trip(docs: DataFrame, rank_path: str) -> DataFrame:
    """``encode`` and ``decode`` in one Python worker a task: doc_id, ids and bytes."""
    def work(texts: list[str]) -> tuple:
        ids = encode_texts(texts, rank_path)
        return ids, decode_ids(ids, rank_path)

    return map_texts(docs, "ids binary, bytes binary", work, slice_chars=SLICE_CHARS)


def document_bpe_round_trip(spark: SparkSession, root: str, rank_path: str | None = None) -> DataFrame:
    """Encode and decode every document: token count and digests of the ids and the decoded bytes."""
    return round_trip(documents(spark, root), rank_path or vocabulary("byte_bpe_50k.tiktoken")).select(
        "doc_id", (F.length("ids") / 4).cast("bigint").alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"), F.sha2("bytes", 256).alias("decoded_sha256"))
