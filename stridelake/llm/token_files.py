"""Token ids of whole documents in compact files, written and read with Spark.

Ids are numbered anew by how often the corpus uses them, so frequent tokens
take one byte.  A document is a row of a Parquet file: ``control`` holds two
bits an id (its length in bytes less one, four ids to a byte, the first id in
the lowest bits) and ``data`` the ids' bytes, lowest first.  Rows are in ascending doc_id
order over the files; ``shard`` and ``offset`` place a document's first id in
its file.  The folder ``tokens`` beside them lists the ids by frequency.
"""

from __future__ import annotations

import os
import re
from array import array
from collections.abc import Iterator
from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from stridelake.llm.byte_bpe import MATCHES, split
from stridelake.llm.chunk_memo import ChunkMemo
from stridelake.llm.common import documents, map_texts, store, vocabulary, worker_state
from stridelake.session import run_folder

COMPRESSION = {"compression": "zstd", "parquet.compression.codec.zstd.level": "1"}

# Lengths of the four ids that a control byte describes.
LENGTHS = ((np.arange(256)[:, None] >> np.array([0, 2, 4, 6]) & 3) + 1).astype(np.uint8)
BYTES = np.arange(4, dtype=np.uint8)


# Byte-level vocabularies write each byte as a character: itself if it can be
# seen, else the next free one from 256 on.
SEEN = [b for b in range(256) if chr(b).isprintable() and not chr(b).isspace()]
BYTE_CHARACTERS = {b: 256 + i for i, b in enumerate(sorted(set(range(256)).difference(SEEN)))}
SPACE = chr(BYTE_CHARACTERS[32])


class LibraryEncoder(dict):
    """Encodes chunks with the tokenizers library, each distinct piece once.

    Chunks are cut by the split pattern of byte-level vocabularies and the
    library's model encodes the pieces.  The library may know other letters
    and digits than the pattern here; chunks with such characters, and those
    with an added token, are left to the library whole.  Maps pieces to their ids.
    """

    def __init__(self, path: str, limit: int = 1_000_000):
        super().__init__()
        # Spark runs a worker per core already.
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self.tokenizer = Tokenizer.from_file(path)
        added = [re.escape(t.content) for t in self.tokenizer.get_added_tokens_decoder().values()]
        self.has_added = re.compile("|".join(added) or r"(?!)").search
        self.known, self.odd = set(), set()
        self.limit = limit

    def cut_alike(self, character: str) -> bool:
        """Whether the library and the pattern cut at this character in the same places."""
        probe = f"a{character}1a{character}!"
        cuts = self.tokenizer.pre_tokenizer.pre_tokenize_str(probe)
        return [end - start for _, (start, end) in cuts] == list(map(len, MATCHES(probe)))

    def __missing__(self, piece: str) -> bytes:
        if piece.isascii() and piece.isprintable():
            written = piece.replace(" ", SPACE)
        else:
            written = piece.encode().decode("latin-1").translate(BYTE_CHARACTERS)
        self[piece] = ids = array("I", [t.id for t in self.tokenizer.model.tokenize(written)]).tobytes()
        return ids

    def __call__(self, chunks: list[str]) -> list[bytes]:
        characters = set().union(*chunks)
        new = characters - self.known
        self.known |= new
        self.odd.update(c for c in new if not self.cut_alike(c))
        odd = self.odd & characters
        if len(self) > self.limit:
            self.clear()
        whole = []
        if odd or self.has_added("\n".join(chunks)):
            whole = [i for i, chunk in enumerate(chunks) if not odd.isdisjoint(chunk) or self.has_added(chunk)]
        left_out = set(whole)
        out = []
        for i, chunk in enumerate(chunks):
            word = chunk[1:] if chunk[:1] == " " else chunk
            if i in left_out:
                out.append(b"")
            elif word.isalpha():
                out.append(self[chunk])
            else:
                out.append(b"".join([self[piece] for piece in split(chunk)]))
        encoded = self.tokenizer.encode_batch_fast([chunks[i] for i in whole], add_special_tokens=False)
        for i, e in zip(whole, encoded, strict=True):
            out[i] = np.array(e.ids, "<u4").tobytes()
        return out


def pack(texts: list[np.ndarray]) -> tuple[list[bytes], list[bytes]]:
    """Control bytes and data bytes of each array of ids below 2**32."""
    sizes = np.array([-(-len(t) // 4) * 4 for t in texts], np.int64)
    ends = np.cumsum(sizes)
    ids = np.zeros(sizes.sum(), "<u4")
    real = np.zeros(len(ids), bool)
    for text, start in zip(texts, (ends - sizes).tolist()):
        ids[start:start + len(text)] = text
        real[start:start + len(text)] = True
    longer = (ids >= 1 << 8).view(np.uint8) + (ids >= 1 << 16) + (ids >= 1 << 24)
    control = (longer.reshape(-1, 4) << 2 * BYTES).sum(1, np.uint8).tobytes()
    length = (longer + 1) * real
    widest = int(length.max(initial=1))
    data = ids.view(np.uint8).reshape(-1, 4)[:, :widest][BYTES[:widest] < length[:, None]].tobytes()
    stops = np.concatenate([[0], np.cumsum(length, dtype=np.int64)])[ends].tolist()
    marks = (ends // 4).tolist()
    return ([control[a:b] for a, b in zip([0, *marks], marks)], [data[a:b] for a, b in zip([0, *stops], stops)])


def unpack(control: bytes, data: bytes, count: int) -> np.ndarray:
    """The ids of one document, by table lookup of its control bytes."""
    length = LENGTHS[np.frombuffer(control, np.uint8)].reshape(-1)[:count]
    ids = np.zeros((count, 4), np.uint8)
    ids[BYTES < length[:, None]] = np.frombuffer(data, np.uint8)
    return ids.view("<u4").reshape(-1)


def token_ids(docs: DataFrame, tokenizer_path: str, end_id: int) -> DataFrame:
    """Per document its ids and a closing ``end_id``, as little-endian unsigned integers.

    They take 16 bits if the vocabulary allows it, else 32.  ``uses`` counts each id over
    some documents, in the row of the first of them.
    """
    kind = id_type(tokenizer_path)

    def work(texts: list[str]) -> tuple:
        memo = worker_state(("token_files", tokenizer_path), lambda: ChunkMemo(LibraryEncoder(tokenizer_path)))
        end = np.array([end_id], "<u4").tobytes()
        encoded = [np.frombuffer(ids + end, "<u4").astype(kind).tobytes() for ids in memo.encode(texts)]
        uses = np.bincount(np.frombuffer(b"".join(encoded), kind)).astype("<i8").tobytes()
        return encoded, [uses] + [None] * (len(texts) - 1)

    return map_texts(docs, "ids binary, uses binary", work)


def id_type(tokenizer_path: str) -> str:
    return "<u2" if Tokenizer.from_file(tokenizer_path).get_vocab_size() <= 1 << 16 else "<u4"


def by_frequency(encoded: DataFrame) -> DataFrame:
    """The ids in use with their number of uses; one partial count a task and id."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(0, np.int64)
        for batch in batches:
            for found in map(np.frombuffer, batch.column(0).to_pylist(), repeat("<i8")):
                total = np.pad(total, (0, max(0, len(found) - len(total))))
                total[:len(found)] += found
        ids = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(ids), pa.array(total[ids])], names=["id", "uses"])

    counted = encoded.select("uses").where("uses IS NOT NULL").mapInArrow(count, "id bigint, uses bigint")
    return counted.groupBy("id").agg(F.sum("uses").alias("uses"))


def write_token_files(docs: DataFrame, path: str, tokenizer_path: str, end_id: int) -> None:
    """Encode ``docs`` and write them under ``path`` in ascending doc_id order.

    A null or empty text holds only ``end_id``.  Repeated rows are written
    each; other columns are left out; an empty table gives an empty folder of files.
    """
    kind = id_type(tokenizer_path)
    encoded = store(token_ids(docs, tokenizer_path, end_id), "token-ids", **COMPRESSION)
    # At most as many rows as the vocabulary has tokens.
    ranked = [r.id for r in by_frequency(encoded).orderBy(F.desc("uses"), "id").collect()]
    spark = docs.sparkSession
    spark.createDataFrame([(ranked,)], "ids array<bigint>").coalesce(1).write.parquet(os.path.join(path, "tokens"))
    rank = np.zeros(max(ranked, default=0) + 1, "<u4")
    rank[ranked] = np.arange(len(ranked))

    def packed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        offset = 0
        for whole in batches:
            for at in range(0, len(whole), 1000):
                batch = whole.slice(at, 1000)
                texts = [rank[np.frombuffer(ids, kind)] for ids in batch.column(1).to_pylist()]
                counts = np.array(list(map(len, texts)), np.int64)
                starts = offset + np.cumsum(counts) - counts
                offset += int(counts.sum())
                control, data = pack(texts)
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0), batch.column(2), pa.array(starts), pa.array(counts),
                     pa.array(control, pa.binary()), pa.array(data, pa.binary())],
                    names=["doc_id", "shard", "offset", "n_tokens", "control", "data"])

    (encoded.repartitionByRange("doc_id").sortWithinPartitions("doc_id", "ids")
     .select("doc_id", "ids", F.spark_partition_id().alias("shard"))
     .mapInArrow(packed, "doc_id bigint, shard int, offset bigint, n_tokens bigint, control binary, data binary")
     .write.options(**COMPRESSION).parquet(os.path.join(path, "documents")))


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """Per document: doc_id, start (ids of all documents before it), n_tokens and ids.

    ``ids`` are little-endian unsigned 32-bit integers.
    """
    ranked = np.array(spark.read.parquet(os.path.join(path, "tokens")).first().ids, "<u4")
    files = spark.read.parquet(os.path.join(path, "documents"))
    # One row a shard, in the order of the shards; there are as many as the sort had partitions.
    sizes = files.groupBy("shard").agg(F.sum("n_tokens").alias("size"))
    before = Window.orderBy("shard").rowsBetween(Window.unboundedPreceding, -1)
    sizes = sizes.select("shard", F.coalesce(F.sum("size").over(before), F.lit(0)).alias("before"))

    def unpacked(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for at in range(0, len(whole), 1000):
                batch = whole.slice(at, 1000)
                rows = zip(*(batch.column(i).to_pylist() for i in (4, 5, 3)))
                ids = [ranked[unpack(*row)].tobytes() for row in rows]
                yield pa.RecordBatch.from_arrays([*batch.columns[:4], pa.array(ids, pa.binary())],
                                                 names=["doc_id", "shard", "offset", "n_tokens", "ids"])

    read = files.mapInArrow(unpacked, "doc_id bigint, shard int, offset bigint, n_tokens bigint, ids binary")
    return read.join(F.broadcast(sizes), "shard").select("doc_id", (F.col("before") + F.col("offset")).alias("start"), "n_tokens", "ids")


def document_token_files(spark: SparkSession, root: str, tokenizer_path: str | None = None) -> DataFrame:
    """Write every document's ids to files, read them back and give their places and checksums."""
    path = run_folder(spark, "token-files")
    write_token_files(documents(spark, root), path, tokenizer_path or vocabulary("byte_bpe_50k.json"), end_id=2)
    return (read_token_files(spark, path).withColumn("ids_crc32", F.crc32("ids"))
            .select("doc_id", "start", "n_tokens", "ids_crc32"))
