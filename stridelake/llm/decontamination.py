"""Find and remove passages of test items in training texts.

A suffix automaton of all items' words reads each text word by word and keeps the
length of the longest passage of any item that ends there.  From ``window`` words on a
passage is a hit; an item with fewer words must occur whole.  The automaton's
states name the items that such a passage comes from.

Items are taken in blocks of a bounded number of words, an automaton each, so an automaton
does not grow with the number of items.  Every text is read against every block.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from itertools import groupby

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import ArrayType, StructField, StructType

from stridelake.llm.common import documents, slices, store
from stridelake.sources.tables import read_table

# Words are runs of digits, ASCII letters (in lower case) and characters beyond ASCII.
WORD = re.compile(rb"[0-9A-Za-z\x80-\xff]+")
PLAIN = bytes(b if WORD.match(bytes([b])) else 32 for b in range(256)).lower()
BLOCK_WORDS = 200_000  # words in one automaton, but for the last item's; some 500 bytes each

# A passage's length and the items it comes from.
Mark = tuple[int, frozenset]


def split_words(text: str | None) -> list[bytes]:
    return (text or "").encode().translate(PLAIN).split()


class SuffixAutomaton:
    """All passages of some word sequences; state 0 is the empty one.

    A state stands for passages that occur in the same places.  ``length`` is that of the
    longest, ``step`` leads on by one word, ``link`` to the longest shorter passage elsewhere too.
    """

    def __init__(self) -> None:
        self.step: list[dict[bytes, int]] = [{}]
        self.link, self.length = [-1], [0]

    def add(self, words: list[bytes]) -> None:
        last = 0
        for word in words:
            if word in self.step[last]:
                last = self.exact(last, word)
                continue
            new = self.state(self.length[last] + 1, {}, 0)
            before, last = last, new
            while before >= 0 and word not in self.step[before]:
                self.step[before][word] = new
                before = self.link[before]
            if before >= 0:
                self.link[new] = self.exact(before, word)

    def state(self, length: int, step: dict[bytes, int], link: int) -> int:
        self.length.append(length)
        self.step.append(step)
        self.link.append(link)
        return len(self.length) - 1

    def exact(self, before: int, word: bytes) -> int:
        """The state whose longest passage is that of ``before`` and ``word``, made if need be."""
        shared = self.step[before][word]
        length = self.length[before] + 1
        if self.length[shared] == length:
            return shared
        own = self.state(length, dict(self.step[shared]), self.link[shared])
        self.link[shared] = own
        while before >= 0 and self.step[before].get(word) == shared:
            self.step[before][word] = own
            before = self.link[before]
        return own

    def marks(self, items: list[tuple[object, list[bytes]]], window: int) -> list[tuple[Mark, ...]]:
        """Per state the windows that end where its passages do."""
        owners: dict[int, set] = {}
        for item, words in items:
            state = 0
            for place, word in enumerate(words, 1):
                state = self.step[state][word]
                if place >= min(window, len(words)):
                    holder = state
                    while self.length[self.link[holder]] >= min(window, len(words)):
                        holder = self.link[holder]
                    owners.setdefault(holder, set()).add(item)
        marks: list[tuple[Mark, ...]] = [()] * len(self.length)
        for state in sorted(range(1, len(marks)), key=self.length.__getitem__):
            marks[state] = marks[self.link[state]]
            if state in owners:
                marks[state] += ((min(window, self.length[state]), frozenset(owners[state])),)
        return marks


Tables = tuple[list[dict[bytes, int]], list[int], list[int], list[tuple[Mark, ...]]]


def compile_items(items: list[tuple[object, list[bytes]]], window: int) -> Tables:
    automaton = SuffixAutomaton()
    for _, words in items:
        automaton.add(words)
    return automaton.step, automaton.link, automaton.length, automaton.marks(items, window)


def read_words(tables: Tables, words: list[bytes]) -> tuple[set[int], set]:
    """The words of a text, by place, that lie in a window, and the items of those windows."""
    step, link, length, marks = tables
    hit: set[int] = set()
    items: set = set()
    state = longest = 0
    for place, word in enumerate(words, 1):
        following = step[state].get(word)
        while following is None and state:
            state = link[state]
            longest = length[state]
            following = step[state].get(word)
        if following is None:
            continue
        state = following
        longest += 1
        for size, owners in marks[state]:
            if size <= longest:
                hit.update(range(place - size, place))
                items |= owners
    return hit, items


def blocks(items: DataFrame) -> Iterator[list[tuple[object, list[bytes]]]]:
    """Items (id, text) with their words, in blocks; one empty block without items."""
    size, block = 0, []
    for item, text in items.toLocalIterator():
        words = split_words(text)
        if size and size + len(words) > BLOCK_WORDS:
            yield block
            size, block = 0, []
        size += len(words)
        block.append((item, words))
    yield block


def find_passages(docs: DataFrame, items: DataFrame, window: int = 10) -> DataFrame:
    """Per document: doc_id, text, n_words, hit_words and items.

    ``hit_words`` are the places (from 0) of the words in a passage of an item, ``items`` the ids
    of those items (of the first column of ``items``; its second holds their texts), both ascending.
    A null text has no words, an item without words hits nothing, and one without an id is not
    listed.  Repeated rows are read each; other columns are left out.  Empty tables are allowed.
    """
    ids = ArrayType(items.schema[0].dataType)
    schema = StructType([docs.schema["doc_id"], docs.schema["text"], *StructType.fromDDL("n_words bigint, hit_words array<int>"),
                         StructField("items", ids)])
    arrow = to_arrow_schema(schema)
    found = docs.select("doc_id", "text", F.lit(0).cast("bigint").alias("n_words"), F.array().cast("array<int>").alias("hit_words"),
                        F.array().cast(ids).alias("items"))
    for number, block in enumerate(blocks(items)):
        # Plain lists and dicts, which workers load without this package.
        tables = docs.sparkSession.sparkContext.broadcast(compile_items(block, window))

        def read(batches: Iterator[pa.RecordBatch], tables=tables) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                at = 0
                for texts in slices([text or "" for text in batch.column(1).to_pylist()]):
                    part = batch.slice(at, len(texts))
                    at += len(texts)
                    counts, hits, owners = [], part.column(3).to_pylist(), part.column(4).to_pylist()
                    for i, text in enumerate(texts):
                        words = split_words(text)
                        counts.append(len(words))
                        hit, found_items = read_words(tables.value, words)
                        if hit:
                            hits[i] = sorted(hit.union(hits[i]))
                            owners[i] = sorted(found_items.union(owners[i]) - {None})
                    columns = [*part.columns[:2], counts, hits, owners]
                    yield pa.RecordBatch.from_arrays(
                        [c.cast(t) if isinstance(c, pa.Array) else pa.array(c, t) for c, t in zip(columns, arrow.types)],
                        schema=arrow)

        if number:
            found = store(found, "passages")  # one block's automaton at a time in a task
        found = found.mapInArrow(read, schema)
    return found


def cut_words(text: str, places: list[int]) -> str:
    """The text without the words at these places and what stands between neighbours among them."""
    raw = text.encode()
    spans = [word.span() for word in WORD.finditer(raw)]
    kept, end = [], 0
    for _, run in groupby(enumerate(places), lambda pair: pair[1] - pair[0]):
        run = [place for _, place in run]
        kept.append(raw[end:spans[run[0]][0]])
        end = spans[run[-1]][1]
    return b"".join([*kept, raw[end:]]).decode()


def remove_passages(docs: DataFrame, items: DataFrame, window: int = 10, most: float = 0.5) -> DataFrame:
    """doc_id and text of the documents, without the passages that ``find_passages`` finds.

    Documents with more than the share ``most`` of their words in such passages are left out whole.
    """
    found = find_passages(docs, items, window).where(F.size("hit_words") <= F.lit(most) * F.col("n_words"))
    schema = found.schema

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            hits = batch.column(2).to_pylist()
            texts = [cut_words(t, places) if places else t for t, places in zip(batch.column(1).to_pylist(), hits)]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(texts, batch.schema.types[1])], names=["doc_id", "text"])

    return found.select("doc_id", "text", "hit_words").mapInArrow(cut, StructType([schema["doc_id"], schema["text"]]))


def document_contamination(spark: SparkSession, root: str) -> DataFrame:
    """Per document how many of its words stand in passages of the benchmark's items, and of which items."""
    items = read_table(spark, root, "benchmark").select("item_id", "text")
    listed = F.array_sort(F.transform("items", lambda item: item.cast("string")))
    return find_passages(documents(spark, root), items).select(
        "doc_id", "n_words", F.size("hit_words").cast("bigint").alias("n_hit"), F.size("items").cast("bigint").alias("n_items"),
        F.sha2(F.array_join(listed, ","), 256).alias("items_sha256"), (F.size("hit_words") > 0).alias("contaminated"))
