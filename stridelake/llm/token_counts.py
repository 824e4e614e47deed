"""Token counts of whole texts by a transducer compiled from a piece vocabulary.

A byte-pair vocabulary with piece scores is compiled, transition by transition
as texts need them, into a deterministic finite-state transducer over
characters.  A state is what the future can still depend on: the longest suffix
that begins some piece, and the last token at each position inside that suffix.
Each transition carries the change in the number of emitted tokens.

No piece runs from a word into the white space after it, so a text is cut
into chunks that begin at white space.  The start of a chunk synchronises the
transducer: a chunk's state map sends every entry state to the same exit and
adds a fixed number of tokens.  Composing such maps is addition, so one prefix
sum over the chunks of a whole batch gives the counts of all its texts.
"""

from __future__ import annotations

import re
from itertools import chain

import numpy as np
import sentencepiece
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stridelake.llm.common import documents, map_texts, vocabulary, worker_state

SPACE = "▁"  # how the vocabulary writes a space
CHUNK = re.compile(f"{SPACE}+[^{SPACE}]*")
# Chunk counts and states that a worker keeps; beyond this it starts afresh.
MEMO_ENTRIES = 1_000_000
NONE = float("-inf")  # the score of neighbours that form no piece


class State(dict):
    """Transitions by character: (next state, tokens emitted)."""

    def __init__(self, suffix: str, tail: tuple):
        super().__init__()
        self.suffix = suffix  # longest suffix that a piece can continue
        self.tail = tail      # (last token, tokens relative to now) at each position in it


class CountTransducer(dict):
    """Chunk -> token count; missing chunks are run through the transducer.

    ``scores`` maps each piece to its score (higher merges first).  Characters
    that no piece contains count as one token per UTF-8 byte.
    """

    def __init__(self, scores: dict[str, float]):
        super().__init__()
        self.scores = scores
        self.letters = set("".join(scores))
        self.prefixes = {p[:i] for p in scores for i in range(len(p))}
        self.fits: dict[tuple[str, str], bool] = {}
        self.reset()

    @classmethod
    def from_file(cls, path: str) -> CountTransducer:
        model = sentencepiece.SentencePieceProcessor(model_file=path)
        return cls({model.id_to_piece(i): model.get_score(i) for i in range(model.get_piece_size())
                    if not (model.is_control(i) or model.is_unknown(i) or model.is_byte(i) or model.is_unused(i))})

    def reset(self) -> None:
        self.clear()
        self.start = State("", (("", 0),))
        self.states = {("", self.start.tail): self.start}

    def merged(self, text: str) -> list[str]:
        """The tokens of a short text, by merging the best-scored neighbours."""
        parts, score = list(text), self.scores.get
        pairs = [score(a + b, NONE) for a, b in zip(parts, parts[1:])]
        while pairs and (best := max(pairs)) > NONE:
            at = pairs.index(best)
            parts[at:at + 2] = [parts[at] + parts[at + 1]]
            del pairs[at]
            if at:
                pairs[at - 1] = score(parts[at - 1] + parts[at], NONE)
            if at < len(pairs):
                pairs[at] = score(parts[at] + parts[at + 1], NONE)
        return parts

    def fit(self, before: str, token: str) -> bool:
        """Whether ``token`` can follow ``before`` (empty: the start) in a tokenised text."""
        known = self.fits.get((before, token))
        if known is None:
            known = self.merged(before + token) == ([before, token] if before else [token])
            self.fits[before, token] = known
        return known

    def extend(self, state: State, char: str) -> tuple[State, int]:
        """Compile the transition of ``state`` on ``char``."""
        if char not in self.letters:
            step = self.start, len(char.encode())
        else:
            text = state.suffix + char
            at = next(i for i in range(len(text)) if (text[i:] in self.scores or i == len(text) - 1)
                      and self.fit(state.tail[i][0], text[i:]))
            token = text[at:]
            emitted = state.tail[at][1] + (1 if token in self.scores else len(token.encode()))
            keep = next(i for i in range(len(text) + 1) if text[i:] in self.prefixes)
            tail = tuple((t, n - emitted) for t, n in state.tail[keep:]) + ((token, 0),)
            key = text[keep:], tail
            step = self.states.setdefault(key, State(*key)), emitted
        state[char] = step
        return step

    def __missing__(self, chunk: str) -> int:
        """Tokens of a chunk, which stands after one (more) space."""
        state, total = self.start, 0
        for char in SPACE + chunk:
            state, emitted = state.get(char) or self.extend(state, char)
            total += emitted
        self[chunk] = total
        return total

    def chunks(self, text: str) -> list[str]:
        """The text cut at white space, each chunk without its first space."""
        parts = text.split(" ") if text else []
        if "" in parts or SPACE in text:
            return [c[1:] for c in CHUNK.findall(SPACE + text.replace(" ", SPACE))]
        return parts

    def counts(self, texts: list[str]) -> np.ndarray:
        """Token counts of whole texts: a prefix sum over the chunk counts of all of them."""
        if len(self) > MEMO_ENTRIES or len(self.states) > MEMO_ENTRIES:
            self.reset()
        if len(self.fits) > MEMO_ENTRIES:
            self.fits.clear()
        cut = [self.chunks(t) for t in texts]
        ends = np.cumsum([0, *map(len, cut)])
        emitted = np.fromiter(map(self.__getitem__, chain.from_iterable(cut)), np.int64, ends[-1])
        scanned = np.concatenate([[0], np.cumsum(emitted)])
        return scanned[ends[1:]] - scanned[ends[:-1]]


def token_counts(docs: DataFrame, model_path: str, limit: int = 4096) -> DataFrame:
    """Per document: doc_id, n_bytes, n_tokens and whether n_tokens exceeds ``limit``.

    Counts equal those of the vocabulary's own library for the whole text, with
    no begin or end token.  A null or empty text has 0 bytes and 0 tokens;
    repeated rows are counted each; other columns are not read.
    """
    def work(texts: list[str]) -> tuple:
        transducer = worker_state(("token_counts", model_path), lambda: CountTransducer.from_file(model_path))
        return [len(t.encode()) for t in texts], transducer.counts(texts)

    counted = map_texts(docs, "n_bytes bigint, n_tokens bigint", work)
    return counted.withColumn("over_limit", F.col("n_tokens") > limit)


def document_token_counts(spark: SparkSession, root: str, model_path: str | None = None) -> DataFrame:
    """Token counts of every document under ``root`` (see ``token_counts``)."""
    return token_counts(documents(spark, root), model_path or vocabulary("piece_bpe_32k.model"))
