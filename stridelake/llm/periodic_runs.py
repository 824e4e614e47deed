"""Periodic runs: stretches of words that repeat one passage over and over.

A run has a smallest period q (its words equal those q places on), at least
max(6, 4 * q) words, and cannot be extended on either side.

Runs are found from seeds.  A run agrees with itself q places on for at least
max(6 - q, 3 * q) words.  Its first sequence of so many words comes again q places on
and nowhere in between, or the period would be smaller.  So periods are taken in ranges
that double, each with the overlap guaranteed by its smallest period, and every sequence
of that length is paired with its next occurrence in the same text.  A pair is extended
along its lag, unless an earlier extension at that lag has already covered it.
"""

from __future__ import annotations

from collections.abc import Iterator
from fractions import Fraction
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from stridelake.llm.common import map_texts


def sequences(name: np.ndarray, size: int, longer: int, stop: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Places of sequences of ``longer`` words, equal ones together in ascending order.

    ``name`` numbers the sequences of ``size`` words (``longer`` is at most twice that) and
    is -1 where one occurs once in its text; ``stop`` is the end of each place's text.
    Also returns the sequences' keys, and for all but the last place whether the next one
    holds the same sequence in the same text.
    """
    at = np.flatnonzero(name >= 0)
    at = at[at + longer <= stop[at]]
    rest = name[at + longer - size]
    at, rest = at[rest >= 0], rest[rest >= 0]
    key = name[at] * len(name) + rest
    order = np.argsort(key, kind="stable")
    at, key = at[order], key[order]
    return at, key, (key[1:] == key[:-1]) & (at[1:] < stop[at[:-1]])


def extend(words: np.ndarray, at: int, lag: int, stop: int) -> int:
    """The first place from ``at + lag`` on whose word differs from the one ``lag`` places before."""
    end, step = at + lag, 64
    while end < stop:
        upto = min(end + step, stop)
        differs = words[end:upto] != words[end - lag:upto - lag]
        first = int(differs.argmax())
        if differs[first]:
            return end + first
        end, step = upto, 2 * step
    return stop


def find_runs(words: np.ndarray, stop: np.ndarray) -> Iterator[tuple[int, int, int]]:
    """Start, length and period of every run in texts laid end to end, words given by number."""
    name, size, low, high = words, 1, 1, 1
    while len(name):
        overlap = max(6 - low, 3 * low)
        while 2 * size <= overlap:
            at, key, again = sequences(name, size, 2 * size, stop)
            if not again.any():
                return
            kept = np.append(again, False) | np.insert(again, 0, False)
            number = np.cumsum(np.insert(key[1:] != key[:-1], 0, False))
            name, size = np.full(len(name), -1), 2 * size
            name[at[kept]] = number[kept]
        at, _, again = sequences(name, size, overlap, stop)
        if not again.any():
            return
        first, lag = at[:-1][again], (at[1:] - at[:-1])[again]
        seeds = np.flatnonzero((low <= lag) & (lag <= high))
        seeds = seeds[np.argsort(first[seeds])]
        covered: dict[int, int] = {}
        for start, period in zip(first[seeds].tolist(), lag[seeds].tolist()):
            if start < covered.get(period, 0):
                continue
            end = extend(words, start, period, stop[start])
            covered[period] = end - period
            if end - start >= max(6, 4 * period):
                yield start, end - start, period
        low, high = high + 1, 2 * high


def collapse_texts(texts: list[str]) -> tuple[list, list, list]:
    """Per text its runs, the run with the most repeats and the text without the repeats."""
    cut = [text.encode().split() for text in texts]
    ends = np.cumsum([0, *map(len, cut)])
    words = pa.array(chain.from_iterable(cut), pa.binary()).dictionary_encode().indices.to_numpy().astype(np.int64)
    runs: list[list[tuple[int, int, int]]] = [[] for _ in cut]
    for start, length, period in find_runs(words, np.repeat(ends[1:], np.diff(ends))):
        text = int(np.searchsorted(ends, start, side="right")) - 1
        runs[text].append((start - int(ends[text]), length, period))
    for found, parts in zip(runs, cut):
        found.sort(key=lambda run: (run[0], run[2]))
        for start, length, period in found:
            parts[start + period:start + length] = [None] * (length - period)
    most = [max(found, key=lambda run: (Fraction(run[1], run[2]), -run[0], -run[2]), default=None) for found in runs]
    return runs, most, [b" ".join(filter(None, parts)).decode() for parts in cut]


def collapse_runs(docs: DataFrame) -> DataFrame:
    """Per document: doc_id, runs, most_repeated and collapsed.

    Words are what ASCII white space parts, numbered from 0.  ``runs`` holds every run's
    start, length and period by start, then period.  ``most_repeated`` is the run
    with the greatest length over period (ties: smallest start, then period), null without
    runs.  ``collapsed`` is the text with each run cut to its first period and one space between words.

    A null or empty text has no words.  Repeated rows are worked on each; other
    columns are not read; an empty table gives an empty one.
    """
    run = "struct<start: bigint, length: bigint, period: bigint>"
    return map_texts(docs, f"runs array<{run}>, most_repeated {run}, collapsed string", collapse_texts)
