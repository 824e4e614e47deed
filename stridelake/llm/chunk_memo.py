"""Encode texts chunk by chunk, each distinct chunk once.

Byte-level BPE vocabularies split a text before every space that follows a
character other than white space, whatever stands around it.  Chunks cut there
encode alike wherever they occur, so a memo of chunks gives whole texts.
"""

from __future__ import annotations

import re
import sys
from collections.abc import Callable, Iterable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

WHITE = [chr(c) for c in range(sys.maxunicode) if chr(c).isspace()]
CUT = re.compile(r"(?<=\S) ")
FIRST = "^ "  # begins no other chunk: inside a chunk no space follows a visible character


def has_inner_space(text: str) -> bool:
    """Whether a space stands behind another white-space character, where no chunk begins."""
    return any(white + " " in text for white in WHITE if white in text)


class ChunkMemo(dict):
    """Maps chunks to their ids (little-endian unsigned 32-bit, as bytes).

    ``encode_chunks`` encodes a list of strings.  A chunk is kept without its
    leading space; the first chunk of a text, which has none, is kept behind FIRST.
    """

    def __init__(self, encode_chunks: Callable[[list[str]], Iterable[bytes]], limit: int = 1_000_000):
        super().__init__()
        self.encode_chunks = encode_chunks
        self.limit = limit

    def encode(self, texts: list[str]) -> list[bytes]:
        """The ids of whole texts."""
        if len(self) > self.limit:
            self.clear()
        out = [b""] * len(texts)
        spaced = np.fromiter(map(has_inner_space, texts), bool, len(texts))
        for inner in (False, True):
            chosen = np.flatnonzero(spaced == inner).tolist()
            some = [texts[i] for i in chosen]
            cut = (pa.array(map(CUT.split, some), pa.large_list(pa.string())) if inner
                   else pc.split_pattern(pa.array(some, pa.string()), " "))
            for i, ids in zip(chosen, self.encode_chunk_lists(cut), strict=True):
                out[i] = ids
        return out

    def encode_chunk_lists(self, cut: pa.ListArray) -> list[bytes]:
        """The ids of texts given as lists of chunks."""
        if not len(cut):
            return []
        # Number the distinct chunks, look each up once and lay their ids out in the order of the texts.
        starts = cut.offsets.to_numpy()
        places = cut.values.dictionary_encode()
        distinct = places.dictionary.to_numpy(zero_copy_only=False).tolist()
        firsts = [FIRST + chunk for chunk in cut.values.take(pa.array(starts[:-1])).to_pylist()]
        indices = places.indices.to_numpy().copy()
        indices[starts[:-1]] = np.arange(len(distinct), len(distinct) + len(firsts))
        distinct += firsts
        found = list(map(self.get, distinct))
        new = [i for i, ids in enumerate(found) if ids is None]
        chunks = [distinct[i] for i in new]
        encoded = self.encode_chunks([c[2:] if c.startswith(FIRST) else " " + c for c in chunks])
        for i, chunk, ids in zip(new, chunks, encoded, strict=True):
            found[i] = self[chunk] = ids
        _, offsets, ids = pa.array(found, pa.large_binary()).take(pa.array(indices)).buffers()
        ends = np.frombuffer(offsets, np.int64)[starts].tolist()
        return [ids[a:b].to_pybytes() for a, b in zip(ends, ends[1:])]
