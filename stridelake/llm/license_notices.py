"""License notices in whole texts, matched by template markup.

A template is a notice's wording with two kinds of marked regions:

* ``[words]`` may be left out (regions can be nested);
* ``{3}`` stands for up to 3 words of any kind, such as a holder's name.

Each template is compiled into a token automaton.  A text is accepted where all
other words stand exactly, in order, with nothing between them.
"""

from __future__ import annotations

import re
from collections import defaultdict

from pyspark.sql import DataFrame, SparkSession

from stridelake.llm.common import documents, map_texts, worker_state

# Phrases that count as license wording on their own.
PHRASES = {
    "cc by": "cc-by",
    "general public license": "gpl",
    "all rights reserved": "reserved",
}

# The end of labels that name only the first sentence of a license; changed
# licenses often begin like the original.
OPENING = "-opening"

MIT_OPENING = "permission is hereby granted free of charge to any person obtaining a copy of this software"
MIT = MIT_OPENING + (
    " and associated documentation files [the software] to deal in the software without restriction including without limitation"
    " the rights to use copy modify merge publish distribute sublicense and or sell copies of the software and to permit persons"
    " to whom the software is furnished to do so subject to the following conditions"
    " [1] the above copyright notice and this permission notice [including the next paragraph] shall be included in all copies or"
    " substantial portions of the software"
    " the software is provided as is without warranty of any kind express or implied including but not limited to the warranties of"
    " merchantability fitness for a particular purpose and noninfringement in no event shall {50} be liable for any claim damages or"
    " other liability whether in an action of contract tort or otherwise arising from out of or in connection with the software or"
    " the use or other dealings in the software")

BSD_OPENING = "redistribution and use in source and binary forms with or without modification are permitted"
BSD_CONDITIONS = BSD_OPENING + (
    " provided that the following conditions are met"
    " [1] [a] redistributions of source code must retain the above copyright notice this list of conditions and the following disclaimer"
    " [2] [b] redistributions in binary form must reproduce the above copyright notice this list of conditions and the following"
    " disclaimer in the documentation and or other materials provided with the distribution")
BSD_ADVERTISING = (
    " [3] [c] all advertising materials mentioning features or use of this software must display the following acknowledgement"
    " this product includes software developed by {50}")
BSD_NAMES = (
    " [3] [4] [c] [d] neither the name of {50} nor the names of its contributors may be used to endorse or promote products derived"
    " from this software without specific prior written permission")
BSD_DISCLAIMER = (
    " this software is provided by {50} as is and any express or implied warranties including but not limited to the implied"
    " warranties of merchantability and fitness for a particular purpose are disclaimed in no event shall {50} be liable for any"
    " direct indirect incidental special exemplary or consequential damages including but not limited to procurement of substitute"
    " goods or services loss of use data or profits or business interruption however caused and on any theory of liability whether in"
    " contract strict liability or tort including negligence or otherwise arising in any way out of the use of this software even if"
    " advised of the possibility of such damage")

# Notices under which texts and code are published, by the label of their license.
TEMPLATES = (
    ("apache-2.0", "licensed under the apache license [version] 2 0 [the license]"),
    ("mit", "[released] [licensed] [distributed] under the [terms of the] mit license"),
    ("mit", MIT),
    ("mit" + OPENING, MIT_OPENING),
    ("bsd-2-clause", BSD_CONDITIONS + BSD_DISCLAIMER),
    ("bsd-3-clause", BSD_CONDITIONS + BSD_NAMES + BSD_DISCLAIMER),
    ("bsd-4-clause", BSD_CONDITIONS + BSD_ADVERTISING + BSD_NAMES + BSD_DISCLAIMER),
    ("bsd" + OPENING, BSD_OPENING),
    ("bsd", "[released] [licensed] [distributed] under the [terms of the] [2 clause] [3 clause] bsd license"),
    ("gpl-2.0", "[licensed] under the [terms of the] [gnu] general public license [as published by the free software "
                "foundation] [either] version 2"),
    ("gpl-3.0", "[licensed] under the [terms of the] [gnu] general public license [as published by the free software "
                "foundation] [either] version 3"),
    ("lgpl", "gnu lesser general public license"),
    ("mpl-2.0", "mozilla public license [version] [v] 2 0"),
    ("cc-by-4.0", "[licensed] under [a] [the] [creative commons] cc by 4 0"),
    ("cc-by-4.0", "creative commons attribution 4 0 [international]"),
    ("cc-by-sa-4.0", "[licensed] under [a] [the] [creative commons] cc by sa 4 0"),
    ("cc-by-nc-4.0", "[licensed] under [a] [the] [creative commons] cc by nc 4 0"),
    ("cc-by-nd-4.0", "[licensed] under [a] [the] [creative commons] cc by nd 4 0"),
    ("cc0", "cc0 1 0 [universal]"),
    ("copyright", "copyright [c] {100} all rights reserved"),
)

# Bytes to words: letters A-Z in lower case, digits and all non-ASCII characters stay, the rest separates.
WORD_BYTES = bytes(b if b >= 128 or chr(b).isdigit() or 97 <= b <= 122 else b + 32 if 65 <= b <= 90 else 32
                   for b in range(256))


class TokenAutomaton:
    """One deterministic automaton for many templates over words."""

    def __init__(self, templates: list[tuple[str, str]]):
        self.steps: list[dict] = []         # by position: word (None: any word) -> next positions
        self.free: dict[int, set[int]] = defaultdict(set)  # positions reached without a word
        self.accepts: dict[int, str] = {}
        self.moves: dict[tuple[frozenset, bytes], frozenset] = {}
        self.start = self.closed([self.build(name, markup) for name, markup in templates])
        # All other words lead to the same places.
        self.words = {w for step in self.steps for w in step}
        # Words that can open a match; a text without any of them is done.
        self.openers = {w for p in self.start for w in self.steps[p]}

    def position(self) -> int:
        self.steps.append({})
        return len(self.steps) - 1

    def build(self, name: str, markup: str) -> int:
        first = at = self.position()
        opened = []
        for mark in re.findall(r"[\[\]]|\{\d+\}|[^\s\[\]{}]+", markup):
            if mark == "[":
                opened.append(at)
            elif mark == "]":
                self.free[opened.pop()].add(at)
            elif mark[0] == "{":
                inside = [at, *(self.position() for _ in range(int(mark[1:-1])))]
                for a, b in zip(inside, inside[1:]):
                    self.steps[a][None] = b
                    self.free[a].add(inside[-1])
                at = inside[-1]
            else:
                self.steps[at][mark.encode()] = self.position()
                at = len(self.steps) - 1
        self.accepts[at] = name
        return first

    def closed(self, positions: list[int]) -> frozenset:
        found, open_ = set(), list(positions)
        while open_:
            if (p := open_.pop()) not in found:
                found.add(p)
                open_.extend(self.free.get(p, ()))
        return frozenset(found)

    def move(self, state: frozenset, word: bytes) -> frozenset:
        word = word if word in self.words else b""
        known = self.moves.get((state, word))
        if known is None:
            known = self.closed([self.steps[p][w] for p in state for w in (word, None) if w in self.steps[p]])
            if len(self.moves) < 100_000:
                self.moves[state, word] = known
        return known

    def matches(self, words: list[bytes]) -> list[tuple[int, int, str]]:
        """(first word, words, name) of each template's longest match at each place."""
        found = []
        for at, word in enumerate(words):
            if word in self.openers:
                state, end, longest = self.start, at, {}
                while end < len(words) and (state := self.move(state, words[end])):
                    end += 1
                    longest |= {self.accepts[p]: end - at for p in state if p in self.accepts}
                found += [(at, n, name) for name, n in longest.items()]
        return found


def mandatory(markup: str) -> list[str]:
    """The words of a template outside its marked regions."""
    while markup != (markup := re.sub(r"\[[^\[\]]*\]|\{\d+\}", " ", markup)):
        pass
    return markup.split()


class NoticeScanner:
    """Finds phrases and notices in lists of texts."""

    def __init__(self, phrases: dict[str, str], templates: tuple[tuple[str, str], ...]):
        encoded = [*(("=" + label, p) for p, label in phrases.items()), *templates]
        self.automaton = TokenAutomaton(encoded)
        # Every match holds the longest mandatory word of its template.
        self.needles = {max(mandatory(t), key=len).encode() for _, t in encoded}

    def scan(self, text: str) -> tuple:
        plain = text.encode().translate(WORD_BYTES)
        words = plain.split()
        found = self.automaton.matches(words) if any(n in plain for n in self.needles) else []
        base = [(at, name[1:]) for at, _, name in found if name[0] == "="]
        whole = {(at, name) for at, _, name in found if name[0] != "=" and not name.endswith(OPENING)}
        begun = {at for at, _ in whole}
        openings = {name for at, _, name in found if name.endswith(OPENING) and name[0] != "=" and at not in begun}
        notices = {name for _, name in whole}
        labels = {name for _, name in base}
        starts = [at for at, _ in base]
        return (len(words), len(starts), min(starts, default=None), max(starts, default=None), ",".join(sorted(labels)),
                ",".join(sorted(labels | notices | openings)), 1.0 if notices else 0.5 if labels or openings else 0.0)


def license_notices(docs: DataFrame, templates: tuple[tuple[str, str], ...] = TEMPLATES,
                    phrases: dict[str, str] | None = None) -> DataFrame:
    """Per document: its words, places of license phrases, and labels of phrases and notices.

    n_words; n_base, first_word and last_word (how many phrases, and where the
    first and last begin, from word 0; null without any); base_labels (of the phrases) and labels
    (of the notices too), distinct, sorted and comma-joined; score: 1 with a
    whole notice, 0.5 with phrases or the first sentence of a license alone
    (its label ends in -opening), else 0.  Words are runs of
    letters, digits and non-ASCII characters, A-Z in lower case.  A null or
    empty text has no words; repeated rows are scanned each; other columns are
    not read.
    """
    phrases = PHRASES if phrases is None else phrases

    def work(texts: list[str]) -> list:
        scanner = worker_state(("license_notices", templates, tuple(phrases.items())),
                               lambda: NoticeScanner(phrases, templates))
        return list(zip(*map(scanner.scan, texts)))

    return map_texts(docs, "n_words bigint, n_base bigint, first_word bigint, last_word bigint, "
                           "base_labels string, labels string, score double", work)


def document_license_notices(spark: SparkSession, root: str) -> DataFrame:
    """License phrases and notices of every document under ``root``."""
    return license_notices(documents(spark, root))
