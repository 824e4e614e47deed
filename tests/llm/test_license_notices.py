"""Notices and phrases against a plain search, and the regions of the markup."""

from __future__ import annotations

import random
import re

from stridelake.llm.license_notices import PHRASES, TokenAutomaton, license_notices


def plain(text: str | None) -> tuple:
    text = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", text)
    at = [(i, label) for phrase, label in PHRASES.items() for i in range(len(words))
          if words[i:i + len(phrase.split())] == phrase.split()]
    starts = [i for i, _ in at]
    return (len(words), len(at), min(starts, default=None), max(starts, default=None),
            ",".join(sorted({label for _, label in at})))


def test_phrases_against_a_plain_search(spark):
    rnd = random.Random(1)
    parts = ["CC", "BY", "by-", "all", "rights", "Reserved.", "general", "PUBLIC", "license", "é", "中x", "\n", "\x00", "\x85", " "]
    texts = [None, "", "all rights reserved " * 5000] + [" ".join(rnd.choices(parts, k=rnd.randrange(30))) for _ in range(500)]
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, labels string")
    out = {r.doc_id: tuple(r)[1:6] for r in license_notices(docs).collect()}
    assert out == {i: plain(t) for i, t in enumerate(texts)}
    assert license_notices(docs.limit(0)).count() == 0


def test_regions():
    automaton = TokenAutomaton([("a", "under the [terms [and rules] of the] x license"), ("b", "copyright {2} reserved")])

    def names(text: str) -> list:
        return [m[2] for m in automaton.matches(text.encode().split())]

    assert names("under the x license") == names("so under the terms and rules of the x license") == ["a"]
    assert names("under the terms of the x license") == ["a"]
    assert names("under the terms x license") == names("under the and rules x license") == names("under x license") == []
    assert names("copyright reserved") == names("copyright y reserved") == names("copyright reserved z reserved")[:1] == ["b"]
    assert names("copyright y z z reserved") == []


def test_known_notices(spark):
    texts = {"Licensed under the Apache License, Version 2.0.": "apache-2.0", "Released under the MIT License.": "mit",
             "Licensed under CC BY-NC 4.0.": "cc-by,cc-by-nc-4.0", "Released under the MIT Licence": "",
             "licensed under the GNU General Public License, version 3.": "gpl,gpl-3.0",
             "Copyright (c) 2020 Jane Doe. All rights reserved.": "copyright,reserved"}
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    assert [r.labels for r in license_notices(docs).orderBy("doc_id").collect()] == list(texts.values())


MIT = """Permission is hereby granted, free of charge, to any person obtaining a copy
of this software and associated documentation files (the "Software"), to deal
in the Software without restriction, including without limitation the rights
to use, copy, modify, merge, publish, distribute, sublicense, and/or sell
copies of the Software, and to permit persons to whom the Software is
furnished to do so, subject to the following conditions:

The above copyright notice and this permission notice shall be included in all
copies or substantial portions of the Software.
%s
THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR
IMPLIED, INCLUDING BUT NOT LIMITED TO THE WARRANTIES OF MERCHANTABILITY,
FITNESS FOR A PARTICULAR PURPOSE AND NONINFRINGEMENT. IN NO EVENT SHALL THE
AUTHORS OR COPYRIGHT HOLDERS BE LIABLE FOR ANY CLAIM, DAMAGES OR OTHER
LIABILITY, WHETHER IN AN ACTION OF CONTRACT, TORT OR OTHERWISE, ARISING FROM,
OUT OF OR IN CONNECTION WITH THE SOFTWARE OR THE USE OR OTHER DEALINGS IN THE
SOFTWARE."""

BSD = """Redistribution and use in source and binary forms, with or without
modification, are permitted provided that the following conditions are met:

1. Redistributions of source code must retain the above copyright notice, this
   list of conditions and the following disclaimer.
2. Redistributions in binary form must reproduce the above copyright notice,
   this list of conditions and the following disclaimer in the documentation
   and/or other materials provided with the distribution.
%s
THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS AND CONTRIBUTORS "AS IS"
AND ANY EXPRESS OR IMPLIED WARRANTIES, INCLUDING, BUT NOT LIMITED TO, THE
IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS FOR A PARTICULAR PURPOSE ARE
DISCLAIMED. IN NO EVENT SHALL THE COPYRIGHT HOLDER OR CONTRIBUTORS BE LIABLE
FOR ANY DIRECT, INDIRECT, INCIDENTAL, SPECIAL, EXEMPLARY, OR CONSEQUENTIAL
DAMAGES (INCLUDING, BUT NOT LIMITED TO, PROCUREMENT OF SUBSTITUTE GOODS OR
SERVICES; LOSS OF USE, DATA, OR PROFITS; OR BUSINESS INTERRUPTION) HOWEVER
CAUSED AND ON ANY THEORY OF LIABILITY, WHETHER IN CONTRACT, STRICT LIABILITY,
OR TORT (INCLUDING NEGLIGENCE OR OTHERWISE) ARISING IN ANY WAY OUT OF THE USE
OF THIS SOFTWARE, EVEN IF ADVISED OF THE POSSIBILITY OF SUCH DAMAGE."""

NAMES = """3. Neither the name of the copyright holder nor the names of its contributors
may be used to endorse or promote products derived from this software without specific prior written permission."""
ADVERTISING = """3. All advertising materials mentioning features or use of this software must display the following
acknowledgement: This product includes software developed by the University. 4. """


def test_whole_licenses_and_changed_ones(spark):
    changed = MIT % "The Software shall be used for Good, not Evil."
    regents = "Copyright (c) 1982, 1986, 1990 The Regents of the University of California. All rights reserved."
    texts = [(regents, "copyright,reserved", 1.0), (MIT % "", "mit", 1.0), (changed, "mit-opening", 0.5),
             (MIT % "" + changed, "mit,mit-opening", 1.0), (BSD % "", "bsd-2-clause", 1.0), (BSD % NAMES, "bsd-3-clause", 1.0),
             (BSD % (ADVERTISING + NAMES[3:]), "bsd-4-clause", 1.0), (BSD % "Not for sale.", "bsd-opening", 0.5)]
    docs = spark.createDataFrame([(i, t) for i, (t, _, _) in enumerate(texts)], "doc_id long, text string")
    assert [(r.labels, r.score) for r in license_notices(docs).orderBy("doc_id").collect()] == [t[1:] for t in texts]
