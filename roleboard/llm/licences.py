"""Finding licence notices in whole texts.

A licence is a template: words that must stand exactly so, regions that may be
missing, and regions that may hold other words. Each template is compiled into an
automaton over words; a text has the licence if the automaton accepts some run of
its words, so all mandatory wording is there and in order.

Template markup: ``word`` must stand there, ``a|b`` is either word, ``[...]`` may
be missing as a whole, and ``{n}`` stands for up to n words of any kind. After ``~``
the licence is told apart: a text that ends there or later, with a word of the wording, has it.

Words are ASCII letters and digits and all non-ASCII characters, without the case
of A-Z. Null and empty texts have no words and no licence.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roleboard.llm.words import bound_batches, column_bytes, slices
from roleboard.sources.tables import read_table

#: Short phrases that name a licence wherever they stand.
PHRASES = {"under the mit license": "mit", "apache license version 2": "apache-2", "cc by nc": "cc-by-nc"}

_BSD_START = (
    "redistribution and use in source and binary forms with or without modification are permitted provided that the following conditions are met "
    "[1|a] redistributions of source code must retain the above copyright notice this list of conditions and the following disclaimer "
    "[2|b] redistributions in binary form must reproduce the above copyright notice this list of conditions and the following disclaimer "
    "in the documentation and or other materials provided with the distribution ")
_BSD_NAMES = (
    "[3|c] [neither the name|names of {20} may] [the name|names of {20} may not] be used to endorse or promote products derived from this software "
    "without specific prior written permission ~ ")
_BSD_END = (
    "this software is provided by {12} as is and any express or implied warranties including but not limited to the implied warranties of "
    "merchantability and fitness for a particular purpose are disclaimed in no event shall {12} be liable for any direct indirect incidental "
    "special exemplary or consequential damages including but not limited to procurement of substitute goods or services loss of use data or "
    "profits or business interruption however caused and on any theory of liability whether in contract strict liability or tort including "
    "negligence or otherwise arising in any way out of the use of this software even if advised of the possibility of such damage")

#: Notices, and the full wordings of MIT, BSD and ISC, with their markup.
TEMPLATES = (
    ("mit", "permission is hereby granted free of charge to any person obtaining a copy of {6} and associated documentation files ~ "
     "[the software] to deal in the software without restriction including without limitation the rights to use copy modify merge publish distribute "
     "sublicense and or sell copies of the software and to permit persons to whom the software is furnished to do so subject to the following conditions "
     "the above copyright notice and this permission notice [including the next paragraph] shall be included in all copies or substantial portions of the "
     "software the software is provided as is without warranty of any kind express or implied including but not limited to the warranties of "
     "merchantability fitness for a particular purpose and noninfringement|non [infringement] in no event shall {12} be liable for any claim damages or "
     "other liability whether in an action of contract tort or otherwise arising from out of or in connection with the software or the use or other "
     "dealings in the software"),
    ("mit", "released|licensed|distributed|available under [the terms of] the mit license|licence"),
    ("apache-2", "licensed under the apache license|licence [version] 2 [0]"),
    ("gpl-2", "licensed|released|distributed under [the terms of] the gnu general public license|licence [as published by the free software foundation] [either] version|v 2"),
    ("gpl-3", "licensed|released|distributed under [the terms of] the gnu general public license|licence [as published by the free software foundation] [either] version|v 3"),
    ("lgpl", "under [the terms of] the gnu lesser|library general public license|licence"),
    ("agpl-3", "under [the terms of] the gnu affero general public license|licence"),
    ("bsd-2", _BSD_START + "~ " + _BSD_END),
    ("bsd-3", _BSD_START + _BSD_NAMES + _BSD_END),
    ("mpl-2", "subject to the terms of the mozilla public license|licence v|version 2 0"),
    ("isc", "permission to use copy modify and [or] distribute this software for any purpose with or without fee is hereby granted "
     "provided that the above copyright notice and this permission notice appear in all copies ~ the software is provided as is and {12} disclaims|disclaim "
     "all warranties with regard to this software including all implied warranties of merchantability and fitness in no event shall {12} be liable for any "
     "special direct indirect or consequential damages or any damages whatsoever resulting from loss of use data or profits whether in an action of "
     "contract negligence or other tortious action arising out of or in connection with the use or performance of this software"),
    ("cc-by-nc", "licensed under [a|the] [creative commons] cc by nc [4|3|2] [0]"),
    ("cc-by-nc", "licensed under [a|the] creative commons attribution noncommercial|non [commercial] [4|3|2|1] [0|5] [international|unported|generic] license|licence"),
    ("cc-by", "licensed under [a|the] creative commons attribution [4|3|2|1] [0|5] [international|unported|generic] license|licence"),
    ("cc0", "dedicated to the public domain under [the] cc0|creative"),
)
_WORD_BYTES = bytes(c + 32 if 65 <= c <= 90 else c if c >= 128 or chr(c).isalnum() else 32 for c in range(256))


class Automaton:
    """States are places in a template. ``steps[s]`` maps a word to next states; ``free[s]`` are next states for any word."""

    def __init__(self, template: str):
        self.steps: list[dict[bytes, set[int]]] = [{}]
        self.free: list[set[int]] = [set()]
        self.skips: list[set[int]] = [set()]
        opened: list[int] = []
        required: list[list[str]] = []
        self.apart: int | None = None
        for part in template.replace("[", "[ ").replace("]", " ]").split():
            here = len(self.steps) - 1
            if part == "[":
                opened.append(here)
            elif part == "~":
                self.apart = here
            elif part == "]":
                self.skips[opened.pop()].add(here)
            elif part.startswith("{"):
                end = here + int(part[1:-1])
                for s in range(here, end):
                    self._add()
                    self.free[s].add(s + 1)
                    self.skips[s].add(end)
            else:
                self._add()
                if not opened and self.apart is None:
                    required.append(part.split("|"))
                for word in part.split("|"):
                    self.steps[here].setdefault(word.encode(), set()).add(here + 1)
        self.accept = len(self.steps) - 1
        #: Every accepted run has one of these words: the longest that must stand there.
        self.marks = {w.encode() for w in max(required, key=lambda words: min(map(len, words)))}
        self.first = {w for s in self._closed({0}) for w in self.steps[s]}

    def _add(self) -> None:
        self.steps.append({})
        self.free.append(set())
        self.skips.append(set())

    def _closed(self, states: set[int]) -> set[int]:
        """With all states that are reached by leaving out optional regions."""
        todo, out = list(states), set(states)
        while todo:
            for s in self.skips[todo.pop()] - out:
                out.add(s)
                todo.append(s)
        return out

    def longest(self, words: list[bytes], start: int) -> int:
        """Words in the longest accepted run from ``start``; 0 if there is none."""
        states, best = self._closed({0}), 0
        for i in range(start, len(words)):
            stated = {t for s in states for t in self.steps[s].get(words[i], ())}
            states = self._closed(stated | {t for s in states for t in self.free[s]})
            if not states:
                break
            if self.accept in states:
                best = i + 1 - start
        else:
            if self.apart is not None and max(stated, default=-1) >= self.apart:
                best = len(words) - start
        return best


def scan(text: bytes, automata: list[tuple[str, Automaton]], phrases: list[tuple[list[bytes], str]]) -> tuple:
    """n_words, n_base, first_word, last_word, base_labels, labels and score of one text."""
    plain = text.translate(_WORD_BYTES)
    words = plain.split()
    places, base, labels, covered = [], set(), set(), set()
    if any(m in plain for m in {m for _, a in automata for m in a.marks} | {max(p, key=len) for p, _ in phrases}):
        where: dict[bytes, list[int]] = {}
        wanted = {w for _, a in automata for w in a.first} | {p[0] for p, _ in phrases}
        for i, w in enumerate(words):
            if w in wanted:
                where.setdefault(w, []).append(i)
        for phrase, label in phrases:
            for i in where.get(phrase[0], ()):
                if words[i : i + len(phrase)] == phrase:
                    places.append(i)
                    base.add(label)
                    covered.update(range(i, i + len(phrase)))
        for label, automaton in automata:
            for i in (i for w in automaton.first for i in where.get(w, ())):
                if n := automaton.longest(words, i):
                    labels.add(label)
                    covered.update(range(i, i + n))
    return (len(words), len(places), min(places, default=None), max(places, default=None),
            ",".join(sorted(base)), ",".join(sorted(base | labels)), len(covered) / len(words) if words else 0.0)


def find_licences(documents: DataFrame) -> DataFrame:
    """Per document its licences; score is the share of its words that are licence wording."""
    names = ["n_words", "n_base", "first_word", "last_word", "base_labels", "labels", "score"]
    kinds = [pa.int64()] * 4 + [pa.string()] * 2 + [pa.float64()]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        automata = [(label, Automaton(t)) for label, t in TEMPLATES]
        phrases = [(p.encode().split(), label) for p, label in PHRASES.items()]
        for batch in slices(batches):
            raw, at = column_bytes(batch.column("text"))
            data = raw.tobytes()
            found = [scan(data[a:b], automata, phrases) for a, b in zip(at[:-1].tolist(), at[1:].tolist(), strict=True)]
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), *(pa.array([r[i] for r in found], k) for i, k in enumerate(kinds))], names=["doc_id", *names])

    bound_batches(documents.sparkSession)
    return documents.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        run, "doc_id long, n_words long, n_base long, first_word long, last_word long, base_labels string, labels string, score double")


def licensed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The licence notices of all documents."""
    return find_licences(read_table(spark, data_dir, "documents"))
