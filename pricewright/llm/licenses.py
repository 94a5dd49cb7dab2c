"""Find licence wording in documents by matching marked-up templates.

A template is licence text with three kinds of markup: ``[[...]]`` encloses wording that may be
absent, ``{{...||...}}`` encloses wordings of which one must be there, and ``<<n>>`` stands for up to
n words of any kind, such as a holder's name. All other wording is mandatory. Each template becomes
an automaton over words that accepts a text only if every mandatory word stands in its place. Letter
case, punctuation and line breaks don't count.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from pricewright.llm.common import documents, slices, text_bytes, words_of

# A licence that is only named: the phrase and its label.
NAMES = {"gnu general public license": "gpl", "apache license": "apache", "cc by": "cc-by", "mit license": "mit"}

BSD_SOURCE = """Redistribution and use in source and binary forms, with or without modification, are permitted
    provided that the following conditions are met: [[1]][[a]] Redistributions of source code must retain the above
    copyright notice, this list of conditions and the following disclaimer. """
BSD_BINARY = """[[2]][[b]] Redistributions in binary form must reproduce the above copyright notice, this list of
    conditions and the following disclaimer in the documentation and/or other materials provided with the
    distribution. """
BSD_ADVERTISING = """[[3]][[c]] All advertising materials mentioning features or use of this software must display the
    following {{acknowledgement||acknowledgment}}: This product includes software developed by <<20>>. """
BSD_NAMES = """[[3]][[4]][[c]][[d]] {{Neither the {{name||names}} <<16>> nor the names of <<4>> contributors may||The name
    of <<15>> may not}} be used to endorse or promote products derived from this software without specific prior written
    permission. """
BSD_DISCLAIMER = """This software is provided by <<15>> {{"as is"||“as is”}} and any express or implied warranties, including, but not
    limited to, the implied warranties of merchantability and fitness for a particular purpose are disclaimed. In no
    event shall <<15>> be liable for any direct, indirect, incidental, special, exemplary, or consequential damages
    (including, but not limited to, procurement of substitute goods or services; loss of use, data, or profits; or
    business interruption) however caused and on any theory of liability, whether in contract, strict liability, or
    tort (including negligence or otherwise) arising in any way out of the use of this software, even if advised of the
    possibility of such damage"""

# Public licence notices and whole texts, with the label each one earns.
TEMPLATES = [
    ("gpl-notice", """[[This <<3>> is]] licensed under the [[terms of the]] GNU General Public License[[,]] version
        [[2]][[3]] [[or (at your option) any later version]]"""),
    ("gpl-notice", """is free software[[:]] you can redistribute it and/or modify it under the terms of the GNU
        General Public License as published by the Free Software Foundation"""),
    ("apache-notice", """Licensed under the Apache License, Version 2.0 [[(the "License"); you may not use this file
        except in compliance with the License]]"""),
    ("cc-by-notice", "Licensed under [[a]] [[the]] [[Creative Commons]] CC BY[[-NC]][[-SA]][[-ND]] [[4.0]][[3.0]]"),
    ("mit-notice", "Released under the [[terms of the]] MIT License"),
    ("mit-text", """Permission is hereby granted, free of charge, to any person obtaining a copy of this software and
        associated documentation files (the <<2>>), to deal in the Software without restriction, including without
        limitation the rights to use, copy, modify, merge, publish, distribute, {{sublicense||sub-license}}, and/or sell
        copies of the Software, and to permit persons to whom the Software is furnished to do so, subject to the following conditions:
        The above copyright notice and this permission notice [[(including the next paragraph)]] shall be included in
        all copies or substantial portions of the Software. The Software is provided {{"as is"||“as is”}}, without warranty of any
        kind, express or implied, including but not limited to the warranties of merchantability, fitness for a
        particular purpose and {{noninfringement||non-infringement}}. In no event shall <<15>> be liable for any claim,
        damages or other liability, whether in an action of contract, tort or otherwise, arising from, out of or in
        connection with the Software or the use or other dealings in the Software"""),
    ("isc-text", """Permission to use, copy, modify, and[[/or]] distribute this software for any purpose with or
        without fee is hereby granted, provided that the above copyright notice and this permission notice appear in
        all copies. The software is provided {{"as is"||“as is”}} and <<15>> {{disclaims||disclaim}} all warranties with regard to
        this software including all implied warranties of merchantability and fitness. In no event shall <<15>> be
        liable for any special, direct, indirect, or consequential damages or any damages whatsoever resulting from
        loss of use, data or profits, whether in an action of contract, negligence or other tortious action, arising
        out of or in connection with the use or performance of this software"""),
    ("bsd-1-clause-text", BSD_SOURCE + BSD_DISCLAIMER),
    ("bsd-2-clause-text", BSD_SOURCE + BSD_BINARY + BSD_DISCLAIMER),
    ("bsd-3-clause-text", BSD_SOURCE + BSD_BINARY + BSD_NAMES + BSD_DISCLAIMER),
    ("bsd-4-clause-text", BSD_SOURCE + BSD_BINARY + BSD_ADVERTISING + BSD_NAMES + BSD_DISCLAIMER),
]

@dataclass(frozen=True)
class Automaton:
    """Word automaton of one template.

    State i reads ``reads[i]`` (None: any word, empty: none) and goes on to i + 1; ``skips[i]`` are the
    states that can be entered from i without reading. The last state accepts.
    """

    label: str
    reads: tuple[bytes | None, ...]
    skips: tuple[tuple[int, ...], ...]

    @staticmethod
    def compile(label: str, template: str) -> Automaton:
        reads: list[bytes | None] = []
        jumps: dict[int, list[int]] = {}
        opened: list[int] = []
        choices: list[list[int]] = []  # of each open choice: its start and the end of each wording but the last
        for part in re.split(r"(\[\[|\]\]|\{\{|\|\||\}\}|<<\d+>>)", template):
            if part == "[[":
                opened.append(len(reads))
            elif part == "]]":
                jumps.setdefault(opened.pop(), []).append(len(reads))
            elif part == "{{":
                choices.append([len(reads)])
            elif part == "||":
                choices[-1].append(len(reads))
                reads.append(b"")
                jumps.setdefault(choices[-1][0], []).append(len(reads))
            elif part == "}}":
                for end in choices.pop()[1:]:
                    jumps.setdefault(end, []).append(len(reads))
            elif gap := re.fullmatch(r"<<(\d+)>>", part):
                end = len(reads) + int(gap[1])
                for state in range(len(reads), end):
                    jumps.setdefault(state, []).append(end)
                reads += [None] * int(gap[1])
            else:
                reads += words_of(part.encode())
        return Automaton(label, tuple(reads), tuple(tuple(jumps.get(i, ())) for i in range(len(reads) + 1)))

    def _closed(self, states: set[int]) -> set[int]:
        """The states and all that follow from them without reading a word."""
        todo = list(states)
        while todo:
            new = set(self.skips[todo.pop()]) - states
            states |= new
            todo += new
        return states

    @cached_property
    def anchor(self) -> bytes:
        """The longest run of mandatory words, as text: only a text that holds it can match."""
        optional = {i for start, ends in enumerate(self.skips) for end in ends for i in range(start, end)}
        runs, run = [b""], []
        for i, word in enumerate([*self.reads, None]):
            if word is None or i in optional:
                runs.append(b" ".join(run))
                run = []
            else:
                run.append(word)
        return b" " + max(runs, key=len) + b" "

    @cached_property
    def _start(self) -> frozenset[int]:
        return frozenset(self._closed({0}))

    @cached_property
    def _first(self) -> frozenset[bytes | None]:
        return frozenset(self.reads[i] for i in self._start if i < len(self.reads))

    def accepts_at(self, words: list[bytes], start: int) -> bool:
        """Whether the template matches a run of words that starts at ``start``."""
        states = set(self._start)
        for word in words[start:start + len(self.reads)]:
            states = self._closed({i + 1 for i in states if i < len(self.reads) and self.reads[i] in (None, word)})
            if not states or len(self.reads) in states:
                break
        return len(self.reads) in states

    def found_in(self, words: list[bytes], joined: bytes) -> bool:
        """Whether the template matches anywhere; ``joined`` is the words between single spaces."""
        if self.anchor not in joined:
            return False
        return any(self.accepts_at(words, i) for i, word in enumerate(words) if word in self._first or None in self._first)


AUTOMATA = [Automaton.compile(label, template) for label, template in TEMPLATES]
PHRASES = {b" " + phrase.encode() + b" ": label for phrase, label in NAMES.items()}


def scan(text: bytes | None) -> tuple[int, int, int | None, int | None, str, str, float]:
    """Word count, places of named licences with the first and last start, labels, and a score.

    The score is 1 if a template's mandatory wording is complete, 0.5 if a licence is only named,
    else 0. A NULL text has no words.
    """
    words = words_of(text)
    joined = b" " + b" ".join(words) + b" "
    places, base = [], set()
    for phrase, label in PHRASES.items():
        at = joined.find(phrase)
        while at >= 0:
            places.append(at)
            base.add(label)
            at = joined.find(phrase, at + 1)
    matched = {a.label for a in AUTOMATA if a.found_in(words, joined)}
    first, last = (joined.count(b" ", 0, f(places)) if places else None for f in (min, max))
    return (len(words), len(places), first, last, ",".join(sorted(base)), ",".join(sorted(base | matched)),
            1.0 if matched else 0.5 if base else 0.0)


def find_licenses(docs: DataFrame) -> DataFrame:
    """Scan the whole text of every document; see ``scan`` for the columns."""
    kinds = [pa.int64()] * 4 + [pa.string()] * 2 + [pa.float64()]
    names = ["doc_id", "n_words", "n_base", "first_word", "last_word", "base_labels", "labels", "score"]

    def scanned(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            found = zip(*map(scan, batch.column(1).to_pylist()))
            yield pa.RecordBatch.from_arrays([batch.column(0), *map(pa.array, found, kinds)], names=names)

    schema = (f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, n_words long, n_base long, first_word long, "
              "last_word long, base_labels string, labels string, score double")
    return docs.select("doc_id", text_bytes()).mapInArrow(scanned, schema)


def license_scan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Licences named or quoted in all documents."""
    return find_licenses(documents(spark, tables_dir))
