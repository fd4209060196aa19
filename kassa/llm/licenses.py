"""Licence texts in documents, found by one automaton over the words of all licence templates.

A generalised suffix automaton accepts every run of consecutive words of any
template. Reading a document word by word gives its matching statistics: for
each position, the longest run ending there that occurs in some template,
in time proportional to the document. Runs of ``MIN_RUN`` words or more are
chained per template, in template order and with small gaps, into covered
spans; a template is reported where a chain covers enough of it or a long
passage. Licences share paragraphs, so a span inside a longer one is left out.
Short phrases that identify a licence are templates too and count wherever
they occur whole.
"""

from __future__ import annotations

from collections import defaultdict
from dataclasses import dataclass
from importlib.resources import files

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

from kassa.llm.common import text_bytes

#: Phrases that name a licence.
PHRASES = {
    "under the mit license": "mit",
    "apache license version 2": "apache-2",
    "cc by nc": "cc-by-nc",
}

#: Notices that refer to a licence, as published.
NOTICES = {
    "apache-2-notice": """Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file
        except in compliance with the License. You may obtain a copy of the License at""",
    "gpl-notice": """This program is free software: you can redistribute it and/or modify it under the terms of the GNU
        General Public License as published by the Free Software Foundation, either version 3 of the License, or
        (at your option) any later version.""",
    "mpl-2-notice": """This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of
        the MPL was not distributed with this file, You can obtain one at""",
    "cc-by-notice": """This work is licensed under a Creative Commons Attribution 4.0 International License.""",
    "cc-by-sa-notice": """This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International
        License.""",
}

#: The notices and the whole licence texts of the folder ``license_texts``; a file's name is its label.
TEMPLATES = NOTICES | {file.name.removesuffix(".txt"): file.read_text("utf-8")
                       for file in sorted(files("kassa.llm").joinpath("license_texts").iterdir(), key=lambda file: file.name)}

MIN_RUN = 4
#: Words that may be missing or foreign between two runs of a chain.
MAX_GAP = 12
#: A chain must cover this share of its template's words, or this many words, such as one paragraph of a long licence.
MIN_COVER = 0.6
MIN_PASSAGE = 30

#: Letters, digits and all non-ASCII bytes make words; A-Z are lower-cased; the rest separates.
_FOLD = bytes(c + 32 if 65 <= c <= 90 else c if 48 <= c <= 57 or 97 <= c <= 122 or c >= 128 else 32
              for c in range(256))


def words_of(data: bytes) -> list[bytes]:
    return data.translate(_FOLD).split()


class SuffixAutomaton:
    """Accepts the runs of consecutive words of several word sequences.

    ``ends[state]`` has (sequence, end position) of one occurrence per
    sequence that the state's runs are part of.
    """

    def __init__(self, sequences: list[list[bytes]]):
        self.next: list[dict[bytes, int]] = [{}]
        self.link, self.length, self.ends = [-1], [0], [{}]
        for k, sequence in enumerate(sequences):
            last = 0
            for end, word in enumerate(sequence, 1):
                last = self._extend(last, word)
                self.ends[last].setdefault(k, end)
        for state in sorted(range(1, len(self.next)), key=self.length.__getitem__, reverse=True):
            for k, end in self.ends[state].items():
                self.ends[self.link[state]].setdefault(k, end)

    def _state(self, length: int, next_: dict[bytes, int], link: int) -> int:
        self.next.append(next_)
        self.length.append(length)
        self.link.append(link)
        self.ends.append({})
        return len(self.next) - 1

    def _split(self, parent: int, word: bytes) -> int:
        """The state of the longest run that ends ``parent``'s transition, made a state of its own if needed."""
        child = self.next[parent][word]
        if self.length[child] == self.length[parent] + 1:
            return child
        copy = self._state(self.length[parent] + 1, dict(self.next[child]), self.link[child])
        self.link[child] = copy
        while parent >= 0 and self.next[parent].get(word) == child:
            self.next[parent][word] = copy
            parent = self.link[parent]
        return copy

    def _extend(self, last: int, word: bytes) -> int:
        if word in self.next[last]:
            return self._split(last, word)
        new, parent = self._state(self.length[last] + 1, {}, 0), last
        while parent >= 0 and word not in self.next[parent]:
            self.next[parent][word] = new
            parent = self.link[parent]
        if parent >= 0:
            self.link[new] = self._split(parent, word)
        return new

    def statistics(self, words: list[bytes]):
        """(end, length, state) of the longest known run ending at each place, for runs of two words or more."""
        next_, link, lengths = self.next, self.link, self.length
        state = length = 0
        first = next_[0]
        for end, word in enumerate(words, 1):
            if word not in first:
                state = length = 0
                continue
            while word not in next_[state]:
                state = link[state]
                length = lengths[state]
            state = next_[state][word]
            length += 1
            if length > 1:
                yield end, length, state


@dataclass
class Chain:
    """Runs of one template: ``start`` and ``end`` in the text, ``place`` where the last one ends in the template, words ``covered``."""
    start: int
    end: int
    place: int
    covered: int


@dataclass
class Found:
    """What one text holds: words, (start, label) of phrases, and (start, end, label) of template spans."""
    n_words: int
    phrases: list[tuple[int, str]]
    spans: list[tuple[int, int, str]]


class LicenseScanner:
    def __init__(self, phrases: dict[str, str] = PHRASES, templates: dict[str, str] = TEMPLATES):
        sequences = [words_of(text.encode()) for text in (*phrases, *templates.values())]
        self.labels = [*phrases.values(), *templates]
        self.sequences, self.sizes = sequences, [len(sequence) for sequence in sequences]
        self.n_phrases = len(phrases)
        self.automaton = SuffixAutomaton(sequences)
        # The phrases that are suffixes of each state's longest run.
        own = defaultdict(list)
        for k in range(self.n_phrases):
            *_, (_, _, state) = self.automaton.statistics(sequences[k])
            own[state].append(k)
        self.whole: list[list[int]] = [[] for _ in self.automaton.next]
        for state in sorted(range(1, len(self.whole)), key=self.automaton.length.__getitem__):
            self.whole[state] = own[state] + self.whole[self.automaton.link[state]]

    def scan(self, data: bytes) -> Found:
        words, phrases, runs = words_of(data), [], defaultdict(list)
        ends, before = self.automaton.ends, None
        for end, length, state in self.automaton.statistics(words):
            phrases += [(end - self.sizes[k], self.labels[k]) for k in self.whole[state] if self.sizes[k] <= length]
            if before:
                grows = (end, length) == (before[0] + 1, before[1] + 1)
                self._note(runs, *before, ends[state] if grows else ())
            before = (end, length, state) if length >= MIN_RUN else None
        if before:
            self._note(runs, *before, ())
        spans = [span for k, found in runs.items() for span in self._chains(k, found, words)]
        return Found(len(words), sorted(phrases), sorted(outermost(spans)))

    def _note(self, runs: dict[int, list], end: int, length: int, state: int, growing) -> None:
        """Keep a run (start and end in the text, end in the template) for the templates in which it doesn't go on."""
        for k, place in self.automaton.ends[state].items():
            if k >= self.n_phrases and k not in growing:
                runs[k].append((end - length, end, place))

    def _next_place(self, k: int, place: int, run: list[bytes]) -> int | None:
        """Where ``run`` ends in the template if it starts at most ``MAX_GAP`` words after ``place``."""
        sequence, n = self.sequences[k], len(run)
        return next((i + n for i in range(place, place + MAX_GAP + 1) if sequence[i:i + n] == run), None)

    def _chains(self, k: int, runs: list[tuple[int, int, int]], words: list[bytes]):
        """Spans over runs that follow each other in the text and in the template, if they cover enough.

        Several chains stay open at a time, so a phrase that the template also has elsewhere doesn't end the right one.
        """
        chains, closed = [], []
        for a, b, at in sorted(runs):
            closed += [c for c in chains if a - c.end > MAX_GAP]
            chains = sorted((c for c in chains if a - c.end <= MAX_GAP), key=lambda c: -c.covered)
            for chain in chains:
                # Runs may overlap in the text; only the new words count.
                fresh = max(a, chain.end)
                follows = b <= chain.end or self._next_place(k, chain.place, words[fresh:b])
                if follows:
                    if b > chain.end:
                        chain.end, chain.place, chain.covered = b, follows, chain.covered + b - fresh
                    break
            else:
                chains.append(Chain(a, b, at, b - a))
        enough = min(MIN_COVER * self.sizes[k], MIN_PASSAGE)
        return [(c.start, c.end, self.labels[k]) for c in closed + chains if c.covered >= enough]


def outermost(spans: list[tuple[int, int, str]]) -> list[tuple[int, int, str]]:
    """The spans that don't lie inside a longer one; equal ones all stay."""
    kept, widest = [], (0, 0)
    for start, end, label in sorted(spans, key=lambda span: (span[0], -span[1])):
        if end > widest[1] or (start, end) == widest:
            kept.append((start, end, label))
            widest = start, end
    return kept


RESULT = pa.struct([
    ("n_words", pa.int64()), ("phrases", pa.list_(pa.struct([("start", pa.int64()), ("label", pa.string())]))),
    ("spans", pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64()), ("label", pa.string())])))])


def licenses(text: Column, phrases: dict[str, str] = PHRASES, templates: dict[str, str] = TEMPLATES) -> Column:
    """The licences of a text column.

    A struct of ``n_words``, ``phrases`` (every place of a phrase: start and
    label) and ``spans`` (covered template passages: start, end and label),
    in words from 0, by start. Null texts count as empty and have none.
    """
    scanner = LicenseScanner(phrases, templates)

    @F.arrow_udf("n_words bigint, phrases array<struct<start:bigint,label:string>>, "
                 "spans array<struct<start:bigint,end:bigint,label:string>>")
    def of_batch(texts: pa.Array) -> pa.Array:
        rows = []
        for text in texts:
            found = scanner.scan(text.as_py())
            rows.append({"n_words": found.n_words, "phrases": [{"start": s, "label": x} for s, x in found.phrases],
                         "spans": [{"start": a, "end": b, "label": x} for a, b, x in found.spans]})
        return pa.array(rows, RESULT)

    return of_batch(text_bytes(text))
