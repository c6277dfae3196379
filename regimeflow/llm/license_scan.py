"""Find licence notices with a suffix automaton of licence templates.

One automaton holds every run of words of every template. Reading a text
through it tells, word by word, the longest run that ends there; long runs that
follow each other in a template's order are chained, and a template that is
mostly covered labels the text.
"""

from __future__ import annotations

from collections import defaultdict
from itertools import repeat

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from regimeflow.llm.common import WORD_TABLE, over_texts, read_documents

#: Phrases that name a licence wherever they stand.
PHRASES = {
    "gnu general public license": "gpl",
    "apache license": "apache",
    "cc by": "cc-by",
    "mit license": "mit",
}

#: Notices that projects copy into their files.
TEMPLATES = {
    "mit-text": """Permission is hereby granted, free of charge, to any person obtaining a copy of this software
        and associated documentation files (the "Software"), to deal in the Software without restriction, including
        without limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies
        of the Software, and to permit persons to whom the Software is furnished to do so, subject to the following
        conditions: The above copyright notice and this permission notice shall be included in all copies or
        substantial portions of the Software.""",
    "apache-2.0-text": """Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file
        except in compliance with the License. You may obtain a copy of the License at
        http://www.apache.org/licenses/LICENSE-2.0 Unless required by applicable law or agreed to in writing, software
        distributed under the License is distributed on an "AS IS" BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND,
        either express or implied.""",
    "gpl-text": """This program is free software: you can redistribute it and/or modify it under the terms of the GNU
        General Public License as published by the Free Software Foundation, either version 3 of the License, or (at
        your option) any later version. This program is distributed in the hope that it will be useful, but WITHOUT ANY
        WARRANTY; without even the implied warranty of MERCHANTABILITY or FITNESS FOR A PARTICULAR PURPOSE.""",
    "bsd-text": """Redistribution and use in source and binary forms, with or without modification, are permitted
        provided that the following conditions are met: Redistributions of source code must retain the above copyright
        notice, this list of conditions and the following disclaimer. Redistributions in binary form must reproduce the
        above copyright notice, this list of conditions and the following disclaimer in the documentation and/or other
        materials provided with the distribution.""",
    "apache-2.0": "Licensed under the Apache License, Version 2.0.",
    "gpl-3.0": "licensed under the GNU General Public License, version 3.",
    "cc-by-nc-4.0": "Licensed under CC BY-NC 4.0.",
    "all-rights-reserved": "All rights reserved.",
}

#: Runs with fewer words are not chained, unless they are a whole template.
MIN_RUN = 4

#: Share of a template that a chain has to cover.
MIN_COVER = 0.8


def split_words(text: bytes | None) -> list[bytes]:
    return (text or b"").translate(WORD_TABLE).split()


class SuffixAutomaton:
    """All runs of words of several word lists. For each state: transitions,
    length of its longest run, suffix link, and where in each list the run
    first ends."""

    def __init__(self, lists: list[list[int]]):
        self.next: list[dict[int, int]] = [{}]
        self.length, self.link = [0], [-1]
        self.ends: list[dict[int, int]] = [{}]
        for number, words in enumerate(lists):
            last = 0
            for end, word in enumerate(words, 1):
                last = self._extend(last, word)
                self.ends[last].setdefault(number, end)
        for state in sorted(range(1, len(self.length)), key=self.length.__getitem__, reverse=True):
            for number, end in self.ends[state].items():
                known = self.ends[self.link[state]]
                known[number] = min(end, known.get(number, end))

    def _add(self, length: int, moves: dict[int, int], link: int) -> int:
        self.next.append(moves)
        self.length.append(length)
        self.link.append(link)
        self.ends.append({})
        return len(self.length) - 1

    def _split(self, state: int, word: int) -> int:
        """The state for ``word`` after the longest run of ``state``, parted from
        longer runs if those are more."""
        target = self.next[state][word]
        if self.length[target] == self.length[state] + 1:
            return target
        part = self._add(self.length[state] + 1, dict(self.next[target]), self.link[target])
        self.link[target] = part
        while state >= 0 and self.next[state].get(word) == target:
            self.next[state][word] = part
            state = self.link[state]
        return part

    def _extend(self, last: int, word: int) -> int:
        if word in self.next[last]:
            return self._split(last, word)
        new = self._add(self.length[last] + 1, {}, 0)
        while last >= 0 and word not in self.next[last]:
            self.next[last][word] = new
            last = self.link[last]
        if last >= 0:
            self.link[new] = self._split(last, word)
        return new

    def runs(self, words: list[int]):
        """For each word of a text: state and length of the longest run that ends
        with it."""
        state = size = 0
        for word in words:
            while state and word not in self.next[state]:
                state = self.link[state]
                size = self.length[state]
            if word in self.next[state]:
                state, size = self.next[state][word], size + 1
            yield state, size


class LicenseScanner:
    def __init__(self, phrases: dict[str, str], templates: dict[str, str]):
        lists = [split_words(text.encode()) for text in (*phrases, *templates.values())]
        self.labels = [*phrases.values(), *templates]
        self.sizes = [len(words) for words in lists]
        self.shortest = min(2, *self.sizes) if self.sizes else 2  # a single word matters only if it is a whole phrase
        self.phrases = len(phrases)
        self.ids = {word: i for i, word in enumerate(dict.fromkeys(w for words in lists for w in words), 1)}
        coded = [[self.ids[w] for w in words] for words in lists]
        self.automaton = SuffixAutomaton(coded)
        # A phrase ends wherever a run ends that has it as a suffix: in its own
        # state or in any whose links lead there.
        own = defaultdict(list)
        for number, words in enumerate(coded[: self.phrases]):
            state = 0
            for word in words:
                state = self.automaton.next[state][word]
            own[state].append(number)
        self.ending: list[list[int]] = [[] for _ in self.automaton.length]
        for state in sorted(range(1, len(self.ending)), key=self.automaton.length.__getitem__):
            self.ending[state] = own[state] + self.ending[self.automaton.link[state]]

    def scan(self, text: bytes | None) -> tuple:
        words = split_words(text)
        ids = np.fromiter(map(self.ids.get, words, repeat(0)), np.int32, len(words))
        inside = np.flatnonzero(np.diff(ids > 0, prepend=False, append=False)).reshape(-1, 2)
        places, runs = [], []
        for first, end in inside[np.diff(inside, axis=1)[:, 0] >= self.shortest].tolist():
            before = (0, 0)
            for at, (state, size) in enumerate(self.automaton.runs(ids[first:end].tolist()), first + 1):
                places += [(at - self.sizes[n], n) for n in self.ending[state] if size >= self.sizes[n]]
                if size <= before[1]:
                    runs.append((at - 1, *before))
                before = (state, size)
            runs.append((end, *before))
        base = {self.labels[n] for _, n in places}
        cover, spans = self._chains(runs)
        score = 1.0 if places else max(cover.values(), default=0.0)
        starts = [start for start, _ in places]
        return (
            len(words),
            len(places),
            min(starts, default=None),
            max(starts, default=None),
            sorted(base),
            sorted(base | set(spans)),
            score,
            [{"label": label, "first_word": a, "end_word": b} for label, (a, b) in sorted(spans.items())],
        )

    def _chains(self, runs: list[tuple[int, int, int]]) -> tuple[dict[str, float], dict[str, tuple[int, int]]]:
        """Best cover of each template by runs in its order, and the words of the
        text from the first to the last run of covers that suffice."""
        best: dict[int, tuple[int, int, int]] = {}
        open_chains: dict[int, tuple[int, int, int, int]] = {}  # template: covered, place reached, first word, end word
        for end, state, size in runs:
            for number, place in self.automaton.ends[state].items():
                if number < self.phrases or size < min(MIN_RUN, self.sizes[number]):
                    continue
                covered, reached, first, last = open_chains.get(number, (0, 0, end - size, end))
                if place - size < reached or end - last > 2 * self.sizes[number]:
                    covered, first = 0, end - size
                open_chains[number] = chain = (covered + size, place, first, end)
                best[number] = max(best.get(number, (0, 0, 0)), (chain[0], chain[2], end))
        cover = {self.labels[n]: min(1.0, found[0] / self.sizes[n]) for n, found in best.items()}
        return cover, {self.labels[n]: found[1:] for n, found in best.items() if cover[self.labels[n]] >= MIN_COVER}


def scan_licenses(
    docs: DataFrame, columns: list[str], phrases: dict[str, str] | None = None, templates: dict[str, str] | None = None
) -> DataFrame:
    """``columns`` of ``docs`` with the licences that each whole text names.

    ``n_base``, ``first_word``, ``last_word`` and ``base_labels`` tell of the
    phrases (places, first and last start in words, labels); ``labels`` adds the
    templates that are covered by four fifths or more, ``spans`` where those
    stand, and ``score`` is the best cover (1 with a phrase). Null and empty
    texts have no words and no labels.
    """
    start = lambda: LicenseScanner(PHRASES if phrases is None else phrases, TEMPLATES if templates is None else templates).scan
    fields = (
        "n_words long, n_base long, first_word long, last_word long, base_labels array<string>, labels array<string>,"
        " score double, spans array<struct<label: string, first_word: long, end_word: long>>"
    )
    return over_texts(docs, columns, fields, start)


def document_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Licence labels of every document."""
    found = scan_licenses(read_documents(spark, data_dir), ["doc_id"])
    joined = {name: F.array_join(name, ",") for name in ("base_labels", "labels")}
    return found.withColumns(joined).drop("spans")
