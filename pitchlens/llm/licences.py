"""Licence notices in texts, by matching statistics against a suffix automaton of templates.

All templates go into one generalised suffix automaton over words. A text streams through it, and
after each word the automaton knows the longest run of words, ending there, that some template
has. Long runs that follow each other in the text and in a template are chained into a covered
span; a template is found where a span covers enough of its words. Licences share much of their
wording, so of overlapping spans only the one with the most matched words stays. Short fixed
phrases are templates too, and every place of theirs is reported.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pitchlens.llm.storage import read_table
from pitchlens.llm.words import PUNCTUATION, text_slices, text_words

#: Phrases whose every place counts, with their labels.
PHRASES = {"cc by": "cc-by", "general public license": "gpl", "all rights reserved": "reserved"}

#: Notices by label; a label may have several.
TEMPLATES = (
    ("apache-2.0", "Licensed under the Apache License, Version 2.0"),
    ("apache-2.0", "you may not use this file except in compliance with the License. You may obtain a copy of the License at"),
    ("mit", "Released under the MIT License"),
    ("mit", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated "
            "documentation files (the \"Software\"), to deal in the Software without restriction"),
    ("mit", "The above copyright notice and this permission notice shall be included in all copies or substantial portions of the Software"),
    ("gpl-3.0", "licensed under the GNU General Public License, version 3"),
    ("gpl", "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General "
            "Public License as published by the Free Software Foundation"),
    ("lgpl", "This library is free software; you can redistribute it and/or modify it under the terms of the GNU Lesser General "
             "Public License as published by the Free Software Foundation"),
    ("agpl", "This program is free software: you can redistribute it and/or modify it under the terms of the GNU Affero General "
             "Public License as published by the Free Software Foundation"),
    ("mpl-2.0", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0"),
    ("epl-2.0", "This program and the accompanying materials are made available under the terms of the Eclipse Public License 2.0"),
    ("bsd", "Redistribution and use in source and binary forms, with or without modification, are permitted provided that "
            "the following conditions are met"),
    ("bsd-3-clause", "may be used to endorse or promote products derived from this software without specific prior written permission"),
    ("zlib", "Permission is granted to anyone to use this software for any purpose, including commercial applications, and to "
             "alter it and redistribute it freely, subject to the following restrictions"),
    ("bsl-1.0", "Distributed under the Boost Software License, Version 1.0"),
    ("isc", "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted"),
    ("cc-by-nc-4.0", "Licensed under CC BY-NC 4.0"),
    ("cc-by-4.0", "This work is licensed under a Creative Commons Attribution 4.0 International License"),
    ("cc-by-sa-4.0", "This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License"),
    ("cc-by-nd-4.0", "This work is licensed under a Creative Commons Attribution-NoDerivatives 4.0 International License"),
    ("cc-by-nc-4.0", "This work is licensed under a Creative Commons Attribution-NonCommercial 4.0 International License"),
    ("unlicense", "This is free and unencumbered software released into the public domain"),
)
LEAST_RUN = 2
LONGEST_GAP = 3
LEAST_COVERED = 0.8


class SuffixAutomaton:
    """A generalised suffix automaton of word sequences; state 0 is the start."""

    def __init__(self, sequences: list[list[int]]) -> None:
        self.next: list[dict[int, int]] = [{}]
        self.link, self.length = [-1], [0]
        self.ends: list[set[tuple[int, int]]] = [set()]
        for number, sequence in enumerate(sequences):
            last = 0
            for place, word in enumerate(sequence):
                last = self._extend(last, word)
                self.ends[last].add((number, place))
        by_length = sorted(range(1, len(self.next)), key=self.length.__getitem__)
        #: Whole sequences that end wherever a state's runs do: (number, length).
        self.whole: list[list[tuple[int, int]]] = [[] for _ in self.next]
        for state in by_length:
            self.whole[state] = [*self.whole[self.link[state]], *((n, p + 1) for n, p in self.ends[state] if p + 1 == len(sequences[n]))]
        for state in reversed(by_length):
            self.ends[self.link[state]] |= self.ends[state]

    def _state(self, length: int, link: int, following: dict[int, int]) -> int:
        self.next.append(following)
        self.length.append(length)
        self.link.append(link)
        self.ends.append(set())
        return len(self.next) - 1

    def _split(self, state: int, word: int) -> int:
        """The state of state's longest run followed by `word`, cloned off a longer one if needed."""
        target = self.next[state][word]
        if self.length[target] == self.length[state] + 1:
            return target
        clone = self._state(self.length[state] + 1, self.link[target], dict(self.next[target]))
        self.link[target] = clone
        while state >= 0 and self.next[state].get(word) == target:
            self.next[state][word] = clone
            state = self.link[state]
        return clone

    def _extend(self, last: int, word: int) -> int:
        if word in self.next[last]:
            return self._split(last, word)
        new, state = self._state(self.length[last] + 1, 0, {}), last
        while state >= 0 and word not in self.next[state]:
            self.next[state][word] = new
            state = self.link[state]
        if state >= 0:
            self.link[new] = self._split(state, word)
        return new

    def statistics(self, words: list[int]) -> Iterator[tuple[int, int]]:
        """After each word, the state and length of the longest known run that ends there."""
        state = length = 0
        for word in words:
            while state and word not in self.next[state]:
                state = self.link[state]
                length = self.length[state]
            if word in self.next[state]:
                state, length = self.next[state][word], length + 1
            yield state, length


@dataclass(frozen=True)
class Span:
    """Words [first_word, end_word) of a text, of which `matched` stand in a template, `covered` of all it has."""

    first_word: int
    end_word: int
    matched: int
    covered: float
    label: str


def widest_spans(spans: Iterable[Span]) -> list[Span]:
    """The spans in order of place; of two that overlap, the one with more matched words, or else more of its template."""
    kept: list[Span] = []
    for span in sorted(spans, key=lambda s: (s.first_word, s.end_word, s.label)):
        if not kept or span.first_word >= kept[-1].end_word:
            kept.append(span)
        elif (span.matched, span.covered) > (kept[-1].matched, kept[-1].covered):
            kept[-1] = span
    return kept


class Scanner:
    """Finds phrases and templates in texts given as word hashes."""

    def __init__(self, templates: Sequence[tuple[str, str]] = TEMPLATES) -> None:
        texts = [*PHRASES, *(text for _, text in templates)]
        self.labels = [*PHRASES.values(), *(label for label, _ in templates)]
        words, bounds = text_words([t.encode() for t in texts], PUNCTUATION)
        self.vocabulary, flat = np.unique(words, return_inverse=True)
        sequences = [flat[a:b] for a, b in zip(bounds, bounds[1:])]
        self.sizes = [len(s) for s in sequences]
        self.automaton = SuffixAutomaton([s.tolist() for s in sequences])
        self.pairs = np.unique(np.concatenate([s[:-1] * len(self.vocabulary) + s[1:] for s in sequences]))

    def known_stretches(self, words: np.ndarray) -> Iterator[tuple[int, list[int]]]:
        """Stretches in which every two neighbours are neighbours in a template; no longer run leaves one."""
        ids = np.minimum(np.searchsorted(self.vocabulary, words), len(self.vocabulary) - 1)
        known = self.vocabulary[ids] == words
        both = np.flatnonzero(known[1:] & known[:-1])
        joined = both[np.isin(ids[both] * len(self.vocabulary) + ids[both + 1], self.pairs)]
        if len(joined):
            for run in np.split(joined, np.flatnonzero(np.diff(joined) > 1) + 1):
                yield int(run[0]), ids[run[0]:run[-1] + 2].tolist()

    def scan(self, words: np.ndarray) -> tuple[list[tuple[int, str]], list[Span]]:
        """(start word, label) of each phrase, and the spans of found templates."""
        phrases, chains, spans = [], {}, {}
        for start, stretch in self.known_stretches(words):
            steps = list(self.automaton.statistics(stretch))
            for i, (state, length) in enumerate(steps):
                for number, size in self.automaton.whole[state]:
                    if number < len(PHRASES) and length >= size:
                        phrases.append((start + i + 1 - size, self.labels[number]))
                longest = i + 1 == len(steps) or steps[i + 1][1] <= length
                for number, place in self.automaton.ends[state] if longest and length >= LEAST_RUN else ():
                    if number >= len(PHRASES):
                        size = self.sizes[number]
                        run = min(length, place + 1)
                        first, text_end, share = start + i + 1 - run, start + i + 1, run
                        chain_start = first
                        before = chains.get(number)
                        if before and 0 <= first - before[0] <= LONGEST_GAP and 0 <= place + 1 - run - before[1] <= LONGEST_GAP:
                            share += before[2]
                            chain_start = before[3]
                        elif before and before[0] == text_end and before[2] >= share:
                            continue
                        chains[number] = (text_end, place + 1, share, chain_start)
                        if share >= LEAST_COVERED * size:
                            spans[number, chain_start] = Span(chain_start, text_end, share, min(1.0, share / size), self.labels[number])
        return phrases, widest_spans(spans.values())


SCAN = ("doc_id long, n_words long, phrase_starts array<long>, phrase_labels array<string>, template_labels array<string>, "
        "template_starts array<long>, template_ends array<long>, score double")


def text_scanner(templates: Sequence[tuple[str, str]]) -> Callable:
    def scan_texts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        scanner = Scanner(templates)
        for batch in batches:
            for first, texts in text_slices(batch.column("text")):
                words, bounds = text_words(texts, PUNCTUATION)
                found = [scanner.scan(words[a:b]) for a, b in zip(bounds, bounds[1:])]
                numbers, names = pa.list_(pa.int64()), pa.list_(pa.string())
                columns = {
                    "n_words": pa.array(np.diff(bounds), pa.int64()),
                    "phrase_starts": pa.array([[at for at, _ in sorted(p)] for p, _ in found], numbers),
                    "phrase_labels": pa.array([[label for _, label in sorted(p)] for p, _ in found], names),
                    "template_labels": pa.array([[s.label for s in spans] for _, spans in found], names),
                    "template_starts": pa.array([[s.first_word for s in spans] for _, spans in found], numbers),
                    "template_ends": pa.array([[s.end_word for s in spans] for _, spans in found], numbers),
                    "score": pa.array([max((s.covered for s in spans), default=0.0) for _, spans in found], pa.float64())}
                yield pa.RecordBatch.from_arrays([batch.column("doc_id").slice(first, len(texts)), *columns.values()], names=["doc_id", *columns])

    return scan_texts


def scan_licences(docs: DataFrame, templates: Sequence[tuple[str, str]] = TEMPLATES) -> DataFrame:
    """For each row of `docs` (doc_id, text): its phrases and found templates in order, and the best covered share.

    `templates` are (label, notice or licence text). Template words run from `template_starts` up to
    `template_ends`. Words are runs of letters, digits and non-ASCII characters, A-Z in lower case. Null
    and empty texts have no words and no labels; an empty table gives an empty result.
    """
    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(text_scanner(templates), SCAN)


def document_licences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Licence phrases and notices of every row of `documents`."""
    found = scan_licences(read_table(spark, tables_dir, "documents"))
    listed = lambda labels: F.array_join(F.array_sort(F.array_distinct(labels)), ",")
    return found.select("doc_id", "n_words", F.size("phrase_starts").cast("long").alias("n_base"),
                        F.array_min("phrase_starts").alias("first_word"), F.array_max("phrase_starts").alias("last_word"),
                        listed(F.col("phrase_labels")).alias("base_labels"), listed(F.concat("phrase_labels", "template_labels")).alias("labels"), "score")
