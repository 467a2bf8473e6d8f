"""Licence passages in texts, found with a suffix automaton over words.

The automaton holds every run of words that occurs in the templates. Reading a
text word by word, it knows at each place the longest run ending there that a
template holds too. Long matches that follow each other closely, in the order in
which the template has them, form a span, and a span that covers enough of the template gives the
text its label. Where spans of several templates overlap, the one with the most
matched words counts, as licences share much of their wording. A text is read once, whatever the number of templates.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass, field

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Phrases that name a licence by themselves, and its label.
PHRASES = (
    ("under the mit license", "mit"),
    ("apache license version 2", "apache-2"),
    ("cc by nc", "cc-by-nc"),
)

# Passages by which well-known licences are recognised, and their labels.
TEMPLATES = (
    ("released under the mit license", "mit"),
    ("permission is hereby granted free of charge to any person obtaining a copy of this software and associated "
     "documentation files the software to deal in the software without restriction", "mit"),
    ("licensed under the apache license version 2 0", "apache-2"),
    ("you may not use this file except in compliance with the license you may obtain a copy of the license at", "apache-2"),
    ("licensed under cc by nc 4 0", "cc-by-nc"),
    ("licensed under a creative commons attribution noncommercial 4 0 international license", "cc-by-nc"),
    ("licensed under a creative commons attribution 4 0 international license", "cc-by"),
    ("this work is licensed under the gnu general public license version 3", "gpl"),
    ("it under the terms of the gnu general public license as published by the free software foundation", "gpl"),
    ("it under the terms of the gnu lesser general public license as published by the free software foundation", "lgpl"),
    ("it under the terms of the gnu affero general public license as published by the free software foundation", "agpl"),
    ("this work is licensed under the gnu affero general public license version 3", "agpl"),
    ("this work is licensed under the gnu lesser general public license version 3", "lgpl"),
    ("licensed under a creative commons attribution sharealike 4 0 international license", "cc-by-sa"),
    ("licensed under a creative commons attribution noderivatives 4 0 international license", "cc-by-nd"),
    ("licensed under a creative commons attribution noncommercial sharealike 4 0 international license", "cc-by-nc-sa"),
    ("licensed under a creative commons attribution noncommercial noderivatives 4 0 international license", "cc-by-nc-nd"),
    ("permission to use copy modify and or distribute this software for any purpose with or without fee is hereby granted "
     "provided that the above copyright notice and this permission notice appear in all copies", "isc"),
    ("permission to use copy modify and or distribute this software for any purpose with or without fee is hereby granted "
     "the software is provided as is and the author disclaims all warranties", "0bsd"),
    ("this is free and unencumbered software released into the public domain", "unlicense"),
    ("redistribution and use in source and binary forms with or without modification are permitted provided that "
     "the following conditions are met", "bsd"),
    ("this source code form is subject to the terms of the mozilla public license v 2 0", "mpl-2"),
    ("made available under the terms of the eclipse public license 2 0", "epl-2"),
    ("licensed under the bsd 3 clause license", "bsd"),
    ("licensed under the bsd 2 clause license", "bsd"),
    ("licensed under the gnu gpl v3", "gpl"),
    ("spdx license identifier mit", "mit"),
    ("spdx license identifier apache 2 0", "apache-2"),
    ("spdx license identifier gpl 2 0", "gpl"),
    ("spdx license identifier gpl 3 0", "gpl"),
    ("spdx license identifier lgpl 3 0", "lgpl"),
    ("spdx license identifier agpl 3 0", "agpl"),
    ("spdx license identifier bsd 2 clause", "bsd"),
    ("spdx license identifier bsd 3 clause", "bsd"),
    ("spdx license identifier mpl 2 0", "mpl-2"),
    ("spdx license identifier epl 2 0", "epl-2"),
    ("spdx license identifier isc", "isc"),
)

# ASCII characters other than letters and digits end a word.
TO_WORDS = bytes(b if b >= 128 or chr(b).isalnum() else 32 for b in range(256))


def words_of(text: str | None) -> list[bytes]:
    """Words of a text with A-Z lower-cased; other alphabets count as letters."""
    return (text or "").encode("utf-8", "replace").lower().translate(TO_WORDS).split()


@dataclass
class Automaton:
    """Generalised suffix automaton over numbered words."""

    following: list[dict[int, int]] = field(default_factory=lambda: [{}])
    link: list[int] = field(default_factory=lambda: [-1])
    length: list[int] = field(default_factory=lambda: [0])
    templates: list[int] = field(default_factory=lambda: [0])

    def _state(self, length: int, following: dict[int, int], link: int) -> int:
        for column, value in ((self.following, following), (self.link, link), (self.length, length), (self.templates, 0)):
            column.append(value)
        return len(self.link) - 1

    def _split(self, state: int, word: int) -> int:
        """The state for ``word`` after ``state`` that holds no longer runs."""
        old = self.following[state][word]
        if self.length[old] == self.length[state] + 1:
            return old
        new = self._state(self.length[state] + 1, dict(self.following[old]), self.link[old])
        self.templates[new] = self.templates[old]
        self.link[old] = new
        while state >= 0 and self.following[state].get(word) == old:
            self.following[state][word] = new
            state = self.link[state]
        return new

    def add(self, words: list[int], template: int) -> None:
        """Add all runs of ``words``, as found in template number ``template``."""
        last = 0
        for word in words:
            if word in self.following[last]:
                last = self._split(last, word)
            else:
                new, state = self._state(self.length[last] + 1, {}, 0), last
                while state >= 0 and word not in self.following[state]:
                    self.following[state][word] = new
                    state = self.link[state]
                if state >= 0:
                    self.link[new] = self._split(state, word)
                last = new
            state = last
            while state > 0 and not self.templates[state] >> template & 1:
                self.templates[state] |= 1 << template
                state = self.link[state]


def _place(words: list[int], run: list[int], start: int) -> int | None:
    """Where ``run`` first stands in ``words`` from ``start`` on."""
    return next((k for k in range(start, len(words) - len(run) + 1) if words[k : k + len(run)] == run), None)


class LicenceFinder:
    """Finds phrases and template spans in texts."""

    def __init__(self, phrases=PHRASES, templates=TEMPLATES, least_words: int = 3, gap: int = 3, least_cover: float = 0.75) -> None:
        self.numbers: dict[bytes, int] = {}
        number = lambda text: [self.numbers.setdefault(word, len(self.numbers) + 1) for word in words_of(text)]
        self.templates = [(number(text), label) for text, label in templates]
        self.phrases: dict[int, list[tuple[list[int], str]]] = {}
        self.automaton = Automaton()
        for k, (words, _) in enumerate(self.templates):
            self.automaton.add(words, k)
        for k, (text, label) in enumerate(phrases, len(self.templates)):
            words = number(text)
            self.phrases.setdefault(words[-1], []).append((words, label))
            self.automaton.add(words, k)
        self.least_words, self.gap, self.least_cover = least_words, gap, least_cover

    def find(self, text: str | None) -> dict:
        """Phrases and spans of one text.

        ``places``: (first word, label) of every phrase. ``spans``: (first word, end
        word, label, share of the template covered). Words count from 0.
        """
        numbers = list(map(self.numbers.get, words_of(text)))
        following, link, longest = self.automaton.following, self.automaton.link, self.automaton.length
        state = length = 0
        places, matches = [], []
        for at, word in enumerate(numbers):
            if word is None:
                if length >= self.least_words:
                    matches.append((at - length, at, state))
                state = length = 0
                continue
            if word not in following[state]:
                if length >= self.least_words:
                    matches.append((at - length, at, state))
                while state > 0 and word not in following[state]:
                    state = link[state]
                    length = longest[state]
            if word in following[state]:
                state, length = following[state][word], length + 1
            for phrase, label in self.phrases.get(word, ()):
                if length >= len(phrase) and numbers[at + 1 - len(phrase) : at + 1] == phrase:
                    places.append((at + 1 - len(phrase), label))
        if length >= self.least_words:
            matches.append((len(numbers) - length, len(numbers), state))
        return {"n_words": len(numbers), "places": places, "spans": self._spans(numbers, matches)}

    def _spans(self, numbers: list[int | None], matches: list[tuple[int, int, int]]) -> list[tuple[int, int, str, float]]:
        """Chains of matches in one template, in its order, that cover enough of it, without those that
        overlap a chain of another licence with more matched words."""
        spans = []
        for k, (words, label) in enumerate(self.templates if matches else ()):
            start = end = covered = reached = None
            chains = []
            for a, b, state in matches:
                if not self.automaton.templates[state] >> k & 1:
                    continue
                # Each word of the template counts once, so a chain goes on behind what it has reached.
                more = numbers[max(a, end) : b] if end is not None and a <= end + self.gap else None
                place = _place(words, more, reached) if more else None
                if place is not None:
                    covered, end, reached = covered + len(more), b, place + len(more)
                else:
                    chains.append((start, end, covered))
                    start, end, covered, reached = a, b, b - a, _place(words, numbers[a:b], 0) + b - a
            for start, end, covered in [*chains, (start, end, covered)]:
                if covered is not None and covered > self.least_cover * len(words):
                    spans.append((covered, covered / len(words), start, end, label))
        kept = []
        for covered, share, start, end, label in sorted(spans, key=lambda x: (-x[0], -x[1], x[2:])):
            if all(end <= a or b <= start or label == other for a, b, other, _ in kept):
                kept.append((start, end, label, min(1.0, share)))
        return sorted(kept)


def scan_licences(docs: DataFrame, phrases=PHRASES, templates=TEMPLATES) -> DataFrame:
    """Licence phrases and template spans of every whole text.

    Returns ``doc_id``, ``n_words``, ``places`` (array of first word and label) and
    ``spans`` (array of first word, end word, label and share of the template).
    Null and empty texts have no words and empty arrays; repeated rows repeat.
    """

    def apply(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        finder = LicenceFinder(phrases, templates)
        place = pa.struct([("word", pa.int64()), ("label", pa.string())])
        span = pa.struct([("word", pa.int64()), ("end", pa.int64()), ("label", pa.string()), ("share", pa.float64())])
        for batch in batches:
            found = [finder.find(text.as_py()) for text in batch.column("text")]
            named = lambda key, kind: pa.array([[dict(zip(kind.names, x)) for x in f[key]] for f in found], pa.list_(kind))
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array([f["n_words"] for f in found], pa.int64()), named("places", place), named("spans", span)],
                names=["doc_id", "n_words", "places", "spans"],
            )

    schema = (
        "doc_id long, n_words long, places array<struct<word: long, label: string>>, "
        "spans array<struct<word: long, end: long, label: string, share: double>>"
    )
    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(apply, schema)
