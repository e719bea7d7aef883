"""Finds license notices in texts: fixed phrases, and blocks that contain most of a template.

A template is a set of words. A block is as many consecutive words of a text as the template
has; it matches if it holds at least the given share of the template's words, among them those
that name the license. The search is exact. A matching block can miss only a few of a template's words, so of that many words and
one more it holds at least one: taking the ones that are rarest in the whole corpus lets most
texts go after one look (prefix filter). A text shorter than the needed words can't match
(length filter), and only blocks around a rare word are compared (positional filter).
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedlake.session import ship_package

#: Phrases that name a license by themselves, with the label that they give.
PHRASES = {"cc by": "cc-by", "general public license": "gpl", "all rights reserved": "reserved"}

#: Opening words of widespread license notices, by label.
TEMPLATES = {
    "apache": "licensed under the apache license version 2 0",
    "bsd": "redistribution and use in source and binary forms with or without modification are permitted",
    "cc": "this work is licensed under a creative commons attribution international license",
    "cc-nc": "licensed under cc by nc",
    "gnu": "this work is licensed under the gnu general public license version",
    "mit": "released under the mit license",
    "mit-grant": "permission is hereby granted free of charge to any person obtaining a copy of this software",
    "mpl": "this source code form is subject to the terms of the mozilla public license",
    "public-domain": "this is free and unencumbered software released into the public domain",
}

#: Words of a template that name its license; every matching block holds them.
NAMING_WORDS = {
    "apache": "apache", "bsd": "redistribution", "cc": "creative commons", "cc-nc": "cc by nc", "gnu": "gnu", "mit": "mit",
    "mit-grant": "permission granted", "mpl": "mozilla", "public-domain": "public domain",
}

#: ASCII letters to lower case, digits kept, every other ASCII character to a space.
_LETTERS = bytes(c + 32 if 65 <= c <= 90 else c if 48 <= c <= 57 or 97 <= c <= 122 or c >= 128 else 32 for c in range(256))


FOUND = pa.struct(
    {
        "n_words": pa.int64(),
        "phrases": pa.list_(pa.struct({"place": pa.int64(), "label": pa.string()})),
        "matches": pa.list_(pa.struct({"label": pa.string(), "share": pa.float64(), "start": pa.int64(), "end": pa.int64()})),
        "score": pa.float64(),
    }
)
FOUND_NAMES = [field.name for field in FOUND]


def license_words(text: bytes | None) -> list[bytes]:
    """Runs of letters, digits and non-ASCII characters, with A-Z in lower case."""
    return text.translate(_LETTERS).split() if text else []


def _texts(docs: DataFrame) -> DataFrame:
    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))


def word_frequencies(docs: DataFrame, words: frozenset[bytes]) -> dict[bytes, int]:
    """How often each of the given words occurs in all texts; the result has one entry a word."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found: Counter[bytes] = Counter()
        for batch in batches:
            for text in batch.column(1).cast(pa.binary()):
                found.update(filter(words.__contains__, license_words(text.as_py())))
        yield pa.RecordBatch.from_pydict({"word": pa.array(found.keys(), pa.binary()), "n": pa.array(found.values(), pa.int64())})

    rows = _texts(docs).mapInArrow(count, "word binary, n long").groupBy("word").agg(F.sum("n").alias("n")).collect()
    return {word: 0 for word in words} | {bytes(row.word): row.n for row in rows}


class TemplateIndex:
    """Templates with their rarest words as the key to them."""

    def __init__(self, templates: dict[str, str], frequencies: dict[bytes, int], percent: int):
        self.sets = {label: frozenset(text.encode().split()) for label, text in templates.items()}
        self.naming = {label: frozenset(NAMING_WORDS.get(label, "").encode().split()) & words for label, words in self.sets.items()}
        self.spans = {label: len(text.split()) for label, text in templates.items()}
        self.needed = {label: -(-len(words) * percent // 100) for label, words in self.sets.items()}
        self.prefixes: dict[bytes, list[str]] = {}
        for label, words in self.sets.items():
            rarest_first = sorted(words, key=lambda w: (frequencies.get(w, 0), w))
            for word in rarest_first[: len(words) - self.needed[label] + 1]:
                self.prefixes.setdefault(word, []).append(label)
        self.rare = frozenset(self.prefixes)

    def matches(self, words: list[bytes]) -> dict[str, list[tuple[float, int, int]]]:
        """By label, all matching blocks (share, start, end); overlapping ones are one, with their largest share."""
        if self.rare.isdisjoint(words):
            return {}
        places: dict[str, list[int]] = {}
        for place, word in enumerate(words):
            for label in self.prefixes.get(word, ()):
                places.setdefault(label, []).append(place)
        found = {}
        for label, at in places.items():
            if len(words) >= self.needed[label] and (blocks := self._blocks(words, label, at)):
                found[label] = blocks
        return found

    def _blocks(self, words: list[bytes], label: str, places: list[int]) -> list[tuple[float, int, int]]:
        template, span = self.sets[label], self.spans[label]
        found: list[tuple[float, int, int]] = []
        done = 0
        for place in places:
            first = max(done, place - span + 1, 0)
            inside = Counter(w for w in words[first : first + span - 1] if w in template)
            for start in range(first, place + 1):
                end = start + span
                if end <= len(words) and words[end - 1] in template:
                    inside[words[end - 1]] += 1
                if len(inside) >= self.needed[label] and self.naming[label] <= inside.keys():
                    share, begin = len(inside) / len(template), start
                    if found and start < found[-1][2]:
                        last = found.pop()
                        share, begin = max(share, last[0]), last[1]
                    found.append((share, begin, min(end, len(words))))
                if words[start] in template:
                    inside[words[start]] -= 1
                    if not inside[words[start]]:
                        del inside[words[start]]
            done = place + 1
        return found


def phrase_places(words: list[bytes], phrases: dict[bytes, str]) -> list[tuple[int, str]]:
    """Every place where the words of a phrase stand one after another, and the phrase's label."""
    joined = b" " + b" ".join(words) + b" "
    found = []
    for phrase, label in phrases.items():
        at = joined.find(b" " + phrase + b" ")
        counted = place = 0
        while at >= 0:
            place += joined.count(b" ", counted, at)
            counted = at
            found.append((place, label))
            at = joined.find(b" " + phrase + b" ", at + 1)
    return found


def scan_licenses(docs: DataFrame, templates: dict[str, str] = TEMPLATES, phrases: dict[str, str] = PHRASES, percent: int = 80) -> DataFrame:
    """License phrases and template matches of every whole text.

    docs needs doc_id and text; other columns are ignored. Returns for every row doc_id,
    n_words, phrases (place and label of each phrase found), matches (label, largest share of the
    template's words, start and end of every matching block, overlapping ones merged) and score, the
    largest share found (1 for a phrase, 0 if nothing was found). A null or empty
    text has no words and no matches; repeated rows are scanned once each.
    """
    ship_package(docs.sparkSession)
    vocabulary = frozenset(" ".join(templates.values()).encode().split())
    index = TemplateIndex(templates, word_frequencies(docs, vocabulary), percent)
    wanted = {phrase.encode(): label for phrase, label in phrases.items()}

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for text in batch.column(1).cast(pa.binary()):
                words = license_words(text.as_py())
                places = phrase_places(words, wanted)
                matches = index.matches(words)
                rows.append(
                    {
                        "n_words": len(words),
                        "phrases": [{"place": place, "label": label} for place, label in sorted(places)],
                        "matches": [{"label": label, "share": m[0], "start": m[1], "end": m[2]} for label, blocks in sorted(matches.items()) for m in blocks],
                        "score": 1.0 if places else max((m[0] for blocks in matches.values() for m in blocks), default=0.0),
                    }
                )
            found = pa.array(rows, FOUND)
            yield pa.RecordBatch.from_arrays([batch.column(0), *found.flatten()], names=["doc_id", *FOUND_NAMES])

    return _texts(docs).mapInArrow(
        scan,
        "doc_id long, n_words long, phrases array<struct<place long, label string>>, "
        "matches array<struct<label string, share double, start long, end long>>, score double",
    )
