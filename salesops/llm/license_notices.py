"""License notices in documents, also where they are misspelled or slightly reworded.

A notice that may have k edits is cut into k + 1 seeds: whatever the edits are,
one seed stays as it is.  Texts are searched for the seeds, which is quick, and
only around a seed does the regex library look for the whole notice with at
most k edits, which gives its exact place and its number of errors.
"""

from __future__ import annotations

import functools
from collections.abc import Iterator, Mapping

import pyarrow as pa
import regex
from pyspark.sql import DataFrame

from salesops.llm.token_ids import chunks

#: Phrases that name a license, found word by word.
PHRASES = {"mit license": "mit", "apache license": "apache", "general public license": "gpl"}

#: Short notices of common licenses, found with a few edits.
NOTICES = {
    "released under the mit license": "mit",
    "permission is hereby granted free of charge to any person obtaining a copy of this software": "mit",
    "licensed under the apache license version 2": "apache",
    "you may not use this file except in compliance with the license": "apache",
    "licensed under the gnu general public license": "gpl",
    "this program is free software you can redistribute it and or modify it": "gpl",
    "licensed under the gnu lesser general public license": "lgpl",
    "licensed under the gnu affero general public license": "agpl",
    "redistribution and use in source and binary forms with or without modification": "bsd",
    "subject to the terms of the mozilla public license": "mpl",
    "permission to use copy modify and or distribute this software for any purpose": "isc",
    "this is free and unencumbered software released into the public domain": "unlicense",
    "licensed under cc by nc": "cc-by-nc",
    "licensed under cc by sa": "cc-by-sa",
    "licensed under cc by 4": "cc-by",
    "licensed under a creative commons attribution": "cc-by",
}

#: Digits, letters in lower case and bytes beyond ASCII; anything else separates words.
_WORDS = bytes(b if b >= 128 or chr(b).isalnum() else 32 for b in range(256)).lower()
_SPANS = "n_words long, phrases array<struct<label: string, word: long>>, notices array<struct<label: string, start: long, end: long, errors: int, score: double>>"


_PLACES = pa.list_(pa.struct([("label", pa.string()), ("word", pa.int64())]))
_FOUND = pa.list_(pa.struct([("label", pa.string()), ("start", pa.int64()), ("end", pa.int64()), ("errors", pa.int32()), ("score", pa.float64())]))


def seeds(notice: str, errors: int) -> list[tuple[int, str]]:
    """``notice`` cut into ``errors`` + 1 pieces of about one length, with their places."""
    bounds = [len(notice) * i // (errors + 1) for i in range(errors + 2)]
    return [(a, notice[a:b]) for a, b in zip(bounds, bounds[1:])]


class NoticeSearch:
    """Searches texts of words joined by single blanks for ``notices``, with an edit for every ``each`` characters."""

    def __init__(self, notices: Mapping[str, str], each: int = 12):
        self._notices = []
        for notice, label in notices.items():
            errors = len(notice) // each
            pattern = regex.compile(rf"(?be)\b(?:{regex.escape(notice, special_only=True)}){{e<={errors}}}\b")
            self._notices.append((notice, label, errors, pattern, [(at, s.encode()) for at, s in seeds(notice, errors)]))

    def _windows(self, text: bytes, notice: str, errors: int, pieces: list[tuple[int, bytes]]) -> list[list[int]]:
        """Stretches of ``text`` that hold every place of the notice with a seed left whole, put together where they meet."""
        found = []
        for at, seed in pieces:
            place = text.find(seed)
            while place >= 0:
                # A character of the notice is one byte; each edit can add a character of up to four.
                found.append((place - at - 4 * errors - 1, place - at + len(notice) + 4 * errors + 1))
                place = text.find(seed, place + 1)
        merged: list[list[int]] = []
        for start, end in sorted(found):
            if merged and start <= merged[-1][1]:
                merged[-1][1] = max(merged[-1][1], end)
            else:
                merged.append([max(0, start), end])
        return merged

    def __call__(self, text: bytes) -> list[tuple[str, int, int, int, float]]:
        """Label, first and last byte, errors and score of each notice found."""
        found = []
        for notice, label, errors, pattern, pieces in self._notices:
            for start, end in self._windows(text, notice, errors, pieces):
                window = text[start:end].decode("utf-8", "ignore")
                # Bytes of a character cut in two at the window's start are left out.
                shift = start + len(text[start:end]) - len(text[start:end].lstrip(bytes(range(128, 192))))
                for match in pattern.finditer(window):
                    wrong = sum(match.fuzzy_counts)
                    first, last = (shift + len(window[:x].encode()) for x in match.span())
                    found.append((label, first, last, wrong, 1 - wrong / len(notice)))
        return sorted(found, key=lambda f: (f[1], f[2], f[0], f[3]))


@functools.lru_cache(maxsize=4)
def _search(notices: tuple[tuple[str, str], ...]) -> NoticeSearch:
    return NoticeSearch(dict(notices))


def phrase_places(text: bytes, phrases: Mapping[str, str]) -> list[tuple[str, int]]:
    """Label and first word of each place where the words of a phrase follow each other in ``text``."""
    found = []
    for phrase, label in phrases.items():
        wanted = phrase.encode()
        place = text.find(wanted)
        while place >= 0:
            end = place + len(wanted)
            if (not place or text[place - 1] == 32) and (end == len(text) or text[end] == 32):
                found.append((label, text.count(b" ", 0, place)))
            place = text.find(wanted, place + 1)
    return sorted(found, key=lambda f: (f[1], f[0]))


def find_notices(docs: DataFrame, notices: Mapping[str, str] = NOTICES, phrases: Mapping[str, str] = PHRASES) -> DataFrame:
    """The license notices in every row of ``docs`` (doc_id, text).

    Returns doc_id, n_words, phrases (label and first word) and notices (label,
    first word, the word after the last, errors and score from 0 to 1).  Words
    are stretches of ASCII digits and letters, in lower case, and of characters
    beyond ASCII.  Null, empty and very long texts are searched whole, and rows
    one by one, so repeated rows and a null ``doc_id`` stay as they are; other
    columns are not used.
    """
    given = tuple(notices.items())

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        search = _search(given)
        for batch, texts in chunks(batches, "text"):
            sizes, places, spans = [], [], []
            for text in texts:
                words = text.encode("utf-8", "replace").translate(_WORDS).split()
                joined = b" ".join(words)
                sizes.append(len(words))
                places.append([dict(label=x, word=at) for x, at in phrase_places(joined, phrases)])
                spans.append([
                    dict(label=x, start=joined.count(b" ", 0, a), end=joined.count(b" ", 0, b) + 1, errors=wrong, score=score)
                    for x, a, b, wrong, score in search(joined)
                ])
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(sizes, pa.int64()), pa.array(places, _PLACES), pa.array(spans, _FOUND)],
                names=["doc_id", "n_words", "phrases", "notices"],
            )

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(find, f"doc_id {kind}, {_SPANS}")
