"""License notices in documents, found although words are misspelt, missing or added.

A notice that may have k errors is cut into k + 1 pieces: one of them must stand in the text unchanged.  An automaton
finds the pieces of all notices in one pass; around each, the ``regex`` library matches the whole notice with at most k
errors.
"""

from __future__ import annotations

from bisect import bisect_right
from functools import cache

import ahocorasick
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession

from salesflow.llm import tables
from salesflow.llm.textarrays import LOWER, byte_set, find_words, join_words, text_bytes

#: Phrases that name a license by themselves and must stand there exactly.
PHRASES = {
    "gnu general public license": "gpl",
    "apache license": "apache",
    "cc by": "cc-by",
    "mit license": "mit",
}

#: Notices that may have errors.
NOTICES = {
    "licensed under the apache license version": "apache",
    "licensed under the gnu general public license version": "gpl",
    "licensed under the gnu lesser general public license": "lgpl",
    "released under the mit license": "mit",
    "permission is hereby granted free of charge to any person obtaining a copy": "mit",
    "redistribution and use in source and binary forms with or without modification": "bsd",
    "subject to the terms of the mozilla public license": "mpl",
    "licensed under a creative commons attribution": "cc-by",
    "this is free and unencumbered software released into the public domain": "unlicense",
}

#: A notice may have one error for so many characters.
CHARS_PER_ERROR = 12

#: Digits, a-z and all that is not ASCII, after A-Z became a-z.
WORD = byte_set(bytes(range(0x30, 0x3A)) + bytes(range(0x61, 0x7B)) + bytes(range(0x80, 0x100)))

FOUND = (
    "n_words long, n_base long, first_word long, last_word long, base_labels string, labels string, score double, "
    "spans array<struct<label: string, first_word: long, last_word: long, errors: long>>"
)


@cache
def _searcher() -> tuple[ahocorasick.Automaton, dict[str, regex.Pattern]]:
    """The automaton of all phrases and pieces, each with its notice and its place there, and a pattern per notice."""
    pieces: dict[str, list[tuple[str, int]]] = {f" {x} ": [(x, -1)] for x in PHRASES}
    patterns = {}
    for notice in NOTICES:
        errors = len(notice) // CHARS_PER_ERROR
        patterns[notice] = regex.compile(f"(?b)(?:{regex.escape(notice, literal_spaces=True)}){{e<={errors}}}")
        cuts = [len(notice) * k // (errors + 1) for k in range(errors + 2)]
        for a, b in zip(cuts, cuts[1:], strict=False):
            pieces.setdefault(notice[a:b], []).append((notice, a))
    automaton = ahocorasick.Automaton()
    for piece, uses in pieces.items():
        automaton.add_word(piece, (len(piece), uses))
    automaton.make_automaton()
    return automaton, patterns


def find_notices(text: str) -> tuple[list[tuple[str, int]], list[tuple[str, int, int, int]]]:
    """Phrases and notices in a text of lower-case words, with one space before and after each.

    Phrases are (phrase, start); notices (notice, start, end, errors), each place once.
    """
    automaton, patterns = _searcher()
    phrases, notices, searched = [], [], {}
    for end, (length, uses) in automaton.iter(text):
        for found, at in uses:
            start = end + 1 - length
            if at < 0:
                phrases.append((found, start + 1))
                continue
            done = searched.get(found, 0)
            if start < done:
                continue  # within a notice that was found already
            errors = len(found) // CHARS_PER_ERROR
            begin = start - at
            match = patterns[found].search(text, max(begin - errors, done), begin + len(found) + errors)
            if match:
                notices.append((found, match.start(), match.end(), sum(match.fuzzy_counts)))
                searched[found] = match.end()
    return phrases, notices


def _scan(column: pa.Array) -> dict[str, list]:
    data, offsets = text_bytes(column)
    data = LOWER[data]
    words = find_words(data, offsets, WORD)
    texts = join_words(data, words, words.ends > 0).to_pylist()
    result: dict[str, list] = {name: [] for name in ("n_base", "first_word", "last_word", "base_labels", "labels", "score", "spans")}
    for text in texts:
        text = f" {text} "
        phrases, notices = find_notices(text)
        spaces = [m.start() for m in regex.finditer(" ", text)] if phrases or notices else []
        places = [bisect_right(spaces, at) - 1 for _, at in phrases]
        base = {PHRASES[x] for x, _ in phrases}
        spans = [
            {"label": NOTICES[x], "first_word": bisect_right(spaces, a) - 1, "last_word": bisect_right(spaces, b - 1) - 1, "errors": e}
            for x, a, b, e in notices
        ]
        result["n_base"].append(len(phrases))
        result["first_word"].append(min(places, default=None))
        result["last_word"].append(max(places, default=None))
        result["base_labels"].append(",".join(sorted(base)))
        result["labels"].append(",".join(sorted(base | {x["label"] for x in spans})))
        result["score"].append(1.0 if base else max((1 - e / len(x) for x, _, _, e in notices), default=0.0))
        result["spans"].append(spans)
    return result | {"n_words": words.first[1:] - words.first[:-1]}


def scan_licenses(docs: DataFrame, text: str = "text", keep: list[str] | None = None) -> DataFrame:
    """Add the licenses that each text names, where, and how surely.

    ``n_base`` counts the places of exact phrases, ``first_word`` and ``last_word`` are the first and last of them (null
    if none), ``spans`` holds the notices found with errors allowed.  ``score`` is 1 for an exact phrase, else what
    share of the best notice is right.  A null or empty text has no words and no labels; repeated rows are scanned
    each.  Input columns named like a new one are replaced.
    """
    return tables.annotated(docs, lambda batch: _scan(batch.column(text)), FOUND, text, keep)


def document_licenses(spark: SparkSession, folder: str) -> DataFrame:
    """The license labels of every document."""
    docs = tables.read_table(spark, folder, "documents").select("doc_id", "text")
    return scan_licenses(docs, keep=["doc_id"])
