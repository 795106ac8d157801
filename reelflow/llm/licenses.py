"""Licence notices and identifier tags in whole texts.

An Aho-Corasick automaton finds the words of every notice phrase and identifier tag in one pass over a
text's words. What follows a tag is a licence expression, such as ``MIT OR (GPL-2.0-only WITH
Classpath-exception-2.0)``; a shunting-yard parser turns it into postfix order and evaluates it. Each
licence restricts reuse to some degree from 0 (free) to 1 (all rights reserved): with ``AND`` the
stricter side holds, with ``OR`` the looser one, and a ``WITH`` exception halves its licence's degree.

Words are runs of a-z, 0-9 and characters beyond ASCII, after putting A-Z in lower case.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from reelflow.llm.common import read_table
from reelflow.session import ship_by_value

ship_by_value(__name__)

# Notice phrases, as words, and the label each one gives.
BASE_PHRASES = {
    "cc by": "cc-by",
    "general public license": "gpl",
    "all rights reserved": "reserved",
}
NOTICE_PHRASES = BASE_PHRASES | {
    "apache license": "apache",
    "mit license": "mit",
    "permission is hereby granted free of charge": "mit",
    "bsd license": "bsd",
    "redistribution and use in source and binary forms": "bsd",
    "isc license": "isc",
    "mozilla public license": "mpl",
    "eclipse public license": "epl",
    "lesser general public license": "lgpl",
    "affero general public license": "agpl",
    "cc0": "cc0",
    "public domain": "public-domain",
    "cc by sa": "cc-by-sa",
    "cc by nc": "cc-by-nc",
    "cc by nd": "cc-by-nd",
    "creative commons attribution": "cc-by",
    "creative commons attribution sharealike": "cc-by-sa",
    "creative commons attribution share alike": "cc-by-sa",
    "creative commons attribution noncommercial": "cc-by-nc",
    "creative commons attribution non commercial": "cc-by-nc",
    "creative commons attribution noderivatives": "cc-by-nd",
    "creative commons attribution noderivs": "cc-by-nd",
    "creative commons attribution no derivatives": "cc-by-nd",
    "creative commons zero": "cc0",
    "license mit": "mit",
    "licensed under mit": "mit",
    "license apache": "apache",
    "licensed under apache": "apache",
    "license bsd": "bsd",
    "license gpl": "gpl",
    "gnu gpl": "gpl",
    "gnu lgpl": "lgpl",
    "gnu agpl": "agpl",
    "boost software license": "bsl",
    "zlib license": "zlib",
    "free and unencumbered software released into the public domain": "unlicense",
}
# Tags that a licence expression follows on the same line.
TAG_PHRASES = ["spdx license identifier", "license expression"]
# How far each label, or an identifier that starts with it, restricts reuse.
RESTRICTION = {
    "public-domain": 0.0, "cc0": 0.0, "unlicense": 0.0, "bsl": 0.1, "zlib": 0.1, "mit": 0.1, "isc": 0.1, "bsd": 0.1, "apache": 0.1, "cc-by": 0.2, "mpl": 0.4,
    "epl": 0.4, "lgpl": 0.5, "cc-by-sa": 0.5, "gpl": 0.6, "agpl": 0.7, "cc-by-nc": 0.8, "cc-by-nd": 0.8,
    "reserved": 1.0,
}
UNKNOWN_RESTRICTION = 0.5

MATCHES = "array<struct<label: string, base: boolean, word: int>>"
EXPRESSIONS = "array<struct<word: int, expression: string, labels: array<string>, restriction: double>>"

# One byte table puts A-Z in lower case and every character that is in no word to a space.
_WORD_BYTES = bytes(b + 32 if 65 <= b <= 90 else b if b > 127 or chr(b).isalnum() else 32 for b in range(256))
_TOKEN = re.compile(r"[()]|[A-Za-z0-9][A-Za-z0-9.+:-]*")
_BINDS = {"or": 1, "and": 2, "with": 3}


@dataclass
class Terms:
    """The value of a licence expression: the labels in it and how far it restricts reuse."""

    labels: list[str]
    restriction: float


def label_of(identifier: str) -> str:
    """The longest known label that ``identifier`` equals or continues, else itself in lower case."""
    name = identifier.lower()
    known = [label for label in RESTRICTION if name == label or name.startswith((label + "-", label + "+"))]
    return max(known, key=len, default=name)


def is_prose(token: str) -> bool:
    """Whether a word is no licence identifier: those have capitals, digits or hyphens, or a label here."""
    return token.isalpha() and token.islower() and label_of(token) not in RESTRICTION


def to_postfix(text: str, start: int = 0, end: int | None = None) -> list[str]:
    """The longest valid expression from ``start`` on, in postfix order; empty if there is none.

    Operators are in lower case in the result. ``WITH`` binds tightest, then ``AND``, then ``OR``. Words
    after a complete expression are prose and end it; an unclosed bracket ends with the text.
    """
    out: list[str] = []
    held: list[str] = []
    want_name = True
    for found in _TOKEN.finditer(text, start, len(text) if end is None else end):
        token = found[0]
        operator = token.lower() if token.lower() in _BINDS else ""
        if want_name:
            if token == "(":
                held.append(token)
            elif token == ")" or operator or is_prose(token):
                break
            else:
                out.append(token)
                want_name = False
        elif operator:
            while held and held[-1] != "(" and _BINDS[held[-1]] >= _BINDS[operator]:
                out.append(held.pop())
            held.append(operator)
            want_name = True
        elif token == ")" and "(" in held:
            while held[-1] != "(":
                out.append(held.pop())
            held.pop()
        else:
            break
    if want_name:  # the last operator has no right side
        while held and held[-1] == "(":
            held.pop()
        if held:
            held.pop()
    return out + [op for op in reversed(held) if op != "("]


def evaluate(postfix: list[str]) -> Terms | None:
    stack: list[Terms] = []
    for token in postfix:
        if token not in _BINDS:
            label = label_of(token)
            stack.append(Terms([label], RESTRICTION.get(label, UNKNOWN_RESTRICTION)))
            continue
        right, left = stack.pop(), stack.pop()
        if token == "with":  # the right side names an exception, not a licence
            stack.append(Terms(left.labels, left.restriction / 2))
        else:
            choose = max if token == "and" else min
            stack.append(Terms(left.labels + right.labels, choose(left.restriction, right.restriction)))
    return stack.pop() if stack else None


def phrase_automaton():
    """Finds phrases, with a space on either side, in words joined by single spaces."""
    import ahocorasick
    automaton = ahocorasick.Automaton()
    for phrase in [*NOTICE_PHRASES, *TAG_PHRASES]:
        automaton.add_word(f" {phrase} ", phrase)
    automaton.make_automaton()
    return automaton


def scan_text(raw: bytes, automaton, tags: re.Pattern) -> tuple[int, list[dict], list[dict]]:
    """(number of words, phrase matches, evaluated expressions) of one text."""
    words = raw.translate(_WORD_BYTES).split()
    # One character per byte, so that the automaton reads it without decoding.
    line = f" {b' '.join(words).decode('latin-1')} "
    matches, tagged, word, seen = [], [], 0, 0
    for end, phrase in automaton.iter(line):
        word += line.count(" ", seen, end)
        seen = end
        start = word - phrase.count(" ") - 1
        if phrase in NOTICE_PHRASES:
            matches.append({"label": NOTICE_PHRASES[phrase], "base": phrase in BASE_PHRASES, "word": start})
        else:
            tagged.append(start)
    expressions = []
    if tagged:
        text = raw.decode("utf-8")
        for start, tag in zip(tagged, tags.finditer(text)):
            line_end = text.find("\n", tag.end())
            postfix = to_postfix(text, tag.end(), len(text) if line_end < 0 else line_end)
            value = evaluate(postfix)
            if value:
                expressions.append({"word": start, "expression": " ".join(postfix), "labels": value.labels,
                                    "restriction": value.restriction})
    return len(words), matches, expressions


def tag_pattern() -> re.Pattern:
    """The tags in the text itself: their words with other ASCII characters between, as whole words."""
    gap = r"[\x00-/:-@\[-`{-\x7f]+"
    return re.compile("(?<![0-9A-Za-z\x80-\U0010ffff])(?:" + "|".join(t.replace(" ", gap) for t in TAG_PHRASES)
                      + ")(?![0-9A-Za-z\x80-\U0010ffff])", re.IGNORECASE | re.ASCII)


def scan_licenses(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """Replaces the text by n_words, matches (phrases found) and expressions (evaluated tags).

    Every place counts, overlapping ones too. Positions are word numbers from 0. A null or empty text
    has no words. One row per input row; other columns stay, but those with the new names are replaced.
    """
    from pyspark.sql.pandas.types import to_arrow_schema
    added = ["n_words", "matches", "expressions"]
    docs = docs.drop(*(c for c in added if c != text_col))
    kept = [c for c in docs.columns if c != text_col]
    new = T.StructType.fromDDL(f"n_words long, matches {MATCHES}, expressions {EXPRESSIONS}")
    schema = T.StructType([*docs.select(*kept).schema.fields, *new.fields])
    kinds = to_arrow_schema(new)

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        automaton, tags = phrase_automaton(), tag_pattern()
        for batch in batches:
            found = [scan_text(text.as_py() or b"", automaton, tags)
                     for text in batch.column(text_col).cast(pa.binary())]
            columns = zip(*found) if found else ([], [], [])
            yield pa.RecordBatch.from_arrays(
                [*(batch.column(c) for c in kept), *(pa.array(list(v), f.type) for v, f in zip(columns, kinds))],
                names=[*kept, *added])

    return docs.mapInArrow(scan, schema)


def license_report(docs: DataFrame) -> DataFrame:
    """Per document: word count, places of the base phrases, labels, and the restriction score.

    The score is the strictest notice or expression in the text, 0 for a text without any.
    """
    scanned = scan_licenses(docs.select("doc_id", "text"))
    base = F.filter("matches", lambda m: m.base)
    places = F.transform(base, lambda m: m.word.cast("long"))
    joined = lambda labels: F.array_join(F.array_sort(F.array_distinct(labels)), ",")
    all_labels = F.concat(F.transform("matches", lambda m: m.label),
                          F.flatten(F.transform("expressions", lambda e: e.labels)))
    degree = F.create_map(*[F.lit(x) for pair in RESTRICTION.items() for x in pair])
    degrees = F.concat(F.transform("matches", lambda m: degree[m.label]),
                       F.transform("expressions", lambda e: e.restriction))
    return scanned.select(
        "doc_id", "n_words", F.size(base).cast("long").alias("n_base"), F.array_min(places).alias("first_word"),
        F.array_max(places).alias("last_word"), joined(F.transform(base, lambda m: m.label)).alias("base_labels"),
        joined(all_labels).alias("labels"), F.coalesce(F.array_max(degrees), F.lit(0.0)).alias("score"))


def scan_corpus(spark: SparkSession, data_dir: str) -> DataFrame:
    """The licence report of every document."""
    return license_report(read_table(spark, data_dir, "documents"))
