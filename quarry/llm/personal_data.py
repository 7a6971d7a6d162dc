"""Personal data in documents: anchors found by Aho-Corasick, boundaries by parsers.

One pass of the automaton over a text finds the characters that personal data can't
do without: at-signs, plus signs, digits, schemes and words such as "password".
A parser per kind then expands each anchor to the whole span and checks it. Spans
of one kind never overlap; a span that fails its check is dropped.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import ahocorasick
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegerType, StringType, StructField, StructType

from quarry.sources.tables import read_table

KINDS = ["email", "ip", "card", "phone", "address", "account"]
CUES = ["password", "passwd", "token", "secret", "api_key", "apikey", "iban", "account"]

_LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
_DIGITS = frozenset("0123456789")
_DOMAIN = re.compile(r"@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
_IP = re.compile(r"[0-9]+\.[0-9]+\.[0-9]+\.[0-9]+")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
# A web address with a user name, and the value that follows an identifier's name.
_USER_URL = re.compile(r"://[^\s/@<>\"']+@[^\s<>\"']+")
_VALUE = re.compile(r"[\"']?[ \t]{0,8}(?:number|no\.?)?[ \t]{0,8}[:=][ \t]{0,8}[\"']?([A-Za-z0-9_+/.-]{8,})")


def _luhn(digits: str) -> bool:
    total = 0
    for i, d in enumerate(reversed(digits)):
        n = int(d) * (1 + i % 2)
        total += n - 9 if n > 9 else n
    return total % 10 == 0


def _automaton() -> ahocorasick.Automaton:
    found = ahocorasick.Automaton()
    for mark in ["@", "+", "://", *_DIGITS]:
        found.add_word(mark, mark)
    for cue in CUES:
        for form in (cue, cue.capitalize(), cue.upper()):
            found.add_word(form, form)
    found.make_automaton()
    return found


def find_spans(text: str, anchors: ahocorasick.Automaton) -> list[tuple[int, str, int]]:
    """(start, kind, end) of every span, by start and then in the order of KINDS."""
    spans = []
    done = dict.fromkeys(KINDS, 0)      # where the search of each kind goes on

    def add(kind: str, start: int, end: int, valid: bool) -> None:
        done[kind] = end
        if valid:
            spans.append((start, kind, end))

    for last, mark in anchors.iter(text):
        at = last - len(mark) + 1
        if mark in _DIGITS:
            if at >= done["card"] and (m := _CARD.match(text, at)):
                digits = m[0].replace(" ", "").replace("-", "")
                add("card", at, m.end(), 14 <= len(digits) <= 19 and _luhn(digits))
            if at >= done["ip"] and (at == 0 or text[at - 1] not in _DIGITS) and (
                    m := _IP.match(text, at)):
                add("ip", at, m.end(), all(len(p) < 4 and int(p or 0) < 256
                                           for p in (x.lstrip("0") for x in m[0].split("."))))
        elif mark == "@":
            start = at
            while start > done["email"] and text[start - 1] in _LOCAL:
                start -= 1
            if start < at and (m := _DOMAIN.match(text, at)):
                add("email", start, m.end(), True)
        elif mark == "+":
            if at >= done["phone"] and (m := _PHONE.match(text, at)):
                add("phone", at, m.end(), 10 <= sum(c in _DIGITS for c in m[0]) <= 15)
        elif mark == "://":
            start = at
            while start > done["address"] and text[start - 1].isalpha() and at - start < 12:
                start -= 1
            if start < at and (m := _USER_URL.match(text, at)):
                add("address", start, m.end(), True)
        elif last + 1 >= done["account"] and (m := _VALUE.match(text, last + 1)):
            add("account", m.start(1), m.end(1), any(c in _DIGITS for c in m[1]))
    return sorted(spans, key=lambda s: (s[0], KINDS.index(s[1])))


@F.pandas_udf(ArrayType(StructType([StructField("kind", StringType()),
                                    StructField("start", IntegerType()),
                                    StructField("end", IntegerType())])))
def personal_spans(texts: Iterator[pd.Series]) -> Iterator[pd.Series]:
    """The spans of each text, in code points, end exclusive; none for null."""
    anchors = _automaton()
    for batch in texts:
        yield pd.Series([[{"kind": k, "start": s, "end": e} for s, k, e in find_spans(t or "", anchors)]
                         for t in batch], dtype=object)


@F.pandas_udf(StringType())
def redacted(texts: Iterator[pd.Series]) -> Iterator[pd.Series]:
    """Each text with its spans replaced by the name of their kind, e.g. [EMAIL].

    Overlapping spans become one, named after the first. A null text stays null.
    """
    anchors = _automaton()

    def replaced(text: str | None) -> str | None:
        if text is None:
            return None
        parts, end = [], 0
        for start, kind, stop in find_spans(text, anchors):
            if start >= end:
                parts += [text[end:start], f"[{kind.upper()}]"]
            end = max(end, stop)
        return "".join(parts) + text[end:]
    for batch in texts:
        yield pd.Series([replaced(t) for t in batch], dtype=object)


def _listed(spans: Column) -> Column:
    return F.array_join(F.transform(spans, lambda x: F.concat_ws(":", x.kind, x.start, x.end)), ",")


def document_personal_data(spark: SparkSession, base_dir: str) -> DataFrame:
    """Counts and positions of the personal data in every document."""
    docs = read_table(spark, base_dir, "documents", ["doc_id", "text"])
    found = docs.select("doc_id", personal_spans("text").alias("found"))
    base = KINDS[:4]

    def count(kind: str) -> Column:
        return F.size(F.filter("found", lambda x: x.kind == kind)).cast("long").alias(f"n_{kind}")
    return found.select(
        "doc_id", *[count(k) for k in base],
        F.sha2(_listed(F.filter("found", lambda x: x.kind.isin(base))), 256).alias("base_sha256"),
        _listed(F.col("found")).alias("spans"))
