"""Scanning texts for secrets.

One pass of an Aho-Corasick automaton finds the words and prefixes that secrets come with.  Only there
are regular expressions tried, anchored at the hit.  Tokens that carry a checksum count only if it holds.
Long hexadecimal strings have no keyword and are found by their own pattern.
"""

from __future__ import annotations

import re
import string
import zlib
from functools import cache

import ahocorasick
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf

#: Kinds in the order in which spans with the same start are listed.
KINDS = ("assign", "access", "hex", "token")

ASSIGN = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.ASCII | re.IGNORECASE)
ACCESS = re.compile(r"AKIA[A-Z0-9]+")
HEX = re.compile(r"[0-9a-f]{32,}")
#: Prefix, 30 random characters and 6 characters of checksum.
CHECKED = re.compile(r"((?:gh[opusr]|npm)_)([A-Za-z0-9]{30})([A-Za-z0-9]{6})(?![A-Za-z0-9])")

KEYWORDS = {
    **dict.fromkeys(("password", "passwd", "secret", "token", "api_key", "apikey"), "assign"),
    "akia": "access",
    **dict.fromkeys(("gho_", "ghp_", "ghu_", "ghs_", "ghr_", "npm_"), "token"),
}
_LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)
_BASE62 = string.digits + string.ascii_uppercase + string.ascii_lowercase


def base62_crc(text: str) -> str:
    """The CRC-32 of a text in six base-62 digits, as tokens with a built-in checksum carry it."""
    value, digits = zlib.crc32(text.encode()), ""
    for _ in range(6):
        value, digit = divmod(value, 62)
        digits = _BASE62[digit] + digits
    return digits


@cache
def _keywords() -> ahocorasick.Automaton:
    automaton = ahocorasick.Automaton()
    for word, kind in KEYWORDS.items():
        automaton.add_word(word, (len(word), kind))
    automaton.make_automaton()
    return automaton


def _kept(kind: str, match: re.Match) -> bool:
    if kind == "assign":
        return len(match[2]) >= 8
    if kind == "access":
        return len(match[0]) >= 16
    return base62_crc(match[2]) == match[3]


def find(text: str | None) -> list[tuple[str, int, int]]:
    """Kind, start and end of each secret in code points, by start and then kind.

    Matches of one kind don't overlap: the leftmost counts, and a match that is too short or fails its
    checksum still uses up its characters.  Null and empty texts have none.
    """
    text = text or ""
    patterns = {"assign": ASSIGN, "access": ACCESS, "token": CHECKED}
    free = dict.fromkeys(patterns, 0)
    spans = [("hex", *match.span()) for match in HEX.finditer(text)]
    lower = text.lower()
    if len(lower) != len(text):  # a letter such as U+0130 becomes two, which would shift the positions
        lower = text.translate(_LOWER)
    hits = sorted((end + 1 - length, kind) for end, (length, kind) in _keywords().iter(lower))
    for start, kind in hits:
        if start >= free[kind] and (match := patterns[kind].match(text, start)):
            free[kind] = match.end()
            if _kept(kind, match):
                spans.append((kind, *match.span()))
    return sorted(spans, key=lambda span: (span[1], KINDS.index(span[0])))


def mask(text: str | None, spans: list[tuple[str, int, int]]) -> str | None:
    """The text with each run of characters in a span replaced by ``[SECRET]``."""
    if not spans:
        return text
    parts, done = [], 0
    for _, start, end in spans:
        if start >= done:
            parts += [text[done:start], "[SECRET]"]
        done = max(done, end)
    return "".join([*parts, text[done:]])


def spans(text: str | Column) -> Column:
    """The secrets of a text column: an array of structs of kind, start and end in code points."""

    @arrow_udf("array<struct<kind:string,start:int,end:int>>")
    def found(texts: pa.Array) -> pa.Array:
        kind = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32())]))
        return pa.array([[dict(zip(("kind", "start", "end"), span)) for span in find(text)] for text in texts.to_pylist()], kind)

    return found(text)


def masked(text: str | Column) -> Column:
    """The text column without its secrets; texts that have none, and null, stay as they are."""

    @arrow_udf("string")
    def clean(texts: pa.Array) -> pa.Array:
        return pa.array([mask(text, find(text)) for text in texts.to_pylist()], pa.string())

    return clean(text)
