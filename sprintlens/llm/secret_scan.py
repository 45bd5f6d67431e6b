"""Credentials in texts: a keyword automaton first, anchored expressions only near its hits.

Assignments are anchored at their keyword, access keys at their prefix. A run of
32 hexadecimal digits has no keyword, but always covers a character whose place
is a multiple of 32, so only those places are looked at. Tokens that carry a
checksum are reported only if it is right.
"""

from __future__ import annotations

import re
import string
from collections.abc import Callable
from zlib import crc32

import ahocorasick
from pyspark.sql import DataFrame

from sprintlens.llm.spans import Span, span_report

BASE_KINDS = ("assign", "access", "hex")
ADDED_KINDS = ("checked_token",)

KEYWORDS = ("password", "passwd", "secret", "token", "apikey", "api_key")
ASSIGNED = re.compile(r"""["']?\x20*+[:=]\x20*+["']?([A-Za-z0-9+/_.=-]++)""")
ACCESS = re.compile(r"AKIA[A-Z0-9]++")
#: Access tokens whose last six characters are the CRC-32 of the thirty before, in base 62.
CHECKED_PREFIXES = ("ghp_", "gho_", "ghu_", "ghs_", "ghr_")
CHECKED = re.compile(r"([A-Za-z0-9]{30})([A-Za-z0-9]{6})(?![A-Za-z0-9])")
BASE62 = string.digits + string.ascii_uppercase + string.ascii_lowercase
HEX = frozenset("0123456789abcdef")
HEX_RUN = re.compile(r"[0-9a-f]++")
LEAST_HEX, LEAST_VALUE, LEAST_ACCESS = 32, 8, 16
ASCII_LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def checksum(payload: str) -> str:
    """CRC-32 of a token's random part, as six digits in base 62."""
    value, digits = crc32(payload.encode()), ""
    for _ in range(6):
        value, digit = divmod(value, 62)
        digits = BASE62[digit] + digits
    return digits


def hex_runs(text: str) -> list[Span]:
    """Maximal runs of at least 32 lower-case hexadecimal digits."""
    spans, done = [], 0
    for place, char in enumerate(text[LEAST_HEX - 1 :: LEAST_HEX]):
        at = (place + 1) * LEAST_HEX - 1
        if char in HEX and at >= done:
            start = at
            while start > done and text[start - 1] in HEX:
                start -= 1
            done = HEX_RUN.match(text, at).end()
            if done - start >= LEAST_HEX:
                spans.append(("hex", start, done))
    return spans


def secret_finder() -> Callable[[str], list[Span]]:
    """A function that lists the credentials of a text."""
    keywords = ahocorasick.Automaton()
    for kind, words in {"assign": KEYWORDS, "access": ["akia"], "checked_token": CHECKED_PREFIXES}.items():
        for word in words:
            keywords.add_word(word, (kind, len(word)))
    keywords.make_automaton()

    def find(text: str) -> list[Span]:
        lower = text.lower()
        if len(lower) != len(text):
            lower = text.translate(ASCII_LOWER)
        spans = hex_runs(text)
        assigned = access = 0
        for last, (kind, length) in keywords.iter(lower):
            start = last + 1 - length
            if kind == "assign":
                if start >= assigned and text[start : last + 1].isascii() and (match := ASSIGNED.match(text, last + 1)):
                    assigned = match.end()
                    if len(match[1]) >= LEAST_VALUE:
                        spans.append((kind, start, assigned))
            elif kind == "access":
                if start >= access and (match := ACCESS.match(text, start)):
                    access = match.end()
                    if access - start >= LEAST_ACCESS:
                        spans.append((kind, start, access))
            elif text.startswith(CHECKED_PREFIXES, start) and (match := CHECKED.match(text, last + 1)):
                if checksum(match[1]) == match[2]:
                    spans.append((kind, start, match.end()))
        return spans

    return find


def find_secrets(documents: DataFrame) -> DataFrame:
    """Counts, digest and list of the credentials in every text; see ``span_report``."""
    return span_report(documents, secret_finder, BASE_KINDS, ADDED_KINDS)
