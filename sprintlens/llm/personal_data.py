"""Personal data in texts: an Aho-Corasick automaton finds anchors, parsers expand them.

Anchors are at-signs, plus signs, digits, URL schemes and account cues. From an
anchor a small parser reads the longest candidate around it and checks it:
lengths, number ranges, Luhn digits of cards and mod-97 digits of bank accounts.
A parser goes on behind what it has read, so long runs cost linear time.
"""

from __future__ import annotations

import re
from collections.abc import Callable

import ahocorasick
from pyspark.sql import Column, DataFrame

from sprintlens.llm.spans import Span, masked, span_report

BASE_KINDS = ("email", "ip", "card", "phone")
ADDED_KINDS = ("login_url", "bank_account")

LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
DOMAIN = re.compile(r"@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++")
DIGITS = re.compile(r"[0-9]++")
IP = re.compile(r"[0-9]++(?:\.[0-9]++){3}")
CARD = re.compile(r"[0-9](?:[ -]?[0-9])++")
PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
LOGIN = re.compile(r"://[^\s/@:]++(?::[^\s/@]*+)?@[A-Za-z0-9.-]++")
#: Marks and words such as "number" or "no." may stand between a cue and the account.
ACCOUNT = re.compile(
    r"[:#. ]{0,3}(?:\b(?i:numbers?|no|nr|num|code|is)\b[:#. ]{0,3}){0,3}([A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]){11,30})"
)
#: Characters of an account by country; others may have any number from 15 to 34.
ACCOUNT_LENGTHS = {
    country: length
    for length, countries in {
        15: "NO", 16: "BE", 18: "DK FI FO FK GL NL SD", 19: "MK SI", 20: "AT BA EE KZ LT LU MN XK", 21: "CH HR LI LV",
        22: "BG BH CR DE GB GE IE ME RS VA", 23: "AE GI IL IQ OM SO TL", 24: "AD CZ ES MD PK RO SA SE SK TN VG",
        25: "LY PT ST", 26: "IS TR", 27: "BI DJ FR GR IT MC MR SM", 28: "AL AZ BY CY DO GT HN HU LB NI PL SV",
        29: "BR EG PS QA UA", 30: "JO KW MU", 31: "MT SC", 32: "LC", 33: "RU",
    }.items()
    for country in countries.split()
}
SCHEMES = ("http", "https", "ftp", "ssh")
ACCOUNT_CUES = ("IBAN", "iban", "Iban", "account", "Account", "ACCOUNT")


def luhn(digits: str) -> bool:
    """True if the check digit of a card number is right."""
    doubled = (sum(divmod(2 * int(digit), 10)) for digit in digits[-2::-2])
    return (sum(map(int, digits[-1::-2])) + sum(doubled)) % 10 == 0


def small_parts(address: str) -> bool:
    """True if every part of a dotted address is at most 255."""
    parts = (part.lstrip("0") for part in address.split("."))
    return all(len(part) <= 3 and int(part or 0) <= 255 for part in parts)


def valid_account(account: str) -> bool:
    """True if the mod-97 check of an international bank account number holds."""
    plain = account.replace(" ", "")
    return int("".join(str(int(char, 36)) for char in plain[4:] + plain[:4])) % 97 == 1


def account_end(text: str, start: int, end: int) -> int | None:
    """Where the account at ``start`` ends, if one does: at the end of a word, with its country's length and right digits.

    Capitals and digits up to ``end`` may belong to it or to the words behind it.
    """
    for stop in range(end, start, -1):
        if text[stop - 1] == " " or text[stop : stop + 1].isalnum() or text[stop : stop + 1] == "_":
            continue
        size = stop - start - text.count(" ", start, stop)
        if size < 15:
            return None
        if size == ACCOUNT_LENGTHS.get(text[start : start + 2], size) and valid_account(text[start:stop]):
            return stop
    return None


def personal_data_finder() -> Callable[[str], list[Span]]:
    """A function that lists the personal data of a text."""
    anchors = ahocorasick.Automaton()
    for kind, cues in {"number": "0123456789", "email": "@", "phone": "+", "url": ["://"], "account": ACCOUNT_CUES}.items():
        for cue in cues:
            anchors.add_word(cue, kind)
    anchors.make_automaton()

    def find(text: str) -> list[Span]:
        spans: list[Span] = []
        email_done = ip_done = card_done = 0
        for at, anchor in anchors.iter(text):
            if anchor == "number":
                if at >= card_done:
                    if match := CARD.match(text, at):
                        digits = match[0].replace(" ", "").replace("-", "")
                        if 12 <= len(digits) <= 19 and luhn(digits):
                            spans.append(("card", at, match.end()))
                    card_done = match.end() if match else at + 1
                if at >= ip_done:
                    if match := IP.match(text, at):
                        if small_parts(match[0]):
                            spans.append(("ip", at, match.end()))
                    ip_done = (match or DIGITS.match(text, at)).end()
            elif anchor == "email":
                if at >= email_done and (match := DOMAIN.match(text, at)):
                    start = at
                    while start > email_done and text[start - 1] in LOCAL:
                        start -= 1
                    if start < at:
                        spans.append(("email", start, match.end()))
                        email_done = match.end()
            elif anchor == "phone":
                if (match := PHONE.match(text, at)) and 9 <= sum(map(str.isdigit, match[0])) <= 15:
                    spans.append(("phone", at, match.end()))
            elif anchor == "url":
                scheme = next((s for s in SCHEMES if text.endswith(s, 0, at - 2)), None)
                if scheme and (match := LOGIN.match(text, at - 2)):
                    spans.append(("login_url", at - 2 - len(scheme), match.end()))
            elif (match := ACCOUNT.match(text, at + 1)) and (end := account_end(text, *match.span(1))):
                spans.append(("bank_account", match.start(1), end))
        return spans

    return find


def find_personal_data(documents: DataFrame) -> DataFrame:
    """Counts, digest and list of the personal data in every text; see ``span_report``."""
    return span_report(documents, personal_data_finder, BASE_KINDS, ADDED_KINDS)


def without_personal_data(text: Column) -> Column:
    """The text with personal data replaced by its kind in angle brackets."""
    return masked(text, personal_data_finder)
