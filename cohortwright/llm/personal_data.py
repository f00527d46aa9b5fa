"""Personal data in texts, by anchors that are expanded on the spot.

One pass of an Aho-Corasick automaton finds anchors: at-signs, schemes, digits, plus signs
and words that announce an identifier. A small parser for each kind then reads to the left
and right of its anchor only as far as the address or number goes, and validates it. Text
without anchors costs nothing but the pass.
"""

from __future__ import annotations

import re
from functools import lru_cache

import ahocorasick
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Kinds told by their form alone, then kinds that a scheme or a word before them announces.
PLAIN_KINDS = ("email", "ip", "card", "phone")
ANNOUNCED_KINDS = ("login", "tel", "iban", "ssn")
KINDS = PLAIN_KINDS + ANNOUNCED_KINDS

_LOCAL = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-"
_DOMAIN = re.compile(r"[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++")
_DIGITS = re.compile(r"[0-9]++")
_IP = re.compile(r"[0-9]++(?:\.[0-9]++){3}")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])++")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
#: A user name, perhaps a password, and a host behind a scheme.
_LOGIN = re.compile(r"[^\s/?#@:<>\"']++(?::[^\s/?#@<>\"']*+)?@[A-Za-z0-9.-]++")
#: What may stand between the announcing word and the number.
_GAP = r"(?:[ .:#=]|no\b|number\b|is\b){0,6}"
_TEL = re.compile(_GAP + r"(\(?[0-9](?:[ ()./-]{0,2}[0-9]){6,14})(?![0-9])", re.I)
_IBAN = re.compile(_GAP + r"([A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]){11,30})(?![A-Za-z0-9])", re.I)
_SSN = re.compile(_GAP + r"((?!000|666|9)[0-9]{3}[- ](?!00)[0-9]{2}[- ](?!0000)[0-9]{4})(?![0-9])", re.I)

#: Words that announce a number, as they are usually written.
_CUES = {"tel": ("tel:", "tel.", "phone"), "iban": ("iban",), "ssn": ("ssn", "social security")}


@lru_cache(maxsize=1)
def _anchors() -> ahocorasick.Automaton:
    automaton = ahocorasick.Automaton()
    for digit in "0123456789":
        automaton.add_word(digit, "digit")
    automaton.add_word("@", "email")
    automaton.add_word("+", "phone")
    automaton.add_word("://", "login")
    for kind, cues in _CUES.items():
        for cue in cues:
            for written in {cue, cue.upper(), cue.capitalize()}:
                automaton.add_word(written, kind)
    automaton.make_automaton()
    return automaton


def _passes_luhn(digits: str) -> bool:
    doubled = sum(sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])
    return (doubled + sum(map(int, digits[-1::-2]))) % 10 == 0


def _is_iban(text: str) -> bool:
    plain = text.replace(" ", "").upper()
    return int("".join(str(int(c, 36)) for c in plain[4:] + plain[:4])) % 97 == 1


def _announced(kind: str, text: str, at: int) -> tuple[int, int] | None:
    """The span of the number that the word ending before ``at`` announces."""
    found = {"tel": _TEL, "iban": _IBAN, "ssn": _SSN}[kind].match(text, at)
    if not found:
        return None
    start, end = found.span(1)
    if kind == "iban":  # words may follow the number, so the longest valid one counts
        return next(((start, e) for e in range(end, start + 14, -1) if text[e - 1] != " " and _is_iban(text[start:e])), None)
    return start, end


def find_spans(text: str | None) -> list[tuple[str, int, int]]:
    """(kind, start, end) in code points, by start and then in the order of ``KINDS``.

    Spans of one kind never overlap. A candidate that fails its check is passed over whole.
    """
    found: list[tuple[str, int, int]] = []
    email_from = ip_from = card_from = 0
    announced_from = dict.fromkeys(ANNOUNCED_KINDS, 0)
    for last, anchor in _anchors().iter(text or ""):
        if anchor == "digit":
            if last >= ip_from:
                match = _IP.match(text, last)
                ip_from = (match or _DIGITS.match(text, last)).end()
                if match and all(len(p) <= 3 and int(p) <= 255 for p in (p.lstrip("0") or "0" for p in match[0].split("."))):
                    found.append(("ip", last, ip_from))
            if last >= card_from:
                match = _CARD.match(text, last)
                card_from = match.end() if match else last + 1
                if match and 12 <= match.end() - last:
                    digits = match[0].replace(" ", "").replace("-", "")
                    if 12 <= len(digits) <= 19 and _passes_luhn(digits):
                        found.append(("card", last, card_from))
        elif anchor == "email":
            before = text[email_from:last]
            start = email_from + len(before.rstrip(_LOCAL))
            match = _DOMAIN.match(text, last + 1) if start < last else None
            email_from = match.end() if match else last + 1
            if match:
                found.append(("email", start, email_from))
        elif anchor == "phone":
            match = _PHONE.match(text, last)
            if match and 9 <= sum(map(str.isdigit, match[0])) <= 15:
                found.append(("phone", *match.span()))
        elif anchor == "login":
            match = _LOGIN.match(text, last + 1) if last >= announced_from["login"] else None
            if match:
                announced_from["login"] = match.end()
                found.append(("login", *match.span()))
        elif last >= announced_from[anchor] and (span := _announced(anchor, text, last + 1)):
            announced_from[anchor] = span[1]
            found.append((anchor, *span))
    return sorted(found, key=lambda x: (x[1], KINDS.index(x[0])))


def find_personal_data(documents: DataFrame, text: str = "text", column: str = "personal_data") -> DataFrame:
    """``documents`` with an array of (kind, start, end) of each whole text.

    Null and empty texts give an empty array. A column of the same name is replaced; all
    others and repeated rows are kept as they are.
    """

    @F.pandas_udf("array<struct<kind:string,start:int,end:int>>")
    def find(texts: pd.Series) -> pd.Series:
        return texts.map(lambda t: [{"kind": k, "start": s, "end": e} for k, s, e in find_spans(t)])

    return documents.withColumn(column, find(text))
