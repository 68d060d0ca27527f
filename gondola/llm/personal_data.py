"""Finding and masking personal data in texts.

Patterns propose spans, checks confirm them (digit counts, address parts, the
Luhn sum of card numbers, the mod-97 rest of bank accounts), and words nearby
raise or lower the score. Positions are code points, ends exclusive.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from typing import NamedTuple

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F

KINDS = ["email", "ip", "card", "phone", "iban", "ssn"]
BASE_KINDS = KINDS[:4]

# Addresses: the part before the sign is read backwards from each "@".
LOCAL_PART = frozenset("abcdefghijklmnopqrstuvwxyzABCDEFGHIJKLMNOPQRSTUVWXYZ0123456789._%+-")
DOMAIN = re.compile(r"[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]+)+")
# A run of digits is tried once, from its first digit.
IP = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}")
CARD = re.compile(r"[0-9](?:[ -]?[0-9])++")
PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
IBAN = re.compile(r"(?<![A-Za-z0-9])[A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]){11,30}(?![A-Za-z0-9])")
SSN = re.compile(r"(?<![0-9-])[0-9]{3}-[0-9]{2}-[0-9]{4}(?![0-9-])")

# Score of a confirmed span before its context is read.
CONFIRMED = {"email": 0.9, "ip": 0.7, "card": 0.8, "phone": 0.7, "iban": 0.9, "ssn": 0.3}
# Words within CONTEXT characters before or after a span that speak for its kind.
SUPPORT = {
    "email": {"email", "mail", "contact", "correo", "courriel"},
    "ip": {"ip", "address", "host", "server", "client"},
    "card": {"card", "visa", "mastercard", "credit", "tarjeta", "carte", "karte"},
    "phone": {"phone", "tel", "call", "mobile", "fax", "telefon", "téléphone", "teléfono"},
    "iban": {"iban", "bank", "account", "konto", "compte", "cuenta"},
    "ssn": {"ssn", "social", "security"},
}
# Words that speak against any kind.
AGAINST = {"version", "isbn", "example", "sample", "order", "invoice"}
CONTEXT = 40
SUPPORTED, OPPOSED = 0.3, -0.2
# Kinds beyond the base ones count from this score on.
ACCEPTED = 0.5


class Span(NamedTuple):
    start: int
    kind: int
    end: int
    score: float


def luhn(digits: str) -> bool:
    total = sum(map(int, digits[-1::-2])) + sum(sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])
    return total % 10 == 0


def mod_97(account: str) -> bool:
    return int("".join(str(int(c, 36)) for c in account[4:] + account[:4])) % 97 == 1


def digits_of(value: str) -> str:
    return "".join(c for c in value if "0" <= c <= "9")


def emails(text: str) -> Iterator[tuple[int, int]]:
    done, at = 0, text.find("@")
    while at >= 0:
        start = at
        while start > done and text[start - 1] in LOCAL_PART:
            start -= 1
        if start < at and (domain := DOMAIN.match(text, at + 1)):
            yield start, domain.end()
            done = domain.end()
        at = text.find("@", max(done, at + 1))


def accounts(text: str) -> Iterator[tuple[int, int]]:
    """Bank accounts; capitals or digits that follow one may not belong to it."""
    at = 0
    while m := IBAN.search(text, at):
        end, at = m.end(), m.start() + 1
        while len(account := text[m.start():end].replace(" ", "")) >= 15:
            if mod_97(account):
                yield m.start(), end
                at = end
                break
            end = max(m.start(), text.rfind(" ", m.start(), end))


def confirmed(text: str) -> Iterator[tuple[str, int, int]]:
    """Spans whose pattern and check both hold, kind by kind."""
    for start, end in emails(text):
        yield "email", start, end
    for m in IP.finditer(text):
        # Very long runs of digits are no address part; int() refuses them.
        if all(len(part.lstrip("0")) <= 3 and int(part.lstrip("0") or 0) <= 255 for part in m[0].split(".")):
            yield "ip", *m.span()
    for m in CARD.finditer(text):
        if m.end() - m.start() >= 12 and 12 <= len(digits := digits_of(m[0])) <= 19 and luhn(digits):
            yield "card", *m.span()
    for m in PHONE.finditer(text):
        if 9 <= len(digits_of(m[0])) <= 15:
            yield "phone", *m.span()
    for start, end in accounts(text):
        yield "iban", start, end
    for m in SSN.finditer(text):
        yield "ssn", *m.span()


def find_spans(text: str) -> list[Span]:
    """All accepted spans of a text by start, then kind.

    Spans of the base kinds (email, ip, card, phone) are always kept, and the
    context only moves their score; the others need an accepted score.
    """
    found = []
    for kind, start, end in confirmed(text):
        near = set(re.findall(r"\w+", (text[max(0, start - CONTEXT):start] + " " + text[end:end + CONTEXT]).lower()))
        score = CONFIRMED[kind] + SUPPORTED * bool(near & SUPPORT[kind]) + OPPOSED * bool(near & AGAINST)
        if kind in BASE_KINDS or score >= ACCEPTED:
            found.append(Span(start, KINDS.index(kind), end, round(min(1.0, max(0.0, score)), 2)))
    return sorted(found)


def personal_spans(text: Column) -> Column:
    """Array of (kind, start, end, score) per text; empty for null texts."""

    @F.pandas_udf("array<struct<kind string, start int, end int, score double>>")
    def run(texts: pd.Series) -> pd.Series:
        return pd.Series([
            [{"kind": KINDS[s.kind], "start": s.start, "end": s.end, "score": s.score} for s in find_spans(t or "")]
            for t in texts
        ], dtype=object)

    return run(text)


def mask(text: str) -> str:
    """The text with each span replaced by its kind in brackets.

    Of overlapping spans the first names the gap, which covers them all.
    """
    out, done, last = [], 0, 0
    for s in find_spans(text):
        if s.start >= last:
            out += [text[done:s.start], f"[{KINDS[s.kind].upper()}]"]
        done = last = max(last, s.end)
    return "".join([*out, text[done:]]) if out else text


def mask_personal_data(text: Column) -> Column:
    """Each text without its personal data; texts that hold none, and nulls, stay."""

    @F.pandas_udf("string")
    def run(texts: pd.Series) -> pd.Series:
        return pd.Series([t if t is None else mask(t) for t in texts], dtype=object)

    return run(text)


def joined(spans: Column, kinds: list[str] | None = None) -> Column:
    """Spans as ``kind:start:end``, comma-joined, of all or the given kinds."""
    if kinds:
        spans = F.filter(spans, lambda s: s["kind"].isin(kinds))
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
