"""Personal data in texts: proposed by patterns, confirmed by checksums, weighed by context.

| kind | pattern | confirmed by |
| --- | --- | --- |
| email | local part, ``@``, two or more labels | |
| ip | four numbers with dots | each at most 255 |
| card | digits, single spaces or hyphens between them | 14 to 19 digits and the Luhn checksum |
| phone | ``+`` and digits with usual punctuation | 10 to 15 digits |
| iban | country, check digits, account, as long as the country's are | the mod-97 checksum |
| social | ``ddd-dd-dddd`` | words nearby |

Matches of a kind are the leftmost that don't overlap. One that fails its test is
dropped, and the search goes on behind it. Each span starts from the score of its
kind, and words such as "phone" or "account" shortly before it raise the score. A
span counts from ``LEAST_SCORE`` on, which only ``social`` fails without such a word.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

KINDS = ("email", "ip", "card", "phone", "iban", "social")
BASE_KINDS = KINDS[:4]
LEAST_SCORE = 0.5
CONTEXT_CHARS = 40
CONTEXT_BONUS = 0.3

#: The score of a confirmed match, and words nearby that speak for it.
_SCORES = {"email": 0.7, "ip": 0.6, "card": 0.7, "phone": 0.6, "iban": 0.7, "social": 0.3}
_CONTEXT = {
    "email": re.compile(r"(?i)\b(e-?mail|mail|contact|correo|courriel)\b"),
    "ip": re.compile(r"(?i)\b(ip|address|host|server|client)\b"),
    "card": re.compile(r"(?i)\b(card|credit|visa|mastercard|amex|tarjeta|carte|karte)\b"),
    "phone": re.compile(r"(?i)\b(phone|tel|call|mobile|fax|whatsapp|tel[eé]fono|t[eé]l[eé]phone|telefon)\b"),
    "iban": re.compile(r"(?i)\b(iban|account|bank|cuenta|compte|konto)\b"),
    "social": re.compile(r"(?i)\b(ssn|social security)\b"),
}

# Where a pattern can only fail again from later starts in the same run, it starts at the
# run's first character, so that a long run of digits or letters costs linear time.
_DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
_IP = re.compile(r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_IBAN = re.compile(r"(?<![A-Za-z0-9])[A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]{4}){2,7}(?: ?[A-Z0-9]{1,3})?(?![A-Za-z0-9])")
#: Characters of an account number by country.
_IBAN_CHARS = {
    country: chars for chars, countries in {
        15: "NO",
        16: "BE",
        18: "DK FI FO FK GL NL SD",
        19: "MK SI",
        20: "AT BA EE KZ LT LU MN XK",
        21: "CH HR LI LV",
        22: "BG BH CR DE GB GE IE ME RS VA",
        23: "AE GI IL IQ OM SO TL",
        24: "AD CZ ES MD PK RO SA SE SK TN VG",
        25: "LY PT ST",
        26: "IS TR",
        27: "BI DJ FR GR IT MC MR SM",
        28: "AL AZ BY CY DO GT HU LB NI PL SV",
        29: "BR EG PS QA UA",
        30: "JO KW MU YE",
        31: "MT SC",
        32: "LC",
        33: "RU",
    }.items() for country in countries.split()
}
_SOCIAL = re.compile(r"(?<![0-9-])[0-9]{3}-[0-9]{2}-[0-9]{4}(?![0-9-])")
_LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
_DIGIT = re.compile(r"[0-9]")


class Span(NamedTuple):
    """A finding in code points, end exclusive."""

    start: int
    kind: int
    end: int
    score: float


def luhn(digits: str) -> bool:
    """Whether the last digit is the Luhn check digit of the others."""
    doubled = [int(d) * 2 for d in digits[-2::-2]]
    return (sum(map(int, digits[-1::-2])) + sum(d - 9 * (d > 9) for d in doubled)) % 10 == 0


def mod97(account: str) -> bool:
    """Whether an IBAN leaves 1 modulo 97, letters counting from 10 on."""
    return int("".join(str(int(c, 36)) for c in account[4:] + account[:4])) % 97 == 1


def _emails(text: str) -> Iterator[tuple[int, int]]:
    after, at = 0, text.find("@")
    while at >= 0:
        start = at
        while start > after and text[start - 1] in _LOCAL:
            start -= 1
        domain = _DOMAIN.match(text, at + 1) if start < at else None
        if domain:
            after = domain.end()
            yield start, after
        at = text.find("@", max(at + 1, after))


def _ibans(text: str) -> Iterator[tuple[int, int]]:
    """Account numbers, without the words in capitals that may follow them."""
    m = _IBAN.search(text)
    while m:
        end, left = m.start(), _IBAN_CHARS.get(m[0][:2], len(m[0]))
        while left and end < m.end():
            left -= text[end] != " "
            end += 1
        if end < m.end() and text[end] != " ":
            end = m.end()  # the characters run on, so the number doesn't end here
        if mod97(text[m.start() : end].replace(" ", "")):
            yield m.start(), end
        m = _IBAN.search(text, end)


def _matches(text: str) -> Iterator[tuple[str, int, int]]:
    """Confirmed matches of every kind."""
    for start, end in _emails(text):
        yield "email", start, end
    if not _DIGIT.search(text):
        return
    for m in _IP.finditer(text):
        if all(len(part.lstrip("0")) <= 3 and int(part.lstrip("0") or 0) <= 255 for part in m[0].split(".")):
            yield "ip", *m.span()
    for m in _CARD.finditer(text):
        if m.end() - m.start() >= 14:
            digits = m[0].replace(" ", "").replace("-", "")
            if 14 <= len(digits) <= 19 and luhn(digits):
                yield "card", *m.span()
    for m in _PHONE.finditer(text):
        if 10 <= len(_DIGIT.findall(m[0])) <= 15:
            yield "phone", *m.span()
    for start, end in _ibans(text):
        yield "iban", start, end
    for m in _SOCIAL.finditer(text):
        yield "social", *m.span()


def find_spans(text: str) -> list[Span]:
    """All personal data in a text, by start and then kind."""
    spans = []
    for kind, start, end in _matches(text):
        score = _SCORES[kind]
        if _CONTEXT[kind].search(text, max(0, start - CONTEXT_CHARS), start):
            score += CONTEXT_BONUS
        if score >= LEAST_SCORE:
            spans.append(Span(start, KINDS.index(kind), end, round(score, 2)))
    return sorted(spans)


def _find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    kind = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64()), ("score", pa.float64())]))
    for batch in batches:
        found = [
            [{"kind": KINDS[s.kind], "start": s.start, "end": s.end, "score": s.score} for s in find_spans(text.as_py() or "")]
            for text in batch.column("text")
        ]
        yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(found, kind)], ["doc_id", "found"])


def personal_data(docs: DataFrame) -> DataFrame:
    """``doc_id`` and ``found``, the spans with ``kind``, ``start``, ``end`` and ``score``, of every row.

    Places are code points, the end exclusive. A NULL or empty text has no spans.
    Repeated rows get equal results; other columns are ignored.
    """
    return docs.select("doc_id", "text").mapInArrow(
        _find, "doc_id long, found array<struct<kind: string, start: long, end: long, score: double>>"
    )


def _listed(spans: Column) -> Column:
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def personal_data_digest(docs: DataFrame) -> DataFrame:
    """Counts of each base kind, a digest of the base spans and the list of all spans."""
    found = personal_data(docs)
    base = F.filter("found", lambda s: s["kind"].isin(*BASE_KINDS))

    def count(kind: str) -> Column:
        return F.size(F.filter("found", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    return found.select(
        "doc_id", *map(count, BASE_KINDS), F.sha2(_listed(base), 256).alias("base_sha256"), _listed(F.col("found")).alias("spans"), "found"
    )
