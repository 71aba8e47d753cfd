"""Personal data in texts: patterns propose spans, checksums and context decide."""

from __future__ import annotations

import hashlib
import re
from bisect import bisect_right
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Kinds in the order in which spans are listed.
KINDS = ("email", "ip", "card", "phone", "iban", "local_phone", "social_security")

# Each pattern is entered only at the start of a run of its characters, so a
# long run without a match is read once.
_EMAIL = re.compile(r"(?<![A-Za-z0-9._%+-])[A-Za-z0-9._%+-]++@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
_EMAIL_HERE = re.compile(r"[A-Za-z0-9._%+-]++@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
_IP = re.compile(r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++")
_CARD = re.compile(r"[0-9](?:[\x20-]?[0-9])++")
_PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")
_IBAN = re.compile(r"\b[A-Z]{2}[0-9]{2}(?:\x20?[A-Z0-9]{4}){2,7}(?:\x20?[A-Z0-9]{1,3})?\b")
_LOCAL_PHONE = re.compile(r"(?<![\w+.-])(?:\([0-9]{3}\)\x20?|[0-9]{3}[\x20.-])[0-9]{3}[\x20.-][0-9]{4}(?![\w-])")
_SOCIAL_SECURITY = re.compile(r"(?<![\w.-])(?!000|666|9)[0-9]{3}-(?!00)[0-9]{2}-(?!0000)[0-9]{4}(?![\w-])")

#: Characters of an account number by country.
_IBAN_LENGTHS = {
    country: length
    for length, countries in {
        15: "NO", 16: "BE", 18: "DK FI FK FO GL NL SD", 19: "MK SI", 20: "AT BA EE KZ LT LU MN XK", 21: "CH HR LI LV",
        22: "BG BH CR DE GB GE IE ME RS VA", 23: "AE GI IL IQ OM SO TL", 24: "AD CZ ES MD PK RO SA SE SK TN VG",
        25: "LY PT ST", 26: "IS TR", 27: "BI DJ FR GR IT MC MR SM", 28: "AL AZ BY CY DO GT HN HU LB NI PL SV",
        29: "BR EG PS QA UA", 30: "JO KW MU YE", 31: "MT SC", 32: "LC", 33: "RU",
    }.items()
    for country in countries.split()
}

#: Words that make a kind likelier when they stand shortly before a span.
CONTEXT = {
    "iban": re.compile(r"iban|account|bank|konto|compte|cuenta", re.IGNORECASE),
    "local_phone": re.compile(r"phone|call|tel|mobile|fax|contact|telefon|téléphone|teléfono", re.IGNORECASE),
    "social_security": re.compile(r"social|security|ssn|tax", re.IGNORECASE),
}
#: Score of a proposed span before its context counts, and what context adds.
BASE_SCORE = {"iban": 0.8, "local_phone": 0.5, "social_security": 0.4}
CONTEXT_SCORE = 0.3
_CONTEXT_CHARS = 40
_DIGITS = re.compile(r"[0-9]")


def passes_luhn(digits: str) -> bool:
    """Luhn checksum of payment cards."""
    total = sum(map(int, digits[-1::-2])) + sum(sum(divmod(2 * int(x), 10)) for x in digits[-2::-2])
    return total % 10 == 0


def passes_mod_97(code: str) -> bool:
    """Checksum of international bank account numbers."""
    moved = code[4:] + code[:4]
    return int("".join(str(int(x, 36)) for x in moved)) % 97 == 1


def _emails(text: str) -> Iterator[tuple[int, int]]:
    end = 0
    while match := _EMAIL_HERE.match(text, end) or _EMAIL.search(text, end):
        yield match.span()
        end = match.end()


def _digits(text: str) -> str:
    return "".join(_DIGITS.findall(text))


def _base_spans(text: str, has_digits: bool) -> list[tuple[str, int, int]]:
    spans = [("email", a, b) for a, b in _emails(text)] if "@" in text else []
    if not has_digits:
        return spans
    for match in _IP.finditer(text):
        if all(len(part.lstrip("0")) <= 3 and int(part[-3:]) <= 255 for part in match[0].split(".")):
            spans.append(("ip", *match.span()))
    for match in _CARD.finditer(text):
        digits = _digits(match[0])
        if 13 <= len(digits) <= 19 and passes_luhn(digits):
            spans.append(("card", *match.span()))
    if "+" in text:
        spans += [("phone", *m.span()) for m in _PHONE.finditer(text) if 9 <= len(_digits(m[0])) <= 15]
    return spans


def _accounts(text: str) -> Iterator[tuple[int, int]]:
    """Account numbers; words in capitals behind a number, which the pattern takes along, are cut off."""
    place = 0
    while match := _IBAN.search(text, place):
        start, end = match.span()
        length = _IBAN_LENGTHS.get(match[0][:2])
        if length:
            ends = [i + 1 for i in range(start, end) if text[i] != " "]
            end = ends[length - 1] if length <= len(ends) else start
        whole = end > start and not text[end : end + 1].isalnum() and text[end : end + 1] != "_"
        if whole and passes_mod_97(text[start:end].replace(" ", "")):
            yield start, end
            place = end
        else:
            place = start + 4


def _covered(spans: list[tuple[str, int, int]]) -> tuple[list[int], list[int]]:
    """Starts and ends of the stretches that spans cover, in order and without overlap."""
    starts: list[int] = []
    ends: list[int] = []
    for start, end in sorted((start, end) for _, start, end in spans):
        if ends and start < ends[-1]:
            ends[-1] = max(ends[-1], end)
        else:
            starts.append(start)
            ends.append(end)
    return starts, ends


def _added_spans(text: str, taken: list[tuple[str, int, int]], least_score: float) -> Iterator[tuple[str, int, int]]:
    """Spans of further kinds that no other span overlaps."""
    found = list(taken)
    proposed = {
        "iban": _accounts(text),
        "local_phone": (match.span() for match in _LOCAL_PHONE.finditer(text)),
        "social_security": (match.span() for match in _SOCIAL_SECURITY.finditer(text)),
    }
    for kind, spans in proposed.items():
        # Spans of one kind do not overlap each other.
        starts, ends = _covered(found)
        for start, end in spans:
            before = text[max(0, start - _CONTEXT_CHARS) : start]
            score = BASE_SCORE[kind] + CONTEXT_SCORE * bool(CONTEXT[kind].search(before))
            place = bisect_right(ends, start)
            if score >= least_score and (place == len(starts) or starts[place] >= end):
                found.append((kind, start, end))
                yield kind, start, end


def find_spans(text: str | None, least_score: float = 0.7) -> tuple[list, list]:
    """Spans (kind, start, end) in code points: the plain kinds, then all kinds."""
    text = text or ""
    has_digits = bool(_DIGITS.search(text))
    base = _base_spans(text, has_digits)
    return base, base + (list(_added_spans(text, base, least_score)) if has_digits else [])


def _listed(spans: list[tuple[str, int, int]]) -> str:
    return ",".join(f"{kind}:{start}:{end}" for kind, start, end in spans)


def span_columns(text: Column, least_score: float = 0.7) -> Column:
    """Struct column: counts of the plain kinds, digest of their spans, all spans."""
    plain = KINDS[:4]

    @F.pandas_udf(", ".join(f"n_{kind} long" for kind in plain) + ", base_sha256 string, spans string")
    def of_texts(texts: pd.Series) -> pd.DataFrame:
        rows = []
        for text in texts:
            base, spans = find_spans(text, least_score)
            found = [kind for kind, _, _ in base]
            digest = hashlib.sha256(_listed(base).encode()).hexdigest()
            rows.append((*map(found.count, plain), digest, _listed(spans)))
        return pd.DataFrame(rows, columns=[*(f"n_{kind}" for kind in plain), "base_sha256", "spans"])

    return of_texts(text)


def personal_data(documents: DataFrame, least_score: float = 0.7) -> DataFrame:
    """Personal data in every document: ``doc_id``, counts, digest and ``spans``.

    Spans read ``kind:start:end`` in code points, the end exclusive, by kind and
    start. E-mail and IP addresses, payment cards and international phone
    numbers are always listed. Bank accounts, local phone numbers and social
    security numbers need ``least_score``, which context words help to reach.
    Null and empty texts have no spans.
    """
    return documents.select("doc_id", span_columns(F.col("text"), least_score).alias("found")).select(
        "doc_id", "found.*"
    )
