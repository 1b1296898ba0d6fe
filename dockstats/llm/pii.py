"""Find personal data in texts.

Regular expressions propose spans, checksums confirm them (Luhn for payment
cards, mod-97 for bank account numbers), and words just before or after a span
move its score. A null text counts as empty and has no spans.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dockstats.llm.rows import map_documents

#: Kinds in the order in which spans that start together are listed.
BASE_KINDS = ("email", "ip", "card", "phone")
KINDS = (*BASE_KINDS, "iban")

# Each pattern takes a whole run of characters at once, so that no text makes
# it try the same run from every position.
_DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
_LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
_NUMBERS = re.compile(r"[0-9]++((?:\.[0-9]++){3})?+")
_CARD = re.compile(r"[0-9](?:[\x20-]?[0-9])++")
_PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")
_IBAN_START = re.compile(r"\b[A-Z]{2}[0-9]{2}(?=\x20?[A-Z0-9])")
_IBAN_REST = re.compile(r"(?:\x20?[A-Z0-9]){11,30}+")

#: Characters of an account number by country, from the public IBAN registry.
_LENGTHS = """
AD24 AE23 AL28 AT20 AZ28 BA20 BE16 BG22 BH22 BR29 BY28 CH21 CR22 CY28 CZ24 DE22 DK18 DO28 EE20 EG29 ES24 FI18 FO18
FR27 GB22 GE22 GI23 GL18 GR27 GT28 HR21 HU28 IE22 IL23 IQ23 IS26 IT27 JO30 KW30 KZ20 LB28 LC32 LI21 LT20 LU20 LV21
MC27 MD24 ME22 MK19 MR27 MT31 MU30 NL18 NO15 PK24 PL28 PS29 PT25 QA29 RO24 RS22 SA24 SC31 SE24 SI19 SK24 SM27 ST25
SV28 TL23 TN24 TR26 UA29 VA22 VG24 XK20
"""
IBAN_LENGTH = {entry[:2]: int(entry[2:]) for entry in _LENGTHS.split()}

#: Words near a span that make each kind likelier, in lower case.
CONTEXT = {
    "email": ("mail", "contact", "write"),
    "ip": ("ip", "host", "server", "address"),
    "card": ("card", "visa", "credit", "pay"),
    "phone": ("phone", "call", "tel", "mobile", "fax"),
    "iban": ("iban", "bank", "account", "transfer"),
}
#: Score of a confirmed span without and with such a word nearby.
PLAIN_SCORE = {"email": 0.95, "ip": 0.6, "card": 0.8, "phone": 0.6, "iban": 0.9}
CONTEXT_BONUS = 0.3
CONTEXT_CHARS = 40


def luhn(digits: str) -> bool:
    """Whether a card number's check digit is right."""
    total = 0
    for i, d in enumerate(reversed(digits)):
        n = int(d) * (1 + i % 2)
        total += n - 9 * (n > 9)
    return total % 10 == 0


def mod97(code: str) -> bool:
    """Whether an account number's two check digits are right."""
    return int("".join(str(int(c, 36)) for c in code[4:] + code[:4])) % 97 == 1


def _digits(text: str) -> str:
    return re.sub("[^0-9]", "", text)


def _ibans(text: str) -> Iterator[tuple[int, int]]:
    """Account numbers. Capitals that follow may belong to the next word, so ends
    between words are tried from the farthest on until the check digits are right
    and the length is that of the country, where it is known."""
    at = 0
    while m := _IBAN_START.search(text, at):
        start, at = m.start(), m.end()
        if not (rest := _IBAN_REST.match(text, at)):
            continue
        for end in range(rest.end(), at + 11 - 1, -1):
            if text[end - 1] == " " or text[end : end + 1].isalnum():
                continue
            code = text[start:end].replace(" ", "")
            if len(code) >= 15 and len(code) == IBAN_LENGTH.get(code[:2], len(code)) and mod97(code):
                yield start, end
                at = end
                break


def _emails(text: str) -> Iterator[tuple[int, int]]:
    done, at = 0, text.find("@")
    while at >= 0:
        start = at
        while start > done and text[start - 1] in _LOCAL:
            start -= 1
        end = at + 1
        if start < at and (m := _DOMAIN.match(text, at + 1)):
            yield start, (end := m.end())
        done, at = end, text.find("@", end)


def find_spans(text: str | None) -> list[tuple[str, int, int, float]]:
    """(kind, start, end, score) of each confirmed span, by start, then kind.

    Offsets count code points; the end is exclusive. Spans of one kind never
    overlap; spans of different kinds may.
    """
    text = text or ""
    found = [("email", *span) for span in _emails(text)]
    for m in _NUMBERS.finditer(text):
        if m[1] and all(len(p.lstrip("0")) <= 3 and int(p) <= 255 for p in m[0].split(".")):
            found.append(("ip", *m.span()))
    for m in _CARD.finditer(text):
        if m.end() - m.start() >= 14 and 14 <= len(d := _digits(m[0])) <= 19 and luhn(d):
            found.append(("card", *m.span()))
    if "+" in text:
        for m in _PHONE.finditer(text):
            if 10 <= len(_digits(m[0])) <= 15:
                found.append(("phone", *m.span()))
    found.extend(("iban", *span) for span in _ibans(text))
    found.sort(key=lambda s: (s[1], KINDS.index(s[0])))
    return [(kind, a, b, _score(text, kind, a, b)) for kind, a, b in found]


def _score(text: str, kind: str, start: int, end: int) -> float:
    near = (text[max(0, start - CONTEXT_CHARS) : start] + " " + text[end : end + CONTEXT_CHARS]).lower()
    return min(1.0, PLAIN_SCORE[kind] + CONTEXT_BONUS * any(w in near for w in CONTEXT[kind]))


def mask(text: str, spans: list[tuple[str, int, int, float]], least: float = 0.5) -> str:
    """The text with each span of at least this score replaced by its kind in
    brackets. Overlapping spans become one, named for the first."""
    out, done = [], 0
    for kind, start, end, score in spans:
        if score < least:
            continue
        if start >= done:
            out += [text[done:start], f"<{kind}>"]
        done = max(done, end)
    return "".join(out) + text[done:]


def pii_spans(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per document: its key and ``spans``, an array of kind, start,
    end and score. Other columns are left out; every row stays."""

    def scan(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for b in batches:
            spans = [
                [dict(zip(("kind", "start", "end", "score"), s, strict=True)) for s in find_spans(t)]
                for t in b["text"]
            ]
            yield pd.DataFrame({"doc_id": b["doc_id"], "spans": spans})

    named = docs.select(F.col(key).alias("doc_id"), F.col(text).alias("text"))
    spans = "spans array<struct<kind:string,start:bigint,end:bigint,score:double>>"
    return map_documents(named, scan, spans).withColumnRenamed("doc_id", key)


def mask_pii(docs: DataFrame, text: str = "text", least: float = 0.5) -> DataFrame:
    """The same rows and columns with personal data in ``text`` masked; null
    texts stay null."""

    @F.pandas_udf("string")
    def masked(texts: pd.Series) -> pd.Series:
        return texts.map(lambda t: None if t is None else mask(t, find_spans(t), least))

    return docs.withColumn(text, masked(F.col(text)))


def pii_report(docs: DataFrame) -> DataFrame:
    """Per document the number of spans of each base kind, a digest of the base
    spans, and all spans as text (``kind:start:end``, comma-joined)."""
    listed = lambda spans: F.array_join(
        F.transform(spans, lambda s: F.concat_ws(":", s.kind, s.start, s.end)), ","
    )
    spans = pii_spans(docs)
    count = lambda k: F.size(F.filter("spans", lambda s: s.kind == k)).cast("long")
    base = F.filter("spans", lambda s: s.kind.isin(*BASE_KINDS))
    return spans.select(
        "doc_id",
        *(count(k).alias(f"n_{k}") for k in BASE_KINDS),
        F.sha2(listed(base), 256).alias("base_sha256"),
        listed(F.col("spans")).alias("spans"),
    )
