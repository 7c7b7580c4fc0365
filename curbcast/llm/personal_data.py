"""Personal data in text, found from anchors and bounded by local parsers.

One Aho-Corasick pass marks at-signs, plus signs, digits, address schemes and the
words that announce account data.  A parser then works outwards from each mark.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import cache

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

KINDS = ("email", "ip", "card", "phone", "address", "account")
SCHEMES = ("http://", "https://", "ftp://", "mailto:", "tel:", "sip:")
CUES = ("token", "password", "passwd", "secret", "api key", "api_key", "apikey", "account", "iban", "passport", "ssn")

_LOCAL_PART = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
_DOMAIN = re.compile(r"@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+")
_IP = re.compile(r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)")
_NUMBER = re.compile(r"[0-9]([\x20-]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")
_ADDRESS_TEXT = re.compile(r"[^\s<>\"']*")
_CREDENTIALS = re.compile(r"[^\s/@<>\"']*")
_CALL = re.compile(r"\+?[0-9][0-9().-]{5,}")
# blanks are taken as a whole, so long runs of them are not tried part by part
_CUE_END = r"[\"']?(?:\s++(?i:number|no\.?|id|is))?\s*+[=:#]?\s*+[\"']?"
_ACCOUNT = re.compile(_CUE_END + r"([A-Za-z0-9_+/-]{8,}={0,2})")
_DIGIT_GROUPS = re.compile(_CUE_END + r"((?:[A-Z]{1,3}[\x20\xa0]?)?[0-9]{2,}(?:[\x20\xa0][0-9]{2,})*)(?![A-Za-z0-9_+/=-])")
_IBAN_GROUPS = re.compile(_CUE_END + r"([A-Za-z]{2}[0-9]{2}(?:[\x20\xa0][A-Za-z0-9]{4}){2,7}(?:[\x20\xa0][A-Za-z0-9]{1,3})?)(?![A-Za-z0-9])")


@cache
def _anchors():
    import ahocorasick

    automaton = ahocorasick.Automaton()
    for word in SCHEMES:
        automaton.add_word(word, ("scheme", len(word)))
    for word in CUES:
        automaton.add_word(word, ("cue", len(word)))
    for sign in "@+0123456789":
        automaton.add_word(sign, (sign if sign in "@+" else "digit", 1))
    automaton.make_automaton()
    return automaton


def _luhn(digits: str) -> bool:
    total = 0
    for place, digit in enumerate(reversed(digits)):
        value = int(digit) << (place & 1)
        total += value - 9 if value > 9 else value
    return total % 10 == 0


def _iban(code: str) -> bool:
    """Whether the check digits of an IBAN without blanks are right."""
    return 15 <= len(code) <= 34 and int("".join(str(int(c, 36)) for c in code[4:] + code[:4])) % 97 == 1


class _Addresses:
    """The addresses of one text, which are asked for from left to right."""

    def __init__(self, text: str):
        self.text = text
        self.end = self.last_at = 0

    def span(self, start: int, body: int) -> tuple[int, int] | None:
        """The span of the address whose scheme is at ``start`` and whose body begins at ``body``."""
        text = self.text
        if text[body - 2 : body] == "//":
            at = _CREDENTIALS.match(text, body).end()
            if text[at : at + 1] != "@" or text.find(":", body + 1, at - 1) < 0:
                return None
            end = _ADDRESS_TEXT.match(text, at).end()
            return (start, end) if end > at + 1 else None
        if text[start:body].lower() == "tel:":
            match = _CALL.match(text, body)
            return match and (start, match.end())
        if body > self.end:
            # schemes that follow in the same stretch share its end and its last at-sign
            self.end = _ADDRESS_TEXT.match(text, body).end()
            self.last_at = text.rfind("@", body, self.end - 1)
        return (start, self.end) if self.last_at > body else None


def _account(text: str, place: int, digits_from: int = 0) -> tuple[int, int] | int | None:
    """The span of the code that a cue before ``place`` announces.

    Where a long word without digits follows, its end: up to there, no word has any.
    """
    if place < digits_from:
        return None
    if match := _IBAN_GROUPS.match(text, place):
        groups = re.split("[\x20\xa0]", match[1])
        # short words that follow look like further groups
        for count in range(len(groups), 3, -1):
            if _iban("".join(groups[:count])):
                return match.start(1), match.start(1) + len(" ".join(groups[:count]))
    if match := _DIGIT_GROUPS.match(text, place):
        code = re.sub("[\x20\xa0]", "", match[1])
        # two letters and that many digits are an IBAN, here one with wrong check digits
        if len(code) >= 8 and not (len(code) < len(match[1]) and len(code) >= 15 and re.match("[A-Z]{2}[0-9]", match[1])):
            return match.span(1)
    if match := _ACCOUNT.match(text, place):
        return match.span(1) if any(c in "0123456789" for c in match[1]) else match.start(1) + len(match[1].rstrip("="))
    return None


def find_personal_data(text: str) -> list[tuple[str, int, int]]:
    """Spans of personal data as (kind, start, end), by kind as in ``KINDS``, then start.

    Places are code points and ends are exclusive.  Matches of one kind don't overlap:
    the leftmost is taken, as long as it goes, and dropped if its check fails.
    Checks: every part of an ``ip`` is at most 255, a ``card`` has 13 to 19 digits with
    a right check digit, a ``phone`` has 9 to 15 digits.  An ``address`` has a scheme
    and names a person or holds credentials; an ``account`` is a code of 8 characters
    or more with a digit, after a word that announces it.  It can be printed in groups
    if it is a number or an IBAN with right check digits.  Schemes and announcing words
    count in any case of A-Z.
    """
    found: dict[str, list[tuple[int, int]]] = {kind: [] for kind in KINDS}
    email_end = ip_end = number_end = phone_end = address_end = account_end = digits_from = 0
    addresses = _Addresses(text)
    last_digit = -2
    # bytes.lower() changes A-Z only, so all places stay
    lowered = text.encode("utf-8", "surrogatepass").lower().decode("utf-8", "surrogatepass")
    for last, (anchor, length) in _anchors().iter(lowered):
        if anchor == "digit":
            if last != last_digit + 1 and last >= ip_end and (match := _IP.match(text, last)):
                ip_end = match.end()
                if all(len(part) <= 3 and int(part or 0) <= 255 for part in (p.lstrip("0") for p in match[0].split("."))):
                    found["ip"].append(match.span())
            last_digit = last
            if last >= number_end and (match := _NUMBER.match(text, last)):
                number_end = match.end()
                digits = match[0].replace(" ", "").replace("-", "")
                if 13 <= len(digits) <= 19 and _luhn(digits):
                    found["card"].append(match.span())
        elif anchor == "@":
            if last >= email_end and (match := _DOMAIN.match(text, last)):
                start = last
                while start > email_end and text[start - 1] in _LOCAL_PART:
                    start -= 1
                if start < last:
                    email_end = match.end()
                    found["email"].append((start, email_end))
        elif anchor == "+":
            if last >= phone_end and (match := _PHONE.match(text, last)):
                phone_end = match.end()
                if 9 <= sum(c.isdigit() for c in match[0]) <= 15:
                    found["phone"].append(match.span())
        elif anchor == "scheme":
            start = last - length + 1
            if start >= address_end and (span := addresses.span(start, last + 1)):
                address_end = span[1]
                found["address"].append(span)
        elif last >= account_end and not text[last + 1 : last + 2].isalnum() and not text[max(last - length, 0) : last - length + 1].isalnum():
            span = _account(text, last + 1, digits_from)
            if isinstance(span, int):
                digits_from = span
            elif span:
                account_end = span[1]
                found["account"].append(span)
    return [(kind, start, end) for kind in KINDS for start, end in found[kind]]


def with_personal_data(docs: DataFrame) -> DataFrame:
    """Add ``personal_data``, the spans in each whole text, to documents.

    It is an array of ``kind``, ``start`` and ``end`` as :func:`find_personal_data`
    gives them; empty for null and empty texts.  A column of this name is replaced.
    """
    docs = docs.drop("personal_data")
    span = pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())])

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            spans = [
                [dict(zip(("kind", "start", "end"), s)) for s in find_personal_data(text.as_py() or "")] for text in batch.column("text")
            ]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(spans, pa.list_(span))], [*batch.schema.names, "personal_data"])

    added = F.lit(None).cast("array<struct<kind:string,start:long,end:long>>").alias("personal_data")
    return docs.mapInArrow(find, docs.select("*", added).schema)


def personal_data_spans(spark, data_dir: str) -> DataFrame:
    """Count the personal data of every document and list where it is."""
    docs = with_personal_data(spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text"))
    listed = "array_join(transform({}, s -> concat_ws(':', s.kind, s.start, s.end)), ',')"
    base = KINDS[:4]
    plain = "filter(personal_data, s -> s.kind in ({}))".format(", ".join(f"'{kind}'" for kind in base))
    counts = [F.expr(f"cast(size(filter(personal_data, s -> s.kind = '{kind}')) as long)").alias(f"n_{kind}") for kind in base]
    return docs.select(
        "doc_id", *counts, F.sha2(F.expr(listed.format(plain)), 256).alias("base_sha256"), F.expr(listed.format("personal_data")).alias("spans")
    )
