"""Personal data in texts, also where it is disguised.

Plain identifiers are found in the text as it is. Then small transducers undo
disguises: invisible characters, look-alike letters of other scripts, spelled
digits, also among others, "(at)" and "dot". What they rewrite need not be an
identifier; the usual patterns decide that on the rewritten text. Identifiers that only
show in that form are mapped back to the characters of the source that they came from.
"""

from __future__ import annotations

import hashlib
import re
from bisect import bisect_right
from collections.abc import Iterator
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

KINDS = ("email", "ip", "card", "phone")

#: Letters of other scripts that look like Latin ones.
LOOK_ALIKE = dict(zip("аеіјорсухѕԁһԛԝАВЕКМНОРСТУХІЈЅαορνικΑΒΕΖΗΙΚΜΝΟΡΤΥΧ", "aeijopcyxsdhqwABEKMHOPCTYXIJSaopvikABEZHIKMNOPTYX", strict=True))
#: Full-width forms of ASCII characters, and other forms of the signs that identifiers hold.
LOOK_ALIKE |= {chr(0xFF01 + k): chr(0x21 + k) for k in range(94)} | {"。": ".", "․": ".", "·": ".", "‐": "-", "‑": "-", "–": "-", "−": "-", "﹫": "@"}
_LOOK_ALIKE_TABLE = str.maketrans(LOOK_ALIKE)
_LOOK_ALIKE_ANY = re.compile("[" + re.escape("".join(LOOK_ALIKE)) + "]")

#: Characters without width, and the soft hyphen.
INVISIBLE = "\u00ad\u200b\u200c\u200d\u2060\ufeff"
_INVISIBLE_ANY = re.compile(f"[{INVISIBLE}]")

DIGIT_WORDS = {"zero": "0", "one": "1", "two": "2", "three": "3", "four": "4", "five": "5", "six": "6", "seven": "7", "eight": "8", "nine": "9"}
_DIGIT = "(?:" + "|".join(DIGIT_WORDS) + ")"
_AT = r"(?:\s*[(\[{<]\s*(?:at|@)\s*[)\]}>]\s*|\s+at\s+)"
_DOT = r"(?:\s*[(\[{<]\s*(?:dot|\.)\s*[)\]}>]\s*|\s+dot\s+)"
#: A digit, a group of digits or a spelled one, and what may stand before the next.
_NUMBER = rf"(?:[0-9]++|{_DIGIT}\b)"
_GAP = r"(?:[\s,().-]+(?:dot\s+)?)"
#: What is rewritten: an address with at least one disguised sign, or four and more numbers in a row.
_DISGUISE = re.compile(
    rf"(?P<address>(?<![A-Za-z0-9._%+-])[A-Za-z0-9_%+-]++(?:(?:\.|{_DOT})[A-Za-z0-9_%+-]++)*+"
    rf"(?:{_AT}[A-Za-z0-9-]++(?:{_DOT}[A-Za-z0-9-]++)+|\s*[(\[{{<]\s*(?:at|@)\s*[)\]}}>]\s*[A-Za-z0-9-]++(?:(?:\.|{_DOT})[A-Za-z0-9-]++)+|@[A-Za-z0-9-]++(?:(?:\.|{_DOT})[A-Za-z0-9-]++)+))"
    rf"|(?P<digits>\b(?:plus[\s-]+)?{_NUMBER}(?:{_GAP}{_NUMBER}){{3,}}+)",
    re.IGNORECASE,
)
_AT_OR_DOT = re.compile(rf"(?P<at>{_AT})|(?P<dot>{_DOT})", re.IGNORECASE)
_SPELLED = re.compile(rf"[\s,-]*(?P<word>plus[\s-]*|dot\s*|{_DIGIT})", re.IGNORECASE)
#: A disguise of signs or digits holds one of these; both are for texts in lower case.
_BRACKETED = re.compile(r"[(\[{<]\s*(?:at|dot|@|\.)\s*[)\]}>]")
_SPELLED_AMONG_DIGITS = re.compile(rf"\b{_DIGIT}{_GAP}{_NUMBER}{_GAP}{_NUMBER}|{_NUMBER}{_GAP}{_NUMBER}{_GAP}{_DIGIT}\b")
#: What makes an identifier longer than the plain one in it: a disguised sign, or two spelled digits.
_LONGER = re.compile(rf"{_AT}|{_DOT}|{_DIGIT}\W+{_DIGIT}", re.IGNORECASE)

_LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
_HOST = re.compile(r"@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++")
_IP = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}")
_CARD = re.compile(r"[0-9](?:[\x20-]?[0-9])++")
_PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")
_NOT_DIGIT = re.compile(r"[^0-9]+")


class Span(NamedTuple):
    """An identifier's kind (a place in KINDS) and its characters in the text, end exclusive."""

    kind: int
    start: int
    end: int


def luhn(digits: str) -> bool:
    """Whether the last digit is the checksum of the others."""
    doubled = [int(d) * 2 for d in digits[-2::-2]]
    return (sum(map(int, digits[-1::-2])) + sum(d - 9 if d > 9 else d for d in doubled)) % 10 == 0


def _emails(text: str) -> Iterator[Span]:
    last = 0
    for match in _HOST.finditer(text):
        start = match.start()
        while start > last and text[start - 1] in _LOCAL:
            start -= 1
        if start < match.start():
            last = match.end()
            yield Span(0, start, last)


def plain_identifiers(text: str) -> list[Span]:
    """E-mail and IP addresses, card and phone numbers written as usual, by kind and start."""
    found = list(_emails(text)) if "@" in text else []
    found += [Span(1, m.start(), m.end()) for m in _IP.finditer(text) if all(len(p.lstrip("0")) <= 3 and int(p) <= 255 for p in m[0].split("."))]
    for match in _CARD.finditer(text):
        if match.end() - match.start() >= 16:
            digits = _NOT_DIGIT.sub("", match[0])
            if 16 <= len(digits) <= 19 and luhn(digits):
                found.append(Span(2, match.start(), match.end()))
    if "+" in text:
        found += [Span(3, m.start(), m.end()) for m in _PHONE.finditer(text) if 8 <= len(_NOT_DIGIT.sub("", m[0])) <= 15]
    return found


class _Rewriter:
    """Builds a rewritten text and remembers where its characters come from."""

    def __init__(self) -> None:
        self.parts: list[str] = []
        self.length = 0
        self.places: list[tuple[int, int, int, int]] = []

    def put(self, new: str, start: int, end: int) -> None:
        """Add `new` for the source characters from start to end; equal lengths map one to one."""
        if new:
            self.places.append((self.length, len(new), start, end))
            self.parts.append(new)
            self.length += len(new)

    def source(self, start: int, end: int) -> tuple[int, int]:
        """The source characters of a span of the rewritten text."""

        def place(k: int) -> tuple[int, int]:
            at, length, first, last = self.places[bisect_right(self.places, (k, 1 << 62)) - 1]
            return (first + k - at, first + k - at + 1) if last - first == length else (first, last)

        return place(start)[0], place(end - 1)[1]


def _undisguised(text: str) -> _Rewriter:
    out, last = _Rewriter(), 0
    for match in _DISGUISE.finditer(text):
        out.put(text[last : match.start()], last, match.start())
        last = match.start()
        inner = _AT_OR_DOT if match["address"] else _SPELLED
        for sign in inner.finditer(text, match.start(), match.end()):
            out.put(text[last : sign.start()], last, sign.start())
            if match["address"]:
                new, start = ("@" if sign["at"] else "."), sign.start()
            else:
                word = sign["word"].lower().rstrip(" \t\r\n-")
                new, start = {"plus": "+", "dot": "."}.get(word) or DIGIT_WORDS[word], sign.start("word")
            out.put(new, start, sign.end())
            last = sign.end()
    out.put(text[last:], last, len(text))
    return out


def _may_be_disguised(text: str) -> bool:
    if "dot" in text and re.search(r"\sdot\s", text):
        return True
    if any(sign in text for sign in "([{<") and _BRACKETED.search(text):
        return True
    return any(word in text for word in DIGIT_WORDS) and _SPELLED_AMONG_DIGITS.search(text) is not None


def disguised_identifiers(text: str, plain: list[Span]) -> list[Span]:
    """Identifiers that show only without disguise.

    One that overlaps a plain one of its kind counts only if it holds it and
    goes on with a disguised part, as in "ann dot lee@example.org".
    """
    visible, clear = None, text
    if not text.isascii():
        if _INVISIBLE_ANY.search(text):
            visible = [k for k, character in enumerate(text) if character not in INVISIBLE]
            clear = _INVISIBLE_ANY.sub("", text)
        clear = clear.translate(_LOOK_ALIKE_TABLE) if _LOOK_ALIKE_ANY.search(clear) else clear
    if clear is text and not _may_be_disguised(text.lower()):
        return []
    rewritten = _undisguised(clear)
    found = []
    for kind, start, end in plain_identifiers("".join(rewritten.parts)):
        start, end = rewritten.source(start, end)
        if visible:
            start, end = visible[start], visible[end - 1] + 1
        within = [p for p in plain if p.kind == kind and p.start < end and start < p.end]
        if not within or (start <= within[0].start and within[-1].end <= end and _LONGER.search(text[start : within[0].start] + text[within[-1].end : end])):
            found.append(Span(kind, start, end))
    return found


def _joined(spans: list[Span]) -> str:
    return ",".join(f"{KINDS[kind]}:{start}:{end}" for kind, start, end in spans)


def _scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        rows = []
        for text in batch.column("text"):
            text = text.as_py() or ""
            plain = plain_identifiers(text)
            counts = [sum(s.kind == k for s in plain) for k in range(len(KINDS))]
            spans = sorted(plain + disguised_identifiers(text, plain))
            rows.append((*counts, hashlib.sha256(_joined(plain).encode()).hexdigest(), _joined(spans)))
        columns = zip(*rows, strict=True) if rows else [[]] * 6
        types = [pa.int64()] * 4 + [pa.string()] * 2
        names = ["doc_id", "n_email", "n_ip", "n_card", "n_phone", "base_sha256", "spans"]
        yield pa.RecordBatch.from_arrays([batch.column("doc_id"), *(pa.array(c, t) for c, t in zip(columns, types, strict=True))], names=names)


def find_personal_data(documents: DataFrame) -> DataFrame:
    """Find personal data in each text of `documents`.

    Returns one row per row: doc_id; n_email, n_ip, n_card and n_phone, the
    identifiers written as usual; base_sha256 of those as `kind:start:end`; and
    spans, all identifiers in that form, disguised ones too, by kind and start.
    Positions count characters. A NULL or empty text has none. Other columns
    are not read.
    """
    texts = documents.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    return texts.mapInArrow(_scan, "doc_id long, n_email long, n_ip long, n_card long, n_phone long, base_sha256 string, spans string")


def document_personal_data(spark: SparkSession, tables: str) -> DataFrame:
    """Personal data in all documents."""
    return find_personal_data(spark.read.parquet(f"{tables}/documents.parquet"))
