"""Personal data in texts, also where it is disguised.

Plain e-mail addresses, IP addresses, card and phone numbers are found as they stand. A
transducer then rewrites look-alike letters, spelled-out digits and "at"/"dot" disguises to
plain characters and remembers where each came from; what is found only in the rewritten
text is mapped back to its place in the source.
"""

from __future__ import annotations

import re
import unicodedata
from hashlib import sha256

import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

KINDS = ("email", "ip", "card", "phone")
_LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
_DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
_IP = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])++")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_DIGIT = re.compile(r"[0-9]")

# Letters of other alphabets that look like Latin ones.
LOOKALIKES = {
    "а": "a", "е": "e", "о": "o", "р": "p", "с": "c", "у": "y", "х": "x", "і": "i", "ј": "j", "ѕ": "s", "ԁ": "d",
    "А": "A", "В": "B", "Е": "E", "К": "K", "М": "M", "Н": "H", "О": "O", "Р": "P", "С": "C", "Т": "T", "Х": "X",
    "α": "a", "ο": "o", "ρ": "p", "ν": "v", "ι": "i", "κ": "k",
    "\u2010": "-", "\u2011": "-", "\u2012": "-", "\u2013": "-", "\u2014": "-", "\u2212": "-",  # hyphens and dashes
    "\u3002": ".", "\u2024": ".", "\ufe52": ".", "\ufe6b": "@",
    "\u00a0": " ", "\u2009": " ", "\u202f": " ",  # spaces that do not break
    "\u200b": "", "\u200c": "", "\u200d": "", "\u2060": "", "\ufeff": "", "\u00ad": "",  # invisible characters
}
DIGITS = {"zero": "0", "one": "1", "two": "2", "three": "3", "four": "4", "five": "5", "six": "6", "seven": "7",
          "eight": "8", "nine": "9"}


def _folded() -> dict[str, str]:
    """The look-alikes, full-width ASCII and the decimal digits of all scripts."""
    table = {chr(c): chr(c - 0xFEE0) for c in range(0xFF01, 0xFF5F)}
    table |= {chr(c): str(unicodedata.decimal(chr(c))) for c in range(128, 0x1FC00) if unicodedata.decimal(chr(c), None) is not None}
    return table | LOOKALIKES


_FOLD = _folded()
_FOLDABLE = re.compile("[" + re.escape("".join(_FOLD)) + "]")
_NUMBER_WORD = "(?:" + "|".join(DIGITS) + ")"
_SPELLED = re.compile(rf"(?<![A-Za-z]){_NUMBER_WORD}(?:[ -]+(?:{_NUMBER_WORD}|[0-9]+))*[ -]+{_NUMBER_WORD}(?![A-Za-z])", re.I)
_PART = re.compile(rf"{_NUMBER_WORD}|[0-9]+", re.I)
_OCTET = rf"(?:(?:{_NUMBER_WORD}|[0-9]+)(?:[ -]+(?:{_NUMBER_WORD}|[0-9]+)){{0,2}})"
# White space before a mark is only taken from its start, so that long runs cost no more than their length.
_AT = r"(?:(?<!\s)\s*+[\[({<]\s*(?:at|@)\s*[\])}>]\s*)"
_DOT = r"(?:(?<!\s)\s*+[\[({<]\s*(?:dot|\.)\s*[\])}>]\s*|(?<!\s)\s++dot\s+)"
# Either the at sign is in brackets, or "at" and "dot" are both spelled out.
_ADDRESS = re.compile(rf"(?P<at>{_AT})[A-Za-z0-9-]+(?:(?:{_DOT}|\.)[A-Za-z0-9-]+)+"
                      rf"|(?P<word>(?<!\s)\s++at\s+|@)[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)*{_DOT}[A-Za-z0-9-]+(?:(?:{_DOT}|\.)[A-Za-z0-9-]+)*", re.I)
_DOTS = re.compile(_DOT, re.I)
_ANY_DOTS = re.compile(rf"{_DOT}|\.", re.I)
_DOTTED_NAME = re.compile(rf"(?<![A-Za-z0-9._%+-])[A-Za-z0-9._%+-]++(?:{_DOT}[A-Za-z0-9._%+-]++)++", re.I)
_HOST = re.compile(r"(@|(?<!\s)\s++at\s+)[A-Za-z0-9-]+\.[A-Za-z0-9-]", re.I)
_NUMBER_DOT = re.compile(rf"(?<=[0-9)])(?:{_DOT})(?=[0-9(])", re.I)
_SPELLED_IP = re.compile(rf"(?<![A-Za-z0-9]){_OCTET}(?:(?:{_DOT}|\.){_OCTET}){{3}}(?![A-Za-z0-9])", re.I)
_HINT = re.compile(r"[\[({<]\s*(?:at|@|dot|\.)\s*[\])}>]|\sdot\s", re.I)

Span = tuple[str, int, int]


def luhn(digits: str) -> bool:
    """Whether the check digit of a card number fits."""
    doubled = (int(d) * (1 + i % 2) for i, d in enumerate(reversed(digits)))
    return sum(d - 9 if d > 9 else d for d in doubled) % 10 == 0


def _is_byte(digits: str) -> bool:
    digits = digits.lstrip("0")
    return len(digits) <= 3 and int(digits or 0) <= 255


def _emails(text: str) -> list[Span]:
    found, done, at = [], 0, text.find("@")
    while at >= 0:
        start = at
        while start > done and text[start - 1] in _LOCAL:
            start -= 1
        if start < at and (domain := _DOMAIN.match(text, at + 1)):
            done = domain.end()
            found.append(("email", start, done))
        at = text.find("@", max(done, at + 1))
    return found


def plain_spans(text: str) -> list[Span]:
    """Undisguised identifiers, leftmost first per kind, without overlap inside a kind."""
    found = _emails(text)
    if _DIGIT.search(text):
        found += [("ip", *m.span()) for m in _IP.finditer(text) if all(_is_byte(p) for p in m[0].split("."))]
        for m in _CARD.finditer(text):
            digits = m[0].replace(" ", "").replace("-", "")
            if 14 <= len(digits) <= 19 and luhn(digits):
                found.append(("card", *m.span()))
        if "+" in text:
            found += [("phone", *m.span()) for m in _PHONE.finditer(text) if 10 <= sum(map(str.isdigit, m[0])) <= 15]
    return found


class Rewritten:
    """A text under rewriting: pieces, and the source span of each piece's characters."""

    def __init__(self, text: str):
        self.text = text
        self.starts = range(len(text))  # per character, where it comes from
        self.ends = range(1, len(text) + 1)

    def replace(self, edits: list[tuple[int, int, str]]) -> None:
        """Replace (start, end, new text) spans, given in order; new characters stand for the whole span."""
        text, starts, ends, at = [], [], [], 0
        for start, end, new in edits:
            text += self.text[at:start], new
            starts += self.starts[at:start]
            ends += self.ends[at:start]
            starts += [self.starts[start]] * len(new)
            ends += [self.ends[end - 1]] * len(new)
            at = end
        self.text = "".join(text) + self.text[at:]
        self.starts, self.ends = [*starts, *self.starts[at:]], [*ends, *self.ends[at:]]


def _spelled_digits(text: str) -> list[tuple[int, int, str]]:
    edits = []
    for run in _SPELLED.finditer(text):
        parts = list(_PART.finditer(text, *run.span()))
        if sum(len(DIGITS.get(p[0].lower(), p[0])) for p in parts) >= 7:  # shorter runs are prose
            following = [p.start() for p in parts[1:]] + [run.end()]
            edits += [(p.start(), end, DIGITS.get(p[0].lower(), p[0])) for p, end in zip(parts, following)]
    return edits


def _spelled_addresses(text: str) -> list[tuple[int, int, str]]:
    edits = []
    for m in _ADDRESS.finditer(text):
        start, end = m.span("at") if m["at"] else m.span("word")
        edits.append((start, end, "@"))
        edits += [(*d.span(), ".") for d in _DOTS.finditer(text, end, m.end())]
    return edits


def _spelled_names(text: str) -> list[tuple[int, int, str]]:
    """Dots in what stands before the at sign of an address whose other part is plain by now."""
    edits = []
    for name in _DOTTED_NAME.finditer(text):
        if host := _HOST.match(text, name.end()):
            edits += [(*d.span(), ".") for d in _DOTS.finditer(text, *name.span())] + [(*host.span(1), "@")]
    return edits


def _number_dots(text: str) -> list[tuple[int, int, str]]:
    return [(*d.span(), ".") for d in _NUMBER_DOT.finditer(text)]


def _spelled_octets(text: str) -> list[tuple[int, int, str]]:
    """Digits and dots of four short spelled-out numbers that dots join into an address."""
    edits = []
    for address in _SPELLED_IP.finditer(text):
        start = address.start()
        for dot in [*_ANY_DOTS.finditer(text, *address.span()), None]:
            parts = list(_PART.finditer(text, start, dot.start() if dot else address.end()))
            edits += [(p.start(), q.start() if q else p.end(), DIGITS.get(p[0].lower(), p[0])) for p, q in zip(parts, [*parts[1:], None])]
            if dot:
                edits.append((*dot.span(), "."))
                start = dot.end()
    return edits


def disguised_spans(text: str) -> list[Span]:
    """Identifiers that only show once the disguises are rewritten, as spans of the source."""
    rewritten, changed = Rewritten(text), False
    if found := [(*m.span(), _FOLD[m[0]]) for m in _FOLDABLE.finditer(text)]:
        rewritten.replace(found)
        changed = True
    hinted = (_spelled_addresses, _spelled_names, _spelled_octets, _number_dots) if _HINT.search(rewritten.text) else ()
    for edits in (*hinted, _spelled_digits):
        if found := edits(rewritten.text):
            rewritten.replace(found)
            changed = True
    if not changed:
        return []
    return [(kind, rewritten.starts[a], rewritten.ends[b - 1]) for kind, a, b in plain_spans(rewritten.text)]


def _goes_on(text: str, part: Span, whole: Span) -> bool:
    """Whether ``whole`` is ``part``, continued beyond disguised dots at one or both ends."""
    (_, a, b), (_, start, end) = part, whole
    return ((start == a or any(d.end() == a for d in _DOTS.finditer(text, start, a)))
            and (end == b or end > b and _DOTS.match(text, b) is not None))


def find_spans(text: str) -> tuple[list[Span], list[Span]]:
    """Plain spans, and all spans: the plain ones with the disguised ones that overlap none of their kind.

    Where disguised dots continue a plain span, the whole stands beside it.
    """
    order = lambda s: (s[1], KINDS.index(s[0]), s[2])
    plain = sorted(plain_spans(text), key=order)
    extra = []
    for span in disguised_spans(text):
        met = [p for p in plain if p[0] == span[0] and p[1] < span[2] and span[1] < p[2]]
        if span not in plain and all(_goes_on(text, p, span) for p in met):
            extra.append(span)
    return plain, sorted(plain + extra, key=order)


def _written(spans: list[Span]) -> str:
    return ",".join(f"{k}:{a}:{b}" for k, a, b in spans)


def find_personal_data(docs: DataFrame) -> DataFrame:
    """Counts per kind, a hash of the plain spans and all spans (kind:start:end) of every row.

    Positions are code points, ends exclusive. ``n_*`` count the plain spans; ``spans`` also
    holds the disguised ones, among them the whole of a plain one that disguised dots
    continue. A missing text counts as empty; repeated rows are searched each; an empty table
    gives no rows.
    """
    def search(batches):
        for batch in batches:
            found = [find_spans(t or "") for t in batch.column("text").to_pylist()]
            counts = [pa.array([sum(s[0] == kind for s in plain) for plain, _ in found], pa.int64()) for kind in KINDS]
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), *counts, pa.array([sha256(_written(p).encode()).hexdigest() for p, _ in found], pa.string()),
                 pa.array([_written(a) for _, a in found], pa.string())],
                names=["doc_id", *(f"n_{k}" for k in KINDS), "base_sha256", "spans"])

    return docs.select(F.col("doc_id").cast("bigint"), F.col("text").cast("string")).mapInArrow(
        search, "doc_id bigint, " + ", ".join(f"n_{k} bigint" for k in KINDS) + ", base_sha256 string, spans string")
