"""Find and mask personal data: patterns propose spans, checks and nearby words decide.

Positions count characters (code points) of the whole text, end exclusive.
Certain kinds (email, ip, card, phone) need only their pattern and check. For
the others a checksum or a word nearby must lift the score to the threshold.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame

from pitwall.llm.words import slices

CERTAIN = ("email", "ip", "card", "phone")
POSSIBLE = ("pan", "iban", "ssn", "telephone", "secret")
KINDS = CERTAIN + POSSIBLE
THRESHOLD = 0.5
NEARBY = 40  # characters before a span that are searched for context words

SPANS = "array<struct<kind:string,start:int,end:int,score:double>>"
_SPANS = pa.list_(
    pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32()), ("score", pa.float64())])
)

_LOCAL = frozenset("abcdefghijklmnopqrstuvwxyzABCDEFGHIJKLMNOPQRSTUVWXYZ0123456789._%+-")
_DOMAIN = re.compile(r"@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
# All numeric kinds lie inside such a stretch, so the patterns below see short strings only.
_NUMERIC = re.compile(r"[+0-9][+0-9 ().-]{6,}")
_IP = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}")
_CARD = re.compile(r"(?<![0-9])[0-9](?:[ -]?[0-9])++")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_PAN = re.compile(r"(?<![0-9])[0-9]{13,19}(?![0-9])")
_SSN = re.compile(r"(?<![0-9-])(?!000|666|9)[0-9]{3}-(?!00)[0-9]{2}-(?!0000)[0-9]{4}(?![0-9-])")
_TELEPHONE = re.compile(r"(?<![0-9+])(?:\([0-9]{3}\) ?|[0-9]{3}[-. ])[0-9]{3}[-. ][0-9]{4}(?![0-9])")
_IBAN = re.compile(r"(?<![A-Za-z0-9])[A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]{4}){2,7}(?: ?[A-Z0-9]{1,3})?(?![A-Za-z0-9])")
_SECRET = re.compile(r"(?<![A-Za-z0-9_-])(?=[A-Za-z_-]*+[0-9])[A-Za-z0-9_-]{20,}+")

_CONTEXT = {
    "pan": re.compile(r"card|visa|master|karte|tarjeta|carte", re.I),
    "iban": re.compile(r"iban|bank|account|konto|compte|cuenta", re.I),
    "ssn": re.compile(r"ssn|social|security", re.I),
    "telephone": re.compile(r"phone|call|tel|mobil|fax|llam|appel", re.I),
    "secret": re.compile(r"token|secret|passw|api.?key|access.?key|bearer", re.I),
}


def luhn(digits: str) -> bool:
    """The checksum of payment card numbers."""
    doubled = [sum(divmod(2 * int(d), 10)) for d in digits[-2::-2]]
    return (sum(map(int, digits[-1::-2])) + sum(doubled)) % 10 == 0


def mod_97(iban: str) -> bool:
    """The checksum of international bank account numbers."""
    moved = iban[4:] + iban[:4]
    return int("".join(str(int(c, 36)) for c in moved)) % 97 == 1


def _digits(text: str) -> str:
    return "".join(c for c in text if "0" <= c <= "9")


def _emails(text: str) -> Iterator[tuple[int, int]]:
    done, at = 0, text.find("@")
    while at >= 0:
        start = at
        while start > done and text[start - 1] in _LOCAL:
            start -= 1
        match = _DOMAIN.match(text, at) if start < at else None
        done = match.end() if match else at + 1
        if match:
            yield start, done
        at = text.find("@", done)


def _certain(text: str) -> list[tuple[int, int, int]]:
    """Spans of the kinds that need no context, as (start, place in KINDS, end)."""
    found = [(start, 0, end) for start, end in _emails(text)]
    for stretch in _NUMERIC.finditer(text):
        a, b = stretch.span()
        for m in _IP.finditer(text, a, b):
            parts = [part.lstrip("0") or "0" for part in m[0].split(".")]
            if all(len(part) <= 3 and int(part) <= 255 for part in parts):
                found.append((m.start(), 1, m.end()))
        for m in _CARD.finditer(text, a, b):
            if 12 <= len(digits := _digits(m[0])) <= 19 and luhn(digits):
                found.append((m.start(), 2, m.end()))
        for m in _PHONE.finditer(text, a, b):
            if 9 <= len(_digits(m[0])) <= 15:
                found.append((m.start(), 3, m.end()))
    return sorted(found)


def _possible(text: str) -> Iterator[tuple[str, int, int, float]]:
    """Proposals of the other kinds, scored by their checksum alone."""
    for stretch in _NUMERIC.finditer(text):
        a, b = stretch.span()
        yield from (("pan", *m.span(), 0.6) for m in _PAN.finditer(text, a, b) if luhn(m[0]))
        yield from (("ssn", *m.span(), 0.3) for m in _SSN.finditer(text, a, b))
        yield from (("telephone", *m.span(), 0.3) for m in _TELEPHONE.finditer(text, a, b))
    yield from (("iban", *m.span(), 0.8) for m in _IBAN.finditer(text) if mod_97(m[0].replace(" ", "")))
    yield from (("secret", *m.span(), 0.2) for m in _SECRET.finditer(text))


def find_spans(text: str) -> list[tuple[str, int, int, float]]:
    """All personal data of one text as (kind, start, end, score), by start and then kind.

    Spans of the certain kinds may overlap each other; a span of another kind
    is left out where it overlaps one already found.
    """
    found = [(KINDS[kind], start, end, 1.0) for start, kind, end in _certain(text)]
    taken = [(start, end) for _, start, end, _ in found]
    for kind, start, end, score in sorted(_possible(text), key=lambda s: (-s[3], s[1])):
        if _CONTEXT[kind].search(text, max(0, start - NEARBY), start):
            score += 0.35
        if score >= THRESHOLD and not any(a < end and start < b for a, b in taken):
            found.append((kind, start, end, score))
            taken.append((start, end))
    return sorted(found, key=lambda s: (s[1], KINDS.index(s[0])))


def mask(text: str, spans: list[tuple[str, int, int, float]]) -> str:
    """Replace each span by its kind in capitals; overlapping spans become one mask."""
    parts, done = [], 0
    for kind, start, end, _ in spans:
        if start >= done:
            parts += [text[done:start], f"<{kind.upper()}>"]
        done = max(done, end)
    return "".join([*parts, text[done:]])


def personal_data(documents: DataFrame, text: str = "text", spans: str = "pii", masked: str | None = None) -> DataFrame:
    """Add the column ``spans`` with all personal data found in each whole text.

    With ``masked``, also add the text with its spans replaced (it may name
    the text column itself). A null text has no spans and stays null. Every
    row and every other column is kept, apart from one that an added column
    replaces.
    """
    added = {spans: (_SPANS, SPANS)} | ({masked: (pa.string(), "string")} if masked else {})
    kept = [c for c in documents.columns if c not in added]
    source = documents.select(*[f"`{c}`" for c in kept], documents[text].alias("text to search"))
    fields = [f"`{f.name}` {f.dataType.simpleString()}" for f in source.schema.fields[:-1]]

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text to search"):
            texts = batch.column(len(kept)).to_pylist()
            found = [find_spans(t) if t else [] for t in texts]
            new = [pa.array([[dict(zip(("kind", "start", "end", "score"), s)) for s in f] for f in found], _SPANS)]
            if masked:
                new.append(pa.array([t and mask(t, f) for t, f in zip(texts, found)], pa.string()))
            yield pa.RecordBatch.from_arrays([*batch.columns[:-1], *new], names=[*kept, *added])

    return source.mapInArrow(search, ", ".join([*fields, *(f"`{c}` {kind}" for c, (_, kind) in added.items())]))
