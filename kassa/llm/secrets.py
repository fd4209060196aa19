"""Secrets in texts: credential patterns, and high-entropy strings that no pattern names.

Pattern kinds: ``assign`` (a value assigned to a password-like name),
``access`` (access key ids) and ``hex`` (long hexadecimal strings).

Kind ``entropy``: in every run of key-like characters a window slides by one
character. Its Shannon entropy is kept up to date by changing the counts of
the character that enters and the one that leaves. Where it reaches the
threshold of the run's character class, the window is part of a secret;
overlapping windows merge. Runs on the allow list (identifiers, paths and
file names, padding and plain sequences) are left out. The allow list never
suppresses a pattern's finding.
"""

from __future__ import annotations

import math
import re

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

from kassa.llm.common import text_bytes

#: Kinds in the order in which spans that start together are listed.
KINDS = ("assign", "access", "hex", "entropy")
ASSIGN = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
                    re.ASCII | re.IGNORECASE)
ACCESS = re.compile(r"AKIA[A-Z0-9]+")
HEX = re.compile(r"[0-9a-f]{24,}")
RUN = re.compile(r"[A-Za-z0-9+/_=-]{20,}")
NAMES = (b"password", b"passwd", b"secret", b"token", b"apikey", b"api_key")

WINDOW = 20
#: Least entropy in bits per character of a window, by the characters that the run is made of. A random window of 20
#: characters has about 3.4 bits in hexadecimal digits and about 4.1 in letters and digits.
THRESHOLDS = {"hex": 3.0, "mixed": 3.7}
ALLOWED = re.compile(
    r"[0-9a-fA-F]{8}(-[0-9a-fA-F]{4}){3}-[0-9a-fA-F]{12}"  # a UUID
    r"|([A-Za-z]+[/_=-])*[A-Za-z]+"  # words joined by separators, such as paths and options
    r"|[0-9+/_=-]+"  # numbers, dates and rulers
    r"|.*(0123456789|abcdefghij|ABCDEFGHIJ).*")  # alphabets and other sequences

#: Characters outside key-like runs become spaces, so that a text is cut into runs by one split.
_CUT = bytes(c if re.match(rb"[A-Za-z0-9+/_=-]", bytes([c])) else 32 for c in range(256))
_TERMS = [0.0] + [n * math.log2(n) for n in range(1, 4096)]


def character_class(run: str) -> str | None:
    """The class whose threshold holds for a run; None for runs that are letters or digits only."""
    if re.fullmatch(r"[0-9a-f]+|[0-9A-F]+", run):
        return "hex"
    return "mixed" if re.search(r"[0-9]", run) and re.search(r"[A-Za-z]", run) else None


def entropy_spans(run: str, threshold: float, window: int = WINDOW) -> list[tuple[int, int]]:
    """Merged spans of the windows of ``run`` with at least ``threshold`` bits of entropy per character."""
    counts: dict[str, int] = {}
    total, spans, full = 0.0, [], math.log2(window)  # total: sum of n * log2(n) over the window's characters
    for end, entering in enumerate(run, 1):
        n = counts.get(entering, 0)
        total += _TERMS[n + 1] - _TERMS[n]
        counts[entering] = n + 1
        if end > window:
            n = counts[run[end - window - 1]]
            total += _TERMS[n - 1] - _TERMS[n]
            counts[run[end - window - 1]] = n - 1
        if end >= window and full - total / window >= threshold - 1e-9:
            if spans and end - window <= spans[-1][1]:
                spans[-1] = (spans[-1][0], end)
            else:
                spans.append((end - window, end))
    return spans


def find_secrets(data: bytes) -> list[tuple[str, int, int]]:
    """Kind, start and end (in code points, end exclusive) of all secrets of a UTF-8 text, by start, then kind."""
    lower = data.lower()
    named = any(name in lower for name in NAMES)
    # Every other kind lies in a run of at least 20 key-like characters.
    long_run = any(len(run) >= 20 for run in data.translate(_CUT).split())
    if not (named or long_run):
        return []
    text, found = data.decode("utf-8", "replace"), []
    if named:
        found += [("assign", *m.span()) for m in ASSIGN.finditer(text) if len(m[2]) >= 6]
    if long_run:
        found += [("access", *m.span()) for m in ACCESS.finditer(text) if len(m[0]) >= 20]
        found += [("hex", *m.span()) for m in HEX.finditer(text)]
        base = found[:]
        for m in RUN.finditer(text):
            kind = character_class(m[0])
            if kind and not ALLOWED.fullmatch(m[0]):
                spans = ((m.start() + a, m.start() + b) for a, b in entropy_spans(m[0], THRESHOLDS[kind]))
                found += [("entropy", a, b) for a, b in spans if not any(s <= a and b <= e for _, s, e in base)]
    return sorted(found, key=lambda x: (x[1], KINDS.index(x[0])))


def redact_text(data: bytes, mask: str) -> str:
    """The text with every stretch of overlapping secrets replaced by ``mask``."""
    spans = find_secrets(data)
    text, parts, at = data.decode("utf-8", "replace"), [], 0
    reach = 0
    for _, start, end in spans:
        if start >= reach:
            parts += [text[at:start], mask]
        reach = max(reach, end)
        at = reach
    return "".join([*parts, text[at:]])


def secrets(text: Column) -> Column:
    """All secrets of a text column: an array of (kind, start, end) by start; empty for null and clean texts."""
    span = pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())])

    @F.arrow_udf("array<struct<kind:string,start:bigint,end:bigint>>")
    def of_batch(texts: pa.Array) -> pa.Array:
        found = [[dict(zip(("kind", "start", "end"), s)) for s in find_secrets(t.as_py())] for t in texts]
        return pa.array(found, pa.list_(span))

    return of_batch(text_bytes(text))


def redacted(text: Column, mask: str = "[secret]") -> Column:
    """The text column with its secrets replaced by ``mask``; null stays null."""
    @F.arrow_udf(T.StringType())
    def of_batch(texts: pa.Array) -> pa.Array:
        return pa.array([None if t is None else redact_text(t, mask) for t in texts.to_pylist()], pa.string())

    return of_batch(text.cast("binary"))
