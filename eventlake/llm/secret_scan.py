"""Find and redact secrets in texts.

Known forms (assignments to password-like names, cloud access keys, long
hexadecimal strings) are found by patterns.  Unknown ones are found by their
randomness: over each candidate string a window slides one character at a
time, and wherever the Shannon entropy of its characters is high for their
class, the window is a part of a secret.  An allow-list suppresses strings that
look random but are harmless.

Null and empty texts have no secrets.  The work is linear in the length of a
text, also for one long string without white space.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

KINDS = ("assign", "access", "hex", "entropy")
SPANS = "array<struct<kind:string,start:bigint,end:bigint>>"
_SPANS = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())]))

_ASSIGN = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
                     re.ASCII | re.IGNORECASE)
_ACCESS = re.compile(r"AKIA[A-Z0-9]{16,}")
_HEX = re.compile(r"[0-9a-f]{24,}")

WINDOW = 20
_CANDIDATE = re.compile(r"[A-Za-z0-9+/_-]{%d,}" % WINDOW)
# Character classes with the entropy, in bits a character, from which a window of 20 counts as random.
# Twenty random characters measure about 3.4 bits in hexadecimal and 4.1 in base64; prose stays below 3.7.
CLASSES = ((re.compile(r"[0-9A-Fa-f]{%d,}" % WINDOW), 3.0), (re.compile(r"[A-Za-z0-9+/_-]{%d,}" % WINDOW), 3.8))
# Harmless strings: words without a digit (joined or not), plain numbers, UUIDs, dated or numbered paths.
ALLOWED = tuple(map(re.compile, (
    r"[A-Za-z/_+-]+", r"[0-9/_+-]+", r"[0-9A-Fa-f]{8}(-[0-9A-Fa-f]{4}){3}-[0-9A-Fa-f]{12}",
    r"/?([a-z]+|[0-9]+)([/_-]([a-z]+|[0-9]+))+/?")))

# n * log2(n), by n, for the counts that a window can have.
_PART = [0.0] + [n * math.log2(n) for n in range(1, WINDOW + 1)]


def random_windows(run: str, least: float) -> Iterator[tuple[int, int]]:
    """Merged spans of the windows of ``run`` whose entropy is ``least`` or more.

    The entropy of a window is log2(w) - sum(n * log2(n)) / w over its
    character counts n.  Moving the window changes two counts, so each step
    takes constant time.
    """
    counts: dict[str, int] = {}
    total, most = 0.0, (math.log2(WINDOW) - least) * WINDOW
    start = end = -1
    for i, c in enumerate(run):
        if i >= WINDOW:
            old = run[i - WINDOW]
            n = counts[old]
            counts[old] = n - 1
            total += _PART[n - 1] - _PART[n]
        n = counts.get(c, 0)
        counts[c] = n + 1
        total += _PART[n + 1] - _PART[n]
        if i >= WINDOW - 1 and total <= most + 1e-9:
            at = i - WINDOW + 1
            if at > end:
                if end >= 0:
                    yield start, end
                start = at
            end = i + 1
    if end >= 0:
        yield start, end


def uncovered(spans: list[tuple[int, int]], known: list[tuple[int, int]]) -> Iterator[tuple[int, int]]:
    """The parts of ``spans`` that no span of ``known`` covers; both are sorted, and ``spans`` don't overlap."""
    at = 0
    for a, b in spans:
        while at < len(known) and known[at][1] <= a:
            at += 1
        k = at
        while a < b and k < len(known) and known[k][0] < b:
            if a < known[k][0]:
                yield a, known[k][0]
            a = max(a, known[k][1])
            k += 1
        if a < b:
            yield a, b


def _merged(spans: list[tuple[int, int]]) -> list[tuple[int, int]]:
    """Sorted spans without overlap that cover the same characters."""
    out: list[tuple[int, int]] = []
    for a, b in sorted(spans):
        if out and a <= out[-1][1]:
            out[-1] = out[-1][0], max(b, out[-1][1])
        else:
            out.append((a, b))
    return out


def find_secrets(text: str | None, allowed: tuple[re.Pattern, ...] = ALLOWED) -> list[tuple[int, int, str]]:
    """Spans (start, end, kind) in code points, by start and then by the order of ``KINDS``.

    Matches of one pattern don't overlap each other, those of two may.  Entropy
    spans hold what no pattern's span covers.
    """
    if not text:
        return []
    found = [(m.start(), m.end(), "assign") for m in _ASSIGN.finditer(text) if len(m[2]) >= 6]
    found += [(m.start(), m.end(), "access") for m in _ACCESS.finditer(text)]
    found += [(m.start(), m.end(), "hex") for m in _HEX.finditer(text)]
    spans: list[tuple[int, int]] = []
    for m in _CANDIDATE.finditer(text):
        if any(a.fullmatch(m[0]) for a in allowed):
            continue
        for pattern, least in CLASSES:
            for run in pattern.finditer(m[0]):
                spans += [(m.start() + run.start() + a, m.start() + run.start() + b)
                          for a, b in random_windows(run[0], least)]
    known = _merged([x[:2] for x in found])
    found += [(a, b, "entropy") for a, b in uncovered(_merged(spans), known)]
    return sorted(found, key=lambda x: (x[0], KINDS.index(x[2]), x[1]))


def secret_spans(text: Column) -> Column:
    """The secrets of a text as an array of (kind, start, end), empty for null."""

    def scan(texts: pa.Array) -> pa.Array:
        return pa.array([[{"kind": k, "start": a, "end": b} for a, b, k in find_secrets(t.as_py())] for t in texts],
                        type=_SPANS)

    return F.arrow_udf(scan, SPANS)(text)


def redact(text: Column, mask: str = "[secret]") -> Column:
    """The text with each secret (overlapping ones as one) replaced by ``mask``; null stays null."""

    def clean(text: str | None) -> str | None:
        parts, at = [], 0
        for a, b, _ in find_secrets(text):
            if a > at or not parts:
                parts += [text[at:a], mask]
            at = max(at, b)
        return "".join([*parts, text[at:]]) if parts else text

    return F.arrow_udf(lambda texts: pa.array([clean(t.as_py()) for t in texts], type=pa.string()), "string")(text)


def secret_report(docs: DataFrame) -> DataFrame:
    """Per document (``doc_id``, ``text``): its secrets, how many of each known form, and a digest of those."""
    listed = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    number = lambda kind: F.size(F.filter("found", lambda s: s["kind"] == kind)).cast("long")
    return docs.select("doc_id", secret_spans(F.col("text")).alias("found")).select(
        "doc_id", *(number(k).alias(f"n_{k}") for k in KINDS[:3]),
        F.sha2(listed(F.filter("found", lambda s: s["kind"] != "entropy")), 256).alias("base_sha256"),
        listed(F.col("found")).alias("spans"), number("entropy").alias("n_entropy"))
