"""Finding secrets in text: known shapes, and random-looking strings by their entropy.

Known shapes are assignments to names such as ``password``, access keys and long
hexadecimal runs. Everything else is judged by a window that slides over candidate
strings: the Shannon entropy of its characters, kept up to date by counts as the window
moves, must reach the threshold of the smallest alphabet that holds them. An allow list
suppresses random-looking strings that are no secrets.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterator

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillwave.llm.frames import map_texts, packed
from tillwave.sources.tables import read_table

ASSIGN = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?"""
                    r"([A-Za-z0-9+/_.=-]+)", re.ASCII | re.IGNORECASE)
ACCESS = re.compile(r"AKIA[A-Z0-9]{14,}")
HEX = re.compile(r"[0-9a-f]{16,}")
MIN_ASSIGNED = 12
KINDS = ("assign", "access", "hex", "entropy")

WINDOW = 20
# Candidates: unbroken runs of key characters, a window long at least, with a digit.
CANDIDATE = re.compile(r"(?<![A-Za-z0-9+/_=-])(?=[A-Za-z+/_=-]*[0-9])[A-Za-z0-9+/_=-]{20,}")
# Bits per character a window must reach, by the smallest alphabet that holds it. A
# window of 20 different characters has 4.32 bits, 20 random hexadecimal digits about 3.4.
HEX_BITS = 3.0
MIXED_BITS = 3.7
# Random-looking strings that are no secrets: UUIDs, placeholders, and names in words with a
# date or number. They suppress what lies within them, not what follows.
ALLOWED = (
    r"[0-9a-fA-F]{8}(-[0-9a-fA-F]{4}){3}-[0-9a-fA-F]{12}",
    r"(?i)[a-z_-]*(example|placeholder|changeme|dummy|sample)[a-z_-]*[0-9]{0,8}",
    r"([0-9]{4}[-/][0-9]{2}[-/][0-9]{2}[-_/])?[A-Za-z]+([-_/][A-Za-z]+)*([-_/]?[0-9]{1,8}(?![A-Za-z0-9]))?",
)
MASK = "[secret]"

_GAIN = [0.0] + [n * math.log2(n) for n in range(1, WINDOW + 1)]


def random_stretches(candidate: str, window: int = WINDOW) -> list[tuple[int, int]]:
    """Stretches of ``candidate`` covered by windows whose entropy reaches the threshold.

    A window must hold digits and letters. Entropy is log2(w) - sum(n log2 n) / w over the
    character counts n; moving by one character changes two counts, so each step costs
    the same whatever the window's width.
    """
    found: list[tuple[int, int]] = []
    counts: dict[str, int] = {}
    total = 0.0
    digits = letters = beyond_hex = 0
    for i, char in enumerate(candidate):
        for c, step in ((candidate[i - window] if i >= window else "", -1), (char, 1)):
            if c:
                n = counts.get(c, 0)
                counts[c] = n + step
                total += _GAIN[n + step] - _GAIN[n]
                digits += step * c.isdigit()
                letters += step * c.isalpha()
                beyond_hex += step * (c not in "0123456789abcdefABCDEF")
        if i + 1 < window or not digits or not letters:
            continue
        bits = math.log2(window) - total / window
        if bits >= (MIXED_BITS if beyond_hex else HEX_BITS):
            start = i + 1 - window
            if found and start <= found[-1][1]:
                found[-1] = (found[-1][0], i + 1)
            else:
                found.append((start, i + 1))
    return found


def _outside(known: list[tuple[int, int, int]], candidates: Iterator[re.Match[str]]) -> Iterator[tuple[int, int]]:
    """What the ``known`` spans leave of each candidate, both in text order."""
    i, covered = 0, 0
    for m in candidates:
        at = max(m.start(), covered)
        while i < len(known) and known[i][0] < m.end():
            if known[i][0] > at:
                yield at, known[i][0]
            covered = max(covered, known[i][1])
            at = max(at, covered)
            i += 1
        if at < m.end():
            yield at, m.end()


def secret_spans(text: str, allowed: re.Pattern[str]) -> list[tuple[int, int, int]]:
    """(start, end, kind) of every secret in ``text``, in code points, in text order.

    Random stretches are looked for outside the known shapes, and dropped where an allowed
    string holds them.
    """
    spans = [(m.start(), m.end(), 0) for m in ASSIGN.finditer(text)
             if m.end(2) - m.start(2) >= MIN_ASSIGNED]
    spans += [(m.start(), m.end(), 1) for m in ACCESS.finditer(text)]
    spans += [(m.start(), m.end(), 2) for m in HEX.finditer(text)]
    for start, end in _outside(sorted(spans), CANDIDATE.finditer(text)):
        found = random_stretches(text[start:end]) if end - start >= WINDOW else []
        if found:
            harmless = [m.span() for m in allowed.finditer(text[start:end])]
            spans += [(start + s, start + e, 3) for s, e in found
                      if not any(a <= s and e <= b for a, b in harmless)]
    return sorted(spans, key=lambda s: (s[0], s[2]))


def masked(text: str, spans: list[tuple[int, int, int]], mask: str = MASK) -> str:
    """``text`` with each span, overlapping ones as one, replaced by ``mask``."""
    parts, at = [], 0
    for start, end, _ in spans:
        if start >= at:
            parts += [text[at:start], mask]
        at = max(at, end)
    return "".join([*parts, text[at:]])


def _allow_list(patterns: tuple[str, ...]) -> re.Pattern[str]:
    # A global flag may only stand at the start of the joined pattern, so it is scoped.
    return re.compile("|".join(f"(?i:{p[4:]})" if p.startswith("(?i)") else f"(?:{p})"
                               for p in patterns) or r"(?!)")


def find_secrets(docs: DataFrame, allowed: tuple[str, ...] = ALLOWED) -> DataFrame:
    """``doc_id`` and its secrets: an array of (kind, start, end) in text order.

    Null and empty texts have none; repeated rows are reported once each.
    """
    allow = _allow_list(allowed)

    def scan(texts: list[str]) -> dict[str, object]:
        return {"secrets": [[{"kind": KINDS[k], "start": s, "end": e}
                             for s, e, k in secret_spans(t, allow)] for t in texts]}

    return map_texts(docs.select("doc_id", "text"), "text",
                     "secrets array<struct<kind:string,start:int,end:int>>", scan)


def mask_secrets(docs: DataFrame, allowed: tuple[str, ...] = ALLOWED) -> DataFrame:
    """``docs`` with every secret replaced by a mark and ``n_chars`` brought up to date.

    No document is dropped; null texts stay null, and rows without a secret stay as they are.
    """
    allow = _allow_list(allowed)

    def clean(texts: list[str]) -> dict[str, object]:
        out = []
        for text in texts:
            spans = secret_spans(text, allow)
            out.append(masked(text, spans) if spans else None)
        return {"clean_text": out}

    rows = map_texts(docs.select(packed(docs), F.col("text").alias("scanned")), "scanned",
                     "clean_text string", clean)
    changed = F.col("clean_text").isNotNull()
    columns = {"text": F.coalesce("clean_text", "row.text")}
    if "n_chars" in docs.columns:
        columns["n_chars"] = (F.when(changed, F.char_length("clean_text").cast("long"))
                              .otherwise(F.col("row.n_chars")))
    return rows.select(*[columns.get(c, F.col(f"row.`{c}`")).alias(c) for c in docs.columns])


def secret_scan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Secrets per document: counts of each known shape, a digest of those spans, and all
    spans as ``kind:start:end`` joined by commas."""
    found = find_secrets(read_table(spark, tables_dir, "documents"))

    def listing(spans):
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(
            ":", s.kind, s.start.cast("string"), s.end.cast("string"))), ",")

    def of(kind):
        return F.size(F.filter("secrets", lambda s: s.kind == kind)).cast("long")

    known = F.filter("secrets", lambda s: s.kind != "entropy")
    return found.select("doc_id", of("assign").alias("n_assign"), of("access").alias("n_access"),
                        of("hex").alias("n_hex"),
                        F.sha2(listing(known).cast("binary"), 256).alias("base_sha256"),
                        listing(F.col("secrets")).alias("spans"))
