"""Secrets in text: known shapes, and strings that compression finds too novel for their place.

Besides assignments, access keys and long hexadecimal runs, any long string
of letters and digits near a word such as ``secret`` or ``auth`` is a
candidate. It is compressed together with the text around it, with a
zstandard dictionary of common identifiers. Text that repeats its
surroundings or known identifiers adds few bytes; keys add nearly one byte
for each of their characters' worth of entropy, and are reported.
"""

from __future__ import annotations

import hashlib
import re

import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

KINDS = ("assign", "access", "hex", "novel")
ASSIGNMENT = re.compile(
    r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.I | re.A)
ASSIGNED_WORDS = ("password", "passwd", "secret", "token", "apikey", "api_key")
ACCESS_KEY = re.compile(r"AKIA[A-Z0-9]{12,}")
HEX_RUN = re.compile(r"[0-9a-f]{32,}")
CANDIDATE = re.compile(r"[A-Za-z0-9+/_=-]{16,}")
DIGIT, LETTER = re.compile(r"[0-9]"), re.compile(r"[A-Za-z]")
SENSITIVE = re.compile(r"secret|passw|passphrase|pwd|token|auth|credential|private|signature|bearer|api.?key|access.?key",
                       re.I | re.A)
IDENTIFIERS = (b"0123456789 abcdefghijklmnopqrstuvwxyz ABCDEFGHIJKLMNOPQRSTUVWXYZ undefined placeholder changeme "
               b"your_secret_here your-api-key example localhost 127.0.0.1 application/json Content-Type Authorization: "
               b"Bearer Basic username password passwd secret_key access_key private_key client_secret refresh_token "
               b"access_token session_token api_key api-key apikey config settings environment production development ")
ASSIGNED_CHARS = 8
CONTEXT_CHARS = 48
AROUND_CHARS = 256
NOVEL_SHARE = 0.55
LEVEL = 3
PLACEHOLDER = "[SECRET]"

Span = tuple[int, int, int]


class NoveltyMeter:
    """Marginal compressed bytes of a string in its surroundings."""

    def __init__(self, identifiers: bytes = IDENTIFIERS) -> None:
        known = zstandard.ZstdCompressionDict(identifiers, dict_type=zstandard.DICT_TYPE_RAWCONTENT)
        known.precompute_compress(level=LEVEL)
        self._compressor = zstandard.ZstdCompressor(dict_data=known, write_content_size=False, write_dict_id=False)

    def added_bytes(self, before: str, candidate: str, after: str) -> int:
        around = (before + "\n" + after + "\n").encode()
        return len(self._compressor.compress(around + candidate.encode())) - len(self._compressor.compress(around))


def base_spans(text: str) -> list[Span]:
    """Spans (start, kind number, end) of the three known shapes, in text order."""
    found: list[Span] = []
    lowered = text.lower()
    if any(word in lowered for word in ASSIGNED_WORDS):
        found += [(hit.start(), 0, hit.end()) for hit in ASSIGNMENT.finditer(text)
                  if hit.end(2) - hit.start(2) >= ASSIGNED_CHARS]
    if "AKIA" in text:
        found += [(hit.start(), 1, hit.end()) for hit in ACCESS_KEY.finditer(text)]
    found += [(hit.start(), 2, hit.end()) for hit in HEX_RUN.finditer(text)]
    return sorted(found)


def _surroundings(text: str, start: int, end: int) -> tuple[str, str]:
    """Text before and after a candidate, with further copies of it blanked: a key is no less novel for standing twice.

    Copies are those of its longest part between equal signs, so that ``key=...`` and the bare key count as one.
    """
    copy = max(text[start:end].split("="), key=len)
    if len(copy) < ASSIGNED_CHARS:
        copy = text[start:end]
    reach = AROUND_CHARS + len(copy)  # copies that cross the border are seen whole
    before, after = (part.replace(copy, " " * len(copy)) for part in (text[max(0, start - reach):start], text[end:end + reach]))
    return before[-AROUND_CHARS:], after[:AROUND_CHARS]


def novel_spans(text: str, known: list[Span], meter: NoveltyMeter) -> list[Span]:
    """Further strings in a sensitive place that their surroundings do not explain."""
    if not SENSITIVE.search(text):
        return []
    found, ahead, covered = [], 0, 0
    for hit in CANDIDATE.finditer(text):
        start, end = hit.span()
        while ahead < len(known) and known[ahead][0] < end:
            covered = max(covered, known[ahead][2])
            ahead += 1
        if start < covered or not (DIGIT.search(text, start, end) and LETTER.search(text, start, end)):
            continue
        if not SENSITIVE.search(text, max(0, start - CONTEXT_CHARS), start):
            continue
        before, after = _surroundings(text, start, end)
        added = meter.added_bytes(before, hit.group(), after)
        if added >= NOVEL_SHARE * (end - start):
            found.append((start, 3, end))
    return found


def _written(spans: list[Span]) -> str:
    return ",".join(f"{KINDS[kind]}:{start}:{end}" for start, kind, end in spans)


def scan_secrets(docs: DataFrame) -> DataFrame:
    """Secrets of every document row: counts and a digest of the known shapes, and all spans.

    Positions are code points, ends exclusive. A null or empty text has no
    spans, an empty span list and the digest of the empty string.
    """
    return docs.select("doc_id", _scan()(F.col("text")).alias("found")).select("doc_id", "found.*")


def _scan():
    fields = pa.struct([("n_assign", pa.int64()), ("n_access", pa.int64()), ("n_hex", pa.int64()),
                        ("base_sha256", pa.string()), ("spans", pa.string())])

    @F.arrow_udf("n_assign long, n_access long, n_hex long, base_sha256 string, spans string")
    def scan(texts: pa.Array) -> pa.Array:
        meter, rows = NoveltyMeter(), []
        for value in texts:
            text = value.as_py() or ""
            known = base_spans(text)
            kinds = [kind for _, kind, _ in known]
            rows.append((kinds.count(0), kinds.count(1), kinds.count(2),
                         hashlib.sha256(_written(known).encode()).hexdigest(),
                         _written(sorted(known + novel_spans(text, known, meter)))))
        columns = list(zip(*rows, strict=True)) or [[]] * len(fields)
        return pa.StructArray.from_arrays([pa.array(column, field.type) for column, field
                                           in zip(columns, fields, strict=True)], fields=list(fields))

    return scan


def redacted(text: str, meter: NoveltyMeter) -> str:
    """The text with every secret replaced by a placeholder; overlapping spans become one."""
    known = base_spans(text)
    pieces, at = [], 0
    for start, _, end in sorted(known + novel_spans(text, known, meter)):
        if start >= at:
            pieces += [text[at:start], PLACEHOLDER]
        at = max(at, end)
    return "".join(pieces) + text[at:]


def without_secrets() -> Column:
    """``text`` with its secrets replaced; null stays null."""

    @F.arrow_udf("string")
    def redact(texts: pa.Array) -> pa.Array:
        meter = NoveltyMeter()
        return pa.array([None if value is None else redacted(value, meter) for value in texts.to_pylist()], pa.string())

    return redact(F.col("text"))
