"""Find credentials in texts: keywords first, patterns only where a keyword stands, then checksums."""

from __future__ import annotations

import re
import zlib
from collections.abc import Iterator

import ahocorasick
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: In this order spans with one start are listed.
KINDS = ("assign", "access", "hex", "github", "npm")
ASSIGN = re.compile(r"""(?:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.I | re.A)
ACCESS = re.compile("AKIA[A-Z0-9]+")
HEX = re.compile("[0-9a-f]{32,}")
GITHUB = re.compile("gh[pousr]_([0-9A-Za-z]{30})([0-9A-Za-z]{6})(?![0-9A-Za-z])")
NPM = re.compile("npm_([0-9A-Za-z]{30})([0-9A-Za-z]{6})(?![0-9A-Za-z])")
KEYWORDS = {
    **dict.fromkeys(("password", "passwd", "secret", "token", "apikey", "api_key"), "assign"),
    "akia": "access",
    **dict.fromkeys(("ghp_", "gho_", "ghu_", "ghs_", "ghr_"), "github"),
    "npm_": "npm",
}
PATTERNS = {"assign": ASSIGN, "access": ACCESS, "github": GITHUB, "npm": NPM}
BASE62 = "0123456789ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz"


def _checksum(text: str) -> str:
    """The CRC-32 of a token's body in six base-62 digits, as some issuers append it."""
    value, digits = zlib.crc32(text.encode()), ""
    for _ in range(6):
        value, digit = divmod(value, 62)
        digits = BASE62[digit] + digits
    return digits


def _valid(kind: str, match: re.Match[str]) -> bool:
    if kind == "assign":
        return len(match[1]) >= 8
    if kind == "access":
        return len(match[0]) >= 16
    return _checksum(match[1]) == match[2]


def _automaton() -> ahocorasick.Automaton:
    words = ahocorasick.Automaton()
    for word, kind in KEYWORDS.items():
        words.add_word(word, (len(word), kind))
    words.make_automaton()
    return words


def secret_spans(text: str, words: ahocorasick.Automaton) -> list[tuple[str, int, int]]:
    """Kind, start and end (exclusive, in code points) of each secret, by start and then kind.

    Patterns are tried at keywords only. A keyword inside an earlier match of its kind is passed
    over, whether that match proved valid or not, so the matches are the leftmost ones that do not overlap.
    """
    found, after = [], dict.fromkeys(PATTERNS, 0)
    folded = text.lower() if text.isascii() else text.encode().lower().decode()  # A to Z only, so places stay
    hits = sorted((end + 1 - length, kind) for end, (length, kind) in words.iter(folded))
    for start, kind in hits:
        if start >= after[kind] and (match := PATTERNS[kind].match(text, start)):
            after[kind] = match.end()
            if _valid(kind, match):
                found.append((kind, start, match.end()))
    found += [("hex", *match.span()) for match in HEX.finditer(text)]
    return sorted(found, key=lambda x: (x[1], KINDS.index(x[0])))


def _scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    words = _automaton()
    kind = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32())]))
    for batch in batches:
        spans = [[dict(zip(("kind", "start", "end"), x)) for x in secret_spans(t or "", words)] for t in batch.column(1).to_pylist()]
        yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(spans, kind)], ["id", "spans"])


def find_secrets(documents: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Secrets in every text: a row per document with ``id`` and ``spans`` of kind, start and end in code points.

    Kinds: ``assign`` (a password, secret, token or key with a value of 8 characters or more),
    ``access`` (an access key id), ``hex`` (32 or more lower-case hexadecimal digits), ``github`` and
    ``npm`` (tokens whose last six characters are the checksum of the rest). Null and empty texts
    have none; other columns are ignored and repeated rows are scanned each.
    """
    rows = documents.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"))
    return rows.mapInArrow(_scan, f"id {rows.schema['id'].dataType.simpleString()}, spans array<struct<kind:string,start:int,end:int>>")
