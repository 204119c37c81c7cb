"""Secrets in text: keywords first, patterns only where a keyword stands, then checksums.

One Aho-Corasick pass finds every keyword of every kind.  A kind's regular expression is
then matched at the keyword alone, so ordinary prose costs one pass.  A run of hexadecimal
digits has no keyword; a run of 24 must cover one of every 24th byte, so those bytes are
looked at instead.  Tokens that carry a checksum count only if it holds.
"""

from __future__ import annotations

import re
import string
import zlib
from collections.abc import Callable

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from tickertape.llm.batches import append_columns, as_bytes, once_per_worker

ASSIGN = re.compile(rb"""(?:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.I)
ACCESS = re.compile(rb"AKIA[A-Z0-9]+")
HEX = re.compile(rb"[0-9a-f]+")
CODE_HOST = re.compile(rb"(?:gh[opusr]|npm)_([A-Za-z0-9]{36})(?![A-Za-z0-9])")
# Up to the key's own end, over header lines with hyphens, but never into another key.
PRIVATE_KEY = re.compile(
    rb"-----BEGIN ([A-Z0-9 ]*PRIVATE KEY(?: BLOCK)?)-----"
    rb"(?:[^-]++|-(?!----(?:BEGIN [A-Z0-9 ]*PRIVATE KEY(?: BLOCK)?|END \1)-----))*+-----END \1-----")

BASE62 = string.digits + string.ascii_uppercase + string.ascii_lowercase
SHORTEST_HEX = 24


def checksum_holds(match: re.Match) -> bool:
    """The last six characters are the base-62 CRC-32 of the thirty before them."""
    body, check = match[1][:30], match[1][30:].decode()
    value = 0
    for char in check:
        value = value * 62 + BASE62.index(char)
    return value == zlib.crc32(body)


# Kind: its keywords in lower case, its pattern, and the test of a match.  The order settles ties.
KINDS: dict[str, tuple[tuple[str, ...], re.Pattern, Callable[[re.Match], bool]]] = {
    "assign": (("password", "passwd", "secret", "token", "api_key", "apikey"), ASSIGN, lambda m: len(m[1]) >= 6),
    "access": (("akia",), ACCESS, lambda m: len(m[0]) >= 20),
    "hex": ((), HEX, lambda m: len(m[0]) >= SHORTEST_HEX),
    "code_host": (("gho_", "ghp_", "ghu_", "ghs_", "ghr_", "npm_"), CODE_HOST, checksum_holds),
    "private_key": (("-----begin ",), PRIVATE_KEY, lambda m: True),
}
_RANK = {kind: place for place, kind in enumerate(KINDS)}
_IS_HEX = np.isin(np.arange(256), list(b"0123456789abcdef"))


def _keywords() -> ahocorasick.Automaton:
    automaton = ahocorasick.Automaton()
    for kind, (words, _, _) in KINDS.items():
        for word in words:
            automaton.add_word(word, (kind, len(word)))
    automaton.make_automaton()
    return automaton


def _hex_starts(data: bytes) -> list[int]:
    """Starts of the hexadecimal runs that cover a sampled byte and another twelve bytes away."""
    codes = np.frombuffer(data, np.uint8)
    step = SHORTEST_HEX // 2
    sampled = _IS_HEX[codes[::step]]
    starts, done = [], 0
    for place in (np.flatnonzero(sampled[1:] & sampled[:-1]) * step).tolist():
        if place < done:
            continue
        start = place
        while start > done and _IS_HEX[codes[start - 1]]:
            start -= 1
        done = HEX.match(data, start).end()
        starts.append(start)
    return starts


def find_secrets(data: bytes) -> list[tuple[int, str, int]]:
    """(start, kind, end) of every secret, as byte offsets, by start and then kind.

    Within a kind, matches are leftmost and don't overlap, and a match that fails its test
    still uses up its text.
    """
    hits = [(end - length + 1, kind) for end, (kind, length) in once_per_worker("secret keywords", _keywords).iter(data.lower().decode("latin-1"))]
    hits.sort()
    hits.extend((start, "hex") for start in _hex_starts(data))
    used = dict.fromkeys(KINDS, 0)
    found = []
    for start, kind in hits:
        if start < used[kind]:
            continue
        _, pattern, holds = KINDS[kind]
        if match := pattern.match(data, start):
            used[kind] = match.end()
            if holds(match):
                found.append((start, kind, match.end()))
    return sorted(found, key=lambda span: (span[0], _RANK[span[1]]))


def to_code_points(data: bytes, spans: list[tuple[int, str, int]]) -> list[tuple[int, str, int]]:
    """The same spans counted in characters instead of bytes."""
    if not spans or data.isascii():
        return spans
    starts = (np.frombuffer(data, np.uint8) & 0xC0) != 0x80
    before = np.concatenate([[0], np.cumsum(starts)])
    return [(int(before[start]), kind, int(before[end])) for start, kind, end in spans]


def _scan_batch(texts: pa.Array) -> dict:
    rows = [to_code_points(data or b"", find_secrets(data or b"")) for data in as_bytes(texts)]
    spans = [[{"kind": kind, "start": start, "end": end} for start, kind, end in row] for row in rows]
    return {"secrets": pa.array(spans, pa.list_(pa.struct(
        [("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())])))}


def scan(docs: DataFrame, text: str = "text", drop_text: bool = True) -> DataFrame:
    """`docs` with column `secrets`: kind, start and end of each, in characters; none for a null text."""
    return append_columns(docs, text, _scan_batch, "secrets array<struct<kind:string,start:long,end:long>>", drop_text)


def redact_bytes(data: bytes) -> bytes:
    """The text with each stretch of secrets replaced by the kind of its first one in brackets."""
    out, done = [], 0
    for start, kind, end in find_secrets(data):
        if start >= done:
            out += [data[done:start], f"[{kind}]".encode()]
        done = max(done, end)
    return b"".join([*out, data[done:]]) if out else data


def redact(docs: DataFrame, text: str = "text") -> DataFrame:
    """`docs` with the secrets in `text` replaced; texts without one, and nulls, stay as they are."""
    def kernel(texts: pa.Array) -> dict:
        return {"_clean": pa.array([d if d is None else redact_bytes(d) for d in as_bytes(texts)], pa.binary()).cast(pa.string())}

    clean = append_columns(docs, text, kernel, "_clean string", drop_source=True)
    return clean.withColumnRenamed("_clean", text).select(docs.columns)
