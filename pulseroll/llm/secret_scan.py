"""Secret scan with structural confirmation.

Patterns find secrets that announce themselves: an assignment to a telling name, an
access key id, a long run of hex digits. Everything else that merely looks encoded is
decoded and reported only if its content has the structure of a key: a private or
public key whose nested lengths add up, or a signed token whose header names its
algorithm.
"""

from __future__ import annotations

import base64
import binascii
import json
import re
from collections.abc import Iterator
from itertools import accumulate

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

ASSIGNMENT = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
                        re.ASCII | re.IGNORECASE)
ACCESS_KEY = re.compile(r"AKIA[A-Z0-9]+")
HEX = re.compile(r"[0-9a-f]{24,}")
#: Three base64url parts; the first starts with the encoding of {" or of { and a space.
SIGNED_TOKEN = re.compile(r"(?<![A-Za-z0-9_-])e[wy][A-Za-z0-9_-]+\.[A-Za-z0-9_-]+\.[A-Za-z0-9_-]*")
#: Base64 of a DER sequence with a long-form or sizeable short-form length, or of an OpenSSH
#: key. Lines may be indented, and their breaks written out as in JSON.
ENCODED_KEY = re.compile(r"""(?:(?<![A-Za-z0-9+/])|(?<=\\[nr]))(?:M[A-P]|b3BlbnNzaC1rZXktdjE)[A-Za-z0-9+/]{30,}
    (?:[\x20\t]*(?:(?:\\+r)?\\+n|\r?\n)[\x20\t]*[A-Za-z0-9+/]+)*={0,2}""", re.X)
KEY_START = re.compile(r"(?:M[A-P]|b3BlbnNzaC1rZXktdjE)[A-Za-z0-9+/]{30,}")
KEY_LINE = re.compile(r"\\+[rn]|([A-Za-z0-9+/]+)")
#: Hex of a DER sequence, in either case.
HEX_KEY = re.compile(r"(?<![0-9A-Fa-f])30[0-9A-Fa-f]{40,}")

#: Kinds in the order in which spans that start together are listed.
BASE_KINDS = ("assign", "access", "hex")
KINDS = (*BASE_KINDS, "signed_token", "key")

OPENSSH = b"openssh-key-v1\0"
#: Object ids of encryption by password start with one of these.
PASSWORD_BASED = (b"\x2a\x86\x48\x86\xf7\x0d\x01\x05", b"\x2a\x86\x48\x86\xf7\x0d\x01\x0c\x01")
INTEGER, BIT_STRING, OCTET_STRING, OBJECT_ID, SEQUENCE = 0x02, 0x03, 0x04, 0x06, 0x30


def der_fields(data: bytes) -> list[tuple[int, bytes]] | None:
    """Tags and contents of consecutive DER values, or None if lengths don't add up."""
    fields, at = [], 0
    while at < len(data):
        if at + 2 > len(data):
            return None
        tag, length, at = data[at], data[at + 1], at + 2
        if length >= 0x80:
            size = length & 0x7F
            if not 1 <= size <= 4 or at + size > len(data):
                return None
            length, at = int.from_bytes(data[at:at + size], "big"), at + size
        if at + length > len(data):
            return None
        fields.append((tag, data[at:at + length]))
        at += length
    return fields


def key_size(data: bytes) -> int | None:
    """Length in bytes of the DER value or OpenSSH key that the data starts with, by its own
    length fields, or None if they don't fit."""
    if not data.startswith(OPENSSH):
        size = data[1] & 0x7F if len(data) > 1 and data[1] >= 0x80 else 0
        if len(data) < 2 + size or size > 4 or data[1] == 0x80:
            return None
        return 2 + size + (int.from_bytes(data[2:2 + size], "big") if size else data[1])
    at, left = len(OPENSSH), 3
    while left:
        at += 4 + int.from_bytes(data[at:at + 4], "big")
        left -= 1
        if at + 4 > len(data):
            return None
    left = int.from_bytes(data[at:at + 4], "big") + 1
    at += 4
    while left:
        if at + 4 > len(data):
            return None
        at += 4 + int.from_bytes(data[at:at + 4], "big")
        left -= 1
    return at if at <= len(data) else None


def is_key(data: bytes) -> bool:
    """Whether the bytes are an OpenSSH key, or one DER sequence laid out as a key: numbers
    only (RSA, DSA), a version and a secret (EC), an algorithm's object id beside the
    wrapped key, or a password-based cipher beside the encrypted one."""
    if data.startswith(OPENSSH):
        return key_size(data) == len(data)
    outer = der_fields(data)
    if not outer or len(outer) != 1 or outer[0][0] != SEQUENCE:
        return False
    inner = der_fields(outer[0][1])
    if not inner or len(inner) < 2:
        return False
    tags = [tag for tag, _ in inner]
    if set(tags) == {INTEGER}:
        return max(len(value) for _, value in inner) >= 32
    if tags[:2] == [INTEGER, OCTET_STRING]:
        return len(inner[1][1]) >= 16
    algorithm = inner[1 if tags[0] == INTEGER else 0]
    wrapped = tags[2:3] == [OCTET_STRING] if tags[0] == INTEGER else tags[1:2] == [BIT_STRING]
    named = der_fields(algorithm[1]) if algorithm[0] == SEQUENCE else None
    if tags == [SEQUENCE, OCTET_STRING]:
        wrapped = bool(named) and named[0][1].startswith(PASSWORD_BASED)
    return wrapped and bool(named) and named[0][0] == OBJECT_ID


def is_signed_token(text: str) -> bool:
    """Whether the first part of a dotted token decodes to a header that names its algorithm."""
    header = text.split(".", 1)[0]
    try:
        content = json.loads(base64.urlsafe_b64decode(header + "=" * (-len(header) % 4)))
    except (ValueError, RecursionError):
        return False
    return isinstance(content, dict) and isinstance(content.get("alg"), str)


def _decoded(text: str) -> bytes:
    try:
        return base64.b64decode(text + "=" * (-len(text) % 4))
    except binascii.Error:
        return b""


def encoded_keys(text: str) -> Iterator[tuple[int, int]]:
    """Start and end of every key in base64. A key ends with the line where its own length
    fields end, whatever text follows."""
    for match in ENCODED_KEY.finditer(text):
        lines = [m.span(1) for m in KEY_LINE.finditer(text, *match.span()) if m[1]]
        plain = "".join(text[a:b] for a, b in lines)
        begins = list(accumulate((b - a for a, b in lines), initial=0))
        ends = {at: i for i, at in enumerate(begins)}
        i = 0
        while i < len(lines):
            begin, last = begins[i], None
            if KEY_START.match(text, *lines[i]):
                size = key_size(_decoded(plain[begin:] if plain[begin] == "b" else plain[begin:begin + 8]))
                last = ends.get(begin + -(-size * 4 // 3)) if size else None
            if last and is_key(_decoded(plain[begin:begins[last]])):
                yield lines[i][0], match.end() if last == len(lines) else lines[last - 1][1]
                i = last
            else:
                i += 1


def find_spans(text: str | None) -> list[tuple[int, int, str]]:
    """Start, end and kind of every secret, in order of start and then of kind."""
    if not text:
        return []
    spans = [(m.start(), m.end(), "assign") for m in ASSIGNMENT.finditer(text) if len(m[2]) >= 6]
    if "AKIA" in text:
        spans += [(m.start(), m.end(), "access") for m in ACCESS_KEY.finditer(text) if len(m[0]) >= 20]
    spans += [(m.start(), m.end(), "hex") for m in HEX.finditer(text)]
    if "ey" in text or "ew" in text:
        spans += [(m.start(), m.end(), "signed_token") for m in SIGNED_TOKEN.finditer(text) if is_signed_token(m[0])]
    spans += [(start, end, "key") for start, end in encoded_keys(text)]
    spans += [(m.start(), m.end(), "key") for m in HEX_KEY.finditer(text) if len(m[0]) % 2 == 0 and is_key(bytes.fromhex(m[0]))]
    return sorted(spans, key=lambda s: (s[0], KINDS.index(s[2]), s[1]))


def scan_secrets(documents: DataFrame, *, text: str = "text", spans: str = "secrets") -> DataFrame:
    """The documents with a column ``spans``: an array of (start, end, kind), offsets in
    code points, end exclusive.

    Null and empty texts have an empty array. Every row is judged by itself, repeated
    ones too; an existing column of the new name is replaced.
    """
    @F.pandas_udf("array<struct<start: bigint, end: bigint, kind: string>>")
    def find(texts: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for some in texts:
            yield some.map(lambda t: [{"start": s, "end": e, "kind": k} for s, e, k in find_spans(t)], na_action=None)

    return documents.withColumn(spans, find(F.col(text)))


def mask_secrets(documents: DataFrame, *, text: str = "text", spans: str = "secrets", mask: str = "[secret]") -> DataFrame:
    """The documents with every span found by ``scan_secrets`` replaced by ``mask``.
    Overlapping spans are replaced once; ``spans`` is dropped."""
    @F.pandas_udf("string")
    def replace(texts: pd.Series, found: pd.Series) -> pd.Series:
        return pd.Series([masked(t, s, mask) for t, s in zip(texts, found)], dtype=object)

    hidden = F.when(F.size(spans) > 0, replace(F.col(text), F.col(spans))).otherwise(F.col(text))
    return documents.withColumn(text, hidden).drop(spans)


def masked(text: str | None, spans, mask: str) -> str | None:
    if text is None or len(spans) == 0:
        return text
    kept, at = [], 0
    for span in spans:
        if span["start"] >= at:
            kept += [text[at:span["start"]], mask]
        at = max(at, span["end"])
    return "".join(kept) + text[at:]
