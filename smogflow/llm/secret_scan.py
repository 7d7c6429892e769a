"""Secrets in texts: patterns propose, the structure of the encoded data confirms.

Passwords and tokens next to their names, access keys and long hex strings are
reported as found. Private keys and signed tokens are reported only if they
decode: the bytes must be one well-formed key whose nested lengths add up, or
a token whose header names its algorithm.
"""

from __future__ import annotations

import base64
import binascii
import json
import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from smogflow.llm.common import map_texts, span_list
from smogflow.sources.tables import read_table

ASSIGNED = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.I | re.A)
# A run of the allowed characters either is long enough as a whole or holds no long enough match.
ACCESS_KEY = re.compile(r"AKIA[A-Z0-9]{12,}")
HEX = re.compile(r"[0-9a-f]{32,}")
BASE_KINDS = ["assign", "access", "hex"]
FURTHER_KINDS = ["private_key", "encoded_key", "signed_token"]
KINDS = BASE_KINDS + FURTHER_KINDS

# In JSON and source code, line breaks and slashes are escaped, once or more, and a text may be put together from quoted lines.
# In replies to a mail, each line begins with '>'.
ESCAPED_BREAK = r"""\\+[nrt]|\\+(?=[/\n\r])|["'`][\s+.,]*+["'`]|(?<=[\s>])>"""
# Lines such as 'DEK-Info: ...' may stand before the key; that one names the cipher of an encrypted key.
KEY_HEADERS = r"(?:[\s>]*[A-Za-z][A-Za-z-]*: [^\n]*\n)*+"
ARMOURED_KEY = re.compile(rf"-----BEGIN ((?:[A-Z]+ )*)PRIVATE KEY-----({KEY_HEADERS})((?:[A-Za-z0-9+/=\s]|{ESCAPED_BREAK})++)-----END \1PRIVATE KEY-----")
# The letter of an escaped line break isn't part of the run after it.
ENCODED = re.compile(r"(?:(?<![A-Za-z0-9+/_-])(?!(?<=\\)[nrt])|(?<=\\[nrt]))(?:[0-9A-Fa-f]{64,}+|[A-Za-z0-9+/_-]{64,}+={0,2})(?![A-Za-z0-9+/_=-])")
WRAPPED = re.compile(r"(?<![A-Za-z0-9+/=_-])(?:[A-Za-z0-9+/]{60,80}+\r?\n[ \t]*+)++[A-Za-z0-9+/]++={0,2}(?![A-Za-z0-9+/=_-])")
SIGNED = re.compile(r"(?<![A-Za-z0-9_-])eyJ[A-Za-z0-9_-]++\.[A-Za-z0-9_-]++\.[A-Za-z0-9_-]*+")

INTEGER, OCTETS, NAME, SEQUENCE = 0x02, 0x04, 0x06, 0x30


def decoded(text: str) -> bytes:
    """Bytes of a hex or base64 text, with either alphabet; empty if it is neither."""
    packed = "".join(text.split()).rstrip("=").replace("-", "+").replace("_", "/")
    try:
        if re.fullmatch("(?:[0-9A-Fa-f]{2})+", packed):
            return bytes.fromhex(packed)
        return base64.b64decode(packed + "=" * (-len(packed) % 4), validate=True)
    except (binascii.Error, ValueError):
        return b""


def der_parts(data: bytes) -> list[tuple[int, bytes]] | None:
    """Tag and content of the DER values that make up ``data``; None unless their lengths add up."""
    parts, at = [], 0
    while at < len(data):
        if at + 2 > len(data):
            return None
        tag, size, at = data[at], data[at + 1], at + 2
        if size >= 0x80:
            more = size & 0x7F
            if not 1 <= more <= 4 or at + more > len(data):
                return None
            size, at = int.from_bytes(data[at:at + more], "big"), at + more
        if at + size > len(data):
            return None
        parts.append((tag, data[at:at + size]))
        at += size
    return parts


def armoured_keys(text: str) -> list[re.Match]:
    """The armoured private keys of a text whose body decodes to a key, or to whole blocks of the cipher it names."""
    found = []
    for m in ARMOURED_KEY.finditer(text):
        data = decoded(re.sub(ESCAPED_BREAK, "", "\n" + m[3]))
        if is_private_key(data) or "DEK-Info:" in m[2] and data and len(data) % 8 == 0:
            found.append(m)
    return found


def is_private_key(data: bytes) -> bool:
    """Whether the bytes are a private key in a PKCS#1, DSA, PKCS#8 (also encrypted), SEC1 or OpenSSH encoding, or a text with an armoured one."""
    if b"PRIVATE KEY-----" in data:
        return bool(armoured_keys(data.decode("latin-1")))
    if data.startswith(b"openssh-key-v1\x00"):
        return int.from_bytes(data[15:19], "big") <= len(data) - 19
    outer = der_parts(data)
    if not outer or len(outer) != 1 or outer[0][0] != SEQUENCE:
        return False
    parts = der_parts(outer[0][1]) or []
    tags = [t for t, _ in parts]
    if tags == [SEQUENCE, OCTETS]:  # the cipher with its settings, then the encrypted key
        return [t for t, _ in der_parts(parts[0][1]) or []] == [NAME, SEQUENCE]
    if tags[:1] != [INTEGER] or len(parts[0][1]) != 1:
        return False
    return ((len(tags) >= 9 or len(tags) == 6) and set(tags[:9]) == {INTEGER}
            or tags[1:3] == [SEQUENCE, OCTETS] and bool(der_parts(parts[1][1]))
            or tags[1:2] == [OCTETS] and parts[0][1] == b"\x01" and len(parts[1][1]) >= 20)


def is_signed_token(text: str) -> bool:
    """Whether a dotted token starts with a JSON header that names its algorithm."""
    header = text.partition(".")[0]
    try:
        found = json.loads(base64.urlsafe_b64decode(header + "=" * (-len(header) % 4)))
    except (ValueError, RecursionError):
        return False
    return isinstance(found, dict) and isinstance(found.get("alg"), str)


def secrets_in(text: str) -> list[tuple[str, int, int]]:
    """(kind, start, end) of every secret, by start, then kind as listed; code points, end exclusive."""
    found = [(m.start(), 0, m.end()) for m in ASSIGNED.finditer(text) if len(m[2]) >= 8]
    found += [(m.start(), 1, m.end()) for m in ACCESS_KEY.finditer(text)]
    found += [(m.start(), 2, m.end()) for m in HEX.finditer(text)]
    armoured = [(m.start(), 3, m.end()) for m in armoured_keys(text)]
    found += armoured
    found += [(m.start(), 4, m.end()) for m in WRAPPED.finditer(text)
              if is_private_key(decoded(m[0])) and not any(a < m.start() < b for a, _, b in armoured)]
    found += [(m.start(), 4, m.end()) for m in ENCODED.finditer(text) if is_private_key(decoded(m[0]))]
    found += [(m.start(), 5, m.end()) for m in SIGNED.finditer(text) if is_signed_token(m[0])]
    return [(KINDS[kind], start, end) for start, kind, end in sorted(found)]


def find_secrets(docs: DataFrame) -> DataFrame:
    """doc_id and ``spans``, an array of (kind, start, end), of every document; none for null or empty texts."""
    return map_texts(docs, ["doc_id"], "text",
                     lambda texts: [([{"kind": k, "start": s, "end": e} for k, s, e in secrets_in(t)],) for t in texts],
                     "spans array<struct<kind:string,start:long,end:long>>")


def run_secret_scan(spark: SparkSession, root: str) -> DataFrame:
    """Find secrets in every document: counts by kind, all spans, and a digest of the plain patterns' spans."""
    count = lambda name: F.size(F.filter("spans", lambda s: s["kind"] == name)).cast("long").alias(f"n_{name}")
    base = F.filter("spans", lambda s: s["kind"].isin(BASE_KINDS))
    return find_secrets(read_table(spark, root, "documents")).select(
        "doc_id", *map(count, BASE_KINDS), F.sha2(span_list(base).cast("binary"), 256).alias("base_sha256"),
        span_list(F.col("spans")).alias("spans"))
