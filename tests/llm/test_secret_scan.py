from __future__ import annotations

import base64
import json

from smogflow.llm.secret_scan import find_secrets, secrets_in
from tests.llm.conftest import documents


def der(tag: int, body: bytes) -> bytes:
    size = bytes([len(body)]) if len(body) < 128 else b"\x82" + len(body).to_bytes(2, "big")
    return bytes([tag]) + size + body


# Made up for the test: well-formed keys and tokens without any real secret in them.
NUMBERS = der(2, b"\0") + b"".join(der(2, bytes([i]) * 40) for i in range(1, 9))
KEY = der(0x30, NUMBERS)
TOKEN = ".".join(base64.urlsafe_b64encode(json.dumps(x).encode()).decode().rstrip("=") for x in ({"alg": "HS256"}, {"sub": "nobody"})) + ".c2ln"


def test_plain_patterns():
    text = 'é PassWord = "abcdefgh", token:short api_key=12345678 AKIAABCDEFGHIJKL AKIA1 ' + "0a" * 16
    assert [(k, text[s:e]) for k, s, e in secrets_in(text)] == [
        ("assign", 'PassWord = "abcdefgh'), ("assign", "api_key=12345678"), ("access", "AKIAABCDEFGHIJKL"), ("hex", "0a" * 16)]
    assert secrets_in("paſsword=abcdefgh") == []  # a long s is no ASCII letter in either case


def test_encoded_keys_need_lengths_that_add_up():
    body = base64.b64encode(KEY).decode()
    assert [k for k, *_ in secrets_in(f"x {body} y")] == ["encoded_key"]
    assert "encoded_key" in [k for k, *_ in secrets_in(f"x {KEY.hex().upper()} y")]
    lines = "\n".join(body[i:i + 64] for i in range(0, len(body), 64))
    assert [k for k, *_ in secrets_in(f"-----BEGIN RSA PRIVATE KEY-----\n{lines}\n-----END RSA PRIVATE KEY-----")] == ["private_key"]
    assert secrets_in("x " + base64.b64encode(KEY[:-9]).decode() + " y") == []
    assert secrets_in("x " + base64.b64encode(bytes(range(200))).decode() + " y") == []


def test_keys_in_strings_and_encoded_twice():
    body = base64.b64encode(KEY).decode()
    lines = ["-----BEGIN PRIVATE KEY-----", *(body[i:i + 64] for i in range(0, len(body), 64)), "-----END PRIVATE KEY-----"]
    pem = "\n".join(lines) + "\n"
    once = json.dumps({"key": pem})
    for text in [once, json.dumps(once), once.replace("/", "\\/"), pem.replace("\n", "\\r\\n"), '\\n" +\n  "'.join(lines)]:
        (kind, start, end), = secrets_in(text)
        assert kind == "private_key" and text[start:end].startswith(lines[0]) and text[start:end].endswith(lines[-1])
    for inner in [pem, "-----BEGIN CERTIFICATE-----\nAAAA\n-----END CERTIFICATE-----\n" + pem]:
        again = base64.b64encode(inner.encode()).decode()
        assert secrets_in(f"tls.key: {again}\n") == [("encoded_key", 9, 9 + len(again))]
    assert secrets_in(f'"first\\n{body}\\n"') == [("encoded_key", 8, 8 + len(body))]
    assert secrets_in(json.dumps(pem.replace(lines[2], ""))) == []
    assert secrets_in(base64.b64encode(pem.replace(lines[2], "").encode()).decode()) == []


def test_further_forms_of_keys():
    wrapped = lambda data: "\n".join(base64.b64encode(data).decode()[i:i + 64] for i in range(0, 4 * len(data) // 3 + 4, 64)).strip()
    armoured = lambda name, body, head="": f"-----BEGIN {name}PRIVATE KEY-----\n{head}{body}\n-----END {name}PRIVATE KEY-----"
    dsa = der(0x30, der(2, b"\0") + b"".join(der(2, bytes([i]) * 40) for i in range(1, 6)))
    cipher = der(0x30, der(6, b"12345") + der(0x30, der(4, b"salt")))
    encrypted = der(0x30, cipher + der(4, bytes(range(160))))
    info = "Proc-Type: 4,ENCRYPTED\nDEK-Info: AES-128-CBC,00112233\n\n"
    for text in [armoured("DSA ", wrapped(dsa)), armoured("ENCRYPTED ", wrapped(encrypted)), armoured("RSA ", wrapped(bytes(range(160))), info),
                 armoured("RSA ", wrapped(KEY), "Comment: mine\n")]:
        for shown in (text, "> " + text.replace("\n", "\n> "), ">> " + text.replace("\n", "\n>> ")):
            assert [k for k, *_ in secrets_in(shown)] == ["private_key"], shown
    assert secrets_in(f"key:\n{wrapped(KEY)}\n") == [("encoded_key", 5, 5 + len(wrapped(KEY)))]
    assert secrets_in(f"key:\n{wrapped(KEY[:-9])}\n") == [] == secrets_in(armoured("RSA ", wrapped(bytes(range(160)))))
    assert secrets_in(wrapped(der(0x30, der(0x30, der(6, b"12345") + der(5, b"")) + der(4, bytes(200))))) == []  # a signed digest


def test_signed_tokens_need_a_header_with_an_algorithm():
    assert [k for k, *_ in secrets_in(f"see {TOKEN} there")] == ["signed_token"]
    assert secrets_in("see eyJhIjoxfQ.eyJhIjoxfQ.abc there") == []


def test_odd_rows(spark, odd_rows):
    got = find_secrets(documents(spark, odd_rows, "spans")).collect()
    assert sorted(str(r.doc_id) for r in got) == sorted(str(r[0]) for r in odd_rows)
    assert all(r.spans == [] for r in got)
    assert find_secrets(documents(spark, odd_rows).limit(0)).count() == 0
