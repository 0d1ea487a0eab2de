"""All credentials in these tests are made up for the test."""

import base64
import json

from pulseroll.llm.secret_scan import find_spans, is_key, mask_secrets, scan_secrets


def der(tag, content):
    size = len(content)
    length = bytes([size]) if size < 128 else bytes([0x82]) + size.to_bytes(2, "big")
    return bytes([tag]) + length + content


NUMBER = der(2, b"\x01" + bytes(range(64)))
OWN_FORMAT = der(0x30, der(2, b"\0") + NUMBER * 4)
WRAPPED = der(0x30, der(2, b"\0") + der(0x30, der(6, b"\x2a\x86") + der(5, b"")) + der(4, OWN_FORMAT))
PUBLIC = der(0x30, der(0x30, der(6, b"\x2a\x86")) + der(3, b"\0" + OWN_FORMAT))
CURVE = der(0x30, der(2, b"\1") + der(4, bytes(32)))


def part(content):
    return base64.urlsafe_b64encode(json.dumps(content).encode()).decode().rstrip("=")


def kinds(text):
    return [(kind, text[start:end]) for start, end, kind in find_spans(text)]


def test_keys_need_nested_lengths_that_add_up():
    for key in (OWN_FORMAT, WRAPPED, PUBLIC, CURVE):
        assert is_key(key)
        assert not is_key(key[:-1]) and not is_key(key + b"x")
        encoded = base64.b64encode(key).decode()
        assert ("key", encoded) in kinds(f"é {encoded} end")
        folded = "\n".join(encoded[i:i + 64] for i in range(0, len(encoded), 64))
        assert ("key", folded) in kinds(f"-----BEGIN-----\n{folded}\n-----END-----")
        assert ("key", key.hex().upper()) in kinds(key.hex().upper())
    assert not is_key(b"") and not is_key(der(0x30, der(12, b"text") * 9))
    assert kinds("M" + "IIB" * 40) == []


def test_keys_as_files_hold_them():
    field = lambda content: len(content).to_bytes(4, "big") + content
    openssh = b"openssh-key-v1\0" + field(b"none") * 2 + field(b"") + b"\0\0\0\1" + field(bytes(51)) + field(bytes(range(136)))
    cipher = der(0x30, der(6, b"\x2a\x86\x48\x86\xf7\x0d\x01\x05\x0d") + der(5, b""))
    encrypted = der(0x30, cipher + der(4, bytes(range(200))))
    digest = der(0x30, der(0x30, der(6, b"\x60\x86\x48\x01") + der(5, b"")) + der(4, bytes(32)))
    assert is_key(openssh) and is_key(encrypted) and not is_key(openssh[:-1]) and not is_key(openssh + b"x") and not is_key(digest)
    for key in (OWN_FORMAT, WRAPPED, openssh, encrypted):
        encoded = base64.b64encode(key).decode()
        for end in ("\n", "\r\n", "\\n", "\\r\\n", "\n    "):
            folded = end.join(encoded[i:i + 64] for i in range(0, len(encoded), 64))
            assert kinds(f"-----BEGIN-----{end}{folded}{end}-----END-----") == [("key", folded)]
            bare = folded.rstrip("=")
            assert kinds(f"{bare}{end}Then text") == [("key", bare)]
            assert kinds(f"{'MA' * 20}{end}{bare}{end}{bare}{end}Text") == [("key", bare)] * 2


def test_signed_tokens_need_a_header_with_an_algorithm():
    good = f"{part({'alg': 'HS256'})}.{part({'sub': 1})}.c2lnbmF0dXJl"
    assert kinds(f"({good})") == [("signed_token", good)]
    for header in ({"typ": "x"}, {"alg": 5}):
        assert kinds(f"{part(header)}.{part({})}.c2ln") == []
    assert kinds("eyJhbGci.eyJ.x ewoKnot.json.x") == []


def test_patterns():
    assert kinds("PassWord = 'abcdef' api-key: none API_KEY\":\"x.y/z=9") == [
        ("assign", "PassWord = 'abcdef"), ("assign", "API_KEY\":\"x.y/z=9")]
    assert kinds("password: token = abcdefg") == []
    assert kinds("toKen=abcdefgh ſecret=abcdefgh") == []
    assert kinds("AKIA" + "A" * 15) == [] and kinds("xAKIA" + "A" * 16) == [("access", "AKIA" + "A" * 16)]
    assert kinds("F" + "0af" * 8) == [("hex", "0af" * 8)] and kinds("0af" * 7 + "0a") == []
    assert kinds("token=" + "ab" * 12) == [("assign", "token=" + "ab" * 12), ("hex", "ab" * 12)]


def test_rows_of_any_kind(spark):
    rows = [(1, None, "x"), (2, "", "x"), (3, "é password=abcdef " + "ab" * 12, "x"), (3, "token=" + "ab" * 12, "x"),
            (None, "word " * 200_000 + "secret=abcdef", None)]
    documents = spark.createDataFrame(rows, "doc_id long, text string, secrets string")
    found = scan_secrets(documents)
    got = sorted([[tuple(s) for s in r.secrets] for r in found.collect()])
    assert got == [[], [], [(0, 30, "assign"), (6, 30, "hex")], [(2, 17, "assign"), (18, 42, "hex")],
                   [(1_000_000, 1_000_013, "assign")]]
    hidden = {r.text[-20:] if r.text else r.text for r in mask_secrets(found).collect()}
    assert hidden == {None, "", "é [secret] [secret]", "[secret]", "d word word [secret]"}
    assert scan_secrets(documents.limit(0)).count() == 0
