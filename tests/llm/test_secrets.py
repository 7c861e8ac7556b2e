"""Tests for secret detection. All keys, tokens and passwords are synthetic and grant no access."""

import base64
import hashlib
import json
import random
import textwrap

import pytest

from curbcast.llm.queries import secret_spans
from curbcast.llm.secrets import find_secrets, scan_secrets
from tests.llm.corpora import EDGE_CASE_DOCUMENTS, documents, sort_rows

random_bytes = random.Random(0).randbytes


def encode_der(tag: int, *contents: bytes) -> bytes:
    body = b"".join(contents)
    return (
        bytes([tag])
        + (
            bytes([len(body)])
            if len(body) < 128
            else b"\x82" + len(body).to_bytes(2, "big")
        )
        + body
    )


def encode_length_prefixed(*fields: bytes) -> bytes:
    return b"".join(len(field).to_bytes(4, "big") + field for field in fields)


def b64(data: bytes) -> str:
    return base64.b64encode(data).decode()


def encode_wrapped_base64(data: bytes, width: int = 64) -> str:
    return textwrap.fill(b64(data), width)


def armoured(data: bytes) -> str:
    return f"-----BEGIN TEST KEY-----\n{encode_wrapped_base64(data)}\n-----END TEST KEY-----"


def make_openpgp_key(header: bytes, size: int) -> bytes:
    """Build a version 4 RSA key packet with ``header`` and a ``size``-byte body, followed by a user ID packet."""
    return header + b"\4\0\0\0\0\1" + random_bytes(size - 6) + b"\xb4\6nobody"


def make_jwt(header: object, signature_bytes: int) -> str:
    parts = (
        json.dumps(header).encode(),
        b'{"sub":"nobody"}',
        random_bytes(signature_bytes),
    )
    return ".".join(
        base64.urlsafe_b64encode(part).decode().rstrip("=") for part in parts
    )


RSA = encode_der(
    0x30, encode_der(2, b"\0"), *(encode_der(2, random_bytes(40)) for _ in range(8))
)
ALGORITHM = encode_der(
    0x30, encode_der(6, bytes.fromhex("2a864886f70d010101")), encode_der(5)
)
KEYS = {
    "rsa_key": RSA,
    "dsa_key": encode_der(
        0x30, encode_der(2, b"\0"), *(encode_der(2, random_bytes(20)) for _ in range(5))
    ),
    "ec_key": encode_der(
        0x30,
        encode_der(2, b"\1"),
        encode_der(4, random_bytes(32)),
        encode_der(0xA0, encode_der(6, random_bytes(8))),
    ),
    "pkcs8_key": encode_der(0x30, encode_der(2, b"\0"), ALGORITHM, encode_der(4, RSA)),
    "encrypted_key": encode_der(
        0x30,
        encode_der(0x30, encode_der(6, bytes.fromhex("2a864886f70d01050d"))),
        encode_der(4, random_bytes(64)),
    ),
    "openssh_key": b"openssh-key-v1\0"
    + encode_length_prefixed(b"none", b"none", b"")
    + b"\0\0\0\1"
    + encode_length_prefixed(random_bytes(51), random_bytes(136)),
    "openpgp_key": make_openpgp_key(b"\x95\1\0", 256),
}
ENCODINGS = {
    "armour": armoured,
    "armour in JSON": lambda key: armoured(key).replace("\n", "\\n"),
    "armour in base64": lambda key: b64(armoured(key).encode()),
    "base64": b64,
    "base64 in lines": lambda key: encode_wrapped_base64(key, 76),
    "base64 in indented lines": lambda key: encode_wrapped_base64(key).replace(
        "\n", "\r\n    "
    ),
    "hex": lambda key: key.hex().upper(),
}


def confirmed(text: str) -> list[tuple[str, str]]:
    return [
        (span.kind, text[span.start : span.end])
        for span in find_secrets(text)
        if span.confirmed
    ]


@pytest.mark.parametrize("encoding", ENCODINGS)
@pytest.mark.parametrize("kind", KEYS)
def test_keys_are_confirmed_only_with_consistent_length_fields(kind, encoding):
    key, encode = KEYS[kind], ENCODINGS[encoding]
    assert confirmed(f"é😀 {encode(key)} more") == [(kind, encode(key))]
    assert confirmed(f"{encode(key[:-3])} {encode(key + b'abc')}") == []


@pytest.mark.parametrize("line_break", ["\n", "\\n"])
def test_wrapped_key_span_excludes_surrounding_text_for_any_last_line_length(
    line_break,
):
    for size in range(100, 150):
        body = encode_wrapped_base64(
            make_openpgp_key(bytes([0xC5, size]), size)
        ).replace("\n", line_break)
        for suffix in ("", "=AbCd", "more words"):
            text = line_break.join(
                ["-----BEGIN TEST KEY-----", "Comment: made-up", "", body, suffix]
            )
            assert confirmed(text) == [("openpgp_key", body)]


@pytest.mark.parametrize(
    ("header", "size"),
    [
        (b"\x94\xc8", 200),
        (b"\x96\0\0\1\2", 258),
        (b"\xc5\xc1\2", 450),
        (b"\xc5\xff\0\0\1\2", 258),
    ],
)
def test_parses_openpgp_packet_length_encodings(header, size):
    assert [kind for kind, _ in confirmed(b64(make_openpgp_key(header, size)))] == [
        "openpgp_key"
    ]
    assert confirmed(b64(make_openpgp_key(header, size - 20))) == []


def test_benign_and_adversarial_data_is_not_confirmed():
    public_key = encode_der(0x30, ALGORITHM, encode_der(3, random_bytes(140)))
    inner_overrun = encode_der(
        0x30, encode_der(2, b"\0"), ALGORITHM, encode_der(4, RSA[:-1])
    )
    deeply_nested = b""
    for _ in range(3_000):
        deeply_nested = encode_der(0x30, deeply_nested)
    random_data = (
        tag + random_bytes(size)
        for tag in (b"\x30", b"\x95", b"\xc5")
        for size in range(32, 300)
    )
    for data in (
        public_key,
        make_openpgp_key(b"\x99\1\0", 256),
        inner_overrun,
        deeply_nested,
        *random_data,
    ):
        assert confirmed(" ".join(encode(data) for encode in ENCODINGS.values())) == []


def test_jwt_algorithm_must_match_signature_length():
    jwt = make_jwt({"alg": "HS256", "typ": "JWT"}, 32)
    assert confirmed(f"Bearer {jwt}.") == [("signed_token", jwt)]
    for header, size in [
        ({"alg": "HS256"}, 40),
        ({"alg": "none"}, 32),
        ({"alg": ["HS256"]}, 32),
        ({"typ": "JWT"}, 32),
    ]:
        assert confirmed(make_jwt(header, size)) == []


@pytest.mark.parametrize(
    ("text", "expected"),
    [
        ("API_KEY' : \"abc123", [("assign", 0, 18)]),
        ("password=short", []),
        ("token=token: abcdefgh", []),
        ("ſecret=abcdefgh", []),
        ("AKIA" + "Z" * 15, []),
        ("é AKIA" + "7" * 24, [("access", 2, 30), ("hex", 6, 30)]),
        ("a" * 23 + " " + "b" * 24, [("hex", 24, 48)]),
    ],
)
def test_regex_patterns_match_expected_spans(text, expected):
    assert [span[:3] for span in find_secrets(text)] == expected


def test_scan_does_not_skip_documents_with_secrets(spark):
    texts = [
        *(encode(RSA) for encode in ENCODINGS.values()),
        make_jwt({"alg": "ES256"}, 64),
        "PassWd:hunter22",
        "0" * 24,
    ]
    rows = [*enumerate(texts), *EDGE_CASE_DOCUMENTS]
    actual = [
        (row.doc_id, list(map(tuple, row.spans)))
        for row in scan_secrets(documents(spark, rows)).collect()
    ]
    assert sort_rows(actual) == sort_rows(
        (doc_id, list(map(tuple, find_secrets(text or "")))) for doc_id, text in rows
    )
    assert sum(bool(spans) for _, spans in actual) == len(texts)
    assert scan_secrets(documents(spark, [])).isEmpty()


def test_report_digest_covers_only_regex_spans(spark, tmp_path):
    jwt = make_jwt({"alg": "HS256"}, 32)
    documents(spark, [(1, f"token={jwt}")]).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    regex_span = f"assign:0:{6 + len(jwt)}"
    parsed_span = f"signed_token:6:{6 + len(jwt)}"
    digest = hashlib.sha256(regex_span.encode()).hexdigest()
    assert sort_rows(secret_spans(spark, str(tmp_path))) == [
        (1, 1, 0, 0, digest, f"{regex_span},{parsed_span}")
    ]
