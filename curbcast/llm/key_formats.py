"""Structural detection of private keys and signed tokens. Each detector returns the secret type, or None."""

from __future__ import annotations

import base64
import json
import re

_MAX_NESTING_DEPTH = 16
_CONSTRUCTED = 0x20
_SEQUENCE = 0x30
_OBJECT_ID = 0x06

# The DER tags of each format's fields: 02 integer, 04 octet string, 30 sequence, and optional tagged fields.
_DER_LAYOUTS = {
    "rsa_key": re.compile(rb"\x02{9}\x30?"),
    "dsa_key": re.compile(rb"\x02{6}"),
    "ec_key": re.compile(rb"\x02\x04\xa0?\xa1?"),
    "pkcs8_key": re.compile(rb"\x02\x30\x04\xa0?[\x81\xa1]?"),
    "encrypted_key": re.compile(rb"\x30\x04"),
}
# OID prefixes of PKCS #5 and PKCS #12, under which the password-based ciphers are registered.
_PASSWORD_CIPHERS = (
    bytes.fromhex("2a864886f70d0105"),
    bytes.fromhex("2a864886f70d010c"),
)
_OPENSSH_MAGIC = b"openssh-key-v1\0"
# From RFC 9580: secret-key packet header bytes (old and new formats), key versions and public-key algorithm ids.
_OPENPGP_SECRET_KEY = (b"\x94", b"\x95", b"\x96", b"\xc5")
_OPENPGP_VERSIONS = (4, 6)
_OPENPGP_ALGORITHMS = (1, 2, 3, 16, 17, 18, 19, 22, 25, 26, 27, 28)

# Valid signature lengths in bytes for each JSON Web Signature algorithm.
_SIGNATURE_BYTES = {
    "HS256": (32,),
    "HS384": (48,),
    "HS512": (64,),
    "ES256": (64,),
    "ES256K": (64,),
    "ES384": (96,),
    "ES512": (132,),
    "EdDSA": (64, 114),
    **dict.fromkeys(
        ("RS256", "RS384", "RS512", "PS256", "PS384", "PS512"), range(128, 2049)
    ),
}


def from_base64(text: str) -> bytes:
    """Decode standard or URL-safe Base64, with or without padding. Return empty bytes for malformed input."""
    text = text.rstrip("=")
    try:
        return base64.b64decode(
            text + "=" * (-len(text) % 4), altchars=b"-_", validate=True
        )
    except ValueError:
        return b""


def _parse_der_elements(data: bytes, depth: int = 0) -> list[tuple[int, bytes | list]]:
    """Parse DER into nested (tag, content) pairs. Raise ValueError if the lengths are inconsistent at any level."""
    elements, offset = [], 0
    while offset < len(data):
        if offset + 2 > len(data) or depth > _MAX_NESTING_DEPTH:
            raise ValueError("not an element")
        tag = data[offset]
        size = data[offset + 1]
        offset = offset + 2
        if size >= 0x80:
            length_octets = size - 0x80
            size = int.from_bytes(data[offset : offset + length_octets], "big")
            offset = offset + length_octets
        if offset + size > len(data):
            raise ValueError("an element is longer than its container")
        content = data[offset : offset + size]
        offset = offset + size
        elements.append(
            (
                tag,
                (
                    _parse_der_elements(content, depth + 1)
                    if tag & _CONSTRUCTED
                    else content
                ),
            )
        )
    return elements


def _parse_single_der_element(data: bytes) -> tuple[int | None, bytes | list]:
    try:
        (element,) = _parse_der_elements(data)
    except ValueError:
        return None, []
    return element


def _get_algorithm_oid(identifier: list) -> bytes:
    return identifier[0][1] if identifier and identifier[0][0] == _OBJECT_ID else b""


def detect_der_key(data: bytes) -> str | None:
    """Detect PKCS #1, PKCS #8, SEC 1 and DSA private keys. Public keys and certificates don't match these layouts."""
    outer_tag, fields = _parse_single_der_element(data)
    if outer_tag != _SEQUENCE:
        return None
    tags = bytes(tag for tag, _ in fields)
    values = [value for _, value in fields]
    key_type = next(
        (
            key_type
            for key_type, layout in _DER_LAYOUTS.items()
            if layout.fullmatch(tags)
        ),
        None,
    )
    if key_type == "encrypted_key":
        return (
            key_type
            if _get_algorithm_oid(values[0]).startswith(_PASSWORD_CIPHERS)
            else None
        )
    if key_type == "pkcs8_key" and not (
        _get_algorithm_oid(values[1]) and _parse_single_der_element(values[2])[0]
    ):
        return None
    return key_type if key_type and values[0] in (b"\0", b"\1") else None


def openssh_key(data: bytes) -> str | None:
    """Detect an OpenSSH private key: cipher, KDF, KDF options, a key count of 1, then public and private sections."""
    if not data.startswith(_OPENSSH_MAGIC):
        return None

    def skip_fields(offset: int, num_fields: int) -> int:
        for _ in range(num_fields):
            offset += 4 + int.from_bytes(data[offset : offset + 4], "big")
        return offset

    count_offset = skip_fields(len(_OPENSSH_MAGIC), 3)
    return (
        "openssh_key"
        if data[count_offset : count_offset + 4] == b"\0\0\0\1"
        and skip_fields(count_offset + 4, 2) == len(data)
        else None
    )


def _parse_openpgp_packets(data: bytes) -> list[bytes]:
    """Return the bodies of consecutive packets, or an empty list if the packets don't span the input exactly."""
    bodies, offset = [], 0
    while offset + 2 <= len(data) and data[offset] >= 0x80:
        if data[offset] < 0xC0:
            start = offset + 1
            length_octets = 1 << (data[offset] & 3)
            bias = 0
        elif data[offset + 1] < 0xC0:
            start, length_octets, bias = offset + 1, 1, 0
        elif data[offset + 1] < 0xFF:
            start = offset + 1
            length_octets = 2
            bias = 0xC000 - 0xC0
        else:
            start, length_octets, bias = offset + 2, 4, 0
        offset = (
            start
            + length_octets
            + int.from_bytes(data[start : start + length_octets], "big")
            - bias
        )
        bodies.append(data[start + length_octets : offset])
    return bodies if offset == len(data) else []


def openpgp_key(data: bytes) -> str | None:
    """Detect OpenPGP data that starts with a secret-key packet: version, four-byte timestamp, then algorithm."""
    key = (
        next(iter(_parse_openpgp_packets(data)), b"")
        if data.startswith(_OPENPGP_SECRET_KEY)
        else b""
    )
    return (
        "openpgp_key"
        if len(key) > 5
        and key[0] in _OPENPGP_VERSIONS
        and key[5] in _OPENPGP_ALGORITHMS
        else None
    )


def signed_token(token: str) -> str | None:
    """Detect a compact JSON Web Signature whose signature length is valid for the algorithm in its header."""
    header, payload, signature = map(from_base64, token.split("."))
    try:
        valid_lengths = _SIGNATURE_BYTES[json.loads(header)["alg"]]
    except (ValueError, KeyError, TypeError, RecursionError):
        return None
    return "signed_token" if payload and len(signature) in valid_lengths else None
