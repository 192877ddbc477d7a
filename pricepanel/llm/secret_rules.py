"""Secret detection rules and their checksum validators."""

from __future__ import annotations

import base64
import hashlib
import re
import string
import zlib
from collections.abc import Callable, Sequence
from dataclasses import dataclass

# The Base62, Base58 and Bech32 alphabets, and the Bech32 checksum generator (BIP 173).
_BASE62 = string.digits + string.ascii_uppercase + string.ascii_lowercase
_BASE58 = "123456789ABCDEFGHJKLMNPQRSTUVWXYZabcdefghijkmnopqrstuvwxyz"
_BECH32 = "qpzry9x8gf2tvdw0s3jn54khce6mua7l"
_BECH32_GENERATOR = (0x3B6A57B2, 0x26508E6D, 0x1EA119FA, 0x3D4233DD, 0x2A1462B3)

# The initial value and generator polynomial of OpenPGP's CRC-24 (RFC 4880).
_CRC24_START = 0xB704CE
_CRC24_GENERATOR = 0x1864CFB

# The DER SEQUENCE tag and the magic bytes of an OpenSSH key.
_DER_SEQUENCE = 0x30
_OPENSSH_MAGIC = b"openssh-key-v1\0"

# The body of a key block: optional header lines followed by Base64 data. In JSON or source code,
# its line breaks appear as escape sequences.
_SEPARATOR_PATTERN = r"(?:\s|\\[rn])"
_ARMOURED_BODY_PATTERN = (
    rf"(?P<headers>(?:{_SEPARATOR_PATTERN}++[A-Za-z-]++: [^\r\n\\]{{0,1000}}+){{0,16}}+)"
    rf"(?P<data>(?:[A-Za-z0-9+/=]++|{_SEPARATOR_PATTERN})++)"
)


def make_fold_table(characters: str, replacement: str) -> bytes:
    """Build a table mapping ``characters`` to ``replacement``, so keywords can match by class."""
    return bytes.maketrans(characters.encode(), replacement.encode() * len(characters))


LOWERCASE_FOLD = bytes(range(256)).lower()
ALPHANUMERIC_FOLD = make_fold_table(_BASE62, "x")
DIGIT_FOLD = make_fold_table(string.digits, "0")


@dataclass(frozen=True)
class SecretRule:
    """A detection rule for one kind of secret.

    Attributes:
        keywords: ASCII prefixes; every relevant match must start with one of them.
        pattern: a regular expression, tried only where a keyword starts. Classes such as ``\\d``
            and case folding are ASCII-only.
        is_valid: whether to report a match. A rejected match still consumes its characters.
        fold: the translation table applied to the text before searching for keywords.
    """

    kind: str
    keywords: Sequence[str]
    pattern: str
    is_valid: Callable[[re.Match[str]], bool] = bool
    fold: bytes = LOWERCASE_FOLD


def passes_crc32(token: str) -> bool:
    """Check that the last six characters are the Base62-encoded CRC-32 of the rest."""
    return _decode_base_n(token[-6:], _BASE62) == zlib.crc32(token[:-6].encode())


def passes_luhn(number: str) -> bool:
    """Check that the last digit is the Luhn check digit of the rest, ignoring non-digits."""
    digits = [int(digit) for digit in reversed(number) if digit.isdigit()]
    return (
        sum(digits[::2]) + sum(sum(divmod(2 * digit, 10)) for digit in digits[1::2])
    ) % 10 == 0


def passes_base58_check(key: str) -> bool:
    """Check that the last four bytes equal the first four of the payload's double SHA-256."""
    number = _decode_base_n(key, _BASE58)
    raw = number.to_bytes((number.bit_length() + 7) // 8)
    return hashlib.sha256(hashlib.sha256(raw[:-4]).digest()).digest()[:4] == raw[-4:]


def passes_bech32(key: str) -> bool:
    """Check that the last six characters are the Bech32 checksum of the prefix and data."""
    prefix, _, data = key.lower().rpartition("1")
    high, low = zip(*(divmod(byte, 32) for byte in prefix.encode()))
    remainder = 1
    for value in (*high, 0, *low, *map(_BECH32.index, data)):
        carry, remainder = divmod(remainder << 5 | value, 1 << 30)
        for bit, term in enumerate(_BECH32_GENERATOR):
            remainder ^= term * (carry >> bit & 1)
    return remainder == 1


def passes_armour_crc24(data: str) -> bool:
    """Check that the data of an OpenPGP block is followed by its CRC-24.

    Newer tools omit the checksum, in which case the block must start with a secret key packet.
    """
    match = re.fullmatch(r"(.*?)(?:=([^=]{4}))?", re.sub(_SEPARATOR_PATTERN, "", data))
    raw = _decode_base64(match[1])
    remainder = _CRC24_START
    if match[2] is None:
        return len(raw) > 32 and (raw[0] == 0xC5 or raw[0] & 0xFC == 0x94)
    for byte in raw:
        remainder ^= byte << 16
        for _ in range(8):
            remainder = remainder << 1 ^ _CRC24_GENERATOR * (remainder >> 23)
    return remainder.to_bytes(3) == _decode_base64(match[2])


def is_complete_pem_key(headers: str, data: str) -> bool:
    """Check that the data of a PEM block matches the length in its DER header.

    Two formats have no readable length: OpenSSH keys are recognized by their magic bytes, and keys
    whose headers mark them as encrypted must be a whole number of cipher blocks.
    """
    raw = _decode_base64(re.sub(_SEPARATOR_PATTERN, "", data))
    if len(raw) < 32:
        return False
    if "ENCRYPTED" in headers:
        return len(raw) % 8 == 0
    n_length_bytes = max(raw[1] - 128, 0)
    length = int.from_bytes(raw[2 : 2 + n_length_bytes]) if n_length_bytes else raw[1]
    is_sequence = raw[0] == _DER_SEQUENCE and len(raw) == 2 + n_length_bytes + length
    return is_sequence or raw.startswith(_OPENSSH_MAGIC)


def _decode_base64(text: str) -> bytes:
    """Decode ``text``, returning empty bytes if it isn't valid Base64."""
    try:
        return base64.b64decode(text, validate=True)
    except ValueError:
        return b""


def _decode_base_n(text: str, alphabet: str) -> int:
    return sum(
        alphabet.index(digit) * len(alphabet) ** i
        for i, digit in enumerate(reversed(text))
    )


# Secrets detected by pattern alone, with no checksum to validate.
PATTERN_ONLY_RULES = (
    SecretRule(
        "assign",
        ("password", "passwd", "secret", "token", "apikey", "api_key"),
        r"""(?i)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        lambda match: len(match[2]) >= 6,
    ),
    SecretRule(
        "access", ("AKIA",), r"AKIA[A-Z0-9]+", lambda match: len(match[0]) >= 20
    ),
    SecretRule(
        "hex",
        ("x" * 24,),
        r"[0-9a-f]+",
        lambda match: len(match[0]) >= 24,
        ALPHANUMERIC_FOLD,
    ),
)

# Secrets with a checksum that distinguishes real values from placeholders and random strings:
# GitHub and npm access tokens, age encryption keys, wallet keys, payment card numbers, and
# private keys in OpenPGP and PEM blocks.
VALIDATED_RULES = (
    SecretRule(
        "host_token",
        ("ghp_", "gho_", "ghu_", "ghs_", "ghr_", "npm_"),
        r"(?:gh[pousr]|npm)_([A-Za-z0-9]{36})",
        lambda match: passes_crc32(match[1]),
    ),
    SecretRule(
        "age_key",
        ("AGE-SECRET-KEY-1",),
        r"AGE-SECRET-KEY-1[02-9AC-HJ-NP-Z]{58}",
        lambda match: passes_bech32(match[0]),
    ),
    SecretRule(
        "wallet_key",
        ("x" * 51,),
        r"(?<![A-Za-z0-9])(?:5[1-9A-HJ-NP-Za-km-z]{50}|[KL][1-9A-HJ-NP-Za-km-z]{51})",
        lambda match: passes_base58_check(match[0]),
        ALPHANUMERIC_FOLD,
    ),
    SecretRule(
        "card",
        ("000000000", "0000 0000", "0000-0000"),
        r"\b(?:3[47]\d\d([ -]?)\d{6}\1\d{5}|[2-6]\d{3}([ -]?)\d{4}\2\d{4}\2\d{4})\b",
        lambda match: passes_luhn(match[0]),
        DIGIT_FOLD,
    ),
    SecretRule(
        "pgp_key",
        ("-----BEGIN PGP PRIVATE",),
        rf"-----BEGIN (PGP PRIVATE KEY BLOCK)-----{_ARMOURED_BODY_PATTERN}-----END \1-----",
        lambda match: passes_armour_crc24(match["data"]),
    ),
    SecretRule(
        "pem_key",
        ("-----BEGIN ",),
        rf"-----BEGIN ((?:[A-Z]+ )?PRIVATE KEY)-----{_ARMOURED_BODY_PATTERN}-----END \1-----",
        lambda match: is_complete_pem_key(match["headers"], match["data"]),
    ),
)

RULES = (*PATTERN_ONLY_RULES, *VALIDATED_RULES)
