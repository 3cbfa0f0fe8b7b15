"""Checksum and format validators that filter out false positives in credential detection."""

import base64
import hashlib
import json
import string
import zlib

# The alphabet of each encoding, ordered by digit value.
BASE62 = string.digits + string.ascii_uppercase + string.ascii_lowercase
BASE58 = "".join(digit for digit in BASE62 if digit not in "0OIl")
BECH32 = "qpzry9x8gf2tvdw0s3jn54khce6mua7l"
# Generator constants for the Bech32 checksum (BIP 173).
_BECH32_GENERATOR = (0x3B6A57B2, 0x26508E6D, 0x1EA119FA, 0x3D4233DD, 0x2A1462B3)


def has_crc32_suffix(token: str) -> bool:
    """Check whether the last six characters are the base62 CRC-32 of the payload after the first underscore."""
    body = token.partition("_")[2]
    return _decode_base_n(body[-6:], BASE62) == zlib.crc32(body[:-6].encode())


def is_base58check(token: str) -> bool:
    """Check whether the last four decoded bytes match the first four bytes of the payload's double SHA-256."""
    value = _decode_base_n(token, BASE58)
    data = bytes(len(token) - len(token.lstrip("1"))) + value.to_bytes(
        (value.bit_length() + 7) // 8
    )
    return hashlib.sha256(hashlib.sha256(data[:-4]).digest()).digest()[:4] == data[-4:]


def is_bech32(token: str) -> bool:
    """Check whether the prefix and the data after the last ``1`` have a valid Bech32 checksum."""
    prefix, _, data = token.lower().rpartition("1")
    if not set(data) <= set(BECH32):
        return False
    checksum = 1
    for value in [
        *(ord(c) >> 5 for c in prefix),
        0,
        *(ord(c) & 31 for c in prefix),
        *map(BECH32.index, data),
    ]:
        high_bits, checksum = divmod(checksum << 5 | value, 1 << 30)
        for bit, term in enumerate(_BECH32_GENERATOR):
            checksum ^= term * (high_bits >> bit & 1)
    return checksum == 1


def has_signature_header(token: str) -> bool:
    """Check whether the part before the first dot is a JWT header: a base64url JSON object with an ``alg`` key."""
    try:
        header = json.loads(base64.urlsafe_b64decode(token.partition(".")[0] + "=="))
    except (ValueError, RecursionError):
        return False
    return isinstance(header, dict) and "alg" in header


def _decode_base_n(text: str, alphabet: str) -> int:
    return sum(
        alphabet.index(digit) * len(alphabet) ** power
        for power, digit in enumerate(reversed(text))
    )
