"""Validate the checksums embedded in publicly documented credential formats."""

import string
import zlib

# The Base62 and Bech32 alphabets, and the Bech32 generator constants (BIP 173).
_BASE62 = string.digits + string.ascii_uppercase + string.ascii_lowercase
_BECH32 = "qpzry9x8gf2tvdw0s3jn54khce6mua7l"
_BECH32_GENERATOR = (0x3B6A57B2, 0x26508E6D, 0x1EA119FA, 0x3D4233DD, 0x2A1462B3)


def has_base62_crc32(token: str) -> bool:
    """Return whether ``prefix_<body><six characters>`` ends in the Base62 CRC-32 of its body."""
    payload = token.partition("_")[2]
    checksum = sum(
        _BASE62.index(digit) * 62**power for power, digit in enumerate(payload[:-7:-1])
    )
    return checksum == zlib.crc32(payload[:-6].encode())


def passes_luhn(number: str) -> bool:
    """Return whether a card number has a valid Luhn check digit."""
    digits = [int(digit) for digit in reversed(number) if digit.isdigit()]
    return (
        sum(digits[::2]) + sum(sum(divmod(2 * digit, 10)) for digit in digits[1::2])
    ) % 10 == 0


def passes_mod97(iban: str) -> bool:
    """Return whether an IBAN has valid mod-97 check digits."""
    compact = iban.replace(" ", "")
    return (
        int("".join(str(int(char, 36)) for char in compact[4:] + compact[:4])) % 97 == 1
    )


def is_bech32(key: str) -> bool:
    """Return whether ``<prefix>1<data>`` ends in a valid Bech32 checksum."""
    prefix, _, data = key.lower().rpartition("1")
    high_bits, low_bits = zip(*(divmod(ord(char), 32) for char in prefix))
    checksum = 1
    for value in (*high_bits, 0, *low_bits, *map(_BECH32.index, data)):
        top_bits, remainder = divmod(checksum, 1 << 25)
        checksum = remainder << 5 ^ value
        for bit, term in enumerate(_BECH32_GENERATOR):
            if top_bits >> bit & 1:
                checksum ^= term
    return checksum == 1
