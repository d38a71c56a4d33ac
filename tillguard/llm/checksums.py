"""Checksum and format validators that filter false positives from identifier pattern matches."""

from __future__ import annotations

import base64
import hashlib
import ipaddress
import json
import math
import re
from collections import Counter
from collections.abc import Sequence

# Common country codes, grouped by IBAN length.
IBAN_LENGTHS = {
    15: "NO",
    16: "BE",
    18: "DK FI FO GL NL",
    19: "MK SI",
    20: "AT BA EE KZ LT LU XK",
    21: "CH HR LI LV",
    22: "BG BH CR DE GB GE IE ME RS VA",
    23: "AE GI IL IQ",
    24: "AD CZ ES MD PK RO SA SE SK TN",
    25: "PT",
    26: "IS TR",
    27: "FR GR IT MC SM",
    28: "AL AZ BY CY DO GT HU LB PL",
    29: "BR EG QA UA",
    30: "JO KW MU",
    31: "MT",
    33: "RU",
}
# Spanish DNI check letters, indexed by the number modulo 23.
DNI_LETTERS = "TRWAGMYFPDXBNJZSQVHLCKE"
BASE58 = "123456789ABCDEFGHJKLMNPQRSTUVWXYZabcdefghijkmnopqrstuvwxyz"


def extract_digits(text: str) -> list[int]:
    return [ord(char) - 48 for char in text if "0" <= char <= "9"]


def passes_luhn(text: str) -> bool:
    digits = extract_digits(text)
    return (
        sum(digits[-1::-2])
        + sum(sum(divmod(2 * digit, 10)) for digit in digits[-2::-2])
    ) % 10 == 0


def is_card(text: str) -> bool:
    return (
        12 <= len(text) < 38
        and 12 <= len(extract_digits(text)) <= 19
        and passes_luhn(text)
    )


def is_phone(text: str) -> bool:
    return 9 <= len(extract_digits(text)) <= 15


def is_ipv4(text: str) -> bool:
    octets = (octet.lstrip("0") for octet in text.split("."))
    return all(
        len(octet) < 3 or (len(octet) == 3 and octet <= "255") for octet in octets
    )


def is_ipv6(text: str) -> bool:
    """Validate an IPv6 address, rejecting very short forms such as ``a::b`` that are more often source code."""
    try:
        ipaddress.IPv6Address(text)
    except ValueError:
        return False
    return len(text.replace(":", " ").split()) >= 3


def is_iban(text: str) -> bool:
    """Validate the ISO 7064 mod 97-10 checksum after moving the country code and check digits to the end."""
    compact = text.replace(" ", "")
    return (
        int("".join(str(int(char, 36)) for char in compact[4:] + compact[:4])) % 97 == 1
    )


def is_french_nir(text: str) -> bool:
    number, check_digits = divmod(int(text.replace(" ", "")), 100)
    return check_digits == 97 - number % 97


def is_spanish_dni(text: str) -> bool:
    number = text[:-1].rstrip("-").translate(str.maketrans("XYZ", "012"))
    return DNI_LETTERS[int(number) % 23] == text[-1]


def is_german_tax_id(text: str) -> bool:
    """Validate the ISO 7064 mod 11-10 check digit."""
    *digits, check_digit = extract_digits(text)
    product = 10
    for digit in digits:
        product = ((digit + product) % 10 or 10) * 2 % 11
    return (11 - product) % 10 == check_digit


def is_us_ssn(text: str) -> bool:
    area, group, serial = re.split("[- ]", text)
    return (
        area not in ("000", "666")
        and area < "900"
        and group != "00"
        and serial != "0000"
    )


def is_routing_number(text: str) -> bool:
    return _weighted_digit_sum(text, (3, 7, 1) * 3) % 10 == 0


def is_nhs_number(text: str) -> bool:
    return _weighted_digit_sum(text, range(10, 0, -1)) % 11 == 0


def is_russian_snils(text: str) -> bool:
    return _weighted_digit_sum(text, range(9, 0, -1)) % 101 % 100 == int(text[-2:])


def is_russian_inn(text: str) -> bool:
    """Validate the check digits of a 12-digit INN, the format issued to individuals."""
    weights = (3, 7, 2, 4, 10, 3, 5, 9, 4, 6, 8)
    return [
        _weighted_digit_sum(text, coeffs) % 11 % 10 for coeffs in (weights[1:], weights)
    ] == extract_digits(text)[-2:]


def is_bitcoin_address(text: str) -> bool:
    """Validate the Base58Check checksum: the last four bytes must match the start of the payload's double SHA-256."""
    number = 0
    for char in text:
        number = number * 58 + BASE58.index(char)
    decoded = (number % (1 << 200)).to_bytes(25, "big")
    return (
        hashlib.sha256(hashlib.sha256(decoded[:-4]).digest()).digest()[:4]
        == decoded[-4:]
    )


def is_web_token(text: str) -> bool:
    try:
        return "alg" in json.loads(
            base64.urlsafe_b64decode(text.partition(".")[0] + "==")
        )
    except (ValueError, RecursionError):
        return False


def looks_random(text: str) -> bool:
    """Check for letters, digits and enough Shannon entropy to filter out placeholders and variable names."""
    entropy = -sum(
        count * math.log2(count / len(text)) for count in Counter(text).values()
    ) / len(text)
    return (
        entropy >= 2.7 and any(map(str.isdigit, text)) and any(map(str.isalpha, text))
    )


def _weighted_digit_sum(text: str, weights: Sequence[int]) -> int:
    return sum(digit * weight for digit, weight in zip(extract_digits(text), weights))
