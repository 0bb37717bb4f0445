"""Checksum and range validators that filter out false-positive identifier matches."""

import ipaddress
import re

# Spanish DNI check letters, indexed by the number modulo 23.
_DNI_LETTERS = "TRWAGMYFPDXBNJZSQVHLCKE"


def extract_digits(text: str) -> str:
    return re.sub(r"[^0-9]+", "", text)


def luhn(text: str) -> bool:
    """Check whether the digits of `text` end in a valid Luhn check digit."""
    digits = [int(digit) for digit in reversed(extract_digits(text))]
    doubled_sum = sum(sum(divmod(2 * digit, 10)) for digit in digits[1::2])
    return (sum(digits[::2]) + doubled_sum) % 10 == 0


def iban(text: str) -> bool:
    """Check whether `text` has a valid IBAN length and mod-97 checksum."""
    compact = text.replace(" ", "")
    if not 15 <= len(compact) <= 34:
        return False
    return (
        int("".join(str(int(char, 36)) for char in compact[4:] + compact[:4])) % 97 == 1
    )


def french_nir(text: str) -> bool:
    """Check whether a French social security number ends in valid mod-97 check digits."""
    number, check_digits = divmod(int(extract_digits(text)), 100)
    return check_digits == 97 - number % 97


def spanish_dni(text: str) -> bool:
    return _DNI_LETTERS[int(extract_digits(text)) % 23] == text[-1]


def us_ssn(text: str) -> bool:
    """Check whether a US social security number is within the issued ranges."""
    area, group, serial = map(int, text.split("-"))
    return 0 < area < 900 and area != 666 and group > 0 and serial > 0


def ipv4(text: str) -> bool:
    """Check that no octet exceeds 255. Any number of leading zeros is allowed."""
    octets = [octet.lstrip("0") or "0" for octet in text.split(".")]
    return all(len(octet) <= 3 and int(octet) <= 255 for octet in octets)


def ipv6(text: str) -> bool:
    """Check for an IPv6 address with at least three groups, to exclude source code like `a::b`."""
    try:
        ipaddress.IPv6Address(text)
    except ValueError:
        return False
    return sum(map(bool, text.split(":"))) >= 3
