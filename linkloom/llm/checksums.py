"""Checksum and format validators that filter out false positive identifier matches."""

from __future__ import annotations

import ipaddress
import math
import re
from collections import Counter

_NON_DIGIT_PATTERN = re.compile("[^0-9]")


def is_card_number(candidate: str) -> bool:
    """Check for 13 to 19 digits with a valid Luhn checksum."""
    digits = _NON_DIGIT_PATTERN.sub("", candidate)
    if not 13 <= len(digits) <= 19:
        return False
    doubled = (sum(divmod(2 * int(digit), 10)) for digit in digits[-2::-2])
    return (sum(map(int, digits[::-2])) + sum(doubled)) % 10 == 0


def is_iban(candidate: str) -> bool:
    """Check for 15 to 34 alphanumeric characters with a valid ISO 13616 mod-97 checksum."""
    compact = candidate.replace(" ", "")
    if not 15 <= len(compact) <= 34:
        return False
    return (
        int("".join(str(int(char, 36)) for char in compact[4:] + compact[:4])) % 97 == 1
    )


def is_routing_number(candidate: str) -> bool:
    """Check the 3-7-1 checksum of a nine-digit US bank routing number."""
    return (
        sum(int(digit) * weight for digit, weight in zip(candidate, (3, 7, 1) * 3)) % 10
        == 0
    )


def is_social_security_number(candidate: str) -> bool:
    """Check that an ``AAA-GG-SSSS`` number is outside the ranges that are never issued."""
    area, group, serial = map(int, candidate.split("-"))
    return 0 < area < 900 and area != 666 and group > 0 and serial > 0


def is_ip_address(candidate: str) -> bool:
    """Check that each dot-separated octet is at most 255, allowing any number of leading zeros."""
    octets = (octet.lstrip("0") for octet in candidate.split("."))
    return all(len(octet) <= 3 and int(octet or 0) <= 255 for octet in octets)


def is_ipv6_address(candidate: str) -> bool:
    """Check for valid IPv6 with at least three explicit groups, to exclude code like ``a::b``."""
    try:
        ipaddress.IPv6Address(candidate)
    except ValueError:
        return False
    return len(candidate.replace(":", " ").split()) >= 3


def is_phone_number(candidate: str) -> bool:
    """Check for 9 to 15 digits."""
    return 9 <= len(_NON_DIGIT_PATTERN.sub("", candidate)) <= 15


def is_random_string(candidate: str) -> bool:
    """Check for interleaved letters and digits with at least three bits of entropy per character.

    Names, dates and placeholders like ``your_key_goes_here_123`` fail, as their digits are grouped.
    """
    probabilities = (n / len(candidate) for n in Counter(candidate).values())
    is_mixed = len(re.findall("[0-9](?=[A-Za-z])|[A-Za-z](?=[0-9])", candidate)) >= 3
    return is_mixed and -sum(p * math.log2(p) for p in probabilities) >= 3
