"""Regex patterns for standard PII formats, and the validation rules applied to all findings."""

import string
from ipaddress import IPv6Address

import regex

from starloom.llm.tagger import Entity

KINDS = ("email", "ip", "card", "phone")
EMAIL, IP, CARD, PHONE = range(len(KINDS))

# (*SKIP) does not affect the matches. It avoids retrying at each later position in a failed run.
PATTERNS = {
    EMAIL: regex.compile(r"[A-Za-z0-9._%+-]+(*SKIP)@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+"),
    IP: regex.compile(r"[0-9]+(*SKIP)(?:\.[0-9]+){3}"),
    CARD: regex.compile(r"[0-9](?:[ -]?[0-9])++"),
    PHONE: regex.compile(r"\+[0-9][ ().0-9-]+[0-9]"),
}
NUMBER_PATTERN = regex.compile(r"[0-9]+")
LOOSE_EMAIL_PATTERN = regex.compile(
    r"\w.*(@|[\[({]at[\])}]| at .* dot ).*\w", regex.IGNORECASE
)
LOOSE_PHONE_PATTERN = regex.compile(r"\+?[0-9(]+([ ()./-]+[0-9]+)+")


def find_standard_entities(text: str) -> list[Entity]:
    """Return each kind's valid leftmost, non-overlapping matches, sorted by start and kind."""
    kinds = [EMAIL] if "@" in text else []
    if any(digit in text for digit in string.digits):
        kinds += [IP, CARD, PHONE]
    entities = [
        Entity(*match.span(), kind)
        for kind in kinds
        for match in PATTERNS[kind].finditer(text)
        if _is_valid_match(kind, match[0])
    ]
    return sort_entities(entities)


def sort_entities(entities: list[Entity]) -> list[Entity]:
    """Sort entities by start offset, then by kind."""
    return sorted(entities, key=lambda entity: (entity.start, entity.kind))


def is_plausible(kind: int, value: str) -> bool:
    """Return whether a value, in any format, could be PII of the given kind."""
    if kind == EMAIL:
        return len(value) <= 320 and LOOSE_EMAIL_PATTERN.fullmatch(value) is not None
    if kind == IP and ":" in value:
        return _is_ipv6(value)
    if kind == PHONE:
        return (
            _is_valid_match(kind, value)
            and LOOSE_PHONE_PATTERN.fullmatch(value) is not None
        )
    return _is_valid_match(kind, value) and not any(map(str.isalpha, value))


def passes_luhn(digits: str) -> bool:
    """Return whether a number has a valid Luhn check digit."""
    undoubled_sum = sum(map(int, digits[::-2]))
    doubled_sum = sum(sum(divmod(2 * int(digit), 10)) for digit in digits[-2::-2])
    return (undoubled_sum + doubled_sum) % 10 == 0


def _is_valid_match(kind: int, value: str) -> bool:
    numbers = NUMBER_PATTERN.findall(value)
    digits = "".join(numbers)
    if kind == IP:
        return len(numbers) == 4 and all(
            int(octet.lstrip("0")[:4] or 0) <= 255 for octet in numbers
        )
    if kind == CARD:
        return 14 <= len(digits) <= 19 and passes_luhn(digits)
    return kind == EMAIL or 10 <= len(digits) <= 15


def _is_ipv6(value: str) -> bool:
    try:
        IPv6Address(value)
    except ValueError:
        return False
    return True
