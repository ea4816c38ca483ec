"""PII detection using regular expressions and checksums. Every scan runs in linear time."""

import re
import string
from collections.abc import Iterator

PATTERN_KINDS = ("email", "ip", "card", "phone")

_LOCAL_PART = string.ascii_letters + string.digits + "._%+-"
_DOMAIN = re.compile(r"@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++")
_NUMERALS = re.compile(r"[0-9+][ ().0-9+-]*+")
_IP = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])++")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")


def find_pattern_spans(text: str) -> Iterator[tuple[str, int, int]]:
    """Yield (kind, start, end), in code points, for the valid leftmost matches of each kind.

    IP octets must be at most 255, card numbers need 14 to 19 digits that pass the Luhn check, and
    phone numbers need 10 to 15 digits. Substrings of an invalid match are not retried.
    """
    yield from _find_emails(text)
    for numeric_run in _NUMERALS.finditer(text):
        for match in _IP.finditer(text, *numeric_run.span()):
            octets = [octet.lstrip("0").zfill(3) for octet in match[0].split(".")]
            if all(len(octet) == 3 and octet <= "255" for octet in octets):
                yield "ip", *match.span()
        for match in _CARD.finditer(text, *numeric_run.span()):
            if 14 <= len(digits := _extract_digits(match[0])) <= 19 and passes_luhn(
                digits
            ):
                yield "card", *match.span()
        for match in _PHONE.finditer(text, *numeric_run.span()):
            if 10 <= len(_extract_digits(match[0])) <= 15:
                yield "phone", *match.span()


def passes_luhn(digits: list[int]) -> bool:
    doubled = [2 * digit - 9 * (digit > 4) for digit in digits[-2::-2]]
    return (sum(digits[::-2]) + sum(doubled)) % 10 == 0


def _extract_digits(text: str) -> list[int]:
    return [int(character) for character in text if character.isdigit()]


def _find_emails(text: str) -> Iterator[tuple[str, int, int]]:
    """Match each domain, then scan back for the local part; a forward search would be quadratic."""
    min_start = 0
    for domain in _DOMAIN.finditer(text):
        start = min_start + len(text[min_start : domain.start()].rstrip(_LOCAL_PART))
        if start < domain.start():
            yield "email", start, domain.end()
        min_start = domain.end() if start < domain.start() else domain.start()
