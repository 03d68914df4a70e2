"""Extract identifiers from a single text: personal data in known formats, plus other candidate identifiers."""

import re
from bisect import bisect_left
from collections.abc import Iterator
from itertools import accumulate

SEED_KINDS = ("email", "ip", "card", "phone")
HARMLESS = "harmless"
MAX_PATTERN_WORDS = 3

_LOCAL_PART = r"[A-Za-z0-9._%+-]"
_EMAIL = re.compile(rf"{_LOCAL_PART}++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++")
# The lookbehind keeps scans linear: if a match fails at the start of a run, it would fail inside the run too.
_NEXT_EMAIL = re.compile(rf"(?<!{_LOCAL_PART}){_EMAIL.pattern}")
_IP = re.compile(r"[0-9](?<![0-9]{2})[0-9]*+(?:\.[0-9]++){3}")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])++")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")

# A run of identifier characters or digit groups that contains a digit or an at sign.
_CANDIDATE = re.compile(
    r"(?<![\w./@+-])(?=[\w./+-]*?[0-9@])(?:[\w./@+-]|(?<=[0-9]) (?=[0-9]))++"
)
_MIN_CANDIDATE_LENGTH = 6
# Dates, year ranges, decimal numbers and version numbers.
_HARMLESS = re.compile(
    r"\d{4}[-/]\d\d[-/]\d\d|\d\d?[-./]\d\d?[-./]\d{2,4}|[12]\d{3}-[12]\d{3}|v?\d{1,9}(\.\d{1,3}){1,2}"
)
_DIGIT = re.compile(r"\d")
_CONTEXT_CHARS = 80


def _find_emails(text: str) -> Iterator[re.Match]:
    pos = 0 if "@" in text else len(text)
    while match := _EMAIL.match(text, pos) or _NEXT_EMAIL.search(text, pos):
        yield match
        pos = match.end()


def _is_ip_address(match: re.Match) -> bool:
    octets = [octet.lstrip("0") for octet in match[0].split(".")]
    return all(len(octet) <= 3 and int(octet or "0") <= 255 for octet in octets)


def _is_card(match: re.Match) -> bool:
    digits = [int(digit) for digit in reversed(_DIGIT.findall(match[0]))]
    luhn_sum = sum(digits[0::2]) + sum(
        sum(divmod(2 * digit, 10)) for digit in digits[1::2]
    )
    return 13 <= len(digits) <= 19 and luhn_sum % 10 == 0


def _is_phone(match: re.Match) -> bool:
    return 9 <= len(_DIGIT.findall(match[0])) <= 15


def find_mentions(text: str) -> list[tuple[int, int, str | None]]:
    """Return (start, end, kind) for each mention. The kind is one of `SEED_KINDS`, `HARMLESS`, or None if unknown."""
    matches_by_kind = (
        _find_emails(text),
        filter(_is_ip_address, _IP.finditer(text)),
        filter(_is_card, _CARD.finditer(text)),
        filter(_is_phone, _PHONE.finditer(text)),
    )
    mentions = sorted(
        (*match.span(), kind)
        for kind, matches in zip(SEED_KINDS, matches_by_kind)
        for match in matches
    )
    starts = [start for start, _, _ in mentions]
    running_max_ends = list(accumulate((end for _, end, _ in mentions), max, initial=0))
    for match in _CANDIDATE.finditer(text):
        value = match[0].rstrip("./+-")
        start, end = match.start(), match.start() + len(value)
        if (
            len(value) >= _MIN_CANDIDATE_LENGTH
            and running_max_ends[bisect_left(starts, end)] <= start
        ):
            mentions.append(
                (start, end, HARMLESS if _HARMLESS.fullmatch(value) else None)
            )
    return mentions


def context_patterns(text: str, start: int) -> list[str]:
    """Return the n-grams of up to three words that directly precede a mention, longest first."""
    preceding_words = text[max(0, start - _CONTEXT_CHARS) : start].split()[
        -MAX_PATTERN_WORDS:
    ]
    return [
        " ".join(preceding_words[offset:]) for offset in range(len(preceding_words))
    ]
