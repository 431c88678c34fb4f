"""Detect PII mentions in text and resolve each one to an entity.

Mentions of one entity may differ in case, spacing or country prefix; they share a normalized
``value``.
"""

import ipaddress
from collections.abc import Iterator
from typing import NamedTuple

import pyarrow as pa
import pyarrow.compute as pc
import regex

from tillroll.llm.names import PERSON_PREFILTER, find_names

EMAIL = "email"
PHONE = "phone"
CARD = "card"
IBAN = "iban"
SSN = "ssn"
IPV4 = "ipv4"
IPV6 = "ipv6"

# A word character in a space-delimited script. In other scripts, text can adjoin an identifier.
_LETTER = r"[^\W\p{Han}\p{Hiragana}\p{Katakana}\p{Thai}ー]"
_OCTET = r"(?:25[0-5]|2[0-4][0-9]|[01]?[0-9]?[0-9])"
# Identifier patterns in priority order: the first to match at a position is used.
_PATTERNS_BY_KIND = {
    EMAIL: rf"(?<![.%+-])[.%+-]*+\K(?:[{_LETTER}.%+-]++|[\w--{_LETTER}]{{1,8}}+)"
    rf"@(?:[\w-]++\.)+(?:[{_LETTER}&&\p{{L}}]{{2,}}|\p{{L}}{{2,}})",
    IBAN: r"[A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]{4}){2,7}(?: ?[A-Z0-9]{1,3})?",
    IPV4: rf"(?<![0-9]\.){_OCTET}(?:\.{_OCTET}){{3}}(?!\.[0-9])",
    IPV6: r"(?<!:)[0-9A-Fa-f]{4}(?::{1,2}[0-9A-Fa-f]{1,4}){1,7}",
    SSN: r"[0-9]{3}-[0-9]{2}-[0-9]{4}",
    CARD: r"(?<![0-9]\.)(?:[0-9]{13,19}|[0-9]{4}(?:[ -][0-9]{4}){3}"
    r"|[0-9]{4}[ -][0-9]{6}[ -][0-9]{5})",
    PHONE: r"(?:\+?1[ .-]?)?(?:\([0-9]{3}\) ?|[0-9]{3}[ .-])[0-9]{3}[ .-][0-9]{4}"
    r"|\+[0-9](?:[ .-]?\(?[0-9]\)?){7,14}"
    r"|0[0-9](?:[ .][0-9]{2}){4}|0[0-9]{2,4}[ /-][0-9]{3,4} ?[0-9]{3,4}",
}
_COMBINED_PATTERN = "|".join(
    f"(?P<{kind}>{pattern})" for kind, pattern in _PATTERNS_BY_KIND.items()
)
_IDENTIFIER = regex.compile(
    f"(?<!{_LETTER})(?:{_COMBINED_PATTERN})(?!{_LETTER})", regex.VERSION1
)
_COUNTRY_PREFIX = regex.compile(
    r"^(?:\+[0-9]{1,3}(?=[ .(-])|\+[17]|\+[0-9]{2}|1(?=[ .(-]))"
)
# National number length by calling code, for countries with fixed-length phone numbers.
_NATIONAL_DIGITS = {
    **dict.fromkeys("+45 +47 +65".split(), 8),
    **dict.fromkeys("+27 +31 +33 +34 +41 +48 +61 +351".split(), 9),
    **dict.fromkeys("+1 +7 +30 +44 +52 +90 +91".split(), 10),
}
_MIN_IBAN_LENGTH = 15

# Cheap prefilter that matches part of every identifier.
_IDENTIFIER_PREFILTER = r"@|[0-9][0-9 ./()-]{5}|[A-Z]{2}[0-9]{2}|[0-9A-Fa-f]{4}:"


class Mention(NamedTuple):
    """A character span and the entity it refers to."""

    start: int
    end: int
    kind: str
    value: str


def find_mentions(texts: list[bytes]) -> Iterator[tuple[int, str, list[Mention]]]:
    """Yield the index, decoded text and ordered mentions of each text that contains PII."""
    text_array = pa.array(texts, pa.large_binary()).view(pa.large_string())
    prefilter_masks = [
        pc.match_substring_regex(text_array, pattern).to_pylist()
        for pattern in (_IDENTIFIER_PREFILTER, PERSON_PREFILTER)
    ]
    for text_idx, (raw, has_identifier, has_person) in enumerate(
        zip(texts, *prefilter_masks)
    ):
        if not (has_identifier or has_person):
            continue
        text = raw.decode(errors="surrogateescape")
        candidates = [*(_find_identifiers(text) if has_identifier else ())]
        candidates += map(Mention._make, find_names(text)) if has_person else ()
        mentions = []
        for mention in sorted(
            candidates, key=lambda mention: (mention.start, -mention.end)
        ):
            if not mentions or mention.start >= mentions[-1].end:
                mentions.append(mention)
        if mentions:
            yield text_idx, text, mentions


def luhn_remainder(digits: str) -> int:
    """Return the Luhn checksum modulo 10, which is 0 if the check digit is valid."""
    weighted = (int(digit) * (1 + i % 2) for i, digit in enumerate(reversed(digits)))
    return sum(value // 10 + value % 10 for value in weighted) % 10


def iban_remainder(iban: str) -> int:
    """Return the IBAN checksum modulo 97, which is 1 if the check digits are valid."""
    return (
        int("".join(str(int(character, 36)) for character in iban[4:] + iban[:4])) % 97
    )


def _find_identifiers(text: str) -> Iterator[Mention]:
    position = 0
    while match := _IDENTIFIER.search(text, position):
        kind, start = match.lastgroup, match.start()
        matched_text = _strip_trailing_words(kind, match[0])
        if value := _normalize_identifier(kind, matched_text):
            position = start + len(matched_text)
            yield Mention(start, position, kind, value)
        else:
            # A false positive may overlap a real identifier.
            position = start + 1


def _strip_trailing_words(kind: str, matched_text: str) -> str:
    """Trim a match to its longest complete identifier, or return it unchanged if there is none.

    Variable-length patterns can also capture the words that follow an identifier.
    """

    def is_complete(candidate: str) -> bool:
        if kind == PHONE and (country := _COUNTRY_PREFIX.match(candidate)):
            return len(_normalize_identifier(kind, candidate)) == _NATIONAL_DIGITS.get(
                country[0]
            )
        return kind != IBAN or _normalize_identifier(kind, candidate) is not None

    words = matched_text.split(" ")
    candidates = (" ".join(words[:count]) for count in range(len(words), 0, -1))
    return next(filter(is_complete, candidates), matched_text)


def _normalize_identifier(kind: str, matched_text: str) -> str | None:
    """Return the canonical form of an identifier, or None if it fails validation."""
    compact = "".join(filter(str.isalnum, matched_text))
    if kind == EMAIL:
        return "".join(character.lower()[0] for character in matched_text)
    if kind == PHONE:
        return "".join(
            filter(str.isdigit, _COUNTRY_PREFIX.sub("", matched_text))
        ).lstrip("0")
    if kind == IPV4:
        return ".".join(str(int(octet)) for octet in matched_text.split("."))
    if kind == IPV6:
        try:
            return ipaddress.IPv6Address(matched_text).compressed
        except ValueError:
            return None
    if kind == CARD:
        # Accept 16 digits even if the Luhn check fails: a mistyped card number is still PII.
        return compact if len(compact) == 16 or luhn_remainder(compact) == 0 else None
    if kind == IBAN:
        return (
            compact
            if len(compact) >= _MIN_IBAN_LENGTH and iban_remainder(compact) == 1
            else None
        )
    return compact
