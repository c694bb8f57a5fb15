"""Detect PII in a single text: contact details, account numbers, IP addresses and names."""

from __future__ import annotations

import ipaddress
import re
from collections.abc import Iterator
from typing import NamedTuple

import regex

# Common given names by script and gender.
GIVEN_NAMES = {
    (
        "latin",
        "female",
    ): """Alice Anna Barbara Carmen Claire Elizabeth Emily Emma Hannah Isabel Jane Jennifer Jessica
        Julia Laura Linda Maria Marie Mary Olivia Patricia Sarah Sophie Susan""".split(),
    (
        "latin",
        "male",
    ): """Andrew Antonio Bob Carlos Charles Daniel David George Hans James Johann John Joseph Juan
        Klaus Michael Miguel Paul Peter Pierre Richard Robert Thomas William""".split(),
    (
        "cyrillic",
        "female",
    ): "Анна Екатерина Елена Ирина Мария Наталья Ольга Татьяна".split(),
    (
        "cyrillic",
        "male",
    ): "Александр Алексей Андрей Дмитрий Иван Михаил Николай Сергей".split(),
    ("greek", "female"): "Αικατερίνη Βασιλική Γεωργία Ελένη Μαρία Σοφία".split(),
    (
        "greek",
        "male",
    ): "Γεώργιος Δημήτριος Ιωάννης Κωνσταντίνος Νικόλαος Παναγιώτης".split(),
    ("hangul", "female"): "민서 서연 서윤 영희 지민 하은".split(),
    ("hangul", "male"): "도윤 민준 서준 예준 지훈 철수".split(),
}
# Titles that precede a name, and the most common Korean family names.
TITLES = "Mr Mrs Ms Miss Dr Prof Herr Frau Monsieur Madame Mme Mlle Señor Señora Sr Sra".split()
KOREAN_FAMILY_NAMES = "김이박최정강조윤장임"

GIVEN_NAME_TO_GROUP = {
    name.lower(): group for group, names in GIVEN_NAMES.items() for name in names
}

_EMAIL_PATTERN = re.compile(
    r"(?<![\w.%+-])[\w.%+-]+@(?:[\w-]{1,63}\.){1,8}[^\W\d_]{2,}"
)
# In each pattern, group 1 captures the part to replace. Phone country codes are preserved.
_NUMBER_PATTERNS = (
    ("iban", r"([A-Z]{2}\d\d(?:[A-Z\d]{11,30}|(?: [A-Z\d]{4}){2,7}(?: \d{1,3})?))"),
    ("ipv4", r"(?<!\d\.)(\d{1,3}(?:\.\d{1,3}){3})(?!\.\d)"),
    ("ipv6", r"(?<!:)([\dA-Fa-f]{4}(?::{1,2}[\dA-Fa-f]{1,4}){2,7})"),
    ("card", r"(\d{13,19}|\d{4}(?:[ -]\d{4}){3}|\d{4}[ -]\d{6}[ -]\d{5})"),
    ("ssn", r"(\d{3}-\d\d-\d{4})"),
    ("phone", r"((?:\(\d{3}\) ?|\d{3}[.-])\d{3}[ .-]\d{4})"),
    (
        "phone",
        r"\+(?:\d{1,3}[ .-]|[17]|\d\d)((?:\(\d{1,4}\) ?)?\d{1,4}(?:[ .-]?\d{2,4}){2,4})",
    ),
    ("phone", r"(0\d{1,4}[ -]\d{3,4}[ -]\d{4})"),
)
_COMPILED_NUMBER_PATTERNS = [
    (kind, re.compile(rf"(?<![A-Za-z\d]){body}(?![A-Za-z\d])", re.ASCII))
    for kind, body in _NUMBER_PATTERNS
]
# Prefilter: the patterns above only run on spans containing digits, padded with context on both sides.
_NUMERIC_SPAN_PATTERN = re.compile(r"[0-9](?:[^0-9]{0,80}[0-9])*")
_CONTEXT_CHARS = 40

_CAPITALISED_PATTERN = regex.compile(r"(?<!\p{L})\p{Lu}(?:['’]\p{Lu})?\p{L}+")
_NAME_START_WORDS = frozenset(
    [*TITLES, *(name for names in GIVEN_NAMES.values() for name in names)]
)
_KOREAN_GIVEN_PATTERN = "|".join(
    GIVEN_NAMES["hangul", "female"] + GIVEN_NAMES["hangul", "male"]
)
_KOREAN_NAME_PATTERN = re.compile(
    f"([{KOREAN_FAMILY_NAMES}])(?<![가-힣].)({_KOREAN_GIVEN_PATTERN})"
)
_MAX_NAME_WORDS = 3


class Mention(NamedTuple):
    """An entity span in a text. Mentions of the same entity share ``kind`` and ``value`` regardless of formatting."""

    start: int
    end: int
    kind: str
    value: str


def find_mentions(text: str) -> list[Mention]:
    """Return the mentions in a text, in order. Overlaps resolve to the earliest mention, then the most specific."""
    mentions: list[Mention] = []
    for mention in sorted(
        [*_find_emails(text), *_find_numbers(text), *_find_names(text)],
        key=lambda mention: mention.start,
    ):
        if not mentions or mention.start >= mentions[-1].end:
            mentions.append(mention)
    return mentions


def luhn_remainder(digits: str) -> int:
    """Return the Luhn checksum, which is 0 for a valid card number."""
    return (
        sum(
            sum(divmod(int(digit) * (1 + i % 2), 10))
            for i, digit in enumerate(reversed(digits))
        )
        % 10
    )


def iban_remainder(iban: str) -> int:
    """Return the mod-97 checksum, which is 1 for a valid IBAN."""
    return int("".join(str(int(char, 36)) for char in iban[4:] + iban[:4])) % 97


def _find_emails(text: str) -> Iterator[Mention]:
    if "@" in text:
        for match in _EMAIL_PATTERN.finditer(text):
            yield Mention(*match.span(), "email", match[0].lower())


def _find_numbers(text: str) -> Iterator[Mention]:
    for span in _NUMERIC_SPAN_PATTERN.finditer(text):
        for kind, pattern in _COMPILED_NUMBER_PATTERNS:
            for match in pattern.finditer(
                text, max(span.start() - _CONTEXT_CHARS, 0), span.end() + _CONTEXT_CHARS
            ):
                if value := _normalize_number(kind, match[1]):
                    yield Mention(*match.span(1), kind, value)


def _normalize_number(kind: str, raw_value: str) -> str | None:
    """Return the number in canonical form, or None if it fails validation for its ``kind``."""
    if kind in ("ipv4", "ipv6"):
        try:
            return str(ipaddress.ip_address(raw_value))
        except ValueError:
            return None
    value = "".join(filter(str.isalnum, raw_value))
    if kind == "card":
        return value if luhn_remainder(value) == 0 else None
    if kind == "iban":
        return value if iban_remainder(value) == 1 else None
    return value if len(value) >= 7 else None


def _find_names(text: str) -> Iterator[Mention]:
    """Find names that start with a title or a known given name, plus all other mentions of their words."""
    if not text.isascii():
        for match in _KOREAN_NAME_PATTERN.finditer(text):
            yield Mention(*match.span(1), "name", match[1])
            yield Mention(*match.span(2), "given_name", match[2])
    if _NAME_START_WORDS.isdisjoint(_CAPITALISED_PATTERN.findall(text)):
        return
    words = list(_CAPITALISED_PATTERN.finditer(text))
    name_parts = set()
    for i, first_word in enumerate(words):
        if first_word[0] in _NAME_START_WORDS:
            name = [first_word]
            for word in words[i + 1 : i + 1 + _MAX_NAME_WORDS]:
                if text[name[-1].end() : word.start()] not in (
                    (" ", ". ") if name[-1][0] in TITLES else (" ", "-")
                ):
                    break
                name.append(word)
            if len(name) > 1:
                name_parts.update(
                    word[0].lower() for word in name if word[0] not in TITLES
                )
    for word in words:
        if (value := word[0].lower()) in name_parts:
            yield Mention(
                *word.span(),
                "given_name" if value in GIVEN_NAME_TO_GROUP else "name",
                value,
            )
