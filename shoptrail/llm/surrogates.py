"""Synthetic surrogates for PII entities that preserve the entity's type, gender, script and format."""

from __future__ import annotations

import hmac
import ipaddress
import string
import unicodedata
from random import Random

from shoptrail.llm.entities import (
    GIVEN_NAMES,
    GIVEN_NAME_TO_GROUP,
    iban_remainder,
    luhn_remainder,
)

# After this many collisions the format is considered exhausted, and each further attempt adds one character.
FORMAT_PRESERVING_ATTEMPTS = 12

# Pools of interchangeable characters: digits, then Latin, Cyrillic and Greek vowels and consonants.
CHARACTER_POOLS = (
    string.digits,
    "aeiou",
    "bcdfghjklmnpqrstvwxyz",
    "аеиоуыэюя",
    "бвгджзклмнпрстфхцчшщ",
    "αεηιουω",
    "βγδζθκλμνξπρστφχψ",
)
# Name suffixes that are preserved because they indicate gender.
GENDERED_ENDINGS = "dóttir ova eva ska ski ov ev a o ская ский ова ева ина ов ев ин а ου ος ης ας".split()

_OCTETS_BY_LENGTH = {1: (1, 9), 2: (10, 99), 3: (100, 254)}


def draw_surrogate(key: bytes, kind: str, value: str, attempt: int) -> str:
    """Generate a deterministic surrogate for an entity. Without ``key``, it reveals only the original's format."""
    if kind == "given_name":
        return _next_given_name(key, value)
    random = _create_keyed_rng(key, kind, value, str(attempt))
    surrogate = _SURROGATE_GENERATORS[kind](value, random)
    return surrogate + _scramble(
        surrogate[-1] * max(attempt - FORMAT_PRESERVING_ATTEMPTS + 1, 0), random
    )


def apply_original_format(mention: str, kind: str, surrogate: str) -> str:
    """Apply the separators and letter case of the original ``mention`` to ``surrogate``."""
    if kind in ("phone", "card", "ssn", "iban"):
        surrogate_chars = iter(surrogate)
        return "".join(
            next(surrogate_chars) if char.isalnum() else char for char in mention
        ) + "".join(surrogate_chars)
    if mention.isupper():
        return surrogate.upper()
    return "".join(
        new.upper() if old.isupper() else new
        for new, old in zip(surrogate, mention.ljust(len(surrogate)))
    )


def _create_keyed_rng(key: bytes, *context: str) -> Random:
    return Random(hmac.digest(key, "\0".join(context).encode(), "sha256"))


def _next_given_name(key: bytes, value: str) -> str:
    """Map a name to another of the same script and gender, using a keyed cyclic permutation to avoid collisions."""
    group = GIVEN_NAME_TO_GROUP[value]
    names = [name.lower() for name in GIVEN_NAMES[group]]
    _create_keyed_rng(key, *group).shuffle(names)
    return names[names.index(value) - 1]


def _scramble(text: str, random: Random) -> str:
    return "".join(
        random.choice(_get_character_pool(char)) if char.isalnum() else char
        for char in text
    )


def _get_character_pool(char: str) -> str:
    """Return the predefined pool for ``char``, falling back to nearby code points of the same script and category."""

    def get_unicode_properties(character: str) -> tuple[str, str, int]:
        script = unicodedata.name(character, "").partition(" ")[0]
        return script, unicodedata.category(character), len(character.upper())

    block_start = ord(char) & ~0x7F
    properties = get_unicode_properties(char)
    return next((pool for pool in CHARACTER_POOLS if char in pool), None) or "".join(
        other
        for other in map(chr, range(block_start, block_start + 0x80))
        if get_unicode_properties(other) == properties
    )


def _generate_name(value: str, random: Random) -> str:
    suffix = next(
        (ending for ending in GENDERED_ENDINGS if value[2:].endswith(ending)), ""
    )
    return _scramble(value.removesuffix(suffix), random) + suffix


def _generate_email(value: str, random: Random) -> str:
    address, _, tld = value.rpartition(".")
    return f"{_scramble(address, random)}.{tld}"


def _generate_phone(value: str, random: Random) -> str:
    return ("0" if value[0] == "0" else random.choice("23456789")) + _scramble(
        value[1:], random
    )


def _generate_card(value: str, random: Random) -> str:
    body = value[0] + _scramble(value[1:-1], random)
    return f"{body}{-luhn_remainder(f'{body}0') % 10}"


def _generate_ssn(value: str, random: Random) -> str:
    return f"{random.randint(1, 665):03}{random.randint(1, 99):02}{random.randint(1, 9999):04}"


def _generate_iban(value: str, random: Random) -> str:
    country = value[:2]
    account = _scramble(value[4:], random)
    return f"{country}{98 - iban_remainder(f'{country}00{account}'):02}{account}"


def _generate_ipv4(value: str, random: Random) -> str:
    return ".".join(
        str(random.randint(*_OCTETS_BY_LENGTH[len(octet)]))
        for octet in value.split(".")
    )


def _generate_ipv6(value: str, random: Random) -> str:
    suffix = "".join(
        char if char == ":" else random.choice("123456789abcdef") for char in value[4:]
    )
    return str(ipaddress.ip_address(value[:4] + suffix))


_SURROGATE_GENERATORS = {
    "name": _generate_name,
    "email": _generate_email,
    "phone": _generate_phone,
    "card": _generate_card,
    "ssn": _generate_ssn,
    "iban": _generate_iban,
    "ipv4": _generate_ipv4,
    "ipv6": _generate_ipv6,
}
