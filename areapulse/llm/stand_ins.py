"""Generate a surrogate value for an entity and format it to match the original mention."""

import hmac
import re
import string
import unicodedata
from functools import lru_cache
from random import Random

from areapulse.llm.entities import (
    FEMALE,
    GIVEN_NAMES,
    ACCESS_KEY_PREFIX,
    MALE,
    SURNAME,
    iban_remainder,
    luhn_checksum,
)

# Collisions allowed before switching from listed to synthetic given names, and before lengthening a surrogate.
_LISTED_ATTEMPTS, _ATTEMPTS_PER_LENGTH = 6, 24

# Consonants, vowels and gendered given-name suffixes for each Unicode script.
_CONSONANTS_AND_VOWELS = {
    "LATIN": ("bcdfghklmnprstvz", "aeiou"),
    "CYRILLIC": ("бвгдзклмнпрстф", "аеиоу"),
    "GREEK": ("βγδκλμνπρτφ", "αεηιο"),
}
_NAME_SUFFIXES = {
    "LATIN": {FEMALE: ("a", "ina", "elle"), MALE: ("o", "us", "ert")},
    "CYRILLIC": {FEMALE: ("а", "ина", "ия"), MALE: ("ий", "ор", "ан")},
    "HANGUL": {FEMALE: ("희", "숙", "미", "아"), MALE: ("준", "호", "철", "훈")},
}

# Gendered suffixes of Slavic surnames.
_SURNAME_SUFFIX = re.compile("(?<=..)(?:(?:ов|ев|ин)а?|ский|ская|[oe]va?|sk[ai])$")

_KINDS_WITH_SEPARATORS = ("card", "iban", "phone", "ssn")


def generate_surrogate(key: bytes, kind: str, value: str, attempt: int) -> str:
    """Generate a deterministic surrogate with the same kind, gender, script and format as ``value``."""
    rng = Random(hmac.digest(key, f"{attempt}:{kind}:{value}".encode(), "sha256"))
    extra_length = attempt // _ATTEMPTS_PER_LENGTH
    if kind in (FEMALE, MALE, SURNAME):
        return _generate_name(kind, value, attempt, rng)
    match kind:
        case "email":
            address, _, tld = value.rpartition(".")
            return f"{_randomise_characters('a' * extra_length + address, rng)}.{tld}"
        case "ipv4":
            widths = [
                rng.choice((2, 3)) if extra_length else len(octet)
                for octet in value.split(".")
            ]
            return ".".join(
                str(rng.randrange(10 ** (width - 1), min(10**width, 256)))
                for width in widths
            )
        case "ipv6":
            groups = [
                _random_hex(4 if extra_length and group else len(group), rng)
                for group in value.split(":")
            ]
            return value[0] + ":".join(groups)[1:]
        case "card":
            payload = value[0] + _randomise_characters(
                value[2:] + "0" * extra_length, rng
            )
            return payload + str(-luhn_checksum(payload + "0") % 10)
        case "iban":
            account = _randomise_characters(value[4:] + "0" * extra_length, rng)
            return f"{value[:2]}{98 - iban_remainder(f'{value[:2]}00{account}'):02d}{account}"
        case "phone" | "ssn":
            return rng.choice("2345678") + _randomise_characters(
                value[1:] + "0" * extra_length, rng
            )
    if re.fullmatch("[0-9a-f]+", value):
        return _random_hex(len(value) + extra_length, rng)
    prefix = re.match(f"{ACCESS_KEY_PREFIX}|", value)[0]
    return prefix + _randomise_characters(
        value.removeprefix(prefix) + "a" * extra_length, rng, marks=not prefix
    )


def match_mention_format(mention: str, kind: str, surrogate: str) -> str:
    """Apply the mention's separators or capitalisation to the surrogate."""
    if kind in _KINDS_WITH_SEPARATORS:
        symbols = iter(surrogate)
        return "".join(
            next(symbols) if symbol.isalnum() else symbol for symbol in mention
        ) + "".join(symbols)
    if kind == "secret":
        return surrogate
    return "".join(
        symbol.upper() if mention[i : i + 1].isupper() else symbol
        for i, symbol in enumerate(surrogate)
    )


def _generate_name(kind: str, value: str, attempt: int, rng: Random) -> str:
    script = _unicode_script(value[0])
    known_names = [
        name.lower()
        for name in GIVEN_NAMES.get(kind, ())
        if _unicode_script(name[0]) == script
    ]
    if known_names and attempt < _LISTED_ATTEMPTS:
        return rng.choice(known_names)

    suffixes = (
        _NAME_SUFFIXES.get(script, {}).get(kind)
        or _SURNAME_SUFFIX.findall(value)
        or [""]
    )
    suffix = rng.choice(suffixes)
    length = max(len(value) - len(suffix), 1) + attempt // _ATTEMPTS_PER_LENGTH
    if script not in _CONSONANTS_AND_VOWELS:
        return _randomise_characters(value[0] * length, rng) + suffix
    return (
        "".join(
            rng.choice(_CONSONANTS_AND_VOWELS[script][i % 2])
            for i in range(max(length, 3) | bool(suffix))
        )
        + suffix
    )


def _random_hex(length: int, rng: Random) -> str:
    return "".join(rng.choices("0123456789abcdef", k=length))


def _randomise_characters(text: str, rng: Random, marks: bool = False) -> str:
    """Randomise each digit and letter within its character class. If ``marks`` is set, randomise punctuation too."""
    return "".join(
        rng.choice(
            "!#$%&*+-_"
            if marks and not symbol.isalnum()
            else _replacement_alphabet(symbol)
        )
        for symbol in text
    )


@lru_cache(4096)
def _unicode_script(symbol: str) -> str:
    return unicodedata.name(symbol, "").partition(" ")[0]


@lru_cache(4096)
def _replacement_alphabet(symbol: str) -> str:
    """Return candidate replacements: digits, or nearby letters of the same script and case. Other symbols map to themselves."""
    for alphabet in (string.digits, string.ascii_lowercase, string.ascii_uppercase):
        if symbol in alphabet:
            return alphabet
    if not symbol.isalnum():
        return symbol
    nearby = map(chr, range(max(ord(symbol) - 64, 0), ord(symbol) + 64))
    char_class = _unicode_script(symbol), unicodedata.category(symbol)
    return "".join(
        other
        for other in nearby
        if (_unicode_script(other), unicodedata.category(other)) == char_class
    )
