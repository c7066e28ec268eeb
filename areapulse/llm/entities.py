"""Detection of personally identifiable information (PII) and secrets in text.

Structured entities are matched by regex and validated by checksum where one exists. Person names are
detected by a title or known given name followed by a capitalised word; other occurrences of those
name parts in the same text are then matched as well.
"""

import ipaddress
from collections.abc import Callable, Iterator
from typing import NamedTuple

import pyarrow as pa
import pyarrow.compute as pc
import regex

FEMALE = "female_name"
MALE = "male_name"
SURNAME = "surname"

# Common given names in Latin, Cyrillic and Hangul script.
GIVEN_NAMES = {
    FEMALE: """Alice Anna Camille Carmen Charlotte Chloé Claudia Elena Elizabeth Emily Emma Hannah Isabel Jane Jennifer
        Jessica Julia Katharina Laura Linda Lisa Lucía Margaret Maria María Marie Mary Monika Nathalie Olivia Patricia
        Sabine Sarah Sofia Sophie Susan Ursula Анна Елена Ирина Мария Наталья Ольга Светлана Татьяна
        민서 서연 서윤 수빈 영희 은지 지민 하은""".split(),
    MALE: """Alejandro Andreas Andrew Antonio Carlos Charles Daniel David Diego François Hans Jacques James Javier John
        José Joseph Juan Jürgen Klaus Louis Lukas Manuel Matthew Michael Miguel Nicolas Paul Peter Philippe Pierre
        Richard Robert Stefan Thomas William Wolfgang Александр Алексей Андрей Владимир Дмитрий Иван Михаил Сергей
        도윤 민수 민준 서준 예준 준호 지훈 철수""".split(),
}

# Honorifics, mapped to the entity kind of the given name that follows.
_TITLES = {
    **dict.fromkeys(
        ["Mrs", "Ms", "Miss", "Frau", "Madame", "Mme", "Señora", "Sra"], FEMALE
    ),
    **dict.fromkeys(["Mr", "Herr", "Monsieur", "Señor", "Sr"], MALE),
    **dict.fromkeys(["Dr", "Prof"], SURNAME),
}

# Access key prefixes used by common services.
ACCESS_KEY_PREFIX = r"AKIA|ASIA|gh[pousr]_|xox[abp]-|sk-"

_SECRET_LABEL = r"(?i:password|passwd|secret|token|(?:api|access|secret)[_-]?key)[\"']? ?[=:] ?[\"']?"
_GENDER_BY_NAME = {name: kind for kind, names in GIVEN_NAMES.items() for name in names}
_HANGUL_GIVEN_NAME_PATTERN = "|".join(
    name for name in _GENDER_BY_NAME if not name.istitle()
)
_CASED_GIVEN_NAME_PATTERN = "|".join(name for name in _GENDER_BY_NAME if name.istitle())
_TITLE_PATTERN = "|".join(_TITLES)
_NAME_WORD_PATTERN = r"(?:\p{Lu}')?\p{Lu}\p{Ll}+(?:-?\p{Lu}\p{Ll}+)?\b"

_PERSON_PATTERNS = [
    regex.compile(
        rf"\b(?:(?P<title>{_TITLE_PATTERN})\.? ){{1,3}}(?:(?P<given>{_NAME_WORD_PATTERN}) )?(?P<surname>{_NAME_WORD_PATTERN})"
    ),
    regex.compile(
        rf"\b(?:(?P<given>{_CASED_GIVEN_NAME_PATTERN}) ){{1,2}}(?:\p{{Lu}}\. )?(?P<surname>{_NAME_WORD_PATTERN})"
    ),
    regex.compile(
        rf"\b(?P<surname>[김이박최정강조윤장임한오서신권황안송류홍])(?P<given>{_HANGUL_GIVEN_NAME_PATTERN})"
    ),
]

# Fast single-scan prefilter that matches every text containing a mention.
_PREFILTER_PATTERN = rf"[0-9@]|:[0-9a-fA-F]*:|{ACCESS_KEY_PREFIX}|{_SECRET_LABEL}|(?:{_TITLE_PATTERN}|{_CASED_GIVEN_NAME_PATTERN})\.? |{_HANGUL_GIVEN_NAME_PATTERN}"


class Mention(NamedTuple):
    """An entity mention: its span in code points, its ``kind`` and its normalised ``value``."""

    start: int
    end: int
    kind: str
    value: str


def luhn_checksum(digits: str) -> int:
    return (
        sum(
            sum(divmod(int(digit) << position % 2, 10))
            for position, digit in enumerate(reversed(digits))
        )
        % 10
    )


def iban_remainder(iban: str) -> int:
    return int("".join(str(int(char, 36)) for char in iban[4:] + iban[:4])) % 97


def _strip_non_alphanumeric(text: str) -> str:
    return "".join(filter(str.isalnum, text))


def _is_access_key(text: str) -> bool:
    """Check for a digit or uppercase letter after the prefix, to distinguish keys from hyphenated words."""
    return bool(regex.match(rf"(?:{ACCESS_KEY_PREFIX})[^0-9A-Z]*+.", text))


def _is_ipv6(text: str) -> bool:
    try:
        return int(ipaddress.IPv6Address(text)) >> 124 > 0
    except ValueError:
        return False


class _EntityFormat(NamedTuple):
    kind: str
    pattern: str
    normalise: Callable[[str], str] = str
    is_valid: Callable[[str], bool] = bool


_OCTET_PATTERN = r"(?:25[0-5]|2[0-4][0-9]|[01]?[0-9]?[0-9])"
_CARD_PATTERN = (
    r"[0-9]{13,19}|[0-9]{4}([ -])(?:[0-9]{4}\1[0-9]{4}|[0-9]{6})\1[0-9]{4,5}"
)
_NUMBER_START = r"(?<!\w|[0-9][.-])"
_NUMBER_END = r"(?!\w|[.-][0-9])"

# If a pattern contains \K, the mention starts there. Earlier formats take precedence when mentions overlap.
_ENTITY_FORMATS = [
    _EntityFormat(
        "secret", rf"\b(?:{ACCESS_KEY_PREFIX})[\w-]{{16,}}", str, _is_access_key
    ),
    _EntityFormat("secret", rf"{_SECRET_LABEL}\K[^\s\"']{{5,}}[^\s\"'.,;]"),
    _EntityFormat(
        "email", r"(?<![\w.%+-])[\w.%+-]++@(?:[\w-]+\.)+\p{L}{2,}", str.lower
    ),
    _EntityFormat(
        "iban",
        r"\b[A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]{4}){2,7}(?: ?[A-Z0-9]{1,3})?\b",
        _strip_non_alphanumeric,
        lambda iban: iban_remainder(iban) == 1,
    ),
    _EntityFormat(
        "card",
        rf"{_NUMBER_START}(?:{_CARD_PATTERN}){_NUMBER_END}",
        _strip_non_alphanumeric,
        lambda digits: luhn_checksum(digits) == 0,
    ),
    _EntityFormat(
        "ssn",
        rf"{_NUMBER_START}[0-9]{{3}}-[0-9]{{2}}-[0-9]{{4}}{_NUMBER_END}",
        _strip_non_alphanumeric,
    ),
    _EntityFormat(
        "ipv4",
        rf"(?<![\w+]|[0-9]\.)(?:{_OCTET_PATTERN}\.){{3}}{_OCTET_PATTERN}(?!\w|\.[0-9])",
    ),
    _EntityFormat(
        "ipv6",
        r"(?<![\w:])[0-9a-fA-F]{4}(?::\w{0,4}){1,6}:\w{1,4}(?![\w:])",
        str.lower,
        _is_ipv6,
    ),
    _EntityFormat(
        "phone",
        rf"(?:\([0-9]{{3}}\) ?|(?<!\w)[0-9]{{3}}[.-])[0-9]{{3}}[.-][0-9]{{4}}{_NUMBER_END}",
        _strip_non_alphanumeric,
    ),
    _EntityFormat(
        "phone",
        r"(?<!\w)\+(?:[0-9]{1,3}[ .-]|[17]|[0-9]{2})\K(?:\([0-9]{1,4}\) ?)?[0-9](?:[ .-]?[0-9]){5,11}(?!\w)",
        _strip_non_alphanumeric,
        lambda digits: len(digits) >= 7,
    ),
]
_ENTITY_PATTERNS = [
    regex.compile(entity_format.pattern) for entity_format in _ENTITY_FORMATS
]


def find_mentions_batch(texts: pa.Array) -> list[list[Mention]]:
    """Apply ``find_mentions`` to each text, returning an empty list for null texts."""
    candidate_mask = pc.match_substring_regex(texts, _PREFILTER_PATTERN).to_pylist()
    return [
        find_mentions(text.as_py()) if is_candidate else []
        for text, is_candidate in zip(texts, candidate_mask, strict=True)
    ]


def find_mentions(text: str) -> list[Mention]:
    """Return the non-overlapping mentions in ``text``, sorted by position."""
    mentions, covered = [], bytearray(len(text))
    for mention in (*_find_structured_mentions(text), *_find_person_mentions(text)):
        if not any(covered[mention.start : mention.end]):
            covered[mention.start : mention.end] = b"\1" * (mention.end - mention.start)
            mentions.append(mention)
    return sorted(mentions)


def _find_structured_mentions(text: str) -> Iterator[Mention]:
    for entity_format, pattern in zip(_ENTITY_FORMATS, _ENTITY_PATTERNS, strict=True):
        for match in pattern.finditer(text):
            if entity_format.is_valid(value := entity_format.normalise(match[0])):
                yield Mention(*match.span(), entity_format.kind, value)


def _find_person_mentions(text: str) -> Iterator[Mention]:
    kind_by_name = {}
    for match in (
        match for pattern in _PERSON_PATTERNS for match in pattern.finditer(text)
    ):
        if match["surname"] in (*match.captures("given"), *_TITLES):
            continue
        kind_from_title = _TITLES.get(match.groupdict().get("title"), SURNAME)
        for start, end in (*match.spans("given"), match.span("surname")):
            name = text[start:end]
            kind_by_name[name] = _GENDER_BY_NAME.get(
                name, SURNAME if start == match.start("surname") else kind_from_title
            )
            yield Mention(start, end, kind_by_name[name], name.lower())
    if kind_by_name:
        for match in regex.finditer(
            rf"\b(?:{_NAME_WORD_PATTERN}|{_HANGUL_GIVEN_NAME_PATTERN})", text
        ):
            if match[0] in kind_by_name:
                yield Mention(*match.span(), kind_by_name[match[0]], match[0].lower())
