"""PII formats, with detection patterns, validation and format-preserving pseudonymisation."""

from __future__ import annotations

import re
import string
import unicodedata
from collections.abc import Callable, Sequence
from datetime import date, timedelta
from itertools import batched
from typing import NamedTuple

from holdfast.llm.feistel import FeistelCipher

# Text containing any supported format matches this pattern. It must be valid in both Java and Python.
PII_PREFILTER_PATTERN = "[0-9@=]|A[KS]IA"

FIRST_DAY = date(1900, 1, 1)
LAST_DAY = date(2099, 12, 31)
MONTH_NAMES = "January February March April May June July August September October November December".split()

_DEFAULT_CHAR_CLASSES = (string.digits, string.ascii_lowercase, string.ascii_uppercase)
_HEX_CHAR_CLASSES = (
    string.digits,
    "abcdef",
    "ABCDEF",
    string.ascii_lowercase[6:],
    string.ascii_uppercase[6:],
)
_OCTET_RANGES = (range(10), range(10, 100), range(100, 256))
_SYMBOLS_PER_BLOCK = 256


class PiiFormat(NamedTuple):
    """A PII format. ``convert`` returns the pseudonym for a match's ``value`` group, or None if it is invalid."""

    kind: str
    pattern: re.Pattern
    convert: Callable[[FeistelCipher, re.Match], str | None]


def _get_alphabet(char: str, char_classes: Sequence[str]) -> str:
    """Return a character's substitution alphabet: for non-ASCII, its Unicode category in its 128-code-point block."""
    if char.isascii():
        return next(
            (char_class for char_class in char_classes if char in char_class), char
        )
    block = map(chr, range(ord(char) & ~127, (ord(char) | 127) + 1))
    return "".join(
        candidate
        for candidate in block
        if unicodedata.category(candidate) == unicodedata.category(char)
    )


def _encrypt_characters(
    cipher: FeistelCipher,
    tweak: str,
    text: str,
    char_classes: Sequence[str] = _DEFAULT_CHAR_CLASSES,
) -> str:
    """Encrypt characters within their class. Separators and ASCII case are preserved and do not affect the rest."""
    blocks = batched(text, _SYMBOLS_PER_BLOCK)
    return "".join(
        "".join(
            cipher.symbols(
                tweak, block, [_get_alphabet(c, char_classes) for c in block]
            )
        )
        for block in blocks
    )


def _strip_separators(text: str) -> str:
    return "".join(filter(str.isalnum, text))


def _restore_separators(stripped: str, template: str) -> str:
    chars = iter(stripped)
    return "".join(next(chars) if char.isalnum() else char for char in template)


def luhn_check_digit(payload: str) -> str:
    weighted_digits = (
        int(digit) * (2 - position % 2)
        for position, digit in enumerate(reversed(payload))
    )
    return str(-sum(value // 10 + value % 10 for value in weighted_digits) % 10)


def iban_check_digits(country: str, account: str) -> str:
    return f"{98 - int(''.join(str(int(character, 36)) for character in f'{account}{country}00')) % 97:02d}"


def _pseudonymise_card(cipher: FeistelCipher, match: re.Match) -> str | None:
    """Pseudonymise a card number, preserving the first digit, which identifies the card network."""
    digits = _strip_separators(match["value"])
    if luhn_check_digit(digits[:-1]) != digits[-1]:
        return None
    payload = digits[0] + _encrypt_characters(cipher, f"card {digits[0]}", digits[1:-1])
    return _restore_separators(payload + luhn_check_digit(payload), match["value"])


def _pseudonymise_iban(cipher: FeistelCipher, match: re.Match) -> str | None:
    iban = _strip_separators(match["value"])
    country, account = iban[:2], iban[4:]
    if not 11 <= len(account) <= 30 or iban_check_digits(country, account) != iban[2:4]:
        return None
    account = _encrypt_characters(cipher, f"iban {country}", account)
    return _restore_separators(
        country + iban_check_digits(country, account) + account, match["value"]
    )


def _pseudonymise_ssn(cipher: FeistelCipher, match: re.Match) -> str | None:
    parts = list(map(int, match["value"].split("-")))
    valid_ranges = ([*range(1, 666), *range(667, 900)], range(1, 100), range(1, 10_000))
    if not all(
        part in valid_range
        for part, valid_range in zip(parts, valid_ranges, strict=True)
    ):
        return None
    return "{:03d}-{:02d}-{:04d}".format(*cipher.symbols("ssn", parts, valid_ranges))


def _pseudonymise_ip_address(cipher: FeistelCipher, match: re.Match) -> str | None:
    parts = match["value"].split(".")
    octets = list(map(int, parts))
    if max(octets) > 255:
        return None
    octets = cipher.symbols(
        "ip",
        octets,
        [next(span for span in _OCTET_RANGES if octet in span) for octet in octets],
    )
    return ".".join(
        str(octet).zfill(len(part)) for octet, part in zip(octets, parts, strict=True)
    )


def _pseudonymise_north_american_phone(cipher: FeistelCipher, match: re.Match) -> str:
    digits = _strip_separators(match["value"])
    return _restore_separators(
        digits[:-10] + _encrypt_characters(cipher, "phone 1", digits[-10:]),
        match["value"],
    )


def _pseudonymise_international_phone(
    cipher: FeistelCipher, match: re.Match
) -> str | None:
    """Pseudonymise a phone number, preserving the first two digits (all or most of the country code)."""
    digits = _strip_separators(match["value"])
    if not 8 <= len(digits) <= 15:
        return None
    return _restore_separators(
        digits[:2] + _encrypt_characters(cipher, f"phone {digits[:2]}", digits[2:]),
        match["value"],
    )


def _pseudonymise_email(cipher: FeistelCipher, match: re.Match) -> str:
    """Pseudonymise an email address, preserving the top-level domain. Equal domains get the same pseudonym."""
    user, _, host = match["value"].partition("@")
    domain, _, tld = host.rpartition(".")
    return f"{_encrypt_characters(cipher, 'user', user)}@{_encrypt_characters(cipher, 'domain', domain)}.{tld}"


def _pseudonymise_secret(cipher: FeistelCipher, match: re.Match) -> str | None:
    return (
        _encrypt_characters(cipher, "secret", match["value"], _HEX_CHAR_CLASSES)
        if _strip_separators(match["value"])
        else None
    )


def _pseudonymise_access_key(cipher: FeistelCipher, match: re.Match) -> str:
    return match["value"][:4] + _encrypt_characters(
        cipher, "access key", match["value"][4:]
    )


def _pseudonymise_date(
    cipher: FeistelCipher, match: re.Match, least_day: int = 1
) -> str | None:
    """Map a date to another in 1900-2099, preserving its format. The mapping is consistent across date formats."""
    has_month_name = match["month"].isalpha()
    try:
        month = (
            [month_name[:3] for month_name in MONTH_NAMES].index(match["month"][:3]) + 1
            if has_month_name
            else int(match["month"])
        )
        day = date(int(match["year"]), month, int(match["day"]))
    except ValueError:
        return None
    while True:
        day = FIRST_DAY + timedelta(
            cipher.number(
                "date", (day - FIRST_DAY).days, (LAST_DAY - FIRST_DAY).days + 1
            )
        )
        if day.day >= least_day:
            break
    width = 1 if has_month_name else min(len(match["day"]), len(match["month"]))
    month_name = MONTH_NAMES[day.month - 1][
        : None if match["month"] in MONTH_NAMES else 3
    ]
    parts = {
        "year": str(day.year),
        "month": month_name if has_month_name else f"{day.month:0{width}d}",
        "day": f"{day.day:0{width}d}",
    }
    ordered_fields = iter(sorted(parts, key=match.start))
    return re.sub(r"\w+", lambda _: parts[next(ordered_fields)], match["value"])


def _pseudonymise_day_first_date(cipher: FeistelCipher, match: re.Match) -> str | None:
    """Pseudonymise a day-first date to a day after the 12th, so the result cannot be parsed as month-first."""
    return _pseudonymise_date(cipher, match, least_day=13)


def _compile_with_boundaries(pattern: str) -> re.Pattern:
    """Compile a pattern so that it does not match inside a longer word or decimal number."""
    return re.compile(
        rf"(?<!\w)(?<!\d\.)(?P<value>{pattern})(?:(?=T\d\d:)|(?!\w|\.\d))", re.ASCII
    )


_YEAR = r"(?P<year>(?:19|20)\d\d)"
_MONTH = r"(?P<month>\d\d?)"
_DAY = r"(?P<day>\d\d?)"
_MONTH_NAME_PATTERN = (
    f"(?P<month>{'|'.join(f'{name}|{name[:3]}' for name in MONTH_NAMES)})"
)
_SECRET_PATTERN = (
    r"(?i:password|passwd|secret|token|(?:api|access|secret)[_-]?key)[\"']? ?(?:=|:(?= ?\S*\d)) ?[\"']?"
    r"(?P<value>[^\s\"'\0]{6,})"
)
_EMAIL_PATTERN = r"(?<![\w.%+-])(?P<value>[\w.%+-]++@(?:[\w-]+\.)+[A-Za-z]{2,})"

# In order of precedence: text matched by one format is masked for all later formats.
PII_FORMATS = (
    PiiFormat("email", re.compile(_EMAIL_PATTERN), _pseudonymise_email),
    PiiFormat(
        "secret",
        _compile_with_boundaries("A[KS]IA[A-Z0-9]{16}"),
        _pseudonymise_access_key,
    ),
    PiiFormat("secret", re.compile(_SECRET_PATTERN), _pseudonymise_secret),
    PiiFormat(
        "iban",
        _compile_with_boundaries(
            r"[A-Z]{2}\d\d(?:[A-Z0-9]{11,30}|(?: [A-Z0-9]{4}){1,6} (?=[A-Z]*\d)[A-Z0-9]{1,4})"
        ),
        _pseudonymise_iban,
    ),
    PiiFormat(
        "card",
        _compile_with_boundaries(
            r"\d{13,19}|\d{4}(?:[ -]\d{4}){3}|\d{4}[ -]\d{6}[ -]\d{4,5}"
        ),
        _pseudonymise_card,
    ),
    PiiFormat(
        "ip",
        _compile_with_boundaries(r"\d{1,3}(?:\.\d{1,3}){3}"),
        _pseudonymise_ip_address,
    ),
    PiiFormat("ssn", _compile_with_boundaries(r"\d{3}-\d\d-\d{4}"), _pseudonymise_ssn),
    PiiFormat(
        "date",
        _compile_with_boundaries(f"{_YEAR}[-/]{_MONTH}[-/]{_DAY}"),
        _pseudonymise_date,
    ),
    PiiFormat(
        "date",
        _compile_with_boundaries(rf"{_DAY}\.{_MONTH}\.{_YEAR}"),
        _pseudonymise_date,
    ),
    PiiFormat(
        "date", _compile_with_boundaries(f"{_MONTH}/{_DAY}/{_YEAR}"), _pseudonymise_date
    ),
    PiiFormat(
        "date",
        _compile_with_boundaries(f"{_DAY}/{_MONTH}/{_YEAR}"),
        _pseudonymise_day_first_date,
    ),
    PiiFormat(
        "date",
        _compile_with_boundaries(f"{_MONTH_NAME_PATTERN} {_DAY}, {_YEAR}"),
        _pseudonymise_date,
    ),
    PiiFormat(
        "date",
        _compile_with_boundaries(f"{_DAY} {_MONTH_NAME_PATTERN} {_YEAR}"),
        _pseudonymise_date,
    ),
    PiiFormat(
        "phone",
        _compile_with_boundaries(
            r"(?:\+?1[ .-]?)?(?:\(\d{3}\) ?|\d{3}[ .-])\d{3}[ .-]\d{4}|\+1 ?\d{10}"
        ),
        _pseudonymise_north_american_phone,
    ),
    PiiFormat(
        "phone",
        _compile_with_boundaries(r"\+[2-9]\d{0,2}(?: ?\(\d{1,4}\))?(?:[ .-]?\d){5,12}"),
        _pseudonymise_international_phone,
    ),
)

PII_KINDS = tuple(dict.fromkeys(pii_format.kind for pii_format in PII_FORMATS))
