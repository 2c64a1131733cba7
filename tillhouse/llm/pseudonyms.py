"""Format-preserving pseudonymization of personally identifiable information (PII).

Each value that passes validation for its PII type is mapped to a valid value of the same type by a
keyed permutation. The mapping is deterministic across documents and collision-free, and requires no
lookup table or shuffle. It can be reversed with the secret key.
"""

from __future__ import annotations

import datetime as dt
import ipaddress
import re
import string
from collections.abc import Callable, Iterable
from functools import partial

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.llm.batches import map_text_chunks
from tillhouse.llm.feistel import Feistel
from tillhouse.llm.frames import with_struct_fields

# Only dates in this range are detected, and their pseudonyms fall in the same range.
_DATE_ORDINALS = range(dt.date(1900, 1, 1).toordinal(), dt.date(2100, 1, 1).toordinal())

# Valid area, group and serial numbers for US social security numbers.
_SSN_FIELDS = (
    [area for area in range(1, 900) if area != 666],
    range(1, 100),
    range(1, 10_000),
)

# Valid IPv4 octet values, keyed by digit count.
_OCTET_RANGES = {1: range(10), 2: range(10, 100), 3: range(100, 256)}

_HEX_LETTERS = "abcdef"

# Variable names and issuer prefixes that identify credentials.
_SECRET_NAMES = "token|secret|password|passwd|(?:api|access|secret|private)[_-]?key"
_ISSUER_PREFIX = re.compile(
    r"(?:AKIA|AIza|gh[opsur]_|glpat-|xox[abp]-|sk_live_|sk-)(?=[\w-]{16})"
)

_SPAN_TYPE = pa.struct({"kind": pa.string(), "start": pa.int32(), "end": pa.int32()})
_OUTPUT_SCHEMA = pa.schema({"text": pa.string(), "pii_spans": pa.list_(_SPAN_TYPE)})


def pseudonymize(docs: DataFrame, key: bytes, *, restore: bool = False) -> DataFrame:
    """Pseudonymize PII in ``text`` and add ``pii_spans`` (``kind``, ``start``, ``end``).

    Detects email addresses, IBANs, payment cards, US social security numbers, phone numbers, IP and
    MAC addresses, dates, and secrets (letters and digits following an assignment such as
    ``token =`` or an issuer prefix). Pseudonyms preserve length and punctuation and pass the same
    validation as the original. Matches that fail validation are left unchanged. Spans are zero-based
    code point offsets with an exclusive end. Set ``restore`` to recover the original values.

    Null and empty texts are returned unchanged with no spans. Long texts are not truncated. If two
    matches overlap, the one that starts first takes precedence. Duplicate rows produce identical
    results, and empty input returns no rows.
    """
    if not key:
        raise ValueError("The key must not be empty.")
    cipher = Feistel(key, backwards=restore)

    def pseudonymize_batch(texts: pa.Array) -> Iterable[tuple]:
        candidate_mask = pc.match_substring_regex(texts, "[0-9@]").to_pylist()
        pairs = zip(texts.to_pylist(), candidate_mask)
        return zip(
            *[
                replace_pii_values(text, cipher) if is_candidate else (text, [])
                for text, is_candidate in pairs
            ]
        )

    return with_struct_fields(
        docs, map_text_chunks(F.col("text"), pseudonymize_batch, _OUTPUT_SCHEMA)
    )


def replace_pii_values(
    text: str, cipher: Feistel
) -> tuple[str, list[tuple[str, int, int]]]:
    """Replace the PII in a single text and return the new text and the replaced spans."""
    parts, spans, last_end, search_pos = [], [], 0, 0
    while candidate := _ANY_PII_PATTERN.search(text, search_pos):
        search_pos = candidate.start() + 1
        for kind, pattern, permute in _PII_FORMATS:
            match = pattern.match(text, candidate.start())
            if match and (pseudonym := permute(match[pattern.groups], cipher)):
                start = match.start(pattern.groups)
                parts += [text[last_end:start], pseudonym]
                last_end = search_pos = start + len(pseudonym)
                spans.append((kind, start, last_end))
                break
    return "".join([*parts, text[last_end:]]), spans


def _extract_digits(value: str) -> str:
    return "".join(filter(str.isdigit, value))


def _replace_digits(value: str, digits: Iterable[str]) -> str:
    """Replace the digits in ``value`` with ``digits``, preserving all other characters."""
    digit_iter = iter(digits)
    return "".join(
        next(digit_iter) if character.isdigit() else character for character in value
    )


def _permute_digits(digits: str, cipher: Feistel, tweak: str) -> str:
    return str(cipher.permute(int(digits), 10 ** len(digits), tweak)).zfill(len(digits))


def _luhn_check_digit(payload: str) -> str:
    weighted = (
        int(digit) * (2 - index % 2) for index, digit in enumerate(reversed(payload))
    )
    return str(-sum(sum(divmod(value, 10)) for value in weighted) % 10)


def _pseudonymize_card(value: str, cipher: Feistel) -> str | None:
    """Pseudonymize a card number, keeping the leading industry digit and recomputing the checksum."""
    digits = _extract_digits(value)
    if _luhn_check_digit(digits[:-1]) != digits[-1]:
        return None
    payload = digits[0] + _permute_digits(digits[1:-1], cipher, f"card {digits[0]}")
    return _replace_digits(value, payload + _luhn_check_digit(payload))


def _iban_check_digits(value: str) -> str:
    rotated = f"{value[4:]}{value[:2]}00".replace(" ", "")
    return f"{98 - int(''.join(str(int(character, 36)) for character in rotated)) % 97:02d}"


def _pseudonymize_iban(value: str, cipher: Feistel) -> str | None:
    """Pseudonymize an IBAN, keeping the country and bank letters and recomputing the checksum."""
    account = _extract_digits(value[4:])
    if not account or _iban_check_digits(value) != value[2:4]:
        return None
    permuted = _replace_digits(
        value, "00" + _permute_digits(account, cipher, f"iban {value[:2]}")
    )
    return permuted[:2] + _iban_check_digits(permuted) + permuted[4:]


def _pseudonymize_ssn(value: str, cipher: Feistel) -> str | None:
    numbers = [int(part) for part in value.split("-")]
    if any(number not in allowed for number, allowed in zip(numbers, _SSN_FIELDS)):
        return None
    return "{:03d}-{:02d}-{:04d}".format(
        *cipher.permute_symbols(numbers, _SSN_FIELDS, "ssn")
    )


def _pseudonymize_phone(value: str, cipher: Feistel) -> str | None:
    """Pseudonymize a phone number, keeping the world zone (the first digit of the country code).

    This maps a North American number to the same digits with or without its leading 1.
    """
    digits = _extract_digits(value)
    if not 8 <= len(digits) <= 15:
        return None
    zone = digits[0] if value.startswith("+") or len(digits) == 11 else ""
    return _replace_digits(
        value, zone + _permute_digits(digits[len(zone) :], cipher, "phone")
    )


def _pseudonymize_ipv4(value: str, cipher: Feistel) -> str | None:
    parts = value.split(".")
    octets = [int(part) for part in parts]
    ranges = [_OCTET_RANGES[len(part)] for part in parts]
    if any(octet not in allowed for octet, allowed in zip(octets, ranges)):
        return None
    return ".".join(map(str, cipher.permute_symbols(octets, ranges, "ip")))


def _pseudonymize_date(layout: str, value: str, cipher: Feistel) -> str | None:
    """Pseudonymize a date by its ordinal, so the mapping is consistent across date formats."""
    try:
        ordinal = dt.datetime.strptime(value, layout).toordinal()
    except ValueError:
        return None
    if ordinal not in _DATE_ORDINALS:
        return None
    return dt.date.fromordinal(
        *cipher.permute_symbols([ordinal], [_DATE_ORDINALS], "date")
    ).strftime(layout)


def _pseudonymize_email(value: str, cipher: Feistel) -> str:
    """Pseudonymize an email address, keeping the top-level domain."""
    end = value.rindex(".")
    return (
        _permute_characters(string.ascii_lowercase, "email", value[:end], cipher)
        + value[end:]
    )


def _pseudonymize_ipv6(value: str, cipher: Feistel) -> str | None:
    """Pseudonymize an IPv6 address, requiring a digit to avoid matching scoped names in code."""
    try:
        ipaddress.IPv6Address(value)
    except ValueError:
        return None
    return _pseudonymize_hex(value, cipher) if _extract_digits(value) else None


def _pseudonymize_secret(value: str, cipher: Feistel) -> str | None:
    """Pseudonymize a secret, preserving its issuer prefix and whether the rest is hexadecimal."""

    def detect_format(text: str) -> tuple[str, str]:
        prefix = match[0] if (match := _ISSUER_PREFIX.match(text)) else ""
        is_hexadecimal = set(filter(str.isalpha, text[len(prefix) :])) <= set(
            string.hexdigits
        )
        return prefix, _HEX_LETTERS if is_hexadecimal else string.ascii_lowercase

    if not _extract_digits(value) or not any(map(str.isalpha, value)):
        return None
    prefix, letters = detect_format(value)
    # Cycle-walk until the format matches: a result in a different format could not be restored.
    while True:
        value = prefix + _permute_characters(
            letters, "secret", value[len(prefix) :], cipher
        )
        if detect_format(value) == (prefix, letters):
            return value


def _pseudonymize_hex(value: str, cipher: Feistel) -> str:
    return _permute_characters(_HEX_LETTERS, "hexadecimal", value, cipher)


def _permute_characters(letters: str, tweak: str, value: str, cipher: Feistel) -> str:
    """Map digits to digits and letters to ``letters``. Case-insensitive and case-preserving."""
    characters = list(value)
    indices = [index for index, character in enumerate(value) if character.isalnum()]
    symbols = [value[index].lower() for index in indices]
    alphabets = [
        string.digits if character.isdigit() else letters for character in symbols
    ]
    for index, symbol in zip(
        indices, cipher.permute_symbols(symbols, alphabets, tweak)
    ):
        characters[index] = symbol.upper() if value[index].isupper() else symbol
    return "".join(characters)


def _compile_number_pattern(
    pattern: str, end: str = r"(?![A-Za-z\d]|[.-]\d)"
) -> re.Pattern:
    """Compile ``pattern`` with boundary checks so it cannot match inside a longer word or number."""
    return re.compile(rf"(?<![A-Za-z\d])(?<!\d[.-])(?:{pattern}){end}", re.ASCII)


_EMAIL = r"(?<![\w.%+-])[\w.%+-]{1,64}@(?:[A-Za-z\d-]{1,63}\.){1,8}[A-Za-z]{2,24}(?![A-Za-z\d])"
_SECRET = r"([\w+/.-]{7,4095}[\w+/])(?![\w+/.-]*[\w+/@(])"
_SECRET_ASSIGNMENT = rf"""(?i:(?:{_SECRET_NAMES})["']? ?[:=] ?["']?|bearer )"""
_MAC = r"[\dA-Fa-f]{2}(?:(?::[\dA-Fa-f]{2}){5}|(?:-[\dA-Fa-f]{2}){5})"
_IPV6 = r"[\dA-Fa-f]{4}(?:::?[\dA-Fa-f]{1,4}){2,7}"

# (PII type, pattern, pseudonymizer) entries. A pseudonymizer returns None for an invalid value.
# If a pattern has a capture group, only that group is replaced and the preceding text is preserved.
_PII_FORMATS: tuple[
    tuple[str, re.Pattern, Callable[[str, Feistel], str | None]], ...
] = (
    ("email", re.compile(_EMAIL, re.ASCII), _pseudonymize_email),
    (
        "secret",
        re.compile(
            rf"(?:{_SECRET_ASSIGNMENT}|(?={_ISSUER_PREFIX.pattern})){_SECRET}", re.ASCII
        ),
        _pseudonymize_secret,
    ),
    (
        "mac_address",
        _compile_number_pattern(_MAC, end=r"(?![A-Za-z\d]|[:-]\w)"),
        _pseudonymize_hex,
    ),
    (
        "ip_address",
        _compile_number_pattern(_IPV6, end=r"(?![A-Za-z\d]|[:.]\w)"),
        _pseudonymize_ipv6,
    ),
    (
        "iban",
        _compile_number_pattern(
            r"[A-Z]{2}\d\d(?:[A-Z\d]{11,30}|(?: [A-Z\d]{4}){2,7}(?: \d{1,3})?)"
        ),
        _pseudonymize_iban,
    ),
    (
        "phone",
        _compile_number_pattern(
            r"(?:\+?1[ .-]?)?(?:\(\d{3}\) ?|\d{3}[ .-])\d{3}[.-]\d{4}"
        ),
        _pseudonymize_phone,
    ),
    (
        "phone",
        _compile_number_pattern(r"\+[1-9](?:[ .-]?\(?\d\)?){6,13}[ .-]?\d"),
        _pseudonymize_phone,
    ),
    ("card", _compile_number_pattern(r"[2-6]\d{12,18}"), _pseudonymize_card),
    (
        "card",
        _compile_number_pattern(r"[2-6]\d{3}(?:(?:[ -]\d{4}){3}|[ -]\d{6}[ -]\d{4,5})"),
        _pseudonymize_card,
    ),
    ("ssn", _compile_number_pattern(r"\d{3}-\d\d-\d{4}"), _pseudonymize_ssn),
    (
        "ip_address",
        _compile_number_pattern(r"\d{1,3}(?:\.\d{1,3}){3}"),
        _pseudonymize_ipv4,
    ),
    (
        "date",
        _compile_number_pattern(r"\d{4}-\d\d-\d\d", end=r"(?!\d|-\d)"),
        partial(_pseudonymize_date, "%Y-%m-%d"),
    ),
    (
        "date",
        _compile_number_pattern(r"\d{4}/\d\d/\d\d"),
        partial(_pseudonymize_date, "%Y/%m/%d"),
    ),
    (
        "date",
        _compile_number_pattern(r"\d\d/\d\d/\d{4}"),
        partial(_pseudonymize_date, "%m/%d/%Y"),
    ),
    (
        "date",
        _compile_number_pattern(r"\d\d\.\d\d\.\d{4}"),
        partial(_pseudonymize_date, "%d.%m.%Y"),
    ),
)
_ANY_PII_PATTERN = re.compile(
    r"(?<![A-Za-z\d])(?:"
    + "|".join(pattern.pattern for _, pattern, _ in _PII_FORMATS)
    + ")",
    re.ASCII,
)
