"""PII formats: the detection pattern, validation rules and replacement for each PII type.

Replacement is format-preserving: it yields a valid value of the same type with the same separators.
It depends only on the normalised value, so ``4111 1111 1111 1111`` and ``4111111111111111`` map to
the same card number.
"""

import re
import string
import unicodedata
from bisect import bisect_right
from collections.abc import Callable, Iterable
from datetime import date, timedelta
from typing import NamedTuple

from punchcard.llm.feistel import FeistelCipher

FIRST_DATE = date(1900, 1, 1)
LAST_DATE = date(2099, 12, 31)

# English month names.
MONTHS = (
    "January February March April May June July August September October November December"
).split()

# Country codes by IBAN length. Unlisted countries have no country-specific length check.
IBAN_LENGTHS = {
    15: "NO",
    16: "BE",
    18: "DK FI NL",
    19: "SI",
    20: "AT EE LT LU",
    21: "CH HR LI LV",
    22: "BG DE GB IE RS",
    23: "AE IL",
    24: "CZ ES PK RO SA SE SK",
    25: "PT",
    26: "IS TR",
    27: "FR GR IT MC",
    28: "CY HU PL",
    29: "BR UA",
    31: "MT",
}

# Country calling codes by the maximum number of digits in the national number.
PHONE_DIGITS = {
    8: "45 47 65",
    9: "27 31 32 33 34 36 40 41 48 51 56 61 66",
    10: "1 7 20 30 44 52 57 63 64 81 82 90 91 92",
    11: "39 54 55 86",
}

# Valid area, group and serial numbers for a US Social Security number.
_SSN_PARTS = ((*range(1, 666), *range(667, 900)), range(1, 100), range(1, 10_000))
_OCTETS_BY_WIDTH = {1: range(10), 2: range(10, 100), 3: range(100, 256)}
_LETTER_CHUNK_SIZE = 128
_IBAN_LENGTH_BY_COUNTRY = {
    code: n for n, codes in IBAN_LENGTHS.items() for code in codes.split()
}
_PHONE_DIGITS_BY_CODE = {
    code: n for n, codes in PHONE_DIGITS.items() for code in codes.split()
}
# Hex letters have their own alphabets so that hex tokens stay hex and non-hex tokens stay non-hex.
_TOKEN_ALPHABETS = (
    string.digits,
    "abcdef",
    "ABCDEF",
    string.ascii_lowercase[6:],
    string.ascii_uppercase[6:],
)
_MONTH_STARTS = [
    date(y, m, 1)
    for y in range(FIRST_DATE.year, LAST_DATE.year + 1)
    for m in range(1, 13)
]


class PiiFormat(NamedTuple):
    """A PII pattern and its replacement function.

    ``replace`` returns the replacement for a match of ``pattern``, or None if the value is invalid.
    If the pattern has a group named ``value``, only that group is replaced. An ``open_ended``
    pattern may also match trailing text that is not part of the value.
    """

    kind: str
    pattern: re.Pattern
    replace: Callable[[re.Match, FeistelCipher], str | None]
    open_ended: bool = False


def _replace_email(match: re.Match, cipher: FeistelCipher) -> str:
    """Encrypt the letters and digits before the top-level domain, preserving character classes."""
    prefix, tld = match.groups()
    chars = [
        char.lower() if char.isascii() else char for char in prefix if char.isalnum()
    ]
    encrypted = []
    for start in range(0, len(chars), _LETTER_CHUNK_SIZE):
        chunk = chars[start : start + _LETTER_CHUNK_SIZE]
        encrypted += cipher.choices(
            "email", chunk, [_get_alphabet(char) for char in chunk]
        )
    char_pairs = zip(prefix, _fill_layout(prefix, encrypted, str.isalnum))
    return (
        "".join(new.upper() if "A" <= old <= "Z" else new for old, new in char_pairs)
        + tld
    )


def _replace_token(match: re.Match, cipher: FeistelCipher) -> str | None:
    """Encrypt a secret detected by its label, preserving character classes."""
    chars = list(filter(str.isalnum, match["value"]))
    encrypted = []
    if not _extract_digits(match["value"]):
        return None
    for start in range(0, len(chars), _LETTER_CHUNK_SIZE):
        chunk = chars[start : start + _LETTER_CHUNK_SIZE]
        alphabets = [
            alphabet
            for char in chunk
            for alphabet in _TOKEN_ALPHABETS
            if char in alphabet
        ]
        encrypted += cipher.choices("token", chunk, alphabets)
    return _fill_layout(match["value"], encrypted, str.isalnum)


def _replace_iban(match: re.Match, cipher: FeistelCipher) -> str | None:
    """Encrypt an IBAN, preserving the country code and recomputing the check digits."""
    iban = match[0].replace(" ", "")
    country, account = iban[:2], iban[4:]
    has_valid_length = 15 <= len(iban) <= 34 and len(
        iban
    ) == _IBAN_LENGTH_BY_COUNTRY.get(country, len(iban))
    if not has_valid_length or _iban_check_digits(country, account) != iban[2:4]:
        return None
    account = "".join(
        cipher.choices(f"iban {country}", account, list(map(_get_alphabet, account)))
    )
    return _fill_layout(
        match[0], country + _iban_check_digits(country, account) + account, str.isalnum
    )


def _replace_card(match: re.Match, cipher: FeistelCipher) -> str | None:
    """Encrypt a card number, keeping the first (network) digit and recomputing the check digit."""
    digits = _extract_digits(match[0])
    if _luhn_check_digit(digits[:-1]) != digits[-1]:
        return None
    payload = digits[0] + cipher.digits(f"card {digits[0]}", digits[1:-1])
    return _fill_layout(match[0], payload + _luhn_check_digit(payload))


def _replace_ssn(match: re.Match, cipher: FeistelCipher) -> str | None:
    parts = [int(part) for part in match.groups()]
    if not all(part in allowed for part, allowed in zip(parts, _SSN_PARTS)):
        return None
    return "{:03}-{:02}-{:04}".format(*cipher.choices("ssn", parts, _SSN_PARTS))


def _replace_ip_address(match: re.Match, cipher: FeistelCipher) -> str | None:
    """Encrypt an IPv4 address, preserving the number of digits in each octet."""
    octets = [int(octet) for octet in match.groups()]
    octet_ranges = [_OCTETS_BY_WIDTH[len(octet)] for octet in match.groups()]
    if not all(octet in allowed for octet, allowed in zip(octets, octet_ranges)):
        return None
    return ".".join(map(str, cipher.choices("ip", octets, octet_ranges)))


def _replace_date(match: re.Match, cipher: FeistelCipher) -> str | None:
    """Encrypt a date, preserving field order, minimum widths and month style (name or number)."""
    year, month, day = match.group("year", "month", "day")
    month_number = (
        int(month) if month.isdigit() else [m[:3] for m in MONTHS].index(month[:3]) + 1
    )
    try:
        original = date(int(year), month_number, int(day))
    except ValueError:
        return None
    if not FIRST_DATE <= original <= LAST_DATE:
        return None
    permuted = _permute_date(original, cipher)
    month_name = MONTHS[permuted.month - 1][: None if month in MONTHS else 3]
    fields = {
        "year": str(permuted.year),
        "month": (
            str(permuted.month).zfill(len(month)) if month.isdigit() else month_name
        ),
        "day": str(permuted.day).zfill(len(day)),
    }
    ordered_values = (fields[field] for field in sorted(fields, key=match.start))
    return re.sub(r"\w+", lambda _: next(ordered_values), match[0])


def _permute_date(original: date, cipher: FeistelCipher) -> date:
    """Permute a date, keeping days 1-12 (ambiguous with a month) separate from days 13-31.

    This ensures that a pseudonym is parsed as day-first if and only if the original was.
    """

    def count_late_days_before(month_index: int) -> int:
        return (_MONTH_STARTS[month_index] - FIRST_DATE).days - 12 * month_index

    month_index = 12 * (original.year - FIRST_DATE.year) + original.month - 1
    if original.day <= 12:
        day_index = cipher.number(
            "early date", 12 * month_index + original.day - 1, 12 * len(_MONTH_STARTS)
        )
        return _MONTH_STARTS[day_index // 12] + timedelta(day_index % 12)
    n_late_days = (LAST_DATE - FIRST_DATE).days + 1 - 12 * len(_MONTH_STARTS)
    day_index = cipher.number(
        "late date",
        count_late_days_before(month_index) + original.day - 13,
        n_late_days,
    )
    month_index = (
        bisect_right(range(len(_MONTH_STARTS)), day_index, key=count_late_days_before)
        - 1
    )
    return _MONTH_STARTS[month_index] + timedelta(
        12 + day_index - count_late_days_before(month_index)
    )


def _replace_american_phone(match: re.Match, cipher: FeistelCipher) -> str:
    digits = _extract_digits(match[0])
    return _fill_layout(match[0], digits[:-10] + cipher.digits("phone 1", digits[-10:]))


def _replace_international_phone(match: re.Match, cipher: FeistelCipher) -> str | None:
    """Encrypt a phone number, keeping the country prefix (one digit in zones 1 and 7, else two).

    Reject a match whose last digit group follows an already complete number.
    """
    # Mask the trunk prefix "(0)", which is often written but only dialled domestically.
    layout = match[0].replace("(0)", "(_)")
    digits = _extract_digits(layout)
    code = digits[: 1 if digits[0] in "17" else 2]
    n_leading_digits = len(_extract_digits(layout.rstrip(string.digits))) - len(code)
    if not 8 <= len(digits) <= 15 or n_leading_digits >= _PHONE_DIGITS_BY_CODE.get(
        code, 15
    ):
        return None
    encrypted = code + cipher.digits(f"phone {code}", digits[len(code) :])
    return _fill_layout(layout, encrypted).replace("(_)", "(0)")


def _luhn_check_digit(payload: str) -> str:
    weighted = (int(digit) * (2 - i % 2) for i, digit in enumerate(reversed(payload)))
    return str(-sum(sum(divmod(value, 10)) for value in weighted) % 10)


def _iban_check_digits(country: str, account: str) -> str:
    number = int("".join(str(int(char, 36)) for char in f"{account}{country}00"))
    return f"{98 - number % 97:02}"


def _get_alphabet(character: str) -> str:
    """Return the characters in the same Unicode category and 128-code-point block as this one."""
    for alphabet in (string.ascii_lowercase, string.digits, string.ascii_uppercase):
        if character in alphabet:
            return alphabet
    block_start = ord(character) // 128 * 128
    category = unicodedata.category(character)
    block = map(chr, range(block_start, block_start + 128))
    return "".join(char for char in block if unicodedata.category(char) == category)


def _extract_digits(text: str) -> str:
    return "".join(filter(str.isdigit, text))


def _fill_layout(layout: str, values: Iterable[str], is_value=str.isdigit) -> str:
    """Replace the characters in ``layout`` that satisfy ``is_value`` with successive ``values``."""
    values = iter(values)
    return "".join(next(values) if is_value(char) else char for char in layout)


def _compile_with_boundaries(pattern: str, followed_by: str = "") -> re.Pattern:
    """Compile a pattern so that it cannot match inside a longer word, decimal or version number."""
    end_boundary = r"(?![0-9A-Za-z]|\.\d)" + (
        f"|(?={followed_by})" if followed_by else ""
    )
    return re.compile(
        rf"(?<![0-9A-Za-z])(?<!\d\.)(?:{pattern})(?:{end_boundary})", re.ASCII
    )


_YEAR = r"(?P<year>\d{4})"
_MONTH = r"(?P<month>\d\d?)"
_DAY = r"(?P<day>\d\d?)"
_NAMED_MONTH = "(?P<month>{})".format(
    "|".join([*MONTHS, *(name[:3] for name in MONTHS)])
)
_SECRET_LABEL = r"""(?i:(?:token|key|secret|password)["']? ?[=:] ?["']?|bearer )"""

# If two formats match exactly the same span, the one listed first takes precedence.
FORMATS = (
    PiiFormat(
        "email",
        re.compile(r"(?<![\w.%+-])([\w.%+-]+@(?:[\w-]+\.)+)([^\W\d_]{2,})"),
        _replace_email,
    ),
    PiiFormat(
        "token",
        re.compile(rf"{_SECRET_LABEL}(?P<value>[\w-]{{16,}})", re.ASCII),
        _replace_token,
    ),
    PiiFormat(
        "iban",
        _compile_with_boundaries(
            r"[A-Z]{2}\d\d(?: ?[A-Z\d]{4}){2,7}(?: ?[A-Z\d]{1,3})?"
        ),
        _replace_iban,
        True,
    ),
    PiiFormat(
        "phone",
        _compile_with_boundaries(r"\+[1-9](?:[ .()-]{0,2}\d){7,14}"),
        _replace_international_phone,
        True,
    ),
    PiiFormat(
        "card",
        _compile_with_boundaries(
            r"\d{13,19}|\d{4}([ -])(?:\d{4}\1\d{4}\1\d{4}|\d{6}\1\d{4,5})"
        ),
        _replace_card,
    ),
    PiiFormat("ssn", _compile_with_boundaries(r"(\d{3})-(\d\d)-(\d{4})"), _replace_ssn),
    PiiFormat(
        "ip_address",
        _compile_with_boundaries(r"(\d{1,3})\.(\d{1,3})\.(\d{1,3})\.(\d{1,3})"),
        _replace_ip_address,
    ),
    PiiFormat(
        "date",
        _compile_with_boundaries(f"{_YEAR}[-/]{_MONTH}[-/]{_DAY}", followed_by=r"T\d"),
        _replace_date,
    ),
    PiiFormat(
        "date", _compile_with_boundaries(f"{_MONTH}/{_DAY}/{_YEAR}"), _replace_date
    ),
    PiiFormat(
        "date",
        _compile_with_boundaries(f"{_DAY}[-./]{_MONTH}[-./]{_YEAR}"),
        _replace_date,
    ),
    PiiFormat(
        "date",
        _compile_with_boundaries(rf"{_NAMED_MONTH}\.? {_DAY},? {_YEAR}"),
        _replace_date,
    ),
    PiiFormat(
        "date",
        _compile_with_boundaries(f"{_DAY} {_NAMED_MONTH},? {_YEAR}"),
        _replace_date,
    ),
    PiiFormat(
        "phone",
        _compile_with_boundaries(
            r"(?:\+?1[ .-]?)?(?:\(\d{3}\) ?|\d{3}[ .-])\d{3}[ .-]\d{4}"
        ),
        _replace_american_phone,
    ),
)
