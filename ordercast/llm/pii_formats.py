"""Detection, validation and format-preserving permutation for each PII type.

Each type's handler returns the pseudonym for a match, or ``None`` if the match fails validation.
Pseudonyms are themselves valid values, and do not depend on separators or letter case.
"""

import re
from collections.abc import Callable, Iterable
from datetime import date
from string import ascii_lowercase, ascii_uppercase, digits

from ordercast.llm.feistel import FeistelPermutation

ALPHABETS = [digits, ascii_lowercase, "àáâãäåæçèéêëìíîïñòóôõöøùúûüý"]
HEX_ALPHABETS = [digits, ascii_lowercase[:6], ascii_lowercase[6:]]
OCTET_RANGES = [range(10), range(10, 100), range(100, 256)]
DATE_ORDINALS = range(date(1900, 1, 1).toordinal(), date(2100, 1, 1).toordinal())
MONTHS = (
    "January February March April May June July August September October November December"
).split()

# Valid leading digits of payment card numbers.
CARD_NETWORKS = "23456"

# Vendor prefixes of access keys. They identify the key type and are preserved.
KEY_PREFIX = r"AKIA|ASIA|AIza|gh[pousr]_|sk-|[sp]k_live_|xox[abp]-"

# Secrets are permuted in chunks of this length because each permutation takes quadratic time.
SECRET_CHUNK = 512

# How far to backtrack from the end of an invalid match to find a value that starts inside it and
# extends past it. The longest such overlap is the local part of an email address.
MAX_OVERLAP = 64

_EMAIL_PATTERN = r"\w[\w.%+-]{0,63}+@(?:[\w-]{1,63}+\.){1,8}[A-Za-z]{2,24}(?!\w)"
_SECRET_NAME_PATTERN = (
    r"\w{0,32}+(?i:(?<=token)|(?<=secret)|(?<=password)|(?<=_key)|(?<=apikey))"
    r"""["']? {0,4}[=:] {0,4}["']?"""
)
# A secret value extends to the end of the token, including inner dots, or to the next secret name.
_SECRET_VALUE_PATTERN = rf"(?!\.)(?:\w++|(?:[+/-]|=?=?\.++(?=[\w+/-]))(?!{_SECRET_NAME_PATTERN}[\w+/.-]{{8}}))++"
_MONTH_PATTERN = "|".join(MONTHS)
_NUMBER_START = r"(?<![0-9][.,-])"
_NUMBER_END = r"(?!\w|[.,-][0-9])"


def _extract_digits(text: str) -> str:
    return re.sub(r"[^0-9]", "", text)


def _replace_digits(text: str, new_digits: Iterable[str]) -> str:
    digit_iter = iter(new_digits)
    return re.sub(r"[0-9]", lambda _: next(digit_iter), text)


def _permute_chars(
    text: str, move: FeistelPermutation, alphabets: list[str], tweak: str
) -> str:
    lowercased = [c.lower() if c.lower().upper() == c else c for c in text]
    permuted = move.of_symbols(lowercased, alphabets, tweak)
    return "".join(
        new if lower == old else new.upper()
        for old, lower, new in zip(text, lowercased, permuted)
    )


def luhn_check_digit(payload: str) -> str:
    """Compute the Luhn check digit to append to a card number."""
    doubled_sum = sum(sum(divmod(2 * int(digit), 10)) for digit in payload[::-2])
    return str(-(doubled_sum + sum(map(int, payload[-2::-2]))) % 10)


def iban_check_digits(country: str, account: str) -> str:
    """Compute the two check digits of an IBAN."""
    return f"{98 - int(''.join(str(int(c, 36)) for c in account + country + '00')) % 97:02}"


def _permute_card(text: str, move: FeistelPermutation) -> str | None:
    """Permute a card number, preserving the leading network digit and recomputing the check digit."""
    number = _extract_digits(text)
    if number[0] not in CARD_NETWORKS or luhn_check_digit(number[:-1]) != number[-1]:
        return None
    payload = number[0] + _permute_chars(
        number[1:-1], move, [digits], f"card {number[0]}"
    )
    return _replace_digits(text, payload + luhn_check_digit(payload))


def _permute_iban(text: str, move: FeistelPermutation) -> str | None:
    country = text[:2]
    check_digits = text[2:4]
    account = text[4:].replace(" ", "")
    if len(account) < 11 or iban_check_digits(country, account) != check_digits:
        return None
    permuted = move.of_symbols(text[4:], [digits, ascii_uppercase], f"iban {country}")
    account = "".join(permuted)
    return country + iban_check_digits(country, account.replace(" ", "")) + account


def _permute_ssn(text: str, move: FeistelPermutation) -> str | None:
    is_invalid = re.compile(r"^(000|666|9)|-00-|0000$").search
    if is_invalid(text):
        return None
    permuted = _permute_chars(text, move, [digits], "ssn")
    while is_invalid(permuted):
        permuted = _permute_chars(permuted, move, [digits], "ssn")
    return permuted


def _permute_phone(text: str, move: FeistelPermutation) -> str:
    """Permute the last ten digits of a North American number, otherwise all but the first two."""
    number = _extract_digits(text)
    is_international = text.startswith("+") and not (
        number[0] == "1" and len(number) == 11
    )
    prefix_len = 2 if is_international else len(number) - 10
    return _replace_digits(
        text,
        number[:prefix_len]
        + _permute_chars(number[prefix_len:], move, [digits], "phone"),
    )


def _permute_ipv4(text: str, move: FeistelPermutation) -> str | None:
    octets = [int(part) for part in text.split(".")]
    if max(octets) > 255 or ".".join(map(str, octets)) != text:
        return None
    return ".".join(map(str, move.of_symbols(octets, OCTET_RANGES, "ipv4")))


def _permute_mac_or_ipv6(text: str, move: FeistelPermutation) -> str:
    return _permute_chars(text, move, HEX_ALPHABETS, "address")


def _permute_email(text: str, move: FeistelPermutation) -> str:
    """Permute an email address, preserving the top-level domain."""
    address, _, tld = text.rpartition(".")
    return f"{_permute_chars(address, move, ALPHABETS, 'email')}.{tld}"


def _permute_secret(text: str, move: FeistelPermutation) -> str | None:
    """Permute a secret. Values without digits are assumed to be words or identifiers and skipped."""
    prefix_len = re.match(f"{_SECRET_NAME_PATTERN}|{KEY_PREFIX}", text).end()
    if not _extract_digits(text[prefix_len:]):
        return None
    parts = [text[:prefix_len]]
    for chunk_idx, start in enumerate(range(prefix_len, len(text), SECRET_CHUNK)):
        tweak = f"secret {chunk_idx}" if chunk_idx else "secret"
        parts.append(
            _permute_chars(
                text[start : start + SECRET_CHUNK], move, HEX_ALPHABETS, tweak
            )
        )
    return "".join(parts)


def _permute_date(text: str, move: FeistelPermutation) -> str | None:
    """Permute a date. Ambiguous slash dates are read month-first; day-first dates stay day-first."""
    parts = re.findall(r"\w+", text)
    separators = re.findall(r"\W+", text)
    numbers = [
        MONTHS.index(part) + 1 if part in MONTHS else int(part) for part in parts
    ]
    is_ambiguous_format = separators[0] == "/" and len(parts[0]) < 4
    if len(parts[0]) == 4 and parts[0].isdigit():
        fields = ["year", "month", "day"]
    elif parts[0] in MONTHS or (is_ambiguous_format and numbers[0] <= 12):
        fields = ["month", "day", "year"]
    else:
        fields = ["day", "month", "year"]
    try:
        date_value = date(**dict(zip(fields, numbers)))
    except ValueError:
        return None
    if date_value.toordinal() not in DATE_ORDINALS:
        return None
    while True:
        date_value = date.fromordinal(
            *move.of_symbols([date_value.toordinal()], [DATE_ORDINALS], "date")
        )
        if not (is_ambiguous_format and fields[0] == "day" and date_value.day <= 12):
            break
    if set(parts) & set(MONTHS):
        formatted = {
            "year": date_value.year,
            "month": MONTHS[date_value.month - 1],
            "day": date_value.day,
        }
    else:
        formatted = {name: f"{getattr(date_value, name):02}" for name in fields}
    return "".join(
        f"{formatted[name]}{sep}" for name, sep in zip(fields, [*separators, ""])
    )


def _build_number_pattern(*patterns: str) -> str:
    """Build a regex that matches any of ``patterns`` unless it is part of a longer number."""
    return f"{_NUMBER_START}(?:{'|'.join(patterns)}){_NUMBER_END}".replace(
        r"\d", "[0-9]"
    )


# If two types match at the same position, the earlier entry takes precedence. No pattern spans a
# newline, and every quantifier is bounded or possessive, so scanning takes linear time.
PII_FORMATS: dict[str, tuple[str, Callable[[str, FeistelPermutation], str | None]]] = {
    "email": (_EMAIL_PATTERN, _permute_email),
    "secret": (
        rf"(?:{KEY_PREFIX})(?=[\w.-]{{15}}\.*+[\w-]){_SECRET_VALUE_PATTERN}"
        rf"|{_SECRET_NAME_PATTERN}(?!{_EMAIL_PATTERN})(?=[\w+/.-]{{7}}\.*+[\w+/-]){_SECRET_VALUE_PATTERN}",
        _permute_secret,
    ),
    "iban": (
        r"[A-Z]{2}[0-9]{2}(?:[A-Z0-9]{11,30}|(?: [A-Z0-9]{4}){2,7}(?: [0-9]{1,3})?)(?!\w)",
        _permute_iban,
    ),
    "card": (
        _build_number_pattern(
            r"\d{13,19}", r"\d{4}(?:[ -]\d{4}){3}", r"\d{4}[ -]\d{6}[ -]\d{4,5}"
        ),
        _permute_card,
    ),
    "ssn": (_build_number_pattern(r"\d{3}-\d\d-\d{4}"), _permute_ssn),
    "ip": (_build_number_pattern(r"\d{1,3}(?:\.\d{1,3}){3}"), _permute_ipv4),
    "network_address": (
        r"(?i:[0-9a-f]{1,4}(?::[0-9a-f]{1,4}){7}|[0-9a-f]{2}(?::[0-9a-f]{2}){5})(?![\w:])",
        _permute_mac_or_ipv6,
    ),
    "phone": (
        _build_number_pattern(
            r"(?:\+1[ .-]?|1[.-])?(?:\(\d{3}\) ?\d{3}[ .-]|\d{3}[ .-]\d{3}[.-])\d{4}",
            r"\+\d(?:\)?[ -]?\(?\d){7,14}",
        ),
        _permute_phone,
    ),
    "date": (
        _build_number_pattern(
            r"\d{4}-\d\d-\d\d",
            r"\d{4}/\d\d/\d\d",
            r"\d\d?/\d\d?/\d{4}",
            r"\d\d?\.\d\d?\.\d{4}",
            rf"(?:{_MONTH_PATTERN}) \d\d?, \d{{4}}",
            rf"\d\d? (?:{_MONTH_PATTERN}) \d{{4}}",
        ),
        _permute_date,
    ),
}

CANDIDATE_PATTERN = re.compile(
    r"(?<!\w)(?:"
    + "|".join(f"(?P<{kind}>{pattern})" for kind, (pattern, _) in PII_FORMATS.items())
    + ")"
)
