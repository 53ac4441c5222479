"""Anchor strings that indicate possible PII, and the parsers that each anchor triggers.

A parser takes the text, the anchor's offsets and `floor`, the offset it has already consumed up to. It
returns the new consumed offset and the spans that passed validation. A parser never rescans
consumed text, so a scan takes linear time.
"""

import ipaddress
import re
import string
from collections.abc import Callable, Sequence

Span = tuple[str, int, int]
ParseResult = tuple[int, Sequence[Span]]
Parser = Callable[[str, int, int, int], ParseResult]

_EMAIL_LOCAL_CHARS = frozenset(string.ascii_letters + string.digits + "._%+-")
_HEX_DIGITS = frozenset(string.hexdigits)

_DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
_OBFUSCATED_DOMAIN = re.compile(
    r" ?[a-z0-9-]+(?:(?:\.| ?[\[(]dot[\])] ?)[a-z0-9-]+)+", re.I | re.A
)
_IPV4_CANDIDATE = re.compile(r"[0-9]+((?:\.[0-9]+){3})?")
_IPV6_CANDIDATE = re.compile(r"[0-9A-Fa-f:]*")
_GROUPED_DIGITS = re.compile(r"[0-9]+(?:[ -][0-9]+)*")
_CARD_LAYOUT = re.compile(
    r"(?<![0-9-])[2-6](?:[0-9]{13,18}|[0-9]{3}([ -])[0-9]{4}\1[0-9]{4}\1[0-9]{4})(?![0-9-])"
)
_INTERNATIONAL_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_INTERNATIONAL_PHONE_BEFORE_SPACE = re.compile(
    r"\+[0-9](?:[ ().-]{0,3}[0-9]){8,14}(?=\.? )"
)
_HOUSE_NUMBER_AND_STREET = re.compile(
    r"\b[0-9]{1,5}[A-Za-z]?(?: (?:[A-Z][\w.'-]*|[0-9]+(?:st|nd|rd|th))){1,4}\Z"
)
_MAX_STREET_NAME_LENGTH = 80


def _scan_left(
    text: str, position: int, floor: int, allowed_chars: frozenset[str]
) -> int:
    while position > floor and text[position - 1] in allowed_chars:
        position -= 1
    return position


def _extract_digits(text: str) -> str:
    return re.sub("[^0-9]", "", text)


def is_card_number(text: str) -> bool:
    """Return whether `text` has 12 to 19 digits that pass the Luhn check."""
    digits = _extract_digits(text)
    weighted = (int(digit) * (1 + i % 2) for i, digit in enumerate(reversed(digits)))
    return (
        12 <= len(digits) <= 19
        and sum(value // 10 + value % 10 for value in weighted) % 10 == 0
    )


def is_iban(text: str) -> bool:
    """Return whether `text` passes the IBAN mod-97 checksum."""
    compact = text.replace(" ", "")
    return (
        int("".join(str(int(char, 36)) for char in compact[4:] + compact[:4])) % 97 == 1
    )


def _parse_email(text: str, start: int, end: int, floor: int) -> ParseResult:
    local_start = _scan_left(text, start, floor, _EMAIL_LOCAL_CHARS)
    domain = _DOMAIN.match(text, end)
    return (
        (domain.end(), [("email", local_start, domain.end())])
        if local_start < start and domain
        else (floor, ())
    )


def _parse_obfuscated_email(text: str, start: int, end: int, floor: int) -> ParseResult:
    local_end = start - (text[start - 1 : start] == " ")
    local_start = _scan_left(text, local_end, floor, _EMAIL_LOCAL_CHARS)
    domain = _OBFUSCATED_DOMAIN.match(text, end)
    return (
        (domain.end(), [("spelled_email", local_start, domain.end())])
        if local_start < local_end and domain
        else (floor, ())
    )


def _parse_ipv4(text: str, start: int, end: int, floor: int) -> ParseResult:
    candidate = _IPV4_CANDIDATE.match(text, start)
    octets = (octet.lstrip("0") for octet in candidate[0].split("."))
    is_valid = candidate[1] and all(
        (len(octet), octet) <= (3, "255") for octet in octets
    )
    return candidate.end(), [("ip", *candidate.span())] if is_valid else ()


def _parse_ipv6(text: str, start: int, end: int, floor: int) -> ParseResult:
    span_start = _scan_left(text, start, floor, _HEX_DIGITS)
    span_end = _IPV6_CANDIDATE.match(text, end).end()
    is_delimited = not (
        text[span_start - 1 : span_start].isalnum()
        or text[span_end : span_end + 1].isalnum()
    )
    if not is_delimited or sum(map(bool, text[span_start:span_end].split(":"))) < 3:
        return span_end, ()
    try:
        ipaddress.IPv6Address(text[span_start:span_end])
    except ValueError:
        return span_end, ()
    return span_end, [("ipv6", span_start, span_end)]


def _parse_card(text: str, start: int, end: int, floor: int) -> ParseResult:
    """Parse a card number, falling back to known card formats if it is embedded in a longer run of numbers."""
    candidate = _GROUPED_DIGITS.match(text, start)
    if len(candidate[0]) < 12:
        return candidate.end(), ()
    if is_card_number(candidate[0]):
        return candidate.end(), [("card", *candidate.span())]
    embedded = (
        match
        for match in _CARD_LAYOUT.finditer(candidate[0])
        if is_card_number(match[0])
    )
    return candidate.end(), [
        ("card_in_run", start + match.start(), start + match.end())
        for match in embedded
    ]


def _parse_phone(text: str, start: int, end: int, floor: int) -> ParseResult:
    """Parse an international phone number, truncating an overlong match at the last space that leaves it valid."""
    candidate = _INTERNATIONAL_PHONE.match(text, start)
    if not candidate:
        return end, ()
    if 9 <= len(_extract_digits(candidate[0])) <= 15:
        return candidate.end(), [("phone", *candidate.span())]
    prefix = _INTERNATIONAL_PHONE_BEFORE_SPACE.match(text, *candidate.span())
    return candidate.end(), [("phone_in_run", *prefix.span())] if prefix else ()


def _parse_street_address(text: str, start: int, end: int, floor: int) -> ParseResult:
    is_suffix = text[start + 1].isupper() and not text[end : end + 1].isalnum()
    match = is_suffix and _HOUSE_NUMBER_AND_STREET.search(
        text, max(floor, start - _MAX_STREET_NAME_LENGTH), start
    )
    return (end, [("street_address", match.start(), end)]) if match else (floor, ())


def _make_prefix_parser(pii_type: str, pattern: str) -> Parser:
    """Build a parser for a value that starts with its anchor."""
    value_regex = re.compile(rf"\b(?:{pattern})\b", re.A)

    def parse(text: str, start: int, end: int, floor: int) -> ParseResult:
        match = value_regex.match(text, start)
        return (match.end(), [(pii_type, *match.span())]) if match else (end, ())

    return parse


def _make_keyword_parser(
    pii_type: str,
    pattern: str,
    is_valid: Callable[[str], bool] = bool,
    *,
    inside_words: bool = False,
) -> Parser:
    """Build a parser for a value that follows a keyword. The first group of `pattern` captures the value."""
    value_regex = re.compile(pattern, re.I | re.A)

    def parse(text: str, start: int, end: int, floor: int) -> ParseResult:
        match = (
            inside_words or not text[start - 1 : start].isalpha()
        ) and value_regex.match(text, end)
        if not match:
            return end, ()
        return match.end(), [(pii_type, *match.span(1))] if is_valid(match[1]) else ()

    return parse


_LABEL_SUFFIX = r"(?: (?:number|no|nr|id))?[ .:#=]{1,4}"

_parse_iban = _make_keyword_parser(
    "iban",
    _LABEL_SUFFIX + r"(?-i:([A-Z]{2}\d\d(?: ?[A-Z\d]{4}){2,7}(?: ?\d{1,3})?))\b",
    is_iban,
)
_parse_account = _make_keyword_parser(
    "account", _LABEL_SUFFIX + r"(\d(?:-?\d){5,19})\b"
)
_parse_ssn = _make_keyword_parser(
    "ssn", _LABEL_SUFFIX + r"((?!000|666|9)\d{3}[ -]?(?!00)\d\d[ -]?(?!0000)\d{4})\b"
)
_parse_local_phone = _make_keyword_parser(
    "local_phone", _LABEL_SUFFIX + r"(\(?\d(?:[ ()./-]{0,2}\d){6,14})\b"
)
_parse_url_credentials = _make_keyword_parser(
    "url_login", r"([^\s/@:]+:[^\s/@]+)@", inside_words=True
)
_parse_access_key = _make_prefix_parser(
    "secret", r"AKIA[0-9A-Z]{16}|ghp_[0-9A-Za-z]{36}"
)
_parse_secret_assignment = _make_keyword_parser(
    "secret",
    r"""["']? {0,3}[=:] {0,3}["']?([^\s"',;&()<>\[\]]{5,}[^\s"',;&()<>\[\].])""",
    lambda value: bool(_extract_digits(value)),
    inside_words=True,
)

# Maps lowercase anchors to the parsers they trigger.
ANCHORS: dict[tuple[str, ...], tuple[Parser, ...]] = {
    ("@",): (_parse_email,),
    ("[at]", "(at)"): (_parse_obfuscated_email,),
    tuple(string.digits): (_parse_ipv4, _parse_card),
    (":",): (_parse_ipv6,),
    ("+",): (_parse_phone,),
    ("://",): (_parse_url_credentials,),
    ("tel", "telephone", "phone", "mobile", "fax", "sms"): (_parse_local_phone,),
    (
        " street",
        " st",
        " avenue",
        " ave",
        " road",
        " rd",
        " boulevard",
        " blvd",
        " lane",
        " drive",
    ): (_parse_street_address,),
    ("iban",): (_parse_iban,),
    ("account", "acct"): (_parse_account,),
    ("ssn", "social security"): (_parse_ssn,),
    (
        "password",
        "passwd",
        "pwd",
        "secret",
        "token",
        "apikey",
        "api key",
        "api-key",
        "_key",
    ): (_parse_secret_assignment,),
    ("akia", "ghp_"): (_parse_access_key,),
}
