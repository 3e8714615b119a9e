"""Parsers that expand an anchor match into a PII span and validate it.

Each parser takes the text, the anchor's start and end offsets, and `floor`, the lowest offset it
may scan back to. It returns (start, end, is_valid), or None if nothing matches.
"""

import re
from ipaddress import AddressValueError, IPv6Address

ParseResult = tuple[int, int, bool] | None

# Patterns whose names end in BEFORE are matched against the reversed text.
_LOCAL_PART_BEFORE = re.compile(r"[A-Za-z0-9._%+-]*")
_UNICODE_LOCAL_PART_BEFORE = re.compile(r"[\w.%+-]*")
_DIGITS_BEFORE = re.compile(r"[0-9]*")
_IPV6_GROUPS_BEFORE = re.compile(r"[0-9A-Fa-f:]*")

_DOMAIN = re.compile(r"[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++")
_UNICODE_DOMAIN = re.compile(r"[\w-]++(?:\.[\w-]++)++")
_OBFUSCATED_DOMAIN = re.compile(
    r" ?[\w-]++(?:(?:\.| ?[\[(]dot[\])] ?)[\w-]++)++", re.IGNORECASE
)
_HANDLE = re.compile(r"(?<![^\s(])@[A-Za-z_]\w{2,29}+(?![\w(@]|\.\w)")
_IPV4 = re.compile(r"[0-9]++(?:\.[0-9]++){3}")
_IPV6_GROUPS = re.compile(r"(?<!\w)[0-9A-Fa-f:]++(?!\w)")
_DIGIT_GROUPS = re.compile(r"[0-9](?:[ -]?[0-9])++")
_LONG_NUMBER = re.compile(r"(?<!\w)(?<![0-9][.,])[0-9]{15,19}+(?!\w|[.,][0-9])")
_INTERNATIONAL_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_URL = re.compile(r"""[^\s<>"']*[^\s<>"'.,;:!?)\]]""")
_PERSONAL_URL = re.compile(
    r"^[^/?#]*@|/(?:~|@|(?:users?|u|in|profiles?|people)/)\w|[?&](?:e?mail|user(?:name|_?id)?)=",
    re.IGNORECASE,
)
_STREET_ADDRESS_PREFIX = re.compile(
    r"(?<![\w.])[0-9]{1,5}[A-Za-z]? (?:(?:[A-Z][\w.'-]*|[0-9]+[a-z]{2}) ){1,4}\Z"
)
_ADDRESS_UNIT = re.compile(r"\b(?:\.?,? (?:Apt|Suite|Unit|Flat)\.? ?#?[0-9]\w*)?")

# Separator allowed between a keyword such as "account" and its value.
_KEYWORD_SEPARATOR = (
    r"\b(?i:[ .:#=]{0,4}(?:(?:number|num|no|nr|id|is)\b[ .:#=]{0,4}){0,2})"
)
_IBAN = re.compile(_KEYWORD_SEPARATOR + r"([A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]){11,30})")
_SOCIAL_SECURITY = re.compile(
    _KEYWORD_SEPARATOR + r"(([0-9]{3})[ -]?([0-9]{2})[ -]?([0-9]{4}))\b"
)
_IDENTIFIER = re.compile(
    _KEYWORD_SEPARATOR + r"([A-Z]{0,3}-?[0-9](?:[ -]?[0-9]){5,23}[A-Z]?)\b"
)
_NATIONAL_PHONE = re.compile(
    _KEYWORD_SEPARATOR + r"(\(?[0-9](?:[ ().-]{0,2}[0-9]){6,14})\b"
)


def email(text: str, start: int, end: int, floor: int) -> ParseResult:
    """Parse an email address with an ASCII local part and a domain of two or more labels."""
    local_start = _find_run_start(_LOCAL_PART_BEFORE, text, start, floor)
    domain = _DOMAIN.match(text, end)
    return (local_start, domain.end(), True) if local_start < start and domain else None


def international_email(text: str, start: int, end: int, floor: int) -> ParseResult:
    """Parse a non-ASCII email address, limiting the local part to 64 characters."""
    local_start = _find_run_start(
        _UNICODE_LOCAL_PART_BEFORE, text, start, max(floor, start - 64)
    )
    domain = _UNICODE_DOMAIN.match(text, end)
    if local_start == start or not domain:
        return None
    return local_start, domain.end(), not text[local_start : domain.end()].isascii()


def spelled_email(text: str, start: int, end: int, floor: int) -> ParseResult:
    """Parse an obfuscated email address such as "name [at] example [dot] org"."""
    start -= text[start - 1 : start] == " "
    local_start = _find_run_start(_UNICODE_LOCAL_PART_BEFORE, text, start, floor)
    domain = _OBFUSCATED_DOMAIN.match(text, end)
    return (local_start, domain.end(), True) if local_start < start and domain else None


def handle(text: str, start: int, end: int, floor: int) -> ParseResult:
    """Parse an @username mention. Invalid at the start of a line, where it is likely code."""
    match = _HANDLE.match(text, start)
    line_prefix = text[max(0, start - 80) : start].rpartition("\n")[2]
    return match and (*match.span(), bool(line_prefix.strip()))


def ipv4(text: str, start: int, end: int, floor: int) -> ParseResult:
    """Parse an IPv4 address. Valid if no octet exceeds 255."""
    match = _IPV4.match(text, _find_run_start(_DIGITS_BEFORE, text, start, floor))
    if not match:
        return None
    octets = [octet.lstrip("0") for octet in match[0].split(".")]
    return *match.span(), all(
        len(octet) <= 3 and int(octet or 0) <= 255 for octet in octets
    )


def ipv6(text: str, start: int, end: int, floor: int) -> ParseResult:
    """Parse an IPv6 address. Valid if it is well-formed and has at least three hex groups."""
    address_start = _find_run_start(
        _IPV6_GROUPS_BEFORE, text, start, max(floor, start - 40)
    )
    match = _IPV6_GROUPS.match(text, address_start, address_start + 41)
    if not match:
        return None
    try:
        IPv6Address(match[0])
    except AddressValueError:
        return *match.span(), False
    return *match.span(), len(match[0].replace(":", " ").split()) >= 3


def card(text: str, start: int, end: int, floor: int) -> ParseResult:
    """Parse a payment card number, allowing single spaces or hyphens between digits.

    Valid if it has 12 to 19 digits and passes the Luhn check.
    """
    match = _DIGIT_GROUPS.match(text, start)
    if not match:
        return None
    digits = _extract_digits(match[0])
    doubled_sum = sum(sum(divmod(2 * digit, 10)) for digit in digits[-2::-2])
    return (
        *match.span(),
        12 <= len(digits) <= 19 and (sum(digits[::-2]) + doubled_sum) % 10 == 0,
    )


def long_number(text: str, start: int, end: int, floor: int) -> ParseResult:
    """Parse a standalone number of 15 to 19 digits that is not a valid card number.

    This catches mistyped card numbers and account numbers.
    """
    match = _LONG_NUMBER.match(text, start)
    if not match:
        return None
    preceding_group = start >= 2 and _DIGIT_GROUPS.match(text, start - 2, start + 1)
    return *match.span(), bool(preceding_group) or card(text, start, end, floor) != (
        *match.span(),
        True,
    )


def phone(text: str, start: int, end: int, floor: int) -> ParseResult:
    """Parse a phone number with a leading plus sign. Valid if it has 9 to 15 digits."""
    match = _INTERNATIONAL_PHONE.match(text, start)
    return match and (*match.span(), 9 <= len(_extract_digits(match[0])) <= 15)


def national_phone(text: str, start: int, end: int, floor: int) -> ParseResult:
    """Parse a phone number of 7 to 15 digits after a keyword."""
    match = _NATIONAL_PHONE.match(text, end)
    return match and (*match.span(1), True)


def personal_link(text: str, start: int, end: int, floor: int) -> ParseResult:
    """Parse a URL. Valid if it has a login, a profile path or a user-identifying parameter."""
    match = _URL.match(text, end)
    return match and (start, match.end(), bool(_PERSONAL_URL.search(match[0])))


def street_address(text: str, start: int, end: int, floor: int) -> ParseResult:
    """Parse a house number and street name before a suffix such as "Street", plus any unit."""
    prefix = _STREET_ADDRESS_PREFIX.search(text, max(floor, start - 80), start)
    unit = _ADDRESS_UNIT.match(text, end)
    return prefix and unit and (prefix.start(), unit.end(), True)


def iban(text: str, start: int, end: int, floor: int) -> ParseResult:
    """Parse the longest IBAN after a keyword that passes the mod-97 checksum."""
    match = _IBAN.match(text, end)
    for candidate_end in range(match.end(), match.start(1) + 14, -1) if match else ():
        candidate = text[match.start(1) : candidate_end].rstrip()
        rearranged = (candidate[4:] + candidate[:4]).replace(" ", "")
        if int("".join(str(int(character, 36)) for character in rearranged)) % 97 == 1:
            return match.start(1), match.start(1) + len(candidate), True
    return None


def social_security(text: str, start: int, end: int, floor: int) -> ParseResult:
    """Parse a nine-digit SSN after a keyword. Invalid if any part is a value never issued."""
    match = _SOCIAL_SECURITY.match(text, end)
    if not match:
        return None
    area, group, serial = map(int, match.groups()[1:])
    return *match.span(1), 0 < area < 900 and area != 666 and group > 0 and serial > 0


def identifier(text: str, start: int, end: int, floor: int) -> ParseResult:
    """Parse an ID of 6 to 24 digits after a keyword, with optional uppercase prefix and suffix."""
    match = _IDENTIFIER.match(text, end)
    return match and (*match.span(1), True)


def _extract_digits(value: str) -> list[int]:
    return [int(character) for character in value if "0" <= character <= "9"]


def _find_run_start(pattern: re.Pattern, text: str, end: int, floor: int) -> int:
    """Return the start of the matching run that ends at `end`, scanning backward in chunks."""
    while end > floor:
        chunk = text[max(floor, end - 64) : end][::-1]
        n_matched = pattern.match(chunk).end()
        end -= n_matched
        if n_matched < len(chunk):
            break
    return end
