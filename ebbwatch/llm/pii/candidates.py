"""Generate candidate PII spans. Every search runs in worst-case linear time in the text length."""

from __future__ import annotations

import re
import string
from collections.abc import Iterator
from typing import NamedTuple

KINDS = ("email", "ip", "card", "phone", "ssn", "iban", "secret")


class Span(NamedTuple):
    """A PII span. Offsets are in code points, and `end` is exclusive."""

    kind: str
    start: int
    end: int

    def sort_key(self) -> tuple[int, int, int]:
        return self.start, KINDS.index(self.kind), self.end


_LOCAL_PART = string.ascii_letters + string.digits + "._%+-"
_DOMAIN = re.compile(r"@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++")
_STRICT_PATTERNS = {
    "ip": re.compile(r"[0-9](?<![0-9]{2})[0-9]*+(?:\.[0-9]++){3}"),
    "card": re.compile(r"[0-9](?:[ -]?[0-9])++"),
    "phone": re.compile(r"\+[0-9][ ().0-9-]+[0-9]"),
}

# The published prefixes of some cloud access keys and code-hosting tokens.
KEY_PREFIXES = ("AKIA", "ghp_", "gho_", "xoxb-")
_KEY_PREFIX = "|".join(KEY_PREFIXES)

_AT = r"(?:@| ?[\[({]at[\])}] ?)"
_DOT = r"(?:\.| ?[\[({]dot[\])}] ?| dot )"
_LOOSE_PATTERNS = [
    (kind, re.compile(rf"(?<!\w)(?:{pattern})(?!\w)"))
    for kind, pattern in (
        (
            "email",
            rf"(?i:[\w.+-]{{1,64}}+{_AT}[\w-]{{1,63}}+(?:{_DOT}[\w-]{{1,63}}+){{1,4}})",
        ),
        ("email", r"[\w.+-]{1,64}+ at [\w-]{1,63}+(?: dot [\w-]{1,63}+){1,4}"),
        ("ip", r"[0-9]{1,3}(?:(?:\.|\[\.\])[0-9]{1,3}){3}"),
        ("ip", r"[0-9A-Fa-f]{1,4}(?:::?[0-9A-Fa-f]{1,4}){2,7}"),
        ("card", r"[0-9]{12,19}"),
        ("card", r"[0-9]{4}(?:[ .-][0-9]{4}){3}|[0-9]{4}[ -][0-9]{6}[ -][0-9]{5}"),
        (
            "phone",
            r"(?:\+?1[ .-]?)?(?:\([0-9]{3}\) ?|[0-9]{3}[ .-])[0-9]{3}[ .-][0-9]{4}",
        ),
        ("phone", r"(?:\+[0-9]{1,3} )?[0-9]{2,5}(?:[ ./-][0-9]{2,8}){1,4}"),
        ("phone", r"\+?[0-9]{9,12}"),
        ("ssn", r"[0-9]{3}[ -][0-9]{2}[ -][0-9]{4}"),
        ("iban", r"[A-Z]{2}[0-9]{2} ?[A-Z0-9]{4}(?: ?[0-9]{4}){1,6}(?: ?[0-9]{1,3})?"),
        (
            "secret",
            r"(?<![+/-])(?=[A-Za-z_+/-]{0,64}+[0-9])[A-Za-z0-9_+/-]{16,}+={0,2}",
        ),
        ("secret", rf"(?:{_KEY_PREFIX})[A-Za-z0-9-]{{16,80}}+"),
    )
]
# Prefilter: every strict or loose match contains one of these hints, so texts without any are skipped and the loose
# patterns only run near a hint. The pattern is compatible with both RE2 and Python.
PII_HINT_PATTERN = rf"[0-9@]+|[\[({{][aA][tT][\])}}]| dot |{_KEY_PREFIX}"
_ANCHOR = re.compile(PII_HINT_PATTERN)
_SEARCH_RADIUS = 96


def extract_digits(value: str) -> str:
    return re.sub("[^0-9]+", "", value)


def passes_luhn(digits: str) -> bool:
    doubled = (sum(divmod(2 * int(digit), 10)) for digit in digits[-2::-2])
    return (sum(map(int, digits[::-2])) + sum(doubled)) % 10 == 0


def iban_remainder(value: str) -> int:
    """Return the IBAN mod-97 checksum, which is 1 when the check digits are valid."""
    compact = value.replace(" ", "")
    return (
        int("".join(str(int(character, 36)) for character in compact[4:] + compact[:4]))
        % 97
    )


def is_well_formed(kind: str, value: str) -> bool:
    """Validate `value` against the format rule or checksum for its kind, if there is one."""
    digits = extract_digits(value)
    match kind:
        case "ip" if ":" in value:
            return value.count(":") == 7 or value.count("::") == 1
        case "ip":
            return all(
                int(octet.lstrip("0")[:4] or 0) <= 255
                for octet in re.findall("[0-9]+", value)
            )
        case "card":
            return 12 <= len(digits) <= 19 and passes_luhn(digits)
        case "phone":
            return 9 <= len(digits) <= 15
        case "ssn":
            return "001" <= digits[:3] < "900" and digits[3:5] != "00"
        case "iban":
            return iban_remainder(value) == 1
        case "email":
            return value[-2:].isalpha()
    return True


def find_strict_spans(text: str) -> list[Span]:
    """Find well-formed addresses and numbers in standard notation, taking leftmost non-overlapping matches per kind."""
    spans = list(_find_emails(text))
    for kind, pattern in _STRICT_PATTERNS.items():
        spans += (
            Span(kind, *match.span())
            for match in pattern.finditer(text)
            if is_well_formed(kind, match[0])
        )
    return spans


def find_candidate_spans(text: str) -> list[Span]:
    """Return the distinct spans matched by any loose pattern, including overlapping ones."""
    spans = {
        Span(kind, *match.span())
        for start, end in _find_search_regions(text)
        for kind, pattern in _LOOSE_PATTERNS
        for match in pattern.finditer(text, start, end)
    }
    return sorted(spans, key=Span.sort_key)


def _find_emails(text: str) -> Iterator[Span]:
    """Find emails by scanning outwards from the @, since trying every start position is quadratic on long words."""
    min_start = 0
    for domain in _DOMAIN.finditer(text):
        start = min_start + len(text[min_start : domain.start()].rstrip(_LOCAL_PART))
        if start < domain.start():
            yield Span("email", start, domain.end())
        min_start = domain.end() if start < domain.start() else domain.start()


def _find_search_regions(text: str) -> list[list[int]]:
    regions: list[list[int]] = []
    for anchor in _ANCHOR.finditer(text):
        if not regions or anchor.start() - _SEARCH_RADIUS > regions[-1][1]:
            regions.append([max(anchor.start() - _SEARCH_RADIUS, 0), 0])
        regions[-1][1] = anchor.end() + _SEARCH_RADIUS
    return regions
