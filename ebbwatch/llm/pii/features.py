"""Extract format and context features from PII candidate spans for the tree model."""

from __future__ import annotations

import re
from typing import NamedTuple

import numpy as np

from ebbwatch.llm.pii.candidates import (
    KEY_PREFIXES,
    KINDS,
    Span,
    extract_digits,
    is_well_formed,
)

CONTEXT_CHARACTERS = 48
CONTEXT_WORDS = 4

# Context words that indicate each kind of PII, and neutral words that indicate a non-PII number or code.
PERSONAL_CUES = {
    "email": ("email", "mail", "contact", "write", "courriel", "correo"),
    "ip": ("ip", "host", "address", "client", "server"),
    "card": (
        "card",
        "visa",
        "mastercard",
        "amex",
        "credit",
        "karte",
        "carte",
        "tarjeta",
    ),
    "phone": (
        "phone",
        "tel",
        "call",
        "mobile",
        "fax",
        "telefon",
        "téléphone",
        "teléfono",
    ),
    "ssn": ("ssn", "social", "taxpayer"),
    "iban": ("iban", "account", "konto", "compte", "cuenta"),
    "secret": ("token", "secret", "key", "apikey", "password", "bearer", "auth"),
}
NEUTRAL_CUES = tuple(
    "order invoice tracking serial isbn sku ref ticket version build release commit checksum sha md hash uuid "
    "timestamp date total price section page bestellung commande pedido".split()
)

_LETTERS = re.compile(r"[^\W\d_]+")
_GROUP = re.compile(r"[^\W_]+")
_DATE = re.compile(
    r"(?:19|20)\d\d\D(?:[01]\d\D[0-3]\d|(?:19|20)\d\d)(?!\d)|[0-3]\d\D[0-3]\d\D(?:19|20)\d\d(?!\d)"
)
_HEX = re.compile("[0-9a-f]+|[0-9A-F]+")
_ASSIGNMENT_PATTERN = re.compile(r"""[=:] ?["']?$""")
_LEADS_IN = re.compile(r"\w[.,:/+-]$")
_LEADS_ON = re.compile(r"[.,:/+-]\w")


class Features(NamedTuple):
    kind: int
    well_formed: bool
    length: int
    digits: int
    letters: int
    digit_share: float
    upper_share: float
    distinct_characters: int
    groups: int
    first_group: int
    last_group: int
    longest_group: int
    first_digit: int
    dots: int
    dashes: int
    spaces: int
    colons: int
    slashes: int
    has_plus: bool
    has_bracket: bool
    has_key_prefix: bool
    is_hex: bool
    is_date: bool
    is_assigned: bool
    is_quoted: bool
    continues_left: bool
    continues_right: bool
    number_before: bool
    number_after: bool
    own_cue_distance: int
    neutral_cue_distance: int


def extract_features(text: str, span: Span) -> Features:
    value = text[span.start : span.end]
    before = text[max(span.start - CONTEXT_CHARACTERS, 0) : span.start]
    after = text[span.end : span.end + 2]
    digits = extract_digits(value)
    group_lengths = [len(group) for group in _GROUP.findall(value)] or [0]
    words_nearest_first = _LETTERS.findall(before.lower())[: -CONTEXT_WORDS - 1 : -1]

    def get_cue_distance(cues: tuple[str, ...]) -> int:
        return next(
            (i for i, word in enumerate(words_nearest_first) if word in cues),
            CONTEXT_WORDS,
        )

    return Features(
        kind=KINDS.index(span.kind),
        well_formed=is_well_formed(span.kind, value),
        length=len(value),
        digits=len(digits),
        letters=sum(group_lengths) - len(digits),
        digit_share=len(digits) / len(value),
        upper_share=sum(map(str.isupper, value)) / len(value),
        distinct_characters=len(set(value)),
        groups=len(group_lengths),
        first_group=group_lengths[0],
        last_group=group_lengths[-1],
        longest_group=max(group_lengths),
        first_digit=int(digits[:1] or -1),
        dots=value.count("."),
        dashes=value.count("-"),
        spaces=value.count(" "),
        colons=value.count(":"),
        slashes=value.count("/"),
        has_plus=value.startswith("+"),
        has_bracket="(" in value or "[" in value,
        has_key_prefix=value.startswith(KEY_PREFIXES),
        is_hex=bool(_HEX.fullmatch(value)),
        is_date=bool(_DATE.match(value)),
        is_assigned=bool(_ASSIGNMENT_PATTERN.search(before)),
        is_quoted=after.startswith(('"', "'")) and before.endswith(after[0]),
        continues_left=bool(_LEADS_IN.search(before)),
        continues_right=bool(_LEADS_ON.match(after)),
        number_before=before[-2:-1].isdigit() or before.endswith(("+", ") ")),
        number_after=after[1:].isdigit(),
        own_cue_distance=get_cue_distance(PERSONAL_CUES[span.kind]),
        neutral_cue_distance=get_cue_distance(NEUTRAL_CUES),
    )


def to_feature_matrix(feature_rows: list[Features]) -> np.ndarray:
    return np.array(feature_rows, np.float32).reshape(-1, len(Features._fields))
