"""Generate synthetic PII training examples for a corpus that has no labelled spans.

Synthetic PII and similar-looking non-PII values (hard negatives) are injected into passages sampled from the corpus,
so the tree model learns how the formats differ and how predictive a cue word is within this corpus's vocabulary.
Real labels, if available, can supplement or replace these rows.
"""

from __future__ import annotations

import re
import string
from collections.abc import Iterator
from random import Random

from pyspark.sql import DataFrame
from pyspark.sql.functions import greatest, length, lit, pmod, substring, xxhash64

from ebbwatch.llm.frames import sample_by_lowest_hash
from ebbwatch.llm.pii.candidates import (
    PII_HINT_PATTERN,
    KINDS,
    Span,
    extract_digits,
    iban_remainder,
    passes_luhn,
)
from ebbwatch.llm.pii.features import CONTEXT_CHARACTERS, NEUTRAL_CUES, PERSONAL_CUES
from ebbwatch.llm.texts import Batches, select_id_and_text, map_batches
from ebbwatch.runtime import core_count

# Template placeholders: <d4> is 4 characters from alphabet d, <w3-9> is 3 to 9 from w, and <n0-255> is an integer.
_ALPHABETS = {
    "d": string.digits,
    "w": string.ascii_lowercase,
    "W": string.ascii_uppercase,
    "x": "0123456789abcdef",
    "X": "0123456789ABCDEF",
    "a": string.ascii_letters + string.digits,
    "A": string.ascii_uppercase + string.digits,
    "b": string.ascii_letters + string.digits + "+/",
}

# Formats labelled as PII unless the context says otherwise. A card number is PII even if a typo breaks its checksum.
_PII_TEMPLATES = {
    "email": (
        "<w2-9>.<w3-9>@<w3-9>.<w2-3>",
        "<w2-9>é<d2>@<w3-9><d1>.<w4-8>.<w3>",
        "<w3-9> [at] <w3-9> [dot] <w2-3>",
        "<w3-9>(at)<w3-9>.<w2-3>",
        "<w3-9> at <w3-9> dot <w3>",
    ),
    "ip": (
        "<n1-255>.<n0-255>.<n0-255>.<n0-255>",
        "<n1-255>[.]<n0-255>[.]<n0-255>[.]<n0-255>",
        "2<x3>:<x3-4>:<x1-4>:<x1-4>:<x4>:<x4>:<x1-4>:<x4>",
        "2<x3>:<x3-4>::<x1-4>:<x4>",
    ),
    "card": (
        "<d16>",
        "<d16>",
        "<d4> <d4> <d4> <d4>",
        "<d4>-<d4>-<d4>-<d4>",
        "<d4>.<d4>.<d4>.<d4>",
        "3<d3> <d6> <d5>",
    ),
    "phone": (
        "+1 (<d3>) <d3>-<d4>",
        "+1-<d3>-<d3>-<d4>",
        "(<d3>) <d3>-<d4>",
        "<d3>-<d3>-<d4>",
        "<d3>.<d3>.<d4>",
        "+<n20-99> <d2-3> <d3-4> <d4>",
        "+<n20-99><d9-10>",
        "0<n1-9> <d2> <d2> <d2> <d2>",
        "0<d2-4> <d3-4> <d4>",
        "0<d3>/<d6-7>",
    ),
    "ssn": ("<n100-899>-<n10-99>-<d4>",),
    "iban": (
        "DE00 <d4> <d4> <d4> <d4> <d2>",
        "GB00 <W4> <d4> <d4> <d4> <d2>",
        "ES00<d20>",
        "FR00<d23>",
    ),
    "secret": (
        "<w2-4>_<a20-40><d1>",
        "<W4><d1><A15>",
        "AKIA<W16>",
        "AKIA<A16>",
        "ghp_<a36>",
    ),
}
# Formats labelled as PII only when preceded by a PII cue word.
_AMBIGUOUS_TEMPLATES = {
    "card": ("<d13-15>", "<d18-19>"),
    "phone": ("<d10-11>", "<d3> <d3> <d3>", "<d3>-<d4>"),
    "ssn": ("<n100-899> <n10-99> <d4>",),
    "secret": ("<x32>", "<x40>", "<X32-40>", "<x64>", "<d1><a19-48>", "<d1><b39>"),
}
_NON_PII_TEMPLATES = (
    "<n1950-2030>-0<n1-9>-<n10-28>",
    "<n10-28>.0<n1-9>.<n1950-2030>",
    "0<n1-9>/<n10-28>/<n1950-2030>",
    "<n1950-2030>-<n10-12>-<n10-28> <n10-23>:<n10-59>:<n10-59>",
    "<n1900-1999>-<n2000-2030>",
    "<n10-999>-<n10-9999>",
    "<n10-9999>.<d2-6>",
    "<n10-999> <d3> <d3>",
    "<n10-999>.<d3>.<d3>",
    "<n10-99> <n10-999> <n10-99> <n10-999>",
    "<n1990-2030> <n1990-2030> <n1990-2030>",
    "978-<d1>-<d2-3>-<d5-6>-<d1>",
    "978<d10>",
    "1<d9>",
    "1<d12>",
    "1<d17-18>",
    "<d9-12>",
    "<n1-120>.<n0-20>.<n256-999>.<n0-999>",
    "<w3-9>@<n0-20>.<n0-20>.<n0-20>",
    "<x8>-<x4>-<x4>-<x4>-<x12>",
    "<x32>",
    "<x40>",
    "<w3-9>-<w3-9>-<w3-9>-<n1-2030>",
    "<w3-9>_<w3-9>_<w3-9><d1-2>",
    "<w3-9>/<w3-9>/<d4>/<w3-9>",
    "<W1><w4-9><W1><w4-9><W1><w4-9><d1-2>",
    "<w16-24><d1-2>",
    "<W2><d10-14>",
)
_CUE_TEMPLATES = (
    "{cue} {}",
    "{cue}: {}",
    "{cue} is {}",
    "{cue} no. {}",
    '{cue} = "{}"',
    "{cue}='{}'",
    "{cue}={}",
)
_SEPARATORS = (" ", " ", " ", " ", ", ", ". ", "\n", "! ", " | ", "; ")


def generate_synthetic_examples(
    documents: DataFrame, num_examples: int = 6000, seed: int = 42
) -> DataFrame:
    """Generate `num_examples` rows of `text` and ground-truth `spans`, sampling at most that many documents."""
    passage_length = 2 * CONTEXT_CHARACTERS
    sample_hash = xxhash64("doc_id", lit(seed))
    passage = substring(
        "text",
        pmod(sample_hash, greatest(length("text") - passage_length, lit(1))).cast("int")
        + 1,
        passage_length,
    )
    passages_df = select_id_and_text(documents).select(
        sample_hash.alias("draw"), passage.alias("passage")
    )
    passages = sample_by_lowest_hash(passages_df, num_examples, ["passage"]).toArrow()[
        "passage"
    ].to_pylist() or [""]

    def generate_batches(batches: Batches) -> Iterator[list]:
        for batch in batches:
            example_ids = batch["id"].to_pylist()
            yield list(
                zip(
                    *(
                        inject_synthetic_values(
                            passages[i % len(passages)], Random(f"{seed}:{i}")
                        )
                        for i in example_ids
                    )
                )
            )

    spark = documents.sparkSession
    ids_df = spark.range(0, num_examples, numPartitions=min(core_count(spark), 8))
    return map_batches(
        ids_df,
        generate_batches,
        "text string, spans array<struct<kind: string, start: long, end: long>>",
    )


def inject_synthetic_values(passage: str, rng: Random) -> tuple[str, list[Span]]:
    """Strip potential real PII, insert one or two synthetic values mid-passage, and return the text and PII spans."""
    passage = re.sub(PII_HINT_PATTERN, "", passage)
    text, spans = passage[: len(passage) // 2], []
    for _ in range(rng.choice((1, 1, 2))):
        kind, value, cue = (
            _generate_pii_value(rng)
            if rng.random() < 0.5
            else _generate_non_pii_value(rng)
        )
        prefix, suffix = (
            rng.choice(_CUE_TEMPLATES).replace("{cue}", cue) if cue else "{}"
        ).split("{}")
        text += rng.choice(_SEPARATORS) + prefix
        if kind:
            spans.append(Span(kind, len(text), len(text) + len(value)))
        text += value + suffix
    return text + rng.choice(_SEPARATORS) + passage[len(passage) // 2 :], spans


def _generate_pii_value(rng: Random) -> tuple[str, str, str | None]:
    """Return a random PII kind, a synthetic value of that kind and an optional cue word."""
    kind = rng.choice(KINDS)
    cue = rng.choice(PERSONAL_CUES[kind]) if rng.random() < 0.5 else None
    value = _fill_template(
        rng.choice(
            _PII_TEMPLATES[kind] + (_AMBIGUOUS_TEMPLATES.get(kind, ()) if cue else ())
        ),
        rng,
    )
    if kind == "iban":
        value = f"{value[:2]}{98 - iban_remainder(value):02}{value[4:]}"
    if kind == "card" and rng.random() < 0.6:
        value = next(
            value[:-1] + digit
            for digit in string.digits
            if passes_luhn(extract_digits(value[:-1] + digit))
        )
    return kind, value, cue


def _generate_non_pii_value(rng: Random) -> tuple[None, str, str | None]:
    """Generate a negative example. After a neutral cue, even a card or phone number format counts as non-PII."""
    cue = rng.choice(NEUTRAL_CUES) if rng.random() < 0.4 else None
    templates = _NON_PII_TEMPLATES
    if cue and rng.random() < 0.6:
        kind = rng.choice(list(_AMBIGUOUS_TEMPLATES))
        templates = _AMBIGUOUS_TEMPLATES[kind] + tuple(
            t for t in _PII_TEMPLATES[kind] if t.startswith("<d")
        )
    return None, _fill_template(rng.choice(templates), rng), cue


def _fill_template(template: str, rng: Random) -> str:
    def fill_placeholder(match: re.Match) -> str:
        number = rng.randint(int(match[2]), int(match[3] or match[2]))
        return (
            str(number)
            if match[1] == "n"
            else "".join(rng.choices(_ALPHABETS[match[1]], k=number))
        )

    return re.sub(r"<([A-Za-z])(\d+)(?:-(\d+))?>", fill_placeholder, template)
