"""Generate labelled training data for the PII tagger from an unannotated corpus.

Corpus snippets are labelled with the standard regex patterns. Synthetic PII in additional formats
and synthetic non-PII values are then inserted into them, so those labels are known by
construction.
"""

import random
import string
from collections.abc import Sequence

from starloom.llm.pii_patterns import CARD, EMAIL, IP, PHONE, find_standard_entities
from starloom.llm.tagger import Entity, LabelledText

# Placeholders: 9 = digit, N = integer 0-255, W = word, H = four hex digits, T = top-level domain.
PII_TEMPLATES = {
    EMAIL: (
        "W@W.T",
        "W.W@W.T",
        "W.99@W9.W.T",
        "W_W9@W-W.T",
        "W [at] W [dot] T",
        "W.W(at)W.T",
        "W at W dot T",
        "W[at]W[.]T",
        "W @ W.T",
    ),
    IP: ("N.N.N.N", "N.N.N.N", "N[.]N[.]N[.]N", "H:H:H:H:H:H:H:H", "H:H::H:H"),
    CARD: (
        "9999999999999999",
        "9999 9999 9999 9999",
        "9999-9999-9999-9999",
        "9999.9999.9999.9999",
        "9999 999999 99999",
    ),
    PHONE: (
        "+9 (999) 999-9999",
        "+99 99 9999 9999",
        "+99999999999",
        "(999) 999-9999",
        "999-999-9999",
        "999.999.9999",
        "09 99 99 99 99",
        "0999/9999999",
    ),
}
NON_PII_TEMPLATES = (
    "9999",
    "N",
    "9.9",
    "9.99.9",
    "9999-99-99",
    "99.99.9999",
    "99/99/9999",
    "99:99",
    "99:99:99",
    "$9,999.99",
    "99%",
    "9999-9999",
    "N, N, N",
    "#999999",
    "(9999)",
    "HHHH",
    "W=HHH",
    "@W",
    "W.T",
    "at W",
    "W (W)",
    "[99]",
    "https://W.T/W/9999",
    "9999-99-99 99:99",
)
TOP_LEVEL_DOMAINS = ("com", "org", "net", "de", "fr", "es", "io", "co.uk")
LETTERS = string.ascii_lowercase + "aeiou"
CONTEXT_CHARS = 40


def build_training_examples(
    snippets: Sequence[str], synthetic_count: int, seed: int = 0
) -> list[LabelledText]:
    """Return the regex-labelled snippets plus `synthetic_count` short synthetic examples."""
    rng = random.Random(seed)
    examples = [(snippet, find_standard_entities(snippet)) for snippet in snippets]
    contexts = [text for text, entities in examples if not entities and " " in text]
    contexts += [
        _fill_template("W W, W W W W. W W W W W W W.", rng)
        for _ in range(len(contexts) // 4 + 100)
    ]
    return examples + [
        _make_synthetic_example(rng.choice(contexts), rng)
        for _ in range(synthetic_count)
    ]


def _make_synthetic_example(context: str, rng: random.Random) -> LabelledText:
    words = context.split(" ")
    insert_at = rng.randint(0, len(words))
    text = " ".join(words[:insert_at])[-CONTEXT_CHARS:]
    entities = []
    for _ in range(rng.choice((1, 1, 2))):
        kind = rng.choice((*PII_TEMPLATES, EMAIL, None, None))
        value = _fill_template(
            rng.choice(PII_TEMPLATES.get(kind, NON_PII_TEMPLATES)), rng
        )
        text += rng.choice((" ", " ", " ", ": ", "\n")) if text else ""
        if kind is not None:
            entities.append(Entity(len(text), len(text) + len(value), kind))
        text += value + rng.choice(("", "", "", ".", ","))
    return f"{text} {' '.join(words[insert_at:])[:CONTEXT_CHARS]}".rstrip(), entities


def _fill_template(template: str, rng: random.Random) -> str:
    generators = {
        "9": lambda: rng.choice(string.digits),
        "N": lambda: str(rng.randrange(256)),
        "W": lambda: "".join(rng.choices(LETTERS, k=rng.randint(3, 8))),
        "H": lambda: f"{rng.randrange(1 << 16):04x}",
        "T": lambda: rng.choice(TOP_LEVEL_DOMAINS),
    }
    return "".join(
        generators[char]() if char in generators else char for char in template
    )
