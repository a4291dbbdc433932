"""Synthetic labelled examples for training the PII tagger when no annotated data is available.

Random values are generated from the templates below and inserted between ordinary words. No real data is used.
"""

from __future__ import annotations

import random
import re
import string
from collections.abc import Sequence

from fleetlens.llm.span_model import Example, Span, luhn_sum

# Template placeholders: 9 = digit, D = non-zero digit, N = number of up to three digits, O = octet (0-255),
# X = number above 255, H = one to four hex digits, W = word, L = valid Luhn check digit, F = invalid check digit.
# Every ~ in a value becomes the same separator. Text before a | is context and is not part of the span.
ENTITY_FORMATS = {
    "email": [
        "W@W.com",
        "W.W@W.org",
        "W.N@W9.W.com",
        "W_W@W-W.net",
        "WN@W.co.uk",
        "W [at] W [dot] com",
        "W(at)W(dot)org",
        "W.W [at] W.com",
        "W[at]W.net",
        "W (at) W (dot) de",
        "W.N [at] W9 [dot] W [dot] com",
    ],
    "ip": [
        *["O.O.O.O", "O.O.O.O", "host |O.O.O.O", "2999:H:H:H:H:H:H:H"] * 4,
        "fe80::H:H:H:H",
        "fd99:H::H",
        "2a99:H:H::H",
        # IPv6 zero compression (::) can appear at any position.
        *(
            f"2999{':H' * n_before}:{':H' * n_after}"
            for n_before in range(5)
            for n_after in range(1, 6 - n_before)
        ),
    ],
    "card": [
        "999999999999999L",
        "499999999999999L",
        "9999 9999 9999 999L",
        "9999-9999-9999-999L",
        "9999.9999.9999.999L",
        "3999 999999 9999L",
        "39999999999999L",
        "card |999999999999999L",
    ],
    "phone": [
        "+9 (999) 999-9999",
        "+1 (999) 999-9999",
        "+99 99 9999 9999",
        "+9-999-999-9999",
        "+99 999 9999999",
        "+99999999999",
        "(999) 999-9999",
        "(999)999-9999",
        "(999) 999 9999",
        "999-999-9999",
        "999.999.9999",
        "1-999-999-9999",
        "tel: |9999999999",
        "phone |9999999999",
        "call |999 999 9999",
        # Most national numbers start with the trunk prefix 0.
        "0D9~9999~9999",
        "0D99~999~9999",
        "0D999~999999",
        "0D9 99999999",
        "0D99 9999999",
        "0D99/9999999",
        "0D~99~99~99~99",
        "0D~9999~9999",
        "0D9 999 99 99",
        "(0D9) 99999999",
        "(0D) 9999 9999",
    ],
    "ssn": [
        "999-99-9999",
        "999-99-9999",
        "ssn |999-99-9999",
        "ssn: |999999999",
        "ssn |999 99 9999",
    ],
}
# Keywords indicating that the following number is a business reference.
REFERENCE_WORDS = ["invoice", "order", "part", "ref", "serial", "sku", "ticket"]
# Hard negatives: numbers and codes that look like PII but are not.
DECOY_FORMATS = [
    "N",
    "9999",
    "99999",
    "9.9",
    "version 9",
    "v9.N.N",
    "9.N.N",
    "X.O.O.O",
    "O.X.O.O",
    "O.O.X.X",
    "O.O.O.X",
    "O.O.O.O.O",
    "999999999999999F",
    "499999999999999F",
    "999999999999999F",
    "9999 9999 9999 999F",
    "9999-9999-9999-999F",
    "99999999999999F",
    "9999-99-99",
    "99/99/9999",
    "99.99.9999",
    "99:99",
    "99:99:99",
    "9999-99-99 99:99:99",
    "0D/99/9999",
    "0D.99.9999",
    "0D:99:99",
    "0D999",
    "0.999999999",
    "$N.99",
    "N,999,999",
    "N.999.999",
    "N%",
    "+N",
    "-N.9",
    "9999-9999",
    "pp. 999-999",
    "(9999)",
    "[N]",
    "N N N N",
    "N, N, N",
    "D9 99 99 99 99",
    "D99 9999 9999",
    "order 9999999999",
    "id: 999999999",
    "9999999999",
    "999999999999",
    "isbn 999-9-99-999999-9",
    "HHHHHHHH",
    'W = "HHHHHHHHHHHHHHHH"',
    "W=HHHHHHH",
    "W9W99W",
    "W::W9",
    "@W",
    "N @ $N",
    "99.9999, -99.9999",
    *(
        f"{word}{separator} 999-99-9999"
        for word in REFERENCE_WORDS
        for separator in ("", ":")
    ),
]
_SUFFIXES = [
    "",
    "",
    "",
    "",
    ".",
    ",",
    ";",
    "!",
    "!!",
    "?",
    "...",
    ")",
    '"',
    "***",
    " -",
    " |",
]


def made_up_examples(
    words: Sequence[str], n_examples: int, seed: int = 0
) -> list[Example]:
    """Generate `n_examples` lines of one to three entities or hard negatives, randomly interspersed with `words`."""
    rng, words = random.Random(seed), words or ["word"]
    examples = []
    for _ in range(n_examples):
        line, spans = "", []
        for _ in range(rng.randint(1, 3)):
            line += "".join(
                f"{word} " for word in rng.choices(words, k=rng.randint(0, 2))
            )
            kind = rng.choice(list(ENTITY_FORMATS)) if rng.random() < 0.5 else None
            context, _, template = rng.choice(
                ENTITY_FORMATS.get(kind, DECOY_FORMATS)
            ).rpartition("|")
            start = len(line) + len(context)
            line += context + _fill_template(template, rng)
            if kind:
                spans.append(Span(kind, start, len(line)))
            line += f"{rng.choice(_SUFFIXES)} "
        examples.append(
            (line + " ".join(rng.choices(words, k=rng.randint(0, 2))), spans)
        )
    return examples


def _fill_template(template: str, rng: random.Random) -> str:
    def compute_check_digit(offset: int) -> int:
        return (offset - luhn_sum(re.sub(r"\D", "", value) + "0")) % 10

    generators = {
        "9": lambda: rng.randint(0, 9),
        "D": lambda: rng.randint(1, 9),
        "N": lambda: rng.randrange(10 ** rng.randint(1, 3)),
        "O": lambda: rng.randint(0, rng.choice([9, 255, 255])),
        "X": lambda: rng.randint(256, 999),
        "H": lambda: f"{rng.randrange(16 ** rng.randint(1, 4)):x}",
        "W": lambda: "".join(rng.choices(string.ascii_lowercase, k=rng.randint(3, 8))),
        "L": lambda: compute_check_digit(0),
        "F": lambda: compute_check_digit(rng.randint(1, 9)),
    }
    value = ""
    for symbol in template.replace("~", rng.choice("  -.")):
        value += str(generators[symbol]()) if symbol in generators else symbol
    return value
