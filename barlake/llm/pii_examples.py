"""Synthetic training data for PII detection, for teams without annotated texts.

Random PII values and hard negatives are inserted into filler sentences, so their spans are known.
No value is taken from real personal data.
"""

import json
import re
from random import Random

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

ANNOTATED_SCHEMA = (
    "text string, spans array<struct<kind: string, start: int, end: int>>"
)

# Placeholders: # is a digit, N a digit 2-9, O an octet (0-255), H a hex digit, W a random word.
_VALUE_TEMPLATES = {
    "email": (
        *(
            "W@W.com",
            "W.W##@W.W.org",
            "W_W@W-W.de",
            "W [at] W [dot] com",
            "W.W(at)W.net",
        ),
        *("W at W dot org", "W##[at]W[dot]fr", "W @ W.com"),
    ),
    "ip": (
        "O.O.O.O",
        "O.O.O.O",
        "2HHH:HHH:HHHH:H:HH:HHHH:HHH:HHHH",
        "2HHH:HHH::HHHH:H",
    ),
    "card": (
        *(
            "4###############",
            "5###############",
            "N###############",
            "4### #### #### ####",
        ),
        *("5###-####-####-####", "37## ###### #####", "4###.####.####.####"),
    ),
    "phone": (
        *(
            "+1 (N##) N##-####",
            "+1-N##-N##-####",
            "+4# N# #### ####",
            "+3# N ## ## ## ##",
        ),
        *(
            "+N##########",
            "004# N# #######",
            "(N##) N##-####",
            "N##-N##-####",
            "N##.N##.####",
        ),
        *("0N ## ## ## ##", "0N# #### ####"),
    ),
    None: (
        *("N###############", "N### #### #### ####", "978##########", "1############"),
        *(
            "20##-0N-1#",
            "1#.0N.20##",
            "1#-0N-19##",
            "19## 19## 20## 20##",
            "1#:3#:4#",
            "N# N# N#",
        ),
        *(
            "N# ### ###",
            "N##.###.###",
            "N ### ### ###",
            "#.#.##",
            "N#.N##.####.###",
            "+#.## ###",
        ),
        *(
            "HH:HH:HH:HH:HH:HH",
            "W at W dot W",
            "W at W.com",
            "N###-####-##",
            "N##-###-##",
        ),
    ),
}
_CONTEXT_PREFIXES = {
    "email": ("email ", "Contact: ", "write to "),
    "ip": ("IP ", "from host ", "server address: "),
    "card": ("card ", "Visa: ", "card number is "),
    "phone": ("call ", "Tel. ", "phone: ", "call me on "),
    None: (
        "order ",
        "Invoice no. ",
        "ISBN ",
        "version ",
        "tracking id: ",
        "total ",
        "ref-",
    ),
}
_FILLER = (
    "the a we it was for and with see please more here today about then our new".split()
)
_ENDINGS = (" ", " ", " ", ". ", ", ", "\n", ".\n")


def generate_synthetic_examples(
    spark: SparkSession, n_texts: int = 3000, seed: int = 42
) -> DataFrame:
    """Generate short texts with labelled PII ``spans``, matching ``ANNOTATED_SCHEMA``."""
    rng = Random(seed)
    examples = json.dumps([_generate_example(rng) for _ in range(n_texts)])
    parsed = F.from_json(F.lit(examples), f"array<struct<{ANNOTATED_SCHEMA}>>")
    return spark.range(1, numPartitions=1).select(F.inline(parsed))


def _generate_example(rng: Random) -> dict:
    """Generate a text with 1-3 possibly adjacent values, each with an optional context prefix."""
    text, spans = "", []
    for _ in range(rng.randint(1, 3)):
        kind = rng.choice([*_VALUE_TEMPLATES, None, None])
        value = _fill_template(rng.choice(_VALUE_TEMPLATES[kind]), rng)
        prefix = rng.choice(_CONTEXT_PREFIXES[kind]) if rng.random() < 0.4 else ""
        if kind == "card" and not (prefix and rng.random() < 0.3):
            value = _with_check_digit(value)
        if kind is None and prefix and rng.random() < 0.4:
            value = _fill_template(rng.choice(_VALUE_TEMPLATES["phone"][-4:]), rng)
        text += "".join(
            f"{word} " for word in rng.sample(_FILLER, rng.choice([0, 3, 4, 5]))
        )
        text += prefix + value
        if kind:
            spans.append(
                {"kind": kind, "start": len(text) - len(value), "end": len(text)}
            )
        text += " EUR " if kind is None and rng.random() < 0.1 else rng.choice(_ENDINGS)
    return {"text": text + rng.choice(_FILLER), "spans": spans}


def _fill_template(template: str, rng: Random) -> str:
    generators = {
        "#": lambda: str(rng.randrange(10)),
        "N": lambda: str(rng.randrange(2, 10)),
        "O": lambda: str(rng.randrange(256)),
        "H": lambda: f"{rng.randrange(16):x}",
        "W": lambda: "".join(rng.choices("abdeghiklmnoprstu", k=rng.randint(4, 9))),
    }
    return re.sub("[#NOHW]", lambda match: generators[match[0]](), template)


def _with_check_digit(number: str) -> str:
    payload = [int(digit) for digit in reversed(number[:-1]) if digit.isdigit()]
    total = sum(
        sum(divmod(digit * (2 - index % 2), 10)) for index, digit in enumerate(payload)
    )
    return f"{number[:-1]}{-total % 10}"
