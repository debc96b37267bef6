"""Synthetic annotated sentences for training the PII model when a corpus has no annotations.

All values are randomly generated from the templates below, so no real PII is used. Template
placeholders: # is a digit, % a digit from 2 to 9, ! a Luhn check digit, ^ an integer from 0 to
255, * a hex digit and ~ a word.
"""

from __future__ import annotations

import string
from random import Random

from pyspark.sql import DataFrame, SparkSession

from termwise.operators.relational import literal_frame

# Formats that are PII regardless of context.
PII_TEMPLATES = {
    "email": (
        "~@~.com",
        "~.~## @ ~.org",
        "~ [at] ~ [dot] com",
        "~.~[at]~[dot]~",
        "~##(at)~.de",
        "~ (at) ~ (dot) ~ (dot) uk",
        "~_~ AT ~ DOT net",
        "~ at ~ dot edu",
        "~ {at} ~.fr",
    ),
    "ip": (
        "^.^.^.^",
        "^[.]^[.]^[.]^",
        "^.^.^[.]^",
        "^ dot ^ dot ^ dot ^",
        "2***:****:****:****:****:****:****:****",
        "2***:***:**:*:****:***:**:****",
        "2***:***::***:****",
        "2***:***::*",
        "fe80::****:****:****:****",
    ),
    "card": (
        "4##############!",
        "5##############!",
        "4### #### #### ###!",
        "5###-####-####-###!",
        "6###.####.####.###!",
        "37############!",
        "34## ###### ####!",
        "36##-######-###!",
    ),
    "phone": (
        "(%##) %##-####",
        "(%##)%##-####",
        "%##-%##-####",
        "%##.%##.####",
        "1-%##-%##-####",
        "+1 (%##) %##-####",
        "+%# ## #### ####",
        "+%#/##/#######",
        "00%# ## #######",
        "0% ## ## ## ##",
        "0%.##.##.##.##",
        "0%# #### ####",
        "(0%#) #######",
        "0%##/#######",
    ),
}
# Formats that are PII only when preceded by a context keyword for their kind.
AMBIGUOUS_TEMPLATES = {
    "email": ("~ at ~.com", "~ at ~.~.org"),
    "card": ("4###########!",),
    "phone": ("%#########", "0##########", "%##-####", "%## ### ###", "%## %## ####"),
}
# Hard negatives: formats that resemble PII but never are.
NON_PII_TEMPLATES = (
    "20##-0#-1#",
    "19##/0#/2#",
    "1#.0#.20##",
    "0#/2#/19##",
    "0#-1#-20##",
    "1#/0#/##",
    "19##-20##",
    "19## - 19##",
    "19## 19## 20##",
    "20##-0#-1# 1#",
    "20##0#1#",
    "1#:3#:2#",
    "#:##:##",
    "**:**:**:**:**:**",
    "%.######",
    "%####.##",
    "%#.###.###",
    "% ### ###",
    "%##-%##",
    "%# ## ## #",
    "# # # # # #",
    "%#.#.#####",
    "9##.8##.7##.6##",
    "978-#-###-#####-#",
    "978##########",
    "1#########",
    "1############",
    "%######",
    "9###############",
    "1#################",
    "4###############",
    "8###-####-####",
    "~ at ~.~",
    "~ at ~ dot ~",
    "~ at #.##",
    "~ @ #.##",
)
# Context keywords that precede each PII kind or non-PII numbers, and units that follow amounts.
PII_PREFIXES = {
    "email": ("Email:", "write to", "contact", "mail it to", "correo", "courriel :"),
    "ip": ("IP", "client address", "server:", "login from", "host"),
    "card": ("card number", "Visa", "credit card:", "Karte", "carte", "tarjeta"),
    "phone": (
        "Tel.",
        "call me on",
        "phone:",
        "mobile",
        "Fax",
        "phone number is",
        "teléfono",
    ),
}
NON_PII_PREFIXES = (
    "order",
    "invoice no.",
    "serial",
    "ISBN",
    "ref:",
    "tracking number",
    "id",
)
AMOUNT_UNITS = ("USD", "€", "km", "bytes", "people", "units")

SCHEMA = "text string, spans array<struct<kind: string, start: int, end: int>>"


def generate_annotated_examples(
    spark: SparkSession, num_examples: int = 6000, seed: int = 0
) -> DataFrame:
    """Generate rows of `text` containing one value each, annotated in `spans` if it is PII."""
    rng = Random(seed)
    return literal_frame(
        spark, (_generate_example(rng) for _ in range(num_examples)), SCHEMA
    )


def _generate_example(rng: Random) -> tuple[str, list[tuple[str, int, int]]]:
    templates = rng.choice((PII_TEMPLATES, PII_TEMPLATES, AMBIGUOUS_TEMPLATES))
    kind = rng.choice(list(templates))
    if is_pii := rng.random() < 0.5:
        template, unit = rng.choice(templates[kind]), "~"
        has_keyword = templates is AMBIGUOUS_TEMPLATES or rng.random() < 0.3
        prefix = rng.choice(PII_PREFIXES[kind]) if has_keyword else "~"
    else:
        template = rng.choice(
            AMBIGUOUS_TEMPLATES[kind]
            if templates is AMBIGUOUS_TEMPLATES
            else NON_PII_TEMPLATES
        )
        misleading_prefixes = (
            () if templates is AMBIGUOUS_TEMPLATES else PII_PREFIXES[kind]
        )
        prefix = rng.choice(("~", rng.choice(NON_PII_PREFIXES + misleading_prefixes)))
        unit = rng.choice(("~", "~", rng.choice(AMOUNT_UNITS)))
    before = _fill_template(f"~ ~ {prefix} ", rng)
    value = _fill_template(template, rng)
    spans = [(kind, len(before), len(before) + len(value))] if is_pii else []
    return before + value + _fill_template(f" {unit} ~.", rng), spans


def _fill_template(template: str, rng: Random) -> str:
    result = ""
    generators = {
        "#": lambda: rng.choice(string.digits),
        "%": lambda: rng.choice(string.digits[2:]),
        "!": lambda: _luhn_check_digit(result),
        "^": lambda: str(rng.randrange(256)),
        "*": lambda: rng.choice(string.hexdigits[:16]),
        "~": lambda: "".join(rng.choices(string.ascii_lowercase, k=rng.randint(2, 9))),
    }
    for char in template:
        result += generators[char]() if char in generators else char
    return result


def _luhn_check_digit(number: str) -> str:
    digits = [int(char) for char in reversed(number) if char.isdigit()]
    doubled_sum = sum(sum(divmod(2 * digit, 10)) for digit in digits[::2])
    return str(-(doubled_sum + sum(digits[1::2])) % 10)
