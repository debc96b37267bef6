"""Proposing and describing spans that may be personal data, in built-in functions only.

Rules find the forms that are certain. Generators cast a wider net, overlap freely, and leave the
decision to a model. Every pattern runs in linear time and constant stack: repeats are possessive
or bounded, and a match is tried only where a run of its characters begins.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    coalesce,
    concat,
    forall,
    least,
    length,
    lit,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    reverse,
    size,
    split,
    struct,
    substring,
    transform,
    translate,
    when,
)

from termwise.llm.spans import let, prefix_scan

PII_KINDS = ("email", "ip", "card", "phone")
CONTEXT_CHARS = 32
MAX_FEATURE_VALUE = 64

# Words that announce each kind, words that announce other numbers, and units that follow amounts.
PII_CONTEXT_PATTERNS = {
    "email": "e-?mail|mail|write|contact|reach|correo|courriel",
    "ip": "ip|ipv4|ipv6|host|server|client|address|login",
    "card": "card|visa|mastercard|amex|credit|debit|carte|karte|tarjeta",
    "phone": "call|phone|telephone|tel|mobile|cell|fax|dial|telefon|teléfono|téléphone",
}
NON_PII_CONTEXT_PATTERN = (
    "order|invoice|serial|isbn|version|build|ref|tracking|part|ticket|total|price|id"
)
UNIT_PATTERN = r"%|€|\$|(?:usd|eur|dollars|euros|km|kg|ms|bytes|people|units|times)\b"
# The most common last labels of a domain name.
TLD_PATTERN = "com|org|net|edu|gov|io|info|de|fr|es|uk"

_LOCAL = "[A-Za-z0-9._%+-]"
_LABEL = "[A-Za-z0-9-]"
_NUMBER_START = r"(?<![\w+])(?<![0-9][.,/-])"
_NUMBER_END = r"(?!\w|[.,/-][0-9])"


@dataclass(frozen=True)
class PiiPattern:
    """A pattern for one kind. Every match holds a `clue`, so texts without one are not scanned."""

    kind: str
    clue: str
    pattern: str
    valid: Callable[[Column], Column] = lambda match: lit(True)


def extract_digits(text: Column) -> Column:
    return regexp_replace(text, "[^0-9]+", "")


def passes_luhn(match: Column, fewest: int, most: int) -> Column:
    """Whether a match has so many digits, and the last of them is their Luhn check digit."""

    def worth(digit: Column, place: Column) -> Column:
        doubled = translate(digit, "0123456789", "0246813579")
        return when(place % 2 == 1, doubled).otherwise(digit).cast("int")

    def check(digits: Column) -> Column:
        worths = transform(split(reverse(digits), ""), worth)
        total = aggregate(worths, lit(0), lambda a, b: a + b)
        return when(length(digits).between(fewest, most), total % 10 == 0).otherwise(
            False
        )

    return let(extract_digits(match), check)


def _has_valid_octets(match: Column) -> Column:
    parts = split(match, "[^0-9]+")
    return forall(parts, lambda part: coalesce(part.try_cast("int") <= 255, lit(False)))


def _build_obfuscation_pattern(word: str, sign: str) -> str:
    return rf"(?: ?[\[({{<](?i:{word})[\])}}>] ?| (?i:{word}) |{sign})"


RULE_PATTERNS = (
    PiiPattern(
        "email", "@", rf"(?:\G|(?<!{_LOCAL})){_LOCAL}++@{_LABEL}++(?:\.{_LABEL}++)++"
    ),
    PiiPattern(
        "ip",
        "[0-9]",
        r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
        _has_valid_octets,
    ),
    PiiPattern(
        "card",
        "[0-9]",
        "[0-9](?:[ -]?[0-9])++",
        lambda match: passes_luhn(match, 16, 19),
    ),
    PiiPattern(
        "phone",
        "[0-9]",
        r"\+[0-9][ ().0-9-]+[0-9]",
        lambda match: length(extract_digits(match)).between(8, 15),
    ),
)
_AT = _build_obfuscation_pattern("at", " ?@ ?")
_DOT = _build_obfuscation_pattern("dot", r"\.")
CANDIDATE_PATTERNS = (
    PiiPattern(
        "email",
        r"@|[aA][tT][ \])}>]",
        rf"(?<!{_LOCAL}){_LOCAL}++{_AT}{_LABEL}++(?:{_DOT}{_LABEL}++)++",
    ),
    PiiPattern(
        "ip",
        "[0-9]",
        rf"{_NUMBER_START}[0-9]{{1,3}}(?:(?:\[\.]|{_DOT})[0-9]{{1,3}}){{3}}(?!\w)",
    ),
    PiiPattern(
        "ip", ":", r"(?<![\w:])(?:\p{XDigit}{0,4}:){2,7}\p{XDigit}{1,4}(?![\w:])"
    ),
    PiiPattern(
        "card",
        "[0-9]",
        rf"{_NUMBER_START}(?:[0-9]{{13,19}}|[0-9]{{4}}(?:[ .-][0-9]{{4,6}}){{2,3}}){_NUMBER_END}",
    ),
    PiiPattern(
        "phone",
        "[0-9]",
        rf"{_NUMBER_START}[+(]?[0-9][0-9 ()./-]{{5,18}}[0-9]{_NUMBER_END}",
    ),
    PiiPattern(
        "phone",
        "[0-9]",
        rf"{_NUMBER_START}(?:\+1 ?)?(?:\([0-9]{{3}}\) ?|[0-9]{{3}}[ .-])[0-9]{{3}}[ .-][0-9]{{4}}"
        + _NUMBER_END,
    ),
)
PREFILTER_PATTERNS = tuple(
    dict.fromkeys(finder.clue for finder in RULE_PATTERNS + CANDIDATE_PATTERNS)
)


def evaluate_prefilters(text: Column) -> Column:
    """For each of the `CLUES`, whether a text holds it."""
    return array(*(text.rlike(clue) for clue in PREFILTER_PATTERNS))


def find_rule_spans(text: Column, clues: Column) -> Column:
    """`kind`, `start` and `end` of the valid leftmost, non-overlapping matches of each rule."""

    def valid_matches(rule: PiiPattern) -> Column:
        valid = F.filter(
            _find_matches(text, clues, rule), lambda found: rule.valid(found["match"])
        )
        return transform(
            valid, lambda found: found.dropFields("match", "before", "after")
        )

    return concat(*map(valid_matches, RULE_PATTERNS))


def candidates(text: Column, clues: Column) -> Column:
    """`kind`, `start`, `end` and `features` of everything that the generators propose."""

    def described(found: Column) -> Column:
        return found.withField("features", _extract_features(found)).dropFields(
            "match", "before", "after"
        )

    return transform(
        concat(*(_find_matches(text, clues, own) for own in CANDIDATE_PATTERNS)),
        described,
    )


def _find_matches(text: Column, clues: Column, finder: PiiPattern) -> Column:
    """Each match with its place in code points, and the text between it and its neighbours."""

    def located(matches: Column, gaps: Column) -> Column:
        def found(end: Column, i: Column) -> Column:
            return struct(
                lit(finder.kind).alias("kind"),
                (end - length(matches[i])).alias("start"),
                end.alias("end"),
                matches[i].alias("match"),
                substring(gaps[i], -CONTEXT_CHARS, CONTEXT_CHARS).alias("before"),
                substring(gaps[i + 1], 1, CONTEXT_CHARS).alias("after"),
            )

        strides = transform(matches, lambda match, i: length(gaps[i]) + length(match))
        return transform(prefix_scan(strides, lambda a, b: a + b), found)

    def if_any(matches: Column) -> Column:
        gaps = split(text, finder.pattern)
        return when(size(matches) > 0, let(gaps, lambda own: located(matches, own)))

    matches = let(regexp_extract_all(text, lit(finder.pattern), 0), if_any)
    return coalesce(
        when(clues[PREFILTER_PATTERNS.index(finder.clue)], matches), array()
    )


def _extract_features(found: Column) -> Column:
    """Small natural numbers that describe a match's format and its context."""
    match = found["match"]
    before = found["before"]
    after = found["after"]

    def count(characters: str) -> Column:
        return length(regexp_replace(match, f"[^{characters}]+", ""))

    def announced(cues: str) -> Column:
        return before.rlike(rf"(?iu)\b(?:{cues})\b\W*(?:\w+\W+){{0,2}}$")

    kinds = [found["kind"] == kind for kind in PII_KINDS]
    form = [
        length(match),
        *map(count, ("0-9", "A-Za-z", ".", " ", r"\-", "/", ":", "@", r"\[({<")),
        size(regexp_extract_all(match, lit("[0-9]+"), 0)),
        length(regexp_extract(match, "[0-9]+", 0)),
        length(regexp_extract(reverse(match), "[0-9]+", 0)),
        coalesce(regexp_extract(match, "[0-9]", 0).try_cast("int"), lit(0)),
        match.startswith("+"),
        match.contains("::"),
        match.rlike(r"(?i)\Wdot\W"),
        match.rlike(rf"(?i)\W(?:{TLD_PATTERN})$"),
        match.rlike(r"^(?:19|20)[0-9]{2}\b|\b[0-9]{2}\W(?:19|20)[0-9]{2}$"),
        passes_luhn(match, 13, 19),
        _has_valid_octets(match),
    ]
    context = [
        coalesce(
            *(
                when(own, announced(PII_CONTEXT_PATTERNS[kind]))
                for own, kind in zip(kinds, PII_KINDS)
            )
        ),
        announced(NON_PII_CONTEXT_PATTERN),
        after.rlike(f"(?i)^ ?(?:{UNIT_PATTERN})"),
    ]
    features = array(*(feature.cast("int") for feature in kinds + form + context))
    return transform(features, lambda feature: least(feature, lit(MAX_FEATURE_VALUE)))
