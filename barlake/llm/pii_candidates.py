"""Generate candidate PII spans and extract their format and context features.

The patterns are tuned for recall, so spans may overlap. Every pattern runs in linear time and
constant stack space on any input: quantifiers are possessive or bounded, and matching only begins
at the start of a character run.
"""

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from barlake.llm.documents import make_temp_column_names, text_or_empty
from barlake.llm.expressions import let, prefix_scan

KINDS = ["email", "ip", "card", "phone"]


class CandidatePattern(NamedTuple):
    """A regex for one PII kind, applied only to texts that match the ``trigger`` prefilter.

    A ``base`` pattern match that passes validation for its kind is always treated as PII.
    """

    kind: str
    trigger: str
    pattern: str
    base: bool = False


_DIGIT = "[0-9]"
_MAILBOX = r"(?:(?<![A-Za-z0-9._%+-])|\G)[A-Za-z0-9._%+-]++"
_DOMAIN_LABEL = "[A-Za-z0-9-]++"
_OBFUSCATED_AT = r"(?i: ?[\[(]at[\])] ?| at | @ )"
_OBFUSCATED_DOT = r"(?i: ?[\[(]dot[\])] ?| dot |\.)"
GENERATORS = (
    CandidatePattern(
        "email", "@", rf"{_MAILBOX}@{_DOMAIN_LABEL}(?:\.{_DOMAIN_LABEL})++", base=True
    ),
    CandidatePattern("ip", _DIGIT, r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}", base=True),
    CandidatePattern("card", _DIGIT, r"[0-9](?:[ -]?[0-9])++", base=True),
    CandidatePattern("phone", _DIGIT, r"\+[0-9][ ().0-9-]+[0-9]", base=True),
    CandidatePattern(
        "email",
        r"(?i)[\[( ](?:dot[\]) ]|at[\])]|@ )",
        rf"{_MAILBOX}{_OBFUSCATED_AT}{_DOMAIN_LABEL}(?:{_OBFUSCATED_DOT}{_DOMAIN_LABEL})++",
    ),
    CandidatePattern(
        "ip", _DIGIT, r"(?<![\w:])(?:\p{XDigit}{0,4}:){2,7}\p{XDigit}{1,4}(?![\w:])"
    ),
    CandidatePattern("card", _DIGIT, r"(?<![0-9])[0-9]{13,19}(?![0-9])"),
    CandidatePattern(
        "card",
        _DIGIT,
        r"(?<![0-9-])[0-9]{4}([ .-])[0-9]{4,6}\1[0-9]{4,5}(?:\1[0-9]{4})?(?![0-9])",
    ),
    CandidatePattern(
        "phone",
        _DIGIT,
        r"(?:\+|(?<![0-9])00)[1-9][0-9]{0,2}[ .-]?(?:\([0-9]{1,4}\)[ .-]?)?[0-9]{1,12}"
        r"(?:([ .-])[0-9]{2,8}(?:\1[0-9]{2,8}){0,3})?(?![0-9])",
    ),
    CandidatePattern(
        "phone",
        _DIGIT,
        r"(?<![0-9])(?:\([0-9]{2,5}\) ?|[0-9]{2,5}[ .-])"
        r"[0-9]{2,4}([ .-])[0-9]{2,4}(?:\1[0-9]{2}){0,2}(?![0-9])",
    ),
)

# Context keywords that precede PII or non-PII numbers, and units that follow non-PII numbers.
_PII_KEYWORDS = {
    "email": "e-?mail|write|contact",
    "ip": "ip|host|server|address|client",
    "card": "card|visa|mastercard|amex|karte|carte|tarjeta",
    "phone": "call|phone|tel|fax|mobile|telefon|téléphone|teléfono",
}
_NON_PII_KEYWORDS = (
    "order|invoice|isbn|serial|tracking|ref|id|version|build|section|part|years?|total"
)
_UNITS = "eur|usd|gbp|units|bytes|ms|km|kg"
_CONTEXT_CHARS = 32
_MAX_FEATURE_VALUE = 63


def with_candidates(docs: DataFrame, output_col: str) -> DataFrame:
    """Add an array of (``kind``, ``start``, ``end``, ``base``, ``features``) as ``output_col``.

    ``kind`` is an index into ``KINDS``. Offsets are in code points, and ``end`` is exclusive.
    """
    text = text_or_empty()
    triggers = sorted({generator.trigger for generator in GENERATORS})
    flags = dict(
        zip(
            triggers,
            make_temp_column_names(
                docs, *(f"trigger{n}" for n in range(len(triggers)))
            ),
        )
    )
    flagged = docs.withColumns(
        {flag: text.rlike(trigger) for trigger, flag in flags.items()}
    )

    def find_matches(index: int, generator: CandidatePattern) -> Column:
        found = F.struct(
            F.lit(index).alias("number"),
            F.lit(KINDS.index(generator.kind)).alias("kind"),
            F.lit(generator.base).alias("base"),
            F.regexp_extract_all(text, F.lit(generator.pattern), 0).alias("matches"),
            F.split(text, generator.pattern).alias("gaps"),
        )
        return F.when(
            F.col(flags[generator.trigger]) & text.rlike(generator.pattern), found
        )

    results = F.array_compact(
        F.array(*(find_matches(*args) for args in enumerate(GENERATORS)))
    )
    candidates = F.flatten(F.transform(results, _build_candidates))
    return flagged.withColumn(output_col, candidates).drop(*flags.values())


def _build_candidates(found: Column) -> Column:
    """Build a candidate per match, with offsets from a prefix sum of match and gap lengths."""
    matches, gaps = found["matches"], found["gaps"]

    def build_candidate(value: Column, index: Column, end: Column) -> Column:
        is_valid = _passes_validation(found["kind"], value)
        before = F.lower(F.right(gaps[index], F.lit(_CONTEXT_CHARS)))
        after = F.lower(F.left(gaps[index + 1], F.lit(_CONTEXT_CHARS)))
        features = F.concat(
            _clipped_feature_array(
                found["number"], found["kind"], is_valid, *_format_features(value)
            ),
            let(
                F.array(before, after),
                lambda context: _context_features(found["kind"], context),
            ),
        )
        return F.struct(
            found["kind"].alias("kind"),
            (end - F.length(value)).alias("start"),
            end.alias("end"),
            (found["base"] & is_valid).alias("base"),
            features.alias("features"),
        )

    lengths = F.transform(
        matches, lambda value, index: F.length(gaps[index]) + F.length(value)
    )
    return let(
        prefix_scan(lengths, lambda a, b: a + b),
        lambda ends: F.transform(
            matches, lambda value, i: build_candidate(value, i, ends[i])
        ),
    )


def _passes_validation(kind: Column, value: Column) -> Column:
    digits = F.regexp_replace(value, "[^0-9]", "")
    octet = "0*(?:25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])"
    checks = {
        "email": value.contains("@"),
        "ip": value.rlike(rf"^{octet}(?:\.{octet}){{3}}$"),
        "card": F.when(
            F.length(digits).between(13, 19), _passes_luhn(digits)
        ).otherwise(False),
        "phone": F.length(digits).between(9, 15),
    }
    return F.array(*(checks[name] for name in KINDS))[kind]


def _passes_luhn(digits: Column) -> Column:
    def weight_digit(digit: Column, index: Column) -> Column:
        product = digit.cast("int") * (index % 2 + 1)
        return F.when(product > 9, product - 9).otherwise(product)

    terms = F.transform(F.split(F.reverse(digits), ""), weight_digit)
    return F.aggregate(terms, F.lit(0), lambda total, term: total + term) % 10 == 0


def _format_features(value: Column) -> list[Column]:
    group_lengths = F.transform(
        F.split(value, "[^0-9]+"), lambda group: F.length(group)
    )
    return [
        F.length(value),
        F.array_max(group_lengths),
        group_lengths[0],
        F.element_at(group_lengths, -1),
        F.instr(F.lit("0123456789+("), F.left(value, F.lit(1))),
        *(
            F.regexp_count(value, F.lit(pattern))
            for pattern in (
                "[0-9]",
                "[0-9]+",
                "[A-Za-z]",
                " ",
                "-",
                r"\.",
                ":",
                r"[\[(]",
                "::",
            )
        ),
        value.rlike(r"(?:^|[ .-])(?:19|20)[0-9]{2}(?:$|[ .-])"),
        value.rlike(r"(?i)\W(?:com|org|net|edu|gov|info|[a-z]{2})$"),
    ]


def _context_features(kind: Column, context: Column) -> Column:
    before, after = context[0], context[1]

    def is_preceded_by(keywords: str) -> Column:
        return before.rlike(rf"\b(?:{keywords})\b\W*(?:\p{{L}}+\W+){{0,2}}\z")

    return _clipped_feature_array(
        F.array(*(is_preceded_by(_PII_KEYWORDS[name]) for name in KINDS))[kind],
        is_preceded_by(_NON_PII_KEYWORDS),
        before.rlike(r"(?:\w[.:/-]?|\+)\z"),
        before.rlike(r"[0-9)] \z"),
        before.rlike(r"\+[0-9]{1,3} \z"),
        after.rlike(r"^[.:/-]?\w"),
        after.rlike("^ [0-9]"),
        after.rlike(rf"^ ?(?:{_UNITS})\b"),
    )


def _clipped_feature_array(*features: Column) -> Column:
    return F.array(
        *(F.least(value.cast("int"), F.lit(_MAX_FEATURE_VALUE)) for value in features)
    )
