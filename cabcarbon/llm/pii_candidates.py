"""Column expressions that generate candidate PII spans and extract their features.

A span has a ``kind``, a ``start`` and an exclusive ``end``, as zero-based code point offsets.
Patterns use possessive quantifiers and match only from the start of a run of their characters, so
they run in linear time and do not overflow the stack on long texts.
"""

from collections.abc import Callable, Sequence
from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql import functions as F

CONTEXT_CHARS = 32


class CandidateGenerator(NamedTuple):
    """A regex applied only to texts containing one of ``signs``, or a digit if none are given."""

    kind: str
    pattern: str
    signs: Sequence[str] = ()


_LOCAL_PART = "[A-Za-z0-9._%+-]"
_DOMAIN_LABEL = "[A-Za-z0-9-]++"

# High-precision patterns: any match that passes ``is_valid`` is treated as PII.
STRICT_GENERATORS = (
    CandidateGenerator(
        "email",
        rf"(?:\G|(?<!{_LOCAL_PART})){_LOCAL_PART}++@{_DOMAIN_LABEL}(?:\.{_DOMAIN_LABEL})++",
        "@",
    ),
    CandidateGenerator("ip", r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++"),
    CandidateGenerator("card", r"[0-9](?:[\x20-]?[0-9])++"),
    CandidateGenerator("phone", r"\+[0-9][\x20().0-9-]+[0-9]", "+"),
)

# High-recall patterns that overlap each other and the strict ones. A model filters false positives.
LOOSE_GENERATORS = (
    CandidateGenerator(
        "email",
        rf"(?<!{_LOCAL_PART}){_LOCAL_PART}++(?: ?[\[(]at[\])] ?| @ ){_DOMAIN_LABEL}"
        rf"(?:(?:\.| ?[\[(]dot[\])] ?){_DOMAIN_LABEL})++",
        ("[at]", "(at)", " @ "),
    ),
    CandidateGenerator(
        "ip", r"(?<![\w:])(?:[0-9A-Fa-f]{0,4}:){2,7}[0-9A-Fa-f]{1,4}(?![\w:])", ":"
    ),
    CandidateGenerator(
        "card",
        r"(?<![0-9])[0-9]{4}(?:(?:[ .-]?[0-9]{4}){3}|[ .-]?[0-9]{6}[ .-]?[0-9]{5})(?![0-9])",
    ),
    CandidateGenerator(
        "phone",
        r"(?=[0-9+(])(?<![0-9])(?:\+[0-9]{1,3}[ .-]?)?(?:\([0-9]{2,4}\)|[0-9]{2,4})"
        r"[ ./-]?[0-9]{3,4}[ .-]?[0-9]{3,4}(?![0-9])",
    ),
    CandidateGenerator(
        "national_id", r"(?<![0-9])[0-9]{3}[ -]?[0-9]{2}[ -]?[0-9]{4}(?![0-9])"
    ),
    CandidateGenerator(
        "account",
        r"(?<![A-Z0-9])[A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]{4}){3,7}(?: ?[0-9]{1,3})?(?![A-Z0-9])",
    ),
    CandidateGenerator("secret", r"(?<![\w+/-])(?=[A-Za-z_+/-]*+[0-9])[\w+/-]{20,}+"),
)

# Keywords that indicate the kind of value that follows them.
CONTEXT_KEYWORDS = {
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
    "card": ("card", "visa", "mastercard", "amex", "karte", "carte", "tarjeta"),
    "national_id": ("ssn", "social security", "taxpayer", "passport"),
    "account": ("iban", "account", "konto", "compte", "cuenta"),
    "secret": ("token", "secret", "key", "password", "bearer", "passwort"),
    "harmless": (
        "order",
        "invoice",
        "isbn",
        "serial",
        "version",
        "commit",
        "checksum",
        "tracking",
        "part",
        "total",
    ),
}

# Character classes whose counts in a candidate are used as features.
_COUNTED_CHAR_CLASSES = (
    "0-9",
    "a-z",
    "A-Z",
    "g-zG-Z",
    " ",
    r"\-",
    ".",
    ":",
    "()",
    "+",
    "/",
    "_",
)


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once even if lambdas in ``body`` reuse it."""
    return F.transform(F.array(value), lambda bound: body(bound))[0]


def prefix_scan(values: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """Compute an inclusive prefix scan of ``values`` with ``combine`` in O(log n) passes."""

    def scan_step(acc: Column, step: Column) -> Column:
        stride = F.pow(2, step).cast("int")
        return F.transform(
            acc,
            lambda x, i: F.when(
                i >= stride, combine(F.get(acc, i - stride), x)
            ).otherwise(x),
        )

    def scan(array: Column) -> Column:
        return F.aggregate(
            F.sequence(F.lit(0), F.log2(F.size(array) + 1).cast("int")),
            array,
            scan_step,
        )

    return let(values, scan)


def find_candidate_spans(
    text: Column, has_digit: Column, generators: Sequence[CandidateGenerator]
) -> Column:
    """Return each generator's leftmost non-overlapping matches as an array of spans.

    Each span also includes its ``generator`` index, the matched ``value``, and the context
    ``before`` and ``after`` it, truncated at the adjacent match.
    """
    match_cols = []
    for generator_id, generator in enumerate(generators):
        prefilters = [text.contains(substring) for substring in generator.signs]
        may_match = (
            F.array_contains(F.array(*prefilters), True) if prefilters else has_digit
        )
        match_cols.append(F.when(may_match, _matches(text, generator_id, generator)))
    return F.flatten(
        F.transform(F.array_compact(F.array(*match_cols)), _with_match_offsets)
    )


def _matches(text: Column, generator_id: int, generator: CandidateGenerator) -> Column:
    def with_gaps(values: Column) -> Column:
        gaps = F.split(text, generator.pattern)
        fields = {
            "generator": F.lit(generator_id),
            "kind": F.lit(generator.kind),
            "values": values,
            "gaps": gaps,
        }
        return F.when(F.size(values) > 0, _named_struct(**fields))

    return let(F.regexp_extract_all(text, F.lit(generator.pattern), 0), with_gaps)


def _with_match_offsets(matches: Column) -> Column:
    """Compute match offsets from the cumulative lengths of matches and the gaps between them."""
    values, gaps = matches["values"], matches["gaps"]
    segment_lengths = F.transform(
        values, lambda value, i: F.length(gaps[i]) + F.length(value)
    )
    return F.transform(
        prefix_scan(segment_lengths, lambda acc, x: acc + x),
        lambda end, i: _named_struct(
            start=end - F.length(values[i]),
            generator=matches["generator"],
            end=end,
            kind=matches["kind"],
            value=values[i],
            before=F.right(gaps[i], F.lit(CONTEXT_CHARS)),
            after=F.left(gaps[i + 1], F.lit(CONTEXT_CHARS)),
        ),
    )


def _named_struct(**fields: Column) -> Column:
    return F.struct(*(value.alias(name) for name, value in fields.items()))


def _extract_digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def passes_luhn(digits: Column) -> Column:
    # Doubling a digit and summing the result's digits is a fixed mapping, so translate() suffices.
    terms = F.transform(
        F.split(F.reverse(digits), ""),
        lambda digit, i: F.when(
            i % 2 == 1, F.translate(digit, "0123456789", "0246813579")
        ).otherwise(digit),
    )
    return (
        F.aggregate(
            terms, F.lit(0), lambda total, term: total + F.ascii(term) - ord("0")
        )
        % 10
        == 0
    )


def _is_card_number(value: Column) -> Column:
    return let(
        _extract_digits(value),
        lambda digits: F.length(digits).between(12, 19) & passes_luhn(digits),
    )


def is_valid(span: Column) -> Column:
    """Validate a strict match by its IPv4 octets, card Luhn checksum or phone number length."""
    kind, value = span["kind"], span["value"]
    octet_regex = r"^0*(25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])$"
    return (
        F.when(
            kind == "ip",
            F.forall(F.split(value, r"\."), lambda part: part.rlike(octet_regex)),
        )
        .when(kind == "card", _is_card_number(value))
        .when(kind == "phone", F.length(_extract_digits(value)).between(9, 15))
        .otherwise(True)
    )


def features(span: Column) -> Column:
    """Return the format and context features of a loose match as an array of small integers."""
    value = span["value"]
    before = span["before"]
    after = span["after"]
    feature_cols = [
        *(span["generator"] == i for i in range(len(LOOSE_GENERATORS))),
        F.length(value),
        *(
            F.regexp_count(value, F.lit(f"[{char_class}]"))
            for char_class in _COUNTED_CHAR_CLASSES
        ),
        *(
            F.length(F.regexp_extract(text, "[0-9]+", 0))
            for text in (value, F.reverse(value))
        ),
        _is_card_number(value),
        value.contains("::"),
        value.rlike("^(?:[A-Z]{4}|[a-z]{2,4}[_-])"),
        value.rlike("[A-Za-z]{2}$"),
        before.rlike(r"(?:[A-Za-z0-9_/]|[0-9][.,-])\z"),
        before.rlike(r"[=:] ?[\"']?\z"),
        after.rlike(r"^(?:[A-Za-z0-9_/]|[.,-][0-9])"),
        *(
            before.rlike(rf"(?iu)(?<!\p{{L}})(?:{'|'.join(keywords)})(?!\p{{L}})")
            for keywords in CONTEXT_KEYWORDS.values()
        ),
    ]
    return F.array(
        *(F.least(feature.cast("int"), F.lit(63)) for feature in feature_cols)
    )
