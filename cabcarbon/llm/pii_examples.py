"""Synthetic PII training data for an unlabelled corpus, made by inserting fake values in its text.

All values are randomly generated from format templates and are not real personal data.
"""

import json
import string

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cabcarbon.llm.pii_candidates import CONTEXT_CHARS, CONTEXT_KEYWORDS
from cabcarbon.llm.steps import text_or_empty

# Characters that each format placeholder can expand to.
PLACEHOLDER_ALPHABETS = {
    "#": string.digits,
    "%": "0123456789abcdef",
    "~": string.ascii_lowercase,
    "^": string.ascii_uppercase,
    "!": string.ascii_uppercase + string.digits,
    "*": string.ascii_letters + string.digits,
}

# Formats that are PII unless a context keyword marks them as harmless.
UNAMBIGUOUS_FORMATS = {
    "email": (
        "~~~~~ [at] ~~~~~~ [dot] ~~~",
        "~~~.~~~~##(at)~~~~~.~~",
        "~~~~~~ @ ~~~~.~~~~~~~.~~~",
    ),
    "ip": (
        "2001:%%%%:%%%%:%%%%:%%%%:%%%%:%%%%:%%%%",
        "2001:%%%::%%%%:%%%",
        "fe80::%%%%:%%%%:%%%%",
    ),
    "card": (
        "#### #### #### ####",
        "####-####-####-####",
        "####.####.####.####",
        "#### ###### #####",
    ),
    "phone": (
        "(###) ###-####",
        "###-###-####",
        "###.###.####",
        "+# (###) ###-####",
        "+## ## #### ####",
        "0##/#######",
    ),
    "national_id": ("###-##-####",),
    "account": (
        "^^## #### #### #### #### ##",
        "^^##^^^^##############",
        "^^####################",
    ),
    "secret": (
        "^^^^!!!!!!!#!!!!!!!!",
        "~~~_*****************#******************",
        "~~-***********#************",
    ),
}

# Formats that are PII only when preceded by a context keyword of the same kind.
AMBIGUOUS_FORMATS = {
    "card": ("#" * 16, "#" * 15),
    "phone": ("#" * 10, "### ### ###", "#### #### ###", "#" * 8),
    "national_id": ("#" * 9, "### ## ####"),
    "secret": (
        "%" * 40,
        "%" * 32,
        "%" * 64,
        "*" * 24,
        "*" * 40,
        "%%%%%%%%-%%%%-%%%%-%%%%-%%%%%%%%%%%%",
    ),
}

# Hard negatives: times, amounts, ISBNs, years, paths and other look-alikes that are never PII.
NON_PII_FORMATS = (
    "##:##:##",
    "#:##:##",
    "##.###.###",
    "###.###.###",
    "#.#########",
    "978-#-###-#####-#",
    "978##########",
    "19##-20##",
    "20######-######",
    "~~~~~/~~~~~~/20##/~~~~~~~~",
    "~~~~~~-~~~~~~~-~~~~~-##",
    "## @ #.##",
    "#" * 24,
    "~~~~~~~~~~~~~~~~~~~~~~#",
)

# Pairs of (separator between keyword and value, terminator after the value).
VALUE_DELIMITERS = (
    (" ", ""),
    (": ", ""),
    (" is ", "."),
    (" number ", ","),
    (' = "', '"'),
    ("=", ""),
)


def generate_synthetic_examples(
    docs: DataFrame, passages: int = 500, per_passage: int = 12, seed: int = 0
) -> DataFrame:
    """Generate short texts with one synthetic value each, annotated in ``spans`` if it is PII.

    The surrounding context is sampled from at most ``passages`` documents, with digits removed.
    """
    text_hash = F.xxhash64(F.lit(seed), text_or_empty())
    start_pos = (
        F.pmod(
            text_hash,
            F.greatest(F.length(text_or_empty()) - 2 * CONTEXT_CHARS, F.lit(1)),
        ).cast("int")
        + 1
    )
    excerpts_df = docs.select(
        text_hash.alias("lot"),
        F.substring(text_or_empty(), start_pos, 2 * CONTEXT_CHARS).alias("prose"),
    )
    # Pad with numbered empty passages so that a small corpus still fills every bucket.
    padding_df = docs.sparkSession.range(0, passages, numPartitions=1).select(
        F.col("id").alias("lot"), F.lit("").alias("prose")
    )
    passages_df = (
        excerpts_df.union(padding_df)
        .groupBy(F.pmod("lot", F.lit(passages)).alias("passage"))
        .agg(F.max_by("prose", F.struct(F.col("prose") != "", "lot")).alias("prose"))
    )
    numbered_df = passages_df.select(
        F.regexp_replace("prose", "[0-9@]", "").alias("prose"),
        F.explode(
            F.sequence(
                F.col("passage") * per_passage, (F.col("passage") + 1) * per_passage - 1
            )
        ).alias("number"),
    )

    def choose_by_hash(options: Column, *salts: Column | str) -> Column:
        choice_hash = F.xxhash64(F.lit(seed), "number", *map(F.lit, salts))
        return F.get(options, F.pmod(choice_hash, F.size(options)).cast("int"))

    alphabets = _json_literal(
        {
            placeholder: list(chars)
            for placeholder, chars in PLACEHOLDER_ALPHABETS.items()
        },
        "map<string, array<string>>",
    )
    templates = _json_literal(
        _build_example_templates(),
        "array<struct<kind: string, format: string, cues: array<string>>>",
    )
    templated_df = numbered_df.withColumns(
        {
            "case": choose_by_hash(templates, "case"),
            "joint": choose_by_hash(
                _json_literal(VALUE_DELIMITERS, "array<array<string>>"), "joint"
            ),
        }
    )
    characters = F.transform(
        F.split("case.format", ""),
        lambda char, i: F.coalesce(
            choose_by_hash(F.try_element_at(alphabets, char), i), char
        ),
    )
    prefix = F.concat(
        F.left("prose", F.lit(CONTEXT_CHARS)),
        F.lit(" "),
        choose_by_hash(F.col("case.cues"), "cue"),
        F.col("joint")[0],
    )
    examples_df = templated_df.withColumns(
        {"lead": prefix, "value": F.array_join(characters, "")}
    )
    start = F.length("lead")
    span = F.struct(
        start.alias("start"),
        (start + F.length("value")).alias("end"),
        F.col("case.kind").alias("kind"),
    )
    return examples_df.select(
        F.concat(
            "lead",
            "value",
            F.col("joint")[1],
            F.lit(" "),
            F.substr("prose", F.lit(CONTEXT_CHARS + 1)),
        ).alias("text"),
        F.filter(F.array(span), lambda s: s["kind"].isNotNull()).alias("spans"),
    )


def _json_literal(value, schema: str) -> Column:
    return F.from_json(F.lit(json.dumps(value)), schema)


def _build_example_templates() -> list[dict]:
    """Pair formats with context keywords, and label each pair with its PII ``kind`` or None."""
    templates = [
        (None, fmt, keywords)
        for fmt in NON_PII_FORMATS
        for keywords in ([""], CONTEXT_KEYWORDS["harmless"])
    ]
    for kind, formats in UNAMBIGUOUS_FORMATS.items():
        templates += [
            (kind, fmt, keywords)
            for fmt in formats
            for keywords in ([""], CONTEXT_KEYWORDS.get(kind, [""]))
        ]
        if kind in ("card", "phone", "national_id"):
            templates += [
                (None, fmt, CONTEXT_KEYWORDS["harmless"])
                for fmt in formats
                if fmt[0] == "#"
            ]
    for kind, formats in AMBIGUOUS_FORMATS.items():
        templates += [(kind, fmt, CONTEXT_KEYWORDS[kind]) for fmt in formats]
        templates += [
            (None, fmt, keywords)
            for fmt in formats
            for keywords in ([""], CONTEXT_KEYWORDS["harmless"])
        ]
    return [dict(zip(("kind", "format", "cues"), template)) for template in templates]
