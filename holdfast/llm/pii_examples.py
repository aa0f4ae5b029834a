"""Synthetic annotated sentences for bootstrapping a redaction model without labelled data.

All values are generated from hashes, not taken from real people. In a format string, ``#`` stands
for a digit, ``~`` for a hexadecimal digit, ``?`` for a lowercase letter, ``*`` for any letter or
digit, and ``!`` for a Luhn check digit.
"""

import string

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    coalesce,
    col,
    concat,
    create_map,
    length,
    lit,
    pmod,
    replace,
    sequence,
    size,
    split,
    struct,
    substring,
    transform,
    when,
    xxhash64,
)

from holdfast.llm.pii_candidates import passes_luhn

_ALPHABETS = {
    "#": string.digits,
    "~": "0123456789abcdef",
    "?": string.ascii_lowercase,
    "*": string.ascii_letters + string.digits,
}
_NEUTRAL_PREFIXES = ("", "and ", "it is ", "see ", "????? ", "??? ???? ")
_IDENTIFIER_PREFIXES = (
    "order ",
    "invoice no. ",
    "serial: ",
    "tracking ",
    "part ",
    "ref ",
    "item ",
    "total ",
)
_HEX, _LONG_HEX, _RANDOM = "~" * 32, "~" * 40, "#" + "*" * 27

# Each template is (PII kind or None for a hard negative, prefixes, value formats).
_EXAMPLE_TEMPLATES = (
    (
        "email",
        (*_NEUTRAL_PREFIXES, "write to "),
        ("???? [at] ????? [dot] ???", "???.????(at)?????.??"),
    ),
    (
        "ip",
        (*_NEUTRAL_PREFIXES, "host ", "ip: "),
        (":".join(["~~~~"] * 8), "~~~~:~~~::~~~~:~~~:~~~~"),
    ),
    (
        "card",
        (*_NEUTRAL_PREFIXES, "card ", "#### "),
        ("#### #### #### ###!", "####.####.####.###!"),
    ),
    (
        "card",
        (*_NEUTRAL_PREFIXES, "paid with ", "###.##.#.## ", "################ "),
        ("#" * 15 + "!",),
    ),
    (
        "phone",
        _NEUTRAL_PREFIXES,
        ("(###) ###-####", "###-###-####", "+# (###) ###-####"),
    ),
    (
        "phone",
        ("call ", "tel: ", "mobile ", "reach me on "),
        ("#" * 10, "### ### ####"),
    ),
    ("ssn", _NEUTRAL_PREFIXES, ("###-##-####",)),
    (
        "ssn",
        ("SSN: ", "social security number ", "taxpayer "),
        ("#" * 9, "### ## ####"),
    ),
    (
        "iban",
        (*_NEUTRAL_PREFIXES, "IBAN ", "pay to "),
        ("DE## #### #### #### #### ##", "FR" + "#" * 25),
    ),
    (
        "secret",
        ('token = "', "api_key: ", "Bearer ", "PASSWORD="),
        (_HEX, _LONG_HEX, _RANDOM),
    ),
    (None, ("commit ", "checksum: ", 'sha = "', *_NEUTRAL_PREFIXES), (_HEX, _LONG_HEX)),
    (
        None,
        _NEUTRAL_PREFIXES,
        ("??????-????-####-???????", "?????_??????_???_#_?????", "#" * 22),
    ),
    (
        None,
        _IDENTIFIER_PREFIXES,
        ("#" * 10, "###-###-####", "###-##-####", "#" * 9, "PO" + "#" * 18),
    ),
    (
        None,
        _NEUTRAL_PREFIXES,
        ("#" * 10, "#" * 9, "##:##:##", "####-##-##", "####", "+# ###"),
    ),
    (
        None,
        (*_NEUTRAL_PREFIXES, *_IDENTIFIER_PREFIXES),
        ("#### #### #### ####", "#" * 16),
    ),
    (
        None,
        ("version ", "build ", *_NEUTRAL_PREFIXES),
        ("#.#.9###.##", "##.#.9####.###"),
    ),
)
_SUFFIXES = ("", ".", ", ???? ???", " ??? ?????.", '"', "\n?????", "!!")


def generate_synthetic_examples(
    spark: SparkSession, n_rows: int = 8000, seed: int = 42
) -> DataFrame:
    """Generate ``text`` rows with at most one ground-truth span (``start``, ``end``) in ``spans``."""

    def random_index(n: Column, *salt: Column) -> Column:
        return pmod(xxhash64(lit(seed), "id", *salt), n).cast("int")

    def random_choice(options: Column, salt: str) -> Column:
        return options[random_index(size(options), lit(salt))]

    def render_random_format(options: Column, salt: str) -> Column:
        alphabets = create_map(
            *(lit(part) for pair in _ALPHABETS.items() for part in pair)
        )

        def fill_placeholder(char: Column, position: Column) -> Column:
            index = random_index(length(alphabets[char]), lit(salt), position)
            return coalesce(substring(alphabets[char], index + 1, 1), char)

        return array_join(
            transform(split(random_choice(options, salt), ""), fill_placeholder), ""
        )

    templates = [
        struct(
            lit(kind is not None).alias("personal"),
            lit(list(prefixes)).alias("leads"),
            lit(list(formats)).alias("formats"),
        )
        for kind, prefixes, formats in _EXAMPLE_TEMPLATES
    ]
    parts = (
        spark.range(n_rows)
        .withColumn("case", random_choice(array(*templates), "case"))
        .select(
            "case.personal",
            render_random_format(col("case.leads"), "lead").alias("lead"),
            render_random_format(col("case.formats"), "value").alias("value"),
            render_random_format(lit(list(_SUFFIXES)), "ending").alias("ending"),
        )
    )
    digits = transform(sequence(lit(0), lit(9)), lambda digit: digit.cast("string"))
    luhn_candidates = transform(digits, lambda digit: replace("value", lit("!"), digit))
    luhn_value = when(
        col("value").endswith("!"), F.filter(luhn_candidates, passes_luhn)[0]
    )
    start = length("lead")
    span = struct(start.alias("start"), (start + length("value")).alias("end"))
    return parts.select(
        concat("lead", coalesce(luhn_value, "value"), "ending").alias("text"),
        when(col("personal"), array(span)).otherwise(array()).alias("spans"),
    )
