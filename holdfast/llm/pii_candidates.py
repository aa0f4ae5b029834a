"""Candidate PII span generation, with format and context features for each span.

Each generator scans the full text independently, so spans from different generators may overlap.
Lookbehinds and possessive quantifiers keep every pattern linear in time and constant in stack depth.
"""

from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_size,
    arrays_zip,
    coalesce,
    col,
    concat,
    forall,
    isnotnull,
    left,
    length,
    lit,
    lower,
    octet_length,
    posexplode,
    regexp_count,
    regexp_extract_all,
    regexp_replace,
    reverse,
    right,
    split,
    struct,
    transform,
    when,
)

KINDS = ("email", "ip", "card", "phone", "ssn", "iban", "secret")

_CONTEXT_CHARACTERS = 32
# Context keywords that typically precede PII, and those that precede non-PII lookalikes.
_CONTACT_KEYWORDS = (
    "call|phone|tel|mobile|fax|mail|contact|reach|write|address|host|server|ip"
)
_ACCOUNT_KEYWORDS = (
    "card|visa|pay|paid|payment|account|iban|transfer|ssn|social|taxpayer"
)
_SECRET_KEYWORDS = "token|key|secret|password|bearer|credential"
_NON_PII_KEYWORDS = (
    "order|invoice|version|release|build|isbn|serial|part|item|sku|ref|tracking|commit|checksum"
    "|hash|sha|md|total|page|section|figure|table|score"
)


def _extract_digits(value: Column) -> Column:
    return regexp_replace(value, "[^0-9]", "")


def passes_luhn(value: Column) -> Column:
    """Check whether the digits in ``value`` pass the Luhn checksum used by card numbers."""

    def luhn_term(digit: Column, position: Column) -> Column:
        weighted = digit.cast("long") * (1 + position % 2)
        return weighted - when(weighted > 9, 9).otherwise(0)

    terms = transform(reverse(regexp_extract_all(value, lit("[0-9]"), 0)), luhn_term)
    return aggregate(terms, lit(0).cast("long"), lambda acc, x: acc + x) % 10 == 0


def _is_ip(value: Column) -> Column:
    return forall(split(value, r"\."), lambda octet: octet.try_cast("double") <= 255)


def _is_card(value: Column) -> Column:
    return length(_extract_digits(value)).between(14, 19) & passes_luhn(value)


def _is_phone(value: Column) -> Column:
    return length(_extract_digits(value)).between(10, 15)


class CandidateGenerator(NamedTuple):
    """Generates candidates from ``pattern``. Matches that pass ``certain`` bypass the model.

    ``needs`` is a character class that occurs in every match, so texts without it are skipped.
    """

    kind: str
    pattern: str
    certain: Callable[[Column], Column] | None = None
    needs: str = "0-9"


_LOCAL_PART_PATTERN = r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++"
_OBFUSCATED_DOMAIN_PATTERN = r"[\w-]++(?:(?:\.| ?[\[(]dot[\])] ?| dot )[\w-]++)++"
GENERATORS = (
    CandidateGenerator(
        "email",
        rf"{_LOCAL_PART_PATTERN}@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        isnotnull,
        needs="@",
    ),
    CandidateGenerator("ip", r"[0-9](?<![0-9]{2})[0-9]*+(?:\.[0-9]++){3}", _is_ip),
    CandidateGenerator("card", r"[0-9](?:[ -]?[0-9])++", _is_card),
    CandidateGenerator("phone", r"\+[0-9][ ().0-9-]+[0-9]", _is_phone),
    CandidateGenerator(
        "email",
        rf"{_LOCAL_PART_PATTERN} ?[\[(]at[\])] ?{_OBFUSCATED_DOMAIN_PATTERN}",
        needs=r"\[(",
    ),
    CandidateGenerator(
        "ip", r"(?<![\w:])\p{XDigit}{1,4}+(?:::?\p{XDigit}{1,4}+){2,7}+", needs=":"
    ),
    CandidateGenerator("card", r"(?<![0-9])[0-9]{4}(?:[ .-]?[0-9]{4}){3}(?![0-9])"),
    CandidateGenerator(
        "phone", r"(?<!\w)(?:\+\d{1,3} ?)?\(?\d{3}\)?[ .-]?\d{3}[ .-]?\d{4}(?!\w)"
    ),
    CandidateGenerator("ssn", r"(?<![\w-])[0-9]{3}[ -]?[0-9]{2}[ -]?[0-9]{4}(?![\w-])"),
    CandidateGenerator(
        "iban", r"(?<!\w)[A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]{4}){3,7}(?: ?[0-9]{1,3})?(?!\w)"
    ),
    CandidateGenerator("secret", r"(?<![\w-])(?=[A-Za-z_-]*+[0-9])[\w-]{20,}+"),
)


def generate_candidate_spans(texts: DataFrame) -> DataFrame:
    """Return one row per distinct ``key`` and pattern match in its ``text``.

    The columns are ``key``, ``generator``, ``kind``, ``start`` and exclusive ``end`` in code
    points, the UTF-8 offsets ``start_byte`` and ``end_byte``, the matched ``value``, the context
    ``before`` and ``after`` it, and the ``certain`` flag.
    """
    text = col("text")
    match_columns = {
        f"values_{index}": when(
            text.rlike(f"[{gen.needs}]"), regexp_extract_all(text, lit(gen.pattern), 0)
        )
        for index, gen in enumerate(GENERATORS)
    }
    scans = [
        struct(
            col(col_name).alias("values"),
            when(array_size(col_name) > 0, split(text, gen.pattern)).alias("gaps"),
        )
        for col_name, gen in zip(match_columns, GENERATORS, strict=True)
    ]
    prefilter_chars = "".join(dict.fromkeys(gen.needs for gen in GENERATORS))
    # Pair each match with only its two adjacent gaps, so exploded rows do not carry the full text.
    n_matches = array_size("scan.values")
    matches_with_context = arrays_zip(
        col("scan.values").alias("value"),
        F.slice("scan.gaps", 1, n_matches).alias("before"),
        F.slice("scan.gaps", 2, n_matches).alias("after"),
    )
    gap_and_match = concat("match.before", "match.value")
    matches = (
        texts.filter(text.rlike(f"[{prefilter_chars}]"))
        .withColumns(match_columns)
        .select("key", posexplode(array(*scans)).alias("generator", "scan"))
        .select(
            "key", "generator", posexplode(matches_with_context).alias("n", "match")
        )
        .select(
            *("key", "generator", "n", "match.value"),
            length(gap_and_match).alias("n_characters"),
            octet_length(gap_and_match).alias("n_bytes"),
            right("match.before", lit(_CONTEXT_CHARACTERS)).alias("before"),
            left("match.after", lit(_CONTEXT_CHARACTERS)).alias("after"),
        )
        .repartition("key")
        .distinct()
    )
    # Gaps and matches alternate, so their cumulative length gives each match's end offset.
    match_window = Window.partitionBy("key", "generator").orderBy("n")
    value = col("value")
    generator = col("generator")
    end, end_byte = (
        F.sum(size_col).over(match_window).cast("int")
        for size_col in ("n_characters", "n_bytes")
    )
    certainty_checks = [
        when(generator == index, gen.certain(value))
        for index, gen in enumerate(GENERATORS)
        if gen.certain
    ]
    return matches.select(
        *("key", "generator", "value", "before", "after"),
        lit([gen.kind for gen in GENERATORS])[generator].alias("kind"),
        (end - length(value)).alias("start"),
        end.alias("end"),
        (end_byte - octet_length(value)).alias("start_byte"),
        end_byte.alias("end_byte"),
        coalesce(*certainty_checks, lit(False)).alias("certain"),
    )


def span_features() -> dict[str, Column]:
    """Return the model features of a candidate span as double columns, keyed by name."""
    value = col("value")
    before = lower("before")
    after = lower("after")

    def count_matches(pattern: str) -> Column:
        return regexp_count(value, lit(pattern))

    def preceded_by(keywords: str) -> Column:
        return before.rlike(f"(?<![a-z])({keywords})s?(?![a-z])")

    features = {
        "generator_no": col("generator"),
        "n_characters": length(value),
        "n_digits": count_matches("[0-9]"),
        "n_capitals": count_matches("[A-Z]"),
        "n_separators": count_matches("[ .:_-]"),
        "n_marks": count_matches(r"[()\[\]+@]"),
        "is_hex": value.rlike(r"^\p{XDigit}++$"),
        "is_card": _is_card(value),
        "touches_left": before.rlike(r"(\w|[0-9][ .,:/-])\z"),
        "touches_right": after.rlike(r"^(\w|[ .,:/-][0-9])"),
        "is_assigned": before.rlike(r"""[=:] ?["']?\z"""),
        "contact_cue": preceded_by(_CONTACT_KEYWORDS),
        "account_cue": preceded_by(_ACCOUNT_KEYWORDS),
        "secret_cue": preceded_by(_SECRET_KEYWORDS),
        "harmless_cue": preceded_by(_NON_PII_KEYWORDS),
    }
    return {name: feature.cast("double") for name, feature in features.items()}
