"""Helpers for building small test corpora. Synthetic text is generated from random syllables."""

import random
import re

from holdfast.runtime import create_small_df

DOCUMENTS_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
_SYLLABLES = "ba ce di fo gu ha ji ko lu ma ne ño pé qui ro sü ta vo we zi".split()


def words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def lower(text):
    return re.sub("[A-Z]+", lambda match: match[0].lower(), text or "")


def generate_text(seed, n_words):
    """Generate random text in which short words are frequent and long ones rare, as in real text."""
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(_SYLLABLES, k=rng.randint(1, 3))) for _ in range(n_words)
    )


def edge_case_rows():
    """Return (id, text) rows with nulls, empty and very long text, duplicates and odd whitespace."""
    return [
        (9001, None),
        (9002, ""),
        (9003, " \t\r\n\x0b\x0c "),
        (9004, "One"),
        (9005, "\n Two\u00a0joined  WÖRDS \u2003 😀\n"),
        (9006, generate_text("long", 30_000)),
        (9007, generate_text("twice", 60)),
        (9007, generate_text("twice", 60)),
        (None, generate_text("anonymous", 60)),
    ]


def documents(spark, rows, partitions=3):
    """Create a documents DataFrame from ``(doc_id, text)`` or ``(doc_id, text, source)`` tuples."""
    records = [
        (doc_id, text, None, source[0] if source else None, text and len(text) or None)
        for doc_id, text, *source in rows
    ]
    return create_small_df(spark, records, DOCUMENTS_SCHEMA).repartition(partitions)


def with_conflicting_columns(df, *names):
    """Add columns whose names collide with the operators' output and temporary columns."""
    default_names = (
        "key",
        "row",
        "size",
        "count",
        "words",
        "start",
        "_salt",
        "_range",
        "`a.b`",
    )
    return df.selectExpr(
        "*", *[f"'extra' AS {name}" for name in dict.fromkeys(default_names + names)]
    )


def sorted_tuples(rows):
    return sorted(map(tuple, rows), key=repr)
