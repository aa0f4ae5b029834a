"""Lenient cleaning for training data, which imputes malformed values to avoid dropping rows."""

from collections.abc import Sequence
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, isnotnull, lit

from holdfast.functions.numbers import parse_number
from holdfast.spec import TELECOM, FeatureSpec


def quoted(name: str) -> Column:
    """Return the column with this exact name, escaping any dots or backticks."""
    return col("`" + name.replace("`", "``") + "`")


def columns_of_type(rows: DataFrame, *types: str) -> list[str]:
    """Return the names of columns whose type is in ``types`` (e.g. ``string``), in schema order."""
    return [name for name, data_type in rows.dtypes if data_type in types]


def numbers_held_as_text(rows: DataFrame, spec: FeatureSpec = TELECOM) -> list[str]:
    """Return the names of numeric features stored as string columns."""
    return [name for name in columns_of_type(rows, "string") if name in spec.numeric]


def repair_numbers(
    rows: DataFrame, spec: FeatureSpec = TELECOM, fill: float = 0.0
) -> DataFrame:
    """Parse numeric string features as doubles; null, blank and invalid values become ``fill``."""
    return rows.withColumns(
        {
            name: coalesce(parse_number(col(name)), lit(fill))
            for name in numbers_held_as_text(rows, spec)
        }
    )


def is_unparseable(column: str) -> Column:
    """Return a condition that is true where ``repair_numbers`` would impute this string column."""
    return parse_number(col(column)).isNull()


def is_complete(columns: Sequence[str]) -> Column:
    """Return a condition that is true where all of the columns are non-null."""
    return reduce(and_, map(isnotnull, columns), lit(True))


def filter_complete_rows(rows: DataFrame, spec: FeatureSpec = TELECOM) -> DataFrame:
    """Apply ``repair_numbers``, then drop rows with a null in any feature."""
    return repair_numbers(rows, spec).filter(is_complete(spec.names()))


def with_label(rows: DataFrame, spec: FeatureSpec = TELECOM) -> DataFrame:
    """Add ``label``: 1 if the target exactly equals the positive value, else 0 (even if null)."""
    return rows.withColumn(
        "label", col(spec.target).eqNullSafe(spec.positive).cast("int")
    )


def select_features(
    rows: DataFrame, *roles: str, keep: Sequence[str] = (), spec: FeatureSpec = TELECOM
) -> DataFrame:
    """Select the ``keep`` columns, then features matching ``roles`` (or all) in model order."""
    return rows.select(*keep, *spec.names(*roles))


def booleans_to_integers(
    rows: DataFrame, columns: Sequence[str] | None = None
) -> DataFrame:
    """Cast boolean columns (all of them by default) to 0/1 integers."""
    names = columns_of_type(rows, "boolean") if columns is None else columns
    return rows.withColumns({name: quoted(name).cast("int") for name in names})


def truncate_floats(rows: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """Cast floating-point columns (all of them by default) to bigint, truncating toward zero."""
    names = columns_of_type(rows, "float", "double") if columns is None else columns
    return rows.withColumns({name: quoted(name).cast("bigint") for name in names})
