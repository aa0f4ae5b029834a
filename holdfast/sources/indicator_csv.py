"""Read and write CSV files with an arbitrary number of 0/1 indicator columns.

One Spark column per indicator would make the query plan grow with the vocabulary. Instead, each
row stores a sparse ``indicators`` array holding the sorted indices of the indicators set to 1.
CSV lines are serialized from that array and parsed back into it.
"""

import csv
import io
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_join,
    array_prepend,
    array_remove,
    coalesce,
    col,
    concat,
    concat_ws,
    from_csv,
    left,
    length,
    lit,
    monotonically_increasing_id,
    posexplode,
    regexp_extract_all,
    repeat,
    right,
    shiftright,
    split,
    struct,
    to_csv,
    try_element_at,
    when,
    zip_with,
)
from pyspark.sql.types import StructType

from holdfast.operators.cleaning import quoted
from holdfast.runtime import create_small_df
from holdfast.sources import files
from holdfast.sources.formats import get_format_options

_FILE_BYTES = 8 << 20
_BYTES_PER_COLUMN = 24
_ROWS_PER_PARTITION_BITS = 33
_RECORD = r'(?:"[^"]*+"|[^"\n]++)++'


def write_indicator_csv(rows: DataFrame, names: Sequence[str], folder: str) -> None:
    """Write the regular columns, then the indicator columns ``names``, with a header per file."""
    spark = rows.sparkSession
    other_cols = rows.drop("indicators").columns
    header = io.StringIO()
    csv.writer(header).writerow([*other_cols, *names])
    header_df = create_small_df(
        spark, [(header.getvalue().removesuffix("\r\n"),)], "line string"
    )

    starts = array_prepend("indicators", -1)
    ends = array_append("indicators", len(names))
    zero_runs = zip_with(
        starts, ends, lambda start, end: repeat(lit(",0"), end - start - 1)
    )
    fields = to_csv(struct(*map(quoted, other_cols)), _headerless_csv_options())
    rows_per_file = max(
        _FILE_BYTES // (2 * len(names) + _BYTES_PER_COLUMN * len(other_cols)), 1
    )
    row_number = monotonically_increasing_id() % (1 << _ROWS_PER_PARTITION_BITS)
    file_header = when(row_number % rows_per_file == 0, header_df.scalar())
    lines_df = rows.select(
        concat_ws("\n", file_header, concat(fields, array_join(zero_runs, ",1")))
    )
    if not names and rows.isEmpty():
        lines_df = header_df
    lines_df.write.option("maxRecordsPerFile", rows_per_file).text(folder)
    for name in files.list_names(spark, folder):
        path = files.join(folder, name)
        files.publish(spark, path, path.removesuffix("txt") + "csv")


def read_indicator_csv(
    spark: SparkSession, folder: str, others: StructType, n_indicators: int
) -> DataFrame:
    """Read ``write_indicator_csv`` output. Each task loads one small file into memory at a time."""
    text_df = spark.read.text(folder, wholetext=True, pathGlobFilter="part-*")
    records = posexplode(regexp_extract_all("value", lit(_RECORD), 0)).alias(
        "number", "line"
    )
    line = col("line")
    suffix_length = lit(2 * n_indicators)
    prefix = left(line, length(line) - suffix_length)
    fields = from_csv(prefix, others.toNullable().toDDL(), _headerless_csv_options())
    zero_runs = split(right(line, suffix_length), ",1")

    def append_next_index(acc: Column, zero_run: Column) -> Column:
        last_index = coalesce(try_element_at(acc, lit(-1)), lit(-1))
        return array_append(acc, last_index + shiftright(length(zero_run), 1) + 1)

    indices = aggregate(zero_runs, array().cast("array<int>"), append_next_index)
    return (
        text_df.select(records)
        .filter(col("number") > 0)
        .select(
            fields.alias("fields"),
            array_remove(indices, n_indicators).alias("indicators"),
        )
        .select("fields.*", "indicators")
    )


def _headerless_csv_options() -> dict[str, str]:
    return get_format_options("csv") | {"header": "false"}
