"""Small lookup tables embedded as literals in the query plan."""

import json

from pyspark.sql import Column
from pyspark.sql.functions import from_json, lit
from pyspark.sql.types import DataType


def array_literal(values: list, data_type: DataType | str) -> Column:
    """Encode numbers, strings, lists or dicts as one array literal, fast to plan at any size."""
    return from_json(lit(json.dumps(values)), data_type)
