"""DuckDB SQL for the data preparation queries that do not depend on random sampling."""

from holdfast.plans.shared_sql import FEATURES, LABEL, with_repaired_charges
from holdfast.spec import BINARY, CATEGORICAL, TELECOM

_BINARY_FEATURES = TELECOM.names(BINARY)
_CATEGORICAL_FEATURES = TELECOM.names(CATEGORICAL)
_BINARY_ENCODINGS = {
    name: f"""CASE WHEN lower({name}) IN ('male', 'yes') THEN 1
                   WHEN lower({name}) IN ('female', 'no') THEN 0 END"""
    for name in _BINARY_FEATURES
}
_IS_COMPLETE = " AND ".join(f"{name} IS NOT NULL" for name in TELECOM.names())
_IS_ENCODABLE = " AND ".join(
    [_IS_COMPLETE, *[f"{expr} IS NOT NULL" for expr in _BINARY_ENCODINGS.values()]]
)


def _with_fitted_stats(table: str, predicate: str = "true") -> str:
    """Build a subquery that cross joins a table with statistics fitted on the extract.

    The statistics are category vocabularies, means and standard deviations.
    ``predicate`` filters both the table and the extract.
    """
    vocabularies = [
        f"list_sort(list_distinct(list({n}))) AS {n}_values" for n in TELECOM.text
    ]
    moments = [
        f"avg({n}) AS {n}_mean, if(stddev_pop({n}) = 0, 1, stddev_pop({n})) AS {n}_std"
        for n in TELECOM.numeric
    ]
    return f"""(
        SELECT * FROM {with_repaired_charges(table)}, (
            SELECT {", ".join(vocabularies + moments)}
            FROM {with_repaired_charges("subscribers")} WHERE {predicate})
        WHERE {predicate}
    )"""


def _indicators(columns: list[str], start_index: int) -> str:
    return " || ".join(
        f"[({name} IS NOT DISTINCT FROM v)::INTEGER FOR v IN {name}_values[{start_index}:]]"
        for name in columns
    )


def _z(name: str) -> str:
    return f"({name} - {name}_mean) / {name}_std"


CLEAN_TRAINING_ROWS = f"SELECT line_no, {LABEL} AS label, {FEATURES} FROM {with_repaired_charges('subscribers')}"

NUMERIC_TRAINING_ROWS = f"""
SELECT line_no, {LABEL} AS label, {", ".join(TELECOM.numeric)} FROM {with_repaired_charges("subscribers")}
"""

SPLIT_BALANCE_AND_WEIGHTS = f"""
WITH sizes AS (
    SELECT count(*) AS total, count(*) FILTER ({LABEL} = 1) AS ones,
           (total + 4) // 5 AS test,
           (2 * test * ones + total) // (2 * total) AS test_ones,
           (3 * (total - test) + 19) // 20 AS held,
           (2 * held * (ones - test_ones) + total - test) // (2 * (total - test)) AS held_ones,
           total - test - held AS train,
           ones - test_ones - held_ones AS train_ones
    FROM subscribers
)
SELECT split, label, if(label = 1, positives, split_rows - positives) AS n, split_rows,
       n / split_rows AS share,
       if(label = 1, (train - train_ones) / nullif(train_ones, 0), 1) AS weight
FROM sizes,
     (VALUES ('test', test, test_ones), ('validation', held, held_ones),
             ('train', train, train_ones)) splits(split, split_rows, positives),
     (VALUES (0), (1)) classes(label)
WHERE n > 0
"""

ENCODE_BINARY_FEATURES = f"""
SELECT line_no,
       {", ".join(f"if(bad_feature IS NULL, {expr}, NULL) AS {n}" for n, expr in _BINARY_ENCODINGS.items())},
       bad_feature, bad_value
FROM (
    SELECT *,
           CASE {" ".join(f"WHEN {expr} IS NULL THEN '{n}'" for n, expr in _BINARY_ENCODINGS.items())}
           END AS bad_feature,
           CASE bad_feature {" ".join(f"WHEN '{n}' THEN {n}" for n in _BINARY_FEATURES)} END AS bad_value
    FROM subscribers)
"""

ONE_HOT_ENCODE = f"""
SELECT line_no, {_indicators(_CATEGORICAL_FEATURES, 1)} AS all_categories,
       {_indicators(_CATEGORICAL_FEATURES, 2)} AS drop_first
FROM {_with_fitted_stats("crm_reports")}
"""

ONE_HOT_STRICT = """
WITH vocabulary AS (
    SELECT category, (row_number() OVER (ORDER BY category) - 1)::INTEGER AS hot_index
    FROM (SELECT DISTINCT coalesce(tenure::VARCHAR, 'None') AS category FROM subscribers)
    WHERE category <> '0'
)
SELECT line_no, (SELECT count(*)::INTEGER FROM vocabulary) AS width, hot_index,
       'tenure_' || category AS indicator_name, category IS NULL AS rejected,
       nullif(hot_index, 0) - 1 AS hot_index_drop_first
FROM crm_reports LEFT JOIN vocabulary ON category = coalesce(tenure::VARCHAR, 'None')
"""

SCALE_NUMERIC_FEATURES = f"""
SELECT line_no,
       {", ".join(f"{name} / {name}_std AS {name}_scaled" for name in TELECOM.numeric)},
       {", ".join(f"{_z(name)} AS {name}_z" for name in TELECOM.numeric)}
FROM {_with_fitted_stats("crm_reports")}
"""

_UNSCALED_FEATURES = f"""
    [{", ".join(_BINARY_ENCODINGS.values())}]::DOUBLE[] || {_indicators(_CATEGORICAL_FEATURES, 2)}
    || [{", ".join(TELECOM.numeric)}]"""

PRODUCTION_FEATURES = f"""
WITH deviations AS (
    SELECT slot, coalesce(nullif(stddev_pop(x), 0), 1) AS deviation
    FROM (SELECT unnest(v) AS x, generate_subscripts(v, 1) AS slot
          FROM (SELECT {_UNSCALED_FEATURES} AS v FROM {_with_fitted_stats("subscribers", _IS_ENCODABLE)}))
    GROUP BY slot
)
SELECT line_no, list(v[slot] / deviation ORDER BY slot) AS features
FROM (SELECT line_no, {_UNSCALED_FEATURES} AS v FROM {_with_fitted_stats("crm_reports", _IS_ENCODABLE)}), deviations
GROUP BY line_no
"""

BASELINE_FEATURES = f"""
SELECT line_no,
       [{", ".join(map(_z, TELECOM.numeric))}] || {_indicators(TELECOM.text, 1)} AS features
FROM {_with_fitted_stats("crm_reports", _IS_COMPLETE)}
"""

INTEGER_FEATURE_TABLE = f"""
SELECT line_no, {", ".join(f"trunc({_z(name)})::BIGINT AS {name}" for name in TELECOM.numeric)},
       {_indicators(TELECOM.text, 2)} AS indicators
FROM {_with_fitted_stats("subscribers", _IS_COMPLETE)}
"""

_ACTIVE_INDICATOR_NAMES = ", ".join(
    f"if({n} <> {n}_values[1], '{n}_' || {n}, NULL)" for n in TELECOM.text
)

EXPORT_PROCESSED_TABLE = f"""
SELECT line_no, nullif(customerid, '') AS customerid,
       {", ".join(f"{_z(name)} AS {name}" for name in TELECOM.numeric)},
       [name FOR name IN [{_ACTIVE_INDICATOR_NAMES}] IF name IS NOT NULL] AS indicators,
       nullif(churn, '') AS churn
FROM {_with_fitted_stats("subscribers")}
"""
