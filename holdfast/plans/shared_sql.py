"""SQL fragments shared by the DuckDB queries."""

from holdfast.plans import DEFAULT_AS_OF
from holdfast.spec import TELECOM

AS_OF = f"DATE '{DEFAULT_AS_OF}'"
FEATURES = ", ".join(TELECOM.names())
LABEL = "coalesce(churn = 'Yes', false)::INTEGER"

_WHITESPACE_PATTERN = r"[ \t\n\r\f\v]*"
_NUMBER_PATTERN = rf"{_WHITESPACE_PATTERN}[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?{_WHITESPACE_PATTERN}"


def parse_number(expr: str) -> str:
    """Build an expression that parses a decimal string as a finite double, or null if invalid."""
    value = f"try_cast({expr} AS DOUBLE)"
    return f"if(regexp_full_match({expr}, '{_NUMBER_PATTERN}') AND isfinite({value}), {value}, NULL)"


def is_blank(expr: str) -> str:
    """Build a predicate that checks whether a string is empty or only ASCII whitespace."""
    return f"regexp_full_match({expr}, '{_WHITESPACE_PATTERN}')"


PARSED_CHARGES = parse_number("totalcharges")

_NUMERIC_RULES = {
    "seniorcitizen": "seniorcitizen IN (0, 1)",
    "tenure": "tenure >= 0",
    "monthlycharges": "monthlycharges >= 0",
    "totalcharges": f"({is_blank('totalcharges')} OR {PARSED_CHARGES} >= 0)",
}
IS_ALLOWED = {
    f.name: _NUMERIC_RULES.get(f.name) or f"{f.name} IN {f.choices}" for f in TELECOM
}
IS_VALID = f"coalesce({' AND '.join(IS_ALLOWED.values())}, false)"

CONFUSION_COUNTS = """
    count(*) FILTER (actual = 0 AND predicted = 0) AS tn,
    count(*) FILTER (actual = 0 AND predicted = 1) AS fp,
    count(*) FILTER (actual = 1 AND predicted = 0) AS fn,
    count(*) FILTER (actual = 1 AND predicted = 1) AS tp"""

CLASSIFICATION_METRICS = """
    coalesce((tp + tn) / nullif(tn + fp + fn + tp, 0), 0) AS accuracy,
    coalesce(tp / nullif(tp + fp, 0), 0) AS "precision",
    coalesce(tp / nullif(tp + fn, 0), 0) AS recall,
    coalesce(2 * tp / nullif(2 * tp + fp + fn, 0), 0) AS f1"""

WEEKLY_PREDICTIONS = """(
    SELECT *, date_trunc('week', scored_at)::DATE AS week_start
    FROM inference_log
    WHERE customerid IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY customerid, date_trunc('week', scored_at)
        ORDER BY scored_at DESC, prediction_id DESC) = 1
)"""

LATEST_REPORT_ROWS = """(
    SELECT * FROM crm_reports
    WHERE customerid IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY customerid, report_date ORDER BY extracted_at DESC, line_no DESC) = 1
)"""


def with_repaired_charges(table: str) -> str:
    """Build a subquery that parses ``totalcharges`` as a number, using 0 if it is unparseable."""
    return f"(SELECT * REPLACE (coalesce({PARSED_CHARGES}, 0) AS totalcharges) FROM {table})"


def unpivot_features(
    table: str, features: list[str] | tuple[str, ...], id_columns: str = "line_no"
) -> str:
    """Build a subquery that unpivots features to rows of ``id_columns``, ``feature``, ``value``."""
    selects = [
        f"SELECT {id_columns}, '{name}' AS feature, {name} AS value FROM {table}"
        for name in features
    ]
    return f"({' UNION ALL '.join(selects)})"


def strict_json_or_null(expr: str) -> str:
    """Build an expression that parses a string as one standard JSON value, or null if invalid.

    DuckDB's parser also accepts trailing commas, NaN and infinities, so a separate check rejects
    them.
    """
    without_strings = rf"""regexp_replace({expr}, '"([^"\\]|\\.)*"', '""', 'g')"""
    is_nonstandard = rf"regexp_matches({without_strings}, '(?i),\s*[\]}}]|nan|inf')"
    return f"if(json_valid({expr}) AND NOT {is_nonstandard}, {expr}, NULL)::JSON"


def explode_json_members(table: str, key_columns: str, json_column: str) -> str:
    """Build a subquery that explodes a column of JSON objects into one row per member.

    A duplicate ``name`` keeps its last value. Strings go in ``text``, numbers in ``number`` and
    booleans in ``truth`` (1 or 0); all three are null for other types. ``place`` orders the names
    by first occurrence.
    """
    return f"""(
        SELECT {key_columns}, m.key AS name, min(m.id) OVER same_name AS place,
               if(m.type = 'VARCHAR', m.value ->> '$', NULL) AS text,
               {parse_number("m.value::VARCHAR")} AS number,
               if(m.type = 'BOOLEAN', (m.value::VARCHAR = 'true')::DOUBLE, NULL) AS truth
        FROM {table}, json_each(if(json_type({json_column}) = 'OBJECT', {json_column}, NULL)) m
        WINDOW same_name AS (PARTITION BY {key_columns}, m.key)
        QUALIFY m.id = max(m.id) OVER same_name
    )"""


def with_actual(predictions: str) -> str:
    """Build a subquery that adds the ``actual`` churn outcome to logged predictions."""
    return f"""(
        SELECT *, CASE WHEN customerid IS NOT NULL AND scored_at::DATE + 30 < {AS_OF} THEN EXISTS (
            SELECT 1 FROM cancellations c
            WHERE c.customerid = p.customerid AND c.recorded_at < {AS_OF}
              AND c.cancelled_on - p.scored_at::DATE BETWEEN 1 AND 30
        )::INTEGER END AS actual, churn AS predicted
        FROM {predictions} p
    )"""


def with_network_score(table: str) -> str:
    """Build a subquery of the valid rows with the published model's ``logit`` and ``score``."""

    def tensor_sql(name: str) -> str:
        return f"(SELECT vals FROM model_tensors WHERE tensor_name = '{name}')"

    def layer_sql(layer_no: int, n_in: int, n_out: int, inputs: str) -> str:
        tensor_names = {"bias": f"linear{layer_no}.bias"}
        output = "list_dot_product(x, weights) + bias"
        if n_out > 1:
            tensor_names |= {
                f"n_{param}": f"norm{layer_no}.{param}"
                for param in ("weight", "bias", "mean", "var")
            }
            output = f"greatest(0, ({output} - n_mean) / sqrt(n_var + 1e-5) * n_weight + n_bias)"
        weight_matrix = tensor_sql(f"linear{layer_no}.weight")
        unit_params = ", ".join(
            f"{tensor_sql(name)}[unit + 1] AS {alias}"
            for alias, name in tensor_names.items()
        )
        return f"""(
            SELECT line_no, list({output} ORDER BY unit) AS x
            FROM {inputs}, (
                SELECT unit, {weight_matrix}[unit * {n_in} + 1 : (unit + 1) * {n_in}] AS weights, {unit_params}
                FROM range({n_out}) units(unit))
            GROUP BY line_no
        )"""

    valid_rows = with_repaired_charges(f"(SELECT * FROM {table} WHERE {IS_VALID})")
    one_hot_cases = " ".join(
        f"WHEN '{name}' THEN ({name} = category)::DOUBLE" for name in TELECOM.text
    )
    numeric_cases = " ".join(f"WHEN '{name}' THEN {name}" for name in TELECOM.numeric)
    outputs = f"""(
        SELECT line_no, list(CASE feature {one_hot_cases} {numeric_cases} END / sigma ORDER BY slot) AS x
        FROM {valid_rows}, model_inputs GROUP BY line_no
    )"""
    for layer_no, (n_in, n_out) in enumerate(
        [(30, 256), (256, 128), (128, 64), (64, 1)], 1
    ):
        outputs = layer_sql(layer_no, n_in, n_out, outputs)
    return f"""(
        SELECT * EXCLUDE (x), x[1] AS logit, 1 / (1 + exp(-x[1])) AS score
        FROM {valid_rows} JOIN {outputs} USING (line_no)
    )"""
