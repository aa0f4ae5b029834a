"""DuckDB SQL that builds the dataset used by the training queries."""

from holdfast.plans.shared_sql import IS_VALID, with_repaired_charges

_REPORT_ROWS_AS_OF = f"""(
    FROM (
        FROM crm_reports
        WHERE customerid IS NOT NULL AND extracted_at < $day
          AND report_date >= $day - INTERVAL 12 MONTH AND report_date + 30 < $day
        QUALIFY row_number() OVER (
            PARTITION BY customerid, report_date ORDER BY extracted_at DESC, line_no DESC) = 1)
    WHERE {IS_VALID}
)"""

# Labelled report rows, using only the data available as of ``$day``.
POINT_IN_TIME_ROWS = f"""
SELECT *, EXISTS (
    FROM cancellations c
    WHERE c.customerid = r.customerid AND recorded_at < $day
      AND cancelled_on - report_date BETWEEN 1 AND 30)::INTEGER AS label
FROM {with_repaired_charges(_REPORT_ROWS_AS_OF)} r
"""
