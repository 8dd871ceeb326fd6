"""DuckDB SQL for the expected results of each streaming job once all input has been processed."""

from holdfast.plans.exploration_sql import MONTHLY_TREND
from holdfast.plans.labelling_sql import REQUEST_PERIOD
from holdfast.plans.shared_sql import (
    CURRENT_SNAPSHOTS,
    IS_CHURN,
    REQUEST_MONTH,
    REQUESTS,
    count_where,
)

STREAM_MONTHLY_TREND = MONTHLY_TREND

STREAM_CHURN_REQUESTS = f"""
    SELECT {REQUEST_MONTH} AS withdrawal_month, count(*) AS n_requests, {count_where(IS_CHURN)} AS churn_requests,
        {count_where("withdrawal_status = 'Denegada'")} AS denied_requests
    FROM {REQUESTS}
    GROUP BY ALL
"""

STREAM_FIRST_CHURN = f"""
    SELECT DISTINCT ON (account_id) account_id, period_int AS churn_period, withdrawal_id,
        withdrawal_creation_date AS requested_at
    FROM (SELECT *, {REQUEST_PERIOD} AS period_int FROM withdrawals WHERE {IS_CHURN})
    SEMI JOIN snapshots USING (account_id, period_int)
    ORDER BY requested_at, withdrawal_id
"""

_MEANS_AND_DELTAS = ", ".join(
    f"avg({column}) OVER recent AS {column}_3_months_mean, {column} - avg({column}) OVER recent AS {column}_3_months_mean_delta"
    for column in (
        "monthly_leads",
        "monthly_visits",
        "monthly_published_ads",
        "monthly_total_invoice",
    )
)

STREAM_ROLLING_FEATURES = f"""
    SELECT account_id, period_int, (count(*) OVER recent)::INT AS window_rows, {_MEANS_AND_DELTAS}
    FROM {CURRENT_SNAPSHOTS}
    WINDOW recent AS (PARTITION BY account_id ORDER BY period_int ROWS 2 PRECEDING)
    QUALIFY period_int = max(period_int) OVER (PARTITION BY account_id)
"""
