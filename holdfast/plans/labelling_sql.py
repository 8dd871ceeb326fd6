"""DuckDB SQL equivalents of the labelling queries."""

from holdfast.plans.shared_sql import (
    CURRENT_SNAPSHOTS,
    DATED_ACCOUNTS,
    IS_CHURN,
    IS_LENIENT_CHURN,
    MONTH,
    REQUESTS,
    churn_aggregates,
    count_where,
    period_before,
    ratio_or_zero,
)

IDLE = "NOT has_active_contract AND monthly_published_ads = 0"
LENIENT_IDLE = f"{IDLE} AND monthly_unique_published_ads = 0"
REQUEST_PERIOD = period_before("withdrawal_creation_date")


def _steps(
    churn_condition: str = IS_CHURN, idle_condition: str = IDLE, horizon: int = 1
) -> str:
    """Build a WITH clause with one CTE per labelling step, from the current snapshots to the panel."""

    def truncate_after_churn(table: str) -> str:
        return f"""
            SELECT * FROM {table} t WHERE NOT EXISTS (
                FROM {table} e WHERE e.account_id = t.account_id AND e.churn = 1 AND e.period_int < t.period_int
            )"""

    return f"""
    WITH months AS (SELECT * EXCLUDE (loaded_at), {MONTH} AS month_period FROM {CURRENT_SNAPSHOTS}),
    requested AS (
        SELECT *, EXISTS (
            FROM withdrawals w WHERE w.account_id = m.account_id AND {churn_condition}
                AND {period_before("withdrawal_creation_date", horizon)} = m.period_int
        )::INT AS churn
        FROM months m
    ),
    before_backfill AS ({truncate_after_churn("requested")}),
    backfilled AS (
        SELECT b.* REPLACE (
            CASE WHEN b.account_id NOT IN (SELECT account_id FROM before_backfill WHERE churn = 1)
                AND period_int = {period_before("ended", horizon)} THEN 1 ELSE churn END AS churn
        )
        FROM before_backfill b LEFT JOIN {DATED_ACCOUNTS} a ON a.account_id = b.account_id
    ),
    after_backfill AS ({truncate_after_churn("backfilled")}),
    resolved AS (
        SELECT * FROM after_backfill WHERE account_id IN (
            SELECT account_id FROM after_backfill
            WHERE churn = 1 OR period_int = (SELECT max(period_int) FROM after_backfill)
        )
    ),
    panel AS (SELECT * FROM resolved WHERE ({idle_condition}) IS NOT TRUE)
    """


LABELLING_CTES = _steps()

LABELLED_PANEL = f"{LABELLING_CTES} SELECT * FROM panel"

LABELLED_PANEL_LENIENT = f"{_steps(IS_LENIENT_CHURN, LENIENT_IDLE)} SELECT * FROM panel"

MONTHS_UNTIL_REQUEST = (
    f"{LABELLING_CTES} SELECT account_id, period_int, churn FROM before_backfill"
)

MONTHS_UNTIL_CHURN = (
    f"{LABELLING_CTES} SELECT account_id, period_int, churn FROM after_backfill"
)

RESOLVED_MONTHS = f"{LABELLING_CTES} SELECT account_id, period_int, churn FROM resolved"

MONTHLY_CHURN_RATE = f"{LABELLING_CTES} SELECT month_period, {churn_aggregates('n_accounts')} FROM panel GROUP BY ALL"

REVENUE_CHURN = f"""{LABELLING_CTES}
    SELECT month_period, coalesce(sum(monthly_total_invoice), 0) AS invoiced,
        coalesce(sum(monthly_total_invoice * churn), 0) AS churned_invoice,
        {ratio_or_zero("churned_invoice", "invoiced")} AS revenue_churn_rate, avg(churn) AS churn_rate,
        avg(monthly_total_invoice) FILTER (churn = 1) AS invoice_per_churner
    FROM panel
    GROUP BY month_period
"""

LABEL_HORIZON_COMPARISON = " UNION ALL ".join(
    f"""({_steps(horizon=horizon)}
    SELECT {horizon} AS horizon, month_period, {churn_aggregates("n_accounts")} FROM panel GROUP BY month_period)"""
    for horizon in (1, 2, 3)
)

CHURN_BY_ACTIVITY = f"""{LABELLING_CTES}
    SELECT measure_name,
        CASE WHEN amount IS NULL THEN 'unknown' WHEN amount <= 0 THEN '0' WHEN amount <= 9 THEN '1-9'
            WHEN amount <= 49 THEN '10-49' WHEN amount <= 199 THEN '50-199' ELSE '200+' END AS band,
        {churn_aggregates()}
    FROM (
        SELECT 'monthly_published_ads' AS measure_name, monthly_published_ads AS amount, churn FROM panel
        UNION ALL SELECT 'monthly_leads', monthly_leads, churn FROM panel
    )
    GROUP BY ALL
"""

ACCOUNT_OUTCOMES = f"""{LABELLING_CTES}
    SELECT account_id,
        CASE WHEN account_id IN (SELECT account_id FROM before_backfill WHERE churn = 1) THEN 'request'
            WHEN max(churn) = 1 THEN 'backfill'
            WHEN account_id IN (SELECT account_id FROM resolved) THEN 'active' ELSE 'unresolved' END AS outcome,
        min(period_int) AS first_period, max(period_int) AS last_period,
        max(period_int) FILTER (churn = 1) AS churn_period,
        count(*) AS months_observed, any_value(n_months) - count(*) AS months_cut
    FROM after_backfill JOIN (SELECT account_id, count(*) AS n_months FROM months GROUP BY ALL) USING (account_id)
    GROUP BY account_id
"""

ATTACH_LABELS = f"""
    SELECT *, max(churn) OVER (PARTITION BY account_id, period_int) AS month_churn
    FROM (
        SELECT m.account_id, period_int, withdrawal_id, ({IS_CHURN})::INT AS churn
        FROM (SELECT DISTINCT account_id, period_int FROM snapshots) m
        LEFT JOIN {REQUESTS} r ON r.account_id = m.account_id AND {REQUEST_PERIOD} = period_int
    )
"""

REPEAT_CHURNS = f"""
    SELECT account_id, period_int, count(*) AS churn_requests, (row_number() OVER history)::INT AS churn_number,
        date_diff('month', lag({MONTH}) OVER history, {MONTH})::INT AS months_since_previous
    FROM ({ATTACH_LABELS})
    WHERE churn = 1
    GROUP BY account_id, period_int
    WINDOW history AS (PARTITION BY account_id ORDER BY period_int)
"""

_LAST_PERIOD_CTES = f"""{LABELLING_CTES},
    endings AS (
        SELECT stage, account_id, max(churn) = 1 AS churned, max(period_int) AS last_period,
            max(max(period_int)) OVER (PARTITION BY stage) AS latest_period
        FROM (
            SELECT 'before_backfill' AS stage, * FROM before_backfill
            UNION ALL SELECT 'after_backfill', * FROM after_backfill
        )
        GROUP BY stage, account_id
    )
"""

CENSORING_AUDIT = f"""{_LAST_PERIOD_CTES}
    SELECT stage, max(latest_period) AS latest_period, {count_where("NOT churned")} AS never_churned,
        {count_where("NOT churned AND last_period = endings.latest_period")} AS reach_latest,
        {count_where("NOT churned AND last_period < endings.latest_period")} AS end_early
    FROM (VALUES ('before_backfill'), ('after_backfill')) stages (stage) LEFT JOIN endings USING (stage)
    GROUP BY stage
"""

LAST_SEEN_DISTRIBUTION = f"""{_LAST_PERIOD_CTES}
    SELECT stage, last_period, count(*) AS n_accounts FROM endings WHERE NOT churned GROUP BY ALL
"""

LAST_RECORD = f"""{_LAST_PERIOD_CTES}
    SELECT stage, account_id, last_period, has_active_contract
    FROM endings JOIN months USING (account_id)
    WHERE NOT churned AND last_period < latest_period AND period_int = last_period
"""

CLEANING_AUDIT = f"""{LABELLING_CTES},
    unresolved AS (FROM after_backfill ANTI JOIN resolved USING (account_id))
    SELECT (SELECT count(*) FROM snapshots) AS raw_rows,
        (SELECT count(*) FROM months) AS current_rows,
        (SELECT count(*) FROM before_backfill WHERE churn = 1) AS request_labels,
        (SELECT count(*) FROM (FROM after_backfill EXCEPT FROM before_backfill)) AS backfilled_labels,
        (SELECT count(*) FROM months ANTI JOIN after_backfill USING (account_id, period_int)) AS rows_after_churn,
        (SELECT count(DISTINCT account_id) FROM unresolved) AS unresolved_accounts,
        (SELECT count(*) FROM unresolved) AS unresolved_rows,
        (SELECT count(*) FROM resolved WHERE {IDLE}) AS idle_rows,
        (SELECT count(*) FROM resolved WHERE {IDLE} AND churn = 1) AS idle_churners,
        (SELECT count(*) FROM panel) AS panel_rows,
        (SELECT count(*) FROM panel WHERE churn = 1) AS panel_churners
"""
