"""DuckDB reference SQL for the feature queries."""

from holdfast.columns import (
    CANDIDATE_FEATURES,
    ROLLING_DELTA_COLUMNS,
    ROLLING_MEAN_COLUMNS,
    MEASURES,
    MODEL_FEATURES,
    RATIOS,
    ROLLING_MEASURES,
    SPARSE_FEATURES,
)
from holdfast.plans.labelling_sql import IDLE, LABELLED_PANEL, LABELLING_CTES
from holdfast.plans.shared_sql import (
    CURRENT_SNAPSHOTS,
    DATED_ACCOUNTS,
    churn_aggregates,
    count_where,
    ratio_or_zero,
)

_ACCOUNT_WINDOW = "PARTITION BY account_id ORDER BY period_int"
_ROLLING_WINDOW = f"WINDOW recent AS ({_ACCOUNT_WINDOW} ROWS 2 PRECEDING)"
_TOTAL_PREMIUM_ADS = "(monthly_oro_ads + monthly_plata_ads + monthly_destacados_ads + monthly_pepitas_ads)"
_RATIOS = f"""
    {_TOTAL_PREMIUM_ADS} AS monthly_total_premium_ads,
    {ratio_or_zero("monthly_published_ads", "monthly_contracted_ads")} AS ratio_published_contracted,
    {ratio_or_zero("monthly_unique_published_ads", "monthly_published_ads")} AS ratio_unique_published,
    {ratio_or_zero(_TOTAL_PREMIUM_ADS, "monthly_published_ads")} AS ratio_premium_ads,
    {ratio_or_zero("monthly_leads", "monthly_published_ads")} AS leads_per_published_ad,
    {ratio_or_zero("monthly_leads", _TOTAL_PREMIUM_ADS)} AS leads_per_premium_ad,
    {ratio_or_zero("monthly_visits", "monthly_published_ads")} AS visits_per_published_ad,
    {ratio_or_zero("monthly_leads", "monthly_visits")} AS leads_per_visit,
    {ratio_or_zero("monthly_leads", "monthly_shows")} AS leads_per_shows,
    {ratio_or_zero("monthly_total_invoice", "monthly_published_ads")} AS invoice_per_published_ad,
    {ratio_or_zero("monthly_total_invoice", "monthly_leads")} AS invoice_per_lead
"""


def _tenure_sql(panel_sql: str) -> str:
    return f"""
    WITH labelled AS ({panel_sql}),
    trials AS (SELECT account_id, min(month_period) AS trial FROM labelled WHERE NOT has_active_contract GROUP BY ALL),
    ages AS (
        SELECT labelled.*, date_diff('month', coalesce(trial, signed), month_period)::INT AS age,
            date_diff('month', renewed, month_period)::INT AS renewal_age
        FROM labelled LEFT JOIN trials USING (account_id) LEFT JOIN {DATED_ACCOUNTS} USING (account_id)
    )
    SELECT *, CASE WHEN age >= 0 THEN age END AS tenure,
        CASE WHEN renewal_age >= 0 THEN renewal_age WHEN age >= 0 THEN age END AS months_since_last_contract,
        ((renewal_age >= 0) IS TRUE)::INT AS has_renewed
    FROM ages
    """


def _features_sql(panel_sql: str) -> str:
    rolling_exprs = ", ".join(
        f"avg({name}) OVER recent AS {mean_col}, {name} - avg({name}) OVER recent AS {delta_col}"
        for name, mean_col, delta_col in zip(
            ROLLING_MEASURES, ROLLING_MEAN_COLUMNS, ROLLING_DELTA_COLUMNS, strict=True
        )
    )
    return f"SELECT *, {rolling_exprs} FROM (SELECT *, {_RATIOS} FROM ({_tenure_sql(panel_sql)})) {_ROLLING_WINDOW}"


def _packed_features_sql(
    panel_sql: str,
    tenure_cols: str = "tenure, months_since_last_contract,",
    excluded_cols: tuple[str, ...] = (),
) -> str:
    array_exprs = ", ".join(
        f"[{', '.join(f'{name}::DOUBLE' for name in columns if name not in excluded_cols)}] AS {alias}"
        for alias, columns in (
            ("measures", MEASURES),
            ("ratios", RATIOS),
            ("means", ROLLING_MEAN_COLUMNS),
            ("deltas", ROLLING_DELTA_COLUMNS),
        )
    )
    return f"""
    SELECT account_id, period_int, month_period, churn, {tenure_cols} has_renewed, monthly_total_premium_ads, {array_exprs}
    FROM ({_features_sql(panel_sql)})
    """


FEATURE_TABLE = _packed_features_sql(LABELLED_PANEL)

FEATURE_MONTH_APPEND = f"{FEATURE_TABLE} QUALIFY period_int = max(period_int) OVER ()"

TRAINING_MATRIX = f"{_packed_features_sql(LABELLED_PANEL, '', SPARSE_FEATURES)} WHERE period_int BETWEEN 202406 AND 202411"

CONTRACT_FLAG_FLIPS = f"""
    SELECT account_id, {count_where("flip")} AS flips, min(period_int) FILTER (flip) AS first_flip_period,
        {count_where("has_active_contract IS NOT TRUE")} AS rows_to_repair
    FROM (
        SELECT *, NOT has_active_contract AND lag(has_active_contract) OVER ({_ACCOUNT_WINDOW}) AS flip FROM ({LABELLED_PANEL})
    )
    GROUP BY account_id
    HAVING bool_or(flip)
"""

FEATURE_TABLE_REPAIRED = _packed_features_sql(f"""
    SELECT * REPLACE (
        has_active_contract OR account_id IN (SELECT account_id FROM ({CONTRACT_FLAG_FLIPS})) AS has_active_contract
    )
    FROM ({LABELLED_PANEL})
""")

TENURE_FEATURES = f"""
    SELECT account_id, period_int, churn, tenure, months_since_last_contract, has_renewed
    FROM ({_tenure_sql(LABELLED_PANEL)})
"""

DROP_ACCOUNTS_WITH_NULLS = f"""
    WITH aged AS ({TENURE_FEATURES})
    SELECT * FROM aged
    WHERE account_id NOT IN (SELECT account_id FROM aged WHERE tenure IS NULL OR months_since_last_contract IS NULL)
"""

CHURN_BY_CONTRACT_AGE = f"""
    WITH aged AS ({TENURE_FEATURES})
    SELECT feature, age_months, {churn_aggregates()}
    FROM (
        SELECT 'tenure' AS feature, tenure AS age_months, churn FROM aged
        UNION ALL SELECT 'months_since_last_contract', months_since_last_contract, churn FROM aged
    )
    GROUP BY ALL
"""

_OBSERVED_AND_REPAIRED = f"""{LABELLING_CTES}
    SELECT * REPLACE (has_active_contract OR bool_or(flip) OVER (PARTITION BY account_id) AS has_active_contract)
    FROM (
        SELECT *, (NOT has_active_contract AND lag(has_active_contract) OVER ({_ACCOUNT_WINDOW})) IS TRUE AS flip
        FROM after_backfill WHERE ({IDLE}) IS NOT TRUE
    )
"""

RETENTION_CURVE = f"""
    SELECT tenure, {churn_aggregates("at_risk")}, product(1 - avg(churn)) OVER (ORDER BY tenure) AS retained
    FROM ({_tenure_sql(_OBSERVED_AND_REPAIRED)})
    WHERE tenure IS NOT NULL
    GROUP BY tenure
"""

RATIO_FEATURES = f"SELECT account_id, period_int, {_RATIOS} FROM {CURRENT_SNAPSHOTS}"

PRICE_RATIOS = f"""
    SELECT account_id, period_int, monthly_avg_ad_price * monthly_contracted_ads AS stock_value,
        {ratio_or_zero("monthly_total_invoice", "stock_value")} AS return_on_investment,
        {ratio_or_zero("stock_value", "monthly_leads")} AS expenditure_per_lead
    FROM {CURRENT_SNAPSHOTS}
"""


def _rolling_stats_sql(column: str) -> str:
    return f"""
        {column}, avg({column}) OVER recent AS {column}_3_months_mean,
        {column} - avg({column}) OVER recent AS {column}_3_months_mean_delta,
        stddev_samp({column}) OVER recent AS {column}_3_months_std,
        min({column}) OVER recent AS {column}_3_months_min, max({column}) OVER recent AS {column}_3_months_max
    """


ROLLING_STATS = f"""
    SELECT account_id, period_int, {_rolling_stats_sql("monthly_published_ads")}, {_rolling_stats_sql("monthly_total_invoice")}
    FROM {CURRENT_SNAPSHOTS} {_ROLLING_WINDOW}
"""

FEATURE_SCREENING = (
    f"WITH featured AS MATERIALIZED ({_features_sql(LABELLED_PANEL)})"
    + " UNION ALL ".join(f"""
    SELECT '{name}' AS feature, count(*) - count({name}) AS n_null, avg(({name} IS NULL)::INT) AS null_share,
        avg({name}) FILTER (churn = 1) AS mean_churned, avg({name}) FILTER (churn = 0) AS mean_retained,
        CASE WHEN min({name}) < max({name}) AND min(churn) < max(churn) THEN corr({name}, churn) END
            AS churn_correlation
    FROM featured
    """ for name in CANDIDATE_FEATURES)
)

FEATURE_DRIFT = f"""
    WITH cells AS MATERIALIZED (
        SELECT month_period, period_int BETWEEN 202406 AND 202411 AS in_baseline,
            unnest({list(MODEL_FEATURES)}) AS feature,
            unnest([{", ".join(f"{name}::DOUBLE" for name in MODEL_FEATURES)}]) AS value
        FROM ({_features_sql(LABELLED_PANEL)})
    ),
    cuts AS (
        SELECT feature, [sorted[(k * len(sorted) + 9) // 10] FOR k IN range(1, 10)] AS edges
        FROM (
            SELECT feature, list(value ORDER BY value) AS sorted
            FROM cells WHERE in_baseline AND value IS NOT NULL GROUP BY feature
        )
    ),
    binned AS MATERIALIZED (
        SELECT feature, month_period, in_baseline,
            if(value IS NULL, 10, coalesce(len([edge FOR edge IN edges IF value - edge > 1e-9]), 0)) AS bin
        FROM cells LEFT JOIN cuts USING (feature)
    ),
    tested AS (SELECT *, unnest(range(11)) AS tried FROM binned),
    expected AS (
        SELECT feature, tried, greatest(avg((bin = tried)::INT), 1e-4) AS b FROM tested WHERE in_baseline GROUP BY ALL
    ),
    actual AS (
        SELECT feature, month_period, tried, count(*) AS n_rows, {count_where("bin = 10")} AS n_null,
            greatest(avg((bin = tried)::INT), 1e-4) AS a
        FROM tested GROUP BY ALL
    )
    SELECT feature, month_period, n_rows, n_null, sum((a - b) * ln(a / b)) AS psi
    FROM actual JOIN expected USING (feature, tried)
    GROUP BY ALL
"""

FORWARD_SPLIT = f"""
    WITH splits AS (
        SELECT fold::DATE AS fold, split, (fold + to_months(opens))::DATE AS first_month,
            (fold + to_months(closes))::DATE AS last_month
        FROM (
            SELECT *, unnest(generate_series(DATE '2023-03-01', DATE '2024-04-01', INTERVAL 1 MONTH)) AS fold
            FROM (VALUES ('train', 0, 6), ('val', 7, 7)) parts (split, opens, closes)
        )
    )
    SELECT fold, split, first_month, last_month, count(account_id) AS n_rows, count(DISTINCT account_id) AS n_accounts,
        {count_where("churn = 1")} AS churners, avg(churn) AS churn_rate
    FROM splits LEFT JOIN ({LABELLED_PANEL}) ON month_period BETWEEN first_month AND last_month
    GROUP BY ALL
"""
