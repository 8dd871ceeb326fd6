"""DuckDB reference SQL for the exploration queries."""

from itertools import combinations

from holdfast.columns import MEASURES, MONEY_MEASURES
from holdfast.plans.shared_sql import (
    CURRENT_SNAPSHOTS,
    DATED_ACCOUNTS,
    MONTH,
    REQUEST_MONTH,
    REQUESTS,
    count_where,
    quartiles,
    ratio_or_zero,
)
from holdfast.sources.schemas import INPUT_TABLES

_INVALID_DATE_COUNT = """(
    (first_contract_date IS NOT NULL AND signed IS NULL)::INT
    + (latest_new_contract_date IS NOT NULL AND renewed IS NULL)::INT
    + (contract_churn_date IS NOT NULL AND ended IS NULL)::INT
)"""


def _total(measure: str, alias: str, condition: str = "true") -> str:
    return (
        f"coalesce(sum(monthly_{measure}) FILTER ({condition}), 0)::BIGINT AS {alias}"
    )


EXPLORATION_REPORT = f"""
    SELECT count(*) AS n_accounts, count(DISTINCT province_id) AS n_provinces,
        count(*) - count(ended) AS without_churn_date, count(renewed) AS with_new_contract,
        100 * count(renewed) / nullif(count(*), 0) AS return_rate_pct,
        (SELECT count(*) FROM {REQUESTS}) AS n_requests,
        (SELECT count(*) FROM (SELECT account_id FROM {REQUESTS} GROUP BY account_id HAVING count(*) > 1))
            AS multi_request_accounts,
        (SELECT count(DISTINCT account_id) FROM snapshots) AS snapshot_accounts,
        (SELECT min({MONTH}) FROM snapshots) AS first_month, (SELECT max({MONTH}) FROM snapshots) AS last_month
    FROM {DATED_ACCOUNTS}
"""

_VIOLATION_QUERIES = {
    ("accounts", "bad_date"): f"FROM {DATED_ACCOUNTS} WHERE {_INVALID_DATE_COUNT} > 0",
    (
        "snapshots",
        "repeated_row",
    ): "FROM snapshots EXCEPT ALL SELECT DISTINCT * FROM snapshots",
    ("snapshots", "superseded"): f"""
        SELECT DISTINCT * FROM snapshots ANTI JOIN {CURRENT_SNAPSHOTS} USING (account_id, period_int, loaded_at)
    """,
    (
        "snapshots",
        "unknown_account",
    ): "FROM snapshots ANTI JOIN accounts USING (account_id)",
    (
        "snapshots",
        "nan_measure",
    ): f"FROM snapshots WHERE {' OR '.join(f'isnan({name})' for name in MONEY_MEASURES)}",
    (
        "snapshots",
        "negative_measure",
    ): f"FROM snapshots WHERE {' OR '.join(f'{name} < 0' for name in MEASURES)}",
    ("withdrawals", "repeated_row"): f"FROM withdrawals EXCEPT ALL FROM {REQUESTS}",
    (
        "withdrawals",
        "unknown_account",
    ): "FROM withdrawals ANTI JOIN accounts USING (account_id)",
    (
        "withdrawals",
        "undated",
    ): "FROM withdrawals WHERE withdrawal_creation_date IS NULL",
    ("withdrawals", "incomplete"): """
        FROM withdrawals WHERE withdrawal_type IS NULL OR withdrawal_status IS NULL OR withdrawal_reason IS NULL
    """,
}

INPUT_VALIDATION = " UNION ALL ".join(f"""
    SELECT '{table}' AS table_name, '{rule}' AS rule_name, (SELECT count(*) FROM {table}) AS n_rows,
        (SELECT count(*) FROM ({violations_sql})) AS violations
    """ for (table, rule), violations_sql in _VIOLATION_QUERIES.items())

TABLE_PROFILE = " UNION ALL ".join(
    f"""
    SELECT '{table}' AS table_name, '{field.name}' AS column_name, {ordinal} AS ordinal,
        '{field.dataType.simpleString()}' AS data_type, count(*) AS n_rows,
        {count_where(f"NOT isnan({field.name})") if field.name in MONEY_MEASURES else f"count({field.name})"}
            AS non_null
    FROM {table}
    """
    for table in ("accounts", "snapshots", "withdrawals")
    for ordinal, field in enumerate(INPUT_TABLES[table], start=1)
)

CONTRACT_DATES = f"""
    SELECT account_id, signed AS first_contract_date, renewed AS latest_new_contract_date, ended AS contract_churn_date,
        bad_dates, strftime(signed, '%Y%m')::INT AS first_contract_period,
        left(signed::VARCHAR, 7) AS first_contract_month, year(signed)::INT AS first_contract_year,
        (ended - signed)::INT AS days_to_churn, CASE WHEN span >= 0 THEN span::INT END AS months_to_churn
    FROM (SELECT *, {_INVALID_DATE_COUNT} AS bad_dates, date_diff('month', signed, ended) AS span FROM {DATED_ACCOUNTS})
"""

ACCOUNTS_BY_PROVINCE = """
    SELECT province, count(*) AS n_accounts, count(*) / (SELECT count(province) FROM accounts) AS account_share
    FROM accounts
    WHERE province IS NOT NULL
    GROUP BY province
"""

PROVINCE_EXTREMES = " UNION ALL ".join(f"""
    SELECT '{side}' AS side, (row_number() OVER (ORDER BY n_accounts {direction}, province))::INT AS place,
        province, n_accounts
    FROM ({ACCOUNTS_BY_PROVINCE})
    QUALIFY place <= 10
    """ for side, direction in (("top", "DESC"), ("bottom", "ASC")))

SIGNUPS_BY_YEAR = f"""
    SELECT year(signed)::INT AS signup_year, count(*) AS n_accounts
    FROM {DATED_ACCOUNTS}
    WHERE signed IS NOT NULL
    GROUP BY ALL
"""

LIFETIME_STATS = " UNION ALL ".join(
    f"""
    SELECT '{cohort}' AS cohort, count(lifetime) AS n_accounts, trunc(avg(lifetime))::BIGINT AS mean_days,
        trunc(median(lifetime))::BIGINT AS median_days
    FROM (SELECT ended - coalesce(renewed, signed) AS lifetime FROM {DATED_ACCOUNTS} WHERE {condition})
    """
    for cohort, condition in (
        ("never_renewed", "renewed IS NULL"),
        ("renewed", "renewed IS NOT NULL"),
        ("all", "true"),
    )
)

DESCRIBE_COLUMNS = f"WITH months AS MATERIALIZED {CURRENT_SNAPSHOTS}" + " UNION ALL ".join(
    f"""
    SELECT '{name}' AS measure_name, count(x) AS n_values, avg(x) AS mean_value, stddev_samp(x) AS std_value,
        min(x) AS min_value, {quartiles("x")}, max(x) AS max_value
    FROM (SELECT {name}::DOUBLE AS x FROM months)
    """ for name in MEASURES
)

CORRELATIONS = f"WITH months AS MATERIALIZED {CURRENT_SNAPSHOTS}" + " UNION ALL ".join(
    f"""
    SELECT '{a}' AS measure_a, '{b}' AS measure_b, count(*) AS n_rows,
        CASE WHEN min({a}) < max({a}) AND min({b}) < max({b}) THEN corr({a}, {b}) END AS correlation
    FROM months
    WHERE {a} IS NOT NULL AND {b} IS NOT NULL
    """ for a, b in combinations(sorted(MEASURES), 2)
)

PERIOD_COVERAGE = f"""
    WITH dated AS (SELECT account_id, {MONTH} AS seen FROM snapshots),
    spans AS (
        SELECT account_id, min(seen) AS opens, max(seen) AS closes, list(seen) AS present FROM dated GROUP BY ALL
    ),
    calendar AS (
        SELECT unnest(generate_series(min(seen), max(seen), INTERVAL 1 MONTH))::DATE AS month_period FROM dated
    )
    SELECT month_period,
        (SELECT count(*) FROM dated WHERE seen = month_period) AS raw_rows,
        (SELECT count(DISTINCT account_id) FROM dated WHERE seen = month_period) AS n_accounts,
        (SELECT count(*) FROM spans WHERE opens = month_period) AS first_seen,
        (SELECT count(*) FROM spans WHERE closes = month_period) AS last_seen,
        (SELECT count(*) FROM spans
            WHERE opens < month_period AND closes > month_period AND NOT list_contains(present, month_period))
            AS gap_accounts
    FROM calendar
"""

MONTHLY_TREND = f"""
    SELECT {MONTH} AS month_period, count(*) AS n_accounts, {_total("contracted_ads", "contracted_ads")},
        {_total("published_ads", "published_ads")}, coalesce(sum(monthly_total_invoice), 0) AS total_invoice
    FROM {CURRENT_SNAPSHOTS}
    GROUP BY period_int
"""

FUNNEL_REPORT = f"""
    SELECT month_period, funnel_rows, visits, calls, emails, leads,
        {ratio_or_zero("calls", "visits")} AS calls_per_visit, {ratio_or_zero("emails", "visits")} AS emails_per_visit,
        {ratio_or_zero("leads", "visits")} AS leads_per_visit,
        {ratio_or_zero("unique_ads", "distinct_ads")} AS unique_per_distinct_ad
    FROM (
        SELECT {MONTH} AS month_period, {count_where("in_funnel")} AS funnel_rows,
            {_total("visits", "visits", "in_funnel")}, {_total("total_calls", "calls", "in_funnel")},
            {_total("total_emails", "emails", "in_funnel")}, {_total("leads", "leads", "in_funnel")},
            {_total("unique_published_ads", "unique_ads", "has_ads")},
            {_total("distinct_ads", "distinct_ads", "has_ads")}
        FROM (
            SELECT *,
                monthly_visits + monthly_total_calls + monthly_total_emails + monthly_leads IS NOT NULL AS in_funnel,
                monthly_unique_published_ads + monthly_distinct_ads IS NOT NULL AS has_ads
            FROM {CURRENT_SNAPSHOTS}
        )
        GROUP BY period_int
    )
"""

_ENGAGEMENT_TOTALS = ", ".join(
    _total(name, name) for name in ("published_ads", "visits", "leads")
)
_TIERS = {
    "oro": "monthly_oro_ads > 0",
    "plata": "monthly_plata_ads > 0",
    "destacados": "monthly_destacados_ads > 0",
    "pepitas": "monthly_pepitas_ads > 0",
    "none": "monthly_oro_ads = 0 AND monthly_plata_ads = 0 AND monthly_destacados_ads = 0 AND monthly_pepitas_ads = 0",
}

PREMIUM_TIER_ENGAGEMENT = " UNION ALL ".join(f"""
    SELECT '{tier}' AS tier, *, {ratio_or_zero("visits", "published_ads")} AS visits_per_ad,
        {ratio_or_zero("leads", "published_ads")} AS leads_per_ad
    FROM (
        SELECT count(*) AS n_rows, {_ENGAGEMENT_TOTALS}
        FROM {CURRENT_SNAPSHOTS}
        WHERE monthly_published_ads + monthly_visits + monthly_leads IS NOT NULL AND {condition}
    )
    """ for tier, condition in _TIERS.items())

PROVINCE_PERFORMANCE = f"""
    SELECT *, total_invoice / n_accounts AS invoice_per_account, {ratio_or_zero("leads", "visits")} AS leads_per_visit
    FROM (
        SELECT province, count(DISTINCT account_id) AS n_accounts, count(*) AS n_rows,
            coalesce(sum(monthly_total_invoice), 0) AS total_invoice, {_ENGAGEMENT_TOTALS}
        FROM {CURRENT_SNAPSHOTS} LEFT JOIN accounts USING (account_id)
        GROUP BY province
    )
"""

ACCOUNT_HISTORY = f"""
    SELECT account_id, month_period, period_int IS NOT NULL AS has_snapshot, has_active_contract, monthly_published_ads,
        monthly_total_invoice, coalesce(made, 0) AS n_requests,
        first_contract_date, latest_new_contract_date, contract_churn_date
    FROM (SELECT *, {MONTH} AS month_period FROM {CURRENT_SNAPSHOTS})
    FULL JOIN (SELECT account_id, {REQUEST_MONTH} AS month_period, count(*) AS made FROM {REQUESTS} GROUP BY ALL)
        USING (account_id, month_period)
    LEFT JOIN accounts USING (account_id)
    WHERE month_period IS NOT NULL
        AND account_id = (SELECT min(account_id) FROM snapshots SEMI JOIN withdrawals USING (account_id))
"""

ORDERED_PREVIEW = f"""
    SELECT (row_number() OVER (ORDER BY account_id, period_int))::INT AS place, account_id, period_int,
        has_active_contract, monthly_published_ads, monthly_total_invoice
    FROM {CURRENT_SNAPSHOTS}
    QUALIFY place <= 30
"""
