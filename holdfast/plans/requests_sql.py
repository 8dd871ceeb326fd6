"""DuckDB SQL equivalents of the cancellation request queries."""

from holdfast.plans.shared_sql import (
    DATED_ACCOUNTS,
    ENDS_CONTRACT,
    IS_CHURN,
    IS_CONTRACT_CHANGE,
    IS_LENIENT_CHURN,
    REQUEST_MONTH,
    REQUESTS,
    count_where,
)

FLAG_CHURN_EVENTS = f"""
    SELECT withdrawal_id, account_id, {REQUEST_MONTH} AS withdrawal_month,
        ({REQUEST_MONTH} - INTERVAL 1 MONTH)::DATE AS predict_month, ({IS_CHURN})::INT AS churn,
        ({IS_LENIENT_CHURN})::INT AS churn_lenient, ({IS_CONTRACT_CHANGE})::INT AS contract_change
    FROM {REQUESTS}
"""

WITHDRAWALS_PER_ACCOUNT = f"""
    SELECT account_id, count(*) AS num_withdrawals,
        coalesce(string_agg(DISTINCT withdrawal_type, ', ' ORDER BY withdrawal_type), '') AS withdrawal_types
    FROM {REQUESTS}
    GROUP BY account_id
"""

TOP_WITHDRAWERS = f"""
    SELECT (row_number() OVER (ORDER BY num_withdrawals DESC, account_id))::INT AS place, *
    FROM ({WITHDRAWALS_PER_ACCOUNT})
    WHERE num_withdrawals > 1
    QUALIFY place <= 10
"""

REPEAT_WITHDRAWERS = f"""
    SELECT account_id, count(*) AS n_requests, min(withdrawal_creation_date) AS first_request_at,
        max(withdrawal_creation_date) AS last_request_at, count(*) OVER () AS total_accounts
    FROM {REQUESTS}
    WHERE {IS_CONTRACT_CHANGE}
    GROUP BY account_id
    HAVING count(*) > 1
"""

WIN_BACK_RATE = " UNION ALL ".join(
    f"""
    SELECT '{rule_name}' AS rule_name, count(*) AS withdrawn, {count_where("renewed::TIMESTAMP > first_made")} AS returned,
        100 * returned / nullif(withdrawn, 0) AS return_rate_pct
    FROM (SELECT account_id, min(withdrawal_creation_date) AS first_made FROM withdrawals WHERE {condition} GROUP BY ALL)
    LEFT JOIN {DATED_ACCOUNTS} USING (account_id)
    """
    for rule_name, condition in (
        ("contract_change", IS_CONTRACT_CHANGE),
        ("churn", IS_CHURN),
    )
)

WITHDRAWAL_REPORT = f"""
    SELECT *, (sum(n_requests) OVER (PARTITION BY withdrawal_month))::BIGINT AS month_requests,
        (sum(n_requests) OVER (PARTITION BY withdrawal_reason))::BIGINT AS reason_requests
    FROM (
        SELECT {REQUEST_MONTH} AS withdrawal_month, withdrawal_reason, count(*) AS n_requests
        FROM {REQUESTS}
        GROUP BY ALL
    )
"""

OPT_OUT_SHARE = f"""
    SELECT count(*) AS n_accounts, {count_where("asked")} AS opted_out, avg(asked::INT) AS opt_out_share
    FROM (SELECT account_id IN (SELECT account_id FROM withdrawals WHERE {ENDS_CONTRACT}) AS asked FROM accounts)
"""
