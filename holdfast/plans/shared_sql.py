"""DuckDB SQL fragments shared across queries."""

CHANGE_REASONS = "('Upselling-cambio de contrato', 'Cambio a Bundle Online', 'Cambio de Contrato/propuesta/producto')"

ENDS_CONTRACT = (
    "withdrawal_type = 'TOTAL' AND withdrawal_status IS DISTINCT FROM 'Denegada'"
)
IS_CONTRACT_CHANGE = (
    f"({ENDS_CONTRACT} AND withdrawal_reason IN {CHANGE_REASONS}) IS TRUE"
)
IS_LENIENT_CHURN = (
    f"({ENDS_CONTRACT} AND (withdrawal_reason IN {CHANGE_REASONS}) IS NOT TRUE) IS TRUE"
)
IS_CHURN = (
    f"(withdrawal_type = 'TOTAL' AND withdrawal_status <> 'Denegada' AND withdrawal_reason NOT IN {CHANGE_REASONS})"
    " IS TRUE"
)

MONTH = "make_date(period_int // 100, period_int % 100, 1)"
REQUEST_MONTH = "date_trunc('month', withdrawal_creation_date)::DATE"

REQUESTS = "(SELECT DISTINCT * FROM withdrawals)"

CURRENT_SNAPSHOTS = """(
    SELECT DISTINCT s.* REPLACE (
        CASE WHEN NOT isnan(monthly_total_invoice) THEN monthly_total_invoice END AS monthly_total_invoice,
        CASE WHEN NOT isnan(monthly_avg_ad_price) THEN monthly_avg_ad_price END AS monthly_avg_ad_price
    )
    FROM snapshots s
    JOIN (SELECT account_id, period_int, max(loaded_at) AS loaded_at FROM snapshots GROUP BY ALL)
        USING (account_id, period_int, loaded_at)
)"""


def _parse_date_sql(column: str) -> str:
    date_expr = f"try_cast({column} AS DATE)"
    return f"CASE WHEN length({column}) = 10 AND year({date_expr}) > 0 AND {date_expr}::VARCHAR = {column} THEN {date_expr} END"


DATED_ACCOUNTS = f"""(
    SELECT *, {_parse_date_sql("first_contract_date")} AS signed, {_parse_date_sql("latest_new_contract_date")} AS renewed,
        {_parse_date_sql("contract_churn_date")} AS ended
    FROM accounts
)"""


def period_before(date_expr: str, months: int = 1) -> str:
    return f"strftime(date_trunc('month', {date_expr}) - INTERVAL {months} MONTH, '%Y%m')::INT"


def ratio_or_zero(numerator: str, denominator: str) -> str:
    return f"CASE WHEN {denominator} > 0 THEN ({numerator})::DOUBLE / ({denominator}) ELSE 0 END"


def count_where(condition: str) -> str:
    return f"count(*) FILTER ({condition})"


def churn_aggregates(count_alias: str = "n_rows") -> str:
    return f"count(*) AS {count_alias}, sum(churn)::BIGINT AS churners, avg(churn) AS churn_rate"


def quartiles(value_expr: str) -> str:
    return ", ".join(
        f"quantile_cont({value_expr}, {percentile / 100}) AS p{percentile}"
        for percentile in (25, 50, 75)
    )
