"""DuckDB SQL for the expected results of the merge and export jobs."""

from holdfast.plans.labelling_sql import LABELLED_PANEL
from holdfast.plans.shared_sql import CURRENT_SNAPSHOTS, count_where

SNAPSHOT_UPSERT = f"SELECT * FROM {CURRENT_SNAPSHOTS}"

ACCOUNT_DIMENSION_MERGE = """
    SELECT * EXCLUDE (is_stored),
        CASE WHEN is_stored THEN 'kept' WHEN account_id IN (SELECT account_id FROM accounts) THEN 'updated'
            ELSE 'inserted' END AS merge_action
    FROM (SELECT *, true AS is_stored FROM accounts UNION ALL BY NAME SELECT *, false AS is_stored FROM account_updates)
    QUALIFY row_number() OVER (PARTITION BY account_id ORDER BY updated_at DESC NULLS LAST, is_stored DESC) = 1
"""

PANEL_MONTHLY_REFRESH = f"""
    WITH known_snapshots AS (FROM snapshots WHERE loaded_at < TIMESTAMP '2024-12-10'),
    known_withdrawals AS (FROM withdrawals WHERE withdrawal_creation_date < TIMESTAMP '2024-12-10'),
    earlier AS (
        WITH snapshots AS (FROM known_snapshots), withdrawals AS (FROM known_withdrawals) FROM ({LABELLED_PANEL})
    ),
    later AS ({LABELLED_PANEL})
    SELECT account_id, period_int,
        CASE WHEN o.churn IS NULL THEN 'insert' WHEN n.churn IS NULL THEN 'delete' ELSE 'update' END AS merge_action,
        o.churn AS old_churn, n.churn AS new_churn
    FROM (FROM earlier EXCEPT FROM later) o FULL JOIN (FROM later EXCEPT FROM earlier) n USING (account_id, period_int)
"""

PREDICTIONS_EXPORT = f"""
    SELECT model_name || '_' || strftime(run_at, '%Y-%m-%d %H-%M-%S') AS export_name, model_name, count(*) AS n_rows,
        count(DISTINCT account_id) AS n_accounts, min(month_period) AS first_month, max(month_period) AS last_month,
        count(y) AS labelled, {count_where("y = 1")} AS churners, count(y_pred) AS scored,
        coalesce(sum(y_pred), 0) AS score_sum
    FROM past_predictions
    GROUP BY ALL
"""

CURRENT_RISK_MERGE = """
    SELECT DISTINCT ON (account_id) account_id, month_period, model_name, run_at, y_pred
    FROM past_predictions
    WHERE y_pred IS NOT NULL
    ORDER BY month_period DESC, run_at DESC, model_name DESC, y_pred DESC
"""

PREDICTION_OUTCOME_BACKFILL = f"""
    SELECT model_name, run_at, account_id, month_period, max(y_pred) AS y_pred, max(y) AS recorded_y, churn AS outcome,
        CASE WHEN churn IS NULL THEN 'unmatched' WHEN max(y) IS NULL THEN 'filled'
            WHEN max(y) = churn THEN 'confirmed' ELSE 'revised' END AS status
    FROM past_predictions LEFT JOIN ({LABELLED_PANEL}) USING (account_id, month_period)
    GROUP BY model_name, run_at, account_id, month_period, churn
"""
