"""DuckDB reference SQL for the evaluation queries."""

from holdfast.plans.shared_sql import count_where, quartiles

_LABELLED_PREDICTIONS = "(SELECT *, y AS churn, y_pred AS prob FROM past_predictions WHERE y + y_pred IS NOT NULL)"


def _log_loss_sql(probability_col: str) -> str:
    return f"avg(-ln(greatest(CASE WHEN churn = 1 THEN {probability_col} ELSE 1 - {probability_col} END, 1e-16)))"


def _ranking_metrics_sql(scores_table: str, group_keys: str) -> str:
    """Build SQL for ROC-AUC and average precision, both computed as means over churners.

    ROC-AUC averages the share of non-churners each churner outranks; average precision averages the
    precision at each churner's score.
    """
    return f"""
    SELECT {group_keys}, count(*) AS n_rows, sum(churn)::BIGINT AS churners,
        CASE WHEN min(churn) < max(churn)
            THEN avg(stayers_up_to - stayers_tied / 2) FILTER (churn = 1) / sum(1 - churn) END AS roc_auc,
        CASE WHEN min(churn) < max(churn) THEN avg(hit_rate) FILTER (churn = 1) END AS average_precision
    FROM (
        SELECT *, sum(1 - churn) OVER (PARTITION BY {group_keys} ORDER BY prob) AS stayers_up_to,
            sum(1 - churn) OVER (PARTITION BY {group_keys}, prob) AS stayers_tied,
            avg(churn) OVER (PARTITION BY {group_keys} ORDER BY prob DESC) AS hit_rate
        FROM {scores_table}
    )
    GROUP BY {group_keys}
    """


RANKING_METRICS = _ranking_metrics_sql(_LABELLED_PREDICTIONS, "model_name, run_at")

FOLD_RANKING = _ranking_metrics_sql("past_fold_scores", "fold, split")

LOG_LOSS = f"""
    SELECT model_name, month_period, count(*) AS n_rows, avg(y) AS churn_rate, avg(y_pred) AS mean_score,
        {_log_loss_sql("prob")} AS logloss
    FROM {_LABELLED_PREDICTIONS}
    GROUP BY ALL
"""

_CURVE_POINTS = """(
    SELECT *, nullif(max(tp) OVER splits, 0) AS churners, nullif(max(fp) OVER splits, 0) AS stayers
    FROM (
        SELECT fold, split, dense_rank() OVER downwards AS point_no, prob AS threshold,
            (sum(churn) OVER downwards)::BIGINT AS tp, (sum(1 - churn) OVER downwards)::BIGINT AS fp
        FROM past_fold_scores
        WINDOW downwards AS (PARTITION BY fold, split ORDER BY prob DESC)
        UNION SELECT fold, split, 0, NULL, 0, 0 FROM past_fold_scores
    )
    WINDOW splits AS (PARTITION BY fold, split)
)"""

ROC_CURVE = f"""
    SELECT fold, split, point_no, threshold, tp, fp, tp / churners AS tpr, fp / stayers AS fpr FROM {_CURVE_POINTS}
"""

PR_CURVE = f"""
    SELECT fold, split, point_no, threshold, tp + fp AS flagged, tp,
        CASE WHEN point_no = 0 THEN 1 ELSE tp / (tp + fp) END AS precision_rate, tp / churners AS recall_rate
    FROM {_CURVE_POINTS}
"""

BASELINE_METRICS = f"""
    SELECT fold, split, count(*) AS n_rows, avg(churn) AS prevalence, baseline_score,
        CASE WHEN min(churn) < max(churn) THEN 0.5::DOUBLE END AS roc_auc,
        CASE WHEN min(churn) < max(churn) THEN avg(churn) END AS average_precision,
        CASE WHEN min(churn) < max(churn) THEN (1 + avg(churn)) / 2 END AS pr_auc, {_log_loss_sql("baseline_score")} AS logloss
    FROM (
        SELECT *, coalesce(avg(churn) FILTER (split = 'train') OVER (PARTITION BY fold), 0) AS baseline_score
        FROM past_fold_scores
    )
    GROUP BY fold, split, baseline_score
"""

FOLD_METRICS = f"""
    WITH strips AS (
        SELECT fold, split,
            (recall_rate - lag(recall_rate) OVER curve) * (precision_rate + lag(precision_rate) OVER curve) / 2 AS area
        FROM ({PR_CURVE})
        WINDOW curve AS (PARTITION BY fold, split ORDER BY point_no)
    ),
    splits AS (
        SELECT *, CASE WHEN roc_auc IS NOT NULL THEN area END AS pr_auc
        FROM ({FOLD_RANKING}) JOIN (SELECT fold, split, sum(area) AS area FROM strips GROUP BY ALL) USING (fold, split)
    )
    SELECT fold, (fold + INTERVAL 7 MONTH)::DATE AS val_month,
        max(roc_auc) FILTER (split = 'train') AS model_train_roc_auc,
        max(roc_auc) FILTER (split = 'val') AS model_val_roc_auc, 0.5::DOUBLE AS baseline_roc_auc,
        max(pr_auc) FILTER (split = 'train') AS model_train_pr_auc,
        max(pr_auc) FILTER (split = 'val') AS model_val_pr_auc,
        max(churners / n_rows) FILTER (split = 'val') AS baseline_pr_auc
    FROM splits
    GROUP BY fold
"""

SCORE_HISTOGRAM = """
    SELECT bin_no, bin_no * 0.05::DOUBLE AS bin_centre, count(*) AS n_rows, sum(churn)::BIGINT AS churners
    FROM (SELECT ceil(prob / 0.05::DOUBLE - 0.5)::INT AS bin_no, churn FROM past_fold_scores WHERE split = 'val')
    GROUP BY bin_no
"""

LEARNING_CURVE = """
    SELECT * EXCLUDE (opening), (logloss - opening) / nullif(opening, 0) AS norm_logloss
    FROM (
        SELECT *, first_value(logloss IGNORE NULLS) OVER (PARTITION BY backtest_id, fold, split ORDER BY n_trees)
            AS opening
        FROM (SELECT DISTINCT * FROM past_losses)
    )
"""

LEARNING_CURVE_BAND = f"""
    SELECT backtest_id, n_trees, count(*) AS n_folds, avg(norm_logloss) AS mean_loss,
        quantile_cont(norm_logloss, 0.1) AS p10, quantile_cont(norm_logloss, 0.9) AS p90
    FROM ({LEARNING_CURVE})
    WHERE split = 'eval' AND norm_logloss IS NOT NULL
    GROUP BY ALL
"""

LEARNING_CURVE_SPREAD = f"""
    SELECT backtest_id, split, n_trees, count(*) AS n_folds, min(norm_logloss) AS min_loss,
        {quartiles("norm_logloss")}, max(norm_logloss) AS max_loss
    FROM ({LEARNING_CURVE})
    WHERE norm_logloss IS NOT NULL AND (n_trees < 40 OR n_trees % 10 = 0)
    GROUP BY ALL
"""

TOP_FEATURES = """
    SELECT backtest_id,
        (row_number() OVER (PARTITION BY backtest_id ORDER BY mean_importance DESC, feature))::INT AS place,
        feature, n_folds, mean_importance
    FROM (
        SELECT backtest_id, feature, count(*) AS n_folds, avg(importance ORDER BY importance) AS mean_importance
        FROM (SELECT DISTINCT * FROM past_gains WHERE importance <> 0)
        GROUP BY ALL
    )
    QUALIFY place <= 10
"""

THRESHOLD_SWEEP = f"""
    SELECT *, (600 * tp - 100 * fp)::DOUBLE AS net_profit, (600 * tp - 100 * fp) / nullif(tp + fp, 0) AS roi
    FROM (
        SELECT fold, step, step * 0.01::DOUBLE AS threshold,
            {count_where("prob >= step * 0.01::DOUBLE AND churn = 1")} AS tp,
            {count_where("prob >= step * 0.01::DOUBLE AND churn = 0")} AS fp
        FROM (SELECT *, unnest(range(101))::INT AS step FROM past_fold_scores WHERE split = 'val')
        GROUP BY fold, step
    )
"""

THRESHOLD_SPREAD = " UNION ALL ".join(f"""
    SELECT step, '{metric}' AS metric, step * 0.01::DOUBLE AS threshold, count({metric}) AS n_folds,
        min({metric}) AS min_value, {quartiles(metric)}, max({metric}) AS max_value
    FROM (SELECT unnest(range(0, 37, 2))::INT AS step) LEFT JOIN ({THRESHOLD_SWEEP}) USING (step)
    GROUP BY step
    """ for metric in ("net_profit", "roi"))

BEST_THRESHOLD = " UNION ALL ".join(f"""
    SELECT fold, '{objective}' AS objective, step, threshold, tp, fp, net_profit, roi
    FROM ({THRESHOLD_SWEEP})
    QUALIFY row_number() OVER (PARTITION BY fold ORDER BY {objective} DESC NULLS LAST, step) = 1
    """ for objective in ("net_profit", "roi"))

LIFT_BY_DECILE = """
    WITH placed AS (
        SELECT fold, prob, row_number() OVER (PARTITION BY fold ORDER BY prob DESC) - 1 AS ahead,
            avg(churn) OVER (PARTITION BY fold, prob) AS chance, count(*) OVER (PARTITION BY fold) AS n_rows
        FROM past_fold_scores
        WHERE split = 'val'
    ),
    cuts AS (
        SELECT *, n_rows * decile / 10 AS contacts FROM (SELECT *, unnest(range(1, 11))::INT AS decile FROM placed)
    )
    SELECT fold, decile, min(prob) FILTER (ahead < contacts) AS threshold, contacts,
        sum(chance * greatest(0, least(1, contacts - ahead))) / nullif(sum(chance), 0) AS captured,
        captured * 10 / decile AS lift
    FROM cuts
    GROUP BY fold, decile, contacts
"""

RETENTION_CAMPAIGN_LIST = """
    WITH run AS (
        FROM past_predictions WHERE y_pred IS NOT NULL QUALIFY rank() OVER (ORDER BY run_at DESC, model_name DESC) = 1
    ),
    chosen AS (
        SELECT threshold
        FROM (SELECT unnest(range(101)) * 0.01::DOUBLE AS threshold) LEFT JOIN run ON y_pred >= threshold
        GROUP BY threshold
        ORDER BY coalesce(sum(700 * y - 100), 0) DESC, threshold
        LIMIT 1
    ),
    newest AS (
        SELECT account_id, month_period, max(y_pred) AS y_pred
        FROM run
        WHERE month_period = (SELECT max(month_period) FROM run)
        GROUP BY ALL
    )
    SELECT account_id, month_period, row_number() OVER (ORDER BY y_pred DESC, account_id) AS place, province, y_pred,
        threshold, 700 * y_pred - 100 AS expected_profit
    FROM newest JOIN chosen ON y_pred >= threshold LEFT JOIN accounts USING (account_id)
"""
