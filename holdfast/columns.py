"""Measure and feature column names, in schema order."""

ACCOUNT_MONTH_KEY = ("account_id", "period_int")

# Monthly activity measures in a snapshot.
MEASURES = (
    "monthly_published_ads",
    "monthly_unique_published_ads",
    "monthly_contracted_ads",
    "monthly_oro_ads",
    "monthly_plata_ads",
    "monthly_destacados_ads",
    "monthly_pepitas_ads",
    "monthly_leads",
    "monthly_visits",
    "monthly_shows",
    "monthly_total_phone_views",
    "monthly_total_calls",
    "monthly_total_emails",
    "monthly_unique_calls",
    "monthly_unique_emails",
    "monthly_unique_leads",
    "monthly_total_invoice",
    "monthly_distinct_ads",
    "monthly_avg_ad_price",
)
MONEY_MEASURES = ("monthly_total_invoice", "monthly_avg_ad_price")

# Maps each premium ad tier to its ad count column.
PREMIUM_TIERS = {
    tier: f"monthly_{tier}_ads" for tier in ("oro", "plata", "destacados", "pepitas")
}
PREMIUM_TOTAL = "monthly_total_premium_ads"

# Maps each usage, engagement and cost ratio to its (numerator, denominator) columns.
RATIOS = {
    "ratio_published_contracted": ("monthly_published_ads", "monthly_contracted_ads"),
    "ratio_unique_published": ("monthly_unique_published_ads", "monthly_published_ads"),
    "ratio_premium_ads": (PREMIUM_TOTAL, "monthly_published_ads"),
    "leads_per_published_ad": ("monthly_leads", "monthly_published_ads"),
    "leads_per_premium_ad": ("monthly_leads", PREMIUM_TOTAL),
    "visits_per_published_ad": ("monthly_visits", "monthly_published_ads"),
    "leads_per_visit": ("monthly_leads", "monthly_visits"),
    "leads_per_shows": ("monthly_leads", "monthly_shows"),
    "invoice_per_published_ad": ("monthly_total_invoice", "monthly_published_ads"),
    "invoice_per_lead": ("monthly_total_invoice", "monthly_leads"),
}

CONTRACT_DATES = (
    "first_contract_date",
    "latest_new_contract_date",
    "contract_churn_date",
)
CONTRACT_AGES = ("tenure", "months_since_last_contract")
TIME_FEATURES = (*CONTRACT_AGES, "has_renewed")

# Window size and input columns for the rolling mean and delta-from-mean features.
ROLLING_MONTHS = 3
ROLLING_MEASURES = (
    "monthly_leads",
    "monthly_visits",
    "monthly_total_invoice",
    "monthly_avg_ad_price",
    "monthly_published_ads",
    "monthly_contracted_ads",
    *RATIOS,
)


def rolling_name(column: str, statistic: str, months: int = ROLLING_MONTHS) -> str:
    """Return the column name for a rolling statistic, such as ``monthly_leads_3_months_mean``."""
    return f"{column}_{months}_months_{statistic}"


ROLLING_MEAN_COLUMNS = tuple(
    rolling_name(column, "mean") for column in ROLLING_MEASURES
)
ROLLING_DELTA_COLUMNS = tuple(
    rolling_name(column, "mean_delta") for column in ROLLING_MEASURES
)

ID_AND_LABEL_COLUMNS = (*ACCOUNT_MONTH_KEY, "month_period", "churn")
CANDIDATE_FEATURES = (
    *TIME_FEATURES,
    PREMIUM_TOTAL,
    *MEASURES,
    *RATIOS,
    *ROLLING_MEAN_COLUMNS,
    *ROLLING_DELTA_COLUMNS,
)

# Models exclude columns that are often null. They also exclude the two contract ages, which would
# otherwise dominate the features an account manager can act on.
SPARSE_FEATURES = (
    "monthly_distinct_ads",
    "monthly_avg_ad_price",
    "monthly_avg_ad_price_3_months_mean",
    "monthly_avg_ad_price_3_months_mean_delta",
)
MODEL_FEATURES = tuple(
    name for name in CANDIDATE_FEATURES if name not in SPARSE_FEATURES + CONTRACT_AGES
)
