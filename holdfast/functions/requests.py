"""Predicates for classifying cancellation requests. They never evaluate to null."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from holdfast.config import REQUEST_TERMS, RequestTerms


def is_denied(terms: RequestTerms = REQUEST_TERMS) -> Column:
    """Check whether the request was denied."""
    return F.col("withdrawal_status").eqNullSafe(terms.denied)


def ends_contract(terms: RequestTerms = REQUEST_TERMS) -> Column:
    """Check whether the request covers the whole contract and is not marked as denied, regardless of reason."""
    return F.col("withdrawal_type").eqNullSafe(terms.whole_contract) & ~is_denied(terms)


def is_contract_change(terms: RequestTerms = REQUEST_TERMS) -> Column:
    """Check whether the request ends a contract to switch to another."""
    return ends_contract(terms) & _has_contract_change_reason(terms)


def is_churn(
    terms: RequestTerms = REQUEST_TERMS, accept_incomplete: bool = False
) -> Column:
    """Check whether the request ends a contract permanently. Requires status and reason unless ``accept_incomplete``."""
    churn_condition = ends_contract(terms) & ~_has_contract_change_reason(terms)
    if accept_incomplete:
        return churn_condition
    return (
        churn_condition
        & F.isnotnull("withdrawal_status")
        & F.isnotnull("withdrawal_reason")
    )


def _has_contract_change_reason(terms: RequestTerms) -> Column:
    return F.coalesce(
        F.col("withdrawal_reason").isin(list(terms.contract_changes)), F.lit(False)
    )
