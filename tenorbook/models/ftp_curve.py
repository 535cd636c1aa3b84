"""The transfer-pricing curve over tenor, for quoting a rate for any term."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tenorbook.analytics.accounts import get_first_account_records
from tenorbook.functions.dates import month_start, tenor_days

# Shorter terms are priced like demand money and lie off the curve.
MIN_TENOR_DAYS = 25
EPSILON = 1e-9


def _zero_if_negligible(value: Column) -> Column:
    return F.when(F.abs(value) <= EPSILON, 0.0).otherwise(value)


def fit_curves(snapshots: DataFrame) -> DataFrame:
    """Per book and opening month, the least-squares line of the FTP rate on log tenor.

    Each account counts once, by its first row. The fit is an aggregate, so it is computed in
    parts wherever the accounts are.
    """
    tenor = tenor_days()
    intercept = F.regr_intercept("vof_cof_rate", F.log(tenor))
    slope = F.regr_slope("vof_cof_rate", F.log(tenor))
    return (
        get_first_account_records(snapshots)
        .filter(F.isnotnull("vof_cof_rate") & (tenor >= MIN_TENOR_DAYS))
        .groupBy("book", month_start("open_date").alias("month_start"))
        .agg(
            F.count("*").alias("accounts"),
            _zero_if_negligible(intercept).alias("intercept"),
            _zero_if_negligible(slope).alias("slope"),
            _zero_if_negligible(intercept + slope * math.log(365)).alias(
                "one_year_rate"
            ),
            (F.min(tenor) < F.max(tenor)).alias("has_two_tenors"),
        )
        .filter("has_two_tenors")
        .drop("has_two_tenors")
    )
