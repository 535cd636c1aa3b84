"""Cluster customers into profiles by their deposit and loan holdings."""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import SQLTransformer, StandardScaler, VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tenorbook.analytics.accounts import ACCOUNT_KEYS
from tenorbook.books import DEPOSITS, LOANS
from tenorbook.functions.exact import total, to_wide_decimal
from tenorbook.functions.rules import in_book
from tenorbook.sources.scratch import materialize

NUM_PROFILES = 5
HOLDING_COLUMNS = ["demand_days", "term_days", "loan_days", "accounts"]


def aggregate_customer_holdings(snapshots: DataFrame) -> DataFrame:
    """Return each customer's account count and balance-days by product type."""
    is_demand = F.isnull("maturity_date")
    product_filters = {
        "demand_days": in_book(DEPOSITS) & is_demand,
        "term_days": in_book(DEPOSITS) & ~is_demand,
        "loan_days": in_book(LOANS),
    }

    def sum_balance_days(condition: Column) -> Column:
        return total(to_wide_decimal("balance"), condition & (F.col("balance") > 0))

    return (
        snapshots.groupBy("customer_id", *ACCOUNT_KEYS)
        .agg(
            *(
                sum_balance_days(condition).alias(name)
                for name, condition in product_filters.items()
            )
        )
        .groupBy("customer_id")
        .agg(
            *(F.sum(name).alias(name) for name in product_filters),
            F.count("*").alias("accounts"),
        )
    )


def profile_customers(
    snapshots: DataFrame, model_path: str, n_profiles: int = NUM_PROFILES
) -> DataFrame:
    """Cluster customers by standardised log holdings, and save the scaler and k-means model."""
    holdings = materialize(aggregate_customer_holdings(snapshots))
    if holdings.isEmpty():
        return holdings.withColumn("cluster", F.lit(0))
    log_exprs = ", ".join(f"log1p({name}) AS log_{name}" for name in HOLDING_COLUMNS)
    stages = [
        SQLTransformer(statement=f"SELECT *, {log_exprs} FROM __THIS__"),
        VectorAssembler(
            inputCols=[f"log_{name}" for name in HOLDING_COLUMNS], outputCol="logs"
        ),
        StandardScaler(inputCol="logs", outputCol="features", withMean=True),
        # The block solver fails when all customers have identical features.
        KMeans(
            k=n_profiles,
            predictionCol="cluster",
            solver="row",
            maxIter=100,
            tol=1e-3,
            seed=0,
        ),
    ]
    model = Pipeline(stages=stages).fit(holdings)
    model.save(model_path)
    return model.transform(holdings).select("customer_id", *HOLDING_COLUMNS, "cluster")
