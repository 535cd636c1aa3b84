"""Train a deposit bucket classifier on manually labelled accounts, allowing for label noise."""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import DecisionTreeClassifier
from pyspark.ml.feature import IndexToString, SQLTransformer, VectorAssembler
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tenorbook.analytics.accounts import get_first_account_records
from tenorbook.books import DEPOSITS
from tenorbook.functions.choices import code_index
from tenorbook.functions.dates import tenor_days
from tenorbook.operators.classify import with_supplied_bucket
from tenorbook.sources.scratch import materialize

# Require more than one account per leaf, since a single account may be mislabelled.
ACCOUNTS_PER_RULE = 2

_FEATURES_SQL = """
    SELECT *, tenor_days IS NOT NULL AS has_tenor, coalesce(tenor_days, 0) AS tenor FROM __THIS__
"""


def build_account_features(deposits: DataFrame, indicators: DataFrame) -> DataFrame:
    """Build date features from each account's first record, with its ``supplied_code`` if any."""
    return with_supplied_bucket(get_first_account_records(deposits), indicators).select(
        "account_id",
        tenor_days().alias("tenor_days"),
        F.isnotnull("maturity_date").alias("has_maturity"),
        "supplied_code",
    )


def fit_bucket_model(accounts: DataFrame) -> PipelineModel | None:
    """Fit a decision tree that adds ``predicted_code``, or return None if no account is labelled.

    The tree is trained on counts per tenor and label, so its cost doesn't grow with the number of
    accounts.
    """
    codes = list(DEPOSITS.buckets)
    label = code_index("supplied_code", codes).cast("double")
    labelled = accounts.dropna(subset="supplied_code")
    grouped = labelled.groupBy("tenor_days", "has_maturity", label.alias("label"))
    counts = materialize(grouped.count())
    n_examples = counts.agg(F.sum("count")).first()[0]
    if not n_examples:
        return None
    tree = DecisionTreeClassifier(
        weightCol="count",
        impurity="entropy",
        maxDepth=10,
        maxBins=2048,
        minWeightFractionPerNode=min((ACCOUNTS_PER_RULE - 0.5) / n_examples, 0.25),
        seed=0,
    )
    stages = [
        SQLTransformer(statement=_FEATURES_SQL),
        VectorAssembler(
            inputCols=["has_maturity", "has_tenor", "tenor"], outputCol="features"
        ),
        tree,
        IndexToString(inputCol="prediction", outputCol="predicted_code", labels=codes),
    ]
    label_metadata = {"ml_attr": {"type": "nominal", "vals": codes}}
    return Pipeline(stages=stages).fit(counts.withMetadata("label", label_metadata))


def predict_buckets(
    deposits: DataFrame, indicators: DataFrame, model_path: str
) -> DataFrame:
    """Train on the labelled accounts, save the model and predict buckets for unlabelled ones."""
    accounts = materialize(build_account_features(deposits, indicators))
    unlabelled = accounts.filter(F.isnull("supplied_code"))
    if model := fit_bucket_model(accounts):
        model.save(model_path)
        predictions = model.transform(unlabelled)
    else:
        predictions = unlabelled.withColumn(
            "predicted_code", F.lit(None).cast("string")
        )
    return predictions.select("account_id", "tenor_days", "predicted_code")
