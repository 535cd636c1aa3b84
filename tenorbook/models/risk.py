"""Score the risk of an account going overdue or settling early in the next 60 days.

An observation is an account snapshot on the 15th of a month. Its features use only data available
on that date; only the outcome label uses later data.
"""

from __future__ import annotations

from collections.abc import Collection
from dataclasses import dataclass
from datetime import date

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tenorbook.functions.dates import month_start, in_dates
from tenorbook.functions.exact import zero_if_null, safe_divide, total
from tenorbook.functions.rules import is_business
from tenorbook.operators.scaling import with_running_sums
from tenorbook.sources.frames import create_local_df
from tenorbook.sources.scratch import materialize

OBSERVATION_DAY = 15
HORIZON_DAYS = 60

_OBSERVATION_KEY = ["account_id", "process_dt"]


@dataclass(frozen=True)
class Observations:
    """Rows of ``account_id``, ``process_dt``, a boolean ``outcome`` column and numeric features."""

    rows: DataFrame
    outcome: str

    @property
    def features(self) -> list[str]:
        return [
            name
            for name in self.rows.columns
            if name not in (*_OBSERVATION_KEY, self.outcome)
        ]


def _is_open_on_observation_day() -> Column:
    return (F.dayofmonth("process_dt") == OBSERVATION_DAY) & F.isnull("close_date")


def _map_to_observation_dates(events: DataFrame) -> DataFrame:
    """Map each event to the observation dates whose horizon contains it, to allow an equi-join."""
    anchor_date = F.date_add(month_start(), OBSERVATION_DAY - 1)
    observation_dates = F.array(
        *(F.add_months(anchor_date, -n) for n in range(HORIZON_DAYS // 28 + 2))
    )
    return (
        events.withColumn("case_dt", F.explode(observation_dates))
        .filter(F.datediff("process_dt", "case_dt").between(1, HORIZON_DAYS))
        .withColumn("process_dt", F.col("case_dt"))
    )


def _build_features(spread: Column, **flags: Column) -> list[Column]:
    # A signed log transform preserves ordering while limiting the influence of mistyped rates.
    log_spread = F.signum(spread) * F.log1p(F.abs(spread))
    days_at_risk = F.least(
        F.datediff("maturity_date", "process_dt"), F.lit(HORIZON_DAYS)
    )
    features = {
        "spread": zero_if_null(log_spread),
        "spread_unknown": spread.isNull(),
        "time_at_risk": F.greatest(days_at_risk, F.lit(0)) / HORIZON_DAYS,
        **{name: flag.eqNullSafe(True) for name, flag in flags.items()},
    }
    return [value.cast("double").alias(name) for name, value in features.items()]


def arrears_cases(loans: DataFrame) -> Observations:
    """Build observations of open loans that are not past due, labeled with ``went_overdue``."""
    overdue = loans.filter(F.col("day_past_due") > 0).select(_OBSERVATION_KEY)
    future_overdue = (
        _map_to_observation_dates(overdue)
        .groupBy(_OBSERVATION_KEY)
        .agg(F.count("*").alias("overdue_rows"))
    )
    first_overdue = overdue.groupBy("account_id").agg(
        F.min("process_dt").alias("first_overdue")
    )
    features = _build_features(
        F.col("interest_rate") - F.col("vof_cof_rate"),
        was_overdue=F.col("first_overdue") < F.col("process_dt"),
    )
    labeled = (
        loans.filter(_is_open_on_observation_day() & (F.col("day_past_due") <= 0))
        .join(future_overdue, _OBSERVATION_KEY, "left")
        .join(first_overdue, "account_id", "left")
        .select(
            *_OBSERVATION_KEY,
            F.isnotnull("overdue_rows").alias("went_overdue"),
            *features,
        )
    )
    return Observations(labeled, "went_overdue")


def settlement_cases(deposits: DataFrame) -> Observations:
    """Build observations of active term deposits, labeled with ``settled_early``."""
    closures = _map_to_observation_dates(
        deposits.select(*_OBSERVATION_KEY, "close_date").dropna()
    )
    first_closures = closures.groupBy(_OBSERVATION_KEY).agg(
        F.min("close_date").alias("closed_on")
    )
    settled_early = (F.col("closed_on") < F.col("maturity_date")).eqNullSafe(True)
    features = _build_features(
        F.col("vof_cof_rate") - F.col("interest_rate"), business=is_business()
    )
    labeled = (
        deposits.filter(
            _is_open_on_observation_day()
            & (F.col("maturity_date") > F.col("process_dt"))
        )
        .join(first_closures, _OBSERVATION_KEY, "left")
        .select(*_OBSERVATION_KEY, settled_early.alias("settled_early"), *features)
    )
    return Observations(labeled, "settled_early")


def fit_risk_model(observations: Observations) -> PipelineModel:
    """Fit a logistic regression on distinct feature and label combinations, weighted by count.

    A pseudo-observation with weight 0.5 is added for each class as a prior, so a model can be
    fitted even when the training data has no positives.
    """
    features = observations.features
    label = F.col(observations.outcome).cast("double").alias("label")
    counts = observations.rows.groupBy(*features, label).agg(
        F.count("*").cast("double").alias("weight")
    )
    prior = create_local_df(
        counts.sparkSession,
        [(*[0.0] * len(features), outcome, 0.5) for outcome in (0.0, 1.0)],
        ", ".join(f"{name} double" for name in counts.columns),
    )
    stages = [
        VectorAssembler(inputCols=features, outputCol="features"),
        LogisticRegression(weightCol="weight", regParam=0.001, tol=1e-10),
    ]
    return Pipeline(stages=stages).fit(
        materialize(counts.unionByName(prior).hint("rebalance"))
    )


def evaluate_auc(scored: DataFrame, label_col: str) -> DataFrame:
    """Return one row with the observation count, the positive count and the exact ROC AUC."""
    score_counts = scored.groupBy("score").agg(
        F.count_if(label_col).alias("positives"),
        F.count_if(~F.col(label_col)).alias("negatives"),
    )
    ranked = with_running_sums(
        score_counts, [], ["score"], {"passed": F.col("negatives")}
    )
    concordant_pairs = F.col("positives") * (F.col("passed") - F.col("negatives") / 2)
    total_pairs = F.sum("positives").cast("double") * F.sum("negatives")
    return ranked.agg(
        (total("positives") + total("negatives")).alias("cases"),
        total("positives").alias("positives"),
        safe_divide(F.sum(concordant_pairs), total_pairs).alias("auc"),
    )


def train_and_score(
    observations: Observations,
    train_end_date: date,
    score_dates: Collection[date],
    output_dir: str,
) -> DataFrame:
    """Train on observations through ``train_end_date`` and score those on ``score_dates``.

    The model is saved to ``output_dir/model``, and its evaluation metrics on the scored
    observations to ``output_dir/quality``.
    """
    df = materialize(observations.rows)
    model = fit_risk_model(
        Observations(
            df.filter(F.col("process_dt") <= train_end_date), observations.outcome
        )
    )
    model.save(f"{output_dir}/model")
    score = vector_to_array(F.col("probability"))[1].alias("score")
    scored = model.transform(df.filter(in_dates(score_dates))).select(
        *_OBSERVATION_KEY, observations.outcome, score
    )
    evaluate_auc(scored, observations.outcome).write.parquet(f"{output_dir}/quality")
    return scored
