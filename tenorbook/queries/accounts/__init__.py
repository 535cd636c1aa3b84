"""Account lifecycle queries: movements, renewals, settlements and arrears."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tenorbook.analytics import accounts, arrears, term_deposits
from tenorbook.books import DEPOSITS, LOANS
from tenorbook.plans.publish import write_terms_history
from tenorbook.sources.extracts import ExtractReader
from tenorbook.sources.warehouse import Warehouse


def tenor_distribution(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the distribution of original tenors in each book."""
    return accounts.compute_tenor_distribution(ExtractReader(spark, sf_dir).snapshots())


def daily_balance_movement(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each book's balance bridge between consecutive dates."""
    return accounts.compute_balance_movement(ExtractReader(spark, sf_dir).snapshots())


def bucket_migration(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return month-over-month transitions of accounts and balances between buckets."""
    reader = ExtractReader(spark, sf_dir)
    return accounts.compute_bucket_transitions(reader.snapshots(), reader.indicators())


def account_terms_history(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write and return the terms history, one row per account and period of unchanged terms."""
    return write_terms_history(
        Warehouse.temporary(spark), ExtractReader(spark, sf_dir).snapshots()
    )


def account_snapshot_gaps(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find accounts with gaps in their daily snapshots."""
    return accounts.find_snapshot_gaps(ExtractReader(spark, sf_dir).snapshots())


def early_settlements(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return term deposits settled before maturity, each with its final bucket."""
    reader = ExtractReader(spark, sf_dir)
    return term_deposits.find_early_settlements(
        reader.snapshots(DEPOSITS), reader.indicators()
    )


def deposit_rollover_rates(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the same-day rollover rate of maturing balances, per month."""
    return term_deposits.compute_rollover_rates(
        ExtractReader(spark, sf_dir).snapshots(DEPOSITS)
    )


def deposit_renewal_chains(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Trace each term deposit through its renewals to the original placement."""
    return term_deposits.build_renewal_chains(
        ExtractReader(spark, sf_dir).snapshots(DEPOSITS)
    )


def loan_arrears_ageing(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Aggregate the loan book by date, segment and days past due."""
    return arrears.compute_arrears_ageing(ExtractReader(spark, sf_dir).snapshots(LOANS))


def loan_arrears_spells(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each loan's arrears episodes and their outcomes."""
    return arrears.find_arrears_episodes(ExtractReader(spark, sf_dir).snapshots(LOANS))


def loan_arrears_projection(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Project the loans in each arrears state over the next twelve months."""
    return arrears.project_arrears_states(ExtractReader(spark, sf_dir).snapshots(LOANS))
