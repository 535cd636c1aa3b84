"""Reader for manual reports produced outside the system."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tenorbook.errors import ConstraintError
from tenorbook.schemas import MANUAL_REPORTS


def read_manual_reports(spark: SparkSession, path: str) -> DataFrame:
    """Read a manual report from Parquet, or from CSV with a header if ``path`` ends in ``.csv``.

    ``branch_id`` and the metric columns are optional. Non-numeric metric values are read as null,
    but a row without a valid date or a funding code raises ``ConstraintError``.
    """
    path = str(path)
    raw_df = (
        spark.read.csv(path, header=True)
        if path.endswith(".csv")
        else spark.read.parquet(path)
    )
    reports_df = raw_df.selectExpr(
        *(
            f"try_cast({name if name in raw_df.columns else 'NULL'} AS {dtype}) AS {name}"
            for name, dtype in MANUAL_REPORTS.columns.items()
        )
    )
    if not reports_df.filter("process_dt IS NULL OR funding_code IS NULL").isEmpty():
        raise ConstraintError(
            f"{path} has a line without a valid process_dt or funding_code"
        )
    return reports_df
