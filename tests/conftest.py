"""Shared fixtures for the Spark session and test data."""

from __future__ import annotations

import pytest

from tenorbook import schemas
from tenorbook.session import build_local_session
from tenorbook.sources.scratch import scratch_scope
from tenorbook.sources.warehouse import Warehouse
from tests.awkward import write_edge_case_extracts, write_empty_extracts
from tests.rows import create_df, make_indicator_rows


@pytest.fixture(scope="session")
def spark():
    # Use a time zone with daylight saving to expose results that depend on the session time zone.
    session = build_local_session(
        settings={"spark.sql.session.timeZone": "America/New_York"}
    )
    session.sparkContext.setLogLevel("ERROR")
    with scratch_scope():
        yield session


@pytest.fixture(scope="session")
def indicators(spark):
    return create_df(spark, make_indicator_rows(), schemas.INDICATORS)


@pytest.fixture
def warehouse(spark, indicators, tmp_path):
    """Create a warehouse containing only the standard indicator dimension."""
    seeded_warehouse = Warehouse(spark, tmp_path / "warehouse")
    seeded_warehouse.indicators.replace(indicators)
    return seeded_warehouse


@pytest.fixture(scope="session")
def awkward_folder(tmp_path_factory):
    folder = tmp_path_factory.mktemp("awkward")
    write_edge_case_extracts(folder)
    return str(folder)


@pytest.fixture(scope="session")
def empty_folder(tmp_path_factory):
    folder = tmp_path_factory.mktemp("empty")
    write_empty_extracts(folder)
    return str(folder)
