from collections.abc import Iterator

import pytest
from pyspark.sql import DataFrame, SparkSession

from airtally.folders import Folder
from airtally.llm import components, simhash, tables
from airtally.llm.components import connected_components
from airtally.llm.tables import StoredTable
from airtally.session import configured
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    get_executed_plan,
    edge_case_rows,
    prose,
    write_corpus,
)


@pytest.fixture(scope="session")
def odd_corpus(tmp_path_factory: pytest.TempPathFactory) -> str:
    license_text = "CC-BY cc by; ALL rights\nreserved, general public licence/General Public License"
    duplicate_html = f"<p>{prose(4)}</p>"
    html = [
        *EDGE_CASE_TEXTS,
        duplicate_html,
        "é" * 50,
        duplicate_html,
        "é" * 50,
        "x" * 99,
        "x" * 99,
    ]
    return write_corpus(
        tmp_path_factory.mktemp("odd-corpus"),
        documents=[*edge_case_rows(), (30, license_text, "é"), (31, "ONE two", "Z")],
        pages=[
            (n, f"http://a.test/{n % 4}" if n % 5 else None, h)
            for n, h in enumerate(html)
        ],
        labels=[(20, 1), (20, 1), (6, 0), (3, None), (None, 1), (99, 0), (0, 1)],
    )


@pytest.fixture(scope="session")
def empty_corpus(tmp_path_factory: pytest.TempPathFactory) -> str:
    return write_corpus(tmp_path_factory.mktemp("empty-corpus"))


@pytest.fixture
def link_plans(
    spark: SparkSession, monkeypatch: pytest.MonkeyPatch
) -> Iterator[list[str]]:
    """Capture the plan of each near-duplicate search under Spark's default broadcast threshold."""
    plans = []

    def connected_components_spy(edges: DataFrame, scratch_dir: Folder) -> StoredTable:
        plans.append(get_executed_plan(edges))
        return connected_components(edges, scratch_dir)

    monkeypatch.setattr(simhash, "connected_components", connected_components_spy)
    with configured(spark, {"spark.sql.autoBroadcastJoinThreshold": "10m"}):
        yield plans


@pytest.fixture
def large_table_plans(
    spark: SparkSession, monkeypatch: pytest.MonkeyPatch
) -> Iterator[list[str]]:
    """Capture the plan of each table that SimHash stores.

    All tables are treated as too large to broadcast, even though their files are small.
    """
    plans = []

    def store_spy(df: DataFrame, parent: Folder | None = None) -> StoredTable:
        plans.append(get_executed_plan(df))
        return tables.store(df, parent)

    monkeypatch.setattr(tables, "MAX_BROADCAST_BYTES", -1)
    for module in (simhash, components):
        monkeypatch.setattr(module, "store", store_spy)
    with configured(spark, {"spark.sql.autoBroadcastJoinThreshold": "10m"}):
        yield plans
