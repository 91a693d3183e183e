"""Compatibility views that let existing SQL dashboards run their queries unchanged."""

from airtally.jobs.tables import FAILURE_REPORT
from airtally.sinks.jdbc import JdbcWarehouse
from airtally.streaming.indicators import HourlyPaidSnapshots, ProvinceSnapshots

# View and column names must match the dashboard queries exactly, including misspellings.
DASHBOARD_VIEWS = {
    "CityTopN": (
        ProvinceSnapshots.history_layout(),
        {"province": "city", "success_rate": "cuccess"},
    ),
    "RealTime": (
        HourlyPaidSnapshots.history_layout(),
        {"hour": "hour", "paid": "count", "money": "money"},
    ),
    "FailTopN": (
        FAILURE_REPORT,
        {
            "day": "time",
            "province": "city",
            "failed": "failnumber",
            "fail_rate": "failrate",
        },
    ),
}


def create_dashboard_views(database: JdbcWarehouse) -> None:
    """Create the dashboard views. Fails if a table or view with the same name already exists."""
    for name, (table, column_aliases) in DASHBOARD_VIEWS.items():
        database.create_view(name, table, column_aliases)
