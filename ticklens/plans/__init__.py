"""End-to-end queries: functions of ``(spark, folder)`` returning a DataFrame."""

from pathlib import Path


def reference_sql() -> dict[str, str]:
    """DuckDB statements stating what some queries return, keyed by query name.

    Each ``<query>.sql`` file beside the plans reads the tables as views named
    after them; the tests compare the Spark query with it.
    """
    here = Path(__file__).parent
    return {p.stem: p.read_text() for p in sorted(here.glob("*.sql"))}
