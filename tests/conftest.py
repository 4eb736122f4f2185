import math
import os
import tempfile

import duckdb
import pytest

from rosterflow.session import build_session

OWN_TABLES = [
    "enrollment_extracts", "user_extracts", "grant_awards", "program_catalog",
    "roster_sheets", "roster_rows", "report_pages", "workbook_files",
]


def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


def table_folder(name: str) -> str:
    """A folder of test tables: sf0.001, sf0.01, sf0.1 or odd."""
    return os.path.join(data_root(), name)


@pytest.fixture(scope="session")
def spark():
    ckpt = tempfile.mkdtemp(prefix="rosterflow-test-ckpt-")
    session = build_session("rosterflow-tests", master="local[4]", shuffle_partitions=4,
                            extra={"spark.checkpoint.dir": ckpt, "spark.driver.memory": "4g"})
    yield session
    session.stop()


def duck_rows(folder: str, sql: str) -> list[tuple]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in OWN_TABLES:
        path = os.path.join(folder, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con.execute(sql).fetchall()


def _norm_value(v):
    if isinstance(v, float):
        if math.isnan(v):
            return "NaN"
        return round(v, 9)
    if hasattr(v, "tzinfo") and v is not None and getattr(v, "tzinfo", None) is not None:
        return v.replace(tzinfo=None)
    if isinstance(v, (list, tuple)):
        return tuple(_norm_value(x) for x in v)
    if hasattr(v, "asDict"):
        return tuple(_norm_value(x) for x in v)
    return v


def canon(rows) -> list[tuple]:
    out = [tuple(_norm_value(v) for v in r) for r in rows]
    return sorted(out, key=lambda r: tuple((x is None, str(type(x)), str(x)) for x in r))


def assert_same_rows(spark_df, expected_rows, columns=None):
    got = canon(spark_df.collect())
    exp = canon(expected_rows)
    if columns is not None:
        assert spark_df.columns == columns
    if got != exp:
        missing = [r for r in exp if r not in got][:5]
        extra = [r for r in got if r not in exp][:5]
        raise AssertionError(f"{len(got)} rows vs {len(exp)} expected; missing {missing}; extra {extra}")
