"""Raw stores: run-by-run appends, schema widening, damaged stores."""

import os
import tempfile

import pytest
from pyspark.sql import functions as F

from conftest import canon, table_folder
from rosterflow.plans.store_queries import data_columns
from rosterflow.sources import stores as st
from rosterflow.sources import tables as tb


def test_appending_runs_one_by_one_equals_whole_table(spark):
    e = tb.read_table(spark, table_folder("sf0.001"), tb.ENROLLMENTS)
    cols = data_columns(e)
    cuts = list(e.selectExpr("percentile(seq, array(0.33, 0.66))").first()[0])
    path = tempfile.mkdtemp(prefix="rf-store-") + "/store"
    bounds = [None, *cuts, None]
    for lo, hi in zip(bounds, bounds[1:]):
        part = e
        if lo is not None:
            part = part.where(F.col("seq") > lo)
        if hi is not None:
            part = part.where(F.col("seq") <= hi)
        st.append_to_store(spark, part, path, cols)
    got = canon(st.read_store(spark, path).select(*e.columns).collect())
    assert got == canon(st.dedup_keep_first(e, cols).collect())
    # Appending the same rows again adds nothing.
    st.append_to_store(spark, e, path, cols)
    assert st.read_store(spark, path).count() == len(got)


def test_new_column_widens_the_store(spark):
    path = tempfile.mkdtemp(prefix="rf-widen-") + "/store"
    old = spark.createDataFrame([(1, "a"), (2, "b")], "seq long, name string")
    st.append_to_store(spark, old, path, ["name"])
    new = spark.createDataFrame([(3, "a", None), (4, "a", "X1"), (5, "c", None)], "seq long, name string, coupon string")
    st.append_to_store(spark, new, path, ["name", "coupon"])
    rows = sorted(tuple(r) for r in st.read_store(spark, path).select("seq", "name", "coupon").collect())
    assert rows == [(1, "a", None), (2, "b", None), (4, "a", "X1"), (5, "c", None)]


def test_batch_without_a_stored_column_loses_no_row(spark, tmp_path):
    path = str(tmp_path / "store")
    st.append_to_store(spark, spark.createDataFrame([(1, "a", "X1"), (2, "b", None)],
                                                    "seq long, name string, coupon string"), path, ["name", "coupon"])
    later = spark.createDataFrame([(3, "a"), (4, "b")], "seq long, name string")
    for _ in range(2):
        st.append_to_store(spark, later, path, ["name"])
        rows = sorted(tuple(r) for r in st.read_store(spark, path).select("seq", "name", "coupon").collect())
        assert rows == [(1, "a", "X1"), (2, "b", None), (3, "a", None)]


def test_change_of_type_keeps_the_store_readable(spark, tmp_path):
    path = str(tmp_path / "text")
    st.append_to_store(spark, spark.createDataFrame([(1, "7")], "seq long, n string"), path, ["n"])
    st.append_to_store(spark, spark.createDataFrame([(2, 7), (3, 8)], "seq long, n long"), path, ["n"])
    st.append_to_store(spark, spark.createDataFrame([(4, "true")], "seq long, n string"), path, ["n"])
    assert sorted(tuple(r) for r in st.read_store(spark, path).collect()) == [(1, "7"), (3, "8"), (4, "true")]
    path = str(tmp_path / "numbers")
    st.append_to_store(spark, spark.createDataFrame([(1, 7, 2.5), (2, None, 1e7)], "seq long, n long, x double"), path, ["n", "x"])
    later = spark.createDataFrame([(3, "7", "2.5"), (4, "n/a", None), (5, None, "10000000")], "seq long, n string, x string")
    for _ in range(2):
        st.append_to_store(spark, later, path, ["n", "x"])
        assert sorted(tuple(r) for r in st.read_store(spark, path).collect()) == [
            (1, "7", "2.5"), (2, None, "10000000"), (4, "n/a", None)]


def test_append_compares_fingerprints_only(spark, tmp_path):
    path = str(tmp_path / "store")
    st.append_to_store(spark, spark.createDataFrame([(1, "a", "b")], "seq long, x string, y string"), path, ["x", "y"])
    read = st.raw_store(spark, path).read(st.ROWS).select(st.ROW_KEY)
    plan = read._jdf.queryExecution().executedPlan().toString()
    assert "ReadSchema: struct<_row_key:binary>" in plan


def test_batch_without_data_columns_adds_nothing(spark, tmp_path):
    path = str(tmp_path / "store")
    for _ in range(2):
        st.append_to_store(spark, spark.createDataFrame([(1,)], "seq long"), path, [])
        assert st.read_store(spark, path).count() == 0


def test_unreadable_store_is_never_replaced(spark):
    folder = tempfile.mkdtemp(prefix="rf-damaged-")
    path = os.path.join(folder, "store")
    os.makedirs(path)
    damaged = os.path.join(path, "part-0000.parquet")
    # A made-up damaged file standing in for a corrupted store.
    with open(damaged, "wb") as fh:
        fh.write(b"not parquet at all")
    batch = spark.createDataFrame([(1, "a")], "seq long, name string")
    with pytest.raises(Exception):
        st.append_to_store(spark, batch, path, ["name"])
    assert open(damaged, "rb").read() == b"not parquet at all"
    assert os.listdir(path) == ["part-0000.parquet"]
