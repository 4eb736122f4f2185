import datetime as dt

import pytest
from pyspark.sql import types as T

from conftest import assert_same_rows, duck_rows, table_folder
from rosterflow.plans import audit_queries as aq
from rosterflow.operators.schema import infer_numeric_types, union_by_name
from rosterflow.functions.names import stamped_file_name
from pyspark.sql import functions as F

SQL_CASES = sorted(n[:-4].lower() for n in dir(aq) if n.endswith("_SQL"))


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("name", SQL_CASES)
def test_audit_matches_sql(spark, folder, name):
    path = table_folder(folder)
    assert_same_rows(getattr(aq, name)(spark, path), duck_rows(path, getattr(aq, name.upper() + "_SQL")))


def test_small_programs_have_exact_learner_counts(spark, tmp_path):
    rows = [(f"P{p} x", f"#{i} | p{p}.{i % 99}@example.org") for p in range(200) for i in range(120)]
    rows += [("BIG x", f"#{i} | {i}@example.org") for i in range(5000)]
    rows += [(None, "#1 | a@example.org"), (None, None), ("NONE x", None)]
    spark.createDataFrame(rows, "account_name string, student_name_1 string").write.parquet(
        str(tmp_path / "enrollment_extracts.parquet"))
    got = {r[0]: tuple(r[1:]) for r in aq.approx_distinct_learners_per_program(spark, str(tmp_path)).collect()}
    learners, n = got.pop("BIG")
    assert abs(learners - 5000) <= 250 and n == 5000
    assert got == {f"P{p}": (99.0, 120) for p in range(200)} | {None: (1.0, 2), "NONE": (0.0, 1)}


def test_infer_numeric_types(spark):
    schema = T.StructType([T.StructField(c, T.StringType()) for c in "abcde"])
    rows = [("1", "1", "1", None, " 7 "), ("2", "2.5", "1d", None, ""), (None, "", "NaN", None, "-3"),
            ("99999999999999999999", "1e3", "1,000", None, "+4")]
    got = {r.column_name: r.inferred_type for r in infer_numeric_types(spark.createDataFrame(rows, schema), list("abcde")).collect()}
    assert got == {"a": "DOUBLE", "b": "DOUBLE", "c": "STRING", "d": "STRING", "e": "BIGINT"}


def test_union_by_name_keeps_text(spark):
    old = spark.createDataFrame([(1, 5)], "seq long, v long")
    new = spark.createDataFrame([(2, "x", "c")], "seq long, v string, extra string")
    rows = sorted(union_by_name(old, new).collect())
    assert [tuple(r) for r in rows] == [(1, "5", None), (2, "x", "c")]


def test_stamped_names(spark):
    names = ["out/history.xlsx", "roster", ".hidden", "a.b.csv", "name."]
    df = spark.createDataFrame([(n,) for n in names], "n string")
    ts = dt.datetime(2024, 1, 2, 3, 4, 5)
    got = [r[0] for r in df.select(stamped_file_name(F.col("n"), F.lit(ts))).collect()]
    assert got == ["out/history_20240102_030405.xlsx", "roster_20240102_030405", ".hidden_20240102_030405",
                   "a.b_20240102_030405.csv", "name_20240102_030405."]


def test_identity_components_link_ids_and_emails(spark, tmp_path):
    from rosterflow.operators.identity import connected_components
    nodes = spark.createDataFrame([(n,) for n in ["id:1", "id:2", "email:a", "email:b", "id:3"]], "node string")
    edges = spark.createDataFrame([("id:1", "email:a"), ("id:2", "email:a"), ("id:2", "email:b")], "a string, b string")
    got = {r.node: r.component for r in connected_components(nodes, edges).collect()}
    assert got == {"id:1": "email:a", "id:2": "email:a", "email:a": "email:a", "email:b": "email:a", "id:3": "id:3"}
