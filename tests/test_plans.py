"""Plan shape: no Python in the merge, no nested-loop joins, pushed-down scans."""

from conftest import table_folder
from rosterflow.operators import merge as mg
from rosterflow.plans import roster_queries as rq
from rosterflow.sources import tables as tb

FORBIDDEN = ["BroadcastNestedLoopJoin", "CartesianProduct", "BatchEvalPython", "ArrowEvalPython",
             "MapInArrow", "FlatMapGroupsInPandas"]


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_merge_plans_stay_in_the_jvm(spark):
    folder = table_folder("sf0.001")
    batch = rq._batch(spark, folder)
    result = mg.roster_merge(batch.records, tb.read_table(spark, folder, tb.ROSTER))
    for df in (batch.records, result.targets, result.created, result.folded, result.merged):
        plan = _plan(df)
        assert not [f for f in FORBIDDEN if f in plan], plan


def test_scans_are_pruned_and_filtered(spark):
    plan = _plan(rq.enrich_enrollments(spark, table_folder("sf0.001")))
    assert "PushedFilters: [IsNotNull(student_name_1)]" in plan
    assert "ReadSchema: struct<seq:bigint,student_name_0:string,student_name_1:string,account_name:string,product_name_0" in plan
    assert "partial_max" in plan
