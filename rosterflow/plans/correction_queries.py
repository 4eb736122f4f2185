"""Named queries of the correction jobs: each starts from the rosters after one run over all enrollments."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rosterflow.operators import merge as mg
from rosterflow.operators.people import contact_people
from rosterflow.plans import corrections as co
from rosterflow.plans import distribute as ds
from rosterflow.plans.batch import prepare_batch
from rosterflow.session import materialize, new_work_dir
from rosterflow.sources import stores as st
from rosterflow.sources import tables as tb

INPUTS = [tb.ENROLLMENTS, tb.USERS, tb.GRANTS, tb.PROGRAMS, tb.SHEETS, tb.ROSTER]


def join_split_roster_people(spark: SparkSession, folder: str) -> DataFrame:
    """Rows joined from several of one person on a sheet, with the columns whose values differed."""
    *inputs, roster = [tb.read_table(spark, folder, n) for n in INPUTS]
    result = mg.roster_merge(prepare_batch(*inputs).records, roster)
    creators = inputs[0].select(F.col("seq").alias("created_seq"), F.col("student_name_1").alias("contact"))
    merged = materialize(result.merged)
    joined, after, conflicts = co.join_split_people(merged, result.created.join(creators, "created_seq"),
                                                    *contact_people(*inputs[:2]))
    store = co.CorrectedRosters(spark, new_work_dir(spark, "split_people") + "/rosters")
    store.start(merged)
    store.correct(after, conflicts, changed=joined)
    return joined


def withdraw_extract_run(spark: SparkSession, folder: str, run_id: str | None = None) -> DataFrame:
    """The rosters without what one extract run brought; by default the run with the most rows."""
    *inputs, roster = [tb.read_table(spark, folder, n) for n in INPUTS]
    if run_id is None:
        largest = inputs[0].groupBy("run_id").count().orderBy(F.desc("count"), "run_id").first()
        run_id = largest.run_id if largest else ""
    ledger = co.RunLedger(spark, new_work_dir(spark, "withdrawal") + "/ledger")
    ledger.start(*inputs, roster, "all-extracts")
    co.withdraw_run(ledger, run_id, inputs[0])
    return ledger.read(ds.ROSTER, st.ROSTER_SCHEMA)
