"""Distribution runs: a batch of enrollments into the stored rosters.

A run validates its inputs, enriches and routes the batch, merges it into the
rosters fill-only, and writes the changed sheets, the history of routed
records and the rejects.  All of them become current in one step together
with the run's id (see :mod:`rosterflow.sources.snapshots`): a run that stops
half-way leaves the old rosters, and a run id that has been applied is never
applied again (replaying a batch is not a no-op: a sheet without an email
header would grow again).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, LongType, StringType, StructField, StructType, TimestampType

from rosterflow.functions.keys import with_route_keys
from rosterflow.operators import merge as mg
from rosterflow.operators.enrich import RECORD_FIELDS
from rosterflow.operators.joins import checked_broadcast
from rosterflow.operators.ranking import DEFAULT_BUCKET_WIDTH
from rosterflow.operators.route import rejected_rows, route_to_sheet, sheet_registry
from rosterflow.operators.validate import require_columns
from rosterflow.plans.batch import prepare_batch, records_from
from rosterflow.session import materialize, release
from rosterflow.sources import stores as st
from rosterflow.sources.snapshots import TableSet

REJECT_RUN = "distribution_run_id"
HISTORY_SCHEMA = StructType([
    StructField("seq", LongType()),
    *[StructField(f, DoubleType() if f == "grant_amount" else StringType()) for f in RECORD_FIELDS],
    StructField("workbook", StringType()), StructField("run_id", StringType())])
REJECT_SCHEMA = StructType([
    StructField("seq", LongType()),
    *[StructField(f, StringType()) for f in ("run_id", "student_name_0", "student_name_1", "account_name",
                                             "product_name_0")],
    StructField("product_name_1", LongType()), StructField("status", StringType()),
    StructField("enrolled_at", TimestampType()), StructField("reason", StringType()),
    StructField(REJECT_RUN, StringType())])
REJECT_COLUMNS = REJECT_SCHEMA.names[:-1]


ROSTER, SHEETS, HISTORY, REJECTS = "roster", "sheets", "history", "rejects"


class RosterStore(TableSet):
    """The rosters by sheet, the sheet registry, and history and rejects by run."""

    def __init__(self, spark: SparkSession, root: str):
        super().__init__(spark, root, {ROSTER: mg.SHEET, SHEETS: [], HISTORY: ["run_id"], REJECTS: [REJECT_RUN]})


def create_store(spark: SparkSession, root: str, roster_rows: DataFrame, sheets: DataFrame | None = None) -> RosterStore:
    """Start a store from existing roster rows and, where runs read it from there, the sheet registry."""
    store = RosterStore(spark, root)
    if store.exists():
        raise ValueError(f"{root} already holds rosters")
    staged = {ROSTER: store.stage(ROSTER, st.clustered_by_sheet(roster_rows))}
    if sheets is not None:
        staged[SHEETS] = store.stage(SHEETS, sheet_registry(sheets))
    store.commit(staged)
    return store


def open_store(spark: SparkSession, root: str, roster_rows: DataFrame, sheets: DataFrame | None = None) -> RosterStore:
    """The store at ``root``, started from the given rows if there is none yet."""
    store = RosterStore(spark, root)
    return store if store.exists() else create_store(spark, root, roster_rows, sheets)


def read_roster(spark: SparkSession, store: RosterStore, only: list[list] | None = None) -> DataFrame:
    """The stored roster rows, of all sheets or ``only`` some."""
    return store.read(ROSTER, st.ROSTER_SCHEMA, only=only)


def stage_merge(store: RosterStore, records: DataFrame, roster: DataFrame, run_id: str,
                bucket_width: int = DEFAULT_BUCKET_WIDTH):
    """Merge records, selected from a written table, into the roster and stage the sheets that change."""
    merged = materialize(mg.roster_merge(records, roster, bucket_width, written=True).marked)
    changed = checked_broadcast(materialize(merged.where("changed").select(*mg.SHEET).distinct()))
    staged = store.stage(ROSTER, st.clustered_by_sheet(merged.join(changed, mg.SHEET, "left_semi")), run_id)
    release(merged)
    return staged


def _fit(rows: DataFrame, schema: StructType) -> DataFrame:
    return rows.select(*[F.col(f.name).cast(f.dataType) for f in schema])


def check_inputs(enrollments: DataFrame, users: DataFrame, grants: DataFrame, programs: DataFrame, sheets: DataFrame) -> None:
    """Stop before anything is written if a column is missing."""
    require_columns({"enrollment_extracts": enrollments, "user_extracts": users,
                     "grant_awards": grants, "program_catalog": programs, "roster_sheets": sheets})


def distribute(spark: SparkSession, enrollments: DataFrame, users: DataFrame, grants: DataFrame,
               programs: DataFrame, sheets: DataFrame, store: RosterStore, run_id: str,
               bucket_width: int = DEFAULT_BUCKET_WIDTH, prepared: tuple[DataFrame, DataFrame] | None = None) -> bool:
    """Distribute one batch into the store.  Returns False if ``run_id`` was
    already applied (nothing is done), True otherwise.

    ``prepared`` holds the batch's incoming records and rejects, both written,
    where that was done for several runs at once.
    """
    check_inputs(enrollments, users, grants, programs, sheets)
    if store.is_applied(run_id):
        return False
    if prepared is None:
        batch = prepare_batch(enrollments, users, grants, programs, sheets)
        # The enriched records feed the history and several joins of the
        # merge: write them once instead of re-running the lookups.
        prepared = materialize(batch.incoming), batch.rejects
    incoming, rejects = prepared
    # Sheets without records stay as they are.
    reached = [list(r) for r in incoming.select(*mg.SHEET).distinct().toLocalIterator()]
    store.commit({
        ROSTER: stage_merge(store, records_from(incoming), read_roster(spark, store, reached), run_id, bucket_width),
        HISTORY: stage_history(store, incoming, run_id),
        REJECTS: stage_rejects(store, rejects, run_id)}, run_id)
    return True


def stage_history(store: RosterStore, incoming: DataFrame, run_id: str):
    """What each routed record brought, under the run's id."""
    return store.stage(HISTORY, _fit(incoming.withColumn("run_id", F.lit(run_id)), HISTORY_SCHEMA), run_id)


def stage_rejects(store: RosterStore, rejects: DataFrame, run_id: str):
    """Rejected rows; they keep their extract's ``run_id`` and carry the distribution run apart."""
    return store.stage(REJECTS, _fit(rejects.withColumn(REJECT_RUN, F.lit(run_id)), REJECT_SCHEMA), run_id)


def set_aside(spark: SparkSession, enrollments: DataFrame, programs: DataFrame, sheets: DataFrame,
              store: RosterStore, run_id: str) -> None:
    """Store only the rows that a run could not distribute."""
    routed = route_to_sheet(with_route_keys(enrollments), programs, sheets)
    store.commit({REJECTS: stage_rejects(store, rejected_rows(routed), run_id)}, run_id)


def read_history(spark: SparkSession, store: RosterStore) -> DataFrame:
    """Routed records of all runs; run ids stay text, also where all look like dates or numbers."""
    return store.read(HISTORY, HISTORY_SCHEMA)


def read_rejects(spark: SparkSession, store: RosterStore) -> DataFrame:
    """Rejected rows of all runs."""
    return store.read(REJECTS, REJECT_SCHEMA)


REJECT_REASONS = ["missing_contact", "unknown_program", "missing_sheet"]


def run_summary(spark: SparkSession, store: RosterStore, enrollments: DataFrame) -> DataFrame:
    """Per distribution run and extract run: rows routed, rows set aside per
    reason, and workbooks reached, read back from the written history and
    rejects.  ``enrollments`` maps a history row's ``seq`` to its extract run.
    """
    origin = enrollments.select("seq", F.col("run_id").alias("extract_run_id"))
    routed = (read_history(spark, store).select(F.col("run_id").alias("distribution_run_id"), "seq", "workbook")
              .join(origin, "seq", "left")
              .groupBy("distribution_run_id", "extract_run_id")
              .agg(F.count(F.lit(1)).alias("routed"), F.count_distinct("workbook").alias("workbooks")))
    rejected = (read_rejects(spark, store)
                .groupBy(REJECT_RUN, F.col("run_id").alias("extract_run_id"))
                .agg(*[F.count(F.when(F.col("reason") == r, F.lit(1))).alias(r) for r in REJECT_REASONS])
                .withColumnRenamed(REJECT_RUN, "distribution_run_id"))
    zero = F.lit(0).cast("long")
    return (routed.join(rejected, ["distribution_run_id", "extract_run_id"], "full_outer")
            .select("distribution_run_id", "extract_run_id",
                    F.coalesce("routed", zero).alias("routed"),
                    *[F.coalesce(r, zero).alias(r) for r in REJECT_REASONS],
                    F.coalesce("workbooks", zero).alias("workbooks")))
