"""Named queries for checks, filters, names and audits over the tables.

Each function takes ``(spark, folder)``.  SQL constants beside a query state
the same result in DuckDB's dialect over views named like the tables.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rosterflow.functions.keys import email_from_contact, normalize_key, program_code, session_label, strip_outer
from rosterflow.functions.names import stamped_file_name, workbook_path_basename
from rosterflow.operators import filters as fl
from rosterflow.operators.identity import connected_components
from rosterflow.operators.ranking import prefix_aggregate
from rosterflow.operators.schema import infer_numeric_types, union_by_name as union_aligned
from rosterflow.operators.validate import column_report_frame, require_columns
from rosterflow.plans.sql_text import EMAIL_OF, NORM, PROGRAM_OF, SESSION_OF
from rosterflow.plans.store_queries import EXTRACT_COLUMNS, data_columns
from rosterflow.session import materialize
from rosterflow.sources import stores as st
from rosterflow.sources import tables as tb

ENROLLMENT_KEY = ["student_name_1", "account_name", "product_name_0", "product_name_1", "enrolled_at"]
# The example run time used by the naming queries (a parameter, not a clock).
EXAMPLE_RUN_TS = dt.datetime(2024, 1, 2, 3, 4, 5)


def _read(spark, folder, name):
    return tb.read_table(spark, folder, name)


def _data_struct(df: DataFrame, cols: list[str]):
    return F.struct(*[F.col(c) for c in cols])


# ---------------------------------------------------------------- checks


def infer_numeric_columns(spark: SparkSession, folder: str, exclude: tuple[str, ...] = ()) -> DataFrame:
    """Which user report columns, but for those to ``exclude``, hold only integers, only numbers, or text."""
    users = _read(spark, folder, tb.USERS)
    cols = users.columns[users.columns.index("student_name_0"):
                         users.columns.index("custom_fields_indigenous_self_declaration") + 1]
    return infer_numeric_types(users, [c for c in cols if c not in exclude])


def validate_input_columns(spark: SparkSession, folder: str) -> DataFrame:
    """Required (table, column) pairs, all present; raises if one is missing."""
    tables = {n: _read(spark, folder, n) for n in [tb.ENROLLMENTS, tb.USERS, tb.GRANTS, tb.PROGRAMS, tb.SHEETS]}
    require_columns(tables)
    return column_report_frame(spark, tables)


# ---------------------------------------------------------------- filters


def filter_programs(spark: SparkSession, folder: str) -> DataFrame:
    """Enrollment rows of every catalog program (course names and unknown codes dropped)."""
    return fl.filter_programs(_read(spark, folder, tb.ENROLLMENTS), _read(spark, folder, tb.PROGRAMS))


FILTER_PROGRAMS_SQL = f"""
SELECT * FROM enrollment_extracts
WHERE {PROGRAM_OF('account_name')} IN (SELECT program FROM program_catalog)
  AND starts_with(account_name, {PROGRAM_OF('account_name')} || ' - ')
"""


def filter_status(spark: SparkSession, folder: str) -> DataFrame:
    """Enrollment rows with any of the four known statuses chosen (no filter)."""
    return fl.filter_status(_read(spark, folder, tb.ENROLLMENTS))


FILTER_STATUS_SQL = "SELECT * FROM enrollment_extracts"


def latest_enrollment_time(enrollments: DataFrame) -> dt.datetime:
    """The default "now" of a window: the latest enrollment seen (a one-row summary)."""
    return enrollments.agg(F.max("enrolled_at")).first()[0]


def filter_date_window(spark: SparkSession, folder: str) -> DataFrame:
    """Enrollments made in the week before the latest enrollment seen."""
    enrollments = _read(spark, folder, tb.ENROLLMENTS)
    return fl.filter_date_window(enrollments, latest_enrollment_time(enrollments))


FILTER_DATE_WINDOW_SQL = """
SELECT * FROM enrollment_extracts
WHERE enrolled_at >= (SELECT max(enrolled_at) FROM enrollment_extracts) - INTERVAL 7 DAY
  AND enrolled_at < (SELECT max(enrolled_at) FROM enrollment_extracts)
"""


def filter_ad_hoc(spark: SparkSession, folder: str, enrollment_predicate: str | None = None,
                  user_predicate: str | None = None) -> DataFrame:
    """Rows of both extracts passing their own predicate, tagged by source."""
    e = fl.filter_ad_hoc(_read(spark, folder, tb.ENROLLMENTS), enrollment_predicate)
    u = fl.filter_ad_hoc(_read(spark, folder, tb.USERS), user_predicate)
    return (e.select(F.lit("enrollment").alias("source"), "seq", "extracted_at")
            .unionByName(u.select(F.lit("user").alias("source"), "seq", "extracted_at")))


FILTER_AD_HOC_SQL = """
SELECT 'enrollment' AS source, seq, extracted_at FROM enrollment_extracts
UNION ALL SELECT 'user' AS source, seq, extracted_at FROM user_extracts
"""


# ---------------------------------------------------------------- names


def timestamped_name(spark: SparkSession, folder: str, run_ts: dt.datetime = EXAMPLE_RUN_TS) -> DataFrame:
    """Each catalog workbook name with the run time before its extension."""
    programs = _read(spark, folder, tb.PROGRAMS)
    return programs.select("program", "workbook",
                           stamped_file_name(F.col("workbook"), F.lit(run_ts)).alias("stamped_name"))


def workbook_basename(spark: SparkSession, folder: str, roster_folder: str = "/rosters/") -> DataFrame:
    """Full workbook path and the file name a history row records for it."""
    programs = _read(spark, folder, tb.PROGRAMS)
    path = F.concat(F.lit(roster_folder), F.col("workbook"))
    return programs.select("program", path.alias("path"), workbook_path_basename(path).alias("basename"))


WORKBOOK_BASENAME_SQL = """
SELECT program, '/rosters/' || workbook AS path,
       regexp_extract('/rosters/' || workbook, '[^/]*$') AS basename
FROM program_catalog
"""


# ---------------------------------------------------------------- sets


def union_by_name(spark: SparkSession, folder: str, split: dt.datetime = dt.datetime(2023, 1, 1)) -> DataFrame:
    """Old rows without coupon_code and new rows with it, aligned by name, old first."""
    e = _read(spark, folder, tb.ENROLLMENTS)
    cols = ["seq", "student_name_0", "student_name_1", "account_name", "product_name_0",
            "product_name_1", "status", "enrolled_at"]
    old = e.where(F.col("extracted_at") < F.lit(split)).select(*cols).withColumn("_part", F.lit(0))
    new = e.where(F.col("extracted_at") >= F.lit(split)).select(*cols, "coupon_code").withColumn("_part", F.lit(1))
    both = union_aligned(old, new)
    # A global position without a one-task window: a running count over
    # (part, seq) ranges.
    keyed = both.withColumn("_order", F.col("_part") * F.lit(1 << 62) + F.col("seq")).withColumn("_one", F.lit(1).cast("long"))
    numbered = prefix_aggregate(keyed, [], "_order", [F.col("_order")], "_one", "position")
    return numbered.select("position", *cols, "coupon_code")


UNION_BY_NAME_SQL = """
SELECT row_number() OVER (ORDER BY part, seq) AS position, seq, student_name_0, student_name_1,
       account_name, product_name_0, product_name_1, status, enrolled_at, coupon_code
FROM (SELECT 0 AS part, seq, student_name_0, student_name_1, account_name, product_name_0, product_name_1,
             status, enrolled_at, NULL AS coupon_code
      FROM enrollment_extracts WHERE extracted_at < TIMESTAMPTZ '2023-01-01 00:00:00+00'
      UNION ALL
      SELECT 1, seq, student_name_0, student_name_1, account_name, product_name_0, product_name_1,
             status, enrolled_at, coupon_code
      FROM enrollment_extracts WHERE extracted_at >= TIMESTAMPTZ '2023-01-01 00:00:00+00')
"""


def dedup_keep_first(spark: SparkSession, folder: str) -> DataFrame:
    """The grants sheet without repeated (email, amount) rows, earliest row kept."""
    grants = _read(spark, folder, tb.GRANTS).select("row_no", "email", "grant_amount")
    return st.dedup_keep_first(grants, ["email", "grant_amount"], "row_no")


DEDUP_KEEP_FIRST_SQL = """
SELECT min(row_no) AS row_no, email, grant_amount FROM grant_awards GROUP BY email, grant_amount
"""


# ---------------------------------------------------------------- extract audits


def _enrollment_groups(e: DataFrame) -> DataFrame:
    """First row of each enrollment (listing key) by seq, with row counts."""
    first = F.min(F.struct("seq", "extracted_at", "status")).alias("_first")
    last = F.max(F.struct("seq", "status")).alias("_last")
    return e.groupBy(*ENROLLMENT_KEY).agg(first, last, F.count(F.lit(1)).alias("rows"))


def late_enrollments(spark: SparkSession, folder: str) -> DataFrame:
    """Enrollments first extracted more than a week after they were made."""
    e = _read(spark, folder, tb.ENROLLMENTS).where(F.col("enrolled_at").isNotNull())
    g = _enrollment_groups(e)
    lag = (F.unix_micros("_first.extracted_at") - F.unix_micros("enrolled_at")) / F.lit(86_400_000_000.0)
    return (g.select(F.col("_first.seq").alias("first_seq"), *ENROLLMENT_KEY,
                     F.col("_first.extracted_at").alias("first_extracted_at"), lag.alias("lag_days"))
            .where(F.col("lag_days") > 7))


LATE_ENROLLMENTS_SQL = """
SELECT first_seq, student_name_1, account_name, product_name_0, product_name_1, enrolled_at,
       first_extracted_at, lag_days FROM (
  SELECT min(seq) AS first_seq, student_name_1, account_name, product_name_0, product_name_1, enrolled_at,
         arg_min(extracted_at, seq) AS first_extracted_at,
         (epoch_us(arg_min(extracted_at, seq)) - epoch_us(enrolled_at)) / 86400000000.0 AS lag_days
  FROM enrollment_extracts WHERE enrolled_at IS NOT NULL
  GROUP BY student_name_1, account_name, product_name_0, product_name_1, enrolled_at)
WHERE lag_days > 7
"""


def repeated_extract_stats_per_run(spark: SparkSession, folder: str) -> DataFrame:
    """Per extract run: rows, rows new to the raw store and repeated rows."""
    e = _read(spark, folder, tb.ENROLLMENTS)
    firsts = e.groupBy(*data_columns(e)).agg(F.min("seq").alias("seq")).select("seq", F.lit(1).alias("_new"))
    marked = e.select("seq", "run_id", "page_no", "extracted_at").join(firsts, "seq", "left")
    return (marked.groupBy("run_id")
            .agg(F.min("extracted_at").alias("extracted_at"), F.count(F.lit(1)).alias("rows"),
                 F.count("_new").alias("new_rows"), F.count_distinct("page_no").alias("pages"))
            .select("run_id", "extracted_at", "rows", "new_rows",
                    (F.col("rows") - F.col("new_rows")).alias("repeated_rows"), "pages"))


REPEATED_EXTRACT_STATS_PER_RUN_SQL = """
WITH firsts AS (
  SELECT min(seq) AS seq FROM enrollment_extracts
  GROUP BY student_name_0, student_name_1, account_name, product_name_0, product_name_1, status,
           enrolled_at, coupon_code)
SELECT run_id, min(extracted_at) AS extracted_at, count(*) AS rows, count(f.seq) AS new_rows,
       count(*) - count(f.seq) AS repeated_rows, count(DISTINCT page_no) AS pages
FROM enrollment_extracts e LEFT JOIN firsts f ON f.seq = e.seq
GROUP BY run_id
"""


def status_changes(spark: SparkSession, folder: str) -> DataFrame:
    """Enrollments whose status changed between extracts."""
    e = _read(spark, folder, tb.ENROLLMENTS)
    # Each enrollment's copies are few, so ordering them within the group is cheap.
    w = Window.partitionBy(*ENROLLMENT_KEY).orderBy("seq")
    prev = F.lag("status").over(w)
    first_row = F.row_number().over(w) == 1
    flagged = e.select(*ENROLLMENT_KEY, "seq", "status",
                       F.when(first_row, F.lit(0)).when(prev.eqNullSafe(F.col("status")), F.lit(0))
                       .otherwise(F.lit(1)).alias("_changed"))
    g = flagged.groupBy(*ENROLLMENT_KEY).agg(
        F.min(F.struct("seq", "status")).alias("_first"), F.max(F.struct("seq", "status")).alias("_last"),
        F.sum("_changed").cast("long").alias("changes"))
    return (g.where(F.col("changes") > 0)
            .select(F.col("_first.seq").alias("first_seq"), "student_name_1", "product_name_1", "enrolled_at",
                    F.col("_first.status").alias("first_status"), F.col("_last.status").alias("last_status"),
                    "changes"))


STATUS_CHANGES_SQL = """
WITH ordered AS (
  SELECT *, lag(status) OVER w AS prev, row_number() OVER w AS rn
  FROM enrollment_extracts
  WINDOW w AS (PARTITION BY student_name_1, account_name, product_name_0, product_name_1, enrolled_at
               ORDER BY seq))
SELECT min(seq) AS first_seq, student_name_1, product_name_1, enrolled_at,
       arg_min_null(status, seq) AS first_status, arg_max_null(status, seq) AS last_status,
       sum(CASE WHEN rn > 1 AND prev IS DISTINCT FROM status THEN 1 ELSE 0 END)::BIGINT AS changes
FROM ordered
GROUP BY student_name_1, account_name, product_name_0, product_name_1, enrolled_at
HAVING changes > 0
"""

PROFILE_DATA = ["student_name_0", "student_name_1", "custom_fields_organization", "custom_fields_title",
                "custom_fields_phone_number", "custom_fields_mailing_address",
                "custom_fields_indigenous_self_declaration"]


def profile_versions(spark: SparkSession, folder: str) -> DataFrame:
    """Per contact: profile versions, and whether the store's latest differs from the newest extract."""
    u = _read(spark, folder, tb.USERS).withColumn("contact_key", normalize_key("student_name_1"))
    u = u.where(F.col("contact_key").isNotNull())
    stored = u.groupBy(*PROFILE_DATA).agg(F.min("seq").alias("seq")).select("seq", F.lit(True).alias("_stored"))
    marked = u.join(stored, "seq", "left")
    data = _data_struct(marked, PROFILE_DATA)
    g = marked.groupBy("contact_key").agg(
        F.count(F.lit(1)).alias("rows"), F.count_distinct(data).alias("versions"),
        F.max(F.struct(F.col("seq"), data.alias("d"))).alias("_latest"),
        F.max(F.when(F.col("_stored"), F.struct(F.col("seq"), data.alias("d")))).alias("_store"))
    return g.select("contact_key", "rows", "versions", F.col("_latest.seq").alias("latest_seq"),
                    F.col("_store.seq").alias("store_latest_seq"),
                    (~F.col("_latest.d").eqNullSafe(F.col("_store.d"))).alias("stale"))


def contact_email_mismatch(spark: SparkSession, folder: str) -> DataFrame:
    """Enrollments that get no profile by contact although one exists for their email."""
    e = _read(spark, folder, tb.ENROLLMENTS)
    u = _read(spark, folder, tb.USERS)
    ek = e.select("seq", normalize_key("student_name_1").alias("contact_key"),
                  normalize_key(email_from_contact("student_name_1")).alias("email_key"))
    contacts = u.select(normalize_key("student_name_1").alias("contact_key")).where(F.col("contact_key").isNotNull())
    by_email = (u.select("seq", normalize_key(email_from_contact("student_name_1")).alias("email_key"))
                .where(F.col("email_key").isNotNull())
                .groupBy("email_key").agg(F.max("seq").alias("profile_seq")))
    return (ek.where(F.col("email_key").isNotNull())
            .join(contacts, "contact_key", "left_anti")
            .join(by_email, "email_key")
            .select("seq", "contact_key", "email_key", "profile_seq"))


CONTACT_EMAIL_MISMATCH_SQL = f"""
SELECT e.seq, e.contact_key, e.email_key, u.profile_seq
FROM (SELECT seq, {NORM('student_name_1')} AS contact_key, {NORM(EMAIL_OF('student_name_1'))} AS email_key
      FROM enrollment_extracts) e
JOIN (SELECT {NORM(EMAIL_OF('student_name_1'))} AS email_key, max(seq) AS profile_seq
      FROM user_extracts GROUP BY 1) u ON u.email_key = e.email_key
WHERE e.email_key IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM user_extracts x WHERE {NORM('x.student_name_1')} = e.contact_key)
"""


def roster_duplicate_people(spark: SparkSession, folder: str) -> DataFrame:
    """People listed more than once on a sheet, by email or else by name."""
    r = _read(spark, folder, tb.ROSTER)
    email = normalize_key("email")
    name = normalize_key("full_name")
    email = F.when(email != F.lit(""), email)
    name = F.when(name != F.lit(""), name)
    keyed = r.select("program", "session", "row_pos",
                     F.when(email.isNotNull(), F.lit("email")).when(name.isNotNull(), F.lit("name")).alias("key_kind"),
                     F.coalesce(email, name).alias("key"))
    return (keyed.where(F.col("key").isNotNull())
            .groupBy("program", "session", "key_kind", "key")
            .agg(F.count(F.lit(1)).alias("row_count"), F.min("row_pos").alias("first_row_pos"))
            .where(F.col("row_count") > 1))


ROSTER_DUPLICATE_PEOPLE_SQL = f"""
SELECT program, session, key_kind, key, count(*) AS row_count, min(row_pos) AS first_row_pos
FROM (SELECT program, session, row_pos,
             CASE WHEN nullif({NORM('email')}, '') IS NOT NULL THEN 'email'
                  WHEN nullif({NORM('full_name')}, '') IS NOT NULL THEN 'name' END AS key_kind,
             coalesce(nullif({NORM('email')}, ''), nullif({NORM('full_name')}, '')) AS key
      FROM roster_rows)
WHERE key IS NOT NULL
GROUP BY program, session, key_kind, key HAVING count(*) > 1
"""


def grants_without_enrollment(spark: SparkSession, folder: str) -> DataFrame:
    """Grant emails that match no enrolled contact."""
    g = _read(spark, folder, tb.GRANTS).withColumn("email_key", normalize_key("email")).where(F.col("email_key").isNotNull())
    enrolled = (_read(spark, folder, tb.ENROLLMENTS)
                .select(normalize_key(email_from_contact("student_name_1")).alias("email_key"))
                .where(F.col("email_key").isNotNull()))
    return (g.join(enrolled, "email_key", "left_anti")
            .groupBy("email_key")
            .agg(F.max(F.struct("row_no", "grant_amount")).alias("_last"), F.count(F.lit(1)).alias("rows"))
            .select("email_key", F.col("_last.row_no").alias("row_no"),
                    F.col("_last.grant_amount").alias("grant_amount"), "rows"))


GRANTS_WITHOUT_ENROLLMENT_SQL = f"""
SELECT email_key, max(row_no) AS row_no, arg_max_null(grant_amount, row_no) AS grant_amount, count(*) AS rows
FROM (SELECT {NORM('email')} AS email_key, row_no, grant_amount FROM grant_awards WHERE email IS NOT NULL) g
WHERE NOT EXISTS (SELECT 1 FROM enrollment_extracts e WHERE {NORM(EMAIL_OF('e.student_name_1'))} = g.email_key)
GROUP BY email_key
"""


def enrollments_per_session(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct enrollments and learners per program, session and status."""
    e = _read(spark, folder, tb.ENROLLMENTS)
    distinct_rows = e.select(*data_columns(e)).distinct()
    keyed = distinct_rows.select(program_code("account_name").alias("program"),
                                 session_label("product_name_0").alias("session"), "status",
                                 normalize_key("student_name_1").alias("contact_key"))
    return (keyed.groupBy("program", "session", "status")
            .agg(F.count(F.lit(1)).alias("rows"), F.count_distinct("contact_key").alias("contacts")))


ENROLLMENTS_PER_SESSION_SQL = f"""
SELECT {PROGRAM_OF('account_name')} AS program, {SESSION_OF('product_name_0')} AS session, status,
       count(*) AS rows, count(DISTINCT {NORM('student_name_1')}) AS contacts
FROM (SELECT DISTINCT student_name_0, student_name_1, account_name, product_name_0, product_name_1, status,
                      enrolled_at, coupon_code FROM enrollment_extracts)
GROUP BY 1, 2, 3
"""


def top_listings_by_learners(spark: SparkSession, folder: str, k: int = 10) -> DataFrame:
    """The k listings with the most distinct learners (a top-k report)."""
    e = _read(spark, folder, tb.ENROLLMENTS).where(
        F.col("product_name_1").isNotNull() & F.col("student_name_1").isNotNull())
    per = e.groupBy("product_name_1").agg(F.count_distinct(normalize_key("student_name_1")).alias("learners"),
                                          F.count(F.lit(1)).alias("rows"))
    top = per.orderBy(F.desc("learners"), F.asc("product_name_1")).limit(k)
    # Ranking the k kept rows needs no parallelism.
    ranked = top.withColumn("rank", F.row_number().over(
        Window.orderBy(F.desc("learners"), F.asc("product_name_1"))).cast("int"))
    return ranked.select("rank", "product_name_1", "learners", "rows")


TOP_LISTINGS_BY_LEARNERS_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY learners DESC, product_name_1) AS INTEGER) AS rank,
       product_name_1, learners, rows
FROM (SELECT product_name_1, count(DISTINCT {NORM('student_name_1')}) AS learners, count(*) AS rows
      FROM enrollment_extracts WHERE product_name_1 IS NOT NULL AND student_name_1 IS NOT NULL
      GROUP BY product_name_1)
ORDER BY learners DESC, product_name_1 LIMIT 10
"""


# ---------------------------------------------------------------- estimates


def approx_distinct_learners_per_program(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct learners (email keys) per program, exact under 100 and estimated above, with exact row counts."""
    e = _read(spark, folder, tb.ENROLLMENTS)
    keyed = e.select(program_code("account_name").alias("program"),
                     normalize_key(email_from_contact("student_name_1")).alias("email_key"))
    estimates = materialize(keyed.groupBy("program").agg(
        F.approx_count_distinct("email_key", rsd=0.01).cast("double").alias("estimate"),
        F.count(F.lit(1)).alias("rows")))
    # Far enough above 100 that no estimate of a smaller count gets there.
    small = estimates.where("estimate < 200").select(F.col("program").alias("of"))
    exact = (keyed.join(small, F.col("program").eqNullSafe(F.col("of")), "left_semi")
             .groupBy(F.col("program").alias("of")).agg(F.count_distinct("email_key").cast("double").alias("exact")))
    return (estimates.join(exact, F.col("program").eqNullSafe(F.col("of")), "left")
            .select("program", F.coalesce("exact", "estimate").alias("learners"), "rows"))


def approx_first_extract_lag_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Per program, median and 90th percentile hours from enrolling to the first extract."""
    e = _read(spark, folder, tb.ENROLLMENTS).where(F.col("enrolled_at").isNotNull())
    g = e.groupBy(*ENROLLMENT_KEY).agg(F.min(F.struct("seq", "extracted_at")).alias("_first"))
    lag = (F.unix_micros("_first.extracted_at") - F.unix_micros("enrolled_at")) / F.lit(3_600_000_000.0)
    per = g.select(program_code("account_name").alias("program"), lag.alias("lag_hours"))
    q = F.percentile_approx("lag_hours", [0.5, 0.9], 10000)
    return (per.groupBy("program").agg(F.count(F.lit(1)).alias("enrollments"), q.alias("_q"))
            .select("program", "enrollments", F.col("_q")[0].alias("p50_hours"), F.col("_q")[1].alias("p90_hours")))


# ---------------------------------------------------------------- identities


def contact_identity_components(spark: SparkSession, folder: str) -> DataFrame:
    """User ids and emails that appear together in contacts, grouped into identities."""
    contacts = (_read(spark, folder, tb.ENROLLMENTS).select("student_name_1")
                .unionByName(_read(spark, folder, tb.USERS).select("student_name_1"))
                .where(F.col("student_name_1").isNotNull())
                .select(strip_outer("student_name_1").alias("c")))
    digits = F.regexp_extract("c", r"^#([0-9]+)", 1)
    id_node = F.when(F.col("c").rlike(r"^#[0-9]"), F.concat(F.lit("id:"), digits))
    email = F.lower(email_from_contact(F.col("c")))
    email_node = F.when(email.isNotNull(), F.concat(F.lit("email:"), email))
    pairs = contacts.select(id_node.alias("a"), email_node.alias("b")).distinct()
    nodes = (pairs.select(F.col("a").alias("node")).unionByName(pairs.select(F.col("b").alias("node")))
             .where(F.col("node").isNotNull()).distinct())
    edges = pairs.where(F.col("a").isNotNull() & F.col("b").isNotNull())
    labels = connected_components(nodes, edges)
    sizes = labels.groupBy("component").agg(F.count(F.lit(1)).alias("size"))
    return labels.join(sizes, "component").select("node", "component", "size")
