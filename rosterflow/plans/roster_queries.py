"""Named queries of the distribution flow over a folder of tables.

Each function takes ``(spark, folder)`` where ``folder`` holds the Parquet
tables, and returns a lazy DataFrame.  The SQL constants beside some of them
state the same result in DuckDB's dialect over views named like the tables;
the test suite compares the two.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rosterflow.functions.keys import normalize_key, with_route_keys
from rosterflow.operators import enrich as en
from rosterflow.operators import merge as mg
from rosterflow.operators import route as rt
from rosterflow.operators.ranking import rank_within
from rosterflow.plans.batch import ENROLLMENT_DATA_COLUMNS, prepare_batch
from rosterflow.plans.sql_text import EMAIL_OF, NORM, PROGRAM_OF, SESSION_OF
from rosterflow.sources import tables as tb


def _read(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return tb.read_table(spark, folder, name)


def _batch(spark: SparkSession, folder: str):
    return prepare_batch(
        _read(spark, folder, tb.ENROLLMENTS), _read(spark, folder, tb.USERS),
        _read(spark, folder, tb.GRANTS), _read(spark, folder, tb.PROGRAMS),
        _read(spark, folder, tb.SHEETS))


# ---------------------------------------------------------------- keys


def derive_route_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Comparison keys of every enrollment row."""
    keyed = with_route_keys(_read(spark, folder, tb.ENROLLMENTS).select(
        "seq", "student_name_0", "student_name_1", "account_name", "product_name_0"))
    return keyed.select("seq", "contact_key", "email", "email_key", "name_key", "program", "session")


DERIVE_ROUTE_KEYS_SQL = f"""
SELECT seq, {NORM('student_name_1')} AS contact_key, {EMAIL_OF('student_name_1')} AS email,
       {NORM(EMAIL_OF('student_name_1'))} AS email_key, {NORM('student_name_0')} AS name_key,
       {PROGRAM_OF('account_name')} AS program, {SESSION_OF('product_name_0')} AS session
FROM enrollment_extracts
"""


# ---------------------------------------------------------------- lookups


def latest_profile_per_contact(spark: SparkSession, folder: str) -> DataFrame:
    """Current profile per normalized contact string: the highest-seq user row."""
    latest = en.latest_profile_per_contact(_read(spark, folder, tb.USERS))
    return latest.select("contact_key", "seq", "student_name_0", "custom_fields_organization",
                         "custom_fields_title", "custom_fields_phone_number",
                         "custom_fields_mailing_address", "custom_fields_indigenous_self_declaration")


LATEST_PROFILE_PER_CONTACT_SQL = f"""
SELECT contact_key, seq, student_name_0, custom_fields_organization, custom_fields_title,
       custom_fields_phone_number, custom_fields_mailing_address,
       custom_fields_indigenous_self_declaration
FROM (SELECT *, {NORM('student_name_1')} AS contact_key,
             row_number() OVER (PARTITION BY {NORM('student_name_1')} ORDER BY seq DESC) AS rn
      FROM user_extracts WHERE student_name_1 IS NOT NULL)
WHERE rn = 1
"""


def latest_grant_per_email(spark: SparkSession, folder: str) -> DataFrame:
    """Grant per normalized email: the highest row_no of the grants sheet."""
    return en.latest_grant_per_email(_read(spark, folder, tb.GRANTS)).select("email_key", "row_no", "grant_amount")


LATEST_GRANT_PER_EMAIL_SQL = f"""
SELECT email_key, row_no, grant_amount
FROM (SELECT *, {NORM('email')} AS email_key,
             row_number() OVER (PARTITION BY {NORM('email')} ORDER BY row_no DESC) AS rn
      FROM grant_awards WHERE email IS NOT NULL)
WHERE rn = 1
"""


def join_latest_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Seq of the latest profile with the same normalized contact, per enrollment."""
    keyed = with_route_keys(_read(spark, folder, tb.ENROLLMENTS).select(
        "seq", "student_name_0", "student_name_1", "account_name", "product_name_0"))
    joined = en.join_latest_profile(keyed.select("seq", "contact_key"), _read(spark, folder, tb.USERS))
    return joined.select("seq", "profile_seq", F.col("profile_matched").alias("matched"))


_PROFILE_KEYS_SQL = f"""
(SELECT {NORM('student_name_1')} AS k, max(seq) AS profile_seq
 FROM user_extracts WHERE student_name_1 IS NOT NULL GROUP BY 1)
"""

JOIN_LATEST_PROFILE_SQL = f"""
SELECT e.seq, p.profile_seq, p.profile_seq IS NOT NULL AS matched
FROM enrollment_extracts e LEFT JOIN {_PROFILE_KEYS_SQL} p ON p.k = {NORM('e.student_name_1')}
"""


def join_latest_grant(spark: SparkSession, folder: str) -> DataFrame:
    """Latest grant row whose email equals the email inside the contact."""
    keyed = with_route_keys(_read(spark, folder, tb.ENROLLMENTS).select(
        "seq", "student_name_0", "student_name_1", "account_name", "product_name_0"))
    joined = en.join_latest_grant(keyed.select("seq", "email_key"), _read(spark, folder, tb.GRANTS))
    return joined.select("seq", "grant_row_no", F.col("grant_amount_given").alias("grant_amount"))


_GRANT_KEYS_SQL = f"""
(SELECT email_key, row_no, grant_amount FROM
   (SELECT {NORM('email')} AS email_key, row_no, grant_amount,
           row_number() OVER (PARTITION BY {NORM('email')} ORDER BY row_no DESC) AS rn
    FROM grant_awards WHERE email IS NOT NULL) WHERE rn = 1)
"""

JOIN_LATEST_GRANT_SQL = f"""
SELECT e.seq, g.row_no AS grant_row_no, g.grant_amount
FROM enrollment_extracts e LEFT JOIN {_GRANT_KEYS_SQL} g
  ON g.email_key = {NORM(EMAIL_OF('e.student_name_1'))}
"""


# ---------------------------------------------------------------- enrichment


def enrich_enrollments(spark: SparkSession, folder: str) -> DataFrame:
    """One registration record per enrollment row with a contact, with program and session."""
    keyed = with_route_keys(_read(spark, folder, tb.ENROLLMENTS).where(F.col("student_name_1").isNotNull())
                            .select("seq", "student_name_0", "student_name_1", "account_name", "product_name_0"))
    out = en.enrich(keyed, _read(spark, folder, tb.USERS), _read(spark, folder, tb.GRANTS))
    return out.select("seq", *en.RECORD_FIELDS, "program", "session")


_PROFILES_SQL = f"""
(SELECT * FROM (SELECT *, {NORM('student_name_1')} AS k,
                       row_number() OVER (PARTITION BY {NORM('student_name_1')} ORDER BY seq DESC) AS rn
                FROM user_extracts WHERE student_name_1 IS NOT NULL) WHERE rn = 1)
"""

ENRICH_ENROLLMENTS_SQL = f"""
SELECT e.seq, e.student_name_0 AS full_name, {EMAIL_OF('e.student_name_1')} AS email,
       p.custom_fields_organization AS organization, p.custom_fields_title AS title,
       p.custom_fields_phone_number AS phone, p.custom_fields_mailing_address AS mailing_address,
       CASE WHEN p.k IS NULL THEN NULL
            WHEN {NORM('p.custom_fields_indigenous_self_declaration')} IN ('1', '1.0') THEN 'Yes'
            ELSE 'No' END AS self_declared,
       CASE WHEN g.email_key IS NOT NULL THEN 'Yes' END AS received_grant,
       g.grant_amount,
       {PROGRAM_OF('e.account_name')} AS program, {SESSION_OF('e.product_name_0')} AS session
FROM enrollment_extracts e
LEFT JOIN {_PROFILES_SQL} p ON p.k = {NORM('e.student_name_1')}
LEFT JOIN {_GRANT_KEYS_SQL} g ON g.email_key = {NORM(EMAIL_OF('e.student_name_1'))}
WHERE e.student_name_1 IS NOT NULL
"""


# ---------------------------------------------------------------- routing


def route_to_workbook(spark: SparkSession, folder: str) -> DataFrame:
    """Workbook of each enrollment's program code, NULL for unknown codes."""
    keyed = _read(spark, folder, tb.ENROLLMENTS).select("seq", F.substring_index("account_name", " ", 1).alias("program"))
    return rt.route_to_workbook(keyed, _read(spark, folder, tb.PROGRAMS)).select("seq", "program", "workbook")


ROUTE_TO_WORKBOOK_SQL = f"""
SELECT e.seq, {PROGRAM_OF('e.account_name')} AS program, c.workbook
FROM enrollment_extracts e LEFT JOIN program_catalog c ON c.program = {PROGRAM_OF('e.account_name')}
"""


def route_to_sheet(spark: SparkSession, folder: str) -> DataFrame:
    """Whether each enrollment's (program, session) is an existing sheet."""
    keyed = with_route_keys(_read(spark, folder, tb.ENROLLMENTS).select(
        "seq", "student_name_0", "student_name_1", "account_name", "product_name_0"))
    routed = rt.route_to_sheet(keyed, _read(spark, folder, tb.PROGRAMS), _read(spark, folder, tb.SHEETS))
    return routed.select("seq", "program", "session", "routed")


ROUTE_TO_SHEET_SQL = f"""
SELECT e.seq, {PROGRAM_OF('e.account_name')} AS program, {SESSION_OF('e.product_name_0')} AS session,
       EXISTS (SELECT 1 FROM program_catalog c JOIN roster_sheets s ON s.program = c.program
               WHERE c.program = {PROGRAM_OF('e.account_name')}
                 AND s.session = {SESSION_OF('e.product_name_0')}) AS routed
FROM enrollment_extracts e
"""

REASON_SQL = f"""
CASE WHEN e.student_name_1 IS NULL THEN 'missing_contact'
     WHEN NOT EXISTS (SELECT 1 FROM program_catalog c WHERE c.program = {PROGRAM_OF('e.account_name')})
          THEN 'unknown_program'
     WHEN NOT EXISTS (SELECT 1 FROM roster_sheets s WHERE s.program = {PROGRAM_OF('e.account_name')}
                      AND s.session = {SESSION_OF('e.product_name_0')}) THEN 'missing_sheet'
END
"""


def quarantine_rejects(spark: SparkSession, folder: str) -> DataFrame:
    """Enrollment rows that cannot be distributed, each with its first reason."""
    batch = _batch(spark, folder)
    return batch.rejects.select("seq", "run_id", "student_name_0", "student_name_1", "account_name",
                                "product_name_0", "product_name_1", "status", "enrolled_at", "reason")


QUARANTINE_REJECTS_SQL = f"""
SELECT * FROM (
  SELECT e.seq, e.run_id, e.student_name_0, e.student_name_1, e.account_name, e.product_name_0,
         e.product_name_1, e.status, e.enrolled_at, {REASON_SQL} AS reason
  FROM enrollment_extracts e) WHERE reason IS NOT NULL
"""


def reject_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Rejected rows per (reason, program), with the count of distinct data rows."""
    rejects = _batch(spark, folder).rejects
    data = F.struct(*[F.col(c) for c in ENROLLMENT_DATA_COLUMNS + ["coupon_code"]])
    return (rejects.groupBy("reason", "program")
            .agg(F.count(F.lit(1)).alias("rows"), F.count_distinct(data).alias("distinct_rows")))


REJECT_SUMMARY_SQL = f"""
SELECT reason, program, count(*) AS rows,
       count(DISTINCT (student_name_0, student_name_1, account_name, product_name_0, product_name_1,
                       status, enrolled_at, coupon_code)) AS distinct_rows
FROM (SELECT e.*, {PROGRAM_OF('e.account_name')} AS program, {REASON_SQL} AS reason
      FROM enrollment_extracts e) WHERE reason IS NOT NULL
GROUP BY reason, program
"""


def missing_sheet_sessions(spark: SparkSession, folder: str) -> DataFrame:
    """(program, session) pairs that have enrollments but no roster sheet."""
    keyed = with_route_keys(_read(spark, folder, tb.ENROLLMENTS).where(F.col("student_name_1").isNotNull()))
    catalog = rt.checked_broadcast(_read(spark, folder, tb.PROGRAMS).select("program"))
    registry = rt.checked_broadcast(rt.sheet_registry(_read(spark, folder, tb.SHEETS)).select("program", "session"))
    missing = (keyed.join(catalog, "program", "left_semi")
               .where(F.col("session").isNotNull())
               .join(registry, ["program", "session"], "left_anti"))
    return (missing.groupBy("program", "session")
            .agg(F.count(F.lit(1)).alias("rows"), F.count_distinct("contact_key").alias("contacts"),
                 F.min("enrolled_at").alias("first_enrolled"), F.max("enrolled_at").alias("last_enrolled")))


MISSING_SHEET_SESSIONS_SQL = f"""
SELECT program, session, count(*) AS rows, count(DISTINCT contact_key) AS contacts,
       min(enrolled_at) AS first_enrolled, max(enrolled_at) AS last_enrolled
FROM (SELECT {PROGRAM_OF('account_name')} AS program, {SESSION_OF('product_name_0')} AS session,
             {NORM('student_name_1')} AS contact_key, enrolled_at
      FROM enrollment_extracts WHERE student_name_1 IS NOT NULL) e
WHERE program IN (SELECT program FROM program_catalog) AND session IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM roster_sheets s WHERE s.program = e.program AND s.session = e.session)
GROUP BY program, session
"""


def conform_to_headers(spark: SparkSession, folder: str) -> DataFrame:
    """Routed records with only the fields their sheet has headers for."""
    batch = _batch(spark, folder)
    return batch.records.select("seq", "program", "session", *en.RECORD_FIELDS)


# ---------------------------------------------------------------- matching and merge


def _pre_batch_matches(spark: SparkSession, folder: str):
    batch = _batch(spark, folder)
    roster = mg.roster_with_keys(_read(spark, folder, tb.ROSTER))
    return batch, roster


def match_roster_by_email(spark: SparkSession, folder: str) -> DataFrame:
    """First pre-batch row of the sheet with the record's normalized email."""
    batch, roster = _pre_batch_matches(spark, folder)
    recs = (batch.routed.where(F.col("reason").isNull() & F.col("email").isNotNull()
                               & (F.col("email_key") != F.lit("")))
            .select("seq", "program", "session", "email_key", "headers"))
    hits = recs.join(mg.existing_email_rows(roster), ["program", "session", "email_key"], "left")
    target = F.when(F.array_contains("headers", mg.EMAIL_HEADER), F.col("existing_pos"))
    return hits.select("seq", "program", "session", target.alias("target_row_pos"))


def match_roster_by_name(spark: SparkSession, folder: str) -> DataFrame:
    """First pre-batch row of the sheet with the record's normalized name (records without email)."""
    batch, roster = _pre_batch_matches(spark, folder)
    recs = (batch.routed.where(F.col("reason").isNull() & F.col("email").isNull())
            .select("seq", "program", "session", "name_key", "headers"))
    hits = recs.join(mg.existing_name_rows(roster), ["program", "session", "name_key"], "left")
    target = F.when(F.array_contains("headers", mg.NAME_HEADER) & (F.col("name_key") != F.lit("")),
                    F.col("existing_pos"))
    return hits.select("seq", "program", "session", target.alias("target_row_pos"))


def _merge(spark: SparkSession, folder: str):
    batch = _batch(spark, folder)
    roster = _read(spark, folder, tb.ROSTER)
    return batch, roster, mg.roster_merge(batch.records, roster)


def roster_merge(spark: SparkSession, folder: str) -> DataFrame:
    """Every roster row after merging all routed enrollment rows as one batch."""
    _b, _r, result = _merge(spark, folder)
    return result.merged


def allocate_roster_slots(spark: SparkSession, folder: str) -> DataFrame:
    """Positions taken by the rows a batch creates, per sheet."""
    _b, _r, result = _merge(spark, folder)
    return result.created.select("program", "session", "created_seq", "row_pos")


def merge_insert_new(spark: SparkSession, folder: str) -> DataFrame:
    """Rows a batch creates, with their positions, creating record and values."""
    _b, roster, result = _merge(spark, folder)
    keys = ["program", "session", "row_pos"]
    before = roster.select(*keys, *[F.col(f).alias(f"_b_{f}") for f in en.RECORD_FIELDS])
    return (result.folded.join(result.created.select(*keys, "created_seq"), keys).join(before, keys, "left")
            .select(*keys, "created_seq", *[F.coalesce(F.col(f"_b_{f}"), F.col(f)).alias(f) for f in en.RECORD_FIELDS]))


def roster_merge_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Per sheet: records applied, rows added and cells filled by one batch."""
    batch, roster, result = _merge(spark, folder)
    return merge_summary(rt.routed_rows(batch.routed), roster, result)


def merge_summary(records: DataFrame, roster: DataFrame, result: mg.MergeResult) -> DataFrame:
    keys = ["program", "session", "row_pos"]
    counts = records.groupBy("program", "session").agg(F.count(F.lit(1)).alias("records"))
    before = mg.roster_with_keys(roster).select(*keys, "nonempty", *[F.col(f).alias(f"_b_{f}") for f in en.RECORD_FIELDS])
    after = result.merged.select(*keys, *en.RECORD_FIELDS)
    diff = after.join(before, keys, "left")
    was_empty = F.coalesce(~F.col("nonempty"), F.lit(True))
    now_has = reduce(lambda a, b: a | b, [F.col(f).isNotNull() for f in mg.ROSTER_VALUES if f != "notes"])
    filled = reduce(lambda a, b: a + b, [
        (F.col(f"_b_{f}").isNull() & F.col(f).isNotNull()).cast("long") for f in en.RECORD_FIELDS])
    per_sheet = diff.groupBy("program", "session").agg(
        F.sum((was_empty & now_has).cast("long")).alias("rows_added"),
        F.sum(F.when(~was_empty, filled).otherwise(F.lit(0))).alias("cells_filled"))
    return (counts.join(per_sheet, ["program", "session"], "left")
            .select("program", "session", "records",
                    F.coalesce("rows_added", F.lit(0)).cast("long").alias("rows_added"),
                    F.coalesce("cells_filled", F.lit(0)).cast("long").alias("cells_filled")))


def merge_fill_blanks(spark: SparkSession, folder: str) -> DataFrame:
    """Occupied pre-batch rows in which records fill empty cells, with all columns after the batch.

    Targets are those of the full merge, so a record without an email can match
    a row that gained its name earlier in the batch.
    """
    _b, roster, result = _merge(spark, folder)
    folded = result.folded
    roster_keyed = mg.roster_with_keys(roster).where("nonempty")
    keys = ["program", "session", "row_pos"]
    old = roster_keyed.select(*mg.ROSTER_COLUMNS)
    joined = old.join(folded.select(*keys, *[F.col(f).alias(f"_in_{f}") for f in en.RECORD_FIELDS]), keys)
    changed = reduce(lambda a, b: a | b, [F.col(f).isNull() & F.col(f"_in_{f}").isNotNull() for f in en.RECORD_FIELDS])
    return joined.where(changed).select(
        *keys, *[F.coalesce(F.col(f), F.col(f"_in_{f}")).alias(f) for f in en.RECORD_FIELDS], "notes")


def first_non_null_per_identity(spark: SparkSession, folder: str) -> DataFrame:
    """All records of one email on one sheet folded to the earliest non-NULL values."""
    # The key is the record's email as it would be written: NULL where the
    # sheet has no email header.
    recs = _batch(spark, folder).records.withColumn("email_key", normalize_key("email"))
    recs = recs.where(F.col("email_key").isNotNull() & (F.col("email_key") != F.lit("")))
    return (recs.groupBy("program", "session", "email_key")
            .agg(F.min("seq").alias("first_seq"), F.count(F.lit(1)).alias("records"),
                 *mg.first_non_null(en.RECORD_FIELDS)))


def roster_free_slots(spark: SparkSession, folder: str) -> DataFrame:
    """Maximal runs of free positions (absent or all-empty rows) up to each sheet's last row."""
    keyed = mg.roster_with_keys(_read(spark, folder, tb.ROSTER))
    last = keyed.groupBy("program", "session").agg(F.max("row_pos").alias("last"))
    occupied = keyed.where(F.col("nonempty")).select("program", "session", "row_pos")
    # A gap lies between consecutive occupied positions (from 3).  The
    # previous position comes from an equi-join on the rank, which stays
    # parallel on a hot sheet where a lag window would not.
    ranked = rank_within(occupied, ["program", "session"], "row_pos", "i")
    previous = ranked.select("program", "session", (F.col("i") + 1).alias("i"), F.col("row_pos").alias("prev"))
    gaps = (ranked.join(previous, ["program", "session", "i"], "left")
            .select("program", "session",
                    (F.coalesce(F.col("prev"), F.lit(2)) + 1).alias("first_pos"),
                    (F.col("row_pos") - 1).alias("last_pos")))
    last_occ = occupied.groupBy("program", "session").agg(F.max("row_pos").alias("last_occ"))
    tail = (last.join(last_occ, ["program", "session"], "left")
            .select("program", "session", (F.coalesce(F.col("last_occ"), F.lit(2)) + 1).alias("first_pos"),
                    F.col("last").alias("last_pos")))
    runs = gaps.unionByName(tail).where(F.col("last_pos") >= F.col("first_pos"))
    return runs.select("program", "session", F.col("first_pos").cast("long").alias("first_pos"),
                       F.col("last_pos").cast("long").alias("last_pos"),
                       (F.col("last_pos") - F.col("first_pos") + 1).cast("long").alias("slots"))


def sheet_header_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Sheets lacking record headers, with headers that nearly match one."""
    record_headers = [mg.FIELD_HEADERS[f] for f in mg.FIELD_HEADERS if f not in ("mailing_address", "self_declared")]
    wanted = F.array(*[F.lit(h) for h in record_headers])
    sheets = rt.sheet_registry(_read(spark, folder, tb.SHEETS))
    missing = F.filter(wanted, lambda h: ~F.array_contains(F.col("headers"), h))
    near = F.filter(F.col("headers"), lambda h: ~F.array_contains(wanted, h) & F.exists(
        wanted, lambda w: normalize_key(h) == normalize_key(w)))
    return (sheets.select("program", "session", missing.alias("missing"), near.alias("near_miss"))
            .where(F.size("missing") > 0))


# ---------------------------------------------------------------- DuckDB statements of the roster queries

_ROUTED_RECORDS_SQL = f"""
(SELECT r.*, s.headers FROM ({ENRICH_ENROLLMENTS_SQL}) r
 JOIN program_catalog c ON c.program = r.program
 JOIN (SELECT DISTINCT program, session, headers FROM roster_sheets) s
   ON s.program = r.program AND s.session = r.session)
"""

_CONFORMED_SQL = f"""
(SELECT seq, program, session,
        CASE WHEN list_contains(headers, 'Full Name') THEN full_name END AS full_name,
        CASE WHEN list_contains(headers, 'Email Address') THEN email END AS email,
        CASE WHEN list_contains(headers, 'Organization') THEN organization END AS organization,
        CASE WHEN list_contains(headers, 'Title') THEN title END AS title,
        CASE WHEN list_contains(headers, 'Phone Number') THEN phone END AS phone,
        CASE WHEN list_contains(headers, 'Mailing Address') THEN mailing_address END AS mailing_address,
        CASE WHEN list_contains(headers, 'Self-Identify as Indigenous?') THEN self_declared END AS self_declared,
        CASE WHEN list_contains(headers, 'Received FSG?') THEN received_grant END AS received_grant,
        CASE WHEN list_contains(headers, 'Grant Amount Received') THEN grant_amount END AS grant_amount
 FROM {_ROUTED_RECORDS_SQL})
"""

CONFORM_TO_HEADERS_SQL = f"SELECT * FROM {_CONFORMED_SQL}"

FIRST_NON_NULL_PER_IDENTITY_SQL = f"""
SELECT program, session, {NORM('email')} AS email_key, min(seq) AS first_seq, count(*) AS records,
       arg_min(full_name, seq) AS full_name, arg_min(email, seq) AS email,
       arg_min(organization, seq) AS organization, arg_min(title, seq) AS title,
       arg_min(phone, seq) AS phone, arg_min(mailing_address, seq) AS mailing_address,
       arg_min(self_declared, seq) AS self_declared, arg_min(received_grant, seq) AS received_grant,
       arg_min(grant_amount, seq) AS grant_amount
FROM {_CONFORMED_SQL}
WHERE nullif({NORM('email')}, '') IS NOT NULL
GROUP BY program, session, {NORM('email')}
"""

_ROUTED_ROWS_SQL = f"""
(SELECT e.seq, {PROGRAM_OF('e.account_name')} AS program, {SESSION_OF('e.product_name_0')} AS session,
        {EMAIL_OF('e.student_name_1')} AS email, e.student_name_0, s.headers
 FROM enrollment_extracts e
 JOIN program_catalog c ON c.program = {PROGRAM_OF('e.account_name')}
 JOIN (SELECT DISTINCT program, session, headers FROM roster_sheets) s
   ON s.program = c.program AND s.session = {SESSION_OF('e.product_name_0')}
 WHERE e.student_name_1 IS NOT NULL)
"""

MATCH_ROSTER_BY_EMAIL_SQL = f"""
SELECT r.seq, r.program, r.session,
       CASE WHEN list_contains(r.headers, 'Email Address') THEN
         (SELECT min(x.row_pos) FROM roster_rows x
          WHERE x.program = r.program AND x.session = r.session AND {NORM('x.email')} = {NORM('r.email')})
       END AS target_row_pos
FROM {_ROUTED_ROWS_SQL} r
WHERE r.email IS NOT NULL AND {NORM('r.email')} <> ''
"""

MATCH_ROSTER_BY_NAME_SQL = f"""
SELECT r.seq, r.program, r.session,
       CASE WHEN list_contains(r.headers, 'Full Name') AND {NORM('r.student_name_0')} <> '' THEN
         (SELECT min(x.row_pos) FROM roster_rows x
          WHERE x.program = r.program AND x.session = r.session
            AND {NORM('x.full_name')} = {NORM('r.student_name_0')})
       END AS target_row_pos
FROM {_ROUTED_ROWS_SQL} r
WHERE r.email IS NULL
"""

ROSTER_FREE_SLOTS_SQL = """
WITH r AS (
  SELECT program, session, row_pos,
         (full_name IS NOT NULL OR email IS NOT NULL OR organization IS NOT NULL OR title IS NOT NULL
          OR phone IS NOT NULL OR mailing_address IS NOT NULL OR self_declared IS NOT NULL
          OR received_grant IS NOT NULL OR grant_amount IS NOT NULL OR notes IS NOT NULL) AS nonempty
  FROM roster_rows),
last AS (SELECT program, session, max(row_pos) AS last_row FROM r GROUP BY program, session),
positions AS (SELECT program, session, unnest(generate_series(3, last_row)) AS p FROM last WHERE last_row >= 3),
free AS (SELECT q.* FROM positions q WHERE NOT EXISTS (
  SELECT 1 FROM r WHERE r.program = q.program AND r.session = q.session AND r.row_pos = q.p AND r.nonempty)),
runs AS (SELECT program, session, p, p - row_number() OVER (PARTITION BY program, session ORDER BY p) AS grp FROM free)
SELECT program, session, min(p)::BIGINT AS first_pos, max(p)::BIGINT AS last_pos, count(*)::BIGINT AS slots
FROM runs GROUP BY program, session, grp
"""

_RECORD_HEADER_LIST = ("['Full Name', 'Email Address', 'Organization', 'Title', 'Phone Number', "
                       "'Received FSG?', 'Grant Amount Received']")

SHEET_HEADER_AUDIT_SQL = f"""
SELECT program, session, missing, near_miss FROM (
  SELECT program, session,
         list_filter({_RECORD_HEADER_LIST}, lambda h: NOT list_contains(headers, h)) AS missing,
         list_filter(headers, lambda h: NOT list_contains({_RECORD_HEADER_LIST}, h)
                     AND list_contains(list_transform({_RECORD_HEADER_LIST}, lambda w: {NORM('w')}), {NORM('h')}))
           AS near_miss
  FROM (SELECT DISTINCT program, session, headers FROM roster_sheets))
WHERE len(missing) > 0
"""
