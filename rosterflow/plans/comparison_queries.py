"""Named queries that hold rosters, enrollments, profiles and grants against each other.

Each side is reduced to one row per sheet or email first, so that only those
rows meet.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rosterflow.functions.keys import normalize_key, program_code, session_words
from rosterflow.operators.enrich import PROFILE_FIELDS
from rosterflow.operators.joins import checked_broadcast
from rosterflow.operators.merge import EMAIL_HEADER
from rosterflow.operators.people import contact_email
from rosterflow.operators.route import sheet_registry
from rosterflow.plans.sql_text import NORM, PROGRAM_OF, STRIP, WHITESPACE_CLASS
from rosterflow.plans.workbook_queries import roster_workbook_scan
from rosterflow.sources import tables as tb

_read = tb.read_table


def _with_at(email: Column | str) -> Column:
    """The normalized email, or NULL if it has no ``@``."""
    key = normalize_key(email)
    return F.when(F.contains(key, F.lit("@")), key)


def CONTACT_EMAIL_SQL(x: str) -> str:
    after = f"substr({x}, strpos({x}, '|') + 1)"
    return f"CASE WHEN strpos({x}, '|') > 0 AND contains({after}, '@') THEN {NORM(after)} END"


def SESSION_WORDS_SQL(x: str) -> str:
    words = f"list_slice(string_split_regex({STRIP(x)}, '{WHITESPACE_CLASS}+'), -2, -1)"
    return f"CASE WHEN {STRIP(x)} <> '' THEN array_to_string({words}, ' ') END"


def _enrolled(extracts: DataFrame) -> DataFrame:
    """The last status per program, session words and email of enrollments."""
    return (extracts.select(program_code("account_name").alias("program"), session_words("product_name_0").alias("words"),
                            contact_email("student_name_1").alias("email_key"), F.struct("seq", "status").alias("e"))
            .where("program IS NOT NULL AND words IS NOT NULL AND email_key IS NOT NULL")
            .groupBy("program", "words", "email_key").agg(F.max("e").alias("e")))


# ---------------------------------------------------------------- rosters and enrollments


def roster_reconciliation(spark: SparkSession, folder: str) -> DataFrame:
    """People listed though they dropped out or never enrolled, and people missing from a roster."""
    sheets = checked_broadcast(sheet_registry(_read(spark, folder, tb.SHEETS))
                               .where(F.array_contains("headers", F.lit(EMAIL_HEADER)))
                               .select("program", "session", session_words("session").alias("words")))
    enrolled = _enrolled(_read(spark, folder, tb.ENROLLMENTS)).join(sheets, ["program", "words"]).select(
        "program", "session", "email_key", F.col("e.status").alias("last_status"), F.lit(True).alias("enrolled"))
    listed = (_read(spark, folder, tb.ROSTER).select("program", "session", "row_pos", _with_at("email").alias("email_key"))
              .where("email_key IS NOT NULL").join(sheets.select("program", "session"), ["program", "session"], "left_semi")
              .groupBy("program", "session", "email_key").agg(F.min("row_pos").alias("row_pos")))
    on_roster, dropped = F.col("row_pos").isNotNull(), F.coalesce(F.col("last_status") == "Dropped", F.lit(False))
    issue = (F.when(on_roster & F.col("enrolled").isNull(), F.lit("not_enrolled"))
             .when(on_roster & dropped, F.lit("dropped"))
             .when(~on_roster & ~dropped, F.lit("not_listed")))
    return (listed.join(enrolled, ["program", "session", "email_key"], "full_outer")
            .select("program", "session", "email_key", issue.alias("issue"), "row_pos", "last_status")
            .where("issue IS NOT NULL"))


ROSTER_RECONCILIATION_SQL = f"""
WITH sheets AS (SELECT DISTINCT program, session, {SESSION_WORDS_SQL('session')} AS words FROM roster_sheets
                WHERE list_contains(headers, 'Email Address')),
enrolled AS (SELECT s.program, s.session, email_key, arg_max(struct_pack(s := status), seq).s AS last_status, true AS enrolled
             FROM (SELECT *, {PROGRAM_OF('account_name')} AS program, {SESSION_WORDS_SQL('product_name_0')} AS words,
                          {CONTACT_EMAIL_SQL('student_name_1')} AS email_key FROM enrollment_extracts) e
             JOIN sheets s USING (program, words) WHERE email_key IS NOT NULL GROUP BY ALL),
listed AS (SELECT program, session, {NORM('email')} AS email_key, min(row_pos) AS row_pos FROM roster_rows
           SEMI JOIN sheets USING (program, session) WHERE contains(email, '@') GROUP BY ALL)
SELECT * FROM (
    SELECT program, session, email_key,
           CASE WHEN row_pos IS NOT NULL AND enrolled IS NULL THEN 'not_enrolled'
                WHEN row_pos IS NOT NULL AND last_status = 'Dropped' THEN 'dropped'
                WHEN row_pos IS NULL AND last_status IS DISTINCT FROM 'Dropped' THEN 'not_listed' END AS issue,
           row_pos, last_status
    FROM listed FULL JOIN enrolled USING (program, session, email_key))
WHERE issue IS NOT NULL
"""


def enrollment_pace(spark: SparkSession, folder: str) -> DataFrame:
    """New and total learners of every session, week by week, weeks without new ones included."""
    sheet = ["program", "session"]
    joined = (_read(spark, folder, tb.ENROLLMENTS)
              .select(program_code("account_name").alias("program"), session_words("product_name_0").alias("session"),
                      normalize_key("student_name_1").alias("contact_key"), "enrolled_at").dropna()
              .groupBy(*sheet, "contact_key").agg(F.min("enrolled_at").alias("at")))
    week = F.floor((F.unix_timestamp("at") - 4 * 86400) / (7 * 86400))  # 1970-01-05 was a Monday
    new = joined.groupBy(*sheet, week.alias("week")).agg(F.count(F.lit(1)).alias("new_learners"))
    calendar = new.groupBy(*sheet).agg(F.min("week").alias("first"), F.max("week").alias("last")).select(
        *sheet, "first", F.explode(F.sequence("first", "last")).alias("week"))
    so_far = Window.partitionBy(*sheet).orderBy("week").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return (calendar.join(new, [*sheet, "week"], "left").na.fill(0, ["new_learners"])
            .select(*sheet, F.date_from_unix_date((F.col("week") * 7 + 4).cast("int")).alias("week_start"),
                    (F.col("week") - F.col("first") + 1).cast("int").alias("week_no"), "new_learners",
                    F.sum("new_learners").over(so_far).alias("total_learners")))


ENROLLMENT_PACE_SQL = f"""
WITH joined AS (
    SELECT program, session, contact_key, CAST(date_trunc('week', min(enrolled_at)) AS DATE) AS week_start
    FROM (SELECT {PROGRAM_OF('account_name')} AS program, {SESSION_WORDS_SQL('product_name_0')} AS session,
                 {NORM('student_name_1')} AS contact_key, CAST(enrolled_at AS TIMESTAMP) AS enrolled_at FROM enrollment_extracts)
    WHERE program IS NOT NULL AND session IS NOT NULL AND contact_key IS NOT NULL AND enrolled_at IS NOT NULL GROUP BY ALL),
weeks AS (SELECT program, session, CAST(unnest(generate_series(min(week_start), max(week_start), INTERVAL 7 DAY)) AS DATE)
                 AS week_start FROM joined GROUP BY program, session)
SELECT program, session, week_start, CAST(row_number() OVER w AS INTEGER) AS week_no, new_learners,
       CAST(sum(new_learners) OVER w AS BIGINT) AS total_learners
FROM (SELECT program, session, week_start, count(contact_key) AS new_learners
      FROM weeks LEFT JOIN joined USING (program, session, week_start) GROUP BY ALL)
WINDOW w AS (PARTITION BY program, session ORDER BY week_start)
"""


def learner_transcript(spark: SparkSession, folder: str) -> DataFrame:
    """Every session each person took, by archived rosters, current rosters and enrollments."""
    archive = roster_workbook_scan(spark, folder)
    sources = [(df.select("program", session_words("session").alias("session"), _with_at("email").alias("email_key"),
                          F.lit(None).cast("struct<seq:bigint,status:string>").alias("e")), flag)
               for df, flag in ((archive, "in_archive"), (_read(spark, folder, tb.ROSTER), "in_roster"))]
    sources.append((_enrolled(_read(spark, folder, tb.ENROLLMENTS)).withColumnRenamed("words", "session"), "in_enrollments"))
    flags = [flag for _, flag in sources]
    found = reduce(DataFrame.unionByName, [df.select("*", *[F.lit(f == flag).alias(f) for f in flags]) for df, flag in sources])
    codes = checked_broadcast(_read(spark, folder, tb.PROGRAMS).select("program").distinct())
    return (found.where("email_key IS NOT NULL AND session IS NOT NULL").join(codes, "program", "left_semi")
            .groupBy("email_key", "program", "session").agg(*[F.max(f).alias(f) for f in flags], F.max("e").alias("e"))
            .select("email_key", "program", "session", *flags, F.col("e.status").alias("last_status")))


# ---------------------------------------------------------------- rosters and their sources


def outdated_roster_details(spark: SparkSession, folder: str) -> DataFrame:
    """Filled roster cells that differ from the person's current profile."""
    fields = list(PROFILE_FIELDS)
    profiles = (_read(spark, folder, tb.USERS)
                .select(contact_email("student_name_1").alias("email_key"),
                        F.struct("seq", *[F.col(c).alias(f) for f, c in PROFILE_FIELDS.items()]).alias("p"))
                .where("email_key IS NOT NULL").groupBy("email_key").agg(F.max("p").alias("p")))
    pairs = F.array(*[F.struct(F.lit(f).alias("field"), F.col(f).alias("roster_value"), F.col(f"p.{f}").alias("current_value"))
                      for f in fields])
    old, new = normalize_key("d.roster_value"), normalize_key("d.current_value")
    return (_read(spark, folder, tb.ROSTER).select("program", "session", "row_pos", *fields, _with_at("email").alias("email_key"))
            .join(profiles, "email_key").withColumn("d", F.explode(pairs)).where((old != "") & (new != "") & (old != new))
            .select("program", "session", "row_pos", "d.*", F.col("p.seq").alias("profile_seq")))


OUTDATED_ROSTER_DETAILS_SQL = f"""
WITH profiles AS (SELECT * FROM (SELECT *, {CONTACT_EMAIL_SQL('student_name_1')} AS email_key FROM user_extracts)
                  WHERE email_key IS NOT NULL QUALIFY row_number() OVER (PARTITION BY email_key ORDER BY seq DESC) = 1)
SELECT * FROM (""" + " UNION ALL ".join(f"""
    SELECT program, session, row_pos, '{f}' AS field, {f} AS roster_value, {c} AS current_value, seq AS profile_seq
    FROM roster_rows r JOIN profiles ON {NORM('r.email')} = email_key""" for f, c in PROFILE_FIELDS.items()) + f""")
WHERE {NORM('roster_value')} <> '' AND {NORM('current_value')} <> '' AND {NORM('roster_value')} <> {NORM('current_value')}
"""


def grant_reconciliation(spark: SparkSession, folder: str) -> DataFrame:
    """Grants awarded and grants shown on rosters, per email."""
    key, none = normalize_key("email").alias("email_key"), F.lit(0).cast("long")
    total = lambda c: F.sum(F.coalesce(c, F.lit(0.0)))
    awards = (_read(spark, folder, tb.GRANTS).select(key, "row_no", "grant_amount").where("email_key != ''")
              .groupBy("email_key").agg(F.count(F.lit(1)).alias("award_rows"), total("grant_amount").alias("awarded_total"),
                                        F.max(F.struct("row_no", "grant_amount")).alias("last")))
    shown = (_read(spark, folder, tb.ROSTER).where("received_grant = 'Yes' OR grant_amount IS NOT NULL")
             .select(key, "grant_amount").where("email_key != ''")
             .groupBy("email_key").agg(F.count(F.lit(1)).alias("rostered_rows"), total("grant_amount").alias("rostered_total")))
    return awards.join(shown, "email_key", "full_outer").select(
        "email_key", F.coalesce("award_rows", none).alias("award_rows"), F.col("last.grant_amount").alias("latest_amount"),
        F.coalesce("awarded_total", F.lit(0.0)).alias("awarded_total"), F.coalesce("rostered_rows", none).alias("rostered_rows"),
        F.coalesce("rostered_total", F.lit(0.0)).alias("rostered_total"))


GRANT_RECONCILIATION_SQL = f"""
WITH awards AS (SELECT {NORM('email')} AS email_key, count(*) AS award_rows, sum(grant_amount) AS awarded_total,
                       arg_max(struct_pack(a := grant_amount), row_no).a AS latest_amount FROM grant_awards GROUP BY 1),
shown AS (SELECT {NORM('email')} AS email_key, count(*) AS rostered_rows, sum(grant_amount) AS rostered_total FROM roster_rows
          WHERE received_grant = 'Yes' OR grant_amount IS NOT NULL GROUP BY 1)
SELECT email_key, coalesce(award_rows, 0) AS award_rows, latest_amount, coalesce(awarded_total, 0) AS awarded_total,
       coalesce(rostered_rows, 0) AS rostered_rows, coalesce(rostered_total, 0) AS rostered_total
FROM awards FULL JOIN shown USING (email_key) WHERE email_key <> ''
"""
