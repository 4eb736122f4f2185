"""Latest profile and grant lookups, and the registration record.

"Latest" means the highest store order (``seq`` for profiles, ``row_no`` for
the grants sheet), not a time: a profile that went A, B, A and was stored as
A, B has B as its latest version.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rosterflow.functions.keys import declaration_flag, grant_flag, normalize_key

# Roster record fields filled from the profile, by user report column.
PROFILE_FIELDS = {
    "organization": "custom_fields_organization",
    "title": "custom_fields_title",
    "phone": "custom_fields_phone_number",
    "mailing_address": "custom_fields_mailing_address",
}
DECLARATION_COLUMN = "custom_fields_indigenous_self_declaration"

# The nine fields of a registration record, in roster column order.
RECORD_FIELDS = [
    "full_name", "email", "organization", "title", "phone",
    "mailing_address", "self_declared", "received_grant", "grant_amount",
]


def latest_row_per_key(df: DataFrame, key: str, order: str, key_expr=None) -> DataFrame:
    """Keep, for each non-NULL key, the row with the highest ``order``.

    Done as one aggregation of ``max(struct(order, ...))`` so that the
    partial (map-side) aggregation collapses hot keys before the shuffle,
    instead of a window that would sort every row of a key in one task.
    """
    if key_expr is not None:
        df = df.withColumn(key, key_expr)
    others = [c for c in df.columns if c not in (key, order)]
    packed = F.max(F.struct(F.col(order), *[F.col(c) for c in others])).alias("_latest")
    return (df.where(F.col(key).isNotNull())
            .groupBy(key).agg(packed)
            .select(key, *[F.col(f"_latest.{c}").alias(c) for c in [order] + others]))


def latest_profile_per_contact(users: DataFrame, contact: str = "student_name_1") -> DataFrame:
    """The last stored user row per normalized contact string, NULL fields included."""
    return latest_row_per_key(users.drop("run_id", "page_no", "row_no", "extracted_at"),
                              "contact_key", "seq", normalize_key(contact))


def latest_grant_per_email(grants: DataFrame, email: str = "email", order: str = "row_no") -> DataFrame:
    """The last grants-sheet row per normalized email; NULL emails are left out."""
    return latest_row_per_key(grants, "email_key", order, normalize_key(email))


def join_latest_profile(keyed: DataFrame, users: DataFrame) -> DataFrame:
    """Attach profile columns (prefixed ``profile_``) and ``profile_matched``.

    ``keyed`` carries ``contact_key``; the match uses the whole normalized
    contact string, never the email alone.
    """
    latest = latest_profile_per_contact(users)
    renamed = latest.select(
        F.col("contact_key").alias("_p_key"),
        *[F.col(c).alias(f"profile_{c}") for c in latest.columns if c != "contact_key"],
    )
    joined = keyed.join(renamed, keyed["contact_key"] == renamed["_p_key"], "left")
    return joined.withColumn("profile_matched", F.col("_p_key").isNotNull()).drop("_p_key")


def join_profile_of_day(keyed: DataFrame, users: DataFrame) -> DataFrame:
    """Attach the profile that was the latest on the day of each row's extract.

    Like ``join_latest_profile``, but a user row counts only if the date of its
    ``extracted_at`` is not after that of the enrollment row; of those the
    highest ``seq`` wins.  Contacts are first reduced to one row per day, so
    the running maximum covers no more rows than there are days, however many
    enrollments a contact has.
    """
    day = F.floor(F.unix_timestamp("extracted_at") / 86400).alias("day")  # in UTC
    key = normalize_key("student_name_1").alias("contact_key")
    stored = users.select(key, day, "seq").where("contact_key IS NOT NULL").groupBy("contact_key", "day").agg(
        F.max("seq").alias("newest"))
    asked = keyed.select("contact_key", day).where("contact_key IS NOT NULL").distinct()
    until = Window.partitionBy("contact_key").orderBy("day").rangeBetween(Window.unboundedPreceding, Window.currentRow)
    known = (stored.withColumn("asked", F.lit(False))
             .unionByName(asked.withColumn("newest", F.lit(None).cast("long")).withColumn("asked", F.lit(True)))
             .withColumn("profile_seq", F.max("newest").over(until)).where("asked AND profile_seq IS NOT NULL")
             .select(F.col("contact_key").alias("_p_key"), F.col("day").alias("_p_day"), "profile_seq"))
    profiles = users.drop("run_id", "page_no", "row_no", "extracted_at")
    profiles = profiles.select(*[F.col(c).alias(f"profile_{c}") for c in profiles.columns])
    known = known.join(profiles, "profile_seq")
    joined = keyed.join(known, (F.col("contact_key") == F.col("_p_key")) & (day == F.col("_p_day")),
                        "left")
    return joined.withColumn("profile_matched", F.col("_p_key").isNotNull()).drop("_p_key", "_p_day", "extracted_at")


def join_latest_grant(keyed: DataFrame, grants: DataFrame) -> DataFrame:
    """Attach ``grant_row_no``, ``grant_amount_given`` and ``grant_matched``.

    ``keyed`` carries ``email_key``.  Program and session play no part, and a
    NULL email matches nothing (a plain equi-join, not null-safe).
    """
    latest = latest_grant_per_email(grants)
    renamed = latest.select(
        F.col("email_key").alias("_g_key"),
        F.col("row_no").alias("grant_row_no"),
        F.col("grant_amount").alias("grant_amount_given"),
    )
    joined = keyed.join(renamed, keyed["email_key"] == renamed["_g_key"], "left")
    return joined.withColumn("grant_matched", F.col("_g_key").isNotNull()).drop("_g_key")


def registration_record(enriched: DataFrame) -> DataFrame:
    """Replace profile and grant columns by the nine record fields."""
    matched = F.col("profile_matched")
    values = {
        "full_name": F.col("student_name_0"),
        "email": F.col("email"),
        **{dst: F.when(matched, F.col(f"profile_{src}")) for dst, src in PROFILE_FIELDS.items()},
        "self_declared": declaration_flag(F.col(f"profile_{DECLARATION_COLUMN}"), matched),
        "received_grant": grant_flag(F.col("grant_matched")),
        "grant_amount": F.when(F.col("grant_matched"), F.col("grant_amount_given")).cast("double"),
    }
    lookup = {"profile_matched", "grant_row_no", "grant_amount_given", "grant_matched"}
    keep = [c for c in enriched.columns
            if c not in values and c not in lookup and not c.startswith("profile_")]
    return enriched.select(*keep, *[v.alias(k) for k, v in values.items()])


def enrich(keyed: DataFrame, users: DataFrame, grants: DataFrame, join_profile=join_latest_profile) -> DataFrame:
    """Enrollment rows with keys -> the same rows with the nine record fields.

    Profiles come last, as they make the rows several times as wide.
    """
    return registration_record(join_profile(join_latest_grant(keyed, grants), users))
