"""The fill-only roster merge, as set operations instead of a record loop.

Meaning (per sheet, records applied one by one in ``seq`` order):

* a record with an email targets the lowest ``row_pos`` whose normalized
  email equals its own; one without email targets the lowest ``row_pos``
  whose normalized full name equals its own.  There is no target when the
  key is NULL or empty, or the sheet lacks the header the key lives in;
* with a target, each NULL cell takes the record's non-NULL value and a
  non-NULL cell never changes;
* without one, the record takes the lowest free position from 3 (absent, or
  a row whose ten value columns are all NULL), else the next position after
  the last, and writes its values.

No loop is needed because a record without an email never writes an email,
so it cannot change an email match.  Names, however, are gained during a
batch: a roster row without a name gets one from the first email record that
fills it, and a new row carries the name of its first record.  The plan:

1. email records target the lowest existing row with their key; each key
   that matches nothing creates one row, at its lowest ``seq``;
2. rows that have a name are listed with the ``seq`` from which they have it;
3. per name, the earliest name-only record creates a row when no row had
   that name before it;
4. all created rows are placed on free positions in creation order;
5. other name-only records target the lowest position among rows that had
   their name before their own ``seq`` (a running minimum);
6. each target's records are folded to the earliest non-NULL value per
   field and merged into the roster with ``coalesce(existing, incoming)``.

Every step is a join or aggregation on (program, session, key); the ordered
steps use :mod:`rosterflow.operators.ranking`, which splits a hot sheet into
ranges of positions.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import cached_property, reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rosterflow.functions.keys import normalize_key
from rosterflow.operators.enrich import RECORD_FIELDS
from rosterflow.operators.ranking import DEFAULT_BUCKET_WIDTH, prefix_aggregate, rank_within
from rosterflow.session import materialize

# Sheet header of each record field.
FIELD_HEADERS = {
    "full_name": "Full Name",
    "email": "Email Address",
    "organization": "Organization",
    "title": "Title",
    "phone": "Phone Number",
    "mailing_address": "Mailing Address",
    "self_declared": "Self-Identify as Indigenous?",
    "received_grant": "Received FSG?",
    "grant_amount": "Grant Amount Received",
}
EMAIL_HEADER = FIELD_HEADERS["email"]
NAME_HEADER = FIELD_HEADERS["full_name"]

# The ten value columns of a roster row: the record fields and staff notes.
ROSTER_VALUES = RECORD_FIELDS + ["notes"]
SHEET = ["program", "session"]
ROSTER_COLUMNS = SHEET + ["row_pos"] + ROSTER_VALUES
# What records have only to find their row.
MATCH_COLUMNS = ["headers", "has_email", "email_key", "name_key"]

# "Since always": rows that had their name before the batch.
_BEFORE_BATCH = -(1 << 63)


def conform_to_headers(records: DataFrame, headers: str = "headers") -> DataFrame:
    """Keep a field's value only if the sheet has exactly its header."""
    kept = [F.when(F.array_contains(F.col(headers), F.lit(h)), F.col(f)).alias(f)
            for f, h in FIELD_HEADERS.items()]
    others = [c for c in records.columns if c not in FIELD_HEADERS]
    return records.select(*others, *kept)


def roster_with_keys(roster: DataFrame) -> DataFrame:
    """Roster rows with ``r_email_key``, ``r_name_key`` and ``nonempty``."""
    nonempty = reduce(lambda a, b: a | b, [F.col(c).isNotNull() for c in ROSTER_VALUES])
    return roster.select(
        *ROSTER_COLUMNS,
        normalize_key("email").alias("r_email_key"),
        normalize_key("full_name").alias("r_name_key"),
        nonempty.alias("nonempty"),
    )


def first_non_null(fields: list[str], order: str = "seq") -> list:
    """Aggregates giving each field's value from the lowest-``order`` row where it is set."""
    return [F.min_by(F.col(f), F.when(F.col(f).isNotNull(), F.col(order))).alias(f) for f in fields]


def match_flags(records: DataFrame) -> DataFrame:
    """Add ``can_email``, ``can_name`` and ``all_null`` to prepared records.

    Records carry ``has_email``, ``email_key`` and ``name_key`` computed from
    the incoming contact and name, and the conformed record fields.
    """
    headers = F.col("headers")
    can_email = (F.col("has_email") & F.array_contains(headers, F.lit(EMAIL_HEADER))
                 & F.coalesce(F.col("email_key") != F.lit(""), F.lit(False)))
    can_name = (~F.col("has_email") & F.array_contains(headers, F.lit(NAME_HEADER))
                & F.coalesce(F.col("name_key") != F.lit(""), F.lit(False)))
    all_null = reduce(lambda a, b: a & b, [F.col(c).isNull() for c in RECORD_FIELDS])
    return records.select("*", can_email.alias("can_email"), can_name.alias("can_name"),
                          all_null.alias("all_null"))


def existing_email_rows(keyed_roster: DataFrame) -> DataFrame:
    """Lowest pre-batch row per (sheet, normalized email)."""
    return (keyed_roster.where(F.col("r_email_key").isNotNull())
            .groupBy(*SHEET, F.col("r_email_key").alias("email_key"))
            .agg(F.min("row_pos").alias("existing_pos")))


def existing_name_rows(keyed_roster: DataFrame) -> DataFrame:
    """Lowest pre-batch row per (sheet, normalized full name)."""
    return (keyed_roster.where(F.col("r_name_key").isNotNull())
            .groupBy(*SHEET, F.col("r_name_key").alias("name_key"))
            .agg(F.min("row_pos").alias("existing_pos")))


def occupied_by_gap(keyed_roster: DataFrame, bucket_width: int) -> DataFrame:
    """Per ``free_before`` (free positions in [3, row_pos)) the number of occupied positions.

    A sheet without gaps has a single row here, however long it is.
    """
    occupied = keyed_roster.where(F.col("nonempty")).select(*SHEET, "row_pos")
    ranked = rank_within(occupied, SHEET, "row_pos", "occ_rank", bucket_width)
    return (ranked.groupBy(*SHEET, (F.col("row_pos") - F.lit(2) - F.col("occ_rank")).alias("free_before"))
            .agg(F.count(F.lit(1)).alias("occupied")))


def place_created_rows(creators: DataFrame, keyed_roster: DataFrame,
                       bucket_width: int = DEFAULT_BUCKET_WIDTH) -> DataFrame:
    """Positions of created rows: the k-th created row of a sheet (by
    ``created_seq``) takes the k-th free position, then the positions after
    the last row.

    With occupied positions p_1 < p_2 < ... and f(i) = p_i - 2 - i free
    positions before p_i, the k-th free position is 2 + k + j where j counts
    the occupied positions with f(i) < k; past the last free position the
    same formula gives max + 1, max + 2, ...  j is a running count over the
    merged, ordered events of both kinds.
    """
    created = rank_within(creators.select(*SHEET, "created_seq"), SHEET, "created_seq", "k", bucket_width)
    occupied = occupied_by_gap(keyed_roster, bucket_width)
    events = (created.select(*SHEET, "created_seq", F.col("k").alias("val"), F.lit(0).alias("kind"),
                             F.lit(0).cast("long").alias("w"))
              .unionByName(occupied.select(*SHEET, F.lit(None).cast("long").alias("created_seq"),
                                           F.col("free_before").alias("val"), F.lit(1).alias("kind"),
                                           F.col("occupied").alias("w"))))
    counted = prefix_aggregate(events, SHEET, "val", [F.col("val"), F.col("kind")], "w", "j",
                               "sum", bucket_width)
    return (counted.where(F.col("kind") == 0)
            .select(*SHEET, "created_seq", (F.lit(2) + F.col("val") + F.col("j")).cast("long").alias("row_pos")))


class MergeResult:
    """Everything a merge decides; each table is computed when it is first asked for."""

    def __init__(self, records: DataFrame, roster: DataFrame, plan: "TargetPlan"):
        self._records, self._roster, self._plan = records, roster, plan

    @property
    def created(self) -> DataFrame:
        """program, session, created_seq, row_pos"""
        return self._plan.created

    @cached_property
    def targets(self) -> DataFrame:
        """seq, program, session, row_pos, created and what the record carries"""
        return materialize(record_targets(self._records, self._plan))

    @cached_property
    def folded(self) -> DataFrame:
        """program, session, row_pos, first_seq, records, nine fields"""
        return fold_records(record_targets(self._records, self._plan))

    @cached_property
    def merged(self) -> DataFrame:
        """The whole roster afterwards (ROSTER_COLUMNS)"""
        return self.marked.select(*ROSTER_COLUMNS)

    @cached_property
    def marked(self) -> DataFrame:
        """The merged rows with ``changed``: whether records filled a cell or added the row"""
        return apply_fold(self._roster, self.folded)


@dataclass
class TargetPlan:
    """Where the records of a merge go: those matched by email as groups, all others one by one."""

    email_rows: DataFrame   # program, session, email_key, row_pos, created_seq (NULL for a row of the roster)
    others: DataFrame       # seq, program, session, row_pos, created
    created: DataFrame      # program, session, created_seq, row_pos


def plan_targets(records: DataFrame, roster: DataFrame, bucket_width: int = DEFAULT_BUCKET_WIDTH) -> TargetPlan:
    """Decide the target row of every record.

    ``records`` should be a written (materialized) table: it feeds most
    branches of the plan.  Only keys are moved here, never whole records.
    """
    rec = match_flags(records)
    keyed = materialize(roster_with_keys(roster).select(*SHEET, "row_pos", "r_email_key", "r_name_key", "nonempty"))

    # 1. Email records: existing rows first, else one new row per key.
    email_groups = materialize(
        rec.where(F.col("can_email")).groupBy(*SHEET, "email_key")
        .agg(F.min("seq").alias("first_seq"),
             F.min_by(F.col("full_name"), F.when(F.col("full_name").isNotNull(), F.col("seq"))).alias("name"),
             F.min(F.when(F.col("full_name").isNotNull(), F.col("seq"))).alias("since"))
        .join(existing_email_rows(keyed), [*SHEET, "email_key"], "left"))
    email_hit = email_groups.where(F.col("existing_pos").isNotNull())
    email_new = email_groups.where(F.col("existing_pos").isNull()).withColumnRenamed("first_seq", "created_seq")

    # All other steps look only at records that no email can place: their keys are written once.
    unplaced = materialize(rec.where(~F.col("can_email")).select(
        "seq", *SHEET, "has_email", "can_name", "all_null", "name_key", "full_name"))

    # Records with an email that cannot be matched, and name-less records
    # without an email, each create their own row (unless they carry nothing).
    keyless_email = unplaced.where(F.col("has_email") & ~F.col("all_null"))
    keyless_plain = unplaced.where(~F.col("has_email") & ~F.col("can_name") & ~F.col("all_null"))

    # 2. Rows that have a name, with the seq from which they have it.  Only
    #    names that a name-only record looks for matter.
    name_recs = unplaced.where(F.col("can_name")).select("seq", *SHEET, "name_key")
    sought = name_recs.select(*SHEET, "name_key").distinct()
    named_before = keyed.where(F.col("r_name_key").isNotNull()).select(
        *SHEET, F.col("r_name_key").alias("name_key"), F.lit(_BEFORE_BATCH).alias("since"),
        F.col("row_pos"), F.lit(None).cast("long").alias("created_seq"))
    nameless = keyed.where(F.col("r_name_key").isNull() & F.col("nonempty")).select(
        *SHEET, F.col("row_pos").alias("existing_pos"))
    named_by_fill = (email_hit.where(F.col("since").isNotNull()).join(nameless, [*SHEET, "existing_pos"], "left_semi")
                     .select(*SHEET, normalize_key("name").alias("name_key"), "since",
                             F.col("existing_pos").alias("row_pos"), F.lit(None).cast("long").alias("created_seq")))
    named_new_email = (email_new.where(F.col("since").isNotNull())
                       .select(*SHEET, normalize_key("name").alias("name_key"), "since",
                               F.lit(None).cast("long").alias("row_pos"), "created_seq"))
    named_keyless = (keyless_email.where(F.col("full_name").isNotNull())
                     .select(*SHEET, normalize_key("full_name").alias("name_key"), F.col("seq").alias("since"),
                             F.lit(None).cast("long").alias("row_pos"), F.col("seq").alias("created_seq")))
    named = materialize(named_before.unionByName(named_by_fill).unionByName(named_new_email)
                        .unionByName(named_keyless).join(sought, [*SHEET, "name_key"], "left_semi"))

    # 3. Per name, the earliest name-only record creates a row if no row had
    #    that name before it.
    first_by_name = name_recs.groupBy(*SHEET, "name_key").agg(F.min("seq").alias("first_seq"))
    earliest_named = named.groupBy(*SHEET, "name_key").agg(F.min("since").alias("min_since"))
    name_creators = materialize(
        first_by_name.join(earliest_named, [*SHEET, "name_key"], "left")
        .where(F.col("min_since").isNull() | (F.col("min_since") > F.col("first_seq")))
        .select(*SHEET, "name_key", F.col("first_seq").alias("created_seq")))

    # 4. Place all created rows.
    creators = (email_new.select(*SHEET, "created_seq")
                .unionByName(keyless_email.select(*SHEET, F.col("seq").alias("created_seq")))
                .unionByName(keyless_plain.select(*SHEET, F.col("seq").alias("created_seq")))
                .unionByName(name_creators.select(*SHEET, "created_seq")))
    created = materialize(place_created_rows(creators, keyed, bucket_width))

    # 5. Other name-only records: running minimum of positions of rows that
    #    had the name strictly before the record.
    placed_named = (named.unionByName(name_creators.select(
        *SHEET, "name_key", F.col("created_seq").alias("since"),
        F.lit(None).cast("long").alias("row_pos"), "created_seq")))
    placed_named = (placed_named.join(created.withColumnRenamed("row_pos", "created_pos"),
                                      [*SHEET, "created_seq"], "left")
                    .groupBy(*SHEET, "name_key", "since")
                    .agg(F.min(F.coalesce("row_pos", "created_pos")).alias("pos")))
    seekers = (name_recs.join(name_creators, [*SHEET, "name_key"], "left")
               .where(F.col("created_seq").isNull() | (F.col("created_seq") != F.col("seq"))))
    events = (placed_named.select(*SHEET, "name_key", F.col("since").alias("ts"), F.lit(1).alias("kind"),
                                  F.col("pos"), F.lit(None).cast("long").alias("seq"))
              .unionByName(seekers.select(*SHEET, "name_key", F.col("seq").alias("ts"), F.lit(0).alias("kind"),
                                          F.lit(None).cast("long").alias("pos"), "seq")))
    running = prefix_aggregate(events, [*SHEET, "name_key"], "ts", [F.col("ts"), F.col("kind")],
                               "pos", "target", "min", bucket_width)
    name_targets = running.where(F.col("kind") == 0).select("seq", *SHEET, F.col("target").alias("row_pos"))

    # 6. Every target: one per email group, and one per other record.
    email_rows = (email_hit.select(*SHEET, "email_key", F.col("existing_pos").alias("row_pos"),
                                   F.lit(None).cast("long").alias("created_seq"))
                  .unionByName(email_new.select(*SHEET, "email_key", "created_seq").join(created, [*SHEET, "created_seq"])))
    alone = (keyless_email.select("seq", *SHEET).unionByName(keyless_plain.select("seq", *SHEET))
             .unionByName(name_creators.select(F.col("created_seq").alias("seq"), *SHEET)))
    others = (alone.join(created.withColumnRenamed("created_seq", "seq"), [*SHEET, "seq"])
              .select("seq", *SHEET, "row_pos", F.lit(True).alias("created"))
              .unionByName(name_targets.select("seq", *SHEET, "row_pos", F.lit(False).alias("created"))))
    return TargetPlan(email_rows=email_rows, others=materialize(others), created=created)


def record_targets(records: DataFrame, plan: TargetPlan) -> DataFrame:
    """Every record with the row that it goes to, and whether it created that row.

    Email records meet their row by email, so those of one row are together.
    """
    rec = match_flags(records)
    carried = [c for c in records.columns if c not in ("seq", *SHEET, *MATCH_COLUMNS)]
    by_email = (rec.where(F.col("can_email")).select("seq", *SHEET, "email_key", *carried)
                .join(plan.email_rows, [*SHEET, "email_key"])
                .withColumn("created", F.coalesce(F.col("seq") == F.col("created_seq"), F.lit(False))))
    others = rec.where(~F.col("can_email")).select("seq", *carried).join(plan.others, "seq")
    columns = ["seq", *SHEET, "row_pos", "created", *carried]
    return by_email.select(*columns).unionByName(others.select(*columns))


def fold_records(targets: DataFrame) -> DataFrame:
    """Fold the records of each row into one: earliest non-NULL value per field."""
    return (targets.groupBy(*SHEET, "row_pos")
            .agg(F.min("seq").alias("first_seq"), F.count(F.lit(1)).alias("records"),
                 *first_non_null(RECORD_FIELDS)))


def apply_fold(roster: DataFrame, folded: DataFrame) -> DataFrame:
    """Fill empty cells of the roster from folded records; add new rows.

    ``changed`` tells the rows that got a value.
    """
    old = roster.select(*ROSTER_COLUMNS)
    new = folded.select(*SHEET, "row_pos", *[F.col(f).alias(f"_in_{f}") for f in RECORD_FIELDS])
    merged = old.join(new, [*SHEET, "row_pos"], "full_outer")
    fills = [F.col(f).isNull() & F.col(f"_in_{f}").isNotNull() for f in RECORD_FIELDS]
    return merged.select(*SHEET, "row_pos",
                         *[F.coalesce(F.col(f), F.col(f"_in_{f}")).alias(f) for f in RECORD_FIELDS],
                         F.col("notes"), reduce(lambda a, b: a | b, fills).alias("changed"))


def roster_merge(records: DataFrame, roster: DataFrame, bucket_width: int = DEFAULT_BUCKET_WIDTH,
                 written: bool = False) -> MergeResult:
    """Merge prepared, conformed records into the roster (see module doc).

    Every step reads the records, so they are computed once and written,
    unless the caller has ``written`` what they are selected from.
    """
    records = records if written else materialize(records)
    return MergeResult(records, roster, plan_targets(records, roster, bucket_width))
