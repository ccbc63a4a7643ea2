"""KYC history with the time when each state became known.

Extracts bring some states late.  ``knowledge_history`` therefore has two time axes:
when a level held, and from which extract on the history said so.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerlake.functions import utc_day
from ledgerlake.operators.history import BROADCAST_HISTORY_ROWS, scd2_from_changes, with_effective_time
from ledgerlake.operators.joins import small_side_join


def knowledge_history(staged_users: DataFrame) -> DataFrame:
    """Versions of ``scd2_from_changes`` as they stood after every extract, in one pass.

    Returns ``user_id``, ``kyc_level``, ``valid_from``, ``valid_to``, and the extract days
    ``known_from`` (included) and ``known_until`` (excluded, NULL if it still stands).  For one extract day,
    the rows known then are the history built from the extracts up to that day.

    The earliest extract decides a version's level, so a version never changes but for its end.
    The end is the start of the next version known by then.  That is the version that follows in time, or, until
    its extract has come, a later version that came before it.  Only versions that overtook another can be
    the latter, and those are few.
    """
    known = (with_effective_time(staged_users).groupBy("user_id", F.col("effective_at").alias("valid_from"))
             .agg(F.min("extract_date").alias("known_from")))
    by_user = Window.partitionBy("user_id").orderBy("valid_from")
    before = by_user.rowsBetween(Window.unboundedPreceding, -1)
    versions = (scd2_from_changes(staged_users).join(known, ["user_id", "valid_from"])
                .withColumn("overtook", F.coalesce(F.col("known_from") < F.max("known_from").over(before), F.lit(False)))
                .withColumn("next", F.lead(F.struct(F.col("valid_from").alias("end"), F.col("known_from").alias("end_known"))).over(by_user)))
    own = versions.select("user_id", "kyc_level", "valid_from", "known_from", "next")
    overtakers = versions.where("overtook").select(F.col("user_id").alias("o_user"), F.col("valid_from").alias("end"), F.col("known_from").alias("end_known"))
    jumped = (own.join(overtakers, (F.col("user_id") == F.col("o_user")) & (F.col("end") > F.col("next.end")))
              .select("user_id", "kyc_level", "valid_from", "known_from", "end", "end_known"))
    ends = own.select("user_id", "kyc_level", "valid_from", "known_from", "next.*").union(jumped)

    # An end counts until the extract of one that is nearer has come.
    version = Window.partitionBy("user_id", "valid_from").orderBy(F.col("end").asc_nulls_last())
    nearer = F.min("end_known").over(version.rowsBetween(Window.unboundedPreceding, -1))
    first_end = F.min("end_known").over(version.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing))
    stepped = ends.withColumn("nearer", nearer).withColumn("first_end", first_end)
    closed = (stepped.where("end_known is not null and (nearer is null or end_known < nearer)")
              .select("user_id", "kyc_level", "valid_from", F.col("end").alias("valid_to"),
                      F.greatest("known_from", "end_known").alias("known_from"), F.col("nearer").alias("known_until")))
    open_ended = (stepped.withColumn("rank", F.row_number().over(version)).where("rank = 1")
                  .select("user_id", "kyc_level", "valid_from", F.lit(None).cast("timestamp").alias("valid_to"), "known_from",
                          F.col("first_end").alias("known_until")))
    return closed.union(open_ended).where("known_until is null or known_from < known_until")


def level_as_known_join(facts: DataFrame, knowledge: DataFrame, ts: str = "created_at", known_at: str = "landed_at",
                        level_alias: str = "kyc_level_as_known") -> DataFrame:
    """Add to each fact the level at its time, as known on the UTC day of ``known_at``.

    The row count is preserved, and no match gives NULL.  Joined like ``point_in_time_join``, so
    a user with many facts is spread over tasks.
    """
    k = knowledge.select(F.col("user_id").alias("_k_user"), F.col("valid_from").alias("_k_from"), F.col("valid_to").alias("_k_to"),
                         F.col("known_from").alias("_k_known"), F.col("known_until").alias("_k_until"), F.col("kyc_level").alias(level_alias))
    day = utc_day(known_at)
    condition = ((F.col("_k_from") <= F.col(ts))
                 & (F.col("_k_to").isNull() | (F.col(ts) < F.col("_k_to")))
                 & (F.col("_k_known") <= day) & (F.col("_k_until").isNull() | (day < F.col("_k_until"))))
    joined = small_side_join(facts, k, {"user_id": "_k_user"}, "left", F.col(ts), condition, max_rows=BROADCAST_HISTORY_ROWS)
    return joined.drop("_k_user", "_k_from", "_k_to", "_k_known", "_k_until")
