"""KYC history: type-2 versions of each user's level with validity intervals.

A version is valid over ``[valid_from, valid_to)``; the open version has a NULL
``valid_to``.  History is small next to transactions (a few versions per user),
so it is built with per-user windows and joined to transactions by user.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerlake.operators.joins import small_side_join
from ledgerlake.schemas import TS

HISTORY_COLUMNS = ["user_id", "kyc_level", "valid_from", "valid_to", "created_at"]


def with_effective_time(staged_users: DataFrame) -> DataFrame:
    """Add ``effective_at``: updated_at, else created_at; rows with neither are dropped."""
    return (staged_users
            .withColumn("effective_at", F.coalesce("updated_at", "created_at"))
            .where(F.col("effective_at").isNotNull()))


def deduplicate_latest(df: DataFrame, keys: list[str], order_by: list) -> DataFrame:
    """Keep the first row per key under ``order_by`` (a deterministic tie-break).

    ``order_by`` should end in columns that make the order total.  It ranks
    each key's rows in one window partition, so use it where a key's rows are
    bounded (a user's extract rows); where a key can be hot, a grouped max over
    a struct (as in ``latest_state``) combines rows before the shuffle.
    """
    w = Window.partitionBy(*keys).orderBy(*order_by)
    return df.withColumn("_rn", F.row_number().over(w)).where("_rn = 1").drop("_rn")


def latest_state(staged_users: DataFrame) -> DataFrame:
    """One row per user: the newest state, ties to the later extract, then the greater level.

    Built as a grouped ``max`` over a struct, so it aggregates partially on the
    map side and a user with many rows never lands whole in one task.
    """
    rows = staged_users.withColumn("effective_at", F.coalesce("updated_at", "created_at"))
    best = F.max(F.struct(
        F.col("effective_at").alias("effective_at"), F.col("extract_date").alias("extract_date"),
        F.col("kyc_level").alias("kyc_level"), F.col("created_at").alias("created_at")))
    return (rows.groupBy("user_id").agg(best.alias("b"))
            .select("user_id", F.col("b.kyc_level").alias("kyc_level"),
                    F.col("b.created_at").alias("created_at"),
                    F.col("b.effective_at").alias("updated_at")))


def _close_versions(versions: DataFrame) -> DataFrame:
    """valid_to of each version is the user's next valid_from (NULL for the last)."""
    w = Window.partitionBy("user_id").orderBy("valid_from")
    return versions.withColumn("valid_to", F.lead("valid_from").over(w)).select(*HISTORY_COLUMNS)


def scd2_from_changes(staged_users: DataFrame) -> DataFrame:
    """Backfill the history from every extract at once.

    Each distinct (user, effective time) starts a version, even when the level
    is unchanged.  When several rows share that time, the row of the earliest
    extract wins, then the greatest level (NULL lowest).  Late rows are placed
    by their time, so the result does not depend on extract order.
    """
    rows = with_effective_time(staged_users)
    pick = F.max(F.struct(
        (-F.unix_date("extract_date")).alias("neg_extract_day"),
        F.col("kyc_level").alias("kyc_level"),
        F.col("created_at").alias("created_at")))
    versions = (rows.groupBy("user_id", F.col("effective_at").alias("valid_from"))
                .agg(pick.alias("p"))
                .select("user_id", F.col("p.kyc_level").alias("kyc_level"), "valid_from",
                        F.col("p.created_at").alias("created_at")))
    return _close_versions(versions)


def extract_candidates(staged_users: DataFrame) -> DataFrame:
    """Per (extract, user): the row that a snapshot run would apply.

    The row with the greatest effective time counts; ties go to the greatest
    level, NULL lowest.
    """
    rows = with_effective_time(staged_users)
    pick = F.max(F.struct(
        F.col("effective_at").alias("effective_at"),
        F.col("kyc_level").alias("kyc_level"),
        F.col("created_at").alias("created_at")))
    return (rows.groupBy("extract_date", "user_id").agg(pick.alias("p"))
            .select("extract_date", "user_id", F.col("p.effective_at").alias("effective_at"),
                    F.col("p.kyc_level").alias("kyc_level"),
                    F.col("p.created_at").alias("created_at")))


def scd2_snapshot_history(staged_users: DataFrame) -> DataFrame:
    """Fold every extract, oldest first, into the history by the timestamp rule.

    Applying one extract opens a new version for a user when the applied row is
    later than the user's open version, and otherwise changes nothing.  Accepted
    times therefore rise strictly, so a row is applied exactly when its time is
    later than every earlier extract's row of that user.  That closed form gives
    the state after each extract in one pass: ``opened_in`` and ``closed_in``
    name the extracts that opened and closed each version, so the table as it
    stood after extract ``e`` is the versions opened by ``e`` with ``valid_to``
    kept only where ``closed_in <= e``.
    """
    cand = extract_candidates(staged_users)
    before = (Window.partitionBy("user_id").orderBy("extract_date")
              .rowsBetween(Window.unboundedPreceding, -1))
    accepted = (cand.withColumn("prior_max", F.max("effective_at").over(before))
                .where(F.col("prior_max").isNull() | (F.col("effective_at") > F.col("prior_max"))))
    w = Window.partitionBy("user_id").orderBy("effective_at")
    return (accepted
            .select("user_id", "kyc_level", F.col("effective_at").alias("valid_from"),
                    F.lead("effective_at").over(w).alias("valid_to"), "created_at",
                    F.col("extract_date").alias("opened_in"),
                    F.lead("extract_date").over(w).alias("closed_in")))


def history_as_of_extract(bitemporal: DataFrame, extract_date) -> DataFrame:
    """The history table as it stood right after applying ``extract_date``."""
    cut = F.lit(extract_date).cast("date")
    return (bitemporal.where(F.col("opened_in") <= cut)
            .select("user_id", "kyc_level", "valid_from",
                    F.when(F.col("closed_in") <= cut, F.col("valid_to")).alias("valid_to"),
                    "created_at"))


def apply_extracts(history: DataFrame | None, staged_rows: DataFrame) -> DataFrame:
    """Apply one or more whole extracts, oldest first, to the stored history.

    For each extract, per user, the row with the greatest effective time
    counts (ties: greatest level, NULL lowest).  A user without versions gets
    an open version; a later time closes the open version and opens a new one,
    even with the same level; an equal or earlier time changes nothing.  Users
    absent from an extract keep their open version.  ``history=None`` starts a
    new history.  Replaying an extract changes nothing.

    Accepted times rise strictly, so a row is applied exactly when it is later
    than the user's open version and every earlier extract's row in the batch;
    the whole batch is folded in one pass with per-user windows over at most
    one row per extract.
    """
    cand = extract_candidates(staged_rows)
    if history is None:
        open_from = cand.select("user_id").distinct().withColumn("open_from", F.lit(None).cast(TS))
    else:
        open_from = (history.where(F.col("valid_to").isNull())
                     .select("user_id", F.col("valid_from").alias("open_from")))
    before = (Window.partitionBy("user_id").orderBy("extract_date")
              .rowsBetween(Window.unboundedPreceding, -1))
    scored = (cand.join(open_from, "user_id", "left")
              .withColumn("prior", F.greatest(F.max("effective_at").over(before), F.col("open_from"))))
    accepted = scored.where(F.col("prior").isNull() | (F.col("effective_at") > F.col("prior")))
    w = Window.partitionBy("user_id").orderBy("effective_at")
    opened = accepted.select("user_id", "kyc_level", F.col("effective_at").alias("valid_from"),
                             F.lead("effective_at").over(w).alias("valid_to"), "created_at")
    if history is None:
        return opened
    first_new = accepted.groupBy("user_id").agg(F.min("effective_at").alias("_first_new"))
    closed = history.where(F.col("valid_to").isNotNull()).select(*HISTORY_COLUMNS)
    still_open = (history.where(F.col("valid_to").isNull()).join(first_new, "user_id", "left")
                  .select("user_id", "kyc_level", "valid_from", F.col("_first_new").alias("valid_to"),
                          "created_at"))
    return closed.unionByName(still_open).unionByName(opened)


def scd2_snapshot(history: DataFrame | None, current: DataFrame) -> DataFrame:
    """Apply one extract of staged user rows to the stored history (see ``apply_extracts``)."""
    return apply_extracts(history, current)


# History up to this many versions is broadcast to the transaction join.
BROADCAST_HISTORY_ROWS = 5_000_000


def point_in_time_join(facts: DataFrame, history: DataFrame, key: str = "user_id",
                       ts: str = "created_at", level_alias: str = "kyc_level_at_transaction",
                       strategy: str = "auto", broadcast_rows: int = BROADCAST_HISTORY_ROWS) -> DataFrame:
    """Left-join each fact row to the version valid at its time.

    ``valid_from <= ts < valid_to`` (open versions have no end), so a fact at
    the instant of a change gets the new level; no match gives NULL.  Versions
    of a user never overlap, so the row count is preserved.  The user key is
    the join key and the interval a residual condition, so Spark never uses a
    nested loop.  A history checked to be small is broadcast; a larger one is
    joined by a shuffle that spreads a user holding a large share of the facts
    over many tasks by the fact time.  ``strategy`` ('auto', 'broadcast',
    'salted') lets a caller that joins one history to many batches decide once.
    """
    h = history.select(F.col(key).alias("_h_key"), F.col("valid_from").alias("_h_from"),
                       F.col("valid_to").alias("_h_to"), F.col("kyc_level").alias(level_alias))
    valid = (F.col("_h_from") <= F.col(ts)) & (F.col("_h_to").isNull() | (F.col(ts) < F.col("_h_to")))
    joined = small_side_join(facts, h, {key: "_h_key"}, "left", F.col(ts), valid, strategy, broadcast_rows)
    return joined.drop("_h_key", "_h_from", "_h_to")


def current_level_join(facts: DataFrame, history: DataFrame, key: str = "user_id", ts: str = "created_at",
                       alias: str = "current_kyc_level") -> DataFrame:
    """Add the level of each user's open version beside the facts.

    Joined like ``point_in_time_join``, so a user with many facts is spread over tasks.
    """
    current = (history.where(F.col("valid_to").isNull())
               .select(F.col(key).alias("_c_key"), F.col("kyc_level").alias(alias)))
    joined = small_side_join(facts, current, {key: "_c_key"}, "left", F.col(ts),
                             max_rows=BROADCAST_HISTORY_ROWS)
    return joined.drop("_c_key")
