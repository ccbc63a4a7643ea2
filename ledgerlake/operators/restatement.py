"""Reports that compare periods: months as closed and as known now, volume around level changes, cohorts."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerlake.functions import month_start, utc_day
from ledgerlake.operators import marts
from ledgerlake.operators.history import point_in_time_join
from ledgerlake.operators.incremental import LANDED_ORDER, latest_per_key
from ledgerlake.operators.pricing import asof_rate_join, value_in_usd
from ledgerlake.operators.staging import stage_transactions
from ledgerlake.schemas import TOTAL

MICROS_PER_DAY = 86_400_000_000


def month_close_restatement(raw_tx: DataFrame, staged_rates: DataFrame) -> DataFrame:
    """Each month's completed count and USD volume as known at its end and as known now.

    Per transaction id, only the last row of each month of landing can count at a month's
    end.  Those are kept by a grouped max, so an id that landed very often is combined before the shuffle.  A row
    then stands from its month of landing until the id's next one, which tells for all month ends at once whether it counted.
    """
    landed = raw_tx.withColumn("landed_month", month_start("landed_at"))
    last = latest_per_key(landed, ["txn_id", "landed_month"], LANDED_ORDER)
    by_id = Window.partitionBy("txn_id").orderBy("landed_month")
    standing = (last.withColumn("next_month", F.lead("landed_month").over(by_id)).withColumn("month", month_start("created_at"))
                .where((F.col("status") == marts.COMPLETED) & F.col("month").isNotNull())
                .withColumn("current", F.col("next_month").isNull())
                .withColumn("reported", (F.col("landed_month") <= F.col("month"))
                            & (F.col("next_month").isNull() | (F.col("next_month") > F.col("month"))))
                .where("current or reported"))
    priced = value_in_usd(asof_rate_join(stage_transactions(standing, keep=("month", "current", "reported")), staged_rates))
    states = {"reported": F.col("reported"), "current": F.col("current")}
    per_id = priced.groupBy("month", "transaction_id").agg(
        *[F.max(flag).alias(name) for name, flag in states.items()],
        *[F.max(F.when(flag, F.col("amount_usd"))).alias(f"{name}_usd") for name, flag in states.items()])
    both = F.col("reported") & F.col("current")
    return per_id.groupBy("month").agg(
        F.count_if("reported").alias("reported_transactions"), F.sum("reported_usd").cast(TOTAL).alias("reported_amount_usd"),
        F.count_if("current").alias("current_transactions"), F.sum("current_usd").cast(TOTAL).alias("current_amount_usd"),
        F.count_if(F.col("current") & ~F.col("reported")).alias("num_added"),
        F.count_if(F.col("reported") & ~F.col("current")).alias("num_removed"),
        F.count_if(both & ~F.col("reported_usd").eqNullSafe(F.col("current_usd"))).alias("num_changed"))


def kyc_change_volume_effect(fact: DataFrame, history: DataFrame, first: str, last: str, days: int = 30) -> DataFrame:
    """Completed count and USD volume in the ``days`` before and after changes of KYC level, by kind of change.

    Changes from ``first`` to ``last`` (both included) count.  Windows of several changes may overlap.  A user's time is cut
    where any window begins or ends, and each transaction is summed into its piece once.  The
    windows then add up pieces, so a busy user's transactions are never multiplied.
    """
    reach = days * MICROS_PER_DAY
    by_user = Window.partitionBy("user_id").orderBy("valid_from")
    changes = (history.select("user_id", F.col("kyc_level").alias("to_level"), "valid_from", F.lag("kyc_level").over(by_user).alias("from_level"))
               .where((F.col("from_level") != F.col("to_level")) & F.col("valid_from").between(F.lit(first).cast("timestamp"), F.lit(last).cast("timestamp")))
               .withColumn("at", F.unix_micros("valid_from")))
    cuts = changes.select("user_id", F.explode(F.array(F.col("at") - reach, F.col("at"), F.col("at") + reach)).alias("cut")).distinct()
    pieces = cuts.select("user_id", F.col("cut").alias("kyc_level"), F.timestamp_micros("cut").alias("valid_from"),
                         F.timestamp_micros(F.lead("cut").over(Window.partitionBy("user_id").orderBy("cut"))).alias("valid_to"))
    placed = point_in_time_join(fact.select("user_id", "transaction_date", "amount_usd"), pieces, ts="transaction_date", level_alias="piece")
    sums = (placed.where("piece is not null").groupBy("user_id", "piece")
            .agg(F.count(F.lit(1)).alias("n"), F.sum("amount_usd").alias("usd")))
    within = (F.col("piece") >= F.col("at") - reach) & (F.col("piece") < F.col("at") + reach)
    met = changes.join(sums.withColumnRenamed("user_id", "piece_user"), (F.col("user_id") == F.col("piece_user")) & within, "left")
    after = F.col("piece") >= F.col("at")
    return met.groupBy("from_level", "to_level").agg(
        F.countDistinct("user_id", "at").alias("num_changes"), F.countDistinct("user_id").alias("num_users"),
        F.coalesce(F.sum(F.when(~after, F.col("n"))), F.lit(0)).alias("transactions_before"),
        F.coalesce(F.sum(F.when(after, F.col("n"))), F.lit(0)).alias("transactions_after"),
        F.sum(F.when(~after, F.col("usd"))).cast(TOTAL).alias("amount_usd_before"),
        F.sum(F.when(after, F.col("usd"))).cast(TOTAL).alias("amount_usd_after"))


def user_cohort_retention(fact: DataFrame) -> DataFrame:
    """Active users and USD volume per month, by the month of a user's first completed transaction.

    Transactions are summed per user and month first, so a user brings at most one row a month to what follows.
    """
    monthly = (fact.where(F.col("user_id").isNotNull() & F.col("transaction_date").isNotNull())
               .groupBy("user_id", month_start("transaction_date").alias("month")).agg(F.sum("amount_usd").alias("usd")))
    placed = monthly.withColumn("cohort_month", F.min("month").over(Window.partitionBy("user_id")))
    active = placed.groupBy("cohort_month", "month").agg(F.count(F.lit(1)).alias("active_users"), F.sum("usd").cast(TOTAL).alias("total_amount_usd"))
    month, first = utc_day("month"), utc_day("cohort_month")
    index = (F.year(month) - F.year(first)) * 12 + F.month(month) - F.month(first)
    # One row for each pair of months.
    cohort = Window.partitionBy("cohort_month").orderBy("month").rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    return active.select("cohort_month", index.cast("int").alias("months_since"), F.first("active_users").over(cohort).alias("cohort_users"),
                         "active_users", "total_amount_usd")
