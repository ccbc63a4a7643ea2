"""Incremental refresh of the fact and its rollups, one landing day at a time.

Storage is merge-on-read, so a day's work is proportional to that day's rows:

* ``fact_log/batch_day=D`` holds the enriched winning row of every id landed
  on day D, with the order key that decides upserts and whether it is
  completed.  The current fact is, per id, the greatest logged row, kept when
  completed.  Rewriting a day's folder is idempotent, so a rerun of the same
  day after a failure writes the same rows.
* ``rollup_log/batch_day=D`` holds, for every (grain, period, user, level)
  the day touched, the change in count, priced count and USD total: rows that
  entered the period count positive and the stored versions they replaced
  count negative, so periods a corrected row left are updated too.  Only the
  touched periods change; the current rollup is the sum of the changes.
* ``base/D`` is a compaction: the current row per id after day D, so a day reads
  one base and a short log instead of every day's folder.  It is written once
  ``compact_every`` days, and as many as the last base holds, have been added, so
  a row is rewritten only as often as the number of days doubles.

Most ids land once.  Only their digests are shuffled; whole rows are for ids that
land again.
* ``done/`` lists finished days with the number of rows each had, written after
  a chunk's rollup changes.  A run resumes at the first landing day that is not
  listed or has gained rows since, and processes all days from there again
  (every write of a day replaces that day's folder).

A row replaces the stored row of its id when it landed later or at the same
instant; among rows of one id landed at the same instant the greatest by
(source_file, status, source_amount), NULLs lowest, wins, and rows equal in
all of those are ordered by their remaining columns so the winner is
deterministic.
"""

from __future__ import annotations

import time
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerlake import schemas

from ledgerlake.functions import month_start, quarter_start, utc_day
from ledgerlake.functions.timecols import day_start
from ledgerlake.operators import marts
from ledgerlake.operators.history import BROADCAST_HISTORY_ROWS, point_in_time_join
from ledgerlake.operators.incremental import latest_per_rarely_repeated_key, repeated_keys, with_keys
from ledgerlake.operators.joins import choose_strategy
from ledgerlake.operators.pricing import BROADCAST_RATE_ROWS, asof_join_intervals, value_in_usd
from ledgerlake.operators.staging import stage_transactions
from ledgerlake.schemas import TOTAL

UPSERT_ORDER = ["landed_at", "source_file", "status", "source_amount"]
_RAW_WITH_ORDER = T.StructType(schemas.RAW_TRANSACTIONS.fields + [
    T.StructField("_order", T.StructType([T.StructField("landed_at", T.TimestampType()),
                                          T.StructField("source_file", T.StringType()),
                                          T.StructField("status", T.StringType()),
                                          T.StructField("source_amount", T.StringType())])),
    T.StructField("batch_day", T.DateType())])

GRAINS = {"day": day_start, "month": month_start, "quarter": quarter_start}


def _order_key(prefix: str = "") -> F.Column:
    return F.struct(*[F.col(prefix + c).alias(c) for c in UPSERT_ORDER])


def _period_rows(moves: DataFrame) -> DataFrame:
    """Per fact row that enters (sign +1) or leaves (sign -1) its periods, one row per grain.

    The three period starts are computed side by side and exploded, so the
    input is read once.
    """
    periods = F.array(*[F.struct(F.lit(g).alias("grain"), fn("transaction_date").alias("period_start"))
                        for g, fn in GRAINS.items()])
    sign = F.col("sign")
    return (moves.select("batch_day", "sign", F.explode(periods).alias("p"), "user_id",
                         "kyc_level_at_transaction", "amount_usd")
            .select("batch_day", "p.grain", "p.period_start", "user_id", "kyc_level_at_transaction",
                    sign.alias("n"),
                    # Negation keeps decimal(29,8); multiplying by an integer would widen
                    # the type past 38 digits and cost decimal places.
                    F.when(sign > 0, F.col("amount_usd")).otherwise(-F.col("amount_usd")).alias("usd"),
                    F.when(F.col("amount_usd").isNotNull(), sign).otherwise(0).alias("n_priced")))


@dataclass
class IncrementalRefresh:
    """Day-by-day upsert of landed transactions into the fact and its rollups."""
    spark: SparkSession
    state_dir: str
    history: DataFrame
    rate_intervals: DataFrame
    compact_every: int = 92

    def __post_init__(self):
        self._marks: dict = self._finished_days()
        self._base_day = self._latest_base()
        # The static sides are sized once; every day's batch reuses the choice.
        self._history_join = choose_strategy(self.history, BROADCAST_HISTORY_ROWS)
        self._rates_join = choose_strategy(self.rate_intervals, BROADCAST_RATE_ROWS)
        self._log_schema = self._enrich(self.spark.createDataFrame([], _RAW_WITH_ORDER)).schema

    @property
    def fact_log(self) -> str:
        return f"{self.state_dir}/fact_log"

    @property
    def rollup_log(self) -> str:
        return f"{self.state_dir}/rollup_log"

    def _exists(self, path: str) -> bool:
        try:
            self.spark.read.parquet(path).schema
            return True
        except Exception as exc:  # a folder that was never written
            if "PATH_NOT_FOUND" in str(exc) or "UNABLE_TO_INFER_SCHEMA" in str(exc):
                return False
            raise

    @property
    def _done(self) -> list:
        return sorted(self._marks)

    def _finished_days(self) -> dict:
        """Finished days, each with its newest mark: when it was processed and its rows then."""
        if not self._exists(f"{self.state_dir}/done"):
            return {}
        marks = (self.spark.read.parquet(f"{self.state_dir}/done").groupBy("day")
                 .agg(F.max(F.struct("run", "n_rows")).alias("m")).select("day", "m.*").collect())
        return {m.day: (m.run, m.n_rows) for m in marks if m.n_rows is not None}

    def _mark(self, counts: dict) -> dict:
        """Record days with their rows, or as open again (None), in one small file."""
        run = time.time_ns()
        (self.spark.createDataFrame([(d, run, n) for d, n in counts.items()], "day date, run long, n_rows long")
         .coalesce(1).write.parquet(f"{self.state_dir}/done/mark={run}"))
        return {d: (run, n) for d, n in counts.items()}

    def _latest_base(self):
        """The newest compaction made since its day was last processed."""
        if not self._exists(f"{self.state_dir}/base"):
            return None
        bases = self.spark.read.parquet(f"{self.state_dir}/base").select("base_day", "base_run").distinct().collect()
        return max((b.base_day for b in bases if self._marks.get(b.base_day, (None,))[0] == b.base_run), default=None)

    def _base_path(self, day) -> str:
        return f"{self.state_dir}/base/base_day={day}/base_run={self._marks[day][0]}"

    def _state_frames(self, before_day=None) -> DataFrame | None:
        """Base plus the log days after it (and before ``before_day``), as one frame."""
        days = [d for d in self._done if (self._base_day is None or d > self._base_day)
                and (before_day is None or d < before_day)]
        parts = []
        if self._base_day is not None and (before_day is None or self._base_day < before_day):
            parts.append(self.spark.read.parquet(self._base_path(self._base_day)))
        if days:
            parts.append(self._read_log(days).drop("batch_day"))
        if not parts:
            return None
        out = parts[0]
        for p in parts[1:]:
            out = out.unionByName(p)
        return out

    def current_rows(self, before_day=None) -> DataFrame | None:
        """Latest row per id (completed or not) over finished days before ``before_day``."""
        frames = self._state_frames(before_day)
        return None if frames is None else latest_per_rarely_repeated_key(frames, "transaction_id", ["_order"])

    def current_fact(self) -> DataFrame:
        rows = self.current_rows()
        if rows is None:
            raise RuntimeError("nothing refreshed yet")
        return rows.where(F.col("status") == marts.COMPLETED).select(*marts.FACT_COLUMNS)

    def current_rollup(self, grain: str) -> DataFrame:
        """Rollup rows of one grain (day, month or quarter) as of the last finished day.

        Each key's count and USD total are the sums of its logged deltas; a key
        whose count fell to zero is gone, and a total is NULL while no priced
        row remains in it.
        """
        log = self.spark.read.parquet(self.rollup_log).where(F.col("batch_day").isin(self._done))
        keys = ["period_start", "user_id", "kyc_level_at_transaction"]
        summed = (log.where(F.col("grain") == grain).groupBy(*keys)
                  .agg(F.sum("n").alias("num_transactions"), F.sum("usd").alias("usd"),
                       F.sum("n_priced").alias("n_priced")))
        return (summed.where(F.col("num_transactions") > 0)
                .select("user_id", "kyc_level_at_transaction", "period_start",
                        F.col("num_transactions").cast("bigint").alias("num_transactions"),
                        F.when(F.col("n_priced") > 0, F.col("usd")).cast(TOTAL).alias("total_amount_usd")))

    def process_days(self, raw: DataFrame, days: list, counts: dict | None = None) -> None:
        """Upsert the rows landed on each of ``days`` (consecutive pending days), day by day.

        Every day stays its own batch: it gets its own log folder, its own
        winners, and its own rollup changes, exactly as if the days ran one
        after another.  The version a day replaces is the same id's winner on
        the latest earlier day of the chunk (a per-id ``lag``, over at most one
        row per day), else the stored version from before the chunk.  Doing a
        chunk of days in one job only saves scheduling.
        """
        if not days:
            return
        counts = counts or self._landed(raw)
        day_set = [F.lit(d).cast("date") for d in days]
        # A plain range on landed_at reaches the Parquet scan, so row groups
        # outside the chunk's days are skipped; the day test then picks the days.
        first = F.lit(f"{min(days)} 00:00:00+00:00").cast("timestamp")
        after = F.timestamp_micros(F.unix_micros(F.lit(f"{max(days)} 00:00:00+00:00").cast("timestamp"))
                                   + F.lit(86_400_000_000))
        rows = (raw.where(F.col("txn_id").isNotNull() & (F.col("landed_at") >= first)
                          & (F.col("landed_at") < after))
                .withColumn("batch_day", utc_day("landed_at"))
                .where(F.col("batch_day").isin(*day_set))
                .withColumn("_order", _order_key()))
        winners = latest_per_rarely_repeated_key(rows, ["txn_id", "batch_day"], ["_order"])
        enriched = self._enrich(winners)
        self._log_schema = enriched.schema
        (enriched.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy("batch_day").parquet(self.fact_log))
        landed = self._read_log(days)
        frames = self._state_frames(before_day=days[0])
        repeated = repeated_keys(landed, ["transaction_id"], frames)
        again, new = landed, landed.limit(0)
        if repeated is not None:
            again, new = (with_keys(landed, ["transaction_id"], repeated, found) for found in (True, False))
            frames = None if frames is None else with_keys(frames, ["transaction_id"], repeated)
        value = F.struct(*[F.col(c) for c in marts.FACT_COLUMNS if c != "transaction_id"])
        w = Window.partitionBy("transaction_id").orderBy("batch_day")
        chained = again.select("transaction_id", "batch_day", value.alias("cur"),
                               F.lag(value).over(w).alias("prev_in_chunk"), (F.row_number().over(w) == 1).alias("first"))
        if frames is not None:
            best = F.max(F.struct("_order", value.alias("stored"))).alias("b")
            stored = frames.groupBy("transaction_id").agg(best).select("transaction_id", "b.stored")
            chained = chained.join(stored, "transaction_id", "left")
        else:
            chained = chained.withColumn("stored", F.lit(None).cast(chained.schema["cur"].dataType))
        prev = F.when(F.col("first"), F.col("stored")).otherwise(F.col("prev_in_chunk"))
        entering = new.select("batch_day", value.alias("v"), F.lit(1).alias("sign"))
        replacing = chained.select("batch_day", F.explode(F.array(
            F.struct(F.col("cur").alias("v"), F.lit(1).alias("sign")),
            F.struct(prev.alias("v"), F.lit(-1).alias("sign")))).alias("m")).select("batch_day", "m.v", "m.sign")
        moves = (entering.union(replacing)
                 .where(F.col("v").isNotNull() & (F.col("v.status") == marts.COMPLETED))
                 .select("batch_day", "sign", "v.*"))
        deltas = _period_rows(moves)
        keys = ["batch_day", "grain", "period_start", "user_id", "kyc_level_at_transaction"]
        (deltas.groupBy(*keys).agg(F.sum("n").alias("n"), F.sum("usd").alias("usd"),
                                   F.sum("n_priced").alias("n_priced"))
         .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy("batch_day").parquet(self.rollup_log))
        self._marks |= self._mark({d: counts.get(d, 0) for d in days})
        in_base = sum(self._base_day is not None and d <= self._base_day for d in self._done)
        if len(self._done) - in_base >= max(self.compact_every, in_base):
            self._compact(days[-1])

    def _read_log(self, days: list) -> DataFrame:
        paths = [f"{self.fact_log}/batch_day={d}" for d in days]
        return (self.spark.read.option("basePath", self.fact_log).schema(self._log_schema)
                .parquet(*paths))

    def _compact(self, day) -> None:
        self.current_rows().write.mode("overwrite").parquet(self._base_path(day))
        self._base_day = day

    def _enrich(self, winners: DataFrame) -> DataFrame:
        staged = stage_transactions(winners, keep=("_order", "batch_day"))
        leveled = point_in_time_join(staged, self.history, strategy=self._history_join)
        priced = value_in_usd(asof_join_intervals(leveled, self.rate_intervals, strategy=self._rates_join))
        return (priced.withColumnRenamed("created_at", "transaction_date")
                .withColumnRenamed("destination_currency", "currency")
                .select(*marts.FACT_COLUMNS, "_order", "batch_day"))

    @staticmethod
    def _landed(raw: DataFrame) -> dict:
        """Rows per landing day (a short list); reads one column."""
        rows = raw.groupBy(utc_day("landed_at").alias("day")).count().where("day is not null").collect()
        return {r["day"]: r["count"] for r in rows}

    def pending_days(self, raw: DataFrame, counts: dict | None = None) -> list:
        """Landing days to process, oldest first.

        These are all days from the first that was never processed or has gained rows since:
        what later days replaced depends on it.
        """
        counts = self._landed(raw) if counts is None else counts
        changed = [d for d, n in counts.items() if self._marks.get(d, (None, None))[1] != n]
        return sorted(d for d in counts if changed and d >= min(changed))

    def run(self, raw: DataFrame, max_days: int | None = None, days_per_job: int = 92) -> int:
        """Process pending landing days in order; returns how many were processed.

        A daily schedule finds one pending day; a backlog is worked through
        ``days_per_job`` days per Spark job, each day still its own batch.
        """
        counts = self._landed(raw)
        days = self.pending_days(raw, counts)
        again = [d for d in self._done if days and d >= days[0]]
        if again:  # until they are processed again, they and their compactions do not count
            self._mark(dict.fromkeys(again))
            self._marks = {d: m for d, m in self._marks.items() if d < days[0]}
            self._base_day = self._latest_base()
        if max_days is not None:
            days = days[:max_days]
        for i in range(0, len(days), days_per_job):
            self.process_days(raw, days[i:i + days_per_job], counts)
        return len(days)
