"""Streaming jobs that monitor feed quality, feed freshness and account quota usage."""

from datetime import datetime, timezone

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from reelhouse.functions.text import is_missing
from reelhouse.functions.timestamps import hour_start, hours_between, instant, utc_day
from reelhouse.operators import quota
from reelhouse.operators.feed_quality import AlertThresholds
from reelhouse.operators.history import IS_LATE
from reelhouse.operators.keyed import union_by_name, top_n_per_key, anti_join
from reelhouse.operators.skew import find_hot_keys
from reelhouse.operators.timeline import Timeline, sum_before
from reelhouse.schemas import RECORD_KEY, REQUIRED_FIELDS
from reelhouse.session import run_in_parallel
from reelhouse.sources.tables import DailyTable, KeyedTable, CommitMetadata, Table
from reelhouse.sources.warehouse import Warehouse
from reelhouse.streaming.runner import StreamJob

# Daily usage thresholds per account for each alert level.
QUOTA_LEVELS = {"WARNING": 8_000, "LIMIT_REACHED": quota.DAILY_LIMIT}


class QualityWindows(StreamJob):
    """Counts total, incomplete and late records per extraction hour in `quality_windows`.

    Processed records are tracked in bitmaps, with 64 list positions of an extraction per row. Setting a bit is
    idempotent, so duplicates are counted once regardless of when they arrive, and are merged before the shuffle.
    """

    name = "quality_windows"
    source = "video_snapshots"
    arrival = "landed_at"
    columns = (*RECORD_KEY, "extracted_at", "landed_at", *REQUIRED_FIELDS)
    _COUNTS = ("records", "incomplete", "late")

    def __init__(
        self, warehouse: Warehouse, thresholds: AlertThresholds = AlertThresholds()
    ):
        super().__init__(warehouse)
        self.limits = thresholds

    @property
    def table(self) -> KeyedTable:
        schema = "window_start timestamp_ntz, records bigint, incomplete bigint, late bigint, alert boolean"
        return self.warehouse.keyed(self.name, ["window_start"], schema)

    def apply(
        self,
        batch_df: DataFrame,
        batch_key: str,
        table: KeyedTable,
        notes: CommitMetadata,
    ) -> None:
        bitmask = F.expr("shiftleft(1L, list_pos & 63)")
        bitmaps_df = batch_df.select(
            hour_start("extracted_at").alias("window_start"),
            "extraction_id",
            F.shiftright("list_pos", 6).alias("word"),
            bitmask.alias("records"),
            F.when(F.greatest(*map(is_missing, REQUIRED_FIELDS)), bitmask)
            .otherwise(0)
            .alias("incomplete"),
            F.when(F.expr(IS_LATE), bitmask).otherwise(0).alias("late"),
        )
        bitmap_table = self.warehouse.daily(f"{self.name}_seen", "window_start")
        updated_days = bitmap_table.merge(bitmaps_df, self._unite)
        count_exprs = [F.sum(F.bit_count(name)).alias(name) for name in self._COUNTS]
        windows_df = (
            bitmap_table.read_parts(updated_days)
            .groupBy("window_start")
            .agg(*count_exprs)
        )
        exceeds_threshold = (
            F.col("incomplete") * 100
            > F.col("records") * self.limits.max_null_percentage
        )
        table.patch(windows_df.withColumn("alert", exceeds_threshold), notes)

    def _unite(self, bitmaps_df: DataFrame) -> DataFrame:
        bit_or_exprs = [F.bit_or(name).alias(name) for name in self._COUNTS]
        return bitmaps_df.groupBy("window_start", "extraction_id", "word").agg(
            *bit_or_exprs
        )

    def result(self) -> DataFrame:
        return self.table.read()


class FreshnessGaps(StreamJob):
    """Detects gaps in a channel's extractions that exceed the freshness threshold, up to `cutoff_time`.

    `freshness_gaps` stores each gap with the start of the preceding session of continuous extractions. Late-arriving
    extractions are merged into their channel's sessions, which can split or close a gap.
    """

    name = "freshness_gaps"
    source = "video_snapshots"
    arrival = "landed_at"
    columns = ("channel_handle", "extracted_at", "landed_at")

    def __init__(
        self,
        warehouse: Warehouse,
        cutoff_time: datetime | None = None,
        thresholds: AlertThresholds = AlertThresholds(),
    ):
        super().__init__(warehouse)
        self.horizon = cutoff_time
        self.hours = thresholds.freshness_hours

    @property
    def table(self) -> KeyedTable:
        schema = """
            channel_handle string, active_from timestamp_ntz, last_seen_at timestamp_ntz, resumed_at timestamp_ntz"""
        return self.warehouse.keyed(self.name, ["channel_handle"], schema)

    def apply(
        self,
        batch_df: DataFrame,
        batch_key: str,
        table: KeyedTable,
        notes: CommitMetadata,
    ) -> None:
        # A gap cannot fit inside a time bucket as long as the threshold, so only a channel's first and last extraction
        # per bucket matter. This bounds the window partitions below by time range, regardless of channel size.
        time_bucket = F.floor(
            hours_between(instant(datetime(1970, 1, 1)), "extracted_at") / self.hours
        )
        new_intervals_df = batch_df.groupBy(
            "channel_handle", time_bucket.alias("period")
        ).agg(
            F.min("extracted_at").alias("active_from"),
            F.max("extracted_at").alias("last_seen_at"),
        )
        intervals_df = union_by_name(table.read_keys_of(batch_df), new_intervals_df)
        window_spec = Window.partitionBy("channel_handle").orderBy(
            "active_from", "last_seen_at"
        )
        prev_max_end = F.max("last_seen_at").over(
            window_spec.rowsBetween(Window.unboundedPreceding, -1)
        )
        is_new_session = hours_between(prev_max_end, "active_from") > self.hours
        sessions_df = (
            intervals_df.withColumn("resumes", is_new_session)
            .withColumn("span", F.count_if("resumes").over(window_spec))
            .groupBy("channel_handle", "span")
            .agg(
                F.min("active_from").alias("active_from"),
                F.max("last_seen_at").alias("last_seen_at"),
            )
        )
        table.patch(
            sessions_df.withColumn(
                "resumed_at", F.lead("active_from").over(window_spec)
            ).drop("span"),
            notes,
        )

    def result(self) -> DataFrame:
        """Return the gaps up to the cutoff (default: now). It is applied on read, so any time can be queried."""
        cutoff_time = instant(self.horizon or datetime.now(timezone.utc))
        gaps_df = self.table.read().select(
            "channel_handle",
            "last_seen_at",
            F.when(F.col("resumed_at") < cutoff_time, F.col("resumed_at")).alias(
                "resumed_at"
            ),
            hours_between("last_seen_at", F.least("resumed_at", cutoff_time)).alias(
                "silent_hours"
            ),
        )
        return gaps_df.where(F.col("silent_hours") > self.hours)


class QuotaAlerts(StreamJob):
    """Appends to `quota_alerts` the first attempt at which an account's daily usage reaches each of `QUOTA_LEVELS`.

    Billed attempts are partitioned by call date. Each batch reads only the affected partitions to deduplicate attempts
    and compute prior usage.
    """

    name = "quota_alerts"
    source = "api_calls"
    arrival = "logged_at"
    _ORDER = ("logged_at", "call_id", "attempt")

    @property
    def table(self) -> DailyTable:
        schema = "call_id bigint, attempt int, account_id bigint, day date, units bigint, logged_at timestamp_ntz"
        return self.warehouse.daily("billed_attempts", "day", schema=schema)

    def apply(
        self,
        batch_df: DataFrame,
        batch_key: str,
        table: DailyTable,
        notes: CommitMetadata,
    ) -> None:
        dated_df = batch_df.withColumn("day", utc_day("called_at"))
        existing_df = table.read_parts(table.stored_days_of(dated_df))
        new_df = anti_join(
            quota.billed_attempts(batch_df, "logged_at"),
            existing_df,
            ["call_id", "attempt"],
        )
        # Seed each running total with one row of prior usage. Its ordering columns are null, so it sorts first.
        prior_usage_df = existing_df.groupBy(*quota.BUDGET_KEY).agg(
            F.sum("units").alias("units")
        )
        timeline = Timeline.of(
            union_by_name(prior_usage_df, new_df),
            quota.BUDGET_KEY,
            self._ORDER,
            hot=find_hot_keys(dated_df, quota.BUDGET_KEY),
        )
        levels_sql = ", ".join(
            f"'{level}', {threshold}" for level, threshold in QUOTA_LEVELS.items()
        )
        breaches_df = (
            timeline.add(before=sum_before("units"))
            .rows.selectExpr(
                "*",
                "before + units AS daily_usage",
                f"stack({len(QUOTA_LEVELS)}, {levels_sql}) AS (level, mark)",
            )
            .where("call_id IS NOT NULL AND before < mark AND daily_usage >= mark")
        )
        alert_key = [*quota.BUDGET_KEY, "level"]
        first_breaches_df = top_n_per_key(
            breaches_df, alert_key, [*map(F.asc, self._ORDER)], 1, "nth"
        )
        alerts_df = first_breaches_df.select(
            *alert_key, "call_id", "logged_at", "daily_usage"
        )
        staged, _ = run_in_parallel(
            self.spark,
            lambda: table.draft_days(new_df),
            lambda: self._alerts.append_new(alerts_df, alert_key),
        )
        table.publish(staged, notes=notes)

    @property
    def _alerts(self) -> Table:
        schema = """
            account_id bigint, day date, level string, call_id bigint, logged_at timestamp_ntz, daily_usage bigint"""
        return self.warehouse.table(self.name, schema=schema)

    def result(self) -> DataFrame:
        return self._alerts.read()
