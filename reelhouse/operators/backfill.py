"""Reconstruct the daily states of staging for a backfill, in a single pass instead of day by day."""

from collections.abc import Sequence
from datetime import date, timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from reelhouse.functions.counts import are_counts_parseable
from reelhouse.operators.keyed import union_by_name
from reelhouse.operators.skew import find_hot_keys
from reelhouse.operators.standardize import cast_raw_fields, standardize
from reelhouse.operators.timeline import Timeline, lead, last_known_before
from reelhouse.schemas import ARRIVAL_ORDER, RAW_FIELDS, STAGING_COLUMNS


def build_staging_states(
    staging: DataFrame, records: DataFrame, first_day: date
) -> DataFrame:
    """Build each video's end-of-day staging row for `first_day` and for every `day` on which its records landed.

    `next_day` is the day of the video's next state, or null for its last. `readable_since` is set only on the video's
    last state with parseable counts, and holds the day of the first such state.
    """
    existing = staging.select(*STAGING_COLUMNS).withColumn("day", F.lit(first_day))
    incoming = records.selectExpr(
        *RAW_FIELDS,
        "channel_handle",
        "landed_at AS ingested_at",
        "date(landed_at) AS day",
        *ARRIVAL_ORDER,
    )
    combined = union_by_name(existing, incoming)
    value_fields = RAW_FIELDS[1:]
    hot_keys = find_hot_keys(combined, ["video_id"])
    # The existing row has null arrival columns, so it sorts first. Duplicates repeat a state and matter only for skew.
    timeline = (
        Timeline.of(
            combined,
            ["video_id"],
            ARRIVAL_ORDER,
            hot=hot_keys,
            drop_copies=bool(hot_keys),
        )
        .add(
            next_day=lead("day"),
            **{f"_{name}": last_known_before(name) for name in value_fields},
        )
        .where("NOT next_day <=> day")
        .derive(**{name: F.coalesce(name, f"_{name}") for name in value_fields})
    )
    parseable_day = F.when(are_counts_parseable(), F.col("day")).alias("readable_on")
    states = timeline.rows.select(*STAGING_COLUMNS, "day", "next_day", parseable_day)
    # A video has at most one state per day, so the window partitions are small.
    window = Window.partitionBy("video_id")
    parseable_since = F.when(
        F.col("day") == F.max("readable_on").over(window),
        F.min("readable_on").over(window),
    )
    return states.withColumn("readable_since", parseable_since).drop("readable_on")


def get_final_staging(states: DataFrame) -> DataFrame:
    """Return the staging rows as of the end of the last day."""
    return states.where("next_day IS NULL").select(*STAGING_COLUMNS)


def build_observations(states: DataFrame) -> DataFrame:
    """Standardize the parseable states and set `valid_from` to the refresh at the following midnight."""
    return standardize(states).withColumn(
        "valid_from", F.expr("CAST(day + 1 AS timestamp_ntz)")
    )


def build_final_core_rows(states: DataFrame, refresh_days: Sequence[date]) -> DataFrame:
    """Return each video's last parseable state, with the times of the first and last refresh that accepted the video.

    `refresh_days` lists every day with a refresh. A state is refreshed on each one until the next state supersedes it.
    """
    run_times = [day + timedelta(days=1) for day in refresh_days]
    last_run_before = F.map_from_arrays(
        F.lit([*refresh_days[1:], run_times[-1]]), F.lit(run_times)
    )
    return cast_raw_fields(states.where("readable_since IS NOT NULL")).withColumns(
        {
            "created_at": F.expr("CAST(readable_since + 1 AS timestamp_ntz)"),
            "updated_at": last_run_before[
                F.coalesce("next_day", F.lit(run_times[-1]))
            ].cast("timestamp_ntz"),
        }
    )
