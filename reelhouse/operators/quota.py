"""Daily API quota: call costs, usage per account, and admission control."""

from collections.abc import Iterator
from datetime import datetime, time

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reelhouse.functions.counts import floor_divide
from reelhouse.functions.timestamps import instant
from reelhouse.operators.keyed import union_by_name
from reelhouse.operators.paging import PAGE_SIZE, SCHEDULE_DEFAULT_VIDEOS
from reelhouse.operators.skew import HotKeys, find_hot_keys, hot_key_rows
from reelhouse.operators.timeline import Timeline, max_before, row_number, sum_before
from reelhouse.scratch import materialize

# Quota units per account and UTC day, and the cost of a search request. Every other endpoint costs one unit.
DAILY_LIMIT = 10_000
SEARCH_COST = 100
# A channel lookup, one list page and one detail call.
MIN_FETCH_COST = 3
MAX_ATTEMPTS = 3

BUDGET_KEY = ("account_id", "day")
_CALL_ORDER = ("called_at", "call_id")
# An account-day with up to about this many calls is collected into one row; larger ones are pre-filtered first.
_MAX_CALLS_PER_ROW = 20_000


def call_cost() -> Column:
    """Return the quota units that a call log row costs if the call succeeds."""
    return F.expr(
        f"coalesce(n_requests, 1) * if(endpoint = 'search', {SEARCH_COST}L, 1L)"
    )


def billed_attempts(calls: DataFrame, *columns: str) -> DataFrame:
    """Return distinct successful attempts with their account, `day`, `units` and any extra `columns`."""
    successful = calls.where("http_status = 200").withColumns(
        {"day": F.expr("date(called_at)"), "units": call_cost()}
    )
    return successful.select(
        "call_id", "attempt", *BUDGET_KEY, "units", *columns
    ).distinct()


def _affordable_videos_expr(usage_col: str, limit: int) -> str:
    return f"greatest(0L, least({PAGE_SIZE}, {limit - MIN_FETCH_COST} - {usage_col})) AS max_videos_possible"


def price_attempts(calls: DataFrame) -> DataFrame:
    """Return distinct attempts with their account, `day` and `units`. Unsuccessful attempts cost 0 units."""
    units = F.when(F.col("http_status") == 200, call_cost()).otherwise(0).alias("units")
    return calls.select(
        "call_id", "attempt", "account_id", F.expr("date(called_at) AS day"), units
    ).distinct()


def aggregate_daily_usage(attempts: DataFrame) -> DataFrame:
    """Sum the units of priced attempts per account and day."""
    return attempts.groupBy(*BUDGET_KEY).agg(F.sum("units").alias("daily_usage"))


def daily_usage(calls: DataFrame) -> DataFrame:
    """Return the units used for each account and day with at least one attempt."""
    return aggregate_daily_usage(price_attempts(calls))


def build_ledger(usage: DataFrame, limit: int = DAILY_LIMIT) -> DataFrame:
    """Compute used, remaining and cumulative units per account and day. `usage` must hold each account's full history."""
    # Usage is already aggregated to one row per account and day, so window partitions stay small for any call volume.
    running_total = F.sum("daily_usage").over(
        Window.partitionBy("account_id").orderBy("day")
    )
    return with_remaining_quota(usage.withColumn("total_usage", running_total), limit)


def with_remaining_quota(usage: DataFrame, limit: int = DAILY_LIMIT) -> DataFrame:
    """Extend `daily_usage` and `total_usage` with the remaining quota, its status and the number of videos it covers."""
    return usage.selectExpr(
        *BUDGET_KEY,
        "daily_usage",
        f"{limit} - daily_usage AS remaining",
        f"daily_usage * 100D / {limit} AS percentage_used",
        "total_usage",
        f"if(daily_usage < {limit}, 'OK', 'LIMIT_REACHED') AS status",
        _affordable_videos_expr("daily_usage", limit),
    )


def admit_calls(calls: DataFrame, limit: int = DAILY_LIMIT) -> DataFrame:
    """Admit or reject first attempts, in call order, against their account's daily quota.

    A rejected call uses no quota and a later, cheaper one may still fit, so decisions need a sequential fold over each
    account-day. If there are hot keys, running sums resolve the trivial cases first and the remaining calls stream
    through the fold in batches. Time is linear and memory is bounded regardless of call costs.
    """
    first_attempts = calls.where("attempt = 1").select(
        "account_id",
        F.expr("date(called_at) AS day"),
        *_CALL_ORDER,
        call_cost().alias("cost"),
    )
    hot_keys = find_hot_keys(
        first_attempts,
        BUDGET_KEY,
        above=min(_MAX_CALLS_PER_ROW, hot_key_rows(calls.sparkSession)),
    )
    if hot_keys:
        flagged = materialize(
            _admit_trivial_calls(first_attempts.distinct(), limit, hot_keys)
        )
        undecided = flagged.where("admitted IS NULL")
        decided = materialize(_admit_in_batches(undecided, limit)).unionByName(
            flagged.where("admitted IS NOT NULL")
        )
    else:
        decided = _admit_sequentially(first_attempts, limit)
    timeline = Timeline.of(decided, BUDGET_KEY, _CALL_ORDER, hot=hot_keys)
    with_usage = timeline.add(used_before=sum_before(F.expr("if(admitted, cost, 0)")))
    return with_usage.rows.select(
        "call_id", *BUDGET_KEY, "cost", "used_before", "admitted"
    )


def _admit_trivial_calls(calls: DataFrame, limit: int, hot_keys: HotKeys) -> DataFrame:
    """Set `admitted` for the trivial cases, and leave it null for calls that need the sequential fold.

    Zero-cost calls are always admitted, as are all calls before a day's first rejection. That call starts the fold, with
    its prior usage in `carried`. Once a call is rejected, so is every later one of the same cost, and at most
    limit / cost of them are admitted. That leaves about limit * ln(limit) undecided calls per day at any volume.
    A refund (a negative cost) restores quota, so the per-cost count resets after each one.
    """
    running_sums = Timeline.of(calls, BUDGET_KEY, _CALL_ORDER, hot=hot_keys).add(
        asked=sum_before("cost"), refunded=sum_before(F.expr("greatest(-cost, 0)"))
    )
    with_peak = materialize(
        running_sums.add(peak=max_before(F.expr("asked + cost"))).rows
    )
    ranked = Timeline.of(with_peak, [*BUDGET_KEY, "refunded", "cost"], _CALL_ORDER).add(
        nth=row_number()
    )
    return ranked.rows.withColumn(
        "all_fitted", F.expr(f"zeroifnull(peak) <= {limit}")
    ).selectExpr(
        *calls.columns,
        "if(all_fitted, asked, NULL) AS carried",
        f"""CASE WHEN all_fitted THEN nullif(asked + cost <= {limit}, false) WHEN cost = 0 THEN true
                 WHEN cost > 0 AND nth > ({limit} + refunded) div cost THEN false END AS admitted""",
    )


def _admit_in_batches(calls: DataFrame, limit: int) -> DataFrame:
    """Fold over each account-day from its first rejection. The units used are the only state kept across batches."""

    def admit_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        used = 0
        for batch in batches:
            decisions = []
            for initial_usage, cost in zip(
                batch["carried"].to_pylist(), batch["cost"].to_pylist()
            ):
                used = used if initial_usage is None else initial_usage
                decisions.append(used + cost <= limit)
                used += cost * decisions[-1]
            yield batch.drop_columns("admitted").append_column(
                "admitted", pa.array(decisions, pa.bool_())
            )

    return (
        calls.repartition(*BUDGET_KEY)
        .sortWithinPartitions(*BUDGET_KEY, *_CALL_ORDER)
        .mapInArrow(admit_batches, calls.schema)
    )


def _admit_sequentially(calls: DataFrame, limit: int) -> DataFrame:
    """Fold over each account-day. Decisions are stored as characters, as string appends are far cheaper than array ones."""
    grouped = calls.groupBy(*BUDGET_KEY).agg(
        F.sort_array(F.collect_set(F.struct(*_CALL_ORDER, "cost"))).alias("calls")
    )
    fold_sql = f"""aggregate(calls.cost, struct(0L AS used, '' AS marks), (day, cost) -> if(
        day.used + cost <= {limit},
        struct(day.used + cost AS used, day.marks || 'y' AS marks),
        struct(day.used AS used, day.marks || 'n' AS marks))).marks"""
    decided = grouped.select(
        *BUDGET_KEY,
        F.inline(F.arrays_zip("calls", F.split(F.expr(fold_sql), "").alias("mark"))),
    )
    return decided.selectExpr(*BUDGET_KEY, "calls.*", "mark = 'y' AS admitted")


def with_usage_before(requests: DataFrame, calls: DataFrame) -> DataFrame:
    """Add `used_before`: the units that a request's account had used that day strictly before the request.

    Requests and calls are unioned into one timeline, so this is a running sum instead of a range join. Requests have a
    null `call_id` and nulls sort first, so a request precedes calls with the same timestamp.
    """
    billed_calls = calls.where("http_status = 200").select(
        "account_id",
        F.col("called_at").alias("at"),
        "call_id",
        "attempt",
        call_cost().alias("units"),
    )
    events = union_by_name(
        requests.withColumn("at", F.col("requested_at")), billed_calls
    ).withColumn("day", F.expr("date(at)"))
    timeline = Timeline.of(
        events, BUDGET_KEY, ["at", "call_id", "attempt", "request_id"], drop_copies=True
    )
    with_usage = timeline.add(used_before=sum_before("units")).rows
    return with_usage.where("call_id IS NULL").select(*requests.columns, "used_before")


def _with_cost_estimate(
    requests: DataFrame, video_count_col: str = "max_results"
) -> DataFrame:
    """Add each request's expected `pages` and `estimated_cost`: a channel lookup plus two calls per page."""
    video_count = F.expr(
        f"bigint(coalesce({video_count_col}, {SCHEDULE_DEFAULT_VIDEOS}))"
    )
    pages = floor_divide(video_count + (PAGE_SIZE - 1), PAGE_SIZE)
    return requests.withColumns({"pages": pages, "estimated_cost": 1 + 2 * pages})


def estimate_fetches(
    requests: DataFrame, calls: DataFrame, limit: int = DAILY_LIMIT
) -> DataFrame:
    """Estimate each request's calls and cost, and check whether its account had enough quota at request time."""
    return _with_cost_estimate(with_usage_before(requests, calls)).selectExpr(
        "request_id",
        "pages AS list_calls",
        "pages AS detail_calls",
        "estimated_cost",
        "used_before",
        f"used_before + estimated_cost <= {limit} AS quota_available",
        _affordable_videos_expr("used_before", limit),
    )


def estimate_plan_costs(
    plans: DataFrame, calls: DataFrame, as_of: datetime, limit: int = DAILY_LIMIT
) -> DataFrame:
    """Estimate the cost of fetching each plan's `videos`, and check whether its `account_id` has the quota at `as_of`.

    This is a dry run: nothing is recorded and no quota is consumed, so plans don't affect each other. Plans without an
    account only get a cost estimate.
    """
    midnight = datetime.combine(as_of.date(), time.min)
    calls_today = calls.where(
        (F.col("called_at") >= instant(midnight))
        & (F.col("called_at") < instant(as_of))
    )
    priced = _with_cost_estimate(plans, "videos").join(
        daily_usage(calls_today), "account_id", "left"
    )
    remaining = F.expr(
        f"if(account_id IS NULL, NULL, {limit} - zeroifnull(daily_usage))"
    )
    return priced.withColumn("remaining", remaining).selectExpr(
        *[name for name in plans.columns if name != "account_id"],
        "pages AS list_calls",
        "pages AS detail_calls",
        "estimated_cost",
        "account_id",
        "remaining",
        "estimated_cost <= remaining AS quota_available",
    )


def build_catalogue_plans(
    core: DataFrame, requests: DataFrame, as_of: datetime
) -> DataFrame:
    """Build a plan per channel to fetch all its `videos`, billed to the account of its latest request before `as_of`."""
    channel = F.lower("channel_handle").alias("channel")
    video_counts = (
        core.where("channel_handle IS NOT NULL")
        .groupBy(channel)
        .agg(F.count("*").alias("videos"))
    )
    billing_accounts = (
        requests.where(F.col("requested_at") < instant(as_of))
        .groupBy(channel)
        .agg(
            F.expr("max_by(account_id, struct(requested_at, request_id)) AS account_id")
        )
    )
    return video_counts.join(billing_accounts, "channel", "left")


def with_billed_units(requests: DataFrame, calls: DataFrame) -> DataFrame:
    """Add `billed_units`: the total cost of each request's successful calls."""
    attempts = billed_attempts(calls.where("request_id IS NOT NULL"), "request_id")
    billed = attempts.groupBy("request_id").agg(F.sum("units").alias("billed_units"))
    return requests.join(billed, "request_id", "left").fillna(0, ["billed_units"])


def summarize_estimate_accuracy(requests: DataFrame, calls: DataFrame) -> DataFrame:
    """Count the requests billed below, at and above their estimate, per origin and estimated cost."""
    return (
        _with_cost_estimate(with_billed_units(requests, calls))
        .groupBy("origin", "estimated_cost")
        .agg(
            F.expr("count(*) AS requests"),
            F.expr("sum(billed_units) AS billed_units"),
            F.expr("count_if(billed_units < estimated_cost) AS cheaper"),
            F.expr("count_if(billed_units = estimated_cost) AS as_estimated"),
            F.expr("count_if(billed_units > estimated_cost) AS dearer"),
        )
    )


def reserve_units(
    requests: DataFrame, calls: DataFrame, cost: Column, limit: int = DAILY_LIMIT
) -> DataFrame:
    """Add the units `reserved` for each request, and its queue position (`turn`) within the account-day.

    The quota remaining after all of the day's logged calls is allocated to requests in order, each at its `cost`.
    Allocation stops at the account's first request that doesn't fit, which gets 0. A request that exceeds the remaining
    quota by itself doesn't block later ones. Any surplus is split evenly among granted requests to cover cost overruns.
    """
    priced = requests.withColumns({"day": F.expr("date(requested_at)"), "_cost": cost})
    # The daily usage row has a null `requested_at` and nulls sort first, so it precedes all of that day's requests.
    events = union_by_name(priced, daily_usage(calls))
    hot_keys = find_hot_keys(priced, BUDGET_KEY)
    is_granted = F.expr("int(_granted > 0)")
    queue = (
        Timeline.of(events, BUDGET_KEY, ["requested_at", "request_id"], hot=hot_keys)
        .add(_used=sum_before("daily_usage"))
        .where("request_id IS NOT NULL")
        .add(
            _ahead=sum_before(F.expr(f"if(_used + _cost <= {limit}, _cost, 0)")),
            turn=row_number(first=0),
        )
        .derive(_granted=F.expr(f"if(_used + _ahead + _cost <= {limit}, _cost, 0)"))
        .add(_before=sum_before(is_granted))
        .add(
            _after=sum_before(is_granted).backward(),
            _behind=sum_before("_granted").backward(),
        )
    )
    surplus_share = (
        f"({limit} - _used - _ahead - _granted - _behind) div (_before + 1 + _after)"
    )
    return queue.rows.selectExpr(
        *requests.columns,
        f"if(_granted > 0, _granted + {surplus_share}, 0) AS reserved",
        "turn",
    )


def spend_by_channel(calls: DataFrame, requests: DataFrame) -> DataFrame:
    """Aggregate billed calls, units and accounts per channel and endpoint. The channel is null if no request matches."""
    per_request = (
        billed_attempts(calls, "request_id", "endpoint")
        .groupBy("request_id", "endpoint", "account_id")
        .agg(F.count("*").alias("calls"), F.sum("units").alias("units"))
    )
    channels = requests.select("request_id", F.lower("channel_handle").alias("channel"))
    spend = (
        per_request.join(channels, "request_id", "left")
        .groupBy("channel", "endpoint")
        .agg(
            F.sum("calls").alias("calls"),
            F.sum("units").alias("units"),
            F.count_distinct("account_id").alias("accounts"),
        )
    )
    total_units = billed_attempts(calls).select(F.sum("units")).scalar()
    return spend.withColumn("unit_share", F.try_divide("units", total_units))


def summarize_retry_outcomes(calls: DataFrame) -> DataFrame:
    """Summarize calls and retries by the day, endpoint and outcome of each call's last attempt."""
    outcome = f"""CASE WHEN http_status = 200 THEN 'success'
                       WHEN http_status = 403 THEN if(error_message RLIKE '(?i)quota', 'quota_exceeded', 'forbidden')
                       WHEN attempt >= {MAX_ATTEMPTS} THEN 'exhausted' ELSE 'unfinished' END AS outcome"""
    attempts = calls.selectExpr(
        "call_id",
        "attempt",
        "date(called_at) AS day",
        "endpoint",
        "http_status",
        outcome,
    )
    per_call = (
        attempts.distinct()
        .groupBy("call_id")
        .agg(
            F.expr("max_by(struct(day, endpoint, outcome), attempt) AS last"),
            F.expr("count(*) AS attempts"),
            F.expr("count_if(http_status = 429) AS rate_limited"),
        )
    )
    return per_call.groupBy("last.day", "last.endpoint", "last.outcome").agg(
        F.expr("count(*) AS calls"),
        F.expr("sum(attempts) AS attempts"),
        F.expr("count_if(attempts > 1) AS retried_calls"),
        F.expr("sum(rate_limited) AS rate_limited"),
    )
