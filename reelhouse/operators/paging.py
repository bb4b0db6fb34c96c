"""Resolve pagination by following page tokens through the list pages fetched for each request."""

from dataclasses import dataclass, replace
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelhouse.operators.keyed import latest
from reelhouse.operators.skew import NO_HOT_KEYS, HotKeys, find_hot_keys, hot_key_rows
from reelhouse.operators.timeline import Timeline, row_number
from reelhouse.scratch import materialize
from reelhouse.session import run_in_parallel

# API limit on the number of IDs per list page and per detail call.
PAGE_SIZE = 50
# Default number of videos for requests that don't set `max_results`.
SCHEDULE_DEFAULT_VIDEOS = 50
SERVICE_DEFAULT_VIDEOS = 5

# Requests with up to roughly this many fetched pages are traversed within a single row; larger ones use joins.
MAX_PAGES_IN_ROW = 200

_PAGE_KEY = ["request_id", "token"]
_CHAIN_COLUMNS = ("request_id", "page_no", "video_ids", "dangling")


@dataclass(frozen=True)
class Listing:
    """Rows in pagination order, with hot key information for requests that are too large for one task."""

    rows: DataFrame
    hot: HotKeys = NO_HOT_KEYS

    def with_rows(self, rows: DataFrame) -> "Listing":
        """Return a copy with transformed rows, which must preserve `request_id`, `page_no` and `page_pos`."""
        return replace(self, rows=rows)

    def ids(self) -> "Listing":
        """Explode each page into one row per video ID."""
        exploded = self.rows.select(
            "*", F.posexplode("video_ids").alias("page_pos", "video_id")
        )
        return self.with_rows(exploded.drop("video_ids"))

    def numbered(self) -> DataFrame:
        """Return the rows with `list_pos`, their 0-based position within each request."""
        timeline = Timeline.of(
            self.rows, ["request_id"], ["page_no", "page_pos"], hot=self.hot
        )
        return timeline.add(list_pos=row_number(first=0)).rows


def resolve_page_chains(pages: DataFrame, stop_after_empty: bool = False) -> Listing:
    """Return the pages reachable from each request's first page, numbered from 1 in `page_no`.

    Only the latest fetch of each page is used. A chain ends when the next token is missing, was already visited,
    or points to a page that was never fetched; in the last case its final page is marked as `dangling`.
    """
    continue_condition = "array_size(video_ids) > 0" if stop_after_empty else "true"
    # No page is ever requested with an empty token, so it is a safe sentinel for the first page.
    links = pages.where("NOT page_token <=> ''").selectExpr(
        "request_id",
        "page_fetch_id",
        "coalesce(page_token, '') AS token",
        f"if({continue_condition}, nullif(next_page_token, ''), NULL) AS next_token",
        "coalesce(video_ids, array()) AS video_ids",
    )
    max_in_row = min(MAX_PAGES_IN_ROW, hot_key_rows(pages.sparkSession))
    hot_keys = find_hot_keys(links, ["request_id"], above=max_in_row)
    if hot_keys:
        # Deduplicate and recheck: a request may only look large because a few pages were fetched repeatedly.
        links = materialize(latest(links, _PAGE_KEY, ["page_fetch_id"]))
        hot_keys = find_hot_keys(links, ["request_id"], above=max_in_row)
    if not hot_keys:
        return Listing(_traverse_in_row(links))
    large_requests = materialize(
        links.groupBy("request_id").count().where(F.col("count") > max_in_row)
    )
    small_chains = _traverse_in_row(
        links.join(large_requests, "request_id", "left_anti")
    )
    large_chains = _traverse_by_pointer_doubling(
        materialize(links.join(large_requests, "request_id", "left_semi"))
    )
    return Listing(small_chains.unionByName(large_chains), hot_keys)


def _traverse_in_row(links: DataFrame) -> DataFrame:
    """Traverse each chain within one row, taking one step per page. Repeats only arise from cycles and are dropped.

    Pages are sorted by fetch, newest first, so a token lookup finds its latest fetch. Position 0 means not found.
    """
    page_struct = F.struct("page_fetch_id", "token", "next_token", "video_ids")
    pages_by_request = links.groupBy("request_id").agg(
        F.sort_array(F.collect_list(page_struct), asc=False).alias("pages")
    )
    linked = pages_by_request.selectExpr(
        "*",
        "transform(pages.next_token, t -> int(array_position(pages.token, t))) AS next",
    )
    positions_expr = """aggregate(
        next,
        array(int(array_position(pages.token, ''))),
        (stops, step) -> array_append(stops, zeroifnull(get(next, element_at(stops, -1) - 1))))"""
    chain_expr = f"""transform(array_remove(array_distinct({positions_expr}), 0), (place, index) -> struct(
        index + 1 AS page_no, pages[place - 1].video_ids AS video_ids, next[place - 1] <=> 0 AS dangling))"""
    return linked.selectExpr("request_id", f"inline({chain_expr})")


def _traverse_by_pointer_doubling(links: DataFrame) -> DataFrame:
    """Traverse chains of n pages in O(log n) passes, doubling the resolved length and jump distance each pass."""
    reached = links.where("token = ''").selectExpr(*_PAGE_KEY, "1 AS page_no")
    jumps = links.where("next_token IS NOT NULL").select(*_PAGE_KEY, "next_token")
    stride = 1
    while not reached.where(F.col("page_no") == stride).isEmpty():
        jobs = partial(_extend_chains, reached, jumps, stride), partial(
            _double_jumps, jumps
        )
        reached, jumps = run_in_parallel(links.sparkSession, *jobs)
        stride *= 2
    fetched_tokens = links.selectExpr(
        "request_id", "token AS next_token", "true AS fetched"
    )
    return (
        links.join(reached, _PAGE_KEY)
        .join(fetched_tokens, ["request_id", "next_token"], "left")
        .withColumn("dangling", F.expr("next_token IS NOT NULL AND fetched IS NULL"))
        .select(*_CHAIN_COLUMNS)
    )


def _extend_chains(reached: DataFrame, jumps: DataFrame, stride: int) -> DataFrame:
    """Add the pages one jump beyond those in `reached`. A page revisited in a cycle keeps its lowest `page_no`."""
    next_pages = reached.join(jumps, _PAGE_KEY).selectExpr(
        "request_id", "next_token AS token", f"page_no + {stride} AS page_no"
    )
    return materialize(
        reached.unionByName(next_pages)
        .groupBy(_PAGE_KEY)
        .agg(F.min("page_no").alias("page_no"))
    )


def _double_jumps(jumps: DataFrame) -> DataFrame:
    """Self-join `jumps` so that each page points two jumps ahead."""
    next_jumps = jumps.selectExpr(
        "request_id", "token AS next_token", "next_token AS landing"
    )
    return materialize(
        jumps.join(next_jumps, ["request_id", "next_token"]).selectExpr(
            *_PAGE_KEY, "landing AS next_token"
        )
    )


def list_video_ids(requests: DataFrame, pages: DataFrame) -> Listing:
    """Return up to `max_results` video IDs per request with `list_pos`, reading only the pages that limit requires."""
    default_limit = (
        f"if(origin = 'schedule', {SCHEDULE_DEFAULT_VIDEOS}, {SERVICE_DEFAULT_VIDEOS})"
    )
    request_limits = requests.where("uploads_playlist_id IS NOT NULL").selectExpr(
        "request_id", f"coalesce(max_results, {default_limit}) AS wanted"
    )
    chains = resolve_page_chains(pages)
    selected_pages = chains.rows.join(request_limits, "request_id").where(
        f"(page_no - 1L) * {PAGE_SIZE} < wanted"
    )
    selected_ids = (
        chains.with_rows(selected_pages).ids().numbered().where("list_pos < wanted")
    )
    return chains.with_rows(
        selected_ids.select("request_id", "list_pos", "page_no", "page_pos", "video_id")
    )


def get_first_pages(requests: DataFrame, pages: DataFrame) -> Listing:
    """Return the latest fetch of the first page for each request whose channel exists."""
    first_pages = latest(
        pages.where("page_token IS NULL"), ["request_id"], ["page_fetch_id"]
    )
    matched_pages = first_pages.join(
        requests.where("uploads_playlist_id IS NOT NULL"), "request_id", "left_semi"
    )
    return Listing(matched_pages.selectExpr("request_id", "1 AS page_no", "video_ids"))


def batch_video_ids(ids: Listing) -> DataFrame:
    """Group each request's non-null video IDs into comma-separated batches, one per detail call."""
    numbered = ids.with_rows(ids.rows.where("video_id IS NOT NULL")).numbered()
    return numbered.groupBy(
        "request_id", F.expr(f"int(list_pos div {PAGE_SIZE} + 1)").alias("batch_no")
    ).agg(
        F.expr("int(count(*)) AS id_count"),
        F.expr(
            "array_join(sort_array(collect_list(struct(list_pos, video_id))).video_id, ',') AS ids"
        ),
    )


def audit_fetches(pages: DataFrame) -> DataFrame:
    """Count distinct `fetches` per request, split into `used` and those that waste quota (`refetched`, `unreached`).

    `broken` is true if the first page, or any page referenced by the chain, was never fetched.
    """
    fetch_counts = (
        pages.select("request_id", "page_token", "page_fetch_id")
        .distinct()
        .groupBy("request_id")
        .agg(
            F.count("*").alias("fetches"),
            F.count_distinct(F.struct("page_token")).alias("tokens"),
        )
    )
    chain_stats = (
        resolve_page_chains(pages)
        .rows.groupBy("request_id")
        .agg(F.count("*").alias("used"), F.bool_or("dangling").alias("broken"))
    )
    return (
        fetch_counts.join(chain_stats, "request_id", "left")
        .fillna({"used": 0, "broken": True})
        .selectExpr(
            "request_id",
            "fetches",
            "used",
            "fetches - tokens AS refetched",
            "tokens - used AS unreached",
            "broken",
        )
    )
