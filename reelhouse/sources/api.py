"""Fetch channels in parallel on the executors, from the quota-limited API or from recorded responses.

The output matches the schemas of the recorded tables (requests, list pages, detail responses, call log), so every
batch job can consume it unchanged. Quota is reserved up front, which avoids a shared counter between tasks and
allows a high-volume account's requests to be distributed across the cluster.
"""

import itertools
import json
import os
import sys
import time
import urllib.error
import urllib.parse
import urllib.request
from collections.abc import Callable, Iterator
from dataclasses import dataclass, field
from datetime import date, datetime, timezone
from functools import partial
from http.client import HTTPException

import pyarrow as pa
from pyspark import TaskContext, cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from reelhouse.operators import quota
from reelhouse.operators.keyed import deduplicate_by_key
from reelhouse.operators.paging import (
    PAGE_SIZE,
    SCHEDULE_DEFAULT_VIDEOS,
    SERVICE_DEFAULT_VIDEOS,
)
from reelhouse.schemas import VIDEO_ITEM_TYPE
from reelhouse.scratch import materialize

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Makes a single API call attempt: (request, endpoint, parameters, attempt number) -> (HTTP status, body).
# The status is None if there is no response.
Transport = Callable[[dict, str, dict, int], tuple[int | None, dict]]

# A lane is a batch of an account's daily requests, run in order by one task until the API reports quota exhaustion.
REQUESTS_PER_LANE = 100

_ATTEMPT_SCHEMA = """
    request_id bigint, account_id bigint, call_id bigint, attempt int, called_at timestamp_ntz, endpoint string,
    page_token string, http_status int, error_message string, body string, status string, videos bigint"""

# Response schemas, using the API's field names. Video items have the fields of VIDEO_ITEM_TYPE in the same order.
_CHANNEL_ITEMS = (
    "array<struct<contentDetails struct<relatedPlaylists struct<uploads string>>>>"
)
_PAGE_ITEMS = "array<struct<contentDetails struct<videoId string>>>"
_VIDEO_ITEMS = """array<struct<
    id string,
    snippet struct<
        title string, publishedAt string, channelId string, channelTitle string, description string,
        tags array<string>, categoryId string, defaultLanguage string, defaultAudioLanguage string,
        thumbnails struct<
            medium struct<url string, width int, height int>, high struct<url string, width int, height int>>>,
    contentDetails struct<duration string>,
    statistics struct<viewCount string, likeCount string, commentCount string>>>"""


@dataclass(frozen=True)
class HttpTransport:
    """Calls the API at `base_url`. Each account's API key is read from an environment variable on the executor."""

    base_url: str
    key_variable: str = "REELHOUSE_API_KEY_{account_id}"
    timeout_seconds: float = 30

    def __call__(
        self, request: dict, endpoint: str, parameters: dict, attempt: int
    ) -> tuple[int | None, dict]:
        api_key = os.environ[self.key_variable.format(account_id=request["account_id"])]
        url = f"{self.base_url}/{endpoint}?{urllib.parse.urlencode({**parameters, 'key': api_key})}"
        status = None
        try:
            with self._open(url) as response:
                status = response.status
                return status, json.load(response)
        except (OSError, HTTPException, ValueError) as error:
            # Record only the exception type: the message may contain the URL and leak the API key.
            return None if status == 200 else status, {
                "error": {"message": type(error).__name__}
            }

    def _open(self, url: str):
        try:
            return urllib.request.urlopen(url, timeout=self.timeout_seconds)
        except urllib.error.HTTPError as error_response:
            return error_response


def recorded_transport(
    request: dict, endpoint: str, parameters: dict, attempt: int
) -> tuple[int | None, dict]:
    """Replay a response from the `recording` added by `with_recordings`. Unrecorded calls return `(None, {})`."""
    parameter = parameters.get("pageToken") or parameters.get("id", "")
    response = (request["recording"] or {}).get(f"{endpoint} {attempt} {parameter}")
    return (
        (response["http_status"], json.loads(response["body"]))
        if response
        else (None, {})
    )


def with_recordings(requests: DataFrame, responses: DataFrame) -> DataFrame:
    """Add a `recording` map to each request, with response bodies reconstructed from its `api_answers` rows."""
    items = {
        "channels": f"""CAST(transform(array_compact(array(uploads_playlist_id)), id -> struct(struct(struct(id))))
                        AS {_CHANNEL_ITEMS})""",
        "playlistItems": f"CAST(transform(video_ids, id -> struct(nvl2(id, struct(id), NULL))) AS {_PAGE_ITEMS})",
        "videos": f"CAST(video_items AS {_VIDEO_ITEMS})",
    }
    metadata = "next_page_token AS nextPageToken, nvl2(error_message, struct(error_message AS message), NULL) AS error"
    cases = " ".join(
        f"WHEN '{name}' THEN to_json(struct({sql} AS items, {metadata}))"
        for name, sql in items.items()
    )
    entries = responses.selectExpr(
        "request_id",
        "concat_ws(' ', endpoint, attempt, parameter) AS call",
        f"struct(http_status, CASE endpoint {cases} END AS body) AS answer",
    )
    recording_expr = F.expr(
        "map_from_entries(collect_list(struct(call, answer))) AS recording"
    )
    recordings = (
        deduplicate_by_key(entries, ["request_id", "call"])
        .groupBy("request_id")
        .agg(recording_expr)
    )
    return requests.join(recordings, "request_id", "left")


@dataclass(frozen=True)
class RetryPolicy:
    """Maximum attempts and retry delay for an API call. Rate-limited calls use exponential backoff."""

    attempts: int = quota.MAX_ATTEMPTS
    delay_seconds: float = 5

    def pause(self, attempt: int, status: int | None) -> float | None:
        """Return the delay in seconds before the next attempt, or None if the call should not be retried."""
        if status in (200, 403) or attempt >= self.attempts:
            return None
        return self.delay_seconds * (2 ** (attempt - 1) if status == 429 else 1)


class _RequestAborted(Exception):
    """Raised to abort a request. The argument is the request's final status."""


@dataclass
class Crawler:
    """Makes the API calls for one task's requests, assigning IDs from `call_ids` and logging every attempt."""

    transport: Transport
    retries: RetryPolicy
    call_ids: Iterator[int] = field(default_factory=itertools.count)
    spent_lanes: set[tuple[int, date, int]] = field(default_factory=set)

    def crawl(self, request: dict) -> list[dict]:
        """Run a request and return its attempts. The last one includes the final `status` and `videos` count."""
        lane_key = (request["account_id"], request["day"], request["lane"])
        attempts = []
        video_count = 0
        if lane_key in self.spent_lanes:
            return []
        try:
            status, video_count = "FETCHED", self._walk(
                request, partial(self._call, request, lane_key, attempts)
            )
        except _RequestAborted as error:
            (status,) = error.args
        attempts[-1] |= {"status": status, "videos": video_count}
        return attempts

    @staticmethod
    def _walk(request: dict, call_api: Callable[..., dict]) -> int:
        """Paginate a channel's uploads until enough videos have details. Private videos are listed but lack details."""
        channel = call_api(
            "channels", part="contentDetails", forHandle=request["channel_handle"]
        )
        if not (
            playlist_ids := _extract_item_strings(
                channel, "contentDetails", "relatedPlaylists", "uploads"
            )
        ):
            raise _RequestAborted("NOT_FOUND")
        page_params = {"playlistId": playlist_ids[0]}
        seen_tokens = {None, ""}
        video_count = 0
        while video_count < request["wanted"]:
            page_size = min(PAGE_SIZE, request["wanted"] - video_count)
            page = call_api(
                "playlistItems",
                part="contentDetails",
                maxResults=page_size,
                **page_params,
            )
            video_ids = _extract_item_strings(page, "contentDetails", "videoId")
            for batch in (
                video_ids[offset : offset + PAGE_SIZE]
                for offset in range(0, len(video_ids), PAGE_SIZE)
            ):
                fetched_ids = _extract_item_strings(
                    call_api(
                        "videos",
                        part="snippet,contentDetails,statistics",
                        id=",".join(batch),
                    ),
                    "id",
                )
                video_count += sum(video_id in fetched_ids for video_id in batch)
            page_params["pageToken"] = page.get("nextPageToken")
            if not video_ids or page_params["pageToken"] in seen_tokens:
                break
            seen_tokens.add(page_params["pageToken"])
        return min(video_count, request["wanted"])

    def _call(
        self,
        request: dict,
        lane_key: tuple,
        attempts: list[dict],
        endpoint: str,
        **parameters,
    ) -> dict:
        """Call an endpoint with retries and return the body. Abort the request on failure or exhausted quota."""
        if (
            sum(attempt["http_status"] == 200 for attempt in attempts)
            >= request["reserved"]
        ):
            raise _RequestAborted("QUOTA_SPENT")
        call_metadata = {
            "request_id": request["request_id"],
            "account_id": request["account_id"],
            "call_id": next(self.call_ids),
            "endpoint": endpoint,
            "page_token": parameters.get("pageToken"),
        }
        attempt, retry_delay = 0, 0
        while retry_delay is not None:
            time.sleep(retry_delay)
            attempt, called_at = attempt + 1, datetime.now(timezone.utc).replace(
                tzinfo=None
            )
            status, body = self.transport(request, endpoint, parameters, attempt)
            error_message = _extract_error_message(body)
            # Treat a 200 with an error body as a 403 and log it as such, so that it is not charged against the quota.
            status = 403 if status == 200 and error_message is not None else status
            response = {
                "http_status": status,
                "error_message": error_message,
                "body": json.dumps(body),
            }
            attempts.append(
                {
                    **call_metadata,
                    "attempt": attempt,
                    "called_at": called_at,
                    **response,
                }
            )
            retry_delay = self.retries.pause(attempt, status)
        if status == 403 and "quota" in (error_message or "").lower():
            self.spent_lanes.add(lane_key)
            raise _RequestAborted("QUOTA_SPENT")
        if status != 200:
            raise _RequestAborted("FAILED")
        return body


def _extract_error_message(body: object) -> str | None:
    error = (
        body.get("error") if isinstance(body, dict) else "the answer is no JSON object"
    )
    return (
        None
        if error is None
        else str(error.get("message", "") if isinstance(error, dict) else error)
    )


def _extract_item_strings(response: dict, *path: str) -> list[str]:
    """Extract the string at `path` from each response item. A missing or invalid value fails only this request."""
    values = response.get("items") or []
    for key in path:
        if not isinstance(values, list) or not all(
            isinstance(value, dict) for value in values
        ):
            raise _RequestAborted("FAILED")
        values = [value.get(key) for value in values]
    if not all(isinstance(value, str) for value in values):
        raise _RequestAborted("FAILED")
    return values


@dataclass(frozen=True)
class FetchResult:
    """Fetch requests and all their API call attempts, including the raw responses."""

    requests: DataFrame
    attempts: DataFrame

    def _answers(self, endpoint: str, items_type: str) -> DataFrame:
        successful_attempts = self.attempts.where(
            f"endpoint = '{endpoint}' AND http_status = 200"
        )
        return successful_attempts.withColumn(
            "answer", F.from_json("body", f"nextPageToken string, items {items_type}")
        )

    def _playlists(self) -> DataFrame:
        return self._answers("channels", _CHANNEL_ITEMS).selectExpr(
            "request_id",
            "get(answer.items, 0).contentDetails.relatedPlaylists.uploads AS uploads_playlist_id",
        )

    def outcomes(self) -> DataFrame:
        """Return each request's status (FETCHED, NOT_FOUND, QUOTA_SPENT, FAILED) and attempt, unit and video counts."""
        request_stats = self.attempts.groupBy("request_id").agg(
            F.expr("max(status) AS status"),
            F.expr("count(*) AS attempts"),
            F.expr("count_if(http_status = 200) AS quota_used"),
            F.expr("max(videos) AS videos"),
        )
        count_exprs = [
            f"zeroifnull({name}) AS {name}"
            for name in ("attempts", "quota_used", "videos")
        ]
        return self.requests.join(request_stats, "request_id", "left").selectExpr(
            "request_id",
            "account_id",
            "channel_handle",
            "coalesce(status, 'QUOTA_SPENT') AS status",
            *count_exprs,
        )

    def tables(self) -> dict[str, DataFrame]:
        """Return the results as input tables keyed by name. Incomplete requests are excluded from `fetch_requests`."""
        completed = self.attempts.where("status IN ('FETCHED', 'NOT_FOUND')")
        requests = self.requests.join(completed, "request_id", "left_semi")
        return {
            "fetch_requests": requests.join(self._playlists(), "request_id"),
            "playlist_pages": self._answers("playlistItems", _PAGE_ITEMS).selectExpr(
                "call_id AS page_fetch_id",
                "request_id",
                "called_at AS fetched_at",
                "page_token",
                "answer.nextPageToken AS next_page_token",
                "answer.items.contentDetails.videoId AS video_ids",
            ),
            "video_responses": self._answers("videos", _VIDEO_ITEMS).selectExpr(
                "call_id AS response_id",
                "request_id",
                "called_at AS fetched_at",
                f"CAST(answer.items AS array<{VIDEO_ITEM_TYPE}>) AS video_items",
            ),
            "api_calls": self.attempts.selectExpr(
                "call_id",
                "attempt",
                "account_id",
                "request_id",
                "called_at",
                "endpoint",
                "1 AS n_requests",
                "http_status",
                "error_message",
                "called_at AS logged_at",
            ),
        }


def reserve_quota(
    requests: DataFrame, calls: DataFrame, limit: int = quota.DAILY_LIMIT
) -> DataFrame:
    """Add `wanted` (target video count), `reserved` (quota units, 0 if insufficient) and `turn` (processing order).

    Requests are admitted based on their cost assuming no private videos. Each also gets a share of its account's
    spare quota to cover the extra pages that private videos require.
    """
    target_count_sql = f"""if(origin = 'schedule', coalesce(nullif(max_results, 0), {SCHEDULE_DEFAULT_VIDEOS}),
                    coalesce(max_results, {SERVICE_DEFAULT_VIDEOS}))"""
    requests_with_target = requests.withColumn(
        "wanted", F.expr(f"greatest({target_count_sql}, 0)")
    )
    return quota.reserve_units(
        requests_with_target,
        calls,
        F.expr(f"1 + 2 * ceil(wanted / {PAGE_SIZE})"),
        limit,
    )


def fetch_channels(
    requests: DataFrame,
    calls: DataFrame,
    source: Transport | DataFrame,
    retry_policy: RetryPolicy = RetryPolicy(),
    limit: int = quota.DAILY_LIMIT,
    num_tasks: int | None = None,
) -> FetchResult:
    """Run the requests that fit within their accounts' quotas, at most `num_tasks` at a time.

    `source` is a transport, or a DataFrame with the `api_answers` schema to replay. Call IDs start after the highest
    ID in the log. Attempts are eagerly materialized to shared storage, so that neither downstream actions nor
    executor loss can repeat the API calls of a completed task.
    """
    requests = requests.drop("uploads_playlist_id")
    num_tasks = num_tasks or requests.sparkSession.sparkContext.defaultParallelism
    admitted = (
        reserve_quota(requests, calls, limit)
        .where("reserved > 0")
        .selectExpr(
            "request_id",
            "account_id",
            "date(requested_at) AS day",
            f"turn div {REQUESTS_PER_LANE} AS lane",
            "turn",
            "channel_handle",
            "wanted",
            "reserved",
        )
    )
    if isinstance(source, DataFrame):
        admitted, source = with_recordings(admitted, source), recorded_transport
    first_id = calls.select(F.zeroifnull(F.max("call_id")) + 1).first()[0]
    schema = StructType.fromDDL(_ATTEMPT_SCHEMA)
    arrow_schema = to_arrow_schema(schema)

    def crawl_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        crawler = Crawler(
            source,
            retry_policy,
            itertools.count(first_id + TaskContext.get().partitionId(), num_tasks),
        )
        for batch in batches:
            for request in batch.to_struct_array():
                yield pa.RecordBatch.from_pylist(
                    crawler.crawl(request.as_py(maps_as_pydicts="strict")), arrow_schema
                )

    partition_cols = ["account_id", "day", "lane"]
    sorted_requests = admitted.repartition(
        num_tasks, *partition_cols
    ).sortWithinPartitions(*partition_cols, "turn")
    return FetchResult(
        requests, materialize(sorted_requests.mapInArrow(crawl_partition, schema))
    )
