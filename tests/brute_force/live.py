"""Reference implementation of the live API extraction, replaying requests sequentially against recorded responses."""

from collections import Counter
from itertools import accumulate

from reelhouse.operators.paging import SCHEDULE_DEFAULT_VIDEOS, SERVICE_DEFAULT_VIDEOS
from reelhouse.sources.api import REQUESTS_PER_LANE
from tests.brute_force.requests import cost
from tests.brute_force.values import group_rows, sort_distinct_rows, select_columns

CALL_KEY = ("request_id", "endpoint", "parameter", "attempt")


class RequestTerminated(Exception):
    pass


class RequestReplay:
    def __init__(self, responses, request, units):
        self.answers = responses
        self.request = request
        self.units = units
        self.attempts = self.quota_used = 0
        self.refused_for_quota = False

    def call(self, endpoint, parameter=""):
        if self.quota_used == self.units:
            raise RequestTerminated("QUOTA_SPENT")
        for attempt in (1, 2, 3):
            self.attempts += 1
            response = self.answers.get(
                (self.request["request_id"], endpoint, parameter, attempt), {}
            )
            status = response.get("http_status")
            error = response.get("error_message")
            if status == 200 and error is None:
                self.quota_used += 1
                return response
            if status in (200, 403):
                self.refused_for_quota = "quota" in (error or "").lower()
                break
        raise RequestTerminated("QUOTA_SPENT" if self.refused_for_quota else "FAILED")

    def videos(self):
        if self.call("channels")["uploads_playlist_id"] is None:
            raise RequestTerminated("NOT_FOUND")
        fetched_ids, page_tokens = [], [""]
        while (
            len(fetched_ids) < self.request["wanted"]
            and page_tokens[-1] not in page_tokens[:-1]
        ):
            page = self.call("playlistItems", page_tokens[-1])
            video_ids = page["video_ids"] or []
            if None in video_ids:
                raise RequestTerminated("FAILED")
            for start in range(0, len(video_ids), 50):
                batch = video_ids[start : start + 50]
                returned_ids = [
                    item and item["id"]
                    for item in self.call("videos", ",".join(batch))["video_items"]
                    or []
                ]
                if None in returned_ids:
                    raise RequestTerminated("FAILED")
                fetched_ids += [
                    video_id for video_id in batch if video_id in returned_ids
                ]
            page_tokens.append(page["next_page_token"] or "" if video_ids else "")
        return len(fetched_ids[: self.request["wanted"]])


def wanted(request):
    if request["origin"] == "schedule":
        return max(request["max_results"] or SCHEDULE_DEFAULT_VIDEOS, 0)
    return (
        SERVICE_DEFAULT_VIDEOS
        if request["max_results"] is None
        else max(request["max_results"], 0)
    )


def live_api_extraction(tables):
    responses = {
        key: rows[0]
        for key, rows in group_rows(tables["api_answers"], *CALL_KEY).items()
    }
    quota_used = Counter()
    for call in sort_distinct_rows(tables["api_calls"], "call_id", "attempt"):
        quota_used[call["account_id"], call["called_at"].date()] += cost(call) * (
            call["http_status"] == 200
        )
    requests = [
        {**request, "day": request["requested_at"].date(), "wanted": wanted(request)}
        for request in sort_distinct_rows(
            tables["fetch_requests"], "requested_at", "request_id"
        )
    ]
    for quota_key, queue in group_rows(requests, "account_id", "day").items():
        remaining_quota = 10_000 - quota_used[quota_key]
        estimated_costs = [
            estimate * (estimate <= remaining_quota)
            for request in queue
            for estimate in [1 + 2 * -(-request["wanted"] // 50)]
        ]
        allocations = [
            estimate * (running_total <= remaining_quota)
            for estimate, running_total in zip(
                estimated_costs, accumulate(estimated_costs)
            )
        ]
        surplus_per_request = (remaining_quota - sum(allocations)) // max(
            sum(map(bool, allocations)), 1
        )
        stopped_lane = None
        for index, (request, allocation) in enumerate(zip(queue, allocations)):
            lane = index // REQUESTS_PER_LANE
            replay = RequestReplay(
                responses,
                request,
                (
                    allocation + surplus_per_request
                    if allocation and lane != stopped_lane
                    else 0
                ),
            )
            try:
                status, video_count = "FETCHED", replay.videos()
            except RequestTerminated as exc:
                status, video_count = exc.args[0], 0
            stopped_lane = lane if replay.refused_for_quota else stopped_lane
            yield {
                **select_columns(
                    request, ["request_id", "account_id", "channel_handle"]
                ),
                "status": status,
                "attempts": replay.attempts,
                "quota_used": replay.quota_used,
                "videos": video_count,
            }
