"""Small input tables with a high rate of edge cases: ties, nulls, duplicates and malformed values.

All data is synthetic, including the deliberately corrupted files. Values come from small pools so that keys and
timestamps collide. The data is skewed: the first video, channel and account hold about a third of the rows.
"""

import json
import random
from datetime import datetime, timedelta

from reelhouse.schemas import (
    COUNT_FIELDS,
    RAW_FIELDS,
    SERVICE_FIELDS,
    STORED_TABLES,
    UNPAGINATED_FIELDS,
)
from tests.brute_force.values import select_columns, standardize_video

IDS = [
    "hot",
    None,
    "",
    "a",
    "A",
    " a",
    "é",
    "🎬" * 20,
    "x" * 21,
    "\uff21",
    "a,b",
    *(f"v{n}" for n in range(14)),
]
HANDLES = ["Busy_One", "busy_one", "@Busy_One ", "Café.Ж-7", "ヌ/ユ", "", "?!", "Quiet"]
TITLES = [
    None,
    "",
    " ",
    " Plain",
    "\u3000Plain\u00a0\t\n",
    "\u200bPlain",
    "OLIVE oil",
    "PreMiere",
    "#Shorts 🎬",
    "Première",
    "ＬＩＶＥ",
    'a "quoted"\\\r\nline\u2028',
    "null",
    '["x"]',
]
COUNTS = [
    None,
    "",
    "0",
    "-0",
    "-3",
    " 12 ",
    "+7",
    "007",
    "0" * 30 + "5",
    "999999999999999",
    "1000000000000000",
    "9223372036854775807",
    "-9223372036854775808",
]
UNREADABLE_COUNTS = [
    " ",
    "n/a",
    "1,204",
    "12.5",
    "1e3",
    "\t5",
    "5\n",
    "٣",
    "- 1",
    "+",
    "9223372036854775808",
    "-9223372036854775809",
]
DURATIONS = [
    None,
    "",
    "PT",
    "P",
    "PT59S",
    "PT1M",
    "PT19M59S",
    "PT20M",
    "PT1H2M10S",
    "PT2H5S",
    "PT1,5M",
    "-PT1.5S",
    "+PT4.1M",
    "P2M",
    "P1Y2M3W4DT5H6M7S",
    "PT0.5M0.5S",
    "pt4m",
    " PT5M",
    "PT5M\n",
    "123",
    "PT1S2M",
    "PT.5S",
    "P999999999DT23H59M59S",
    "P1000000000D",
    "PT99999999999999999999999S",
    "P1DT",
    "PT0000000000061S",
]
TIMES = [
    None,
    "",
    "2025-03-02T10:00:00Z",
    "2025-03-02T10:00:00",
    "2025-03-02 10:00",
    "2025-03-02",
    "2025-03-02T10:00Z",
    "2025-03-02T10:00:00,25+05:30",
    "2025-03-02T10:00:00.000Z",
    "2025-03-02T10:00:00.1234567Z",
    "2025-03-09T02:30:00-00:30",
    "2025-03-02T10:00:00+18:00",
    "2025-03-02T10:00:00+18:01",
    "2025-02-30T10:00:00Z",
    "2024-02-29T23:59:59.999999-08:00",
    "2025-03-02T24:00:00Z",
    "2025-03-02T10:00:60Z",
    "0001-01-01T00:00:00+01:00",
    "0000-12-31T23:30:00-01:00",
    "0000-01-01T00:00:00Z",
    "0999-01-01",
    "1582-10-10T00:00",
    "9999-12-31T23:59:59-00:01",
    "2025-03-02T10:00:00Z\n",
    " 2025-03-02",
    "2025-03-02Z",
    "2025-03-02t10:00:00z",
    "2025/03/02",
    "2025",
    "٢025-03-02T10:00:00Z",
]
TAGS = [
    None,
    [],
    ["news"],
    [" News ", "news", "", None, "NEWS"],
    ["Été", "a b", "\tx"],
    [f"t{n}" for n in range(12)],
    [None],
]
TEXTS = [None, "", " ", "other", "🎬é" * 300]
MALFORMED_BODIES = [
    None,
    "",
    "null",
    "[]",
    '[{"videos": []}]',
    "17",
    "<html>timeout</html>",
    '{"videos": [{"video_id": "a"}',
    "{} x",
    "{}{}",
    "{},{}",
    "{}]}",
    '{"videos": [null]}',
    '{"videos": [{"video_id": "a"}, 3]}',
    '{"videos": {}}',
    '{"videos": ""}',
    '{"videos": "[]"}',
    '{"videos": [[]]}',
    "{'videos': []}",
    '{"total_videos": NaN}',
    '{"videos": [],}',
    '{"total_videos": 01}',
    "{},null]} ",
    "{} // note",
    '{}],"_pair":[{"videos":[{"video_id":"e"}]}',
    '{},null],"x":[{}',
    '{"videos": [{"tags": 5}, 3]}',
]
EDGE_CASE_BODIES = [
    '{"videos": [{"video_id": "b", "tags": [{"k": 1, "k": 2}]}]}',
    '{"videos": [{"video_id": "c", "title": 1.0, "tags": [1.0, {"z": 1, "a": [2.5]}]}]}',
    '{"videos": [{"video_id": "d", "extra": {"k": 1, "k": 2}, "title": 1, "title": "\\"$\\\\"}], "total_videos": 1}',
    '{"videos": [{"tags": {"a": [{}]}, "video_id": "f"}, {"video_id": "g"}], "total_videos": {"k": 1, "k": 2}}',
    '{"videos": [{"video_id": "h"}], "total_videos": 18446744073709551617}',
    json.dumps(
        {
            "videos": [{"video_id": "i", "description": '"\\' * 20_000}],
            "total_videos": -(10**45),
        }
    ),
]
MINIMAL_BODIES = [
    "{}",
    ' {"videos": null}\n',
    '{"videos": [], "total_videos": 2}',
    '{"Videos": 5}',
    '{"videos": [{}]}',
]


class EdgeCaseTables:
    def __init__(self, seed):
        self.random = random.Random(seed)

    def one_of(self, *values):
        return self.random.choice(values)

    def mostly(self, default, edge_cases, rate=0.25):
        return (
            self.random.choice(edge_cases) if self.random.random() < rate else default
        )

    def skewed(self, pool):
        return self.mostly(pool[0], pool, 0.7)

    def moment(self):
        day = self.one_of(0, 1, 2, 3, 8, 9, 12, 12, 25, 30, 31, 41, 42)
        time_of_day = self.one_of(
            timedelta(),
            timedelta(hours=2, minutes=30),
            timedelta(hours=12),
            timedelta(days=1, microseconds=-1),
        )
        return datetime(2025, 3, 1) + timedelta(days=day) + time_of_day

    def past(self):
        day = self.one_of(-5, 0, 1, 14, 20, 31, 45, 58, 59, 70)
        return datetime(2025, 1, 1) + timedelta(
            days=day, microseconds=self.one_of(0, 0, 1, -1, 5 * 10**10)
        )

    def delay(self):
        hour = timedelta(hours=1)
        return self.one_of(
            timedelta(),
            timedelta(seconds=1.5),
            hour,
            hour + timedelta(microseconds=1),
            24 * hour,
            200 * hour,
        )

    def numbers(self, count):
        """Return distinct integers in random order, so that ID order is independent of timestamp order."""
        return self.random.sample(range(-3, 3 * count), count)

    def with_copies(self, rows):
        rows = [
            *rows,
            *self.random.sample(rows, len(rows) // 8),
            *[rows[0]] * (len(rows) // 3),
        ]
        self.random.shuffle(rows)
        return rows

    def raw(self, rate=0.12):
        pools = {
            "title": TITLES,
            "published_at": TIMES,
            "duration": DURATIONS,
            "tags": TAGS,
        }
        defaults = {
            "title": "Plain",
            "published_at": "2025-01-05T08:00:00Z",
            "duration": "PT5M",
            "tags": ["news", "daily"],
        }
        video = {
            name: self.mostly(defaults.get(name, "usual"), pools.get(name, TEXTS), rate)
            for name in RAW_FIELDS
        }
        for name in COUNT_FIELDS:
            default_count = (
                self.one_of("5", "10", "20") if name == "view_count" else "7"
            )
            video[name] = self.mostly(
                self.mostly(default_count, COUNTS, rate), UNREADABLE_COUNTS, rate / 8
            )
        return {**video, "video_id": self.skewed(IDS)}

    def typed(self):
        video = {
            **standardize_video(self.raw()),
            "duration": self.one_of(None, "PT1M"),
            "channel_handle": self.skewed(HANDLES),
        }
        return {
            **{name: self.mostly(value, [None], 0.04) for name, value in video.items()},
            "created_at": self.past(),
            "updated_at": self.past(),
        }

    def video_snapshots(self):
        rows = []
        for extraction_id in self.numbers(45):
            header = {
                "extraction_id": extraction_id,
                "channel_handle": self.skewed(HANDLES),
                "extracted_at": self.moment(),
            }
            landed_at = header["extracted_at"] + self.delay()
            fields = self.mostly(RAW_FIELDS, [UNPAGINATED_FIELDS])
            for position in (0, 1, 2, 3, 5, 63, 64, 127, 20_000)[
                : self.one_of(1, 2, 6, 9)
            ]:
                overrides = self.mostly(
                    {},
                    [
                        {"landed_at": landed_at + self.delay()},
                        {"channel_handle": "Quiet"},
                    ],
                    0.05,
                )
                rows.append(
                    {
                        **header,
                        "list_pos": position,
                        "landed_at": landed_at,
                        **overrides,
                        **select_columns(self.raw(0.2), fields),
                    }
                )
        return self.with_copies(rows)

    def snapshot_files(self):
        def make_video():
            video = select_columns(
                self.raw(),
                self.one_of(
                    RAW_FIELDS,
                    SERVICE_FIELDS,
                    UNPAGINATED_FIELDS,
                    RAW_FIELDS[1:],
                    ["video_id"],
                ),
            )
            edge_cases = [
                {"view_count": 17},
                {"view_count": 12.0},
                {"like_count": 10**40},
                {"category_id": 22},
                {"title": True},
                {"description": {"z": 1, "a": ["é"]}},
                {"tags": '["x"]'},
                {"tags": [1, 2.5, None, "x", True]},
                {"tags": {}},
                {"video_id": 7},
                {"Title": "other case"},
                {"extra": [None]},
                {"a.b c": None},
                {"": 1.5},
            ]
            return {**video, **self.mostly({}, edge_cases, 0.4)}

        def make_body():
            videos = [make_video() for _ in range(self.one_of(1, 2, 5))]
            header = {
                "channel_handle": self.mostly(self.skewed(HANDLES), [None, 5]),
                "extraction_date": self.one_of(*TIMES),
                "total_videos": self.mostly(len(videos), [0, -1, "2", 2.0, None, True]),
            }
            document = {**self.mostly(header, [{}], 0.1), "videos": videos}
            return json.dumps(
                document,
                indent=self.one_of(None, 2),
                ensure_ascii=self.one_of(True, False),
            )

        rows = []
        for index, body in enumerate(
            [
                *MALFORMED_BODIES,
                *EDGE_CASE_BODIES,
                *MINIMAL_BODIES,
                *(make_body() for _ in range(45)),
            ]
        ):
            name = f"video_data_{self.skewed(HANDLES)}_{self.moment():%Y%m%d}_{index:06}.json"
            name = self.mostly(
                name,
                [
                    name + "\n",
                    name.replace(".json", " (copy).json"),
                    "x" + name,
                    name.replace(".json", "_json"),
                ],
                0.15,
            )
            rows.append({"file_name": name, "modified_at": self.moment(), "body": body})
        return rows

    def service_extractions(self):
        def make_result(result_id):
            fields = self.mostly(SERVICE_FIELDS, [UNPAGINATED_FIELDS])
            videos = [
                self.mostly(select_columns(self.raw(0.05), fields), [None], 0.02)
                for _ in range(self.one_of(0, 1, 3, 6, 8))
            ]
            return {
                "result_id": result_id,
                "saved_at": self.moment(),
                "channel_handle": self.mostly(HANDLES[0], HANDLES, 0.5),
                "extraction_date": self.one_of(*TIMES),
                **{
                    f"total_videos{suffix}": self.one_of(None, 0, 4)
                    for suffix in ("", "_requested", "_retrieved")
                },
                "quota_status": self.one_of(
                    None, {}, {"usage_date": "2025-03-01", "daily_usage": result_id}
                ),
                "videos": self.mostly(videos, [None], 0.05),
            }

        return self.with_copies(
            [make_result(result_id) for result_id in self.numbers(100)]
        )

    def fetch_requests(self):
        return [
            {
                "request_id": request_id,
                "account_id": self.skewed([1, 2, 3, 4]),
                "requested_at": self.moment(),
                "origin": self.mostly(
                    self.one_of("schedule", "service"), ["manual"], 0.05
                ),
                "channel_handle": self.skewed(HANDLES),
                "max_results": self.one_of(
                    None, None, -60, -1, 0, 1, 5, 50, 51, 101, 120, 1000, 2**31 - 1
                ),
                **{
                    option: self.one_of(None, True, False)
                    for option in ("use_pagination", "save_to_file", "save_to_store")
                },
                "uploads_playlist_id": self.mostly("uploads", [None, ""], 0.15),
            }
            for request_id in range(60)
        ]

    def playlist_pages(self):
        def make_page(request_id, token, next_token, rate):
            ids = [
                self.skewed(IDS) for _ in range(self.mostly(2, [0, 7, 50], rate * 3))
            ]
            edge_case_tokens = [None, "", token, "t1", "t2", "gone"]
            return {
                "request_id": request_id,
                "fetched_at": self.moment(),
                "page_token": self.mostly(token, ["", "stray"], rate / 2),
                "next_page_token": self.mostly(next_token, edge_case_tokens, rate),
                "video_ids": self.mostly(ids, [None], rate / 3),
            }

        rows = []
        for request_id in range(62):
            tokens = [
                None,
                *(f"t{n}" for n in range(1, self.one_of(1, 1, 2, 3, 5, 9))),
                self.one_of(None, "", "t1", "gone"),
            ]
            for token, next_token in zip(tokens, tokens[1:]):
                rows += [
                    make_page(request_id, token, next_token, 0.1)
                    for _ in range(self.mostly(1, [0, 2, 2], 0.2))
                ]
        return self.with_copies(
            [
                {**row, "page_fetch_id": page_fetch_id}
                for row, page_fetch_id in zip(rows, self.numbers(len(rows)))
            ]
        )

    def video_responses(self):
        def make_item():
            video = self.raw(0.06)
            thumbnails = {
                size: self.mostly({"url": f"{size}.jpg"}, [None, {}])
                for size in ("medium", "high")
            }
            parts = {
                "snippet": {
                    **video,
                    "thumbnails": self.mostly(thumbnails, [None], 0.1),
                },
                "content_details": video,
                "statistics": video,
            }
            return self.mostly(
                {
                    "id": video["video_id"],
                    **{
                        name: self.mostly(part, [None], 0.05)
                        for name, part in parts.items()
                    },
                },
                [None],
                0.03,
            )

        return self.with_copies(
            [
                {
                    "response_id": response_id,
                    "request_id": self.random.randrange(62),
                    "fetched_at": self.moment(),
                    "video_items": self.mostly(
                        [make_item() for _ in range(self.one_of(3, 12))],
                        [None, []],
                        0.1,
                    ),
                }
                for response_id in self.numbers(130)
            ]
        )

    def api_calls(self):
        def make_attempt(call_id, attempt):
            called_at = self.mostly(
                datetime(2025, 3, 13) + timedelta(hours=self.one_of(0, 1, 2.5, 12)),
                [self.moment()],
                0.5,
            )
            return {
                "call_id": call_id,
                "attempt": attempt,
                "account_id": self.skewed([1, 2, 3]),
                "called_at": called_at,
                "request_id": self.one_of(None, self.random.randrange(70)),
                "logged_at": called_at + self.delay(),
                "endpoint": self.one_of(
                    "videos", "videos", "search", "Search", "channels", None
                ),
                "n_requests": self.mostly(
                    self.one_of(None, 0, 1, 1, 20, 40, 2000),
                    [-3, -30, 9997, 2**31 - 1],
                    0.06,
                ),
                "http_status": self.mostly(200, [None, 403, 403, 429, 500], 0.4),
                "error_message": self.one_of(None, "daily QUOTA spent", "closed"),
            }

        return self.with_copies(
            [
                make_attempt(call_id, attempt)
                for call_id in self.numbers(220)
                for attempt in self.mostly([1], [[1, 2], [1, 2, 3], [2, 4]])
            ]
        )

    def staging_videos(self):
        return [
            {
                **self.raw(0.2),
                "video_id": video_id,
                "channel_handle": self.one_of(None, *HANDLES),
                "ingested_at": self.past(),
            }
            for video_id in self.random.sample(IDS, 19)
        ]

    def core_videos(self):
        return [
            {**self.typed(), "video_id": video_id}
            for video_id in [
                *self.random.sample(IDS, 16),
                *(f"c{n}" for n in range(30)),
            ]
        ]

    def video_history(self):
        return [
            {
                **self.typed(),
                "version_id": version_id,
                "video_id": self.skewed(IDS[:-4]),
                "valid_from": self.mostly(self.past(), [None], 0.1),
                "valid_to": self.mostly(self.past(), [None], 0.4),
            }
            for version_id in self.numbers(90)
        ]

    def task_runs(self):
        def make_task_run(task_run_id):
            started_at = self.mostly(datetime(2025, 3, 2, 5), [self.moment()], 0.4)
            return {
                "task_run_id": task_run_id,
                "run_id": self.random.randrange(90),
                "job_name": self.mostly("refresh", ["gated_load"]),
                "channel_handle": self.skewed(HANDLES),
                "try_number": self.one_of(1, 1, 2, 3),
                "task_name": self.one_of(
                    "validate", "load_staging", "upsert_core", "save_core", "report"
                ),
                "task_state": self.mostly(
                    "success", ["failed", "upstream_failed", "running", "FAILED"]
                ),
                "started_at": started_at,
                "ended_at": self.mostly(
                    started_at + timedelta(seconds=self.random.randrange(-2, 99) / 8),
                    [None],
                    0.15,
                ),
                "n_records": self.one_of(None, 0, 12, 500),
            }

        return self.with_copies(
            [make_task_run(task_run_id) for task_run_id in self.numbers(300)]
        )

    def daily_task_runs(self):
        return self.task_runs()

    def api_answers(self):
        rows = {}

        def add_responses(request_id, endpoint, parameter, **payload):
            transient_errors = [(None, None), (429, "quota per minute"), (500, "fault")]
            permanent_errors = [
                (403, "closed"),
                (403, "QUOTA spent"),
                (200, "quota"),
                (200, ""),
            ]
            for attempt in self.mostly([1, 2, 3], [[], [2]], 0.04):
                status, message = self.mostly(
                    (200, None), transient_errors * 4 + permanent_errors, 0.15
                )
                call = {
                    "request_id": request_id,
                    "endpoint": endpoint,
                    "parameter": parameter,
                    "attempt": attempt,
                }
                rows[tuple(call.values())] = {
                    **call,
                    **payload,
                    "http_status": status,
                    "error_message": message,
                }

        for request_id in range(62):
            add_responses(
                request_id,
                "channels",
                "",
                uploads_playlist_id=self.mostly("uploads", [None], 0.1),
            )
            tokens = [
                "",
                *(f"t{n}" for n in range(self.one_of(0, 1, 4))),
                self.one_of(None, "", "t0"),
            ]
            for token, next_token in zip(tokens, tokens[1:]):
                page_size = self.one_of(0, 4, 4, 60)
                ids = [
                    self.mostly(f"v{self.random.randrange(99)}", [None], 0.001)
                    for _ in range(page_size)
                ]
                add_responses(
                    request_id,
                    "playlistItems",
                    token,
                    next_page_token=next_token,
                    video_ids=ids or None,
                )
                for batch in (
                    [video_id or "" for video_id in ids[start : start + 50]]
                    for start in (0, 50)
                ):
                    items = [
                        self.mostly({"id": video_id}, [None, {}], 0.001)
                        for video_id in batch[::-1]
                        if video_id[-1:] != "7"
                    ]
                    add_responses(
                        request_id, "videos", ",".join(batch), video_items=items
                    )
        return self.with_copies(list(rows.values()))

    def quality_rules(self):
        columns = [
            "video_id",
            "title",
            "tags",
            "view_count",
            "duration_seconds",
            "version_id",
            "valid_to",
            "Title",
            "result_id",
            None,
        ]
        return [
            {
                "rule_id": rule_id,
                "suite": self.mostly("standard", ["local", "Standard"]),
                "table_name": self.mostly(
                    self.one_of(*STORED_TABLES), ["video_snapshots"], 0.05
                ),
                "metric": self.mostly(
                    self.one_of("missing_count", "duplicate_count", "invalid_count"),
                    ["row_count", "mean"],
                ),
                "column_name": self.one_of(*columns),
                "comparator": self.one_of("=", "<", "<=", ">", ">=", ">=", ">=", "!="),
                "threshold": self.one_of(0, 0, 3),
                "valid_min": self.one_of(None, 0, 10),
            }
            for rule_id in range(30)
        ]
