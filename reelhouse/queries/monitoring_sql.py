"""DuckDB SQL for the monitoring and health reports."""

from reelhouse.queries.operations_sql import ATTEMPTS, RUN_REPORTS
from reelhouse.queries.quality_sql import REJECTION_REASONS_EXPR
from reelhouse.queries.records_sql import DISTINCT_RECORDS

_FINISHED_RUNS = f"""(
    SELECT * FROM ({RUN_REPORTS})
    JOIN (SELECT run_id, job_name, min(channel_handle) AS channel_handle FROM task_runs GROUP BY ALL)
        USING (run_id, job_name)
    WHERE status <> 'RUNNING')"""

_BILLED_REQUESTS = f"""(
    SELECT *, (SELECT coalesce(sum(units), 0) FROM {ATTEMPTS} a WHERE a.request_id = r.request_id) AS billed
    FROM fetch_requests r)"""

API_OUTAGES = f"""
WITH bad_hours AS (
    SELECT endpoint, date_trunc('hour', called_at) AS hour, count(*) AS tried,
           count(*) FILTER (coalesce(http_status, 500) >= 500) AS failed
    FROM {ATTEMPTS} GROUP BY ALL HAVING failed >= 3 AND failed * 4 >= tried
), islands AS (
    SELECT *, hour - to_hours(row_number() OVER (PARTITION BY endpoint ORDER BY hour)) AS island FROM bad_hours
)
SELECT endpoint, min(hour) AS started_at, max(hour) + INTERVAL 1 HOUR AS ended_at,
       CAST(sum(tried) AS BIGINT) AS attempts, CAST(sum(failed) AS BIGINT) AS failures
FROM islands GROUP BY endpoint, island"""

QUOTA_STATUS = f"""
WITH used AS (
    SELECT account_id, CAST(sum(if(day = DATE '2025-04-11', units, 0)) AS BIGINT) AS daily_usage,
           CAST(sum(units) AS BIGINT) AS total_usage
    FROM {ATTEMPTS} WHERE called_at < TIMESTAMP '2025-04-11 12:00:00' GROUP BY ALL
)
SELECT account_id, DATE '2025-04-11' AS day, daily_usage, 10000 - daily_usage AS remaining,
       daily_usage / 100 AS percentage_used, total_usage, if(remaining > 0, 'OK', 'LIMIT_REACHED') AS status,
       if(remaining < 3, 0, least(50, remaining - 3)) AS max_videos_possible
FROM used"""

QUOTA_OUTLOOK = f"""
SELECT account_id, day, CAST(sum(if(hour(called_at) < 12, units, 0)) AS BIGINT) AS used_early,
       used_early * 2 AS projected_usage, projected_usage >= 10000 AS at_risk,
       CAST(sum(units) AS BIGINT) AS daily_usage, daily_usage >= 10000 AS limit_reached
FROM {ATTEMPTS} WHERE http_status = 200 GROUP BY account_id, day"""

FETCH_COST_ACCURACY = f"""
SELECT origin, estimated_cost, count(*) AS requests, CAST(sum(billed) AS BIGINT) AS billed_units,
       count(*) FILTER (billed < estimated_cost) AS cheaper, count(*) FILTER (billed = estimated_cost) AS as_estimated,
       count(*) FILTER (billed > estimated_cost) AS dearer
FROM (SELECT *, 1 + 2 * CAST(ceil(coalesce(max_results, 50) / 50) AS BIGINT) AS estimated_cost FROM {_BILLED_REQUESTS})
GROUP BY ALL"""

PAGE_FETCH_AUDIT = """
WITH RECURSIVE pages AS (
    SELECT * FROM playlist_pages
    QUALIFY row_number() OVER (PARTITION BY request_id, page_token ORDER BY page_fetch_id DESC) = 1
), chain AS (
    SELECT request_id, CAST(NULL AS VARCHAR) AS token FROM pages
    UNION
    SELECT p.request_id, p.next_page_token
    FROM chain c JOIN pages p ON p.request_id = c.request_id AND p.page_token IS NOT DISTINCT FROM c.token
    WHERE p.next_page_token <> ''
), walks AS (
    SELECT c.request_id, count(page_fetch_id) AS used, bool_or(page_fetch_id IS NULL) AS broken
    FROM chain c LEFT JOIN pages p ON p.request_id = c.request_id AND p.page_token IS NOT DISTINCT FROM c.token
    GROUP BY ALL
), fetched AS (
    SELECT request_id, count(DISTINCT page_fetch_id) AS fetches, count(DISTINCT [page_token]) AS tokens
    FROM playlist_pages GROUP BY ALL
)
SELECT request_id, fetches, used, fetches - tokens AS refetched, tokens - used AS unreached, broken
FROM fetched JOIN walks USING (request_id)"""

FAILURE_STREAKS = f"""
WITH runs AS (
    SELECT *, first_value(if(status = 'SUCCESS', {{'at': started_at, 'run': run_id}}, NULL) IGNORE NULLS) OVER (
        PARTITION BY channel_handle, job_name ORDER BY started_at, run_id
        ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING) AS recovery
    FROM {_FINISHED_RUNS.replace("task_runs", "daily_task_runs")}
)
SELECT channel_handle, job_name, count(*) AS failed_runs, min(started_at) AS first_failed_at,
       max(started_at) AS last_failed_at, recovery['at'] AS recovered_at, count(*) >= 2 AS escalate
FROM runs WHERE status = 'FAILED' GROUP BY channel_handle, job_name, recovery"""

_NORMALIZED_CHANNEL_EXPR = (
    "lower(regexp_replace(channel_handle, '^ *@*| +$', '', 'g')) AS channel"
)

CHANNEL_HEALTH = f"""
WITH delivered AS (
    SELECT {_NORMALIZED_CHANNEL_EXPR}, count(*) AS n_records,
           count(*) FILTER (len({REJECTION_REASONS_EXPR}) = 0) / count(*) AS valid_share,
           (epoch_us(TIMESTAMP '2025-04-12') - epoch_us(max(extracted_at))) / 3.6e9 AS silent_hours
    FROM {DISTINCT_RECORDS} GROUP BY ALL
), ran AS (
    SELECT {_NORMALIZED_CHANNEL_EXPR}, count(*) AS n_runs,
           count(*) FILTER (status = 'SUCCESS') / count(*) AS success_rate
    FROM {_FINISHED_RUNS} GROUP BY ALL
), spent AS (
    SELECT {_NORMALIZED_CHANNEL_EXPR}, CAST(sum(billed) AS BIGINT) AS units FROM {_BILLED_REQUESTS} GROUP BY ALL
)
SELECT channel, coalesce(n_records, 0) AS records, valid_share, silent_hours, coalesce(n_runs, 0) AS finished_runs,
       success_rate, coalesce(units, 0) AS quota_units, (silent_hours <= 24) IS TRUE AS fresh
FROM delivered FULL JOIN ran USING (channel) FULL JOIN spent USING (channel)"""
