"""DuckDB SQL equivalents of the quota and scheduler run queries."""

ATTEMPTS = """(
    SELECT *, CAST(called_at AS DATE) AS day,
           if(http_status = 200, CAST(coalesce(n_requests, 1) AS BIGINT) * if(endpoint = 'search', 100, 1), 0) AS units
    FROM (SELECT DISTINCT * FROM api_calls))"""

_TASK_ATTEMPTS = """(
    SELECT *, count(*) OVER task AS attempts,
           row_number() OVER (task ORDER BY try_number DESC, task_run_id DESC) = 1 AS is_final
    FROM (SELECT DISTINCT * FROM task_runs) WINDOW task AS (PARTITION BY run_id, job_name, task_name))"""

API_RETRY_OUTCOMES = f"""
WITH calls AS (
    SELECT day, endpoint, count(*) OVER one_call AS tries, count(*) FILTER (http_status = 429) OVER one_call AS limited,
           CASE WHEN http_status = 200 THEN 'success'
                WHEN http_status = 403 AND error_message ILIKE '%quota%' THEN 'quota_exceeded'
                WHEN http_status = 403 THEN 'forbidden'
                WHEN attempt >= 3 THEN 'exhausted' ELSE 'unfinished' END AS outcome
    FROM {ATTEMPTS} WINDOW one_call AS (PARTITION BY call_id) QUALIFY attempt = max(attempt) OVER one_call
)
SELECT day, endpoint, outcome, count(*) AS calls, CAST(sum(tries) AS BIGINT) AS attempts,
       count(*) FILTER (tries > 1) AS retried_calls, CAST(sum(limited) AS BIGINT) AS rate_limited
FROM calls GROUP BY ALL"""

QUOTA_LEDGER = f"""
SELECT account_id, day, daily_usage, 10000 - daily_usage AS remaining, daily_usage / 100 AS percentage_used,
       CAST(sum(daily_usage) OVER (PARTITION BY account_id ORDER BY day) AS BIGINT) AS total_usage,
       if(remaining > 0, 'OK', 'LIMIT_REACHED') AS status,
       if(remaining < 3, 0, least(50, remaining - 3)) AS max_videos_possible
FROM (SELECT account_id, day, CAST(sum(units) AS BIGINT) AS daily_usage FROM {ATTEMPTS} GROUP BY ALL)"""

FETCH_COST_ESTIMATES = f"""
WITH priced AS (
    SELECT request_id, CAST(floor((coalesce(max_results, 50) + 49.0) / 50) AS BIGINT) AS pages,
           (SELECT CAST(coalesce(sum(units), 0) AS BIGINT) FROM {ATTEMPTS} a
            WHERE a.account_id = r.account_id AND day = CAST(requested_at AS DATE)
              AND called_at < requested_at) AS used_before
    FROM fetch_requests r
)
SELECT request_id, pages AS list_calls, pages AS detail_calls, 1 + 2 * pages AS estimated_cost, used_before,
       used_before + estimated_cost <= 10000 AS quota_available,
       greatest(0, least(50, 9997 - used_before)) AS max_videos_possible
FROM priced"""

PLANNED_FETCH_COSTS = f"""
WITH sizes AS (
    SELECT lower(channel_handle) AS channel, count(*) AS videos, (count(*) + 49) // 50 AS pages
    FROM core_videos WHERE channel_handle IS NOT NULL GROUP BY ALL
), payers AS (
    SELECT lower(channel_handle) AS channel, account_id, 10000 - (
        SELECT CAST(coalesce(sum(units), 0) AS BIGINT) FROM {ATTEMPTS} a
        WHERE a.account_id = r.account_id AND day = DATE '2025-04-11' AND called_at < TIMESTAMP '2025-04-11 18:00:00'
    ) AS remaining
    FROM fetch_requests r WHERE requested_at < TIMESTAMP '2025-04-11 18:00:00'
    QUALIFY row_number() OVER (PARTITION BY lower(channel_handle) ORDER BY requested_at DESC, request_id DESC) = 1
)
SELECT channel, videos, pages AS list_calls, pages AS detail_calls, 1 + 2 * pages AS estimated_cost, account_id,
       remaining, estimated_cost <= remaining AS quota_available
FROM sizes LEFT JOIN payers USING (channel)"""

QUOTA_BY_CHANNEL = f"""
SELECT *, units / nullif(sum(units) OVER (), 0) AS unit_share
FROM (SELECT lower(channel_handle) AS channel, endpoint, count(*) AS calls, CAST(sum(units) AS BIGINT) AS units,
             count(DISTINCT a.account_id) AS accounts
      FROM {ATTEMPTS} a LEFT JOIN fetch_requests USING (request_id) WHERE http_status = 200 GROUP BY ALL)"""

RUN_REPORTS = f"""
SELECT run_id, job_name,
       CASE WHEN bool_or(is_final AND task_state IN ('failed', 'upstream_failed')) THEN 'FAILED'
            WHEN bool_or(is_final AND task_state <> 'success') THEN 'RUNNING' ELSE 'SUCCESS' END AS status,
       coalesce(list(task_name ORDER BY task_name) FILTER (is_final AND task_state = 'failed'), []) AS failed_tasks,
       count(*) FILTER (NOT is_final) AS retries,
       CAST(coalesce(sum(n_records) FILTER (
           is_final AND task_state = 'success' AND task_name = 'validate'
       ), 0) AS BIGINT) AS records_validated,
       CAST(coalesce(sum(n_records) FILTER (
           is_final AND task_state = 'success' AND task_name IN ('load_staging', 'upsert_core', 'save_core')
       ), 0) AS BIGINT) AS records_saved,
       min(a.started_at) AS started_at,
       if(status = 'RUNNING', NULL, (epoch_us(max(ended_at)) - epoch_us(min(a.started_at))) / 1e6) AS duration_seconds
FROM {_TASK_ATTEMPTS} a GROUP BY run_id, job_name"""

FAILURE_ALERTS = f"""
SELECT run_id, job_name, task_name, channel_handle, coalesce(ended_at, started_at) AS failed_at, attempts,
       CAST(min(started_at) OVER one_run AS DATE) AS execution_date,
       count(*) FILTER (is_final AND task_state = 'upstream_failed') OVER one_run AS blocked_tasks
FROM {_TASK_ATTEMPTS} WINDOW one_run AS (PARTITION BY run_id, job_name) QUALIFY is_final AND task_state = 'failed'"""

RUN_METRICS = f"""
SELECT job_name, CAST(started_at AS DATE) AS day, count(*) AS runs, count(*) FILTER (status = 'SUCCESS') AS succeeded,
       count(*) FILTER (status = 'FAILED') AS failed, succeeded / nullif(succeeded + failed, 0) AS success_rate,
       CAST(sum(retries) AS BIGINT) AS retries, CAST(sum(records_saved) AS BIGINT) AS records_saved,
       avg(duration_seconds) AS avg_seconds,
       list(duration_seconds ORDER BY duration_seconds NULLS LAST)[(95 * count(duration_seconds) + 99) // 100]
           AS p95_seconds,
       max(duration_seconds) AS max_seconds
FROM ({RUN_REPORTS}) GROUP BY job_name, day"""
