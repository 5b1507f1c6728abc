"""DuckDB reference queries that compute the expected report output from the source tables."""

from casemart.functions.check_sql import (
    CLOSED_AT,
    CLOSED_STATUSES,
    IS_OPEN,
    LATEST_STEPS,
    OPEN_STATUSES,
    POSTCODE,
    PROCESS_DAYS,
    RESPONSE_STATUSES,
    STATUSES,
    VERIFIED_AT,
    VISIBILITY,
    prefixed_id_sql,
    seconds_between_sql,
    step_time_sql,
)
from casemart.history.check_sql import newest
from casemart.plans.check_sql import ADMIN_ROWS, FACT_STEPS, USER_ROWS

STEP_WINDOW = "(PARTITION BY complaint_id ORDER BY created_at, id)"

RECOGNIZED_STEPS = f"""(
    SELECT * REPLACE (lower(status) AS status) FROM complaint_processes
    WHERE complaint_id IS NOT NULL AND lower(status) IN {STATUSES}
)"""


def moves(steps: str) -> str:
    return f"""(
        SELECT complaint_id, created_at, coalesce(lower(status), 'unknown') AS from_status,
               coalesce(lower(lead(status) OVER steps), 'unknown') AS to_status,
               admin_id <> lead(admin_id) OVER steps AS is_handoff,
               {seconds_between_sql("created_at", "lead(created_at) OVER steps")} / 3600 AS hours
        FROM {steps} WHERE complaint_id IS NOT NULL
        WINDOW steps AS {STEP_WINDOW} QUALIFY hours IS NOT NULL
    )"""


def date_spine(relation: str) -> str:
    return f"""(
        SELECT unnest(
            generate_series(min(created_at)::DATE, max(created_at)::DATE, INTERVAL 1 DAY)
        )::DATE AS report_date
        FROM {relation}
    )"""


STATUS_TRANSITIONS = f"""
SELECT from_status, to_status, count(*) AS moves, count(DISTINCT complaint_id) AS complaints,
       count(*) FILTER (is_handoff) AS handoffs, avg(hours) AS mean_hours, max(hours) AS max_hours
FROM {moves("complaint_processes")} GROUP BY ALL
"""

REOPENED_COMPLAINTS = f"""
WITH steps AS (
    SELECT *, lag(status) OVER steps AS was, lag(admin_id) OVER steps AS was_by,
           last_value(status) OVER (steps ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING) AS now
    FROM {RECOGNIZED_STEPS} WINDOW steps AS {STEP_WINDOW}
)
SELECT complaint_id, count(*) OVER (PARTITION BY complaint_id) AS reopenings,
       created_at AS first_reopened_at, was AS closed_as, was_by AS closed_by,
       now IN {CLOSED_STATUSES} AS closed_now
FROM steps WHERE status IN {OPEN_STATUSES} AND was IN {CLOSED_STATUSES}
QUALIFY row_number() OVER {STEP_WINDOW} = 1
"""

STATUS_PATHS = f"""
WITH paths AS (
    SELECT string_agg(status, '>' ORDER BY created_at, id) FILTER (is_change) AS status_path,
           {seconds_between_sql("min(created_at)", "max(created_at)")} / 3600 AS hours
    FROM (
        SELECT *, status IS DISTINCT FROM lag(status) OVER {STEP_WINDOW} AS is_change
        FROM {RECOGNIZED_STEPS}
    ) GROUP BY complaint_id
)
SELECT status_path, count(*) AS complaints, count(*) / (SELECT count(*) FROM paths) AS share,
       avg(hours) AS mean_hours
FROM paths GROUP BY status_path
"""

COMPLAINT_OVERVIEW = f"""
SELECT c.id AS complaint_id,
       (SELECT count(*) FROM complaint_processes p WHERE p.complaint_id = c.id) AS steps,
       l.status AS latest_status, l.admin_id AS latest_admin_id, l.created_at AS latest_at,
       {step_time_sql("min", RESPONSE_STATUSES)} AS first_response_at, {VERIFIED_AT} AS verified_at,
       {CLOSED_AT} AS closed_at, {PROCESS_DAYS} AS process_days
FROM complaints c LEFT JOIN {LATEST_STEPS} l ON l.complaint_id = c.id
"""

OVERDUE_COMPLAINTS = f"""
SELECT complaint_id, admin_id, status AS latest_status, idle_since,
       DATE '2024-06-23' - idle_since::DATE AS idle_days,
       row_number() OVER (PARTITION BY admin_id ORDER BY idle_since, complaint_id) AS queue_position
FROM (
    SELECT c.id AS complaint_id, l.admin_id, l.status,
           coalesce(l.created_at, c.created_at) AS idle_since
    FROM complaints c LEFT JOIN {LATEST_STEPS} l ON l.complaint_id = c.id
    WHERE c.deleted_at IS NULL
)
WHERE {IS_OPEN} AND idle_since + INTERVAL 168 HOUR < '2024-06-23'
"""

STATUS_BACKLOG_DAILY = f"""
WITH steps AS (
    SELECT created_at, coalesce(lower(status), '') AS state,
           lead(created_at::DATE, 1, DATE 'infinity') OVER {STEP_WINDOW} AS replaced_on
    FROM complaint_processes WHERE complaint_id IS NOT NULL
)
SELECT report_date, count(*) FILTER (state = 'pending') AS pending,
       count(*) FILTER (state = 'verifikasi') AS verification,
       count(*) FILTER (state = 'on progress') AS on_progress,
       count(*) FILTER (state = 'selesai') AS resolved,
       count(*) FILTER (state = 'ditolak') AS rejected,
       count(*) FILTER (state NOT IN {STATUSES}) AS other_status
FROM {date_spine("steps")} JOIN steps ON created_at::DATE <= report_date AND report_date < replaced_on
GROUP BY report_date
"""

SETTLEMENT_FUNNEL = f"""
WITH trails AS (
    SELECT complaint_id, string_agg(status, ',' ORDER BY created_at, id) AS trail
    FROM {RECOGNIZED_STEPS} GROUP BY complaint_id
)
SELECT date_trunc('week', created_at)::DATE AS week_start, count(*) AS submitted,
       count(*) FILTER (trail LIKE '%verifikasi%') AS verified,
       count(*) FILTER (regexp_matches(trail, 'verifikasi.*on progress')) AS worked_on,
       count(*) FILTER (regexp_matches(trail, 'verifikasi.*on progress.*selesai')) AS resolved,
       count(*) FILTER (trail LIKE '%ditolak%') AS rejected, resolved / submitted AS resolved_share
FROM complaints LEFT JOIN trails ON complaint_id = id GROUP BY week_start
"""

PROCESS_TIME_PERCENTILES = f"""
SELECT closed_month, visibility, count(*) AS complaints,
       count(*) FILTER (taken < 0) AS negative_times, avg(taken) AS mean_days,
       list(taken ORDER BY taken)[(50 * count(*) + 99) // 100] AS p50_days,
       list(taken ORDER BY taken)[(90 * count(*) + 99) // 100] AS p90_days, max(taken) AS max_days
FROM (
    SELECT date_trunc('month', {CLOSED_AT})::DATE AS closed_month, {VISIBILITY} AS visibility,
           {PROCESS_DAYS} AS taken
    FROM complaints c
)
WHERE taken IS NOT NULL GROUP BY closed_month, visibility
"""

TIME_TO_CLOSE_CURVE = f"""
WITH ages AS (
    SELECT visibility,
           greatest(
               0, coalesce(closed_at, deleted_at, '2024-06-23')::DATE - created_at::DATE
           ) AS age_days,
           count(closed_at) AS closed, count(*) - count(closed_at) AS censored
    FROM (
        SELECT *, {VISIBILITY} AS visibility, {step_time_sql("min", CLOSED_STATUSES)} AS closed_at
        FROM complaints c
    ) GROUP BY 1, 2
), risks AS (
    SELECT *, sum(closed + censored) OVER (PARTITION BY visibility ORDER BY age_days DESC) AS risk
    FROM ages
)
SELECT visibility, age_days, risk::BIGINT AS at_risk, closed, censored,
       product(1 - closed / risk) OVER (PARTITION BY visibility ORDER BY age_days) AS still_open
FROM risks
"""

COMPLAINT_TREND_DAILY = f"""
WITH labelled AS (SELECT created_at::DATE AS day, {VISIBILITY} AS label FROM complaints),
series AS (
    SELECT report_date, visibility,
           (SELECT count(*) FROM labelled WHERE day = report_date AND label = visibility)
               AS submitted
    FROM {date_spine("complaints")}, (SELECT DISTINCT label AS visibility FROM labelled)
)
SELECT *, avg(submitted) OVER (by_day ROWS 6 PRECEDING) AS mean_7d,
       submitted - lag(submitted, 7) OVER by_day AS week_change,
       (sum(submitted) OVER by_day)::BIGINT AS running_total
FROM series WINDOW by_day AS (PARTITION BY visibility ORDER BY report_date)
"""

COMPLAINT_CUBE = f"""
SELECT coalesce(month, 'all') AS created_month, coalesce(label, 'all') AS visibility,
       coalesce(state, 'all') AS latest_status, count(*) AS complaints,
       count(deleted_at) AS deleted, count(DISTINCT user_id) AS reporters,
       coalesce(sum(total_likes), 0)::BIGINT AS likes
FROM (
    SELECT c.*, strftime(c.created_at, '%Y-%m') AS month, {VISIBILITY} AS label,
           CASE WHEN l.id IS NULL THEN 'none' WHEN lower(l.status) IN {STATUSES}
                THEN lower(l.status) ELSE 'other' END AS state
    FROM complaints c LEFT JOIN {LATEST_STEPS} l ON l.complaint_id = c.id
)
GROUP BY CUBE (month, label, state) HAVING count(*) > 0
"""

AREA_SCORECARD = f"""
SELECT {POSTCODE} AS postcode, count(*) AS complaints, count(DISTINCT user_id) AS reporters,
       count(*) FILTER (lower(status) = 'selesai') AS resolved,
       count(*) FILTER (lower(status) = 'ditolak') AS rejected,
       resolved / count(*) AS resolved_share, count(answered_at) AS responded,
       avg(greatest(0, {seconds_between_sql("created_at", "answered_at")} / 3600))
           FILTER (answered_at IS NOT NULL) AS mean_response_hours
FROM (SELECT *, {step_time_sql("min", RESPONSE_STATUSES)} AS answered_at FROM complaints c)
GROUP BY postcode
"""

AREA_SPIKES = f"""
WITH daily AS (
    SELECT {POSTCODE} AS postcode, created_at::DATE AS report_date, count(*) AS submitted,
           count(DISTINCT user_id) AS reporters
    FROM complaints GROUP BY ALL
)
SELECT postcode, report_date, submitted, recent / 14 AS baseline, reporters
FROM daily d, LATERAL (
    SELECT coalesce(sum(e.submitted), 0) AS recent FROM daily e
    WHERE e.postcode = d.postcode AND d.report_date - e.report_date BETWEEN 1 AND 14
)
WHERE postcode <> 'unknown' AND submitted >= 5 AND 14 * submitted > 3 * recent
  AND report_date - (SELECT min(report_date) FROM daily) >= 14
"""

TOP_LIKED_OPEN_COMPLAINTS = f"""
SELECT postcode,
       row_number() OVER (PARTITION BY postcode ORDER BY likes DESC, created_at, id) AS place,
       id AS complaint_id, likes, created_at
FROM (SELECT *, {POSTCODE} AS postcode, coalesce(total_likes, 0) AS likes FROM complaints)
WHERE deleted_at IS NULL AND lower(type) = 'public' AND {IS_OPEN}
QUALIFY place <= 10
"""

ADMIN_WORKLOAD = """
SELECT *, steps / sum(steps) OVER (PARTITION BY week_start) AS share,
       rank() OVER (PARTITION BY week_start ORDER BY steps DESC) AS workload_rank
FROM (
    SELECT admin_id, date_trunc('week', p.created_at)::DATE AS week_start, a.name AS admin_name,
           count(*) AS steps, count(DISTINCT complaint_id) AS complaints,
           count(DISTINCT p.created_at::DATE) AS active_days,
           count(*) FILTER (lower(status) = 'selesai') AS resolved_steps,
           count(*) FILTER (lower(status) = 'ditolak') AS rejected_steps
    FROM complaint_processes p JOIN admins a ON a.id = p.admin_id GROUP BY ALL
)
"""

USER_SCORECARD = """
SELECT u.id AS user_id, count(c.id) AS complaints,
       count(*) FILTER (lower(status) = 'selesai') AS resolved,
       count(*) FILTER (lower(status) = 'ditolak') AS rejected, count(c.deleted_at) AS deleted,
       coalesce(sum(total_likes), 0)::BIGINT AS likes,
       last(c.id ORDER BY lower(c.id), c.id) AS greatest_complaint_id,
       last(c.id ORDER BY c.created_at, c.id) AS newest_complaint_id
FROM users u LEFT JOIN complaints c ON c.user_id = u.id GROUP BY u.id
"""

CATEGORY_LIKES_MONTHLY = """
WITH monthly AS (
    SELECT date_trunc('month', created_at)::DATE AS created_month,
           coalesce(name, 'unknown') AS category, count(*) AS news_items,
           coalesce(sum(total_likes), 0)::BIGINT AS likes
    FROM news n JOIN categories c ON c.id = n.category_id GROUP BY ALL
)
SELECT m.*, m.likes / nullif(sum(m.likes) OVER (PARTITION BY m.created_month), 0) AS share,
       rank() OVER (PARTITION BY m.created_month ORDER BY m.likes DESC) AS likes_rank,
       m.likes - e.likes AS likes_change
FROM monthly m LEFT JOIN monthly e
  ON e.category = m.category AND e.created_month + INTERVAL 1 MONTH = m.created_month
"""

TOP_NEWS_PER_CATEGORY = """
SELECT coalesce(c.name, 'unknown') AS category,
       row_number() OVER (PARTITION BY category ORDER BY total_likes DESC NULLS LAST, n.id)
           AS place,
       n.id AS news_id, title, total_likes, a.name AS admin_name
FROM news n JOIN categories c ON c.id = n.category_id LEFT JOIN admins a ON a.id = n.admin_id
WHERE n.deleted_at IS NULL QUALIFY place <= 5
"""

STAR_STEP_EXTRACT = f"""
SELECT complaint_process_id, {prefixed_id_sql("complaint_id")} AS complaint_id,
       nullif(f.status, '') AS step_status, f.created_at AS step_at, f.user_id, u.name AS user_name,
       admin_id, a.name AS admin_name, is_super_admin, nullif(v.type, '') AS type_then,
       v.total_likes AS likes_then
FROM ({FACT_STEPS}) f
ASOF LEFT JOIN {newest(per="id, updated_at")} v
  ON v.id = f.complaint_id AND f.created_at >= v.updated_at
LEFT JOIN ({USER_ROWS}) u ON u.id = f.user_id
LEFT JOIN ({ADMIN_ROWS}) a ON a.id = f.admin_id
"""
