"""Expected results of the data quality jobs, as DuckDB SQL over the source tables."""

from casemart.functions.check_sql import LATEST_STEPS, PHONE_VALUE, seconds_between_sql
from casemart.history.check_sql import newest
from casemart.plans.check_sql import FACT_STEPS

PHONE_REJECTS = f"""
SELECT source_table, id, telephone_number, updated_at::DATE AS updated_date,
       CASE WHEN coalesce(telephone_number, '') = '' THEN 'missing'
            WHEN NOT regexp_matches(telephone_number, '^[08]') THEN 'prefix'
            WHEN regexp_matches(telephone_number, '[^0-9]') THEN 'not_digits'
            ELSE 'overflow' END AS reason
FROM (
    SELECT 'users' AS source_table, * FROM users
    UNION ALL BY NAME SELECT 'admins' AS source_table, * FROM admins
)
WHERE {PHONE_VALUE} IS NULL
"""

FACT_DROPPED_ROWS = """
SELECT * FROM (
    SELECT 'complaint_processes' AS source_table, p.id::VARCHAR AS row_id,
           CASE WHEN c.id IS NULL THEN 'no_complaint' WHEN u.id IS NULL THEN 'no_user'
                WHEN a.id IS NULL THEN 'no_admin' END AS reason
    FROM complaint_processes p LEFT JOIN complaints c ON c.id = p.complaint_id
    LEFT JOIN users u ON u.id = c.user_id LEFT JOIN admins a ON a.id = p.admin_id
    UNION ALL
    SELECT 'complaints', c.id,
           CASE WHEN count(u.id) = 0 THEN 'no_user' WHEN count(p.id) = 0 THEN 'no_steps'
                WHEN count(a.id) = 0 THEN 'no_admin' END
    FROM complaints c LEFT JOIN users u ON u.id = c.user_id
    LEFT JOIN complaint_processes p ON p.complaint_id = c.id LEFT JOIN admins a ON a.id = p.admin_id
    GROUP BY c.id
    UNION ALL
    SELECT 'news', n.id::VARCHAR, 'no_admin' FROM news n ANTI JOIN admins a ON a.id = n.admin_id
)
WHERE reason IS NOT NULL
"""

FACT_DIMENSION_GAPS = f"""
WITH facts AS ({FACT_STEPS})
SELECT dimension, account_id, count(*) AS fact_rows, count(DISTINCT complaint_id) AS complaints,
       max(created_at) AS last_step_at
FROM (
    SELECT 'dim_users' AS dimension, user_id AS account_id, * FROM facts
    WHERE user_id IN (SELECT id FROM users WHERE {PHONE_VALUE} IS NULL)
    UNION ALL
    SELECT 'dim_admins', admin_id, * FROM facts
    WHERE admin_id IN (SELECT id FROM admins WHERE {PHONE_VALUE} IS NULL)
)
GROUP BY ALL
"""

STATUS_MISMATCHES = f"""
SELECT c.id AS complaint_id, c.status AS complaint_status, s.status AS log_status,
       s.id AS step_id, s.created_at AS step_at, s.created_at > c.updated_at AS log_is_newer
FROM complaints c JOIN {LATEST_STEPS} s ON s.complaint_id = c.id
WHERE lower(c.status) IS DISTINCT FROM lower(s.status)
"""

FEED_RECONCILIATION = f"""
SELECT coalesce(c.id, v.id) AS id,
       CASE WHEN v.id IS NULL THEN 'missing_in_feed' WHEN c.id IS NULL THEN 'missing_in_source'
            WHEN v.updated_at < c.updated_at THEN 'feed_behind'
            WHEN v.updated_at > c.updated_at THEN 'feed_ahead' ELSE 'values_differ' END AS finding,
       c.updated_at AS source_updated_at, v.updated_at AS feed_updated_at
FROM complaints c
FULL JOIN (
    SELECT * EXCLUDE (change_id, captured_at) FROM {newest("updated_at < '2024-06-23'")}
) v ON v.id = c.id
WHERE c IS DISTINCT FROM v
"""

TIMESTAMP_ANOMALIES = f"""
WITH audited AS (
    SELECT 'complaints' AS source_table, id, created_at, updated_at, deleted_at FROM complaints
    UNION ALL SELECT 'users', id::VARCHAR, created_at, updated_at, deleted_at FROM users
    UNION ALL SELECT 'admins', id::VARCHAR, created_at, updated_at, deleted_at FROM admins
    UNION ALL SELECT 'news', id::VARCHAR, created_at, updated_at, deleted_at FROM news
    UNION ALL SELECT 'complaint_processes', id::VARCHAR, created_at, updated_at, deleted_at
    FROM complaint_processes
)
SELECT * FROM (
    SELECT source_table, id AS row_id, 'updated_before_created' AS anomaly,
           {seconds_between_sql("updated_at", "created_at")} AS gap_seconds
    FROM audited
    UNION ALL
    SELECT source_table, id, 'deleted_before_created', {seconds_between_sql("deleted_at", "created_at")}
    FROM audited
    UNION ALL
    SELECT 'complaint_processes', p.id::VARCHAR, 'step_before_complaint',
           {seconds_between_sql("p.created_at", "c.created_at")}
    FROM complaint_processes p JOIN complaints c ON c.id = p.complaint_id
)
WHERE gap_seconds > 0
"""

REPEAT_SUBMISSIONS = f"""
SELECT id AS complaint_id, lag(id) OVER same AS previous_id, user_id,
       {seconds_between_sql("lag(created_at) OVER same", "created_at")} AS gap_seconds
FROM complaints WHERE user_id IS NOT NULL AND trim(description, ' ') <> ''
WINDOW same AS (PARTITION BY user_id, lower(trim(description, ' ')) ORDER BY created_at, id)
QUALIFY gap_seconds <= 86400
"""

ID_PREFIX_COLLISIONS = """
SELECT p.id AS warehouse_id, b.id AS bare_id,
       (SELECT count(*) FROM complaint_processes WHERE complaint_id = p.id) AS prefixed_steps,
       (SELECT count(*) FROM complaint_processes WHERE complaint_id = b.id) AS bare_steps,
       coalesce(p.user_id = b.user_id, false) AS same_user
FROM complaints p JOIN complaints b ON p.id = 'C-' || b.id
WHERE NOT starts_with(b.id, 'C-')
"""


def profile(table: str) -> str:
    return f"""
    SELECT '{table}' AS source_table, column_name, (SELECT count(*) FROM {table}) AS row_count,
           (SELECT count(*) FROM {table}) - count(cell) AS null_count,
           count(DISTINCT cell) AS distinct_count,
           if(column_type = 'VARCHAR', count(*) FILTER (cell = ''), NULL) AS empty_count,
           if(column_type = 'VARCHAR', max(length(cell)), NULL) AS max_length
    FROM (DESCRIBE {table})
    LEFT JOIN (
        UNPIVOT (SELECT COLUMNS(*)::VARCHAR FROM {table}) ON COLUMNS(*)
        INTO NAME column_name VALUE cell
    ) USING (column_name)
    GROUP BY column_name, column_type
    """


SOURCE_PROFILE = " UNION ALL ".join(
    map(
        profile,
        ("complaints", "complaint_processes", "users", "admins", "news", "categories"),
    )
)
