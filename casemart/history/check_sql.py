"""DuckDB reference queries that compute the history jobs' expected output from source tables."""

from casemart.functions.check_sql import CLOSED_STATUSES, prefixed_id_sql
from casemart.plans.check_sql import COMPLAINT_FACTS, USER_ROWS

NEWEST_FIRST = "ORDER BY updated_at DESC, change_id DESC"


def newest(condition: str = "true", per: str = "id") -> str:
    return f"""(
        SELECT * FROM complaint_changes WHERE {condition}
        QUALIFY row_number() OVER (PARTITION BY {per} {NEWEST_FIRST}) = 1
    )"""


DIM_COMPLAINTS_HISTORY = f"""
SELECT change_id, {prefixed_id_sql("id")} AS id, nullif(description, '') AS description,
       nullif(address, '') AS address, nullif(type, '') AS type, total_likes,
       created_at, updated_at, deleted_at, updated_at::DATE AS updated_date
FROM {newest(per="id, updated_at::DATE")}
"""

LATE_CHANGE_REPAIR = f"""
SELECT now.updated_at::DATE AS updated_date, count(was.id) AS rows_before,
       count(*) - count(was.id) AS rows_added,
       count(*) FILTER (now.change_id <> was.change_id) AS rows_replaced, count(*) AS rows_after,
       bool_or(now.updated_at::DATE IN (
           SELECT updated_at::DATE FROM complaint_changes WHERE captured_at >= '2024-06-20'
       )) AS touched
FROM {newest(per="id, updated_at::DATE")} now
LEFT JOIN {newest("captured_at < '2024-06-20'", "id, updated_at::DATE")} was
       ON was.id = now.id AND was.updated_at::DATE = now.updated_at::DATE
GROUP BY 1
"""

MISSED_CHANGES_AUDIT = f"""
SELECT updated_date, sum(versions)::BIGINT AS versions, count(*) AS complaints,
       count(*) FILTER (early AND NOT late) AS complete, count(*) FILTER (early AND late) AS stale,
       count(*) FILTER (late AND NOT early) AS missed,
       count(*) FILTER (late AND deleted) AS missed_deletes
FROM (
    SELECT id, updated_at::DATE AS updated_date, count(DISTINCT change_id) AS versions,
           bool_or(hour(updated_at) < 18) AS early, bool_or(hour(updated_at) >= 18) AS late,
           first(deleted_at IS NOT NULL {NEWEST_FIRST}) AS deleted
    FROM complaint_changes GROUP BY 1, 2
)
GROUP BY updated_date
"""

COMPLAINTS_AS_OF = f"""
SELECT id, change_id, user_id, description, type, status, total_likes, updated_at,
       captured_at < '2024-06-01' AS known_then
FROM {newest("updated_at < '2024-06-01'")} WHERE deleted_at IS NULL
"""

COMPLAINT_FACTS_AS_OF = f"""
WITH complaints AS {newest("updated_at < '2024-06-01'")},
complaint_processes AS (
    SELECT * FROM complaint_processes WHERE created_at < '2024-06-01' AND id < ALL (
        SELECT id FROM complaint_processes WHERE least(created_at, updated_at) >= '2024-06-01'
    )
),
users AS (SELECT * FROM users WHERE created_at < '2024-06-01'),
admins AS (SELECT * FROM admins WHERE created_at < '2024-06-01')
SELECT * REPLACE (TIMESTAMP '2024-06-01' AS updated_at) FROM ({COMPLAINT_FACTS})
"""

COMPLAINT_VALIDITY_PERIODS = """
WITH versions AS (
    SELECT DISTINCT id, updated_at, change_id, lower(status) AS status, lower(type) AS type,
           deleted_at IS NOT NULL AS is_deleted
    FROM complaint_changes
), numbered AS (
    SELECT *, row_number() OVER (PARTITION BY id ORDER BY updated_at, change_id) AS place,
           row_number() OVER (
               PARTITION BY id, status, type, is_deleted ORDER BY updated_at, change_id
           ) AS place_in_state
    FROM versions
), runs AS (
    SELECT id, status, type, is_deleted, min(place) AS place, min(updated_at) AS valid_from,
           count(*) AS versions
    FROM numbered GROUP BY id, status, type, is_deleted, place - place_in_state
)
SELECT id, row_number() OVER by_id AS period_no, status, type, is_deleted, valid_from,
       lead(valid_from) OVER by_id AS valid_to, versions, valid_to IS NULL AS is_current
FROM runs WINDOW by_id AS (PARTITION BY id ORDER BY place)
"""

COMPLAINTS_UPSERT = f"""
WITH winners AS (
    SELECT v.* EXCLUDE (change_id, captured_at), if(c.id IS NULL, 'inserted', 'updated') AS action
    FROM {newest()} v LEFT JOIN complaints c ON c.id = v.id
    WHERE c.id IS NULL OR v.updated_at > c.updated_at
)
SELECT * FROM winners
UNION ALL SELECT *, 'kept' FROM complaints WHERE id NOT IN (SELECT id FROM winners)
"""

COMPLAINT_STATE_REFRESH = f"""
SELECT complaint_id, count(*) AS steps, last(id ORDER BY created_at, id) AS latest_step_id,
       last(status ORDER BY created_at, id) AS latest_status,
       max(created_at) FILTER (lower(status) = 'verifikasi') AS verified_at,
       max(created_at) FILTER (lower(status) IN {CLOSED_STATUSES}) AS closed_at,
       CASE WHEN max(updated_at) < '2024-06-20' THEN 'kept'
            WHEN min(updated_at) >= '2024-06-20' THEN 'inserted' ELSE 'updated' END AS action
FROM complaint_processes WHERE complaint_id IS NOT NULL GROUP BY complaint_id
"""

ERASE_DELETED_PERSONAL_DATA = f"""
WITH withdrawn AS (
    SELECT id FROM {newest()}
    WHERE deleted_at IS NOT NULL OR user_id IN (SELECT id FROM users WHERE deleted_at IS NOT NULL)
), versions AS (
    SELECT *, change_id IN (SELECT change_id FROM complaint_changes JOIN withdrawn USING (id))
           AS erased
    FROM ({DIM_COMPLAINTS_HISTORY})
)
SELECT 'dim_users' AS dimension, id AS row_id, updated_at::DATE AS updated_date,
       deleted_at IS NOT NULL AS erased, if(erased, NULL, name) AS name,
       if(erased, NULL, email) AS email, if(erased, NULL, telephone_number) AS telephone_number,
       NULL::VARCHAR AS description, NULL::VARCHAR AS address
FROM ({USER_ROWS})
UNION ALL
SELECT 'dim_complaints_history', change_id, updated_date, erased, NULL, NULL, NULL,
       if(erased, NULL, description), if(erased, NULL, address)
FROM versions
"""
