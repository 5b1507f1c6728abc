"""DuckDB reference queries that compute the daily job's expected output from the source tables."""

from casemart.functions.check_sql import (
    LATEST_STEPS,
    PHONE_VALUE,
    PROCESS_DAYS,
    prefixed_id_sql,
)

AUDIT_COLUMNS = "created_at, updated_at, deleted_at"
RUN_DATE_FILTER = "updated_at::DATE = DATE '2024-06-20'"

STATUS_COUNTERS = f"""
SELECT count(*) FILTER (lower(status) = 'verifikasi') AS sum_verification,
       count(*) FILTER (lower(status) = 'on progress') AS sum_onprogress,
       count(*) FILTER (lower(status) = 'selesai') AS sum_resolved,
       count(*) FILTER (lower(status) = 'ditolak') AS sum_rejected
FROM {LATEST_STEPS}
"""


def counters(complaints: str) -> str:
    return f"""
    SELECT total_complaints, statuses.*, sum_deleted, sum_public, sum_private
    FROM (
        SELECT count(*) AS total_complaints, count(deleted_at) AS sum_deleted,
               count(*) FILTER (lower(type) = 'public') AS sum_public,
               count(*) FILTER (lower(type) = 'private') AS sum_private
        FROM {complaints}
    ) POSITIONAL JOIN ({STATUS_COUNTERS}) statuses
    """


USER_ROLLUPS = """
SELECT user_id,
       count(*) FILTER (lower(status) = 'ditolak') AS user_rejected_complaints,
       count(*) FILTER (lower(status) = 'selesai') AS user_resolved_complaints,
       last(id ORDER BY lower(id), id) AS last_complaints
FROM complaints GROUP BY user_id
"""

FACT_STEPS = """
SELECT c.user_id, p.complaint_id, p.id AS complaint_process_id, p.admin_id, p.status, p.created_at
FROM complaint_processes p JOIN complaints c ON c.id = p.complaint_id
WHERE c.user_id IN (SELECT id FROM users) AND p.admin_id IN (SELECT id FROM admins)
"""

UNSTAMPED_COMPLAINT_FACTS = f"""
SELECT user_id, {prefixed_id_sql("complaint_id")} AS complaint_id, complaint_process_id, admin_id,
       totals.*, coalesce({PROCESS_DAYS}, 0)::DOUBLE AS process_time,
       user_rejected_complaints, user_resolved_complaints, last_complaints
FROM ({FACT_STEPS}) JOIN ({USER_ROLLUPS}) USING (user_id)
JOIN (SELECT id FROM complaints) c ON c.id = complaint_id, ({counters("complaints")}) totals
"""

COMPLAINT_FACTS = f"""
SELECT * REPLACE (nullif(last_complaints, '') AS last_complaints),
       TIMESTAMP '2024-06-20' AS updated_at
FROM ({UNSTAMPED_COMPLAINT_FACTS})
"""

CATEGORY_LIKES = """
SELECT c.name AS category, sum(n.total_likes)::BIGINT AS likes
FROM news n JOIN categories c ON c.id = n.category_id GROUP BY ALL
"""

NEWS_TOTALS = f"""
SELECT ranked[1].category AS least_followed_category,
       ranked[1].likes AS least_followed_category_likes,
       ranked[-1].category AS most_followed_category,
       ranked[-1].likes AS most_followed_category_likes,
       (SELECT max(created_at) FROM news) AS last_created_news
FROM (
    SELECT list(t ORDER BY likes NULLS FIRST, category NULLS FIRST) AS ranked
    FROM ({CATEGORY_LIKES}) t
)
WHERE ranked IS NOT NULL
"""

NEWS_FACTS = f"""
SELECT admin_id, id AS news_id,
       totals.* REPLACE (nullif(least_followed_category, '') AS least_followed_category,
                         nullif(most_followed_category, '') AS most_followed_category),
       TIMESTAMP '2024-06-20' AS updated_at
FROM news, ({NEWS_TOTALS}) totals
WHERE admin_id IN (SELECT id FROM admins)
"""

COMPLAINT_ROWS = f"""
SELECT {prefixed_id_sql("id")} AS id, nullif(description, '') AS description,
       nullif(address, '') AS address, nullif(type, '') AS type, total_likes, {AUDIT_COLUMNS}
FROM complaints
"""

STEP_ROWS = f"""
SELECT id, {prefixed_id_sql("complaint_id")} AS complaint_id, nullif(status, '') AS status,
       nullif(message, '') AS message, {AUDIT_COLUMNS}
FROM complaint_processes
"""

USER_ROWS = f"""
SELECT id, nullif(name, '') AS name, nullif(email, '') AS email,
       {PHONE_VALUE} AS telephone_number, {AUDIT_COLUMNS}
FROM users WHERE {PHONE_VALUE} IS NOT NULL
"""

ADMIN_ROWS = f"""
SELECT id, nullif(name, '') AS name, nullif(email, '') AS email,
       {PHONE_VALUE} AS telephone_number, is_super_admin <> 0 AS is_super_admin, {AUDIT_COLUMNS}
FROM admins WHERE {PHONE_VALUE} IS NOT NULL
"""

NEWS_ROWS = f"""
SELECT n.id, nullif(c.name, '') AS category, nullif(title, '') AS title, total_likes, {AUDIT_COLUMNS}
FROM news n JOIN categories c ON c.id = n.category_id
"""

DIM_COMPLAINTS = f"SELECT * FROM ({COMPLAINT_ROWS}) WHERE {RUN_DATE_FILTER}"
DIM_COMPLAINT_PROCESSES = f"SELECT * FROM ({STEP_ROWS}) WHERE {RUN_DATE_FILTER}"
DIM_USERS = f"SELECT * FROM ({USER_ROWS}) WHERE {RUN_DATE_FILTER}"
DIM_ADMINS = f"SELECT * FROM ({ADMIN_ROWS}) WHERE {RUN_DATE_FILTER}"
DIM_NEWS = f"SELECT * FROM ({NEWS_ROWS}) WHERE {RUN_DATE_FILTER}"

DIMENSION_ROWS = f"""
SELECT 'complaints' AS name, updated_at, deleted_at FROM ({COMPLAINT_ROWS})
UNION ALL SELECT 'complaint_processes', updated_at, deleted_at FROM ({STEP_ROWS})
UNION ALL SELECT 'users', updated_at, deleted_at FROM ({USER_ROWS})
UNION ALL SELECT 'admins', updated_at, deleted_at FROM ({ADMIN_ROWS})
UNION ALL SELECT 'news', updated_at, deleted_at FROM ({NEWS_ROWS})
"""

FACT_ROWS = f"""
SELECT 'complaint_facts' AS name FROM ({FACT_STEPS})
UNION ALL SELECT 'news_facts' FROM ({NEWS_FACTS})
"""

DAILY_LOAD = f"""
WITH stored AS (
    SELECT name, TIMESTAMP '2024-06-20' AS updated_at FROM ({FACT_ROWS})
    UNION ALL SELECT name, updated_at FROM ({DIMENSION_ROWS}) WHERE {RUN_DATE_FILTER}
)
SELECT if(ends_with(name, 'facts'), 'facts.', 'dim_tables.dim_') || name AS destination,
       '2024-06-20/' || name || '_2024-06-20.csv' AS staged_file,
       if(ends_with(name, 'facts'), NULL, '20240620') AS partition_id,
       count(updated_at) AS rows_loaded, max(updated_at) AS newest_update
FROM unnest(['complaint_facts', 'news_facts', 'complaints', 'admins', 'users',
             'complaint_processes', 'news']) names(name)
LEFT JOIN stored USING (name)
GROUP BY name
"""


def inventory(last_day: str) -> str:
    return f"""
    SELECT 'facts.' || name AS destination, DATE '{last_day}' AS stored_day, count(*) AS row_count
    FROM ({FACT_ROWS}) GROUP BY ALL
    UNION ALL
    SELECT 'dim_tables.dim_' || name, updated_at::DATE, count(*)
    FROM ({DIMENSION_ROWS})
    WHERE updated_at::DATE BETWEEN DATE '2024-06-20' AND DATE '{last_day}' GROUP BY ALL
    """


def catch_up(first_day: str, last_day: str, was_finished: str) -> str:
    return f"""
    WITH loads AS (
        SELECT 'facts.' AS prefix, unnest(['complaint_facts', 'news_facts']) AS name,
               DATE '{last_day}' AS load_date
        UNION ALL
        SELECT 'dim_tables.dim_',
               unnest(['complaints', 'admins', 'users', 'complaint_processes', 'news']), day::DATE
        FROM generate_series(DATE '{first_day}', DATE '{last_day}', INTERVAL 1 DAY) days(day)
    ), stored AS (
        SELECT name, DATE '{last_day}' AS load_date FROM ({FACT_ROWS})
        UNION ALL SELECT name, updated_at::DATE FROM ({DIMENSION_ROWS})
    )
    SELECT prefix || name AS destination, load_date, if({was_finished}, 'kept', 'loaded') AS action,
           count(stored.name) AS row_count
    FROM loads LEFT JOIN stored USING (name, load_date) GROUP BY ALL
    """


DAILY_CATCH_UP = catch_up("2024-06-20", "2024-06-20", was_finished="false")
DAILY_LOAD_RESUME = inventory("2024-06-22")

DIMENSION_BACKFILL = f"""
WITH source AS (
    SELECT name, updated_at::DATE AS updated_date, count(*) AS source_rows
    FROM (
        SELECT 'complaints' AS name, updated_at FROM complaints
        UNION ALL SELECT 'complaint_processes', updated_at FROM complaint_processes
        UNION ALL SELECT 'users', updated_at FROM users
        UNION ALL SELECT 'admins', updated_at FROM admins
        UNION ALL SELECT 'news', updated_at FROM news
    ) GROUP BY ALL
), stored AS (
    SELECT name, updated_at::DATE AS updated_date, count(*) AS loaded, count(deleted_at) AS deleted
    FROM ({DIMENSION_ROWS}) GROUP BY ALL
)
SELECT 'dim_' || name AS dimension, updated_date, source_rows, coalesce(loaded, 0) AS rows_loaded,
       source_rows - rows_loaded AS rows_dropped, coalesce(deleted, 0) AS soft_deleted
FROM source LEFT JOIN stored USING (name, updated_date)
"""
