"""DuckDB reference queries that compute each view's expected output from the source tables."""

from casemart.functions.check_sql import (
    CLOSED_AT,
    CLOSED_STATUSES,
    LATEST_STEPS,
    PHONE_VALUE,
    VERIFIED_AT,
    prefixed_id_sql,
)
from casemart.plans import check_sql as plans
from casemart.replies import check_sql as replies
from casemart.staging.check_sql import STAGED_FILE_MANIFEST

RESOLVED_PUBLIC_COMPLAINTS = """
SELECT id, type, status FROM complaints WHERE type ILIKE 'public' AND status ILIKE 'selesai'
"""
CLOSING_STEPS = f"""
SELECT id, complaint_id, status, created_at FROM complaint_processes
WHERE lower(status) IN {CLOSED_STATUSES}
"""
DELETED_COMPLAINTS = (
    "SELECT id, user_id, deleted_at FROM complaints WHERE deleted_at IS NOT NULL"
)
COMPLAINT_COUNT = "SELECT count(*) AS total_complaints FROM complaints"
DELETED_COUNT = "SELECT count(deleted_at) AS sum_deleted FROM complaints"
VISIBILITY_COUNTS = (
    f"SELECT sum_public, sum_private FROM ({plans.counters('complaints')})"
)
LATEST_STATUS = f"SELECT complaint_id, created_at, id, status FROM {LATEST_STEPS}"
LATEST_STATUS_COUNTS = plans.STATUS_COUNTERS
COMPLAINTS_WITH_COUNTERS = f"""
SELECT id AS complaint_id, totals.* FROM complaints, ({plans.counters("complaints")}) totals
"""
MILESTONE_TIMES = f"""
SELECT * FROM (
    SELECT c.id AS complaint_id, {VERIFIED_AT} AS verified_at, {CLOSED_AT} AS closed_at
    FROM (SELECT DISTINCT complaint_id AS id FROM complaint_processes) c
)
WHERE coalesce(verified_at, closed_at) IS NOT NULL
"""
COMPLAINTS_WITH_MILESTONES = f"""
SELECT c.id AS complaint_id, {VERIFIED_AT} AS verified_at, {CLOSED_AT} AS closed_at
FROM complaints c
"""
PROCESS_DAYS = f"""
SELECT complaint_id, closed_at::DATE - verified_at::DATE AS process_days
FROM ({COMPLAINTS_WITH_MILESTONES})
"""
PROCESS_TIMES = f"""
SELECT complaint_id, coalesce(process_days, 0)::DOUBLE AS process_time FROM ({PROCESS_DAYS})
"""
USER_OUTCOME_COUNTS = f"SELECT * EXCLUDE (last_complaints) FROM ({plans.USER_ROLLUPS})"
USER_GREATEST_IDS = f"SELECT user_id, last_complaints FROM ({plans.USER_ROLLUPS})"
USERS_WITH_OUTCOMES = f"""
SELECT id AS user_id, coalesce(user_rejected_complaints, 0) AS user_rejected_complaints,
       coalesce(user_resolved_complaints, 0) AS user_resolved_complaints
FROM users LEFT JOIN ({plans.USER_ROLLUPS}) r ON r.user_id = id
"""
COMPLAINTS_WITH_USER_ROLLUPS = f"""
SELECT user_id, id AS complaint_id, user_rejected_complaints, user_resolved_complaints,
       last_complaints
FROM complaints LEFT JOIN ({plans.USER_ROLLUPS}) USING (user_id)
"""
JOINED_STEPS = plans.FACT_STEPS
FACT_GRAIN = f"SELECT DISTINCT * EXCLUDE (status, created_at) FROM ({plans.FACT_STEPS})"
SORTED_FACTS = (
    f"{plans.UNSTAMPED_COMPLAINT_FACTS} ORDER BY user_id, complaint_process_id"
)

NEWS_WITH_CATEGORY = """
SELECT n.id, name AS category, title, total_likes
FROM news n JOIN categories c ON c.id = category_id
"""
NEWS_WITH_ADMIN = (
    "SELECT admin_id, id, title FROM news WHERE admin_id IN (SELECT id FROM admins)"
)
NEWS_FACT_KEYS = f"SELECT admin_id, id AS news_id FROM ({NEWS_WITH_ADMIN})"
STAMPED_NEWS_KEYS = (
    f"SELECT *, TIMESTAMP '2024-06-20' AS updated_at FROM ({NEWS_FACT_KEYS})"
)
CATEGORY_LIKES = plans.CATEGORY_LIKES
LEAST_LIKED_CATEGORY = f"SELECT COLUMNS('^least_') FROM ({plans.NEWS_TOTALS})"
MOST_LIKED_CATEGORY = f"SELECT COLUMNS('^most_') FROM ({plans.NEWS_TOTALS})"
LAST_CREATED_NEWS = "SELECT max(created_at) AS last_created_news FROM news"
NEWS_TOTALS = plans.NEWS_TOTALS
NEWS_WITH_TOTALS = (
    f"SELECT id AS news_id, totals.* FROM news, ({plans.NEWS_TOTALS}) totals"
)

COMPLAINT_COLUMNS = "SELECT * EXCLUDE (user_id, status) FROM complaints"
UPDATE_DAYS = """
SELECT id, updated_at, updated_at::DATE AS updated_date, updated_date::TIMESTAMP AS day_start
FROM complaint_processes
"""
DAILY_SLICE = f"SELECT * FROM complaint_processes WHERE {plans.RUN_DATE_FILTER}"
WAREHOUSE_IDS = f"SELECT id, {prefixed_id_sql('id')} AS warehouse_id FROM complaints"
LOCAL_PHONES = """
SELECT id, telephone_number FROM users
WHERE telephone_number LIKE '0%' OR telephone_number LIKE '8%'
"""
PHONE_VALUES = f"SELECT *, {PHONE_VALUE} AS value FROM ({LOCAL_PHONES})"

STAGED_NEWS_FACTS = f"""
SELECT * EXCLUDE (updated_at), updated_at::DATE AS file_date FROM ({plans.NEWS_FACTS})
"""
STAGED_USERS = f"SELECT *, updated_at::DATE AS file_date FROM ({plans.USER_ROWS})"
FILE_ROUTES = f"""
SELECT file_path, split_part(destination, '.', 1) AS dataset,
       split_part(destination, '.', 2) AS table_name
FROM ({STAGED_FILE_MANIFEST}) WHERE destination IS NOT NULL
"""
FILE_DATES = f"SELECT file_path, file_date FROM ({STAGED_FILE_MANIFEST})"
FILE_PARTITIONS = f"""
SELECT file_path, strftime(file_date, '%Y-%m-%d') AS day, partition_id
FROM ({STAGED_FILE_MANIFEST}) WHERE partition_id IS NOT NULL
"""
CONFORMED_USERS = plans.USER_ROWS
UNSTAGED_NEWS_FACTS = plans.NEWS_FACTS
UNSTAGED_STEP_DAY = f"""
SELECT *, updated_at::DATE AS updated_date FROM ({plans.DIM_COMPLAINT_PROCESSES})
"""
UNSTAGED_ROW_COUNTS = f"SELECT destination, rows_loaded FROM ({plans.DAILY_LOAD})"
RECENT_COMPLAINT_DAYS = f"""
SELECT *, updated_at::DATE AS updated_date FROM ({plans.COMPLAINT_ROWS})
WHERE updated_at >= '2024-04-17'
"""

RECENT_TEXTS = "SELECT id, description, updated_at FROM complaints WHERE updated_at >= '2024-04-17'"
FIRST_RECENT_TEXTS = f"{RECENT_TEXTS} ORDER BY id LIMIT 1000"
REQUESTED_TEXTS = replies.REQUESTED_TEXTS
REQUEST_GUARDS = f"""
SELECT request_id, complaint IS NOT NULL AS found, if(found, NULL, {replies.NOT_FOUND_MESSAGE}) AS message
FROM ({replies.REQUESTED_TEXTS})
"""
PROMPTS = f"""
SELECT id, {replies.national_prompt("description")} AS prompt,
       {replies.provincial_prompt("description")} AS informal_prompt
FROM complaints WHERE description <> ''
"""
GENERATED_TEXTS = (
    f"SELECT id, sha256(prompt) AS reply, NULL::VARCHAR AS error FROM ({PROMPTS})"
)
QUOTED_TEXTS = (
    f"SELECT id, {replies.to_blockquote('description')} AS markdown FROM complaints"
)
JSON_RESPONSES = f"SELECT request_id, response FROM ({replies.DRAFT_REPLIES})"
