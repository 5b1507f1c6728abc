"""Expected results of the reply jobs with their stub models, as DuckDB SQL over the source tables."""

from casemart.functions.check_sql import (
    IS_OPEN,
    STATUSES,
    prefixed_id_sql,
    seconds_between_sql,
)
from casemart.history.check_sql import DIM_COMPLAINTS_HISTORY, newest

NOT_FOUND_MESSAGE = "'Complaint ID not found in the dataset.'"


def national_prompt(text: str) -> str:
    return f"""('You handle public complaints nationwide.' || chr(10) || {text}
        || chr(10) || 'How would you answer the reporter?')"""


def provincial_prompt(text: str) -> str:
    return f"""('You handle public complaints for one province.' || chr(10) || {text}
        || chr(10) || 'Suggest an informal answer, not a letter.')"""


def to_blockquote(text: str) -> str:
    """Build SQL that prefixes each line with `> `, adding no marker after a trailing newline."""
    quoted = rf"'> ' || regexp_replace(replace({text}, '•', '  *'), '\r\n|\r|\n', '\0> ', 'g')"
    return rf"if(regexp_matches({text}, '(^|[\r\n])$'), left({quoted}, -2), {quoted})"


LATEST_BY_WAREHOUSE_ID = f"""(
    SELECT * REPLACE ({prefixed_id_sql("id")} AS id) FROM {newest(per=prefixed_id_sql("id"))}
)"""

REQUESTED_TEXTS = f"""
SELECT DISTINCT request_id, id_complaint, nullif(description, '') AS complaint
FROM reply_requests LEFT JOIN {LATEST_BY_WAREHOUSE_ID}
  ON id = id_complaint AND updated_at >= '2024-04-17'
"""

DRAFT_REPLIES = f"""
SELECT *, {national_prompt("complaint")} AS prompt, coalesce(sha256(prompt), {NOT_FOUND_MESSAGE}) AS reply,
       json_object('hasil', reply, 'complaint', complaint)::VARCHAR AS response
FROM ({REQUESTED_TEXTS})
"""

DRAFT_INFORMAL_REPLIES = f"""
SELECT request_id, complaint IS NOT NULL AS found,
       coalesce({provincial_prompt("complaint")}, {NOT_FOUND_MESSAGE}) AS reply,
       {to_blockquote("reply")} AS markdown
FROM ({REQUESTED_TEXTS})
"""

OPEN_PROMPTS = f"""
SELECT id AS complaint_id, {national_prompt("description")} AS prompt
FROM complaints WHERE deleted_at IS NULL AND description <> '' AND {IS_OPEN}
"""

DRAFT_OPEN_REPLIES = f"""
SELECT complaint_id, sha256(prompt) AS reply, false AS failed, NULL::VARCHAR AS error
FROM ({OPEN_PROMPTS})
"""

DRAFT_OPEN_REPLIES_RESUME = f"""
SELECT complaint_id, if(size > 300, NULL, sha256(prompt)) AS reply, size > 300 AS failed,
       if(failed, format('ValueError: The prompt has {{}} characters, over 300', size), NULL)
           AS error
FROM (SELECT *, length(prompt) AS size FROM ({OPEN_PROMPTS}))
"""

REPLY_CORPUS_SCAN = f"""
SELECT change_id, id, description, updated_date
FROM ({DIM_COMPLAINTS_HISTORY}) WHERE updated_date >= '2024-04-17'
"""

REPLY_CORPUS_PREVIEW = f"""
SELECT row_number() OVER (ORDER BY id, updated_at, change_id) AS row_no, id, updated_at, description
FROM ({DIM_COMPLAINTS_HISTORY}) WHERE updated_date >= '2024-04-17'
QUALIFY row_no <= 1000
"""

STALE_REPLY_REQUESTS = f"""
SELECT request_id, id_complaint, seen.change_id AS seen_change_id,
       latest.change_id AS newest_change_id,
       seen.description IS DISTINCT FROM latest.description AS is_stale
FROM (SELECT DISTINCT * FROM reply_requests)
ASOF JOIN (
    SELECT * REPLACE ({prefixed_id_sql("id")} AS id) FROM {newest(per=prefixed_id_sql("id") + ", updated_at")}
) seen ON seen.id = id_complaint AND requested_at >= seen.updated_at
JOIN {LATEST_BY_WAREHOUSE_ID} latest ON latest.id = id_complaint
"""

REPLY_REQUEST_OUTCOMES = f"""
WITH known AS {LATEST_BY_WAREHOUSE_ID}, outcomes AS (
    SELECT requested_at::DATE AS request_date, CASE
        WHEN updated_at < '2024-04-17' THEN 'too_old'
        WHEN description <> '' THEN 'found'
        WHEN id IS NOT NULL THEN 'no_text'
        WHEN coalesce(form, '') = '' THEN 'blank'
        WHEN form IN (SELECT lower(id) FROM known) THEN 'mistyped'
        WHEN 'c-' || form IN (SELECT lower(id) FROM known) THEN 'mistyped'
        ELSE 'unknown' END AS outcome
    FROM (SELECT DISTINCT *, lower(trim(id_complaint, ' ')) AS form FROM reply_requests)
    LEFT JOIN known ON id = id_complaint
)
SELECT request_date, outcome, count(*) AS requests,
       count(*) / sum(count(*)) OVER (PARTITION BY request_date) AS share
FROM outcomes GROUP BY request_date, outcome
"""

REPLY_FOLLOW_UPS = f"""
SELECT date_trunc('week', requested_at)::DATE AS week_start,
       CASE WHEN lower(status) IN {STATUSES} THEN lower(status) WHEN id IS NOT NULL THEN 'other'
            WHEN id_complaint IN (
                SELECT {prefixed_id_sql("id")}
                FROM (SELECT id FROM complaints UNION SELECT id FROM complaint_changes)
            ) THEN 'none' ELSE 'unknown_id' END AS next_status,
       count(*) AS requests, count(*) FILTER (hours <= 24) AS within_a_day, avg(hours) AS mean_hours
FROM (
    SELECT *, {seconds_between_sql("requested_at", "created_at")} / 3600 AS hours
    FROM (SELECT DISTINCT * FROM reply_requests)
    ASOF LEFT JOIN (
        SELECT {prefixed_id_sql("complaint_id")} AS named, created_at, id, status FROM complaint_processes
        QUALIFY row_number() OVER (PARTITION BY named, created_at ORDER BY id) = 1
    ) ON named = id_complaint AND requested_at <= created_at
)
GROUP BY ALL
"""
