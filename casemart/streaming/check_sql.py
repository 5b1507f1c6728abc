"""DuckDB reference queries for each streaming job's expected output after reading all input."""

from casemart.functions.check_sql import seconds_between_sql
from casemart.history.check_sql import (
    COMPLAINT_STATE_REFRESH,
    DIM_COMPLAINTS_HISTORY,
    newest,
)
from casemart.plans.check_sql import counters
from casemart.replies.check_sql import DRAFT_REPLIES
from casemart.staging.check_sql import STAGED_FILE_MANIFEST, STAGED_REJECTS

STREAM_COMPLAINT_STATE = f"""
SELECT s.complaint_id, steps, latest_status, p.created_at AS latest_at,
       coalesce(closed_at::DATE - verified_at::DATE, 0)::DOUBLE AS process_time
FROM ({COMPLAINT_STATE_REFRESH}) s JOIN complaint_processes p ON p.id = s.latest_step_id
"""

STREAM_HOURLY_STEPS = """
SELECT date_trunc('hour', created_at) AS hour_start, coalesce(lower(status), 'unknown') AS status,
       count(*) AS steps, count(deleted_at) AS deleted_steps, max(created_at) AS last_step_at
FROM complaint_processes GROUP BY 1, 2
"""

STREAM_STATUS_COUNTERS = counters(newest())

STREAM_DIM_COMPLAINTS = DIM_COMPLAINTS_HISTORY

STREAM_CHANGE_LOG = f"""
SELECT DISTINCT change_id, id, status, updated_at, captured_at,
       {seconds_between_sql("updated_at", "captured_at")} AS lag_seconds,
       captured_at::DATE > updated_at::DATE AS after_day_end
FROM complaint_changes
"""

STREAM_VERIFICATION_DEADLINE = """
SELECT c.id AS complaint_id, p.id AS step_id, p.created_at AS checked_at,
       CASE WHEN p.id IS NOT NULL THEN 'met'
            WHEN c.created_at + INTERVAL 48 HOUR < '2024-06-23' THEN 'missed'
            ELSE 'waiting' END AS verdict
FROM complaints c LEFT JOIN complaint_processes p
  ON p.complaint_id = c.id AND lower(p.status) IN ('verifikasi', 'ditolak')
 AND p.created_at BETWEEN c.created_at AND c.created_at + INTERVAL 48 HOUR
QUALIFY row_number() OVER (PARTITION BY c.id ORDER BY p.created_at, p.id) = 1
"""

STREAM_DRAFT_REPLIES = (
    f"SELECT request_id, id_complaint, complaint, reply FROM ({DRAFT_REPLIES})"
)

STREAM_STAGED_INTAKE = f"""
SELECT file_path, destination, data_records - faulty - unrouted AS appended,
       faulty AS quarantined, unrouted AS ignored
FROM (
    SELECT *, if(destination IS NULL OR file_date IS NULL, data_records, 0) AS unrouted,
           (SELECT count(*) FROM ({STAGED_REJECTS}) r WHERE r.file_path = m.file_path) AS faulty
    FROM ({STAGED_FILE_MANIFEST}) m
)
WHERE data_records > 0
"""
