"""DuckDB SQL equivalents of the column expressions, shared by the `check_sql` modules.

Each package's `check_sql` defines the expected output of its jobs as simple reference queries,
which are not optimised for scale and share no code with the jobs. The tests compare the two.
"""

CLOSED_STATUSES = "('selesai', 'ditolak')"
OPEN_STATUSES = "('pending', 'verifikasi', 'on progress')"
RESPONSE_STATUSES = "('verifikasi', 'on progress', 'selesai', 'ditolak')"
STATUSES = "('pending', 'verifikasi', 'on progress', 'selesai', 'ditolak')"

IS_OPEN = f"coalesce(lower(status), '') NOT IN {CLOSED_STATUSES}"
VISIBILITY = (
    "CASE WHEN lower(type) IN ('public', 'private') THEN lower(type) ELSE 'other' END"
)
POSTCODE = """CASE WHEN regexp_full_match(right(address, 5), '[0-9]{5}')
    THEN right(address, 5) ELSE 'unknown' END"""
PHONE_VALUE = """CASE WHEN regexp_full_match(telephone_number, '[08][0-9]*')
    THEN TRY_CAST(telephone_number AS BIGINT) END"""

LATEST_STEPS = """(
    SELECT * FROM complaint_processes
    QUALIFY row_number() OVER (PARTITION BY complaint_id ORDER BY created_at DESC, id DESC) = 1
)"""


def prefixed_id_sql(column: str) -> str:
    return (
        f"CASE WHEN starts_with({column}, 'C-') THEN {column} ELSE 'C-' || {column} END"
    )


def seconds_between_sql(start: str, end: str) -> str:
    return f"((epoch_us({end}) - epoch_us({start})) / 1e6)"


def step_time_sql(aggregate: str, statuses: str) -> str:
    """Build a subquery for the first or last time the complaint aliased `c` entered `statuses`."""
    return f"""(SELECT {aggregate}(s.created_at) FROM complaint_processes s
        WHERE s.complaint_id = c.id AND lower(s.status) IN {statuses})"""


VERIFIED_AT = step_time_sql("max", "('verifikasi')")
CLOSED_AT = step_time_sql("max", CLOSED_STATUSES)
PROCESS_DAYS = f"({CLOSED_AT}::DATE - {VERIFIED_AT}::DATE)"
