"""The service's labels and the expressions that normalise them from raw columns.

Label comparisons are case-insensitive, matching the operational database.
Whitespace is never trimmed, and ids are always compared exactly.
"""

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, isnotnull, lit, lower, substring, when

from casemart.functions.columns import ColumnOrName
from casemart.functions.text import ensure_prefix

# Complaint statuses as stored by the service, lowercased and in workflow order.
PENDING = "pending"
VERIFICATION = "verifikasi"
IN_PROGRESS = "on progress"
RESOLVED = "selesai"
REJECTED = "ditolak"

OPEN_STATUSES = (PENDING, VERIFICATION, IN_PROGRESS)
CLOSED_STATUSES = (RESOLVED, REJECTED)
STATUSES = OPEN_STATUSES + CLOSED_STATUSES
RESPONSE_STATUSES = (VERIFICATION, IN_PROGRESS, *CLOSED_STATUSES)

# Complaint visibility.
PUBLIC = "public"
PRIVATE = "private"

# Prefix of every complaint id in the warehouse.
ID_PREFIX = "C-"

UNKNOWN = "unknown"
OTHER = "other"


def has_status(*labels: str, column: ColumnOrName = "status") -> Column:
    return lower(column).isin(*labels)


def has_type(label: str) -> Column:
    return lower("type") == label


def is_open(column: ColumnOrName = "status") -> Column:
    """Check whether the status is neither resolved nor rejected. Null counts as open."""
    return ~coalesce(has_status(*CLOSED_STATUSES, column=column), lit(False))


def is_deleted() -> Column:
    """Check whether a row is soft-deleted (`deleted_at` is set). Rows are never hard-deleted."""
    return isnotnull("deleted_at")


def status_label(column: ColumnOrName = "status") -> Column:
    """Return the lowercased status, or 'unknown' for null."""
    return coalesce(lower(column), lit(UNKNOWN))


def known_status(column: ColumnOrName = "status") -> Column:
    """Return the lowercased status if it is in `STATUSES`, otherwise 'other'."""
    return when(has_status(*STATUSES, column=column), lower(column)).otherwise(OTHER)


def visibility() -> Column:
    """Normalise the `type` column to 'public', 'private' or 'other'."""
    label = lower("type")
    return when(label.isin(PUBLIC, PRIVATE), label).otherwise(OTHER)


def postcode() -> Column:
    """Return the five-digit postcode at the end of the address, or 'unknown'."""
    suffix = substring("address", -5, 5)
    return when(suffix.rlike(r"\A[0-9]{5}\z"), suffix).otherwise(UNKNOWN)


def warehouse_id(source_id: ColumnOrName) -> Column:
    """Convert a source complaint id to the prefixed warehouse format."""
    return ensure_prefix(source_id, ID_PREFIX)
