"""Declared schemas of the operational tables and the feeds."""

from pyspark.sql.types import (
    BooleanType,
    DataType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

TEXT = StringType()
INTEGER = LongType()
FLOAT = DoubleType()
BOOLEAN = BooleanType()
TIMESTAMP = TimestampNTZType()

AUDIT_COLUMNS = {
    "created_at": TIMESTAMP,
    "updated_at": TIMESTAMP,
    "deleted_at": TIMESTAMP,
}
REQUIRED_COLUMNS = ("created_at", "updated_at")


def build_schema(**columns: DataType) -> StructType:
    """Build a schema in which every column is nullable except those in `REQUIRED_COLUMNS`."""
    return StructType(
        [
            StructField(name, dtype, nullable=name not in REQUIRED_COLUMNS)
            for name, dtype in columns.items()
        ]
    )


_COMPLAINT_COLUMNS = {
    "id": TEXT,
    "user_id": INTEGER,
    "description": TEXT,
    "address": TEXT,
    "type": TEXT,
    "status": TEXT,
    "total_likes": INTEGER,
    **AUDIT_COLUMNS,
}
_ACCOUNT_COLUMNS = {
    "id": INTEGER,
    "name": TEXT,
    "email": TEXT,
    "telephone_number": TEXT,
}

OPERATIONAL_SCHEMAS = {
    "complaints": build_schema(**_COMPLAINT_COLUMNS),
    "complaint_processes": build_schema(
        id=INTEGER,
        complaint_id=TEXT,
        admin_id=INTEGER,
        status=TEXT,
        message=TEXT,
        **AUDIT_COLUMNS
    ),
    "users": build_schema(**_ACCOUNT_COLUMNS, **AUDIT_COLUMNS),
    "admins": build_schema(
        **_ACCOUNT_COLUMNS, is_super_admin=IntegerType(), **AUDIT_COLUMNS
    ),
    "news": build_schema(
        id=INTEGER,
        admin_id=INTEGER,
        category_id=INTEGER,
        title=TEXT,
        total_likes=INTEGER,
        **AUDIT_COLUMNS
    ),
    "categories": build_schema(id=INTEGER, name=TEXT),
}
"""The service's database. `id` is unique in each table; `complaint_processes` is the status log."""

FEED_SCHEMAS = {
    "complaint_changes": build_schema(
        change_id=INTEGER, **_COMPLAINT_COLUMNS, captured_at=TIMESTAMP
    ),
    "reply_requests": build_schema(
        request_id=INTEGER, id_complaint=TEXT, requested_at=TIMESTAMP
    ),
    "staged_records": build_schema(
        record_id=INTEGER, file_path=TEXT, is_header=BOOLEAN, raw_text=TEXT
    ),
}
"""Feeds from upstream systems. Changes and requests may be redelivered as exact duplicates."""

SCHEMAS = OPERATIONAL_SCHEMAS | FEED_SCHEMAS
