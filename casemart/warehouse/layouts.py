"""Schema definitions for the warehouse's two fact tables and five dimension tables."""

from dataclasses import dataclass, field

from pyspark.sql.types import StructType

from casemart.sources.schemas import (
    AUDIT_COLUMNS,
    BOOLEAN,
    FLOAT,
    INTEGER,
    TEXT,
    TIMESTAMP,
    build_schema,
)


@dataclass(frozen=True)
class TableLayout:
    """Definition of a warehouse table. `name` is also the prefix of its staged file names.

    A fact table holds only the latest snapshot. A dimension is a change log partitioned by the
    date of `updated_at`.
    """

    name: str
    schema: StructType = field(compare=False, repr=False)
    is_fact: bool = False

    @property
    def dataset(self) -> str:
        return "facts" if self.is_fact else "dim_tables"

    @property
    def table(self) -> str:
        return self.name if self.is_fact else f"dim_{self.name}"

    @property
    def destination(self) -> str:
        return f"{self.dataset}.{self.table}"

    @property
    def staged_schema(self) -> StructType:
        """Schema of the staged files. Facts omit `updated_at`, which is set from the file date on load."""
        if not self.is_fact:
            return self.schema
        return StructType(
            [column for column in self.schema if column.name != "updated_at"]
        )


# The dashboard and the staged files depend on these column names and their order.
COMPLAINT_FACTS = TableLayout(
    "complaint_facts",
    build_schema(
        user_id=INTEGER,
        complaint_id=TEXT,
        complaint_process_id=INTEGER,
        admin_id=INTEGER,
        total_complaints=INTEGER,
        sum_verification=INTEGER,
        sum_onprogress=INTEGER,
        sum_resolved=INTEGER,
        sum_rejected=INTEGER,
        sum_deleted=INTEGER,
        sum_public=INTEGER,
        sum_private=INTEGER,
        process_time=FLOAT,
        user_rejected_complaints=INTEGER,
        user_resolved_complaints=INTEGER,
        last_complaints=TEXT,
        updated_at=TIMESTAMP,
    ),
    is_fact=True,
)
NEWS_FACTS = TableLayout(
    "news_facts",
    build_schema(
        admin_id=INTEGER,
        news_id=INTEGER,
        least_followed_category=TEXT,
        least_followed_category_likes=INTEGER,
        most_followed_category=TEXT,
        most_followed_category_likes=INTEGER,
        last_created_news=TIMESTAMP,
        updated_at=TIMESTAMP,
    ),
    is_fact=True,
)
DIM_COMPLAINTS = TableLayout(
    "complaints",
    build_schema(
        id=TEXT,
        description=TEXT,
        address=TEXT,
        type=TEXT,
        total_likes=INTEGER,
        **AUDIT_COLUMNS,
    ),
)
DIM_ADMINS = TableLayout(
    "admins",
    build_schema(
        id=INTEGER,
        name=TEXT,
        email=TEXT,
        telephone_number=INTEGER,
        is_super_admin=BOOLEAN,
        **AUDIT_COLUMNS,
    ),
)
DIM_USERS = TableLayout(
    "users",
    build_schema(
        id=INTEGER, name=TEXT, email=TEXT, telephone_number=INTEGER, **AUDIT_COLUMNS
    ),
)
DIM_STEPS = TableLayout(
    "complaint_processes",
    build_schema(
        id=INTEGER, complaint_id=TEXT, status=TEXT, message=TEXT, **AUDIT_COLUMNS
    ),
)
DIM_NEWS = TableLayout(
    "news",
    build_schema(
        id=INTEGER, category=TEXT, title=TEXT, total_likes=INTEGER, **AUDIT_COLUMNS
    ),
)

FACTS = (COMPLAINT_FACTS, NEWS_FACTS)
DIMENSIONS = (DIM_COMPLAINTS, DIM_ADMINS, DIM_USERS, DIM_STEPS, DIM_NEWS)

LAYOUTS = FACTS + DIMENSIONS
"""File name prefixes are matched in this order, so `news_facts` must come before `news`."""
