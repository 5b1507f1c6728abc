"""Default dates and times for jobs. Scheduled runs pass explicit values."""

from datetime import date, datetime, time

RUN_DATE = date(2024, 6, 20)
"""The date loaded by the daily job; incremental merges use its start as their watermark."""

RUN_TIME = time(18)
"""The time of day at which a same-day run reads the operational database."""

SNAPSHOT_TIME = datetime(2024, 6, 23)
"""The timestamp up to which the operational tables are complete."""

AS_OF_TIME = datetime(2024, 6, 1)
"""The timestamp for point-in-time reconstruction of the complaints table."""

CORPUS_START_DATE = date(2024, 4, 17)
"""Replies are drafted only for complaints changed on or after this date."""

TRAINING_END = date(2024, 6, 1)
"""Classifiers are trained on rows created before this date."""

DURATION_TRAINING_END = date(2024, 5, 15)
"""The duration model's training cutoff, set earlier so slow complaints have had time to close."""

FORECAST_START = date(2024, 6, 9)
"""The first day of the volume forecast."""
