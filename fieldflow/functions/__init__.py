"""Column functions: calendar buckets and their partition labels."""

from fieldflow.functions.buckets import (
    DEFAULT_TZ,
    bucket_labels,
    calendar_bounds,
    days_from_cron,
    local_date,
    ten_day_bounds,
    with_bucket_labels,
)

__all__ = [
    "DEFAULT_TZ",
    "bucket_labels",
    "calendar_bounds",
    "days_from_cron",
    "local_date",
    "ten_day_bounds",
    "with_bucket_labels",
]
