"""Column expressions shared by the jobs (all native Spark expressions)."""

from lakeworks.functions.columns import (
    cents, date_key, date_parts, decimal_number, epoch_ms_to_date, epoch_ms_to_hour_of_day,
    epoch_ms_to_hour_start, epoch_ms_to_timestamp, event_flag, is_digits,
    is_weekend, play_id, try_cast, whole_number,
)
