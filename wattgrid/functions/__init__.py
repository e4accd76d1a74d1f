"""Column functions: time labels and payload checks, all built-in Spark expressions."""

from wattgrid.functions.time import (
    coerce_timestamp,
    day_label,
    epoch_to_timestamp,
    interval_start,
    month_start,
    parse_year,
)

__all__ = ["coerce_timestamp", "day_label", "epoch_to_timestamp", "interval_start", "month_start", "parse_year"]
