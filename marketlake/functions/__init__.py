"""Column expressions shared by the operators; all are Spark built-ins."""

from .dates import as_date, as_timestamp_ntz, days_before, local_date
from .labels import labelled, with_report_labels
from .numeric import nan_to_null, percent_change, round_half_away, safe_ratio, whole_units

__all__ = [
    "as_date",
    "as_timestamp_ntz",
    "days_before",
    "labelled",
    "local_date",
    "nan_to_null",
    "percent_change",
    "round_half_away",
    "safe_ratio",
    "whole_units",
    "with_report_labels",
]
