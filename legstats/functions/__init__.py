"""Column expressions: built-in Spark functions only, so they stay inside
whole-stage code generation."""

from legstats.functions.expressions import (
    MONTH_LABELS,
    clean_text,
    late_days,
    month_label,
    normalize_code,
    normalize_nature,
    percent,
    route_label,
    trimmed_code,
    valid_month,
    valid_year,
)

__all__ = [
    "MONTH_LABELS",
    "clean_text",
    "late_days",
    "month_label",
    "normalize_code",
    "normalize_nature",
    "percent",
    "route_label",
    "trimmed_code",
    "valid_month",
    "valid_year",
]
