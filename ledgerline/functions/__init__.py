"""Column expressions: derived measures, labels, dates and text rules.

Everything here returns a ``pyspark.sql.Column`` built from built-in
functions, so it stays inside whole-stage code generation.
"""

from ledgerline.functions.columns import (
    body_mass_index,
    body_metrics,
    email_from_name,
    first_word,
    padded_code,
    shift_days,
    visit_times,
    calendar_day,
    clock_seconds,
    decode_labels,
    is_failure,
    net_total,
    nutrition_targets,
    offer_for_plan,
    over_threshold_label,
    revenue,
    round_half_up,
    stock_value,
    visit_minutes,
)

__all__ = [
    "body_mass_index", "body_metrics", "email_from_name", "first_word", "padded_code",
    "shift_days", "visit_times", "calendar_day", "clock_seconds", "decode_labels",
    "is_failure", "net_total", "nutrition_targets", "offer_for_plan",
    "over_threshold_label", "revenue", "round_half_up", "stock_value",
    "visit_minutes",
]
