"""Column expressions that read the loaders' free-text values."""

from funnelkit.functions.dates import day_value, month_text, week_start
from funnelkit.functions.ids import canonical_id
from funnelkit.functions.numbers import (
    amount_value,
    count_value,
    guarded_ratio,
    measure_value,
    null_as_zero,
)
from funnelkit.functions.text import normalize_label

__all__ = [
    "amount_value",
    "canonical_id",
    "count_value",
    "day_value",
    "guarded_ratio",
    "measure_value",
    "month_text",
    "normalize_label",
    "null_as_zero",
    "week_start",
]
