"""Column expressions shared by the operators."""

from shelfwise.functions.dates import GRAINS, parse_sale_date, period_start, period_start_by, shift_months
from shelfwise.functions.numeric import log_target, nan_to_null, percent_change, percent_change_defined

__all__ = [
    "GRAINS",
    "parse_sale_date",
    "period_start",
    "period_start_by",
    "shift_months",
    "log_target",
    "nan_to_null",
    "percent_change",
    "percent_change_defined",
]
