"""Column expressions shared by the reports."""

from storelens.functions.money import exact_sum, half_even, half_up, order_total
from storelens.functions.parsing import iso_date, month_label, number, whole_number

__all__ = [
    "exact_sum",
    "half_even",
    "half_up",
    "order_total",
    "iso_date",
    "month_label",
    "number",
    "whole_number",
]
