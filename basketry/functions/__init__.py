"""Column expressions shared by the operators; all are built-in Spark functions."""

from basketry.functions.columns import (
    cancellation_flag,
    midnight,
    nan_to_null,
    price_key,
    quarter_label,
    quintile_from_rank,
    round_half_even_6,
    valid_purchase_flag,
    whole_number,
    whole_number_text,
)

__all__ = [
    "cancellation_flag",
    "midnight",
    "nan_to_null",
    "price_key",
    "quarter_label",
    "quintile_from_rank",
    "round_half_even_6",
    "valid_purchase_flag",
    "whole_number",
    "whole_number_text",
]
