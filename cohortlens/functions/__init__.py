"""Column expressions: dates, bit masks, labels and number formatting."""

from cohortlens.functions.expressions import (
    bit_positions,
    bit_value,
    clean_label,
    date_lit,
    day_number,
    from_day_number,
    has_bit,
    plain_decimal,
    text_or_na,
)

__all__ = [
    "bit_positions",
    "bit_value",
    "clean_label",
    "date_lit",
    "day_number",
    "from_day_number",
    "has_bit",
    "plain_decimal",
    "text_or_na",
]
