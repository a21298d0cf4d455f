"""Column expressions shared by the operators. All are built-in Spark functions,
so they stay inside whole-stage code generation."""

from cardpulse.functions.scalar import (
    amount_band, clean_amount, day_part, hour_of, is_blank_text, is_weekend, month_of,
    parse_time, round_half_up, weekday_of,
)
