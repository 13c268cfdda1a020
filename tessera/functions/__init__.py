"""Column expressions shared by the jobs.

They are plain ``pyspark.sql.functions`` compositions, so they stay inside
whole-stage code generation and never call into Python per row.
"""

from tessera.functions.parsing import (
    decimal_text,
    int_text,
    is_decimal_text,
    is_int_text,
)
from tessera.functions.numeric import (
    fahrenheit,
    int_div,
    kilometres_per_hour,
    round_half_up_whole,
    whole_cents,
)
from tessera.functions.keys import (
    MAX_LONG,
    reversed_time,
    text_after_last,
    text_before_last,
    time_from_key,
    time_key,
    year_suffix,
)

__all__ = [
    "MAX_LONG",
    "decimal_text",
    "fahrenheit",
    "int_div",
    "int_text",
    "is_decimal_text",
    "is_int_text",
    "kilometres_per_hour",
    "reversed_time",
    "round_half_up_whole",
    "text_after_last",
    "text_before_last",
    "time_from_key",
    "time_key",
    "whole_cents",
    "year_suffix",
]
