"""Column-expression helpers: every function here returns a built-in Spark ``Column``.

They stay inside whole-stage code generation; nothing here calls back into Python per row.
"""

from casewise.functions.numeric import round_half_even, round_half_up, safe_ratio
from casewise.functions.text import (
    is_marker,
    null_markers,
    parse_double,
    parse_whole,
    strip_ws,
    whole_number,
)

__all__ = [
    "is_marker",
    "null_markers",
    "parse_double",
    "parse_whole",
    "round_half_even",
    "round_half_up",
    "safe_ratio",
    "strip_ws",
    "whole_number",
]
