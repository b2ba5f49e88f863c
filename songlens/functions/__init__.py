"""Column expressions used across the song analyses.

All of them are built-in Spark SQL expressions, so they run inside
whole-stage code generation and never leave the JVM.
"""

from songlens.functions.lists import split_floats, split_ints, split_strings, split_tokens
from songlens.functions.numbers import (
    is_float_text,
    is_int_text,
    parse_float,
    parse_int,
    round_half_up,
    tempo_class,
)

__all__ = [
    "is_float_text",
    "is_int_text",
    "parse_float",
    "parse_int",
    "round_half_up",
    "split_floats",
    "split_ints",
    "split_strings",
    "split_tokens",
    "tempo_class",
]
