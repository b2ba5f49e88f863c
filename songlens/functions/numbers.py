"""Number parsing, rounding and tempo classes.

Song files carry numbers as text.  Spark's own casts are more lenient than a
strict reading (they trim spaces and accept ``inf``), so text is first checked
against the exact grammar and only then cast:

* an int is an optional sign and digits that fit in 32 bits;
* a float is decimal text with optional sign, fraction and exponent, or
  ``NaN`` or ``Infinity`` (optionally signed), read as a 32-bit float.

Anything else, the empty string and a trailing carriage return included, is
not a number: the patterns end in ``\\z``, as ``$`` also matches before a final
line break.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

INT_PATTERN = r"\A[+-]?[0-9]+\z"
FLOAT_PATTERN = r"\A[+-]?(([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?|NaN|Infinity)\z"
FLOAT_PATTERN_ANY_CASE = r"(?i)" + FLOAT_PATTERN

# Exclusive upper bounds of the tempo classes in beats per minute; a rounded
# tempo gets the first bound above it, or the open-ended class 270.
TEMPO_CLASS_BOUNDS: tuple[int, ...] = (20, 40, 60, 66, 76, 80, 108, 110, 124, 139, 168, 200)
TEMPO_CLASS_TOP = 270

INT_MIN = -(2**31)
INT_MAX = 2**31 - 1


def is_int_text(text: Column) -> Column:
    """True when the text is an int: optional sign, digits, within 32 bits."""
    return F.coalesce(parse_int(text).isNotNull(), F.lit(False))


def is_float_text(text: Column, any_case: bool = False) -> Column:
    """True when the text is a decimal float, NaN or Infinity."""
    return F.coalesce(text.rlike(FLOAT_PATTERN_ANY_CASE if any_case else FLOAT_PATTERN), F.lit(False))


def parse_int(text: Column) -> Column:
    """The 32-bit int written in the text, or null when it is not an int."""
    return F.when(text.rlike(INT_PATTERN), text.try_cast("int"))


def parse_float(text: Column, any_case: bool = False) -> Column:
    """The float32 written in the text, or null when it is not a number."""
    return F.when(is_float_text(text, any_case), text.try_cast("float"))


def round_half_up(value: Column) -> Column:
    """Round a float to an int with halves going toward positive infinity.

    The value is ``floor(x + 0.5)`` computed exactly on the 32-bit value
    (in double precision, which holds x + 0.5 exactly), so -7.5 gives -7 and
    2.5 gives 3.  NaN gives 0, values beyond the int range give the nearer
    limit and null stays null.
    """
    shifted = F.floor(value.cast("double") + F.lit(0.5))
    return (
        F.when(F.isnan(value), F.lit(0))
        .when(shifted >= F.lit(INT_MAX), F.lit(INT_MAX))
        .when(shifted <= F.lit(INT_MIN), F.lit(INT_MIN))
        .otherwise(shifted.cast("int"))
    )


def tempo_class(bpm: Column) -> Column:
    """Tempo class label of a rounded tempo: the first class bound above it, else 270."""
    expr = None
    for bound in TEMPO_CLASS_BOUNDS:
        cond = bpm < F.lit(bound)
        expr = F.when(cond, F.lit(bound)) if expr is None else expr.when(cond, F.lit(bound))
    return F.when(bpm.isNull(), F.lit(None).cast("int")).otherwise(expr.otherwise(F.lit(TEMPO_CLASS_TOP)))
