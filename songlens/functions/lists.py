"""Comma-separated list fields.

A list field is cut at every comma and empty tokens are dropped; all other
tokens are kept exactly, spaces and case included.  Empty text is an empty
list.  Numeric lists are null as a whole when any token is not a number
(lenient), or fail the job (strict).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from songlens.functions.numbers import FLOAT_PATTERN, FLOAT_PATTERN_ANY_CASE, INT_PATTERN


def split_tokens(text: Column) -> Column:
    """Cut text at every comma and drop empty tokens."""
    return F.array_remove(F.split(text, ",", -1), "")


def split_strings(text: Column) -> Column:
    """A comma list as array<string>; ',a,, b,' gives ['a', ' b']."""
    return split_tokens(text)


def bad_token_pattern(token_pattern: str) -> str:
    """Regex that finds a non-empty token of a comma list not matching ``token_pattern``.

    At the start and after every comma a lookahead tries to read one valid
    (or empty) token followed by a comma or the end; the regex finds the
    first place where that fails.  Each attempt reads one token, so the
    check runs in constant stack depth however long the list is (a single
    pattern repeating over the whole list recurses once per token in
    Java's regex engine and overflows on lists of thousands of values).
    """
    prefix = ""
    if token_pattern.startswith("(?i)"):
        prefix, token_pattern = "(?i)", token_pattern[len("(?i)"):]
    token = token_pattern.removeprefix(r"\A").removesuffix(r"\z")
    return rf"{prefix}(\A|,)(?!({token})?(,|\z))"


def _numeric_list(text: Column, pattern: str, target: str, strict: bool, what: str) -> Column:
    # One regular expression checks every token at once, so no per-token lambda
    # runs and the expression stays inside generated code.
    values = split_tokens(text).try_cast(f"array<{target}>")
    ok = ~text.rlike(bad_token_pattern(pattern))
    if target == "int":
        # A 32-bit overflow is the only way a checked int token casts to null.
        ok = ok & F.forall(values, lambda v: v.isNotNull())
    if strict:
        return F.when(text.isNull(), F.lit(None)).when(ok, values).otherwise(
            F.raise_error(F.concat(F.lit(f"not a list of {what}: "), text))
        ).cast(f"array<{target}>")
    return F.when(ok, values)


def is_float_list(text: Column) -> Column:
    """True when every non-empty token of a comma list is a float."""
    return ~text.rlike(bad_token_pattern(FLOAT_PATTERN))


def split_ints(text: Column, strict: bool = False) -> Column:
    """A comma list as array<int>; null (or a failure when strict) if a token is not an int."""
    return _numeric_list(text, INT_PATTERN, "int", strict, "ints")


def split_floats(text: Column, strict: bool = False, any_case: bool = False) -> Column:
    """A comma list as array<float>; null (or a failure when strict) if a token is not a number."""
    pattern = FLOAT_PATTERN_ANY_CASE if any_case else FLOAT_PATTERN
    return _numeric_list(text, pattern, "float", strict, "floats")
