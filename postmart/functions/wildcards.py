"""Wildcard search: ``%`` matches zero or more characters and ``_`` matches exactly one.

A backslash escapes any following character. Spark's built-in LIKE rejects most such escapes and
suffers catastrophic backtracking on a query like ``e%e%e%e%z``.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

_LITERAL = r"(?:\\.|[^%_\\])"


def build_search_pattern(query: Column | str) -> Column:
    """Compile ``query`` into a struct for matching anywhere in lowercased text.

    ``needle`` is the query's longest literal substring, which every match must contain. ``regex``
    checks the full pattern and is null if the needle is the entire query. Each ``%`` becomes an
    atomic group that commits to its first match, so matching is linear in the text length.
    """
    pattern = F.concat(F.lit("%"), F.lower(query), F.lit("%"))

    def unescape_with_length(literal: Column) -> Column:
        text = F.regexp_replace(literal, r"(?s)\\(.)", "$1")
        return F.struct(F.length(text).alias("size"), text.alias("text"))

    def token_to_regex(token: Column) -> Column:
        code_point = F.concat(
            F.lit(r"\x{"), F.hex(F.ascii(F.right(token, F.lit(1)))), F.lit("}")
        )
        return (
            F.when(token == "%", ")(?>.*?")
            .when(token == "_", ".")
            .otherwise(code_point)
        )

    literals = F.transform(
        F.regexp_extract_all(pattern, F.lit(f"(?s){_LITERAL}+"), 0),
        unescape_with_length,
    )
    tokens = F.transform(
        F.regexp_extract_all(pattern, F.lit(r"(?s)\\.|."), 0), token_to_regex
    )
    regex = F.concat(F.lit(r"(?s)\A(?>"), F.array_join(tokens, ""), F.lit(r"\z)"))
    return F.struct(
        F.coalesce(F.array_max(literals)["text"], F.lit("")).alias("needle"),
        F.when(~pattern.rlike(rf"(?s)\A%{_LITERAL}*%\z"), regex).alias("regex"),
    )


def matches_pattern(lowered_text: Column, needle: Column, regex: Column) -> Column:
    """Check whether the text matches. The regex runs only on texts that contain the needle."""
    return lowered_text.contains(needle) & (
        regex.isNull() | F.rlike(lowered_text, regex)
    )
