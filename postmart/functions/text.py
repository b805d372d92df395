"""Channel name normalisation, tokenisation and text span extraction."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# A term is at least four consecutive alphanumeric characters, in ASCII or in any script.
ASCII_TERM = r"[A-Za-z0-9]{4,}"
ANY_SCRIPT_TERM = r"[\p{L}\p{M}\p{Nd}]{4,}"

# Common words excluded from all term reports.
STOP_WORDS = tuple("""
    that this with from have will been they were your also more when what then than some into
    over http https each which their about these would there where hello please thank thanks
    dear good very just like time here know need make take come back much such many well only
    even most after before first those other being both
    """.split())

# Unicode whitespace and the four ASCII separator control characters.
_WHITE_SPACE = r"[\p{IsWhite_Space}\x1c-\x1f]"


def clean_label(label: Column | str) -> Column:
    """Trim surrounding spaces and lowercase a label. Tabs and other whitespace are preserved."""
    return F.lower(F.trim(label))


def channel_of_handle(handle: Column | str) -> Column:
    """Convert a handle to a lowercase channel name, trimming whitespace and any leading ``@``."""
    return F.lower(
        F.regexp_replace(handle, rf"\A{_WHITE_SPACE}*@*|{_WHITE_SPACE}+\z", "")
    )


def display_name(channel: Column | str) -> Column:
    """``foo-bar_9qux`` as ``Foo-Bar 9qux``. Unlike ``initcap``, any punctuation starts a word."""
    word_chars = r"\p{L}\p{Nd}"
    tokens = F.regexp_extract_all(
        F.translate(channel, "_", " "), F.lit(f"[{word_chars}]+|[^{word_chars}]+"), 0
    )

    def capitalise(token: Column) -> Column:
        capitalised = F.concat(
            F.upper(F.left(token, F.lit(1))), F.substr(token, F.lit(2))
        )
        return F.when(token.rlike(f"[{word_chars}]"), capitalised).otherwise(token)

    return F.array_join(F.transform(tokens, capitalise), "")


def extract_words(text: Column | str, pattern: str = ASCII_TERM) -> Column:
    """Return all matches of ``pattern`` in their original case; an empty array for null text.

    Words are extracted before lowercasing because lowercasing maps some non-ASCII characters,
    such as the Kelvin sign, to ASCII letters.
    """
    return F.regexp_extract_all(F.coalesce(text, F.lit("")), F.lit(pattern), 0)


def is_term(lowered_word: Column) -> Column:
    return ~lowered_word.isin(*STOP_WORDS)


def terms(text: Column | str) -> Column:
    """Tokenise text into lowercase terms, preserving order and removing stop words."""
    return F.filter(
        F.transform(extract_words(text), lambda word: F.lower(word)), is_term
    )


def utf16_span(units: Column, offset: Column, length: Column) -> Column:
    """Extract a substring from UTF-16BE bytes, with offset and length in UTF-16 code units.

    Returns null if the span is empty, is out of bounds or splits a surrogate pair.
    """
    start = offset.cast("bigint") * 2
    size = length.cast("bigint") * 2
    in_bounds = (start >= 0) & (size > 0) & (start + size <= F.length(units))

    def slice_bytes(position: Column, count: Column) -> Column:
        return F.substr(units, position.try_cast("int"), count.try_cast("int"))

    starts_with_low_surrogate = F.hex(slice_bytes(start + 1, F.lit(1))).between(
        "DC", "DF"
    )
    ends_with_high_surrogate = F.hex(slice_bytes(start + size - 1, F.lit(1))).between(
        "D8", "DB"
    )
    is_valid = in_bounds & ~starts_with_low_surrogate & ~ends_with_high_surrogate
    return F.decode(F.when(is_valid, slice_bytes(start + 1, size)), "UTF-16BE")
