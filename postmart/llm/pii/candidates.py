"""Generate candidate PII spans with regular expressions.

Each candidate is a struct of kind, start, end, value, and the context before and after the match.
The patterns use possessive quantifiers and match only from the start of a character run, so
matching takes linear time and needs no recursion, regardless of text length.
"""

from collections.abc import Callable
from functools import reduce
from operator import add, and_, or_
from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql import functions as F

from postmart.llm.columns import bind, prefix_scan

BASE_KINDS = ("email", "ip", "card", "phone")
KINDS = (*BASE_KINDS, "national_id", "iban", "birth_date", "secret")

_CONTEXT_CHARS = 32


class CandidatePattern(NamedTuple):
    """A regex for one PII kind. Every match contains one of ``marks``, or a digit if none are set."""

    kind: str
    pattern: str
    marks: tuple[str, ...] = ()
    accepts: Callable[[Column], Column] | None = None


def extract_digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]+", "")


def passes_luhn(value: Column) -> Column:
    def weight_digit(digit: Column, index: Column) -> Column:
        doubled = F.lit([0, 2, 4, 6, 8, 1, 3, 5, 7, 9])[digit.cast("int")]
        return F.when(index % 2 == 1, doubled).otherwise(digit.cast("int"))

    digits = F.regexp_extract_all(F.reverse(value), F.lit("[0-9]"), 0)
    return (
        F.aggregate(F.transform(digits, weight_digit), F.lit(0), lambda acc, x: acc + x)
        % 10
        == 0
    )


def _is_ipv4_address(value: Column) -> Column:
    octet_pattern = "^0*+(?:[0-9]{0,2}|1[0-9]{2}|2[0-4][0-9]|25[0-5])$"
    return F.forall(F.split(value, r"\."), lambda octet: octet.rlike(octet_pattern))


def _is_card(value: Column) -> Column:
    return F.length(extract_digits(value)).between(12, 19) & passes_luhn(value)


def _is_phone(value: Column) -> Column:
    return F.length(extract_digits(value)).between(9, 15)


_EMAIL_LOCAL_CHAR = "[A-Za-z0-9._%+-]"
_BASE_PATTERNS = (
    CandidatePattern(
        "email",
        rf"(?:\G|(?<!{_EMAIL_LOCAL_CHAR})){_EMAIL_LOCAL_CHAR}++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        ("@",),
    ),
    CandidatePattern(
        "ip", r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}", accepts=_is_ipv4_address
    ),
    CandidatePattern("card", r"[0-9](?:[ -]?[0-9])++", accepts=_is_card),
    CandidatePattern("phone", r"\+[0-9][ ().0-9-]+[0-9]", ("+",), _is_phone),
)

_OBFUSCATED_AT = ("[at]", "(at)", "[AT]", "(AT)", " @ ")
_OBFUSCATED_DOT = (" dot ", " DOT ")
_ANY_AT = r"(?: ?[\[(](?:at|AT)[\])] ?| @ )"
_ANY_DOT = r"(?: ?[\[(](?:dot|DOT)[\])] ?| (?:dot|DOT) |\.)"
_TOKEN_CHAR = r"[\w+/-]"
_LOOSE_PATTERNS = (
    CandidatePattern(
        "email",
        rf"(?<!{_EMAIL_LOCAL_CHAR}){_EMAIL_LOCAL_CHAR}++{_ANY_AT}[\w-]++(?:{_ANY_DOT}[\w-]++)++",
        _OBFUSCATED_AT,
    ),
    CandidatePattern(
        "email",
        rf"(?<!{_EMAIL_LOCAL_CHAR}){_EMAIL_LOCAL_CHAR}++ (?:at|AT) [\w-]++(?: (?:dot|DOT) [\w-]++)++",
        _OBFUSCATED_DOT,
    ),
    CandidatePattern(
        "ip", r"(?<![\w:])(?:\p{XDigit}{0,4}:){2,7}\p{XDigit}{1,4}(?![\w:])", (":",)
    ),
    CandidatePattern("card", r"(?<!\w)[0-9]{4}(?:[ ./-]?[0-9]{4}){3}(?!\w)"),
    CandidatePattern("phone", r"(?<!\w)[+(]?[0-9][ ()./0-9-]{5,20}[0-9](?!\w)"),
    CandidatePattern(
        "national_id", r"(?<![\w-])[0-9]{3}[ -]?[0-9]{2}[ -]?[0-9]{4}(?![\w-])"
    ),
    CandidatePattern(
        "iban", r"(?<!\w)[A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]{4}){2,7}(?: ?[0-9]{1,3})?(?!\w)"
    ),
    CandidatePattern(
        "birth_date", r"(?<![\w.])[0-9]{1,4}[./-][0-9]{1,2}[./-][0-9]{2,4}(?!\w)"
    ),
    CandidatePattern(
        "secret",
        rf"(?<!{_TOKEN_CHAR})(?={_TOKEN_CHAR}{{16}})(?={_TOKEN_CHAR}*[0-9]){_TOKEN_CHAR}++",
    ),
    CandidatePattern("secret", r"(?<!\w)A[KS]IA[A-Z0-9]{16}(?!\w)", ("AKIA", "ASIA")),
    CandidatePattern("secret", r"""(?<=[=:] ?["']?)[^\s"',;]{6,}+""", ("=", ":")),
)


def find_base_matches(text: Column) -> Column:
    """Return the leftmost, non-overlapping matches of each strict pattern that pass validation."""
    return _generate_candidates(text, _BASE_PATTERNS)


def find_loose_matches(text: Column) -> Column:
    """Return all matches of the loose, high-recall patterns. Matches may overlap across patterns."""
    return _generate_candidates(text, _LOOSE_PATTERNS)


def _generate_candidates(text: Column, specs: tuple[CandidatePattern, ...]) -> Column:
    def match_patterns(has_digit: Column) -> Column:
        def may_match(spec: CandidatePattern) -> Column:
            return (
                reduce(or_, map(text.contains, spec.marks)) if spec.marks else has_digit
            )

        return F.array(
            *(F.when(may_match(spec), _matches(text, spec)) for spec in specs)
        )

    pattern_matches = F.filter(
        bind(text.rlike("[0-9]"), match_patterns), lambda matches: matches.isNotNull()
    )
    candidates = F.flatten(F.transform(pattern_matches, _locate_matches))

    def is_valid(candidate: Column) -> Column:
        checks = [
            (candidate["kind"] != spec.kind) | spec.accepts(candidate["value"])
            for spec in specs
            if spec.accepts
        ]
        return reduce(and_, checks, F.lit(True))

    return F.filter(candidates, is_valid)


def _matches(text: Column, spec: CandidatePattern) -> Column:
    """Return a pattern's matches and the unmatched text around them, or null if nothing matches."""

    def with_gaps(values: Column) -> Column:
        gaps = F.split(text, spec.pattern).alias("gaps")
        matches = F.struct(F.lit(spec.kind).alias("kind"), values.alias("values"), gaps)
        return F.when(F.size(values) > 0, matches)

    return bind(F.regexp_extract_all(text, F.lit(spec.pattern), 0), with_gaps)


def _locate_matches(matches: Column) -> Column:
    """Build candidates with offsets from cumulative lengths, as Spark returns no match positions."""
    gaps, values = matches["gaps"], matches["values"]
    segment_lengths = F.transform(
        values, lambda value, index: F.length(gaps[index]) + F.length(value)
    )

    def build_candidate(end: Column, index: Column) -> Column:
        return F.struct(
            matches["kind"].alias("kind"),
            (end - F.length(values[index])).alias("start"),
            end.alias("end"),
            values[index].alias("value"),
            F.right(gaps[index], F.lit(_CONTEXT_CHARS)).alias("before"),
            F.left(gaps[index + 1], F.lit(_CONTEXT_CHARS)).alias("after"),
        )

    return F.transform(prefix_scan(segment_lengths, add), build_candidate)
