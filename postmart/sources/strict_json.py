"""Strict JSON document parsing, for cases where ``from_json`` is too permissive."""

from pyspark.sql import Column
from pyspark.sql import functions as F

_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "fault",
}


def parse_document(content: Column, schema: str) -> Column:
    """Parse ``content`` as exactly one JSON value matching ``schema``, or return null.

    ``from_json`` ignores trailing text, accepts a single object as an array and converts type
    mismatches to null. Wrapping the content in an envelope detects all three: the envelope's
    last field is only reached after exactly one value, and its corrupt record column is
    populated on any type mismatch. Text that would extend or close the envelope is invalid
    inside an array, so the content must also parse as the only element of an array.
    """
    wrapped_json = F.concat(F.lit('{"document":'), content, F.lit(',"complete":true}'))
    envelope = F.from_json(
        wrapped_json,
        f"document {schema}, complete boolean, fault string",
        _STRICT_JSON_OPTIONS,
    )
    valid_envelopes = F.filter(
        F.array(envelope), lambda e: e["complete"] & e["fault"].isNull()
    )
    is_single_value = (
        F.json_array_length(F.concat(F.lit("["), content, F.lit("]"))) == 1
    )
    return F.when(is_single_value, F.get(valid_envelopes, 0)["document"])
