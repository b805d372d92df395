"""Feature extraction for the PII model, based on a candidate's kind, format and context."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from postmart.llm.pii.candidates import KINDS, passes_luhn

# Character classes to count in the candidate value.
_CHAR_CLASSES = ("[0-9]", "[A-Z]", "[a-z]", " ", ":")

# Value formats, each producing one binary feature.
_SHAPE_PATTERNS = {
    "north_american_phone": r"^(?:1[ .-])?(?:\([0-9]{3}\) ?|[0-9]{3}[ .-])[0-9]{3}[ .-][0-9]{4}$",
    "trunk_prefix": r"^\(?0[0-9]{1,4}\)?(?:[ ./-][0-9]{2,8}){1,4}$",
    "social_security": r"^[0-9]{3}-[0-9]{2}-[0-9]{4}$",
    "date": r"^[0-9]{1,4}[./-][0-9]{1,2}[./-][0-9]{2,4}(?: [0-9]{2})?$",
    "hexadecimal": r"^[0-9a-f-]++$",
    "access_key": r"^(?:A[KS]IA|AIza|gh[opsu]_|sk[_-]|xox[abp]-)",
    "address_or_path": r"^/|^https?:|^www\.",
    "common_domain": r"(?i)\b(?:com|org|net|edu|gov|io|de|fr|es|uk)$",
}

# Keywords shortly before a value that indicate its kind, in English, German, French and Spanish.
_CONTEXT_KEYWORDS = {
    "phone": "call|phone|tel|telephone|mobile|cell|fax|whatsapp|telefon|téléphone|teléfono",
    "identity": "ssn|social security|passport|tax id|national id|ausweis|dni",
    "payment": "card|visa|mastercard|iban|account|karte|carte|tarjeta|konto",
    "birth": "born|dob|birth|birthday|geboren|naissance|nacimiento",
    "secret": "password|passwd|pwd|secret|token|key|apikey|bearer|passwort|passe|contraseña",
    "harmless": (
        "order|invoice|isbn|sku|serial|version|build|commit|sha[0-9]*|md5|checksum|ticket|total"
    ),
}
_UNIT_AFTER = r"(?i)^ ?(?:[%$€£]|(?:usd|eur|km|kg|bytes|people|views|units)\b)"


def extract_features(candidate: Column) -> Column:
    """Return the candidate's feature vector as an integer array."""
    value = candidate["value"]
    before = F.lower(candidate["before"])
    counts = [
        F.length(value),
        *(F.regexp_count(value, F.lit(char_class)) for char_class in _CHAR_CLASSES),
    ]
    context_template = r"(?<![a-z])(?:{})(?![a-z])[^a-z]*+(?:[a-z]++[^a-z]*+){{0,2}}$"
    flags = [
        *(candidate["kind"] == kind for kind in KINDS),
        *(value.rlike(pattern) for pattern in _SHAPE_PATTERNS.values()),
        (candidate["kind"] == "card") & passes_luhn(value),
        (candidate["kind"] == "iban") & _passes_iban_check(value),
        *(
            before.rlike(context_template.format(keywords))
            for keywords in _CONTEXT_KEYWORDS.values()
        ),
        before.rlike("""[=:] ?["']?$"""),
        before.rlike("[0-9][ ,.-]?$") | candidate["after"].rlike("^[ ,.:-]?[0-9]"),
        candidate["after"].rlike(_UNIT_AFTER),
    ]
    return F.array(*(feature.cast("int") for feature in (*counts, *flags)))


def _passes_iban_check(value: Column) -> Column:
    """Check that the IBAN equals 1 modulo 97 after moving its first four characters to the end."""

    def update_remainder(remainder: Column, char: Column) -> Column:
        char_value = F.conv(char, 36, 10).cast("int")
        return (remainder * F.when(char_value > 9, 100).otherwise(10) + char_value) % 97

    rotated = F.regexp_replace(value, "^(.{4})(.*)$", "$2$1")
    return (
        F.aggregate(
            F.regexp_extract_all(rotated, F.lit("[0-9A-Z]"), 0),
            F.lit(0),
            update_remainder,
        )
        == 1
    )
