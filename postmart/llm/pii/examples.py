"""Synthetic labelled examples for bootstrapping a PII model when no annotated data exists.

The examples mix PII values with similar-looking hard negatives, with and without context keywords.
Template placeholders: # is a digit, ~ a hexadecimal digit, ^ an uppercase letter, * an alphanumeric
character, and {} a random word.
"""

import random
import re
import string

from pyspark.sql import DataFrame, SparkSession

from postmart.storage.scratch import create_literal_df

_ALPHABETS = {
    "#": string.digits,
    "~": "0123456789abcdef",
    "^": string.ascii_uppercase,
    "*": string.ascii_letters + string.digits,
}
_GENERIC_PREFIXES = ("", "", "at ", "see ", "is ", "note: ")
_PHONE_PREFIXES = (
    "call ",
    "call me on ",
    "Phone: ",
    "Tel. ",
    "mobile ",
    "fax ",
    "Telefon: ",
    "teléfono ",
)
_IDENTITY_PREFIXES = (
    "SSN ",
    "SSN: ",
    "social security number ",
    "passport no. ",
    "tax id ",
)
_PAYMENT_PREFIXES = ("card ", "Visa ", "card number: ", "IBAN ", "IBAN: ", "account ")
_BIRTH_DATE_PREFIXES = (
    "born ",
    "born on ",
    "DOB: ",
    "date of birth ",
    "geboren am ",
    "birthday is ",
)
_SECRET_PREFIXES = (
    "password=",
    "password: ",
    'token = "',
    "api_key=",
    "secret: ",
    "pwd=",
    "Passwort: ",
)
_NON_PII_PREFIXES = (
    "order ",
    "invoice no. ",
    "SKU ",
    "serial: ",
    "ticket ",
    "ISBN ",
    "total ",
    "build ",
)
_HASH_PREFIXES = ("commit ", "sha256: ", "md5=", "checksum ", "version ", "id=")
_SETTING_PREFIXES = (
    "name=",
    "color: ",
    "status: ",
    'title = "',
    "mode=",
    "http:",
    "note: ",
)

_DATES = ("19##-0#-1#", "1#/0#/19##", "2#.0#.20##", "0#/2#/##")
_HASHES = ("~" * 18, "~" * 32, "~" * 40, "~" * 64)
_LOCAL_PHONES = (
    "(###) ###-####",
    "###-###-####",
    "###.###.####",
    "1-###-###-####",
    "### ### ####",
)
_TRUNK_PHONES = ("0## #### ####", "0# ## ## ## ##", "0### #######", "0##/########")
_CARDS = ("4###.####.####.####", "5###/####/####/####", "4### #### #### ####")
_SERIALS = ("####-####-####-####", "#### #### #### ####", "#" * 16, "#" * 20)
_CODES = ("###-####", "#" * 7, "#" * 9, "#" * 10, "#" * 13, "978-#-##-######-#")
_NUMBERS = (
    "# ### ###",
    "#####.##",
    "3.#######",
    "19##-20##",
    "## ## ## ##",
    "+# ### ##",
)
_IBANS = ("DE00" + "#" * 18, "GB00 ^^^^ #### #### #### ##", "ES00" + " ####" * 5)
_KEYS = (
    "AKIA" + "^" * 16,
    "AKIA^^#^^^^#^^^#^^^^",
    "ghp_#" + "*" * 35,
    "sk_live_#" + "*" * 23,
)
_NAMES = (
    "{}{}{}",
    "{}_{}##",
    "//{}.com/{}/20##/{}-{}-{}",
    "{}-{}-{}-20##-{}",
    "^{}{}.",
)

# Each entry is (PII kind or None for a negative example, value templates, possible prefixes).
_PATTERNS = (
    (
        "email",
        ("{} [at] {} [dot] com", "{}(at){}.org", "{}.{} @ {}.net", "{}[at]{}.{}"),
        _GENERIC_PREFIXES,
    ),
    (
        "email",
        ("{} at {} dot com", "{}## AT {} DOT org", "{}.{} at {} dot {} dot de"),
        _GENERIC_PREFIXES,
    ),
    (None, ("{} at {} dot {}", "look at the dot {}"), _GENERIC_PREFIXES),
    (
        "ip",
        ("2001:~~~:~~~~::~~~~:~", ":".join(["~~~~"] * 8), "fe80::~~~~:~~~~:~~~~"),
        _GENERIC_PREFIXES,
    ),
    (None, ("1#:##:##", "#:##:##", "#:#:#"), _GENERIC_PREFIXES),
    ("card", _CARDS, _PAYMENT_PREFIXES + _GENERIC_PREFIXES),
    (None, _SERIALS, _NON_PII_PREFIXES + _GENERIC_PREFIXES),
    ("phone", _LOCAL_PHONES + _TRUNK_PHONES, _PHONE_PREFIXES + _GENERIC_PREFIXES),
    ("phone", ("###-####", "#" * 10, "### ### ###", "#### ####"), _PHONE_PREFIXES),
    (None, _CODES, _NON_PII_PREFIXES + _GENERIC_PREFIXES),
    (None, _NUMBERS, _GENERIC_PREFIXES),
    (
        None,
        ("#.##.####", "9##.###.##.#", "##.###.3##.###", "#.#.#.#.#"),
        _HASH_PREFIXES + _GENERIC_PREFIXES,
    ),
    (None, _LOCAL_PHONES + ("###-##-####",), _NON_PII_PREFIXES),
    (
        None,
        ("### ### ### views", "### ### #### units", "0.###### %"),
        _GENERIC_PREFIXES,
    ),
    ("national_id", ("###-##-####",), _IDENTITY_PREFIXES + _GENERIC_PREFIXES),
    ("national_id", ("### ## ####", "#" * 9), _IDENTITY_PREFIXES),
    ("iban", _IBANS, _PAYMENT_PREFIXES + _GENERIC_PREFIXES),
    (
        None,
        ("^^##" + "#" * 12, "^^##^^^^########", "^^## #### ####"),
        _NON_PII_PREFIXES + _GENERIC_PREFIXES,
    ),
    ("birth_date", _DATES, _BIRTH_DATE_PREFIXES),
    (
        None,
        _DATES + ("20##-0#-1# 1#:##",),
        ("on ", "posted ", "updated: ", "until ") + _GENERIC_PREFIXES,
    ),
    ("secret", _KEYS, _SECRET_PREFIXES + _GENERIC_PREFIXES),
    ("secret", _HASHES + ("*" * 8, "*" * 24, "{}####!", "{}{}{}"), _SECRET_PREFIXES),
    (
        "secret",
        ("#" + "*" * 31, "~" * 40),
        ("Bearer ", "token ", "API key ", "the password is "),
    ),
    (
        None,
        _HASHES + ("~~~~~~~~-~~~~-~~~~-~~~~-~~~~~~~~~~~~",),
        _HASH_PREFIXES + _GENERIC_PREFIXES,
    ),
    (None, _NAMES, _SETTING_PREFIXES + _GENERIC_PREFIXES),
)


def generate_synthetic_examples(
    spark: SparkSession, count: int = 3000, seed: int = 0
) -> DataFrame:
    """Generate ``count`` rows of text and spans in the schema ``train_pii_model`` expects."""
    rng = random.Random(seed)
    rows = [
        _generate_example(rng, *_PATTERNS[i % len(_PATTERNS)]) for i in range(count)
    ]
    schema = "text string, spans array<struct<end: int, kind: string, start: int>>"
    return create_literal_df(spark, rows, schema)


def _generate_example(
    rng: random.Random, kind: str | None, templates: tuple, prefixes: tuple
) -> dict:
    def fill_placeholder(match: re.Match) -> str:
        if match[0] == "{}":
            return "".join(rng.choices(string.ascii_lowercase, k=rng.randint(2, 8)))
        return rng.choice(_ALPHABETS[match[0]])

    def render_template(template: str) -> str:
        return re.sub(r"\{\}|[#~^*]", fill_placeholder, template)

    value = render_template(rng.choice(templates))
    value = {"card": _with_luhn_digit, "iban": _with_iban_digits}.get(kind, str)(value)
    before = render_template("{} " * rng.randint(0, 5)) + rng.choice(prefixes)
    closing_quote = '"' if before.endswith('"') else ""
    after = closing_quote + render_template(
        rng.choice(["", " {} {}", ", {} {} {}", "\n{}"])
    )
    span = {"end": len(before) + len(value), "kind": kind, "start": len(before)}
    return {"text": before + value + after, "spans": [span] if kind else []}


def _with_luhn_digit(number: str) -> str:
    digits = [int(char) for char in reversed(number[:-1]) if char.isdigit()]
    total = sum(sum(divmod(2 * digit, 10)) for digit in digits[::2]) + sum(digits[1::2])
    return number[:-1] + str(-total % 10)


def _with_iban_digits(account: str) -> str:
    rotated = (account[4:] + account[:4]).replace(" ", "")
    check_digits = 98 - int("".join(str(int(char, 36)) for char in rotated)) % 97
    return f"{account[:2]}{check_digits:02d}{account[4:]}"
