"""Tokenize text into templates, with typed placeholders for numbers, names and units.

Each token is encoded in 64 bits: a hash of its case-folded text, with its kind in the low two bits.
"""

import re
import unicodedata

import numpy as np
import xxhash

WORD, NUMBER, NAME, UNIT = range(4)
KIND_BITS = 2

# Spelled-out numbers.
NUMBER_WORDS = """
    zero one two three four five six seven eight nine ten eleven twelve thirteen fourteen fifteen
    sixteen seventeen eighteen nineteen twenty thirty forty fifty sixty seventy eighty ninety
    hundred thousand million billion dozen
""".split()

# Units of length, mass, volume, time and money that form their plural with -s.
PLURALIZABLE_UNITS = """
    millimeter millimetre centimeter centimetre meter metre kilometer kilometre yard mile
    milligram gram kilogram ounce pound lb ton tonne
    milliliter millilitre liter litre pint quart gallon
    second minute hour day week month year
    cent dollar euro rupee peso degree
""".split()

# Units matched only as listed: abbreviations, irregular plurals and symbols.
INVARIANT_UNITS = """
    mm cm m km inch inches foot feet ft mg g kg oz ml l sec min hr mph kph
    usd eur gbp yen percent celsius fahrenheit % $ € £ ¥ °
""".split()

# Common sentence starters, which should not be classified as names when capitalized.
SENTENCE_STARTERS = """
    a after all an and are as at before but by calculate can compute determine did do does each
    every find for from given he her his how if in is it its let of on she so solve suppose that
    the their then there these they this to was we what when where which while who why with you
""".split()

_TOKEN_KINDS = {
    **dict.fromkeys(SENTENCE_STARTERS, WORD),
    **dict.fromkeys(NUMBER_WORDS, NUMBER),
    **dict.fromkeys(
        [
            *INVARIANT_UNITS,
            *PLURALIZABLE_UNITS,
            *(f"{unit}s" for unit in PLURALIZABLE_UNITS),
        ],
        UNIT,
    ),
}

# Chinese and Japanese are written without spaces, so each of their characters is a token.
_CJK_RANGES = "぀-ヿ㐀-鿿"
_TOKEN_PATTERN = re.compile(
    rf"[^\W\d_{_CJK_RANGES}]+|\d+(?:[.,/:]\d+)*|[{_CJK_RANGES}%$€£¥°]"
)


def encode_words(words: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Return the token codes and the token count per word. Punctuation is dropped."""
    tokens, token_counts = [], []
    for word in words:
        normalized = unicodedata.normalize("NFKC", word)
        word_tokens = (
            [normalized]
            if normalized.isascii() and normalized.isalpha()
            else _TOKEN_PATTERN.findall(normalized)
        )
        tokens += word_tokens
        token_counts.append(len(word_tokens))
    folded = list(map(str.casefold, tokens))
    hashes = np.fromiter(
        map(xxhash.xxh3_64_intdigest, map(str.encode, folded)), np.uint64
    )
    kinds = np.fromiter(map(_classify_token, tokens, folded), np.uint64)
    return hashes << np.uint64(KIND_BITS) | kinds, np.array(token_counts, np.int64)


def get_token_kinds(codes: np.ndarray) -> np.ndarray:
    return codes & np.uint64(2**KIND_BITS - 1)


def to_lexical_codes(codes: np.ndarray) -> np.ndarray:
    """Drop the kind bits, leaving only the hash of each token's case-folded text."""
    return codes >> np.uint64(KIND_BITS)


def to_template_codes(codes: np.ndarray) -> np.ndarray:
    """Replace each number, name and unit token with the placeholder for its kind."""
    kinds = get_token_kinds(codes)
    return np.where(kinds == WORD, codes, kinds)


def _classify_token(token: str, folded: str) -> int:
    if token[0].isdigit():
        return NUMBER
    return _TOKEN_KINDS.get(
        folded, NAME if token.istitle() and len(token) > 1 else WORD
    )
