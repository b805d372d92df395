"""Classify HTML elements by tag, ARIA role and conventional class names."""

import re
from typing import NamedTuple

VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())

# Prose tags, tags that count as prose only within an article, and all block-level tags.
PROSE_TAGS = HEADING_TAGS | frozenset(
    "blockquote caption dd dt figcaption hr li p pre summary".split()
)
LIST_TAGS = frozenset("dl figure ol table tbody td tfoot th thead tr ul".split())
BLOCK_TAGS = (
    PROSE_TAGS
    | LIST_TAGS
    | frozenset(
        """address article aside center details dialog div fieldset footer form header hgroup main
    menu nav section""".split()
    )
)

# Tags, ARIA roles and words in class names or ids that indicate boilerplate.
_BOILERPLATE_TAGS = frozenset(
    "aside audio button canvas dialog footer form label menu nav select svg template video".split()
)
_BOILERPLATE_ROLES = frozenset(
    "alert alertdialog banner complementary contentinfo dialog form menu navigation search".split()
)
_BOILERPLATE_WORDS = frozenset(
    """ad ads adsbygoogle advert advertisement advertising adverts banner breadcrumb breadcrumbs
    comment comments consent cookie cookies copyright disclaimer disqus foot footer gdpr masthead
    menu modal nav navbar navigation newsletter notice pager pagination popup promo recommended
    related replies reply respond share sharing sidebar social sponsor sponsored subscribe toolbar
    topbar widget""".split()
)

# Class names with these prefixes describe a state or topic, not the element's role in the page.
_MODIFIER_PREFIXES = ("has-", "no-", "with-", "tag-", "category-")

_ATTRIBUTE = re.compile(r"""([^\s=/]+)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|(\S*)))?""")
_NAME_WORD = re.compile(r"[A-Z]?[a-z]+|[A-Z]+(?![a-z])")
_HIDDEN_STYLE = re.compile(r"(?i)display\s*:\s*none|visibility\s*:\s*hidden")
_DIGITS = re.compile(r"\d+")


class ElementTraits(NamedTuple):
    """An element's class names and id with digits stripped, plus flags derived from its markup."""

    names: str
    is_hidden: bool
    is_apart: bool
    is_header: bool
    is_main: bool
    is_article: bool


def classify_element(tag: str, attributes: str) -> ElementTraits:
    parsed_attrs = {
        name.lower(): "".join(value) for name, *value in _ATTRIBUTE.findall(attributes)
    }
    names = f"{parsed_attrs.get('class', '')} {parsed_attrs.get('id', '')}".split()
    names = sorted(name for name in names if not name.startswith(_MODIFIER_PREFIXES))
    words = {word.lower() for name in names for word in _split_identifier(name)}
    role = parsed_attrs.get("role", "").lower()
    return ElementTraits(
        names=_DIGITS.sub("", " ".join(names)),
        is_hidden="hidden" in parsed_attrs
        or bool(_HIDDEN_STYLE.search(parsed_attrs.get("style", ""))),
        is_apart=tag in _BOILERPLATE_TAGS
        or role in _BOILERPLATE_ROLES
        or not words.isdisjoint(_BOILERPLATE_WORDS),
        is_header=tag == "header" or "header" in words,
        is_main="main" in (tag, role),
        is_article="article" in (tag, role),
    )


def _split_identifier(name: str) -> list[str]:
    """Split a name into words, skipping auto-generated parts with inner digits, like ``x3ad9f``."""
    parts = (part.rstrip("0123456789") for part in re.split("[-_]", name))
    return [
        word for part in parts if part.isalpha() for word in _NAME_WORD.findall(part)
    ]
