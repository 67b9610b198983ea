"""Lenient HTML tokenizer that turns a page, even a malformed one, into a flat sequence of tags and text runs."""

from __future__ import annotations

import html
import re
from collections import Counter
from typing import NamedTuple

_MARKUP = re.compile(
    r"""<!--.*?(?:-->|\Z)
    | <(?P<raw>script|style|title|textarea)(?=[\s/>]).*?(?:</(?P=raw)\s*>|\Z)
    | <(?P<closes>/?)(?P<name>[a-z][^\s/>]*)(?P<attributes>(?:=\s*"[^"]*"|=\s*'[^']*'|[^>])*+)(?:>|\Z)
    | <[!?/][^>]*(?:>|\Z)""",
    re.ASCII | re.IGNORECASE | re.DOTALL | re.VERBOSE,
)
_ATTRIBUTE = re.compile(r"""([^\s=/]+)(?:\s*=\s*("[^"]*"|'[^']*'|\S*))?""")
_OVERLONG_NUMBER = re.compile(r"&#0*+\d{8,};?")

# HTML element categories: void (no end tag), inline, and implicitly closed by the next element of the same name.
_VOID_ELEMENTS = frozenset(
    "area base br col embed hr img input link meta source track wbr".split()
)
_INLINE_ELEMENTS = frozenset(
    "a abbr b bdi bdo big cite code data del dfn em font i img ins kbd mark q s samp small span strike strong sub "
    "sup time tt u var wbr".split()
)
_OPTIONAL_END_TAG_ELEMENTS = frozenset("dd dt li option p td th tr".split())

# Boilerplate is identified by tag name, or by a keyword in the element's class, id or role.
_BOILERPLATE_ELEMENTS = frozenset(
    "aside button dialog footer form header iframe menu nav noscript select svg template".split()
)
_BOILERPLATE_KEYWORDS = frozenset(
    "ad ads advert advertisement adverts banner breadcrumb breadcrumbs comment comments complementary consent "
    "contentinfo cookie cookies footer header masthead menu modal nav navbar navigation newsletter notice pagination "
    "popup promo related replies reply share sidebar social sponsor sponsored subscribe widget".split()
)
LANDMARKS = ("article", "main")


class Token(NamedTuple):
    """A tag, a collapsed boilerplate subtree, or a run of decoded ``text`` named after its enclosing element."""

    name: str
    landmark: str | None
    text: str
    is_text: bool = False


class _OpenElement(NamedTuple):
    name: str
    block: str
    landmark: str | None
    is_furniture: bool


def tokenize(page: str) -> list[Token]:
    """Tokenize a page, skipping comments, scripts and styles. Tags that separate words have a space as their text.

    If all text is classified as boilerplate, assume a wrapper element was misclassified and retry with ``article``
    elements exempt.
    """
    tokens = _tokenize(page, ("html", "body"))
    return (
        tokens
        if any(token.text.strip() for token in tokens)
        else _tokenize(page, ("html", "body", "article"))
    )


def _tokenize(page: str, exempt_tags: tuple[str, ...]) -> list[Token]:
    tokens: list[Token] = []
    stack = [_OpenElement("", "body", None, False)]
    open_counts = Counter()

    def add_text(text: str) -> None:
        if text and not stack[-1].is_furniture:
            tokens.append(
                Token(
                    "a" if open_counts["a"] else stack[-1].block,
                    stack[-1].landmark,
                    _decode_entities(text),
                    True,
                )
            )

    def close_element(name: str) -> _OpenElement:
        while True:
            open_counts[(element := stack.pop()).name] -= 1
            if element.name == name:
                return element

    position = 0
    for match in _MARKUP.finditer(page):
        add_text(page[position : match.start()])
        position = match.end()
        if not match["name"]:
            continue
        name = match["name"].lower()
        separator = "" if name in _INLINE_ELEMENTS else " "
        if match["closes"]:
            element = close_element(name) if open_counts[name] else stack[-1]
            if not element.is_furniture:
                tokens.append(Token(f"/{name}", element.landmark, separator))
            continue

        if separator and name not in _VOID_ELEMENTS:
            while stack[-1].name in _INLINE_ELEMENTS and stack[-1].block == "p":
                close_element(stack[-1].name)
            if stack[-1].name in _OPTIONAL_END_TAG_ELEMENTS and stack[-1].name in (
                "p",
                name,
            ):
                close_element(stack[-1].name)
        parent, element = stack[-1], _open_element(
            name, match["attributes"], stack[-1], exempt_tags
        )
        if not element.is_furniture:
            tokens.append(Token(name, element.landmark, separator))
        elif not parent.is_furniture:
            tokens.append(Token("furniture", parent.landmark, separator))
        if name not in _VOID_ELEMENTS and not (
            name == "svg" and match["attributes"].endswith("/")
        ):
            stack.append(element)
            open_counts[name] += 1
    add_text(page[position:])
    return tokens


def _open_element(
    name: str, raw_attrs: str, parent: _OpenElement, exempt_tags: tuple[str, ...]
) -> _OpenElement:
    attrs = {
        key: value.strip("\"'") for key, value in _ATTRIBUTE.findall(raw_attrs.lower())
    }
    identifiers = " ".join(
        attrs.get(key, "") for key in ("class", "id", "role")
    ).split()
    # Ignore classes such as "has-sidebar", which describe the surrounding layout rather than the element itself.
    words = {
        word
        for ident in identifiers
        for word in re.split(r"[\W_\d]+", re.sub(r"\b(has|with|no)[-_].*", "", ident))
    }
    boilerplate_hints = (words & _BOILERPLATE_KEYWORDS) | (
        {name} & _BOILERPLATE_ELEMENTS
    )
    if parent.landmark == "article":
        # A header inside an article contains the headline, so it is not boilerplate.
        boilerplate_hints.discard("header")
    is_hidden = "hidden" in attrs or "display:none" in attrs.get("style", "").replace(
        " ", ""
    )
    is_main = name == "main" or attrs.get("role") == "main"
    is_exempt = is_main or name in exempt_tags
    landmark = (
        "article"
        if name == "article"
        else parent.landmark or ("main" if is_main else None)
    )
    is_boilerplate = not is_exempt and (
        parent.is_furniture or is_hidden or bool(boilerplate_hints)
    )
    return _OpenElement(
        name,
        parent.block if name in _INLINE_ELEMENTS else name,
        landmark,
        is_boilerplate,
    )


def _decode_entities(text: str) -> str:
    """Decode HTML character references, replacing overlong numeric references with U+FFFD."""
    if "&#" in text:
        text = re.sub(r"&#0+(?=\d)", "&#", _OVERLONG_NUMBER.sub("\ufffd", text))
    return html.unescape(text)
