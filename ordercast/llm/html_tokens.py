"""Lenient single-pass HTML tokenizer that splits a page into tags and text runs."""

import re
from collections import Counter
from collections.abc import Iterator
from functools import lru_cache
from html import unescape
from typing import NamedTuple

# Raw text elements (content is not markup), void elements (no content) and inline elements.
RAW_TEXT_TAGS = {
    "script",
    "style",
    "title",
    "textarea",
    "noscript",
    "iframe",
    "noembed",
    "noframes",
}
VOID_TAGS = set(
    "area base br col embed hr img input link meta param source track wbr".split()
)
INLINE_TAGS = set(
    "a abbr b bdi bdo big cite code data del dfn em font i img ins kbd label mark q s samp small "
    "span strike strong sub sup time tt u var wbr".split()
)
# Standard structural elements. All unlisted tag names share a single feature.
STRUCTURAL_TAGS = set(
    "address article blockquote body caption center colgroup dd details div dl dt fieldset "
    "figcaption figure h1 h2 h3 h4 h5 h6 head hgroup html legend li main ol p picture pre section "
    "summary table tbody td tfoot th thead tr ul".split()
)
_STANDARD_TAGS = VOID_TAGS | INLINE_TAGS | STRUCTURAL_TAGS

# Tags, and keywords in class, id and role attributes, that identify non-article boilerplate.
BOILERPLATE_TAGS = set(
    "aside audio button canvas dialog footer form header menu nav object select svg template "
    "video".split()
)
BOILERPLATE_KEYWORDS = set(
    "ad ads advert adverts advertisement advertising alert banner breadcrumb breadcrumbs comment "
    "comments complementary consent contentinfo cookie cookies dialog footer gdpr header masthead "
    "menu modal nav navbar navigation newsletter notice pagination popup promo related replies "
    "reply share sidebar social sponsor sponsored subscribe toolbar widget".split()
)
# Prefixes of class names that describe a layout or a topic, such as "has-sidebar".
QUALIFIERS = {"category", "has", "no", "tag", "with", "without"}

# How strongly the markup indicates that a token is article content.
UNMARKED, IN_MAIN, IN_ARTICLE = range(3)
_CONTENT_MARKERS = {"main": IN_MAIN, "article": IN_ARTICLE}

WORD = "word"
LINK_WORD = "link word"
FURNITURE = "furniture"

_MARKUP = re.compile(
    r"""<(?:(/?)([A-Za-z][^\s/>]*+)((?:[^>=]++|=\s*+"[^"]*+"|=\s*+'[^']*+'|=)*+)>?"""
    r"|!--(?:-?>|.*?(?:--!?>|\Z))|[!?/][^>]*+>?)",
    re.DOTALL,
)
_ATTRIBUTE = re.compile(r"""([^\s=/]++)(?:\s*+=\s*+("[^"]*+"|'[^']*+'|\S*+))?""")
_RAW_TEXT_END = {
    name: re.compile(rf"</{name}(?![^\s/>])[^>]*+>?|\Z", re.I) for name in RAW_TEXT_TAGS
}


class Token(NamedTuple):
    """A tag (``<p>``, ``</p>``), a run of ``count`` words, or an entire boilerplate element."""

    feature: str
    count: int
    text: str
    mark: int


class _Element(NamedTuple):
    name: str
    mark: int
    furniture: str | None


def tokenize(html: str) -> list[Token]:
    """Tokenize an HTML page. An end tag implicitly closes any unclosed descendants."""
    tokens = []
    open_elements = [_Element("", UNMARKED, None)]
    open_counts = Counter()
    for text, closing, name, attributes in _scan_markup(html):
        parent = open_elements[-1]
        if text and not parent.furniture:
            text = unescape(text)
            feature = LINK_WORD if open_counts["a"] else WORD
            tokens.append(Token(feature, len(text.split()), text, parent.mark))
        if not name:
            continue
        if open_counts[name] and (
            closing or (name == parent.name and name in ("p", "li", "a"))
        ):
            while (closed_element := open_elements.pop()).name != name:
                open_counts[closed_element.name] -= 1
            open_counts[name] -= 1
            parent = open_elements[-1]
            if closing and closed_element.furniture:
                continue
        separator = "" if name in INLINE_TAGS else " "
        element = parent if closing else _create_element(name, attributes, parent)
        if not element.furniture:
            tag_type = name if name in _STANDARD_TAGS else "custom"
            tokens.append(Token(f"<{closing}{tag_type}>", 1, separator, parent.mark))
        elif not parent.furniture:
            tokens.append(Token(FURNITURE, 1, separator, parent.mark))
        if not (
            closing or name in VOID_TAGS or (name == "svg" and attributes.endswith("/"))
        ):
            open_elements.append(element)
            open_counts[name] += 1
    return tokens


def _scan_markup(html: str) -> Iterator[tuple[str, str, str, str]]:
    """Yield each text run with the closing slash, name and attributes of the following tag.

    The name is empty for ignored markup and at the end of the input.
    """
    pos = 0
    while markup := _MARKUP.search(html, pos):
        closing, name, attributes = markup.groups("")
        text = html[pos : markup.start()]
        pos = markup.end()
        name = name.lower()
        if name in RAW_TEXT_TAGS and not closing:
            pos = _RAW_TEXT_END[name].search(html, pos).end()
        yield text, closing, "" if name in RAW_TEXT_TAGS else name, attributes
    yield html[pos:], "", "", ""


def _create_element(name: str, attributes: str, parent: _Element) -> _Element:
    has_boilerplate_attrs = name not in (
        "html",
        "body",
        "main",
    ) and _has_boilerplate_attributes(attributes)
    # Some sites wrap the whole page in a form, and some never close their menu or header.
    in_wrapper = parent.furniture in ("form", "nav", "header")
    is_content_root = name == "main" or (name == "article" and in_wrapper)
    boilerplate_tag = None if is_content_root else parent.furniture
    if has_boilerplate_attrs or name in BOILERPLATE_TAGS:
        boilerplate_tag = name
    return _Element(
        name, max(parent.mark, _CONTENT_MARKERS.get(name, UNMARKED)), boilerplate_tag
    )


@lru_cache(maxsize=1024)
def _has_boilerplate_attributes(attributes: str) -> bool:
    for key, value in _ATTRIBUTE.findall(attributes.lower()):
        if key == "hidden" or (
            key == "style" and "display:none" in value.replace(" ", "")
        ):
            return True
        if key in ("class", "id", "role"):
            name_parts = (re.findall("[a-z]+", name) for name in value.split())
            if any(
                BOILERPLATE_KEYWORDS.intersection(p) and p[0] not in QUALIFIERS
                for p in name_parts
            ):
                return True
    return False
