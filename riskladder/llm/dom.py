"""A lenient HTML parser that extracts block elements and their text."""

import re
from collections import Counter
from dataclasses import dataclass, field
from functools import lru_cache
from html import unescape

# HTML tag names, grouped by parsing behaviour.
RAW_TEXT_TAGS = "script style title textarea noscript iframe template".split()
IGNORED_TAGS = frozenset(
    "html head body base link meta area col embed img input param source track wbr".split()
)
LINE_BREAK_TAGS = frozenset("br hr".split())
INLINE_TAGS = frozenset(
    "a abbr b bdi bdo big cite code data del dfn em font i ins kbd label mark nobr q rp rt ruby s samp small span "
    "strike strong sub sup time tt u var".split()
)
WIDGET_TAGS = frozenset("button select svg canvas object video audio".split())
HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())

# Markup that signals boilerplate rather than article content: tag names, ARIA roles, and class or id keywords.
BOILERPLATE_TAGS = (
    frozenset("nav header footer aside form menu dialog".split()) | WIDGET_TAGS
)
BOILERPLATE_ROLES = frozenset(
    "navigation banner contentinfo complementary search form menu menubar dialog alert".split()
)
BOILERPLATE_KEYWORDS = (
    "ad ads advert adverts advertisement advertising banner breadcrumb breadcrumbs comment comments consent cookie "
    "cookies copyright footer header masthead menu modal nav navbar navigation newsletter notice pagination popup "
    "promo related replies share sharing sidebar social sponsor sponsored subscribe widget"
).split()

# Maps a start tag to the open elements it implicitly closes.
_IMPLICITLY_CLOSED_BY = {
    "li": {"li"},
    "dt": {"dt", "dd"},
    "dd": {"dt", "dd"},
    "td": {"td", "th"},
    "th": {"td", "th"},
}
_IMPLICITLY_CLOSED_BY |= {
    "tr": {"td", "th", "tr"},
    "option": {"option"},
} | dict.fromkeys(HEADING_TAGS | {"p"}, HEADING_TAGS)

_MARKUP = re.compile(
    rf"""<(?:!--(?:-?>|.*?(?:-->|\Z))
    |({"|".join(RAW_TEXT_TAGS)})(?=[\s/>]).*?(?:</\1(?=[\s/>])[^>]*>|\Z)
    |(/?)([a-z][^\s/>]*+)((?:[^>=]++|=\s*+"[^"]*+"|=\s*+'[^']*+'|=)*+)(?:>|\Z)
    |[!?/][^>]*+(?:>|\Z))""",
    re.DOTALL | re.IGNORECASE | re.VERBOSE | re.ASCII,
)
_ATTRIBUTE = re.compile(r"""([^\s=/]+)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|(\S*)))?""")
_BOILERPLATE_NAME = re.compile(
    rf"(?<![a-z])(?<!has-)(?<!with-)(?<!no-)(?:{'|'.join(BOILERPLATE_KEYWORDS)})(?![a-z])"
)
_INVISIBLE_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden")
_CAMEL_CASE_BOUNDARY = re.compile(r"(?<=[a-z])(?=[A-Z])")
_DIGITS = re.compile(r"\d+")

# Truncate to eight digits: that already exceeds the Unicode range, and int() rejects strings with thousands of digits.
_NUMERIC_CHAR_REF = re.compile(r"&#0*([0-9]{1,8})[0-9]*")


@dataclass(slots=True, eq=False)
class Element:
    """A block element.

    ``name`` is its class and id with digits removed, ``is_furniture`` flags boilerplate or hidden elements, and
    ``own_text`` excludes the text of child elements.
    """

    tag: str
    name: str = ""
    is_furniture: bool = False
    parent: "Element | None" = None
    children: list["Element"] = field(default_factory=list)
    own_text: list[str] = field(default_factory=list)
    n_chars: int = 0
    n_link_chars: int = 0


@dataclass(frozen=True)
class Page:
    """A parsed HTML page.

    ``elements`` lists parents before children. ``pieces`` holds (element, text) fragments in document order, with
    ``None`` as the element for separators.
    """

    elements: list[Element]
    pieces: list[tuple[Element | None, str]]

    def text(self, selected: set[Element]) -> str:
        """Return the text directly inside the selected elements, with single spaces between words and blocks."""
        return " ".join(
            "".join(
                text
                for element, text in self.pieces
                if element is None or element in selected
            ).split()
        )


def parse(html: str) -> Page:
    """Parse any string as HTML. Unclosed elements are closed as in a browser, and unmatched end tags are ignored."""
    parser = _PageParser()
    parts = _MARKUP.split(_NUMERIC_CHAR_REF.sub(r"&#\1", html))
    parser.text(parts[0])
    for slash, tag, attributes, text in zip(
        parts[2::5], parts[3::5], parts[4::5], parts[5::5]
    ):
        tag = tag and tag.lower()
        if tag in LINE_BREAK_TAGS:
            parser.gap()
        elif slash:
            parser.end(tag)
        elif (
            tag
            and tag not in IGNORED_TAGS
            and not (tag == "svg" and attributes.endswith("/"))
        ):
            parser.start(tag, attributes)
        if text:
            parser.text(text)
    return parser.page


class _PageParser:
    """Stack-based ``Page`` builder. Inline tags are pushed too, but map to their enclosing block unless boilerplate."""

    def __init__(self) -> None:
        self.page = Page([Element("body")], [])
        self.stack = [("", self.page.elements[0])]
        self.n_open: Counter[str] = Counter()

    def gap(self) -> None:
        self.page.pieces.append((None, " "))

    def text(self, text: str) -> None:
        element, text = self.stack[-1][1], unescape(text)
        self.page.pieces.append((element, text))
        if n_chars := len(text.strip()):
            element.own_text.append(text)
            element.n_chars += n_chars
            element.n_link_chars += n_chars if self.n_open["a"] else 0

    def start(self, tag: str, attributes: str) -> None:
        is_block = tag not in INLINE_TAGS and tag not in WIDGET_TAGS
        if is_block:
            self.gap()
            while (
                open_tag := self.stack[-1][1].tag
            ) == "p" or open_tag in _IMPLICITLY_CLOSED_BY.get(tag, ()):
                self._pop_through(open_tag)
        elif tag == "a":
            self.end(tag)
        element = self.stack[-1][1]
        semantic_tag, name, is_boilerplate = _parse_start_tag(tag, attributes)
        # In syntax-highlighted code, a span with class 'comment' is content, not boilerplate.
        if is_block or (
            is_boilerplate and not self.n_open["pre"] and not self.n_open["code"]
        ):
            element = Element(semantic_tag, name, is_boilerplate, element)
            element.parent.children.append(element)
            self.page.elements.append(element)
        self.stack.append((tag, element))
        self.n_open[tag] += 1

    def end(self, tag: str) -> None:
        if tag not in INLINE_TAGS:
            self.gap()
        if self.n_open[tag]:
            self._pop_through(tag)

    def _pop_through(self, tag: str) -> None:
        while True:
            popped, _ = self.stack.pop()
            self.n_open[popped] -= 1
            if popped == tag:
                return


@lru_cache(4096)
def _parse_start_tag(tag: str, attributes: str) -> tuple[str, str, bool]:
    """Return the semantic tag, the normalized class and id, and whether the element is boilerplate or hidden."""
    attrs = {
        name.lower(): "".join(value) for name, *value in _ATTRIBUTE.findall(attributes)
    }
    class_and_id = _CAMEL_CASE_BOUNDARY.sub(
        "-", f"{attrs.get('class', '')} {attrs.get('id', '')}"
    )
    name = _DIGITS.sub("", class_and_id).lower().strip()
    role = attrs.get("role", "").lower()
    is_hidden = "hidden" in attrs or _INVISIBLE_STYLE.search(
        attrs.get("style", "").lower()
    )
    # Skip headings, whose class or id is often derived from the heading text.
    has_boilerplate_name = tag not in HEADING_TAGS and _BOILERPLATE_NAME.search(name)
    is_boilerplate = (
        tag in BOILERPLATE_TAGS
        or role in BOILERPLATE_ROLES
        or bool(is_hidden or has_boilerplate_name)
    )
    return role if role in ("main", "article") else tag, name, is_boilerplate
