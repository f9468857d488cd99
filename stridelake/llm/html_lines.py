"""Parse a page into lines of text using the standard library's streaming HTML parser."""

import re
from collections import Counter
from dataclasses import dataclass
from html.parser import HTMLParser

_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_INVISIBLE_TAGS = frozenset(
    "script style title template noscript iframe object svg canvas select textarea button".split()
)

HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
PROSE_TAGS = HEADING_TAGS | frozenset(
    "p li dt dd pre blockquote figcaption caption address".split()
)
_CONTAINER_TAGS = frozenset("html body main article section div center td".split())
_BOILERPLATE_TAGS = frozenset("nav menu header footer aside dialog".split())
_BLOCK_TAGS = PROSE_TAGS | _CONTAINER_TAGS | _BOILERPLATE_TAGS
_BLOCK_TAGS |= frozenset(
    "ul ol dl table tr th figure details summary fieldset legend hgroup form hr".split()
)

# An item with an omitted end tag is implicitly closed by the next item, but only within the same list or table.
_IMPLICITLY_CLOSED_BY = {
    "li": {"li"},
    "dt": {"dt", "dd"},
    "dd": {"dt", "dd"},
    "td": {"td", "th"},
    "th": {"td", "th"},
}
_IMPLICITLY_CLOSED_BY["tr"] = {"td", "th", "tr"}

# Keywords in a class, id or role attribute that indicate boilerplate.
_BOILERPLATE_WORDS = frozenset(
    """nav navbar navigation menu breadcrumb breadcrumbs pagination pager header masthead banner topbar
    footer contentinfo copyright sidebar aside complementary widget related recommended share sharing social
    cookie cookies consent notice alert popup modal dialog ad ads advert adverts advertisement advertising
    sponsor sponsored promo newsletter subscribe signup login search comment comments reply replies""".split()
)
# Names such as 'has-sidebar' or 'tag-social' describe the article or page and do not indicate boilerplate.
_MODIFIER_WORDS = frozenset("has with no without tag category".split())

_NAME_WORD_PATTERN = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
_HIDDEN_STYLE_PATTERN = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)
# Character references with thousands of digits exceed Python's integer string conversion limit.
_OVERLONG_CHARREF_PATTERN = re.compile(r"&#[0-9]{1000,};?")


@dataclass(eq=False)
class Element:
    """An HTML element spanning the lines `[first_line, stop_line)`.

    `block` is the nearest block-level element, including this one. `container` is the outermost enclosing
    `<article>`, or else the nearest element that groups blocks. `suspect` is the nearest form or element with a
    boilerplate class, id or role. `furniture` is the outermost enclosing boilerplate tag, such as `nav`.
    """

    tag: str
    names: str = ""
    parent: "Element | None" = None
    block: "Element | None" = None
    container: "Element | None" = None
    suspect: "Element | None" = None
    furniture: str | None = None
    unseen: bool = False
    in_link: bool = False
    in_main: bool = False
    first_line: int = 0
    stop_line: int = 0


@dataclass
class Line:
    """A block's text, its link character count, and the number of tags since the previous line.

    The headline is the heading that matches the page title, falling back to any `<h1>`.
    """

    text: str
    link_chars: int
    n_tags: int
    block: Element
    in_title: bool = False
    is_headline: bool = False


def parse_lines(html: str) -> list[Line]:
    """Return a page's visible text, one line per block, with character references decoded and whitespace collapsed."""
    parser = _LineParser()
    parser.feed(_OVERLONG_CHARREF_PATTERN.sub("�", html))
    parser.close()
    _mark_headlines(parser.lines, " ".join("".join(parser.title).split()))
    return parser.lines


def _mark_headlines(lines: list[Line], title: str) -> None:
    headings = [line for line in lines if line.block.tag in HEADING_TAGS]
    for line in headings:
        line.in_title = line.text in title and (
            title.startswith(line.text) or 2 * len(line.text) > len(title)
        )
    # The title may be just the site name, in which case it matches the site header instead of the headline.
    h1_blocks = [line.block for line in headings if line.block.tag == "h1"]
    boilerplate_h1_blocks = {
        block for block in h1_blocks if block.furniture or block.suspect
    }
    site_name_blocks = (
        boilerplate_h1_blocks if boilerplate_h1_blocks != set(h1_blocks) else ()
    )
    candidates = [line for line in headings if line.block not in site_name_blocks]
    title_match = max(
        (line.text for line in candidates if line.in_title), key=len, default=None
    )
    for line in headings:
        line.is_headline = (
            line.text == title_match if title_match else line.block.tag == "h1"
        )


class _LineParser(HTMLParser):
    def __init__(self) -> None:
        super().__init__()
        self.lines: list[Line] = []
        self.title: list[str] = []
        self._open = Element("")
        self._open.block = self._open.container = self._open
        self._open_tags: Counter[str] = Counter()
        self._chunks: list[str] = []
        self._link_chars = self._n_tags = 0

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if not self._open.unseen and (tag in _BLOCK_TAGS or tag == "br"):
            self._end_line()
        if tag in _BLOCK_TAGS:
            while (
                self._open.block.tag == "p"
                or self._open.block.tag in _IMPLICITLY_CLOSED_BY.get(tag, ())
            ):
                self._close(self._open.block.tag)
        self._n_tags += 1
        if tag not in _VOID_TAGS:
            self._open = self._new_element(tag, dict(attrs))
            self._open_tags[tag] += 1

    def handle_endtag(self, tag: str) -> None:
        self._n_tags += 1
        if self._open_tags[tag]:
            self._close(tag)
        elif tag in ("p", "br"):
            self._end_line()

    def handle_data(self, data: str) -> None:
        if self._open.tag == "title" and not self._open.parent.unseen:
            self.title.append(data)
        elif not self._open.unseen:
            self._chunks.append(data)
            if self._open.in_link:
                self._link_chars += len(data.strip())

    def parse_marked_section(self, i: int, report: int = 1) -> int:
        """Parse `<![...>` as a comment, as browsers do. The base implementation may raise on it."""
        return self.parse_bogus_comment(i, report)

    def close(self) -> None:
        super().close()
        while self._open.parent:
            self._close(self._open.tag)
        self._end_line()
        self._open.stop_line = len(self.lines)

    def _new_element(self, tag: str, attributes: dict[str, str | None]) -> Element:
        parent = self._open
        element = Element(
            tag, attributes.get("class") or "", parent, first_line=len(self.lines)
        )
        is_likely_boilerplate = (
            tag == "form"
            or bool(attributes)
            and tag not in ("html", "body", "main")
            and _has_boilerplate_name(attributes)
        )
        in_article = parent.container.tag == "article"

        element.block = element if tag in _BLOCK_TAGS else parent.block
        element.container = (
            element if tag in _CONTAINER_TAGS and not in_article else parent.container
        )
        element.suspect = element if is_likely_boilerplate else parent.suspect
        element.furniture = parent.furniture or (
            tag if tag in _BOILERPLATE_TAGS else None
        )
        element.unseen = (
            parent.unseen
            or tag in _INVISIBLE_TAGS
            or _is_hidden(attributes)
            or is_likely_boilerplate
            and tag not in _BLOCK_TAGS
        )
        element.in_link = parent.in_link or tag == "a" and "href" in attributes
        element.in_main = (
            parent.in_main or tag == "main" or attributes.get("role") == "main"
        )
        return element

    def _close(self, tag: str) -> None:
        """Close the innermost open element with this tag, along with any unclosed descendants."""
        while True:
            element = self._open
            if element.block is element and not element.unseen:
                self._end_line()
            element.stop_line = len(self.lines)
            self._open_tags[element.tag] -= 1
            self._open = element.parent
            if element.tag == tag:
                return

    def _end_line(self) -> None:
        if self._chunks:
            if text := " ".join("".join(self._chunks).split()):
                self.lines.append(
                    Line(
                        text,
                        min(self._link_chars, len(text)),
                        self._n_tags,
                        self._open.block,
                    )
                )
                self._n_tags = 0
            self._chunks, self._link_chars = [], 0


def _has_boilerplate_name(attributes: dict[str, str | None]) -> bool:
    """Check whether the element's class, id or role indicates boilerplate."""
    for name in " ".join(
        attributes.get(attribute) or "" for attribute in ("class", "id", "role")
    ).split():
        words = {word.lower() for word in _NAME_WORD_PATTERN.findall(name)}
        if words & _BOILERPLATE_WORDS and not words & _MODIFIER_WORDS:
            return True
    return False


def _is_hidden(attributes: dict[str, str | None]) -> bool:
    style = attributes.get("style")
    return "hidden" in attributes or bool(style and _HIDDEN_STYLE_PATTERN.search(style))
