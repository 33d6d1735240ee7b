"""Parse HTML, including malformed markup, into a tree of block elements with text blocks as leaves."""

from __future__ import annotations

import re
from collections import Counter
from html import unescape

# Node kinds.
KINDS = range(14)
(
    TEXT,
    PAGE,
    BOX,
    ARTICLE,
    MAIN,
    HEADLINE,
    HEADING,
    PARAGRAPH,
    LIST,
    ITEM,
    TABLE,
    CELL,
    QUOTE,
    FORM,
) = KINDS
# Role hints inferred from an element's tag or attributes. FURNITURE_MARK denotes boilerplate.
MARKS = range(4)
UNMARKED, CONTENT_MARK, HEADER_MARK, FURNITURE_MARK = MARKS

# Node kind for each block element. All other elements are inline and do not split the surrounding text block.
_KIND_BY_TAG = {
    tag: kind
    for kind, tags in {
        BOX: "div section center nav aside header footer hgroup details dialog",
        ARTICLE: "article",
        MAIN: "main",
        HEADLINE: "h1",
        HEADING: "h2 h3 h4 h5 h6",
        PARAGRAPH: "p address caption figcaption legend summary",
        LIST: "ul ol dl menu",
        ITEM: "li dt dd",
        TABLE: "table tr",
        CELL: "td th",
        QUOTE: "blockquote pre figure",
        FORM: "form fieldset",
    }.items()
    for tag in tags.split()
}
_MARK_BY_TAG = {"header": HEADER_MARK} | dict.fromkeys(
    ["nav", "aside", "footer", "menu", "dialog", "form"], FURNITURE_MARK
)
# Elements whose content is not page text. Raw text elements extend to the end of the page if unclosed.
_RAW_TAGS = ("script", "style", "title", "textarea")
_SKIPPED_TAGS = (
    *_RAW_TAGS,
    "noscript",
    "template",
    "svg",
    "iframe",
    "object",
    "video",
    "audio",
    "select",
    "button",
)
# Inline elements that are skipped when hidden by their attributes.
_HIDEABLE_TAGS = ("span", "font", "ins", "small", "sup", "label")
# Skipped or hideable elements that can contain nested elements with the same tag.
_NESTING_TAGS = ("template", "svg", "object", *_HIDEABLE_TAGS)
# Open elements that each start tag implicitly closes, since their end tags are optional.
_IMPLICITLY_CLOSED_BY = {
    "li": {"li"},
    "dt": {"dt", "dd"},
    "dd": {"dt", "dd"},
    "td": {"td", "th"},
    "th": {"td", "th"},
}
_IMPLICITLY_CLOSED_BY["tr"] = {"td", "th", "tr"}

_NAMING_ATTRIBUTES = frozenset(["class", "id", "role", "itemprop"])
# Keywords in those attributes that indicate menus, footers, sidebars, notices, adverts, forms or comments.
_BOILERPLATE_WORDS = frozenset(
    """nav navbar navigation menu breadcrumb breadcrumbs crumbs pagination pager toolbar topbar
    footer foot contentinfo copyright legal
    sidebar side aside complementary rail widget related recommended popular trending tags share sharing social byline
    notice cookie cookies consent gdpr banner alert popup modal dialog overlay paywall
    ad ads advert adverts advertisement advertising adsbygoogle sponsor sponsored promo promotion
    newsletter subscribe signup login search
    comment comments reply replies respond discussion""".split()
)
# Keywords for page or article headers, and for the main content.
_HEADER_WORDS = frozenset("header head masthead".split())
_CONTENT_WORDS = frozenset("article content main post entry story body text".split())

_MARKUP_PATTERN = re.compile(
    r"""<(/?)([a-zA-Z][^\s/>]*+)((?:[^>=]++|=\s*+(?:"[^"]*+"|'[^']*+')?+)*+)>?"""
    r"""|<!(?=--).*?(?:-->|\Z)|<[!?][^>]*+>?""",
    re.DOTALL,
)
_ATTRIBUTE_PATTERN = re.compile(r"""([^\s=]++)(?:\s*+=\s*+("[^"]*+"|'[^']*+'|\S*+))?""")
# Ignore names like 'has-sidebar' or 'tag-social' and letters within generated ids: neither describes the element's role.
_NAME_WORD_PATTERN = re.compile(
    r"(?<![\w-])(?:has|with|no|tag|category)-\S*|\d[^\W_]*|([A-Z]?[a-z]+|[A-Z]+)"
)
_HIDDEN_STYLE_PATTERN = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)
_END_TAG_PATTERNS = {
    tag: re.compile(rf"</{tag}(?![^\s/>])[^>]*+>?", re.IGNORECASE)
    for tag in _SKIPPED_TAGS + _HIDEABLE_TAGS
}
_START_OR_END_TAG_PATTERNS = {
    tag: re.compile(rf"<(/?){tag}(?![^\s/>])[^>]*+>?", re.IGNORECASE)
    for tag in _NESTING_TAGS
}


class BlockTree:
    """A parsed page, with its `nodes` in document order and the content of its text blocks in `texts`.

    Each node is (parent, depth, kind, mark, character count, link character count). Texts have
    character references decoded and whitespace collapsed to single spaces.
    """

    def __init__(self, html: str):
        self.nodes = [(0, 0, PAGE, UNMARKED, 0, 0)]
        self.texts = []
        self._open, self._n_open = [("", 0)], Counter()
        self._pieces = []
        self._link_chars = 0
        self._link_depth = 0
        self._unbalanced = set()
        self._never_closed = set()
        position = 0
        while markup := _MARKUP_PATTERN.search(html, position):
            if markup.start() > position:
                self._add_text(html[position : markup.start()])
            position = markup.end()
            closing, tag, attributes = markup.groups()
            tag = tag and tag.lower()
            if tag in _KIND_BY_TAG:
                self._end_block()
                self._close(tag) if closing else self._start(tag, attributes)
            elif tag == "a":
                self._link_depth = (
                    len(self._open)
                    if not closing and "href" in attributes.lower()
                    else 0
                )
            elif tag in ("br", "hr"):
                self._end_block()
            elif (
                tag in _END_TAG_PATTERNS
                and not closing
                and not attributes.endswith("/")
            ):
                if tag in _SKIPPED_TAGS or any(
                    _is_hiding_attribute(*attribute)
                    for attribute in _ATTRIBUTE_PATTERN.findall(attributes)
                ):
                    position = self._skip(html, tag, position)
        self._add_text(html[position:])
        self._end_block()

    def _skip(self, html: str, tag: str, position: int) -> int:
        """Return the offset to resume parsing at after the element open at `position`. Failed searches are cached."""
        if tag in _NESTING_TAGS and tag not in self._unbalanced:
            depth = 1
            for tag_match in _START_OR_END_TAG_PATTERNS[tag].finditer(html, position):
                depth += -1 if tag_match[1] else not tag_match[0].endswith("/>")
                if not depth:
                    return tag_match.end()
            self._unbalanced.add(tag)
        if tag not in self._never_closed and (
            end_match := _END_TAG_PATTERNS[tag].search(html, position)
        ):
            return end_match.end()
        self._never_closed.add(tag)
        return len(html) if tag in _RAW_TAGS else position

    def _add_text(self, raw_text: str) -> None:
        self._pieces.append(text := _decode_entities(raw_text))
        if self._link_depth:
            self._link_chars += len(text.strip())

    def _end_block(self) -> None:
        if self._pieces:
            if text := " ".join("".join(self._pieces).split()):
                link_chars = min(self._link_chars, len(text))
                self.nodes.append(
                    (
                        self._open[-1][1],
                        len(self._open),
                        TEXT,
                        UNMARKED,
                        len(text),
                        link_chars,
                    )
                )
                self.texts.append(text)
            self._pieces, self._link_chars = [], 0

    def _start(self, tag: str, attributes: str) -> None:
        while (
            innermost := self._open[-1][0]
        ) == "p" or innermost in _IMPLICITLY_CLOSED_BY.get(tag, ()):
            self._close(innermost)
        mark = max(
            _MARK_BY_TAG.get(tag, UNMARKED),
            _mark(tag, attributes) if attributes else UNMARKED,
        )
        self.nodes.append(
            (self._open[-1][1], len(self._open), _KIND_BY_TAG[tag], mark, 0, 0)
        )
        self._open.append((tag, len(self.nodes) - 1))
        self._n_open[tag] += 1

    def _close(self, tag: str) -> None:
        closed_tag = None
        while self._n_open[tag] and closed_tag != tag:
            closed_tag, _ = self._open.pop()
            self._n_open[closed_tag] -= 1
        if self._link_depth > len(self._open):
            self._link_depth = 0


def _decode_entities(raw_text: str) -> str:
    try:
        return unescape(raw_text)
    except ValueError:
        # A numeric character reference with thousands of digits exceeds Python's int conversion limit.
        return unescape(re.sub(r"&#\d{99,};?", "\ufffd", raw_text))


def _is_hiding_attribute(name: str, value: str) -> bool:
    return (
        name.lower() == "hidden"
        or name.lower() == "style"
        and bool(_HIDDEN_STYLE_PATTERN.search(value))
    )


def _mark(tag: str, attributes: str) -> int:
    # Ignore heading ids, which are usually generated from the heading text.
    words = set()
    naming_attrs = (
        _NAMING_ATTRIBUTES - {"id"}
        if _KIND_BY_TAG[tag] in (HEADLINE, HEADING)
        else _NAMING_ATTRIBUTES
    )
    for name, value in _ATTRIBUTE_PATTERN.findall(attributes):
        if _is_hiding_attribute(name, value):
            return FURNITURE_MARK
        if name.lower() in naming_attrs:
            words.update(map(str.lower, _NAME_WORD_PATTERN.findall(value)))
    if words & _BOILERPLATE_WORDS:
        return FURNITURE_MARK
    return (
        HEADER_MARK
        if words & _HEADER_WORDS
        else CONTENT_MARK if words & _CONTENT_WORDS else UNMARKED
    )
