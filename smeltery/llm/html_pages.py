"""Parse an HTML page into a token sequence and text blocks.

A token is an element start, an element end or a text block. Its hash also depends on its ancestor elements,
so the same tag has different roles in a menu and in an article. Markup tokens are even and text tokens are odd.
"""

import re
from collections import defaultdict
from html import unescape

import xxhash

# The standard library parser would dominate the job's runtime, mostly by parsing irrelevant attributes.
MARKUP_PATTERN = re.compile(
    r"""<(?:
        (script|style|textarea|title)(?=[\s/>]) .*? (?:</\1[^>]*>|\Z)
        | (/?) ([a-z][^\s/>]*+) ((?:[^>=]++|=\s*+(?:"[^"]*+"|'[^']*+')?)*+) >?
        | !-- .*? (?:-->|\Z)
        | [!?/][^>]*+ >?
    )""",
    re.VERBOSE | re.DOTALL | re.IGNORECASE | re.ASCII,
)
ATTRIBUTE_PATTERN = re.compile(r"""([^\s=/]+)(?:\s*=\s*("[^"]*"|'[^']*'|\S*))?""")
RELEVANT_ATTRIBUTE_PATTERN = re.compile(r"(?:class|id|role|style)\s*=|hidden")

# HTML tags grouped by how they affect text extraction.
VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
INLINE_TAGS = frozenset(
    "a abbr b bdi bdo big cite code data del dfn em font i ins kbd label mark nobr q ruby s samp small span "
    "strike strong sub sup time tt u var".split()
)
SKIPPED_TAGS = frozenset(
    "audio button canvas iframe noscript object select svg template video".split()
)
PARAGRAPH_TAGS = frozenset(
    "address blockquote caption dd dl dt figcaption figure h1 h2 h3 h4 h5 h6 li ol p pre summary ul".split()
)
BOILERPLATE_TAGS = frozenset("aside dialog footer form header menu nav".split())
# The open elements that a start tag implicitly closes. Any non-inline element closes a paragraph.
IMPLIED_END_TAGS = {
    tag: group for group in ({"li"}, {"dd", "dt"}, {"td", "th"}) for tag in group
} | {"tr": {"td", "th", "tr"}}
# Keywords in a class, id or role attribute that mark an element as boilerplate.
BOILERPLATE_KEYWORDS = frozenset(
    "ad ads advert advertisement banner breadcrumb breadcrumbs comment comments complementary consent "
    "contentinfo cookie cookies footer header masthead menu modal nav navbar navigation newsletter notice "
    "pagination popup promo related replies share sidebar social sponsor sponsored subscribe widget".split()
)
# Sites also use these to wrap a whole page or an article header, so they are ignored on a headline's ancestors.
WRAPPER_MARKERS = frozenset({"form", "header", "sidebar", "widget"})
HIDDEN_STYLE_PATTERN = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden")
# Class names such as "has-comments" or "tag-social" describe an element's content, not its purpose.
NAME_WORD_PATTERN = re.compile(r"(?<!\S)(?:has|no|with|tag|category)[-_]\S*|([a-z]+)")
DIGITS_PATTERN = re.compile(r"\d+")


class Element:
    """A block-level element, or any element whose text is skipped."""

    def __init__(
        self,
        place: int,
        tag: str,
        name: str,
        parent: "Element | None",
        markers: frozenset,
        is_skipped: bool,
    ):
        self.place = place
        self.tag = tag
        self.parent = parent
        self.is_unread = is_skipped
        self.marks = markers
        """The element's boilerplate markers. After parsing, also includes those of its ancestors."""
        self.role: int = _hash_token(f"{tag}.{name}", parent.role if parent else 0) & ~3
        self.container: Element = (
            parent.container if parent and tag in PARAGRAPH_TAGS else self
        )
        """The nearest ancestor-or-self that is not a paragraph-level element."""
        self.article: Element | None = (
            self if tag == "article" else parent and parent.article
        )


class Block:
    """Text between two block-level tags. ``place`` is its index in the page's token sequence."""

    def __init__(self, place: int, text: str, link_chars: int, element: Element):
        self.place = place
        self.text = text
        self.link_chars = min(link_chars, len(text))
        self.element = element


class Page:
    """A parsed page with its ``tokens``, ``elements`` and ``blocks`` in document order. Missing end tags are inferred."""

    def __init__(self, html: str):
        root = Element(0, "", "", None, frozenset(), False)
        self.tokens = [root.role]
        self.elements = [root]
        self.blocks = []
        self._open = [root]
        self._open_tags = defaultdict(int)
        self._text = []
        self._link_chars = 0
        self._in_link = False
        parts = iter([*MARKUP_PATTERN.split(html), *[None] * MARKUP_PATTERN.groups])
        for text, _, is_end_tag, tag, attributes in zip(
            *[parts] * (1 + MARKUP_PATTERN.groups), strict=True
        ):
            if text and not self._open[-1].is_unread:
                self._text.append(unescape(text))
                self._link_chars += len(text) * self._in_link
            if is_end_tag:
                self._end_tag(tag.lower())
            elif tag:
                self._start_tag(tag.lower(), attributes.lower())
        while self._open:
            self._close_element()
        for element in self.elements[1:]:
            element.marks |= element.parent.marks

    def _start_tag(self, tag: str, attributes: str) -> None:
        if tag in VOID_TAGS:
            if tag in ("br", "hr") and not self._open[-1].is_unread:
                self._end_block()
            return
        name, markers, is_hidden = _parse_attributes(tag, attributes)
        is_phrasing = tag in INLINE_TAGS or tag in SKIPPED_TAGS
        while not is_phrasing and (
            self._open[-1].tag in ("p", "head")
            or self._open[-1].tag in IMPLIED_END_TAGS.get(tag, ())
        ):
            self._close_element()
        # Inside <pre>, a span named "comment" is part of the code, not boilerplate.
        is_inline_boilerplate = (
            tag in INLINE_TAGS and bool(markers) and not self._open_tags["pre"]
        )
        is_skipped = (
            self._open[-1].is_unread
            or is_hidden
            or is_inline_boilerplate
            or tag in SKIPPED_TAGS
        )
        if tag in INLINE_TAGS and not is_skipped:
            self._in_link |= tag == "a"
            return
        element = Element(
            len(self.tokens), tag, name, self._open[-1], markers, is_skipped
        )
        if not is_skipped:
            self._end_block()
            self.tokens.append(element.role)
            self.elements.append(element)
            if tag in ("h1", "main"):
                self._unmark_wrappers(tag)
        self._open.append(element)
        self._open_tags[tag] += 1
        if is_skipped and attributes.endswith("/"):
            self._close_element()

    def _end_tag(self, tag: str) -> None:
        self._in_link &= tag != "a"
        target_depth = self._open_tags[tag] - 1
        while 0 <= target_depth < self._open_tags[tag]:
            self._close_element()

    def _unmark_wrappers(self, tag: str) -> None:
        """Clear boilerplate markers on ancestors of ``<main>`` and on an article that contains a headline.

        Other ancestors of a headline lose only their wrapper markers, and a site header stays boilerplate.
        """
        for element in [element for element in self._open if element.marks]:
            wrapper_markers = (
                WRAPPER_MARKERS if element.article else WRAPPER_MARKERS - {"header"}
            )
            element.marks = (
                frozenset()
                if tag == "main" or element.tag == "article"
                else element.marks - wrapper_markers
            )

    def _close_element(self) -> None:
        if not self._open[-1].is_unread:
            self._end_block()
            self.tokens.append(self._open[-1].role | 2)
            self._in_link = False
        self._open_tags[self._open.pop().tag] -= 1

    def _end_block(self) -> None:
        if not self._text:
            return
        if text := " ".join("".join(self._text).split()):
            self.blocks.append(
                Block(len(self.tokens), text, self._link_chars, self._open[-1])
            )
            self.tokens.append(_hash_token(text, self._open[-1].role) | 1)
        self._text, self._link_chars = [], 0


def _parse_attributes(tag: str, attributes: str) -> tuple[str, frozenset[str], bool]:
    """Return an element's name (stable across pages), its boilerplate markers and whether it is hidden."""
    markers = BOILERPLATE_TAGS & {tag}
    if tag in ("html", "body") or not RELEVANT_ATTRIBUTE_PATTERN.search(attributes):
        return "", markers, False
    parsed_attrs = {
        name: value.strip("\"'")
        for name, value in ATTRIBUTE_PATTERN.findall(attributes)
    }
    names = " ".join([parsed_attrs.get(name, "") for name in ("class", "id", "role")])
    # Heading ids are generated from the heading text, so keyword matches would be false positives.
    if tag not in ("h1", "h2", "h3", "h4", "h5", "h6", "main"):
        markers |= BOILERPLATE_KEYWORDS.intersection(NAME_WORD_PATTERN.findall(names))
    is_hidden = "hidden" in parsed_attrs or bool(
        HIDDEN_STYLE_PATTERN.search(parsed_attrs.get("style", ""))
    )
    return DIGITS_PATTERN.sub("", next(iter(names.split()), "")), markers, is_hidden


def _hash_token(text: str, seed: int) -> int:
    return xxhash.xxh3_64_intdigest(text.encode(errors="replace"), seed) >> 1
