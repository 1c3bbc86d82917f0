"""Split an HTML page into blocks of visible text, annotated with their structural context."""

import re
from collections import Counter
from html.parser import HTMLParser
from itertools import count
from typing import NamedTuple

# Tag groups: block-level elements, void elements (no end tag), elements without readable text, and
# site boilerplate containers.
_BLOCK_TAGS = frozenset(
    """address article aside blockquote body caption center dd details dialog div dl dt fieldset
    figcaption figure footer form h1 h2 h3 h4 h5 h6 header hgroup hr html legend li main menu nav
    ol p pre section summary table tbody td tfoot th thead tr ul""".split()
)
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_IGNORED_TAGS = frozenset(
    """audio button canvas iframe label noscript object script select style svg template textarea
    title video""".split()
)
_BOILERPLATE_TAGS = frozenset("aside dialog footer menu nav".split())
_HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
_SIBLING_CLOSED_TAGS = frozenset("dd dt li td th tr".split())

# In a class, id or role, boilerplate is detected by keyword and articles by a full name match.
_BOILERPLATE_KEYWORDS = frozenset(
    """ad ads adsbygoogle advert adverts advertisement advertising alert banner breadcrumb
    breadcrumbs comment comments complementary consent contentinfo cookie cookies dialog disqus
    footer gdpr masthead menu modal nav navbar navigation newsletter notice pagination popup promo
    related replies share sharing sidebar social sponsor sponsored subscribe toolbar
    widget""".split()
)
_ARTICLE_NAME_PATTERN = re.compile(
    r"(article|entry|main|post|story)[-_]?(body|content|text)|article|main"
)
_LAYOUT_PREFIX_PATTERN = re.compile(r"(category|has|no|tag|with|without)[-_]")
_HIDDEN_STYLE_PATTERN = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden")


class Block(NamedTuple):
    """A block's text, link character count and HTML flags (``furniture`` marks boilerplate)."""

    text: str
    link_chars: int
    heading: bool
    in_article: bool
    furniture: bool
    # Sequential id of the parent block-level element, or 0 for the page root.
    parent: int


class _Scope(NamedTuple):
    tag: str = ""
    unseen: bool = False
    link: bool = False
    heading: bool = False
    in_article: bool = False
    furniture: bool = False
    in_form: bool = False
    # Sequential ids of the two innermost block-level elements, outer first.
    blocks: tuple[int, int] = (0, 0)


def split_blocks(markup: str) -> list[Block]:
    """Return the non-empty blocks in order, with HTML entities decoded and whitespace collapsed."""
    parser = _BlockParser()
    # HTMLParser raises on "<![" and oversized numeric entities, which browsers treat as a comment
    # and a replacement character respectively.
    parser.feed(re.sub("&#[0-9]{99,}", "&#0", markup.replace("<![", "<! [")))
    parser.close()
    parser.end_block()
    return parser.blocks


class _BlockParser(HTMLParser):
    def __init__(self):
        super().__init__()
        self.blocks: list[Block] = []
        self._scopes = [_Scope()]
        self._open = Counter()
        self._numbers = count(1)
        self._parts = []
        self._link_chars = 0
        self._first = None
        self._after_break = False

    def handle_starttag(self, tag: str, attrs: list) -> None:
        if tag == "br":
            if self._after_break:
                self.end_block()
            self._parts.append(" ")
            self._after_break = True
        if tag in _BLOCK_TAGS and not self._scopes[-1].unseen:
            self.end_block()
        if tag in _BLOCK_TAGS:
            self.handle_endtag("p")
        if tag == "a" or (tag in _SIBLING_CLOSED_TAGS and self._scopes[-1].tag == tag):
            self.handle_endtag(tag)
        if tag not in _VOID_TAGS:
            self._scopes.append(
                _enter_scope(self._scopes[-1], tag, dict(attrs), next(self._numbers))
            )
            self._open[tag] += 1

    def handle_endtag(self, tag: str) -> None:
        while self._open[tag]:
            closed_scope = self._scopes.pop()
            self._open[closed_scope.tag] -= 1
            if closed_scope.tag in _BLOCK_TAGS and not closed_scope.unseen:
                self.end_block()
            if closed_scope.tag == tag:
                break

    def handle_data(self, data: str) -> None:
        scope = self._scopes[-1]
        if not scope.unseen:
            self._parts.append(data)
            if data.strip():
                self._first, self._after_break = self._first or scope, False
                self._link_chars += len(" ".join(data.split())) if scope.link else 0

    def end_block(self) -> None:
        if scope := self._first:
            text = " ".join("".join(self._parts).split())
            is_boilerplate = scope.furniture or scope.in_form
            metadata = scope.heading, scope.in_article, is_boilerplate, scope.blocks[0]
            self.blocks.append(Block(text, self._link_chars, *metadata))
        self._parts, self._link_chars, self._first = [], 0, None


def _enter_scope(parent: _Scope, tag: str, attributes: dict, element_id: int) -> _Scope:
    """Build an element's scope from its tag, attributes and parent scope."""
    is_article = tag in ("article", "main")
    is_boilerplate = tag in _BOILERPLATE_TAGS
    is_hidden = tag in _IGNORED_TAGS
    is_header = tag == "header"
    is_root = tag in ("html", "body")
    if attributes and not is_root:
        names = " ".join(
            attributes.get(key) or "" for key in ("class", "id", "role", "itemprop")
        )
        names = re.sub(r"(?<=[a-z])(?=[A-Z])", "-", names).lower().split()
        semantic_names = " ".join(
            name for name in names if not _LAYOUT_PREFIX_PATTERN.match(name)
        )
        words = re.findall("[a-z]+", semantic_names)
        is_article |= any(map(_ARTICLE_NAME_PATTERN.fullmatch, names))
        is_boilerplate |= not _BOILERPLATE_KEYWORDS.isdisjoint(words)
        is_header |= "header" in words
        is_hidden |= "hidden" in attributes or attributes.get("aria-hidden") == "true"
        is_hidden |= bool(_HIDDEN_STYLE_PATTERN.search(attributes.get("style") or ""))
    # A header inside the article contains its headline; any other header is site boilerplate.
    is_boilerplate |= is_header and not parent.in_article
    return _Scope(
        tag,
        unseen=parent.unseen
        or is_hidden
        or (is_boilerplate and tag not in _BLOCK_TAGS),
        link=parent.link or (tag == "a" and "href" in attributes),
        heading=tag in _HEADING_TAGS or (parent.heading and tag not in _BLOCK_TAGS),
        in_article=parent.in_article or is_article,
        furniture=(parent.furniture or is_boilerplate) and tag != "main",
        # Some sites wrap the whole page in a form, so an article inside one is still content.
        in_form=tag == "form" or (parent.in_form and not is_article),
        blocks=(
            (parent.blocks[1], element_id)
            if tag in _BLOCK_TAGS and not is_root
            else parent.blocks
        ),
    )
