"""Parse HTML, including malformed markup, into blocks of visible text."""

import re
from collections import Counter
from functools import lru_cache
from html.parser import HTMLParser
from itertools import takewhile
from typing import NamedTuple

# Standard HTML elements, grouped by how they affect text extraction.
BLOCK_TAGS = frozenset(
    "address article aside blockquote body br caption center dd details dialog div dl dt fieldset "
    "figcaption figure footer form h1 h2 h3 h4 h5 h6 header hgroup hr legend li main menu nav ol p "
    "pre section summary table tbody td tfoot th thead tr ul".split()
)
VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta source track wbr".split()
)
NON_RENDERED_TAGS = frozenset(
    "button iframe noscript object script select style svg template textarea title".split()
)
IMPLICITLY_CLOSED_TAGS = frozenset("dd dt li td th".split())

# Tags, roles and class keywords that mark an element as main content or boilerplate.
MAIN_CONTENT_MARKERS = frozenset(["article", "main"])
BOILERPLATE_TAGS = frozenset("aside dialog footer form header menu nav".split())
BOILERPLATE_KEYWORDS = frozenset(
    "ad ads advert advertisement advertising adverts alert banner breadcrumb breadcrumbs comment "
    "commentlist comments complementary consent contentinfo cookie cookies footer header masthead "
    "menu modal nav navbar navigation newsletter notice pager pagination popup promo related "
    "replies reply share sidebar social sponsor sponsored subscribe".split()
)
# Words after these describe an element's contents or topic, not its role: "has-sidebar", "tag-social".
MODIFIER_KEYWORDS = frozenset("category has no tag topic with without".split())
# Class names and ids do not indicate a role on these tags, or inside syntax-highlighted code.
KEYWORD_EXEMPT_TAGS = frozenset("body h1 h2 h3 h4 h5 h6 html".split())

_NAME_TOKEN_PATTERN = re.compile(r"[A-Z]+(?![a-z])|[A-Z]?[a-z]+")
_HIDDEN_STYLE_PATTERN = re.compile(
    r"(?<![\w-])(?:display\s*:\s*none|visibility\s*:\s*hidden)", re.I
)


class Block(NamedTuple):
    """A paragraph, heading, list item or cell. ``is_furniture`` flags markup-based boilerplate."""

    text: str
    tag: str
    in_article: bool
    is_furniture: bool


class _Element(NamedTuple):
    """An open element. ``framed`` stays true inside an article nested in boilerplate."""

    tag: str = ""
    block_tag: str = ""
    unseen: bool = False
    in_article: bool = False
    is_furniture: bool = False
    framed: bool = False


class _BlockParser(HTMLParser):
    def __init__(self) -> None:
        super().__init__()
        self.blocks: list[tuple[str, _Element, bool]] = []
        self._open = [_Element()]
        self._open_count = Counter()
        self._pieces: list[str] = []
        self._only_links = True

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in BLOCK_TAGS:
            enclosing_tag = self._open[-1].block_tag
            if (enclosing_tag == "p" and tag != "br") or {
                tag,
                enclosing_tag,
            } <= IMPLICITLY_CLOSED_TAGS:
                self.handle_endtag(enclosing_tag)
            if not self._open[-1].unseen:
                self.end_block()
        if tag not in VOID_TAGS:
            self._open.append(_classify_element(tag, dict(attrs), self._open[-1]))
            self._open_count[tag] += 1

    def handle_endtag(self, tag: str) -> None:
        while self._open_count[tag]:
            element = self._open[-1]
            if element.tag in BLOCK_TAGS and not element.unseen:
                self.end_block()
            self._open_count[self._open.pop().tag] -= 1
            if element.tag == tag:
                return

    def handle_data(self, data: str) -> None:
        if not self._open[-1].unseen:
            self._pieces.append(data)
            self._only_links &= self._open_count["a"] > 0 or data.isspace()

    def end_block(self) -> None:
        """Flush the buffered text as a block, unless it is blank."""
        if text := " ".join("".join(self._pieces).split()):
            self.blocks.append((text, self._open[-1], self._only_links))
        self._pieces, self._only_links = [], True


def parse_blocks(html: str | None) -> list[Block]:
    """Return the page's blocks in order, with character references decoded and whitespace collapsed.

    If the page marks up an article, everything outside it is boilerplate. An article nested in
    boilerplate, such as a teaser or a comment, is used only if there is no other. If there is no
    article, a block is boilerplate when it is marked up as such or contains only links.
    """
    parser = _BlockParser()
    # Browsers read "<![" as the start of a comment; some versions of the parser fail on it.
    parser.feed((html or "").replace("<![", "<!-["))
    parser.close()
    parser.end_block()
    article_elements = {
        elem
        for _, elem, _ in parser.blocks
        if elem.in_article and not elem.is_furniture
    }
    article_elements = {
        elem for elem in article_elements if not elem.framed
    } or article_elements
    blocks = []
    for text, element, only_links in parser.blocks:
        in_article = element in article_elements
        is_boilerplate = (
            not in_article if article_elements else element.is_furniture or only_links
        )
        blocks.append(Block(text, element.block_tag, in_article, is_boilerplate))
    return blocks


@lru_cache(maxsize=1024)
def _find_boilerplate_keywords(names: str) -> frozenset[str]:
    """Return the boilerplate keywords in names such as ``ad-slot``, ``commentBody`` or ``SideBar``."""
    tokens = set()
    for name in names.split():
        words = [word.lower() for word in _NAME_TOKEN_PATTERN.findall(name)]
        tokens.update(
            takewhile(lambda word: word not in MODIFIER_KEYWORDS, words),
            ["".join(words)],
        )
    return BOILERPLATE_KEYWORDS & tokens


def _is_hidden(tag: str, attributes: dict[str, str | None]) -> bool:
    """Return whether the element is hidden by its attributes.

    ``body`` and ``html`` are exempt, because a whole page is only hidden while it loads.
    """
    if not attributes or tag in ("body", "html"):
        return False
    return "hidden" in attributes or bool(
        _HIDDEN_STYLE_PATTERN.search(attributes.get("style") or "")
    )


def _classify_element(
    tag: str, attributes: dict[str, str | None], parent: _Element
) -> _Element:
    markers = {tag} & BOILERPLATE_TAGS
    if tag not in KEYWORD_EXEMPT_TAGS and parent.block_tag != "pre":
        for name in attributes.keys() & {"class", "id", "role"}:
            markers |= _find_boilerplate_keywords(attributes[name] or "")
    if parent.in_article:
        markers -= {"header"}
    is_hidden = parent.unseen or tag in NON_RENDERED_TAGS or _is_hidden(tag, attributes)
    if tag not in BLOCK_TAGS:
        # Inline elements must not split a line, so inline boilerplate is dropped immediately.
        block_tag = "" if tag in NON_RENDERED_TAGS else parent.block_tag
        return parent._replace(
            tag=tag, block_tag=block_tag, unseen=is_hidden or bool(markers)
        )
    in_boilerplate = parent.framed or bool(markers)
    if tag in MAIN_CONTENT_MARKERS or attributes.get("role") in MAIN_CONTENT_MARKERS:
        return _Element(
            tag,
            tag,
            is_hidden,
            in_article=True,
            is_furniture=False,
            framed=in_boilerplate,
        )
    return _Element(
        tag,
        tag,
        is_hidden,
        parent.in_article,
        parent.is_furniture or bool(markers),
        in_boilerplate,
    )
