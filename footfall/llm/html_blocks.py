"""Split HTML into text blocks, each annotated with features of its enclosing markup."""

import re
from collections import Counter
from html import unescape
from typing import NamedTuple

import numpy as np

# Each alternative ends at its terminator or at the end of the input, which prevents catastrophic backtracking.
_MARKUP_PATTERN = re.compile(
    r"""<(?: !-- (?:-?> | .*?(?:--!?>|\Z))
           | (script|style|textarea|title) (?=[\s/>]) .*? (?:</\1[^>]*>?|\Z)
           | (?P<end>/?) (?P<tag>[a-z][^\s/>]*) (?P<attributes>(?:=\s*+"[^"]*" | =\s*+'[^']*' | [^>])*+) >?
           | [!?/] [^>]* >? )""",
    re.ASCII | re.DOTALL | re.IGNORECASE | re.VERBOSE,
)
_ATTRIBUTE_PATTERN = re.compile(r"""([^\s/=]+)(?:\s*+=\s*+("[^"]*"|'[^']*'|\S*))?""")
# Python rejects integer strings with thousands of digits; eight digits already exceed the largest code point.
_LONG_CHAR_REF_PATTERN = re.compile(r"&#0*([0-9]{1,8})[0-9]*")

# Standard HTML tags, grouped by their effect on text extraction.
_BLOCK_TAGS = frozenset(
    "address article aside blockquote body caption center dd details dialog div dl dt fieldset figcaption figure "
    "footer form h1 h2 h3 h4 h5 h6 header hgroup hr html legend li main menu nav ol p pre section summary table tbody "
    "td tfoot th thead tr ul".split()
)
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_IGNORED_TAGS = frozenset(
    "audio button canvas datalist iframe noembed noframes noscript object select svg template video".split()
)
_BOILERPLATE_TAGS = frozenset("aside dialog footer form header menu nav".split())
# Maps elements with an optional end tag to the start tags that implicitly close them.
_IMPLICITLY_CLOSED_BY = {
    "p": _BLOCK_TAGS,
    "li": {"li"},
    "dt": {"dt", "dd"},
    "dd": {"dt", "dd"},
    "tr": {"tr"},
    "td": {"td", "th", "tr"},
    "th": {"td", "th", "tr"},
}

# Boilerplate markers in a class, id or role. Words match whole tokens; stems also match substrings, as in "cookiebar".
_BOILERPLATE_WORDS = frozenset(
    "ad ads alert aside complementary contentinfo dialog discussion foot modal nav pager related replies reply respond "
    "search share sharing side social topnav".split()
)
_BOILERPLATE_STEM_PATTERN = re.compile(
    "adsby|advert|banner|breadcrumb|comment(?!ary)|consent|cookie|copyright|disclaimer|footer|gdpr|header|masthead|"
    "menu|navbar|navigation|newsletter|notice|pagination|popup|promo|recommended|sidebar|signup|sponsor|subscribe|"
    "toolbar|topbar|widget"
)
# Only advert classes count on inline elements: a span with class "comment" is more often part of a code listing.
_ADVERT_WORDS = frozenset("ad ads adsbygoogle advert advertisement sponsored".split())
# Comment section headings in English, German, French and Spanish, with an optional comment count.
_COMMENTS_HEADING_PATTERN = re.compile(
    r"[\W\d]*+((readers?'? |user )?comments?|leave a (comment|reply)|(leser)?kommentare?|commentaires?|comentarios?)"
    r"[\W\d]*",
    re.IGNORECASE,
)
_ARTICLE_WORDS = frozenset("article entry post story".split())
_CONTENT_WORDS = _ARTICLE_WORDS | {"content", "main"}
_NAME_TOKEN_PATTERN = re.compile(r"[A-Z]+(?![a-z])|[A-Z]?[a-z]+")
_STATE_OR_TOPIC_PATTERN = re.compile(
    r"(?<![a-z])(?:has|with|without|no|tag|category)[-_]\S*"
)

# Confidence levels of article markup, from weakest to strongest.
_BY_NAME, _BY_MAIN, _BY_ARTICLE = 1, 2, 3
_PARAGRAPH_CHARS = 200
_MAX_LINK_DENSITY = 0.2


class Block(NamedTuple):
    """A text block and its markup features.

    ``heading`` is the heading level (1 to 6), ``article`` is the confidence level of the article markup, and
    ``furniture`` is the id of the innermost enclosing boilerplate element, such as a menu or advert. Each is 0 when
    not applicable. Sibling blocks share a ``parent`` id.
    """

    text: str
    link_chars: int
    heading: int
    article: int
    furniture: int
    parent: int


class _Element(NamedTuple):
    """An open element and the context that its contents inherit."""

    tag: str = ""
    block_depth: int = 0
    block: int = 0
    parent: int = 0
    heading: int = 0
    article: int = 0
    furniture: int = 0
    is_title_box: bool = False
    first_block: int = 0
    link: bool = False
    unread: bool = False


def split_blocks(html: str) -> list[Block]:
    """Return a page's blocks in order, with entities decoded and whitespace collapsed. Tolerates malformed markup."""
    parser, position = _BlockParser(), 0
    for markup in _MARKUP_PATTERN.finditer(html):
        if position < markup.start():
            parser.text(html[position : markup.start()])
        position = markup.end()
        is_end, tag, attributes = markup.group("end", "tag", "attributes")
        if tag and not is_end:
            attribute_pairs = _ATTRIBUTE_PATTERN.findall(attributes)
            parser.start(
                tag.lower(),
                {name.lower(): value.strip("\"'") for name, value in attribute_pairs},
            )
        if is_end or tag == "svg" and attributes.endswith("/"):
            parser.end(tag.lower())
    parser.text(html[position:])
    parser.finish()
    blocks = _mark_comment_sections(_unmark_page_wrapper(parser.blocks), parser.ends)
    return _infer_article_blocks(blocks, parser.containers)


def _count_prose_chars(block: Block) -> int:
    return 0 if block.heading else len(block.text) - block.link_chars


def _unmark_page_wrapper(blocks: list[Block]) -> list[Block]:
    """Unmark a boilerplate element that wraps the headline and most of the prose, such as a page-wide form."""
    prose_chars = Counter()
    for block in blocks:
        prose_chars[block.furniture] += _count_prose_chars(block)
    threshold = max(prose_chars.total() / 2, _PARAGRAPH_CHARS)
    wrapper_id = next(
        (
            block.furniture
            for block in blocks
            if block.heading == 1 and prose_chars[block.furniture] > threshold
        ),
        0,
    )
    return [
        (
            block._replace(furniture=0)
            if wrapper_id and block.furniture == wrapper_id
            else block
        )
        for block in blocks
    ]


def _mark_comment_sections(
    blocks: list[Block], element_ends: dict[int, int]
) -> list[Block]:
    """Mark a section as boilerplate, regardless of markup, if it follows prose and has a heading like "3 comments".

    The section ends with the heading's parent element, or before the next heading of equal or higher rank.
    """
    marked, comment_heading, prose_chars = [], None, 0
    for index, block in enumerate(blocks):
        if comment_heading and (
            index == element_ends.get(comment_heading.parent)
            or 0 < block.heading <= comment_heading.heading
        ):
            comment_heading = None
        if (
            not comment_heading
            and block.heading > 1
            and prose_chars
            and _COMMENTS_HEADING_PATTERN.fullmatch(block.text)
        ):
            comment_heading = block
        prose_chars += 0 if block.furniture else _count_prose_chars(block)
        marked.append(
            block._replace(furniture=block.furniture or comment_heading.parent + 1)
            if comment_heading
            else block
        )
    return marked


def _infer_article_blocks(
    blocks: list[Block], containers: list[tuple[int, int]]
) -> list[Block]:
    """Infer the article from the layout when no markup identifies one.

    Selects the innermost element with a headline, most of the prose and low link density, plus any paragraphs that
    immediately follow it.
    """
    if any(block.article and not block.furniture for block in blocks):
        return blocks
    features = [
        (block.heading == 1, _count_prose_chars(block), block.link_chars)
        for block in blocks
    ]
    prefix_sums = np.cumsum(
        [
            (0, 0, 0),
            *(
                (0, 0, 0) if block.furniture else counts
                for block, counts in zip(blocks, features)
            ),
        ],
        0,
    )
    for start, end in containers:
        headlines, prose_chars, link_chars = prefix_sums[end] - prefix_sums[start]
        if (
            headlines
            and 2 * prose_chars > prefix_sums[-1, 1]
            and link_chars < _MAX_LINK_DENSITY * prose_chars
            and end - start < len(blocks)
        ):
            while (
                end < len(blocks)
                and _count_prose_chars(blocks[end])
                == len(blocks[end].text)
                >= _PARAGRAPH_CHARS
            ):
                end += 1
            return [
                block._replace(article=_BY_NAME * (start <= index < end))
                for index, block in enumerate(blocks)
            ]
    return blocks


class _BlockParser:
    """Builds text blocks, splitting at block element boundaries and at two consecutive line breaks.

    ``containers`` lists the block index range of each element with multiple blocks, innermost first. ``ends`` maps
    each element id to the exclusive end index of its blocks.
    """

    def __init__(self):
        self.blocks: list[Block] = []
        self.containers: list[tuple[int, int]] = []
        self.ends: dict[int, int] = {}
        self._open = [_Element()]
        self._open_tags = Counter()
        self._elements = 0
        self._has_headed_article = False
        self._pieces = []
        self._link_chars = 0
        self._after_break = False

    def start(self, tag: str, attributes: dict[str, str]) -> None:
        if tag in _BLOCK_TAGS:
            self.end_block()
            while tag in _IMPLICITLY_CLOSED_BY.get(
                (innermost := self._open[self._open[-1].block_depth]).tag, ()
            ):
                self._close(innermost.tag)
        elif tag == "br":
            if self._after_break:
                self.end_block()
            self._pieces.append(" ")
            self._after_break = True
        if tag not in _VOID_TAGS:
            self._open.append(self._opened(tag, attributes))
            self._open_tags[tag] += 1

    def end(self, tag: str) -> None:
        innermost = self._open[-1]
        if self._open_tags[tag] and (
            tag in _BLOCK_TAGS or innermost.unread or tag in ("a", innermost.tag)
        ):
            self._close(tag)
        elif tag == "p":
            self.end_block()

    def text(self, raw: str) -> None:
        element = self._open[-1]
        if not element.unread:
            data = (
                unescape(_LONG_CHAR_REF_PATTERN.sub(r"&#\1", raw))
                if "&" in raw
                else raw
            )
            self._pieces.append(data)
            self._after_break = self._after_break and data.isspace()
            if element.link:
                self._link_chars += len(" ".join(data.split()))

    def end_block(self) -> None:
        if text := " ".join("".join(self._pieces).split()):
            element = self._open[-1]
            markup = element.heading, element.article, element.furniture, element.parent
            self.blocks.append(Block(text, self._link_chars, *markup))
        self._pieces, self._link_chars, self._after_break = [], 0, False

    def finish(self) -> None:
        while len(self._open) > 1:
            self._close(self._open[-1].tag)
        self.end_block()

    def _close(self, tag: str) -> None:
        """Close the innermost element with this tag, along with any unclosed descendants."""
        closed_tag = None
        while closed_tag != tag:
            closed_tag = self._open[-1].tag
            first_block = self._open[-1].first_block
            if closed_tag in _BLOCK_TAGS:
                self.end_block()
                self.ends[self._open[-1].block] = len(self.blocks)
                if len(self.blocks) - first_block > 1:
                    self.containers.append((first_block, len(self.blocks)))
            self._open_tags[self._open.pop().tag] -= 1

    def _opened(self, tag: str, attributes: dict[str, str]) -> _Element:
        parent = self._open[-1]
        is_ignored = (
            parent.unread
            or tag in _IGNORED_TAGS
            or bool(attributes)
            and _is_hidden(attributes)
        )
        if tag not in _BLOCK_TAGS:
            is_ignored = is_ignored or _is_inline_boilerplate(tag, attributes)
            return _Element(
                tag,
                *parent[1:-2],
                parent.link or tag == "a" and "href" in attributes,
                is_ignored,
            )

        self._elements += 1
        tokens = (
            _extract_attribute_tokens(attributes)
            if attributes and tag not in ("html", "body", "main")
            else set()
        )
        is_article = tag == "article" or attributes.get("itemprop") == "articleBody"
        is_main = tag == "main" or attributes.get("role") == "main"
        level = (
            _BY_ARTICLE
            if is_article
            else _BY_MAIN if is_main else _BY_NAME * bool(tokens & _CONTENT_WORDS)
        )
        is_boilerplate = (
            tag in _BOILERPLATE_TAGS
            or tokens & _BOILERPLATE_WORDS
            or any(map(_BOILERPLATE_STEM_PATTERN.search, tokens))
        )
        # An article nested in another, or following the one with the headline, is a comment or a teaser.
        is_comment = tag == "article" and (
            self._open_tags["article"] or self._has_headed_article
        )
        boilerplate_id = (
            self._elements
            if is_boilerplate or is_comment
            else 0 if is_main else parent.furniture
        )
        if tag == "h1" and parent.is_title_box:
            boilerplate_id = self._open[parent.block_depth - 1].furniture
        self._has_headed_article |= (
            tag == "h1" and parent.article == _BY_ARTICLE and not boilerplate_id
        )
        return _Element(
            tag,
            block_depth=len(self._open),
            block=self._elements,
            parent=parent.block,
            heading=int(tag[1]) if tag[0] == "h" and tag[1].isdigit() else 0,
            article=max(parent.article, level),
            furniture=boilerplate_id,
            is_title_box="header" in (tag, *tokens)
            and (parent.article >= _BY_MAIN or bool(tokens & _ARTICLE_WORDS)),
            first_block=len(self.blocks),
            link=parent.link,
            unread=is_ignored,
        )


def _extract_attribute_tokens(attributes: dict[str, str]) -> set[str]:
    """Tokenize the class, id and role attributes, skipping state or topic names such as ``has-sidebar``."""
    names = " ".join(attributes.get(name, "") for name in ("class", "id", "role"))
    return {
        token.lower()
        for token in _NAME_TOKEN_PATTERN.findall(_STATE_OR_TOPIC_PATTERN.sub("", names))
    }


def _is_inline_boilerplate(tag: str, attributes: dict[str, str]) -> bool:
    """Detect inline adverts and custom elements with a boilerplate suffix, such as ``cookie-banner`` or ``amp-ad``."""
    _, dash, suffix = tag.rpartition("-")
    if dash and (
        suffix in _BOILERPLATE_WORDS
        or suffix != "header"
        and _BOILERPLATE_STEM_PATTERN.match(suffix)
    ):
        return True
    return "class" in attributes and not _ADVERT_WORDS.isdisjoint(
        re.split(r"[\s_-]", attributes["class"].lower())
    )


def _is_hidden(attributes: dict[str, str]) -> bool:
    style = attributes.get("style", "").replace(" ", "").lower()
    return (
        "hidden" in attributes
        or "display:none" in style
        or "visibility:hidden" in style
    )
