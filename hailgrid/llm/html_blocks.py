"""Parse HTML into blocks of visible text and classify each block by its markup."""

import html
import re
import zlib
from collections import Counter
from collections.abc import Container
from enum import IntEnum
from typing import NamedTuple

# Tags grouped by how they affect the text in and around them.
_NON_RENDERED_TAGS = "script style title textarea noscript iframe noframes".split()
_VOID_TAGS = set(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_INLINE_TAGS = set(
    "a abbr b bdi bdo big cite code data del dfn em font i img ins kbd label mark nobr q s samp"
    " small span strike strong sub sup time tt u var wbr".split()
)
_IMPLICITLY_CLOSED_TAGS = set("a dd dt li option p td th tr".split())
_CONTAINER_TAGS = set("div section td".split())
_HEADING_TAGS = set("h1 h2 h3 h4 h5 h6".split())
_BOILERPLATE_TAGS = set(
    "aside button dialog footer form header menu nav select svg template".split()
)
# Keywords in a class, id or role attribute that indicate boilerplate around the article.
_BOILERPLATE_KEYWORDS = set(
    "ad ads advert adverts advertisement banner breadcrumb breadcrumbs comment comments"
    " complementary consent contentinfo cookie cookies footer header masthead menu modal nav navbar"
    " navigation newsletter notice pagination popup promo related replies share sidebar social"
    " sponsor sponsored subscribe".split()
)
# Boilerplate tags and keywords that can also describe a layout wrapper containing the article.
_WRAPPER_KEYWORDS = set("footer form header menu nav navbar navigation sidebar".split())

_MARKUP = re.compile(
    r"<!--.*?(?:-->|\Z)"
    rf"|<(?P<unseen>{'|'.join(_NON_RENDERED_TAGS)})(?=[\s/>]).*?(?:</(?P=unseen)\s*>|\Z)"
    r"|<(?P<end>/?)(?P<tag>[a-z][^\s/>]*)"
    r"""(?P<attributes>(?:[^>=]+|=\s*(?:"[^"]*"|'[^']*')?)*)(?:>|\Z)"""
    r"|<[!?/][^>]*(?:>|\Z)",
    re.DOTALL | re.IGNORECASE | re.ASCII,
)
_ATTRIBUTE = re.compile(r"""([^\s=/]+)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|(\S*)))?""")
# Modifier classes such as "has-sidebar", which does not make the element itself a sidebar.
_MODIFIER_CLASS = re.compile(r"(?<![a-z])(?:has|no|with|without|tag|category)[-_]\S*")
_LONG_CHAR_REF = re.compile(r"&#0*([0-9]{8})[0-9]*")
_HIDDEN_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden")
# A form with a heading and fewer characters than this is a real form (e.g. login), not a wrapper.
_MIN_WRAPPED_CHARS = 200


class Region(IntEnum):
    """A block's type according to the markup. The first three are outside any semantic region."""

    UNMARKED = 0
    LINKS = 1
    TITLE = 2
    MAIN = 3
    ARTICLE = 4
    ARTICLE_HEADER = 5
    FURNITURE = 6


class Block(NamedTuple):
    """Text between block-level tags, with its tag ``path`` hash and its two nearest containers."""

    text: str
    region: Region
    path: int
    box: int
    outer_box: int
    box_path: int
    outer_box_path: int


class _Element(NamedTuple):
    tag: str
    number: int
    region: Region
    path: int
    boxes: tuple[int, int]
    box_paths: tuple[int, int]


def extract_text_blocks(page: str) -> list[Block]:
    """Return a page's text blocks in order, with entities decoded and whitespace collapsed.

    Accepts any string. Unmatched end tags are ignored, and unclosed elements end with their parent.
    Some sites wrap the whole page in a form, or the article in a container with a class such as
    ``sidebar-right``. Such a wrapper (*frame*) is not treated as boilerplate if it contains most of
    the page's content and the page has no other article or main region.
    """
    blocks, wrapper_ids = _parse_blocks(page, frames=())
    if not wrapper_ids or any(
        block.region in (Region.MAIN, Region.ARTICLE) for block in blocks
    ):
        return blocks
    min_chars = max(2 * _content_size(blocks), _MIN_WRAPPED_CHARS)
    if sum(len(block.text) for block in blocks) < min_chars:
        return blocks
    reparsed_blocks, _ = _parse_blocks(page, wrapper_ids)
    return reparsed_blocks if _content_size(reparsed_blocks) >= min_chars else blocks


def _content_size(blocks: list[Block]) -> int:
    return sum(len(block.text) for block in blocks if block.region != Region.FURNITURE)


def _parse_blocks(page: str, frames: Container[int]) -> tuple[list[Block], set[int]]:
    """Return the blocks and candidate wrapper ids, treating the elements in ``frames`` as wrappers.

    Candidates are the first form enclosing an ``h1`` or ``article``, and the first ``article``
    containing an ``h1`` together with its ancestors.
    """
    blocks, forms, wrappers = [], [], []
    stack = [_Element("", 0, Region.UNMARKED, 0, (0, 0), (0, 0))]
    open_tags = Counter()
    parts = []
    link_chars = 0
    position = 0
    parent = stack[0]
    for markup in [*_MARKUP.finditer(page), None]:
        text = page[position : markup.start() if markup else None]
        if text:
            if not parts:
                parent = stack[-1]
            parts.append(_decode_entities(text) if "&" in text else text)
            link_chars += len(text) if open_tags["a"] else 0
        ends_block = markup is None
        if markup and markup["tag"]:
            tag = markup["tag"].lower()
            region = stack[-1].region
            if markup["end"] or tag == stack[-1].tag and tag in _IMPLICITLY_CLOSED_TAGS:
                _close_element(tag, stack, open_tags)
            # Inside a code block, classes such as "comment" are only syntax highlighting.
            attributes = (
                "" if open_tags["pre"] or open_tags["code"] else markup["attributes"]
            )
            if not (
                markup["end"]
                or tag in _VOID_TAGS
                or attributes[-2:] in ("/", " /", '"/', "'/")
            ):
                stack.append(
                    _open_element(tag, attributes, stack[-1], markup.end(), frames)
                )
                open_tags[tag] += 1
                if tag in ("h1", "article") and open_tags["form"] and not forms:
                    forms = [element for element in stack if element.tag == "form"]
                if tag == "h1" and open_tags["article"] and not wrappers:
                    wrappers = stack[
                        : [element.tag for element in stack].index("article") + 1
                    ]
            ends_block = tag not in _INLINE_TAGS or stack[-1].region != region
        if ends_block and parts:
            if text := " ".join("".join(parts).split()):
                is_link_dense = parent.region <= Region.TITLE and 2 * link_chars > len(
                    text
                )
                region = Region.LINKS if is_link_dense else parent.region
                blocks.append(
                    Block(text, region, parent.path, *parent.boxes, *parent.box_paths)
                )
            parts, link_chars = [], 0
        position = markup.end() if markup else None
    return blocks, {element.number for element in forms + wrappers}


def _decode_entities(text: str) -> str:
    """Decode HTML entities, first truncating decimal character references to eight digits.

    Eight digits already exceed the Unicode range, and thousands would exceed the int parsing limit.
    """
    return html.unescape(_LONG_CHAR_REF.sub(r"&#\1", text))


def _close_element(tag: str, stack: list[_Element], open_tags: Counter) -> None:
    remaining = open_tags[tag] - 1
    while open_tags[tag] > remaining >= 0:
        open_tags[stack.pop().tag] -= 1


def _open_element(
    tag: str, attributes: str, parent: _Element, element_id: int, frames: Container[int]
) -> _Element:
    region = _classify_region(
        tag, attributes, parent.region, is_frame=element_id in frames
    )
    path = (
        parent.path
        if tag in _INLINE_TAGS
        else zlib.crc32(tag.encode(), parent.path) >> 1
    )
    container_ids = parent.boxes
    container_paths = parent.box_paths
    if tag in _CONTAINER_TAGS:
        container_ids = (element_id, container_ids[0])
        container_paths = (path, container_paths[0])
    return _Element(tag, element_id, region, path, container_ids, container_paths)


def _classify_region(
    tag: str, attributes: str, parent_region: Region, is_frame: bool
) -> Region:
    values = {
        name: "".join(value) for name, *value in _ATTRIBUTE.findall(attributes.lower())
    }
    if (
        "hidden" in values
        or "style" in values
        and _HIDDEN_STYLE.search(values["style"])
    ):
        return Region.FURNITURE
    if tag == "main" or values.get("role") == "main":
        return Region.ARTICLE if parent_region == Region.ARTICLE else Region.MAIN
    if parent_region == Region.FURNITURE or tag in ("html", "body"):
        return parent_region
    hints = {tag} & _BOILERPLATE_TAGS
    if names := " ".join(
        values[name] for name in ("class", "id", "role") if name in values
    ):
        hints |= _BOILERPLATE_KEYWORDS.intersection(
            re.findall("[a-z]+", _MODIFIER_CLASS.sub("", names))
        )
    if is_frame:
        hints -= _WRAPPER_KEYWORDS
    if tag in _HEADING_TAGS and parent_region in (
        Region.ARTICLE,
        Region.ARTICLE_HEADER,
    ):
        return Region.ARTICLE
    if hints == {"header"} and parent_region == Region.ARTICLE:
        return Region.ARTICLE_HEADER
    if hints:
        return Region.FURNITURE
    if tag == "h1" and parent_region == Region.UNMARKED:
        return Region.TITLE
    return (
        Region.ARTICLE
        if tag == "article" or values.get("itemprop") == "articlebody"
        else parent_region
    )
