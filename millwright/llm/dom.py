"""Parse an HTML page into leaf blocks: the text between block-level tags, together with its enclosing elements."""

import html
import re
from collections import Counter
from dataclasses import dataclass

# Elements that start a new block of text.
BLOCK_TAGS = frozenset(
    """address article aside blockquote body button caption center dd details dialog div dl dt fieldset figcaption
    figure footer form h1 h2 h3 h4 h5 h6 header hgroup hr html legend li main menu nav ol p pre section summary table
    tbody td tfoot th thead tr ul""".split()
)
# Elements whose content is never rendered as text.
NON_TEXT_TAGS = "script style title noscript template textarea select svg iframe object canvas audio video".split()
# Elements without an end tag.
VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
# Maps a start tag to the open elements it implicitly closes, whose end tags are optional.
IMPLIED_END_TAGS = {
    "li": ("li",),
    "dt": ("dt", "dd"),
    "dd": ("dt", "dd"),
    "td": ("td", "th"),
    "th": ("td", "th"),
    "tr": ("td", "th", "tr"),
}

_ATTRIBUTES_PATTERN = r"""(?:[^>=]++|=\s*+"[^"]*+"|=\s*+'[^']*+'|=)*+"""
_TOKEN_PATTERN = re.compile(
    rf"""(?P<text>[^<]+)
    | <(?P<unshown>{"|".join(NON_TEXT_TAGS)})(?=[\s>]){_ATTRIBUTES_PATTERN}(?<!/)>.*?(?:</(?P=unshown)\s*>|\Z)
    | <(?P<end>/?)(?P<tag>[a-z][^\s/>]*+)(?P<attributes>{_ATTRIBUTES_PATTERN})(?:>|\Z)
    | <!--.*?(?:-->|\Z) | <[!?/][^>]*+(?:>|\Z)
    | (?P<sign><)""",
    re.DOTALL | re.IGNORECASE | re.VERBOSE,
)
_NAME_ATTRIBUTE_PATTERN = re.compile(
    r"""(?<![\w-])(?:class|id|role|itemprop)\s*=\s*("[^"]*"|'[^']*'|[^\s>]+)""",
    re.IGNORECASE,
)
# Names such as `has-sidebar` and `tag-social` describe an element's context or topic rather than its role.
_QUALIFIER_PATTERN = re.compile(
    r"(?<![a-z])(?:has|with|without|no|tag|category)[-_][\w-]*", re.IGNORECASE
)
_NAME_PART_PATTERN = re.compile(r"[A-Z]?[a-z]+|[A-Z]+(?![a-z])|\d+")
_HIDDEN_ATTRIBUTE_PATTERN = re.compile(
    r"""^(?:[^"']|"[^"]*+"|'[^']*+')*?\shidden(?![\w-])|display\s*:\s*none""",
    re.IGNORECASE,
)


@dataclass(slots=True, eq=False)
class Element:
    """An HTML element with its class, id and role tokens. `block` is the nearest block-level ancestor or itself."""

    tag: str
    names: tuple[str, ...] = ()
    parent: "Element | None" = None
    block: "Element | None" = None
    linked: bool = False
    hidden: bool = False


@dataclass(slots=True)
class TextBlock:
    """A text block with character references decoded and whitespace collapsed. `link_share` is its link density."""

    text: str
    element: Element
    link_share: float


def parse_text_blocks(page: str) -> list[TextBlock]:
    """Return the visible text blocks in document order. Accepts any string and runs in linear time."""
    blocks, fragments, n_link_chars = [], [], 0
    root = current = Element("")
    open_tags = Counter()

    def flush_block() -> None:
        nonlocal n_link_chars
        if text := " ".join("".join(fragments).split()):
            blocks.append(
                TextBlock(
                    text, current.block or root, min(1.0, n_link_chars / len(text))
                )
            )
        fragments.clear()
        n_link_chars = 0

    def close_element() -> str:
        nonlocal current
        closed, current = current, current.parent
        open_tags[closed.tag] -= 1
        return closed.tag

    for text, _, end_slash, tag, attributes, literal_lt in _TOKEN_PATTERN.findall(page):
        tag = tag.lower()
        if (
            visible_text := text or literal_lt or (" " if tag == "br" else "")
        ) and not current.hidden:
            fragments.append(html.unescape(visible_text))
            n_link_chars += len(fragments[-1].strip()) * current.linked
        if tag in BLOCK_TAGS and fragments:
            flush_block()
        if end_slash:
            while open_tags[tag] and close_element() != tag:
                pass
        elif tag:
            ends_paragraph = tag in BLOCK_TAGS and tag != "button"
            while (
                ends_paragraph and open_tags["p"]
            ) or current.tag in IMPLIED_END_TAGS.get(tag, ()):
                close_element()
            if tag not in VOID_TAGS and (
                tag in BLOCK_TAGS or tag == "a" or not attributes.endswith("/")
            ):
                current = _create_element(tag, attributes, current)
                open_tags[tag] += 1
    flush_block()
    return blocks


def _create_element(tag: str, attributes: str, parent: Element) -> Element:
    element = Element(
        tag, (), parent, parent.block, parent.linked or tag == "a", parent.hidden
    )
    if attributes:
        name_values = _QUALIFIER_PATTERN.sub(
            "", " ".join(_NAME_ATTRIBUTE_PATTERN.findall(attributes))
        )
        element.names = tuple(
            part.lower() for part in _NAME_PART_PATTERN.findall(name_values)
        )
        element.hidden |= ("hidden" in attributes or "none" in attributes) and bool(
            _HIDDEN_ATTRIBUTE_PATTERN.search(attributes)
        )
    if tag in BLOCK_TAGS:
        element.block = element
    return element
