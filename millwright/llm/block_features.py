"""Extract fixed-vocabulary features for leaf text blocks from their DOM ancestors, page position and text."""

import re
from collections import Counter
from collections.abc import Iterator, Mapping, Sequence

from millwright.llm.dom import BLOCK_TAGS, TextBlock, Element

# Tags and keywords in class names, ids and roles, grouped by the page section they usually indicate. They are only
# features: grouping them helps the model generalise from one site's naming conventions to another's.
SECTION_KEYWORDS = {
    "article": "article content entry main post prose story",
    "menu": "breadcrumb breadcrumbs crumbs menu nav navbar navigation pager pagination skip toc toolbar topbar",
    "header": "hdr header logo masthead",
    "footer": "colophon contentinfo copyright foot footer ftr legal",
    "sidebar": "aside complementary popular rail recommended related side sidebar trending widget",
    "notice": "alert banner consent cookie cookies dialog disclaimer gdpr modal notice overlay paywall popup",
    "advert": "ad ads adsbygoogle adslot advert advertisement adverts promo promoted sponsor sponsored",
    "form": "button form login newsletter search signup subscribe",
    "comment": "comment commentlist comments discussion disqus replies reply respond responses",
    "extra": "byline meta share sharing social tags",
}
# Common prefixes and suffixes of those keywords, as in `topnav` and `cookiebar`.
NAME_AFFIXES = "area bar block body bottom box container left links list page right site text top user wrap wrapper"
# Heading patterns that identify a section when its markup does not.
SECTION_HEADINGS = {
    "comment": r"(\d+ |readers?'? |user )?(comments?|replies|responses|comentarios|commentaires|kommentare)( \(\d+\))?",
    "form": r"leave a (comment|reply)|newsletter",
    "sidebar": r"about (me|us)|(more|popular|recent|related) (articles|posts|stories)|you (may|might) also like",
    "advert": r"advertisement|sponsored( content| links)?|anzeige|publicidad|publicité",
}
_KEYWORD_TO_SECTION = {
    keyword: section
    for section, keywords in SECTION_KEYWORDS.items()
    for keyword in keywords.split()
}
_COMPOUND_NAME_PATTERN = re.compile(
    f"({'|'.join([*_KEYWORD_TO_SECTION, *NAME_AFFIXES.split()])})" * 2
)
_SECTION_HEADING_PATTERN = re.compile(
    "|".join(
        f"(?P<{section}>{pattern}):?" for section, pattern in SECTION_HEADINGS.items()
    ),
    re.IGNORECASE,
)
_FEATURE_TAGS = BLOCK_TAGS - {"html", "body", "div", "p", "article", "main"}
_CONTAINER_TAGS = {"", "body", "main", "article", "section", "td"}
_GROUPING_TAGS = {"ul", "ol", "dl", "blockquote", "figure"}


def extract_block_features(blocks: Sequence[TextBlock]) -> list[list[str]]:
    """Return the features of each block on a page."""
    if not blocks:
        return []
    page = _PageContext(blocks)
    return [list(page.describe(index, block)) for index, block in enumerate(blocks)]


class _PageContext:
    """Page structure relative to the main content element (the *core*).

    The core is the element whose paragraphs contain the most non-link text, weighted by section type and by whether
    it contains the title.
    """

    def __init__(self, blocks: Sequence[TextBlock]) -> None:
        elements = _collect_ancestors(blocks)
        self._marks = _get_inherited_features(blocks, elements)
        self._last = len(blocks) - 1
        self._marked = {
            index
            for index, block in enumerate(blocks)
            if "boilerplate" in self._marks[block.element]
        }
        scores = Counter()
        group_keys = [
            (_get_text_container(block.element), block.element.tag) for block in blocks
        ]
        title_containers = {
            container
            for block, (container, tag) in zip(blocks, group_keys)
            if tag == "h1" and not block.link_share
        }
        for block, group_key in zip(blocks, group_keys):
            inherited = self._marks[block.element]
            weight = (
                1e-4
                if "boilerplate" in inherited
                else 5 if "part:article" in inherited else 1
            )
            scores[group_key] += (
                _non_link_text_length(block)
                * weight
                * (
                    8
                    if group_key[0] in title_containers and group_key[1] != "h1"
                    else 1
                )
            )
        core, tag = max(scores, key=scores.get)
        self._core_has_title = core in title_containers
        core_indices = [
            index
            for index, group_key in enumerate(group_keys)
            if group_key == (core, tag)
        ]
        self._core_span = (core_indices[0], core_indices[-1])
        self._core_block = blocks[core_indices[0]].element

        # `_kinship` maps each element to the number of levels from the core up to their lowest common ancestor.
        self._kinship, self._scopes = {}, {}
        while core:
            self._kinship[core] = len(self._kinship)
            if "article" in _get_section_types(core) and core.tag not in (
                "html",
                "body",
            ):
                self._scopes.setdefault(
                    core.tag if core.tag in ("article", "main") else "named",
                    self._kinship[core],
                )
            core = core.parent
        self._kinship[None] = len(self._kinship)
        self._paths, path_ids = {None: 0}, {}
        for element in elements:
            self._kinship.setdefault(element, self._kinship[element.parent])
            path = (self._paths[element.parent], element.tag, element.names)
            self._paths[element] = path_ids.setdefault(path, len(path_ids) + 1)

    def describe(self, index: int, block: TextBlock) -> Iterator[str]:
        """Yield the block's inherited features, then its own features both alone and crossed with its page zone."""
        element, ancestor_distance, (first, last) = (
            block.element,
            self._kinship[block.element],
            self._core_span,
        )
        yield from sorted(self._marks[element])
        yield from (
            f"shares:{scope}:{ancestor_distance <= level}"
            for scope, level in self._scopes.items()
        )
        if "boilerplate" in self._marks[element]:
            return
        if ancestor_distance == 0:
            zone = "core" if self._scopes else "unmarked core"
        else:
            in_scope = (
                ancestor_distance <= max(self._scopes.values())
                if self._scopes
                else f"titled {self._core_has_title}"
            )
            zone = f"{'before' if index < first else 'after'} core:{in_scope}"
        matches_core_path = self._paths[element] == self._paths[self._core_block]
        yield zone
        yield f"{zone}:like core:{matches_core_path}:titled:{self._core_has_title}:beside marks:{self._marked_neighbours(index)}"
        for feature in (
            f"tag:{element.tag}",
            f"like core:{matches_core_path}",
            f"distance:{min(max(first - index, index - last, 0), 3)}",
            f"page edge:{index in (0, self._last)}",
            *_extract_text_features(block),
        ):
            yield from (feature, f"{zone}:{feature}")

    def _marked_neighbours(self, index: int) -> int:
        """Count adjacent blocks marked as boilerplate. Their removal is only weak evidence about this block."""
        return len({index - 1, index + 1} & self._marked)


def _get_text_container(element: Element) -> Element:
    """Return the element itself if it is a container, otherwise its parent, skipping a grouping tag such as a list."""
    if element.tag in _CONTAINER_TAGS or (
        element.tag == "div" and "article" in _get_section_types(element)
    ):
        return element
    parent = element.parent
    return parent.parent if parent.tag in _GROUPING_TAGS else parent


def _non_link_text_length(block: TextBlock) -> float:
    return len(block.text) * (1 - block.link_share)


def _get_section_types(element: Element) -> set[str]:
    words = [element.tag]
    for name in element.names:
        compound_match = (
            name not in _KEYWORD_TO_SECTION and _COMPOUND_NAME_PATTERN.fullmatch(name)
        )
        words += compound_match.groups() if compound_match else (name,)
    return {_KEYWORD_TO_SECTION[word] for word in words if word in _KEYWORD_TO_SECTION}


def _get_heading_section_types(element: Element, first_block: TextBlock) -> set[str]:
    """Infer the section type from an element's first block, if that block belongs to the element or a direct child."""
    is_candidate = element in (
        first_block.element,
        first_block.element.parent,
    ) and element.tag in ("div", "section")
    heading_match = is_candidate and _SECTION_HEADING_PATTERN.fullmatch(
        first_block.text
    )
    return (
        {heading_match.lastgroup}
        if heading_match
        and (first_block.element is element or first_block.element.tag != "div")
        else set()
    )


def _collect_ancestors(blocks: Sequence[TextBlock]) -> dict[Element, TextBlock]:
    """Map every element that encloses a block to the first block it contains."""
    first_blocks = {}
    for block in blocks:
        unseen, element = [], block.element
        while element and element not in first_blocks:
            unseen.append(element)
            element = element.parent
        first_blocks.update(dict.fromkeys(reversed(unseen), block))
    return first_blocks


def _get_inherited_features(
    blocks: Sequence[TextBlock], elements: Mapping[Element, TextBlock]
) -> dict[Element | None, frozenset]:
    """Map each element to its own tag and section features plus those of its ancestors."""
    text_lengths = Counter()
    title_ancestors = {block.element for block in blocks if block.element.tag == "h1"}
    for block in blocks:
        text_lengths[block.element] += _non_link_text_length(block)
    for element in reversed(elements):
        text_lengths[element.parent] += text_lengths[element]
        if element in title_ancestors:
            title_ancestors.add(element.parent)

    features = {None: frozenset()}
    for element in elements:
        inherited, sections = features[element.parent], _get_section_types(element)
        if (
            not sections
            and element not in title_ancestors
            and text_lengths[element] < 0.9 * text_lengths[None]
        ):
            sections = _get_heading_section_types(element, elements[element])
        if "header" in sections and (
            "part:article" in inherited or "article" in sections
        ):
            sections = sections - {"header", "article"} | {"heading"}
        elif element.tag in ("html", "body") or (
            element.tag == "form"
            and text_lengths[element] > 0.95 * text_lengths[None] > 500
        ):
            # Some frameworks wrap the whole page in a single form.
            sections = set()
        elif (
            element in title_ancestors
            and element.tag != "header"
            and (
                "article" in sections or 2 * text_lengths[element] > text_lengths[None]
            )
        ):
            # On an element that wraps the title and most of the text, other keywords describe the page, not a section.
            sections &= {"article"}
        own_features = {f"part:{section}" for section in sections}
        if sections - {"article", "heading"}:
            own_features.add("boilerplate")
        if element.tag in _FEATURE_TAGS and (
            sections or element.tag not in _KEYWORD_TO_SECTION
        ):
            own_features.add(f"in:{element.tag}")
        features[element] = inherited | own_features if own_features else inherited
    return features


def _extract_text_features(block: TextBlock) -> Iterator[str]:
    text = block.text
    yield f"words:{min(text.count(' ').bit_length(), 6)}"
    yield f"links:{min(int(block.link_share * 4), 3)}"
    yield f"sentence:{text[-1] in '.!?。'}"
    yield from (
        f"sign:{symbol}"
        for symbol in "©|·»"
        if symbol in text.replace("Copyright ", "©")
    )
