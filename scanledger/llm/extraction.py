"""Extract the main text of web pages using text-to-tag ratios.

Based on Weninger et al., "CETR: Content Extraction via Tag Ratios" (2010). The standard library's
HTML parser splits a page into one line per block, ignoring line breaks in the source. The lines'
text-to-tag ratios are smoothed with a Gaussian kernel and thresholded into two clusters. The main
content is the element with the most text in the upper cluster, plus any adjacent regions reachable
without the smoothed ratio falling below the threshold. Ratios are weighted by semantic markup:
menus and comments get zero weight, and articles are boosted.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterable
from html.parser import HTMLParser
from itertools import groupby

import numpy as np
from pyspark.sql import DataFrame

from scanledger.llm.frames import sanitized_text, with_arrow_columns

SMOOTHING_LINES = 1.0
ARTICLE_WEIGHT = 4
AMBIGUOUS_WEIGHT = 1 / 4

# HTML tags grouped by their role in text extraction.
VOID_TAGS = set(
    "area base br col embed hr img input link meta param source track wbr".split()
)
INLINE_TAGS = set(
    """a abbr acronym b bdi bdo big button cite code data del dfn em font i img input ins kbd label
    mark nobr picture q rp rt ruby s samp small source span strike strong sub sup time tt u var
    wbr""".split()
)
IGNORED_TAGS = set(
    """audio button canvas iframe noscript object script select style svg template textarea title
    video""".split()
)
HEADING_TAGS = set("h1 h2 h3 h4 h5 h6".split())
PROSE_TAGS = HEADING_TAGS | {"p", "pre"}
ITEM_TAGS = set("dd dt li td th".split())
CONTENT_BLOCK_TAGS = PROSE_TAGS | set(
    "blockquote dd dl dt figure li ol table tbody tfoot thead tr ul".split()
)
LANDMARK_TAGS = set("aside dialog footer menu nav".split())
ROOT_TAGS = {"", "html", "body"}
CLOSED_BY_SIBLING = {
    "a": ("a",),
    "li": ("li",),
    "dd": ("dd", "dt"),
    "dt": ("dd", "dt"),
    "td": ("td", "th"),
    "th": ("td", "th"),
    "tr": ("td", "th", "tr"),
}

# Tags, roles and class or id tokens that identify an article or the boilerplate around it.
ARTICLE_NAMES = set("article entry post story".split())
HEADER_NAMES = set("banner header masthead topbar".split())
ADVERT_NAMES = set(
    "ad ads adsbygoogle advert advertisement adverts promo sponsor sponsored".split()
)
NON_CONTENT_NAMES = ADVERT_NAMES | set(
    """alertdialog comment commentlist comments consent cookie cookies copyright disqus footer gdpr
    newsletter notice popup replies reply respond subscribe""".split()
)
BOILERPLATE_NAMES = NON_CONTENT_NAMES | set(
    """alert aside breadcrumb breadcrumbs complementary contentinfo dialog form menu modal nav
    navbar navigation pager pagination related search share sharing sidebar social toolbar
    widget""".split()
)
WRAPPER_NAMES = set("container content form layout page wrap wrapper".split())
# An id with tokens outside this set and those above may be a heading slug, such as `related-work`.
LAYOUT_WORDS = WRAPPER_NAMES | set(
    """area articles bar block bottom box buttons global inner left links list main media panel
    posts primary reader right secondary section site slot thread top user""".split()
)

_SEMANTIC_TAGS = LANDMARK_TAGS | {"article", "header"}
_ROLE_WORDS = ARTICLE_NAMES | HEADER_NAMES | BOILERPLATE_NAMES | LAYOUT_WORDS
_NAME_WORD_PATTERN = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
_LAYOUT_NAME_PATTERN = re.compile(
    r"\b(?:has|with|no|tag|category)-\S+|\bcomments-(?:open|closed)"
)
_GENERATED_NAME_PATTERN = re.compile(r"(?<=[0-9])[a-z]+")
_COMMENTS_HEADING_PATTERN = re.compile(
    r"(\d+ |reader |user )?(comments?|replies|kommentare|commentaires|comentarios)( \(\d+\))?:?"
    r"|\d+ responses?|leave a (comment|reply)",
    re.IGNORECASE,
)
_HIDDEN_STYLE_PATTERN = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)
_OVERLONG_CHARREF_PATTERN = re.compile(r"&#[0-9]{100,};?")
_SMOOTHING_KERNEL = np.exp(-0.5 * (np.arange(-3, 4) / SMOOTHING_LINES) ** 2)


def extract_main_text(pages: DataFrame, html: str = "html") -> DataFrame:
    """Add a `text` column containing each page's article, one block per line in document order.

    The whole page is parsed regardless of length or malformed nesting. Character references are
    decoded, and whitespace within a block is collapsed. Null pages and pages without an article
    produce an empty string. If two regions have equal scores, the first is chosen.

    Rows are processed independently, including duplicates, and empty input produces empty output.
    An existing `text` column is replaced; other columns pass through, including nulls. Each task
    holds the elements and lines of only one page at a time.
    """
    return with_arrow_columns(
        pages,
        lambda column: [[parse_main_text(page) for page in column.to_pylist()]],
        "text string",
        sanitized_text(html),
    )


def parse_main_text(html: str) -> str:
    lines = _LineParser().read(html)
    ratios = np.array([line.mass / max(line.n_tags, 1) for line in lines])
    if not ratios.any():
        return ""
    smoothed = smooth(ratios)
    cutoff = threshold(np.sqrt(smoothed)) ** 2
    # A line is dense if its smoothed ratio meets the cutoff. Core content also needs its raw ratio
    # to meet the cutoff.
    is_dense = smoothed >= cutoff
    min_ratios = np.minimum(smoothed, ratios)
    region_scores: Counter[_Element] = Counter()
    for line, ratio in zip(lines, min_ratios):
        if line.mass and ratio * line.weight() >= cutoff:
            region_scores[line.block.region] += line.mass * line.weight()
    best_region = max(
        region_scores,
        key=region_scores.get,
        default=lines[ratios.argmax()].block.region,
    )
    is_core = (min_ratios >= cutoff) & [
        line.mass > 0 and line.weight() >= 1 for line in lines
    ]
    content_mask = _select_content_lines(
        lines, best_region, is_dense, is_core
    ) & ~_find_menu_lines(lines, is_dense)
    return "\n".join(
        line.text for line, keep in zip(lines, content_mask) if keep and line.text
    )


def smooth(values: np.ndarray) -> np.ndarray:
    radius = len(_SMOOTHING_KERNEL) // 2
    return np.convolve(values, _SMOOTHING_KERNEL / _SMOOTHING_KERNEL.sum())[
        radius:-radius
    ]


def threshold(values: np.ndarray) -> float:
    """Return the boundary between two minimum-variance clusters, one with its centroid at zero."""
    sums = np.cumsum(np.sort(values)[::-1])
    sizes = np.arange(1, len(values) + 1)
    return (sums / sizes)[(sums**2 / sizes).argmax()] / 2


def _select_content_lines(
    lines: list[_Line], best_region: _Element, is_dense: np.ndarray, is_core: np.ndarray
) -> np.ndarray:
    """Return a line mask covering `best_region`, its continuations, and its title and intro."""
    is_paragraph = np.array([line.block.tag in PROSE_TAGS for line in lines])
    regions = [line.block.region for line in lines]
    title_idx = None
    if best_region.tag in ROOT_TAGS:
        # No element encloses the content, so only paragraphs are exempt from the density check.
        content_mask = (is_dense | is_paragraph) & [
            region is best_region for region in regions
        ]
    else:
        title_indices = (
            i
            for i in reversed(range(best_region.first))
            if lines[i].is_title_of(best_region)
        )
        title_idx = None if best_region.has_title else next(title_indices, None)
        is_eligible = is_dense.copy()
        if title_idx is not None and best_region.tag == "section":
            is_eligible[title_idx:] = True
        candidate_regions = {
            region for region, eligible in zip(regions, is_eligible) if eligible
        }
        content_mask = _build_region_mask(
            [best_region, *filter(best_region.is_like, candidate_regions)], len(lines)
        )
    if best_region.tag != "article":
        content_mask |= _find_adjacent_content(
            lines, best_region, content_mask, is_dense | is_paragraph, is_core
        )

    start = content_mask.argmax()
    if title_idx is not None:
        content_mask[title_idx:start] = (is_paragraph | is_core)[title_idx:start]
    elif start and not best_region.has_title:
        intro_start = start - 1
        while intro_start and lines[intro_start].is_prose:
            intro_start -= 1
        is_near = (
            intro_start == start - 1 or regions[intro_start] is best_region.container
        )
        content_mask[intro_start:start] = (
            is_near and lines[intro_start].block.tag == "h1"
        )
    return content_mask


def _find_adjacent_content(
    lines: list[_Line],
    best_region: _Element,
    content_mask: np.ndarray,
    can_extend: np.ndarray,
    is_core: np.ndarray,
) -> np.ndarray:
    """Return a mask of core content next to `best_region` that is contiguous with `content_mask`.

    A contiguous run never extends beyond `main`, and inside it paragraphs count as core content.
    Adverts do not break a run.
    """
    container = best_region if best_region.tag in ROOT_TAGS else best_region.container
    regions = [line.block.region for line in lines]
    is_adjacent = np.array(
        [container in (region, region.container) for region in regions]
    )
    is_adjacent &= [line.block.article is best_region.article for line in lines]
    is_gap = np.array([not line.text and not line.is_link for line in lines])
    is_main_prose = [
        best_region.article is not None and line.is_prose for line in lines
    ]
    is_content = content_mask | (is_adjacent & (is_core | is_main_prose))
    expanded_mask = np.zeros(len(lines), bool)
    run_mask = content_mask | is_gap | (is_adjacent & can_extend)
    run_bounds = np.flatnonzero(np.diff(run_mask, prepend=False, append=False))
    for start, end in run_bounds.reshape(-1, 2):
        if content_mask[start:end].any():
            indices = start + np.flatnonzero(is_content[start:end])
            expanded_mask[indices[0] : indices[-1] + 1] = True
    added_regions = {
        regions[i] for i in np.flatnonzero(expanded_mask & is_content & ~content_mask)
    } - {container}
    return expanded_mask | _build_region_mask(added_regions, len(lines))


def _build_region_mask(regions: Iterable[_Element], num_lines: int) -> np.ndarray:
    mask = np.zeros(num_lines, bool)
    for region in regions:
        mask[region.first : region.end] = True
    return mask


def _find_menu_lines(lines: list[_Line], is_dense: np.ndarray) -> np.ndarray:
    """Return a mask of link-only lines to drop as navigation.

    Prose blocks are exempt, as are list or table items in a dense run or with non-link siblings.
    """
    parents_with_text = {
        line.block.parent for line in lines if line.mass and not line.is_link
    }
    menu_mask = np.zeros(len(lines), bool)
    for is_link, run in groupby(range(len(lines)), lambda i: lines[i].is_link):
        if is_link:
            run = list(run)
            is_dense_run = is_dense[run].all()
            for i in run:
                block = lines[i].block
                is_content_item = block.tag in ITEM_TAGS and (
                    is_dense_run or block.parent in parents_with_text
                )
                menu_mask[i] = not is_content_item and block.tag not in PROSE_TAGS
    return menu_mask


def _tokenize_names(names: str) -> set[str]:
    names = _LAYOUT_NAME_PATTERN.sub("", _GENERATED_NAME_PATTERN.sub("", names))
    return set(map(str.lower, _NAME_WORD_PATTERN.findall(names)))


class _Element:
    """An HTML element spanning lines `first` to `end - 1`."""

    def __init__(self, tag: str, attributes: dict, parent: _Element | None, first: int):
        self.tag = tag
        self.parent = parent
        self.first = first
        self.end = first
        self.style = attributes.get("class") or ""
        self.names = {tag}
        self.unseen = tag in IGNORED_TAGS or bool(parent and parent.unseen)
        self.is_doubtful = bool(parent and parent.is_doubtful)
        if attributes and tag not in ROOT_TAGS:
            self.names |= _tokenize_names(f"{self.style} {attributes.get('role')}")
            # A heading's id is a slug of its text and does not indicate its role.
            id_tokens = _tokenize_names(
                "" if tag in HEADING_TAGS else attributes.get("id") or ""
            )
            if id_tokens <= _ROLE_WORDS or (
                id_tokens & NON_CONTENT_NAMES and "section" not in self.names
            ):
                self.names |= id_tokens
            self.is_doubtful |= not id_tokens.isdisjoint(BOILERPLATE_NAMES)
            self.unseen |= "hidden" in attributes
            self.unseen |= bool(
                _HIDDEN_STYLE_PATTERN.search(attributes.get("style") or "")
            )
        self.is_link = (tag == "a" and "href" in attributes) or bool(
            parent and parent.is_link
        )
        self.block = parent.block if tag in INLINE_TAGS or tag in IGNORED_TAGS else self
        self.has_title = tag in ("h1", "main")
        self.holds_article = tag == "main"
        # The nearest enclosing element marked as boilerplate, which may be this one.
        self.furniture: _Element | None = None
        self.is_advert = self.is_never_content = False
        self.article, self.region, self.container = None, self, None

    def close(self, end: int) -> None:
        self.end = end
        self.holds_article |= self.tag == "article" and self.has_title
        self.parent.holds_article |= self.holds_article
        self.parent.has_title |= self.has_title and self.tag not in LANDMARK_TAGS

    def head_comments(self) -> None:
        """Mark this heading and any ancestors that start with it as a comments section."""
        element = self
        while element.first == self.first and element.tag not in ROOT_TAGS:
            element.names.add("comments")
            element = element.parent

    def place(self) -> None:
        """Resolve this element's boilerplate flags, container, article and region.

        Call this after the page is parsed and `place` has run on the parent.
        """
        parent = self.parent
        is_boilerplate = self._is_marked() and not self.holds_article
        is_unambiguous = self.tag in _SEMANTIC_TAGS or not self.names.isdisjoint(
            NON_CONTENT_NAMES
        )
        self.furniture = self if is_boilerplate else parent.furniture
        self.is_never_content = parent.is_never_content or (
            is_boilerplate and is_unambiguous
        )
        self.is_advert = parent.is_advert or (
            is_boilerplate and not self.names.isdisjoint(ADVERT_NAMES)
        )
        is_only_child = (self.first, self.end) == (parent.first, parent.end)
        self.container = parent.container if is_only_child else parent.region
        self.article = self if self.tag in ("article", "main") else parent.article
        inherits_region = (
            self.tag in CONTENT_BLOCK_TAGS
            or self.block is not self
            or self.end - self.first < 2
        )
        if self.article is not self and (
            parent.region.tag == "article" or inherits_region
        ):
            self.region = parent.region

    def _is_marked(self) -> bool:
        if self.tag == self.parent.region.tag == "article":
            return True  # Treat a nested article as a comment on the outer article.
        if not self.names.isdisjoint(HEADER_NAMES):
            return self.parent.article is None and self.names.isdisjoint(ARTICLE_NAMES)
        # A non-landmark element containing the title wraps the article, whatever its class or id.
        is_wrapper = self.has_title and self.tag not in LANDMARK_TAGS
        return not is_wrapper and not self.names.isdisjoint(BOILERPLATE_NAMES)

    def is_like(self, other: _Element) -> bool:
        """Return whether this is `other` or a sibling section with the same tag and class."""
        is_section = self.tag == "section" or (
            bool(self.style) and self.tag != "article"
        )
        is_matching_sibling = (self.parent, self.tag, self.style) == (
            other.parent,
            other.tag,
            other.style,
        )
        return self is other or (is_section and is_matching_sibling)


class _Line:
    """The text between two block boundaries, stored as (fragment, enclosing element) pairs."""

    def __init__(
        self, pieces: list[tuple[str, _Element]], n_tags: int, block: _Element
    ):
        self.pieces = pieces
        self.n_tags = n_tags
        self.block = block

    def place(self) -> None:
        """Compute the non-boilerplate `text` and its non-link character count, `mass`.

        Call this after `place` has run on all elements.
        """
        fragments = [
            (text, element) for text, element in self.pieces if not element.is_advert
        ]
        non_link_text = " ".join(
            "".join(text for text, element in fragments if not element.is_link).split()
        )
        has_link = any(element.is_link for _, element in fragments)
        self.is_link = has_link and not any(map(str.isalpha, non_link_text))
        self.n_unlinked, self.text, self.mass = len(non_link_text), "", 0
        if any(
            not element.furniture and text.strip() for text, element in fragments
        ) or (self.block.tag in PROSE_TAGS and not self.block.furniture):
            self.text, self.mass = " ".join(
                "".join(text for text, _ in fragments).split()
            ), len(non_link_text)
        self.is_prose = (
            self.block.tag in PROSE_TAGS
            and self.block.tag not in HEADING_TAGS
            and self.mass > 0
        )

    def is_title_of(self, region: _Element) -> bool:
        """Return whether this line is a title in the same container or article as `region`."""
        block = self.block
        if block.tag != "h1" or block.furniture:
            return False
        is_sibling = block.parent is region.parent and block.parent.tag not in ROOT_TAGS
        return is_sibling or (
            block.article is not None and block.article is region.article
        )

    def weight(self) -> float:
        """Return the line's score multiplier based on semantic markup."""
        region = self.block.region
        num_hints = (region.article is not None) + (
            region.has_title and region.tag not in ROOT_TAGS
        )
        return ARTICLE_WEIGHT**num_hints * AMBIGUOUS_WEIGHT**self.block.is_doubtful


class _LineParser(HTMLParser):
    """An HTML parser that splits a page into lines and closes any unclosed elements."""

    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.lines: list[_Line] = []
        self.elements: list[_Element] = []
        self.current = _Element("", {}, None, 0)
        self.n_open: Counter[str] = Counter()
        self.pieces: list[tuple[str, _Element]] = []
        self.n_tags = 0

    def read(self, html: str) -> list[_Line]:
        # HTMLParser may raise on `<![...>`, which browsers treat as a comment, and on very long
        # numeric character references.
        html = html.removeprefix("\N{BYTE ORDER MARK}").replace("<![", "<! [")
        self.feed(_OVERLONG_CHARREF_PATTERN.sub("&#xFFFD;", html))
        # Drop an unterminated tag, as browsers do. Parsing it as text takes quadratic time.
        if not self.rawdata.startswith("<"):
            self.close()
        while self.current.parent:
            self._close(self.current)
        self._end_line()
        self.current.end = len(self.lines)
        self._place()
        if wrapper := self._misnamed_wrapper():
            while wrapper:
                wrapper.holds_article, wrapper = True, wrapper.parent
            self._place()
        return self.lines

    def _place(self) -> None:
        for node in (*self.elements, *self.lines):
            node.place()

    def _misnamed_wrapper(self) -> _Element | None:
        """Find a content wrapper misclassified as boilerplate, if no article was detected.

        Some sites wrap the whole page in a `form` or a `content-sidebar-wrap` element.
        """
        content_lines = [line for line in self.lines if line.mass]
        tags = {line.block.tag for line in content_lines}
        if any(line.block.article for line in content_lines) or (
            "p" in tags and tags & HEADING_TAGS
        ):
            return None
        excluded_chars: Counter[_Element] = Counter()
        candidates = []
        for line in self.lines:
            if (element := line.block.furniture) and not element.is_never_content:
                excluded_chars[element] += line.n_unlinked
                if element.names & WRAPPER_NAMES and (
                    line.block.article or line.block.tag in HEADING_TAGS
                ):
                    candidates.append(element)
        largest = max(candidates, key=excluded_chars.get, default=None)
        return (
            largest
            if excluded_chars[largest] > 2 * sum(line.mass for line in content_lines)
            else None
        )

    def handle_starttag(self, tag: str, attrs: list) -> None:
        if (
            tag not in INLINE_TAGS
            and tag not in IGNORED_TAGS
            and not self.current.unseen
        ):
            self._end_line()
        block = self.current.block
        is_embedded = self.current.unseen and not block.unseen
        if block.tag == "p" and not (
            tag in INLINE_TAGS or tag in IGNORED_TAGS or tag in VOID_TAGS or is_embedded
        ):
            self._close(block)
        while self.current.tag in CLOSED_BY_SIBLING.get(tag, ()):
            self._close(self.current)
        self.n_tags += not self.current.unseen
        if tag not in VOID_TAGS:
            self.current = _Element(tag, dict(attrs), self.current, len(self.lines))
            self.elements.append(self.current)
            self.n_open[tag] += 1

    def handle_endtag(self, tag: str) -> None:
        if self.n_open[tag]:
            element = self.current
            while element.tag != tag:
                element = element.parent
            self._close(element)

    def handle_data(self, data: str) -> None:
        if not self.current.unseen:
            self.pieces.append((data, self.current))

    def _close(self, element: _Element) -> None:
        """Close `element` and any of its descendants that are still open."""
        while self.current is not element.parent:
            closing = self.current
            if closing.block is closing and not closing.unseen:
                self._end_line()
            closing.close(len(self.lines))
            self.n_open[closing.tag] -= 1
            self.current = closing.parent

    def _end_line(self) -> None:
        if self.pieces:
            if text := " ".join(
                "".join(fragment for fragment, _ in self.pieces).split()
            ):
                block = self.current.block
                is_heading = block.tag in HEADING_TAGS and block.first == len(
                    self.lines
                )
                if is_heading and _COMMENTS_HEADING_PATTERN.fullmatch(text):
                    block.head_comments()
                self.lines.append(_Line(self.pieces, self.n_tags, block))
                self.n_tags = 0
            self.pieces = []
