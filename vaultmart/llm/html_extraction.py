"""Extract the main text of web pages using composite text density (Sun, Song and Liao, 2011).

Main content has many characters per tag and little link text. Each node is scored on this basis,
and the container with the highest sum of child densities is taken as the core of the article. The
minimum density on the path from that node to the body is the threshold for including other nodes.
"""

import math
import re
from collections import Counter
from collections.abc import Collection, Iterator
from dataclasses import dataclass, field
from html.parser import HTMLParser

import pyarrow as pa
from pyspark.sql import DataFrame

from vaultmart.llm.jobs import make_text_udf, sanitize_text

# HTML tags grouped by role. Any other tag is treated as inline.
VOID_TAGS = set(
    "area base br col embed hr img input link meta param source track wbr".split()
)
HEADING_TAGS = set("h1 h2 h3 h4 h5 h6".split())
PARAGRAPH_TAGS = HEADING_TAGS | set(
    "address caption dt figcaption p pre summary".split()
)
BLOCK_TAGS = PARAGRAPH_TAGS | set(
    """article aside blockquote center dd details dialog div dl fieldset figure footer form header
    hgroup hr li main menu nav ol section table tbody td tfoot th thead tr ul""".split()
)
NON_CONTENT_TAGS = set(
    """aside audio button canvas dialog footer form iframe label menu nav noscript object script
    select style svg template textarea title video""".split()
)
WRAPPER_TAGS = set("article div form main section".split())
# Containers that hold part of an article and appear as siblings of its paragraphs.
CONTENT_GROUP_TAGS = set(
    "blockquote dd details dl figure li ol section table tbody ul".split()
)
# Blocks nested in these elements do not close an enclosing paragraph.
SCOPE_TAGS = "button iframe noscript object svg template textarea".split()
# Maps a start tag to the open elements it implicitly closes, since their end tags are optional.
IMPLIED_END_TAGS = {
    "li": {"li"},
    "dd": {"dd", "dt"},
    "dt": {"dd", "dt"},
    "td": {"td", "th"},
    "th": {"td", "th"},
    "tr": {"td", "th", "tr"},
}
# Keywords in a class, id or role attribute that mark an element as boilerplate.
BOILERPLATE_KEYWORDS = set(
    """ad ads advert adverts advertisement banner breadcrumb breadcrumbs comment comments
    complementary consent contentinfo cookie cookies footer masthead menu modal nav navbar
    navigation newsletter notice popup promo related replies share sidebar social sponsor sponsored
    subscribe widget""".split()
)
# Density sum multiplier for nodes within an `<article>` or `<main>` element.
_ARTICLE_WEIGHT = 4
# Minimum fraction of the highest density sum required of a node outside the article container.
# The density threshold alone is too low there to filter out unlabeled banners and footers.
_MIN_SHARE = 0.5
_LINE_BREAK = "\N{LINE SEPARATOR}"


@dataclass(eq=False, slots=True)
class _Node:
    """An element or text run, with counts aggregated over its subtree."""

    tag: str
    parent: "_Node | None"
    # The outermost boilerplate element containing this node, and the node's source position.
    furniture: "_Node | None" = None
    start: tuple[int, int] | None = None
    article: "_Node | None" = None
    children: list["_Node"] = field(default_factory=list)
    parts: list[str] = field(default_factory=list)
    chars: int = 0
    link_chars: int = 0
    tags: int = 0
    link_tags: int = 0
    density: float = 0.0
    density_sum: float = 0.0


def extract_main_text(pages: DataFrame) -> DataFrame:
    """Return `page_id`, `url` and the main `text` extracted from `html` for each row of `pages`.

    Character references are decoded, whitespace within a block is collapsed, and blocks are joined
    in document order with a blank line. Null, empty and textless pages produce an empty string.
    Malformed or very long markup is parsed to the end. Rows are processed independently, regardless
    of id and URL. Other columns are ignored, and empty input returns an empty result.
    """

    def extract_batch(markup: pa.Array) -> pa.Array:
        return pa.array(map(main_text, markup.to_pylist()), pa.string())

    text = make_text_udf(pages.sparkSession, extract_batch, "string")(
        sanitize_text("html")
    )
    return pages.select("page_id", "url", text.alias("text"))


def main_text(html: str) -> str:
    """Extract the main text from a single HTML page."""
    builder = _TreeBuilder(html)
    if wrappers := builder.wrappers():
        builder = _TreeBuilder(html, wrappers)
    _compute_densities(builder.nodes)
    content = set(_find_content_roots(builder.nodes))
    blocks = []
    for node in builder.nodes:
        is_link_list = node.link_tags > 1 and node.link_chars > 0.8 * node.chars
        if (node in content or node.parent in content) and not is_link_list:
            content.add(node)
            blocks.append(" ".join("".join(node.parts).split()))
        else:
            content.discard(node)
    return "\n\n".join(filter(None, blocks))


def _sanitize_html(html: str) -> str:
    """Sanitize markup that makes `HTMLParser` raise or run in quadratic time.

    Handles marked sections, oversized numeric character references, and unterminated comments
    and tags.
    """
    html = re.sub(r"&#0*+[0-9]{8,}+;?", "\ufffd", html.replace("<![", "<!-["))
    head, sep, tail = re.sub(r"&#0{8,}+", "&#0", html).rpartition("-->")
    head, sep, tail = (head + sep + tail.replace("<!--", "<!x")).rpartition(">")
    return head + sep + re.split("<[A-Za-z/!?]", tail, maxsplit=1)[0]


class _TreeBuilder(HTMLParser):
    """Parser that collects a page's block elements and text runs into `nodes`, in document order.

    Inline elements add to the tag count of their text run, so they never split a paragraph.
    Boilerplate is excluded, except for elements whose start position is in `trusted_positions`.
    """

    def __init__(
        self, html: str, trusted_positions: Collection[tuple[int, int]] = ()
    ) -> None:
        super().__init__()
        self.nodes = [_Node("body", None)]
        # Stack of open tags, each paired with its own block node or the enclosing one.
        self.open = [("body", self.nodes[0])]
        self.depth = Counter()
        self.run = None
        self.trusted = set(trusted_positions)
        # For wrapper detection: the latest title seen inside boilerplate, the character count
        # following each such title within that boilerplate, and the count outside boilerplate.
        self.title = None
        self.chars_after = Counter()
        self.visible_chars = 0
        self.feed(_sanitize_html(html))
        self.close()

    def wrappers(self) -> list[tuple[int, int]]:
        """Return the start positions of page wrappers misclassified as boilerplate.

        An element counts as a wrapper if it contains a title and most of the page's text.
        """
        if self.chars_after.total() <= 2 * self.visible_chars:
            return []
        if any(node.tag == "h1" and node.article for node in self.nodes):
            return []
        title_path = _path_to_body(max(self.chars_after, key=self.chars_after.get))
        return [
            node.start
            for node in title_path
            if node.furniture and node.tag in WRAPPER_TAGS
        ]

    def handle_starttag(self, tag: str, attrs: list) -> None:
        if tag in ("html", "head", "body"):
            return
        if tag in BLOCK_TAGS:
            if self.depth["p"] and not any(self.depth[scope] for scope in SCOPE_TAGS):
                self.handle_endtag("p")
            while self.open[-1][1].tag in IMPLIED_END_TAGS.get(tag, ()):
                self.handle_endtag(self.open[-1][1].tag)
        elif tag == "a":
            self.handle_endtag("a")
        elif tag == "br" and self.run:
            # Two consecutive line breaks end a paragraph.
            is_double_break = (
                "".join(self.run.parts[-2:]).rstrip(" \t\r\n").endswith(_LINE_BREAK)
            )
            self.run.parts.append(_LINE_BREAK)
            self.run = None if is_double_break else self.run
        block = self.open[-1][1]
        self._end_run(tag, block)
        if tag in VOID_TAGS:
            return
        # Inside `<pre>`, classes such as `comment` are only used for syntax highlighting.
        attributes = {} if self.depth["pre"] and tag not in BLOCK_TAGS else dict(attrs)
        if block.tag in HEADING_TAGS or tag in HEADING_TAGS:
            # Heading ids are slugs of the heading text, so they may contain boilerplate keywords.
            attributes.pop("id", None)
        is_excluded = _is_boilerplate(tag, attributes, block.article is not None)
        is_excluded &= self.getpos() not in self.trusted
        if tag in BLOCK_TAGS or is_excluded:
            block = self._add(tag, block, is_excluded)
        elif run := self._current_run():
            run.tags += 1
            run.link_tags += tag == "a"
        self.open.append((tag, block))
        if block.furniture and tag in ("h1", "main"):
            self.title = block
        self.depth[tag] += 1

    def handle_endtag(self, tag: str) -> None:
        self._end_run(tag, self.open[-1][1])
        target_depth = self.depth[tag] - 1
        while 0 <= target_depth < self.depth[tag]:
            closed_tag, _ = self.open.pop()
            self.depth[closed_tag] -= 1
            self._end_run(closed_tag, self.open[-1][1])

    def handle_data(self, data: str) -> None:
        block = self.open[-1][1]
        if not block.furniture:
            self.visible_chars += len(data.strip())
        elif (
            block.tag in ("p", "td")
            and self.title
            and self.title.furniture is block.furniture
        ):
            self.chars_after[self.title] += len(data.strip())
        if (self.run or data.strip()) and (run := self._current_run()):
            run.parts.append(data)
            run.chars += len(data.strip())
            run.link_chars += len(data.strip()) if self.depth["a"] else 0

    def _end_run(self, tag: str, enclosing_block: _Node) -> None:
        if tag in BLOCK_TAGS and not enclosing_block.furniture:
            self.run = None

    def _current_run(self) -> _Node | None:
        block = self.open[-1][1]
        if block.furniture:
            return None
        self.run = self.run or self._add("", block, False)
        return self.run

    def _add(self, tag: str, parent: _Node, is_excluded: bool) -> _Node:
        node = _Node(tag, parent, parent.furniture, self.getpos(), parent.article)
        if is_excluded and not parent.furniture:
            node.furniture = node
        if tag in ("article", "main"):
            node.article = node
        if not node.furniture:
            parent.children.append(node)
            self.nodes.append(node)
        return node


def _is_boilerplate(tag: str, attributes: dict, in_article: bool) -> bool:
    """Return whether an element is hidden or marked as non-content by its tag or attributes."""
    if tag in NON_CONTENT_TAGS or tag == "header" and not in_article:
        return True
    if not attributes:
        return False
    style = (attributes.get("style") or "").replace(" ", "").lower()
    if "display:none" in style or "visibility:hidden" in style:
        return True
    if "hidden" in attributes or attributes.get("aria-hidden") == "true":
        return True
    names = " ".join(attributes.get(name) or "" for name in ("class", "id", "role"))
    # Ignore names such as `has-sidebar` or `comments-open`, which describe the surrounding page.
    names = re.sub(
        r"\b(has|no|with|category|tag)[-_]\S+|\b\w++-(open|closed)\b", "", names
    )
    words = {word.lower() for word in re.findall(r"[A-Z]?[a-z]+|[A-Z]+", names)}
    return bool(words & BOILERPLATE_KEYWORDS) or "header" in words and not in_article


def _compute_densities(nodes: list[_Node]) -> None:
    """Aggregate counts bottom-up, then set each node's `density` and `density_sum`."""
    for node in reversed(nodes[1:]):
        node.parent.chars += node.chars
        node.parent.link_chars += node.link_chars
        node.parent.tags += node.tags + bool(node.tag)
        node.parent.link_tags += node.link_tags
    page_link_ratio = nodes[0].link_chars / max(nodes[0].chars, 1)
    for node in nodes:
        if node.chars:
            node.density = _composite_density(node, page_link_ratio)
        if node.parent:
            node.parent.density_sum += node.density


def _composite_density(node: _Node, page_link_ratio: float) -> float:
    """Return characters per tag, weighted to penalize links. Zero counts are treated as 1."""
    tags = max(node.tags, 1)
    link_chars = max(node.link_chars, 1)
    plain_chars = max(node.chars - node.link_chars, 1)
    noise = math.log(
        node.chars / plain_chars * link_chars + page_link_ratio * node.chars + math.e
    )
    signal = node.chars / link_chars * tags / max(node.link_tags, 1)
    return node.chars / tags * math.log(signal, max(noise, math.e))


def _find_content_roots(nodes: list[_Node]) -> Iterator[_Node]:
    """Yield the roots of the subtrees that make up the main content."""
    best_in_subtree = {}
    for node in reversed(nodes):
        if node.tag and node.tag not in PARAGRAPH_TAGS:
            candidates = (
                best_in_subtree[child]
                for child in node.children
                if child in best_in_subtree
            )
            best_in_subtree[node] = max([node, *candidates], key=_weighted_density_sum)
    best = best_in_subtree[nodes[0]]
    path = _path_to_body(best)
    threshold = min(node.density for node in path)
    # Keep an `<article>` intact, even if its other sections have low density.
    content_root = (
        best.article if best.article and best.article.tag == "article" else best
    )
    yield content_root
    yield from _find_surrounding_content(content_root)
    ancestor_path = path[path.index(content_root) :]
    article_levels = _count_levels_in_article(ancestor_path, nodes)
    for level, (current, parent) in enumerate(zip(ancestor_path, ancestor_path[1:])):
        for node in parent.children:
            if node.tag == "h1" and current is content_root:
                yield node
            elif level < article_levels and node is not current:
                if node.density >= threshold or _is_prose(node):
                    yield node
            elif (
                node is not current
                and node in best_in_subtree
                and node.density >= threshold
            ):
                if _weighted_density_sum(
                    best_in_subtree[node]
                ) >= _MIN_SHARE * _weighted_density_sum(best):
                    yield best_in_subtree[node]


def _count_levels_in_article(path: list[_Node], nodes: list[_Node]) -> int:
    """Count the levels up `path` to the article container: `<main>` or the title's container."""
    if path[0].tag == "article":
        return 0
    if path[0].article:
        return path.index(path[0].article)
    title_ancestors = set()
    for node in reversed(nodes):
        if node.tag == "h1" or node in title_ancestors:
            title_ancestors.add(node.parent)
    # For the body, only a direct `<h1>` counts: one in another container may be the site title.
    title_flags = (
        node in title_ancestors if node.parent else _has_title(node) for node in path
    )
    return next(
        (level for level, contains_title in enumerate(title_flags) if contains_title), 0
    )


def _is_prose(node: _Node) -> bool:
    """Return whether all text is in paragraphs or content groups, with under half in links."""
    queue = [node]
    for item in queue:
        if item.tag not in PARAGRAPH_TAGS and item.tag not in CONTENT_GROUP_TAGS:
            queue += item.children
    return 2 * node.link_chars < node.chars and all(
        item.tag or not item.chars for item in queue
    )


def _find_surrounding_content(current: _Node) -> Iterator[_Node]:
    """Yield surrounding content when the densest node is a list, quote, section or wrapper."""
    for ancestor in _path_to_body(current)[1:]:
        if ancestor.chars == current.chars:
            continue
        if current.tag == "article" or _has_title(current):
            return
        is_untitled = current.children and current.children[0].tag not in HEADING_TAGS
        if current.tag not in CONTENT_GROUP_TAGS and not (
            is_untitled and _has_title(ancestor)
        ):
            return
        # Direct children of the body may be unrelated, unless the title is among them.
        if ancestor.parent or _has_title(ancestor):
            siblings = ancestor.children
            yield from (
                node
                for node in siblings
                if node.tag in PARAGRAPH_TAGS or node.tag in CONTENT_GROUP_TAGS
            )
        current = ancestor


def _has_title(node: _Node) -> bool:
    return any(child.tag == "h1" for child in node.children)


def _path_to_body(node: _Node) -> list[_Node]:
    path = [node]
    while path[-1].parent:
        path.append(path[-1].parent)
    return path


def _weighted_density_sum(node: _Node) -> float:
    return node.density_sum * (_ARTICLE_WEIGHT if node.article else 1)
