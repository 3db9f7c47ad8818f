"""Parse an HTML page into text nodes, each with its tag path and structural cues from the markup."""

import re
from collections import Counter
from dataclasses import dataclass
from html.parser import HTMLParser
from typing import NamedTuple

NODE_SCHEMA = "text string, path string, region string, cues int, is_furniture boolean, is_heading boolean, link_length int"

# HTML tags grouped by function.
_VOID_TAGS = set(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_HIDDEN_TAGS = set(
    "audio canvas iframe noscript object script select style svg template textarea title video".split()
)
_INLINE_TAGS = set(
    "a abbr acronym b bdi bdo big cite code data del dfn em font i ins kbd label mark nobr picture q rp rt ruby s "
    "samp small span strike strong sub sup time tt u var".split()
)
_HEADING_TAGS = {"h1", "h2", "h3", "h4", "h5", "h6"}
_PARAGRAPH_TAGS = _HEADING_TAGS | set(
    "blockquote caption dd dl dt figcaption figure hgroup li ol p pre ul".split()
)
_BOILERPLATE_TAGS = {"aside", "button", "dialog", "footer", "menu", "nav"}
_CELL_TAGS = {"td", "th"}
_IMPLIED_END_TAGS = {
    "li": {"li"},
    "dd": {"dd", "dt"},
    "dt": {"dd", "dt"},
    "td": _CELL_TAGS,
    "th": _CELL_TAGS,
    "tr": {"tr", *_CELL_TAGS},
}

# Keywords in a class, id or role that indicate boilerplate, a header, or the main content.
_BOILERPLATE_WORDS = set(
    "ad ads adsense advert advertisement advertising adverts alert aside banner breadcrumb breadcrumbs comment "
    "comments complementary consent contentinfo cookie cookies copyright dialog disclaimer discussion disqus foot "
    "footer gdpr legal login menu modal nav navbar navigation newsletter notice overlay pager pagination popup "
    "promo rail recommended related replies reply respond responses search share sharing side sidebar signup social "
    "sponsor sponsored subscribe tags toolbar topbar widget".split()
)
_HEADER_WORDS = {"head", "header", "masthead"}
_ARTICLE_WORDS = {"article", "entry", "post", "story"}
_MAIN_WORDS = {"content", "main"}

_NAME_WORD = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
# Modifier classes such as "has-sidebar" or "category-social" describe an element without identifying its role.
_MODIFIER_CLASS = re.compile(r"(?<!\S)(?:category|has|no|tag|with|without)[-_]\S*")
_HIDDEN_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden")
_OVERLONG_CHAR_REFERENCE = re.compile(r"&#[0-9]{100,}")
_SENTENCE_ENDS = tuple('.!?…。"”')
_MAX_LABEL_LENGTH, _MAX_PATH_LENGTH = 60, 2000


@dataclass(eq=False)
class _Block:
    """An element that breaks the text flow, with its subtree aggregates and inherited context."""

    tag: str
    parent: "_Block | None" = None
    label: str = ""
    length: int = 0
    children: int = 0
    holds: frozenset[str] = frozenset()
    path: str = "/"
    region: str = "/"
    cues: frozenset[str] = frozenset()


class _OpenElement(NamedTuple):
    tag: str
    block: _Block
    in_link: bool
    is_unseen: bool


def extract_text_nodes(html: str) -> list[tuple]:
    """Return the page's text blocks as ``NODE_SCHEMA`` rows in document order.

    Character references are decoded and whitespace is collapsed. ``region`` is the path of the container that
    groups related paragraphs. ``cues`` counts the main-content signals around a node, and ``is_furniture`` flags
    boilerplate that the markup identifies as a menu, ad, comment or similar.
    """
    parser = _TextBlockParser()
    # HTMLParser fails on unknown marked sections and overlong numeric references; browsers see comments and U+FFFD.
    parser.feed(_OVERLONG_CHAR_REFERENCE.sub("&#0", html.replace("<![", "<!")))
    parser.close()
    for block in reversed(parser.blocks[1:]):
        block.parent.length += block.length
        block.parent.children += block.length > 0
        block.parent.holds |= (
            block.holds | {"titled"} if {"h1", "prose"} <= block.holds else block.holds
        )
    for index, block in enumerate(parser.blocks[1:]):
        _place(block, index, page_length=parser.blocks[0].length)
    return [_build_node(*run) for run in parser.runs]


def _place(block: _Block, index: int, page_length: int) -> None:
    parent = block.parent
    tokens = {block.tag, *_tokenize_label(block.label)}
    in_article = "article" in parent.cues
    wraps_content = _is_content_wrapper(block, tokens, page_length)
    has_boilerplate_hint = (
        block.tag == "form"
        or tokens & _BOILERPLATE_WORDS
        or block.tag == "article"
        and in_article
    )
    cue_flags = {
        "furniture": block.tag in _BOILERPLATE_TAGS
        or has_boilerplate_hint
        and not wraps_content,
        "header": tokens & _HEADER_WORDS and not wraps_content,
        "article": block.tag == "article"
        or tokens & _ARTICLE_WORDS
        and {"h1", "prose"} == block.holds,
        "main": tokens & (_MAIN_WORDS | _ARTICLE_WORDS),
        "title": {"h1", "prose"} <= block.holds and "titled" not in block.holds,
    }
    block.cues = parent.cues.union(
        cue for cue, is_present in cue_flags.items() if is_present
    )
    # Unlabeled containers, such as an article body and its sidebar, can only be distinguished by position.
    is_content_section = (
        block.tag == "section" and not block.label and parent.cues & {"main", "title"}
    )
    is_paragraph = block.tag in _PARAGRAPH_TAGS or is_content_section
    needs_index = not (block.label or is_paragraph or in_article) and (
        block.children > 1 or block.tag in _CELL_TAGS
    )
    path_segment = (
        ".".join([block.tag, *block.label[:_MAX_LABEL_LENGTH].split()])
        + f"[{index}]" * needs_index
    )
    block.path = (
        f"{parent.path}{path_segment}/"
        if len(parent.path) < _MAX_PATH_LENGTH
        else parent.path
    )
    block.region = parent.region if in_article or is_paragraph else block.path


def _is_content_wrapper(block: _Block, tokens: set[str], page_length: int) -> bool:
    """Detect wrappers that aren't boilerplate, such as ``<div class="content-sidebar">`` or a page-wide ``<form>``."""
    contains_article = "article" in block.holds
    has_most_text = 2 * block.length > page_length
    if "main" in block.holds:
        return True
    if "h1" in block.holds:
        return contains_article or has_most_text
    return contains_article and has_most_text and not tokens.isdisjoint(_MAIN_WORDS)


def _element_label(tag: str, attributes: dict[str, str]) -> str:
    """Join an element's id, role and class into a label.

    A heading's id is usually an anchor generated from its text, so it is skipped unless it is a boilerplate keyword.
    """
    is_anchor = tag in _HEADING_TAGS and attributes.get("id") not in _BOILERPLATE_WORDS
    label_attributes = ("role", "class") if is_anchor else ("id", "role", "class")
    return " ".join(
        [attributes[name] for name in label_attributes if name in attributes]
    )


def _tokenize_label(label: str) -> list[str]:
    return [word.lower() for word in _NAME_WORD.findall(_MODIFIER_CLASS.sub("", label))]


def _build_node(text: str, block: _Block, link_length: int) -> tuple:
    cues = block.cues
    is_heading = block.tag in _HEADING_TAGS
    is_headline = is_heading and ("article" in cues or "main" in cues)
    is_boilerplate = "furniture" in cues or "header" in cues and not is_headline
    region = block.path if is_heading and "article" not in cues else block.region
    return (
        text,
        block.path,
        region,
        len(cues - {"furniture", "header"}),
        is_boilerplate,
        is_heading,
        link_length,
    )


class _TextBlockParser(HTMLParser):
    """HTML parser that collects blocks and text runs, and closes elements whose end tags are optional."""

    def __init__(self):
        super().__init__()
        self.blocks, self.runs = [_Block("")], []
        self._open = [_OpenElement("", self.blocks[0], in_link=False, is_unseen=False)]
        self._open_tags = Counter()
        self._parts = []
        self._link_length = 0

    def handle_starttag(
        self, tag: str, attributes: list[tuple[str, str | None]]
    ) -> None:
        if tag in ("br", "hr"):
            self._parts.append(" ")
            self._open[-1].block.children += 1
        if tag in _VOID_TAGS or tag in ("html", "head", "body"):
            return
        if tag not in _INLINE_TAGS and tag not in _HIDDEN_TAGS and tag != "button":
            while (
                open_tag := self._open[-1].block.tag
            ) == "p" or open_tag in _IMPLIED_END_TAGS.get(tag, _HEADING_TAGS):
                self.handle_endtag(open_tag)
        attr_map = {name: value or "" for name, value in attributes}
        label = _element_label(tag, attr_map)
        _, block, in_link, is_hidden = self._open[-1]
        is_hidden |= (
            tag in _HIDDEN_TAGS
            or "hidden" in attr_map
            or bool(_HIDDEN_STYLE.search(attr_map.get("style", "")))
        )
        if is_hidden:
            block = _Block(tag)
        elif (
            tag not in _INLINE_TAGS
            or _BOILERPLATE_WORDS.intersection(_tokenize_label(label))
            and not self._in_code()
        ):
            self._end_run()
            block = _Block(
                tag,
                block,
                label,
                holds=frozenset(
                    {tag, attr_map.get("role")} & {"article", "h1", "main"}
                ),
            )
            self.blocks.append(block)
        self._open.append(
            _OpenElement(
                tag, block, in_link or tag == "a" and "href" in attr_map, is_hidden
            )
        )
        self._open_tags[tag] += 1

    def handle_endtag(self, tag: str) -> None:
        closed_tag = None if self._open_tags[tag] else tag
        while closed_tag != tag:
            closed_tag = self._end_element()

    def handle_data(self, data: str) -> None:
        if not self._open[-1].is_unseen:
            self._parts.append(data)
            self._link_length += len(data.strip()) if self._open[-1].in_link else 0

    def close(self) -> None:
        super().close()
        while len(self._open) > 1:
            self._end_element()
        self._end_run()

    def _in_code(self) -> bool:
        return bool(self._open_tags["pre"] or self._open_tags["code"])

    def _end_element(self) -> str:
        parent, element = self._open[-2:]
        if element.block is not parent.block and not element.is_unseen:
            self._end_run()
        self._open_tags[element.tag] -= 1
        return self._open.pop().tag

    def _end_run(self) -> None:
        if text := " ".join("".join(self._parts).split()):
            block = self._open[-1].block
            block.length += len(text)
            if block.tag not in _HEADING_TAGS and text.endswith(_SENTENCE_ENDS):
                block.holds |= {"prose"}
            self.runs.append((text, block, min(self._link_length, len(text))))
        self._parts, self._link_length = [], 0
