"""Parse a web page into text blocks inside scored containers. Malformed markup is parsed leniently, never rejected."""

import hashlib
import re
from collections import Counter
from dataclasses import dataclass
from html import unescape
from typing import NamedTuple

# HTML tags grouped by layout role.
_UNRENDERED_TAGS = "script|style|title|textarea|noscript|iframe|noframes|noembed"
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
_PARAGRAPH_TAGS = _HEADING_TAGS | frozenset(
    "address caption dd dt figcaption legend li p pre summary th".split()
)
_TABLE_TAGS = frozenset("table tbody td tfoot thead tr".split())
_SUBDIVISION_TAGS = frozenset(
    "blockquote details dl figure hgroup ol section table tbody tfoot thead tr ul".split()
)
_REGION_TAGS = frozenset("article center div fieldset main td".split())
_BOILERPLATE_TAGS = frozenset("aside dialog footer form header menu nav".split())
_CONTROL_TAGS = frozenset(
    "audio button canvas datalist label object select svg template video".split()
)
_CONTAINER_TAGS = _SUBDIVISION_TAGS | _REGION_TAGS | _BOILERPLATE_TAGS
_CLOSED_BY_SIBLING = {
    "li": ("li",),
    "dd": ("dd", "dt"),
    "dt": ("dd", "dt"),
    "td": ("td", "th"),
    "th": ("td", "th"),
    "tr": ("td", "th", "tr"),
}

# Keywords in a class, id or role that indicate boilerplate or article content.
_BOILERPLATE_WORDS = frozenset(
    """ad ads adsbygoogle advert adverts advertisement advertising alert banner breadcrumb breadcrumbs comment
    comments complementary consent contentinfo cookie cookies copyright dialog discussion disqus footer gdpr
    masthead menu modal nav navbar navigation newsletter notice pager pagination popup promo related replies
    reply respond share sharing sidebar signup social sponsor sponsored subscribe toolbar topbar widget""".split()
)
_POST_WORDS = frozenset("article entry post story".split())
_ARTICLE_WORDS = _POST_WORDS | frozenset("body content main text".split())
# Boilerplate keywords that are also common section topics.
_TOPIC_WORDS = frozenset(
    """advertising alert consent cookie cookies copyright dialog discussion gdpr menu navigation notice related share
    sharing social sponsor""".split()
)

_MARKUP = re.compile(
    rf"""<(?:!--.*?(?:-->|\Z)
        | (?P<unrendered>{_UNRENDERED_TAGS})(?=[\s>]).*?(?:</(?P=unrendered)\s*>|\Z)
        | (?P<slash>/?)(?P<tag>[a-z][^\s/>]*+)(?P<attributes>(?:[^>=]++|=\s*+(?:"[^"]*+"|'[^']*+')?)*+)(?:>|\Z)
        | [!?][^>]*+(?:>|\Z))""",
    re.ASCII | re.DOTALL | re.IGNORECASE | re.VERBOSE,
)
_ATTRIBUTE = re.compile(r"""([^\s=/]++)(?:\s*=\s*("[^"]*"|'[^']*'|\S*))?""")
_INVISIBLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE)
_NAME_WORD = re.compile(r"[A-Z]?[a-z]+|[A-Z]+(?![a-z])")
_SERIAL_NUMBER = re.compile(r"(?<=[-_])\d+|\d{3,}")
# Classes that describe an element's state or topic rather than what it is, such as `has-sidebar`.
_MODIFIER = re.compile(r"(?:has|no|with|is|tag|category|author)-")
_OVERLONG_REFERENCE = re.compile(r"&#0*(\d{8})\d*|&#0+(\d)")

_INHERITED_SHARE = 0.5
_BOILERPLATE_WEIGHT = 0.001
_MENU_LINK_DENSITY = 0.8
_CHAPTER_LINK_DENSITY = 0.25
# Number of trailing path steps kept verbatim; earlier steps are collapsed into a hash.
_MAX_LITERAL_PATH_STEPS = 8


def _tokenize_names(names: str) -> frozenset[str]:
    return frozenset(word.lower() for word in _NAME_WORD.findall(names))


@dataclass(frozen=True, slots=True)
class _StartTag:
    """Features parsed from a start tag. `step` is the element's path segment, with page-specific parts normalized.

    If only the id has a boilerplate keyword, it may be a section anchor, and `anchor` holds the id's tokens.
    """

    names: tuple[str, ...]
    step: str
    is_hidden: bool
    is_furniture: bool
    is_header: bool
    anchor: frozenset[str]
    boost: float

    @classmethod
    def of(cls, tag: str, attribute_text: str) -> "_StartTag":
        attributes = {
            name.lower(): value.strip("\"'")
            for name, value in _ATTRIBUTE.findall(attribute_text)
        }
        raw_names = " ".join(
            attributes.get(name, "") for name in ("class", "id", "role", "itemprop")
        ).split()
        names = tuple(sorted(name for name in raw_names if not _MODIFIER.match(name)))
        words = _tokenize_names(" ".join(names))
        is_boilerplate = tag in _BOILERPLATE_TAGS - {"header"} or bool(
            words & _BOILERPLATE_WORDS
        )
        anchor = frozenset()
        if is_boilerplate and tag not in _BOILERPLATE_TAGS:
            non_id_names = Counter(names) - Counter(attributes.get("id", "").split())
            anchor = (
                anchor
                if _tokenize_names(" ".join(non_id_names)) & _BOILERPLATE_WORDS
                else _tokenize_names(attributes["id"])
            )
        is_invisible = "hidden" in attributes or bool(
            _INVISIBLE.search(attributes.get("style", ""))
        )
        return cls(
            names=names,
            step=_SERIAL_NUMBER.sub("#", ".".join((tag, *names))),
            is_hidden=is_invisible or tag in _CONTROL_TAGS,
            is_furniture=is_boilerplate,
            is_header=(tag == "header" or "header" in words)
            and not words & _POST_WORDS,
            anchor=anchor,
            boost=(
                3.0
                if tag == "article"
                else 1.5 if tag == "main" or words & _ARTICLE_WORDS else 1.0
            ),
        )


@dataclass(eq=False, slots=True)
class Container:
    """A scored element. `prose` counts non-link characters, discounting nested regions and excluding boilerplate.

    `in_content` is set if it or an ancestor has a content tag or keyword, and `in_article` inside an `<article>`.
    """

    parent: "Container | None"
    tag: str
    names: tuple[str, ...]
    steps: tuple[str, ...]
    is_furniture: bool
    boost: float
    in_content: bool = False
    in_article: bool = False
    in_table: bool = False
    anchor: frozenset[str] = frozenset()
    trust: float = 1.0
    heading: str = ""
    has_title: bool = False
    has_posts: bool = False
    prose: float = 0.0
    largest_region: float = 0.0
    chars: int = 0
    link_chars: int = 0
    links: int = 0

    @property
    def path(self) -> str:
        return ">".join(self.steps)

    @property
    def is_chapter(self) -> bool:
        """Whether `anchor` names an article section or matches the heading, with low link density and no posts."""
        is_topic = self.anchor & _BOILERPLATE_WORDS <= _TOPIC_WORDS
        matches_heading = self.anchor <= _tokenize_names(self.heading) and (
            is_topic or len(self.anchor) > 2
        )
        is_section = is_topic and self.tag == "section" and self.in_article
        is_prose = (
            not self.has_posts and self.link_chars <= _CHAPTER_LINK_DENSITY * self.chars
        )
        return (matches_heading or is_section) and is_prose

    @property
    def may_be_article(self) -> bool:
        """Whether this container is an article candidate.

        Some sites wrap the whole page in apparent boilerplate, where a title or a content tag or keyword is required.
        """
        num_signals = self.has_title + (self.boost > 1)
        return num_signals >= self.is_furniture + (self.trust < 1)

    @property
    def score(self) -> float:
        return (
            self.prose
            * self.boost
            * self.trust
            * (2 if self.has_title and self.parent else 1)
        )


class _Block(NamedTuple):
    container: Container
    tag: str
    text: str


class PageLayout:
    """A parsed page. `containers` and `blocks` are in document order, and the first container is the page root."""

    def __init__(self, html: str):
        self.containers = [
            Container(None, "body", (), ("body",), is_furniture=False, boost=1.0)
        ]
        self.blocks: list[_Block] = []
        # Stack of open elements: (tag, innermost block tag, innermost container, whether its text is hidden).
        self._open = [("", "", self.containers[0], False)]
        self._open_tags: Counter[str] = Counter()
        self._pieces: list[str] = []
        position = 0
        for markup in _MARKUP.finditer(html):
            if markup.start() > position:
                self._add_text(html[position : markup.start()])
            position = markup.end()
            if markup["slash"]:
                self._close(markup["tag"].lower())
            elif markup["tag"]:
                self._start(markup["tag"].lower(), markup["attributes"])
        self._add_text(html[position:])
        self._end_block()
        self._add_up()

    def _add_text(self, text: str) -> None:
        _, _, container, is_hidden = self._open[-1]
        if not is_hidden:
            self._pieces.append(
                unescape(_OVERLONG_REFERENCE.sub(r"&#\1\2", text))
                if "&" in text
                else text
            )
            container.chars += (num_chars := len(text.strip()))
            if self._open_tags["a"]:
                container.link_chars += num_chars
            else:
                container.prose += num_chars

    def _end_block(self) -> None:
        if self._pieces:
            _, tag, container, _ = self._open[-1]
            if (text := "".join(self._pieces)).strip():
                self.blocks.append(_Block(container, tag, text))
                if tag in _HEADING_TAGS and not container.heading:
                    container.heading = text
            self._pieces = []

    def _start(self, tag: str, attribute_text: str) -> None:
        if tag in ("br", "hr"):
            self._end_block()
        is_block = tag in _PARAGRAPH_TAGS or tag in _CONTAINER_TAGS
        if (
            tag in _VOID_TAGS
            or tag in ("html", "head", "body")
            or (attribute_text.endswith("/") and tag in _CONTROL_TAGS)
        ):
            return
        if is_block:
            self._end_block()
            self._close("p")
            while self._open[-1][1] in _CLOSED_BY_SIBLING.get(tag, ()):
                self._close(self._open[-1][1])
        elif tag == "a":
            self._close("a")
            if "href" not in attribute_text.lower():
                return
        _, block_tag, container, is_hidden = self._open[-1]
        container.links += tag == "a"
        container.has_title |= tag == "h1"
        if attribute_text or tag in _CONTAINER_TAGS or tag in _CONTROL_TAGS:
            start_tag = _StartTag.of(tag, attribute_text)
            is_boilerplate = start_tag.is_furniture and not (
                start_tag.anchor and (tag if is_block else block_tag) in _HEADING_TAGS
            )
            is_highlighted_code = self._open_tags["pre"] or self._open_tags["code"]
            is_hidden |= start_tag.is_hidden or (
                is_boilerplate and not is_block and not is_highlighted_code
            )
            if tag in _CONTAINER_TAGS or (is_block and is_boilerplate):
                container = self._add_container(container, tag, start_tag)
        self._open.append((tag, tag if is_block else block_tag, container, is_hidden))
        self._open_tags[tag] += 1

    def _add_container(
        self, parent: Container, tag: str, start_tag: _StartTag
    ) -> Container:
        in_article = bool(self._open_tags["article"])
        anchor = start_tag.anchor if parent.in_content else frozenset()
        is_site_header = (
            start_tag.is_header and not in_article and not self._open_tags["main"]
        )
        steps = (*parent.steps, start_tag.step)
        if len(steps) > _MAX_LITERAL_PATH_STEPS + 1:
            steps = (
                hashlib.blake2b(
                    ">".join(steps[:2]).encode(), digest_size=12
                ).hexdigest(),
                *steps[2:],
            )
        container = Container(
            parent,
            tag,
            start_tag.names,
            steps,
            is_furniture=(start_tag.is_furniture and not anchor) or is_site_header,
            boost=start_tag.boost,
            in_content=parent.in_content or start_tag.boost > 1,
            in_article=in_article,
            in_table=parent.in_content
            and (tag == "table" or parent.in_table and tag in _TABLE_TAGS),
            anchor=anchor,
        )
        self.containers.append(container)
        return container

    def _close(self, tag: str) -> None:
        closed_tag = None
        while closed_tag != tag and self._open_tags[tag]:
            if self._open[-1][0] == self._open[-1][1]:
                self._end_block()
            closed_tag = self._open.pop()[0]
            self._open_tags[closed_tag] -= 1

    def _add_up(self) -> None:
        """Aggregate counts bottom-up. Containers with very high link density are menus, except tables in the content.

        Parts of an article are not discounted, and a plain wrapper around a region does not discount it again.
        """
        for child in reversed(self.containers[1:]):
            parent = child.parent
            if child.in_table:
                child.links = child.link_chars = 0
            child.is_furniture |= (
                child.links > 1 and child.link_chars > _MENU_LINK_DENSITY * child.chars
            )
            child.is_furniture |= bool(child.anchor) and not child.is_chapter
            parent.has_posts |= child.has_posts or child.tag in ("article", "form")
            if not child.is_furniture:
                is_article_part = child.tag == "header" or (
                    child.in_article and child.tag != "article"
                )
                parent.has_title |= child.has_title and is_article_part
                inherited_prose = child.prose
                if not (
                    is_article_part
                    or (child.tag in _SUBDIVISION_TAGS and not child.names)
                ):
                    inherited_prose *= (
                        1 if child.prose == child.largest_region else _INHERITED_SHARE
                    )
                    parent.largest_region = max(parent.largest_region, inherited_prose)
                parent.prose += inherited_prose
                parent.chars += child.chars
                parent.link_chars += child.link_chars
                parent.links += child.links
        for child in self.containers[1:]:
            child.trust = child.parent.trust * (
                _BOILERPLATE_WEIGHT if child.is_furniture else 1
            )

    def text_of(self, target: Container) -> str:
        """Return the text of `target` and of its siblings with the same tag and names, excluding nested boilerplate.

        A title immediately before the first block is included.
        """
        included = {target}
        for container in self.containers:
            matches_target = container.names and (
                container.parent,
                container.tag,
                container.names,
            ) == (target.parent, target.tag, target.names)
            if (
                matches_target or container.parent in included
            ) and not container.is_furniture:
                included.add(container)
        blocks = [block for block in self.blocks if block.container in included]
        if blocks and blocks[0].tag != "h1":
            preceding = self.blocks[: self.blocks.index(blocks[0])][-1:]
            blocks[:0] = [
                block
                for block in preceding
                if block.tag == "h1" and block.container is target.parent
            ]
        return "\n".join(" ".join(block.text.split()) for block in blocks)
