"""Linear-time, non-recursive HTML parser that splits arbitrary input into block elements and text runs."""

import html
import re
from collections import Counter
from dataclasses import dataclass
from functools import lru_cache

# Element categories from the HTML standard.
HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
_BLOCK_TAGS = HEADING_TAGS | frozenset(
    """address article aside blockquote body caption center dd details dialog div dl dt fieldset figcaption figure
    footer form header hgroup hr html legend li main menu nav ol p pre section summary table tbody td tfoot th thead
    tr ul""".split()
)
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_RAW_TEXT_TAGS = "iframe noembed noframes noscript script style textarea title".split()
# Open elements that each start tag implicitly closes, in addition to <p>.
_IMPLIED_END_TAGS = {
    "li": {"li"},
    "dt": {"dt", "dd"},
    "dd": {"dt", "dd"},
    "td": {"td", "th"},
    "th": {"td", "th"},
    "tr": {"tr", "td", "th"},
}

# Tags and class, id or role keywords that indicate boilerplate rather than article content.
_BOILERPLATE_TAGS = frozenset(
    "aside audio button canvas datalist dialog footer form menu nav object select svg template video".split()
)
_BOILERPLATE_WORDS = frozenset(
    """ad ads adsbygoogle advert advertisement advertising adverts alert banner breadcrumb breadcrumbs comment
    commentlist comments complementary consent contentinfo cookie cookies copyright dialog disclaimer discussion
    disqus foot footer gdpr masthead menu menubar modal nav navbar navigation newsletter notice pager pagination popup
    promo recommended related replies reply search share sharing side sidebar signup social sponsor sponsored
    subscribe toolbar topbar widget""".split()
)
_HEADER_WORDS = frozenset(["head", "header"])
_ARTICLE_WORDS = frozenset("article content entry main post story".split())

_MARKUP = re.compile(
    r"""<!--(?:-?>|.*?(?:--!?>|\Z))
    | <(/?)([A-Za-z][^\s/>]*+)((?:[^>=]++|=\s*+(?:"[^"]*+"|'[^']*+')?+)*+)>?
    | <[!?/][^>]*+>?""",
    re.DOTALL | re.VERBOSE,
)
_RAW_TEXT_END = {
    tag: re.compile(rf"</{tag}(?![^\s/>])[^>]*+>?|\Z", re.IGNORECASE)
    for tag in _RAW_TEXT_TAGS
}
_ATTRIBUTE = re.compile(r"""([^\s=/]++)(?:\s*+=\s*+("[^"]*+"|'[^']*+'|\S*+))?""")
_HIDDEN_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE)
# Modifier classes such as has-sidebar or tag-cookies do not describe the element's role.
_MODIFIER_CLASS = re.compile(
    r"(?<![A-Za-z])(?:has|with|without|no|tag|category)[-_]\S*"
)
_NAME_WORD = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
_LONG_NUMERIC_ENTITY = re.compile(r"(?<=&#)[0-9]{9,}")


@dataclass(eq=False, slots=True)
class Element:
    """A block element. ``kind`` classifies it as ``furniture`` (boilerplate), ``header`` or ``article``, or is empty."""

    tag: str
    names: frozenset[str]
    kind: str
    parent: int


@dataclass(slots=True)
class TextRun:
    """Text between block boundaries or line breaks, with the index of its innermost block element."""

    element: int
    text: str
    link_chars: int


class Page:
    """Parsed ``elements`` and ``runs`` in document order. Element 0 is the root, and parents precede their children."""

    def __init__(self, source: str) -> None:
        self.elements = [Element("", frozenset(), "", -1)]
        self.runs: list[TextRun] = []
        # Stack of open tags: (name, innermost block element index, whether an inline element hides the text).
        self._open = [("", 0, False)]
        self._open_tags: Counter[str] = Counter()
        self._pieces: list[str] = []
        self._link_chars = 0
        position = 0
        while markup := _MARKUP.search(source, position):
            self._add_text(source[position : markup.start()])
            position = markup.end()
            tag = (markup[2] or "").lower()
            if markup[1]:
                self._end(tag)
            elif tag in _RAW_TEXT_END and not markup[3].endswith("/"):
                position = _RAW_TEXT_END[tag].search(source, position).end()
            elif tag:
                self._start(tag, markup[3])
        self._add_text(source[position:].removesuffix("<"))
        self._end_run()

    def _add_text(self, text: str) -> None:
        if not text or self._open[-1][2]:
            return
        if "&" in text:
            # Truncate numeric entities: int() rejects thousands of digits, and eight already exceed the Unicode range.
            text = html.unescape(
                _LONG_NUMERIC_ENTITY.sub(
                    lambda match: match[0].lstrip("0")[:8] or "0", text
                )
            )
        self._pieces.append(text)
        if self._open_tags["a"]:
            self._link_chars += len(text)

    def _end_run(self) -> None:
        if text := " ".join("".join(self._pieces).split()):
            self.runs.append(
                TextRun(self._open[-1][1], text, min(self._link_chars, len(text)))
            )
        self._pieces, self._link_chars = [], 0

    def _start(self, tag: str, attribute_text: str) -> None:
        is_block = tag in _BLOCK_TAGS
        if is_block or tag == "br":
            self._end_run()
        while is_block and (open_tag := self.elements[self._open[-1][1]].tag) in (
            "p",
            *_IMPLIED_END_TAGS.get(tag, ()),
        ):
            self._end(open_tag)
        if (
            tag in _VOID_TAGS
            or attribute_text == "/"
            or attribute_text.endswith((" /", '"/', "'/"))
        ):
            return
        _, element_index, is_hidden = self._open[-1]
        names, kind = _classify_element(tag, attribute_text)
        if is_block:
            self.elements.append(Element(tag, names, kind, element_index))
            element_index = len(self.elements) - 1
        # Exempt code blocks, where syntax highlighting uses classes such as "comment".
        elif kind == "furniture" and not (
            self._open_tags["pre"] or self._open_tags["code"]
        ):
            is_hidden = True
        self._open.append((tag, element_index, is_hidden))
        self._open_tags[tag] += 1

    def _end(self, tag: str) -> None:
        if tag in _BLOCK_TAGS or tag == "br":
            self._end_run()
        closed_tag = None if self._open_tags[tag] else tag
        while closed_tag != tag:
            if self._open[-1][0] in _BLOCK_TAGS:
                self._end_run()
            closed_tag = self._open.pop()[0]
            self._open_tags[closed_tag] -= 1


@lru_cache(maxsize=256)
def _classify_element(tag: str, attribute_text: str) -> tuple[frozenset[str], str]:
    attributes = {
        name.lower(): value.strip("\"'")
        for name, value in _ATTRIBUTE.findall(attribute_text)
    }
    name_text = (
        ""
        if tag in ("html", "body")
        else " ".join(attributes.get(name, "") for name in ("class", "role"))
    )
    # Ignore heading ids, which are generated from the heading text.
    if tag not in HEADING_TAGS:
        name_text += " " + attributes.get("id", "")
    names = frozenset(
        word.lower() for word in _NAME_WORD.findall(_MODIFIER_CLASS.sub("", name_text))
    )
    is_hidden = "hidden" in attributes or _HIDDEN_STYLE.search(
        attributes.get("style", "")
    )
    if tag in _BOILERPLATE_TAGS or names & _BOILERPLATE_WORDS or is_hidden:
        return names, "furniture"
    if tag == "header" or names & _HEADER_WORDS:
        return names, "header"
    return names, (
        "article" if tag in ("article", "main") or names & _ARTICLE_WORDS else ""
    )
