"""Parse HTML into an element tree, inferring the optional tags that authors may omit."""

import re
from dataclasses import dataclass, field
from html import unescape

from monthline.functions.workers import shipped

# As in browsers, elements nested deeper than this become siblings. Their text is preserved.
MAX_DEPTH = 128


def _tag_set(names: str) -> frozenset[str]:
    return frozenset(names.split())


# Element categories from the HTML standard and its default style sheet.
HEADINGS = _tag_set("h1 h2 h3 h4 h5 h6")
LISTS = _tag_set("dir menu ol ul")
CELLS = _tag_set("td th")
ROW_GROUPS = _tag_set("tbody tfoot thead")
PARAGRAPHS = (
    HEADINGS | LISTS | _tag_set("blockquote dl figure hr listing p pre table xmp")
)
BLOCKS = PARAGRAPHS | _tag_set(
    "address article aside caption center dd details dialog div dt fieldset figcaption footer "
    "form header hgroup legend li main nav search section summary"
)
_VOID_TAGS = _tag_set(
    "area base br col embed frame hr img input link meta param source track wbr"
)
_UNRENDERED_TAGS = _tag_set(
    "audio canvas datalist defs desc iframe metadata noembed noframes noscript object rp script "
    "style template title video"
)
_TABLE_PARTS = CELLS | ROW_GROUPS | _tag_set("caption colgroup tr")
_TABLE_SCOPE = _tag_set("table template")
_SCOPE = CELLS | _TABLE_SCOPE | _tag_set("button caption object")

# Maps a start tag to (open elements it implicitly closes, scope boundaries that stop the search).
_IMPLIED_END_TAGS = {
    "a": (_tag_set("a"), _SCOPE | BLOCKS),
    "li": (_tag_set("li"), _SCOPE | LISTS),
    "option": (_tag_set("option"), _SCOPE),
    "optgroup": (_tag_set("optgroup option"), _SCOPE),
    "tr": (_TABLE_PARTS - ROW_GROUPS, _TABLE_SCOPE),
    "table": (_tag_set("table"), _SCOPE - {"table"}),
    **dict.fromkeys(["dd", "dt"], (_tag_set("dd dt"), _SCOPE | {"dl"})),
    **dict.fromkeys(["rp", "rt"], (_tag_set("rp rt"), _SCOPE | {"ruby"})),
    **dict.fromkeys(HEADINGS, (HEADINGS, _SCOPE | BLOCKS)),
    **dict.fromkeys(CELLS, (_TABLE_PARTS - ROW_GROUPS - {"tr"}, _TABLE_SCOPE)),
    **dict.fromkeys(ROW_GROUPS | {"caption", "colgroup"}, (_TABLE_PARTS, _TABLE_SCOPE)),
}

# Matches a tag, comment or declaration, even if truncated by the end of the input. This avoids
# rescanning parts of a malformed page, as the standard library's parser does.
_MARKUP = re.compile(
    r"""<(/?)([a-z][^\s/>]*+)((?:=\s*+"[^"]*+"?|=\s*+'[^']*+'?|[^=>]++|=)*+)>?"""
    r"|<!--(?:-?>|.*?(?:--!?>|\Z))|<[!?/][^>]*+>?",
    re.ASCII | re.DOTALL | re.IGNORECASE,
)
_ATTRIBUTE = re.compile(r"""([^\s/=]++)(?:\s*+=\s*+(?:"([^"]*)"|'([^']*)'|(\S*)))?""")
_RAW_TEXT_END = {
    tag: re.compile(rf"</{tag}[\s/>]|\Z", re.IGNORECASE)
    for tag in _tag_set(
        "iframe noembed noframes noscript script style textarea title xmp"
    )
}
# These references are outside the Unicode range and may exceed Python's int parsing digit limit.
_OVERLONG_REFERENCE = re.compile(r"&#[0-9]{100,};?")
_CSS_DECLARATION = re.compile(
    r"(?:^|;)\s*(display|visibility|white-space)\s*:\s*([a-z-]+)"
)


@dataclass
class Element:
    """An HTML element with its attributes, inline style, and child elements and text nodes."""

    tag: str
    attributes: dict[str, str] = field(default_factory=dict)
    style: dict[str, str] = field(default_factory=dict)
    children: list["Element | str"] = field(default_factory=list)

    @property
    def displayed(self) -> bool:
        """False if a browser would render neither this element nor its descendants."""
        return not (
            self.tag in _UNRENDERED_TAGS
            or "hidden" in self.attributes
            or self.style.get("display") == "none"
            or (self.tag == "dialog" and "open" not in self.attributes)
        )


@shipped
def build_tree(html: str) -> tuple[Element, str | None]:
    """Parse a page and return its root element and title (None if it has no title)."""
    html = html.removeprefix("\N{BYTE ORDER MARK}").replace("\0", "")
    builder, pos = _TreeBuilder(), 0
    while markup := _MARKUP.search(html, pos):
        builder.text(html[pos : markup.start()])
        pos, tag = markup.end(), (markup[2] or "").lower()
        if markup[1]:
            builder.end(tag)
        elif tag:
            builder.start(tag, markup[3])
            if markup[3].endswith("/") and builder.inside("svg"):
                builder.end(tag)
            elif tag in _RAW_TEXT_END:
                pos = _RAW_TEXT_END[tag].search(html, pos).start()
                builder.text(html[markup.end() : pos])
    builder.text(html[pos:])
    title = builder.title and " ".join("".join(builder.title.children).split())
    return builder.open[0], title


class _TreeBuilder:
    """Tracks the stack of open elements, ignoring misplaced end tags and inferring missing ones."""

    def __init__(self):
        self.open = [Element("body")]
        self.title: Element | None = None

    def text(self, raw_text: str) -> None:
        parent = self.open[-1]
        if parent.tag in ("listing", "pre", "textarea") and not parent.children:
            raw_text = raw_text.removeprefix("\r").removeprefix("\n")
        if raw_text:
            parent.children.append(unescape(_OVERLONG_REFERENCE.sub("&#0;", raw_text)))

    def start(self, tag: str, raw_attributes: str) -> None:
        if tag in ("html", "head", "body") or (
            tag in _TABLE_PARTS and not self.inside("table")
        ):
            return
        if tag in BLOCKS:
            self._close({"p"}, _SCOPE)
        while tag in _IMPLIED_END_TAGS and self._close(*_IMPLIED_END_TAGS[tag]):
            pass
        if tag in CELLS and self._find({"tr"}, _TABLE_SCOPE) is None:
            self._add(Element("tr"))

        attribute_matches = reversed(_ATTRIBUTE.findall(raw_attributes))
        attributes = {
            name.lower(): "".join(value) for name, *value in attribute_matches
        }
        style = dict(_CSS_DECLARATION.findall(attributes.get("style", "").lower()))
        element = Element(tag, attributes, style)
        if tag == "title" and self.title is None and not self.inside("svg"):
            self.title = element
        self._add(element)

    def end(self, tag: str) -> None:
        if tag == "table" or tag in _TABLE_PARTS:
            self._close({tag}, _TABLE_SCOPE)
        elif tag in _UNRENDERED_TAGS:
            self._close({tag}, ())
        elif tag in HEADINGS:
            self._close(HEADINGS, _SCOPE)
        elif not self._close({tag}, _SCOPE) and tag in ("p", "br"):
            self.open[-1].children.append(Element(tag))

    def inside(self, tag: str) -> bool:
        return self._find({tag}, ()) is not None

    def _add(self, element: Element) -> None:
        parent = self.open[-1]
        parent.children.append(element)
        can_nest = len(self.open) < MAX_DEPTH or (
            parent.displayed and not element.displayed
        )
        if can_nest and element.tag not in _VOID_TAGS:
            self.open.append(element)

    def _find(self, tags, scope) -> int | None:
        """Return the depth of the innermost open element in ``tags``, stopping at ``scope``."""
        for depth in range(len(self.open) - 1, 0, -1):
            tag = self.open[depth].tag
            if tag in tags:
                return depth
            if tag in scope:
                break
        return None

    def _close(self, tags, scope) -> bool:
        depth = self._find(tags, scope)
        if depth is not None:
            del self.open[depth:]
        return depth is not None
