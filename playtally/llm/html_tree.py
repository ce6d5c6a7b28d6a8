"""Parse HTML into an element tree, inferring omitted optional tags."""

import re
from collections import defaultdict
from collections.abc import Iterable
from html import unescape


def _tag_set(names: str) -> frozenset[str]:
    return frozenset(names.split())


# Element categories from the HTML standard.
HEADINGS = _tag_set("h1 h2 h3 h4 h5 h6")
LISTS = _tag_set("dir menu ol ul")
CELLS = _tag_set("td th")
ROW_GROUPS = _tag_set("caption tbody tfoot thead")
BLOCKS = (
    HEADINGS
    | LISTS
    | _tag_set(
        "address article aside blockquote center dd details dialog div dl dt fieldset figcaption figure footer "
        "form header hgroup hr legend li listing main nav p pre search section summary table xmp"
    )
)
_VOID_TAGS = _tag_set(
    "area base br col embed hr img input link meta param source track wbr"
)
_RAW_TEXT_TAGS = _tag_set(
    "iframe noembed noframes noscript script style textarea title xmp"
)
_SCOPES = _tag_set("button caption object table td template th")
_TABLE_PARTS = CELLS | ROW_GROUPS | {"tr"}

# Start tag -> (open elements it implicitly closes, scope boundaries that stop the search).
_IMPLIED_END_TAGS = {
    "li": ({"li"}, _SCOPES | LISTS),
    **dict.fromkeys(["dd", "dt"], ({"dd", "dt"}, _SCOPES | {"dl"})),
    **dict.fromkeys(["rp", "rt"], ({"rp", "rt"}, {"ruby"})),
    "option": ({"option"}, {"select"}),
    "optgroup": ({"option", "optgroup"}, {"select"}),
}

_MARKUP = re.compile(
    r"""<(?: (/?) ([a-zA-Z][^\s/>]*) ((?: [^>=]+ | =\s*"[^"]*" | =\s*'[^']*' | = )*) (?:>|\Z)
           | !--(?: -?> | .*? (?:--!?>|\Z) )
           | [!?/][^>]* (?:>|\Z) )""",
    re.DOTALL | re.VERBOSE,
)
_ATTRIBUTE = re.compile(r"""([^\s/=]+)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|(\S*)))?""")
_RAW_TEXT_END_PATTERNS = {
    tag: re.compile(rf"</{tag}(?=[\s/>])|\Z", re.IGNORECASE) for tag in _RAW_TEXT_TAGS
}
_OVERSIZED_CHAR_REF = re.compile(r"&#\d{100,};?")


class Element:
    """An HTML element with a tag, attributes and child nodes (elements or text)."""

    def __init__(self, tag: str, attributes: dict[str, str]):
        self.tag = tag
        self.attributes = attributes
        self.children = []
        self.ended = False


def _decode_entities(text: str) -> str:
    return (
        unescape(_OVERSIZED_CHAR_REF.sub("\N{REPLACEMENT CHARACTER}", text))
        if "&" in text
        else text
    )


def _parse_attributes(source: str) -> dict[str, str]:
    """Parse a tag's attributes, keeping the first value for duplicate names."""
    return {
        name.lower(): _decode_entities("".join(value))
        for name, *value in reversed(_ATTRIBUTE.findall(source))
    }


class _TreeBuilder:
    """Build the tree with a stack of open elements, indexed by tag so that lookup cost is independent of depth."""

    def __init__(self):
        self.open = [Element("body", {})]
        self._depths = defaultdict(list)

    def _innermost(self, tags: Iterable[str]) -> int:
        """Return the depth of the innermost open element matching any of ``tags``, or 0 if there is none."""
        return max(
            [depths[-1] for tag in tags if (depths := self._depths.get(tag))], default=0
        )

    def _close_from(self, depth: int) -> None:
        while len(self.open) > depth or self.open[-1].ended:
            self._depths[self.open.pop().tag].pop()

    def _close(self, tags: Iterable[str], scopes: Iterable[str]) -> bool:
        depth = self._innermost(tags)
        if in_scope := depth > 0 and (
            depth == len(self.open) - 1 or depth >= self._innermost(scopes)
        ):
            self._close_from(depth)
        return in_scope

    def start(
        self, tag: str, attributes: dict[str, str], self_closing: bool = False
    ) -> None:
        if tag in _TABLE_PARTS:
            if not self._depths["table"]:
                return
            parent_tags = (
                {"table"} if tag in ROW_GROUPS else {"table", "tbody", "tfoot", "thead"}
            )
            self._close_from(
                self._innermost(parent_tags | {"tr"} if tag in CELLS else parent_tags)
                + 1
            )
            if tag in CELLS and self.open[-1].tag != "tr":
                self.start("tr", {})
        while tag in _IMPLIED_END_TAGS and self._close(*_IMPLIED_END_TAGS[tag]):
            pass
        if tag in BLOCKS:
            self._close(["p"], _SCOPES)
            if tag in HEADINGS and self.open[-1].tag in HEADINGS:
                self._close(HEADINGS, ())
        element = Element(tag, attributes)
        self.open[-1].children.append(element)
        if tag not in _VOID_TAGS and not (
            self_closing
            and (tag in ("svg", "math") or self._innermost(["svg", "math"]))
        ):
            self._depths[tag].append(len(self.open))
            self.open.append(element)

    def end(self, tag: str) -> None:
        if tag == self.open[-1].tag:
            self._close_from(len(self.open) - 1)
        elif tag in _TABLE_PARTS or tag == "table":
            self._close([tag], ["table"])
        elif tag == "br":
            self.start("br", {})
        elif tag in BLOCKS or tag in _SCOPES:
            was_open = self._close(
                HEADINGS if tag in HEADINGS else [tag],
                () if tag == "template" else _SCOPES,
            )
            if tag == "p" and not was_open:
                self.open[-1].children.append(Element("p", {}))
        elif not self._close([tag], BLOCKS) and (
            depth := self._innermost([tag])
        ) > self._innermost(_SCOPES):
            # If an inline element's end tag is inside a nested block, defer closing it until that block closes.
            self.open[depth].ended = True


def parse(html: str) -> tuple[Element, str]:
    """Parse HTML and return the root element and concatenated style sheets. Malformed input is never rejected."""
    builder = _TreeBuilder()
    style_sheets = []
    position = 0
    while position < len(html):
        match = _MARKUP.search(html, position)
        if text := html[position : match.start() if match else None]:
            builder.open[-1].children.append(_decode_entities(text))
        if not match:
            break
        position = match.end()
        tag = (match[2] or "").lower()
        if tag in ("", "html", "head", "body"):
            continue
        if match[1]:
            builder.end(tag)
            continue
        attributes = _parse_attributes(match[3]) if match[3] else {}
        builder.start(tag, attributes, match[3].endswith("/"))
        position += tag in ("listing", "pre", "textarea") and html.startswith(
            "\n", position
        )
        if tag in _RAW_TEXT_TAGS and builder.open[-1].tag == tag:
            content = html[
                position : _RAW_TEXT_END_PATTERNS[tag].search(html, position).start()
            ]
            position += len(content)
            builder.open[-1].children.append(
                _decode_entities(content) if tag == "textarea" else content
            )
            if tag == "style" and attributes.get("media", "all") in ("all", "screen"):
                style_sheets.append(content)
    return builder.open[0], "\n".join(style_sheets)
