"""Resolve the visibility and layout of HTML elements from browser defaults, simple CSS rules and inline styles."""

import re
from collections import defaultdict

from playtally.llm.html_tree import BLOCKS, Element

# Default display and white-space values suggested by the HTML standard.
_HIDDEN_TAGS = "audio canvas datalist defs desc iframe metadata noembed noframes noscript rp script style template title video"
_DEFAULT_STYLES = {
    **{tag: {"display": "block"} for tag in [*BLOCKS, "caption", "option"]},
    **{
        tag: {"display": "block", "white-space": "pre"}
        for tag in ("listing", "pre", "textarea", "xmp")
    },
    **{tag: {"display": "none"} for tag in _HIDDEN_TAGS.split()},
}
_INHERITED_PROPERTIES = ("visibility", "white-space")

_DECLARATION = re.compile(
    r"(?<![\w-])(display|visibility|white-space|text-align)\s*:\s*([a-z-]+)"
)
_SIMPLE_SELECTOR = re.compile(r"([a-zA-Z][\w-]*)?([.#][\w-]+)?")
_COMMENT = re.compile(r"/\*.*?(?:\*/|\Z)", re.DOTALL)


class StyleSheet:
    """Parsed CSS rules with simple selectors: ``tag``, ``.class``, ``#id``, ``tag.class`` or ``tag#id``.

    Other selectors and conditional rules such as ``@media`` are ignored, so they never hide an element.
    """

    def __init__(self, css: str):
        self._rules = defaultdict(list)
        parts = re.split("([{}])", _COMMENT.sub("", css))
        depth = 0
        selectors = ""
        for source_order, (text, brace) in enumerate(zip(parts[::2], parts[1::2])):
            if brace == "{":
                depth, selectors = depth + 1, "" if depth else text.rpartition(";")[2]
                continue
            declarations = _DECLARATION.findall(text.lower())
            for selector in filter(None, map(str.strip, selectors.split(","))):
                if declarations and (
                    selector_match := _SIMPLE_SELECTOR.fullmatch(selector)
                ):
                    tag, name = selector_match.groups("")
                    specificity = (
                        name.startswith("#"),
                        name.startswith("."),
                        bool(tag),
                        source_order,
                    )
                    self._rules[tag.lower() + name].append((specificity, declarations))
            depth, selectors = max(depth - 1, 0), ""

    def style(self, element: Element, parent: dict[str, str]) -> dict[str, str]:
        """Return the element's computed style, given its parent's computed style."""
        tag, attributes = element.tag, element.attributes
        style = {
            name: parent[name] for name in _INHERITED_PROPERTIES if name in parent
        } | _DEFAULT_STYLES.get(tag, {})
        if "hidden" in attributes or tag == "dialog" and "open" not in attributes:
            style["display"] = "none"
        if self._rules:
            names = [
                "",
                f"#{attributes.get('id', '')}",
                *(f".{name}" for name in attributes.get("class", "").split()),
            ]
            selectors = {prefix + name for prefix in ("", tag) for name in names}
            for _, declarations in sorted(
                rule for selector in selectors for rule in self._rules.get(selector, ())
            ):
                style.update(declarations)
        if "style" in attributes:
            style.update(_DECLARATION.findall(attributes["style"].lower()))
        return style
