"""Parse arbitrary markup into a tree of visible content, applying the HTML standard's implied tag rules."""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, field
from html import unescape

HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
LISTS = frozenset("dir menu ol ul".split())
ROW_GROUPS = frozenset("tbody tfoot thead".split())
CELLS = frozenset("td th".split())
# SPACED_BLOCKS have top and bottom margins. BLOCKS contains all block-level elements.
SPACED_BLOCKS = (
    HEADINGS | LISTS | frozenset("blockquote dl figure hr p pre table xmp".split())
)
BLOCKS = SPACED_BLOCKS | frozenset(
    "address article aside caption center dd details dialog div dt fieldset figcaption footer form header hgroup "
    "legend li main nav section summary".split()
)

_VOID = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_RAW_TEXT = frozenset(
    "iframe noembed noframes noscript script style textarea title xmp".split()
)
_HIDDEN_TAGS = _RAW_TEXT - {"textarea", "xmp"} | frozenset(
    "audio canvas datalist defs desc rp template video".split()
)
_FOREIGN = frozenset("math svg".split())
_INPUTS_WITHOUT_TEXT = frozenset(
    "checkbox color file hidden image password radio range".split()
)
_TABLE_STRUCTURE_TAGS = ROW_GROUPS | {"table", "tr"}
_TABLE_PARTS = ROW_GROUPS | CELLS | {"caption", "tr"}
_SCOPES = CELLS | {"button", "caption", "object", "table", "template"}
# Maps a start tag to (open elements it implicitly closes, scope boundaries that stop the search for them).
_IMPLIED_ENDS = {
    "a": ({"a"}, BLOCKS | _SCOPES),
    "li": ({"li"}, LISTS | _SCOPES),
    **dict.fromkeys(("dd", "dt"), ({"dd", "dt"}, {"dl"} | _SCOPES)),
    **dict.fromkeys(("optgroup", "option"), ({"option"}, {"select"})),
    **dict.fromkeys(("rp", "rt"), ({"rp", "rt"}, {"ruby"})),
    **dict.fromkeys(HEADINGS, (HEADINGS, BLOCKS - HEADINGS | _SCOPES)),
}
# As in browsers, elements nested deeper than this become siblings. Their text is kept.
_MAX_DEPTH = 150

_MARKUP = re.compile(
    r"""<(?: !--(?:-?>|.*?(?:--!?>|\Z))
           | (?P<end>/?)(?P<tag>[A-Za-z][^\s/>]*)(?P<attributes>(?:[^>=]+|=\s*"[^"]*"|=\s*'[^']*'|=)*)>?
           | [!?/][^>]*>? )""",
    re.DOTALL | re.VERBOSE,
)
_ATTRIBUTE = re.compile(r"""([^\s/=]+)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|(\S*)))?""")
_NUMERIC_CHAR_REF = re.compile(r"&#0*(\d{1,8})\d*")


@dataclass
class Element:
    """An HTML element. ``displayed`` and ``visible`` reflect the CSS ``display`` and ``visibility`` properties."""

    tag: str
    attributes: dict[str, str] = field(default_factory=dict)
    style: dict[str, str] = field(default_factory=dict)
    displayed: bool = True
    visible: bool = True
    children: list = field(default_factory=list)

    def displays(self, child_tag: str) -> bool:
        collapsed = self.tag == "details" and "open" not in self.attributes
        return self.displayed and (not collapsed or child_tag == "summary")


def build_tree(html: str) -> tuple[Element, str | None]:
    """Parse a page and return the root of its visible content tree and its title."""
    tokens = list(
        _tokenize(
            html.replace("\r\n", "\n")
            .replace("\r", "\n")
            .replace("\0", "")
            .lstrip("\ufeff")
        )
    )
    builder = _TreeBuilder(
        _parse_simple_css_rules(
            "".join(
                text for kind, tag, text in tokens if (kind, tag) == ("text", "style")
            )
        )
    )
    for kind, tag, text in tokens:
        if kind == "start":
            builder.start(tag, text)
        elif kind == "end":
            builder.end(tag)
        else:
            builder.text(text)
    titles = (
        " ".join(text.split())
        for kind, tag, text in tokens
        if (kind, tag) == ("text", "title")
    )
    return builder.stack[0], next(titles, None)


def _tokenize(html: str) -> Iterator[tuple[str, str, str]]:
    """Yield ``(kind, tag, attributes or text)`` tokens, where kind is start, end or text.

    Raw text tokens carry their element's tag. In foreign content (SVG and MathML), any tag can be self-closing,
    and a title element is not treated as the page title.
    """
    position = foreign_depth = 0
    while match := _MARKUP.search(html, position):
        if match.start() > position:
            yield "text", "", _decode_entities(html[position : match.start()])
        position = match.end()
        tag = (match["tag"] or "").lower()
        if tag:
            yield "end" if match["end"] else "start", tag, match["attributes"]
        self_closing = bool(tag) and match["attributes"].endswith("/")
        if tag in _FOREIGN and not self_closing:
            foreign_depth = (
                max(foreign_depth - 1, 0) if match["end"] else foreign_depth + 1
            )
        if (
            tag in _RAW_TEXT
            and not match["end"]
            and not (foreign_depth and self_closing)
        ):
            end_match = re.compile(rf"</{tag}(?=[\s/>])|\Z", re.IGNORECASE).search(
                html, position
            )
            raw_text = html[position : end_match.start()]
            position = end_match.start()
            parent_tag = "" if foreign_depth and tag == "title" else tag
            yield "text", parent_tag, (
                _decode_entities(raw_text) if tag in ("textarea", "title") else raw_text
            )
    yield "text", "", _decode_entities(html[position:])


def _decode_entities(text: str) -> str:
    return unescape(_NUMERIC_CHAR_REF.sub(r"&#\1", text))


def _parse_css_declarations(css: str) -> dict[str, str]:
    """Return CSS values keyed by property name. Properties marked ``!important`` are prefixed with ``!``."""
    pairs = (declaration.partition(":") for declaration in css.lower().split(";"))
    return {
        "!" * ("!important" in value)
        + name.strip(): value.replace("!important", "").strip()
        for name, _, value in pairs
        if value
    }


def _parse_simple_css_rules(css: str) -> dict[str, dict[str, str]]:
    """Return declarations keyed by selector, skipping conditional rules.

    Only selectors made of a tag, a single class or id, or both are ever looked up.
    """
    rules, selector_stack, prev_token = {}, [], ""
    for token in re.split(r"([{}])", re.sub(r"(?s)/\*.*?(?:\*/|\Z)", "", css)):
        if token == "{":
            selector_stack.append(prev_token.rpartition(";")[2])
        elif token == "}" and selector_stack:
            selector_group = selector_stack.pop()
            declarations = _parse_css_declarations(prev_token)
            for selector in selector_group.split(",") if not selector_stack else ():
                rules.setdefault(selector.strip(), {}).update(declarations)
        prev_token = token
    return rules


class _TreeBuilder:
    def __init__(self, rules: dict[str, dict[str, str]]):
        self.stack = [Element("")]
        self._rules = rules
        self._depths: dict[str, list[int]] = defaultdict(list)

    def start(self, tag: str, attributes: str = "") -> None:
        if (
            tag in ("colgroup", "head")
            or tag in _TABLE_PARTS
            and not self._innermost(["table"])
        ):
            return
        if tag in _TABLE_PARTS:
            parent_tags = (
                _TABLE_STRUCTURE_TAGS
                if tag in CELLS
                else _TABLE_STRUCTURE_TAGS - {"tr"} if tag == "tr" else ["table"]
            )
            self._close_from(self._innermost(parent_tags) + 1)
            if tag in CELLS and self.stack[-1].tag != "tr":
                self._open("tr", "")
        elif tag in BLOCKS:
            self._close(["p"], _SCOPES)
        if tag in _IMPLIED_ENDS:
            self._close(*_IMPLIED_ENDS[tag])
        self._open(tag, attributes)
        if tag in _VOID or attributes.endswith("/") and self._innermost(_FOREIGN):
            self._close_from(len(self.stack) - 1)

    def end(self, tag: str) -> None:
        if tag in _TABLE_PARTS or tag == "table":
            self._close([tag], {"table"} - {tag})
        elif tag in BLOCKS or tag in _SCOPES or tag in _HIDDEN_TAGS:
            closed = self._close(
                HEADINGS if tag in HEADINGS else [tag], _SCOPES - {tag}
            )
            if tag == "p" and not closed:
                self._open(tag, "")
                self.end(tag)
        elif tag == "br":
            self.start(tag)
        elif tag not in ("body", "html"):
            self._close([tag], BLOCKS | _SCOPES)

    def text(self, text: str) -> None:
        if self.stack[-1].visible and self.stack[-1].displays(""):
            self.stack[-1].children.append(text)

    def _open(self, tag: str, attribute_text: str) -> None:
        attributes = {
            name.lower(): "".join(value)
            for name, *value in reversed(_ATTRIBUTE.findall(attribute_text))
        }
        style = self._style(tag, attributes)
        parent = self.stack[-1]
        displayed = (
            parent.displays(tag)
            and tag not in _HIDDEN_TAGS
            and style.get("display") != "none"
        )
        visible = {"visible": True, "hidden": False, "collapse": False}.get(
            style.get("visibility"), parent.visible
        )
        element = Element(tag, attributes, style, displayed, visible)
        self._close_from(_MAX_DEPTH)
        if displayed:
            self.stack[-1].children.append(element)
        self._depths[tag].append(len(self.stack))
        self.stack.append(element)
        if (
            tag == "input"
            and attributes.get("type", "").lower() not in _INPUTS_WITHOUT_TEXT
        ):
            self.text(
                f" {_decode_entities(attributes.get('value') or attributes.get('placeholder', ''))} "
            )

    def _style(self, tag: str, attributes: dict[str, str]) -> dict[str, str]:
        """Apply the CSS cascade: rules by increasing specificity, then the inline style, then ``!important`` values."""
        hidden = "hidden" in attributes or tag == "dialog" and "open" not in attributes
        style = {"display": "none"} if hidden else {}
        classes, id_selector = [
            f".{name}" for name in attributes.get("class", "").split()
        ], "#" + attributes.get("id", "")
        for selector in (
            tag,
            *classes,
            *[tag + name for name in classes],
            id_selector,
            tag + id_selector,
        ):
            style.update(self._rules.get(selector, ()))
        style.update(
            _parse_css_declarations(attributes["style"])
            if "style" in attributes
            else ()
        )
        return style | {
            name[1:]: value for name, value in style.items() if name.startswith("!")
        }

    def _innermost(self, tags: Iterable[str]) -> int:
        """Return the depth of the innermost open element matching one of ``tags``, or 0 if there is none."""
        return max(
            (self._depths[tag][-1] for tag in self._depths.keys() & tags), default=0
        )

    def _close(self, tags: Iterable[str], scope_boundaries: Iterable[str]) -> bool:
        depth = self._innermost(tags)
        in_scope = depth > 0 and (
            depth == len(self.stack) - 1 or depth > self._innermost(scope_boundaries)
        )
        if in_scope:
            self._close_from(depth)
        return in_scope

    def _close_from(self, depth: int) -> None:
        while len(self.stack) > depth:
            tag = self.stack.pop().tag
            self._depths[tag].pop()
            if not self._depths[tag]:
                del self._depths[tag]
