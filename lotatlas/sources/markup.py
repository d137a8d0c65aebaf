"""Lenient HTML parsing and CSS selector matching, called once per row by `pages`.

Spark's XPath functions accept only well-formed XML, and `html.parser` would dominate the cost of a crawl.
Instead, a single regular expression splits a page into text and tag tokens. Selector matches depend only
on the tags, so they are computed once per page template and cached.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Sequence, Set
from functools import lru_cache
from html import entities, unescape
from typing import NamedTuple

_REST_OF_TAG = r"""(?:[^>=]++|=\s*+"[^"]*+"|=\s*+'[^']*+'|=)*+>?"""
_RAW_TEXT = "|".join(
    rf"{name}(?=[\s/>]).*?(?:</{name}(?=[\s/>])[^>]*+>?|\Z)"
    for name in ("script", "style")
)
_MARKUP_TOKEN = re.compile(
    rf"(<(?:(?i:{_RAW_TEXT})|/?[A-Za-z]{_REST_OF_TAG}|!--(?:-?>|.*?(?:-->|\Z))|[/!?][^>]*+>?))",
    re.DOTALL | re.ASCII,
)
# The content of RCDATA elements is treated as text, even if it looks like markup.
_RCDATA_ELEMENT = re.compile(
    rf"(<(textarea|title)(?=[\s/>]){_REST_OF_TAG})(.*?)(?=</\2[\s/>]|\Z)",
    re.I | re.S | re.A,
)
_TAG_NAME = re.compile(r"<(/?[A-Za-z][^\s/>]*)", re.ASCII)
_ATTRIBUTE = re.compile(
    r"""([^\s/=>]+)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s>]*)))?""", re.ASCII
)
_ATTRIBUTE_ENTITY = re.compile(r"&(#\w+;?|[A-Za-z0-9]++(?:;|(?!=)))")
_SELECTOR_STEP = re.compile(r"([A-Za-z][\w-]*)?((?:[.#][\w-]+|\[[\w-]+\])*)")

# From the HTML standard: void elements, block elements, and the scope boundaries that stop a search for an open element.
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param script source style track wbr".split()
)
_HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
_BLOCK_TAGS = _HEADING_TAGS.union(
    "address article aside blockquote center dd details dialog dir div dl dt fieldset figcaption figure footer form "
    "header hgroup hr li listing main menu nav ol p pre search section summary table ul".split()
)
_ROW_GROUP_TAGS = frozenset("caption colgroup tbody tfoot thead".split())
_TABLE_TAGS = _ROW_GROUP_TAGS | {"table", "td", "th", "tr"}
_DEFAULT_SCOPE = frozenset("caption object table td template th".split())
_STRUCTURAL_TAGS = _BLOCK_TAGS | _TABLE_TAGS | _DEFAULT_SCOPE | {"button", "select"}
_FORMATTING_TAGS = frozenset(
    "a b big code em font i nobr s small strike strong tt u".split()
)
_LIST_ITEM_SCOPE = _STRUCTURAL_TAGS - {"address", "div", "p"}
_TABLE_SCOPE = frozenset({"table"})
# Maps a start tag to (tags it implicitly closes, scope boundaries that stop the search) rules, applied in order.
_CLOSING_RULES = {
    **dict.fromkeys(("dd", "dt"), [({"dd", "dt"}, _LIST_ITEM_SCOPE)]),
    **dict.fromkeys(
        ("td", "th"), [({"td", "th", "caption", "colgroup"}, _TABLE_SCOPE)]
    ),
    **dict.fromkeys(
        _ROW_GROUP_TAGS, [({"tr"}, _TABLE_SCOPE), (_ROW_GROUP_TAGS, _TABLE_SCOPE)]
    ),
    **dict.fromkeys(("rp", "rt"), [({"rp", "rt"}, _STRUCTURAL_TAGS | {"ruby"})]),
    **{name: [({name}, _DEFAULT_SCOPE)] for name in ("a", "button", "option")},
    "li": [({"li"}, _LIST_ITEM_SCOPE)],
    "optgroup": [({"option"}, _DEFAULT_SCOPE), ({"optgroup"}, _DEFAULT_SCOPE)],
    "tr": [({"tr", "caption", "colgroup"}, _TABLE_SCOPE)],
}


class Element:
    """A matched element, holding the token indexes of its start tag and text nodes, and its matched descendants."""

    def __init__(self, tag_index: int) -> None:
        self.tag = tag_index
        self.texts: list[int] = []
        self.own_texts: list[int] = []
        self.inside: list[Element] = []


def attributes(tag: str) -> dict[str, str]:
    """Parse a start tag's attributes and decode their entities. In a value, '&copy=1' is not treated as an entity."""

    def decode_entity(entity: re.Match) -> str:
        return (
            unescape(entity[0])
            if entity[1][0] == "#"
            else entities.html5.get(entity[1], entity[0])
        )

    raw_attrs = reversed(_ATTRIBUTE.findall(tag)[1:])
    return {
        name.lower(): _ATTRIBUTE_ENTITY.sub(decode_entity, "".join(value_groups))
        for name, *value_groups in raw_attrs
    }


def parse_selector(selector: str) -> list[frozenset[str]]:
    """Parse a CSS selector into one set of simple selectors per descendant step, such as {'a', '[href]'}."""
    steps = [_SELECTOR_STEP.fullmatch(step) for step in selector.split()]
    if not steps or not all(steps):
        raise ValueError(
            f"Selectors may use only tag, .class, #id, [attribute] and descendants: {selector!r}"
        )
    simple_selectors = (
        [(step[1] or "").lower(), *re.findall(r"[.#][\w-]+|\[[\w-]+\]", step[2])]
        for step in steps
    )
    return [frozenset(filter(None, step)) for step in simple_selectors]


def _tag_signature(tag: str, used_selectors: frozenset[str]) -> str:
    """Reduce a tag to its name and the `used_selectors` it matches, such as 'li .next' or '/li'. A comment gives ''."""
    name_match = _TAG_NAME.match(tag)
    if not name_match:
        return ""
    attrs = {} if name_match[1].lower() in ("script", "style") else attributes(tag)
    classes = (f".{class_name}" for class_name in attrs.get("class", "").split())
    simple_selectors = {f"#{attrs.get('id')}", *classes, *(f"[{key}]" for key in attrs)}
    return " ".join([name_match[1].lower(), *sorted(simple_selectors & used_selectors)])


class _OpenElement(NamedTuple):
    """An entry on the stack of open elements."""

    name: str
    open_names: frozenset[str]
    steps_met: list[int]
    matches: list[Element]
    enclosing_matches: list[Element]


def _get_closing_rules(name: str) -> list[tuple[Set[str], Set[str]]]:
    """Return the closing rules for a start or end tag, in the format of `_CLOSING_RULES`."""
    if not name.startswith("/"):
        return _CLOSING_RULES.get(name, []) + [({"p"}, _DEFAULT_SCOPE | {"button"})] * (
            name in _BLOCK_TAGS
        )
    name = name[1:]
    if name in _TABLE_TAGS:
        return [({name}, _TABLE_SCOPE)]
    if name in _STRUCTURAL_TAGS or name in _FORMATTING_TAGS:
        return [
            (
                _HEADING_TAGS if name in _HEADING_TAGS else {name},
                _DEFAULT_SCOPE | {"ol", "ul"} if name == "li" else _DEFAULT_SCOPE,
            )
        ]
    return [({name}, _STRUCTURAL_TAGS)]


def _close_elements(stack: list[_OpenElement], name: str) -> None:
    """Pop the elements that the tag `name` closes explicitly or implicitly, along with their open descendants."""
    for tags_to_close, boundaries in _get_closing_rules(name):
        depth = len(stack) - 1
        while tags_to_close & stack[depth].open_names and not (
            stack[depth].name in tags_to_close or stack[depth].name in boundaries
        ):
            depth -= 1
        if stack[depth].name in tags_to_close:
            del stack[depth:]
    if name in _HEADING_TAGS and stack[-1].name in _HEADING_TAGS:
        stack.pop()


def _match_selectors(
    signatures: Sequence[str], selectors: Sequence[list[frozenset[str]]]
) -> list[list[Element]]:
    """Return each selector's matches in document order, given a page's tag signatures."""
    results: list[list[Element]] = [[] for _ in selectors]
    stack = [_OpenElement("", frozenset(), [0] * len(selectors), [], [])]

    def open_element(name: str, simple_selectors: set[str], token_index: int) -> None:
        parent = stack[-1]
        steps_met = list(stack[-1].steps_met)
        matches = []
        for index, steps in enumerate(selectors):
            if (
                steps[steps_met[index]] <= simple_selectors
                and steps_met[index] < len(steps) - 1
            ):
                steps_met[index] += 1
            elif steps[steps_met[index]] <= simple_selectors:
                matches.append(Element(token_index))
                results[index].append(matches[-1])
        for ancestor in parent.enclosing_matches:
            ancestor.inside += matches
        if name not in _VOID_TAGS:
            stack.append(
                _OpenElement(
                    name,
                    parent.open_names | {name},
                    steps_met,
                    matches,
                    parent.enclosing_matches + matches,
                )
            )

    for position, signature in enumerate(signatures):
        name, token_index = signature.partition(" ")[0], 2 * position + 1
        _close_elements(stack, name)
        if name in ("td", "th") and stack[-1].name in _ROW_GROUP_TAGS | _TABLE_SCOPE:
            open_element("tr", {"tr"}, token_index)
        if name and not name.startswith("/"):
            open_element(name, set(signature.split()), token_index)
        for element in stack[-1].enclosing_matches:
            element.texts.append(token_index + 1)
        for element in stack[-1].matches:
            element.own_texts.append(token_index + 1)
    return results


def compile_selectors(
    selectors: Sequence[list[frozenset[str]]],
) -> Callable[[str], tuple]:
    """Build a function that returns a page's tokens (alternating text and tags), followed by each selector's matches."""
    used_selectors = frozenset().union(*(step for steps in selectors for step in steps))
    get_signature = lru_cache(maxsize=2048)(
        lambda tag: _tag_signature(tag, used_selectors)
    )
    get_matches = lru_cache(maxsize=256)(
        lambda signatures: _match_selectors(signatures, selectors)
    )

    def match_page(html: str) -> tuple:
        tokens = _MARKUP_TOKEN.split(
            _RCDATA_ELEMENT.sub(
                lambda match: match[1] + match[3].replace("<", "&lt;"), html
            )
        )
        return tokens, *get_matches(tuple(map(get_signature, tokens[1::2])))

    return match_page
