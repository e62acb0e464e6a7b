"""Executor-side parsing of HTML pages into tokens for template inference.

A token is a block element or a text block, identified by its path from the root. The ``<li>``
items of a menu are therefore a single token with multiple occurrences.
"""

import html
import re
from collections import Counter
from dataclasses import dataclass

import xxhash

ROOT = 0
TEXT = "#text"

# Elements that start a new text block.
_BLOCK_TAGS = frozenset(
    "address article aside blockquote caption center dd details dialog div dl dt fieldset"
    " figcaption figure footer form h1 h2 h3 h4 h5 h6 header hgroup li main menu nav ol p pre"
    " section summary table td th tr ul".split()
)
# Elements whose content is not body text.
_SKIPPED_TAGS = (
    "button|iframe|noscript|object|script|select|style|svg|template|textarea|title"
)
# Open elements that each start tag implicitly closes, in addition to <p>.
_IMPLIED_END_TAGS = {
    "li": ("li",),
    "dd": ("dd", "dt"),
    "dt": ("dd", "dt"),
    "td": ("td", "th"),
    "th": ("td", "th"),
    "tr": ("td", "th", "tr"),
}
# Tags, and keywords in a class, id or role, that mark an element as boilerplate.
_BOILERPLATE_TAGS = frozenset("aside dialog footer form header menu nav".split())
_BOILERPLATE_NAMES = frozenset(
    "ad ads advert advertisement adverts alert banner breadcrumb breadcrumbs comment comments"
    " complementary consent contentinfo cookie cookies footer header masthead menu nav navbar"
    " navigation newsletter notice pagination popup promo related share sidebar social sponsor"
    " sponsored subscribe".split()
)
# Boilerplate markers ignored for these tags, since some sites wrap the whole page in e.g. a form.
_BOILERPLATE_OVERRIDES = {
    "article": {"form"},
    "main": _BOILERPLATE_TAGS | _BOILERPLATE_NAMES,
}
# Class name prefixes that describe a state (e.g. "has-sidebar") rather than a role.
_STATE_NAMES = frozenset("category has is no tag with without".split())

_ATTRIBUTES = r"""(?:[^>=]+|=\s*"[^"]*"|=\s*'[^']*'|=)*"""
_MARKUP = re.compile(
    r"<(?:!--.*?(?:-->|\Z)"
    rf"|({_SKIPPED_TAGS})(?=[\s>])(?![^<>]*/>).*?(?:</\1\s*>|\Z)"
    rf"|(/?)([a-z][^\s/>]*)({_ATTRIBUTES})>?"
    r"|[!?/][^>]*>?)",
    re.IGNORECASE | re.DOTALL | re.ASCII,
)
# Character references far above the maximum code point, which may exceed Python's int digit limit.
_OVERSIZED_CHAR_REF = re.compile("&#[0-9]{100,};?")
_ATTRIBUTE = re.compile(r"""([\w:-]+)(?:\s*=\s*("[^"]*"|'[^']*'|\S*))?""")


@dataclass
class Token:
    """A token and its occurrence statistics on a single page.

    ``first`` and ``second`` are the positions of its first two occurrences in the page's token
    sequence; ``second`` is None if it occurs only once.
    ``furniture`` holds the boilerplate markers set on the token or inherited from its ancestors.
    ``chars`` is the total text length of its subtree, excluding links and boilerplate.
    """

    parent: int
    tag: str
    furniture: frozenset[str]
    first: int
    second: int | None = None
    count: int = 1
    chars: int = 0


class Page:
    """A parsed HTML page.

    ``tokens`` maps ids to tokens, with parents before children. ``blocks`` lists the text blocks as
    (token id, text, link character count).

    Accepts any string: missing and unmatched end tags are handled much as they are in browsers.
    """

    def __init__(self, markup: str | None):
        self.tokens = {ROOT: Token(ROOT, "body", frozenset(), 0)}
        self.blocks: list[tuple[int, str, int]] = []
        self._stack = [ROOT]
        self._open = Counter()
        self._position = 0
        self._text, self._link_chars = [], 0

        parts = _MARKUP.split(markup or "") + [None] * 4
        in_link = False
        for text, _, closing, tag, attributes in zip(*[iter(parts)] * 5):
            if text:
                self._text.append(
                    html.unescape(_OVERSIZED_CHAR_REF.sub("\ufffd", text))
                )
                self._link_chars += in_link * len(self._text[-1].strip())
            tag = tag and tag.lower()
            if tag == "a":
                in_link = not closing
            elif tag in ("br", "hr"):
                self._end_block()
            elif tag in _BLOCK_TAGS:
                self._end_block()
                if closing:
                    in_link = False
                    self._close(tag)
                else:
                    self._start(tag, attributes)
        self._end_block()
        for token_id, token in reversed(self.tokens.items()):
            if token_id != ROOT:
                self.tokens[token.parent].chars += token.chars

    def _start(self, tag: str, attributes: str) -> None:
        while (
            open_tag := self.tokens[self._stack[-1]].tag
        ) == "p" or open_tag in _IMPLIED_END_TAGS.get(tag, ()):
            self._close(open_tag)
        names, is_hidden = _parse_attributes(attributes) if attributes else ([], False)
        markers = _BOILERPLATE_NAMES.intersection(
            names
        ) | _BOILERPLATE_TAGS.intersection([tag])
        if self._open["article"]:
            markers -= {"header"}
        markers |= self.tokens[self._stack[-1]].furniture
        boilerplate_markers = (
            frozenset(["hidden"])
            if is_hidden
            else markers - _BOILERPLATE_OVERRIDES.get(tag, set())
        )
        self._stack.append(
            self._occur(
                tag, f"<{tag} {' '.join(names)} {is_hidden}", boilerplate_markers
            )
        )
        self._open[tag] += 1

    def _close(self, tag: str) -> None:
        while self._open[tag]:
            closed_tag = self.tokens[self._stack.pop()].tag
            self._open[closed_tag] -= 1
            if closed_tag == tag:
                return

    def _end_block(self) -> None:
        if not self._text:
            return
        text = " ".join("".join(self._text).split())
        link_chars = self._link_chars
        self._text, self._link_chars = [], 0
        if text and not self.tokens[self._stack[-1]].furniture:
            token_id = self._occur(TEXT, f">{text}", frozenset())
            self.tokens[token_id].chars += max(0, len(text) - link_chars)
            self.blocks.append((token_id, text, link_chars))

    def _occur(
        self, tag: str, content: str, boilerplate_markers: frozenset[str]
    ) -> int:
        parent_id = self._stack[-1]
        token_id = xxhash.xxh3_64_intdigest(content.encode(), parent_id) >> 1
        self._position += 1
        if token := self.tokens.get(token_id):
            token.count, token.second = token.count + 1, token.second or self._position
        else:
            self.tokens[token_id] = Token(
                parent_id, tag, boilerplate_markers, self._position
            )
        return token_id


def _parse_attributes(attributes: str) -> tuple[list[str], bool]:
    """Return the alphabetic words in an element's class, id and role, and whether it is hidden."""
    values = dict(_ATTRIBUTE.findall(attributes.lower()))
    labels = " ".join(values.get(name, "") for name in ("class", "id", "role")).split()
    labels = (re.findall("[a-z]+", label) for label in labels)
    names = [
        word for words in labels if _STATE_NAMES.isdisjoint(words[:1]) for word in words
    ]
    return names, "hidden" in values or "display:none" in values.get(
        "style", ""
    ).replace(" ", "")
