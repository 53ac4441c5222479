"""Parse an HTML page into text blocks, each associated with the path of its enclosing block-level elements."""

import html
import re
from dataclasses import dataclass, field

import xxhash

_ATTRIBUTES = r"""(?:[^>=]+|=\s*"[^"]*"|=\s*'[^']*'|=)*"""
_MARKUP = re.compile(
    r"<(?:!--.*?(?:-->|\Z)"
    rf"|(script|style|title|textarea|noscript|template|iframe)(?=[\s/>]){_ATTRIBUTES}.*?(?:</\1\s*>|\Z)"
    rf"|(/?)([a-z][^\s/>]*)({_ATTRIBUTES})(?:>|\Z)"
    r"|[!?/][^>]*(?:>|\Z))",
    re.I | re.S,
)
_ATTRIBUTE = re.compile(r"""([^\s=/]+)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|(\S*)))?""")
# Truncate long numeric references: eight digits already exceed every code point, and Python rejects
# integer strings with thousands of digits.
_LONG_CHAR_REFERENCE = re.compile(r"&#(?=[0-9]{9})0*([0-9]{1,8})[0-9]*")

# HTML tags grouped by role. All other tags are treated as inline and do not split a block.
_BOILERPLATE_TAGS = frozenset(
    "aside button dialog footer form header menu nav select svg".split()
)
_CONTAINER_TAGS = frozenset(
    "article center details div fieldset main section td".split()
)
_PARAGRAPH_TAGS = frozenset("h1 h2 h3 h4 h5 h6 p".split())
_FLOW_TAGS = frozenset(
    "address blockquote caption dd dl dt figcaption figure hgroup li ol pre summary table th tr ul".split()
)
_BLOCK_TAGS = _BOILERPLATE_TAGS | _CONTAINER_TAGS | _PARAGRAPH_TAGS | _FLOW_TAGS
_INLINE_BOILERPLATE_TAGS = frozenset("button select svg".split())
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta source track wbr".split()
)
_PAGE_TAGS = frozenset("html head body".split())

# Maps a start tag to the open elements it implicitly closes.
_IMPLIED_END_TAGS = {
    "li": {"li"},
    **dict.fromkeys(("dd", "dt"), {"dd", "dt"}),
    **dict.fromkeys(("td", "th"), {"td", "th"}),
    "tr": {"td", "th", "tr"},
}

# Keywords in a class, id or role attribute that indicate boilerplate.
_BOILERPLATE_KEYWORDS = frozenset(
    "ad ads advert advertisement alert banner breadcrumb breadcrumbs comment comments complementary consent contentinfo"
    " cookie cookies dialog footer header masthead menu modal nav navbar navigation newsletter notice pagination popup"
    " promo related replies reply search share sidebar social sponsor sponsored subscribe widget".split()
)
_STATE_PREFIXES = ("has-", "with-", "no-", "tag-", "category-")


@dataclass(eq=False)
class Element:
    """All elements on a page that share a path. `token` is the path hash and `count` is the number of elements."""

    token: int
    tag: str
    parent: "Element | None" = field(repr=False)
    is_marked: bool = False
    is_furniture: bool = False
    count: int = 0

    @property
    def is_container(self) -> bool:
        return self.parent is None or self.tag in _CONTAINER_TAGS


@dataclass
class TextBlock:
    """A run of text. `token` is the hash of its path and text, and `weight` is its length excluding link text."""

    holder: Element
    text: str
    token: int
    weight: int


def _hash_token(parent_token: int, label: str) -> int:
    return xxhash.xxh64_intdigest(label.encode(), parent_token) >> 1


def _classify_element(tag: str, attributes: str) -> tuple[str, bool, bool]:
    """Return an element's path segment without page-specific numbers, and its hidden and boilerplate keyword flags."""
    values = {
        name: "".join(value) for name, *value in _ATTRIBUTE.findall(attributes.lower())
    }
    names = re.sub(
        r"\d+", "", " ".join(values.get(name, "") for name in ("id", "role", "class"))
    ).split()
    words = re.findall(
        "[a-z]+",
        " ".join(name for name in names if not name.startswith(_STATE_PREFIXES)),
    )
    is_hidden = "hidden" in values or "display:none" in values.get("style", "").replace(
        " ", ""
    )
    return (
        f"<{' '.join([tag, *names])}{' hidden' * is_hidden}>",
        is_hidden,
        not _BOILERPLATE_KEYWORDS.isdisjoint(words),
    )


class Page:
    """A parsed page with its `elements` (parents first) and non-boilerplate `blocks`, both in document order.

    `headline` is the first `h1` element within an article, if there is one.

    Any string can be parsed: unclosed and unmatched tags are repaired much as in a browser, at any nesting depth.
    """

    def __init__(self, source: str):
        self.root = Element(0, "body", None, count=1)
        self.elements = {0: self.root}
        self.blocks: list[TextBlock] = []
        self._open, self._open_tags = self.root, {}
        self._parts = []
        self._linked = 0
        self._in_link = False
        self._in_code = False
        self._muted_tag, self._muted_depth = None, 0
        parts = _MARKUP.split(source)
        self._add_text(parts[0])
        for slash, tag, attributes, text in zip(
            parts[2::5], parts[3::5], parts[4::5], parts[5::5]
        ):
            if tag:
                self._add_tag(tag.lower(), bool(slash), attributes)
            self._add_text(text)
        self._end_block()
        self._settle_furniture()

    def _add_text(self, text: str) -> None:
        if text and not self._muted_depth:
            self._parts.append(
                html.unescape(_LONG_CHAR_REFERENCE.sub(r"&#\1", text))
                if "&" in text
                else text
            )
            self._linked += self._in_link * len(self._parts[-1])

    def _add_tag(self, tag: str, is_end_tag: bool, attributes: str) -> None:
        if tag not in _BLOCK_TAGS:
            self._add_inline(tag, is_end_tag, attributes)
        elif not is_end_tag:
            self._start(tag, attributes)
        elif self._open_tags.get(tag):
            self._end_block()
            while self._close() != tag:
                pass
        else:
            self._parts.append(" ")

    def _add_inline(self, tag: str, is_end_tag: bool, attributes: str) -> None:
        """Handle an inline tag, skipping the text of hidden and boilerplate elements.

        Boilerplate keywords are ignored in code, where classes such as `comment` are only for syntax highlighting.
        """
        if tag == "a":
            self._in_link = not is_end_tag
        elif tag == "code":
            self._in_code = not is_end_tag
        elif tag in ("br", "hr"):
            self._parts.append(" ")
        elif self._muted_depth:
            self._muted_depth += (tag == self._muted_tag) * (-1 if is_end_tag else 1)
        elif attributes and tag not in _VOID_TAGS and tag not in _PAGE_TAGS:
            _, is_hidden, is_boilerplate = _classify_element(tag, attributes)
            if is_hidden or (
                is_boilerplate and not (self._in_code or self._open_tags.get("pre"))
            ):
                self._muted_tag, self._muted_depth = tag, 1

    def _start(self, tag: str, attributes: str) -> None:
        self._end_block()
        tags_to_close = (
            ()
            if tag in _INLINE_BOILERPLATE_TAGS
            else _PARAGRAPH_TAGS.union(_IMPLIED_END_TAGS.get(tag, ()))
        )
        while self._open.tag in tags_to_close:
            self._close()
        label, *flags = (
            _classify_element(tag, attributes) if attributes else (f"<{tag}>",)
        )
        token = _hash_token(self._open.token, label)
        if token not in self.elements:
            self.elements[token] = Element(
                token, tag, self._open, any(flags) or tag in _BOILERPLATE_TAGS
            )
        self._open = self.elements[token]
        self._open.count += 1
        self._open_tags[tag] = self._open_tags.get(tag, 0) + 1
        if tag == "svg" and attributes.endswith("/"):
            self._close()

    def _close(self) -> str:
        tag, self._open = self._open.tag, self._open.parent
        self._open_tags[tag] -= 1
        return tag

    def _end_block(self) -> None:
        if text := " ".join("".join(self._parts).split()):
            token = _hash_token(self._open.token, f" {text}")
            self.blocks.append(
                TextBlock(self._open, text, token, max(len(text) - self._linked, 0))
            )
        self._parts, self._linked, self._muted_depth, self._in_code = [], 0, 0, False

    def _settle_furniture(self) -> None:
        """Propagate boilerplate flags to descendants and drop their text blocks, exempting page wrappers.

        An element is a wrapper if it contains the article headline or the `main` element, or is a form around
        an `h1` on a page that has neither.
        """
        in_article = {None: False}
        for element in self.elements.values():
            in_article[element] = in_article[element.parent] or element.tag in (
                "article",
                "main",
            )
        headlines = (
            element
            for element in self.elements.values()
            if element.tag == "h1" and in_article[element]
        )
        self.headline = next(headlines, None)
        first_by_tag = {
            element.tag: element
            for element in reversed(self.elements.values())
            if not element.is_marked
        }
        main_content = self.headline or first_by_tag.get("main")
        wrapper = main_content or first_by_tag.get("h1")
        while wrapper:
            wrapper.is_marked &= not main_content and wrapper.tag != "form"
            wrapper = wrapper.parent
        for element in self.elements.values():
            element.is_furniture = element.is_marked or bool(
                element.parent and element.parent.is_furniture
            )
        self.blocks = [block for block in self.blocks if not block.holder.is_furniture]
