"""Segmentation of HTML pages into text blocks annotated with cues from the enclosing markup.

The single-pass parser tolerates unclosed and unmatched tags, and runs in linear time regardless of
nesting depth.
"""

import re
from collections import Counter
from html import unescape

from studytrail.session import register_pickle_by_value

register_pickle_by_value(__name__)

BLOCKS_TYPE = "array<struct<text: string, tag: string, cues: int, link_chars: int, hops: int, sibling: int>>"

# Cues are bit flags that a block inherits from its ancestor elements.
(
    ARTICLE,
    MAIN,
    CONTENT_NAME,
    ARTICLE_HEADER,
    CHROME,
    CHROME_NAME,
    FORM,
    COMMENTS,
    HIDDEN,
) = (1 << bit for bit in range(9))

# The HTML tags, ARIA roles and common class/id keywords that signal each cue.
_CUE_TAGS = {
    ARTICLE: "article",
    MAIN: "main",
    CHROME: "aside dialog footer header menu nav search",
    FORM: "button fieldset form",
    0: """address blockquote body caption center dd details div dl dt figcaption figure h1 h2 h3 h4
        h5 h6 hgroup hr html li ol p pre section summary table tbody td tfoot th thead tr ul""",
}
_CUE_ROLES = {
    ARTICLE: "article articlebody",
    MAIN: "main",
    CHROME: "alert alertdialog banner complementary contentinfo dialog menu navigation search",
}
_CUE_NAMES = {
    CONTENT_NAME: "article content entry main post story text",
    CHROME_NAME: """ad ads advert advertisement advertising adverts banner breadcrumb breadcrumbs
        consent cookie cookies copyright footer header masthead menu modal nav navbar navigation
        newsletter notice pagination popup promo related share sidebar social sponsor sponsored
        subscribe widget""",
    COMMENTS: "comment comments commentlist replies reply respond",
}
_TAG_CUES, _ROLE_CUES, _NAME_CUES = (
    {word: cue for cue, words in table.items() for word in words.split()}
    for table in (_CUE_TAGS, _CUE_ROLES, _CUE_NAMES)
)

# Open elements that each start tag implicitly closes, in addition to <p>.
_IMPLIED_ENDS = {
    "li": ("li",),
    "dd": ("dd", "dt"),
    "dt": ("dd", "dt"),
    "td": ("td", "th"),
    "th": ("td", "th"),
    "tr": ("td", "th", "tr"),
}

_ATTRIBUTES = r"""(?:[^>=]++|=\s*+(?:"[^"]*+"|'[^']*+')?+)*+"""
_MARKUP = re.compile(
    rf"""<(?:
        !--.*?(?:-->|\Z)
      | (audio|canvas|iframe|noscript|script|select|style|svg|template|textarea|title|video)
        (?=[\s>]){_ATTRIBUTES}(?<!/)>.*?(?:</\1\s*>|\Z)
      | (/?[a-z][^\s/>]*+)({_ATTRIBUTES})>?
      | [!?/][^>]*+>?
    )""",
    re.DOTALL | re.IGNORECASE | re.VERBOSE | re.ASCII,
)
_ATTRIBUTE = re.compile(r"""([^\s=]++)(?:\s*+=\s*+("[^"]*+"|'[^']*+'|\S*))?""")
_STATE_NAME = re.compile(r"\b(?:category|has|no|tag|with|without)[-_]\S*")
_NAME_WORD = re.compile(r"[a-z]+|[A-Z][a-z]+|[A-Z]+")
_INVISIBLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE)
_OVERSIZED_CHAR_REF = re.compile(r"&#[0-9]{100,};?")


def _attribute_cues(attributes: str) -> int:
    cues = 0
    for name, value in _ATTRIBUTE.findall(attributes):
        name, value = name.lower(), value.strip("\"'")
        if name in ("class", "id"):
            for word in _NAME_WORD.findall(_STATE_NAME.sub("", value)):
                cues |= _NAME_CUES.get(word.lower(), 0)
        elif name in ("role", "itemprop"):
            cues |= _ROLE_CUES.get(value.lower(), 0)
        elif name == "hidden" or (name == "style" and _INVISIBLE.search(value)):
            cues |= HIDDEN
    return cues


def _inherit_cues(tag: str, attributes: str, parent_cues: int) -> int:
    cues = _TAG_CUES[tag]
    if attributes and tag not in ("html", "body"):
        cues |= _attribute_cues(attributes)
    if tag == "header" and parent_cues & ARTICLE:
        return parent_cues | ARTICLE_HEADER
    # Layout wrappers are often named after the sidebar, and some sites wrap the page in a form.
    if cues & MAIN:
        return (parent_cues | cues) & ~(CHROME_NAME | FORM)
    return cues | (parent_cues & ~FORM if cues & ARTICLE else parent_cues)


class _Segmenter:
    """Builds text blocks while tracking a stack of open block elements.

    Each stack entry is `[tag, cues, index of the last block in a direct child]`.
    """

    def __init__(self) -> None:
        self.blocks, self.pieces = [], []
        self.open = [["", 0, -1], ["", 0, -1]]
        self.open_tags = Counter()
        self.link_depth = 0
        self.link_chars = 0
        self.hops = 0

    def add_text(self, text: str) -> None:
        if "&" in text:
            text = unescape(_OVERSIZED_CHAR_REF.sub("\N{REPLACEMENT CHARACTER}", text))
        self.pieces.append(text)
        if self.link_depth:
            self.link_chars += len(text.strip())

    def end_block(self) -> None:
        if self.pieces and (text := " ".join("".join(self.pieces).split())):
            parent, (tag, cues, _) = self.open[-2:]
            self.blocks.append((text, tag, cues, self.link_chars, self.hops, parent[2]))
            parent[2], self.hops = len(self.blocks) - 1, 0
        self.pieces, self.link_chars = [], 0

    def pop(self) -> str:
        if len(self.open) <= self.link_depth:
            self.link_depth = 0
        tag = self.open.pop()[0]
        self.open_tags[tag] -= 1
        self.hops += 1
        return tag

    def add_tag(self, tag: str, attributes: str) -> None:
        if tag in _TAG_CUES:
            self.end_block()
            while (
                open_tag := self.open[-1][0]
            ) == "p" or open_tag in _IMPLIED_ENDS.get(tag, ()):
                self.pop()
            if tag != "hr":
                self.open.append(
                    [tag, _inherit_cues(tag, attributes, self.open[-1][1]), -1]
                )
                self.open_tags[tag] += 1
                self.hops += 1
        elif tag in ("a", "/a"):
            self.link_depth = len(self.open) if "href" in attributes.lower() else 0
        elif tag in ("br", "/br"):
            self.pieces.append(" ")
        elif tag[0] == "/" and (closed_tag := tag[1:]) in _TAG_CUES:
            self.end_block()
            while self.open_tags[closed_tag] and self.pop() != closed_tag:
                pass


def page_blocks(html: str) -> list[tuple]:
    """Return non-empty text blocks in page order, with entities decoded and whitespace collapsed.

    `hops` is the number of element tree traversal steps since the previous block, and `sibling` is
    the index of the most recent block with the same parent, or -1 if there is none.
    """
    segmenter = _Segmenter()
    parts = _MARKUP.split(html.removeprefix("\N{BYTE ORDER MARK}"))
    for text, tag, attributes in zip(parts[::4], parts[2::4], parts[3::4]):
        if text:
            segmenter.add_text(text)
        if tag:
            segmenter.add_tag(tag.lower(), attributes)
    segmenter.add_text(parts[-1])
    segmenter.end_block()
    return segmenter.blocks
