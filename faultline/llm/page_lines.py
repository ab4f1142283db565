"""Reading a web page as lines of text, each with its place in the page's structure."""

from __future__ import annotations

import re
from html import unescape
from typing import NamedTuple

#: Elements whose content is never text of the page.
RAW = {"script", "style", "template", "noscript", "textarea", "title", "iframe", "svg", "object"}
#: Elements around the page's text: menus, page heads and feet, sidebars and forms.
SURROUNDINGS = {"nav", "header", "footer", "aside", "form", "menu", "dialog", "button", "select"}
ARTICLE = {"article", "main"}
VOID = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "source", "track", "wbr"}
#: These stand inside a line; every other element begins and ends one.
INLINE = {
    "a", "abbr", "b", "bdi", "bdo", "br", "cite", "code", "data", "del", "dfn", "em", "font", "i", "img", "ins", "kbd", "label",
    "mark", "q", "s", "samp", "small", "span", "strong", "sub", "sup", "time", "tt", "u", "var", "wbr",
}
#: Words in class, id and role attributes that mark surroundings, notices, adverts and comments.
MARKS = {
    "ad", "ads", "advert", "adverts", "advertisement", "sponsor", "sponsored", "promo", "banner",
    "nav", "navbar", "navigation", "menu", "breadcrumb", "breadcrumbs", "sidebar", "footer", "masthead", "contentinfo", "complementary",
    "cookie", "cookies", "consent", "notice", "popup", "modal", "newsletter", "subscribe", "share", "social", "related",
    "comment", "comments", "disqus", "replies", "search",
}

_TAG = re.compile(
    r"""<!--.*?(?:-->|\Z)|<(?P<close>/?)(?P<name>[a-zA-Z][^\s/<>]*+)(?P<rest>(?:[^<>"']++|"[^"]*+"|'[^']*+')*+)>"""
    r"""|<(?P<close2>/?)(?P<name2>[a-zA-Z][^\s/<>]*+)(?P<rest2>[^<>]*+)>|<[!?][^>]*+>""",
    re.DOTALL,
)
_MARKED = re.compile(r"""(?:^|\s)(?:class|id|role)\s*=\s*("[^"]*"|'[^']*'|[^\s"'>]+)""", re.IGNORECASE)
_WORD = re.compile(r"[a-z]+")


class Line(NamedTuple):
    text: str
    in_article: bool


def _is_surrounding(name: str, attributes: str, in_article: bool) -> bool:
    # An article's own head holds its title.
    if name in SURROUNDINGS and not (name == "header" and in_article):
        return True
    if name in ("html", "body") or "=" not in attributes:
        return False
    return any(word in MARKS for value in _MARKED.findall(attributes) for word in _WORD.findall(value.lower()))


def page_lines(html: str) -> list[Line]:
    """The lines of a page without markup and surroundings, in order.

    Character references are decoded and white space is one blank.  An element
    that is never closed ends with the one around it.
    """
    lines: list[Line] = []
    waiting: list[str] = []
    opened: list[tuple[str, bool, bool]] = []  # name, surrounding, article
    count: dict[str, int] = {}
    surrounding = article = 0

    def end_line() -> None:
        text = " ".join(unescape("".join(waiting)).split())
        if text:
            lines.append(Line(text, article > 0))
        waiting.clear()

    at = 0
    while at < len(html):
        tag = _TAG.search(html, at)
        if not surrounding:
            waiting.append(html[at : tag.start() if tag else len(html)])
        if not tag:
            break
        at = tag.end()
        name = (tag["name"] or tag["name2"] or "").lower()
        if not name:
            continue
        if tag["close"] or tag["close2"]:
            if name not in INLINE:
                end_line()
            while count.get(name):
                last, was_surrounding, was_article = opened.pop()
                count[last] -= 1
                surrounding -= was_surrounding
                article -= was_article
                if last == name:
                    break
            continue
        if name not in INLINE:
            end_line()
        elif name == "br":
            waiting.append(" ")
        attributes = tag["rest"] or tag["rest2"] or ""
        if name in RAW:
            if not attributes.endswith("/"):
                close = re.compile(f"</{re.escape(name)}[^>]*>", re.IGNORECASE).search(html, at)
                at = close.end() if close else len(html)
        elif name not in VOID:
            marks = _is_surrounding(name, attributes, article > 0), name in ARTICLE
            opened.append((name, *marks))
            count[name] = count.get(name, 0) + 1
            surrounding += marks[0]
            article += marks[1]
    end_line()
    return lines
