"""Random web pages with known main text, to train the page extractor on.

Layouts mix containers, class names, nesting and order; the words are random letters, so that a model
can only learn from structure.
"""

from __future__ import annotations

import random
from collections.abc import Callable

ARTICLE_NAMES = ("content", "article-body", "post", "entry-content", "story", "main-text", "articleText", "body-copy", "text", "page", "")
ASIDE_NAMES = ("sidebar", "related", "widget", "right-rail", "teaser-list", "recommended")
ADVERT_NAMES = ("ad", "ads", "advert", "banner", "sponsored", "promo-box", "ad-slot")
NOTICE_NAMES = ("cookie-notice", "consent", "alert", "gdpr", "notice", "popup")
COMMENT_NAMES = ("comments", "comment-list", "responses", "discussion", "reader-comments")
FOOTER_NAMES = ("footer", "site-footer", "copyright", "legal")
HEADER_NAMES = ("header", "masthead", "site-header", "topbar", "branding")
MENU_NAMES = ("nav", "menu", "navigation", "breadcrumb", "navbar", "pagination")

#: Marks the main text in a generated page; neither occurs elsewhere in it.
KEEP, DROP = "\ue000", "\ue001"


def _words(draw: random.Random, n: int) -> str:
    words = ["".join(draw.choices("aeioudnrstlhm", k=draw.randint(1, 10))) for _ in range(n)]
    for i in range(draw.randint(4, 18), n, draw.randint(5, 18)):
        words[i] += draw.choice(".,.,;?")
    return (" ".join(words)).capitalize() + draw.choice((".", ".", ".", "", "!"))


def _length(draw: random.Random) -> int:
    if draw.random() < 0.25:
        return draw.randint(1, 4)
    return min(400, max(1, int(draw.lognormvariate(2.8, 1.1))))


def _named(draw: random.Random, names: tuple[str, ...], tags: tuple[str, ...]) -> tuple[str, str]:
    tag, name = draw.choice(tags), draw.choice(names)
    key = draw.choice(("class", "class", "id"))
    return (f'<{tag} {key}="{name}">' if name and draw.random() < 0.8 or tag == "div" else f"<{tag}>"), f"</{tag}>"


def _links(draw: random.Random) -> str:
    items = [f'<a href="/{i}">{_words(draw, draw.randint(1, 4))}</a>' for i in range(draw.randint(2, 9))]
    if draw.random() < 0.7:
        return "<ul>" + "".join(f"<li>{i}</li>" for i in items) + "</ul>"
    return draw.choice((" | ", " ", "<br>")).join(items)


def _inline(draw: random.Random, text: str) -> str:
    kind = draw.random()
    if kind < 0.1:
        return f"<b>{text}<br>"
    if kind < 0.3:
        middle = len(text) // 2
        return f'{text[:middle]}<a href="/x">{text[middle : middle + 9]}</a>{text[middle + 9 :]}'
    return text


def _article(draw: random.Random) -> str:
    parts = [f"<h1>{KEEP}{_words(draw, draw.randint(2, 12))}</h1>"] if draw.random() < 0.9 else []
    for _ in range(min(40, max(0, int(draw.lognormvariate(1.6, 0.9)) - draw.randint(0, 1)))):
        kind = draw.random()
        text = _inline(draw, KEEP + _words(draw, _length(draw)))
        if kind < 0.8:
            parts.append(f"<p>{text}" + "</p>" * (draw.random() < 0.9))
        elif kind < 0.87:
            parts.append(f"<{draw.choice(('h2', 'h3'))}>{KEEP}{_words(draw, draw.randint(1, 8))}</h2>")
        elif kind < 0.92:
            parts.append("<ul>" + "".join(f"<li>{KEEP}{_words(draw, draw.randint(2, 25))}</li>" for _ in range(draw.randint(2, 6))) + "</ul>")
        elif kind < 0.95:
            parts.append(f"<blockquote>{text}</blockquote>")
        elif kind < 0.97:
            parts.append(f"<div>{text}</div>")
        else:
            parts.append(draw.choice((_advert, _aside))(draw))
    begin, end = _named(draw, ARTICLE_NAMES, ("article", "article", "main", "div", "section"))
    page = begin + "".join(parts) + end
    for _ in range(draw.choice((0, 0, 1, 2))):
        begin, end = _named(draw, ARTICLE_NAMES + ("container", "wrapper", "layout"), ("div", "main", "section"))
        page = begin + page + end
    return page


def _framed(names: tuple[str, ...], tags: tuple[str, ...], inside: Callable[[random.Random], str]) -> Callable[[random.Random], str]:
    def part(draw: random.Random) -> str:
        begin, end = _named(draw, names, tags)
        return begin + inside(draw) + end

    return part


def _sentences(draw: random.Random) -> str:
    text = DROP + _words(draw, draw.randint(2, 25))
    return draw.choice((text, text, f"<p>{text}</p>", f"<h3>{text}</h3>{_links(draw)}"))


def _remarks(draw: random.Random) -> str:
    tag = draw.choice(("div", "li", "p", "article"))
    remarks = [f"<{tag}><b>{_words(draw, 1)}</b> <p>{DROP}{_words(draw, _length(draw))}</p></{tag}>" for _ in range(draw.randint(1, 8))]
    return f"<h3>{DROP}{_words(draw, 2)}</h3>" + "".join(remarks)


def _fields(draw: random.Random) -> str:
    return f"<label>{_words(draw, 2)}</label><input name=q><p>{DROP}{_words(draw, draw.randint(2, 15))}</p><button>{_words(draw, 1)}</button>"


_menu = _framed(MENU_NAMES, ("nav", "nav", "div", "ul"), _links)
_header = _framed(HEADER_NAMES, ("header", "div"), lambda draw: _sentences(draw) + (_links(draw) if draw.random() < 0.5 else ""))
_advert = _framed(ADVERT_NAMES, ("div", "div", "aside", "section"), _sentences)
_aside = _framed(ASIDE_NAMES, ("aside", "aside", "div", "section"), lambda draw: _sentences(draw) + _links(draw))
_notice = _framed(NOTICE_NAMES, ("div", "section"), _sentences)
_form = _framed(("newsletter", "search-form", "signup", "login"), ("form", "form", "div"), lambda draw: f"<form>{_fields(draw)}</form>")
_comments = _framed(COMMENT_NAMES, ("section", "div"), _remarks)
_footer = _framed(FOOTER_NAMES, ("footer", "footer", "div"), lambda draw: f"&copy; {_sentences(draw)}")


def labelled_page(seed: int) -> str:
    """A page in which KEEP stands at the start of each block of the main text."""
    draw = random.Random(seed)
    before = [part(draw) for part in (_menu, _header, _advert, _notice, _aside) if draw.random() < 0.5]
    after = [part(draw) for part in (_comments, _aside, _advert, _form, _notice, _menu) if draw.random() < 0.35]
    draw.shuffle(before)
    draw.shuffle(after)
    footer = _footer(draw) if draw.random() < 0.9 else ""
    page = "<html><head><title>x</title></head><body>" + "".join([*before, _article(draw), *after, footer]) + "</body></html>"
    return page[: draw.randint(len(page) // 2, len(page))] if draw.random() < 0.1 else page
