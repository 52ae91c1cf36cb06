"""Made-up web pages with labelled blocks, to fit the block labeller to.

Words are random syllables, in main text and around it alike, so that structure has to decide.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np

MAIN = "*main"
SYLLABLES = "the an re tion er on in de la que sch ung ein en as mi do ra lo st ar ou bi ne ka to".split()
#: Names that pages give to what surrounds their main text, and what such a part is made of.
AROUND = {
    "menu": ["nav", "div class='menu'", "ul class='nav links'", "div id='navigation'", "div class='breadcrumb'", "div role='navigation'"],
    "header": ["header", "div class='header'", "div id='masthead'", "div class='site top banner'"],
    "footer": ["footer", "div class='footer'", "div id='bottom'", "div class='copyright'"],
    "aside": ["aside", "div class='sidebar'", "div id='side'", "div class='widget related'", "section class='recommended more'"],
    "advert": ["div class='ad'", "div class='ads'", "div class='advert'", "div class='sponsored promo'", "aside class='ad banner'"],
    "notice": ["div class='cookie notice'", "div id='consent'", "div class='alert'", "div class='popup modal'", "div class='cookie banner'"],
    "form": ["form", "form class='search'", "div class='newsletter subscribe'", "div class='login'", "form id='signup'"],
    "comments": ["section class='comments'", "div id='comments'", "div class='comment list'", "div class='replies discussion'"],
    "share": ["div class='share social'", "div class='tags meta'"],
}
HOLDERS = ["article", "article", "article", "main", "div class='content'", "div class='post'", "div class='entry content'", "div id='article'",
           "div class='story body'", "section class='text'", "div id='main'", "div"]


def made_up_pages(count: int, seed: int = 0) -> Iterator[str]:
    """Pages with a holder of main text, whose blocks carry the class MAIN, between other parts."""
    random = np.random.default_rng(seed)

    def pick(items: list) -> str:
        return items[random.integers(len(items))]

    def words(low: int, high: int) -> str:
        n = int(np.exp(random.uniform(np.log(low), np.log(high))))
        found = ["".join(pick(SYLLABLES) for _ in range(random.integers(1, 4))) for _ in range(n)]
        style = random.random()
        text = (" | " if style < 0.05 else "!! " if style < 0.1 else "%%% " if style < 0.15 else " ").join(found)
        return text.upper() if 0.05 < style < 0.1 else text.capitalize() + "."

    def wrap(tag: str, inside: str) -> str:
        return f"<{tag}>{inside}</{tag.split()[0]}>"

    def around(kind: str) -> str:
        shape = random.random()
        if kind in ("menu", "share") or shape < 0.25:
            inside = wrap("ul", "".join(wrap("li", wrap("a href='/x'", words(1, 4))) for _ in range(random.integers(2, 9))))
        elif kind == "form":
            inside = wrap("label", words(1, 6)) + "<input name='q'>" + wrap("button", words(1, 3))
        elif kind == "comments":
            inside = wrap("h3", words(1, 4)) + "".join(wrap("div class='comment'", wrap("p", words(3, 60))) for _ in range(random.integers(1, 6)))
        elif shape < 0.6:
            inside = words(2, 30)
        else:
            inside = "".join(wrap("p", words(3, 40)) for _ in range(random.integers(1, 4)))
        return wrap(pick(AROUND[kind]), inside)

    def main() -> str:
        parts = [wrap(f"h1 class='{MAIN}'", words(1, 12))] if random.random() < 0.9 else []
        for _ in range(random.integers(1, 14)):
            kind = random.random()
            if kind < 0.75:
                tag = "p" if random.random() < 0.9 else "div"
                text = words(1, 300)
                text = f"<b>{text}<br>" if random.random() < 0.15 else text
                parts.append(f"<{tag} class='{MAIN}'>{text}" + ("" if tag == "p" and random.random() < 0.2 else f"</{tag}>"))
            elif kind < 0.83:
                parts.append(wrap(f"h2 class='{MAIN}'", words(1, 8)))
            elif kind < 0.9:
                parts.append(wrap("ul", "".join(wrap(f"li class='{MAIN}'", words(2, 30)) for _ in range(random.integers(1, 6)))))
            elif kind < 0.95:
                parts.append(wrap("blockquote", wrap(f"p class='{MAIN}'", words(5, 60))))
            else:
                parts.append(around(pick(["advert", "share", "aside", "form"])))
        if random.random() < 0.15:
            parts.append(around("comments"))
        return wrap(pick(HOLDERS), "".join(parts))

    for _ in range(count):
        before = [around(k) for k in ("notice", "header", "menu", "advert", "form", "aside") if random.random() < 0.45]
        after = [around(k) for k in ("share", "comments", "aside", "advert", "form", "notice", "footer") if random.random() < 0.45]
        middle = main()
        body = "".join(before) + (wrap(pick(["div class='wrapper'", "div id='page'", "main"]), middle) if random.random() < 0.3 else middle) + "".join(after)
        yield f"<html><head><title>{words(1, 9)}</title></head><body>{body}</body></html>"
