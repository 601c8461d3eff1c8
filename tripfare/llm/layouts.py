"""Labelled page layouts from which the main-text model learns.

Pages are put together at random from an article and the usual parts around it.
Each part comes in several markups: with its own element, or as a plain box
named by a class, id or role.  A part's text is made of random words, since the
model looks at lengths, links and markup only.
"""

from __future__ import annotations

import random

SCAFFOLD, CONTENT, BOILERPLATE = 0, 1, 2
#: Marks the class of an element and all below it, for training only.
LABEL = "data-part"

#: Names that boxes of the main text commonly have.
CONTENT_NAMES = "article content main post entry story text body post-content entry-content article-body main-content".split()
#: Names that boxes around the main text commonly have, by part.
PART_NAMES = {
    "nav": "nav menu navbar navigation breadcrumb breadcrumbs toc topbar pagination".split(),
    "header": "header masthead site-header top banner logo branding".split(),
    "footer": "footer site-footer bottom copyright legal colophon".split(),
    "aside": "sidebar aside widget related recommended trending most-read tags share social promo".split(),
    "ad": "ad ads advert advertisement sponsor sponsored ad-slot banner-ad promo".split(),
    "notice": "cookie cookies notice consent gdpr alert popup modal paywall warning".split(),
    "form": "form search login signup subscribe newsletter contact".split(),
    "comments": "comments comment replies discussion respond reader-comments comment-list".split(),
}
#: Elements that stand for a part without a name.
PART_ELEMENTS = {"nav": "nav", "header": "header", "footer": "footer", "aside": "aside", "form": "form"}


class _Page:
    def __init__(self, rng: random.Random):
        self.rng = rng

    def words(self, low: int, high: int) -> str:
        rng, out = self.rng, []
        for _ in range(rng.randint(low, high)):
            out.append("x" * rng.randint(1, 11) + rng.choice(["", "", "", "", "", "", ",", "."]))
        return " ".join(out).capitalize()

    def links(self, low: int, high: int, tag: str = "li") -> str:
        return "".join(f'<{tag}><a href="/x">{self.words(1, 4)}</a></{tag}>' for _ in range(self.rng.randint(low, high)))

    def box(self, element: str | None, names: list[str], label: int, inner: str) -> str:
        rng = self.rng
        name = rng.choice(names)
        if element and rng.random() < 0.6:
            extra = f' class="{name}"' if rng.random() < 0.3 else ""
        else:
            element, extra = rng.choice(["div", "div", "section"]), f' {rng.choice(["class", "class", "id"])}="{name}"'
        return f'<{element}{extra} {LABEL}="{label}">{inner}</{element}>'

    def part(self, kind: str) -> str:
        rng = self.rng
        if kind == "nav":
            inner = f"<ul>{self.links(2, 9)}</ul>" if rng.random() < 0.8 else self.links(2, 7, "span")
        elif kind == "comments":
            each = [f"<{t}>{self.words(1, 2)} <p>{self.words(3, 60)}</p></{t}>" for t in [rng.choice(["div", "li", "article"])] * rng.randint(1, 6)]
            inner = f"<h3>{self.words(1, 3)}</h3>" * (rng.random() < 0.7) + "".join(each)
        elif kind == "form":
            inner = f"<label>{self.words(1, 4)}</label><input><button>{self.words(1, 2)}</button>" + f"<p>{self.words(2, 15)}</p>" * rng.randint(0, 1)
        elif kind in ("header", "footer"):
            inner = self.words(2, 20) if rng.random() < 0.5 else f"<p>{self.words(1, 12)}</p><ul>{self.links(0, 6)}</ul>"
        elif kind == "aside":
            inner = f"<h3>{self.words(1, 4)}</h3>" + (f"<ul>{self.links(2, 8)}</ul>" if rng.random() < 0.6 else f"<p>{self.words(4, 50)}</p>")
        else:
            inner = self.words(2, 30) if rng.random() < 0.6 else f"<p>{self.words(3, 40)}</p>" * rng.randint(1, 2)
        return self.box(PART_ELEMENTS.get(kind), PART_NAMES[kind], BOILERPLATE, inner)

    def article(self) -> str:
        rng = self.rng
        out = [f"<h1>{self.words(2, 12)}</h1>"] if rng.random() < 0.85 else []
        for _ in range(rng.choice([1, 2, 3, 5, 8, 14])):
            roll = rng.random()
            if roll < 0.72:
                link = f' <a href="/x">{self.words(1, 4)}</a> ' if rng.random() < 0.2 else " "
                out.append(f"<p>{self.words(1, rng.choice([5, 40, 200]))}{link}{self.words(0, 20)}</p>")
            elif roll < 0.8:
                out.append(f"<h2>{self.words(1, 8)}</h2>")
            elif roll < 0.86:
                out.append("<ul>" + "".join(f"<li>{self.words(2, 25)}</li>" for _ in range(rng.randint(2, 6))) + "</ul>")
            elif roll < 0.9:
                out.append(f"<blockquote><p>{self.words(5, 40)}</p></blockquote>")
            elif roll < 0.93:
                out.append("<table>" + f"<tr><td>{self.words(1, 4)}</td><td>{self.words(1, 4)}</td></tr>" * rng.randint(2, 5) + "</table>")
            elif roll < 0.95:
                out.append(f"<pre>{self.words(4, 40)}</pre>")
            else:
                out.append(self.part(rng.choice(["ad", "aside", "form", "notice", "nav"])))
        inner = "".join(out)
        if rng.random() < 0.15:
            inner = rng.choice(["<div>{}</div>", "<section>{}</section>"]).format(inner)
        return self.box(rng.choice(["article", "article", "main"]), CONTENT_NAMES, CONTENT, inner)

    def html(self) -> str:
        rng = self.rng
        before = [k for k in ("notice", "header", "nav", "ad", "form") if rng.random() < 0.45]
        after = [k for k in ("comments", "aside", "ad", "nav", "notice", "footer") if rng.random() < 0.45]
        rng.shuffle(before)
        parts = [*map(self.part, before), self.article(), *map(self.part, after)]
        if rng.random() < 0.4:  # a wrapper around some of the parts
            a, b = rng.randint(0, len(before)), len(before) + 1 + rng.randint(0, len(after))
            name = rng.choice(["wrapper", "container", "page", "row", "layout", "site"])
            parts[a:b] = [f'<div class="{name}">' + "".join(parts[a:b]) + "</div>"]
        return f"<html><head><title>{self.words(1, 9)}</title></head><body>{''.join(parts)}</body></html>"


def labelled_pages(count: int = 1000, seed: int = 3) -> list[str]:
    """Pages whose parts say in ``data-part`` what they are."""
    rng = random.Random(seed)
    return [_Page(rng).html() for _ in range(count)]
