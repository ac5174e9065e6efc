"""Example page layouts with known main text, to learn from.

Pages are put together at random from parts whose role is known: articles in
several common markups, and menus, banners, notices, adverts, forms, side bars
and reader comments around and inside them. The words are arbitrary; what can be
learnt is structure.
"""

from __future__ import annotations

import random

# Typical class and id names per role, as site builders use them.
NAMES = {
    "article": ["content", "article", "post", "entry-content", "article-body", "main-content", "story", "post-content", "text", "body-text"],
    "menu": ["nav", "menu", "navbar", "breadcrumb", "breadcrumbs", "pagination", "toc", "main-menu"],
    "header": ["header", "masthead", "site-header", "top-bar", "branding", "logo"],
    "footer": ["footer", "site-footer", "copyright", "colophon", "bottom", "legal"],
    "side": ["sidebar", "side", "widget", "related", "recommended", "popular", "most-read", "tags", "share", "social"],
    "notice": ["cookie", "cookie-banner", "consent", "notice", "alert", "popup", "modal", "newsletter", "subscribe", "gdpr"],
    "advert": ["ad", "ads", "advert", "banner", "sponsored", "promo", "advertisement", "ad-slot"],
    "comments": ["comments", "comment", "comment-list", "responses", "discussion", "replies", "disqus"],
    "box": ["container", "wrapper", "page", "row", "layout", "inner", "site", "column"],
}
TAGS = {"menu": ["nav", "div", "ul"], "header": ["header", "div"], "footer": ["footer", "div"], "side": ["aside", "div", "section"],
        "notice": ["div", "section", "aside"], "advert": ["div", "aside", "ins"], "comments": ["section", "div", "ol"]}


def _words(pick: random.Random, low: int, high: int) -> str:
    return " ".join("x" * pick.randrange(1, 10) for _ in range(pick.randint(low, high)))


def _named(pick: random.Random, tag: str, role: str, inner: str, chance: float = 0.9) -> str:
    name = f' {pick.choice(["class", "class", "id"])}="{pick.choice(NAMES[role])}"' if pick.random() < chance else ""
    return f"<{tag}{name}>{inner}</{tag}>"


def _extra(pick: random.Random, role: str) -> str:
    """A part that is not main text."""
    tag = pick.choice(TAGS[role])
    certain = 1.0 if tag in ("div", "section", "ul", "ol") else 0.5
    link = lambda: f'<a href="#">{_words(pick, 1, 3)}</a>'
    if role == "menu" or role == "side" and pick.random() < 0.6:
        items = "".join(f"<li>{link()}</li>" for _ in range(pick.randint(2, 9)))
        inner = items if tag == "ul" else f"<ul>{items}</ul>"
    elif role == "comments":
        item = lambda: f"<{'li' if tag == 'ol' else 'div'}><p>{_words(pick, 3, 60)}</p></{'li' if tag == 'ol' else 'div'}>"
        inner = "".join(item() for _ in range(pick.randint(1, 6)))
        inner = inner if tag == "ol" else f"<h3>{_words(pick, 1, 3)}</h3>{inner}"
    else:
        text = _words(pick, 2, 30)
        inner = pick.choice([text, f"<p>{text}</p>", f"<p>{text}</p><p>{link()}</p>", f"<h2>{_words(pick, 1, 4)}</h2><p>{text}</p>"])
    return _named(pick, tag, role, inner, certain)


def _article(pick: random.Random) -> str:
    """Main text; its blocks carry the attribute that marks them as wanted."""
    block = lambda tag, low, high: f"<{tag} keep>{_words(pick, low, high)}</{tag}>"
    parts = [block("h1", 2, 12)] if pick.random() < 0.8 else []
    for _ in range(pick.choice([1, 2, 4, 8, 16, 40])):
        kind = pick.random()
        if kind < 0.72:
            parts.append(block("p", 1, pick.choice([5, 40, 250])))
        elif kind < 0.8:
            parts.append(block(pick.choice(["h2", "h3", "h4"]), 1, 8))
        elif kind < 0.88:
            parts.append("<ul keep>" + "".join(block("li", 1, 20) for _ in range(pick.randint(2, 6))) + "</ul>")
        elif kind < 0.92:
            parts.append(f"<blockquote keep>{block('p', 5, 40)}</blockquote>")
        elif kind < 0.96:
            rows = "".join("<tr keep>" + block("td", 1, 4) * 3 + "</tr>" for _ in range(pick.randint(1, 4)))
            parts.append(f"<table keep>{rows}</table>")
        else:
            parts.append(block("pre", 3, 30))
        if pick.random() < 0.08:
            parts.append(_extra(pick, pick.choice(["advert", "side", "notice"])))
    tag = pick.choice(["article", "article", "main", "div", "section"])
    body = _named(pick, tag + " keep", "article", "".join(parts), 0.95 if tag in ("div", "section") else 0.4)
    return body.replace(f"</{tag} keep>", f"</{tag}>")


def example_page(seed: int) -> str:
    """One page; elements with main text in them have the attribute ``keep``."""
    pick = random.Random(seed)
    before = [_extra(pick, r) for r in ("header", "menu", "notice", "advert", "side") if pick.random() < 0.5]
    after = [_extra(pick, r) for r in ("side", "comments", "advert", "footer", "notice") if pick.random() < 0.5]
    pick.shuffle(before)
    article = _article(pick)
    if "comments" not in "".join(after) and pick.random() < 0.2:
        article = article[:article.rindex("</")] + _extra(pick, "comments") + article[article.rindex("</"):]
    inner = "".join(before) + article + "".join(after)
    for _ in range(pick.randrange(3)):
        inner = _named(pick, "div keep", "box", inner, 0.8).replace("</div keep>", "</div>")
    return f"<html keep><head><title>{_words(pick, 2, 8)}</title></head><body keep>{inner}</body></html>"
