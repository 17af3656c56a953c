"""Labelled pages for training the block tagger, composed by rule from common page parts.

Each page is a list of pieces of markup with a mark that says whether their text belongs to the
article. Layouts differ in elements, names and order; the words are invented."""

from __future__ import annotations

import random

# Names that sites give to the parts around an article.
AROUND = {
    "menu": "nav menu navbar navigation breadcrumb breadcrumbs topbar tabs toc skip",
    "header": "header masthead banner logo branding top",
    "sidebar": "sidebar aside widget rail related recommended trending popular archive tags",
    "notice": "cookie cookies consent notice gdpr alert popup modal overlay privacy",
    "advert": "ad ads advert advertisement adsense sponsored sponsor promo promotion",
    "form": "form search newsletter subscribe signup login contact",
    "comments": "comment comments reply replies respond disqus discussion thread feedback",
    "footer": "footer foot copyright legal credits bottom colophon",
    "share": "share sharing social follow buttons toolbar",
}
ARTICLE = "content article post entry story main body text prose page".split()


def _words(rng: random.Random, low: int, high: int) -> str:
    word = lambda: "".join(rng.choice("ba ne ki to lu re sa mi do ven tal ner ist on".split()) for _ in range(rng.randint(1, 4)))
    return " ".join(word() for _ in range(rng.randint(low, high)))


def _sentences(rng: random.Random, most: int) -> str:
    return " ".join(_words(rng, 3, 14).capitalize() + "." for _ in range(rng.randint(1, most)))


def _named(rng: random.Random, names: list[str], tags: str) -> tuple[str, str]:
    tag, name = rng.choice(tags.split()), rng.choice(names)
    attribute = rng.choice((f' class="{name}"', f' id="{name}"', f' class="{name}-{rng.choice(("box", "wrap", "area", "list"))}"'))
    return f"<{tag}{attribute}>", f"</{tag}>"


def _around(rng: random.Random, kind: str) -> list[tuple[str, bool]]:
    plain = {"menu": "nav", "header": "header", "sidebar": "aside", "form": "form", "footer": "footer"}.get(kind)
    if plain and rng.random() < 0.5:
        start, end = f"<{plain}>", f"</{plain}>"
    else:
        start, end = _named(rng, AROUND[kind].split(), "div section ul" if kind == "menu" else "div section")
    inner: list[str] = []
    for _ in range(rng.randint(1, 5)):
        link = f'<a href="/x">{_words(rng, 1, 4)}</a>'
        inner.append({
            "menu": f"<li>{link}</li>", "share": f"<li>{link}</li>", "header": f"<div>{rng.choice((link, _words(rng, 1, 6)))}</div>",
            "form": f"<label>{_words(rng, 1, 3)}</label><button>{_words(rng, 1, 2)}</button>",
            "footer": rng.choice((f"<p>&copy; {_words(rng, 1, 5)}</p>", f"&copy; {_sentences(rng, 1)}", f"<li>{link}</li>")),
            "sidebar": rng.choice((f"<h3>{_words(rng, 1, 3)}</h3>", f"<li>{link}</li>", f"<p>{_sentences(rng, 2)}</p>")),
        }.get(kind, rng.choice((f"<p>{_sentences(rng, 4)}</p>", _sentences(rng, 2)))))
    return [(start, False), *((piece, False) for piece in inner), (end, False)]


def labelled_page(rng: random.Random) -> list[tuple[str, bool]]:
    """One page as pieces of markup, each with whether its text is part of the article."""
    page: list[tuple[str, bool]] = [("<html><body>", False)]
    for kind in rng.sample(("menu", "header", "notice", "advert", "form", "share"), rng.randint(0, 5)):
        page += _around(rng, kind)
    start, end = rng.choice((("<article>", "</article>"), ("<main>", "</main>"), _named(rng, ARTICLE, "div section article main")))
    page.append((start, False))
    if rng.random() < 0.8:
        page.append((f"<h1>{_words(rng, 1, 12)}</h1>", True))
    for _ in range(rng.randint(1, 9)):
        page.append((rng.choice((
            f"<p>{_sentences(rng, 6)}</p>", f"<p>{_sentences(rng, 6)}</p>", f"<p>{_sentences(rng, 1)}", f"<p>{_words(rng, 1, 4)}</p>",
            f"<h2>{_words(rng, 1, 6)}</h2>", f"<blockquote>{_sentences(rng, 2)}</blockquote>", f"<ul><li>{_words(rng, 1, 8)}</li></ul>",
            f'<p>{_words(rng, 2, 8)} <a href="/y">{_words(rng, 1, 3)}</a>.</p>', f"<pre>{_words(rng, 1, 9)}</pre>",
            f"<table><tr><td>{_words(rng, 1, 4)}</td></tr></table>", f"<div>{_sentences(rng, 3)}</div>")), True))
        if rng.random() < 0.12:
            page += _around(rng, rng.choice(("advert", "share", "form", "sidebar", "notice")))
    inside = rng.random() < 0.4
    comments = _around(rng, "comments") if rng.random() < 0.6 else []
    page += [*comments, (end, False)] if inside else [(end, False), *comments]
    for kind in rng.sample(("sidebar", "advert", "share", "notice", "form"), rng.randint(0, 3)):
        page += _around(rng, kind)
    if rng.random() < 0.9:
        page += _around(rng, "footer")
    # Wrappers around everything are often named after a part that the page has, such as "has-sidebar".
    for _ in range(rng.choice((0, 0, 1, 2))):
        name = rng.choice(" ".join(AROUND.values()).split())
        wrapper = rng.choice((f"has-{name}", f"with-{name}", f"content-{name}-wrap", f"{name}-layout"))
        page = [page[0], (f'<div class="{wrapper}">', False), *page[1:], ("</div>", False)]
    return [*page, ("</body></html>", False)]
