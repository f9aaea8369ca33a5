"""Labelled pages for the page model, composed from common layouts.

The pages are made up: filler words in the kinds of markup that sites use.  ``data-state`` says what each
part is, and elements without it are like their parent.
"""

from __future__ import annotations

import random
import re
from collections.abc import Iterator

#: Wrappers of an article, then of everything around it; {} is the inside.
ARTICLES = [
    "<article {}>", "<article {}>", "<article {}>", "<main {}>", "<main {}><article>", "<div class='content' {}>", "<div id='main-content' {}>", "<div class='post-body' {}>",
    "<div class='entry-content' {}>", "<section class='article-body' {}>", "<div class='article' {}>", "<div class='story text' {}>",
    "<td class='content' {}>", "<div role='main' {}>", "<article class='post' {}><div class='entry'>", "<div itemprop='articleBody' {}>", "<div {}>", "<article {}><section>",
]
MENUS = [
    "<nav {}>", "<nav class='navbar' {}>", "<div class='menu' {}>", "<ul id='navigation' {}>", "<ul class='nav' {}>", "<div class='breadcrumb' {}>", "<div class='breadcrumbs' {}>",
    "<div class='pagination' {}>", "<div class='links' {}>", "<div class='tags' {}>", "<div role='navigation' {}>", "<div class='toc' {}>", "<div {}>",
]
ASIDES = [
    "<header {}>", "<header class='site-header' {}>", "<div id='header' {}>", "<div class='masthead' {}>", "<div class='topbar' {}>", "<div role='banner' {}>",
    "<footer {}>", "<footer class='site-footer' {}>", "<div id='footer' {}>", "<div class='copyright' {}>", "<div class='legal' {}>", "<div role='contentinfo' {}>",
    "<aside {}>", "<aside class='sidebar' {}>", "<div class='sidebar' {}>", "<div id='side' {}>", "<div class='widget' {}>", "<div role='complementary' {}>",
    "<div class='ad' {}>", "<div class='ads' {}>", "<div class='advert' {}>", "<div class='advertisement' {}>", "<div id='banner' {}>", "<div class='promo' {}>", "<div class='sponsored' {}>", "<div class='sponsor' {}>",
    "<div class='cookie-notice' {}>", "<div class='cookies' {}>", "<div id='cookie-banner' {}>", "<div class='consent' {}>", "<div class='notice' {}>", "<div class='alert' {}>", "<div role='alert' {}>", "<div class='popup modal' {}>", "<dialog {}>", "<div class='disclaimer' {}>",
    "<form {}>", "<form class='search' {}>", "<div class='search' {}>", "<div class='newsletter' {}>", "<div class='subscribe signup' {}>", "<div class='login' {}>", "<fieldset {}>",
    "<div class='related' {}>", "<section class='recommended' {}>", "<div class='share' {}>", "<div class='social' {}>", "<div class='author-bio' {}>", "<div hidden {}>", "<div style='display:none' {}>",
]
COMMENTS = ["<section class='comments' {}>", "<div id='comments' {}>", "<ol class='comment-list' {}>", "<div class='comment' {}>", "<div class='discussion' {}>", "<div class='replies' {}>", "<div class='responses' {}>", "<div id='disqus' {}>", "<div class='reader-comments' {}>"]


def _closing(opening: str) -> str:
    names = [part.split()[0].rstrip(">") for part in opening.split("<")[1:]]
    return "".join(f"</{name}>" for name in reversed(names))


def labelled_pages(n: int = 1500, seed: int = 3) -> Iterator[str]:
    """``n`` pages with one article each among random other parts."""
    rng = random.Random(seed)

    def words(lo: int, hi: int) -> str:
        return " ".join("x" * rng.randint(1, 9) for _ in range(rng.randint(lo, hi)))

    def wrap(openings: list[str], state: str, inside: str) -> str:
        opening = rng.choice(openings)
        return opening.format(f"data-state='{state}'") + inside + _closing(opening)

    def paragraphs() -> str:
        kinds = ["<p>{}</p>"] * 6 + ["<h2>{}</h2>", "<blockquote><p>{}</p></blockquote>", "<pre>{}</pre>", *["<ul><li>{}</li><li>{}</li></ul>", "<ol><li>{}</li><li>{}</li></ol>"] * 2, "<div>{}</div>", "<figure><figcaption>{}</figcaption></figure>", "<table><tr><td>{}</td><td>{}</td></tr></table>", "<section><h3>{}</h3><p>{}</p></section>"]
        longest = rng.choice([1, 3, 10, 60, 120])
        return "".join(k.format(*(words(1, 12) if k[1] in "hut" else words(1, longest) for _ in range(2))) for k in rng.choices(kinds, k=rng.randint(1, 9)))

    def other() -> str:
        kind = rng.random()
        if kind < 0.35:
            links = "".join(f"<li><a href='/'>{words(1, 3)}</a></li>" for _ in range(rng.randint(2, 9)))
            return wrap(MENUS, "boilerplate", links if rng.random() < 0.5 else f"<ul>{links}</ul>")
        if kind < 0.5:
            title = rng.choice(["", "<h2>{}</h2>", "<h3>{}</h3>"]).format(words(1, 3))
            return wrap(COMMENTS, "boilerplate", title + "".join(rng.choice(["<p>{}</p>", "<div class='comment'><p>{}</p></div>", "<li>{}</li>"]).format(words(2, 60)) for _ in range(rng.randint(1, 4))))
        text = words(1, 40)
        return wrap(ASIDES, "boilerplate", rng.choice([text, text, f"<p>{text}</p>", f"<h3>{words(1, 3)}</h3><p>{text}</p>", f"<h2>{words(1, 3)}</h2><p>{text}</p>", f"<a href='/'>{text}</a>"]))

    for _ in range(n):
        within = "".join(other() for _ in range(rng.choice([0, 0, 0, 1, 2])))
        title = f"<h1>{words(2, 12)}</h1>" if rng.random() < 0.8 else ""
        body = paragraphs()
        if rng.random() < 0.15:
            article = re.sub(r"<(\w+)>", r"<\1 data-state='content'>", title + body)
        else:
            article = wrap(ARTICLES, "content", title + (body + within if rng.random() < 0.7 else within + body))
        banner = f"<header data-state='boilerplate'><h1>{words(1, 4)}</h1></header>" if rng.random() < 0.1 else ""
        parts = [banner, *(other() for _ in range(rng.randint(0, 4))), article, *(other() for _ in range(rng.randint(0, 4)))]
        opening = rng.choice(["", "", "<div id='page'>", "<div class='wrapper'>", "<div class='container'>", "<div>", "<div class='row'><div class='col'>"])
        yield f"<html><body>{opening}{''.join(parts)}{_closing(opening)}</body></html>"
