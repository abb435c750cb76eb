"""Labelled pages from which the main-text model learns.

The pages are made up: each puts together an article in one of several usual
frames and the parts that sites place around and inside it. Elements of the
article carry the attribute ``data-main``.
"""

from __future__ import annotations

import random

WORDS = "the river town old light market people after season water small house road winter morning field story first".split()

# What frames the article: site headers and page layouts differ in their elements and class names.
FRAMES = [
    "<article data-main>{}</article>",
    "<main data-main><article data-main>{}</article></main>",
    "<main data-main>{}</main>",
    '<div class="content" data-main>{}</div>',
    '<div id="main-content" data-main><div class="post-body" data-main>{}</div></div>',
    '<div class="wrapper"><div class="entry-content" data-main>{}</div></div>',
    '<section class="story" data-main>{}</section>',
    '<table><tr><td class="article-text" data-main>{}</td></tr></table>',
]

# Elements of an article; {} is a passage, [] a few words.
ARTICLE = [
    "<p data-main>{}</p>",
    "<p data-main>{}</p>",
    "<p data-main>{}</p>",
    "<p data-main>[].</p>",
    "<p data-main>{} <a href=x>[]</a> {}</p>",
    "<h2 data-main>[]</h2>",
    "<ul data-main><li data-main>[]</li><li data-main>{}</li></ul>",
    "<ol data-main><li data-main>{}</li></ol>",
    "<blockquote data-main><p data-main>{}</p></blockquote>",
    "<pre data-main>[]</pre>",
    "<figure data-main><figcaption data-main>[]</figcaption></figure>",
    "<table data-main><tr data-main><td data-main>[]</td><td data-main>[]</td></tr></table>",
    "<div data-main>{}</div>",
    "<section data-main><h3 data-main>[]</h3><p data-main>{}</p></section>",
]

# Everything else on a page: menus, notices, adverts, forms, comments.
LINKS = "<ul><li><a href=x>[]</a></li><li><a href=x>[]</a></li><li><a href=x>[]</a></li></ul>"
OTHERS = [
    f"<nav>{LINKS}</nav>",
    f'<div class="menu">{LINKS}</div>',
    f'<div id="navigation">{LINKS}</div>',
    '<div class="breadcrumb breadcrumbs"><a href=x>[]</a> / <a href=x>[]</a></div>',
    "<header><h1>[]</h1><p>[]</p></header>",
    '<div id="header" class="site-header page-header top"><p>[]</p></div>',
    "<footer>[]. {}</footer>",
    "<footer><p>{}</p><p>[]</p></footer>",
    '<div class="footer copyright"><p>{}</p></div>',
    "<aside><h3>[]</h3><p>{}</p></aside>",
    f'<div class="sidebar widget">{LINKS}<p>{{}}</p></div>',
    '<div class="ad">{}</div>',
    '<div class="ad ads">[]</div>',
    '<div class="advert advertisement"><p>{}</p></div>',
    '<div class="sponsored promo banner"><p>{}</p></div>',
    '<div class="cookie-notice consent"><p>{}</p></div>',
    '<div class="notice alert"><p>{}</p></div>',
    '<div role="dialog" class="popup modal overlay"><p>{}</p></div>',
    "<form><label>[]</label><p>{}</p></form>",
    '<div class="newsletter subscribe signup"><p>{}</p></div>',
    '<div class="search login"><p>[]</p></div>',
    '<div class="comments"><h3>[]</h3><div class="comment"><p>{}</p></div><div class="comment"><p>{} {}</p></div></div>',
    '<section id="comments"><ol class="comment-list"><li class="comment"><p>{}</p></li></ol></section>',
    '<section class="comments"><h2>[]</h2><p>{}</p><p>{}</p></section>',
    '<section class="comments"><ul><li><p>{}</p></li><li>{}</li></ul></section>',
    '<div class="reader-comments discussion replies"><article class="comment reply"><p>{}</p></article></div>',
    f'<div class="related recommended more">{LINKS}</div>',
    '<div class="share social"><a href=x>[]</a> <a href=x>[]</a></div>',
    '<div class="pagination pager tags"><a href=x>[]</a></div>',
]


def labelled_pages(number: int = 160, seed: int = 3) -> list[str]:
    """``number`` pages with their articles marked."""
    rng = random.Random(seed)
    few = lambda: " ".join(rng.choices(WORDS, k=rng.randint(1, 5))).capitalize()
    passage = lambda: " ".join(f"{' '.join(rng.choices(WORDS, k=rng.randint(3, 16))).capitalize()}." for _ in range(rng.randint(1, 6)))

    def filled(part: str) -> str:
        while "{}" in part:
            part = part.replace("{}", passage(), 1)
        while "[]" in part:
            part = part.replace("[]", few(), 1)
        return part

    pages = []
    for i in range(number):
        inner = ["<h1 data-main>[]</h1>"] * (i % 4 > 0) + rng.choices(ARTICLE, k=rng.randint(1, 7))
        if i % 3 == 0:
            inner.insert(rng.randint(1, len(inner)), rng.choice(OTHERS))
        if i % 5 == 0:
            inner.append(rng.choice([part for part in OTHERS if "comment" in part]))
        around = rng.sample(OTHERS, k=rng.randint(2, 7))
        around.insert(rng.randint(0, len(around)), FRAMES[i % len(FRAMES)].replace("{}", "".join(inner)))
        pages.append(f"<html><body>{''.join(map(filled, around))}</body></html>")
    return pages
