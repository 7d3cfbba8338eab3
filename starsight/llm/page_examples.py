"""Labelled starter pages for the main-text extractor.

Teams with pages whose main text is known train on those. This set shows, with a fixed
seed, how sites build pages: an article in one of several containers, and around and inside
it menus, headers, sidebars, notices, adverts, forms, comments and footers. Words are random.
"""

from __future__ import annotations

import random

from pyspark.sql import DataFrame, SparkSession

SYLLABLES = "an be ci do en fi ga ho in ja ko li mo ne or pa qui re sa ti un ve wi xe yo za é ü ñ ß".split()
CONTAINERS = ["<article>", "<main>", '<div class="content">', '<div id="main-content">', '<div class="post entry">', '<main><article class="story">', '<div class="article-body">', "<article><section>"]
BESIDE = {
    "nav": ["<nav>", '<div class="menu">', '<ul class="navigation">', '<div id="navbar">', '<div class="breadcrumb">'],
    "header": ["<header>", '<div class="header">', '<div id="masthead">'],
    "aside": ["<aside>", '<div class="sidebar">', '<div class="related">', '<div class="widget">', '<section class="recommended">'],
    "ad": ['<div class="ad">', '<div class="advert">', '<div class="ads banner">', '<div class="sponsored">', '<aside class="promo">', '<div id="advertisement">'],
    "notice": ['<div class="cookie-notice">', '<div class="notice">', '<div role="alert">', '<div class="consent banner">', '<div class="popup">'],
    "form": ["<form>", '<form class="newsletter">', '<div class="subscribe"><form>', '<form class="search">', "<form><fieldset>"],
    "comments": ['<div class="comments">', '<section id="comments">', '<div class="comment reply">', '<ol class="commentlist">'],
    "footer": ["<footer>", '<div class="footer">', '<div id="footer" class="copyright">'],
}


class _Page:
    def __init__(self, rng: random.Random):
        self.rng, self.html, self.main = rng, [], []

    def words(self, low: int, high: int) -> str:
        return " ".join("".join(self.rng.choices(SYLLABLES, k=self.rng.randint(1, 4))) for _ in range(self.rng.randint(low, high)))

    def sentence(self, low: int, high: int) -> str:
        return self.words(low, high).capitalize() + self.rng.choice([".", ".", ".", "", "?", ":"])

    @staticmethod
    def closing(opening: str) -> str:
        return "".join(f"</{part.split()[0].strip('>')}>" for part in opening.split("<")[:0:-1])

    def beside(self, kind: str) -> None:
        opening = self.rng.choice(BESIDE[kind])
        self.html.append(opening)
        if kind == "nav" or (kind in ("aside", "header", "footer") and self.rng.random() < 0.5):
            links = (f'<li><a href="/{n}">{self.words(1, 3)}</a></li>' for n in range(self.rng.randint(1, 7)))
            self.html.append(f"<ul>{''.join(links)}</ul>")
        if kind != "nav":
            sign = self.rng.choice(["&copy; ", "&copy; www.example.com &middot; ", "", ""]) if kind == "footer" else ""
            for _ in range(self.rng.randint(1, 3 if kind != "comments" else 5)):
                text = sign + self.sentence(2, 30)
                self.html.append(text if self.rng.random() < 0.5 else f"<p>{text}</p>")
        self.html.append(self.closing(opening))

    def article(self) -> None:
        opening = self.rng.choice(CONTAINERS)
        self.html.append(opening)
        for n in range(self.rng.randint(1, 14)):
            tag = "h1" if n == 0 and self.rng.random() < 0.8 else self.rng.choice(["p"] * 9 + ["h2", "li", "blockquote", "pre", "td", "figcaption"])
            text = self.sentence(1, 12) if tag[0] == "h" else self.sentence(1, 70)
            self.main.append(" ".join(text.split()))
            self.html.append(f"<{tag}>{text}" + ("" if tag == "p" and self.rng.random() < 0.3 else f"</{tag}>"))
            if n and self.rng.random() < 0.06:
                self.beside(self.rng.choice(["ad", "aside", "form", "notice"]))
        self.html.append(self.closing(opening))


def starter_pages(spark: SparkSession, size: int = 400, seed: int = 5) -> DataFrame:
    """Pages (html) with their main text (main): one line for each block."""
    rng, rows = random.Random(seed), []
    for _ in range(size):
        page = _Page(rng)
        for kind in rng.sample(["nav", "header", "notice", "ad", "form"], rng.randint(0, 4)):
            page.beside(kind)
        page.article()
        for kind in rng.sample(["comments", "aside", "ad", "form", "nav"], rng.randint(0, 3)):
            page.beside(kind)
        if rng.random() < 0.9:
            page.beside("footer")
        rows.append(("<html><body>" + "".join(page.html) + "</body></html>", "\n".join(page.main)))
    return spark.createDataFrame(rows, "html string, main string")
