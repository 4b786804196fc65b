"""Augment the block labeller's training data with new layouts by rendering sampled text in random page templates.

Pages with named regions can be labelled from their markup, but the labeller is needed most for pages without them.
Each template therefore uses semantic tags, descriptive class names only, or opaque names. With opaque names, a region
can be identified only by its structure, links and wording.
"""

from __future__ import annotations

import html
import random
from collections.abc import Sequence

from strayflow.llm.block_features import REGION_NAMES

_SEMANTIC_TAGS = {
    "article": "article",
    "header": "header",
    "menu": "nav",
    "sidebar": "aside",
}
_SEMANTIC_TAGS |= {"form": "form", "footer": "footer"}
_NEUTRAL_NAMES = (
    "wrapper container page row col inner box block site layout text body".split()
)
# Common boilerplate phrases found outside articles.
_STOCK_PHRASES = {
    "notice": [
        "We use cookies to improve your experience.",
        "By continuing you accept our privacy policy.",
    ],
    "advert": ["Advertisement", "Sponsored", "Buy now and save"],
    "form": ["Subscribe to our newsletter", "Your email address", "Log in or sign up"],
    "comments": ["Comments", "Leave a reply", "3 responses"],
    "sidebar": ["Related articles", "Most read", "Share this"],
    "footer": ["©", "Copyright. All rights reserved.", "Terms · Privacy · Contact"],
}


class SyntheticPage:
    """A random page built around ``article``. ``markup`` holds the HTML and ``labels`` flags main-content blocks."""

    def __init__(
        self, article: Sequence[str], filler: Sequence[str], rng: random.Random
    ) -> None:
        self._draw, self._filler = rng, filler
        self._style = rng.choice(["semantic", "named", "opaque"])
        self._paragraph = rng.choices(["p", "div", "br"], [8, 1, 1])[0]
        self._in_tables = self._style != "semantic" and self._chance(0.15)
        self.labels: list[bool] = []

        headline = self._words(2, 12)
        preamble = self._regions(
            header=0.5, menu=0.8, notice=0.35, advert=0.4, sidebar=0.2, form=0.1
        )
        content = self._article(headline, article) + self._regions(
            comments=0.5, sidebar=0.5, advert=0.25, form=0.25
        )
        if self._chance(0.5):
            tag = "main" if self._style == "semantic" else "div"
            content = self._box(content, "article" if self._chance(0.4) else None, tag)
        body = (
            preamble
            + content
            + self._regions(footer=0.85, notice=0.15, sidebar=0.15, menu=0.1)
        )
        body = f"<table><tr>{body}</table>" if self._in_tables else body
        title = html.escape(headline if self._chance(0.7) else self._words(1, 5))
        self.markup = f"<html><title>{title}</title><body>{self._box(body) if self._chance(0.3) else body}"

    def _chance(self, probability: float) -> bool:
        return self._draw.random() < probability

    def _times(self, min_count: int, max_count: int) -> range:
        return range(self._draw.randint(min_count, max_count))

    def _words(self, min_words: int, max_words: int) -> str:
        return " ".join(
            self._draw.choice(self._filler).split()[
                : self._draw.randint(min_words, max_words)
            ]
        )

    def _leaf(
        self, tag: str, text: str, main: bool = False, linked: float = 0.0
    ) -> str:
        self.labels.append(main)
        link_end = round(len(text) * linked)
        content = f'<a href="/">{html.escape(text[:link_end])}</a>{html.escape(text[link_end:])}'
        return f"{content}<br>" if tag == "br" else f"<{tag}>{content}</{tag}>"

    def _box(
        self, inner_html: str, region: str | None = None, tag: str | None = None
    ) -> str:
        if (
            self._style == "semantic"
            and region in _SEMANTIC_TAGS
            and not tag
            and self._chance(0.85)
        ):
            return f"<{_SEMANTIC_TAGS[region]}>{inner_html}</{_SEMANTIC_TAGS[region]}>"
        classes = [
            self._draw.choice(
                [*_NEUTRAL_NAMES, "".join(self._draw.choices("bcfgkqxz", k=4))]
            )
        ] * self._chance(0.5)
        if region and self._style != "opaque" and self._chance(0.93):
            classes.append(self._draw.choice(REGION_NAMES[region]))
        if self._in_tables and not tag and self._chance(0.7):
            cell = f'{"<tr>" * self._chance(0.6)}<td class="{" ".join(classes)}">{inner_html}</td>'
            return (
                cell
                if self._style == "opaque" and self._chance(0.6)
                else f"<table>{cell}</table>"
            )
        tag = tag or ("section" if self._chance(0.2) else "div")
        return f'<{tag} class="{" ".join(classes)}">{inner_html}</{tag}>'

    def _list(self, items: range, max_words: int, main: bool = False) -> str:
        list_tag, item_tag = self._draw.choice(
            [("ul", "li"), ("ul", "li"), ("ol", "li"), ("table", "td"), ("dl", "dd")]
        )
        items_html = "".join(
            self._leaf(item_tag, self._words(1, max_words), main, linked=not main)
            for _ in items
        )
        return (
            f"<table><tr>{items_html}</table>"
            if list_tag == "table"
            else f"<{list_tag}>{items_html}</{list_tag}>"
        )

    def _article(self, headline: str, blocks: Sequence[str]) -> str:
        heading = (
            self._leaf("h1" if self._chance(0.85) else "h2", headline, main=True)
            if self._chance(0.9)
            else ""
        )
        body = ""
        for text in blocks:
            if self._chance(0.1):
                body += self._leaf(
                    self._draw.choice(["h2", "h3", "h4"]), self._words(1, 8), main=True
                )
            tag = (
                self._draw.choice(["blockquote", "pre", "figcaption"])
                if self._chance(0.06)
                else self._paragraph
            )
            leaf = self._leaf(
                tag,
                text,
                main=True,
                linked=self._draw.random() ** 3 if self._chance(0.15) else 0,
            )
            wrapper_tag = self._draw.choice(["blockquote", "section", "figure"])
            body += (
                f"<{wrapper_tag}>{leaf}</{wrapper_tag}>" if self._chance(0.05) else leaf
            )
            if self._chance(0.07):
                body += self._list(self._times(2, 5), 14, main=True)
            if self._style != "opaque":
                body += self._regions(advert=0.04, sidebar=0.02, form=0.01, notice=0.01)
        body = self._box(body, "article") if self._chance(0.3) else body
        if self._style != "opaque":
            body += self._regions(comments=0.15, footer=0.1, sidebar=0.1, menu=0.05)
        if self._style == "semantic" and self._chance(0.4):
            return f"<article><header>{heading}</header>{body}</article>"
        if not self._in_tables and self._chance(0.15):
            return heading + body
        return self._box(
            (self._box(heading, "article") if self._chance(0.15) else heading) + body,
            "article",
        )

    def _regions(self, **probabilities: float) -> str:
        selected = [
            region
            for region, probability in probabilities.items()
            if self._chance(probability)
        ]
        if self._chance(0.3):
            self._draw.shuffle(selected)
        return "".join(
            self._box(self._content_of(region), region) for region in selected
        )

    def _content_of(self, region: str) -> str:
        def sample_phrase(max_words: int) -> str:
            boilerplate = [
                self._draw.choice(_STOCK_PHRASES.get(region, ["Home"]))
            ] * self._chance(0.5)
            return " ".join([*boilerplate, self._words(1, max_words)])

        if region in ("notice", "advert", "footer", "header", "menu") and self._chance(
            0.4
        ):
            return self._leaf(
                "span",
                sample_phrase(25),
                linked=0.9 if region == "menu" or self._chance(0.2) else 0,
            )
        if region == "menu":
            return self._list(self._times(3, 8), 2)
        heading_tags = (
            ["h1", "div", "p"] if region == "header" else ["h2", "h3", "h4", "p", "div"]
        )
        content = (
            self._leaf(self._draw.choice(heading_tags), sample_phrase(4))
            if self._chance(0.6)
            else ""
        )
        if region == "comments":
            has_author = self._chance(0.6)
            has_wrapper = self._chance(0.8)
            tag = self._draw.choice(["div", "div", "li", "article"])
            for _ in self._times(1, 5):
                author = (
                    self._leaf("div", self._words(1, 4), linked=self._draw.random())
                    if has_author
                    else ""
                )
                comment = author + self._leaf("p", self._words(4, 120))
                content += (
                    self._box(comment, region if self._chance(0.6) else None, tag)
                    if has_wrapper
                    else comment
                )
            return content
        content += "".join(
            self._leaf("p", sample_phrase(70 if region == "sidebar" else 30))
            for _ in self._times(0, 2)
        )
        if region in ("form", "notice"):
            return content + self._leaf("button", self._words(1, 2))
        return content + (self._list(self._times(1, 6), 8) if self._chance(0.7) else "")
