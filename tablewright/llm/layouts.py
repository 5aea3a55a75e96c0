"""Synthetic labelled pages in common layouts, to keep the extractor from overfitting to one site.

Pages are assembled at random from typical components, using semantic elements, named ``div``
elements or markup with no descriptive names. The text is filler, since the extractor uses text
length and links but not the words themselves. Labels come from how a page was generated rather
than from its element names: articles also contain sections and spans with boilerplate-like names.
"""

from __future__ import annotations

import random

from tablewright.llm.dom_features import AMBIGUOUS_ROLE_WORDS, ROLE_TAGS, ROLE_WORDS

LabelledPage = tuple[str, list[str]]
"""A page's HTML and the blocks of text that make up its article."""

_BOILERPLATE_KINDS = ["advert", "notice", "share"]
_INLINE_CLASSES = "highlight term ref note keyword date price external".split()


def generate_example_pages(num_pages: int, seed: int = 0) -> list[LabelledPage]:
    """Generate ``num_pages`` labelled pages, deterministically for a given seed."""
    return [
        _PageGenerator(random.Random(f"{seed} {index}")).page()
        for index in range(num_pages)
    ]


class _PageGenerator:
    def __init__(self, rng: random.Random):
        self.chance = rng
        self.style = rng.choice(["semantic", "semantic", "named", "named", "plain"])
        self.paragraph_tag = rng.choice(["p", "p", "p", "div"])
        self.blocks: list[str] = []

    def page(self) -> LabelledPage:
        headline = self.words(1, 12)
        columns = [self.article(headline) + self.maybe(0.45, self.comments())]
        columns += [self.maybe(0.5, self.sidebar()), self.maybe(0.3, self.advert())]
        columns[-1] += self.maybe(0.1, self.emphasis(self.words(1, 12)))
        self.chance.shuffle(columns)
        if self.style == "plain" and self.chance.random() < 0.3:
            content = (
                "<table><tr>"
                + "".join(f"<td>{column}</td>" for column in columns)
                + "</table>"
            )
        else:
            content = self.frame("".join(columns))
        top = self.maybe(0.3, self.notice()) + self.maybe(0.6, self.header())
        bottom = self.maybe(0.3, self.form()) + self.maybe(0.9, self.footer())
        body = (
            top
            + self.maybe(0.7, self.menu())
            + content
            + bottom
            + self.maybe(0.2, self.notice())
        )
        title = self.chance.choice(
            [headline, f"{headline} | {self.words(1, 2)}", self.words(1, 4)]
        )
        return f"<title>{title}</title><body>{self.frame(body)}</body>", self.blocks

    def words(self, min_words: int, max_words: int) -> str:
        count = round(min_words * (max_words / min_words) ** self.chance.random())
        return " ".join(f"{self.chance.getrandbits(20):x}" for _ in range(count))

    def maybe(self, probability: float, html: str) -> str:
        return html if self.chance.random() < probability else ""

    def part(self, role: str, html: str) -> str:
        if self.style == "semantic" and role in ROLE_TAGS or role == "form":
            tag = self.chance.choice(ROLE_TAGS[role])
            return f"<{tag}>{html}</{tag}>"
        tag = self.chance.choice(["div", "div", "div", "section"])
        if self.style == "plain":
            return f"<{tag}>{html}</{tag}>"
        name = self.chance.choice(["", "", "", "site-", "main-", "post-"])
        name += self.chance.choice(ROLE_WORDS[role].split())
        return f'<{tag} {self.chance.choice(["class", "id"])}="{name}">{html}</{tag}>'

    def frame(self, html: str) -> str:
        for _ in range(self.chance.choice([0, 0, 1, 1, 2])):
            css_class = self.chance.choice(
                ["page", "wrap", "row", "main", "content", "has-sidebar", ""]
            )
            tag = "main" if css_class == "main" and self.style == "semantic" else "div"
            html = (
                f'<{tag} class="{css_class * (self.style != "plain")}">{html}</{tag}>'
            )
        return html

    def span(self, name: str, text: str) -> str:
        tag = self.chance.choice(["span", "span", "ins", "em", "a"])
        variants = [f'<{tag} class="{name}">{text}</{tag}>'] * 4 + [
            f"<my-{name}>{text}</my-{name}>"
        ]
        return self.chance.choice(variants)

    def emphasis(self, text: str) -> str:
        """Wrap text in an inline element whose name (even 'comment') does not affect its label."""
        role = self.chance.choice(
            [role for role in ROLE_WORDS if role not in _BOILERPLATE_KINDS]
        )
        names = self.chance.choice([_INLINE_CLASSES, ROLE_WORDS[role].split()])
        return (
            text
            if self.style == "plain"
            else self.span(self.chance.choice(names), text)
        )

    def intruder(self) -> str:
        """Generate an inline boilerplate element, such as an advert or hidden text."""
        role = self.chance.choice([*_BOILERPLATE_KINDS, "advert", None])
        text = self.words(1, 15)
        if role is None or self.style == "plain":
            return f'<span style="display: none">{text}</span>'
        return self.span(self.chance.choice(ROLE_WORDS[role].split()), text)

    def links(self, max_words: int) -> str:
        count = self.chance.randint(2, 8)
        links = [f'<a href="/">{self.words(1, max_words)}</a>' for _ in range(count)]
        links = (
            list(map(self.emphasis, links)) if self.chance.random() < 0.15 else links
        )
        list_html = "<ul>" + "".join(f"<li>{link}</li>" for link in links) + "</ul>"
        return self.chance.choice([list_html, list_html, " | ".join(links)])

    def blurb(self, max_words: int) -> str:
        text = self.words(2, max_words) + self.maybe(
            0.3, f' <a href="/">{self.words(1, 3)}</a>'
        )
        text += self.maybe(0.15, f" {self.emphasis(self.words(1, 20))}")
        return self.chance.choice([text, f"<p>{text}</p>"])

    def menu(self) -> str:
        return self.part("menu", self.links(2))

    def header(self) -> str:
        site_name = self.words(1, 3)
        brand = self.chance.choice(
            [
                f'<h1><a href="/">{site_name}</a></h1>',
                f"<h1>{site_name}</h1>",
                site_name,
            ]
        )
        tagline = self.maybe(0.4, self.blurb(12))
        return self.part("header", brand + tagline + self.maybe(0.5, self.menu()))

    def footer(self) -> str:
        return self.part("footer", self.maybe(0.5, self.links(3)) + self.blurb(40))

    def sidebar(self) -> str:
        stories = "".join(
            self.part("article", f"<h2>{self.words(1, 8)}</h2>{self.blurb(300)}")
            for _ in range(self.chance.randint(1, 3) * (self.style != "plain"))
        )
        teasers = self.chance.choice([self.links(9), self.blurb(300), stories])
        teasers += self.maybe(0.3, self.links(9))
        return self.part(
            "sidebar", self.maybe(0.6, f"<h3>{self.words(1, 3)}</h3>") + teasers
        )

    def advert(self) -> str:
        return self.part("advert", self.blurb(100))

    def notice(self) -> str:
        return self.part(
            "notice", self.blurb(60) + self.maybe(0.5, "<button>OK</button>")
        )

    def form(self) -> str:
        fields = f"<label>{self.words(1, 3)}</label><input><button>{self.words(1, 2)}</button>"
        call_to_action = self.maybe(0.7, self.blurb(60))
        return self.part(
            "form", call_to_action + self.chance.choice([fields, "<input>"])
        )

    def comments(self) -> str:
        tag = self.chance.choice(
            ["div", "li", "article" if self.style == "semantic" else "div"]
        )
        class_attr = self.maybe(0.6 * (self.style != "plain"), ' class="comment"')
        entries = [
            (
                f'<{tag}{class_attr}><a href="/">{self.words(1, 2)}</a> {self.blurb(150)}</{tag}>'
                if self.style == "plain" or self.chance.random() < 0.5
                else f"<{tag}{class_attr}>{self.blurb(150)}</{tag}>"
            )
            for _ in range(self.chance.randint(1, 6))
        ]
        heading = self.maybe(0.6, f"<h3>{self.words(1, 3)}</h3>")
        return self.part(
            "comments", heading + "".join(entries) + self.maybe(0.4, self.form())
        )

    def block(self, tag: str, max_words: int) -> str:
        """Generate an article block, sometimes with a link, emphasis or inline boilerplate."""
        prefix = self.words(1, max_words)
        link_text = self.maybe(0.25, self.words(1, 6))
        emphasized = self.maybe(0.2, self.words(1, 20))
        suffix = self.maybe(0.15, self.words(1, 6))
        self.blocks.append(
            " ".join(filter(None, [prefix, emphasized, suffix, link_text]))
        )
        prefix = self.maybe(0.08, self.emphasis(prefix)) or prefix
        middle = f"{emphasized and self.emphasis(emphasized)} {self.maybe(0.08, self.intruder())} {suffix}"
        return f'<{tag}>{prefix} {middle} <a href="/">{link_text}</a></{tag}>'

    def section(self) -> str:
        """Generate an article section whose id is its topic, which may look like boilerplate."""
        word = self.chance.choice(sorted(AMBIGUOUS_ROLE_WORDS))
        topic = self.chance.choice([word, word, f"{word} matters", "results"])
        title = self.chance.choice([topic, topic, self.words(1, 8), ""])
        if self.chance.random() < 0.2:
            title = topic = (
                f"about {self.chance.choice(' '.join(ROLE_WORDS.values()).split())}"
            )
        self.blocks += [title] if title else []
        id_attr = f' id="{"-".join(topic.split())}"'
        heading_tag = self.chance.choice(["h2", "h2", "h3"])
        paragraphs = "".join(
            self.block("p", 300) for _ in range(self.chance.randint(1, 3))
        )
        if title and self.chance.random() < 0.35:
            return f"<{heading_tag}{id_attr}>{title}</{heading_tag}>{paragraphs}"
        tag = self.chance.choice(["section", "section", "div" if title else "section"])
        return f"<{tag}{id_attr}>{title and f'<{heading_tag}>{title}</{heading_tag}>'}{paragraphs}</{tag}>"

    def passage(self) -> str:
        kind = self.chance.randrange(28)
        count = self.chance.randint(2, 4)
        if kind >= 24:
            return self.section()
        if kind < 2:
            items = "".join(self.block("li", 20) for _ in range(count))
            return f"<ul>{items}</ul>" if kind else f"<ol>{items}</ol>"
        if kind == 2:
            cell_tags = ["th", *["td"] * count]
            rows = (
                f"<tr>{self.block(tag, 4)}{self.block(tag, 8)}</tr>"
                for tag in cell_tags
            )
            return f"<table>{''.join(rows)}</table>"
        if kind == 3:
            return f"<section>{self.block('h2', 8)}{self.block('p', 200)}</section>"
        if kind == 4:
            return f"<figure><img>{self.block('figcaption', 20)}</figure>"
        if kind == 5:
            return f"<dl>{self.block('dt', 4)}{self.block('dd', 30)}</dl>"
        if kind < 10:
            return self.block(
                self.chance.choice(["h2", "h3", "h4", "blockquote", "pre"]), 20
            )
        return self.block(self.paragraph_tag, 400)

    def interruption(self) -> str:
        if self.style == "plain":
            return self.chance.choice([self.form(), self.menu()])
        role = self.chance.choice(_BOILERPLATE_KINDS)
        paragraph = f'<p class="{self.chance.choice(ROLE_WORDS[role].split())}">{self.words(2, 40)}</p>'
        candidates = [
            self.advert(),
            self.notice(),
            self.sidebar(),
            self.form(),
            self.menu(),
        ]
        candidates += [paragraph, self.intruder(), self.part("share", self.links(2))]
        return self.chance.choice(candidates)

    def body(self) -> str:
        passages = self.block(self.paragraph_tag, 400) + "".join(
            self.maybe(0.2, self.interruption()) + self.passage()
            for _ in range(self.chance.choice([0, 1, 2, 4, 8]))
        )
        css_class = self.chance.choice(ROLE_WORDS["article"].split()) * (
            self.style != "plain"
        )
        return (
            f'<div class="{css_class}">{passages}</div>'
            if self.chance.random() < 0.3
            else passages
        )

    def article(self, headline: str) -> str:
        tag = self.chance.choice(["h1", "h1", "h1", "h2"])
        heading = self.maybe(0.9, f"<{tag}>{headline}</{tag}>")
        if heading:
            self.blocks.append(headline)
            heading = (
                self.part("header", heading) if self.chance.random() < 0.2 else heading
            )
        body = self.body()
        if self.chance.random() < 0.15:
            body += self.interruption() + self.body()
        if self.style != "plain":
            body += self.maybe(0.15, self.footer()) + self.maybe(0.15, self.comments())
        return self.part("article", heading + body)
