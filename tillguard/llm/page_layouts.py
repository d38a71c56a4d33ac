"""Generate synthetic labelled pages in common web layouts, for training without hand-labelled data.

Each page surrounds an article with menus, notices, adverts, sidebars, forms and comments. Sections are marked with
semantic tags, with class names, or not at all. The text is random filler, as no feature depends on its words.
"""

from __future__ import annotations

from collections.abc import Callable
from random import Random

from tillguard.llm.html_features import LANDMARK_TAGS, LANDMARK_WORDS

# For each page style, the probabilities that a section gets a semantic tag and a descriptive class name.
STYLES = (
    (1.0, 0.9),
    (1.0, 0.4),
    (0.5, 0.8),
    (0.0, 1.0),
    (0.0, 0.6),
    (0.0, 0.0),
    (0.0, 0.0),
)

_TAGS = {kind: tag for tag, kind in reversed(LANDMARK_TAGS.items())}


def labelled_page(seed: int) -> tuple[str, str]:
    """Generate a page and return its HTML and main text. Deterministic for a given seed."""
    generator = _PageGenerator(Random(seed))
    return generator.page(), "\n".join(generator.main_blocks)


class _PageGenerator:
    def __init__(self, rng: Random):
        self._random = rng
        self._tagging, self._naming = rng.choice(STYLES)
        # Documentation sites and blogs often make every heading a permalink.
        self._links_headings = self._chance(0.25)
        self.main_blocks: list[str] = []

    def page(self) -> str:
        main_column = self._some(0.15, self._crumbs, self._advert) + self._article()
        main_column += self._some(
            0.35, self._related, self._advert, self._comments, self._form
        )
        main_column += self._some(0.1, self._teasers)
        if self._chance(0.5):
            main_column = self._part("main", main_column)
        columns = [main_column, self._some(0.6, self._sidebar)]
        self._random.shuffle(columns)
        if self._chance(0.05 if self._tagging else 0.2):
            rows = [self._words(1, 4), self._links(2)], columns, [self._small_print()]
            return (
                "<table>"
                + "".join("<tr><td>" + "<td>".join(cells) for cells in rows)
                + "</table>"
            )
        middle = (
            f"<div>{''.join(columns)}</div>" if self._chance(0.4) else "".join(columns)
        )
        top = (
            self._some(0.3, self._notice)
            + self._some(0.7, self._header, self._menu)
            + self._some(0.3, self._advert)
        )
        body = (
            top
            + middle
            + self._some(0.9, self._footer)
            + self._some(0.15, self._notice)
        )
        return f"<html><body>{f'<div>{body}</div>' if self._chance(0.3) else body}</body></html>"

    def _article(self) -> str:
        headline = self._kept(
            self._random.choice(["h1"] * 5 + ["h2"]),
            self._words(2, 12),
            self._links_headings,
        )
        if self._chance(0.2):
            headline = self._part("header", headline + self._some(0.5, self._byline))
        paragraph_tag = "div" if self._chance(0.12) else "p"
        passages = [
            self._passage(paragraph_tag)
            for _ in range(self._random.choice([1, 1, 1, 2, 3]))
        ]
        if self._chance(0.2):
            passages = [f"<section>{passage}</section>" for passage in passages]
        body = "".join(
            text + self._some(0.15, self._advert, self._related, self._inset)
            for text in passages
        )
        if self._chance(0.3):
            body = self._part("article", body, tag="div")
        article = headline + body + self._some(0.15, self._inset, self._comments)
        return (
            self._part(self._random.choice(["article"] * 4 + ["main"]), article)
            if self._chance(0.9)
            else article
        )

    def _passage(self, paragraph_tag: str) -> str:
        parts = []
        for _ in range(self._random.randint(1, 7)):
            # Phrases typical of boilerplate also occur in article text.
            prefix = "They wrote: " if self._chance(0.08) else ""
            parts.append(self._some(0.15, self._subheading))
            parts.append(
                self._kept(
                    paragraph_tag,
                    prefix + self._prose(self._random.choice([6, 30, 60, 140])),
                )
            )
            parts.append(
                self._some(
                    0.06, self._list, self._table, self._quotation, self._illustration
                )
            )
            parts.append(
                self._some(0.03, self._callout, self._references)
                + self._some(0.1, self._points)
            )
        return "".join(parts)

    def _subheading(self) -> str:
        return self._kept(
            self._random.choice(["h2", "h3", "h4"]),
            self._words(1, 7),
            self._links_headings,
        )

    def _callout(self) -> str:
        return f"<div>{self._kept('p', self._words(1, 2))}{self._kept('p', self._prose(40))}</div>"

    def _references(self) -> str:
        """Generate links that count as main text because article paragraphs introduce and follow them."""
        intro = self._kept("p", self._words(3, 20) + ":")
        template, item_tag = self._random.choice(
            [("<ul>{}</ul>", "li"), ("{}", "p"), ("{}", "div")]
        )
        links = "".join(
            self._kept(item_tag, self._words(1, 6), linked=True)
            for _ in range(self._random.randint(1, 4))
        )
        return intro + template.format(links) + self._kept("p", self._prose(60))

    def _list(self) -> str:
        list_tag, item_tags = self._random.choice(
            [("ul", ["li"]), ("ol", ["li"]), ("dl", ["dt", "dd"])]
        )
        items = (
            self._kept(tag, self._words(1, 14))
            for tag in item_tags * self._random.randint(2, 5)
        )
        return f"<{list_tag}>{''.join(items)}</{list_tag}>"

    def _points(self) -> str:
        """Generate a list of sentences whose items may be wrapped in paragraphs or contain nested lists."""
        list_tag = self._random.choice(["ul", "ol"])
        is_loose = self._chance(0.5)
        items = []
        for _ in range(self._random.randint(1, 6)):
            text = self._prose(self._random.choice([6, 20, 50]))
            item = (
                f"<li>{self._kept('p', text)}"
                if is_loose
                else self._kept("li", text).removesuffix("</li>")
            )
            items.append(f"{item}{self._some(0.1, self._points)}</li>")
        return f"<{list_tag}>{''.join(items)}</{list_tag}>"

    def _table(self) -> str:
        rows = (
            "".join(self._kept(cell_tag, self._words(1, 4)) for _ in range(2))
            for cell_tag in ("th", "td", "td")
        )
        return "<table>" + "".join(f"<tr>{row}</tr>" for row in rows) + "</table>"

    def _quotation(self) -> str:
        if self._chance(0.4):
            return f"<blockquote>{self._kept('p', self._prose(40))}</blockquote>"
        return self._kept(
            self._random.choice(["blockquote", "pre"]), self._words(3, 40)
        )

    def _illustration(self) -> str:
        return f'<figure><img src="picture.png">{self._kept("figcaption", self._words(3, 14))}</figure>'

    def _byline(self) -> str:
        return self._part("extras", f"By {self._link(2)} {self._words(1, 3)}")

    def _inset(self) -> str:
        """Generate a boilerplate box inside the article, distinguishable from the main text only by its markup."""
        kind = self._random.choice(
            ["sidebar", "footer", "form", "extras", "notice", "menu"]
        )
        inset = self._part(
            kind, self._random.choice(["<p>{}</p>", "{}"]).format(self._prose(50))
        )
        return "" if inset.startswith("<div>") else inset

    def _header(self) -> str:
        title_template = self._random.choice(["<h1>{}</h1>", "<div>{}</div>", "{}"])
        site_name = self._link(3) if self._chance(0.6) else self._words(1, 3)
        tagline_and_menu = self._some(
            0.4, lambda: f"<p>{self._prose(9)}</p>", self._menu
        )
        return self._part("header", title_template.format(site_name) + tagline_and_menu)

    def _menu(self) -> str:
        return self._part("menu", self._links(2))

    def _crumbs(self) -> str:
        return self._part(
            "menu", f"{self._link(2)} &gt; {self._link(2)} &gt; {self._words(1, 3)}"
        )

    def _notice(self) -> str:
        prefix = "We use cookies. " if self._chance(0.6) else ""
        text = prefix + self._prose(35) + self._some(0.5, lambda: " " + self._link(2))
        return self._part("notice", f"<p>{text}</p>" if self._chance(0.5) else text)

    def _advert(self) -> str:
        template = self._part("advert", self._random.choice(["{}", "<p>{}</p>"]))
        ad_text = (
            self._link(9) if self._chance(0.7) else f"Sponsored: {self._prose(14)}"
        )
        return template.format(
            ad_text
            if template.startswith("<div>") or self._chance(0.3)
            else self._prose(45)
        )

    def _related(self) -> str:
        return self._part("extras", self._some(0.7, self._title) + self._links(9))

    def _teasers(self) -> str:
        cards = (
            self._part("article", f"<h3>{self._link(8)}</h3><p>{self._prose(18)}</p>")
            for _ in range(2)
        )
        return f"<div>{''.join(cards)}</div>"

    def _sidebar(self) -> str:
        widgets = (
            self._links(7) if self._chance(0.6) else f"<p>{self._prose(50)}</p>"
            for _ in range(3)
        )
        template = self._random.choice(["<div>{}</div>", "{}"])
        return self._part(
            "sidebar",
            "".join(
                template.format(self._title() + text)
                for text in widgets
                if self._chance(0.7)
            ),
        )

    def _form(self) -> str:
        fields = f'<label>{self._words(1, 3)}</label><input name="field"><button>Send</button>'
        intro = self._some(0.5, self._title, lambda: f"<p>{self._prose(20)}</p>")
        return self._part("form", intro + fields, tag="form")

    def _comments(self) -> str:
        count = self._random.randint(1, 5)
        tag = self._random.choice(["div", "li", "article" if self._tagging else "div"])
        author_template = self._random.choice(
            [
                "<div>{} says:</div>",
                "<p><b>{}</b></p>",
                "<h4>{}</h4>",
                "<span>{}</span>",
            ]
        )
        body_template = (
            self._part("main", "<p>{}</p>", tag="div")
            if self._naming == 1
            else "<p>{}</p>"
        )
        posts = (
            author_template.format(self._words(1, 2))
            + body_template.format(self._prose(80))
            for _ in range(count)
        )
        thread = "".join(self._part("comments", post, tag) for post in posts)
        title = (
            f"<h3>{count} Comments</h3>"
            if self._chance(0.6)
            else self._some(0.5, self._title)
        )
        return self._part(
            "comments",
            title + (f"<ol>{thread}</ol>" if tag == "li" else thread),
            tag="section",
        )

    def _footer(self) -> str:
        text = (
            f"<p>{self._small_print()}</p>"
            if self._chance(0.6)
            else self._small_print()
        )
        return self._part("footer", self._some(0.5, lambda: self._links(2)) + text)

    def _small_print(self) -> str:
        return self._random.choice(["&copy; ", "&copy; ", ""]) + self._prose(
            self._random.choice([6, 40])
        )

    def _part(self, kind: str, content: str, tag: str | None = None) -> str:
        tag = tag or (
            _TAGS.get(kind, "div")
            if kind != "notice" and self._chance(self._tagging)
            else "div"
        )
        tag = "div" if tag == "section" and not self._chance(self._tagging) else tag
        class_attr = (
            f' class="{self._random.choice(LANDMARK_WORDS[kind].split())}"'
            if self._chance(self._naming)
            else ""
        )
        return f"<{tag}{class_attr}>{content}</{tag}>"

    def _kept(self, tag: str, text: str, linked: bool = False) -> str:
        """Record and render a main-text block: fully linked if ``linked``, otherwise with an occasional inline link."""
        self.main_blocks.append(text)
        words = text.split()
        if linked:
            words = [f'<a href="/more">{text}</a>']
        elif self._chance(0.2):
            start = self._random.randrange(len(words))
            end = start + self._random.randint(1, 5)
            words[start:end] = [f'<a href="/more">{" ".join(words[start:end])}</a>']
        return f"<{tag}>{' '.join(words)}</{tag}>"

    def _links(self, max_words: int) -> str:
        links = [self._link(max_words) for _ in range(self._random.randint(2, 6))]
        if self._chance(0.3):
            return self._random.choice([" | ", " "]).join(links)
        return "<ul>" + "".join(f"<li>{link}</li>" for link in links) + "</ul>"

    def _link(self, max_words: int) -> str:
        return f'<a href="/page">{self._words(1, max_words)}</a>'

    def _title(self) -> str:
        return "<{0}>{1}</{0}>".format(
            self._random.choice(["h2", "h3", "h4"]), self._words(1, 3)
        )

    def _prose(self, max_words: int) -> str:
        return self._words(max_words // 6, max_words) + (
            "." if self._chance(0.9) else ""
        )

    def _words(self, min_words: int, max_words: int) -> str:
        count = self._random.randint(min_words, max_words)
        return " ".join(
            f"{self._random.getrandbits(self._random.randint(14, 30)):x}"
            for _ in range(count)
        )

    def _some(self, probability: float, *builders: Callable[[], str]) -> str:
        return "".join(build() for build in builders if self._chance(probability))

    def _chance(self, probability: float) -> bool:
        return self._random.random() < probability
