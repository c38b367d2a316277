"""Generate synthetic training pages with known labels by filling random layouts with text.

A layout identifies its regions by semantic tags, by descriptive class names, or not at all.
Layouts without hints teach the labeller to rely on a block's neighbours and position in the page.
"""

from collections.abc import Sequence
from html import escape
from random import Random

from electorate.llm.html.blocks import HINTS, Block, parse_blocks

# Common phrases in menus, notices and forms.
_BOILERPLATE_PHRASES = (
    "Home|About us|Contact|Log in|Search|Privacy policy|Terms of use|All rights reserved.|Share"
    "|Read more|Advertisement|We use cookies to improve this site.|Subscribe to our newsletter"
    "|Related articles|Comments|Reply|Leave a comment|Next|Previous"
).split("|")
_TITLE_NAMES = ("", "entry-header", "post-title")
_SEMANTIC_TAGS = {
    "menu": "nav",
    "header": "header",
    "footer": "footer",
    "sidebar": "aside",
}
# Paragraph templates and their sampling weights.
_PARAGRAPH_TEMPLATE_WEIGHTS = {
    "<p>{}</p>": 12,
    "<div>{}</div>": 3,
    "{}<br><br>": 2,
    "<div><p>{}</p></div>": 1,
    "<section><div><p>{}</p></div></section>": 1,
}
# A private-use character that marks main text. It is removed once the page is parsed into blocks.
_MAIN_TEXT_MARKER = chr(0xE000)


def generate_synthetic_page(
    rng: Random, texts: Sequence[str]
) -> tuple[list[Block], list[bool]]:
    """Generate a random page from ``texts`` and return its blocks and their main-text labels."""
    blocks = parse_blocks(_PageGenerator(rng, texts or _BOILERPLATE_PHRASES).page())
    unmarked = [
        block._replace(text=block.text.replace(_MAIN_TEXT_MARKER, ""))
        for block in blocks
    ]
    return unmarked, [_MAIN_TEXT_MARKER in block.text for block in blocks]


class _PageGenerator:
    def __init__(self, rng: Random, texts: Sequence[str]) -> None:
        self._random, self._texts = rng, texts
        self._semantic = rng.random() < 0.5
        self._tabular = not self._semantic and rng.random() < 0.2
        self._naming = rng.choice([0, 0.6, 1])
        (self._paragraph_form,) = rng.choices(
            list(_PARAGRAPH_TEMPLATE_WEIGHTS), _PARAGRAPH_TEMPLATE_WEIGHTS.values()
        )

    def page(self) -> str:
        top = self._some(
            self._notice, self._header, self._menu, self._advert, chance=0.6
        )
        after_article = self._some(
            self._extras, self._advert, self._comments, self._form, chance=0.4
        )
        main_column = (self._article() if self._chance(0.96) else "") + after_article
        if self._chance(0.4):
            main_column = self._region(
                "content", main_column, "main" if self._semantic else "div"
            )
        columns = self._random.sample(
            [main_column, self._some(self._sidebar, chance=0.6)], 2
        )
        bottom = self._some(self._footer, chance=0.9) + self._some(
            self._notice, chance=0.2
        )
        rows = [top, "".join(columns), bottom]
        body = (
            f"<table><tr>{'<tr>'.join(rows)}</table>"
            if self._tabular
            else "".join(rows)
        )
        wrapper = self._random.choices(
            ["", "div", "form", "div id=sidebar-layout"], [30, 18, 1, 1]
        )
        return f"<body><{wrapper[0]}>{body}" if wrapper[0] else f"<body>{body}"

    def _article(self) -> str:
        level = 1 if self._chance(0.85) else 2
        title = (
            f"<h{level}>{_MAIN_TEXT_MARKER}{self._words(2, 12)}</h{level}>"
            if self._chance(0.85)
            else ""
        )
        if self._naming and self._chance(0.3):
            title += self._region("extras", self._words(2, 6), named=True)
        if self._chance(0.3):
            tag = "header" if self._semantic else "div"
            class_name = self._random.choice(_TITLE_NAMES)
            title = f'<{tag} class="{class_name}">{title}</{tag}>'
        parts = [self._paragraph(_MAIN_TEXT_MARKER)]
        parts += [
            self._article_part()
            for _ in range(self._random.choice([0, 1, 2, 4, 7, 12, 20]))
        ]
        if self._chance(0.15):
            parts.insert(self._random.randint(1, len(parts)), "</section><section>")
            parts = ["<section>", *parts, "</section>"]
        text = "".join(parts)
        if self._chance(0.3):
            text = self._region("content", text)
        if self._naming == 1:
            text += self._some(self._extras, self._footer, self._comments, chance=0.15)
        return self._region(
            "content", title + text, "article" if self._semantic else "div"
        )

    def _article_part(self) -> str:
        if self._chance(0.72):
            return self._paragraph(_MAIN_TEXT_MARKER)
        max_words = self._random.choice([10, 100])
        items = [
            _MAIN_TEXT_MARKER + self._words(1, max_words)
            for _ in range(self._random.randint(1, 4))
        ]
        boilerplate_hint = self._random.choice(
            ["advert", "advert", "extras", "form", "notice", "sidebar"]
        )
        return self._random.choice(
            [
                f"<h2>{items[0]}</h2>{self._paragraph(_MAIN_TEXT_MARKER)}",
                f"<h3>{items[0]}</h3>{self._paragraph(_MAIN_TEXT_MARKER)}",
                "<{0}><li>{1}</{0}>".format(
                    self._random.choice(["ul", "ol"]), "<li>".join(items)
                ),
                f"<p><a>{items[0]}</a></p>{self._paragraph(_MAIN_TEXT_MARKER)}",
                f"<table><tr><th>{'<tr><td>'.join(items)}</table>",
                f"<blockquote>{self._random.choice(['', '<p>'])}{items[0]}</blockquote>",
                "<{0}>{1}</{0}>".format(
                    self._random.choice(["pre", "figcaption", "dd"]), items[0]
                ),
                self._region(boilerplate_hint, self._loose_text(), named=True),
                self._region(boilerplate_hint, self._links(), named=bool(self._naming)),
            ]
        )

    def _paragraph(self, marker: str = "") -> str:
        link = (
            f" <a>{self._words(1, 3)}</a> {self._words(3, 20)}"
            if self._chance(0.2)
            else ""
        )
        return self._paragraph_form.format(marker + self._words(40, 200) + link)

    def _menu(self) -> str:
        return self._region("menu", self._links())

    def _header(self) -> str:
        site_name = "<{0}>{1}</{0}>".format(
            self._random.choice(["a", "div", "h1"]), self._label()
        )
        return self._region(
            "header", site_name + self._some(self._loose_text, self._menu, chance=0.5)
        )

    def _footer(self) -> str:
        return self._region(
            "footer", self._some(self._links, chance=0.5) + self._loose_text()
        )

    def _sidebar(self) -> str:
        body = self._some(
            self._links, self._loose_text, self._paragraph, self._advert, chance=0.5
        )
        return self._region("sidebar", self._heading() + body)

    def _notice(self) -> str:
        return self._region("notice", self._loose_text())

    def _advert(self) -> str:
        return self._region("advert", self._loose_text())

    def _extras(self) -> str:
        teaser = (
            f"<article><h3><a>{self._label()}</a></h3>{self._loose_text()}</article>"
        )
        body = teaser * 3 if self._semantic and self._chance(0.3) else self._links()
        return self._region("extras", self._heading() + body)

    def _form(self) -> str:
        return self._region(
            "form", self._loose_text() + f"<label>{self._label()}</label>", "form"
        )

    def _comments(self) -> str:
        tag = self._random.choice(
            ["div", "div", "li", "article" if self._semantic else "div"]
        )
        byline = self._random.choice(
            ["<b>{}</b>", "<div><a>{}</a></div>", "<h4>{}</h4>", ""]
        )
        wrapper = self._random.choice(["{}", "{}", '<div class="text">{}</div>'])
        comments = (
            byline.format(self._label())
            + wrapper.format(f"<p>{self._words(5, 80)}</p>")
            for _ in range(self._random.randint(1, 6))
        )
        body = "".join(self._region("comments", comment, tag) for comment in comments)
        container = "section" if self._semantic else "div"
        return self._region("comments", self._heading() + body, container)

    def _region(
        self, hint: str, inner_html: str, tag: str = "div", named: bool = False
    ) -> str:
        if self._semantic and self._chance(0.8):
            tag = _SEMANTIC_TAGS.get(hint, tag)
        elif self._tabular and tag == "div" and "<td" not in inner_html:
            tag = "td"
        is_named = named or self._chance(self._naming)
        class_name = self._random.choice(HINTS[hint].split()) if is_named else ""
        return f'<{tag} class="{class_name}">{inner_html}</{tag}>'

    def _links(self) -> str:
        links = [f"<a>{self._label()}</a>" for _ in range(self._random.randint(2, 7))]
        return (
            f"<ul><li>{'<li>'.join(links)}</ul>"
            if self._chance(0.7)
            else " | ".join(links)
        )

    def _heading(self) -> str:
        tag = self._random.choice(["h2", "h3", "h4"])
        return f"<{tag}>{self._label()}</{tag}>" if self._chance(0.6) else ""

    def _loose_text(self) -> str:
        text = self._words(4, 35) + (
            f" <a>{self._label()}</a>" if self._chance(0.3) else ""
        )
        return f"<p>{text}</p>" if self._chance(0.5) else text

    def _label(self) -> str:
        return (
            self._random.choice(_BOILERPLATE_PHRASES)
            if self._chance(0.4)
            else self._words(1, 5)
        )

    def _words(self, min_words: int, max_words: int) -> str:
        count = self._random.randint(min_words, max_words)
        text = self._random.choice(self._texts).replace(_MAIN_TEXT_MARKER, "?")
        return escape(" ".join(text.split(" ", count)[:count]))

    def _some(self, *builders, chance: float) -> str:
        fragments = [builder() for builder in builders if self._chance(chance)]
        return "".join(self._random.sample(fragments, len(fragments)))

    def _chance(self, probability: float) -> bool:
        return self._random.random() < probability
