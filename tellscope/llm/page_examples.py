"""Generate synthetic labelled pages in varied layouts, so a model sees more than one site's markup.

Labels record the text generated for the article and are never inferred from the markup. Many pages
are adversarial: their wrappers, articles and sections have names built from boilerplate keywords.
"""

from random import Random

from tellscope.llm.element_names import (
    COMMENT_WORDS,
    AMBIGUOUS_WORDS,
    BOILERPLATE_WORDS,
)

_SYLLABLES = "an be co da el fi go hu in jo ka le mi no or pa re si tu ve".split()

# Maps each page part to its semantic HTML element and its common class names.
_PARTS = {
    "menu": ("nav", ("menu", "navbar", "main-nav", "breadcrumbs")),
    "header": ("header", ("header", "site-header", "masthead", "top")),
    "footer": ("footer", ("footer", "site-footer", "copyright")),
    "sidebar": ("aside", ("sidebar", "widget", "related-posts")),
    "notice": (None, ("cookie-banner", "notice", "alert", "newsletter")),
    "advert": (None, ("ad", "advert", "sponsored", "promo-box")),
    "share": (None, ("share", "social-links")),
    "comments": (
        None,
        ("comments", "comments", "comment-list", "responses", "feedback"),
    ),
    "article": (
        "article",
        ("post", "entry-content", "story", "article-body", "content"),
    ),
}
_NOTICES = (
    "We use cookies.",
    "Subscribe now!",
    "Advertisement",
    "Sign in",
    "Sponsored",
)


def made_up_page(seed: int) -> tuple[str, str]:
    """Return a synthetic page's HTML and its main text, with one block per line."""
    page = _SyntheticPage(Random(seed))
    return page.html(), "\n".join(page.main_blocks)


class _SyntheticPage:
    """Builds a page whose parts use semantic elements, class names, or no identifying markup."""

    def __init__(self, random: Random):
        self.random = random
        self.style = random.choice(("elements", "elements", "names", "names", "bare"))
        self.article_element = random.choice(("article",) * 4 + ("main",))
        self.title = random.choice(
            ("h1", "h1", "h2", "h1" if self.style == "elements" else "h3")
        )
        self.main_blocks = []

    def html(self) -> str:
        draw = self.random.random()
        if draw < 0.04:
            self.main_blocks.append(self.sentences(8))
            return self.framed(self.paragraph(self.main_blocks[0]))
        if draw < 0.08:
            return self.note()
        if self.random.random() < 0.1:
            return self.article()
        middle = (
            self.maybe(0.2, self.advert)
            + self.article()
            + self.maybe(0.4, self.comments)
        )
        middle += self.maybe(0.3 * (self.style != "bare"), self.stray)
        if (self.style, self.article_element) == ("elements", "article"):
            middle = (
                self.maybe(0.1, self.teasers) + middle + self.maybe(0.2, self.teasers)
            )
        if (
            self.style != "bare"
            and self.article_element != "main"
            and self.random.random() < 0.5
        ):
            wrapper_tag = "main" if self.style == "elements" else "div"
            middle = f'<{wrapper_tag} id="main">{middle}</{wrapper_tag}>'
        columns = [middle, self.maybe(0.5, self.sidebar), self.maybe(0.25, self.menu)]
        self.random.shuffle(columns)
        top = self.maybe(0.3, self.notice) + self.maybe(0.5, self.header)
        top += self.maybe(0.8, self.menu) + self.maybe(0.3, self.advert)
        bottom = self.maybe(0.3, self.form) + self.maybe(0.3, self.stray)
        bottom += self.maybe(0.9, self.footer)
        if self.random.random() < 0.2:
            rows = filter(None, (top, "<td>".join(filter(None, columns)), bottom))
            body = f"<table><tr><td>{'<tr><td>'.join(rows)}</table>"
        else:
            body = top + self.misnamed(self.framed("".join(columns))) + bottom
        return f"<html><body>{self.misnamed(self.framed(body))}</body></html>"

    def note(self) -> str:
        """Build a page whose article is a single untitled paragraph."""
        paragraph = self.main(
            self.random.choice(("p", "p", "p", "div")), self.sentences(8)
        )
        body = self.part("article", self.framed(paragraph))
        if self.random.random() < 0.5:
            return body
        body = self.maybe(0.5, self.menu) + body + self.maybe(0.5, self.footer)
        return f"<html><body>{body}</body></html>"

    def article(self) -> str:
        headline = self.maybe(0.85, lambda: self.main(self.title, self.words(2, 10)))
        if self.style == "elements" and self.random.random() < 0.3:
            headline = f"<header>{headline}</header>"
        is_annotated = self.style != "bare"
        insert_builders = (
            (self.advert, self.sidebar) if is_annotated else (self.advert,)
        )
        wrapper = self.random.choice(("{}", "{}", "{}", "<div>{}</div>"))
        if is_annotated and self.random.random() < 0.08:
            name = f"{self.random.choice(BOILERPLATE_WORDS)}-{self.word()}"
            wrapper = f'<div class="{name}">{{}}</div>'
            headline = wrapper.format(headline)
        body = "".join(
            wrapper.format(self.passage())
            + self.maybe(0.12, self.random.choice(insert_builders))
            for _ in range(
                self.random.choice((1, 2, 4, 8) if is_annotated else (2, 3, 5, 8))
            )
        )
        body += "".join(self.section() for _ in range(self.random.choice((0, 0, 1, 2))))
        trailing_html = self.maybe(
            0.2 * is_annotated, lambda: self.part("share", self.links())
        )
        trailing_html += self.maybe(0.15, self.comments) + self.maybe(0.1, self.form)
        if is_annotated and self.random.random() < 0.3:
            body = f'<div class="entry-content">{body}</div>'
        elif is_annotated and self.random.random() < 0.15:
            headline = f'<div class="post-title">{headline}</div>'
        return self.part("article", headline + self.framed(body) + trailing_html)

    def section(self) -> str:
        """Build an article section whose id or class happens to contain a boilerplate keyword."""
        word = self.random.choice(
            self.random.choice((BOILERPLATE_WORDS, AMBIGUOUS_WORDS))
        )
        tag, attr = self.random.choice(
            (("section", "id"),) * 3 + (("div", "id"), ("div", "class"))
        )
        name = word if self.random.random() < 0.35 else f"{word}-{self.word()}"
        title = name.replace("-", " ").capitalize()
        if name not in BOILERPLATE_WORDS:
            title = self.random.choice((title, self.words(1, 5), self.words(1, 5), ""))
        heading = title and self.main("h2", title)
        body = self.main("p", self.sentences(5)) + self.maybe(0.4, self.passage)
        attr = "id" if name in BOILERPLATE_WORDS else attr
        return f'<{tag} {attr}="{name}">{heading}{body}</{tag}>'

    def teasers(self) -> str:
        def build_teaser():
            title = self.random.choice(("{}", '<a href="/">{}</a>')).format(
                self.words(2, 8)
            )
            tag = self.random.choice(("h3", "h2" if self.title == "h1" else "h3"))
            return (
                f"<article><{tag}>{title}</{tag}><p>{self.sentences(3)}</p></article>"
            )

        return self.framed(
            "".join(build_teaser() for _ in range(self.random.randint(1, 3)))
        )

    def misnamed(self, inner_html: str) -> str:
        """Occasionally wrap `inner_html` in an element that looks like boilerplate."""
        draw = self.random.random()
        if draw < 0.05:
            return f"<form><input>{inner_html}</form>"
        if draw < 0.08:
            return f'<div class="{self.random.choice(BOILERPLATE_WORDS)}-wrap">{inner_html}</div>'
        return (
            f'<div class="{self.false_name()}">{inner_html}</div>'
            if draw < 0.2
            else inner_html
        )

    def false_name(self) -> str:
        words = [self.word(), self.random.choice(BOILERPLATE_WORDS + COMMENT_WORDS)]
        return "-".join(words if self.random.random() < 0.7 else reversed(words))

    def passage(self) -> str:
        draw = self.random.random()
        if draw < 0.1:
            heading = self.main(self.random.choice(("h2", "h3")), self.words(1, 6))
            return heading + self.main("p", self.sentences(4))
        if draw < 0.2:
            outer_tag, item_tag = self.random.choice(
                (("ul", "li"), ("ol", "li"), ("tr", "td"))
            )
            items = "".join(self.main(item_tag, self.words(1, 9)) for _ in range(3))
            return f"<{outer_tag}>{items}</{outer_tag}>"
        if draw < 0.35 and self.style != "bare":
            atypical_lines = (
                self.words(1, 2),
                self.words(1, 30),
                self.random.choice(_NOTICES[:2]),
            )
            return self.main("p", self.random.choice(atypical_lines))
        tag = self.random.choice(("p",) * 7 + ("div", "blockquote", "pre"))
        return self.main(tag, self.sentences(7))

    def main(self, tag: str, text: str) -> str:
        self.main_blocks.append(text)
        if self.random.random() < 0.2:
            first, space, rest = text.partition(" ")
            text = f'<a href="/">{first}</a>{space}{rest}'
        return f"<{tag}>{text}</{tag}>"

    def menu(self) -> str:
        return self.part("menu", self.links())

    def header(self) -> str:
        tag = self.random.choice(("h1", "div", "p"))
        site_name = f"<{tag}>{self.words(1, 4)}</{tag}>"
        return self.part("header", site_name + self.maybe(0.5, self.menu))

    def footer(self) -> str:
        line = self.maybe(0.8, lambda: "&copy; ") + self.sentences(1)
        return self.part("footer", self.maybe(0.4, self.links) + self.paragraph(line))

    def sidebar(self) -> str:
        max_sentences = 1 if self.style == "bare" else 5
        about = self.maybe(0.5, lambda: f"<p>{self.sentences(max_sentences)}</p>")
        links = self.maybe(1 if self.style == "bare" else 0.6, self.links)
        return self.part("sidebar", f"<h3>{self.words(1, 3)}</h3>{about}{links}")

    def notice(self) -> str:
        line = f"{self.random.choice(_NOTICES)} {self.sentences(1)}"
        inner_html = self.paragraph(line) + self.maybe(
            0.5, lambda: "<button>OK</button>"
        )
        return self.part("notice", inner_html)

    def advert(self) -> str:
        line = self.sentences(1 if self.style == "bare" else 4)
        is_link = self.style == "bare" or self.random.random() < 0.3
        return self.part(
            "advert", self.paragraph(f'<a href="/">{line}</a>' if is_link else line)
        )

    def comments(self) -> str:
        tag = self.random.choice(("div", "li", "article"))
        count = self.random.randint(1, 5)
        author = self.random.choice(
            ("<b>{}</b>", "<b>{}</b>", "<div>{}</div>", '<img alt="{}">')
        )
        template = f"<{tag}>{author}<p>{{}}</p></{tag}>"
        entries = (
            template.format(self.word(), self.sentences(6)) for _ in range(count)
        )
        if self.style == "bare" or self.random.random() < 0.15:
            return f"<div><h3>{count} comments</h3>{''.join(entries)}</div>"
        return self.part("comments", f"<h3>{self.words(1, 2)}</h3>{''.join(entries)}")

    def form(self) -> str:
        return f"<form><p>{self.sentences(2)}</p><input><button>{self.words(1, 2)}</button></form>"

    def stray(self) -> str:
        line = self.words(1, 6) if self.style == "bare" else self.sentences(4)
        return f"<div>{self.paragraph(line)}</div>"

    def links(self) -> str:
        links = [
            f'<a href="/">{self.words(1, 4)}</a>'
            for _ in range(self.random.randint(2, 4))
        ]
        if self.random.random() < 0.4:
            return " | ".join(links)
        return f"<ul><li>{'<li>'.join(links)}</ul>"

    def part(self, name: str, inner_html: str) -> str:
        element, classes = _PARTS[name]
        if name == "article":
            element = self.article_element
            names = f"{self.random.choice(classes)} {self.maybe(0.25, self.false_name)}"
        else:
            # Plain text with only a hint-level name is indistinguishable from an article section.
            hint_templates = ("{0}-{1}",) * (name not in ("advert", "sidebar"))
            template = self.random.choice(
                ("{0}",) * 5 + ("{1}-{0}",) * 2 + hint_templates
            )
            names = template.format(self.random.choice(classes), self.word())
        if self.style == "elements" and element:
            names = self.random.choice(("", "", names, names.partition(" ")[2]))
            return f'<{element} class="{names}">{inner_html}</{element}>'
        can_omit_wrapper = name in ("article", "footer") or inner_html.startswith(
            "<ul>"
        )
        if self.style == "bare":
            return (
                inner_html
                if can_omit_wrapper and self.random.random() < 0.5
                else f"<div>{inner_html}</div>"
            )
        tag = self.random.choice(("div", "div", "div", "section"))
        attr = self.random.choice(("class", "class", "id"))
        return f'<{tag} {attr}="{names}">{inner_html}</{tag}>'

    def framed(self, inner_html: str) -> str:
        return f"<div>{inner_html}</div>" if self.random.random() < 0.3 else inner_html

    def paragraph(self, inner_html: str) -> str:
        return f"<p>{inner_html}</p>" if self.random.random() < 0.5 else inner_html

    def maybe(self, probability: float, builder) -> str:
        return builder() if self.random.random() < probability else ""

    def sentences(self, max_count: int) -> str:
        return " ".join(
            f"{self.words(3, 18)}." for _ in range(self.random.randint(1, max_count))
        )

    def word(self) -> str:
        return self.words(1, 1).lower()

    def words(self, min_count: int, max_count: int) -> str:
        syllables = self.random.choices(
            _SYLLABLES, k=2 * self.random.randint(min_count, max_count)
        )
        return " ".join(map(str.__add__, syllables[::2], syllables[1::2])).capitalize()
