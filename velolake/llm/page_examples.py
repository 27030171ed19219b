"""Generate labelled training pages for the block classifier from an unlabelled crawl.

Pages whose markup identifies the article are labelled from that markup. To cover other layouts,
text from the crawl is also inserted into synthetic pages with random menus, notices, sidebars and
comments, marked up with semantic tags, with class names only, or with no hints at all.
"""

from collections.abc import Sequence
from html import escape
from random import Random

from velolake.llm.html_blocks import Block, split_into_blocks

LabelledPage = tuple[list[Block], list[bool]]

# Maps each page part to its semantic HTML tag and its common class names.
PAGE_PARTS = {
    "article": (
        "article",
        "article article-body content entry entry-content main post story text",
    ),
    "frame": (
        "main",
        "col column container content inner layout main page row site wrap wrapper",
    ),
    "menu": (
        "nav",
        "breadcrumb breadcrumbs main-menu menu nav navbar navigation pagination",
    ),
    "header": ("header", "banner head header masthead site-header top topbar"),
    "footer": ("footer", "bottom contentinfo copyright foot footer legal site-footer"),
    "sidebar": (
        "aside",
        "complementary popular rail recommended related side sidebar widget",
    ),
    "notice": (
        "dialog",
        "alert consent cookie cookie-banner cookies gdpr modal notice popup",
    ),
    "advert": ("aside", "ad ad-slot ads advert advertisement promo sponsor sponsored"),
    "form": ("form", "login newsletter search signup subscribe"),
    "sharing": ("footer", "share sharing social tags"),
    "comments": (
        "section",
        "comment comment-list comments discussion replies reply responses",
    ),
}
# Generic containers that wrap a page part without identifying its role.
_CONTAINER_TEMPLATES = (
    *["<div>{}</div>"] * 3,
    "<section>{}</section>",
    "<table><tr><td>{}</td></tr></table>",
)
# Synthetic examples of the boilerplate that surrounds articles.
BOILERPLATE_PHRASES = {
    "menu": "Home|News|About us|Contact|Log in|Search|Next|Previous|Skip to content",
    "footer": "All rights reserved.|© Copyright|Privacy policy|Terms of use|Imprint",
    "sidebar": "Related articles|Most read|You may also like|Archives|Read more",
    "notice": "This site uses cookies.|We use cookies to improve your experience.|Accept|Close",
    "advert": "Advertisement|Sponsored|Buy now|Special offer",
    "form": "Subscribe to our newsletter|Your email address|Sign up|Submit",
    "sharing": "Share this|Print|Email|Tags:|Follow us",
    "comments": "Comments|Leave a reply|Reply|wrote:|says:|2 days ago",
}

_BOILERPLATE_SELECTORS = frozenset(
    {PAGE_PARTS[part][0] for part in BOILERPLATE_PHRASES} - {"section"}
    | {
        f".{name}"
        for part in BOILERPLATE_PHRASES
        for name in PAGE_PARTS[part][1].split()
    }
)
_HEADER_SELECTORS = frozenset(["header", ".header", ".head"])
# Prefixes article text in a synthetic page, so its blocks can be identified after parsing.
_SENTINEL = "\ue000"


def label_by_markup(blocks: list[Block]) -> list[bool]:
    """Flag the blocks that the markup identifies as article content; all False if there are none."""
    content_tag = (
        "article" if any("article" in block.path for block in blocks) else "main"
    )
    # An article's headline may be nested in its own header.
    paths = (
        block.path - _HEADER_SELECTORS if "h1" in block.path else block.path
        for block in blocks
    )
    return [
        content_tag in path and path.isdisjoint(_BOILERPLATE_SELECTORS)
        for path in paths
    ]


class SyntheticPageGenerator:
    """Generates labelled pages with random layouts from paragraphs of text."""

    def __init__(self, paragraphs: Sequence[str], seed: int):
        self._paragraphs = [text.replace(_SENTINEL, "?").split() for text in paragraphs]
        self._random = Random(seed)
        self._style = self._box = ""

    def example(self) -> LabelledPage:
        self._style = self._random.choice(
            ["tags", "names", "names", "mixed", "bare", "bare"]
        )
        self._box = self._random.choice(_CONTAINER_TEMPLATES)
        blocks = split_into_blocks(self._page())
        clean_blocks = [
            block._replace(text=block.text.replace(_SENTINEL, "")) for block in blocks
        ]
        return clean_blocks, [_SENTINEL in block.text for block in blocks]

    def _sometimes(self, probability: float, html: str) -> str:
        return html if self._random.random() < probability else ""

    def _several(self, max_count: int, render) -> str:
        return "".join(render() for _ in range(self._random.randint(1, max_count)))

    def _prose(self, max_words: int = 200) -> str:
        words = self._random.choice(self._paragraphs)
        return escape(" ".join(words[: self._random.randint(1, max_words)]))

    def _phrase(self, part: str, max_words: int = 3) -> str:
        boilerplate = self._random.choice(BOILERPLATE_PHRASES[part].split("|"))
        prose = self._prose(max_words)
        return self._random.choice(
            [boilerplate, prose, prose, f"{boilerplate} {prose}"]
        )

    def _tagged(self, tags: str, html: str) -> str:
        tag = self._random.choice(tags.split())
        return html if tag == "-" else f"<{tag}>{html}</{tag}>"

    def _part(self, part: str, html: str) -> str:
        tag, class_names = PAGE_PARTS[part]
        style = (
            self._random.choice(["tags", "names"])
            if self._style == "mixed"
            else self._style
        )
        if (
            style == "bare"
            or part in ("article", "frame")
            and self._random.random() < 0.2
        ):
            return self._box.format(html)
        if style == "tags" and part != "comments" and self._random.random() < 0.75:
            return f"<{tag}>{html}</{tag}>"
        tag = self._random.choice(["div", "div", "section", tag])
        return (
            f'<{tag} class="{self._random.choice(class_names.split())}">{html}</{tag}>'
        )

    def _links(self, part: str, max_words: int = 2) -> str:
        def render_link() -> str:
            return f"<a>{self._phrase(part, max_words)}</a>"

        if self._random.random() < 0.6:
            return f"<ul>{self._several(6, lambda: f'<li>{render_link()}</li>')}</ul>"
        separator = self._random.choice([" ", " | ", " · "])
        return self._tagged(
            "p div", render_link() + self._several(6, lambda: separator + render_link())
        )

    def _remark(self, part: str) -> str:
        """Render a short boilerplate part, optionally with links or a button."""
        text = self._phrase(part, 30) + self._sometimes(
            0.4, f" <a>{self._phrase(part)}</a>"
        )
        button = self._tagged("button label", self._phrase(part))
        return self._part(
            part,
            self._tagged("- - p p div span small b", text)
            + self._sometimes(0.25, self._links(part))
            + self._sometimes(0.6 if part in ("form", "notice") else 0, button),
        )

    def _menu(self) -> str:
        return self._part("menu", self._links("menu"))

    def _header(self) -> str:
        title = self._tagged("h1 h2 div p", self._tagged("a -", self._prose(4)))
        tagline = self._sometimes(0.4, self._tagged("p div", self._prose(15)))
        return self._part(
            "header", title + tagline + self._sometimes(0.5, self._menu())
        )

    def _sidebar(self) -> str:
        heading = self._sometimes(
            0.7, self._tagged("h2 h3 h4", self._phrase("sidebar"))
        )
        teasers = self._several(
            3, lambda: self._tagged("- div article", f"<p>{self._prose()}</p>")
        )
        links = self._links("sidebar", 9)
        bodies = [links, links, teasers, teasers + links, self._prose(20) + links]
        return self._part("sidebar", heading + self._random.choice(bodies))

    def _comments(self) -> str:
        has_author = self._style == "bare" or self._random.random() < 0.6
        comment_tag = self._random.choice(["div", "li", "article"])
        layout_variant = self._random.random()
        author_tag = self._random.choice(["a", "b", "span"])
        has_boilerplate = self._random.random() < 0.5

        def render_comment() -> str:
            byline_suffix = self._phrase("comments") * has_boilerplate
            author = (
                f"<{author_tag}>{self._prose(2)}</{author_tag}> {byline_suffix} "
                * has_author
            )
            author = f"<div>{author}</div>" if layout_variant < 0.6 else author
            reply = "<a>Reply</a>" * (has_boilerplate and layout_variant > 0.3)
            return f"<{comment_tag}>{author}{self._tagged('p p div', self._prose())}{reply}</{comment_tag}>"

        heading = self._sometimes(0.5, self._tagged("h2 h3", self._phrase("comments")))
        return self._part("comments", heading + self._several(6, render_comment))

    def _passage(self, paragraph_tag: str) -> str:
        def sample_text(max_words: int = 200) -> str:
            return _SENTINEL + self._prose(max_words)

        variant = self._random.random()
        if variant < 0.08:
            return self._tagged("h2 h3 h4", sample_text(9))
        if variant < 0.12:
            return self._tagged(
                "ul ol", self._several(4, lambda: f"<li>{sample_text(25)}</li>")
            )
        if variant < 0.15:
            return f"<table><tr>{self._several(4, lambda: self._tagged('td th', sample_text(9)))}</table>"
        if variant < 0.19:
            return self._tagged(
                "blockquote pre section", self._tagged("p -", sample_text())
            )
        inline_suffix = self._sometimes(
            0.25, f" {self._tagged('a a b em', self._prose(4))} {sample_text(30)}"
        )
        body = self._tagged("- - - - - - - - b i em strong span", sample_text())
        return f"<{paragraph_tag}>{body}{inline_suffix}</{paragraph_tag}>"

    def _article(self) -> str:
        tag = self._random.choice(["p", "p", "p", "div"])
        # Without markup hints, inserted boilerplate would be indistinguishable from the article.
        allow_inserts = 0 if self._style == "bare" else 1

        def render_passage() -> str:
            if self._random.random() < 0.08 * allow_inserts:
                inserted_part = self._random.choice(
                    ["advert", "advert", "form", "sidebar", "notice"]
                )
                return self._remark(inserted_part) + self._passage(tag)
            return self._passage(tag)

        title = self._tagged("h1 h1 h1 h2", _SENTINEL + self._prose(14))
        if title.startswith("<h1") and self._random.random() < 0.3:
            wrapper_tag = self._random.choice(["header", "div"])
            class_name = self._random.choice(["", "entry-header", "post-head", "title"])
            title = f'<{wrapper_tag} class="{class_name}">{title}</{wrapper_tag}>'
        return self._part(
            "article",
            self._sometimes(0.85, title)
            + self._tagged(
                "- - div",
                self._several(self._random.choice([2, 8, 8, 30]), render_passage),
            )
            + self._sometimes(
                0.25 * allow_inserts, self._part("sharing", self._links("sharing"))
            )
            + self._sometimes(0.15 * allow_inserts, self._comments()),
        )

    def _page(self) -> str:
        def sample_parts(*choices: tuple[float, object]) -> str:
            selected = [
                part
                for probability, part in choices
                if self._random.random() < probability
            ]
            return "".join(
                part() if callable(part) else self._remark(part) for part in selected
            )

        body = (
            sample_parts((0.2, self._menu), (0.2, self._sidebar), (0.3, "advert"))
            + self._article()
            + sample_parts(
                (0.2, "advert"),
                (0.5, self._comments),
                (0.2, "form"),
                (0.4, self._sidebar),
            )
        )
        for _ in range(self._random.randrange(3)):
            body = self._part("frame", body)
        page = (
            sample_parts((0.3, "notice"), (0.6, self._header), (0.7, self._menu))
            + body
            + sample_parts((0.15, "form"), (0.85, "footer"), (0.15, "notice"))
        )
        page = self._part("frame", page) if self._random.random() < 0.3 else page
        return f"<form>{page}</form>" if self._random.random() < 0.08 else page
