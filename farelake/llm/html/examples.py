"""Synthetic training pages for the default classifier: random text in common layouts."""

import string
from collections.abc import Iterator
from random import Random

# Elements that wrap the article; some provide no semantic cue.
_WRAPPER_TAGS = (
    "article",
    "article",
    "main",
    'div class="post"',
    'div id="content"',
    "div",
    "td",
)
_TITLE_TEMPLATES = ("<h1>{short}</h1>", "<h1>{short} {short}</h1>", "<h2>{short}</h2>")
_CONTENT_TEMPLATES = (
    *["<p>{long}</p>"] * 5,
    "<p>{short}</p>",
    "<p>{long} <a href='/'>{short}</a> {sentence}</p>",
    "<h2>{short}</h2><p>{long}</p>",
    "<div>{long}</div>",
    "<ul><li>{sentence}<li>{long}</ul>",
    "<blockquote>{sentence}</blockquote>",
)
_INNER_BOILERPLATE = (
    '<div class="ad">{long}</div>',
    '<div class="share"><a href="/">{short}</a></div>',
    "<aside><h3>{short}</h3><p>{long}</p></aside>",
    "<header><p>{sentence}</p></header>",
    "<footer><p>{long}</p></footer>",
    "<form><label>{short}</label><p>{long}</p></form>",
    '<section class="comments"><h2>{short}</h2><p>{long}</p></section>',
)
_OUTER_BOILERPLATE = (
    *_INNER_BOILERPLATE,
    "<nav><a href='/'>{short}</a></nav>",
    "<header><h1>{short}</h1><p>{long}</p></header>",
    "<ul><li><a href='/'>{short}</a><li><a href='/'>{sentence}</a></ul>",
    "<div>{short}</div>",
    "<div>© {sentence}</div>",
)
# Plain prose also counts as boilerplate when it is outside an explicitly marked article.
_OUTER_BOILERPLATE_IF_MARKED = (
    "<div><p>{long}</p></div>",
    "<div><h3>{short}</h3>{long}</div>",
)


def generate_synthetic_pages(count: int, seed: int = 0) -> Iterator[tuple[str, str]]:
    """Yield `count` pairs of full-page HTML and content-only HTML."""
    rng = Random(seed)

    def generate_words(min_words: int, max_words: int) -> str:
        lengths = (rng.randint(3, 8) for _ in range(rng.randint(min_words, max_words)))
        return " ".join(
            "".join(rng.choices(string.ascii_lowercase, k=n)) for n in lengths
        )

    def generate_html(
        templates: tuple[str, ...], min_count: int, max_count: int
    ) -> str:
        sampled_templates = rng.choices(templates, k=rng.randint(min_count, max_count))
        return "".join(
            template.format(
                short=generate_words(1, 4),
                sentence=generate_words(5, 12) + ".",
                long=generate_words(15, 70) + ".",
            )
            for template in sampled_templates
        )

    for _ in range(count):
        intro = generate_html(_TITLE_TEMPLATES, 1, 1) + generate_html(
            _CONTENT_TEMPLATES, 1, 4
        )
        body = generate_html(_CONTENT_TEMPLATES, 0, 4)
        wrapper = rng.choice(_WRAPPER_TAGS)
        article = f"<{wrapper}>{intro}{generate_html(_INNER_BOILERPLATE, 0, 2)}{body}</{wrapper.split()[0]}>"
        outer_templates = (
            _OUTER_BOILERPLATE
            if wrapper in ("div", "td")
            else (*_OUTER_BOILERPLATE, *_OUTER_BOILERPLATE_IF_MARKED)
        )
        yield generate_html(outer_templates, 0, 4) + article + generate_html(
            outer_templates, 0, 4
        ), intro + body
