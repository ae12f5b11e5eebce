"""Generate synthetic labelled pages in common layouts.

A crawl's labelled pages may all come from a few templates. These examples augment the training
data so that it also covers sidebars, notices, forms, comments and varied article structures.
"""

import random
import re
from collections.abc import Iterator

# Template placeholders: {short} is a few words, {long} is sentence-length text, {links} is a list
# of links, and {inner} is the element's nested content.
_HEADER_TEMPLATES = (
    "<header><h1>{short}</h1><p>{short}</p>{links}</header>",
    '<div id="masthead"><a href="/">{short}</a></div>',
    "<nav>{links}</nav>",
    '<div><a href="/">{short}</a> | <a href="/">{short}</a> | <a href="/">{short}</a></div>',
    '<div class="cookie-notice"><p>{long}</p></div>',
)
_BOILERPLATE_TEMPLATES = (
    '<div class="ad">{long}</div>',
    '<p class="promo">{long}</p>',
    "<aside><h3>{short}</h3><p>{long}</p></aside>",
    '<div class="share">{links}</div>',
    "<form><p>{long}</p><label>{short}</label><input></form>",
)
_FOOTER_TEMPLATES = (
    '<section id="comments"><h2>{short}</h2><article><p>{long}</p><p>{long}</p></article>'
    "<article><p>{long}</p></article></section>",
    '<div class="comment"><b>{short}</b><p>{long}</p><p>{long}</p></div>',
    '<div class="sidebar"><h3>{short}</h3>{links}<p>{long}</p></div>',
    "<div>{links}</div>",
    "<footer><p>{long}</p>{links}</footer>",
    "<footer>{short}</footer>",
)
_UNMARKED_TEMPLATES = (
    "<div>{long}</div>",
    "<div><p>{short}</p></div>",
    "<div><h3>{short}</h3>{links}</div>",
)
_CONTENT_TEMPLATES = (
    *["<p>{long}</p>"] * 8,
    "<p>{short}</p>",
    '<p><a href="/">{short}</a></p>',
    "<div>{long}</div>",
    "<h2>{short}</h2>",
    "<blockquote><p>{long}</p></blockquote>",
    "<pre>{short}</pre>",
    "<ul><li>{short}</li><li>{long}</li><li>{short}</li></ul>",
    "<table><tr><th>{short}</th><td>{short}</td></tr></table>",
    "<section><h2>{short}</h2><p>{long}</p><p>{long}</p></section>",
)
_ARTICLE_TEMPLATES = (
    "<article>{inner}</article>",
    "<main>{inner}</main>",
    "<main><article><div>{inner}</div></article></main>",
    '<div class="post">{inner}</div>',
    "<div>{inner}</div>",
    "<table><tr><td>{links}</td><td>{inner}</td></tr></table>",
)
_FRAGMENT_TEMPLATES = (
    "{long}",
    "{short}",
    "<div><div>{long}</div></div>",
    "<p>{long}</p>",
    "<p>{short}</p><p>{short}</p>",
    "<p>{long}</p><p>{short}</p><p>{long}</p>",
    "<h1>{short}</h1>{long}",
)
_BODY_TEMPLATES = ("{inner}", "{inner}", "<div>{inner}</div>")
_SYLLABLES = ("la", "no", "ri", "ven", "to", "mar", "el", "us")


def generate_example_pages(count: int, seed: int = 0) -> Iterator[tuple[str, str]]:
    """Generate (HTML, main text) pairs. Output is deterministic for a given ``seed``."""
    rng = random.Random(seed)
    return (_generate_page(rng) for _ in range(count))


def _generate_page(rng: random.Random) -> tuple[str, str]:
    content_blocks: list[str] = []

    def generate_words(min_words: int, max_words: int) -> str:
        lengths = rng.choices((1, 2, 3), k=rng.randint(min_words, max_words))
        return " ".join(
            "".join(rng.choices(_SYLLABLES, k=length)) for length in lengths
        )

    def render(template: str, is_content: bool = False) -> str:
        def fill_placeholder(match: re.Match) -> str:
            if match[1] == "links":
                items = '<li><a href="/">{short}</a></li>' * rng.randint(2, 6)
                return render(f"<ul>{items}</ul>")
            text = (
                generate_words(1, 6)
                if match[1] == "short"
                else f"{generate_words(5, 60 if is_content else 30)}."
            )
            content_blocks.extend([text] * is_content)
            return text

        return re.sub(r"\{(short|long|links)\}", fill_placeholder, template)

    def render_sample(templates: tuple[str, ...], *sample_sizes: int) -> str:
        return render("".join(rng.sample(templates, rng.choice(sample_sizes))))

    if rng.random() < 0.12:
        return render(rng.choice(_FRAGMENT_TEMPLATES), True), "\n\n".join(
            content_blocks
        )
    content = render("<h1>{short}</h1>", True) if rng.random() < 0.8 else ""
    for template in rng.choices(_CONTENT_TEMPLATES, k=rng.choice((1, 1, 2, 4, 8, 12))):
        content += render(template, True) + render_sample(
            _BOILERPLATE_TEMPLATES, 0, 0, 0, 0, 0, 1
        )
    if rng.random() < 0.15:
        return render_sample(_HEADER_TEMPLATES, 0, 1) + content + render_sample(
            _FOOTER_TEMPLATES, 0, 1
        ), "\n\n".join(content_blocks)
    article = render(rng.choice(_ARTICLE_TEMPLATES)).replace(
        "{inner}", content + render_sample(_FOOTER_TEMPLATES, 0, 0, 1)
    )
    boilerplate = _BOILERPLATE_TEMPLATES + _UNMARKED_TEMPLATES
    body = (
        render_sample(_HEADER_TEMPLATES + boilerplate, 0, 1, 2, 3)
        + article
        + render_sample(_FOOTER_TEMPLATES + boilerplate, 0, 1, 2, 3)
    )
    return rng.choice(_BODY_TEMPLATES).replace("{inner}", body), "\n\n".join(
        content_blocks
    )
