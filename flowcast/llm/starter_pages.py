"""Synthetic labelled pages in common layouts, used to augment an extractor's training corpus.

The pages are generated from filler words, so their main text is known by construction.
"""

import random

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from flowcast.llm.html_features import BOILERPLATE_PHRASES

_FILLER_WORDS = "lorem ipsum dolor sit amet consectetur adipiscing elit sed do eiusmod tempor".split()
# Candidate opening tags for each page section.
_OPENING_TAGS = {
    "header": ["header", 'div id="masthead"'],
    "menu": ["nav", 'div class="menu"', 'div class="breadcrumbs"'],
    "notice": ['div class="cookie-notice"', 'div role="dialog"'],
    "advert": ['div class="ad"', 'div class="sponsored"'],
    "article": ["article", "main", 'div id="content"', 'section class="post"'],
    "sidebar": ["aside", 'div class="sidebar"', 'div class="related"'],
    "form": ["form", 'div class="login"'],
    "comments": ['section id="comments"', 'div class="comment-list"'],
    "footer": ["footer", 'div class="site-footer"'],
}
_LAYOUT_TEMPLATES = [
    *["{}{}{}"] * 4,
    "<div>{}{}{}</div>",
    "<table><tr><td>{}<td>{}<td>{}</table>",
]
_ARTICLE_BLOCKS = [
    *["<p>{}</p>"] * 12,
    "<div>{}</div>",
    "<h2>{}</h2>",
    "<pre>{}</pre>",
    '<p><a href="/">{}</a></p>',
    "<section><p>{}</p></section>",
    "<blockquote><p>{}</p></blockquote>",
    "<ul><li>{}</li></ul>",
    '<ul><li><a href="/">{}</a></li></ul>',
    "<table><tr><td>{}</td></tr></table>",
    "<figure><figcaption>{}</figcaption></figure>",
]


def generate_starter_pages(
    spark: SparkSession, count: int = 300, seed: int = 42
) -> DataFrame:
    """Generate `count` labelled pages with columns `page_id`, `html` and `main_text`."""
    rng = random.Random(seed)
    html, main_text = zip(*(_generate_page(rng) for _ in range(count)))
    return spark.createDataFrame(
        pa.table({"page_id": range(-count, 0), "html": html, "main_text": main_text})
    )


def _generate_page(rng: random.Random) -> tuple[str, str]:
    def make_text(max_words: int) -> str:
        return " ".join(
            rng.choices(_FILLER_WORDS, k=rng.randint(1, max_words))
        ).capitalize()

    def make_links() -> str:
        items = (
            f'<li><a href="/">{make_text(3)}</a></li>' for _ in range(rng.randint(2, 7))
        )
        return f"<ul>{''.join(items)}</ul>"

    def wrap_in_tag(section: str, inner_html: str, plain_div_prob: float = 0) -> str:
        opening_tag = (
            "div"
            if rng.random() < plain_div_prob
            else rng.choice(_OPENING_TAGS[section])
        )
        return f"<{opening_tag}>{inner_html}</{opening_tag.split()[0]}>"

    def maybe_prepend_phrase(section: str, inner_html: str) -> str:
        if section not in BOILERPLATE_PHRASES or rng.random() < 0.6:
            return inner_html
        phrase = rng.choice(BOILERPLATE_PHRASES[section]).capitalize()
        return (
            f"<h3>{phrase}</h3>{inner_html}"
            if inner_html.startswith("<")
            else f"{phrase}: {inner_html}"
        )

    def make_boilerplate(
        sections: str, include_prob: float, plain_div_prob: float = 0
    ) -> str:
        sentence = rng.choice(["{}.", "<p>{}.</p>"]).format(make_text(25))
        comment_template = rng.choice(["<article><p>{}.</p></article>", "<p>{}.</p>"])
        section_html = {
            "header": rng.choice(["<h1>{}</h1>", '<a href="/">{}</a>']).format(
                make_text(3)
            ),
            "menu": make_links(),
            "sidebar": f"<h3>{make_text(3)}</h3>{rng.choice([make_links(), sentence])}",
            "form": f"<label>{make_text(8)}</label><input><button>{make_text(2)}</button>",
            "comments": "".join(
                comment_template.format(make_text(70)) for _ in range(rng.randint(1, 5))
            ),
            "footer": f"{rng.choice([make_links(), sentence, ''])}<p>&copy; {make_text(8)}</p>",
        }
        selected = [
            section for section in sections.split() if rng.random() < include_prob
        ]
        rendered = [
            (
                section,
                maybe_prepend_phrase(section, section_html.get(section, sentence)),
            )
            for section in selected
        ]
        return "".join(
            wrap_in_tag(section, content, plain_div_prob)
            for section, content in rendered
        )

    is_fragment = rng.random() < 0.2
    texts, body = [], ""
    if rng.random() < (0.3 if is_fragment else 0.9):
        texts.append(make_text(10))
        body += rng.choice(["<h1>{}</h1>", "<header><h1>{}</h1></header>"]).format(
            texts[-1]
        )
    for _ in range(rng.choice([1, 2] if is_fragment else [1, 3, 6, 12])):
        notice_phrase = (
            f" {rng.choice(BOILERPLATE_PHRASES['notice'])}"
            if rng.random() < 0.04
            else ""
        )
        texts.append(
            make_text(rng.choice([3, 30, 120]))
            + notice_phrase
            + rng.choice([".", ".", ".", ""])
        )
        body += rng.choice(_ARTICLE_BLOCKS).format(texts[-1]) + make_boilerplate(
            "advert sidebar", 0.04
        )
    if is_fragment:
        return body if len(texts) > 1 else rng.choice([body, texts[0]]), "\n\n".join(
            texts
        )
    body += make_boilerplate("menu notice form footer comments", 0.12)
    before = make_boilerplate(
        "notice header menu advert sidebar", 0.6, plain_div_prob=0.15
    )
    after = make_boilerplate(
        "sidebar comments form advert footer notice", 0.5, plain_div_prob=0.15
    )
    layout = rng.choice(_LAYOUT_TEMPLATES)
    return layout.format(before, wrap_in_tag("article", body), after), "\n\n".join(
        texts
    )
