"""Test that message passing is exact and extraction generalizes to unseen pages and layouts."""

import html
import re
from itertools import product

import numpy as np
import pytest

from skyledger.llm import main_text, queries
from skyledger.llm.example_pages import generate_example_pages
from skyledger.llm.tree_model import Forest, TreeModel
from tests.llm.corpus import generate_text, table
from tests.support import assert_same_rows, read_table, collect_sorted_values

ONE, TWO, OTHER = (f"{generate_text(seed, 25)}." for seed in (1, 2, 3))
STORY = f"<h1>Title</h1><p>{ONE}</p><p>{TWO}</p>"
TEXT = f"Title\n\n{ONE}\n\n{TWO}"
MENU_HTML = "<a href=/a>News</a> <a href=/b>Sport</a> <a href=/c>More</a>"
# Synthetic HTML pages mapped to their expected main text.
CASES = {
    "<article><h1> A\n&amp;lt;\tB</h1><p>c<b>d</b> <i>e</i><br>f&nbsp;&#x1F600;<p>g</article>": (
        "A &lt; B\n\ncd e f 😀\n\ng"
    ),
    f"<title>x</title><style>p{{}}</style><article>{STORY}"
    "<script>a='</p>'</script><!-- <p>x -->": TEXT,
    f"<article>{STORY}<p hidden>x</p><div style='display: none'><p>x</div><button>x</button>": TEXT,
    "<article><header><h1>Title</h1></header>"
    f"<p>{ONE}<aside>{OTHER}</aside><p>{TWO}</article>": TEXT,
    f"<article>{STORY}<div id=comments>"
    f"{f'<article><p>{OTHER}</article>' * 300}</div></article>": TEXT,
    "<header><h1>Site</h1></header>"
    f"<main>{STORY}<form>{OTHER}</form></main><div>{OTHER}</div>": TEXT,
    f"<div class='has-sidebar'><div class=entry>{STORY}</div>"
    f"<div class=sideBar>{OTHER}</div>": TEXT,
    f"<form><div class=menu>{MENU_HTML}</div><div>{STORY}</div></form>": TEXT,
    f"<div>{MENU_HTML}</div><div>{STORY}</div><div><p>Nice one</p></div><div>(c) 2020</div>": TEXT,
    f"<table><tr><td>{MENU_HTML}<td>{STORY}</table>": TEXT,
    "<article><p>a <span class=ad>buy</span> b<ul><li>c<li>d</ul>e</article>": "a b\n\nc\n\nd\n\ne",
    f"<nav>{MENU_HTML}</nav><article></article><footer>{OTHER}</footer>": "",
    f"</p></b>{'<div>' * 5000}{ONE}": ONE,
    f"<![odd]>{ONE} &#{'9' * 5000};": f"{ONE} �",
    ONE: ONE,
}


def get_expected_article_text(page: str | None) -> str:
    article_html = "".join(re.findall("(?s)<article>(.*)</article>", page or ""))
    blocks = (
        html.unescape(re.sub("<[^>]*>", "", part))
        for part in re.split("</?(?:p|h1)>", article_html)
    )
    return "\n\n".join(filter(None, (" ".join(block.split()) for block in blocks)))


def extract_texts(spark, model, pages) -> list[str]:
    pages_df = table(
        spark, [dict(page_id=n, html=page) for n, page in enumerate(pages)], "pages"
    )
    return [
        text
        for _, text in collect_sorted_values(
            main_text.extract_main_text(pages_df, model), "page_id", "text"
        )
    ]


@pytest.fixture(scope="module")
def model(spark, sample_dir) -> TreeModel:
    pages_df = queries.read_table(spark, sample_dir, "pages")
    return main_text.train_extractor(main_text.label_by_markup(pages_df))


def test_extracts_article_text_from_every_page(spark, corpus_dir):
    texts = [
        (page, get_expected_article_text(page["html"]))
        for page in read_table(corpus_dir, "pages")
    ]
    expected = [
        dict(page_id=p["page_id"], url=p["url"], text=t, n_chars=len(t))
        for p, t in texts
    ]
    assert_same_rows(queries.page_texts(spark, corpus_dir), expected)


def test_handles_varied_layouts_and_malformed_html(spark, model):
    assert extract_texts(spark, model, CASES) == list(CASES.values())


def test_exact_match_accuracy_on_held_out_pages(spark, model):
    pages, texts = zip(*generate_example_pages(300, seed=99))
    assert (
        np.mean(
            np.array(extract_texts(spark, model, pages), object)
            == np.array(texts, object)
        )
        > 0.95
    )


def test_extracts_held_out_pages_without_semantic_markup(spark, model, data_root):
    pages = [page["html"] for page in read_table(data_root / "sf0.1", "pages")[-300:]]
    non_semantic_pages = [
        re.sub(r'(</?)(?:article|nav|footer|div class="ad")>', r"\1div>", page)
        for page in pages
    ]
    actual = extract_texts(spark, model, non_semantic_pages)
    assert (
        np.mean(
            [
                text == get_expected_article_text(page)
                for text, page in zip(actual, pages)
            ]
        )
        > 0.95
    )


def test_training_labels_determine_extracted_content(spark):
    pages = [
        f"<article><h1>Title</h1><p>{generate_text(n, 9)}<p>{generate_text(-n, 20)}"
        for n in range(1, 30)
    ]
    labeled_pages = [
        (page, get_expected_article_text(f"{page}</article>").partition("\n\n")[2])
        for page in pages
    ]
    model = main_text.train_extractor(
        spark.createDataFrame(labeled_pages, ["html", "text"]), examples=0
    )
    assert extract_texts(spark, model, [f"<article>{STORY}"]) == [f"{ONE}\n\n{TWO}"]


def test_marginals_match_brute_force():
    parents = np.array([-1, 0, 0, 1, 1, 4, -1, 6])
    depths = np.array([0, 1, 1, 2, 2, 3, 0, 1])
    rng = np.random.default_rng(1)
    features = rng.normal(size=(8, 3))
    weights = rng.normal(size=(3, 2, 2))
    assignments = np.array([(*states, 0) for states in product((0, 1), repeat=8)])
    potentials = np.tensordot(features, weights, 1)
    unnormalized_probs = np.exp(
        [
            potentials[range(8), states[parents], states[:8]].sum()
            for states in assignments
        ]
    )
    marginals = TreeModel(weights).marginals(Forest(parents, depths), features)
    assert marginals == pytest.approx(
        unnormalized_probs @ assignments[:, :8] / unnormalized_probs.sum()
    )
