"""Tests for message passing (against brute force) and text extraction from synthetic page layouts."""

import html
import random
import re
from itertools import product

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.comparison import sorted_rows
from tests.llm.corpus import prose, with_conflicting_columns
from tests.shops import read_table
from tillbook.llm.main_text import (
    UNTRAINED_MODEL,
    ExtractorTrainingConfig,
    extract_main_text,
    label_pages_from_markup,
    train_extractor,
)
from tillbook.llm.queries import page_main_texts
from tillbook.llm.tree_model import Forest, Potentials, compute_marginals

LAYOUTS = {
    "semantic": """<header><h1>{short}</h1><nav>{links}</nav></header><main><article><header>
        <h1>{title}</h1></header>{body}<aside>{long}</aside><footer>{short}</footer></article>
        <section id="comments"><h2>{short}</h2><article><p>{long}</p></article></section></main>
        <form><label>{short}</label><input><button>{short}</button></form>
        <footer>{long}</footer>""",
    "named": """<div class="page with-sidebar"><div id="top-menu">{links}</div>
        <div class="cookieNotice"><p>{long}</p></div><div class="post">
        <div class="post-header"><h1>{title}</h1></div>
        <div class="entry-content">{body}<div class="ad-slot">{long}</div></div></div>
        <div class="sidebar"><p>{long}</p></div></div>
        <div class="comment-list"><p>{long}</p></div>""",
    "nameless": """<div class="x1">{links}</div><div class="x2">{short}</div><div class="x3">
        <div class="x4"><h1>{title}</h1>{body}</div><div class="x5"><h3>{short}</h3>{links}</div>
        </div><div class="x6"><div><p>{long}</p></div><div><p>{short}</p></div></div>
        <div class="x7"><p>{short}</p></div>""",
    "teasers": """<main><div>{long}</div>
        <article class="tag-social"><h1>{title}</h1>{body}{links}</article>
        <div><article><h2>{short}</h2><p>{long}</p></article>
        <article>{long}</article></div></main>""",
    "table": """<form><table><tr><td>{links}<td><h1>{title}</h1>{lines}
        <tr><td>{short} <a href="/">{short}</a></table></form>""",
}


def make_page(layout: str, seed: int) -> tuple[str, str]:
    """Return a synthetic page's HTML and its expected main text."""
    rng = random.Random(seed)
    title = prose((seed, "title"), 5)
    blocks = [
        prose((seed, n), length) + "."
        for n, length in enumerate([70, 1, 50, rng.randint(2, 90)])
    ]
    linked_blocks = [
        re.sub(r"^(\w+ \w+ \w+ )(\w+)", r'\1<a href="/">\2</a>', block)
        for block in blocks
    ]
    body_html = layout.format(
        title=title,
        body="".join(f"<p>{block}</p>" for block in linked_blocks),
        lines="<br>".join(linked_blocks),
        links="<ul>"
        + "".join(f'<li><a href="/">{prose(n, 2)}</a>' for n in range(6))
        + "</ul>",
        short=prose((seed, "short"), 4),
        long=prose((seed, "long"), 25) + ".",
    )
    return f"<html><head><title>{title}</title><body>{body_html}", "\n".join(
        [title, *blocks]
    )


def extract(spark, html_pages: list[str | None], model: Potentials) -> list[str]:
    pages_df = spark.createDataFrame(list(enumerate(html_pages)), "n int, html string")
    return [
        text
        for _, text in sorted_rows(
            pages_df.select("n", extract_main_text(F.col("html"), model))
        )
    ]


@pytest.fixture(scope="module")
def sample_model(spark, sample_dir) -> Potentials:
    pages_df = with_conflicting_columns(
        spark.read.parquet(f"{sample_dir}/pages.parquet")
    )
    return train_extractor(
        label_pages_from_markup(pages_df), ExtractorTrainingConfig(shard_bytes=300_000)
    )


def test_marginals_match_brute_force_enumeration():
    rng = np.random.default_rng(1)
    parent = np.array([-1, 0, 0, 1, 1, 3, -1, 6])
    depth = np.array([0, 1, 1, 2, 2, 3, 0, 1])
    forest = Forest(parent, depth, rng.integers(2, size=8), rng.normal(size=(8, 3)))
    potentials = Potentials(rng.normal(size=3), rng.normal(size=(2, 2, 2)))
    labelings = np.array(list(product((0, 1), repeat=8)))
    children = np.flatnonzero(parent >= 0)
    parent_labels = labelings[:, parent[children]]
    child_labels = labelings[:, children]
    weights = np.exp(
        labelings @ forest.features @ potentials.node
        + potentials.edge[forest.edge[children], parent_labels, child_labels].sum(
            axis=1
        )
    )
    node_marginals, edge_marginals = compute_marginals(forest, potentials)
    assert node_marginals == pytest.approx(weights @ labelings / weights.sum())
    assert edge_marginals[children, 1, 0] == pytest.approx(
        weights @ (parent_labels > child_labels) / weights.sum()
    )


def test_extracts_article_text_from_sample_pages(spark, sample_dir):
    expected = []
    for row in read_table(sample_dir, "pages"):
        article = re.search("<article>(.*)</article>", row["html"], re.DOTALL)[1]
        blocks = (
            " ".join(html.unescape(block).split())
            for block in re.split("<[^>]*>", article)
        )
        text = "\n".join(filter(None, blocks))
        expected.append((row["page_id"], row["url"], text, len(text)))
    assert sorted_rows(page_main_texts(spark, sample_dir)) == sorted(expected)


@pytest.mark.parametrize("layout", LAYOUTS)
def test_model_generalizes_to_unseen_layouts(spark, sample_model, layout):
    html_pages, expected = zip(
        *(make_page(LAYOUTS[layout], seed) for seed in range(10))
    )
    assert extract(spark, html_pages, sample_model) == list(expected)


def test_training_corrects_untrained_model_errors(spark):
    """On these pages, the list of links is part of the main text."""
    links = "\n".join(prose(n, 2) for n in range(6))
    pages = [
        make_page("<nav>{short}</nav><div><h1>{title}</h1>{body}{links}</div>", n)
        for n in range(30)
    ]
    pages = [(page_html, f"{text}\n{links}") for page_html, text in pages]
    training_data = [*pages[:20], pages[0], (None, "text"), ("<p>no text", None)]
    training_data = spark.createDataFrame(training_data, "html string, text string")
    html_pages, expected = map(list, zip(*pages[20:]))
    assert extract(spark, html_pages, UNTRAINED_MODEL) != expected
    assert extract(spark, html_pages, train_extractor(training_data)) == expected


def test_learns_all_layouts_from_zero_initialized_model(spark):
    pages = [
        make_page(layout, seed) for seed in range(15) for layout in LAYOUTS.values()
    ]
    training_df = spark.createDataFrame(pages[:40], "html string, text string")
    zero_model = Potentials(*map(np.zeros_like, UNTRAINED_MODEL))
    model = train_extractor(
        training_df, ExtractorTrainingConfig(penalty=0.01, steps=100), zero_model
    )
    html_pages, expected = map(list, zip(*pages[40:]))
    assert extract(spark, html_pages, model) == expected


def test_handles_edge_cases_and_malformed_html(spark, sample_model):
    long_text = prose("long", 150_000)
    cases = {
        None: "",
        "": "",
        "<nav><a href='/'>Home</a></nav><script>'<p>no</p>'</script>": "",
        "Just text.": "Just text.",
        "<article><p>a&amp;b &lt;i&gt;\n &#233;&nbsp; <b>bo</b>ld": "a&b <i> é bold",
        "<article><h1><a href=/>T</a></h1><p>See<p><a href=/>this</a></article>": "T\nSee\nthis",
        "<article>1 < 2 &#"
        + "9" * 5000
        + "; cut"
        + "<a " * 100_000: "1 < 2 \ufffd cut",
        "<article>open" + "<!-- a>" * 100_000: "open",
        "<article><p>again<p>again": "again\nagain",
        "<article>a<span hidden>b<i>c</i></span><!-- d --><![e]></i></div>f<p hidden>g": "af",
        f"<article><p>{long_text}</p></article>": long_text,
        "<article>" + "<div>" * 5000 + "Deep down.": "Deep down.",
    }
    assert extract(spark, list(cases), sample_model) == list(cases.values())


def test_empty_input_returns_untrained_model(spark, tmp_path):
    empty_df = spark.createDataFrame([], "page_id long, url string, html string")
    assert train_extractor(label_pages_from_markup(empty_df)) is UNTRAINED_MODEL
    empty_df.write.parquet(f"{tmp_path}/pages.parquet")
    assert page_main_texts(spark, str(tmp_path)).collect() == []
