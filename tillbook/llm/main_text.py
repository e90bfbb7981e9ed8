"""Extract the main text of web pages using a graphical model over their DOM trees.

Each element and text block is classified as content or boilerplate. Parent-child potentials let
context influence the label: a one-word line in an article is kept, while a long teaser among links
is dropped. A block is kept if its marginal probability of being content is at least 0.5.

The model is trained on labelled pages. Labels can be derived from pages with article markup. Each
page is also used for training with that markup masked, so the model generalizes to pages without
it.
"""

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillbook.llm.batches import map_texts
from tillbook.llm.documents import sample_by_hash, text_or_empty
from tillbook.llm.dom import FEATURES, Page
from tillbook.llm.tree_model import Forest, Potentials, fit, compute_marginals
from tillbook.session import get_shuffle_partitions
from tillbook.storage.workspace import materialize

# Initial parameters: the log-odds of content for each feature, and the bonus for a child having the
# same label as its parent, for elements and text blocks respectively.
_INITIAL_WEIGHTS = {
    "element": -1.0,
    "text": -3.0,
    "in_furniture": -20.0,
    "in_article": 5.0,
    "beside_article": -5.0,
    "in_link_list": -6.0,
    "in_named_content": 1.0,
    "in_densest": 4.5,
    "title": 3.0,
    "prose": 0.0,
    "link_share": -4.0,
    "length": 0.5,
    "sentence": 0.25,
}
_INITIAL_AGREEMENT = (0.5, 1.0)

UNTRAINED_MODEL = Potentials(
    np.array([_INITIAL_WEIGHTS[name] for name in FEATURES]),
    np.array([agreement * np.eye(2) for agreement in _INITIAL_AGREEMENT]),
)


@dataclass(frozen=True)
class ExtractorTrainingConfig:
    """Training settings. At most ``max_pages`` labelled pages are used, sampled by hash.

    Pages are partitioned into shards of about ``shard_bytes``. One model is fitted per shard, and
    the models are averaged. ``penalty`` and ``steps`` are passed to ``tree_model.fit``.
    """

    max_pages: int = 1024
    shard_bytes: int = 1 << 20
    penalty: float = 1.0
    steps: int = 40


def extract_main_text(html: Column, model: Potentials) -> Column:
    """Extract a page's content blocks in document order, one per line.

    Character references are decoded, whitespace within a block is collapsed, and ``<br>`` ends a
    block. Pages that are null, empty or have no content return an empty string. Duplicate blocks
    are preserved, and pages are parsed in full regardless of length or depth.
    """

    def extract(pages: list[Page]) -> Iterator[str]:
        content_probs, _ = compute_marginals(
            Forest.joined([page.tree() for page in pages]), model
        )
        content_mask = iter((content_probs >= 0.5).tolist())
        for page in pages:
            yield "\n".join(
                node.text
                for node, is_content in zip(page.nodes, content_mask)
                if is_content and node.text
            )

    return _map_pages(html, extract)


def extract_article_text(html: Column) -> Column:
    """Extract the text marked up as the page's article, or an empty string if there is none."""

    def extract(pages: list[Page]) -> Iterator[str]:
        for page in pages:
            yield "\n".join(
                node.text for node in page.nodes if page.is_marked_content(node)
            )

    return _map_pages(html, extract)


def label_pages_from_markup(
    pages: DataFrame, max_pages: int = ExtractorTrainingConfig.max_pages
) -> DataFrame:
    """Sample up to ``max_pages`` and return ``html`` and ``text`` for those with article markup."""
    sample = sample_by_hash(pages.select("html"), "html", max_pages)
    labelled_pages = materialize(
        sample.withColumn("text", extract_article_text(F.col("html"))), "labelled-pages"
    )
    return labelled_pages.where(F.col("text") != "")


def train_extractor(
    labelled_pages: DataFrame,
    config: ExtractorTrainingConfig = ExtractorTrainingConfig(),
    initial_model: Potentials = UNTRAINED_MODEL,
) -> Potentials:
    """Train the extractor on page ``html`` labelled with its main ``text``, one block per line.

    Nulls are treated as empty and pages are deduplicated. Empty input returns ``initial_model``.
    """
    pages = labelled_pages.select(
        *(text_or_empty(name).alias(name) for name in ("html", "text"))
    )
    sample = materialize(
        sample_by_hash(pages, "html", config.max_pages), "training-pages"
    )
    (n_bytes,) = sample.agg(F.sum(F.octet_length("html"))).first()
    if not n_bytes:
        return initial_model

    def fit_shard(shard: pa.Table) -> pa.Table:
        trees, labels = [], []
        for row in shard.sort_by("html").to_pylist():
            page = Page(row["html"])
            trees += [page.tree(), page.tree(trust_markup=False)]
            labels += 2 * [label_nodes(page, row["text"])]
        forest = Forest.joined(trees)
        targets = np.concatenate(labels)
        model = fit(
            forest, targets, initial_model, penalty=config.penalty, steps=config.steps
        )
        weights = np.append(model.node, model.edge)
        return pa.table({"place": range(len(weights)), "weight": weights})

    n_shards = math.ceil(n_bytes / config.shard_bytes)
    avg_weights = (
        sample.withColumn("shard", F.pmod(F.xxhash64("html"), n_shards).cast("int"))
        .repartitionById(
            min(n_shards, get_shuffle_partitions(sample.sparkSession)), F.col("shard")
        )
        .groupBy("shard")
        .applyInArrow(fit_shard, "place long, weight double")
        .groupBy("place")
        .avg("weight")
    )
    node_weights, edge_weights = np.split(
        [weight for _, weight in sorted(avg_weights.collect())], [len(FEATURES)]
    )
    return Potentials(node_weights, edge_weights.reshape(initial_model.edge.shape))


def label_nodes(page: Page, text: str) -> np.ndarray:
    """Label as 1 each block matching a line of ``text``, and each element made mostly of them."""
    lines = {" ".join(line.split()) for line in text.split("\n")}
    content_chars = page.summed(lambda block: block.chars if block.text in lines else 0)
    return np.array(
        [2 * chars > node.chars for chars, node in zip(content_chars, page.nodes)], int
    )


def _map_pages(html: Column, extract: Callable[[list[Page]], Iterator[str]]) -> Column:
    """Parse ``html`` in batches and apply ``extract`` to produce one string per page."""

    def extract_batch(html_batch: pa.Array) -> pa.Array:
        return pa.array(extract(list(map(Page, html_batch.to_pylist()))), pa.string())

    return map_texts(html, extract_batch, "string")
