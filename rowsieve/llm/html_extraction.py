"""Extract the main text of web pages with a conditional random field (CRF) over leaf blocks.

Each block's features come from its ancestor tags and class names, its text, and its position in
the page. The CRF also learns that article blocks tend to be contiguous, so a one-word paragraph
inside an article is kept, while a well-formed sentence in a footer is dropped.

Edge cases: null or empty pages produce empty text. Pages are parsed in full, however long or
malformed. Rows are processed independently, including duplicates and rows with a null ``page_id``
or ``url``. Blocks with tied label scores are dropped. Other columns are ignored.
"""

from __future__ import annotations

from bisect import bisect_left
from collections import Counter
from collections.abc import Iterator, Sequence
from difflib import SequenceMatcher
from functools import lru_cache, partial

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rowsieve.llm.crf import ChainModel, fit_chain_model
from rowsieve.llm.html_blocks import CONTENT, Block, Element, extract_text_blocks
from rowsieve.llm.tasks import map_chunks

_WORD_COUNT_BINS = (1, 3, 7, 15, 40)
_LINK_DENSITY_BINS = (0.0, 0.3, 0.6, 0.9)
_SENTENCE_ENDS = tuple('.!?…。"”')
_TEXT_TAGS = frozenset("blockquote dd dl dt h1 h2 h3 h4 h5 h6 li ol p pre ul".split())


def train_extractor(labelled_df: DataFrame, max_pages: int = 2_000) -> ChainModel:
    """Train the CRF on pages with ``html`` and ground-truth ``main_text`` (one block per line).

    Inputs larger than ``max_pages`` are downsampled to that size by page hash. Training runs on
    the driver. Rows with a null in either column are skipped.
    """
    pages = labelled_df.select("html", "main_text").dropna()
    sample = pages.orderBy(F.xxhash64("html", "main_text")).limit(max_pages).collect()
    feature_sequences, label_sequences = [], []
    for html, main_text in sample:
        blocks = extract_text_blocks(html)
        feature_sequences.append(list(block_features(blocks)))
        label_sequences.append(_labels(blocks, main_text))
    return fit_chain_model(feature_sequences, label_sequences)


def extract_main_text(pages: DataFrame, model: ChainModel) -> DataFrame:
    """Extract main text from ``html``, returning ``page_id``, ``url``, ``text`` and ``n_chars``.

    The text contains the article's blocks, including the headline, one per line in page order.
    """
    input_df = pages.select(
        F.col("page_id").cast("long"), "url", F.coalesce("html", F.lit(""))
    )
    schema = "page_id long, url string, text string"
    extracted_df = map_chunks(input_df, partial(_extract_chunk, model), schema)
    return extracted_df.withColumn("n_chars", F.length("text").cast("long"))


def block_features(blocks: Sequence[Block]) -> Iterator[list[str]]:
    """Yield the active feature names for each block of a page."""
    headline_idx = next(
        (i for i, block in enumerate(blocks) if _is_headline(block)), None
    )
    article = (
        None if headline_idx is None else _find_article_container(blocks, headline_idx)
    )
    article_blocks = (
        blocks[article.first : min(article.stop, len(blocks))] if article else blocks
    )
    containers = {"core": _find_main_container(article_blocks), "story": article}
    dominant_tag = _find_dominant_tag(article_blocks)
    has_content = any(block.element.regions == {CONTENT} for block in blocks)
    has_article = any(
        container and "article" in container.tags for container in containers.values()
    )

    for i, block in enumerate(blocks):
        text, element = block.text, block.element
        link_feature = f"links {bisect_left(_LINK_DENSITY_BINS, block.link_share)}"
        regions = element.regions
        nearest = element.nearest_region
        if has_article and "article" not in element.tags:
            # Outside an explicit <article>, a name such as "main" only indicates a wrapper.
            regions = regions - {CONTENT}
            nearest = None if nearest == CONTENT else nearest
        features = [
            *_ancestor_features(element.tag, element.tags, regions, nearest),
            f"words {bisect_left(_WORD_COUNT_BINS, text.count(' ') + 1)}",
            link_feature,
            f"{link_feature} in tag {element.tag}",
            f"{link_feature} in regions {sorted(regions)}",
            "sentence" if text.endswith(_SENTENCE_ENDS) else "fragment",
        ]
        if "©" in text:
            features += ["copyright sign", f"copyright sign with {nearest} nearest"]
        if has_content and CONTENT not in regions:
            features.append("beside the content")
        if headline_idx is not None and i <= headline_idx:
            features.append("headline" if i == headline_idx else "before the headline")
        if element.tag == dominant_tag:
            features.append("usual tag")
        position_features = [
            f"{'before' if i < container.first else 'in' if i < container.stop else 'after'} {name}"
            for name, container in containers.items()
            if container
        ]
        yield [
            *features,
            *position_features,
            f"{position_features} with {nearest} nearest",
        ]


def _extract_chunk(
    model: ChainModel, ids: pa.Array, urls: pa.Array, pages: pa.Array
) -> tuple:
    def extract_page_text(html: str) -> str:
        blocks = extract_text_blocks(html)
        labels = model.decode(list(block_features(blocks)))
        return "\n".join(
            block.text for block, is_main in zip(blocks, labels) if is_main
        )

    return ids, urls, [extract_page_text(html) for html in pages.to_pylist()]


@lru_cache(maxsize=10_000)
def _ancestor_features(
    tag: str, tags: frozenset[str], regions: frozenset[str], nearest_region: str | None
) -> tuple[str, ...]:
    return (
        f"tag {tag}",
        f"nearest region {nearest_region}",
        f"tag {tag} in regions {sorted(regions)}",
        f"regions {sorted(regions)}",
        "in furniture" if regions - {CONTENT} else "in no furniture",
        *(f"below tag {name}" for name in sorted(tags)),
        *(f"below region {name}" for name in sorted(regions)),
    )


def _is_outside_boilerplate(block: Block) -> bool:
    return block.element.regions <= {CONTENT}


def _is_headline(block: Block) -> bool:
    element = block.element
    return element.tag == "h1" and (
        _is_outside_boilerplate(block) or element.regions == {CONTENT, "header"}
    )


def _find_article_container(
    blocks: Sequence[Block], headline_idx: int
) -> Element | None:
    """Return the lowest common ancestor of the headline and the first body text after it."""
    for i in range(headline_idx + 1, len(blocks)):
        if _is_outside_boilerplate(blocks[i]) and blocks[i].link_share < 1:
            container = blocks[headline_idx].element
            while container.stop <= i:
                container = container.parent
            return container
    return None


def _find_dominant_tag(blocks: Sequence[Block]) -> str | None:
    """Return the tag with the most text, excluding links and boilerplate."""
    weights: Counter[str] = Counter()
    for block in filter(_is_outside_boilerplate, blocks):
        weights[block.element.tag] += len(block.text) * (1 - block.link_share)
    return max(weights, key=weights.__getitem__, default=None)


def _find_main_container(blocks: Sequence[Block]) -> Element | None:
    """Return the container that directly holds the most text, excluding links and boilerplate."""
    weights: Counter[Element] = Counter()
    for block in filter(_is_outside_boilerplate, blocks):
        container = block.element
        for _ in range(2):
            container = container.parent if container.tag in _TEXT_TAGS else container
        if container is block.element and container.stop - container.first == 1:
            container = container.parent
        weights[container] += len(block.text) * (1 - block.link_share)
    return max(weights, key=weights.__getitem__, default=None)


def _labels(blocks: Sequence[Block], main_text: str) -> list[bool]:
    """Label the main-text blocks, using sequence alignment to disambiguate duplicate text."""
    lines = [" ".join(line.split()) for line in main_text.split("\n")]
    matcher = SequenceMatcher(
        None, [block.text for block in blocks], lines, autojunk=False
    )
    labels = [False] * len(blocks)
    for start, _, size in matcher.get_matching_blocks():
        labels[start : start + size] = [True] * size
    return labels
