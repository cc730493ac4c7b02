"""Extract the main text of web pages by classifying blocks with a conditional random field.

The model is fitted on a bounded sample of labelled pages. Extraction then parses, decodes and
reassembles each page in the task that read it, so no shuffle is needed.
"""

from collections.abc import Iterator
from itertools import compress

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnotnull, lit, xxhash64

from flowcast.llm.batches import Batches, split_batches_by_size
from flowcast.llm.crf import ChainCRF, fit_crf
from flowcast.llm.documents import sanitize_text
from flowcast.llm.html_blocks import ARTICLE, Block, parse_text_blocks, strip_landmarks
from flowcast.llm.html_features import extract_block_features

BLOCK_SEPARATOR = "\n\n"
SLICE_BYTES = 1 << 22


def label_by_landmarks(
    pages: DataFrame, max_pages: int = 200, seed: int = 42
) -> DataFrame:
    """Label a sample of pages from their landmarks, returning `page_id`, `html` and `main_text`.

    Provides weak labels when no hand-labelled data exists. Pages with no article region are dropped.
    """

    def extract_article_text(html: str) -> str:
        article_blocks = (
            block
            for block in parse_text_blocks(html)
            if block.element.region == ARTICLE
        )
        return BLOCK_SEPARATOR.join(block.text for block in article_blocks)

    def label_batches(batches: Batches) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = pa.array(
                map(extract_article_text, batch["html"].to_pylist()), pa.string()
            )
            yield batch.append_column("main_text", texts)

    sample_df = _sample_pages(
        pages.select(_page_id(), sanitize_text("html")), max_pages, seed
    )
    labelled_df = sample_df.mapInArrow(
        label_batches, "page_id long, html string, main_text string"
    )
    return labelled_df.filter(col("main_text") != "")


def train_extractor(
    labelled_df: DataFrame, max_pages: int = 1000, seed: int = 42
) -> ChainCRF:
    """Fit the model on at most `max_pages` rows of `page_id`, `html` and `main_text`.

    `main_text` holds the page's content blocks, in order and separated by blank lines. Rows where
    it is null are ignored. Each page is augmented with a copy stripped of landmarks, so the model
    can identify content from text and layout features on pages that have no landmarks.
    """
    valid_df = labelled_df.filter(isnotnull("main_text"))
    pages = valid_df.select(
        _page_id(), sanitize_text("html"), sanitize_text("main_text")
    )
    examples = []
    for _, html, main_text in _sample_pages(pages, max_pages, seed).collect():
        blocks = parse_text_blocks(html)
        labels = _align_block_labels(blocks, main_text)
        examples += [
            (extract_block_features(variant), labels)
            for variant in (blocks, strip_landmarks(blocks))
        ]
    return fit_crf(examples)


def extract_main_text(pages: DataFrame, model: ChainCRF) -> DataFrame:
    """Return `page_id`, `url` and the main `text` extracted from the full `html` of each row.

    Content blocks are joined by blank lines. Character references are decoded, and whitespace and
    `<br>` within a block collapse to one space. A null or empty page, or one without content,
    yields an empty string. Malformed markup is parsed on a best-effort basis, and duplicate rows
    are preserved.
    """

    def extract_page_text(html: str) -> str:
        blocks = parse_text_blocks(html)
        content_blocks = compress(blocks, model.decode(extract_block_features(blocks)))
        return BLOCK_SEPARATOR.join(block.text for block in content_blocks)

    def extract_batches(batches: Batches) -> Iterator[pa.RecordBatch]:
        for batch in split_batches_by_size(batches, "html", SLICE_BYTES):
            texts = pa.array(
                map(extract_page_text, batch["html"].to_pylist()), pa.string()
            )
            yield batch.drop_columns("html").append_column("text", texts)

    sanitized_df = pages.select(
        _page_id(), col("url").cast("string"), sanitize_text("html")
    )
    return sanitized_df.mapInArrow(
        extract_batches, "page_id long, url string, text string"
    )


def _page_id() -> Column:
    return col("page_id").cast("long")


def _sample_pages(pages: DataFrame, max_pages: int, seed: int) -> DataFrame:
    """Sample up to `max_pages` pages, filtering by id hash first to avoid shuffling the rest."""
    id_hash = xxhash64(lit(seed), "page_id")
    lowest_hashes_df = (
        pages.select(id_hash.alias("draw")).orderBy("draw").limit(max_pages)
    )
    (cutoff,) = lowest_hashes_df.agg(F.max("draw")).first()
    return (
        pages.filter(id_hash <= lit(cutoff))
        .orderBy(id_hash, *pages.columns)
        .limit(max_pages)
    )


def _align_block_labels(blocks: list[Block], main_text: str) -> list[bool]:
    """Return whether each block belongs to `main_text`, matching in document order."""
    target_texts = [" ".join(part.split()) for part in main_text.split(BLOCK_SEPARATOR)]
    block_texts = {block.text for block in blocks}
    remaining = [text for text in reversed(target_texts) if text in block_texts]
    labels = []
    for block in blocks:
        labels.append(remaining[-1:] == [block.text])
        if labels[-1]:
            remaining.pop()
    return labels
