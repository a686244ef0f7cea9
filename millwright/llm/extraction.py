"""Main-text extraction from HTML: a conditional random field labels each leaf block as article or boilerplate."""

from bisect import bisect
from collections import Counter
from collections.abc import Iterator, Sequence
from functools import partial

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from millwright.llm.batches import add_columns, broadcast_value
from millwright.llm.block_features import extract_block_features
from millwright.llm.crf import LinearChainCRF, fit_crf
from millwright.llm.dom import parse_text_blocks

# Training splits pages into sequences of at most this many blocks. Inference always decodes the entire page.
MAX_SEQUENCE_BLOCKS = 64


def train_extractor(
    labelled_pages: DataFrame,
    max_sequences: int = 1500,
    html_column: str = "html",
    label_column: str = "main_text",
) -> LinearChainCRF:
    """Fit a CRF on pages labelled with their main text, one block per line.

    Executors convert the pages into labelled sequences of up to `MAX_SEQUENCE_BLOCKS` blocks. At most `max_sequences`
    distinct sequences are sampled by hash and collected to the driver for fitting. The feature set is fixed, so the
    model is only a few kilobytes. Pages with a null label are skipped, and a model fitted on no pages extracts nothing.
    """
    pages = labelled_pages.select(
        F.col(html_column).alias("html"), F.col(label_column).alias("main_text")
    )
    added_schema = (
        "chains array<struct<features: array<array<string>>, labels: array<boolean>>>"
    )
    sequences = add_columns(
        pages.filter("main_text IS NOT NULL"),
        pages.columns,
        added_schema,
        lambda: _build_labelled_sequences,
    )
    distinct_sequences = sequences.select(F.inline("chains")).distinct()
    sample = (
        distinct_sequences.orderBy(F.xxhash64("features", "labels"))
        .limit(max_sequences)
        .toArrow()
    )
    return fit_crf(sample["features"].to_pylist(), sample["labels"].to_pylist())


def extract_main_text(
    pages: DataFrame, model: LinearChainCRF, html_column: str = "html"
) -> DataFrame:
    """Add `text` (the article blocks joined by newlines) and the counts `n_blocks` and `n_kept_blocks`.

    Character references are decoded, and whitespace and line breaks within a block collapse to a single space. No
    shuffle is required. A null or empty page yields empty text. There is no limit on page length or nesting depth,
    malformed markup is parsed on a best-effort basis, and duplicate rows are preserved.
    """
    get_model = broadcast_value(pages.sparkSession, model)
    added_schema = "text string, n_blocks int, n_kept_blocks int"
    return add_columns(
        pages, [html_column], added_schema, lambda: partial(_extract_batch, get_model())
    )


def label_blocks(texts: Sequence[str], main_text: str) -> list[bool]:
    """Label each of a page's block texts by whether it is a line of the main text.

    A line may be duplicated elsewhere on the page, such as a title repeated in a breadcrumb. In that case, the
    occurrence closest to the other main-text lines is labelled.
    """
    line_counts = Counter(" ".join(line.split()) for line in main_text.split("\n"))
    block_counts = Counter(texts)
    unambiguous_indices = [
        idx for idx, text in enumerate(texts) if block_counts[text] <= line_counts[text]
    ]

    def distance_to_unambiguous(idx: int) -> int:
        insertion_point = bisect(unambiguous_indices, idx)
        return min(
            (
                abs(idx - neighbour)
                for neighbour in unambiguous_indices[
                    max(insertion_point - 1, 0) : insertion_point + 1
                ]
            ),
            default=0,
        )

    labels = [False] * len(texts)
    for idx in sorted(range(len(texts)), key=distance_to_unambiguous):
        labels[idx] = line_counts[texts[idx]] > 0
        line_counts[texts[idx]] -= 1
    return labels


def _decode_pages(pages: pa.Array) -> Iterator[str]:
    return (
        (page or b"").decode(errors="replace")
        for page in pages.cast(pa.large_binary()).to_pylist()
    )


def _build_labelled_sequences(pages: pa.Array, main_texts: pa.Array) -> list[list]:
    sequences = []
    for page, main_text in zip(_decode_pages(pages), _decode_pages(main_texts)):
        blocks = parse_text_blocks(page)
        features, labels = extract_block_features(blocks), label_blocks(
            [block.text for block in blocks], main_text
        )
        chunks = [
            slice(start, start + MAX_SEQUENCE_BLOCKS)
            for start in range(0, len(blocks), MAX_SEQUENCE_BLOCKS)
        ]
        sequences.append([(features[chunk], labels[chunk]) for chunk in chunks])
    return [sequences]


def _extract_batch(model: LinearChainCRF, pages: pa.Array) -> list[tuple]:
    rows = []
    for page in _decode_pages(pages):
        blocks = parse_text_blocks(page)
        article_texts = [
            block.text
            for block, is_article in zip(
                blocks, model.decode(extract_block_features(blocks))
            )
            if is_article
        ]
        rows.append(("\n".join(article_texts), len(blocks), len(article_texts)))
    return list(zip(*rows))
