"""Extract the main text of web pages by two-pass block classification (after Pomikálek, 2011).

Python only splits the HTML into blocks. Both passes are Spark expressions over each page's array
of blocks, so there is no shuffle and the cost is linear in page size.
"""

from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type
from pyspark.sql.types import StructField, StructType

from civitide.llm.arrays import counts_to_offsets, slice_batches
from civitide.llm.frames import quoted_col, valid_utf8_text
from civitide.llm.html_blocks import split_blocks
from civitide.llm.words import STOP_WORDS, tokenize_words
from civitide.operators.fence import with_fenced

_MARKUP_FIELDS = {
    "text": pa.string(),
    "link_chars": pa.int64(),
    "heading": pa.bool_(),
    "in_article": pa.bool_(),
    "furniture": pa.bool_(),
    "parent": pa.int64(),
}
_BLOCK_TYPE = pa.struct(_MARKUP_FIELDS | {"stop_density": pa.float64()})

BAD = "bad"
SHORT = "short"
NEARLY_GOOD = "nearly good"
GOOD = "good"


@dataclass(frozen=True)
class BlockThresholds:
    """Block classification thresholds: length in characters, stop word density and link density."""

    short_below: int = 70
    long_from: int = 200
    some_stop_words: float = 0.1
    many_stop_words: float = 0.2
    many_links: float = 0.25
    many_links_in_article: float = 0.6
    stop_words: frozenset[str] = STOP_WORDS


def extract_main_text(
    pages: DataFrame,
    keep: Iterable[str] = ("page_id", "url"),
    thresholds: BlockThresholds = BlockThresholds(),
    html_column: str = "html",
) -> DataFrame:
    """Return the ``keep`` columns and the extracted main ``text`` for each page.

    The first pass classifies each block as good, bad, nearly good or short by stop word density,
    length and link density. The second resolves the last two classes using the nearest good or bad
    block on each side. A nearly good block needs one good neighbour, unless the page has no good
    blocks. A short block needs two, or one that is its HTML sibling or that it is a heading for.
    Good blocks are joined with blank lines.

    HTML structure is also used. Blocks marked as boilerplate (menus, ads, comments, forms) are
    always dropped. If the page marks up an article, everything outside it is dropped, its
    boundaries count as good, one good neighbour is enough, and only link density makes a block bad.

    Null, empty or unparseable HTML yields an empty string. Each input row produces one output row,
    regardless of its id or duplicates, so empty input gives empty output. Other columns are
    ignored, and a ``keep`` column named ``text`` is replaced.
    """
    keep = [name for name in keep if name.lower() != "text"]
    passthrough_cols = [
        quoted_col(name).alias(f"kept_{index}") for index, name in enumerate(keep)
    ]
    df = pages.select(*passthrough_cols, valid_utf8_text(html_column).alias("html"))
    blocks_field = StructField("blocks", from_arrow_type(pa.list_(_BLOCK_TYPE)))
    schema = StructType([*df.schema.fields[:-1], blocks_field])
    df = df.mapInArrow(partial(_split_pages, thresholds.stop_words), schema)

    has_article = F.col("marked")
    passes = [
        (
            "marked",
            F.exists("blocks", lambda block: block.in_article & ~block.furniture),
        ),
        (
            "blocks",
            F.filter("blocks", lambda b: ~has_article | (b.in_article & ~b.furniture)),
        ),
        (
            "classes",
            F.transform("blocks", lambda block: _classify_block(block, thresholds)),
        ),
        ("none_good", ~F.array_contains("classes", GOOD)),
        (
            "classes",
            _reclassify_by_neighbours(NEARLY_GOOD, _should_keep_nearly_good_block),
        ),
        ("classes", _reclassify_by_neighbours(SHORT, _should_keep_short_block)),
    ]
    for name, expr in passes:
        df = with_fenced(df, {name: expr})
    good_blocks = F.filter("blocks", lambda _, index: F.col("classes")[index] == GOOD)
    restored_cols = [
        F.col(f"kept_{index}").alias(name) for index, name in enumerate(keep)
    ]
    return df.select(
        *restored_cols, F.array_join(good_blocks["text"], "\n\n").alias("text")
    )


def _classify_block(block: Column, thresholds: BlockThresholds) -> Column:
    length = F.length(block.text)
    has_article = F.col("marked")
    max_link_density = F.when(has_article, thresholds.many_links_in_article).otherwise(
        thresholds.many_links
    )
    is_headline = has_article & block.heading
    return (
        F.when(
            block.furniture
            | ((block.link_chars > max_link_density * length) & ~is_headline),
            BAD,
        )
        .when(length < thresholds.short_below, SHORT)
        .when(
            (length >= thresholds.long_from)
            & (block.stop_density >= thresholds.many_stop_words),
            GOOD,
        )
        .when(
            has_article | (block.stop_density >= thresholds.some_stop_words),
            NEARLY_GOOD,
        )
        .otherwise(BAD)
    )


def _should_keep_nearly_good_block(
    block: Column, before: Column, after: Column
) -> Column:
    return _is_good_at(before) | _is_good_at(after) | F.col("none_good")


def _should_keep_short_block(block: Column, before: Column, after: Column) -> Column:
    def is_related_good_block(index: Column) -> Column:
        is_sibling = (block.parent > 0) & F.get("blocks", index).parent.eqNullSafe(
            block.parent
        )
        return _is_good_at(index) & (F.col("marked") | is_sibling)

    has_good_context = _is_good_at(after) & (_is_good_at(before) | block.heading)
    return (
        has_good_context | is_related_good_block(before) | is_related_good_block(after)
    )


def _is_good_at(index: Column) -> Column:
    """Check if the block at ``index`` is good. Out of bounds is good only for a marked article."""
    return F.coalesce(F.get("classes", index) == GOOD, F.col("marked"))


def _reclassify_by_neighbours(
    pending_class: str, should_keep: Callable[[Column, Column, Column], Column]
) -> Column:
    """Return ``classes`` with ``pending_class`` resolved by the nearest good or bad neighbours."""
    classes = F.col("classes")
    num_blocks = F.size("classes")
    resolved_indices = F.array_compact(
        F.transform(classes, lambda c, i: F.when(c.isin(GOOD, BAD), i))
    )

    def reclassify_span(before: Column, after: Column) -> Column:
        def reclassify_block(index: Column) -> Column:
            block_class = F.get(classes, index)
            is_kept = should_keep(F.get("blocks", index), before, after)
            return (
                F.when(block_class != pending_class, block_class)
                .when(is_kept, GOOD)
                .otherwise(BAD)
            )

        return F.transform(F.sequence(before + 1, after), reclassify_block)

    spans = F.zip_with(
        F.array_prepend(resolved_indices, -1),
        F.array_append(resolved_indices, num_blocks),
        reclassify_span,
    )
    return F.slice(F.flatten(spans), 1, num_blocks)


def _split_pages(
    stop_words: frozenset, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    stop_word_hashes = tokenize_words(pa.array(sorted(stop_words), pa.string())).hashes
    for batch in slice_batches(batches, "html"):
        pages = [split_blocks(markup) for markup in batch["html"].to_pylist()]
        blocks = pa.array(
            [block for page in pages for block in page], pa.struct(_MARKUP_FIELDS)
        )
        density = tokenize_words(blocks.field("text")).share_in(stop_word_hashes)
        blocks = pa.StructArray.from_arrays(
            [*blocks.flatten(), pa.array(density)], type=_BLOCK_TYPE
        )
        offsets = counts_to_offsets([len(page) for page in pages]).astype(np.int32)
        passthrough_cols = {name: batch[name] for name in batch.schema.names[:-1]}
        yield pa.record_batch(
            passthrough_cols | {"blocks": pa.ListArray.from_arrays(offsets, blocks)}
        )
