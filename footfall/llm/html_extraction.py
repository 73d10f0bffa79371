"""Extract the main text of web pages with two-pass, rule-based block classification (after Pomikálek, 2011).

The context-free pass labels each block by length, link density and stop-word density: running prose is good, links and
word lists are bad, and short blocks stay ambiguous. The context-sensitive pass resolves each ambiguous block from the
nearest anchor (confidently classified block) on either side.

Both passes use the markup as a prior. Blocks marked as boilerplate (menus, adverts, forms, comments and so on) are bad.
If tags, attributes or layout identify the article, blocks outside it are bad, and inside it low stop-word density only
makes a block ambiguous.

Python only splits the blocks and computes their features. Both passes are per-row array expressions, with no shuffle.
"""

import re
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import partial

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_contains,
    array_join,
    array_max,
    col,
    concat,
    flatten,
    greatest,
    lit,
    size,
    struct,
    transform,
    when,
    zip_with,
)

from footfall.llm.batches import as_strings, make_text_udf
from footfall.llm.columns import pack_columns, unpack_columns
from footfall.llm.html_blocks import split_blocks

# The most common function words in English, German, French and Spanish, one line per language.
STOP_WORDS = frozenset("""
    the of and to a in is it that for was on are as with be at by this from or an but not they he she we you have has
    der die das und ist von zu den mit sich des auf für im dem nicht ein eine als auch es aus er sie nach bei wird sind
    le la les de du et un une en est que qui dans pour pas au sur ne se ce il par plus avec sont
    el los las del y por con no una su para es al lo como más pero sus
    """.split())

_GOOD = "good"
_BAD = "bad"
_NEAR_GOOD = "near good"
_SHORT = "short"
_WORD_PATTERN = re.compile(r"\w+")
_BLOCKS_SCHEMA = (
    "array<struct<text: string, chars: int, link_chars: int, words: int, stop_words: int, "
    "heading: int, article: int, furniture: boolean, parent: int>>"
)


@dataclass(frozen=True)
class BlockRules:
    """Thresholds for context-free block classification.

    A block under ``short_chars`` is too short to classify. A block with a stop-word density of at least
    ``prose_stop_words`` is good if it has at least ``long_chars`` characters, and near good otherwise. One that only
    reaches ``some_stop_words`` is near good. A block is bad if its link density exceeds ``max_link_density``, or
    ``article_link_density`` inside a marked article.
    """

    stop_words: frozenset[str] = STOP_WORDS
    short_chars: int = 70
    long_chars: int = 200
    some_stop_words: float = 0.1
    prose_stop_words: float = 0.18
    max_link_density: float = 0.33
    article_link_density: float = 0.66


def extract_main_text(pages: DataFrame, rules: BlockRules = BlockRules()) -> DataFrame:
    """Extract the main text from the full ``html`` of each row.

    Adds ``text`` (the good blocks joined by blank lines), ``blocks`` (the total block count) and ``kept_blocks`` (the
    good block count).

    Null or empty HTML, or a page with no good blocks, yields empty text. Unclosed and unmatched tags are tolerated.
    Rows are processed independently, so duplicates get identical results. Other columns pass through unless their
    names collide with an output column.
    """
    blocks = col("blocks")
    parsed = pack_columns(
        pages,
        blocks=make_text_udf(
            partial(_extract_block_features, rules.stop_words), _BLOCKS_SCHEMA
        )("html"),
    )
    marked = parsed.withColumn(
        "level", array_max(F.filter(blocks, lambda block: ~block.furniture)["article"])
    )
    marked = marked.withColumn("is_marked", _has_reliable_article_markup(rules))
    labelled = marked.withColumn(
        "labelled", transform(_contenders(), partial(_assign_initial_label, rules))
    )
    with_anchors = labelled.withColumn("decided", _get_anchor_blocks())
    extracted = with_anchors.withColumn("kept", _select_texts_by_context())
    output_columns = {
        "text": array_join("kept", "\n\n"),
        "blocks": size(blocks),
        "kept_blocks": size("kept"),
    }
    return unpack_columns(extracted, output_columns)


def _extract_block_features(
    stop_words: frozenset[str], pages: pa.Array
) -> Iterator[list[tuple]]:
    for html in as_strings(pages):
        features = []
        for text, link_chars, heading, article, boilerplate_id, parent in split_blocks(
            html
        ):
            words = _WORD_PATTERN.findall(text.lower())
            counts = (
                len(text),
                link_chars,
                len(words),
                sum(map(stop_words.__contains__, words)),
            )
            features.append(
                (text, *counts, heading, article, boilerplate_id > 0, parent)
            )
        yield features


def _classify_context_free(
    rules: BlockRules, block: Column, in_article: Column
) -> Column:
    """Label a block from its own features, ignoring its neighbours."""
    max_link_density = when(in_article, rules.article_link_density).otherwise(
        rules.max_link_density
    )
    stop_word_density = block.stop_words / greatest(block.words, lit(1))
    return (
        when(in_article & (block.heading == 1), _GOOD)
        .when(block.link_chars > max_link_density * block.chars, _BAD)
        .when(~in_article & block.text.contains("©"), _BAD)
        .when(block.chars < rules.short_chars, _SHORT)
        .when(
            (stop_word_density >= rules.prose_stop_words)
            & (block.chars >= rules.long_chars),
            _GOOD,
        )
        .when((stop_word_density >= rules.some_stop_words) | in_article, _NEAR_GOOD)
        .when(block.heading > 0, _SHORT)
        .otherwise(_BAD)
    )


def _has_reliable_article_markup(rules: BlockRules) -> Column:
    """Check whether the strongest article markup covers the headline or at least as much text as the prose outside."""

    def count_chars(predicate: Callable[[Column], Column]) -> Column:
        matching = F.filter("blocks", lambda block: ~block.furniture & predicate(block))
        return aggregate(matching, lit(0), lambda total, block: total + block.chars)

    level = col("level")
    headline_chars = count_chars(
        lambda block: (block.article == level) & (block.heading == 1)
    )
    outside_prose_chars = count_chars(
        lambda block: (block.article < level)
        & (_classify_context_free(rules, block, lit(False)) == _GOOD)
    )
    return (level > 0) & (
        (headline_chars > 0)
        | (count_chars(lambda block: block.article == level) >= outside_prose_chars)
    )


def _contenders() -> Column:
    """Return the candidate blocks not excluded by markup. Blocks on either side of an excluded one become adjacent."""
    min_level = when(col("is_marked"), col("level")).otherwise(0)
    return F.filter(
        "blocks", lambda block: ~block.furniture & (block.article >= min_level)
    )


def _assign_initial_label(rules: BlockRules, block: Column, index: Column) -> Column:
    label = _classify_context_free(rules, block, col("is_marked"))
    return block.withField("place", index + 1).withField("label", label)


def _get_anchor_blocks() -> Column:
    """Return the position, ``good`` flag and parent of each anchor block, with a sentinel at each end.

    The sentinels are good for a marked article and bad for an unmarked page. If a page has no good blocks, its near
    good blocks are promoted to good as a fallback.
    """

    def make_sentinel(position: Column) -> Column:
        return array(
            struct(
                position.alias("place"),
                col("is_marked").alias("good"),
                lit(-1).alias("parent"),
            )
        )

    def to_anchor(block: Column) -> Column:
        return struct(
            block.place.alias("place"),
            (block.label != _BAD).alias("good"),
            block.parent.alias("parent"),
        )

    has_good = array_contains("labelled.label", _GOOD)
    anchors = when(
        has_good, F.filter("labelled", lambda block: block.label.isin(_GOOD, _BAD))
    )
    anchors = anchors.otherwise(
        F.filter("labelled", lambda block: block.label != _SHORT)
    )
    return concat(
        make_sentinel(lit(0)),
        transform(anchors, to_anchor),
        make_sentinel(size("labelled") + 1),
    )


def _select_texts_by_context() -> Column:
    """Return the block texts to keep. Each pair of consecutive anchors resolves the segment ``(before, after]``."""

    def is_good_by_context(block: Column, before: Column, after: Column) -> Column:
        """Classify an ambiguous block from its anchors. If they disagree, a heading follows the next anchor, and any
        other block is good if it is near good, in a marked article, or a sibling of only the good anchor.
        """
        has_good_sibling = (before.good & (before.parent == block.parent)) | (
            after.good & (after.parent == block.parent)
        )
        is_likely_good = (
            col("is_marked")
            | (block.label == _NEAR_GOOD)
            | (has_good_sibling & (before.parent != after.parent))
        )
        return (
            when(block.heading > 0, after.good)
            .when(before.good == after.good, after.good)
            .otherwise(is_likely_good)
        )

    def select_segment_texts(before: Column, after: Column) -> Column:
        def should_keep(block: Column) -> Column:
            return when(block.place == after.place, after.good).otherwise(
                is_good_by_context(block, before, after)
            )

        return F.filter(
            F.slice("labelled", before.place + 1, after.place - before.place),
            should_keep,
        )["text"]

    segment_count = size("decided") - 1
    return flatten(
        zip_with(
            F.slice("decided", 1, segment_count),
            F.slice("decided", 2, segment_count),
            select_segment_texts,
        )
    )
