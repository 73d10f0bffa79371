"""Remove passages that occurred earlier in the corpus, by overlapping windows of lines. Built-in functions only.

Every run of three lines is hashed. The first place of each hash in the corpus, by document and then by line, is found
with an aggregate; any other place is a repeat. A document's repeats are merged into spans, and the spans cut out.
Only hashes and line numbers are shuffled to decide this.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_join,
    array_prepend,
    btrim,
    coalesce,
    col,
    collect_set,
    count,
    flatten,
    get,
    greatest,
    inline,
    isnotnull,
    lit,
    size,
    sort_array,
    struct,
    transform,
    when,
    xxhash64,
    zip_with,
)

from footfall.llm.columns import document_key, pack_columns, unpack_columns
from footfall.llm.skew import apply_join_hint, salted_join
from footfall.sources.scratch import materialize

_TRIM_CHARS = " \t\r\f\v"
# Two 64-bit hashes, since one would collide among the 10^11 windows of a large corpus.
_WINDOW_HASH_COLUMNS = ["hash_a", "hash_b"]
_SPANS_SCHEMA = "array<struct<start: int, end: int>>"


def remove_repeated_lines(documents: DataFrame, window_lines: int = 3) -> DataFrame:
    """Every row with the repeated lines cut from its ``text``, and with ``removed_spans`` and ``removed_lines``.

    Lines end at line feeds and are compared without the white space at their ends. A window is ``window_lines``
    consecutive lines that are not blank; blank ones between them share its fate. A line goes if any window that
    covers it occurred before, in a document with a lower ``doc_id`` or higher up in the same one. Spans count lines
    from 0 and exclude their end.

    A null text stays null, a text with too few lines stays whole, and a text that is all repeats becomes empty. A null
    ``doc_id`` comes last, and different texts under one id are ordered by their hash. Rows equal in id and text are one
    document and all get its result. Other columns pass through, unless they bear the name of a result.
    """
    spans = materialize(find_repeated_spans(documents, window_lines))
    span_count = spans.agg(F.sum(size("spans"))).first()[0] or 0
    rows = pack_columns(documents, document=document_key()).join(
        apply_join_hint(spans, span_count), "document", "left"
    )
    rows = rows.select(
        "row",
        coalesce("spans", array().cast(_SPANS_SCHEMA)).alias("spans"),
        when(isnotnull("spans"), F.split("row.text", "\n")).alias("lines"),
    )
    results = {
        "text": coalesce(_remove_spans(col("lines"), col("spans")), "row.text"),
        "removed_spans": col("spans"),
        "removed_lines": aggregate(
            "spans", lit(0), lambda total, span: total + span.end - span.start
        ),
    }
    return unpack_columns(rows, results)


def find_repeated_spans(documents: DataFrame, window_lines: int) -> DataFrame:
    """The key of each ``document`` that repeats anything, and the merged ``spans`` of lines in which it does."""
    if window_lines < 1:
        raise ValueError("a window needs at least one line")
    windows = materialize(_hash_line_windows(documents, window_lines))
    place = struct("document", "start")
    tallies = windows.groupBy(*_WINDOW_HASH_COLUMNS).agg(
        F.min(place).alias("first"), count("*").alias("members")
    )
    repeated = materialize(tallies.filter("members > 1"))
    later = salted_join(
        windows, repeated, _WINDOW_HASH_COLUMNS, ["document", "start"]
    ).filter(place != col("first"))
    covered = later.groupBy("document").agg(
        sort_array(collect_set(struct("start", "end"))).alias("windows")
    )
    return covered.select("document", _merged(col("windows")).alias("spans"))


def _hash_line_windows(documents: DataFrame, window_lines: int) -> DataFrame:
    """One row for each window: its ``document``, its hashes and the lines from ``start`` to ``end`` that it covers."""

    def numbered(line: Column, number: Column) -> Column:
        return struct(
            number.alias("number"), btrim(line, lit(_TRIM_CHARS)).alias("content")
        )

    def window(first: Column, index: Column) -> Column:
        members = [col("lines")[index + shift] for shift in range(window_lines)]
        contents = [member.content for member in members]
        hashes = [
            xxhash64(lit(seed), *contents).alias(name)
            for seed, name in enumerate(_WINDOW_HASH_COLUMNS)
        ]
        return struct(
            *hashes, first.number.alias("start"), (members[-1].number + 1).alias("end")
        )

    lines = F.filter(
        transform(F.split("text", "\n"), numbered), lambda line: line.content != ""
    )
    first_lines = F.slice(
        "lines", 1, greatest(size("lines") - window_lines + 1, lit(0))
    )
    split = documents.select(document_key().alias("document"), lines.alias("lines"))
    return split.select("document", inline(transform(first_lines, window)))


def _merged(windows: Column) -> Column:
    """Join ascending windows that overlap or touch. Their ends ascend too, so each need only look at its neighbours."""

    def apart(earlier: Column, later: Column) -> Column:
        return coalesce(earlier.end < later.start, lit(True))

    opening = F.filter(
        windows, lambda window, index: apart(get(windows, index - 1), window)
    )
    closing = F.filter(
        windows, lambda window, index: apart(window, get(windows, index + 1))
    )
    return zip_with(
        opening,
        closing,
        lambda first, last: struct(first.start.alias("start"), last.end.alias("end")),
    )


def _remove_spans(lines: Column, spans: Column) -> Column:
    """The text made of the lines before, between and after the spans."""
    starts = array_prepend(spans.end, 0)
    ends = array_append(spans.start, size(lines))
    kept = zip_with(
        starts, ends, lambda start, end: F.slice(lines, start + 1, end - start)
    )
    return array_join(flatten(kept), "\n")
