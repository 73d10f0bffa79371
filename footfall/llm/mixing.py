"""Mix sources to target weights by systematic sampling.

Each document has an expected copy count of ``target / source_size``. These counts are accumulated within each source
and shifted by a single random offset, and a document is emitted once for each integer in its interval.
Its copy count is therefore its expected count rounded up or down. Because documents are sorted by size, a source's
sampled size differs from its target by less than the size of its largest document.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    coalesce,
    col,
    count,
    explode,
    floor,
    greatest,
    isnotnull,
    least,
    lit,
    monotonically_increasing_id,
    row_number,
    sequence,
    struct,
    try_divide,
    xxhash64,
)

from footfall.llm.columns import pack_columns, unpack_columns
from footfall.llm.fitting import uniform
from footfall.llm.skew import find_skewed_keys, with_salt
from footfall.operators.joins import null_safe_join
from footfall.operators.ordering import with_running_totals
from footfall.sources.scratch import materialize

_SALTED_STRATUM_KEYS = ["stratum", "slice"]
# Prefix sums use exact decimals so that rounding error cannot add or drop a copy in a large source.
_RATE, _RANK = "decimal(21, 15)", "decimal(15, 0)"


def mix_sources(
    documents: DataFrame,
    weights: DataFrame,
    size: Column,
    share: float = 1.0,
    max_repeats: float = 3.0,
    seed: int = 0,
) -> DataFrame:
    """Return the mixed corpus, with one row per copy allocated by ``plan_mix`` and a 1-based ``copy`` number."""
    planned = _allocate_copies(
        documents, weights, size, share, max_repeats, seed
    ).filter("copies > 0")
    exploded = planned.select("row", explode(sequence(lit(1), "copies")).alias("copy"))
    return unpack_columns(exploded, {"copy": col("copy")})


def plan_mix(
    documents: DataFrame,
    weights: DataFrame,
    size: Column,
    share: float = 1.0,
    max_repeats: float = 3.0,
    seed: int = 0,
) -> DataFrame:
    """Add each row's ``size``, its source's ``source_size`` and ``target``, and its number of ``copies`` in the mix.

    ``weights`` has ``source`` and ``weight`` columns, and ``size`` is an integer row size such as a word count. The
    budget, ``share`` of the total size, is split among sources by weight. Each source is capped at ``max_repeats``
    times its own size, and any excess is redistributed to the others. Results depend on the data and the seed, not on
    partitioning.

    A null source is treated like any other. A source with no positive weight or with zero size gets target 0 and is
    not sampled. A null or negative size counts as 0. Rows of equal size are ordered by a hash of ``doc_id``, which may
    be null, and duplicate rows are ranked separately. Other columns pass through unless their names collide with an
    output column.
    """
    planned = _allocate_copies(documents, weights, size, share, max_repeats, seed)
    output_columns = {name: col(name) for name in ("source_size", "target", "copies")}
    return unpack_columns(planned, {"size": col("stratum.size"), **output_columns})


def assign_cyclic_weights(
    documents: DataFrame, cycle: tuple[float, ...] = (1.0, 2.0, 3.0)
) -> DataFrame:
    """Assign each ``source`` a ``weight`` from ``cycle``, round-robin in code point order with null last."""
    ordered = documents.select("source").distinct().orderBy(asc_nulls_last("source"))
    indexed = materialize(
        ordered.withColumns({"place": monotonically_increasing_id(), "sources": lit(1)})
    )
    ranked = with_running_totals(indexed, [], "place", ["sources"], indexed.count())
    return ranked.select(
        "source",
        lit(list(cycle))[(col("sources_upto") - 1) % len(cycle)].alias("weight"),
    )


def compute_source_targets(
    sizes: DataFrame, weights: DataFrame, share: float, max_repeats: float
) -> DataFrame:
    """Add a ``target`` column to a DataFrame of ``source`` and ``source_size``.

    Uses water-filling: redistribution converges to a single fill level (size per unit of weight), and sources reach
    their caps in order of cap per weight. Assuming that any prefix of that order is capped gives a lower bound on the
    level, and the correct prefix gives it exactly, so the level is the maximum over all prefixes.
    """
    if share < 0 or max_repeats < 0:
        raise ValueError("share and max_repeats must not be negative")
    valid_weights = weights.filter((col("weight") > 0) & (col("weight") < float("inf")))
    source_weights = valid_weights.groupBy("source").agg(
        F.sum(col("weight").cast("double")).alias("weight")
    )
    sources = null_safe_join(sizes, source_weights, ["source"], "left")
    sources = materialize(
        sources.withColumn("cap", col("source_size") * float(max_repeats))
    )
    source_count, total_size = sources.agg(count("*"), F.sum("source_size")).first()

    weighted = sources.filter(isnotnull("weight")).withColumn(
        "full_at", col("cap") / col("weight")
    )
    running_totals = with_running_totals(
        weighted, [], "full_at", ["cap", "weight"], source_count
    )
    remaining_budget = share * (total_size or 0) - (col("cap_upto") - col("cap"))
    remaining_weight = col("weight_total") - col("weight_upto") + col("weight")
    fill_level = (
        running_totals.agg(F.max(remaining_budget / remaining_weight)).first()[0] or 0.0
    )
    target = least("cap", coalesce("weight", lit(0.0)) * fill_level)
    return sources.select("source", "source_size", target.alias("target"))


def _allocate_copies(
    documents: DataFrame,
    weights: DataFrame,
    size: Column,
    share: float,
    max_repeats: float,
    seed: int,
) -> DataFrame:
    """Return the packed rows with their allocated number of ``copies``.

    A stratum is a (source, size) pair, and skewed strata are salted. A row's rank within its source is the sum of the
    row count of smaller-size strata, the row count of earlier salt buckets, and its row number within its bucket. Each
    window partition thus holds at most a source's distinct sizes or one bucket, and full rows are shuffled only once.
    """
    stratum = struct("source", greatest(size.cast("long"), lit(0)).alias("size"))
    packed = pack_columns(
        documents, stratum=stratum, draw=xxhash64("doc_id", lit(seed))
    )
    row_keys = materialize(packed.drop("row"))
    strata = materialize(row_keys.groupBy("stratum").agg(count("*").alias("members")))
    skewed_strata = find_skewed_keys(strata, ["stratum"])
    sizes = strata.groupBy("stratum.source").agg(
        F.sum(col("stratum.size") * col("members")).alias("source_size")
    )

    stratum_offset = F.sum("members").over(
        Window.partitionBy("source").orderBy("size")
    ) - col("members")
    bucket_offset = F.sum("count").over(
        Window.partitionBy("stratum").orderBy("slice")
    ) - col("count")
    offsets = strata.select("stratum", "stratum.*", "members").select(
        "stratum", "source", stratum_offset.alias("before")
    )
    offsets = null_safe_join(
        offsets, compute_source_targets(sizes, weights, share, max_repeats), ["source"]
    )
    buckets = (
        with_salt(row_keys, skewed_strata, ["stratum"], ["draw"])
        .groupBy(*_SALTED_STRATUM_KEYS)
        .count()
        .join(offsets, "stratum")
    )
    buckets = materialize(buckets.withColumn("before", col("before") + bucket_offset))

    salted = with_salt(packed, skewed_strata, ["stratum"], ["draw"]).join(
        buckets, _SALTED_STRATUM_KEYS
    )
    rank = col("before") + row_number().over(
        Window.partitionBy(*_SALTED_STRATUM_KEYS).orderBy("draw")
    )
    expected_copies = coalesce(try_divide("target", "source_size"), lit(0.0)).cast(
        _RATE
    )
    random_offset = uniform("source", lit(seed)).cast(_RATE)

    def count_cumulative_copies(document_count: Column) -> Column:
        return floor(expected_copies * document_count.cast(_RANK) + random_offset)

    copies = count_cumulative_copies(col("rank")) - count_cumulative_copies(
        col("rank") - 1
    )
    return salted.withColumn("rank", rank).withColumn("copies", copies.cast("int"))
