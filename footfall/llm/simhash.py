"""Near-duplicate detection with SimHash fingerprints and multi-index hashing (Norouzi, Punjani and Fleet, 2012).

Each text is read once to compute an 8-byte fingerprint. Fingerprints are deduplicated before the search, so exact
duplicates cost no more than a single document. Distinct fingerprints within a small Hamming distance are linked, and
the groups are the connected components of the resulting graph.
"""

from collections.abc import Iterable, Iterator, Sequence
from functools import partial
from itertools import combinations
from math import comb
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_count,
    broadcast,
    coalesce,
    col,
    count,
    expr,
    greatest,
    inline,
    least,
    lit,
    min_by,
    posexplode,
    struct,
    when,
)
from xxhash import xxh64_intdigest

from footfall.llm.batches import as_bytes, split_at_whitespace, make_text_udf
from footfall.llm.columns import document_key, pack_columns
from footfall.llm.components import connected_components
from footfall.llm.skew import apply_join_hint, salted_join
from footfall.sources.scratch import materialize

_FINGERPRINT_BITS = 64
_SEED = 42
_BUCKET_KEYS = ["segment", "value"]


def fingerprint(text: Column | str, shingle_words: int = 3) -> Column:
    """Compute a text's SimHash as a long. A bit is set if it is set in more than half of the shingles' XXH64 hashes.

    Words are split on ASCII whitespace, and only A to Z are lowercased. Duplicate shingles count every time. A text
    shorter than ``shingle_words`` words forms a single shingle, and null, empty or blank text has fingerprint 0.
    """
    return make_text_udf(partial(_compute_fingerprints, shingle_words), "long")(text)


def find_near_duplicate_groups(
    documents: DataFrame,
    shingle_words: int = 3,
    max_distance: int = 2,
    num_segments: int = 2,
) -> DataFrame:
    """Return ``doc_id``, ``fingerprint``, ``component_id`` and ``component_size`` (the group's row count) for each row.

    A group is a connected component of documents linked by a Hamming distance of at most ``max_distance``. Its id is
    its lowest ``doc_id``, which is null only if all its ids are null. Texts without words form one group. Duplicate
    rows are preserved, other columns are ignored, and empty input gives an empty result.
    """
    members = _assign_groups(documents, shingle_words, max_distance, num_segments)
    return members.select("doc_id", "fingerprint", "component_id", "component_size")


def drop_near_duplicates(
    documents: DataFrame,
    shingle_words: int = 3,
    max_distance: int = 2,
    num_segments: int = 2,
) -> DataFrame:
    """Keep only the row with the lowest id, with all its columns, in each group from ``find_near_duplicate_groups``.

    Null ids sort last. Ties on id are broken by a hash of the text, then by the remaining columns.
    """
    members = _assign_groups(documents, shingle_words, max_distance, num_segments)
    key_counts = members.groupBy(
        "document", (col("document") == col("keeper")).alias("stays")
    ).count()
    duplicate_keys = materialize(
        key_counts.filter("NOT stays OR count > 1").drop("count")
    )
    rows = pack_columns(documents, document=document_key())
    deduplicated = rows.join(
        apply_join_hint(duplicate_keys, duplicate_keys.count()), "document", "left_anti"
    ).select("row")
    tied_keys = duplicate_keys.filter("stays")
    if num_tied_keys := tied_keys.count():
        tied_rows = rows.join(
            apply_join_hint(tied_keys, num_tied_keys), "document"
        ).groupBy("document")
        deduplicated = deduplicated.union(
            tied_rows.agg(min_by("row", col("row").cast("string"))).drop("document")
        )
    return deduplicated.select("row.*")


def find_hamming_pairs(
    fingerprints: DataFrame, max_distance: int = 2, num_segments: int = 2
) -> DataFrame:
    """Return each pair of fingerprints within Hamming distance ``max_distance`` once, as ``low`` < ``high``.

    ``fingerprints`` must be materialized and distinct. Each bit segment keys a hash table. A matching pair is within a
    small radius in at least one segment, so each fingerprint probes the Hamming ball around its segment values and
    verifies the full distance of the candidates. Two 32-bit segments keep buckets small for up to tens of billions of
    fingerprints; more segments make the balls smaller.

    A bucket with more entries than a probe has possible neighbours is not scanned. Those neighbours are enumerated
    and joined on the full fingerprint instead, which bounds the work per probe without missing any pairs.
    """
    segments = _build_segments(max_distance, num_segments)
    fingerprint_col = col("fingerprint")
    keys = array(
        *[
            fingerprint_col.bitwiseAND(_long_literal(segment.mask))
            for segment in segments
        ]
    )
    hash_tables = fingerprints.select(
        posexplode(keys).alias(*_BUCKET_KEYS), fingerprint_col.alias("other")
    )
    probes = _generate_probes(fingerprints, segments)

    max_neighbours = sum(
        comb(_FINGERPRINT_BITS - len(segments[0].bits), bits)
        for bits in range(max_distance + 1)
    )
    hot_buckets = (
        hash_tables.groupBy(*_BUCKET_KEYS)
        .count()
        .filter(col("count") > max_neighbours)
        .drop("count")
    )
    if hot_buckets.count():
        hot_buckets = materialize(hot_buckets)
        candidates = probes.join(
            hash_tables.join(hot_buckets, _BUCKET_KEYS, "left_anti"), _BUCKET_KEYS
        ).unionByName(
            _enumerate_probe_matches(
                probes.join(hot_buckets, _BUCKET_KEYS, "left_semi"),
                fingerprints,
                segments,
                max_distance,
            )
        )
    else:
        candidates = probes.join(hash_tables, _BUCKET_KEYS)

    diff_bits = fingerprint_col.bitwiseXOR(col("other"))
    within_radius = [
        bit_count(diff_bits.bitwiseAND(_long_literal(segment.mask))) <= segment.radius
        for segment in segments
    ]
    first_matching_segment = coalesce(
        *[when(is_match, index) for index, is_match in enumerate(within_radius)]
    )
    is_canonical = (col("segment") == first_matching_segment) & (
        (col("flip") != 0) | (col("other") < fingerprint_col)
    )
    verified = candidates.filter((bit_count(diff_bits) <= max_distance) & is_canonical)
    return verified.select(
        least(fingerprint_col, "other").alias("low"),
        greatest(fingerprint_col, "other").alias("high"),
    )


class _Segment(NamedTuple):
    bits: range
    radius: int

    @property
    def mask(self) -> int:
        return sum(1 << bit for bit in self.bits)


def _build_segments(max_distance: int, num_segments: int) -> list[_Segment]:
    """Build the search segments. As sum(radius + 1) > ``max_distance``, every match is within some segment's radius."""
    if not (
        1 <= num_segments <= _FINGERPRINT_BITS and 0 <= max_distance < _FINGERPRINT_BITS
    ):
        raise ValueError(
            "fingerprints have 64 bits: use 1 to 64 segments and a distance of 0 to 63"
        )
    segments = [
        _Segment(
            range(
                _FINGERPRINT_BITS * index // num_segments,
                _FINGERPRINT_BITS * (index + 1) // num_segments,
            ),
            (max_distance - index) // num_segments,
        )
        for index in range(num_segments)
    ]
    return [segment for segment in segments if segment.radius >= 0]


def _hamming_ball_masks(bits: list[int] | range, radius: int) -> list[int]:
    """Return all masks that flip at most ``radius`` of the given bits."""
    return [
        sum(1 << bit for bit in subset)
        for size in range(radius + 1)
        for subset in combinations(bits, size)
    ]


def _generate_probes(fingerprints: DataFrame, segments: list[_Segment]) -> DataFrame:
    """Return the buckets each fingerprint probes, with the ``flip`` mask that maps its own bucket to each.

    To avoid probing a pair in both directions, only the fingerprint with the highest flipped bit set emits the probe.
    """
    probe_specs = [
        struct(
            lit(index).alias("segment"),
            _long_literal(segment.mask).alias("mask"),
            _long_literal(flip).alias("flip"),
            _long_literal(1 << flip.bit_length() >> 1).alias("highest"),
        )
        for index, segment in enumerate(segments)
        for flip in _hamming_ball_masks(segment.bits, segment.radius)
    ]
    probes = fingerprints.select("fingerprint", inline(array(*probe_specs))).filter(
        "fingerprint & highest = highest"
    )
    return probes.selectExpr(
        "segment", "(fingerprint ^ flip) & mask AS value", "fingerprint", "flip"
    )


def _enumerate_probe_matches(
    probes: DataFrame,
    fingerprints: DataFrame,
    segments: list[_Segment],
    max_distance: int,
) -> DataFrame:
    """Enumerate each probe's possible neighbours in its bucket as ``other``, keeping those in ``fingerprints``."""
    residual_masks = [
        (index, _to_signed_int64(mask))
        for index, segment in enumerate(segments)
        for mask in _hamming_ball_masks(
            [bit for bit in range(_FINGERPRINT_BITS) if bit not in segment.bits],
            max_distance,
        )
    ]
    candidates = probes.join(
        broadcast(
            probes.sparkSession.createDataFrame(
                residual_masks, "segment int, rest long"
            )
        ),
        "segment",
    )
    candidates = candidates.filter(expr("bit_count(flip | rest)") <= max_distance)
    candidates = candidates.withColumn("other", expr("fingerprint ^ flip ^ rest")).drop(
        "rest"
    )
    return candidates.join(
        fingerprints.select(col("fingerprint").alias("other")), "other", "left_semi"
    )


def _assign_groups(
    documents: DataFrame, shingle_words: int, max_distance: int, num_segments: int
) -> DataFrame:
    """Return each row's id, document key and fingerprint, with its group's id, size and lowest key (``keeper``)."""
    fingerprint_col = fingerprint("text", shingle_words).alias("fingerprint")
    rows = materialize(
        documents.select("doc_id", document_key().alias("document"), fingerprint_col)
    )
    fingerprints = materialize(
        rows.groupBy("fingerprint").agg(
            F.min("doc_id").alias("first_id"),
            F.min("document").alias("first"),
            count("*").alias("copies"),
        )
    )
    labels = connected_components(
        find_hamming_pairs(fingerprints, max_distance, num_segments)
    ).toDF("fingerprint", "component")
    component = coalesce("component", "fingerprint")
    labelled = materialize(
        fingerprints.join(labels, "fingerprint", "left").withColumn(
            "component", component
        )
    )
    groups = labelled.groupBy("component").agg(
        F.min("first_id").alias("component_id"),
        F.sum("copies").alias("component_size"),
        F.min("first").alias("keeper"),
        count("*").alias("members"),
    )
    fingerprint_groups = salted_join(
        labelled.drop("first_id", "first"), groups, ["component"], ["fingerprint"]
    )
    fingerprint_groups = materialize(
        fingerprint_groups.withColumnRenamed("copies", "members")
    )
    return salted_join(rows, fingerprint_groups, ["fingerprint"], ["document"])


def _compute_fingerprints(shingle_words: int, texts: pa.Array) -> Iterator[int]:
    for text in as_bytes(texts):
        bit_counts = np.zeros(_FINGERPRINT_BITS, np.uint32)
        num_shingles = 0
        for shingles in _iter_shingles(text, shingle_words):
            hashes = np.array(
                [
                    xxh64_intdigest(shingle, _SEED)
                    for shingle in map(b" ".join, shingles)
                ],
                "<u8",
            )
            bit_counts += (
                np.unpackbits(hashes.view(np.uint8))
                .reshape(-1, _FINGERPRINT_BITS)
                .sum(axis=0, dtype=np.uint32)
            )
            num_shingles += len(hashes)
        yield int(np.packbits(bit_counts > num_shingles // 2).view("<i8")[0])


def _iter_shingles(text: bytes, width: int) -> Iterator[Iterable[Sequence[bytes]]]:
    """Yield a text's shingles one chunk at a time, carrying over trailing words for shingles that span chunks."""
    words, num_words = [], 0
    for chunk in split_at_whitespace(text):
        chunk_words = chunk.lower().split()
        words, num_words = words[
            max(len(words) - width + 1, 0) :
        ] + chunk_words, num_words + len(chunk_words)
        yield zip(*(words[offset:] for offset in range(width)))
    if 0 < num_words < width:
        yield [words]


def _to_signed_int64(bits: int) -> int:
    return bits - (bits >> _FINGERPRINT_BITS - 1 << _FINGERPRINT_BITS)


def _long_literal(bits: int) -> Column:
    return lit(_to_signed_int64(bits)).cast("long")
