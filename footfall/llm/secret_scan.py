"""Incrementally scan all file versions for credentials, without rescanning the same content with the same rule.

Content is identified by its SHA-256 (the *blob*) and a rule by a hash of its definition (its *version*). The ledger,
an append-only Parquet directory, records which rule versions have scanned each blob and their findings. A run scans
only the (blob, version) pairs missing from the ledger, then joins all findings back to every path with that blob. New
files or a changed rule therefore cost only the delta. The ledger stores offsets but no text, so it leaks no secrets.
"""

import hashlib
import re
from collections.abc import Sequence
from dataclasses import astuple, dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_except,
    array_position,
    array_union,
    broadcast,
    coalesce,
    col,
    collect_set,
    count,
    count_if,
    element_at,
    flatten,
    isnotnull,
    lit,
    sha2,
    size,
    sort_array,
    struct,
    transform,
    unhex,
    xxhash64,
)

from footfall.llm.batches import as_strings, make_text_udf
from footfall.llm.columns import unpack_columns
from footfall.llm.skew import apply_join_hint, salted_join
from footfall.session import BROADCAST_ROWS, get_size_limit
from footfall.sources.paths import SharedPath
from footfall.sources.scratch import materialize

_FINDINGS_SCHEMA = "array<struct<version: string, start: long, end: long>>"
_LEDGER_SCHEMA = f"blob binary, versions array<string>, findings {_FINDINGS_SCHEMA}"


@dataclass(frozen=True)
class Rule:
    """A secret detection rule. Reports leftmost non-overlapping matches of ``pattern`` whose ``group`` has at least
    ``min_length`` characters. The pattern must behave identically in RE2 and in Python's ``re`` in ASCII mode.
    """

    kind: str
    pattern: str
    min_length: int = 0
    group: int = 0

    @property
    def version(self) -> str:
        return hashlib.sha256(repr(astuple(self)).encode()).hexdigest()[:16]

    def spans(self, text: str) -> list[tuple[int, int]]:
        matches = re.finditer(self.pattern, text, re.ASCII)
        return [
            match.span()
            for match in matches
            if len(match[self.group] or "") >= self.min_length
        ]


BASE_RULES = (
    Rule(
        "assign",
        r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        min_length=6,
        group=2,
    ),
    Rule("access", r"AKIA[A-Z0-9]+", min_length=20),
    Rule("hex", r"[0-9a-f]{24,}"),
)
# Adds the documented formats of private key files, JSON web tokens, passwords in URLs and three vendors' API keys.
DEFAULT_RULES = (
    *BASE_RULES,
    Rule(
        "private_key",
        r"-----BEGIN [A-Z ]{0,20}PRIVATE KEY-----[A-Za-z0-9+/=\r\n]*(?:-----END [A-Z ]{1,40}-----)?",
    ),
    # A bare header also matches and is then filtered out. This avoids rescanning a long run from each "eyJ" in it.
    Rule(
        "jwt",
        r"eyJ[A-Za-z0-9_-]{8,}(\.eyJ[A-Za-z0-9_-]{8,}\.[A-Za-z0-9_-]{8,})?",
        min_length=1,
        group=1,
    ),
    Rule("url_password", r"://[A-Za-z0-9._%-]+:[A-Za-z0-9._%!$&*+=~-]+@"),
    Rule("github_token", r"gh[pousr]_[A-Za-z0-9]{36,}"),
    Rule("slack_token", r"xox[abprs]-[A-Za-z0-9-]{10,}"),
    Rule("google_key", r"AIza[A-Za-z0-9_-]{35}"),
)


def scan_for_secrets(
    files: DataFrame,
    ledger_dir: str,
    path_columns: Sequence[str] = ("doc_id",),
    rules: Sequence[Rule] = DEFAULT_RULES,
) -> DataFrame:
    """Scan the ``text`` of each row in ``files`` and return its path columns, ``blob`` and ``findings``.

    The path columns identify a file version, e.g. repository, path and commit. Each finding has a ``kind``, a
    ``start`` and an exclusive ``end`` in code points. Findings are sorted by start, then by rule order. Findings from
    other rules or earlier rule versions remain in the ledger but are not reported.

    Null text is treated as the empty blob and has no findings. Null and duplicate paths are preserved, and other
    columns are ignored. Each ledger row is self-contained, so an interrupted append or concurrent runs can at worst
    cause a (blob, version) pair to be rescanned.
    """
    rules = list(dict.fromkeys(rules))
    contents = files.select(
        struct(*path_columns).alias("path"),
        unhex(sha2(coalesce("text", lit("")), 256)).alias("blob"),
        "text",
    )
    paths = materialize(contents.drop("text"))
    ledger_path = SharedPath(files.sparkSession, ledger_dir)
    blobs = paths.groupBy("blob").agg(
        F.min(xxhash64("path")).alias("reader"), count("*").alias("members")
    )
    blobs = materialize(blobs.join(_aggregate_ledger(ledger_path), "blob", "left"))

    new_entries = materialize(_scan_pending_blobs(contents, blobs, rules))
    if not new_entries.isEmpty():
        new_entries.write.mode("append").parquet(str(ledger_path))

    empty_raw_findings = array().cast(_FINDINGS_SCHEMA)
    new_findings = new_entries.filter(size("findings") > 0).select(
        "blob", col("findings").alias("new")
    )
    all_findings = array_union(
        coalesce("findings", empty_raw_findings), coalesce("new", empty_raw_findings)
    )
    blob_findings = blobs.join(new_findings, "blob", "left").select(
        "blob", "members", _format_findings(all_findings, rules).alias("findings")
    )
    blob_findings = materialize(
        blob_findings.filter((size("findings") > 0) | (col("members") > 1))
    )
    empty_findings = array().cast(blob_findings.schema["findings"].dataType)
    joined = salted_join(paths, blob_findings, ["blob"], ["path"], "left")
    result_columns = {
        "blob": col("blob"),
        "findings": coalesce("findings", empty_findings),
    }
    return unpack_columns(joined.withColumnRenamed("path", "row"), result_columns)


def _aggregate_ledger(ledger_path: SharedPath) -> DataFrame:
    """Return one row per blob in the ledger, with all rule ``versions`` applied to it and their ``findings``."""
    spark = ledger_path.spark
    entries = spark.read.schema(_LEDGER_SCHEMA).parquet(
        *([str(ledger_path)] if ledger_path.exists() else [])
    )
    aggregations = [
        array_distinct(flatten(collect_set(name))).alias(name)
        for name in ("versions", "findings")
    ]
    return entries.groupBy("blob").agg(*aggregations)


def _scan_pending_blobs(
    contents: DataFrame, blobs: DataFrame, rules: Sequence[Rule]
) -> DataFrame:
    """Return new ledger rows. Each blob is read from one path, so duplicates are neither scanned nor co-located."""
    texts = _get_pending_texts(
        contents.select("blob", xxhash64("path").alias("reader"), "text"), blobs, rules
    )
    scan_udf = make_text_udf(partial(_scan_texts, rules), _FINDINGS_SCHEMA)
    scanned = texts.select(
        "blob",
        _get_pending_versions(rules).alias("versions"),
        scan_udf("text", _get_pending_versions(rules)).alias("findings"),
    )
    return scanned.distinct()


def _get_pending_texts(
    texts: DataFrame, blobs: DataFrame, rules: Sequence[Rule]
) -> DataFrame:
    """Return blobs with pending rules, with the ``text`` at their ``reader`` path and the versions already ``seen``.

    Texts are not shuffled if either the pending blobs (typical of a daily run) or the known and duplicated blobs
    (typical of a first run) fit within ``spark.footfall.broadcastRows``. Otherwise they are shuffled once.
    """
    blobs = blobs.select("blob", "reader", "members", col("versions").alias("seen"))
    is_pending = size(_get_pending_versions(rules)) > 0
    is_known_or_duplicate = isnotnull("seen") | (col("members") > 1)
    num_pending, num_known_or_duplicate = blobs.agg(
        count_if(is_pending), count_if(is_known_or_duplicate)
    ).first()
    if num_known_or_duplicate > min(
        num_pending, get_size_limit(blobs.sparkSession, BROADCAST_ROWS)
    ):
        return texts.join(
            apply_join_hint(blobs.filter(is_pending), num_pending), ["blob", "reader"]
        )
    lookup = broadcast(
        blobs.filter(is_known_or_duplicate).withColumnRenamed("reader", "chosen")
    )
    return texts.join(lookup, "blob", "left").filter(
        is_pending & (coalesce("chosen", "reader") == col("reader"))
    )


def _scan_texts(
    rules: Sequence[Rule], texts: pa.Array, due: pa.ListArray
) -> list[list[tuple[str, int, int]]]:
    """Apply each text's pending rule versions (``due``). RE2 filters out the many non-matching texts in linear time."""
    findings = [[] for _ in range(len(texts))]
    row_indices = np.repeat(np.arange(len(texts)), due.value_lengths())
    versions = due.flatten()
    for rule in rules:
        version = rule.version
        rows = row_indices[np.asarray(pc.equal(versions, version))]
        rows = rows[
            np.asarray(
                pc.match_substring_regex(texts.take(rows).fill_null(""), rule.pattern)
            )
        ]
        for row, text in zip(rows, as_strings(texts.take(rows))):
            findings[row] += [(version, start, end) for start, end in rule.spans(text)]
    return findings


def _get_rule_versions(rules: Sequence[Rule]) -> Column:
    return lit([rule.version for rule in rules]).cast("array<string>")


def _get_pending_versions(rules: Sequence[Rule]) -> Column:
    """Return the rule versions missing from the ``seen`` column."""
    return coalesce(
        array_except(_get_rule_versions(rules), "seen"), _get_rule_versions(rules)
    )


def _format_findings(findings: Column, rules: Sequence[Rule]) -> Column:
    """Filter findings to the current rules, sort them and label each with its rule's kind."""
    kinds = lit([rule.kind for rule in rules]).cast("array<string>")

    def to_sort_key(finding: Column) -> Column:
        rule_position = array_position(_get_rule_versions(rules), finding.version).cast(
            "int"
        )
        return struct(
            finding.start.alias("start"),
            rule_position.alias("rule"),
            finding.end.alias("end"),
        )

    def resolve_kind(finding: Column) -> Column:
        kind = element_at(kinds, finding.rule)
        return struct(
            kind.alias("kind"), finding.start.alias("start"), finding.end.alias("end")
        )

    return transform(
        sort_array(
            F.filter(transform(findings, to_sort_key), lambda finding: finding.rule > 0)
        ),
        resolve_kind,
    )
