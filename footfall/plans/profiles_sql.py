"""DuckDB SQL equivalents of the jobs in ``profiles``, generated per column."""

from collections.abc import Iterable
from itertools import combinations

from pyspark.sql.types import DoubleType, NumericType, StringType

from footfall.functions.dates import MONTH_NAMES
from footfall.plans.profiles import CATEGORY_COLUMNS, MOVING_COLUMNS, RAW_TABLES
from footfall.schemas import LANDED_TABLES


def _columns(data_type: type = object) -> list[tuple[str, str]]:
    fields = [(table, field) for table in RAW_TABLES for field in LANDED_TABLES[table]]
    return [
        (table, field.name)
        for table, field in fields
        if isinstance(field.dataType, data_type)
    ]


def _finite_value(table: str, column: str) -> str:
    is_double = (table, column) in _columns(DoubleType)
    return f"CASE WHEN isfinite({column}) THEN {column} END" if is_double else column


def _non_missing_values(table: str, column: str) -> str:
    return f"(SELECT {column} AS v FROM {table} WHERE {_finite_value(table, column)} IS NOT NULL)"


def _missing_flags(table: str) -> dict[str, str]:
    return {
        column: f"({_finite_value(table, column)} IS NULL)"
        for column in LANDED_TABLES[table].names
    }


def _missing_cell_count(table: str) -> str:
    return " + ".join(f"{flag}::INT" for flag in _missing_flags(table).values())


def _pct(table: str) -> str:
    return f"count(*) / (SELECT count(*) FROM {table}) * 100 AS pct"


def _union_all(queries: Iterable[str]) -> str:
    return "\nUNION ALL\n".join(f"({query})" for query in queries)


def _column_summary(table: str, column: str) -> str:
    is_numeric = (table, column) in _columns(NumericType)
    numeric_expr = "v::DOUBLE" if is_numeric else "NULL::DOUBLE"
    return f"""
    SELECT '{column}' AS column_name, '{"numeric" if is_numeric else "categorical"}' AS kind, count(*) AS row_count,
           count(*) - count(v) AS missing_count, missing_count / nullif(count(*), 0) * 100 AS missing_pct,
           count(DISTINCT v) AS distinct_count, distinct_count / nullif(count(v), 0) * 100 AS distinct_pct,
           min({numeric_expr}) AS min_value, max({numeric_expr}) AS max_value, avg({numeric_expr}) AS mean_value,
           {"count(*) FILTER (v < 0)" if is_numeric else "NULL::BIGINT"} AS negative_count
    FROM (SELECT {_finite_value(table, column)} AS v FROM {table})"""


def _normalize_column(column: str) -> str:
    if column in MOVING_COLUMNS:
        masked_digits = f"regexp_replace({column}::VARCHAR, '[0-9]', '9', 'g')"
        return rf"regexp_replace(regexp_replace({masked_digits}, '\p{{Lu}}+', 'A', 'g'), '\p{{Ll}}+', 'a', 'g')"
    return (
        f"if(month IN {MONTH_NAMES}, 'January', month)" if column == "month" else column
    )


def _bin(value: str, num_bins: int) -> str:
    low = f"min({value}::DOUBLE) OVER ()"
    high = f"max({value}::DOUBLE) OVER ()"
    return f"""
        CAST(CASE WHEN {value} IS NULL THEN NULL WHEN {low} = {high} THEN 1
                  ELSE least(1 + floor({num_bins} * ({value} - {low}) / ({high} - {low})), {num_bins}) END AS INT)"""


def _missing_patterns(table: str) -> str:
    missing_names = ", ".join(
        f"CASE WHEN {flag} THEN '{column}' END"
        for column, flag in _missing_flags(table).items()
    )
    return f"""
    SELECT '{table}' AS table_name, concat_ws(',', {missing_names}) AS missing_columns,
           {_missing_cell_count(table)} AS missing_count, count(*) AS row_count, {_pct(table)}
    FROM {table} GROUP BY 2, 3"""


def _numeric_pairs(table: str) -> list[tuple[str, str]]:
    return list(
        combinations(
            sorted(
                column
                for source_table, column in _columns(NumericType)
                if source_table == table
            ),
            2,
        )
    )


def _interactions(table: str) -> str:
    return _union_all(
        f"""
        SELECT '{x}' AS column_x, '{y}' AS column_y, bin_x, bin_y, count(*) AS row_count
        FROM (SELECT {_bin("x", 20)} AS bin_x, {_bin("y", 20)} AS bin_y
              FROM (SELECT {_finite_value(table, x)} AS x, {_finite_value(table, y)} AS y FROM {table}))
        WHERE bin_x IS NOT NULL AND bin_y IS NOT NULL GROUP BY ALL"""
        for x, y in _numeric_pairs(table)
    )


def _correlations(table: str) -> str:
    return _union_all(
        f"""
        SELECT '{x}' AS column_x, '{y}' AS column_y, count(*) AS pair_rows,
               CASE WHEN min(x) < max(x) AND min(y) < max(y) THEN corr(x, y) END AS pearson,
               CASE WHEN min(x) < max(x) AND min(y) < max(y) THEN corr(rank_x, rank_y) END AS spearman
        FROM (SELECT x, y, rank() OVER (ORDER BY x) + (count(*) OVER (PARTITION BY x) - 1) / 2 AS rank_x,
                     rank() OVER (ORDER BY y) + (count(*) OVER (PARTITION BY y) - 1) / 2 AS rank_y
              FROM (SELECT {_finite_value(table, x)} AS x, {_finite_value(table, y)} AS y FROM {table})
              WHERE x IS NOT NULL AND y IS NOT NULL)"""
        for x, y in _numeric_pairs(table)
    )


PROFILE_COUNTS_REPORT = _union_all(
    _column_summary(*column) for column in _columns() if column[0] == "hourly_readings"
)

PROFILE_SENSORS_REPORT = _union_all(
    _column_summary(*column) for column in _columns() if column[0] == "sensor_locations"
)

PROFILE_OVERVIEW = _union_all(
    f"""
    SELECT '{table}' AS table_name, count(*) AS row_count, {num_numeric + num_categorical} AS column_count,
           {num_numeric} AS numeric_columns, {num_categorical} AS categorical_columns,
           CAST(coalesce(sum({_missing_cell_count(table)}), 0) AS BIGINT) AS missing_cells,
           missing_cells / nullif(row_count * column_count, 0) * 100 AS missing_pct,
           count(*) - count(DISTINCT whole_row) AS duplicate_rows,
           duplicate_rows / nullif(row_count, 0) * 100 AS duplicate_pct
    FROM {table} whole_row"""
    for table, num_numeric, num_categorical in [
        ("hourly_readings", 6, 4),
        ("sensor_locations", 3, 8),
    ]
)

PROFILE_HISTOGRAMS = _union_all(f"""
    SELECT '{table}' AS table_name, '{column}' AS column_name, bin::INT AS bin,
           lo + (bin - 1) * (hi - lo) / 50 AS bin_low, lo + bin * (hi - lo) / 50 AS bin_high,
           coalesce(filled, 0) AS row_count
    FROM (SELECT min(v)::DOUBLE AS lo, max(v)::DOUBLE AS hi, unnest(range(1, 51)) AS bin FROM {_non_missing_values(table, column)})
    LEFT JOIN (SELECT bin, count(*) AS filled FROM (SELECT {_bin("v", 50)} AS bin FROM {_non_missing_values(table, column)})
               GROUP BY bin) USING (bin)
    WHERE lo IS NOT NULL""" for table, column in _columns(NumericType))

PROFILE_COMMON_VALUES = _union_all(
    f"""
    SELECT '{table}' AS table_name, '{column}' AS column_name,
           CAST(row_number() OVER (ORDER BY count(*) DESC, v) AS INT) AS position, v::DOUBLE AS value,
           count(*) AS row_count, {_pct(table)}
    FROM {_non_missing_values(table, column)} GROUP BY v QUALIFY position <= 10"""
    for table, column in _columns(NumericType)
)

PROFILE_EXTREME_VALUES = _union_all(
    f"""
    SELECT '{table}' AS table_name, '{column}' AS column_name, '{side}' AS side,
           CAST(row_number() OVER (ORDER BY v {direction}) AS INT) AS position, v::DOUBLE AS value,
           count(*) AS row_count
    FROM {_non_missing_values(table, column)} GROUP BY v QUALIFY position <= 5"""
    for table, column in _columns(NumericType)
    for side, direction in [("lowest", "ASC"), ("highest", "DESC")]
)

PROFILE_CATEGORY_COUNTS = _union_all(
    f"""
    SELECT '{table}' AS table_name, '{column}' AS column_name, v AS value, count(*) AS row_count, {_pct(table)}
    FROM {_non_missing_values(table, column)} GROUP BY v"""
    for table, column in _columns(StringType)
)

PROFILE_SPECIAL_CHARACTERS = _union_all(
    rf"""
    SELECT '{table}' AS table_name, '{column}' AS column_name, count(*) AS value_rows,
           count(*) FILTER (contains(v, chr(10)) OR contains(v, chr(13))) AS line_break_rows,
           count(*) FILTER (regexp_matches(v, '[[:cntrl:]]')) AS control_rows,
           count(*) FILTER (strlen(v) > length(v)) AS non_ascii_rows,
           count(*) FILTER (starts_with(v, ' ') OR ends_with(v, ' ')) AS padded_rows,
           count(*) FILTER (v = '') AS empty_rows, max(length(v))::INT AS max_length
    FROM {_non_missing_values(table, column)}"""
    for table, column in _columns(StringType)
)

PROFILE_FINDINGS = f"""
SELECT * FROM (
    SELECT table_name, column_name,
           unnest(['missing_values', 'negative_values', 'constant', 'control_characters', 'padded_text', 'empty_text'])
           AS finding,
           unnest([missing_count, negative_count, CASE WHEN distinct_count = 1 THEN row_count - missing_count END,
                   control_rows, padded_rows, empty_rows]) AS row_count
    FROM (SELECT 'hourly_readings' AS table_name, * FROM ({PROFILE_COUNTS_REPORT})
          UNION ALL
          SELECT 'sensor_locations', * FROM ({PROFILE_SENSORS_REPORT}))
    LEFT JOIN ({PROFILE_SPECIAL_CHARACTERS}) USING (table_name, column_name))
WHERE row_count > 0
"""

PROFILE_DRIFT = _union_all(f"""
    SELECT '{column}' AS column_name, sum(abs(later_share - earlier_share)) / 2 AS distance,
           count(*) FILTER (earlier = 0) AS new_values, sum(if(earlier = 0, 100, 0) * later_share) AS new_pct,
           sum(if(v IS NULL, 100, 0) * earlier_share) AS missing_pct_before,
           sum(if(v IS NULL, 100, 0) * later_share) AS missing_pct_after
    FROM (SELECT v, count(*) FILTER (NOT is_later) AS earlier, count(*) FILTER (is_later) AS later,
                 earlier / nullif(sum(earlier) OVER (), 0) AS earlier_share,
                 later / nullif(sum(later) OVER (), 0) AS later_share
          FROM (SELECT {_normalize_column(column)} AS v, false AS is_later FROM hourly_readings
                UNION ALL
                SELECT {_normalize_column(column)}, true FROM reading_updates)
          GROUP BY v)
    HAVING count(*) > 0""" for column in LANDED_TABLES["hourly_readings"].names)

PROFILE_MISSING_PATTERNS = _union_all(map(_missing_patterns, RAW_TABLES))

_MISSING_DISTANCES = _union_all(
    f"""
    SELECT '{table}' AS table_name, '{x}' AS column_x, '{y}' AS column_y,
           count(*) FILTER ({x_missing} <> {y_missing}) AS differing_rows,
           count(*) FILTER ({x_missing} AND {y_missing}) AS both_missing
    FROM {table}"""
    for table in RAW_TABLES
    for (x, x_missing), (y, y_missing) in combinations(_missing_flags(table).items(), 2)
)

PROFILE_MISSING_DENDROGRAM = f"""
WITH RECURSIVE distances AS MATERIALIZED ({_MISSING_DISTANCES}),
steps AS (
    SELECT table_name, column_x AS source, column_y AS target, differing_rows AS height FROM distances
    UNION ALL
    SELECT table_name, column_y, column_x, differing_rows FROM distances),
chains AS (
    SELECT * FROM steps
    UNION
    SELECT chains.table_name, chains.source, steps.target, greatest(chains.height, steps.height)
    FROM chains JOIN steps ON chains.table_name = steps.table_name AND chains.target = steps.source)
SELECT distances.*, min(height) AS merge_height
FROM distances JOIN chains ON distances.table_name = chains.table_name AND column_x = source AND column_y = target
GROUP BY ALL
"""

PROFILE_INTERACTIONS = _interactions("hourly_readings")

PROFILE_CORRELATIONS = _correlations("hourly_readings")

PROFILE_CATEGORY_ASSOCIATIONS = _union_all(
    f"""
    WITH pair AS (SELECT {x} AS x, {y} AS y FROM {table} WHERE {x} IS NOT NULL AND {y} IS NOT NULL),
    grid AS (
        SELECT x, y, coalesce(seen, 0) AS observed, rows_x * rows_y / (SELECT count(*) FROM pair) AS expected
        FROM (SELECT x, count(*) AS rows_x FROM pair GROUP BY x)
        CROSS JOIN (SELECT y, count(*) AS rows_y FROM pair GROUP BY y)
        LEFT JOIN (SELECT x, y, count(*) AS seen FROM pair GROUP BY x, y) USING (x, y))
    SELECT '{table}' AS table_name, '{x}' AS column_x, '{y}' AS column_y,
           CAST(coalesce(sum(observed), 0) AS BIGINT) AS pair_rows,
           count(DISTINCT x) AS levels_x, count(DISTINCT y) AS levels_y,
           CASE WHEN least(levels_x, levels_y) > 1 THEN sum(pow(observed - expected, 2) / expected) END AS chi_square,
           sqrt(chi_square / (pair_rows * (least(levels_x, levels_y) - 1))) AS cramers_v
    FROM grid"""
    for table in RAW_TABLES
    for x, y in combinations(CATEGORY_COLUMNS[table], 2)
)


def _report_sections(table: str) -> dict[str, tuple[str, str]]:
    """Map each report section to its query for ``table`` and the metric expression to sum."""

    def filter_by_table(query: str) -> str:
        return f"FROM ({query}) WHERE table_name = '{table}'"

    return {
        "overview": (filter_by_table(PROFILE_OVERVIEW), "row_count"),
        "columns": (
            _union_all(
                _column_summary(table, name) for name in LANDED_TABLES[table].names
            ),
            "distinct_count",
        ),
        "histograms": (filter_by_table(PROFILE_HISTOGRAMS), "row_count"),
        "common_values": (filter_by_table(PROFILE_COMMON_VALUES), "row_count"),
        "extreme_values": (filter_by_table(PROFILE_EXTREME_VALUES), "row_count"),
        "categories": (filter_by_table(PROFILE_CATEGORY_COUNTS), "row_count"),
        "missing_patterns": (_missing_patterns(table), "row_count"),
        "missing_dendrogram": (filter_by_table(_MISSING_DISTANCES), "differing_rows"),
        "interactions": (_interactions(table), "row_count"),
        "pearson": (_correlations(table), "abs(pearson)"),
        "spearman": (_correlations(table), "abs(spearman)"),
    }


PUBLISH_QUALITY_REPORT = _union_all(
    f"""
    SELECT '{table}' AS table_name, '{section}' AS section, count({metric}) AS entries,
           coalesce(sum({metric}), 0)::DOUBLE AS total
    FROM ({query})"""
    for table in RAW_TABLES
    for section, (query, metric) in _report_sections(table).items()
)
