"""The results of ``loading`` in DuckDB SQL.

Here a separator counts wherever an even number of quotes precedes it. That is the same reading as the job's for any
text in which quotes stand only around whole fields.
"""

from pyspark.sql.types import DoubleType, StringType, StructField, StructType

from footfall.plans.loading import PAGE_LOGS
from footfall.schemas import RECORD, SENSOR


def _pages_sql(log: str) -> str:
    return rf"""(
        SELECT feed_id, page_offset, fetch_id,
               [line FOR line IN [regexp_replace(ended, '\r?\n$', '')
                                  FOR ended IN regexp_extract_all(body, '(?:"[^"]*"?|[^"\n])*\n?')]
                IF line <> ''] AS records
        FROM {log} WHERE http_status = 200
        QUALIFY fetch_id = max(fetch_id) OVER (PARTITION BY feed_id, page_offset))"""


def _split_csv_fields(record: str) -> str:
    return f"""
        [CASE WHEN field[2] = '"' THEN replace(field[3:-2], '""', '"') ELSE field[2:] END
         FOR field IN regexp_extract_all(',' || {record}, ',(?:"[^"]*"?|[^",])*')]"""


def _well_formed_records(log: str) -> str:
    return f"""(
        SELECT *, {_split_csv_fields("record")} AS fields
        FROM (SELECT feed_id, page_offset, fetch_id, {_split_csv_fields("records[1]")} AS header, unnest(records[2:]) AS record,
                     CAST(generate_subscripts(records[2:], 1) AS INT) AS record_no
              FROM {_pages_sql(log)})
        WHERE len(fields) = len(header) AND NOT contains(regexp_replace(record, '"[^"]*"', '', 'g'), '"'))"""


def _cast_field(field: StructField) -> str:
    text = f"nullif(fields[list_position(header, '{field.name}')], '')"
    if field.dataType == StringType():
        return f"{text} AS {field.name}"
    fraction = r"\.[0-9]+" if field.dataType == DoubleType() else r"\.0"
    return f"""
        CASE WHEN regexp_full_match({text}, '-?[0-9]+({fraction})?')
             THEN TRY_CAST({text} AS {field.dataType.simpleString()}) END AS {field.name}"""


def _load(log: str, schema: StructType) -> str:
    return f"SELECT feed_id, page_offset, record_no, {', '.join(map(_cast_field, schema))} FROM {_well_formed_records(log)}"


LOAD_COUNT_PAGES = _load("count_pages", RECORD)

LOAD_SENSOR_PAGES = _load("sensor_pages", SENSOR)

INFER_PAGE_SCHEMAS = "UNION ALL".join(rf"""
    (WITH cells AS (
        SELECT fetch_id, unnest(header) AS column_name, unnest(fields) AS text FROM {_well_formed_records(log)}
        UNION ALL
        SELECT fetch_id, unnest({_split_csv_fields("records[1]")}), '' FROM {_pages_sql(log)}),
    per_page AS (
        SELECT column_name, count(*) FILTER (text <> '') AS filled,
               max(CASE WHEN text = '' THEN 1
                        WHEN regexp_full_match(text, '-?[0-9]{{1,18}}') THEN 2
                        WHEN regexp_full_match(text, '-?[0-9]+(\.[0-9]+)?') THEN 3 ELSE 4 END) AS width,
               max(width) OVER (PARTITION BY column_name) AS widest
        FROM cells GROUP BY fetch_id, column_name)
    SELECT '{log}' AS source, column_name, count(*) AS page_count, CAST(sum(filled) AS BIGINT) AS value_count,
           ['empty', 'bigint', 'double', 'string'][widest] AS inferred_type,
           count(*) FILTER (width <> widest) AS differing_pages
    FROM per_page GROUP BY column_name, widest)
    """ for log in PAGE_LOGS)

AUDIT_PAGE_FETCHES = "UNION ALL".join(f"""
    (WITH RECURSIVE feeds AS (
        SELECT feed_id, count(*) AS fetches, count(*) FILTER (http_status IS DISTINCT FROM 200) AS failed_fetches,
               greatest(max(page_limit), 1) AS step
        FROM {log} GROUP BY feed_id),
    sizes AS MATERIALIZED (SELECT feed_id, page_offset, greatest(len(records) - 1, 0) AS size FROM {_pages_sql(log)}),
    walk AS (
        SELECT *, 0::BIGINT AS page_offset FROM feeds
        UNION ALL
        SELECT walk.* REPLACE (page_offset + step AS page_offset)
        FROM walk JOIN sizes USING (feed_id, page_offset) WHERE size >= step)
    SELECT '{log}' AS source, feed_id, fetches, failed_fetches, max(page_offset) AS stop_offset,
           count(size) = count(*) AS complete, CAST(coalesce(sum(size), 0) AS BIGINT) AS records_read
    FROM walk LEFT JOIN sizes USING (feed_id, page_offset) GROUP BY ALL)
    """ for log in PAGE_LOGS)
