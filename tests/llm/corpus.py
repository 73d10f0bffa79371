"""Helpers for building small test corpora and reading the sample corpora."""

import random
from collections.abc import Iterable

import duckdb
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

# Column names that the operators use internally, plus two that need quoting.
CLASHING_COLUMNS = "row document spans lines slice members count label outcome stratum draw rank level kept blob a.b".split()
CLASHING_COLUMNS += ["Two Words"]


def table(
    spark: SparkSession, rows: Iterable[tuple], schema: str = "doc_id long, text string"
) -> DataFrame:
    struct = StructType.fromDDL(schema)
    records = [dict(zip(struct.names, row)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct)), struct
    ).coalesce(3)


def with_clashing_columns(df: DataFrame) -> DataFrame:
    return df.select("*", *[lit(name).alias(name) for name in CLASHING_COLUMNS])


def preserves_clashing_columns(rows: list) -> bool:
    return bool(rows) and all(
        row[name] == name for row in rows for name in CLASHING_COLUMNS
    )


def words(count: int, seed: int) -> list[str]:
    """Generate random words that are almost certainly distinct."""
    rng = random.Random(seed)
    return [
        "".join(rng.choices("abcdefghijklmnopqrstuvwxyz", k=7)) for _ in range(count)
    ]


def make_text(count: int, seed: int) -> str:
    return " ".join(words(count, seed))


def read_sample_table(data_dir: str, name: str) -> pd.DataFrame:
    return pd.read_parquet(f"{data_dir}/{name}.parquet")


def run_duckdb_query(sql: str, data_dir: str) -> list[tuple]:
    """Run a DuckDB query over the corpus tables in ``data_dir`` and return its rows."""
    with duckdb.connect() as connection:
        for name in ("documents", "benchmark", "embeddings"):
            connection.read_parquet(f"{data_dir}/{name}.parquet").create_view(name)
        return connection.sql(sql).fetchall()


def roc_auc(scores: pd.Series, labels: pd.Series) -> float:
    """Compute ROC AUC: the probability that a row labelled 1 scores higher than a row labelled 0."""
    return (scores.rank()[labels == 1].mean() - (labels.sum() + 1) / 2) / (
        labels == 0
    ).sum()
