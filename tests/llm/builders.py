"""Builders for small test corpora. All texts, addresses and numbers are synthetic."""

import random
import re
from collections.abc import Iterable

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from planlens.llm.corpus import TABLE_SCHEMAS

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n\x0b\x0c\r",
    "one",
    "One",
    "É é\x00\x1f\x85\xa0 字 🙂",
    "x" * 50_000,
]

# Column names that the operators use internally.
COLLIDING_COLUMN_NAMES = """a b rank size score root kept shard word words spans template position offset n_words
    end target targets weight vector core block marked helper""".split()


def make_df(spark: SparkSession, schema_ddl: str, rows: Iterable[tuple]) -> DataFrame:
    """Create a DataFrame from tuples in schema order, padding short rows with nulls."""
    schema = StructType.fromDDL(schema_ddl)
    records = [dict(zip(schema.names, row)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )


def table(spark: SparkSession, name: str, rows: Iterable[tuple]) -> DataFrame:
    """Create a corpus table with extra columns that collide with the operators' internal ones."""
    return make_df(spark, TABLE_SCHEMAS[name], rows).withColumns(
        dict.fromkeys(COLLIDING_COLUMN_NAMES, F.lit("extra"))
    )


def documents(spark: SparkSession, texts: Iterable[str | None]) -> DataFrame:
    """Create a documents table with ids starting at 0.

    Non-empty input also gets a duplicate of the first row, a null-text row for id 1, and a null-id row.
    """
    rows = list(enumerate(texts))
    dirty_rows = [rows[0], (1, None), (None, "a row without an id")] if rows else []
    return table(spark, "documents", rows + dirty_rows)


def words_of(text: str | None) -> list[str]:
    """Split text on ASCII whitespace, lowercasing only A-Z."""
    return [word.decode() for word in (text or "").encode().lower().split()]


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def random_words(
    rng: random.Random, n_words: int, letters: str = "abcdefghé"
) -> list[str]:
    return ["".join(rng.choices(letters, k=rng.randint(1, 11))) for _ in range(n_words)]


def min_id_per_component(
    ids: Iterable[int], edges: Iterable[tuple[int, int]]
) -> dict[int, int]:
    """Map each id to the minimum id in its connected component."""
    components = {node: {node} for node in ids}
    for a, b in edges:
        if components[a] is not components[b]:
            merged = components[a] | components[b]
            components.update(dict.fromkeys(merged, merged))
    return {node: min(component) for node, component in components.items()}


def get_physical_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def uses_python_workers(df: DataFrame) -> bool:
    return bool(re.search("Python|Pandas|Arrow|ExistingRDD", get_physical_plan(df)))
