"""Small test corpora. All words, people and addresses in them are synthetic."""

import random
from collections.abc import Iterable, Sequence
from itertools import product
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

WORDS = [
    "".join(parts)
    for parts in product("bdfgklmnprst", "aeiou", "lmnrs", ("a", "en", "o"))
]

# Names that collide with the operators' internal columns, plus one that needs quoting.
CONFLICTING_COLUMNS = (
    """key hash content number row place kept label node digest score spans words
    shard offset _word _bits _rejected _salt a.b""".split()
)

_DOCUMENTS = pa.schema({"doc_id": pa.int64(), "text": pa.string()})


def prose(seed: object, n_words: int) -> str:
    return " ".join(random.Random(str(seed)).choices(WORDS, k=n_words))


def replace_words(text: str, positions: Iterable[int], marker: object) -> str:
    """Replace the words at ``positions`` with unique tokens derived from ``marker``."""
    words = text.split()
    for position in positions:
        words[position] = f"x{marker}y{position}"
    return " ".join(words)


def edge_case_rows() -> list[tuple]:
    """Return rows with nulls, empty and very long text, a duplicate row and a reused ID."""
    return [
        (1, None),
        (2, ""),
        (3, " \n\t"),
        (4, prose("long", 150_000)),
        (5, prose("repeated", 30)),
        (5, prose("repeated", 30)),
        (5, prose("same id", 30)),
        (None, prose("no id", 30)),
        (None, None),
        (-(2**63), "Zoë 中文 \U0001f600 \x00 é"),
    ]


def documents(
    spark: SparkSession, rows: Sequence[tuple], num_partitions: int = 3
) -> DataFrame:
    return spark.createDataFrame(_table(rows, _DOCUMENTS)).repartition(num_partitions)


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.select(
        "*", *(F.lit(f"own {name}").alias(name) for name in CONFLICTING_COLUMNS)
    )


def write_corpus(
    output_dir: Path,
    docs: Sequence[tuple],
    labels: Sequence[tuple] = (),
    items: Sequence[tuple] = (),
) -> str:
    """Write the ``documents``, ``labels`` and ``benchmark`` tables as Parquet."""
    tables = {
        "documents": _table(docs, _DOCUMENTS),
        "labels": _table(
            labels, pa.schema({"doc_id": pa.int64(), "toxic": pa.int32()})
        ),
        "benchmark": _table(
            items, pa.schema({"item_id": pa.int64(), "text": pa.string()})
        ),
    }
    for name, table in tables.items():
        pq.write_table(table, output_dir / f"{name}.parquet")
    return str(output_dir)


def uses_python_workers(df: DataFrame) -> bool:
    """Return whether the physical plan sends rows to Python workers."""
    plan = df._jdf.queryExecution().executedPlan().toString()
    return any(
        node in plan for node in ("EvalPython", "InArrow", "InPandas", "ExistingRDD")
    )


def _table(rows: Sequence[tuple], schema: pa.Schema) -> pa.Table:
    return pa.Table.from_pylist([dict(zip(schema.names, row)) for row in rows], schema)
