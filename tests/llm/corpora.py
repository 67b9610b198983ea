"""Small test corpora. All text is synthetic."""

from __future__ import annotations

import random
import re
from collections.abc import Iterable

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

# Column names that the operators use internally or in their output.
CLASHING_COLUMNS = "id group kin digest score kept part start words label rejected_id toxic root stretch".split()
CLASHING_COLUMNS += ["n_words", "page", "bits"]

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n",
    "x",
    "Ünïcode ΣΊΣΥΦΟΣ İstanbul K 中文\u3000全角 😀 e\u0301 \u0301x",
    "no\u00a0break \u00a0 next\u0085 line\u2028 \u2003 sep\x1f \x1c end  ",
    "it's  we'll   'S \n\n 12 345\r\nnul\x00 \x00",
    "a <|endoftext|> b<|endoftext|>\n<|startoftext|>  <|endof text|>",
]


def random_words(seed: int, num_words: int, vocab_size: int = 3_000) -> list[str]:
    """Generate random lowercase words."""
    randrange = random.Random(seed).randrange
    return [
        "".join("abcdefghij"[int(digit)] for digit in str(randrange(vocab_size)))
        for _ in range(num_words)
    ]


def table(
    spark: SparkSession, rows: Iterable[tuple], **columns: pa.DataType
) -> DataFrame:
    """Build a DataFrame from the rows, adding extra columns to expose name collisions."""
    df = spark.createDataFrame(
        pa.Table.from_struct_array(pa.array(list(rows), pa.struct(columns)))
    )
    return df.withColumns(
        {name: lit("extra") for name in CLASHING_COLUMNS if name not in columns}
    )


def documents(
    spark: SparkSession, rows: Iterable[tuple[int | None, str | None]]
) -> DataFrame:
    return table(spark, rows, doc_id=pa.int64(), text=pa.string())


def with_edge_case_rows(texts: Iterable[str]) -> list[tuple[int | None, str | None]]:
    """Number the texts from 0, then append the edge cases, a very long text, a duplicate row and a null-ID row."""
    rows = list(
        enumerate([*texts, *EDGE_CASE_TEXTS, " ".join(random_words(99, 60_000))])
    )
    return [*rows, rows[0], (None, rows[0][1])]


def alphanumeric_words(text: str | None) -> list[str]:
    return re.findall(
        r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").encode().lower().decode()
    )


def collect_sorted_tuples(df: DataFrame) -> list[tuple]:
    return sort_rows(tuple(row) for row in df.collect())


def sort_rows(rows: Iterable[tuple]) -> list[tuple]:
    return sorted(rows, key=repr)


def connected_components(
    nodes: Iterable[int], edges: Iterable[tuple[int, int]]
) -> dict[int, int]:
    components = {node: {node} for node in nodes}
    for src, dst in edges:
        if components[src] is not components[dst]:
            merged = components[src] | components[dst]
            components.update(dict.fromkeys(merged, merged))
    return {node: min(component) for node, component in components.items()}
