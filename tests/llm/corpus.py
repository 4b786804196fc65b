"""Helpers for building small synthetic test corpora."""

import random

import pyarrow as pa

SYLLABLES = (
    "an be co di ef gu ha ij ko lu me no pa qui re so tu ve wa xi yo zu é ñ ß".split()
)
# Column names used by the operators. Inputs are allowed to contain columns with the same names.
CLASHING_COLUMNS = "count key start length rank shard block score toxic leaks secrets offset component_id".split()
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n",
    "x",
    "\x00",
    "𝔘𝔫𝔦 😀 ΣΊΣΥΦΟΣ İi é ́ z",
    "a" * 3000,
    "ab " * 1000,
]


def words(count: int, seed) -> list[str]:
    rng = random.Random(seed)
    return ["".join(rng.choices(SYLLABLES, k=rng.randint(1, 4))) for _ in range(count)]


def generate_text(count: int, seed) -> str:
    return " ".join(words(count, seed))


def documents(spark, texts, partitions: int = 5):
    """Build a DataFrame from texts (numbered from 0) or ``(doc_id, text)`` pairs, adding ``CLASHING_COLUMNS``."""
    rows = [row if isinstance(row, tuple) else (i, row) for i, row in enumerate(texts)]
    columns = {
        "doc_id": pa.array([doc_id for doc_id, _ in rows], pa.int64()),
        "text": pa.array([text for _, text in rows], pa.string()),
        **{
            name: pa.array([name] * len(rows), pa.string()) for name in CLASHING_COLUMNS
        },
    }
    return spark.createDataFrame(pa.table(columns)).repartition(partitions)


def collect_by_id(df, key: str = "doc_id") -> dict:
    rows = df.collect()
    assert len({row[key] for row in rows}) == len(rows)
    return {row[key]: row for row in rows}


def get_executed_plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()
