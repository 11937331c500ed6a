"""Small test corpora. All texts are synthetic."""

import random
from collections.abc import Iterable, Mapping
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from scorecast.frames import create_local_dataframe

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n\v\f\r",
    "one",
    "Two Words",
    "12 345 !?",
    "ÉCOLE école e\u0301cole İstanbul ΟΔΟΣ straße",
    "no\u00a0break\u2003em\u2028line\u0085next \u00a0 x\u3000 y\x1c z",
    "日本語のテキスト 🙂🙂 русский текст",
    "nul\x00byte it's they'RE  double  spaces \n\n trailing  ",
]

# Names of the operators' intermediate columns, plus names that require escaping in SQL.
CLASHING_NAMES = (
    "row cuts version wanted hash key start stop first last content digest length place leads rows number shard node "
    "fingerprint component_id keep_id docs lists words span vector cell task items"
).split() + ["a.b", "with `tick`"]


def documents(
    spark: SparkSession, texts: Mapping | Iterable[tuple], num_partitions: int = 3
) -> DataFrame:
    """Create a documents DataFrame from IDs and texts."""
    rows = texts.items() if isinstance(texts, Mapping) else texts
    return create_local_dataframe(spark, rows, "doc_id long, text string").coalesce(
        num_partitions
    )


def with_clashing_columns(df: DataFrame, *extra_names: str) -> DataFrame:
    """Add a constant ``"extra"`` column for each name in ``CLASHING_NAMES`` and ``extra_names``."""
    return df.select(
        "*", *[F.lit("extra").alias(name) for name in (*CLASHING_NAMES, *extra_names)]
    )


def extra_columns_preserved(df: DataFrame) -> bool:
    """Check that the ``CLASHING_NAMES`` columns added by :func:`with_clashing_columns` are present and unchanged."""
    table = df.toArrow()
    return all(set(table[name].to_pylist()) == {"extra"} for name in CLASHING_NAMES)


def unique_words(count: int, seed) -> list[str]:
    """Generate random words that are very unlikely to occur elsewhere."""
    rng = random.Random(seed)
    return [
        "".join(rng.choices("abcdefghijklmnopqrstuvwxyzéß", k=rng.randint(5, 9)))
        for _ in range(count)
    ]


def unique_text(count: int, seed) -> str:
    """Generate a line of ``count`` random words."""
    return " ".join(unique_words(count, seed))


def write_table(data_dir: Path, name: str, **columns: pa.Array | list) -> str:
    """Write a Parquet table and return its data directory."""
    pq.write_table(pa.table(columns), data_dir / f"{name}.parquet")
    return str(data_dir)


def sample_texts(data_root: Path, scale: str = "sf0.001") -> dict[int, str]:
    """Load the sample corpus texts, keyed by document ID."""
    table = pq.read_table(data_root / scale / "documents.parquet")
    return dict(zip(table["doc_id"].to_pylist(), table["text"].to_pylist()))
