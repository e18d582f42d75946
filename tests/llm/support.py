"""Small synthetic corpora, and the reference tokenizer whose ids the operators must reproduce."""

from __future__ import annotations

import os
import random
from collections.abc import Iterable
from functools import cache

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from tokenizers import Tokenizer

from tests.support import get_physical_plan
from vicinal.llm.tokenizer import DEFAULT_VOCABULARY
from vicinal.plans.scratch import local_frame

_SYLLABLES = "ka lo mi ren tas ov ul bri sen da po wek zu fin ar eth".split()

# Input column names that collide with columns the operators create.
CONFLICTING_COLUMN_NAMES = (
    "row",
    "ROW_",
    "digest",
    "score",
    "terms",
    "group",
    "node",
    "ids",
    "kept",
    "a.b",
)

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n\x0b\x0c\r ",
    "one",
    "One TWO",
    "naïve café\u00a0\u2003 ÉÉ 日本語のテキスト 🙂🙂 \x00 \x85 \x1c end",
    "it's they'll  don't\n\n\n  x <|endoftext|> y<|endoftext|><|endoftext|>  ",
    "x" * 70_000,
    "the same again " * 9000,
]


def generate_text(num_words: int, seed: int) -> str:
    """Generate deterministic synthetic text with twelve words per line."""
    rng = random.Random(seed)
    words = [
        "".join(rng.choices(_SYLLABLES, k=rng.randint(1, 3))) for _ in range(num_words)
    ]
    return "\n".join(
        " ".join(words[start : start + 12]) + "." for start in range(0, num_words, 12)
    )


def make_edge_case_rows(first_id: int = 9000) -> list[tuple[int | None, str | None]]:
    """Return rows covering the edge-case texts, a duplicate row, a duplicate id and null ids."""
    duplicate_row = (first_id + 100, generate_text(80, seed=-1))
    return [
        *enumerate(EDGE_CASE_TEXTS, start=first_id),
        duplicate_row,
        duplicate_row,
        (first_id + 100, generate_text(80, seed=9002)),
        (None, generate_text(80, seed=9003)),
        (None, None),
    ]


def table(
    spark: SparkSession, rows: Iterable[tuple], schema: str, num_partitions: int = 3
) -> DataFrame:
    return local_frame(spark, list(rows), schema).repartition(num_partitions)


def documents(
    spark: SparkSession, rows: Iterable[tuple], num_partitions: int = 3
) -> DataFrame:
    """Build a DataFrame of ``(doc_id, text, lang, source)`` plus ``CONFLICTING_COLUMN_NAMES``.

    Rows shorter than the schema are padded with nulls.
    """
    extra_fields = ", ".join(f"`{name}` int" for name in CONFLICTING_COLUMN_NAMES)
    schema = f"doc_id long, text string, lang string, source string, {extra_fields}"
    return table(spark, rows, schema, num_partitions)


def vocabulary_path() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_VOCABULARY)


@cache
def library_tokenizer() -> Tokenizer:
    return Tokenizer.from_file(vocabulary_path())


def library_ids(text: str | None) -> list[int]:
    return library_tokenizer().encode(text or "", add_special_tokens=False).ids


def collect_sorted_rows(data: DataFrame | pa.Table, *columns: str) -> list[tuple]:
    """Collect the given columns (all by default) as tuples in a null-safe sort order."""
    arrow_table = data.toArrow() if isinstance(data, DataFrame) else data
    return sort_rows(
        zip(
            *(
                arrow_table[name].to_pylist()
                for name in columns or arrow_table.column_names
            )
        )
    )


def sort_rows(rows: Iterable[tuple]) -> list[tuple]:
    return sorted(rows, key=repr)


def uses_python_udf(df: DataFrame) -> bool:
    return any(
        keyword in get_physical_plan(df) for keyword in ("Python", "Pandas", "Arrow")
    )
