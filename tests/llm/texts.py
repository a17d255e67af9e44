"""Helpers for building small test corpora. All text is synthetic."""

import random
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.functions import lit
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from cabtally.llm.corpus import TABLE_SCHEMAS
from cabtally.workspace import create_local_dataframe

SYLLABLES = {
    "north": "th sh an er ing wh ou nd".split(),
    "south": "ción ez ado ñ que os ll ó".split(),
    "east": "жи ко ст ра ны ль во ще".split(),
}

# Column names used internally by the operators, which could collide with input columns.
CONFLICTING_COLUMNS = """
    text_hash row hash score found fingerprint component_id cell tokens probability selected rank
    start end first item findings holder digest place node label least rate value toxic block part
""".split()


def generate_text(seed, num_words: int, lang: str = "north") -> str:
    """Generate a single line of random words in a synthetic language."""
    rng = random.Random(f"{seed} {lang}")
    word_syllables = (
        rng.choices(SYLLABLES[lang], k=rng.randint(2, 4)) for _ in range(num_words)
    )
    return " ".join(map("".join, word_syllables))


def table(spark, schema: str, rows):
    return create_local_dataframe(spark, rows, StructType.fromDDL(schema))


def documents(spark, rows):
    """Build a DataFrame from ``(doc_id, text)`` pairs, or from texts using their index as the ID."""
    pairs = [row if isinstance(row, tuple) else (i, row) for i, row in enumerate(rows)]
    return table(spark, "doc_id long, text string", pairs)


def with_conflicting_columns(df):
    """Add a placeholder for each column in ``CONFLICTING_COLUMNS`` that is missing from ``df``."""
    return df.withColumns(
        {name: lit("mine") for name in CONFLICTING_COLUMNS if name not in df.columns}
    )


def edge_case_rows() -> list[tuple]:
    """Return rows covering nulls, blanks, duplicate rows and IDs, special characters and long text."""
    duplicate_row = (4, generate_text("twice", 60))
    return [
        (1, None),
        (2, ""),
        (3, " \t\n\x0b"),
        duplicate_row,
        duplicate_row,
        (5, generate_text("one", 40)),
        (5, generate_text("other", 40)),
        (None, generate_text("nameless", 40)),
        (None, None),
        (-7, "\x00 😀 İß\u0301 中文 '$.,' 3.5% \u2028\u00a0\\"),
        (2**62, generate_text("long", 60_000)),
    ]


def write_corpus(output_dir: Path, **tables) -> str:
    """Write all corpus tables to ``output_dir`` as Parquet. Omitted tables are written empty."""
    output_dir.mkdir(parents=True, exist_ok=True)
    for name, ddl in TABLE_SCHEMAS.items():
        schema = to_arrow_schema(StructType.fromDDL(ddl))
        rows = [dict(zip(schema.names, row)) for row in tables.get(name, [])]
        pq.write_table(
            pa.Table.from_pylist(rows, schema), output_dir / f"{name}.parquet"
        )
    return str(output_dir)


def read_column_mapping(
    data_dir: str, table_name: str, key_col: str, value_col: str
) -> dict:
    """Read a Parquet table into a dict mapping ``key_col`` to ``value_col``."""
    columns = pq.read_table(Path(data_dir, f"{table_name}.parquet")).to_pydict()
    return dict(zip(columns[key_col], columns[value_col]))


def reference_components(nodes, has_edge) -> dict:
    """Map each node to the smallest node in its connected component, by brute force."""
    component_ids = {}
    for root in sorted(nodes):
        stack = [root]
        while stack:
            node = stack.pop()
            if node not in component_ids:
                component_ids[node] = root
                stack += [
                    other
                    for other in nodes
                    if other not in component_ids and has_edge(node, other)
                ]
    return component_ids
