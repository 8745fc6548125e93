"""Synthetic texts and small DataFrames for testing the corpus operators."""

from random import Random

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

_SYLLABLES = "ba ce di fo gu ha je ki lo mu na pé qui ro sü ta ve wi xo zu".split()

# Names that the operators use for intermediate or output columns.
CONFLICTING_COLUMN_NAMES = (
    "block blob_id cell col count digest draw host ids kept key label n_words rank removed row "
    "rule score shard size spans start text_hash x"
).split()


def prose(seed, num_words: int) -> str:
    """Generate sentences of random words, with a few sentences per line."""
    rng = Random(seed)
    words = [
        "".join(rng.choices(_SYLLABLES, k=rng.randint(2, 4))) for _ in range(num_words)
    ]
    separators = rng.choices([" ", ". ", ".\n"], [30, 2, 1], k=num_words - 1) + ["."]
    return "".join(map(str.__add__, words, separators))


def replace_random_words(text: str, seed, num_edits: int) -> str:
    """Replace `num_edits` randomly chosen words in `text`."""
    rng, words = Random(seed), text.split(" ")
    for index in rng.sample(range(len(words)), num_edits):
        words[index] = "".join(rng.choices(_SYLLABLES, k=5))
    return " ".join(words)


def table(spark, rows, schema: str):
    """Create a DataFrame from tuples and a DDL schema. `rows` may be empty."""
    struct_type = StructType.fromDDL(schema)
    records = [dict(zip(struct_type.names, row)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct_type)), struct_type
    )


def documents(spark, rows):
    """Create a DataFrame from (doc_id, text) tuples."""
    return table(spark, rows, "doc_id long, text string")


def with_conflicting_columns(df):
    """Add string columns whose names collide with operator columns, plus one that needs quoting."""
    extra_cols = [
        F.lit(f"own {name}").alias(name)
        for name in (*CONFLICTING_COLUMN_NAMES, "a.b c")
    ]
    return df.select("*", *extra_cols)


def read_table_tuples(data_dir: str, name: str, *columns: str) -> list[tuple]:
    """Read the given columns of a Parquet test table as tuples."""
    rows = pq.read_table(
        f"{data_dir}/{name}.parquet", columns=list(columns)
    ).to_pylist()
    return [tuple(row.values()) for row in rows]
