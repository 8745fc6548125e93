"""Table schemas for a text corpus, and tokenizer file lookup."""

import os
from pathlib import Path

from tellscope.errors import UsageError
from tellscope.sources.layouts import TableSchema

DOCUMENTS = TableSchema(
    "documents",
    "a text extraction job",
    {
        "doc_id": "bigint",
        "text": "string",
        "lang": "string",
        "source": "string",
        "n_chars": "bigint",
    },
)
PAGES = TableSchema(
    "pages", "a web crawler", {"page_id": "bigint", "url": "string", "html": "string"}
)
EMBEDDINGS = TableSchema(
    "embeddings",
    "an embedding model",
    {"vec_id": "bigint", "embedding": "array<double>", "label": "bigint"},
    optional=("label",),
)
BENCHMARK = TableSchema(
    "benchmark", "a test set's authors", {"item_id": "bigint", "text": "string"}
)


def get_tokenizer_path(name: str) -> Path:
    """Return the path of a vocabulary file in the directory given by $TOKENIZER_DIR."""
    tokenizer_dir = os.environ.get("TOKENIZER_DIR")
    if not tokenizer_dir:
        raise UsageError(f"set TOKENIZER_DIR to the folder that holds {name}")
    return Path(tokenizer_dir, name)
