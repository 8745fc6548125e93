"""Apply vectorised Python functions to a text column in bounded memory."""

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F

from tellscope.llm.arrays import chunk_slices
from tellscope.llm.columns import sanitize_text


def map_texts(
    texts: Column | str,
    func: Callable[[pa.Array], pa.Array],
    return_type: str,
    chunk_bytes: int,
) -> Column:
    """Apply `func` to `texts` in chunks of about `chunk_bytes`, giving a `return_type` column."""

    def run(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            for chunk in chunk_slices(np.asarray(pc.binary_length(batch)), chunk_bytes):
                yield func(batch[chunk])

    return F.arrow_udf(run, return_type)(sanitize_text(texts))
