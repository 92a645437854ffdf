"""Map-side deduplication for streaming DataFrames."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame


def deduplicate_within_batches(df: DataFrame, id_column: str) -> DataFrame:
    """Keep one row per id in each Arrow batch. Duplicates across batches remain.

    Streaming ``dropDuplicates`` does no partial aggregation before its shuffle, so without this step all
    duplicates of a hot key would go to one task.
    """

    def deduplicate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            _, first_indices = np.unique(
                batch.column(id_column).to_numpy(), return_index=True
            )
            yield batch.take(first_indices)

    return df.mapInArrow(deduplicate_batches, df.schema)
