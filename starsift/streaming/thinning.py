"""Per-key row limits that reduce skew before stateful operators with no map-side combine."""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def limit_per_key_in_batch(
    stream_df: DataFrame, key: str, n: int = 1, order_by: str | None = None
) -> DataFrame:
    """Keep the first ``n`` rows per ``key`` in each Arrow batch, by ascending ``order_by`` if set.

    Without this, a hot key would send all its rows to the same task. Only the key and ordering
    columns are serialized to Python; the rest stay in the JVM.
    """

    def is_within_limit(keys: pa.Array, sort_values: pa.Array) -> pa.Array:
        key_codes = keys.dictionary_encode(null_encoding="encode").indices.to_numpy()
        order = np.lexsort((sort_values.to_numpy(), key_codes))
        ranks = np.empty_like(order)
        ranks[order] = np.arange(len(order)) - np.searchsorted(
            key_codes[order], key_codes[order]
        )
        return pa.array(ranks < n)

    within_limit_udf = F.arrow_udf(is_within_limit, "boolean").asNondeterministic()
    return stream_df.filter(within_limit_udf(key, order_by or F.lit(0)))
