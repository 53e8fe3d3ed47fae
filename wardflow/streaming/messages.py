"""Deduplication of feed messages, regardless of how often or how late they are redelivered."""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf

from wardflow.schema import MESSAGE_ID


def deduplicate_messages(messages_df: DataFrame) -> DataFrame:
    """Deduplicate a stream by message ID. Only IDs are kept in state; select the required columns beforehand.

    Streaming ``dropDuplicates`` has no partial aggregation, so a retry storm would be shuffled to a single task. To
    avoid this skew, each Arrow batch is deduplicated before the shuffle, with only the IDs leaving the JVM.
    """

    @arrow_udf("boolean")
    def is_first_in_batch(ids: pa.Array) -> pa.Array:
        is_first = np.zeros(len(ids), bool)
        is_first[np.unique(ids.to_numpy(), return_index=True)[1]] = True
        return pa.array(is_first)

    # The result depends on the other rows in the batch, so the optimiser must not reorder or push down the filter.
    return messages_df.filter(
        is_first_in_batch.asNondeterministic()(MESSAGE_ID)
    ).dropDuplicates([MESSAGE_ID])
