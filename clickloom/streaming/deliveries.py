"""First deliveries of numbered records, told from repeats with little state.

Every record has a source (such as a feed partition) and an offset there. For each block
of ``BLOCK`` offsets the state is one bit for each record, compressed: a block without
gaps takes a few bytes, any other at most one bit a record. A record that arrives for the
first time is kept however late it comes, since no bit is ever dropped.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

BLOCK = 1 << 16


def _unseen(key: tuple, frames: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
    bits = np.frombuffer(zlib.decompress(state.get[0]), np.uint8) if state.exists else np.zeros(BLOCK // 8, np.uint8)
    seen = np.unpackbits(bits).astype(bool)
    for frame in frames:
        place = frame["record_offset"].to_numpy() % BLOCK
        first = ~seen[place] & ~frame["record_offset"].duplicated().to_numpy()
        seen[place] = True
        yield frame[first].drop(columns="_block")
    state.update((zlib.compress(np.packbits(seen).tobytes()),))


def first_deliveries(records: DataFrame, source: list[str]) -> DataFrame:
    """One row for each ``source`` and ``record_offset``, on streams and on static tables.

    Copies of a record are equal, and neither ``source`` nor ``record_offset`` is null.
    Pass all records of a source, so that its blocks fill up; columns that aren't needed
    can be emptied before.
    """
    if not records.isStreaming:
        return records.dropDuplicates([*source, "record_offset"])
    block = F.floor(F.col("record_offset") / BLOCK).cast("bigint")
    return records.withColumn("_block", block).groupBy(*source, "_block").applyInPandasWithState(
        _unseen, records.schema, "bits binary", "append", GroupStateTimeout.NoTimeout
    )
