"""Telling repeated requests from new ones across micro-batches.

Producers send a request again when they get no answer, and the topic may
deliver a message twice. The stream's state keeps, for each job, the place of
the earliest message seen, so that a repeated job isn't searched again, after a
restart neither. A message that comes late but stands before the one already
answered is the job's true request and passes.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from twinseek.sources.messages import with_request_fields

# A message's place in the topic's order; no time comes before all times.
_PLACE = ["place_time", "msg_partition", "msg_offset"]


def first_messages(stream: DataFrame) -> DataFrame:
    """The messages of ``stream`` less those that repeat a known job.

    Columns stay as they are. Messages that are not valid requests all pass and
    leave nothing in the state, which grows by one small row for each job.
    """
    columns = stream.columns
    message = F.concat_ws(":", F.lit("message"), "msg_partition", "msg_offset")
    keyed = with_request_fields(stream).select(
        *columns, F.coalesce(F.unix_micros("msg_ts"), F.lit(-2**63)).alias("place_time"),
        "valid", F.coalesce(F.concat(F.lit("job:"), F.col("job")), message).alias("request"))

    def earliest(key: tuple, frames: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
        place, found = (tuple(state.get) if state.exists else None), None
        for frame in frames:
            if not frame["valid"].iloc[0]:
                yield frame[columns]
                continue
            first = frame.sort_values(_PLACE).head(1)
            own = tuple(int(first[c].iloc[0]) for c in _PLACE)
            if place is None or own < place:
                place, found = own, first[columns]
        if found is not None:
            state.update(place)
            yield found

    return keyed.groupBy("request").applyInPandasWithState(
        earliest, stream.schema, "place_time long, msg_partition long, msg_offset long", "append",
        GroupStateTimeout.NoTimeout)
