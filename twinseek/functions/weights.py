"""TF-IDF weights and norms of many documents at once, on flat arrays."""

from __future__ import annotations

import sys
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle

# Functions here run in Python workers; shipping them by value lets them run
# where the package is not installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Documents weighed at a time.
MOST_DOCS = 1024


def weighed(batches: Iterator[pa.RecordBatch], idf: np.ndarray) -> Iterator[pa.RecordBatch]:
    """Add ``values``, the counts ``tfs`` times the ``idf`` of their buckets, and
    ``norm`` to documents. Few documents are held at a time, however many come
    in a batch."""
    for batch in batches:
        for begin in range(0, len(batch), MOST_DOCS):
            docs = batch.slice(begin, MOST_DOCS)
            lengths = pc.list_value_length(docs.column("indices")).to_numpy()
            weights = docs.column("tfs").flatten().to_numpy() * idf[docs.column("indices").flatten().to_numpy()]
            owner = np.repeat(np.arange(len(docs)), lengths)
            norms = np.sqrt(np.bincount(owner, weights=weights * weights, minlength=len(docs)))
            ends = pa.array(np.append(0, np.cumsum(lengths)), pa.int32())
            yield pa.RecordBatch.from_arrays([*docs.columns, pa.ListArray.from_arrays(ends, pa.array(weights)), pa.array(norms)],
                                             [*docs.schema.names, "values", "norm"])
