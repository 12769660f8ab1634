"""Code that runs inside Spark tasks on Arrow batches.

Functions here are shipped to executors by value, so executors need only
pyarrow and pandas, not this package.
"""

from __future__ import annotations

import sys
from collections.abc import Callable, Iterator

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])


def misra_gries_summaries(column: str, capacity: int) -> Callable:
    """A ``mapInArrow`` function giving each partition's Misra-Gries summary of ``column``.

    At most ``capacity`` counters are kept; each undercounts its key by at most
    n / (capacity + 1) of the partition's n rows. The last output row
    (``is_total``) carries n. Memory is bounded by the counters plus one batch.
    """

    def summarize(batches: Iterator) -> Iterator:
        import pyarrow as pa
        import pyarrow.compute as pc

        counters: dict = {}
        total = 0
        for batch in batches:
            total += batch.num_rows
            vc = pc.value_counts(batch.column(column))
            for v, c in zip(vc.field("values").to_pylist(), vc.field("counts").to_pylist()):
                counters[v] = counters.get(v, 0) + c
            if len(counters) > capacity:
                cut = sorted(counters.values(), reverse=True)[capacity]
                counters = {k: c - cut for k, c in counters.items() if c > cut}
        keys = list(counters)
        yield pa.RecordBatch.from_pydict({
            "key": pa.array(keys + [None], type=pa.int64()),
            "cnt": pa.array([counters[k] for k in keys] + [total], type=pa.int64()),
            "is_total": pa.array([False] * len(keys) + [True]),
        })

    return summarize


def nfc(values):
    """Unicode NFC of a pandas Series of strings (None kept)."""
    import unicodedata

    return values.map(lambda v: v if v is None or v.isascii() else unicodedata.normalize("NFC", v))
