"""Streaming type 2 loads: each extract date arriving on a stream is one merge load."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dimflow.operators.scd2 import LoadRefused
from dimflow.operators.scd2_loads import MergeLoader, TwoPartLoader, iso_date
from dimflow.streaming.postings import UNTIL_CAUGHT_UP, run

log = logging.getLogger(__name__)


def scd2_loads(stream: DataFrame, loader: MergeLoader | TwoPartLoader, date_col: str, checkpoint: str,
               trigger: dict = UNTIL_CAUGHT_UP) -> list[str]:
    """Apply every extract date of each micro-batch as a merge load, dates in ascending order.

    The load date comes from the data, never the clock. A date not after the
    last applied one is rejected (a replayed date changes nothing; an older
    one is refused and reported). Returns the rejected dates.
    """
    rejected: list[str] = []

    def apply(batch: DataFrame, batch_id: int) -> None:
        batch.persist()
        try:
            dates = sorted(r[0] for r in batch.select(date_col).distinct().collect())
            for d in dates:
                last = loader.table.last_label()
                if last is not None and iso_date(d) <= last:
                    rejected.append(iso_date(d))
                    log.warning("extract dated %s is not after the last applied load %s; not applied", d, last)
                    continue
                try:
                    loader.apply(d, batch.filter(F.col(date_col) == F.lit(d)))
                    loader.table.prune()
                except LoadRefused as exc:
                    rejected.append(iso_date(d))
                    log.warning("extract dated %s refused: %s", d, exc)
        finally:
            batch.unpersist()

    run(stream.writeStream.foreachBatch(apply).option("checkpointLocation", checkpoint), trigger)
    return rejected
