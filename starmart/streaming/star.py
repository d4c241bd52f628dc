"""A star and its published marts kept current from a stream of sales."""

from __future__ import annotations

from pyspark.sql import DataFrame

from starmart.functions.fill import fill_defaults
from starmart.plans.incremental import current_marts, merge_batch
from starmart.schema import LANDING_COLUMNS
from starmart.sources.tables import write_tables


def merge_stream(stream: DataFrame, root: str, checkpoint: str, marts_root: str | None = None) -> None:
    """Merge every available micro-batch into the star under ``root``, then stop.

    Progress lives in ``checkpoint``. A micro-batch repeated after a stop adds only
    the sales that are not stored yet, so each counts once.
    With ``marts_root``, every micro-batch also replaces the six published marts
    there. They are made of totals, so this costs as much as there are groups,
    however many sales were merged before.
    """

    def merge(batch: DataFrame, _: int) -> None:
        merge_batch(batch.sparkSession, batch, root)
        if marts_root:
            marts = current_marts(batch.sparkSession, root)
            write_tables(batch.sparkSession, {name: fill_defaults(mart) for name, mart in marts.items()}, marts_root)

    query = (
        stream.select(*LANDING_COLUMNS).writeStream.foreachBatch(merge)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
