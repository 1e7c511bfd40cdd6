"""Sync the purchase replica from a change feed with out-of-order, at-least-once delivery."""

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from tillhouse.plans.merges import defer_changes
from tillhouse.storage import Warehouse
from tillhouse.streaming.feeds import start_foreach_batch


def start_replica(
    changes: DataFrame, warehouse: Warehouse, checkpoint: str, every: str | None = None
) -> StreamingQuery:
    """Merge each micro-batch of the change feed into the replica, at a cost proportional to the batch size.

    The latest change per purchase is retained, including deletes, so replayed batches and late-arriving older
    changes have no effect. Use ``read_replica`` to read the result.
    """
    return start_foreach_batch(
        changes, lambda df, _: defer_changes(warehouse, df), checkpoint, every
    )
