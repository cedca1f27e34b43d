"""Persisted revenue totals, updated incrementally from order-level changes."""

from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from ordersieve.operators.running_sums import (
    BANDS_TYPE,
    apply_bands,
    aggregate_to_bands,
)
from ordersieve.orders import with_category
from ordersieve.sources.committed import VersionedTable

_SCHEMA = f"country string, category string, order_count long, total_amount double, bands {BANDS_TYPE}"


class RunningRevenue:
    """Revenue by country and category, with one table version per batch of changes.

    Orders are retracted from their product's current category, so rebuild the table if products are recategorized.
    """

    def __init__(self, path: str, products: DataFrame):
        self._products = products
        self._table = VersionedTable(
            products.sparkSession, path, StructType.fromDDL(_SCHEMA)
        )

    def apply(self, batch_id: int, changes: DataFrame) -> bool:
        """Add (``sign`` 1) or retract (``sign`` -1) clean orders. Return False if the batch was already applied."""
        bands = with_category(
            aggregate_to_bands(changes, ["country", "product_id"], "amount", "sign"),
            self._products,
        )
        updated = apply_bands(
            self._table.read(),
            bands,
            ["country", "category"],
            "order_count",
            "total_amount",
        )
        return self._table.replace(batch_id, updated)

    def read(self) -> DataFrame:
        return self._table.read().drop("bands")
