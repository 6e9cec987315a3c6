"""Keep each dish's latest rating current as delivery batches arrive.

Every step merges its batches into a new version of the listing table and then
logs them with it. A version that was never logged is the work of a stopped
step and is written again; batches that arrive later make further versions.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from thali.functions.text import column_spellings
from thali.operators.deliveries import LISTING_PARTS, latest_listings, listing_candidates
from thali.sources.store import TableStore

LOG_SCHEMA = "batch_id long, version long"


class ListingUpserter:
    def __init__(self, store: TableStore):
        self.store = store
        if not store.exists("log"):
            store.write(store.spark.createDataFrame([], LOG_SCHEMA), "log", register=False)

    def log(self) -> DataFrame:
        return self.store.read("log", schema=LOG_SCHEMA)

    def _version(self) -> int:
        return self.log().agg(F.max("version")).first()[0] or 0

    def _listings(self, version: int) -> DataFrame:
        return self.store.read(f"listings_v{version:05d}")

    def step(self, deliveries: DataFrame, max_batches: int) -> bool:
        """Apply the next batches not logged yet; False when there are none."""
        todo = (deliveries.select("batch_id", "delivered_at").distinct().join(self.log(), "batch_id", "left_anti")
                .orderBy("delivered_at", "batch_id").limit(max_batches).collect())
        if not todo:
            return False
        ids, version = [r.batch_id for r in todo], self._version()
        log = self.store.spark.createDataFrame([(b, version + 1) for b in ids], LOG_SCHEMA)
        rows = listing_candidates(deliveries.join(F.broadcast(log.select("batch_id")), "batch_id", "left_semi"))
        if version:
            rows = self._listings(version).unionByName(rows)
        spellings = self.store.write(column_spellings(rows, LISTING_PARTS), f"spellings_v{version + 1:05d}", register=False)
        self.store.write(latest_listings(rows, spellings), f"listings_v{version + 1:05d}", register=False)
        log.write.mode("append").parquet(self.store.path("log"))
        return True

    def run(self, deliveries: DataFrame, max_batches: int) -> None:
        while self.step(deliveries, max_batches):
            pass
        if not self._version():  # no batch at all
            self.store.write(latest_listings(listing_candidates(deliveries)), "listings_v00000", register=False)

    def result(self) -> DataFrame:
        """One row per listing with its latest figures."""
        return self._listings(self._version()).drop("batch_id")
