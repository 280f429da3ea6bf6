"""Inverted index from each phone number to all customers who have ever held it."""

from pyspark.sql import DataFrame, SparkSession

from custory.operators.holders import (
    HOLDER_PAGE_SCHEMA,
    build_holder_pages,
    filter_shared_contacts,
    merge_holder_pages,
)
from custory.plans.skew import lookup
from custory.plans.staging import stage
from custory.sources.tables import KeyedTable


class HolderIndex:
    """Maintains holder lists in `path`, derived from the state tables in `state`.

    The state tracks each record key's first customer ID and when it first reported each phone number. It is keyed by
    record key because an ID can arrive after a phone number, or be superseded by an earlier ID that arrives late.
    `order_schema` is the DDL for the columns that determine which ID came first. Phone numbers are stored twice,
    sorted by key and by number, so that a small load can prune its reads for either lookup.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        state: str,
        order_schema: str = "seq bigint",
        min_holders: int = 1,
    ):
        id_schema = f"record_key string, customer_id string, {order_schema}"
        phone_schema = "record_key string, phone string, valid_from timestamp"
        self.ids = KeyedTable(spark, f"{state}/ids", id_schema, ["record_key"])
        self.numbers = KeyedTable(
            spark, f"{state}/numbers", phone_schema, ["record_key", "phone"]
        )
        self.givers = KeyedTable(
            spark, f"{state}/givers", phone_schema, ["phone", "record_key"]
        )
        self.lists = KeyedTable(spark, path, HOLDER_PAGE_SCHEMA, ["phone", "page_no"])
        self.min_holders = min_holders

    def merge(self, ids: DataFrame, phones: DataFrame, batch: str) -> DataFrame:
        """Merge incoming IDs and phone numbers, rebuild the affected holder lists and return the changed pages.

        If interrupted, retry with the same `batch` name.
        """
        is_initial_load = not self.ids.exists()
        valid_ids = ids.dropna(subset=["record_key", "customer_id"])
        new_ids = self.ids.upsert_best(
            valid_ids, self.ids.columns[2:], batch, earliest=True
        )
        new_phones = self.numbers.upsert_best(
            phones, ["valid_from"], batch, earliest=True
        )
        new_phones = new_phones.select(self.numbers.columns)
        self.givers.upsert(new_phones, batch)
        if is_initial_load:
            return self.lists.upsert(
                self._pages(lookup(new_phones, new_ids, ["record_key"])), batch
            )

        # Superseded versions always have later timestamps, so there is no need to deduplicate before taking the min.
        new_id_phones = self.numbers.versions(among=new_ids.select("record_key"))
        affected_phones = stage(
            new_phones.select("phone").union(new_id_phones.select("phone")).distinct()
        )
        entries = stage(
            self.givers.versions(among=affected_phones).select(*self.givers.columns)
        )
        pages = self._pages(
            lookup(
                entries,
                self.ids.read(among=entries.select("record_key")),
                ["record_key"],
            )
        )
        return self.lists.replace(self.lists.read(among=affected_phones), pages, batch)

    def read(self) -> DataFrame:
        """Return one row per phone number with its full list of `customer_ids`."""
        return merge_holder_pages(self.lists.read())

    def _pages(self, entries: DataFrame) -> DataFrame:
        return filter_shared_contacts(build_holder_pages(entries), self.min_holders)
