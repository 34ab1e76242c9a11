"""The lake: where each layer of a deployment lives.

A ``Lake`` names the folders of one deployment (staging, silver, gold,
refined, reports, state) and hands out each layer as a DataFrame:

* when the layer's folder holds a complete write of the present source files
  (it keeps their identity), readers get that typed Parquet, so a report over
  the order fact scans only the columns it needs and never re-types raw text;
* otherwise (nothing written yet, or the source changed since) the layer is derived lazily from the layer below it, back to
  the staged source tables.

Jobs that write a layer use the ``*_from_staged`` / ``derive_*`` forms, so
they never read the folder they are replacing. Nothing is cached or
collected here.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from procurelake import sinks
from procurelake.operators import gold, silver
from procurelake.session import lake_root
from procurelake.sources import tables

SILVER_SOURCES = ("registry", "bidders", "orders", "tenders")
STAGED_FOR = {
    "registry": "registry_rows",
    "bidders": "bidder_packed",
    "orders": "order_lines",
    "tenders": "tender_lines",
}
# Silver source of each gold table; the calendar has none.
GOLD_SOURCES = {"companies": "registry", "bidders": "bidders", "tenders": "tenders", "orders": "orders"}
GOLD_FOLDERS = {
    "companies": "dim_sii_empresas",
    "bidders": "dim_oferentes",
    "tenders": "fact_licitaciones",
    "orders": "fact_ordenes_compra",
}


@dataclass
class Lake:
    spark: SparkSession
    source_dir: str
    root: str

    @classmethod
    def open(cls, spark: SparkSession, source_dir: str, root: str | None = None) -> "Lake":
        return cls(spark, source_dir, root or lake_root(spark, source_dir))

    def path(self, *parts: str) -> str:
        return "/".join([self.root, *parts])

    def inputs(self, source: str | None) -> str:
        """Identity of the files that a layer of ``source`` comes from."""
        if source is None:
            return "none"
        return sinks.fingerprint(self.spark, tables.source_path(self.source_dir, STAGED_FOR[source]))

    def is_current(self, source: str | None, path: str) -> bool:
        return sinks.is_complete(self.spark, path) and sinks.is_current(self.spark, path, self.inputs(source))

    def write_layer(self, source: str | None, path: str, build: Callable[[], DataFrame],
                    write: Callable[[DataFrame, str], object] = sinks.write_parquet) -> None:
        """Write a layer and record its inputs. They are looked up first, so
        a file that arrives meanwhile makes the layer outdated, not wrong."""
        identity = self.inputs(source)
        write(build(), path)
        sinks.mark_inputs(self.spark, path, identity)

    def _published(self, source: str, *parts: str) -> DataFrame | None:
        path = self.path(*parts)
        return self.spark.read.parquet(path) if self.is_current(source, path) else None

    # staged sources -------------------------------------------------------
    def staged(self, name: str) -> DataFrame:
        return tables.read_table(self.spark, self.source_dir, name)

    def bidders_unpacked(self) -> DataFrame:
        return silver.unpack_bidders(self.staged("bidder_packed"))

    # silver ---------------------------------------------------------------
    def silver_from_staged(self, source: str) -> DataFrame:
        """Silver table typed from the staged source (never read from disk)."""
        if source == "registry":
            return silver.silver_registry(self.staged("registry_rows"))
        if source == "bidders":
            return silver.silver_bidders(self.bidders_unpacked())
        if source == "orders":
            return silver.silver_orders(self.staged("order_lines"))
        if source == "tenders":
            return silver.silver_tenders(self.staged("tender_lines"))
        raise ValueError(f"unknown silver source {source!r}")

    def silver(self, source: str) -> DataFrame:
        """Silver table: the written one when complete, else derived."""
        written = self._published(source, "silver", source)
        return written if written is not None else self.silver_from_staged(source)

    def silver_orders(self) -> DataFrame:
        return self.silver("orders")

    def silver_tenders(self) -> DataFrame:
        return self.silver("tenders")

    def silver_registry(self) -> DataFrame:
        return self.silver("registry")

    def silver_bidders(self) -> DataFrame:
        return self.silver("bidders")

    # gold -----------------------------------------------------------------
    def derive_gold(self, table: str) -> DataFrame:
        """Gold table conformed from the silver layer (never read from its
        own folder)."""
        if table == "calendar":
            return gold.dim_calendar(self.spark)
        if table == "companies":
            return gold.dim_companies(self.silver("registry"))
        if table == "bidders":
            return gold.dim_bidders(self.silver("bidders"))
        if table == "tenders":
            return gold.fact_tenders(self.silver("tenders"))
        if table == "orders":
            return gold.fact_orders(self.silver("orders"))
        raise ValueError(f"unknown gold table {table!r}")

    def gold(self, table: str) -> DataFrame:
        """Gold table: the published one when complete, else derived."""
        if table in GOLD_FOLDERS:
            written = self._published(GOLD_SOURCES[table], "gold", GOLD_FOLDERS[table])
            if written is not None:
                return written
        return self.derive_gold(table)

    def dim_calendar(self) -> DataFrame:
        return gold.dim_calendar(self.spark)

    def dim_companies(self) -> DataFrame:
        return self.gold("companies")

    def dim_bidders(self) -> DataFrame:
        return self.gold("bidders")

    def fact_tenders(self) -> DataFrame:
        return self.gold("tenders")

    def fact_orders(self) -> DataFrame:
        return self.gold("orders")
