"""Star schema access for analysis jobs: read from a store or a database, or derived from raw tables on demand."""

import re
from abc import ABC, abstractmethod
from dataclasses import replace
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from frontage.operators.joins import Lookup
from frontage.runtime import stored
from frontage.sources.database import Database
from frontage.sources.raw import RawTables
from frontage.sources.store import Store
from frontage.warehouse import tables

# Table name -> primary key column, for every table in the star schema.
PRIMARY_KEYS = {
    "categories": "category_id",
    "business_types": "business_type_id",
    "dim_demographics": "demographic_id",
    "dim_traffic": "traffic_id",
    "dim_properties": "property_id",
    "competitors": "competitor_id",
}


class Star(ABC):
    """Provides access to warehouse tables by name, e.g. ``star["competitors"]``."""

    def __init__(self, raw: RawTables):
        self.raw = raw
        self.spark = raw.spark

    @abstractmethod
    def __getitem__(self, table: str) -> DataFrame:
        """Return one of the tables listed in :data:`PRIMARY_KEYS`."""

    def listings(self) -> DataFrame:
        """Return the properties, for jobs that need only listing attributes."""
        return self["dim_properties"]

    def rereadable(self, df: DataFrame) -> DataFrame:
        """Return ``df``, a row-level transformation of a table, in a form that is cheap to scan repeatedly."""
        return stored(df)

    @cached_property
    def type_categories(self) -> Lookup:
        """Lookup from business type to category, excluding uncategorized types."""
        return Lookup.of(
            self["business_types"]
            .select("business_type_name", "category_name")
            .dropna()
        )

    @cached_property
    def tract_areas(self) -> Lookup:
        return Lookup.of(
            tables.tract_areas(self.raw["tract_areas"]).select(
                "census_tract", "area_sq_miles"
            )
        )

    def sql(self, text: str) -> DataFrame:
        """Run a SQL query that references warehouse tables by name, without modifying the session's views."""
        referenced_tables = {
            table: self[table]
            for table in PRIMARY_KEYS
            if re.search(rf"\b{table}\b", text, re.IGNORECASE)
        }
        if not referenced_tables:
            return self.spark.sql(text)
        ctes = ", ".join(
            f"{table} AS (SELECT * FROM {{{table}}})" for table in referenced_tables
        )
        query = text.rstrip("; \n").replace("{", "{{").replace("}", "}}")
        return self.spark.sql(f"WITH {ctes} ({query}\n)", **referenced_tables)


class StoredStarSchema(Star):
    """Star schema backed by the tables that the load jobs wrote to a store."""

    def __init__(self, raw: RawTables, store: Store):
        super().__init__(raw)
        self.store = store

    def __getitem__(self, table: str) -> DataFrame:
        return self.store.read(table)

    def rereadable(self, df: DataFrame) -> DataFrame:
        # No need to materialize: the tables are already Parquet, and each table version is immutable.
        return df


class DatabaseStarSchema(Star):
    """Star schema backed by the tables published to a relational database."""

    def __init__(self, raw: RawTables, database: Database):
        super().__init__(raw)
        self.database = database

    def __getitem__(self, table: str) -> DataFrame:
        return self.database.read(self.spark, table, PRIMARY_KEYS[table])


class DerivedStarSchema(Star):
    """Star schema defined as lazy query plans over the raw tables, so analyses benefit from column pruning."""

    def __getitem__(self, table: str) -> DataFrame:
        raw = self.raw
        match table:
            case "categories":
                return tables.build_categories(raw["property_listings"])
            case "business_types":
                return tables.business_types(
                    raw["competitor_places"], raw["type_taxonomy"], self["categories"]
                )
            case "dim_demographics":
                return tables.build_demographics(
                    raw["property_demographics"], self.tract_areas
                )
            case "dim_traffic":
                return tables.build_traffic(raw["property_traffic"])
            case "dim_properties":
                return tables.build_properties(
                    self.listings(), raw["property_demographics"]
                )
            case "competitors":
                if (
                    deduplicated := raw.skipping_repeats(
                        "competitor_places", "competitor_id"
                    )
                ) is not None:
                    return tables.build_competitors_from_deduplicated(deduplicated)
                return tables.build_competitors(raw["competitor_places"])
        raise ValueError(
            f"unknown table {table!r}; the warehouse has {', '.join(PRIMARY_KEYS)}"
        )

    def listings(self) -> DataFrame:
        return tables.current_listings(self.raw["property_listings"])

    @cached_property
    def type_categories(self) -> Lookup:
        # The full taxonomy's size is an upper bound, so the lookup can be sized without scanning the listings.
        taxonomy = Lookup.of(self.raw["type_taxonomy"])
        return replace(
            taxonomy,
            rows=taxonomy.rows.join(self["categories"], "category_name", "semi"),
        )


# Input to an analysis job: a directory of raw tables, or an already loaded warehouse.
Source = str | Star


def resolve_star_schema(spark: SparkSession, source: Source) -> Star:
    """Return ``source`` if it is a star schema; otherwise derive one from the raw tables in that directory."""
    return (
        source
        if isinstance(source, Star)
        else DerivedStarSchema(RawTables(spark, source))
    )
