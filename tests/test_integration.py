"""Tests that integrating competitor sources avoids redundant computation."""

from pyspark.sql import functions as F

from frontage.sources.raw import RawTables
from frontage.warehouse import integration
from frontage.warehouse.star import DerivedStarSchema


class SharedBusinessScenario(RawTables):
    """Raw tables in which the searches around 50 properties all return the same business."""

    def __getitem__(self, table):
        df = super().__getitem__(table)
        if table != "competitor_places":
            return df
        business_df = df.orderBy("competitor_id").limit(1)
        location = {
            "latitude": F.lit(40.0),
            "longitude": F.lit(-75.0),
            "census_tract": F.lit(None).cast("string"),
        }
        results_df = business_df.withColumns(location).withColumn(
            "competitor_id", F.expr("explode(sequence(1L, 50L))")
        )
        return results_df.withColumn("property_id", F.col("competitor_id"))


def test_locations_are_deduplicated_before_nearest_neighbour_search(
    spark, awkward_dir, monkeypatch
):
    nearest_on_earth = integration.nearest_on_earth
    query_counts = []

    def spy_nearest_on_earth(queries, *args, **kwargs):
        query_counts.append(queries.count())
        return nearest_on_earth(queries, *args, **kwargs)

    monkeypatch.setattr(integration, "nearest_on_earth", spy_nearest_on_earth)
    rows = integration.integrated_competitors(
        DerivedStarSchema(SharedBusinessScenario(spark, awkward_dir))
    ).collect()
    assert query_counts == [1, 1]
    assert len(rows) == 50 and all(
        row.census_tract is None and row.distance_to_station >= 0 for row in rows
    )
