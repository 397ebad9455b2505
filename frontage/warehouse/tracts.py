"""Jobs that normalize and reconcile census tract codes, the join key shared by three sources."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from frontage.functions.cleaning import unpad_tract_code, normalize_tract_code
from frontage.operators.rows import union_all, top_n_per_key
from frontage.sources.raw import RawTables
from frontage.warehouse import tables

# Raw table -> its tract code column.
TRACT_COLUMNS = {
    "competitor_places": "census_tract",
    "property_demographics": "census_tract",
    "tract_areas": "geoid",
}


def get_tract_code_variants(raw: RawTables, *sources: str) -> DataFrame:
    """Map each source's distinct raw tract values to normalized codes. Aggregates first to parse each only once."""
    raw_tracts = union_all(
        raw[source].selectExpr(
            f"'{source}' AS source_table", f"{TRACT_COLUMNS[source]} AS raw_tract"
        )
        for source in sources
    )
    counts = (
        raw_tracts.dropna()
        .groupBy("source_table", "raw_tract")
        .agg(F.count("*").alias("row_count"))
    )
    return counts.withColumn("census_tract", normalize_tract_code("raw_tract"))


def normalize_tract_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the normalized code for every raw tract value, with its row count in each source."""
    return get_tract_code_variants(RawTables(spark, data_dir), *TRACT_COLUMNS).select(
        "source_table",
        "raw_tract",
        "census_tract",
        unpad_tract_code().alias("short_tract"),
        "row_count",
    )


def load_tract_areas(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the area file, whose columns are all strings, into one area per tract."""
    return tables.tract_areas(RawTables(spark, data_dir)["tract_areas"])


def tract_key_preview(spark: SparkSession, data_dir: str, count: int = 10) -> DataFrame:
    """List the first ``count`` competitor tract codes, area file codes, and competitor codes missing from that file."""
    codes = (
        get_tract_code_variants(
            RawTables(spark, data_dir), "competitor_places", "tract_areas"
        )
        .groupBy("census_tract")
        .agg(
            F.expr(
                "bool_or(census_tract IS NOT NULL AND source_table = 'competitor_places') AS competitors"
            ),
            F.expr(
                "bool_or(census_tract IS NOT NULL AND source_table = 'tract_areas') AS areas"
            ),
        )
        .withColumn("unmatched", F.expr("competitors AND NOT areas"))
    )
    memberships = codes.unpivot("census_tract", None, "list_name", "is_member").filter(
        "is_member"
    )
    top_codes = top_n_per_key(
        memberships, ["list_name"], ["census_tract"], count, "list_rank"
    )
    return top_codes.select("list_name", "list_rank", "census_tract")
