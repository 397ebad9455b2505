"""Class balancing with synthetic samples, based on SMOTE (Chawla et al., 2002)."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from frontage.features.competitors import (
    ENCODED_COLUMNS,
    SCALED_COLUMNS,
    encode_and_scale_features,
    build_training_table,
)
from frontage.features.properties import SHARED_FEATURES
from frontage.functions.labels import LABELS, encode_success_label
from frontage.functions.randomness import SEED, held_out, uniform
from frontage.operators.joins import Lookup, join_lookup
from frontage.operators.neighbours import nearest_join, point_in_group
from frontage.operators.quantiles import with_ranks
from frontage.operators.rows import literal_table
from frontage.operators.scaling import compute_column_ranges
from frontage.runtime import (
    run_concurrently,
    materialize,
    get_shuffle_partitions,
    store_with_metrics,
)
from frontage.sources.store import Store
from frontage.warehouse.star import Source, resolve_star_schema

NEIGHBOURS = 5
# A base row that needs more synthetic rows than this is split across tasks to avoid skew.
COPY_BATCH_SIZE = 1000


def oversample(
    df: DataFrame, features: Sequence[str], seed: int = SEED
) -> tuple[DataFrame, dict[str, tuple[int, int]]]:
    """Oversample each class with at least two rows to the size of the majority class.

    Each synthetic row is interpolated at a random fraction ``gap`` between a base row and one of its five
    nearest neighbours in the same class. Original rows have ``copy_no`` 0. Features must be finite and non-null.
    Returns the balanced DataFrame and each class's row counts before and after.
    """
    df, original_counts = store_with_metrics(
        df.select("competitor_id", "success_category", *features),
        **{label: F.count_if(F.col("success_category") == label) for label in LABELS},
    )
    feature_array = F.array(*features).cast("array<double>").alias("base")
    original_df = df.select(
        F.col("competitor_id").alias("base_id"), "success_category", feature_array
    )
    counts = {
        label: (count, max(original_counts.values()) if count >= 2 else count)
        for label, count in original_counts.items()
    }

    balanced_df = original_df.selectExpr(
        "*", "0 AS copy_no", "bigint(NULL) AS neighbour_id", "double(NULL) AS gap"
    )
    if minority_counts := {
        label: (count, target)
        for label, (count, target) in counts.items()
        if target > count
    }:
        minority_df = original_df.filter(
            F.col("success_category").isin(*minority_counts)
        )
        balanced_df = balanced_df.unionByName(
            _synthesize(minority_df, minority_counts, len(features), seed)
        )
    feature_exprs = [
        f"base[{index}] AS {feature}" for index, feature in enumerate(features)
    ]
    return (
        balanced_df.selectExpr(
            "base_id",
            "copy_no",
            "success_category",
            "neighbour_id",
            "gap",
            *feature_exprs,
        ),
        counts,
    )


def _with_copy_counts(
    original_df: DataFrame, counts: dict[str, tuple[int, int]], seed: int
) -> DataFrame:
    """Split each class's shortfall evenly across its rows as ``copies``. The lowest hashes get the remainder."""
    hashed_df = original_df.withColumn("draw", F.xxhash64(F.lit(seed), "base_id"))
    frequencies = hashed_df.selectExpr("success_category", "draw", "1 AS frequency")
    ranked_df = with_ranks(
        frequencies,
        ["success_category"],
        "draw",
        at_most=max(count for count, _ in counts.values()),
    )
    label = F.col("success_category")
    remainder = F.coalesce(
        *(
            F.when(label == name, target % count)
            for name, (count, target) in counts.items()
        )
    )
    hash_cutoffs = dict(
        ranked_df.filter(F.col("rows_before") == remainder)
        .select(label, "draw")
        .collect()
    )
    copy_count_exprs = (
        F.when(
            label == name,
            target // count - 1 + (F.col("draw") < hash_cutoffs[name]).cast("int"),
        )
        for name, (count, target) in counts.items()
    )
    return hashed_df.withColumn("copies", F.coalesce(*copy_count_exprs)).drop("draw")


def _find_same_label_neighbours(
    base_df: DataFrame, original_df: DataFrame, num_features: int
) -> DataFrame:
    """Return each base row's same-class neighbour ids as ``nearest``, sorted by distance and excluding itself."""
    point = point_in_group(
        encode_success_label(), [F.col("base")[index] for index in range(num_features)]
    ).alias("point")
    candidates = original_df.select(F.col("base_id").alias("neighbour_id"), point)
    sorted_neighbour_ids = F.expr(
        "sort_array(collect_list((neighbour_rank, neighbour_id))).neighbour_id"
    )
    return (
        nearest_join(
            base_df.select("base_id", point),
            candidates,
            "base_id",
            "neighbour_id",
            NEIGHBOURS + 1,
        )
        .filter("base_id != neighbour_id")
        .groupBy("base_id")
        .agg(F.slice(sorted_neighbour_ids, 1, NEIGHBOURS).alias("nearest"))
    )


def _explode_copies(base_df: DataFrame, max_copies: int) -> DataFrame:
    """Explode each base row into ``copies`` rows, numbered from 1 in ``copy_no``."""
    batches = base_df.withColumn(
        "first_no", F.expr(f"explode(sequence(1, copies, {COPY_BATCH_SIZE}))")
    )
    if max_copies > COPY_BATCH_SIZE:
        batches = batches.repartition(
            get_shuffle_partitions(base_df.sparkSession), "base_id", "first_no"
        )
    copy_no_sql = (
        f"explode(sequence(first_no, least(first_no + {COPY_BATCH_SIZE - 1}, copies)))"
    )
    return batches.withColumn("copy_no", F.expr(copy_no_sql)).drop("first_no", "copies")


def _synthesize(
    original_df: DataFrame,
    counts: dict[str, tuple[int, int]],
    num_features: int,
    seed: int,
) -> DataFrame:
    """Generate synthetic rows for the classes in ``counts`` from the original rows of those classes."""
    base_df = _with_copy_counts(original_df, counts, seed).filter("copies > 0")
    neighbours = original_df.selectExpr("base_id AS neighbour_id", "base AS neighbour")
    nearest_df, neighbours = run_concurrently(
        original_df.sparkSession,
        [
            lambda: materialize(
                _find_same_label_neighbours(base_df, original_df, num_features)
            ),
            lambda: Lookup.of_stored(neighbours),
        ],
    )
    copies = _explode_copies(
        base_df.join(nearest_df, "base_id"),
        max(target // count for count, target in counts.values()),
    )
    neighbour_index = F.floor(
        uniform("neighbour", "base_id", "copy_no", seed=seed) * F.size("nearest")
    )
    sampled_df = copies.withColumns(
        {
            "neighbour_id": F.col("nearest")[neighbour_index],
            "gap": uniform("gap", "base_id", "copy_no", seed=seed),
        }
    )
    return (
        join_lookup(sampled_df.drop("nearest"), neighbours, ["neighbour_id"], "gap")
        .withColumn(
            "base",
            F.expr(
                "zip_with(base, neighbour, (here, there) -> here + gap * (there - here))"
            ),
        )
        .drop("neighbour")
    )


def write_class_balance(store: Store, counts: dict[str, tuple[int, int]]) -> None:
    """Write a report of each class's row count before and after :func:`oversample`."""
    records = [(label, *sizes) for label, sizes in counts.items()]
    schema = "success_category string, rows_before long, rows_after long"
    store.report("label_balance", literal_table(store.spark, records, schema))


def oversample_minority_labels(
    spark: SparkSession, source: Source, output_dir: str | None = None
) -> DataFrame:
    """Oversample the scaled training set and write the class counts before and after."""
    df = build_training_table(resolve_star_schema(spark, source))
    required_cols = {
        "competitor_id",
        "success_category",
        *SHARED_FEATURES,
        *SCALED_COLUMNS,
        *ENCODED_COLUMNS.values(),
    }
    df = df.select(*(name for name in df.columns if name in required_cols))
    train_df = encode_and_scale_features(df).filter(~held_out("competitor_id"))
    scaled_density = compute_column_ranges(train_df, ["population_density"])[
        "population_density"
    ].unit("population_density")
    imputed_df = train_df.withColumn("population_density", scaled_density).fillna(
        0.0, SHARED_FEATURES
    )
    balanced_df, counts = oversample(imputed_df, SHARED_FEATURES)
    write_class_balance(Store.at(spark, output_dir), counts)
    return balanced_df
