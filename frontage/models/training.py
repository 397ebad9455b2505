"""Training the success models on labelled competitors and evaluating them on the held-out ones."""

from collections.abc import Callable, Sequence
from dataclasses import asdict, dataclass
from typing import Any, Self

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from frontage.features.competitors import build_training_table
from frontage.features.properties import SHARED_FEATURES
from frontage.functions.labels import LABELS
from frontage.functions.measures import RATIO_INPUTS, spending_ratios
from frontage.functions.randomness import held_out, uniform
from frontage.models.classifiers import (
    BOOSTING_SIZES,
    FOREST_SIZES,
    SAVED_MODEL,
    BoostedTrees,
    BoostingSize,
    Forest,
    ForestSize,
    SuccessModel,
)
from frontage.models.evaluation import (
    MACRO_AVERAGE,
    accuracy_by_training_overlap,
    build_classification_report,
)
from frontage.models.oversampling import oversample, write_class_balance
from frontage.models.preparation import FeaturePreprocessor, input_columns
from frontage.operators.rows import literal_table, union_all, deduplicate_by_key
from frontage.runtime import cached_on_disk, run_concurrently, materialize_with, stored
from frontage.sources.store import Store
from frontage.warehouse.star import Source, Star, resolve_star_schema

PREDICTIONS_TABLE = "competitor_predictions"
# Matches the sample size that Spark's tree estimators use to compute bin edges.
BIN_SAMPLE_SIZE = 10_000

# Features available for a site before any business opens there.
SITE_FEATURES = (
    "foot_traffic_proxy",
    "spending_adjusted",
    "median_household_income",
    "total_aadt",
    "business_type_encoded",
    "population_density",
    "competitor_count",
)
# The label is derived from ratings, sentiment and age, so these leak the target and give an upper bound on accuracy.
ALL_FEATURES = (
    "weighted_rating",
    "aggregate_sentiment",
    "business_age",
    *SITE_FEATURES,
)


def split_training_rows(
    star: Star,
    features: Sequence[str] = (*ALL_FEATURES, *SHARED_FEATURES),
    reread: bool = False,
) -> DataFrame:
    """Select the training table columns needed for ``features`` and add the ``held_out`` flag."""
    input_cols = dict.fromkeys(input_columns(features))
    df = build_training_table(
        star, ["competitor_id", "success_category", *input_cols, *RATIO_INPUTS], reread
    )
    split_df = df.withColumns(
        {**spending_ratios(), "held_out": held_out("competitor_id")}
    )
    return split_df.select("competitor_id", "success_category", "held_out", *input_cols)


def with_place_id(df: DataFrame, star: Star) -> DataFrame:
    """Add the ``place_id`` of the business that each search result refers to."""
    businesses = star.raw["competitor_places"].select("competitor_id", "place_id")
    return df.join(deduplicate_by_key(businesses, "competitor_id"), "competitor_id")


def _row_count_aggregates() -> dict[str, Column]:
    training_counts = {
        label: F.expr(f"count_if(NOT held_out AND success_category = '{label}')")
        for label in LABELS
    }
    return {"everything": F.count("*"), **training_counts}


@dataclass(frozen=True)
class Dataset:
    """The output of :func:`split_training_rows` and its row counts, computed once and shared across models."""

    rows: DataFrame
    row_count: int
    training_counts: dict[str, int]

    @classmethod
    def of(cls, star: Star) -> Self:
        return cls._counted(
            *materialize_with(split_training_rows(star), **_row_count_aggregates())
        )

    @classmethod
    def for_one_fit(cls, star: Star, features: Sequence[str]) -> Self:
        """Build a dataset of all rows with only the input columns for ``features``.

        For a single fit, materializing is only worthwhile if it avoids shuffles.
        """
        return cls.of_stored(split_training_rows(star, features, reread=True))

    @classmethod
    def of_stored(cls, df: DataFrame) -> Self:
        aggregates = _row_count_aggregates()
        return cls._counted(
            df, dict(zip(aggregates, df.agg(*aggregates.values()).first()))
        )

    @classmethod
    def _counted(cls, df: DataFrame, counts: dict[str, int]) -> Self:
        if not any(counts[label] for label in LABELS):
            raise ValueError("there are no labelled competitors to train on")
        return cls(df, counts["everything"], {label: counts[label] for label in LABELS})

    def _prepared(
        self, features: Sequence[str], bins: int
    ) -> tuple[DataFrame, FeaturePreprocessor]:
        train_df = self.rows.filter("NOT held_out")
        preprocessor = FeaturePreprocessor.fit(train_df, features)
        if preprocessor.most_codes > bins:
            # Pre-bin numeric features. Otherwise Spark gives each as many bins as the highest-cardinality
            # categorical feature needs, and training cost grows with the bin count.
            fraction = BIN_SAMPLE_SIZE / sum(self.training_counts.values())
            preprocessor = preprocessor.binned(
                train_df.filter(uniform("bins", "competitor_id") < fraction), bins
            )
        return (
            train_df.select(
                "competitor_id", "success_category", *preprocessor.columns()
            ),
            preprocessor,
        )

    def examples(
        self, model_cls: type[SuccessModel], features: Sequence[str], bins: int
    ) -> tuple[DataFrame, FeaturePreprocessor]:
        """Return the training examples for ``model_cls`` and the fitted preprocessor."""
        preprocessed_df, preprocessor = self._prepared(features, bins)
        row_count = sum(self.training_counts.values())
        return (
            model_cls.examples(
                preprocessed_df, preprocessor, ["competitor_id"], row_count
            ),
            preprocessor,
        )

    def fit_forest(self, features: Sequence[str], size: ForestSize) -> Forest:
        return Forest.fit(*self.examples(Forest, features, size.bins), size)

    def fit_boosted(self, size: BoostingSize) -> BoostedTrees:
        preprocessed_df, preprocessor = self._prepared(SHARED_FEATURES, size.bins)
        examples = BoostedTrees.laid_out(
            preprocessed_df,
            preprocessor,
            ["competitor_id"],
            sum(self.training_counts.values()),
        )
        # Cache the examples, because each ensemble scans them three times before training its first tree.
        with cached_on_disk(examples.select("features", "label")) as cached_df:
            return BoostedTrees.fit(cached_df, preprocessor, size)

    def fit_balanced(
        self, size: BoostingSize, store: Store | None = None
    ) -> BoostedTrees:
        """Like :meth:`fit_boosted`, but on oversampled data. Class counts are written to ``store`` if given."""
        return BoostedTrees.fit(*self._balanced_examples(size.bins, store), size)

    def _balanced_examples(
        self, bins: int, store: Store | None
    ) -> tuple[DataFrame, FeaturePreprocessor]:
        """Return the oversampled training examples and the fitted preprocessor.

        The neighbour search's intermediates go out of scope on return, so their temporary files
        can be cleaned up without waiting for the fit.
        """
        preprocessed_df, preprocessor = self._prepared(SHARED_FEATURES, bins)
        balanced_df, counts = oversample(preprocessed_df, SHARED_FEATURES)
        if store:
            write_class_balance(store, counts)
        row_count = sum(balanced_count for _, balanced_count in counts.values())
        return (
            BoostedTrees.examples(
                balanced_df, preprocessor, ["base_id", "copy_no"], row_count
            ),
            preprocessor,
        )

    def predictions(self, model: SuccessModel) -> DataFrame:
        return model.predict(self.rows).selectExpr(
            "competitor_id",
            "success_category",
            "held_out",
            "success_prediction AS success_label",
            "prob_of_predicted_label AS success_label_prob",
        )

    def evaluate(self, model: SuccessModel, store: Store, name: str) -> DataFrame:
        """Write the holdout classification report and return predictions for all rows."""
        predictions = self.predictions(model)
        write_report(predictions, model, store, name)
        return predictions


def write_report(
    predictions: DataFrame, model: SuccessModel, store: Store, name: str
) -> DataFrame:
    """Write the holdout classification report as ``<name>_report``, with the model's hyperparameters and layout."""
    settings = {
        setting: F.lit(value)
        for setting, value in (asdict(model.size) | asdict(model.layout)).items()
    }
    return store.report(
        f"{name}_report",
        build_classification_report(predictions.filter("held_out")).withColumns(
            settings
        ),
    )


def write_holdout_predictions(
    dataset: Dataset, model: SuccessModel, store: Store, **metadata: Any
) -> DataFrame:
    """Write the property scoring model's holdout report and predictions, and return predictions for all rows."""
    predictions = dataset.predictions(model)
    holdout_df = stored(predictions.filter("held_out"))
    write_report(holdout_df, model, store, SAVED_MODEL)
    store.write(
        PREDICTIONS_TABLE, holdout_df.drop("success_category", "held_out"), **metadata
    )
    return predictions


def resolve_model_size(store: Store, size: BoostingSize | None) -> BoostingSize:
    """Return ``size`` if given, falling back to the saved model's size and then to the ``short`` preset."""
    return size or BoostedTrees.saved_size(store) or BOOSTING_SIZES["short"]


def load_or_train_model(
    store: Store, size: BoostingSize | None, get_dataset: Callable[[], Dataset]
) -> BoostedTrees:
    """Load the saved model, first training and saving one if none exists or a different ``size`` is requested."""
    size = resolve_model_size(store, size)
    if BoostedTrees.saved_size(store) != size:
        get_dataset().fit_boosted(size).save(store)
    return BoostedTrees.load(store)


def competitor_success_model(
    spark: SparkSession,
    source: Source,
    output_dir: str | None = None,
    boosting_size: BoostingSize = BOOSTING_SIZES["short"],
) -> DataFrame:
    """Train, save and evaluate the boosted model used to score properties."""
    dataset = Dataset.of(resolve_star_schema(spark, source))
    store = Store.at(spark, output_dir)
    model = dataset.fit_boosted(boosting_size)
    _, predictions = run_concurrently(
        spark,
        [
            lambda: model.save(store),
            lambda: write_holdout_predictions(dataset, model, store),
        ],
    )
    return predictions


def held_out_leakage_report(
    spark: SparkSession,
    source: Source,
    output_dir: str | None = None,
    boosting_size: BoostingSize | None = None,
) -> DataFrame:
    """Break down holdout accuracy by whether the same business also appears in the training set.

    A business can appear in many search results, so a deep model can score well by memorizing it. Accuracy on
    unseen businesses is the realistic estimate for a vacant site.
    """
    star = resolve_star_schema(spark, source)
    dataset = Dataset.of(star)
    model = load_or_train_model(
        Store.at(spark, output_dir), boosting_size, lambda: dataset
    )
    # Training rows only mark a business as seen, so they need no prediction.
    train_df = dataset.rows.filter("NOT held_out").select("competitor_id", "held_out")
    combined_df = (
        dataset.predictions(model)
        .filter("held_out")
        .unionByName(train_df, allowMissingColumns=True)
    )
    return accuracy_by_training_overlap(with_place_id(combined_df, star))


def boosted_after_oversampling(
    spark: SparkSession,
    source: Source,
    output_dir: str | None = None,
    boosting_size: BoostingSize = BOOSTING_SIZES["short"],
) -> DataFrame:
    """Train the boosted model on balanced classes, trading accuracy for recall on successful businesses."""
    dataset = Dataset.of(resolve_star_schema(spark, source))
    store = Store.at(spark, output_dir)
    return dataset.evaluate(
        dataset.fit_balanced(boosting_size, store), store, "balanced_model"
    )


def forest_all_features(
    spark: SparkSession,
    source: Source,
    output_dir: str | None = None,
    forest_size: ForestSize = FOREST_SIZES["short"],
) -> DataFrame:
    """Train and evaluate a random forest on site features plus the business's own ratings, sentiment and age."""
    dataset = Dataset.of(resolve_star_schema(spark, source))
    return dataset.evaluate(
        dataset.fit_forest(ALL_FEATURES, forest_size),
        Store.at(spark, output_dir),
        "all_feature_forest",
    )


def forest_site_features(
    spark: SparkSession,
    source: Source,
    output_dir: str | None = None,
    forest_size: ForestSize = FOREST_SIZES["short"],
) -> DataFrame:
    """Train and evaluate a random forest using only the features available for a vacant site."""
    dataset = Dataset.of(resolve_star_schema(spark, source))
    return dataset.evaluate(
        dataset.fit_forest(SITE_FEATURES, forest_size),
        Store.at(spark, output_dir),
        "site_forest",
    )


def model_comparison(
    spark: SparkSession,
    source: Source,
    forest_size: ForestSize = FOREST_SIZES["short"],
    boosting_size: BoostingSize = BOOSTING_SIZES["short"],
) -> DataFrame:
    """Compare the site-feature forest and the boosted model with a majority-class baseline."""
    dataset = Dataset.of(resolve_star_schema(spark, source))
    forest, boosted_model = run_concurrently(
        spark,
        [
            lambda: dataset.fit_forest(SITE_FEATURES, forest_size),
            lambda: dataset.fit_boosted(boosting_size),
        ],
    )
    predictions_by_model = {
        "random_forest": dataset.predictions(forest),
        "gradient_boosting": dataset.predictions(boosted_model),
        "majority": dataset.rows.withColumn(
            "success_label", F.lit(max(LABELS, key=dataset.training_counts.get))
        ),
    }
    return union_all(
        build_classification_report(predictions.filter("held_out"))
        .filter(F.col("report_line") == MACRO_AVERAGE)
        .selectExpr(
            f"'{model_name}' AS model_name",
            f"{dataset.row_count}L AS total_rows",
            "support AS held_out_rows",
            "bigint(round(accuracy * support)) AS correct_rows",
            "accuracy",
            "f1_score AS macro_f1",
        )
        for model_name, predictions in predictions_by_model.items()
    )


def feature_importance_ranking(
    spark: SparkSession,
    source: Source,
    output_dir: str | None = None,
    forest_size: ForestSize = FOREST_SIZES["short"],
    boosting_size: BoostingSize | None = None,
) -> DataFrame:
    """Rank features by importance for the all-feature forest and the saved boosted model."""
    dataset = Dataset.of(resolve_star_schema(spark, source))
    store = Store.at(spark, output_dir)
    forest, _ = run_concurrently(
        spark,
        [
            lambda: dataset.fit_forest(ALL_FEATURES, forest_size),
            lambda: load_or_train_model(store, boosting_size, lambda: dataset),
        ],
    )
    importances_by_model = {
        "random_forest": forest.importances(),
        "gradient_boosting": BoostedTrees.load_importances(store),
    }
    ranking = [
        (model_name, feature, importance, rank)
        for model_name, importances in importances_by_model.items()
        for rank, (feature, importance) in enumerate(
            sorted(importances.items(), key=lambda item: (-item[1], item[0])), 1
        )
    ]
    return literal_table(
        spark,
        ranking,
        "model_name string, feature string, importance double, importance_rank int",
    )
