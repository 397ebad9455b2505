"""Random forest and gradient-boosted tree classifiers for business success, with a common interface."""

import math
from abc import ABC, abstractmethod
from dataclasses import asdict, dataclass
from functools import partial
from typing import Any, ClassVar, Self

from pyspark.ml.classification import (
    GBTClassificationModel,
    GBTClassifier,
    RandomForestClassificationModel,
    RandomForestClassifier,
)
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from frontage.functions.labels import (
    LABELS,
    PROBABILITIES,
    most_probable_label,
    encode_success_label,
)
from frontage.functions.randomness import SEED
from frontage.models.preparation import FeaturePreprocessor, input_columns
from frontage.operators.rows import require_columns
from frontage.runtime import run_concurrently, materialize
from frontage.sources.store import Store

SAVED_MODEL = "success_model"
# Training data scales up to this many partitions, and beyond that only to stay within MAX_EXAMPLES_PER_TASK.
USUAL_PARTITIONS = 8
MAX_EXAMPLES_PER_TASK = 500_000
# At this many partitions per core, a single fit saturates the cluster.
TARGET_PARTITIONS_PER_CORE = 4

# The subset of Spark ML's saved tree schema that is read here. Leaf nodes have child ids of -1.
TREE_NODE_SCHEMA = "nodeData struct<gain: double, rawCount: bigint, leftChild: int, split: struct<featureIndex: int>>"


@dataclass(frozen=True)
class ForestSize:
    """Random forest hyperparameters: tree count, maximum depth, minimum rows per leaf and bins per feature."""

    trees: int
    depth: int
    min_leaf_rows: int = 1
    bins: int = 32


@dataclass(frozen=True)
class BoostingSize:
    """Gradient boosting hyperparameters: trees per ensemble, maximum depth and bins per feature."""

    rounds: int
    depth: int
    bins: int = 32


@dataclass(frozen=True)
class TrainingLayout:
    """Data-dependent settings that, with the hyperparameters and seed, make a fit reproducible on any cluster.

    ``max_bins`` is the ``bins`` hyperparameter, raised if needed to give each encoded category its own bin.
    """

    partitions: int
    max_bins: int

    @classmethod
    def of(
        cls,
        examples: DataFrame,
        preprocessor: FeaturePreprocessor,
        size: ForestSize | BoostingSize,
    ) -> Self:
        return cls(
            examples.rdd.getNumPartitions(), max(size.bins, preprocessor.most_codes)
        )


# Spark caps tree depth at 30, which is used here in place of unlimited depth.
FOREST_SIZES = {
    "short": ForestSize(20, 10),
    "full": ForestSize(100, 30),
    "tuned": ForestSize(200, 20),
}
BOOSTING_SIZES = {"short": BoostingSize(20, 5), "full": BoostingSize(200, 10)}


def get_fit_parallelism(examples: DataFrame) -> int:
    """Return the number of concurrent fits needed to saturate the cluster with these examples.

    Each running fit caches its own copy of the examples and scans it once per tree level. Data that spills to
    disk is reread on every scan, which takes longer than the training itself.
    """
    cores = examples.sparkSession.sparkContext.defaultParallelism
    partitions = examples.rdd.getNumPartitions()
    return (
        1
        if partitions >= TARGET_PARTITIONS_PER_CORE * cores
        else cores // partitions + 2
    )


def normalize_importances(importances: dict[str, float]) -> dict[str, float]:
    """Scale feature importances to sum to 1."""
    total = sum(importances.values())
    if not total > 0:
        raise ValueError(
            "the model has no feature importances, as none of its trees has a split"
        )
    return {feature: importance / total for feature, importance in importances.items()}


@dataclass(frozen=True)
class SuccessModel(ABC):
    """Base class for a tree model bundled with its fitted feature preprocessor."""

    # Tree estimators run one job per tree level, so a task needs this many rows to justify its overhead.
    FEWEST_EXAMPLES_PER_TASK: ClassVar[int]

    preparation: FeaturePreprocessor
    size: ForestSize | BoostingSize
    layout: TrainingLayout

    @classmethod
    def examples(
        cls,
        df: DataFrame,
        preprocessor: FeaturePreprocessor,
        keys: list[str],
        row_count: int,
    ) -> DataFrame:
        """Materialize the output of :meth:`laid_out` for reuse across fits."""
        return materialize(cls.laid_out(df, preprocessor, keys, row_count))

    @classmethod
    def laid_out(
        cls,
        df: DataFrame,
        preprocessor: FeaturePreprocessor,
        keys: list[str],
        row_count: int,
    ) -> DataFrame:
        """Convert preprocessed rows to ``keys``, ``features`` and ``label``, partitioned for reproducible training.

        Spark draws bootstrap samples and split candidates per partition, so rows are partitioned and
        sorted by the keys, and the partition count depends only on ``row_count``.
        """
        preferred_partitions = min(
            math.ceil(row_count / cls.FEWEST_EXAMPLES_PER_TASK), USUAL_PARTITIONS
        )
        num_partitions = max(
            preferred_partitions, math.ceil(row_count / MAX_EXAMPLES_PER_TASK)
        )
        label_metadata = {"ml_attr": {"type": "nominal", "num_vals": len(LABELS)}}
        vector_metadata = {"ml_attr": {"num_attrs": len(preprocessor.features)}}
        label = (
            encode_success_label()
            .cast("double")
            .alias("label", metadata=label_metadata)
        )
        vector = array_to_vector(F.array(*preprocessor.features)).alias(
            "features", metadata=vector_metadata
        )
        # Assemble the vector last, because scalar columns take less space in the shuffle and sort.
        scalar_df = df.select(*keys, *preprocessor.features, label)
        return (
            scalar_df.repartition(num_partitions, *keys)
            .sortWithinPartitions(*keys)
            .select(*keys, vector, "label")
        )

    def predict(self, df: DataFrame) -> DataFrame:
        """Add class probabilities, the predicted label and its probability to raw (not preprocessed) rows."""
        require_columns(df, input_columns(self.preparation.features), "prediction")
        features_df = df.withColumn(
            "features", array_to_vector(F.array(*self.preparation.columns()))
        )
        return (
            self._with_probabilities(features_df)
            .select(*df.columns, *PROBABILITIES)
            .withColumns(most_probable_label())
        )

    @abstractmethod
    def _with_probabilities(self, features_df: DataFrame) -> DataFrame:
        """Add the :data:`PROBABILITIES` columns to a DataFrame with a ``features`` vector."""


@dataclass(frozen=True)
class Forest(SuccessModel):
    """A three-class random forest classifier."""

    FEWEST_EXAMPLES_PER_TASK = 12_000
    # Up to this depth, traversing a tree is as fast as caching node ids and needs no extra memory.
    DEEPEST_WALK: ClassVar[int] = 8

    trees: RandomForestClassificationModel

    @classmethod
    def fit(
        cls,
        examples: DataFrame,
        preprocessor: FeaturePreprocessor,
        size: ForestSize,
        seed: int = SEED,
    ) -> Self:
        layout = TrainingLayout.of(examples, preprocessor, size)
        estimator = RandomForestClassifier(
            numTrees=size.trees,
            maxDepth=size.depth,
            maxBins=layout.max_bins,
            minInstancesPerNode=size.min_leaf_rows,
            cacheNodeIds=size.depth > cls.DEEPEST_WALK,
            seed=seed,
        )
        return cls(preprocessor, size, layout, estimator.fit(examples))

    def accuracy(self, examples: DataFrame) -> float:
        """Return the fraction of ``examples`` classified correctly, or 0 if there are none."""
        predictions = self.trees.transform(
            examples, {self.trees.rawPredictionCol: "", self.trees.probabilityCol: ""}
        )
        return predictions.selectExpr(
            "coalesce(avg(int(prediction = label)), 0)"
        ).first()[0]

    def importances(self) -> dict[str, float]:
        return normalize_importances(
            dict(
                zip(
                    self.preparation.features,
                    self.trees.featureImportances.toArray().tolist(),
                )
            )
        )

    def _with_probabilities(self, features_df: DataFrame) -> DataFrame:
        votes_df = self.trees.transform(features_df).withColumn(
            "votes", vector_to_array(F.col("rawPrediction"))
        )
        votes = [F.col("votes")[class_index] for class_index in range(len(LABELS))]
        return votes_df.withColumns(
            {
                name: class_votes / sum(votes)
                for name, class_votes in zip(PROBABILITIES, votes)
            }
        )


@dataclass(frozen=True)
class BoostedTrees(SuccessModel):
    """A three-class gradient-boosted tree classifier using nested dichotomies (Frank and Kramer, 2004).

    Spark's GBTClassifier is binary only. The labels are ordinal, so one ensemble predicts whether a business ranks
    above Not Successful, and a second predicts whether such a business also ranks above Potential. The probabilities
    sum to 1 without normalization, and training costs about half as much as one-vs-rest.
    """

    FEWEST_EXAMPLES_PER_TASK = 30_000
    STEPS: ClassVar[range] = range(len(LABELS) - 1)
    # A checkpoint writes every example's running prediction, so it is only worth the cost once the lineage is long.
    TREES_PER_CHECKPOINT: ClassVar[int] = 25

    ensembles: list[GBTClassificationModel]

    @classmethod
    def fit(
        cls,
        examples: DataFrame,
        preprocessor: FeaturePreprocessor,
        size: BoostingSize,
        seed: int = SEED,
    ) -> Self:
        layout = TrainingLayout.of(examples, preprocessor, size)

        def fit_step(step: int) -> GBTClassificationModel:
            eligible_df = examples.filter(f"label >= {step}")
            # If no label is at or above this step, train on all examples, which are then all negative.
            train_df = examples if eligible_df.isEmpty() else eligible_df
            estimator = GBTClassifier(
                maxIter=size.rounds,
                maxDepth=size.depth,
                maxBins=layout.max_bins,
                seed=seed,
            )
            estimator.setCheckpointInterval(cls.TREES_PER_CHECKPOINT)
            return estimator.fit(
                train_df.selectExpr("features", f"double(label > {step}) AS label")
            )

        fit_tasks = [partial(fit_step, step) for step in cls.STEPS]
        return cls(
            preprocessor,
            size,
            layout,
            run_concurrently(
                examples.sparkSession, fit_tasks, get_fit_parallelism(examples)
            ),
        )

    def save(self, store: Store, name: str = SAVED_MODEL, **metadata: Any) -> None:
        """Commit the ensembles, hyperparameters, layout and fitted preprocessor as one version."""

        def write_ensembles(version_dir: str) -> None:
            save_tasks = [
                partial(model.save, path)
                for model, path in zip(self.ensembles, self._folders(version_dir))
            ]
            run_concurrently(store.spark, save_tasks)

        model_metadata = {
            "size": asdict(self.size),
            "layout": asdict(self.layout),
            "preparation": self.preparation.to_json(),
        }
        store.publish(name, write_ensembles, **model_metadata, **metadata)

    @staticmethod
    def saved_size(store: Store, name: str = SAVED_MODEL) -> BoostingSize | None:
        metadata = store.notes(name)
        return BoostingSize(**metadata["size"]) if metadata else None

    @classmethod
    def load(cls, store: Store, name: str = SAVED_MODEL) -> Self:
        version_dir, metadata = store.current(name)
        load_tasks = [
            partial(GBTClassificationModel.load, path)
            for path in cls._folders(version_dir)
        ]
        ensembles = run_concurrently(store.spark, load_tasks)
        preprocessor = FeaturePreprocessor.from_json(metadata["preparation"])
        return cls(
            preprocessor,
            BoostingSize(**metadata["size"]),
            TrainingLayout(**metadata["layout"]),
            ensembles,
        )

    @classmethod
    def load_importances(
        cls, store: Store, name: str = SAVED_MODEL
    ) -> dict[str, float]:
        """Return each feature's share of the total impurity reduction across all trees of a saved model.

        Gains are summed from the saved nodes because Spark only reports importances normalized per ensemble.
        Combining those would weight both ensembles equally, even if one explains very little.
        """
        version_dir, metadata = store.current(name)
        nodes = store.spark.read.schema(TREE_NODE_SCHEMA).parquet(
            *(f"{path}/data" for path in cls._folders(version_dir))
        )
        splits = nodes.select("nodeData.*").filter("leftChild >= 0")
        gains = dict(
            splits.groupBy("split.featureIndex")
            .agg(F.expr("sum(gain * rawCount)"))
            .collect()
        )
        features = metadata["preparation"]["features"]
        return normalize_importances(
            {feature: gains.get(index, 0.0) for index, feature in enumerate(features)}
        )

    @classmethod
    def _folders(cls, version_dir: str) -> list[str]:
        return [f"{version_dir}/step-{step}" for step in cls.STEPS]

    def _with_probabilities(self, features_df: DataFrame) -> DataFrame:
        df = features_df
        prob_at_least = F.lit(1.0)
        class_probs = []
        for step, model in enumerate(self.ensembles):
            prob_above_col = f"beyond_label_{step}"
            # Disabling these two output columns lets Spark compute probabilities without an intermediate vector.
            predictions = model.transform(
                df, {model.rawPredictionCol: "", model.predictionCol: ""}
            )
            df = predictions.select(
                *df.columns,
                vector_to_array(F.col("probability"))[1].alias(prob_above_col),
            )
            class_probs.append(prob_at_least * (1 - F.col(prob_above_col)))
            prob_at_least *= F.col(prob_above_col)
        return df.withColumns(dict(zip(PROBABILITIES, [*class_probs, prob_at_least])))
