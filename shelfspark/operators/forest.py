"""A regression forest that is trained, saved and applied in groups of trees.

The first levels of every tree are split over all rows at once, which divides them into regions. Then the rows go to tasks by
tree and region, and each region's part of the tree is grown where its rows are. So the many small nodes further down need no
sums over all tasks, and the work grows with the rows. The driver never holds more than two groups, and a tree has at most
2 ** depth leaves, so neither more trees nor more rows need a larger driver. The trees' predictions are averaged.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from concurrent.futures import ThreadPoolExecutor
from dataclasses import asdict, dataclass

import numpy as np
import pandas as pd
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import RandomForestRegressionModel, RandomForestRegressor
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfspark.operators.subtrees import Subtrees, grow
from shelfspark.session import cut_lineage

#: Training waits for many short jobs, so groups are trained side by side, and small tables are not split over tasks.
AT_ONCE, ROWS_PER_TASK = 2, 20_000

#: Levels that are split over all rows. They are more if a region would still have too many rows for one task.
FIRST_LEVELS, MOST_ROWS = 5, 200_000

SUBTREE = "tree int, region int, feature array<int>, cut array<double>, left array<int>, value array<double>, gains array<double>"


@dataclass(frozen=True)
class Forest:
    """A trained forest of ``trees`` under ``path``, in ``groups``, with the share of each feature in its splits."""

    path: str
    trees: int
    groups: int
    features: list[str]
    importance: list[float]

    def predict(self, rows: DataFrame, prediction: str = "prediction") -> DataFrame:
        """Add the mean prediction of all trees."""
        spark = rows.sparkSession
        assembled = VectorAssembler(inputCols=self.features, outputCol="_features").transform(rows)
        found, least, greatest = assembled.withColumn("_sum", F.lit(0.0)), math.inf, -math.inf
        for group in range(self.groups):
            first = RandomForestRegressionModel.load(f"{_group_path(self.path, group)}/first")
            first.setFeaturesCol("_features").setLeafCol("_regions").setPredictionCol("_part")
            rest = Subtrees(spark.read.schema(SUBTREE).parquet(f"{_group_path(self.path, group)}/rest").toArrow())
            least, greatest = min(least, float(rest.value.min())), max(greatest, float(rest.value.max()))
            sums = _summer(spark.sparkContext.broadcast(rest))(vector_to_array("_features", "float32"), vector_to_array("_regions"))
            found = cut_lineage(first.transform(found).withColumn("_sum", F.col("_sum") + sums).drop("_part", "_regions"))
        # Rounding must not take a mean out of the range of what single trees predict.
        mean = F.greatest(F.lit(least), F.least(F.lit(greatest), F.col("_sum") / self.trees))
        return found.withColumn(prediction, mean).drop("_features", "_sum")


def _group_path(path: str, group: int) -> str:
    return f"{path}/group={group}"


def _summer(sent) -> Callable:
    @F.pandas_udf("double")
    def sums(features: pd.Series, regions: pd.Series) -> pd.Series:
        if features.empty:
            return pd.Series([], dtype="float64")
        return pd.Series(sent.value.sums(np.stack(features), np.stack(regions).astype("int64")))

    return sums


def _packer(wanted: np.ndarray) -> Callable[[Iterator[pd.DataFrame]], Iterator[pd.DataFrame]]:
    """Puts the rows of a batch together by tree and region, for the regions that are ``wanted``."""

    def pack(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            if batch.empty:
                continue
            x, y, regions = np.stack(batch["x"]), batch["y"].to_numpy(), np.stack(batch["regions"]).astype("int64")
            packed = []
            for tree, region in enumerate(regions.T):
                order = np.argsort(region, kind="stable")
                for rows in np.split(order, np.flatnonzero(np.diff(region[order])) + 1):
                    if wanted[tree, region[rows[0]]]:
                        packed.append((tree, region[rows[0]], x[rows].tobytes(), y[rows].tobytes()))
            yield pd.DataFrame(packed, columns=["tree", "region", "x", "y"])

    return pack


def _grower(levels: int, considered: int, seed: int) -> Callable[[tuple, pd.DataFrame], pd.DataFrame]:
    def grow_region(key: tuple, packed: pd.DataFrame) -> pd.DataFrame:
        # Sums of doubles depend on their order, and batches arrive in any.
        packed = packed.sort_values(["x", "y"])
        y = np.frombuffer(b"".join(packed["y"]), "float64")
        x = np.frombuffer(b"".join(packed["x"]), "float32").reshape(len(y), -1)
        found = grow(x, y, levels, considered, np.random.default_rng([seed, *map(int, key)]))
        return pd.DataFrame([{"tree": key[0], "region": key[1], **asdict(found)}])

    return grow_region


def train_forest(
    train: DataFrame, features: list[str], path: str, target: str = "target", trees: int = 250, per_group: int = 25,
    seed: int = 42, max_depth: int = 15, feature_share: str = "0.75", first_levels: int = FIRST_LEVELS, most_rows: int = MOST_ROWS,
) -> Forest:
    """Train ``trees`` trees, ``per_group`` at a time, and save each group under ``path``; refuses an empty table.

    Trees see every row: demand has a few books far above the rest (one book can carry a large share of all loans), and a
    tree whose sample misses such a book caps its prediction far below the book's demand. The trees still differ because each
    split considers a random three quarters of the features.
    """
    parts = 1 + train.count() // ROWS_PER_TASK
    rows = VectorAssembler(inputCols=features, outputCol="features").transform(train).select("features", F.col(target).alias("y"))
    rows = cut_lineage(rows.coalesce(parts))
    if rows.isEmpty():
        raise ValueError("the training table is empty")
    tasks = parts + rows.sparkSession.sparkContext.defaultParallelism
    considered = math.ceil(float(feature_share) * len(features))
    errors = F.var_pop("y") * F.count("y")
    all_errors = rows.agg(errors).first()[0]

    def split_first(group: int, count: int) -> tuple[RandomForestRegressionModel, DataFrame, pd.DataFrame, int]:
        """The first levels of a group's trees, the rows with their regions, and the size and errors of each region."""
        levels = min(first_levels, max_depth)
        while True:
            learner = RandomForestRegressor(
                numTrees=count, seed=seed + group, featureSubsetStrategy=feature_share, labelCol="y", leafCol="regions",
                maxDepth=levels, maxBins=64, bootstrap=False,
            )
            model = learner.fit(rows)
            placed = model.transform(rows).select(
                vector_to_array("features", "float32").alias("x"), "y", vector_to_array("regions").alias("regions")
            )
            sizes = placed.select("y", F.posexplode("regions").alias("tree", "region")).groupBy("tree", F.col("region").cast("int").alias("region"))
            found = sizes.agg(
                F.count("y").alias("n"), F.greatest(F.min("y"), F.least(F.max("y"), F.avg("y"))).alias("mean"), errors.alias("errors"),
                (F.min("y") < F.max("y")).alias("mixed"),
            ).toPandas()
            found["mixed"] &= levels < max_depth
            if not (found["mixed"] & (found["n"] > most_rows)).any():
                return model, placed, found, max_depth - levels
            levels = min(levels + 2, max_depth)

    def train_group(group: int) -> np.ndarray:
        count = min(per_group, trees - group * per_group)
        model, placed, regions, levels = split_first(group, count)
        model.write().overwrite().save(f"{_group_path(path, group)}/first")
        wanted = np.zeros((count, regions["region"].max() + 1), bool)
        wanted[regions["tree"], regions["region"]] = regions["mixed"]
        packed = placed.mapInPandas(_packer(wanted), "tree int, region int, x binary, y binary").repartition(tasks, "tree", "region")
        grown = packed.groupBy("tree", "region").applyInPandas(_grower(levels, considered, seed + group), SUBTREE)
        # Regions that need no more splits are leaves.
        done = regions[~regions["mixed"]]
        leaves = [(int(r.tree), int(r.region), [-1], [0.0], [0], [float(r.mean)], [0.0] * len(features)) for r in done.itertuples()]
        grown = grown.unionByName(rows.sparkSession.createDataFrame(leaves, SUBTREE))
        grown.write.mode("overwrite").parquet(f"{_group_path(path, group)}/rest")

        # The share of each feature in what the splits of a tree take from its errors.
        saved = rows.sparkSession.read.schema(SUBTREE).parquet(f"{_group_path(path, group)}/rest")
        below = saved.groupBy("tree").agg(*(F.sum(F.col("gains")[f]) for f in range(len(features)))).orderBy("tree").collect()
        left = regions.groupby("tree")["errors"].sum().sort_index()
        gains = np.array([
            tree.featureImportances.toArray() * max(all_errors - left[at], 0.0) + np.array(below[at][1:]) for at, tree in enumerate(model.trees)
        ])
        return (gains / np.maximum(gains.sum(axis=1, keepdims=True), 1e-300)).sum(axis=0)

    groups = -(-trees // per_group)
    with ThreadPoolExecutor(AT_ONCE) as pool:
        shares = sum(pool.map(train_group, range(groups))) / trees
    return Forest(path, trees, groups, list(features), [float(share) for share in shares])
