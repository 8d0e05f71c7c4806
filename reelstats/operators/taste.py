"""Matrix factorisation: a taste vector for every user and film.

The mean and the film and user effects are fitted first; alternating least
squares then explains what they leave by the inner product of two vectors.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml.recommendation import ALS
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelstats.operators.effects import EffectModel, fit_effects
from reelstats.operators.util import rank_over_ranges
from reelstats.session import Workspace

KEYS = ["movie_id", "user_id"]
VECTOR_LENGTH = 8
#: Pulls vectors towards zero, in proportion to their number of ratings.
PENALTY = 0.3
ROUNDS = 10


@dataclass
class TasteModel:
    """Effects, and (id, vector) tables of films and users."""

    effects: EffectModel
    films: DataFrame
    users: DataFrame

    @classmethod
    def load(cls, spark: SparkSession, workspace: Workspace) -> TasteModel:
        """The model that ``fit_taste`` wrote to ``workspace``."""
        return cls(EffectModel.load(spark, workspace.child("effects"), KEYS), workspace.read("films"), workspace.read("users"))

    def predict(self, df: DataFrame) -> DataFrame:
        """Add ``prediction``; a film or user without a vector goes by the effects, one without an effect by the mean."""
        out = self.effects.predict(df, unseen="zero").drop("unseen")
        out = out.join(self.films.withColumnRenamed("vector", "__film"), "movie_id", "left")
        out = out.join(self.users.withColumnRenamed("vector", "__user"), "user_id", "left")
        product = F.aggregate(F.zip_with("__film", "__user", lambda x, y: x * y), F.lit(0.0), lambda total, x: total + x)
        return out.withColumn("prediction", F.col("prediction") + F.coalesce(product, F.lit(0.0))).drop("__film", "__user")


def _numbered(rows: DataFrame, key: str, workspace: Workspace) -> DataFrame:
    """(key, number): the factorisation needs ids of 32 bits."""
    numbered = rank_over_ranges(rows.select(key).distinct(), [F.asc(key)], workspace.child(key), "number")
    return workspace.write(numbered.select(key, F.col("number").cast("int")), f"{key}-numbers")


def fit_taste(train: DataFrame, workspace: Workspace, length: int = VECTOR_LENGTH, penalty: float = PENALTY, seed: int = 1) -> TasteModel:
    """Fit on ``train`` (user_id, movie_id, rating; repeated ratings all count), write the model and return it as read back."""
    effects = fit_effects(train, KEYS, workspace.child("fit"))
    effects.save(workspace.child("effects"))
    films, users = (_numbered(train, key, workspace) for key in KEYS)
    rest = effects.predict(train.select("user_id", "movie_id", "rating")).join(films.withColumnRenamed("number", "film"), "movie_id")
    rest = rest.join(users.withColumnRenamed("number", "user"), "user_id").select("user", "film", (F.col("rating") - F.col("prediction")).cast("float").alias("rest"))
    als = ALS(rank=length, regParam=penalty, maxIter=ROUNDS, seed=seed, userCol="user", itemCol="film", ratingCol="rest")
    fitted = als.fit(workspace.write(rest, "residuals"))
    for name, key, numbers, vectors in (("films", "movie_id", films, fitted.itemFactors), ("users", "user_id", users, fitted.userFactors)):
        vector = F.col("features").cast("array<double>").alias("vector")
        workspace.write(numbers.join(vectors, numbers["number"] == vectors["id"]).select(key, vector), name)
    return TasteModel.load(train.sparkSession, workspace)
