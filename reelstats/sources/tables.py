"""Readers for the service's Parquet tables, one folder holding one file per table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

RATINGS = "ratings"
MOVIES = "movies"
RATING_LINES = "rating_lines"
MOVIE_LINES = "movie_lines"
ARCHIVES = "archives"


def table_path(base_dir: str, name: str) -> str:
    return f"{base_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(base_dir, name))


def read_ratings(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rating history: rating_id, user_id, movie_id, rating, rated_at, loaded_at."""
    return read_table(spark, base_dir, RATINGS)


def read_movies(spark: SparkSession, base_dir: str) -> DataFrame:
    """Film catalogue: movie_id, title, genres."""
    return read_table(spark, base_dir, MOVIES)
