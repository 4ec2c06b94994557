"""Streaming jobs that refresh the review profile and category ranking on every micro-batch."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starsift.functions.text import words
from starsift.operators.categories import category_average, rank_categories
from starsift.operators.profile import (
    DISTINCT_USERS,
    explode_profile_items,
    summarize_aggregates,
)
from starsift.operators.reviews import sum_star_totals
from starsift.sources.batch_table import BatchTable
from starsift.streaming.job import StreamJob
from starsift.streaming.thinning import limit_per_key_in_batch
from starsift.workspace import shared_scan


class LiveProfile(StreamJob):
    """Incrementally updates the review profile.

    Spark keeps per-user and per-word counts in state and emits those changed by each batch. Counts
    only increase, so the new top items must be among the changed items or the previous top items.
    The cost of a refresh therefore depends on the batch size, not the length of the history.
    """

    output_mode = "update"

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        stopwords: DataFrame,
        year: int,
        m: int,
        n: int,
    ):
        super().__init__(folder)
        schema = "section string, rank int, item string, amount bigint"
        self.profile = BatchTable(spark, f"{folder}/profile", schema)
        self._stopwords = stopwords
        self._year, self._m, self._n = year, m, n

    def transform(self, stream_df: DataFrame) -> DataFrame:
        items_df = explode_profile_items(
            stream_df, self._year, words("text"), usable=F.lit(True)
        )
        # Stateful deduplication emits each user once, adding one to the distinct user count.
        new_users_df = limit_per_key_in_batch(
            stream_df.select("user_id"), "user_id"
        ).dropDuplicates()
        return (
            items_df.select("section", "item")
            .union(new_users_df.select(F.lit(DISTINCT_USERS), F.lit(None)))
            .groupBy("section", "item")
            .agg(F.count("*").alias("amount"))
        )

    def store(self, batch_id: int, batch_df: DataFrame) -> bool:
        counts_df = (
            batch_df.unionByName(self.profile.read().drop("rank"))
            .groupBy("section", "item")
            .agg(F.max("amount").alias("amount"))
            .withColumn(
                "n_users", F.when(F.col("section") == DISTINCT_USERS, F.col("amount"))
            )
        )
        with shared_scan(counts_df) as cached_df:
            profile_df = summarize_aggregates(
                cached_df, self._stopwords, self._m, self._n
            )
            return self.profile.replace(batch_id, profile_df)

    def result(self) -> DataFrame:
        return self.profile.read()


class LiveCategoryRanking(StreamJob):
    """Incrementally updates the category ranking by adding each batch to the stored totals."""

    def __init__(self, spark: SparkSession, folder: str, businesses: DataFrame):
        super().__init__(folder)
        schema = "category string, stars_sum double, n_reviews bigint, avg_stars double, rank int"
        self.ranking = BatchTable(spark, f"{folder}/ranking", schema)
        self._businesses = businesses

    def store(self, batch_id: int, batch_df: DataFrame) -> bool:
        batch_totals_df = category_average(batch_df, self._businesses)
        totals_df = sum_star_totals(
            self.ranking.read().drop("rank").unionByName(batch_totals_df), "category"
        )
        return self.ranking.replace(batch_id, rank_categories(totals_df))

    def result(self) -> DataFrame:
        return self.ranking.read()
