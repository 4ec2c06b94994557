"""Streaming review ingestion: parse incoming files and deduplicate redelivered reviews."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starsift.functions.dates import extract_year_prefix
from starsift.sources.batch_table import BatchTable
from starsift.sources.exports import (
    BUSINESS_ID,
    DATE,
    QUARANTINE_SCHEMA,
    STARS,
    TEXT,
    USER_ID,
    sifted_lines,
)
from starsift.streaming.job import StreamJob
from starsift.streaming.thinning import limit_per_key_in_batch

_CONTENT_FIELDS = (USER_ID, BUSINESS_ID, STARS, DATE, TEXT)
_CONTENT_SCHEMA = (
    "user_id string, business_id string, stars double, date string, text string"
)


class ReviewIngest(StreamJob):
    """Appends valid lines from a stream to ``reviews`` and invalid lines to ``quarantine``."""

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(folder)
        self.reviews = BatchTable(spark, f"{folder}/reviews", _CONTENT_SCHEMA)
        self.quarantine = BatchTable(spark, f"{folder}/quarantine", QUARANTINE_SCHEMA)

    def store(self, batch_id: int, batch_df: DataFrame) -> bool:
        with sifted_lines(batch_df, _CONTENT_FIELDS) as (valid_df, invalid_df):
            self.reviews.apply(batch_id, valid_df.drop("line_id"))
            return self.quarantine.apply(batch_id, invalid_df)

    def result(self) -> DataFrame:
        """Return line counts and star totals per year, plus the ``rejected`` line count."""
        valid_df = self.reviews.read().select(
            extract_year_prefix("date").alias("period"), "stars"
        )
        invalid_df = self.quarantine.read().select(F.lit("rejected").alias("period"))
        return (
            valid_df.unionByName(invalid_df, allowMissingColumns=True)
            .groupBy("period")
            .agg(F.count("*").alias("n_lines"), F.sum("stars").alias("stars_sum"))
        )


class RedeliveryFilter(StreamJob):
    """Appends each version of a review once, no matter how late its duplicates arrive.

    The state store holds a 32-byte digest per version rather than the full review.
    """

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(folder)
        schema = f"review_id string, {_CONTENT_SCHEMA}"
        self.versions = BatchTable(spark, f"{folder}/versions", schema)

    def transform(self, stream_df: DataFrame) -> DataFrame:
        versions_df = stream_df.select(
            "review_id", *(field.name for field in _CONTENT_FIELDS)
        )
        # Add zero to normalize -0.0 to 0.0; they compare equal but serialize differently.
        row_json = F.to_json(F.struct("*").withField("stars", F.col("stars") + 0.0))
        hashed_df = versions_df.withColumn("digest", F.unhex(F.sha2(row_json, 256)))
        return (
            limit_per_key_in_batch(hashed_df, "digest")
            .dropDuplicates(["digest"])
            .drop("digest")
        )

    def store(self, batch_id: int, batch_df: DataFrame) -> bool:
        return self.versions.apply(batch_id, batch_df)

    def result(self) -> DataFrame:
        return self.versions.read()
