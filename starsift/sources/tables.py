"""Parquet tables in a data directory, each stored as ``<name>.parquet`` (a file or directory)."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from starsift.sources.lines import read_lines, read_stopwords, stopword_entries
from starsift.workspace import spread

REVIEWS_SCHEMA = (
    "review_id string, user_id string, business_id string, stars double, date string, "
    "text string, received_at timestamp_ntz"
)
BUSINESSES_SCHEMA = "business_id string, name string, city string, categories string"


@dataclass(frozen=True)
class Tables:
    """Lazy scans with explicit schemas, so opening a table does not trigger a Spark job."""

    spark: SparkSession
    folder: str

    def path(self, name: str) -> str:
        return f"{str(self.folder).rstrip('/')}/{name}.parquet"

    @property
    def reviews(self) -> DataFrame:
        """One row per review event; edits and redeliveries share a ``review_id``."""
        return self.spark.read.schema(REVIEWS_SCHEMA).parquet(self.path("reviews"))

    @property
    def review_texts(self) -> DataFrame:
        """The reviews, repartitioned if needed to run expensive text processing on all cores."""
        return spread(self.reviews)

    @property
    def businesses(self) -> DataFrame:
        """One row per business listing; a business may be listed more than once."""
        return self.spark.read.schema(BUSINESSES_SCHEMA).parquet(
            self.path("businesses")
        )

    @property
    def business_lines(self) -> DataFrame:
        """The raw lines of a business export."""
        return read_lines(self.spark, self.path("business_lines"))

    @property
    def stopwords(self) -> DataFrame:
        """The distinct entries of the stopword list."""
        return read_stopwords(self.spark, self.path("stopword_lines"))

    @property
    def stopword_entries(self) -> DataFrame:
        """One ``word`` per line of the stopword list."""
        return stopword_entries(read_lines(self.spark, self.path("stopword_lines")))
