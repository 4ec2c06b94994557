"""Schemas and JSON Lines readers and writers for the review and business exports."""

from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starsift.scratch import ScratchSpace
from starsift.sources.files import safe_overwrite_writer
from starsift.sources.lines import read_lines
from starsift.sources.records import (
    DATED_STRING,
    INVALID,
    MISSING,
    NULL,
    NUMBER,
    STRING,
    Field,
    describe_faults,
    is_valid_record,
    parse_lines,
)
from starsift.workspace import spread

_ANY_FAULT = (MISSING, NULL, INVALID)

REVIEW_ID = Field("review_id", STRING, tolerates=_ANY_FAULT)
USER_ID = Field("user_id", STRING, tolerates=(NULL,))
BUSINESS_ID = Field("business_id", STRING)
STARS = Field("stars", NUMBER)
DATE = Field("date", DATED_STRING)
TEXT = Field("text", STRING)
NAME = Field("name", STRING, tolerates=_ANY_FAULT)
CITY = Field("city", STRING, tolerates=_ANY_FAULT)
CATEGORIES = Field("categories", STRING, tolerates=(MISSING, NULL))

REVIEW_FIELDS = (REVIEW_ID, USER_ID, BUSINESS_ID, STARS, DATE, TEXT)
BUSINESS_FIELDS = (BUSINESS_ID, NAME, CITY, CATEGORIES)

QUARANTINE_SCHEMA = "line_id bigint, line string, faults string"


class ValidatedLines(NamedTuple):
    """An export's valid typed records and the raw lines that failed validation."""

    good: DataFrame
    bad: DataFrame


def parse_valid_records(
    lines: DataFrame, fields: Sequence[Field], strict: bool = False
) -> DataFrame:
    """Parse ``lines`` and return ``line_id`` and the typed ``fields`` of each valid record."""
    valid_df = parse_lines(spread(lines), fields).filter(
        is_valid_record(fields, strict)
    )
    return valid_df.select("line_id", *(field.name for field in fields))


@contextmanager
def sifted_lines(
    lines: DataFrame, fields: Sequence[Field], strict: bool = False
) -> Iterator[ValidatedLines]:
    """Parse once and yield the valid records and rejected lines, readable only within the block.

    Both are materialized in shared storage on entry, so a strict-mode failure occurs before any
    output is modified and executors need not cache them. Rejected lines are preserved verbatim
    and follow ``QUARANTINE_SCHEMA``; reading them prunes the columns of the valid records.
    """
    field_names = [field.name for field in fields]
    rejection = F.struct("line", describe_faults(fields).alias("faults"))
    rejected = F.when(~is_valid_record(fields, strict), rejection).alias("rejected")
    with ScratchSpace(lines.sparkSession, "parsed-lines") as scratch:
        validated_df = parse_lines(spread(lines), fields).select(
            "line_id", *field_names, rejected
        )
        saved_df = scratch.save(validated_df).rows
        yield ValidatedLines(
            saved_df.filter(F.isnull("rejected")).select("line_id", *field_names),
            saved_df.filter(F.isnotnull("rejected"))
            .select("line_id", "rejected.*")
            .hint("rebalance"),
        )


def read_reviews(
    spark: SparkSession,
    path: str,
    fields: Sequence[Field] = REVIEW_FIELDS,
    strict: bool = True,
) -> DataFrame:
    """Read a review export. Fail on invalid lines if ``strict``, otherwise skip them."""
    return parse_valid_records(read_lines(spark, path), fields, strict)


def read_businesses(
    spark: SparkSession,
    path: str,
    fields: Sequence[Field] = BUSINESS_FIELDS,
    strict: bool = True,
) -> DataFrame:
    """Read a business export. Fail on invalid lines if ``strict``, otherwise skip them."""
    return parse_valid_records(read_lines(spark, path), fields, strict)


def write_json_lines(df: DataFrame, folder: str) -> DataFrame:
    """Overwrite ``folder`` with ``df`` as JSON Lines and return a DataFrame that reads the output.

    Nulls are written explicitly because the readers distinguish missing fields from null ones.
    """
    safe_overwrite_writer(df, folder).json(folder, ignoreNullFields=False)
    return df.sparkSession.read.json(folder, schema=df.schema, mode="FAILFAST")
