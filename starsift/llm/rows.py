"""Helpers for joining results back to input rows with arbitrary ids and extra columns."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ROW_KEY_COLUMNS = ["id", "print"]
# Replaces null ids, so they sort last.
NULL_ID_SENTINEL = (1 << 63) - 1


def row_key(id_col: str, text_col: str) -> list[Column]:
    """Build a composite (id, fingerprint) document key that handles null and duplicate ids.

    Only rows with the same id and the same text share a key.
    """
    return [
        F.coalesce(F.col(id_col).cast("long"), F.lit(NULL_ID_SENTINEL)).alias("id"),
        F.xxhash64(id_col, text_col).alias("print"),
    ]


def encode_utf8(text: Column | str) -> Column:
    """Encode text as UTF-8 bytes, treating null as an empty string."""
    return F.coalesce(text, F.lit("")).cast("binary")


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating and reading ``value`` once however often it is used.

    A lambda that references a binary column directly copies it on every call.
    """
    return F.transform(F.array(value), body)[0]


def unique_column_name(df: DataFrame) -> str:
    """Return a temporary column name that does not collide with any column of ``df``."""
    name = "_found"
    existing_names = {column.lower() for column in df.columns}
    while name in existing_names:
        name += "_"
    return name


def left_join_as_struct(
    df: DataFrame, join_keys: Sequence[Column], lookup: DataFrame
) -> tuple[DataFrame, str]:
    """Left join ``lookup`` as one struct column, matching ``join_keys`` to its leading columns.

    The join is null-safe; unmatched rows get null. Returns the result and the new column's name.
    """
    struct_col = unique_column_name(df)
    key_pairs = zip(join_keys, lookup.columns, strict=False)
    conditions = [key.eqNullSafe(F.col(struct_col)[field]) for key, field in key_pairs]
    return (
        df.join(lookup.select(F.struct("*").alias(struct_col)), conditions, "left"),
        struct_col,
    )


def expand_struct(df: DataFrame, struct: Column) -> DataFrame:
    """Evaluate a struct once and add its fields as columns, replacing any with the same name."""
    struct_col = unique_column_name(df)
    df = df.withColumn(struct_col, struct)
    fields = df.schema[struct_col].dataType.names
    return df.withColumns({field: F.col(struct_col)[field] for field in fields}).drop(
        struct_col
    )
