"""Column expressions for parsing a business's comma-separated ``categories`` string."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from starsift.functions.text import strip


def has_categories(categories: Column) -> Column:
    """Check that ``categories`` is neither null nor empty. Whitespace-only strings pass."""
    return categories.isNotNull() & (categories != "")


def split_categories(categories: Column) -> Column:
    """Split on commas and trim each element, preserving order, case, duplicates and empty strings.

    ``"A,"`` returns ``["A", ""]`` and ``" "`` returns ``[""]``; null and ``""`` return ``[]``.
    """
    trimmed = F.transform(F.split(categories, ","), strip)
    return F.when(has_categories(categories), trimmed).otherwise(F.array())
