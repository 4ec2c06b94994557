"""Partitioning rules that map string keys to partition IDs deterministically across machines."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from starsift.arguments import require_at_least, require_one_of

PARTITION_RULES = ("first_char", "first_last")


def is_valid_partition_key(key: Column) -> Column:
    """Check that ``key`` is neither null nor empty."""
    return key.isNotNull() & (key != "")


def get_partition_id(key: Column, rule: str, num_partitions: int) -> Column:
    """Return the partition ID for ``key``, or null if the key is null or empty.

    Given the code points ``f`` and ``l`` of the key's first and last characters, ``first_char``
    uses ``f`` and ``first_last`` uses ``31 * f + l``, both modulo ``num_partitions``.
    """
    require_one_of(PARTITION_RULES, rule=rule)
    require_at_least(1, num_partitions=num_partitions)
    key_hash = F.ascii(key)
    if rule == "first_last":
        key_hash = 31 * key_hash + F.ascii(F.substring(key, -1, 1))
    return F.when(is_valid_partition_key(key), key_hash % num_partitions)
