"""A Parquet table with exactly-once batch commits that stays readable if a writer fails."""

import json
from bisect import bisect_left
from collections.abc import Callable, Iterable
from itertools import count, groupby
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from starsift.arguments import require_at_least
from starsift.sources.buckets import read_buckets, write_buckets
from starsift.sources.files import Files

Merge = Callable[[DataFrame], DataFrame]

# Tiered compaction fan-in for appends: this many parts are compacted into one of the next tier.
FOLDED_PARTS = 16


class _Commit(NamedTuple):
    """A table snapshot: the committed batch IDs and the active parts.

    ``n_buckets`` is the bucket count shared by all active parts, or 0 if there is none.
    """

    number: int
    batches: list[int]
    parts: list[int]
    n_buckets: int = 0


class BatchTable:
    """A table made of immutable Parquet parts, with one small commit file per batch.

    Each batch is first written as a new part. Its commit file, which lists the active parts, is
    published last. Readers see the previous snapshot until the commit, after which retries of
    the same ``batch_id`` are ignored. Concurrent writers are not supported.

    ``merge`` reduces rows with the same key to one, for example by summing counts or keeping
    the latest version. Its result must not depend on how rows are split into batches.
    Up to ``max_parts`` parts are merged on read, so that a small batch does not rewrite a large
    table; the next batch is compacted with them into one part. Without ``merge``, batches are
    appended, and tiered compaction keeps the part count logarithmic in the number of batches.

    If ``key``, the grouping key of ``merge``, is set, each part stores its shuffle partitions as
    buckets, so reads can merge per bucket without another shuffle. The bucket count equals the
    session's shuffle partition count. Reads fall back to a shuffle until the next rewrite if a
    writer uses a different partition count, or if the reader uses a higher one.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        schema: str,
        merge: Merge | None = None,
        max_parts: int = 1,
        key: str | None = None,
    ):
        require_at_least(1, max_parts=max_parts)
        self._spark = spark
        self._files = Files(spark)
        self._folder = folder
        self._schema = schema
        self._merge = merge
        self._max_parts = max_parts
        self._key = key

    def read(self) -> DataFrame:
        """Read the latest committed snapshot, or an empty DataFrame if there are no commits."""
        commit = self._last_commit()
        if not self._merge or len(commit.parts) <= 1:
            return self._scan(commit.parts)
        if self._key and commit.n_buckets >= _shuffle_partitions(self._spark):
            return self._merge(self._scan_buckets(commit))
        return self._merge(self._scan(commit.parts))

    def apply(self, batch_id: int, rows: DataFrame) -> bool:
        """Merge or append ``rows``. Skip the batch and return False if it is already committed."""
        last_commit = self._last_commit()
        retained_parts, n_buckets = last_commit.parts, 0
        if self._merge:
            if len(retained_parts) >= self._max_parts:
                rows = rows.unionByName(self._scan(retained_parts))
                retained_parts = []
            rows = self._merge(rows)
            n_buckets = self._buckets_for(last_commit, retained_parts)
        elif n_to_compact := _num_parts_to_compact(last_commit.number + 1):
            rows = rows.unionByName(self._scan(retained_parts[-n_to_compact:]))
            retained_parts = retained_parts[:-n_to_compact]
        return self._commit(last_commit, batch_id, retained_parts, rows, n_buckets)

    def replace(self, batch_id: int, rows: DataFrame) -> bool:
        """Overwrite the table with ``rows``. Return False if the batch is already committed."""
        return self._commit(self._last_commit(), batch_id, [], rows)

    def batch_ids(self) -> list[int]:
        """Return the committed batch IDs in ascending order."""
        return self._last_commit().batches

    def unused_parts(self) -> list[str]:
        """Return the paths of superseded or orphaned parts for a retention job to delete."""
        active_parts = set(self._last_commit().parts)
        stored_parts = sorted(map(int, self._files.sizes(f"{self._folder}/parts")))
        latest_part = max(active_parts, default=0)
        return [
            self._part_path(part)
            for part in stored_parts
            if part < latest_part and part not in active_parts
        ]

    def _buckets_for(self, last_commit: _Commit, retained_parts: list[int]) -> int:
        """Return the bucket count for a new part, or 0 if reads could not use its buckets."""
        if not self._key or self._max_parts == 1:
            return 0
        n_buckets = _shuffle_partitions(self._spark)
        return (
            n_buckets if not retained_parts or last_commit.n_buckets == n_buckets else 0
        )

    def _commit(
        self,
        last_commit: _Commit,
        batch_id: int,
        retained_parts: list[int],
        rows: DataFrame,
        n_buckets: int = 0,
    ) -> bool:
        if batch_id in last_commit.batches:
            return False
        candidate_ids = count(max(last_commit.parts, default=0) + 1)
        part = next(
            n for n in candidate_ids if not self._files.exists(self._part_path(n))
        )
        state = {
            "batches": _encode_ranges([*last_commit.batches, batch_id]),
            "parts": _encode_ranges([*retained_parts, part]),
        }
        if n_buckets:
            write_buckets(rows, self._part_path(part), self._key, n_buckets)
            state["buckets"] = n_buckets
        else:
            rows.write.parquet(self._part_path(part))
        self._files.write_text(
            self._commit_path(last_commit.number + 1), json.dumps(state)
        )
        return True

    def _last_commit(self) -> _Commit:
        """Find the latest commit by binary search; consecutive numbering avoids a full listing."""

        def is_missing(number: int) -> bool:
            return not self._files.exists(self._commit_path(number))

        upper_bound = next(2**power for power in count() if is_missing(2**power))
        number = bisect_left(range(1, upper_bound), True, key=is_missing)
        if not number:
            return _Commit(0, [], [])
        state = json.loads(self._files.read_text(self._commit_path(number)))
        batches = _decode_ranges(state["batches"])
        parts = _decode_ranges(state["parts"])
        return _Commit(number, batches, parts, state.get("buckets", 0))

    def _scan(self, parts: list[int]) -> DataFrame:
        if not parts:
            # limit(0) tells the optimizer that the DataFrame is empty.
            return self._spark.createDataFrame([], self._schema).limit(0)
        return self._spark.read.schema(self._schema).parquet(
            *map(self._part_path, parts)
        )

    def _scan_buckets(self, commit: _Commit) -> DataFrame:
        # Read all parts in one scan: Spark 4.1 fails to co-locate equal keys across a union.
        parts_glob = f"{self._folder}/parts/{{{','.join(map(str, commit.parts))}}}"
        return read_buckets(
            self._spark, parts_glob, self._schema, self._key, commit.n_buckets
        )

    def _part_path(self, part: int) -> str:
        return f"{self._folder}/parts/{part}"

    def _commit_path(self, number: int) -> str:
        return f"{self._folder}/commits/{number}.json"


def _shuffle_partitions(spark: SparkSession) -> int:
    """Return the number of shuffle partitions before AQE coalesces them."""
    initial = spark.conf.get(
        "spark.sql.adaptive.coalescePartitions.initialPartitionNum", None
    )
    return int(initial or spark.conf.get("spark.sql.shuffle.partitions"))


def _num_parts_to_compact(commit_number: int) -> int:
    """Return how many of the latest parts to compact with an appended batch, across all tiers."""
    quotient, remainder = divmod(commit_number, FOLDED_PARTS)
    return 0 if remainder else FOLDED_PARTS - 1 + _num_parts_to_compact(quotient)


def _encode_ranges(numbers: Iterable[int]) -> list[tuple[int, int]]:
    """Encode consecutive numbers as ``(first, last)`` ranges to keep commit files small."""
    runs = groupby(enumerate(sorted(numbers)), key=lambda pair: pair[1] - pair[0])
    return [
        (run[0], run[-1])
        for run in ([number for _, number in group] for _, group in runs)
    ]


def _decode_ranges(ranges: Iterable[tuple[int, int]]) -> list[int]:
    return [number for first, last in ranges for number in range(first, last + 1)]
