"""Incremental, LSM-style index of sparse suffix arrays for finding long repeated substrings.

Suffixes are sampled with minimizers. The anchor of each ``min_bytes`` window is the position whose
next ``depth`` bytes have the smallest hash. Identical windows have anchors at the same offset, so
the suffixes that start at anchors (about one in 85 by default) are enough to find every repeat.

Each suffix array is a Parquet table bucketed and sorted by the first ``depth`` bytes of the suffix.
Every new batch of documents gets its own array, which is merge joined with the existing levels
without shuffling or sorting them. Suffixes that share a prefix are recorded as seeds for long
matches, and the array becomes a new level. Levels of similar size are compacted, so there are
O(log n) levels and each suffix is rewritten O(log n) times.
"""

import json
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from functools import partial, reduce

import numpy as np
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from starsift.llm.rows import ROW_KEY_COLUMNS, row_key, encode_utf8
from starsift.scratch import DROP_SHUFFLE_FILES, ScratchSpace
from starsift.session import temporary_settings
from starsift.sources.files import Files, TempFolderManager
from starsift.workers import map_rows

# A suffix represents the windows between offsets ``start`` and ``end`` of its document.
_SPAN_COLUMNS = [*ROW_KEY_COLUMNS, "start", "end"]
_SPAN_SCHEMA = "id long, print long, start int, end int"
_LEVEL_SCHEMA = f"prefix binary, n long, {_SPAN_SCHEMA}"
_SEED_SCHEMA = f"anchor long, {_SPAN_SCHEMA}"

_PREFIX_DEPTH = 32
# A level is compacted with newer levels unless it is more than this many times their total size.
_LEVEL_RATIO = 1.5
# Windows per block when finding anchors. Positions are packed into the low bits of a 64-bit hash.
_BLOCK_WINDOWS = 1 << 16
_POSITION_BITS = 24


class SuffixIndex:
    """Suffix index stored in ``folder``, created on the first batch or reopened if it exists.

    A batch is committed only once the manifest lists it, so a failed batch can be retried safely.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        min_bytes: int = 200,
        n_shards: int | None = None,
    ):
        if not 8 <= min_bytes <= 1 << 20:
            raise ValueError(f"min_bytes must be between 8 and 2**20, got {min_bytes}")
        self._spark = spark
        self._folder = folder.rstrip("/")
        self.min_bytes = min_bytes
        self._files = Files(spark)
        self._parts = TempFolderManager(spark, folder)
        self._manifest = f"{self._folder}/manifest.json"
        state = {}
        if self._files.exists(self._manifest):
            state = json.loads(self._files.read_text(self._manifest))
            if state["min_bytes"] != min_bytes:
                raise ValueError(
                    f"{folder} was built with min_bytes={state['min_bytes']}"
                )
        default_shards = n_shards or int(spark.conf.get("spark.sql.shuffle.partitions"))
        self._n_shards: int = state.get("n_shards", default_shards)
        self._levels: dict[str, int] = state.get("levels", {})
        self._seeds: list[str] = state.get("seeds", [])

    @property
    def level_sizes(self) -> list[int]:
        """The number of entries in each level, oldest first."""
        return list(self._levels.values())

    @property
    def seeds(self) -> DataFrame:
        """The spans of all suffixes that share a prefix with another; may contain duplicates.

        Suffixes with the same prefix have the same ``anchor``. A null anchor means the entire span
        is already known to repeat within its own document.
        """
        if not self._seeds:
            return self._spark.createDataFrame([], _SEED_SCHEMA)
        return self._spark.read.schema(_SEED_SCHEMA).parquet(
            *map(self._path, self._seeds)
        )

    def add(
        self, docs: DataFrame, id_col: str = "doc_id", text_col: str = "text"
    ) -> None:
        """Run any pending compaction, then index a batch and record its seeds."""
        settings = DROP_SHUFFLE_FILES | {
            "spark.sql.shuffle.partitions": str(self._n_shards),
            "spark.sql.sources.bucketing.autoBucketedScan.enabled": "false",
            "spark.sql.legacy.bucketedTableScan.outputOrdering": "true",
        }
        texts = docs.select(*row_key(id_col, text_col), encode_utf8(text_col))
        extract_suffixes = partial(_extract_anchored_suffixes, self.min_bytes)
        with temporary_settings(self._spark, settings), ScratchSpace(
            self._spark, "suffixes"
        ) as scratch:
            self._merge_equal_levels()
            suffixes = scratch.save(
                map_rows(texts, extract_suffixes, f"prefix binary, {_SPAN_SCHEMA}")
            ).rows
            name, size = self._write_level(
                suffixes.filter("prefix IS NOT NULL").withColumn("n", F.lit(1))
            )
            matches = scratch.save(self._merge_scan(self._read_level(name)))
            anchor = F.when(F.isnotnull("prefix"), F.xxhash64("prefix")).alias("anchor")
            spans = suffixes.select(anchor, *_SPAN_COLUMNS)
            seeds_path = self._parts.reserve()
            (
                spans.join(matches.lookup, "anchor", "semi")
                .union(spans.filter("anchor IS NULL"))
                .union(
                    matches.rows.filter("earlier IS NOT NULL").select(
                        "anchor", "earlier.*"
                    )
                )
                .write.parquet(seeds_path)
            )
        self._commit(self._levels | {name: size}, [*self._seeds, _basename(seeds_path)])

    def _merge_scan(self, batch: DataFrame) -> DataFrame:
        """Find the batch's repeated prefixes, with the ``earlier`` span if unique in its level."""
        anchor = F.xxhash64("prefix").alias("anchor")
        earlier_span = F.when(F.col("n") == 1, F.struct(*_SPAN_COLUMNS)).alias(
            "earlier"
        )
        prefixes = batch.select("prefix").hint("merge")
        level_matches = [
            self._read_level(name).join(prefixes, "prefix") for name in self._levels
        ]
        matches = (
            df.select(anchor, earlier_span)
            for df in [batch.filter("n > 1"), *level_matches]
        )
        return reduce(DataFrame.union, matches)

    def _merge_equal_levels(self) -> None:
        retained, to_merge = dict(self._levels), {}
        for name, size in reversed(self._levels.items()):
            if to_merge and size > _LEVEL_RATIO * sum(to_merge.values()):
                break
            to_merge[name] = retained.pop(name)
        if len(to_merge) > 1:
            name, size = self._write_level(
                reduce(DataFrame.union, map(self._read_level, to_merge))
            )
            self._commit(retained | {name: size}, self._seeds)
            for old_level in to_merge:
                self._parts.delete(self._path(old_level))

    def _write_level(self, entries: DataFrame) -> tuple[str, int]:
        """Write one row per prefix with its count. The span is only valid when the count is 1.

        Map-side aggregation limits a skewed prefix to one shuffled row per task.
        """
        folder = self._parts.reserve()
        observation = Observation()
        level = entries.groupBy("prefix").agg(
            F.sum("n").alias("n"), *(F.min(name).alias(name) for name in _SPAN_COLUMNS)
        )
        writer = level.observe(observation, F.count("*").alias("size")).write.format(
            "parquet"
        )
        with self._passing_table() as table:
            bucketed_writer = writer.bucketBy(self._n_shards, "prefix").sortBy("prefix")
            bucketed_writer.saveAsTable(table, path=folder)
        return _basename(folder), observation.get.get("size", 0)

    def _read_level(self, name: str) -> DataFrame:
        location = json.dumps(self._files.qualified(self._path(name)))
        with self._passing_table() as table:
            self._spark.sql(
                f"CREATE TABLE {table} ({_LEVEL_SCHEMA}) USING parquet CLUSTERED BY (prefix) "
                f"SORTED BY (prefix) INTO {self._n_shards} BUCKETS LOCATION {location}"
            )
            return self._spark.table(table)

    @contextmanager
    def _passing_table(self) -> Iterator[str]:
        """Yield a temporary table name, since Spark only supports bucketing through the catalog."""
        table = f"suffix_array_{uuid.uuid4().int}"
        try:
            yield table
        finally:
            self._spark.sql(f"DROP TABLE IF EXISTS {table}")

    def _commit(self, levels: dict[str, int], seeds: list[str]) -> None:
        state = {"min_bytes": self.min_bytes, "n_shards": self._n_shards}
        state |= {"levels": levels, "seeds": seeds}
        self._files.write_text(self._manifest, json.dumps(state))
        self._levels, self._seeds = levels, seeds

    def _path(self, name: str) -> str:
        return f"{self._folder}/{name}"


def _basename(path: str) -> str:
    return path.rpartition("/")[2]


def _extract_anchored_suffixes(
    min_bytes: int, rows: Iterator[tuple]
) -> Iterator[tuple]:
    """Yield each anchor's prefix and span, plus null-prefix spans for repeats within a document.

    Periodic text has an anchor in every period. Their spans contain the same bytes, so only the
    first is indexed.
    """
    depth = min(_PREFIX_DEPTH, 1 << min_bytes.bit_length() - 1)
    for doc_id, fingerprint, text in rows:
        first_starts, repeated_spans = {}, []
        for anchor, start, end in _find_anchors(text, min_bytes, depth):
            first_start = first_starts.setdefault(text[start:end], start)
            if first_start == start:
                yield text[anchor : anchor + depth], doc_id, fingerprint, start, end
            else:
                repeated_spans += (first_start, first_start + end - start), (start, end)
        for start, end in merge_overlapping_spans(sorted(repeated_spans)):
            yield None, doc_id, fingerprint, start, end


def _find_anchors(
    text: bytes, min_bytes: int, depth: int
) -> Iterator[tuple[int, int, int]]:
    """Yield ``(anchor, start, end)``, where the span covers the windows that share the anchor."""
    hashes_per_window = min_bytes - depth + 1
    for offset in range(0, len(text) - min_bytes + 1, _BLOCK_WINDOWS):
        block = text[offset : offset + _BLOCK_WINDOWS + min_bytes - 1]
        hashes = (
            np.ndarray(len(block) - 7, "<u8", block, strides=1) * 0x9E3779B97F4A7C15
        )
        n_hashed = 8
        while n_hashed < depth:
            hashes = (hashes[:-n_hashed] ^ hashes[n_hashed:] >> 29) * 0xBF58476D1CE4E5B9
            n_hashed *= 2
        minima = hashes >> _POSITION_BITS << _POSITION_BITS | np.arange(
            len(hashes), dtype=np.uint64
        )
        n_covered = 1
        while n_covered < hashes_per_window:
            step = min(n_covered, hashes_per_window - n_covered)
            minima = np.minimum(minima[:-step], minima[step:])
            n_covered += step
        starts = [0, *((minima[1:] != minima[:-1]).nonzero()[0] + 1).tolist()]
        anchors = (minima[starts] & (1 << _POSITION_BITS) - 1).tolist()
        for anchor, start, next_start in zip(
            anchors, starts, [*starts[1:], len(minima)], strict=True
        ):
            yield offset + anchor, offset + start, offset + next_start + min_bytes - 1


def merge_overlapping_spans(spans: Iterator[tuple[int, int]]) -> list[list[int]]:
    """Merge overlapping or adjacent spans. The input must be sorted by start offset."""
    merged = []
    for start, end in spans:
        if merged and start <= merged[-1][1]:
            merged[-1][1] = max(merged[-1][1], end)
        else:
            merged.append([start, end])
    return merged
