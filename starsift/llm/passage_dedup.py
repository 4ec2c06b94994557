"""Remove every long passage that occurs more than once in a corpus (exact substring dedup).

The suffix index finds seeds: candidate positions that match on a few bytes. This module fetches and
compares the surrounding text to determine exactly which full windows are duplicated.
"""

import itertools
from collections import Counter
from collections.abc import Iterator
from functools import partial
from operator import itemgetter

import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starsift.arguments import require_at_least
from starsift.llm.rows import (
    ROW_KEY_COLUMNS,
    left_join_as_struct,
    let,
    row_key,
    encode_utf8,
)
from starsift.llm.suffix_index import SuffixIndex, merge_overlapping_spans
from starsift.scratch import ScratchSpace
from starsift.workers import map_rows

# Maximum seeds per anchor to compare in one task. Anchors with more are skewed and split by window.
CROWDED_SEEDS = 2000
_REMEMBERED = 1 << 18
_SPAN_SCHEMA = "id long, print long, start int, end int"


def remove_repeated_passages(
    docs: DataFrame,
    min_bytes: int = 200,
    n_batches: int = 4,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Index ``docs`` in ``n_batches`` batches, then apply :func:`remove_passages_with_index`.

    More batches mean more scans of the corpus but lower peak space usage; the result is the same.
    """
    require_at_least(1, n_batches=n_batches)
    with ScratchSpace(docs.sparkSession, "suffix-index") as scratch:
        index = SuffixIndex(docs.sparkSession, scratch.folder(), min_bytes)
        for batch in range(n_batches):
            in_batch = F.pmod(F.xxhash64(id_col), F.lit(n_batches)) == batch
            index.add(docs.filter(in_batch), id_col, text_col)
        return remove_passages_with_index(docs, index, id_col, text_col)


def remove_passages_with_index(
    docs: DataFrame, index: SuffixIndex, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """Add ``removed_spans`` and ``kept_bytes`` to ``docs``, which must be the full indexed corpus.

    A byte of the UTF-8 text is removed if it lies in a window of ``index.min_bytes`` bytes that
    also occurs elsewhere, in the same document or another, overlapping or not. All occurrences are
    removed, so no tie-breaking is needed. ``removed_spans`` lists the merged spans as zero-based,
    end-exclusive ``(start, end)`` offsets. ``kept_bytes`` is binary because a span boundary may
    split a multi-byte character.

    Null is treated as empty, and texts shorter than a window are kept whole. Ids may be null or
    duplicated; a duplicate row counts as another occurrence of its text. Other columns are
    preserved unless they share a name with an output column.
    """
    key = row_key(id_col, text_col)
    with ScratchSpace(docs.sparkSession, "passage-dedup") as scratch:
        texts = docs.select(*key, encode_utf8(text_col).alias("text"))
        confirmed_spans = index.seeds.filter("anchor IS NULL").drop("anchor")
        spans = confirmed_spans.union(_find_repeated_spans(scratch, texts, index))
        merged_spans = scratch.keep(scratch.save(_merge_document_spans(spans)))

    joined, spans_col = left_join_as_struct(docs, key, merged_spans.lookup)
    removed_spans = F.coalesce(F.col(spans_col)["runs"], F.array())

    def remove_spans(data: Column) -> Column:
        segments = F.zip_with(
            F.array_prepend(removed_spans["end"], 0),
            F.array_append(removed_spans["start"], F.length(data)),
            lambda start, end: _slice(data, start, end).cast("string"),
        )
        return F.array_join(segments, "").cast("binary")

    output_columns = {
        "removed_spans": removed_spans,
        "kept_bytes": let(encode_utf8(text_col), remove_spans),
    }
    return joined.withColumns(output_columns).drop(spans_col)


def _slice(data: Column, start: Column, end: Column) -> Column:
    return F.substring(data, start + 1, end - start)


def _find_repeated_spans(
    scratch: ScratchSpace, texts: DataFrame, index: SuffixIndex
) -> DataFrame:
    seeds = index.seeds.filter("anchor IS NOT NULL")
    skewed_anchors = scratch.save(
        seeds.groupBy("anchor").count().filter(F.col("count") > CROWDED_SEEDS)
    )
    seed = F.struct("start", "end", "anchor", F.isnotnull("count").alias("is_crowded"))
    seeds_by_doc = (
        seeds.join(skewed_anchors.lookup, "anchor", "left")
        .repartition(*ROW_KEY_COLUMNS)
        .distinct()
        .groupBy(*ROW_KEY_COLUMNS)
        .agg(F.collect_list(seed).alias("seeds"))
    )

    def with_contexts(data: Column) -> Column:
        return F.transform(
            "seeds",
            lambda seed: seed.withField("context", _slice(data, seed.start, seed.end)),
        )

    contexts = (
        texts.join(seeds_by_doc.hint("merge"), ROW_KEY_COLUMNS)
        .select(*ROW_KEY_COLUMNS, F.inline(let(F.col("text"), with_contexts)))
        .select("is_crowded", "anchor", "context", *ROW_KEY_COLUMNS, "start")
    )
    groups = map_rows(
        contexts,
        partial(_split_skewed_anchors, index.min_bytes),
        f"anchor long, context binary, {_SPAN_SCHEMA}",
    )
    groups = groups.repartition("anchor").sortWithinPartitions("anchor")
    return map_rows(
        groups, partial(_find_duplicate_windows, index.min_bytes), _SPAN_SCHEMA
    )


def _sliding_windows(context: bytes, width: int) -> list[bytes]:
    return [
        context[offset : offset + width] for offset in range(len(context) - width + 1)
    ]


def _split_skewed_anchors(width: int, rows: Iterator[tuple]) -> Iterator[tuple]:
    """Split each skewed anchor into one group per window, keyed by a 128-bit digest.

    A task only needs to emit a window twice to prove it is a duplicate. Later occurrences need no
    comparison, so they are emitted without a context and keyed by their document's fingerprint.
    """
    seen = Counter()
    for is_skewed, anchor, context, doc_id, fingerprint, start in rows:
        if not is_skewed:
            yield anchor, context, doc_id, fingerprint, start, start + len(context)
            continue
        if len(seen) > _REMEMBERED:
            seen.clear()
        seen[anchor, context] += 1
        if seen[anchor, context] > 2:
            yield fingerprint, None, doc_id, fingerprint, start, start + len(context)
            continue
        duplicate_spans = []
        for pos, digest in enumerate(
            map(xxhash.xxh3_128_digest, _sliding_windows(context, width)), start
        ):
            seen[digest] += 1
            if seen[digest] > 2:
                duplicate_spans.append((pos, pos + width))
            else:
                yield int.from_bytes(
                    digest[:8], signed=True
                ), digest, doc_id, fingerprint, pos, pos + width
        for span in merge_overlapping_spans(duplicate_spans):
            yield fingerprint, None, doc_id, fingerprint, *span


def _find_duplicate_windows(width: int, rows: Iterator[tuple]) -> Iterator[tuple]:
    """Yield the spans of windows that occur more than once within their group."""
    for _, members in itertools.groupby(rows, itemgetter(0)):
        group = list(members)
        context_counts = Counter(map(itemgetter(1), group))
        window_counts = Counter()
        if 1 in context_counts.values():
            for context in filter(None, context_counts):
                window_counts.update(_sliding_windows(context, width))
        for _, context, doc_id, fingerprint, start, end in group:
            if context is None or context_counts[context] > 1:
                yield doc_id, fingerprint, start, end
            elif len(context) == end - start:
                windows = enumerate(_sliding_windows(context, width), start)
                duplicate_spans = (
                    (pos, pos + width)
                    for pos, window in windows
                    if window_counts[window] > 1
                )
                for span in merge_overlapping_spans(duplicate_spans):
                    yield doc_id, fingerprint, *span


def _merge_document_spans(spans: DataFrame) -> DataFrame:
    """Merge each document's overlapping or adjacent spans into a sorted ``runs`` array."""
    window_spec = Window.partitionBy(*ROW_KEY_COLUMNS).orderBy("start", "end")
    prev_max_end = F.max("end").over(
        window_spec.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        spans.withColumn(
            "opens", F.when(F.col("start") <= prev_max_end, 0).otherwise(1)
        )
        .withColumn("run", F.sum("opens").over(window_spec))
        .groupBy(*ROW_KEY_COLUMNS, "run")
        .agg(
            F.struct(F.min("start").alias("start"), F.max("end").alias("end")).alias(
                "span"
            )
        )
        .groupBy(*ROW_KEY_COLUMNS)
        .agg(F.sort_array(F.collect_list("span")).alias("runs"))
    )
