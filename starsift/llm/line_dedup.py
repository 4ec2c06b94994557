"""Remove exact and near-duplicate lines across a corpus.

Every step is a built-in Spark expression. MinHash signatures are computed over each line's
character shingles, and lines that share an LSH band are compared by exact Jaccard similarity.
Union-find merges the verified pairs into connected components, and the first line of each is kept.
"""

import json
import math
import random
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starsift.arguments import require_at_least
from starsift.llm import star_edges
from starsift.llm.rows import (
    ROW_KEY_COLUMNS,
    left_join_as_struct,
    let,
    row_key,
    unique_column_name,
)
from starsift.llm.union_find import with_root
from starsift.scratch import SavedTable, ScratchSpace

# Hash several shingles per row to amortize the per-row overhead.
_HASHES_PER_ROW = 16
_HASH_COLUMNS = [f"h{n}" for n in range(_HASHES_PER_ROW)]
_BITMAP_COLUMNS = [f"w{n}" for n in range(16)]
_WHITESPACE_CHARS = " \t\r\x0b\x0c"


def dedup_lines(
    docs: DataFrame,
    similarity: float = 0.8,
    shingle_chars: int = 8,
    miss_rate: float = 0.01,
    band_rows: int = 4,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Remove duplicate lines from each row's text and add ``n_lines`` and ``n_removed``.

    Text is split on line feeds, and lines are trimmed before comparison. Two lines match if their
    sets of ``shingle_chars``-character shingles meet the Jaccard ``similarity`` threshold; a
    shorter line counts as one shingle. Each cluster keeps its first line, ordered by id and then
    line number. Exact duplicates are always found, and pairs below the threshold never match. The
    false negative rate is about ``miss_rate`` at the threshold and much lower above it: with the
    defaults, one in 15,000 at a similarity of 0.9. Increasing ``band_rows`` requires longer
    signatures for the same recall, but puts fewer unrelated lines in the same bucket.

    Blank lines are kept. Null and empty texts are unchanged, and null counts as zero lines. Lines
    are never truncated. Null ids sort last. Rows with the same id and text are treated as one
    document and get the same result. Other columns are preserved unless they share a name with an
    output column.
    """
    require_at_least(1, shingle_chars=shingle_chars, band_rows=band_rows)
    n_bands = star_edges.compute_num_bands(similarity, band_rows, miss_rate)
    key = row_key(id_col, text_col)
    lines = _explode_lines(docs.select(*key, F.col(text_col).alias("text")))
    with ScratchSpace(docs.sparkSession, "line-dedup") as scratch:
        signatures = scratch.save(
            _compute_minhash_signatures(lines, shingle_chars, n_bands, band_rows)
        )
        members = star_edges.find_candidate_buckets(scratch, signatures.rows)
        candidates = _find_candidate_lines(
            scratch, lines, signatures.rows, members.rows
        )
        scratch.drop(signatures)
        texts = candidates.rows.filter("line IS NOT NULL").select("node", "line")
        similarity_check = star_edges.SimilarityCheck(
            similarity,
            sketches=scratch.save(_build_bitmap_sketches(texts, shingle_chars)),
            plausible=_bitmaps_may_match(similarity),
            confirm=partial(_filter_similar_pairs, texts, shingle_chars, similarity),
            shingle_sets=partial(_build_shingle_sets, texts, shingle_chars),
        )
        roots = star_edges.cluster_with_star_edges(scratch, members, similarity_check)
        occurrences = with_root(candidates.rows.drop("line"), roots)
        removals = scratch.keep(_find_lines_to_remove(scratch, occurrences))
    return _remove_lines(*left_join_as_struct(docs, key, removals.lookup), text_col)


def _explode_lines(docs: DataFrame) -> DataFrame:
    """Return one row per non-blank line, with a 128-bit fingerprint in ``high`` and ``low``."""
    # Trimming scans the whole line, so skip it when neither end can be whitespace.
    is_trimmed = F.expr("ascii(line) > 32 AND substring(binary(line), -1) > X'20'")
    trimmed = F.when(is_trimmed, F.col("line")).otherwise(
        F.btrim("line", F.lit(_WHITESPACE_CHARS))
    )
    return (
        docs.select(
            *ROW_KEY_COLUMNS,
            F.posexplode(F.split("text", "\n")).alias("line_no", "line"),
        )
        .withColumn("line", trimmed)
        .filter("line != ''")
        .withColumns({"high": F.xxhash64("line"), "low": F.xxhash64(F.lit(1), "line")})
    )


def _explode_shingle_hashes(
    lines: DataFrame, shingle_chars: int, *columns: str
) -> DataFrame:
    """Explode each ``line`` into rows of several shingle hashes, starting with ``at`` = 1.

    Shingles are sliced from the UTF-16 encoding, which allows constant-time indexing.
    """
    width = 2 * shingle_chars
    hashes = (
        f"hash(substring(units, least(at + {2 * n}, last_at), {width})) AS {name}"
        for n, name in enumerate(_HASH_COLUMNS)
    )
    return (
        lines.selectExpr(*columns, "coalesce(encode(line, 'UTF-16BE'), X'') AS units")
        .selectExpr("*", f"greatest(length(units) - {width - 1}, 1) AS last_at")
        .selectExpr("*", f"explode(sequence(1, last_at, {2 * _HASHES_PER_ROW})) AS at")
        .selectExpr(*columns, "at", *hashes)
    )


def _compute_minhash_signatures(
    lines: DataFrame, shingle_chars: int, n_bands: int, band_rows: int
) -> DataFrame:
    """Return the ``node`` id, ``bands``, ``n_copies`` and ``first_id`` of each distinct line.

    Uses one-permutation hashing: the hash range is split into bins, and the signature holds the
    minimum hash in each bin.
    """
    n_bins = n_bands * band_rows
    shift = n_bins.bit_length() + 1
    bin_width = 1 << 32 - shift
    scaled = {
        h: F.expr(f"int(shiftright(({h} + {1 << 31}) * {n_bins}, {shift}))")
        for h in _HASH_COLUMNS
    }

    def build_bin_min_sql(bin_index: int) -> str:
        # After the XOR, only this bin's hashes are below bin_width. Putting bin_width first gives
        # nearly all comparisons the same outcome, which makes them much faster (branch prediction).
        offsets = (f"{name} ^ {bin_index * bin_width}" for name in _HASH_COLUMNS)
        return f"min(least({bin_width}, {', '.join(offsets)}))"

    bands = (
        F.xxhash64(F.slice("signature", n * band_rows + 1, band_rows))
        for n in range(n_bands)
    )
    return (
        _explode_shingle_hashes(lines, shingle_chars, "high", "low", "id")
        .withColumns(scaled)
        .groupBy("high", "low")
        .agg(
            F.expr(f"array({', '.join(map(build_bin_min_sql, range(n_bins)))})").alias(
                "minima"
            ),
            F.count_if(F.col("at") == 1).alias("n_copies"),
            F.min("id").alias("first_id"),
        )
        .withColumn(
            "signature", _densify_signature(F.col("minima"), n_bins, empty=bin_width)
        )
        .withColumns(
            {"bands": F.array(*bands), "node": F.monotonically_increasing_id()}
        )
        .drop("minima", "signature")
    )


def _densify_signature(minima: Column, n_bins: int, empty: int) -> Column:
    """Fill each empty bin from the first non-empty bin in its own fixed probe order."""
    rng, probe_orders = random.Random(0), []
    for bin_index in range(n_bins):
        other_bins = [i for i in rng.sample(range(n_bins), n_bins) if i != bin_index]
        probe_orders.append([bin_index, *other_bins])

    def probe_bins(probe_order: Column) -> Column:
        values = (minima[probe_order[probe]] for probe in range(n_bins))
        return F.coalesce(*(F.when(value != empty, value) for value in values))

    densified = F.transform(
        F.from_json(F.lit(json.dumps(probe_orders)), "array<array<int>>"), probe_bins
    )
    return F.when(F.array_contains(minima, empty), densified).otherwise(minima)


def _find_candidate_lines(
    scratch: ScratchSpace, lines: DataFrame, signatures: DataFrame, members: DataFrame
) -> SavedTable:
    """Find all occurrences of lines that have exact duplicates or share an LSH bucket.

    The text is included only for lines that may need comparing, and only from the first document
    that contains them.
    """
    member_nodes = scratch.save(members.select("node").distinct())
    candidates = scratch.save(
        signatures.join(
            member_nodes.lookup.withColumn("is_member", F.lit(True)), "node", "left"
        )
        .filter("is_member OR n_copies > 1")
        .selectExpr("high", "low", "node", "if(is_member, first_id, NULL) AS text_from")
    )
    return scratch.save(
        lines.join(candidates.lookup, ["high", "low"]).selectExpr(
            "node",
            *ROW_KEY_COLUMNS,
            "line_no",
            "if(id = text_from, line, NULL) AS line",
        )
    )


def _build_bitmap_sketches(texts: DataFrame, shingle_chars: int) -> DataFrame:
    """Build each line's ``sketch``: a bitmap where each shingle sets one bit, and its popcount."""

    def build_word_sql(word_index: int) -> str:
        # The shift uses the low six bits of the hash; the next bits select the 64-bit word.
        word_filter = f"& {64 * (len(_BITMAP_COLUMNS) - 1)} = {64 * word_index}"
        return f"bit_or({' | '.join(f'shiftleft(bigint({h} {word_filter}), {h})' for h in _HASH_COLUMNS)})"

    n_set = " + ".join(f"bit_count({name})" for name in _BITMAP_COLUMNS)
    return (
        _explode_shingle_hashes(texts, shingle_chars, "node")
        .groupBy("node")
        .agg(
            *(
                F.expr(build_word_sql(i)).alias(name)
                for i, name in enumerate(_BITMAP_COLUMNS)
            )
        )
        .select(
            "node",
            F.struct(*_BITMAP_COLUMNS, F.expr(n_set).alias("n_set")).alias("sketch"),
        )
    )


def _bitmaps_may_match(similarity: float) -> Column:
    """Check whether two bitmaps' Hamming distance allows a match, within four standard deviations.

    The number of bits unset in both bitmaps estimates the size of the union of the shingle sets. A
    fraction of those shingles may occur in only one line, and each of these produces a differing
    bit unless it collides with a shared shingle.
    """
    n_bits = 64 * len(_BITMAP_COLUMNS)
    # Indexed by the sum of the two popcounts, so shared bits count twice.
    max_distances = [0] * (2 * n_bits + 1)
    for n_union in range(n_bits + 1):
        load_factor = -math.log1p(-n_union / (n_bits + 1))
        no_collision_prob = math.exp(-similarity * load_factor)
        expected = (1 - similarity) * load_factor * n_bits * no_collision_prob
        limit = math.ceil(expected + 4 * math.sqrt(expected * (1 - no_collision_prob)))
        for n_differing in range(min(limit, n_union) + 1):
            max_distances[2 * n_union - n_differing] = n_differing
    distance = F.expr(
        " + ".join(f"bit_count(sketch.{w} ^ hub_sketch.{w})" for w in _BITMAP_COLUMNS)
    )
    n_set = F.col("sketch.n_set") + F.col("hub_sketch.n_set")
    return distance <= F.expr(f"array({', '.join(map(str, max_distances))})")[n_set]


def _filter_similar_pairs(
    texts: DataFrame, shingle_chars: int, similarity: float, pairs: SavedTable
) -> DataFrame:
    """Return the pairs whose exact Jaccard similarity meets the threshold."""
    hub_lines = (
        texts.toDF("hub", "hub_line").join(pairs.lookup, "hub", "semi").distinct()
    )
    member_lines = texts.join(pairs.lookup, "node")
    # Duplicate shingles only raise this upper bound, so skip the intersection when it is too low.
    may_be_similar = (
        F.expr("(size(one) + size(other) - n_either) / n_either") >= similarity
    )
    is_similar = F.expr("size(array_intersect(one, other)) / n_either") >= similarity
    return (
        member_lines.join(hub_lines, "hub")
        .select(
            "hub",
            "node",
            *(_hash_shingles(name, shingle_chars) for name in ("line", "hub_line")),
        )
        .toDF("hub", "node", "one", "other")
        .withColumn("n_either", F.size(F.array_union("one", "other")))
        # Avoid a filter here: predicate pushdown would recompute each shingle set several times.
        .select("hub", F.explode(F.when(may_be_similar & is_similar, F.array("node"))))
    )


def _build_shingle_sets(
    texts: DataFrame, shingle_chars: int, nodes: SavedTable
) -> DataFrame:
    shingles = F.array_distinct(_hash_shingles("line", shingle_chars)).alias("shingles")
    return texts.join(nodes.lookup, "node").distinct().select("node", shingles)


def _hash_shingles(line_col: str, shingle_chars: int) -> Column:
    width = 4 * shingle_chars

    def compute_hashes(utf32: Column) -> Column:
        starts = F.sequence(
            F.lit(1), F.greatest(F.length(utf32) - width + 1, F.lit(1)), F.lit(4)
        )
        return F.transform(
            starts, lambda start: F.xxhash64(F.substring(utf32, start, width))
        )

    return let(F.encode(line_col, "UTF-32"), compute_hashes)


def _find_lines_to_remove(scratch: ScratchSpace, occurrences: DataFrame) -> SavedTable:
    """Return the ``line_nos`` to remove from each document."""
    position = F.struct("id", "line_no", "print")
    first_occurrences = scratch.save(
        occurrences.groupBy("root").agg(F.min(position).alias("first"))
    )
    return scratch.save(
        occurrences.join(first_occurrences.light_lookup, "root")
        .filter(position != F.col("first"))
        .groupBy(*ROW_KEY_COLUMNS)
        .agg(F.collect_set("line_no").alias("line_nos"))
    )


def _remove_lines(docs: DataFrame, removal_col: str, text_col: str) -> DataFrame:
    lines_col = unique_column_name(docs)
    removed_line_nos = F.col(removal_col)["line_nos"]
    kept_line_nos = F.array_except(
        F.sequence(F.lit(0), F.size(lines_col) - 1), removed_line_nos
    )
    deduped_text = F.array_join(
        F.transform(kept_line_nos, lambda line_no: F.col(lines_col)[line_no]), "\n"
    )
    output_columns = {
        text_col: F.when(removed_line_nos.isNull(), F.col(text_col)).otherwise(
            deduped_text
        ),
        "n_lines": F.zeroifnull(F.array_size(lines_col)).cast("long"),
        "n_removed": F.zeroifnull(F.array_size(removed_line_nos)).cast("long"),
    }
    return (
        docs.withColumn(lines_col, F.split(text_col, "\n"))
        .withColumns(output_columns)
        .drop(lines_col, removal_col)
    )
