"""Report documents: one JSON object per file, written atomically.

All bounded-size fields are on the first line. A document may end with one unbounded list, stored
with one entry per line so that executors can serialize and parse it in parallel::

    {"n_partitions": 2, "n_items": [7, 5], "result": [
    ["a1",7]
    ,["b2",5]
    ]}
"""

import json
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from starsift.operators.ranking import rank_all
from starsift.sources.exports import write_json_lines
from starsift.sources.files import Files
from starsift.workspace import new_folder

RESULT_FIELD = "result"
_LIST_END = "]}"


def write_report(
    spark: SparkSession,
    path: str,
    fields: Mapping[str, object],
    pairs: DataFrame | None = None,
) -> None:
    """Write ``fields`` as a JSON object to ``path``, overwriting any existing file.

    ``pairs`` is a two-column DataFrame of any size. It is written to the last field, ``result``, as
    ``[name, number]`` entries sorted by name. Its rows are never collected: executors sort and
    serialize them, and the resulting part files are concatenated into the output file.
    """
    fs = Files(spark)
    if pairs is None:
        fs.write_text(path, json.dumps(fields) + "\n")
        return
    header = json.dumps({**fields, RESULT_FIELD: []}).removesuffix(_LIST_END)
    folder = _write_entries(pairs)
    parts = [name for name, size in fs.sizes(folder).items() if size]
    with fs.publishing(path) as stream:
        stream.write(f"{header}\n".encode())
        for index, name in enumerate(sorted(parts, key=_parse_task_number)):
            fs.copy_into(
                stream, f"{folder}/{name}", skip_bytes=0 if index else len(",")
            )
        stream.write(f"{_LIST_END}\n".encode())


def write_large_report(
    folder: str, df: DataFrame, **totals: Column
) -> tuple[str, DataFrame]:
    """Write a report of any size without routing its rows through a single node.

    Executors write ``df`` as JSON Lines to ``result`` in ``folder``. The ``totals`` aggregates
    are computed in the same pass and saved to ``summary.json``, which is written last. Returns
    the summary path and a DataFrame that reads the written rows.
    """
    spark = df.sparkSession
    observation = Observation()
    result_path, summary_path = (
        f"{folder.rstrip('/')}/{name}" for name in (RESULT_FIELD, "summary.json")
    )
    observed_df = df.observe(
        observation, *(total.alias(name) for name, total in totals.items())
    )
    written_df = write_json_lines(observed_df, result_path)
    write_report(spark, summary_path, observation.get)
    return summary_path, written_df


def read_reports(spark: SparkSession, *paths: str) -> DataFrame:
    """Read reports as one ``(report, field, entry_no, item, amount)`` row per scalar or list entry.

    ``report`` is the file name without ``.json``. An entry has a name in ``item``, a number in
    ``amount``, or both.
    """
    lines = spark.read.text(list(paths)).select(
        F.regexp_replace("_metadata.file_name", r"\.json\z", "").alias("report"),
        F.monotonically_increasing_id().alias("line_id"),
        F.col("value").alias("line"),
    )
    line = F.col("line")
    value = F.col("value")
    entry = F.col("entry")
    header = F.when(line.endswith("["), F.concat(line, F.lit(_LIST_END))).otherwise(
        line
    )
    value_array = F.coalesce(value.try_cast("array<variant>"), F.array(value))
    header_entries = (
        lines.filter(line.startswith("{"))
        .select("report", F.explode(F.from_json(header, "map<string, variant>")))
        .select("report", "key", F.posexplode(value_array))
        .withColumn("pos", F.col("pos") + 1)
    )
    result_entries = rank_all(
        lines.filter(line.endswith("]")), ["line_id"], ["report"], "int"
    ).select(
        "report", F.lit(RESULT_FIELD), "rank", F.parse_json(F.btrim(line, F.lit(",")))
    )
    is_name = F.schema_of_variant(entry) == "STRING"
    name = F.try_variant_get(entry, F.when(is_name, "$").otherwise("$[0]"), "string")
    number = F.coalesce(
        F.try_variant_get(entry, "$[1]", "double"), entry.try_cast("double")
    )
    return (
        header_entries.union(result_entries)
        .toDF("report", "field", "entry_no", "entry")
        .withColumns({"item": name, "amount": F.when(~is_name, number)})
        .drop("entry")
    )


def _write_entries(pairs: DataFrame) -> str:
    """Write the sorted pairs as comma-prefixed JSON lines and return the output folder."""
    folder = new_folder(pairs.sparkSession, "report-entries")
    entry = F.to_json(F.array(*(F.col(name).cast("variant") for name in pairs.columns)))
    lines = pairs.orderBy(pairs.columns[0]).select(F.concat(F.lit(","), entry))
    lines.write.option("maxRecordsPerFile", 0).text(folder, compression="none")
    return folder


def _parse_task_number(part_name: str) -> int:
    return int(part_name.split("-")[1])
