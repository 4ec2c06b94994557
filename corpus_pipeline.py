"""Filter, deduplicate, mix and tokenize raw documents to build a training corpus."""

import argparse

from pyspark.sql import DataFrame, SparkSession

from starsift.llm import stages
from starsift.scratch import ScratchSpace
from starsift.session import build_session
from starsift.sources.tables import Tables

STAGES = [
    ("toxicity", stages.remove_toxic),
    ("line_dedup", stages.remove_repeated_lines),
    ("near_dedup", stages.remove_near_duplicates),
    ("source_mix", stages.mix_sources),
    ("byte_bpe", stages.tokenize),
]


def run_pipeline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table in ``data_dir``.

    Each stage's output is checkpointed to shared storage as Parquet and read by the next stage, so
    losing an executor recomputes at most part of one stage. Only the final checkpoint is retained.
    """
    docs_df = spark.read.parquet(Tables(spark, data_dir).path("documents"))
    prev_checkpoints = []
    with ScratchSpace(spark, "corpus-pipeline") as scratch:
        for _, stage in STAGES:
            checkpoint = scratch.save(stage(spark, docs_df, data_dir))
            scratch.drop(*prev_checkpoints)
            docs_df, prev_checkpoints = checkpoint.rows, [checkpoint]
        return scratch.keep(checkpoint).rows


if __name__ == "__main__":
    parser = argparse.ArgumentParser(description=__doc__)
    parser.add_argument(
        "folder", help="the folder that holds the documents and their labels"
    )
    parser.add_argument("output", help="a new folder for the token ids")
    options = parser.parse_args()
    run_pipeline(build_session(), options.folder).write.parquet(options.output)
