"""End-to-end pipeline tests using synthetic documents and a made-up toxic marker word."""

import itertools
from collections import Counter

import corpus_pipeline
from starsift.workspace import stage_table
from tests.llm.corpus import assert_passed_through, random_text, with_clashing_columns
from tests.samples import frame

DOCUMENTS_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def write_folder(spark, folder, texts, labels):
    sources = itertools.cycle(["a", "b", None])
    rows = [
        (doc_id, text, None, next(sources), len(text) if text else None)
        for doc_id, text in texts
    ]
    docs = with_clashing_columns(frame(spark, DOCUMENTS_SCHEMA, rows))
    docs.write.parquet(f"{folder}/documents.parquet")
    frame(spark, "doc_id long, toxic int", labels).write.parquet(
        f"{folder}/labels.parquet"
    )
    return str(folder)


def test_each_stage_processes_previous_stage_output(spark, rng, tmp_path):
    toxic_ids = set(range(0, 200, 5))
    texts = {
        doc_id: random_text(rng, 60) + " snarfwit" * (doc_id in toxic_ids)
        for doc_id in range(200)
    }
    texts |= {
        201: texts[1],
        202: texts[2].upper(),
        203: f"{texts[3]}\nfresh",
        204: None,
        205: "",
    }
    rows = [*texts.items(), (4, texts[4]), (None, random_text(rng, 30_000))]
    labels = [(doc_id, int(doc_id in toxic_ids)) for doc_id in range(150)] + [
        (None, 1),
        (151, None),
        (5, 1),
    ]
    folder = write_folder(spark, tmp_path, rows, labels)

    docs = spark.read.parquet(f"{folder}/documents.parquet")
    outputs = {}
    for name, stage in corpus_pipeline.STAGES:
        input_docs = docs
        docs = stage_table(stage(spark, docs, folder))
        outputs[name] = docs.collect()
        if name != "byte_bpe":
            assert docs.dtypes == input_docs.dtypes
            assert_passed_through(docs)
    ids = {
        name: Counter(row.doc_id for row in output_rows)
        for name, output_rows in outputs.items()
    }

    assert Counter(doc_id for doc_id, _ in rows) - ids["toxicity"] == Counter(toxic_ids)
    assert ids["toxicity"] - ids["line_dedup"] == {201: 1}
    assert [(r.text, r.n_chars) for r in outputs["line_dedup"] if r.doc_id == 203] == [
        ("fresh", 5)
    ]
    assert ids["line_dedup"] - ids["near_dedup"] == {202: 1, 4: 1}
    assert set(ids["source_mix"]) <= set(ids["near_dedup"])
    assert 1 < max(ids["source_mix"].values()) <= 3
    assert ids["byte_bpe"] == ids["source_mix"]
    assert all(row.round_trips for row in outputs["byte_bpe"])


def test_empty_input(spark, tmp_path):
    result = corpus_pipeline.run_pipeline(spark, write_folder(spark, tmp_path, [], []))
    assert result.columns == [
        "doc_id",
        "source",
        "n_tokens",
        "token_ids",
        "round_trips",
    ]
    assert result.collect() == []
