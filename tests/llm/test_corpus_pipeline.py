"""The corpus pipeline, stage by stage, on small made-up documents."""

from __future__ import annotations

import random

import pytest

import corpus_pipeline

# The last columns have names that the stages use themselves.
DOCUMENT = ("doc_id long, text string, lang string, source string, n_chars long, row string, gone string, "
            "component_id string, score double, document string, key string")


def _row(doc_id, text, lang="a"):
    return doc_id, text, lang, "web", len(text or ""), "r", None, "c", 0.5, "d", "k"


@pytest.fixture(scope="module")
def tables(spark, tmp_path_factory):
    """Clean documents 0-39; then copies, a leak, odd rows and a repeated row."""
    rng = random.Random(8)
    vocabulary = [["".join(rng.choices(letters, k=rng.randint(3, 8))) for _ in range(150)]
                  for letters in ("efghijklmnop", "lmnopqrstuvw")]
    clean = [_row(i, "\n".join(" ".join(rng.choices(vocabulary[i % 2], k=25)) for _ in range(4)), "ab"[i % 2])
             for i in range(40)]
    item = " ".join(rng.choices(vocabulary[0], k=40)) + ". " + " ".join(rng.choices(vocabulary[0], k=6))
    odd = [_row(40, clean[0][1]), _row(41, clean[0][1]), _row(42, clean[1][1] + " more", "b"),
           _row(43, clean[2][1][:150].replace("\n", " ") + " " + item), _row(44, None), _row(45, ""), _row(46, "12 !"),
           clean[3], _row(None, " ".join(rng.choices(vocabulary[1], k=80)), None)]
    folder = str(tmp_path_factory.mktemp("corpus"))
    spark.createDataFrame([*clean, *odd], DOCUMENT).write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame([(1, item), (2, None)], "item_id long, text string").write.parquet(
        f"{folder}/benchmark.parquet")
    return folder


def test_every_stage_takes_effect_and_keeps_clean_documents(spark, tables):
    documents, ids = spark.read.parquet(f"{tables}/documents.parquet"), {}
    columns, given = documents.columns, {r["doc_id"]: r for r in documents.collect()}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        documents = corpus_pipeline.save(stage(spark, documents, tables))
        assert documents.columns == columns
        rows = documents.collect()
        ids[name] = [r["doc_id"] for r in rows]
        assert all(r["n_chars"] == len(r["text"]) for r in rows)
    assert set(given) - set(ids["language_id"]) == {44, 45, 46}
    # Copies have lost every line; no empty document stays behind.
    assert set(ids["language_id"]) - set(ids["line_dedup"]) == {40, 41, 42}
    assert set(range(40)) <= set(ids["simhash_dedup"])
    assert len(ids["simhash_dedup"]) == len(set(ids["simhash_dedup"]))
    assert set(ids["simhash_dedup"]) - set(ids["decontamination"]) == {43}
    assert all(r["text"] == given[r["doc_id"]]["text"] for r in rows if r["doc_id"] in range(40))
    packed = corpus_pipeline.STAGES[-1][1](spark, documents, tables)
    assert {r["doc_id"] for r in packed.collect()} == set(ids["decontamination"])


def test_empty_tables_give_no_sequences(spark, tables, tmp_path):
    for name in ("documents", "benchmark"):
        spark.read.parquet(f"{tables}/{name}.parquet").limit(0).write.parquet(f"{tmp_path}/{name}.parquet")
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == 0
