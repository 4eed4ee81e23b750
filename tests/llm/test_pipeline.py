"""All pipeline stages in a row, over made-up documents with NULLs, repeated rows and copies, and over none."""

from __future__ import annotations

import random

import corpus_pipeline

DOCS = "doc_id long, text string, lang string, source string, n_chars long"


def written(spark, folder, docs, labels):
    spark.createDataFrame(docs, DOCS).write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{folder}/labels.parquet")
    return corpus_pipeline.run(spark, folder)


def test_stages_keep_one_of_each_good_text(spark, scratch_dir):
    rng = random.Random(1)
    words = [f"word{i}" for i in range(500)]
    texts = [" ".join(rng.choices(words, k=150)) if i % 4 else "$$$ ### " * 60 + str(i) for i in range(160)]
    texts += [texts[1], texts[1], " ".join([*texts[2].split()[:149], "changed"]), None, None]
    docs = [(i, t, None if i % 5 == 0 else "en", None if i % 3 == 0 else f"s{i % 3}", 1) for i, t in enumerate(texts)]
    labels = [(i, int(i % 4 > 0), 0) for i in range(160)] + [(None, None, None)]
    out = written(spark, scratch_dir, docs + docs[5:7], labels).collect()
    assert all(r.decoded == texts[r.doc_id] for r in out if r.decoded)
    kept = {r.doc_id for r in out}
    assert not any(i % 4 == 0 for i in kept if i < 160)  # bad texts are gone
    assert not kept & {1, 160} and len(kept & {2, 162}) <= 1  # of copies, the last one stays
    assert len(kept) > 60


def test_no_documents(spark, scratch_dir):
    assert written(spark, scratch_dir, [], [(1, 1, 0), (2, 0, 0)]).count() == 0
