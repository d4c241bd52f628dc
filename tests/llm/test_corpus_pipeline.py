"""The stages of a corpus one after the other, on made-up tables with odd rows."""

import random

import corpus_pipeline
from starmart.llm import bpe

DOCUMENTS = "doc_id bigint, text string, lang string, source string, n_chars bigint, token_ids string"


def made_up_documents():
    """Prose of two sources with copies, near copies, a shared passage, junk and NULLs; the last column clashes."""
    rng = random.Random(9)
    words = ["".join(rng.choice("abcdefgh") for _ in range(rng.randint(2, 7))) for _ in range(2000)]
    prose = lambda n: [rng.choice(words) for _ in range(n)]
    passage = prose(60)
    rows = [(None, None, None, None, None, None), (0, None, "en", "a", None, "x"), (1, "", "en", None, 0, "x"), (2, "few words", "en", "b", 9, "x")]
    for k in range(10, 70):
        own = prose(120)
        if k % 5 == 0:
            own[50:50] = passage
        rows.append((k, " ".join(own), "en", "ab"[k % 2], 1, "x"))
        if k % 3 == 0:
            own[7] = "edited"
            rows += [(k + 1000, " ".join(own), "en", "a", 1, "x"), (k + 2000, rows[-1][1], "en", None, 1, "x")]
    rows += [(k + 5000, " ".join(prose(40) + ["$$$ ###"] * 60), "en", "b", 1, "x") for k in range(30)]
    return rows, " ".join(passage)


def stored(spark, folder, rows):
    spark.createDataFrame(rows, DOCUMENTS).repartition(3).write.parquet(f"{folder}/documents.parquet")
    labels = [(r[0], int(r[0] < 5000), 0) for r in rows if r[0] is not None and r[0] >= 10]
    spark.createDataFrame(labels, "doc_id bigint, quality int, toxic int").write.parquet(f"{folder}/labels.parquet")
    return str(folder)


def test_stages_keep_one_clean_copy_of_everything(spark, tmp_path):
    rows, passage = made_up_documents()
    folder = stored(spark, tmp_path, rows)
    docs = spark.createDataFrame(rows, DOCUMENTS)
    for name, stage in corpus_pipeline.STAGES[:3]:
        docs = stage(spark, docs, folder).checkpoint()
        assert docs.columns == [c.split()[0] for c in DOCUMENTS.split(", ")], name
    kept = {r.doc_id: r.text for r in docs.collect()}
    assert sorted(kept) == list(range(10, 70))
    assert sum(passage in text for text in kept.values()) == 1

    codec = bpe.load_codec()
    mixed = [(r.doc_id, codec.decode(r.token_ids)) for r in corpus_pipeline.run(spark, folder).collect()]
    assert mixed and all(kept[doc_id] == text for doc_id, text in mixed)


def test_repeated_rows_and_empty_tables(spark, tmp_path):
    rows, _ = made_up_documents()
    twice = corpus_pipeline.run(spark, stored(spark, tmp_path / "twice", rows + rows))
    assert {r.doc_id for r in twice.collect()} <= set(range(10, 70))
    assert corpus_pipeline.run(spark, stored(spark, tmp_path / "none", [rows[1]])).count() == 0
