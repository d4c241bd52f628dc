"""Packing, archives and vector search on input that is long, repeated or unusual; all of it made up."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from starmart.llm import archives, packing, vectors


def test_long_white_space_is_packed_whole(spark):
    encoding = packing.load_encoding()
    text = "a" + " " * 2_000_000 + "b" + "\n" * 1_500_000
    docs = spark.createDataFrame([(1, text, "own"), (2, None, "own")], "doc_id bigint, text string, token_ids string")
    pieces = {}
    for r in packing.pack_documents(docs, encoding).collect():
        ids = np.frombuffer(r.token_ids, "<i4")
        for offset, a, b in zip(r.doc_offsets, r.cumulative_lengths, r.cumulative_lengths[1:]):
            pieces[offset] = ids[a:b]
    assert encoding.decode(np.concatenate([pieces[k] for k in sorted(pieces)]).tolist()) == text


@pytest.mark.parametrize("run", ["     ", "\n\n\n", " \t  ", "\xa0\xa0\xa0\xa0"])
def test_cut_out_white_space_gives_the_same_tokens(monkeypatch, run):
    import re

    encoding = packing.load_encoding()
    texts = [f"one{run}two", f"{run}two's", f"one{run}", run, f"é{run}!{run}3{run}x", "no run"]
    expected = [encoding.encode_ordinary(t) for t in texts]
    monkeypatch.setattr(packing, "LONG_SPACE", re.compile(packing.LONG_SPACE.pattern.replace("10000", "3")))
    assert [packing.encode_text(encoding, t).tolist() for t in texts] == expected


def test_best_fit_equals_a_plain_search():
    rng = np.random.default_rng(4)
    for capacity in (1, 7, 64, 100):
        lengths = rng.integers(1, capacity + 1, 300)
        space = []
        for need in sorted(lengths.tolist(), reverse=True):
            fitting = [s for s in space if s >= need]
            space.remove(min(fitting)) if fitting else None
            space.append((min(fitting) if fitting else capacity) - need)
        rows = packing.best_fit(lengths, capacity)
        assert sorted(capacity - lengths[row].sum() for row in rows) == sorted(space)
        assert sorted(p for row in rows for p in row) == list(range(300))


def test_many_archives_are_read_by_many_tasks(spark):
    rows = [(k, "u", f"page {k % 20} " * 30, "x", 5) for k in range(64)]
    pages = spark.createDataFrame(rows, "page_id bigint, url string, html string, digest string, refers_to int").repartition(8)
    manifest = archives.write_archives(pages)
    read = archives.read_archives(manifest).withColumn("task", F.spark_partition_id()).collect()
    assert sorted((r.page_id, r.refers_to) for r in read) == [(k, None if k < 20 else k % 20) for k in range(64)]
    assert manifest.count() == 8 and len({r.task for r in read}) > 3
    assert archives.read_archives(archives.write_archives(pages.limit(0))).collect() == []


def test_rows_that_repeat_an_id_count_once(spark, monkeypatch):
    monkeypatch.setattr(vectors, "BLOCK_VECTORS", 64)
    rng = np.random.default_rng(6)
    matrix = rng.standard_normal((300, 16))
    rows = [(k, v.tolist(), "own") for k, v in enumerate(matrix)] * 2
    known = vectors.usable(spark.createDataFrame(rows, "vec_id bigint, embedding array<double>, score string").repartition(3))
    got = {}
    for r in vectors.nearest_neighbours(vectors.build_index(known), known.where("vec_id % 50 = 0")).collect():
        got.setdefault(r.query_id, {})[r.rank] = r.vec_id
    for q in range(0, 300, 50):
        distances = np.linalg.norm(matrix - matrix[q], axis=1)
        nearest = [k for k in np.argsort(distances, kind="stable").tolist() if k != q][:10]
        assert [got[q][rank] for rank in range(1, 11)] == nearest
    none = known.limit(0)
    assert vectors.nearest_neighbours(vectors.build_index(none), none).collect() == []
