"""Every operator against a plain version, an exact round trip or held-out rows, on small made-up texts."""

import hashlib
import random
import re
from collections import Counter

import numpy as np
import pytest
from tokenizers import Tokenizer

from starmart.llm import archives, bpe, html_text, licences, mixing, near_duplicates, packing, passages, quality, vectors
from starmart.llm.text_batches import text_slices

WORD = re.compile(r"[^\x20\x09-\x0D]+")
DOCUMENTS = "doc_id bigint, text string, lang string, source string, n_chars bigint, n_words string"


def made_up_texts():
    """Random prose with copies, near copies, shared passages, blanks, NULLs and one long text."""
    rng = random.Random(4)
    words = ["".join(rng.choice("abcdeé") for _ in range(rng.randint(1, 6))) for _ in range(900)]
    prose = lambda n: [rng.choice(words) for _ in range(n)]
    shared = prose(40)
    texts = [None, "", " \n\t ", "one", "One", "two words", "a b c d e", "A b\tc d\ne"]
    for k in range(60):
        own = prose(rng.randint(5, 200))
        if k % 4 == 0:
            own[2:2] = shared
        texts.append(" ".join(own))
        if k % 3 == 0:
            near = list(own)
            near[rng.randrange(len(near))] = "edited"
            texts += [" ".join(own), "  ".join(near)]
    texts.append(" ".join(prose(30_000)))
    return texts


@pytest.fixture(scope="module")
def docs(spark):
    texts = made_up_texts()
    rows = [(7 * k % 997, t, "en", [None, "a", "b", "c"][k % 4], len(t or ""), "own column") for k, t in enumerate(texts)]
    return spark.createDataFrame(rows, DOCUMENTS).repartition(3).cache()


@pytest.fixture(scope="module")
def texts(docs):
    return {r.doc_id: r.text or "" for r in docs.collect()}


@pytest.mark.parametrize("frequent", [0, 4, 1 << 40])
def test_repeated_passages_match_plain_version(docs, texts, monkeypatch, frequent):
    monkeypatch.setattr(passages, "FREQUENT", frequent)
    first, expected = {}, {}
    for doc_id in sorted(texts):
        words = WORD.findall(texts[doc_id])
        gone = [False] * len(words)
        for i in range(len(words) - 12):
            if first.setdefault(tuple(words[i : i + 13]), doc_id) < doc_id:
                gone[i : i + 13] = [True] * 13
        kept = " ".join(w for w, g in zip(words, gone) if not g)
        expected[doc_id] = (len(words), sum(gone), kept)
    got = {r.doc_id: r for r in passages.passage_digests(docs).collect()}
    for doc_id, (n, removed, kept) in expected.items():
        r = got[doc_id]
        assert (r.n_words, r.n_removed, r.kept_sha256) == (n, removed, hashlib.sha256(kept.encode()).hexdigest())
    assert sum(e[1] for e in expected.values()) > 100
    cut = passages.cut_repeated_passages(docs)
    assert cut.columns == docs.columns
    for r in cut.collect():
        assert " ".join(WORD.findall(r.text or "")) == expected[r.doc_id][2]


def test_passages_are_told_apart_by_their_whole_hash(spark):
    # Made-up words; the first two windows share their anchor and the low 32 bits of their hash.
    tail = " ".join(f"same{k}" for k in range(12))
    rows = [(1, f"n117613 {tail}"), (2, f"n171792 {tail}"), (3, f"n171792 {tail} end")]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string").repartition(3)
    assert {r.doc_id: r.n_removed for r in passages.passage_digests(docs).collect()} == {1: 0, 2: 0, 3: 13}


def test_near_duplicates_match_plain_version(docs, texts):
    sets = {}
    for doc_id, text in texts.items():
        words = WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text))
        sets[doc_id] = {tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))} if words else set()
    group = {d: d for d in sets}
    for _ in sets:
        before = dict(group)
        for a in sets:
            for b in sets:
                if a < b and sets[a] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]):
                    group[a] = group[b] = min(group[a], group[b])
        if group == before:
            break
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in near_duplicates.similar_documents(docs).collect()}
    assert got == {d: (len(sets[d]), group[d]) for d in sets}
    kept = near_duplicates.drop_near_duplicates(docs)
    assert sorted(r.doc_id for r in kept.collect()) == sorted(set(group.values())) and kept.columns == docs.columns


def test_texts_under_one_id_are_compared_by_themselves(spark):
    a, b = (" ".join(f"{c}{k}" for k in range(60)) for c in "ab")
    rows = [(1, a), (1, b), (2, a + " more"), (3, b + " more"), (4, b), (4, b)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string").repartition(3)
    got = sorted((r.doc_id, r.component_id) for r in near_duplicates.similar_documents(docs).collect())
    assert got == [(1, 1), (1, 1), (2, 1), (3, 1), (4, 1), (4, 1)]
    # A text of its own stays although another text under its id is a copy.
    more = docs.union(spark.createDataFrame([(4, "own words " * 9)], docs.schema))
    kept = sorted((r.doc_id, r.text) for r in near_duplicates.drop_near_duplicates(more).collect())
    assert kept == [(1, a), (1, b), (4, "own words " * 9)]


def test_codec_matches_library_and_round_trips(docs, texts):
    library = Tokenizer.from_file(bpe.default_vocabulary())
    codec = bpe.load_codec()
    odd = ["<|endoftext|>a<|endoftext|>", "aaaa" * 99, "  x\r\n y", "½²Ⅷ ١٢", "\x1c\x85\xa0 z", "𝒳 中文 한국어 \U000107bb", "it's WE'LL _a_b 12ab"]
    for text, ids in zip(odd, codec.encode_batch(odd)):
        assert ids == library.encode(text, add_special_tokens=False).ids and codec.decode(ids) == text
    word = "".join(random.Random(5).choices("abcdefgh", k=60_000))
    long = [word, word[:-9] + "zz", word[:30_000], word[:30_000] + "é", word[:1], word[:2]]
    assert list(codec.encode_batch(long)) == [library.encode(text, add_special_tokens=False).ids for text in long]
    encoded = bpe.encode_documents(docs, codec)
    assert {r.doc_id: r.token_ids for r in encoded.collect()} == {
        d: library.encode(t, add_special_tokens=False).ids for d, t in texts.items()
    }
    assert {r.doc_id: r.text for r in bpe.decode_documents(encoded, codec).collect()} == texts


def test_packed_rows_lose_nothing(docs, texts):
    encoding = packing.load_encoding()
    found = {}
    for r in packing.pack_documents(docs, encoding, row_tokens=256).collect():
        ids, positions, ends = np.frombuffer(r.token_ids, "<i4"), np.frombuffer(r.position_ids, "<i4"), r.cumulative_lengths
        assert len(ids) == 256 and ends[0] == 0
        for doc_id, offset, a, b in zip(r.doc_ids, r.doc_offsets, ends, ends[1:]):
            found.setdefault(doc_id, {})[offset] = ids[a:b].tolist()
            assert positions[a:b].tolist() == list(range(b - a))
    joined = {d: [t for _, part in sorted(parts.items()) for t in part] for d, parts in found.items()}
    assert joined == {d: encoding.encode_ordinary(t) for d, t in texts.items() if t}


def test_best_fit_takes_the_tightest_row():
    assert packing.best_fit(np.array([6, 5, 4, 5, 3]), 10) == [[0, 2], [1, 3], [4]]


def test_mix_reaches_targets_and_repeats_whole_documents(docs):
    plan = {r.doc_id: r for r in mixing.mixing_plan(docs).collect()}
    sources = {r.source: (r.source_size, r.target) for r in plan.values()}
    assert sum(t for _, t in sources.values()) == pytest.approx(1.5 * sum(s for s, _ in sources.values()))
    assert all(t <= 2 * s + 1e-6 for s, t in sources.values())
    copies = Counter(r.doc_id for r in mixing.mix_sources(docs).collect())
    assert all(copies[d] == r.copies <= 2 for d, r in plan.items())


def test_targets_match_plain_filling(docs, texts):
    sizes = Counter()
    for r in docs.collect():
        sizes[r.source] += len(WORD.findall(r.text or ""))
    weights = dict(zip(sorted(sizes, key=lambda s: (s is None, s or "")), (3, 1, 2, 3)))
    left, target = 1.5 * sum(sizes.values()), {}
    while open_ := {s: w for s, w in weights.items() if s not in target}:
        share = {s: left * w / sum(open_.values()) for s, w in open_.items()}
        full = {s: 2 * sizes[s] for s in open_ if share[s] > 2 * sizes[s]} or share
        target |= full
        left -= sum(full.values())
    got = {r.source: (r.source_size, r.target) for r in mixing.mixing_plan(docs).collect()}
    assert {s: size for s, (size, _) in got.items()} == dict(sizes)
    assert {s: t for s, (_, t) in got.items()} == pytest.approx(target)


def test_statistics_match_plain_version(docs, texts):
    for r in quality.quality_verdicts(docs, None).collect():
        text = texts[r.doc_id]
        words = WORD.findall(text)
        runs = [tuple(words[i : i + 3]) for i in range(len(words) - 2)]
        often = Counter(runs)
        covered = {i + k for i, run in enumerate(runs) if often[run] > 1 for k in range(3)}
        lines = [line for line in text.split("\n") if WORD.search(line)]
        assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) == (
            len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(covered)
        )
        assert r.kept == (len(words) >= 50 and 2 * len(covered) <= len(words))


def test_character_runs_stay_within_their_text():
    import pyarrow as pa

    texts = ["abcdé中𝒳x", "", "é", "中𝒳", "abcd", "dcba", "x" * 9]
    (part,) = text_slices(pa.array(texts))
    grams, bounds = quality._character_grams(part)
    assert np.diff(bounds).tolist() == list(map(len, texts))
    for k, text in enumerate(texts):
        alone, _ = quality._character_grams(next(text_slices(pa.array([text]))))
        assert grams[bounds[k] : bounds[k + 1]].tolist() == alone.tolist()
    assert grams[bounds[4]] == grams[0] and grams[bounds[5]] != grams[0]


def test_quality_model_on_held_out_rows(spark):
    # Made-up prose against made-up junk of symbols.
    rng = random.Random(8)
    words = ["".join(rng.choice("abcdefgh") for _ in range(rng.randint(2, 7))) for _ in range(500)]
    rows = [(k, (" " if k % 2 else "$$$ ").join(rng.choice(words) for _ in range(80)), k % 2) for k in range(300)]
    frame = spark.createDataFrame(rows, "doc_id bigint, text string, quality int")
    model = quality.train_quality_model(frame.where("doc_id < 200"), frame.select("doc_id", "quality"))
    verdicts = {r.doc_id: r for r in quality.quality_verdicts(frame.where("doc_id >= 200"), model).collect()}
    assert all(r.kept == bool(d % 2) for d, r in verdicts.items())
    assert sorted(r.doc_id for r in quality.keep_good_documents(frame, model).collect()) == list(range(1, 300, 2))


def test_text_statistics(spark):
    text = "é b c é b c x\nsame line\nsame line\n\n\n#$ " + " ".join(f"w{k}" for k in range(60))
    frame = spark.createDataFrame([(1, text), (2, None)], "doc_id bigint, text string")
    a, b = sorted(quality.quality_verdicts(frame, None).collect())
    assert (a.n_words, a.n_symbols, a.n_dup_lines, a.n_repeat_words, a.kept) == (72, 2, 1, 6, True)
    assert a.word_chars == sum(map(len, WORD.findall(text)))
    assert (b.n_words, b.base_failed, b.kept) == (0, True, False)


def test_archives_read_back(spark):
    page = "<p>" + "équal page " * 20
    rows = [(k, f"http://x/{k}" if k else None, h) for k, h in enumerate([None, "", page, "short", "short", page, page + "!", page])]
    manifest = archives.write_archives(spark.createDataFrame(rows, "page_id bigint, url string, html string").repartition(3))
    got = {r.page_id: r for r in archives.read_archives(manifest).collect()}
    assert {p: r.refers_to for p, r in got.items() if r.record_type == "revisit"} == {5: 2, 7: 2}
    for page_id, url, html in rows:
        payload = (html or "").encode()
        r = got[page_id]
        assert (r.url, r.payload_bytes, r.payload_digest) == (url, len(payload), hashlib.sha256(payload).hexdigest())
        assert r.payload is None if r.record_type == "revisit" else bytes(r.payload) == payload


def test_archives_keep_every_payload_of_repeated_and_missing_ids(spark):
    a, b = "<p>one page</p>" * 10, "<p>another</p>" * 10
    rows = [(1, a), (2, a), (2, b), (None, a), (None, "short")]
    manifest = archives.write_archives(spark.createDataFrame(rows, "page_id bigint, html string").selectExpr("page_id", "'u' url", "html"))
    got = [(r.page_id, r.refers_to, r.payload and r.payload.decode()) for r in archives.read_archives(manifest).collect()]
    assert sorted(got, key=str) == sorted([(1, None, a), (2, 1, None), (2, None, b), (None, None, a), (None, None, "short")], key=str)


def test_nearest_neighbours_match_plain_search(spark):
    rng = np.random.default_rng(2)
    matrix = rng.standard_normal((400, 24))
    matrix[10:40] = matrix[10]
    rows = [(k, v.tolist()) for k, v in enumerate(matrix)] + [(900, None), (901, [0.0] * 24), (902, [float("nan")] * 24), (903, [1.0])]
    known = vectors.usable(spark.createDataFrame(rows, "vec_id bigint, embedding array<double>"))
    found = vectors.nearest_neighbours(vectors.build_index(known), known.where("vec_id % 20 = 0")).collect()
    hits = 0
    for query in range(0, 400, 20):
        distances = np.sqrt(((matrix - matrix[query]) ** 2).sum(axis=1))
        right = [k for k in np.lexsort((np.arange(400), distances)) if k != query][:10]
        own = sorted((r for r in found if r.query_id == query), key=lambda r: r.rank)
        assert [r.rank for r in own] == list(range(1, 11))
        hits += len({r.vec_id for r in own} & set(right))
    assert hits >= 0.9 * 200


def test_main_text_of_pages():
    page = (
        "<html><head><title>T</title><script>var a='<p>x</p>'</script></head><body><nav><a href=x>Menu</a></nav>"
        "<div class='cookie-notice'>We use cookies.</div><article><h1>A  title</h1><p>First &amp; long text, with\n<b>marks</b>; it goes on.<br>More."
        "<p>Second.</p><form><input>Send</form></article><div class=comments><p>Nice, thanks!</p></div><footer>&copy; me</footer>"
    )
    assert html_text.main_text(page) == "A title\n\nFirst & long text, with marks; it goes on. More.\n\nSecond."
    assert html_text.main_text(None) == html_text.main_text("") == html_text.main_text("<nav>a</nav>") == ""


def test_licences_by_sentence_rules(spark):
    mit = [s for s, i in licences.SENTENCES.items() if i in ("mit-grant", "mit-condition", "mit-warranty")]
    wrapped = ".\n".join(s.replace(" software ", "\n * software ", 1) for s in mit) + "."
    texts = [None, "", "Some text.\nLicensed under the Apache License, Version 2.0.\nMore", wrapped, ".\n".join(reversed(mit)), "a license"]
    rows = licences.scan_licences(spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string")).collect()
    assert [r.licences for r in sorted(rows)] == [[], [], ["Apache-2.0"], ["MIT"], [], []]
    assert all(re.search(licences.TRIGGERS, sentence) for sentence in licences.SENTENCES)


def test_tables_and_references_of_an_article_stay():
    prose = "Some text, with marks; it goes on, and on. " * 14
    cells = "".join(f"<tr><td>a{k}</td><td>{k}.5</td></tr>" for k in range(10))
    sources = "".join(f"<li><a href='/{k}'>{k} A source with a title of about sixty characters, like this</a></li>" for k in range(12))
    labels = "<div><a href='/s'>Share</a></div>"
    page = f"<article><p>{prose}</p><table>{cells}</table><p>{prose}</p><ul>{sources}</ul>{labels}</article>"
    text = html_text.main_text(page).split("\n\n")
    assert text[1:21] == [x for k in range(10) for x in (f"a{k}", f"{k}.5")]
    assert len(text) == 34 and text[-1].startswith("11 A source")


def test_wrappers_and_teasers_do_not_hide_the_main_text():
    prose = "Some text, with marks; it goes on, and on. " * 14
    body, rest = f"<p>{prose}</p><p>{prose}</p>", "<div class='site-sidebar'><p>Beside it. All of it.</p></div>"
    for name in ("has-sidebar", "no-sidebar", "content-with-comments", "sidebar-right", "elementor-widget"):
        for content in (body, f"<article>{body}</article>"):
            page = f"<body class='comments-open'><div class='{name}'>{content}{rest}</div><div class='comments'>{body}</div></body>"
            assert html_text.main_text(page) == f"{prose.strip()}\n\n{prose.strip()}"
    assert html_text.main_text(f"<form action='/'><div>{body}</div>{rest}</form>").count(prose.strip()) == 2
    assert prose.strip() in html_text.main_text(f"<div>{body}</div><article><p>A teaser.</p></article>")
    assert html_text.main_text("<div class='cookie-notice'>We use cookies. Accept them.</div>") == ""


GPL = """This program is free software{} you can redistribute it and/or modify
it under the terms of the GNU General Public License as published by
the Free Software Foundation{} either version {} of the License, or
(at your option) any later version."""
BSD = """Redistribution and use in source and binary forms, with or without
modification, are permitted provided that the following conditions are met:

1. Redistributions of source code must retain the above copyright notice, this
   list of conditions and the following disclaimer.

2. Redistributions in binary form must reproduce the above copyright notice,
   this list of conditions and the following disclaimer in the documentation
   and/or other materials provided with the distribution.
"""
CREATIVE_COMMONS = "This work is licensed under a Creative Commons Attribution{} 4.0 International License."
NOTICES = [
    ("MIT", "This project is licensed under the MIT License."),
    ("MIT", """Permission is hereby granted, free of charge, to any person obtaining a copy
of this software and associated documentation files (the "Software"), to deal
in the Software without restriction, including without limitation the rights
to use, copy, modify, merge, publish, distribute, sublicense, and/or sell
copies of the Software, and to permit persons to whom the Software is
furnished to do so, subject to the following conditions:

The above copyright notice and this permission notice shall be included in all
copies or substantial portions of the Software.

THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR
IMPLIED, INCLUDING BUT NOT LIMITED TO THE WARRANTIES OF MERCHANTABILITY,
FITNESS FOR A PARTICULAR PURPOSE AND NONINFRINGEMENT. IN NO EVENT SHALL"""),
    ("Apache-2.0", """Licensed under the Apache License, Version 2.0 (the "License");
you may not use this file except in compliance with the License.
You may obtain a copy of the License at"""),
    ("BSD-2-Clause", BSD),
    ("BSD-3-Clause", BSD + """
3. Neither the name of the copyright holder nor the names of its
   contributors may be used to endorse or promote products derived from
   this software without specific prior written permission."""),
    ("GPL-2.0", "This work is licensed under the GNU General Public License, version 2."),
    ("GPL-2.0-or-later", GPL.format(";", ";", 2)),
    ("GPL-3.0", "This work is licensed under the GNU General Public License, version 3."),
    ("GPL-3.0-or-later", GPL.format(":", ",", 3)),
    ("MPL-2.0", """This Source Code Form is subject to the terms of the Mozilla Public
License, v. 2.0. If a copy of the MPL was not distributed with this
file, You can obtain one at https://mozilla.org/MPL/2.0/."""),
    ("ISC", """Permission to use, copy, modify, and/or distribute this software for any
purpose with or without fee is hereby granted, provided that the above
copyright notice and this permission notice appear in all copies."""),
    ("CC-BY-4.0", CREATIVE_COMMONS.format("")),
    ("CC-BY-SA-4.0", CREATIVE_COMMONS.format("-ShareAlike")),
    ("CC-BY-NC-4.0", CREATIVE_COMMONS.format("-NonCommercial")),
]


def test_licences_by_their_original_notices(spark):
    texts = [text for _, text in NOTICES] + ["/*\n * " + text.replace("\n", "\n * ") + "\n */" for _, text in NOTICES]
    rows = licences.scan_licences(spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string")).collect()
    assert [r.licences for r in sorted(rows)] == [[name] for name, _ in NOTICES] * 2
    assert {name for name, _ in NOTICES} == {name for name, _ in licences.RULES}


def test_empty_tables(spark, docs):
    empty = docs.limit(0)
    for result in (
        passages.passage_digests(empty), passages.cut_repeated_passages(empty), near_duplicates.similar_documents(empty),
        mixing.mix_sources(empty), packing.pack_documents(empty, packing.load_encoding()), licences.scan_licences(empty),
        bpe.encode_documents(empty, bpe.load_codec()), quality.quality_verdicts(empty, None),
    ):
        assert result.count() == 0
