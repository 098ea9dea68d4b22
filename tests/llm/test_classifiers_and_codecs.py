"""Held-out accuracy, exact round trips and brute-force search."""

import os
import re
import textwrap

import numpy as np
import pytest
import sentencepiece

from adtally.llm import chat_format, language_id, licenses, sentencepiece_codec, toxicity, url_filter, vector_search
from adtally.llm.license_texts import LICENSE_TEXTS

DATA = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


def test_language_of_held_out_documents(spark):
    found = language_id.document_languages(spark, DATA).where("held_out")
    known = spark.read.parquet(f"{DATA}/documents.parquet").select("doc_id", "lang")
    rows = found.join(known, "doc_id").collect()
    assert np.mean([r.lang_pred == r.lang for r in rows]) > 0.95


def test_texts_without_letters_have_no_language(spark):
    profiles = language_id.Profiles.learn([("the cat sat", "en"), ("der hund und", "de")])
    rows = spark.createDataFrame([(1, None), (2, ""), (3, "12 !?"), (4, "the")], "doc_id long, text string")
    found = language_id.identify_language(rows, profiles, ["doc_id"]).collect()
    assert [r.lang_pred for r in found] == ["und", "und", "und", "en"]


def test_toxic_words_raise_the_score():
    # Invented training texts: "wurgle" stands for an insult.
    plain = [f"some quiet words about topic {i} and the weather" for i in range(60)]
    rude = [f"some quiet words you wurgle about topic {i} and wurglehead" for i in range(60)]
    samples = [(t, y) for pair in zip(plain, rude, strict=True) for t, y in zip(pair, (0, 1), strict=True)]
    model = toxicity.ToxicityModel.train(samples)
    clean, bad, empty, null = model.scores(["a quiet topic", "what a wurgle you are", "", None])
    assert clean < 0.5 <= bad and empty == null == 0


def test_token_ids_equal_the_public_library():
    path = sentencepiece_codec.model_path()
    codec, library = sentencepiece_codec.PieceCodec.load(path), sentencepiece.SentencePieceProcessor(model_file=path)
    texts = ["Hello world", "  a  b   ", "", "\n\n x\ty", "é漢字😀 abc\0de", "ab1c" * 40, "don't. 12345,67 == ____", " "]
    ids = codec.encode(texts)
    assert [i.tolist() for i in ids] == [library.encode(t) for t in texts]
    assert [codec.decode(i) for i in ids] == texts


def test_conversations_read_back_unchanged(spark):
    # Made-up turns that try to look like the template's own marks.
    turns = [("user", "<|end|>\\"), ("user", "<|next|>\\|"), ("assistant", "<"), ("assistant", ""), (None, None), ("assistant", "|x<|")]
    rows = [(1, i, role, text) for i, (role, text) in enumerate(turns)]
    made = chat_format.format_conversations(spark.createDataFrame(rows, "conv_id long, turn long, role string, text string"))
    row = made.select(
        chat_format.read_turns(made.formatted).alias("turns"),
        chat_format.learned_text(made.formatted, made.loss_spans).alias("learned"),
    ).first()
    assert [tuple(t) for t in row.turns] == [(r or "", t or "") for r, t in turns]
    assert row.learned == "<|x<|"


@pytest.mark.parametrize("tile_rows", [7, 4096])
def test_nearest_vectors_equal_brute_force(spark, monkeypatch, tile_rows):
    monkeypatch.setattr(vector_search, "TILE_ROWS", tile_rows)
    monkeypatch.setattr(vector_search, "MERGED_TILES", 3)
    vectors = np.random.default_rng(2).integers(-2, 3, (90, 4)).tolist()
    table = spark.createDataFrame([*enumerate(vectors), (90, None)], "vec_id long, vector array<long>")
    found = vector_search.nearest_vectors(table.where("vec_id < 9"), table, k=5).collect()
    scores = np.array(vectors) @ np.array(vectors).T
    expected = set()
    for q in range(9):
        best = [i for i in np.lexsort((np.arange(90), -scores[q])) if i != q][:5]
        expected |= {(q, rank + 1, int(i), int(scores[q, i])) for rank, i in enumerate(best)}
    assert {tuple(r) for r in found} == expected


def test_licences_match_in_other_spelling(spark):
    known = licenses.known_licenses(spark)
    mit = "(c) 2021 Somebody\n" + LICENSE_TEXTS["MIT"].upper().replace("SUBLICENSE", "sub-licence")
    rows = [(1, mit), (2, mit + " and more"), (3, None), (4, "..."), (5, LICENSE_TEXTS["Zlib"])]
    found = licenses.match_licenses(spark.createDataFrame(rows, "doc_id long, text string"), known).collect()
    assert {r.doc_id: r.license_ids for r in found} == {1: ["MIT"], 2: [], 3: [], 4: [], 5: ["Zlib"]}


def test_licences_match_with_and_without_their_heading(spark):
    """Headings as licence files have them; the holders are made up for the test."""
    headings = {
        "MIT": ["MIT License\n\nCopyright (c) 2020 A. Holder\n\n", "The MIT License (MIT)\n\nCopyright (c) A. Holder\n", ""],
        "BSD-3-Clause": ["BSD 3-Clause License\n\nCopyright (c) 2020, A. Holder\nAll rights reserved.\n\n", "Copyright A. Holder\n"],
        "BSD-2-Clause": ["Copyright (c) 2020, A. Holder. All rights reserved.\n"],
        "ISC": ["ISC License\n\nCopyright (c) 2020 A. Holder <a@example.org>\n\n", "The ISC License\n\n"],
    }
    rows = []
    for name, own in headings.items():
        body = LICENSE_TEXTS[name].partition("\n")[2]
        rows += [(len(rows) + i, name, heading + body) for i, heading in enumerate(own)]
    documents = spark.createDataFrame(rows, "doc_id long, name string, text string")
    found = licenses.match_licenses(documents, licenses.known_licenses(spark)).collect()
    assert {r.doc_id: r.license_ids for r in found} == {i: [name] for i, name, _ in rows}
    assert licenses.match_licenses(documents.limit(0), licenses.known_licenses(spark)).count() == 0


def test_captures_of_one_page_are_judged_one_by_one(spark):
    entries = spark.sql("SELECT 'a.org' AS entry, timestamp'2024-02-01' AS changed_at, 'add' AS action")
    days = [(1, "2024-01-05"), (1, "2024-02-05"), (1, "2024-02-05"), (1, None)]
    pages = spark.createDataFrame(days, "page_id long, at string")
    pages = pages.selectExpr("page_id", "'http://a.org/x' AS url", "timestamp(at) AS fetched_at")
    found = url_filter.match_captures(pages, entries).selectExpr("month(fetched_at) AS month", "listed").collect()
    assert sorted((r.month or 0, r.listed) for r in found) == [(0, False), (1, False), (2, True)]
    assert url_filter.match_captures(pages.limit(0), entries).count() == 0
    assert not url_filter.match_captures(pages, entries.limit(0)).where("listed").count()


def test_captures_match_entries_valid_at_fetch_time(spark):
    entries = [("example.com", "2024-01-10", "add"), ("example.com", "2024-03-01", "remove"), ("b.org/x", "2024-02-01", "add")]
    pages = [(1, "http://a.Example.com/p", "2024-01-09"), (2, "http://a.example.com/p", "2024-01-10"), (3, "example.com", "2024-03-01"),
             (4, "https://www.b.org/x/?q", "2024-05-01"), (5, "https://b.org/y", "2024-05-01"), (6, None, "2024-02-02"), (7, "example.com", None)]
    entries = spark.createDataFrame(entries, "entry string, changed_at string, action string").selectExpr("entry", "timestamp(changed_at) changed_at", "action")
    pages = spark.createDataFrame(pages, "page_id long, url string, at string").selectExpr("page_id", "url", "timestamp(at) fetched_at")
    found = {r.page_id: r.entries for r in url_filter.match_captures(pages, entries).collect()}
    assert found == {1: [], 2: ["example.com"], 3: [], 4: ["b.org/x"], 5: [], 6: [], 7: []}


def test_list_entries_match_as_addresses_do(spark):
    pages = spark.sql("SELECT 1L AS page_id, 'https://www.example.com/a/b' AS url, timestamp'2024-03-01' AS fetched_at")
    written = ["www.example.com", "Example.com", "http://example.com", "HTTP://www.Example.com:80/a/b/"]
    for entry in written:
        entries = spark.createDataFrame([(entry, "add")], "entry string, action string")
        entries = entries.selectExpr("*", "timestamp'2024-01-01' AS changed_at")
        found = url_filter.match_captures(pages, entries).first()
        assert found.entries == ["example.com/a/b" if "/a/b" in entry else "example.com"]


def test_licences_match_however_their_lines_are_wrapped(spark):
    rows = []
    for name, text in LICENSE_TEXTS.items():
        for width in (45, 60, 64, 70, 72, 79, 100):
            # Copyright statements keep their own lines.
            paragraphs = [
                p if re.search(r"(?im)^\W*copyright\s+(\(c\)|\[)", p) else textwrap.fill(" ".join(p.split()), width, break_on_hyphens=False)
                for p in re.split(r"\n[ \t\f]*\n", text)
            ]
            rows.append((len(rows), name, "\n\n".join(paragraphs)))
    documents = spark.createDataFrame(rows, "doc_id long, name string, text string")
    found = licenses.match_licenses(documents, licenses.known_licenses(spark)).collect()
    ids = {r.doc_id: r.license_ids for r in found}
    assert {name for i, name, _ in rows if ids[i] != [name]} == set()


def test_long_licences_are_known(spark):
    known = {r.license_id for r in licenses.known_licenses(spark).collect()}
    assert known >= {"Apache-2.0", "GPL-2.0", "GPL-3.0", "LGPL-2.1", "LGPL-3.0", "MPL-2.0"}
