"""Corpus operators on small tables built here, against brute force or exact round trips."""

from __future__ import annotations

import os
import zlib

import numpy as np
import pytest

from almoner.llm import chat_perspectives, decontaminate, jaccard_join, language_id, license_scan, license_texts, line_dedup, packing
from almoner.llm import substring_dedup, suffix_dedup, top_inner_product

DOCS = "doc_id long, text string, n_lines string"
LONG = " ".join(f"word{i}" for i in range(60))


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(1, LONG, "x"), (2, LONG + " more", "x"), (3, LONG, None), (4, None, "x"), (5, "", "x"), (6, "One two", "x"), (7, "one TWO", "x")]
    return spark.createDataFrame(rows, DOCS)


def test_near_duplicates_share_a_component(docs):
    got = {r.doc_id: r.component_id for r in jaccard_join.jaccard_components(docs).collect()}
    assert got == {1: 1, 2: 1, 3: 1, 4: 4, 5: 5, 6: 6, 7: 6}
    assert sorted(r.doc_id for r in jaccard_join.keep_one_per_component(docs).collect()) == [1, 4, 5, 6]
    assert jaccard_join.jaccard_components(docs.limit(0)).count() == 0


def test_benchmark_windows_and_short_items_are_found(spark, docs):
    items = spark.createDataFrame([(1, " ".join(LONG.split()[20:32])), (2, "ONE, two"), (3, None)], "item_id long, text string")
    got = {r.doc_id: (r.n_words, r.n_hit, r.n_items) for r in decontaminate.contamination(docs, items).collect()}
    assert got == {1: (60, 12, 1), 2: (61, 12, 1), 3: (60, 12, 1), 4: (0, 0, 0), 5: (0, 0, 0), 6: (2, 2, 1), 7: (2, 2, 1)}


def test_languages_of_unseen_texts(spark):
    seen = [("the house and the garden of the king", "en"), ("das haus und der garten des königs", "de")] * 3
    labelled = spark.createDataFrame(seen, "text string, lang string")
    new = spark.createDataFrame([(1, "the garden and the house"), (2, "der garten und das haus"), (3, "12 + 3"), (4, None)], "doc_id long, text string")
    got = {r.doc_id: r.lang_pred for r in language_id.identify_language(new, labelled).collect()}
    assert got == {1: "en", 2: "de", 3: "und", 4: "und"}


def test_unlabelled_texts_are_kept(spark):
    rows = [(1, "the garden", None), (2, "12 + 3", None), (3, None, None), (4, "das haus", None)]
    table = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    assert {r.doc_id for r in language_id.drop_unidentified(table).collect()} == {1, 4}


def test_repeated_lines_go_with_their_variants(spark):
    line = "this line is long enough to be compared with the others"
    rows = [(1, line + "\nown", "x"), (2, "start\n" + line.replace("long", "lng"), "x"), (3, line + "\n" + line, "x"), (4, None, "x")]
    got = {r.doc_id: r.text for r in line_dedup.drop_repeated_lines(spark.createDataFrame(rows, DOCS)).collect()}
    assert got == {1: line + "\nown", 2: "start", 3: "", 4: None}


def test_short_lines_go_only_when_equal(spark):
    rows = [(1, "All rights reserved.\n\nown 1", "x"), (2, "own 2\n\n All rights reserved.\nAll rights reserved", "x")]
    got = {r.doc_id: (r.text, r.n_removed) for r in line_dedup.drop_repeated_lines(spark.createDataFrame(rows, DOCS)).collect()}
    assert got == {1: (rows[0][1], 0), 2: ("own 2\n\nAll rights reserved", 1)}


def test_every_line_pair_within_the_edit_limit_is_found(spark):
    rng = np.random.default_rng(3)
    base = ["".join(rng.choice(list("abcd"), 12)) for _ in range(8)]
    texts = sorted({b[:i] + c + b[i + d :] for b in base for i in (0, 3, 7, 11) for d in (0, 1, 2) for c in ("", "x")})
    lines = spark.createDataFrame(list(enumerate(texts)), "id long, line string")

    def distance(a, b):
        row = list(range(len(b) + 1))
        for i, x in enumerate(a, 1):
            row, old = [i], row
            for j, y in enumerate(b, 1):
                row.append(min(old[j] + 1, row[-1] + 1, old[j - 1] + (x != y)))
        return row[-1]

    want = {(i, j) for j in range(len(texts)) for i in range(j) if distance(texts[i], texts[j]) <= 2}
    assert {(min(r), max(r)) for r in line_dedup.similar_lines(lines).collect()} == want


def test_pieces_tile_documents_and_sequences(docs):
    file = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    rows = packing.pack(docs, file, length=64).collect()
    for key, at in (("doc_id", "start"), ("sequence_id", "offset")):
        for k in {r[key] for r in rows}:
            parts = sorted((r[at], r.length) for r in rows if r[key] == k)
            assert [p[0] for p in parts] == [sum(n for _, n in parts[:i]) for i in range(len(parts))]
            assert key == "doc_id" or sum(n for _, n in parts) <= 64
    assert [r.ids_crc32 for r in rows if r.doc_id == 4] == [zlib.crc32(b"\1\0\0\0")]


def test_words_are_coded_once_and_as_in_their_text():
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    coder = packing.WordCoder(tokenizer)
    # Made-up texts with unusual white space, contractions and an end marker.
    texts = ["It's  a\n  b, c\x1c!\u3000\u00e9t\u00e9  ", "x\u0301,y \u00bd1 <|endoftext|>  z_\t q", "", " \n ", "it's " * 50]
    for _ in range(2):
        assert [x.tolist() for x in coder.ids(texts)] == [tokenizer.encode(t).ids for t in texts]
    assert len(coder.known) < 40


def test_search_equals_brute_force(spark):
    rng = np.random.default_rng(5)
    x = rng.normal(size=(60, 8))
    rows = [(i, [float(c) for c in v]) for i, v in enumerate(x)] + [(60, None), (61, [None]), (62, [float("nan")])]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    got = top_inner_product.top_inner_products(table, table.where("vec_id % 20 = 0"), 5).collect()
    v = np.floor(x * 64).astype(int)
    want = {(q, k + 1, j, s) for q in (0, 20, 40) for k, (s, j) in enumerate(sorted(((int(v[q] @ v[j]), j) for j in range(60) if j != q), key=lambda t: (-t[0], t[1]))[:5])}
    assert {tuple(r) for r in got} == want


def test_chat_from_both_sides(spark):
    # Made-up turns for this test.
    turns = spark.createDataFrame([(1, 0, "user", "Hi"), (1, 1, "assistant", "Hello"), (1, 2, "user", None)], "conv_id long, turn long, role string, text string")
    rows = chat_perspectives.rotate_perspectives(turns).collect()
    learned = {(r.participant, r.turn): r.segment[r.mask_start : r.mask_end] for r in rows}
    assert learned == {("user", 0): "Hi", ("user", 1): "", ("user", 2): "", ("assistant", 0): "", ("assistant", 1): "Hello", ("assistant", 2): ""}


def test_turns_without_a_role_stay_as_context(spark):
    # Made-up turns for this test.
    turns = spark.createDataFrame([(1, 0, None, "Hi"), (1, 1, "assistant", "Hello")], "conv_id long, turn long, role string, text string")
    rows = chat_perspectives.rotate_perspectives(turns).orderBy("turn").collect()
    assert [(r.participant, r.segment, r.segment[r.mask_start : r.mask_end]) for r in rows] == [
        ("assistant", "<|user|>\nHi\n", ""), ("assistant", "<|assistant|>\nHello\n", "Hello"),
    ]


def test_repeated_passage_goes_and_the_rest_stays(spark):
    rng = np.random.default_rng(1)
    passage = " ".join("".join(rng.choice(list("abcdeé"), 6)) for _ in range(150))
    rows = [(1, "First. " + passage), (2, "Second opening. " + passage + " Own end."), (3, None)]
    got = {r.doc_id: r for r in substring_dedup.drop_repeated_chunks(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert got[1].text == rows[0][1] and got[3].text is None
    assert got[2].text.startswith("Second") and got[2].text.endswith("Own end.") and got[2].n_removed > 600


def test_copied_passages_share_chunks_wherever_they_stand():
    rng = np.random.default_rng(2)
    noise = lambda n: bytes(rng.integers(97, 123, n).astype(np.uint8))

    def chunks(text):
        ends = substring_dedup.chunk_ends(text)
        return {text[a:b] for a, b in zip([0, *ends], ends)}

    for _ in range(300):
        passage = noise(300)
        assert chunks(noise(rng.integers(100, 600)) + passage + noise(300)) & chunks(noise(rng.integers(100, 600)) + passage + noise(300))


def test_short_texts_and_last_bytes_go_when_repeated(spark):
    rows = [(1, "A short text."), (2, "A short text."), (3, LONG), (4, LONG)]
    got = {r.doc_id: r.text for r in substring_dedup.drop_repeated_chunks(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert got == {1: "A short text.", 2: "", 3: LONG, 4: ""}


def test_repeated_strings_equal_brute_force(spark):
    rng = np.random.default_rng(11)
    base = ["".join(rng.choice(list("abé "), 60)) for _ in range(4)]
    texts = [base[0], base[1] + base[0][5:50], "a" * 50, None, "", base[0][:30] + "x" + base[0][31:], base[2] + base[2] + base[3], base[3][7:]]
    seen, want = set(), {}
    for i, text in enumerate(texts):
        data = (text or "").encode()
        gone = set()
        for s in range(len(data) - 11):
            if data[s : s + 12] in seen:
                gone.update(range(s, s + 12))
            seen.add(data[s : s + 12])
        want[i] = (len(data), bytes(b for j, b in enumerate(data) if j not in gone), sum(j - 1 not in gone for j in gone))
    table = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    rows = suffix_dedup.drop_repeated_strings(table, length=12).collect()
    assert {r.doc_id: (r.n_bytes, bytes(r.kept), len(r.removed)) for r in rows} == want
    assert suffix_dedup.drop_repeated_strings(table.limit(0)).count() == 0


def test_licence_notices_are_told_from_prose(spark):
    prose = "The garden behind the house was open to all.\nHer driving license was renewed in spring."
    rows = [
        (1, prose + "\n\nReleased under the MIT License."), (2, "Licensed under CC BY-NC 4.0."), (3, prose), (4, None), (5, ""),
        (6, "Code is distributed under the GNU General Public License, version 3.\nLicensed under the Apache License, Version 2.0."),
    ]
    got = license_scan.scan_licences(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert {r.doc_id: (r.n_paragraphs, [(x.paragraph, x.family) for x in r.licences]) for r in got} == {
        1: (3, [(2, "MIT")]), 2: (1, [(0, "CC-BY-NC")]), 3: (2, []), 4: (0, []), 5: (0, []), 6: (2, [(0, "GPL"), (1, "Apache")]),
    }


def test_licence_texts_and_tags_are_found(spark):
    mit = license_texts.TEXTS["MIT"][0]
    rows = [
        (1, "Copyright 2021 The Authors. All rights reserved. Released under the MIT License."), (2, "// SPDX-License-Identifier: MPL-2.0"),
        (3, f"A tool for gardens. {mit}"), (4, license_texts.TEXTS["GPL"][0]), (5, "to deal in the Software without restriction, including"), (6, "Mit."),
    ]
    got = license_scan.scan_licences(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert {r.doc_id: [x.family for x in r.licences] for r in got} == {1: ["MIT"], 2: ["MPL"], 3: ["MIT"], 4: ["GPL"], 5: ["MIT"], 6: []}


def test_blank_lines_of_crlf_texts_stay(spark):
    rows = [(1, "own 1\r\n\r\nAll rights reserved.\r\n\r\nend 1", "x"), (2, "own 2\r\n\r\nAll rights reserved.\n\r\nend 2", "x")]
    got = {r.doc_id: r.text for r in line_dedup.drop_repeated_lines(spark.createDataFrame(rows, DOCS)).collect()}
    assert got == {1: rows[0][1], 2: "own 2\r\n\r\n\r\nend 2"}


def test_set_phrases_stay_and_copied_passages_go(spark):
    rng = np.random.default_rng(12)
    prose = lambda n: " ".join("".join(rng.choice(list("abcdefgh"), 5)) for _ in range(n))
    passage, phrase = prose(80), prose(12)
    rows = [(1, f"{prose(60)} {phrase} {prose(60)} {passage} {prose(30)}"), (2, f"{prose(60)} {phrase} {prose(60)}"), (3, f"{prose(60)} {passage} {prose(60)}")]
    got = {r.doc_id: r for r in substring_dedup.drop_repeated_chunks(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert [got[i].n_removed for i in (1, 2)] == [0, 0] and got[2].text == rows[1][1]
    assert 0.7 * len(passage) < got[3].n_removed <= len(passage) + 2


def test_passages_are_compared_in_one_shuffle(spark):
    # Made-up texts: one passage in all of them, in no order of doc_id, and one row twice.
    passage = " ".join(f"word{i}" for i in range(60))
    rows = [(i, f"{i * 7919} own start of text {i} {passage}") for i in (5, 3, 9, 3, 1, 7)]
    out = substring_dedup.drop_repeated_chunks(spark.createDataFrame(rows, "doc_id long, text string").coalesce(1))
    assert out._jdf.queryExecution().optimizedPlan().toString().count("MapInArrow") == 1
    assert sorted((r.doc_id, r.n_removed > 300) for r in out.collect()) == [(1, False), (3, True), (3, True), (5, True), (7, True), (9, True)]


def test_of_different_texts_no_segment_is_stored(spark, monkeypatch):
    rng, stored = np.random.default_rng(4), []
    monkeypatch.setattr(suffix_dedup, "staged", lambda df, purpose: stored.append(df) or df)
    # Made-up texts of random letters.
    rows = [(i, "".join(rng.choice(list("abcdefgh "), 400))) for i in range(5)]
    out = suffix_dedup.drop_repeated_strings(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert [r.removed for r in out] == [[]] * 5
    assert [df.count() for df in stored] == [0]
