"""Operators on documents against plain versions, over odd rows and empty tables."""

import hashlib
import os
import re
import zlib
from collections import Counter

import pytest
from tokenizers import Tokenizer

from spamsift.llm import decontamination, licenses, near_dedup, packing, quality, sharding, substring, suffix_dedup, token_counts

PLAIN = str.maketrans({chr(65 + i): chr(97 + i) for i in range(26)})


def spaced(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def plain(text):
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").translate(PLAIN))


def by_id(df):
    rows = df.collect()
    found = {r[0]: tuple(r[1:]) for r in rows}
    assert len(found) == len(rows)
    return found


@pytest.fixture(scope="session")
def texts(odd_docs):
    return {r.doc_id: r.text for r in odd_docs.collect()}


def test_near_duplicates_match_all_pairs(odd_docs, texts):
    sets = {}
    for i, text in texts.items():
        split = spaced((text or "").translate(PLAIN))
        sets[i] = {tuple(split[j:j + 4]) for j in range(max(1, len(split) - 3))} if split else set()
    group = {i: i for i in sets}
    for _ in sets:
        for i in sets:
            for j in sets:
                if sets[i] and sets[j] and 100 * len(sets[i] & sets[j]) >= 80 * len(sets[i] | sets[j]):
                    group[i] = group[j] = min(group[i], group[j])
    want = {i: (len(sets[i]), group[i], group[i] == i) for i in sets}
    assert by_id(near_dedup.near_duplicates(odd_docs, width=4)) == want


def test_near_duplicates_without_ids(spark):
    rows = [(None, "a b c d e f"), (3, "a b c d e f"), (None, "nobody else has these words")]
    found = near_dedup.near_duplicates(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted((r.component_id or 0, r.kept) for r in found) == [(0, True), (3, False), (3, True)]


def test_repeated_passages_match_window_counts(odd_docs, texts):
    split = {i: spaced(t) for i, t in texts.items()}
    seen = Counter(tuple(w[j:j + 35]) for w in split.values() for j in range(len(w) - 34))
    want = {}
    for i, w in split.items():
        gone = {k for j in range(len(w) - 34) if seen[tuple(w[j:j + 35])] > 1 for k in range(j, j + 35)}
        left = " ".join(x for k, x in enumerate(w) if k not in gone)
        want[i] = (len(w), len(gone), hashlib.sha256(left.encode()).hexdigest())
    assert by_id(substring.passage_digests(substring.cut_repeated_passages(odd_docs))) == want


def test_text_without_repeats_stays_as_it_is(spark):
    text = "  two  lines\n\n" + " ".join(map(str, range(50))) + "\n"
    cut = substring.cut_repeated_passages(spark.createDataFrame([(1, text)], "doc_id long, text string")).first()
    assert (cut.rest, cut.n_removed) == (text, 0)


def plain_earlier_strings(texts):
    seen, want = set(), {}
    for i in sorted(texts):
        data = (texts[i] or "").encode()
        gone = bytearray(len(data))
        for j in range(len(data) - 99):
            if data[j:j + 100] in seen:
                gone[j:j + 100] = b"\1" * 100
            seen.add(data[j:j + 100])
        runs = len([x for x in bytes(gone).split(b"\0") if x])
        want[i] = (len(data), sum(gone), runs, hashlib.sha256(bytes(x for x, g in zip(data, gone) if not g)).hexdigest())
    return want


def test_earlier_strings_match_a_scan_in_order(odd_docs, texts):
    want = plain_earlier_strings(texts)
    assert by_id(suffix_dedup.string_digests(suffix_dedup.drop_earlier_strings(odd_docs))) == want


def test_a_phrase_in_every_document_is_split_over_tasks(spark, monkeypatch):
    # Texts made up for the test: a phrase of 60, 90 or 130 bytes between words that differ, and some whole copies.
    phrase = "a phrase that is found in nearly every single document of this corpus, and then goes on for some more words until it ends."
    rows = [(i, f"{i % 90} {i * i % 97} head {hash((i % 90, 1)) % 10**9} {phrase[:(60, 90, 130)[i % 3]]} {i % 7} tail {i % 90} {i * 7 % 89} " * 2) for i in range(200)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    monkeypatch.setattr(suffix_dedup, "_PART", 3000)
    monkeypatch.setattr(suffix_dedup, "_BLOCK", 1000)
    assert by_id(suffix_dedup.string_digests(suffix_dedup.drop_earlier_strings(docs))) == plain_earlier_strings(dict(rows))


def test_benchmark_text_matches_every_window(spark, odd_docs, texts):
    items = [(1, " ".join(f"WORD{i}" for i in range(10, 40))), (2, "élève naïve"), (3, None), (20, "one"), (None, "alpha beta"), (2, "now")]
    windows = {}
    for i, text in items:
        w = plain(text)
        for j in range(max(1, len(w) - 12) if w else 0):
            windows.setdefault(tuple(w[j:j + 13]), set()).add(i)
    want = {}
    for i, text in texts.items():
        w, hit, found = plain(text), set(), set()
        for window, ids in windows.items():
            for j in range(len(w) - len(window) + 1):
                if tuple(w[j:j + len(window)]) == window:
                    hit |= set(range(j, j + len(window)))
                    found |= ids - {None}
        want[i] = (len(w), len(hit), len(found), hashlib.sha256(",".join(sorted(map(str, found))).encode()).hexdigest(),
                   bool(hit) and 20 * len(hit) >= len(w))
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    assert by_id(decontamination.contamination_report(decontamination.find_benchmark_text(odd_docs, benchmark))) == want


def test_benchmark_in_several_passes(spark, odd_docs, monkeypatch):
    benchmark = spark.createDataFrame([(i, f"word{i} word{i + 1}") for i in range(30)], "item_id long, text string")
    whole = by_id(decontamination.find_benchmark_text(odd_docs, benchmark))
    monkeypatch.setattr(decontamination, "PASS_BYTES", 100)
    assert by_id(decontamination.find_benchmark_text(odd_docs, benchmark)) == whole


def test_token_counts_match_the_tokenizer(odd_docs, texts, tokenizers):
    path = os.path.join(tokenizers, "byte_bpe_50k.json")
    whole = Tokenizer.from_file(path)
    want = {i: (len((t or "").encode()), len(whole.encode(t or "", add_special_tokens=False).ids)) for i, t in texts.items()}
    assert by_id(token_counts.count_tokens(odd_docs, path)) == want


def test_rare_pre_tokens_are_joined(odd_docs, tokenizers, monkeypatch):
    path = os.path.join(tokenizers, "byte_bpe_50k.json")
    common = by_id(token_counts.count_tokens(odd_docs, path))
    monkeypatch.setattr(token_counts, "COMMON", 20)
    assert by_id(token_counts.count_tokens(odd_docs, path)) == common


def test_packing_keeps_every_token(odd_docs, texts, tokenizers):
    path = os.path.join(tokenizers, "word_bpe_49k.json")
    whole = Tokenizer.from_file(path)
    rows = packing.pack_sequences(odd_docs, path, capacity=64).collect()
    lengths, filled = Counter(), {}
    for r in sorted(rows, key=lambda r: (r.sequence_id, r.offset)):
        assert r.offset == filled.get(r.sequence_id, 0) and r.start == 64 * r.piece
        filled[r.sequence_id] = r.offset + r.length
        lengths[r.doc_id] += r.length
    assert lengths == {i: len(whole.encode(t or "", add_special_tokens=False).ids) + 1 for i, t in texts.items()}
    # No two sequences would fit into one.
    assert max(filled.values()) <= 64 < sum(sorted(filled.values())[:2])


def test_shards_keep_equal_texts_together_and_number_their_rows(odd_docs, texts):
    rows = sharding.deal_into_shards(odd_docs, shards=3).collect()
    assert len(rows) == len(texts)
    shard_of, slots = {}, {}
    for r in rows:
        text = texts[r.doc_id] or ""
        assert r.size == len(text.encode()) + 1 and shard_of.setdefault(text, r.shard) == r.shard
        assert r.text_crc32 == zlib.crc32(text.encode())
        slots.setdefault(r.shard, []).append(r.slot)
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())


def test_shards_are_even_beside_a_large_group(spark):
    # Made-up texts of 1 to 499 characters; a fifth of all bytes belong to copies of one text.
    rows = [(i, f"{i} ".ljust(i * 7919 % 499 + 1, "x")) for i in range(2000)] + [(2000 + i, "copy " * 50) for i in range(500)]
    dealt = sharding.deal_into_shards(spark.createDataFrame(rows, "doc_id long, text string"), shards=3).collect()
    loads = Counter()
    for r in dealt:
        loads[r.shard] += r.size
    assert len(dealt) == len(rows) and len(loads) == 3
    assert max(loads.values()) - min(loads.values()) <= 0.01 * sum(loads.values()) / 3
    assert len({r.shard for r in dealt if r.doc_id >= 2000}) == 1


def test_quality_counts_match_plain_ones(odd_docs, texts):
    want = {}
    for i, text in texts.items():
        w, lines = spaced(text), [x for x in (text or "").split("\n") if spaced(x)]
        seen = Counter(tuple(w[j:j + 8]) for j in range(len(w) - 7))
        again = {k for j in range(len(w) - 7) if seen[tuple(w[j:j + 8])] > 1 for k in range(j, j + 8)}
        want[i] = (len(w), sum(map(len, w)), len(re.findall(r"[#*$%&|<>]", text or "")), len(lines) - len(set(lines)), len(again),
                   len(w) < 20 or 100 * len(again) > 30 * len(w))
    judged = quality.judge_quality(odd_docs)
    assert judged.select("document.*").columns == odd_docs.columns
    assert {i: r[:6] for i, r in by_id(quality.quality_report(judged)).items()} == want


def test_short_menus_are_refused_and_short_prose_is_kept(spark):
    # Made-up texts: in prose every fourth word is a common one, a menu has none.
    name = lambda i: "".join(chr(97 + i // 26 ** k % 26) for k in range(4))
    prose = lambda n, at: " ".join(quality.COMMON_WORDS["en"][i // 4 % 10] if i % 4 == 0 else name(at + i) for i in range(n))
    menu = lambda n, at: " | ".join(name(at + i) for i in range(n // 2))
    rows = [(i, prose(n, 1000 * i), "en") for i, n in enumerate([400] * 10 + [25, 60, 100, 140])]
    rows += [(100 + n, menu(n, 1000 * n), "en") for n in (60, 100, 140, 200)]
    judged = quality.judge_quality(spark.createDataFrame(rows, "doc_id long, text string, lang string"), ["doc_id"])
    assert {r.document.doc_id for r in judged.where("kept").collect()} == set(range(14))


def test_licenses(odd_docs, texts):
    found = by_id(licenses.license_report(licenses.find_licenses(odd_docs)))
    assert {i: r[0] for i, r in found.items()} == {i: len(plain(t)) for i, t in texts.items()}
    assert found[13][1:6] == (2, 1, 7, "cc-by-nc,mit", "cc-by-nc,mit")
    assert found[14][1:6] == (0, None, None, "", "gpl-3")
    assert all(not r[5] for i, r in found.items() if i not in (13, 14))


def test_notices_that_differ_in_a_deciding_word(spark):
    # Notices made up for the test; they license nothing.
    creative = "Our photos are licensed under a Creative Commons Attribution{} 4.0 International License."
    program = ("This {} is free software; you can redistribute it and/or modify it under the terms of the GNU {}General Public "
               "License as published by the Free Software Foundation, version 3. Commercial use is welcome.")
    short = "This work is licensed under the GNU {}General Public License, version {}."
    mozilla = "This Source Code Form is subject to the terms of the Mozilla Public License, v. {}."
    want = {mozilla.format("1.1"): "", mozilla.format("2.0"): "mpl-2", creative.format(""): "cc-by", creative.format("-NonCommercial"): "cc-by-nc", creative.format("-NoDerivatives"): "cc-by-nd",
            creative.format("-ShareAlike"): "cc-by-sa", creative.format("-NonCommercial-ShareAlike"): "cc-by-nc-sa",
            creative.format("-NonCommercial-NoDerivatives"): "cc-by-nc-nd",
            program.format("program", ""): "gpl", program.format("library", "Lesser "): "lgpl", program.format("program", "Lesser "): "lgpl",
            program.format("program", "Affero "): "agpl", short.format("", 1): "", short.format("", 2): "gpl-2",
            short.format("Lesser ", 3): "lgpl-3", short.format("Affero ", 3): "agpl-3"}
    docs = spark.createDataFrame(list(enumerate(want)), "doc_id long, text string")
    found = by_id(licenses.license_report(licenses.find_licenses(docs)))
    assert {text: found[i][5] for i, text in enumerate(want)} == want


def test_empty_tables_give_empty_results(spark, no_docs, tokenizers):
    benchmark = spark.createDataFrame([], "item_id long, text string")
    word, byte = (os.path.join(tokenizers, f) for f in ("word_bpe_49k.json", "byte_bpe_50k.json"))
    for result in (near_dedup.near_duplicates(no_docs), substring.cut_repeated_passages(no_docs), suffix_dedup.drop_earlier_strings(no_docs),
                   decontamination.find_benchmark_text(no_docs, benchmark), token_counts.count_tokens(no_docs, byte),
                   packing.pack_sequences(no_docs, word), sharding.deal_into_shards(no_docs), quality.judge_quality(no_docs),
                   licenses.find_licenses(no_docs)):
        assert result.collect() == []
