import json
from zlib import crc32

import numpy as np
import pyarrow as pa

from paysentry.llm import decontamination, token_files
from paysentry.llm.key_index import KeyIndex

ITEM = "How many grey geese watched the river while the lazy dog slept under the bridge?"


def test_benchmark_passages_with_edits(spark, corpus, no_rows):
    edited = ITEM.replace("grey", "gray").upper()
    texts = ["before " + ITEM + " after", "é " + edited, ITEM[:40], None, "unrelated text " * 20]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    benchmark = spark.createDataFrame([(7, ITEM), (8, None), (None, ITEM), (9, "short")], "item_id long, text string")
    found = sorted(tuple(r) for r in decontamination.find_benchmark_passages(docs, benchmark).collect())
    assert found == [(0, 7, 7, 7 + len(ITEM), 0), (1, 7, 2, 2 + len(ITEM), 1)]
    assert decontamination.find_benchmark_passages(no_rows, benchmark).collect() == []
    assert decontamination.find_benchmark_passages(corpus, benchmark.where("false")).collect() == []


def test_part_of_a_long_benchmark_item(spark):
    item = " ".join(f"{crc32(bytes([i])):08x}" for i in range(44))[:394]
    cut = item[60:360]
    few, many = (cut[:100] + cut[100 : 100 + n].translate(str.maketrans("0123456789abcdef ", "z" * 17)) + cut[100 + n :] for n in (3, 30))
    texts = ["é " + cut + " ñ", few, many, item[200:290], item, item[:150] + "z" * 19 + item[169:], item[50:150] + "zzz " * 50 + item[250:], "zz " * 40 + item[:199]]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = decontamination.find_benchmark_passages(docs, spark.createDataFrame([(7, item)], "item_id long, text string")).collect()
    assert sorted((r.doc_id, r.start, r.end, r.edits) for r in found) == [
        (0, 2, 302, 0),
        (1, 0, 300, 3),
        (2, 0, 100, 0),
        (2, 130, 300, 0),
        (4, 0, 394, 0),
        (5, 0, 394, 19),
        (6, 0, 100, 0),
        (6, 300, 444, 0),
        (7, 120, 319, 0),
    ]


def test_regions_equal_full_edit_distance():
    rng = np.random.default_rng(6)
    size = decontamination.REGION
    outcomes = set()
    for edits in range(3, 9):
        item = rng.integers(97, 123, size + 30, np.uint8)
        text = item.tolist()
        for at in sorted(rng.choice(np.arange(15, size + 15), edits, replace=False), reverse=True):
            text[at : at + 1] = [[], [65], [65, text[at]]][rng.integers(3)]
        least = size
        for begin in range(len(item) - size + 1):
            row = np.zeros(len(text) + 1, int)
            for i, char in enumerate(item[begin : begin + size].tolist(), 1):
                new = [i]
                for j, other in enumerate(text, 1):
                    new.append(min(row[j - 1] + (char != other), row[j] + 1, new[-1] + 1))
                row = np.array(new)
            least = min(least, row.min())
        found = decontamination.stretches_in_band(item, np.array(text, np.uint8), -10, 20)
        assert bool(found) == (least <= decontamination.edit_budget(np.int64(size)))
        outcomes.add(bool(found))
    assert outcomes == {True, False}


def test_repetitive_texts_and_slices_change_nothing(spark, monkeypatch):
    # Made-up items: one that repeats itself, and one with a long indent.
    items = [(1, "ha " * 60), (2, "def made_up(x):\n" + " " * 40 + "return x + 1 if x else 2  # and words that follow the indent for a while")]
    texts = ["ha " * 2000, " " * 300_000, "é " + "ha " * 59 + "hé " + items[1][1] + " " * 500, "ho " * 3000]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    found = sorted(map(tuple, decontamination.find_benchmark_passages(docs, benchmark).collect()))
    assert {(doc_id, item_id) for doc_id, item_id, *_ in found} == {(0, 1), (2, 1), (2, 2)}
    covered = {at for doc_id, _, start, end, _ in found if doc_id == 0 for at in range(start, end)}
    assert len(covered) >= 5999
    assert (2, 2, 2 + 180, 2 + 180 + len(items[1][1]), 0) in found
    monkeypatch.setattr(decontamination, "SLICE_PAIRS", 1000)
    assert sorted(map(tuple, decontamination.find_benchmark_passages(docs.where("doc_id != 1"), benchmark).collect())) == found


def test_alignment_equals_full_edit_distance():
    rng = np.random.default_rng(5)
    for _ in range(60):
        item, text = rng.integers(97, 100, 14, np.uint8), rng.integers(97, 100, 30, np.uint8)
        row = np.zeros(len(text) + 1, int)
        for i, char in enumerate(item, 1):
            new = [i]
            for j, other in enumerate(text, 1):
                new.append(min(row[j - 1] + (char != other), row[j] + 1, new[-1] + 1))
            row = np.array(new)
        assert decontamination.align_in_band(item, text, -14, 60)[0] == row.min()


def test_key_index_is_minimal_and_knows_strangers():
    keys = np.unique(np.random.default_rng(1).integers(-(2**62), 2**62, 5000))
    index = KeyIndex.build(keys)
    assert sorted(index.find(keys)) == list(range(len(keys)))
    assert (index.find(keys + 1) == -1).all()
    assert len(KeyIndex.build(keys[:0]).find(keys[:0])) == 0


def test_token_files_round_trip(spark, corpus, tmp_path):
    # A tiny word tokenizer, made up for this test.
    vocabulary = {"?": 0, "<end>": 1, "w60": 2, "one": 3, "a": 4}
    definition = {"version": "1.0", "added_tokens": [], "pre_tokenizer": {"type": "Whitespace"}, "model": {"type": "WordLevel", "vocab": vocabulary, "unk_token": "?"}}
    file = tmp_path / "tokenizer.json"
    file.write_text(json.dumps(definition))
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(str(file))
    expected, start = [], 0
    for row in sorted(corpus.collect()):
        ids = tokenizer.encode(row.text or "", add_special_tokens=False).ids + [token_files.END_ID]
        expected.append((row.doc_id, start, len(ids), crc32(np.array(ids, "<u4").tobytes())))
        start += len(ids)
    path = str(tmp_path / "pages")
    token_files.write_token_files(corpus, str(file), path)
    assert sorted(tuple(r) for r in token_files.summarise_token_files(spark, path).collect()) == expected
    assert token_files.read_tokens(spark, path, 8) == [3, 1]
    assert token_files.read_tokens(spark, path, 77) is None


def test_pages_hold_repeated_documents():
    page = token_files.Page(token_files.make_page([3, 3, 5], [b"\x01\x00", b"\x02\x00", b""], np.dtype("<u2")))
    assert page.place(np.array([3, 5, 4])).tolist() == [0, 2, -1]
    assert pa.array(page.tokens(1)).to_pylist() == [2]
