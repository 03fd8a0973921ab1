import json
import random
from collections import defaultdict

import numpy as np
import pytest

from paysentry.llm import packing
from paysentry.llm.token_files import END_ID


def test_tightest_sequence_is_found():
    rng = random.Random(1)
    tree, open_ = packing.RoomTree(37), {}
    for number in range(600):
        if rng.random() < 0.55:
            open_[number] = rng.randint(1, 37)
            tree.add(number, open_[number])
            continue
        length = rng.randint(1, 37)
        fits = [room for room in open_.values() if room >= length]
        found = tree.take_tightest(length)
        assert (found and found[1]) == min(fits, default=None)
        if found:
            assert open_.pop(found[0]) == found[1]


@pytest.mark.parametrize("seed", range(6))
def test_every_token_is_packed_once(seed):
    rng = random.Random(seed)
    lengths = [rng.choice([1, 3, 64, rng.randint(1, 64), rng.randint(1, 900)]) for _ in range(rng.choice([0, 1, 7, 400]))]
    sequences = packing.pack(lengths, 64)
    tokens = sorted((document, start + i) for sequence in sequences for document, start, length in sequence for i in range(length))
    assert tokens == [(document, i) for document, length in enumerate(lengths) for i in range(length)]
    fills = [sum(length for _, _, length in sequence) for sequence in sequences]
    assert all(0 < fill <= 64 for fill in fills)
    assert sum(64 - fill for fill in fills if fill & (fill - 1)) <= packing.MAX_PADDING * 64 * len(fills)


def test_documents_are_cut_only_where_needed():
    # 40 + 24 and 50 + 14 fill two sequences of 64; 130 is cut into two full ones, and its rest stays whole.
    sequences = packing.pack([40, 50, 14, 24, 130], 64)
    assert sorted(sorted(s) for s in sequences) == [[(0, 0, 40), (3, 0, 24)], [(1, 0, 50), (2, 0, 14)], [(4, 0, 64)], [(4, 64, 64)], [(4, 128, 2)]]


def test_packed_ids_equal_the_tokenizer(spark, corpus, no_rows, tmp_path, monkeypatch):
    # A tiny word tokenizer, made up for this test.
    vocabulary = {"?": 0, "<end>": 1, "w60": 2, "one": 3, "a": 4}
    definition = {"version": "1.0", "added_tokens": [], "pre_tokenizer": {"type": "Whitespace"}, "model": {"type": "WordLevel", "vocab": vocabulary, "unk_token": "?"}}
    file = tmp_path / "tokenizer.json"
    file.write_text(json.dumps(definition))
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(str(file))
    monkeypatch.setattr(packing, "BLOCK_TOKENS", 150)
    rows = packing.pack_documents(corpus.union(corpus.where("doc_id = 0")).coalesce(2), str(file), 32).collect()
    documents, sequences = defaultdict(list), defaultdict(list)
    for r in rows:
        assert len(r.ids) == 4 * r.length
        documents[r.doc_id].append((r.start, r.doc_tokens, np.frombuffer(r.ids, "<u4").tolist()))
        sequences[r.sequence_id].append((r.offset, r.length))
    for r in corpus.where("doc_id > 0").collect():
        expected = tokenizer.encode(r.text or "", add_special_tokens=False).ids + [END_ID]
        assert [i for _, _, ids in sorted(documents[r.doc_id]) for i in ids] == expected
        assert {total for _, total, _ in documents[r.doc_id]} == {len(expected)}
    assert sum(len(ids) for _, _, ids in documents[0]) == 2 * documents[0][0][1]
    for pieces in sequences.values():
        ends = np.cumsum([length for _, length in sorted(pieces)]).tolist()
        assert [offset for offset, _ in sorted(pieces)] == [0, *ends[:-1]] and ends[-1] <= 32
    assert packing.pack_documents(no_rows, str(file)).collect() == []
