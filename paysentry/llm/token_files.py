"""Token ids of a corpus as binary pages with constant-time access by document.

The output is a Parquet dataset, which Spark can write to and read from any
store. Each row is a page: the raw little-endian ids of a run of documents in
ascending doc_id order, and a minimal perfect hash index from doc_id to the
place of its ids.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterator
from functools import lru_cache
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from paysentry.llm import text_arrays as ta
from paysentry.llm.key_index import KeyIndex
from paysentry.session import new_work_dir

END_ID = 1
# Bytes of ids in a page; a longer document is a page of its own.
PAGE_BYTES = 8 << 20
# Words whose ids a worker remembers, at about 150 bytes each.
CACHED_WORDS = 1_500_000
# A comma or full stop between a letter and white space.
_WORD_END = re.compile(rb"([A-Za-z])([,.])(?=[\x20\n])")

_BINARY = ("keys", "starts", "levels", "bits", "fingerprints", "places", "ids")
_PAGE = pa.schema([("part", pa.int32()), ("page", pa.int32()), ("first_doc", pa.int64()), ("last_doc", pa.int64()), ("n_tokens", pa.int64()), ("id_bytes", pa.int32()), *[(name, pa.binary()) for name in _BINARY]])
_PAGE_DDL = "part int, page int, first_doc bigint, last_doc bigint, n_tokens bigint, id_bytes int, " + ", ".join(f"{name} binary" for name in _BINARY)


class WordEncoder:
    """Encodes texts word by word with a tokenizer that never joins across white space.

    Such a tokenizer gives a text the ids of its words in a row, so the ids of
    frequent words are computed once. Where the tokenizer ignores case or splits
    off punctuation itself, doing so first leaves fewer different words.
    """

    def __init__(self, definition: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        self._tokenizer = tokenizer = Tokenizer.from_str(definition)
        self.dtype = np.dtype("<u2" if tokenizer.get_vocab_size() <= 1 << 16 else "<u4")
        self._special = [token.content.encode() for token in tokenizer.get_added_tokens_decoder().values()]
        letters = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
        normalizer, splitter = tokenizer.normalizer, tokenizer.pre_tokenizer
        self._ignores_case = normalizer is not None and normalizer.normalize_str(letters) == letters.lower()
        self._splits_ends = splitter is not None and all([part for part, _ in splitter.pre_tokenize_str("w" + end)] == ["w", end] for end in ",.")
        self._known: dict[bytes, bytes] = {}

    def _words(self, text: bytes) -> list[bytes]:
        lowered = text.lower()
        # Special tokens are found in the text as it is written.
        if self._special and any(token.lower() in lowered for token in self._special):
            return text.split()
        if self._splits_ends:
            text = _WORD_END.sub(rb"\1 \2", text)
        return (text.lower() if self._ignores_case else text).split()

    def encode(self, texts: list[bytes]) -> list[bytes]:
        """Raw ids of each text."""
        if len(self._known) > CACHED_WORDS:
            self._known.clear()
        words = [self._words(text) for text in texts]
        found = [list(map(self._known.get, text)) for text in words]
        new = {word for text, ids in zip(words, found) if None in ids for word, known in zip(text, ids) if known is None}
        encoded = self._tokenizer.encode_batch_fast([word.decode() for word in new], add_special_tokens=False)
        self._known.update((word, np.array(one.ids, self.dtype).tobytes()) for word, one in zip(new, encoded))
        return [b"".join(map(self._known.__getitem__, text) if None in ids else ids) for text, ids in zip(words, found)]


@lru_cache(maxsize=2)
def _encoder(definition: str) -> WordEncoder:
    return WordEncoder(definition)


def make_page(doc_ids: list[int], encoded: list[bytes], dtype: np.dtype) -> dict[str, object]:
    """One page of documents in ascending doc_id order; a repeated doc_id is indexed at its first document."""
    keys = np.array(doc_ids, "<i8")
    distinct, first = np.unique(keys, return_index=True)
    index = KeyIndex.build(distinct)
    places = np.zeros(len(distinct), "<u4")
    places[index.find(distinct)] = first
    starts = np.concatenate(([0], np.cumsum([len(ids) for ids in encoded]))).astype("<u8") // dtype.itemsize
    return {
        "first_doc": int(keys[0]), "last_doc": int(keys[-1]), "n_tokens": int(starts[-1]), "id_bytes": dtype.itemsize,
        "keys": keys.tobytes(), "starts": starts.tobytes(), "levels": index.levels.tobytes(), "bits": index.bits.tobytes(),
        "fingerprints": index.fingerprints.tobytes(), "places": places.tobytes(), "ids": b"".join(encoded),
    }


class Page:
    """A page as read back: the ids of any of its documents by doc_id."""

    def __init__(self, row: dict[str, object]):
        self.keys = np.frombuffer(row["keys"], "<i8")
        self.starts = np.frombuffer(row["starts"], "<u8").astype(np.int64)
        self.ids = np.frombuffer(row["ids"], f"<u{row['id_bytes']}")
        self._places = np.frombuffer(row["places"], "<u4").astype(np.int64)
        self._index = KeyIndex(np.frombuffer(row["levels"], "<u8"), np.frombuffer(row["bits"], "<u8"), np.frombuffer(row["fingerprints"], "<u4"))

    def place(self, doc_ids: np.ndarray) -> np.ndarray:
        """Number of each document within the page, or -1."""
        slots = self._index.find(doc_ids)
        return np.where(slots >= 0, self._places[slots], -1) if len(self._places) else slots

    def tokens(self, place: int) -> np.ndarray:
        return self.ids[self.starts[place] : self.starts[place + 1]]


def _pack(definition: str):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark import TaskContext

        part, page = TaskContext.get().partitionId(), 0
        encoder = _encoder(definition)
        end = np.array([END_ID], encoder.dtype).tobytes()
        doc_ids: list[int] = []
        encoded: list[bytes] = []
        size = 0

        def row() -> pa.RecordBatch:
            return pa.RecordBatch.from_pylist([{"part": part, "page": page, **make_page(doc_ids, encoded, encoder.dtype)}], schema=_PAGE)

        for piece in ta.pieces(batches):
            texts = [text.as_py() or b"" for text in piece.column("text").cast(pa.binary())]
            for doc_id, ids in zip(piece.column("doc_id").to_pylist(), encoder.encode(texts)):
                if doc_ids and size + len(ids) > PAGE_BYTES:
                    yield row()
                    page, doc_ids, encoded, size = page + 1, [], [], 0
                doc_ids.append(doc_id)
                encoded.append(ids + end)
                size += len(ids) + len(end)
        if doc_ids:
            yield row()

    return run


def write_token_files(docs: DataFrame, tokenizer_file: str, path: str) -> None:
    """Encode every text, append ``END_ID``, and write pages in ascending doc_id order to ``path``.

    A null text is empty. Rows without a doc_id cannot be addressed and are left out.
    """
    with open(tokenizer_file, encoding="utf-8") as file:
        definition = file.read()
    texts = docs.where(F.col("doc_id").isNotNull()).select(F.col("doc_id").cast("bigint"), F.col("text").cast("string"))
    in_order = texts.repartitionByRange("doc_id").sortWithinPartitions("doc_id")
    in_order.mapInArrow(_pack(definition), _PAGE_DDL).write.parquet(path)


def read_pages(spark: SparkSession, path: str) -> DataFrame:
    """The pages with ``before``: the number of ids in all pages before each."""
    pages = spark.read.schema(_PAGE_DDL).parquet(path)
    # One row per part of the output; pages are counted within their part.
    parts = pages.groupBy("part").agg(F.sum("n_tokens").alias("_tokens"))
    earlier = parts.select(F.col("part").alias("_part"), (F.sum("_tokens").over(Window.orderBy("part")) - F.col("_tokens")).alias("_earlier"))
    order = Window.partitionBy("part").orderBy("page")
    offsets = pages.select("part", "page", (F.sum("n_tokens").over(order) - F.col("n_tokens")).alias("_within"))
    placed = offsets.join(earlier, F.col("part") == F.col("_part")).select("part", "page", (F.col("_within") + F.col("_earlier")).alias("before"))
    return pages.join(placed, ["part", "page"])


def _summarise(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row in batch.to_pylist():
            page = Page(row)
            # Every document is found through the index; those with the same doc_id follow the first.
            places = page.place(page.keys)
            places = places + np.arange(len(places)) - np.searchsorted(page.keys, page.keys)
            sums = [crc32(page.tokens(place).astype("<u4").tobytes()) for place in places]
            yield pa.RecordBatch.from_arrays(
                [pa.array(page.keys), pa.array(page.starts[places] + row["before"]), pa.array(page.starts[places + 1] - page.starts[places]), pa.array(sums, pa.int64())],
                names=["doc_id", "start", "n_tokens", "ids_crc32"],
            )


def summarise_token_files(spark: SparkSession, path: str) -> DataFrame:
    """Per document in the files: its first id's place in the corpus, its number of ids and their checksum."""
    return read_pages(spark, path).mapInArrow(_summarise, "doc_id bigint, start bigint, n_tokens bigint, ids_crc32 bigint")


def read_tokens(spark: SparkSession, path: str, doc_id: int) -> list[int] | None:
    """The ids of one document, or None if the files do not hold it. Only pages around ``doc_id`` are read."""
    pages = spark.read.schema(_PAGE_DDL).parquet(path).where((F.col("first_doc") <= doc_id) & (F.col("last_doc") >= doc_id))
    for row in pages.orderBy("part", "page").toLocalIterator():
        page = Page(row.asDict())
        place = int(page.place(np.array([doc_id]))[0])
        if place >= 0:
            return page.tokens(place).tolist()
    return None


def encode_corpus(docs: DataFrame, tokenizer_file: str) -> DataFrame:
    """Write token files for ``docs`` to a new folder of shared storage and summarise what they hold."""
    spark = docs.sparkSession
    path = new_work_dir(spark, "token-files")
    write_token_files(docs, tokenizer_file, path)
    return summarise_token_files(spark, path)
