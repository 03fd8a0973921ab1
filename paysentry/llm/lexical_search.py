"""Ranked search: the documents whose terms fit each query best.

Documents are indexed once, in blocks, for the terms that the queries hold; the
index is written, and its counts give the weight of every term. Each block is then
searched by the Best Position Algorithm. A term's list names its documents by
falling impact. The lists are read from the top together, and every document met
is scored at once by direct access to its other impacts. A list's best position is
the end of its unbroken run of documents already met, wherever they were met. No
unmet document can exceed the sum of the impacts there, so the search stops when
that sum falls below the last of the best scores.

Blocks hold documents, not terms, so a frequent word is shared by all tasks.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import reduce
from itertools import batched

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from paysentry.llm import text_arrays as ta
from paysentry.session import new_work_dir

# Queries that are searched for together; more are taken in turn.
QUERY_BLOCK = 1000
# Impacts of a block of documents that are held for direct access, at 4 bytes each.
BLOCK_IMPACTS = 12_000_000
# Positions that are first read from each list; each further step reads twice as many.
FIRST_STEP = 16

_ALNUM = [*range(0x30, 0x3A), *range(0x41, 0x5B), *range(0x61, 0x7B), *range(0x80, 0x100)]
_SEPARATES = ~np.isin(np.arange(256), _ALNUM)

_INDEX = pa.schema([("documents", pa.int64()), ("all_terms", pa.int64()), ("holding", pa.list_(pa.int64())), *[(name, pa.binary()) for name in ("doc_ids", "lengths", "docs", "terms", "counts")]])
_INDEX_DDL = "documents bigint, all_terms bigint, holding array<bigint>, doc_ids binary, lengths binary, docs binary, terms binary, counts binary"
_FOUND = pa.schema([("query", pa.int32()), ("doc_id", pa.int64()), ("score", pa.int64())])


def hashed_terms(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """A hash of every term, lower-cased, and the offset of each text in terms."""
    body, offsets = ta.text_bytes(texts)
    starts, ends, in_terms = ta.word_bounds(body, offsets, _SEPARATES)
    return ta.word_symbols(ta.lower_ascii(body), starts, ends), in_terms


def _index(vocabulary: np.ndarray):
    """Index the documents of a partition for the ascending hashes in ``vocabulary``."""
    most = max(1, BLOCK_IMPACTS // max(1, len(vocabulary)))

    def postings(piece: pa.RecordBatch) -> Iterator[tuple[np.ndarray, ...]]:
        terms, offsets = hashed_terms(piece.column("text"))
        lengths = np.diff(offsets)
        place = np.searchsorted(vocabulary, terms)
        place[place == len(vocabulary)] = 0
        known = np.flatnonzero(vocabulary[place] == terms) if len(vocabulary) else np.empty(0, np.int64)
        pairs, counts = np.unique(ta.owner(offsets, len(terms))[known] * max(1, len(vocabulary)) + place[known], return_counts=True)
        docs, found = np.divmod(pairs, max(1, len(vocabulary)))
        doc_ids = piece.column("doc_id").to_numpy(zero_copy_only=False)
        for first in range(0, len(doc_ids), most):
            low, high = np.searchsorted(docs, [first, first + most])
            yield doc_ids[first : first + most], lengths[first : first + most], docs[low:high] - first, found[low:high], counts[low:high]

    def row(parts: list[tuple[np.ndarray, ...]]) -> pa.RecordBatch:
        base = np.cumsum([0, *[len(part[0]) for part in parts]])
        doc_ids, lengths, docs, terms, counts = map(np.concatenate, zip(*[(a, b, c + first, d, e) for (a, b, c, d, e), first in zip(parts, base)]))
        kinds = zip(("doc_ids", "lengths", "docs", "terms", "counts"), (doc_ids, lengths, docs, terms, counts), ("<i8", "<i8", "<i4", "<i4", "<i4"))
        return pa.RecordBatch.from_pylist(
            [
                {
                    "documents": int((lengths > 0).sum()),
                    "all_terms": int(lengths.sum()),
                    "holding": np.bincount(terms, minlength=len(vocabulary)),
                    **{name: values.astype(kind).tobytes() for name, values, kind in kinds},
                }
            ],
            schema=_INDEX,
        )

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting: list[tuple[np.ndarray, ...]] = []
        for piece in ta.pieces(batches):
            for part in postings(piece):
                if waiting and sum(len(other[0]) for other in waiting) + len(part[0]) > most:
                    yield row(waiting)
                    waiting = []
                waiting.append(part)
        if waiting:
            yield row(waiting)

    return run


class Best:
    """The ``k`` best (score, doc_id) so far; of equal scores the smaller doc_id is better."""

    def __init__(self, k: int):
        self._k = k
        self.scores = np.empty(0, np.int64)
        self.doc_ids = np.empty(0, np.int64)

    @property
    def least(self) -> int:
        """The score that a further document must reach."""
        return int(self.scores[-1]) if len(self.scores) == self._k else 1

    def offer(self, scores: np.ndarray, doc_ids: np.ndarray) -> None:
        good = scores >= self.least
        if good.any():
            scores, doc_ids = np.append(self.scores, scores[good]), np.append(self.doc_ids, doc_ids[good])
            order = np.lexsort((doc_ids, -scores))[: self._k]
            self.scores, self.doc_ids = scores[order], doc_ids[order]


def search_block(lists: list[np.ndarray], impacts: np.ndarray, doc_ids: np.ndarray, best: Best) -> int:
    """Offer ``best`` every document of a block that can belong to it; returns how many were scored.

    ``lists`` has the documents of each term by falling impact, and ``impacts``
    the weighted impact of each term (row) in each document (column).
    """
    met = np.zeros(len(doc_ids), bool)
    positions = [0] * len(lists)
    depth, step = 0, FIRST_STEP
    while True:
        new = np.unique(np.concatenate([docs[depth : depth + step] for docs in lists]))
        new = new[~met[new]]
        met[new] = True
        best.offer(impacts[:, new].sum(axis=0), doc_ids[new])
        depth, step = depth + step, 2 * step
        bound = 0
        for term, docs in enumerate(lists):
            # Everything down to ``depth`` has been read; documents met through other lists can lead further.
            at = max(positions[term], min(depth, len(docs)))
            while at < len(docs) and met[docs[at]]:
                at += 1
            positions[term] = at
            if at < len(docs):
                bound += int(impacts[term, docs[at - 1]])
        if bound < best.least:
            return int(met.sum())


def _search(queries: list[np.ndarray], weights: np.ndarray, documents: int, all_terms: int, k: int):
    """The best documents of a partition of the index for each of ``queries``, given as numbers of terms."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best = [Best(k) for _ in queries]
        for batch in batches:
            for block in range(batch.num_rows):
                row = batch.slice(block, 1)
                doc_ids, lengths = (np.frombuffer(row.column(name)[0].as_py(), "<i8") for name in ("doc_ids", "lengths"))
                docs, terms, counts = (np.frombuffer(row.column(name)[0].as_py(), "<i4").astype(np.int64) for name in ("docs", "terms", "counts"))
                spread = 10 + 90 * lengths * documents // max(1, all_terms)
                impact = 1_000_000_000 * counts // (1000 * counts + 8 * spread[docs])
                table = np.zeros((len(weights), len(doc_ids)), np.int32)
                table[terms, docs] = impact
                order = np.lexsort((-impact, terms))
                starts = np.searchsorted(terms[order], np.arange(len(weights) + 1))
                by_impact = docs[order]
                for query, found in zip(queries, best):
                    present = query[starts[query + 1] > starts[query]]
                    if len(present):
                        lists = [by_impact[starts[term] : starts[term + 1]] for term in present]
                        search_block(lists, table[present] * weights[present, None], doc_ids, found)
        for number, found in enumerate(best):
            columns = [np.full(len(found.scores), number, np.int32), found.doc_ids, found.scores]
            yield pa.RecordBatch.from_arrays([pa.array(column) for column in columns], schema=_FOUND)

    return run


def _search_for(spark: SparkSession, docs: DataFrame, texts: list[str | None], k: int, folder: str) -> DataFrame:
    """(query, doc_id, score) of the ``k`` best documents of every partition for each text."""
    hashes, offsets = hashed_terms(pa.array(texts, pa.string()))
    vocabulary, terms = np.unique(hashes, return_inverse=True)
    queries = [np.unique(terms[first:last]) for first, last in zip(offsets, offsets[1:])]
    docs.mapInArrow(_index(vocabulary), _INDEX_DDL).write.parquet(folder)
    index = spark.read.schema(_INDEX_DDL).parquet(folder)
    documents, all_terms = (value or 0 for value in index.agg(F.sum("documents"), F.sum("all_terms")).first())
    held = dict(index.select(F.posexplode("holding").alias("term", "n")).groupBy("term").agg(F.sum("n")).collect())
    weights = [math.floor(1000 * math.log((2 * documents + 2) / (2 * held.get(term, 0) + 1))) for term in range(len(vocabulary))]
    blocks = index.select("doc_ids", "lengths", "docs", "terms", "counts")
    return blocks.mapInArrow(_search(queries, np.array(weights, np.int64), documents, all_terms, k), "query int, doc_id bigint, score bigint")


def rank_documents(docs: DataFrame, items: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` documents that fit the text of each of ``items`` best: item_id, rank, doc_id, score.

    Terms are runs of letters and digits, of which A-Z count as lower case. Rare
    terms weigh more, and a document's score grows with a term's occurrences but
    less so the longer the document is. Only scores above 0 count; equal scores
    rank by doc_id. Documents without an id cannot be named and are left out, a
    null or empty text has no terms, and an item without terms has no results.
    Repeated rows of ``docs`` rank each time, repeated rows of ``items`` once.
    Further columns are left out.
    """
    spark = docs.sparkSession
    folder = new_work_dir(spark, "lexical-search")
    texts = docs.where(F.col("doc_id").isNotNull()).select(F.col("doc_id").cast("bigint"), F.col("text").cast("string"))
    wanted = items.select("item_id", F.col("text").cast("string")).distinct()
    results = []
    for number, block in enumerate(batched(wanted.toLocalIterator(), QUERY_BLOCK)):
        found = _search_for(spark, texts, [row["text"] for row in block], k, f"{folder}/index-{number}")
        # Ranking drops all but k rows of a query before the shuffle, and again after it.
        order = Window.partitionBy("query").orderBy(F.desc("score"), "doc_id")
        ranked = found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
        names = spark.createDataFrame(list(enumerate(row["item_id"] for row in block)), f"query int, item_id {items.schema['item_id'].dataType.simpleString()}")
        ranked.join(names, "query").select("item_id", "rank", "doc_id", "score").write.parquet(f"{folder}/found-{number}")
        results.append(spark.read.parquet(f"{folder}/found-{number}"))
    if not results:
        return items.select("item_id", F.lit(0).alias("rank"), F.lit(0).cast("bigint").alias("doc_id"), F.lit(0).cast("bigint").alias("score")).where("false")
    return reduce(DataFrame.unionByName, results)
