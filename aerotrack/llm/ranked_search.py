"""The best documents for each of a set of query texts, by a ranking on words.

Documents are read in slices. A slice holds, for each query term, the list of its documents.
For one query, the short lists are summed up term by term; the sums then act as one more list,
with a known highest value, beside the long lists. Documents are taken from the lists that can
lift one into the results, and looked up in the others only while they still can get there.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window, functions as F

from aerotrack.llm.words import NOT_ALNUM, Words, slices, split_words
from aerotrack.session import fresh_dir

# Queries searched for at once: at most this many rows and about this many bytes of text.
BLOCK_ROWS = 2000
BLOCK_BYTES = 8 << 20
# Lists that hold less than this share of a slice's documents are short.
SHORT = 1 / 16


def _split(texts: pa.Array) -> Words:
    return split_words(texts, fold_case=True, gaps=NOT_ALNUM)


@dataclass
class Queries:
    """Distinct terms of a block of queries; ``terms[first[i]:first[i+1]]`` are those of query i."""

    ids: list
    hashes: np.ndarray
    terms: np.ndarray
    first: np.ndarray

    @classmethod
    def of(cls, ids: list, texts: list[str | None]) -> Queries:
        words = _split(pa.array(texts, pa.string()))
        hashes, place = np.unique(words.hashes, return_inverse=True)
        pairs = np.unique(np.stack([words.text_of_word(), place]), axis=1)
        return cls(ids, hashes, pairs[1], np.searchsorted(pairs[0], np.arange(len(ids) + 1)))


def _blocks(queries: DataFrame, key: str, text: str) -> Iterator[Queries]:
    ids, texts, size = [], [], 0
    for row in queries.select(key, text).toLocalIterator():
        ids.append(row[0])
        texts.append(row[1])
        size += len(row[1] or "")
        if len(ids) == BLOCK_ROWS or size >= BLOCK_BYTES:
            yield Queries.of(ids, texts)
            ids, texts, size = [], [], 0
    if ids:
        yield Queries.of(ids, texts)


@dataclass
class Lists:
    """Documents of each query term in one slice; those of term t are at first[t]:first[t+1]."""

    docs: np.ndarray
    times: np.ndarray
    first: np.ndarray
    lengths: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array, hashes: np.ndarray) -> Lists:
        words = _split(texts)
        place = np.searchsorted(hashes, words.hashes)
        place[place == len(hashes)] = 0
        known = np.flatnonzero(hashes[place] == words.hashes) if len(hashes) else np.zeros(0, np.int64)
        pair, times = np.unique(place[known] * len(texts) + words.text_of_word()[known], return_counts=True)
        term = pair // max(len(texts), 1)
        return cls(pair - term * len(texts), times, np.searchsorted(term, np.arange(len(hashes) + 1)), words.counts)


@dataclass
class Ranking:
    """Corpus statistics and the integer score of a term in a document."""

    n_docs: int
    n_words: int
    weights: np.ndarray

    def norm(self, lengths: np.ndarray) -> np.ndarray:
        return 50 + 50 * lengths * self.n_docs // max(self.n_words, 1)

    def score(self, term, times, norm):
        return self.weights[term] * (1_000_000_000 * times // (1000 * times + 20 * norm))


def _statistics(docs: DataFrame, hashes: np.ndarray) -> Ranking:
    """Documents with a word, all words, and the weight of each term; one number for each term."""

    def count(batches):
        df = np.zeros(len(hashes) + 2, np.int64)
        for batch in slices(batches):
            lists = Lists.of(batch.column("text"), hashes)
            df[:-2] += np.diff(lists.first)
            df[-2:] += np.count_nonzero(lists.lengths), lists.lengths.sum()
        used = np.flatnonzero(df)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(df[used])], ["term", "n"])

    df = [0] * (len(hashes) + 2)
    for row in docs.select("text").mapInArrow(count, "term long, n long").groupBy("term").agg(F.sum("n").alias("n")).collect():
        df[row.term] = row.n
    *df, n_docs, n_words = df
    weights = [math.floor(1000 * math.log((2 * n_docs + 2) / (2 * d + 1))) for d in df]
    return Ranking(n_docs, n_words, np.array(weights, np.int64))


def _sum_by_doc(docs: list[np.ndarray], scores: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """Documents of several lists in order, and the sums of their scores."""
    docs, place = np.unique(np.concatenate([np.zeros(0, np.int64), *docs]), return_inverse=True)
    sums = np.zeros(len(docs), np.int64)
    np.add.at(sums, place, np.concatenate([np.zeros(0, np.int64), *scores]))
    return docs, sums


def _best_in_slice(lists: Lists, norm: np.ndarray, bounds: np.ndarray, terms: np.ndarray, ranking: Ranking, k: int, least: int):
    """Documents that can be among the k best, with full scores; ``least`` is the score to reach."""

    def entries(term, at):
        return ranking.score(term, lists.times[at], norm[lists.docs[at]])

    size = lists.first[terms + 1] - lists.first[terms]
    is_short = size <= SHORT * len(norm)
    spans = [slice(lists.first[t], lists.first[t + 1]) for t in terms[is_short]]
    docs, sums = _sum_by_doc([lists.docs[s] for s in spans], [entries(t, s) for t, s in zip(terms[is_short], spans, strict=True)])
    if len(sums) > k:
        least = max(least, int(np.partition(sums, -k)[-k]))

    # The sums and the long lists, from the lowest bound to the highest; None stands for the sums.
    iterators = [(int(bounds[t]), int(t)) for t in terms[~is_short & (size > 0)]]
    iterators = sorted([*iterators, (int(sums.max(initial=0)), None)], key=lambda i: i[0])
    below, optional = 0, 0
    while optional < len(iterators) and below + iterators[optional][0] < least:
        below += iterators[optional][0]
        optional += 1

    def read(term):
        span = slice(lists.first[term], lists.first[term + 1])
        return lists.docs[span], entries(term, span)

    found = [(docs, sums) if t is None else read(t) for _, t in iterators[optional:]]
    if not found:
        return docs[:0], sums[:0]
    candidates, scores = _sum_by_doc([d for d, _ in found], [s for _, s in found])
    for bound, term in reversed(iterators[:optional]):
        alive = scores + below >= least
        candidates, scores = candidates[alive], scores[alive]
        below -= bound
        held = docs if term is None else lists.docs[lists.first[term] : lists.first[term + 1]]
        at = np.searchsorted(held, candidates)
        hit = np.flatnonzero(at < len(held))
        hit = hit[held[at[hit]] == candidates[hit]]
        scores[hit] += sums[at[hit]] if term is None else entries(term, lists.first[term] + at[hit])
    alive = scores >= max(least, 1)
    return candidates[alive], scores[alive]


def _search_block(docs: DataFrame, queries: Queries, ranking: Ranking, k: int) -> DataFrame:
    """Each task's k best documents for each query, as (query's place in the block, id, score)."""

    def search(batches):
        best = [(np.zeros(0, np.int64), np.zeros(0, np.int64)) for _ in queries.ids]
        for batch in slices(batches):
            ids = batch.column("id").to_numpy()
            lists = Lists.of(batch.column("text"), queries.hashes)
            norm = ranking.norm(lists.lengths)
            bounds = np.zeros(len(queries.hashes), np.int64)
            used = np.flatnonzero(np.diff(lists.first))
            if len(used):
                most = np.maximum.reduceat(lists.times, lists.first[used])
                bounds[used] = ranking.score(used, most, np.minimum.reduceat(norm[lists.docs], lists.first[used]))
            for i, (old_ids, old_scores) in enumerate(best):
                terms = queries.terms[queries.first[i] : queries.first[i + 1]]
                least = int(old_scores[-1]) if len(old_ids) == k else 0
                at, scores = _best_in_slice(lists, norm, bounds, terms, ranking, k, least)
                if len(at):
                    all_ids, all_scores = np.concatenate([old_ids, ids[at]]), np.concatenate([old_scores, scores])
                    order = np.lexsort([all_ids, -all_scores])[:k]
                    best[i] = all_ids[order], all_scores[order]
        place = np.repeat(np.arange(len(best)), [len(b[0]) for b in best])
        columns = [pa.array(place), *(pa.array(np.concatenate([np.zeros(0, np.int64), *c])) for c in zip(*best, strict=True))]
        yield pa.RecordBatch.from_arrays(columns, ["place", "id", "score"])

    return docs.mapInArrow(search, "place long, id long, score long")


def search(docs: DataFrame, key: str, queries: DataFrame, query_key: str, k: int = 50, text: str = "text", query_text: str = "text") -> DataFrame:
    """The k best documents for every query: ``query``, ``rank``, ``id``, ``score``.

    Only documents that share a term with the query are listed, equal scores by ascending id.
    Null, empty and wordless texts match nothing. ``key`` is an integer column; rows without
    one count in the statistics but are not listed. Repeated ids are listed once for each row.
    """
    spark = docs.sparkSession
    docs = docs.select(F.col(key).cast("long").alias("id"), F.col(text).alias("text"))
    kind = queries.schema[query_key].dataType.simpleString()
    results = []
    for block in _blocks(queries, query_key, query_text):
        ranking = _statistics(docs, block.hashes)
        found = _search_block(docs.where("id is not null"), block, ranking, k)
        # Two rounds, so that no task gets the results of all tasks for one query.
        order = [F.col("score").desc(), F.col("id")]
        for groups in (["place", F.pmod(F.xxhash64("id"), F.lit(64))], ["place"]):
            found = found.withColumn("rank", F.row_number().over(Window.partitionBy(*groups).orderBy(*order))).where(F.col("rank") <= k)
        names = spark.createDataFrame(list(enumerate(block.ids)), f"place long, query {kind}")
        folder = fresh_dir(spark, "search")
        found.join(F.broadcast(names), "place").select("query", "rank", "id", "score").write.parquet(folder)
        results.append(spark.read.parquet(folder))
    if not results:
        return spark.createDataFrame([], f"query {kind}, rank int, id long, score long")
    return reduce(DataFrame.union, results)
