"""Token counts, ranked search and importance draws against plain Python versions.

All texts are made up for the tests.
"""

from __future__ import annotations

import hashlib
import math
import os
import random
import re
import zlib
from collections import Counter

import numpy as np
import pytest
from tokenizers import Tokenizer

from aerotrack.llm import importance, ranked_search, token_counts

SEARCH_TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
LOWER = {c: c + 32 for c in range(65, 91)}
ODD = [None, "", " \n\t", "one", "Zoë zoë ZOË É é", "x" * 70_000, "tie tie", "tie tie", "a1-b2_c3", "日本 " * 40]


def random_docs(n: int) -> list[tuple[int, str | None]]:
    """Texts of common and rare words, some very long, with odd and repeated ones between."""
    rng = random.Random(n)
    words = [f"w{i}" for i in range(400)]
    weights = [1 / (i + 1) for i in range(400)]
    texts = [" ".join(rng.choices(words, weights, k=rng.choice([3, 30, 200, 3000 if i % 50 == 0 else 80]))) for i in range(n)]
    texts = [*texts, *ODD, *texts[:20]]
    rng.shuffle(texts)
    return list(enumerate(texts, 7))


def test_search_equals_scoring_every_document(spark, monkeypatch):
    docs = random_docs(600)
    items = [(1, "w0 w1 W2 w350"), (2, "w399 w399 w5"), (3, None), (4, "..."), (5, "nowhere"), (6, "tie ZOË"), (7, " ".join(f"w{i}" for i in range(60)))]
    terms = {i: Counter(SEARCH_TERM.findall(t.translate(LOWER)) if t else []) for i, t in docs}
    n_docs, n_words = sum(1 for t in terms.values() if t), sum(sum(t.values()) for t in terms.values())
    df = Counter(w for t in terms.values() for w in t)
    expected = []
    for item, text in items:
        scores = []
        for i, found in terms.items():
            m = 50 + 50 * sum(found.values()) * n_docs // n_words
            score = 0
            for w in set(SEARCH_TERM.findall((text or "").translate(LOWER))):
                weight = math.floor(1000 * math.log((2 * n_docs + 2) / (2 * df[w] + 1)))
                score += weight * (10**9 * found[w] // (1000 * found[w] + 20 * m))
            if score > 0:
                scores.append((-score, i))
        expected += [(item, rank, i, -s) for rank, (s, i) in enumerate(sorted(scores)[:10], 1)]

    table = spark.createDataFrame([(i, t, 0.5) for i, t in docs], "doc_id long, text string, score double").repartition(3)
    queries = spark.createDataFrame(items, "id int, text string")
    monkeypatch.setattr(ranked_search, "BLOCK_ROWS", 3)
    got = ranked_search.search(table, "doc_id", queries, "id", k=10)
    assert sorted(tuple(r) for r in got.select("query", "rank", "id", "score").collect()) == sorted(expected)
    assert ranked_search.search(table.where("false"), "doc_id", queries, "id").count() == 0
    assert ranked_search.search(table, "doc_id", queries.where("false"), "id").count() == 0


def test_later_slices_skip_but_lose_nothing():
    """Many small slices with a rising threshold give the same best documents as a single one."""
    import pyarrow as pa

    docs = [t or "" for _, t in random_docs(900)]
    queries = ranked_search.Queries.of([1], ["w0 w1 w2 w30 w200"])
    whole = ranked_search.Lists.of(pa.array(docs), queries.hashes)
    weights = np.array([100, 300, 900, 2000, 4000])
    ranking = ranked_search.Ranking(len(docs), int(whole.lengths.sum()), weights)

    def best(texts, least):
        lists = ranked_search.Lists.of(pa.array(texts), queries.hashes)
        bounds = weights * 1_000_000
        return ranked_search._best_in_slice(lists, ranking.norm(lists.lengths), bounds, queries.terms, ranking, 20, least)

    all_scores = np.sort(best(docs, 0)[1])[::-1]
    least, kept = 0, np.zeros(0, np.int64)
    for a in range(0, len(docs), 100):
        kept = np.sort(np.concatenate([kept, best(docs[a : a + 100], least)[1]]))[::-1][:20]
        least = int(kept[-1]) if len(kept) == 20 else 0
    assert kept.tolist() == all_scores[:20].tolist()


def test_crc_of_spans_of_every_length():
    data = np.random.default_rng(1).integers(0, 256, 300_000, dtype=np.uint8)
    sizes = np.array([0, 1, 2, 2, 3, 255, 256, 257, 511, 512, 513, 768, 5000, 100_000, 100_001])
    start = np.arange(len(sizes)) * 11
    got = importance.crc32_spans(data, start, start + sizes)
    assert got.tolist() == [zlib.crc32(data[a : a + n].tobytes()) for a, n in zip(start, sizes, strict=True)]


@pytest.mark.parametrize("longest", [1, 2])
def test_draw_equals_plain_version(spark, longest):
    docs, target = random_docs(400), ["w3 w7 w7 W9", None, "w350 w351 zoë"]

    def features(text):
        words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").translate(LOWER))
        return len(words), [zlib.crc32(" ".join(words[i : i + n]).encode()) % 1000 for n in range(1, longest + 1) for i in range(len(words) - n + 1)]

    corpus, wanted = Counter(), Counter()
    for _, text in docs:
        corpus.update(features(text)[1])
    for text in target:
        wanted.update(features(text)[1])
    s, t = corpus.total() + 1000, wanted.total() + 1000
    rows, fit = {}, []
    for i, text in docs:
        n, found = features(text)
        weight = sum(math.floor(1000 * math.log((wanted[b] + 1) * s / ((corpus[b] + 1) * t))) for b in found)
        h = int(hashlib.sha256(f"5:{i}".encode()).hexdigest()[:8], 16)
        score = weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 4294967296)))
        rows[i] = [len(found), weight, score, None]
        if n >= 20:
            fit.append((-score, i))
    for rank, (_, i) in enumerate(sorted(fit)[: len(fit) * 30 // 100], 1):
        rows[i][3] = rank

    table = spark.createDataFrame([(i, text, 1) for i, text in docs], "doc_id long, text string, weight int").repartition(5)
    gains = importance.bucket_gains(
        importance.count_buckets(table, longest=longest, buckets=1000),
        importance.count_buckets(spark.createDataFrame([(t,) for t in target], "text string"), longest=longest, buckets=1000),
    )
    drawn = importance.draw(importance.weigh(table, "doc_id", gains, longest=longest), percent=30, seed=5)
    assert {r.id: [r.n_features, r.weight, r.score, r["rank"]] for r in drawn.collect()} == rows
    assert importance.draw(importance.weigh(table.where("false"), "doc_id", gains)).count() == 0


@pytest.mark.skipif("TOKENIZER_DIR" not in os.environ, reason="needs a tokenizer file")
def test_token_counts_equal_the_library(spark):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    rng = random.Random(2)
    texts = [*ODD, " a\n\n b \n", "it's we're 'rx 'r ''s !'s '", "a<|endoftext|> <|endoftext|><|endoftext", "½ 12² 👩‍👩‍👧", " " * 3000, "ab" * 9000]
    texts += ["".join(rng.choices("ab'stremvld 1\n\t!é½ ", k=rng.randint(0, 60))) for _ in range(2000)]
    texts += ["".join(chr(rng.choice([rng.randrange(32, 127), rng.randrange(0xA0, 0xD7FF), rng.randrange(0x10000, 0x32000)])) for _ in range(40)) for _ in range(300)]
    texts += [t for _, t in random_docs(100)]
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id int, text string, n_tokens string").repartition(3)
    found = {r.id: (r.n_bytes, r.n_tokens) for r in token_counts.count_tokens(docs, "doc_id", path).collect()}
    tokenizer = Tokenizer.from_file(path)
    assert found == {i: (len((t or "").encode()), len(tokenizer.encode(t or "", add_special_tokens=False).ids)) for i, t in enumerate(texts)}
    assert token_counts.count_tokens(docs.where("false"), "doc_id", path).count() == 0
