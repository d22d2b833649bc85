"""Best-fit packing, clustering and importance resampling against plain versions of them, on made-up and odd rows."""

from __future__ import annotations

import hashlib
import math
import os
import random
import re
import struct
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from tokenizers import Tokenizer

from shelfspark.llm import best_fit, centroids, queries, resampling

VOCABULARY = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
#: Made-up texts: null, empty, very long, repeated, with rare white space and with the string of a special token.
ODD = [None, "", " ", "\n\n", "a", "é ñ 日本語 😀", "x" * 5000, "word " * 3000, "a  b \n c\t\td\x1c\x85\xa0 e", "one <|endoftext|> two", "same text", "same text"]


def placed_one_by_one(lengths: list[int], size: int) -> int:
    """The number of sequences when each piece, longest first, goes to the fullest sequence that has room."""
    rooms: list[int] = []
    for length in sorted(lengths, reverse=True):
        fitting = [room for room in rooms if room >= length]
        if fitting:
            rooms.remove(min(fitting))
            rooms.append(min(fitting) - length)
        else:
            rooms.append(size - length)
    return len(rooms)


def test_layout_equals_placing_pieces_one_by_one():
    draw = random.Random(1)
    for _ in range(300):
        size = draw.randint(1, 40)
        lengths = [draw.randint(1, draw.randint(1, size)) for _ in range(draw.randint(0, 120))]
        counts = Counter(lengths)
        layout = best_fit.lay_out(counts, size)
        taken = defaultdict(list)
        for length, n in counts.items():
            for sequence, offset in zip(*layout.place(np.full(n, length), np.arange(n))):
                taken[int(sequence)].append((int(offset), length))
        assert len(taken) == placed_one_by_one(lengths, size)
        for pieces in taken.values():
            ends = [0] + [offset + length for offset, length in sorted(pieces)]
            assert [offset for offset, _ in sorted(pieces)] == ends[:-1] and ends[-1] <= size


def test_packed_pieces_are_the_tokens_of_all_documents(spark):
    ids = [7, None, 2**60 + 1] + list(range(8, 5 + len(ODD)))
    docs = spark.createDataFrame([(i, t, 5, "x") for i, t in zip(ids, ODD)], "doc_id long, text string, piece int, task string")
    rows = best_fit.pack_best_fit(docs.repartition(3), VOCABULARY, size=64).collect()
    tokenizer = Tokenizer.from_file(VOCABULARY)
    whole, taken = defaultdict(list), defaultdict(list)
    for row in rows:
        assert len(row["ids"]) == 4 * row["length"] and zlib.crc32(row["ids"]) == row["ids_crc32"]
        assert row["piece"] == 0 or row["length"] == 64
        whole[row["doc_id"]].append((row["piece"], row["start"], struct.unpack(f"<{row['length']}I", row["ids"])))
        taken[row["sequence_id"]].append((row["offset"], row["length"]))
    assert set(whole) == set(ids)
    for key, text in zip(ids, ODD):
        expected = tokenizer.encode(text or "", add_special_tokens=False).ids + [2]
        pieces = sorted(whole[key])
        assert [i for *_, piece in pieces for i in piece] == expected
        assert [start for _, start, _ in pieces] == [sum(len(x[2]) for x in pieces[:n]) for n in range(len(pieces))]
    assert len(taken) == placed_one_by_one([row["length"] for row in rows], 64)
    for pieces in taken.values():
        ends = [0] + [offset + length for offset, length in sorted(pieces)]
        assert [offset for offset, _ in sorted(pieces)] == ends[:-1] and ends[-1] <= 64


def test_packing_nothing(spark):
    assert best_fit.pack_best_fit(spark.createDataFrame([], "doc_id long, text string"), VOCABULARY).collect() == []


def clustered(vectors: dict[int, list[float]], k: int, rounds: int) -> tuple[dict[int, tuple[int, int]], list[list[int]]]:
    """Centroids in whole numbers by comparing every vector with every centroid."""
    numbers = {key: [math.floor(256 * x) for x in vector] for key, vector in vectors.items()}
    first = sorted(numbers, key=lambda key: hashlib.sha256(f"2:{key}".encode()).hexdigest())[:k]
    centres = [numbers[key] for key in first]

    def assign():
        found = {}
        for key, vector in numbers.items():
            distances = [sum((a - b) ** 2 for a, b in zip(vector, centre)) for centre in centres]
            found[key] = (distances.index(min(distances)), min(distances))
        return found

    for _ in range(rounds):
        groups = defaultdict(list)
        for key, (cluster, _) in assign().items():
            groups[cluster].append(numbers[key])
        centres = [[sum(x) // len(groups[c]) for x in zip(*groups[c])] if c in groups else old for c, old in enumerate(centres)]
    return assign(), centres


@pytest.mark.parametrize("spread", [0.02, 1.0, 300_000.0])
def test_clusters_equal_full_comparison(spark, spread):
    draw = np.random.default_rng(4)
    centres = draw.normal(size=(5, 8))
    vectors = np.float32((centres[draw.integers(0, 5, 300)] + draw.normal(size=(300, 8)) * 0.3) * spread).clip(-500_000, 500_000)
    vectors[100:180] = vectors[0]
    vectors = {key: row.tolist() for key, row in enumerate(vectors)}
    # Made-up rows that cannot be used: null, wrong length, null or non-finite components.
    unusable = [None, [], [1.0] * 7, [None] + [1.0] * 7, [math.nan] + [1.0] * 7, [math.inf] + [1.0] * 7]
    rows = [*vectors.items(), *((1000 + n, v) for n, v in enumerate(unusable))]
    table = spark.createDataFrame([(key, v, 1) for key, v in rows], "vec_id long, embedding array<float>, cluster int")
    found = centroids.cluster_vectors(table.repartition(4), k=12, rounds=5, dims=8, leading=3)
    expected, final = clustered(vectors, 12, 5)
    assert found.centroids.tolist() == final
    assert {row[0]: (row["cluster"], row["distance"]) for row in found.assigned.collect()} == expected


def test_few_centroids_are_compared_in_full():
    draw = np.random.default_rng(5)
    centres = draw.integers(-2000, 2000, (40, 64))
    vectors = centres[draw.integers(0, 40, 2000)] + draw.integers(-100, 100, (2000, 64))
    mean = vectors.mean(axis=0)
    rotation = centroids.Rotation(mean, np.linalg.eigh(np.cov(vectors.T))[1][:, ::-1][:, :16])
    cluster, distance, compared = centroids.nearest(vectors, *rotation.project(vectors), centres, rotation)
    full = ((vectors[:, None] - centres) ** 2).sum(axis=2)
    assert (cluster == full.argmin(axis=1)).all() and (distance == full.min(axis=1)).all()
    assert compared < 2 * len(vectors)


def test_clustering_nothing_and_little(spark):
    schema = "vec_id long, embedding array<float>"
    nothing = centroids.cluster_vectors(spark.createDataFrame([], schema), dims=2)
    assert nothing.assigned.collect() == [] and len(nothing.centroids) == 0
    few = spark.createDataFrame([(1, [0.5, 1.0]), (1, [0.5, 1.0]), (None, [4.0, 4.0]), (2**60 + 1, [9.0, 9.0])], schema)
    found = centroids.cluster_vectors(few, dims=2, rounds=0)
    # The vector without a key starts no centroid; (0.5, 1) is nearer to it than (9, 9).
    assert {(row["vec_id"], row["distance"]) for row in found.assigned.collect()} == {(1, 0), (None, 896**2 + 768**2), (2**60 + 1, 0)}


def resampled(docs: list[tuple], target: list, longest: int, buckets: int, percent: int, least_words: int) -> dict:
    def features(text):
        lower = re.sub("[A-Z]", lambda m: m.group().lower(), text or "")
        words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower)
        runs = [" ".join(words[i : i + n]) for n in range(1, longest + 1) for i in range(len(words) - n + 1)]
        return len(words), [zlib.crc32(run.encode()) % buckets for run in runs]

    found = {key: features(text) for key, text in docs}
    s, t = Counter(b for _, runs in found.values() for b in runs), Counter(b for text in target for b in features(text)[1])
    all_s, all_t = sum(s.values()) + buckets, sum(t.values()) + buckets
    result = {}
    for key, (_, runs) in found.items():
        weight = sum(math.floor(1000 * math.log((t[b] + 1) * all_s / ((s[b] + 1) * all_t))) for b in runs)
        h = int(hashlib.sha256(f"2024:{key}".encode()).hexdigest()[:8], 16)
        result[key] = [len(runs), weight, weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 4294967296))), None]
    eligible = sorted((key for key in found if found[key][0] >= least_words), key=lambda key: (-result[key][2], key))
    for rank, key in enumerate(eligible[: len(eligible) * percent // 100], 1):
        result[key][3] = rank
    return result


@pytest.mark.parametrize("longest", [1, 3])
def test_resampling_equals_plain_version(spark, longest):
    draw = random.Random(6)
    vocabulary = ["The", "cat", "été", "日本", "x1", "Dog's", "a", "b-c", "É"]
    texts = ODD + [" ".join(draw.choices(vocabulary, k=draw.randint(1, 60))) for _ in range(150)]
    docs, target = list(enumerate(texts)), ["The cat, the CAT x1", None, "été b"]
    frame = spark.createDataFrame([(*doc, "x") for doc in docs], "doc_id long, text string, rank string").repartition(5)
    aims = spark.createDataFrame([(text,) for text in target], "text string")
    found = resampling.resample(frame, aims, percent=30, longest=longest, buckets=500, least_words=10)
    got = {row[0]: list(row[1:]) for row in found.collect()}
    assert got == resampled(docs, target, longest, 500, 30, 10)


def test_resampling_odd_tables(spark):
    empty = spark.createDataFrame([], "doc_id long, text string")
    assert resampling.resample(empty, empty).collect() == []
    repeated = spark.createDataFrame([(1, "a b"), (1, "a b"), (None, "a b"), (None, None)], "doc_id long, text string")
    rows = resampling.resample(repeated, empty, percent=100, least_words=2).collect()
    assert sorted(row["rank"] or 0 for row in rows) == [0, 1, 2, 3]


def test_jobs_cover_their_tables(spark, sf_tiny):
    documents = spark.read.parquet(f"{sf_tiny}/documents.parquet")
    packed = queries.pack_documents_tightly(spark, sf_tiny)
    assert packed.select("doc_id").distinct().count() == documents.count()
    drawn = queries.draw_benchmark_like_documents(spark, sf_tiny)
    benchmark = [row[0] for row in spark.read.parquet(f"{sf_tiny}/benchmark.parquet").select("text").collect()]
    docs = [tuple(row) for row in documents.select("doc_id", "text").collect()]
    assert {row[0]: list(row[1:]) for row in drawn.collect()} == resampled(docs, benchmark, 1, 10_000, 10, 20)
    vectors = dict(spark.read.parquet(f"{sf_tiny}/embeddings.parquet").where("size(embedding) = 64").select("vec_id", "embedding").collect())
    expected, final = clustered(vectors, 40, 5)
    rows = queries.cluster_embeddings(spark, sf_tiny).collect()
    assert {row["vec_id"]: (row["cluster"], row["distance"]) for row in rows} == expected
    assert {row["inertia"] for row in rows} == {sum(distance for _, distance in expected.values())}
    for row in rows:
        assert row["cluster_inertia"] == sum(d for c, d in expected.values() if c == row["cluster"])
        assert row["centroid_sha256"] == hashlib.sha256(",".join(map(str, final[row["cluster"]])).encode()).hexdigest()
