"""Manifest proofs, fingerprints and centroids against brute force, on small made-up rows."""

from __future__ import annotations

import hashlib
import math
import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from leadtime.llm import centroids, fingerprints, manifest
from leadtime.llm.scratch import Scratch

COLUMNS = "doc_id long, source string, lang string, n_chars long, text string"


def sha(*parts: str) -> str:
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def levels_above(leaves: list[str]) -> list[list[str]]:
    levels = [leaves]
    while len(levels[-1]) > 1:
        levels.append([sha(*levels[-1][i : i + 16]) for i in range(0, len(levels[-1]), 16)])
    return levels


def siblings(levels: list[list[str]], place: int) -> list[tuple[str, str]]:
    out = []
    for level in levels[:-1]:
        first = place - place % 16
        out.append(("".join(level[first:place]), "".join(level[place + 1 : first + 16])))
        place //= 16
    return out


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(3)
    sizes = {"a": 700, "b": 1, "Ä": 17, None: 16, "": 3} | {f"s{i}": 2 for i in range(20)}
    out = []
    for source, size in sizes.items():
        for _ in range(size):
            text = rng.choice([None, "", "Some Text é", "x" * rng.randint(1, 50)])
            out.append((len(out) * 3, source, rng.choice(["en", None]), rng.choice([None, 5]), text))
    return [*out, out[5], out[5], (None, "a", None, None, "no id")]


@pytest.fixture(scope="module")
def docs(spark, rows):
    frame = spark.createDataFrame(rows, COLUMNS).repartition(5)
    return frame.withColumn("hash", F.lit("clash")).withColumn("tree", F.lit("clash")).withColumn("place", F.lit(1))


def expected_proofs(rows) -> Counter:
    def leaf(row):
        shown = [None if v is None else str(v) for v in (row[0], row[1], row[2], row[3], row[4])]
        return sha(*("-" if v is None else f"{len(v.encode())}:{v}" for v in shown))

    sources: dict = {}
    for row in rows:
        sources.setdefault(row[1], []).append(((row[0] is not None, row[0] or 0, leaf(row)), row))
    order = sorted(sources, key=lambda s: (s is not None, (s or "").encode()))
    trees = {s: levels_above([key[2] for key, _ in sorted(sources[s])]) for s in order}
    top = levels_above([trees[s][-1][0] for s in order])
    out = Counter()
    for at, s in enumerate(order):
        for place, (key, row) in enumerate(sorted(sources[s], key=lambda x: x[0])):
            steps = tuple(siblings(trees[s], place) + siblings(top, at))
            out[row[0], key[2], trees[s][-1][0], top[-1][0], steps] += 1
    return out


@pytest.mark.parametrize("leaves", [16, 4096])
def test_proofs_equal_brute_force(docs, rows, monkeypatch, leaves):
    monkeypatch.setattr(manifest, "PARTITION_LEAVES", leaves)
    found = manifest.dataset_proofs(docs)
    got = Counter((r.doc_id, r.leaf, r.subroot, r.root, tuple((s.before, s.after) for s in r.steps)) for r in found.collect())
    assert got == expected_proofs(rows)
    assert found.where(manifest.fold(F.col("leaf"), F.col("steps")) != F.col("root")).count() == 0


def test_proofs_of_some_leaves_fetch_only_what_they_lack(spark):
    leaves = spark.range(1000).select(F.lit("t").alias("tree"), F.col("id").alias("place"), F.lit(1000).cast("long").alias("width"), F.sha2(F.col("id").cast("string").cast("binary"), 256).alias("hash"))
    tree = manifest.grow(leaves, Scratch(spark, "test"), "nodes")
    levels = levels_above([sha(str(i)) for i in range(1000)])
    for r in manifest.with_proofs(leaves.where("place % 97 = 3 or place = 4"), tree).collect():
        assert [(s.before, s.after) for s in r.steps] == siblings(levels, r.place)
    lack = manifest.missing_nodes(np.array([3, 4]), 1000)
    assert [len(part) for part in lack] == [14, 15, 3]


def test_changed_text_is_noticed(spark, scratch_dir, docs):
    docs.where("doc_id is not null").select(*COLUMNS.replace(" long", "").replace(" string", "").split(", ")).write.parquet(f"{scratch_dir}/documents.parquet")
    found = manifest.document_proofs(spark, scratch_dir).join(docs.select("doc_id", "text").distinct(), "doc_id")
    chosen = (F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0) & F.coalesce(F.lower("text") != F.col("text"), F.lit(False))
    assert found.where(F.col("verified") == chosen).count() == 0
    assert {r.verified for r in found.collect()} == {True, False}


def test_manifest_of_nothing(docs):
    assert manifest.dataset_proofs(docs.where("false")).count() == 0


def shingles(text: str) -> set:
    words = text.split()
    return {tuple(words[i : i + 5]) for i in range(len(words) - 4)} or ({tuple(words)} if words else set())


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(5)
    words = ["".join(rng.choices("abcdefghij", k=6)) for _ in range(300)]
    out: list[str | None] = [None, "", " \t", "one", "two words", "Ärger 日本 é"]
    for i in range(80):
        base = rng.choices(words, k=rng.choice([8, 30, 100, 400, 1500]))
        out.append(" ".join(base))
        base[len(base) // 2 : len(base) // 2 + i % 20] = rng.choices(words, k=i % 20)
        out.append("\n".join(base))
    return out


def test_likeness_follows_the_shared_shingles(spark, texts):
    rows = fingerprints.with_fingerprint(spark.createDataFrame(list(enumerate(texts)), "id long, text string"), "text", "print").collect()
    prints = {r.id: r.print for r in rows}
    assert all(len(p) == (32 if (texts[i] or "").split() else 0) for i, p in prints.items())
    pairs = [(i, j) for i in range(len(texts)) for j in (i, i + 1, (i + 40) % len(texts)) if j < len(texts)]
    frame = spark.createDataFrame([(i, j, prints[i], prints[j]) for i, j in pairs], "i long, j long, a array<long>, b array<long>")
    errors = []
    for r in frame.select("i", "j", fingerprints.likeness(F.col("a"), F.col("b")).alias("near")).collect():
        a, b = shingles(texts[r.i] or ""), shingles(texts[r.j] or "")
        true = len(a & b) / len(a | b) if a | b else 1.0
        errors.append(r.near - true)
        assert 0 <= r.near <= 1 and abs(errors[-1]) < 0.16 and (a != b or r.near == 1)
    assert abs(np.mean(errors)) < 0.01 and np.std(errors) < 0.035


def test_edited_texts_take_the_start_of_the_next_document(spark, scratch_dir, texts):
    spark.createDataFrame([(7 * i, t) for i, t in enumerate(texts)], "doc_id long, text string").repartition(4).write.parquet(f"{scratch_dir}/documents.parquet")
    found = {r.doc_id: r for r in fingerprints.document_fingerprints(spark, scratch_dir).collect()}
    assert len(found) == len(texts)
    for i, text in enumerate(texts):
        own, following = text or "", texts[i - 1] or ""
        half = len(own) // 2
        row = found[7 * i]
        assert (row.n_chars, row.edited_sha256) == (len(own), sha(own[: len(own) - half] + following[:half]))
        assert row.near_next == 1 if shingles(own) == shingles(following) else row.near_next <= 1
        assert bool(own.split()) == bool(row.fingerprint)


def test_fingerprints_of_repeated_ids_and_null_ids(spark):
    rows = [(1, "a b"), (1, "a b"), (1, "c"), (None, "last"), (None, None), (2, "first text")]
    found = fingerprints.beside_next(spark.createDataFrame(rows, "doc_id long, text string").withColumn("key", F.lit(1)))
    assert Counter((r.doc_id, r.text) for r in found.collect()) == Counter((i, t or "") for i, t in rows)
    assert fingerprints.beside_next(found.where("false")).count() == 0


def brute_force_clusters(rows, clusters: int, rounds: int, size: int):
    fine = [(i, [math.floor(1024 * x) for x in v]) for i, v in rows if v and len(v) == size and all(x is not None and math.isfinite(x) for x in v)]
    centres = [v for _, v in sorted(fine, key=lambda r: sha(f"3:{r[0]}"))[:clusters]]

    def nearest(v):
        return min((sum((x - y) ** 2 for x, y in zip(v, c, strict=True)), k) for k, c in enumerate(centres))

    for _ in range(rounds):
        own = [nearest(v)[1] for _, v in fine]
        for k in range(len(centres)):
            members = [v for (_, v), c in zip(fine, own, strict=True) if c == k]
            if members:
                centres[k] = [sum(column) // len(members) for column in zip(*members, strict=True)]
    return Counter((i, nearest(v)[1], nearest(v)[0]) for i, v in fine), centres


@pytest.mark.parametrize(("clusters", "spread"), [(8, 0.3), (1, 1.0), (5, 0.0), (8, 40.0)])
def test_clusters_equal_comparing_everything(spark, clusters, spread):
    rng = np.random.default_rng(clusters)
    rows = [(i, (rng.normal(size=4) * spread + i % 6).tolist()) for i in range(500)]
    rows += [(900, None), (901, [1.0]), (902, [None] * 4), (903, [math.nan] * 4), (904, [math.inf] * 4), (905, []), rows[3], rows[3]]
    frame = spark.createDataFrame(rows, "vec_id long, embedding array<double>").repartition(5).withColumn("cluster", F.lit("clash"))
    found, centres = centroids.clustered(frame, Scratch(spark, "test"), clusters, 10, 4)
    expected, last = brute_force_clusters(rows, clusters, 10, 4)
    assert centres.tolist() == last
    assert Counter((r.vec_id, r.cluster, r.distance) for r in found.collect()) == expected


def test_few_vectors_are_compared_again():
    rng = np.random.default_rng(2)
    points = centroids.whole_numbers((rng.normal(size=(3000, 6)) * 0.1 + rng.integers(0, 4, 3000)[:, None]).tolist())
    block, centres = centroids.Block(points, 4), centroids.Centres(points[:4].copy(), np.zeros(4))
    centres.points[:] = np.arange(4)[:, None] * 1024
    assert block.assign(centres) == 3000
    step = np.full((4, 6), 3)
    ways = np.sqrt((step[0] ** 2).sum())
    assert block.assign(centroids.Centres(centres.points + step, np.full(4, 2 * ways))) < 300


def test_clusters_of_nothing_and_of_few(spark, scratch_dir):
    none = spark.createDataFrame([], "vec_id long, embedding array<float>")
    assert centroids.clustered(none, Scratch(spark, "test"))[0].count() == 0
    none.write.parquet(f"{scratch_dir}/embeddings.parquet")
    assert centroids.vector_clusters(spark, scratch_dir).count() == 0
    two = spark.createDataFrame([(1, [0.0] * 64), (None, [1e300] * 64)], "vec_id long, embedding array<double>")
    assert {(r.vec_id, r.cluster, r.distance) for r in centroids.clustered(two, Scratch(spark, "test"))[0].collect()} == {(1, 0, 0), (None, 1, 0)}
