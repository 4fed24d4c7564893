"""Corpus operators against brute force, exact round trips and held-out labels, on small made-up texts."""

from __future__ import annotations

import hashlib
import math
import random
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from leadtime.llm import bpe, grades, langid, minhash, neighbours, numbering, packing, repeats, rules, segmentations, shardtree, tokencounts
from leadtime.llm.components import connected_components
from leadtime.llm.scratch import Scratch

COLUMNS = "doc_id long, text string, lang string, source string, n_chars long"


def make_texts() -> list[tuple[int | None, str | None]]:
    """Made-up texts: nulls, blanks, copies, near copies, repeated passages, odd characters and one long text."""
    rng = random.Random(7)
    words = ["".join(rng.choices("abcdefghij", k=rng.randint(1, 8))) for _ in range(400)]
    passage = " ".join(rng.choices(words, k=70))
    texts: list[str | None] = [None, "", " \t\n", "one", "Two words", "é ß 日本", "<|endoftext|> a  b   c ", "12 34 ## $$"]
    for _ in range(25):
        base = rng.choices(words, k=rng.randint(5, 260))
        texts.append(" ".join(base))
        if len(base) > 120:
            base[60] = "changed"
            texts += [" ".join(base), " ".join(base).upper()]
        if rng.random() < 0.4:
            texts += [texts[-1], texts[-1] + "\n" + passage, passage[:-3] + " " + texts[-1]]
    texts.append("spam " * 300)
    texts.append(" ".join(rng.choices(words, k=6000)))
    return [*enumerate(texts), (None, texts[20]), (3, "one")]


@pytest.fixture(scope="module")
def texts():
    return make_texts()


@pytest.fixture(scope="module")
def docs(spark, texts):
    rows = [(i, t, "xx" if i and i % 2 else None, "s", len(t or "")) for i, t in texts]
    return spark.createDataFrame(rows, COLUMNS).repartition(3).withColumn("document", F.lit("clash")).withColumn("m", F.lit(1))


@pytest.fixture(scope="module")
def no_docs(docs):
    return docs.where("false")


def shingles(text: str | None) -> set:
    words = (text or "").encode().lower().split()
    return {tuple(words[i : i + 5]) for i in range(len(words) - 4)} or ({tuple(words)} if words else set())


def test_rule_measurements(docs, texts):
    found = Counter((r.doc_id, r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) for r in rules.rule_ledger(docs).collect())
    expected = Counter()
    for i, text in texts:
        raw = (text or "").encode()
        words = raw.split()
        windows = Counter(tuple(words[k : k + 5]) for k in range(len(words) - 4))
        covered = {k + j for k in range(len(words) - 4) if windows[tuple(words[k : k + 5])] > 1 for j in range(5)}
        lines = [line for line in raw.split(b"\n") if line.split()]
        symbols = sum(c in "#*$%&|<>" for c in text or "")
        expected[i, len(words), sum(len(w.decode()) for w in words), symbols, len(lines) - len(set(lines)), len(covered)] += 1
    assert found == expected


def test_ablation_equals_policies_without_the_rule(docs):
    ledger = rules.rule_ledger(docs).cache()
    kept = ledger.where(rules.passes(2)).count()
    for row in rules.ablation(ledger, 2).collect():
        mask = rules.rule_mask([r for r in rules.POLICIES[2] if r != row.rule])
        assert ledger.where(F.col("failed_rules").bitwiseAND(F.lit(mask)) == 0).count() - kept == row.only_this
    assert rules.kept_documents(docs).columns == docs.columns and rules.kept_documents(docs).count() == kept


def test_language_of_held_out_documents(spark, tiny):
    found = langid.document_languages(spark, tiny).join(spark.read.parquet(f"{tiny}/documents.parquet").select("doc_id", "lang"), "doc_id")
    held = found.where("held_out and lang_pred <> 'und'").collect()
    assert sum(r.lang == r.lang_pred for r in held) >= 0.95 * len(held) > 0


def test_language_without_letters_or_profiles(docs, no_docs):
    predict = langid.language_predictor(langid.language_profiles(no_docs))
    assert {r.p.lang for r in docs.select(predict(F.col("text")).alias("p")).collect()} == {"und"}


def test_grades_on_held_out_labels(spark, small):
    docs = spark.read.parquet(f"{small}/documents.parquet")
    labels = grades.label_grades(spark.read.parquet(f"{small}/labels.parquet"))
    held = langid.held_out_quarter(F.col("doc_id"))
    found = grades.graded(docs, grades.grade_model(docs, labels.where(~held)))
    rated = found.withColumn("kept", grades.selected(found)).select("document.doc_id", "kept", "tail").join(labels.where(held), "doc_id").collect()
    assert all(r.tail[0] >= r.tail[1] for r in rated)
    good = [r.kept for r in rated if r.grade == 2]
    assert sum(good) >= 0.95 * len(good)
    assert sum(r.kept == (r.grade == 2) for r in rated) >= 0.8 * len(rated)


def test_grades_without_ratings_keep_everything(docs):
    none = docs.select("doc_id", F.lit(1).alias("quality"), F.lit(0).alias("toxic")).where("false")
    assert grades.selected_documents(docs, none).count() == docs.count()


def test_near_duplicates_equal_all_pairs(spark, docs, texts):
    sets = {i: shingles(t) for i, t in texts if i is not None}
    least = {i: i for i in sets}
    for _ in sets:
        for a in sets:
            for b in sets:
                common = len(sets[a] & sets[b])
                if common and 100 * common >= 85 * (len(sets[a]) + len(sets[b]) - common):
                    least[a] = min(least[a], least[b])
        if all(least[least[i]] == least[i] for i in sets):
            break
    found = minhash.near_duplicate_classes(docs, Scratch(spark, "test")).collect()
    assert len(found) == len(texts)
    assert {(r.doc_id, r.n_shingles, r.component_id) for r in found if r.doc_id is not None} == {(i, len(sets[i]), least[i]) for i in sets}


def test_links_across_blocks_connect_chains():
    sets = [np.arange(i, i + 100, dtype=np.uint64) for i in range(0, 300, 5)]
    links = minhash.confirmed_links(np.arange(len(sets)), sets, 85)
    assert len(links) == len(sets) - 1 and all(abs(a - b) == 1 for a, b in links)


def test_components_of_a_long_path(spark):
    links = spark.range(300).select(F.col("id").alias("a"), (F.col("id") + 1).alias("b"))
    found = connected_components(links, Scratch(spark, "test"), "path").collect()
    assert len(found) == 301 and {r.component for r in found} == {0}


def test_difference_cover_reaches_every_residue():
    assert {(a - b) % repeats.PERIOD for a in repeats.COVER for b in repeats.COVER} == set(range(repeats.PERIOD))


def test_repeated_strings_equal_brute_force(docs, texts):
    raw = [(i, (t or "").encode()) for i, t in texts]
    seen = Counter(t[k : k + 200] for _, t in raw for k in range(len(t) - 199))
    expected = Counter()
    for i, t in raw:
        gone = np.zeros(len(t), bool)
        for k in range(len(t) - 199):
            if seen[t[k : k + 200]] > 1:
                gone[k : k + 200] = True
        kept = bytes(np.frombuffer(t, np.uint8)[~gone])
        expected[i, len(t), int(gone.sum()), int((np.diff(gone.astype(int), prepend=0) == 1).sum()), hashlib.sha256(kept).hexdigest()] += 1
    found = Counter((r.doc_id, r.n_bytes, r.n_removed, r.n_spans, r.kept_sha256) for r in repeats.repeated_spans(docs).collect())
    assert found == expected
    cut = repeats.without_repeats(docs)
    assert cut.columns == docs.columns
    assert cut.agg(F.sum(F.octet_length("text"))).first()[0] == sum(n - m for (_, n, m, _, _), c in expected.items() for _ in range(c))


def test_texts_without_repeats(spark):
    rng = random.Random(11)
    long = [(i, "".join(rng.choices("abcdef ", k=900))) for i in range(4)]
    for rows in (long, [(1, "short")], [*long, (9, long[0][1]), (10, "short")]):
        for row in repeats.repeated_spans(spark.createDataFrame(rows, "doc_id long, text string").coalesce(1)).collect():
            assert row.n_removed == (900 if len(rows) == 6 and row.doc_id in (0, 9) else 0)


def test_one_chunk_with_repeats_beside_others_without(spark, monkeypatch):
    monkeypatch.setattr(repeats, "CHUNK_BYTES", 1000)
    rng = random.Random(12)
    rows = [(i, "".join(rng.choices("abcdef ", k=900))) for i in range(6)]
    found = repeats.repeated_spans(spark.createDataFrame([*rows, (7, rows[2][1])], "doc_id long, text string").coalesce(1)).collect()
    assert {r.doc_id: r.n_removed for r in found} == {i: 900 if i in (2, 7) else 0 for i in (*range(6), 7)}


def test_one_of_a_repeated_row_survives(spark):
    rng = random.Random(13)
    text = " ".join("".join(rng.choices("abcdef", k=5)) for _ in range(90))
    rows = [(1, text), (1, text), (2, text), (3, "other words here"), (None, "no id " + text[:300]), (None, "no id " + text[:300]), (None, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    for name in ("_dropped", "_spans", "text_key", "id", "row", "spans"):
        docs = docs.withColumn(name, F.lit(1))
    kept = minhash.distinct_documents(docs)
    assert kept.columns == docs.columns
    assert Counter((r.doc_id, r.text) for r in kept.collect()) == Counter({rows[0]: 1, rows[3]: 1, rows[4]: 1, rows[6]: 1})
    cut = repeats.without_repeats(kept.where("doc_id is not null"))
    assert cut.columns == docs.columns and Counter((r.doc_id, r.text) for r in cut.collect()) == Counter([rows[0], rows[3]])


def test_token_ids_equal_the_tokenizer(texts):
    reference = Tokenizer.from_file(bpe.default_vocabulary())
    odd = ["", "a ", "a  b", "a\n \nb", "x\x85 \x85y", "\r\n c", "it's  we'll", "a　 b", "x<|endoftext|>y", "<|endoftext|>", "a <|endoftext|> b<|endoftext|>"]
    column = [*(t for _, t in texts), *odd]
    offsets, ids = bpe.token_ids(pa.array(column), bpe.default_vocabulary())
    for text, a, b in zip(column, offsets[:-1], offsets[1:], strict=True):
        assert ids[a:b].tolist() == reference.encode(text or "", add_special_tokens=False).ids


def test_packing_places_every_piece_once(docs, texts):
    rows = packing.packed_documents(docs, limit=256).collect()
    sequences: dict[int, list] = {}
    for r in rows:
        sequences.setdefault(r.sequence_id, []).append((r.offset, r.length))
    for places in sequences.values():
        at = 0
        for offset, length in sorted(places):
            assert offset == at
            at += length
        assert at <= 256
    offsets, _ = bpe.token_ids(pa.array([t for _, t in texts]), bpe.default_vocabulary())
    assert sum(r.length for r in rows) == offsets[-1] + len(texts)
    assert len(sequences) <= 1.05 * sum(r.length for r in rows) / 256 + 1


@pytest.mark.parametrize("seed", range(5))
def test_packing_plan_uses_the_histogram(seed):
    counts = np.bincount(np.random.default_rng(seed).integers(1, 65, 10**seed), minlength=65)
    used = np.zeros(65, np.int64)
    for content, times in packing.packing_plan(counts, 64):
        assert sum(content) <= 64 and times > 0
        for n in content:
            used[n] += times
    assert (used == counts).all()


def test_token_totals_follow_inserts_revisions_and_deletes(spark, docs, scratch_dir):
    rollup = tokencounts.TokenRollup(spark, f"{scratch_dir}/totals")
    assert rollup.totals().count() == 0
    old = tokencounts.counted(docs.where("doc_id is not null").dropDuplicates(["doc_id"]), bpe.default_vocabulary(), "v1")
    new = old.withColumn("image", F.col("image").withField("tokenizer", F.lit("v2")))
    assert rollup.commit("load", tokencounts.inserts(old)) and not rollup.commit("load", tokencounts.inserts(old))
    before = rollup.totals().agg(F.sum("documents"), F.sum("tokens")).first()
    rollup.commit("new version", tokencounts.revisions(old, new))
    assert {r.tokenizer for r in rollup.totals().collect()} == {"v2"}
    assert rollup.totals().agg(F.sum("documents"), F.sum("tokens")).first() == before
    rollup.commit("gone", tokencounts.deletes(new))
    assert rollup.totals().count() == 0


def test_a_new_shard_only_takes_and_weights_hold(spark):
    keys = spark.range(20000).select("id", F.lit(1).alias("region"))
    tree = [shardtree.Shard(0, 0, 0, 1.0), shardtree.Shard(0, 1, 1, 2.0), shardtree.Shard(1, 2, 2, 1.0)]
    both = shardtree.place(shardtree.place(keys, F.col("id"), tree, "a"), F.col("id"), [*tree, shardtree.Shard(2, 3, 3, 4.0)], "b").select("a.shard", "b.shard").toDF("a", "b")
    share = {r.b: r["count"] / 20000 for r in both.groupBy("b").count().collect()}
    assert both.where("a <> b and b <> 3").count() == 0
    assert all(abs(share[i] - w / 8) < 0.015 for i, w in enumerate([1, 2, 1, 4]))


def test_a_changed_weight_moves_rows_only_through_its_branches(spark):
    tree = shardtree.shard_tree(16)
    heavier = [leaf._replace(weight=3.0) if leaf.shard == 5 else leaf for leaf in tree]
    moved = shardtree.place(shardtree.place(spark.range(20000), F.col("id"), tree, "a"), F.col("id"), heavier, "b").where("a <> b").collect()
    assert moved
    for row in moved:
        # Shard 5 lies in region 0, rack 1: whoever moves goes up to the first level that changed.
        if row.a.region != row.b.region:
            assert row.b.region == 0
        elif row.a.rack != row.b.rack:
            assert (row.b.region, row.b.rack) == (0, 1)
        else:
            assert row.b.shard == 5


def test_every_document_has_a_shard_and_a_slot(spark, docs, no_docs, texts, scratch_dir):
    docs.drop("document", "m").write.parquet(f"{scratch_dir}/documents.parquet")
    found = shardtree.document_shards(spark, scratch_dir).collect()
    expected = Counter((i, len((t or "").encode()) + 1, zlib.crc32((t or "").encode())) for i, t in texts)
    assert Counter((r.doc_id, r.size, r.text_crc32) for r in found) == expected
    for shard in {r.shard for r in found}:
        assert sorted(r.slot for r in found if r.shard == shard) == list(range(sum(r.shard == shard for r in found)))
    assert all(0 <= r.shard < 16 and r.grown_shard in (r.shard, 16) for r in found)
    no_docs.write.parquet(f"{scratch_dir}/none/documents.parquet")
    assert shardtree.document_shards(spark, f"{scratch_dir}/none").count() == 0


def test_numbers_are_gapless_per_group(spark):
    rows = spark.range(1000).withColumn("g", F.when(F.col("id") < 700, 0).otherwise(F.col("id") % 3))
    for row in numbering.numbered(rows, "g", F.pmod(F.xxhash64("id"), F.lit(5)), ["id"], "n").groupBy("g").agg(F.sort_array(F.collect_list("n")).alias("n")).collect():
        assert row.n == list(range(len(row.n)))


def test_nearest_vectors_with_odd_rows(spark):
    rng = np.random.default_rng(1)
    rows = [(i, rng.normal(size=8).tolist()) for i in range(600)]
    rows += [(600 + i, rows[40][1]) for i in range(30)] + [(700, None), (701, [0.0] * 8), (702, [math.nan] * 8), (703, [None] * 8), (704, [1.0]), (705, [])]
    found = neighbours.nearest(spark.createDataFrame(rows, "vec_id long, embedding array<double>"), F.col("vec_id") % 20 == 0, 20).collect()
    fine = {i: np.array(v) for i, v in rows if i < 700}
    hits = 0
    for query in (i for i in fine if i % 20 == 0):
        best = sorted(((-float(fine[query] @ v), i) for i, v in fine.items() if i != query))[:20]
        own = sorted((r.rank, r.vec_id) for r in found if r.query_id == query)
        assert [rank for rank, _ in own] == list(range(1, 21))
        hits += len({i for _, i in own} & {i for _, i in best})
    assert hits >= 0.9 * 20 * len([i for i in fine if i % 20 == 0])


def test_one_very_long_vector_hides_no_others(spark):
    rng = np.random.default_rng(2)
    x = rng.normal(size=(2500, 16))
    x /= np.linalg.norm(x, axis=1)[:, None]
    x[77] *= 10_000
    rows = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(x)], "vec_id long, embedding array<double>")
    found = {(r.query_id, r.vec_id) for r in neighbours.nearest(rows, F.col("vec_id") % 20 == 0).collect()}
    scores = x @ x.T
    np.fill_diagonal(scores, -np.inf)
    best = {(i, int(j)) for i in range(0, 2500, 20) for j in np.argsort(-scores[i])[:20]}
    assert len(found & best) >= 0.9 * len(best)


def test_nearest_vectors_are_found_in_every_shard(spark, monkeypatch):
    monkeypatch.setattr(neighbours, "SHARD_ROWS", 1500)
    x = np.random.default_rng(3).normal(size=(6000, 16))
    x /= np.linalg.norm(x, axis=1)[:, None]
    nodes = spark.createDataFrame([(i, bytearray(v.astype(np.float32).tobytes())) for i, v in enumerate(x)], "node long, vec binary")
    sizes = [r["count"] for r in neighbours.neighbour_graph(nodes, len(x), Scratch(spark, "test")).groupBy("shard").count().collect()]
    assert len(sizes) == 4 and sum(sizes) == len(x) and max(sizes) < 1.2 * 1500
    rows = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(x)], "vec_id long, embedding array<double>")
    found = {(r.query_id, r.vec_id) for r in neighbours.nearest(rows, F.col("vec_id") % 60 == 0).collect()}
    scores = x @ x.T
    np.fill_diagonal(scores, -np.inf)
    best = {(i, int(j)) for i in range(0, len(x), 60) for j in np.argsort(-scores[i])[:20]}
    assert len(found) == len(best) and len(found & best) >= 0.9 * len(best)


@pytest.mark.parametrize(("links", "total"), [([(i, i + 1) for i in range(9)], 10), ([(0, i) for i in range(1, 601)], 200_000)])
def test_search_follows_long_paths_and_keeps_more_in_large_graphs(spark, links, total):
    ids = sorted({i for link in links for i in link})
    nodes = spark.createDataFrame([(i, bytearray(np.array([1, i], np.float32).tobytes())) for i in ids], "node long, vec binary")
    graph = spark.createDataFrame([(i, [b for a, b in links if a == i] + [a for a, b in links if b == i]) for i in ids], "node long, around array<long>")
    query = nodes.where("node = 0").select(F.col("node").alias("query"), "vec", F.col("node").alias("start"))
    found = neighbours.search(query, nodes, graph, total, Scratch(spark, "test")).first()
    assert sorted({0, *found.ids}) == ids


def test_segmentations_round_trip_and_differ(docs, texts):
    known = segmentations.vocabulary(segmentations.default_model())
    by_id = {i: t or "" for i, t in texts}
    found = segmentations.segmentations(docs.where("doc_id is not null").dropDuplicates(["doc_id"]), samples=3).collect()
    assert all(segmentations.decode(r.ids, known) == by_id[r.doc_id] for r in found)
    assert len({(r.doc_id, tuple(r.ids)) for r in found}) == len(found)


def test_segmentations_of_words_of_any_length(spark):
    rng = random.Random(14)
    known = segmentations.vocabulary(segmentations.default_model())
    texts = ["".join(rng.choices("abcdefgh\n", k=n)) for n in (1000, 100_000)]
    found = segmentations.segmentations(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"), samples=3).collect()
    assert len({(r.doc_id, tuple(r.ids)) for r in found}) == 6
    assert all(segmentations.decode(r.ids, known) == texts[r.doc_id] for r in found)


def test_segmentations_are_drawn_without_replacement(spark):
    rows = spark.range(8000).select(F.col("id").alias("doc_id"), F.lit("abc").alias("text"))
    found = segmentations.segmentations(rows, samples=2).collect()
    chance = {tuple(r.ids): math.exp(r.log_prob) for r in found}
    for place in (0, 1):
        times = Counter(tuple(r.ids) for r in found if r["sample"] == place)
        for path, p in chance.items():
            expected = p if place == 0 else sum(q * p / (1 - q) for other, q in chance.items() if other != path)
            assert abs(times[path] / 8000 - expected) < 0.02


def test_empty_tables(spark, no_docs):
    assert rules.rule_ledger(no_docs).count() == 0
    assert minhash.distinct_documents(no_docs).count() == 0
    assert repeats.without_repeats(no_docs).count() == 0
    assert packing.packed_documents(no_docs).count() == 0
    assert segmentations.segmentations(no_docs).count() == 0
    assert neighbours.nearest(spark.createDataFrame([], "vec_id long, embedding array<float>"), F.lit(True)).count() == 0
