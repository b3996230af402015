"""Near-duplicates, benchmark overlaps, mixing, toxicity and nearest vectors against brute force."""

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from deskflow.llm import components, decontaminate, mixing, nearest, simhash, toxicity

WORDS = [a + b for a in ("ba", "ko", "li", "mu", "ne", "ra") for b in ("don", "fel", "gris", "tan", "ver", "zu")]


def _text(seed: int, n: int = 60) -> str:
    draw = random.Random(seed)
    return " ".join(draw.choice(WORDS) + str(draw.randrange(30)) for _ in range(n))


def _brute_components(prints: dict, bits: int) -> dict:
    group = {k: k for k in prints}
    changed = True
    while changed:
        changed = False
        for a in prints:
            for b in prints:
                if (prints[a] ^ prints[b]).bit_count() <= bits and group[a] != group[b]:
                    group[a] = group[b] = min(group[a], group[b])
                    changed = True
    return group


def test_fingerprints_link_like_brute_force(spark):
    draw = random.Random(1)
    # Chains of small changes, so that some groups hold only through others.
    numbers = [0, 1, 7]
    for _ in range(25):
        at = draw.getrandbits(64)
        for _ in range(8):
            at ^= 1 << draw.randrange(64) | 1 << draw.randrange(64)
            numbers.append(at)
    prints = dict(enumerate(dict.fromkeys(numbers)))
    signed = {n - (1 << 64) if n >> 63 else n: k for k, n in prints.items()}
    frame = spark.createDataFrame([(s,) for s in signed], "fingerprint bigint")
    want = _brute_components(prints, 3)
    for leaf in (simhash.SHARD_LEAF, 4):  # the small leaf cuts shards into rings
        whole, simhash.SHARD_LEAF = simhash.SHARD_LEAF, leaf
        roots = {r.node: r.root for r in components.connected_components(simhash.fingerprint_links(frame)).collect()}
        simhash.SHARD_LEAF = whole
        groups = {}
        for s, k in signed.items():
            groups.setdefault(roots.get(s, s), set()).add(k)
        assert sorted(map(sorted, groups.values())) == sorted(
            sorted(k for k in want if want[k] == root) for root in set(want.values()))


def test_vantage_tree_finds_every_pair():
    points = np.random.default_rng(2).integers(0, 1 << 14, 900).astype(np.uint64)
    found = {(int(a), int(b)) for q, p in simhash.tree_pairs(points, points, 3) for a, b in zip(q, p)}
    near = np.bitwise_count(points[:, None] ^ points) <= 3
    assert found == set(zip(*map(list, map(np.ndarray.tolist, np.nonzero(near)))))


def test_one_document_of_each_group_stays(spark):
    texts = {1: _text(1), 2: _text(1), 3: _text(2), 4: "", 5: None, 6: "  \t", 7: _text(3, 2000), 8: _text(3, 2000) + " end"}
    docs = spark.createDataFrame([*texts.items(), (3, texts[3]), (None, "no id here")], "doc_id bigint, text string")
    rows = {r.doc_id: r for r in simhash.near_duplicates(docs).collect()}
    assert [rows[i].component_id for i in range(1, 9)] == [1, 1, 3, 4, 4, 4, 7, 7] and rows[4].fingerprint == "0" * 16
    assert sorted(r.doc_id or 0 for r in simhash.keep_one(docs).collect()) == [0, 1, 3, 4, 7]
    assert simhash.near_duplicates(docs.limit(0)).count() == 0


def test_benchmark_overlaps(spark):
    item = _text(5, 30).split()
    replaced = [w if k % 6 else "other" for k, w in enumerate(item)]
    texts = {1: f"{_text(6)} {' '.join(item).upper()} {_text(7)}", 2: f"{_text(8)} {' '.join(replaced)}", 3: _text(9, 500), 4: None, 5: "",
             6: " ".join(item[:6]) + " " + _text(10), 7: " ".join(item[8:24])}
    docs = spark.createDataFrame(list(texts.items()), "doc_id bigint, text string")
    bench = spark.createDataFrame([(1, " ".join(item)), (1, " ".join(item)), (2, None), (None, "x"), (3, "short one")], "item_id bigint, text string")
    rows = {r.doc_id: r for r in decontaminate.contaminated_documents(docs, bench).collect()}
    assert set(rows) == {1, 2, 7} and (rows[1].first_word, rows[1].last_word, rows[1].matched) == (60, 89, 30)
    whole, decontaminate.PART_WORDS = decontaminate.PART_WORDS, 1  # every item a part of its own
    assert decontaminate.contaminated_documents(docs, bench).count() == 3
    decontaminate.PART_WORDS = whole
    assert decontaminate.without_benchmark(docs, bench).count() == 4
    assert decontaminate.without_benchmark(docs, bench.limit(0)).count() == 7


@pytest.mark.parametrize("length, replaced", [(15, (3, 11)), (15, (2, 7, 12)), (20, (3, 7, 11, 15)), (25, (1, 5, 9, 14, 18, 22)), (40, range(3, 40, 4))])
def test_overlaps_with_several_replaced_words(length, replaced):
    item = _text(20 + length, length).split()
    changed = " ".join("other" if k in replaced else w for k, w in enumerate(item))
    index = decontaminate._Index([(1, " ".join(item)), (2, _text(12, length))], decontaminate.MASKS)
    assert index.overlaps(f"{_text(13)} {changed} {_text(14)}") == [(1, 60, 59 + length - (length - 1 in replaced), length - len(replaced))]


def test_short_items_overlap_word_for_word():
    items = [(1, "short one"), (2, "five words and not more"), (3, "alone"), (4, "?!")]
    index = decontaminate._Index(items, decontaminate.MASKS)
    assert sorted(index.overlaps("A short one. Five words, and not more! Short and one.")) == [(1, 1, 2, 2), (2, 3, 7, 5)]
    assert index.overlaps("five words and no more, short") == []


def _targets(sizes: list[int], most: float) -> list[float]:
    """Shares by weight, the excess over the limit shared out again and again."""
    weights, target, fixed = [(5, 2, 1)[k % 3] for k in range(len(sizes))], [0.0] * len(sizes), set()
    while True:
        left = sum(sizes) - sum(most * sizes[k] for k in fixed)
        free = sum(w for k, w in enumerate(weights) if k not in fixed)
        for k in range(len(sizes)):
            target[k] = most * sizes[k] if k in fixed else left * weights[k] / free
        over = {k for k in range(len(sizes)) if k not in fixed and target[k] > most * sizes[k]}
        if not over:
            return target
        fixed |= over


@pytest.mark.parametrize("sizes", [[10, 500, 900, 40, 1], [100], [0, 7, 7], [5, 5, 5, 5, 5, 100_000]])
def test_source_targets_equal_repeated_sharing(spark, sizes):
    rows = spark.createDataFrame([(None if k == len(sizes) - 1 else f"s{k}", n) for k, n in enumerate(sizes)], "source string, size bigint")
    got = [r.target for r in mixing.source_targets(rows, (5, 2, 1), 3.0).orderBy(F.asc_nulls_last("source")).collect()]
    assert got == pytest.approx(_targets(sizes, 3.0))


def test_mix_takes_documents_near_their_targets(spark):
    docs = spark.range(6000).select(F.col("id").alias("doc_id"), F.repeat(F.lit("w "), F.lit(9)).alias("text"),
                                    F.concat(F.lit("s"), (F.col("id") % 4)).alias("source"), F.lit("clash").alias("size"))
    mixed = mixing.mix_sources(docs)
    for r in mixed.groupBy("source").agg(F.first("target").alias("target"), F.sum(F.col("size") * F.col("copies")).alias("taken"),
                                         F.max("copies").alias("most")).collect():
        assert r.taken == pytest.approx(r.target, rel=0.1) and r.most <= 3
    assert mixed.select("doc_id", "copies").exceptAll(mixing.mix_sources(docs.repartition(7)).select("doc_id", "copies")).count() == 0
    assert mixing.take_copies(mixed).count() == mixed.agg(F.sum("copies")).first()[0]
    assert mixing.mix_sources(docs.limit(0)).count() == 0


def test_network_gradients():
    net, draw = toxicity.Network(3, 4), np.random.default_rng(0)
    x, y = draw.standard_normal((5, 6, 3)), np.array([0, 1, 0, 1, 1.0])
    grads = net.gradients(x, y)
    loss = lambda: np.mean(np.log1p(np.exp(np.where(y > 0, -1, 1) * net.forward(x)[0])))
    for name, w in net.weights.items():
        at = tuple(draw.integers(n) for n in w.shape)
        old, sides = w[at], []
        for step in (1e-5, -1e-5):
            w[at] = old + step
            sides.append(loss())
        w[at] = old
        assert (sides[0] - sides[1]) / 2e-5 == pytest.approx(grads[name][at], abs=1e-7)


def test_toxicity_on_held_out_texts(spark):
    """Made-up rude stems, in spellings that the training texts partly lack."""
    draw = random.Random(3)

    def row(k: int) -> tuple:
        words = _text(k, draw.randrange(20, 400)).split()
        if k % 5 == 0:
            for _ in range(3):
                words.insert(draw.randrange(len(words)), "grumpf" + draw.choice(WORDS))
        return k, " ".join(words), int(k % 5 == 0)

    rows = spark.createDataFrame([row(k) for k in range(1200)], "doc_id bigint, text string, toxic int")
    docs = rows.select("doc_id", "text").union(spark.createDataFrame([(9001, None), (9002, "")], "doc_id bigint, text string"))
    model = toxicity.fit_toxicity(docs, rows.select("doc_id", "toxic"))
    scored = toxicity.score_toxicity(docs, model)
    right = scored.join(rows, "doc_id").filter("held_out").agg(F.avg((F.col("predicted") == F.col("toxic")).cast("int"))).first()[0]
    assert right > 0.97
    assert {r.predicted for r in scored.filter("doc_id > 9000").collect()} == {0}
    none = toxicity.fit_toxicity(docs, rows.select("doc_id", "toxic").limit(0))
    assert toxicity.score_toxicity(docs, none).agg(F.max("score")).first()[0] == 0.0


def test_toxic_words_late_in_long_runs():
    """Made-up rude stems behind the first characters of runs without spaces."""
    rude = [f"grumpf{w}" for w in WORDS]
    texts = [_text(k, 60) + (" " + " ".join(rude[k % 30:k % 30 + 3]) if k % 5 == 0 else "") for k in range(800)]
    model = toxicity.train_model(texts, [int(k % 5 == 0) for k in range(800)])
    runs = ["/".join([*_text(900 + k, 30).split(), *(rude[k:k + 3] if k % 2 else [])]) for k in range(20)]
    assert [bool(s >= toxicity.THRESHOLD) for s in model.scores(runs)] == [k % 2 == 1 for k in range(20)]
    run = "".join(map(chr, range(0x4E00, 0x4E00 + 500)))
    pieces = toxicity.split_words(f"a {run} b")
    assert all(any(run[k:k + 16] in p for p in pieces) for k in range(485)) and max(map(len, pieces)) == 64


def test_nearest_vectors_recall_and_ties(spark):
    draw = np.random.default_rng(4)
    vectors = draw.standard_normal((3000, 16)) * draw.uniform(0.5, 2, (3000, 1))
    vectors[100:140] = vectors[100]  # equal vectors: ties go to the smaller id
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)]
    odd = [(5000, None), (5001, [0.0] * 16), (5002, [float("nan")] * 16), (5003, [None] * 16), (5004, [1.0]), (None, [1.0] * 16)]
    table = spark.createDataFrame(rows + odd, "vec_id bigint, embedding array<double>")
    found = {}
    for r in nearest.nearest_vectors(table, table.filter("vec_id % 20 = 0"), k=10).orderBy("query_id", "rank").collect():
        found.setdefault(r.query_id, []).append(r.vec_id)
    assert set(found) == set(range(0, 3000, 20))
    hits = 0
    for q, ids in found.items():
        scores = (vectors * vectors[q]).sum(axis=1)
        scores[q] = -np.inf
        hits += len(set(np.lexsort((np.arange(3000), -scores))[:10].tolist()) & set(ids))
        assert q not in ids and len(ids) == 10
    assert hits / 10 / len(found) >= 0.9
    few = table.filter("vec_id < 5")
    assert nearest.nearest_vectors(few, few.filter("vec_id = 0")).count() == 4
    assert nearest.nearest_vectors(few.limit(0), few).count() == 0


def test_pipeline_stages_keep_the_columns(spark, sf001):
    docs = spark.read.parquet(f"{sf001}/documents.parquet")
    for name, stage in corpus_pipeline.STAGES[:-1]:
        assert stage(spark, docs, sf001).columns == docs.columns, name
    assert corpus_pipeline.run(spark, sf001).count() > 0
