"""Repeated passages, the document manifest and the prefix trie against plain computations."""

import hashlib
import random

import numpy as np
import pyarrow as pa

from deskflow.llm import manifest, prefix_trie, repeats

DOCS = "doc_id bigint, source string, lang string, n_chars int, text string, doc string, part int"


# --- repeated passages ---------------------------------------------------------

def plain_repeats(texts):
    """Kept bytes by trying every stretch in order."""
    seen, kept = set(), []
    for text in texts:
        data, covered = (text or "").encode(), set()
        for start in range(len(data) - repeats.LENGTH + 1):
            stretch = data[start:start + repeats.LENGTH]
            if stretch in seen:
                covered.update(range(start, start + repeats.LENGTH))
            seen.add(stretch)
        kept.append(bytes(b for i, b in enumerate(data) if i not in covered))
    return kept


def removed(spark, rows):
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, doc string, places int")
    return repeats.remove_repeats(docs).collect()


def test_repeats_equal_every_stretch_tried(spark):
    rng = random.Random(5)
    words = [f"w{i}é" if i % 7 == 0 else f"word{i}" for i in range(60)]
    passages = [" ".join(rng.choices(words, k=n)) for n in (12, 14, 20, 40, 80)]
    texts = [" ".join(rng.choices(words, k=rng.randint(0, 30))) + rng.choice(passages)[rng.randint(0, 9):]
             + " ".join(rng.choices(words, k=rng.randint(0, 30))) + rng.choice(passages) for _ in range(150)]
    texts += ["", None, "short", "x" * 700, "x" * 350, "ab" * 400, passages[0][:99], passages[4], passages[4]]
    got = removed(spark, [(i, text, "clash", 1) for i, text in enumerate(texts)])
    assert [bytes(r.kept) for r in sorted(got)] == plain_repeats(texts)


def test_repeats_shuffle_the_texts_once(spark):
    rng = random.Random(8)
    passage = "".join(rng.choices("abcdefgh ", k=300))
    texts = ["".join(rng.choices("ijklmnop ", k=200)) + passage[i:i + 150] for i in range(100)]
    threshold = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        cut = repeats.remove_repeats(spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string"))
        assert [bytes(r.kept) for r in sorted(cut.collect())] == plain_repeats(texts)
        assert "ReusedExchange" in cut._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", threshold)


def test_stored_suffixes_compress():
    rng = np.random.default_rng(9)
    runs = np.zeros(20000, repeats.RUN)
    for name in ("more", "text", "left", "right"):
        runs[name] = rng.integers(0, np.iinfo(runs[name].dtype).max, len(runs), runs[name].dtype)
    runs["doc"], runs["start"] = rng.integers(0, 200000, len(runs)), rng.integers(0, 3000, len(runs))
    runs.sort(order="text")
    batch = repeats._dealt([runs], 2, repeats.RUN)
    stored = [part.as_buffer() for part in batch["suffixes"]]
    assert sum(pa.compress(part, "lz4").size for part in stored) < 0.85 * runs.nbytes
    back = np.concatenate([repeats._unpacked(part, repeats.RUN) for part in stored])
    assert np.array_equal(np.sort(back, order="text"), runs)


def test_repeats_in_a_text_longer_than_a_block(spark):
    rng = random.Random(6)
    whole = "".join(rng.choices("abcdefgh ", k=repeats.BLOCK + 5000))
    edge = repeats.BLOCK - 150
    texts = [whole, "start " + whole[edge:edge + 400] + " end", whole[:3000]]
    got = {r.doc_id: r for r in removed(spark, [(i, t, None, None) for i, t in enumerate(texts)])}
    assert bytes(got[0].kept).decode() == whole and bytes(got[2].kept) == b""
    assert [tuple(s) for s in got[1].removed] == [(6, 406)]


def test_repeats_without_usable_ids(spark):
    text = "".join(random.Random(7).choices("abcdef ", k=300))
    got = removed(spark, [(None, text, None, None), (3, text, None, None), (3, text, None, None), (None, None, None, None)])
    assert sorted((r.doc_id is None, len(r.kept)) for r in got) == [(False, 0), (False, 0), (True, 0), (True, 300)]
    assert removed(spark, []) == []


# --- manifest --------------------------------------------------------------------

def digest(text):
    return hashlib.sha256(text.encode()).hexdigest()


def plain_leaf(row):
    return digest("".join("-" if v is None else f"{len(str(v).encode())}:{v}" for v in row[:5]))


def plain_root(nodes, fanout=3):
    while len(nodes) > 1:
        nodes = [digest("".join(nodes[i:i + fanout])) for i in range(0, len(nodes), fanout)]
    return nodes[0]


def table(sizes):
    """Documents of sources with the given numbers of rows, out of order."""
    rows = [(i * 7 % 9973, source, "en" if i % 3 else None, i, f"text {i}\nmore" if i % 5 else None, "x", 1)
            for s, (source, size) in enumerate(sizes.items()) for i in range(s * 1000, s * 1000 + size)]
    random.Random(1).shuffle(rows)
    return rows


def test_manifest_roots(spark):
    rows = table({None: 1, "b": 3, "é": 4, "a": 700, "z": 243, "zz": 244})
    got = manifest.verify_documents(spark.createDataFrame(rows, DOCS), spark.createDataFrame(rows[5:], DOCS)).collect()
    subroots = {s: plain_root([plain_leaf(r) for r in sorted(rows) if r[1] == s]) for s in {r[1] for r in rows}}
    root = plain_root([subroots[s] for s in sorted(subroots, key=lambda s: (s is not None, (s or "").encode()))])
    by_id = {r[0]: r for r in rows}
    assert len(got) == len(rows)
    assert all(r.leaf == plain_leaf(by_id[r.doc_id]) and r.subroot == subroots[by_id[r.doc_id][1]] and r.root == root for r in got)
    assert {r.doc_id for r in got if not r.verified} == {r[0] for r in rows[:5]}


def test_manifest_notices_a_changed_document(spark):
    rows = table({"a": 10, "b": 2})
    changed = [(*r[:4], "other", *r[5:]) if r[0] == rows[0][0] else r for r in rows]
    got = manifest.verify_documents(spark.createDataFrame(rows, DOCS), spark.createDataFrame(changed, DOCS)).collect()
    assert [r.doc_id for r in got if not r.verified] == [rows[0][0]]


def test_manifest_of_odd_tables(spark):
    assert manifest.build_manifest(spark.createDataFrame([], DOCS)).collect() == []
    row = (None, None, None, None, None, None, None)
    alone, = manifest.build_manifest(spark.createDataFrame([row], DOCS)).collect()
    assert alone.leaf == alone.subroot == alone.root == digest("-----") and alone.siblings == []
    twice = manifest.build_manifest(spark.createDataFrame([row, row], DOCS)).collect()
    assert {r.root for r in twice} == {digest(digest("-----") * 2)}


# --- prefix trie -------------------------------------------------------------------

def plain_trie(convs):
    """Members, childless nodes below and saved bytes of every prefix."""
    members = {}
    for conv_id, turns in convs.items():
        for depth in range(len(turns) + 1):
            members.setdefault(tuple(turns[:depth]), []).append(conv_id)
    parents = {p[:-1] for p in members if p}
    totals = {p: [0, 0] for p in members}
    for prefix, own in sorted(members.items(), key=lambda m: -len(m[0])):
        totals[prefix][0] += prefix not in parents
        totals[prefix][1] += (len(own) - 1) * (len(prefix[-1][1].encode()) if prefix else 0)
        if prefix:
            for i in (0, 1):
                totals[prefix[:-1]][i] += totals[prefix][i]
    return sorted((min(own), len(p), len(own), *totals[p]) for p, own in members.items())


def trie_rows(spark, rows, everyone=None):
    turns = spark.createDataFrame(rows, "conv_id bigint, turn int, role string, text string, node string, depth int")
    trie = prefix_trie.build_trie(turns, everyone)
    whole = trie.nodes.join(prefix_trie.subtree_totals(trie.nodes), "node")
    return sorted(tuple(r) for r in whole.select("conv_id", "depth", "n_convs", "n_leaves", "saved_tokens").collect())


def test_trie_totals(spark):
    rng = random.Random(3)  # made-up turns
    convs = {c: [(rng.choice(["user", "assistant"]), "é" * rng.randint(0, 2)) for _ in range(rng.randint(1, 7))] for c in range(120)}
    convs[500] = convs[501] = [("user", "hello")] * 1500
    rows = [(c, t, role, text, "clash", 0) for c, turns in convs.items() for t, (role, text) in enumerate(turns)]
    rng.shuffle(rows)
    assert trie_rows(spark, rows) == plain_trie(convs)


def test_trie_of_odd_rows(spark):
    assert trie_rows(spark, []) == []
    nobody = spark.createDataFrame([(9,)], "conv_id bigint")
    assert trie_rows(spark, [], nobody) == [(9, 0, 1, 1, 0)]
    rows = [(1, 5, None, None, None, None), (1, None, "user", "first", None, None), (2, 0, "user", "first", None, None),
            (2, 1, "", "", None, None), (None, 0, "user", "nobody's", None, None)]
    assert trie_rows(spark, rows) == [(1, 0, 2, 1, 5), (1, 1, 2, 1, 5), (1, 2, 2, 1, 0)]


def test_ends_are_digested_in_order(spark):
    ends = spark.createDataFrame([("a", 10), ("a", 9), ("b", 1), ("a", -3)], "node string, conv_id bigint")
    assert {tuple(r) for r in prefix_trie.ends_digests(ends).collect()} == {("a", digest("-3,9,10")), ("b", digest("1"))}
