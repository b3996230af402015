"""Corpus jobs ``(spark, folder)`` with production parameters.

Each reads its whole table from ``folder`` and returns one digest row per
document, page, query vector or conversation; the operators beside this
module give the full results (texts, spans, ids).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from deskflow.llm import binary, chat, decontaminate, html_text, manifest, mixing, nearest, pii, prefix_trie, repeats, simhash, tokens, toxicity
from deskflow.session import scratch_root
from deskflow.tables import table_path


def _read(spark: SparkSession, folder: str, table: str) -> DataFrame:
    return spark.read.parquet(table_path(folder, table))


def token_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Bytes and tokens of every document, and whether it exceeds 512 tokens."""
    return tokens.count_tokens(_read(spark, folder, "documents"))


def private_data(spark: SparkSession, folder: str) -> DataFrame:
    """Counts and places of personal data and secrets in every document."""
    docs = _read(spark, folder, "documents").select("doc_id", "text")
    found = pii.find_private(docs, pii.fit_trees(docs))
    strict = F.col("strict_spans")

    def count(kind: str) -> Column:
        return F.size(F.filter(strict, lambda s: s["kind"] == kind)).cast("bigint").alias(f"n_{kind}")

    return found.select("doc_id", *map(count, pii.STRICT), F.sha2(pii.describe_spans(strict), 256).alias("base_sha256"),
                        pii.describe_spans(F.concat(strict, "added_spans")).alias("spans"))


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Main text of every web page."""
    return html_text.extract_pages(_read(spark, folder, "pages"))


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity score of every document, learned from the labelled ones that
    are not held out."""
    docs = _read(spark, folder, "documents")
    return toxicity.score_toxicity(docs, toxicity.fit_toxicity(docs, _read(spark, folder, "labels")))


def benchmark_overlaps(spark: SparkSession, folder: str) -> DataFrame:
    """Every stretch of a document that repeats a benchmark item, words
    replaced or not; documents without one don't appear."""
    return decontaminate.contaminated_documents(_read(spark, folder, "documents"), _read(spark, folder, "benchmark"))


def near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprint and near-duplicate group of every document."""
    return simhash.near_duplicates(_read(spark, folder, "documents"))


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 nearest others of every twentieth vector."""
    vectors = _read(spark, folder, "embeddings")
    return nearest.nearest_vectors(vectors, vectors.filter(F.col("vec_id") % 20 == 0))


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of every document the weighted mix of sources takes."""
    mixed = mixing.mix_sources(_read(spark, folder, "documents"))
    return mixed.select("doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"))


def token_ids(spark: SparkSession, folder: str) -> DataFrame:
    """Write all documents as token ids, then place and checksum each from the files."""
    path = scratch_root(spark, "token-ids")
    binary.write_token_ids(_read(spark, folder, "documents"), path)
    return binary.read_token_ids(spark, path)


def conversation_digests(turns: DataFrame) -> DataFrame:
    """Digests of all conversations, read back from their formatted text."""
    return chat.conversation_digests(chat.format_conversations(turns))


def manifest_digests(docs: DataFrame, presented: DataFrame) -> DataFrame:
    """The manifest of ``docs`` and whether the ``presented`` documents agree with it."""
    checked = manifest.verify_documents(docs, presented)
    return checked.select("doc_id", "leaf", "subroot", "root", F.sha2(manifest.proof_text(F.col("siblings")), 256).alias("proof_sha256"),
                          "folded_root", "verified")


def shared_openings(turns: DataFrame, conversations: DataFrame) -> DataFrame:
    """Every node of the conversations' prefix trie with its members and subtree totals."""
    trie = prefix_trie.build_trie(turns, conversations)
    parents = trie.nodes.select(F.col("node").alias("parent"), F.col("conv_id").alias("parent_conv_id"))
    whole = trie.nodes.join(parents, "parent", "left").join(prefix_trie.subtree_totals(trie.nodes), "node").join(
        prefix_trie.ends_digests(trie.ends), "node", "left")
    return whole.select("conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens",
                        F.coalesce("ends_sha256", F.sha2(F.lit("").cast("binary"), 256)).alias("ends_sha256"))


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """How much of every document repeats earlier text, and a digest of the rest."""
    cut = repeats.remove_repeats(_read(spark, folder, "documents"))
    removed = F.aggregate("removed", F.lit(0).cast("long"), lambda total, span: total + span["stop"] - span["start"])
    return cut.select("doc_id", (F.octet_length("kept") + removed).alias("n_bytes"), removed.alias("n_removed"),
                      F.size("removed").cast("long").alias("n_spans"), F.sha2("kept", 256).alias("kept_sha256"))
