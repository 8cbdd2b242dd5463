"""The operators applied to whole tables: one ``(spark, root) -> DataFrame`` function each.

``root`` is a folder with the tables ``documents`` (doc_id, text, …),
``labels`` (doc_id, quality, …), ``pages`` (page_id, url, html) and
``embeddings`` (vec_id, embedding) as Parquet. Vocabulary files are looked up in
the folder that the environment variable TOKENIZER_DIR names.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from feedstage.llm import (
    byte_bpe, exact_dedup, main_text, manifest, neighbours, packing, phrases, quality, repeats, secrets, simhash,
    suffix_tree, token_counts,
)
from feedstage.session import run_folder

GOOD = 0.3  # quality score from which a text counts as good
SEQUENCE_TOKENS = 4096
BYTE_VOCABULARY, WORD_VOCABULARY = "byte_bpe_50k.json", "word_bpe_49k.json"


def vocabulary(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def _table(spark: SparkSession, root: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{root}/{name}.parquet")


def _in_fold(id_column: str, fold: int) -> Column:
    """Whether an id falls in one of five folds; a null id falls in none."""
    return F.coalesce(F.crc32(F.col(id_column).cast("string").cast("binary")) % 5 == fold, F.lit(False))


def nearest_vectors(spark: SparkSession, root: str) -> DataFrame:
    """The 20 nearest other vectors of every twentieth vector, by inner product."""
    vectors = _table(spark, root, "embeddings")
    return neighbours.nearest_neighbours(vectors, vectors.where(F.col("vec_id") % 20 == 0), k=20)


def equal_texts(spark: SparkSession, root: str) -> DataFrame:
    """Every document's group of texts equal but for white space, which of them stays, and the text's hash."""
    return exact_dedup.duplicate_groups(_table(spark, root, "documents"), hash_all=True)


def line_token_counts(spark: SparkSession, root: str) -> DataFrame:
    """Tokens of every line of every document, counted within the whole text's encoding."""
    return token_counts.section_token_counts(_table(spark, root, "documents"), vocabulary(BYTE_VOCABULARY))


def page_texts(spark: SparkSession, root: str) -> DataFrame:
    """The main text of every page, with its address and length."""
    pages = _table(spark, root, "pages")
    found = main_text.extract_main_text(pages.select(F.struct("page_id", "url").alias("page"), "html"), id_column="page")
    return found.select("page.page_id", "page.url", "text", F.length("text").cast("long").alias("n_chars"))


def text_likelihoods(spark: SparkSession, root: str) -> DataFrame:
    """Log probabilities of every text, by a suffix tree and by single words, learned without the held-out fifth."""
    docs = _table(spark, root, "documents").select("doc_id", "text")
    training = docs.where(~_in_fold("doc_id", 1))
    folder = run_folder(spark, "word-counts")
    suffix_tree.word_counts(training).write.parquet(folder)
    counts = spark.read.parquet(folder)
    tree = suffix_tree.fit(training, counts)
    return suffix_tree.score_texts(docs, tree, counts).select(
        "doc_id", _in_fold("doc_id", 1).alias("held_out"), "n_tokens", "n_known", F.lit(tree.tokens).cast("long").alias("train_tokens"), "base_score", "score",
    )


def encoded_texts(spark: SparkSession, root: str) -> DataFrame:
    """Every text encoded to token ids and decoded again: the number of tokens and a hash of either result."""
    return byte_bpe.round_trip_digests(_table(spark, root, "documents"), vocabulary(BYTE_VOCABULARY))


def packed_sequences(spark: SparkSession, root: str) -> DataFrame:
    """The sequence and place of every piece of every document."""
    return packing.pack_documents(_table(spark, root, "documents"), vocabulary(WORD_VOCABULARY), capacity=SEQUENCE_TOKENS)


def secret_spans(spark: SparkSession, root: str) -> DataFrame:
    """How many credentials of each kind every document holds, and where; the hash covers the kinds without a checksum."""
    spans = F.col("spans")
    unchecked = F.filter(spans, lambda s: s["kind"] != "checked")

    def count(kind: str) -> Column:
        return F.size(F.filter(spans, lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    return secrets.scan_secrets(_table(spark, root, "documents")).select(
        "doc_id", *map(count, ("assign", "access", "hex")), F.sha2(secrets.listed(unchecked), 256).alias("base_sha256"), secrets.listed(spans).alias("spans"),
    )


def quality_model(spark: SparkSession, docs: DataFrame, root: str) -> quality.QualityModel:
    """The quality model learned from the labels outside the held-out fifth."""
    return quality.fit_quality(docs, _table(spark, root, "labels").where(~_in_fold("doc_id", 0)))


def text_quality(spark: SparkSession, root: str) -> DataFrame:
    """The quality score of every text and whether it counts as good."""
    docs = _table(spark, root, "documents")
    return quality.score_quality(docs, quality_model(spark, docs, root)).select(
        "doc_id", _in_fold("doc_id", 0).alias("held_out"), "score", (F.col("score") >= GOOD).cast("int").alias("predicted")
    )


def near_equal_texts(spark: SparkSession, root: str) -> DataFrame:
    """Every document's fingerprint of four-word shingles and the group it is linked to within four bits."""
    return simhash.near_duplicate_groups(_table(spark, root, "documents"), words=4, distance=4)


def row_proofs(spark: SparkSession, root: str) -> DataFrame:
    """Every document's place in the table's Merkle manifest, and whether its row still proves it.

    To show that proofs notice changes, one document in seven is checked as if
    its length had grown by one character.
    """
    docs = _table(spark, root, "documents")

    def leaf(n_chars: Column) -> Column:
        return manifest.row_digest(F.col("doc_id"), F.col("source"), F.col("lang"), n_chars, F.col("text"))

    changed = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 7 == 0
    leaves = docs.select("doc_id", "lang", leaf(F.col("n_chars")).alias("leaf"), F.when(changed, leaf(F.col("n_chars") + 1)).alias("changed_leaf"))
    whole = manifest.build_manifest(leaves, "leaf", group="lang", order="doc_id")
    folded = manifest.folded(F.coalesce("row.changed_leaf", "row.leaf"), F.col("proof"))
    return manifest.prove_rows(whole).select(
        "row.doc_id", "row.leaf", F.col("group_root").alias("subroot"), F.lit(whole.root).alias("root"),
        manifest.proof_digest(F.col("proof")).alias("proof_sha256"), folded.alias("folded_root"),
    ).withColumn("verified", F.col("folded_root") == F.col("root"))


def unrepeated_texts(spark: SparkSession, root: str) -> DataFrame:
    """How many words of every document belong to passages of 20 words that occur earlier, and a hash of the others."""
    return repeats.remove_repeats(_table(spark, root, "documents"), window=20).select(
        "doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256")
    )


def collocations(spark: SparkSession, root: str) -> DataFrame:
    """The 2,000 phrases of every language whose words hold together best, of those that occur 30 times or more."""
    return phrases.find_collocations(_table(spark, root, "documents"), least=30, longest=4, share=80, top=2_000)
