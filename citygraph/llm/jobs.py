"""Jobs over a folder of tables: each takes a session and the folder and returns one DataFrame."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from citygraph.llm import byte_pairs, exact_dedup, extraction, mixing, near_copies as near_copy_join, packing, passages, quality, spelling, url_trust, vector_search, whitening
from citygraph.llm.url_trust import Rule
from citygraph.sources.tables import table_path


def table(spark: SparkSession, root: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(root, name))


def exact_copies(spark: SparkSession, root: str) -> DataFrame:
    """Which document stands for each group of identical texts."""
    return exact_dedup.exact_copies(table(spark, root, "documents"))


def packed_sequences(spark: SparkSession, root: str) -> DataFrame:
    """The place of every tokenised document piece in sequences of 2048 tokens."""
    return packing.pack(table(spark, root, "documents"))


def quality_scores(spark: SparkSession, root: str) -> DataFrame:
    """The quality score of every document, learned from the labels that are not held out."""
    return quality.quality_scores(table(spark, root, "documents"), table(spark, root, "labels"))


def page_texts(spark: SparkSession, root: str) -> DataFrame:
    """The main text of every web page."""
    return extraction.main_texts(table(spark, root, "pages"))


# Sites that are trusted or blocked by hand.
SITE_RULES = [Rule("org/", "allow"), Rule("example.org/es/", "block"), Rule("example.org/en/1", "block"),
              Rule("com/fr/", "allow"), Rule("com/de/", "block")]


def url_verdicts(spark: SparkSession, root: str) -> DataFrame:
    """Whether each web page may be used, by the site rules or by the links of its host."""
    return url_trust.url_verdicts(table(spark, root, "pages"), SITE_RULES)


def mixed_sources(spark: SparkSession, root: str) -> DataFrame:
    """The place of every document in a mix that lifts small sources."""
    docs = table(spark, root, "documents")
    return mixing.mix_order(docs, mixing.size_weights(docs))


def nearest_vectors(spark: SparkSession, root: str) -> DataFrame:
    """The ten closest vectors of every hundredth one, by inner product of scaled whole numbers."""
    vectors = vector_search.whole_vectors(table(spark, root, "embeddings"))
    return vector_search.top_k(vectors.where("vec_id % 100 = 0"), vectors)


def repeated_passages(spark: SparkSession, root: str) -> DataFrame:
    """How much of every document repeats passages of 20 words, with a digest of what stays."""
    return passages.without_repeats(table(spark, root, "documents")).select(
        "doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256"))


def near_copies(spark: SparkSession, root: str) -> DataFrame:
    """The group of near copies of every document: 85 % common runs of four words."""
    return near_copy_join.near_copies(table(spark, root, "documents"), shingle_words=4, percent=85)


def token_round_trip(spark: SparkSession, root: str) -> DataFrame:
    """The number of tokens of every document, with digests of their ids and of the text decoded from them."""
    tokens = byte_pairs.encode(table(spark, root, "documents"))
    listed = F.array_join(F.col("ids").cast("array<string>"), ",")
    counted = tokens.select("doc_id", F.size("ids").cast("bigint").alias("n_tokens"), F.sha2(listed, 256).alias("ids_sha256"), "ids")
    return byte_pairs.decode(counted).select("doc_id", "n_tokens", "ids_sha256", F.sha2("text", 256).alias("decoded_sha256"))


def whitened_vectors(spark: SparkSession, root: str) -> DataFrame:
    """Every vector along the four leading axes of the distinct ones, in units of the standard deviation."""
    return whitening.whitened(table(spark, root, "embeddings"))


def spelling_variants(spark: SparkSession, root: str) -> DataFrame:
    """The more frequent word that each word of the documents is likely a misspelling or variant of."""
    return spelling.variants(spelling.spelled_words(table(spark, root, "documents")))
