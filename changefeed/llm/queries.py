"""One function for each result over a folder of tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from changefeed.llm.decontamination import benchmark_items_in
from changefeed.llm.hard_negatives import hard_negatives
from changefeed.llm.language_id import held_out, identify_languages, learn_languages
from changefeed.llm.language_model import score_texts
from changefeed.llm.licenses import license_notices
from changefeed.llm.manifest import folded, merkle_proofs, siblings
from changefeed.llm.near_duplicates import near_duplicates
from changefeed.llm.pieces import Vocabulary, encode_pieces
from changefeed.llm.pivot_search import nearest_vectors
from changefeed.llm.quality import text_quality
from changefeed.llm.repeated_passages import repeated_passages
from changefeed.llm.sharding import balanced_shards
from changefeed.llm.url_filter import Rule, host_of, judge_urls

URL_RULES = [
    Rule("allow", "com/"),
    Rule("block", "example.com/en/"),
    Rule("allow", "www.example.com/en/"),
    Rule("block", "net/es/"),
    Rule("block", "net/fr/"),
]
#: Words that stand between dots and hyphens in the names of hosts that serve advertising.
SPAM_HOSTS = r"(^|[.-])(spam|casino|pills|bets)([.-]|$)"


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents that share at least 85 % of their five-word shingles."""
    return near_duplicates(_table(spark, folder, "documents"), percent=85)


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Language of each document, learned from the labelled three quarters that aren't held out."""
    docs = _table(spark, folder, "documents")
    model = learn_languages(docs.filter(~held_out("doc_id", 4, 2)))
    found = identify_languages(docs, model)
    return found.select("doc_id", held_out("doc_id", 4, 2).alias("held_out"), "lang_pred", "score", "runs")


def contaminated_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Documents that hold benchmark items."""
    return benchmark_items_in(_table(spark, folder, "documents"), _table(spark, folder, "benchmark"))


def document_licenses(spark: SparkSession, folder: str) -> DataFrame:
    """License notices in documents."""
    return license_notices(_table(spark, folder, "documents"))


def passages_in_several_places(spark: SparkSession, folder: str) -> DataFrame:
    """Passages of 50 words or more that stand more than once in the documents."""
    return repeated_passages(_table(spark, folder, "documents"))


def document_pieces(spark: SparkSession, folder: str) -> DataFrame:
    """The best segmentations of each document into pieces of a public vocabulary."""
    return encode_pieces(_table(spark, folder, "documents"), Vocabulary.load())


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Measures of each document's text, and whether it is worth keeping."""
    measures = ["doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    return text_quality(_table(spark, folder, "documents")).select(*measures, "base_failed", "kept", "quality")


def document_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Documents in 16 contiguous shards of nearly equal bytes."""
    placed = balanced_shards(_table(spark, folder, "documents"))
    return placed.select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard")
    )


def url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Whether each page's url may be used: by rule, else unless its host's name tells of advertising."""
    pages = _table(spark, folder, "pages")
    blocked = pages.select(host_of(F.col("url")).alias("host")).filter(F.col("host").rlike(SPAM_HOSTS))
    return judge_urls(pages, URL_RULES, blocked)


def text_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Log-probability of each document under a model of those that aren't held out."""
    scores = score_texts(_table(spark, folder, "documents"), ~held_out("doc_id", 7, 2))
    return scores.withColumn("learned", ~F.col("learned")).withColumnRenamed("learned", "held_out")


def in_steps(vectors: DataFrame, steps: int = 256) -> DataFrame:
    """Vectors with whole numbers for components, `steps` to 1, so that all products are exact.

    A component that is null, infinite or NaN becomes null.
    """
    # The floor of a float times a power of two is a float as well.
    whole = F.transform("embedding", lambda x: F.when(F.abs(x) < float("inf"), F.floor(steps * x.cast("double")).cast("float")))
    return vectors.withColumn("embedding", whole)


def nearest_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """For every 50th embedding the five others of the greatest inner product with it."""
    vectors = in_steps(_table(spark, folder, "embeddings"))
    found = nearest_vectors(vectors, vectors.filter("vec_id % 50 = 0"))
    return found.withColumn("score", F.col("score").cast("long"))


def training_triples(vectors: DataFrame) -> DataFrame:
    """For every 50th embedding as anchor, its best positives and the hard negatives of each."""
    vectors = in_steps(vectors)
    found = hard_negatives(vectors, vectors.filter("vec_id % 50 = 0"))
    return found.withColumns({name: F.col(name).cast("long") for name in ("positive_score", "negative_score")})


def verified_rows(rows: DataFrame) -> DataFrame:
    """Check rows against the manifest of their original state.

    rows: doc_id, lang, `leaf` (digest of the original row) and `found_leaf` (digest of the row as found).
    """
    proven = merkle_proofs(rows).withColumn("folded_root", folded(F.col("found_leaf"), F.col("proof")))
    proof = F.sha2(F.array_join(siblings(F.col("proof")), ""), 256).alias("proof_sha256")
    return proven.select("doc_id", "leaf", "subroot", "root", proof, "folded_root", (F.col("folded_root") == F.col("root")).alias("verified"))
