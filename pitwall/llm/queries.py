"""The operators applied to the corpus tables: each query takes (spark, folder of tables)."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pitwall.llm import (
    byte_pairs,
    conversations,
    filter_audit,
    mixing,
    near_duplicates,
    neighbours,
    pii,
    quality,
    repeated_bytes,
    repeated_passages,
    text_stats,
    toxicity,
    whitening,
)
from pitwall.llm.tables import stored


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def chat_format(spark: SparkSession, folder: str) -> DataFrame:
    """Chat-formatted conversations, without those that a longer one starts with."""
    return conversations.maximal_conversations(_table(spark, folder, "conversations"))


def _of_kinds(*kinds: str) -> Column:
    return F.filter("pii", lambda span: span["kind"].isin(*kinds))


def _spans_text(spans: Column) -> Column:
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def find_personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Personal data in every document: counts of the certain kinds and all spans as kind:start:end."""
    documents = _table(spark, folder, "documents").select("doc_id", "text")
    found = pii.personal_data(documents).drop("text")
    counts = [F.size(_of_kinds(kind)).cast("long").alias(f"n_{kind}") for kind in pii.CERTAIN]
    return found.select(
        "doc_id",
        *counts,
        F.sha2(_spans_text(_of_kinds(*pii.CERTAIN)), 256).alias("base_sha256"),
        _spans_text(F.col("pii")).alias("spans"),
    )


def judge_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Text counts of every document and whether the quality rules keep it."""
    documents = _table(spark, folder, "documents").select("doc_id", "lang", "source", "text")
    counted = stored(text_stats.with_counts(documents, keep_text=False), "quality-counts")
    return quality.judge(counted, quality.group_estimates(counted)).drop("lang", "source")


def group_near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """The near-duplicate group of every document, by four-word shingles."""
    return near_duplicates.near_duplicates(_table(spark, folder, "documents"), size=4)


def drop_repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Every document without the 50-word passages that earlier documents hold, as counts and a digest."""
    kept = repeated_passages.without_repeated_passages(_table(spark, folder, "documents"), size=50)
    return kept.select("doc_id", "n_words", "n_removed", F.sha2("kept_text", 256).alias("kept_sha256"))


def mix_sources(spark: SparkSession, folder: str) -> DataFrame:
    """How many words a mix of the sources takes from each document."""
    mixed = mixing.mix(_table(spark, folder, "documents"))
    return mixed.select("doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"))


def encode_byte_pairs(spark: SparkSession, folder: str) -> DataFrame:
    """Token counts of every document, with digests of its ids and of the text decoded from them."""
    ranks = byte_pairs.read_ranks()
    encoded = byte_pairs.encode(_table(spark, folder, "documents").select("doc_id", "text"), ranks)
    decoded = byte_pairs.decode(encoded.withColumn("kept ids", F.col("ids")), ranks)
    written = F.array_join(F.col("kept ids").cast("array<string>"), " ")
    return decoded.select(
        "doc_id",
        F.size("kept ids").cast("long").alias("n_tokens"),
        F.sha2(written, 256).alias("ids_sha256"),
        F.sha2("data", 256).alias("decoded_sha256"),
    )


def nearest_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """The five nearest embeddings of every fiftieth one."""
    vectors = _table(spark, folder, "embeddings")
    return neighbours.nearest(vectors, vectors.where(F.col("vec_id") % 50 == 0), k=5)


def score_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of every document, by a model that never saw a fifth of the labels."""
    documents = _table(spark, folder, "documents").select("doc_id", "text")
    fold = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5
    model = toxicity.fit(documents, _table(spark, folder, "labels").where(fold != 0))
    scored = toxicity.with_scores(documents, model)
    predicted = (F.col("score") >= 0.5).cast("int").alias("predicted")
    return scored.select("doc_id", (fold == 0).alias("held_out"), "score", predicted)


def audit_filters(spark: SparkSession, folder: str) -> DataFrame:
    """What five filters remove from each source at every step of all their orders."""
    counts = filter_audit.mask_counts(_table(spark, folder, "documents"), _table(spark, folder, "labels"))
    return filter_audit.audit(counts)


def drop_repeated_strings(spark: SparkSession, folder: str) -> DataFrame:
    """Every document without the 100-byte strings that start earlier too, as counts and a digest."""
    kept = repeated_bytes.without_repeated_strings(_table(spark, folder, "documents"), size=100)
    spans = F.size("removed").cast("long").alias("n_spans")
    return kept.select("doc_id", "n_bytes", "n_removed", spans, F.sha2("kept", 256).alias("kept_sha256"))


def whiten_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """The four main components of every embedding, whitened, a row for each."""
    rows = whitening.fixed_point(_table(spark, folder, "embeddings"))
    model = whitening.fit(rows, components=4)
    explained = F.array(*[F.lit(float(share)) for share in model.explained]).cast("array<double>")
    return whitening.whiten(rows, model).select(
        F.col("id").alias("vec_id"), "deviation", F.posexplode("whitened").alias("place", "whitened")
    ).select(
        "vec_id",
        (F.col("place") + 1).alias("component"),
        F.lit(model.n).cast("long").alias("n"),
        "deviation",
        "whitened",
        F.get(explained, F.col("place")).alias("explained"),
        F.lit(model.identity_error).alias("identity_error"),
    )
