"""The training-data jobs over stored tables: each reads its table whole and returns its full result."""

from __future__ import annotations

import hashlib
import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from netkpi.llm import centroids, language, licences, main_text, near_vectors, packing, phrases, pieces, ppm, simhash, substrings, top_k, warc
from netkpi.llm.stored import stored
from netkpi.llm.vectors import is_whole
from netkpi.session import run_folder


def packed_documents(spark: SparkSession, tables: str) -> DataFrame:
    """Pieces of all documents in sequences of 2048 tokens."""
    return packing.pack(spark.read.parquet(f"{tables}/documents.parquet"))


def archived_pages(spark: SparkSession, tables: str) -> DataFrame:
    """Write all pages to WARC archives in the shared folder and list the records read back from them."""
    folder = run_folder(spark, "warc")
    archives = stored(warc.write_archives(spark.read.parquet(f"{tables}/pages.parquet"), folder), "warc-list")
    records = warc.read_archives(archives.repartition(spark.sparkContext.defaultParallelism * 4, "archive"), folder)
    return records.select("page_id", "payload_bytes", "payload_digest", "record_type", F.col("refers_to"), "url", "archive")


def simhash_groups(spark: SparkSession, tables: str) -> DataFrame:
    """Fingerprint and near-duplicate group of every document."""
    found = simhash.near_duplicates(spark.read.parquet(f"{tables}/documents.parquet"))
    return found.select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")


def nearest_vectors(spark: SparkSession, tables: str) -> DataFrame:
    """The ten largest inner products of every hundredth vector, in units of 1/1024 per component."""
    vectors = spark.read.parquet(f"{tables}/embeddings.parquet").where(is_whole(F.col("embedding")))
    scaled = F.transform("embedding", lambda x: F.floor(x.cast("double") * 1024))
    return top_k.exact_top_k(vectors.select("vec_id", scaled.alias("vector")), F.col("vec_id") % 100 == 0, k=10)


def near_duplicate_vectors(spark: SparkSession, tables: str) -> DataFrame:
    """Links and groups of vectors that have the same label and a cosine of at least 0.93."""
    return near_vectors.near_duplicates(spark.read.parquet(f"{tables}/embeddings.parquet"), threshold=0.93)


def documents_without_repeats(spark: SparkSession, tables: str) -> DataFrame:
    """What is left of every document without passages of 50 words from earlier ones."""
    cut = substrings.remove_repeats(spark.read.parquet(f"{tables}/documents.parquet").select("doc_id", "text"), width=50)
    words = F.trim(F.regexp_replace(F.coalesce("text", F.lit("")), "[\\x20\\x09-\\x0D]+", " "))
    return cut.select("doc_id", "n_words", "n_removed", F.sha2(words, 256).alias("kept_sha256"))


def held_out(parts: int) -> Column:
    """True for the rows of ``documents`` that a model must not learn from: one part of ``parts`` by a checksum of the id."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % parts == 2, F.lit(False))


def document_languages(spark: SparkSession, tables: str) -> DataFrame:
    """Predicted language of every document; the model learns from three quarters of them."""
    documents = spark.read.parquet(f"{tables}/documents.parquet").select("doc_id", "text", "lang", held_out(4).alias("held_out"))
    model = language.fit(documents.where(~F.col("held_out")))
    return language.identify(documents.drop("lang"), model).select("doc_id", "held_out", "lang_pred", "score", "languages")


def document_scores(spark: SparkSession, tables: str) -> DataFrame:
    """Log probability of every document; the model learns from six sevenths of them."""
    documents = spark.read.parquet(f"{tables}/documents.parquet").select("doc_id", "text", held_out(7).alias("held_out"))
    return ppm.score(documents, documents.where(~F.col("held_out")))


def licence_notices(spark: SparkSession, tables: str) -> DataFrame:
    """Licence notices in all documents."""
    documents = spark.read.parquet(f"{tables}/documents.parquet").select("doc_id", "text")
    return licences.scan(documents, licences.fit(documents))


def encoded_documents(spark: SparkSession, tables: str) -> DataFrame:
    """Piece ids of every document, and whether they decode to the same text."""
    model = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    documents = spark.read.parquet(f"{tables}/documents.parquet").select("doc_id", "text")
    decoded = pieces.decode(pieces.encode(documents, model), model)
    return decoded.select("doc_id", F.size("ids").alias("n_ids"), "ids", F.col("decoded").eqNullSafe(F.col("text")).alias("restored"))


def page_texts(spark: SparkSession, tables: str) -> DataFrame:
    """Main text of every page."""
    return main_text.extract(spark.read.parquet(f"{tables}/pages.parquet").select("page_id", "url", "html"))


def document_collocations(spark: SparkSession, tables: str) -> DataFrame:
    """The 2000 strongest phrases of two or three words in each language of the documents."""
    return phrases.collocations(spark.read.parquet(f"{tables}/documents.parquet").select("text", "lang"), longest=3, least=10, top=2000)


def vector_clusters(spark: SparkSession, tables: str) -> DataFrame:
    """Cluster of every vector of 64 components among eight, in units of 1/1024 per component, and how tight the clusters are."""
    embedding = F.col("embedding")
    vectors = spark.read.parquet(f"{tables}/embeddings.parquet").where(is_whole(embedding) & (F.size(embedding) == 64))
    scaled = vectors.select("vec_id", F.transform(embedding, lambda x: F.floor(x.cast("double") * 1024)).alias("vector"))
    shuffled = scaled.orderBy(F.sha2(F.concat(F.lit("3:"), F.col("vec_id").cast("string")), 256), "vector")
    found, history = centroids.cluster(scaled, [row.vector for row in shuffled.limit(8).collect()], rounds=10)
    digests = [hashlib.sha256(",".join(map(str, centre)).encode()).hexdigest() for centre in (history[-1].centres.tolist() if history else [])]
    inertia = {r.cluster: r.inertia for r in found.groupBy("cluster").agg(F.sum("distance").alias("inertia")).collect()}  # one row a cluster
    of_cluster = F.array(*(F.lit(inertia.get(i, 0)).cast("long") for i in range(len(digests)))).cast("array<long>")
    digest = F.array(*map(F.lit, digests)).cast("array<string>")
    return found.select(
        "vec_id", "cluster", "distance",
        F.get(of_cluster, "cluster").alias("cluster_inertia"), F.lit(sum(inertia.values())).cast("long").alias("inertia"), F.get(digest, "cluster").alias("centroid_sha256"),
    )
