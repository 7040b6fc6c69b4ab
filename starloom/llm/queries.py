"""The operators of this package applied to the tables of a folder.

Every function takes (spark, folder) and returns one row per document, vector
or page.  Labels and languages are learnt from the documents whose crc32 of
doc_id leaves a remainder other than 2 by 4; the others are held out.
"""

from __future__ import annotations

import hashlib
import os

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.llm import bpe_words, embedding_tiles, importance, jaccard_orders, languages, length_buckets, license_scan, outliers, repeated_windows, slots, toxicity, warc
from starloom.llm.storage import new_folder, stored

SHARDS = 8
TOXIC_FROM = 0.3
RANKS_FILE = "byte_bpe_50k.tiktoken"


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def held_out() -> Column:
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 4 == 2, F.lit(False))


def _ranks() -> dict[bytes, int]:
    return bpe_words.read_ranks(os.path.join(os.environ["TOKENIZER_DIR"], RANKS_FILE))


def quality_outliers(spark: SparkSession, folder: str) -> DataFrame:
    """Documents judged by fixed rules and robust distances within their language and source."""
    return outliers.judge_quality(table(spark, folder, "documents"))


def license_notices(spark: SparkSession, folder: str) -> DataFrame:
    """Licence notices in every document: counts, first and last place, labels and the best score."""
    found = license_scan.scan_licenses(table(spark, folder, "documents"))
    base = F.filter("notices", lambda n: n["exact"])

    def labels(notices: Column) -> Column:
        return F.array_join(F.array_sort(F.array_distinct(F.transform(notices, lambda n: n["label"]))), ",")

    starts = F.transform(base, lambda n: n["start"])
    return found.select(
        "doc_id", "n_words", F.size(base).cast("long").alias("n_base"), F.array_min(starts).alias("first_word"), F.array_max(starts).alias("last_word"),
        labels(base).alias("base_labels"), labels(F.col("notices")).alias("labels"),
        F.coalesce(F.array_max(F.transform("notices", lambda n: n["score"])), F.lit(0.0)).alias("score"))


def bpe_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Digests of every document's token ids and of the bytes they decode to."""
    ranks = _ranks()

    def digest(rows: pa.RecordBatch) -> pa.RecordBatch:
        ids = [i.values.to_numpy().astype("<u4").tobytes() for i in rows.column("ids")]
        return pa.RecordBatch.from_pydict({
            "doc_id": rows.column("doc_id"),
            "n_tokens": pa.array([len(i) // 4 for i in ids], pa.int64()),
            "ids_sha256": pa.array([hashlib.sha256(i).hexdigest() for i in ids], pa.string()),
            "decoded_sha256": pa.array([hashlib.sha256(d.as_buffer()).hexdigest() for d in rows.column("decoded")], pa.string()),
        })

    encoded = bpe_words.encode(table(spark, folder, "documents"), ranks)
    return bpe_words.decode(encoded, ranks, digest, "doc_id long, n_tokens long, ids_sha256 string, decoded_sha256 string")


def embedding_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of embeddings linked by a cosine of 0.95 or more."""
    return embedding_tiles.near_duplicates(table(spark, folder, "embeddings"))


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of every document, learnt from those that aren't held out."""
    documents = table(spark, folder, "documents")
    model = languages.fit_languages(documents.where(~held_out()))
    return documents.select("doc_id", held_out().alias("held_out"), model.column(F.col("text")).alias("p")).select(
        "doc_id", "held_out", F.col("p.lang").alias("lang_pred"), "p.score", "p.accepted")


def slot_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Documents in eight shards of nearly equal bytes, by a stored map of virtual slots."""
    records = slots.with_slots(table(spark, folder, "documents"))
    sizes, rows = slots.slot_usage(records)
    maps = new_folder(spark, "slot-maps")
    slots.even_map(sizes, SHARDS).save(spark, maps)
    return slots.assign(records, slots.SlotMap.load(spark, maps), rows).select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"), "virtual_slot")


def length_batches(spark: SparkSession, folder: str) -> DataFrame:
    """Documents in padded batches, bucketed by their number of BPE tokens."""
    return length_buckets.pack(bpe_words.token_counts(table(spark, folder, "documents"), _ranks()))


def toxic_documents(spark: SparkSession, folder: str) -> DataFrame:
    """A toxicity score for every document, learnt from labels that aren't held out."""
    documents = table(spark, folder, "documents")
    model = toxicity.fit_toxicity(documents, table(spark, folder, "labels").where(~held_out()))
    return documents.select("doc_id", held_out().alias("held_out"), model.column(F.col("text")).alias("score")).withColumn(
        "predicted", (F.col("score") >= TOXIC_FROM).cast("int"))


def page_archives(spark: SparkSession, folder: str) -> DataFrame:
    """Pages written to WARC archives and read back through the index."""
    archives = new_folder(spark, "archives")
    index = stored(warc.write_archives(table(spark, folder, "pages"), archives), "index")
    read = warc.read_records(index, archives)
    return read.select(
        "page_id", F.coalesce(F.octet_length("payload").cast("long"), F.col("payload_bytes")).alias("payload_bytes"),
        F.coalesce(F.sha2("payload", 256), F.col("payload_digest")).alias("payload_digest"), "record_type", "refers_to")


def similar_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents whose four-word shingles have a Jaccard similarity of 0.85 or more."""
    return jaccard_orders.similar_groups(table(spark, folder, "documents"))


def unrepeated_documents(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of every document once passages of earlier documents are removed, as a digest."""
    return repeated_windows.remove_repeats(table(spark, folder, "documents")).select("doc_id", "n_words", "n_removed", F.sha2("kept", 256).alias("kept_sha256"))


def target_samples(spark: SparkSession, folder: str) -> DataFrame:
    """A tenth of the documents, drawn by their likeness to the benchmark's texts."""
    return importance.resample(table(spark, folder, "documents"), table(spark, folder, "benchmark"))
