"""Jobs over whole tables: each applies one operator of this package and reports on all of its rows.

Results carry counts, places and digests instead of texts, so two runs can be compared.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from logtrail.llm import infilling, near_duplicates, nearest, packing, personal_data, piece_encoding, quality, sharding, url_rules, warc
from logtrail.session import checkpoint_root, scratch_path
from logtrail.sources.tables import read_table


def _tokenizer_file(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def pack_documents(documents: DataFrame) -> DataFrame:
    """Place documents, as token pieces, in sequences of at most 2048 tokens."""
    checkpoint_root(documents.sparkSession)
    pieces = packing.token_pieces(documents, _tokenizer_file("word_bpe_49k.json"))
    pieces = pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids").checkpoint()
    return packing.pack(pieces).select("doc_id", "piece", "start", "length", "ids_crc32", "sequence_id", "offset")


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack all documents for training."""
    return pack_documents(read_table(spark, data_dir, "documents"))


def piece_encoded_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Token count and digests of every document encoded with a SentencePiece vocabulary and decoded again."""
    encoded = piece_encoding.encode_documents(read_table(spark, data_dir, "documents"), _tokenizer_file("piece_bpe_32k.model"))
    return encoded.select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), " "), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def quality_judgements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure every document and judge it by the quality rules."""
    judged = quality.judge_quality(read_table(spark, data_dir, "documents"))
    found = F.col("quality.measures")
    return judged.select(
        "doc_id",
        *(found[name].alias(name) for name in ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")),
        "quality.base_failed",
        "quality.kept",
    )


def infilled_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rearrange documents for training on filling in the middle, and rebuild each text from the result."""
    documents = read_table(spark, data_dir, "documents").select("doc_id", "text")
    made = infilling.infill(documents, infilling.draws_for(F.col("doc_id")))
    return made.select(
        "doc_id",
        F.col("n_units").alias("n"),
        "form",
        "prefix_chars",
        "middle_chars",
        F.sha2("infill", 256).alias("output_sha256"),
        F.sha2(infilling.restored(F.col("infill"), F.col("form")), 256).alias("restored_sha256"),
    )


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group near-duplicate documents, and keep one of each group."""
    groups = near_duplicates.near_duplicate_groups(read_table(spark, data_dir, "documents"))
    return groups.select("doc_id", "n_shingles", "component_id", "kept")


SHARDS = 24


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deal all documents out to shards of nearly equal size, with equal texts together."""
    checkpoint_root(spark)
    text = F.coalesce("text", F.lit(""))
    rows = read_table(spark, data_dir, "documents").select(
        "doc_id",
        (F.octet_length(text) + 8).cast("long").alias("size"),
        F.crc32(text).alias("text_crc32"),
        F.unhex(F.sha2(text, 256)).alias("text_sha256"),
    )
    placed = sharding.shard_rows(rows, F.col("text_sha256"), F.col("size"), SHARDS, ["doc_id", "text_crc32"])
    return placed.select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard")
    )


def largest_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten vectors with the largest inner products, for every hundredth vector."""
    vectors = nearest.whole_vectors(read_table(spark, data_dir, "embeddings"))
    return nearest.top_products(vectors.withColumn("is_query", F.coalesce(F.col("vec_id") % 100 == 0, F.lit(False))))


#: Sites that the web pages may or may not come from.
SITE_RULES = [
    url_rules.UrlRule("allow", "com", "/"),
    url_rules.UrlRule("block", "example.com", "/en/"),
    url_rules.UrlRule("allow", "www.example.com", "/en/"),
    url_rules.UrlRule("block", "net", "/es/"),
    url_rules.UrlRule("block", "net", "/fr/"),
]


#: Words in host names of sites that nobody wants to train on. With the rules, they label the urls to learn from.
UNWANTED_SITES = r"(^|[.-])(adult|ads|bets|casino|pills|porn|spam|xxx)([.-]|$)"


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block the url of every page."""
    pages = read_table(spark, data_dir, "pages").select("page_id", "url")
    host, path = url_rules.host_and_path(F.col("url"))
    blocked = F.coalesce(url_rules.listed_rule(host, path, SITE_RULES)["verdict"] == "block", host.rlike(UNWANTED_SITES))
    judged = url_rules.judge_urls(pages, SITE_RULES, pages.select("url", blocked.alias("blocked")))
    return judged.select("page_id", "host", "path", "rule", "verdict")


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write every page to web archives, equal payloads once, and report on the captures read back.

    Of equal payloads, the page with the largest page_id holds the payload. The row's place
    in its file makes identifiers unique where a page_id repeats.
    """
    row = F.concat_ws(":", F.lit("urn:page"), F.coalesce(F.col("page_id").cast("string"), F.lit("none")), F.hex(F.xxhash64("_metadata.file_path")), F.col("_metadata.row_index"))
    pages = read_table(spark, data_dir, "pages").select("page_id", "url", F.col("html").alias("payload"), row.alias("capture_id"))
    pages = pages.withColumn("payload_digest", warc.sha1_base32(F.coalesce("payload", F.lit(""))))
    path = scratch_path(spark, "archives")
    holders = pages.groupBy("payload_digest").agg(F.max(F.struct("page_id", "capture_id")).alias("holder")).checkpoint()
    captures = pages.join(holders, "payload_digest").withColumn("refers_to", F.nullif("holder.capture_id", "capture_id"))
    warc.write_archives(captures, path)

    def page(uri: str) -> Column:
        return F.try_element_at(F.split(uri, ":"), F.lit(3)).try_cast("long")

    read = warc.assemble_captures(warc.read_archives(spark, path, content=False))
    return read.select(
        page("capture_id").alias("page_id"),
        *(f"response.{name}" for name in ("payload_bytes", "payload_digest", "record_type")),
        page("response.refers_to").alias("refers_to"),
    )


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count and place the personal data in every document."""
    documents = read_table(spark, data_dir, "documents").select(F.monotonically_increasing_id().alias("row"), "doc_id", "text")
    found = personal_data.find_personal_data(documents)
    counts = [
        F.size(F.filter("strict", lambda s: s["rank"] == rank)).cast("long").alias(f"n_{kind}")
        for rank, kind in enumerate(personal_data.KINDS)
    ]
    return found.select(
        "doc_id",
        *counts,
        F.sha2(personal_data.written(F.col("strict")), 256).alias("base_sha256"),
        personal_data.written(F.col("spans")).alias("spans"),
    )
