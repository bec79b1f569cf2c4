"""Predefined corpus jobs that read the ``documents``, ``labels`` and ``pages`` Parquet tables from a directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from lossrank.llm import (
    bpe,
    packing,
    page_differencing,
    quality,
    sharding,
    simhash,
    toxicity,
    url_filter,
)
from lossrank.llm.licences import LicenceModel
from lossrank.llm.tables import constant_table
from lossrank.runtime import new_scratch_path
from lossrank.sources.tables import read_table, write_scratch_table

N_SHARDS = 8

# Token id that marks the end of each document in a packed sequence.
END_OF_DOCUMENT = 0

# Selects the 20% holdout set used to evaluate the toxicity model.
HELD_OUT = "crc32(string(doc_id)) % 5 = 0"

# URL filter rules for the crawl, as (verdict, host, path).
URL_RULES = (
    ("block", "net", "/"),
    ("allow", "example.net", "/en/"),
    ("block", "example.com", "/de/"),
    ("allow", "org", "/fr/"),
)


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each web page's main text and the URL of the page it was diffed against."""
    return page_differencing.extract_main_text(
        read_table(spark, data_dir, "pages")
    ).selectExpr(
        "page_id",
        "url",
        "text",
        "bigint(length(text)) AS n_chars",
        "partner_url",
        "n_shared_lines",
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return whether each page is allowed by its matching URL rule, falling back to the rules for its aliases."""
    rules_df = constant_table(spark, URL_RULES, url_filter.RULE_SCHEMA)
    return url_filter.evaluate_url_rules(read_table(spark, data_dir, "pages"), rules_df)


def licence_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the licence families declared in each document, with the matching paragraphs."""
    docs = read_table(spark, data_dir, "documents")
    return LicenceModel.train(docs).scan(docs)


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's toxicity probability, predicted label and holdout flag."""
    scores_df = toxicity_model(spark, data_dir).score(
        read_table(spark, data_dir, "documents")
    )
    return scores_df.selectExpr(
        "doc_id",
        f"{HELD_OUT} AS held_out",
        "score",
        f"int(score >= {toxicity.THRESHOLD}) AS predicted",
    )


def toxicity_model(spark: SparkSession, data_dir: str) -> toxicity.ToxicityModel:
    """Train a toxicity classifier on the labelled documents in ``data_dir``, excluding the holdout set."""
    train_labels_df = read_table(spark, data_dir, "labels").filter(f"NOT {HELD_OUT}")
    return toxicity.ToxicityModel.train(
        read_table(spark, data_dir, "documents"), train_labels_df
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's text counts and whether it passes the base rules and its language/source thresholds."""
    return quality.evaluate_quality(read_table(spark, data_dir, "documents"))


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's hex-encoded SimHash and the minimum id in its near-duplicate group."""
    return simhash.near_duplicate_groups(
        read_table(spark, data_dir, "documents")
    ).selectExpr(
        "doc_id",
        "lpad(lower(hex(fingerprint)), 16, '0') AS fingerprint",
        "component_id",
    )


def bpe_round_trip(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document's token count and the SHA-256 digests of its token ids and decoded text."""
    vocabulary = bpe.Vocabulary.load(
        spark, bpe.resolve_tokenizer_path("word_bpe_49k.json", tokenizer_dir)
    )
    return bpe.round_trip(
        read_table(spark, data_dir, "documents"), vocabulary
    ).selectExpr(
        "doc_id",
        "length(ids) div 4 AS n_tokens",
        "sha2(ids, 256) AS ids_sha256",
        "sha2(decoded, 256) AS decoded_sha256",
    )


def slot_shards(
    spark: SparkSession, data_dir: str, slot_map_dir: str | None = None
) -> DataFrame:
    """Assign documents to eight shards balanced by byte size. ``slot`` is the position within the shard."""
    sizes_df = read_table(spark, data_dir, "documents").selectExpr(
        "doc_id",
        f"{sharding.stored_size('text')} AS size",
        "crc32(coalesce(text, '')) AS text_crc32",
    )
    slot_map_dir = slot_map_dir or new_scratch_path(spark, "slot-map")
    return sharding.assign_shards(
        write_scratch_table(sizes_df, "sizes"), slot_map_dir, N_SHARDS, size="size"
    ).selectExpr(
        "doc_id",
        "size",
        "text_crc32",
        "'bytes' AS law",
        "shard",
        "position AS slot",
        "int(NULL) AS grown_shard",
        "virtual_slot",
        "map_version",
    )


def packed_sequences(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return the location of each document chunk within packed sequences of 1,024 tokens."""
    return packing_manifest(
        read_table(spark, data_dir, "documents"), tokenizer_dir
    ).drop("ids")


def packing_manifest(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Pack ``docs`` into sequences and return one row per chunk, with its token ids and their checksum."""
    vocabulary = bpe.Vocabulary.load(
        docs.sparkSession,
        bpe.resolve_tokenizer_path("byte_bpe_50k.json", tokenizer_dir),
    )
    return packing.pack_documents(docs, vocabulary, END_OF_DOCUMENT).selectExpr(
        "doc_id",
        "start",
        "length",
        "crc32(ids) AS ids_crc32",
        "doc_tokens",
        "sequence_id",
        "offset",
        "ids",
    )
