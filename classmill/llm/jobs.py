"""Jobs that run the corpus operators on the tables in a data directory, using production settings."""

from __future__ import annotations

import hashlib

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    coalesce,
    col,
    crc32,
    format_string,
    lit,
    lower,
    sha1,
    sha2,
    size,
    substring_index,
    when,
)

from classmill.llm.conversations import repair_conversations, explode_repaired_turns
from classmill.llm.language_model import score_documents
from classmill.llm.packing import pack_documents, piece_length
from classmill.llm.repeated_passages import find_repeated_passages
from classmill.llm.sentence_pieces import encode_pieces
from classmill.llm.simhash import group_near_duplicates
from classmill.llm.token_counts import length_histogram
from classmill.llm.tokenizing import tokenizer_path
from classmill.llm.toxicity import fit_toxicity, score_toxicity
from classmill.llm.two_fit_packing import cut_into_pieces, place_pieces
from classmill.llm.vector_codes import encode_vectors, train_codebooks
from classmill.llm.vector_search import nearest_neighbours
from classmill.llm.warc_reader import read_archives
from classmill.llm.warc_writer import write_archives
from classmill.operators.relational import salted_left_join
from classmill.tasks import repartition_small_scan
from classmill.workspace import materialize, create_scratch_folder

SCHEMAS = {
    "documents": "doc_id bigint, text string, lang string, source string, n_chars bigint",
    "labels": "doc_id bigint, quality int, toxic int",
    "pages": "page_id bigint, url string, html string",
    "embeddings": "vec_id bigint, embedding array<float>, label int",
    "conversations": "conv_id bigint, turn bigint, role string, text string",
}
BYTE_TOKENIZER = "byte_bpe_50k.json"
WORD_TOKENIZER = "word_bpe_49k.json"
PIECE_MODEL = "piece_bpe_32k.model"
TOXICITY_THRESHOLD = 0.7


def read_corpus_table(
    spark: SparkSession, data_dir: str, table_name: str = "documents"
) -> DataFrame:
    """Read `<data_dir>/<table_name>.parquet`, repartitioning it if the scan is too small to use all cores."""
    return repartition_small_scan(
        spark.read.schema(SCHEMAS[table_name]).parquet(
            f"{data_dir}/{table_name}.parquet"
        )
    )


def embedding_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the top 20 other embeddings by inner product for each embedding whose id is divisible by 20."""
    vectors = read_corpus_table(spark, data_dir, "embeddings")
    return nearest_neighbours(vectors, vectors.filter(col("vec_id") % 20 == 0), k=20)


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's toxicity score and offending sentences. Labels of the `held_out` third are never used."""
    docs = read_corpus_table(spark, data_dir)
    held_out = _in_fold(1, folds=3)
    model = fit_toxicity(
        docs, read_corpus_table(spark, data_dir, "labels").filter(~held_out)
    )
    predicted = (col("score") >= TOXICITY_THRESHOLD).cast("int").alias("predicted")
    return score_toxicity(docs, model).select(
        "doc_id", held_out.alias("held_out"), "score", predicted, "offending"
    )


def piece_encodings(
    spark: SparkSession, data_dir: str, model_file: str | None = None
) -> DataFrame:
    """Encode each document as SentencePiece ids and check that they round-trip to the original text."""
    encoded = encode_pieces(
        read_corpus_table(spark, data_dir),
        model_file or tokenizer_path(PIECE_MODEL),
        verify=True,
    )
    return encoded.select(
        "doc_id", size("ids").cast("bigint").alias("n_pieces"), "ids", "round_trip"
    )


def repeated_passage_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove 50-byte passages seen in earlier documents; report removal counts and a digest of each remaining text."""
    removed_bytes = aggregate(
        "removed",
        lit(0).cast("bigint"),
        lambda acc, span: acc + span["stop"] - span["start"],
    )
    return find_repeated_passages(read_corpus_table(spark, data_dir), length=50).select(
        "doc_id",
        "n_bytes",
        removed_bytes.alias("n_removed"),
        size("removed").cast("bigint").alias("n_spans"),
        sha2("kept", 256).alias("kept_sha256"),
    )


def packed_pieces(
    spark: SparkSession, data_dir: str, tokenizer_file: str | None = None
) -> DataFrame:
    """Pack documents into 2,048-token sequences and return each piece's position, with a checksum instead of its ids."""
    docs = read_corpus_table(spark, data_dir)
    return with_checksums(
        pack_documents(docs, tokenizer_file or tokenizer_path(BYTE_TOKENIZER))
    ).drop("ids")


def with_checksums(pieces: DataFrame) -> DataFrame:
    """Add each packed piece's `length` and `ids_crc32`, the CRC-32 of its ids as little-endian 32-bit integers."""
    length, checksum = piece_length(), crc32("ids")
    passthrough_cols = ["doc_tokens", "sequence_id", "offset", "ids"]
    return pieces.select(
        "doc_id",
        "start",
        length.alias("length"),
        checksum.alias("ids_crc32"),
        *passthrough_cols,
    )


def archived_pages(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write all pages to WARC archives in `<out_dir>/archives`, then read them back and list the records."""
    archive_dir = f"{out_dir or create_scratch_folder(spark)}/archives"
    write_archives(
        read_corpus_table(spark, data_dir, "pages"), archive_dir, min_revisit_bytes=1000
    )
    warc_headers = col("fields")
    is_response = warc_headers["warc-type"] == "response"
    declared_bytes = col("http_fields")["content-length"].cast("bigint")
    declared_digest = substring_index(warc_headers["warc-payload-digest"], ":", -1)
    return read_archives(spark, archive_dir).select(
        warc_headers["page-id"].cast("bigint").alias("page_id"),
        when(is_response, F.length("payload"))
        .otherwise(declared_bytes)
        .alias("payload_bytes"),
        when(is_response, sha1("payload"))
        .otherwise(declared_digest)
        .alias("payload_digest"),
        warc_headers["warc-type"].alias("record_type"),
        warc_headers["refers-to-page-id"].cast("bigint").alias("refers_to"),
    )


def token_length_histogram(
    spark: SparkSession, data_dir: str, tokenizer_file: str | None = None
) -> DataFrame:
    """Count documents by token length, with each length's quantile and the tokens kept when truncating to it."""
    return length_histogram(
        read_corpus_table(spark, data_dir),
        tokenizer_file or tokenizer_path(BYTE_TOKENIZER),
    )


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash of three-word shingles and its connected component at Hamming distance <= 2."""
    groups = group_near_duplicates(
        read_corpus_table(spark, data_dir), shingle_words=3, max_distance=2
    )
    return groups.select(
        "doc_id",
        format_string("%016x", "fingerprint").alias("fingerprint"),
        "component_id",
    )


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's log10 probability under a trigram model trained on the corpus with a seventh `held_out`."""
    scores, _ = score_documents(
        read_corpus_table(spark, data_dir), held_out=_in_fold(2, folds=7)
    )
    return scores


def repaired_conversations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all turns after minimum-cost repair, so each conversation alternates roles and ends with the assistant."""
    return explode_repaired_turns(
        repair_conversations(read_corpus_table(spark, data_dir, "conversations"))
    )


def embedding_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each embedding's four-byte hex code, quantisation error, label's total error and the codebook digest."""
    vectors = read_corpus_table(spark, data_dir, "embeddings")
    codebooks = train_codebooks(vectors, parts=4, entries=256, rounds=4, scale=1024)
    codes = materialize(encode_vectors(vectors, codebooks, keep=["vec_id", "label"]))
    label_errors = materialize(
        codes.groupBy("label").agg(F.sum("error").alias("label_error"))
    )
    digest = hashlib.sha256(
        ",".join(map(str, codebooks.entries.ravel().tolist())).encode()
    ).hexdigest()
    return salted_left_join(codes, label_errors, "label", ["vec_id"]).select(
        "vec_id",
        lower(F.hex("code")).alias("code"),
        "error",
        "label_error",
        lit(digest).alias("codebooks_sha256"),
    )


def tightly_packed_pieces(
    spark: SparkSession, data_dir: str, tokenizer_file: str | None = None
) -> DataFrame:
    """Pack documents into 4,096-token sequences, splitting only oversized ones; return positions and id checksums."""
    docs = read_corpus_table(spark, data_dir)
    pieces = cut_into_pieces(
        docs, tokenizer_file or tokenizer_path(WORD_TOKENIZER), capacity=4096
    )
    return place_pieces(
        pieces.withColumn("ids_crc32", crc32("ids")).drop("ids"), capacity=4096
    )


def _in_fold(fold: int, folds: int) -> Column:
    """Return whether `doc_id` hashes to `fold`. Null ids match every fold, so they are always held out."""
    return coalesce(crc32(col("doc_id").cast("string")) % folds == fold, lit(True))
