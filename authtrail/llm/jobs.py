"""Corpus jobs over a folder of tables: each applies one operator to a whole table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def _table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def _fold(parts: int):
    """Stable part of a document: CRC-32 of its id as text."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % parts


def toxicity_scores(spark: SparkSession, data_dir: str, threshold: float = 0.3) -> DataFrame:
    """Toxicity of every document, learned from three quarters of the labels; the rest are held out."""
    from authtrail.llm.toxicity import fit_toxicity, score_toxicity

    docs = _table(spark, data_dir, "documents")
    model = fit_toxicity(docs, _table(spark, data_dir, "labels"), _fold(4) != 2)
    scored = score_toxicity(docs.select("doc_id", "text"), model, "score")
    return scored.select("doc_id", (_fold(4) == 2).alias("held_out"), "score", (F.col("score") >= threshold).cast("int").alias("predicted"))


def quality_scores(spark: SparkSession, data_dir: str, threshold: float = 0.5) -> DataFrame:
    """Quality of every document, learned from two thirds of the labels; the rest are held out."""
    from authtrail.llm.quality import fit_quality, score_quality

    docs = _table(spark, data_dir, "documents")
    model = fit_quality(docs, _table(spark, data_dir, "labels"), _fold(3) != 1)
    scored = score_quality(docs.select("doc_id", "text"), model, "score")
    return scored.select("doc_id", (_fold(3) == 1).alias("held_out"), "score", (F.col("score") >= threshold).cast("int").alias("predicted"))


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near-duplicate class of every document by four-word shingles at 80 % similarity."""
    from authtrail.llm.near_duplicates import near_duplicates

    return near_duplicates(_table(spark, data_dir, "documents"), width=4, percent=80)


def encoded_documents(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Byte-level BPE round trip of every document: number and digest of its ids, digest of the decoded bytes."""
    from authtrail.llm.byte_bpe import decode_documents, encode_documents, read_ranks

    ranks = read_ranks(tokenizer_dir)
    rows = decode_documents(encode_documents(_table(spark, data_dir, "documents"), ranks), ranks)
    return rows.select(
        "doc_id",
        (F.octet_length("ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def packed_documents(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Every document's tokens packed into sequences of at most 2048."""
    return pack_documents(_table(spark, data_dir, "documents"), tokenizer_dir)


def pack_documents(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Tokenize documents and place their pieces; ids appear as CRC-32, the tokens can be encoded again from the text."""
    from authtrail.llm.byte_bpe import read_ranks
    from authtrail.llm.packing import pack_pieces, tokenized_pieces

    pieces = tokenized_pieces(docs, read_ranks(tokenizer_dir)).withColumn("ids_crc32", F.crc32("ids")).drop("ids")
    return pack_pieces(pieces)


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive every page, read the archives back, and list the records found.

    Size and digest of a stored payload are taken from the bytes that were read.
    """
    from authtrail.llm.warc import archive_records, read_archives, write_archives
    from authtrail.session import run_folder

    path = run_folder(spark, "page-archives")
    write_archives(archive_records(_table(spark, data_dir, "pages")), path)
    records = read_archives(spark, path)
    stored = F.col("record_type") == "response"
    return records.select(
        "page_id",
        F.when(stored, F.octet_length("payload").cast("long")).otherwise(F.col("length")).alias("payload_bytes"),
        F.when(stored, F.sha1("payload")).otherwise(F.col("digest")).alias("payload_digest"),
        "record_type",
        "refers_to",
    )


URL_RULES = (("com/", "allow"), ("example.com/en/", "block"), ("www.example.com/en/", "allow"), ("net/es/", "block"), ("net/fr/", "block"))


def judged_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Verdict on every page's url by the rules, else by its host's reputation."""
    from authtrail.llm.url_reputation import judge_pages

    return judge_pages(_table(spark, data_dir, "pages"), URL_RULES)


def document_fingerprints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprints of every document and of an edited version, and how alike both and the next document are.

    The edit replaces the last third of a text by the start of the next document.
    """
    from authtrail.llm.fingerprints import as_text, fingerprint, likeness
    from authtrail.llm.neighbours import with_next_text

    rows = with_next_text(_table(spark, data_dir, "documents"))
    size = F.length("text")
    cut = F.floor(size / 3).cast("int")
    edited = F.concat(F.substring("text", F.lit(1), size - cut), F.substring("next_text", F.lit(1), cut))
    rows = rows.select(F.monotonically_increasing_id().alias("row"), "doc_id", size.cast("long").alias("n_chars"), "text", edited.alias("edited"), "next_text")
    version = lambda number, text: F.struct(F.lit(number).alias("version"), F.col(text).alias("text"))
    rows = rows.withColumn("edited_sha256", F.sha2("edited", 256))
    keys = ["row", "doc_id", "n_chars", "edited_sha256"]
    versions = rows.select(*keys, F.inline(F.array(version(0, "text"), version(1, "edited"), version(2, "next_text"))))
    lanes = fingerprint(versions, [*keys, "version"])
    of = lambda number: F.max(F.when(F.col("version") == number, F.col("lanes")))
    wide = lanes.groupBy(*keys).agg(of(0).alias("own"), of(1).alias("changed"), of(2).alias("following"))
    return wide.select(
        "doc_id",
        "n_chars",
        "edited_sha256",
        as_text(F.col("own")).alias("fingerprint"),
        as_text(F.col("changed")).alias("edited_fingerprint"),
        likeness(F.col("own"), F.col("changed")).alias("near_edited"),
        likeness(F.col("own"), F.col("following")).alias("near_next"),
    )


def near_duplicate_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Links and classes of all vectors with a cosine of at least 0.95."""
    from authtrail.llm.embedding_duplicates import near_duplicate_vectors

    return near_duplicate_vectors(_table(spark, data_dir, "embeddings"), 0.95)


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Log10 probability of every document under a model of nine tenths of them; the rest are held out."""
    from authtrail.llm.katz import score_texts, train_katz

    docs = _table(spark, data_dir, "documents")
    model = train_katz(docs, learn=_fold(10) != 0)
    return score_texts(None, model).select(
        "doc_id", (_fold(10) == 0).alias("held_out"), "n_tokens", "n_known", F.lit(model.train_tokens).cast("long").alias("train_tokens"), "base_score", "score"
    )


def source_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distances between the sources of each language, and the terms that set each source apart."""
    from authtrail.llm.divergence import source_divergence

    return source_divergence(_table(spark, data_dir, "documents"))


def aligned_documents(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """How the tokens of two tokenizers correspond in every document, and how usual these links are in the corpus."""
    from authtrail.llm.alignment import align_documents, rate_links, read_model
    from authtrail.llm.byte_bpe import read_ranks

    model, width = read_model(tokenizer_dir)
    aligned = align_documents(_table(spark, data_dir, "documents"), read_ranks(tokenizer_dir), model)
    digest = F.when(F.col("groups") == "", "").otherwise(F.sha2(F.col("groups").cast("binary"), 256))
    rated = rate_links(aligned.withColumn("groups", digest), width)
    return rated.select("doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", F.col("groups").alias("groups_sha256"))


def secret_spans(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Where every document holds secrets, with numbers and a digest of the well-known kinds."""
    from authtrail.llm.byte_bpe import read_ranks
    from authtrail.llm.secret_scan import find_secrets

    found = find_secrets(_table(spark, data_dir, "documents"), read_ranks(tokenizer_dir))
    written = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))), ",")
    count = lambda kind: F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
    base = F.filter("spans", lambda s: s["kind"] != "random")
    return found.select("doc_id", *map(count, ("assign", "access", "hex")), F.sha2(written(base).cast("binary"), 256).alias("base_sha256"), written(F.col("spans")).alias("spans"))
