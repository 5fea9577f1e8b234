"""Jobs over a folder of corpus tables: each applies one operator to a whole table and
returns a compact account of the result, one row per document, piece or page."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.llm import classifier, exact, mixture, neardup, packing, repeats, rules, secrets, sharding, tokenfile, warc
from ledgerlens.llm.tokens import vocabulary_path
from ledgerlens.session import cut_lineage, new_run_dir

#: Labelled documents that the quality classifier learns from at most.
TRAINING_ROWS = 20_000


def _table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def exact_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which documents are copies of another, blanks aside, and which one stays."""
    return exact.mark_copies(_table(spark, data_dir, "documents"))


def source_mixture(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words a mixture weighted 5:2:1 by source takes of each document."""
    mixed = mixture.mix(_table(spark, data_dir, "documents"))
    return mixed.select("doc_id", "size", "source_size", "target", (F.col("copies") * F.col("size")).alias("taken"))


def secret_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Credentials and long hexadecimal strings in every document, by place."""
    docs = _table(spark, data_dir, "documents")
    found = secrets.findings(docs, cut_lineage(secrets.scan(docs)))
    count = lambda kind: F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
    text = secrets.as_text(F.col("spans"))
    return found.select(
        "doc_id", count("assign"), count("access"), count("hex"),
        F.sha2(text, 256).alias("base_sha256"), text.alias("spans"),
    )


def quality_ledger(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measurements of every document, and whether the rules keep it."""
    return rules.ledger(_table(spark, data_dir, "documents")).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
        (~rules.passes(rules.BASE)).alias("base_failed"),
        rules.passes(rules.DEFAULT).alias("kept"),
        "failed",
    )


def token_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all documents as files of token ids, read them back and say what they hold."""
    path = new_run_dir(spark, "tokens")
    tokenfile.write_tokens(_table(spark, data_dir, "documents"), path, vocabulary_path())
    return tokenfile.read_tokens(spark, path)


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where every piece of every document lies in sequences of 1024 tokens."""
    return packing.pack(_table(spark, data_dir, "documents"), vocabulary_path())


def page_archive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive all pages, read the archives back and list their records."""
    path = new_run_dir(spark, "warc")
    warc.write_archive(_table(spark, data_dir, "pages"), path)
    header = F.col("header")
    revisit = warc.field(header, "WARC-Type") == "revisit"
    return warc.read_archive(spark, path).select(
        warc.page_id(warc.field(header, "WARC-Record-ID")).alias("page_id"),
        F.when(revisit, warc.field(header, "X-Payload-Length").cast("long"))
        .otherwise(F.octet_length("payload").cast("long")).alias("payload_bytes"),
        F.when(revisit, F.substring_index(warc.field(header, "WARC-Payload-Digest"), ":", -1))
        .otherwise(F.sha1("payload")).alias("payload_digest"),
        warc.field(header, "WARC-Type").alias("record_type"),
        warc.page_id(warc.field(header, "WARC-Refers-To")).alias("refers_to"),
    )


def near_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents that share at least 80% of their five-word shingles."""
    return neardup.near_copies(_table(spark, data_dir, "documents"))


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """The learnt quality of every document.  A fixed quarter of the ids, held out by a
    checksum, is never trained on, so its labels can test the scores."""
    docs = _table(spark, data_dir, "documents")
    held_out = lambda c: F.crc32(F.col(c).cast("string")) % 4 == 2
    labels = _table(spark, data_dir, "labels").filter(~held_out("doc_id"))
    # A bounded choice of labels, so that only their texts are read for training.
    few = labels.filter("quality IN (0, 1)").orderBy(F.xxhash64("doc_id"), "doc_id").limit(TRAINING_ROWS)
    few = few.select(F.col("doc_id").alias("id"), F.col("quality").alias("label"))
    labelled = docs.join(F.broadcast(few), docs["doc_id"] == few["id"]).select("id", "text", "label")
    model = classifier.train(labelled, sample_rows=TRAINING_ROWS)
    return classifier.score(docs, model).select(
        "doc_id", held_out("doc_id").alias("held_out"), "score", (F.col("score") >= 0.7).cast("int").alias("predicted")
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is left of every document without the passages of 200 bytes or more that
    occur anywhere else."""
    return repeats.remove_repeats(_table(spark, data_dir, "documents")).select(
        "doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256")
    )


def balanced_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deal all documents to 16 shards of nearly equal size, equal texts to the same one."""
    return sharding.shard(_table(spark, data_dir, "documents")).select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )
