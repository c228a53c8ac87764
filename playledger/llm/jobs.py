"""End-to-end jobs that each run one corpus operator on a full table in a data directory, with production settings."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    crc32,
    isnotnull,
    length,
    octet_length,
    sha2,
    size,
    zeroifnull,
)

from playledger.llm.jaccard import find_near_duplicate_groups
from playledger.llm.language import identify_languages, train_language_model
from playledger.llm.licenses import scan_licenses, train_license_model
from playledger.llm.mixing import plan_mix, repeating_weights
from playledger.llm.packing import pack_documents
from playledger.llm.projection_forest import find_near_duplicate_vectors
from playledger.llm.quality import score_quality, train_quality_model
from playledger.llm.repeats import find_repeats
from playledger.llm.token_files import read_token_files, write_token_files
from playledger.llm.warc import normalise_archives, read_records, write_archives
from playledger.sources.inputs import repartition_single_file
from playledger.workspace import resolve_output_folder

# Source mix settings: weights assigned round-robin, output size relative to the corpus, and max copies per document.
MIX_OPTIONS = {"weights": repeating_weights([5, 2, 1]), "share": 1.5, "max_copies": 2}

# End-of-document token ids for packed sequences and token files.
SEQUENCE_END_ID = 1
FILE_END_ID = 0


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read all columns of a corpus table."""
    return repartition_single_file(
        spark.read.parquet(f"{data_dir}/{name}.parquet"), data_dir, name
    )


def ngram_jaccard_join(
    spark: SparkSession, data_dir: str, width: int = 3, threshold: float = 0.9
) -> DataFrame:
    """Return each document's distinct shingle count and the smallest id in its near-duplicate group."""
    return find_near_duplicate_groups(
        read_table(spark, data_dir, "documents"), width, threshold
    )


def license_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the licences declared in each document, with supporting evidence."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    return scan_licenses(docs, train_license_model(docs)).drop("text")


def sequence_packing(
    spark: SparkSession, data_dir: str, tokenizer_path: str | None = None
) -> DataFrame:
    """Pack documents into training sequences and return each segment's position and token id checksum."""
    segments = pack_documents(
        read_table(spark, data_dir, "documents"),
        SEQUENCE_END_ID,
        tokenizer_path=tokenizer_path,
    )
    checksum = crc32("ids").alias("ids_crc32")
    return segments.select(
        "doc_id",
        "start",
        "length",
        checksum,
        "doc_tokens",
        "sequence_id",
        "offset",
        "cost",
    )


def suffix_array_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's duplicate span statistics and a digest of its deduplicated text."""
    return find_repeats(
        read_table(spark, data_dir, "documents").select("doc_id", "text")
    ).select(
        "doc_id",
        zeroifnull(octet_length("text")).cast("long").alias("n_bytes"),
        (zeroifnull(octet_length("text")) - length("kept"))
        .cast("long")
        .alias("n_removed"),
        size("removed").cast("long").alias("n_spans"),
        sha2("kept", 256).alias("kept_sha256"),
    )


def language_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, training on 80% of the documents and holding out 20% for evaluation."""
    held_out = (crc32(col("doc_id").cast("string").cast("binary")) % 5 == 0).alias(
        "held_out"
    )
    docs = read_table(spark, data_dir, "documents").select(
        "doc_id", held_out, "text", "lang"
    )
    model = train_language_model(docs.filter(~col("held_out")))
    return identify_languages(docs.drop("lang"), model).drop("text")


def source_mix(spark: SparkSession, data_dir: str, seed: int = 0) -> DataFrame:
    """Return the number of words each document contributes to the mix, with its source's size and target."""
    plan = plan_mix(read_table(spark, data_dir, "documents"), **MIX_OPTIONS, seed=seed)
    sampled_words = (col("copies") * col("size")).alias("taken")
    return plan.select(
        "doc_id", "size", "source_size", "target", sampled_words, "source", "copies"
    )


def quality_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's statistics and keep/drop decision, using decision trees trained on labelled documents."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    return score_quality(
        docs, train_quality_model(docs, read_table(spark, data_dir, "labels"))
    ).drop("text")


def warc_round_trip(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write pages to WARC archives, make the archives splittable, and read their records back."""
    output_path = resolve_output_folder(spark, output_dir)
    write_archives(read_table(spark, data_dir, "pages"), f"{output_path}/streams")
    report = normalise_archives(
        spark, f"{output_path}/streams", f"{output_path}/records"
    )
    if corrupt_archive := report.filter(isnotnull("error")).first():
        raise OSError(f"{corrupt_archive.source} is damaged: {corrupt_archive.error}")
    records = read_records(spark, f"{output_path}/records")
    return records.select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"
    )


def token_file_round_trip(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    tokenizer_path: str | None = None,
) -> DataFrame:
    """Write compressed token files, read them back, and return each document's position and token id checksum."""
    output_path = f"{resolve_output_folder(spark, output_dir)}/tokens"
    write_token_files(
        read_table(spark, data_dir, "documents"),
        output_path,
        FILE_END_ID,
        tokenizer_path,
    )
    return read_token_files(spark, output_path).select(
        "doc_id", "start", "n_tokens", crc32("ids").alias("ids_crc32")
    )


def embedding_near_dedup(
    spark: SparkSession, data_dir: str, threshold: float = 0.98
) -> DataFrame:
    """Return each vector's links to near-duplicates with the same label, its group, and whether it is retained."""
    return find_near_duplicate_vectors(
        read_table(spark, data_dir, "embeddings"), threshold
    )
