"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes ``(spark, docs, sf_dir)`` and processes the full output of the previous stage. All stages except the
last preserve their input columns.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, crc32, length

from playledger.llm.frames import (
    releasing_shuffles,
    unwrap_row,
    use_small_batches,
    wrap_row,
)
from playledger.llm.jaccard import drop_near_duplicates
from playledger.llm.jobs import MIX_OPTIONS, SEQUENCE_END_ID, read_table
from playledger.llm.mixing import mix_sources
from playledger.llm.packing import pack_documents
from playledger.llm.quality import score_quality, train_quality_model
from playledger.llm.repeats import remove_repeats
from playledger.workspace import resolve_output_folder


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents rejected by the base quality rules or by a tree classifier trained on the ``labels`` table."""
    use_small_batches(spark)
    model = train_quality_model(docs, read_table(spark, sf_dir, "labels"))
    return unwrap_row(
        score_quality(wrap_row(docs, text=col("text")), model).filter("kept")
    )


def keep_one_of_near_copies(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the first document of each near-duplicate cluster (Jaccard similarity >= 0.8 over five-word shingles)."""
    use_small_batches(spark)
    return drop_near_duplicates(docs, width=5, threshold=0.8)


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove remaining duplicate substrings of at least 200 bytes, and drop documents that end up empty."""
    use_small_batches(spark)
    deduplicated_df = remove_repeats(docs)
    if "n_chars" not in docs.columns:
        return deduplicated_df
    return deduplicated_df.withColumn(
        "n_chars", length("text").cast(docs.schema["n_chars"].dataType)
    )


def mix_to_target_weights(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Upsample or downsample each source to its target weight. Copies of a document keep the original id."""
    return mix_sources(docs, **MIX_OPTIONS)


def pack_into_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize and pack all documents, returning sequence segments with their token ids and a checksum of the ids."""
    use_small_batches(spark)
    return pack_documents(docs, SEQUENCE_END_ID).withColumn("ids_crc32", crc32("ids"))


STAGES = [
    ("quality_rules", keep_good_documents),
    ("ngram_jaccard_join", keep_one_of_near_copies),
    ("suffix_array_dedup", cut_repeated_passages),
    ("source_mix", mix_to_target_weights),
    ("sequence_packing", pack_into_sequences),
]


def run(spark: SparkSession, sf_dir: str, output_dir: str | None = None) -> DataFrame:
    """Run all stages on ``documents``. Each stage's output is written as Parquet and read back by the next stage."""
    output_root = resolve_output_folder(spark, output_dir)
    docs = read_table(spark, sf_dir, "documents")
    for stage_number, (name, stage) in enumerate(STAGES, 1):
        result_df = stage(spark, docs, sf_dir)
        path = f"{output_root}/{stage_number}-{name}"
        with releasing_shuffles(spark):
            result_df.write.parquet(path)
        docs = spark.read.schema(result_df.schema).parquet(path)
    return docs
