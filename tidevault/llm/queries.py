"""Run the corpus operators on full exported tables. Files are written to new scratch folders."""

import os
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    arrays_overlap,
    col,
    crc32,
    length,
    lit,
    lower,
    lpad,
    octet_length,
)

from tidevault.llm import recipe
from tidevault.llm.chat import turns_to_events, format_chats
from tidevault.llm.columns import empty_if_null
from tidevault.llm.decontamination import find_leaks
from tidevault.llm.html_extraction import extract_main_text
from tidevault.llm.quality import BASE_RULES, evaluate_quality
from tidevault.llm.sharding import write_shards
from tidevault.llm.simhash import find_near_duplicate_groups
from tidevault.llm.token_store import write_tokens
from tidevault.llm.toxicity import fit_toxicity
from tidevault.llm.warc import write_archives
from tidevault.session import create_scratch_path
from tidevault.sources.datasets import Dataset


def shuffled_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Shuffle the documents into 24 shards balanced by row count and return their assignments."""
    docs = Dataset(spark, data_dir).read("documents")
    output_dir = create_scratch_path(spark, "shards")
    text = empty_if_null("text").cast("binary")
    return write_shards(docs, output_dir, recipe.SHARD_COUNT, seed=recipe.SEED).select(
        "doc_id",
        (octet_length(text).cast("long") + 8).alias("size"),
        crc32(text).alias("text_crc32"),
        lit("rows").alias("law"),
        "shard",
        "slot",
        lit(None).cast("int").alias("grown_shard"),
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document for toxicity, holding out a quarter of the labels from training."""
    dataset = Dataset(spark, data_dir)
    docs = dataset.read("documents")
    held_out = crc32(col("doc_id").cast("string").cast("binary")) % 4 == 2
    model = fit_toxicity(docs, dataset.read("labels").filter(~held_out))
    return model.score(docs).select(
        "doc_id",
        held_out.alias("held_out"),
        "score",
        (col("score") >= recipe.TOXICITY_THRESHOLD).cast("int").alias("predicted"),
        "n_windows",
        "n_toxic_windows",
    )


def training_chats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Render the conversations with turn markers and a loss mask over assistant messages."""
    return format_chats(turns_to_events(Dataset(spark, data_dir).read("conversations")))


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate every document against the quality rules and report whether it passes."""
    results = evaluate_quality(Dataset(spark, data_dir).read("documents"))
    base_failed = arrays_overlap(
        "broken_rules", lit([rule.name for rule in BASE_RULES])
    )
    return results.select(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        base_failed.alias("base_failed"),
        "kept",
        array_join("broken_rules", ",").alias("broken_rules"),
    )


def token_files(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Write each document's token ids to a compressed store and read them back.

    The tokenizer is loaded from ``tokenizer_dir``, which defaults to the ``TOKENIZER_DIR``
    environment variable.
    """
    docs = Dataset(spark, data_dir).read("documents")
    tokenizer_path = Path(
        tokenizer_dir or os.environ["TOKENIZER_DIR"], recipe.TOKENIZER_FILE
    )
    store = write_tokens(
        docs, create_scratch_path(spark, "tokens"), tokenizer_path, recipe.END_ID
    )
    return store.read().select(
        "doc_id", "start", "n_tokens", crc32("ids").alias("ids_crc32")
    )


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document that leaks a benchmark item, with the item and the overlap."""
    docs = Dataset(spark, data_dir).read("documents")
    return find_leaks(docs, recipe.load_benchmark_items(spark, data_dir))


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text from every web page."""
    texts = extract_main_text(Dataset(spark, data_dir).read("pages"))
    n_chars = length("text").cast("long").alias("n_chars")
    return texts.select("page_id", "url", "text", n_chars, "n_lines", "n_shared_lines")


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash fingerprint and the minimum id in its near-duplicate group."""
    groups = find_near_duplicate_groups(Dataset(spark, data_dir).read("documents"))
    return groups.withColumn("fingerprint", lower(lpad(F.hex("fingerprint"), 16, "0")))


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the pages to WARC files, and read each record back through the merged index.

    The table has no fetch timestamps, so all captures use the Unix epoch.
    """
    pages = Dataset(spark, data_dir).read("pages")
    records = write_archives(
        pages, create_scratch_path(spark, "warc"), lit(None)
    ).records()
    return records.select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"
    )


def mixture_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return sampling probabilities and decisions, balanced by source, language and topic."""
    docs = Dataset(spark, data_dir).read("documents")
    return recipe.fit_balanced_mixture(docs).decisions(docs, recipe.SEED)
