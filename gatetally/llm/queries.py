"""Queries that run each operator with default settings on the full tables in a data directory."""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    concat,
    concat_ws,
    length,
    lit,
    lower,
    lpad,
    sha2,
    size,
    transform,
)

from gatetally.llm import (
    chat_template,
    class_model,
    decontamination,
    mixing,
    quality,
    reply_trees,
    secret_scan,
    simhash,
    token_counts,
    toxicity,
)
from gatetally.llm.corpus import held_out, read_table, read_texts

TOKENIZER_FILE = "byte_bpe_50k.json"


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity, holding out 20% of the labels from classifier training."""
    docs = read_texts(spark, data_dir)
    model = toxicity.fit(
        docs, read_table(spark, data_dir, "labels").filter(~held_out(5))
    )
    scores = toxicity.score(docs, model)
    return scores.select("doc_id", held_out(5).alias("held_out"), "score", "predicted")


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's hex fingerprint and the minimum id in its near-duplicate group."""
    groups = simhash.find_near_duplicates(read_texts(spark, data_dir))
    return groups.withColumn("fingerprint", lpad(lower(F.hex("fingerprint")), 16, "0"))


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag documents containing benchmark items and list them as comma-separated `item:edits`."""
    leaks = decontamination.find_leaks(
        read_texts(spark, data_dir), read_table(spark, data_dir, "benchmark")
    )
    return leaks.select(
        "doc_id",
        (size("leaks") > 0).alias("contaminated"),
        size("leaks").cast("long").alias("n_items"),
        _format_entries(col("leaks"), "item_id", "edits").alias("leaks"),
    )


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's log probability under a class-based model fit with a 10% holdout."""
    docs = read_texts(spark, data_dir)
    model = class_model.fit(docs.filter(~held_out(10)))
    return class_model.score(docs, model).select(
        "doc_id",
        held_out(10).alias("held_out"),
        "n_tokens",
        "n_known",
        lit(model.tokens).cast("long").alias("train_tokens"),
        "base_score",
        "score",
        "perplexity",
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sample a corpus-sized mixture in which the sources are weighted more evenly."""
    sampled = mixing.mix(read_texts(spark, data_dir))
    return sampled.select("doc_id", "source", *mixing.DRAW_COLUMNS)


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's main text statistics, pass/fail flags and failed quality rules."""
    count_cols = "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"
    results = quality.assess_quality(read_texts(spark, data_dir))
    return results.select("doc_id", *count_cols, "base_failed", "kept", "failed_rules")


def document_tokens(
    spark: SparkSession,
    data_dir: str,
    tokenizer_dir: str | None = None,
    limit: int = 512,
) -> DataFrame:
    """Return each document's byte and token counts, and whether it exceeds `limit` tokens."""
    docs = read_texts(spark, data_dir)
    tokenizer_file = os.path.join(
        tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE
    )
    counts = token_counts.count_tokens(
        docs, token_counts.fit_counter(docs, tokenizer_file)
    )
    return counts.withColumn("over_limit", col("n_tokens") > limit)


def secret_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each document's secrets as `kind:start:end`, with pattern match counts and a digest."""

    def filter_spans(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span["kind"].isin(*kinds))

    fields = ("kind", "start", "end")
    kinds = secret_scan.PATTERN_KINDS
    return secret_scan.find_secrets(read_texts(spark, data_dir)).select(
        "doc_id",
        *(size(filter_spans(kind)).cast("long").alias(f"n_{kind}") for kind in kinds),
        sha2(_format_entries(filter_spans(*kinds), *fields), 256).alias("base_sha256"),
        _format_entries(col("spans"), *fields).alias("spans"),
    )


def summarize_chats(conversations: DataFrame) -> DataFrame:
    """Format each conversation, parse it back, and summarize its turns and loss-span text."""
    paths = reply_trees.build_flat_paths(conversations)
    formatted = col("formatted")
    parsed = chat_template.format_chats(paths).select(
        col("tree_id").alias("conv_id"),
        chat_template.parse_turns(formatted).alias("turns"),
        array_join(
            chat_template.extract_loss_texts(formatted, col("loss_spans")), ""
        ).alias("loss"),
        length(formatted).cast("long").alias("formatted_chars"),
    )
    lines = transform(
        "turns", lambda t: concat(t["role"], lit("\n"), t["text"], lit("\n"))
    )
    return parsed.select(
        "conv_id",
        size("turns").cast("long").alias("n_turns"),
        sha2(array_join(lines, ""), 256).alias("turns_sha256"),
        length("loss").cast("long").alias("loss_chars"),
        sha2("loss", 256).alias("loss_sha256"),
        "formatted_chars",
    )


def _format_entries(entries: Column, *fields: str) -> Column:
    texts = transform(
        entries, lambda entry: concat_ws(":", *(entry[name] for name in fields))
    )
    return array_join(texts, ",")
