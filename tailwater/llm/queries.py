"""Queries that run each operator on a full stored table and return easily compared results."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tailwater.functions.columns import aliased_exprs
from tailwater.llm import chat, decontamination, language, quality, search, stages
from tailwater.llm.mixing import IDENTITY
from tailwater.llm.near_duplicates import near_duplicate_groups
from tailwater.llm.repeats import remove_duplicate_spans
from tailwater.llm.tables import in_fold, label_is_held_out, read_table, training_labels
from tailwater.llm.text import WHITESPACE_CHARS
from tailwater.llm.toxicity import score_toxicity

QUERY_EVERY, NEIGHBOURS = 50, 5
GOOD_FROM = 0.3


def conversation_digests(turns: DataFrame) -> DataFrame:
    """Format conversations, parse them back, and hash the resulting turns and loss text."""
    transcript = (
        r"array_join(transform(turns, t -> concat(t.role, '\n', t.text, '\n')), '')"
    )
    return chat.parse_conversations(chat.format_conversations(turns)).selectExpr(
        "conv_id",
        "bigint(size(turns)) AS n_turns",
        f"sha2({transcript}, 256) AS turns_sha256",
        "bigint(length(loss_text)) AS loss_chars",
        "sha2(loss_text, 256) AS loss_sha256",
        "formatted_chars",
    )


def token_checksums(
    spark: SparkSession, tables: str, output: str | None = None
) -> DataFrame:
    """Write all documents to token files, then read them back and checksum each one."""
    return stages.tokenize(
        spark, read_table(spark, tables, "documents"), tables, output
    )


def nearest_embeddings(spark: SparkSession, tables: str) -> DataFrame:
    """Return the top five neighbours by inner product for every 50th embedding."""
    vectors = search.quantize(read_table(spark, tables, "embeddings"))
    return search.top_k(
        vectors.where(f"vec_id % {QUERY_EVERY} = 0"), vectors, NEIGHBOURS
    )


def contaminated_documents(spark: SparkSession, tables: str) -> DataFrame:
    """Return the benchmark items found in each document and their positions."""
    docs, benchmark = (
        read_table(spark, tables, name) for name in ("documents", "benchmark")
    )
    return decontamination.flag_contaminated(
        docs, decontamination.find_matches(docs, benchmark)
    )


def document_languages(spark: SparkSession, tables: str) -> DataFrame:
    """Predict each document's language using profiles trained on two thirds of the corpus."""
    docs = read_table(spark, tables, "documents")
    held_out = in_fold(1, 3)
    predictions = language.identify_languages(
        docs, language.fit_languages(docs.where(~held_out))
    )
    return predictions.select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score"
    )


def near_duplicates(spark: SparkSession, tables: str) -> DataFrame:
    """Return each document's near-duplicate group and whether the document is kept."""
    return near_duplicate_groups(read_table(spark, tables, "documents"))


def document_quality(spark: SparkSession, tables: str) -> DataFrame:
    """Score each document's quality with a model fitted on the training split."""
    docs = read_table(spark, tables, "documents")
    model = quality.fit_quality(docs, training_labels(spark, tables, "quality"))
    return _predictions(quality.score_quality(docs, model), GOOD_FROM)


def source_mix(spark: SparkSession, tables: str) -> DataFrame:
    """Count the words that each document contributes to the shards of the production mix."""
    mix = stages.build_production_mix(read_table(spark, tables, "documents"))
    scheduled = mix.schedule.selectExpr(*IDENTITY, "size", "size AS taken")
    agg_exprs = aliased_exprs(
        source_size="max(source_size)",
        target="max(target)",
        taken="coalesce(sum(taken), 0)",
    )
    combined = mix.documents.unionByName(scheduled, allowMissingColumns=True)
    return (
        combined.groupBy(*IDENTITY, "size").agg(*agg_exprs).drop("source", "text_hash")
    )


def document_toxicity(spark: SparkSession, tables: str) -> DataFrame:
    """Score each document's toxicity with a model fitted on the training split."""
    docs = read_table(spark, tables, "documents")
    model = stages.train_toxicity_model(spark, tables)
    return _predictions(score_toxicity(docs, model), stages.TOXICITY_THRESHOLD)


def repeated_passages(spark: SparkSession, tables: str) -> DataFrame:
    """Count the words removed from each document as duplicate spans, and hash those remaining."""
    whitespace_pattern = rf"[{WHITESPACE_CHARS}]{{2,}}|[\x09-\x0D]"
    normalized_text = F.trim(F.regexp_replace("text", whitespace_pattern, " "))
    return remove_duplicate_spans(read_table(spark, tables, "documents")).select(
        "doc_id",
        "n_words",
        "n_removed",
        F.sha2(normalized_text, 256).alias("kept_sha256"),
    )


def _predictions(scores: DataFrame, threshold: float) -> DataFrame:
    predicted = F.expr(f"int(score >= {threshold}D) AS predicted")
    return scores.select(
        "doc_id", label_is_held_out().alias("held_out"), "score", predicted
    )
