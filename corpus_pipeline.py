"""Pipeline that turns raw documents into a deduplicated, weighted and tokenized training corpus.

Each stage takes the Spark session, the previous stage's output and the data directory.
All stages but the last return rows of `documents` unmodified, including any extra columns. Every
stage accepts an empty DataFrame.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gleanery.llm.byte_bpe import BytePairCodec, token_count
from gleanery.llm.jobs import BYTE_RANKS_FILE
from gleanery.llm.language_id import fit_profiles, identify_languages
from gleanery.llm.mixing import damped_weights, mix_sources
from gleanery.llm.near_duplicates import drop_near_duplicates
from gleanery.llm.tables import read_corpus, ensure_min_partitions, storage_order_key
from gleanery.llm.workers import resolve_tokenizer_path
from gleanery.workspace import stage

# Below this score, about 75% of a text's n-grams are missing from the closest language profile.
MIN_LANGUAGE_SCORE = 0.25
# Below this margin, the top two languages score too closely to tell apart.
MIN_LANGUAGE_MARGIN = 0.05


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep documents confidently identified as one of the corpus's labelled languages.

    Documents whose text is null or has no letters are dropped. The filter ignores a document's own
    label, which may be null. If no labelled document contains letters, no language profiles can be
    fitted and all rows are kept.
    """
    docs = ensure_min_partitions(docs)
    profiles = fit_profiles(docs)
    if not profiles.languages:
        return docs
    scored_df = identify_languages(
        docs.select(F.struct("*").alias("doc"), "text"), profiles
    )
    is_known = F.col("lang_score") >= MIN_LANGUAGE_SCORE
    return scored_df.filter(
        is_known & (F.col("lang_margin") >= MIN_LANGUAGE_MARGIN)
    ).select("doc.*")


def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop near-duplicate documents, keeping the lowest `doc_id` in each cluster.

    Documents are clustered by five-word shingle similarity with a threshold of 0.8. Null and empty
    texts never match other documents and are kept. Duplicate rows are reduced to one.
    """
    return drop_near_duplicates(ensure_min_partitions(docs))


def mix_to_target_weights(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Interleave sources by weight, down-weighting oversized ones and dropping excess rows.

    Rows are returned in mix order. Every source gets its own weight, including very small sources
    and the null source. Text content is ignored and rows are not deduplicated.
    """
    return mix_sources(docs, damped_weights(docs))


def encode_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize documents, adding `mix_order`, `token_ids`, `n_tokens` and `round_trip`.

    `round_trip` is true if the token IDs decode to the original text. Sorting by `mix_order`
    restores the storage order of `docs`. Null text is treated as empty and no rows are dropped.
    Existing columns with these names are overwritten, and any `decoded` column is dropped.
    """
    codec = BytePairCodec(spark, resolve_tokenizer_path(BYTE_RANKS_FILE))
    ordered_df = ensure_min_partitions(
        docs.withColumn("mix_order", storage_order_key(docs))
    )
    matches_original = F.col("decoded") == F.coalesce("text", F.lit("")).cast("binary")
    checks = {"n_tokens": token_count("token_ids"), "round_trip": matches_original}
    return (
        codec.encode(ordered_df, with_decoded=True).withColumns(checks).drop("decoded")
    )


STAGES = [
    ("language_id", keep_known_languages),
    ("near_dedup", keep_one_of_each_group),
    ("source_mixing", mix_to_target_weights),
    ("byte_bpe", encode_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on `documents`, staging each output in the shared directory for the next."""
    docs = read_corpus(spark, sf_dir, "documents")
    for name, transform in STAGES:
        docs = stage(transform(spark, docs, sf_dir), name)
    return docs
