"""Jobs that run each corpus operator on its full input table with production settings."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gleanery.llm.byte_bpe import BytePairCodec, token_count
from gleanery.llm.html_text import extract_main_text
from gleanery.llm.language_id import fit_profiles, identify_languages
from gleanery.llm.licenses import COMMON_NOTICES, scan_licenses
from gleanery.llm.minhash import Similarity
from gleanery.llm.mixing import damped_weights, schedule_sources
from gleanery.llm.near_duplicates import find_near_duplicates
from gleanery.llm.permutation_index import build_index
from gleanery.llm.tables import read_corpus, ensure_min_partitions
from gleanery.llm.threshold_search import quantize, top_inner_products
from gleanery.llm.token_planes import TokenStore
from gleanery.llm.url_rules import ALLOW, BLOCK, apply_url_rules, create_rule_table
from gleanery.llm.workers import resolve_tokenizer_path
from gleanery.workspace import Output

BYTE_RANKS_FILE = "byte_bpe_50k.tiktoken"
WORD_TOKENIZER_FILE = "word_bpe_49k.json"
END_OF_DOCUMENT_ID = 2

URL_RULES = (
    (ALLOW, "org/"),
    (BLOCK, "example.org/es/"),
    (BLOCK, "example.org/en/1"),
    (ALLOW, "com/fr/"),
    (BLOCK, "com/de/"),
)


def nearest_neighbours(spark: SparkSession, data_dir: str, *, k: int = 10) -> DataFrame:
    """Find the k nearest neighbours for each ID divisible by 100, using a permutation index."""
    embeddings_df = read_corpus(spark, data_dir, "embeddings")
    return build_index(embeddings_df).search(
        embeddings_df.filter("vec_id % 100 = 0"), k
    )


def license_notices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect and summarize the license notices in each document.

    The base columns cover exact matches of the four most common phrases. `labels` also includes
    fuzzy matches and the remaining phrases. `score` is the normalized edit similarity of the best
    match, or 0 if there is none. `notices` lists all matches with their spans.
    """
    common_phrases = [notice.phrase for notice in COMMON_NOTICES]
    base_matches = F.filter(
        "notices", lambda match: (match.edits == 0) & match.phrase.isin(common_phrases)
    )
    match_scores = F.transform(
        "notices", lambda match: 1 - match.edits / F.length(match.phrase)
    )

    def format_labels(matches: Column) -> Column:
        return F.array_join(F.array_sort(F.array_distinct(matches["label"])), ",")

    return scan_licenses(_read_texts(spark, data_dir)).select(
        "doc_id",
        "n_words",
        F.size(base_matches).cast("bigint").alias("n_base"),
        F.array_min(base_matches["first_word"]).alias("first_word"),
        F.array_max(base_matches["first_word"]).alias("last_word"),
        format_labels(base_matches).alias("base_labels"),
        format_labels(F.col("notices")).alias("labels"),
        F.coalesce(F.array_max(match_scores), F.lit(0.0)).alias("score"),
        "notices",
    )


def stored_token_ids(
    spark: SparkSession,
    data_dir: str,
    *,
    tokenizer_dir: str | None = None,
    out_dir: str | None = None,
) -> DataFrame:
    """Write all documents to a token store, then read them back for offsets and checksums."""
    store = TokenStore(spark, Output(spark, "stored_token_ids", out_dir).path("tokens"))
    tokenizer_path = resolve_tokenizer_path(WORD_TOKENIZER_FILE, tokenizer_dir)
    docs_df = read_corpus(spark, data_dir, "documents")
    store.write(docs_df, tokenizer_path, end_id=END_OF_DOCUMENT_ID, word_by_word=True)
    checksum = F.crc32("token_ids").alias("ids_crc32")
    return store.documents().select("doc_id", "start", "n_tokens", checksum)


def byte_pair_round_trip(
    spark: SparkSession, data_dir: str, *, tokenizer_dir: str | None = None
) -> DataFrame:
    """Encode and decode each document, returning digests of its token IDs and decoded bytes."""
    codec = BytePairCodec(spark, resolve_tokenizer_path(BYTE_RANKS_FILE, tokenizer_dir))
    return codec.encode(_read_texts(spark, data_dir), with_decoded=True).select(
        "doc_id",
        token_count("token_ids").alias("n_tokens"),
        F.sha2("token_ids", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def source_schedule(
    spark: SparkSession, data_dir: str, *, block_size: int = 1
) -> DataFrame:
    """Assign each document a block, release, deadline and position, downweighting large sources."""
    docs_df = read_corpus(spark, data_dir, "documents").select("doc_id", "source")
    return schedule_sources(docs_df, damped_weights(docs_df), block_size=block_size)


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the article from each web page as plain text."""
    pages_df = ensure_min_partitions(
        read_corpus(spark, data_dir, "pages").select("page_id", "url", "html")
    )
    n_chars = F.length("text").cast("bigint").alias("n_chars")
    return extract_main_text(pages_df).select("page_id", "url", "text", n_chars)


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster documents by linking pairs with Jaccard similarity >= 0.85 on three-word shingles."""
    components_df = find_near_duplicates(
        _read_texts(spark, data_dir), Similarity(3, 0.85)
    )
    return components_df.withColumn("kept", F.expr("doc_id <=> component_id"))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, using profiles fitted without the 20% `held_out` split."""
    is_held_out = F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    docs_df = _read_texts(spark, data_dir, "lang").withColumn("held_out", is_held_out)
    predictions_df = identify_languages(
        docs_df, fit_profiles(docs_df.filter("NOT held_out"))
    )
    return predictions_df.selectExpr(
        "doc_id", "held_out", "lang_pred", "lang_score AS score"
    )


URL_VERDICTS_SQL = """
WITH rules(verdict, host, path) AS (
    VALUES ('allow', 'org', '/'), ('block', 'example.org', '/es/'),
           ('block', 'example.org', '/en/1'), ('allow', 'com', '/fr/'), ('block', 'com', '/de/')
), addresses AS (
    SELECT page_id, row_number() OVER () AS row_no,
           translate(regexp_extract(coalesce(url, ''), '://([^/?#]*)([^?#]*)', 1),
                     'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS host,
           regexp_extract(coalesce(url, ''), '://([^/?#]*)([^?#]*)', 2) AS path
    FROM pages
)
SELECT page_id, a.host, a.path, r.host || r.path AS rule, coalesce(verdict, 'allow') AS verdict
FROM addresses a
LEFT JOIN rules r ON ends_with('.' || a.host, '.' || r.host) AND starts_with(a.path, r.path)
QUALIFY row_number() OVER (PARTITION BY row_no ORDER BY length(r.host || r.path) DESC) = 1
"""


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each page's host, path, longest matching rule in `URL_RULES` and verdict."""
    pages_df = read_corpus(spark, data_dir, "pages").select("page_id", "url")
    return apply_url_rules(pages_df, create_rule_table(spark, URL_RULES)).drop("url")


HIGHEST_INNER_PRODUCTS_SQL = """
WITH vectors AS (
    SELECT vec_id, [floor(64 * x::DOUBLE) FOR x IN embedding] AS vector
    FROM embeddings
    WHERE len([x FOR x IN embedding IF isfinite(x)]) = len(embedding)
), scores AS (
    SELECT q.vec_id AS query_id, c.vec_id, list_inner_product(q.vector, c.vector)::BIGINT AS score
    FROM vectors q JOIN vectors c ON q.vec_id != c.vec_id
    WHERE q.vec_id % 20 = 0
)
SELECT query_id,
       row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id)::INT AS rank,
       vec_id, score
FROM scores
QUALIFY rank <= 20
"""


def highest_inner_products(
    spark: SparkSession, data_dir: str, *, k: int = 20
) -> DataFrame:
    """Find the exact top-k inner products of the quantized vectors for each ID divisible by 20."""
    embeddings_df = read_corpus(spark, data_dir, "embeddings")
    quantized_df = embeddings_df.select(
        "vec_id", quantize(F.col("embedding"), 64).alias("embedding")
    )
    return top_inner_products(quantized_df, quantized_df.filter("vec_id % 20 = 0"), k)


def _read_texts(spark: SparkSession, data_dir: str, *more: str) -> DataFrame:
    return ensure_min_partitions(
        read_corpus(spark, data_dir, "documents").select("doc_id", "text", *more)
    )
