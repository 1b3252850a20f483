"""The corpus operators with production settings, applied to the tables in a data directory."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.llm.decontamination import flag_contaminated
from tillhouse.llm.fragments import resolve_tokenizer_path
from tillhouse.llm.lexicon import ENGLISH_LEXICON, Lexicon, learn_lexicon
from tillhouse.llm.line_dedup import dedup_lines
from tillhouse.llm.near_duplicates import near_duplicate_classes
from tillhouse.llm.packing import pack_documents
from tillhouse.llm.quality import classify_quality
from tillhouse.llm.repeats import remove_repeats
from tillhouse.llm.sharding import build_shard_manifest, assign_shard
from tillhouse.llm.shared_passages import find_shared_passages
from tillhouse.llm.token_counts import count_tokens
from tillhouse.llm.top_k import quantize, top_k
from tillhouse.llm.url_filter import (
    ALLOW,
    BLOCK,
    UrlRule,
    filter_urls,
    label_by_content,
)
from tillhouse.sources.files import HadoopFileSystem

COUNTING_VOCABULARY = "byte_bpe_50k.json"
PACKING_VOCABULARY = "word_bpe_49k.json"
SEQUENCE_TOKENS = 4096
END_OF_DOCUMENT_ID = 2
NUM_SHARDS = 40
QUANTIZATION_LEVELS = 256
QUERY_STRIDE = 50
NUM_NEIGHBOURS = 5
URL_RULES = (
    UrlRule(ALLOW, "com", "/"),
    UrlRule(BLOCK, "example.com", "/en/"),
    UrlRule(ALLOW, "www.example.com", "/en/"),
    UrlRule(BLOCK, "net", "/es/"),
    UrlRule(BLOCK, "net", "/fr/"),
)


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, name))


def build_lexicon(documents: DataFrame, data_dir: str) -> Lexicon:
    """Return the English abuse lexicon, plus words learned from the labels table if it exists."""
    spark = documents.sparkSession
    path = table_path(data_dir, "labels")
    if not HadoopFileSystem(spark, path).exists(path):
        return ENGLISH_LEXICON
    return learn_lexicon(documents, spark.read.parquet(path))


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's quality with a classifier trained on the corpus itself."""
    documents = read_table(spark, data_dir, "documents")
    return classify_quality(documents, lexicon=build_lexicon(documents, data_dir))


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's bytes in repeated 400-byte substrings, and hash the remaining bytes.

    ``n_shared_words`` counts its words in passages of over 50 words that also appear in another
    document, whether or not those passages have enough bytes to be removed.
    """
    documents = read_table(spark, data_dir, "documents")
    shared_word_counts = find_shared_passages(documents).select(
        "doc_id", "n_shared_words"
    )
    removal_stats = remove_repeats(documents).select(
        "doc_id",
        "n_bytes",
        "n_removed",
        "n_spans",
        F.sha2("kept", 256).alias("kept_sha256"),
    )
    return removal_stats.join(shared_word_counts, "doc_id", "left").fillna(
        0, "n_shared_words"
    )


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the benchmark items that each document contains, verbatim or edited."""
    documents = read_table(spark, data_dir, "documents")
    return flag_contaminated(documents, read_table(spark, data_dir, "benchmark"))


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document to a near-duplicate cluster, and flag the one to keep per cluster."""
    return near_duplicate_classes(read_table(spark, data_dir, "documents"))


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block each URL by rule, falling back to the content of pages with its template."""
    return filter_urls(
        label_by_content(read_table(spark, data_dir, "pages")), URL_RULES
    )


def token_counts(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Count each document's bytes and tokens, and flag those with more than 1,024 tokens."""
    tokenizer_path = resolve_tokenizer_path(COUNTING_VOCABULARY, tokenizer_dir)
    return count_tokens(read_table(spark, data_dir, "documents"), tokenizer_path)


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the five nearest neighbours of every fiftieth embedding by quantized inner product."""
    vector = quantize(F.col("embedding"), QUANTIZATION_LEVELS).alias("vector")
    vectors = read_table(spark, data_dir, "embeddings").select("vec_id", vector)
    return top_k(
        vectors.filter(F.col("vec_id") % QUERY_STRIDE == 0), vectors, NUM_NEIGHBOURS
    )


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's shard and slot for 40 equally weighted shards, and its shard for 41."""
    return build_shard_manifest(
        read_table(spark, data_dir, "documents"), [1.0] * NUM_SHARDS
    ).select(
        "doc_id",
        "size",
        "text_crc32",
        F.lit("key").alias("law"),
        "shard",
        "slot",
        assign_shard(F.col("doc_id"), [1.0] * (NUM_SHARDS + 1)).alias("grown_shard"),
    )


def deduplicated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove exact and near duplicates of earlier lines from each document."""
    return dedup_lines(read_table(spark, data_dir, "documents"))


def packed_pieces(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Pack the documents into 4,096-token sequences, and return the position of each piece."""
    return pack_for_training(read_table(spark, data_dir, "documents"), tokenizer_dir)


def pack_for_training(
    documents: DataFrame, tokenizer_dir: str | None = None
) -> DataFrame:
    tokenizer_path = resolve_tokenizer_path(PACKING_VOCABULARY, tokenizer_dir)
    return pack_documents(
        documents, tokenizer_path, SEQUENCE_TOKENS, END_OF_DOCUMENT_ID
    )
