"""Predefined corpus queries, each applying one operator to a full table in a data directory.

The directory contains `documents`, `labels`, `embeddings` and `pages` as Parquet datasets.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    crc32,
    length,
    octet_length,
    regexp_replace,
    sha2,
    trim,
)

from velolake.llm.cross_polytope import approximate_neighbours
from velolake.llm.frames import text_or_empty
from velolake.llm.main_text import extract_main_text, fit_labeller
from velolake.llm.mixing import mix_sources, assign_cyclic_weights
from velolake.llm.near_duplicates import near_duplicate_classes
from velolake.llm.packing import pack_pieces
from velolake.llm.pieces import tokenize_into_chunks
from velolake.llm.pivot_index import top_k_inner_products, quantize
from velolake.llm.pseudonyms import pseudonymize
from velolake.llm.repeated_passages import remove_repeated_passages
from velolake.llm.token_counts import count_tokens
from velolake.llm.toxicity import ToxicityModel, fit_toxicity, score_toxicity

PACKING_TOKENIZER = "word_bpe_49k.json"
SEQUENCE_TOKENS = 2048
END_ID = 0
COUNTING_TOKENIZER = "byte_bpe_50k.json"
TOKEN_LIMIT = 512
SOURCE_WEIGHTS = (5, 2, 1)
TOXICITY_THRESHOLD = 0.5

PSEUDONYM_KEY_SETTING = "spark.velolake.pseudonyms.secret"
# Anyone can reverse pseudonyms made with this key. Use it for demos only, never for real data.
_EXAMPLE_KEY = "velolake example key"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def get_pseudonym_key(spark: SparkSession) -> str:
    return spark.conf.get(PSEUDONYM_KEY_SETTING, _EXAMPLE_KEY)


def build_training_chunks(docs: DataFrame) -> DataFrame:
    """Split documents into chunks of up to `SEQUENCE_TOKENS` and add a checksum of the token ids."""
    chunks = tokenize_into_chunks(docs, PACKING_TOKENIZER, SEQUENCE_TOKENS, END_ID)
    return chunks.withColumn("ids_crc32", crc32("ids"))


def train_toxicity_model(docs: DataFrame, labels: DataFrame) -> ToxicityModel:
    """Fit a classifier chain on the `quality` and `toxic` labels, predicting junk and then toxic."""
    categories = labels.selectExpr("doc_id", "1 - quality AS junk", "toxic")
    return fit_toxicity(docs, categories, ["junk", "toxic"])


def classify_toxicity(docs: DataFrame, data_dir: str) -> DataFrame:
    """Add `p_junk`, `p_toxic` and `rejected`, training on the labelled documents in `data_dir`."""
    tables = (
        read_table(docs.sparkSession, data_dir, name)
        for name in ("documents", "labels")
    )
    scored = score_toxicity(docs, train_toxicity_model(*tables))
    return scored.withColumn("rejected", col("p_toxic") >= TOXICITY_THRESHOLD)


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the position of each document chunk in the packed training sequences."""
    chunks = build_training_chunks(read_table(spark, data_dir, "documents"))
    return pack_pieces(chunks.drop("ids"), SEQUENCE_TOKENS)


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster near-duplicate documents that share 85% of their five-word shingles."""
    return near_duplicate_classes(
        read_table(spark, data_dir, "documents"), threshold=0.85
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of words sampled from each document for a corpus-sized weighted mix."""
    docs = read_table(spark, data_dir, "documents")
    mixed = mix_sources(docs, assign_cyclic_weights(docs, SOURCE_WEIGHTS))
    return mixed.select("doc_id", "size", "source_size", "target", "taken")


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate 20-word passages; return each document's word counts and remaining-text hash."""
    cleaned = remove_repeated_passages(
        read_table(spark, data_dir, "documents"), window=20
    )
    normalized_text = trim(regexp_replace("text", r"\s{2,}|[\t-\r]", " "))
    return cleaned.select(
        "doc_id",
        "n_words",
        "n_removed",
        sha2(normalized_text, 256).alias("kept_sha256"),
    )


def nearest_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten approximate nearest neighbours for every hundredth embedding id."""
    vectors = read_table(spark, data_dir, "embeddings")
    return approximate_neighbours(vectors, vectors.filter("vec_id % 100 = 0"), k=10)


def token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's byte and token counts, and whether it exceeds `TOKEN_LIMIT`."""
    return count_tokens(
        read_table(spark, data_dir, "documents"), COUNTING_TOKENIZER
    ).select(
        "doc_id",
        octet_length(text_or_empty("text")).cast("long").alias("n_bytes"),
        "n_tokens",
        (col("n_tokens") > TOKEN_LIMIT).alias("over_limit"),
    )


def pseudonymized_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's pseudonymized text and the number of PII values replaced."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    return pseudonymize(docs, get_pseudonym_key(spark))


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's per-category probabilities and whether it is rejected as toxic."""
    classified = classify_toxicity(read_table(spark, data_dir, "documents"), data_dir)
    return classified.select("doc_id", "rejected", "p_toxic", "p_junk")


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of each web page."""
    pages = read_table(spark, data_dir, "pages")
    texts = extract_main_text(pages, fit_labeller(pages))
    return texts.select(
        "page_id", "url", "text", length("text").cast("long").alias("n_chars")
    )


def top_inner_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 20 inner products for every twentieth id, with embeddings quantized to 1/64."""
    vectors = quantize(read_table(spark, data_dir, "embeddings"), scale=64)
    return top_k_inner_products(vectors, vectors.filter("vec_id % 20 = 0"), k=20)
