"""Pipeline that converts raw documents into packed training sequences.

Each stage takes the Spark session, the previous stage's output, and the data directory. Its
result is written to shared storage before the next stage starts, so losing an executor recomputes
at most one stage. Every stage except the last preserves its input columns, including any extra
ones. Texts are never truncated on read, and empty input produces empty output.

    spark-submit --properties-file secret.conf corpus_pipeline.py <data folder> <output folder>

The command requires your own pseudonymization key in `spark.velolake.pseudonyms.secret`.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length, struct, when

from velolake.llm import queries
from velolake.llm.frames import IntermediateTables, store_result
from velolake.llm.mixing import mix_sources, expand_epochs, assign_cyclic_weights
from velolake.llm.near_duplicates import drop_near_duplicates
from velolake.llm.packing import pack_pieces
from velolake.llm.pseudonyms import pseudonymize
from velolake.session import build_session


def _wrap_rows(docs: DataFrame) -> DataFrame:
    """Select the operator inputs and nest all columns in a `row` struct to avoid name conflicts."""
    return docs.select("doc_id", "text", "source", struct("*").alias("row"))


def _unwrap_with_updated_text(wrapped_df: DataFrame) -> DataFrame:
    """Flatten the `row` struct with the updated text, recomputing `n_chars` if the text changed."""
    is_unchanged = col("text").eqNullSafe(col("row.text"))
    n_chars = when(is_unchanged, col("row.n_chars")).otherwise(length("text"))
    row = col("row").withField("text", col("text")).withField("n_chars", n_chars)
    return wrapped_df.select(row.alias("row")).select("row.*")


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents rejected by a toxicity classifier chain trained on the labels in `sf_dir`.

    Each row is classified on its text alone; null and empty texts are kept.
    """
    return (
        queries.classify_toxicity(_wrap_rows(docs), sf_dir)
        .filter("NOT rejected")
        .select("row.*")
    )


def keep_one_per_class(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the lowest id in each cluster of documents sharing 80% of their five-word shingles.

    Rows with the same id are deduplicated. Rows with a null id or no words are kept unmatched.
    """
    return drop_near_duplicates(docs, threshold=0.8)


def hide_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace PII in every document with pseudonyms. Null texts remain null."""
    return _unwrap_with_updated_text(
        pseudonymize(_wrap_rows(docs), queries.get_pseudonym_key(spark))
    )


def mix_to_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample documents according to the source weights. Repeated documents keep their id.

    A null source is treated as its own source, and texts with no words are never sampled.
    """
    weights = assign_cyclic_weights(docs, queries.SOURCE_WEIGHTS)
    return _unwrap_with_updated_text(
        expand_epochs(mix_sources(_wrap_rows(docs), weights))
    )


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize each row into chunks and assign each chunk a training sequence and offset.

    Duplicate rows are packed separately, and a null or empty text yields a single end token.
    """
    return pack_pieces(queries.build_training_chunks(docs), queries.SEQUENCE_TOKENS)


STAGES = [
    ("toxicity", drop_toxic),
    ("near_dedup", keep_one_per_class),
    ("pii", hide_personal_data),
    ("mixing", mix_to_weights),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the `documents` table in `sf_dir`, retaining only the final result."""
    docs = queries.read_table(spark, sf_dir, "documents")
    *upstream_stages, final_stage = (stage for _, stage in STAGES)
    with IntermediateTables() as intermediates:
        for stage in upstream_stages:
            docs = intermediates.store(stage(spark, docs, sf_dir))
        return store_result(final_stage(spark, docs, sf_dir))


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(
        description="Turn documents into packed training sequences."
    )
    parser.add_argument("data", help="folder with documents.parquet and labels.parquet")
    parser.add_argument("output", help="new folder for the packed pieces")
    args = parser.parse_args(argv)
    spark = build_session()
    if not spark.conf.get(queries.PSEUDONYM_KEY_SETTING, None):
        parser.error(
            f"set {queries.PSEUDONYM_KEY_SETTING}, or anyone could undo the pseudonyms"
        )
    run(spark, args.data).write.parquet(args.output)


if __name__ == "__main__":
    main()
