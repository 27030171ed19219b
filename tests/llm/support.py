"""Data builders for the corpus tests. All text, PII and toxic content in them is synthetic."""

from random import Random

import pyarrow as pa
from pyspark.sql.functions import lit

DOCUMENTS = pa.schema(
    {
        "doc_id": pa.int64(),
        "text": pa.string(),
        "lang": pa.string(),
        "source": pa.string(),
        "n_chars": pa.int64(),
    }
)

# The operators' internal and output column names, plus one name that requires quoting.
CONFLICTING_COLUMN_NAMES = (
    "a.b bucket cell cleared component_id count doc family first hub ids is_visitor kept key_hash"
    " length lot n_replaced n_tokens number offset p_toxic pivot range rank rejected row salt score"
    " scores sequence_id size source_key taken target tile weight"
).split()

EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    " \t\r\n\x0b\x0c ",
    "one",
    "  Two   words\n\n",
    "It's 10:30, isn't it?  We'll see... (U.S.A., 1,000.5)",
    "nul\x00byte \x1c sep\x1f arator \x85 next",
    "no\u00a0break \u00a0 em\u2003 \u2003space\u3000 \u2028 line\u00a0\n\nend",
    "Straße İstanbul ΟΔΥΣΣΕΥΣ, e\u0301 \u0301mark 中文，没有空格。 🙂🙂 ᠀ x",
    "<|endoftext|> a<|endoftext|>b <|startoftext|> <|endoftext|><|endoftext|> <|endoftext",
    "a" * 5000,
    "tabs\t\tand \r\nreturns \n \n x  ",
]

_SYLLABLES = "ba ce di fo gu ha ki lo mu ne pa ré si tö vu".split()


def generate_words(rng: Random, num_words: int) -> list[str]:
    return [
        "".join(rng.choices(_SYLLABLES, k=rng.randint(1, 4))) for _ in range(num_words)
    ]


def documents(spark, texts, ids=None, sources=None):
    """Build a multi-partition documents DataFrame; ids default to a sequence starting at 0."""
    ids, sources = ids or range(len(texts)), sources or ["web"] * len(texts)
    rows = [
        {
            "doc_id": doc_id,
            "text": text,
            "source": source,
            "n_chars": len(text) if text else None,
        }
        for doc_id, text, source in zip(ids, texts, sources, strict=True)
    ]
    return spark.createDataFrame(pa.Table.from_pylist(rows, DOCUMENTS)).repartition(3)


def with_conflicting_columns(df):
    return df.select(
        "*", *(lit("mine").alias(name) for name in CONFLICTING_COLUMN_NAMES)
    )


def collect_by_id(df, key="doc_id") -> dict:
    rows = df.toArrow().to_pylist()
    assert len({row[key] for row in rows}) == len(rows)
    return {row[key]: row for row in rows}
