"""From raw documents to training sequences, in stages that each read what the one before wrote.

1. ``languages``: documents in none of the corpus's languages go.
2. ``near_duplicates``: one document of each group of near copies stays.
3. ``secrets``: credentials that look live are masked in the text.
4. ``sequences``: what is left is cut and packed into training sequences.

Each stage takes (spark, documents, tables_dir) and returns a table; all but the last return
the columns of ``documents``.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm import languages, near_duplicates, secret_scan, sequence_packing
from tessera.llm.common import one_per_key, read
from tessera.operators.joins import sized_for_broadcast
from tessera.operators.lineage import cut

# A document whose best language knows less of its letter groups is in none of them.  Texts
# that mix two languages score about 0.5, texts of one language above 0.9.
LEAST_LANGUAGE_SCORE = 0.3


def keep_known_languages(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents without letters or in a language that the corpus has no labels for.

    If no document is labelled, there is nothing to judge by and all stay.
    """
    filters = languages.learn(docs, "doc_id")
    if not filters.languages:
        return docs
    found = docs.select(F.struct("*").alias("row"), languages.predicted(spark, filters).alias("found"))
    return found.where(F.col("found.score") >= LEAST_LANGUAGE_SCORE).select("row.*")


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep the document with the smallest id of each group of near copies, and rows given twice once."""
    dropped = cut(near_duplicates.near_duplicates(docs, "doc_id").where("not kept").select("doc_id").distinct())
    return one_per_key(docs.join(sized_for_broadcast(dropped), "doc_id", "left_anti").select(docs.columns), "doc_id")


def mask_secrets(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Mask live-looking credentials; examples that many sources copied stay readable."""
    return secret_scan.redact(docs, "doc_id", "source").withColumn("n_chars", F.length("text").cast("long"))


def pack_sequences(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Every piece of a document with its place in a training sequence and its UTF-8 bytes.

    Rows given twice are packed once.  A document needs an id to be packed.
    """
    docs = one_per_key(docs.where("doc_id is not null"), "doc_id")
    plan = sequence_packing.pack(docs, "doc_id", sequence_packing.byte_tokens("text"))
    content = F.encode(F.coalesce("text", F.lit("")), "utf-8")
    return (plan.join(docs.select("doc_id", content.alias("content")), "doc_id")
            .withColumn("content", F.substr("content", (F.col("start") + 1).cast("int"), F.col("length").cast("int"))))


STAGES: list[tuple[str, Callable[[SparkSession, DataFrame, str], DataFrame]]] = [
    ("languages", keep_known_languages),
    ("near_duplicates", drop_near_duplicates),
    ("secrets", mask_secrets),
    ("sequences", pack_sequences),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to the documents of a folder of tables."""
    docs = read(spark, tables_dir, "documents")
    for _, stage in STAGES:
        docs = cut(stage(spark, docs, tables_dir))
    return docs
