"""From raw documents to packed training sequences.

Each stage takes the documents that the one before kept, as stored in Parquet,
and returns those it keeps with the same columns; the last returns sequences.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kasztel.llm.jaccard import with_near_duplicates
from kasztel.llm.language_filters import UNDETERMINED, with_language
from kasztel.llm.mixing import with_copies
from kasztel.llm.packing import packed
from kasztel.llm.repeated_passages import without_repeats
from kasztel.llm.tables import sent_if_small, stored
from kasztel.sources.tables import read_table

#: Longer texts must reach this part of the score that is usual in their language.
#: Texts in other languages mostly stay below a third of it.
MIN_OF_USUAL_SCORE = 0.4
#: Characters from which a text is long enough for that.
MIN_JUDGED_CHARS = 100


def keep_known_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop texts without a letter, and longer ones in none of the languages
    that documents name; fill in missing languages. All stay if none is named.

    What score is usual is the median of the documents that name the language."""
    if not docs.where("lang is not null").take(1):
        return docs
    # The other columns travel in one, so they may have any names.
    others = F.struct(*(F.col(f"`{c}`") for c in docs.columns if c not in ("text", "lang")))
    found = with_language(docs.select("doc_id", "text", "lang", others.alias("_row")), carried=["text", "lang", "_row"])
    # Rounded scores take few values, so the exact median needs little memory.
    usual = found.where("lang = lang_pred").groupBy(F.col("lang_pred").alias("_lang")).agg(F.median(F.round("score", 3)).alias("_usual"))
    judged = found.join(F.broadcast(usual), F.col("lang_pred") == F.col("_lang"), "left")
    strange = (F.col("score") < MIN_OF_USUAL_SCORE * F.coalesce("_usual", F.lit(0))) & (F.length("text") >= MIN_JUDGED_CHARS)
    kept = judged.where((F.col("lang_pred") != UNDETERMINED) & ~F.coalesce(strange, F.lit(False)))
    named = {"text": F.col("text"), "lang": F.coalesce("lang", "lang_pred").alias("lang")}
    return kept.select(*(named.get(c, F.col(f"_row.`{c}`")) for c in docs.columns))


def keep_one_of_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Of each group of near copies, keep the document with the smallest id."""
    groups = with_near_duplicates(docs)
    dropped = stored(groups.where("component_id != doc_id").select(F.col("doc_id").alias("_dropped")), "dropped")
    return docs.join(sent_if_small(dropped), F.col("doc_id") == F.col("_dropped"), "left_anti")


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cut passages that occur more than once; every document stays."""
    return without_repeats(docs).withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Repeat or drop documents so that sources have their target weights."""
    copies = stored(with_copies(docs).where("copies > 0").select(F.col("doc_id").alias("_taken"), F.col("copies").alias("_copies")), "copies")
    taken = docs.join(sent_if_small(copies), F.col("doc_id") == F.col("_taken"))
    return taken.withColumn("_copy", F.explode(F.sequence(F.lit(1), "_copies"))).select(docs.columns)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Assign the mixed documents to sequences of equal length."""
    return packed(docs)


STAGES = [
    ("language identification", keep_known_languages),
    ("n-gram Jaccard join", keep_one_of_near_copies),
    ("repeated passages", cut_repeated_passages),
    ("source mixing", mix_sources),
    ("best-fit packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents; each result is stored and read again."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
