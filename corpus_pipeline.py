"""From raw documents to packed training sequences, stage by stage.

Each stage takes (spark, docs, folder) and works on everything the stage before it kept; all but
the last return the columns of documents. ``run`` stores every stage's result before the next reads it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from trisketch.llm.language_id import UNKNOWN, identify, train
from trisketch.llm.line_dedup import drop_repeated_lines
from trisketch.llm.minhash_forest import near_duplicates
from trisketch.llm.packing import packed_sequences
from trisketch.llm.source_mix import mix_sources, sized_documents
from trisketch.llm.texts import WORD, id_key, put_back, read_documents, set_apart, text_key
from trisketch.session import new_run_folder, store_result


def keep_known_languages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop texts in no language (null, or without a letter); fill in missing languages if there are labelled texts to learn from."""
    found = identify(set_apart(docs, "text", "lang").where(F.col("text").rlike(r"\p{L}")), train(docs))
    return put_back(found.withColumn("lang", F.coalesce("lang", F.nullif("lang_pred", F.lit(UNKNOWN)))), docs.columns)


def drop_copied_lines(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop lines that an earlier document holds, and documents that have no word left because of it."""
    left = drop_repeated_lines(set_apart(docs, "doc_id", "text", "n_chars")).where(F.col("text").rlike(WORD) | (F.col("lines_dropped") == 0))
    return put_back(left.withColumn("n_chars", F.length("text").cast("long")), docs.columns)


def keep_one_of_near_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep the document with the smallest doc_id of each group of near-duplicates.

    Rows with the same doc_id and text are one document and stay together; rows without a doc_id stay
    unless they resemble one that has it.
    """
    kept = store_result(lambda: near_duplicates(docs).where("kept or component_id is null").select(id_key().alias("doc"), "body"), "kept_documents")
    keyed = set_apart(docs, "doc_id", "text").withColumns({"doc": id_key(), "body": text_key()})
    return put_back(keyed.join(kept, ["doc", "body"], "left_semi"), docs.columns)


def mix_to_weights(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Repeat and leave out whole documents so that sources meet their target weights.

    A document is taken once for each pass over its source in which the mix takes at least half of it.
    """
    # Rows with the same doc_id and text are told apart by their place among them; those of one source are interchangeable.
    place = F.row_number().over(Window.partitionBy("doc", "body").orderBy("source"))
    keyed = set_apart(docs, "doc_id", "text", "source").withColumns({"doc": id_key(), "body": text_key()}).withColumn("place", place)

    def passes() -> DataFrame:
        sized = sized_documents(keyed, "doc", "body", "place")
        plan, _ = mix_sources(sized.select("row", "source", "size", "draw"))
        return (plan.groupBy("row", "epoch").agg(F.sum("words").alias("words")).join(sized, "row")
                .where("2 * words >= size").select("doc", "body", "place"))
    taken = keyed.join(store_result(passes, "mixed_documents"), ["doc", "body", "place"])
    return put_back(taken, docs.columns)


def pack_sequences(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Tokenise and pack everything into sequences of 4096 tokens."""
    return packed_sequences(docs)


STAGES = [
    ("language", keep_known_languages),
    ("line_dedup", drop_copied_lines),
    ("near_dedup", keep_one_of_near_copies),
    ("mix", mix_to_weights),
    ("pack", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents in ``sf_dir``."""
    docs, folder = read_documents(spark, sf_dir), new_run_folder(spark, "corpus_pipeline")
    for name, stage in STAGES:
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{name}")
        docs = spark.read.parquet(f"{folder}/{name}")
    return docs
