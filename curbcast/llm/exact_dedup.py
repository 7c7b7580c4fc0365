"""Exact deduplication that stays even when one text makes up much of the corpus."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from curbcast.sources.store import checkpointer

SALTS = 16


def sha256(text: Column) -> Column:
    return F.sha2(text, 256)


def normalised(text: Column) -> Column:
    """The text with each run of blanks, tabs and line breaks as one blank; null as empty."""
    return F.regexp_replace(F.coalesce(text, F.lit("")), "[ \\x09-\\x0D]+", " ")


def _merged_texts(texts: DataFrame, salts: int) -> DataFrame:
    """The groups of equal texts: digest, smallest id, size, and the text where others share its digest."""
    salted = (
        texts.withColumn("salt", F.pmod(F.xxhash64("doc_id"), F.lit(salts)))
        .groupBy("text_digest", "salt", "text")
        .agg(F.min("doc_id").alias("keep_id"), F.count("*").alias("group_size"))
    )
    # a digest has a row per salt and text at most; dealt by digest, all that follows needs no other shuffle
    groups = salted.repartition("text_digest").groupBy("text_digest", "text").agg(F.min("keep_id").alias("keep_id"), F.sum("group_size").alias("group_size"))
    groups = groups.groupBy("text_digest").agg(F.collect_list(F.struct("keep_id", "group_size", "text")).alias("found"))
    own = "transform(found, g -> struct(g.keep_id, g.group_size, if(size(found) > 1, g.text, null) as own_text))"
    return groups.select("text_digest", F.explode(F.expr(own)).alias("g")).select("text_digest", "g.*")


def duplicate_groups(docs: DataFrame, digest: Callable[[Column], Column] = sha256, salts: int = SALTS) -> DataFrame:
    """Group equal texts and name the row that stays.

    ``docs`` needs ``doc_id`` and ``text``; other columns come along as they are in
    the struct ``document``.  Texts are equal when they are the same after runs of
    whitespace are made one blank; null counts as empty.  Returns one row per input
    row, with ``keep_id`` (the group's smallest ``doc_id``), ``group_size``,
    ``kept`` and ``text_digest``.  Rows without ``doc_id`` come last.  Of rows that
    repeat the smallest ``doc_id``, one is kept.

    Equal texts are merged three times: within each task before the shuffle, then
    per digest and salt, then across the salts.  All three compare whole texts,
    so texts that share a digest are never mixed up.
    """
    save = checkpointer(docs.sparkSession)
    rows = docs.select(F.struct("*").alias("document"), "doc_id", normalised(F.col("text")).alias("text"))
    rows = rows.withColumn("text_digest", digest(F.col("text")))
    groups = save(_merged_texts(rows.select("doc_id", "text", "text_digest"), salts))
    if groups.where("own_text is not null").isEmpty():
        rows = rows.drop("text").join(groups, "text_digest")
    else:
        rows = rows.join(groups, "text_digest").where("own_text is null or own_text = text").drop("text")
    rows = rows.drop("own_text").withColumn("kept", F.expr("doc_id <=> keep_id"))
    ids = docs.groupBy("doc_id").agg(F.count("*").alias("rows")).where("rows > 1")
    if ids.isEmpty():
        return rows
    again = Window.partitionBy("text_digest", "doc_id", "kept").orderBy("group_size")
    firsts = rows.where("kept").withColumn("kept", F.row_number().over(again) == 1)
    return firsts.unionByName(rows.where("not kept"))


def drop_duplicates(docs: DataFrame) -> DataFrame:
    """Keep one row of each group of equal texts, with all its columns: that with the smallest ``doc_id``."""
    return duplicate_groups(docs).where("kept").select("document.*")


def exact_duplicates(spark, data_dir: str) -> DataFrame:
    """Every document with the copy of its text that stays and the size of its group."""
    groups = duplicate_groups(spark.read.parquet(f"{data_dir}/documents.parquet"))
    return groups.select("doc_id", "keep_id", "group_size", "kept", F.col("text_digest").alias("text_sha256"))
