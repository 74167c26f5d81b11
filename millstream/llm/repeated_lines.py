"""Drop lines that many documents share, such as menus, notices and licence lines.

Lines are compared by a key: the line without white space at its ends, with A-Z in lower case. Keys travel as 128-bit
hashes, never as text, and each document gets back only the places of the lines it loses. A line's documents are
counted in two steps, so a line that stands in most documents doesn't land in one task.

Null and empty texts are one empty line. Rows with one doc_id are one document, whatever their texts. Rows without a
doc_id neither count nor lose lines. Only DataFrame functions are used.
"""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from millstream.llm.tables import written

#: Shorter keys, in characters, are never dropped.
LENGTH = 10
#: A key found in so many documents is a repeated one.
DOCUMENTS = 2
#: The most frequent keys are looked up in every task, so no task has to hold all places of one of them.
#: Each other key has less than this share (1 / FREQUENT) of all lines.
FREQUENT = 1_000

_SPACE = " \t\n\x0b\x0c\r"


def line_key(line: Column | str) -> Column:
    """A line without white space at its ends, with A-Z in lower case."""
    return F.translate(F.btrim(line, F.lit(_SPACE)), string.ascii_uppercase, string.ascii_lowercase)


def repeated_places(docs: DataFrame, length: int = LENGTH, documents: int = DOCUMENTS) -> DataFrame:
    """The places (from 0) of the lines to drop in each text: rows (doc_id, version, places).

    version tells apart different texts under one doc_id. The document with the smallest doc_id keeps its lines.
    """
    lines = docs.filter("doc_id is not null").select(
        "doc_id", F.xxhash64("text").alias("version"), F.posexplode(F.split("text", "\n")).alias("place", "line")
    )
    keyed = lines.withColumn("key", line_key("line")).filter(F.length("key") >= length)
    keyed = written(keyed.select("doc_id", "version", "place", F.unhex(F.md5("key")).alias("key")), "line-keys")
    own = keyed.groupBy("key", "doc_id").agg(F.count("*").alias("n"))
    counted = own.groupBy("key").agg(F.count("*").alias("documents"), F.min("doc_id").alias("keeper"), F.sum("n").alias("n"))
    repeated = written(counted.filter(F.col("documents") >= documents).select("key", "keeper", "n"), "repeated-lines")
    frequent = F.broadcast(repeated.orderBy(F.desc("n"), "key").limit(FREQUENT).select("key", "keeper"))
    others = keyed.join(frequent, "key", "left_anti").join(repeated.select("key", "keeper"), "key")
    dropped = keyed.join(frequent, "key").unionByName(others).filter("doc_id <> keeper")
    return dropped.groupBy("doc_id", "version").agg(F.sort_array(F.collect_set("place")).alias("places"))


def remove_repeated_lines(docs: DataFrame, length: int = LENGTH, documents: int = DOCUMENTS) -> DataFrame:
    """Add kept (the remaining lines, joined by line ends), n_lines and n_dropped; columns of these names are replaced.

    Lines whose key has at least `length` characters and is found in at least `documents` documents go, except in
    the document with the smallest doc_id.
    """
    base = docs.drop("kept", "n_lines", "n_dropped")
    places = repeated_places(base, length, documents).select(
        F.col("doc_id").alias("_id"), F.col("version").alias("_version"), F.col("places").alias("_places")
    )
    found = base.join(places, (base["doc_id"] == F.col("_id")) & (F.xxhash64(base["text"]) == F.col("_version")), "left")
    # One flag for each line up to the last one to drop: the gap before each dropped line, then the line itself.
    flags = F.flatten(
        F.transform(
            "_places",
            lambda place, i: F.concat(
                F.array_repeat(F.lit(False), place - F.coalesce(F.get("_places", i - 1), F.lit(-1)) - 1), F.array(F.lit(True))
            ),
        )
    )
    text = F.coalesce(base["text"], F.lit(""))
    lines = F.arrays_zip(F.split(text, "\n").alias("line"), flags.alias("gone"))
    left = F.transform(F.filter(lines, lambda line: ~F.coalesce(line["gone"], F.lit(False))), lambda line: line["line"])
    return found.select(
        *(base[name] for name in base.columns),
        F.when(F.col("_places").isNull(), text).otherwise(F.array_join(left, "\n")).alias("kept"),
        F.size(F.split(text, "\n")).cast("long").alias("n_lines"),
        F.coalesce(F.size("_places"), F.lit(0)).cast("long").alias("n_dropped"),
    )


def repeated_line_report(spark: SparkSession, folder: str) -> DataFrame:
    """What remains of every document without lines of 10 characters or more that an earlier document has."""
    docs = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text")
    return remove_repeated_lines(docs).select("doc_id", "n_lines", "n_dropped", F.sha2("kept", 256).alias("kept_sha256"))
