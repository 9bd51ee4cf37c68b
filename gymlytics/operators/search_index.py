"""A stored index that answers keyword searches of the list pages without reading all rows.

Every distinct text of the searched columns is stored once, with the three-letter pieces it
contains. A term's pieces lead to the few texts that have them all; those are compared with the
term, and lead on to rows. Terms without three letters in a row are compared with the distinct
texts. Parts are stored by hash of their key, so that a search reads the parts it needs.
"""

from __future__ import annotations

import re
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gymlytics.functions.text import ascii_lower, contains_pattern, normalize_term, price_text
from gymlytics.operators.browse import MEMBER_COLUMNS
from gymlytics.sources.sinks import stored
from gymlytics.sources.tables import broadcast_if_few, with_known_keys

BUCKETS = 32
PIECE = 3


def _bucket(key: str) -> Column:
    return F.pmod(F.xxhash64(key), F.lit(BUCKETS)).cast("int").alias("bucket")


def _values(df: DataFrame, kind: str, key: str, columns: list[Column]) -> DataFrame:
    """text, kind and key of every value in the columns."""
    texts = F.explode(F.array_distinct(F.array_compact(F.array(*(ascii_lower(c.cast("string")) for c in columns)))))
    return df.select(texts.alias("text"), F.lit(kind).alias("kind"), F.col(key).alias("key"))


def pieces(text: Column) -> Column:
    """The distinct three-letter pieces of a text."""
    places = F.when(F.length(text) >= PIECE, F.sequence(F.lit(1), F.length(text) - (PIECE - 1))).otherwise(F.array().cast("array<int>"))
    return F.array_distinct(F.transform(places, lambda i: F.substr(text, i, F.lit(PIECE))))


class SearchIndex:
    """The index in `folder`."""

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self.spark, self.folder = spark, folder.rstrip("/")

    def build(self, members: DataFrame, order_lines: DataFrame, staff: DataFrame) -> None:
        """Write the index. Order lines without customer or employee are on no page and left out.

        The many rows about order lines are written by the tasks that read the lines, a column at a
        time; only distinct texts are shuffled.
        """
        listed = with_known_keys(with_known_keys(order_lines, members, "customer_id"), staff, "employee_id")
        names = [F.col("first_name"), F.col("last_name")]
        values = [_values(members, "member", "customer_id", [F.col(c) for c in MEMBER_COLUMNS]),
                  _values(members, "buyer", "customer_id", names), _values(staff, "seller", "employee_id", names),
                  *(_values(listed, "line", "order_id", [c]) for c in (F.col("description"), F.col("amount"), F.col("order_date"), price_text("price")))]
        people = [listed.select(F.lit(kind).alias("kind"), F.col(key).alias("person"), "order_id")
                  for kind, key in (("buyer", "customer_id"), ("seller", "employee_id"))]
        text_id = F.unhex(F.md5(F.col("text").cast("binary"))).alias("text_id")
        self._write("places", [v.select(text_id, "kind", "key") for v in values], "text_id")
        self._write("people", people, "person")
        distinct = reduce(DataFrame.unionByName, (v.select("text").distinct() for v in values)).distinct()
        self._write("texts", [distinct.select(text_id, "text").repartition("text_id")], "text_id")
        texts = self.spark.read.parquet(f"{self.folder}/texts")
        self._write("pieces", [texts.select(F.explode(pieces(F.col("text"))).alias("piece"), "text_id")], "piece")

    def _write(self, part: str, tables: list[DataFrame], key: str) -> None:
        """Write a part from tables with the same columns. Every task sorts its own rows into the buckets."""
        for i, rows in enumerate(tables):
            (rows.withColumn("bucket", _bucket(key)).sortWithinPartitions("bucket", key)
             .write.partitionBy("bucket").mode("append" if i else "overwrite").parquet(f"{self.folder}/{part}"))

    def _find(self, part: str, keys: DataFrame, key: str) -> DataFrame:
        """Rows of a part for the given keys; other buckets aren't read, and few keys are sent to the part's rows."""
        keys = stored(keys.withColumn("bucket", _bucket(key)), "search-keys")
        buckets = [row.bucket for row in keys.select("bucket").distinct().collect()]
        rows = self.spark.read.parquet(f"{self.folder}/{part}").where(F.col("bucket").isin(buckets))
        return broadcast_if_few(keys).join(rows, ["bucket", key]).drop("bucket")

    def answer(self, terms: list[str]) -> DataFrame:
        """term, page and id of every row that the list pages would show for each term."""
        rows = []
        for term in dict.fromkeys(terms):
            pattern = contains_pattern(normalize_term(term))
            parts = [p.replace("\\\\", "\\") for p in re.split("[%_]", pattern)]
            rows.append((term, pattern, sorted({p[i:i + PIECE] for p in parts for i in range(len(p) - PIECE + 1)})))
        asked = self.spark.createDataFrame(rows, "term string, pattern string, pieces array<string>")
        wanted = asked.where(F.size("pieces") > 0).select("term", "pattern", F.size("pieces").alias("n"), F.explode("pieces").alias("piece"))
        likely = (self._find("pieces", wanted, "piece").groupBy("term", "pattern", "n", "text_id").agg(F.count("*").alias("found"))
                  .where("found = n").select("term", "pattern", "text_id"))
        hit = F.expr("text like pattern")
        texts = self._find("texts", likely, "text_id").where(hit).select("term", "text_id")
        short = asked.where(F.size("pieces") == 0).select("term", "pattern")
        texts = texts.unionByName(self.spark.read.parquet(f"{self.folder}/texts").join(F.broadcast(short), hit).select("term", "text_id"))
        places = self._find("places", texts, "text_id").select("term", "kind", "key").distinct()
        orders = self._find("people", places.where("kind in ('buyer', 'seller')").withColumnsRenamed({"key": "person", "kind": "role"}), "person")
        return (places.where("kind = 'member'").select("term", F.lit("customers").alias("page"), F.col("key").alias("id"))
                .unionByName(places.where("kind = 'line'").select("term", F.lit("orders").alias("page"), F.col("key").alias("id")))
                .unionByName(orders.where("kind = role").select("term", F.lit("orders").alias("page"), F.col("order_id").alias("id"))).distinct())
