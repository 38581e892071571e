"""Resolving typed person names to recruiters.

Cost files name people as typed: English, Chinese or both, in any case and
spacing, sometimes naming nobody on the roster. Resolution runs on the
distinct names only and never pairs every name with every recruiter:

* tier 1 - equal to a recruiter key (equi-join on the normalised text);
* tier 2 - containment either way, found by exploding the shorter side into
  its substrings and equi-joining them with the other side;
* tier 3 - the same set of two or more words as the English name (equi-join
  on the sorted word set).

The best tier wins, then the longest key, then the smallest user id.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from placeflow.functions.columns import conform, display_name, is_active_status, strip
from placeflow.operators.components import components
from placeflow.operators.substrings import substrings
from placeflow.session import store_dir
from placeflow.sources.published import write_together
from placeflow.sources.tables import Tables, job


def normalise(c: Column) -> Column:
    """Lower-cased, trimmed, with runs of white space collapsed to one space."""
    return F.lower(F.regexp_replace(strip(c), r"(?U)\s+", " "))


def word_set(c: Column) -> Column:
    """The distinct words of the normalised text, sorted and joined, when there are two or more."""
    words = F.array_sort(F.array_distinct(F.split(normalise(c), " ")))
    return F.when(F.size(words) >= 2, F.array_join(words, "\u0001"))


def recruiter_keys(recruiters: DataFrame) -> DataFrame:
    """``(user_id, key)``: normalised English name, Chinese name and both joined."""
    keys = recruiters.select("user_id", F.explode(F.array(
        normalise(F.col("english_name")), normalise(F.col("chinese_name")),
        normalise(display_name()))).alias("key"))
    return keys.filter(F.col("key").isNotNull() & (F.col("key") != "")).distinct()


def resolve_names(names: DataFrame, recruiters: DataFrame) -> DataFrame:
    """``(name, user_id, match_tier)`` for every distinct ``name``; unmatched names get tier 0."""
    n = names.select("name", normalise(F.col("name")).alias("nk")).filter(F.col("nk") != "")
    keys = recruiter_keys(recruiters)
    exact = n.join(keys, n.nk == keys.key).select("name", "user_id", F.lit(1).alias("tier"),
                                                  F.length("key").alias("klen"))
    # Name contains a key of two or more characters.
    name_parts = n.select("name", F.explode(substrings(F.col("nk"), 2)).alias("part")).distinct()
    long_keys = keys.filter(F.length("key") >= 2)
    in_name = name_parts.join(long_keys, name_parts.part == long_keys.key).select(
        "name", "user_id", F.lit(2).alias("tier"), F.length("key").alias("klen"))
    # A key contains the name.
    key_parts = keys.select("user_id", "key", F.explode(substrings(F.col("key"), 1)).alias("part")).distinct()
    in_key = n.join(key_parts, n.nk == key_parts.part).select("name", "user_id", F.lit(2).alias("tier"),
                                                              F.length("key").alias("klen"))
    words = recruiters.select("user_id", F.col("english_name"), word_set(F.col("english_name")).alias("ws")).filter(
        F.col("ws").isNotNull())
    nw = n.select("name", word_set(F.col("name")).alias("ws")).filter(F.col("ws").isNotNull())
    same_words = nw.join(words, "ws").select("name", "user_id", F.lit(3).alias("tier"),
                                             F.length(normalise(F.col("english_name"))).alias("klen"))
    cands = exact.unionByName(in_name).unionByName(in_key).unionByName(same_words)
    best = cands.groupBy("name").agg(F.min(F.struct("tier", (-F.col("klen")).alias("neg_len"), "user_id")).alias("b"))
    out = n.join(best, "name", "left").select(
        "name", F.col("b.user_id").alias("user_id"), F.coalesce(F.col("b.tier"), F.lit(0)).alias("match_tier"))
    return out


def consultant_name_resolution(t: Tables) -> DataFrame:
    """Every distinct typed cost-file name resolved to one recruiter, with tier and status group."""
    return t.derived(("name_resolution",), lambda: _name_resolution(t))


def _name_resolution(t: Tables) -> DataFrame:
    names = t.cost_lines.select(strip("consultant").alias("name")).filter(
        F.col("name").isNotNull() & (F.col("name") != "")).distinct()
    res = resolve_names(names, t.recruiters)
    status = t.recruiters.select(F.col("user_id").alias("s_user_id"), is_active_status().alias("is_active"))
    out = res.join(status, F.col("user_id") == F.col("s_user_id"), "left").withColumn(
        "status_group", F.when(F.col("user_id").isNull(), F.lit(None))
        .when(F.col("is_active"), "active").otherwise("left"))
    return conform(out, "name string, user_id bigint, match_tier int, status_group string")


def candidate_duplicates(t: Tables) -> DataFrame:
    """Each candidate with the smallest id of all entries of the same person, and how many there are.

    Entries that share a contact and a name are one person, also through others. Each such pair of values links its
    entries to the first of them, so a value that very many share gives no more links than entries.
    """
    def plain(c: str) -> Column:
        return F.nullif(F.lower(F.regexp_replace(c, r"(?U)\s+", "")), F.lit(""))

    mobile = F.nullif(F.regexp_replace("mobile", r"\D", ""), F.lit(""))
    contacts = F.array(F.concat(F.lit("m"), mobile), F.concat(F.lit("e"), plain("email")))
    names = F.array(F.concat(F.lit("e"), plain("english_name")), F.concat(F.lit("c"), plain("chinese_name")))
    shared = t.candidates.select("candidate_id", F.explode(F.array_compact(contacts)).alias("contact"), F.array_compact(names).alias("names")).select(
        "candidate_id", "contact", F.explode("names").alias("name"))
    first = shared.groupBy("contact", "name").agg(F.min("candidate_id").alias("v"), F.max("candidate_id").alias("last")).where("v < last").drop("last")
    people = components(shared.join(first, ["contact", "name"]).select(F.col("candidate_id").alias("u"), "v").distinct())
    out = t.candidates.select("candidate_id").distinct().join(people, F.col("candidate_id") == F.col("node"), "left").select(
        "candidate_id", F.coalesce("root", "candidate_id").alias("person_id"))
    sizes = out.groupBy("person_id").agg(F.count(F.lit(1)).alias("entries"))
    return conform(out.join(sizes, "person_id"), "candidate_id bigint, person_id bigint, entries bigint")


def candidate_duplicates_job(spark: SparkSession, path: str) -> DataFrame:
    """Write the map from the candidates in ``path`` to persons under the shared folder and return it."""
    folders = write_together(spark, store_dir(spark, "persons", path), uuid.uuid4().hex, {"persons": lambda: candidate_duplicates(Tables.at(spark, path))})
    return spark.read.parquet(folders["persons"])


consultant_name_resolution_job = job(consultant_name_resolution)
