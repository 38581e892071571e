"""Matching person nodes of org charts to ATS candidates.

A match unit is one distinct person text within an organisation. Its name
keys (English and Chinese parts) are matched in tiers, first non-empty tier
wins: exact key at the chart's own client company, exact key anywhere, then
a candidate's Chinese name contained in the text. Among a unit's matched
candidates the best has a company match, then a title related to the node's
note (either contains the other), then the smallest candidate id.

Common names can give one key thousands of candidates, so pairs are never
formed per key. The best candidate is assembled from minima (overall and per
company) of each key, and of each key and note among the candidates with a
related title; together they are exactly the rows that can win. Which notes and
titles are related is found once for the different ones, by substring equi-joins.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from placeflow.functions.columns import conform, strip
from placeflow.operators.substrings import substrings_of
from placeflow.plans.orgchart import PERSON, current_nodes
from placeflow.sources.tables import Tables, job

# Runs of Latin words and of Chinese characters. Words that are no names need no
# list: they match no candidate.
LATIN_RUN = r"\p{IsLatin}+(?:[\s.'-]+\p{IsLatin}+)*"
CHINESE_RUN = r"\p{IsHan}{2,}"
UNIT = ["organization_id", "text"]


def name_keys(nodes: DataFrame) -> DataFrame:
    """``(organization_id, text, key_type, key)``: distinct name keys of person texts (English lower-cased).

    Titles and the like may stand beside a Latin name, so every two or more neighbouring words are a key.
    Person texts are short, so these are few.
    """
    def found(text: Column, pattern: str) -> Column:
        return F.regexp_extract_all(text, F.lit(pattern), F.lit(0))

    def keyed(key_type: str, keys: Column) -> Column:
        return F.transform(keys, lambda key: F.struct(F.lit(key_type).alias("key_type"), key.alias("key")))

    def neighbours(run: Column) -> Column:
        words = F.split(run, " ")
        several = F.flatten(F.transform(F.sequence(F.lit(1), F.size(words) - 1), lambda first: F.transform(
            F.sequence(F.lit(2), F.size(words) - first + 1), lambda count: F.array_join(F.slice(words, first, count), " "))))
        return F.when(F.size(words) > 1, several).otherwise(F.array(run))

    text = F.regexp_replace("text", r"\s+", " ")
    keys = F.concat(keyed("en", F.flatten(F.transform(found(F.lower(text), LATIN_RUN), neighbours))), keyed("cn", found(text, CHINESE_RUN)))
    return nodes.select(*UNIT, F.explode(F.array_distinct(keys)).alias("k")).select(*UNIT, "k.*").filter(
        F.length("key") >= 2).distinct()


def person_nodes(t: Tables) -> DataFrame:
    return current_nodes(t).filter(F.col("category").isin(*PERSON))


def candidate_name_keys(t: Tables) -> DataFrame:
    """Possible person-name keys of person nodes, as English (lower-cased) and Chinese parts."""
    units = person_nodes(t).select(*UNIT).distinct()
    return conform(name_keys(units), "organization_id bigint, text string, key_type string, key string")


def candidate_keys(candidates: DataFrame) -> DataFrame:
    """``(candidate_id, company_id, ltitle, key_type, key)`` for names of two or more characters."""
    cn = strip("chinese_name")
    en = F.lower(F.regexp_replace(strip("english_name"), r"\s+", " "))
    keys = F.array(F.when(F.length(cn) >= 2, F.struct(F.lit("cn").alias("key_type"), cn.alias("key"))),
                   F.when(F.length(en) >= 2, F.struct(F.lit("en").alias("key_type"), en.alias("key"))))
    out = candidates.select("candidate_id", "company_id", F.lower(F.coalesce(F.col("title"), F.lit(""))).alias("ltitle"),
                            F.explode(keys).alias("k"))
    return out.filter(F.col("k").isNotNull()).select("candidate_id", "company_id", "ltitle", "k.key_type", "k.key")


def _units(t: Tables) -> tuple[DataFrame, DataFrame]:
    nodes = person_nodes(t)
    units = nodes.groupBy(*UNIT).agg(F.max_by("client_id", "mapping_id").alias("client_id"))
    inst = nodes.select(*UNIT, "mapping_id", "node_no", F.lower(F.coalesce("note", F.lit(""))).alias("lnote"))
    return units, inst


def _candidate_minima(ck: DataFrame, *also: str) -> tuple[DataFrame, DataFrame]:
    """The lowest candidate id of each key (and values of ``also``) by company, and that of all companies."""
    by = ["key_type", "key", *also]
    ck_company = ck.filter(F.col("company_id").isNotNull()).groupBy(*by, "company_id").agg(F.min("candidate_id").alias("cid_company"))
    ck_all = ck.groupBy(*by).agg(F.min(F.struct("candidate_id", "company_id")).alias("first"))
    return ck_company, ck_all


def text_parts(df: DataFrame, text: str, others: DataFrame, other: str) -> DataFrame:
    """``df`` with each ``part`` of its text that is as long as some text of ``others``."""
    # One row with a number for each length that occurs.
    lengths = others.agg(F.collect_set(F.length(other)).alias("lengths"))
    return df.crossJoin(F.broadcast(lengths)).select(*df.columns, F.explode(substrings_of(F.col(text), F.col("lengths"))).alias("part"))


def contained(texts: DataFrame, text: str, others: DataFrame, other: str) -> DataFrame:
    """``(text, other)`` for each of the distinct ``texts`` and every one of the distinct ``others`` in it.

    Only the different texts are cut into parts, so rows that share a text add nothing.
    """
    return text_parts(texts, text, others, other).withColumnRenamed("part", other).join(others, other)


def matched_keys(t: Tables) -> tuple[DataFrame, DataFrame, DataFrame, tuple[DataFrame, DataFrame]]:
    """The keys each unit matched at its winning tier, with the instance table and candidate key tables."""
    units, inst = _units(t)
    ck = candidate_keys(t.candidates)
    minima = _candidate_minima(ck)
    matched = t.derived(("matched_keys",), lambda: _match_tiers(units, ck, *minima), checkpoint=True)
    return matched, inst, ck, minima


def _match_tiers(units: DataFrame, ck: DataFrame, ck_company: DataFrame, ck_all: DataFrame) -> DataFrame:
    nk = name_keys(units).join(units, UNIT)
    t1 = nk.join(ck_company.select("key_type", "key", F.col("company_id").alias("client_id")),
                 ["key_type", "key", "client_id"]).select(*UNIT, "key_type", "key", F.lit(1).alias("tier"))
    done = t1.select(*UNIT).distinct()
    t2 = nk.join(done, UNIT, "left_anti").join(ck_all.select("key_type", "key"), ["key_type", "key"]).select(
        *UNIT, "key_type", "key", F.lit(2).alias("tier"))
    done = done.unionByName(t2.select(*UNIT)).distinct()
    with_cn = nk.filter(F.col("key_type") == "cn").select(*UNIT).distinct().join(done, UNIT, "left_anti")
    cn_names = ck_all.filter(F.col("key_type") == "cn").select("key")
    parts = text_parts(with_cn, "text", cn_names, "key")
    t3 = parts.join(cn_names, F.col("part") == F.col("key")).select(
        *UNIT, F.lit("cn").alias("key_type"), "key", F.lit(3).alias("tier")).distinct()
    return t1.unionByName(t2).unionByName(t3).join(units, UNIT)


def title_matches(matched: DataFrame, inst: DataFrame, ck: DataFrame) -> DataFrame:
    """Candidates whose title contains a node's note or is contained in it: of each key the lowest id, and that at the client.

    However many namesakes have such a title, a node gets two rows a key at most.
    """
    keys_used = matched.select("key_type", "key").distinct()
    titled = ck.join(keys_used, ["key_type", "key"], "left_semi").filter(F.col("ltitle") != "").groupBy(
        "key_type", "key", "ltitle", "company_id").agg(F.min("candidate_id").alias("candidate_id"))
    mi = matched.join(inst.filter(F.col("lnote") != ""), UNIT)
    notes, titles = mi.select("lnote").distinct(), titled.select("ltitle").distinct()
    related = contained(notes, "lnote", titles, "ltitle").unionByName(contained(titles, "ltitle", notes, "lnote")).distinct()
    noted = mi.select("key_type", "key", "lnote").distinct().join(related, "lnote").join(titled, ["key_type", "key", "ltitle"])
    cn_company, cn_all = _candidate_minima(noted, "lnote")
    c_all = mi.filter(F.col("tier") > 1).join(cn_all, ["key_type", "key", "lnote"]).select(
        *UNIT, "tier", F.col("first.candidate_id").alias("cid"),
        F.coalesce(F.col("first.company_id") == F.col("client_id"), F.lit(False)).alias("cm"), "mapping_id", "node_no")
    c_company = mi.join(cn_company.withColumnRenamed("company_id", "client_id"), ["key_type", "key", "lnote", "client_id"]).select(
        *UNIT, "tier", F.col("cid_company").alias("cid"), F.lit(True).alias("cm"), "mapping_id", "node_no")
    return c_all.unionByName(c_company).select(
        *UNIT, "tier", "cid", "cm", F.lit(True).alias("tb"), F.struct("mapping_id", "node_no").alias("fi"))


MATCH_COLUMNS = ("organization_id bigint, text string, client_id bigint, mapping_id bigint, node_no int, "
                 "candidate_id bigint, match_tier int, company_match boolean, title_bonus boolean")


def candidate_match(t: Tables) -> DataFrame:
    """Best ATS candidate per person text of each organisation, by tier, company and title."""
    matched, inst, ck, (ck_company, ck_all) = matched_keys(t)
    first_inst = inst.groupBy(*UNIT).agg(F.min(F.struct("mapping_id", "node_no")).alias("fi"))
    # Lowest candidate id per key (tiers 2 and 3) and per key and client company (all tiers).
    a = matched.filter(F.col("tier") > 1).join(ck_all, ["key_type", "key"]).select(
        *UNIT, "tier", F.col("first.candidate_id").alias("cid"),
        F.coalesce(F.col("first.company_id") == F.col("client_id"), F.lit(False)).alias("cm"), F.lit(False).alias("tb"))
    b = matched.join(ck_company.withColumnRenamed("company_id", "client_id"), ["key_type", "key", "client_id"]).select(
        *UNIT, "tier", F.col("cid_company").alias("cid"), F.lit(True).alias("cm"), F.lit(False).alias("tb"))
    c = title_matches(matched, inst, ck)
    ab = a.unionByName(b).join(first_inst, UNIT)
    rows = ab.unionByName(c)
    best = rows.groupBy(*UNIT).agg(F.max(F.struct(
        "cm", "tb", (-F.col("cid")).alias("neg_cid"), (-F.col("fi.mapping_id")).alias("neg_m"),
        (-F.col("fi.node_no")).alias("neg_n"), "tier")).alias("b"))
    units = matched.select(*UNIT, "client_id").distinct()
    out = best.join(units, UNIT).select(
        *UNIT, "client_id", (-F.col("b.neg_m")).alias("mapping_id"), (-F.col("b.neg_n")).alias("node_no"),
        (-F.col("b.neg_cid")).alias("candidate_id"), F.col("b.tier").alias("match_tier"),
        F.col("b.cm").alias("company_match"), F.col("b.tb").alias("title_bonus"))
    return conform(out, MATCH_COLUMNS)


def candidates_covered(t: Tables) -> DataFrame:
    """Distinct candidates matched by any unit at its winning tier, before keeping one per unit."""
    matched, _, ck, _ = matched_keys(t)
    t1 = matched.filter(F.col("tier") == 1).select("key_type", "key", F.col("client_id").alias("company_id")).distinct()
    by_company = ck.join(t1, ["key_type", "key", "company_id"], "left_semi").select("candidate_id")
    others = matched.filter(F.col("tier") > 1).select("key_type", "key").distinct()
    by_key = ck.join(others, ["key_type", "key"], "left_semi").select("candidate_id")
    return by_company.unionByName(by_key).distinct()


def candidate_match_report(t: Tables) -> DataFrame:
    """Match report: person texts, matched and unmatched, match rate, same-company share,
    candidates covered and matches per client (``measure``, ``key_id``, ``value``)."""
    units, _ = _units(t)
    m = candidate_match(t)
    n_units = units.agg(F.count(F.lit(1)).alias("units"))
    ms = m.agg(F.count(F.lit(1)).alias("matched"), F.count_if("company_match").alias("same_company"))
    cov = candidates_covered(t).agg(F.count(F.lit(1)).alias("covered"))
    s = n_units.crossJoin(ms).crossJoin(cov)
    rows = s.select(F.explode(F.array(
        F.struct(F.lit("person_texts").alias("measure"), F.col("units").cast("double").alias("value")),
        F.struct(F.lit("matched").alias("measure"), F.col("matched").cast("double").alias("value")),
        F.struct(F.lit("unmatched").alias("measure"), (F.col("units") - F.col("matched")).cast("double").alias("value")),
        F.struct(F.lit("match_rate").alias("measure"),
                 F.when(F.col("units") > 0, F.col("matched") / F.col("units") * 100).otherwise(0.0).alias("value")),
        F.struct(F.lit("same_company_share").alias("measure"),
                 F.when(F.col("matched") > 0, F.col("same_company") / F.col("matched") * 100).otherwise(0.0)
                 .alias("value")),
        F.struct(F.lit("candidates_covered").alias("measure"), F.col("covered").cast("double").alias("value")),
    )).alias("r")).select("r.measure", F.lit(None).cast("bigint").alias("key_id"), "r.value")
    per_client = m.groupBy("client_id").agg(F.count(F.lit(1)).cast("double").alias("value")).select(
        F.lit("matches_per_client").alias("measure"), F.col("client_id").alias("key_id"), "value")
    return conform(rows.unionByName(per_client), "measure string, key_id bigint, value double")


candidate_name_keys_job = job(candidate_name_keys)
candidate_match_job = job(candidate_match)
candidate_match_report_job = job(candidate_match_report)
