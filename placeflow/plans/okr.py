"""OKR bonus plans: workbook cells to rule rows, weekly scores and monthly bonuses.

Workbooks arrive as a cell table. A sheet lists people one below the other; each
person's lines leave out what they share with the line above. A line with a weight
is a rule: its text says what activities earn and what results pay. A workbook's
month stands in its path.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from placeflow.functions import okr_text
from placeflow.functions.columns import conform, strip
from placeflow.plans.people import resolve_names
from placeflow.session import store_dir
from placeflow.sources.tables import Tables, job

# Column positions of an OKR sheet (0-based, no header row).
OKR_COLUMNS = {1: "name", 2: "chinese_name", 3: "level", 4: "team", 5: "manager", 8: "project", 9: "target",
               10: "weight", 11: "rule_text", 12: "actual", 13: "bonus"}
# Full monthly bonus of a rule of weight 1 whose text names no amount.
FULL_BONUS = 1000.0
WEEKS_A_MONTH = 4

RULE_SCHEMA = (
    "file_path string, sheet string, row_no int, month string, person string, chinese_name string, level string, "
    "team string, manager string, project string, target string, weight double, period string, rule_text string, "
    "points array<struct<activity:string,points:double>>, "
    "bands array<struct<low:double,high:double,unit:string,amount:double,share:double>>, "
    "full_bonus double, sheet_actual double, sheet_bonus double"
)


def latest_cells(cells: DataFrame, path_word: str) -> DataFrame:
    """Cells of workbooks whose path contains ``path_word``, from each file's latest landing."""
    c = cells.filter(F.col("file_path").contains(path_word))
    latest = c.groupBy("file_path").agg(F.max("imported_at").alias("_latest"))
    c = c.join(latest, "file_path").filter(F.col("imported_at") == F.col("_latest")).drop("_latest")
    return c.dropDuplicates(["file_path", "sheet", "row_no", "col_no"])


def sheet_rows(cells: DataFrame, columns: dict[int, str]) -> DataFrame:
    """Pivot cells into one row per (file, sheet, row) with the named columns as text."""
    return cells.groupBy("file_path", "sheet", "row_no").agg(
        *[F.max(F.when(F.col("col_no") == k, F.col("value"))).alias(v) for k, v in columns.items()])


def _period(text: Column) -> Column:
    return F.when(text.contains("周"), "weekly").when(text.contains("季"), "quarterly").when(
        text.contains("年"), "yearly").otherwise("monthly")


def okr_sheet_rules(t: Tables) -> DataFrame:
    """One row per person and weighted line, with what its text says about points and payouts."""
    rows = sheet_rows(latest_cells(t.sheet_cells, "/okr/"), OKR_COLUMNS)
    words = ("name", "chinese_name", "level", "team", "manager", "project", "target", "rule_text")
    rows = rows.withColumns({c: F.nullif(strip(c), F.lit("")) for c in words})
    rows = rows.withColumns({c: F.col(c).try_cast("double") for c in ("weight", "actual", "bonus")})
    above = Window.partitionBy("file_path", "sheet").orderBy("row_no")
    rows = rows.withColumn("block", F.count("name").over(above)).filter("block > 0")
    person = Window.partitionBy("file_path", "sheet", "block").orderBy("row_no")
    rows = rows.withColumns({c: F.last(c, ignorenulls=True).over(person) for c in words}).filter("weight > 0")
    rows = rows.withColumns({"points": okr_text.points(F.col("rule_text")), "bands": okr_text.bands(F.col("rule_text"))})
    named = F.array_max(F.transform("bands", lambda b: b["amount"]))
    rows = rows.withColumns({
        "month": F.nullif(F.regexp_extract("file_path", r"(\d{4}-\d{2})", 1), F.lit("")),
        "period": _period(F.concat_ws(" ", "project", "target")),
        "full_bonus": F.coalesce(named, FULL_BONUS * F.col("weight"))})
    return conform(rows.withColumnsRenamed({"name": "person", "actual": "sheet_actual", "bonus": "sheet_bonus"}), RULE_SCHEMA)


def okr_sheet_rules_store(t: Tables, store: str) -> DataFrame:
    """Parse the OKR workbooks and store the rules as JSON documents under ``store`` (replacing them)."""
    okr_sheet_rules(t).write.mode("overwrite").json(store)
    return t.spark.read.schema(RULE_SCHEMA).json(store)


def okr_sheet_rules_job(spark, path: str) -> DataFrame:
    """Parse OKR workbooks into rules and store them in the shared folder as JSON."""
    return okr_sheet_rules_store(Tables.at(spark, path), store_dir(spark, "okr_rules", path))


okr_sheet_rules_job.report = okr_sheet_rules


def _rules_with_activity(t: Tables) -> DataFrame:
    """Rules of dated workbooks with the person's activity of an average week (``cvs``, ``interviews``, ``offers``) and its ``score``."""
    from placeflow.plans.activity import okr_monthly_activity
    rules = okr_sheet_rules(t).filter("month is not null")
    people = resolve_names(rules.select(F.col("person").alias("name")).distinct(), t.recruiters).select(
        F.col("name").alias("person"), "user_id")
    counts = ("cvs", "interviews", "offers")
    activity = okr_monthly_activity(t).select("user_id", "month", *[(F.col(c) / WEEKS_A_MONTH).alias(c) for c in counts])
    joined = rules.join(people, "person", "left").join(activity, ["user_id", "month"], "left").fillna(0.0, counts)
    return joined.withColumn("score", F.aggregate("points", F.lit(0.0), lambda total, p: total + p["points"] * _count(p["activity"])))


def _count(activity: Column) -> Column:
    """The week's count of the named activity, null for none."""
    return F.when(activity == "cvs", F.col("cvs")).when(activity == "interviews", F.col("interviews")).when(
        activity == "offers", F.col("offers"))


def okr_weekly_score(t: Tables) -> DataFrame:
    """Points that each rule measured by the week gives its person for an average week of the workbook's month."""
    return conform(_rules_with_activity(t).filter("period = 'weekly'"),
                   "file_path string, sheet string, row_no int, month string, person string, score double")


BONUS_COLUMNS = ("month string, file_path string, sheet string, row_no int, person string, user_id bigint, project string, "
                 "target string, period string, actual double, actual_source string, bonus double, person_bonus double, "
                 "firm_total double, firm_mean double")


def okr_bonus_run(t: Tables) -> DataFrame:
    """Bonus per person and rule for each workbook month, with person, firm total and firm mean.

    The actual is the workbook's. Where it has none, a rule with points takes the
    week's score and any other rule the count of the activity that its target (or
    else its project) names. A rule on something else, such as cash collected, has
    no actual and no bonus. ``firm`` is the first folder of the path.
    """
    j = _rules_with_activity(t)
    weeks = F.when(F.col("period") == "weekly", 1).otherwise(WEEKS_A_MONTH)
    counted = F.when(F.size("points") > 0, F.col("score")).otherwise(
        _count(okr_text.activity_of(F.coalesce("target", "project"))) * weeks)
    target = F.regexp_extract("target", okr_text.NUMBER, 1).try_cast("double")
    j = j.withColumn("actual", F.coalesce("sheet_actual", counted)).withColumns({
        "actual_source": F.when(F.col("sheet_actual").isNotNull(), "workbook").when(F.col("actual").isNotNull(), "activity"),
        "bonus": okr_text.payout(F.col("bands"), F.col("actual"), target, F.col("full_bonus")),
        "firm": F.substring_index("file_path", "/", 1)})
    people = j.groupBy("firm", "month", "person").agg(F.coalesce(F.sum("bonus"), F.lit(0.0)).alias("person_bonus"))
    firms = people.groupBy("firm", "month").agg(F.sum("person_bonus").alias("firm_total"), F.avg("person_bonus").alias("firm_mean"))
    return conform(j.join(people, ["firm", "month", "person"]).join(firms, ["firm", "month"]), BONUS_COLUMNS)


okr_weekly_score_job = job(okr_weekly_score)
okr_bonus_run_job = job(okr_bonus_run)
