"""Business rule ladders as Spark column expressions.

Each ladder is stated as data (keywords and values in evaluation order) and
compiled into one ``CASE WHEN`` chain, so rules stay readable and the
evaluation stays inside generated code.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from placeflow.functions.columns import col, strip

# --- Stage success probability (percent) -----------------------------------

# Forecast stage ladder used for assignment facts and forecast values.
# Each rule: (keywords that must appear, keywords that must not, percent).
# Matching ignores case; the first rule that holds wins; otherwise 10.
FORECAST_STAGE_LADDER: Sequence[tuple[tuple[str, ...], tuple[str, ...], int]] = (
    (("shortlist", "简历推荐", "longlist"), (), 10),
    (("1st", "客户1面"), (), 25),
    (("2nd", "客户2面"), (), 30),
    (("3rd", "客户3面"), (), 40),
    (("final", "终面"), (), 50),
    (("offer",), ("签署",), 80),
    (("onboard", "入职"), (), 100),
    (("new", "加入项目"), (), 5),
)
FORECAST_STAGE_DEFAULT = 10

# Pipeline health ladder: like the forecast ladder with broader Chinese
# keywords; an empty stage scores 5.
PIPELINE_STAGE_LADDER: Sequence[tuple[tuple[str, ...], tuple[str, ...], int]] = (
    (("shortlist", "简历", "longlist"), (), 10),
    (("1st", "客户1面"), (), 25),
    (("2nd", "客户2面"), (), 30),
    (("3rd", "客户3面"), (), 40),
    (("final", "终面"), (), 50),
    (("offer",), ("签署",), 80),
    (("onboard", "入职"), (), 100),
    (("new", "加入"), (), 5),
)
PIPELINE_STAGE_DEFAULT = 10
PIPELINE_STAGE_EMPTY = 5

# Stages as the applicant tracking interface names them, with their success in
# percent. The stage's own name decides, else the first name here that holds the
# stage or is held by it, else 10.
API_STAGES = (
    ("apply", 5),
    ("longlist", 10),
    ("Submitted", 10),
    ("简历推荐", 10),
    ("cvsent", 15),
    ("clientinterview", 30),
    ("Internal Interview", 25),
    ("面试", 30),
    ("Client Interview", 40),
    ("Final Interview", 50),
    ("offersign", 70),
    ("Offer", 70),
    ("Negotiation", 60),
    ("pendingboard", 80),
    ("待入职", 80),
    ("onboard", 100),
    ("入职", 100),
)
API_STAGE_DEFAULT = 10

# Stages in uploaded forecast files, read in the same way.
FILE_STAGES = (
    ("简历推荐", 10),
    ("推荐简历", 10),
    ("客户一面", 25),
    ("客户1面", 25),
    ("客户二面", 35),
    ("客户2面", 35),
    ("客户三面", 40),
    ("客户3面", 40),
    ("终面", 50),
    ("客户终面", 50),
    ("offer谈判", 80),
    ("offer", 80),
    ("待发offer", 85),
    ("已发offer", 90),
    ("入职", 100),
    ("已入职", 100),
)

# Stage keywords counted (case-sensitive, non-exclusive) in pipeline health.
PIPELINE_STAGE_COUNTS = (
    ("stage_shortlist", "Shortlist"),
    ("stage_1st", "1st"),
    ("stage_2nd", "2nd"),
    ("stage_3rd", "3rd"),
    ("stage_final", "Final"),
    ("stage_offer", "Offer"),
    ("stage_onboard", "Onboard"),
)


def named_stage_rate(stage: str | Column, stages: Sequence[tuple[str, int]], default: int = API_STAGE_DEFAULT) -> Column:
    """Percent of the entry that equals the stage, else of the first that holds it or is held by it, else ``default``."""
    name = F.coalesce(strip(stage), F.lit(""))
    exact = F.coalesce(*[F.when(name == key, value) for key, value in stages])
    part = F.coalesce(*[F.when(name.contains(key) | F.lit(key).contains(name), value) for key, value in stages])
    return F.when(name == "", default).otherwise(F.coalesce(exact, part, F.lit(default)))


def api_stage_rate(stage: str | Column) -> Column:
    """Success in percent of a stage named by the applicant tracking interface."""
    return named_stage_rate(stage, API_STAGES)


def file_stage_rate(stage: str | Column) -> Column:
    """Success in percent of a stage as uploaded forecast files name it."""
    return named_stage_rate(stage, FILE_STAGES)


def _contains_any(c: Column, words: Sequence[str]) -> Column:
    cond = F.lit(False)
    for w in words:
        cond = cond | c.contains(w)
    return cond


def ladder(c: Column, rules, default: int) -> Column:
    out = F.lit(default)
    expr = None
    for words, not_words, value in rules:
        cond = _contains_any(c, words)
        if not_words:
            cond = cond & ~_contains_any(c, not_words)
        expr = F.when(cond, F.lit(value)) if expr is None else expr.when(cond, F.lit(value))
    return expr.otherwise(out) if expr is not None else out


def forecast_stage_rate(stage: str | Column) -> Column:
    """Success probability of a forecast stage; null or empty stages get 10."""
    s = F.lower(F.coalesce(col(stage), F.lit("")))
    return ladder(s, FORECAST_STAGE_LADDER, FORECAST_STAGE_DEFAULT).cast("int")


def pipeline_stage_rate(stage: str | Column) -> Column:
    """Success probability used by pipeline health; empty stages get 5."""
    s = F.lower(F.coalesce(strip(col(stage)), F.lit("")))
    return F.when(s == "", F.lit(PIPELINE_STAGE_EMPTY)).otherwise(
        ladder(s, PIPELINE_STAGE_LADDER, PIPELINE_STAGE_DEFAULT)
    ).cast("int")


# --- Cost types -------------------------------------------------------------

# Keywords tested, in this order, against the lower-cased cost category.
SALARY_WORDS = ("工资", "社保", "公积金", "奖金", "提成", "补贴", "津贴", "薪酬",
                "salary", "social", "housing", "bonus")
REIMBURSEMENT_WORDS = ("差旅", "招待", "餐饮", "交通", "滴滴", "打车", "加油", "停车", "过路费",
                       "渠道", "广告", "推广", "reimburse", "travel", "entertainment", "transport")
FIXED_WORDS = ("租金", "物业", "房租", "行政", "办公", "软件", "系统", "订阅", "认证", "财务费",
               "年会", "体检", "招聘", "通讯", "电脑", "网络", "fixed", "rent", "admin", "software")


def cost_type(category: str | Column) -> Column:
    """``salary``, ``reimbursement`` or ``fixed`` from the category text."""
    c = F.lower(F.coalesce(col(category), F.lit("")))
    return (
        F.when(_contains_any(c, SALARY_WORDS), F.lit("salary"))
        .when(_contains_any(c, REIMBURSEMENT_WORDS), F.lit("reimbursement"))
        .when(_contains_any(c, FIXED_WORDS), F.lit("fixed"))
        .otherwise(F.lit("fixed"))
    )


# --- Team categories ---------------------------------------------------------

# What a team's name says about its business; firms with other team names pass their own patterns.
TEAM_CATEGORIES = {"R&D": r"r&d|\bresearch\b|研发|研究", "Commercial": r"\b(commercial|sales|marketing)\b|销售|市场"}


def team_category(team_name: str | Column, patterns: dict[str, str] = TEAM_CATEGORIES) -> Column:
    """The first category whose pattern occurs in the lower-cased team name, else ``Other``."""
    name = F.lower(col(team_name))
    return F.coalesce(*[F.when(name.rlike(pattern), F.lit(category)) for category, pattern in patterns.items()], F.lit("Other"))


# --- Org chart node categories -----------------------------------------------

# Template words drawn by mind-map tools rather than by people.
NODE_TEMPLATE_WORDS = ("subtopic", "topic", "children", "root", "mindmap", "untitled")
# Words that mark an organisational unit.
NODE_DEPARTMENT_WORDS = ("部", "组", "中心", "委员会", "事业部", "研究院", "实验室", "科室", "办公室")
# English job-title words.
NODE_TITLE_WORDS = ("manager", "director", "head", "lead", "specialist", "president")


def node_category_head(t: Column) -> Column:
    """The first six node rules; null when none applies."""
    low = F.lower(t)
    n = F.length(t)
    template = F.lit(False)
    for w in NODE_TEMPLATE_WORDS:
        template = template | (low == w)
    return (
        F.when(n < 2, F.lit("empty"))
        .when(template, F.lit("template"))
        .when(t.rlike(r"(?U)^[\d\s\W]+$"), F.lit("symbols"))
        .when(t.rlike(r"^[A-Z]{2,6}$"), F.lit("abbreviation"))
        .when(_contains_any(t, NODE_DEPARTMENT_WORDS) & (n < 20), F.lit("department"))
        .when(n > 40, F.lit("descriptive"))
    )


def node_category_tail(t: Column) -> Column:
    """The remaining node rules, for nodes the first six leave unclassified."""
    low = F.lower(t)
    non_ascii = F.length(F.regexp_replace(t, r"[\x00-\x7F]", ""))
    words = F.size(F.split(strip(t), r"\s+"))
    return (
        F.when(
            t.rlike(r"^[A-Za-z\s]+$") & (F.length(t) > 10) & _contains_any(low, NODE_TITLE_WORDS),
            F.lit("english_title"),
        )
        .when(t.rlike(r"\d+\s*[+\-]?\s*(员工|人|团队)"), F.lit("team_size"))
        .when(non_ascii > 0, F.when(non_ascii <= 8, F.lit("person_mixed")).otherwise(F.lit("job_description")))
        .when(t.rlike(r"[A-Za-z]{2}"),
              F.when((words >= 1) & (words <= 4), F.lit("person_english")).otherwise(F.lit("english_description")))
        .otherwise(F.lit("other"))
    )


def node_category(text: str | Column) -> Column:
    """One of thirteen node categories from the trimmed node text."""
    t = F.coalesce(strip(col(text)), F.lit(""))
    return F.coalesce(node_category_head(t), node_category_tail(t))
