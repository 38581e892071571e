"""Position lifecycle, marginal contribution, velocity and cost assumptions.

A position is a deal with its milestones. Its direct cost follows the
automatic rule (30% of the fee once cash came in, else recruiter time), and
its marginal contribution is collected cash less direct cost. Grouped
contribution, recruiter velocity and the cycle-margin regression are single
aggregations over the per-position table.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from placeflow.functions.columns import conform, half_even, in_range, is_active_status, lit_date, month_label, pct
from placeflow.plans.deals import deal_frame, offer_fee, latest_row_per_job
from placeflow.plans.forecasts import recruiter_salary, salary_rule_cost
from placeflow.settings import DEFAULT
from placeflow.sources.tables import Tables, job

LIFECYCLE_COLUMNS = ("deal_id bigint, created_date date, cycle_days int, to_offer_days int, to_payment_days int, "
                     "current_stage string")
MC_COLUMNS = ("deal_id bigint, user_id bigint, client_id bigint, collected decimal(38,2), direct_cost double, "
              "mc double, mc_per_day double, is_profitable boolean")


def positions(t: Tables, as_of: dt.date = DEFAULT.as_of) -> DataFrame:
    """Deals with lifecycle and contribution columns, one row per deal."""
    return t.derived(("positions", as_of), lambda: _build_positions(t, as_of))


def _build_positions(t: Tables, as_of: dt.date) -> DataFrame:
    d = deal_frame(t)
    created = F.coalesce(F.col("job_created"), F.col("deal_date"))
    closed = (F.col("fee_amount") > 0) & F.col("deal_date").isNotNull()
    cycle = (F.when(created.isNull(), F.lit(0))
             .when(closed, F.datediff("deal_date", created))
             .otherwise(F.datediff(lit_date(as_of), created)))
    p = d.select(
        "*", created.alias("created_date"), cycle.alias("cycle_days"),
        F.datediff("deal_date", created).alias("to_offer_days"),
        F.datediff("payment_date", "onboard_date").alias("to_payment_days"),
        F.when(F.col("payment_date").isNotNull(), "payment").when(F.col("onboard_date").isNotNull(), "onboard")
        .when(F.col("deal_date").isNotNull(), "offer").otherwise("created").alias("current_stage"),
    )
    p = p.join(recruiter_salary(t), F.col("user_id") == F.col("r_user_id"), "left")
    salary = F.when(F.col("r_user_id").isNull(), F.lit(DEFAULT.missing_recruiter_salary)).otherwise(F.col("r_salary"))
    days = F.when(F.col("cycle_days") > 0, F.col("cycle_days")).otherwise(F.lit(30))
    time_cost = salary_rule_cost(salary, days)
    fee_cost = F.col("fee_amount").cast("double") * DEFAULT.fee_cost_share
    direct = F.when(F.col("collected") > 0, fee_cost).otherwise(time_cost)
    p = p.withColumn("time_cost", time_cost).withColumn("direct_cost", direct)
    p = p.withColumn("mc", F.col("collected").cast("double") - F.col("direct_cost"))
    p = p.withColumn("mc_per_day", F.when(F.col("cycle_days") > 0, F.col("mc") / F.col("cycle_days"))
                     .otherwise(F.lit(0.0)))
    return p.withColumn("is_profitable", F.col("mc") > 0)


def position_lifecycle(t: Tables, as_of: dt.date = DEFAULT.as_of) -> DataFrame:
    """Per position: cycle days, days to offer, onboarding to payment and the furthest milestone."""
    return conform(positions(t, as_of), LIFECYCLE_COLUMNS)


def position_mc(t: Tables, as_of: dt.date = DEFAULT.as_of) -> DataFrame:
    """Per position: direct cost by the automatic rule and contribution in total and per day."""
    return conform(positions(t, as_of), MC_COLUMNS)


def mc_summary(t: Tables, as_of: dt.date = DEFAULT.as_of) -> DataFrame:
    """One row: contribution totals, success rate, profitable share and mean contribution per day."""
    p = positions(t, as_of)
    a = p.agg(
        F.count(F.lit(1)).alias("positions"),
        F.count_if(F.col("fee_amount") > 0).alias("successful"),
        F.coalesce(F.sum("collected"), F.lit(0)).alias("total_collected"),
        F.coalesce(F.sum("direct_cost"), F.lit(0.0)).alias("total_direct_cost"),
        F.coalesce(F.sum("mc"), F.lit(0.0)).alias("total_mc"),
        F.count_if(F.col("mc") > 0).alias("profitable"),
        F.coalesce(F.avg(F.when(F.col("cycle_days") > 0, F.col("mc_per_day"))), F.lit(0.0)).alias("avg_mc_per_day"),
    )
    out = a.select("positions", "successful", pct("successful", "positions").alias("success_rate"),
                   "total_collected", "total_direct_cost", "total_mc",
                   pct("profitable", "positions").alias("profitable_share"), "avg_mc_per_day")
    return conform(out, "positions bigint, successful bigint, success_rate double, total_collected decimal(38,2), "
                        "total_direct_cost double, total_mc double, profitable_share double, avg_mc_per_day double")


def mc_by_group(t: Tables, as_of: dt.date = DEFAULT.as_of) -> DataFrame:
    """Contribution by recruiter, stage and client, with contribution per day as a ratio of sums."""
    p = positions(t, as_of)
    dims = F.array(
        F.struct(F.lit("consultant").alias("dimension"), F.col("user_id").cast("string").alias("value")),
        F.struct(F.lit("stage").alias("dimension"), F.col("current_stage").alias("value")),
        F.struct(F.lit("client").alias("dimension"), F.col("client_id").cast("string").alias("value")),
    )
    st = p.select("collected", "direct_cost", "mc", "cycle_days", F.explode(dims).alias("d")).select(
        "collected", "direct_cost", "mc", "cycle_days", "d.dimension",
        F.coalesce(F.col("d.value"), F.lit("unknown")).alias("value"))
    out = st.groupBy("dimension", "value").agg(
        F.count(F.lit(1)).alias("positions"), F.sum("collected").alias("total_collected"),
        F.sum("direct_cost").alias("total_direct_cost"), F.sum("mc").alias("total_mc"),
        F.sum("cycle_days").alias("total_days"))
    out = out.withColumn("mc_per_day", F.when(F.col("total_days") > 0, F.col("total_mc") / F.col("total_days"))
                         .otherwise(F.lit(0.0)))
    return conform(out, "dimension string, value string, positions bigint, total_collected decimal(38,2), "
                        "total_direct_cost double, total_mc double, total_days bigint, mc_per_day double")


def historical_payment_cycle(t: Tables, as_of: dt.date = DEFAULT.as_of) -> DataFrame:
    """One row: typical onboarding-to-payment days (truncated mean, 60 by default) and the offer offset."""
    p = positions(t, as_of).filter(F.col("to_payment_days") > 0)
    a = p.agg(F.count(F.lit(1)).alias("samples"), F.avg("to_payment_days").alias("m"))
    cycle = F.when(F.col("samples") == 0, F.lit(DEFAULT.default_terms_days)).otherwise(
        F.floor(F.col("m")).cast("int"))
    out = a.select("samples", cycle.alias("cycle_days")).withColumn("expected_offset_days", F.col("cycle_days") + 30)
    return conform(out, "samples bigint, cycle_days int, expected_offset_days int")


def payment_cycle(t: Tables, as_of: dt.date = DEFAULT.as_of) -> dict:
    """``{"samples", "cycle_days", "expected_offset_days"}`` of the firm, computed once per run."""
    return t.scalar(("payment_cycle", as_of), lambda: historical_payment_cycle(t, as_of))


def consultant_velocity(t: Tables, as_of: dt.date = DEFAULT.as_of, capacity: int = 8, months: int = 3) -> DataFrame:
    """Per recruiter: open positions, mean cycles, monthly rates and a velocity score."""
    return t.derived(("velocity", as_of, capacity, months), lambda: _velocity(t, as_of, capacity, months))


def _velocity(t: Tables, as_of: dt.date, capacity: int, months: int) -> DataFrame:
    p = positions(t, as_of).filter(F.col("user_id").isNotNull())
    is_deal = F.col("fee_amount") > 0
    a = p.groupBy("user_id").agg(
        F.count(F.lit(1)).alias("positions"),
        F.count_if(F.col("deal_date").isNotNull()).alias("offers"),
        F.count_if(is_deal).alias("deals"),
        F.count_if(F.col("payment_date").isNull()).alias("active"),
        F.coalesce(F.avg(F.when(F.col("to_offer_days") != 0, F.col("to_offer_days"))), F.lit(0.0))
        .alias("avg_offer_cycle"),
        F.coalesce(F.avg(F.when(is_deal & (F.col("to_payment_days") != 0), F.col("to_payment_days"))), F.lit(0.0))
        .alias("avg_payment_cycle"),
        F.coalesce(F.sum(F.when(is_deal, F.col("collected"))), F.lit(0)).cast("double").alias("deal_collected"),
        F.coalesce(F.sum(F.when(is_deal, F.col("mc"))), F.lit(0.0)).alias("deal_mc"),
    )
    use = F.col("active") / capacity * 100
    cycle_score = F.when(F.col("avg_offer_cycle") == 0, F.lit(50.0)).otherwise(
        F.greatest(F.lit(0.0), 100 - F.col("avg_offer_cycle")))
    out = a.select(
        "*", (F.col("deals") / months).alias("deals_per_month"),
        (F.col("deal_collected") / months).alias("revenue_per_month"), (F.col("deal_mc") / months).alias("mc_per_month"),
        use.alias("use"), cycle_score.alias("cycle_score"))
    out = out.withColumn("velocity_score", 0.4 * F.col("cycle_score")
                         + 0.4 * F.least(F.lit(100.0), 20 * F.col("deals_per_month"))
                         + 0.2 * F.least(F.lit(100.0), 1.25 * F.col("use")))
    return out


VELOCITY_COLUMNS = ("user_id bigint, positions bigint, offers bigint, deals bigint, active bigint, "
                    "avg_offer_cycle double, avg_payment_cycle double, deals_per_month double, "
                    "revenue_per_month double, mc_per_month double, velocity_score double")


def consultant_velocity_report(t: Tables) -> DataFrame:
    """Per recruiter speed: active positions, mean cycles, monthly rates and a velocity score."""
    return conform(consultant_velocity(t), VELOCITY_COLUMNS)


def velocity_health(t: Tables, as_of: dt.date = DEFAULT.as_of,
                    opening_balance: float = DEFAULT.opening_balance) -> DataFrame:
    """One row: firm mean cycles, stage counts, the three busiest recruiters above 90% use and a health score.

    Health = 0.3 x cycle score + 0.3 x (100 - |80 - mean use|) + 0.4 x min(100, runway days / 3),
    banded ``healthy`` at 70 and ``watch`` at 50; runway is the opening balance over the monthly cost
    estimate, in days.
    """
    from placeflow.plans.costs import monthly_cost
    p = positions(t, as_of)
    firm = p.agg(
        F.coalesce(F.avg(F.when(F.col("to_offer_days") != 0, F.col("to_offer_days"))), F.lit(0.0))
        .alias("avg_offer_cycle"),
        F.coalesce(F.avg(F.when((F.col("fee_amount") > 0) & (F.col("to_payment_days") != 0),
                                F.col("to_payment_days"))), F.lit(0.0)).alias("avg_payment_cycle"),
        *[F.count_if(F.col("current_stage") == s).alias(f"stage_{s}") for s in ("created", "offer", "onboard",
                                                                                "payment")])
    v = consultant_velocity(t, as_of)
    # Top three by use: a bounded top-k (partial per partition, then merged), not a full sort.
    busy = v.filter(F.col("use") > 90).select((-F.col("use")).alias("neg_use"), "user_id").orderBy(
        "neg_use", "user_id").limit(3).agg(
        F.array_sort(F.collect_list(F.struct("neg_use", "user_id"))).alias("_top"))
    mean_use = v.agg(F.coalesce(F.avg("use"), F.lit(0.0)).alias("avg_use"))
    j = firm.crossJoin(busy).crossJoin(mean_use).withColumn("monthly_cost", F.lit(monthly_cost(t, as_of)))
    runway = F.lit(opening_balance) / F.col("monthly_cost") * 30
    cycle_score = F.when(F.col("avg_offer_cycle") == 0, F.lit(50.0)).otherwise(
        F.greatest(F.lit(0.0), 100 - F.col("avg_offer_cycle")))
    health = (0.3 * cycle_score + 0.3 * (100 - F.abs(80 - F.col("avg_use")))
              + 0.4 * F.least(F.lit(100.0), F.greatest(runway, F.lit(0.0)) / 3))
    out = j.select(
        "avg_offer_cycle", "avg_payment_cycle", "stage_created", "stage_offer", "stage_onboard", "stage_payment",
        "avg_use", F.transform("_top", lambda x: x["user_id"]).alias("bottleneck_user_ids"),
        runway.alias("runway_days"), health.alias("health_score"))
    out = out.withColumn("health_band", F.when(F.col("health_score") >= 70, "healthy")
                         .when(F.col("health_score") >= 50, "watch").otherwise("critical"))
    return conform(out, "avg_offer_cycle double, avg_payment_cycle double, stage_created bigint, stage_offer bigint, "
                        "stage_onboard bigint, stage_payment bigint, avg_use double, "
                        "bottleneck_user_ids array<bigint>, runway_days double, health_score double, "
                        "health_band string")


def cycle_margin_regression(t: Tables, as_of: dt.date = DEFAULT.as_of, min_rows: int = 5) -> DataFrame:
    """Margin regressed on offer-to-payment days for paid positions, under two cost models."""
    p = positions(t, as_of).filter(
        (F.col("collected") > 0) & F.col("deal_date").isNotNull() & F.col("payment_date").isNotNull())
    coll = F.col("collected").cast("double")
    base = p.select(F.datediff("payment_date", "deal_date").cast("double").alias("x"),
                    ((coll - F.col("time_cost")) / coll).alias("y_time"),
                    ((coll - F.col("fee_amount").cast("double") * DEFAULT.fee_cost_share) / coll).alias("y_flat"))
    st = base.select("x", F.explode(F.array(
        F.struct(F.lit("time_cost").alias("model"), F.col("y_time").alias("y")),
        F.struct(F.lit("flat_rate").alias("model"), F.col("y_flat").alias("y")))).alias("m")).select(
        "x", "m.model", "m.y")
    a = st.groupBy("model").agg(
        F.count(F.lit(1)).alias("n"), F.var_pop("x").alias("vx"), F.var_pop("y").alias("vy"),
        F.covar_pop("x", "y").alias("cxy"), F.avg("x").alias("mean_days"), F.median("x").alias("median_days"),
        F.avg("y").alias("mean_margin"))
    slope = F.when(F.col("vx") > 0, F.col("cxy") / F.col("vx"))
    r = F.when((F.col("vx") > 0) & (F.col("vy") > 0), F.col("cxy") / F.sqrt(F.col("vx") * F.col("vy")))
    out = a.filter(F.col("n") >= min_rows).select(
        "model", "n", r.alias("pearson_r"), slope.alias("slope"),
        (F.col("mean_margin") - slope * F.col("mean_days")).alias("intercept"),
        F.when(F.col("vy") > 0, F.greatest(F.lit(0.0), F.coalesce(r * r, F.lit(0.0)))).otherwise(F.lit(0.0))
        .alias("r_squared"),
        "mean_days", "median_days", "mean_margin")
    out = out.withColumn("break_even_days", F.when(F.abs(F.col("slope")) >= 1e-10,
                                                   -F.col("intercept") / F.col("slope")))
    return conform(out, "model string, n bigint, pearson_r double, slope double, intercept double, "
                        "r_squared double, break_even_days double, mean_days double, median_days double, "
                        "mean_margin double")


def consultant_active_months(t: Tables, period_start: dt.date = DEFAULT.start,
                             period_end: dt.date = DEFAULT.end) -> DataFrame:
    """Months worked per recruiter in the period: 1 per month above 15 worked days, else 0.5."""
    return conform(active_months(t.recruiters, period_start, period_end), "user_id bigint, active_months double")


def active_months(recruiters: DataFrame, period_start: dt.date, period_end: dt.date) -> DataFrame:
    ps, pe = lit_date(period_start), lit_date(period_end)
    s = F.greatest(F.coalesce(F.col("join_date"), ps), ps)
    e = F.least(F.coalesce(F.col("leave_date"), pe), pe)
    r = recruiters.withColumn("_s", s).withColumn("_e", e)
    months = F.sequence(F.trunc("_s", "month"), F.trunc("_e", "month"), F.expr("INTERVAL 1 MONTH"))

    def add(acc, m):
        days = F.datediff(F.least(F.last_day(m), F.col("_e")), F.greatest(m, F.col("_s"))) + 1
        return acc + F.when(days > 15, F.lit(1.0)).otherwise(F.lit(0.5))

    total = F.when(F.col("_s") > F.col("_e"), F.lit(0.0)).otherwise(F.aggregate(months, F.lit(0.0), add))
    return r.withColumn("active_months", total).drop("_s", "_e")


def period_assumed_cost(t: Tables, period_start: dt.date = DEFAULT.start, period_end: dt.date = DEFAULT.end,
                        multiplier: float = DEFAULT.cost_multiplier) -> DataFrame:
    """Assumed recruiter cost for the period: salary x multiplier x months worked.

    Months worked come from join and leave dates. For people without a leave
    date the months are bounded by the months in which payroll lines name
    them; an inactive person without a leave date or payroll costs nothing.
    """
    from placeflow.plans.costs import cost_ledger
    from placeflow.plans.people import consultant_name_resolution
    am = active_months(t.recruiters, period_start, period_end)
    names = consultant_name_resolution(t).filter(F.col("user_id").isNotNull()).select(
        F.col("name").alias("n_name"), F.col("user_id").alias("n_user_id"))
    pay = cost_ledger(t).filter((F.col("cost_type") == "salary") & in_range("booked_on", period_start, period_end))
    pay_months = pay.join(names, F.col("consultant") == F.col("n_name")).groupBy("n_user_id").agg(
        F.count_distinct(month_label("booked_on")).alias("payroll_months"))
    j = am.join(pay_months, F.col("user_id") == F.col("n_user_id"), "left").fillna(0, ["payroll_months"])
    active = is_active_status()
    months = (F.when(F.col("leave_date").isNotNull(), F.col("active_months"))
              .when(F.col("payroll_months") > 0, F.least(F.col("active_months"), F.col("payroll_months").cast("double")))
              .when(active, F.col("active_months"))
              .otherwise(F.lit(0.0)))
    salary = F.coalesce(F.col("base_salary").cast("double"), F.lit(DEFAULT.default_salary))
    out = j.select("user_id", salary.alias("monthly_salary"), "active_months", "payroll_months",
                   months.alias("months"), (salary * multiplier * months).alias("assumed_cost"))
    return conform(out, "user_id bigint, monthly_salary double, active_months double, payroll_months bigint, "
                        "months double, assumed_cost double")


POSITION_SYNC_COLUMNS = ("offer_id bigint, job_id bigint, user_id bigint, offer_date date, "
                         "annual_salary decimal(18,2), fee_amount decimal(38,2), payment_status string, "
                         "actual_payment decimal(38,2), payment_date date")


def payment_status(received: str, invoiced: str) -> F.Column:
    """``paid`` from 99% of the invoiced amount on, ``part_paid`` below, ``unpaid`` without receipts."""
    return (F.when((F.col(received) > 0) & (F.col(received) >= F.col(invoiced) * F.lit(0.99)), "paid")
            .when(F.col(received) > 0, "part_paid").otherwise("unpaid"))


def offer_position_sync(t: Tables, start: dt.date = DEFAULT.start, end: dt.date = DEFAULT.end) -> DataFrame:
    """Active offers of the period as positions with fee, payment status and this year's cash."""
    year = end.year
    offers = t.activities_of("offersign").withColumn("offer_date", F.to_date("event_time")).filter(
        in_range("offer_date", start, end))
    subs = t.submissions.select(F.col("submission_id").alias("s_id"), F.col("job_id").alias("job_id"))
    o = offers.drop("job_id").join(subs, F.col("submission_id") == F.col("s_id"), "left").withColumnRenamed(
        "activity_id", "offer_id")
    inv = t.invoices.filter(F.col("job_id").isNotNull()).groupBy(F.col("job_id").alias("i_job_id")).agg(
        F.sum(F.coalesce(F.col("invoice_amount"), F.lit(0))).alias("invoiced"),
        F.sum(F.coalesce(F.col("payment_received"), F.lit(0))).alias("received"),
        F.sum(F.when(F.year("payment_received_date") == year, F.coalesce(F.col("payment_received"), F.lit(0)))
              .otherwise(F.lit(0))).alias("received_year"),
        F.max("payment_received_date").alias("payment_date"))
    latest = latest_row_per_job(o.select("offer_id", "offer_date", "job_id"), "offer_id", "offer_date")
    j = (o.join(inv, F.col("job_id") == F.col("i_job_id"), "left")
         .join(latest.select(F.col("latest_offer_id")), F.col("offer_id") == F.col("latest_offer_id"), "left"))
    out = j.select(
        "offer_id", "job_id", "user_id", "offer_date", "annual_salary", offer_fee().alias("fee_amount"),
        payment_status("received", "invoiced").alias("payment_status"),
        F.when(F.col("latest_offer_id").isNotNull(), F.coalesce(F.col("received_year"), F.lit(0))).otherwise(F.lit(0))
        .alias("actual_payment"),
        "payment_date")
    return conform(out, POSITION_SYNC_COLUMNS)


def offer_position_sync_store(t: Tables, store: str, start: dt.date = DEFAULT.start,
                              end: dt.date = DEFAULT.end) -> DataFrame:
    """Write the synced positions to ``store`` (replacing the previous run) and read them back."""
    offer_position_sync(t, start, end).write.mode("overwrite").parquet(store)
    return t.spark.read.parquet(store)


def offer_position_sync_job(spark, path: str) -> DataFrame:
    """Sync the period's offers into the positions table under the shared folder and return it."""
    from placeflow.session import store_dir
    return offer_position_sync_store(Tables.at(spark, path), store_dir(spark, "positions", path))


offer_position_sync_job.report = offer_position_sync
position_lifecycle_job = job(position_lifecycle)
position_mc_job = job(position_mc)
mc_summary_job = job(mc_summary)
mc_by_group_job = job(mc_by_group)
historical_payment_cycle_job = job(historical_payment_cycle)
consultant_velocity_job = job(consultant_velocity_report)
velocity_health_job = job(velocity_health)
cycle_margin_regression_job = job(cycle_margin_regression)
consultant_active_months_job = job(consultant_active_months)
period_assumed_cost_job = job(period_assumed_cost)
