"""Workforce analytics: pay-period contracts and worked days, absence
(Bradford factor, leave by month), joiners and leavers, attrition,
department snapshot, document expiry alerts and management chains.

Day-level work (working days, leave days) explodes each contract or leave
into its own days inside the row, then aggregates; nothing is collected.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.periods import as_date, as_timestamp, is_weekday
from ..functions.reuse import cut


def headcount_on(day: F.Column) -> F.Column:
    """Employee counted on ``day``: joined by then and not yet resigned."""
    return (F.col("joining_date") <= day) & (F.col("resign_date").isNull() | (F.col("resign_date") > day))


def active_contracts(employees, date_from, date_to) -> DataFrame:
    """Employees whose open contract overlaps the pay period, with the
    payslip range clipped to the contract. The period's ends are dates, or
    columns of ``employees`` when it holds a row for each of several periods."""
    e = employees.filter((F.col("contract_state") == "open") & F.col("contract_id").isNotNull() &
                         (F.col("contract_start") <= as_date(date_to)) &
                         (F.col("contract_end").isNull() | (F.col("contract_end") >= as_date(date_from))))
    return e.select(F.col("id").alias("employee_id"), "contract_id", "company_id", "wage",
                    F.greatest(as_date(date_from), F.col("contract_start")).alias("slip_from"),
                    F.least(as_date(date_to), F.coalesce("contract_end", as_date(date_to))).alias("slip_to"))


def leave_day_value() -> F.Column:
    """What one covered day of a leave counts: its fraction when the leave
    is shorter than a day, else 1."""
    return F.when(F.col("number_of_days") < 1, F.col("number_of_days")).otherwise(F.lit(1))


def leave_days(leaves: DataFrame, states=("validate",)) -> DataFrame:
    """One row per (leave, covered calendar date) on Monday to Friday; a leave
    that ends before it starts covers none."""
    lv = leaves.filter(F.col("state").isin(*states) & (F.to_date("date_from") <= F.to_date("date_to")))
    days = lv.select("id", "employee_id", "leave_type", leave_day_value().alias("value"),
                     F.explode(F.sequence(F.to_date("date_from"), F.to_date("date_to"))).alias("day"))
    return days.filter(is_weekday(F.col("day")))


def slip_days(slips, leaves, hours_per_day: int = 8) -> DataFrame:
    """``WORK100`` days and hours of each payslip (slip_id, employee_id,
    date_from, date_to; any number of periods) net of validated leave, and
    leave days and hours per leave type. Overlapping leave on one day counts
    once, capped at one day."""
    slips = slips.select("slip_id", "employee_id", "date_from", "date_to")
    work = slips.select("slip_id", F.explode(F.sequence("date_from", "date_to")).alias("day")).filter(is_weekday(F.col("day")))
    ld = leave_days(leaves).join(slips, "employee_id").filter(F.col("day").between(F.col("date_from"), F.col("date_to")))
    per_type_day = ld.groupBy("slip_id", "leave_type", "day").agg(F.least(F.lit(1), F.sum("value")).alias("v"))
    per_day = ld.groupBy("slip_id", "day").agg(F.least(F.lit(1), F.sum("value")).alias("v"))
    wd = work.groupBy("slip_id").agg(F.count(F.lit(1)).alias("n"))
    lv = per_day.groupBy("slip_id").agg(F.sum("v").alias("leave"))
    w100 = wd.join(lv, "slip_id", "left").select(
        "slip_id", F.lit("WORK100").alias("code"), (F.col("n") - F.coalesce("leave", F.lit(0))).alias("days"))
    types = per_type_day.groupBy("slip_id", F.col("leave_type").alias("code")).agg(F.sum("v").alias("days"))
    out = w100.unionByName(types)
    d = F.col("days").cast("decimal(18,4)")
    return out.select("slip_id", "code", d.alias("days"), (d * F.lit(hours_per_day)).cast("decimal(18,4)").alias("hours"))


def worked_days(employees, leaves, date_from, date_to, hours_per_day: int = 8) -> DataFrame:
    """The ``slip_days`` of every employee with a contract in one pay period."""
    slips = active_contracts(employees, date_from, date_to).select(
        F.col("employee_id").alias("slip_id"), "employee_id", F.col("slip_from").alias("date_from"), F.col("slip_to").alias("date_to"))
    return slip_days(slips, leaves, hours_per_day).withColumnRenamed("slip_id", "employee_id")


def bradford_factor(employees, leaves, as_of) -> DataFrame:
    """Spells squared times days over validated leave that has ended by
    ``as_of``; every employee appears, the factor null without leave."""
    lv = leaves.filter((F.col("state") == "validate") & (F.col("date_to") <= as_timestamp(as_of)))
    agg = lv.groupBy("employee_id").agg(F.count(F.lit(1)).alias("spells"), F.sum("number_of_days").alias("days"))
    j = employees.select(F.col("id").alias("employee_id")).join(agg, "employee_id", "left")
    spells = F.coalesce("spells", F.lit(0)).cast("bigint")
    days = F.col("days").cast("decimal(18,4)")
    return j.select("employee_id", spells.alias("spells"), days.alias("days"),
                    (spells * spells * days).cast("decimal(18,4)").alias("factor"))


def _months(as_of, count: int) -> F.Column:
    last = F.trunc(as_date(as_of), "month")
    return F.sequence(F.add_months(last, -(count - 1)), last, F.expr("interval 1 month"))


def leave_by_month(employees, leaves, as_of, months: int = 6) -> DataFrame:
    """Validated leave working days per department for the months up to
    ``as_of``, cut at month boundaries; every department and month appears."""
    first = F.add_months(F.trunc(as_date(as_of), "month"), -(months - 1))
    last = F.last_day(as_date(as_of))
    ld = leave_days(leaves).filter(F.col("day").between(first, last))
    dept = employees.select(F.col("id").alias("employee_id"), "department_name")
    per = (ld.join(dept, "employee_id").groupBy("department_name", F.trunc("day", "month").alias("month"))
           .agg(F.sum("value").alias("days")))
    grid = employees.select("department_name").distinct().select("department_name", F.explode(_months(as_of, months)).alias("month"))
    out = grid.join(per, ["department_name", "month"], "left")
    return out.select("department_name", "month", F.coalesce("days", F.lit(0)).cast("decimal(18,4)").alias("days"))


def join_resign_trend(employees, as_of, months: int = 12) -> DataFrame:
    """Joiners and leavers per calendar month, zero-filled."""
    ev = employees.select(F.trunc("joining_date", "month").alias("m"), F.lit(1).alias("j"), F.lit(0).alias("r")).unionByName(
        employees.filter(F.col("resign_date").isNotNull()).select(
            F.trunc("resign_date", "month").alias("m"), F.lit(0).alias("j"), F.lit(1).alias("r")))
    per = ev.groupBy(F.col("m").alias("month")).agg(F.sum("j").alias("joined"), F.sum("r").alias("resigned"))
    spine = employees.sparkSession.range(1).select(F.explode(_months(as_of, months)).alias("month"))
    out = spine.join(per, "month", "left")
    return out.select("month", F.coalesce("joined", F.lit(0)).cast("bigint").alias("joined"),
                      F.coalesce("resigned", F.lit(0)).cast("bigint").alias("resigned"))


def attrition_rate(employees, as_of, months: int = 12) -> DataFrame:
    """Monthly leavers as a percentage of the mean of opening (day before
    the month) and closing (month end) headcount; 0 when the mean is 0."""
    e = employees.select("joining_date", "resign_date", F.explode(_months(as_of, months)).alias("month"))
    opening_day, closing_day = F.date_sub("month", 1), F.last_day("month")
    agg = e.groupBy("month").agg(
        F.count(F.when(headcount_on(opening_day), 1)).alias("opening"),
        F.count(F.when(headcount_on(closing_day), 1)).alias("closing"),
        F.count(F.when(F.trunc("resign_date", "month") == F.col("month"), 1)).alias("leavers"))
    mean = (F.col("opening") + F.col("closing")) / F.lit(2.0)
    return agg.select("month", "opening", "closing", "leavers",
                      F.when(mean == 0, F.lit(0.0)).otherwise(F.lit(100.0) * F.col("leavers") / mean).alias("rate"))


def whole_years(start: F.Column, end: F.Column) -> F.Column:
    """Completed years from ``start`` to ``end`` (anniversary reached)."""
    before = (F.month(end) < F.month(start)) | ((F.month(end) == F.month(start)) & (F.dayofmonth(end) < F.dayofmonth(start)))
    return F.year(end) - F.year(start) - F.when(before, 1).otherwise(0)


def workforce_snapshot(employees, leaves, as_of) -> DataFrame:
    """Per department at ``as_of``: headcount, average age and tenure, new
    hires (under 90 days) and leave pending, today and this month."""
    a = as_date(as_of)
    emp = employees.filter(headcount_on(a))
    per = emp.groupBy("department_name").agg(
        F.count(F.lit(1)).alias("headcount"), F.avg(whole_years(F.col("birthday"), a)).alias("avg_age_years"),
        F.avg(F.datediff(a, F.col("contract_start"))).alias("avg_tenure_days"),
        F.count(F.when(F.datediff(a, F.col("joining_date")) < 90, 1)).alias("new_hires"))
    m0, m1 = F.trunc(a, "month"), F.last_day(a)
    lv = leaves.join(emp.select(F.col("id").alias("employee_id"), "department_name"), "employee_id")
    d0, d1 = F.to_date("date_from"), F.to_date("date_to")
    validated = F.col("state") == "validate"
    lc = lv.groupBy("department_name").agg(
        F.count(F.when(F.col("state").isin("confirm", "validate1"), 1)).alias("leave_pending"),
        F.count(F.when(validated & (d0 <= a) & (d1 >= a), 1)).alias("on_leave_today"),
        F.count(F.when(validated & (d0 <= m1) & (d1 >= m0), 1)).alias("leave_this_month"))
    out = per.join(lc, "department_name", "left")
    z = lambda c: F.coalesce(F.col(c), F.lit(0)).cast("bigint")
    return out.select("department_name", F.col("headcount").cast("bigint"), F.col("avg_age_years").cast("double"),
                      F.col("avg_tenure_days").cast("double"), F.col("new_hires").cast("bigint"),
                      z("leave_pending").alias("leave_pending"), z("on_leave_today").alias("on_leave_today"),
                      z("leave_this_month").alias("leave_this_month"))


# Identity documents and their alert notice in days.
DOCUMENT_NOTICE = {"id_card": ("id_card_expiry", 14), "passport": ("passport_expiry", 180)}


def expiry_alerts(employees, as_of) -> DataFrame:
    """Documents that need an alert on ``as_of``: tested against the next
    day, alert from ``notice`` days before expiry until expiry."""
    t = F.date_add(as_date(as_of), 1)
    docs = F.array(*[F.struct(F.lit(k).alias("kind"), F.col(c).alias("expiry"), F.lit(n).alias("notice"))
                     for k, (c, n) in DOCUMENT_NOTICE.items()])
    d = employees.select(F.col("id").alias("employee_id"), F.inline(docs)).filter(F.col("expiry").isNotNull())
    d = d.filter((F.date_sub("expiry", F.col("notice")) <= t) & (t <= F.col("expiry")))
    return d.select("employee_id", "kind", "expiry", F.datediff("expiry", t).cast("int").alias("days_left"))


def document_reminders(employees, date_from, date_to, rules) -> DataFrame:
    """Reminders due on each day of a period for expiring documents.

    ``rules`` has (kind, mode, before_days) per kind of document. Modes:
    ``single`` reminds on the day of expiry, ``multi`` also ``before_days``
    earlier, ``everyday`` daily from then on, ``everyday_after`` daily until
    ``before_days`` past expiry, and None once, a week before."""
    def due(mode, before, expiry):
        return {"single": lambda d: d == expiry,
                "multi": lambda d: (d == expiry) | (d == F.date_sub(expiry, before)),
                "everyday": lambda d: d >= F.date_sub(expiry, before),
                "everyday_after": lambda d: d <= F.date_add(expiry, before),
                None: lambda d: d == F.date_sub(expiry, 7)}[mode]

    days = F.sequence(as_date(date_from), as_date(date_to))

    def reminders(kind, mode, before):
        expiry = F.col(DOCUMENT_NOTICE[kind][0])
        return F.transform(F.filter(days, due(mode, before or 0, expiry)),
                           lambda d: F.struct(d.alias("day"), F.lit(kind).alias("kind"), expiry.alias("expiry")))

    r = employees.select(F.col("id").alias("employee_id"), "work_email", F.inline(F.concat(*[reminders(*r) for r in rules])))
    return r.select("day", "employee_id", "kind", "expiry", F.datediff("expiry", "day").cast("int").alias("days_left"), "work_email")


def manager_chain(employees, max_depth: int | None = None) -> DataFrame:
    """Every direct and indirect manager of every employee with the length
    of the shortest path. Breadth-first: each round extends the newest
    pairs by one management edge and keeps pairs not seen before, so a
    cycle ends the walk. Each round's result is checkpointed to the shared
    checkpoint folder (when one is configured) to keep the plan small."""
    ids = employees.select(F.col("id").alias("manager_id"))
    edges = employees.filter(F.col("parent_id").isNotNull()).select(
        F.col("id").alias("employee_id"), F.col("parent_id").alias("manager_id")).join(ids, "manager_id", "left_semi")
    step = edges.select(F.col("employee_id").alias("via"), F.col("manager_id").alias("next_manager"))
    reach = cut(edges.withColumn("depth", F.lit(1)))
    frontier = reach
    depth = 1
    while not frontier.isEmpty() and (max_depth is None or depth < max_depth):
        depth += 1
        nxt = (frontier.join(step, frontier["manager_id"] == step["via"])
               .select("employee_id", F.col("next_manager").alias("manager_id")).distinct()
               .join(reach, ["employee_id", "manager_id"], "left_anti").withColumn("depth", F.lit(depth)))
        frontier = cut(nxt)
        reach = cut(reach.unionByName(frontier))
    return reach.select("employee_id", "manager_id", F.col("depth").cast("int"))


def employee_activity(employees, leaves, as_of, birthday_days: int = 30) -> DataFrame:
    """Per employee at ``as_of``: leave requests (all, pending, validated
    this year with their days), the last validated leave end, and the next
    birthday with the days until it (flagged when within
    ``birthday_days``). A birthday on 29 February falls on 28 February in
    years without that day."""
    a = as_date(as_of)
    lv = leaves.groupBy("employee_id").agg(
        F.count(F.lit(1)).alias("leave_requests"),
        F.count(F.when(F.col("state").isin("confirm", "validate1"), 1)).alias("leave_pending"),
        F.sum(F.when((F.col("state") == "validate") & (F.year("date_from") == F.year(a)), F.col("number_of_days"))).alias("leave_days_this_year"),
        F.max(F.when((F.col("state") == "validate") & (F.to_date("date_to") <= a), F.to_date("date_to"))).alias("last_leave_end"))
    b = F.col("birthday")
    in_year = lambda year: F.add_months(b, (year - F.year(b)) * 12)
    nxt = F.when(in_year(F.year(a)) >= a, in_year(F.year(a))).otherwise(in_year(F.year(a) + 1))
    e = employees.select(F.col("id").alias("employee_id"), "department_name", "active", b, nxt.alias("next_birthday"))
    out = e.join(lv, "employee_id", "left")
    z = lambda c: F.coalesce(F.col(c), F.lit(0))
    days = F.datediff("next_birthday", a)
    return out.select("employee_id", "department_name", "active", z("leave_requests").cast("bigint").alias("leave_requests"),
                      z("leave_pending").cast("bigint").alias("leave_pending"),
                      z("leave_days_this_year").cast("decimal(18,4)").alias("leave_days_this_year"), "last_leave_end",
                      "next_birthday", days.alias("days_to_birthday"),
                      (F.coalesce(days <= birthday_days, F.lit(False))).alias("upcoming_birthday"))


def apply_staff_changes(employees: DataFrame, changes: DataFrame, as_of) -> DataFrame:
    """Dated history rows from resignations and transfers
    (``change_id, employee_id, kind, date, target_company_id``).

    Resignation: leaving date = confirmation date + the contract's notice
    days; the employee is inactive once that date has arrived by ``as_of``.
    Transfer: the open-ended contract ends the day before the transfer and
    a new record opens in the target company on the transfer date."""
    a = as_date(as_of)
    e = employees.select(F.col("id").alias("employee_id"), "company_id", "contract_id", "contract_end", "notice_days", "active")
    c = changes.join(e, "employee_id")
    resign = c.filter(F.col("kind") == "resignation").select(
        "change_id", "employee_id", "kind", F.col("company_id"), F.date_add("date", F.col("notice_days")).alias("effective_date"),
        F.col("contract_end").alias("contract_end"),
        (F.col("active") & (F.date_add("date", F.col("notice_days")) > a)).alias("active_after"),
        F.lit(None).cast("bigint").alias("new_company_id"))
    move = c.filter(F.col("kind") == "transfer")
    transfer = move.select(
        "change_id", "employee_id", "kind", "company_id", F.col("date").alias("effective_date"),
        F.when(F.col("contract_end").isNull() | (F.col("contract_end") >= F.col("date")), F.date_sub("date", 1))
        .otherwise(F.col("contract_end")).alias("contract_end"),
        F.col("active").alias("active_after"), F.col("target_company_id").alias("new_company_id"))
    return resign.unionByName(transfer)


def announcement_audience(announcements: DataFrame, employees: DataFrame, as_of) -> DataFrame:
    """Employees reached by approved announcements that have started and
    not expired at ``as_of``: general ones reach everybody, the others
    their listed employees, departments or job titles. One row per
    announcement, employee and route; ``routes`` counts an employee once
    per route that reaches them."""
    a = as_date(as_of)
    live = announcements.filter((F.col("state") == "approved") & (F.col("date_start") <= a) &
                                (F.col("date_end").isNull() | (F.col("date_end") >= a)))
    e = employees.filter(F.col("active")).select(F.col("id").alias("employee_id"), "department_id", "job_title")
    by_emp = live.select("announcement_id", F.explode("employee_ids").alias("employee_id")).join(e.select("employee_id"), "employee_id")
    by_dep = live.select("announcement_id", F.explode("department_ids").alias("department_id")).join(e, "department_id")
    by_job = live.select("announcement_id", F.explode("job_titles").alias("job_title")).join(e, "job_title")
    # General announcements reach every active employee: the (few) live
    # general announcement ids come as one scalar array, exploded per employee.
    gen_ids = live.filter(F.col("is_general")).agg(F.collect_list("announcement_id")).scalar()
    gen = e.select("employee_id", F.explode(gen_ids).alias("announcement_id"))
    routes = (gen.select("announcement_id", "employee_id", F.lit("general").alias("route"))
              .unionByName(by_emp.select("announcement_id", "employee_id", F.lit("employee").alias("route")))
              .unionByName(by_dep.select("announcement_id", "employee_id", F.lit("department").alias("route")))
              .unionByName(by_job.select("announcement_id", "employee_id", F.lit("job").alias("route"))))
    return routes.distinct()


def appraisal_progress(appraisals: DataFrame, answers: DataFrame) -> DataFrame:
    """Per appraisal: reviewers by role (manager, self, collaborator,
    colleague) and how many surveys were sent and completed."""
    r = appraisals.select("appraisal_id", "employee_id", F.explode("reviewers").alias("rv")).select(
        "appraisal_id", "employee_id", F.col("rv.role").alias("role"), F.col("rv.reviewer_id").alias("reviewer_id"))
    j = r.join(answers, ["appraisal_id", "reviewer_id"], "left")
    return j.groupBy("appraisal_id", "employee_id").agg(
        *[F.count(F.when(F.col("role") == role, 1)).alias(f"{role}_reviewers") for role in ("manager", "self", "collaborator", "colleague")],
        F.count(F.when(F.col("sent"), 1)).alias("surveys_sent"), F.count(F.when(F.col("done"), 1)).alias("surveys_done"))


def active_reminders(rules: DataFrame, employees: DataFrame, as_of) -> DataFrame:
    """Reminders active at ``as_of``: each rule watches a date column of the
    employees (``field``) and is active on that date (``today``), from
    ``days_before`` days before it (``before``) or within its own period
    (``period``, between ``date_from`` and ``date_to`` of the rule), until
    the rule expires. One row per rule and employee reached."""
    a = as_date(as_of)
    fields = [r["field"] for r in rules.select("field").distinct().collect()]
    cols = F.array(*[F.struct(F.lit(f).alias("field"), F.col(f).cast("date").alias("target")) for f in fields])
    e = employees.select(F.col("id").alias("employee_id"), F.inline(cols)).filter(F.col("target").isNotNull())
    live = rules.filter(F.col("expiry_date").isNull() | (F.col("expiry_date") >= a))
    j = e.join(F.broadcast(live), "field")
    on = (F.when(F.col("mode") == "today", F.col("target") == a)
          .when(F.col("mode") == "before", (F.date_sub("target", F.col("days_before")) <= a) & (a <= F.col("target")))
          .when(F.col("mode") == "period", F.col("target").between(F.col("date_from"), F.col("date_to")) &
                a.between(F.col("date_from"), F.col("date_to"))).otherwise(F.lit(False)))
    return j.filter(on).select("reminder_id", "name", "employee_id", "field", "target")


def leave_requests_from_mail(mails: DataFrame, employees: DataFrame, subject_prefix: str, domain: str) -> DataFrame:
    """Leave requests from e-mails: subject starting with the prefix, sender
    in the domain; tags are stripped, the first two ``dd/MM/yyyy`` dates of
    the body are taken (one date means one day), days = difference + 1, and
    the employee is matched by work e-mail, case-insensitively. A mail
    without a readable date is rejected as ``no_date``."""
    m = mails.filter(F.lower("subject").startswith(subject_prefix.lower()) &
                     F.lower("sender").endswith("@" + domain.lower()))
    text = F.regexp_replace("body", "<[^>]*>", " ")
    found = F.regexp_extract_all(text, F.lit(r"(\d{2}/\d{2}/\d{4})"), F.lit(1))
    first = F.try_element_at(found, F.lit(1))
    d1 = F.try_to_date(first, "dd/MM/yyyy")
    d2 = F.try_to_date(F.coalesce(F.try_element_at(found, F.lit(2)), first), "dd/MM/yyyy")
    x = m.select("mail_id", F.lower(F.trim("sender")).alias("email"), d1.alias("date_from"), d2.alias("date_to"))
    e = employees.filter(F.col("work_email").isNotNull()).select(
        F.col("id").alias("employee_id"), F.lower(F.trim("work_email")).alias("email"))
    j = x.join(e, "email", "left")
    return j.select("mail_id", "employee_id", "email", "date_from", "date_to",
                    (F.datediff("date_to", "date_from") + 1).alias("number_of_days"),
                    F.when(F.col("date_from").isNull(), "no_date").when(F.col("employee_id").isNull(), "unknown_sender").alias("reject_reason"))
