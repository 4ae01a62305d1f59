"""What an auditor looks into: flagged transactions as cases, controls tried on the whole history, and vendors tied to confirmed exceptions."""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from txnaudit.operators import masters
from txnaudit.operators.reviews import pair_decisions
from txnaudit.operators.rules import VIOLATIONS
from txnaudit.session import stored

CASE = ["run_date", "transaction_id", "vendor_id", "invoice_id", "amount"]


def exception_case_files(exceptions: DataFrame, typed: DataFrame, loads: DataFrame, reviews: DataFrame) -> DataFrame:
    """One case for each flagged transaction, with what a reviewer needs to decide on it.

    Exceptions equal in day, transaction, vendor, invoice and amount (NULL equals NULL) are one case.
    rules holds the controls it breaks; confirmed, dismissed and open split them by their latest decision.
    same_day_rows counts that day's rows of the same vendor and invoice, and earlier_days the days before with
    such rows; both are 0 without a vendor or an invoice. vendor_standing is the vendor's in that day's master.
    """
    cases = exceptions.groupBy(*CASE).agg(F.array_sort(F.collect_set("rule_name")).alias("rules"))

    judged = lambda decision: F.collect_set(F.when(F.col("decision") == decision, F.col("rule_name")))
    decisions = pair_decisions(reviews.where("transaction_id IS NOT NULL")).groupBy("transaction_id").agg(
        judged("CONFIRMED").alias("_confirmed"), judged("DISMISSED").alias("_dismissed"))

    # A vendor's invoice has one row per day here, so the window holds days, not transactions.
    bills = typed.where("vendor_id IS NOT NULL AND invoice_id IS NOT NULL").groupBy(
        F.col("ingested_date").alias("run_date"), "vendor_id", "invoice_id").agg(F.count(F.lit(1)).alias("same_day_rows"))
    by_day = Window.partitionBy("vendor_id", "invoice_id").orderBy("run_date")
    bills = bills.withColumn("earlier_days", F.row_number().over(by_day).cast("bigint") - 1)

    none, zero = F.array().cast("array<string>"), F.lit(0).cast("bigint")
    cases = cases.join(decisions, "transaction_id", "left").join(bills, ["run_date", "vendor_id", "invoice_id"], "left")
    cases = masters.with_standing(cases, loads, "run_date")
    confirmed, dismissed = F.coalesce("_confirmed", none), F.coalesce("_dismissed", none)
    return cases.select(
        *CASE, "rules", F.array_intersect("rules", confirmed).alias("confirmed"),
        F.array_intersect("rules", dismissed).alias("dismissed"),
        F.array_except("rules", F.concat(confirmed, dismissed)).alias("open"),
        F.coalesce("same_day_rows", zero).alias("same_day_rows"), F.coalesce("earlier_days", zero).alias("earlier_days"),
        F.when(F.col("vendor_id").isNotNull(), F.col("standing")).alias("vendor_standing"))


def control_backtest(flagged: DataFrame, controls: list[dict], reviews: DataFrame) -> DataFrame:
    """What each user-defined control would flag in the whole history, whatever its status.

    flagged holds typed rows with the built-in controls they break (rules.flag_rows), controls the result of
    rules.check_rules. Per control: the rows it flags, those that no built-in control flags, the most on one
    day, and how many of their transactions have a confirmed review, or a dismissed one and none confirmed. All
    controls are tried in one pass. Those that cannot run have NULLs; none changes a stored table.
    """
    spark = flagged.sparkSession
    tried = {n: c["predicate"] for n, c in enumerate(controls) if c["severity_ok"] and c["predicate_ok"]}
    hit = F.array(*[F.when(F.expr(p), F.lit(n)) for n, p in tried.items()]).cast("array<int>")
    hits = flagged.select("ingested_date", "transaction_id", (F.size(VIOLATIONS) == 0).alias("new"),
                          F.explode(F.filter(hit, lambda n: n.isNotNull())).alias("control"))
    hits = stored(hits.groupBy("control", "ingested_date", "transaction_id").agg(
        F.count(F.lit(1)).alias("rows"), F.count_if("new").alias("new_rows")), "control-hits")

    counts = hits.groupBy("control", "ingested_date").agg(F.sum("rows").alias("rows"), F.sum("new_rows").alias("new_rows"))
    counts = counts.groupBy("control").agg(F.sum("rows").alias("flagged"), F.sum("new_rows").alias("new_flagged"),
                                           F.max("rows").alias("busiest_day"))
    verdicts = reviews.where("transaction_id IS NOT NULL AND decision IN ('CONFIRMED', 'DISMISSED')").groupBy(
        "transaction_id").agg(F.max(F.col("decision") == "CONFIRMED").alias("upheld"))
    judged = hits.select("control", "transaction_id").distinct().join(verdicts, "transaction_id").groupBy("control").agg(
        F.count_if("upheld").alias("confirmed"), F.count_if(~F.col("upheld")).alias("dismissed"))

    rows = [(n, c["rule_name"], c["status"], n in tried) for n, c in enumerate(controls)]
    listed = spark.createDataFrame(rows, "control int, rule_name string, status string, tried boolean")
    figures = ["flagged", "new_flagged", "busiest_day", "confirmed", "dismissed"]
    return listed.join(counts, "control", "left").join(judged, "control", "left").select(
        "rule_name", "status", *[F.when(F.col("tried"), F.coalesce(c, F.lit(0).cast("bigint"))).alias(c) for c in figures])


def vendor_risk_rank(typed: DataFrame, reviews: DataFrame, follow: float = 0.85, tolerance: float = 1e-4) -> DataFrame:
    """How closely shared invoices and cost centers tie each vendor to vendors with confirmed exceptions.

    score is the share of time that a walker spends at a vendor. With the chance ``follow`` it picks one of the vendor's
    codes and then one of the vendors with that code; otherwise, and always at a vendor without codes, it jumps to a
    vendor in proportion to confirmed exceptions (to any, if there are none). Scores sum to 1, and are 0 where no jump
    leads. Rounds end once no score moves by more than ``tolerance`` of itself. Each round passes sums
    from vendors to codes and back, so a code that many vendors share is never spread out into pairs of them.
    """
    held = stored(typed.where("vendor_id IS NOT NULL").select("vendor_id", "transaction_id", F.explode(F.array(
        F.struct(F.lit("invoice").alias("kind"), F.col("invoice_id").alias("code")),
        F.struct(F.lit("cost center").alias("kind"), F.col("cost_center").alias("code")))).alias("c")).select(
        "vendor_id", "transaction_id", "c.*").distinct(), "vendor-codes")
    upheld = pair_decisions(reviews.where("transaction_id IS NOT NULL")).where("decision = 'CONFIRMED'").groupBy(
        "transaction_id").agg(F.count(F.lit(1)).alias("upheld"))
    confirmed = held.select("vendor_id", "transaction_id").distinct().join(upheld, "transaction_id").groupBy(
        "vendor_id").agg(F.sum("upheld").alias("confirmed"))

    links = held.where("code IS NOT NULL").select("vendor_id", "kind", "code").distinct()
    # A code of a single vendor leads back to it: such codes are only counted.
    sizes = links.groupBy("kind", "code").agg(F.count(F.lit(1)).alias("vendors"))
    links = stored(links.join(sizes, ["kind", "code"]), "vendor-links")
    shared = links.where("vendors > 1")
    codes = links.groupBy("vendor_id").agg(F.count(F.lit(1)).alias("codes"), F.count_if(F.col("vendors") == 1).alias("own"))
    vendors = held.select("vendor_id").distinct().join(confirmed, "vendor_id", "left").join(codes, "vendor_id", "left").fillna(0)
    vendors = stored(vendors, "vendors")
    total, count = vendors.agg(F.sum("confirmed"), F.count(F.lit(1))).first()
    jump = F.col("confirmed") / F.lit(float(total)) if total else F.lit(1.0 / max(count, 1))
    state = stored(vendors.withColumn("jump", jump).withColumn("score", F.col("jump")).withColumn(
        "before", F.lit(None).cast("double")), "vendor-scores")

    # Dealt out once by either end, so that rounds move sums and never the links.
    parts = int(typed.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    by_vendor = shared.repartition(parts, "vendor_id").persist(StorageLevel.DISK_ONLY)
    by_code = shared.select("vendor_id", "kind", "code").repartition(parts, "kind", "code").persist(StorageLevel.DISK_ONLY)
    while count:
        stay, settled = state.agg(F.sum(F.when(F.col("codes") > 0, F.col("score"))), F.every(
            F.abs(F.col("score") - F.col("before")) <= tolerance * F.col("score"))).first()
        if settled:
            break
        given = by_vendor.join(state.where("score > 0").select("vendor_id", F.try_divide("score", "codes").alias("part")), "vendor_id")
        passed = given.groupBy("kind", "code").agg((F.sum("part") / F.first("vendors")).alias("part"))
        taken = by_code.join(passed, ["kind", "code"]).groupBy("vendor_id").agg(F.sum("part").alias("taken"))
        kept = F.coalesce(F.try_divide(F.col("score") * F.col("own"), F.col("codes")), F.lit(0.0))
        score = F.col("jump") * (1 - follow * (stay or 0.0)) + follow * (kept + F.coalesce("taken", F.lit(0.0)))
        state = stored(state.join(taken, "vendor_id", "left").withColumn("before", F.col("score")).withColumn("score", score).select(
            "vendor_id", "confirmed", "codes", "own", "jump", "before", "score"), "vendor-scores")
    by_vendor.unpersist()
    by_code.unpersist()
    return state.select("vendor_id", "confirmed", "score")
