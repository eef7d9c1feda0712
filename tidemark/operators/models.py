"""Behavioural features and models over replicated transfers, trained with Spark ML.

Features are grouped aggregates (one row per account or per transfer); models are Spark ML
pipelines, so training and scoring run on the executors. Splits use a seeded hash of the row
key, so they do not depend on partitioning.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.clustering import KMeans
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidemark.functions.ids import seeded_uniform
from tidemark.functions.timestamps import utc_date, utc_month
from tidemark.operators.reports import successful, transfer_legs


def customer_behaviour(transactions: DataFrame, accounts: DataFrame) -> DataFrame:
    """Per user, over all their accounts: volume sent and received, transfers, distinct counterparty accounts, active months, balance.

    Transfers are summed per account and month before the owner is looked up, so a busy account joins with a few rows.
    Accounts without an owner belong to no customer and are left out.
    """
    t = successful(transactions)
    owned = accounts.where(F.col("id").isNotNull() & F.col("user_id").isNotNull()).select(F.col("id").alias("account_id"), "user_id", "balance")
    monthly = transfer_legs(t).groupBy("account_id", utc_month(F.col("transaction_dt")).alias("month")).agg(
        F.sum("sent").alias("sent"), F.sum("received").alias("received"), F.count(F.lit(1)).alias("transfers")
    )
    activity = monthly.join(owned, "account_id").groupBy("user_id").agg(
        F.coalesce(F.sum("sent"), F.lit(0)).cast("double").alias("sent"),
        F.coalesce(F.sum("received"), F.lit(0)).cast("double").alias("received"),
        F.sum("transfers").alias("transfers"),
        F.count_distinct("month").alias("active_months"),
    )
    pairs = t.select(F.col("originator").alias("account_id"), F.col("beneficiary").alias("other")).unionByName(
        t.select(F.col("beneficiary").alias("account_id"), F.col("originator").alias("other"))
    )
    partners = pairs.where(F.col("account_id") != F.col("other")).distinct().join(owned, "account_id").select("user_id", "other").distinct()
    partners = partners.groupBy("user_id").agg(F.count(F.lit(1)).alias("counterparties"))
    f = owned.groupBy("user_id").agg(F.sum("balance").cast("double").alias("balance")).join(activity, "user_id", "left").join(partners, "user_id", "left")
    return f.na.fill(0.0, ["sent", "received", "balance"]).na.fill(0, ["transfers", "active_months", "counterparties"])


_SEGMENT_FEATURES = ["sent", "received", "transfers", "counterparties", "active_months", "balance"]


def customer_segments(features: DataFrame, k: int = 5, seed: int = 7) -> DataFrame:
    """K-means segments on log-scaled, standardised behaviour features; one row per user with the segment."""
    logged = features.select("user_id", *[F.log1p(F.greatest(F.col(c).cast("double"), F.lit(0.0))).alias(f"_l_{c}") for c in _SEGMENT_FEATURES], *_SEGMENT_FEATURES)
    pipe = Pipeline(
        stages=[
            VectorAssembler(inputCols=[f"_l_{c}" for c in _SEGMENT_FEATURES], outputCol="_raw"),
            StandardScaler(inputCol="_raw", outputCol="_x", withMean=True, withStd=True),
            KMeans(featuresCol="_x", predictionCol="segment", k=k, seed=seed, maxIter=40),
        ]
    )
    model = pipe.fit(logged)
    return model.transform(logged).select("user_id", F.col("segment").cast("int"), *_SEGMENT_FEATURES)


def daily_history(transactions: DataFrame, versions: DataFrame) -> DataFrame:
    """Per account and UTC day: transfers sent, those that failed, transfers received, and the closing balance if it changed."""
    day = utc_date(F.col("transaction_dt")).alias("day")
    failed = F.count(F.when(F.col("status") == "FAILED", 1)).alias("failed")
    sent = transactions.groupBy(F.col("originator").alias("account_id"), day).agg(F.count(F.lit(1)).alias("sent"), failed)
    received = transactions.groupBy(F.col("beneficiary").alias("account_id"), day).agg(F.count(F.lit(1)).alias("received"))
    closing = F.max_by(F.col("balance").cast("double"), F.struct("offset", "partition")).alias("balance")
    balances = versions.groupBy(F.col("id").alias("account_id"), utc_date(F.col("update_dt")).alias("day")).agg(closing)
    return sent.unionByName(received, True).unionByName(balances, True).where(F.col("account_id").isNotNull() & F.col("day").isNotNull())


def history_before(history: DataFrame, asked: DataFrame) -> DataFrame:
    """For each asked (account_id, day), what ``daily_history`` holds of strictly earlier days.

    Each account has one row per day in the ordered pass, however many transfers it has.
    """
    days = history.unionByName(asked.distinct().withColumn("asked", F.lit(True)), True).groupBy("account_id", "day").agg(
        *[F.coalesce(F.sum(c), F.lit(0)).alias(c) for c in ("sent", "failed", "received")], F.max("balance").alias("balance"), F.max("asked").alias("asked")
    )
    earlier = Window.partitionBy("account_id").orderBy(F.unix_date("day")).rangeBetween(Window.unboundedPreceding, -1)
    totals = [F.coalesce(F.sum(c).over(earlier), F.lit(0)).cast("double").alias(c) for c in ("sent", "failed", "received")]
    return days.select("account_id", "day", "asked", *totals, F.last("balance", True).over(earlier).alias("balance")).where("asked").drop("asked")


def transfer_features(transactions: DataFrame, versions: DataFrame, requests: DataFrame) -> DataFrame:
    """Per transfer: log amount, UTC hour and weekday, and what was known of both accounts before its day.

    ``versions`` are the account images with their offsets; ``requests`` (id, originator, beneficiary, amount,
    transaction_dt) are scored with the same history as past transfers. ``is_request`` tells them apart.
    """
    columns = ["id", "originator", "beneficiary", "amount", "transaction_dt"]
    rows = transactions.select(*columns, "status", F.lit(False).alias("is_request")).unionByName(requests.select(*columns, F.lit(True).alias("is_request")), True)
    rows = rows.withColumn("day", utc_date(F.col("transaction_dt")))
    history = daily_history(transactions, versions)
    asked = rows.select(F.col("originator").alias("account_id"), "day").unionByName(rows.select(F.col("beneficiary").alias("account_id"), "day"))
    known = history_before(history, asked.where(F.col("account_id").isNotNull() & F.col("day").isNotNull()))
    for side, prefix in (("originator", "orig"), ("beneficiary", "benef")):
        rows = rows.join(known.select(F.col("account_id").alias(side), "day", *[F.col(c).alias(f"_{prefix}_{c}") for c in ("sent", "failed", "received", "balance")]), [side, "day"], "left")
    number = lambda c: F.coalesce(F.col(c).cast("double"), F.lit(0.0))
    log = lambda c: F.log1p(F.greatest(number(c), F.lit(0.0)))
    instant = F.coalesce(F.col("transaction_dt"), F.lit(0).cast("timestamp"))
    return rows.select(
        "id",
        "is_request",
        "status",
        log("amount").alias("log_amount"),
        F.pmod(F.floor(F.unix_micros(instant) / 3_600_000_000), F.lit(24)).cast("double").alias("hour"),
        F.dayofweek(utc_date(instant)).cast("double").alias("weekday"),
        log("_orig_sent").alias("orig_prior"),
        ((number("_orig_failed") + 1.0) / (number("_orig_sent") + 2.0)).alias("orig_fail_rate"),
        log("_orig_balance").alias("orig_log_balance"),
        log("_benef_received").alias("benef_prior"),
        log("_benef_balance").alias("benef_log_balance"),
        F.coalesce(F.col("originator") == F.col("beneficiary"), F.lit(False)).cast("double").alias("self_transfer"),
    )


RISK_FEATURES = ["log_amount", "hour", "weekday", "orig_prior", "orig_fail_rate", "orig_log_balance", "benef_prior", "benef_log_balance", "self_transfer"]


def train_failure_model(features: DataFrame, seed: int = 7, holdout: float = 0.2):
    """Logistic regression of FAILED on transfer features; returns (model, held-out AUC)."""
    labelled = features.where(F.col("status").isin("SUCCESSFUL", "FAILED")).withColumn("label", (F.col("status") == "FAILED").cast("double"))
    split = seeded_uniform(seed, "holdout", F.col("id"))
    train, test = labelled.where(split >= holdout), labelled.where(split < holdout)
    pipe = Pipeline(
        stages=[
            VectorAssembler(inputCols=RISK_FEATURES, outputCol="_raw"),
            StandardScaler(inputCol="_raw", outputCol="_x"),
            LogisticRegression(featuresCol="_x", labelCol="label", maxIter=50, regParam=0.01),
        ]
    )
    model = pipe.fit(train)
    auc = BinaryClassificationEvaluator(labelCol="label").evaluate(model.transform(test)) if test.limit(1).count() else None
    return model, auc


def score_failure(model, features: DataFrame) -> DataFrame:
    scored = model.transform(features)
    return scored.select("*", vector_to_array(F.col("probability"))[1].alias("p_failed"))


def monthly_account_states(versions: DataFrame, transactions: DataFrame, last_month: int) -> DataFrame:
    """Per account and UTC month, from its first image to ``last_month``: status and balance at month end and the month's activity.

    Month-end state is the last image (highest offset) updated in that month, carried forward
    over months without images; rows per account are months, so the ordered pass is short.
    """
    v = versions.where(F.col("id").isNotNull() & F.col("update_dt").isNotNull())
    last = v.groupBy("id", utc_month(F.col("update_dt")).alias("month")).agg(
        F.max_by(F.struct("status", "balance"), F.struct("offset", "partition")).alias("_s"), F.count(F.lit(1)).alias("changes")
    )
    legs = transfer_legs(successful(transactions).where(F.col("transaction_dt").isNotNull())).where(F.col("account_id").isNotNull())
    act = legs.groupBy(F.col("account_id").alias("id"), utc_month(F.col("transaction_dt")).alias("month")).agg(
        F.count(F.lit(1)).alias("transfers"),
        F.coalesce(F.sum("sent"), F.lit(0)).cast("double").alias("sent"),
        F.coalesce(F.sum("received"), F.lit(0)).cast("double").alias("received"),
    )
    count = lambda month: F.floor(month / 100) * 12 + month % 100 - 1  # months since year 0
    spans = last.groupBy("id").agg(F.min("month").alias("first"))
    months = spans.select("id", F.explode(F.sequence(count(F.col("first")), count(F.lit(last_month)))).alias("_m"))
    months = months.select("id", (F.floor(F.col("_m") / 12) * 100 + F.col("_m") % 12 + 1).cast("int").alias("month"))
    m = months.join(last, ["id", "month"], "left").join(act, ["id", "month"], "left")
    w = Window.partitionBy("id").orderBy("month").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return m.select(
        "id",
        "month",
        F.last(F.col("_s.status"), ignorenulls=True).over(w).alias("status"),
        F.last(F.col("_s.balance"), ignorenulls=True).over(w).cast("double").alias("balance"),
        F.coalesce(F.col("changes"), F.lit(0)).alias("changes"),
        F.coalesce(F.col("transfers"), F.lit(0)).alias("transfers"),
        F.coalesce(F.col("sent"), F.lit(0.0)).alias("sent"),
        F.coalesce(F.col("received"), F.lit(0.0)).alias("received"),
        F.lead("month").over(Window.partitionBy("id").orderBy("month")).alias("_next_month"),
        F.lead(F.col("_s.status")).over(Window.partitionBy("id").orderBy("month")).alias("_next_status"),
    )


BLOCK_FEATURES = ["log_balance", "changes", "transfers", "log_sent", "log_received"]


def _next_month(month):
    return F.when(month % 100 == 12, month + 89).otherwise(month + 1)


def block_training_rows(states: DataFrame) -> DataFrame:
    """ACTIVE (account, month) rows labelled 1 when the account is BLOCKED or TERMINATED in the next month."""
    active = states.where(F.col("status") == "ACTIVE")
    nxt = F.col("_next_month") == _next_month(F.col("month"))
    label = F.coalesce(nxt & F.col("_next_status").isin("BLOCKED", "TERMINATED"), F.lit(False)).cast("double")
    return active.select(
        "id",
        "month",
        label.alias("label"),
        F.log1p(F.greatest(F.coalesce(F.col("balance"), F.lit(0.0)), F.lit(0.0))).alias("log_balance"),
        F.col("changes").cast("double"),
        F.col("transfers").cast("double"),
        F.log1p(F.col("sent")).alias("log_sent"),
        F.log1p(F.col("received")).alias("log_received"),
    )


def predict_blocking(rows: DataFrame, score_month: int, seed: int = 7) -> DataFrame:
    """Train on months before ``score_month``; score every account that is ACTIVE in ``score_month`` (p_block)."""
    train = rows.where(F.col("month") < score_month)
    score = rows.where(F.col("month") == score_month)
    positives = train.where(F.col("label") == 1.0).limit(1).count()
    if positives == 0:
        return score.select("id", "month", F.lit(0.0).alias("p_block"))
    pipe = Pipeline(
        stages=[
            VectorAssembler(inputCols=BLOCK_FEATURES, outputCol="_raw"),
            StandardScaler(inputCol="_raw", outputCol="_x"),
            LogisticRegression(featuresCol="_x", labelCol="label", maxIter=50, regParam=0.01),
        ]
    )
    model = pipe.fit(train)
    return model.transform(score).select("id", "month", vector_to_array(F.col("probability"))[1].alias("p_block"))


INACTIVITY_FEATURES = ["never_sent", "log_days_since", "log_sent_30d", "log_sent_90d", "log_sent", "log_accounts", "log_days_known"]


def customer_months(accounts: DataFrame, transactions: DataFrame, starts: Sequence[dt.date]) -> DataFrame:
    """Per customer registered before the first day (UTC) of a month in ``starts``: what they sent before it, and whether nothing in it.

    ``accounts`` has one row per id. Transfers are counted per account and day before the owner is looked up. Columns: user_id,
    start, known_since, accounts, last_sent_dt, sent, sent_30d, sent_90d, inactive.
    """
    owned = accounts.where("id IS NOT NULL AND user_id IS NOT NULL").select(F.col("id").alias("account_id"), "user_id", "registration_dt")
    start = F.explode(F.array(*[F.lit(day) for day in starts])).alias("start")
    opened = owned.select("user_id", utc_date(F.col("registration_dt")).alias("opened"), start).where("opened < start")
    asked = opened.groupBy("user_id", "start").agg(F.min("opened").alias("known_since"), F.count(F.lit(1)).alias("accounts"))
    daily = successful(transactions).where("transaction_dt IS NOT NULL").groupBy(F.col("originator").alias("account_id"), utc_date(F.col("transaction_dt")).alias("day"))
    daily = daily.agg(F.count(F.lit(1)).alias("n"), F.max("transaction_dt").alias("last")).join(owned, "account_id").select("user_id", "day", "n", "last", start)
    before = F.col("day") < F.col("start")
    count = lambda when, name: F.sum(F.when(when, F.col("n")).otherwise(0)).alias(name)
    days = lambda n: before & (F.col("day") >= F.date_sub("start", n))
    sent = daily.where(F.col("day") < F.add_months("start", 1)).groupBy("user_id", "start").agg(
        F.max(F.when(before, F.col("last"))).alias("last_sent_dt"), count(before, "sent"), count(days(30), "sent_30d"), count(days(90), "sent_90d"), count(~before, "_next")
    )
    rows = asked.join(sent, ["user_id", "start"], "left").na.fill(0, ["sent", "sent_30d", "sent_90d", "_next"])
    return rows.withColumn("inactive", F.col("_next") == 0).drop("_next")


def inactivity_features(rows: DataFrame) -> DataFrame:
    log = lambda x: F.log1p(F.greatest(F.coalesce(x, F.lit(0)).cast("double"), F.lit(0.0)))
    since = F.date_diff("start", utc_date(F.col("last_sent_dt")))
    counts = [log(F.col(name)).alias(f"log_{name}") for name in ("sent_30d", "sent_90d", "sent", "accounts")]
    never = F.col("last_sent_dt").isNull().cast("double").alias("never_sent")
    return rows.select("user_id", "start", never, log(since).alias("log_days_since"), *counts, log(F.date_diff("start", "known_since")).alias("log_days_known"), F.col("inactive").cast("double").alias("label"))


def predict_inactivity(past: DataFrame, asked: DataFrame) -> DataFrame:
    """(user_id, probability) that the ``asked`` customers send nothing in their month, learned from ``past`` months.

    Both are as ``customer_months`` gives them; the outcome of ``asked`` is not read. Without past months everyone gets 0.5.
    """
    past = inactivity_features(past)
    if past.isEmpty():
        return asked.select("user_id", F.lit(0.5).alias("probability"))
    pipe = Pipeline(
        stages=[
            VectorAssembler(inputCols=INACTIVITY_FEATURES, outputCol="_raw"),
            StandardScaler(inputCol="_raw", outputCol="_x"),
            LogisticRegression(featuresCol="_x", labelCol="label", probabilityCol="_p", maxIter=50, regParam=0.001),
        ]
    )
    scored = pipe.fit(past).transform(inactivity_features(asked).drop("label"))
    return scored.select("user_id", vector_to_array(F.col("_p"))[1].alias("probability"))
