"""Accounting reports on converted money: gains, dependence on feeds, and what past reports said."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from vintage.operators.asof import asof_join
from vintage.operators.fifo import fifo_matches
from vintage.operators.versions import with_neighbours
from vintage.plans.conversion import match_rates, match_rates_on_arrival
from vintage.plans.rates import feed_name
from vintage.schemas import DAY_MS, SEVEN_DAYS_MS
from vintage.sources import tables


def _utc_day(ms: str) -> F.Column:
    return F.to_date(F.timestamp_millis(ms))


def realised_currency_gains(spark: SparkSession, data_dir: str) -> DataFrame:
    """What the money that each account pays out was worth when received and when paid.

    Per account and currency, payments use up the oldest receipts first. The
    cost is null if a receipt drawn on had no rate younger than seven days, the
    proceeds if the payment had none; both are 0 for a payment without cover.
    """
    tx = (tables.transactions(spark, data_dir).select("id", "account_id", "currency", "timestamp", "amount")
          .dropna().dropDuplicates(["id"]).withColumn("cents", F.round(F.col("amount") * 100).cast("long")))
    used = fifo_matches(tx, ["account_id", "currency"], "timestamp", "id", "cents", bucket_width=DAY_MS)
    drawn = used.withColumnsRenamed({"payment": "id", "received": "timestamp"})
    # Only payments and the receipts that they draw on need a rate.
    columns = ["id", "account_id", "currency", "timestamp", "used"]
    rows = tx.where("cents < 0").withColumn("used", F.lit(None).cast("long")).select(columns).union(drawn.select(columns))
    rated = match_rates(rows, tables.rates(spark, data_dir), max_age=SEVEN_DAYS_MS)
    payment, rate = F.col("used").isNull(), F.col("match.rate")
    part = F.col("used") / 100 * rate
    sums = (rated.groupBy("id", "account_id", "currency")
            .agg(F.max(F.when(payment, F.col("timestamp"))).alias("timestamp"), F.max(F.when(payment, rate)).alias("rate"),
                 F.coalesce(F.sum("used") / 100, F.lit(0.0)).alias("covered"),
                 F.when(F.count(part) == F.count("used"), F.coalesce(F.sum(part), F.lit(0.0))).alias("cost")))
    return sums.select("id", "account_id", "currency", "timestamp", "covered", "cost",
                       F.when(F.col("covered") == 0, 0.0).otherwise(F.col("covered") * F.col("rate")).alias("proceeds"))


def rates_with_backup(rates: DataFrame) -> DataFrame:
    """Each currency's rate versions with their feed and the latest earlier rate of any other feed.

    Returns ``id``, ``timestamp``, ``feed``, ``rate`` and ``backup`` (a struct
    of ``timestamp`` and ``rate``, or null). At equal times the later delivery
    is the version and another feed's latest one its backup. Null is a feed.
    """
    quotes = (rates.where("id is not null and timestamp is not null").groupBy("id", "timestamp", feed_name().alias("feed"))
              .agg(F.max(F.struct("arrival", "seq", "rate")).alias("q")))
    latest_first = F.sort_array(F.collect_list(F.struct("q.arrival", "q.seq", "feed", "q.rate")), asc=False)
    times = (quotes.groupBy("id", "timestamp").agg(latest_first.alias("q"))     # one quote of each feed at most
             .select("id", "timestamp", F.get("q", F.lit(0)).alias("a"), F.get("q", F.lit(1)).alias("b")))
    # Of a run of times at which one feed quotes alone only the last can be a backup for another feed.
    alone = F.col("next.b").isNull() & F.col("next.a.feed").eqNullSafe(F.col("a.feed"))
    ends = (with_neighbours(times, fields=["a", "b"])
            .where(F.col("b").isNotNull() | F.col("next").isNull() | ~alone).select("id", "timestamp", "a", "b"))
    found = asof_join(times.withColumn("before", F.col("timestamp") - 1), ends, probe_key="id", version_key="id",
                      probe_time="before", version_time="timestamp")
    rate = (F.when(~F.col("match.a.feed").eqNullSafe(F.col("a.feed")), F.col("match.a.rate"))
            .otherwise(F.col("match.b.rate")))
    backup = (F.when(F.col("b").isNotNull(), F.struct("timestamp", F.col("b.rate").alias("rate")))
              .when(F.col("match").isNotNull(), F.struct(F.col("match.timestamp").alias("timestamp"), rate.alias("rate"))))
    return found.select("id", "timestamp", F.col("a.feed").alias("feed"), F.col("a.rate").alias("rate"), backup.alias("backup"))


def rate_feed_outage_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per rate feed: the conversions that rest on it, and what they would come to without it.

    Feeds on which nothing rests have a row with no transactions. Sums cover
    the transactions that can be converted both ways.
    """
    rt = rates_with_backup(tables.rates(spark, data_dir))
    tx = (tables.transactions(spark, data_dir).select("id", "timestamp", "currency", "amount")
          .where("currency is not null and timestamp is not null").dropDuplicates(["id"]))
    found = asof_join(tx, rt, probe_key="currency", version_key="id", probe_time="timestamp", version_time="timestamp",
                      version_columns=["feed", "rate", "backup"], how="inner", max_age=SEVEN_DAYS_MS)
    fresh = F.coalesce(F.col("timestamp") - F.col("match.backup.timestamp") < SEVEN_DAYS_MS, F.lit(False))
    base, backup = F.col("match.rate") * F.col("amount"), F.when(fresh, F.col("match.backup.rate") * F.col("amount"))
    both = base.isNotNull() & backup.isNotNull()
    resting = (found.groupBy(F.col("match.feed").alias("resting_on"))
               .agg(F.count(F.lit(1)).alias("n"), F.count(F.when(~fresh, 1)).alias("lost"),
                    F.sum(F.when(both, base)).alias("base_sum"), F.sum(F.when(both, backup)).alias("backup_sum")))
    feeds = (tables.rates(spark, data_dir).where("id is not null and timestamp is not null")
             .select(feed_name().alias("feed")).distinct())
    return (feeds.join(resting, F.col("feed").eqNullSafe(F.col("resting_on")), "left")
            .select("feed", F.coalesce("n", F.lit(0)).alias("transactions"),
                    F.coalesce("lost", F.lit(0)).alias("unconverted"), "base_sum", "backup_sum"))


def _rates_by_report(asked: DataFrame, rates: DataFrame) -> DataFrame:
    """What each day-end report held for the rate at given version times.

    ``asked`` has ``currency``, ``at`` (the time of a rate version) and
    ``first`` (the first report, as days since 1970, that needs it). Returns,
    per version time and change, ``since`` and ``until`` (null: still so), the
    rate then in force as ``now`` and the one before the change as ``past``.
    """
    day = F.floor(F.col("arrival") / DAY_MS)
    row = F.struct("timestamp", "rate", "seq")
    own = (rates.groupBy(F.col("id").alias("currency"), F.col("timestamp").alias("at"), day.alias("since"))
           .agg(F.max_by(row, F.struct("arrival", "seq")).alias("now")))
    # Until a version arrives, the reports use the one before it as known by then.
    arrived = own.groupBy("currency", "at").agg(F.min("since").alias("arrived"))
    early = (asked.join(arrived, ["currency", "at"]).where("first < arrived")
             .select("currency", F.col("at").alias("timestamp"), F.explode(F.sequence("first", F.col("arrived") - 1)).alias("since"))
             .withColumn("arrival", (F.col("since") + 1) * DAY_MS - 1))
    before = (match_rates_on_arrival(early, rates, ["currency", "timestamp", "since"])
              .select("currency", F.col("timestamp").alias("at"), "since",
                      F.when(F.col("match").isNotNull(), F.struct("match.timestamp", "match.rate", "match.seq")).alias("now")))
    version = Window.partitionBy("currency", "at").orderBy("since")
    states = own.unionByName(before).withColumns({"past": F.lag("now").over(version), "until": F.lead("since").over(version)})
    return states.select("currency", "at", "since", "until", "now", "past")


def converted_totals_as_reported(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every day-end report of converted totals as it stood then, and what moved since the one before.

    A transaction's amount changes only when its rate does, so amounts are
    summed per currency, day and span of reports first, and only these sums
    are repeated for each report.
    """
    rt = (tables.rates(spark, data_dir).select("id", "timestamp", "rate", "seq", "arrival")
          .where("id is not null and timestamp is not null"))
    copies = (tables.transactions(spark, data_dir).select("id", "timestamp", "currency", "amount", "arrival")
              .where("currency is not null and timestamp is not null"))
    tx = (copies.groupBy("id").agg(F.min_by(F.struct("timestamp", "currency", "amount"), "arrival").alias("t"),
                                   F.floor(F.min("arrival") / DAY_MS).alias("first")).select("id", "t.*", "first"))
    placed = (match_rates(tx, rt).select("timestamp", "currency", "amount", "first", F.col("match.timestamp").alias("at")))
    asked = placed.where("at is not null").groupBy("currency", "at").agg(F.min("first").alias("first"))
    held = (placed.join(_rates_by_report(asked, rt), ["currency", "at"], "left")
            .where("until is null or until > first"))

    def counting(row: str, field: str) -> F.Column:
        return F.when(F.col("timestamp") - F.col(f"{row}.timestamp") < SEVEN_DAYS_MS, F.col(f"{row}.{field}"))

    new = F.col("since").isNull() | (F.col("since") <= F.col("first"))
    revised = ~new & ~counting("now", "seq").eqNullSafe(counting("past", "seq"))
    spans = (held.groupBy("currency", _utc_day("timestamp").alias("day"), F.greatest("since", "first").alias("since"), "until")
             .agg(F.count(F.lit(1)).alias("n"), F.count(F.when(new, 1)).alias("added"), F.count(F.when(revised, 1)).alias("revised"),
                  F.sum(counting("now", "rate") * F.col("amount")).alias("base")))
    reports = (rt.select("arrival").union(copies.select("arrival"))
               .select(F.floor(F.col("arrival") / DAY_MS).alias("report")).distinct())
    last = reports.agg(F.max("report")).scalar()
    each = spans.withColumn("report", F.explode(F.sequence("since", F.coalesce(F.col("until") - 1, last))))
    starts = F.col("report") == F.col("since")
    return (each.join(reports, "report")
            .groupBy(F.date_from_unix_date(F.col("report").cast("int")).alias("report_day"), "currency", "day")
            .agg(F.sum("n").alias("transactions"), F.sum(F.when(starts, F.col("added")).otherwise(0)).alias("added"),
                 F.sum(F.when(starts, F.col("revised")).otherwise(0)).alias("revised"), F.sum("base").alias("base_sum")))
