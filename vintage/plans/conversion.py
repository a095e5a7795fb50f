"""Batch conversion jobs: each transaction at the rate in force at its event time.

The rate in force for currency ``c`` at time ``t`` is the rate version of
``c`` with the greatest timestamp ``<= t``; for equal timestamps the latest
delivery (greater arrival, then greater offset) wins.  Rate rows with a null
currency or timestamp never count, and a transaction with a null currency
or timestamp has no rate.  Jobs that apply the seven-day lifetime treat an
older rate as no rate at all, never falling back to another version.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from vintage.functions.conversion import (apply_join_function, converted_amount,
                                          currency_conversion, enriched_record,
                                          positive_rate_conversion)
from vintage.operators.asof import DEFAULT_BUCKET_MS, asof_join
from vintage.operators.sliding import sliding_totals
from vintage.operators.versions import versions_as_of
from vintage.schemas import DAY_MS, HOUR_MS, SEVEN_DAYS_MS
from vintage.session import fresh_dir
from vintage.sources import tables

# 2025-03-29T00:00:00Z, the end of the reporting period.
PERIOD_END_MS = 1_743_206_400_000

# Fields of a rate version that conversion and reporting need.
RATE_FIELDS = ["timestamp", "rate", "seq"]


def match_rates(transactions: DataFrame, rates: DataFrame, *, max_age: int | None = None,
                how: str = "left", key: str = "currency", match: str = "match",
                bucket_width: int = DEFAULT_BUCKET_MS) -> DataFrame:
    """Attach to each transaction the rate version in force at its timestamp."""
    return asof_join(transactions, rates, probe_key=key, version_key="id",
                     probe_time="timestamp", version_time="timestamp",
                     tiebreak=["arrival", "seq"], version_columns=RATE_FIELDS,
                     how=how, max_age=max_age, match=match, bucket_width=bucket_width)


# Transaction columns the as-of reports carry; everything else stays unread.
PROBE_FIELDS = ["id", "timestamp", "currency", "amount", "account_id", "seq"]


def _probes(spark: SparkSession, data_dir: str, columns: list[str] = PROBE_FIELDS) -> DataFrame:
    return tables.transactions(spark, data_dir).select(*columns)


def _rate_columns(df: DataFrame, match: str = "match") -> DataFrame:
    m = F.col(match)
    return df.select("id", "timestamp", "currency", "amount", "account_id", "seq",
                     m["timestamp"].alias("rate_timestamp"), m["rate"].alias("rate"),
                     m["seq"].alias("rate_seq"))


def asof_join_left(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every transaction with the rate version in force at its time, or nulls."""
    tx, rt = _probes(spark, data_dir), tables.rates(spark, data_dir)
    return _rate_columns(match_rates(tx, rt))


def asof_join_inner(spark: SparkSession, data_dir: str) -> DataFrame:
    """Only the transactions that have a rate version in force, with that version."""
    tx, rt = _probes(spark, data_dir), tables.rates(spark, data_dir)
    return _rate_columns(match_rates(tx, rt, how="inner"))


def asof_join_max_age(spark: SparkSession, data_dir: str) -> DataFrame:
    """Left as-of join where a rate version is valid for seven days only."""
    tx, rt = _probes(spark, data_dir), tables.rates(spark, data_dir)
    return _rate_columns(match_rates(tx, rt, max_age=SEVEN_DAYS_MS))


def convert(transactions: DataFrame, rates: DataFrame,
            max_age: int | None = SEVEN_DAYS_MS) -> DataFrame:
    """``(id, timestamp, amount)`` with the amount in the base currency.

    Transactions without a (fresh enough) rate keep their amount unchanged;
    no transaction row is ever dropped or merged.
    """
    probes = transactions.select("id", "timestamp", "currency", "amount")
    return apply_join_function(match_rates(probes, rates, max_age=max_age),
                               currency_conversion, drop_nulls=False)


def currency_conversion_job(spark: SparkSession, data_dir: str,
                            output: str | None = None) -> DataFrame:
    """Convert every transaction at the rate in force and write the result.

    Both inputs are read with fixed schemas.  The converted table is written
    as Parquet to ``output`` (a fresh folder below the session's checkpoint
    folder by default; an existing folder is never overwritten) and returned
    as read back from there.
    """
    output = output or fresh_dir(spark, "converted-transactions")
    convert(tables.transactions(spark, data_dir), tables.rates(spark, data_dir)) \
        .write.mode("errorifexists").parquet(output)
    return spark.read.parquet(output)


def hot_currency_conversion(spark: SparkSession, data_dir: str, currency: int = 1) -> DataFrame:
    """Conversion restricted to one currency, the busiest key of the workload.

    The filter reaches both Parquet scans; the time-bucketed join then spreads
    the single key over many tasks.
    """
    tx = tables.transactions(spark, data_dir).where(F.col("currency") == currency)
    rt = tables.rates(spark, data_dir).where(F.col("id") == currency)
    return convert(tx, rt)


def drop_null_results(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keep only transactions whose matched rate is usable (above zero) and convert them."""
    tx = _probes(spark, data_dir, ["id", "timestamp", "currency", "amount"])
    rt = tables.rates(spark, data_dir)
    return apply_join_function(match_rates(tx, rt), positive_rate_conversion)


def custom_join_function(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich every transaction with whether it matched, its base amount and rate age."""
    tx = _probes(spark, data_dir, ["id", "timestamp", "currency", "amount"])
    rt = tables.rates(spark, data_dir)
    return apply_join_function(match_rates(tx, rt), enriched_record, drop_nulls=False)


def account_home_currency_conversion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each transaction of a known account in that account's home currency.

    The amount is crossed through the base currency with both rates in force
    at the transaction's time (seven-day lifetime): ``amount * r_c / r_h``.
    """
    tx = tables.transactions(spark, data_dir).select("id", "timestamp", "currency", "amount",
                                                     "account_id", "seq", "arrival")
    acc = tables.accounts(spark, data_dir).select("account_id", "home_currency")
    rt = tables.rates(spark, data_dir)
    probes = tx.join(acc, "account_id", "inner")
    step = match_rates(probes, rt, max_age=SEVEN_DAYS_MS, match="rc")
    step = match_rates(step, rt, max_age=SEVEN_DAYS_MS, key="home_currency", match="rh")
    rc, rh = F.col("rc.rate"), F.col("rh.rate")
    crossed = F.when(F.col("home_currency").isNotNull() & (rh != 0),
                     F.col("amount") * rc / rh)
    amount_home = F.when(F.col("currency") == F.col("home_currency"), F.col("amount")) \
        .otherwise(crossed)
    return step.select("id", "account_id", "currency", "home_currency", "amount",
                       amount_home.alias("amount_home"))


def _converted_fields(spark: SparkSession, data_dir: str, max_age: int | None,
                      extra: tuple[str, ...] = ()) -> DataFrame:
    """Transactions with ``has_rate`` and ``base`` (rate * amount, or null)."""
    tx = tables.transactions(spark, data_dir).select("id", "timestamp", "currency", "amount",
                                                     "account_id", "seq", *extra)
    j = match_rates(tx, tables.rates(spark, data_dir), max_age=max_age)
    return j.withColumn("has_rate", F.col("match").isNotNull()) \
        .withColumn("base", F.when(F.col("has_rate"), F.col("match.rate") * F.col("amount")))


def _day(ts: str = "timestamp"):
    return F.to_date(F.timestamp_millis(F.col(ts)))


def account_daily_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per account and event day: transactions, unconverted ones and the base total."""
    c = _converted_fields(spark, data_dir, SEVEN_DAYS_MS)
    return (c.where(F.col("account_id").isNotNull() & F.col("timestamp").isNotNull())
            .groupBy("account_id", _day().alias("day"))
            .agg(F.count(F.lit(1)).alias("transactions"),
                 F.count(F.when(~F.col("has_rate"), 1)).alias("unconverted"),
                 F.sum("base").alias("base_sum")))


def account_velocity_24h(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per transaction: how many its account made in the 24 hours up to it, and their converted volume.

    Copies of a transaction count once; those without an account or time are left out.
    """
    tx = (_probes(spark, data_dir, ["id", "timestamp", "currency", "amount", "account_id"])
          .where("account_id is not null and timestamp is not null").dropDuplicates(["id"]))
    # Few currencies trade in an hour, so the rates carried into each hour stay a small table.
    matched = match_rates(tx, tables.rates(spark, data_dir), max_age=SEVEN_DAYS_MS, bucket_width=HOUR_MS)
    priced = matched.select("id", "account_id", "timestamp", (F.col("match.rate") * F.col("amount")).alias("base"))
    found = sliding_totals(priced, "account_id", "timestamp", "base", DAY_MS, count="transactions_24h", total="volume_24h")
    return found.drop("base")


def top_accounts_by_volume(spark: SparkSession, data_dir: str, top: int = 100) -> DataFrame:
    """The ``top`` accounts by converted base-currency volume over the whole period.

    Volume is aggregated with map-side partial sums; only the top rows reach
    the final ordering step.
    """
    c = _converted_fields(spark, data_dir, SEVEN_DAYS_MS)
    per_account = (c.where(F.col("account_id").isNotNull())
                   .groupBy("account_id")
                   .agg(F.sum("base").alias("volume"),
                        F.count(F.lit(1)).alias("transactions"))
                   .where(F.col("volume").isNotNull()))
    best = per_account.orderBy(F.col("volume").desc(), F.col("account_id").asc()).limit(top)
    w = Window.orderBy(F.col("volume").desc(), F.col("account_id").asc())
    return best.select(F.row_number().over(w).cast("int").alias("rank"),
                       "account_id", "volume", "transactions")


def daily_converted_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per currency and event day: transactions, converted ones and their base total."""
    c = _converted_fields(spark, data_dir, SEVEN_DAYS_MS)
    return (c.where(F.col("currency").isNotNull() & F.col("timestamp").isNotNull())
            .groupBy("currency", _day().alias("day"))
            .agg(F.count(F.lit(1)).alias("transactions"),
                 F.count(F.when(F.col("has_rate"), 1)).alias("converted"),
                 F.sum("base").alias("base_sum")))


def rolling_7d_converted_volume(spark: SparkSession, data_dir: str,
                                first_day: str = "2025-03-01",
                                last_day: str = "2025-03-28") -> DataFrame:
    """Per currency and day, the converted volume of the seven days ending that day.

    Daily partial totals are computed first (one row per currency and day);
    each is then spread to the seven report days whose window contains it,
    so the rolling sum never touches transaction rows twice.
    """
    c = _converted_fields(spark, data_dir, SEVEN_DAYS_MS)
    daily = (c.where(F.col("base").isNotNull())
             .groupBy("currency", _day().alias("d"))
             .agg(F.count(F.lit(1)).alias("n"), F.sum("base").alias("s")))
    spread = daily.select("currency", "n", "s",
                          F.explode(F.sequence(F.col("d"), F.date_add("d", 6))).alias("day"))
    return (spread.where(F.col("day").between(F.lit(first_day).cast("date"),
                                              F.lit(last_day).cast("date")))
            .groupBy("currency", "day")
            .agg(F.sum("n").alias("transactions_7d"), F.sum("s").alias("base_sum_7d")))


def rate_age_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per currency, how many transactions used a rate of each age bucket."""
    c = _converted_fields(spark, data_dir, None)
    age = F.col("timestamp") - F.col("match.timestamp")
    bucket = (F.when(~F.col("has_rate"), "none")
              .when(age < 60_000, "under_1m")
              .when(age < 3_600_000, "under_1h")
              .when(age < DAY_MS, "under_1d")
              .when(age < SEVEN_DAYS_MS, "under_7d")
              .otherwise("over_7d"))
    return (c.where(F.col("currency").isNotNull())
            .groupBy("currency", bucket.alias("bucket"))
            .agg(F.count(F.lit(1)).alias("transactions")))


def unmatched_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Transactions without a rate in force, with the reason, for follow-up."""
    c = _converted_fields(spark, data_dir, None)
    quoted = (tables.rates(spark, data_dir)
              .where(F.col("id").isNotNull() & F.col("timestamp").isNotNull())
              .select(F.col("id").alias("currency")).distinct()
              .withColumn("quoted", F.lit(True)))
    missing = c.where(~F.col("has_rate")).join(quoted, "currency", "left")
    reason = (F.when(F.col("currency").isNull() | F.col("timestamp").isNull(), "missing_key")
              .when(F.col("quoted").isNull(), "no_rates")
              .otherwise("before_first_rate"))
    return missing.select("id", "timestamp", "currency", "amount", reason.alias("reason"))


def stale_rate_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Transactions whose rate in force is seven days old or older."""
    c = _converted_fields(spark, data_dir, None)
    age = F.col("timestamp") - F.col("match.timestamp")
    return (c.where(F.col("has_rate") & (age >= SEVEN_DAYS_MS))
            .select("id", "timestamp", "currency",
                    F.col("match.timestamp").alias("rate_timestamp"), age.alias("age_ms")))


def currency_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per listed currency: its rate history and how many transactions find a rate."""
    cur = tables.currencies(spark, data_dir).select("currency", "code")
    hist = (tables.rates(spark, data_dir)
            .where(F.col("id").isNotNull() & F.col("timestamp").isNotNull())
            .groupBy(F.col("id").alias("currency"))
            .agg(F.count_distinct("timestamp").alias("rate_versions"),
                 F.min("timestamp").alias("first_rate_ts"),
                 F.max("timestamp").alias("last_rate_ts")))
    c = _converted_fields(spark, data_dir, None)
    use = (c.where(F.col("currency").isNotNull()).groupBy("currency")
           .agg(F.count(F.lit(1)).alias("transactions"),
                F.count(F.when(F.col("has_rate"), 1)).alias("matched")))
    return (cur.join(hist, "currency", "left").join(use, "currency", "left")
            .select("currency", "code",
                    F.coalesce("rate_versions", F.lit(0)).alias("rate_versions"),
                    "first_rate_ts", "last_rate_ts",
                    F.coalesce("transactions", F.lit(0)).alias("transactions"),
                    F.coalesce("matched", F.lit(0)).alias("matched")))


def account_currency_revaluation(spark: SparkSession, data_dir: str, at: int = PERIOD_END_MS - 1) -> DataFrame:
    """Each account's position per currency at the closing rate, against its value when booked.

    Redelivered transactions count once. A booked value is null when any of
    its transactions had no usable rate, a closing value when the currency has
    none at ``at``; the gain is the difference.
    """
    tx = (tables.transactions(spark, data_dir).select("id", "timestamp", "currency", "amount", "account_id")
          .where(F.col("timestamp") <= at).dropna().dropDuplicates(["id"]))
    rt = tables.rates(spark, data_dir).select("id", "timestamp", "rate", "seq", "arrival")
    booked = F.col("match.rate") * F.col("amount")
    held = (match_rates(tx, rt, max_age=SEVEN_DAYS_MS).groupBy("account_id", "currency")
            .agg(F.sum("amount").alias("position"),
                 F.when(F.count(booked) == F.count(F.lit(1)), F.sum(booked)).alias("booked_value")))
    closing = (versions_as_of(rt, at).where(at - F.col("timestamp") < SEVEN_DAYS_MS)
               .select(F.col("id").alias("currency"), F.col("rate").alias("closing_rate")))
    value = F.col("position") * F.col("closing_rate")
    return (held.join(closing, "currency", "left")
            .select("account_id", "currency", "position", "booked_value", value.alias("closing_value"),
                    (value - F.col("booked_value")).alias("gain")))


def converted_amount_quantiles_approx(spark: SparkSession, data_dir: str,
                                      accuracy: int = 10_000) -> DataFrame:
    """Approximate 50th, 90th and 99th percentile of base amounts per currency.

    Uses Spark's mergeable quantile sketch (``percentile_approx``), so each
    task summarises its rows and only sketches are shuffled; the rank error
    is at most ``1 / accuracy`` of the count.
    """
    c = _converted_fields(spark, data_dir, SEVEN_DAYS_MS)
    q = F.percentile_approx("base", [0.5, 0.9, 0.99], accuracy)
    return (c.where(F.col("base").isNotNull()).groupBy("currency")
            .agg(F.count(F.lit(1)).alias("n"), q.alias("q"))
            .select("currency", "n", F.col("q")[0].alias("p50"), F.col("q")[1].alias("p90"),
                    F.col("q")[2].alias("p99")))


def discard_sink(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the whole conversion into a sink that drops rows, counting what passed.

    Counts are gathered with ``observe`` on the read side and at the sink, in
    the same single pass; nothing is written.
    """
    from pyspark.sql import Observation

    read_obs, sink_obs = Observation("rows_read"), Observation("rows_discarded")
    tx = tables.transactions(spark, data_dir).observe(read_obs, F.count(F.lit(1)).alias("n"))
    out = convert(tx, tables.rates(spark, data_dir)).observe(sink_obs, F.count(F.lit(1)).alias("n"))
    out.write.format("noop").mode("overwrite").save()
    row = (int(read_obs.get["n"]), int(sink_obs.get["n"]))
    return spark.createDataFrame([row], "rows_read bigint, rows_discarded bigint")


def convert_day(spark: SparkSession, data_dir: str, day: str | None, output: str) -> None:
    """Convert the transactions of one UTC event day into its partition of ``output``.

    Only rates that can count for that day are read (from seven days before
    its start to its end), and only that day's partition is replaced, so a
    rerun of a day leaves the other days untouched.  ``day=None`` converts
    the transactions without a timestamp.
    """
    tx = tables.transactions(spark, data_dir)
    rt = tables.rates(spark, data_dir)
    if day is None:
        tx = tx.where(F.col("timestamp").isNull())
        rt = rt.limit(0)
    else:
        start = F.unix_millis(F.lit(day).cast("date").cast("timestamp"))
        tx = tx.where((F.col("timestamp") >= start) & (F.col("timestamp") < start + DAY_MS))
        rt = rt.where((F.col("timestamp") > start - SEVEN_DAYS_MS)
                      & (F.col("timestamp") < start + DAY_MS))
    out = convert(tx, rt).select(_day().alias("day"), "id", "timestamp", "amount")
    (out.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("day").parquet(output))


def daily_incremental_conversion(spark: SparkSession, data_dir: str,
                                 output: str | None = None) -> DataFrame:
    """Converted transactions in a table partitioned by UTC event day.

    Each day is a run of its own (see :func:`convert_day`), which reads that
    day's transactions and the rates that can count for them. Transactions
    without a timestamp form the partition with a null day.
    """
    output = output or fresh_dir(spark, "converted-by-day")
    for row in tables.transactions(spark, data_dir).select(_day().alias("day")).distinct().orderBy("day").collect():
        convert_day(spark, data_dir, row["day"] and str(row["day"]), output)
    return spark.read.parquet(output).select("day", "id", "timestamp", "amount")


def match_rates_on_arrival(transactions: DataFrame, rates: DataFrame, columns: list[str],
                           match: str = "match", counted: DataFrame | None = None) -> DataFrame:
    """Attach the rate in force at each transaction's time as known when it arrived.

    ``counted`` is that of :func:`~vintage.operators.asof_arrival.asof_join_arrival`.
    """
    from vintage.operators.asof_arrival import asof_join_arrival

    return asof_join_arrival(transactions, rates, probe_key="currency", version_key="id",
                             probe_time="timestamp", version_time="timestamp",
                             probe_arrival="arrival", version_arrival="arrival",
                             tiebreak=["seq"], version_columns=["rate", "seq"],
                             probe_columns=columns, match=match, counted=counted)


def asof_join_arrival(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each transaction converted with only the rates that had arrived before it did."""
    tx = _probes(spark, data_dir, ["id", "timestamp", "arrival", "amount", "currency"])
    j = match_rates_on_arrival(tx, tables.rates(spark, data_dir),
                               ["id", "timestamp", "arrival", "amount", "currency"])
    m = F.col("match")
    return j.select("id", "timestamp", "arrival", m["timestamp"].alias("rate_timestamp"),
                    m["seq"].alias("rate_seq"),
                    converted_amount(F.col("amount"), m).alias("amount"))


def conversion_restatements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Transactions whose conversion as known on arrival differs from the final one."""
    tx = tables.transactions(spark, data_dir).select("id", "timestamp", "currency", "amount",
                                                     "seq", "arrival")
    rt = tables.rates(spark, data_dir)
    final = match_rates(tx, rt, match="final")
    final = final.select("id", "timestamp", "currency", "amount", "arrival",
                         F.col("final.seq").alias("final_rate_seq"),
                         converted_amount(F.col("amount"), F.col("final")).alias("final_amount"))
    both = match_rates_on_arrival(final, rt, final.columns, match="known", counted=tx)
    return (both.where(~F.col("known.seq").eqNullSafe(F.col("final_rate_seq")))
            .select("id", "timestamp", "currency",
                    F.col("known.seq").alias("arrival_rate_seq"), "final_rate_seq",
                    converted_amount(F.col("amount"), F.col("known")).alias("arrival_amount"),
                    "final_amount"))


def record_watermarks(rates: DataFrame, transactions: DataFrame,
                      rate_delay: int, transaction_delay: int) -> DataFrame:
    """Transactions with the watermark in force when each one arrived, record by record.

    Both logs are merged in arrival order (rates first on equal arrival,
    then by offset); each input's watermark is its greatest event time so far
    minus its delay (0 before its first timed row), and a transaction sees
    the lower of the two as left by the records before it.
    """
    from vintage.operators.disorder import arrival_watermarks

    r = rates.select(F.lit(0).alias("side"), "arrival", "seq",
                     F.col("timestamp").alias("rate_time"),
                     F.lit(None).cast("long").alias("tx_time"),
                     F.lit(None).cast("long").alias("id"), F.lit(None).cast("long").alias("timestamp"),
                     F.lit(None).cast("long").alias("currency"), F.lit(None).cast("double").alias("amount"))
    t = transactions.select(F.lit(1).alias("side"), "arrival", "seq",
                            F.lit(None).cast("long").alias("rate_time"),
                            F.col("timestamp").alias("tx_time"), "id", "timestamp", "currency", "amount")
    log = r.unionByName(t)
    order = ["arrival", "side", "seq"]
    wr = arrival_watermarks(log, time="rate_time", order=order, delay=rate_delay,
                            bucket_width=60_000).drop("__wm_b", "lateness") \
        .withColumnRenamed("watermark", "rate_watermark")
    wt = arrival_watermarks(wr, time="tx_time", order=order, delay=transaction_delay,
                            bucket_width=60_000)
    return (wt.where(F.col("side") == 1)
            .select("id", "timestamp", "currency", "amount", "arrival", "seq",
                    F.least(F.coalesce("rate_watermark", F.lit(0)),
                            F.coalesce("watermark", F.lit(0))).alias("watermark_ms")))


def record_eager_conversion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each transaction converted the moment it arrived, one record at a time.

    A transaction sees the rates that had arrived before it (not later
    deliveries) and that its arrival-time watermark had not yet expired:
    rates live seven days from their timestamp, judged by the lower of the
    rate watermark (1 s delay) and the transaction watermark (3 s delay) as
    left by the records before it.  Late records are kept on both sides.
    """
    from vintage.schemas import RATE_WATERMARK_DELAY_MS, TRANSACTION_WATERMARK_DELAY_MS

    return convert_on_record_arrival(tables.rates(spark, data_dir),
                                     tables.transactions(spark, data_dir),
                                     RATE_WATERMARK_DELAY_MS, TRANSACTION_WATERMARK_DELAY_MS,
                                     SEVEN_DAYS_MS)


def convert_on_record_arrival(rates: DataFrame, transactions: DataFrame, rate_delay: int,
                              transaction_delay: int, ttl: int) -> DataFrame:
    """Record-by-record eager conversion of ``transactions`` against ``rates``."""
    probes = record_watermarks(rates, transactions, rate_delay, transaction_delay)
    j = match_rates_on_arrival(probes, rates, probes.columns, match="known")
    alive = F.when(F.col("known.timestamp") + ttl > F.col("watermark_ms"), F.col("known"))
    return j.select("id", "timestamp", "arrival", "watermark_ms",
                    alive["timestamp"].alias("rate_timestamp"),
                    converted_amount(F.col("amount"), alive).alias("amount"))
