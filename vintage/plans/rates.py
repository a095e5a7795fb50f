"""Rate-history jobs: version tables, point-in-time lookups and history reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vintage.operators.asof import asof_join
from vintage.operators.beliefs import belief_history
from vintage.operators.versions import upsert_versions, versions_as_of, with_neighbours
from vintage.schemas import DAY_MS, HOUR_MS, SEVEN_DAYS_MS
from vintage.sources import tables

# 2025-03-15T00:00:00Z, the instant of the point-in-time reports.
REPORT_INSTANT_MS = 1_741_996_800_000
# The reporting period: UTC days 2025-03-01 to 2025-03-28.
PERIOD_FIRST_DAY = "2025-03-01"
PERIOD_LAST_DAY = "2025-03-28"
# 2025-03-29T00:00:00Z, the end of the reporting period.
PERIOD_END_MS = 1_743_206_400_000


# Rate columns the history reports use; ``source`` is read only by feed reports.
_VERSION_COLUMNS = ["id", "timestamp", "rate", "seq", "arrival"]


def _versions(spark: SparkSession, data_dir: str) -> DataFrame:
    return tables.rates(spark, data_dir).select(*_VERSION_COLUMNS)


def _keyed(rates: DataFrame) -> DataFrame:
    return rates.where(F.col("id").isNotNull() & F.col("timestamp").isNotNull())


def _period_days() -> DataFrame:
    """Column expression source: the report days as an exploded date sequence."""
    return F.explode(F.sequence(F.lit(PERIOD_FIRST_DAY).cast("date"),
                                F.lit(PERIOD_LAST_DAY).cast("date")))


def _day_start_ms(day_col) -> F.Column:
    return F.unix_millis(day_col.cast("timestamp"))


def version_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """The rate log reduced to one version per currency and timestamp."""
    return upsert_versions(tables.rates(spark, data_dir))


def versions_as_of_query(spark: SparkSession, data_dir: str,
                         at: int = REPORT_INSTANT_MS) -> DataFrame:
    """Every currency's rate version in force at instant ``at``."""
    return versions_as_of(_versions(spark, data_dir), at) \
        .select("id", "timestamp", "rate", "seq")


def versions_as_of_known_at(spark: SparkSession, data_dir: str, at: int = REPORT_INSTANT_MS,
                            known_after_ms: int = HOUR_MS) -> DataFrame:
    """The rate in force at ``at`` as known ``known_after_ms`` later, and whether it was revised."""
    rt = _versions(spark, data_dir)
    known = versions_as_of(rt, at, known_at=at + known_after_ms)
    final = versions_as_of(rt, at).select("id", F.col("seq").alias("final_seq"))
    return (known.join(final, "id", "left")
            .select("id", "timestamp", "rate", "seq",
                    (~F.col("final_seq").eqNullSafe(F.col("seq"))).alias("revised")))


def closing_rates_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per currency and report day, the version in force at the day's last millisecond.

    The log is first reduced to the last version of each currency and day. The
    probes (one per currency and report day) are as-of joined to those.
    """
    last = F.max_by(F.struct("timestamp", "rate", "arrival", "seq"), F.struct("timestamp", "arrival", "seq"))
    rt = (_keyed(tables.rates(spark, data_dir)).groupBy("id", F.floor(F.col("timestamp") / DAY_MS))
          .agg(last.alias("last")).select("id", "last.*"))
    ids = rt.select("id").distinct()
    probes = ids.select("id", _period_days().alias("day")) \
        .withColumn("at", _day_start_ms(F.date_add("day", 1)) - 1)
    j = asof_join(probes, rt, probe_key="id", version_key="id", probe_time="at",
                  version_time="timestamp", tiebreak=["arrival", "seq"],
                  version_columns=["timestamp", "rate"], how="inner", bucket_width=DAY_MS)
    return j.select("id", "day", F.col("match.timestamp").alias("rate_timestamp"),
                    F.col("match.rate").alias("rate"))


def rate_validity_intervals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rate versions as validity intervals ``[valid_from, valid_to)`` with their expiry."""
    v = upsert_versions(_versions(spark, data_dir)).select("id", "timestamp", "rate", "seq")
    n = with_neighbours(v)
    return n.select("id", F.col("timestamp").alias("valid_from"),
                    F.col("next.timestamp").alias("valid_to"),
                    (F.col("timestamp") + SEVEN_DAYS_MS).alias("expires"), "rate", "seq")


def rate_bitemporal_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which rate was believed to hold for which time, and from when until when that was believed."""
    return (belief_history(_versions(spark, data_dir), ["rate", "seq"])
            .select("id", "valid_from", "valid_to", "known_from", "known_to", "rate", "seq"))


def rate_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every rate version beside the one before it, with the relative change."""
    v = upsert_versions(_versions(spark, data_dir)).select("id", "timestamp", "rate")
    n = with_neighbours(v, fields=["rate"])
    prev_rate = F.col("prev.rate")
    rel = F.when(prev_rate != 0, F.col("rate") / prev_rate - 1)
    return n.select("id", "timestamp", "rate", F.col("prev.timestamp").alias("prev_timestamp"),
                    prev_rate.alias("prev_rate"), rel.alias("rel_change"))


def _distinct_times(spark: SparkSession, data_dir: str) -> DataFrame:
    return _keyed(tables.rates(spark, data_dir)).select("id", "timestamp").distinct()


def rate_gap_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per currency: versions, first and last, the longest gap and gaps of seven days or more."""
    n = with_neighbours(_distinct_times(spark, data_dir))
    gap = F.col("next.timestamp") - F.col("timestamp")
    return (n.groupBy("id")
            .agg(F.count(F.lit(1)).alias("versions"), F.min("timestamp").alias("first_ts"),
                 F.max("timestamp").alias("last_ts"), F.max(gap).alias("max_gap_ms"),
                 F.count(F.when(gap >= SEVEN_DAYS_MS, 1)).alias("long_gaps")))


def rate_outages(spark: SparkSession, data_dir: str, period_end: int = PERIOD_END_MS) -> DataFrame:
    """Periods in which a currency has no rate younger than seven days."""
    n = with_neighbours(_distinct_times(spark, data_dir))
    start = F.col("timestamp") + SEVEN_DAYS_MS
    nxt = F.col("next.timestamp")
    closed = nxt.isNotNull() & (nxt - F.col("timestamp") > SEVEN_DAYS_MS)
    still_open = nxt.isNull() & (start < period_end)
    return (n.where(closed | still_open)
            .select("id", start.alias("outage_start"), nxt.alias("outage_end"),
                    (nxt - start).alias("duration_ms")))


def retained_versions_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per currency and report day, how many versions a seven-day lifetime keeps alive.

    A version is alive at the ends of seven days, the first of them the day in
    which it falls (a version at midnight belongs to the day that ends then).
    So versions are counted per day first, and the counts are spread.
    """
    first = F.to_date(F.timestamp_millis(F.col("timestamp") - 1))
    new = _distinct_times(spark, data_dir).groupBy("id", first.alias("first")).agg(F.count(F.lit(1)).alias("n"))
    days = new.select("id", "n", F.explode(F.sequence("first", F.date_add("first", 6))).alias("day"))
    return (days.where(F.col("day").between(F.lit(PERIOD_FIRST_DAY).cast("date"),
                                            F.lit(PERIOD_LAST_DAY).cast("date")))
            .groupBy("id", "day").agg(F.sum("n").alias("live")))


def feed_name(source: str = "source"):
    """Feed name with case and surrounding white space removed."""
    return F.lower(F.regexp_replace(source, r"^\s+|\s+$", ""))


def rate_source_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per rate feed: rows, null keys, null and non-positive rates, distinct versions."""
    rt = tables.rates(spark, data_dir)
    keyed = F.col("id").isNotNull() & F.col("timestamp").isNotNull()
    return (rt.groupBy(feed_name().alias("feed"))
            .agg(F.count(F.lit(1)).alias("rows"),
                 F.count(F.when(~keyed, 1)).alias("null_keys"),
                 F.count(F.when(F.col("rate").isNull(), 1)).alias("null_rates"),
                 F.count(F.when(F.col("rate") <= 0, 1)).alias("nonpositive_rates"),
                 F.count_distinct(F.when(keyed, F.struct("id", "timestamp"))).alias("versions")))


def rate_feed_deviation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per feed and currency, how far its rates lie from the latest rate of any other feed.

    The latest quotes of two different feeds are kept for each currency and
    time. Where a quote has no peer at its own time, the peer is from the last
    earlier time that another feed quoted. Of a run of times at which one feed
    quotes alone only the last is looked up, so one as-of join finds it.
    """
    rt = tables.rates(spark, data_dir).withColumn("feed", feed_name()).where("rate > 0 and feed is not null")
    quotes = upsert_versions(rt.select("feed", "id", "timestamp", "rate", "arrival", "seq"), key=["feed", "id"])
    latest_first = F.sort_array(F.collect_list(F.struct("arrival", "seq", "feed", "rate")), asc=False)
    times = (quotes.groupBy("id", "timestamp").agg(latest_first.alias("q"))     # one quote of each feed at most
             .select("id", "timestamp", F.get("q", F.lit(0)).alias("a"), F.get("q", F.lit(1)).alias("b")))
    follows = F.col("next.b").isNull() & (F.col("next.a.feed") == F.col("a.feed"))
    ends = (with_neighbours(times, fields=["a", "b"])
            .where(F.col("b").isNotNull() | F.col("next").isNull() | ~follows).select("id", "timestamp", "a", "b"))

    def other(row: str) -> F.Column:
        """The latest quote at a time that is not the feed's own."""
        return F.when(F.col(f"{row}.a.feed") != F.col("feed"), F.col(f"{row}.a.rate")).otherwise(F.col(f"{row}.b.rate"))

    same = times.select("id", "timestamp", F.struct("a", "b").alias("now"))
    probes = (quotes.join(same, ["id", "timestamp"])
              .select("feed", "id", "rate", other("now").alias("peer"), (F.col("timestamp") - 1).alias("before")))
    # One millisecond less, as the probes are one early.
    found = asof_join(probes, ends, probe_key="id", version_key="id", probe_time="before", version_time="timestamp",
                      max_age=SEVEN_DAYS_MS - 1)
    deviation = F.abs(F.col("rate") / F.coalesce("peer", other("match")) - 1)
    return (found.groupBy("feed", "id")
            .agg(F.count(F.lit(1)).alias("quotes"), F.count(deviation).alias("compared"),
                 F.avg(deviation).alias("mean_deviation"), F.max(deviation).alias("max_deviation")))


def rate_corrections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rate versions delivered more than once: first and final value and the delay."""
    rt = _keyed(tables.rates(spark, data_dir))
    deliveries = rt.groupBy("id", "timestamp", "seq").agg(F.max("arrival").alias("arrival"),
                                                          F.first("rate").alias("rate"))
    order = F.struct("arrival", "seq")
    row = F.struct("seq", "rate")
    g = (deliveries.groupBy("id", "timestamp")
         .agg(F.count(F.lit(1)).alias("deliveries"),
              F.min_by(row, order).alias("first"), F.max_by(row, order).alias("last"),
              (F.max("arrival") - F.min("arrival")).alias("delay_ms"))
         .where(F.col("deliveries") >= 2))
    return g.select("id", "timestamp", "deliveries",
                    F.col("first.seq").alias("first_seq"), F.col("first.rate").alias("first_rate"),
                    F.col("last.seq").alias("last_seq"), F.col("last.rate").alias("last_rate"),
                    "delay_ms",
                    (~F.col("first.rate").eqNullSafe(F.col("last.rate"))).alias("changed"))


def _rated_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    rt = _keyed(_versions(spark, data_dir)).where(F.col("rate").isNotNull())
    return upsert_versions(rt).select("id", "timestamp", "rate")


def rate_candles_hourly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hourly open, high, low and close rate per currency from the corrected history."""
    v = _rated_versions(spark, data_dir)
    hour = (F.col("timestamp") - F.pmod("timestamp", F.lit(HOUR_MS)))
    return (v.groupBy("id", hour.alias("hour_start"))
            .agg(F.min_by("rate", "timestamp").alias("open"), F.max("rate").alias("high"),
                 F.min("rate").alias("low"), F.max_by("rate", "timestamp").alias("close"),
                 F.count(F.lit(1)).alias("versions")))


def time_weighted_average_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per currency and report day, the time-weighted average of the step-function rate.

    Each version holds from its timestamp to the next version's; its interval
    is cut into the report days it overlaps, and per day the rate integral is
    divided by the covered time.
    """
    v = with_neighbours(_rated_versions(spark, data_dir))
    period_start = _day_start_ms(F.lit(PERIOD_FIRST_DAY).cast("date"))
    lo = F.greatest(F.col("timestamp"), period_start)
    hi = F.least(F.coalesce(F.col("next.timestamp"), F.lit(PERIOD_END_MS)), F.lit(PERIOD_END_MS))
    live = v.where(lo < hi).select("id", "rate", lo.alias("lo"), hi.alias("hi"))
    days = live.select("*", F.explode(F.sequence(F.to_date(F.timestamp_millis("lo")),
                                                 F.to_date(F.timestamp_millis(F.col("hi") - 1))))
                       .alias("day"))
    d0 = _day_start_ms(F.col("day"))
    span = F.least("hi", d0 + DAY_MS) - F.greatest("lo", d0)
    return (days.select("id", "day", "rate", span.alias("ms"))
            .groupBy("id", "day")
            .agg(F.sum("ms").alias("covered_ms"), F.sum(F.col("ms") * F.col("rate")).alias("area"))
            .select("id", "day", "covered_ms", (F.col("area") / F.col("covered_ms")).alias("twar")))


def cross_rates_as_of(spark: SparkSession, data_dir: str, at: int = REPORT_INSTANT_MS) -> DataFrame:
    """Cross rates between every ordered pair of listed currencies at instant ``at``.

    The output is all pairs by definition, so its size is the square of the
    currency list.
    """
    listed = tables.currencies(spark, data_dir).select("currency").distinct()
    at_t = versions_as_of(_versions(spark, data_dir), at).select("id", "rate")
    usable = (listed.join(at_t, listed.currency == at_t.id, "inner")
              .where(F.col("rate").isNotNull() & (F.col("rate") != 0))
              .select("currency", "rate"))
    a = usable.select(F.col("currency").alias("from_currency"), F.col("rate").alias("ra"))
    b = usable.select(F.col("currency").alias("to_currency"), F.col("rate").alias("rb"))
    return (a.crossJoin(b).where(F.col("from_currency") != F.col("to_currency"))
            .select("from_currency", "to_currency", (F.col("ra") / F.col("rb")).alias("cross_rate")))
