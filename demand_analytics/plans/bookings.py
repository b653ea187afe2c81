"""Booking jobs: each reads the raw tables under ``root`` and runs one chain of
operators. Every function takes ``(spark, root, ...)`` and returns a DataFrame;
parameters have the defaults the dashboard and pipeline use.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from demand_analytics.operators import cleaning, history, kpis, stays
from demand_analytics.sources.files import parquet_roundtrip, write_parquet
from demand_analytics.sources.tables import read_table
from demand_analytics.session import scratch_path


def _bookings(spark: SparkSession, root: str, typed: bool = True) -> DataFrame:
    df = read_table(spark, root, "bookings")
    return cleaning.parse_booking_dates(df) if typed else df


def parse_booking_dates(spark: SparkSession, root: str) -> DataFrame:
    """Typed dates for every extract row, with a count of dates that failed to parse."""
    df = cleaning.parse_booking_dates(read_table(spark, root, "bookings"), with_bad_count=True)
    return df.select("booking_id", "snapshot_at", "booked_on", "check_in", "registered_on", "check_out",
                     "bad_dates")


def dedupe_bookings_first(spark: SparkSession, root: str) -> DataFrame:
    """The first extract of each reservation, raw columns unchanged."""
    df = cleaning.dedupe_first(read_table(spark, root, "bookings"))
    return df.select("booking_id", "snapshot_at", "status_id", "rooms", "nights", "fare")


def non_negative_bookings(spark: SparkSession, root: str) -> DataFrame:
    """Extract rows whose five counts are present and non-negative."""
    df = cleaning.filter_non_negative(read_table(spark, root, "bookings"))
    return df.select("booking_id", *cleaning.COUNT_MEASURES)


def normalize_agency_city(spark: SparkSession, root: str, corrections=None) -> DataFrame:
    """Each agency's city reduced to a spelling-independent key."""
    df = cleaning.normalize_city(read_table(spark, root, "agencies"), corrections)
    return df.select("agency_id", "city_name", "city_key")


def trim_booking_outliers(spark: SparkSession, root: str, pct: float = 0.01) -> DataFrame:
    """Non-negative extract rows inside the exact central quantiles of every count."""
    base = cleaning.filter_non_negative(read_table(spark, root, "bookings"))
    kept, bounds = cleaning.trim_outliers(base, cleaning.COUNT_MEASURES, pct)
    nights = bounds.filter(F.col("measure") == "nights").select(
        F.struct(F.col("lo").alias("lo"), F.col("hi").alias("hi")).alias("b")).scalar()
    return kept.select("booking_id", *cleaning.COUNT_MEASURES,
                       nights.getField("lo").alias("nights_lo"), nights.getField("hi").alias("nights_hi"))


def trim_booking_outliers_approx(spark: SparkSession, root: str, pct: float = 0.01,
                                 accuracy: int = 10000) -> DataFrame:
    """Bounds from approximate quantiles, one row per measure, with the rows kept."""
    base = cleaning.filter_non_negative(read_table(spark, root, "bookings"))
    kept, bounds = cleaning.trim_outliers(base, cleaning.COUNT_MEASURES, pct, approximate=True,
                                          accuracy=accuracy)
    return bounds.select("measure", "lo", "hi", kept.agg(F.count(F.lit(1))).scalar().alias("kept"))


def booking_status_history_job(spark: SparkSession, root: str, target: str | None = None) -> DataFrame:
    """Add the extracts under ``root`` to what ``target`` knows of them, and write every reservation's status history.

    ``target`` keeps the statuses that each extract showed, which is all that a late extract
    needs to find its place between earlier ones; one that comes again changes nothing.
    """
    target = target or scratch_path(spark, "status-observations")
    history.observed_statuses(read_table(spark, root, "bookings")).write.mode("append").parquet(target)
    path = scratch_path(spark, "status-history")
    write_parquet(history.status_versions(spark.read.parquet(target)), path)
    return spark.read.parquet(path)


def repair_guest_count(spark: SparkSession, root: str) -> DataFrame:
    df = cleaning.repair_guest_count(read_table(spark, root, "bookings"))
    return df.select("booking_id", "guests", "adults", "children")


def valid_bookings_filter(spark: SparkSession, root: str) -> DataFrame:
    df = cleaning.filter_valid_bookings(_bookings(spark, root))
    return df.select("booking_id", "rooms", "status_id", "check_in", "check_out")


def slice_bookings(spark: SparkSession, root: str, start=None, end=None, property_ids=None,
                   channel_ids=None, agency_ids=None) -> DataFrame:
    df = cleaning.slice_bookings(_bookings(spark, root), start, end, property_ids, channel_ids, agency_ids)
    return df.select("booking_id", "check_in", "property_id", "channel_id", "agency_id")


def sanitize_fares(spark: SparkSession, root: str, mode: str = "null") -> DataFrame:
    df = cleaning.sanitize_non_finite(read_table(spark, root, "bookings"), "fare", mode)
    return df.select("booking_id", "fare")


def _dimensions(spark: SparkSession, root: str):
    return (read_table(spark, root, "channels"), read_table(spark, root, "properties"),
            read_table(spark, root, "agencies"), read_table(spark, root, "booking_statuses"))


def enrich_bookings(spark: SparkSession, root: str) -> DataFrame:
    df = cleaning.enrich_bookings(read_table(spark, root, "bookings"), *_dimensions(spark, root))
    return df.select("booking_id", "channel_name", "property_name", "rooms_total", "agency_name",
                     "city_name", "status_name")


CLEAN_COLUMNS = ("booking_id", "snapshot_at", "booked_on", "check_in", "registered_on", "check_out",
                 "guests", "adults", "children", "nights", "rooms", "property_id", "channel_id",
                 "agency_id", "status_id", "channel_name", "property_name", "agency_name", "city_key",
                 "status_name")


def _reliable_checkpoint(df: DataFrame) -> DataFrame:
    """Write ``df`` to the shared checkpoint folder and continue from the files."""
    return parquet_roundtrip(df.sparkSession, df, scratch_path(df.sparkSession, "first-extracts"))


def cleaned_bookings(spark: SparkSession, root: str, pct: float | None = 0.01,
                     checkpoint: bool = True) -> DataFrame:
    """The cleaned booking table.

    With ``checkpoint`` the deduplicated extracts are written to the shared
    checkpoint folder before the quantile trim, so the shuffle of the raw
    extracts runs once and feeds both the bounds and the filter, and a lost
    executor does not send later stages back to the raw scan.
    """
    return cleaning.clean_bookings(read_table(spark, root, "bookings"), *_dimensions(spark, root), pct=pct,
                                   materialize=_reliable_checkpoint if checkpoint else None)


def booking_cleaning_job(spark: SparkSession, root: str, output: str | None = None,
                         pct: float | None = 0.01) -> DataFrame:
    """Clean raw extracts into one typed, enriched row per reservation and write
    them as Parquet at ``output`` (overwritten on rerun). Returns the written table.

    Writing cuts the lineage: later jobs read the cleaned files instead of
    recomputing the dedupe and quantile trim, and a lost executor only re-runs
    tasks of the current stage.
    """
    output = output or scratch_path(spark, "clean-bookings")
    write_parquet(cleaned_bookings(spark, root, pct), output)
    return spark.read.parquet(output).select(*CLEAN_COLUMNS)


def booking_intake_job(spark: SparkSession, feed: DataFrame, statuses: DataFrame, rejected: str | None = None) -> DataFrame:
    """Type a feed of booking records and return those with a check-in date; the others are
    written to ``rejected``."""
    typed = parquet_roundtrip(spark, cleaning.intake(feed, statuses), scratch_path(spark, "booking-intake"))
    write_parquet(typed.filter(F.col("check_in").isNull()), rejected or scratch_path(spark, "bookings-without-check-in"))
    return typed.filter(F.col("check_in").isNotNull())


def booking_pace_job(spark: SparkSession, root: str) -> DataFrame:
    """How early each property's nights fill up, from the cleaned bookings."""
    return kpis.booking_pace(cleaned_bookings(spark, root))


def expand_stay_nights(spark: SparkSession, root: str, max_nights: int | None = None) -> DataFrame:
    df = stays.expand_stays(_bookings(spark, root), max_nights)
    return df.select("booking_id", "ds", "rooms", "guests", "adults", "children")


def prorate_booking_revenue(spark: SparkSession, root: str) -> DataFrame:
    df = stays.prorate_revenue(_bookings(spark, root))
    return df.select("booking_id", "ds", "rooms", "revenue")


def daily_occupancy(spark: SparkSession, root: str) -> DataFrame:
    """Gap-free nightly rooms and guests per property."""
    return stays.daily_occupancy(_bookings(spark, root), ["property_id"])


def daily_kpis(spark: SparkSession, root: str, capacity=kpis.DEFAULT_CAPACITY) -> DataFrame:
    return kpis.daily_kpis(_bookings(spark, root), capacity)


def period_kpis(spark: SparkSession, root: str, freqs=("D", "W", "M"),
                capacity=kpis.DEFAULT_CAPACITY) -> DataFrame:
    """Daily KPIs rolled up to each frequency in ``freqs``, stacked.

    The roll-ups share one daily aggregate: Spark plans its shuffle once.
    """
    daily = kpis.daily_kpis(_bookings(spark, root), capacity).select("ds", "room_nights", "revenue")
    out = None
    for freq in freqs:
        part = kpis.period_kpis(daily, freq, capacity)
        out = part if out is None else out.unionByName(part)
    return out


def summary_kpis(spark: SparkSession, root: str, capacity=kpis.DEFAULT_CAPACITY) -> DataFrame:
    return kpis.summary_kpis(_bookings(spark, root), capacity)


def status_rates(spark: SparkSession, root: str) -> DataFrame:
    return kpis.status_rates(_bookings(spark, root), read_table(spark, root, "booking_statuses"))


def booking_volume(spark: SparkSession, root: str, freqs=("D", "W", "M")) -> DataFrame:
    df = _bookings(spark, root)
    out = None
    for freq in freqs:
        part = kpis.booking_volume(df, freq)
        out = part if out is None else out.unionByName(part)
    return out


def lead_time_histogram(spark: SparkSession, root: str, bins: int = 30) -> DataFrame:
    return kpis.lead_time_histogram(_bookings(spark, root), bins)


def stay_length_summary(spark: SparkSession, root: str) -> DataFrame:
    return kpis.stay_length_summary(read_table(spark, root, "bookings"))


def trailing_180_days(spark: SparkSession, root: str, days: int = 180) -> DataFrame:
    return kpis.trailing_days(_bookings(spark, root), days).select("booking_id", "check_in")


def slice_domains(spark: SparkSession, root: str) -> DataFrame:
    return kpis.slice_domains(_bookings(spark, root), read_table(spark, root, "properties"),
                              read_table(spark, root, "channels"), read_table(spark, root, "agencies"))


def table_profile(spark: SparkSession, root: str, table: str = "bookings") -> DataFrame:
    return kpis.table_profile(read_table(spark, root, table))


def kpi_dashboard_job(spark: SparkSession, root: str, freq: str = "W", capacity=kpis.DEFAULT_CAPACITY,
                      start=None, end=None, property_ids=None, channel_ids=None,
                      agency_ids=None) -> DataFrame:
    """Weekly (or daily, monthly) KPIs for a slice of reservations.

    One row per reservation (its first extract) is sliced by check-in and ids,
    then prorated over its nights and rolled up to the period.
    """
    df = cleaning.parse_booking_dates(cleaning.dedupe_first(read_table(spark, root, "bookings")))
    df = cleaning.slice_bookings(df, start, end, property_ids, channel_ids, agency_ids)
    daily = kpis.daily_kpis(df, capacity).select("ds", "room_nights", "revenue")
    out = kpis.period_kpis(daily, freq, capacity)
    label = {"W": "week_end", "M": "month_end", "D": "ds"}[freq.upper()]
    return out.select(F.col("period_end").alias(label), "room_nights", "revenue", "occupancy_pct", "adr",
                      "revpar")


def property_monthly_kpis(spark: SparkSession, root: str, freq: str = "M", start=None, end=None,
                          property_ids=None, channel_ids=None, agency_ids=None) -> DataFrame:
    """Monthly (or daily, weekly) KPIs per property against that property's own
    room capacity.

    One row per reservation (its first extract) is sliced, joined to the small
    property table for ``rooms_total``, prorated over its nights
    and rolled up per property and period. Periods between a property's first
    and last occupied ones that hold nothing are zeros. A property with no
    rooms on record has null occupancy and RevPAR.
    """
    df = cleaning.parse_booking_dates(cleaning.dedupe_first(read_table(spark, root, "bookings")))
    df = cleaning.slice_bookings(df, start, end, property_ids, channel_ids, agency_ids)
    capacity = read_table(spark, root, "properties").select("property_id", "rooms_total")
    df = df.filter(F.col("property_id").isNotNull()).join(capacity, "property_id", "left")
    keys = ["property_id", "rooms_total"]
    daily = kpis.daily_kpis(df, "rooms_total", keys).select(*keys, "ds", "room_nights", "revenue")
    out = kpis.period_kpis(daily, freq, "rooms_total", keys)
    return out.select("property_id", "period_end", "rooms_total", "room_nights", "revenue", "occupancy_pct",
                      "adr", "revpar")


# Reference SQL (DuckDB dialect, tables registered as views under their names)
# stating what several of the queries above return; the tests compare each
# query with its statement.

TYPED_BOOKINGS_SQL = """
WITH b AS (
  SELECT *,
    CASE WHEN regexp_full_match(check_in, '[0-9]{8}') THEN try_strptime(check_in, '%Y%m%d')::DATE END AS ci,
    CASE WHEN regexp_full_match(check_out, '[0-9]{8}') THEN try_strptime(check_out, '%Y%m%d')::DATE END AS co,
    CASE WHEN regexp_full_match(registered_on, '[0-9]{8}') THEN try_strptime(registered_on, '%Y%m%d')::DATE END AS ro,
    CASE WHEN regexp_full_match(booked_on::VARCHAR, '[0-9]{8}')
         THEN try_strptime(booked_on::VARCHAR, '%Y%m%d')::DATE END AS bo
  FROM bookings),
k AS (
  SELECT * FROM b
  WHERE nights IS NOT NULL AND rooms IS NOT NULL AND fare IS NOT NULL AND isfinite(fare)
    AND nights > 0 AND ci IS NOT NULL),
kn AS (
  SELECT booking_id, (ci + i::INTEGER)::DATE AS ds, rooms, fare / nights AS revenue
  FROM (SELECT *, unnest(range(nights)) AS i FROM k))
"""

PARSE_BOOKING_DATES_SQL = TYPED_BOOKINGS_SQL + """
SELECT booking_id,
  CASE WHEN regexp_full_match(snapshot_at, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}')
       THEN try_strptime(snapshot_at, '%Y-%m-%d %H:%M:%S') END AS snapshot_at,
  bo AS booked_on, ci AS check_in, ro AS registered_on, co AS check_out,
  ((check_in IS NOT NULL AND check_in <> '' AND ci IS NULL)::INT
   + (registered_on IS NOT NULL AND registered_on <> '' AND ro IS NULL)::INT
   + (check_out IS NOT NULL AND check_out <> '' AND co IS NULL)::INT
   + (booked_on IS NOT NULL AND bo IS NULL)::INT) AS bad_dates
FROM b
"""

NON_NEGATIVE_BOOKINGS_SQL = """
SELECT booking_id, guests, adults, children, nights, rooms FROM bookings
WHERE guests >= 0 AND adults >= 0 AND children >= 0 AND nights >= 0 AND rooms >= 0
"""

REPAIR_GUEST_COUNT_SQL = """
SELECT booking_id,
  CASE WHEN guests < adults + children THEN adults + children ELSE guests END AS guests, adults, children
FROM bookings
"""

VALID_BOOKINGS_FILTER_SQL = TYPED_BOOKINGS_SQL + """
SELECT booking_id, rooms, status_id, ci AS check_in, co AS check_out FROM b
WHERE NOT coalesce(rooms = 0, false) AND NOT (coalesce(status_id = 2, false) AND (ci IS NULL OR co IS NULL))
"""

SANITIZE_FARES_SQL = """
SELECT booking_id, CASE WHEN isfinite(fare) THEN fare END AS fare FROM bookings
"""

ENRICH_BOOKINGS_SQL = """
SELECT b.booking_id, c.channel_name, p.property_name, p.rooms_total, a.agency_name, a.city_name, s.status_name
FROM bookings b
LEFT JOIN channels c USING (channel_id) LEFT JOIN properties p USING (property_id)
LEFT JOIN agencies a USING (agency_id) LEFT JOIN booking_statuses s USING (status_id)
"""

EXPAND_STAY_NIGHTS_SQL = TYPED_BOOKINGS_SQL + """
SELECT booking_id, (ci + i::INTEGER)::DATE AS ds, rooms, guests, adults, children
FROM (SELECT *, unnest(range(co - ci)) AS i FROM b WHERE ci IS NOT NULL AND co IS NOT NULL AND ci < co)
"""

PRORATE_BOOKING_REVENUE_SQL = TYPED_BOOKINGS_SQL + """
SELECT booking_id, ds, rooms, revenue FROM kn
"""

DAILY_OCCUPANCY_SQL = TYPED_BOOKINGS_SQL + """,
n AS (SELECT property_id, (ci + i::INTEGER)::DATE AS ds, rooms, guests, adults, children
      FROM (SELECT *, unnest(range(co - ci)) AS i FROM b
            WHERE ci IS NOT NULL AND co IS NOT NULL AND ci < co AND property_id IS NOT NULL)),
d AS (SELECT property_id, ds, sum(coalesce(rooms, 0)) AS rooms, sum(coalesce(guests, 0)) AS guests,
             sum(coalesce(adults, 0)) AS adults, sum(coalesce(children, 0)) AS children
      FROM n GROUP BY ALL),
cal AS (SELECT property_id, unnest(range(min(ds), max(ds) + INTERVAL 1 DAY, INTERVAL 1 DAY))::DATE AS ds
        FROM d GROUP BY property_id)
SELECT cal.property_id, cal.ds, coalesce(rooms, 0) AS rooms, coalesce(guests, 0) AS guests,
       coalesce(adults, 0) AS adults, coalesce(children, 0) AS children
FROM cal LEFT JOIN d USING (property_id, ds)
"""

DAILY_KPIS_SQL = TYPED_BOOKINGS_SQL + """
SELECT ds, sum(rooms) AS room_nights, sum(revenue) AS revenue, 100.0 * sum(rooms) / 735 AS occupancy_pct,
       CASE WHEN sum(rooms) = 0 THEN 0 ELSE sum(revenue) / sum(rooms) END AS adr, sum(revenue) / 735 AS revpar
FROM kn GROUP BY ds
"""

PERIOD_KPIS_SQL = TYPED_BOOKINGS_SQL + """,
d AS (SELECT ds, sum(rooms) AS rn, sum(revenue) AS rev FROM kn GROUP BY ds),
lab AS (
  SELECT 'D' AS freq, ds AS period_end, rn, rev FROM d
  UNION ALL SELECT 'W', (ds + (6 - (isodow(ds) - 1))::INTEGER)::DATE, rn, rev FROM d
  UNION ALL SELECT 'M', last_day(ds), rn, rev FROM d),
bounds AS (SELECT min(ds) AS lo, max(ds) AS hi FROM d),
cal AS (
  SELECT 'D' AS freq, unnest(range(lo, hi + INTERVAL 1 DAY, INTERVAL 1 DAY))::DATE AS period_end FROM bounds
  UNION ALL SELECT 'W', unnest(range((lo + (6 - (isodow(lo) - 1))::INTEGER)::DATE, (hi + (6 - (isodow(hi) - 1))::INTEGER)::DATE
                                     + INTERVAL 1 DAY, INTERVAL 7 DAY))::DATE FROM bounds
  UNION ALL SELECT 'M', last_day(unnest(range(date_trunc('month', lo), date_trunc('month', hi) + INTERVAL 1 DAY,
                                              INTERVAL 1 MONTH))) FROM bounds),
agg AS (SELECT freq, period_end, sum(rn) AS room_nights, sum(rev) AS revenue FROM lab GROUP BY ALL),
j AS (SELECT cal.freq, cal.period_end, coalesce(room_nights, 0) AS room_nights, coalesce(revenue, 0) AS revenue,
             CASE cal.freq WHEN 'D' THEN 1 WHEN 'W' THEN 7 ELSE day(last_day(cal.period_end)) END AS days
      FROM cal LEFT JOIN agg USING (freq, period_end))
SELECT freq, period_end, room_nights, revenue, 100.0 * room_nights / (735 * days) AS occupancy_pct,
       CASE WHEN room_nights = 0 THEN 0 ELSE revenue / room_nights END AS adr, revenue / (735 * days) AS revpar
FROM j
"""

SUMMARY_KPIS_SQL = TYPED_BOOKINGS_SQL + """,
s AS (SELECT count(*) AS bookings, coalesce(sum(nights * rooms), 0) AS room_nights,
             coalesce(max(ci) - min(ci) + 1, 0) AS span_days, sum(fare) AS fare, avg(nights) AS mean_nights FROM k)
SELECT bookings, room_nights, span_days,
  CASE WHEN span_days = 0 THEN 0 ELSE 100.0 * room_nights / (735 * span_days) END AS occupancy_pct,
  CASE WHEN room_nights = 0 THEN 0 ELSE fare / room_nights END AS adr,
  (CASE WHEN room_nights = 0 THEN 0 ELSE fare / room_nights END)
   * (CASE WHEN span_days = 0 THEN 0 ELSE 100.0 * room_nights / (735 * span_days) END) / 100 AS revpar,
  coalesce(mean_nights, 0) AS mean_nights
FROM s
"""

STATUS_RATES_SQL = TYPED_BOOKINGS_SQL + """
SELECT count(*) AS rows,
  CASE WHEN count(*) = 0 THEN 0 ELSE 100.0 * count(*) FILTER (WHERE lower(s.status_name) LIKE '%cancel%') / count(*) END AS cancel_pct,
  CASE WHEN count(*) = 0 THEN 0 ELSE 100.0 * count(*) FILTER (WHERE lower(s.status_name) LIKE '%no show%') / count(*) END AS no_show_pct
FROM k LEFT JOIN booking_statuses s USING (status_id)
"""

BOOKING_VOLUME_SQL = TYPED_BOOKINGS_SQL + """,
lab AS (SELECT 'D' AS freq, ci AS period_end, * FROM b WHERE ci IS NOT NULL
        UNION ALL BY NAME SELECT 'W' AS freq, (ci + (6 - (isodow(ci) - 1))::INTEGER)::DATE AS period_end, * FROM b WHERE ci IS NOT NULL
        UNION ALL BY NAME SELECT 'M' AS freq, last_day(ci) AS period_end, * FROM b WHERE ci IS NOT NULL)
SELECT freq, period_end, count(*) AS bookings, count(DISTINCT booking_id) AS distinct_bookings,
       sum(CASE WHEN nights > 0 AND rooms > 0 THEN nights * rooms ELSE 0 END) AS room_nights
FROM lab GROUP BY ALL
"""

TRAILING_180_DAYS_SQL = TYPED_BOOKINGS_SQL + """
SELECT booking_id, ci AS check_in FROM b
WHERE ci BETWEEN (SELECT max(ci) FROM b) - 180 AND (SELECT max(ci) FROM b)
"""

STAY_LENGTH_SUMMARY_SQL = """
WITH v AS (SELECT nights FROM bookings WHERE nights > 0),
q AS (SELECT count(*) AS n, quantile_cont(nights, 0.25) AS q1, quantile_cont(nights, 0.5) AS median,
             quantile_cont(nights, 0.75) AS q3, avg(nights) AS mean FROM v),
w AS (SELECT min(nights) FILTER (WHERE nights >= q1 - 1.5 * (q3 - q1)) AS whisker_lo,
             max(nights) FILTER (WHERE nights <= q3 + 1.5 * (q3 - q1)) AS whisker_hi FROM v, q)
SELECT n, q1, median, q3, whisker_lo, whisker_hi,
       (SELECT count(*) FROM v WHERE nights < whisker_lo OR nights > whisker_hi) AS outliers, mean
FROM q, w
"""

TRIM_BOOKING_OUTLIERS_SQL = """
WITH nn AS (SELECT * FROM bookings
            WHERE guests >= 0 AND adults >= 0 AND children >= 0 AND nights >= 0 AND rooms >= 0),
q AS (SELECT quantile_cont(guests, 0.005) gl, quantile_cont(guests, 0.995) gh,
             quantile_cont(adults, 0.005) al, quantile_cont(adults, 0.995) ah,
             quantile_cont(children, 0.005) cl, quantile_cont(children, 0.995) ch,
             quantile_cont(nights, 0.005) nl, quantile_cont(nights, 0.995) nh,
             quantile_cont(rooms, 0.005) rl, quantile_cont(rooms, 0.995) rh FROM nn)
SELECT booking_id, guests, adults, children, nights, rooms, nl AS nights_lo, nh AS nights_hi
FROM nn, q
WHERE guests BETWEEN gl AND gh AND adults BETWEEN al AND ah AND children BETWEEN cl AND ch
  AND nights BETWEEN nl AND nh AND rooms BETWEEN rl AND rh
"""

KPI_DASHBOARD_SQL = """
WITH f AS (
  SELECT * FROM bookings
  QUALIFY row_number() OVER (PARTITION BY booking_id ORDER BY
    CASE WHEN regexp_full_match(snapshot_at, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}')
         THEN try_strptime(snapshot_at, '%Y-%m-%d %H:%M:%S') END ASC NULLS LAST, hash(booking_id)) = 1),
b AS (SELECT *, CASE WHEN regexp_full_match(check_in, '[0-9]{8}') THEN try_strptime(check_in, '%Y%m%d')::DATE END AS ci FROM f),
k AS (SELECT * FROM b WHERE nights IS NOT NULL AND rooms IS NOT NULL AND fare IS NOT NULL AND isfinite(fare)
        AND nights > 0 AND ci IS NOT NULL),
kn AS (SELECT (ci + i::INTEGER)::DATE AS ds, rooms, fare / nights AS revenue FROM (SELECT *, unnest(range(nights)) AS i FROM k)),
w AS (SELECT (ds + (6 - (isodow(ds) - 1))::INTEGER)::DATE AS week_end, sum(rooms) AS rn, sum(revenue) AS rev FROM kn GROUP BY 1),
cal AS (SELECT unnest(range(min(week_end), max(week_end) + INTERVAL 1 DAY, INTERVAL 7 DAY))::DATE AS week_end FROM w)
SELECT week_end, coalesce(rn, 0) AS room_nights, coalesce(rev, 0) AS revenue,
       100.0 * coalesce(rn, 0) / (7 * 735) AS occupancy_pct,
       CASE WHEN coalesce(rn, 0) = 0 THEN 0 ELSE rev / rn END AS adr, coalesce(rev, 0) / (7 * 735) AS revpar
FROM cal LEFT JOIN w USING (week_end)
"""

PROPERTY_MONTHLY_KPIS_SQL = """
WITH f AS (
  SELECT * FROM bookings
  QUALIFY row_number() OVER (PARTITION BY booking_id ORDER BY
    CASE WHEN regexp_full_match(snapshot_at, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}')
         THEN try_strptime(snapshot_at, '%Y-%m-%d %H:%M:%S') END ASC NULLS LAST, hash(booking_id)) = 1),
b AS (SELECT *, CASE WHEN regexp_full_match(check_in, '[0-9]{8}') THEN try_strptime(check_in, '%Y%m%d')::DATE END AS ci
      FROM f WHERE property_id IS NOT NULL),
k AS (SELECT * FROM b WHERE nights IS NOT NULL AND rooms IS NOT NULL AND fare IS NOT NULL AND isfinite(fare)
        AND nights > 0 AND ci IS NOT NULL),
kn AS (SELECT property_id, (ci + i::INTEGER)::DATE AS ds, rooms, fare / nights AS revenue
       FROM (SELECT *, unnest(range(nights)) AS i FROM k)),
m AS (SELECT property_id, last_day(ds) AS period_end, sum(rooms) AS rn, sum(revenue) AS rev FROM kn GROUP BY ALL),
cal AS (SELECT property_id, last_day(unnest(range(date_trunc('month', min(period_end)),
                                                   date_trunc('month', max(period_end)) + INTERVAL 1 DAY,
                                                   INTERVAL 1 MONTH))) AS period_end
        FROM m GROUP BY property_id),
j AS (SELECT cal.property_id, cal.period_end, p.rooms_total, coalesce(rn, 0) AS room_nights,
             coalesce(rev, 0) AS revenue, day(cal.period_end) AS days
      FROM cal LEFT JOIN m USING (property_id, period_end) LEFT JOIN properties p USING (property_id))
SELECT property_id, period_end, rooms_total, room_nights, revenue,
       CASE WHEN rooms_total IS NULL OR rooms_total = 0 THEN NULL ELSE 100.0 * room_nights / (rooms_total * days) END
         AS occupancy_pct,
       CASE WHEN room_nights = 0 THEN 0 ELSE revenue / room_nights END AS adr,
       CASE WHEN rooms_total IS NULL OR rooms_total = 0 THEN NULL ELSE revenue / (rooms_total * days) END AS revpar
FROM j
"""

BOOKING_STATUS_HISTORY_SQL = """
WITH o AS (SELECT booking_id, try_strptime(snapshot_at, '%Y-%m-%d %H:%M:%S') AS seen_at, max(status_id) AS status_id
           FROM bookings WHERE regexp_full_match(snapshot_at, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}')
           GROUP BY ALL),
s AS (SELECT *, row_number() OVER w AS rn, lag(status_id) OVER w AS before FROM o WHERE seen_at IS NOT NULL
      WINDOW w AS (PARTITION BY booking_id ORDER BY seen_at))
SELECT booking_id, (row_number() OVER w)::INTEGER AS version, status_id, seen_at AS valid_from, lead(seen_at) OVER w AS valid_to
FROM s WHERE rn = 1 OR status_id IS DISTINCT FROM before
WINDOW w AS (PARTITION BY booking_id ORDER BY seen_at)
"""
