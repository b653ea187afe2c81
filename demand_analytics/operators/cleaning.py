"""Booking cleaning: typed dates, first/latest extract per reservation, count
filters, outlier trimming, guest repair, validity rules, slicing and enrichment.

Every operator is a narrow transformation except the dedupes (one shuffle on the
reservation id) and the quantile trim (a tiny value histogram aggregated
map-side, fed back as a scalar subquery).
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from demand_analytics.functions.dates import parse_snapshot_ts, parse_yyyymmdd, parse_yyyymmdd_int
from demand_analytics.functions.numeric import is_finite

COUNT_MEASURES = ("guests", "adults", "children", "nights", "rooms")
TEXT_DATE_COLUMNS = ("check_in", "registered_on", "check_out")
CANCELLED_STATUS = 2
NO_SHOW_STATUS = 3


def parse_booking_dates(bookings: DataFrame, with_bad_count: bool = False) -> DataFrame:
    """Replace the raw date columns by typed ones.

    ``check_in``, ``registered_on`` and ``check_out`` are ``yyyyMMdd`` text,
    ``booked_on`` is a ``yyyyMMdd`` integer and ``snapshot_at`` is
    ``yyyy-MM-dd HH:mm:ss`` text; unparsable values become null. With
    ``with_bad_count`` a column ``bad_dates`` counts the four date columns that
    held a non-empty value which did not parse.
    """
    parsed = {c: parse_yyyymmdd(c) for c in TEXT_DATE_COLUMNS}
    parsed["booked_on"] = parse_yyyymmdd_int("booked_on")
    parsed["snapshot_at"] = parse_snapshot_ts("snapshot_at")
    out = bookings
    if with_bad_count:
        bad = [
            (F.col(c).isNotNull() & (F.col(c) != F.lit("")) & parsed[c].isNull()).cast("int")
            for c in TEXT_DATE_COLUMNS
        ]
        bad.append((F.col("booked_on").isNotNull() & parsed["booked_on"].isNull()).cast("int"))
        out = out.withColumn("bad_dates", bad[0] + bad[1] + bad[2] + bad[3])
    return out.withColumns(parsed)


def coerce_id(c: str) -> Column:
    """Text holding a whole number, also with zero decimals or spaces around it, as that
    number; null for any other text."""
    digits = F.regexp_extract(F.col(c), r"^\s*([+-]?[0-9]+)(\.0*)?\s*$", 1)
    return F.when(digits != "", digits.try_cast("bigint"))


def intake(feed: DataFrame, statuses: DataFrame) -> DataFrame:
    """Booking records as a front end sends them, typed and with their status name.

    Ids arrive as text and dates as ``yyyyMMdd``; what cannot be read becomes null, as do
    non-finite fares. Every record is returned, also those without a check-in date.
    """
    typed = feed.select(
        "booking_id", parse_yyyymmdd_int("booked_on").alias("booked_on"), parse_yyyymmdd("check_in").alias("check_in"),
        "nights", "rooms", F.when(~F.isnan("fare") & (F.abs("fare") != float("inf")), F.col("fare")).alias("fare"),
        *[coerce_id(c).alias(c) for c in ("property_id", "channel_id", "agency_id", "status_id")])
    return typed.join(statuses.select("status_id", "status_name"), "status_id", "left").select(
        *typed.columns, "status_name")


def _snapshot_order(df: DataFrame, ts_col: str) -> Column:
    """The extract time as a timestamp, parsing text when the column is still raw."""
    dtype = dict(df.dtypes)[ts_col]
    return parse_snapshot_ts(ts_col) if dtype == "string" else F.col(ts_col)


TIE_BREAK_COLUMNS = ("status_id", "check_in", "check_out", "nights", "rooms", "fare", "property_id")


def _row_fingerprint(df: DataFrame, columns=TIE_BREAK_COLUMNS) -> Column:
    """A deterministic hash of a few business columns, used only to break ties
    between extracts of one key at the same snapshot time the same way on every
    run (and on a task retried after a lost executor). Hashing a handful of
    columns instead of the whole row keeps the Parquet scan narrow."""
    present = [c for c in columns if c in df.columns]
    return F.xxhash64(*[F.col(c) for c in present]) if present else F.lit(0)


def dedupe_first(bookings: DataFrame, key: str = "booking_id", ts_col: str = "snapshot_at") -> DataFrame:
    """Keep one row per ``key``: the earliest extract (null or unparsable last).

    This runs before any validity filter, so a key whose first row fails a later
    filter is dropped rather than replaced by a later extract. Spark plans
    ``row_number() == 1`` with a partial window-group limit before the shuffle,
    so each task sends at most one row per key.
    """
    order = _snapshot_order(bookings, ts_col)
    w = Window.partitionBy(key).orderBy(order.asc_nulls_last(), _row_fingerprint(bookings))
    return bookings.withColumn("_rn", F.row_number().over(w)).filter("_rn = 1").drop("_rn")


def dedupe_latest(bookings: DataFrame, key: str = "booking_id", ts_col: str = "snapshot_at") -> DataFrame:
    """Keep one row per ``key``: the latest extract (null or unparsable ranks lowest)."""
    order = _snapshot_order(bookings, ts_col)
    w = Window.partitionBy(key).orderBy(order.desc_nulls_last(), _row_fingerprint(bookings).desc())
    return bookings.withColumn("_rn", F.row_number().over(w)).filter("_rn = 1").drop("_rn")


def filter_non_negative(bookings: DataFrame, measures: Iterable[str] = COUNT_MEASURES) -> DataFrame:
    """Keep rows whose counts are all non-null and >= 0."""
    cond = F.lit(True)
    for m in measures:
        cond = cond & F.coalesce(F.col(m) >= 0, F.lit(False))
    return bookings.filter(cond)


def city_key(c) -> Column:
    """Upper-case (Unicode-aware) and remove every white space character and comma."""
    c = F.col(c) if isinstance(c, str) else c
    return F.regexp_replace(F.upper(c), r"(?U)[\s,]", "")


def _normalise_text_key(value: str) -> str:
    import re
    return re.sub(r"[\s,]", "", value.upper())


def normalize_city(df: DataFrame, corrections: Mapping[str, str] | None = None,
                   column: str = "city_name", out: str = "city_key") -> DataFrame:
    """Add ``out``: the city reduced to a spelling-independent key, then mapped
    through ``corrections`` (whose keys are normalised the same way).

    Two corrections that give different values for one normalised key raise.
    Null stays null and empty stays empty.
    """
    key = city_key(column)
    if corrections:
        table: dict[str, str] = {}
        for raw_key, value in corrections.items():
            k = _normalise_text_key(raw_key)
            if k in table and table[k] != value:
                raise ValueError(f"conflicting corrections for city key {k!r}: {table[k]!r} and {value!r}")
            table[k] = value
        mapping = F.create_map(*[F.lit(x) for kv in sorted(table.items()) for x in kv])
        key = F.coalesce(F.try_element_at(mapping, key), key)
    return df.withColumn(out, key)


def exact_quantile_bounds(df: DataFrame, measures: Iterable[str], lower: float, upper: float) -> DataFrame:
    """Exact linear-interpolation quantiles of each measure, as rows
    ``(measure, lo, hi, n)``.

    Instead of gathering every value into one aggregation buffer, the values are
    first reduced to a frequency table (``measure, value, count``) with a
    map-side partial aggregate. Its size is bounded by the number of distinct
    values, which is small for counts, so the cumulative ranks are computed on
    a tiny table whatever the input size. Nulls are ignored.
    """
    measures = list(measures)
    long = df.select(F.explode(F.array(*[
        F.struct(F.lit(m).alias("measure"), F.col(m).cast("double").alias("value")) for m in measures
    ])).alias("mv")).select("mv.measure", "mv.value").filter(F.col("value").isNotNull())
    hist = long.groupBy("measure", "value").agg(F.count(F.lit(1)).alias("cnt"))
    w = Window.partitionBy("measure").orderBy("value").rowsBetween(Window.unboundedPreceding, 0)
    hist = (hist.withColumn("cum", F.sum("cnt").over(w))
            .withColumn("n", F.sum("cnt").over(Window.partitionBy("measure")))
            .withColumn("start", F.col("cum") - F.col("cnt")))

    def value_at_rank(rank: Column) -> Column:
        return F.max(F.when((F.col("start") <= rank) & (rank < F.col("cum")), F.col("value")))

    aggs = []
    for name, q in (("lo", lower), ("hi", upper)):
        pos = F.lit(q) * (F.col("n") - 1)
        aggs += [
            value_at_rank(F.floor(pos)).alias(f"{name}_v0"),
            value_at_rank(F.ceil(pos)).alias(f"{name}_v1"),
            F.first(pos - F.floor(pos)).alias(f"{name}_frac"),
        ]
    agg = hist.groupBy("measure").agg(F.first("n").alias("n"), *aggs)
    return agg.select(
        "measure",
        (F.col("lo_v0") + F.col("lo_frac") * (F.col("lo_v1") - F.col("lo_v0"))).alias("lo"),
        (F.col("hi_v0") + F.col("hi_frac") * (F.col("hi_v1") - F.col("hi_v0"))).alias("hi"),
        "n",
    )


def approx_quantile_bounds(df: DataFrame, measures: Iterable[str], lower: float, upper: float,
                           accuracy: int = 10000) -> DataFrame:
    """Approximate quantile bounds with ``percentile_approx`` (Greenwald-Khanna
    sketches merged across partitions). The rank error is at most n / accuracy."""
    measures = list(measures)
    row = df.agg(*[
        F.percentile_approx(F.col(m).cast("double"), [lower, upper], accuracy).alias(m) for m in measures
    ])
    return row.select(F.explode(F.array(*[
        F.struct(F.lit(m).alias("measure"), F.col(m)[0].alias("lo"), F.col(m)[1].alias("hi"))
        for m in measures
    ])).alias("b")).select("b.*")


def bounds_filter(df: DataFrame, bounds: DataFrame, measures: Iterable[str]) -> Column:
    """A predicate keeping rows whose measures all lie within their bounds.

    The bounds table is folded into one struct and used as a scalar subquery,
    so it is computed once and shipped to every task as a constant.
    """
    measures = list(measures)
    packed = bounds.agg(*[
        F.max(F.when(F.col("measure") == m, F.struct("lo", "hi"))).alias(m) for m in measures
    ]).select(F.struct(*measures).alias("b")).scalar()
    cond = F.lit(True)
    for m in measures:
        cond = cond & F.coalesce(
            F.col(m).between(packed.getField(m).getField("lo"), packed.getField(m).getField("hi")),
            F.lit(False))
    return cond


def trim_outliers(df: DataFrame, measures: Iterable[str] = COUNT_MEASURES, pct: float = 0.01,
                  approximate: bool = False, accuracy: int = 10000) -> tuple[DataFrame, DataFrame]:
    """Drop rows outside the central ``1 - pct`` of any measure.

    All bounds are the ``pct/2`` and ``1 - pct/2`` quantiles of the untrimmed
    input; a row is kept when every measure lies within its bounds, inclusive
    (a null fails). Returns ``(kept_rows, bounds)``.
    """
    measures = list(measures)
    lo_q, hi_q = pct / 2.0, 1.0 - pct / 2.0
    if approximate:
        bounds = approx_quantile_bounds(df, measures, lo_q, hi_q, accuracy)
    else:
        bounds = exact_quantile_bounds(df, measures, lo_q, hi_q)
    return df.filter(bounds_filter(df, bounds, measures)), bounds


def repair_guest_count(df: DataFrame) -> DataFrame:
    """Raise ``guests`` to ``adults + children`` where it is lower; nulls leave it as is."""
    total = F.col("adults") + F.col("children")
    return df.withColumn("guests", F.when(F.col("guests") < total, total).otherwise(F.col("guests")))


def filter_valid_bookings(df: DataFrame, cancelled_status: int = CANCELLED_STATUS) -> DataFrame:
    """Drop rows with zero rooms, and cancelled rows missing either stay date.

    Expects typed ``check_in`` and ``check_out``. Null rooms and null status are kept.
    """
    zero_rooms = F.coalesce(F.col("rooms") == 0, F.lit(False))
    cancelled = F.coalesce(F.col("status_id") == cancelled_status, F.lit(False))
    missing_date = F.col("check_in").isNull() | F.col("check_out").isNull()
    return df.filter(~zero_rooms & ~(cancelled & missing_date))


def slice_bookings(df: DataFrame, start=None, end=None, property_ids=None, channel_ids=None,
                   agency_ids=None, date_col: str = "check_in") -> DataFrame:
    """Keep rows with ``date_col`` in ``[start, end]`` and ids in the given lists.

    A missing bound or an empty list does not filter. The conditions are plain
    comparisons and ``IN`` lists, so they push down to the Parquet scan when the
    date column is stored typed.
    """
    cond = F.lit(True)
    d = F.col(date_col)
    if start is not None:
        cond = cond & F.coalesce(d >= F.lit(start).cast("date"), F.lit(False))
    if end is not None:
        cond = cond & F.coalesce(d <= F.lit(end).cast("date"), F.lit(False))
    for column, ids in (("property_id", property_ids), ("channel_id", channel_ids), ("agency_id", agency_ids)):
        if ids:
            cond = cond & F.coalesce(F.col(column).isin(list(ids)), F.lit(False))
    return df.filter(cond)


def sanitize_non_finite(df: DataFrame, column: str = "fare", mode: str = "null") -> DataFrame:
    """Treat NaN and +/-infinity in ``column``: ``null`` nulls them, ``zero`` sets
    them and existing nulls to 0, ``drop`` removes rows that are non-finite or null."""
    c = F.col(column)
    finite = is_finite(c)
    if mode == "null":
        return df.withColumn(column, F.when(finite, c))
    if mode == "zero":
        return df.withColumn(column, F.when(finite, c).otherwise(F.lit(0.0)))
    if mode == "drop":
        return df.filter(finite)
    raise ValueError(f"mode must be null, zero or drop, got {mode!r}")


def enrich_bookings(bookings: DataFrame, channels: DataFrame, properties: DataFrame,
                    agencies: DataFrame, statuses: DataFrame) -> DataFrame:
    """Left-join dimension names and property capacity onto each booking.

    Dimension ids are unique, so every booking stays exactly once. The dimension
    tables are small and fixed; Spark broadcasts them by their size estimate and
    falls back to a shuffle join if one ever outgrows the broadcast threshold.
    """
    return (bookings
            .join(channels.select("channel_id", "channel_name"), "channel_id", "left")
            .join(properties.select("property_id", "property_name", "rooms_total"), "property_id", "left")
            .join(agencies.select("agency_id", "agency_name", "city_name"), "agency_id", "left")
            .join(statuses.select("status_id", "status_name"), "status_id", "left"))


def clean_bookings(bookings: DataFrame, channels: DataFrame, properties: DataFrame,
                   agencies: DataFrame, statuses: DataFrame, pct: float | None = 0.01,
                   approximate: bool = False, materialize=None) -> DataFrame:
    """The full cleaning chain, one row per kept reservation.

    Dates are typed, the first extract per reservation is kept, rows with a
    missing or negative count are dropped, then (when ``pct`` is given) rows
    outside the central quantiles of any count. Guests are repaired, zero-room
    and undated cancelled rows dropped, and dimension names attached with a
    normalised agency city key.

    ``materialize``, when given, is applied to the deduplicated rows before the
    quantiles are taken (for example a stored table), so the shuffle of
    the raw extracts runs once and feeds both the bounds and the filter.
    """
    # Deduplicate on the raw rows (the snapshot text is parsed for the order)
    # and parse the other dates after the shuffle, where the work is spread
    # over the shuffle partitions and only one row per reservation is left.
    df = parse_booking_dates(dedupe_first(bookings))
    df = filter_non_negative(df)
    df = df.select("booking_id", "snapshot_at", "booked_on", "check_in", "registered_on", "check_out", *COUNT_MEASURES,
                   "fare", "property_id", "channel_id", "agency_id", "status_id")
    if materialize is not None and pct is not None:
        df = materialize(df)
    if pct is not None:
        df, _ = trim_outliers(df, COUNT_MEASURES, pct, approximate=approximate)
    df = filter_valid_bookings(repair_guest_count(df))
    df = normalize_city(enrich_bookings(df, channels, properties, agencies, statuses))
    return df.select(
        "booking_id", "snapshot_at", "booked_on", "check_in", "registered_on", "check_out",
        "guests", "adults", "children", "nights", "rooms", "fare", "property_id", "channel_id",
        "agency_id", "status_id", "channel_name", "property_name", "rooms_total", "agency_name",
        "city_key", "status_name",
    )
