"""Reports for the people who fetch the data and for those who study it.

What to fetch next and again (``fetch_schedule``, ``refetch_queue``,
``price_gaps``), what the provider changed (``payload_schema_inventory``,
``profile_field_coverage``, ``restated_bar_history``, ``symbol_lifecycle``),
prices summed up over periods and sectors (``period_bars``, ``sector_index``),
and what holding companies would have meant (``symbol_risk``,
``portfolio_backtest``).

Calendars are tables with one row for each trading day of the whole market, so
they stay small however many rows the prices have, and are broadcast.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marketlake.functions import is_date_text, is_json, object_entries, pull_time, read_fields
from marketlake.functions.payloads import STRICT
from marketlake.operators import latest_as_of, latest_per_key
from marketlake.plans.audits import lacks_data
from marketlake.plans.models import BAR, PROFILE_KEYS, SERIES_KEY
from marketlake.sources.landing import DATASETS, triage_responses
from marketlake.sources.raw import row_digest
from marketlake.sources.tables import materialize

# The provider cuts a normal series to this many trading days.
USUAL_SERIES = 100


def trading_days(dated: DataFrame, date: str = "price_date") -> DataFrame:
    """The days on which any symbol traded, numbered from 1: ``day``, ``day_no`` and ``next_day``."""
    order = Window.orderBy("day")
    days = dated.select(F.col(date).alias("day")).where(F.col(date).isNotNull()).distinct()
    return days.select("day", F.row_number().over(order).alias("day_no"), F.lead("day").over(order).alias("next_day"))


# --------------------------------------------------------- what to fetch again


def price_gaps(daily: DataFrame) -> DataFrame:
    """Runs of trading days without a row between a symbol's first and last one."""
    dates = materialize(daily.select("symbol", "price_date"), "price-gaps")
    calendar = materialize(trading_days(dates), "trading-days")
    numbered = dates.join(F.broadcast(calendar), F.col("price_date") == F.col("day")).select("symbol", "day_no")
    # A symbol has at most one row a day, so its window is as long as the calendar at most.
    before = F.lag("day_no").over(Window.partitionBy("symbol").orderBy("day_no"))
    gaps = numbered.withColumn("before", before).where(F.col("day_no") - F.col("before") > 1)
    first, last = (calendar.select(F.col("day_no").alias(f"{end}_no"), F.col("day").alias(f"gap_{end}")) for end in ("start", "end"))
    gaps = gaps.join(F.broadcast(first), F.col("start_no") == F.col("before") + 1)
    gaps = gaps.join(F.broadcast(last), F.col("end_no") == F.col("day_no") - 1)
    return gaps.select("symbol", "gap_start", "gap_end", (F.col("day_no") - F.col("before") - 1).cast("bigint").alias("missing_days"))


def refetch_queue(responses: DataFrame) -> DataFrame:
    """Function and symbol of every request whose newest response was rejected or carried no data."""
    body, function = F.col("body"), F.col("function")
    keys = F.size(F.json_object_keys(body))
    empty = (
        F.when(function == "OVERVIEW", read_fields(body, "Symbol")["Symbol"].isNull() | (keys < 2))
        .when(function == "TIME_SERIES_DAILY", object_entries(body, SERIES_KEY).isNull())
        .otherwise(F.lit(False))
    )
    outcome = F.when((F.col("outcome") == "accepted") & empty, F.lit("no_data")).otherwise(F.col("outcome"))
    # From here on rows are short, and each body has been read once.
    key = ["function", "symbol"]
    slim = triage_responses(responses).select(*key, F.struct("fetched_at", "request_id").alias("at"), outcome.alias("outcome"))
    slim = materialize(slim, "refetch")
    has_data = F.col("outcome") == "accepted"
    newest = slim.groupBy(*key).agg(
        F.max(F.struct("at", "outcome")).alias("last"), F.max(F.when(has_data, F.col("at"))).alias("data")
    )
    newest = newest.where(F.col("last.outcome") != "accepted")
    failed = slim.where(~has_data).join(newest, key).where(F.col("data").isNull() | (F.col("at") > F.col("data")))
    return failed.groupBy(*key).agg(
        F.first("last.outcome").alias("last_outcome"),
        F.first("last.at.fetched_at").alias("last_fetched_at"),
        F.count(F.lit(1)).alias("failures"),
        F.first("data.fetched_at").alias("last_data_at"),
    )


def numbered(rows: DataFrame, order: list[Column], name: str) -> DataFrame:
    """Number all rows from 1 in a given order, without bringing them into one task."""
    ranges = rows.repartitionByRange(*order).withColumn("_range", F.spark_partition_id())
    ranges = materialize(ranges, "ranges")
    sizes = ranges.groupBy("_range").agg(F.count(F.lit(1)).alias("_size"))
    earlier = F.sum("_size").over(Window.orderBy("_range")) - F.col("_size")
    place = F.row_number().over(Window.partitionBy("_range").orderBy(*order))
    # There are no more ranges than shuffle partitions.
    placed = ranges.withColumn("_place", place).join(F.broadcast(sizes.select("_range", earlier.alias("_earlier"))), "_range")
    return placed.withColumn(name, F.col("_earlier") + F.col("_place")).drop("_range", "_place", "_earlier")


def fetch_schedule(tagged: DataFrame, start: str, per_day: int = 25, pause: int = 13) -> DataFrame:
    """When to request each symbol's prices and profile next, those with the oldest data first.

    ``tagged`` holds the rows of the raw tables with their ``table_name``. The
    provider takes ``per_day`` requests a day, ``pause`` seconds apart.
    """
    at = F.when(~lacks_data(F.col("table_name"), F.col("raw_json")), pull_time("ingested_at"))
    newest = [
        F.struct(F.lit(function).alias("function"), F.max(F.when(F.col("table_name") == name, at)).alias("last_data_at"))
        for name, function in DATASETS.items()
    ]
    requests = tagged.groupBy("symbol").agg(F.array(*newest).alias("newest")).select("symbol", F.inline("newest"))
    # Prices come before profiles.
    order = [F.col("last_data_at").asc_nulls_first(), F.col("symbol").asc(), F.col("function").desc()]
    earlier = F.col("request_no") - 1
    day, place = F.floor(earlier / per_day).cast("int"), earlier % per_day
    planned = F.lit(start).cast("timestamp") + F.make_dt_interval(day, F.lit(0), F.lit(0), place * pause)
    return numbered(requests, order, "request_no").select("function", "symbol", "last_data_at", "request_no", planned.alias("planned_at"))


# ------------------------------------------------------ what the provider changed


def _json_type(value: Column, text: Column) -> Column:
    """The JSON type of a field, read as a variant and as text.

    An object in which a key occurs twice has no variant; its text tells it.
    """
    kind = F.schema_of_variant(value)

    def reads_as(nested: str) -> Column:
        return kind.isNull() & F.from_json(text, nested).isNotNull()

    return (
        F.when(kind.startswith("OBJECT") | reads_as("map<string, string>"), F.lit("object"))
        .when(kind.startswith("ARRAY") | reads_as("array<string>"), F.lit("array"))
        .when((kind == "VOID") | text.isNull(), F.lit("null"))
        .when((kind == "STRING") | kind.isNull(), F.lit("string"))
        .when(kind == "BOOLEAN", F.lit("boolean"))
        .otherwise(F.lit("number"))
    )


def _no_fields() -> Column:
    return F.array().cast("array<struct<part: string, field: string, json_type: string>>")


def _field_types(part: str, text: Column) -> Column:
    """Part, key and JSON type of every field of an object given as text; none for other text."""
    typed, plain = (F.from_json(text, f"map<string, {kind}>", STRICT) for kind in ("variant", "string"))
    both = F.array(F.struct(typed.alias("typed"), plain.alias("plain")))

    def fields(o: Column) -> Column:
        return F.transform(
            F.map_keys(o["plain"]),
            lambda key: F.struct(F.lit(part).alias("part"), key.alias("field"), _json_type(o["typed"][key], o["plain"][key]).alias("json_type")),
        )

    return F.coalesce(F.get(F.transform(both, fields), F.lit(0)), _no_fields())


def payload_schema_inventory(tagged: DataFrame) -> DataFrame:
    """Every field that payloads have held, with its JSON type and when it was first and last seen.

    ``tagged`` holds the rows of the raw tables with their ``table_name``. Looks
    at top-level fields, fields of the metadata and fields of the daily bars.
    """
    text = F.when(is_json("raw_json"), F.col("raw_json"))
    bars = F.flatten(F.transform(F.map_values(object_entries("raw_json", SERIES_KEY)), lambda bar: _field_types("bar", bar)))
    meta = _field_types("meta", read_object_text("Meta Data"))
    found = F.array_distinct(F.concat(_field_types("payload", text), meta, F.coalesce(bars, _no_fields())))
    # Each payload names a field and type once, so few rows are left to count.
    rows = tagged.select("table_name", pull_time("ingested_at").alias("pulled_at"), F.inline(found))
    return rows.groupBy("table_name", "part", "field", "json_type").agg(
        F.count(F.lit(1)).alias("raw_rows"),
        F.min("pulled_at").alias("first_pulled_at"),
        F.max("pulled_at").alias("last_pulled_at"),
    )


def read_object_text(key: str) -> Column:
    """The object under a top-level key of ``raw_json`` as text."""
    whole = F.from_json("raw_json", f"struct<`{key}`: string>", STRICT)[key]
    return F.when(object_entries("raw_json", key).isNotNull(), whole)


def profile_field_coverage(overview: DataFrame) -> DataFrame:
    """For each load day and profile field, how many valid pulls lack it, hold null or say None."""
    fields = F.from_json(F.when(is_json("raw_json"), F.col("raw_json")), "map<string, string>", STRICT)
    valid = F.filter(F.array(fields), lambda _: read_fields("raw_json", "Symbol")["Symbol"].isNotNull())

    def state(m: Column, key: str) -> Column:
        return F.when(~F.map_contains_key(m, F.lit(key)), 1).when(m[key].isNull(), 2).when(m[key] == "None", 3).otherwise(0)

    # A repeated row is known by its digest, so payloads are not shuffled.
    pulls = overview.select(
        row_digest().alias("row"),
        F.to_date(pull_time("ingested_at")).alias("load_date"),
        F.explode(valid).alias("m"),
    )
    pulls = pulls.select("row", "load_date", F.array(*[state(F.col("m"), key) for key in PROFILE_KEYS]).alias("states"))
    pulls = pulls.dropDuplicates(["row"])
    counts = [
        F.struct(F.lit(key).alias("field"), *[F.count_if(F.col("states")[i] == n).alias(name) for n, name in enumerate(("absent", "null_values", "none_texts"), 1)])
        for i, key in enumerate(PROFILE_KEYS)
    ]
    days = pulls.groupBy("load_date").agg(F.count(F.lit(1)).alias("pulls"), F.array(*counts).alias("fields"))
    missing = F.col("absent") + F.col("null_values") + F.col("none_texts")
    return days.select("load_date", "pulls", F.inline("fields")).select(
        "load_date", "field", "pulls", "absent", "null_values", "none_texts", (missing / F.col("pulls")).alias("missing_share")
    )


def restated_bar_history(observations: DataFrame) -> DataFrame:
    """Every distinct bar of a symbol and date, in the order in which pulls first carried them."""
    bars = observations.groupBy("symbol", "price_date", *BAR).agg(F.min("ingested_at_ts").alias("first_pulled_at"))
    order = Window.partitionBy("symbol", "price_date").orderBy(F.col("first_pulled_at").asc_nulls_first())
    return bars.select("symbol", "price_date", F.rank().over(order).cast("bigint").alias("bar_no"), *BAR, "first_pulled_at")


def symbol_lifecycle(prices: DataFrame) -> DataFrame:
    """First and last trading date of each symbol, and the earliest pulls that show a listing or delisting.

    A series shows where trading began if it starts on the first date and was
    not cut to the usual length. It shows that trading ended if other symbols
    traded between its last date and the day of the pull.
    """
    dates = F.transform(F.map_keys(object_entries("raw_json", SERIES_KEY)), lambda key: F.when(is_date_text(key), F.to_date(key)))
    pulls = prices.select("symbol", pull_time("ingested_at").alias("pulled_at"), dates.alias("dates")).where(F.size("dates") > 0)
    pulls = materialize(pulls, "lifecycle")
    calendar = materialize(trading_days(pulls.select(F.explode("dates").alias("price_date"))), "trading-days")
    spans = pulls.select(
        "symbol", "pulled_at", F.size("dates").alias("bars"), F.array_min("dates").alias("oldest"), F.array_max("dates").alias("newest")
    )
    # The earliest pull for every first and last date a symbol's pulls have had; those that count are picked below.
    after = spans.join(F.broadcast(calendar.select("day", "next_day")), F.col("newest") == F.col("day"))
    ended = F.col("next_day") < F.to_date("pulled_at")
    whole = F.when(F.col("bars") != USUAL_SERIES, F.col("pulled_at"))
    starts = spans.groupBy("symbol", "oldest").agg(F.min(whole).alias("at"))
    ends = after.groupBy("symbol", "newest").agg(F.min(F.when(ended, F.col("pulled_at"))).alias("at"))
    first = starts.groupBy("symbol").agg(F.min(F.struct("oldest", "at")).alias("first"))
    last = ends.groupBy("symbol").agg(F.max(F.struct("newest", "at")).alias("last"))
    begin = calendar.where("day_no = 1").select(F.col("day").alias("begin"))
    found = first.join(last, first.symbol.eqNullSafe(last.symbol)).join(F.broadcast(begin), F.lit(True), "left")
    return found.select(
        first.symbol,
        F.col("first.oldest").alias("first_date"),
        F.col("last.newest").alias("last_date"),
        F.when(F.col("first.oldest") != F.col("begin"), F.col("first.at")).alias("listed_pulled_at"),
        F.col("last.at").alias("delisted_pulled_at"),
    )


# ------------------------------------------------------------ prices summed up


def period_bars(daily: DataFrame) -> DataFrame:
    """Weekly (from Monday) and monthly bars of each symbol."""
    periods = F.array(*[F.struct(F.lit(p).alias("period"), F.to_date(F.trunc("price_date", p)).alias("period_start")) for p in ("week", "month")])
    rows = daily.select("symbol", "price_date", *BAR, F.inline(periods))

    def day_of(price: str) -> Column:
        return F.when(F.col(price).isNotNull(), F.col("price_date"))

    return rows.groupBy("symbol", "period", "period_start").agg(
        F.min_by("open_price", day_of("open_price")).alias("open_price"),
        F.max("high_price").alias("high_price"),
        F.min("low_price").alias("low_price"),
        F.max_by("close_price", day_of("close_price")).alias("close_price"),
        F.sum("volume").alias("volume"),
        F.count(F.lit(1)).alias("trading_days"),
    )


def daily_growth(daily: DataFrame) -> DataFrame:
    """Closing prices above 0 and how they grew since the trading day before; NULL without a price then."""
    closes = materialize(daily.where("close_price > 0").select("symbol", "price_date", "close_price"), "closes")
    numbered = closes.join(F.broadcast(materialize(trading_days(closes), "trading-days")), F.col("price_date") == F.col("day"))
    order = Window.partitionBy("symbol").orderBy("day_no")
    before = F.when(F.lag("day_no").over(order) == F.col("day_no") - 1, F.lag("close_price").over(order))
    close = F.col("close_price").cast("double")
    return numbered.select("symbol", "price_date", close.alias("close"), (close / before.cast("double")).alias("growth"))


def known_before(dated: DataFrame, profiles: DataFrame, date: str) -> DataFrame:
    """Add ``sector`` and ``market_cap`` of each symbol's newest profile pull before a date began."""
    # The last instant before the day, since the lookup takes pulls at or before its time.
    eve = F.col(date).cast("timestamp") - F.expr("INTERVAL '0.000001' SECOND")
    dated = materialize(dated.withColumn("eve", eve), "dated")
    known = latest_per_key(profiles.where("pulled_at IS NOT NULL"), ["ticker", "pulled_at"], "market_cap", ["sector"])
    return latest_as_of(dated, known.select("ticker", "sector", "market_cap", "pulled_at"), "symbol", "ticker", "eve", "pulled_at")


def sector_index(daily: DataFrame, profiles: DataFrame) -> DataFrame:
    """Mean daily growth of each sector's closing prices, weighted by market cap.

    Sector and weight are those of the newest profile pull before the day began.
    """
    weighed = known_before(daily_growth(daily).drop("close").where("growth IS NOT NULL"), profiles, "price_date")
    weighed = weighed.where(F.col("sector").isNotNull() & (F.col("market_cap") > 0))
    weight = F.col("market_cap").cast("double")
    return weighed.groupBy("sector", "price_date").agg(
        F.count(F.lit(1)).alias("symbols"), (F.sum(F.col("growth") * weight) / F.sum(weight)).alias("growth")
    )


# ------------------------------------------------------------ risk and strategy


def symbol_risk(daily: DataFrame) -> DataFrame:
    """How much each symbol's price swings, how strongly it follows the market, and its deepest fall.

    ``volatility`` is the standard deviation of the daily growth, ``beta`` its
    slope against the mean growth of all symbols on the same days, and
    ``max_drop`` the greatest share lost from any earlier closing price.
    """
    bars = materialize(daily_growth(daily), "growth")
    market = bars.where("growth IS NOT NULL").groupBy("price_date").agg(F.avg("growth").alias("market"))
    # A symbol has at most one row a day, so its window is as long as the calendar at most.
    peak = F.max("close").over(Window.partitionBy("symbol").orderBy("price_date"))
    falls = bars.withColumn("fall", 1 - F.col("close") / peak)
    # Days without growth of the symbol's own don't count for the market's either.
    own_days = F.when(F.col("growth").isNotNull(), F.col("market"))
    return falls.join(F.broadcast(market), "price_date", "left").groupBy("symbol").agg(
        F.count("growth").alias("growth_days"),
        F.stddev_samp("growth").alias("volatility"),
        F.try_divide(F.covar_samp("growth", own_days), F.var_samp(own_days)).alias("beta"),
        F.max("fall").alias("max_drop"),
    )


def portfolio_backtest(daily: DataFrame, profiles: DataFrame, size: int = 50) -> DataFrame:
    """Value of a portfolio that holds the ``size`` largest companies, chosen anew each month.

    Companies are chosen by what was known before the month began: that they
    traded in the month before, and the market cap of their newest profile.
    """
    month = F.to_date(F.trunc("price_date", "month"))
    last = F.max_by("close_price", "price_date").cast("double")
    closes = materialize(daily.where("close_price > 0").groupBy("symbol", month.alias("month")).agg(last.alias("close")), "month-ends")
    candidates = closes.select("symbol", F.add_months("month", 1).alias("month"), F.col("close").alias("before"))
    candidates = candidates.join(F.broadcast(closes.select("month").distinct()), "month", "left_semi")
    largest = Window.partitionBy("month").orderBy(F.desc("market_cap"), "symbol")
    sized = known_before(candidates, profiles, "month").where("market_cap > 0")
    held = sized.withColumn("rank", F.row_number().over(largest)).where(F.col("rank") <= size)
    growth = F.coalesce(F.col("close") / F.col("before"), F.lit(1.0))
    months = held.join(closes, ["symbol", "month"], "left").groupBy("month").agg(
        F.count(F.lit(1)).alias("holdings"), F.avg(growth).alias("growth")
    )
    # One row a month is left, so a single ordered window is enough.
    return months.withColumn("value", F.product("growth").over(Window.orderBy("month")))
