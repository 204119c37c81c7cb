"""Questions over the stored history: snapshots, current state, lineage and data quality.

Every operator takes the history as stored (refined rows plus `_id`) and returns a lazy
DataFrame.  Picks of one row per group use partial aggregates over struct sort keys
(see `tickertape.functions.ordering`), never a collect of the group.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tickertape.functions.casts import date_literal, day_start, utc_day
from tickertape.functions.formatting import classify_change
from tickertape.functions.ordering import latest_write_first, rank_nulls_last, text_nulls_last
from tickertape.operators.numbering import number_rows
from tickertape.schema import HISTORY_COLUMNS, MEASURES, REFINED_COLUMNS
from tickertape.sources.history_store import SNAPSHOT_DATE

_DOUBLE_MEASURES = ["supply", "maxSupply", "marketCapUsd", "volumeUsd24Hr", "priceUsd", "vwap24Hr"]


def drop_storage_id(history: DataFrame) -> DataFrame:
    """The stored columns without the store's surrogate key."""
    return history.select(*REFINED_COLUMNS)


def analysis_frame(history: DataFrame) -> DataFrame:
    """History as the dashboard analyses it: measures as doubles, the 24-hour change as a fraction."""
    return history.select(*[
        F.col(c).cast("double").alias(c) if c in _DOUBLE_MEASURES
        else (F.col(c).cast("double") / F.lit(100.0)).alias(c) if c == "changePercent24Hr"
        else F.col(c)
        for c in REFINED_COLUMNS
    ])


def newest_instant(history: DataFrame) -> DataFrame:
    """One row: the greatest non-null snapshot instant (`latest`), null for an empty table."""
    return history.agg(F.max("timestamp").alias("latest"))


def default_date_range(history: DataFrame) -> DataFrame:
    """The dashboard's default range: the UTC date of the newest snapshot, as start and end."""
    day = utc_day(F.col("latest"))
    return newest_instant(history).where(F.col("latest").isNotNull()).select(
        day.alias("start_date"), day.alias("end_date")
    )


def latest_snapshot_rows(history: DataFrame) -> DataFrame:
    """Every row at the one newest instant of the whole table (not the newest row per asset)."""
    latest = newest_instant(history).scalar()
    return drop_storage_id(history.where(F.col("timestamp") == latest))


def in_days(history: DataFrame, start=None, end=None) -> DataFrame:
    """Rows on a UTC date in [start, end]; a table partitioned by `snapshotDate` reads those folders only."""
    rows = history.where(between_days(start, end))
    if SNAPSHOT_DATE in history.columns:
        if start is not None:
            rows = rows.where(F.col(SNAPSHOT_DATE) >= date_literal(start))
        if end is not None:
            rows = rows.where(F.col(SNAPSHOT_DATE) <= date_literal(end))
    return rows


def between_days(start=None, end=None, ts: str = "timestamp"):
    """Predicate: timestamp on a UTC date in [start, end], as timestamp bounds the scan can push down."""
    cond = F.col(ts).isNotNull()
    if start is not None:
        cond = cond & (F.col(ts) >= day_start(start))
    if end is not None:
        cond = cond & (F.col(ts) < day_start(F.date_add(date_literal(end), 1)))
    return cond


def today_rows(history: DataFrame, today=None) -> DataFrame:
    """All rows dated `today` in UTC (default: the current UTC date), repeats kept."""
    day = date_literal(today) if today is not None else utc_day(F.current_timestamp())
    return drop_storage_id(in_days(history, day, day))


def one_per_key(history: DataFrame, keys: list[str], columns: list[str] | None = None) -> DataFrame:
    """One row per key, the copy with the greatest `_id` (the latest write); null keys group together."""
    columns = columns or HISTORY_COLUMNS
    payload = [c for c in columns if c not in keys]
    picked = history.groupBy(*keys).agg(F.max_by(F.struct(*payload), F.col("_id")).alias("_row"))
    return picked.select(*keys, *[F.col("_row").getField(c).alias(c) for c in payload]).select(*columns)


def dedup_history(history: DataFrame) -> DataFrame:
    """Replayed writes removed: one row per (id, timestamp), the latest write.

    Rows whose id or timestamp is null are kept unchanged; running it twice changes nothing.
    """
    # A row without id or timestamp is a key of its own, so one scan and one aggregate do for all.
    keyed = F.col("id").isNotNull() & F.col("timestamp").isNotNull()
    alone = F.when(~keyed, F.col("_id"))
    return one_per_key(history.withColumn("_alone", alone), ["id", "timestamp", "_alone"], [*HISTORY_COLUMNS, "_alone"]).drop("_alone")


def latest_per_asset(history: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """The newest row of every asset id (greatest timestamp, then the latest write), as `columns`."""
    columns = columns or REFINED_COLUMNS
    rows = history.where(F.col("id").isNotNull() & F.col("timestamp").isNotNull())
    picked = rows.groupBy("id").agg(
        F.min_by(F.struct(*[c for c in columns if c != "id"]), latest_write_first()).alias("_row")
    )
    return picked.select("id", "_row.*").select(*columns)


def _snapshot_copies(history: DataFrame, *extra) -> DataFrame:
    """Rows of non-null instants, one per (id, timestamp) (null id as one value), greatest `_id` kept."""
    rows = history.where(F.col("timestamp").isNotNull())
    return rows.groupBy("id", "timestamp").agg(*extra)


def top_ranked(history: DataFrame, n: int = 100) -> DataFrame:
    """The leaderboard rows: top `n` by rank of the newest snapshot, one per asset, numbered."""
    board = leaderboard_rows(history.where(F.col("timestamp") == newest_instant(history).scalar()), n)
    return board.select("position", *REFINED_COLUMNS)


def leaderboard_rows(history: DataFrame, n: int = 100, columns: list[str] | None = None) -> DataFrame:
    """Per snapshot instant, its first `n` rows by rank (nulls last), then id (nulls last).

    Copies of one (id, timestamp) count once (the latest write).  The per-instant
    `row_number() <= n` lets Spark keep only a top-n per task before the shuffle.
    `columns` names what to return, by default everything stored.
    """
    unique = one_per_key(history.where(F.col("timestamp").isNotNull()), ["id", "timestamp"], columns)
    order = Window.partitionBy("timestamp").orderBy(rank_nulls_last(), text_nulls_last("id"))
    return unique.withColumn("position", F.row_number().over(order).cast("int")).where(F.col("position") <= n)


def leaderboard_history(history: DataFrame, n: int = 100) -> DataFrame:
    """Past leaderboards: the top `n` of every stored instant, with price and cap as doubles."""
    columns = ["id", "timestamp", "rank", "symbol", "name", "priceUsd", "marketCapUsd"]
    return leaderboard_rows(history, n, columns).select(
        "timestamp", "position", "id", "rank", "symbol", "name",
        F.col("priceUsd").cast("double").alias("price_usd"),
        F.col("marketCapUsd").cast("double").alias("market_cap_usd"),
    )


def rank_movers(history: DataFrame) -> DataFrame:
    """Rank change of each asset between its two newest instants (positive: moved up)."""
    at_instant = history.where(F.col("id").isNotNull() & F.col("timestamp").isNotNull()).groupBy(
        "id", "timestamp"
    ).agg(F.max_by("rank", "_id").alias("rank"))
    newest = Window.partitionBy("id").orderBy(F.col("timestamp").desc())
    two = at_instant.withColumn("_n", F.row_number().over(newest)).where(F.col("_n") <= 2)
    pair = two.groupBy("id").agg(
        F.max(F.when(F.col("_n") == 1, F.struct("timestamp", "rank"))).alias("cur"),
        F.max(F.when(F.col("_n") == 2, F.struct("timestamp", "rank"))).alias("prev"),
    ).where(F.col("prev").isNotNull())
    return pair.select(
        "id",
        F.col("cur.timestamp").alias("timestamp"),
        F.col("cur.rank").alias("rank"),
        F.col("prev.timestamp").alias("previous_timestamp"),
        F.col("prev.rank").alias("previous_rank"),
        (F.col("prev.rank") - F.col("cur.rank")).alias("rank_change"),
    )


def snapshot_stats(history: DataFrame) -> DataFrame:
    """Per instant: rows, distinct assets, total market cap over unique (id, timestamp), missing ranks."""
    per_key = _snapshot_copies(
        history,
        F.count(F.lit(1)).alias("n"),
        F.count_if(F.col("rank").isNull()).alias("null_rank"),
        F.max_by("marketCapUsd", "_id").alias("cap"),
    )
    return per_key.groupBy("timestamp").agg(
        F.sum("n").alias("rows"),
        F.count("id").alias("assets"),
        F.sum("cap").cast("decimal(38,5)").alias("total_market_cap"),
        F.sum("null_rank").alias("null_ranks"),
    )


def change_class_counts(history: DataFrame) -> DataFrame:
    """Per instant, how many unique assets fell (red), rose (green) or stayed flat (black)."""
    per_key = _snapshot_copies(history, F.max_by("changePercent24Hr", "_id").alias("change"))
    cls = classify_change(F.col("change"))
    return per_key.groupBy("timestamp").agg(
        F.count_if(cls == "red").alias("red"),
        F.count_if(cls == "green").alias("green"),
        F.count_if(cls == "black").alias("black"),
    )


def fill_quality_report(history: DataFrame) -> DataFrame:
    """Per UTC date (one row for null timestamps): rows carrying default fills or missing identity."""
    zero = F.lit(0).cast("decimal(38,5)")
    return history.groupBy(utc_day(F.col("timestamp")).alias("date")).agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(F.col("priceUsd") == zero).alias("zero_price"),
        F.count_if(F.col("marketCapUsd") == zero).alias("zero_market_cap"),
        F.count_if(F.col("maxSupply") == zero).alias("zero_max_supply"),
        F.count_if(F.col("vwap24Hr") == zero).alias("zero_vwap"),
        F.count_if(F.col("explorer") == "N/D").alias("na_explorer"),
        F.count_if(F.col("rank").isNull()).alias("null_rank"),
        F.count_if(F.col("id").isNull()).alias("null_id"),
        F.count_if(F.col("symbol").isNull()).alias("null_symbol"),
    )


def duplicate_history_keys(history: DataFrame) -> DataFrame:
    """(id, timestamp) keys written more than once, with copy and write counts and disagreement.

    Two partial aggregates: by (key, ingestAt) then by key, so distinct writes are counted
    without a distinct aggregate; copies disagree when the least and greatest content differ.
    """
    content = F.struct("rank", "symbol", "name", *MEASURES, "explorer")
    keyed = history.where(F.col("id").isNotNull() & F.col("timestamp").isNotNull())
    per_write = keyed.groupBy("id", "timestamp", "ingestAt").agg(
        F.count(F.lit(1)).alias("n"), F.min(content).alias("lo"), F.max(content).alias("hi"),
        F.min("_id").alias("first_id"), F.max("_id").alias("last_id"),
    )
    per_key = per_write.groupBy("id", "timestamp").agg(
        F.sum("n").alias("copies"), F.count(F.lit(1)).alias("writes"),
        F.min("lo").alias("lo"), F.max("hi").alias("hi"),
        F.min("first_id").alias("first_id"), F.max("last_id").alias("last_id"),
    )
    return per_key.where(F.col("copies") > 1).select(
        "id", "timestamp", "copies", "writes",
        (~F.col("lo").eqNullSafe(F.col("hi"))).alias("conflicting"), "first_id", "last_id",
    )


def history_rows_by_run(history: DataFrame) -> DataFrame:
    """Per writing run (ingestBy, ingestAt): rows, snapshot span, and rows replaying an earlier run.

    A row is a replay when its (id, timestamp) was also written by a run with an earlier
    ingestAt.  Rows are first reduced to one count per (key, run), so a key written many
    times costs one row per run, and every step is a partial aggregate or a join of
    reduced sets.
    """
    runs = history.groupBy("ingestBy", "ingestAt").agg(
        F.count(F.lit(1)).alias("rows"),
        F.min("timestamp").alias("first_timestamp"),
        F.max("timestamp").alias("last_timestamp"),
    )
    keyed = history.where(F.col("id").isNotNull() & F.col("timestamp").isNotNull())
    per_key_run = keyed.groupBy("id", "timestamp", "ingestBy", "ingestAt").agg(F.count(F.lit(1)).alias("n"))
    first_write = per_key_run.groupBy("id", "timestamp").agg(F.min("ingestAt").alias("first_write"))
    replays = per_key_run.join(first_write, ["id", "timestamp"]).where(F.col("ingestAt") > F.col("first_write"))
    replayed = replays.groupBy("ingestBy", "ingestAt").agg(F.sum("n").alias("replayed"))
    return runs.join(replayed, ["ingestBy", "ingestAt"], "left").select(
        "ingestBy", "ingestAt", "rows", "first_timestamp", "last_timestamp",
        F.coalesce(F.col("replayed"), F.lit(0)).cast("long").alias("replayed"),
    )


def symbol_collisions(history: DataFrame) -> DataFrame:
    """Symbols shared by several asset ids, or differing from another only by letter case."""
    pairs = history.where(F.col("symbol").isNotNull()).select("symbol", "id").distinct()
    per_symbol = pairs.groupBy("symbol").agg(F.count("id").alias("ids"))
    variants = per_symbol.withColumn(
        "case_variants", F.count(F.lit(1)).over(Window.partitionBy(F.upper("symbol")))
    )
    return variants.where((F.col("ids") > 1) | (F.col("case_variants") > 1)).select("symbol", "ids", "case_variants")


def snapshot_gaps(history: DataFrame, max_gap: int = 900) -> DataFrame:
    """Consecutive distinct instants of one asset further apart than `max_gap` seconds.

    Instants are windowed per (asset, UTC day), not per asset, so an asset with a huge
    history spreads over many tasks.  Pairs that straddle days come from each day's last
    instant and the next quoted day's first, found over one row per (asset, day).
    """
    instants = history.where(F.col("id").isNotNull() & F.col("timestamp").isNotNull()).select(
        "id", "timestamp", utc_day(F.col("timestamp")).alias("_day")
    ).distinct()
    inside = instants.select(
        "id", F.col("timestamp").alias("gap_start"),
        F.lead("timestamp").over(Window.partitionBy("id", "_day").orderBy("timestamp")).alias("gap_end"),
    )
    edges = instants.groupBy("id", "_day").agg(F.min("timestamp").alias("_first"), F.max("timestamp").alias("_last"))
    across = edges.select(
        "id", F.col("_last").alias("gap_start"),
        F.lead("_first").over(Window.partitionBy("id").orderBy("_day")).alias("gap_end"),
    )
    gaps = inside.unionByName(across).where(F.col("gap_end").isNotNull())
    seconds = F.unix_seconds(F.col("gap_end")) - F.unix_seconds(F.col("gap_start"))
    return gaps.select("id", "gap_start", "gap_end", seconds.alias("gap_seconds")).where(
        F.col("gap_seconds") > max_gap
    )


def moving_average_price(history: DataFrame, hours: int = 24) -> DataFrame:
    """Trailing mean price of each asset over (t - hours, t], at each of its unique instants.

    Time is cut into buckets seven windows long; rows in the last window of a bucket are
    also copied into the next bucket, so each bucket holds all rows any of its own
    frames can reach.  Windows run per (asset, bucket): an asset with a huge history
    spreads over many tasks, at the cost of about one row in seven read twice.
    """
    unique = one_per_key(
        history.where(F.col("id").isNotNull() & F.col("timestamp").isNotNull()),
        ["id", "timestamp"], ["id", "timestamp", "priceUsd", "_id"],
    )
    span = hours * 3_600_000_000
    width = 7 * span
    t = F.unix_micros("timestamp")
    bucket = F.floor(t / F.lit(width)).cast("long")
    rows = unique.select("id", "timestamp", "priceUsd", t.alias("_t"), bucket.alias("_bucket"), F.lit(True).alias("_own"))
    tail = F.col("_t") >= (F.col("_bucket") + 1) * F.lit(width) - F.lit(span)
    copies = rows.where(tail).withColumns({"_bucket": F.col("_bucket") + 1, "_own": F.lit(False)})
    window = Window.partitionBy("id", "_bucket").orderBy("_t").rangeBetween(-(span - 1), 0)
    framed = rows.unionByName(copies).select(
        "id", "timestamp", "_own",
        F.col("priceUsd").cast("double").alias("price_usd"),
        (F.sum("priceUsd").over(window).cast("double") / F.count(F.lit(1)).over(window)).alias("avg_24h"),
        F.count(F.lit(1)).over(window).alias("window_rows"),
    )
    return framed.where("_own").select("id", "timestamp", "price_usd", "avg_24h", "window_rows")


def market_dominance(history: DataFrame) -> DataFrame:
    """Each asset's share of total market cap over every asset's newest row, ranked."""
    latest = latest_per_asset(history, ["id", "symbol", "marketCapUsd"]).select(
        "id", "symbol", F.col("marketCapUsd").cast("double").alias("market_cap_usd")
    ).checkpoint()  # both the total and the shares read it
    total = latest.agg(F.sum("market_cap_usd")).scalar()
    shared = latest.withColumn(
        "share", F.when(total != 0, F.col("market_cap_usd") / total)
    )
    ranked = number_rows(shared, [F.col("share").desc_nulls_last(), F.col("id").asc()])
    return ranked.select("id", "symbol", "market_cap_usd", "share", "position")


def approx_distinct_assets_daily(history: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Per UTC date: exact rows and a HyperLogLog++ estimate of distinct asset ids."""
    return history.where(F.col("timestamp").isNotNull()).groupBy(utc_day(F.col("timestamp")).alias("date")).agg(
        F.count(F.lit(1)).alias("rows"),
        F.approx_count_distinct("id", rsd).alias("assets_estimate"),
    )


def approx_price_quantiles(history: DataFrame, accuracy: int = 1000) -> DataFrame:
    """Per symbol: row count and approximate 50th, 90th and 99th percentile of price.

    `percentile_approx` returns values that occur in the data, within 1/accuracy of
    the requested rank, from mergeable per-task sketches (no group is collected).
    """
    q = F.percentile_approx(F.col("priceUsd").cast("double"), [0.5, 0.9, 0.99], accuracy)
    return history.where(F.col("symbol").isNotNull()).groupBy("symbol").agg(
        F.count(F.lit(1)).alias("rows"), q.alias("q")
    ).select("symbol", "rows", F.col("q")[0].alias("p50"), F.col("q")[1].alias("p90"), F.col("q")[2].alias("p99"))


_LATEST = ["symbol", "name", "rank", "supply", "marketCapUsd", "volumeUsd24Hr"]


def merge_periods(rows: DataFrame, resolution, period_start) -> DataFrame:
    """Downsampled rows merged into longer periods, given as columns of `resolution` and `period_start`.

    Merging in several steps (hours, then days) gives the same rows as merging at once.
    """
    at = F.col("period_start")
    priced = F.when(F.col("open_usd").isNotNull(), at)
    merged = rows.groupBy("id", period_start.alias("_start"), resolution.alias("resolution")).agg(
        F.sum("snapshots").alias("snapshots"), F.min_by("open_usd", priced).alias("open_usd"), F.max_by("close_usd", priced).alias("close_usd"),
        F.min("low_usd").alias("low_usd"), F.max("high_usd").alias("high_usd"), F.max_by(F.struct(*_LATEST), at).alias("_last"))
    return merged.select("id", F.col("_start").alias("period_start"), "resolution", "snapshots",
                         "open_usd", "close_usd", "low_usd", "high_usd", "_last.*")


def start_of(seconds: int, at) -> F.Column:
    """The start of the UTC period of `seconds` that holds an instant."""
    return F.timestamp_seconds(F.floor(F.unix_micros(at) / (seconds * 1_000_000)) * seconds)


def downsample_history(history: DataFrame, whole_days: int = 7, hourly_days: int = 14) -> DataFrame:
    """The newest `whole_days` as they are, the `hourly_days` before as one row per asset and hour, older ones per day.

    Prices of 0 stand for missing ones and are left out.  Rows without id or timestamp are left out.
    """
    unique = one_per_key(history.where(F.col("id").isNotNull() & F.col("timestamp").isNotNull()), ["id", "timestamp"],
                         ["_id", "id", "timestamp", "priceUsd", *_LATEST])
    price = F.when(F.col("priceUsd") > 0, F.col("priceUsd"))
    rows = unique.select("id", F.col("timestamp").alias("period_start"), F.lit(1).cast("long").alias("snapshots"),
                         *[price.alias(name) for name in ("open_usd", "close_usd", "low_usd", "high_usd")], *_LATEST)
    newest = utc_day(newest_instant(history.where(F.col("id").isNotNull())).scalar())
    at = F.col("period_start")
    age = F.datediff(newest, utc_day(at))
    whole, hourly = age < whole_days, age < whole_days + hourly_days
    return merge_periods(rows, F.when(whole, "snapshot").when(hourly, "hour").otherwise("day"),
                         F.when(whole, at).when(hourly, start_of(3600, at)).otherwise(start_of(86400, at)))
