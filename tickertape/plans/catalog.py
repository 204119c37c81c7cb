"""The query catalogue: every job as a function of (spark, data_dir).

`data_dir` is a folder of Parquet tables (`asset_history`, `feed_messages`,
`response_lines`, `holdings`, `summary_requests`, ...).  Each function reads the
tables it needs and returns a lazy DataFrame; jobs that keep tables or checkpoints
write them to a fresh folder under the session's `spark.checkpoint.dir`.

Catalogue runs stamp refined rows with one fixed actor and start time, so that a
re-run of a job reproduces its tables exactly.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tickertape.functions.ordering import rank_nulls_last, text_nulls_last
from tickertape.operators import history as hist
from tickertape.operators import holdings as hold
from tickertape.operators import refine as ref
from tickertape.operators import consistency, quotes, risk, series, summary, topic_audit
from tickertape.plans import dashboard, maintenance, market_state
from tickertape.schema import REFINED_SCHEMA
from tickertape.session import new_location
from tickertape.sources import history_store as store
from tickertape.sources import responses, tables, topic
from tickertape.streaming import jobs as streams
from tickertape.streaming import price_alerts

ACTOR = "tester@host"
STARTED_AT = "2024-02-01 00:00:00"
# When appended documents are written: after everything stored, so that their ids sort last.
WRITTEN_AT = "2026-03-10 00:00:00"

# How many leading symbols the charts show when no symbols are given.
CHART_SYMBOLS = 5


def _history(spark: SparkSession, data_dir: str) -> DataFrame:
    return tables.history(spark, data_dir)


def leading_symbols(history: DataFrame, k: int = CHART_SYMBOLS) -> list[str]:
    """The first `k` symbols by best-ever rank, skipping case variants of one already chosen."""
    best = history.where(F.col("symbol").isNotNull()).groupBy("symbol").agg(F.min("rank").alias("best_rank"))
    order = [rank_nulls_last("best_rank"), text_nulls_last("symbol")]
    variant = F.row_number().over(Window.partitionBy(F.upper("symbol")).orderBy(*order))
    top = best.withColumn("variant", variant).where(F.col("variant") == 1).orderBy(*order).limit(k)
    return [row.symbol for row in top.collect()]


# -- stored history --------------------------------------------------------------------

def analysis_frame(spark: SparkSession, data_dir: str) -> DataFrame:
    """The history as the dashboard analyses it: no storage id, measures as doubles, change as a fraction."""
    return hist.analysis_frame(_history(spark, data_dir))


def default_date_range(spark: SparkSession, data_dir: str) -> DataFrame:
    """The dashboard's default range: the newest stored date as start and end."""
    return hist.default_date_range(_history(spark, data_dir))


def today_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """All rows dated the current UTC date, the dashboard's latest-data filter."""
    return hist.today_rows(_history(spark, data_dir))


def latest_snapshot_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every row at the newest snapshot instant of the whole table."""
    return hist.latest_snapshot_rows(_history(spark, data_dir))


def top_ranked(spark: SparkSession, data_dir: str) -> DataFrame:
    """The top 100 rows by rank of the newest snapshot, one per asset, numbered."""
    return hist.top_ranked(_history(spark, data_dir), 100)


def leaderboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """The formatted leaderboard of the newest snapshot, with display labels and colour class."""
    return dashboard.leaderboard(_history(spark, data_dir), 100)


def leaderboard_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """The top 100 of every stored instant, to replay and compare past leaderboards."""
    return hist.leaderboard_history(_history(spark, data_dir), 100)


def latest_per_asset(spark: SparkSession, data_dir: str) -> DataFrame:
    """The newest stored row of every asset: the current state of each asset."""
    return hist.latest_per_asset(_history(spark, data_dir))


def rank_movers(spark: SparkSession, data_dir: str) -> DataFrame:
    """How each asset's rank changed between its two newest instants."""
    return hist.rank_movers(_history(spark, data_dir))


def snapshot_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per instant: rows, distinct assets, total market cap and missing ranks."""
    return hist.snapshot_stats(_history(spark, data_dir))


def change_class_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per instant, how many assets fell, rose or stayed flat over 24 hours."""
    return hist.change_class_counts(_history(spark, data_dir))


def fill_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per day, rows carrying default fills or missing identity."""
    return hist.fill_quality_report(_history(spark, data_dir))


def duplicate_history_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """(id, timestamp) keys written more than once, and whether the copies disagree."""
    return hist.duplicate_history_keys(_history(spark, data_dir))


def dedup_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """The history with replayed writes removed, keeping the latest write per key."""
    return hist.dedup_history(_history(spark, data_dir))


def history_rows_by_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lineage per writing run: rows, snapshot span and replays of earlier runs."""
    return hist.history_rows_by_run(_history(spark, data_dir))


def symbol_collisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Symbols shared by several assets or differing from another only by case."""
    return hist.symbol_collisions(_history(spark, data_dir))


def snapshot_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Holes longer than 15 minutes in each asset's quote history."""
    return hist.snapshot_gaps(_history(spark, data_dir), 900)


def moving_average_price(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trailing 24-hour mean price of each asset at each of its instants."""
    return hist.moving_average_price(_history(spark, data_dir), 24)


def market_dominance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each asset's share of total market cap at its newest row, ranked."""
    return hist.market_dominance(_history(spark, data_dir))


def approx_distinct_assets_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per day, rows and an approximate count of distinct assets."""
    return hist.approx_distinct_assets_daily(_history(spark, data_dir))


def approx_price_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per symbol, approximate median, 90th and 99th percentile price."""
    return hist.approx_price_quantiles(_history(spark, data_dir))


def symbols_by_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """The symbol picker: every symbol by the best rank it ever held."""
    return summary.symbols_by_rank(_history(spark, data_dir))


def all_symbols_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Identity and newest figures of every symbol over the whole history."""
    return summary.all_symbols_summary(_history(spark, data_dir))


def daily_price_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per symbol and day: open, close, low, high, mean price and rows."""
    return summary.daily_price_summary(_history(spark, data_dir))


def price_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean price per snapshot instant and symbol over all history."""
    return series.price_series(_history(spark, data_dir))


def market_cap_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean market cap per snapshot instant and symbol over all history."""
    return series.market_cap_series(_history(spark, data_dir))


def price_series_wide(spark: SparkSession, data_dir: str) -> DataFrame:
    """The charted price series of the leading symbols: one column per symbol."""
    history = _history(spark, data_dir)
    return series.price_series_wide(history, leading_symbols(history))


def forward_filled_price_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Prices of the leading symbols on a shared time axis, last value carried forward."""
    history = _history(spark, data_dir)
    return series.forward_filled_price_series(history, leading_symbols(history))


def dashboard_default_view(spark: SparkSession, data_dir: str) -> DataFrame:
    """The dashboard's opening summary: best-ranked symbol over the newest date."""
    return _delivered_view(spark, dashboard.default_view(_history(spark, data_dir)))


def dashboard_view(spark: SparkSession, data_dir: str, symbol: str = "USDQ", start: str = "2026-02-10",
                   end: str = "2026-02-20", quantity: float = 2.5) -> DataFrame:
    """The dashboard for a chosen symbol, date range and quantity: its summary, with series and leaderboard written."""
    return _delivered_view(spark, dashboard.view(_history(spark, data_dir), symbol, start, end, quantity))


def market_cap_series_wide(spark: SparkSession, data_dir: str, symbols=("AAA", "LSP", "XLE", "USDQ")) -> DataFrame:
    """The charted market-cap series of chosen symbols: one column per symbol."""
    return series.market_cap_series_wide(_history(spark, data_dir), symbols)


def _delivered_view(spark: SparkSession, view: dashboard.DashboardView) -> DataFrame:
    """Writes the summary, both series and the leaderboard of a view; the summary read back."""
    target = new_location(spark, "dashboard-view")
    for name, part in view._asdict().items():
        # Display labels hold characters that column names in files should not.
        plain = part.toDF(*[column.replace("#", "position").replace(" ", "_").lower() for column in part.columns])
        plain.write.parquet(f"{target}/{name}")
    return spark.read.parquet(f"{target}/summary")


def compact_history_by_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rewrites the history partitioned by snapshot date and reads it back."""
    target = new_location(spark, "history-by-date")
    maintenance.compact_history_by_date(_history(spark, data_dir), target)
    return store.read_by_date(spark, target)


def market_cap_consistency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows whose stored market cap is more than 1% away from price × supply."""
    return consistency.market_cap_consistency(_history(spark, data_dir), 0.01)


def reported_change_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Snapshots whose reported 24-hour change is over one point away from the stored prices' change."""
    return consistency.reported_change_check(_history(spark, data_dir), 1.0)


def rank_consistency_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Snapshot rows whose stored rank differs from their place by stored market cap."""
    return consistency.rank_consistency_check(_history(spark, data_dir))


def volume_spikes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Snapshots with more than twice the asset's median volume of the seven days before."""
    return quotes.volume_spikes(_history(spark, data_dir), 2.0, 7)


def stale_quotes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Feeds that repeat an asset's price and volume over three or more snapshots."""
    return quotes.stale_quotes(_history(spark, data_dir), tables.venue_quotes(spark, data_dir), 3)


def consolidated_venue_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """One price per asset and poll from all venues' quotes of the last 24 hours, beside the listed price."""
    return quotes.consolidated_venue_prices(_history(spark, data_dir), tables.venue_quotes(spark, data_dir), 24)


def downsample_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """The history made small: the last week whole, two weeks by the hour, older days as one row per asset."""
    target = new_location(spark, "history-small")
    maintenance.shrink_history(_history(spark, data_dir), f"{target}/rows", f"{target}/unkeyed", 7, 14)
    return spark.read.parquet(f"{target}/rows").drop(store.SNAPSHOT_DATE)


def price_series_gaps_by_symbol(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per symbol and day, the stored instants at which it has no price: the holes of its chart."""
    return series.price_series_gaps_by_symbol(_history(spark, data_dir))


def asset_risk_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return, volatility and deepest fall of every asset over its daily closes."""
    return risk.asset_risk_report(_history(spark, data_dir))


def market_index_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """The market's daily return, weighted by capitalisation, and an index chained from it."""
    return risk.market_index_daily(_history(spark, data_dir))


# -- requests and holdings ---------------------------------------------------------------

def asset_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Answers every dashboard request: identity, newest figures, USD value, display texts."""
    return summary.asset_summary(_history(spark, data_dir), tables.summary_requests(spark, data_dir))


def summary_requests_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Requests the summary cannot answer, each with its reason."""
    target = new_location(spark, "rejected-requests")
    rejected = summary.summary_requests_validation(_history(spark, data_dir), tables.summary_requests(spark, data_dir))
    rejected.write.parquet(target)
    return spark.read.parquet(target)


def holdings_value_usd(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every holding valued at the newest stored price of its symbol."""
    return hold.holdings_value_usd(tables.holdings(spark, data_dir), _history(spark, data_dir))


def portfolio_value_latest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each account's holdings value at the newest stored prices."""
    return hold.portfolio_value_latest(tables.holdings(spark, data_dir), _history(spark, data_dir))


def portfolio_value_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each account's holdings value at every day's closing prices."""
    return hold.portfolio_value_daily(tables.holdings(spark, data_dir), _history(spark, data_dir))


def holdings_gain_since_update(spark: SparkSession, data_dir: str) -> DataFrame:
    """What every holding gained or lost in US dollars since it was last updated."""
    return hold.holdings_gain_since_update(tables.holdings(spark, data_dir), _history(spark, data_dir))


def portfolio_risk_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much each account's present holdings could lose in a day, by every stored day's price changes."""
    return risk.portfolio_risk_report(tables.holdings(spark, data_dir), _history(spark, data_dir))


def holdings_unmatched_symbols(spark: SparkSession, data_dir: str) -> DataFrame:
    """Holding symbols with no exact stored symbol, with loose matches."""
    return hold.holdings_unmatched_symbols(tables.holdings(spark, data_dir), _history(spark, data_dir))


# -- topic and landed files --------------------------------------------------------------

def refine_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refines the topic's messages into typed, filled, audit-stamped rows."""
    return ref.refine(tables.feed_messages(spark, data_dir), ACTOR, STARTED_AT)


def ingest_raw_assets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flattens the topic's messages into raw asset rows with wire strings."""
    return ref.ingest(tables.feed_messages(spark, data_dir), ACTOR, STARTED_AT)


def message_parse_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classifies every topic message by what refinement can make of it."""
    return topic_audit.message_parse_outcomes(tables.feed_messages(spark, data_dir))


def duplicate_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Message values sent more than once, such as producer retries."""
    return topic_audit.duplicate_messages(tables.feed_messages(spark, data_dir))


def late_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Messages delivered more than an hour after their snapshot was taken."""
    return topic_audit.late_messages(tables.feed_messages(spark, data_dir), 3600)


def partition_offset_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per topic partition: offsets present, holes, null values, time span."""
    return topic_audit.partition_offset_summary(tables.feed_messages(spark, data_dir))


def publish_landed_responses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publishes valid landed lines as keyless messages and quarantines the rest."""
    out = new_location(spark, "publish")
    return maintenance.publish_landed_responses(
        tables.response_lines(spark, data_dir), path=f"{out}/topic", quarantine_path=f"{out}/quarantine"
    )


def invalid_response_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """The quarantine: non-empty landed lines that are not valid JSON."""
    return responses.invalid_lines(tables.response_lines(spark, data_dir))


def backfill_history_from_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refines landed response files straight into the date-partitioned history."""
    target = new_location(spark, "backfill")
    lines = tables.response_lines(spark, data_dir)
    maintenance.backfill_history_from_files(lines, target, ACTOR, STARTED_AT)
    return maintenance.read_backfilled_history(spark, target)


def recover_split_responses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refines the responses that landed pretty-printed over several lines, which publishing has to skip."""
    target = new_location(spark, "recovered")
    maintenance.recover_split_responses(tables.response_lines(spark, data_dir), f"{target}/history", f"{target}/quarantine", ACTOR, STARTED_AT)
    return maintenance.read_recovered_history(spark, f"{target}/history")


def append_history_idempotent(spark: SparkSession, data_dir: str) -> DataFrame:
    """Appends the refined topic batch to the history; a retry replaces it."""
    log = new_location(spark, "history-log")
    maintenance.append_refined_batch(tables.feed_messages(spark, data_dir), log, 0, ACTOR, STARTED_AT)
    return store.read_layered(spark, _history(spark, data_dir), log)


def upsert_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merges refined topic rows into the history, one row per asset and instant."""
    target = new_location(spark, "history-merged")
    merged = maintenance.upsert_history(_history(spark, data_dir), tables.feed_messages(spark, data_dir),
                                        ACTOR, STARTED_AT)
    store.write_by_date(merged, target)
    return store.read_by_date(spark, target, schema=REFINED_SCHEMA).drop(store.SNAPSHOT_DATE)


def document_store_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Appends the refined topic batch as documents and reads the whole store back.

    The stored collection is the store's existing content; appended documents land in
    their own batch partitions next to it, so nothing already stored is rewritten.
    """
    appended = new_location(spark, "documents")
    fresh = maintenance.refine_documents(tables.feed_messages(spark, data_dir), ACTOR, STARTED_AT, WRITTEN_AT)
    store.write_documents(fresh, 0, path=appended)
    return store.read_layered(spark, _history(spark, data_dir), appended, keep_storage_id=True)


def refresh_market_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """The whole flow in one job: publish landed lines, refine the topic, extend the history, renew each asset's state."""
    root = new_location(spark, "market-state")
    market_state.refresh(_history(spark, data_dir), tables.feed_messages(spark, data_dir), tables.response_lines(spark, data_dir),
                         root, ACTOR, STARTED_AT)
    return market_state.read_state(spark, root)


# -- streaming ---------------------------------------------------------------------------

def _topic_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    return topic.stream_topic(spark, data_dir, file_name="feed_messages.parquet")


def stream_refine_to_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Streams the topic into the history table with a checkpoint."""
    where = new_location(spark, "stream-history")
    streams.run(streams.refine_to_history(_topic_stream(spark, data_dir), f"{where}/table", f"{where}/checkpoint",
                                          ACTOR, STARTED_AT))
    return store.read_batches(spark, f"{where}/table").select(*REFINED_SCHEMA.fieldNames())


def stream_refine_distinct_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Streams the topic into the history, skipping repeated message values."""
    where = new_location(spark, "stream-distinct")
    streams.run(streams.refine_distinct_messages(_topic_stream(spark, data_dir), f"{where}/table",
                                                 f"{where}/checkpoint", ACTOR, STARTED_AT))
    return store.read_batches(spark, f"{where}/table").select(*REFINED_SCHEMA.fieldNames())


def stream_quarantine_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Streams messages that yield no rows into a quarantine with the reason."""
    where = new_location(spark, "stream-quarantine")
    streams.run(streams.quarantine_messages(_topic_stream(spark, data_dir), f"{where}/table", f"{where}/checkpoint"))
    return streams.read_quarantine(spark, f"{where}/table")


def stream_latest_per_asset(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keeps the newest row of every asset current as messages stream in."""
    where = new_location(spark, "stream-latest")
    streams.run(streams.latest_per_asset(_topic_stream(spark, data_dir), f"{where}/table", f"{where}/checkpoint",
                                         ACTOR, STARTED_AT))
    return streams.read_latest_per_asset(spark, f"{where}/table")


def stream_price_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keeps price cells current as messages stream in, late ones included."""
    where = new_location(spark, "stream-prices")
    streams.run(streams.price_series(_topic_stream(spark, data_dir), f"{where}/table", f"{where}/checkpoint",
                                     ACTOR, STARTED_AT))
    return streams.read_price_series(spark, f"{where}/table")


def stream_snapshot_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keeps per-instant row, asset and message counts current while streaming."""
    where = new_location(spark, "stream-counts")
    for query in streams.snapshot_counts(_topic_stream(spark, data_dir), f"{where}/table", f"{where}/checkpoint",
                                         ACTOR, STARTED_AT):
        streams.run(query)
    return streams.read_snapshot_counts(spark, f"{where}/table")


def stream_price_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Alerts on price moves of over 10% between neighbouring snapshots, corrected when late messages arrive."""
    where = new_location(spark, "stream-alerts")
    streams.run(price_alerts.price_alerts(_topic_stream(spark, data_dir), f"{where}/table", f"{where}/checkpoint", ACTOR, STARTED_AT))
    return price_alerts.read_price_alerts(spark, f"{where}/table")
