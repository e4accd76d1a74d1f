"""Named jobs over a folder of tables.

Each function takes a session and the folder that holds the landed,
staged and current tables (``power_staging.parquet`` and so on) and returns a
DataFrame. Jobs that the domain defines as writing (merges, marts, staging)
write their tables into a fresh run folder under the session's warehouse (see
``wattgrid.storage``) and return what they wrote.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wattgrid.operators import energy, forecast, gaps, history, levels, marts, model, monitors, payloads, reports, sketches, unnest, yields
from wattgrid.operators.checks import failed_checks
from wattgrid.operators.dedup import keep_first, latest_staged
from wattgrid.operators.merge import action_counts, detect_changes, merge_pruned, upsert_rows
from wattgrid.operators.requests import plan_requests
from wattgrid.plans import ingest, refresh, replay, star
from wattgrid.sources.api import read_responses
from wattgrid.sources.views import sql_over_views
from wattgrid.streaming import ingest as stream_ingest
from wattgrid.streaming import maintained, silence
from wattgrid.streaming.sources import run_to_end, stream_table
from wattgrid.plans.cdc import initial_rows, partition_value, run_merge, write_current
from wattgrid.plans.marts import replace_mart
from wattgrid.plans.withdrawals import remove_withdrawn
from wattgrid.schemas import CAPACITY, DATASETS, POWER, PRICE, SPECS, TABLE_FILES
from wattgrid.storage import materialize, path_exists, read_table, resumable_dir, run_dir, spread_small, table_path, write_table

log = logging.getLogger(__name__)


def _staged(spark: SparkSession, root: str, dataset: str) -> DataFrame:
    return read_table(spark, root, TABLE_FILES[("staging", dataset)])


def _current(spark: SparkSession, root: str, dataset: str) -> DataFrame:
    return read_table(spark, root, TABLE_FILES[("current", dataset)])


def _current_if_any(spark: SparkSession, root: str, dataset: str) -> DataFrame | None:
    """The current table, or None before the first merge has made it."""
    path = table_path(root, TABLE_FILES[("current", dataset)])
    return _current(spark, root, dataset) if path_exists(spark, path) else None


# ---------------------------------------------------------------- deduplication


def dedup_public_power(spark: SparkSession, root: str) -> DataFrame:
    """Latest staged production row per country, timestamp and production type."""
    spec = SPECS[POWER]
    return latest_staged(_staged(spark, root, POWER), spec, spec.scoped_keys)


def dedup_price(spark: SparkSession, root: str) -> DataFrame:
    """Latest staged price row per bidding zone and timestamp."""
    spec = SPECS[PRICE]
    return latest_staged(_staged(spark, root, PRICE), spec, spec.scoped_keys)


def dedup_installed_power(spark: SparkSession, root: str) -> DataFrame:
    """Latest staged capacity row per country, decommission flag, year and type."""
    spec = SPECS[CAPACITY]
    return latest_staged(_staged(spark, root, CAPACITY), spec, spec.scoped_keys)


# ---------------------------------------------------------------- merges


def _cdc(spark: SparkSession, root: str, dataset: str, scoped: bool, null_safe: bool) -> DataFrame:
    spec = SPECS[dataset]
    out = run_dir(spark, f"cdc-{dataset}") + "/current"
    run = run_merge(
        spark,
        _staged(spark, root, dataset),
        out,
        spec,
        scoped=scoped,
        null_safe=null_safe,
        target=_current_if_any(spark, root, dataset),
    )
    log.info("merge %s into %s: %d inserted, %d updated", dataset, out, run.counts["inserted"], run.counts["updated"])
    return run.result


def cdc_public_power(spark: SparkSession, root: str) -> DataFrame:
    """Production merge on (timestamp, production_type), the unscoped table key."""
    return _cdc(spark, root, POWER, scoped=False, null_safe=False)


def cdc_price(spark: SparkSession, root: str) -> DataFrame:
    """Price merge on timestamp; updates price and unit only."""
    return _cdc(spark, root, PRICE, scoped=False, null_safe=False)


def cdc_installed_power(spark: SparkSession, root: str) -> DataFrame:
    """Capacity merge on (year, production_type); updates installed_power only."""
    return _cdc(spark, root, CAPACITY, scoped=False, null_safe=False)


def cdc_public_power_null_safe(spark: SparkSession, root: str) -> DataFrame:
    """Production merge where a filled or emptied value counts as a change."""
    return _cdc(spark, root, POWER, scoped=False, null_safe=True)


def cdc_price_null_safe(spark: SparkSession, root: str) -> DataFrame:
    """Price merge where a filled or emptied price or unit counts as a change."""
    return _cdc(spark, root, PRICE, scoped=False, null_safe=True)


def cdc_installed_power_null_safe(spark: SparkSession, root: str) -> DataFrame:
    """Capacity merge where a filled or emptied capacity counts as a change."""
    return _cdc(spark, root, CAPACITY, scoped=False, null_safe=True)


def cdc_public_power_scoped(spark: SparkSession, root: str) -> DataFrame:
    """Production merge per country, so that countries never overwrite each other."""
    return _cdc(spark, root, POWER, scoped=True, null_safe=False)


def cdc_price_scoped(spark: SparkSession, root: str) -> DataFrame:
    """Price merge per bidding zone and timestamp."""
    return _cdc(spark, root, PRICE, scoped=True, null_safe=False)


def cdc_installed_power_scoped(spark: SparkSession, root: str) -> DataFrame:
    """Capacity merge per country, decommission flag, year and type."""
    return _cdc(spark, root, CAPACITY, scoped=True, null_safe=False)


def _initial_load(spark: SparkSession, root: str, dataset: str) -> DataFrame:
    spec = SPECS[dataset]
    out = run_dir(spark, f"initial-load-{dataset}") + "/current"
    rows = materialize(spark, initial_rows(_staged(spark, root, dataset), spec), out + "-rows")
    write_current(rows, out, spec)
    return rows


def initial_load_public_power(spark: SparkSession, root: str) -> DataFrame:
    """First production table: one row per timestamp, type, country and request window."""
    return _initial_load(spark, root, POWER)


def initial_load_price(spark: SparkSession, root: str) -> DataFrame:
    """First price table: one row per timestamp."""
    return _initial_load(spark, root, PRICE)


def initial_load_installed_power(spark: SparkSession, root: str) -> DataFrame:
    """First capacity table: one row per year and production type."""
    return _initial_load(spark, root, CAPACITY)


def merge_metrics(spark: SparkSession, root: str) -> DataFrame:
    """Rows per action of the three unscoped merges (twelve rows)."""
    parts = []
    for dataset in (POWER, PRICE, CAPACITY):
        spec = SPECS[dataset]
        staged = _staged(spark, root, dataset)
        source = latest_staged(staged, spec, spec.keys)
        merged = merge_pruned(
            _current(spark, root, dataset), source, spec.keys, spec.columns, spec.compare, spec.assign,
            False, partition_value(spec), spec.partition_source, touch_rows=staged,
        )
        parts.append(action_counts(merged, dataset))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def merge_metrics_scoped(spark: SparkSession, root: str) -> DataFrame:
    """Rows per action of the three region-scoped merges (twelve rows)."""
    parts = []
    for dataset in (POWER, PRICE, CAPACITY):
        spec = SPECS[dataset]
        staged = _staged(spark, root, dataset)
        merged = merge_pruned(
            _current(spark, root, dataset), latest_staged(staged, spec, spec.scoped_keys), spec.scoped_keys, spec.columns,
            spec.scoped_compare, spec.assign, False, partition_value(spec), spec.partition_source, touch_rows=staged,
        )
        parts.append(action_counts(merged, dataset))
    return parts[0].unionByName(parts[1]).unionByName(parts[2])


def staging_freshness(spark: SparkSession, root: str) -> DataFrame:
    """Latest fetch and latest staging load of every country or zone, to spot stale feeds."""
    parts = []
    for dataset in DATASETS:
        scope = F.col("bzn" if dataset == PRICE else "country").alias("scope")
        never = F.lit(None).cast("timestamp")
        fetched = _responses(spark, root, dataset).select(scope, "fetched_at", never.alias("loaded_at"))
        loaded = _staged(spark, root, dataset).select(scope, never.alias("fetched_at"), "loaded_at")
        parts.append(fetched.unionByName(loaded).select(F.lit(dataset).alias("dataset"), "*"))
    rows = parts[0].unionByName(parts[1]).unionByName(parts[2])
    return rows.groupBy("dataset", "scope").agg(
        F.max("fetched_at").alias("latest_fetched_at"), F.max("loaded_at").alias("latest_loaded_at")
    )


def upsert_all_public_power(spark: SparkSession, root: str) -> DataFrame:
    """Unconditional upsert on (timestamp, production_type); written back as the table."""
    spec = SPECS[POWER]
    source = latest_staged(_staged(spark, root, POWER), spec, spec.keys)
    rows = upsert_rows(_current(spark, root, POWER), source, spec.keys, spec.columns)
    out = run_dir(spark, "upsert-public-power")
    done = materialize(spark, rows, out + "/result")
    write_current(done, out + "/current", spec)
    return done


def detect_changes_public_power(spark: SparkSession, root: str) -> DataFrame:
    """Current production rows the staged rows would change, old and new side by side."""
    spec = SPECS[POWER]
    source = latest_staged(_staged(spark, root, POWER), spec, spec.keys)
    return detect_changes(_current(spark, root, POWER), source, spec.keys, spec.compare)


def withdrawn_rows(spark: SparkSession, root: str) -> DataFrame:
    """Current rows that the latest response for their time no longer has; the tables are written without them."""
    out = run_dir(spark, "withdrawals")
    parts = [
        remove_withdrawn(spark, _responses(spark, root, d), _current(spark, root, d), d, f"{out}/{d}") for d in DATASETS
    ]
    return parts[0].unionByName(parts[1]).unionByName(parts[2])


# ---------------------------------------------------------------- marts


def daily_price_analysis(spark: SparkSession, root: str) -> DataFrame:
    """Flagship mart: daily wind production per wind type beside the day's mean price."""
    df = marts.daily_price_analysis(_current(spark, root, POWER), _current(spark, root, PRICE))
    return replace_mart(spark, df, run_dir(spark, "marts") + "/daily_price_analysis")


def daily_production_trend(spark: SparkSession, root: str) -> DataFrame:
    """Daily production totals per production type."""
    df = marts.daily_production_trend(_current(spark, root, POWER))
    return replace_mart(spark, df, run_dir(spark, "marts") + "/daily_production_trend")


def daily_energy(spark: SparkSession, root: str) -> DataFrame:
    """MWh per country, production type and day, whatever the measuring intervals."""
    return replace_mart(spark, energy.daily_energy(_current(spark, root, POWER)), run_dir(spark, "marts") + "/daily_energy")


def underperformance_prediction(spark: SparkSession, root: str) -> DataFrame:
    """Mean production per timestamp and production type."""
    df = marts.underperformance_prediction(_current(spark, root, POWER))
    return replace_mart(spark, df, run_dir(spark, "marts") + "/underperformance_prediction")


def production_30min(spark: SparkSession, root: str) -> DataFrame:
    """Mean production per 30-minute interval and production type."""
    return marts.production_30min(_current(spark, root, POWER))


def production_30min_by_country(spark: SparkSession, root: str) -> DataFrame:
    """Mean production per country, 30-minute interval and production type."""
    return marts.production_30min(_current(spark, root, POWER), by_country=True)


def wind_price_correlation(spark: SparkSession, root: str) -> DataFrame:
    """Pearson correlation of daily wind output and daily mean price per wind type."""
    analysis = marts.daily_price_analysis(_current(spark, root, POWER), _current(spark, root, PRICE))
    return marts.wind_price_correlation(analysis)


def underperformance_prediction_staged(spark: SparkSession, root: str) -> DataFrame:
    """Mean of every staged value per timestamp and type, revisions and repeats alike."""
    return marts.underperformance_prediction(_staged(spark, root, POWER))


def daily_price_analysis_by_zone(spark: SparkSession, root: str) -> DataFrame:
    """Daily wind production per country beside the mean price of each serving zone."""
    return marts.daily_price_analysis_by_zone(
        _current(spark, root, POWER), _current(spark, root, PRICE), read_table(spark, root, "zone_map")
    )


def daily_production_trend_by_country(spark: SparkSession, root: str) -> DataFrame:
    """Daily production totals per country and production type."""
    return marts.daily_production_trend(_current(spark, root, POWER), by_country=True)


def wind_price_correlation_by_zone(spark: SparkSession, root: str) -> DataFrame:
    """Correlation of daily wind output and price per country, zone and wind type."""
    return marts.wind_price_correlation_by_zone(daily_price_analysis_by_zone(spark, root))


# ---------------------------------------------------------------- reports


def avg_production_by_type(spark: SparkSession, root: str) -> DataFrame:
    """Mean production value per production type."""
    return reports.avg_production_by_type(_current(spark, root, POWER))


def avg_production_by_type_and_country(spark: SparkSession, root: str) -> DataFrame:
    """Mean production value per country and production type."""
    return reports.avg_production_by_type(_current(spark, root, POWER), by_country=True)


def max_price(spark: SparkSession, root: str) -> DataFrame:
    """Highest price over all zones (one row)."""
    return reports.max_price(_current(spark, root, PRICE))


def max_price_by_zone(spark: SparkSession, root: str) -> DataFrame:
    """Highest price per bidding zone."""
    return reports.max_price_by_zone(_current(spark, root, PRICE))


def installed_power_by_year(spark: SparkSession, root: str) -> DataFrame:
    """Total installed capacity per year, ascending."""
    return reports.installed_power_by_year(_current(spark, root, CAPACITY))


def installed_power_by_year_and_country(spark: SparkSession, root: str) -> DataFrame:
    """Installed capacity (decommissioning excluded) per country and year, sorted."""
    return reports.installed_power_by_year_and_country(_current(spark, root, CAPACITY))


def list_prices(spark: SparkSession, root: str) -> DataFrame:
    """Every row of the current price table."""
    return reports.list_rows(_current(spark, root, PRICE))


def preview_rows(spark: SparkSession, root: str, n: int = 100) -> DataFrame:
    """Up to ``n`` unchanged rows of the staged production table."""
    return reports.preview_rows(_staged(spark, root, POWER), n)


SUMMARY_REPORTS = """
SELECT 'average_value' AS report, production_type AS label, avg(value) AS value FROM public_power GROUP BY production_type
UNION ALL
SELECT 'max_price', NULL, max(price) FROM price
UNION ALL
SELECT 'total_power', CAST(year AS STRING), sum(installed_power) FROM installed_power GROUP BY year
"""


def data_reports(spark: SparkSession, root: str, query: str = SUMMARY_REPORTS) -> DataFrame:
    """Summary reports in SQL, or a ``query`` of your own, over the tables as session views.

    The views stay: current tables as ``public_power``, ``price`` and ``installed_power``,
    staged ones with the prefix ``stg_``.
    """
    views = {d: _current(spark, root, d) for d in DATASETS}
    return sql_over_views(spark, views | {f"stg_{d}": _staged(spark, root, d) for d in DATASETS}, query)


def capture_prices(spark: SparkSession, root: str) -> DataFrame:
    """Monthly price that each production type earned in its zone, beside the plain mean price."""
    power, price = _current(spark, root, POWER), _current(spark, root, PRICE)
    return yields.capture_prices(power, price, read_table(spark, root, "zone_map"))


def capacity_factors(spark: SparkSession, root: str) -> DataFrame:
    """Monthly use of the installed capacity per country and production type."""
    return yields.capacity_factors(_current(spark, root, POWER), _current(spark, root, CAPACITY))


def star_schema(spark: SparkSession, root: str) -> DataFrame:
    """Dimensional model of the current tables; returns the production facts with their dimensions."""
    tables = [_current(spark, root, d) for d in DATASETS]
    return star.build(spark, *tables, read_table(spark, root, "zone_map"), run_dir(spark, "star-schema"))


def daily_avg_price_by_zone(spark: SparkSession, root: str) -> DataFrame:
    """Mean day-ahead price and price count per zone and UTC day."""
    return reports.daily_avg_price_by_zone(_current(spark, root, PRICE))


# ---------------------------------------------------------------- monitors


def approx_price_percentiles(spark: SparkSession, root: str) -> DataFrame:
    """Approximate 5th, 50th and 95th price percentiles per zone."""
    return monitors.approx_price_percentiles(_current(spark, root, PRICE))


def price_sketches(spark: SparkSession, root: str) -> DataFrame:
    """Price percentiles of every zone's months and years, from one stored summary per zone and day."""
    daily = sketches.daily_price_sketches(_current(spark, root, PRICE))
    stored = materialize(spark, daily, run_dir(spark, "price-sketches") + "/daily")
    return sketches.period_percentiles(stored, sketches.months_and_years())


def approx_distinct_timestamps(spark: SparkSession, root: str) -> DataFrame:
    """Staged rows and approximate distinct quarter-hours per country and day."""
    return monitors.approx_distinct_timestamps(_staged(spark, root, POWER))


def data_quality_report(spark: SparkSession, root: str) -> DataFrame:
    """Staged rows of each country or zone that fail each quality check."""
    types = _current(spark, root, POWER)
    parts = [failed_checks(_staged(spark, root, d), SPECS[d], types) for d in DATASETS]
    return parts[0].unionByName(parts[1]).unionByName(parts[2])


def power_revision_history(spark: SparkSession, root: str) -> DataFrame:
    """Every version of each staged production value with its time of validity, written as a table."""
    versions = history.revision_history(_staged(spark, root, POWER), SPECS[POWER])
    return materialize(spark, versions, run_dir(spark, "revision-history") + "/public_power")


# ---------------------------------------------------------------- ingest


def _responses(spark: SparkSession, root: str, dataset: str) -> DataFrame:
    return read_table(spark, root, TABLE_FILES[("responses", dataset)], spread=True)


def _run_ingest(spark: SparkSession, root: str, dataset: str) -> DataFrame:
    out = run_dir(spark, f"ingest-{dataset}")
    run = ingest.run_ingest(
        spark, _responses(spark, root, dataset), dataset, f"{out}/staging", f"{out}/quarantine"
    )
    log.info("ingest %s: %d accepted responses, staging replaced: %s", dataset, run.accepted, run.replaced)
    return run.staged


def ingest_public_power(spark: SparkSession, root: str) -> DataFrame:
    """Validate landed production responses and stage one row per series and position."""
    return _run_ingest(spark, root, POWER)


def ingest_price(spark: SparkSession, root: str) -> DataFrame:
    """Validate landed price responses and stage prices paired with times by position."""
    return _run_ingest(spark, root, PRICE)


def ingest_installed_power(spark: SparkSession, root: str) -> DataFrame:
    """Validate landed capacity responses and stage one row per series and year."""
    return _run_ingest(spark, root, CAPACITY)


def ingest_capacity_periods(spark: SparkSession, root: str) -> DataFrame:
    """Stage yearly, monthly and daily capacity responses under the first day of each period."""
    out = run_dir(spark, "ingest-capacity-periods")
    return ingest.run_period_ingest(spark, _responses(spark, root, CAPACITY), f"{out}/staging", f"{out}/quarantine")


def validate_payloads(spark: SparkSession, root: str) -> DataFrame:
    """Presence checks of every landed response of the three datasets."""
    parts = []
    for dataset in DATASETS:
        reason = payloads.presence_reason(dataset, F.col("_v"))
        parts.append(
            payloads.with_variant(_responses(spark, root, dataset)).select(
                F.lit(dataset).alias("dataset"),
                "request_id",
                reason.isNull().alias("is_valid"),
                reason.alias("reason"),
            )
        )
    return parts[0].unionByName(parts[1]).unionByName(parts[2])


def gate_payloads(spark: SparkSession, root: str) -> DataFrame:
    """Quarantine of every landed response that may not be staged, with its reason.

    Each body is parsed once. Accepted responses are passed on: they are written, in the
    layout of their responses table, to ``accepted/<dataset>`` beside the quarantine, where
    staging takes them up.
    """
    out = run_dir(spark, "gate-payloads")
    parts = []
    for dataset in DATASETS:
        responses = _responses(spark, root, dataset)
        checked = materialize(spark, payloads.check(responses, dataset).drop("_v"), f"{out}/checked/{dataset}")
        write_table(checked.where(F.col("reason").isNull()).select(responses.columns), f"{out}/accepted/{dataset}")
        parts.append(
            checked.where(F.col("reason").isNotNull()).select(
                F.lit(dataset).alias("dataset"), "request_id", "status", "reason", "body"
            )
        )
    return materialize(spark, parts[0].unionByName(parts[1]).unionByName(parts[2]), f"{out}/quarantine")


def quarantine_summary(spark: SparkSession, root: str) -> DataFrame:
    """Rejected landed responses per dataset and reason, with the HTTP statuses seen."""
    return gate_payloads(spark, root).groupBy("dataset", "reason").agg(
        F.count(F.lit(1)).alias("n_responses"),
        F.array_sort(F.collect_set("status")).alias("statuses"),
    )


def decode_power_payloads(spark: SparkSession, root: str) -> DataFrame:
    """Typed nested records of every production response body."""
    return payloads.decode_json(_responses(spark, root, POWER), POWER)


def _accepted(spark: SparkSession, root: str, dataset: str) -> DataFrame:
    out = run_dir(spark, f"accepted-{dataset}")
    return spread_small(ingest.accepted(spark, _responses(spark, root, dataset), dataset, out))


def unnest_public_power_cartesian(spark: SparkSession, root: str) -> DataFrame:
    """Accepted production responses unnested as every time with every value."""
    decoded = _accepted(spark, root, POWER)
    keep = ingest.keep_columns(POWER)
    rows = unnest.unnest_public_power_cartesian(decoded, keep)
    return rows.select(*SPECS[POWER].columns, "request_id")


def unnest_installed_power_cartesian(spark: SparkSession, root: str) -> DataFrame:
    """Accepted capacity responses unnested as every year with every value."""
    decoded = _accepted(spark, root, CAPACITY)
    keep = ingest.keep_columns(CAPACITY)
    rows = unnest.unnest_installed_power_cartesian(decoded, keep)
    return rows.select(*SPECS[CAPACITY].columns, "request_id")


def unnest_installed_power_monthly(spark: SparkSession, root: str, fmt: str = "yyyy-MM") -> DataFrame:
    """Monthly capacity responses unnested into rows keyed by the month's first day."""
    rows = ingest.monthly_rows(_responses(spark, root, CAPACITY), fmt)
    return rows.select(
        "period_start", "installed_power", "production_type", "country", "time_step",
        "installation_decommission", "request_id",
    )


def installed_power_by_month(spark: SparkSession, root: str, fmt: str = "yyyy-MM") -> DataFrame:
    """Installed capacity per country and month from the latest monthly responses."""
    rows = ingest.monthly_rows(_responses(spark, root, CAPACITY), fmt).where(
        (F.col("installation_decommission") == "false") & F.col("period_start").isNotNull()
    )
    latest = keep_first(
        rows,
        ["country", "period_start", "production_type"],
        [
            F.col("fetched_at").desc_nulls_last(),
            F.col("request_id").desc_nulls_last(),
            F.col("series_pos").desc(),
            F.col("pos").desc(),
        ],
    )
    return latest.groupBy("country", "period_start").agg(
        F.sum("installed_power").alias("total_power"),
        F.count("installed_power").alias("n_types"),
    )


# ---------------------------------------------------------------- planning and replay


def build_requests(
    spark: SparkSession, root: str, first_day: str = "2024-01-01", last_day: str = "2024-01-31", window_days: int = 1
) -> DataFrame:
    """API requests for every country and zone of the zone map over a date range."""
    return plan_requests(read_table(spark, root, "zone_map"), first_day, last_day, window_days)


def refetch_plan(spark: SparkSession, root: str) -> DataFrame:
    """Requests that fill the days with incomplete production or prices."""
    power, price = _current(spark, root, POWER), _current(spark, root, PRICE)
    return gaps.refetch_plan(power, price, read_table(spark, root, "zone_map"))


def _replay(spark: SparkSession, root: str, dataset: str) -> DataFrame:
    out = resumable_dir(spark, f"replay-{dataset}")
    return replay.replay(spark, _staged(spark, root, dataset), _current(spark, root, dataset), SPECS[dataset], out)


def replay_power_batches(spark: SparkSession, root: str) -> DataFrame:
    """Production table after applying every staged batch in load order (country-scoped merge)."""
    return _replay(spark, root, POWER)


def replay_price_batches(spark: SparkSession, root: str) -> DataFrame:
    """Price table after applying every staged batch in load order (zone-scoped merge)."""
    return _replay(spark, root, PRICE)


def replay_capacity_batches(spark: SparkSession, root: str) -> DataFrame:
    """Capacity table after applying every staged batch in load order (scoped merge)."""
    return _replay(spark, root, CAPACITY)


# ---------------------------------------------------------------- end-to-end refresh


def refresh_all(spark: SparkSession, root: str) -> DataFrame:
    """Ingest landed responses, merge them per region into the current tables, rebuild marts.

    Returns the refreshed flagship mart (daily wind production beside prices).
    """
    out = run_dir(spark, "refresh-all")
    responses = {d: _responses(spark, root, d) for d in DATASETS}
    targets = {d: _current(spark, root, d) for d in DATASETS}
    run = refresh.refresh(spark, responses, out, targets)
    for dataset, merged in run.merges.items():
        log.info("refresh %s: %d inserted, %d updated", dataset, merged.counts["inserted"], merged.counts["updated"])
    return run.analysis


def refresh_daily_production_trend(spark: SparkSession, root: str) -> DataFrame:
    """Per-country daily production mart kept current after the country-scoped merge.

    The mart is first built from the table as it stands; after the merge only the days
    with inserted or updated rows are written again.
    """
    out = run_dir(spark, "refresh-trend")
    spec = SPECS[POWER]
    if (before := _current_if_any(spark, root, POWER)) is not None:
        refresh.write_trend(before, f"{out}/daily_production_trend_by_country")
    merged = run_merge(
        spark, _staged(spark, root, POWER), f"{out}/current", spec, scoped=True, target=before
    )
    return refresh.refresh_trend(spark, merged, f"{out}/daily_production_trend_by_country")


# ---------------------------------------------------------------- streams


def _stream_ingest(spark: SparkSession, root: str, dataset: str) -> DataFrame:
    out = resumable_dir(spark, f"stream-ingest-{dataset}")
    source = stream_table(spark, root, TABLE_FILES[("responses", dataset)])
    run_to_end(stream_ingest.start(source, dataset, out, f"{out}/checkpoint"))
    return stream_ingest.read_staged(spark, out, dataset)


def stream_ingest_public_power(spark: SparkSession, root: str) -> DataFrame:
    """Stage production responses continuously as they land (append, exactly once)."""
    return _stream_ingest(spark, root, POWER)


def stream_ingest_price(spark: SparkSession, root: str) -> DataFrame:
    """Stage price responses continuously as they land (append, exactly once)."""
    return _stream_ingest(spark, root, PRICE)


def stream_ingest_installed_power(spark: SparkSession, root: str) -> DataFrame:
    """Stage capacity responses continuously as they land (append, exactly once)."""
    return _stream_ingest(spark, root, CAPACITY)


def stream_upsert_public_power(spark: SparkSession, root: str) -> DataFrame:
    """Upsert staged production rows continuously; the newest load wins per key."""
    out = resumable_dir(spark, "stream-upsert-public-power")
    spec = SPECS[POWER]
    source = stream_table(spark, root, TABLE_FILES[("staging", POWER)])
    query = maintained.start_upsert(spark, source, _current(spark, root, POWER), spec, f"{out}/table", f"{out}/checkpoint")
    run_to_end(query)
    return maintained.read_upserted(spark, f"{out}/table", spec)


def stream_production_30min(spark: SparkSession, root: str) -> DataFrame:
    """30-minute mean production per country and type over the latest staged values."""
    out = resumable_dir(spark, "stream-production-30min")
    source = stream_table(spark, root, TABLE_FILES[("staging", POWER)])
    query = maintained.start_aggregate(
        spark, source, SPECS[POWER], f"{out}/latest", f"{out}/mart", maintained.production_30min_by_day,
        f"{out}/checkpoint",
    )
    run_to_end(query)
    return spark.read.parquet(f"{out}/mart").select("country", "interval_start", "production_type", "avg_production")


def stream_daily_avg_price(spark: SparkSession, root: str) -> DataFrame:
    """Daily mean price per zone over the latest staged price of each time."""
    out = resumable_dir(spark, "stream-daily-avg-price")
    source = stream_table(spark, root, TABLE_FILES[("staging", PRICE)])
    query = maintained.start_aggregate(
        spark, source, SPECS[PRICE], f"{out}/latest", f"{out}/mart", maintained.daily_avg_price_by_day,
        f"{out}/checkpoint",
    )
    run_to_end(query)
    return spark.read.parquet(f"{out}/mart").select("bzn", "date", "avg_price", "n_prices")


# ---------------------------------------------------------------- model


def underperformance_model(
    spark: SparkSession, root: str, train_before: str = "2024-01-01", threshold: float = -3.0
) -> DataFrame:
    """Fits a seasonal profile of 30-minute production on intervals before ``train_before``
    and flags every interval whose production falls far below its profile."""
    avg30 = marts.production_30min(_current(spark, root, POWER), by_country=True)
    history = avg30.where(F.col("interval_start") < F.to_timestamp(F.lit(train_before)))
    return model.score(avg30, model.fit(history), threshold)


def production_outages(spark: SparkSession, root: str) -> DataFrame:
    """Periods in which a country's production of one type stayed below half of its usual level."""
    return energy.production_outages(_current(spark, root, POWER))


def production_forecast(spark: SparkSession, root: str) -> DataFrame:
    """Next day's production per country and type, and the same forecast for the latest days beside what came."""
    return forecast.production_forecast(_current(spark, root, POWER))


def production_rollup(spark: SparkSession, root: str) -> DataFrame:
    """Energy mix: generated energy per country, type and month with all subtotals."""
    return energy.production_rollup(energy.daily_energy(_current(spark, root, POWER)))


def production_change_points(spark: SparkSession, root: str) -> DataFrame:
    """Days on which a country's production of one type shifted to a new level."""
    return levels.production_change_points(_current(spark, root, POWER))


def feed_silence_alerts(spark: SparkSession, root: str) -> DataFrame:
    """Feeds that sent no valid response for too long, watched while responses land."""
    out = resumable_dir(spark, "feed-silence-alerts")
    landed = {name: stream_table(spark, root, TABLE_FILES[("responses", name)]) for name in DATASETS}
    run_to_end(silence.start(silence.all_responses(landed), out, f"{out}/checkpoint"))
    return silence.read_silences(spark, out)


def api_source(spark: SparkSession, root: str) -> DataFrame:
    """All responses of the API's three datasets as one table."""
    return read_responses(spark, root)
