"""Ready-to-run jobs: each takes a session and a folder of Parquet tables.

The folder holds ``production_log``, ``equipment_usage_log``, ``cost_ledger`` and
``equipment_versions`` as ``<name>.parquet``. Jobs over the warehouse load those
tables once per session as one committed run on top of the existing equipment history
(``loaded_warehouse``) and query the written tables; jobs about the raw deliveries read
the extracts directly. Every job returns a lazy DataFrame.
Dashboard jobs take a ``selection`` of subjects, years and regions (``kpi.Slice``); without
one they cover every subject, year and region on offer.
"""

from __future__ import annotations

import os
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from strata.operators import (analytics, audit, dated_history, deliveries, insights, keyreport, kpi, ledger, marts, quality,
                              site_costs)
from strata.plans import backfill, compaction, corrections, runs, views
from strata.plans.staging import StagingArea
from strata.plans.store import WarehouseStore
from strata.plans.withdrawal import withdraw
from strata.session import checkpoint_root, path_exists, scratch_path, shuffle_partitions
from strata.sources.extracts import COST, EQUIPMENT, PRODUCTION, SOURCES, Source, read_extracts, read_table, stage, stage_all


def sql_text(name: str) -> str:
    """Reference SQL (DuckDB dialect) kept beside an operator, used to test it."""
    import os
    from strata import operators
    with open(os.path.join(os.path.dirname(operators.__file__), f"{name}.sql")) as f:
        return f.read()


@dataclass
class Loaded:
    """A committed load of one input folder: its tables and staged extracts, read back."""

    tables: dict[str, DataFrame]
    staged: dict[str, DataFrame]
    store: WarehouseStore


_LOADED: dict[tuple, Loaded] = {}


def _fingerprint(tables_dir: str) -> tuple:
    """Sizes and modification times of the input tables, when they are local files."""
    marks = []
    for name in ("production_log", "equipment_usage_log", "cost_ledger", "equipment_versions"):
        path = os.path.join(tables_dir, f"{name}.parquet")
        if os.path.exists(path):
            for root, _, files in os.walk(path) if os.path.isdir(path) else [(os.path.dirname(path), [], [name + ".parquet"])]:
                for f in sorted(files):
                    st = os.stat(os.path.join(root, f))
                    marks.append((f, st.st_size, st.st_mtime_ns))
    return tuple(marks)


def loaded_warehouse(spark: SparkSession, tables_dir: str) -> Loaded:
    """Load the folder once per session into a committed store and serve its tables.

    The load runs as one committed run under the session's shared checkpoint folder;
    later jobs on the same inputs read the written tables instead of recomputing the
    load, so each dimension is computed once and every query scans Parquet.
    """
    key = (spark.sparkContext.applicationId, os.path.abspath(tables_dir), _fingerprint(tables_dir))
    if key not in _LOADED:
        store = WarehouseStore(spark, scratch_path(spark, "warehouse"))
        extracts = read_extracts(spark, tables_dir)
        runs.seed(store, extracts["equipment_versions"])
        runs.run_and_commit(store, {s.name: extracts[s.name] for s in SOURCES})
        latest = store.latest()
        _LOADED[key] = Loaded(store.read(latest), store.read_staging(latest), store)
    return _LOADED[key]


_REPLAYED: dict[tuple, WarehouseStore] = {}


def replayed_warehouse(spark: SparkSession, tables_dir: str) -> WarehouseStore:
    """The store that a replay of all deliveries leaves, loaded once per session."""
    key = (spark.sparkContext.applicationId, os.path.abspath(tables_dir), _fingerprint(tables_dir))
    if key not in _REPLAYED:
        store = WarehouseStore(spark, scratch_path(spark, "replay"))
        runs.replay(store, read_extracts(spark, tables_dir))
        _REPLAYED[key] = store
    return _REPLAYED[key]


_DELIVERED: dict[tuple, WarehouseStore] = {}


def delivered_warehouse(spark: SparkSession, tables_dir: str) -> WarehouseStore:
    """The store as a replay of all deliveries leaves it, loaded in one go and once per session.

    Jobs that change it work on a fork, which shares its stored tables.
    """
    key = (spark.sparkContext.applicationId, os.path.abspath(tables_dir), _fingerprint(tables_dir))
    if key not in _DELIVERED:
        store = WarehouseStore(spark, scratch_path(spark, "delivered"))
        backfill.backfill(store, read_extracts(spark, tables_dir))
        _DELIVERED[key] = store
    return _DELIVERED[key]


def _warehouse(spark: SparkSession, tables_dir: str) -> dict[str, DataFrame]:
    return loaded_warehouse(spark, tables_dir).tables


def _cube(spark: SparkSession, tables_dir: str) -> DataFrame:
    return kpi.kpi_monthly(_warehouse(spark, tables_dir))


EVERYTHING = kpi.Slice()


def _sliced(spark: SparkSession, tables_dir: str, selection: kpi.Slice) -> DataFrame:
    return kpi.slice_kpis(_cube(spark, tables_dir), selection)


# Warehouse tables -------------------------------------------------------------------------

def dim_date(spark, tables_dir):
    """Calendar rows for every valid business date of the three extracts (insert-once)."""
    return _warehouse(spark, tables_dir)["dim_date"]


def dim_site(spark, tables_dir):
    """Sites of the three source systems, one row per natural key, upserted with stable keys."""
    return _warehouse(spark, tables_dir)["dim_site"]


def dim_material(spark, tables_dir):
    """Materials from production rows, latest delivery's attributes, stable keys."""
    return _warehouse(spark, tables_dir)["dim_material"]


def dim_employee(spark, tables_dir):
    """Employees from production rows with parsed hire dates, latest delivery's attributes."""
    return _warehouse(spark, tables_dir)["dim_employee"]


def dim_shift(spark, tables_dir):
    """Shifts with start and end times as HH:mm:ss text."""
    return _warehouse(spark, tables_dir)["dim_shift"]


def dim_project(spark, tables_dir):
    """Projects from cost rows with parsed start and end dates."""
    return _warehouse(spark, tables_dir)["dim_project"]


def dim_account(spark, tables_dir):
    """Cost accounts with type and budget category."""
    return _warehouse(spark, tables_dir)["dim_account"]


def dim_equipment_scd2(spark, tables_dir):
    """The type-2 equipment history after the load: prior versions, closed ones, new ones."""
    return _warehouse(spark, tables_dir)["dim_equipment"]


def fact_production(spark, tables_dir):
    """Production facts, one per production id, from its earliest loadable delivery."""
    return _warehouse(spark, tables_dir)["fact_production"]


def fact_transaction(spark, tables_dir):
    """Cost transaction facts, one per transaction id, with cost variance."""
    return _warehouse(spark, tables_dir)["fact_transaction"]


def fact_equipment_usage(spark, tables_dir):
    """Equipment usage facts bound to the version current after the load."""
    return _warehouse(spark, tables_dir)["fact_equipment_usage"]


# Marts and the cube -------------------------------------------------------------------------

def mart_production(spark, tables_dir):
    """Row-level production mart: every fact with its dimension attributes and cost per volume."""
    return marts.mart_production(_warehouse(spark, tables_dir))


def mart_equipment(spark, tables_dir):
    """Row-level equipment mart with downtime rate and per-hour fuel and maintenance."""
    return marts.mart_equipment(_warehouse(spark, tables_dir))


def mart_financial(spark, tables_dir):
    """Row-level financial mart with budget realisation and variance ratios."""
    return marts.mart_financial(_warehouse(spark, tables_dir))


def equipment_daily(spark, tables_dir):
    """Per day, site and unit: summed hours, fuel, maintenance and ratio-of-sums rates."""
    return marts.equipment_daily(marts.mart_equipment(_warehouse(spark, tables_dir)))


def kpi_monthly(spark, tables_dir):
    """The monthly KPI cube by region for the three subject areas (the dashboard's main source)."""
    return _cube(spark, tables_dir)


# Dashboard slice ----------------------------------------------------------------------------

def slice_kpis(spark, tables_dir, selection: kpi.Slice = EVERYTHING):
    """The cube rows of the selected subjects, years and regions."""
    return _sliced(spark, tables_dir, selection)


def facet_values(spark, tables_dir):
    """Sorted filter options (subject areas, years, regions) offered by the cube."""
    return kpi.facet_values(_cube(spark, tables_dir))


def facet_summary(spark, tables_dir, selection: kpi.Slice = EVERYTHING):
    """Selected versus available values per dashboard filter."""
    return kpi.facet_summary(_cube(spark, tables_dir), selection)


def kpi_totals(spark, tables_dir, selection: kpi.Slice = EVERYTHING):
    """Headline totals of the selected slice; empty sums are 0."""
    return kpi.kpi_totals(_sliced(spark, tables_dir, selection))


def kpi_ratios(spark, tables_dir, selection: kpi.Slice = EVERYTHING):
    """Headline ratios of the slice's totals; a zero denominator gives 0."""
    return kpi.kpi_ratios(kpi.kpi_totals(_sliced(spark, tables_dir, selection)))


def subject_row_count(spark, tables_dir, selection: kpi.Slice = EVERYTHING):
    """Number of sliced cube rows per subject area."""
    return kpi.subject_row_count(_sliced(spark, tables_dir, selection))


def production_by_month(spark, tables_dir, selection: kpi.Slice = EVERYTHING):
    """Production volume and cost per month of the slice, with period labels."""
    return kpi.production_by_month(_sliced(spark, tables_dir, selection))


def equipment_by_month(spark, tables_dir, selection: kpi.Slice = EVERYTHING):
    """Equipment hours, fuel, maintenance and downtime ratio per month of the slice."""
    return kpi.equipment_by_month(_sliced(spark, tables_dir, selection))


def financial_by_month(spark, tables_dir, selection: kpi.Slice = EVERYTHING):
    """Budget, actual cost and variance per month of the slice."""
    return kpi.financial_by_month(_sliced(spark, tables_dir, selection))


def production_by_region(spark, tables_dir, selection: kpi.Slice = EVERYTHING):
    """Production volume and cost per region of the slice."""
    return kpi.production_by_region(_sliced(spark, tables_dir, selection))


def equipment_by_region(spark, tables_dir, selection: kpi.Slice = EVERYTHING):
    """Equipment hours, maintenance and downtime ratio per region of the slice."""
    return kpi.equipment_by_region(_sliced(spark, tables_dir, selection))


def financial_by_region(spark, tables_dir, selection: kpi.Slice = EVERYTHING):
    """Actual cost per region of the slice."""
    return kpi.financial_by_region(_sliced(spark, tables_dir, selection))


def budget_vs_actual_long(spark, tables_dir, selection: kpi.Slice = EVERYTHING):
    """Monthly budget and actual cost in long form, one row per month and kind."""
    return kpi.budget_vs_actual_long(kpi.financial_by_month(_sliced(spark, tables_dir, selection)))


# Findings and data tabs -------------------------------------------------------------------

def trend_insight(spark, tables_dir, measure: str = "total_produced_volume", selection: kpi.Slice = EVERYTHING):
    """One trend finding for a monthly measure of the slice (peak, trough, change, direction)."""
    sliced = _sliced(spark, tables_dir, selection)
    by_month = {m: f for f, ms in ((kpi.production_by_month, kpi.PRODUCTION_MEASURES),
                                   (kpi.equipment_by_month, kpi.EQUIPMENT_MEASURES + ["downtime_ratio"]),
                                   (kpi.financial_by_month, kpi.FINANCIAL_MEASURES)) for m in ms}
    return insights.trend_insight(by_month[measure](sliced), measure)


def trend_insight_suite(spark, tables_dir, selection: kpi.Slice = EVERYTHING):
    """All seven dashboard trend findings of the slice from one aggregate."""
    return insights.trend_insight_suite([insights.suite_points(_sliced(spark, tables_dir, selection))])


def region_concentration(spark, tables_dir, selection: kpi.Slice = EVERYTHING):
    """Top region per series, its share of the total and a flag above one half."""
    sliced = _sliced(spark, tables_dir, selection)
    return insights.region_concentration([
        ("produced_volume", kpi.production_by_region(sliced), "total_produced_volume"),
        ("actual_cost", kpi.financial_by_region(sliced), "total_actual_cost"),
        ("downtime_hours", kpi.equipment_by_region(sliced), "total_downtime_hours"),
    ])


def equipment_condition(spark, tables_dir, selection: kpi.Slice = EVERYTHING):
    """Equipment condition of the slice from its downtime share, with per-hour figures."""
    return insights.equipment_condition(kpi.kpi_totals(_sliced(spark, tables_dir, selection)))


def financial_condition(spark, tables_dir, selection: kpi.Slice = EVERYTHING):
    """Spending against budget for the slice: over, under or on budget."""
    return insights.financial_condition(kpi.kpi_totals(_sliced(spark, tables_dir, selection)))


def overview_finance_status(spark, tables_dir, selection: kpi.Slice = EVERYTHING):
    """Status from the sign of the slice's total cost variance alone."""
    return insights.overview_finance_status(kpi.kpi_totals(_sliced(spark, tables_dir, selection)))


def top_ratio_region(spark, tables_dir, selection: kpi.Slice = EVERYTHING):
    """The region with the highest downtime ratio in the slice."""
    return insights.top_ratio_region(kpi.equipment_by_region(_sliced(spark, tables_dir, selection)))


def formatted_kpi_cards(spark, tables_dir, selection: kpi.Slice = EVERYTHING):
    """Display strings for the slice's headline totals and ratios."""
    totals = kpi.kpi_totals(_sliced(spark, tables_dir, selection))
    return insights.formatted_kpi_cards(kpi.kpi_ratios(totals, keep_totals=True))


def measure_mean_and_distinct(spark, tables_dir, columns=None, selection: kpi.Slice = EVERYTHING):
    """Mean and distinct count of listed columns of the slice, tolerant of missing ones."""
    columns = columns or ["year", "month", "region", *kpi.PRODUCTION_MEASURES, *kpi.EQUIPMENT_MEASURES,
                          "avg_utilization_rate", *kpi.FINANCIAL_MEASURES]
    return insights.measure_mean_and_distinct(_sliced(spark, tables_dir, selection), columns)


def view_production_data(spark, tables_dir, selection: kpi.Slice = EVERYTHING):
    """Production data tab: sliced production rows with production columns."""
    return kpi.view_production_data(_sliced(spark, tables_dir, selection))


def view_equipment_monthly_data(spark, tables_dir, selection: kpi.Slice = EVERYTHING):
    """Equipment data tab: sliced equipment rows with hour, fuel and maintenance totals."""
    return kpi.view_equipment_monthly_data(_sliced(spark, tables_dir, selection))


def view_financial_data(spark, tables_dir, selection: kpi.Slice = EVERYTHING):
    """Financial data tab: sliced financial rows with budget, actual and variance."""
    return kpi.view_financial_data(_sliced(spark, tables_dir, selection))


def view_monthly_raw(spark, tables_dir, selection: kpi.Slice = EVERYTHING):
    """Monthly raw data tab: all sixteen columns of the slice, ordered."""
    return kpi.view_monthly_raw(_sliced(spark, tables_dir, selection))


def view_equipment_daily_detail(spark, tables_dir, selection: kpi.Slice = EVERYTHING):
    """Daily equipment rows of the selected years and regions."""
    daily = marts.equipment_daily(marts.mart_equipment(_warehouse(spark, tables_dir)))
    return kpi.view_equipment_daily_detail(daily, selection)


def daily_series(spark, tables_dir, measure: str = "total_operating_hours", selection: kpi.Slice = EVERYTHING):
    """One equipment measure summed per day of the daily detail, with dated labels."""
    return kpi.daily_series(view_equipment_daily_detail(spark, tables_dir, selection), measure)


# Audits and checks --------------------------------------------------------------------------

def _run(spark, tables_dir):
    return loaded_warehouse(spark, tables_dir)


def source_profile(spark, tables_dir, show_samples: bool = True):
    """Per column of each raw extract: missing values and the inferred type; prints samples."""
    extracts = read_extracts(spark, tables_dir)
    if show_samples:
        audit.print_samples(extracts)
    return audit.source_profile(extracts)


def _load_staging(spark, tables_dir: str, table: str, source: Source, root: str | None) -> StagingArea:
    area = StagingArea(spark, root or scratch_path(spark, "staging"))
    arrived = path_exists(spark, f"{tables_dir.rstrip('/')}/{table}.parquet")
    area.load(source, read_table(spark, tables_dir, table) if arrived else None)
    return area


def _staging_table(spark, tables_dir: str, source: Source, root: str | None) -> DataFrame:
    rows = _load_staging(spark, tables_dir, source.name, source, root).rows(source)
    if rows is None:
        raise FileNotFoundError(f"{source.name} has not arrived and was never staged")
    return rows


def staging_production(spark, tables_dir, staging_root: str | None = None):
    """production_log staged in place of the previous staging table, which stays if the extract is absent."""
    return _staging_table(spark, tables_dir, PRODUCTION, staging_root)


def staging_equipment(spark, tables_dir, staging_root: str | None = None):
    """equipment_usage_log staged in place of the previous staging table, which stays if the extract is absent."""
    return _staging_table(spark, tables_dir, EQUIPMENT, staging_root)


def staging_cost(spark, tables_dir, staging_root: str | None = None):
    """cost_ledger staged in place of the previous staging table, which stays if the extract is absent."""
    return _staging_table(spark, tables_dir, COST, staging_root)


def quarantine_report(spark, tables_dir, staging_root: str | None = None):
    """The extracts as they arrive in text form, staged: rejected rows per source, column and reason."""
    texts = {"production_text": PRODUCTION, "equipment_text": EQUIPMENT, "cost_text": COST}
    root = staging_root or scratch_path(spark, "staging")
    return quality.quarantine_report({source.label: _load_staging(spark, tables_dir, table, source, root).rejected(source)
                                      for table, source in texts.items()})


def load_reject_report(spark, tables_dir):
    """Staged rows a load does not turn into facts, counted per source and first reason."""
    return audit.load_reject_report(stage_all(read_extracts(spark, tables_dir))[0])


def unmatched_fact_rows(spark, tables_dir):
    """Each staged row and dimension lookup that a fact load loses."""
    run = _run(spark, tables_dir)
    return audit.unmatched_fact_rows(run.staged, run.tables)


def resend_conflicts(spark, tables_dir):
    """Business ids delivered more than once and which measures changed between copies."""
    return audit.resend_conflicts(read_extracts(spark, tables_dir))


def late_row_report(spark, tables_dir):
    """Rows whose business month precedes their delivery month, by delivery and lateness."""
    return audit.late_row_report(stage_all(read_extracts(spark, tables_dir))[0])


def data_quality_scorecard(spark, tables_dir):
    """Raw-data defect counts per source and delivery."""
    return audit.data_quality_scorecard(read_extracts(spark, tables_dir))


def site_key_variants(spark, tables_dir):
    """Equipment sites split into several hashed keys by region or coordinate text."""
    return audit.site_key_variants(stage(read_table(spark, tables_dir, EQUIPMENT.name), EQUIPMENT)[0])


def table_counts(spark, tables_dir):
    """Rows per staging, dimension and fact table after the load."""
    run = _run(spark, tables_dir)
    return quality.table_counts(run.staged, run.tables)


def uniqueness_check(spark, tables_dir):
    """Repeated natural, business and surrogate keys, and units with two current versions."""
    return quality.uniqueness_check(_warehouse(spark, tables_dir))


def referential_check(spark, tables_dir):
    """Fact foreign keys without a dimension row, and NULL keys, per column."""
    return quality.referential_check(_warehouse(spark, tables_dir))


def not_null_check(spark, tables_dir):
    """NULLs in the columns the warehouse requires."""
    return quality.not_null_check(_warehouse(spark, tables_dir))


def subject_date_coverage(spark, tables_dir):
    """Earliest and latest business date and calendar-matched rows per fact table."""
    return quality.subject_date_coverage(_warehouse(spark, tables_dir))


def kpi_view_coverage(spark, tables_dir):
    """First and last year and number of cube rows per subject area."""
    return quality.kpi_view_coverage(_cube(spark, tables_dir))


def equipment_daily_coverage(spark, tables_dir):
    """First and last date and rows of the daily equipment view."""
    return quality.equipment_daily_coverage(equipment_daily(spark, tables_dir))


def period_conformance(spark, tables_dir):
    """Rows inside and outside the 2024-2025 reporting period per subject."""
    return quality.period_conformance(_warehouse(spark, tables_dir))


# Committed runs, views and keys -------------------------------------------------------------

def warehouse_load_run(spark, tables_dir, warehouse_root: str | None = None):
    """Load everything as one committed run into a new store and report table counts."""
    store = WarehouseStore(spark, warehouse_root or scratch_path(spark, "warehouse"))
    extracts = read_extracts(spark, tables_dir)
    runs.seed(store, extracts["equipment_versions"])
    runs.run_and_commit(store, {s.name: extracts[s.name] for s in SOURCES})
    return quality.warehouse_counts(store.read(store.latest()))


def batch_replay_load(spark, tables_dir, warehouse_root: str | None = None):
    """Replay every delivery as its own committed run and report counts after each."""
    if warehouse_root is None:
        return runs.replay_counts(replayed_warehouse(spark, tables_dir))
    store = WarehouseStore(spark, warehouse_root)
    runs.replay(store, read_extracts(spark, tables_dir))
    return runs.replay_counts(store)


def delivery_rollback(spark, tables_dir, batch_id: int = 12):
    """Withdraw one delivery from a warehouse loaded delivery by delivery: rows removed per table."""
    store = delivered_warehouse(spark, tables_dir).fork(scratch_path(spark, "withdrawn"))
    before = store.latest()
    return quality.count_changes(store.read(before), store.read(withdraw(store, batch_id)), removed=True)


def nightly_delivery_run(spark, tables_dir, absent=("cost_ledger",), warehouse_root: str | None = None):
    """Load the newest delivery into a stored warehouse, without the ``absent`` extracts: rows added per table.

    Without a ``warehouse_root``, the warehouse is what all earlier deliveries leave.
    """
    if warehouse_root is None:
        history = delivered_warehouse(spark, tables_dir)
        warehouse_root = scratch_path(spark, "nightly")
        history.fork(warehouse_root, before=max(history.committed_batches()))
    store = WarehouseStore(spark, warehouse_root)
    before, after = runs.load_newest(store, read_extracts(spark, tables_dir), absent)
    views.publish_views(spark, store.read(after))
    return quality.count_changes(store.read(before), store.read(after))


def transaction_correction_load(spark, tables_dir):
    """Bring cost facts up to date with corrected re-sends: what each re-sent transaction cost before and after."""
    return corrections.correct_transactions(delivered_warehouse(spark, tables_dir).fork(scratch_path(spark, "corrected")))


def compact_fact_months(spark, tables_dir):
    """Rewrite the facts of a warehouse loaded delivery by delivery by month: stored parts per month before and after."""
    return compaction.compact_months(delivered_warehouse(spark, tables_dir).fork(scratch_path(spark, "compacted")))


def closed_month_ledger(spark, tables_dir, ledger_path: str | None = None):
    """Spending booked by delivery: late transactions and corrections never change a closed month."""
    cost = stage(read_table(spark, tables_dir, COST.name), COST)[0]
    return ledger.book(ledger.ledger_entries(cost), ledger_path or scratch_path(spark, "ledger"))


def publish_semantic_views(spark, tables_dir):
    """Publish the five dashboard views and report their row counts."""
    names = views.publish_views(spark, _warehouse(spark, tables_dir))
    return views.view_row_counts(spark, names)


def surrogate_keys(spark, tables_dir):
    """Every keyed warehouse row with its natural key as text and its surrogate."""
    return keyreport.surrogate_keys(_warehouse(spark, tables_dir))


# Analytics ----------------------------------------------------------------------------------

def kpi_quarter_rollup(spark, tables_dir):
    """Quarterly sums by region with quarter, year and grand-total subtotals."""
    return analytics.kpi_quarter_rollup(_warehouse(spark, tables_dir))


def kpi_year_over_year(spark, tables_dir):
    """Each month of 2025 against the same month of 2024 on the headline measure."""
    return analytics.kpi_year_over_year(_cube(spark, tables_dir))


def shift_weekday_production(spark, tables_dir):
    """Production by shift and weekend or weekday."""
    return analytics.shift_weekday_production(_warehouse(spark, tables_dir))


def material_unit_cost(spark, tables_dir):
    """Monthly production cost per unit of volume by material type."""
    return analytics.material_unit_cost(marts.mart_production(_warehouse(spark, tables_dir)))


def fleet_utilization_by_type(spark, tables_dir):
    """Monthly fleet utilisation by equipment type, ratio of sums and mean of rates."""
    return analytics.fleet_utilization_by_type(marts.mart_equipment(_warehouse(spark, tables_dir)))


def rolling_utilization(spark, tables_dir):
    """Seven-day rolling utilisation and downtime per equipment unit."""
    return analytics.rolling_utilization(analytics.unit_days(_warehouse(spark, tables_dir)))


def downtime_streaks(spark, tables_dir):
    """Runs of consecutive heavy-downtime days per equipment unit."""
    return analytics.downtime_streaks(analytics.unit_days(_warehouse(spark, tables_dir)))


def downtime_outlier_days(spark, tables_dir):
    """Unit-days far above the unit's usual downtime by a robust score."""
    return analytics.downtime_outlier_days(analytics.unit_days(_warehouse(spark, tables_dir)))


def repair_intervals(spark, tables_dir):
    """Hours each equipment unit ran between large repairs, and since the last one."""
    return analytics.repair_intervals(_warehouse(spark, tables_dir))


def project_overrun_top(spark, tables_dir):
    """The projects with the largest cost overrun against budget, ranked."""
    return analytics.project_overrun_top(_warehouse(spark, tables_dir))


def budget_burn_cumulative(spark, tables_dir):
    """Cumulative monthly budget and actual spend per project."""
    return analytics.budget_burn_cumulative(_warehouse(spark, tables_dir))


def employee_productivity_rank(spark, tables_dir):
    """Top employees by produced volume per site and month."""
    return analytics.employee_productivity_rank(_warehouse(spark, tables_dir))


def site_monthly_share(spark, tables_dir):
    """Each production site's monthly share of volume and its rank."""
    return analytics.site_monthly_share(_warehouse(spark, tables_dir))


def approx_distinct_units(spark, tables_dir):
    """Distinct active units and employees per region and month."""
    return analytics.approx_distinct_units(_warehouse(spark, tables_dir))


def approx_fuel_quantiles(spark, tables_dir):
    """Median, 90th and 99th percentile of fuel per operating hour by equipment type."""
    return analytics.approx_fuel_quantiles(marts.mart_equipment(_warehouse(spark, tables_dir)))


def site_identity_resolution(spark, tables_dir):
    """Site keys of all systems grouped into physical sites by shared names or coordinates."""
    checkpoint_root(spark)
    return analytics.site_identity_resolution(stage_all(read_extracts(spark, tables_dir))[0])


def _site_clusters(spark, tables_dir) -> DataFrame:
    checkpoint_root(spark)
    return analytics.site_identity_resolution(loaded_warehouse(spark, tables_dir).staged)


def site_performance_monthly(spark, tables_dir):
    """Production, equipment and spending side by side per physical site and month."""
    return site_costs.site_performance_monthly(_warehouse(spark, tables_dir), _site_clusters(spark, tables_dir))


def material_spend_allocation(spark, tables_dir):
    """Each site's monthly spending charged to the materials it produced, by their production cost."""
    return site_costs.material_spend_allocation(_warehouse(spark, tables_dir), _site_clusters(spark, tables_dir))


def downtime_forecast(spark, tables_dir):
    """Downtime hours per region and equipment type in the month after the last delivery."""
    last = read_table(spark, tables_dir, "equipment_usage_log").agg({"batch_id": "max"}).first()[0]
    return analytics.downtime_forecast(marts.mart_equipment(_warehouse(spark, tables_dir)), last)


def equipment_failure_risk(spark, tables_dir):
    """Each unit's estimated chance of a heavy-downtime month, with drivers."""
    return analytics.equipment_failure_risk(_warehouse(spark, tables_dir))


# Delivery history ---------------------------------------------------------------------------

def dimension_change_log(spark, tables_dir):
    """Type-1 attribute changes between deliveries, old and new values as text."""
    return deliveries.dimension_change_log(stage_all(read_extracts(spark, tables_dir))[0])


def kpi_restatement(spark, tables_dir):
    """Each month's headline value after its own delivery against its final value."""
    run = loaded_warehouse(spark, tables_dir)
    return deliveries.kpi_restatement(run.staged, kpi.kpi_monthly(run.tables), shuffle_partitions(spark))


def equipment_asof_binding(spark, tables_dir):
    """Equipment version bound at load time against the version valid on the usage date."""
    staged = stage_all(read_extracts(spark, tables_dir))[0]
    versions = read_table(spark, tables_dir, "equipment_versions")
    return deliveries.equipment_asof_binding(staged["equipment"], versions, shuffle_partitions(spark))


def equipment_history_by_date(spark, tables_dir):
    """The equipment history rebuilt by usage date, with the usage facts of each version."""
    run = loaded_warehouse(spark, tables_dir)
    versions = read_table(spark, tables_dir, "equipment_versions")
    return dated_history.history_by_date(run.staged["equipment"], versions, run.tables)
