"""Ready-to-run jobs: each reads its tables from a base folder and returns a DataFrame.

Every function takes ``(spark, base)`` where ``base`` holds one Parquet table
per name: the raw inputs ``telemetry_lines`` and ``employee_directory`` and
the warehouse tables ``staff``, ``session_facts``, ``request_facts``,
``tool_facts``, ``prompt_facts`` and ``error_facts``. Results are lazy except
for the jobs that write (loads, merges, streams, exports), which finish their
writes before returning.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spendscope.functions.numeric import money_sum
from spendscope.operators import (
    approx,
    billing,
    costs,
    drivers,
    engagement,
    errors,
    forecast,
    normalize,
    overview,
    replays,
    reports,
    segments,
    tools,
    users,
    validation,
)
from spendscope.plans import clean_load, etl, sharing
from spendscope.sources import logs, sinks
from spendscope.sources.directory import read_employees as _read_employees
from spendscope.sources.storage import input_folder, new_run_folder, shared_root
from spendscope.sources.tables import Warehouse, read_table, table_path
from spendscope.streaming import jobs as streams


def _t(spark: SparkSession, base: str, name: str) -> DataFrame:
    return read_table(spark, base, name)


def _lines(spark: SparkSession, base: str, tasks: int | None = None) -> DataFrame:
    return logs.spread(_t(spark, base, "telemetry_lines"), tasks)


def _validated(spark: SparkSession, base: str, tasks: int | None = None) -> DataFrame:
    return validation.validate_events(logs.unpack_events(_lines(spark, base, tasks)))


def _typed(spark: SparkSession, base: str, tasks: int | None = None) -> DataFrame:
    return etl.typed_events(_lines(spark, base, tasks))


# ---- raw log ingest and normalisation -------------------------------------
#
# With ``tasks``, lines are dealt over so many tasks before they are parsed.


def read_log_batches(spark: SparkSession, base: str, tasks: int | None = None) -> DataFrame:
    return logs.read_log_batches(_lines(spark, base, tasks))


def unpack_events(spark: SparkSession, base: str, tasks: int | None = None) -> DataFrame:
    return logs.unpack_events(_lines(spark, base, tasks))


def ingest_stats(spark: SparkSession, base: str, tasks: int | None = None) -> DataFrame:
    return logs.ingest_stats(_lines(spark, base, tasks))


def read_employees(spark: SparkSession, base: str) -> DataFrame:
    return _read_employees(_t(spark, base, "employee_directory"))


def validate_events(spark: SparkSession, base: str, tasks: int | None = None) -> DataFrame:
    return validation.validation_report(_validated(spark, base, tasks))


def rejected_events(spark: SparkSession, base: str, tasks: int | None = None) -> DataFrame:
    """Events that fail validation, with the first rule each breaks, for review."""
    return validation.validation_report(validation.rejected_events(_validated(spark, base, tasks))).drop("is_valid")


def validation_stats(spark: SparkSession, base: str, tasks: int | None = None) -> DataFrame:
    return validation.validation_stats(_validated(spark, base, tasks))


def type_attributes(spark: SparkSession, base: str, tasks: int | None = None) -> DataFrame:
    return _typed(spark, base, tasks)


def classify_events(spark: SparkSession, base: str, tasks: int | None = None) -> DataFrame:
    return validation.classify_events(validation.valid_events(_validated(spark, base, tasks)))


def derive_sessions(spark: SparkSession, base: str, tasks: int | None = None) -> DataFrame:
    return normalize.derive_sessions(_typed(spark, base, tasks))


def extract_api_requests(spark: SparkSession, base: str, tasks: int | None = None) -> DataFrame:
    return normalize.extract_api_requests(_typed(spark, base, tasks))


def extract_tool_decisions(spark: SparkSession, base: str, tasks: int | None = None) -> DataFrame:
    return normalize.extract_tool_decisions(_typed(spark, base, tasks))


def extract_tool_results(spark: SparkSession, base: str, tasks: int | None = None) -> DataFrame:
    return normalize.extract_tool_results(_typed(spark, base, tasks))


def build_tool_events(spark: SparkSession, base: str, tasks: int | None = None) -> DataFrame:
    return normalize.build_tool_events(_typed(spark, base, tasks))


def extract_user_prompts(spark: SparkSession, base: str, tasks: int | None = None) -> DataFrame:
    return normalize.extract_user_prompts(_typed(spark, base, tasks))


def extract_api_errors(spark: SparkSession, base: str, tasks: int | None = None) -> DataFrame:
    return normalize.extract_api_errors(_typed(spark, base, tasks))


def integrity_violations(spark: SparkSession, base: str, tasks: int | None = None) -> DataFrame:
    """Integrity of the tables a load would build; events are parsed once into a checkpoint."""
    shared_root(spark)
    events = etl.staged_events(_lines(spark, base, tasks)).checkpoint(eager=True)
    tables = etl.candidate_tables(events.where(F.col("is_valid")), read_employees(spark, base))
    return etl.integrity_violations(tables)


def load_warehouse(spark: SparkSession, base: str, tasks: int | None = None) -> DataFrame:
    root = input_folder(spark, "warehouse", base)
    return etl.load_warehouse(spark, _lines(spark, base, tasks), _t(spark, base, "employee_directory"), root)


def load_clean_warehouse(spark: SparkSession, base: str, tasks: int | None = None) -> DataFrame:
    """Publish all rows that break no constraint and quarantine the others; counts by table and rule."""
    root = input_folder(spark, "clean-warehouse", base)
    return clean_load.load_clean_warehouse(spark, _lines(spark, base, tasks), _t(spark, base, "employee_directory"), root)


def etl_run_report(spark: SparkSession, base: str, tasks: int | None = None) -> DataFrame:
    return etl.etl_run_report(spark, _lines(spark, base, tasks), _t(spark, base, "employee_directory"))


def daily_spend_from_logs(spark: SparkSession, base: str, tasks: int | None = None) -> DataFrame:
    return etl.daily_spend_from_logs(_lines(spark, base, tasks))


def replayed_spend(spark: SparkSession, base: str, tasks: int | None = None) -> DataFrame:
    """Daily request cost, and how much of it log events delivered again add."""
    typed = validation.type_attributes(validation.valid_events(_validated(spark, base, tasks)), keep=("log_event_id",))
    return replays.replayed_spend(typed)


def _requests_with_files(spark: SparkSession, base: str, tasks: int | None) -> DataFrame:
    events = validation.validate_events(logs.unpack_events(_lines(spark, base, tasks), keep=("file_name",)))
    typed = validation.type_attributes(validation.valid_events(events), keep=("file_name",))
    return normalize.extract_api_requests(typed, keep=("file_name",))


def cost_arrival(spark: SparkSession, base: str, tasks: int | None = None) -> DataFrame:
    """How many days after the fact request cost reaches the logs."""
    return billing.cost_arrival(_requests_with_files(spark, base, tasks))


def cost_center_chargeback(spark: SparkSession, base: str, tasks: int | None = None) -> DataFrame:
    """Monthly request cost of each cost center, with what can't be allocated."""
    return billing.cost_center_chargeback(extract_api_requests(spark, base, tasks), _t(spark, base, "employee_directory"))


def shareable_logs(spark: SparkSession, base: str, tasks: int | None = None, secret: bytes | None = None) -> DataFrame:
    """The raw lines without people, machines and prompts; without a ``secret`` each run has new pseudonyms."""
    root = new_run_folder(spark, "shareable-logs")
    return sharing.share_logs(spark, _lines(spark, base, tasks), _t(spark, base, "employee_directory"), root, secret)


def merge_sessions_incremental(spark: SparkSession, base: str, tasks: int | None = None) -> DataFrame:
    root = new_run_folder(spark, "sessions")
    return etl.merge_sessions_incremental(spark, _t(spark, base, "session_facts"), _lines(spark, base, tasks), root)


# ---- streaming -------------------------------------------------------------


def _line_stream(spark: SparkSession, base: str, files_per_trigger: int = 1000) -> DataFrame:
    # A pattern that only this name matches: the table may be one file or a folder of part files.
    return streams.read_line_stream(spark, f"{table_path(base, 'telemetry_lines')[:-1]}[t]", files_per_trigger)


def stream_load_lines(spark: SparkSession, base: str) -> DataFrame:
    """Load lines that arrived since the last call for the same folder; each file is loaded once."""
    root = input_folder(spark, "stream_load", base)
    return streams.stream_load_lines(
        spark, _line_stream(spark, base), _t(spark, base, "employee_directory"), root
    )


def stream_daily_costs(spark: SparkSession, base: str) -> DataFrame:
    return streams.stream_daily_costs(spark, _line_stream(spark, base), new_run_folder(spark, "stream_daily"))


def stream_ingest_stats(spark: SparkSession, base: str) -> DataFrame:
    return streams.stream_ingest_stats(spark, _line_stream(spark, base), new_run_folder(spark, "stream_ingest"))


# ---- warehouse analytics ---------------------------------------------------


def _wh(spark: SparkSession, base: str) -> Warehouse:
    return Warehouse.from_parquet(spark, base)


def _requests(spark: SparkSession, base: str) -> DataFrame:
    return _t(spark, base, "request_facts")


def _tools(spark: SparkSession, base: str) -> DataFrame:
    return _t(spark, base, "tool_facts")


def _staff(spark: SparkSession, base: str) -> DataFrame:
    return _t(spark, base, "staff")


def _sessions(spark: SparkSession, base: str) -> DataFrame:
    return _t(spark, base, "session_facts")


def _errors(spark: SparkSession, base: str) -> DataFrame:
    return _t(spark, base, "error_facts")


def summary_stats(spark: SparkSession, base: str) -> DataFrame:
    return overview.summary_stats(_wh(spark, base))


def overview_kpis(spark: SparkSession, base: str) -> DataFrame:
    return overview.overview_kpis(overview.summary_stats(_wh(spark, base)))


def daily_costs(spark: SparkSession, base: str) -> DataFrame:
    return costs.daily_costs(_requests(spark, base))


def cost_by_model(spark: SparkSession, base: str) -> DataFrame:
    return costs.cost_by_model(_requests(spark, base))


def cost_by_practice(spark: SparkSession, base: str) -> DataFrame:
    return costs.cost_by_practice(_requests(spark, base), _staff(spark, base))


def cost_by_level(spark: SparkSession, base: str) -> DataFrame:
    return costs.cost_by_level(_requests(spark, base), _staff(spark, base))


def hourly_activity(spark: SparkSession, base: str) -> DataFrame:
    return costs.hourly_activity(_requests(spark, base))


def weekday_activity(spark: SparkSession, base: str) -> DataFrame:
    return costs.weekday_activity(_requests(spark, base))


def weekday_activity_named(spark: SparkSession, base: str) -> DataFrame:
    return costs.weekday_activity_named(_requests(spark, base))


def daily_cost_series(spark: SparkSession, base: str) -> DataFrame:
    return costs.daily_cost_series(_requests(spark, base))


def daily_usage_series(spark: SparkSession, base: str) -> DataFrame:
    return costs.daily_usage_series(_requests(spark, base))


def model_daily_usage(spark: SparkSession, base: str) -> DataFrame:
    return costs.model_daily_usage(_requests(spark, base))


def user_daily_costs(spark: SparkSession, base: str) -> DataFrame:
    return costs.user_daily_costs(_requests(spark, base))


def cost_trends(spark: SparkSession, base: str) -> DataFrame:
    return costs.cost_trends(_requests(spark, base))


def token_trends(spark: SparkSession, base: str) -> DataFrame:
    return costs.token_trends(_requests(spark, base))


def model_comparison(spark: SparkSession, base: str) -> DataFrame:
    return costs.model_comparison(_requests(spark, base))


def tool_popularity(spark: SparkSession, base: str) -> DataFrame:
    return tools.tool_popularity(_tools(spark, base))


def tool_success_rates(spark: SparkSession, base: str) -> DataFrame:
    return tools.tool_success_rates(_tools(spark, base))


def tool_durations(spark: SparkSession, base: str) -> DataFrame:
    return tools.tool_durations(_tools(spark, base))


def tool_overview(spark: SparkSession, base: str) -> DataFrame:
    return tools.tool_overview(_tools(spark, base))


def tool_efficiency(spark: SparkSession, base: str) -> DataFrame:
    return tools.tool_efficiency(_tools(spark, base))


def top_tools(spark: SparkSession, base: str, n: int = 15) -> DataFrame:
    return tools.top_tools(_tools(spark, base), n)


def fastest_tools(spark: SparkSession, base: str, n: int = 15) -> DataFrame:
    return tools.fastest_tools(_tools(spark, base), n)


def tool_usage_by_practice(spark: SparkSession, base: str) -> DataFrame:
    return tools.tool_usage_by_practice(_tools(spark, base), _staff(spark, base))


def decision_source_distribution(spark: SparkSession, base: str) -> DataFrame:
    return tools.decision_source_distribution(_tools(spark, base))


def decision_source_rollup(spark: SparkSession, base: str) -> DataFrame:
    return tools.decision_source_rollup(_tools(spark, base))


def user_activity(spark: SparkSession, base: str) -> DataFrame:
    return users.user_activity(_staff(spark, base), _sessions(spark, base))


def usage_by_practice(spark: SparkSession, base: str) -> DataFrame:
    return users.usage_by_practice(_staff(spark, base), _sessions(spark, base))


def usage_by_location(spark: SparkSession, base: str) -> DataFrame:
    return users.usage_by_location(_staff(spark, base), _sessions(spark, base))


def practice_comparison(spark: SparkSession, base: str) -> DataFrame:
    return users.practice_comparison(_staff(spark, base), _sessions(spark, base))


def location_comparison(spark: SparkSession, base: str) -> DataFrame:
    return users.location_comparison(_staff(spark, base), _sessions(spark, base))


def level_comparison(spark: SparkSession, base: str) -> DataFrame:
    return users.level_comparison(costs.cost_by_level(_requests(spark, base), _staff(spark, base)))


def power_users(spark: SparkSession, base: str, top_n: int = 10) -> DataFrame:
    """The ``top_n`` (1 to 100) users by cost."""
    return users.power_users(_staff(spark, base), _sessions(spark, base), top_n)


def usage_distribution(spark: SparkSession, base: str) -> DataFrame:
    return users.usage_distribution(_staff(spark, base), _sessions(spark, base))


def user_cost_histogram(spark: SparkSession, base: str) -> DataFrame:
    return users.user_cost_histogram(_staff(spark, base), _sessions(spark, base))


def session_stats(spark: SparkSession, base: str) -> DataFrame:
    return users.session_stats(_sessions(spark, base), _staff(spark, base))


def session_duration_stats(spark: SparkSession, base: str) -> DataFrame:
    return users.session_duration_stats(users.staff_sessions(_sessions(spark, base), _staff(spark, base)))


def error_summary(spark: SparkSession, base: str) -> DataFrame:
    return errors.error_summary(_errors(spark, base))


def daily_errors(spark: SparkSession, base: str) -> DataFrame:
    return errors.daily_errors(_errors(spark, base))


def error_share(spark: SparkSession, base: str) -> DataFrame:
    return errors.error_share(_errors(spark, base))


def weekly_retention(spark: SparkSession, base: str) -> DataFrame:
    """Users active in each week after the one they were first seen in."""
    return engagement.weekly_retention([_t(spark, base, f"{kind}_facts") for kind in ("request", "tool", "prompt", "error")])


def prompt_costs(spark: SparkSession, base: str) -> DataFrame:
    """What followed each user prompt in its session."""
    prompts = _t(spark, base, "prompt_facts")
    return engagement.prompt_costs(prompts, _requests(spark, base), _tools(spark, base), _errors(spark, base))


def cost_growth_drivers(spark: SparkSession, base: str) -> DataFrame:
    """Why daily cost rose or fell, by practice and model."""
    return drivers.cost_growth_drivers(_requests(spark, base), _staff(spark, base))


def model_switch_costs(spark: SparkSession, base: str) -> DataFrame:
    """What each model's requests would have cost on every other model."""
    return drivers.model_switch_costs(_requests(spark, base))


def user_segments(spark: SparkSession, base: str, k: int = 4) -> DataFrame:
    """Users in up to ``k`` groups of similar habits."""
    return segments.user_segments(_sessions(spark, base), _t(spark, base, "prompt_facts"), _tools(spark, base), k)


def peak_concurrent_sessions(spark: SparkSession, base: str) -> DataFrame:
    """The most sessions open at once on each day."""
    return engagement.peak_concurrent_sessions(_sessions(spark, base))


# ---- forecasting and anomalies ---------------------------------------------


def _cost_series(spark: SparkSession, base: str) -> DataFrame:
    return costs.daily_cost_series(_requests(spark, base))


def _model_series(spark: SparkSession, base: str) -> DataFrame:
    return costs.model_daily_usage(_requests(spark, base)).select(
        "model", F.col("date").alias("ds"), F.col("total_cost").alias("y")
    )


def _user_series(spark: SparkSession, base: str) -> DataFrame:
    return costs.user_daily_costs(_requests(spark, base)).select(
        "user_email", F.col("date").alias("ds"), F.col("total_cost").alias("y")
    )


def _practice_series(spark: SparkSession, base: str) -> DataFrame:
    """Daily cost per staff practice; requests are summed per (email, date) before the join."""
    per_user_day = _requests(spark, base).groupBy("user_email", F.to_date("timestamp").alias("ds")).agg(
        money_sum("cost_usd").alias("cost")
    )
    staff = _staff(spark, base).select(F.col("email").alias("user_email"), "practice")
    return (
        per_user_day.join(staff, "user_email", "inner")
        .groupBy("practice", "ds")
        .agg(money_sum("cost").alias("y"))
    )


def forecast_costs(spark: SparkSession, base: str, horizon: int = 14) -> DataFrame:
    """Fitted days and ``horizon`` (1 to 60) more."""
    return forecast.forecast_costs(_cost_series(spark, base), horizon)


def detect_anomalies(spark: SparkSession, base: str, threshold: float = 2.0) -> DataFrame:
    """Days further than ``threshold`` (1 to 4) deviations from the days around them are flagged."""
    return forecast.detect_anomalies(_cost_series(spark, base), threshold)


def anomaly_details(spark: SparkSession, base: str, threshold: float = 2.0) -> DataFrame:
    return forecast.anomaly_details(detect_anomalies(spark, base, threshold))


def usage_growth(spark: SparkSession, base: str) -> DataFrame:
    return forecast.usage_growth(_cost_series(spark, base))


def seasonal_forecast(spark: SparkSession, base: str, horizon: int = 14) -> DataFrame:
    """Fitted days and ``horizon`` (1 to 60) more."""
    return forecast.seasonal_forecast(_cost_series(spark, base), horizon)


def forecast_backtest(spark: SparkSession, base: str) -> DataFrame:
    """Errors that the cost forecasts would have made on past days."""
    return forecast.forecast_backtest(_cost_series(spark, base))


def forecast_costs_by_model(spark: SparkSession, base: str, horizon: int = 14) -> DataFrame:
    """Fitted days and ``horizon`` (1 to 60) more."""
    return forecast.forecast_costs(_model_series(spark, base), horizon, keys=["model"])


def detect_anomalies_by_user(spark: SparkSession, base: str, threshold: float = 2.0) -> DataFrame:
    return forecast.detect_anomalies(_user_series(spark, base), threshold, keys=["user_email"])


def seasonal_forecast_by_practice(spark: SparkSession, base: str, horizon: int = 14) -> DataFrame:
    """Fitted days and ``horizon`` (1 to 60) more."""
    return forecast.seasonal_forecast(_practice_series(spark, base), horizon, keys=["practice"])


def usage_growth_by_model(spark: SparkSession, base: str) -> DataFrame:
    return forecast.usage_growth(_model_series(spark, base), keys=["model"])


def usage_growth_by_practice(spark: SparkSession, base: str) -> DataFrame:
    """Growth figures of daily cost for each staff practice's own series."""
    return forecast.usage_growth(_practice_series(spark, base), keys=["practice"])


def forecast_export(spark: SparkSession, base: str, horizon: int = 14) -> DataFrame:
    """Forecast rows as JSON records, written as JSON lines and read back."""
    records = sinks.json_records(forecast_costs(spark, base, horizon))
    path = new_run_folder(spark, "forecast_export")
    sinks.write_json_lines(records, path)
    return sinks.read_json_lines(spark, path)


# ---- approximate variants --------------------------------------------------


def approx_unique_users_by_practice(spark: SparkSession, base: str) -> DataFrame:
    return approx.approx_unique_users_by_practice(_requests(spark, base), _staff(spark, base))


def approx_session_duration_quantiles(spark: SparkSession, base: str) -> DataFrame:
    return approx.approx_session_duration_quantiles(users.staff_sessions(_sessions(spark, base), _staff(spark, base)))


def approx_daily_active_users(spark: SparkSession, base: str) -> DataFrame:
    return approx.approx_daily_active_users(
        _requests(spark, base), _tools(spark, base), _t(spark, base, "prompt_facts"), _errors(spark, base)
    )


# ---- display tables ----------------------------------------------------------


def model_report(spark: SparkSession, base: str) -> DataFrame:
    return reports.model_report(costs.model_comparison(_requests(spark, base)))


def tool_report(spark: SparkSession, base: str) -> DataFrame:
    return reports.tool_report(tools.tool_overview(_tools(spark, base)))


def user_report(spark: SparkSession, base: str) -> DataFrame:
    return reports.user_report(users.user_activity(_staff(spark, base), _sessions(spark, base)))


def error_report(spark: SparkSession, base: str) -> DataFrame:
    return reports.error_report(errors.error_summary(_errors(spark, base)))


def report_tables(spark: SparkSession, base: str) -> DataFrame:
    """The four display tables in one, cell by cell."""
    return reports.report_cells({f.__name__: f(spark, base) for f in (model_report, tool_report, user_report, error_report)})
