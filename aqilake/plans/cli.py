"""Run one job from the command line (``python -m aqilake.plans.cli JOB ...``).

Example, the hourly pass against a landing folder and a shared warehouse::

    python -m aqilake.plans.cli hourly-cycle --master local[8] \\
        --source /shared/landing --warehouse /shared/warehouse \\
        --as-of 2026-06-14T12:00:00

Under ``spark-submit`` leave ``--master`` out; the submitted job's master is used.

Each job prints a short summary; its tables are written to the warehouse.
"""

from __future__ import annotations

import argparse
import datetime as dt

from aqilake.operators import models
from aqilake.plans import jobs
from aqilake.session import build_session
from aqilake.sources import Warehouse
from aqilake.streaming.alerts import run_alert_stream
from aqilake.streaming.daily import run_daily_stream, run_window_stream
from aqilake.streaming.ingest import run_ingest_stream

JOBS = [
    "initialize", "ingest", "backfill-historical", "refresh-daily", "backfill-interpolation",
    "train-forest", "train-baseline", "backtest", "forecast-and-alert", "hourly-cycle",
    "stream-ingest", "stream-daily", "stream-daily-window", "stream-alerts",
]


def _parse_args(argv=None) -> argparse.Namespace:
    parser = argparse.ArgumentParser(prog="aqilake", description="Run one air-quality job.")
    parser.add_argument("job", choices=JOBS)
    parser.add_argument("--master", default=None, help="Spark master when not started by spark-submit")
    parser.add_argument("--source", required=True, help="landing folder with <table>.parquet datasets")
    parser.add_argument("--warehouse", required=True, help="shared folder the job writes its tables to")
    parser.add_argument("--as-of", default=jobs.DEFAULT_AS_OF.isoformat(), help="run time (UTC)")
    parser.add_argument("--model-path", default=None, help="saved model folder (default under the warehouse)")
    parser.add_argument("--model", default="persistence", choices=["persistence", "forest"],
                        help="forecasting model of forecast-and-alert and hourly-cycle")
    parser.add_argument("--strategy", default="persistence", choices=list(models.STRATEGIES),
                        help="baseline strategy of train-baseline")
    parser.add_argument("--stream-path", default=None, help="folder the stream jobs read (default: landing table)")
    parser.add_argument("--checkpoint", default=None, help="stream checkpoint folder")
    return parser.parse_args(argv)


def main(argv=None) -> None:
    args = _parse_args(argv)
    spark = build_session(args.master, app_name=f"aqilake-{args.job}", **{"spark.ui.enabled": "false"})
    store = Warehouse(spark, args.source, args.warehouse)
    as_of = dt.datetime.fromisoformat(args.as_of)
    model_path = args.model_path or f"{args.warehouse}/models/{'forest' if args.job != 'train-baseline' else 'baseline'}"

    def forecaster():
        if args.model == "forest":
            return models.load_model(model_path), models.FOREST_MODEL_NAME
        return models.BaselineModel("persistence", None), models.PERSISTENCE_MODEL_NAME

    job = args.job
    if job == "initialize":
        jobs.initialize_tables(store).show(truncate=False)
    elif job == "ingest":
        result = jobs.ingest_current_observations(store)
        print(f"inserted {result.inserted.count()} readings, rejected {result.rejected}")
    elif job == "backfill-historical":
        result = jobs.backfill_historical_observations(store)
        print(f"inserted {result.inserted.count()} readings, rebuilt {result.rebuilt.count()} days")
        result.missing_after.show(truncate=False)
    elif job == "refresh-daily":
        print(f"daily table has {jobs.refresh_daily_aggregates(store, as_of).count()} rows")
    elif job == "backfill-interpolation":
        result = jobs.backfill_interpolation(store)
        print(f"added {result.estimates.count()} estimates")
        result.report.show(truncate=False)
    elif job == "train-forest":
        jobs.train_forest_model(store, model_path).summary.show(truncate=False)
    elif job == "backtest":
        result = jobs.backtest_models(store, f"{model_path}-candidate")
        result.months.orderBy("month").show(truncate=False)
        print("saved the forest as a candidate" if result.accepted else "the forest is no better than the baselines")
    elif job == "train-baseline":
        print(f"fitted {jobs.train_baseline_model(store, model_path, args.strategy).count()} locations")
    elif job in ("forecast-and-alert", "hourly-cycle"):
        model, name = forecaster()
        run = (jobs.forecast_and_alert(store, as_of, model_name=name, model=model) if job == "forecast-and-alert"
               else jobs.hourly_cycle(store, as_of, model_name=name, model=model))
        run.staleness.show(truncate=False)
        run.transitions.groupBy("event").count().show()
    elif job == "stream-ingest":
        path = args.stream_path or f"{args.source}/current_payloads.parquet"
        print(f"inserted {run_ingest_stream(store, path, args.checkpoint).inserted.count()} readings so far")
    elif job == "stream-daily":
        path = args.stream_path or f"{args.source}/observations.parquet"
        print(f"daily table has {run_daily_stream(store, path, args.checkpoint).daily.count()} rows")
    elif job == "stream-daily-window":
        path = args.stream_path or f"{args.source}/current_payloads.parquet"
        print(f"{run_window_stream(store, path, args.checkpoint).daily.count()} days so far")
    elif job == "stream-alerts":
        path = args.stream_path or f"{args.source}/forecasts.parquet"
        print(f"{run_alert_stream(store, path, args.checkpoint).events.count()} alert events so far")
    spark.stop()


if __name__ == "__main__":
    main()
