"""Physical plans: no nested-loop joins, no Python UDFs, no single-partition windows, pushed-down scans."""

import contextlib
import io
import re

import pytest

from hydrolake import schemas as S
from hydrolake.operators import ingest, storms
from hydrolake.operators.components import components
from hydrolake.plans import jobs
from hydrolake.sources.tables import load_dataset
from tests.conftest import sf_dir

HEAVY = ["hourly_situation", "hourly_situation_audit", "hourly_rainfall", "join_fanout", "conflicting_readings",
         "dataset_profile", "top_rainfall_stations_per_basin", "rolling_rainfall_accumulation", "missing_rain_slots",
         "orphan_rows", "dropped_level_rows", "over_bank_episodes", "rule_fanout_levels", "level_rate_of_rise"]


def plan(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain()
    return out.getvalue()


@pytest.mark.parametrize("name", HEAVY)
def test_plan_shape(spark, name):
    text = plan(getattr(jobs, name)(spark, sf_dir("sf0.01")))
    assert "BroadcastNestedLoopJoin" not in text and "CartesianProduct" not in text
    assert "BatchEvalPython" not in text and "ArrowEvalPython" not in text
    windows = [line for line in text.splitlines() if "Window [" in line]
    assert all("windowspecdefinition(" in w and not w.split("windowspecdefinition(")[1].startswith(("specifiedwindowframe", ")"))
               or "WindowGroupLimit" in w for w in windows), windows


def test_report_shuffles_each_fact_once(spark):
    spark.catalog.clearCache()
    text = plan(jobs.hourly_situation(spark, sf_dir("sf0.01")))
    exchanges = [line for line in text.splitlines() if "Exchange hashpartitioning" in line]
    assert len(exchanges) == 2, exchanges
    assert "PushedFilters: [IsNotNull(quality_code), IsNotNull(station_id), IsNotNull(observed_at)]" in text


def test_scans_read_only_needed_columns(spark):
    text = plan(jobs.hourly_rainfall(spark, sf_dir("sf0.01")))
    scan = [line for line in text.splitlines() if "rainfall_15min.parquet" in line][0]
    assert "received_at" not in scan.split("ReadSchema:")[1] and "rainfall_id" not in scan.split("ReadSchema:")[1]


@pytest.mark.parametrize("name", ["rainfall_15min", "water_level_hourly"])
def test_curation_shuffles_each_reading_once(spark, name):
    ds = load_dataset(spark, sf_dir("sf0.01"))
    text = plan(ingest.labelled_readings(ds.table(name), ds.station, ds.quality_flag, S.BY_NAME[name]))
    exchanges = [line for line in text.splitlines() if "Exchange hashpartitioning" in line]
    of_readings = [line for line in exchanges if "observed_at#" in line or "_id#" in line and "station_id#" not in line]
    assert len(of_readings) == 1, exchanges


def test_storms_compare_only_gauges_with_heavy_rain(spark, monkeypatch):
    seen = []
    monkeypatch.setattr(storms, "components", lambda edges: seen.append(plan(edges)) or components(edges))
    jobs.storm_events(spark, sf_dir("sf0.001"))
    compared = [line for line in seen[0].splitlines() if "ASIN(" in line and "Join [" in line]
    assert compared and all(re.search(r"Join \[b#\d+L\], \[b#\d+L\]", line) for line in compared), compared


def test_curation_shuffles_each_column_of_a_reading_once(spark):
    ds = load_dataset(spark, sf_dir("sf0.001"))
    text = plan(ingest.labelled_readings(ds.rainfall, ds.station, ds.quality_flag, S.RAINFALL))
    assert "Window" in text and "_w0#" not in text  # a column made for the window would travel beside the reading
