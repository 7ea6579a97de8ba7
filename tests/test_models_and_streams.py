"""Model acceptance on held-out rows, and streams that restart from their checkpoint."""

import datetime as dt

from pyspark.ml import PipelineModel
from pyspark.sql import functions as F

from starforge.operators import models
from starforge.operators.feed import dedup_feed
from starforge.session import read_table, scratch_path
from starforge.streaming import status_state


def test_closure_time_model_beats_the_median(spark, sf001):
    path = scratch_path(spark, "model-test")
    run = models.closure_time_model(read_table(spark, sf001, "wh_service_requests"), model_path=path)
    assert run.metrics["mae_log"] <= 0.9 * run.metrics["baseline_mae_log"]
    preds = run.predictions
    assert preds.where(F.col("predicted_hours") < 0).count() == 0
    assert preds.count() == run.metrics["scored_rows"]
    reloaded = PipelineModel.load(path)
    assert len(reloaded.stages) == len(run.model.stages)


def test_intake_forecast_beats_last_year(spark, sf001):
    fact, boroughs = (read_table(spark, sf001, name) for name in ("wh_service_requests", "wh_dim_borough"))
    run = models.intake_forecast(fact, boroughs)
    assert run.metrics["mse"] <= 0.75 * run.metrics["baseline_mse"]
    rows = run.predictions.collect()
    assert len({(r.day, r.borough_name) for r in rows}) == len(rows) == 92 * boroughs.select("borough_name").distinct().count()
    assert all(r.expected_requests >= 0 for r in rows)


def _feed_rows():
    # made-up feed: key A gets a late message that is newer, key B a late one that is older,
    # message 3 is delivered twice
    t = dt.datetime(2024, 5, 1, 8)
    h = dt.timedelta(hours=1)
    return [
        (1, "A", t, t + h, "open", None), (2, "A", t + 2 * h, t + 3 * h, "IN PROGRESS", None),
        (3, "B", t + 5 * h, t + 6 * h, " closed ", "2024-05-01T13:00:00.000"),
        (3, "B", t + 5 * h, t + 6 * h, " closed ", "2024-05-01T13:00:00.000"),
        (4, "A", t + 4 * h, t + 30 * h, "closed", None), (5, "B", t + 1 * h, t + 31 * h, "open", None),
    ]


def test_closure_time_model_takes_any_number_of_types(spark):
    # made-up requests of 300 complaint types
    start = dt.datetime(2023, 6, 1)
    rows = [(i, start + dt.timedelta(hours=10 * i), start + dt.timedelta(hours=10 * i + 1 + i % 7), i % 300, i % 5) for i in range(900)]
    fact = spark.createDataFrame(rows, "request_id long, created_date timestamp_ntz, closed_date timestamp_ntz, "
                                       "complaint_type_id int, borough_id int")
    run = models.closure_time_model(fact)
    assert run.predictions.count() == sum(r[1].year == 2024 for r in rows)


def test_status_stream_restarts_without_loss_or_double_counting(spark):
    schema = "update_id long, unique_key string, updated_at timestamp_ntz, received_at timestamp_ntz, " \
             "status string, closed_date string"
    rows = _feed_rows()
    base = scratch_path(spark, "stream-test")
    src, table, ckpt = f"{base}/in", f"{base}/state", f"{base}/ckpt"
    extra = "agency string, resolution_description string"
    for i, chunk in enumerate([rows[:3], rows[3:]]):
        df = spark.createDataFrame([r + (None, None) for r in chunk], schema + ", " + extra)
        df.write.mode("append").parquet(src)
        status_state.start_status_stream(spark, src, table, ckpt).awaitTermination()
    got = {r.unique_key: r for r in status_state.read_state(spark, table).collect()}
    assert got["A"].update_id == 4 and got["A"].status == "Closed" and got["A"].updates == 3
    assert got["B"].update_id == 3 and got["B"].status == "Closed" and got["B"].updates == 2
    whole = dedup_feed(spark.createDataFrame([r + (None, None) for r in rows], schema + ", " + extra))
    assert whole.count() == sum(r.updates for r in got.values())


def test_within_week_classifier_learns_a_clear_signal(spark):
    # made-up requests: type A always closes within hours, type B takes weeks
    import random

    rnd = random.Random(5)
    t0 = dt.datetime(2023, 1, 1)
    rows = []
    for i in range(1500):
        fast = rnd.random() < 0.5
        created = t0 + dt.timedelta(hours=i * 5)
        closed = created + dt.timedelta(hours=rnd.uniform(1, 48) if fast else rnd.uniform(300, 900))
        rows.append((i, created, closed, "A" if fast else "B", "Queens", "X", "ONLINE"))
    kept = spark.createDataFrame(rows, "src_order long, created_date timestamp_ntz, closed_date timestamp_ntz, "
                                       "complaint_type string, borough string, agency string, "
                                       "open_data_channel_type string")
    run = models.closure_within_week_classifier(kept)
    assert run.metrics["test_auc"] > 0.95
    preds = run.predictions.collect()
    assert preds and all(0.0 <= r.probability <= 1.0 for r in preds)
    assert sum(r.actual == r.predicted for r in preds) / len(preds) > 0.9


def test_within_week_classifier_computes_its_input_once(spark):
    # made-up requests; the column counts how often its rows are computed
    computed = spark.sparkContext.accumulator(0)

    @F.udf("string")
    def counted(agency):
        computed.add(1)
        return agency

    created = F.lit(dt.datetime(2023, 1, 1)).cast("timestamp_ntz") + F.make_dt_interval(F.lit(0), F.col("id").cast("int"))
    kept = spark.range(400).select(
        F.col("id").alias("src_order"), created.alias("created_date"),
        (created + F.make_dt_interval((F.col("id") % 12).cast("int"))).alias("closed_date"),
        F.concat(F.lit("T"), F.col("id") % 3).alias("complaint_type"), F.lit("Queens").alias("borough"),
        counted(F.lit("X")).alias("agency"), F.lit("ONLINE").alias("open_data_channel_type"))
    assert models.closure_within_week_classifier(kept).predictions.count() > 0
    assert computed.value == 400


def test_within_week_classifier_takes_requests_that_differ_in_type_only(spark):
    # made-up requests of one hour; even types close within an hour, odd ones after 20 days
    created = F.lit(dt.datetime(2023, 1, 1)).cast("timestamp_ntz") + F.make_dt_interval(secs=F.col("id").cast("decimal(18,6)"))
    kept = spark.range(1000).select(
        F.col("id").alias("src_order"), created.alias("created_date"),
        (created + F.make_dt_interval((F.col("id") % 2 * 20).cast("int"), F.lit(1))).alias("closed_date"),
        F.concat(F.lit("T"), F.col("id") % 50).alias("complaint_type"), F.lit("Queens").alias("borough"),
        F.lit("X").alias("agency"), F.lit("ONLINE").alias("open_data_channel_type"))
    rows = models.closure_within_week_classifier(kept).predictions.collect()
    assert rows and all(r.actual == r.predicted for r in rows)


def test_hourly_windows_match_exact_counts_for_in_order_feed(spark):
    from starforge.streaming import hourly

    t = dt.datetime(2024, 5, 1, 8, 10)
    schema = ("update_id long, unique_key string, updated_at timestamp_ntz, received_at timestamp_ntz, "
              "status string, closed_date string, agency string, resolution_description string")
    # made-up feed in event-time order, one duplicate delivery, spanning five days
    rows = [(i, f"k{i % 7}", t + dt.timedelta(minutes=37 * i), t + dt.timedelta(minutes=37 * i + 5),
             ["open", "Closed", "in progress"][i % 3], None, "A", None) for i in range(200)]
    rows.append(rows[10])
    base = scratch_path(spark, "hourly-test")
    src, table, ckpt = f"{base}/in", f"{base}/hours", f"{base}/ckpt"
    spark.createDataFrame(rows, schema).coalesce(1).write.parquet(src)
    hourly.start_hourly_stream(spark, src, table, ckpt, watermark="1 hour").awaitTermination()
    got = {(r.window_start, r.status): r.updates for r in hourly.read_hourly(spark, table).collect()}
    exact = {}
    for r in rows[:200]:
        key = (r[2].replace(minute=0), {"open": "Open", "Closed": "Closed", "in progress": "In Progress"}[r[4]])
        exact[key] = exact.get(key, 0) + 1
    assert got == exact


def test_geo_hotspots_match_grid_brute_force(spark):
    import random

    from starforge.operators.incidents import geo_hotspots

    rnd = random.Random(9)
    # made-up coordinates: background noise plus two dense blobs, one spanning two cells
    pts = [(40.5 + rnd.random() * 0.4, -74.2 + rnd.random() * 0.5) for _ in range(3000)]
    pts += [(40.7012 + rnd.random() * 0.003, -73.9012 + rnd.random() * 0.003) for _ in range(150)]
    pts += [(40.8012 + rnd.random() * 0.008, -73.8012 + rnd.random() * 0.003) for _ in range(200)]
    df = spark.createDataFrame(pts, "latitude double, longitude double")
    spots = geo_hotspots(df, cell_degrees=0.005, sigmas=3.0, min_requests=5).collect()
    import math
    import statistics

    cells = {}
    for lat, lon in pts:
        c = (math.floor(lat / 0.005), math.floor(lon / 0.005))
        cells[c] = cells.get(c, 0) + 1
    mean, sd = statistics.fmean(cells.values()), statistics.pstdev(cells.values())
    hot = {c for c, n in cells.items() if n >= 5 and n >= mean + 3 * sd}
    seen, groups = set(), []
    for c in sorted(hot):
        if c in seen:
            continue
        stack, group = [c], set()
        while stack:
            x = stack.pop()
            if x in seen:
                continue
            seen.add(x)
            group.add(x)
            stack += [(x[0] + dy, x[1] + dx) for dy in (-1, 0, 1) for dx in (-1, 0, 1) if (x[0] + dy, x[1] + dx) in hot]
        groups.append(group)
    assert sorted(s.requests for s in spots) == sorted(sum(cells[c] for c in g) for g in groups)
    assert sorted(s.cells for s in spots) == sorted(len(g) for g in groups)
