"""Jobs see what arrives while a session runs, and survive being stopped."""

import math
import shutil
from collections import Counter
from functools import partial

import pytest
from pyspark.sql import functions as F

from kasztel.operators.components import component_stars
from kasztel.operators.spatial_join import nearest_within
from kasztel.plans import conflation, extraction, layers, places, storage
from kasztel.session import shared_dir
from kasztel.sources.layers import finished_or_new
from kasztel.streaming import captures

TABLES = ("site_pages", "admin_pages", "layer_features", "places", "boundaries")


@pytest.fixture()
def growing(spark, sf0001, tmp_path):
    """A copy of the tables that holds a part of the rows, and what adds the rest."""
    halves = {}
    for name in TABLES:
        rows = spark.read.parquet(f"{sf0001}/{name}.parquet")
        key = "osm_id" if name == "boundaries" else rows.columns[0]
        halves[name] = rows.selectExpr("*", f"pmod(xxhash64({key}), 2) AS _half" if name != "boundaries" else "0 AS _half")
        halves[name].where("_half = 0").drop("_half").write.parquet(f"{tmp_path}/{name}.parquet")

    def deliver():
        for name, rows in halves.items():
            rows.where("_half = 1").drop("_half").write.mode("append").parquet(f"{tmp_path}/{name}.parquet")

    return str(tmp_path), deliver


def rows_of(df):
    return Counter(map(str, df.collect()))


def test_jobs_read_rows_that_arrive_later(spark, sf0001, growing):
    folder, deliver = growing
    jobs = [extraction.registry_catalogue, extraction.county_dictionary, places.poi_extract, conflation.conflate_catalogues, conflation.enrich_catalogue]
    before = [rows_of(job(spark, folder)) for job in jobs]
    deliver()
    after = [rows_of(job(spark, folder)) for job in jobs]
    for job, rows in zip(jobs, after, strict=True):
        assert rows == rows_of(job(spark, sf0001)), job.__name__
    # The few manors may all have come with the first delivery.
    assert all(new != old for new, old in zip(after[:-1], before[:-1], strict=True))


def test_registry_stream_goes_on_with_a_second_delivery(spark, sf0001, growing, tmp_path):
    folder, deliver = growing
    store = f"{tmp_path}/store"
    captures.registry_stream_catalogue(spark, folder, store).count()
    deliver()
    assert rows_of(captures.registry_stream_catalogue(spark, folder, store)) == rows_of(extraction.registry_catalogue(spark, sf0001))
    rejected = extraction.page_quarantine(spark, sf0001).where("catalogue = 'registry'").select("url", "reason")
    assert rows_of(captures.registry_stream_quarantine(spark, folder, store)) == rows_of(rejected)


def test_castle_history_ignores_unfinished_versions(spark, sf0001, tmp_path):
    whole = rows_of(storage.castle_merge_upsert(spark, sf0001, f"{tmp_path}/whole"))
    (tmp_path / "first/applied=000000_2026-02-16/_temporary").mkdir(parents=True)
    assert rows_of(storage.castle_merge_upsert(spark, sf0001, f"{tmp_path}/first")) == whole
    shutil.copytree(tmp_path / "whole", tmp_path / "later")
    newest = max((tmp_path / "later").glob("applied=*"))
    (newest / "_SUCCESS").unlink()
    next(newest.glob("part-*")).unlink()
    assert rows_of(storage.castle_merge_upsert(spark, sf0001, f"{tmp_path}/later")) == whole


def test_late_snapshots_give_the_same_castle_history(spark, sf0001, tmp_path):
    folder = tmp_path / "data"
    folder.mkdir()
    for name in ("places", "boundaries"):
        shutil.copy(f"{sf0001}/{name}.parquet", folder)
    features = spark.read.parquet(f"{sf0001}/layer_features.parquet")
    for first, last in (("2026-03-01", "2026-12-31"), ("2026-01-01", "2026-12-31")):
        features.where(features.snapshot_date.between(first, last)).write.mode("overwrite").parquet(f"{folder}/layer_features.parquet")
        found = rows_of(storage.castle_merge_upsert(spark, str(folder), f"{tmp_path}/store"))
    assert found == rows_of(storage.castle_merge_upsert(spark, sf0001, f"{tmp_path}/whole"))


def test_no_snapshots_no_differences(spark, sf0001, tmp_path):
    spark.read.parquet(f"{sf0001}/layer_features.parquet").limit(0).write.parquet(f"{tmp_path}/layer_features.parquet")
    assert layers.snapshot_diff(spark, str(tmp_path)).collect() == []


def test_quarantine_is_current_after_every_batch(spark, sf0001, growing, tmp_path, monkeypatch):
    folder, deliver = growing
    stream = captures.RegistryStream(spark, f"{tmp_path}/store")
    write, states = stream.write, []

    def write_and_look(batch, batch_id):
        write(batch, batch_id)
        rejected = captures.registry_records(captures.ParsedCaptures(spark, stream.store)).where("reason is not null")
        states.append((rows_of(stream.quarantine()), rows_of(rejected.select("url", "reason"))))

    monkeypatch.setattr(stream, "write", write_and_look)
    stream.read_all(folder)
    deliver()
    stream.read_all(folder)
    assert len(states) >= 2 and all(current == expected for current, expected in states)


def test_a_good_capture_ends_a_quarantine_without_list_pages(spark, sf0001, tmp_path):
    pages = spark.read.parquet(f"{sf0001}/site_pages.parquet")
    bad = extraction.page_quarantine(spark, sf0001).where("catalogue = 'registry'").select("url").distinct()
    good = extraction.registry_catalogue(spark, sf0001).select("url").first().url
    html = pages.where((pages.url == good) & (pages.status == 200)).orderBy(pages.fetched_at.desc()).first().html
    mended = pages.join(bad, "url", "left_semi").where("listing IS NULL").dropDuplicates(["url"])
    assert not mended.isEmpty()
    folder = f"{tmp_path}/site_pages.parquet"
    pages.coalesce(1).write.parquet(folder)
    shutil.copy(f"{sf0001}/admin_pages.parquet", tmp_path)
    before = sorted(captures.registry_stream_quarantine(spark, str(tmp_path), f"{tmp_path}/store").collect())
    later = {"html": F.lit(html), "status": F.lit(200), "fetched_at": F.lit("2030-01-01").cast("timestamp")}
    mended.withColumns(later).select(pages.columns).coalesce(1).write.mode("append").parquet(folder)
    urls = {r.url for r in mended.select("url").collect()}
    after = sorted(captures.registry_stream_quarantine(spark, str(tmp_path), f"{tmp_path}/store").collect())
    assert before != after == [r for r in before if r.url not in urls]


def test_points_at_any_latitude(spark):
    # Points made up for the test: 90 m apart along the parallel at each latitude.
    rows = []
    for lat in (0.0, 52.0, 75.0, -84.0, 89.5):
        rows.append((f"a{lat}", 20.0, lat, f"b{lat}", 20.0 + 90 / (111319 * math.cos(math.radians(lat))), lat))
    left = spark.createDataFrame([r[:3] for r in rows] + [("bad", 20.0, 521.5), ("none", None, None)], "id string, lon double, lat double")
    right = spark.createDataFrame([r[3:] for r in rows], "other string, lon double, lat double")
    found = {r.id: r.other for r in nearest_within(left, right, 100.0, candidate_id="other").collect()}
    assert found == {r[0]: r[3] for r in rows} | {"bad": None, "none": None}


def test_other_countries_count_all_their_places(spark, sf001):
    by_country = {r.country_code: r.place_count for r in places.places_by_country(spark, sf001).collect()}
    for code in ("DE", "CZ"):
        assert sum(r.place_count for r in places.category_census(spark, sf001, code=code).collect()) == by_country[code]


def test_long_chain_of_shuffled_ids(spark, monkeypatch):
    import random

    from kasztel.operators import components

    rounds = []
    step = components._small_star
    monkeypatch.setattr(components, "_small_star", lambda edges: rounds.append(1) or step(edges))
    ids = list(range(5000))
    random.Random(2).shuffle(ids)
    found = component_stars(spark.createDataFrame(list(zip(ids, ids[1:])), "src long, dst long")).collect()
    assert {r.component for r in found} == {0} and len(found) == 4999 and len(rounds) <= 30


def test_a_cluster_needs_a_shared_folder():
    class Context:
        master = "spark://host:7077"

        def getCheckpointDir(self):
            return None

        def getConf(self):
            return {}

    class Session:
        sparkContext = Context()

    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        shared_dir(Session())


def test_replayed_batches_count_once(spark, sf0001, tmp_path):
    store = tmp_path / "store"
    expected = rows_of(captures.capture_hourly_counts(spark, sf0001, str(store)))
    # As if the stream had stopped after writing its last batch but before noting that.
    last = max((store / "checkpoint/commits").glob("[0-9]*"), key=lambda f: int(f.name))
    files = len(list(store.glob(f"log/batch={last.name}/part-*")))
    last.unlink()
    (last.parent / f".{last.name}.crc").unlink(missing_ok=True)
    assert rows_of(captures.capture_hourly_counts(spark, sf0001, str(store))) == expected
    assert len(list(store.glob(f"log/batch={last.name}/part-*"))) > files


@pytest.mark.parametrize("job", [
    captures.capture_hourly_counts,
    captures.registry_stream_catalogue,
    captures.registry_stream_quarantine,
    captures.failed_capture_alerts,
    captures.layer_stream_upsert,
])
def test_small_files_share_a_batch(spark, sf0001, tmp_path, job):
    for name in ("site_pages", "admin_pages", "layer_features"):
        spark.read.parquet(f"{sf0001}/{name}.parquet").repartition(4).write.parquet(f"{tmp_path}/{name}.parquet")
    assert rows_of(job(spark, str(tmp_path), f"{tmp_path}/store")) == rows_of(job(spark, sf0001))
    assert len(list(tmp_path.glob("store/checkpoint/commits/[0-9]*"))) == 1


@pytest.mark.parametrize("name", [
    "site_pages",
    "admin_pages",
    "layer_features",
])
def test_a_large_table_takes_few_batches(spark, sf0001, tmp_path, name):
    rows = spark.read.parquet(f"{sf0001}/{name}.parquet")
    rows.repartition(12).write.parquet(f"{tmp_path}/{name}.parquet")
    # As if each file were larger than a batch.
    log = captures.run_to_log(captures.table_stream(spark, str(tmp_path), name, batch_bytes=1), f"{tmp_path}/store", "append")
    assert log.count() == rows.count()
    assert 1 < log.select("batch").distinct().count() <= 2 * captures.BATCHES


def test_alerts_are_the_same_over_several_batches(spark, sf0001, tmp_path, monkeypatch):
    for name in ("site_pages", "admin_pages"):
        spark.read.parquet(f"{sf0001}/{name}.parquet").repartition(12).write.parquet(f"{tmp_path}/{name}.parquet")
    monkeypatch.setattr(captures, "table_stream", partial(captures.table_stream, batch_bytes=1))
    assert rows_of(captures.failed_capture_alerts(spark, str(tmp_path), f"{tmp_path}/store")) == rows_of(captures.failed_capture_alerts(spark, sf0001))
    assert 1 < len(list(tmp_path.glob("store/checkpoint/commits/[0-9]*"))) <= 2 * captures.BATCHES


def test_late_captures_change_alerts_without_stream_state(spark, tmp_path):
    # Captures made up for the test: page, view, status and day; the second delivery was partly fetched earlier.
    deliveries = [
        [("a", None, 200, 1), ("a", None, 500, 5), ("b", 1, 404, 5), ("c", 2, 200, 5), ("d", 1, 404, 1)],
        [("a", None, 404, 3), ("b", 1, 200, 2), ("c", 2, 500, 4), ("d", 1, 200, 2), ("d", 2, 502, 1)],
    ]
    for rows in deliveries:
        pages = spark.createDataFrame(rows, "url string, view int, status int, day int")
        pages = pages.select("url", "view", "status", F.timestamp_seconds(F.col("day") * 86400).alias("fetched_at"))
        for name, part in (("site_pages", pages), ("admin_pages", pages.limit(0))):
            part.coalesce(1).write.mode("append").parquet(f"{tmp_path}/{name}.parquet")
        found = captures.failed_capture_alerts(spark, str(tmp_path), f"{tmp_path}/store").collect()
    assert {(r.url, r.view, r.status, r.fetched_at.day, r.had_success) for r in found} == {
        ("a", None, 500, 6, True), ("b", 1, 404, 6, True), ("d", 2, 502, 2, False)}
    assert not (tmp_path / "store/checkpoint/state").exists()


def test_late_snapshots_extend_versions_without_stream_state(spark, sf0001, tmp_path):
    features = spark.read.parquet(f"{sf0001}/layer_features.parquet")
    dates = sorted(r[0] for r in features.select("snapshot_date").distinct().collect())
    assert len(dates) > 1
    for date in reversed(dates):
        features.where(features.snapshot_date == date).coalesce(1).write.mode("append").parquet(f"{tmp_path}/layer_features.parquet")
        found = rows_of(captures.layer_stream_upsert(spark, str(tmp_path), f"{tmp_path}/store"))
    assert found == rows_of(captures.layer_stream_upsert(spark, sf0001))
    assert len(list(tmp_path.glob("store/log/batch=*"))) == len(dates)
    assert not (tmp_path / "store/checkpoint/state").exists()


@pytest.mark.parametrize("lists_last", [True, False])
def test_the_catalogue_takes_the_records_of_the_last_batch(spark, sf0001, tmp_path, monkeypatch, lists_last):
    pages = spark.read.parquet(f"{sf0001}/site_pages.parquet")
    shutil.copy(f"{sf0001}/admin_pages.parquet", tmp_path)
    parts = [pages.where("listing IS NOT NULL"), pages.where("listing IS NULL")]
    for part in reversed(parts) if lists_last else parts:
        part.coalesce(1).write.mode("append").parquet(f"{tmp_path}/site_pages.parquet")
    monkeypatch.setattr(captures, "table_stream", partial(captures.table_stream, batch_bytes=1))
    found, build = [], captures.registry_records
    monkeypatch.setattr(captures, "registry_records", lambda pages: found.append(pages) or build(pages))
    rows = rows_of(captures.registry_stream_catalogue(spark, str(tmp_path), f"{tmp_path}/store"))
    assert rows == rows_of(extraction.registry_catalogue(spark, sf0001))
    batches = len(list(tmp_path.glob("store/checkpoint/commits/[0-9]*")))
    # Only if the last batch had no lists, the records that it didn't look at are still to be found.
    assert batches == 2 and len(found) == (batches if lists_last else batches + 1)


def test_what_a_stopped_run_left_is_not_removed(spark, tmp_path):
    left = tmp_path / "day=1/part-0"
    left.parent.mkdir()
    left.write_text("unfinished")
    path, finished = finished_or_new(spark, str(tmp_path), "day", "1")
    assert not finished
    spark.range(3).write.parquet(path)
    again, finished = finished_or_new(spark, str(tmp_path), "day", "1")
    assert finished and spark.read.parquet(again).count() == 3 and left.read_text() == "unfinished"
