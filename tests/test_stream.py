"""The pricing stream equals batch pricing, also across a stop and a restart."""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.sql import functions as F

from tripfare.plans import feed, models
from tripfare.sources import catalog
from tripfare.streaming import decode
from tripfare.streaming import pricing as live
from tripfare.streaming.publish import FolderTarget, publish_trips
from tripfare.streaming.source import CONSUMER_GROUP, TRIP_TOPIC, FolderSource, TopicSource, read_trip_stream


def _serving_model(spark, data_dir, root):
    return models.stored_serving_model(spark, data_dir)


def test_stream_equals_batch(spark, sf_small, tmp_path):
    root = str(tmp_path)
    model_path = _serving_model(spark, sf_small, root)
    paths = live.PricingPaths(root + "/job")
    q = live.start_live_pricing(spark, feed.message_source(sf_small), model_path, paths, {"availableNow": True})
    q.awaitTermination()
    streamed = live.read_prices(spark, paths)
    model = PipelineModel.load(model_path)
    batch = live.score_trip_stream(model, decode.decode_trip_messages(catalog.messages(spark, sf_small)))
    assert streamed.count() == batch.count()
    assert streamed.exceptAll(batch).count() == 0
    rejects = live.read_rejects(spark, paths)
    assert rejects.count() + streamed.count() == catalog.messages(spark, sf_small).count()


def test_restart_resumes_without_loss_or_duplicates(spark, sf_small, tmp_path):
    root = str(tmp_path)
    messages = catalog.messages(spark, sf_small)
    source = root + "/source"
    messages.where(F.col("message_offset") % 2 == 0).repartition(2).write.parquet(source + "/a")
    model_path = _serving_model(spark, sf_small, root)
    paths = live.PricingPaths(root + "/job")
    src = FolderSource(source + "/*", max_files_per_trigger=1)
    first = live.start_live_pricing(spark, src, model_path, paths, {"availableNow": True})
    first.awaitTermination()
    first.stop()
    before = live.read_prices(spark, paths).count()
    messages.where(F.col("message_offset") % 2 == 1).repartition(2).write.parquet(source + "/b")
    second = live.start_live_pricing(spark, src, model_path, paths, {"availableNow": True})
    second.awaitTermination()
    prices = live.read_prices(spark, paths)
    accepted = decode.decode_trip_messages(messages).count()
    assert 0 < before < accepted
    assert prices.count() == accepted
    assert prices.select("message_id").distinct().count() == accepted
    rejects, expected = live.read_rejects(spark, paths), decode.quarantine_bad_messages(messages)
    assert rejects.count() == expected.count() > 0
    assert rejects.exceptAll(expected).count() == 0
    assert [sum(p["numInputRows"] > 0 for p in q.recentProgress) for q in (first, second)] == [2, 2]


def test_published_messages_decode_back_to_the_trips(spark, sf_small, tmp_path):
    trips = catalog.trips(spark, sf_small).where(F.col("trip_distance").isNotNull())
    published = publish_trips(trips, FolderTarget(str(tmp_path / "feed")))
    as_messages = published.select(
        F.lit(1).cast("long").alias("message_id"), F.col("value")
    )
    decoded = decode.decode_trip_messages(as_messages).drop("message_id", "pickup_ts")
    assert decoded.count() == trips.count()
    assert decoded.exceptAll(trips).count() == 0
    lines = spark.read.text(str(tmp_path / "feed"))
    assert lines.count() == trips.count()


def test_text_folder_source_yields_values(spark, sf_small, tmp_path):
    trips = catalog.trips(spark, sf_small).limit(50)
    publish_trips(trips, FolderTarget(str(tmp_path / "feed")))
    stream = read_trip_stream(spark, FolderSource(str(tmp_path / "feed"), format="text"))
    q = stream.writeStream.format("memory").queryName("text_feed").trigger(availableNow=True).start()
    q.awaitTermination()
    assert spark.table("text_feed").where(F.col("value").isNotNull()).count() == 50


def test_topic_source_defaults():
    source = TopicSource(bootstrap_servers="broker:9092")
    assert (source.topic, source.group_id, source.starting_offsets) == (TRIP_TOPIC, CONSUMER_GROUP, "latest")


def test_pricing_stream_keeps_no_state(spark, sf_small, tmp_path):
    root = str(tmp_path)
    model_path = _serving_model(spark, sf_small, root)
    paths = live.PricingPaths(root + "/job")
    q = live.start_live_pricing(spark, feed.message_source(sf_small), model_path, paths, {"availableNow": True})
    q.awaitTermination()
    progress = q.recentProgress
    assert progress and all(not p["stateOperators"] for p in progress)
    assert sum(p["numInputRows"] for p in progress) == catalog.messages(spark, sf_small).count()
