"""The long-running jobs: Structured Streaming queries over the frame and alert topics.

Each job reads its topic with the declared schema (Kafka, or landed Parquet files standing in for
it), keeps its progress in a checkpoint and resumes from it after a stop.  Outputs that must not be
duplicated on a replay are written per micro-batch into a folder named by the batch id, with
overwrite, so a batch that is re-run after a failure replaces its own earlier attempt.  The
streaming DataFrame of each batch is persisted while several sinks read it.

Runs take a :class:`Run` with the folders to use; ``available_now=True`` processes what is there
and stops (a bounded replay), otherwise the query triggers every ``trigger`` until stopped.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass, field

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from fraywatch import schemas
from fraywatch.functions import hog
from fraywatch.operators import highlights, images, monitor, records, scoring
from fraywatch.session import stored
from fraywatch.sources import topic_log, topics
from fraywatch.sources.models import DenseHead
from fraywatch.streaming import offsets
from fraywatch.streaming import sequences as seqstream


@dataclass
class Run:
    """Where one streaming job reads and writes."""

    source: str                      # frame or alert topic: Kafka topic name, landed Parquet path or log:<folder>
    out: str                         # output folder of the job
    checkpoint: str                  # checkpoint folder (shared storage)
    kafka_options: dict | None = None
    max_files_per_trigger: int | None = None
    trigger: str = "2 seconds"
    available_now: bool = False
    silence_ms: int = 10_000         # live only: a camera silent for so long gets its waiting frames released
    # optional real sinks, each {"format": ..., "options": {...}}: "alert_topic" (e.g. Kafka with a
    # "topic" option), "highlights" (e.g. a document store), "dead_letters" (e.g. the dead-letter topic)
    extra: dict = field(default_factory=dict)

    @property
    def timer_ms(self) -> int | None:
        return None if self.available_now else self.silence_ms

    @property
    def may_repeat(self) -> bool:
        """Whether the source can deliver a message again: only a topic landed as files can."""
        return self.kafka_options is None and not self.source.startswith(topic_log.PREFIX)

    def path(self, name: str) -> str:
        return f"{self.out.rstrip('/')}/{name}"


def _start(writer, run: Run, name: str) -> StreamingQuery:
    writer = writer.option("checkpointLocation", f"{run.checkpoint.rstrip('/')}/{name}")
    writer = writer.trigger(availableNow=True) if run.available_now else writer.trigger(processingTime=run.trigger)
    return writer.start()


def _finish(query: StreamingQuery, run: Run) -> StreamingQuery:
    if run.available_now:
        query.awaitTermination()
        exc = query.exception()
        if exc is not None:
            raise exc
    return query


def _frames_stream(spark: SparkSession, run: Run, start: str = "latest") -> DataFrame:
    return topics.read_frames(spark, run.source, start, stream=True, kafka_options=run.kafka_options,
                              max_files_per_trigger=run.max_files_per_trigger)


def _alerts_stream(spark: SparkSession, run: Run) -> DataFrame:
    return topics.read_alerts(spark, run.source, stream=True, kafka_options=run.kafka_options,
                              max_files_per_trigger=run.max_files_per_trigger)


def _run_with_flush(spark: SparkSession, writer, run: Run, name: str, control_dir: str, flush: bool) -> StreamingQuery:
    """Run a query that keeps per-camera windows; with ``flush`` end the input afterwards.

    A bounded replay without a rate limit reads all its input in the first micro-batch, so the
    end-of-input markers can be in place before it starts.  Otherwise the query runs first and is
    started once more after the markers.
    """
    def end_input() -> None:
        topic = topics.read_frames(spark, run.source, kafka_options=run.kafka_options)
        seqstream.flush(records.classify_frame_messages(topic), control_dir)

    single_pass = flush and run.available_now and run.max_files_per_trigger is None and run.kafka_options is None
    if single_pass:
        end_input()
    query = _finish(_start(writer, run, name), run)
    if flush and run.available_now and not single_pass:
        end_input()
        query = _finish(_start(writer, run, name), run)
    return query


def _write_batch(df: DataFrame, path: str, batch_id: int) -> None:
    df.write.mode("overwrite").parquet(f"{path}/batch_id={batch_id}")


def _publish(df: DataFrame, target: dict | None, path: str, batch_id: int) -> None:
    """Write one batch to a configured sink (``{"format": ..., "options": {...}}``, e.g. Kafka or a
    document store), appending; without one, to ``path/batch_id=<n>`` as Parquet."""
    if target:
        df.write.format(target["format"]).options(**target.get("options", {})).mode("append").save()
    else:
        _write_batch(df, path, batch_id)


def _each_message_once(run: Run, name: str, handle):
    """A sink that passes ``handle`` every message once, however late a landing copy comes."""
    memory = f"{run.checkpoint.rstrip('/')}/{name}-offsets"

    def sink(batch: DataFrame, batch_id: int) -> None:
        batch.persist()
        try:
            handle(offsets.new_messages(batch, memory, batch_id), batch_id)
            offsets.remember(batch, memory, batch_id)
        finally:
            batch.unpersist()

    return sink if run.may_repeat else handle


# ----------------------------------------------------------------------------------------------
# Sequences and the detector


def _on_time_probed(spark: SparkSession, run: Run, lateness_ms: int) -> DataFrame:
    """Valid, on-time frames of the stream with the shape of their image; undecodable frames have an ``error``."""
    msgs = records.classify_frame_messages(_frames_stream(spark, run))
    valid = records.on_time(msgs.filter(F.col("reason").isNull()), lateness_ms)
    return images.probe_frames(valid.select("camera_id", "frame_id", "ts", "record_ts", "partition", "offset", "payload"))


def sliding_sequences_stream(spark: SparkSession, run: Run, length: int = 16, lateness_ms: int = 5000,
                             flush: bool = False) -> StreamingQuery:
    """Every 16-frame sequence per camera from the frame stream, appended to ``<out>/sequences``.

    With ``flush`` the input is treated as finished after this run: waiting frames are released.
    """
    frames = _on_time_probed(spark, run, lateness_ms).withColumn(
        "values", F.when(F.col("error").isNull(), F.array().cast("array<double>")))
    control = seqstream.control_stream(spark, run.path("_control"))
    seqs = (seqstream.stream_sequences(frames, control, length, lateness_ms, run.timer_ms)
            .filter(F.col("kind") == "sequence").drop("kind", "values_seq"))
    writer = seqs.writeStream.format("parquet").option("path", run.path("sequences")).outputMode("append")
    return _run_with_flush(spark, writer, run, "sequences", run.path("_control"), flush)


def _alert_sinks(run: Run, jdbc: dict | None):
    topic_path, table_path, alerts_path = run.path("alert_topic"), run.path("alert_table"), run.path("alerts")

    def sink(batch: DataFrame, batch_id: int) -> None:
        batch.persist()
        try:
            _write_batch(batch, alerts_path, batch_id)  # computes and caches the batch's alerts
            table_rows = batch.select("camera_id", "event_time", F.col("confidence").alias("probability"))

            def topic() -> None:
                messages, target = records.to_alert_records(batch), run.extra.get("alert_topic")
                if target:
                    _publish(messages, target, topic_path, batch_id)
                elif not batch.isEmpty():
                    topic_log.publish(messages.coalesce(1), topic_path, f"batch-{batch_id}", "fight-events")

            def table() -> None:
                if jdbc:
                    table_rows.write.jdbc(jdbc["url"], jdbc.get("table", "fight_events"), mode="append",
                                          properties=jdbc.get("properties", {}))
                else:
                    _write_batch(table_rows, table_path, batch_id)

            # the two remaining sinks read the cached rows, so they run as concurrent Spark jobs
            with ThreadPoolExecutor(max_workers=2) as pool:
                for done in [pool.submit(topic), pool.submit(table)]:
                    done.result()
        finally:
            batch.unpersist()

    return sink


def quarantine_stream(spark: SparkSession, run: Run, lateness_ms: int = 5000, wait: bool = True) -> StreamingQuery:
    """Messages the detector cannot use before decoding, appended to ``<out>/quarantine``.

    Reasons: the validation reasons of :func:`fraywatch.operators.records.classify_frame_messages`
    and ``late`` (more than ``lateness_ms`` after capture).  No payload is decoded here; undecodable
    frames are reported by the detector itself, from its one decoding pass, under
    ``<out>/quarantine_undecodable``.  Runs as its own query with its own checkpoint.
    """
    msgs = records.classify_frame_messages(_frames_stream(spark, run))
    late_us = F.unix_micros("record_ts") - F.unix_micros("ts")
    reason = (F.when(F.col("reason").isNotNull(), F.col("reason"))
              .when(late_us > F.lit(lateness_ms * 1000), F.lit("late")))
    found = msgs.select(*records.MESSAGE_ID, "camera_id", "frame_id", reason.alias("reason"))

    def keep(batch: DataFrame, batch_id: int) -> None:
        _write_batch(batch.filter("reason IS NOT NULL").drop("topic"), run.path("quarantine"), batch_id)

    writer = found.writeStream.foreachBatch(_each_message_once(run, "quarantine", keep))
    query = _start(writer, run, "quarantine")
    return _finish(query, run) if wait else query


def detect_fights_stream(spark: SparkSession, run: Run, head: DenseHead, length: int = 16, lateness_ms: int = 5000,
                         threshold: float = 0.6, jdbc: dict | None = None, flush: bool = False,
                         features: str = "intensity") -> StreamingQuery:
    """The detector: frame stream → features → 16-frame sequences → head → Fight alerts → sinks.

    ``features`` is ``'intensity'`` (mean brightness, one value per frame) or ``'hog'`` (gray,
    resized to 64 × 64, 1,764-value gradient histogram); the head scores the mean of the sequence.  Its kernel is
    applied to each histogram before the window, which so keeps one number per class and not whole histograms.

    Each frame is decoded once.  Invalid and late messages are quarantined by
    :func:`quarantine_stream`, which runs beside the detector; undecodable frames pass through the
    window as frames without features and are written to ``<out>/quarantine_undecodable``.  Alerts
    go to ``<out>/alerts`` (full rows), the alert topic (key camera, JSON value; the
    ``run.extra['alert_topic']`` sink, for example Kafka, else the log ``<out>/alert_topic``, which the alert consumer can
    read) and the alert table (JDBC when ``jdbc`` is given, else ``<out>/alert_table``).  With ``run.extra['scores']``,
    every scored sequence goes to ``<out>/scores``.
    """
    msgs = records.classify_frame_messages(_frames_stream(spark, run))
    valid = records.on_time(msgs.filter(F.col("reason").isNull()), lateness_ms)
    if features == "hog":
        if head.n_features != hog.n_features():
            raise ValueError(f"head {head.name!r} takes {head.n_features} values, not a gradient histogram")
        valid = valid.withColumn("_hog", images.payload_hog(F.col("payload")).cast("array<double>"))
        feature, head = scoring.narrowed(F.col("_hog"), head)
    else:
        feature = F.array(images.payload_intensity(F.col("payload")))
    # undecodable frames keep a null feature vector: the window reports them instead of using them
    usable = F.col("_v").isNotNull() & F.forall("_v", lambda v: v.isNotNull())
    feats = (valid.select("camera_id", "frame_id", "ts", "record_ts", "partition", "offset", feature.alias("_v"))
             .select("camera_id", "frame_id", "ts", "record_ts", "partition", "offset", F.when(usable, F.col("_v")).alias("values")))
    control = seqstream.control_stream(spark, run.path("_control"))
    seqs = seqstream.stream_sequences(feats, control, length, lateness_ms, run.timer_ms)
    with_feat = seqs.select("kind", "camera_id", "frame_id", "event_time",
                            scoring.mean_vector(F.col("values_seq")).alias("features"))
    sink = _alert_sinks(run, jdbc)

    def score_and_publish(batch: DataFrame, batch_id: int) -> None:
        batch.persist()
        try:
            _write_batch(batch.filter(F.col("kind") == "undecodable").select(
                "camera_id", "frame_id", F.col("event_time").alias("ts"), F.lit("undecodable").alias("reason")),
                run.path("quarantine_undecodable"), batch_id)
            # scored per micro-batch, so a Python head runs as an ordinary batch stage
            windows = batch.filter(F.col("kind") == "sequence")
            scored = scoring.score_features(spark, windows, F.col("features"), head)
            if run.extra.get("scores"):
                _write_batch(scored.drop("kind", "features"), run.path("scores"), batch_id)
            alerts = records.filter_alerts(scored, "Fight", threshold).select(
                "camera_id", "frame_id", "event_time", "label", "confidence")
            sink(alerts, batch_id)
        finally:
            batch.unpersist()

    writer = with_feat.writeStream.foreachBatch(score_and_publish)
    # the quarantine decodes nothing, so it runs beside the detector as its own query
    side = quarantine_stream(spark, run, lateness_ms, wait=False) if run.extra.get("quarantine", True) else None
    query = _run_with_flush(spark, writer, run, "detector", run.path("_control"), flush)
    if side is not None:
        _finish(side, run)
    return query


# ----------------------------------------------------------------------------------------------
# Ingest


def ingest_frames_stream(spark: SparkSession, run: Run) -> StreamingQuery:
    """Land the frame topic; read it with :func:`landed_frames` and :func:`landed_rejects`.

    Each micro-batch writes its own lowest ``(partition, offset)`` copy of every frame to
    ``<out>/frames`` and what it found about every message, without images, to ``<out>/messages``.
    Copies of a frame in different batches are settled when the tables are read, so the order in
    which messages arrive never matters and a batch costs what its own input costs.  Both are
    written under ``batch_id=<n>``, so a batch that runs again replaces its own attempt.
    """
    def land(batch: DataFrame, batch_id: int) -> None:
        batch.persist()
        try:
            _write_batch(records.parse_frame_records(batch, landed=False), run.path("frames"), batch_id)
            _write_batch(records.classify_frame_messages(batch).drop("payload"), run.path("messages"), batch_id)
        finally:
            batch.unpersist()

    writer = _frames_stream(spark, run, "earliest").writeStream.foreachBatch(land)
    return _finish(_start(writer, run, "ingest"), run)


def landed_frames(spark: SparkSession, out: str) -> DataFrame:
    """One row per ``(camera_id, frame_id)`` landed by :func:`ingest_frames_stream`: the lowest ``(partition, offset)``.

    Frames that came in several batches are found and stored without their images.  They are few, as a batch lands a
    frame once, so Spark sees a small table, broadcasts it and leaves the images where they are.
    """
    landed = spark.read.parquet(f"{out.rstrip('/')}/frames")
    resent = (landed.groupBy(F.col("camera_id").alias("_camera"), F.col("frame_id").alias("_frame"))
              .agg(F.min(F.struct("partition", "offset", "batch_id")).alias("_kept"), F.count("*").alias("_copies"))
              .filter("_copies > 1"))
    same = F.col("camera_id").eqNullSafe(F.col("_camera")) & (F.col("frame_id") == F.col("_frame"))
    return (landed.join(stored(resent, "resent-frames"), same, "left").filter("_kept IS NULL OR batch_id = _kept.batch_id")
            .select("camera_id", "frame_id", "ts", "record_ts", "partition", "offset", "payload"))


def landed_rejects(spark: SparkSession, out: str) -> DataFrame:
    """Landed messages that are not in :func:`landed_frames`, as :func:`fraywatch.operators.records.frame_rejects`."""
    return records.message_rejects(spark.read.parquet(f"{out.rstrip('/')}/messages"))


# ----------------------------------------------------------------------------------------------
# Alert consumer


def handle_alerts_stream(spark: SparkSession, run: Run, frames: DataFrame) -> StreamingQuery:
    """The alert consumer: parse, dead-letter failures, cut clips from ``frames``, store documents.

    ``frames`` is the decodable-frames index (``camera_id, frame_id, ts``), a static table; when
    it is partitioned by ``ts_hour`` (capture hour), each batch reads only the hours its alerts'
    clips touch, so the cost of a batch follows its alerts, not the whole index.  Per batch: dead
    letters → ``<out>/dead_letters``; one document per parsed alert → ``<out>/highlights``; each
    clip's frame ids → ``<out>/clips`` keyed by ``clip_path``.  Dead letters count as processed: the
    checkpoint moves past them like any other message.
    """
    def consume(batch: DataFrame, batch_id: int) -> None:
        batch.persist()
        try:
            parsed = records.classify_alert_messages(batch)
            _publish(parsed.filter(F.col("reason").isNotNull()).select("partition", "offset", "value", "reason"),
                     run.extra.get("dead_letters"), run.path("dead_letters"), batch_id)
            ok = parsed.filter(F.col("reason").isNull()).select(
                "partition", "offset", "camera_id", "event_time_ms", "event_time", "label", "confidence")
            ok.persist()
            index = frames
            if "ts_hour" in frames.columns:
                span = F.sequence(F.date_trunc("hour", F.col("event_time") - F.expr("INTERVAL 2 SECONDS")),
                                  F.date_trunc("hour", F.col("event_time") + F.expr("INTERVAL 2 SECONDS")),
                                  F.expr("INTERVAL 1 HOUR"))
                hours = [r[0] for r in ok.filter(F.col("event_time").isNotNull())
                         .select(F.explode(span).alias("h")).distinct().collect()]
                index = frames.filter(F.col("ts_hour").isin(hours))
            clips = highlights.cut_clips(ok, index)
            plans = highlights.plan_highlights(ok)
            docs = highlights.highlight_docs(ok, clips, plans)
            _write_batch(docs, run.path("highlights"), batch_id)
            if run.extra.get("highlights"):
                _publish(docs, run.extra["highlights"], run.path("highlights"), batch_id)
            stored = (clips.filter(F.col("n_frames") > 0).join(plans.select("partition", "offset", "clip_path"),
                                                                ["partition", "offset"])
                      .select("clip_path", "partition", "offset", "camera_id", "frame_ids"))
            _write_batch(stored, run.path("clips"), batch_id)
            ok.unpersist()
        finally:
            batch.unpersist()

    writer = _alerts_stream(spark, run).writeStream.foreachBatch(_each_message_once(run, "alerts", consume))
    return _finish(_start(writer, run, "alerts"), run)


# ----------------------------------------------------------------------------------------------
# Monitor


def stream_counts_stream(spark: SparkSession, frames_run: Run, alerts_source: str, threshold: float = 0.6) -> StreamingQuery:
    """Running totals of decodable frame messages and of alerts at or above ``threshold``.

    Both topics are read as streams; a landing copy of a message counts once, however late it comes.  Images and texts
    are reduced to a flag before any shuffle.  Each trigger adds its own counts to the totals of the one before and
    writes them to ``<out>/counts``.
    """
    f = _frames_stream(spark, frames_run, "earliest").select(
        *records.MESSAGE_ID, images.is_image("value").cast("long").alias("f"), F.lit(0).cast("long").alias("a"))
    alert_run = Run(alerts_source, frames_run.out, frames_run.checkpoint, frames_run.kafka_options,
                    frames_run.max_files_per_trigger, frames_run.trigger, frames_run.available_now)
    parsed = records.classify_alert_messages(_alerts_stream(spark, alert_run))
    a = parsed.select(*records.MESSAGE_ID, F.lit(0).cast("long").alias("f"),
                      (F.col("reason").isNull() & (F.col("confidence") >= F.lit(threshold))).cast("long").alias("a"))
    out = frames_run.path("counts")

    def publish(batch: DataFrame, batch_id: int) -> None:
        counted = batch.select("f", "a")
        if batch_id:
            before = spark.read.parquet(f"{out}/batch_id={batch_id - 1}")
            counted = counted.unionByName(before.select(F.col("frames").alias("f"), F.col("alerts").alias("a")))
        _write_batch(counted.agg(F.coalesce(F.sum("f"), F.lit(0)).alias("frames"), F.coalesce(F.sum("a"), F.lit(0)).alias("alerts"),
                                 F.lit(batch_id).alias("batch")), out, batch_id)

    counted_run = alert_run if alert_run.may_repeat else frames_run  # either topic may be a landed one
    writer = f.unionByName(a).writeStream.foreachBatch(_each_message_once(counted_run, "counts", publish))
    return _finish(_start(writer, frames_run, "counts"), frames_run)


def latest_batch(spark: SparkSession, path: str) -> DataFrame:
    """Rows of the highest ``batch_id`` folder under ``path`` (the newest snapshot)."""
    t = spark.read.parquet(path)
    top = t.agg(F.max("batch_id").alias("batch_id"))
    return t.join(top, "batch_id").drop("batch_id")


def monitor_stream(spark: SparkSession, frames_run: Run, alerts_source: str, hold_ms: int = 5000,
                   threshold: float = 0.6, n_recent: int = 50) -> StreamingQuery:
    """Dashboard tables refreshed every trigger: newest alerts and per-camera status.

    One query reads both topics.  Each batch merges its newest ``n_recent`` alerts with the
    previous top list and its per-camera latest frame and alert with the previous status table;
    both tables are small (``n_recent`` rows; one row per camera), so a batch costs what its own
    input costs.  Snapshots are written under ``<out>/recent`` and ``<out>/status`` by batch id.  ``<out>/broken`` keeps the
    few damaged frames whose resends could still pass for a camera's latest frame.
    """
    topic_cols = [f.name for f in schemas.FRAME_TOPIC.fields]
    frames = _frames_stream(spark, frames_run).select(F.lit("frame").alias("kind"), *topic_cols)
    alert_run = Run(alerts_source, frames_run.out, frames_run.checkpoint, frames_run.kafka_options,
                    frames_run.max_files_per_trigger, frames_run.trigger, frames_run.available_now)
    alerts = _alerts_stream(spark, alert_run).select(
        F.lit("alert").alias("kind"), *[c for c in topic_cols if c != "headers"],
        F.lit(None).cast(schemas.FRAME_TOPIC["headers"].dataType).alias("headers"))
    both = frames.unionByName(alerts)
    recent_path, status_path, broken_path = (frames_run.path(p) for p in ("recent", "status", "broken"))

    def refresh(batch: DataFrame, batch_id: int) -> None:
        batch.persist()
        try:
            fr = batch.filter(F.col("kind") == "frame").select(*topic_cols)
            msgs = records.classify_frame_messages(fr).filter(F.col("reason").isNull())
            dec = images.probe_frames(msgs.select("camera_id", "frame_id", "partition", "offset", "ts", "payload")).select(
                "camera_id", "frame_id", "partition", "offset", "ts", "error")
            prev_broken = _previous(spark, broken_path, batch_id)
            if prev_broken is not None:
                dec = dec.unionByName(prev_broken.select(*dec.columns))
            # a frame counts by its first message, so a good resend doesn't replace a damaged one
            dec = dec.groupBy("camera_id", "frame_id").agg(
                F.min(F.struct("partition", "offset", "ts", "error")).alias("m")).select("camera_id", "frame_id", "m.*")
            dec = dec.persist()
            al = batch.filter(F.col("kind") == "alert").select(*[c for c in topic_cols if c != "headers"])
            parsed = records.parse_alert_records(al, keep_record_time=True)
            prev_recent = _previous(spark, recent_path, batch_id)
            prev_status = _previous(spark, status_path, batch_id)
            # newest alerts: this batch's top list merged with the previous one
            top = parsed.filter(F.col("confidence") >= F.lit(threshold)).select(
                "timestamp", "event_time", "partition", "offset", "camera_id", "confidence")
            if prev_recent is not None:
                top = top.unionByName(prev_recent.select(*top.columns))
            order = [F.col("timestamp").desc(), F.col("event_time").desc(), F.col("partition").desc(),
                     F.col("offset").desc()]
            merged = top.dropDuplicates(["partition", "offset"]).orderBy(*order).limit(n_recent)
            _write_batch(merged, recent_path, batch_id)
            # per-camera status: latest frame and latest alert, merged with the previous table
            last = dec.filter("error IS NULL").groupBy("camera_id").agg(F.max(F.struct("ts", "frame_id")).alias("last_frame"))
            hot = (parsed.filter(F.col("confidence") >= F.lit(threshold)).groupBy("camera_id")
                   .agg(F.max(F.struct("event_time", "confidence")).alias("last_alert")))
            cur = last.join(hot, "camera_id", "full")
            if prev_status is not None:
                cur = cur.unionByName(prev_status.select("camera_id", "last_frame", "last_alert"))
            status = cur.groupBy("camera_id").agg(F.max("last_frame").alias("last_frame"),
                                                  F.max("last_alert").alias("last_alert"))
            _write_batch(status, status_path, batch_id)
            # only a damaged frame newer than the latest good one could still be taken for the latest
            latest = spark.read.parquet(f"{status_path}/batch_id={batch_id}").select("camera_id", "last_frame")
            broken = dec.filter("error IS NOT NULL").join(latest, "camera_id", "left").filter(
                F.col("last_frame").isNull() | (F.struct("ts", "frame_id") > F.col("last_frame")))
            _write_batch(broken.drop("last_frame"), broken_path, batch_id)
            dec.unpersist()
        finally:
            batch.unpersist()

    writer = both.writeStream.foreachBatch(refresh)
    return _finish(_start(writer, frames_run, "monitor"), frames_run)


def _previous(spark: SparkSession, path: str, batch_id: int) -> DataFrame | None:
    """The snapshot written by the latest earlier batch, or None."""
    try:
        t = spark.read.parquet(path)
    except AnalysisException:  # no snapshot before the first batch
        return None
    earlier = t.filter(F.col("batch_id") < batch_id)
    top = earlier.agg(F.max("batch_id").alias("batch_id"))
    return earlier.join(top, "batch_id").drop("batch_id")


def status_view(status: DataFrame, hold_ms: int = 5000) -> DataFrame:
    """Camera status rows from a status snapshot, as :func:`fraywatch.operators.monitor.camera_status`."""
    s = status.filter(F.col("last_frame").isNotNull())
    fight = F.col("last_alert.event_time") >= F.col("last_frame.ts") - F.expr(f"INTERVAL {hold_ms} MILLISECONDS")
    return s.select("camera_id", F.col("last_frame.frame_id").alias("last_frame_id"),
                    F.col("last_frame.ts").alias("last_ts"), F.col("last_alert.event_time").alias("alert_time"),
                    F.when(fight, "FIGHT").otherwise("Normal").alias("status"),
                    F.when(fight, F.col("last_alert.confidence")).alias("confidence"))


def recent_view(recent: DataFrame) -> DataFrame:
    """Rows of a newest-alerts snapshot, numbered and formatted as the dashboard shows them."""
    order = [F.col("timestamp").desc(), F.col("event_time").desc(), F.col("partition").desc(), F.col("offset").desc()]
    return monitor.top_rank(recent, order).select(
        "rank", F.col("event_time").alias("Time"), F.col("camera_id").alias("Cam"),
        monitor.two_decimals("confidence").alias("Conf"))
