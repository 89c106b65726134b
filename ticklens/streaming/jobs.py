"""Live jobs on the price topic, as Structured Streaming queries.

Every ``start_*`` function takes a stream of Kafka-shaped records (see
:mod:`ticklens.streaming.sources`), output folders and a checkpoint folder,
and returns the started ``StreamingQuery`` objects.  Sinks are Parquet file
sinks (exactly-once through their commit log) or ``foreachBatch`` writers that
overwrite a folder named after the batch id, so a re-executed batch replaces
its own output.  Restarting on the same checkpoint folder resumes offsets,
watermark and state; a new folder starts fresh.

Event-time jobs use ``withWatermark`` on the accepted ticks' ``event_time``
(delay 1 minute by default): a tick is dropped from a window that ended at or
before the watermark of its micro-batch, and a window is appended once the
watermark passes its end.  The default trigger is one micro-batch per minute
(ten minutes for the volume leaderboard), as in classic live mode.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ticklens.functions import messages as M
from ticklens.functions.exact import exact, exact_mean_key, mean_double, to_double
from ticklens.functions.timeutil import MICROS_PER_MINUTE, bucket_end, utc_date
from ticklens.operators import records as R
from ticklens.operators import rankings
from ticklens.operators.windows import as_doubles, rollup_panes
from ticklens.session import read_like

MINUTE_TRIGGER = {"processingTime": "1 minute"}
TEN_MINUTE_TRIGGER = {"processingTime": "10 minutes"}


def _interval(mins: int) -> str:
    return f"{mins} minutes"


# Spark 3.4+ lets several stateful operators run in one query; a window
# aggregation then drops late rows by the previous batch's watermark and
# evicts by the current one.  Jobs with one stateful operator are started
# with the earlier rule, where one watermark per batch does both: a tick counts
# in a window only if the window ends after the watermark of its own batch.
SINGLE_OPERATOR_CONF = "spark.sql.streaming.statefulOperator.allowMultiple"


def _start(df: DataFrame, name: str, checkpoint: str, trigger: dict | None, mode: str = "append",
           path: str | None = None, partition_by: Iterable[str] = (), batch_writer=None,
           batch_watermark: bool = False) -> StreamingQuery:
    # ``name`` documents the sink; query names must be unique per session, so
    # none is set and several jobs can run side by side.
    writer = df.writeStream.outputMode(mode).option("checkpointLocation", checkpoint)
    writer = writer.trigger(**(trigger or MINUTE_TRIGGER))
    if batch_writer is not None:
        writer = writer.foreachBatch(batch_writer)
    else:
        if partition_by:
            writer = writer.partitionBy(*partition_by)
        writer = writer.format("parquet").option("path", path)
    if not batch_watermark:
        return writer.start()
    # A query copies the session configuration when it starts; the setting is
    # restored right after, so it applies to this query only.
    conf = df.sparkSession.conf
    previous = conf.get(SINGLE_OPERATOR_CONF, None)
    conf.set(SINGLE_OPERATOR_CONF, "false")
    try:
        return writer.start()
    finally:
        if previous is None:
            conf.unset(SINGLE_OPERATOR_CONF)
        else:
            conf.set(SINGLE_OPERATOR_CONF, previous)


def classified_stream(records: DataFrame, required=M.DEFAULT_REQUIRED, check_timestamp: bool = True) -> DataFrame:
    """Records with the raw ``message`` text, ``reason`` and decoded tick columns."""
    return M.classify(R.message_records(records), "message", required, check_timestamp)


def accepted_stream(records: DataFrame, required=M.DEFAULT_REQUIRED, check_timestamp: bool = True) -> DataFrame:
    out = classified_stream(records, required, check_timestamp)
    return out.where(F.col("reason").isNull()).select(*R.DECODED_COLUMNS)


def quarantine_rows(classified: DataFrame) -> DataFrame:
    """Rejected records: topic, partition, offset, arrival_time, reason, raw message, arrival_date."""
    rejected = classified.where(F.col("reason").isNotNull())
    return rejected.select(*R.RECORD_KEY, "arrival_time", "reason", "message",
                           utc_date(F.col("arrival_time")).alias("arrival_date"))


def start_quarantine(records: DataFrame, path: str, checkpoint: str, required=M.DEFAULT_REQUIRED,
                     check_timestamp: bool = True, trigger: dict | None = None) -> StreamingQuery:
    """Append rejected records with their reason to a quarantine folder (partitioned by arrival date)."""
    rows = quarantine_rows(classified_stream(records, required, check_timestamp))
    return _start(rows, "quarantine", checkpoint, trigger, path=path, partition_by=["arrival_date"])


def start_stream_ticks(records: DataFrame, path: str, checkpoint: str, trigger: dict | None = None) -> StreamingQuery:
    """Append each record's position, arrival time and message text."""
    return _start(R.message_records(records), "stream_ticks", checkpoint, trigger, path=path)


def start_validate(records: DataFrame, ticks_path: str, quarantine_path: str, checkpoint_root: str,
                   strict: bool = False, required=M.DEFAULT_REQUIRED,
                   trigger: dict | None = None) -> list[StreamingQuery]:
    """Accepted ticks to a tick table and rejected records to a quarantine folder.

    In strict mode the tick query fails at the first rejected record instead.
    Each output has its own checkpoint, so every record lands exactly once in
    exactly one of them.
    """
    classified = classified_stream(records, required)
    if strict:
        checked = classified.withColumn(
            "_ok", F.assert_true(F.col("reason").isNull(),
                                 F.concat(F.lit("rejected price record: "), F.col("reason"))))
        ticks = checked.where(F.col("_ok").isNull()).select(*R.DECODED_COLUMNS)
        return [_start(ticks, "validated_ticks", f"{checkpoint_root}/ticks", trigger, path=ticks_path)]
    ticks = classified.where(F.col("reason").isNull()).select(*R.DECODED_COLUMNS)
    return [
        _start(ticks, "validated_ticks", f"{checkpoint_root}/ticks", trigger, path=ticks_path),
        _start(quarantine_rows(classified), "quarantine", f"{checkpoint_root}/quarantine", trigger,
               path=quarantine_path, partition_by=["arrival_date"]),
    ]


def _append_new(batch: DataFrame, batch_id: int, path: str, date: str, key: list[str]) -> None:
    """Write the rows of a batch whose ``key`` no earlier batch has written.

    Rows with equal keys have the same ``date``, so only the dates of this
    batch are read.  A batch that runs again replaces its own folders.
    """
    spark = batch.sparkSession
    batch = batch.persist()
    try:
        dates = [row[0] for row in batch.select(date).distinct().collect()]
        hpath, fs = _fs(spark, path)
        new = batch.withColumn("batch_id", F.lit(batch_id))
        if fs.exists(hpath):
            seen = read_like(new, path).where(F.col(date).isin(dates) & (F.col("batch_id") < batch_id))
            new = new.join(seen.select(*key), key, "left_anti").select(new.columns)
        new.write.mode("overwrite").option(
            "partitionOverwriteMode", "dynamic").partitionBy(date, "batch_id").parquet(path)
    finally:
        batch.unpersist()


def start_archive(records: DataFrame, path: str, checkpoint: str, trigger: dict | None = None) -> StreamingQuery:
    """Land every raw record once in a Parquet archive partitioned by arrival date.

    Re-delivered copies of a record (same topic, partition, offset) carry its
    arrival time, so they are looked up among the archived records of that
    date.  No record is too late to be archived.
    """
    rows = records.select("key", "value", *R.RECORD_KEY, F.col("timestamp").alias("arrival_time"),
                       utc_date(F.col("timestamp")).alias("arrival_date"))

    def write(batch: DataFrame, batch_id: int) -> None:
        _append_new(batch.dropDuplicates(R.RECORD_KEY), batch_id, path, "arrival_date", R.RECORD_KEY)

    return _start(rows, "archive", checkpoint, trigger, batch_writer=write)


# ------------------------------------------------------------------ event-time window jobs

def _watermarked(records: DataFrame, required, delay_min: int) -> DataFrame:
    return accepted_stream(records, required).withWatermark("event_time", _interval(delay_min))


def moving_avg_close_stream(records: DataFrame, length_min: int = 10, slide_min: int = 5,
                            delay_min: int = 1) -> DataFrame:
    """Q1 as a streaming DataFrame: window_end, symbol, avg_close, n (append mode)."""
    return _mean_closes(_watermarked(records, M.PRICE_REQUIRED, delay_min), "event_time", length_min, slide_min)


def _mean_closes(acc: DataFrame, clock: str, length_min: int, slide_min: int) -> DataFrame:
    agg = acc.groupBy(F.window(clock, _interval(length_min), _interval(slide_min)), "symbol").agg(
        F.count(F.lit(1)).alias("n"), F.sum(exact(F.col("close"))).alias("x_close"))
    return agg.select(F.col("window.end").alias("window_end"), "symbol",
                      mean_double(F.col("x_close"), F.col("n")).alias("avg_close"), "n")


def start_moving_avg_close(records: DataFrame, path: str, quarantine_path: str, checkpoint_root: str,
                           length_min: int = 10, slide_min: int = 5, delay_min: int = 1,
                           trigger: dict | None = None) -> list[StreamingQuery]:
    """Live Q1: append each closed window's mean close per symbol; quarantine rejects."""
    out = moving_avg_close_stream(records, length_min, slide_min, delay_min)
    return [
        _start(out, "moving_avg_close", f"{checkpoint_root}/windows", trigger, path=path, batch_watermark=True),
        start_quarantine(records, quarantine_path, f"{checkpoint_root}/quarantine", M.PRICE_REQUIRED,
                         trigger=trigger),
    ]


def window_profit_stream(records: DataFrame, length_min: int = 10, slide_min: int = 5,
                         delay_min: int = 1) -> DataFrame:
    """Profit per closed window and symbol: window_end, symbol, profit and the exact ``_key``."""
    return _profits(_watermarked(records, M.PRICE_REQUIRED, delay_min), "event_time", length_min, slide_min)


def _profits(acc: DataFrame, clock: str, length_min: int, slide_min: int) -> DataFrame:
    totals = acc.groupBy(F.window(clock, _interval(length_min), _interval(slide_min)), "symbol").agg(
        F.count(F.lit(1)).alias("n"),
        F.sum(exact(F.col("close")) - exact(F.col("open"))).alias("x_diff"))
    return totals.select(F.col("window.end").alias("window_end"), "symbol",
                         mean_double(F.col("x_diff"), F.col("n")).alias("profit"),
                         exact_mean_key(F.col("x_diff"), F.col("n")).alias("_key"))


def best_profits(closed: DataFrame) -> DataFrame:
    """The most profitable symbol of each window in a batch of closed windows."""
    return rankings.best_per_group(closed, "window_end", ["profit", "_key"], ["profit"]).select("window_end", "symbol", "profit")


def start_top_profit(records: DataFrame, path: str, quarantine_path: str, checkpoint_root: str,
                     length_min: int = 10, slide_min: int = 5, delay_min: int = 1,
                     trigger: dict | None = None) -> list[StreamingQuery]:
    """Live Q2: append one row per closed window; quarantine rejects.

    The window aggregation emits each window once, complete, when it closes;
    each micro-batch then picks its windows' winners and overwrites the folder
    named after its batch id.
    """
    return [
        _start(window_profit_stream(records, length_min, slide_min, delay_min), "top_profit",
               f"{checkpoint_root}/windows", trigger, batch_writer=_winners_writer(path), batch_watermark=True),
        start_quarantine(records, quarantine_path, f"{checkpoint_root}/quarantine", M.PRICE_REQUIRED,
                         trigger=trigger),
    ]


def _winners_writer(path: str):
    def write(batch: DataFrame, batch_id: int) -> None:
        best_profits(batch).write.mode("overwrite").parquet(_batch_folder(path, batch_id))

    return write


def window_volume_stream(records: DataFrame, length_min: int = 10, delay_min: int = 1) -> DataFrame:
    """Closed tumbling windows' absolute volume per symbol: window_end, symbol, volume, n, x_volume."""
    acc = _watermarked(records, M.VOLUME_REQUIRED, delay_min)
    agg = acc.groupBy(F.window("event_time", _interval(length_min)), "symbol").agg(
        F.count(F.lit(1)).alias("n"), F.sum(F.abs(exact(F.col("volume")))).alias("x_volume"))
    return agg.select(F.col("window.end").alias("window_end"), "symbol",
                      to_double(F.col("x_volume")).alias("volume"), "n", "x_volume")


def start_window_volume_history(records: DataFrame, path: str, quarantine_path: str, checkpoint_root: str,
                                length_min: int = 10, delay_min: int = 1,
                                trigger: dict | None = None) -> list[StreamingQuery]:
    """Append each closed window's absolute volume per symbol to a Parquet history."""
    out = window_volume_stream(records, length_min, delay_min).drop("x_volume")
    return [
        _start(out, "window_volume_history", f"{checkpoint_root}/windows", trigger, path=path,
               batch_watermark=True),
        start_quarantine(records, quarantine_path, f"{checkpoint_root}/quarantine", M.VOLUME_REQUIRED,
                         trigger=trigger),
    ]


def _batch_folder(path: str, batch_id: int) -> str:
    return f"{path.rstrip('/')}/batch_id={batch_id}"


def start_window_top_volume(records: DataFrame, path: str, checkpoint: str, k: int = 4, length_min: int = 10,
                            delay_min: int = 1, trigger: dict | None = None) -> StreamingQuery:
    """Append the k largest absolute volumes of each window as it closes.

    Each micro-batch holds only windows that just closed (append mode), so the
    ranking runs on complete windows; the batch's rows overwrite the folder
    named after its batch id.
    """
    def write(batch: DataFrame, batch_id: int) -> None:
        ranked = rankings.rank_within(batch, "window_end", "x_volume", k)
        ranked.select("window_end", "rank", "symbol", "volume").write.mode("overwrite").parquet(
            _batch_folder(path, batch_id))

    return _start(window_volume_stream(records, length_min, delay_min), "window_top_volume", checkpoint,
                  trigger, batch_writer=write, batch_watermark=True)


def start_pane_rollup(records: DataFrame, path: str, checkpoint: str, length_min: int = 10, slide_min: int = 5,
                      delay_min: int = 1, trigger: dict | None = None) -> StreamingQuery:
    """Append closed sliding-window totals assembled from one-minute panes to ``path/windows``.

    A tick counts if its pane ends after the watermark of its own batch.  Two
    chained window aggregations would use the watermark of the batch before, so
    each batch keeps the panes of open windows in a snapshot next to the output
    (``_panes``, with the largest event time seen) and rolls up the windows that
    its ticks close.  The snapshot holds at most one window length of panes.
    """
    windows_path, panes_path = f"{path.rstrip('/')}/windows", f"{path.rstrip('/')}/_panes"
    ticks = accepted_stream(records, M.PRICE_REQUIRED).select(
        "symbol", "event_time", exact(F.col("open")).alias("x_open"), exact(F.col("close")).alias("x_close"))
    delay, span = delay_min * MICROS_PER_MINUTE, length_min * MICROS_PER_MINUTE
    sums = [F.sum(c).cast(t).alias(c) for c, t in (("n", "long"), ("x_open", "decimal(38,8)"), ("x_close", "decimal(38,8)"))]

    def write(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        before = _latest_before(batch.sparkSession, panes_path, batch_id)
        seen = before.agg(F.max("max_event")).first()[0] if before is not None else None
        end = bucket_end(F.col("event_time"), MICROS_PER_MINUTE)
        counted = batch if seen is None else batch.where(F.unix_micros(end) > seen - delay)
        panes = counted.select(end.alias("pane_end"), "symbol", F.lit(1).alias("n"), "x_open", "x_close")
        if before is not None:
            panes = panes.unionByName(before.drop("max_event").where("symbol is not null"))
        panes = panes.groupBy("pane_end", "symbol").agg(*sums).persist()
        try:
            newest = max((t for t in (seen, batch.agg(F.max(F.unix_micros("event_time"))).first()[0]) if t is not None), default=None)
            if newest is None:
                return
            closes = F.unix_micros("window_end")
            totals = rollup_panes(panes, length_min, slide_min).where(closes <= newest - delay)
            if seen is not None:
                totals = totals.where(closes > seen - delay)
            as_doubles(totals, {"x_open": "sum_open", "x_close": "sum_close"}).select(
                "window_end", "symbol", F.col("n").cast("long").alias("n"), "sum_open", "sum_close").write.mode("overwrite").parquet(
                _batch_folder(windows_path, batch_id))
            # a row without symbol carries the clock when no pane is left
            clock = batch.sparkSession.range(1).select(F.lit(newest).cast("long").alias("max_event"))
            open_ = panes.where(F.unix_micros("pane_end") > newest - delay - span)
            clock.unionByName(open_, allowMissingColumns=True).write.mode("overwrite").parquet(_batch_folder(panes_path, batch_id))
        finally:
            panes.unpersist()
            batch.unpersist()

    return _start(ticks, "pane_rollup", checkpoint, trigger, batch_writer=write)


# ------------------------------------------------------------------ leaderboards and foreachBatch jobs

def top_volume_totals(records: DataFrame) -> DataFrame:
    """Running absolute volume per symbol since the query first started (no watermark)."""
    acc = accepted_stream(records, M.VOLUME_REQUIRED, check_timestamp=False)
    return acc.groupBy("symbol").agg(F.sum(F.abs(exact(F.col("volume")))).alias("x_volume"))


def leaderboard(totals: DataFrame, k: int) -> DataFrame:
    """rank, symbol, cum_volume for the k largest totals (ties to the smaller symbol).

    ``totals`` has one row per symbol, so ordering it in one partition is cheap.
    """
    top = totals.orderBy(F.col("x_volume").desc(), F.col("symbol").asc()).limit(k)
    w = Window.orderBy(F.col("x_volume").desc(), F.col("symbol").asc())
    return top.select(F.row_number().over(w).alias("rank"), "symbol",
                      to_double(F.col("x_volume")).alias("cum_volume"))


def replace_folders(rows: DataFrame, path: str, *folders: str) -> None:
    """Write ``rows`` to the folders of their own values, in place of what these hold."""
    rows.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(*folders).parquet(path)


def start_running_volume(records: DataFrame, quarantine_path: str, checkpoint_root: str, publish: Callable[[DataFrame], None],
                         trigger: dict | None = None) -> StreamingQuery:
    """Hand ``publish`` the absolute volume per symbol since the query first started, after every trigger.

    Each message is parsed once for the totals and the quarantine.  The totals
    are saved per batch in the checkpoint folder, so a restart resumes them and
    a batch that runs again adds to those of the batch before it.
    """
    rejected = F.col("reason").isNotNull()
    rows = classified_stream(records, M.VOLUME_REQUIRED, check_timestamp=False).select(
        *R.RECORD_KEY, "arrival_time", "reason", F.when(rejected, F.col("message")).alias("message"), "symbol", "volume")
    saved = f"{checkpoint_root}/running_totals"

    def write(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        try:
            replace_folders(quarantine_rows(batch).withColumn("batch_id", F.lit(batch_id)), quarantine_path, "arrival_date", "batch_id")
            parts = batch.where(~rejected).select("symbol", F.abs(exact(F.col("volume"))).cast("decimal(38,8)").alias("x_volume"))
            before = _latest_folder_before(batch.sparkSession, saved, batch_id)
            if before is not None:
                parts = parts.unionByName(read_like(parts, before))
            totals = parts.groupBy("symbol").agg(F.sum("x_volume").cast("decimal(38,8)").alias("x_volume"))
            totals.write.mode("overwrite").parquet(_batch_folder(saved, batch_id))
            publish(read_like(totals, _batch_folder(saved, batch_id)))
        finally:
            batch.unpersist()

    return _start(rows, "running_volume", f"{checkpoint_root}/volumes", trigger or TEN_MINUTE_TRIGGER, batch_writer=write)


def start_top_volume(records: DataFrame, board_path: str, quarantine_path: str, checkpoint_root: str, k: int = 4,
                     trigger: dict | None = None) -> list[StreamingQuery]:
    """Live Q3: every trigger replaces the leaderboard folder with the current top k; a restart resumes the totals."""
    def publish(totals: DataFrame) -> None:
        leaderboard(totals, k).write.mode("overwrite").parquet(board_path)

    return [start_running_volume(records, quarantine_path, checkpoint_root, publish, trigger)]


def start_latest_prices(records: DataFrame, board_path: str, quarantine_path: str, checkpoint_root: str,
                        trigger: dict | None = None) -> list[StreamingQuery]:
    """Live price board: every trigger replaces the folder with the newest tick of each symbol.

    Newest is by event time, then stream order, so late and repeated messages
    never take a symbol back.  The state has one tick per symbol.
    """
    values = ["event_time", "arrival_time", "partition", "offset", "open", "high", "low", "close", "volume"]
    newest = accepted_stream(records).groupBy("symbol").agg(F.max(F.struct(*values)).alias("tick"))

    def write(batch: DataFrame, batch_id: int) -> None:
        batch.select("symbol", "tick.*").drop("partition", "offset").write.mode("overwrite").parquet(board_path)

    return [
        _start(newest, "latest_prices", f"{checkpoint_root}/ticks", trigger, mode="complete", batch_writer=write),
        start_quarantine(records, quarantine_path, f"{checkpoint_root}/quarantine", trigger=trigger),
    ]


def _fs(spark, path: str):
    hpath = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hpath, hpath.getFileSystem(spark._jsc.hadoopConfiguration())


def _latest_folder_before(spark, path: str, batch_id: int) -> str | None:
    """The ``batch_id=N`` folder under ``path`` with the largest N below ``batch_id``.

    That is nearly always the folder of the batch before; the directory is
    listed only if that batch wrote none.
    """
    hpath, fs = _fs(spark, _batch_folder(path, batch_id - 1))
    if fs.exists(hpath):
        return _batch_folder(path, batch_id - 1)
    hpath, fs = _fs(spark, path)
    if not fs.exists(hpath):
        return None
    best = None
    for status in fs.listStatus(hpath):
        name = status.getPath().getName()
        if status.isDirectory() and name.startswith("batch_id="):
            n = int(name.split("=", 1)[1])
            if n < batch_id and (best is None or n > best):
                best = n
    return None if best is None else _batch_folder(path, best)


def _latest_before(spark, path: str, batch_id: int) -> DataFrame | None:
    folder = _latest_folder_before(spark, path, batch_id)
    return None if folder is None else spark.read.parquet(folder)


def start_dedup_ticks(records: DataFrame, path: str, checkpoint: str,
                      trigger: dict | None = None) -> StreamingQuery:
    """Append each accepted tick once, dropping later copies of the same message bytes.

    Within a micro-batch the first copy in arrival order is kept; copies of
    messages already in the table are dropped by their SHA-256 digest, however
    late they come.  Equal messages have the same event time, so the table is
    partitioned by event date and only the dates of the batch are read.
    """
    digest = F.unhex(F.sha2(F.col("value"), 256)).alias("digest")
    ticks = R.decoded(records, keep=[digest], unique=False)

    def write(batch: DataFrame, batch_id: int) -> None:
        first = R.first_in_arrival_order(batch, "digest", [*R.DECODED_COLUMNS, "digest"])
        rows = first.select(*R.DECODED_COLUMNS, "digest", utc_date(F.col("event_time")).alias("event_date"))
        _append_new(rows, batch_id, path, "event_date", ["digest"])

    return _start(ticks, "dedup_ticks", checkpoint, trigger, batch_writer=write)


def start_late_ticks(records: DataFrame, path: str, checkpoint: str, length_min: int = 10, slide_min: int = 5,
                     delay_min: int = 1, trigger: dict | None = None) -> StreamingQuery:
    """Side output of accepted ticks the live moving average leaves out of a window.

    Next to the output (``_marks``) every batch writes the largest accepted
    event time seen so far; a batch's watermark is the previous batch's value
    minus the delay, exactly as the moving-average query computes it.  Only
    the latest earlier entry is read.
    """
    slide_us, ratio = slide_min * MICROS_PER_MINUTE, length_min // slide_min
    acc = accepted_stream(records, M.PRICE_REQUIRED).select(
        *R.RECORD_KEY, "symbol", "event_time", "arrival_time")
    marks_path = f"{path.rstrip('/')}/_marks"
    late_path = f"{path.rstrip('/')}/late"

    def write(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        batch = batch.persist()
        try:
            prior = _latest_before(spark, marks_path, batch_id)
            if prior is None:
                prior = spark.range(1).select(F.lit(None).cast("long").alias("max_event"))
            mark = prior.select((F.col("max_event") - F.lit(delay_min * MICROS_PER_MINUTE)).alias("_wm"))
            t = F.unix_micros("event_time")
            first_end = t - F.pmod(t, F.lit(slide_us)) + F.lit(slide_us)
            closed = F.floor((F.col("_wm") - first_end) / F.lit(slide_us)) + 1
            dropped = F.when(F.col("_wm").isNull(), 0).otherwise(F.least(F.greatest(closed, F.lit(0)), F.lit(ratio)))
            late = batch.crossJoin(F.broadcast(mark)).select(
                *R.RECORD_KEY, "symbol", "event_time", "arrival_time",
                F.timestamp_micros("_wm").alias("watermark"), dropped.cast("int").alias("dropped"))
            late.where(F.col("dropped") > 0).write.mode("overwrite").parquet(_batch_folder(late_path, batch_id))
            own = batch.agg(F.max(F.unix_micros("event_time")).alias("m"))
            running = own.crossJoin(prior).select(F.greatest("m", "max_event").alias("max_event"))
            running.write.mode("overwrite").parquet(_batch_folder(marks_path, batch_id))
        finally:
            batch.unpersist()

    return _start(acc, "late_ticks", checkpoint, trigger, batch_writer=write)


def replay_lines_stream(lines: DataFrame, required=M.PRICE_REQUIRED) -> DataFrame:
    """Landing-folder lines classified and decoded; blank lines skipped."""
    text = F.regexp_replace(F.col("line"), "\r$", "")
    kept = lines.select("file_name", "landed_at", text.alias("message")).where(~F.col("message").rlike(r"^\s*$"))
    return M.classify(kept, "message", required)


def start_replay_moving_avg_close(lines: DataFrame, path: str, quarantine_path: str, checkpoint_root: str,
                                  length_min: int = 10, slide_min: int = 5, delay_min: int = 1,
                                  trigger: dict | None = None) -> list[StreamingQuery]:
    """Watch a landing folder of JSON-lines files; append closed Q1 windows, quarantine bad lines."""
    classified = replay_lines_stream(lines)
    acc = classified.where(F.col("reason").isNull()).withWatermark("event_time", _interval(delay_min))
    agg = acc.groupBy(F.window("event_time", _interval(length_min), _interval(slide_min)), "symbol").agg(
        F.count(F.lit(1)).alias("n"), F.sum(exact(F.col("close"))).alias("x_close"))
    out = agg.select(F.col("window.end").alias("window_end"), "symbol",
                     mean_double(F.col("x_close"), F.col("n")).alias("avg_close"), "n")
    rejected = classified.where(F.col("reason").isNotNull()).select("file_name", "landed_at", "reason", "message")
    return [
        _start(out, "replay_moving_avg_close", f"{checkpoint_root}/windows", trigger, path=path,
               batch_watermark=True),
        _start(rejected, "replay_quarantine", f"{checkpoint_root}/quarantine", trigger, path=quarantine_path),
    ]


# ------------------------------------------------------------------ console reports

def start_moving_avg_report(records: DataFrame, checkpoint: str, length_min: int = 10, slide_min: int = 5,
                            delay_min: int = 1, trigger: dict | None = None, out=print) -> StreamingQuery:
    """Print each closed window's ``(symbol,mean)`` lines under a time header, as they close."""
    from ticklens.operators.reports import moving_avg_blocks, moving_avg_lines

    def write(batch: DataFrame, batch_id: int) -> None:
        blocks = moving_avg_blocks(moving_avg_lines(batch)).orderBy("window_end")
        for row in blocks.toLocalIterator():
            out(row.block)

    return _start(moving_avg_close_stream(records, length_min, slide_min, delay_min), "moving_avg_report",
                  checkpoint, trigger, batch_writer=write, batch_watermark=True)


def start_top_profit_report(records: DataFrame, checkpoint: str, length_min: int = 10, slide_min: int = 5,
                            delay_min: int = 1, trigger: dict | None = None, out=print) -> StreamingQuery:
    """Print ``Top Cryptocurrency to buy:`` and the winner of each window as it closes."""
    from ticklens.operators.reports import top_profit_report

    def write(batch: DataFrame, batch_id: int) -> None:
        for row in top_profit_report(best_profits(batch)).orderBy("window_end").toLocalIterator():
            out(row.report)

    return _start(window_profit_stream(records, length_min, slide_min, delay_min), "top_profit_report",
                  checkpoint, trigger, batch_writer=write, batch_watermark=True)


def start_top_volume_report(records: DataFrame, checkpoint: str, k: int = 4, trigger: dict | None = None,
                            out=print) -> StreamingQuery:
    """Print the ``symbol --> volume`` leaderboard between rules after every trigger."""
    from ticklens.operators.reports import RULE, VOLUME_HEADING
    from ticklens.functions.text import java_double

    def write(batch: DataFrame, batch_id: int) -> None:
        board = leaderboard(batch, k).select(
            "rank", F.concat(F.col("symbol"), F.lit(" --> "), java_double(F.col("cum_volume"))).alias("line"))
        lines = [r.line for r in board.orderBy("rank").toLocalIterator()]
        out("\n".join([RULE, VOLUME_HEADING, *lines, RULE]))

    return _start(top_volume_totals(records), "top_volume_report", checkpoint, trigger or TEN_MINUTE_TRIGGER,
                  mode="complete", batch_writer=write)


# ------------------------------------------------------------------ arrival-clock leaderboard

STATE_SCHEMA = "kind string, window_end timestamp, symbol string, x_volume decimal(38,8), seen bigint"


def start_arrival_top_volume(records: DataFrame, path: str, checkpoint: str, k: int = 4, length_min: int = 10,
                             trigger: dict | None = None, publish=None) -> StreamingQuery:
    """Classic live Q3: running absolute volume per symbol, top k at each passed arrival interval.

    Records reach the job in arrival order.  Each micro-batch adds its ticks
    to the pending per-interval sums; every interval whose end the arrival
    clock has passed is then closed: running totals (which never expire) are
    carried through it, idle symbols and empty intervals included, and its
    top k are appended.  The state (totals, pending sums, clock) is a small
    snapshot written per batch id next to the output, so a re-executed batch
    rewrites the same folders and a restart resumes from the last snapshot.
    ``publish`` gets the rows written by each batch.
    """
    step = length_min * MICROS_PER_MINUTE
    board_path = f"{path.rstrip('/')}/board"
    state_path = f"{path.rstrip('/')}/_state"
    ticks = accepted_stream(records, M.VOLUME_REQUIRED, check_timestamp=False).select(
        "symbol", "arrival_time", F.abs(exact(F.col("volume"))).alias("v"))

    def write(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        state = _latest_before(spark, state_path, batch_id)
        if state is None:
            state = spark.createDataFrame([], STATE_SCHEMA)
        state, sums = state.persist(), None
        try:
            t = F.unix_micros("arrival_time")
            # kept, because every output below would parse the messages of the batch again
            sums = batch.groupBy(F.timestamp_micros(t - F.pmod(t, F.lit(step)) + F.lit(step)).alias("window_end"),
                                 "symbol").agg(F.sum("v").cast("decimal(38,8)").alias("x_volume"), F.max(t).alias("seen")).persist()
            per = sums.drop("seen")
            # The arrival clock: largest arrival seen, as a scalar (one row).
            clock = sums.agg(F.max("seen").alias("s")).union(
                state.where("kind = 'clock'").select(F.col("seen").alias("s"))).agg(F.max("s").alias("s")).first().s
            emitted = state.where("kind = 'clock'").select("window_end").first()
            last_emitted = emitted.window_end if emitted else None
            pending = per.unionByName(state.where("kind = 'pending'").select("window_end", "symbol", "x_volume"))
            pending = pending.groupBy("window_end", "symbol").agg(F.sum("x_volume").alias("x_volume"))
            if clock is None:
                return
            bound = clock - clock % step
            seeds = state.where("kind = 'total'").select("window_end", "symbol", "x_volume")
            if last_emitted is not None:
                # ticks of an interval already reported count from the next report on
                late = pending.where(F.col("window_end") <= F.lit(last_emitted))
                seeds = seeds.unionByName(late).groupBy("symbol").agg(F.sum("x_volume").alias("x_volume")).select(
                    F.lit(last_emitted).alias("window_end"), "symbol", "x_volume")
                pending = pending.where(F.col("window_end") > F.lit(last_emitted))
            closed = pending.where(F.unix_micros("window_end") <= F.lit(bound))
            run = rankings.running_totals(closed.unionByName(seeds), "x_volume", step,
                                          until=F.timestamp_micros(F.lit(bound)))
            if last_emitted is not None:
                run = run.where(F.col("window_end") > F.lit(last_emitted))
            run = run.persist()
            ranked = rankings.rank_within(run, "window_end", "cum_x_volume", k)
            board = ranked.select("window_end", "rank", "symbol",
                                  to_double(F.col("cum_x_volume")).alias("cum_volume"))
            board.write.mode("overwrite").parquet(_batch_folder(board_path, batch_id))
            if publish is not None:
                publish(read_like(board, _batch_folder(board_path, batch_id)))
            at_bound = run.where(F.unix_micros("window_end") == F.lit(bound)).select("symbol", "cum_x_volume")
            carried = seeds.join(at_bound.select("symbol"), "symbol", "left_anti").select(
                "symbol", F.col("x_volume").alias("cum_x_volume"))
            totals = at_bound.unionByName(carried).select(
                F.lit("total").alias("kind"), F.timestamp_micros(F.lit(bound)).alias("window_end"), "symbol",
                F.col("cum_x_volume").cast("decimal(38,8)").alias("x_volume"), F.lit(None).cast("bigint").alias("seen"))
            still = pending.where(F.unix_micros("window_end") > F.lit(bound)).select(
                F.lit("pending").alias("kind"), "window_end", "symbol", "x_volume", F.lit(None).cast("bigint").alias("seen"))
            marker = spark.range(1).select(F.lit("clock").alias("kind"), F.timestamp_micros(F.lit(bound)).alias("window_end"),
                                           F.lit(None).cast("string").alias("symbol"),
                                           F.lit(None).cast("decimal(38,8)").alias("x_volume"),
                                           F.lit(clock).cast("bigint").alias("seen"))
            totals.unionByName(still).unionByName(marker).write.mode("overwrite").parquet(
                _batch_folder(state_path, batch_id))
            run.unpersist()
        finally:
            if sums is not None:
                sums.unpersist()
            state.unpersist()

    return _start(ticks, "arrival_top_volume", checkpoint, trigger or MINUTE_TRIGGER, batch_writer=write)
