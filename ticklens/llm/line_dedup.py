"""Delete runs of lines that an earlier place of the corpus has already.

A run is the shortest stretch from a line on that has ``MIN_CHARS`` characters
or ``MAX_RUN`` lines: one long line, or a few short ones.  Winnowing keeps of
every run only the line with the smallest hash.  Equal runs keep the same line,
so these fingerprints show every repeat, and lines with a unique fingerprint are
never looked at again.  From a shared fingerprint the match is extended both
ways to the runs that chose it, and all but the first place of a run are deleted.
Longer repeats are chains of such runs.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ticklens.llm.tables import written

MAX_RUN = 3
MIN_CHARS = 40


def _run(lines: str, start: Column) -> Column:
    """``n``, ``at`` and ``run``: size, fingerprint's place and hash of the run from a place on; n is null if the lines end before."""
    def line(k: int) -> Column:
        return F.get(lines, start + k)

    n = F.lit(None).cast("int")
    for size in range(MAX_RUN, 0, -1):
        enough = F.lit(True) if size == MAX_RUN else sum((line(k).chars for k in range(1, size)), line(0).chars) >= MIN_CHARS
        n = F.when(line(size - 1).isNotNull() & enough, size).otherwise(n)
    own = [F.when(n > k, F.struct(line(k).hash.alias("hash"), (start + k).alias("at"))) for k in range(MAX_RUN)]
    return F.struct(n.alias("n"), F.array_min(F.array(*own)).at.alias("at"),
                    F.xxhash64(*[F.when(n > k, line(k).hash) for k in range(MAX_RUN)]).alias("run"))


def fingerprints(docs: DataFrame) -> DataFrame:
    """The winnowed lines: ``doc_id, at, fingerprint``, and ``around``, the hashed lines next to each from place ``around_from`` on."""
    hashed = F.transform(F.split("text", "\n", -1), lambda line: F.struct(
        F.xxhash64(line).alias("hash"), F.least(F.length(line), F.lit(MIN_CHARS)).alias("chars")))
    # behind a generator of one row the lines are a column of their own, so texts are split once and not for every line
    lines = docs.where("doc_id is not null and text is not null").select("doc_id", F.inline(F.array(F.struct(hashed.alias("lines")))))
    runs = F.transform(F.sequence(F.lit(0), F.size("lines") - 1), lambda i: _run("lines", i).at)

    def found(at: Column) -> Column:
        start = F.greatest(at - (MAX_RUN - 1), F.lit(0))
        return F.struct(at.alias("at"), F.get("lines", at).hash.alias("fingerprint"), start.alias("around_from"),
                        F.slice("lines", start + 1, F.lit(2 * MAX_RUN - 1)).alias("around"))

    # only what is found leaves the document, so no row carries all of its lines
    return lines.select("doc_id", F.inline(F.transform(F.array_compact(F.array_distinct(runs)), found)))


def repeated_runs(docs: DataFrame) -> DataFrame:
    """``doc_id, start, n`` of every run of ``n`` lines that stands earlier too.

    Earlier means in a document with a smaller doc_id, or further up in the
    same one without overlap.  Lines are compared by 64-bit hashes.
    """
    chosen = written(fingerprints(docs), "line-fingerprints")
    shared = chosen.groupBy("fingerprint").agg(F.count(F.lit(1)).alias("places")).where("places > 1").select("fingerprint")
    place = F.col("at") - F.col("around_from")
    extended = F.transform(F.sequence(F.greatest(place - (MAX_RUN - 1), F.lit(0)), place), lambda i: F.struct(i.alias("from"), _run("around", i).alias("own")))
    runs = chosen.join(shared, "fingerprint", "left_semi").select(
        "doc_id", "around_from", F.inline(F.filter(extended, lambda r: r.own.at == place))).select(
        "doc_id", (F.col("around_from") + F.col("from")).alias("start"), "own.n", "own.run")
    runs = written(runs, "line-runs")
    first = runs.groupBy("run").agg(F.min(F.struct("doc_id", "start")).alias("first"), F.count(F.lit(1)).alias("places")).where("places > 1")
    later = (F.col("doc_id") > F.col("first.doc_id")) | (F.col("start") >= F.col("first.start") + F.col("n"))
    return runs.join(first, "run").where(later).select("doc_id", "start", "n").distinct()


def _stretches(runs: DataFrame) -> DataFrame:
    """Per document ``gone``: its overlapping and adjacent runs as stretches ``start, end``, in order."""
    order = Window.partitionBy("doc_id").orderBy("start", "end")
    runs = runs.select("doc_id", "start", (F.col("start") + F.col("n")).alias("end"))
    before = F.max("end").over(order.rowsBetween(Window.unboundedPreceding, -1))
    marked = runs.withColumn("new", F.when(F.col("start") <= before, 0).otherwise(1))
    parts = marked.withColumn("part", F.sum("new").over(order.rowsBetween(Window.unboundedPreceding, 0))).groupBy("doc_id", "part").agg(
        F.min("start").alias("start"), F.max("end").alias("end"))
    return parts.groupBy("doc_id").agg(F.array_sort(F.collect_list(F.struct("start", "end"))).alias("gone"))


def drop_repeated_lines(docs: DataFrame) -> DataFrame:
    """Per document ``doc_id, n_lines, n_removed, text`` without later copies of repeated runs.

    Lines end at a line feed.  Repeats are judged on the input, not on what is
    left.  Null texts stay null with no lines; documents without id are left as
    they are; rows that repeat a doc_id are judged alike.
    """
    lines = docs.select("doc_id", F.split("text", "\n", -1).alias("lines"))
    out = lines.join(_stretches(repeated_runs(docs)), "doc_id", "left")
    n_lines = F.coalesce(F.size("lines"), F.lit(0))
    # what is left lies between the stretches that go
    kept = F.zip_with(F.concat(F.array(F.lit(0)), F.col("gone.end")), F.concat(F.col("gone.start"), F.array(n_lines)),
                      lambda start, end: F.slice("lines", start + 1, end - start))
    n_removed = F.aggregate("gone", F.lit(0), lambda n, part: n + part.end - part.start)
    return out.select("doc_id", F.greatest(n_lines, F.lit(0)).cast("long").alias("n_lines"),
                      F.coalesce(n_removed, F.lit(0)).cast("long").alias("n_removed"),
                      F.array_join(F.when(F.col("gone").isNull(), F.col("lines")).otherwise(F.flatten(kept)), "\n").alias("text"))


def deduplicated_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Every document without the runs of lines that an earlier place has."""
    return drop_repeated_lines(spark.read.parquet(f"{folder}/documents.parquet"))
