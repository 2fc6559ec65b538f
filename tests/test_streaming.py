import os
import tempfile

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from casefile.plans import evaluation_sql, prosecution, prosecution_sql
from casefile.sources import readers
from casefile.streaming import evaluation_stream, rollup_stream, upsert
from oracle import assert_matches


def _fresh():
    return tempfile.mkdtemp(prefix="run-", dir="/tmp")


def test_rollup_stream_equals_batch(spark, sf001):
    out = rollup_stream.application_rollup_stream(spark, sf001, _fresh())
    assert_matches(out, sf001, prosecution_sql.APPLICATION_TABLE_SQL)


def test_evaluation_stream_equals_batch(spark, odd):
    out = evaluation_stream.evaluation_stream(spark, odd, _fresh())
    sql = f"SELECT run_id, model, split, fold, n, accuracy, precision, recall, f1, roc_auc " \
          f"FROM ({evaluation_sql.EVALUATION_REPORT_SQL})"
    assert_matches(out, odd, sql)


def _deliveries(spark, data_dir, name, parts):
    """Split a table into ``parts`` delivery files by ingest order."""
    folder = _fresh()
    df = spark.read.parquet(f"{data_dir}/{name}.parquet")
    order = "ingest_ts" if "ingest_ts" in df.columns else "scored_at"
    # A small test table: one ordering window over it is fine.
    ranked = df.withColumn("_part", F.ntile(parts).over(Window.orderBy(order)))
    for p in range(1, parts + 1):
        ranked.where(F.col("_part") == p).drop("_part").coalesce(1).write.parquet(
            os.path.join(folder, f"part{p:02d}"))
    return folder


def test_rollup_stream_restart_and_batching(spark, sf0001):
    source = _deliveries(spark, sf0001, "office_actions", 4)
    staging = _fresh()
    base = _fresh()
    rejections = readers.load_rejections(spark, sf0001)
    citations = readers.load_citations(spark, sf0001)
    # First run sees two deliveries, one file per micro-batch; then stops.
    for p in ("part01", "part02"):
        os.rename(os.path.join(source, p), os.path.join(staging, p))
    letters = rollup_stream.letter_stream(spark, staging + "/*", 1)
    rollup_stream.run_rollup_stream(spark, letters, rejections, citations,
                                    f"{base}/table", f"{base}/checkpoint")
    for p in ("part03", "part04"):
        os.rename(os.path.join(source, p), os.path.join(staging, p))
    letters = rollup_stream.letter_stream(spark, staging + "/*", 1)
    out = rollup_stream.run_rollup_stream(spark, letters, rejections, citations,
                                          f"{base}/table", f"{base}/checkpoint")
    assert_matches(out, sf0001, prosecution_sql.APPLICATION_TABLE_SQL)


@pytest.mark.parametrize("chunk", [1, 5, 24])
def test_upsert_resumes_and_replays(spark, sf0001, chunk):
    base = _fresh()
    partial = upsert.application_table_upsert(spark, sf0001, base, stop_after=7,
                                              chunk_months=chunk)
    assert partial.count() > 0
    out = upsert.application_table_upsert(spark, sf0001, base, chunk_months=chunk)
    assert_matches(out, sf0001, prosecution_sql.APPLICATION_TABLE_SQL)
    letters = readers.load_actions(spark, sf0001).withColumn("_month", upsert.delivery_month())
    first = letters.agg(F.min("_month")).first()[0]
    from casefile.operators import history
    upsert.merge_batch(letters, first, history.rejection_rollup(readers.load_rejections(
        spark, sf0001)), history.citation_counts(readers.load_citations(spark, sf0001)),
        f"{base}/table")
    again = upsert.run_upsert(spark, readers.load_actions(spark, sf0001),
                              readers.load_rejections(spark, sf0001),
                              readers.load_citations(spark, sf0001), base)
    assert_matches(again, sf0001, prosecution_sql.APPLICATION_TABLE_SQL)


def test_chunked_merge_writes_the_single_month_rows(spark, sf0001):
    from casefile.operators import history
    letters = readers.load_actions(spark, sf0001).withColumn("_month", upsert.delivery_month())
    rollup = history.rejection_rollup(readers.load_rejections(spark, sf0001))
    counts = history.citation_counts(readers.load_citations(spark, sf0001))
    months = sorted(r[0] for r in letters.select("_month").distinct().collect())
    first, pick, last = months[10], months[14], months[20]
    chunked, single = _fresh(), _fresh()
    upsert.merge_months(letters, first, last, rollup, counts, chunked)
    upsert.merge_batch(letters, pick, rollup, counts, single)
    a = spark.read.parquet(chunked).where(F.col("batch") == pick).drop("batch", "written_at")
    b = spark.read.parquet(single).drop("batch", "written_at")
    assert a.count() == b.count() > 0
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_streams_continue_when_a_table_folder_gains_a_part_file(spark, sf0001):
    folder = _fresh()
    for name in ("rejections", "citations"):
        spark.read.parquet(f"{sf0001}/{name}.parquet").write.parquet(f"{folder}/{name}.parquet")
    for name, stream, batch in (
            ("office_actions", rollup_stream.application_rollup_stream,
             prosecution.application_table),
            ("predictions", evaluation_stream.evaluation_stream, None)):
        rows = spark.read.parquet(f"{sf0001}/{name}.parquet")
        early = F.pmod(F.xxhash64("app_id"), F.lit(3)) > 0
        path = f"{folder}/{name}.parquet"
        rows.filter(early).coalesce(1).write.parquet(path)
        first = stream(spark, folder)
        before = first.count()
        rows.filter(~F.coalesce(early, F.lit(False))).coalesce(1).write.mode("append").parquet(path)
        second = stream(spark, folder)
        roots = [{f.rsplit("/batch=", 1)[0] for f in t.inputFiles()} for t in (first, second)]
        assert roots[0] == roots[1]
        if batch:
            whole = batch(spark, folder)
            assert before < second.count() == whole.count()
            assert second.exceptAll(whole).isEmpty()
        else:
            assert second.agg(F.sum("n")).first()[0] == rows.filter("score is not null").count()


def test_late_deliveries_change_only_their_applications(spark, sf0001):
    folder, base = _fresh(), _fresh()
    for name in ("rejections", "citations"):
        spark.read.parquet(f"{sf0001}/{name}.parquet").write.parquet(f"{folder}/{name}.parquet")
    rows = spark.read.parquet(f"{sf0001}/office_actions.parquet")
    late = F.pmod(F.xxhash64("ifw_number"), F.lit(9)) == 0  # spread over all months
    path = f"{folder}/office_actions.parquet"
    rows.filter(~late).coalesce(1).write.parquet(path)
    upsert.application_table_upsert(spark, folder, base)
    log = spark.read.parquet(f"{base}/table")
    before = log.agg(F.max("written_at")).first()[0]
    rows.filter(late).coalesce(1).write.mode("append").parquet(path)
    found = upsert.application_table_upsert(spark, folder, base)
    assert_matches(found, sf0001, prosecution_sql.APPLICATION_TABLE_SQL)
    again = spark.read.parquet(f"{base}/table").filter(F.col("written_at") > before)
    assert {r[0] for r in again.select("app_id").distinct().collect()} == {
        r[0] for r in rows.filter(late & F.col("app_id").isNotNull()).select("app_id").distinct()
        .collect()}


def test_a_bad_date_without_an_application_stops_the_stream(spark, sf0001):
    folder = _fresh()
    for name in ("rejections", "citations"):
        spark.read.parquet(f"{sf0001}/{name}.parquet").write.parquet(f"{folder}/{name}.parquet")
    rows = spark.read.parquet(f"{sf0001}/office_actions.parquet")
    bad = rows.limit(1).withColumns({"app_id": F.lit(None).cast("string"), "mail_dt": F.lit("soon")})
    rows.union(bad).coalesce(1).write.parquet(f"{folder}/office_actions.parquet")
    for job in (rollup_stream.application_rollup_stream, upsert.application_table_upsert):
        with pytest.raises(Exception, match="not a date"):
            job(spark, folder, _fresh()).count()
