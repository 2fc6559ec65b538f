"""Edge cases on rows made up for the tests."""

import pytest
from pyspark.sql import functions as F

from casefile.functions.columns import is_bad_date
from casefile.operators import history, metrics, models
from casefile.sources import readers


def test_a_date_followed_by_a_newline_is_not_a_date(spark):
    rows = spark.createDataFrame([("2020-01-01\n",), ("2020-01-01",), (None,)], "d string")
    assert [r[0] for r in rows.select(is_bad_date(F.col("d"))).collect()] == [True, False, False]


def test_a_bad_date_without_an_application_fails_the_table(spark, sf0001):
    raw = readers.read_table(spark, sf0001, "office_actions")
    bad = raw.limit(1).withColumns({"app_id": F.lit(None).cast("string"), "mail_dt": F.lit("soon")})
    table = history.application_table(
        readers.prepare_actions(raw.union(bad)), readers.load_rejections(spark, sf0001),
        readers.load_citations(spark, sf0001))
    with pytest.raises(Exception, match="not a date"):
        table.write.format("noop").mode("overwrite").save()


def test_the_curve_of_one_class_starts_at_the_origin(spark):
    scored = spark.createDataFrame([("g", 0, 0.2), ("g", 0, 0.7)], "g string, label int, score double")
    points = metrics.roc_curve(metrics.score_ladder(scored, ["g"]), ["g"]).filter("point = 0")
    assert [(r["fpr"], r["tpr"]) for r in points.collect()] == [(0.0, 0.0)]


def test_compact_trees_have_at_most_31_leaves_of_20_rows():
    growth = models.GROWTH[models.BOOSTED_COMPACT]
    assert (growth.leaves, growth.least_rows) == (31, 20)
