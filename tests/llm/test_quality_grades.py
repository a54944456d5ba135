"""Ordinal grades: held-out accuracy on rated documents, order of thresholds, odd rows."""

import random

import pyspark.sql.functions as F

from tallyframe.llm import quality_grades as qg


def test_held_out_accuracy(spark, data_dir):
    docs = spark.read.parquet(f"{data_dir}/sf0.1/documents.parquet").select("doc_id", "text")
    rated = docs.join(spark.read.parquet(f"{data_dir}/sf0.1/labels.parquet"), "doc_id").selectExpr("*", f"{qg.RATING} AS grade")
    model = qg.fit(rated.filter("doc_id % 3 > 0"))
    rows = qg.grade(rated.filter("doc_id % 3 = 0"), model, least=2).collect()
    assert list(model.thresholds) == sorted(model.thresholds)
    for good, least in ((True, 0.98), (False, 0.9)):
        own = [r.kept == good for r in rows if (r.grade == 2) == good]
        assert sum(own) >= least * len(own) > 100, (good, sum(own), len(own))


def test_grades_are_ordered_and_odd_rows_have_a_result(spark):
    rng = random.Random(1)
    words = [["mud", "dirt"], ["path", "road"], ["gold", "silver"]]
    made = [(" ".join(rng.choices(words[g] + ["the", "of"], k=12)), g, "x") for g in (0, 1, 2) * 60]
    schema = "text string, grade int, kept string"
    rated = spark.createDataFrame([*made, ("gold", None, "x"), (None, 1, "x")], schema)
    odd = spark.createDataFrame([("mud", None, ""), ("road", 1, ""), ("gold", 0, ""), (None, None, ""), ("", None, ""),
                                 ("gold " * 50_000, None, "")], schema)
    mud, road, gold, none, empty, long = qg.grade(odd, qg.fit(rated), least=1).collect()
    assert mud.expected_grade < road.expected_grade < gold.expected_grade <= 2
    assert (mud.kept, gold.kept) == (False, True)
    assert none.expected_grade == empty.expected_grade and long.expected_grade == gold.expected_grade
    assert [r.expected_grade for r in qg.grade(odd, qg.fit(rated.limit(0)), least=1).collect()] == [0] * 6
    assert qg.grade(odd.limit(0), qg.fit(rated.filter(F.lit(False))), least=1).collect() == []
