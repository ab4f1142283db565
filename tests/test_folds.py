"""Stratified folds: balanced per class, stable under repartitioning, shared by copies."""

from pyspark.sql import functions as F

from faultline.operators.folds import assign_folds, class_weights, fold_split, stratified_folds
from tests.conftest import sf_dir
from faultline.sources.readings import load_train


def sizes(folds):
    return {(r["label"], r["fold"]): r["count"] for r in folds.groupBy("label", "fold").count().collect()}


def test_balanced_and_deterministic(spark):
    labelled = load_train(spark, sf_dir("sf0.01")).rows
    a = stratified_folds(labelled, k=5, seed=42)
    counts = sizes(a)
    for label in (0, 1):
        per = [counts.get((label, f), 0) for f in range(5)]
        assert max(per) - min(per) <= 1
    b = stratified_folds(labelled.repartition(13).orderBy(F.rand(7)), k=5, seed=42)
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0
    c = stratified_folds(labelled, k=5, seed=7)
    assert a.join(c, ["ID", "label"]).where(a.fold != c.fold).count() > 0


def test_small_buckets_stay_balanced(spark):
    labelled = load_train(spark, sf_dir("sf0.001")).rows
    folds = assign_folds(labelled.select("ID", "label").distinct(), k=3, seed=42, ids_per_bucket=100)
    counts = sizes(folds)
    for label in (0, 1):
        per = [counts.get((label, f), 0) for f in range(3)]
        assert max(per) - min(per) <= 1


def test_copies_share_a_fold(spark):
    labelled = load_train(spark, sf_dir("odd")).rows
    with_fold = assign_folds(labelled, k=5, seed=42)
    assert with_fold.count() == labelled.count()
    assert with_fold.groupBy("ID").agg(F.count_distinct("fold").alias("n")).where("n > 1").count() == 0


def test_fold_split_laws(spark):
    labelled = load_train(spark, sf_dir("sf0.001")).rows
    split = fold_split(assign_folds(labelled, k=5, seed=42), k=5).collect()
    total = labelled.count()
    by_fold = {}
    for r in split:
        by_fold.setdefault(r["fold"], {})[r["role"]] = r["n"]
    assert all(v["train"] + v["holdout"] == total for v in by_fold.values())
    assert sum(v["holdout"] for v in by_fold.values()) == total


def test_class_weights(spark):
    df = spark.createDataFrame([(1, 0), (2, 1), (3, 0), (4, 0)], "ID bigint, label int")
    assert {r["ID"]: r["weight"] for r in class_weights(df).collect()} == {1: 1.0, 2: 115.0, 3: 1.0, 4: 1.0}
    assert {r["ID"]: r["weight"] for r in class_weights(df, None).collect()}[2] == 3.0


def test_a_fold_follows_from_a_row_alone(spark):
    rows = spark.range(9000).select((F.col("id") % 4001).alias("ID"), (F.col("id") % 4001 % 50 == 0).cast("int").alias("label"))
    dealt = assign_folds(rows, k=5, seed=42, ids_per_bucket=300)
    assert not {"Join", "Exchange", "Window"} & set(dealt._jdf.queryExecution().toString().replace("(", " ").split())
    counts = sizes(dealt.distinct())
    for label, ids in ((0, 3920), (1, 81)):
        per = [counts[label, fold] for fold in range(5)]
        assert sum(per) == ids and max(per) - min(per) <= 1
