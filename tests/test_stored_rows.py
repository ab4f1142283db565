"""What training sets store."""

from faultline.plans import model_jobs, scoring
from tests.conftest import sf_dir


def test_training_rows_are_stored_without_features(spark):
    train, test = model_jobs._raw(spark, sf_dir("sf0.001"))
    for build in (scoring.single_training_set, scoring.ensemble_training_set):
        data = build(train, test)
        assert set(spark.read.parquet(*data.folded.inputFiles()).columns) == {"ID", "label", "fold", "Date", "X1", "X2", "X3", "X4", "X5"}
        assert set(data.folded.inputFiles()) <= set(data.train.inputFiles())
