import pytest
from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.evaluation import RegressionEvaluator
from pyspark.ml.tuning import ParamGridBuilder, TrainValidationSplit
from pyspark.sql.functions import col, when

from stayspark.estimators import FrameCleaner, NetworkRegressor
from tests.support import assert_same_rows


@pytest.fixture(scope="module")
def repairs(spark):
    """Return a synthetic non-clinical dataset labeled with repair duration in days."""
    parts = col("id") % 7
    shop = when(col("id") % 2 == 0, "north")
    days = 1 + 3 * parts + when(shop.isNull(), 10).otherwise(0)
    parts_with_nulls = when(col("id") % 11 != 0, parts)
    return spark.range(400).withColumns(
        {"parts": parts_with_nulls, "shop": shop, "days": days}
    )


def make_regressor() -> NetworkRegressor:
    return NetworkRegressor(
        labelCol="days", keyCol="id", strata=1, hiddenLayers=[8], batchSize=8, epochs=2
    )


def test_cleaner_drops_invalid_labels_only_when_label_column_exists(repairs):
    model = FrameCleaner(labelCol="days", maxLabel=1, idCols=["id"], oneHot=True).fit(
        repairs
    )
    assert model.transform(repairs).count() == repairs.filter("days = 1").count()
    unlabeled_df = model.transform(repairs.drop("days").limit(2))
    assert unlabeled_df.columns == ["id", "parts", "shop_north"]
    assert_same_rows(unlabeled_df, [(0, 0.0, True), (1, 1.0, False)])


def test_pipeline_save_load_round_trip_before_and_after_fitting(repairs, tmp_path):
    cleaner = FrameCleaner(labelCol="days", maxLabel=None, idCols=["id"], oneHot=True)
    Pipeline(stages=[cleaner, make_regressor()]).save(str(tmp_path / "unfitted"))
    model = Pipeline.load(str(tmp_path / "unfitted")).fit(repairs)
    assert len(model.stages[1].summary.history) == 2
    model.save(str(tmp_path / "fitted"))
    loaded_model = PipelineModel.load(str(tmp_path / "fitted"))
    unlabeled_df = repairs.drop("days")
    assert_same_rows(
        loaded_model.transform(unlabeled_df), model.transform(unlabeled_df), tolerance=0
    )


def test_tuning_prefers_nonzero_learning_rate(repairs):
    estimator = make_regressor()
    grid = ParamGridBuilder().addGrid(estimator.learningRate, [0.0, 0.1]).build()
    evaluator = RegressionEvaluator(labelCol="days")
    tuner = TrainValidationSplit(
        estimator=estimator, estimatorParamMaps=grid, evaluator=evaluator, seed=1
    )
    zero_lr_rmse, nonzero_lr_rmse = tuner.fit(repairs).validationMetrics
    assert nonzero_lr_rmse < zero_lr_rmse / 3
