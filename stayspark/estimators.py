"""Cleaning and training as ``pyspark.ml`` stages, for use with its pipelines and tuning tools."""

from pyspark.ml import Estimator, Model
from pyspark.ml.param import Param, Params
from pyspark.ml.param.shared import HasLabelCol, HasPredictionCol, HasSeed
from pyspark.ml.util import (
    DefaultParamsReadable,
    DefaultParamsReader,
    DefaultParamsWritable,
    DefaultParamsWriter,
)
from pyspark.sql import DataFrame

from stayspark.learning import model as networks
from stayspark.learning.epochs import TrainingSettings
from stayspark.learning.runs import Run
from stayspark.learning.training import Fit, fit
from stayspark.operators.cleaning import (
    DEFAULT_CLEANING_RULES,
    Cleaner,
    CleaningRules,
    fit_cleaner,
)
from stayspark.operators.datasets import build_dataset
from stayspark.operators.splits import DEFAULT_SPLIT, SplitRules
from stayspark.sources.storage import SharedPath, materialize, resolve_output_dir

# Mappings from pyspark.ml-style param names to the corresponding settings fields.
_CLEANING_FIELDS = {
    "labelCol": "label",
    "maxLabel": "max_label",
    "numericFill": "numeric_fill",
    "idCols": "ids",
    "ignoredCols": "not_features",
}
_SPLIT_FIELDS = {"valSize": "val_size", "strata": "strata", "seed": "seed"}
_TRAINING_FIELDS = {
    "hiddenLayers": "hidden",
    "dropout": "dropout",
    "loss": "loss",
    "learningRate": "learning_rate",
    "weightDecay": "weight_decay",
    "batchSize": "batch_size",
    "epochs": "epochs",
    "patience": "patience",
    "shardRows": "shard_rows",
    "batchesPerMerge": "batches_per_merge",
    "seed": "seed",
}
_NETWORK_FILE = "network.parquet"


def _make_param(name: str, description: str) -> Param:
    return Param(Params._dummy(), name, description)


def _ensure_materialized(dataset: DataFrame) -> DataFrame:
    """Materialize the dataset unless it is cached, so repeated scans are cheap and consistent."""
    return dataset if dataset.is_cached else materialize(dataset)


class _CleaningParams(HasLabelCol, DefaultParamsReadable, DefaultParamsWritable):
    maxLabel = _make_param(
        "maxLabel", "rows with a larger label are dropped; None keeps them"
    )
    numericFill = _make_param(
        "numericFill", "what fills the gaps in numbers: median or mean"
    )
    idCols = _make_param(
        "idCols", "identifiers, which are neither filled nor used as features"
    )
    ignoredCols = _make_param("ignoredCols", "further columns that are not features")

    def _take_defaults(self, settings: object, field_map: dict[str, str]) -> None:
        self._setDefault(
            **{name: getattr(settings, field) for name, field in field_map.items()}
        )

    def _values(self, field_map: dict[str, str]) -> dict[str, object]:
        return {field: self.getOrDefault(name) for name, field in field_map.items()}


class FrameCleaner(Estimator, _CleaningParams):
    """Fits imputation values, and categories if ``oneHot`` is set, on rows with a valid label."""

    oneHot = _make_param(
        "oneHot", "whether text columns are replaced by one indicator per value"
    )

    def __init__(self, **params):
        super().__init__()
        self._take_defaults(DEFAULT_CLEANING_RULES, _CLEANING_FIELDS)
        self._setDefault(oneHot=False)
        self._set(**params)

    def _fit(self, dataset: DataFrame) -> "FrameCleanerModel":
        rules = CleaningRules(**self._values(_CLEANING_FIELDS))
        cleaner = fit_cleaner(
            _ensure_materialized(dataset), rules, self.getOrDefault(self.oneHot)
        )
        return FrameCleanerModel(learned=cleaner.to_json())


class FrameCleanerModel(Model, DefaultParamsReadable, DefaultParamsWritable):
    """Imputes and encodes a DataFrame, dropping rows with invalid labels if it is labelled."""

    learned = _make_param("learned", "the rules, fills and categories, as JSON")

    def __init__(self, **params):
        super().__init__()
        self._set(**params)

    @property
    def cleaner(self) -> Cleaner:
        return Cleaner.from_json(self.getOrDefault(self.learned))

    def _transform(self, dataset: DataFrame) -> DataFrame:
        cleaner = self.cleaner
        has_label = cleaner.rules.label in dataset.columns
        return cleaner.encode(
            cleaner.clean(dataset) if has_label else cleaner.fill(dataset)
        )


class NetworkRegressor(Estimator, _CleaningParams, HasPredictionCol, HasSeed):
    """Cleans and splits a raw DataFrame, then trains a neural network on it."""

    keyCol = _make_param(
        "keyCol", "a column without repeats; with None the rows are numbered"
    )
    valSize = _make_param("valSize", "the share of rows that choose the best epoch")
    strata = _make_param(
        "strata", "the number of label quantiles to split within; 1 for none"
    )
    hiddenLayers = _make_param("hiddenLayers", "the widths of the hidden layers")
    dropout = _make_param("dropout", "the share of hidden units dropped in training")
    loss = _make_param("loss", "mse, huber or mae")
    learningRate = _make_param("learningRate", "AdamW's step size")
    weightDecay = _make_param("weightDecay", "AdamW's decoupled weight decay")
    batchSize = _make_param("batchSize", "the rows behind each update")
    epochs = _make_param("epochs", "the most passes over the training rows")
    patience = _make_param(
        "patience", "epochs without improvement that end the run; None for no limit"
    )
    shardRows = _make_param("shardRows", "the training rows of each parallel shard")
    batchesPerMerge = _make_param(
        "batchesPerMerge", "the most batches that a shard takes by itself"
    )
    runsDir = _make_param(
        "runsDir", "the folder in which each fit leaves its history and models"
    )

    def __init__(self, **params):
        super().__init__()
        self._take_defaults(DEFAULT_CLEANING_RULES, _CLEANING_FIELDS)
        self._take_defaults(DEFAULT_SPLIT, _SPLIT_FIELDS)
        self._take_defaults(TrainingSettings(), _TRAINING_FIELDS)
        self._setDefault(keyCol=None, runsDir=None)
        self._set(**params)

    def _fit(self, dataset: DataFrame) -> "NetworkRegressionModel":
        rules = CleaningRules(**self._values(_CLEANING_FIELDS))
        split = SplitRules(**self._values(_SPLIT_FIELDS))
        settings = TrainingSettings(**self._values(_TRAINING_FIELDS))
        prepared = build_dataset(
            _ensure_materialized(dataset), self.getOrDefault(self.keyCol), rules, split
        )
        runs_path = resolve_output_dir(
            dataset.sparkSession, self.getOrDefault(self.runsDir), "runs"
        )
        summary = fit(prepared, settings, Run(runs_path))
        return self._copyValues(NetworkRegressionModel(summary.model, summary))


class NetworkRegressionModel(
    Model, HasPredictionCol, DefaultParamsReadable, DefaultParamsWritable
):
    """Adds a prediction column. A freshly fitted model exposes its training run as ``summary``."""

    def __init__(
        self, network: networks.Model | None = None, summary: Fit | None = None
    ):
        super().__init__()
        self.network = network
        self.summary = summary

    def _transform(self, dataset: DataFrame) -> DataFrame:
        return dataset.withColumn(
            self.getPredictionCol(), self.network.prediction(dataset)
        )

    def write(self) -> DefaultParamsWriter:
        return _NetworkWriter(self)

    @classmethod
    def read(cls) -> DefaultParamsReader:
        return _NetworkReader(cls)


class _NetworkWriter(DefaultParamsWriter):
    def saveImpl(self, path: str) -> None:
        super().saveImpl(path)
        self.instance.network.save(SharedPath(self.sparkSession, path) / _NETWORK_FILE)


class _NetworkReader(DefaultParamsReader):
    def load(self, path: str) -> NetworkRegressionModel:
        model = super().load(path)
        model.network = networks.Model.load(
            SharedPath(self.sparkSession, path) / _NETWORK_FILE
        )
        return model
