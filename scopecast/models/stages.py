"""The baseline's steps as ``pyspark.ml`` stages that can be combined with MLlib stages in a ``Pipeline``.

The MLlib equivalents produce different results: the encoder drops a category and packs the rest into a vector,
and the selector and scaler divide by n - 1. These stages keep named columns and use population statistics. Fitted
stages support standard ML persistence.
"""

from pyspark.ml import Estimator, Model
from pyspark.ml.param import Param, Params, TypeConverters
from pyspark.ml.param.shared import (
    HasInputCol,
    HasInputCols,
    HasOutputCols,
    HasRegParam,
)
from pyspark.ml.util import DefaultParamsReadable, DefaultParamsWritable
from pyspark.sql import DataFrame

from scopecast.models.linear import LinearModel, fit_models, predict_target
from scopecast.operators.columns import drop_columns
from scopecast.operators.encoding import (
    Category,
    Vocabulary,
    fit_vocabulary,
    one_hot_encode,
)
from scopecast.operators.selection import VARIANCE_THRESHOLD, select_by_variance
from scopecast.operators.statistics import Spread, collect_summary_stats, standardize


class _Stage(Params, DefaultParamsReadable, DefaultParamsWritable):
    """Base class for stages whose parameters are passed as keyword arguments and saved as JSON."""

    def __init__(self, **params):
        super().__init__()
        self._set(**params)


class _FittedStage(_Stage):
    """Base class for stages that hold state fitted on the training data."""

    learned = Param(
        Params._dummy(),
        "learned",
        "what the estimator learned, as plain lists and numbers",
    )

    def state(self) -> list | dict:
        """Return the fitted state."""
        return self.getOrDefault(self.learned)


class CategoryEncoderModel(_FittedStage, Model, HasInputCol):
    """Replaces ``inputCol`` with a one-hot indicator column for each category seen in training."""

    def vocabulary(self) -> Vocabulary:
        """Return the fitted categories and their output columns."""
        return tuple(Category(*entry) for entry in self.state())

    def _transform(self, dataset: DataFrame) -> DataFrame:
        return one_hot_encode(dataset, self.getInputCol(), self.vocabulary())


class CategoryEncoder(_Stage, Estimator, HasInputCol):
    """Fits a one-hot encoding vocabulary on ``inputCol``."""

    def _fit(self, dataset: DataFrame) -> CategoryEncoderModel:
        input_col = self.getInputCol()
        return CategoryEncoderModel(
            inputCol=input_col, learned=list(fit_vocabulary(dataset, input_col))
        )


class VarianceSelectorModel(_FittedStage, Model, HasInputCols):
    """Drops the unselected ``inputCols``; ``state()`` lists the selected ones."""

    def _transform(self, dataset: DataFrame) -> DataFrame:
        return drop_columns(
            dataset, [name for name in self.getInputCols() if name not in self.state()]
        )


class VarianceSelector(_Stage, Estimator, HasInputCols):
    """Selects the ``inputCols`` whose population variance exceeds ``threshold``."""

    threshold = Param(
        Params._dummy(), "threshold", "the variance to exceed", TypeConverters.toFloat
    )

    def __init__(self, threshold: float = VARIANCE_THRESHOLD, **params):
        super().__init__(threshold=threshold, **params)

    def _fit(self, dataset: DataFrame) -> VarianceSelectorModel:
        selected = select_by_variance(
            dataset, self.getInputCols(), self.getOrDefault(self.threshold)
        )
        return VarianceSelectorModel(inputCols=self.getInputCols(), learned=selected)


class PopulationScalerModel(_FittedStage, Model):
    """Replaces columns with their standardized values, using the training statistics."""

    def _transform(self, dataset: DataFrame) -> DataFrame:
        return standardize(
            dataset, {name: Spread(*stats) for name, stats in self.state().items()}
        )


class PopulationScaler(_Stage, Estimator, HasInputCols):
    """Computes the mean and population standard deviation of ``inputCols``."""

    def _fit(self, dataset: DataFrame) -> PopulationScalerModel:
        return PopulationScalerModel(
            learned=collect_summary_stats(dataset, self.getInputCols())
        )


class LeastSquaresModel(_FittedStage, Model, HasOutputCols):
    """Adds one prediction column per label, named by ``outputCols``."""

    def models(self) -> dict[str, LinearModel]:
        """Return the fitted models, keyed by output column."""
        return {
            name: LinearModel.from_json(model_json)
            for name, model_json in self.state().items()
        }

    def _transform(self, dataset: DataFrame) -> DataFrame:
        models = self.models()
        return dataset.withColumns(
            {name: predict_target(models, name) for name in self.getOutputCols()}
        )


class LeastSquares(_Stage, Estimator, HasInputCols, HasOutputCols, HasRegParam):
    """Fits each of ``labelCols`` on ``inputCols`` in one pass, with an optional ridge penalty ``regParam``."""

    labelCols = Param(
        Params._dummy(),
        "labelCols",
        "one label per output column",
        TypeConverters.toListString,
    )

    def __init__(self, regParam: float = 0.0, **params):
        super().__init__(regParam=regParam, **params)

    def _fit(self, dataset: DataFrame) -> LeastSquaresModel:
        output_by_label = dict(
            zip(self.getOrDefault(self.labelCols), self.getOutputCols(), strict=True)
        )
        models = fit_models(
            dataset, self.getInputCols(), list(output_by_label), self.getRegParam()
        )
        serialized_models = {
            output_by_label[label]: model.to_json() for label, model in models.items()
        }
        return LeastSquaresModel(
            outputCols=self.getOutputCols(), learned=serialized_models
        )
