"""The account encoder as a `pyspark.ml` pipeline stage, for use with any MLlib classifier."""

import json

from pyspark.ml import Estimator, Model
from pyspark.ml.functions import array_to_vector
from pyspark.ml.param import Param, Params, TypeConverters
from pyspark.ml.util import DefaultParamsReadable, DefaultParamsWritable
from pyspark.sql import DataFrame
from pyspark.sql.functions import format_string, raise_error, when

from riskqueue.functions.predicates import has_all_predictors
from riskqueue.models.encoder import Encoder, ModelInput
from riskqueue.operators.cleaning import build_feature_table, get_scorable_accounts
from riskqueue.operators.encoding import fit_feature_encoder


class AccountEncoderModel(Model, DefaultParamsReadable, DefaultParamsWritable):
    """Cleans raw accounts, derives their features and adds the vector column `features`.

    MLlib cannot score missing values, so an incomplete account raises an error with its id.
    """

    inputs = Param(
        Params._dummy(), "inputs", "the model inputs as JSON", TypeConverters.toString
    )

    def encoder(self) -> Encoder:
        """Return the fitted encoder, e.g. to look up its feature names."""
        inputs = json.loads(self.getOrDefault(self.inputs))
        return Encoder(tuple(ModelInput(*values) for values in inputs))

    def _transform(self, accounts: DataFrame) -> DataFrame:
        missing_error = raise_error(format_string("Account %d lacks a predictor", "id"))
        vector = when(has_all_predictors(), array_to_vector(self.encoder().features()))
        return build_feature_table(accounts).withColumn(
            "features", vector.otherwise(missing_error)
        )


class AccountEncoder(Estimator, DefaultParamsReadable, DefaultParamsWritable):
    """Fits an `AccountEncoderModel` on the complete accounts of a raw training set."""

    def _fit(self, accounts: DataFrame) -> AccountEncoderModel:
        model = AccountEncoderModel()
        model.set(
            model.inputs,
            json.dumps(fit_feature_encoder(get_scorable_accounts(accounts)).inputs),
        )
        return model
