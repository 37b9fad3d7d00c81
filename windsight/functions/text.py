"""Text expressions: asset keys, firing-model lists and alert messages."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column
from pyspark.sql import functions as F

from windsight.functions.labels import strip_white_space

DEFAULT_SITE_NAME = "Wind Farm"

#: The message of one alert; the four fields are filled in order.
MESSAGE = "⚠️ Maintenance Alert: Turbine %s at %s requires inspection. Triggered by %s model(s). Generated on %s."
TIMESTAMP_FORMAT = "%Y-%m-%d %H:%M:%S"


def turbine_key(col: Column) -> Column:
    """Asset key for matching and grouping: no surrounding space, upper case."""
    return F.upper(strip_white_space(col))


def triggered_by(rf_trigger: Column, gbdt_trigger: Column) -> Column:
    """'RF', 'GBDT' or 'RF,GBDT': the models that fired, in fixed order."""
    return F.concat_ws(",", F.when(rf_trigger == 1, F.lit("RF")),
                       F.when(gbdt_trigger == 1, F.lit("GBDT")))


def format_generated_at(generated_at=None) -> str:
    """One run-wide timestamp, as text to the second."""
    if generated_at is None:
        generated_at = _dt.datetime.now()
    if isinstance(generated_at, str):
        return generated_at
    return generated_at.strftime(TIMESTAMP_FORMAT)


def alert_message(turbine: Column, site_name: Column, models: Column,
                  generated_at: str) -> Column:
    """The ready-to-send message for one alert row.

    A null asset is written as 'nan' and a missing model list as 'model';
    commas in the list become ' & '.
    """
    asset = F.coalesce(turbine.cast("string"), F.lit("nan"))
    model_text = F.replace(F.coalesce(models, F.lit("model")), F.lit(","), F.lit(" & "))
    return F.format_string(MESSAGE, asset, site_name, model_text, F.lit(generated_at))
