"""Feature stages as ``pyspark.ml`` Transformers.

Training and scoring must compute the same features from a timestamp,
capacity and weather; chaining these stages in a ``pyspark.ml.Pipeline``
(or calling ``df.transform``) keeps the two paths identical.  Both stages
are stateless: ``fit`` learns nothing.
"""

from __future__ import annotations

from pyspark import keyword_only
from pyspark.ml import Transformer
from pyspark.ml.param import Param, Params, TypeConverters
from pyspark.ml.param.shared import HasInputCol
from pyspark.ml.util import DefaultParamsReadable, DefaultParamsWritable
from pyspark.sql import DataFrame

from curbcast.config import HARMONIC_PLAN, HARMONICS
from curbcast.functions.calendar import calendar_parts, harmonic_columns


class CalendarSplitter(Transformer, HasInputCol, DefaultParamsReadable, DefaultParamsWritable):
    """Adds ``mon, day, dow, doy, hr, min`` (and ``yr`` on request) of a timestamp."""

    includeYear = Param(Params._dummy(), "includeYear", "also add the year as yr", TypeConverters.toBoolean)

    @keyword_only
    def __init__(self, inputCol: str = "occupancydatetime", includeYear: bool = False):
        super().__init__()
        self._setDefault(inputCol="occupancydatetime", includeYear=False)
        self._set(**self._input_kwargs)

    def _transform(self, dataset: DataFrame) -> DataFrame:
        parts = calendar_parts(self.getInputCol(), include_year=self.getOrDefault(self.includeYear))
        return dataset.withColumns(parts)


class HarmonicExpander(Transformer, DefaultParamsReadable, DefaultParamsWritable):
    """Adds ``sin_<c>_<h>`` and ``cos_<c>_<h>`` for planned columns and harmonics.

    ``plan`` lists ``column:period`` pairs; ``keepInputs=False`` drops the
    planned input columns afterwards.
    """

    plan = Param(Params._dummy(), "plan", "column:period pairs", TypeConverters.toListString)
    harmonics = Param(Params._dummy(), "harmonics", "harmonics to add", TypeConverters.toListInt)
    keepInputs = Param(Params._dummy(), "keepInputs", "keep the planned input columns", TypeConverters.toBoolean)

    @keyword_only
    def __init__(self, plan=None, harmonics=None, keepInputs: bool = True):
        super().__init__()
        self._setDefault(
            plan=[f"{c}:{p}" for c, p in HARMONIC_PLAN], harmonics=list(HARMONICS), keepInputs=True
        )
        self._set(**self._input_kwargs)

    def _pairs(self):
        out = []
        for item in self.getOrDefault(self.plan):
            col, period = item.split(":")
            out.append((col, float(period)))
        return out

    def _transform(self, dataset: DataFrame) -> DataFrame:
        pairs = self._pairs()
        values = {c: dataset[c] for c, _ in pairs}
        out = dataset.withColumns(harmonic_columns(values, pairs, self.getOrDefault(self.harmonics)))
        if not self.getOrDefault(self.keepInputs):
            out = out.drop(*[c for c, _ in pairs])
        return out
