"""The common ground of the library's `pyspark.ml` stages."""

from pyspark.ml import Model
from pyspark.ml.param import Param, Params
from pyspark.ml.util import DefaultParamsReadable, DefaultParamsWritable


def learned_param(name: str, description: str) -> Param:
    """Declare something that a stage learns. Its value must be made of plain JSON types."""
    return Param(Params._dummy(), name, description)


class FittedStage(Model, DefaultParamsReadable, DefaultParamsWritable):
    """A fitted stage whose whole state is its parameters, so that it saves and loads like any other."""

    def __init__(self, **state: object) -> None:
        super().__init__()
        self._set(**state)

    def state(self) -> dict[str, object]:
        """Everything that was learned, by name."""
        return {param.name: value for param, value in self.extractParamMap().items()}
