"""Shared parameter handling and persistence for ML pipeline stages."""

from collections.abc import Mapping
from typing import Any, ClassVar, Self

from pyspark.ml.param import Param, Params
from pyspark.ml.util import (
    DefaultParamsReadable,
    DefaultParamsReader,
    DefaultParamsWritable,
    DefaultParamsWriter,
)
from pyspark.sql import DataFrame


def param(name: str, doc: str) -> Param:
    """Declare a stage parameter."""
    return Param(Params._dummy(), name, doc)


class Stage(DefaultParamsReadable, DefaultParamsWritable):
    """Base class for stages configured by keyword arguments and persisted through their params."""

    defaults: ClassVar[Mapping[str, Any]] = {}

    def __init__(self, **values: Any) -> None:
        super().__init__()
        self._setDefault(**self.defaults)
        self._set(**values)


class TableStage(Stage):
    """A fitted stage with a ``table`` DataFrame, which may be too large to store as a param."""

    table: DataFrame

    def with_table(self, table: DataFrame) -> Self:
        """Set the stage's table and return the stage."""
        self.table = table
        return self

    def write(self) -> DefaultParamsWriter:
        return _TableWriter(self)

    @classmethod
    def read(cls) -> DefaultParamsReader:
        return _TableReader(cls)


class _TableWriter(DefaultParamsWriter):
    def saveImpl(self, path: str) -> None:
        super().saveImpl(path)
        self.instance.table.write.parquet(f"{path}/table")


class _TableReader(DefaultParamsReader):
    def load(self, path: str) -> TableStage:
        return (
            super()
            .load(path)
            .with_table(self.sparkSession.read.parquet(f"{path}/table"))
        )
