"""Save and load fitted stages and pipelines.

The ``stages.json`` manifest lists the stages in order. This library's stages have only a few
params, which are stored inline because ``PipelineModel.save`` would run a Spark job per stage.
Stage tables are written next to the manifest, as are other stages, which use their own writers.
"""

import json
from pkgutil import resolve_name

from pyspark.ml import PipelineModel, Transformer
from pyspark.ml.util import DefaultParamsReader
from pyspark.sql import SparkSession

from holdfast.ml.params import Stage, TableStage
from holdfast.sources import files

_MANIFEST_FILE = "stages.json"


def save_stages(spark: SparkSession, model: Transformer, path: str) -> None:
    """Write a stage or a fitted pipeline to a new directory."""
    stages = model.stages if isinstance(model, PipelineModel) else [model]
    manifest = []
    for index, stage in enumerate(stages):
        if isinstance(stage, Stage):
            class_path = f"{type(stage).__module__}:{type(stage).__qualname__}"
            params = {
                param.name: value for param, value in stage.extractParamMap().items()
            }
            manifest.append({"stage": class_path, "params": params})
            if isinstance(stage, TableStage):
                stage.table.write.parquet(files.join(path, str(index)))
                manifest[-1] |= {
                    "table": str(index),
                    "columns": stage.table.schema.toDDL(),
                }
        else:
            stage.save(files.join(path, str(index)))
            manifest.append({"folder": str(index)})
    files.write_bytes(
        spark, files.join(path, _MANIFEST_FILE), json.dumps(manifest).encode()
    )


def has_stages(spark: SparkSession, path: str) -> bool:
    """Return whether ``save_stages`` has finished writing to ``path``."""
    return files.exists(spark, files.join(path, _MANIFEST_FILE))


def load_stages(spark: SparkSession, path: str) -> Transformer:
    """Load the output of ``save_stages`` as a single stage, or a pipeline if there are several."""
    manifest = json.loads(files.read_bytes(spark, files.join(path, _MANIFEST_FILE)))
    stages = [_load_stage(spark, path, entry) for entry in manifest]
    return stages[0] if len(stages) == 1 else PipelineModel(stages)


def _load_stage(spark: SparkSession, path: str, entry: dict) -> Transformer:
    if "folder" in entry:
        return DefaultParamsReader.loadParamsInstance(
            files.join(path, entry["folder"]), spark
        )
    stage_cls = resolve_name(entry["stage"])
    if not (isinstance(stage_cls, type) and issubclass(stage_cls, Stage)):
        raise TypeError(f"{path} names {entry['stage']}, which is not a stage")
    stage = stage_cls(**entry["params"])
    if "table" in entry:
        reader = spark.read.schema(entry["columns"])
        return stage.with_table(reader.parquet(files.join(path, entry["table"])))
    return stage
