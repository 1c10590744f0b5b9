"""Streaming triage decisions over logged model scores."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from casewise import presets as P
from casewise.operators import decide


def run_decision_stream(spark: SparkSession, landing: str, schema: StructType, flags: DataFrame,
                        out_path: str, checkpoint: str,
                        base: float = P.DEMO_BASE_THRESHOLD) -> DataFrame:
    """Append a decision for every logged score as it lands, with a fixed base threshold.

    Case flags are a static table, materialised once in the checkpoint folder and joined to
    every micro-batch; the fixed base means no decision waits for later rows.  The file sink and checkpoint give exactly-once output.
    """
    flags = flags.checkpoint(eager=True)
    scores = (spark.readStream.schema(schema).option("maxFilesPerTrigger", 1)
              .parquet(landing))
    decided = decide.decide(scores, flags, base).select(*decide.DECISION_COLUMNS)
    query = (decided.writeStream.format("parquet").outputMode("append")
             .option("path", out_path).option("checkpointLocation", checkpoint)
             .trigger(availableNow=True).start())
    query.awaitTermination()
    return spark.read.parquet(out_path).select(*decide.DECISION_COLUMNS)
