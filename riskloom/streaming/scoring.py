"""Score loans as they arrive."""

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from riskloom.models.ensemble import TreeEnsemble
from riskloom.models.scoring import with_predictions
from riskloom.schema import DELIVERY_TYPES, ddl, require_columns
from riskloom.sources.workspace import Workspace
from riskloom.streaming.runner import start

_NAME = "live_inference"
_TYPES = {
    "id": "bigint",
    **DELIVERY_TYPES,
    "probability": "double",
    "prediction": "double",
}


def start_scoring_stream(
    workspace: Workspace,
    loans: DataFrame,
    model: TreeEnsemble,
    interval: str | None = None,
) -> StreamingQuery:
    """Start a stream that appends each row's prediction to the inference table exactly once.

    The query is stateless and requires no shuffle.
    """
    require_columns(loans, ["id", *DELIVERY_TYPES], "the loan stream")
    predictions = with_predictions(loans, model).select(*_TYPES)
    writer = predictions.writeStream.format("parquet").option(
        "path", workspace.path(_NAME)
    )
    return start(writer, workspace, _NAME, interval)


def inference_table(workspace: Workspace) -> DataFrame:
    """Read the predictions written so far."""
    return workspace.spark.read.schema(ddl(_TYPES)).parquet(workspace.path(_NAME))
