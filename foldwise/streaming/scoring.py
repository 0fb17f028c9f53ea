"""Score streaming rows exactly once with a saved model."""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from foldwise.operators.search.predictor import Predictor
from foldwise.sources.model_store import has_model
from foldwise.streaming.feeds import deduplicate_stream, start


class StreamScorer:
    """Scores a stream, storing the model and an append-only predictions table under one directory.

    `fit` is called only if the directory has no saved model, so a restarted job reuses the same model.
    """

    def __init__(
        self, spark: SparkSession, base_dir: str, fit: Callable[[], Predictor]
    ):
        self._spark, self._folder = spark, base_dir
        if not has_model(spark, f"{base_dir}/model"):
            fit().save(spark, f"{base_dir}/model")
        self.predictor = Predictor.load(spark, f"{base_dir}/model")

    def consume(
        self,
        stream: DataFrame,
        passthrough_cols: Sequence[str] = (),
        follow: bool = False,
    ) -> StreamingQuery:
        """Start scoring a stream. The file sink's metadata log prevents replayed batches from being written twice."""
        predictions = self.predictor.predict(
            deduplicate_stream(stream, "row_id"), passthrough_cols
        )
        writer = predictions.writeStream.format("parquet").option(
            "path", f"{self._folder}/predictions"
        )
        return start(writer, self._folder, follow)

    def read(self) -> DataFrame:
        return self._spark.read.parquet(f"{self._folder}/predictions")
