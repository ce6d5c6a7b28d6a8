"""Import a recommender trained with MLlib."""

from pyspark.ml.recommendation import ALSModel
from pyspark.sql import DataFrame, SparkSession

from playtally.models.recommender import Embedding, Recommender


def load_mllib_recommender(
    spark: SparkSession, root: str, log_scale: bool = True
) -> Recommender:
    """Load two saved ``StringIndexerModel`` instances and an ``ALSModel`` for scoring or publishing.

    They must be in the ``user_indexer``, ``product_indexer`` and ``als_model`` directories under ``root``.
    Indexer labels are read as a DataFrame, so they are never serialised into a task.
    """

    def load_embedding(indexer_dir: str, factors: DataFrame) -> Embedding:
        labels = spark.read.parquet(f"{root}/{indexer_dir}/data").selectExpr(
            "posexplode(labelsArray[0]) AS (place, id)"
        )
        dictionary = labels.selectExpr("id", "bigint(place) AS id_index")
        return Embedding(
            dictionary, factors.selectExpr("bigint(id) AS id_index", "features")
        )

    als = ALSModel.load(f"{root}/als_model")
    users = load_embedding("user_indexer", als.userFactors)
    products = load_embedding("product_indexer", als.itemFactors)
    return Recommender(users, products, als.rank, log_scale)
