"""Input table loaders and the output schema decorator for queries."""

from collections.abc import Callable
from functools import wraps

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from playtally.errors import NoTrainingRowsError
from playtally.models.features import FeatureRecipe
from playtally.models.recommender import Embedding, Recommender
from playtally.operators.tables import create_metrics_table
from playtally.schema import ID_COLUMNS
from playtally.scratch import scratch_folder
from playtally.session import parallel_map
from playtally.sources.lines import write_line_files
from playtally.sources.tables import collect_stop_words, read_table

Query = Callable[[SparkSession, str], DataFrame]


def with_output_schema(schema_ddl: str) -> Callable[[Query], Query]:
    """Cast a query's result to the given schema. Return an empty DataFrame if it has no training rows."""

    def decorator(query: Query) -> Query:
        @wraps(query)
        def wrapper(spark: SparkSession, sf_dir: str) -> DataFrame:
            try:
                result = query(spark, sf_dir)
            except NoTrainingRowsError:
                return create_metrics_table(spark, [], schema_ddl)
            types = {
                field.name: field.dataType.simpleString()
                for field in StructType.fromDDL(schema_ddl)
            }
            return result.selectExpr(
                *(
                    f"cast({name} AS {data_type}) AS {name}"
                    for name, data_type in types.items()
                )
            )

        return wrapper

    return decorator


def reviews(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "reviews")


def reviews_to_tokenize(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "reviews", spread=True)


def feed(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "review_feed")


def stop_words(spark: SparkSession, folder: str) -> tuple[str, ...]:
    return collect_stop_words(read_table(spark, folder, "stop_words").select("word"))


def feature_recipe(spark: SparkSession, folder: str) -> FeatureRecipe:
    return FeatureRecipe(stop_words(spark, folder))


def dump_lines(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "dump_lines", spread=True)


def scoring_lines(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "scoring_lines", spread=True)


def _export_line_files(
    spark: SparkSession, folder: str, table_name: str, compression: str
) -> str:
    output_dir = scratch_folder(spark, table_name)
    write_line_files(
        read_table(spark, folder, table_name), output_dir, "line_id", compression
    )
    return output_dir


def dump_files(spark: SparkSession, folder: str) -> str:
    """Export the ``dump_lines`` table as gzip files and return their directory."""
    return _export_line_files(spark, folder, "dump_lines", "gzip")


def scoring_files(spark: SparkSession, folder: str) -> str:
    """Export the ``scoring_lines`` table as JSON Lines files and return their directory."""
    return _export_line_files(spark, folder, "scoring_lines", "none")


def saved_dictionary(spark: SparkSession, folder: str, kind: str) -> DataFrame:
    entries = read_table(spark, folder, f"saved_{kind}s")
    return entries.selectExpr(f"{ID_COLUMNS[kind]} AS id", f"{kind}_index AS id_index")


def saved_embedding(spark: SparkSession, folder: str, kind: str) -> Embedding:
    factors = read_table(spark, folder, f"saved_{kind}_factors").selectExpr(
        f"{kind}_index AS id_index", "features"
    )
    return Embedding(saved_dictionary(spark, folder, kind), factors)


def saved_recommender(spark: SparkSession, folder: str) -> Recommender:
    embeddings = parallel_map(
        spark, ID_COLUMNS, lambda kind: saved_embedding(spark, folder, kind)
    )
    return Recommender(embeddings["user"], embeddings["product"])
