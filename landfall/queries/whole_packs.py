"""End-to-end pack loads. Each runs in a scratch warehouse and returns row counts per output table."""

from pyspark.sql import DataFrame, SparkSession

from landfall.operators.quality import row_counts
from landfall.packs import PACKS
from landfall.sinks.tables import Warehouse


def _load_and_count_rows(
    pack_name: str, spark: SparkSession, landing: str
) -> DataFrame:
    warehouse = Warehouse.scratch(spark)
    table_names = PACKS[pack_name].run(landing, warehouse)
    if not table_names:
        return spark.createDataFrame([], "table_name string, row_count bigint")
    return row_counts({name: warehouse.read(name) for name in table_names})


def load_attribution(spark: SparkSession, landing: str) -> DataFrame:
    """Load apps and attribution reports."""
    return _load_and_count_rows("attribution", spark, landing)


def load_chat(spark: SparkSession, landing: str) -> DataFrame:
    """Load the chat roster, messages and replies."""
    return _load_and_count_rows("chat", spark, landing)


def load_code(spark: SparkSession, landing: str) -> DataFrame:
    """Load issues, pull requests, commits and reviews."""
    return _load_and_count_rows("code", spark, landing)


def load_crm(spark: SparkSession, landing: str) -> DataFrame:
    """Load CRM objects."""
    return _load_and_count_rows("crm", spark, landing)


def load_grid(spark: SparkSession, landing: str) -> DataFrame:
    """Load electricity demand data and its summaries."""
    return _load_and_count_rows("grid", spark, landing)


def load_helpdesk(spark: SparkSession, landing: str) -> DataFrame:
    """Load tickets and their comments."""
    return _load_and_count_rows("helpdesk", spark, landing)


def load_historian(spark: SparkSession, landing: str) -> DataFrame:
    """Load historian readings, event frames and plant catalogs."""
    return _load_and_count_rows("historian", spark, landing)


def load_imaging(spark: SparkSession, landing: str) -> DataFrame:
    """Load imaging studies, series, instances and files."""
    return _load_and_count_rows("imaging", spark, landing)


def load_leads(spark: SparkSession, landing: str) -> DataFrame:
    """Load leads, campaigns and their junction table."""
    return _load_and_count_rows("leads", spark, landing)


def load_mail(spark: SparkSession, landing: str) -> DataFrame:
    """Load mail messages, threads and settings."""
    return _load_and_count_rows("mail", spark, landing)


def load_polls(spark: SparkSession, landing: str) -> DataFrame:
    """Load poll responses, questions and rollups."""
    return _load_and_count_rows("polls", spark, landing)


def load_product(spark: SparkSession, landing: str) -> DataFrame:
    """Load product events, profiles and cohorts."""
    return _load_and_count_rows("product", spark, landing)


def load_surveys(spark: SparkSession, landing: str) -> DataFrame:
    """Load survey exports and definitions."""
    return _load_and_count_rows("surveys", spark, landing)


def load_web(spark: SparkSession, landing: str) -> DataFrame:
    """Load web traffic data and all fifteen preset reports."""
    return _load_and_count_rows("web", spark, landing)
