"""Chat alert cards that report the outcome of scheduled runs."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array, col, concat, lit, struct, to_json, when

from loadwright.files import FileSystem
from loadwright.functions.text import null_to_empty
from loadwright.runs.states import failed, is_succeeded

# Static card fields, in the MessageCard format that chat webhooks accept.
CARD_TYPE = "MessageCard"
CARD_CONTEXT = "http://schema.org/extensions"
THEME_COLOR = "0076D7"
SUCCESS_SUMMARY = "DBT Success"
FAILURE_SUMMARY = "DBT Failed"
SUCCESS_TITLE = "DAG SUCCESS:"
FAILURE_TITLE = "DAG FAILED:"
FACT_NAME = "Task Id"

OUTBOX_SCHEMA = """
    run_id bigint,
    card struct<
        `@type` string, `@context` string, themeColor string, summary string,
        sections array<struct<
            activityTitle string, activitySubtitle string, activityImage string,
            facts array<struct<name string, value string>>
        >>
    >
"""


def build_alert_cards(
    runs: DataFrame, success_image: str | None = None, failure_image: str | None = None
) -> DataFrame:
    """Return `run_id` and `card` for each scheduled run that succeeded or failed."""

    def choose_by_outcome(on_success: str | None, on_failure: str | None) -> Column:
        return when(is_succeeded(), on_success).otherwise(on_failure).cast("string")

    subtitle = concat("dag_id", lit(" @ "), null_to_empty(col("dag_run_id")))
    fact = struct(lit(FACT_NAME).alias("name"), col("task_id").alias("value"))
    section = struct(
        choose_by_outcome(SUCCESS_TITLE, FAILURE_TITLE).alias("activityTitle"),
        subtitle.alias("activitySubtitle"),
        choose_by_outcome(success_image, failure_image).alias("activityImage"),
        array(fact).alias("facts"),
    )
    card = struct(
        lit(CARD_TYPE).alias("@type"),
        lit(CARD_CONTEXT).alias("@context"),
        lit(THEME_COLOR).alias("themeColor"),
        choose_by_outcome(SUCCESS_SUMMARY, FAILURE_SUMMARY).alias("summary"),
        array(section).alias("sections"),
    )
    alertable_runs = runs.where(col("dag_id").isNotNull() & (is_succeeded() | failed()))
    return alertable_runs.select("run_id", card.alias("card"))


def read_cards(spark: SparkSession, outbox: str) -> DataFrame:
    """Read the cards in an outbox folder, failing on malformed JSON records."""
    return spark.read.schema(OUTBOX_SCHEMA).json(outbox, mode="FAILFAST")


def queue_cards(cards: DataFrame, outbox: str) -> None:
    """Append cards to an outbox folder as JSON Lines, skipping runs that already have one.

    Nothing is posted. Each record's `card` is the body of a webhook request.
    """
    spark = cards.sparkSession
    if FileSystem(spark, outbox).exists(outbox):
        cards = cards.join(
            read_cards(spark, outbox).select("run_id"), "run_id", "left_anti"
        )
    cards.write.json(outbox, mode="append")


def cards_to_messages(cards: DataFrame) -> DataFrame:
    """Convert `cards` to the message schema expected by `sending.send_pending`."""
    return cards.select(
        col("run_id").alias("message_id"), to_json("card").alias("payload")
    )
