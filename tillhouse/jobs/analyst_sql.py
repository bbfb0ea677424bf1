"""Query the gold tables with SQL written by an analyst or generated from a natural-language question."""

from dataclasses import replace
from itertools import batched

from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    expr,
    lit,
    monotonically_increasing_id,
    regexp_replace,
    sha2,
    shiftright,
    struct,
    when,
)

from tillhouse.functions.templates import to_json_with_nulls
from tillhouse.functions.text import null_if_empty
from tillhouse.jobs.sql_guard import (
    DisallowedStatementError,
    build_validated_query,
    is_statement_error,
)
from tillhouse.models.generation import GenerationConfig, TextModel, with_replies
from tillhouse.models.stand_ins import DRAFT_SQL
from tillhouse.operators.frames import create_local_dataframe
from tillhouse.plans.gold import GOLD_TABLES
from tillhouse.session import checkpoint, run_concurrently
from tillhouse.sources.warehouse import Tables, Warehouse, register_temp_views

ANSWERS_TABLE = "analyst_sql_answers"

SAMPLING = GenerationConfig(temperature=0.0, max_tokens=700)
INSTRUCTIONS = (
    "The facts below are an analyst's question. Reply with one Spark SQL query that answers it "
    "and nothing else, or with nothing if these tables cannot answer it.\n"
)

_RESULT_SCHEMA = (
    "statement_id string, error string, row_order bigint, result_row string"
)
_MAX_IN_FLIGHT_STATEMENTS = 256

_CODE_FENCE_OR_SEMICOLON = r"\A```\w*\s*|[\s;]*(?:```)?\z"


def run_statement(
    gold: Tables, statement: str, parameters: dict | None = None
) -> DataFrame:
    """Run an analyst's SQL statement, which may reference any gold table and ``:parameters``."""
    register_temp_views(gold, GOLD_TABLES)
    return gold.spark.sql(statement, parameters)


def answer_with_sql(
    questions: DataFrame,
    gold: Tables,
    warehouse: Warehouse,
    model: TextModel = DRAFT_SQL,
) -> DataFrame:
    """Generate and run a SQL query for each question, then overwrite the answers table.

    The output has one row per question and result row, with the row as JSON in ``result_row`` and
    its 1-based position in ``row_order``. A question with no results gets one row whose ``status``
    gives the reason. Duplicate statements run only once. An invalid statement does not stop the
    others, but a cluster failure fails the job.
    """
    spark = gold.spark
    register_temp_views(gold, GOLD_TABLES)
    generated_df = checkpoint(_generate_statements(questions, model))
    empty_results_df = create_local_dataframe(spark, [], _RESULT_SCHEMA)
    result_batches = Warehouse.scratch(spark).batches("outcomes")

    def execute_statement(indexed_statement: tuple[int, tuple[str, str]]) -> None:
        batch_id, (statement_id, statement) = indexed_statement
        try:
            query_df = build_validated_query(spark, statement, GOLD_TABLES).select(
                lit(statement_id).alias("statement_id"),
                monotonically_increasing_id().alias("row_order"),
                to_json_with_nulls(struct("*")).alias("result_row"),
            )
            result_batches.append(query_df, batch_id)
        except (DisallowedStatementError, PySparkException) as error:
            if not is_statement_error(error):
                raise
            error_row = (
                statement_id,
                str(error).strip().partition("\n")[0],
                None,
                None,
            )
            result_batches.append(
                create_local_dataframe(spark, [error_row], _RESULT_SCHEMA), batch_id
            )

    statements_df = generated_df.select("statement_id", "statement").dropna().distinct()
    for chunk in batched(
        enumerate(statements_df.toLocalIterator()), _MAX_IN_FLIGHT_STATEMENTS
    ):
        run_concurrently(spark, execute_statement, chunk)

    status = (
        when(expr("statement IS NULL"), "no_statement")
        .when(expr("error IS NOT NULL"), "failed")
        .when(expr("result_row IS NULL"), "no_rows")
        .otherwise("answered")
    )
    results_df = result_batches.read(result_batches.batch_ids(), empty_results_df)
    answers_df = _with_results(generated_df, results_df).unionByName(
        generated_df.join(
            results_df.select("statement_id").distinct(), "statement_id", "left_anti"
        ),
        allowMissingColumns=True,
    )
    return warehouse.replace(
        ANSWERS_TABLE,
        answers_df.select(
            "question_id",
            "question",
            "statement",
            status.alias("status"),
            "error",
            "row_order",
            "result_row",
        ),
    )


def _with_results(generated_df: DataFrame, results_df: DataFrame) -> DataFrame:
    """Join each generated statement to its result rows, numbered from 1.

    Each row ID encodes the ID of the partition that wrote it. Including the partition ID in the
    join key spreads a large result over as many tasks as computed it, avoiding skew.
    """
    partition_id = coalesce(shiftright("row_order", 33), lit(0))
    with_partition_df = results_df.withColumn("partition", partition_id)
    cumulative_count = F.sum(count("*")).over(
        Window.partitionBy("statement_id").orderBy("partition")
    )
    offsets_df = with_partition_df.groupBy("statement_id", "partition").agg(
        (cumulative_count - F.max("row_order")).alias("shift")
    )
    question_offsets_df = generated_df.join(offsets_df, "statement_id")
    return with_partition_df.join(
        question_offsets_df, ["statement_id", "partition"]
    ).withColumn("row_order", col("row_order") + col("shift"))


def _generate_statements(questions: DataFrame, model: TextModel) -> DataFrame:
    spark = questions.sparkSession
    table_schemas = [
        f"{name}({', '.join(map(' '.join, spark.table(name).dtypes))})"
        for name in GOLD_TABLES
    ]
    generation_config = replace(
        SAMPLING, system=INSTRUCTIONS + "\n".join(table_schemas)
    )
    statement = null_if_empty(regexp_replace("reply", _CODE_FENCE_OR_SEMICOLON, ""))
    return with_replies(
        questions, col("question"), model, generation_config, "reply"
    ).select(
        "question_id",
        "question",
        statement.alias("statement"),
        sha2(statement, 256).alias("statement_id"),
    )
