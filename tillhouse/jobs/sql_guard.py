"""Validate model-generated SQL before execution by inspecting its Spark query plan."""

import re
from collections.abc import Collection, Iterator

from py4j.java_gateway import JavaObject
from pyspark.errors import AnalysisException, PySparkException
from pyspark.sql import DataFrame, SparkSession

_ALLOWED_LEAF_NODES = (
    "OneRowRelation",
    "LocalRelation",
    "ResolvedInlineTable",
    "CTERelationRef",
)
_CODE_EXECUTION_PATTERN = re.compile(
    r"\b(?:try_reflect|reflect|java_method)\W*\(", re.IGNORECASE
)
# The SQLSTATE classes for cardinality, data, syntax, unsupported features and raise_error.
_STATEMENT_ERROR_SQLSTATE_CLASSES = ("21", "22", "42", "0A", "P0")


class DisallowedStatementError(ValueError):
    """Raised when a statement does anything other than query the allowed views."""


def build_validated_query(
    spark: SparkSession, statement: str, allowed_views: Collection[str]
) -> DataFrame:
    """Validate a SQL statement and return it as a DataFrame.

    It may read only ``allowed_views``, and joins must be equi-joins unless one side has at most
    one row. Wrapping it in a subquery rules out commands. This guards against model mistakes;
    to defend against malicious SQL, also run the job with read-only credentials.
    """
    df = spark.sql(f"SELECT * FROM (\n{statement}\n)")
    query_execution = df._jdf.queryExecution()
    for node in _iter_plan_nodes(query_execution.analyzed()):
        node_type = node.nodeName()
        if node_type == "View":
            view_name = node.desc().identifier().unquotedString()
            if view_name.lower() not in allowed_views:
                raise DisallowedStatementError(
                    f"The statement reads {view_name}, which it may not."
                )
        elif node.children().isEmpty() and node_type not in _ALLOWED_LEAF_NODES:
            raise DisallowedStatementError(
                f"The statement reads a {node_type}, which it may not."
            )
        if node_type == "ScriptTransformation" or _CODE_EXECUTION_PATTERN.search(
            node.expressions().toString()
        ):
            raise DisallowedStatementError("The statement runs code of its own.")

    extract_join_keys = (
        spark._jvm.org.apache.spark.sql.catalyst.planning.ExtractEquiJoinKeys.unapply
    )
    for node in _iter_plan_nodes(query_execution.optimizedPlan()):
        if node.nodeName() == "Join" and extract_join_keys(node).isEmpty():
            row_limits = (side.maxRows() for side in (node.left(), node.right()))
            if not any(limit.isDefined() and limit.get() <= 1 for limit in row_limits):
                raise DisallowedStatementError(
                    "The statement pairs all rows of two tables."
                )
    return df


def is_statement_error(error: Exception) -> bool:
    """Return whether this is a non-retryable statement error, as opposed to a cluster failure."""
    if isinstance(error, DisallowedStatementError | AnalysisException):
        return True
    sql_state = error.getSqlState() if isinstance(error, PySparkException) else None
    return (sql_state or "").startswith(_STATEMENT_ERROR_SQLSTATE_CLASSES)


def _iter_plan_nodes(plan: JavaObject) -> Iterator[JavaObject]:
    """Yield the nodes of a plan and its subqueries without descending into views."""
    yield plan
    if plan.nodeName() != "View":
        for subplans in (plan.children(), plan.subqueries()):
            for index in range(subplans.size()):
                yield from _iter_plan_nodes(subplans.apply(index))
