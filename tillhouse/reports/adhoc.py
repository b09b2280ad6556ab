"""Ad hoc SQL queries over the Gold and model tables.

Query validation only guards against mistakes. Access control is left to storage permissions.
"""

import re

from pyspark.errors import ParseException
from pyspark.sql import DataFrame

from tillhouse.ml.registry import MODELS, REGISTRY_TABLE
from tillhouse.plans.catalog import GOLD_TABLES
from tillhouse.plans.warehouse import Warehouse

DEFAULT_ROW_CAP = 1000
QUERYABLE_TABLES = (*GOLD_TABLES, *MODELS, REGISTRY_TABLE)

# Analyzed plan nodes that would let a query run an external script or call a Java method.
_SIDE_EFFECT_PATTERN = re.compile(
    r'"class":"[\w.]+\.(ScriptTransformation|CallMethodViaReflection|TryReflect)"'
)


class DisallowedStatementError(ValueError):
    """Raised when a statement is not a single read-only query."""


def run_query(
    warehouse: Warehouse, sql: str, row_cap: int = DEFAULT_ROW_CAP
) -> DataFrame:
    """Run a read-only query, limited to ``row_cap`` rows unless it has a top-level LIMIT.

    The SQL is wrapped in parentheses, where Spark's grammar only accepts a query. DDL and DML
    therefore fail to parse, while keywords like ``update`` are still allowed in string literals.
    Functions are checked in the analyzed plan, regardless of how the query refers to them.
    """
    for name in set(QUERYABLE_TABLES).intersection(re.findall(r"\w+", sql.lower())):
        warehouse.table(name).createOrReplaceTempView(name)
    try:
        result = warehouse.spark.sql(f"(\n{sql.strip().rstrip(';')}\n)")
    except ParseException as error:
        raise DisallowedStatementError(
            f"Only a single read-only query is allowed: {error}"
        ) from error
    query_execution = result._jdf.queryExecution()
    if _SIDE_EFFECT_PATTERN.search(query_execution.analyzed().toJSON()):
        raise DisallowedStatementError(
            "A query may not run scripts or call Java methods."
        )
    logical_plan = query_execution.logical()
    while logical_plan.nodeName() == "UnresolvedWith":
        logical_plan = logical_plan.child()
    return result if logical_plan.nodeName() == "GlobalLimit" else result.limit(row_cap)
