"""Run ad hoc, read-only Spark SQL against the fact table."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from kerbflow.questions.screening import screen, statement_body
from kerbflow.schema import FACT_TABLE
from kerbflow.sources.stored_facts import read_facts
from kerbflow.sources.warehouse import Warehouse

LISTING_COLUMNS = (
    "trip_type",
    "pickup_datetime",
    "dropoff_datetime",
    "pickup_zone",
    "dropoff_zone",
    "trip_distance",
    "total_amount",
)
LISTING_ROWS = 100

# Leaf nodes of an analyzed plan that do not read a table: constants, ranges and CTE references.
_INLINE_RELATION_TYPES = {
    "CTERelationRef",
    "LocalRelation",
    "OneRowRelation",
    "Range",
    "ResolvedInlineTable",
    "UnionLoopRef",
}


class StatementRefused(ValueError):
    """Raised when a statement is rejected before execution; ``reason`` identifies the cause."""

    def __init__(self, reason: str):
        super().__init__(f"statement refused: {reason}")
        self.reason = reason


def require_read_only(spark: SparkSession, statement: str | None) -> str:
    """Return the statement body to run, or raise :class:`StatementRefused` if validation fails."""
    sql_text = F.lit(statement).cast("string")
    columns = {"sql": sql_text, "body": statement_body(sql_text)}
    validation = screen(
        spark.range(1, numPartitions=1).withColumns(columns), "sql"
    ).first()
    if not validation.is_valid:
        raise StatementRefused(validation.reason)
    return validation.body


def run_select(warehouse: Warehouse, statement: str) -> DataFrame:
    """Validate ``statement``, run it on the stored ``trips_analytics`` and return all rows."""
    body = require_read_only(warehouse.spark, statement)
    return FactSession(warehouse).run(body)


class FactSession:
    """An isolated session that copies the caller's config and exposes only the fact table."""

    def __init__(self, warehouse: Warehouse):
        self._spark = warehouse.spark.newSession()
        conf = self._spark.conf
        for key, value in warehouse.spark.conf.getAll.items() - conf.getAll.items():
            if conf.isModifiable(key):
                conf.set(key, value)
        # Substituting variables such as ${env:HOME} would change the SQL after validation.
        conf.set("spark.sql.variable.substitute", "false")
        facts = read_facts(Warehouse(self._spark, warehouse.root))
        facts.createTempView(FACT_TABLE)
        [self._table] = _collect_relations(facts)

    def run(self, body: str) -> DataFrame:
        """Run an already validated statement, rejecting it if it reads any other table."""
        result = self._spark.sql(body)
        if not all(
            relation.sameResult(self._table) for relation in _collect_relations(result)
        ):
            raise StatementRefused("other_table")
        return result


def list_trips(
    facts: DataFrame, condition: Column | str, limit: int = LISTING_ROWS
) -> DataFrame:
    """Return up to ``limit`` arbitrary trips matching ``condition``, stopping the scan early."""
    return facts.filter(condition).select(*LISTING_COLUMNS).limit(limit)


def _collect_relations(df: DataFrame) -> list:
    """Return every table relation in the analyzed plan, including those in nested subqueries."""

    def to_list(scala_seq) -> list:
        return [scala_seq.apply(index) for index in range(scala_seq.size())]

    plan = df._jdf.queryExecution().analyzed()
    return [
        leaf
        for query in (plan, *to_list(plan.subqueriesAll()))
        for leaf in to_list(query.collectLeaves())
        if leaf.nodeName() not in _INLINE_RELATION_TYPES
    ]
