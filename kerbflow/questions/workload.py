"""Analyse the fact table's query workload to identify aggregates worth materializing."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kerbflow.operators.ranking import top_k
from kerbflow.questions.screening import screen, statement_body

# Applied in order: mask string and numeric literals, normalize whitespace, collapse value lists.
_NORMALIZATION_RULES = (
    (r"'[^']*'|(?<![a-z0-9_])[0-9][0-9.]*", "?"),
    (r"\s{2,}|[\t-\r]", " "),
    (r"\?[?, ]*\?", "?"),
)


def top_statement_fingerprints(
    statements_df: DataFrame, column: str, k: int = 20
) -> DataFrame:
    """Return the ``k`` most common fingerprints among statements that pass validation.

    Statements share a fingerprint (``shape``) if they differ only in case, whitespace and literals.
    """
    valid_df = screen(statements_df, column).filter("is_valid")
    grouped = valid_df.groupBy(_fingerprint(F.col(column)).alias("shape"))
    return top_k(
        grouped.agg(F.count("*").alias("statements")), "statements", ["shape"], k
    )


def _fingerprint(statement: Column) -> Column:
    text = F.lower(statement_body(statement))
    for pattern, replacement in _NORMALIZATION_RULES:
        text = F.regexp_replace(text, pattern, replacement)
    return F.trim(text)
