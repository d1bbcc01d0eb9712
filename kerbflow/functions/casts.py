"""Safe casts that return null for invalid values instead of failing the job."""

from pyspark.sql.types import (
    DataType,
    DateType,
    DoubleType,
    FloatType,
    IntegralType,
    LongType,
    NumericType,
    StringType,
    TimestampNTZType,
    TimestampType,
)

# Spark's built-in casts also accept "NaN", "inf", "1f" or a bare year, all invalid in trip data.
_NUMBER_PATTERN = r"\A[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d{1,3})?\z"
_TIMESTAMP_PATTERN = r"\A\d{4}-\d\d-\d\d[ T]\d\d:\d\d:\d\d(\.\d+)?\z"


def coerce(expr: str, source_type: DataType, target_type: DataType) -> str:
    """Build SQL that casts ``expr`` to ``target_type``, yielding null on failure.

    Integer casts round half away from zero. Strings must be a plain number or a full timestamp,
    ignoring surrounding spaces. Returns a SQL string so it can be used in view definitions.
    """
    if source_type == target_type:
        return expr
    match target_type:
        case StringType():
            return f"cast({expr} AS string)"
        case DoubleType():
            return f"try_cast({_as_number(expr, source_type)} AS double)"
        case LongType() if isinstance(source_type, IntegralType):
            return f"cast({expr} AS bigint)"
        case LongType() if isinstance(source_type, (FloatType, DoubleType)):
            # A plain cast would truncate fractions and clamp 2^63 to the maximum long.
            return f"if({expr} < pow(2, 63), try_cast(round({expr}) AS bigint), NULL)"
        case LongType():
            return f"try_cast(try_cast({_as_number(expr, source_type)} AS decimal(20, 0)) AS bigint)"
        case TimestampNTZType():
            return _as_timestamp_ntz(expr, source_type)
    raise TypeError(f"no conversion to {target_type.simpleString()}")


def _as_number(expr: str, source_type: DataType) -> str:
    return (
        expr
        if isinstance(source_type, NumericType)
        else _null_unless_matches(expr, _NUMBER_PATTERN)
    )


def _as_timestamp_ntz(expr: str, source_type: DataType) -> str:
    if isinstance(source_type, DateType):
        return f"cast({expr} AS timestamp_ntz)"
    if isinstance(source_type, TimestampType):
        # Writers without a timezone-naive type store wall-clock time as if it were UTC.
        return f"(TIMESTAMP_NTZ '1970-01-01' + INTERVAL 1 MICROSECOND * unix_micros({expr}))"
    return (
        f"try_cast({_null_unless_matches(expr, _TIMESTAMP_PATTERN)} AS timestamp_ntz)"
    )


def _null_unless_matches(expr: str, pattern: str) -> str:
    trimmed = f"trim(cast({expr} AS string))"
    return f"if({trimmed} RLIKE r'{pattern}', {trimmed}, NULL)"
