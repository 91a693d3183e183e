"""Strict parsing of lines that should each contain one JSON object."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, MapType, StructType

_STANDARD_JSON = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}


def with_json_object(
    df: DataFrame, input_col: str, schema: StructType | MapType, output_col: str
) -> DataFrame:
    """Parse ``input_col`` into ``output_col``, giving null unless it is one complete JSON object.

    ``from_json`` stops after the first value, so it would accept two concatenated lines or an
    object with trailing garbage. Parsing the line as the only element of an array makes the parser
    check what follows. An unmatched ``]`` could close that array early, so the few lines that
    contain ``]`` are also checked by appending a sentinel element that the parser must reach.
    """
    line = F.col(input_col)
    elements = F.col(output_col)
    parsed = F.from_json(
        F.concat(F.lit("["), line, F.lit("]")), ArrayType(schema), _STANDARD_JSON
    )
    reaches_sentinel = (
        F.json_array_length(F.concat(F.lit("["), line, F.lit(",0]"))) == 2
    )
    is_complete = (F.size(elements) == 1) & (~line.contains("]") | reaches_sentinel)
    return df.withColumn(output_col, parsed).withColumn(
        output_col, F.when(is_complete, F.get(elements, 0))
    )
