"""User-defined functions, for logic that has to run as Python code.

Built-in expressions are preferred everywhere else. These functions take and return whole Arrow
arrays, so Python is called once per batch, and null and NaN stay distinct (a pandas Series would
fold null into NaN).
"""

from __future__ import annotations

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import functions as F


def square_udf():
    """A UDF returning x times x as a double; null stays null and NaN stays NaN."""

    @F.arrow_udf("double")
    def square(x: pa.Array) -> pa.Array:
        return pc.multiply(x, x)

    return square
