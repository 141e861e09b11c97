"""CSV folders that give back every text as it was written.

Blanks, quotes, backslashes and line breaks survive.  A null is an empty field, an empty text is a
pair of quotes, and the reader tells them apart.  Texts may span lines, so one task reads a file from
its start to its end; ``ROWS_PER_FILE`` keeps files small enough for that.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructType

FORMAT = {"header": "true", "dateFormat": "yyyy-MM-dd", "quote": '"', "escape": '"',
          "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false"}
ROWS_PER_FILE = 2_000_000
# Stands for an empty text while a file is read; Unicode reserves it for internal use, so no text consists of it.
EMPTY = "\uffff"


def write_csv(rows: DataFrame, path: str) -> None:
    """Write ``rows`` as a new CSV folder with headers, or replace the one that an earlier run wrote."""
    rows.write.mode("overwrite").options(**FORMAT, maxRecordsPerFile=ROWS_PER_FILE).csv(path)


def read_csv(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Rows of a folder of ``write_csv``; a missing folder raises ``FileNotFoundError``, a damaged file fails the job."""
    try:
        rows = spark.read.schema(schema).options(**FORMAT, multiLine="true", emptyValue=EMPTY, mode="FAILFAST").csv(path)
    except AnalysisException as err:
        if err.getCondition() == "PATH_NOT_FOUND":
            raise FileNotFoundError(path) from err
        raise
    texts = [f.name for f in schema if isinstance(f.dataType, StringType)]
    return rows.withColumns({c: F.when(F.col(c) == EMPTY, "").otherwise(F.col(c)) for c in texts})
