import pytest


@pytest.fixture(scope="module")
def table(spark):
    """Return 600 labelled rows with two numeric columns (one with nulls) and two categoricals (3 and 200 values)."""
    return spark.range(600).selectExpr(
        "id AS row_id",
        "pmod(hash(id), 2) AS label",
        "double(id % 17) AS full",
        "if(id % 5 = 0, NULL, double(id % 23)) AS gappy",
        "string(id % 3) AS few",
        "string(id % 200) AS many",
    )
