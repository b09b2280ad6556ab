import pytest

from tests.compare import collect_rows
from tillhouse.reports.adhoc import DisallowedStatementError, run_query


@pytest.mark.parametrize(
    "sql, rows",
    [
        ("SELECT * FROM dim_time", 1000),
        ("select * from DIM_TIME limit 1500;", 1500),
        ("WITH days AS (SELECT * FROM dim_time) SELECT * FROM days LIMIT 1200", 1200),
        ("SELECT * FROM dim_time ORDER BY date_key LIMIT 1100 OFFSET 5", 1100),
        ("SELECT * FROM (SELECT * FROM dim_time LIMIT 2000)", 1000),
        ("SELECT 'drop table reflect' AS text FROM dim_time -- LIMIT 5", 1000),
    ],
)
def test_default_limit_applies_only_without_top_level_limit(odd_warehouse, sql, rows):
    assert len(collect_rows(run_query(odd_warehouse, sql))) == rows


# These test statements must be rejected; none of them is executed.
@pytest.mark.parametrize(
    "sql",
    [
        "DROP VIEW dim_time",
        "DELETE FROM dim_time",
        "CREATE TABLE copy AS SELECT * FROM dim_time",
        "WITH days AS (SELECT * FROM dim_time) INSERT INTO dim_time SELECT * FROM days",
        "FROM dim_time INSERT INTO dim_time SELECT *",
        "SELECT 1; DROP VIEW dim_time",
        "SET spark.sql.shuffle.partitions = 1",
        "SELECT TRANSFORM(date_key) USING 'cat' FROM dim_time",
        "SELECT (SELECT REFLECT('java.util.UUID', 'randomUUID'))",
        "WITH ids AS (SELECT java_method('java.util.UUID', 'randomUUID')) SELECT * FROM ids",
        "SELECT IDENTIFIER('java_method')('java.lang.Math', 'abs', -1)",
        "SELECT 1 WHERE 1 IN (SELECT IDENTIFIER('try_' || 'reflect')('java.lang.Math', 'abs', 1))",
        "SELECT (SELECT IDENTIFIER('reflect')('java.lang.Math', 'abs', 1)) FROM dim_time",
    ],
)
def test_rejects_anything_but_a_single_read_only_query(odd_warehouse, sql):
    with pytest.raises(DisallowedStatementError):
        run_query(odd_warehouse, sql)
