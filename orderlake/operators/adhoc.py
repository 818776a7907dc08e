"""Ad-hoc SQL over the Gold tables.

The Gold tables are registered as temporary views under their own names.
A statement has to parse by itself and is then run as a named subquery, which
admits only queries: DDL, DML and multi-statement text fail instead of
changing the views.  This is not a sandbox; a query can still
name files.  The dialect is Spark SQL.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import CalendarIntervalType, DayTimeIntervalType, NullType, YearMonthIntervalType

GOLD_VIEWS = ["fact_orders", "dim_seller", "dim_product", "agg_seller_daily"]


def register_gold(spark: SparkSession, tables: dict) -> None:
    """Expose each Gold table to SQL under its own name."""
    for name, df in tables.items():
        df.createOrReplaceTempView(name)


def clean_statement(sql_text: str | None) -> str:
    """Statement text without surrounding white space and one trailing semicolon."""
    text = (sql_text or "").strip()
    if text.endswith(";"):
        text = text[:-1].rstrip()
    return text


def as_query(statement: str) -> str:
    """Wrap a statement so that only a single read-only query can parse."""
    return f"WITH asked AS (\n{statement}\n) SELECT * FROM asked"


def _first_line(exc: Exception) -> str:
    lines = [ln.strip() for ln in str(exc).splitlines() if ln.strip()]
    return f"{type(exc).__name__}: {lines[0] if lines else ''}"


@dataclass
class Answer:
    statement: str
    result: DataFrame | None
    error: str | None


def query_gold(spark: SparkSession, sql_text: str) -> Answer:
    """Run one statement over the registered views; return its result or its error."""
    statement = clean_statement(sql_text)
    if not statement:
        return Answer(statement, None, "empty statement")
    try:
        spark.sql(f"EXPLAIN\n{statement}")  # whole by itself, before anything is put around it
        return Answer(statement, spark.sql(as_query(statement)), None)
    except Exception as exc:  # analysis and parse errors are answers, not failures
        return Answer(statement, None, _first_line(exc))


def run_and_count(result: DataFrame, keep_at: str | None = None) -> int:
    """Run a query to the end, evaluating every column, and return its row count.

    With ``keep_at`` the result is written there as Parquet, its columns named
    by their place, since a query may name them alike; otherwise it goes to
    the noop sink.
    """
    observation = Observation()
    observed = result.observe(observation, F.count(F.lit(1)).alias("n"))
    if keep_at is None:
        observed.write.format("noop").mode("overwrite").save()
    else:
        renamed = observed.toDF(*[f"column_{i + 1}" for i in range(len(observed.columns))])
        storable = [
            F.col(f"`{f.name}`").cast("string").alias(f.name) if _not_storable(f.dataType) else F.col(f"`{f.name}`")
            for f in renamed.schema.fields
        ]
        renamed.select(*storable).write.mode("overwrite").parquet(keep_at)
    return observation.get["n"]


def _not_storable(dtype) -> bool:
    """Types a query may return that Parquet cannot hold; they are kept as text."""
    return isinstance(dtype, (NullType, DayTimeIntervalType, YearMonthIntervalType, CalendarIntervalType))


ANSWER_SCHEMA = "query_id bigint, question string, statement string, ok boolean, n_rows bigint, error string"


def answer_one(spark: SparkSession, query_id: int, question: str, sql_text: str, results_dir: str | None) -> tuple:
    """Run one saved question; return its answer row."""
    answer = query_gold(spark, sql_text)
    n_rows = None
    error = answer.error
    if answer.result is not None:
        keep_at = f"{results_dir}/query_id={query_id}" if results_dir else None
        try:
            n_rows = run_and_count(answer.result, keep_at)
        except Exception as exc:  # runtime errors (bad casts, ...) also fail the question
            error = _first_line(exc)
    return (query_id, question, answer.statement, error is None, n_rows if error is None else None, error)


def answer_questions(
    spark: SparkSession, questions: DataFrame, results_dir: str | None = None, parallel_jobs: int = 4
) -> DataFrame:
    """Run every saved question and report whether it ran and how many rows it gave.

    The statements are a small catalogue of analyst questions, so they are
    read to the driver; each statement then runs as its own Spark job, up
    to ``parallel_jobs`` at a time (the questions are independent).  With
    ``results_dir`` each result is kept as ``<results_dir>/query_id=<id>``.
    """
    todo = questions.select("query_id", "question", "sql_text").orderBy("query_id").collect()
    with ThreadPoolExecutor(max_workers=max(1, parallel_jobs)) as pool:
        rows = list(pool.map(lambda q: answer_one(spark, q.query_id, q.question, q.sql_text, results_dir), todo))
    return spark.createDataFrame(rows, ANSWER_SCHEMA)


def gold_catalog(spark: SparkSession, tables: dict) -> DataFrame:
    """Columns, types and row counts of the Gold tables, for people writing SQL."""
    register_gold(spark, tables)
    columns = spark.createDataFrame(
        [
            (name, f.name, i + 1, f.dataType.simpleString())
            for name, df in tables.items()
            for i, f in enumerate(df.schema.fields)
        ],
        "table_name string, column_name string, position int, data_type string",
    )
    counts = None
    for name, df in tables.items():
        c = df.agg(F.count(F.lit(1)).alias("table_rows")).select(F.lit(name).alias("table_name"), "table_rows")
        counts = c if counts is None else counts.unionByName(c)
    return columns.join(F.broadcast(counts), "table_name").orderBy("table_name", "position")
