"""Ad-hoc SQL over the gold tables: the data side of the question-answering assistant.

The gold tables are registered as temporary views under the names analysts use
(``factstream``, ``dimuser``, ``dimartist``, ``dimtrack``, ``dimdate``, plus
``*_current`` views of the current dimension versions). Query text is trimmed, a
trailing ``;`` is dropped, and the text is wrapped as ``SELECT * FROM (<text>)``, so
only a single query can run: statements such as ``DROP`` or ``INSERT`` fail to parse.
This guards against mistakes in generated SQL, not against a hostile author.

The result stays a DataFrame; nothing is collected here.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tessera.operators import changes
from tessera.plans import layers

#: View names of the gold tables.
VIEW_NAMES = {
    "factstream": "streams",
    "dimuser": "users",
    "dimartist": "artists",
    "dimtrack": "tracks",
    "dimdate": "dates",
}


def register_gold_views(spark: SparkSession, folder: str, prefix: str = "") -> list[str]:
    """Register the gold tables of ``folder`` (and current-version views)."""
    gold = layers.Gold(spark, folder)
    names = []
    for view, attr in VIEW_NAMES.items():
        df = getattr(gold, attr)
        df.createOrReplaceTempView(prefix + view)
        names.append(prefix + view)
        if view != "factstream":
            changes.current(df).createOrReplaceTempView(f"{prefix}{view}_current")
            names.append(f"{prefix}{view}_current")
    return names


def guarded_query_text(text: str) -> str:
    """The text as one wrapped query: trimmed, without a trailing semicolon."""
    body = text.strip()
    while body.endswith(";"):
        body = body[:-1].rstrip()
    if not body:
        raise ValueError("empty query")
    return f"SELECT * FROM (\n{body}\n)"


def execute_query(spark: SparkSession, text: str) -> DataFrame:
    """Run one query over the registered views and return its DataFrame."""
    return spark.sql(guarded_query_text(text))


#: The assistant's sample question "what is the average duration of Pop tracks?",
#: written as SQL over the gold views.
POP_DURATION_QUESTION = """
SELECT a.genre, count(*) AS track_count, avg(t.duration_sec) AS avg_duration_sec
FROM dimtrack_current t JOIN dimartist_current a ON t.artist_id = a.artist_id
WHERE a.genre = 'Pop'
GROUP BY a.genre;
"""


def sql_over_gold(spark: SparkSession, folder: str) -> DataFrame:
    """Answer the sample question through the ad-hoc SQL path."""
    register_gold_views(spark, folder)
    return execute_query(spark, POP_DURATION_QUESTION)
