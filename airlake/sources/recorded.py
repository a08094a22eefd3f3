"""A provider that answers from recorded responses.

It stands in for the history service in dry runs and when history is rebuilt from
an archive.  Like airlake.sources.fetch.http_provider() it is a function from
requests to answers, both DataFrames.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from airlake.sources.fetch import Provider
from airlake.sources.responses import RAW_LIST_SCHEMA, coordinate_text, has_list


def _quoted(text: Column) -> Column:
    return F.coalesce(F.concat(F.lit('"'), text, F.lit('"')), F.lit("null"))


def recorded_provider(responses: DataFrame) -> Provider:
    """Answers with all recorded readings of exactly the requested site whose time
    lies in the window, both ends included.

    The body is a JSON array with one object for each recorded body, which has
    that body's coordinates and its readings in the window.  A site without a
    successful response gets no answer: status and body are null."""
    known = responses.where(has_list()).select(
        "location",
        coordinate_text(F.col("body"), "lon").alias("lon"),
        coordinate_text(F.col("body"), "lat").alias("lat"),
        F.from_json("body", RAW_LIST_SCHEMA)["list"].alias("elements"),
    )

    def answer(requests: DataFrame) -> DataFrame:
        keys = ["location", "window_start", "window_end"]
        time = lambda e: F.get_json_object(e, "$.dt").try_cast("bigint")
        found = F.filter("elements", lambda e: time(e).between(F.col("window_start"), F.col("window_end")))
        part = F.concat(
            F.lit('{"coord":{"lon":'), _quoted(F.col("lon")), F.lit(',"lat":'), _quoted(F.col("lat")),
            F.lit('},"list":['), F.array_join(found, ","), F.lit("]}"),
        )
        parts = requests.select(*keys).join(known, "location", "left").withColumn("part", F.when(F.col("elements").isNotNull(), part))
        answers = parts.groupBy(*keys).agg(F.collect_list("part").alias("parts"))
        answered = F.size("parts") > 0
        return answers.select(
            *keys,
            F.current_timestamp().alias("requested_at"),
            F.when(answered, 200).alias("http_status"),
            F.when(answered, F.concat(F.lit("["), F.array_join("parts", ","), F.lit("]"))).alias("body"),
        )

    return answer
