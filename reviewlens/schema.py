"""Schemas of the review data and of the analysis results."""

from __future__ import annotations

from pyspark.sql import types as T

REVIEW_COLUMNS = [
    "id", "product_id", "user_id", "profile_name", "helpful_num",
    "helpful_den", "score", "time", "summary", "text",
]

REVIEWS = T.StructType([
    T.StructField("id", T.StringType()),
    T.StructField("product_id", T.StringType()),
    T.StructField("user_id", T.StringType()),
    T.StructField("profile_name", T.StringType()),
    T.StructField("helpful_num", T.IntegerType()),
    T.StructField("helpful_den", T.IntegerType()),
    T.StructField("score", T.IntegerType()),
    T.StructField("time", T.LongType()),
    T.StructField("summary", T.StringType()),
    T.StructField("text", T.StringType()),
])

LINES = T.StructType([
    T.StructField("file_name", T.StringType()),
    T.StructField("line_no", T.LongType()),
    T.StructField("line", T.StringType()),
])
