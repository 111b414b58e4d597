"""Text sinks: key/value part files, ordered reports and tab-separated exports.

Every writer is one distributed ``write.text``; ordered outputs use a global
sort, so part files read in name order give the rows in order.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reviewlens.functions import format_list, format_number


def _text(c: str | F.Column) -> F.Column:
    return F.col(c) if isinstance(c, str) else c


def write_lines(lines: DataFrame, path: str, mode: str = "errorifexists") -> str:
    """Write a one-column DataFrame of text as part files; returns ``path``."""
    lines.write.mode(mode).text(path)
    return path


def key_value_lines(df: DataFrame, key: Sequence[str | F.Column], value: str | F.Column,
                    key_sep: str = " ") -> DataFrame:
    """Lines ``k1<key_sep>k2<TAB>value``."""
    k = F.concat_ws(key_sep, *[_text(c) for c in key])
    return df.select(F.concat(k, F.lit("\t"), _text(value)).alias("value"))


def ranked_lines(ranked: DataFrame, group: str) -> DataFrame:
    """'group product_id<TAB>avg_score' lines with unpadded averages."""
    return key_value_lines(ranked, [group, "product_id"], format_number("avg_score"))


def pair_lines(pairs: DataFrame) -> DataFrame:
    """'user1,user2<TAB>[p1, p2, p3]' lines."""
    return key_value_lines(pairs, ["user1", "user2"], format_list("product_ids"), key_sep=",")


def sorted_pair_lines(pairs: DataFrame) -> DataFrame:
    """'(user1 user2,[p1, p2, p3])' lines in (user1, user2) order."""
    text = F.concat(F.lit("("), F.col("user1"), F.lit(" "), F.col("user2"), F.lit(","),
                    format_list("product_ids"), F.lit(")"))
    return pairs.orderBy("user1", "user2").select(text.alias("value"))


def tier_lines(tiers: DataFrame, group: str) -> DataFrame:
    """'group avg_score [p1, p2]' lines ordered by group, then rank."""
    text = F.concat_ws(" ", F.col(group), format_number("avg_score"), format_list("product_ids"))
    return tiers.orderBy(group, "rank").select(text.alias("value"))


def tsv_lines(df: DataFrame, columns: Sequence[str], order_by: Sequence[str] | None = None) -> DataFrame:
    """Tab-separated lines; arrays become JSON ('["p1","p2"]'), doubles unpadded."""
    fields = []
    for name in columns:
        dtype = df.schema[name].dataType.typeName()
        if dtype == "array":
            fields.append(F.to_json(F.col(name)))
        else:
            fields.append(F.col(name).cast("string"))
    ordered = df.orderBy(*order_by) if order_by else df
    return ordered.select(F.concat_ws("\t", *fields).alias("value"))
