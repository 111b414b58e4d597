"""Parsing landed review lines into typed rows, with a quarantine of bad lines.

A landed line holds ten tab-separated fields by position, with no quoting:
id, product_id, user_id, profile_name, helpful_num, helpful_den, score, time,
summary, text. One trailing carriage return is dropped. Missing fields are
null and extra fields are ignored, so a short or long line keeps every field
in place. Integer fields accept an optional '-' and ASCII digits only.

Everything here is a column expression over a DataFrame of
``(file_name, line_no, line)``: parsing runs in generated code, one pass,
with no row ever leaving the JVM.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reviewlens.functions import field, literal_pattern, present, strict_int
from reviewlens.schema import REVIEW_COLUMNS

TEXT_FIELDS = REVIEW_COLUMNS
INT_FIELDS = {"helpful_num": "int", "helpful_den": "int", "score": "int", "time": "bigint"}

# Quarantine reasons, in the order the checks apply.
REASONS = ("missing_product", "missing_user", "bad_score", "bad_time")


def strip_cr(line: F.Column | str) -> F.Column:
    """The line without one trailing carriage return."""
    c = F.col(line) if isinstance(line, str) else line
    return F.regexp_replace(c, r"\r\z", "")


def split_review_line(lines: DataFrame, line_col: str = "line") -> DataFrame:
    """Add the ten raw text fields of each line, by position, as strings."""
    parts = F.split(strip_cr(line_col), "\t", -1)
    return lines.select("*", *[field(parts, i).alias(name) for i, name in enumerate(TEXT_FIELDS)])


def reject_reason(require_time: bool = True) -> F.Column:
    """First failing check of a split line, or null when the line is valid."""
    reason = (
        F.when(~present("product_id"), F.lit("missing_product"))
        .when(~present("user_id"), F.lit("missing_user"))
        .when(strict_int("score", "int").isNull(), F.lit("bad_score"))
    )
    if require_time:
        reason = reason.when(strict_int("time", "bigint").isNull(), F.lit("bad_time"))
    return reason


def typed_fields() -> list[F.Column]:
    """The ten review columns typed: integers parsed strictly, text kept exactly."""
    return [
        strict_int(name, INT_FIELDS[name]).alias(name) if name in INT_FIELDS else F.col(name)
        for name in REVIEW_COLUMNS
    ]


def parse_review_lines(lines: DataFrame, require_time: bool = True) -> DataFrame:
    """Every line with its raw fields and ``reason`` (null when valid).

    ``require_time=False`` accepts lines whose time is not a valid integer,
    for analyses that do not use time.
    """
    return split_review_line(lines).withColumn("reason", reject_reason(require_time))


def ingest_review_lines(lines: DataFrame, require_time: bool = True) -> DataFrame:
    """Typed review rows of every valid line, keyed by ``file_name, line_no``."""
    parsed = parse_review_lines(lines, require_time)
    return parsed.where(F.col("reason").isNull()).select("file_name", "line_no", *typed_fields())


def review_line_rejects(lines: DataFrame, require_time: bool = True) -> DataFrame:
    """Lines failing validation, as given, with the first failing check."""
    parsed = parse_review_lines(lines, require_time)
    return parsed.where(F.col("reason").isNotNull()).select("file_name", "line_no", "line", "reason")


def typed_reviews(lines: DataFrame, on_bad: str = "fail", require_time: bool = True) -> DataFrame:
    """The ten typed review columns from lines; bad lines raise or are dropped.

    ``on_bad="fail"`` raises at execution time on the first invalid line,
    naming its file, number (or how it begins, if lines have no numbers) and reason; ``"drop"`` leaves invalid lines out.
    """
    parsed = parse_review_lines(lines, require_time)
    if on_bad == "drop":
        return parsed.where(F.col("reason").isNull()).select(*typed_fields())
    if on_bad != "fail":
        raise ValueError("on_bad must be 'fail' or 'drop'")
    which = F.col("line_no") if "line_no" in lines.columns else F.substring("line", 1, 80)
    message = F.format_string("invalid review line %s:%s (%s)", F.col("file_name"), which, F.col("reason"))
    # A filter keeps the check in the plan whatever columns a caller selects.
    checked = parsed.where(F.when(F.col("reason").isNotNull(), F.raise_error(message)).otherwise(F.lit(True)))
    return checked.select(*typed_fields())


def review_lines_as_table(lines: DataFrame) -> DataFrame:
    """Every line as ten text columns by position, without validation."""
    return split_review_line(lines).select("file_name", "line_no", *TEXT_FIELDS)


def landing_file_audit(lines: DataFrame) -> DataFrame:
    """Per landed file: lines, valid and invalid lines, span of valid review times."""
    parsed = parse_review_lines(lines)
    valid = F.col("reason").isNull()
    valid_time = F.when(valid, strict_int("time", "bigint"))
    return parsed.groupBy("file_name").agg(
        F.count(F.lit(1)).alias("n_lines"),
        F.count(F.when(valid, 1)).alias("n_valid"),
        F.count(F.when(~valid, 1)).alias("n_invalid"),
        F.min(valid_time).alias("min_time"),
        F.max(valid_time).alias("max_time"),
    )


def redelivered_review_lines(lines: DataFrame) -> DataFrame:
    """Valid line texts landing two or more times, with the files holding them."""
    parsed = parse_review_lines(lines).where(F.col("reason").isNull())
    return (parsed.groupBy(strip_cr("line").alias("line"))
            .agg(F.count(F.lit(1)).alias("n_copies"),
                 F.sort_array(F.collect_set("file_name")).alias("file_names"))
            .where(F.col("n_copies") >= 2))


def explode_list(df: DataFrame, col: str, sep: str = "&", out: str = "item") -> DataFrame:
    """One row per non-empty item of a ``sep``-delimited text column, other columns kept.

    The empty item after a trailing separator yields nothing.
    """
    items = F.split(F.col(col), literal_pattern(sep), -1)
    others = [c for c in df.columns if c != col]
    return df.select(*others, F.explode(items).alias(out)).where(F.col(out) != "")


def explode_liker_pair_lines(lines: DataFrame) -> DataFrame:
    """One row per pair piece of saved liker-pair lines: file, line, users, product.

    A line is ``u1,u2&u1,u3&...&<TAB>product_id``. Lines with no tab were cut
    short and are skipped; empty pieces yield nothing; a piece splits at its
    first comma. The product is everything after the first tab, kept exactly.
    """
    tab = F.instr(F.col("line"), "\t")
    whole = lines.where(tab > 0).select(
        "file_name", "line_no",
        F.substring_index(F.col("line"), "\t", 1).alias("pair_list"),
        F.expr("substring(line, instr(line, '\t') + 1)").alias("product_id"),
    )
    pieces = explode_list(whole, "pair_list", "&", out="piece")
    comma = F.instr(F.col("piece"), ",")
    return pieces.select(
        "file_name", "line_no",
        F.when(comma > 0, F.expr("substring(piece, 1, instr(piece, ',') - 1)"))
        .otherwise(F.col("piece")).alias("user1"),
        F.when(comma > 0, F.expr("substring(piece, instr(piece, ',') + 1)")).alias("user2"),
        "product_id",
    )
