"""Upkeep of stored prediction rows: edits, deletions, audits and listings.

Edits and deletions return a new version of the table rather than changing
files in place.  Requests are reduced to one row per target before they meet
the table, so the join never multiplies rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from contrail.functions.sql import strip_sql
from contrail.functions.text import is_integer_literal, strip
from contrail.schemas import LABEL_MAX, TEXT_MAX
from contrail.sources.tables import PREDICTION_COLUMNS

EDITABLE = ("text", "actual_sentiment", "predicted_sentiment", "correct")


def winning_edits(predictions: DataFrame, corrections: DataFrame) -> DataFrame:
    """The valid update request that wins for each (target_id, column_name).

    Valid: action exactly 'update', an existing target and an editable column;
    for ``correct`` the trimmed value must be a whole number (sign, digits).
    The latest request wins, ties going to the larger correction_id.
    """
    ids = predictions.select(F.col("id").alias("target_id"))
    value = F.col("new_value")
    flag = F.when(is_integer_literal(strip(value)), strip(value).try_cast("int"))
    valid = (corrections
             .where((F.col("action") == "update") & F.col("column_name").isin(*EDITABLE))
             .withColumn("flag", flag)
             .where((F.col("column_name") != "correct") | F.col("flag").isNotNull())
             .join(ids, "target_id", "left_semi"))
    return (valid.groupBy("target_id", "column_name")
            .agg(F.max_by(F.struct("new_value", "flag"),
                          F.struct("requested_at", "correction_id")).alias("win")))


def apply_edits(predictions: DataFrame, corrections: DataFrame) -> DataFrame:
    """Every prediction row with the winning edits applied; other columns unchanged."""
    wins = winning_edits(predictions, corrections)
    per_row = wins.groupBy("target_id").agg(*[
        F.max(F.when(F.col("column_name") == c, F.col("win"))).alias(f"e_{c}") for c in EDITABLE])
    joined = predictions.join(per_row, predictions["id"] == per_row["target_id"], "left")
    cols = []
    for c in PREDICTION_COLUMNS:
        if c in EDITABLE:
            edit = F.col(f"e_{c}")
            new = edit["flag"] if c == "correct" else edit["new_value"]
            cols.append(F.when(edit.isNotNull(), new).otherwise(F.col(c)).alias(c))
        else:
            cols.append(F.col(c))
    return joined.select(*cols)


def delete_requested(predictions: DataFrame, corrections: DataFrame) -> DataFrame:
    """Prediction rows whose id is not the target of any delete request."""
    doomed = corrections.where(F.col("action") == "delete").select(F.col("target_id").alias("id"))
    return predictions.join(doomed, "id", "left_anti")


def deleted_owner_ids(owners: DataFrame, usernames: set[str] | frozenset[str]) -> DataFrame:
    return owners.where(F.col("username").isin(*sorted(usernames))).select("owner_id")


def cascade_delete(tables: dict[str, DataFrame], usernames: set[str] | frozenset[str]) -> dict[str, DataFrame]:
    """Remove the owners named exactly in ``usernames`` and every row they own.

    Expects owners, predictions, uploads, upload_lines and corrections; returns
    the remaining rows of each.  Upload lines go with their uploads.
    """
    gone = deleted_owner_ids(tables["owners"], usernames)

    def keep(name: str) -> DataFrame:
        df = tables[name]
        return df.join(gone, "owner_id", "left_anti").select(*df.columns)

    out = {name: keep(name) for name in ("owners", "predictions", "uploads", "corrections")}
    gone_uploads = tables["uploads"].join(gone, "owner_id", "left_semi").select("upload_id")
    out["upload_lines"] = tables["upload_lines"].join(gone_uploads, "upload_id", "left_anti")
    return out


def find_orphans(predictions: DataFrame, owners: DataFrame) -> DataFrame:
    """Prediction rows pointing at an owner that does not exist."""
    return (predictions.select("id", "owner_id")
            .join(owners.select("owner_id"), "owner_id", "left_anti")
            .select("id", "owner_id"))


def validate_predictions(predictions: DataFrame) -> DataFrame:
    """One row per (id, check) failed: missing values, over-long text or labels,
    and flags other than 0 and 1.  Lengths count Unicode code points."""
    checks = F.array(
        F.when(F.col("text").isNull() | F.col("actual_sentiment").isNull()
               | F.col("predicted_sentiment").isNull() | F.col("correct").isNull(),
               F.lit("missing_value")),
        F.when(F.char_length("text") > TEXT_MAX, F.lit("text_too_long")),
        F.when((F.char_length("actual_sentiment") > LABEL_MAX)
               | (F.char_length("predicted_sentiment") > LABEL_MAX), F.lit("label_too_long")),
        F.when(F.col("correct").isNotNull() & ~F.col("correct").isin(0, 1),
               F.lit("flag_not_binary")),
    )
    return (predictions.select("id", F.explode(F.filter(checks, lambda c: c.isNotNull())).alias("check")))


def count_rows(tables: dict[str, DataFrame]) -> DataFrame:
    """Row count of each named table, repeated rows included."""
    parts = [df.agg(F.count("*").alias("rows")).select(F.lit(name).alias("table_name"), "rows")
             for name, df in tables.items()]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def list_page(predictions: DataFrame, page: int = 0, size: int = 100) -> DataFrame:
    """One page of the listing, newest id first, with 1-based positions.

    Only the first (page + 1) x size rows are kept (a top-k), so the ranking
    window runs over a bounded set.
    """
    if page < 0 or size <= 0:
        raise ValueError("page must be >= 0 and size > 0")
    top = predictions.orderBy(F.desc("id")).limit((page + 1) * size)
    ranked = top.withColumn("position", F.row_number().over(Window.orderBy(F.desc("id"))).cast("long"))
    return ranked.where(F.col("position") > page * size).select(
        "position", "id", "tier", "text", "actual_sentiment", "predicted_sentiment", "correct")


def list_with_owner(predictions: DataFrame, owners: DataFrame) -> DataFrame:
    """Prediction rows with their owner's username; rows without an owner are left out."""
    return (predictions.join(owners.select("owner_id", "username"), "owner_id")
            .select("id", "username", "tier", "text", "actual_sentiment",
                    "predicted_sentiment", "correct"))


def rename_high_columns(predictions: DataFrame) -> DataFrame:
    """High-tier rows under the renamed column names; values unchanged."""
    return predictions.where(F.col("tier") == "high").select(
        "id", F.col("owner_id").alias("user_id"), F.col("text").alias("Text"),
        F.col("actual_sentiment").alias("Actual_Sentiment"),
        F.col("predicted_sentiment").alias("Predicted_Sentiment"),
        F.col("correct").alias("Correct"))


FIND_ORPHANS_SQL = """
SELECT id, owner_id FROM predictions p
WHERE NOT EXISTS (SELECT 1 FROM owners o WHERE o.owner_id = p.owner_id)
"""

VALIDATE_PREDICTIONS_SQL = """
SELECT id, 'missing_value' AS "check" FROM predictions
WHERE text IS NULL OR actual_sentiment IS NULL OR predicted_sentiment IS NULL OR correct IS NULL
UNION ALL SELECT id, 'text_too_long' FROM predictions WHERE length(text) > 2000
UNION ALL SELECT id, 'label_too_long' FROM predictions
WHERE length(actual_sentiment) > 50 OR length(predicted_sentiment) > 50
UNION ALL SELECT id, 'flag_not_binary' FROM predictions WHERE correct IS NOT NULL AND correct NOT IN (0, 1)
"""

COUNT_ROWS_SQL = """
SELECT 'owners' AS table_name, CAST(count(*) AS BIGINT) AS rows FROM owners
UNION ALL SELECT 'predictions', count(*) FROM predictions
UNION ALL SELECT 'uploads', count(*) FROM uploads
UNION ALL SELECT 'upload_lines', count(*) FROM upload_lines
UNION ALL SELECT 'corrections', count(*) FROM corrections
"""

LIST_PAGE_SQL = """
SELECT * FROM (
  SELECT CAST(row_number() OVER (ORDER BY id DESC) AS BIGINT) AS position, id, tier, text,
         actual_sentiment, predicted_sentiment, correct FROM predictions)
WHERE position BETWEEN 1 AND 100
"""

LIST_WITH_OWNER_SQL = """
SELECT p.id, o.username, p.tier, p.text, p.actual_sentiment, p.predicted_sentiment, p.correct
FROM predictions p JOIN owners o ON o.owner_id = p.owner_id
"""

DELETE_REQUESTED_SQL = """
SELECT * FROM predictions
WHERE id NOT IN (SELECT target_id FROM corrections WHERE action = 'delete')
"""

CASCADE_DELETE_SQL = """
SELECT * FROM predictions
WHERE owner_id NOT IN (SELECT owner_id FROM owners WHERE username IN ('temp_import'))
"""

RENAME_HIGH_SQL = """
SELECT id, owner_id AS user_id, text AS "Text", actual_sentiment AS "Actual_Sentiment",
       predicted_sentiment AS "Predicted_Sentiment", correct AS "Correct"
FROM predictions WHERE tier = 'high'
"""

APPLY_EDITS_SQL = f"""
WITH v AS (
  SELECT *, CASE WHEN column_name = 'correct' THEN TRY_CAST({strip_sql('new_value')} AS INTEGER) END AS flag
  FROM corrections
  WHERE action = 'update'
    AND column_name IN ('text', 'actual_sentiment', 'predicted_sentiment', 'correct')
    AND target_id IN (SELECT id FROM predictions)
    AND (column_name <> 'correct'
         OR (regexp_full_match({strip_sql('new_value')}, '[+-]?[0-9]+')
             AND TRY_CAST({strip_sql('new_value')} AS INTEGER) IS NOT NULL))),
w AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY target_id, column_name
                                 ORDER BY requested_at DESC, correction_id DESC) AS rn FROM v)
  WHERE rn = 1)
SELECT p.id, p.owner_id, p.tier, p.tweet_id,
  CASE WHEN t.target_id IS NOT NULL THEN t.new_value ELSE p.text END AS text,
  CASE WHEN a.target_id IS NOT NULL THEN a.new_value ELSE p.actual_sentiment END AS actual_sentiment,
  CASE WHEN s.target_id IS NOT NULL THEN s.new_value ELSE p.predicted_sentiment END AS predicted_sentiment,
  CASE WHEN c.target_id IS NOT NULL THEN c.flag ELSE p.correct END AS correct,
  p.loaded_at
FROM predictions p
LEFT JOIN w t ON t.target_id = p.id AND t.column_name = 'text'
LEFT JOIN w a ON a.target_id = p.id AND a.column_name = 'actual_sentiment'
LEFT JOIN w s ON s.target_id = p.id AND s.column_name = 'predicted_sentiment'
LEFT JOIN w c ON c.target_id = p.id AND c.column_name = 'correct'
"""
