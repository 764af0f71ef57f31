"""Owners: the people under whose name results are stored."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from contrail.functions.sql import strip_sql
from contrail.functions.text import strip


def get_or_create(owners: DataFrame, username: str) -> tuple[DataFrame, int, bool]:
    """Find the owner named exactly ``username``, adding one if there is none.

    Returns (owner_id, username) rows, the owner's id and whether a row was
    added (id = highest owner_id + 1, or 1 for no owners).  Several owners
    with the name are an error.  Only one aggregate row reaches the driver.
    """
    stats = owners.agg(
        F.count_if(F.col("username") == F.lit(username)).alias("matches"),
        F.max(F.when(F.col("username") == F.lit(username), F.col("owner_id"))).alias("found"),
        F.max("owner_id").alias("top"),
    ).first()
    rows = owners.select("owner_id", "username")
    if stats["matches"] > 1:
        raise ValueError(f"{stats['matches']} owners are named {username!r}")
    if stats["matches"] == 1:
        return rows, int(stats["found"]), False
    new_id = int(stats["top"] or 0) + 1
    added = owners.sparkSession.createDataFrame([(new_id, username)], "owner_id long, username string")
    return rows.unionByName(added), new_id, True


def username_clashes(owners: DataFrame) -> DataFrame:
    """Usernames that differ only in case or surrounding spaces.

    One row per normal form (trimmed, lower-cased) shared by two or more
    owners, with their ids ascending and usernames in the same order.
    Each group holds the owners of one name, a small list by nature.
    """
    pairs = F.array_sort(F.collect_list(F.struct("owner_id", "username")))
    return (owners.select(F.lower(strip("username")).alias("name"), "owner_id", "username")
            .groupBy("name").agg(pairs.alias("pairs"), F.count("*").alias("n"))
            .where(F.col("n") >= 2)
            .select("name",
                    F.transform("pairs", lambda p: p["owner_id"]).alias("owner_ids"),
                    F.transform("pairs", lambda p: p["username"]).alias("usernames")))


def attach_owner(lines: DataFrame, uploads: DataFrame, owners: DataFrame) -> DataFrame:
    """Every uploaded line with its upload's owner id and username (null if unknown)."""
    by_upload = uploads.select("upload_id", "owner_id")
    names = owners.select("owner_id", "username")
    return (lines.select("upload_id", "line_no")
            .join(by_upload, "upload_id", "left")
            .join(names, "owner_id", "left")
            .select("upload_id", "line_no", "owner_id", "username"))



USERNAME_CLASHES_SQL = f"""
WITH o AS (SELECT lower({strip_sql('username')}) AS name, owner_id, username FROM owners)
SELECT name, list(owner_id ORDER BY owner_id) AS owner_ids, list(username ORDER BY owner_id) AS usernames
FROM o GROUP BY name HAVING count(*) >= 2
"""

ATTACH_OWNER_SQL = """
SELECT l.upload_id, l.line_no, u.owner_id, o.username
FROM upload_lines l LEFT JOIN uploads u USING (upload_id) LEFT JOIN owners o ON o.owner_id = u.owner_id
"""
