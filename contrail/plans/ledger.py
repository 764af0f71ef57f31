"""Loading uploads as they arrive, each once, with a ledger of what was loaded.

The ledger holds, for every load of an upload, how many lines it had and which
ids its rows got.  Only uploads that it lacks, or that have more lines than it
says, are parsed.  Their rows are appended and the ledger is written last, so it
decides what counts: rows with ids beyond it come from a load that stopped half
way and are dropped before the next one.

Nothing in an upload tells how many lines it should have.  One whose lines were
still on their way is loaded with those it has; when more come, its rows are
replaced, while all other rows keep their ids.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from contrail.plans.loading import build_load, owner_id, parsed_uploads
from contrail.schemas import KINDS, ResultKind
from contrail.session import run_folder
from contrail.sources.store import ResultStore

LEDGER = "upload_ledger"
ENTRY = "upload_id long, kind string, lines long, first_id long, last_id long, load long"


def loaded_uploads(store: ResultStore) -> DataFrame:
    """The newest ledger entry of each upload."""
    if not store.exists(LEDGER):
        return store.spark.createDataFrame([], ENTRY)
    newest = F.max_by(F.struct("kind", "lines", "first_id", "last_id", "load"), "load").alias("e")
    return store.read(LEDGER).groupBy("upload_id").agg(newest).select("upload_id", "e.*")


def uploads_to_load(store: ResultStore, uploads: DataFrame, lines: DataFrame) -> DataFrame:
    """Uploads that are new or have got more lines, with what the ledger says of them."""
    arrived = lines.groupBy("upload_id").agg(F.count("*").alias("lines"))
    known = loaded_uploads(store).select("upload_id", F.col("lines").alias("known_lines"), "first_id", "last_id")
    return uploads.select("upload_id", "kind", "uploaded_at").join(arrived, "upload_id") \
        .join(known, "upload_id", "left").where("known_lines is null or lines > known_lines")


def _without_replaced(store: ResultStore, spec: ResultKind, todo: DataFrame, committed: int) -> None:
    """Drop rows of uploads that are loaded anew and of a load that never reached the ledger."""
    if store.exists(spec.table):
        old = todo.where("first_id is not null").select(F.explode(F.sequence("first_id", "last_id")).alias("id"))
        if store.largest_id(spec.table) > committed or not old.isEmpty():
            rows = store.read(spec.table).where(F.col("id") <= committed)
            store.replace(spec.table, rows.join(old, "id", "left_anti").select(*spec.schema.names))
    rejects = f"{spec.table}_rejects"
    if store.exists(rejects):
        before = store.read(rejects)
        if not before.join(todo, "upload_id", "left_semi").isEmpty():
            store.replace(rejects, before.join(todo, "upload_id", "left_anti"))


def load_arrivals(store: ResultStore, uploads: DataFrame, lines: DataFrame, owners: DataFrame) -> int:
    """Load every upload that is new or has grown; returns how many there were."""
    spark = store.spark
    path = run_folder(spark, "uploads-to-load")
    uploads_to_load(store, uploads, lines).write.parquet(path)
    todo = spark.read.parquet(path)
    counts = {r["kind"]: r["count"] for r in todo.groupBy("kind").count().collect()}  # one row for each kind
    if not counts:
        return 0
    user = owner_id(store, owners)
    parsed = parsed_uploads(todo, lines)
    ledger = store.read(LEDGER) if store.exists(LEDGER) else spark.createDataFrame([], ENTRY)
    marks = {r["kind"]: r for r in ledger.groupBy("kind").agg(F.max("last_id").alias("last_id")).collect()}
    load = (ledger.agg(F.max("load")).first()[0] or 0) + 1
    entries = None
    for kind in sorted(KINDS.keys() & counts.keys()):
        spec, own = KINDS[kind], todo.where(F.col("kind") == kind)
        after = store.issued(spec.table)
        _without_replaced(store, spec, own, int(marks[kind]["last_id"] or 0) if kind in marks else 0)
        result = build_load(todo, lines, kind, user, after, parsed=parsed)
        store.append(spec.table, result.loaded)
        store.record_issued(spec.table, max(after, store.largest_id(spec.table)))
        store.append(f"{spec.table}_rejects", result.rejected)
        entry = own.select("upload_id", "kind", "lines").join(result.ranges, "upload_id", "left") \
            .withColumn("load", F.lit(load).cast("long"))
        entries = entry if entries is None else entries.unionByName(entry)
    if entries is not None:
        store.append(LEDGER, entries)
    return sum(counts.values())
