"""Ingestion jobs: from delivered files to converted per-source tables and the master.

The flow is discover -> skip what the manifest says is written -> decode ->
write each source's records to its own converted table -> log the outcome in the
manifest -> rebuild the master from every converted table -> publish the master as
the typed table that the dashboard queries read.

* The archive listing (names only) is checkpointed and drives the inventory,
  the skipped sources and the failed archives.  Each archive is opened once more,
  to decode the members still to convert, whatever their formats; the decoded
  records are checkpointed to the shared checkpoint folder.
* Converted tables are partitions (one folder per source) under a folder per
  run; the master takes, for each source, the run the manifest records.
* Manifest rows are appended only after the converted write has committed, so
  a source logged as written always has its table.
* Converted tables and the master live in separate folders, so no session is
  counted twice.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from plateia import versions
from plateia.functions.columns import calendar_date, whole_audience
from plateia.session import ensure_checkpoint_dir, path_exists, work_path
from plateia.sources import drops
from plateia.sources.exhibitions import AUDIENCE, CITY, START, STATE, TITLE, write_canonical
from plateia.sources.records import decode, readable, status_of
from plateia.sources.tables import read_table

# Text that reads as a missing value in CSV sources (the empty field included).
NULL_TOKENS = ["", "#N/A", "#N/A N/A", "#NA", "-1.#IND", "-1.#QNAN", "-NaN", "-nan", "1.#IND",
               "1.#QNAN", "<NA>", "N/A", "NA", "NULL", "NaN", "None", "n/a", "nan", "null"]

# Columns of the decoded session views.
CSV_COLUMNS = ["DT_INICIO_EXIBICAO", "TITULO_ORIGINAL", "TITULO_BRASIL", "CPB_ROE", "REGISTRO_SALA",
               "NOME_SALA", "MUNICIPIO_SALA_COMPLEXO", "UF_SALA_COMPLEXO", "PUBLICO"]
MASTER_COLUMNS = ["DT_INICIO_EXIBICAO", "TITULO_BRASIL", "UF_SALA_COMPLEXO", "MUNICIPIO_SALA_COMPLEXO",
                  "PUBLICO"]
PARQUET_COLUMNS = ["UF_SALA_COMPLEXO", "MUNICIPIO_SALA_COMPLEXO", "TITULO_BRASIL", "DT_INICIO_EXIBICAO",
                   "PUBLICO", "REGISTRO_SALA", "EXTRA_LOTE"]
REPORT_SCHEMA = "source_id string, format string, status string, row_count bigint, error string"
MANIFEST_SCHEMA = ("source_id string, format string, status string, row_count bigint, error string, "
                   "loaded_at timestamp_ntz")
# Converted tables: decoded records under run=<id>/source_key=<key>/.
CONVERTED_SCHEMA = ("source_id string, row_number bigint, fields map<string,string>, types map<string,string>, "
                    "format string, run string, source_key string")

def read_manifest(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "ingest_manifest")


def archive_listing(files: DataFrame) -> DataFrame:
    """Member names of the drops' archives (no bytes), checkpointed: it is small and
    every step of a run (inventory, skipped sources, failed archives) reads it."""
    ensure_checkpoint_dir(files.sparkSession)
    return drops.expand_archives(files, with_content=False).checkpoint()


def source_inventory(files: DataFrame, expanded: DataFrame) -> DataFrame:
    """Every file and readable member: ``source_id, path, member, name, stem, extension``."""
    return drops.all_sources(files, expanded).drop("content")


def written_sources(manifest: DataFrame) -> DataFrame:
    """Source ids the manifest records as written (repeats collapse)."""
    return manifest.where(F.col("status") == "written").select("source_id").distinct()


def pending(sources: DataFrame, manifest: DataFrame) -> DataFrame:
    """Ingestible sources with no ``written`` manifest row."""
    return sources.join(written_sources(manifest), "source_id", "left_anti")


def decode_all(files: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Decode every source in the files: (records as read, status).

    One job decodes all formats and its output is checkpointed to the shared
    checkpoint folder; records and status are read from it, so the bytes are
    decoded once and a lost executor does not redo the decoding.
    """
    ensure_checkpoint_dir(files.sparkSession)
    decoded = decode(files).checkpoint()
    return readable(decoded), status_of(decoded)


def known_values(records: DataFrame) -> DataFrame:
    """Records with the missing-value tokens of CSV text as NULL; other formats have values of their own for it."""
    return records.withColumn("fields", F.when(F.col("format") == "csv", null_tokens(F.col("fields"))).otherwise(F.col("fields")))


def null_tokens(fields: Column) -> Column:
    """Read the missing-value tokens of CSV text as NULL."""
    return F.transform_values(fields, lambda k, v: F.when(~v.isin(NULL_TOKENS), v))


def outcome(status: DataFrame) -> DataFrame:
    """Report rows from decode status: failed, empty or written."""
    state = (F.when(F.col("error").isNotNull(), F.lit("failed"))
              .when(F.col("rows") == 0, F.lit("empty")).otherwise(F.lit("written")))
    count = F.when(F.col("error").isNotNull(), F.lit(None)).otherwise(F.col("rows"))
    return status.select("source_id", "format", state.alias("status"), count.cast("bigint").alias("row_count"),
                         F.when(F.col("error").isNotNull(), F.coalesce(F.col("error"), F.lit("failed")))
                          .alias("error"))


def write_converted(records: DataFrame, root: str, run: str) -> None:
    """Store each source's records, as read, in its own folder, under this run's folder.

    A source converted again by a later run (after a stop before its manifest
    row was written) gets a new folder; the master only takes the run that
    the manifest records, so nothing is overwritten and nothing counted twice.
    Large sources are written by several tasks.
    """
    keyed = records.withColumn("source_key", F.substring(F.sha2(F.col("source_id"), 256), 1, 20))
    (keyed.hint("rebalance", "source_key").write.mode("errorifexists")
          .partitionBy("source_key").parquet(f"{root}/run={run}"))


def stored_names(names: list[str], taken: tuple[str, ...] = ("source_id",)) -> dict[str, str]:
    """The column that stores each name: the name itself, unless an earlier one differs only in case.

    Spark finds columns whatever their case, so ``Titulo`` beside ``TITULO`` is stored as
    ``Titulo (2)``; the stored column's metadata keep its exact name.
    """
    used, found = {name.lower() for name in taken}, {}
    for name in names:
        own, repeat = name, 1
        while own.lower() in used:
            repeat += 1
            own = f"{name} ({repeat})"
        used.add(own.lower())
        found[name] = own
    return found


def master_rows(records: DataFrame, columns: list[str]) -> DataFrame:
    """Align records by exact column name: one column per name, NULL where a source lacks it.

    Every column is text except ``PUBLICO``, read as a double; a timestamp that
    starts a session is given to the second.
    """
    cols = [F.col("source_id")]
    for name, stored in stored_names(columns).items():
        value = F.col("fields").getItem(name)
        if name == AUDIENCE:
            value = value.try_cast("double")
        if name == START:
            value = F.when(F.col("types").getItem(name) == "timestamp", F.substring(value, 1, 19)).otherwise(value)
        cols.append(value.alias(stored, metadata={"name": name}))
    return records.select(*cols)


def column_names(records: DataFrame) -> list[str]:
    """The master's own columns, then all other names across records (one row per name)."""
    names = [r[0] for r in records.select(F.explode(F.map_keys("fields"))).distinct().collect()]
    front = list(MASTER_COLUMNS)
    return front + sorted(n for n in names if n not in front)


def aligned_master(records: DataFrame) -> DataFrame:
    """Stored records aligned by column name into master rows; they are read twice, for the names and for the rows."""
    return master_rows(known_values(records), column_names(records))


def write_master(records: DataFrame, root: str) -> None:
    """Store the master built from stored ``records`` as the next version at ``root``."""
    rows = aligned_master(records)
    versions.write_next(records.sparkSession, root, rows.write.mode("errorifexists").parquet)


def read_master(spark: SparkSession, root: str) -> DataFrame | None:
    """The latest committed master at ``root``."""
    return versions.read_latest(spark, root)


# --- jobs -------------------------------------------------------------------------

def discover_sources_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every delivered file and archive member with name, stem and extension."""
    files = drops.read_drop_files(spark, data_dir)
    expanded = drops.expand_archives(files, with_content=False)
    return source_inventory(files, expanded)


def expand_zip_members_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every file member of every delivered archive, with its uncompressed bytes."""
    return drops.zip_members(drops.read_drop_files(spark, data_dir))


def pending_sources_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingestible sources that no earlier run has written: ``source_id, format``."""
    files = drops.read_drop_files(spark, data_dir)
    inventory = source_inventory(files, drops.expand_archives(files, with_content=False))
    return pending(drops.ingestible(inventory), read_manifest(spark, data_dir)).select("source_id", "format")


def stem_collisions_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingestible sources sharing a file stem (outputs named by stem would collide)."""
    files = drops.read_drop_files(spark, data_dir)
    inventory = drops.ingestible(source_inventory(files, drops.expand_archives(files, with_content=False)))
    return (inventory.groupBy("stem")
                     .agg(F.count(F.lit(1)).alias("sources"),
                          F.sort_array(F.collect_list("source_id")).alias("source_ids"))
                     .where(F.col("sources") >= 2))


def decoded_values(spark: SparkSession, data_dir: str, fmt: str | None = None) -> DataFrame:
    """Records of every delivered source, or of those in one format, with missing values as NULL."""
    files = drops.read_drop_files(spark, data_dir)
    if fmt is not None:
        files = files.where(drops.is_zip(F.col("path")) | (drops.extension(drops.file_name(F.col("path"))) == fmt))
    records, _ = decode_all(files)
    return known_values(records if fmt is None else records.where(F.col("format") == fmt))


def decode_csv_drops_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Records of every CSV source, columns aligned by header name, tokens read as NULL."""
    return decoded_values(spark, data_dir, "csv").select(
        "source_id", "row_number", *[F.col("fields").getItem(c).alias(c) for c in CSV_COLUMNS])


def decode_json_drops_job(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    """Items of every JSON document inside delivered archives, nested objects flattened into columns.

    All members of the items are stored at ``out`` (default: a fresh folder under the
    shared checkpoint folder), each in a column of its own; the session columns are returned.
    """
    out = out or work_path(spark, "json-items")
    records = decoded_values(spark, data_dir, "json")
    names = stored_names(["source_id", "item", *[c for c in column_names(records) if c not in ("source_id", "item")]], ())
    members = [F.col("fields").getItem(name).alias(stored, metadata={"name": name})
               for name, stored in names.items() if name not in ("source_id", "item")]
    records.select("source_id", F.col("row_number").alias("item"), *members).write.parquet(out)
    stored = spark.read.parquet(out)
    column = lambda name: F.col(f"`{names[name]}`") if name in names else F.lit(None).cast("string")
    return stored.select(
        "source_id", "item", *[column(c).alias(c) for c in ("DT_INICIO_EXIBICAO", "TITULO_ORIGINAL", "TITULO_BRASIL", "CPB_ROE")],
        column("SALA.REGISTRO").try_cast("bigint").alias("SALA_REGISTRO"), column("SALA.NOME").alias("SALA_NOME"),
        *[column(c).alias(c) for c in ("MUNICIPIO_SALA_COMPLEXO", "UF_SALA_COMPLEXO")],
        column("PUBLICO").try_cast("double").alias("PUBLICO"),
        F.from_json(column("GENEROS"), "array<string>").alias("GENEROS"), column("OBSERVACAO").alias("OBSERVACAO"))


def decode_xlsx_drops_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """First-sheet rows of every workbook inside delivered archives, typed."""
    f = F.col("fields")
    return decoded_values(spark, data_dir, "xlsx").select(
        "source_id", "row_number",
        F.to_timestamp_ntz(f.getItem("DT_INICIO_EXIBICAO"), F.lit("yyyy-MM-dd HH:mm:ss")).alias("DT_INICIO_EXIBICAO"),
        *[f.getItem(c).alias(c) for c in ("TITULO_ORIGINAL", "TITULO_BRASIL", "CPB_ROE")],
        f.getItem("REGISTRO_SALA").try_cast("double").cast("bigint").alias("REGISTRO_SALA"),
        *[f.getItem(c).alias(c) for c in ("NOME_SALA", "MUNICIPIO_SALA_COMPLEXO", "UF_SALA_COMPLEXO")],
        f.getItem("PUBLICO").try_cast("double").alias("PUBLICO"))


def decode_parquet_members_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows of the Parquet files inside delivered archives, reconciled by column name."""
    f = F.col("fields")
    typed = {
        "DT_INICIO_EXIBICAO": f.getItem("DT_INICIO_EXIBICAO").try_cast("timestamp_ntz"),
        "PUBLICO": f.getItem("PUBLICO").try_cast("double"),
        "REGISTRO_SALA": f.getItem("REGISTRO_SALA").try_cast("bigint"),
    }
    return decoded_values(spark, data_dir, "parquet").select(
        "source_id", *[typed.get(c, f.getItem(c)).alias(c) for c in PARQUET_COLUMNS])


def build_master_job(spark: SparkSession, data_dir: str, out: str | None = None,
                     refresh: bool = False) -> DataFrame:
    """Union every decodable source by column name into the master session table.

    The master is created once at ``out`` (default: a fresh folder under the
    shared checkpoint folder); an existing master is returned unchanged unless
    ``refresh`` is set.
    """
    out = out or work_path(spark, "master")
    if refresh or versions.latest(spark, out) is None:
        records, _ = decode_all(drops.read_drop_files(spark, data_dir))
        write_master(records, out)
    return read_master(spark, out).select("source_id", *MASTER_COLUMNS)


def published(master: DataFrame) -> DataFrame:
    """Canonical columns of master rows, and the ``reason`` why a row can't be published.

    Days are read from ``yyyy-MM-dd`` or ``dd/MM/yyyy``, alone or with a time of day.  The reason is
    'day' if the start is no such text or names no real date and time, else 'audience' if the
    admissions are no number, infinite or negative.
    """
    iso = F.regexp_replace(START, r"^(\d{2})/(\d{2})/(\d{4})", "$3-$2-$1")
    day = calendar_date(F.regexp_replace(iso, r"^(.{10} \d{2}:\d{2})\z", "$1:00"))
    audience = F.col(AUDIENCE)
    reason = (F.when(F.col(START).isNotNull() & day.isNull(), "day")
               .when(F.isnan(audience) | (F.abs(audience) == float("inf")) | (audience < 0), "audience"))
    rows = master.select("source_id", START, F.col(TITLE).alias("title"), day.alias("day"), F.col(STATE).alias("state"),
                         F.col(CITY).alias("city"), whole_audience(audience).alias("audience"), reason.alias("reason"))
    kept = F.col("reason").isNull()
    return rows.withColumns({name: F.when(kept, F.col(name)) for name in ("day", "audience")})


def publish_master_job(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    """Turn the delivered files into the canonical table that dashboard queries read.

    Accepted rows go to ``out/canonical`` (read it with ``read_canonical_table``), the others
    with their reason to ``out/quarantine``; every master row is in exactly one of them.
    """
    out = out or work_path(spark, "published")
    rows = published(build_master_job(spark, data_dir, f"{out}/master"))
    write_canonical(rows.where("reason is null").drop("reason"), f"{out}/canonical")
    rows.where("reason is not null").write.mode("errorifexists").parquet(f"{out}/quarantine")
    accepted = spark.read.schema(rows.drop("reason").schema).parquet(f"{out}/canonical").drop("month")
    rejected = spark.read.schema(rows.schema).parquet(f"{out}/quarantine")
    return accepted.withColumn("reason", F.lit(None).cast("string")).unionByName(rejected)


def ingest(spark: SparkSession, files: DataFrame, manifest: DataFrame, out: str,
           formats=("csv", "json", "parquet", "xlsx"), loose_only: bool = False,
           loaded_at: dt.datetime | None = None, batch_id: int | None = None) -> DataFrame:
    """Run one ingestion pass and return its report (one row per source).

    ``out`` receives ``converted/run=<id>/`` (one folder per source),
    ``manifest/`` (log rows of written and failed sources, with their run) and
    the master.  A plain pass appends to the manifest log and stores a new
    version of ``master/`` built from every converted source the log records
    as written.  A streaming pass (``batch_id`` set) stores its log rows and
    its sources' master rows under ``batch=<id>`` (a replayed batch writes a
    new attempt that readers ignore once one is committed), so each source
    reaches the master exactly once.  Nothing is overwritten or deleted.
    """
    run = uuid.uuid4().hex[:16]
    archives_in = files.where(~F.lit(loose_only))
    listing = archive_listing(archives_in)
    inventory = drops.ingestible(drops.all_sources(files.drop("content"), listing))
    inventory = inventory.where(F.col("format").isin(*formats))
    if loose_only:
        inventory = inventory.where(F.col("member").isNull())
    done = written_sources(manifest)
    skipped = (inventory.join(done, "source_id", "left_semi")
                        .select("source_id", "format", F.lit("skipped").alias("status"),
                                F.lit(None).cast("bigint").alias("row_count"),
                                F.lit(None).cast("string").alias("error")))
    wanted = (inventory.join(done, "source_id", "left_anti").groupBy("path")
                       .agg(F.collect_set("source_id").alias("wanted")))
    records, status = decode_all(files.select("path", "content").join(wanted, "path"))
    report = outcome(status)
    write_converted(records, f"{out}/converted", run)
    archives = drops.failed_archives(listing).select(
        "source_id", "format", F.lit("failed").alias("status"), F.lit(None).cast("bigint").alias("row_count"),
        "error")
    if loose_only:
        archives = archives.where(F.lit(False))
    archives = archives.join(done, "source_id", "left_anti")
    full = report.unionByName(archives).unionByName(skipped)
    stamp = loaded_at or dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)
    log = (report.unionByName(archives).where(F.col("status").isin("written", "failed"))
                 .withColumn("loaded_at", F.lit(stamp).cast("timestamp_ntz"))
                 .withColumn("run", F.lit(run)))
    if batch_id is None:
        log.write.mode("append").parquet(f"{out}/manifest")
        mine = spark.read.parquet(f"{out}/manifest").where(F.col("status") == "written").select("source_id", "run")
        converted = (spark.read.schema(CONVERTED_SCHEMA).parquet(f"{out}/converted")
                          .join(mine, ["source_id", "run"], "left_semi"))
        write_master(converted.drop("source_key", "run"), f"{out}/master")
    else:
        converted = (spark.read.schema(CONVERTED_SCHEMA).parquet(f"{out}/converted")
                          .where(F.col("run") == run).drop("source_key", "run"))
        versions.write_batch(aligned_master(converted), f"{out}/master_batches", batch_id)
        versions.write_batch(log, f"{out}/manifest", batch_id)
    return full


def ingest_landing(spark: SparkSession, landing: str, out: str, manifest: str | None = None) -> DataFrame:
    """Ingest the files below a landing folder (read with ``binaryFile``).

    ``manifest`` names a stored manifest table; by default the log this job
    keeps in ``out/manifest`` is used, so reruns skip what earlier runs wrote.
    """
    files = drops.scan_landing(spark, landing)
    if manifest is not None:
        known = spark.read.parquet(manifest)
    elif path_exists(spark, f"{out}/manifest"):
        known = spark.read.parquet(f"{out}/manifest")
    else:
        known = spark.createDataFrame([], MANIFEST_SCHEMA)
    return ingest(spark, files, known, out)


def ingest_drops_job(spark: SparkSession, data_dir: str, out: str | None = None,
                     manifest: DataFrame | None = None) -> DataFrame:
    """Ingest new files and archive members, skip written ones, report every source."""
    out = out or work_path(spark, "ingest")
    manifest = manifest if manifest is not None else read_manifest(spark, data_dir)
    report = ingest(spark, drops.read_drop_files(spark, data_dir), manifest, out)
    return report.select("source_id", "format", "status", "row_count", "error")


def convert_loose_csvs_job(spark: SparkSession, data_dir: str, out: str | None = None,
                           manifest: DataFrame | None = None) -> DataFrame:
    """Convert loose CSV files to one stored table each, skipping converted ones."""
    out = out or work_path(spark, "loose_csv")
    manifest = manifest if manifest is not None else read_manifest(spark, data_dir)
    report = ingest(spark, drops.read_drop_files(spark, data_dir), manifest, out, formats=("csv",),
                    loose_only=True)
    return report.select("source_id", "status", "row_count", "error")


def _widen(types: Column) -> Column:
    """Common type of a set of per-source types: integers widen to double, mixed to string."""
    def only(pattern: str) -> Column:
        return F.forall(types, lambda t: t.rlike(pattern))

    integer = r"^(int|tinyint|smallint|bigint|int8|int16|int32|int64|uint.*)$"
    number = r"^(int|tinyint|smallint|bigint|int8|int16|int32|int64|uint.*|double|float|decimal.*)$"
    stamp = r"^(timestamp.*)$"
    return (F.when(only(integer), F.lit("bigint"))
             .when(only(number), F.lit("double"))
             .when(only(stamp), F.lit("timestamp"))
             .when(F.size(types) > 0, F.lit("string")))


def reconciled_schema_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per column name across decoded sources: how many sources carry it, the types they
    store, the common type they widen to, and the type the master table stores."""
    records, _ = decode_all(drops.read_drop_files(spark, data_dir))
    per_source = (records.select("source_id", F.explode("types").alias("column", "type"))
                         .where(F.col("type") != "void")
                         .distinct())
    agg = per_source.groupBy("column").agg(
        F.countDistinct("source_id").alias("sources"),
        F.sort_array(F.collect_set("type")).alias("source_types"))
    stored = F.when(F.col("column") == "PUBLICO", F.lit("double")).otherwise(F.lit("string"))
    return agg.select("column", _widen(F.col("source_types")).alias("common_type"),
                      stored.alias("master_type"), "sources", "source_types")
