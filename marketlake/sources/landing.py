"""The landing area: one JSON envelope file per accepted API response.

Files live at ``<root>/<dataset>/<SYMBOL>_<stamp>.json``, where the dataset
is the lower-cased API function. An envelope holds four metadata fields and
the response payload::

    {"_ingested_at": "20240102T210000Z", "_source": "market_api",
     "_function": "OVERVIEW", "_symbol": "AAA", "data": {...}}

The area is handled as a table of ``(path, content)``, where ``path`` is
relative to the root: ``read_landing`` lists a real folder that way, and the
same rules then apply to any such table. Only ``<dataset>/<name>.json``
directly under a known dataset folder is eligible for loading; temporary
files, archives, other folders and other extensions are ignored.
"""

from __future__ import annotations

import re

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlake.functions import format_compact, has_key, is_json, object_keys, read_fields
from marketlake.sources.raw import BRONZE_COLUMNS, row_digest
from marketlake.sources.tables import small_table

# Datasets the loader knows: folder name -> API function.
DATASETS = {"overview": "OVERVIEW", "time_series_daily": "TIME_SERIES_DAILY"}
ENVELOPE_KEYS = ["_ingested_at", "_source", "_function", "_symbol", "data"]
ENVELOPE_SCHEMA = "_ingested_at string, _source string, _function string, _symbol string, data string"
LANDING_SCHEMA = "path string, content string"

# How much one task reads of files whose sizes are known, and how much of them it passes on at once.
TASK_BYTES, BATCH_BYTES = 64 << 20, 8 << 20
# Tasks that share the files of a listed folder, for each core.
TASKS_PER_CORE = 4


def _local(root: str) -> str:
    """A filesystem path for ``root`` given as a plain path or a file: URI."""
    return re.sub(r"^file:(//)?", "", root.rstrip("/")) or "/"


def stored_name(path) -> F.Column:
    """The path a landing file is stored under: a leading ``_`` or ``.`` of its name is percent-encoded."""
    return F.regexp_replace(F.regexp_replace(path, "(^|/)_([^/]*)$", "$1%5F$2"), r"(^|/)\.([^/]*)$", "$1%2E$2")


def landed_name(path) -> F.Column:
    """The path of a landing file from the one it is stored under."""
    return F.regexp_replace(F.regexp_replace(path, "(^|/)%5F([^/]*)$", "$1_$2"), "(^|/)%2E([^/]*)$", "$1.$2")


def read_landing(spark: SparkSession, root: str, written: DataFrame | None = None) -> DataFrame:
    """List every file under ``root`` as ``(path, content)``, paths relative.

    With ``written``, a stored result of ``write_landing``, just those files are
    read and no folder is listed, which one machine would have to do alone.

    A missing folder reads as an empty area. Spark does not list files whose
    names start with ``_`` or ``.``; ``write_landing`` stores such names in
    another form, which is turned back here, and those of other writers are
    read on their own if they can be loaded.
    """
    if written is not None:
        size = written.agg(F.sum("bytes")).first()[0] or 0
        tasks = max(spark.sparkContext.defaultParallelism, size // TASK_BYTES)
        names = written.select(stored_name(F.col("path")).alias("path")).repartition(tasks, "path")
        return _relative(_read_files(names, _qualified(spark, root)))
    try:
        files = (
            spark.read.format("binaryFile")
            .option("recursiveFileLookup", "true")
            .load(root)
            .select("path", "content")
        )
    except AnalysisException as err:
        if "PATH_NOT_FOUND" in str(err) or "Path does not exist" in str(err):
            return spark.createDataFrame([], LANDING_SCHEMA)
        raise
    base = re.escape(_local(root))
    files = files.withColumn("path", F.regexp_extract("path", f"{base}/(.*)$", 1))
    # Spark takes every small file for megabytes, and would start a task for each few of them.
    files = files.coalesce(TASKS_PER_CORE * spark.sparkContext.defaultParallelism)
    target = _qualified(spark, root)
    return _relative(files.unionByName(_read_files(_hidden_files(spark, target), target)))


def _relative(files: DataFrame) -> DataFrame:
    """Landing files from those stored, whose paths are relative and whose contents are bytes."""
    return files.select(landed_name(F.col("path")).alias("path"), F.decode("content", "UTF-8").alias("content"))


def _qualified(spark: SparkSession, root: str) -> str:
    """``root`` with its file system, as Arrow names it."""
    context = spark.sparkContext
    folder = context._jvm.org.apache.hadoop.fs.Path(root.rstrip("/"))
    target = folder.getFileSystem(context._jsc.hadoopConfiguration()).makeQualified(folder).toString()
    # Arrow knows Hadoop's S3 schemes by their plain name.
    return re.sub("^s3[an]:", "s3:", target)


def _hidden_files(spark: SparkSession, target: str) -> DataFrame:
    """Files in the dataset folders that Spark's readers pass over because of their names, relative to ``target``.

    Each folder is listed by a task when the result is read.
    """

    def hidden(batches):
        import re as _re

        import pyarrow as pa
        import pyarrow.fs as pafs

        if "://" in target and not target.startswith("file:"):
            fs, base = pafs.FileSystem.from_uri(target)
        else:
            fs, base = pafs.LocalFileSystem(), _re.sub(r"^file:(//)?", "", target)
        for batch in batches:
            for folder in batch["folder"].to_pylist():
                found = fs.get_file_info(pafs.FileSelector(f"{base}/{folder}", allow_not_found=True))
                names = [file.base_name for file in found if file.type == pafs.FileType.File]
                names = [f"{folder}/{name}" for name in names if name[0] in "_." and name.endswith(".json")]
                yield pa.record_batch([pa.array(names, pa.string())], ["path"])

    return small_table(spark, [(folder,) for folder in DATASETS], "folder string").mapInArrow(hidden, "path string")


def _read_files(names: DataFrame, target: str) -> DataFrame:
    """Read the files ``path`` under the folder ``target`` in tasks, as ``(path, content)``."""
    limit = BATCH_BYTES

    def read(batches):
        import re as _re

        import pyarrow as pa
        import pyarrow.fs as pafs

        if "://" in target and not target.startswith("file:"):
            fs, base = pafs.FileSystem.from_uri(target)
        else:
            fs, base = pafs.LocalFileSystem(), _re.sub(r"^file:(//)?", "", target)

        def rows(paths, contents):
            return pa.record_batch([pa.array(paths, pa.string()), pa.array(contents, pa.binary())], ["path", "content"])

        for batch in batches:
            paths, contents, size = [], [], 0
            for path in batch["path"].to_pylist():
                with fs.open_input_file(f"{base}/{path}") as file:
                    contents.append(file.read())
                paths.append(path)
                size += len(contents[-1])
                if size >= limit:
                    yield rows(paths, contents)
                    paths, contents, size = [], [], 0
            yield rows(paths, contents)

    return names.mapInArrow(read, "path string, content binary")


def classify_paths(landing: DataFrame) -> DataFrame:
    """Add ``folder``, ``reason`` and ``loadable`` to each landing file."""
    path = F.col("path")
    folder = F.when(path.contains("/"), F.substring_index(path, "/", 1))
    rest = F.substring(path, F.length(folder) + 2, 1 << 30)
    reason = (
        F.when(folder.isNull() | ~folder.isin(*DATASETS), F.lit("unknown_folder"))
        .when(rest.contains("/"), F.lit("nested"))
        .when(~path.endswith(".json"), F.lit("wrong_extension"))
        .otherwise(F.lit("eligible"))
    )
    return landing.withColumn("folder", folder).withColumn("reason", reason).withColumn(
        "loadable", F.col("reason") == "eligible"
    )


def read_envelopes(landing: DataFrame) -> DataFrame:
    """Parse each eligible landing file with the envelope schema and validate it.

    ``status`` is ``ok``, ``invalid_json`` (envelope columns NULL) or
    ``missing_key`` when an envelope key is absent; a JSON null counts as
    present. ``data_json`` is the payload as compact JSON text.
    """
    eligible = classify_paths(landing).where("loadable")
    valid = is_json("content")
    keys = object_keys("content")
    complete = F.lit(True)
    for k in ENVELOPE_KEYS:
        complete = complete & F.coalesce(F.array_contains(keys, F.lit(k)), F.lit(False))
    env = F.from_json("content", ENVELOPE_SCHEMA)
    # Read as text, a JSON string loses its quotes and null becomes NULL; an array of one keeps them.
    data = F.from_json("content", "data variant")["data"]
    scalar = F.when(F.schema_of_variant(data).isin("STRING", "VOID"), F.to_json(data))
    parsed = eligible.select(
        "path",
        F.col("folder").alias("dataset"),
        valid.alias("_valid"),
        complete.alias("_complete"),
        env.alias("_env"),
        scalar.alias("_scalar"),
    )
    status = (
        F.when(~F.col("_valid"), F.lit("invalid_json"))
        .when(~F.col("_complete"), F.lit("missing_key"))
        .otherwise(F.lit("ok"))
    )
    def field(k):
        return F.when(F.col("_valid"), F.col("_env")[k])

    return parsed.select(
        "path",
        "dataset",
        field("_ingested_at").alias("ingested_at"),
        field("_source").alias("source"),
        field("_function").alias("function"),
        field("_symbol").alias("symbol"),
        F.coalesce(F.when(F.col("_valid"), F.col("_scalar")), field("data")).alias("data_json"),
        status.alias("status"),
    )


def envelope_rows(envelopes: DataFrame) -> DataFrame:
    """Raw rows from validated envelopes; an invalid envelope fails the job.

    Returns ``dataset``, ``path`` and the five raw columns.
    """
    bad = F.col("status") != "ok"
    guard = F.raise_error(F.concat(F.lit("landing file cannot be loaded ("), F.col("status"), F.lit("): "), F.col("path")))
    return envelopes.select(
        "dataset",
        "path",
        F.when(bad, guard).otherwise(F.col("ingested_at")).cast("string").alias("ingested_at"),
        "source",
        "function",
        "symbol",
        F.col("data_json").alias("raw_json"),
    )


# ------------------------------------------------------------- responses

TRIAGE_OUTCOMES = ["http_error", "invalid_json", "api_error", "rate_limited", "accepted"]


def triage_responses(responses: DataFrame) -> DataFrame:
    """Label each API response, first match wins.

    ``http_error`` (status 400 or above), ``invalid_json``, ``api_error``
    (top-level key ``Error Message``), ``rate_limited`` (top-level key
    ``Note``, whatever its value), else ``accepted``. ``message`` says why a
    response was rejected.
    """
    body = F.col("body")
    valid = is_json(body)

    def text(key):
        return read_fields(body, key)[key]

    outcome = (
        F.when(F.col("http_status") >= 400, F.lit("http_error"))
        .when(~valid, F.lit("invalid_json"))
        .when(has_key(body, "Error Message"), F.lit("api_error"))
        .when(has_key(body, "Note"), F.lit("rate_limited"))
        .otherwise(F.lit("accepted"))
    )
    message = (
        F.when(outcome == "http_error", F.concat(F.lit("HTTP "), F.col("http_status").cast("string")))
        .when(outcome == "invalid_json", F.lit("body is not valid JSON"))
        .when(outcome == "api_error", F.coalesce(text("Error Message"), F.lit("Error Message")))
        .when(outcome == "rate_limited", F.coalesce(text("Note"), F.lit("Note")))
    )
    return responses.withColumn("outcome", outcome).withColumn("message", message)


def landing_path(function, symbol, fetched_at) -> F.Column:
    """``<lower-cased function>/<symbol>_<compact UTC stamp>.json``."""
    return F.concat(F.lower(function), F.lit("/"), symbol, F.lit("_"), format_compact(fetched_at), F.lit(".json"))


def with_landing_paths(triaged: DataFrame) -> DataFrame:
    """Add ``landed_path`` to accepted responses (NULL for rejected ones)."""
    return triaged.withColumn(
        "landed_path",
        F.when(F.col("outcome") == "accepted", landing_path(F.col("function"), F.col("symbol"), F.col("fetched_at"))),
    )


def landing_files_from(triaged: DataFrame, source: str = "market_api") -> DataFrame:
    """One ``(path, content)`` envelope per landing path of accepted responses.

    When responses share a path, the one fetched later (then the larger
    request id) is kept. Content is pretty-printed JSON.
    """
    accepted = with_landing_paths(triaged).where(F.col("outcome") == "accepted")
    newest = accepted.groupBy(F.col("landed_path").alias("path")).agg(
        F.max_by(F.struct("fetched_at", "function", "symbol", "body"), F.struct("fetched_at", "request_id")).alias("r")
    )
    stamp = format_compact(F.col("r.fetched_at"))
    return newest.select("path", _envelope(stamp, F.lit(source), F.col("r.function"), F.col("r.symbol"), F.col("r.body")).alias("content"))


def _envelope(stamp: F.Column, source: F.Column, function: F.Column, symbol: F.Column, body: F.Column) -> F.Column:
    """The text of a landing file."""
    fields = [c.alias(key) for c, key in zip((stamp, source, function, symbol), ENVELOPE_KEYS)]
    # The body goes in as it came, so nothing in it can stop a response from landing.
    head = F.regexp_replace(
        F.to_json(F.struct(*fields), {"pretty": "true", "ignoreNullFields": "false"}), r"\s*\}$", ',\n  "data" : '
    )
    return F.concat(head, F.trim(body), F.lit("\n}"))


def landing_files_of(tagged: DataFrame) -> DataFrame:
    """One ``(path, content)`` landing file per distinct raw row, from which a load makes that row again.

    ``tagged`` holds raw rows with valid payloads and their ``table_name``.
    File names end in a digest of the row, so rows that share symbol and stamp
    get files of their own.
    """

    def plain(column: str) -> F.Column:
        return F.left(F.regexp_replace(column, "[^A-Za-z0-9]+", "-"), F.lit(40))

    name = F.concat_ws("_", plain("symbol"), plain("ingested_at"), row_digest())
    rows = tagged.withColumn("path", F.concat("table_name", F.lit("/"), name, F.lit(".json"))).dropDuplicates(["path"])
    return rows.select("path", _envelope(*[F.col(c) for c in BRONZE_COLUMNS]).alias("content"))


def write_landing(files: DataFrame, root: str) -> DataFrame:
    """Write each ``(path, content)`` row as the file ``<root>/<path>``.

    Files are written in parallel by the tasks that hold them, each first
    to a temporary name ending in ``.tmp`` (never eligible for loading) and
    then renamed into place, so no reader sees a partial file. Writing the
    same rows again rewrites the same files. Returns ``(path, bytes)`` and
    runs when an action consumes it.

    As everywhere in Spark, a ``root`` without a scheme lies in the cluster's
    default file system.
    """
    target = _qualified(files.sparkSession, root)

    # The task function carries everything it needs, so executors only need
    # pyarrow, not this package.
    def write(batches):
        import os
        import re as _re
        import uuid as _uuid

        import pyarrow as pa
        import pyarrow.fs as pafs

        if "://" in target and not target.startswith("file:"):
            fs, base = pafs.FileSystem.from_uri(target)
        else:
            fs, base = pafs.LocalFileSystem(), _re.sub(r"^file:(//)?", "", target)
        made = set()
        for batch in batches:
            sizes = []
            for path, content in zip(batch["stored"].to_pylist(), batch["content"].to_pylist()):
                data = content.encode("utf-8")
                final = f"{base}/{path}"
                tmp = f"{final}.{_uuid.uuid4().hex[:8]}.tmp"
                folder = os.path.dirname(final)
                if folder not in made:
                    fs.create_dir(folder, recursive=True)
                    made.add(folder)
                with fs.open_output_stream(tmp) as out:
                    out.write(data)
                fs.move(tmp, final)
                sizes.append(len(data))
            yield pa.record_batch([batch["path"], pa.array(sizes, pa.int64())], ["path", "bytes"])

    return files.select("path", "content", stored_name(F.col("path")).alias("stored")).mapInArrow(write, "path string, bytes bigint")
