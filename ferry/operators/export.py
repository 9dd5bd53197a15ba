"""Write a DataFrame as exactly one named file.

``export(df, "out/report.csv.gz", header=True)`` writes one CSV, JSON Lines or
Parquet file under exactly that name and returns its path. The suffix picks the
format; a trailing ``.gz`` turns on gzip unless the caller passes a
``compression`` option, which always wins.

How the work is spread:

* CSV and JSON are written by every task in parallel, without headers. One
  task then joins the part files in partition order behind one header, which
  keeps the caller's row order; no row passes through the driver. Gzip (and
  bzip2) parts are complete streams, and joined streams stay one valid file.
* Parquet is written by every task too. One task then copies the rows of the parts
  into one file, a row group at a time.
* Texts in some encodings and codecs (UTF-16/32, other codecs) cannot be joined, nor
  can Parquet with both kinds of timestamps. One task writes these files: rows are tagged with
  their position, moved into one partition and put back in order there, so the
  plan above stays parallel and no row passes through the driver.

Every write goes to a hidden staging folder beside the target that is removed
afterwards, even on failure. The finished file replaces an existing file of
that name; a folder of that name is refused. ``maxRecordsPerFile`` is ignored,
so a record limit never drops rows.
"""

from __future__ import annotations

import re
import uuid
import warnings

import pyarrow.fs as pafs
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ferry.functions.targets import Target, parse_target
from ferry.operators import fsio

JOINABLE_CODECS = {None, "none", "uncompressed", "gzip", "bzip2"}
JOINABLE_ENCODINGS = {"utf-8", "utf8", "us-ascii", "ascii", "iso-8859-1", "latin1"}
SPARK_ENCODINGS = {"us-ascii", "iso-8859-1", "utf-8", "utf-16be", "utf-16le", "utf-16", "utf-32"}
IGNORED_OPTIONS = {"mode", "path", "partitionby", "maxrecordsperfile"}
PART_RE = re.compile(r"^part-(\d+)")

# A CSV dialect that reads back every value exactly: header line, quotes doubled
# inside quoted fields, \N for null, "" for the empty string, surrounding spaces
# kept, and timestamps with microseconds.
LOSSLESS_CSV = {
    "header": True,
    "quote": '"',
    "escape": '"',
    "nullValue": "\\N",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
}

# JSON Lines with microsecond timestamps.
MICROS_JSON = {
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
}


def normalize_options(options: dict) -> dict:
    """Lower-case option keys; among keys equal but for case the last one wins."""
    out: dict = {}
    for key, value in options.items():
        out[str(key).lower()] = value
    return out


def _truthy(value) -> bool:
    return str(value).strip().lower() == "true"


def export(df: DataFrame, path: str, store=None, **options) -> str:
    """Write ``df`` as the single file ``path`` and return the final path.

    ``store`` carries per-call credentials (see ``ferry.sources.stores``); its
    settings reach only this write. Any other keyword is a Spark writer option. An ``encoding`` that Spark
    doesn't take by itself, such as Shift_JIS, turns on Java's other encodings for the session.
    """
    target = parse_target(path)
    opts = normalize_options(options)
    for key in IGNORED_OPTIONS:
        opts.pop(key, None)
    if target.gzip and "compression" not in opts:
        opts["compression"] = "gzip"
    if str(opts.get("encoding", opts.get("charset", "utf-8"))).lower() not in SPARK_ENCODINGS:
        df.sparkSession.conf.set("spark.sql.legacy.javaCharsets", True)
    codec = str(opts["compression"]).lower() if "compression" in opts else None
    if target.format != "parquet" and codec is not None:
        if target.gzip and codec != "gzip":
            warnings.warn(f"{target.file_name}: compression {codec!r} under a .gz name", stacklevel=2)
        if not target.gzip and codec == "gzip":
            warnings.warn(f"{target.file_name}: gzip output without a .gz name", stacklevel=2)
    hadoop = store.hadoop_options() if store is not None else {}
    try:
        fs, folder = fsio.resolve(target.folder, store.filesystem_for(target.folder) if store is not None else None)
    except (NotImplementedError, ValueError, OSError):
        if _jvm(df) is None:
            raise
        return _export_via_hadoop(df, target, opts, hadoop)
    final = f"{folder}/{target.file_name}"
    if fs.get_file_info(final).type == pafs.FileType.Directory:
        raise IsADirectoryError(f"target is a folder: {target.path}")

    stage_name = f".ferry-export-{uuid.uuid4().hex[:12]}"
    stage_uri = f"{target.folder}/{stage_name}"
    stage = f"{folder}/{stage_name}"
    try:
        joined = f"{stage}/joined"
        if target.format == "parquet" and _one_timestamp_kind(df):
            _write_text(df, "parquet", opts, hadoop, f"{stage_uri}/data")
            parts = _parts(fs, f"{stage}/data")
            if len(parts) == 1:
                fs.move(parts[0], joined)
            else:
                _join_in_task(df, target.folder, parts, joined, store, parquet=True)
        elif target.format == "parquet" or not _joinable(opts, codec):
            _write_single_task(df, target, opts, hadoop, f"{stage_uri}/data")
            parts = _parts(fs, f"{stage}/data")
            if len(parts) != 1:
                raise FileNotFoundError(f"expected one part file in {stage_uri}/data")
            fs.move(parts[0], joined)
        else:
            pieces = []
            body_opts = dict(opts, header=False) if target.format == "csv" else opts
            if target.format == "csv" and _truthy(opts.get("header", False)):
                from concurrent.futures import ThreadPoolExecutor

                with ThreadPoolExecutor(max_workers=2) as pool:
                    head = pool.submit(_write_text, df.limit(0), "csv", opts, hadoop, f"{stage_uri}/header")
                    body = pool.submit(_write_text, df, "csv", body_opts, hadoop, f"{stage_uri}/data")
                    head.result()
                    body.result()
                pieces += _parts(fs, f"{stage}/header")
            else:
                _write_text(df, target.format, body_opts, hadoop, f"{stage_uri}/data")
            data_parts = _parts(fs, f"{stage}/data")
            if not data_parts and not pieces:
                raise FileNotFoundError(f"no part file written under {stage_uri}")
            pieces += data_parts
            _join_in_task(df, target.folder, pieces, joined, store)
        fsio.replace(fs, joined, final, sidecar=True)
    finally:
        if fs.get_file_info(stage).type == pafs.FileType.Directory:
            fs.delete_dir(stage)
    return target.path


def _one_timestamp_kind(df: DataFrame) -> bool:
    """Whether Parquet parts can be joined: a joined file stores all its timestamps in one way, and no variants."""
    types = set(re.findall(r"\w+", df.schema.simpleString()))
    return "variant" not in types and not {"timestamp", "timestamp_ntz"} <= types


def _join_in_task(df: DataFrame, folder: str, pieces: list[str], joined: str, store, parquet: bool = False) -> None:
    """Join the part files into ``joined`` inside one Spark task.

    The bytes go from storage to storage through an executor; the driver only
    passes the list of part names. ``folder`` is the target folder with its
    scheme, so that the task opens the same filesystem as the driver.
    """
    import pyarrow as pa

    from ferry.session import ship_package

    spark = df.sparkSession
    ship_package(spark)
    factory = (lambda: store.filesystem_for(folder)) if store is not None else None

    def run(batches):
        from ferry.operators import fsio as io

        for _batch in batches:
            task_fs, _ = io.resolve(folder, factory() if factory else None)
            size = (io.join_parquet if parquet else io.concatenate)(task_fs, pieces, joined)
            yield pa.RecordBatch.from_pydict({"bytes": [size]}, schema=pa.schema([("bytes", pa.int64())]))

    spark.range(1, numPartitions=1).mapInArrow(run, "bytes bigint").collect()


def _export_via_hadoop(df: DataFrame, target: Target, opts: dict, hadoop: dict) -> str:
    """Write ``target`` in one task and publish it with Hadoop's FileSystem.

    Used for stores that ``pyarrow.fs`` cannot reach (``gs://``, ``abfss://``
    and other Hadoop schemes). The per-call options go into a copy of the
    session's Hadoop configuration; the driver only renames the finished file.
    """
    spark = df.sparkSession
    jvm = spark._jvm
    conf = jvm.org.apache.hadoop.conf.Configuration(spark._jsc.hadoopConfiguration())
    for key, value in hadoop.items():
        conf.set(key, str(value))
    path = jvm.org.apache.hadoop.fs.Path
    folder = _hadoop_uri(target.folder)
    hfs = path(folder).getFileSystem(conf)
    if hasattr(hfs, "getRawFileSystem"):
        hfs = hfs.getRawFileSystem()
    final = path(f"{folder}/{target.file_name}")
    if hfs.exists(final) and hfs.getFileStatus(final).isDirectory():
        raise IsADirectoryError(f"target is a folder: {target.path}")
    stage = f"{folder}/.ferry-export-{uuid.uuid4().hex[:12]}"
    try:
        _write_single_task(df, target, opts, hadoop, f"{stage}/data")
        found = [f.getPath() for f in hfs.listStatus(path(f"{stage}/data")) if PART_RE.match(f.getPath().getName())]
        if len(found) != 1:
            raise FileNotFoundError(f"expected one part file in {stage}/data")
        _publish(hfs, found[0], final, path(f"{stage}/replaced"))
        sidecar = path(f"{folder}/.{target.file_name}.crc")
        if hfs.exists(sidecar):
            hfs.delete(sidecar, False)
    finally:
        if hfs.exists(path(stage)):
            hfs.delete(path(stage), True)
    return target.path


def _publish(hfs, new, final, aside) -> None:
    """Rename ``new`` to ``final``; the file that stood there comes back if that fails."""
    replaced = hfs.exists(final)
    if replaced and not hfs.rename(final, aside):
        raise OSError(f"could not replace {final}")
    done = False
    try:
        done = hfs.rename(new, final)
    finally:
        if replaced and not done:
            hfs.rename(aside, final)
    if not done:
        raise OSError(f"could not publish {final}")


def _jvm(df: DataFrame):
    """The driver's JVM gateway, or None (as under Spark Connect)."""
    try:
        return df.sparkSession._jvm
    except Exception:
        return None


def _hadoop_uri(folder: str) -> str:
    if "://" in folder or folder.startswith("file:"):
        return folder
    return "file://" + folder


def _joinable(opts: dict, codec: str | None) -> bool:
    encoding = str(opts.get("encoding", opts.get("charset", "utf-8"))).lower()
    return codec in JOINABLE_CODECS and encoding in JOINABLE_ENCODINGS


def _writer(df: DataFrame, opts: dict, hadoop: dict):
    return (
        df.write.mode("overwrite")
        .options(**hadoop)
        .options(**{k: v for k, v in opts.items()})
        .option("maxRecordsPerFile", 0)
    )


def _write_text(df: DataFrame, fmt: str, opts: dict, hadoop: dict, out: str) -> None:
    _writer(df, opts, hadoop).format(fmt).save(out)


def _write_single_task(df: DataFrame, target: Target, opts: dict, hadoop: dict, out: str) -> None:
    """One task writes, the plan above it stays parallel, and row order is kept."""
    tag = "__ferry_row"
    one = (
        df.withColumn(tag, F.monotonically_increasing_id())
        .repartition(1)
        .sortWithinPartitions(tag)
        .drop(tag)
    )
    _writer(one, opts, hadoop).format(target.format).save(out)


def _parts(fs: pafs.FileSystem, folder: str) -> list[str]:
    """Data files of a Spark output folder, in partition order."""
    if fs.get_file_info(folder).type != pafs.FileType.Directory:
        return []
    found = []
    for item in fs.get_file_info(pafs.FileSelector(folder)):
        m = PART_RE.match(item.base_name)
        if m and item.type == pafs.FileType.File:
            found.append((int(m.group(1)), item.base_name, item.path))
    return [p for _i, _n, p in sorted(found)]


def value_in_name(value: str | None, null_name: str = "null") -> str:
    """How a value is written in a file name: no two values, nor null, share one.

    '%' becomes %25 and '/' becomes %2F. Null is ``null_name``; a text of the same letters has its first one escaped.
    """
    if value is None:
        return null_name
    if value == null_name:
        return f"%{ord(value[0]):02X}{value[1:]}"
    return value.replace("%", "%25").replace("/", "%2F")


def value_from_name(name: Column, null_name: str = "null") -> Column:
    """The value that ``value_in_name`` wrote."""
    first = f"%{ord(null_name[0]):02X}"
    text = F.replace(F.replace(name, F.lit("%2F"), F.lit("/")), F.lit("%25"), F.lit("%"))
    return F.when(name == null_name, None).when(name == first + null_name[1:], null_name).otherwise(text)


def export_by(df: DataFrame, column: str, target: str, store=None, null_name: str = "null",
              keep_column: bool = True, **options) -> DataFrame:
    """Write one named file per distinct value of ``column``.

    ``target`` holds ``{value}``, e.g. ``"out/orders_{value}.csv.gz"``; values are written as
    ``value_in_name`` says, so every value has a file of its own, null too. With ``keep_column`` false
    the files leave ``column`` out. Returns one row per file
    written: ``value STRING, path STRING, bytes BIGINT``.

    All values are written by one partitioned write. For text, every task writes
    its rows of each value, and one task per group of values then joins each
    value's parts behind the header and publishes the file. For Parquet, whose
    parts cannot be joined, one task writes each value's file. The list of values
    never passes through the driver. Within a file, rows keep no global order.
    """
    from pyspark.sql import SparkSession

    from ferry.operators.runner import run_once
    from ferry.session import ship_package

    if "{value}" not in target:
        raise ValueError("target must contain {value}")
    probe = parse_target(target.replace("{value}", "v"))
    spark = SparkSession.getActiveSession() or df.sparkSession
    ship_package(spark)
    opts = normalize_options(options)
    for key in IGNORED_OPTIONS:
        opts.pop(key, None)
    if probe.gzip and "compression" not in opts:
        opts["compression"] = "gzip"
    codec = str(opts["compression"]).lower() if "compression" in opts else None
    if probe.format != "parquet" and not _joinable(opts, codec):
        raise ValueError("export_by joins text parts; use a joinable codec and encoding")
    hadoop = store.hadoop_options() if store is not None else {}
    fs, _ = fsio.resolve(probe.folder, store.filesystem_for(probe.folder) if store is not None else None)
    stage_uri = f"{probe.folder}/.ferry-by-{uuid.uuid4().hex[:12]}"
    _, stage = fsio.resolve(stage_uri, fs if store is not None else None)
    key_col = "__ferry_key"
    value = F.col(column).cast("string")
    keyed = df.withColumn(key_col, F.when(value.isNull(), F.lit("null")).otherwise(F.sha2(value, 256)))
    values = keyed.select(F.col(column).cast("string").alias("value"), key_col).distinct()
    if not keep_column:
        keyed = keyed.drop(column)
        df = df.drop(column)
    try:
        header = []
        if probe.format == "csv" and _truthy(opts.get("header", False)):
            _write_text(df.limit(0), "csv", opts, hadoop, f"{stage_uri}/header")
            header = _parts(fs, f"{stage}/header")
        body_opts = dict(opts, header=False) if probe.format == "csv" else opts
        if probe.format == "parquet":
            keyed = keyed.repartition(key_col)
        (_writer(keyed, body_opts, hadoop).partitionBy(key_col).format(probe.format)
         .save(f"{stage_uri}/data"))
        data_root = f"{stage}/data"
        folder = probe.folder
        fs_factory = (lambda: store.filesystem_for(folder)) if store is not None else None
        header_parts = header
        single = probe.format == "parquet"

        def assemble(batches):
            import pyarrow as pa

            from ferry.operators import fsio as io

            task_fs, _ = io.resolve(folder, fs_factory() if fs_factory else None)
            for batch in batches:
                vals, paths, sizes = [], [], []
                for v, k in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                    name = target.rsplit("/", 1)[-1].replace("{value}", value_in_name(v, null_name))
                    _, out_folder = io.resolve(folder, task_fs)
                    parts = _parts(task_fs, f"{data_root}/{key_col}={k}")
                    if single and len(parts) != 1:
                        raise FileNotFoundError(f"expected one Parquet part for value {v!r}")
                    staged = f"{data_root}/joined-{k}"
                    size = io.concatenate(task_fs, header_parts + parts, staged)
                    io.replace(task_fs, staged, f"{out_folder}/{name}")
                    vals.append(v)
                    paths.append(f"{folder}/{name}")
                    sizes.append(size)
                yield pa.RecordBatch.from_pydict(
                    {"value": vals, "path": paths, "bytes": sizes},
                    schema=pa.schema([("value", pa.string()), ("path", pa.string()), ("bytes", pa.int64())]),
                )

        written = values.mapInArrow(assemble, "value string, path string, bytes bigint")
        return run_once(spark, written, "export-by")
    finally:
        if fs.get_file_info(stage).type == pafs.FileType.Directory:
            fs.delete_dir(stage)
