"""File catalogue jobs: list, check, move and delete many paths as Spark jobs.

Each job takes a DataFrame of paths, does its filesystem calls inside tasks
(through ``pyarrow.fs``, so local disks, mounts, HDFS and object stores all
work) and returns a DataFrame. Jobs that change files write their receipts
once to a table under the shared checkpoint folder and return a scan of it,
so later actions never repeat a move or delete.

Requests may be given logical paths (``s3a://bucket/x``) together with a
``locate`` function that maps the path column to the physical location; path
checks apply to the logical path, I/O to the located one.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable

import pyarrow as pa
import pyarrow.fs as pafs
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ferry.functions.paths import path_problem
from ferry.operators import fsio
from ferry.operators.journal import DONE_BEFORE, Outcome, Worker, journaled, resumed
from ferry.operators.runner import conflict_groups, run_once
from ferry.session import scratch_dir, ship_package

LISTING_SCHEMA = (
    "folder string, path string, name string, size bigint, modified_time timestamp, is_dir boolean"
)

Locate = Callable[[Column], Column]


def _located(df: DataFrame, col: str, locate: Locate | None, alias: str) -> DataFrame:
    return df.withColumn(alias, locate(F.col(col)) if locate else F.col(col))


def _partitions(spark: SparkSession, partitions: int | None) -> int:
    return partitions or max(spark.sparkContext.defaultParallelism, 1) * 2


LISTING_ARROW = pa.schema([
    ("folder", pa.string()), ("path", pa.string()), ("name", pa.string()), ("size", pa.int64()),
    ("modified_time", pa.timestamp("us", tz="UTC")), ("is_dir", pa.bool_()),
])
WALK_ARROW = pa.schema([*LISTING_ARROW, ("root", pa.string()), ("depth", pa.int32()), ("expanded", pa.bool_())])
WALK_SCHEMA = LISTING_SCHEMA + ", root string, depth int, expanded boolean"
# Entries one task lists below a folder before it leaves the rest to the next pass.
WALK_BUDGET = 50_000


def _children(folder: str) -> list[tuple]:
    """Direct children of ``folder`` as (path, name, size, mtime, is_dir); empty if it is no folder.

    Any other failure, such as denied access, is raised: it must not look like an empty folder.
    """
    try:
        fs, local = fsio.resolve(folder)
        infos = fs.get_file_info(pafs.FileSelector(local, allow_not_found=True))
    except (FileNotFoundError, NotADirectoryError):
        return []
    prefix = folder.rstrip("/")
    out = []
    for item in infos:
        is_dir = item.type == pafs.FileType.Directory
        out.append((f"{prefix}/{item.base_name}", item.base_name, None if is_dir else item.size, item.mtime, is_dir))
    return out


def _list_batches(batches):
    """Task body: list the direct children of every folder in the batch."""
    for batch in batches:
        cols = {k: [] for k in LISTING_ARROW.names}
        for folder in batch.column(0).to_pylist():
            if folder is None:
                continue
            for row in _children(folder):
                for k, v in zip(LISTING_ARROW.names, (folder, *row)):
                    cols[k].append(v)
        yield pa.RecordBatch.from_pydict(cols, schema=LISTING_ARROW)


def _walk_batches(budget: int):
    """Task body: walk down breadth-first from every (root, folder, depth), up to ``budget`` entries each.

    Folders found but not listed when the budget is spent keep ``expanded``
    false; the next pass lists them.
    """

    def run(batches):
        from collections import deque

        for batch in batches:
            rows: list[list] = []
            for root, folder, depth in zip(*(batch.column(i).to_pylist() for i in range(3))):
                queue = deque([(folder, depth, None)])
                seen = 0
                while queue and seen < budget:
                    here, d, _ = queue.popleft()
                    listed = _children(here)
                    seen += len(listed)
                    for path, name, size, mtime, is_dir in listed:
                        rows.append([here, path, name, size, mtime, is_dir, root, d + 1, True])
                        if is_dir:
                            queue.append((path, d + 1, len(rows) - 1))
                for _path, _d, index in queue:
                    if index is not None:
                        rows[index][8] = False
            cols = list(zip(*rows)) if rows else [[] for _ in WALK_ARROW.names]
            yield pa.RecordBatch.from_arrays(
                [pa.array(list(c), type=f.type) for c, f in zip(cols, WALK_ARROW)], schema=WALK_ARROW
            )

    return run


def list_files(spark: SparkSession, dirs: DataFrame, col: str = "path", recursive: bool = False,
               partitions: int | None = None) -> DataFrame:
    """List folders given in ``dirs[col]``: one listing row per entry.

    Repeated folders are listed once and missing folders yield no rows. Every
    entry is returned: folders, zero-byte files and hidden or ``_`` names. With
    ``recursive`` each task walks down from its folders until it has listed
    ``WALK_BUDGET`` entries; folders it did not reach are spread over all tasks
    in the next pass, so a huge tree is shared out while a small one takes a
    single job. The output then carries ``root`` and ``depth`` (1 for direct
    children).
    """
    ship_package(spark)
    n = _partitions(spark, partitions)
    out = scratch_dir(spark, "listing")
    frontier = dirs.select(F.col(col).alias("folder")).where(F.col("folder").isNotNull()).distinct()
    if not recursive:
        listed = frontier.repartition(n).mapInArrow(_list_batches, LISTING_SCHEMA)
        listed.write.mode("overwrite").parquet(out)
        return spark.read.parquet(out)
    frontier = frontier.select(F.col("folder").alias("root"), "folder", F.lit(0).alias("depth"))
    rounds = 0
    while True:
        rounds += 1
        listed = frontier.repartition(n).mapInArrow(_walk_batches(WALK_BUDGET), WALK_SCHEMA)
        listed.write.mode("overwrite").parquet(f"{out}/pass={rounds}")
        level = spark.read.parquet(f"{out}/pass={rounds}")
        frontier = level.where(F.col("is_dir") & ~F.col("expanded")).select(
            "root", F.col("path").alias("folder"), "depth"
        )
        if frontier.isEmpty():
            break
    return spark.read.parquet(out).select("root", "folder", "path", "name", "size", "modified_time", "is_dir", "depth")



def _stat_batches(batches):
    schema = pa.schema([("__loc", pa.string()), ("exists", pa.bool_()), ("error", pa.string())])
    for batch in batches:
        locs, found, errors = [], [], []
        for loc in batch.column(0).to_pylist():
            try:
                fs, local = fsio.resolve(loc)
                info = fs.get_file_info(local)
                found.append(info.type != pafs.FileType.NotFound)
                errors.append(None)
            except Exception as exc:  # denied access and the like: unknown, not absent
                found.append(None)
                errors.append(f"{type(exc).__name__}: {exc}")
            locs.append(loc)
        yield pa.RecordBatch.from_pydict({"__loc": locs, "exists": found, "error": errors}, schema=schema)


def check_paths(spark: SparkSession, df: DataFrame, col: str, locate: Locate | None = None,
                partitions: int | None = None) -> DataFrame:
    """Add ``exists`` and ``error`` to ``df``: each distinct path is checked once.

    Unusable paths (null, blank, padded, a bare root) get ``exists`` null and an
    error without being touched; so do paths whose check itself failed.
    Absence is ``exists`` false with a null error.
    """
    ship_package(spark)
    paths = df.select(F.col(col).alias("__p")).distinct().withColumn("__problem", path_problem("__p"))
    usable = _located(paths.where(F.col("__problem").isNull()), "__p", locate, "__loc")
    stats = (
        usable.select("__loc").distinct().repartition(_partitions(spark, partitions))
        .mapInArrow(_stat_batches, "__loc string, exists boolean, error string")
    )
    checked = usable.join(stats, "__loc", "left").select(F.col("__p"), "exists", "error")
    rejected = paths.where(F.col("__problem").isNotNull()).select(
        "__p", F.lit(None).cast("boolean").alias("exists"), F.col("__problem").alias("error")
    )
    result = run_once(spark, checked.unionByName(rejected), "checks")
    return df.join(result.withColumnRenamed("__p", col), col, "left")


# --- moves and deletes ---------------------------------------------------------------------------

def _attempt_tag() -> str:
    from pyspark import TaskContext

    tc = TaskContext.get()
    return f"{tc.stageId()}-{tc.partitionId()}-{tc.attemptNumber()}" if tc else "driver"


class Mover(Worker):
    def __init__(self, store=None):
        self.at = fsio.Opener(store)

    def look(self, row: dict, begun: Outcome | None) -> Outcome:
        fs, s = self.at(row["__src"])
        dfs, d = self.at(row["__dest"])
        si, di = fs.get_file_info(s), dfs.get_file_info(d)
        if si.type == pafs.FileType.NotFound:
            if begun:
                return Outcome(DONE_BEFORE, begun.bytes)
            if di.type != pafs.FileType.NotFound:
                return Outcome("already_done", di.size)
            return Outcome("missing", error=f"source not found: {row['__src']}")
        if di.type != pafs.FileType.NotFound and not (begun and not self.renames(fs, dfs) and di.size == begun.bytes):
            return Outcome("failed", error=f"destination exists: {row['__dest']}")
        if self.renames(fs, dfs) and d.startswith(s.rstrip("/") + "/"):
            return Outcome("failed", error=f"destination lies inside the source: {row['__dest']}")
        return Outcome("begin", si.size)

    @staticmethod
    def renames(fs: pafs.FileSystem, dfs: pafs.FileSystem) -> bool:
        return isinstance(fs, pafs.LocalFileSystem) and isinstance(dfs, pafs.LocalFileSystem)

    def act(self, row: dict, expected: Outcome) -> Outcome:
        fs, s = self.at(row["__src"])
        dfs, d = self.at(row["__dest"])
        dfs.create_dir(fsio.parent(d), recursive=True)
        if self.renames(fs, dfs):
            fs.move(s, d)
        else:
            staged = fsio.staging_name(d, _attempt_tag())
            with fs.open_input_stream(s, compression=None) as src, dfs.open_output_stream(staged, compression=None) as out:
                fsio.copy_stream(src, out)
            dfs.move(staged, d)
            fs.delete_file(s)
        if row["__src_sidecar"]:
            fsio.remove_sidecar(fs, s)
        if row["__dest_sidecar"]:
            fsio.remove_sidecar(dfs, d)
        return Outcome("ok", expected.bytes)


def _sidecar_of(path: str) -> Column:
    return F.regexp_replace(path, "([^/]+)$", ".$1.crc")


def _free_sidecars(requests: DataFrame, col: str, paths: list[str], flag: str) -> DataFrame:
    """Add ``flag``: no request names the checksum sidecar of the path in ``col``."""
    named = requests.select(F.explode(F.array(*paths)).alias("__sidecar")).distinct().withColumn("__named", F.lit(True))
    return requests.withColumn("__sidecar", _sidecar_of(col)).join(named, "__sidecar", "left").withColumn(
        flag, F.col("__named").isNull()).drop("__sidecar", "__named")


class TransferErrors(RuntimeError):
    """Some requests of a bulk job did not succeed; their receipts are saved at ``receipts_path``."""

    def __init__(self, message: str, receipts_path: str):
        super().__init__(message)
        self.receipts_path = receipts_path


class MissingSources(TransferErrors, FileNotFoundError):
    """Some requests of a bulk job named sources that do not exist."""


def settle(receipts: DataFrame, on_error: str) -> DataFrame:
    """Return saved receipts, or raise after saving them when ``on_error`` is ``"raise"``.

    A missing source raises ``FileNotFoundError``; other failures raise
    ``RuntimeError``. Either way the receipts stay readable at the path in the
    exception, so a caller can inspect them and rerun.
    """
    if on_error == "record":
        return receipts
    if on_error != "raise":
        raise ValueError("on_error must be 'raise' or 'record'")
    counts = {r.status: r.n for r in receipts.groupBy("status").agg(F.count(F.lit(1)).alias("n")).collect()}
    where = receipts.inputFiles()[0].rsplit("/", 1)[0] if receipts.inputFiles() else ""
    if counts.get("missing"):
        raise MissingSources(f"{counts['missing']} requests name missing sources; receipts at {where}", where)
    if counts.get("failed"):
        raise TransferErrors(f"{counts['failed']} requests failed; receipts at {where}", where)
    return receipts


def _invalid(manifest: DataFrame, cols: list[str]) -> tuple[DataFrame, DataFrame]:
    """Split a manifest into usable rows and failed receipts for the rest."""
    if "reason" in manifest.columns:
        problem = F.col("reason")
    else:
        problem = None
        for c in cols:
            p = path_problem(c)
            problem = p if problem is None else F.coalesce(problem, p)
    marked = manifest.withColumn("__problem", problem)
    bad = marked.where(F.col("__problem").isNotNull()).select(
        "request_id", "src", "dest", F.lit("failed").alias("status"), F.lit(None).cast("bigint").alias("bytes"),
        F.concat(F.lit("invalid request: "), F.col("__problem")).alias("error"),
    )
    return marked.where(F.col("__problem").isNull()).drop("__problem"), bad


def move_files(spark: SparkSession, manifest: DataFrame, locate: Locate | None = None,
               partitions: int | None = None, on_error: str = "raise", journal: str | None = None, store=None) -> DataFrame:
    """Move ``src`` to ``dest`` for every ``manifest`` row; one receipt per ``request_id``.

    Rules, applied in ascending ``request_id`` where requests share paths: a
    missing source whose destination exists is ``already_done``, a missing source
    is ``missing``, an existing destination is ``failed``; otherwise the file
    moves and parents are created. Checksum sidecars of moved files are removed, unless they have a
    request of their own. A ``reason`` column (from ``validate_requests``) marks rows to refuse untouched.

    A retried task keeps the receipts of its lost attempt. ``journal`` names a shared folder that lets a
    stopped run be resumed: give the same folder and manifest again, and finished requests are not
    repeated (see ``ferry.operators.journal``).
    With ``on_error="raise"`` the job raises after saving its receipts if any
    request did not succeed; ``"record"`` only returns them. ``store`` gives the credentials of this job's
    paths (see ``ferry.sources.stores``); without it, tasks use the machine's default login.
    """
    ship_package(spark)
    manifest = manifest.withColumn("dest", F.col("dest").cast("string"))
    good, bad = _invalid(manifest, ["src", "dest"])
    good = _located(_located(good, "src", locate, "__src"), "dest", locate, "__dest")
    paths = ["__src", "__dest"]
    good = _free_sidecars(_free_sidecars(good, "__src", paths, "__src_sidecar"), "__dest", paths, "__dest_sidecar")
    good = good.select("request_id", "src", "dest", *paths, "__src_sidecar", "__dest_sidecar")
    return _carried_out(spark, good, bad, paths, lambda: Mover(store), "moves", journal, partitions, on_error)


def _carried_out(spark, good: DataFrame, bad: DataFrame, paths: list[str], make_worker, label: str, journal: str | None,
                 partitions: int | None, on_error: str, mark: str | None = None, deal=None) -> DataFrame:
    """Run valid requests group by group, add the refused ones, and settle the receipts.

    ``mark`` names a further column for the workers' own notes; ``deal`` may add a ``slot`` to grouped requests.
    """
    good = run_once(spark, good, f"{label}-manifest")  # grouping and running read it several times
    left, finished = resumed(spark, good, journal)
    groups = conflict_groups(spark, left, "request_id", paths)
    grouped = left.join(groups, "request_id")
    done = journaled(spark, deal(grouped) if deal else grouped, make_worker, journal, partitions)
    return _settled(spark, done, finished, bad, label, on_error, mark)


def _settled(spark, done: DataFrame, finished: DataFrame | None, bad: DataFrame, label: str, on_error: str,
             mark: str | None = None) -> DataFrame:
    receipts = (done if finished is None else done.unionByName(finished)).unionByName(bad, allowMissingColumns=True)
    receipts = receipts.withColumnRenamed("mark", mark) if mark else receipts.drop("mark")
    return settle(run_once(spark, receipts, label), on_error)


class Deleter(Worker):
    def __init__(self, store=None):
        self.at = fsio.Opener(store)

    def look(self, row: dict, begun: Outcome | None) -> Outcome:
        fs, p = self.at(row["__src"])
        info = fs.get_file_info(p)
        if info.type == pafs.FileType.NotFound:
            return Outcome(DONE_BEFORE, begun.bytes) if begun else Outcome("missing", error=f"not found: {row['__src']}")
        folder = info.type == pafs.FileType.Directory
        if folder and row["recursive"] is False and fs.get_file_info(pafs.FileSelector(p)):
            return Outcome("failed", error=f"folder not empty: {row['__src']}")
        return Outcome("begin", info.size if row["__report"] and not folder else None)

    def act(self, row: dict, expected: Outcome) -> Outcome:
        fs, p = self.at(row["__src"])
        if fs.get_file_info(p).type == pafs.FileType.Directory:
            fs.delete_dir(p)
        else:
            fs.delete_file(p)
            if row["__with_sidecar"]:
                fsio.remove_sidecar(fs, p)
        return Outcome("ok", expected.bytes)


def delete_files(spark: SparkSession, manifest: DataFrame, locate: Locate | None = None,
                 report_bytes: bool = False, partitions: int | None = None, on_error: str = "raise",
                 sidecars: bool = True, journal: str | None = None, store=None) -> DataFrame:
    """Delete ``src`` for every ``manifest`` row; one receipt per ``request_id``.

    A file, or a folder when ``recursive`` is true or null, is removed with its
    contents; a non-empty folder with ``recursive`` false is refused. Roots and
    blank or padded paths are refused untouched. ``report_bytes`` puts each
    deleted file's size on its receipt. ``on_error``, ``journal`` and ``store`` work as in ``move_files``.

    A deleted file's checksum sidecar goes with it, unless the sidecar has a
    request of its own or ``sidecars`` is false.
    """
    ship_package(spark)
    if "recursive" not in manifest.columns:
        manifest = manifest.withColumn("recursive", F.lit(None).cast("boolean"))
    manifest = manifest.withColumn("dest", F.lit(None).cast("string"))
    good, bad = _invalid(manifest, ["src"])
    good = _free_sidecars(_located(good, "src", locate, "__src"), "__src", ["__src"], "__free")
    good = good.select("request_id", "src", "dest", "__src", "recursive", F.lit(report_bytes).alias("__report"),
                       (F.col("__free") & F.lit(sidecars)).alias("__with_sidecar"))
    return _carried_out(spark, good, bad, ["__src"], lambda: Deleter(store), "deletes", journal, partitions, on_error)


class Copier(Worker):
    """Copies between stores; both checksums, taken on the way and from the finished copy, must agree."""

    def __init__(self, stores: dict):
        self.open = {name: fsio.Opener(store) for name, store in stores.items()}
        self.made: set[tuple] = set()  # folders of finished copies

    def at(self, store, path: str) -> tuple[pafs.FileSystem, str]:
        if store not in self.open:
            raise PermissionError(f"no credentials for store {store}")
        return self.open[store](path)

    def look(self, row: dict, begun: Outcome | None) -> Outcome:
        fs, source = self.at(row["src_store"], row["__src"])
        dest_fs, dest = self.at(row["dest_store"], row["__dest"])
        if begun and begun.mark and dest_fs.get_file_info(begun.mark).type == pafs.FileType.File:
            dest_fs.delete_file(begun.mark)  # the lost attempt's half copy
        found = fs.get_file_info(source)
        if found.type != pafs.FileType.File:
            return Outcome("missing", error=f"source not found: {row['src']}")
        return Outcome("begin", found.size, mark=fsio.staging_name(dest, _attempt_tag()))

    def act(self, row: dict, expected: Outcome) -> Outcome:
        fs, source = self.at(row["src_store"], row["__src"])
        dest_fs, dest = self.at(row["dest_store"], row["__dest"])
        folder = row["dest_store"], fsio.parent(dest)
        if folder not in self.made:
            dest_fs.create_dir(folder[1], recursive=True)
            self.made.add(folder)
        sent, held = hashlib.sha256(), hashlib.sha256()
        try:
            with fs.open_input_stream(source, compression=None) as r, \
                    dest_fs.open_output_stream(expected.mark, compression=None) as w:
                fsio.copy_stream(r, w, digest=sent)
            with dest_fs.open_input_stream(expected.mark, compression=None) as r:
                size = fsio.copy_stream(r, None, digest=held)
            if sent.digest() != held.digest():
                raise OSError(f"the copy of {row['src']} differs from its source")
            fsio.replace(dest_fs, expected.mark, dest)
        except Exception:
            if dest_fs.get_file_info(expected.mark).type == pafs.FileType.File:
                dest_fs.delete_file(expected.mark)
            raise
        return Outcome("ok", size, mark=held.hexdigest())


def copy_between_stores(spark: SparkSession, manifest: DataFrame, stores: dict, locate: Locate | None = None,
                        partitions: int | None = None, on_error: str = "raise", journal: str | None = None) -> DataFrame:
    """Copy ``manifest(request_id, src_store, src, dest_store, dest)``; receipts with the ``sha256`` of each copy.

    ``stores`` maps the names in ``src_store`` and ``dest_store`` to credentials. Each
    task opens every store it meets with that store's own login, so one job can work
    with many identities; none is set for the session, and none shows in plans or receipts. A
    request whose store has no credentials is ``failed``. A copy appears under its name
    only after it was read back and found equal to its source, which stays unchanged.
    ``on_error`` and ``journal`` work as in ``move_files``.
    """
    ship_package(spark)
    good, bad = _invalid(manifest, ["src", "dest"])
    good = _located(_located(good, "src", locate, "__src"), "dest", locate, "__dest").withColumn(
        "__key", F.concat_ws("\u0000", "dest_store", "__dest"))
    good = good.select("request_id", "src_store", "src", "dest_store", "dest", "__src", "__dest", "__key")
    return _carried_out(spark, good, bad, ["__key"], lambda: Copier(stores), "copies", journal, partitions, on_error, "sha256")


def retention_delete(spark: SparkSession, listing: DataFrame, last_modified: DataFrame, cutoff,
                     partitions: int | None = None, on_error: str = "raise") -> DataFrame:
    """Delete listed files whose newest known modification is before ``cutoff``.

    ``listing`` is a file listing (``path``, ``is_dir``), ``last_modified`` gives
    known modification times by the same ``path`` (several rows per path are
    fine; nulls are ignored, and files with no known time are kept). Folders are
    never deleted, nor are checksum sidecars that have not expired themselves. Returns one receipt per expired file with the bytes it held.
    Listed names are taken as they are: a name may end in a space.
    """
    known = last_modified.groupBy("path").agg(F.max("modified_time").alias("newest"))
    expired = (
        listing.where(~F.col("is_dir")).select("path").distinct()
        .join(known, "path")
        .where(F.col("newest") < F.lit(cutoff))
        .select(F.xxhash64("path").alias("request_id"), F.col("path").alias("src"),
                F.lit(False).alias("recursive"), F.lit(None).cast("string").alias("reason"))
    )
    return delete_files(spark, expired, report_bytes=True, partitions=partitions, on_error=on_error, sidecars=False)


def _write_batches(batches):
    schema = pa.schema([("path", pa.string()), ("bytes", pa.int64()), ("error", pa.string())])
    tag = _attempt_tag()
    made: set = set()
    filesystems: dict = {}
    for batch in batches:
        paths, sizes, errors = [], [], []
        for path, content, is_dir in zip(*(batch.column(i).to_pylist() for i in range(3))):
            try:
                scheme = path.split("://", 1)[0] if "://" in path else ""
                if scheme not in filesystems:
                    filesystems[scheme] = fsio.resolve(path)[0]
                fs, p = fsio.resolve(path, filesystems[scheme]) if scheme else (filesystems[scheme], path)
                if is_dir:
                    if p not in made:
                        fs.create_dir(p, recursive=True)
                        made.add(p)
                    size = None
                else:
                    folder = fsio.parent(p)
                    if folder not in made:
                        fs.create_dir(folder, recursive=True)
                        made.add(folder)
                    staged = fsio.staging_name(p, tag)
                    fsio.write_bytes(fs, staged, content or b"")
                    fsio.replace(fs, staged, p)
                    size = len(content or b"")
                paths.append(path), sizes.append(size), errors.append(None)
            except Exception as exc:
                paths.append(path), sizes.append(None), errors.append(f"{type(exc).__name__}: {exc}")
        yield pa.RecordBatch.from_pydict({"path": paths, "bytes": sizes, "error": errors}, schema=schema)


def write_files(spark: SparkSession, df: DataFrame, path_col: str = "path", content_col: str = "content",
                is_dir_col: str | None = None, partitions: int | None = None) -> DataFrame:
    """Write each row's ``content`` bytes as the file at ``path``; returns ``path, bytes, error``.

    Parents are created; a file appears under its name only when complete
    (written under a staging name, then renamed over any existing file). Rows
    flagged by ``is_dir_col`` create folders instead.
    """
    ship_package(spark)
    flag = F.col(is_dir_col) if is_dir_col else F.lit(False)
    rows = df.select(F.col(path_col).alias("path"), F.col(content_col).cast("binary").alias("content"),
                     F.coalesce(flag, F.lit(False)).alias("is_dir"))
    if partitions is None:
        from ferry.plans.common import partitions_for_bytes

        partitions = partitions_for_bytes(rows, "content", _partitions(spark, None))
    # Tasks that write into the same folder wait for each other, so each gets neighbouring paths.
    rows = rows.repartitionByRange(partitions, "path").sortWithinPartitions(F.col("is_dir").desc(), "path")
    written = rows.mapInArrow(_write_batches, "path string, bytes bigint, error string")
    return run_once(spark, written, "writes")
