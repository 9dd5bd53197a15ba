"""Column expressions over path strings. All run inside the JVM.

The canonical form used by inventory reports keeps a leading ``scheme://``,
makes every other run of ``/`` single and drops one trailing ``/``, so that
``s3a://b//x/`` and ``s3a://b/x`` name the same entry.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

SCHEME_RE = r"^([A-Za-z][A-Za-z0-9+.\-]*://)"
# Characters that Hadoop's path globbing treats as pattern syntax.
GLOB_CHARS = "*?[]{}\\"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def scheme_prefix(path) -> Column:
    """The leading ``scheme://`` of a path, or the empty string."""
    return F.regexp_extract(_col(path), SCHEME_RE, 1)


def collapse_slashes(path) -> Column:
    """Every run of ``/`` made single."""
    return F.regexp_replace(_col(path), "/{2,}", "/")


def canonical_path(path) -> Column:
    """Keep ``scheme://``, make other runs of ``/`` single, drop one trailing ``/``."""
    p = _col(path)
    rest = F.regexp_extract(p, r"(?s)^(?:[A-Za-z][A-Za-z0-9+.\-]*://)?(.*)$", 1)
    body = F.regexp_replace(F.regexp_replace(rest, "/{2,}", "/"), "/$", "")
    return F.when(p.isNull(), F.lit(None)).otherwise(F.concat(scheme_prefix(p), body))


def folder_of(path) -> Column:
    """The part of a path before its last ``/`` (empty when there is none)."""
    return F.regexp_extract(_col(path), r"(?s)^(.*)/[^/]*$", 1)


def base_name(path) -> Column:
    """The part of a path after its last ``/``; the whole path when it has none."""
    return F.substring_index(_col(path), "/", -1)


def strip_trailing_slash(name) -> Column:
    return F.regexp_replace(_col(name), "/+$", "")


def is_blank(path) -> Column:
    """Empty or only white space."""
    return F.regexp_like(_col(path), F.lit(r"^\s*$"))


def is_padded(path) -> Column:
    """Starts or ends with white space."""
    return F.regexp_like(_col(path), F.lit(r"(?s)^\s|\s$"))


def is_bare_root(path) -> Column:
    """Whether a path resolves to the top of a filesystem or bucket, in whatever spelling.

    Empty and ``.`` elements don't count, and ``..`` takes one element back.
    """
    below = F.regexp_replace(_col(path), r"^[A-Za-z][A-Za-z0-9+.\-]*:(?=/)(?://[^/]*)?", "")
    depth = F.aggregate(F.split(below, "/"), F.lit(0), lambda d, part: (
        F.when(part.isin("", "."), d).when(part == "..", F.greatest(d - 1, F.lit(0))).otherwise(d + 1)))
    return (_col(path) != "") & (depth == 0)


def path_problem(path) -> Column:
    """Why a path must not be touched, or null when it is usable."""
    p = _col(path)
    return (
        F.when(p.isNull(), F.lit("null path"))
        .when(is_blank(p), F.lit("blank path"))
        .when(is_padded(p), F.lit("path padded with white space"))
        .when(is_bare_root(p), F.lit("path is a filesystem root"))
    )


def ancestors(path) -> Column:
    """Array of every proper prefix of ``path`` that ends just before a ``/``."""
    p = _col(path)
    slashes = F.length(p) - F.length(F.replace(p, F.lit("/"), F.lit("")))
    return F.filter(
        F.transform(
            F.sequence(F.lit(1), F.greatest(slashes, F.lit(1))),
            lambda i: F.call_function("substring_index", p, F.lit("/"), i),
        ),
        lambda a: (F.length(a) > 0) & (a != p) & ~a.endswith(":") & ~a.endswith(":/"),
    )


def escape_glob(path: str) -> str:
    """Escape Hadoop glob syntax so that a path is read literally."""
    return "".join("\\" + ch if ch in GLOB_CHARS else ch for ch in path)
