"""Link resolution against the site root, as a native column expression."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

DEFAULT_SITE_ROOT = "https://fees.example-agency.test"

_SCHEME = r"^[A-Za-z][A-Za-z0-9+.\-]*:"


def _remove_dots(path: Column) -> Column:
    """Resolve ``.`` and ``..`` segments of an absolute path (RFC 3986 5.2.4)."""
    segs = F.split(path, "/")
    resolved = F.aggregate(
        segs,
        F.array().cast("array<string>"),
        lambda acc, s: F.when(s == "..", F.slice(acc, 1, F.greatest(F.size(acc) - 1, F.lit(0))))
        .when(s == ".", acc)
        .otherwise(F.concat(acc, F.array(s))),
    )
    last = F.element_at(segs, -1)
    resolved = F.when(last.isin(".", ".."), F.concat(resolved, F.array(F.lit("")))).otherwise(resolved)
    joined = F.array_join(resolved, "/")
    return F.when(joined == "", F.lit("/")).when(F.startswith(joined, F.lit("/")), joined).otherwise(
        F.concat(F.lit("/"), joined)
    )


def resolve_url(href: Column, site_root: str = DEFAULT_SITE_ROOT) -> Column:
    """Resolve ``href`` against ``site_root`` (never against the page's URL).

    Absolute hrefs (any scheme) are kept; ``//host/x`` takes the root's
    scheme; ``/x`` takes its scheme and host; other relative references are
    joined to the root's path.  Dot segments are removed from the path of
    relative references; query strings and fragments are kept as written.
    """
    root = site_root.rstrip("/")
    scheme = root.split(":", 1)[0]
    base_path = "/" + root.split("://", 1)[1].split("/", 1)[1] + "/" if root.count("/") > 2 else "/"
    origin = root if root.count("/") <= 2 else root[: root.index("/", root.index("//") + 2)]
    path = F.regexp_extract(href, r"^([^?#]*)", 1)
    rest = F.regexp_extract(href, r"^[^?#]*(.*)$", 1)
    base_dir = base_path.rsplit("/", 1)[0] + "/"
    return (
        F.when(href.isNull(), F.lit(None).cast("string"))
        .when(href.rlike(_SCHEME), href)
        .when(F.startswith(href, F.lit("//")), F.concat(F.lit(scheme + ":"), href))
        .when(path == "", F.concat(F.lit(origin + (base_path if base_path != "/" else "")), rest))
        .when(F.startswith(path, F.lit("/")), F.concat(F.lit(origin), _remove_dots(path), rest))
        .otherwise(F.concat(F.lit(origin), _remove_dots(F.concat(F.lit(base_dir), path)), rest))
    )
